"""URL filters: written host and path rules, then a list of known bad URLs.

A rule is ``host/path-prefix`` and fits its host, all subdomains, and every
path that starts with its path; the longest fitting rule decides.  URLs that
no rule fits are looked up in a listed table by canonical form.  A blocked
Bloom filter of the listed URLs (one 64-bit word a block) is broadcast and
passes possible hits only, and an exact join then removes the false ones, so
the page table itself is never shuffled.  The filter has at most ``blocks``
words whatever the list's size; a longer list raises the share of false hits
that go to the exact join, never the result.

Defined results for odd rows: a null URL or one without ``://`` has an empty
host and path, fits no rule and is allowed; repeated rows are judged alike;
null and repeated listed URLs are ignored; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLOCKS = 1 << 19  # 8 bytes a block: a filter of at most 4 MB
BITS = 5


def host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, lower-cased in A-Z."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, UPPER, LOWER)


def path(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def canonical(url: Column) -> Column:
    """One form for the spellings of an address: no scheme, ``www.``, fragment,
    tracking parameters or closing slash, and the other parameters in order."""
    name = F.regexp_replace(host(url), r"^www\.", "")
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike("^(utm_[a-z]+|ref|fbclid|gclid)="))
    return F.when(name != "", F.concat(name, F.regexp_replace(path(url), r"/+\z", ""), F.lit("?"),
                                       F.array_join(F.array_sort(kept), "&")))


def matching_rule(host_col: Column, path_col: Column, rules: Sequence[str]) -> Column:
    """The longest rule that fits, or null.  Rules are a short written policy."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, rest = rule.partition("/")
        here = (host_col == name) | host_col.endswith(f".{name}")
        fits.append(F.when(here & path_col.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _bits(key: Column) -> Column:
    """``BITS`` bits of a 64-bit word, from a hash that doesn't depend on the block's."""
    h = F.xxhash64(key, F.lit("bits"))
    mask = F.lit(0).cast("long")
    for k in range(BITS):
        place = F.shiftrightunsigned(h, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return mask


def bloom_filter(keys: DataFrame, key: str, blocks: int = BLOCKS) -> DataFrame:
    """The blocked filter of a key column: at most ``blocks`` rows of (block, word)."""
    return (keys.where(F.col(key).isNotNull())
            .groupBy(_block(F.col(key), blocks).alias("block")).agg(F.bit_or(_bits(F.col(key))).alias("word")))


def judge(pages: DataFrame, allow: Sequence[str], block: Sequence[str], listed: DataFrame,
          id_col: str = "page_id", url_col: str = "url", listed_col: str = "url",
          blocks: int = BLOCKS) -> DataFrame:
    """One row per page: id, host, path, deciding rule, whether its URL is listed, and verdict."""
    known = listed.select(canonical(F.col(listed_col)).alias("listed_key")).where("listed_key is not null").distinct()
    url = F.col(url_col)
    read = pages.select(F.col(id_col).alias("id"), host(url).alias("host"), path(url).alias("path"),
                        canonical(url).alias("key"))
    read = read.withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*allow, *block]))
    read = read.withColumn("at", F.when(F.col("rule").isNull(), _block(F.col("key"), blocks)))
    probed = read.join(F.broadcast(bloom_filter(known, "listed_key", blocks)), F.col("at") == F.col("block"), "left")
    maybe = F.coalesce(F.col("word").bitwiseAND(_bits(F.col("key"))) == _bits(F.col("key")), F.lit(False))
    probed = probed.select("id", "host", "path", "rule", "key", maybe.alias("maybe"))
    hits = probed.where("maybe").join(known, F.col("key") == F.col("listed_key"), "left").withColumn(
        "listed", F.col("listed_key").isNotNull())
    rest = probed.where("not maybe").withColumn("listed", F.lit(False))
    columns = ["id", "host", "path", "rule", "listed"]
    stop = F.when(F.col("rule").isNull(), F.col("listed")).otherwise(F.col("rule").isin(list(block)))
    return hits.select(columns).unionByName(rest.select(columns)).select(
        F.col("id").alias(id_col), "host", "path", "rule",
        F.when(stop, "block").otherwise("allow").alias("verdict"), "listed")

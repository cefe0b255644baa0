"""SimHash near-duplicates: link documents whose fingerprints differ in few bits.

A fingerprint has a bit for each bit set in over half of the text's shingle
hashes.  To find close fingerprints, each one is mapped to a point: how many
bits are set in each of its 32 two-bit segments.  The Manhattan distance of two
points is never more than the fingerprints' distance in bits, so all links lie
within that range.  The grid that finds them has the segments as axes, dealt to
six bands; points in range differ on at most three axes, so they share the cell
of at least three bands together.  One join per such cell, cut by the Manhattan
bound and then verified bit by bit, finds every link, once.

Points are kept in unary (0, 1 or 2 set bits as 00, 01, 11), where Manhattan
distance is the bit count of the exclusive or.

Copies share a fingerprint and enter the join as one row.  Linked documents are
grouped by connected components in alternating star steps, each written to the
shared checkpoint folder.

Defined results for odd rows: a null or empty text has fingerprint zero, linked
like any other; repeated rows appear as often as given; a row with a null id
takes part and gets the smallest id of its group, null if there is none; an
empty table gives an empty result.  Extra columns are ignored.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.llm.components import components

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
SEGMENTS = 32
BANDS = 2 * MAX_BITS
LOW_BITS = int("01" * SEGMENTS, 2)
CHUNK = 1 << 16


def simhash(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text as an unsigned integer."""
    words = (text or "").encode().lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    total = max(1, len(words) - shingle + 1)
    counts = np.zeros(64, np.int64)
    for at in range(0, total, CHUNK):
        parts = [words[at + k : min(at + CHUNK, total) + k] for k in range(min(shingle, len(words)))]
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in zip(*parts)), np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, id_col: str, text_col: str, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, print) of every document, the fingerprint as a signed 64-bit number."""
    @F.pandas_udf("long")
    def signed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts], np.uint64).view(np.int64))

    return documents.select(F.col(id_col).alias("doc_id"), signed(F.col(text_col)).alias("print"))


def _literal(bits: int) -> Column:
    return F.lit(bits - (1 << 64) if bits >> 63 else bits).cast("long")


def point(fingerprint: Column) -> Column:
    """Set bits per two-bit segment, in unary."""
    low = fingerprint.bitwiseOR(F.shiftrightunsigned(fingerprint, 1)).bitwiseAND(_literal(LOW_BITS))
    high = fingerprint.bitwiseAND(F.shiftleft(fingerprint, 1)).bitwiseAND(_literal(LOW_BITS << 1))
    return low.bitwiseOR(high)


def cell_masks() -> list[int]:
    """The axes that each kind of cell fixes: all choices of half of the bands."""
    bands = [sum(3 << (2 * axis) for axis in range(b, SEGMENTS, BANDS)) for b in range(BANDS)]
    return [sum(chosen) for chosen in combinations(bands, BANDS - MAX_BITS)]


def links(prints: DataFrame) -> DataFrame:
    """Pairs (a, b) of different fingerprints at ``MAX_BITS`` or fewer differing bits, from a column ``print``."""
    masks = cell_masks()
    at = F.col("point")
    cells = prints.select("print", point(F.col("print")).alias("point")).select(
        "print", "point", F.posexplode(F.array(*[at.bitwiseAND(_literal(m)) for m in masks])).alias("kind", "cell"))
    a, b = cells.alias("a"), cells.alias("b")
    apart = F.col("a.point").bitwiseXOR(F.col("b.point"))
    first = F.coalesce(*[F.when(apart.bitwiseAND(_literal(m)) == 0, F.lit(k)) for k, m in enumerate(masks)])
    return a.join(b, (F.col("a.kind") == F.col("b.kind")) & (F.col("a.cell") == F.col("b.cell"))
                  & (F.col("a.print") < F.col("b.print"))
                  & (F.bit_count(apart) <= MAX_BITS)
                  & (F.bit_count(F.col("a.print").bitwiseXOR(F.col("b.print"))) <= MAX_BITS)
                  & (first == F.col("a.kind"))  # a pair may share several cells
                  ).select(F.col("a.print").alias("a"), F.col("b.print").alias("b"))


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``fingerprint`` in hex, and ``component_id``, the smallest linked id."""
    prints = fingerprints(documents, id_col, text_col).checkpoint()
    groups = prints.groupBy("print").agg(F.min("doc_id").alias("first_id")).checkpoint()
    group_of = components(links(groups)).select(F.col("node").alias("in_group"), "component")
    joined = groups.join(group_of, F.col("print") == F.col("in_group"), "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("component"))
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = joined.join(smallest, "component").select(F.col("print").alias("known"), "component_id")
    return prints.join(named, F.col("print") == F.col("known")).select(
        F.col("doc_id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")

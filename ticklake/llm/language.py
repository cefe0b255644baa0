"""Language identification by fusing evidence with Bayes' rule.

Four kinds of evidence speak for each known language:

- the text, by naive Bayes over byte trigrams hashed to ``BINS`` features, with
  counts from every document that declares a known language;
- the language that the markup declares, which is mostly right;
- the address: a country suffix or a path part such as ``/fr/``;
- the host's share of each language, drawn towards the whole table's shares
  where the host has few documents.

Trigrams of one text are far from independent, so a long text counts as
``FULL_TEXT`` of them at most.  A document is rejected if it has no letters to
judge, if no language reaches ``MIN_PROBABILITY``, or if its text is far less
likely in the chosen language than evenly spread trigrams (``MIN_FIT``, as a
mean logarithm), as text in an unknown language is.

Defined results for odd rows: a null or empty text is rejected, with the
language that the other evidence suggests; null or unknown declared languages,
addresses and hosts say nothing; repeated rows are judged alike; in an empty
table, or one that declares no known language, every language is as likely.
Extra columns are ignored.

The text model has ``BINS`` counts a language and is the only thing broadcast.
Host counts are combined before their shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANGUAGES = ("de", "en", "es", "fr")
BINS = 1 << 14
FULL_TEXT = 100
MIN_FIT = -2.0
MIN_PROBABILITY = 0.5
DECLARED_RIGHT = 0.9
ADDRESS_RIGHT = 0.8
HOST_WEIGHT = 20.0


def trigrams(text: str | None) -> np.ndarray:
    """How often each hashed byte trigram of the lower-cased text occurs; blanks part words."""
    data = np.frombuffer(f" {' '.join((text or '').lower().split())} ".encode(), np.uint8).astype(np.uint32)
    if len(data) < 4:
        return np.zeros(BINS)
    mixed = (data[:-2] * 0x9E3779B1 ^ data[1:-1] * 0x85EBCA77 ^ data[2:] * 0xC2B2AE3D) >> 15
    return np.bincount(mixed % BINS, minlength=BINS).astype(float)


def text_model(documents: DataFrame, text_col: str, declared_col: str, languages: Sequence[str]) -> np.ndarray:
    """Log-probabilities (language, trigram) from all documents that declare one of the languages."""
    known = list(languages)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros((len(known), BINS))
        for batch in batches:
            for text, declared in zip(batch["text"], batch["declared"]):
                found[known.index(declared)] += trigrams(text)
        language, bin_ = found.nonzero()
        yield pd.DataFrame({"language": language, "bin": bin_, "n": found[language, bin_]})

    rows = documents.select(F.col(text_col).alias("text"), F.col(declared_col).alias("declared"))
    counts = rows.where(F.col("declared").isin(known)).mapInPandas(count, "language int, bin int, n double")
    total = counts.groupBy("language", "bin").agg(F.sum("n").alias("n")).toPandas()
    model = np.full((len(known), BINS), 0.5)
    model[total["language"].astype(int), total["bin"].astype(int)] += total["n"].astype(float)
    return np.log(model / model.sum(1, keepdims=True))


def address_language(address: Column, languages: Sequence[str]) -> Column:
    """The language that a path part or else the country suffix of an address names, or null."""
    known = "|".join(languages)
    part = F.regexp_extract(address, rf"(?i)^(?:[a-z]+://)?[^/?#]*/({known})(?:[/?#]|$)", 1)
    suffix = F.regexp_extract(address, rf"(?i)^(?:[a-z]+://)?[^/?#]*\.({known})(?::\d+)?(?:[/?#]|$)", 1)
    return F.lower(F.coalesce(F.nullif(part, F.lit("")), F.nullif(suffix, F.lit(""))))


def host_shares(documents: DataFrame, host_col: str, declared_col: str, languages: Sequence[str]) -> DataFrame:
    """Per host the smoothed share of each language among its declared ones, as an array ``shares``."""
    each = [F.count_if(F.col("declared") == x).alias(x) for x in languages]
    hosts = documents.select(F.col(host_col).alias("at_host"), F.col(declared_col).alias("declared")).groupBy(
        "at_host").agg(*each)
    whole = hosts.agg(*[F.sum(x).alias(x) for x in languages]).first()
    total = sum(whole[x] or 0 for x in languages)
    prior = {x: ((whole[x] or 0) + 1) / (total + len(languages)) for x in languages}
    seen = sum((F.col(x) for x in languages), F.lit(0))
    shares = [(F.col(x) + HOST_WEIGHT * prior[x]) / (seen + HOST_WEIGHT) for x in languages]
    return hosts.select("at_host", F.array(*shares).alias("shares"))


def _claim(named: Column, language: str, languages: Sequence[str], right: float) -> Column:
    """Log-likelihood of a claim if ``language`` is the true one."""
    wrong = (1 - right) / max(len(languages) - 1, 1)
    return F.when(named.isin(list(languages)), F.when(named == language, math.log(right)).otherwise(math.log(wrong))
                  ).otherwise(0.0)


def identify(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", declared_col: str = "lang",
             host_col: str = "source", address_col: str | None = None,
             languages: Sequence[str] = LANGUAGES) -> DataFrame:
    """One row per document: id, ``language``, its ``probability``, the text's ``fit`` and ``kept``.

    ``fit`` is the mean log-likelihood of a trigram over that of evenly spread ones.
    """
    model = documents.sparkSession.sparkContext.broadcast(
        text_model(documents, text_col, declared_col, languages))

    @F.pandas_udf("array<double>")
    def likelihoods(texts: pd.Series) -> pd.Series:
        def one(text: str | None) -> list[float]:
            counts = trigrams(text)
            return [*(model.value @ counts / max(counts.sum(), 1.0)), counts.sum()]

        return pd.Series([one(t) for t in texts], dtype=object)

    address = F.col(address_col) if address_col else F.lit(None).cast("string")
    rows = documents.select(
        F.col(id_col).alias("id"), F.col(host_col).alias("host"), F.lower(F.substring(declared_col, 1, 2)).alias("declared"),
        address_language(address, languages).alias("addressed"), likelihoods(F.col(text_col)).alias("text"))
    shares = host_shares(documents, host_col, declared_col, languages)
    joined = rows.join(shares, F.col("host").eqNullSafe(F.col("at_host")))
    size = F.element_at("text", -1)
    scores = F.array(*[F.struct((
        F.get("text", F.lit(k)) * F.least(size, F.lit(float(FULL_TEXT))) + F.log(F.get("shares", F.lit(k)))
        + _claim(F.col("declared"), x, languages, DECLARED_RIGHT) + _claim(F.col("addressed"), x, languages, ADDRESS_RIGHT)
    ).alias("score"), F.lit(x).alias("language"), (F.get("text", F.lit(k)) + math.log(BINS)).alias("fit"))
        for k, x in enumerate(languages)])
    best = F.array_max("scores")
    spread = F.aggregate("scores", F.lit(0.0), lambda a, s: a + F.exp(s["score"] - F.col("best.score")))
    kept = (size > 0) & (F.col("probability") >= MIN_PROBABILITY) & (F.col("best.fit") > MIN_FIT)
    return (
        joined.withColumn("scores", scores).withColumn("best", best).withColumn("probability", 1 / spread)
        .select(F.col("id").alias(id_col), "best.language", "probability",
                F.when(size > 0, F.col("best.fit")).alias("fit"), kept.alias("kept"))
    )

"""From raw documents to a training mix, one stage after another.

Each stage takes all documents that its predecessor kept and returns the ones
that go on; the last returns the mix, where a document appears once per copy.
``run`` stores every stage's result as Parquet in the shared work folder, so a
lost executor or a failed stage costs that stage only.

Defined results for odd rows, in every stage: rows that share an id but differ
are documents of their own; rows that are equal in every column are judged
alike, and the near-duplicate stage keeps one of them; null ids are ids like any
other; extra columns are passed through, whatever their names; an empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake.llm import decontaminate, jobs, language, mixing, quality, simhash
from ticklake.session import ensure_checkpoint_dir, work_dir


def _keyed(docs: DataFrame) -> DataFrame:
    """Every document as one value ``row``, beside ``key``, which only equal rows share, and what operators read."""
    given = [docs[f"`{c}`"] for c in docs.columns]
    key = F.struct(docs["doc_id"].alias("id"), F.xxhash64(*given).alias("content"))
    return docs.select(key.alias("key"), F.struct(*given).alias("row"), docs["text"], docs["lang"], docs["source"])


def _matching(rows: DataFrame, found: DataFrame, how: str = "inner") -> DataFrame:
    """Keyed documents joined with the findings on their ``key``."""
    found = found.withColumnRenamed("key", "found_key")
    return rows.select("key", "row").join(found, F.col("key") == F.col("found_key"), how)


def _once(rows: DataFrame) -> DataFrame:
    """One of the rows of each key; the join before has already brought them together."""
    place = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return rows.withColumn("place", place).where("place = 1")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that many documents of their source share."""
    return quality.clean(docs).withColumn("n_chars", F.length("text").cast("long"))


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a known language; ``lang`` says which."""
    rows = _keyed(docs)
    found = language.identify(rows, "key").where("kept").select("key", "language").distinct()
    return _matching(rows, found).select(*[
        F.col("language").alias(c) if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns])


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    ensure_checkpoint_dir(spark)
    rows = _keyed(docs)
    first = simhash.near_duplicates(rows, "key").select(F.col("component_id").alias("key")).distinct()
    return _once(_matching(rows, first)).select("row.*")


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    rows = _keyed(docs)
    return _matching(rows, decontaminate.leaks(rows, benchmark, "key").select("key"), "left_anti").select("row.*")


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix: every document as often as its source's target asks, numbered by ``copy``.

    Equal rows are numbered together.  A given column ``copy`` gives way to the numbers.
    """
    ensure_checkpoint_dir(spark)
    rows = _keyed(docs)
    mix = mixing.mix(rows, jobs.SOURCE_WEIGHTS, jobs.MIX_SHARE, jobs.MOST_COPIES, "key").groupBy("key").agg(
        F.sum("copies").cast("int").alias("copies")).where("copies > 0")
    return _once(_matching(rows, mix)).select(
        *[F.col("row")[c].alias(c) for c in docs.columns if c != "copy"],
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))


STAGES = [
    ("quality rules", quality_rules),
    ("language identification", language_id),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the mix."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    work = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs

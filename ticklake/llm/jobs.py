"""One job per text operator: (spark, tables_dir) -> DataFrame, with production parameters."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm import decontaminate, html_text, language, lm_score, mixing, quality, simhash, token_files, toxicity
from ticklake.session import ensure_checkpoint_dir, work_dir

#: Weights that the sources take in turn; words of the mix and most words of a source, as shares of what there is.
SOURCE_WEIGHTS, MIX_SHARE, MOST_COPIES = (3, 1, 2), 1.5, 2
#: Tokenizer of the id files, in the folder that the environment variable TOKENIZER_DIR names.
TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality.judge(_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    ensure_checkpoint_dir(spark)
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    ensure_checkpoint_dir(spark)
    return mixing.mix(_table(spark, tables_dir, "documents"), SOURCE_WEIGHTS, MIX_SHARE, MOST_COPIES)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract(_table(spark, tables_dir, "pages"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document and whether it is sure enough to keep."""
    return language.identify(_table(spark, tables_dir, "documents"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is junk or toxic, and the verdict on toxicity."""
    labels = _table(spark, tables_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("junk"), F.col("toxic").alias("toxicity"))
    scored = toxicity.score(_table(spark, tables_dir, "documents"), labels, ["junk", "toxicity"])
    return scored.withColumn("toxic", F.col("toxicity") >= toxicity.THRESHOLD)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return decontaminate.leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely the words of every document are between their neighbours."""
    ensure_checkpoint_dir(spark)
    return lm_score.score(_table(spark, tables_dir, "documents"))


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's ids lie in the stored id files, with a checksum of what reads back."""
    definition = (Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER).read_text(encoding="utf-8")
    path = work_dir(spark, "token-ids")
    token_files.write(_table(spark, tables_dir, "documents"), path, definition)
    return token_files.read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

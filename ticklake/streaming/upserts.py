"""Streaming keyed upsert: the newest record per id, surviving stops.

Each micro-batch writes the newest counted message of every id it saw, with
its ordering columns, to its own folder, and its rejects to another.  The
upsert table is the newest record per id over all batch folders, so a
replayed batch rewrites its folder and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ticklake import schemas
from ticklake.operators import upsert
from ticklake.streaming import common as C

CANDIDATE = T.StructType([
    T.StructField("id_json", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
])


def _newest_per_id(rows: DataFrame) -> DataFrame:
    """The newest row per id, keeping the ordering columns."""
    order = F.struct(*[F.col(c) for c in upsert.ORDER])
    latest = rows.groupBy("id_json").agg(F.max_by(F.struct("partition", "offset", "value", "timestamp"), order).alias("m"))
    return latest.select("id_json", "m.*")


def _candidates(batch: DataFrame) -> DataFrame:
    return _newest_per_id(upsert.classify(batch).filter(F.col("reason").isNull()))


def start_upsert(messages: DataFrame, root: str, available_now: bool = False) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        C.write_batch(_candidates(batch), f"{root}/candidates/batches", batch_id)
        C.write_batch(upsert.upsert_rejects(batch), f"{root}/rejects", batch_id)

    return C.start(messages, handle, f"{root}/_checkpoint", "keyed_upsert", available_now)


def read_upserts(spark: SparkSession, root: str) -> DataFrame:
    """The upsert table: the newest record per id over the snapshot and later batches."""
    return _newest_per_id(C.read_compacted(spark, f"{root}/candidates", CANDIDATE)).select(
        "id_json", "partition", "offset", "value"
    )


def compact_upserts(spark: SparkSession, root: str) -> int | None:
    """Fold the batches so far into a snapshot, so reads stay short on a long-running stream."""
    return C.compact(spark, f"{root}/candidates", CANDIDATE, _newest_per_id)


def read_upsert_rejects(spark: SparkSession, root: str) -> DataFrame:
    return C.read_batches(spark, f"{root}/rejects", schemas.REJECT)


def keyed_stream(spark: SparkSession, folder: str, file_pattern: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    return C.file_stream(spark, folder, schemas.KEYED_MESSAGE, file_pattern, max_files_per_trigger)

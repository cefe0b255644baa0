"""Lookups over the stored trades and predictions: filters, top-k and ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake import schemas
from ticklake.functions import timefmt as TF

MAX_TRADES = 1_000
LATEST_PER_SYMBOL = 50
STORED_COLUMNS = tuple(schemas.STORED_TRADE.fieldNames())


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number all rows 1, 2, ... in ``order`` without gathering them in one task.

    The rows are range-partitioned and sorted by Spark, cut from their
    lineage with a checkpoint (so the partition layout is fixed), and each
    partition's start comes from the counts of the partitions before it, a
    table with one row per partition.
    """
    from ticklake.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    ordered = (
        df.sort(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
        .checkpoint(eager=True)
    )
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    # ``starts`` has one row per partition of ``ordered``: a bounded broadcast.
    ranked = ordered.join(F.broadcast(starts), "_part").withColumn(
        name, (F.col("_start") + F.col("_pos") + 1).cast("int")
    )
    return ranked.drop("_part", "_pos", "_start")


def limit_trades(stored: DataFrame, limit: int = MAX_TRADES) -> DataFrame:
    """The first ``limit`` items by event time, then trade id; unparsed times last."""
    if not isinstance(limit, int) or isinstance(limit, bool) or not 1 <= limit <= MAX_TRADES:
        raise ValueError(f"limit must be an integer from 1 to {MAX_TRADES}")
    order = [F.col("event_time").asc_nulls_last(), F.col("trade_id").asc()]
    top = stored.withColumn("event_time", TF.parse_event_time(F.col("timestamp"))).orderBy(*order).limit(limit)
    # At most ``limit`` rows reach this window.
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *STORED_COLUMNS, "event_time")


def trades_by_symbol(stored: DataFrame, symbol: str) -> DataFrame:
    """Every item whose symbol equals ``symbol`` exactly."""
    return stored.filter(F.col("symbol") == F.lit(symbol)).select(*STORED_COLUMNS)


def trades_by_symbol_day(stored: DataFrame, symbol: str, day: str) -> DataFrame:
    """Items stored under ``symbol#day``, ranked by trade id (byte order)."""
    key = f"{symbol}#{day}"
    matched = stored.filter(F.col("trade_partition") == F.lit(key)).select(*STORED_COLUMNS)
    ranked = global_rank(matched, [F.col("trade_id").asc()])
    return ranked.select("rank", *STORED_COLUMNS)


PREDICTION_COLUMNS = tuple(schemas.STORED_PREDICTION.fieldNames())


def list_predictions(stored: DataFrame) -> DataFrame:
    return stored.select(*PREDICTION_COLUMNS)


def prediction_symbols(stored: DataFrame) -> DataFrame:
    """Distinct symbols with their prediction count and newest prediction time."""
    return stored.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("prediction_count"),
        F.max(TF.parse_event_time(F.col("predicted_at"))).alias("newest_at"),
    )


def latest_predictions(stored: DataFrame, symbol: str | None = None, per_symbol: int = LATEST_PER_SYMBOL) -> DataFrame:
    """Each symbol's newest ``per_symbol`` predictions, newest first; of those made at one moment, the newest trade's.

    The rank filter becomes a per-group limit that Spark also applies before
    the shuffle, so a hot symbol sends at most ``per_symbol`` rows per task.
    """
    rows = stored if symbol is None else stored.filter(F.col("symbol") == F.lit(symbol))
    at = TF.parse_event_time(F.col("predicted_at"))
    traded = TF.parse_event_time(F.col("timestamp"))
    w = Window.partitionBy("symbol").orderBy(at.desc_nulls_last(), F.col("predicted_at").desc(), traded.desc_nulls_last())
    ranked = rows.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= per_symbol)
    return ranked.select("symbol", "rank", *[c for c in PREDICTION_COLUMNS if c != "symbol"])

"""Topic and frame ingest into the trade table, with rejects and stage counts.

The topic path is one shuffle: records are grouped by position (which both
removes landed copies and counts them), then decoded and enriched row by row.
The frame path has no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklake import schemas
from ticklake.operators import enrich as E
from ticklake.operators import feeds
from ticklake.session import ensure_checkpoint_dir
from ticklake.sources import tables, topic

TRADE_PARTITIONING = ("trade_date", "symbol_folder")


def foldered(trades: DataFrame) -> DataFrame:
    """Adds the folder name of a symbol.  The symbol itself stays a column, so an empty one isn't read back as NULL."""
    return trades.withColumn("symbol_folder", F.concat(F.lit("s-"), F.col("symbol")))


BLOCK_POSITIONS = 10_000_000


def blocked(rows: DataFrame, position: str) -> DataFrame:
    """Adds the folder of a source position, so a later write of the same positions finds their folder alone."""
    return rows.withColumn("block", F.floor(F.col(position) / BLOCK_POSITIONS).cast("long"))


def add_rows(spark: SparkSession, rows: DataFrame, path: str, keys: tuple[str, ...],
             partition_by: tuple[str, ...]) -> None:
    """Append the rows whose keys the table at ``path`` doesn't hold yet.

    So storing an input again adds nothing, and rows of earlier inputs stay.
    Equal keys lie in equal folders, so only the top folders that ``rows``
    touch are read: a few days, or blocks of positions, whatever the table's age.
    The rebalance hint lets adaptive execution split a hot folder over several
    writers and merge thin ones.
    """
    if tables.path_exists(spark, path):
        top = partition_by[0]
        touched = [r[0] for r in rows.select(top).distinct().collect()]
        known = spark.read.schema(rows.schema).option("basePath", path).parquet(path).where(
            F.col(top).isin(touched)).select(*[F.col(k).alias(f"_{k}") for k in keys])
        same = F.lit(True)
        for k in keys:
            same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
        rows = rows.join(known, same, "left_anti")
    rows.hint("rebalance", *partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)


def position_records(raw: DataFrame) -> DataFrame:
    """One row per topic position with the number of landed copies."""
    return raw.groupBy(*topic.POSITION).agg(
        F.first("value").alias("value"),
        F.count(F.lit(1)).alias("copies"),
    )


def classify(records: DataFrame) -> DataFrame:
    """Decode and enrich every distinct record; ``reason`` is NULL for a trade.

    Reasons: the decode reasons, or ``bad_time`` for a decoded event whose
    time does not parse.
    """
    decoded = topic.decode(records)
    enriched = E.enrich(decoded, topic.POSITION)
    reason = F.coalesce(
        F.col("reason"),
        F.when(F.col("event_time").isNull(), F.lit("bad_time")),
    )
    return enriched.withColumn("reason", reason)


def trades_of(classified: DataFrame, *keep: str) -> DataFrame:
    """Trade-table rows: exchange and side lower-cased, symbol as sent; and the columns to ``keep``."""
    return classified.filter(F.col("reason").isNull()).select(
        "partition",
        "offset",
        F.lower("exchange").alias("exchange"),
        "symbol",
        F.lower("side").alias("side"),
        "price",
        "quantity",
        "event_time",
        "notional_value",
        "trade_date",
        "trade_partition",
        "trade_id",
        *keep,
    )


def rejects_of(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select(
        "partition", "offset", "reason", F.col("value_text").alias("value")
    )


def topic_trades(raw: DataFrame) -> DataFrame:
    """Trades of the distinct records of a landed topic, not yet stored.

    Only position and value go through the de-duplication shuffle.
    """
    records = topic.distinct_records(raw).select("partition", "offset", "value")
    return trades_of(classify(records))


def ingest_rejects(raw: DataFrame) -> DataFrame:
    """Every distinct record the ingest does not store, with its reason."""
    return rejects_of(classify(topic.distinct_records(raw).select("partition", "offset", "value")))


def row_counts(raw: DataFrame) -> DataFrame:
    """Rows at each ingest stage, from one pass over the distinct records."""
    counted = classify(position_records(raw))
    stats = counted.agg(
        F.sum("copies").alias("landed"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(~F.col("reason").isin("invalid_json", "not_object", "no_event_fields") | F.col("reason").isNull()).alias("decoded"),
        F.count_if(F.col("reason").isin("invalid_json", "not_object", "no_event_fields")).alias("rejected"),
        F.count_if(F.col("reason") == "bad_time").alias("bad_time"),
        F.count_if(F.col("reason").isNull()).alias("written"),
    )
    stages = ["landed", "records", "decoded", "rejected", "bad_time", "written"]
    pairs = ", ".join(f"'{s}', {s}" for s in stages)
    return stats.select(
        F.expr(f"stack({len(stages)}, {pairs}) AS (stage, row_count)")
    ).select("stage", F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"))


def write_trade_table(trades: DataFrame, path: str) -> None:
    """Add trades to the table, stored by day and symbol."""
    rows = foldered(trades.select(*schemas.TRADE_COLUMNS))
    add_rows(trades.sparkSession, rows, path, ("trade_date", "trade_id"), TRADE_PARTITIONING)


def trade_files(spark: SparkSession, path: str) -> DataFrame:
    """The trade table with its folder columns ``trade_date`` and ``symbol_folder``; filters on them skip files.

    The declared schema fixes the types of the folder-level columns
    (trade_date, symbol, and a stream's batch_id) instead of guessing them
    from folder names.  A missing table reads as empty.
    """
    folders = [T.StructField("symbol_folder", T.StringType()), T.StructField("batch_id", T.LongType())]
    declared = T.StructType(schemas.TRADE.fields + folders)
    if not tables.path_exists(spark, path):
        return spark.createDataFrame([], declared)
    return spark.read.schema(declared).option("basePath", path).parquet(path)


def read_trade_table(spark: SparkSession, path: str) -> DataFrame:
    """The trade table; a missing table reads as empty with the trade schema."""
    return trade_files(spark, path).select(*schemas.TRADE_COLUMNS)


def write_trades(spark: SparkSession, raw: DataFrame, table_path: str, rejects_path: str) -> DataFrame:
    """Decode, enrich and store every distinct record; return the table's content.

    Decode rejects and bad-time records go to ``rejects_path``.  The classified
    records are checkpointed to shared storage, so the topic is read and
    decoded once and no executor has to hold it.
    """
    ensure_checkpoint_dir(spark)
    classified = classify(topic.distinct_records(raw)).checkpoint()
    write_trade_table(trades_of(classified), table_path)
    add_rows(spark, blocked(rejects_of(classified), "offset"), rejects_path, ("partition", "offset"), ("block",))
    return read_trade_table(spark, table_path)


def frame_trades(frames: DataFrame) -> DataFrame:
    """Unified-feed events enriched into trade rows; ``reason`` marks bad times."""
    return enrich_feed(feeds.unified_feed(frames))


def enrich_feed(feed: DataFrame) -> DataFrame:
    """Feed events enriched into trade rows; ``reason`` marks bad times."""
    enriched = E.enrich(feed, ("frame_id", "outer_pos", "inner_pos"))
    return enriched.withColumn("reason", F.when(F.col("event_time").isNull(), F.lit("bad_time")))


FRAME_TRADE_COLUMNS = (
    "frame_id", "outer_pos", "inner_pos", "kind", "exchange", "symbol", "side",
    "price", "quantity", "event_time", "notional_value", "trade_date",
    "trade_partition", "trade_id",
)


def frames_to_trades(frames: DataFrame) -> DataFrame:
    """Raw frames straight to enriched trade rows, without a topic between."""
    return frame_trades(frames).filter(F.col("reason").isNull()).select(*FRAME_TRADE_COLUMNS)


def store_frame_trades(spark: SparkSession, frames: DataFrame, table_path: str, rejects_path: str) -> DataFrame:
    """Enrich raw frames into trades, store them by trade_date and symbol, and return the table.

    Frame rejects and feed events whose time does not parse go to
    ``rejects_path`` with their reasons.  Frames are parsed once: the units
    feed both the trades and the rejects.
    """
    ensure_checkpoint_dir(spark)
    units = feeds.frame_units(frames).checkpoint()
    trades = enrich_feed(feeds.feed_of(units))
    stored = foldered(trades.filter(F.col("reason").isNull()).select(*FRAME_TRADE_COLUMNS))
    add_rows(spark, stored, table_path, ("trade_date", "trade_id"), TRADE_PARTITIONING)
    bad_times = trades.filter(F.col("reason").isNotNull()).select(
        "frame_id", F.col("exchange").alias("venue"), "outer_pos", "inner_pos", "reason"
    )
    rejects = blocked(feeds.rejects_of(units).unionByName(bad_times), "frame_id")
    add_rows(spark, rejects, rejects_path, ("frame_id", "outer_pos", "inner_pos"), ("block",))
    if not tables.path_exists(spark, table_path):
        return spark.createDataFrame([], schemas.FRAME_TRADE)
    return spark.read.schema(schemas.FRAME_TRADE).option("basePath", table_path).parquet(table_path).select(*FRAME_TRADE_COLUMNS)

"""The stored trade items as typed history and as per-symbol series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake import schemas
from ticklake.functions import numeric as N
from ticklake.functions import timefmt as TF
from ticklake.operators import features as FT
from ticklake.operators.staging import fence

HISTORY_COLUMNS = ("trade_id", "symbol", "exchange", "side", "price", "quantity", "notional_value", "timestamp")
TRADE_ORDER = ("event_time", "trade_id")


def scan_trades(stored: DataFrame) -> DataFrame:
    """Every stored item once, all nine columns as stored text."""
    return stored.select(*schemas.STORED_TRADE.fieldNames())


def _typed(stored: DataFrame) -> DataFrame:
    return fence(stored.select(
        "trade_id",
        "symbol",
        "exchange",
        "side",
        N.float_text(F.col("price")).alias("price"),
        N.float_text(F.col("quantity")).alias("quantity"),
        N.float_text(F.col("notional_value")).alias("notional_value"),
        "timestamp",
    ))


def kept(df: DataFrame) -> F.Column:
    return (
        F.col("exchange").isNotNull()
        & F.col("symbol").isNotNull()
        & F.col("side").isNotNull()
        & F.col("price").isNotNull()
        & F.col("quantity").isNotNull()
        & F.col("notional_value").isNotNull()
    )


def load_history(stored: DataFrame) -> DataFrame:
    """Stored items as typed history; items with a missing field or bad number skipped.

    NaN and infinities are numbers here; 'None', empty and other text are not.
    The observation ``load_history`` counts the skipped items.
    """
    typed = _typed(stored)
    typed = typed.observe("load_history", F.count_if(~kept(typed)).alias("skipped"))
    return typed.filter(kept(typed)).select(*HISTORY_COLUMNS)


def training_gate(stored: DataFrame, min_rows: int = 500) -> DataFrame:
    """Whether there is enough history to train: items counted before cleaning."""
    typed = _typed(stored)
    return typed.agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.count_if(kept(typed)).alias("usable_rows"),
    ).withColumn("can_train", F.col("rows_loaded") >= min_rows)


def trade_series(stored: DataFrame) -> DataFrame:
    """History rows whose timestamp parses, with event_time and side_numeric.

    The observation ``trade_series`` counts the rows whose time doesn't.
    """
    history = FT.with_side_numeric(load_history(stored))
    timed = fence(history.withColumn("event_time", TF.parse_event_time(F.col("timestamp"))))
    timed = timed.observe("trade_series", F.count_if(F.col("event_time").isNull()).alias("bad_times"))
    return timed.filter(F.col("event_time").isNotNull())


def featured_trades(stored: DataFrame, skew_safe: bool = True) -> DataFrame:
    """Every series row with the 13 model inputs, the label and its time."""
    return FT.add_series_features(trade_series(stored), TRADE_ORDER, skew_safe=skew_safe)


FEATURE_TABLE_COLUMNS = (
    "trade_id", "symbol", "exchange", "event_time",
    *schemas.MODEL_INPUTS[:12], "side_numeric", "label",
)


def feature_table(stored: DataFrame, skew_safe: bool = True) -> DataFrame:
    """The model's training table: complete series rows only."""
    featured = featured_trades(stored, skew_safe)
    return featured.filter(FT.train_ok(schemas.MODEL_INPUTS)).select(*FEATURE_TABLE_COLUMNS)

"""Enrich events into trades: event time, notional, day, storage key, trade id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.functions import numeric as N
from ticklake.functions import timefmt as TF
from ticklake.operators.staging import fence


def with_event_time(events: DataFrame, text_col: str = "timestamp") -> DataFrame:
    return events.withColumn("event_time", TF.parse_event_time(F.col(text_col)))


def with_notional(events: DataFrame) -> DataFrame:
    """``notional_value``: price times quantity, exact, half-up to 2 places.

    Two projections: the decimal texts are split first, then multiplied and
    rounded, so each piece is computed once per row.
    """
    price, qty = F.col("price"), F.col("quantity")
    parts = N.product_parts(price, qty)
    staged = fence(events.select("*", *[c.alias(n) for n, c in parts.items()]))
    value = N.product_round(price, qty, F.col("_ta"), F.col("_tb"), F.col("_power"), 2)
    return staged.withColumn("notional_value", value).drop(*parts)


def trade_day(event_time: Column) -> Column:
    """UTC calendar day of the event, so a late event keeps its own day."""
    return TF.utc_date(event_time)


def storage_key(symbol: Column, trade_date: Column) -> Column:
    """``symbol#yyyy-MM-dd``; NULL when the symbol is NULL."""
    return F.concat(symbol, F.lit("#"), F.date_format(trade_date, "yyyy-MM-dd"))


def position_token(position: Sequence[str]) -> Column:
    """Repeatable token of a source position: its parts joined by '-'.

    Equal positions give equal tokens and distinct positions distinct tokens,
    so identical events at two offsets get two ids, and a rerun gives the
    same ids.
    """
    return F.concat_ws("-", *[F.col(c).cast("string") for c in position])


def trade_id(event_time: Column, exchange: Column, token: Column) -> Column:
    """``time#exchange#token`` with the time as fixed-width UTC micro text.

    Fixed-width times make the byte order of ids the order of event times.
    """
    return F.concat_ws(
        "#",
        TF.utc_text(event_time, TF.MICROS),
        F.coalesce(F.lower(exchange), F.lit("")),
        token,
    )


def enrich(events: DataFrame, position: Sequence[str]) -> DataFrame:
    """Add event_time, notional_value, trade_date, trade_partition and trade_id.

    ``events`` carries the six event fields and the columns of ``position``.
    Rows whose time does not parse keep a NULL event_time; callers split them
    off as rejects.
    """
    out = with_notional(fence(with_event_time(events)))
    out = out.withColumn("trade_date", trade_day(F.col("event_time")))
    out = out.withColumn("trade_partition", storage_key(F.col("symbol"), F.col("trade_date")))
    return fence(out.withColumn(
        "trade_id",
        F.when(
            F.col("event_time").isNotNull(),
            trade_id(F.col("event_time"), F.col("exchange"), position_token(position)),
        ),
    ))

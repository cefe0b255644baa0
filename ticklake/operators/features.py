"""Per-symbol series features: lags, returns, rolling statistics and the label.

A series is one symbol's rows in time order, with a unique tie-break.  All
features share one window, so Spark plans one exchange and one sort for them.

Hot symbols: a plain ``partitionBy(symbol)`` window sorts a whole symbol in
one task, and one symbol may hold a third of all rows.  ``skew_safe=True``
counts each symbol's rows per time bucket and cuts long series between buckets
into blocks of about ``block_rows`` rows.  Each block also gets the buckets
with the 10 rows before and the 5 rows after it.  Windows then run per
(symbol, block) and the copies are dropped, which gives exactly the plain
result with bounded task sizes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ticklake.functions import numeric as N

LOOKBACK = 10  # rows before the current one that any feature reads
LOOKAHEAD = 5  # rows after the current one the label reads
HORIZON_TICKS = 5

FEATURE_COLUMNS = (
    "price_lag_1", "price_lag_3", "price_lag_5",
    "price_change_1", "price_change_3",
    "rolling_avg_5", "rolling_avg_10", "rolling_vol_5", "volatility_5",
    "label", "label_time",
)


# Further columns over a symbol's series, within the rows that features read.
MoreFeatures = Callable[[WindowSpec], dict[str, Column]]


def _return(price: Column, lagged: Column) -> Column:
    """(price - lag) / lag; NULL on a NULL or zero lag, NaN through NaN."""
    return F.when(lagged != 0, F.try_divide(price - lagged, lagged))


def _features(w: WindowSpec) -> dict[str, Column]:
    price, qty = F.col("price"), F.col("quantity")
    lag1, lag3, lag5 = (F.lag(price, k).over(w) for k in (1, 3, 5))
    return {
        "price_lag_1": lag1,
        "price_lag_3": lag3,
        "price_lag_5": lag5,
        "price_change_1": _return(price, lag1),
        "price_change_3": _return(price, lag3),
        # Named for 5 and 10 preceding ticks; the frames hold the current
        # row as well, 6 and 11 rows in all.
        "rolling_avg_5": F.avg(price).over(w.rowsBetween(-5, 0)),
        "rolling_avg_10": F.avg(price).over(w.rowsBetween(-10, 0)),
        "rolling_vol_5": F.sum(qty).over(w.rowsBetween(-5, 0)),
        "volatility_5": F.stddev_samp(price).over(w.rowsBetween(-5, 0)),
        "label": F.lead(price, LOOKAHEAD).over(w),
        "label_time": F.lead(F.col("event_time"), LOOKAHEAD).over(w),
    }


def _plain(series: DataFrame, symbol: str, order: Sequence[str], more: MoreFeatures) -> DataFrame:
    w = Window.partitionBy(symbol).orderBy(*order)
    return series.select("*", *[c.alias(n) for n, c in (_features(w) | more(w)).items()])


def _bucket(bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col("event_time")) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def series_index(series: DataFrame, symbol: str, order: Sequence[str], bucket_seconds: int,
                 counted: Column | None = None) -> DataFrame:
    """Add ``_idx``: the 0-based position of each row in its symbol's series.

    With ``counted``, only rows that meet it take a position; any other row gets
    that of the last such row before it, -1 if there is none.

    Rows are numbered within (symbol, time bucket); each bucket's start comes
    from a running total over the per-bucket counts, a table of one row per
    symbol and bucket.
    """
    keyed = series.withColumn("_bucket", _bucket(bucket_seconds))
    counted = F.lit(True) if counted is None else counted
    counts = keyed.groupBy(symbol, "_bucket").agg(F.count(F.when(counted, 1)).alias("_n"))
    before = Window.partitionBy(symbol).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(symbol, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(symbol, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    starts = starts.withColumnsRenamed({symbol: "_of", "_bucket": "_at"})
    return (
        keyed.join(starts, F.col(symbol).eqNullSafe(F.col("_of")) & F.col("_bucket").eqNullSafe(F.col("_at")))
        .drop("_of", "_at")
        .withColumn("_idx", F.col("_start") + F.count(F.when(counted, 1)).over(within) - 1)
        .drop("_bucket", "_start")
    )


def _blocks(keyed: DataFrame, symbol: str, block_rows: int) -> DataFrame:
    """The blocks of all series that need more than one, as ranges of time buckets.

    ``_first`` to ``_last`` are a block's own buckets, ``_from`` to ``_to``
    those with the rows that its features read.
    """
    of_symbol = Window.partitionBy("_of")
    in_time = of_symbol.orderBy("_bucket")
    counts = keyed.groupBy(F.col(symbol).alias("_of"), "_bucket").agg(F.count(F.lit(1)).alias("_n")).select(
        "_of", "_bucket",
        F.sum("_n").over(in_time).alias("_end"),
        (F.sum("_n").over(in_time) - F.col("_n")).alias("_start"),
        F.lag("_bucket").over(in_time).alias("_before"),
        F.lead("_bucket").over(in_time).alias("_after"))
    # A bucket ends where the next one starts, so these frames find the buckets that reach into the rows needed.
    reach_back = F.min(F.coalesce("_before", "_bucket")).over(of_symbol.orderBy("_start").rangeBetween(1 - LOOKBACK, 0))
    reach_on = F.max(F.coalesce("_after", "_bucket")).over(of_symbol.orderBy("_end").rangeBetween(0, LOOKAHEAD - 1))
    blocks = (
        counts.withColumns({"_from": reach_back, "_to": reach_on})
        .groupBy("_of", F.floor(F.col("_start") / block_rows).cast("long").alias("_block"))
        .agg(F.min("_bucket").alias("_first"), F.max("_bucket").alias("_last"), F.min("_from").alias("_from"), F.max("_to").alias("_to"))
    )
    return blocks.withColumn("_blocks", F.count(F.lit(1)).over(of_symbol)).where("_blocks > 1").drop("_blocks")


def _blocked(series: DataFrame, symbol: str, order: Sequence[str], block_rows: int, bucket_seconds: int,
             more: MoreFeatures) -> DataFrame:
    if block_rows <= LOOKBACK + LOOKAHEAD:
        raise ValueError(f"block_rows must exceed {LOOKBACK + LOOKAHEAD}")
    # Rows without a time come first in a series.
    keyed = series.withColumn("_bucket", F.coalesce(_bucket(bucket_seconds), F.lit(-(1 << 62))))
    read = F.col(symbol).eqNullSafe(F.col("_of")) & F.col("_bucket").between(F.col("_from"), F.col("_to"))
    # One row per block of a long series: a small table, however many symbols there are.
    copies = keyed.join(F.broadcast(_blocks(keyed, symbol, block_rows)), read, "left")
    w = Window.partitionBy(symbol, "_block").orderBy(*order)
    featured = copies.select("*", *[c.alias(n) for n, c in (_features(w) | more(w)).items()])
    own = F.col("_block").isNull() | F.col("_bucket").between(F.col("_first"), F.col("_last"))
    return featured.filter(own).drop("_bucket", "_of", "_block", "_first", "_last", "_from", "_to")


def add_series_features(
    series: DataFrame,
    order: Sequence[str],
    symbol: str = "symbol",
    skew_safe: bool = False,
    block_rows: int = 1_000_000,
    bucket_seconds: int = 60,
    more: MoreFeatures = lambda w: {},
) -> DataFrame:
    """Add the window features, the label and its time to every series row.

    ``series`` needs ``symbol``, ``event_time``, ``price``, ``quantity`` and the
    ``order`` columns, which must order each symbol's rows uniquely.  ``more``
    gives further columns from the 10 rows before and the 5 after a row.
    """
    if skew_safe:
        return _blocked(series, symbol, order, block_rows, bucket_seconds, more)
    return _plain(series, symbol, order, more)


def with_side_numeric(df: DataFrame) -> DataFrame:
    return df.withColumn("side_numeric", N.side_sign(F.col("side")))


def usable(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def train_ok(inputs: Sequence[str]) -> Column:
    cond = usable(F.col("label"))
    for name in inputs:
        cond = cond & usable(F.col(name))
    return cond


def score_ok() -> Column:
    return (
        usable(F.col("price"))
        & usable(F.col("quantity"))
        & usable(F.col("notional_value"))
        & F.col("event_time").isNotNull()
    )

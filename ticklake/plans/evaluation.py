"""Is the price model of any use?  Stored predictions and past weeks against what prices did."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklake import schemas
from ticklake.functions import numeric as N
from ticklake.functions import timefmt as TF
from ticklake.functions.jsonkind import finite
from ticklake.operators import features as FT
from ticklake.operators import history
from ticklake.plans import model as M


def prediction_accuracy(predictions: DataFrame, stored: DataFrame, horizon: int = M.HORIZON_TICKS) -> DataFrame:
    """Per symbol, stored predictions against the price ``horizon`` trades later and against no change.

    Both tables hold text items.  The actual price of a prediction is that of
    the ``horizon``-th trade of its symbol that is strictly later than the
    prediction's ``timestamp``.  A prediction without one, or with a time or a
    number that can't be read, is counted but not evaluated.

    Trades are numbered per symbol, and a prediction takes the number of the
    last trade up to its time.  So the trade it waits for has a known number,
    and an equality join finds it, however many trades or predictions one
    symbol has.
    """
    trades = history.trade_series(stored).select(
        "symbol", "event_time", "trade_id", "price", F.lit(False).alias("asked"))
    asked = predictions.select(
        "symbol", TF.parse_event_time(F.col("timestamp")).alias("event_time"),
        N.float_text(F.col("current_price")).alias("current"), N.float_text(F.col("predicted_price")).alias("predicted"),
        F.lit(True).alias("asked"))
    series = trades.unionByName(asked, allowMissingColumns=True)
    placed = FT.series_index(series, "symbol", ("event_time", "asked", "trade_id"), 60, counted=~F.col("asked"))

    awaited = F.when(F.col("event_time").isNotNull(), F.col("_idx") + horizon)
    questions = placed.where("asked").select("symbol", "current", "predicted", awaited.alias("_awaited"))
    answers = placed.where("NOT asked").select(
        F.col("symbol").alias("_symbol"), F.col("_idx").alias("_at"), F.col("price").alias("actual"))
    met = questions.join(
        answers, (F.col("symbol") == F.col("_symbol")) & (F.col("_awaited") == F.col("_at")), "left")

    current, predicted, actual = (finite(F.col(c)) for c in ("current", "predicted", "actual"))
    evaluated = current.isNotNull() & predicted.isNotNull() & actual.isNotNull()
    same_way = F.signum(predicted - current) == F.signum(actual - current)
    return met.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("prediction_count"),
        F.count_if(evaluated).alias("evaluated_count"),
        F.avg(F.when(evaluated, F.abs(predicted - actual))).alias("mean_abs_error"),
        F.avg(F.when(evaluated, F.abs(current - actual))).alias("last_price_error"),
        F.count_if(evaluated & same_way).alias("direction_hits"),
    )


WEEKS_AT_ONCE = 4
BACKTEST = T.StructType([
    T.StructField("week_start", T.DateType()),
    T.StructField("training_rows", T.LongType()),
    T.StructField("test_rows", T.LongType()),
    *[T.StructField(n, T.DoubleType()) for n in ("rmse", "mae", "r2", "last_price_rmse", "last_price_mae")],
])


def week_start(time: Column) -> Column:
    """The Monday of a time's week, in UTC."""
    day = F.unix_date(TF.utc_date(time))
    return F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7)))  # day 0 was a Thursday


def walk_forward(featured: DataFrame, params: M.GbtParams = M.GbtParams(),
                 min_rows: int = M.MIN_TRAINING_ROWS) -> DataFrame:
    """Fit a fresh model before each week on what was known then, and measure it on that week.

    ``featured`` are series rows with the 13 inputs, ``label`` and
    ``label_time``.  A week's model learns from all rows before it, except
    those whose label is a price of that week or later.  Weeks without rows, or
    with fewer than ``min_rows`` to learn from, are left out.

    Rows are read once per week, so pass stored or checkpointed ones.  Only
    counts and metrics, one row per week, reach the driver.
    """
    complete = F.forall(F.array(*schemas.MODEL_INPUTS, "label"), lambda x: F.abs(x) < float("inf"))
    rows = featured.where(complete).withColumn("_week", week_start(F.col("event_time"))).withColumn(
        "_known", week_start(F.col("label_time")))
    counts = rows.groupBy("_week", "_known").count().collect()  # two or three rows per week
    learnt = {week: sum(c["count"] for c in counts if c["_known"] < week) for week in {c["_week"] for c in counts}}

    def measured(week):
        fitted = M.fit(rows.where(F.col("_known") < F.lit(week)), params)
        tested = rows.where(F.col("_week") == F.lit(week))
        model = M.regression_metrics(fitted.transform(tested)).first()
        unchanged = M.regression_metrics(tested, prediction="price").first()
        return (week, learnt[week], model["n"], model["rmse"], model["mae"], model["r2"],
                unchanged["rmse"], unchanged["mae"])

    # A fit is many short jobs, so several at once fill the cores that one leaves idle.
    with ThreadPoolExecutor(WEEKS_AT_ONCE) as pool:
        results = list(pool.map(inheritable_thread_target(featured.sparkSession)(measured),
                                sorted(week for week, n in learnt.items() if n >= min_rows)))
    return featured.sparkSession.createDataFrame(results, BACKTEST)

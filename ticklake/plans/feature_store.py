"""The training table kept up to date: each delivery of trades rewrites only the days it changes.

A new trade changes the features of up to 10 later rows of its symbol and the
labels of up to 5 earlier ones.  How many trades each symbol has per day is kept
in a small table.  It tells which days hold those rows, and which hold the
neighbours they are computed from; other days are neither read nor written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake import schemas
from ticklake.operators import features as FT
from ticklake.session import ensure_checkpoint_dir
from ticklake.streaming import common as C

ORDER = ("event_time", "partition", "offset")
GIVEN = "partition int, offset bigint, symbol string, event_time timestamp, trade_date date, price double, " \
        "quantity double, notional_value double, side_numeric double, delivered_on date"
GIVEN_COLUMNS = tuple(column.split()[0] for column in GIVEN.split(", "))
COMPUTED = tuple(c for c in schemas.MODEL_INPUTS if c not in GIVEN_COLUMNS) + ("label",)
ROWS = f"{GIVEN}, {', '.join(f'{c} double' for c in COMPUTED)}, updated_on date"
DAYS = "symbol string, trade_date date, n bigint, delivery bigint"


def _within(flag: str, after: int, before: int) -> Column:
    """Whether a symbol's day holds rows up to ``after`` rows behind a flagged day, or ``before`` rows ahead of one."""
    forward, backward = (Window.partitionBy("symbol").orderBy(o).rowsBetween(Window.unboundedPreceding, 0)
                         for o in (F.asc("trade_date"), F.desc("trade_date")))
    last = F.last(F.when(F.col(flag), F.col("_upto")), ignorenulls=True).over(forward)
    following = F.last(F.when(F.col(flag), F.col("_upto") - F.col("n")), ignorenulls=True).over(backward)
    return F.coalesce(F.col("_upto") - F.col("n") < last + after, F.lit(False)) | F.coalesce(
        F.col("_upto") > following - before, F.lit(False))


class FeatureStore:
    """The training table under ``root``, built from numbered deliveries.

    A delivery writes the days it changes to a folder of its own,
    ``rows/delivery=N/trade_date=D``, and then the table of days, which says
    where each day's newest rows lie.  Nothing is changed in place: readers see
    a delivery wholly or not at all, and one that stopped half-way is redone.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        ensure_checkpoint_dir(spark)

    def _days(self) -> DataFrame:
        newest = C.newest_snapshot(self.spark, f"{self.root}/days")
        if newest is None:
            return self.spark.createDataFrame([], DAYS)
        return self.spark.read.schema(DAYS).parquet(f"{self.root}/days/upto={newest}")

    def _rows(self, days: DataFrame) -> DataFrame:
        """Stored rows of the days in a table of days, from their newest folders alone."""
        found = days.where("delivery IS NOT NULL").select("trade_date", "delivery").distinct().collect()  # one per day
        paths = [f"{self.root}/rows/delivery={r['delivery']}/trade_date={r['trade_date']}" for r in found]
        if not paths:
            return self.spark.createDataFrame([], ROWS)
        return self.spark.read.schema(ROWS).option("basePath", f"{self.root}/rows").parquet(*paths)

    def deliver(self, number: int, trades: DataFrame) -> None:
        """Take in the trades of one delivery; does nothing if that or a later one was taken in before.

        ``trades`` are trade-table rows with ``delivered_on``, the date they
        arrived.  Those with a NULL symbol are left out.
        """
        newest = C.newest_snapshot(self.spark, f"{self.root}/days")
        if newest is not None and number <= newest:
            return
        new = FT.with_side_numeric(trades.where(F.col("symbol").isNotNull())).select(*GIVEN_COLUMNS)
        added = new.groupBy("symbol", "trade_date").agg(F.count(F.lit(1)).alias("added"))
        upto = F.sum("n").over(Window.partitionBy("symbol").orderBy("trade_date"))
        days = (
            self._days().join(added, ["symbol", "trade_date"], "full")
            .withColumn("n", F.coalesce("n", F.lit(0)) + F.coalesce("added", F.lit(0)))
            .withColumns({"_upto": upto, "_new": F.col("added").isNotNull()})
            .withColumn("_changed", _within("_new", FT.LOOKBACK, FT.LOOKAHEAD))
            .withColumn("_read", _within("_changed", FT.LOOKAHEAD, FT.LOOKBACK))
            .withColumn("_rewritten", F.max("_changed").over(Window.partitionBy("trade_date")))
            .checkpoint()
        )
        place = ["symbol", "trade_date"]
        stored = self._rows(days.where("_read OR _rewritten")).join(
            days.select(*place, "_changed", "_read", "_rewritten"), place)
        series = stored.where("_read").select(*GIVEN_COLUMNS, "_changed").unionByName(new.withColumn("_changed", F.lit(True)))
        newest_part = lambda w: {"updated_on": F.max("delivered_on").over(w.rowsBetween(-FT.LOOKBACK, FT.LOOKAHEAD))}
        computed = FT.add_series_features(series, ORDER, skew_safe=True, more=newest_part).where("_changed")
        columns = [*GIVEN_COLUMNS, *COMPUTED, "updated_on"]
        rows = computed.select(*columns).unionByName(stored.where("_rewritten AND NOT _changed").select(*columns))
        rows.hint("rebalance", "trade_date").write.mode("overwrite").partitionBy("trade_date").parquet(
            f"{self.root}/rows/delivery={number}")
        days.select(*place, "n", F.when(F.col("_rewritten"), F.lit(number)).otherwise(F.col("delivery")).cast("long").alias("delivery")
                    ).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/days/upto={number}")

    def table(self) -> DataFrame:
        """The training table: complete rows, with the date of the last delivery that changed what they come from."""
        return self._rows(self._days()).where(FT.train_ok(schemas.MODEL_INPUTS)).select(
            "partition", "offset", "symbol", "event_time", *schemas.MODEL_INPUTS[:12], "side_numeric", "label", "updated_on")

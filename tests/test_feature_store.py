"""The training table after any deliveries equals one built from all trades at once."""

from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ticklake import schemas
from ticklake.functions import timefmt as TF
from ticklake.operators import features as FT
from ticklake.plans import feature_store, ingest


@pytest.fixture(scope="module")
def trades(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.01/market_events.parquet")
    arrived = raw.groupBy("partition", "offset").agg(
        F.first("value").alias("value"), TF.utc_date(F.first("timestamp")).alias("delivered_on"))
    found = ingest.trades_of(ingest.classify(arrived), "delivered_on")
    return found.where("delivered_on BETWEEN '2025-06-04' AND '2025-06-09'").persist()


def rebuilt(trades):
    """All rows computed at once, by plain windows."""
    near = Window.partitionBy("symbol").orderBy(*feature_store.ORDER).rowsBetween(-10, 5)
    series = FT.with_side_numeric(trades.where("symbol IS NOT NULL")).withColumn("updated_on", F.max("delivered_on").over(near))
    return FT.add_series_features(series, feature_store.ORDER).where(FT.train_ok(schemas.MODEL_INPUTS))


def same(store, trades):
    got = store.table()
    rounded = lambda df: df.select(*[F.round(c, 6).alias(c) if c == "volatility_5" else c for c in got.columns])
    got, expected = rounded(got), rounded(rebuilt(trades))
    return got.count() == expected.count() and got.exceptAll(expected).isEmpty()


def test_deliveries_equal_a_rebuild(spark, trades, scratch):
    store = feature_store.FeatureStore(spark, scratch)
    assert store.table().count() == 0
    days = sorted(r[0] for r in trades.select("delivered_on").distinct().collect())
    for n, day in enumerate(days):
        store.deliver(n, trades.where(F.col("delivered_on") == F.lit(day)))
    assert same(store, trades)
    places = {r["trade_date"]: r["delivery"] for r in store._days().collect()}
    assert places[date(2025, 6, 4)] < len(days) - 1  # the last delivery left the first days alone
    before = store.table().collect()
    store.deliver(len(days) - 1, trades)  # a repeated delivery
    assert store.table().collect() == before


def test_sparse_symbols_reach_over_many_days(spark, trades, scratch):
    """Late trades of a symbol with one trade a day change rows of up to ten days later."""
    few = trades.where("symbol = 'BTC-USD'").limit(40).withColumn(
        "_n", F.row_number().over(Window.orderBy("event_time", "partition", "offset"))).withColumn(
        "trade_date", F.expr("date_add(DATE'2025-01-01', _n)")).withColumn("event_time", F.col("trade_date").cast("timestamp"))
    few = few.withColumn("delivered_on", F.when(F.col("_n") == 20, F.lit("2025-03-02")).otherwise(F.lit("2025-03-01")).cast("date")).checkpoint()
    store = feature_store.FeatureStore(spark, scratch)
    store.deliver(1, few.where("_n <> 20"))
    store.deliver(2, few.where("_n = 20"))
    assert same(store, few)
    changed = [r["trade_date"] for r in store._days().where("delivery = 2").orderBy("trade_date").collect()]
    assert (changed[0], changed[-1]) == (date(2025, 1, 16), date(2025, 1, 31))

"""Ranks, lookup parameters and the two market signals against plain statements."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ticklake.operators import lookups
from ticklake.plans import ingest


def test_global_rank_matches_sorted_order(spark):
    rng = np.random.default_rng(7)
    # Made-up ids with repeats in the leading characters and odd spellings.
    ids = [f"{int(x):06d}#{s}" for x, s in zip(rng.integers(0, 5000, 3000), rng.choice(["a", "B", "é", "-", "z"], 3000))]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(ids)], "n long, trade_id string").repartition(7)
    ranked = lookups.global_rank(df, [F.col("trade_id").asc(), F.col("n").asc()]).toPandas()
    expected = sorted(zip(ids, range(len(ids))), key=lambda t: (t[0].encode(), t[1]))
    got = ranked.sort_values("rank")
    assert list(got["rank"]) == list(range(1, len(ids) + 1))
    assert list(zip(got.trade_id, got.n)) == expected


def test_limit_parameter_is_checked(spark, sf001):
    stored = spark.read.parquet(f"{sf001}/market_trades.parquet")
    for bad in (0, 1001, -3, 2.5, True):
        with pytest.raises(ValueError):
            lookups.limit_trades(stored, bad)
    assert lookups.limit_trades(stored, 7).count() == 7


def test_latest_predictions_for_one_symbol(spark, sf001):
    stored = spark.read.parquet(f"{sf001}/price_predictions.parquet")
    symbol = stored.groupBy("symbol").count().orderBy(F.desc("count")).first().symbol
    one = lookups.latest_predictions(stored, symbol)
    assert one.select("symbol").distinct().count() == 1
    every = lookups.latest_predictions(stored).filter(F.col("symbol") == symbol)
    assert one.exceptAll(every).count() == 0 and every.exceptAll(one).count() == 0
    assert lookups.latest_predictions(stored, "NO-SUCH").count() == 0


@pytest.fixture(scope="module")
def topic_trades(spark, data_root):
    return ingest.topic_trades(spark.read.parquet(f"{data_root}/sf0.01/market_events.parquet")).toPandas()

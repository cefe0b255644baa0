"""Series features: the 12-tick example, plain vs hot-symbol plan, and a pandas statement."""

import math
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from ticklake import schemas
from ticklake.operators import features as FT
from ticklake.operators import history

FEATURES = ["price_lag_1", "price_lag_3", "price_lag_5", "price_change_1", "price_change_3",
            "rolling_avg_5", "rolling_avg_10", "rolling_vol_5", "volatility_5", "label"]


def _stored_rows(prices, symbol="BTC-USD", start=datetime(2024, 1, 1)):
    rows = []
    for i, p in enumerate(prices):
        ts = (start + timedelta(seconds=i)).strftime("%Y-%m-%dT%H:%M:%S.%f") + "Z"
        q = float(i + 1)
        rows.append((f"{ts}#kraken#{i:04d}", f"{symbol}#2024-01-01", "kraken", symbol, "buy" if i % 2 else "sell",
                     repr(float(p)), repr(q), repr(round(p * q, 2)), ts))
    return rows


def test_twelve_tick_example(spark):
    stored = spark.createDataFrame(_stored_rows([100 + i for i in range(12)]), schemas.STORED_TRADE)
    table = history.feature_table(stored).orderBy("event_time").collect()
    assert len(table) == 2
    first = table[0]
    assert (first.price, first.price_lag_1, first.price_lag_3, first.price_lag_5, first.label) == (105, 104, 102, 100, 110)
    assert first.price_change_1 == pytest.approx(1 / 104) and first.price_change_3 == pytest.approx(3 / 102)
    assert (first.rolling_avg_5, first.rolling_avg_10, first.rolling_vol_5) == (102.5, 102.5, 21.0)
    assert first.volatility_5 == pytest.approx(1.870829, abs=1e-6)
    assert table[1].rolling_avg_10 == 103.0 and table[1].label == 111


def test_zero_and_nan_prices(spark):
    prices = [100, 0, 101, 102, float("nan"), 103, 104, 105, 106, 107, 108, 109, 110, 111, 112, 113, 114, 115, 116, 117]
    stored = spark.createDataFrame(_stored_rows(prices), schemas.STORED_TRADE)
    rows = {r.price_lag_1: r for r in history.featured_trades(stored).collect() if r.price_lag_1 is not None and not math.isnan(r.price_lag_1)}
    assert rows[0.0].price_change_1 is None
    nan_row = [r for r in history.featured_trades(stored).collect() if r.price_lag_1 is not None and math.isnan(r.price_lag_1)][0]
    assert math.isnan(nan_row.price_change_1) and math.isnan(nan_row.rolling_avg_5)


def _pandas_features(series: pd.DataFrame) -> pd.DataFrame:
    out = []
    for _, g in series.sort_values(["symbol", "event_time", "trade_id"]).groupby("symbol", sort=False):
        g = g.copy()
        p, q = g["price"], g["quantity"]
        for k in (1, 3, 5):
            g[f"price_lag_{k}"] = p.shift(k)
        for k in (1, 3):
            lag = g[f"price_lag_{k}"]
            with np.errstate(divide="ignore", invalid="ignore"):
                g[f"price_change_{k}"] = np.where(lag == 0, np.nan, (p - lag) / lag)
        # numpy reductions carry NaN through, as a frame holding a NaN must.
        g["rolling_avg_5"] = p.rolling(6, min_periods=1).apply(np.mean, raw=True)
        g["rolling_avg_10"] = p.rolling(11, min_periods=1).apply(np.mean, raw=True)
        g["rolling_vol_5"] = q.rolling(6, min_periods=1).apply(np.sum, raw=True)
        g["volatility_5"] = p.rolling(6, min_periods=2).apply(lambda x: np.std(x, ddof=1), raw=True)
        g["label"] = p.shift(-5)
        out.append(g)
    return pd.concat(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_features_match_pandas(spark, data_root, folder):
    stored = spark.read.parquet(f"{data_root}/{folder}/market_trades.parquet")
    series = history.trade_series(stored).select("trade_id", "symbol", "event_time", "price", "quantity").toPandas()
    expected = _pandas_features(series).set_index("trade_id")
    got = history.featured_trades(stored).select("trade_id", *FEATURES).toPandas().set_index("trade_id")
    assert len(got) == len(expected)
    got = got.loc[expected.index]
    for col in FEATURES:
        a, b = got[col].to_numpy(dtype=float), expected[col].to_numpy(dtype=float)
        assert np.allclose(a, b, rtol=1e-9, atol=1e-9, equal_nan=True), col


def test_hot_symbol_plan_equals_plain(spark, sf001):
    stored = spark.read.parquet(f"{sf001}/market_trades.parquet")
    series = history.trade_series(stored)
    plain = FT.add_series_features(series, history.TRADE_ORDER).select("trade_id", *FEATURES)
    blocked = FT.add_series_features(series, history.TRADE_ORDER, skew_safe=True, block_rows=17, bucket_seconds=600)
    blocked = blocked.select("trade_id", *FEATURES)
    assert plain.exceptAll(blocked).count() == 0 and blocked.exceptAll(plain).count() == 0


def test_blocks_of_uneven_series_equal_plain(spark):
    """Made-up series: crowded and empty minutes, rows without a time or a symbol, and a short series."""
    draw = np.random.default_rng(5)
    rows = []
    for symbol, n in (("A", 400), (None, 90), ("B", 7)):
        minutes = np.cumsum(draw.choice([0, 0, 0, 0, 0, 0, 1, 1, 50], n))
        rows += [(symbol, None if i < 12 else datetime(2024, 1, 1) + timedelta(minutes=int(m)), i, float(draw.integers(1, 99)), 1.0)
                 for i, m in enumerate(minutes)]
    series = spark.createDataFrame(rows, "symbol string, event_time timestamp, at int, price double, quantity double")
    plain = FT.add_series_features(series, ("event_time", "at"))
    for block_rows in (16, 40, 1000):
        blocked = FT.add_series_features(series, ("event_time", "at"), skew_safe=True, block_rows=block_rows)
        assert blocked.columns == plain.columns
        assert plain.exceptAll(blocked).isEmpty() and blocked.exceptAll(plain).isEmpty()


def test_hot_symbols_are_cut_without_sorting_them_for_a_join(spark):
    series = spark.range(100).selectExpr(
        "'A' AS symbol", "timestamp_seconds(id) AS event_time", "id AS at", "1D AS price", "1D AS quantity")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large tables
    try:
        featured = FT.add_series_features(series, ("event_time", "at"), skew_safe=True)
        assert "SortMergeJoin" not in featured._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_feature_table_row_law(spark):
    stored = spark.createDataFrame(_stored_rows([100 + (i % 7) for i in range(40)], "A") + _stored_rows([50 + i for i in range(8)], "B"), schemas.STORED_TRADE)
    counts = {r.symbol: r["count"] for r in history.feature_table(stored).groupBy("symbol").count().collect()}
    assert counts == {"A": 30}

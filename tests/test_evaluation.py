"""Prediction accuracy equals a plain loop; a week's model knows nothing of later trades."""

import math
from bisect import bisect_right
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ticklake import schemas
from ticklake.functions import timefmt as TF
from ticklake.operators import history
from ticklake.plans import evaluation
from ticklake.plans import model as M
from ticklake.sources import tables


def _number(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return math.nan


def _sign(x):
    return (x > 0) - (x < 0)


def _plain_accuracy(predictions, trades):
    series = defaultdict(list)
    for t in sorted(trades, key=lambda t: (t["event_time"], t["trade_id"])):
        series[t["symbol"]].append((t["event_time"], t["price"]))
    out = defaultdict(lambda: [0, 0, 0.0, 0.0, 0])
    for p in predictions:
        row = out[p["symbol"]]
        row[0] += 1
        known = series[p["symbol"]]
        if p["at"] is None:
            continue
        place = bisect_right([t for t, _ in known], p["at"]) + 4
        if place >= len(known):
            continue
        current, predicted, actual = _number(p["current_price"]), _number(p["predicted_price"]), known[place][1]
        if not all(map(math.isfinite, (current, predicted, actual))):
            continue
        row[1] += 1
        row[2] += abs(predicted - actual)
        row[3] += abs(current - actual)
        row[4] += _sign(predicted - current) == _sign(actual - current)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_accuracy_equals_plain_loop(spark, data_root, folder):
    predictions = tables.price_predictions(spark, f"{data_root}/{folder}")
    stored = tables.market_trades(spark, f"{data_root}/{folder}")
    # Half of the predictions fall on the very moment of a trade, so that ties count.
    ties = stored.where("symbol IS NOT NULL").select(
        "symbol", F.lit("").alias("predicted_at"), F.col("price").alias("current_price"),
        F.lit("1.5").alias("predicted_price"), F.lit("5").alias("predicted_in_minutes"), "exchange", "timestamp")
    predictions = predictions.unionByName(ties)
    expected = _plain_accuracy(
        [r.asDict() for r in predictions.withColumn("at", TF.parse_event_time(F.col("timestamp"))).collect()],
        history.trade_series(stored).collect())
    got = evaluation.prediction_accuracy(predictions, stored).collect()
    assert len(got) == len(expected)
    for r in got:
        n, evaluated, error, unchanged, hits = expected[r["symbol"]]
        assert (r["prediction_count"], r["evaluated_count"], r["direction_hits"]) == (n, evaluated, hits)
        assert r["mean_abs_error"] == (pytest.approx(error / evaluated) if evaluated else None)
        assert r["last_price_error"] == (pytest.approx(unchanged / evaluated) if evaluated else None)


def _weeks_of_trades(spark, weeks, last_week_price=None):
    """A slow wave of prices, one trade every 20 minutes; made up for the test."""
    rows = []
    for i in range(weeks * 504):
        at = datetime(2025, 6, 2) + timedelta(minutes=20 * i)
        price = 100 + 10 * math.sin(i / 40) + (i * 7919 % 13) / 10
        if last_week_price is not None and i >= (weeks - 1) * 504:
            price = last_week_price
        rows.append((f"{i:06d}", "p", "kraken", "X-USD", "buy" if i % 3 else "sell", str(price), "1.0", str(price),
                     at.strftime("%Y-%m-%dT%H:%M:%SZ")))
    return history.featured_trades(spark.createDataFrame(rows, schemas.STORED_TRADE)).persist()


def test_later_trades_leave_earlier_weeks_unchanged(spark):
    small = M.GbtParams(max_iter=5, max_depth=3)
    rows = evaluation.walk_forward(_weeks_of_trades(spark, 4), small, min_rows=494).collect()
    assert [r["week_start"] for r in rows] == [date(2025, 6, 9), date(2025, 6, 16), date(2025, 6, 23)]
    # The first 5 trades lack inputs; the last 5 before a week wait for a price of that week.
    assert [r["training_rows"] for r in rows] == [504 * n - 10 for n in (1, 2, 3)]
    assert [r["test_rows"] for r in rows] == [504, 504, 499]
    assert all(r["mae"] <= r["rmse"] and r["last_price_mae"] <= r["last_price_rmse"] for r in rows)
    changed = evaluation.walk_forward(_weeks_of_trades(spark, 4, last_week_price=500.0), small, min_rows=494).collect()
    assert changed[0] == rows[0]
    assert changed[1]["training_rows"] == rows[1]["training_rows"]
    assert changed[2]["rmse"] > 10 * rows[2]["rmse"]


def test_too_little_history_gives_no_weeks(spark):
    assert evaluation.walk_forward(_weeks_of_trades(spark, 1)).count() == 0

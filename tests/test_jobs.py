"""Jobs over a folder of tables keep their rules end to end."""

import pytest
from pyspark.sql import functions as F

from ticklake import jobs
from ticklake.operators import feeds, upsert
from ticklake.plans import model as M
from ticklake.plans import training


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


def test_event_stream_gives_each_record_once(spark, tables):
    raw = spark.read.parquet(f"{tables}/market_events.parquet")
    got = jobs.read_event_stream(spark, tables)
    assert got.count() == got.select("partition", "offset").distinct().count() == raw.select("partition", "offset").distinct().count()


def test_keys_and_dropped_times(spark, tables):
    timed = jobs.parse_event_time(spark, tables).collect()
    kept = {(r["partition"], r["offset"]): r["event_time"] for r in timed if r["event_time"] is not None}
    assert {(r["partition"], r["offset"]): r["event_time"] for r in jobs.drop_bad_times(spark, tables).collect()} == kept
    assert len(kept) < len(timed)
    for r in jobs.partition_key(spark, tables).collect():
        assert r["trade_date"] == kept[r["partition"], r["offset"]].date()
        assert r["trade_partition"] == (None if r["symbol"] is None else f"{r['symbol']}#{r['trade_date']}")


def test_frames_summary_adds_up(spark, tables):
    trades = jobs.frames_to_trades(spark, tables).where("symbol IS NOT NULL").groupBy("symbol", "trade_date").agg(
        F.count("*").alias("n"), F.max("price").alias("high"))
    found = jobs.frames_daily_summary(spark, tables).join(trades, ["symbol", "trade_date"])
    assert found.count() == trades.count() and found.where("trade_count <> n OR high_price <> high").count() == 0


def test_each_refit_is_a_new_version(spark, tables, scratch, monkeypatch):
    small = M.GbtParams(max_iter=2, max_depth=2)
    fit = training.train_and_publish
    monkeypatch.setattr(training, "train_and_publish", lambda stored, registry, params: fit(stored, registry, small))
    monkeypatch.setattr(jobs, "shared_root", lambda spark: scratch)
    rows = [jobs.retrain_model(spark, tables).first() for _ in range(2)]
    versions = jobs._registry(spark, tables).versions()
    assert versions == [r["version"] for r in rows] and len(set(versions)) == 2 and rows[0]["rmse"] == rows[1]["rmse"]


def test_long_ids_and_times_with_an_exponent(spark):
    """Ids of 40 digits stay apart, and numbers are written in plain digits; made up for the test."""
    ids = ["1" * 39 + "2", "1" * 39 + "3", "1.7e1", "17"]
    rows = [(0, i, None, f'{{"id": {v}}}') for i, v in enumerate(ids)]
    got = upsert.upsert_by_id(spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, value string"))
    assert {r["id_json"] for r in got.collect()} == {ids[0], ids[1], "17"}
    frame = '{"data": {"o": {"s": "BTCUSDT", "S": "SELL", "p": "1", "q": "2", "T": %s}}}'
    sent = ["1.7e12", "1700000000000", '"1.7E12"']
    frames = spark.createDataFrame([(i, "binance", None, frame % t) for i, t in enumerate(sent)],
                                   "frame_id long, venue string, received_at timestamp, payload string")
    times = [r["timestamp"] for r in feeds.normalize_venue(frames, "binance").orderBy("frame_id").collect()]
    assert times == ["1700000000000", "1700000000000", "1.7E12"]

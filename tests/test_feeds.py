"""Venue frame normalisation: hand-written frames, laws, and the plain-Python rules on real frames."""

import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ticklake.operators import feeds
from ticklake.plans import ingest
from tests import plain_rules

FRAMES = [
    (1, "binance", '{"data":{"o":{"s":"BTCUSDT","S":"SELL","p":"42000.50","q":"0.25","T":1704067200987}}}'),
    (2, "bybit", '{"topic":"liquidation.BTCUSDT","data":{"symbol":"BTCUSDT","side":"Buy","price":"42001","size":"0.5","updatedTime":1704067201000}}'),
    (3, "okx", '{"arg":{"channel":"liquidation-orders"},"data":[{"instId":"BTC-USDT-SWAP","details":[{"side":"buy","bkPx":"41990","sz":"2","ts":"1704067202000"},{"side":"sell","bkPx":"41980","sz":"1","ts":"1704067202500"}]}]}'),
    (4, "kraken", '{"channel":"trade","data":[{"symbol":"BTC/USD","side":"buy","price":42002.5,"qty":0.1,"timestamp":"2024-01-01T00:00:03.123456Z"}]}'),
    (5, "coinbase", '{"channel":"market_trades","events":[{"trades":[{"product_id":"ETH-USD","side":"sell","price":"2300.25","size":"4","time":"2024-01-01T00:00:04.250Z"}]}]}'),
    # Edge cases, made up for the test.
    (10, "binance", "not json {"),
    (11, "binance", '{"data":{"x":1}}'),
    (12, "binance", '{"data":{"o":{"s":"ETHUSDT","S":"BUY","T":1704067200000}}}'),
    (13, "bybit", '{"topic":"orderbook.1.BTCUSDT","data":{"s":"BTCUSDT"}}'),
    (14, "bybit", '{"topic":"liquidation.X","data":{"symbol":"XUSDT","side":"Buy","size":"1","updatedTime":1}}'),
    (15, "okx", '{"event":"subscribe","arg":{"channel":"liquidation-orders"}}'),
    (16, "okx", '{"arg":{"channel":"books"},"data":[{"asks":[]}]}'),
    (17, "okx", '{"arg":{"channel":"liquidation-orders"},"data":[{"instId":"A","details":[{"side":"buy","bkPx":"abc","sz":"1"},{"side":"buy","bkPx":"2","sz":"1"}]},{"details":[{"bkPx":"1","sz":"1"}]}]}'),
    (18, "kraken", '{"method":"subscribe","result":{}}'),
    (19, "kraken", '{"channel":"status","data":[{"x":1}]}'),
    (20, "kraken", '[1,2,3]'),
    (21, "kraken", '{"channel":"trade","data":[{"symbol":"A/USD","side":"sell","price":null,"qty":1},{"symbol":"B/USD","side":"buy","price":"abc","qty":1},{"symbol":"C/USD","qty":1},{"symbol":"D/USD","side":"buy"}]}'),
    (22, "coinbase", '{"channel":"market_trades","events":{"trades":[]}}'),
    (23, "coinbase", '{"channel":"market_trades","events":[{"trades":"none"},{"trades":[{"product_id":"X-USD","side":"buy","price":"1"},{"side":"buy","price":"1","size":"1"}]}]}'),
    (24, "coinbase", '{"channel":"heartbeats","events":[{"current_time":"x"}]}'),
]


@pytest.fixture(scope="module")
def frames(spark):
    return spark.createDataFrame(FRAMES, "frame_id long, venue string, payload string").withColumn(
        "received_at", F.current_timestamp()
    )


def test_expected_events(frames):
    got = {(r.frame_id, r.outer_pos, r.inner_pos): r for r in feeds.unified_feed(frames).collect()}
    assert got[(1, 0, 0)].asDict() == dict(frame_id=1, outer_pos=0, inner_pos=0, kind="liquidation", exchange="binance",
                                          symbol="BTCUSDT", side="sell", price=42000.5, quantity=0.25, timestamp="1704067200987")
    assert got[(2, 0, 0)].side == "buy" and got[(2, 0, 0)].price == 42001.0
    assert got[(3, 0, 1)].price == 41980.0 and got[(3, 0, 1)].symbol == "BTC-USDT-SWAP"
    assert got[(4, 0, 0)].symbol == "BTC-USD" and got[(4, 0, 0)].kind == "trade"
    assert got[(5, 0, 0)].timestamp == "2024-01-01T00:00:04.250Z"
    # A missing price or size defaults to 0.0 on Binance, Kraken and Coinbase.
    assert got[(12, 0, 0)].price == 0.0 and got[(12, 0, 0)].quantity == 0.0
    assert got[(21, 0, 3)].price == 0.0
    assert got[(23, 1, 0)].quantity == 0.0
    assert got[(17, 0, 1)].price == 2.0
    for fid in (10, 11, 13, 14, 15, 16, 18, 19, 20, 22, 24):
        assert not [k for k in got if k[0] == fid], fid


def test_venue_case_kept(frames):
    binance = feeds.normalize_venue(frames, "binance").filter("frame_id = 1").first()
    assert binance.exchange == "Binance" and binance.side == "SELL"
    kraken = feeds.normalize_venue(frames, "kraken").filter("frame_id = 4").first()
    assert kraken.side == "BUY"


def test_rejects(frames):
    got = {(r.frame_id, r.outer_pos, r.inner_pos): r.reason for r in feeds.frame_rejects(frames).collect()}
    assert got == {
        (10, None, None): "invalid_json",
        (14, 0, 0): "missing_field",
        (17, 0, 0): "bad_number",
        (17, 1, 0): "missing_symbol",
        (21, 0, 0): "bad_number",
        (21, 0, 1): "bad_number",
        (21, 0, 2): "missing_side",
        (23, 1, 1): "missing_symbol",
    }


def test_feed_is_union_of_venues(frames):
    union = None
    for rule in feeds.VENUES:
        part = feeds.normalize_venue(frames, rule.venue)
        if "outer_pos" not in part.columns:
            part = part.withColumn("outer_pos", F.lit(0)).withColumn("inner_pos", F.lit(0))
        part = part.select("frame_id", "outer_pos", "inner_pos", F.lower("exchange").alias("exchange"), "symbol",
                           F.lower("side").alias("side"), "price", "quantity", "timestamp")
        union = part if union is None else union.unionByName(part)
    feed = feeds.unified_feed(frames).drop("kind")
    assert sorted(feed.collect()) == sorted(union.collect())


def _same(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float):
        return a == b or (math.isnan(a) and math.isnan(b))
    return a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_plain_rules_on_landed_frames(spark, data_root, folder):
    path = f"{data_root}/{folder}/exchange_frames.parquet"
    table = pq.read_table(path, columns=["frame_id", "venue", "payload"]).to_pylist()
    expected = [u for row in table for u in plain_rules.frame_units(row["frame_id"], row["venue"], row["payload"])]
    frames = spark.read.parquet(path)
    got = {(r.frame_id, r.outer_pos, r.inner_pos): r for r in feeds.frame_units(frames).collect()}
    assert len(got) == len(expected)
    for e in expected:
        r = got[(e["frame_id"], e["outer_pos"], e["inner_pos"])]
        assert r.reason == e["reason"], (e, r)
        if e["reason"] is None:
            for f in ("symbol", "side", "price", "quantity", "timestamp"):
                assert _same(getattr(r, f), e[f]), (f, e, r)


def test_no_unit_is_both_event_and_reject(spark, sf001):
    frames = spark.read.parquet(f"{sf001}/exchange_frames.parquet")
    keys = ["frame_id", "outer_pos", "inner_pos"]
    both = feeds.unified_feed(frames).select(*keys).intersect(feeds.frame_rejects(frames).select(*keys))
    assert both.count() == 0


def test_frames_to_trades_ids_distinct(spark, sf001):
    frames = spark.read.parquet(f"{sf001}/exchange_frames.parquet")
    trades = ingest.frames_to_trades(frames)
    assert trades.select("trade_id").distinct().count() == trades.count()
    assert trades.filter(F.col("event_time").isNull()).count() == 0


def test_stored_frame_trades_and_rejects(spark, sf001, scratch):
    frames = spark.read.parquet(f"{sf001}/exchange_frames.parquet")
    stored = ingest.store_frame_trades(spark, frames, f"{scratch}/t", f"{scratch}/r")
    direct = ingest.frames_to_trades(frames)
    assert stored.exceptAll(direct).count() == 0 and direct.exceptAll(stored).count() == 0
    rejects = spark.read.parquet(f"{scratch}/r")
    bad_times = ingest.frame_trades(frames).filter(F.col("reason").isNotNull()).count()
    assert rejects.count() == feeds.frame_rejects(frames).count() + bad_times
    again = ingest.store_frame_trades(spark, frames, f"{scratch}/t", f"{scratch}/r")
    assert again.count() == direct.count()

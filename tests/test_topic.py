"""Topic decode, rejects, encoding round trip, enrichment and ingest counts."""

import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ticklake import schemas
from ticklake.operators import enrich as E
from ticklake.plans import ingest
from ticklake.sources import topic
from tests import plain_rules


def _records(path):
    rows = pq.read_table(path, columns=["partition", "offset", "value"]).to_pylist()
    return {(r["partition"], r["offset"]): r["value"] for r in rows}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_matches_plain_rules(spark, data_root, folder):
    path = f"{data_root}/{folder}/market_events.parquet"
    records = _records(path)
    raw = spark.read.parquet(path)
    got = {(r.partition, r.offset): r for r in topic.decode(topic.distinct_records(raw)).collect()}
    assert len(got) == len(records)
    for pos, value in records.items():
        reason, ev = plain_rules.decode_value(value)
        r = got[pos]
        assert r.reason == reason, (value, r)
        if ev:
            for f in plain_rules.EVENT_FIELDS:
                a, b = getattr(r, f), ev[f]
                assert (a is None and b is None) or a == b or (isinstance(a, float) and math.isnan(a) and math.isnan(b)), (f, value, a, b)


def test_nan_tokens_and_kinds(spark):
    # Made-up topic values covering each JSON kind rule.
    values = [
        '{"exchange":"bybit","symbol":"X","side":"Buy","price":NaN,"quantity":Infinity,"timestamp":1704067200987}',
        '{"exchange":{"a":1},"price":"1.5","quantity":-Infinity,"timestamp":null}',
        '{"id":1,"type":"audit"}',
        "[1,2]",
        "heartbeat 1",
    ]
    df = spark.createDataFrame([(0, i, v.encode()) for i, v in enumerate(values)], "partition int, offset long, value binary")
    rows = {r.offset: r for r in topic.decode(df).collect()}
    assert rows[0].reason is None and math.isnan(rows[0].price) and rows[0].quantity == float("inf")
    assert rows[0].timestamp == "1704067200987"
    assert rows[1].reason is None and rows[1].exchange is None and rows[1].price is None and rows[1].quantity == float("-inf")
    assert [rows[i].reason for i in (2, 3, 4)] == ["no_event_fields", "not_object", "invalid_json"]


def test_encode_round_trip(spark):
    events = spark.createDataFrame(
        [("binance", "BTCUSDT", "sell", 42000.5, 0.25, "1704067200987"),
         ("kraken", "BTC-USD", None, 1e-05, 7920959.0, None),
         ("okx", "X-USDT-SWAP", "buy", 0.0003173, 12026096.0, "2024-01-01T00:00:03Z")],
        schemas.EVENT,
    )
    records = topic.encode(events).select(F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"), "key", "value", *schemas.EVENT_FIELDS)
    decoded = topic.decode(records.select("partition", "offset", F.col("value").cast("binary").alias("value")))
    back = sorted(tuple(r) for r in decoded.select(*schemas.EVENT_FIELDS).collect())
    assert back == sorted(tuple(r) for r in events.collect())
    keys = sorted(r.key.decode() for r in records.collect())
    assert keys == ["BTC-USD", "BTCUSDT", "X-USDT-SWAP"]


def test_time_parsing_cases(spark):
    cases = {
        "1704067200987": "2024-01-01 00:00:00.987000",
        "1704067200": "2024-01-01 00:00:00",
        "2024-01-01T00:00:07.179575Z": "2024-01-01 00:00:07.179575",
        "2024-01-01T00:00:07.179": "2024-01-01 00:00:07.179000",
        "2024-01-01T00:00:07": "2024-01-01 00:00:07",
        "2024-01-01T00:00:07.179575123Z": "2024-01-01 00:00:07.179575",
        "2024-01-01T00:00:07+02:00": "2023-12-31 22:00:07",
        "2024": None, "None": None, "": None, "2024-01-01T00:00:07123Z": None, "17040672009": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "timestamp string")
    got = {r.timestamp: r.t for r in E.with_event_time(df).select("timestamp", F.date_format("event_time", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("t")).collect()}
    for text, want in cases.items():
        want = None if want is None else (want if "." in want else want + ".000000")
        assert got[text] == want, text
    assert got[None] is None


def test_time_parsing_matches_plain_rules(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/market_events.parquet")
    rows = E.with_event_time(topic.decoded_events(topic.distinct_records(raw))).select("timestamp", "event_time").collect()
    for r in rows:
        want = plain_rules.parse_time(r.timestamp)
        assert r.event_time == want, r


def test_trade_ids_unique_sorted_repeatable(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/market_events.parquet")
    trades = ingest.topic_trades(raw).select("partition", "offset", "event_time", "trade_id")
    rows = trades.collect()
    assert len({r.trade_id for r in rows}) == len(rows)
    by_id = sorted(rows, key=lambda r: r.trade_id.encode())
    assert [r.event_time for r in by_id] == sorted(r.event_time for r in rows)
    again = {(r.partition, r.offset): r.trade_id for r in ingest.topic_trades(raw).collect()}
    assert all(again[(r.partition, r.offset)] == r.trade_id for r in rows)


def test_row_count_laws(spark, odd):
    raw = spark.read.parquet(f"{odd}/market_events.parquet")
    counts = {r.stage: r.row_count for r in ingest.row_counts(raw).collect()}
    assert counts["landed"] == raw.count()
    assert counts["records"] == raw.select("partition", "offset").distinct().count()
    assert counts["records"] == counts["decoded"] + counts["rejected"]
    assert counts["decoded"] == counts["bad_time"] + counts["written"]
    assert counts["written"] == ingest.topic_trades(raw).count()
    assert counts["rejected"] + counts["bad_time"] == ingest.ingest_rejects(raw).count()


def test_write_trades_idempotent(spark, odd, scratch):
    raw = spark.read.parquet(f"{odd}/market_events.parquet")
    first = ingest.write_trades(spark, raw, f"{scratch}/t", f"{scratch}/r")
    n = first.count()
    again = ingest.write_trades(spark, raw, f"{scratch}/t", f"{scratch}/r")
    assert again.count() == n
    assert again.select("partition", "offset").distinct().count() == n
    assert ingest.read_trade_table(spark, f"{scratch}/missing").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_iso_text_and_notional_match_python(spark, data_root, folder):
    from datetime import datetime, timezone
    from decimal import ROUND_HALF_UP, Decimal

    from ticklake.functions import timefmt as TF

    raw = spark.read.parquet(f"{data_root}/{folder}/market_events.parquet")
    decoded = topic.decoded_events(topic.distinct_records(raw).select("partition", "offset", "value"))
    rows = E.with_notional(decoded).select(
        "timestamp", TF.iso_millis(F.col("timestamp")).alias("iso"), "price", "quantity", "notional_value"
    ).collect()
    for r in rows:
        if r.timestamp is not None and len(r.timestamp) == 13 and r.timestamp.isdigit():
            ms = int(r.timestamp)
            want = datetime.fromtimestamp(ms // 1000, tz=timezone.utc).strftime("%Y-%m-%dT%H:%M:%S") + f".{ms % 1000:03d}"
        else:
            want = r.timestamp
        assert r.iso == want, r
        p, q = r.price, r.quantity
        if p is None or q is None:
            assert r.notional_value is None
        elif not (math.isfinite(p) and math.isfinite(q)):
            assert math.isnan(r.notional_value)
        else:
            exact = (Decimal(repr(p)) * Decimal(repr(q))).quantize(Decimal("0.01"), ROUND_HALF_UP)
            assert r.notional_value == float(exact), r

"""Streams equal their batch counterparts across batch boundaries and restarts."""

import os
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from ticklake.operators import upsert
from ticklake.sources import topic
from ticklake.streaming import upserts as SU


def _land(table: pa.Table, folder: str, parts: list[pa.Table], first: int = 0) -> None:
    """Write parts as files whose modification times increase, so a file stream takes them in order."""
    os.makedirs(folder, exist_ok=True)
    base = 1_700_000_000
    for i, part in enumerate(parts, start=first):
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(part, path)
        os.utime(path, (base + 10 * i, base + 10 * i))


def _split_topic(path: str, n: int) -> list[pa.Table]:
    table = pq.read_table(path)
    order = sorted(range(table.num_rows), key=lambda i: (table["offset"][i].as_py(), table["partition"][i].as_py()))
    table = table.take(order)
    size = -(-table.num_rows // n)
    parts = [table.slice(i * size, size) for i in range(n)]
    # A copy of some early records lands again in the last file.
    parts[-1] = pa.concat_tables([parts[-1], parts[0].slice(0, 25)])
    return parts


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_upsert_stream_equals_batch(spark, odd, scratch):
    table = pq.read_table(f"{odd}/keyed_messages.parquet")
    src, root = f"{scratch}/keyed", f"{scratch}/upsert"
    size = -(-table.num_rows // 4)
    _land(None, src, [table.slice(i * size, size) for i in range(4)])
    _run(SU.start_upsert(SU.keyed_stream(spark, src, max_files_per_trigger=1), root, available_now=True))
    got = SU.read_upserts(spark, root)
    want = upsert.upsert_by_id(spark.read.parquet(f"{odd}/keyed_messages.parquet"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert SU.read_upsert_rejects(spark, root).count() == upsert.upsert_rejects(spark.read.parquet(f"{odd}/keyed_messages.parquet")).count()


def _tick_topic(n=12):
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    rows = []
    for i in range(n):
        value = '{"exchange": "kraken", "symbol": "BTC-USD", "side": "BUY", "price": %s, "quantity": %s, "timestamp": "%s"}' % (
            float(100 + i), float(i + 1), (start + timedelta(seconds=i)).strftime("%Y-%m-%dT%H:%M:%SZ"))
        rows.append({"key": b"BTC-USD", "value": value.encode(), "topic": "exchange_events", "partition": 0, "offset": i,
                     "timestamp": start + timedelta(seconds=i, milliseconds=50), "timestampType": 0})
    return pa.Table.from_pylist(rows, schema=pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                                                        ("partition", pa.int32()), ("offset", pa.int64()),
                                                        ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())]))


def test_upsert_compaction_keeps_the_result(spark, odd, scratch):
    table = pq.read_table(f"{odd}/keyed_messages.parquet")
    src, root = f"{scratch}/keyed", f"{scratch}/upsert"
    size = -(-table.num_rows // 4)
    parts = [table.slice(i * size, size) for i in range(4)]
    _land(None, src, parts[:2])
    _run(SU.start_upsert(SU.keyed_stream(spark, src, max_files_per_trigger=1), root, available_now=True))
    first = SU.compact_upserts(spark, root)
    _land(None, src, parts[2:], first=2)
    _run(SU.start_upsert(SU.keyed_stream(spark, src, max_files_per_trigger=1), root, available_now=True))
    want = upsert.upsert_by_id(spark.read.parquet(f"{odd}/keyed_messages.parquet"))
    got = SU.read_upserts(spark, root)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert SU.compact_upserts(spark, root) > first
    got = SU.read_upserts(spark, root)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0

"""Keyed upsert: the worked example and the plain rules on the landed messages."""

import pyarrow.parquet as pq
import pytest

from ticklake.operators import upsert
from tests import plain_rules


def test_example(spark):
    # Made-up keyed messages, in order.
    values = ['{"id":1,"v":"a"}', '{"v":"b"}', "{oops", '{"id":1,"v":"c"}', '{"id":"1","v":"d"}', '{"id":null}', '{"ID":2}', '  {"id":1.0,"v":"e"}\n']
    rows = [(0, i, None, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, value string")
    got = {r.id_json: r.value for r in upsert.upsert_by_id(df).collect()}
    assert got == {"1": '  {"id":1.0,"v":"e"}\n', '"1"': '{"id":"1","v":"d"}'}
    rejects = sorted((r.offset, r.reason) for r in upsert.upsert_rejects(df).collect())
    assert rejects == [(1, "no_id"), (2, "invalid_json"), (5, "null_id"), (6, "no_id")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_plain_rules(spark, data_root, folder):
    path = f"{data_root}/{folder}/keyed_messages.parquet"
    rows = pq.read_table(path).to_pylist()
    latest, rejects = {}, {}
    for r in sorted(rows, key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        reason, key = plain_rules.upsert_reason(r["value"])
        if reason:
            rejects[(r["partition"], r["offset"])] = reason
        else:
            latest[key] = (r["partition"], r["offset"], r["value"])
    df = spark.read.parquet(path)
    got = {r.id_json: (r.partition, r.offset, r.value) for r in upsert.upsert_by_id(df).collect()}
    assert got == latest
    got_rejects = {(r.partition, r.offset): r.reason for r in upsert.upsert_rejects(df).collect()}
    assert got_rejects == rejects

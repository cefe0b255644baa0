"""Reads of the stored trade table: right results from the folders they need, and the loop from topic to report."""

import re
from datetime import timedelta

import pytest
from ticklake.plans import ingest
from ticklake.plans import model as M

SMALL = M.GbtParams(max_iter=5, max_depth=3)


@pytest.fixture(scope="module")
def table(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("trades"))
    some_days = spark.read.parquet(f"{sf001}/market_events.parquet").where("timestamp < '2025-06-11'")
    ingest.write_trades(spark, some_days, f"{root}/t", f"{root}/r")
    return f"{root}/t"


def _folder_filters(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"PartitionFilters: \[([^\]]*)\]", plan)


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_a_write_reads_only_the_days_it_touches(spark, table, monkeypatch):
    before = ingest.read_trade_table(spark, table).count()
    one_day = ingest.read_trade_table(spark, table).where("trade_date = DATE'2025-06-05'").checkpoint()
    joined = []
    join = type(one_day).join

    def spy(self, other, *args):
        joined.append(other)
        return join(self, other, *args)

    monkeypatch.setattr(type(one_day), "join", spy)
    ingest.write_trade_table(one_day, table)
    assert "trade_date" in _folder_filters(joined[-1])[0] and "2025-06-05" in str(_folder_filters(joined[-1]))
    assert ingest.read_trade_table(spark, table).count() == before


def _plain_overview(rows):
    rows = [r for r in rows if r["symbol"] is not None and r["price"] is not None and 0 < r["price"] < float("inf")]
    rows.sort(key=lambda r: (r["event_time"], r["partition"], r["offset"]))
    start = rows[-1]["event_time"] - timedelta(hours=24)
    out = {}
    for symbol in {r["symbol"] for r in rows}:
        own = [r for r in rows if r["symbol"] == symbol]
        recent = [r for r in own if r["event_time"] > start]
        ago = next((r["price"] for r in reversed(own) if r["event_time"] <= start), None)
        prices = [r["price"] for r in recent]
        out[symbol] = (own[-1]["price"], own[-1]["event_time"], ago, len(recent), max(prices, default=None),
                       min(prices, default=None),
                       round(sum(r["quantity"] or 0.0 for r in recent if r["quantity"] == r["quantity"]), 6))
    return out

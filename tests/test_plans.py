"""Physical plans keep the properties the jobs rely on at scale."""

import re

import pytest

from ticklake import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str) -> list[str]:
    return [line for line in plan.split("\n") if "FileScan" in line]


@pytest.fixture(scope="module")
def tables(sf001):
    return sf001


def test_latest_predictions_limits_each_group_before_the_shuffle(spark, tables):
    plan = _plan(jobs.latest_predictions(spark, tables))
    assert plan.count("WindowGroupLimit") == 2  # partial, then final


def test_limit_trades_is_an_ordered_limit(spark, tables):
    plan = _plan(jobs.limit_trades(spark, tables))
    assert "TakeOrderedAndProject" in plan
    assert "Sort [" not in plan.split("TakeOrderedAndProject")[1]


def test_symbol_filter_reaches_the_scan(spark, tables):
    scans = _scans(_plan(jobs.trades_by_symbol(spark, tables)))
    assert scans and "EqualTo(symbol,BTC-USD)" in scans[0]


def test_topic_reads_only_position_and_value(spark, tables):
    for job in (jobs.decode_events, jobs.row_counts, jobs.cross_venue_price_gap):
        for scan in _scans(_plan(job(spark, tables))):
            schema = re.search(r"ReadSchema: (struct<[^>]*>)", scan).group(1)
            assert schema == "struct<value:binary,partition:int,offset:bigint>", (job.__name__, schema)


def test_summary_aggregates_on_the_map_side(spark, tables):
    plan = _plan(jobs.daily_summary(spark, tables))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan and "partial_try_sum" in plan


def test_upsert_combines_before_the_shuffle(spark, tables):
    plan = _plan(jobs.upsert_by_id(spark, tables))
    assert "partial_max_by" in plan


def test_feed_has_no_keyed_shuffle(spark, tables):
    plan = _plan(jobs.unified_feed(spark, tables))
    assert "hashpartitioning" not in plan and "rangepartitioning" not in plan


def test_feature_windows_run_per_symbol_block(spark, tables):
    plan = _plan(jobs.feature_table(spark, tables))
    windows = [line for line in plan.split("\n") if re.search(r"\bWindow \[", line)]
    assert any("_block" in line for line in windows)

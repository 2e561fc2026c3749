"""Physical plans: filters reach the scan, only needed columns are read, no Python outside the fetch."""

import datetime as dt
import os

import pytest
from smogwatch.operators import repair
from smogwatch.plans import runs
from smogwatch.sources import store
from tests.fixtures import readings


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", ["threshold_alerts", "recent_readings", "daily_city_avg", "day_over_day",
                                  "missing_slots", "weekly_top_cities"])
def test_time_filter_is_pushed_to_the_scan(spark, tables, name):
    plan = _plan(getattr(runs, name)(spark, tables))
    pushed = [seg.split("], ", 1)[0] for seg in plan.split("PushedFilters: [")[1:]]
    assert any("timestamp_utc" in p for p in pushed)


def test_scan_reads_only_needed_columns(spark, tables):
    plan = _plan(runs.alert_gate(spark, tables))
    schema = plan.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert "ingest_seq" not in schema and "city" not in schema


@pytest.mark.parametrize("name", ["day_over_day", "dedup_readings", "route_responses", "current_snapshot",
                                  "backfill_outcomes", "stale_daily_avg", "duplicate_rows"])
def test_no_python_on_executors(spark, tables, name):
    plan = _plan(getattr(runs, name)(spark, tables))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_dedup_aggregates_partially_before_the_shuffle(spark, tables):
    plan = _plan(runs.dedup_readings(spark, tables))
    assert "partial_min" in plan


def test_store_reads_prune_days(spark):
    root = store.new_table("readings")
    store.store_readings(readings(spark), root)
    df = store.read_store(spark, root, since="2025-03-25", until="2025-03-26")
    days = {path.split("/date=", 1)[1].split("/", 1)[0] for path in df.inputFiles()}
    assert days == {"2025-03-25", "2025-03-26"}
    assert sorted(r["ingest_seq"] for r in df.collect()) == list(range(7, 19))


def test_repair_finds_repeats_in_the_shuffle_that_orders_rows_for_the_store(spark):
    corrected = readings(spark).selectExpr("*", "false AS changed", "timestamp_utc AS stored_utc")
    plan = _plan(repair.repair_status(corrected))
    assert plan.count("Exchange rangepartitioning") == 1 and "Exchange hashpartitioning" not in plan

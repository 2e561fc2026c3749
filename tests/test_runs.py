"""Bundled runs that have no reference SQL, checked against exact or brute-force answers."""

import json
import os

import duckdb
from pyspark.sql import functions as F

from smogwatch import schemas
from smogwatch.functions.payload import classify
from smogwatch.__main__ import main
from smogwatch.plans import runs
from smogwatch.sources import store
from tests.fixtures import readings


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("locations", "readings", "responses", "daily_avg"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def test_reporting_city_estimate_on_stored_readings(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    exact = dict(_duck(folder, "SELECT timezone('UTC', timestamp_utc)::DATE, count(DISTINCT city) FROM readings "
                               "WHERE timestamp_utc IS NOT NULL GROUP BY 1"))
    got = {r["date"]: r["cities"] for r in runs.approx_daily_reporting_cities(spark, folder).collect()}
    assert set(got) == set(exact)
    within = sum(1 for d, n in exact.items() if abs(got[d] - n) <= 0.05 * max(n, 1))
    assert within >= 0.95 * len(exact)
    assert all(got[d] == n for d, n in exact.items() if n < 100)


def test_append_keeps_stored_rows_and_numbers_new_ones(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    stored = runs._readings(spark, folder)
    top = stored.agg(F.max("ingest_seq")).first()[0]
    after = runs.readings_after_append(spark, folder)
    ok = runs.ingest_outcomes(spark, folder).where("outcome = 'ok'").count()
    assert after.count() == stored.count() + ok
    assert after.where(F.col("ingest_seq") <= top).exceptAll(stored).count() == 0
    new = after.where(F.col("ingest_seq") > top)
    assert new.count() == ok
    assert new.select("ingest_seq").distinct().count() == ok


def test_dashboard_refresh_returns_every_panel(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = {}
    for r in runs.dashboard_refresh(spark, folder).collect():
        got.setdefault(r["panel"], []).append(json.loads(r["row"]))
    assert len(got) == 11
    for panel in ("daily_trend", "reading_history", "day_over_day", "trend_table", "compare_cities", "list_cities"):
        assert len(got[panel]) == getattr(runs, panel)(spark, folder).count()
    trend = {str(r["date"]): r["avg_aqi"] for r in runs.daily_trend(spark, folder).collect()}
    assert {r["date"]: r["avg_aqi"] for r in got["daily_trend"]} == trend


def test_appended_rows_follow_landing_order(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    top = runs._readings(spark, folder).agg(F.max("ingest_seq")).first()[0]
    new = [tuple(r) for r in runs.readings_after_append(spark, folder).where(F.col("ingest_seq") > top)
           .orderBy("ingest_seq").select("city", "aqi", "timestamp_utc").collect()]
    landed = spark.read.parquet(f"{folder}/responses.parquet").select("*", F.col("_metadata.row_index").alias("_pos"))
    ok = classify(landed).where("outcome = 'ok'").orderBy("_pos").select("city", "aqi", "timestamp_utc")
    assert new == [tuple(r) for r in ok.collect()]


def test_command_line_runs_a_report(spark, data_dir, tmp_path):
    out = str(tmp_path / "bounds")
    assert main(["report", "date_bounds", "--tables", os.path.join(data_dir, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1


def test_command_line_jobs_exit_non_zero_on_failed_checks(spark):
    root, rollup_root = store.new_table("readings"), store.new_table("rollup")
    store.store_readings(readings(spark), root)
    assert main(["validate", "--store", root, "--as-of", "2025-03-26 10:30:00"]) == 1
    assert main(["refresh", "--store", root, "--rollup", rollup_root, "--day", "2025-03-26"]) == 0
    assert store.read_daily_avg_store(spark, rollup_root).count() == 7


def test_command_line_uses_the_current_time(spark):
    root, rollup_root = store.new_table("readings"), store.new_table("rollup")
    store.store_readings(readings(spark), root)
    assert main(["alert", "--store", root]) == 0
    assert main(["validate", "--store", root]) == 1
    assert main(["refresh", "--store", root, "--rollup", rollup_root]) == 0
    assert store.read_daily_avg_store(spark, rollup_root).count() == 0
    assert main(["alert", "--store", root, "--as-of", "2025-03-26 10:30:00"]) == 1


def test_command_line_polls_and_backfills_without_key(spark, tmp_path):
    places, landing, root = str(tmp_path / "locations"), str(tmp_path / "landing"), store.new_table("readings")
    spark.createDataFrame([("A", "A state", "Testland")], schemas.LOCATIONS).write.parquet(places)
    common = ["--store", root, "--locations", places, "--api-url", "http://localhost/city"]
    assert main(["poll", *common, "--landing", landing]) == 0
    assert main(["backfill", *common]) == 0
    assert store.read_store(spark, root).count() == 0

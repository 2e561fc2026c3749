"""Jobs that write: appends, keyed inserts, purges, day replacement, backfill and the nightly run."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from smogwatch import schemas
from smogwatch.plans import jobs
from smogwatch.sources import store
from smogwatch.sources.tables import read_readings
from tests.fixtures import AS_OF, BOUNDARY_ROWS, LOCATIONS, payload, readings, t


@pytest.fixture
def stored(spark):
    root = store.new_table("readings")
    store.store_readings(readings(spark), root)
    return root


def _seqs(spark, root):
    return sorted(r[0] for r in store.read_store(spark, root).select("ingest_seq").collect())


def _landed(spark, tmp_path, rows):
    """Land made-up responses as one Parquet folder."""
    path = str(tmp_path / "landed")
    spark.createDataFrame(rows, schemas.RESPONSES).coalesce(1).write.mode("overwrite").parquet(path)
    return path


def test_store_by_date_keeps_every_row(spark, stored):
    back = store.read_store(spark, stored)
    assert back.count() == len(BOUNDARY_ROWS)
    assert sorted(back.collect()) == sorted(readings(spark).collect())
    parts = store.store_readings(readings(spark), store.new_table("again"))
    assert parts.agg(F.sum("rows")).first()[0] == len(BOUNDARY_ROWS)


def test_append_assigns_increasing_seq_in_landing_order(spark, stored, tmp_path):
    rows = [(30 + i, "Z", t("2025-03-26 10:00:05"), 200, payload(str(i)), None) for i in range(5)]
    rows.insert(2, (99, "Z", t("2025-03-26 10:00:05"), 429, "busy", None))
    landed = _landed(spark, tmp_path, rows)
    added = jobs.append_readings(spark, landed, stored).orderBy("ingest_seq").collect()
    assert [r["aqi"] for r in added] == [0, 1, 2, 3, 4]
    assert min(r["ingest_seq"] for r in added) > 18
    again = jobs.append_readings(spark, landed, stored)
    assert again.count() == 5
    seqs = _seqs(spark, stored)
    assert len(seqs) == len(set(seqs)) == 28


def test_insert_if_absent_is_idempotent(spark, stored, tmp_path):
    landed = _landed(spark, tmp_path, [
        (1, "A", t("2025-03-26 09:30:00"), 200, payload("1"), None),  # key already stored
        (3, "Y", t("2025-03-26 10:00:00"), 200, payload("7"), None),
        (2, "Y", t("2025-03-26 10:00:00"), 200, payload("8"), None),  # same key, smaller request id
        (4, "Y", t("2025-03-26 11:00:00"), 500, None, None),
    ])
    first = jobs.insert_if_absent(spark, landed, stored).collect()
    assert [(r["city"], r["aqi"]) for r in first] == [("Y", 8)]
    assert jobs.insert_if_absent(spark, landed, stored).count() == 0
    assert store.read_store(spark, stored).count() == 19


def test_purge_rewrites_only_duplicate_days(spark, stored):
    removed = jobs.purge_duplicates(spark, stored).first()["removed"]
    assert removed == 1
    after = store.read_store(spark, stored)
    assert sorted(r[0] for r in after.select("ingest_seq").collect()) == [i for i in range(1, 19) if i != 12]
    assert jobs.purge_duplicates(spark, stored).first()["removed"] == 0


def test_validate_and_clean_keeps_purge_when_strict_fails(spark, stored):
    with pytest.raises(jobs.CheckFailed):
        jobs.validate_and_clean(spark, stored, AS_OF, strict=True)
    after = store.read_store(spark, stored)
    assert after.count() == 17
    assert after.where("aqi < 0").count() == 1


@pytest.mark.parametrize("job", [jobs.purge_duplicates, lambda *args: jobs.validate_and_clean(*args, AS_OF, strict=False)])
def test_keys_are_grouped_in_as_many_partitions_as_the_rows_need(spark, stored, monkeypatch, job):
    plans, own = [], spark.conf.get("spark.sql.shuffle.partitions")

    def pin(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df.checkpoint()

    monkeypatch.setattr(jobs, "pin", pin)
    monkeypatch.setattr(store, "TASK_ROWS", 1, raising=False)
    job(spark, stored)
    assert re.search(r"hashpartitioning\(city#\d+, timestamp_utc#\d+, 18\)", plans[0])
    assert spark.conf.get("spark.sql.shuffle.partitions") == own


def test_refresh_replaces_one_day_and_clears_empty_days(spark, stored, tmp_path):
    rollup_root = store.new_table("rollup")
    stale = spark.createDataFrame(
        [("A", dt.date(2025, 3, 26), 1), ("A", dt.date(2025, 3, 26), 2), ("Q", dt.date(2025, 3, 1), 9),
         ("A", dt.date(2025, 3, 20), 5)],
        schemas.DAILY_AVG,
    )
    store.store_daily_avg(stale, rollup_root)
    jobs.refresh_daily_avg(spark, stored, rollup_root, "2025-03-26")
    jobs.refresh_daily_avg(spark, stored, rollup_root, "2025-03-20")  # no readings that day
    got = sorted(tuple(r) for r in store.read_daily_avg_store(spark, rollup_root).collect())
    assert ("Q", dt.date(2025, 3, 1), 9) in got
    assert ("A", dt.date(2025, 3, 26), 151) in got
    assert not [r for r in got if r[1] == dt.date(2025, 3, 20)]
    assert len([r for r in got if r[1] == dt.date(2025, 3, 26)]) == 7
    again = sorted(tuple(r) for r in (jobs.refresh_daily_avg(spark, stored, rollup_root, "2025-03-26") and
                                      store.read_daily_avg_store(spark, rollup_root)).collect())
    assert again == got


def test_backfill_twice_inserts_nothing_the_second_time(spark, stored, tmp_path):
    loc_path = str(tmp_path / "locations")
    spark.createDataFrame(LOCATIONS, schemas.LOCATIONS).coalesce(1).write.parquet(loc_path)
    landed = _landed(spark, tmp_path, [
        (1, "A", t("2025-03-26 10:00:03"), 200, payload("77"), None),
        (2, "B", t("2025-03-26 10:00:03"), 429, None, None),
        (3, "C", t("2025-03-26 10:00:03"), None, None, "timeout"),
    ])
    first = {(r["city"], r["outcome"]) for r in jobs.backfill(spark, loc_path, landed, stored, AS_OF).collect()}
    assert ("A", "inserted") in first and ("B", "http_error") in first and ("C", "error") in first
    assert ("F", "skipped") in first and ("D", "error") in first
    after_first = store.read_store(spark, stored)
    assert after_first.where("city = 'A' AND aqi = 77").count() == 12
    seqs = _seqs(spark, stored)
    assert len(seqs) == len(set(seqs))
    second = jobs.backfill(spark, loc_path, landed, stored, AS_OF).where("city = 'A'").collect()
    assert {r["outcome"] for r in second} == {"skipped"}
    assert store.read_store(spark, stored).count() == after_first.count()


def test_maintenance_runs_every_step(spark, stored, tmp_path):
    rollup_root = store.new_table("rollup")
    store.store_daily_avg(spark.createDataFrame([], schemas.DAILY_AVG), rollup_root)
    report = {r["check"]: (r["observed"], r["passed"]) for r in
              jobs.maintenance_day(spark, stored, rollup_root, AS_OF, strict=False).collect()}
    assert report == {"freshness": (8, True), "negative": (1, False), "duplicates": (1, True),
                      "rollup": (7, True), "breaches": (1, False)}
    assert dict((r["city"], r["avg_aqi"]) for r in store.read_daily_avg_store(spark, rollup_root).collect())["A"] == 150


def test_read_rejects_mismatched_schema(spark, tmp_path):
    path = str(tmp_path / "bad")
    spark.createDataFrame([(1, "A", "high", t("2025-03-26 10:00:00"))],
                          "ingest_seq long, city string, aqi string, timestamp_utc timestamp").write.parquet(path)
    with pytest.raises(ValueError):
        read_readings(spark, path)


def _locations(spark, tmp_path):
    path = str(tmp_path / "locations")
    spark.createDataFrame(LOCATIONS, schemas.LOCATIONS).coalesce(1).write.parquet(path)
    return path


def test_alert_gate_writes_messages_then_fails(spark, stored, tmp_path):
    out = str(tmp_path / "alerts")
    with pytest.raises(jobs.CheckFailed):
        jobs.alert_gate(spark, stored, AS_OF, alerts_path=out, strict=True)
    assert sorted(r["ingest_seq"] for r in spark.read.parquet(out).collect()) == [11, 12]
    assert jobs.alert_gate(spark, stored, AS_OF, threshold=500, strict=True).first()["breaches"] == 0


def test_ingest_then_alert_reads_the_updated_table(spark, stored, tmp_path):
    landed = _landed(spark, tmp_path, [(1, "Q", t("2025-03-26 10:10:00"), 200, payload("180"), None)])
    gate = jobs.ingest_and_alert(spark, landed, stored, AS_OF, strict=False).first()
    assert gate["breaches"] == 3 and gate["passed"] is False


def test_snapshot_strict_mode(spark, tmp_path):
    loc = _locations(spark, tmp_path)
    landed = _landed(spark, tmp_path, [(1, "A", t("2025-03-26 10:00:03"), None, None, "timeout")])
    with pytest.raises(jobs.CheckFailed):
        jobs.current_snapshot(spark, loc, landed, AS_OF, strict=True)
    snap = jobs.current_snapshot(spark, loc, landed, AS_OF, strict=False)
    assert snap.count() == len(LOCATIONS)


def test_quarantine_holds_no_credential(spark, tmp_path):
    # Made-up failure text with a fake credential.
    landed = _landed(spark, tmp_path, [(1, "A", t("2025-03-26 10:00:03"), None, None, "GET /v2?key=XYZ&x=1 failed"),
                                       (2, "B", t("2025-03-26 10:00:03"), 200, payload("5"), None)])
    out = str(tmp_path / "quarantine")
    jobs.quarantine_rejected(spark, landed, out)
    rows = spark.read.parquet(out).collect()
    assert [(r["request_id"], r["error"]) for r in rows] == [(1, "GET /v2?key=***&x=1 failed")]


def test_backfill_and_refresh_replaces_touched_days(spark, stored, tmp_path):
    loc = _locations(spark, tmp_path)
    landed = _landed(spark, tmp_path, [(1, "A", t("2025-03-26 10:00:03"), 200, payload("77"), None)])
    rollup_root = store.new_table("rollup")
    store.store_daily_avg(spark.createDataFrame([("A", dt.date(2025, 3, 25), 1), ("A", dt.date(2025, 3, 1), 9)],
                                                schemas.DAILY_AVG), rollup_root)
    fresh = {(r["city"], r["date"]): r["avg_aqi"] for r in
             jobs.backfill_and_refresh(spark, loc, landed, stored, rollup_root, AS_OF).collect()}
    # Slots 22:00 on the 25th to 09:00 on the 26th: A gets 77 in each missing slot.
    assert fresh[("A", dt.date(2025, 3, 25))] == round((100 + 77 * 2) / 3)
    stored_rollup = {(r["city"], r["date"]): r["avg_aqi"] for r in store.read_daily_avg_store(spark, rollup_root).collect()}
    assert stored_rollup[("A", dt.date(2025, 3, 1))] == 9
    assert stored_rollup[("A", dt.date(2025, 3, 25))] == fresh[("A", dt.date(2025, 3, 25))]


def test_rebuild_replaces_the_whole_rollup(spark, stored, tmp_path):
    rollup_root = store.new_table("rollup")
    store.store_daily_avg(spark.createDataFrame([("Z", dt.date(2024, 1, 1), 3)], schemas.DAILY_AVG), rollup_root)
    jobs.rebuild_daily_avg(spark, stored, rollup_root)
    got = store.read_daily_avg_store(spark, rollup_root)
    assert got.where("city = 'Z'").count() == 0
    assert got.count() == 16  # city-days of the boundary table


def test_store_rerun_replaces_days_and_keeps_the_old_ones_aside(spark, stored):
    store.store_readings(readings(spark, BOUNDARY_ROWS[:5]), stored)
    assert sorted(r[0] for r in store.read_store(spark, stored).select("ingest_seq").collect()) == [1, 2, 3, 4, 5]
    store.store_readings(readings(spark), stored)
    assert store.read_store(spark, stored).count() == len(BOUNDARY_ROWS)


def test_write_once_keeps_the_first_committed_result(spark, tmp_path):
    out = str(tmp_path / "batch_id=0")
    assert store.write_once(readings(spark, BOUNDARY_ROWS[:2]), out)
    assert not store.write_once(readings(spark), out)
    assert spark.read.parquet(out).count() == 2

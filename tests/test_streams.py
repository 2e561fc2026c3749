"""Streams over several landed files, a late row and a restart, against the batch answers."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from smogwatch import schemas
from smogwatch.operators import reports, rollup
from smogwatch.sources import store
from smogwatch.streaming import streams
from tests.fixtures import BOUNDARY_ROWS, payload, t

ARROW = {"bigint": pa.int64(), "string": pa.string(), "int": pa.int32(), "timestamp": pa.timestamp("us", tz="UTC")}


def _land(spark, folder, rows, schema, name):
    """Land one Parquet file ``<folder>/<name>.parquet`` holding made-up ``rows``."""
    os.makedirs(folder, exist_ok=True)
    arrow = pa.schema([pa.field(f.name, ARROW[f.dataType.simpleString()]) for f in schema.fields])
    cols = list(zip(*rows)) if rows else [[] for _ in schema.fields]
    table = pa.table({f.name: pa.array(list(c), type=arrow.field(f.name).type) for f, c in zip(schema.fields, cols)})
    pq.write_table(table, f"{folder}/{name}.parquet")


def _land_readings(spark, folder):
    # One file per day, oldest first, plus a late file with an old duplicate key.
    by_day = {}
    for r in BOUNDARY_ROWS:
        by_day.setdefault(r[3].date(), []).append(r)
    for i, day in enumerate(sorted(by_day)):
        _land(spark, folder, by_day[day], schemas.READINGS, f"f{i:02d}")
    late = [(19, "A", 90, t("2025-03-19 10:30:00")), (20, "H", 155, t("2025-03-19 11:00:00"))]
    _land(spark, folder, late, schemas.READINGS, "f99")
    return BOUNDARY_ROWS + late


def _run(df, out, ck):
    streams.run_to_log(df, out, ck, output_mode="append").awaitTermination()


def _current(spark, df, ck, key, day="date"):
    """The current result of an aggregating stream over everything landed so far."""
    table = store.new_table("current")
    streams.keep_current(df, table, key, str(ck), day, available_now=True).awaitTermination()
    return store.read_store(spark, table, df.schema)


def test_daily_trend_and_quality_match_batch(spark, tmp_path):
    src = str(tmp_path / "landed")
    all_rows = _land_readings(spark, src)
    stream = streams.landed_stream(spark, src, schemas.READINGS, max_files_per_trigger=1)
    trend = _current(spark, streams.stream_daily_trend(stream), tmp_path / "ck1", ["date"])
    got = {r["date"]: (r["readings"], r["avg_aqi"]) for r in trend.collect()}
    batch = spark.createDataFrame(all_rows, schemas.READINGS)
    want = {r["date"]: r["avg_aqi"] for r in reports.daily_trend(batch, "2025-03-26 10:30", days=30).collect()}
    assert {d: v[1] for d, v in got.items()} == want
    assert got[dt.date(2025, 3, 19)][0] == 5

    table = store.new_table("counts")
    streams.stream_quality_counts(stream, table, str(tmp_path / "ck2"), available_now=True).awaitTermination()
    q = {r["date"]: r for r in store.read_store(spark, table, streams.DAY_RESULT).collect()}
    assert {d: r["rows"] for d, r in q.items()} == {d: v[0] for d, v in got.items()}
    assert q[dt.date(2025, 3, 19)]["repeated_rows"] == 1
    assert q[dt.date(2025, 3, 26)]["repeated_rows"] == 1
    assert q[dt.date(2025, 3, 26)]["negative_rows"] == 1 and q[dt.date(2025, 3, 26)]["null_aqi_rows"] == 1


def test_alerts_survive_restart_without_repeats(spark, tmp_path):
    src = str(tmp_path / "landed")
    rows = _land_readings(spark, src)
    out, ck = str(tmp_path / "alerts"), str(tmp_path / "ck")
    stream = streams.landed_stream(spark, src, schemas.READINGS, max_files_per_trigger=2)
    _run(streams.stream_alerts(stream), out, ck)
    _land(spark, src, [(21, "Z", 400, t("2025-03-27 00:00:00"))], schemas.READINGS, "g00")
    stream = streams.landed_stream(spark, src, schemas.READINGS, max_files_per_trigger=2)
    _run(streams.stream_alerts(stream), out, ck)
    got = sorted(r["ingest_seq"] for r in spark.read.parquet(out).collect())
    want = sorted([r[0] for r in rows if r[2] is not None and r[2] >= 150] + [21])
    assert got == want


def test_weekly_top_and_dedup(spark, tmp_path):
    src = str(tmp_path / "landed")
    _land_readings(spark, src)
    stream = streams.landed_stream(spark, src, schemas.READINGS, max_files_per_trigger=1)
    peaks = _current(spark, streams.stream_weekly_peaks(stream), tmp_path / "ck", ["week", "city"], "week")
    top = [(r["rank"], r["city"], r["max_aqi"]) for r in
           streams.top_per_week(peaks).where(F.col("week") == dt.date(2025, 3, 24)).orderBy("rank").collect()]
    assert top == [(1, "G", None), (2, "B", 200), (3, "C", 180), (4, "E", 170), (5, "A", 151)]


def test_dedup_keeps_every_key_once_however_late(spark, tmp_path):
    src = str(tmp_path / "landed")
    rows = _land_readings(spark, src)
    first = {}
    for row in sorted(rows):
        first.setdefault((row[1], row[3]), row[0])
    for files in (1, 100):
        table, ck = store.new_table("first"), str(tmp_path / f"ck{files}")
        for _ in range(2):
            stream = streams.landed_stream(spark, src, schemas.READINGS, max_files_per_trigger=files)
            streams.stream_dedup(stream, table, ck, available_now=True).awaitTermination()
        got = [r["ingest_seq"] for r in store.read_store(spark, table).collect()]
        assert sorted(got) == sorted(first.values())


def test_ingest_stream_inserts_new_keys_once(spark, tmp_path):
    root = store.new_table("readings")
    store.store_readings(spark.createDataFrame(BOUNDARY_ROWS, schemas.READINGS), root)
    src = str(tmp_path / "landed")
    ts = t("2025-03-26 11:00:04")
    _land(spark, src, [(1, "A", ts, 200, payload("10"), None), (2, "B", ts, 429, None, None)], schemas.RESPONSES, "a")
    _land(spark, src, [(1, "A", ts, 200, payload("10"), None), (3, "C", ts, 200, payload("30"), None),
                       (4, "D", ts, None, None, "fail key=abc")], schemas.RESPONSES, "b")
    ck, quarantine = str(tmp_path / "ck"), str(tmp_path / "quarantine")
    for _ in range(2):
        q = streams.stream_ingest(spark, src, root, quarantine, ck, max_files_per_trigger=1, available_now=True)
        q.awaitTermination()
    after = store.read_store(spark, root)
    new = after.where("ingest_seq > 18").collect()
    assert sorted((r["city"], r["aqi"]) for r in new) == [("A", 10), ("C", 30)]
    rejected = spark.read.parquet(quarantine).collect()
    assert sorted(r["request_id"] for r in rejected) == [2, 4]
    assert all("abc" not in (r["error"] or "") for r in rejected)


def test_latest_by_city(spark, tmp_path):
    src = str(tmp_path / "landed")
    ts0, ts1 = t("2025-03-26 10:00:04"), t("2025-03-26 11:00:04")
    _land(spark, src, [(1, "A", ts1, 200, payload("11"), None), (2, "B", ts0, 200, payload("5"), None)],
          schemas.RESPONSES, "a")
    _land(spark, src, [(3, "A", ts0, 200, payload("99"), None), (4, "B", ts1, 500, None, None)],
          schemas.RESPONSES, "b")
    stream = streams.landed_stream(spark, src, schemas.RESPONSES, max_files_per_trigger=1)
    df = streams.stream_latest_by_city(stream)
    got = {r["city"]: (r["request_id"], r["aqi"]) for r in _current(spark, df, tmp_path / "ck", ["city"], None).collect()}
    assert got == {"A": (1, 11), "B": (2, 5)}


def test_daily_avg_stream_equals_batch_for_on_time_rows(spark, tmp_path):
    src = str(tmp_path / "landed")
    by_day = {}
    for r in BOUNDARY_ROWS:
        by_day.setdefault(r[3].date(), []).append(r)
    for i, day in enumerate(sorted(by_day)):
        _land(spark, src, by_day[day], schemas.READINGS, f"f{i:02d}")
    stream = streams.landed_stream(spark, src, schemas.READINGS, max_files_per_trigger=1)
    df = streams.stream_daily_avg(stream)
    got = {(r["city"], r["date"]): r["avg_aqi"] for r in _current(spark, df, tmp_path / "ck", ["city", "date"]).collect()}
    want = {(r["city"], r["date"]): r["avg_aqi"] for r in
            rollup.rebuild_daily_avg(spark.createDataFrame(BOUNDARY_ROWS, schemas.READINGS)).collect()}
    assert got == want


def test_a_replayed_batch_changes_no_counter(spark, tmp_path):
    src, table = str(tmp_path / "landed"), store.new_table("counts")
    _land_readings(spark, src)
    results = []
    for ck in ("ck1", "ck2"):  # a new checkpoint replays the one batch with its old number
        stream = streams.landed_stream(spark, src, schemas.READINGS)
        streams.stream_quality_counts(stream, table, str(tmp_path / ck), available_now=True).awaitTermination()
        results.append(sorted(store.read_store(spark, table, streams.DAY_RESULT).collect()))
    assert results[0] == results[1] and len(results[0]) == 6


def test_small_appends_are_merged(spark):
    table = store.new_table("readings")
    for i in range(5):
        store.append_readings(spark.createDataFrame([(i, "A", i, t("2025-03-26 10:00:00"))], schemas.READINGS), table)
    day = [dt.date(2025, 3, 26)]
    store.merge_files(spark, table, day, most=5)
    assert len(store.read_days(spark, table, day).inputFiles()) == 5
    store.merge_files(spark, table, day, most=4)
    assert len(store.read_days(spark, table, day).inputFiles()) == 1
    assert store.read_store(spark, table).count() == 5

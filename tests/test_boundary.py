"""Reports, checks and rollups on the 18-row boundary table."""

import datetime as dt

from pyspark.sql import functions as F

from smogwatch.operators import alerts, backfill, reports, rollup
from tests.fixtures import AS_OF, BOUNDARY_ROWS, LOCATIONS, readings, t


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_daily_city_avg_rounds_half_away_from_zero(spark):
    got = dict(rows(rollup.daily_city_avg(readings(spark), "2025-03-26"), "city", "avg_aqi"))
    assert got == {"A": 151, "B": 149, "C": 20, "D": 80, "E": 170, "F": -5, "G": None}


def test_daily_trend_spans_eight_dates(spark):
    got = rows(reports.daily_trend(readings(spark), AS_OF), "date", "avg_aqi")
    assert got == [
        (dt.date(2025, 3, 19), 57), (dt.date(2025, 3, 23), 300), (dt.date(2025, 3, 24), 180),
        (dt.date(2025, 3, 25), 95), (dt.date(2025, 3, 26), 102),
    ]


def test_compare_cities_pivot(spark):
    got = rows(reports.compare_cities(readings(spark), AS_OF, "A", "B"), "timestamp_utc", "city1_aqi", "city2_aqi")
    assert got == [
        (t("2025-03-19 10:30:00"), 60.0, 71.0),
        (t("2025-03-25 09:30:00"), 100.0, 200.0),
        (t("2025-03-26 09:30:00"), 150.5, 149.0),
    ]


def test_compare_cities_with_dotted_names(spark):
    renamed = [(s, "St. A" if c == "A" else c, a, ts) for s, c, a, ts in BOUNDARY_ROWS]
    got = reports.compare_cities(readings(spark, renamed), AS_OF, "St. A", "B").collect()
    assert len(got) == 3


def test_compare_cities_without_values_is_empty(spark):
    assert reports.compare_cities(readings(spark), AS_OF, "A", "nowhere").count() == 0


def test_recent_readings_and_alerts(spark):
    r = readings(spark)
    assert sorted(rows(reports.recent_readings(r, AS_OF), "ingest_seq")) == [(i,) for i in range(3, 19)]
    assert rows(alerts.threshold_alerts(r, AS_OF), "city", "aqi") == [("A", 151), ("A", 150)]
    assert rows(alerts.gate_counts(r, AS_OF), "breaches", "passed") == [(2, False)]


def test_weekly_top_puts_null_peak_first(spark):
    got = rows(reports.weekly_top_cities(readings(spark), AS_OF), "city", "max_aqi")
    assert got == [("G", None), ("B", 200), ("C", 180), ("E", 170), ("A", 151)]


def test_day_over_day_and_labels(spark):
    changes = reports.day_over_day(readings(spark), AS_OF)
    got = rows(changes, "city", "today_avg", "yesterday_avg", "percent_change")
    assert got == [("C", 20.0, 0.0, None), ("A", 150.5, 100.0, 50.5), ("D", 80.0, 80.0, 0.0),
                   ("B", 149.0, 200.0, -25.5)]
    labels = dict(rows(reports.trend_table(changes), "city", "trend"))
    assert labels == {"C": "–", "A": "🔺 +50.5%", "D": "–", "B": "🟢 -25.5%"}


def test_percent_change_is_exact(spark):
    base = [(1, "X", 80, t("2025-03-25 10:00:00"))]
    today = [(i + 2, "X", v, t(f"2025-03-26 0{i}:00:00")) for i, v in enumerate([80, 80, 81, 81, 81])]
    got = rows(reports.day_over_day(readings(spark, base + today), AS_OF), "percent_change")
    assert got == [(0.8,)]


def test_backfill_slots(spark):
    loc = spark.createDataFrame(LOCATIONS, "city string, state string, country string")
    r = readings(spark)
    assert backfill.backfill_grid(loc, AS_OF).count() == 84
    assert backfill.missing_slots(loc, r, AS_OF).count() == 82
    assert sorted(rows(backfill.existing_slots(loc, r, AS_OF), "city")) == [("F",), ("G",)]


def test_day_slice_defaults_to_latest_day(spark):
    got = reports.day_slice(readings(spark)).collect()
    assert {r["ingest_seq"] for r in got} == set(range(11, 19))
    assert [r["timestamp_utc"] for r in got] == sorted(r["timestamp_utc"] for r in got)
    assert reports.day_slice(readings(spark), cities=[]).count() == 0
    series = rows(reports.city_series(readings(spark), cities=["B", "A"]), "city", "ingest_seq")
    assert [c for c, _ in series] == ["A", "A", "B"]


def test_stale_rollup(spark):
    stored = spark.createDataFrame(
        [("A", dt.date(2025, 3, 26), 150), ("A", dt.date(2025, 3, 26), 151), ("Z", dt.date(2025, 3, 26), 1)],
        "city string, date date, avg_aqi int",
    )
    got = rollup.stale_daily_avg(stored, readings(spark).where(F.col("city").isin("A", "Z")))
    status = sorted((r["city"], str(r["date"]), r["stored_avg"], r["status"]) for r in got.collect())
    assert ("A", "2025-03-26", 150, "stale") in status
    assert ("Z", "2025-03-26", 1, "orphan") in status
    assert ("A", "2025-03-19", None, "missing") in status
    assert all(s[2] != 151 for s in status)

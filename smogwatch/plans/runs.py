"""Ready-to-run reports and jobs over a folder of stored tables.

Each function takes a SparkSession and a folder holding ``readings.parquet``,
``responses.parquet``, ``locations.parquet`` and ``daily_avg.parquet`` and
returns the DataFrame of one report.  Parameters default to the settings the
dashboard and the scheduled jobs use; ``as_of`` is the reporting instant
(the scheduler passes the run's logical time).  These functions do not change
stored tables: jobs that do are in ``smogwatch.plans.jobs``, and the functions
here return what those jobs would write or report.  Only ``rows_by_date``
writes, to a new stored table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogwatch import schemas
from smogwatch.functions.clock import day_start, to_instant, ts_lit, use_utc
from smogwatch.operators import alerts, backfill, forecast, history, ingest, quality, reports, rollup
from smogwatch.plans import dashboard, jobs
from smogwatch.sources import store, tables
from smogwatch.sources.checkpoint import scratch_path
from smogwatch.sources.fetch import API_URL

# Reporting instant of the bundled runs: a Friday morning inside the stored
# history, after the poller started landing responses.
AS_OF = "2025-03-28 10:30:00"
# The two cities the comparison panel opens with.
COMPARE_PAIR = ("Lomrakwan", "Ko Chaiyaimon")
# Period scanned for hourly gaps: the whole first quarter of 2025.
HISTORY_START = "2025-01-01 00:00:00"
HISTORY_END = "2025-04-01 00:00:00"


def _readings(spark: SparkSession, d: str) -> DataFrame:
    use_utc(spark)
    return tables.read_readings(spark, tables.table_path(d, "readings"))


def _responses(spark: SparkSession, d: str) -> DataFrame:
    use_utc(spark)
    return tables.read_responses(spark, tables.table_path(d, "responses"))


def _locations(spark: SparkSession, d: str) -> DataFrame:
    use_utc(spark)
    return tables.read_locations(spark, tables.table_path(d, "locations"))


def _daily_avg(spark: SparkSession, d: str) -> DataFrame:
    use_utc(spark)
    return tables.read_daily_avg(spark, tables.table_path(d, "daily_avg"))


def _today(as_of) -> dt.date:
    return to_instant(as_of).date()


# Dashboard -----------------------------------------------------------------

def day_over_day(spark, tables_dir, as_of=AS_OF):
    return reports.day_over_day(_readings(spark, tables_dir), as_of)


def trend_table(spark, tables_dir, as_of=AS_OF):
    return reports.trend_table(reports.day_over_day(_readings(spark, tables_dir), as_of))


def clean_day_over_day(spark, tables_dir, as_of=AS_OF):
    today = _today(as_of)
    readings = _readings(spark, tables_dir)
    # The key includes the instant, so cutting to the two days before
    # de-duplicating keeps exactly the groups the comparison needs.
    ts = F.col("timestamp_utc")
    window = readings.where(
        (ts >= ts_lit(day_start(today - dt.timedelta(days=1)))) & (ts < ts_lit(day_start(today + dt.timedelta(days=1))))
    )
    return reports.day_over_day(quality.dedup_readings(window), as_of)


def daily_trend(spark, tables_dir, as_of=AS_OF, days=7):
    return reports.daily_trend(_readings(spark, tables_dir), as_of, days)


def weekly_top_cities(spark, tables_dir, as_of=AS_OF, k=5):
    return reports.weekly_top_cities(_readings(spark, tables_dir), as_of, k)


def reading_history(spark, tables_dir):
    return reports.reading_history(_readings(spark, tables_dir))


def date_bounds(spark, tables_dir):
    return reports.date_bounds(_readings(spark, tables_dir))


def list_cities(spark, tables_dir):
    return reports.list_cities(_readings(spark, tables_dir))


def day_slice(spark, tables_dir, day=None, cities=None):
    return reports.day_slice(_readings(spark, tables_dir), day, cities)


def city_series(spark, tables_dir, day=None, cities=None):
    return reports.city_series(_readings(spark, tables_dir), day, cities)


def recent_readings(spark, tables_dir, as_of=AS_OF, days=7):
    return reports.recent_readings(_readings(spark, tables_dir), as_of, days)


def comparison_candidates(spark, tables_dir, as_of=AS_OF, exclude=COMPARE_PAIR[0]):
    return reports.comparison_candidates(_readings(spark, tables_dir), as_of, exclude)


def compare_cities(spark, tables_dir, as_of=AS_OF, city1=COMPARE_PAIR[0], city2=COMPARE_PAIR[1]):
    return reports.compare_cities(_readings(spark, tables_dir), as_of, city1, city2)


def approx_daily_reporting_cities(spark, tables_dir):
    return quality.daily_reporting_cities(_readings(spark, tables_dir))


# Quality -------------------------------------------------------------------

def freshness_check(spark, tables_dir, as_of=AS_OF, hours=24):
    return quality.freshness_check(_readings(spark, tables_dir), as_of, hours)


def negative_check(spark, tables_dir):
    return quality.negative_check(_readings(spark, tables_dir))


def dedup_readings(spark, tables_dir):
    return quality.dedup_readings(_readings(spark, tables_dir))


def duplicate_rows(spark, tables_dir):
    return quality.duplicate_rows(_readings(spark, tables_dir))


def validation_report(spark, tables_dir, as_of=AS_OF):
    """The report of the daily validate-and-clean job (counts before removal)."""
    return quality.validation_report(_readings(spark, tables_dir), as_of)


def purge_count(spark, tables_dir):
    """How many rows the duplicate purge removes: one row ``removed``."""
    return quality.duplicate_count(_readings(spark, tables_dir))


# Alerts --------------------------------------------------------------------

def threshold_alerts(spark, tables_dir, as_of=AS_OF, threshold=150, hours=1):
    return alerts.threshold_alerts(_readings(spark, tables_dir), as_of, threshold, hours)


def alert_messages(spark, tables_dir, as_of=AS_OF, threshold=150, hours=1):
    return alerts.alert_messages(_readings(spark, tables_dir), as_of, threshold, hours)


def alert_gate(spark, tables_dir, as_of=AS_OF, threshold=150, hours=1):
    return alerts.gate_counts(_readings(spark, tables_dir), as_of, threshold, hours)


# Rollup --------------------------------------------------------------------

def daily_city_avg(spark, tables_dir, day=None, as_of=AS_OF):
    day = day if day is not None else _today(as_of)
    return rollup.daily_city_avg(_readings(spark, tables_dir), day)


def refresh_daily_avg(spark, tables_dir, day=None, as_of=AS_OF):
    """Rows the daily refresh writes for ``day`` (the run's UTC date by default)."""
    return daily_city_avg(spark, tables_dir, day, as_of)


def replace_day(spark, tables_dir, day=None, as_of=AS_OF):
    """The stored rollup as it is after ``day`` is replaced."""
    day = day if day is not None else _today(as_of)
    fresh = rollup.daily_city_avg(_readings(spark, tables_dir), day)
    return rollup.replace_day(_daily_avg(spark, tables_dir), fresh, day)


def rebuild_daily_avg(spark, tables_dir):
    return rollup.rebuild_daily_avg(_readings(spark, tables_dir))


def stale_daily_avg(spark, tables_dir):
    return rollup.stale_daily_avg(_daily_avg(spark, tables_dir), _readings(spark, tables_dir))


# Storage layout ------------------------------------------------------------

def read_readings(spark, tables_dir):
    return tables.readings_with_date(_readings(spark, tables_dir))


def rows_by_date(spark, tables_dir):
    """Write the readings as a new stored table, partitioned by date, and count the rows of each day."""
    return store.store_readings(_readings(spark, tables_dir), store.new_table("readings_by_date"))


# Ingest --------------------------------------------------------------------

def route_responses(spark, tables_dir):
    return ingest.route_responses(_responses(spark, tables_dir))


def parse_responses(spark, tables_dir):
    return ingest.parse_responses(_responses(spark, tables_dir))


def stamp_readings(spark, tables_dir, as_of=AS_OF):
    return ingest.stamp_readings(_responses(spark, tables_dir), as_of)


def build_requests(spark, tables_dir, base_url=API_URL):
    return ingest.build_requests(_locations(spark, tables_dir), base_url)


def rejected_responses(spark, tables_dir):
    return ingest.rejected_responses(_responses(spark, tables_dir))


def ingest_outcome_counts(spark, tables_dir):
    return ingest.ingest_outcome_counts(_responses(spark, tables_dir))


def ingest_outcomes(spark, tables_dir):
    """Per landed response, the outcome the ingest job reports."""
    return ingest.ingest_outcomes(_responses(spark, tables_dir))


def current_snapshot(spark, tables_dir, as_of=AS_OF):
    return ingest.current_snapshot(_locations(spark, tables_dir), _responses(spark, tables_dir), as_of)


def readings_after_append(spark, tables_dir):
    """The readings table as it is after every accepted response is appended."""
    readings = _readings(spark, tables_dir)
    landed = tables.read_landed_responses(spark, tables.table_path(tables_dir, "responses"))
    return readings.unionByName(ingest.appended_rows(landed, ingest.max_seq(readings)))


def insert_if_absent(spark, tables_dir):
    """Accepted responses whose key is not stored yet: the rows the insert appends."""
    readings = _readings(spark, tables_dir)
    responses = _responses(spark, tables_dir)
    batch = ingest.first_per_key(ingest.accepted_batch(responses))
    return ingest.new_keys(batch, readings, bounds_from=responses).select("city", "aqi", "timestamp_utc")


def gate_after_ingest(spark, tables_dir, as_of=AS_OF, threshold=150, hours=1):
    """The alert gate over the readings table after the landed responses are appended."""
    readings = _readings(spark, tables_dir)
    batch = ingest.accepted_batch(_responses(spark, tables_dir)).select("city", "aqi", "timestamp_utc")
    updated = readings.select("city", "aqi", "timestamp_utc").unionByName(batch)
    return alerts.gate_counts(updated, as_of, threshold, hours)


# Backfill ------------------------------------------------------------------

def backfill_grid(spark, tables_dir, as_of=AS_OF, hours_back=12):
    return backfill.backfill_grid(_locations(spark, tables_dir), as_of, hours_back)


def missing_slots(spark, tables_dir, as_of=AS_OF, hours_back=12):
    return backfill.missing_slots(_locations(spark, tables_dir), _readings(spark, tables_dir), as_of, hours_back)


def existing_slots(spark, tables_dir, as_of=AS_OF, hours_back=12):
    return backfill.existing_slots(_locations(spark, tables_dir), _readings(spark, tables_dir), as_of, hours_back)


def backfill_outcomes(spark, tables_dir, as_of=AS_OF, hours_back=12):
    """Outcome of every backfill slot at ``as_of``."""
    locations = _locations(spark, tables_dir)
    snap = ingest.current_snapshot(locations, _responses(spark, tables_dir), as_of)
    return backfill.backfill_plan(locations, _readings(spark, tables_dir), snap, as_of, hours_back)


def refreshed_after_backfill(spark, tables_dir, as_of=AS_OF, hours_back=12):
    """Rollup rows of every day that receives backfilled rows, computed after the insert."""
    readings = _readings(spark, tables_dir)
    outcomes = backfill_outcomes(spark, tables_dir, as_of, hours_back)
    return backfill.refreshed_days(readings, outcomes)


def missing_hours_history(spark, tables_dir, start=HISTORY_START, end=HISTORY_END):
    return backfill.missing_hours_history(_locations(spark, tables_dir), _readings(spark, tables_dir), start, end)


# Nightly maintenance ---------------------------------------------------------

def maintenance_report(spark, tables_dir, as_of=AS_OF):
    """Report rows of the nightly run: checks before removal, then rollup and gate on de-duplicated rows.

    The rollup and the gate only look at ``as_of``'s day and last hour, and
    the key includes the instant, so each de-duplicates just its own slice.
    """
    readings = _readings(spark, tables_dir)
    day = _today(as_of)
    checks = quality.validation_report(readings, as_of)
    ts = F.col("timestamp_utc")
    day_rows = quality.dedup_readings(
        readings.where((ts >= ts_lit(day_start(day))) & (ts < ts_lit(day_start(day + dt.timedelta(days=1)))))
    )
    written = rollup.daily_city_avg(day_rows, day).agg(F.count(F.lit(1)).cast("long").alias("observed"))
    recent = quality.dedup_readings(readings.where(ts >= ts_lit(to_instant(as_of) - dt.timedelta(hours=1))))
    gate = alerts.gate_counts(recent, as_of)
    return (
        checks.unionByName(written.select(F.lit("rollup").alias("check"), "observed", F.lit(True).alias("passed")))
        .unionByName(gate.select(F.lit("breaches").alias("check"), F.col("breaches").alias("observed"), "passed"))
    )


def dashboard_refresh(spark, tables_dir, as_of=AS_OF):
    """Every dashboard dataset for one ``as_of``, run as one job: each panel's rows as JSON.

    All panels are combined into one plan, and each reads only the columns
    and the time range it needs.
    """
    return dashboard.refresh_rows(_readings(spark, tables_dir), as_of, COMPARE_PAIR)


def fetch_responses(spark, tables_dir, as_of=AS_OF, base_url=API_URL, transport=None, pause_s=0.01, partitions=8):
    """Fetch every location's current AQI, land the answers in a fresh folder and return the landed rows.

    Without a configured transport the calls report an error.
    """
    target = jobs.land_poll(spark, tables.table_path(tables_dir, "locations"), scratch_path(spark, "landing"),
                            as_of, transport, base_url, pause_s, partitions)
    return tables.read_responses(spark, target)


# Further data-quality and coverage reports -------------------------------------

def city_name_variants(spark, tables_dir):
    return quality.city_name_variants(_readings(spark, tables_dir))


def aqi_category_counts(spark, tables_dir):
    return reports.aqi_category_counts(_readings(spark, tables_dir))


def rollup_coverage(spark, tables_dir):
    return rollup.rollup_coverage(_daily_avg(spark, tables_dir), _readings(spark, tables_dir))


def daily_gap_hours(spark, tables_dir, start=HISTORY_START, end=HISTORY_END):
    return backfill.daily_gap_hours(_locations(spark, tables_dir), _readings(spark, tables_dir), start, end)


def hourly_profile(spark, tables_dir):
    return reports.hourly_profile(_readings(spark, tables_dir))


def monthly_city_summary(spark, tables_dir, threshold=150):
    return reports.monthly_city_summary(_readings(spark, tables_dir), threshold)


def late_arrival_report(spark, tables_dir, late_hours=14):
    arrivals = tables.read_table(spark, tables.table_path(tables_dir, "reading_arrivals"), schemas.READING_ARRIVALS)
    return history.late_arrivals(_readings(spark, tables_dir), arrivals, late_hours)


def pollution_episodes(spark, tables_dir, threshold=150, gap_hours=2):
    return history.pollution_episodes(_readings(spark, tables_dir), threshold, gap_hours)


def forecast_next_day(spark, tables_dir, as_of=AS_OF, days=7):
    return forecast.forecast_next_day(_locations(spark, tables_dir), _readings(spark, tables_dir), as_of, days)


def hourly_series(spark, tables_dir, start=HISTORY_START, end=HISTORY_END, max_gap=12):
    return history.hourly_series(_locations(spark, tables_dir), _readings(spark, tables_dir), start, end, max_gap)


def outage_report(spark, tables_dir, start=HISTORY_START, end=HISTORY_END):
    responses = tables.read_responses(spark, tables.table_path(tables_dir, "responses"))
    return history.outage_report(_locations(spark, tables_dir), _readings(spark, tables_dir), responses, start, end)

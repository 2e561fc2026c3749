"""Scheduled jobs that change stored tables.

Each job reads its inputs, pins the rows it is about to write (so the write
and the returned report agree even though the job changes a table it reads),
writes, and returns a report DataFrame.  Jobs with a ``strict`` flag raise
after writing when a check fails, the way a scheduler expects a failed task
to behave; with ``strict=False`` they only report.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogwatch import schemas
from smogwatch.functions.clock import to_day, to_instant, ts_lit, use_utc, utc_date
from smogwatch.functions.payload import OK, classify
from smogwatch.functions.text import redact_credentials
from smogwatch.operators import alerts, ingest, quality, repair, rollup
from smogwatch.operators import backfill as slots
from smogwatch.sources import store
from smogwatch.sources.checkpoint import pin, stored
from smogwatch.sources.fetch import API_URL, fetch_responses
from smogwatch.sources.tables import read_landed_responses, read_locations, read_responses

TS = "timestamp_utc"


class CheckFailed(RuntimeError):
    """A data check failed; the job's writes were kept."""


def _readings(spark: SparkSession, table: str, since=None, until=None) -> DataFrame:
    use_utc(spark)
    store.create(spark, table, schemas.READINGS)
    return store.read_store(spark, table, since=since, until=until)


def _strict_fail(report: DataFrame, strict: bool, what: str) -> None:
    if strict:
        failed = [r["check"] for r in report.where(~F.col("passed")).select("check").collect()]
        if failed:
            raise CheckFailed(f"{what}: failed checks {', '.join(failed)}")


# Ingest --------------------------------------------------------------------

def ingest_poll(spark: SparkSession, responses_path: str, table: str) -> DataFrame:
    """Append every accepted landed response to the readings store; one outcome per response.

    New ``ingest_seq`` values are above every stored one and follow landing
    order.  No duplicate check is made (see ``insert_if_absent``).  Bodies are
    parsed once: the pinned outcomes, without bodies, give the appended rows.
    """
    use_utc(spark)
    outcomes = pin(ingest.ingest_outcomes(read_landed_responses(spark, responses_path)))
    accepted = outcomes.where(F.col("outcome") == OK)
    rows = ingest.with_landing_seq(outcomes, accepted, store.new_numbers())
    store.append_readings(rows, table)
    return outcomes.drop("_file", "_row")


def append_readings(spark: SparkSession, responses_path: str, table: str) -> DataFrame:
    """Append accepted responses without a duplicate check; returns the appended rows."""
    use_utc(spark)
    landed = read_landed_responses(spark, responses_path)
    rows = pin(ingest.appended_rows(landed, store.new_numbers()))
    store.append_readings(rows, table)
    return rows


def insert_if_absent(spark: SparkSession, responses_path: str, table: str) -> DataFrame:
    """Append accepted responses whose ``(city, timestamp_utc)`` is not stored; returns them.

    Within the batch the smallest ``request_id`` of a key wins.  Stored rows
    are never changed, and a second run appends nothing.
    """
    use_utc(spark)
    landed = read_landed_responses(spark, responses_path)
    readings = store.read_days(spark, table, store.days_of(landed))
    numbered = ingest.with_landing_seq(landed, ingest.accepted_batch(landed), store.new_numbers())
    first = ingest.first_per_key(numbered, keep=("ingest_seq",))
    rows = pin(ingest.new_keys(first, readings, bounds_from=landed).select("ingest_seq", "city", "aqi", TS))
    store.append_readings(rows, table)
    return rows.select("city", "aqi", TS)


def quarantine_rejected(spark: SparkSession, responses_path: str, quarantine_path: str) -> DataFrame:
    """Append every rejected request, credentials removed, to a quarantine table."""
    rejected = pin(ingest.rejected_responses(read_responses(spark, responses_path)))
    store.write_table(rejected, quarantine_path, mode="append")
    return rejected


def current_snapshot(spark: SparkSession, locations_path: str, responses_path: str, as_of,
                     strict: bool = True) -> DataFrame:
    """Latest value per location; writes nothing.  Strict mode fails after reporting on ``error``."""
    use_utc(spark)
    snap = pin(ingest.current_snapshot(read_locations(spark, locations_path),
                                       read_responses(spark, responses_path), as_of))
    if strict and snap.where(F.col("outcome") == "error").limit(1).count() > 0:
        raise CheckFailed("current snapshot: at least one city answered with an error")
    return snap


# Alerts --------------------------------------------------------------------

def alert_gate(spark: SparkSession, table: str, as_of, threshold: int = 150, hours: int = 1,
               alerts_path: str | None = None, strict: bool = True) -> DataFrame:
    """Count breaches of the last ``hours``; append one message per breach to ``alerts_path``."""
    readings = _readings(spark, table, since=(to_instant(as_of) - dt.timedelta(hours=hours)).date())
    if alerts_path is not None:
        store.write_table(alerts.alert_messages(readings, as_of, threshold, hours), alerts_path)
    gate = pin(alerts.gate_counts(readings, as_of, threshold, hours))
    if strict and gate.first()["breaches"] > 0:
        raise CheckFailed(f"alert gate: {gate.first()['breaches']} readings at or above {threshold}")
    return gate


def ingest_and_alert(spark: SparkSession, responses_path: str, table: str, as_of,
                     threshold: int = 150, hours: int = 1, alerts_path: str | None = None,
                     strict: bool = True) -> DataFrame:
    """Ingest landed responses, then run the alert gate on the updated readings."""
    ingest_poll(spark, responses_path, table)
    return alert_gate(spark, table, as_of, threshold, hours, alerts_path, strict)


# Duplicates and validation -------------------------------------------------

def purge_duplicates(spark: SparkSession, table: str) -> DataFrame:
    """Rewrite only the stored days that hold repeated keys; one row ``removed``.

    A key's rows share an instant and therefore a day, so each affected day
    is de-duplicated on its own and replaced in one step.  Readings appended
    meanwhile stay.
    """
    readings = _readings(spark, table)
    with store.enough_partitions(readings):
        repeats = pin(quality.duplicates_by_day(readings))
        _rewrite_repeats(spark, table, repeats)
    return repeats.agg(F.coalesce(F.sum("duplicates"), F.lit(0)).cast("long").alias("removed"))


def _rewrite_repeats(spark: SparkSession, table: str, by_day: DataFrame) -> None:
    """Keep the first row of every key on the days that ``by_day`` counts ``duplicates`` for."""
    days = [r["day"] for r in by_day.where("duplicates > 0").select("day").collect()]
    if days:
        readings, taken = store.hold_days(spark, table, days)
        store.replace_days(spark, table, store.with_reading_date(quality.dedup_readings(readings)), days, taken)


def validate_and_clean(spark: SparkSession, table: str, as_of, strict: bool = True) -> DataFrame:
    """Freshness and sign checks, then the duplicate purge; report counts taken before removal.

    The purge is kept even when a check fails; strict mode raises afterwards.
    One grouping by key gives both the report and the days to rewrite.
    """
    readings = _readings(spark, table)
    with store.enough_partitions(readings):
        by_day = pin(quality.counts_by_day(readings, as_of))
        _rewrite_repeats(spark, table, by_day)
    report = quality.check_report(quality.total_counts(by_day))
    _strict_fail(report, strict, "validate and clean")
    return report


# Rollup --------------------------------------------------------------------

def refresh_daily_avg(spark: SparkSession, table: str, rollup_table: str, day) -> DataFrame:
    """Recompute one day of the rollup and replace that day in the rollup store."""
    day = to_day(day)
    fresh = pin(rollup.daily_city_avg(_readings(spark, table, since=day, until=day), day))
    store.create(spark, rollup_table, schemas.DAILY_AVG)
    store.replace_days(spark, rollup_table, fresh.select("city", "avg_aqi", "date"), [day])
    return fresh


def rebuild_daily_avg(spark: SparkSession, table: str, rollup_table: str) -> DataFrame:
    """Recompute the whole rollup and replace the rollup store."""
    fresh = pin(rollup.rebuild_daily_avg(_readings(spark, table)))
    store.store_daily_avg(fresh, rollup_table)
    return fresh


def maintenance_day(spark: SparkSession, table: str, rollup_table: str, as_of,
                    strict: bool = True) -> DataFrame:
    """Nightly run: validate and purge, refresh the day's rollup, then the alert gate."""
    day = to_instant(as_of).date()
    checks = validate_and_clean(spark, table, as_of, strict=False)
    written = refresh_daily_avg(spark, table, rollup_table, day)
    last_hour = (to_instant(as_of) - dt.timedelta(hours=1)).date()
    gate = alerts.gate_counts(_readings(spark, table, since=last_hour), as_of)
    report = pin(
        checks.unionByName(written.agg(F.count(F.lit(1)).cast("long").alias("observed")).select(
            F.lit("rollup").alias("check"), "observed", F.lit(True).alias("passed")))
        .unionByName(gate.select(F.lit("breaches").alias("check"), F.col("breaches").alias("observed"),
                                 "passed"))
    )
    _strict_fail(report, strict, "maintenance")
    return report


def _refresh_days(spark: SparkSession, table: str, rollup_table: str, days: set[dt.date | None]) -> None:
    """Recompute the stored rollup of exactly these days."""
    days = days - {None}
    if days:
        fresh = pin(rollup.rebuild_daily_avg(store.read_days(spark, table, days)))
        store.replace_days(spark, rollup_table, fresh, days)


def repair_readings(spark: SparkSession, table: str, rollup_table: str, arrivals: DataFrame, locations: DataFrame,
                    offset_hours: int = 7) -> DataFrame:
    """Correct cities and instants of stored readings, drop the repeats this reveals, and refresh the rollup.

    Returns every reading as it is now, with its ``status``.  Days without a
    change are not rewritten.  A corrected instant lies earlier than the stored
    one, and older days are replaced first.  If the job stops halfway, a reading
    can be stored twice, but none is lost; the next run drops the copy.
    """
    readings, taken = store.hold_days(spark, table, store.days_stored(spark, table))
    result = pin(repair.repair_status(repair.corrected_readings(readings, arrivals, locations, offset_hours)))
    changed = result.where("status <> 'kept'")
    days = store.days_of(changed) | store.days_of(changed, "stored_utc")
    if days:
        kept = result.where("status <> 'removed'").where(store.in_days(days))
        store.replace_days(spark, table, kept, days, taken, in_ranges=True)
        _refresh_days(spark, table, rollup_table, days)
    return result.select("ingest_seq", "city", "aqi", TS, "status")


def quarantine_readings(spark: SparkSession, table: str, rollup_table: str, quarantine_table: str,
                        max_aqi: int = 500, max_jump: int = 40) -> DataFrame:
    """Move impossible and implausible readings to a quarantine table, and refresh the rollup of their days.

    Returns the moved readings with their ``reason``.  They are in the quarantine table
    before they leave the stored readings, and a repeated run puts none there twice.
    """
    readings, taken = store.hold_days(spark, table, store.days_stored(spark, table))
    moved = stored(quality.implausible_readings(readings, max_aqi, max_jump).where("reason IS NOT NULL"), "implausible")
    store.create(spark, quarantine_table, moved.schema)
    days = store.days_of(moved)
    if days:
        store.put_rows(spark, quarantine_table, moved.withColumn("date", utc_date(F.col(TS))), ["ingest_seq"])
        gone = moved.select(*[F.col(name).alias(f"_{name}") for name in readings.columns])
        same = [F.col("ingest_seq") == F.col("_ingest_seq"), *[F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("city", "aqi", TS)]]
        kept = store.with_reading_date(readings).where(store.in_days(days)).join(gone, same, "left_anti")
        store.replace_days(spark, table, kept, days, taken)
        _refresh_days(spark, table, rollup_table, days)
    return moved


# Backfill ------------------------------------------------------------------

def _store_backfill(spark: SparkSession, locations_path: str, table: str, as_of, hours_back: int,
                    readings: DataFrame, locations: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Decide every slot's outcome from ``snapshot`` and append the inserted slots."""
    outcomes = pin(slots.backfill_plan(locations, readings, snapshot, as_of, hours_back))
    base = store.new_numbers()
    located = spark.read.schema(schemas.LOCATIONS).parquet(locations_path).select(
        "city", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )
    first = slots.slot_hours(as_of, hours_back)[0]
    inserted = slots.inserted_rows(outcomes).join(located, "city")
    slot_no = ((F.unix_seconds(F.col(TS)) - F.lit(int((first - dt.datetime(1970, 1, 1)).total_seconds()))) / 3600).cast("long")
    numbered = ingest.with_landing_seq(located, inserted, base).withColumn(
        "ingest_seq", F.lit(base + 1) + (F.col("ingest_seq") - F.lit(base + 1)) * F.lit(hours_back) + slot_no
    )
    store.append_readings(numbered.select("ingest_seq", "city", "aqi", TS), table)
    return outcomes


def backfill(spark: SparkSession, locations_path: str, responses_path: str, table: str, as_of,
             hours_back: int = 12) -> DataFrame:
    """Fill missing slots of the last ``hours_back`` hours with each city's current value.

    The current value is the latest landed response at ``as_of``.  Returns
    the outcome of every slot.  Inserted rows get ``ingest_seq`` values above
    every stored one, ordered by location row and hour.  A re-run with the
    same ``as_of`` finds the slots stored and inserts nothing.
    """
    use_utc(spark)
    hours = slots.slot_hours(as_of, hours_back)
    readings = _readings(spark, table, since=hours[0].date(), until=hours[-1].date())
    locations = read_locations(spark, locations_path)
    snap = ingest.current_snapshot(locations, read_responses(spark, responses_path), as_of)
    return _store_backfill(spark, locations_path, table, as_of, hours_back, readings, locations, snap)


def backfill_live(spark: SparkSession, locations_path: str, table: str, as_of, transport=None,
                  hours_back: int = 12, base_url: str = API_URL,
                  pause_s: float = 5.0) -> DataFrame:
    """Backfill with values fetched now, calling the API once per city that has a missing slot.

    Stored slots are found first, so a city whose slots are all stored is
    not called at all and its slots are reported ``skipped``.
    """
    use_utc(spark)
    hours = slots.slot_hours(as_of, hours_back)
    readings = _readings(spark, table, since=hours[0].date(), until=hours[-1].date())
    locations = read_locations(spark, locations_path)
    needy = slots.missing_slots(locations, readings, as_of, hours_back).select("city").distinct()
    requests = _requests_for_poll(spark, locations_path, as_of, base_url).join(needy, "city", "left_semi")
    snap = pin(classify_fetched(fetch_responses(requests, transport, pause_s)))
    return _store_backfill(spark, locations_path, table, as_of, hours_back, readings, locations, snap)


def backfill_and_refresh(spark: SparkSession, locations_path: str, responses_path: str, table: str,
                         rollup_table: str, as_of, hours_back: int = 12) -> DataFrame:
    """Backfill, then replace in the rollup every day that received imputed rows."""
    outcomes = backfill(spark, locations_path, responses_path, table, as_of, hours_back)
    days = [r["d"] for r in slots.inserted_rows(outcomes).select(F.to_date(TS).alias("d")).distinct().collect()]
    if not days:
        return rollup.rebuild_daily_avg(_readings(spark, table).limit(0))
    readings = _readings(spark, table, since=min(days), until=max(days))
    in_days = F.to_date(F.col(TS)).isin(days)
    fresh = pin(rollup.rebuild_daily_avg(readings.where(in_days)))
    store.replace_days(spark, rollup_table, fresh.select("city", "avg_aqi", "date"), days)
    return fresh


# Polling -------------------------------------------------------------------

def _requests_for_poll(spark: SparkSession, locations_path: str, as_of, base_url: str) -> DataFrame:
    """One request per location, with a ``request_id`` unique across polls.

    The id is the poll's epoch second times 2^32 plus the location's
    position in the locations files, so a re-run of the same poll reuses
    the same ids.
    """
    located = spark.read.schema(schemas.LOCATIONS).parquet(locations_path).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    numbered = ingest.with_landing_seq(located, located, 0)
    epoch = int((to_instant(as_of) - dt.datetime(1970, 1, 1)).total_seconds())
    requests = ingest.build_requests(numbered, base_url).join(
        numbered.select("city", (F.lit(epoch) * F.lit(1 << 32) + F.col("ingest_seq")).alias("request_id")), "city")
    return requests


def poll(spark: SparkSession, locations_path: str, landing_root: str, table: str, as_of,
         transport=None, base_url: str = API_URL, pause_s: float = 15.0,
         partitions: int | None = None) -> DataFrame:
    """One scheduled poll: call the API for every location, land the answers, store accepted readings.

    Every answer is landed under ``<landing_root>/poll=<epoch second>`` with
    the poll instant ``as_of`` as its ``timestamp_utc``, so all cities of a
    poll share one instant.  Accepted readings are appended to the store; the
    job succeeds even when every city fails; like any append, running the
    same poll twice stores its readings twice (the nightly purge keeps the
    first).  Returns one outcome per location.
    """
    target = land_poll(spark, locations_path, landing_root, as_of, transport, base_url, pause_s, partitions)
    return ingest_poll(spark, target, table).select("city", "outcome")


def land_poll(spark: SparkSession, locations_path: str, landing_root: str, as_of, transport=None,
              base_url: str = API_URL, pause_s: float = 15.0, partitions: int | None = None) -> str:
    """Call the API for every location and land the answers; returns the folder of this poll."""
    use_utc(spark)
    requests = _requests_for_poll(spark, locations_path, as_of, base_url)
    epoch = int((to_instant(as_of) - dt.datetime(1970, 1, 1)).total_seconds())
    target = f"{landing_root.rstrip('/')}/poll={epoch}"
    fetched = fetch_responses(requests, transport, pause_s, partitions)
    # Landing first means the API is called once, whatever reads the answers.
    landed = fetched.select("request_id", "city", ts_lit(as_of).alias(TS), "status_code", "body", "error")
    store.write_once(landed, target)
    return target


def poll_with_retries(spark: SparkSession, locations_path: str, landing_root: str, table: str, as_of,
                      ask: Callable[[DataFrame, int], DataFrame], base_url: str = API_URL,
                      max_rounds: int | None = None) -> DataFrame:
    """A scheduled poll that asks throttled cities again, in further rounds.

    ``ask(requests, round)`` answers the requests of one round; ``ask_api`` calls
    the API.  Every round's answers are landed once, without credentials, before
    anything reads them.  The next round asks just the cities that were answered
    with status 429.  Rounds end when there are none, or after ``max_rounds``.
    Accepted values are then appended to the stored readings, all with the instant
    ``as_of``.  Returns for each location its number of ``rounds`` and last outcome.
    """
    use_utc(spark)
    requests = _requests_for_poll(spark, locations_path, as_of, base_url)
    epoch = int((to_instant(as_of) - dt.datetime(1970, 1, 1)).total_seconds())
    rounds, number = f"{landing_root.rstrip('/')}/poll={epoch}", 0
    while max_rounds is None or number < max_rounds:
        number += 1
        answers = ask(requests, number).select(
            "request_id", "city", ts_lit(as_of).alias(TS), "status_code", "body", redact_credentials(F.col("error")).alias("error"))
        store.write_once(answers, f"{rounds}/round={number}")
        throttled = read_responses(spark, f"{rounds}/round={number}").where("status_code = 429").select("request_id")
        requests = requests.join(throttled, "request_id", "left_semi")
        if throttled.isEmpty():
            break
    schema = T.StructType([*schemas.RESPONSES.fields, T.StructField("round", T.IntegerType())])
    landed = spark.read.schema(schema).parquet(rounds)
    last = landed.groupBy("request_id").agg(F.max("round").alias("round"))
    outcomes = pin(classify(landed.join(last, ["request_id", "round"])).select(
        "request_id", "city", TS, F.col("round").alias("rounds"), "outcome", "aqi"))
    # A request's number ends in its location's position.
    place = F.col("request_id").bitwiseAND(F.lit((1 << 32) - 1))
    rows = outcomes.where(F.col("outcome") == OK).withColumn("ingest_seq", F.lit(store.new_numbers()) + place)
    store.append_readings(pin(rows.select("ingest_seq", "city", "aqi", TS)), table)
    return outcomes.drop("request_id")


def ask_api(transport=None, pause_s: float = 15.0, partitions: int | None = None) -> Callable[[DataFrame, int], DataFrame]:
    """Answers rounds of ``poll_with_retries`` from the API, with ``pause_s`` between any two calls."""

    def ask(requests: DataFrame, number: int) -> DataFrame:
        if number > 1:
            time.sleep(pause_s)
        return fetch_responses(requests, transport, pause_s, partitions)

    return ask


def poll_snapshot(spark: SparkSession, locations_path: str, as_of, transport=None,
                  base_url: str = API_URL, pause_s: float = 15.0,
                  strict: bool = True) -> DataFrame:
    """Call the API for every location and report ``city, aqi, outcome`` without storing.

    A bad status is only reported; a transport or payload error fails the
    job in strict mode, after the report is computed.
    """
    use_utc(spark)
    requests = _requests_for_poll(spark, locations_path, as_of, base_url)
    report = pin(classify_fetched(fetch_responses(requests, transport, pause_s)))
    if strict and report.where(F.col("outcome") == "error").limit(1).count() > 0:
        raise CheckFailed("poll snapshot: at least one city failed")
    return report


def classify_fetched(fetched: DataFrame) -> DataFrame:
    """``city, aqi, outcome`` of freshly fetched answers."""
    return classify(fetched).select("city", "aqi", "outcome")

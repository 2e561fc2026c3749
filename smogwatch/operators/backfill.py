"""Backfill planning: hourly slots that have no stored reading.

A slot is a monitored city and a whole UTC hour.  A slot is stored only when a
reading has exactly that city and exactly that instant: a live reading at
15:08 does not cover the 15:00 slot, while an earlier backfill (stamped on the
hour) does.  The API has no history, so backfilled values are the city's
*current* value, imputed into every missing slot.

Slots are generated per location row with ``explode`` over a fixed list of
hours, so the grid grows linearly with the locations table and needs no cross
join.  The stored side of each slot join is cut to the grid's hours first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.functions.clock import day_start, hour_start, on_day, to_instant, ts_lit
from smogwatch.functions.payload import HTTP_ERROR, OK
from smogwatch.operators.rollup import rebuild_daily_avg

TS = "timestamp_utc"


def slot_hours(as_of, hours_back: int = 12) -> list[dt.datetime]:
    """The whole hours 1..``hours_back`` before ``as_of``'s hour, oldest first."""
    top = hour_start(as_of)
    return [top - dt.timedelta(hours=k) for k in range(hours_back, 0, -1)]


def backfill_grid(locations: DataFrame, as_of, hours_back: int = 12) -> DataFrame:
    """Every location paired with each of the previous ``hours_back`` whole hours."""
    hours = F.array(*[ts_lit(h) for h in slot_hours(as_of, hours_back)])
    return locations.select("city", "state", "country", F.explode(hours).alias(TS))


def _stored_slots(readings: DataFrame, as_of, hours_back: int) -> DataFrame:
    """Distinct stored keys inside the slot hours (repeats folded map-side)."""
    hours = slot_hours(as_of, hours_back)
    return (
        readings.where(
            (F.col(TS) >= ts_lit(hours[0])) & (F.col(TS) <= ts_lit(hours[-1])) & F.col("city").isNotNull()
        )
        .select("city", TS)
        .distinct()
    )


def missing_slots(locations: DataFrame, readings: DataFrame, as_of, hours_back: int = 12) -> DataFrame:
    """Slots without a reading at exactly that city and instant."""
    grid = backfill_grid(locations, as_of, hours_back).select("city", TS)
    return grid.join(_stored_slots(readings, as_of, hours_back), ["city", TS], "left_anti")


def existing_slots(locations: DataFrame, readings: DataFrame, as_of, hours_back: int = 12) -> DataFrame:
    """Slots already stored, once each however many readings match."""
    grid = backfill_grid(locations, as_of, hours_back).select("city", TS)
    return grid.join(_stored_slots(readings, as_of, hours_back), ["city", TS], "left_semi")


def backfill_plan(locations: DataFrame, readings: DataFrame, snapshot: DataFrame, as_of,
                  hours_back: int = 12) -> DataFrame:
    """Outcome of every slot: ``city, timestamp_utc, outcome, aqi``.

    ``skipped`` when stored; otherwise the city's current snapshot decides:
    ``inserted`` (with its value, possibly NULL) when it is ``ok``,
    ``http_error`` for a bad status and ``error`` for anything else or no
    response.  The existence test comes before the value, so a stored slot
    is never reported as an error.
    """
    grid = backfill_grid(locations, as_of, hours_back).select("city", TS)
    stored = _stored_slots(readings, as_of, hours_back).withColumn("_stored", F.lit(True))
    snap = snapshot.select(F.col("city").alias("_scity"), F.col("outcome").alias("_snap"),
                           F.col("aqi").alias("_saqi"))
    flagged = grid.join(stored, ["city", TS], "left").join(
        snap, F.col("city") == F.col("_scity"), "left"
    )
    outcome = (
        F.when(F.col("_stored"), F.lit("skipped"))
        .when(F.col("_snap") == OK, F.lit("inserted"))
        .when(F.col("_snap") == HTTP_ERROR, F.lit(HTTP_ERROR))
        .otherwise(F.lit("error"))
    )
    return flagged.select(
        "city", TS, outcome.alias("outcome"),
        F.when(outcome == "inserted", F.col("_saqi")).cast("int").alias("aqi"),
    )


def missing_hours_history(locations: DataFrame, readings: DataFrame, start, end) -> DataFrame:
    """Every whole hour in ``[start, end)`` in which a location has no reading at all.

    A reading anywhere inside the hour covers it, NULL AQI included.  The
    stored side is folded to distinct ``(city, hour)`` pairs with partial
    aggregation before the anti join.
    """
    start, end = to_instant(start), to_instant(end)
    n_hours = int((end - start).total_seconds() // 3600)
    if n_hours <= 0:
        return locations.select("city", ts_lit(start).alias("hour_start")).limit(0)
    hours = F.sequence(ts_lit(start), ts_lit(start + dt.timedelta(hours=n_hours - 1)),
                       F.expr("INTERVAL 1 HOUR"))
    grid = locations.select("city", F.explode(hours).alias("hour_start"))
    seen = (
        readings.where((F.col(TS) >= ts_lit(start)) & (F.col(TS) < ts_lit(end)) & F.col("city").isNotNull())
        .select("city", F.date_trunc("hour", F.col(TS)).alias("hour_start"))
        .distinct()
    )
    return grid.join(seen, ["city", "hour_start"], "left_anti")


def inserted_rows(outcomes: DataFrame) -> DataFrame:
    """The readings a backfill appends: its ``inserted`` slots as ``city, aqi, timestamp_utc``."""
    return outcomes.where(F.col("outcome") == "inserted").select("city", "aqi", TS)


def refreshed_days(readings: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Rollup rows, after the insert, of every UTC day that received an inserted slot.

    The affected days are few (at most ``hours_back / 24 + 1``), so they are
    collected and the stored readings are cut to those days at the scan.
    """
    inserted = inserted_rows(outcomes)
    days = [r["d"] for r in inserted.select(F.to_date(TS).alias("d")).distinct().collect()]
    if not days:
        return rebuild_daily_avg(readings.limit(0))
    touched = None
    for d in days:
        touched = on_day(F.col(TS), d) if touched is None else touched | on_day(F.col(TS), d)
    combined = readings.where(touched).select("city", "aqi", TS).unionByName(inserted)
    return rebuild_daily_avg(combined)


def daily_gap_hours(locations: DataFrame, readings: DataFrame, start, end) -> DataFrame:
    """Per location and UTC day of ``[start, end)``: whole hours without any reading.

    ``start`` and ``end`` are days (``end`` exclusive).  One row per location
    and day, 0 when every hour is covered, so the worst-served city-days can
    be ranked for backfill.
    """
    first, last = to_instant(start).date(), to_instant(end).date()
    covered = (
        readings.where((F.col(TS) >= ts_lit(day_start(first))) & (F.col(TS) < ts_lit(day_start(last))))
        .groupBy("city", F.to_date(TS).alias("date"))
        .agg(F.expr(f"bit_count(bit_or(shiftleft(1, hour({TS}))))").alias("_hours"))
    )
    days = F.sequence(F.lit(first), F.lit(max(last - dt.timedelta(days=1), first)))
    grid = locations.select("city", F.explode(days).alias("date")).where(F.col("date") < F.lit(last))
    return grid.join(covered, ["city", "date"], "left").select(
        "city", "date", (F.lit(24) - F.coalesce("_hours", F.lit(0))).cast("long").alias("missing_hours"))

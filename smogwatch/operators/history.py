"""Reports over the whole stored history: late arrivals, pollution episodes and hourly series.

A dense sensor feed can hold a large share of all readings.  Rows are therefore
folded per hour, instant or day first, and only those few rows of a city are
put in time order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogwatch.functions.clock import to_instant, ts_lit, utc_date
from smogwatch.functions.payload import OK, classify
from smogwatch.operators.backfill import missing_hours_history

TS = "timestamp_utc"


def late_arrivals(readings: DataFrame, arrivals: DataFrame, late_hours: int = 14) -> DataFrame:
    """Per UTC day, the readings stored more than ``late_hours`` after their instant.

    Shows which days changed after they were reported.  ``unknown`` counts
    readings without a logged time of storage.
    """
    delay = F.unix_micros("stored_at") - F.unix_micros(TS)
    late = F.coalesce(delay > late_hours * 3_600_000_000, F.lit(False))
    per_city = (
        readings.where(F.col(TS).isNotNull())
        .join(arrivals.select("ingest_seq", "stored_at"), "ingest_seq", "left")
        .groupBy(utc_date(F.col(TS)).alias("date"), "city")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(F.col("stored_at").isNull()).alias("unknown"),
            F.count_if(late).alias("late"),
            F.max(F.when(late, delay)).alias("delay"),
            F.max(F.when(late, F.col("stored_at"))).alias("last_stored_at"),
        )
    )
    return per_city.groupBy("date").agg(
        F.sum("readings").alias("readings"),
        F.sum("unknown").alias("unknown"),
        F.sum("late").alias("late"),
        F.count_if((F.col("late") > 0) & F.col("city").isNotNull()).alias("late_cities"),
        F.floor(F.max("delay") / 1_000_000).cast("long").alias("max_delay_s"),
        F.max("last_stored_at").alias("last_stored_at"),
    )


def _joined(pieces: DataFrame, keys: list[str], gap_hours: int) -> DataFrame:
    """Merge pieces of the same ``keys`` that lie at most ``gap_hours`` apart."""
    order = Window.partitionBy(*keys).orderBy("started_at")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(order))
    return (
        pieces.withColumn("_starts", F.when(pause > gap_hours * 3_600_000_000, 1).otherwise(0))
        .withColumn("_episode", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "_episode")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("breaches").alias("breaches"),
            F.min("peak").alias("peak"),
        )
        .drop("_episode")
    )


def pollution_episodes(readings: DataFrame, threshold: int = 150, gap_hours: int = 2) -> DataFrame:
    """Successive readings at or above ``threshold``, joined into one row per episode and city.

    A pause of more than ``gap_hours`` starts a new episode.  Episodes are built
    within each day and then joined across days, so a city's final pass sees a
    few rows per day.  ``peak_at`` is the first instant with the highest value.
    """
    peak = F.struct((-F.col("aqi").cast("long")).alias("low"), F.col(TS).alias("at"))
    instants = (
        readings.where((F.col("aqi") >= threshold) & F.col(TS).isNotNull())
        .groupBy("city", TS)
        .agg(F.count(F.lit(1)).alias("breaches"), F.min(peak).alias("peak"))
        .select("city", utc_date(F.col(TS)).alias("day"), F.col(TS).alias("started_at"), F.col(TS).alias("ended_at"),
                "breaches", "peak")
    )
    episodes = _joined(_joined(instants, ["city", "day"], gap_hours), ["city"], gap_hours)
    return episodes.select(
        "city", "started_at", "ended_at", "breaches",
        (-F.col("peak.low")).cast("int").alias("peak_aqi"), F.col("peak.at").alias("peak_at"),
    )


def outage_report(locations: DataFrame, readings: DataFrame, responses: DataFrame, start, end) -> DataFrame:
    """Successive hours of ``[start, end)`` without any reading, joined into one row per outage and location.

    The landed responses tell why hours are missing: a value arrived but is not stored
    (``lost_hours``, which can be recovered), every request failed (``failed_hours``), or
    none was made (``unasked_hours``).
    """
    answered = (
        classify(responses.where((F.col(TS) >= ts_lit(start)) & (F.col(TS) < ts_lit(end))))
        .groupBy("city", F.date_trunc("hour", F.col(TS)).alias("hour_start"))
        .agg(F.max(F.col("outcome") == OK).alias("arrived"))
    )
    missing = missing_hours_history(locations, readings, start, end).join(answered, ["city", "hour_start"], "left")
    hour = F.unix_seconds("hour_start") / 3600
    outage = (hour - F.row_number().over(Window.partitionBy("city").orderBy("hour_start"))).cast("long")
    return missing.withColumn("outage", outage).groupBy("city", "outage").agg(
        F.min("hour_start").alias("started_at"),
        (F.max("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("ended_at"),
        F.count(F.lit(1)).alias("hours"),
        F.count_if("arrived").alias("lost_hours"),
        F.count_if(~F.col("arrived")).alias("failed_hours"),
        F.count_if(F.col("arrived").isNull()).alias("unasked_hours"),
    ).drop("outage")


def hourly_series(locations: DataFrame, readings: DataFrame, start, end, max_gap: int = 12) -> DataFrame:
    """One row per location and whole hour of ``[start, end)``: ``city, hour_start, aqi, method``.

    An hour's value is the mean of its measurements.  Readings exactly on the
    hour are backfilled copies of a later value and do not count, nor do
    negative ones.  Gaps of at most ``max_gap`` hours are filled on the straight
    line between the measured hours around them; longer ones stay NULL.
    """
    start, end = to_instant(start), to_instant(end)
    reach = dt.timedelta(hours=max_gap + 1)
    hour = F.date_trunc("hour", F.col(TS))
    measured = (
        readings.where((F.col(TS) >= ts_lit(start - reach)) & (F.col(TS) < ts_lit(end + reach)))
        .where((F.col("aqi") >= 0) & (F.col(TS) != hour))
        .groupBy("city", hour.alias("hour"))
        .agg(F.avg("aqi").alias("mean"))
    )
    order = Window.partitionBy("city").orderBy("hour")
    ahead = F.unix_seconds(F.lead("hour").over(order)) - F.unix_seconds("hour")
    spans = measured.select(
        "city", "hour", "mean", F.lead("mean").over(order).alias("next_mean"), (ahead / 3600).cast("int").alias("hours")
    )
    last_step = F.when(F.col("hours") <= max_gap + 1, F.col("hours") - 1).otherwise(0)
    steps = spans.select("*", F.explode(F.sequence(F.lit(0), last_step)).alias("step"))
    between = F.col("mean") + (F.col("next_mean") - F.col("mean")) * F.col("step") / F.col("hours")
    values = steps.select(
        "city",
        F.timestamp_seconds(F.unix_seconds("hour") + F.col("step") * 3600).alias("hour_start"),
        F.when(F.col("step") == 0, F.col("mean")).otherwise(between).alias("aqi"),
        F.when(F.col("step") == 0, "measured").otherwise("interpolated").alias("method"),
    )
    n_hours = max(int((end - start).total_seconds() // 3600), 0)
    hours = F.transform(F.sequence(F.lit(1), F.lit(max(n_hours, 1))), lambda k: F.timestamp_seconds(
        F.unix_seconds(ts_lit(start)) + (k - 1) * 3600))
    grid = locations.select("city", F.explode(hours).alias("hour_start")).where(F.col("hour_start") < ts_lit(end))
    return grid.join(values, ["city", "hour_start"], "left").select(
        "city", "hour_start", "aqi", F.coalesce("method", F.lit("missing")).alias("method"))

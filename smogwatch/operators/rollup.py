"""The per-city daily average rollup.

A reading's day is the UTC date of its instant; rows without an instant belong
to no day.  Readings count as stored (duplicates, negatives, out-of-range
values).  The mean is over non-null AQI values, rounded half away from zero
to an integer and NULL when a city-day has only NULL values.  Each grouping is
by ``(city, date)``, so a dense city spreads over its days and partial
aggregation keeps the shuffle at one row per task and group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.functions.clock import on_day, to_day, utc_date
from smogwatch.functions.rounding import rounded_mean

TS = "timestamp_utc"
ROLLUP_COLUMNS = ["city", "date", "avg_aqi"]


def _city_day_means(readings: DataFrame) -> DataFrame:
    return (
        readings.where(F.col(TS).isNotNull())
        .groupBy("city", utc_date(F.col(TS)).alias("date"))
        .agg(F.sum(F.col("aqi").cast("long")).alias("_s"), F.count("aqi").alias("_n"))
        .select("city", "date", rounded_mean("_s", "_n").alias("avg_aqi"))
    )


def daily_city_avg(readings: DataFrame, day) -> DataFrame:
    """Rollup rows of one UTC ``day``: one per city with a reading that day."""
    return _city_day_means(readings.where(on_day(F.col(TS), to_day(day))))


def rebuild_daily_avg(readings: DataFrame) -> DataFrame:
    """The whole rollup recomputed from all readings."""
    return _city_day_means(readings)


def replace_day(stored: DataFrame, fresh: DataFrame, day) -> DataFrame:
    """The stored rollup with every row of ``day`` replaced by ``fresh``.

    Rows of other days are kept as stored, repeated pairs and NULLs included;
    an empty ``fresh`` clears the day.
    """
    day = to_day(day)
    kept = stored.where(F.col("date").isNull() | (F.col("date") != F.lit(day)))
    return kept.select(*ROLLUP_COLUMNS).unionByName(
        fresh.where(F.col("date") == F.lit(day)).select(*ROLLUP_COLUMNS)
    )


def stale_daily_avg(stored: DataFrame, readings: DataFrame) -> DataFrame:
    """Stored rollup rows that disagree with the readings, and pairs the rollup lacks.

    ``orphan``: a stored row whose (city, date) has no readings.  ``stale``: a
    stored value that differs from the recomputed one (NULL against a value
    differs).  ``missing``: a recomputed pair with no stored row.  Each stored
    row is compared, repeated pairs included.
    """
    fresh = rebuild_daily_avg(readings).select(
        F.col("city").alias("_rc"), F.col("date").alias("_rd"), F.col("avg_aqi").alias("recomputed_avg"),
        F.lit(True).alias("_has"),
    )
    s = stored.select("city", "date", F.col("avg_aqi").alias("stored_avg"), F.lit(True).alias("_stored"))
    cond = [s["city"].eqNullSafe(fresh["_rc"]), s["date"] == fresh["_rd"]]
    joined = s.join(fresh, cond, "full_outer")
    status = (
        F.when(F.col("_stored").isNull(), F.lit("missing"))
        .when(F.col("_has").isNull(), F.lit("orphan"))
        .when(~F.col("stored_avg").eqNullSafe(F.col("recomputed_avg")), F.lit("stale"))
    )
    return (
        joined.select(
            F.when(F.col("_stored").isNull(), F.col("_rc")).otherwise(F.col("city")).alias("city"),
            F.coalesce(F.col("date"), F.col("_rd")).alias("date"),
            "stored_avg",
            "recomputed_avg",
            status.alias("status"),
        ).where(F.col("status").isNotNull())
    )


def rollup_coverage(stored: DataFrame, readings: DataFrame) -> DataFrame:
    """Per UTC day: cities with readings, cities in the stored rollup, and cities in both.

    Cities are compared exactly and NULL cities are not counted.  Days
    present on either side appear; the distinct ``(date, city)`` pairs of
    each side are folded before the join.
    """
    have = (
        readings.where(F.col(TS).isNotNull() & F.col("city").isNotNull())
        .select(utc_date(F.col(TS)).alias("date"), "city").distinct()
        .withColumn("_r", F.lit(1))
    )
    kept = stored.where(F.col("city").isNotNull()).select("date", "city").distinct().withColumn("_s", F.lit(1))
    both = have.join(kept, ["date", "city"], "full_outer")
    return both.groupBy("date").agg(
        F.count("_r").cast("long").alias("reading_cities"),
        F.count("_s").cast("long").alias("stored_cities"),
        F.count_if(F.col("_r").isNotNull() & F.col("_s").isNotNull()).cast("long").alias("covered_cities"),
    )

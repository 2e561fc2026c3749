"""Dashboard datasets over the readings table.

Reports read the table as stored: repeated keys, negative values and rows
stamped after ``as_of`` all count, and nothing is de-duplicated implicitly.
Lower time bounds are inclusive and there is no upper bound.  Three different
"weeks" are in use: the trend starts at midnight ``days`` days before today
(``days + 1`` dates), the top-cities chart starts on Monday, and the rolling
comparison window is ``days * 24`` hours.

Aggregations group by city or by (city, day) and rely on partial
(map-side) aggregation, so a city holding a large share of all rows costs one
partial row per task rather than one oversized task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.functions.clock import on_day, to_day, to_instant, ts_lit, utc_date, week_start
from smogwatch.functions.rounding import percent_change_1dp, rounded_mean, rounded_mean_1dp
from smogwatch.functions.text import trend_label

TS = "timestamp_utc"
READING_COLUMNS = ["ingest_seq", "city", "aqi", TS]


def _sum_count(aqi="aqi"):
    return F.sum(F.col(aqi).cast("long")), F.count(aqi)


def daily_trend(readings: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Mean AQI of all readings per UTC day from midnight ``days`` days before ``as_of``'s date.

    The mean is over all cities together, not a mean of city means.
    Columns ``date, avg_aqi``, ordered by date.
    """
    start = dt.datetime.combine(to_instant(as_of).date() - dt.timedelta(days=days), dt.time())
    s, n = _sum_count()
    return (
        readings.where(F.col(TS) >= ts_lit(start))
        .groupBy(utc_date(F.col(TS)).alias("date"))
        .agg(s.alias("_s"), n.alias("_n"))
        .select("date", rounded_mean("_s", "_n").alias("avg_aqi"))
        .orderBy("date")
    )


def weekly_top_cities(readings: DataFrame, as_of, k: int = 5) -> DataFrame:
    """The ``k`` cities with the highest peak AQI since Monday 00:00 UTC of ``as_of``'s week.

    Cities without any non-null value sort first (NULL peak), then by peak
    descending and city ascending (NULL city last).  Columns ``city, max_aqi``.
    """
    week = readings.where(F.col(TS) >= ts_lit(week_start(as_of)))
    return top_cities(week.groupBy("city").agg(F.max("aqi").alias("max_aqi")), k)


def top_cities(peaks: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` of ``peaks(city, max_aqi)``, in the order of ``weekly_top_cities``."""
    return peaks.orderBy(F.desc_nulls_first("max_aqi"), F.asc_nulls_last("city")).limit(k)


def reading_history(readings: DataFrame) -> DataFrame:
    """Every reading, newest first (NULL instants first), then by city."""
    return readings.select("city", "aqi", TS).orderBy(F.desc_nulls_first(TS), F.asc_nulls_first("city"))


def date_bounds(readings: DataFrame) -> DataFrame:
    """One row: first and last UTC day holding a non-null instant (NULLs when there is none)."""
    return readings.agg(
        utc_date(F.min(TS)).alias("min_date"), utc_date(F.max(TS)).alias("max_date")
    )


def latest_day(readings: DataFrame) -> dt.date | None:
    """The last UTC day holding data; one small aggregate job."""
    row = date_bounds(readings).first()
    return row["max_date"] if row else None


def list_cities(readings: DataFrame) -> DataFrame:
    """Distinct city values (NULL is one value) with the last instant seen, most recent first."""
    return (
        readings.groupBy("city")
        .agg(F.max(TS).alias("last_seen"))
        .orderBy(F.desc_nulls_first("last_seen"))
    )


def _city_filter(df: DataFrame, cities: Sequence[str] | None) -> DataFrame:
    if cities is None:
        return df
    if len(cities) == 0:
        return df.limit(0)
    return df.where(F.col("city").isin(list(cities)))


def day_slice(readings: DataFrame, day=None, cities: Sequence[str] | None = None) -> DataFrame:
    """Readings of UTC ``day`` for ``cities``, oldest first.

    ``day`` defaults to the latest day with data and ``cities`` to every city
    (the NULL city included); an empty list selects nothing.
    """
    day = to_day(day) if day is not None else latest_day(readings)
    if day is None:
        return readings.select(*READING_COLUMNS).limit(0)
    sliced = readings.where(on_day(F.col(TS), day)).select(*READING_COLUMNS)
    return _city_filter(sliced, cities).orderBy(TS)


def city_series(readings: DataFrame, day=None, cities: Sequence[str] | None = None) -> DataFrame:
    """One day's readings laid out as one time-ordered series per city.

    ``cities`` defaults to every non-null city.  Rows are ordered by city and
    time, so a chart reads each series as one contiguous run; the sort is a
    distributed range sort, not a loop over cities.
    """
    day = to_day(day) if day is not None else latest_day(readings)
    cols = ["city", TS, "aqi", "ingest_seq"]
    if day is None:
        return readings.select(*cols).limit(0)
    sliced = readings.where(on_day(F.col(TS), day))
    if cities is None:
        sliced = sliced.where(F.col("city").isNotNull())
    else:
        sliced = _city_filter(sliced, cities)
    return sliced.select(*cols).orderBy("city", TS)


def recent_readings(readings: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Readings of the rolling ``days * 24`` hours before ``as_of`` (inclusive), oldest first."""
    start = to_instant(as_of) - dt.timedelta(hours=24 * days)
    return readings.where(F.col(TS) >= ts_lit(start)).select(*READING_COLUMNS).orderBy(TS)


def comparison_candidates(readings: DataFrame, as_of, exclude: str | None = None, days: int = 7) -> DataFrame:
    """Cities seen in the rolling window, earliest first, without the city ``exclude``."""
    start = to_instant(as_of) - dt.timedelta(hours=24 * days)
    df = readings.where(F.col(TS) >= ts_lit(start))
    if exclude is not None:
        df = df.where(~F.col("city").eqNullSafe(F.lit(exclude)))
    return df.groupBy("city").agg(F.min(TS).alias("first_seen")).orderBy("first_seen")


def compare_cities(readings: DataFrame, as_of, city1: str, city2: str, days: int = 7) -> DataFrame:
    """Two cities' mean AQI per shared instant of the rolling window.

    This is a pivot on two fixed values written as conditional aggregates,
    so names with dots or spaces need no quoting and no discovery job runs.
    Only instants where both cities have a mean are kept.
    """
    start = to_instant(as_of) - dt.timedelta(hours=24 * days)
    city = F.col("city")
    return (
        readings.where((F.col(TS) >= ts_lit(start)) & city.isin([city1, city2]))
        .groupBy(TS)
        .agg(
            F.avg(F.when(city == F.lit(city1), F.col("aqi"))).alias("city1_aqi"),
            F.avg(F.when(city == F.lit(city2), F.col("aqi"))).alias("city2_aqi"),
        )
        .where(F.col("city1_aqi").isNotNull() & F.col("city2_aqi").isNotNull())
        .orderBy(TS)
    )


def day_over_day(readings: DataFrame, as_of) -> DataFrame:
    """Per-city change of mean AQI from yesterday to today (UTC days of ``as_of``).

    One scan and one grouping: sums and counts for both days are conditional
    aggregates, and a city is kept when it has rows on both days.  Means are
    rounded to one decimal; the change comes from the unrounded means,
    computed exactly.  Largest rise first, NULL changes first.
    """
    today = to_instant(as_of).date()
    yesterday = today - dt.timedelta(days=1)
    ts = F.col(TS)
    is_t = on_day(ts, today)
    is_y = on_day(ts, yesterday)
    aqi = F.col("aqi").cast("long")
    start = dt.datetime.combine(yesterday, dt.time())
    end = dt.datetime.combine(today + dt.timedelta(days=1), dt.time())
    return (
        readings.where((ts >= ts_lit(start)) & (ts < ts_lit(end)) & F.col("city").isNotNull())
        .groupBy("city")
        .agg(
            F.sum(F.when(is_t, aqi)).alias("_ts"),
            F.count(F.when(is_t, aqi)).alias("_tn"),
            F.count_if(is_t).alias("_tr"),
            F.sum(F.when(is_y, aqi)).alias("_ys"),
            F.count(F.when(is_y, aqi)).alias("_yn"),
            F.count_if(is_y).alias("_yr"),
        )
        .where((F.col("_tr") > 0) & (F.col("_yr") > 0))
        .select(
            "city",
            rounded_mean_1dp("_ts", "_tn").alias("today_avg"),
            rounded_mean_1dp("_ys", "_yn").alias("yesterday_avg"),
            percent_change_1dp("_ts", "_tn", "_ys", "_yn").alias("percent_change"),
        )
        .orderBy(F.desc_nulls_first("percent_change"))
    )


def trend_table(changes: DataFrame) -> DataFrame:
    """Label a ``day_over_day`` result for display, keeping its order."""
    return changes.select(
        "city", "yesterday_avg", "today_avg", trend_label(F.col("percent_change")).alias("trend")
    )


# US AQI category upper bounds (inclusive): good, moderate, unhealthy for
# sensitive groups, unhealthy, very unhealthy; anything above is hazardous.
AQI_CATEGORIES = [
    ("good", 50),
    ("moderate", 100),
    ("unhealthy_sensitive", 150),
    ("unhealthy", 200),
    ("very_unhealthy", 300),
    ("hazardous", None),
]


def aqi_category_counts(readings: DataFrame) -> DataFrame:
    """Readings per city, UTC day and US AQI category.

    Negative and missing values fall in no category.  One row per
    ``(city, date)`` with any reading; a NULL city is one group.
    """
    aqi = F.col("aqi")
    lower = 0
    counts = []
    for name, upper in AQI_CATEGORIES:
        cond = aqi >= lower if upper is None else (aqi >= lower) & (aqi <= upper)
        counts.append(F.count_if(cond).cast("long").alias(name))
        lower = (upper or 0) + 1
    return (
        readings.where(F.col(TS).isNotNull())
        .groupBy("city", utc_date(F.col(TS)).alias("date"))
        .agg(*counts)
    )


def hourly_profile(readings: DataFrame) -> DataFrame:
    """Mean AQI per city and UTC hour of day (0-23) over all stored readings.

    Shows each city's daily cycle.  Means are over non-null values, rounded
    half away from zero, NULL when a city-hour has none; ``readings`` counts
    every row.  A NULL city is one group.
    """
    s, n = _sum_count()
    return (
        readings.where(F.col(TS).isNotNull())
        .groupBy("city", F.hour(TS).alias("hour"))
        .agg(F.count(F.lit(1)).cast("long").alias("readings"), s.alias("_s"), n.alias("_n"))
        .select("city", "hour", "readings", rounded_mean("_s", "_n").alias("avg_aqi"))
    )


def monthly_city_summary(readings: DataFrame, threshold: int = 150) -> DataFrame:
    """Per city and calendar month (UTC): rows, mean and peak AQI, and days with a breach.

    ``breach_days`` counts distinct UTC days holding a reading at or above
    ``threshold``.  Rows are folded per city and day, then per city and month.
    """
    s, n = _sum_count()
    days = readings.where(F.col(TS).isNotNull()).groupBy("city", utc_date(F.col(TS)).alias("_d")).agg(
        F.count(F.lit(1)).alias("_rows"), s.alias("_s"), n.alias("_n"), F.max("aqi").alias("_max"))
    months = days.groupBy("city", F.trunc("_d", "month").alias("month")).agg(
        F.sum("_rows").alias("readings"), F.sum("_s").alias("_s"), F.sum("_n").alias("_n"), F.max("_max").alias("max_aqi"),
        F.count_if(F.col("_max") >= threshold).alias("breach_days"))
    return months.select("city", "month", "readings", rounded_mean("_s", "_n").alias("avg_aqi"), "max_aqi", "breach_days")

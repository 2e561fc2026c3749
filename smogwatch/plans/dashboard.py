"""The dashboard page as one job.

The page shows a trend line, the week's top cities, the reading history, a
day slice with per-city series, a two-city comparison and the day-over-day
table.  ``refresh`` computes all of them for one ``as_of``; ``refresh_rows``
puts them into one table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.functions.clock import to_instant, ts_lit, utc_date, week_start
from smogwatch.operators import reports
from smogwatch.sources.checkpoint import pin

TS = "timestamp_utc"


def city_summary(readings: DataFrame, as_of, days: int = 7) -> DataFrame:
    """One row per city with what the panels on whole cities show, from one scan.

    ``first, last``: first and last instant; ``in_week, peak``: rows and highest AQI since
    Monday; ``first_recent``: first instant within the last ``days`` times 24 hours.
    """
    monday = F.col(TS) >= ts_lit(week_start(as_of))
    recent = F.col(TS) >= ts_lit(to_instant(as_of) - dt.timedelta(hours=24 * days))
    return readings.groupBy("city").agg(
        F.min(TS).alias("first"), F.max(TS).alias("last"), F.count_if(monday).alias("in_week"),
        F.max(F.when(monday, F.col("aqi"))).alias("peak"), F.min(F.when(recent, F.col(TS))).alias("first_recent"))


def refresh(readings: DataFrame, as_of, pair: tuple[str, str]) -> dict[str, DataFrame]:
    """All dashboard datasets for ``as_of``, keyed by panel name.

    The four panels on whole cities share one row per city, which is computed once.
    """
    changes = reports.day_over_day(readings, as_of)
    cities = pin(city_summary(readings, as_of))
    bounds = cities.agg(utc_date(F.min("first")).alias("min_date"), utc_date(F.max("last")).alias("max_date"))
    day = bounds.first()["max_date"]
    peaks = cities.where("in_week > 0").select("city", F.col("peak").alias("max_aqi"))
    others = cities.where(F.col("first_recent").isNotNull() & ~F.col("city").eqNullSafe(F.lit(pair[0])))
    return {
        "daily_trend": reports.daily_trend(readings, as_of),
        "date_bounds": bounds,
        "list_cities": cities.select("city", F.col("last").alias("last_seen")).orderBy(F.desc_nulls_first("last_seen")),
        "weekly_top_cities": reports.top_cities(peaks),
        "reading_history": reports.reading_history(readings),
        "day_slice": reports.day_slice(readings, day),
        "city_series": reports.city_series(readings, day),
        "comparison_candidates": others.select("city", F.col("first_recent").alias("first_seen")).orderBy("first_seen"),
        "compare_cities": reports.compare_cities(readings, as_of, pair[0], pair[1]),
        "day_over_day": changes,
        "trend_table": reports.trend_table(changes),
    }


def refresh_rows(readings: DataFrame, as_of, pair: tuple[str, str]) -> DataFrame:
    """The content of all panels as one table: ``panel`` and each ``row`` as a JSON object."""
    parts = [df.select(F.lit(name).alias("panel"), F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row"))
             for name, df in refresh(readings, as_of, pair).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""Hourly AQI forecasts one day ahead, with a backtest over the past days.

Readings are folded to one row per city and hour first.  Each of those rows then
counts towards the forecasts of the following eight days, so the work grows with
cities and hours, not with how densely a city reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogwatch.functions.clock import day_start, to_instant, ts_lit, utc_date

TS = "timestamp_utc"

#: Days that a reading counts for.
REACH = 8
#: Weight of a value against one that is a day newer: for a city's level, and for its pattern over the day.
LEVEL_DECAY, PATTERN_DECAY = 0.1, 0.8


def forecast_next_day(locations: DataFrame, readings: DataFrame, as_of, days: int = 7) -> DataFrame:
    """``city, hour_start, forecast, actual, previous`` per location and hour.

    Covers the ``days`` dates before ``as_of``'s, that date and the next one.  A
    forecast is the city's level over the latest days plus how far that hour usually
    lies above or below the mean of its day.  It only uses readings before its date
    and before ``as_of``, so comparing it with ``actual`` is a fair backtest.
    ``previous`` is the value 24 hours earlier, the simplest forecast to beat.
    Negative readings do not count.
    """
    as_of = to_instant(as_of)
    first, last = as_of.date() - dt.timedelta(days=days), as_of.date() + dt.timedelta(days=1)
    low, high = day_start(first - dt.timedelta(days=REACH)), day_start(last + dt.timedelta(days=1))
    known = F.col(TS) < ts_lit(as_of)
    hourly = (
        readings.where((F.col(TS) >= ts_lit(low)) & (F.col(TS) < ts_lit(high)) & (F.col("aqi") >= 0))
        .groupBy("city", F.date_trunc("hour", F.col(TS)).alias("hour_start"))
        .agg(
            F.avg("aqi").alias("actual"),
            F.avg(F.when(known, F.col("aqi"))).alias("known"),
        )
    )
    age = F.explode(F.sequence(F.lit(1), F.lit(REACH))).alias("age")
    near, far = F.pow(F.lit(LEVEL_DECAY), F.col("age")), F.pow(F.lit(PATTERN_DECAY), F.col("age"))
    date = utc_date(F.col("hour_start"))
    day_mean = F.avg("known").over(Window.partitionBy("city", date))
    by_hour = (
        hourly.where("known IS NOT NULL")
        .select("city", "hour_start", "known", (F.col("known") - day_mean).alias("above"))
        .select("*", age)
        .groupBy("city", F.date_add(date, F.col("age")).alias("date"), F.hour("hour_start").alias("hour"))
        .agg(F.sum(near * F.col("known")).alias("total"), F.sum(near).alias("weight"),
             (F.sum(far * F.col("above")) / F.sum(far)).alias("pattern"))
    )
    level = by_hour.groupBy("city", "date").agg((F.sum("total") / F.sum("weight")).alias("level"))

    hours = F.sequence(ts_lit(day_start(first)), ts_lit(high - dt.timedelta(hours=1)), F.expr("INTERVAL 1 HOUR"))
    grid = locations.select("city", F.explode(hours).alias("hour_start")).select(
        "*", utc_date(F.col("hour_start")).alias("date"), F.hour("hour_start").alias("hour"))
    day_before = hourly.select(
        "city", (F.col("hour_start") + F.expr("INTERVAL 24 HOURS")).alias("hour_start"), F.col("actual").alias("previous"))
    forecast = F.when(F.col("level").isNotNull(), F.greatest(F.col("level") + F.coalesce("pattern", F.lit(0.0)), F.lit(0.0)))
    return (
        grid.join(level, ["city", "date"], "left")
        .join(by_hour, ["city", "date", "hour"], "left")
        .join(hourly.select("city", "hour_start", "actual"), ["city", "hour_start"], "left")
        .join(day_before, ["city", "hour_start"], "left")
        .select("city", "hour_start", forecast.alias("forecast"), "actual", "previous")
    )

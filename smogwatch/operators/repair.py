"""Corrections of stored readings: misspelt cities and instants stamped with the local clock.

Old inserts wrote some cities in another case or with blanks around them, and stored the
local time of some readings as if it were UTC.  Both split a city's series and hide repeats,
which are dropped once the keys are right.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogwatch.functions.clock import utc_date

TS = "timestamp_utc"


def name_key(city: Column) -> Column:
    """A city name in lower case without white space of any kind around it."""
    return F.lower(F.regexp_replace(city, r"(?U)^\s+|\s+$", ""))


def spelling_fixes(cities: DataFrame, locations: DataFrame) -> DataFrame:
    """``city, right`` for every misspelt name in ``cities(city)`` that stands for exactly one location."""
    known = locations.where("city IS NOT NULL").select("city").distinct()
    unique = known.groupBy(name_key(F.col("city")).alias("name")).agg(F.min("city").alias("right"), F.count("*").alias("n")).where("n = 1")
    unknown = cities.where("city IS NOT NULL").select("city").distinct().join(known, "city", "left_anti")
    return unknown.withColumn("name", name_key(F.col("city"))).join(unique, "name").select("city", "right")


def corrected_readings(readings: DataFrame, arrivals: DataFrame, locations: DataFrame, offset_hours: int = 7) -> DataFrame:
    """Readings with right cities and instants, plus ``changed`` and the stored instant as ``stored_utc``.

    A reading cannot be stored before its instant.  If it seems so, by no more than
    ``offset_hours``, a local clock was stored as UTC.  Without a time of storing, the
    instant stays.  Misspelt names are few beside the readings, so every task gets them all.
    """
    fixes = spelling_fixes(readings, locations)
    stored = arrivals.where("stored_at IS NOT NULL").select("ingest_seq", "stored_at")
    ahead = (F.col("stored_at") < F.col(TS)) & (F.col(TS) <= F.col("stored_at") + F.make_dt_interval(hours=F.lit(offset_hours)))
    early = F.coalesce(ahead, F.lit(False))
    return readings.join(F.broadcast(fixes), "city", "left").join(stored, "ingest_seq", "left").select(
        "ingest_seq", F.coalesce("right", "city").alias("city"), "aqi",
        F.when(early, F.col(TS) - F.make_dt_interval(hours=F.lit(offset_hours))).otherwise(F.col(TS)).alias(TS),
        (F.col("right").isNotNull() | early).alias("changed"), F.col(TS).alias("stored_utc"),
    )


def repair_status(corrected: DataFrame) -> DataFrame:
    """Adds ``date`` and ``status``: ``removed`` for rows that repeat an earlier key, else ``corrected`` or ``kept``.

    The rows come out in ranges of days and instants, as a store keeps them.  So one
    shuffle serves both the search for repeats and a later write.
    """
    key = ["date", TS, "city"]
    place = F.row_number().over(Window.partitionBy(*key).orderBy("ingest_seq", "changed"))
    status = F.when(F.col("place") > 1, "removed").when(F.col("changed"), "corrected").otherwise("kept")
    rows = corrected.withColumn("date", utc_date(F.col(TS))).repartitionByRange(*key)
    return rows.withColumn("place", place).withColumn("status", status).drop("place")

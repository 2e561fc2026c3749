"""Threshold alerts.

A breach is a reading stamped at or after ``as_of - hours`` whose AQI is at or
above ``threshold``; both bounds are inclusive, there is no upper time bound,
and a city may breach more than once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.functions.clock import to_instant, ts_lit
from smogwatch.functions.text import alert_message

TS = "timestamp_utc"
DEFAULT_THRESHOLD = 150


def breaches(readings: DataFrame, as_of, threshold: int = DEFAULT_THRESHOLD, hours: int = 1) -> DataFrame:
    cutoff = to_instant(as_of) - dt.timedelta(hours=hours)
    return readings.where((F.col(TS) >= ts_lit(cutoff)) & (F.col("aqi") >= F.lit(threshold)))


def threshold_alerts(readings: DataFrame, as_of, threshold: int = DEFAULT_THRESHOLD, hours: int = 1) -> DataFrame:
    """Every breach row, highest AQI first."""
    return breaches(readings, as_of, threshold, hours).select(
        "ingest_seq", "city", "aqi", TS
    ).orderBy(F.desc("aqi"))


def with_message(df: DataFrame) -> DataFrame:
    """Add the human-readable alert line ``message``."""
    return df.withColumn("message", alert_message(F.col("city"), F.col("aqi"), F.col(TS)))


def alert_messages(readings: DataFrame, as_of, threshold: int = DEFAULT_THRESHOLD, hours: int = 1) -> DataFrame:
    """One alert line per breach: ``ingest_seq, message``."""
    return with_message(breaches(readings, as_of, threshold, hours)).select("ingest_seq", "message")


def gate_counts(readings: DataFrame, as_of, threshold: int = DEFAULT_THRESHOLD, hours: int = 1) -> DataFrame:
    """One row: ``breaches`` (repeated rows each count) and ``passed`` when there are none."""
    return breaches(readings, as_of, threshold, hours).agg(F.count(F.lit(1)).alias("breaches")).select(
        F.col("breaches").cast("long").alias("breaches"), (F.col("breaches") == 0).alias("passed")
    )

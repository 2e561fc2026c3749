"""Streaming jobs run once over a folder of stored tables.

Each function streams the landed table (``readings.parquet`` or
``responses.parquet``) through its streaming query with an ``availableNow``
trigger, which processes everything landed so far in micro-batches and
stops, then returns the query's current result as a DataFrame.  Output and
progress go to a fresh folder under the session's checkpoint folder.  The
same queries run continuously with a processing-time trigger in production.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogwatch import schemas
from smogwatch.sources import store
from smogwatch.sources.checkpoint import scratch_path
from smogwatch.sources.tables import read_readings, table_path
from smogwatch.streaming import streams

TS = "timestamp_utc"


def _run(df: DataFrame, name: str) -> str:
    """Write everything landed so far to a log of batches; returns its folder."""
    base = scratch_path(df.sparkSession, name)
    streams.run_to_log(df, f"{base}/out", f"{base}/checkpoint", output_mode="append").awaitTermination()
    return f"{base}/out"


def _current(df: DataFrame, name: str, key: list[str], day: str | None = "date") -> DataFrame:
    """Work through everything landed so far and return the current result."""
    spark, table = df.sparkSession, store.new_table(name)
    streams.keep_current(df, table, key, scratch_path(spark, name), day, available_now=True).awaitTermination()
    return store.read_store(spark, table, df.schema)


def _readings_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.landed_stream(spark, table_path(tables_dir, "readings"), schemas.READINGS)


def _responses_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.landed_stream(spark, table_path(tables_dir, "responses"), schemas.RESPONSES)


def stream_alerts(spark, tables_dir, threshold=150):
    df = streams.stream_alerts(_readings_stream(spark, tables_dir), threshold)
    return streams.read_log(spark, _run(df, "stream_alerts"), df.schema)


def stream_daily_trend(spark, tables_dir):
    return _current(streams.stream_daily_trend(_readings_stream(spark, tables_dir)), "stream_daily_trend", ["date"])


def stream_weekly_top(spark, tables_dir, k=5):
    peaks = streams.stream_weekly_peaks(_readings_stream(spark, tables_dir))
    return streams.top_per_week(_current(peaks, "stream_weekly_top", ["week", "city"], "week"), k)


def stream_quality_counts(spark, tables_dir):
    table = store.new_table("stream_quality_counts")
    streams.stream_quality_counts(_readings_stream(spark, tables_dir), table, scratch_path(spark, table),
                                  available_now=True).awaitTermination()
    return store.read_store(spark, table, streams.DAY_RESULT)


def stream_latest_by_city(spark, tables_dir):
    latest = streams.stream_latest_by_city(_responses_stream(spark, tables_dir))
    return _current(latest, "stream_latest_by_city", ["city"], None)


def stream_dedup(spark, tables_dir):
    table = store.new_table("stream_dedup")
    streams.stream_dedup(_readings_stream(spark, tables_dir), table, scratch_path(spark, table),
                         available_now=True).awaitTermination()
    return store.read_store(spark, table)


def stream_daily_avg(spark, tables_dir, delay=streams.LATE_BOUND):
    means = streams.stream_daily_avg(_readings_stream(spark, tables_dir), delay)
    return _current(means, "stream_daily_avg", ["city", "date"])


def stream_ingest(spark, tables_dir):
    """New keys the ingest stream adds to a store loaded with the stored readings."""
    base, table = scratch_path(spark, "stream_ingest"), store.new_table("readings")
    store.store_readings(read_readings(spark, table_path(tables_dir, "readings")), table)
    first = store.new_numbers()
    streams.stream_ingest(spark, table_path(tables_dir, "responses"), table, f"{base}/quarantine", f"{base}/checkpoint",
                          available_now=True).awaitTermination()
    return store.read_store(spark, table).where(F.col("ingest_seq") > F.lit(first)).select("city", "aqi", TS)

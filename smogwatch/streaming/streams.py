"""Structured Streaming versions of the recurring jobs.

Landed files (responses or readings) are read as a file stream with an
explicit schema.  Every query keeps its progress in a checkpoint folder, so
a stop and restart neither loses nor repeats input.

Aggregating streams run in update mode and keep their current result in a
stored table: each micro-batch puts its updated rows in place of the old ones,
day by day.  Reading the result therefore never looks at earlier batches, and
a replayed batch changes nothing.  State lives in the state store (use the
RocksDB provider on a cluster), keyed by the grouping columns.  Alerts are
written per micro-batch into ``batch_id=<n>`` folders, each once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from smogwatch import schemas
from smogwatch.functions.clock import monday_of, use_utc, utc_date
from smogwatch.functions.payload import OK, classify
from smogwatch.functions.rounding import rounded_mean
from smogwatch.functions.text import alert_message, redact_credentials
from smogwatch.operators import ingest, quality
from smogwatch.sources import store
from smogwatch.sources.checkpoint import pin

TS = "timestamp_utc"
LATE_BOUND = "14 hours"


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: a folder as is, a single file as a one-file pattern."""
    if store.is_dir(spark, path) or not store.exists(spark, path):
        return path
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]"


def landed_stream(spark: SparkSession, path: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None, with_position: bool = False) -> DataFrame:
    """Stream of landed Parquet files with a declared schema, oldest files first."""
    use_utc(spark)
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(stream_source_path(spark, path))
    cols = [F.col(f.name) for f in schema.fields]
    if with_position:
        cols += [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    return df.select(*cols)


def _start(df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str,
           available_now: bool, trigger_interval: str | None) -> StreamingQuery:
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    if available_now:
        w = w.trigger(availableNow=True)
    elif trigger_interval:
        w = w.trigger(processingTime=trigger_interval)
    return w.start()


def batch_log_sink(out: str) -> Callable[[DataFrame, int], None]:
    """Write each micro-batch to ``<out>/batch_id=<n>``, replacing a replayed batch."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        store.write_once(batch, f"{out.rstrip('/')}/batch_id={batch_id}")

    return sink


def keep_current(df: DataFrame, table: str, key: list[str], checkpoint: str, day: str | None = "date",
                 available_now: bool = False, trigger_interval: str | None = "1 hour") -> StreamingQuery:
    """Keep the current result of an update-mode stream in the stored table ``table``, one row per ``key``.

    ``day`` names the column whose dates part the table; without one, all rows lie together.
    """
    store.create(df.sparkSession, table, df.schema)

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("date", F.col(day) if day else F.lit(None).cast("date")).persist()
        try:
            store.put_rows(batch.sparkSession, table, rows, key)
        finally:
            rows.unpersist()

    return _start(df, sink, checkpoint, "update", available_now, trigger_interval)


def read_log(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """All rows an append-mode stream wrote."""
    return spark.read.schema(schema).parquet(out).select(*[f.name for f in schema.fields])


# Ingest --------------------------------------------------------------------

def stream_ingest(spark: SparkSession, responses_path: str, table: str, quarantine_path: str,
                  checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = False,
                  trigger_interval: str | None = "1 hour") -> StreamingQuery:
    """Insert newly landed accepted responses whose key is not stored yet.

    Per micro-batch: route every response, quarantine rejected ones (with
    credentials removed), keep the first landed row per key, anti-join with
    the stored readings and append what is new with fresh ``ingest_seq``
    values.  A replayed batch finds its keys stored and appends nothing.
    """
    landed = landed_stream(spark, responses_path, schemas.RESPONSES, max_files_per_trigger, with_position=True)

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Bodies are parsed once per micro-batch: the routed rows, without
        # their bodies, are cached for the writes that follow.
        routed = classify(batch).drop("body").persist()
        try:
            _ingest_batch(routed, batch_id)
        finally:
            routed.unpersist()

    def _ingest_batch(routed: DataFrame, batch_id: int) -> None:
        rejected = routed.where(F.col("outcome") != OK).dropDuplicates(["request_id"]).select(
            "request_id", "city", TS, "status_code", "outcome", redact_credentials(F.col("error")).alias("error"))
        store.write_once(rejected, f"{quarantine_path.rstrip('/')}/batch_id={batch_id}")
        accepted = routed.where(F.col("outcome") == OK)
        numbered = ingest.with_landing_seq(routed, accepted, store.new_numbers())
        # The landing sequence orders rows as they landed, so the smallest
        # one of a key is its first landed row.
        first = ingest.first_per_key(numbered, order="ingest_seq")
        readings = store.read_days(spark, table, store.days_of(routed))
        rows = ingest.new_keys(first, readings, bounds_from=routed).select("ingest_seq", "city", "aqi", TS)
        store.append_readings(pin(rows), table)

    return _start(landed, sink, checkpoint, "append", available_now, trigger_interval)


def stream_latest_by_city(responses: DataFrame) -> DataFrame:
    """Per city, the newest accepted response (greatest instant, then request id); update mode."""
    ok = classify(responses).where(F.col("outcome") == OK)
    return ok.groupBy("city").agg(F.max(F.struct(TS, "request_id", "aqi")).alias("_l")).select(
        "city", F.col(f"_l.{TS}").alias(TS), F.col("_l.request_id").alias("request_id"), F.col("_l.aqi").alias("aqi"))


# Readings feeds --------------------------------------------------------------

FIRST_READINGS = T.StructType(schemas.READINGS.fields + [T.StructField("batch_id", T.LongType())])


def stream_dedup(readings: DataFrame, table: str, checkpoint: str, available_now: bool = False,
                 trigger_interval: str | None = "1 hour") -> StreamingQuery:
    """Store the first reading of every ``(city, timestamp_utc)`` key in ``table`` as readings arrive.

    Each micro-batch keeps its smallest ``ingest_seq`` per key and drops the
    keys that are stored.  Only the days that occur in the batch are looked up,
    and no key is held in streaming state.  A reading is therefore never lost or
    repeated, however late it comes.  Nulls equal nulls.
    """
    store.create(readings.sparkSession, table, FIRST_READINGS)
    return _start(readings, lambda batch, batch_id: _store_new_keys(batch, batch_id, table), checkpoint, "append",
                  available_now, trigger_interval)


def _store_new_keys(batch: DataFrame, batch_id: int, table: str) -> set:
    """Append the batch's first row of every key that is not stored yet; returns the days of the batch.

    A replayed batch finds its keys stored and appends nothing.
    """
    spark, days = batch.sparkSession, store.days_of(batch)
    first = quality.dedup_readings(batch)
    seen = store.read_days(spark, table, days).select(F.col("city").alias("_city"), F.col(TS).alias("_ts"))
    same = F.col("city").eqNullSafe(F.col("_city")) & F.col(TS).eqNullSafe(F.col("_ts"))
    fresh = store.with_reading_date(first.join(seen, same, "left_anti"))
    with store.enough_partitions(batch):
        store.append(pin(fresh.withColumn("batch_id", F.lit(batch_id).cast("long"))), table)
    store.merge_files(spark, table, days)
    return days


def stream_daily_avg(readings: DataFrame, delay: str = LATE_BOUND) -> DataFrame:
    """Per city and UTC day, the running mean; rows up to ``delay`` late are admitted."""
    return (
        readings.withWatermark(TS, delay)
        .groupBy("city", F.window(TS, "1 day").alias("_w"))
        .agg(F.sum(F.col("aqi").cast("long")).alias("_s"), F.count("aqi").alias("_n"),
             F.count(F.lit(1)).alias("readings"))
        .select("city", F.to_date(F.col("_w.start")).alias("date"), rounded_mean("_s", "_n").alias("avg_aqi"),
                "readings")
    )


def stream_alerts(readings: DataFrame, threshold: int = 150) -> DataFrame:
    """Every arriving reading at or above ``threshold``, with its alert line; stateless."""
    return readings.where(F.col("aqi") >= F.lit(threshold)).select(
        "ingest_seq", "city", "aqi", TS, alert_message(F.col("city"), F.col("aqi"), F.col(TS)).alias("message"))


def stream_daily_trend(readings: DataFrame) -> DataFrame:
    """Per UTC day, rows and the mean AQI over all cities; update mode, late rows included."""
    return (
        readings.where(F.col(TS).isNotNull())
        .groupBy(utc_date(F.col(TS)).alias("date"))
        .agg(F.count(F.lit(1)).cast("long").alias("readings"),
             F.sum(F.col("aqi").cast("long")).alias("_s"), F.count("aqi").alias("_n"))
        .select("date", "readings", rounded_mean("_s", "_n").alias("avg_aqi"))
    )


def stream_weekly_peaks(readings: DataFrame) -> DataFrame:
    """Per Monday-to-Sunday week and city, the peak AQI so far; update mode."""
    return (
        readings.where(F.col(TS).isNotNull())
        .groupBy(monday_of(F.col(TS)).alias("week"), "city")
        .agg(F.max("aqi").alias("max_aqi"))
    )


def top_per_week(peaks: DataFrame, k: int = 5, spread: int = 64) -> DataFrame:
    """The first ``k`` cities of each week by peak (NULL peaks first), then city.

    Two rounds keep every ranking task small however many cities a week
    has: the week's cities are first split over ``spread`` hash buckets and
    each bucket keeps its own top ``k``, then the at most ``spread * k``
    survivors of a week are ranked together.
    """
    order = [F.desc_nulls_first("max_aqi"), F.asc_nulls_last("city")]
    bucket = F.pmod(F.hash("city"), F.lit(spread))
    local = peaks.withColumn("_b", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy("week", "_b").orderBy(*order))
    ).where(F.col("_r") <= k)
    w = Window.partitionBy("week").orderBy(*order)
    return local.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "week", F.col("rank").cast("int").alias("rank"), "city", "max_aqi")


COUNTERS = ["rows", "negative_rows", "null_aqi_rows", "repeated_rows"]
DAY_RESULT = T.StructType([T.StructField("date", T.DateType()), *[T.StructField(name, T.LongType()) for name in COUNTERS]])
DAY_COUNTS = T.StructType([T.StructField(name, T.LongType()) for name in [*COUNTERS, "batch_id"]])


def stream_quality_counts(readings: DataFrame, table: str, checkpoint: str, available_now: bool = False,
                          trigger_interval: str | None = "1 hour") -> StreamingQuery:
    """Count per UTC day rows, negative and missing values and repeated keys, as readings arrive.

    The table ``<table>_keys`` holds the keys seen so far, and ``<table>`` one row of
    counters for each day.  Each micro-batch looks up only its own days in both, so
    nothing is held in streaming state, and late rows count.  A day's row names the
    last batch that it counts, so a replayed batch is not counted twice.
    """
    spark, keys = readings.sparkSession, f"{table}_keys"
    store.create(spark, keys, FIRST_READINGS)
    store.create(spark, table, DAY_COUNTS)

    def sink(batch: DataFrame, batch_id: int) -> None:
        days = _store_new_keys(batch, batch_id, keys)
        new = store.read_days(spark, keys, days).where(F.col("batch_id") == batch_id)
        new = new.groupBy("date").agg(F.count(F.lit(1)).alias("keys"))
        found = batch.where(F.col(TS).isNotNull()).groupBy(utc_date(F.col(TS)).alias("date")).agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col("aqi") < 0).alias("negative_rows"),
            F.count_if(F.col("aqi").isNull()).alias("null_aqi_rows"))
        found = found.join(new, "date", "left").withColumn("repeated_rows", F.col("rows") - F.coalesce("keys", F.lit(0)))
        before = store.read_days(spark, table, days).select("date", F.struct(*COUNTERS, "batch_id").alias("_before"))
        added = found.join(before, "date", "left").where(F.coalesce(F.col("_before.batch_id") < batch_id, F.lit(True)))
        sums = [(F.col(c) + F.coalesce(F.col(f"_before.{c}"), F.lit(0))).alias(c) for c in COUNTERS]
        store.put_rows(spark, table, pin(added.select(*sums, F.lit(batch_id).cast("long").alias("batch_id"), "date")), ["date"])

    return _start(readings, sink, checkpoint, "append", available_now, trigger_interval)


def run_to_log(df: DataFrame, out: str, checkpoint: str, output_mode: str = "update",
               available_now: bool = True, trigger_interval: str | None = None) -> StreamingQuery:
    """Start ``df`` writing every micro-batch into the change log at ``out``."""
    return _start(df, batch_log_sink(out), checkpoint, output_mode, available_now, trigger_interval)

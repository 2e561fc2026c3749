"""Stored tables, partitioned by UTC date in the session's catalog, and the writes jobs make to them.

Rows are appended with Spark's own insert.  To replace a day, its new rows are written to a
new folder first, and then the catalog points the day's partition there.  A reader sees the
day before or after that switch and never between.  A write that stops halfway leaves every
day as it was or as it should be, and running the job again does the rest.  Replaced files
stay on disk.

Let the scheduler start one writing job for a table at a time.  Should rows still arrive while
days are rewritten, they are carried over.  Tables outlive the session if its catalog does, as
a Hive metastore.  ``attach`` brings the files of a table into a new catalog.
"""

from __future__ import annotations

import datetime as dt
import math
import threading
import time
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from random import SystemRandom
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogwatch import schemas
from smogwatch.functions.clock import to_day, utc_date

NO_DATE = "__HIVE_DEFAULT_PARTITION__"


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return fs.exists(p)


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _configure(spark: SparkSession) -> None:
    # Row-group statistics can then skip on time ranges.
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


# Numbers ---------------------------------------------------------------------

_numbers = threading.Lock()
_last_second = 0


def new_numbers() -> int:
    """A number above all ``ingest_seq`` values in use; the 2**31 that follow are the caller's.

    Each call takes a second of its own, and begins at a random place within its 2**32
    numbers.  So writers that start in the same second elsewhere need not agree.
    """
    global _last_second
    with _numbers:
        _last_second = max(int(time.time()), _last_second + 1)
        return ((_last_second - 1_000_000_000) << 32) + SystemRandom().randrange(1 << 31)


# Tables ----------------------------------------------------------------------

def create(spark: SparkSession, table: str, schema: T.StructType, path: str | None = None) -> None:
    """Create a stored table unless it exists; ``schema`` gives its columns besides ``date``."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name != "date")
    where = f" LOCATION '{path}'" if path else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}, date DATE) USING parquet PARTITIONED BY (date){where}")


def attach(spark: SparkSession, table: str, schema: T.StructType, path: str) -> None:
    """Create a stored table of the ``date=<day>`` folders that lie in ``path``."""
    create(spark, table, schema, path)
    spark.sql(f"MSCK REPAIR TABLE {table}")


def location(spark: SparkSession, table: str) -> str:
    found = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()
    return found["data_type"].rstrip("/")


def days_stored(spark: SparkSession, table: str) -> set[dt.date | None]:
    """The days that a stored table has partitions for."""
    names = [row["partition"].partition("=")[2] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    return {None if name == NO_DATE else dt.date.fromisoformat(name) for name in names}


def in_days(days: Iterable[dt.date | None]) -> Column:
    """Whether ``date`` is one of ``days``; None stands for null."""
    days = set(days)
    found = F.col("date").isin([day for day in days if day is not None])
    return found | F.col("date").isNull() if None in days else found


def read_store(spark: SparkSession, table: str, schema: T.StructType = schemas.READINGS, since=None, until=None) -> DataFrame:
    """The rows of a stored table, optionally only the days ``since..until``.

    Files of other days are never listed or opened.  With a bound, rows without a date are left out.
    """
    spark.catalog.refreshTable(table)
    rows = spark.table(table)
    if since is not None:
        rows = rows.where(F.col("date") >= F.lit(to_day(since)))
    if until is not None:
        rows = rows.where(F.col("date") <= F.lit(to_day(until)))
    return rows.select(*[f.name for f in schema.fields])


def read_days(spark: SparkSession, table: str, days: Iterable[dt.date | None]) -> DataFrame:
    """All columns of the stored rows of exactly these days; ``None`` stands for rows without a date."""
    spark.catalog.refreshTable(table)
    return spark.table(table).where(in_days(days))


def days_of(rows: DataFrame, ts: str = "timestamp_utc") -> set[dt.date | None]:
    """The UTC days that occur in ``ts``; None for null."""
    return {row["day"] for row in rows.select(utc_date(F.col(ts)).alias("day")).distinct().collect()}


def _files(spark: SparkSession, table: str, days: Iterable[dt.date | None]) -> frozenset[str]:
    return frozenset(unquote(name) for name in read_days(spark, table, days).inputFiles())


def hold_days(spark: SparkSession, table: str, days: Iterable[dt.date | None]) -> tuple[DataFrame, frozenset[str]]:
    """The readings of some days as they are now, whatever is appended later, and the files they lie in.

    Give the files to ``replace_days`` as ``taken``.
    """
    taken = _files(spark, table, days)
    if not taken:
        return spark.createDataFrame([], schemas.READINGS), taken
    return spark.read.schema(schemas.READINGS).parquet(*sorted(taken)), taken


# Partitions ------------------------------------------------------------------

# Rows that one task groups or sorts at most, give or take the spread of a hash.
TASK_ROWS = 1 << 21
PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def enough_partitions(rows: DataFrame) -> Iterator[None]:
    """Until the block ends, shuffle in as many partitions as ``rows`` need.

    The session's own number is fixed, so with it a task's memory grows with the table.
    It stays when it is high enough.  Only what runs inside the block is affected.
    """
    conf = rows.sparkSession.conf
    own, needed = conf.get(PARTITIONS), math.ceil(rows.count() / TASK_ROWS)
    if needed <= int(own):
        yield
        return
    conf.set(PARTITIONS, needed)
    try:
        yield
    finally:
        conf.set(PARTITIONS, own)


# Writes ----------------------------------------------------------------------

def with_reading_date(readings: DataFrame) -> DataFrame:
    return readings.select(*[f.name for f in schemas.READINGS.fields]).withColumn(
        "date", utc_date(F.col("timestamp_utc"))
    )


def _clustered(df: DataFrame) -> DataFrame:
    """Range-partition rows by day and instant before a partitioned write.

    Hashing by day would put a whole day in one task; a range split on
    ``(date, <instant>)`` instead cuts a large day over several tasks and
    gives each task a contiguous run of few days, so every task writes few,
    well-filled files whose row groups carry tight time statistics.  Adaptive
    execution merges small ranges, so a small append writes one or two files.
    """
    order = _order(df)
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def _order(df: DataFrame) -> list[str]:
    return ["date"] + [c for c in ("timestamp_utc", "city") if c in df.columns]


def append(df: DataFrame, table: str) -> None:
    """Append rows that carry ``date``; stored files are never rewritten."""
    _configure(df.sparkSession)
    columns = df.sparkSession.table(table).columns
    _clustered(df).select(*columns).write.insertInto(table)


def append_readings(rows: DataFrame, table: str) -> None:
    """Append readings ``ingest_seq, city, aqi, timestamp_utc``."""
    create(rows.sparkSession, table, schemas.READINGS)
    append(with_reading_date(rows), table)


def _write_days(fresh: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    _write_ranges(_clustered(fresh), folder, mode)


def _write_ranges(rows: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    _configure(rows.sparkSession)
    rows.write.mode(mode).partitionBy("date").parquet(folder)


def _switch(spark: SparkSession, table: str, day: dt.date | None, folder: str, stored: bool) -> None:
    """Point a day's partition to other files, in one step."""
    part = f"PARTITION (date = {'null' if day is None else f'''DATE'{day}' '''})"
    spark.sql(f"ALTER TABLE {table} {part} SET LOCATION '{folder}'" if stored else f"ALTER TABLE {table} ADD {part} LOCATION '{folder}'")


def replace_days(spark: SparkSession, table: str, fresh: DataFrame, days, taken: frozenset[str] | None = None,
                 in_ranges: bool = False) -> None:
    """Replace every day in ``days`` with the rows of ``fresh``, which carry ``date``, oldest day first.

    A day without rows in ``fresh`` ends up empty.  Days not listed are untouched.  ``None``
    stands for rows without a date.  ``taken`` names the files that ``fresh`` was computed
    from; rows in newer files of these days stay.  With ``in_ranges``, each partition of ``fresh``
    already holds a range of days and instants, and rows are written where they are.
    """
    days = {None if day is None else to_day(day) for day in days}
    columns = spark.table(table).columns
    run = f"{location(spark, table)}/_replaced/{uuid.uuid4().hex}"
    if in_ranges:
        _write_ranges(fresh.select(*columns).sortWithinPartitions(*_order(fresh)), f"{run}/days")
    else:
        _write_days(fresh.select(*columns), f"{run}/days")
    late = _files(spark, table, days) - taken if taken is not None else None
    if late:
        _write_days(with_reading_date(spark.read.schema(schemas.READINGS).parquet(*sorted(late))), f"{run}/days", "append")
    written = {name.rsplit("/", 2)[-2] for name in spark.read.schema(fresh.schema).parquet(f"{run}/days").inputFiles()}
    stored = days_stored(spark, table)
    empty = f"{run}/empty"
    if any(f"date={day or NO_DATE}" not in written for day in days & stored):
        spark.createDataFrame([], spark.table(table).drop("date").schema).write.parquet(empty)
    for day in sorted(days, key=lambda day: day or dt.date.min):
        name = f"date={day or NO_DATE}"
        if name in written or day in stored:
            _switch(spark, table, day, f"{run}/days/{name}" if name in written else empty, day in stored)


def replace_store(spark: SparkSession, table: str, fresh: DataFrame) -> None:
    """Make a stored table hold exactly ``fresh`` (rows carrying ``date``), day by day."""
    stored = days_stored(spark, table)
    if not stored:
        append(fresh, table)
    else:
        new = {row["date"] for row in fresh.select("date").distinct().collect()}
        replace_days(spark, table, fresh, stored | new)


def store_readings(readings: DataFrame, table: str) -> DataFrame:
    """Write readings as a stored table, replacing what it holds; returns rows per stored day."""
    spark = readings.sparkSession
    create(spark, table, schemas.READINGS)
    with enough_partitions(readings):
        replace_store(spark, table, with_reading_date(readings))
    spark.catalog.refreshTable(table)
    return spark.table(table).groupBy("date").agg(F.count(F.lit(1)).cast("long").alias("rows"))


def store_daily_avg(rollup: DataFrame, table: str) -> None:
    """Write a rollup ``city, date, avg_aqi`` as a stored table, replacing what it holds."""
    create(rollup.sparkSession, table, schemas.DAILY_AVG)
    replace_store(rollup.sparkSession, table, rollup)


def read_daily_avg_store(spark: SparkSession, table: str) -> DataFrame:
    return read_store(spark, table, schemas.DAILY_AVG)


def put_rows(spark: SparkSession, table: str, rows: DataFrame, key: list[str]) -> None:
    """Put ``rows``, which carry ``date``, in place of the stored rows with the same ``key``.

    Only the days in ``rows`` are read and written.  Doing it twice changes nothing more.
    """
    days = {row["date"] for row in rows.select("date").distinct().collect()}
    if days:
        same = rows.select(*[F.col(name).alias(f"_{name}") for name in key])
        matches = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in key]
        kept = read_days(spark, table, days).join(same, matches, "left_anti")
        replace_days(spark, table, kept.unionByName(rows), days)


def merge_files(spark: SparkSession, table: str, days: Iterable[dt.date | None], most: int = 32) -> None:
    """Rewrite those of the days that many small appends have left in more than ``most`` files."""
    counts = Counter(name.rsplit("/", 2)[-2] for name in _files(spark, table, days))
    full = {day for day in days if counts[f"date={day or NO_DATE}"] > most}
    if full:
        replace_days(spark, table, read_days(spark, table, full), full)


def new_table(name: str) -> str:
    """A table name that is not in use yet."""
    return f"{name}_{uuid.uuid4().hex}"


# Plain folders ---------------------------------------------------------------

def write_table(df: DataFrame, path: str, mode: str = "append", partition_by: str | None = None) -> None:
    """Write a plain table (quarantine, reports, logs), partitioned by one column if asked."""
    _configure(df.sparkSession)
    writer = df.write.mode(mode)
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)


def write_once(df: DataFrame, path: str, partition_by: str | None = None) -> bool:
    """Write ``df`` to ``path`` unless a committed write is already there; True when written.

    A folder from an attempt that did not commit (no ``_SUCCESS`` marker) is
    moved to a ``_trash`` folder beside it first.  Replaying the same write,
    as a restarted stream does for its last micro-batch, keeps the first
    committed result and computes nothing.
    """
    spark = df.sparkSession
    fs, p = _jvm_path(spark, path)
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    if fs.exists(hpath(f"{path.rstrip('/')}/_SUCCESS")):
        return False
    if fs.exists(p):
        aside = hpath(f"{p.getParent().toString()}/_trash/{uuid.uuid4().hex}-{p.getName()}")
        fs.mkdirs(aside.getParent())
        if not fs.rename(p, aside):
            raise OSError(f"could not move the unfinished {path} aside")
    write_table(df, path, mode="errorifexists", partition_by=partition_by)
    return True

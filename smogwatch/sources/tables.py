"""Reading the stored tables with their declared schemas.

A table is a Parquet file or a folder of Parquet files (optionally
partitioned by ``date``).  Reads always pass the declared schema, so Spark
does not infer types, and the physical schema of every file is checked against
it first: a column that is missing or of another type fails the read instead of
turning into NULLs.
"""

from __future__ import annotations

import posixpath
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogwatch import schemas
from smogwatch.functions.clock import utc_date


class SchemaMismatch(ValueError):
    """A stored file does not carry the declared columns and types."""


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of tables (``<dir>/<name>.parquet``)."""
    return posixpath.join(tables_dir.rstrip("/"), f"{name}.parquet")


def _check_schema(found: T.StructType, declared: T.StructType, path: str) -> None:
    have = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in have:
            raise SchemaMismatch(f"{path}: column {field.name} is missing")
        if have[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{path}: column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def _check_files(spark: SparkSession, files: list[str], schema: T.StructType, path: str) -> None:
    """Check the schema of every file, several at a time; only their footers are read."""
    if len(files) < 2:
        return _check_schema(spark.read.parquet(path).schema, schema, path)

    def check(name: str) -> None:
        _check_schema(spark.read.option("basePath", path).parquet(name).schema, schema, name)

    with ThreadPoolExecutor(16) as pool:
        list(pool.map(check, map(unquote, files)))


def read_table(spark: SparkSession, path: str, schema: T.StructType, check: bool = True) -> DataFrame:
    """Scan a stored table with ``schema``; a partition column ``date`` is kept if present."""
    df = spark.read.schema(schema).parquet(path)
    if check:
        _check_files(spark, df.inputFiles(), schema, path)
    return df.select(*[F.col(f.name) for f in schema.fields])


def read_locations(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.LOCATIONS)


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Landed responses, parsed where they are read: bodies are never shuffled."""
    return read_table(spark, path, schemas.RESPONSES)


def read_daily_avg(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.DAILY_AVG)


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """The readings table: ``ingest_seq, city, aqi, timestamp_utc``, every row kept."""
    return read_table(spark, path, schemas.READINGS)


def readings_with_date(readings: DataFrame) -> DataFrame:
    """Readings plus ``date``, the UTC day of ``timestamp_utc`` (NULL when it is NULL)."""
    return readings.withColumn("date", utc_date(F.col("timestamp_utc")))


def read_landed_responses(spark: SparkSession, path: str) -> DataFrame:
    """Landed responses with their landing position ``(_file, _row)``.

    Landing order is file name, then row within the file; it is what
    ``ingest_seq`` values of appended readings follow.
    """
    return read_responses(spark, path).select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )

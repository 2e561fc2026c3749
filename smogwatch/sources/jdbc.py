"""Readings in a relational database, over JDBC.

The readings table can live in a relational database such as PostgreSQL
instead of Parquet.  Reads are split into ``num_partitions``
ranges of ``ingest_seq`` so that several tasks read at once, with the range
bounds taken from one small MIN/MAX query (column names in ANSI double
quotes, as the JDBC writer creates them); writes append through the JDBC
batch writer.  The table needs an ``ingest_seq`` column (for example a
``BIGSERIAL``) besides ``city, aqi, timestamp_utc``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogwatch import schemas


def read_readings_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                       num_partitions: int | None = None) -> DataFrame:
    """Scan a readings table over JDBC, range-partitioned on ``ingest_seq``."""
    props = dict(properties or {})
    bounds = spark.read.jdbc(
        url, f'(SELECT MIN("ingest_seq") AS lo, MAX("ingest_seq") AS hi FROM {table}) seq_bounds',
        properties=props,
    ).first()
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        n = num_partitions or spark.sparkContext.defaultParallelism
        df = spark.read.jdbc(url, table, column="ingest_seq", lowerBound=int(lo), upperBound=int(hi) + 1,
                             numPartitions=max(1, n), properties=props)
    lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(lower[f.name]).cast(f.dataType).alias(f.name) for f in schemas.READINGS.fields])


def append_readings_jdbc(rows: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append readings ``ingest_seq, city, aqi, timestamp_utc`` to a database table."""
    rows.select(*[f.name for f in schemas.READINGS.fields]).write.jdbc(
        url, table, mode="append", properties=dict(properties or {}))

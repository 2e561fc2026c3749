"""Declared schemas of the stored tables.

Every read goes through one of these, so a file whose columns drift from the
declared types fails instead of producing silently wrong reports.
"""

from pyspark.sql import types as T

LOCATIONS = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

READINGS = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("aqi", T.IntegerType()),
        T.StructField("timestamp_utc", T.TimestampType()),
    ]
)

RESPONSES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("timestamp_utc", T.TimestampType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

DAILY_AVG = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("avg_aqi", T.IntegerType()),
    ]
)

READING_ARRIVALS = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("stored_at", T.TimestampType()),
    ]
)

TABLES = {
    "locations": LOCATIONS,
    "readings": READINGS,
    "responses": RESPONSES,
    "daily_avg": DAILY_AVG,
    "reading_arrivals": READING_ARRIVALS,
}

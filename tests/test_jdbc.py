"""Round trip through an in-memory database embedded in the Spark JVM (no server, no port)."""

import uuid

from smogwatch.sources.jdbc import append_readings_jdbc, read_readings_jdbc
from tests.fixtures import readings

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_round_trip_with_partitioned_read(spark):
    url = f"jdbc:derby:memory:aq{uuid.uuid4().hex[:8]};create=true"
    rows = readings(spark)
    append_readings_jdbc(rows, url, "air_quality_data", DERBY)
    back = read_readings_jdbc(spark, url, "air_quality_data", DERBY, num_partitions=3)
    assert back.rdd.getNumPartitions() == 3
    assert sorted(back.collect()) == sorted(rows.collect())
    append_readings_jdbc(rows.where("ingest_seq = 1"), url, "air_quality_data", DERBY)
    assert read_readings_jdbc(spark, url, "air_quality_data", DERBY).count() == 19

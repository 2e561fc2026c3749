"""Common and rare keys together give what a plain join gives."""

from pyspark.sql import functions as F

from smogwatch.llm import even_join
from smogwatch.llm.components import connected_components


def test_join_of_common_and_rare_keys(spark, monkeypatch):
    monkeypatch.setattr(even_join, "SHARES", 4)
    rows = spark.range(40).select("id", F.when(F.col("id") < 25, 0).otherwise(F.col("id") % 7).alias("key"))
    lookup = rows.where("key <> 3").groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("times"))
    assert lookup.where("times * 4 > 40").count() == 1
    got = even_join.join_common_apart(rows, lookup, "key", 40).select("id", "key", "first").collect()
    assert sorted(got) == sorted(rows.join(lookup, "key").select("id", "key", "first").collect())


def test_components_with_a_frequent_node(spark, monkeypatch):
    monkeypatch.setattr(even_join, "SHARES", 4)
    star = [(50, i) for i in range(10, 50)]
    chain = [(i, i + 1) for i in range(100, 106)]
    found = connected_components(spark.createDataFrame(star + chain, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == [(i, 10) for i in range(11, 51)] + [(i, 100) for i in range(101, 107)]

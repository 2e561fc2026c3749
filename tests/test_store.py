"""Stored tables never lose readings: interrupted, concurrent and repeated writes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.fixtures import BOUNDARY_ROWS
from smogwatch import schemas
from smogwatch.plans import jobs
from smogwatch.sources import store
from smogwatch.sources.tables import SchemaMismatch, read_readings


@pytest.fixture
def root(spark):
    table = store.new_table("readings")
    # A second day with a repeated key, so that a purge replaces two days.
    rows = [*BOUNDARY_ROWS, (19, "A", 41, BOUNDARY_ROWS[1][3]), (20, None, 5, None), (21, None, 6, None)]
    store.store_readings(spark.createDataFrame(rows, schemas.READINGS), table)
    return table


def seqs(spark, root):
    return sorted(r["ingest_seq"] for r in store.read_store(spark, root).collect())


@pytest.mark.parametrize("step, at", [("_write_days", 1), ("_switch", 1), ("_switch", 2), ("_switch", 3)])
@pytest.mark.parametrize("after", [False, True])
def test_a_stopped_purge_leaves_each_day_old_or_new(spark, root, monkeypatch, step, at, after):
    before, real, calls = seqs(spark, root), getattr(store, step), []

    def stop(*args, **kwargs):
        calls.append(args)
        if len(calls) < at or after:
            real(*args, **kwargs)
        if len(calls) == at:
            raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(store, step, stop)
        with pytest.raises(KeyboardInterrupt):
            jobs.purge_duplicates(spark, root)
    done = 0 if step == "_write_days" else at - 1 + after
    # Repeats go day by day: first the rows without a date, then the oldest day.
    assert seqs(spark, root) == [seq for seq in before if seq not in [21, 19, 12][:done]]
    jobs.purge_duplicates(spark, root)
    assert seqs(spark, root) == [seq for seq in before if seq not in (12, 19, 21)]


def test_an_append_during_a_purge_stays(spark, root, monkeypatch):
    real, late = store._write_days, spark.createDataFrame([(900, "A", 7, BOUNDARY_ROWS[11][3])], schemas.READINGS)
    calls = []

    def with_append(df, *args):
        real(df, *args)
        calls.append(args)
        if len(calls) == 1:
            store.append_readings(late, root)

    monkeypatch.setattr(store, "_write_days", with_append)
    jobs.purge_duplicates(spark, root)
    assert 900 in seqs(spark, root) and 12 not in seqs(spark, root)


def test_writers_never_share_numbers(spark):
    first, second = store.new_numbers(), store.new_numbers()
    assert second - first > 1 << 31


def test_a_day_can_be_emptied_and_filled_again(spark, root):
    day = dt.date(2025, 3, 26)
    none = store.with_reading_date(spark.createDataFrame([], schemas.READINGS))
    held = store.read_days(spark, root, [day])
    rows = spark.createDataFrame(held.collect(), held.schema)
    before = seqs(spark, root)
    store.replace_days(spark, root, none, [day])
    assert store.read_days(spark, root, [day]).count() == 0 and len(seqs(spark, root)) == len(before) - 8
    store.replace_days(spark, root, rows, [day])
    assert seqs(spark, root) == before


def test_attached_files_make_the_same_table(spark, root):
    other = store.new_table("attached")
    store.attach(spark, other, schemas.READINGS, store.location(spark, root))
    assert seqs(spark, other) == seqs(spark, root)


def test_every_file_must_have_the_declared_columns(spark, tmp_path):
    path = str(tmp_path / "mixed")
    rows = spark.createDataFrame(BOUNDARY_ROWS, schemas.READINGS)
    rows.coalesce(1).write.parquet(path)
    assert read_readings(spark, path).count() == len(BOUNDARY_ROWS)
    rows.drop("aqi").coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="aqi is missing"):
        read_readings(spark, path)


def test_a_small_append_writes_few_files(spark, root):
    rows = spark.range(1000).select((F.col("id") + 100).alias("ingest_seq"), F.concat(F.lit("c"), "id").alias("city"),
                                    F.lit(5).alias("aqi"), F.lit("2025-03-26 11:00:00").cast("timestamp").alias("timestamp_utc"))
    before = set(store.read_store(spark, root).inputFiles())
    store.append_readings(rows, root)
    assert len(set(store.read_store(spark, root).inputFiles()) - before) <= 2

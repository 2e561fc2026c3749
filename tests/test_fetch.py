"""The API fetcher with an injected transport; nothing leaves the machine."""

import datetime as dt
import sys
import time

import pytest
from pyspark import cloudpickle

import tests.fixtures
from smogwatch import schemas
from smogwatch.operators import ingest
from smogwatch.plans import jobs, runs
from smogwatch.sources import store
from smogwatch.sources.fetch import fetch_responses
from tests.fixtures import payload


# The fake transport travels to the Python workers with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(tests.fixtures)


class FakeTransport:
    """Answers made up for the test: one city throttled, one failing with a credential in the text."""

    def __call__(self, url):
        if "city=Slow" in url:
            return 429, "Too Many Requests"
        if "city=Down" in url:
            raise ConnectionError(f"Max retries exceeded with url: {url}&key=SECRET123 (reset)")
        return 200, payload("42")


def _requests(spark):
    loc = spark.createDataFrame([("Good", "s", "c"), ("Slow", "s", "c"), ("Down", None, "c")], schemas.LOCATIONS)
    return ingest.build_requests(loc, "https://example.invalid/v2/city")


def test_every_row_gets_its_own_outcome(spark):
    got = {r["city"]: r for r in fetch_responses(_requests(spark), FakeTransport(), pause_s=0).collect()}
    assert got["Good"]["status_code"] == 200 and got["Good"]["error"] is None
    assert got["Slow"]["status_code"] == 429
    assert got["Down"]["status_code"] is None and "SECRET123" not in got["Down"]["error"]
    assert "key=***" in got["Down"]["error"]


def test_calls_are_paced_within_a_task(spark):
    start = time.time()
    fetch_responses(_requests(spark).coalesce(1), FakeTransport(), pause_s=0.5).collect()
    assert time.time() - start >= 1.0


@pytest.mark.parametrize("partitions", [1, 8])
def test_all_tasks_together_keep_the_rate(spark, partitions):
    requests = spark.range(16).coalesce(1).selectExpr("concat('http://x/?city=Good&n=', id) AS url", "'Good' AS city")
    start = time.time()
    assert len(fetch_responses(requests, FakeTransport(), pause_s=0.1, partitions=partitions).collect()) == 16
    assert time.time() - start >= 1.5


def test_landed_responses_route(spark, tmp_path):
    _requests(spark).select("city", "state", "country").coalesce(1).write.parquet(str(tmp_path / "locations.parquet"))
    landed = runs.fetch_responses(spark, str(tmp_path), transport=FakeTransport(), pause_s=0)
    assert landed.select("request_id").distinct().count() == 3
    outcomes = {r["city"]: r["outcome"] for r in ingest.route_responses(landed).collect()}
    assert outcomes == {"Good": "ok", "Slow": "http_error", "Down": "error"}


def test_poll_lands_and_stores_one_instant(spark, tmp_path):
    loc_path = str(tmp_path / "locations")
    spark.createDataFrame([("Good", "s", "c"), ("Slow", "s", "c"), ("Down", None, "c")],
                          schemas.LOCATIONS).coalesce(1).write.parquet(loc_path)
    root = store.new_table("readings")
    store.store_readings(spark.createDataFrame([], schemas.READINGS), root)
    outcomes = {r["city"]: r["outcome"] for r in
                jobs.poll(spark, loc_path, str(tmp_path / "landing"), root, "2025-03-26 10:00:05",
                          transport=FakeTransport(), pause_s=0).collect()}
    assert outcomes == {"Good": "ok", "Slow": "http_error", "Down": "error"}
    stored = store.read_store(spark, root).collect()
    assert [(r["city"], r["aqi"], r["timestamp_utc"]) for r in stored] == [("Good", 42, dt.datetime(2025, 3, 26, 10, 0, 5))]
    snap = {r["city"]: (r["aqi"], r["outcome"]) for r in
            jobs.poll_snapshot(spark, loc_path, "2025-03-26 11:00:00", FakeTransport(), pause_s=0, strict=False).collect()}
    assert snap == {"Good": (42, "ok"), "Slow": (None, "http_error"), "Down": (None, "error")}
    with pytest.raises(jobs.CheckFailed):
        jobs.poll_snapshot(spark, loc_path, "2025-03-26 11:00:00", FakeTransport(), pause_s=0, strict=True)


class CountingTransport(FakeTransport):
    """Made-up answers, counting calls in a file so the count survives the trip to the workers."""

    def __init__(self, log_path):
        self.log_path = log_path

    def __call__(self, url):
        with open(self.log_path, "a") as f:
            f.write(url + "\n")
        return super().__call__(url)


def test_live_backfill_calls_only_cities_with_gaps(spark, tmp_path):
    loc_path = str(tmp_path / "locations")
    spark.createDataFrame([("Good", "s", "c"), ("Full", "s", "c")], schemas.LOCATIONS).coalesce(1).write.parquet(loc_path)
    hours = [dt.datetime(2025, 3, 26, h) for h in range(0, 10)] + [dt.datetime(2025, 3, 25, 22), dt.datetime(2025, 3, 25, 23)]
    root = store.new_table("readings")
    store.store_readings(spark.createDataFrame([(i + 1, "Full", 50, h) for i, h in enumerate(hours)], schemas.READINGS), root)
    log = str(tmp_path / "calls.log")
    outcomes = jobs.backfill_live(spark, loc_path, root, "2025-03-26 10:30:00", CountingTransport(log), pause_s=0)
    got = {(r["city"], r["outcome"]) for r in outcomes.collect()}
    assert got == {("Good", "inserted"), ("Full", "skipped")}
    assert [line for line in open(log).read().splitlines() if line] == [
        "https://api.airfeed.invalid/v2/city?city=Good&state=s&country=c"]
    assert store.read_store(spark, root).where("city = 'Good' AND aqi = 42").count() == 12

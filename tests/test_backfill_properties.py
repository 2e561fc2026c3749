"""Backfill slots and outcomes against a brute-force reading of the same made-up rows."""

import datetime as dt
import random

from smogwatch import schemas
from smogwatch.operators import backfill, ingest
from tests.fixtures import payload

AS_OF = dt.datetime(2025, 3, 26, 10, 30)
CITIES = ["A", "B", "C", "D"]


def _hours(hours_back):
    top = AS_OF.replace(minute=0)
    return [top - dt.timedelta(hours=k) for k in range(1, hours_back + 1)]


def test_slots_and_outcomes_match_brute_force(spark):
    rnd = random.Random(11)
    for hours_back in (1, 5, 12):
        hours = _hours(hours_back)
        stored = []
        for i in range(60):
            city = rnd.choice(CITIES + ["a", None])
            ts = rnd.choice(hours + [h + dt.timedelta(minutes=8) for h in hours] + [AS_OF, None])
            stored.append((i + 1, city, rnd.choice([None, 50]), ts))
        answers = [(1, "A", AS_OF - dt.timedelta(minutes=25), 200, payload("77"), None),
                   (2, "B", AS_OF - dt.timedelta(minutes=25), 429, None, None),
                   (3, "C", AS_OF + dt.timedelta(minutes=5), 200, payload("10"), None)]
        loc = spark.createDataFrame([(c, None, "X") for c in CITIES], schemas.LOCATIONS)
        readings = spark.createDataFrame(stored, schemas.READINGS)
        snap = ingest.current_snapshot(loc, spark.createDataFrame(answers, schemas.RESPONSES), AS_OF)
        keys = {(c, t) for _, c, _, t in stored if c is not None and t is not None}
        slots = {(c, h) for c in CITIES for h in hours}
        want_missing = {s for s in slots if s not in keys}
        got_missing = {(r["city"], r["timestamp_utc"]) for r in backfill.missing_slots(loc, readings, AS_OF, hours_back).collect()}
        got_existing = {(r["city"], r["timestamp_utc"]) for r in backfill.existing_slots(loc, readings, AS_OF, hours_back).collect()}
        assert got_missing == want_missing and got_existing == slots - want_missing
        current = {"A": ("inserted", 77), "B": ("http_error", None)}
        want = {s: ("skipped", None) if s not in want_missing else current.get(s[0], ("error", None)) for s in slots}
        got = {(r["city"], r["timestamp_utc"]): (r["outcome"], r["aqi"]) for r in
               backfill.backfill_plan(loc, readings, snap, AS_OF, hours_back).collect()}
        assert got == want

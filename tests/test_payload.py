"""Routing and parsing of API responses, URLs, alert lines and credential removal."""

import datetime as dt

from pyspark.sql import functions as F

from smogwatch import schemas
from smogwatch.functions.payload import classify
from smogwatch.functions.text import alert_message, percent_encode, redact_credentials
from smogwatch.operators import ingest
from tests.fixtures import payload

TS = dt.datetime(2025, 3, 26, 10, 0, 5)

# Response bodies and failures below are made up for the test.
CASES = [
    (200, payload("118"), None, "ok", 118),
    (200, '{"status":"success","data":{"city":"x","current":{"weather":{},"pollution":{"aqius":118,"mainus":"p2"}}}}',
     None, "ok", 118),
    (200, payload("-5"), None, "ok", -5),
    (200, payload("null"), None, "ok", None),
    (200, payload("12.5"), None, "error", None),
    (200, payload('"77"'), None, "error", None),
    (200, payload("true"), None, "error", None),
    (200, payload("3000000000"), None, "error", None),
    (200, payload("1e2"), None, "error", None),
    (200, payload("100.0"), None, "error", None),
    (200, payload("2147483647"), None, "ok", 2147483647),
    (200, payload("-2147483648"), None, "ok", -2147483648),
    (200, '{"data":{}}', None, "error", None),
    (200, "<html><body>maintenance</body></html>", None, "error", None),
    (200, '{"data":{"current":{"pollution":{"aqius":1', None, "error", None),
    (200, payload("61") + " <!-- cached -->", None, "error", None),
    (200, '{"data":{"current":{"pollution":{"aqius":5,"aqius":9}}}}', None, "ok", 9),
    (200, " " + payload("33") + "\n", None, "ok", 33),
    (400, payload("50"), None, "http_error", None),
    (429, "Too Many Requests", None, "http_error", None),
    (503, None, None, "http_error", None),
    (None, None, "Connection reset by peer", "error", None),
]


def _responses(spark):
    rows = [(i, f"C{i}", TS, s, b, e) for i, (s, b, e, _, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, schemas.RESPONSES)


def test_route_and_parse(spark):
    got = {r["request_id"]: (r["outcome"], r["aqi"]) for r in ingest.ingest_outcomes(_responses(spark)).collect()}
    assert got == {i: (c[3], c[4]) for i, c in enumerate(CASES)}


def test_parse_ignores_status(spark):
    got = {r["request_id"]: r["aqi"] for r in ingest.parse_responses(_responses(spark)).collect()}
    http_400 = next(i for i, c in enumerate(CASES) if c[0] == 400)
    assert got[http_400] == 50 and got[0] == 118 and got[4] is None and got[3] is None


def test_stamp_and_counts(spark):
    r = _responses(spark)
    stamped = ingest.stamp_readings(r, "2025-03-26 10:00:00").collect()
    assert len(stamped) == sum(1 for c in CASES if c[3] == "ok")
    assert {x["timestamp_utc"] for x in stamped} == {dt.datetime(2025, 3, 26, 10, 0)}
    doubled = r.unionByName(r.where("request_id = 0"))
    counts = {(x["city"], x["outcome"]): x["requests"] for x in ingest.ingest_outcome_counts(doubled).collect()}
    assert counts[("C0", "ok")] == 1


def test_rejected_responses_hide_credentials(spark):
    # Made-up failure text carrying a fake credential.
    err = "Max retries exceeded with url: /v2/city?city=X&key=abc123XYZ (Connection reset)"
    r = spark.createDataFrame([(1, "X", TS, None, None, err), (1, "X", TS, None, None, err)], schemas.RESPONSES)
    got = ingest.rejected_responses(r).collect()
    assert len(got) == 1
    assert got[0]["error"] == "Max retries exceeded with url: /v2/city?city=X&key=*** (Connection reset)"
    assert "abc123" not in got[0]["error"]


def test_redaction_rules(spark):
    df = spark.createDataFrame([("a key=s3cret&b=1 key=x) key=",), (None,)], "t string")
    got = [r[0] for r in df.select(redact_credentials(F.col("t"))).collect()]
    assert got == ["a key=***&b=1 key=***) key=***", None]


def test_percent_encoding(spark):
    df = spark.createDataFrame([("Mu. Chiang Lamphan",), ("a~b*c+d/é",), (None,), ("เชียงใหม่",)], "c string")
    got = [r[0] for r in df.select(percent_encode(F.col("c"))).collect()]
    assert got[0] == "Mu.%20Chiang%20Lamphan"
    assert got[1] == "a~b%2Ac%2Bd%2F%C3%A9"
    assert got[2] == ""
    assert got[3].startswith("%E0%B9%80")


def test_build_requests_has_no_credential(spark):
    loc = spark.createDataFrame([("Krung Sirawan", None, "Siamora")], schemas.LOCATIONS)
    url = ingest.build_requests(loc, "https://example.invalid/v2/city").first()["url"]
    assert url == "https://example.invalid/v2/city?city=Krung%20Sirawan&state=&country=Siamora"
    assert "key=" not in url


def test_alert_message_format(spark):
    df = spark.createDataFrame(
        [("A", 151, dt.datetime(2025, 3, 26, 9, 30)), (None, 150, dt.datetime(2025, 3, 26, 9, 30, 0, 5))],
        "city string, aqi int, ts timestamp",
    )
    got = [r[0] for r in df.select(alert_message(F.col("city"), F.col("aqi"), F.col("ts"))).collect()]
    assert got == ["⚠️ A | AQI = 151 @ 2025-03-26 09:30:00", "⚠️ None | AQI = 150 @ 2025-03-26 09:30:00.000005"]


def test_current_snapshot_takes_latest(spark):
    loc = spark.createDataFrame([("A", "s", "c"), ("B", "s", "c"), ("Q", None, "c")], schemas.LOCATIONS)
    t0, t1 = dt.datetime(2025, 3, 26, 9, 0, 5), dt.datetime(2025, 3, 26, 10, 0, 5)
    resp = spark.createDataFrame([
        (1, "A", t0, 200, payload("10"), None),
        (2, "A", t1, 200, payload("20"), None),
        (3, "B", t1, 429, "slow down", None),
        (4, "A", dt.datetime(2025, 3, 26, 11, 0), 200, payload("30"), None),
        (5, "a", t1, 200, payload("99"), None),
    ], schemas.RESPONSES)
    got = {r["city"]: (r["outcome"], r["aqi"]) for r in ingest.current_snapshot(loc, resp, "2025-03-26 10:30:00").collect()}
    assert got == {"A": ("ok", 20), "B": ("http_error", None), "Q": (None, None)}


def test_text_after_the_object_is_refused(spark):
    # Made-up bodies: one whole JSON value, and three with something behind it.
    good = payload("5")
    bodies = [good, good + '{"x":1}', good + " junk }", good + ',{"x":1}', good + "]"]
    rows = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "id int, status_code int, body string")
    assert [r["outcome"] for r in classify(rows).orderBy("id").collect()] == ["ok"] + ["error"] * 4

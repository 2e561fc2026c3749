"""Payload typing against a plain-Python reading of the same JSON, on generated bodies."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from smogwatch import schemas
from smogwatch.operators import ingest

INT32 = (-(2**31), 2**31 - 1)

values = st.one_of(
    st.none(), st.booleans(), st.integers(min_value=-(2**70), max_value=2**70),
    st.floats(allow_nan=False, allow_infinity=False), st.text(max_size=5),
    st.lists(st.integers(), max_size=2), st.dictionaries(st.text(max_size=3), st.integers(), max_size=2),
)


def expected(body: str):
    """Outcome and value by decoding the body with the standard library."""
    try:
        doc = json.loads(body)
        value = doc["data"]["current"]["pollution"]["aqius"]
    except (ValueError, KeyError, TypeError):
        return "error", None
    if value is None:
        return "ok", None
    if isinstance(value, int) and not isinstance(value, bool) and INT32[0] <= value <= INT32[1]:
        return "ok", value
    return "error", None


@settings(max_examples=25, deadline=None)
@given(st.lists(values, min_size=1, max_size=40), st.booleans())
def test_outcomes_match_standard_json(spark, vals, with_extra):
    bodies = []
    for v in vals:
        pollution = {"aqius": v, "ts": "2025-01-01T00:00:00Z"} if with_extra else {"aqius": v}
        bodies.append(json.dumps({"status": "success", "data": {"current": {"pollution": pollution}}}))
    bodies += ['{"data":{"current":{"pollution":{"aqius":12.0}}}}', '{"data":{"current":{"pollution":{"aqius":1E2}}}}',
               '{"data":{"current":{}}}', '{"data":{"current":{"pollution":{"aqius":7}}']
    rows = [(i, "C", None, 200, b, None) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, schemas.RESPONSES)
    got = {r["request_id"]: (r["outcome"], r["aqi"]) for r in ingest.ingest_outcomes(df).collect()}
    assert got == {i: expected(b) for i, b in enumerate(bodies)}

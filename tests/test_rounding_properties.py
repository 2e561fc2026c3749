"""Exact means and percent changes against Python fractions on generated readings."""

import datetime as dt
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from smogwatch import schemas
from smogwatch.operators import reports, rollup

TODAY = dt.date(2025, 3, 26)


def half_away(q: Fraction, places: int) -> float:
    scaled = q * 10**places
    n = (abs(scaled.numerator) * 2 + scaled.denominator) // (2 * scaled.denominator)
    return float((n if scaled >= 0 else -n)) / 10**places


values = st.lists(st.one_of(st.none(), st.integers(min_value=-999, max_value=3000)), min_size=1, max_size=12)


@settings(max_examples=20, deadline=None)
@given(st.dictionaries(st.sampled_from(["A", "B", "C", "D"]), st.tuples(values, values), min_size=1, max_size=4))
def test_day_over_day_matches_fractions(spark, data):
    rows, seq = [], 0
    for city, (today, yesterday) in data.items():
        for day, vals in ((TODAY, today), (TODAY - dt.timedelta(days=1), yesterday)):
            for i, v in enumerate(vals):
                seq += 1
                rows.append((seq, city, v, dt.datetime.combine(day, dt.time(i))))
    df = spark.createDataFrame(rows, schemas.READINGS)
    got = {r["city"]: (r["today_avg"], r["yesterday_avg"], r["percent_change"])
           for r in reports.day_over_day(df, "2025-03-26 12:00:00").collect()}
    want = {}
    for city, (today, yesterday) in data.items():
        t = [v for v in today if v is not None]
        y = [v for v in yesterday if v is not None]
        tm = Fraction(sum(t), len(t)) if t else None
        ym = Fraction(sum(y), len(y)) if y else None
        pc = None if tm is None or ym is None or ym == 0 else half_away(100 * (tm - ym) / ym, 1)
        want[city] = (None if tm is None else half_away(tm, 1), None if ym is None else half_away(ym, 1), pc)
    assert got == want
    daily = {r["city"]: r["avg_aqi"] for r in rollup.daily_city_avg(df, TODAY).collect()}
    for city, (today, _) in data.items():
        t = [v for v in today if v is not None]
        assert daily[city] == (None if not t else int(half_away(Fraction(sum(t), len(t)), 0)))

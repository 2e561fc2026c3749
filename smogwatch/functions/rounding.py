"""Exact rounding of integer ratios.

Means and percent changes are rounded half away from zero, the way the
relational store that first held these tables rounds NUMERIC values.  Doing it
on doubles goes wrong near halves (means of 80 and 80.6 give a change of 0.7
instead of 0.8), so every rounded figure is built from exact integer sums and
counts: ``q = (2|n| + |d|) div (2|d|)`` with the sign of ``n/d``, evaluated in
DECIMAL(38,0) so that products of sums and counts cannot overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_D = "DECIMAL(38,0)"


def _sql(expr: str) -> str:
    return f"CAST(({expr}) AS {_D})"


def half_away_sql(num: str, den: str) -> str:
    """SQL for ``num / den`` rounded half away from zero to an integer.

    ``num`` and ``den`` are SQL expressions of integral values.  The result is
    BIGINT, NULL when ``den`` is 0 or either input is NULL.
    """
    n, d = _sql(num), _sql(den)
    return (
        f"CASE WHEN {d} = 0 THEN NULL "
        f"WHEN ({n} < 0) <> ({d} < 0) THEN -((2 * abs({n}) + abs({d})) div (2 * abs({d}))) "
        f"ELSE (2 * abs({n}) + abs({d})) div (2 * abs({d})) END"
    )


def rounded_mean(total: str, count: str) -> Column:
    """Integer mean of values whose sum is ``total`` over ``count`` non-null values."""
    return F.expr(half_away_sql(total, count)).cast("int")


def rounded_mean_1dp(total: str, count: str) -> Column:
    """Mean rounded half away from zero to one decimal, as DOUBLE."""
    return (F.expr(half_away_sql(f"10 * {_sql(total)}", count)) / F.lit(10)).cast("double")


def percent_change_1dp(t_sum: str, t_cnt: str, y_sum: str, y_cnt: str) -> Column:
    """``100 * (t - y) / y`` for means ``t = t_sum/t_cnt`` and ``y = y_sum/y_cnt``.

    Computed exactly from the sums and counts and rounded half away from zero
    to one decimal; NULL when ``y`` is 0 or either mean is undefined.
    """
    num = f"1000 * ({_sql(t_sum)} * {_sql(y_cnt)} - {_sql(y_sum)} * {_sql(t_cnt)})"
    den = f"{_sql(y_sum)} * {_sql(t_cnt)}"
    guard = f"{_sql(t_cnt)} = 0 OR {_sql(y_cnt)} = 0"
    return F.expr(f"CASE WHEN {guard} THEN NULL ELSE ({half_away_sql(num, den)}) / 10 END").cast(
        "double"
    )

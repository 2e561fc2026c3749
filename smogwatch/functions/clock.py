"""The reporting clock.

Jobs never read the wall clock inside a plan: the caller passes ``as_of`` once
and every bound below is computed from it on the driver, so filters reach the
Parquet scan as literals.  All instants are UTC; the session time zone must be
UTC (see ``use_utc``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def use_utc(spark: SparkSession) -> None:
    """Make the session interpret and print timestamps as UTC instants."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def to_instant(value: dt.datetime | str) -> dt.datetime:
    """Normalise a timestamp argument to a naive UTC ``datetime``."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def to_day(value: dt.date | dt.datetime | str) -> dt.date:
    """Normalise a day argument (date, instant or ISO text) to a ``date``."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime):
        return to_instant(value).date()
    return value


def ts_lit(value: dt.datetime | str) -> Column:
    """A timestamp literal for a UTC instant."""
    return F.lit(to_instant(value).isoformat(sep=" ")).cast("timestamp")


def day_start(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time())


def hour_start(as_of: dt.datetime | str) -> dt.datetime:
    """Start of the whole UTC hour holding ``as_of``."""
    return to_instant(as_of).replace(minute=0, second=0, microsecond=0)


def week_start(as_of: dt.datetime | str) -> dt.datetime:
    """Monday 00:00 UTC of the week holding ``as_of``."""
    day = to_instant(as_of).date()
    return day_start(day - dt.timedelta(days=day.weekday()))


def on_day(ts: Column, day: dt.date) -> Column:
    """``ts`` falls on UTC ``day``, written as a range so Parquet can skip row groups."""
    start = day_start(day)
    return (ts >= ts_lit(start)) & (ts < ts_lit(start + dt.timedelta(days=1)))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant (the session zone is UTC)."""
    return F.to_date(ts)


def monday_of(ts: Column) -> Column:
    """Monday (UTC date) of the week holding an instant."""
    return F.to_date(F.date_trunc("week", ts))

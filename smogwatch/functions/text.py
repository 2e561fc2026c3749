"""Text produced for people: request URLs, alert lines, trend labels, redacted errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix of every alert line: warning sign with emoji presentation selector.
ALERT_PREFIX = "⚠️ "
# Trend labels of the day-over-day table: red up-triangle for a rise,
# green circle for a fall, en dash (U+2013) when there is no change to show.
RISE_MARK = "\U0001f53a +"
FALL_MARK = "\U0001f7e2 "
NO_TREND = "–"


def percent_encode(c: Column) -> Column:
    """RFC 3986 percent-encoding of UTF-8 text; unreserved ``A-Za-z0-9-._~`` stay as they are.

    ``url_encode`` follows HTML form rules (space as ``+``, ``*`` kept, ``~``
    escaped), so those three cases are put right afterwards.  A literal ``+``
    is already ``%2B`` at that point.  NULL becomes the empty string.
    """
    enc = F.url_encode(F.coalesce(c, F.lit("")))
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    return F.replace(enc, F.lit("%7E"), F.lit("~"))


def utc_text(ts: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` plus ``.ffffff`` only when the microseconds are not zero."""
    base = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    return F.when(micros == 0, base).otherwise(
        F.concat(base, F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    )


def alert_message(city: Column, aqi: Column, ts: Column) -> Column:
    """One alert line: ``⚠️ <city> | AQI = <aqi> @ <time>``; a missing city prints ``None``."""
    return F.concat(
        F.lit(ALERT_PREFIX),
        F.coalesce(city, F.lit("None")),
        F.lit(" | AQI = "),
        F.coalesce(aqi.cast("string"), F.lit("None")),
        F.lit(" @ "),
        F.coalesce(utc_text(ts), F.lit("None")),
    )


def trend_label(percent_change: Column) -> Column:
    """``🔺 +p%`` for a rise, ``🟢 p%`` for a fall, ``–`` for no change or no baseline."""
    p = percent_change.cast("decimal(38,1)").cast("string")
    return (
        F.when(percent_change > 0, F.concat(F.lit(RISE_MARK), p, F.lit("%")))
        .when(percent_change < 0, F.concat(F.lit(FALL_MARK), p, F.lit("%")))
        .otherwise(F.lit(NO_TREND))
    )


def redact_credentials(text: Column) -> Column:
    """Replace the value of every ``key=`` parameter with ``***``; NULL stays NULL."""
    return F.regexp_replace(text, r"key=[^&\s)]*", "key=***")

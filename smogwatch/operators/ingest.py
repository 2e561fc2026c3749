"""From landed API responses to readings.

Every landed response is routed to ``ok`` (status 200 and an accepted AQI,
possibly a JSON null), ``http_error`` (any other status) or ``error`` (no
status, or a body without an accepted AQI).  Only ``ok`` rows become readings.
Landed copies of one request repeat the whole row and share ``request_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogwatch.functions.clock import ts_lit
from smogwatch.functions.payload import OK, classify, payload_aqi, with_payload
from smogwatch.functions.text import percent_encode, redact_credentials

TS = "timestamp_utc"


def route_responses(responses: DataFrame) -> DataFrame:
    """``request_id, city, timestamp_utc, status_code, outcome`` for every landed row."""
    return classify(responses).select("request_id", "city", TS, "status_code", "outcome")


def parse_responses(responses: DataFrame) -> DataFrame:
    """The accepted AQI of every body, whatever the status; NULL when there is none."""
    return with_payload(responses).select("request_id", "city", TS, payload_aqi().cast("int").alias("aqi"))


def ingest_outcomes(responses: DataFrame) -> DataFrame:
    """Per landed row: ``request_id, city, timestamp_utc, status_code, outcome, aqi`` (landing columns kept if present)."""
    extra = [c for c in ("_file", "_row") if c in responses.columns]
    return classify(responses).select("request_id", "city", TS, "status_code", "outcome", "aqi", *extra)


def accepted_batch(responses: DataFrame) -> DataFrame:
    """``ok`` responses as readings ``city, aqi, timestamp_utc`` (landing columns kept if present)."""
    extra = [c for c in ("request_id", "_file", "_row") if c in responses.columns]
    return classify(responses).where(F.col("outcome") == OK).select("city", "aqi", TS, *extra)


def stamp_readings(responses: DataFrame, as_of) -> DataFrame:
    """Accepted responses of one poll, all stamped with the poll instant ``as_of``."""
    return accepted_batch(responses).select("city", "aqi", ts_lit(as_of).alias(TS))


def build_requests(locations: DataFrame, base_url: str) -> DataFrame:
    """One request URL per location; the credential is added by the transport, never here."""
    url = F.concat(
        F.lit(base_url + "?city="), percent_encode(F.col("city")),
        F.lit("&state="), percent_encode(F.col("state")),
        F.lit("&country="), percent_encode(F.col("country")),
    )
    return locations.select("city", "state", "country", url.alias("url"))


def rejected_responses(responses: DataFrame) -> DataFrame:
    """One row per request that yields no reading, with credentials removed from the error text.

    Bodies are dropped before copies of a request are folded, so the fold
    only moves the narrow columns of rejected rows.
    """
    return (
        classify(responses)
        .where(F.col("outcome") != OK)
        .select("request_id", "city", TS, "status_code", "outcome",
                redact_credentials(F.col("error")).alias("error"))
        .dropDuplicates(["request_id"])
    )


def ingest_outcome_counts(responses: DataFrame) -> DataFrame:
    """Distinct requests per ``(city, outcome)``; a re-landed copy counts once.

    Two hash aggregations over narrow columns: requests per
    ``(city, outcome, request_id)``, then per ``(city, outcome)``.
    """
    return (
        classify(responses)
        .select("city", "outcome", "request_id")
        .distinct()
        .groupBy("city", "outcome")
        .agg(F.count(F.lit(1)).cast("long").alias("requests"))
    )


def latest_responses(responses: DataFrame, as_of) -> DataFrame:
    """Per city, the latest response at ``as_of``: greatest instant, then greatest ``request_id``.

    The winner is found on narrow columns with two hash aggregations (the
    largest ``request_id`` per city and instant, then per city the one of
    the latest instant), and only the winners are joined back to pick up
    their bodies, so the full bodies are never sorted or shuffled by city.
    """
    narrow = (
        responses.where(F.col(TS) <= ts_lit(as_of))
        .groupBy("city", TS)
        .agg(F.max("request_id").alias("request_id"))
        .groupBy("city")
        .agg(F.max_by("request_id", TS).alias("request_id"), F.max(TS).alias("_latest"))
    )
    # The winners are recent, so the body side is cut to the instants from
    # the oldest winner to as_of before the join (one small aggregate).
    oldest = narrow.agg(F.min("_latest").cast("string").alias("lo")).first()
    if oldest is None or oldest["lo"] is None:
        return responses.select("city", "request_id", TS, "status_code", "body").limit(0)
    bodies = responses.where((F.col(TS) >= ts_lit(oldest["lo"])) & (F.col(TS) <= ts_lit(as_of))).select(
        "request_id", TS, "status_code", "body")
    picked = narrow.drop("_latest").join(bodies, "request_id")
    return picked.dropDuplicates(["city"])


def current_snapshot(locations: DataFrame, responses: DataFrame, as_of) -> DataFrame:
    """Latest response per location at ``as_of``: ``city, state, country, timestamp_utc, outcome, aqi``.

    Only one body per city is decoded.  Cities without a response get NULLs.
    """
    parsed = classify(latest_responses(responses, as_of)).select(
        F.col("city").alias("_city"), TS, "outcome", "aqi")
    return locations.join(parsed, locations["city"] == parsed["_city"], "left").select(
        "city", "state", "country", TS, "outcome", "aqi"
    )


def _landing_offsets(landed: DataFrame) -> DataFrame:
    """Per landed file: rows in earlier files (files ordered by path)."""
    counts = landed.groupBy("_file").agg((F.max("_row") + 1).alias("_rows"))
    w = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select("_file", F.coalesce(F.sum("_rows").over(w), F.lit(0)).alias("_offset"))


def with_landing_seq(landed: DataFrame, batch: DataFrame, base_seq: int) -> DataFrame:
    """Give batch rows ``ingest_seq`` values above ``base_seq`` that follow landing order.

    ``landed`` carries ``_file`` and ``_row`` for every landed row; the
    sequence is ``base_seq + 1 + rows in earlier files + row index``, so it is
    unique and increasing in landing order, with gaps where landed rows were
    not accepted.  The per-file table has one row per file; adaptive execution
    broadcasts it when its measured size allows.
    """
    return batch.join(_landing_offsets(landed), "_file").withColumn(
        "ingest_seq", (F.lit(base_seq + 1) + F.col("_offset") + F.col("_row")).cast("long")
    )


def max_seq(readings: DataFrame) -> int:
    """Largest stored ``ingest_seq`` (0 for an empty table); one small aggregate job."""
    row = readings.agg(F.max("ingest_seq").alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def appended_rows(landed: DataFrame, base_seq: int) -> DataFrame:
    """Every ``ok`` landed row as a new reading ``ingest_seq, city, aqi, timestamp_utc``."""
    batch = accepted_batch(landed)
    return with_landing_seq(landed, batch, base_seq).select("ingest_seq", "city", "aqi", TS)


def first_per_key(batch: DataFrame, order: str = "request_id", keep: tuple = ()) -> DataFrame:
    """Per ``(city, timestamp_utc)`` the batch row with the smallest ``order``.

    ``order`` and the ``keep`` columns must be numeric so the fold stays a
    hash aggregation.
    """
    return batch.groupBy("city", TS).agg(
        F.min_by("aqi", order).alias("aqi"), F.min(order).alias(order),
        *[F.min_by(c, order).alias(c) for c in keep],
    )


def new_keys(batch: DataFrame, readings: DataFrame, bounds_from: DataFrame | None = None) -> DataFrame:
    """Batch rows whose exact ``(city, timestamp_utc)`` key is not stored.

    The stored side is cut to the batch's time range first (one small
    aggregate over ``bounds_from``, by default the batch itself; pass the
    unparsed input to avoid evaluating the batch twice), so the anti join
    reads only the stored days the batch touches.
    """
    source = bounds_from if bounds_from is not None else batch
    bounds = source.agg(
        F.min(TS).cast("string").alias("lo"), F.max(TS).cast("string").alias("hi")
    ).first()
    if bounds is None or bounds["lo"] is None:
        return batch.limit(0)
    # Repeated stored keys are folded map-side first, so a key stored many
    # times does not pile up in one join task.
    stored = readings.where(
        (F.col(TS) >= ts_lit(bounds["lo"])) & (F.col(TS) <= ts_lit(bounds["hi"])) & F.col("city").isNotNull()
    ).select("city", TS).distinct()
    return batch.join(stored, ["city", TS], "left_anti")

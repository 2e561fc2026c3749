"""Reading the AQI API payload.

A successful response body is a JSON object with the US AQI at
``data.current.pollution.aqius``.  A value is accepted only when it is a JSON
null or an integer written without fraction or exponent that fits a 32-bit
signed INT; 12.5, "77", true, 1e2 and 3000000000 are rejected rather than
coerced.  The body is parsed once into a VARIANT, whose recorded type tells an
integer literal from a decimal, a double, a string or a boolean, and tells a
JSON null from a missing path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AQI_PATH = "$.data.current.pollution.aqius"

OK = "ok"
HTTP_ERROR = "http_error"
ERROR = "error"


def with_payload(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``_aqi_v``: the variant at the AQI path, NULL when missing or unparsable.

    The JSON parser stops after the first complete value.  The body is
    therefore parsed as the first item of an array with an end mark behind it:
    only if the mark is the second and last item was the body one whole JSON
    value.  A key repeated inside an object keeps its last value, as common JSON
    decoders do.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = F.expr(f"""try_parse_json(concat('[', {body}, ',"~end~"]'))""")
    whole = F.expr("try_variant_get(_body_v, '$[1]', 'string') = '~end~'")
    return (
        df.withColumn("_body_v", wrapped)
        .withColumn("_aqi_v", F.when(whole, F.expr(f"variant_get(_body_v, '$[0]{AQI_PATH[1:]}')")))
        .drop("_body_v")
    )


def payload_aqi() -> Column:
    """The accepted integer AQI from ``_aqi_v``; NULL for JSON null or a rejected value."""
    return F.expr(
        "CASE WHEN schema_of_variant(_aqi_v) = 'BIGINT' THEN try_variant_get(_aqi_v, '$', 'int') END"
    )


def payload_readable() -> Column:
    """The path holds a JSON null or an accepted integer."""
    return F.expr(
        "coalesce(is_variant_null(_aqi_v), false) OR "
        "(schema_of_variant(_aqi_v) = 'BIGINT' AND try_variant_get(_aqi_v, '$', 'int') IS NOT NULL)"
    )


def outcome_col(status: str = "status_code") -> Column:
    """``ok``, ``http_error`` or ``error`` for a response, given ``_aqi_v``."""
    s = F.col(status)
    return (
        F.when(s.isNotNull() & (s != 200), F.lit(HTTP_ERROR))
        .when((s == 200) & payload_readable(), F.lit(OK))
        .otherwise(F.lit(ERROR))
    )


def classify(df: DataFrame, body: str = "body", status: str = "status_code") -> DataFrame:
    """Add ``outcome`` and ``aqi`` (set only for ``ok``) to a responses DataFrame.

    The body is parsed once per row in its own projection.  Outcome and value
    are then produced together by a one-row generator: the optimizer does not
    push a later filter on ``outcome`` below a generator, so routing rows to
    ``ok`` does not re-parse the JSON inside the filter.
    """
    parsed = with_payload(df, body)
    ok = F.col(status) == 200
    result = F.struct(
        outcome_col(status).alias("outcome"),
        F.when(ok, payload_aqi()).cast("int").alias("aqi"),
    )
    return parsed.select(*[F.col(c) for c in df.columns], F.inline(F.array(result)))

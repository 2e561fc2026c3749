"""The forecast beats the previous day's value and never looks ahead."""

import os

from pyspark.sql import functions as F

from smogwatch import schemas
from smogwatch.operators.forecast import forecast_next_day
from smogwatch.plans import runs
from tests.fixtures import t

AS_OF = "2025-03-28 10:30:00"


def test_forecast_beats_the_previous_day(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    out = runs.forecast_next_day(spark, folder, as_of=AS_OF).cache()
    assert out.count() == runs._locations(spark, folder).count() * 9 * 24
    assert out.select("city", "hour_start").distinct().count() == out.count()
    errors = out.dropna().agg(
        F.count("*").alias("n"),
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("forecast"),
        F.avg(F.abs(F.col("previous") - F.col("actual"))).alias("previous"),
    ).first()
    assert errors["n"] >= 500 and errors["forecast"] < errors["previous"]


def test_later_readings_change_no_forecast(spark):
    # Made-up readings: one city with values, one with only a negative value.
    cities = spark.createDataFrame([("A", None, "x"), ("B", None, "x")], schemas.LOCATIONS)
    known = [(1, "A", 40, t("2025-03-26 08:10:00")), (2, "A", 60, t("2025-03-27 20:10:00")),
             (3, "B", -1, t("2025-03-27 08:00:00")), (4, None, 9, t("2025-03-27 08:00:00")), (5, "A", None, None)]
    later = [(6, "A", 500, t("2025-03-28 10:40:00")), (7, "A", 300, t("2025-03-29 01:00:00"))]

    def run(rows):
        out = forecast_next_day(cities, spark.createDataFrame(rows, schemas.READINGS), AS_OF, days=1)
        return {(r["city"], r["hour_start"]): r for r in out.collect()}

    before, after = run(known), run(known + later)
    assert len(before) == 2 * 3 * 24
    assert {k: r["forecast"] for k, r in before.items()} == {k: r["forecast"] for k, r in after.items()}
    assert all((r["forecast"] is not None) == (r["city"] == "A") for r in before.values())
    assert after["A", t("2025-03-29 01:00:00")]["actual"] == 300
    assert before["A", t("2025-03-27 08:00:00")]["previous"] == 40
    assert before["A", t("2025-03-27 08:00:00")]["forecast"] == 40

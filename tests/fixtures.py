"""Small hand-built inputs that sit on the time, threshold, rounding and NULL boundaries.

Every row, city name and response body here is made up for the tests.
"""

import datetime as dt

from smogwatch import schemas

AS_OF = "2025-03-26 10:30:00"


def t(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


BOUNDARY_ROWS = [
    (1, "A", 500, t("2025-03-18 23:59:59")),
    (2, "A", 40, t("2025-03-19 00:00:00")),
    (3, "A", 60, t("2025-03-19 10:30:00")),
    (4, "B", 71, t("2025-03-19 10:30:00")),
    (5, "B", 300, t("2025-03-23 23:59:59")),
    (6, "C", 180, t("2025-03-24 00:00:00")),
    (7, "A", 100, t("2025-03-25 09:30:00")),
    (8, "B", 200, t("2025-03-25 09:30:00")),
    (9, "C", 0, t("2025-03-25 09:30:00")),
    (10, "D", 80, t("2025-03-25 09:30:00")),
    (11, "A", 150, t("2025-03-26 09:30:00")),
    (12, "A", 151, t("2025-03-26 09:30:00")),
    (13, "B", 149, t("2025-03-26 09:30:00")),
    (14, "C", 20, t("2025-03-26 09:30:00")),
    (15, "D", 80, t("2025-03-26 09:30:00")),
    (16, "E", 170, t("2025-03-26 09:29:59")),
    (17, "F", -5, t("2025-03-26 08:00:00")),
    (18, "G", None, t("2025-03-26 08:00:00")),
]

LOCATIONS = [(c, f"{c} state", "Testland") for c in "ABCDEFG"]


def readings(spark, rows=BOUNDARY_ROWS):
    return spark.createDataFrame(rows, schemas.READINGS)


def payload(x: str) -> str:
    return '{"data":{"current":{"pollution":{"aqius":' + x + "}}}}"

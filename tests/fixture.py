"""A small hand-worked dataset that reaches every attribution branch.

The rows are made up for the tests.  Visits 1-6 cover: a direct match that
beats date and station, two overlapping visits of one aircraft, a receiver
match, a station-only match, and a visit without a start.  Readings cover the
latest-before-start reading, the earliest-reading fallback, an undated
reading with zero cycles and an aircraft without readings.
"""

from datetime import datetime as dt
from decimal import Decimal as D

from hangarflow import schemas


def d(text: str) -> dt:
    return dt.fromisoformat(text)


WORKPACKS = [
    (1, "AAA/H-21", "AAA", "A320S", "TLLM", d("2021-10-01"), d("2021-10-11"), 1, 0, 0, "4Y", "x"),
    (2, "BBB/H-21", "BBB", "A320S", "MADM", d("2021-10-01"), d("2021-10-21"), 1, 0, 0, "2Y", None),
    (3, "BBB/H-21-2", "BBB", "A320S", "MADM", d("2021-10-05"), d("2021-10-21"), 1, 0, 0, "C-24M", None),
    (4, "CCC/H-21", "CCC", "A330", "MADM", d("2021-10-01"), d("2021-10-21"), 1, 1, 0, "72M", None),
    (5, "DDD/H-21", "DDD", "A330", "MADM", d("2021-10-01"), d("2021-10-21"), 1, 0, 0, None, None),
    (6, "EEE/H-22", "EEE", "E190", "MADM", None, d("2022-01-10"), 0, None, 1, "BRIDGING", None),
]

UTILIZATION = [
    ("AAA", d("2021-09-01"), 1000.0, 500.0),
    ("AAA", d("2021-10-01"), 1200.0, 600.0),
    ("AAA", d("2021-10-01"), 1100.0, 650.0),  # same date, lower hours: loses
    ("AAA", d("2021-11-01"), 1400.0, 700.0),
    ("BBB", d("2021-12-01"), 3000.0, 1000.0),
    ("BBB", d("2022-01-01"), 3300.0, 1100.0),
    ("BBB", None, 9999.0, 9999.0),  # undated: later than every dated reading
    ("CCC", None, 50.0, 0.0),
    ("EEE", d("2021-01-01"), 10.0, 5.0),
]

_P = d("2021-12-31")
CONSUMPTION = [
    (1, 1, "P1", D("-2"), D("100"), d("2021-10-02"), "TLLM", "AA", "AAA", None, "21", _P),
    (2, 1, "P2", D("-1"), D("500"), d("2021-12-01"), "MLAM", "YA", "AAA", None, "32", _P),
    (3, 1, "P1", D("1"), D("50"), d("2021-10-03"), "TLLM", "EA", "AAA", None, None, _P),
    (4, 1, "P9", D("-9"), D("999"), d("2021-10-03"), "TLLM", "XX", "AAA", None, None, _P),
    (5, None, "P3", D("-1"), D("10"), d("2021-10-04"), "TLLM", "AA", "AAA", None, None, _P),
    (6, None, "P4", D("-3"), D("30"), d("2021-10-05"), "MADM", "AA", "BBB", None, None, _P),
    (7, None, "P5", D("-1"), D("70"), d("2021-10-21"), "MADM", "YE", None, "dock ccc", None, _P),
    (8, None, "P6", D("-4"), D("40"), d("2021-10-10"), "MADM", "AS", None, None, None, _P),
    (9, None, "P7", D("-1"), D("5"), d("2021-10-21 08:00:00"), "MADM", "AA", "BBB", None, None, _P),
    (10, 99, "P8", D("-1"), D("1"), d("2021-10-10"), "MADM", "AA", "DDD", None, None, _P),
    (11, None, "P4", D("-1"), D("1"), d("2021-10-06"), "MADM", "aa", "BBB", None, None, _P),
]

PLANNED = [
    (1, 1, "P1", D("3"), D("120"), D("1"), "seal", "N", "CONS", "N"),
    (2, 1, "P3", D("1"), D("20"), D("1"), None, "N", "CONS", "Y"),
    (3, 2, "P4", D("3"), D("30"), D("3"), "bolt", "N", "CONS", "N"),
    (4, 5, "P6", D("1"), D("15"), D("0"), "nut", "N", "ROT", "N"),
    (5, 5, None, D("2"), D("5"), D("0"), None, "N", "EXP", None),
    (6, None, "P1", D("1"), D("1"), D("0"), None, "N", "CONS", "N"),
]


def frames(spark):
    """The four fixture tables as DataFrames with the declared schemas."""
    return {
        "workpacks": spark.createDataFrame(WORKPACKS, schemas.WORKPACKS),
        "utilization": spark.createDataFrame(UTILIZATION, schemas.UTILIZATION),
        "consumption": spark.createDataFrame(CONSUMPTION, schemas.CONSUMPTION),
        "planned_material": spark.createDataFrame(PLANNED, schemas.PLANNED_MATERIAL),
    }


def write(spark, folder: str) -> str:
    """Write the fixture tables as Parquet files into ``folder``."""
    for name, df in frames(spark).items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder

"""Figures of C-checks for every selection that a report offers, in one pass."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALL = "All"
CHOICES = ["ac_typ", "check_type", "station", "year"]


def report_cube(master: DataFrame) -> DataFrame:
    """One row for each mix of aircraft type, check type, station and year that has a check.

    'All' stands for every value.  A check without a value, or with one that reads 'All',
    counts only there.
    """
    checks = master.filter(F.col("is_c_check") == 1).withColumn("year", F.date_format("start_date", "yyyy"))
    mean = lambda c: F.avg(F.col(c).cast("double"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)").alias(c)
    cube = checks.cube(*CHOICES).agg(
        F.count("*").alias("checks"), F.count_if(F.col("consumed_parts_count").isNotNull() & F.col("planned_parts_count").isNotNull()).alias("comparable"),
        mean("planning_accuracy").alias("avg_accuracy"), mean("consumed_parts_count").alias("avg_parts"), mean("duration_days").alias("avg_duration"),
        *[total(c) for c in ("consumed_cost", "consumable_cost", "rotable_cost", "planned_cost", "cost_variance")],
        *[F.grouping(c).alias(f"any_{c}") for c in CHOICES])
    chosen = reduce(and_, [(F.col(f"any_{c}") == 1) | F.coalesce(F.col(c) != ALL, F.lit(False)) for c in CHOICES])
    named = {c: F.when(F.col(f"any_{c}") == 1, ALL).otherwise(F.col(c)) for c in CHOICES}
    return cube.filter(chosen).filter("checks > 0").withColumns(named).drop(*[f"any_{c}" for c in CHOICES])

"""When planning accuracy, cost or parts consumed shifted to a new level.

A series of monthly medians is cut where its mean changes.  The best cuts are those with
the least squared deviations from the run's means plus a penalty for each cut, which
dynamic programming finds exactly.  The penalty follows the month-to-month noise, so a
series that merely fluctuates stays whole.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

METRICS = {"accuracy": "planning_accuracy", "cost": "consumed_cost", "parts": "consumed_parts_count"}
#: Months that a level must last to count as one.
SHORTEST = 3
ALL = "All"

RUNS = "ac_typ string, metric string, run int, first_month string, last_month string, months int, level double, change double"


def best_cuts(values: np.ndarray) -> tuple[int, ...]:
    """Where new runs begin; among equal sums fewer cuts win, then the earliest."""
    n = len(values)
    if n < 2 * SHORTEST:
        return ()
    x = values - values.mean()
    sums, squares = np.append(0, np.cumsum(x)), np.append(0, np.cumsum(x * x))
    penalty = 4 * np.log(n) * np.mean(np.diff(values) ** 2) / 2
    equal = 1e-9 * max(squares[-1], 1e-300)
    best: dict[int, tuple[float, tuple[int, ...]]] = {0: (-penalty, ())}
    for end in range(SHORTEST, n + 1):
        for start in [0, *range(SHORTEST, end - SHORTEST + 1)]:
            spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
            cost, cuts = best[start][0] + spread + penalty, (*best[start][1], start) if start else ()
            old = best.get(end)
            if old is None or cost < old[0] - equal or cost <= old[0] + equal and (len(cuts), cuts) < (len(old[1]), old[1]):
                best[end] = cost, cuts
    return best[n][1]


def _runs(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("month", ignore_index=True)
    edges = [0, *best_cuts(series.value.to_numpy()), len(series)]
    parts = [series.iloc[a:b] for a, b in zip(edges, edges[1:])]
    found = pd.DataFrame({"first_month": [p.month.iloc[0] for p in parts], "last_month": [p.month.iloc[-1] for p in parts],
                          "months": [len(p) for p in parts], "level": [p.value.mean() for p in parts]})
    return found.assign(ac_typ=series.ac_typ[0], metric=series.metric[0], run=range(1, len(parts) + 1), change=found.level.diff())


def find_trend_shifts(master: DataFrame) -> DataFrame:
    """Runs of months at one level, per aircraft type and over all, for each metric.

    Columns are those of ``RUNS``.  A series has an entry for each month with a value; only
    these entries, at most one a month, meet in a task.
    """
    checks = master.filter((F.col("is_c_check") == 1) & F.col("start_date").isNotNull())
    values = F.array(*[F.struct(F.lit(name).alias("metric"), F.col(column).cast("double").alias("value")) for name, column in METRICS.items()])
    long = (checks.select("ac_typ", F.date_format("start_date", "yyyy-MM").alias("month"), F.explode(values).alias("m"))
            .select("ac_typ", "month", "m.metric", "m.value").filter("value is not null"))
    series = reduce(DataFrame.unionByName, [long.filter("ac_typ is not null"), long.withColumn("ac_typ", F.lit(ALL))])
    medians = series.groupBy("ac_typ", "metric", "month").agg(F.median("value").alias("value"))
    return medians.groupBy("ac_typ", "metric").applyInPandas(_runs, RUNS)

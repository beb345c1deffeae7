"""Planning accuracy on worked examples, and its monthly means."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from hangarflow.operators.master import plan_variance
from hangarflow.operators.trends import accuracy_direction, accuracy_trend

# (month, consumed parts, planned parts, accuracy to one place)
EXAMPLES = [
    ("2021-10", 1254, 53, -2166.0), ("2021-10", 1254, 739, 30.3), ("2021-10", 101, 526, 19.2),
    ("2021-10", 14, 177, 7.9), ("2021-10", 10, 172, 5.8),
    ("2022-12", 78, 8, -775.0), ("2022-12", 74, 467, 15.8), ("2022-12", 118, 482, 24.5),
    ("2022-12", 88, 422, 20.9), ("2022-12", 2, 172, 1.2),
]


@pytest.fixture(scope="module")
def checks(spark):
    rows = [(i, 1, "NB220", datetime.fromisoformat(m + "-15"), c, p)
            for i, (m, c, p, _) in enumerate(EXAMPLES)]
    df = spark.createDataFrame(rows, "wpno_i bigint, is_c_check int, ac_typ string, "
                                     "start_date timestamp_ntz, consumed_parts_count bigint, "
                                     "planned_parts_count bigint")
    df = df.select("*", *[F.lit(None).cast(t).alias(c) for c, t in (
        ("consumed_qty", "decimal(28,3)"), ("planned_qty", "decimal(28,3)"),
        ("consumed_cost", "decimal(28,2)"), ("planned_cost", "decimal(28,2)"))])
    return plan_variance(df)


def test_accuracy_values_have_no_lower_bound(checks):
    got = {r.wpno_i: round(r.planning_accuracy, 1) for r in checks.collect()}
    assert [got[i] for i in range(len(EXAMPLES))] == [e[3] for e in EXAMPLES]


def test_monthly_means(checks):
    rows = accuracy_trend(checks).filter(F.col("grain") == "month").collect()
    means = {r.period: round(r.avg_accuracy, 1) for r in rows}
    assert means == {"2021-10": -420.6, "2022-12": -142.5}


def test_direction_and_best_period(checks):
    d = {r.grain: r for r in accuracy_direction(checks).collect()}
    assert d["month"].direction == "Improving" and d["month"].best_period == "2022-12"
    assert d["year"].first_period == "2021" and d["year"].last_period == "2022"


def test_cost_change_is_null_without_a_first_cost(spark):
    from datetime import datetime

    from hangarflow.operators import trends

    def changes(*costs):
        rows = [(1, "T", datetime(2020 + i, 1, 1), c) for i, c in enumerate(costs)]
        master = spark.createDataFrame(rows, "is_c_check int, ac_typ string, start_date timestamp_ntz, consumed_cost double")
        return {r.grain: r.cost_change_pct for r in trends.cost_change(master).collect()}

    assert set(changes(0.0).values()) == {None} == set(changes(0.0, 5.0).values())
    assert set(changes(4.0).values()) == {0.0}
    assert set(changes(4.0, 5.0).values()) == {25.0}

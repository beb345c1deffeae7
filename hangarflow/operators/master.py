"""The master view: one wide row per visit, and the check selection on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangarflow.operators.aggregates import planned_by_workpack
from hangarflow.operators.asof import utilization_asof
from hangarflow.operators.matching import matched_consumption

ALL = "All"

MASTER_COLUMNS = [
    "wpno_i", "ac_registr", "ac_typ", "station", "start_date", "is_c_check", "is_eol",
    "check_type", "duration_days", "aircraft_hours", "aircraft_cycles", "hours_per_cycle",
    "match_tier", "consumption_matched_by", "consumed_parts_count", "consumed_qty",
    "consumed_cost", "consumable_parts_count", "rotable_parts_count", "consumable_cost",
    "rotable_cost", "consumption_start_date", "consumption_end_date", "consumption_station",
    "planned_parts_count", "planned_qty", "planned_confirmed_qty", "planned_cost",
    "parts_variance", "qty_variance", "cost_variance", "planning_accuracy",
    "consumption_validated",
]


def planning_accuracy(consumed: str, planned: str) -> Column:
    """100 less the percentage by which consumed parts miss the plan; null without a plan or consumption."""
    miss = F.abs(F.col(consumed) - F.col(planned)).cast("double")
    return F.when((F.col(planned) > 0) & F.col(consumed).isNotNull(), (1.0 - miss / F.col(planned).cast("double")) * 100.0)


def plan_variance(df: DataFrame) -> DataFrame:
    """Consumed minus planned, and planning accuracy without a lower bound."""
    planned, consumed = F.col("planned_parts_count"), F.col("consumed_parts_count")
    return (df
            .withColumn("parts_variance", (consumed - planned).cast("bigint"))
            .withColumn("qty_variance",
                        (F.col("consumed_qty") - F.col("planned_qty")).cast("decimal(29,3)"))
            .withColumn("cost_variance",
                        (F.col("consumed_cost") - F.col("planned_cost")).cast("decimal(29,2)"))
            .withColumn("planning_accuracy",
                        planning_accuracy("consumed_parts_count", "planned_parts_count"))
            .withColumn("consumption_validated", consumed.isNotNull()))


def visits_with_plan(workpacks: DataFrame, utilization: DataFrame, planned: DataFrame) -> DataFrame:
    """Visits with age at the visit and plan: the columns that stock movements don't change."""
    age = utilization_asof(workpacks, utilization).drop("reading_date", "source")
    plan = planned_by_workpack(planned).drop("planned_avg_price")
    visits = workpacks.select("wpno_i", "ac_registr", "ac_typ", "station", "start_date",
                              "is_c_check", "is_eol", "check_type", "duration_days")
    return visits.join(age, "wpno_i", "left").join(plan, "wpno_i", "left")


def master_view(workpacks: DataFrame, utilization: DataFrame, kept: DataFrame,
                planned: DataFrame) -> DataFrame:
    """Visits with age at the visit, attributed consumption, plan and variances.

    All joins are left joins on the unique visit key against tables that hold at
    most one row per visit, so the view has exactly one row per visit.
    """
    visits = visits_with_plan(workpacks, utilization, planned)
    return plan_variance(visits.join(matched_consumption(workpacks, kept), "wpno_i", "left")).select(*MASTER_COLUMNS)


def selection(ac_typ: str = ALL, check_type: str = ALL, station: str = ALL) -> Column:
    """Condition for the C-checks that equal these values.

    'All' turns a filter off; a null column never equals a value.
    """
    cond = F.col("is_c_check") == 1
    for name, value in (("ac_typ", ac_typ), ("check_type", check_type), ("station", station)):
        if value is not None and value != ALL:
            cond = cond & (F.col(name) == F.lit(value))
    return cond


def filter_checks(master: DataFrame, ac_typ: str = ALL, check_type: str = ALL,
                  station: str = ALL) -> DataFrame:
    """The selected C-checks of the master view."""
    return master.filter(selection(ac_typ, check_type, station))


def _master_sql() -> str:
    from hangarflow.operators.asof import UTILIZATION_ASOF_SQL
    from hangarflow.operators.matching import MATCHED_CONSUMPTION_SQL
    from hangarflow.operators.aggregates import PLANNED_BY_WORKPACK_SQL

    return f"""
WITH age AS ({UTILIZATION_ASOF_SQL}),
used AS ({MATCHED_CONSUMPTION_SQL}),
plan AS ({PLANNED_BY_WORKPACK_SQL}),
j AS (
  SELECT w.wpno_i, w.ac_registr, w.ac_typ, w.station, w.start_date, w.is_c_check, w.is_eol,
         w.check_type,
         (epoch_us(w.end_date) - epoch_us(w.start_date)) / 86400000000.0 AS duration_days,
         age.aircraft_hours, age.aircraft_cycles, age.hours_per_cycle,
         used.* EXCLUDE (wpno_i),
         plan.planned_parts_count, plan.planned_qty, plan.planned_confirmed_qty, plan.planned_cost
  FROM workpacks w
  LEFT JOIN age ON age.wpno_i = w.wpno_i
  LEFT JOIN used ON used.wpno_i = w.wpno_i
  LEFT JOIN plan ON plan.wpno_i = w.wpno_i)
SELECT *,
       consumed_parts_count - planned_parts_count AS parts_variance,
       consumed_qty - planned_qty AS qty_variance,
       consumed_cost - planned_cost AS cost_variance,
       CASE WHEN planned_parts_count > 0 AND consumed_parts_count IS NOT NULL
            THEN (1 - abs(consumed_parts_count - planned_parts_count)::DOUBLE
                      / planned_parts_count) * 100 END AS planning_accuracy,
       consumed_parts_count IS NOT NULL AS consumption_validated
FROM j
"""


#: Equivalent SQL (DuckDB) for the master view.
MASTER_VIEW_SQL = _master_sql()


def with_checks(sql: str) -> str:
    """Prefix a statement with the master view and its C-checks as CTEs."""
    return (f"WITH master AS ({MASTER_VIEW_SQL}),\n"
            f"checks AS (SELECT * FROM master WHERE is_c_check = 1)\n{sql}")


#: Equivalent SQL (DuckDB) for the display label of a visit row ``w``.
LABEL_SQL = ("w.wpno || ' - ' || coalesce(w.ac_registr, 'nan') || ' (' || coalesce(w.ac_typ, 'nan')"
             " || ') - ' || coalesce(strftime(w.start_date, '%Y-%m-%d'), 'N/A')")

"""What to plan instead of what plans habitually get wrong, and what stations will need."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangarflow.operators import due
from hangarflow.operators.ranking import number_within_groups
from hangarflow.operators.reconcile import PLANNED_ONLY, USED_ONLY

#: Days ahead for which the need of parts is estimated.
HORIZONS = (90, 365)

#: Reconciled parts of checks that one task adds up.
ROWS_PER_TASK = 100_000


def part_habits(workpacks: DataFrame, recon: DataFrame) -> DataFrame:
    """Planned against used quantity of every part, on average over the type's reconciled checks.

    Checks without the part count as 0; checks without an aircraft type are left out.  Rows are
    dealt out by part, as aircraft types are too few to share out the work.
    """
    tasks = recon.count() // ROWS_PER_TASK + 1
    typed = recon.join(workpacks.filter("ac_typ is not null").select("wpno_i", "ac_typ"), "wpno_i")
    checks = typed.select("ac_typ", "wpno_i").distinct().groupBy("ac_typ").agg(F.count("*").alias("checks"))
    cost = lambda column, category: F.coalesce(F.sum(F.when(F.col("category") == category, F.col(column))), F.lit(0)).cast("decimal(38,2)")
    parts = typed.repartition(tasks, "partno").groupBy("ac_typ", "partno").agg(
        F.count_if(F.col("planned_qty") > 0).alias("planned_checks"), F.count_if(F.col("consumed_qty") > 0).alias("used_checks"),
        F.sum("planned_qty").alias("planned"), F.sum("consumed_qty").alias("used"),
        cost("planned_cost", PLANNED_ONLY).alias("unused_cost"), cost("consumed_cost", USED_ONLY).alias("unplanned_cost"))
    average = lambda total: F.col(total).cast("double") / F.col("checks")
    return parts.join(F.broadcast(checks), "ac_typ").select(
        "ac_typ", "partno", "checks", "planned_checks", "used_checks", average("planned").alias("avg_planned_qty"),
        average("used").alias("suggested_qty"), "unused_cost", "unplanned_cost")


def plan_corrections(workpacks: DataFrame, recon: DataFrame) -> DataFrame:
    """Every part's habits, numbered by the cost that plans of its type got wrong."""
    wrong = F.abs("unused_cost") + F.abs("unplanned_cost")
    return number_within_groups(part_habits(workpacks, recon), ["ac_typ"], [wrong.desc(), F.asc("partno")], "priority")


def forecast_part_demand(workpacks: DataFrame, recon: DataFrame) -> DataFrame:
    """Expected quantity of each part that a station needs for C-checks that start in time.

    Each aircraft is taken to have its next check where it had the last one, and to need what
    checks of its type need on average.  Chances are added up per station and type first, so
    aircraft are never paired with parts, and that small table goes to the parts.
    """
    chances = [due.chance_within(days).alias(f"chance_{days}d") for days in HORIZONS]
    fleet = (due.waiting_aircraft(workpacks).select("wpno_i", "ac_typ", *chances).join(workpacks.select("wpno_i", "station"), "wpno_i")
             .groupBy("station", "ac_typ").agg(F.count("*").alias("aircraft"), *[F.sum(f"chance_{days}d").alias(f"checks_{days}d") for days in HORIZONS]))
    needed = part_habits(workpacks, recon).filter("suggested_qty > 0").select("ac_typ", "partno", "suggested_qty")
    expected = [F.sum(F.col(f"checks_{days}d") * F.col("suggested_qty")).alias(f"qty_{days}d") for days in HORIZONS]
    return needed.join(F.broadcast(fleet), "ac_typ").groupBy("station", "partno").agg(F.sum("aircraft").alias("aircraft"), *expected)

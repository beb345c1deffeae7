"""Hangar stays: visits of one aircraft that overlap at a station, compared as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hangarflow.operators.aggregates import planned_by_workpack
from hangarflow.operators.master import planning_accuracy
from hangarflow.operators.matching import direct_pairs, narrow_pairs
from hangarflow.session import saved


def hangar_stays(workpacks: DataFrame) -> DataFrame:
    """The stay of every visit: ``wpno_i, stay_id, start_date, end_date`` of the visit.

    A visit joins the stay that is still going on when it starts.  One without a
    registration, station or date, or that ends before it starts, is a stay of its own.
    """
    visits = workpacks.select("wpno_i", "ac_registr", "station", "start_date", "end_date")
    placed = F.coalesce(F.col("ac_registr").isNotNull() & F.col("station").isNotNull() & (F.col("end_date") >= F.col("start_date")), F.lit(False))
    at = Window.partitionBy("ac_registr", "station").orderBy("start_date", "wpno_i")
    until = F.max("end_date").over(at.rowsBetween(Window.unboundedPreceding, -1))
    begins = (F.coalesce(F.col("start_date") > until, F.lit(True))).cast("int")
    numbered = visits.filter(placed).withColumn("begins", begins).withColumn("stay", F.sum("begins").over(at))
    stays = numbered.withColumn("stay_id", F.min("wpno_i").over(Window.partitionBy("ac_registr", "station", "stay")))
    columns = ["wpno_i", "stay_id", "start_date", "end_date"]
    return stays.select(*columns).unionByName(visits.filter(~placed).withColumn("stay_id", F.col("wpno_i")).select(*columns))


def reconcile_hangar_stays(workpacks: DataFrame, kept: DataFrame, planned: DataFrame) -> DataFrame:
    """Plan and consumption of each stay, a movement that its visits share counted once.

    A stay of one visit has the figures of the master view.  Repeated rows of a movement
    count each time.
    """
    stays = saved(hangar_stays(workpacks))
    of = stays.select("wpno_i", "stay_id")
    # rows are told apart by their place, as copies of a movement share its number
    rows = kept.withColumn("movement_id", F.monotonically_increasing_id())
    shared = narrow_pairs(workpacks, rows).join(of, "wpno_i").select("stay_id", "movement_id", "average_price").distinct()
    booked = direct_pairs(workpacks, kept).join(of, "wpno_i").select("stay_id", "movement_id", "average_price")
    used = (booked.unionByName(shared).groupBy("stay_id")
            .agg(F.count("*").alias("consumed_parts_count"), F.coalesce(F.sum("average_price"), F.lit(0)).cast("decimal(38,2)").alias("consumed_cost")))
    plan = (planned_by_workpack(planned).join(of, "wpno_i").groupBy("stay_id")
            .agg(F.sum("planned_parts_count").alias("planned_parts_count"), F.sum("planned_cost").cast("decimal(38,2)").alias("planned_cost")))
    whole = stays.groupBy("stay_id").agg(F.sort_array(F.collect_list("wpno_i")).alias("wpno_is"),
                                         F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"))
    return (whole.join(plan, "stay_id", "left").join(used, "stay_id", "left")
            .withColumn("planning_accuracy", planning_accuracy("consumed_parts_count", "planned_parts_count")))

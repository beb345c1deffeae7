"""Per-visit-key totals of consumption and plans, and kept-line summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarflow import schemas
from hangarflow.functions.columns import pct, sum_or_zero


def consumption_by_workpack(kept: DataFrame) -> DataFrame:
    """Totals of keyed kept lines per booked visit key, known or not."""
    return (kept.filter(F.col("wpno_i").isNotNull())
            .groupBy("wpno_i")
            .agg(F.count("partno").alias("consumed_parts_count"),
                 sum_or_zero(F.abs("qty")).cast("decimal(28,3)").alias("consumed_qty"),
                 sum_or_zero("average_price").cast("decimal(28,2)").alias("consumed_cost"),
                 F.min("del_date").alias("consumption_start_date"),
                 F.max("del_date").alias("consumption_end_date"),
                 F.mode("station", True).alias("consumption_station"))
            .withColumn("consumed_avg_price",
                        F.when(F.col("consumed_parts_count") > 0,
                               F.col("consumed_cost").cast("double")
                               / F.col("consumed_parts_count"))))


def planned_by_workpack(planned: DataFrame) -> DataFrame:
    """Plan totals per visit key: lines with a part, quantities, cost."""
    return (planned.filter(F.col("wpno_i").isNotNull())
            .groupBy("wpno_i")
            .agg(F.count("partno").alias("planned_parts_count"),
                 sum_or_zero("qty").cast("decimal(28,3)").alias("planned_qty"),
                 sum_or_zero("confirmed_qty").cast("decimal(28,3)").alias("planned_confirmed_qty"),
                 sum_or_zero("average_price").cast("decimal(28,2)").alias("planned_cost"))
            .withColumn("planned_avg_price",
                        F.when(F.col("planned_parts_count") > 0,
                               F.col("planned_cost").cast("double")
                               / F.col("planned_parts_count"))))


def consumption_by_category(kept: DataFrame) -> DataFrame:
    """One row of line counts, cost and quantity per material category."""
    cat = F.col("material_category")
    cons, rot = cat == "consumable", cat == "rotable"
    totals = kept.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(cons).alias("consumable_records"),
        F.count_if(rot).alias("rotable_records"),
        sum_or_zero(F.when(cons, F.col("average_price"))).cast("decimal(28,2)").alias("consumable_cost"),
        sum_or_zero(F.when(rot, F.col("average_price"))).cast("decimal(28,2)").alias("rotable_cost"),
        sum_or_zero(F.when(cons, F.abs("qty"))).cast("decimal(28,3)").alias("consumable_qty"),
        sum_or_zero(F.when(rot, F.abs("qty"))).cast("decimal(28,3)").alias("rotable_qty"),
        F.count_if(F.col("wpno_i").isNotNull()).alias("records_with_wpno_i"),
        F.count_if(F.col("wpno_i").isNull()).alias("records_without_wpno_i"))
    return totals.select(
        "*",
        pct("consumable_records", "total_records").alias("consumable_pct"),
        pct("rotable_records", "total_records").alias("rotable_pct"),
        pct("records_with_wpno_i", "total_records").alias("with_wpno_pct"))


def voucher_mode_counts(kept: DataFrame) -> DataFrame:
    """Kept lines per voucher mode; all six modes listed, 0 when absent."""
    spark = SparkSession.getActiveSession() or kept.sparkSession
    modes = spark.createDataFrame(
        [(m, "consumable" if m in schemas.CONSUMABLE_MODES else "rotable", i)
         for i, m in enumerate(schemas.KEPT_MODES)],
        "vm string, material_category string, position int")
    counts = kept.groupBy("vm").agg(F.count(F.lit(1)).alias("records"))
    return (modes.join(counts, "vm", "left")
            .select("vm", "material_category",
                    F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
                    "position")
            .orderBy("position").drop("position"))


#: Equivalent SQL (DuckDB) for the plan totals per visit key.
PLANNED_BY_WORKPACK_SQL = """
SELECT wpno_i, count(partno) AS planned_parts_count,
       coalesce(sum(qty), 0) AS planned_qty,
       coalesce(sum(confirmed_qty), 0) AS planned_confirmed_qty,
       coalesce(sum(average_price), 0) AS planned_cost,
       CASE WHEN count(partno) > 0 THEN coalesce(sum(average_price), 0) / count(partno) END
           AS planned_avg_price
FROM planned_material WHERE wpno_i IS NOT NULL GROUP BY wpno_i
"""


def _sql():
    from hangarflow.sources.tables import KEPT_LINES_SQL

    kept = f"({KEPT_LINES_SQL})"
    return {
        "consumption_by_workpack": f"""
WITH k AS (SELECT * FROM {kept} WHERE wpno_i IS NOT NULL),
s AS (SELECT wpno_i, station FROM (
        SELECT wpno_i, station, row_number() OVER (PARTITION BY wpno_i ORDER BY count(*) DESC, station) AS rn
        FROM k WHERE station IS NOT NULL GROUP BY wpno_i, station) WHERE rn = 1)
SELECT k.wpno_i, count(partno) AS consumed_parts_count, coalesce(sum(abs(qty)), 0) AS consumed_qty,
       coalesce(sum(average_price), 0) AS consumed_cost, min(del_date) AS consumption_start_date,
       max(del_date) AS consumption_end_date, any_value(s.station) AS consumption_station,
       CASE WHEN count(partno) > 0 THEN coalesce(sum(average_price), 0)::DOUBLE / count(partno) END
           AS consumed_avg_price
FROM k LEFT JOIN s ON s.wpno_i = k.wpno_i GROUP BY k.wpno_i""",
        "consumption_by_category": f"""
WITH a AS (
  SELECT count(*) AS total_records,
         count(*) FILTER (WHERE material_category = 'consumable') AS consumable_records,
         count(*) FILTER (WHERE material_category = 'rotable') AS rotable_records,
         coalesce(sum(average_price) FILTER (WHERE material_category = 'consumable'), 0) AS consumable_cost,
         coalesce(sum(average_price) FILTER (WHERE material_category = 'rotable'), 0) AS rotable_cost,
         coalesce(sum(abs(qty)) FILTER (WHERE material_category = 'consumable'), 0) AS consumable_qty,
         coalesce(sum(abs(qty)) FILTER (WHERE material_category = 'rotable'), 0) AS rotable_qty,
         count(wpno_i) AS records_with_wpno_i, count(*) - count(wpno_i) AS records_without_wpno_i
  FROM {kept})
SELECT *, CASE WHEN total_records > 0 THEN consumable_records * 100.0 / total_records END AS consumable_pct,
       CASE WHEN total_records > 0 THEN rotable_records * 100.0 / total_records END AS rotable_pct,
       CASE WHEN total_records > 0 THEN records_with_wpno_i * 100.0 / total_records END AS with_wpno_pct
FROM a""",
        "voucher_mode_counts": f"""
SELECT m.vm, m.material_category, count(k.vm) AS records
FROM (VALUES ('AA', 'consumable'), ('EA', 'consumable'), ('AS', 'consumable'), ('ES', 'consumable'),
             ('YA', 'rotable'), ('YE', 'rotable')) m(vm, material_category)
LEFT JOIN {kept} k ON k.vm = m.vm GROUP BY m.vm, m.material_category""",
    }


#: Equivalent SQL (DuckDB) of the per-key and per-category aggregates, by name.
AGGREGATES_SQL = _sql()

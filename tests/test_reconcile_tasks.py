"""Tasks that reconcile parts and estimate their demand stay small, however many lines there are."""

from pyspark.sql import functions as F

from hangarflow.operators import corrections, reconcile


def test_tasks_grow_in_number_with_the_lines(spark, monkeypatch):
    monkeypatch.setattr(reconcile, "LINES_PER_TASK", 100)
    lines = spark.range(2000).select(
        (F.col("id") % 4).alias("wpno_i"), F.concat(F.lit("P"), F.col("id")).alias("partno"), F.col("id").alias("plan_line_id"),
        F.col("id").alias("movement_id"), F.lit(-1).cast("decimal(18,3)").alias("qty"), F.lit(2).cast("decimal(18,2)").alias("average_price"),
        *[F.lit("x").alias(c) for c in ("description", "tool", "mat_class", "ata_chapter")])
    visits = spark.range(4).select(F.col("id").alias("wpno_i"), F.lit(1).alias("is_c_check"))
    recon = reconcile.reconcile_parts(visits, lines.withColumn("qty", -F.col("qty")), lines)
    sizes = [r["count"] for r in recon.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 2000 and max(sizes) <= 200


def test_parts_of_one_aircraft_type_are_shared_out(spark, monkeypatch):
    monkeypatch.setattr(corrections, "ROWS_PER_TASK", 100, raising=False)
    recon = spark.range(2000).select(
        (F.col("id") % 4).alias("wpno_i"), F.concat(F.lit("P"), F.col("id")).alias("partno"), F.lit(reconcile.BOTH).alias("category"),
        *[F.lit(2).cast("decimal(28,3)").alias(c) for c in ("planned_qty", "consumed_qty")],
        *[F.lit(3).cast("decimal(28,2)").alias(c) for c in ("planned_cost", "consumed_cost")])
    visits = spark.range(4).select(
        F.col("id").alias("wpno_i"), F.lit("T").alias("ac_typ"), F.concat(F.lit("S"), F.col("id")).alias("station"),
        F.concat(F.lit("A"), F.col("id")).alias("ac_registr"), F.lit("2021-01-01").cast("timestamp_ntz").alias("start_date"), F.lit(1).alias("is_c_check"))
    sizes = lambda df: [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    habits, demand = sizes(corrections.part_habits(visits, recon)), sizes(corrections.forecast_part_demand(visits, recon))
    assert sum(habits) == 2000 and max(habits) <= 200
    assert sum(demand) == 4 * 2000 and max(demand) <= 4 * 200

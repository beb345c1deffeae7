"""Warn from a stream of stock movements when a visit uses more material than planned.

The stream counts the lines booked to each planned visit per posting time in Spark's
state store.  After every micro-batch the alerts of the visits it touched are worked out
again and added to the alert table, so lines that arrive late correct earlier alerts.
Batches are marked once complete and replayed ones write the same rows, so a stopped
job resumes without loss or double counting.  The counts are folded into a snapshot
every few batches, so a batch reads the latest snapshot and the few changes after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hangarflow.operators.aggregates import planned_by_workpack
from hangarflow.sources.tables import kept_lines
from hangarflow.streaming.consumption import compact_changes, complete_rows, mark_complete, newest_rows, trigger

#: Percentages over plan that raise an alert.
LEVELS = (0, 200, 500)

#: Micro-batches between two snapshots of the counts.
SNAPSHOT_EVERY = 50

_COUNTED = ["wpno_i", "posted_at"]

_ALERTS = ("wpno_i bigint, level int, planned_parts_count bigint, alerted_at timestamp_ntz, "
           "lines_then bigint, in_time boolean")


def planned_visits(workpacks: DataFrame, planned: DataFrame) -> DataFrame:
    """Visits that have a plan, with its number of parts and the end of the visit."""
    plans = planned_by_workpack(planned).filter(F.col("planned_parts_count") > 0)
    return workpacks.select("wpno_i", "end_date").join(plans.select("wpno_i", "planned_parts_count"), "wpno_i")


def overrun_alerts(counts: DataFrame, visits: DataFrame) -> DataFrame:
    """When each visit's lines first exceed each level, from lines ``n`` per ``posted_at``.

    Days are added up first and only the day of an alert is searched, so no task orders
    all lines of a busy visit.
    """
    def exceeds(lines):
        return lines * 100 > F.col("planned_parts_count") * (F.col("level") + 100)

    counts = counts.withColumn("day", F.to_date("posted_at"))
    earlier = Window.partitionBy("wpno_i").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (counts.groupBy("wpno_i", "day").agg(F.sum("n").alias("on_day"))
            .withColumn("before", F.coalesce(F.sum("on_day").over(earlier), F.lit(0)))
            .join(visits, "wpno_i")
            .withColumn("level", F.explode(F.array(*map(F.lit, LEVELS))))
            .filter(~exceeds(F.col("before")) & exceeds(F.col("before") + F.col("on_day"))))
    upto = Window.partitionBy("wpno_i", "day").orderBy("posted_at").rowsBetween(Window.unboundedPreceding, 0)
    lines = F.col("before") + F.col("so_far")
    return (counts.withColumn("so_far", F.sum("n").over(upto)).join(days, ["wpno_i", "day"])
            .filter(exceeds(lines))
            .groupBy("wpno_i", "level", "planned_parts_count", "end_date")
            .agg(F.min(F.struct("posted_at", lines.alias("lines"))).alias("first"))
            .select("wpno_i", "level", "planned_parts_count", F.col("first.posted_at").alias("alerted_at"),
                    F.col("first.lines").alias("lines_then"),
                    (F.col("first.posted_at") <= F.col("end_date")).alias("in_time")))


def start_overrun_alerts(movements: DataFrame, visits: DataFrame, out_dir: str, available_now: bool = True,
                         interval: str = "1 minute", snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Start the alert stream; the table is read with :func:`current_alerts`."""
    counts = (kept_lines(movements).join(visits.select("wpno_i"), "wpno_i")
              .groupBy(*_COUNTED).agg(F.count(F.lit(1)).alias("n")))

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = f"{out_dir}/changes/batch_id={batch_id}"
        batch.write.mode("append").parquet(changed)
        mark_complete(spark, f"{out_dir}/complete/changes", batch_id)
        touched = spark.read.schema(batch.schema).parquet(changed).select("wpno_i").distinct()
        known = newest_rows(spark, out_dir, _COUNTED).drop("batch_id").join(touched, "wpno_i", "left_semi")
        (overrun_alerts(known, visits)
         .write.mode("append").parquet(f"{out_dir}/alerts/batch_id={batch_id}"))
        mark_complete(spark, f"{out_dir}/complete/alerts", batch_id)
        if (batch_id + 1) % snapshot_every == 0:
            compact_changes(spark, out_dir, _COUNTED)

    writer = (counts.writeStream.outputMode("update").foreachBatch(update)
              .option("checkpointLocation", f"{out_dir}/_checkpoints/alerts"))
    return trigger(writer, available_now, interval).start()


def current_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest alert of every visit and level."""
    alerts = complete_rows(spark, out_dir, "alerts", "batch_id")
    if alerts is None:
        return spark.createDataFrame([], _ALERTS)
    keys = ["wpno_i", "level"]
    values = [c for c in alerts.columns if c not in [*keys, "batch_id"]]
    return alerts.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v")).select(*keys, "v.*")


#: Equivalent SQL (DuckDB): the alerts over whole tables.
OVERRUN_ALERTS_SQL = """
WITH plans AS (SELECT wpno_i, count(partno) AS planned_parts_count FROM planned_material
               GROUP BY wpno_i HAVING count(partno) > 0),
     lines AS (SELECT w.wpno_i, w.end_date, p.planned_parts_count, c.posted_at,
                      count(*) OVER (PARTITION BY w.wpno_i ORDER BY c.posted_at) AS upto
               FROM workpacks w JOIN plans p USING (wpno_i) JOIN consumption c USING (wpno_i)
               WHERE c.vm IN ('AA', 'EA', 'AS', 'ES', 'YA', 'YE'))
SELECT wpno_i, level::INT AS level, planned_parts_count, min(posted_at) AS alerted_at,
       min(upto) AS lines_then, min(posted_at) <= end_date AS in_time
FROM lines, unnest([0, 200, 500]) AS l(level)
WHERE upto * 100 > planned_parts_count * (100 + level)
GROUP BY wpno_i, level, planned_parts_count, end_date
"""

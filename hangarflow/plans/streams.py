"""Streaming jobs over the consumption table of an input folder.

Each job reads the consumption table, one file or a folder of files, as an append stream, runs
until all available input is processed, and returns its result table.  Pass
the same ``out_dir`` again to resume from the checkpoint after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hangarflow.session import new_output_dir
from hangarflow.sources.tables import Tables
from hangarflow.streaming import alerts
from hangarflow.streaming import consumption as stream


def _table(tables_dir: str) -> str:
    """The consumption table as a pattern: a stream takes a plain path for a folder only."""
    return f"{tables_dir.rstrip('/')}/consumption.[p]arquet"


def stream_kept_consumption(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split movements into kept lines and a quarantine; summarise per mode."""
    out = out_dir or new_output_dir(spark, "kept_consumption_stream")
    movements = stream.read_movements(spark, _table(tables_dir))
    for q in stream.start_kept_consumption(movements, out):
        q.awaitTermination()
    return stream.kept_consumption_summary(spark, out)


def stream_workpack_consumption(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Maintain per-visit attributed totals from the movement stream."""
    out = out_dir or new_output_dir(spark, "workpack_consumption_stream")
    movements = stream.read_movements(spark, _table(tables_dir))
    stream.start_workpack_consumption(movements, Tables(spark, tables_dir).workpacks,
                                      out).awaitTermination()
    return stream.workpack_totals(spark, out)


def stream_overrun_alerts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Warn when the material booked to a visit exceeds its plan, from the movement stream."""
    out, tables = out_dir or new_output_dir(spark, "overrun_alert_stream"), Tables(spark, tables_dir)
    saved = new_output_dir(spark, "planned_visits")
    alerts.planned_visits(tables.workpacks, tables.planned).write.parquet(saved)
    movements = stream.read_movements(spark, _table(tables_dir))
    alerts.start_overrun_alerts(movements, spark.read.parquet(saved), out).awaitTermination()
    return alerts.current_alerts(spark, out)

"""Stream stock movements into kept lines, a quarantine and per-visit totals.

Both jobs read a folder of Parquet files as an append stream and keep their
progress in a checkpoint folder, so a stopped job resumes where it left off:

* :func:`start_kept_consumption` splits movements into kept lines (the six
  voucher modes, with material category) and a quarantine of all other rows.
  Both outputs are file sinks, which commit each micro-batch exactly once.
* :func:`start_workpack_consumption` keeps mergeable per-(visit, tier,
  station) totals in Spark's state store.  Every line adds to the tiers it
  belongs to; the lowest tier present is picked only when the totals are read,
  so a keyed line that arrives late withdraws the visit's interval attribution
  and the final totals equal the batch attribution for any arrival order.
  Each micro-batch appends its updated rows to a change log partitioned by
  batch id; the newest row per key is the current state, and
  :func:`compact_workpack_totals` folds the log into snapshots so readers
  start from the newest snapshot.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException

from hangarflow import schemas
from hangarflow.functions.columns import material_category
from hangarflow.operators import matching
from hangarflow.sources.tables import kept_lines


def read_movements(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stock movements of ``source_dir`` as an append stream (Parquet files)."""
    reader = spark.readStream.schema(schemas.CONSUMPTION)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_kept_consumption(movements: DataFrame, out_dir: str, available_now: bool = True,
                           interval: str = "1 minute") -> list[StreamingQuery]:
    """Start the kept-line and quarantine sinks under ``out_dir``."""
    kept_mode = F.coalesce(F.col("vm").isin(schemas.KEPT_MODES), F.lit(False))
    kept = kept_lines(movements)
    quarantine = movements.filter(~kept_mode)
    queries = []
    for name, df in (("kept", kept), ("quarantine", quarantine)):
        writer = (df.writeStream.format("parquet")
                  .option("path", f"{out_dir}/{name}")
                  .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
                  .queryName(f"{name}_{uuid.uuid4().hex[:8]}"))
        queries.append(trigger(writer, available_now, interval).start())
    return queries


def kept_consumption_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows per stored voucher mode over both sinks, with posting time range."""
    parts = []
    for name in ("kept", "quarantine"):
        try:
            parts.append(spark.read.parquet(f"{out_dir}/{name}").select("vm", "posted_at"))
        except AnalysisException:
            continue
    if not parts:
        return spark.createDataFrame([], "vm string, kept boolean, material_category string, "
                                         "rows bigint, first_posted timestamp_ntz, "
                                         "last_posted timestamp_ntz")
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return (rows.groupBy("vm")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("posted_at").alias("first_posted"),
                 F.max("posted_at").alias("last_posted"))
            .select("vm", F.coalesce(F.col("vm").isin(schemas.KEPT_MODES), F.lit(False)).alias("kept"),
                    material_category("vm").alias("material_category"),
                    "rows", "first_posted", "last_posted"))


def start_workpack_consumption(movements: DataFrame, workpacks: DataFrame, out_dir: str,
                               available_now: bool = True,
                               interval: str = "1 minute") -> StreamingQuery:
    """Start the per-visit totals stream; changes go to ``out_dir/changes``."""
    kept = kept_lines(movements)
    contributions = matching.tier_contributions(workpacks, kept)
    partials = matching.station_partials(contributions, ["wpno_i", "tier"])

    def append_changes(batch: DataFrame, batch_id: int) -> None:
        # a replayed batch appends identical rows; readers keep one per key
        batch.write.mode("append").parquet(f"{out_dir}/changes/batch_id={batch_id}")
        mark_complete(batch.sparkSession, f"{out_dir}/complete/changes", batch_id)

    writer = (partials.writeStream.outputMode("update")
              .foreachBatch(append_changes)
              .option("checkpointLocation", f"{out_dir}/_checkpoints/totals"))
    return trigger(writer, available_now, interval).start()


_PARTIALS = ("wpno_i bigint, tier int, station string, n bigint, qty decimal(28,3), "
             "cost decimal(28,2), n_cons bigint, n_rot bigint, cost_cons decimal(28,2), "
             "cost_rot decimal(28,2), first timestamp_ntz, last timestamp_ntz")
_KEYS = ["wpno_i", "tier", "station"]


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def mark_complete(spark: SparkSession, path: str, number: int) -> None:
    """Record that everything written under this number is there to be read."""
    spark.createDataFrame([(number,)], "number bigint").coalesce(1).write.mode("append").parquet(path)


def complete_rows(spark: SparkSession, out_dir: str, kind: str, key: str) -> DataFrame | None:
    """The rows of ``kind`` whose batch or snapshot was written to its end."""
    rows, marks = _read_or_none(spark, f"{out_dir}/{kind}"), _read_or_none(spark, f"{out_dir}/complete/{kind}")
    if rows is None or marks is None:
        return None
    return rows.join(marks.select(F.col("number").alias(key)).distinct(), key, "left_semi")


def newest_rows(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame | None:
    """The newest row of every key: latest snapshot plus later changes; None before the first batch.

    Carries ``batch_id``, the micro-batch that last changed each row.
    """
    marks = _read_or_none(spark, f"{out_dir}/complete/snapshots")
    upto = None if marks is None else marks.agg(F.max("number")).first()[0]
    changes = complete_rows(spark, out_dir, "changes", "batch_id")
    if changes is None:
        return None
    rows = changes
    if upto is not None:
        snapshot = spark.read.parquet(f"{out_dir}/snapshots").filter(F.col("upto") == upto).drop("upto")
        rows = changes.filter(F.col("batch_id") > upto).unionByName(snapshot)
    values = [c for c in rows.columns if c not in [*keys, "batch_id"]]
    return (rows.groupBy(*keys)
            .agg(F.max_by(F.struct(*values, "batch_id"), F.col("batch_id")).alias("v"))
            .select(*keys, "v.*"))


def compact_changes(spark: SparkSession, out_dir: str, keys: list[str]) -> int | None:
    """Fold the change log into a snapshot; returns the last batch it includes.

    Safe while the stream runs: only batches and snapshots marked complete are
    read, and later batches are read on top of the snapshot.  Nothing is deleted.
    """
    current = newest_rows(spark, out_dir, keys)
    upto = None if current is None else current.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    current.write.mode("append").parquet(f"{out_dir}/snapshots/upto={upto}")
    mark_complete(spark, f"{out_dir}/complete/snapshots", upto)
    return upto


def current_partials(spark: SparkSession, out_dir: str) -> DataFrame:
    """Newest totals of every visit, tier and station, with the ``batch_id`` that last changed them."""
    rows = newest_rows(spark, out_dir, _KEYS)
    return spark.createDataFrame([], _PARTIALS + ", batch_id bigint") if rows is None else rows


def compact_workpack_totals(spark: SparkSession, out_dir: str) -> int | None:
    """Fold the totals' change log into a snapshot; returns the last batch it includes."""
    return compact_changes(spark, out_dir, _KEYS)


def workpack_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current per-visit totals of the totals stream."""
    return matching.totals_from_partials(current_partials(spark, out_dir).drop("batch_id"))


#: Equivalent SQL (DuckDB): what the kept/quarantine sinks hold, summarised
#: per stored voucher mode, computed in one batch over the whole table.
KEPT_CONSUMPTION_SUMMARY_SQL = """
SELECT vm, coalesce(vm IN ('AA', 'EA', 'AS', 'ES', 'YA', 'YE'), false) AS kept,
       CASE WHEN vm IN ('AA', 'EA', 'AS', 'ES') THEN 'consumable'
            WHEN vm IN ('YA', 'YE') THEN 'rotable' END AS material_category,
       count(*) AS rows, min(posted_at) AS first_posted, max(posted_at) AS last_posted
FROM consumption GROUP BY vm
"""

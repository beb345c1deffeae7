"""Keep a stored master view up to date as movements are posted, month by month.

A store holds the columns that movements don't change once (``visits``), and for each run

* ``partials``: mergeable totals of the movements posted in each new month,
* ``master``: the new master rows of the visits that a month's movements touch,
* ``changes``: what changed, from what to what.

A month's movements are matched with all visits, but only touched visits are computed
again, from their stored totals.  The master view is the newest row of each visit.  A run
counts once its row in ``runs`` is written, the last step; a run that broke off before that
is ignored and its months are applied by the next one.  Months that a run has applied are
skipped, so applying them again changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hangarflow.operators.master import MASTER_COLUMNS, plan_variance, visits_with_plan
from hangarflow.operators.matching import station_partials, tier_contributions, totals_from_partials

_RUN = "run string, last_month string"
_LOGGED = {"tier": "match_tier", "parts": "consumed_parts_count", "cost": "consumed_cost"}


def create_store(workpacks: DataFrame, utilization: DataFrame, planned: DataFrame, store: str) -> None:
    """Begin a store whose visits have no movements yet."""
    spark = workpacks.sparkSession
    visits_with_plan(workpacks, utilization, planned).write.parquet(f"{store}/visits")
    spark.createDataFrame([], _RUN).write.parquet(f"{store}/runs")


def _versions(spark: SparkSession, store: str, runs: list[str]) -> DataFrame:
    """Master rows of all runs, each with the month after which it held."""
    return spark.read.parquet(*[f"{store}/{run}/master" for run in runs])


def _newest(versions: DataFrame) -> DataFrame:
    return versions.groupBy("wpno_i").agg(F.max_by(F.struct(*versions.columns), "month").alias("row")).select("row.*")


def stored_master(spark: SparkSession, store: str) -> DataFrame:
    """The master view as of the last applied month."""
    visits = spark.read.parquet(f"{store}/visits")
    runs = [r.run for r in spark.read.parquet(f"{store}/runs").collect()]
    none = totals_from_partials(station_partials(_no_contributions(spark), ["wpno_i", "tier"]))
    untouched = plan_variance(visits.join(none, "wpno_i", "left")).select(*MASTER_COLUMNS)
    if not runs:
        return untouched
    newest = _newest(_versions(spark, store, runs)).select(*MASTER_COLUMNS)
    return untouched.join(newest.select("wpno_i"), "wpno_i", "left_anti").unionByName(newest)


def _no_contributions(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "wpno_i long, tier int, qty decimal(18,3), average_price decimal(18,2), "
                                     "del_date timestamp_ntz, station string, material_category string")


def apply_months(workpacks: DataFrame, kept: DataFrame, store: str, until: str | None = None) -> DataFrame:
    """Apply the months posted after the last applied one, up to ``until``, and log the changes.

    Returns one row for each month and visit whose tier, parts count or cost it changed.
    """
    spark = workpacks.sparkSession
    applied = spark.read.parquet(f"{store}/runs").collect()
    runs, last = [r.run for r in applied], max([r.last_month for r in applied], default="")
    month = F.date_format("posted_at", "yyyy-MM")
    posted = kept.withColumn("month", month).filter((F.col("month") > last) & (F.col("month") <= F.lit(until or "9999-12")))
    run = f"run-{len(runs):05d}-{uuid.uuid4().hex[:8]}"
    here = f"{store}/{run}"
    (station_partials(tier_contributions(workpacks, posted, carry=("month",)), ["wpno_i", "tier", "month"])
     .write.parquet(f"{here}/partials"))
    touched = spark.read.parquet(f"{here}/partials").select("wpno_i", F.col("month").alias("after")).distinct()
    partials = spark.read.parquet(*[f"{store}/{r}/partials" for r in [*runs, run]])
    totals = totals_from_partials(partials.join(touched, "wpno_i").filter("month <= after"), ("wpno_i", "after"))
    (plan_variance(spark.read.parquet(f"{store}/visits").join(totals, "wpno_i"))
     .select(*MASTER_COLUMNS, F.col("after").alias("month")).write.parquet(f"{here}/master"))
    new = _versions(spark, store, [run]).withColumn("new", F.lit(True))
    if runs:
        old = _newest(_versions(spark, store, runs)).join(new.select("wpno_i").distinct(), "wpno_i", "left_semi")
        new = new.unionByName(old.withColumn("new", F.lit(False)))
    earlier = Window.partitionBy("wpno_i").orderBy("month")
    states = new.select("month", "wpno_i", "new", *[c for name, column in _LOGGED.items() for c in (
        F.lag(column).over(earlier).alias(f"{name}_before"), F.col(column).alias(f"{name}_after"))])
    differs = ~F.equal_null(F.struct(*[f"{n}_before" for n in _LOGGED]), F.struct(*[f"{n}_after" for n in _LOGGED]))
    states.filter(F.col("new") & differs).drop("new").write.parquet(f"{here}/changes")
    newest = posted.agg(F.max("month")).first()[0]
    if newest:
        spark.createDataFrame([(run, newest)], _RUN).coalesce(1).write.mode("append").parquet(f"{store}/runs")
    return spark.read.parquet(f"{here}/changes")

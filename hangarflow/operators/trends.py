"""Trends of accuracy, cost and parts per month, quarter and year.

Every check is expanded into its three (grain, period) keys and all grains are
aggregated in one groupBy, so the three views cost a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hangarflow.functions.columns import all_periods
from hangarflow.operators.master import ALL, filter_checks


def _checks(master: DataFrame, ac_typ: str) -> DataFrame:
    return filter_checks(master, ac_typ=ac_typ)


def _by_period(checks: DataFrame) -> DataFrame:
    return (checks.select("*", F.explode(all_periods("start_date")).alias("_p"))
            .select("*", "_p.grain", "_p.period"))


def accuracy_trend(master: DataFrame, ac_typ: str = ALL) -> DataFrame:
    """Mean accuracy and check count per grain and period."""
    rows = _by_period(_checks(master, ac_typ).filter(F.col("planning_accuracy").isNotNull()))
    return rows.groupBy("grain", "period").agg(
        F.avg("planning_accuracy").alias("avg_accuracy"),
        F.count(F.lit(1)).alias("checks"))


def cost_trend(master: DataFrame, ac_typ: str = ALL) -> DataFrame:
    """Mean consumed cost and check count per grain and period."""
    rows = _by_period(_checks(master, ac_typ).filter(F.col("consumed_cost").isNotNull()))
    return rows.groupBy("grain", "period").agg(
        F.avg(F.col("consumed_cost").cast("double")).alias("avg_cost"),
        F.count(F.lit(1)).alias("checks"))


def cost_trend_by_type(master: DataFrame, ac_typ: str = ALL) -> DataFrame:
    """Mean consumed cost per grain, period and aircraft type."""
    rows = _by_period(_checks(master, ac_typ)
                      .filter(F.col("consumed_cost").isNotNull() & F.col("ac_typ").isNotNull()))
    return rows.groupBy("grain", "period", "ac_typ").agg(
        F.avg(F.col("consumed_cost").cast("double")).alias("avg_cost"),
        F.count(F.lit(1)).alias("checks"))


def parts_trend(master: DataFrame, ac_typ: str = ALL) -> DataFrame:
    """Mean, least and greatest consumed parts count per grain and period."""
    rows = _by_period(_checks(master, ac_typ).filter(F.col("consumed_parts_count").isNotNull()))
    parts = F.col("consumed_parts_count")
    return rows.groupBy("grain", "period").agg(
        F.avg(parts.cast("double")).alias("avg_parts"),
        F.min(parts).alias("min_parts"), F.max(parts).alias("max_parts"),
        F.count(F.lit(1)).alias("checks"))


def trend_totals(master: DataFrame, ac_typ: str = ALL) -> DataFrame:
    """Statistics over all selected checks, null start dates included."""
    parts = F.col("consumed_parts_count")
    return _checks(master, ac_typ).agg(
        F.avg("planning_accuracy").alias("overall_accuracy"),
        F.avg(F.col("consumed_cost").cast("double")).alias("avg_cost"),
        F.max("consumed_cost").alias("max_cost"),
        F.avg(parts.cast("double")).alias("avg_parts"),
        F.stddev_samp(parts.cast("double")).alias("std_parts"),
        (F.max(parts) - F.min(parts)).cast("bigint").alias("parts_range"))


def _first_last(trend: DataFrame, measure: str) -> DataFrame:
    m = F.col(measure)
    return trend.groupBy("grain").agg(
        F.min("period").alias("first_period"), F.max("period").alias("last_period"),
        F.min_by(m, F.col("period")).alias("_first"), F.max_by(m, F.col("period")).alias("_last"),
        F.min_by(F.struct(F.col("period"), m), F.struct(-m, F.col("period"))).alias("_best"))


def accuracy_direction(master: DataFrame, ac_typ: str = ALL) -> DataFrame:
    """Improving or declining from the first to the last period; best period."""
    s = _first_last(accuracy_trend(master, ac_typ), "avg_accuracy")
    return s.select("grain", "first_period", "last_period",
                    F.when(F.col("_last") > F.col("_first"), F.lit("Improving"))
                    .otherwise(F.lit("Declining")).alias("direction"),
                    F.col("_best.period").alias("best_period"),
                    F.col("_best.avg_accuracy").alias("best_accuracy"))


def cost_change(master: DataFrame, ac_typ: str = ALL) -> DataFrame:
    """Percent change of mean cost from the first to the last period; null if the first mean is 0."""
    s = _first_last(cost_trend(master, ac_typ), "avg_cost")
    change = F.when(F.col("_first") != 0, (F.col("_last") / F.col("_first") - 1.0) * 100.0)
    return s.select("grain", "first_period", "last_period", change.alias("cost_change_pct"))


def station_performance(master: DataFrame) -> DataFrame:
    """Per station over checks with an accuracy or a cost; best accuracy first."""
    rows = master.filter((F.col("is_c_check") == 1)
                         & (F.col("planning_accuracy").isNotNull()
                            | F.col("consumed_cost").isNotNull()))
    stats = rows.groupBy("station").agg(
        F.count(F.lit(1)).alias("checks"),
        F.avg("planning_accuracy").alias("avg_accuracy"),
        F.avg(F.col("consumed_cost").cast("double")).alias("avg_cost"),
        F.avg(F.col("consumed_parts_count").cast("double")).alias("avg_parts"),
        F.avg("duration_days").alias("avg_duration"))
    w = Window.orderBy(F.desc_nulls_last("avg_accuracy"), F.asc("station"))  # one row per station
    return stats.withColumn("rank", F.row_number().over(w).cast("int"))


def _sql():
    from hangarflow.operators.master import with_checks

    periods = """
, p AS (
  SELECT c.*, g.grain,
         CASE g.grain WHEN 'month' THEN strftime(c.start_date, '%Y-%m')
                      WHEN 'quarter' THEN strftime(c.start_date, '%Y') || 'Q' || quarter(c.start_date)
                      ELSE strftime(c.start_date, '%Y') END AS period
  FROM checks c, (VALUES ('month'), ('quarter'), ('year')) g(grain)
  WHERE c.start_date IS NOT NULL)"""
    acc = periods + """
, t AS (SELECT grain, period, avg(planning_accuracy) AS avg_accuracy, count(*) AS checks
        FROM p WHERE planning_accuracy IS NOT NULL GROUP BY ALL)"""
    cost = periods + """
, t AS (SELECT grain, period, avg(consumed_cost::DOUBLE) AS avg_cost, count(*) AS checks
        FROM p WHERE consumed_cost IS NOT NULL GROUP BY ALL)"""
    return {
        "accuracy_trend": with_checks(acc + "\nSELECT * FROM t"),
        "cost_trend": with_checks(cost + "\nSELECT * FROM t"),
        "cost_trend_by_type": with_checks(periods + """
SELECT grain, period, ac_typ, avg(consumed_cost::DOUBLE) AS avg_cost, count(*) AS checks
FROM p WHERE consumed_cost IS NOT NULL AND ac_typ IS NOT NULL GROUP BY ALL"""),
        "parts_trend": with_checks(periods + """
SELECT grain, period, avg(consumed_parts_count::DOUBLE) AS avg_parts,
       min(consumed_parts_count) AS min_parts, max(consumed_parts_count) AS max_parts,
       count(*) AS checks
FROM p WHERE consumed_parts_count IS NOT NULL GROUP BY ALL"""),
        "trend_totals": with_checks("""
SELECT avg(planning_accuracy) AS overall_accuracy, avg(consumed_cost::DOUBLE) AS avg_cost,
       max(consumed_cost) AS max_cost, avg(consumed_parts_count::DOUBLE) AS avg_parts,
       stddev_samp(consumed_parts_count::DOUBLE) AS std_parts,
       max(consumed_parts_count) - min(consumed_parts_count) AS parts_range
FROM checks"""),
        "accuracy_direction": with_checks(acc + """
, b AS (SELECT grain, period AS best_period, avg_accuracy AS best_accuracy,
               row_number() OVER (PARTITION BY grain ORDER BY avg_accuracy DESC, period) AS rn FROM t),
e AS (SELECT grain, min(period) AS first_period, max(period) AS last_period,
             arg_min(avg_accuracy, period) AS first_acc, arg_max(avg_accuracy, period) AS last_acc
      FROM t GROUP BY grain)
SELECT e.grain, first_period, last_period,
       CASE WHEN last_acc > first_acc THEN 'Improving' ELSE 'Declining' END AS direction,
       best_period, best_accuracy
FROM e JOIN b ON b.grain = e.grain AND b.rn = 1"""),
        "cost_change": with_checks(cost + """
SELECT grain, min(period) AS first_period, max(period) AS last_period,
       CASE WHEN arg_min(avg_cost, period) <> 0
            THEN (arg_max(avg_cost, period) / arg_min(avg_cost, period) - 1) * 100 END
           AS cost_change_pct
FROM t GROUP BY grain"""),
        "station_performance": with_checks("""
, s AS (SELECT station, count(*) AS checks, avg(planning_accuracy) AS avg_accuracy,
               avg(consumed_cost::DOUBLE) AS avg_cost, avg(consumed_parts_count::DOUBLE) AS avg_parts,
               avg(duration_days) AS avg_duration
        FROM checks WHERE planning_accuracy IS NOT NULL OR consumed_cost IS NOT NULL GROUP BY station)
SELECT *, CAST(row_number() OVER (ORDER BY avg_accuracy DESC NULLS LAST, station) AS INTEGER) AS rank
FROM s"""),
    }


#: Equivalent SQL (DuckDB) of the trend reports, by report name.
TRENDS_SQL = _sql()

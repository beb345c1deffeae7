"""Check the attribution itself: what became of every movement, and which visits look wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangarflow.operators.master import MASTER_VIEW_SQL
from hangarflow.operators.matching import MATCH_NARROW_SQL, match_narrow
from hangarflow.operators.ranking import top_k
from hangarflow.sources.tables import KEPT_LINES_SQL

#: Percent over or under plan from which a check is an outlier, and from which its data need a look.
OUTLIER_PCT = 200
VALIDATE_PCT = 500


def _visits_per_movement(matches: DataFrame) -> DataFrame:
    return matches.select("movement_id", "wpno_i").distinct().groupBy("movement_id").agg(F.count("*").alias("visits"))


def audit_attribution(workpacks: DataFrame, kept: DataFrame) -> DataFrame:
    """Lines and cost per station and outcome; every kept line has one outcome.

    Booked lines are ``booked``, or ``unknown visit`` when no visit has their key.  Others are
    ``matched``, ``shared`` or ``unattributed`` by the number of visits they went to.
    ``counted_cost`` is what the visits' totals hold, so shared lines count several times.
    """
    known = workpacks.select("wpno_i", F.lit(1).alias("visits"))
    booked = (kept.filter(F.col("wpno_i").isNotNull()).join(known, "wpno_i", "left")
              .withColumn("outcome", F.when(F.col("visits") == 1, "booked").otherwise("unknown visit")))
    visits = F.col("visits")
    others = (kept.filter(F.col("wpno_i").isNull()).join(_visits_per_movement(match_narrow(workpacks, kept)), "movement_id", "left")
              .withColumn("outcome", F.when(visits.isNull(), "unattributed").when(visits == 1, "matched").otherwise("shared")))
    columns = ["station", "outcome", "average_price", "visits"]
    totals = (booked.select(*columns).unionByName(others.select(*columns)).groupBy("station", "outcome")
              .agg(F.count("*").alias("lines"), F.sum("average_price").alias("cost"),
                   F.sum(F.col("average_price") * F.coalesce(visits, F.lit(0)).cast("decimal(9,0)")).alias("counted_cost")))
    # at most five rows per station
    stations = totals.groupBy("station").agg(F.sum("lines").alias("all_lines"))
    return totals.join(stations, "station").select(
        "station", "outcome", "lines", (F.col("lines") / F.col("all_lines") * 100).alias("lines_pct"),
        *[F.coalesce(c, F.lit(0)).cast("decimal(38,2)").alias(c) for c in ("cost", "counted_cost")])


def planning_outliers(master: DataFrame, workpacks: DataFrame, kept: DataFrame) -> DataFrame:
    """C-checks far off plan, signs of wrong attribution, and monthly accuracy without them.

    ``master`` is read several times; pass a saved one.  A check whose count, quantity and
    cost equal another visit's names that visit in ``duplicate_of``.
    """
    matches = match_narrow(workpacks, kept)
    several = _visits_per_movement(matches).filter("visits > 1").select("movement_id")
    shared = matches.join(several, "movement_id").groupBy("wpno_i").agg(F.count("*").alias("shared_lines"))
    totals = ["consumed_parts_count", "consumed_qty", "consumed_cost"]
    two = top_k(master.select("wpno_i", *totals).dropna(), totals, [F.asc("wpno_i")], 2)
    equals = (two.groupBy(*totals).agg(F.min("wpno_i").alias("smallest"), F.max("wpno_i").alias("next"))
              .filter("smallest != next"))
    off = F.abs("parts_variance") * 100
    planned = F.col("planned_parts_count")
    checks = (master.filter((F.col("is_c_check") == 1) & F.col("planning_accuracy").isNotNull())
              .join(shared, "wpno_i", "left").join(equals, totals, "left")
              .select("wpno_i", "planned_parts_count", "consumed_parts_count", "planning_accuracy",
                      (F.col("parts_variance") / planned * 100).alias("variance_pct"),
                      (off > planned * OUTLIER_PCT).alias("is_outlier"), (off > planned * VALIDATE_PCT).alias("needs_validation"),
                      "match_tier", F.coalesce("shared_lines", F.lit(0)).cast("bigint").alias("shared_lines"),
                      F.when(F.col("smallest") == F.col("wpno_i"), F.col("next")).otherwise(F.col("smallest")).alias("duplicate_of"),
                      F.date_format("start_date", "yyyy-MM").alias("month")))
    months = checks.filter("month is not null").groupBy("month").agg(
        F.avg("planning_accuracy").alias("month_accuracy"),
        F.avg(F.when(~F.col("is_outlier"), F.col("planning_accuracy"))).alias("month_accuracy_clean"))
    return checks.join(months, "month", "left").select(*checks.columns, "month_accuracy", "month_accuracy_clean")


#: Equivalent SQL (DuckDB) of both audits.
AUDIT_SQL = {
    "audit_attribution": f"""
WITH kept AS ({KEPT_LINES_SQL}),
n AS (SELECT movement_id, count(DISTINCT wpno_i) AS visits FROM ({MATCH_NARROW_SQL}) GROUP BY movement_id),
o AS (SELECT station, average_price AS price,
             CASE WHEN wpno_i IS NULL THEN coalesce((SELECT visits FROM n WHERE n.movement_id = kept.movement_id), 0)
                  WHEN wpno_i IN (SELECT wpno_i FROM workpacks) THEN 1 ELSE 0 END AS visits,
             wpno_i IS NOT NULL AS keyed
      FROM kept)
SELECT station, CASE WHEN keyed AND visits = 1 THEN 'booked' WHEN keyed THEN 'unknown visit' WHEN visits = 0 THEN 'unattributed'
                     WHEN visits = 1 THEN 'matched' ELSE 'shared' END AS outcome,
       count(*) AS lines, count(*) * 100.0 / any_value(t.n) AS lines_pct,
       coalesce(sum(price), 0) AS cost, coalesce(sum(price * visits), 0) AS counted_cost
FROM o JOIN (SELECT station, count(*) AS n FROM kept GROUP BY station) t USING (station)
GROUP BY station, outcome
""",
    "analyze_planning_outliers": f"""
WITH master AS ({MASTER_VIEW_SQL}), pairs AS ({MATCH_NARROW_SQL}),
s AS (SELECT wpno_i, count(*) AS n FROM pairs p
      WHERE EXISTS (SELECT 1 FROM pairs q WHERE q.movement_id = p.movement_id AND q.wpno_i <> p.wpno_i) GROUP BY wpno_i),
c AS (SELECT m.wpno_i, m.planned_parts_count, m.consumed_parts_count, m.planning_accuracy,
             m.parts_variance * 100.0 / m.planned_parts_count AS variance_pct,
             abs(m.parts_variance) > 2 * m.planned_parts_count AS is_outlier,
             abs(m.parts_variance) > 5 * m.planned_parts_count AS needs_validation,
             m.match_tier, coalesce(s.n, 0) AS shared_lines,
             (SELECT min(o.wpno_i) FROM master o WHERE o.wpno_i <> m.wpno_i AND o.consumed_parts_count = m.consumed_parts_count
                     AND o.consumed_qty = m.consumed_qty AND o.consumed_cost = m.consumed_cost) AS duplicate_of,
             strftime(m.start_date, '%Y-%m') AS month
      FROM master m LEFT JOIN s ON s.wpno_i = m.wpno_i WHERE m.is_c_check = 1 AND m.planning_accuracy IS NOT NULL)
SELECT c.*, CASE WHEN month IS NOT NULL THEN avg(planning_accuracy) OVER (PARTITION BY month) END AS month_accuracy,
       CASE WHEN month IS NOT NULL THEN avg(planning_accuracy) FILTER (WHERE NOT is_outlier) OVER (PARTITION BY month) END
           AS month_accuracy_clean
FROM c
""",
}

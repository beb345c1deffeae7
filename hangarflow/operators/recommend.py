"""Parts to preload for a forecast request, from what similar past checks issued."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hangarflow.operators.forecast import FORECAST_SQL
from hangarflow.operators.matching import INTERVAL_PAIRS_SQL, MATCH_DIRECT_SQL, direct_pairs, interval_pairs


def _issued_parts(visits: DataFrame, kept: DataFrame) -> DataFrame:
    """Quantity and cost of every part issued to ``visits``, from the lines attributed to them."""
    columns = ["wpno_i", "tier", "partno", "qty", "average_price"]
    lines = (direct_pairs(visits, kept).withColumn("tier", F.lit(0)).select(*columns)
             .unionByName(interval_pairs(visits, kept).withColumnRenamed("pair_tier", "tier").select(*columns)))
    issue = F.col("qty") < 0
    # the tier of a visit is chosen from all its lines, so those that issue nothing are kept until then
    parts = lines.groupBy("wpno_i", "tier", "partno").agg(
        F.count_if(issue).alias("lines"), F.sum(F.when(issue, F.abs("qty"))).alias("qty"),
        F.sum(F.when(issue, F.col("average_price"))).alias("cost"))
    tier = Window.partitionBy("wpno_i")
    return (parts.withColumn("lowest", F.min("tier").over(tier))
            .filter("tier = lowest and lines > 0 and partno is not null").select("wpno_i", "partno", "qty", "cost"))


def recommend_material(similar: DataFrame, workpacks: DataFrame, kept: DataFrame, planned: DataFrame) -> DataFrame:
    """Every part that a request's similar checks (``request_id, wpno_i``) issued, most usual first.

    Quantity and cost are means over all similar checks, those without the part included.
    ``similar`` is read several times; pass a saved one.
    """
    visits = workpacks.join(similar.select("wpno_i").distinct(), "wpno_i", "left_semi")
    checks = similar.groupBy("request_id").agg(F.count("*").alias("n"))
    used = (similar.select("request_id", "wpno_i").join(_issued_parts(visits, kept), "wpno_i").groupBy("request_id", "partno")
            .agg(F.count("*").cast("int").alias("checks_with_part"), F.sum("qty").alias("qty"),
                 F.coalesce(F.sum("cost"), F.lit(0)).alias("cost")))
    names = planned.filter("partno is not null and description is not null").groupBy("partno").agg(
        F.min_by("description", "plan_line_id").alias("description"))
    # a request has the parts of a few checks
    order = Window.partitionBy("request_id").orderBy(F.desc("checks_with_part"), F.desc("cost"), F.asc("partno"))
    return (used.withColumn("priority", F.row_number().over(order)).join(checks, "request_id").join(names, "partno", "left")
            .select("request_id", "priority", "partno", "description", "checks_with_part",
                    (F.col("checks_with_part") / F.col("n") * 100).alias("usage_pct"),
                    (F.col("qty").cast("double") / F.col("n")).alias("expected_qty"),
                    (F.col("cost").cast("double") / F.col("n")).alias("expected_cost")))


#: Equivalent SQL (DuckDB) of the recommended parts.
RECOMMEND_MATERIAL_SQL = f"""
WITH sim AS ({FORECAST_SQL["similar_checks"]}), pairs AS ({INTERVAL_PAIRS_SQL}),
a AS (SELECT wpno_i, partno, qty, average_price FROM ({MATCH_DIRECT_SQL})
      UNION ALL SELECT wpno_i, partno, qty, average_price FROM pairs p
      WHERE pair_tier = (SELECT min(pair_tier) FROM pairs q WHERE q.wpno_i = p.wpno_i)),
n AS (SELECT request_id, count(*) AS n FROM sim GROUP BY request_id),
u AS (SELECT request_id, partno, any_value(n.n) AS n, CAST(count(DISTINCT wpno_i) AS INTEGER) AS checks_with_part,
             sum(abs(qty)) AS qty, coalesce(sum(average_price), 0) AS cost
      FROM sim JOIN a USING (wpno_i) JOIN n USING (request_id) WHERE qty < 0 AND partno IS NOT NULL GROUP BY request_id, partno)
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY checks_with_part DESC, cost DESC, partno) AS INTEGER) AS priority,
       partno, (SELECT arg_min(description, plan_line_id) FROM planned_material p
                WHERE p.partno = u.partno AND description IS NOT NULL) AS description,
       checks_with_part, checks_with_part * 100.0 / n AS usage_pct, qty::DOUBLE / n AS expected_qty, cost::DOUBLE / n AS expected_cost
FROM u
"""

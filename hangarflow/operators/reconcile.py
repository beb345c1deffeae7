"""Part-by-part reconciliation of planned against issued material.

Both sides are aggregated to (visit, part) before the full outer join, so the
join runs at part granularity and reuses the aggregation's partitioning on
(wpno_i, partno).  Its tasks grow in number with the lines, not in size.  The eligible checks are applied as semi joins before the
aggregation, so lines of other visits never reach the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangarflow.functions.columns import ratio_or_zero
from hangarflow.operators.histogram import equal_width_histogram
from hangarflow.operators.ranking import number_within_groups, top_k

BOTH = "Both (Planned & Consumed)"
PLANNED_ONLY = "Planned Only (Not Used)"
USED_ONLY = "Used (Not Planned)"

#: Lines that one task sorts to add up the parts of its visits.
LINES_PER_TASK = 250_000

PART_COLUMNS = ["wpno_i", "partno", "description", "tool", "mat_class", "ata_chapter",
                "planned_qty", "planned_cost", "consumed_qty", "consumed_cost",
                "qty_variance", "cost_variance", "category"]


def _first_non_null(value: str, order: str) -> Column:
    """The non-null ``value`` of the row with the smallest ``order``."""
    v = F.col(value)
    return F.min_by(v, F.when(v.isNotNull(), F.col(order))).alias(value)


def eligible_checks(workpacks: DataFrame, planned: DataFrame, kept: DataFrame) -> DataFrame:
    """C-checks with a plan row and a kept line booked to their key."""
    plan_keys = planned.filter(F.col("wpno_i").isNotNull()).select("wpno_i").distinct()
    kept_keys = kept.filter(F.col("wpno_i").isNotNull()).select("wpno_i").distinct()
    return (workpacks.filter(F.col("is_c_check") == 1).select("wpno_i")
            .join(plan_keys, "wpno_i", "left_semi")
            .join(kept_keys, "wpno_i", "left_semi"))


def reconcile_parts(workpacks: DataFrame, planned: DataFrame, kept: DataFrame) -> DataFrame:
    """Per eligible check and part: planned against issued, classified."""
    eligible = eligible_checks(workpacks, planned, kept)
    tasks = (planned.count() + kept.count()) // LINES_PER_TASK + 1
    plan = (planned.filter(F.col("partno").isNotNull())
            .join(eligible, "wpno_i", "left_semi")
            .repartition(tasks, "wpno_i", "partno")
            .groupBy("wpno_i", "partno")
            .agg(F.sum("qty").alias("pq"), F.sum("average_price").alias("pc"),
                 _first_non_null("description", "plan_line_id"),
                 _first_non_null("tool", "plan_line_id"),
                 _first_non_null("mat_class", "plan_line_id")))
    used = (kept.filter((F.col("qty") < 0) & F.col("partno").isNotNull())
            .join(eligible, "wpno_i", "left_semi")
            .repartition(tasks, "wpno_i", "partno")
            .groupBy("wpno_i", "partno")
            .agg(F.sum(F.abs("qty")).alias("uq"), F.sum("average_price").alias("uc"),
                 _first_non_null("ata_chapter", "movement_id")))
    joined = plan.join(used, ["wpno_i", "partno"], "full")
    pq = F.coalesce(F.col("pq"), F.lit(0)).cast("decimal(28,3)")
    pc = F.coalesce(F.col("pc"), F.lit(0)).cast("decimal(28,2)")
    uq = F.coalesce(F.col("uq"), F.lit(0)).cast("decimal(28,3)")
    uc = F.coalesce(F.col("uc"), F.lit(0)).cast("decimal(28,2)")
    parts = joined.select("wpno_i", "partno", "description", "tool", "mat_class", "ata_chapter",
                          pq.alias("planned_qty"), pc.alias("planned_cost"),
                          uq.alias("consumed_qty"), uc.alias("consumed_cost"))
    category = (F.when((F.col("planned_qty") > 0) & (F.col("consumed_qty") > 0), F.lit(BOTH))
                .when((F.col("planned_qty") > 0) & (F.col("consumed_qty") == 0), F.lit(PLANNED_ONLY))
                .when((F.col("planned_qty") == 0) & (F.col("consumed_qty") > 0), F.lit(USED_ONLY)))
    return (parts
            .withColumn("qty_variance",
                        (F.col("consumed_qty") - F.col("planned_qty")).cast("decimal(29,3)"))
            .withColumn("cost_variance",
                        (F.col("consumed_cost") - F.col("planned_cost")).cast("decimal(29,2)"))
            .withColumn("category", category)
            .filter(F.col("category").isNotNull())
            .select(*PART_COLUMNS))


def part_category_counts(recon: DataFrame) -> DataFrame:
    """Parts per category and in total, per reconciled check."""
    cat = F.col("category")
    return recon.groupBy("wpno_i").agg(
        F.count_if(cat == BOTH).alias("both_parts"),
        F.count_if(cat == PLANNED_ONLY).alias("planned_only_parts"),
        F.count_if(cat == USED_ONLY).alias("used_only_parts"),
        F.count(F.lit(1)).alias("total_parts"))


def cost_impact(recon: DataFrame) -> DataFrame:
    """Over- and under-consumption, net variance and its share of plan."""
    cv = F.col("cost_variance")
    d38 = "decimal(38,2)"
    agg = recon.groupBy("wpno_i").agg(
        F.coalesce(F.sum(F.when(cv > 0, cv)), F.lit(0)).cast(d38).alias("total_over"),
        F.abs(F.coalesce(F.sum(F.when(cv < 0, cv)), F.lit(0))).cast(d38).alias("total_under"),
        F.coalesce(F.sum(cv), F.lit(0)).cast(d38).alias("net_variance"),
        F.sum("planned_cost").alias("_planned"))
    return agg.select("wpno_i", "total_over", "total_under", "net_variance",
                      ratio_or_zero("net_variance", "_planned").alias("net_pct"))


def cost_by_part_category(recon: DataFrame) -> DataFrame:
    """Planned and consumed cost per reconciled check and part category."""
    return recon.groupBy("wpno_i", "category").agg(
        F.sum("planned_cost").cast("decimal(38,2)").alias("planned_cost"),
        F.sum("consumed_cost").cast("decimal(38,2)").alias("consumed_cost"))


def _qty_accuracy() -> Column:
    return F.col("consumed_qty").cast("double") / F.col("planned_qty").cast("double") * 100.0


def matching_parts_summary(recon: DataFrame) -> DataFrame:
    """Parts both planned and used: count, mean quantity accuracy, cost."""
    return (recon.filter(F.col("category") == BOTH).groupBy("wpno_i").agg(
        F.count(F.lit(1)).alias("matching_parts"),
        F.avg(_qty_accuracy()).alias("avg_qty_accuracy"),
        F.sum("consumed_cost").cast("decimal(38,2)").alias("matching_cost")))


def part_cost_variance_histogram(recon: DataFrame, bins: int = 30) -> DataFrame:
    """Non-zero part cost variances per check in equal-width bins."""
    values = recon.filter(F.col("cost_variance") != 0)
    return equal_width_histogram(values, "cost_variance", bins, ["wpno_i"])


def quantity_accuracy_histogram(recon: DataFrame, bins: int = 20) -> DataFrame:
    """Quantity accuracy of matching parts, clipped to 0-200%, in bins."""
    values = (recon.filter(F.col("category") == BOTH)
              .select("wpno_i", F.least(F.greatest(_qty_accuracy(), F.lit(0.0)), F.lit(200.0))
                      .alias("qty_accuracy")))
    return equal_width_histogram(values, "qty_accuracy", bins, ["wpno_i"])


def _tops(recon: DataFrame, k: int, order: list[Column]) -> DataFrame:
    ranked = top_k(recon, ["wpno_i"], order, k)
    return ranked.select("wpno_i", "rank", "partno", "category", "planned_cost",
                         "consumed_cost", "cost_variance")


def top_matching_parts(recon: DataFrame, k: int = 10) -> DataFrame:
    """The k matching parts of each check with the highest consumed cost."""
    return _tops(recon.filter(F.col("category") == BOTH), k,
                 [F.desc("consumed_cost"), F.asc("partno")])


def top_cost_parts(recon: DataFrame, k: int = 20) -> DataFrame:
    """The k parts of each check with the highest consumed cost."""
    return _tops(recon, k, [F.desc("consumed_cost"), F.asc("partno")])


def top_over_consumed(recon: DataFrame, k: int = 10) -> DataFrame:
    """The k parts of each check whose cost most exceeds plan."""
    return _tops(recon.filter(F.col("cost_variance") > 0), k,
                 [F.desc("cost_variance"), F.asc("partno")])


def top_under_consumed(recon: DataFrame, k: int = 10) -> DataFrame:
    """The k parts of each check whose cost falls furthest below plan."""
    return _tops(recon.filter(F.col("cost_variance") < 0), k,
                 [F.asc("cost_variance"), F.asc("partno")])


def cost_hierarchy(recon: DataFrame, k: int = 20) -> DataFrame:
    """Consumed cost by category then part (top k parts) and by category (all)."""
    d38 = "decimal(38,2)"
    top = top_k(recon, ["wpno_i"], [F.desc("consumed_cost"), F.asc("partno")], k)
    parts = top.select("wpno_i", F.lit("top20").alias("view"), F.lit("part").alias("level"),
                       "category", "partno", F.col("consumed_cost").cast(d38).alias("consumed_cost"))
    top_cats = (top.groupBy("wpno_i", "category").agg(F.sum("consumed_cost").cast(d38).alias("consumed_cost"))
                .select("wpno_i", F.lit("top20").alias("view"), F.lit("category").alias("level"),
                        "category", F.lit(None).cast("string").alias("partno"), "consumed_cost"))
    all_cats = (recon.groupBy("wpno_i", "category").agg(F.sum("consumed_cost").cast(d38).alias("consumed_cost"))
                .select("wpno_i", F.lit("all").alias("view"), F.lit("category").alias("level"),
                        "category", F.lit(None).cast("string").alias("partno"), "consumed_cost"))
    return parts.unionByName(top_cats).unionByName(all_cats)


#: The review orders of the parts table: measure and direction.
PARTS_ORDERS = {
    "cost_variance_desc": ("cost_variance", False),
    "cost_variance_asc": ("cost_variance", True),
    "planned_cost_desc": ("planned_cost", False),
    "consumed_cost_desc": ("consumed_cost", False),
    "abs_qty_variance_desc": ("_abs_qty_variance", False),
}


def parts_table(recon: DataFrame, category: str = "All",
                order: str = "cost_variance_desc") -> DataFrame:
    """The reconciled parts of each check, optionally one category, in order."""
    if order not in PARTS_ORDERS:
        raise ValueError(f"unknown order {order!r}; expected one of {sorted(PARTS_ORDERS)}")
    rows = recon if category in (None, "All") else recon.filter(F.col("category") == category)
    rows = rows.withColumn("_abs_qty_variance", F.abs("qty_variance"))
    measure, ascending = PARTS_ORDERS[order]
    first = F.asc(measure) if ascending else F.desc(measure)
    ranked = number_within_groups(rows, ["wpno_i"], [first, F.asc("partno")])
    na = F.lit("N/A")
    return ranked.select("wpno_i", "rank", "partno",
                         F.coalesce(F.col("description"), na).alias("description"),
                         "category", "planned_qty", "consumed_qty", "qty_variance",
                         "planned_cost", "consumed_cost", "cost_variance",
                         F.coalesce(F.col("ata_chapter"), na).alias("ata_chapter"),
                         F.coalesce(F.col("mat_class"), na).alias("mat_class"))


def plan_checks_lines(workpacks: DataFrame, planned: DataFrame) -> DataFrame:
    """All plan rows of C-checks that have at least one plan row."""
    checks = workpacks.filter(F.col("is_c_check") == 1).select("wpno_i")
    return planned.filter(F.col("wpno_i").isNotNull()).join(checks, "wpno_i", "left_semi")


def provisioning_rates(workpacks: DataFrame, planned: DataFrame) -> DataFrame:
    """Confirmed and externally provisioned plan lines per check, as rates."""
    agg = plan_checks_lines(workpacks, planned).groupBy("wpno_i").agg(
        F.count(F.lit(1)).alias("planned_lines"),
        F.count_if(F.col("confirmed_qty") > 0).alias("confirmed_lines"),
        F.count_if(F.col("externally_provisioned") == "Y").alias("external_lines"))
    n = F.col("planned_lines").cast("double")
    return agg.select("wpno_i", "planned_lines", "confirmed_lines",
                      (F.col("confirmed_lines") / n * 100.0).alias("confirmed_pct"),
                      "external_lines", (F.col("external_lines") / n * 100.0).alias("external_pct"))


def confirmation_gap(workpacks: DataFrame, planned: DataFrame) -> DataFrame:
    """Per check and part: planned against confirmed quantity."""
    agg = (plan_checks_lines(workpacks, planned).filter(F.col("partno").isNotNull())
           .groupBy("wpno_i", "partno")
           .agg(F.coalesce(F.sum("qty"), F.lit(0)).cast("decimal(28,3)").alias("qty"),
                F.coalesce(F.sum("confirmed_qty"), F.lit(0)).cast("decimal(28,3)").alias("confirmed_qty"),
                F.coalesce(F.sum("average_price"), F.lit(0)).cast("decimal(28,2)").alias("cost"),
                _first_non_null("description", "plan_line_id"),
                _first_non_null("externally_provisioned", "plan_line_id")))
    q, c = F.col("qty"), F.col("confirmed_qty")
    rate = (F.when(q != 0, c.cast("double") / q.cast("double") * 100.0)
            .when(c == 0, F.lit(0.0)))
    return agg.select("wpno_i", "partno", "description", "externally_provisioned", "qty",
                      "confirmed_qty", "cost", (q - c).cast("decimal(29,3)").alias("gap"),
                      rate.alias("rate"))


def confirmation_gap_total(gaps: DataFrame) -> DataFrame:
    """Net confirmation gap per check and whether everything is confirmed."""
    agg = gaps.groupBy("wpno_i").agg(
        F.sum("gap").cast("decimal(38,3)").alias("total_gap"),
        F.sum("qty").cast("decimal(38,3)").alias("total_qty"),
        F.count_if(F.col("gap") > 0).alias("_open"))
    return agg.select("wpno_i", "total_gap", "total_qty",
                      ratio_or_zero("total_gap", "total_qty").alias("gap_pct"),
                      (F.col("_open") == 0).alias("all_confirmed"))


def top_confirmation_gaps(gaps: DataFrame, k: int = 10) -> DataFrame:
    """The k parts of each check with the largest positive confirmation gap."""
    ranked = top_k(gaps.filter(F.col("gap") > 0), ["wpno_i"], [F.desc("gap"), F.asc("partno")], k)
    return ranked.select("wpno_i", "rank", "partno",
                         F.coalesce(F.col("description"), F.lit("N/A")).alias("description"),
                         "qty", "confirmed_qty", "gap",
                         F.coalesce(F.col("externally_provisioned"), F.lit("N"))
                         .alias("externally_provisioned"), "cost")


def provisioning_breakdown(workpacks: DataFrame, planned: DataFrame) -> DataFrame:
    """Planned parts and cost per check and external provisioning flag."""
    return (plan_checks_lines(workpacks, planned)
            .filter(F.col("externally_provisioned").isNotNull())
            .groupBy("wpno_i", "externally_provisioned")
            .agg(F.count("partno").alias("part_count"),
                 F.coalesce(F.sum("average_price"), F.lit(0)).cast("decimal(28,2)")
                 .alias("total_cost")))


def _sql():
    from hangarflow.sources.tables import KEPT_LINES_SQL

    recon = f"""
WITH kept AS ({KEPT_LINES_SQL}),
e AS (SELECT wpno_i FROM workpacks WHERE is_c_check = 1
        AND wpno_i IN (SELECT wpno_i FROM planned_material)
        AND wpno_i IN (SELECT wpno_i FROM kept)),
pl AS (SELECT wpno_i, partno, sum(qty) AS pq, sum(average_price) AS pc,
              arg_min(description, plan_line_id) FILTER (WHERE description IS NOT NULL) AS description,
              arg_min(tool, plan_line_id) FILTER (WHERE tool IS NOT NULL) AS tool,
              arg_min(mat_class, plan_line_id) FILTER (WHERE mat_class IS NOT NULL) AS mat_class
       FROM planned_material WHERE partno IS NOT NULL AND wpno_i IN (SELECT wpno_i FROM e)
       GROUP BY ALL),
us AS (SELECT wpno_i, partno, sum(abs(qty)) AS uq, sum(average_price) AS uc,
              arg_min(ata_chapter, movement_id) FILTER (WHERE ata_chapter IS NOT NULL) AS ata_chapter
       FROM kept WHERE qty < 0 AND partno IS NOT NULL AND wpno_i IN (SELECT wpno_i FROM e)
       GROUP BY ALL),
j AS (SELECT coalesce(pl.wpno_i, us.wpno_i) AS wpno_i, coalesce(pl.partno, us.partno) AS partno,
             pl.description, pl.tool, pl.mat_class, us.ata_chapter,
             coalesce(pq, 0) AS planned_qty, coalesce(pc, 0) AS planned_cost,
             coalesce(uq, 0) AS consumed_qty, coalesce(uc, 0) AS consumed_cost
      FROM pl FULL JOIN us ON pl.wpno_i = us.wpno_i AND pl.partno = us.partno),
c AS (SELECT *, consumed_qty - planned_qty AS qty_variance, consumed_cost - planned_cost AS cost_variance,
             CASE WHEN planned_qty > 0 AND consumed_qty > 0 THEN '{BOTH}'
                  WHEN planned_qty > 0 AND consumed_qty = 0 THEN '{PLANNED_ONLY}'
                  WHEN planned_qty = 0 AND consumed_qty > 0 THEN '{USED_ONLY}' END AS category
      FROM j)
SELECT * FROM c WHERE category IS NOT NULL"""

    def on_recon(body: str) -> str:
        return f"WITH recon AS ({recon})\n{body}"

    qacc = "consumed_qty::DOUBLE / planned_qty::DOUBLE * 100"
    hist = """
, v AS ({values}),
s AS (SELECT wpno_i, min(x) AS lo, max(x) AS hi FROM v GROUP BY wpno_i),
b AS (SELECT v.wpno_i, CASE WHEN s.hi > s.lo THEN least({n} - 1, floor({n} * (v.x - s.lo) / (s.hi - s.lo)))
                            ELSE 0 END AS bin FROM v JOIN s USING (wpno_i)),
cnt AS (SELECT wpno_i, bin, count(*) AS c FROM b GROUP BY ALL),
g AS (SELECT s.wpno_i, s.lo, s.hi, g.generate_series AS bin
      FROM s, generate_series(0, CASE WHEN s.hi > s.lo THEN {n} - 1 ELSE 0 END) g)
SELECT g.wpno_i, CAST(g.bin AS INTEGER) AS bin, g.lo + g.bin * (g.hi - g.lo) / {n} AS bin_lo,
       g.lo + (g.bin + 1) * (g.hi - g.lo) / {n} AS bin_hi, coalesce(cnt.c, 0) AS count
FROM g LEFT JOIN cnt ON cnt.wpno_i = g.wpno_i AND cnt.bin = g.bin"""

    def top(where: str, order: str, k: int) -> str:
        return on_recon(f"""
, t AS (SELECT *, CAST(row_number() OVER (PARTITION BY wpno_i ORDER BY {order}) AS INTEGER) AS rank
        FROM recon WHERE {where})
SELECT wpno_i, rank, partno, category, planned_cost, consumed_cost, cost_variance
FROM t WHERE rank <= {k}""")

    plan_lines = ("(SELECT * FROM planned_material WHERE wpno_i IN "
                  "(SELECT wpno_i FROM workpacks WHERE is_c_check = 1))")
    gaps = f"""
SELECT wpno_i, partno,
       arg_min(description, plan_line_id) FILTER (WHERE description IS NOT NULL) AS description,
       arg_min(externally_provisioned, plan_line_id) FILTER (WHERE externally_provisioned IS NOT NULL)
           AS externally_provisioned,
       coalesce(sum(qty), 0) AS qty, coalesce(sum(confirmed_qty), 0) AS confirmed_qty,
       coalesce(sum(average_price), 0) AS cost,
       coalesce(sum(qty), 0) - coalesce(sum(confirmed_qty), 0) AS gap,
       CASE WHEN coalesce(sum(qty), 0) <> 0
            THEN coalesce(sum(confirmed_qty), 0)::DOUBLE / coalesce(sum(qty), 0)::DOUBLE * 100
            WHEN coalesce(sum(confirmed_qty), 0) = 0 THEN 0.0 END AS rate
FROM {plan_lines} WHERE partno IS NOT NULL GROUP BY wpno_i, partno"""
    return {
        "reconcile_parts": recon,
        "part_category_counts": on_recon(f"""
SELECT wpno_i, count(*) FILTER (WHERE category = '{BOTH}') AS both_parts,
       count(*) FILTER (WHERE category = '{PLANNED_ONLY}') AS planned_only_parts,
       count(*) FILTER (WHERE category = '{USED_ONLY}') AS used_only_parts,
       count(*) AS total_parts
FROM recon GROUP BY wpno_i"""),
        "cost_impact": on_recon("""
SELECT wpno_i, coalesce(sum(cost_variance) FILTER (WHERE cost_variance > 0), 0) AS total_over,
       abs(coalesce(sum(cost_variance) FILTER (WHERE cost_variance < 0), 0)) AS total_under,
       coalesce(sum(cost_variance), 0) AS net_variance,
       CASE WHEN sum(planned_cost) > 0 THEN sum(cost_variance)::DOUBLE / sum(planned_cost) * 100
            ELSE 0.0 END AS net_pct
FROM recon GROUP BY wpno_i"""),
        "cost_by_part_category": on_recon("""
SELECT wpno_i, category, sum(planned_cost) AS planned_cost, sum(consumed_cost) AS consumed_cost
FROM recon GROUP BY ALL"""),
        "matching_parts_summary": on_recon(f"""
SELECT wpno_i, count(*) AS matching_parts, avg({qacc}) AS avg_qty_accuracy,
       sum(consumed_cost) AS matching_cost
FROM recon WHERE category = '{BOTH}' GROUP BY wpno_i"""),
        "part_cost_variance_histogram": on_recon(hist.format(
            values="SELECT wpno_i, cost_variance::DOUBLE AS x FROM recon WHERE cost_variance <> 0",
            n=30)),
        "quantity_accuracy_histogram": on_recon(hist.format(
            values=f"SELECT wpno_i, least(greatest({qacc}, 0.0), 200.0) AS x FROM recon "
                   f"WHERE category = '{BOTH}'", n=20)),
        "top_matching_parts": top(f"category = '{BOTH}'", "consumed_cost DESC, partno", 10),
        "top_cost_parts": top("TRUE", "consumed_cost DESC, partno", 20),
        "top_over_consumed": top("cost_variance > 0", "cost_variance DESC, partno", 10),
        "top_under_consumed": top("cost_variance < 0", "cost_variance, partno", 10),
        "cost_hierarchy": on_recon("""
, t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY wpno_i
                                                    ORDER BY consumed_cost DESC, partno) AS rn
                       FROM recon) WHERE rn <= 20)
SELECT wpno_i, 'top20' AS view, 'part' AS level, category, partno, consumed_cost FROM t
UNION ALL SELECT wpno_i, 'top20', 'category', category, NULL, sum(consumed_cost) FROM t GROUP BY ALL
UNION ALL SELECT wpno_i, 'all', 'category', category, NULL, sum(consumed_cost) FROM recon GROUP BY ALL"""),
        "parts_table": on_recon("""
SELECT wpno_i, CAST(row_number() OVER (PARTITION BY wpno_i ORDER BY cost_variance DESC, partno)
                    AS INTEGER) AS rank,
       partno, coalesce(description, 'N/A') AS description, category, planned_qty, consumed_qty,
       qty_variance, planned_cost, consumed_cost, cost_variance,
       coalesce(ata_chapter, 'N/A') AS ata_chapter, coalesce(mat_class, 'N/A') AS mat_class
FROM recon"""),
        "provisioning_rates": f"""
SELECT wpno_i, count(*) AS planned_lines, count(*) FILTER (WHERE confirmed_qty > 0) AS confirmed_lines,
       count(*) FILTER (WHERE confirmed_qty > 0) * 100.0 / count(*) AS confirmed_pct,
       count(*) FILTER (WHERE externally_provisioned = 'Y') AS external_lines,
       count(*) FILTER (WHERE externally_provisioned = 'Y') * 100.0 / count(*) AS external_pct
FROM {plan_lines} GROUP BY wpno_i""",
        "confirmation_gap": gaps,
        "confirmation_gap_total": f"""
SELECT wpno_i, sum(gap) AS total_gap, sum(qty) AS total_qty,
       CASE WHEN sum(qty) > 0 THEN sum(gap)::DOUBLE / sum(qty) * 100 ELSE 0.0 END AS gap_pct,
       count(*) FILTER (WHERE gap > 0) = 0 AS all_confirmed
FROM ({gaps}) GROUP BY wpno_i""",
        "top_confirmation_gaps": f"""
SELECT * FROM (
  SELECT wpno_i, CAST(row_number() OVER (PARTITION BY wpno_i ORDER BY gap DESC, partno) AS INTEGER) AS rank,
         partno, coalesce(description, 'N/A') AS description, qty, confirmed_qty, gap,
         coalesce(externally_provisioned, 'N') AS externally_provisioned, cost
  FROM ({gaps}) WHERE gap > 0) WHERE rank <= 10""",
        "provisioning_breakdown": f"""
SELECT wpno_i, externally_provisioned, count(partno) AS part_count,
       coalesce(sum(average_price), 0) AS total_cost
FROM {plan_lines} WHERE externally_provisioned IS NOT NULL GROUP BY ALL""",
    }


#: Equivalent SQL (DuckDB) of the reconciliation and its reports, by name.
RECONCILE_SQL = _sql()

"""Overview reports over the C-checks of the master view.

Every report takes the master view and the same optional filters (aircraft
type, check type, station; 'All' turns one off).  Each is a single aggregate
over visit-level rows, so it is one partial/final aggregation pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hangarflow.functions.columns import (band, check_label, check_type_category,
                                          compact_currency, compact_number, pct, percent_label,
                                          ratio_or_zero)
from hangarflow.operators.histogram import equal_width_histogram
from hangarflow.operators.master import ALL, filter_checks, selection
from hangarflow.operators.ranking import exact_median, scalar_row


def _both() -> Column:
    return F.col("consumed_parts_count").isNotNull() & F.col("planned_parts_count").isNotNull()


def filter_checks_report(master: DataFrame, ac_typ: str = ALL, check_type: str = ALL,
                         station: str = ALL) -> DataFrame:
    """The selected checks with their keys, filters and headline values."""
    return filter_checks(master, ac_typ, check_type, station).select(
        "wpno_i", "ac_typ", "check_type", "station", "planning_accuracy",
        "consumed_cost", "planned_cost")


def check_labels(workpacks: DataFrame) -> DataFrame:
    """Display label of every visit."""
    return workpacks.select("wpno_i", check_label().alias("label"))


def _with_labels(checks: DataFrame, workpacks: DataFrame) -> DataFrame:
    return checks.join(check_labels(workpacks), "wpno_i", "left")


def comparable_checks(master: DataFrame, workpacks: DataFrame, ac_typ: str = ALL,
                      check_type: str = ALL, station: str = ALL) -> DataFrame:
    """Checks with both consumption and a plan, with their share of all checks."""
    checks = filter_checks(master, ac_typ, check_type, station)
    totals = scalar_row(checks.agg(F.count_if(_both()).alias("comparable_total"),
                                   F.count(F.lit(1)).alias("checks_total")))
    rows = _with_labels(checks.filter(_both()).select("wpno_i"), workpacks)
    return rows.select("wpno_i", "label", totals["comparable_total"].alias("comparable_total"),
                       totals["checks_total"].alias("checks_total"))


def check_scorecard(master: DataFrame, workpacks: DataFrame, ac_typ: str = ALL,
                    check_type: str = ALL, station: str = ALL) -> DataFrame:
    """One scorecard per check: coverage, plan against use, colour bands."""
    checks = filter_checks(master, ac_typ, check_type, station)
    w = workpacks.select("wpno_i", check_label().alias("label"))
    consumed = F.col("consumed_parts_count").isNotNull()
    planned = F.col("planned_parts_count").isNotNull()
    coverage = (F.when(consumed & planned, F.lit("both"))
                .when(planned, F.lit("planned only"))
                .when(consumed, F.lit("consumed only"))
                .otherwise(F.lit("neither")))
    both = consumed & planned
    cost_pct = ratio_or_zero("cost_variance", "planned_cost")
    return (checks.join(w, "wpno_i", "left")
            .select("wpno_i", "label", "ac_registr", "ac_typ", "station", "check_type",
                    "start_date", "duration_days", "aircraft_hours", "aircraft_cycles",
                    coverage.alias("coverage"), "planned_parts_count", "consumed_parts_count",
                    "parts_variance", "planned_cost", "consumed_cost", "cost_variance",
                    "planning_accuracy",
                    F.when(both, band("planning_accuracy", 80, 60)).alias("accuracy_band"),
                    F.when(both, cost_pct).alias("cost_variance_pct"),
                    F.when(both, band(F.abs(cost_pct), 10, 20, higher_is_better=False))
                    .alias("cost_band")))


def plan_vs_actual_long(master: DataFrame, ac_typ: str = ALL, check_type: str = ALL,
                        station: str = ALL) -> DataFrame:
    """Four rows per comparable check: parts and cost, planned and consumed."""
    checks = filter_checks(master, ac_typ, check_type, station).filter(_both())
    return checks.select("wpno_i", F.explode(F.array(
        F.struct(F.lit("Parts Count").alias("category"), F.lit("Planned").alias("type"),
                 F.col("planned_parts_count").cast("double").alias("value")),
        F.struct(F.lit("Parts Count").alias("category"), F.lit("Consumed").alias("type"),
                 F.col("consumed_parts_count").cast("double").alias("value")),
        F.struct(F.lit("Total Cost").alias("category"), F.lit("Planned").alias("type"),
                 F.col("planned_cost").cast("double").alias("value")),
        F.struct(F.lit("Total Cost").alias("category"), F.lit("Consumed").alias("type"),
                 F.col("consumed_cost").cast("double").alias("value")),
    )).alias("r")).select("wpno_i", "r.category", "r.type", "r.value")


def data_completeness(master: DataFrame) -> DataFrame:
    """Visit and check counts and data coverage over all visits."""
    c_check = F.col("is_c_check") == 1
    agg = master.agg(
        F.count(F.lit(1)).alias("total_workpacks"),
        F.count_if(c_check).alias("c_checks"),
        F.count("aircraft_hours").alias("_u"),
        F.count("consumed_parts_count").alias("_c"),
        F.count("planned_parts_count").alias("_p"),
        F.count_if(c_check & F.col("consumed_parts_count").isNotNull())
        .alias("c_checks_with_consumption"),
        F.count_if(c_check & F.col("planned_parts_count").isNotNull())
        .alias("c_checks_with_planned"))
    return agg.select("total_workpacks", "c_checks",
                      pct("_u", "total_workpacks").alias("with_utilization_pct"),
                      pct("_c", "total_workpacks").alias("with_consumption_pct"),
                      pct("_p", "total_workpacks").alias("with_planned_pct"),
                      "c_checks_with_consumption", "c_checks_with_planned")


def filter_domains(master: DataFrame, recon: DataFrame) -> DataFrame:
    """Sorted distinct choices of each selection dimension."""
    checks = master.filter(F.col("is_c_check") == 1)
    dims = checks.select(F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value"))
        for d in ("ac_typ", "check_type", "station", "ac_registr")])).alias("d")).select("d.*")
    cats = recon.select(F.lit("category").alias("dimension"), F.col("category").alias("value"))
    distinct = dims.unionByName(cats).filter(F.col("value").isNotNull()).distinct()
    # one row per distinct value: a window over an aggregated, bounded table
    w = Window.partitionBy("dimension").orderBy("value")
    return distinct.withColumn("position", F.row_number().over(w).cast("int"))


def overview_kpis(master: DataFrame, ac_typ: str = ALL, check_type: str = ALL,
                  station: str = ALL) -> DataFrame:
    """Headline figures for the selected checks, in one pass over the master view."""
    sel = selection(ac_typ, check_type, station)

    def of(c: str) -> Column:
        return F.when(sel, F.col(c))

    agg = master.agg(
        F.count_if(sel).alias("checks"),
        F.count_if(F.col("is_c_check") == 1).alias("_all"),
        F.avg(of("planning_accuracy")).alias("avg_accuracy"),
        F.count(of("consumed_parts_count")).alias("with_consumption"),
        F.count(of("planned_parts_count")).alias("with_planned"),
        F.avg(of("consumed_cost").cast("double")).alias("avg_cost"),
        F.avg(of("consumed_parts_count").cast("double")).alias("avg_parts"),
        F.avg(of("duration_days")).alias("avg_duration"),
        F.coalesce(F.sum(of("cost_variance")), F.lit(0)).cast("decimal(38,2)")
        .alias("total_cost_variance"))
    return agg.select(
        "checks", pct("checks", "_all").alias("share_pct"),
        "avg_accuracy", (F.col("avg_accuracy") - 100.0).alias("accuracy_gap"),
        "with_consumption", pct("with_consumption", "checks").alias("with_consumption_pct"),
        "with_planned", pct("with_planned", "checks").alias("with_planned_pct"),
        "avg_cost", "avg_parts", "avg_duration", "total_cost_variance",
        F.abs("total_cost_variance").cast("decimal(38,2)").alias("abs_cost_variance"),
        F.when(F.col("total_cost_variance") > 0, F.lit("Over")).otherwise(F.lit("Under"))
        .alias("variance_direction"))


def check_counts(master: DataFrame, ac_typ: str = ALL, check_type: str = ALL,
                 station: str = ALL) -> DataFrame:
    """Checks per aircraft type and per check type, largest first."""
    checks = filter_checks(master, ac_typ, check_type, station)
    pairs = checks.select(F.explode(F.array(
        F.struct(F.lit("ac_typ").alias("dimension"), F.col("ac_typ").alias("value")),
        F.struct(F.lit("check_type").alias("dimension"), F.col("check_type").alias("value"))))
        .alias("d")).select("d.*")
    counts = (pairs.filter(F.col("value").isNotNull())
              .groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("checks")))
    w = Window.partitionBy("dimension").orderBy(F.desc("checks"), F.asc("value"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def checks_per_month(master: DataFrame, ac_typ: str = ALL, check_type: str = ALL,
                     station: str = ALL) -> DataFrame:
    """Checks per start month; months without checks are absent."""
    return (filter_checks(master, ac_typ, check_type, station)
            .filter(F.col("start_date").isNotNull())
            .groupBy(F.date_format("start_date", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("checks")))


def station_overview(master: DataFrame, ac_typ: str = ALL, check_type: str = ALL,
                     station: str = ALL) -> DataFrame:
    """Per station: checks, mean parts (whole, halves to even), cost, accuracy."""
    stats = (filter_checks(master, ac_typ, check_type, station)
             .groupBy("station")
             .agg(F.count(F.lit(1)).alias("checks"),
                  F.bround(F.avg(F.col("consumed_parts_count").cast("double")), 0).alias("avg_parts"),
                  F.avg(F.col("consumed_cost").cast("double")).alias("avg_cost"),
                  F.avg("planning_accuracy").alias("avg_accuracy")))
    w = Window.orderBy(F.desc("checks"), F.asc("station"))  # one row per station
    return stats.withColumn("rank", F.row_number().over(w).cast("int"))


def data_availability(master: DataFrame, ac_typ: str = ALL, check_type: str = ALL,
                      station: str = ALL) -> DataFrame:
    """How many selected checks have utilization, consumption, a plan, all three."""
    hours = F.col("aircraft_hours").isNotNull()
    used = F.col("consumed_parts_count").isNotNull()
    plan = F.col("planned_parts_count").isNotNull()
    agg = filter_checks(master, ac_typ, check_type, station).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(hours).alias("u"), F.count_if(used).alias("c"),
        F.count_if(plan).alias("p"), F.count_if(hours & used & plan).alias("a"))
    rows = agg.select("n", F.explode(F.array(
        F.struct(F.lit("Aircraft Utilization").alias("data_type"), F.col("u").alias("available")),
        F.struct(F.lit("Material Consumption").alias("data_type"), F.col("c").alias("available")),
        F.struct(F.lit("Planned Material").alias("data_type"), F.col("p").alias("available")),
        F.struct(F.lit("Complete Records (All Data)").alias("data_type"),
                 F.col("a").alias("available")))).alias("r"))
    return rows.select("r.data_type", "r.available", pct("r.available", "n").alias("percentage"))


def material_totals(master: DataFrame, ac_typ: str = ALL, check_type: str = ALL,
                    station: str = ALL) -> DataFrame:
    """Consumed and planned material side by side, with exact medians."""
    checks = filter_checks(master, ac_typ, check_type, station)
    sides = checks.select(F.explode(F.array(
        F.struct(F.lit("consumed").alias("side"), F.col("consumed_parts_count").alias("parts"),
                 F.col("consumed_cost").alias("cost")),
        F.struct(F.lit("planned").alias("side"), F.col("planned_parts_count").alias("parts"),
                 F.col("planned_cost").alias("cost")))).alias("s")
    ).select("s.*").filter(F.col("parts").isNotNull())
    checks_total = checks.agg(F.count(F.lit(1))).scalar()
    stats = sides.groupBy("side").agg(
        F.count(F.lit(1)).alias("checks_with_data"),
        F.sum("parts").cast("bigint").alias("total_parts"),
        F.avg(F.col("parts").cast("double")).alias("avg_parts"),
        F.sum("cost").cast("decimal(38,2)").alias("total_cost"),
        F.avg(F.col("cost").cast("double")).alias("avg_cost"))
    medians = (exact_median(sides, "parts", ["side"], "median_parts")
               .join(exact_median(sides, "cost", ["side"], "median_cost"), "side", "full"))
    spark = master.sparkSession
    frame = spark.createDataFrame([("consumed",), ("planned",)], "side string")
    out = (frame.join(stats, "side", "left").join(medians, "side", "left")
           .withColumn("checks_total", checks_total))
    return out.select(
        "side", F.coalesce(F.col("checks_with_data"), F.lit(0)).cast("bigint").alias("checks_with_data"),
        "checks_total", pct(F.coalesce(F.col("checks_with_data"), F.lit(0)), "checks_total")
        .alias("coverage_pct"),
        "total_parts", "avg_parts", "median_parts", "total_cost", "avg_cost", "median_cost")


def variance_summary(master: DataFrame, ac_typ: str = ALL, check_type: str = ALL,
                     station: str = ALL) -> DataFrame:
    """Mean variances and accuracy over comparable checks, with direction labels."""
    rows = filter_checks(master, ac_typ, check_type, station).filter(_both())
    agg = rows.agg(F.count(F.lit(1)).alias("comparable_checks"),
                   F.avg(F.col("parts_variance").cast("double")).alias("avg_parts_variance"),
                   F.avg(F.col("cost_variance").cast("double")).alias("avg_cost_variance"),
                   F.avg("planning_accuracy").alias("avg_accuracy"))
    pv, cv = F.col("avg_parts_variance"), F.col("avg_cost_variance")
    return agg.select(
        "comparable_checks", "avg_parts_variance",
        F.when(pv.isNull(), None).when(pv < 0, F.lit("Under planned"))
        .otherwise(F.lit("Over planned")).alias("parts_direction"),
        "avg_cost_variance",
        F.when(cv.isNull(), None).when(cv < 0, F.lit("Under budget"))
        .otherwise(F.lit("Over budget")).alias("cost_direction"),
        "avg_accuracy", (F.col("avg_accuracy") - 100.0).alias("accuracy_gap"))


def accuracy_histogram(master: DataFrame, ac_typ: str = ALL, check_type: str = ALL,
                       station: str = ALL, bins: int = 20) -> DataFrame:
    """Planning accuracy of the selected checks in equal-width bins."""
    return equal_width_histogram(filter_checks(master, ac_typ, check_type, station),
                                 "planning_accuracy", bins)


def parts_variance_histogram(master: DataFrame, ac_typ: str = ALL, check_type: str = ALL,
                             station: str = ALL, bins: int = 20) -> DataFrame:
    """Parts variance of comparable checks in equal-width bins."""
    rows = filter_checks(master, ac_typ, check_type, station).filter(_both())
    return equal_width_histogram(rows, "parts_variance", bins)


def check_type_categories(workpacks: DataFrame) -> DataFrame:
    """Each distinct check type, null included, with its category and visit count."""
    return (workpacks.groupBy("check_type").agg(F.count(F.lit(1)).alias("workpacks"))
            .select("check_type", check_type_category("check_type").alias("category"),
                    "workpacks"))


def report_labels(master: DataFrame) -> DataFrame:
    """Compact display labels of each visit's costs, parts and accuracy."""
    return master.select("wpno_i",
                         compact_currency("consumed_cost").alias("consumed_cost_label"),
                         compact_currency("planned_cost").alias("planned_cost_label"),
                         compact_number("consumed_parts_count").alias("parts_label"),
                         percent_label("planning_accuracy").alias("accuracy_label"))


def _sql():
    from hangarflow.operators.master import LABEL_SQL, with_checks

    both = "consumed_parts_count IS NOT NULL AND planned_parts_count IS NOT NULL"
    hist = """
, v AS ({values}),
s AS (SELECT min(x) AS lo, max(x) AS hi FROM v HAVING count(*) > 0),
b AS (SELECT CASE WHEN s.hi > s.lo THEN least({n} - 1, floor({n} * (v.x - s.lo) / (s.hi - s.lo)))
                  ELSE 0 END AS bin FROM v, s),
g AS (SELECT s.lo, s.hi, g.generate_series AS bin
      FROM s, generate_series(0, CASE WHEN s.hi > s.lo THEN {n} - 1 ELSE 0 END) g)
SELECT CAST(g.bin AS INTEGER) AS bin, g.lo + g.bin * (g.hi - g.lo) / {n} AS bin_lo,
       g.lo + (g.bin + 1) * (g.hi - g.lo) / {n} AS bin_hi,
       (SELECT count(*) FROM b WHERE b.bin = g.bin) AS count
FROM g"""
    return {
        "filter_checks": with_checks(
            "SELECT wpno_i, ac_typ, check_type, station, planning_accuracy, consumed_cost, "
            "planned_cost FROM checks"),
        "check_labels": f"SELECT wpno_i, {LABEL_SQL} AS label FROM workpacks w",
        "comparable_checks": with_checks(f"""
SELECT c.wpno_i, {LABEL_SQL} AS label,
       (SELECT count(*) FROM checks WHERE {both}) AS comparable_total,
       (SELECT count(*) FROM checks) AS checks_total
FROM checks c JOIN workpacks w ON w.wpno_i = c.wpno_i
WHERE c.consumed_parts_count IS NOT NULL AND c.planned_parts_count IS NOT NULL"""),
        "check_scorecard": with_checks(f"""
, x AS (
  SELECT c.*, {LABEL_SQL} AS label,
         CASE WHEN c.consumed_parts_count IS NOT NULL AND c.planned_parts_count IS NOT NULL
              THEN 'both' WHEN c.planned_parts_count IS NOT NULL THEN 'planned only'
              WHEN c.consumed_parts_count IS NOT NULL THEN 'consumed only' ELSE 'neither' END
             AS coverage,
         CASE WHEN c.planned_cost > 0 THEN c.cost_variance::DOUBLE / c.planned_cost * 100
              ELSE 0 END AS pct
  FROM checks c JOIN workpacks w ON w.wpno_i = c.wpno_i)
SELECT wpno_i, label, ac_registr, ac_typ, station, check_type, start_date, duration_days,
       aircraft_hours, aircraft_cycles, coverage, planned_parts_count, consumed_parts_count,
       parts_variance, planned_cost, consumed_cost, cost_variance, planning_accuracy,
       CASE WHEN coverage <> 'both' THEN NULL WHEN planning_accuracy >= 80 THEN 'green'
            WHEN planning_accuracy >= 60 THEN 'orange' ELSE 'red' END AS accuracy_band,
       CASE WHEN coverage = 'both' THEN pct END AS cost_variance_pct,
       CASE WHEN coverage <> 'both' THEN NULL WHEN abs(pct) < 10 THEN 'green'
            WHEN abs(pct) < 20 THEN 'orange' ELSE 'red' END AS cost_band
FROM x"""),
        "plan_vs_actual_long": with_checks(f"""
, c AS (SELECT * FROM checks WHERE {both})
SELECT wpno_i, 'Parts Count' AS category, 'Planned' AS type, planned_parts_count::DOUBLE AS value FROM c
UNION ALL SELECT wpno_i, 'Parts Count', 'Consumed', consumed_parts_count::DOUBLE FROM c
UNION ALL SELECT wpno_i, 'Total Cost', 'Planned', planned_cost::DOUBLE FROM c
UNION ALL SELECT wpno_i, 'Total Cost', 'Consumed', consumed_cost::DOUBLE FROM c"""),
        "data_completeness": with_checks("""
SELECT count(*) AS total_workpacks, count(*) FILTER (WHERE is_c_check = 1) AS c_checks,
       CASE WHEN count(*) > 0 THEN count(aircraft_hours) * 100.0 / count(*) END AS with_utilization_pct,
       CASE WHEN count(*) > 0 THEN count(consumed_parts_count) * 100.0 / count(*) END AS with_consumption_pct,
       CASE WHEN count(*) > 0 THEN count(planned_parts_count) * 100.0 / count(*) END AS with_planned_pct,
       count(*) FILTER (WHERE is_c_check = 1 AND consumed_parts_count IS NOT NULL) AS c_checks_with_consumption,
       count(*) FILTER (WHERE is_c_check = 1 AND planned_parts_count IS NOT NULL) AS c_checks_with_planned
FROM master"""),
        "overview_kpis": with_checks("""
, a AS (
  SELECT count(*) AS checks, avg(planning_accuracy) AS avg_accuracy,
         count(consumed_parts_count) AS with_consumption, count(planned_parts_count) AS with_planned,
         avg(consumed_cost::DOUBLE) AS avg_cost, avg(consumed_parts_count::DOUBLE) AS avg_parts,
         avg(duration_days) AS avg_duration, coalesce(sum(cost_variance), 0) AS tcv
  FROM checks)
SELECT checks, CASE WHEN (SELECT count(*) FROM checks) > 0
                    THEN checks * 100.0 / (SELECT count(*) FROM checks) END AS share_pct,
       avg_accuracy, avg_accuracy - 100 AS accuracy_gap,
       with_consumption, CASE WHEN checks > 0 THEN with_consumption * 100.0 / checks END AS with_consumption_pct,
       with_planned, CASE WHEN checks > 0 THEN with_planned * 100.0 / checks END AS with_planned_pct,
       avg_cost, avg_parts, avg_duration, tcv AS total_cost_variance, abs(tcv) AS abs_cost_variance,
       CASE WHEN tcv > 0 THEN 'Over' ELSE 'Under' END AS variance_direction
FROM a"""),
        "check_counts": with_checks("""
, p AS (SELECT 'ac_typ' AS dimension, ac_typ AS value FROM checks WHERE ac_typ IS NOT NULL
        UNION ALL SELECT 'check_type', check_type FROM checks WHERE check_type IS NOT NULL),
c AS (SELECT dimension, value, count(*) AS checks FROM p GROUP BY ALL)
SELECT dimension, value, checks,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY checks DESC, value) AS INTEGER) AS rank
FROM c"""),
        "checks_per_month": with_checks("""
SELECT strftime(start_date, '%Y-%m') AS month, count(*) AS checks
FROM checks WHERE start_date IS NOT NULL GROUP BY 1"""),
        "station_overview": with_checks("""
, s AS (SELECT station, count(*) AS checks, round_even(avg(consumed_parts_count::DOUBLE), 0) AS avg_parts,
               avg(consumed_cost::DOUBLE) AS avg_cost, avg(planning_accuracy) AS avg_accuracy
        FROM checks GROUP BY station)
SELECT *, CAST(row_number() OVER (ORDER BY checks DESC, station) AS INTEGER) AS rank FROM s
"""),
        "data_availability": with_checks("""
, a AS (SELECT count(*) AS n, count(aircraft_hours) AS u, count(consumed_parts_count) AS c,
               count(planned_parts_count) AS p,
               count(*) FILTER (WHERE aircraft_hours IS NOT NULL AND consumed_parts_count IS NOT NULL
                                AND planned_parts_count IS NOT NULL) AS al FROM checks)
SELECT 'Aircraft Utilization' AS data_type, u AS available,
       CASE WHEN n > 0 THEN u * 100.0 / n END AS percentage FROM a
UNION ALL SELECT 'Material Consumption', c, CASE WHEN n > 0 THEN c * 100.0 / n END FROM a
UNION ALL SELECT 'Planned Material', p, CASE WHEN n > 0 THEN p * 100.0 / n END FROM a
UNION ALL SELECT 'Complete Records (All Data)', al, CASE WHEN n > 0 THEN al * 100.0 / n END FROM a
"""),
        "material_totals": with_checks("""
, s AS (SELECT 'consumed' AS side, consumed_parts_count AS parts, consumed_cost AS cost
        FROM checks WHERE consumed_parts_count IS NOT NULL
        UNION ALL SELECT 'planned', planned_parts_count, planned_cost
        FROM checks WHERE planned_parts_count IS NOT NULL),
sides AS (SELECT 'consumed' AS side UNION ALL SELECT 'planned'),
t AS (SELECT count(*) AS n FROM checks)
SELECT sides.side, count(s.parts) AS checks_with_data, t.n AS checks_total,
       CASE WHEN t.n > 0 THEN count(s.parts) * 100.0 / t.n END AS coverage_pct,
       sum(s.parts) AS total_parts, avg(s.parts::DOUBLE) AS avg_parts,
       median(s.parts::DOUBLE) AS median_parts, sum(s.cost) AS total_cost,
       avg(s.cost::DOUBLE) AS avg_cost, median(s.cost::DOUBLE) AS median_cost
FROM sides LEFT JOIN s ON s.side = sides.side, t
GROUP BY sides.side, t.n"""),
        "variance_summary": with_checks(f"""
, a AS (SELECT count(*) AS n, avg(parts_variance::DOUBLE) AS pv, avg(cost_variance::DOUBLE) AS cv,
               avg(planning_accuracy) AS acc FROM checks WHERE {both})
SELECT n AS comparable_checks, pv AS avg_parts_variance,
       CASE WHEN pv IS NULL THEN NULL WHEN pv < 0 THEN 'Under planned' ELSE 'Over planned' END
           AS parts_direction,
       cv AS avg_cost_variance,
       CASE WHEN cv IS NULL THEN NULL WHEN cv < 0 THEN 'Under budget' ELSE 'Over budget' END
           AS cost_direction,
       acc AS avg_accuracy, acc - 100 AS accuracy_gap
FROM a"""),
        "accuracy_histogram": with_checks(hist.format(
            values="SELECT planning_accuracy AS x FROM checks WHERE planning_accuracy IS NOT NULL",
            n=20)),
        "parts_variance_histogram": with_checks(hist.format(
            values=f"SELECT parts_variance::DOUBLE AS x FROM checks WHERE {both}", n=20)),
        "check_type_categories": """
SELECT check_type,
       CASE WHEN check_type IS NULL THEN 'Unknown'
            WHEN contains(check_type, '6') OR contains(check_type, '72') THEN '6-year'
            WHEN contains(check_type, '4') THEN '4-year'
            WHEN contains(check_type, '2') THEN '2-year' ELSE 'Other' END AS category,
       count(*) AS workpacks
FROM workpacks GROUP BY check_type""",
    }


#: Equivalent SQL (DuckDB) of the overview reports, by report name.
OVERVIEW_SQL = _sql()


def _more_sql():
    from hangarflow.operators.master import with_checks
    from hangarflow.operators.reconcile import RECONCILE_SQL

    def compact(v: str, prefix: str) -> str:
        a = f"abs({v})"
        return (f"CASE WHEN {v} IS NULL THEN 'N/A' ELSE (CASE WHEN {v} < 0 THEN '-' ELSE '' END) || '{prefix}' || "
                f"CASE WHEN {a} >= 1000000 THEN format('{{:.1f}}', {a} / 1e6) || 'M' "
                f"WHEN {a} >= 10000 THEN format('{{:.0f}}', {a} / 1e3) || 'K' "
                f"WHEN {a} >= 1000 THEN format('{{:.1f}}', {a} / 1e3) || 'K' "
                f"ELSE format('{{:,.0f}}', {a}) END END")

    return {
        "report_labels": with_checks(f"""
SELECT wpno_i, {compact('consumed_cost::DOUBLE', '€')} AS consumed_cost_label,
       {compact('planned_cost::DOUBLE', '€')} AS planned_cost_label,
       {compact('consumed_parts_count::DOUBLE', '')} AS parts_label,
       CASE WHEN planning_accuracy IS NULL THEN 'N/A'
            ELSE format('{{:.1f}}', planning_accuracy) || '%' END AS accuracy_label
FROM master"""),
        "filter_domains": with_checks(f"""
, recon AS (SELECT * FROM ({RECONCILE_SQL['reconcile_parts']})),
d AS (SELECT DISTINCT 'ac_typ' AS dimension, ac_typ AS value FROM checks
      UNION SELECT DISTINCT 'check_type', check_type FROM checks
      UNION SELECT DISTINCT 'station', station FROM checks
      UNION SELECT DISTINCT 'ac_registr', ac_registr FROM checks
      UNION SELECT DISTINCT 'category', category FROM recon)
SELECT dimension, value,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY value) AS INTEGER) AS position
FROM d WHERE value IS NOT NULL"""),
    }


OVERVIEW_SQL.update(_more_sql())

"""Reports per aircraft type and per aircraft."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hangarflow.functions.columns import pct
from hangarflow.operators.ranking import top_k
from hangarflow.sources.tables import issued_lines

#: Hours and cycles assumed for a forecast request when the aircraft's latest
#: check has none.
DEFAULT_HOURS = 10000.0
DEFAULT_CYCLES = 5000.0


def _checks(master: DataFrame) -> DataFrame:
    return master.filter((F.col("is_c_check") == 1) & F.col("ac_typ").isNotNull())


def _type_means() -> list[Column]:
    def avg(c):
        return F.avg(F.col(c).cast("double"))

    return [avg("aircraft_hours").alias("avg_hours"), avg("aircraft_cycles").alias("avg_cycles"),
            avg("consumed_cost").alias("avg_cost"), avg("consumed_parts_count").alias("avg_parts"),
            avg("duration_days").alias("avg_duration"), avg("planning_accuracy").alias("avg_accuracy")]


def aircraft_type_summary(master: DataFrame) -> DataFrame:
    """Per aircraft type: checks, consumption coverage and six means."""
    stats = _checks(master).groupBy("ac_typ").agg(
        F.count(F.lit(1)).alias("checks"),
        F.count("consumed_parts_count").alias("with_consumption"),
        *_type_means())
    return stats.select("ac_typ", "checks", "with_consumption",
                        pct("with_consumption", "checks").alias("with_consumption_pct"),
                        "avg_hours", "avg_cycles", "avg_cost", "avg_parts", "avg_duration",
                        "avg_accuracy")


def aircraft_type_comparison(master: DataFrame) -> DataFrame:
    """All types side by side, by check count."""
    stats = _checks(master).groupBy("ac_typ").agg(F.count(F.lit(1)).alias("checks"), *_type_means())
    w = Window.orderBy(F.desc("checks"), F.asc("ac_typ"))  # one row per aircraft type
    return stats.withColumn("rank", F.row_number().over(w).cast("int"))


def _pearson(x: Column, y: Column) -> Column:
    sx, sy = F.stddev_samp(x), F.stddev_samp(y)
    return F.when((sx > 0) & (sy > 0), F.covar_samp(x, y) / (sx * sy))


def _strength(r: Column) -> Column:
    return (F.when(F.abs(r) > 0.5, F.lit("Strong")).when(F.abs(r) > 0.3, F.lit("Moderate"))
            .otherwise(F.lit("Weak")))


def _correlation_rows(master: DataFrame) -> DataFrame:
    return _checks(master).filter(F.col("aircraft_hours").isNotNull()
                                  & F.col("consumed_parts_count").isNotNull())


def utilization_correlation(master: DataFrame, min_rows: int = 6) -> DataFrame:
    """Pearson r of hours and of cycles with parts consumed, per aircraft type."""
    rows = _correlation_rows(master)
    y = F.col("consumed_parts_count").cast("double")
    cyc = F.col("aircraft_cycles")
    stats = rows.groupBy("ac_typ").agg(
        F.count(F.lit(1)).alias("n_rows"),
        _pearson(F.col("aircraft_hours"), y).alias("r_hours"),
        _pearson(cyc, F.when(cyc.isNotNull(), y)).alias("r_cycles"))
    return (stats.filter(F.col("n_rows") >= min_rows)
            .select("ac_typ", "n_rows", "r_hours", _strength(F.col("r_hours")).alias("strength_hours"),
                    "r_cycles", _strength(F.col("r_cycles")).alias("strength_cycles")))


def utilization_trendline(master: DataFrame, min_rows: int = 6) -> DataFrame:
    """Least-squares line of parts on hours and on cycles, per aircraft type."""
    rows = _correlation_rows(master)
    types = rows.groupBy("ac_typ").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_rows)
    long = (rows.join(types.select("ac_typ"), "ac_typ", "left_semi")
            .select("ac_typ", F.col("consumed_parts_count").cast("double").alias("y"),
                    F.explode(F.array(
                        F.struct(F.lit("aircraft_hours").alias("x"),
                                 F.col("aircraft_hours").alias("xv")),
                        F.struct(F.lit("aircraft_cycles").alias("x"),
                                 F.col("aircraft_cycles").alias("xv")))).alias("p"))
            .select("ac_typ", "y", "p.x", "p.xv")
            .filter(F.col("xv").isNotNull()))
    xv, y = F.col("xv"), F.col("y")
    stats = long.groupBy("ac_typ", "x").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.covar_pop(xv, y).alias("_cxy"), F.var_pop(xv).alias("_vx"),
        F.avg(xv).alias("_mx"), F.avg(y).alias("_my"), _pearson(xv, y).alias("_r"))
    # two rows per type, even when one x has no values
    frame = types.select("ac_typ", F.explode(F.array(F.lit("aircraft_hours"),
                                                     F.lit("aircraft_cycles"))).alias("x"))
    stats = (frame.join(stats, ["ac_typ", "x"], "left")
             .withColumn("n_points", F.coalesce(F.col("n_points"), F.lit(0)).cast("bigint")))
    ok = (F.col("n_points") >= 2) & (F.col("_vx") > 0)
    slope = F.when(ok, F.col("_cxy") / F.col("_vx"))
    return stats.select("ac_typ", "x", "n_points", slope.alias("slope"),
                        F.when(ok, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
                        F.when(ok, F.col("_r") * F.col("_r")).alias("r2"))


def latest_aircraft_state(master: DataFrame) -> DataFrame:
    """Each aircraft's type, hours and cycles from its most recent check."""
    checks = master.filter((F.col("is_c_check") == 1) & F.col("ac_registr").isNotNull())
    latest = F.struct(F.col("start_date").isNotNull(), F.col("start_date"), -F.col("wpno_i"))
    state = checks.groupBy("ac_registr").agg(F.max_by(
        F.struct("wpno_i", "ac_typ", "station", "is_eol", "aircraft_hours", "aircraft_cycles"),
        latest).alias("s"))
    return state.select(
        "ac_registr", "s.wpno_i", "s.ac_typ",
        "s.station", "s.is_eol",
        F.coalesce(F.col("s.aircraft_hours"), F.lit(DEFAULT_HOURS)).alias("aircraft_hours"),
        F.coalesce(F.col("s.aircraft_cycles"), F.lit(DEFAULT_CYCLES)).alias("aircraft_cycles"))


def issued_lines_by_type(workpacks: DataFrame, kept: DataFrame) -> DataFrame:
    """Issued lines booked to C-checks, with the aircraft type and its line count."""
    checks = workpacks.filter((F.col("is_c_check") == 1) & F.col("ac_typ").isNotNull()) \
        .select("wpno_i", "ac_typ")
    lines = issued_lines(kept).filter(F.col("wpno_i").isNotNull())
    # count per visit first, so the per-type totals come from visit-level rows and
    # the line-level join is on the visit key, never on the few type values
    per_visit = lines.groupBy("wpno_i").agg(F.count(F.lit(1)).alias("_n")).join(checks, "wpno_i")
    per_type = per_visit.groupBy("ac_typ").agg(F.sum("_n").alias("lines_of_type"))
    typed_checks = checks.join(per_type, "ac_typ")
    return (lines.join(typed_checks, "wpno_i")
            .select("ac_typ", "movement_id", "wpno_i", "partno", "ata_chapter",
                    "consumed_qty", "consumed_cost", F.col("lines_of_type").cast("bigint")))


def top_parts_by_type(workpacks: DataFrame, kept: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequently issued (part, ATA chapter) pairs per aircraft type."""
    checks = workpacks.filter((F.col("is_c_check") == 1) & F.col("ac_typ").isNotNull()) \
        .select("wpno_i", "ac_typ")
    lines = (issued_lines(kept)
             .filter(F.col("wpno_i").isNotNull() & F.col("partno").isNotNull()
                     & F.col("ata_chapter").isNotNull())
             .join(checks, "wpno_i"))
    groups = lines.groupBy("ac_typ", "partno", "ata_chapter").agg(
        F.count(F.lit(1)).alias("frequency"),
        F.sum("consumed_qty").cast("decimal(28,3)").alias("total_qty"),
        F.coalesce(F.sum("consumed_cost"), F.lit(0)).cast("decimal(28,2)").alias("total_cost"))
    return top_k(groups, ["ac_typ"], [F.desc("frequency"), F.asc("partno"), F.asc("ata_chapter")], k)


def _sql():
    from hangarflow.operators.master import with_checks
    from hangarflow.sources.tables import KEPT_LINES_SQL

    means = """avg(aircraft_hours) AS avg_hours, avg(aircraft_cycles) AS avg_cycles,
       avg(consumed_cost::DOUBLE) AS avg_cost, avg(consumed_parts_count::DOUBLE) AS avg_parts,
       avg(duration_days) AS avg_duration, avg(planning_accuracy) AS avg_accuracy"""
    rows = """
, r AS (SELECT ac_typ, aircraft_hours AS h, aircraft_cycles AS c, consumed_parts_count::DOUBLE AS y
        FROM checks WHERE ac_typ IS NOT NULL AND aircraft_hours IS NOT NULL
          AND consumed_parts_count IS NOT NULL),
ty AS (SELECT ac_typ FROM r GROUP BY ac_typ HAVING count(*) >= 6)"""

    def pearson(x, y):
        return (f"CASE WHEN stddev_samp({x}) > 0 AND stddev_samp({y}) > 0 "
                f"THEN covar_samp({x}, {y}) / (stddev_samp({x}) * stddev_samp({y})) END")

    def strength(r):
        return (f"CASE WHEN abs({r}) > 0.5 THEN 'Strong' WHEN abs({r}) > 0.3 THEN 'Moderate' "
                f"ELSE 'Weak' END")

    issued = f"""
SELECT movement_id, wpno_i, partno, abs(qty) AS consumed_qty, average_price AS consumed_cost,
       del_date, station, ata_chapter, material_category
FROM ({KEPT_LINES_SQL}) WHERE qty < 0"""
    by_type = f"""
WITH l AS (SELECT i.*, w.ac_typ FROM ({issued}) i
           JOIN workpacks w ON w.wpno_i = i.wpno_i AND w.is_c_check = 1 AND w.ac_typ IS NOT NULL)"""
    return {
        "aircraft_type_summary": with_checks(f"""
SELECT ac_typ, count(*) AS checks, count(consumed_parts_count) AS with_consumption,
       count(consumed_parts_count) * 100.0 / count(*) AS with_consumption_pct, {means}
FROM checks WHERE ac_typ IS NOT NULL GROUP BY ac_typ"""),
        "aircraft_type_comparison": with_checks(f"""
, s AS (SELECT ac_typ, count(*) AS checks, {means} FROM checks WHERE ac_typ IS NOT NULL GROUP BY ac_typ)
SELECT *, CAST(row_number() OVER (ORDER BY checks DESC, ac_typ) AS INTEGER) AS rank FROM s"""),
        "utilization_correlation": with_checks(rows + f"""
, s AS (SELECT ac_typ, count(*) AS n_rows, {pearson('h', 'y')} AS r_hours,
               {pearson('c', 'CASE WHEN c IS NOT NULL THEN y END')} AS r_cycles
        FROM r WHERE ac_typ IN (SELECT ac_typ FROM ty) GROUP BY ac_typ)
SELECT ac_typ, n_rows, r_hours, {strength('r_hours')} AS strength_hours,
       r_cycles, {strength('r_cycles')} AS strength_cycles FROM s"""),
        "utilization_trendline": with_checks(rows + f"""
, l AS (SELECT ac_typ, 'aircraft_hours' AS x, h AS xv, y FROM r
        UNION ALL SELECT ac_typ, 'aircraft_cycles', c, y FROM r),
a AS (SELECT ac_typ, x, count(*) AS n_points, covar_pop(xv, y) AS cxy, var_pop(xv) AS vx,
             avg(xv) AS mx, avg(y) AS my, {pearson('xv', 'y')} AS rr
      FROM l WHERE xv IS NOT NULL AND ac_typ IN (SELECT ac_typ FROM ty) GROUP BY ac_typ, x),
s AS (SELECT ty.ac_typ, xs.x, coalesce(a.n_points, 0) AS n_points, a.cxy, a.vx, a.mx, a.my, a.rr
      FROM ty CROSS JOIN (VALUES ('aircraft_hours'), ('aircraft_cycles')) xs(x)
      LEFT JOIN a ON a.ac_typ = ty.ac_typ AND a.x = xs.x)
SELECT ac_typ, x, n_points,
       CASE WHEN n_points >= 2 AND vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN n_points >= 2 AND vx > 0 THEN my - cxy / vx * mx END AS intercept,
       CASE WHEN n_points >= 2 AND vx > 0 THEN rr * rr END AS r2
FROM s"""),
        "latest_aircraft_state": with_checks("""
, l AS (SELECT *, row_number() OVER (PARTITION BY ac_registr
                                     ORDER BY start_date DESC NULLS LAST, wpno_i) AS rn
        FROM checks WHERE ac_registr IS NOT NULL)
SELECT ac_registr, wpno_i, ac_typ, station, is_eol,
       coalesce(aircraft_hours, 10000.0) AS aircraft_hours,
       coalesce(aircraft_cycles, 5000.0) AS aircraft_cycles
FROM l WHERE rn = 1"""),
        "issued_lines": issued,
        "issued_lines_by_type": by_type + """
SELECT ac_typ, movement_id, wpno_i, partno, ata_chapter, consumed_qty, consumed_cost,
       count(*) OVER (PARTITION BY ac_typ) AS lines_of_type
FROM l""",
        "top_parts_by_type": by_type + """,
g AS (SELECT ac_typ, partno, ata_chapter, count(*) AS frequency, sum(consumed_qty) AS total_qty,
             coalesce(sum(consumed_cost), 0) AS total_cost
      FROM l WHERE partno IS NOT NULL AND ata_chapter IS NOT NULL GROUP BY ALL),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY ac_typ
                                        ORDER BY frequency DESC, partno, ata_chapter) AS INTEGER) AS rank
      FROM g)
SELECT * FROM k WHERE rank <= 10""",
    }


#: Equivalent SQL (DuckDB) of the aircraft reports, by report name.
AIRCRAFT_SQL = _sql()

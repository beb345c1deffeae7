"""Line lists of each C-check: planned lines and issued lines, costliest first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangarflow.operators.ranking import number_within_groups, top_k
from hangarflow.sources.tables import issued_lines

def _plan_order():
    return [F.desc_nulls_last("average_price"), F.asc("plan_line_id")]


def _issue_order():
    return [F.desc_nulls_last("consumed_cost"), F.asc("movement_id")]


def _check_keys(workpacks: DataFrame) -> DataFrame:
    return workpacks.filter(F.col("is_c_check") == 1).select("wpno_i")


def _with_line_count(rows: DataFrame) -> DataFrame:
    counts = rows.groupBy("wpno_i").agg(F.count(F.lit(1)).alias("lines"))
    return rows.join(counts, "wpno_i")


def _check_plan_lines(workpacks: DataFrame, planned: DataFrame) -> DataFrame:
    return planned.filter(F.col("wpno_i").isNotNull()).join(_check_keys(workpacks), "wpno_i", "left_semi")


def _check_issued_lines(workpacks: DataFrame, kept: DataFrame) -> DataFrame:
    return (issued_lines(kept).filter(F.col("wpno_i").isNotNull())
            .join(_check_keys(workpacks), "wpno_i", "left_semi"))


def planned_material_list(workpacks: DataFrame, planned: DataFrame) -> DataFrame:
    """Every planned line of each C-check, ranked by line cost."""
    rows = _with_line_count(_check_plan_lines(workpacks, planned))
    ranked = number_within_groups(rows, ["wpno_i"], _plan_order())
    return ranked.select("wpno_i", "rank", "plan_line_id", "partno", "description", "qty",
                         "confirmed_qty", "average_price", "lines")


def consumed_material_list(workpacks: DataFrame, kept: DataFrame) -> DataFrame:
    """Every issued line booked to each C-check, ranked by line cost."""
    rows = _with_line_count(_check_issued_lines(workpacks, kept))
    ranked = number_within_groups(rows, ["wpno_i"], _issue_order())
    return ranked.select("wpno_i", "rank", "movement_id", "partno", "consumed_qty",
                         "consumed_cost", "del_date", "ata_chapter", "lines")


def top_planned_lines(workpacks: DataFrame, planned: DataFrame, k: int = 10) -> DataFrame:
    """The k costliest planned lines of each C-check."""
    ranked = top_k(_check_plan_lines(workpacks, planned), ["wpno_i"], _plan_order(), k)
    return ranked.select("wpno_i", "rank", "plan_line_id", "partno", "average_price")


def top_consumed_lines(workpacks: DataFrame, kept: DataFrame, k: int = 10) -> DataFrame:
    """The k costliest issued lines booked to each C-check."""
    ranked = top_k(_check_issued_lines(workpacks, kept), ["wpno_i"], _issue_order(), k)
    return ranked.select("wpno_i", "rank", "movement_id", "partno", "consumed_cost")


def _sql():
    from hangarflow.sources.tables import KEPT_LINES_SQL

    checks = "(SELECT wpno_i FROM workpacks WHERE is_c_check = 1)"
    plan = f"""
SELECT wpno_i, CAST(row_number() OVER (PARTITION BY wpno_i
                                       ORDER BY average_price DESC NULLS LAST, plan_line_id)
                    AS INTEGER) AS rank,
       plan_line_id, partno, description, qty, confirmed_qty, average_price,
       count(*) OVER (PARTITION BY wpno_i) AS lines
FROM planned_material WHERE wpno_i IN {checks}"""
    used = f"""
SELECT wpno_i, CAST(row_number() OVER (PARTITION BY wpno_i
                                       ORDER BY average_price DESC NULLS LAST, movement_id)
                    AS INTEGER) AS rank,
       movement_id, partno, abs(qty) AS consumed_qty, average_price AS consumed_cost, del_date,
       ata_chapter, count(*) OVER (PARTITION BY wpno_i) AS lines
FROM ({KEPT_LINES_SQL}) WHERE qty < 0 AND wpno_i IN {checks}"""
    return {
        "planned_material_list": plan,
        "consumed_material_list": used,
        "top_planned_lines": f"SELECT wpno_i, rank, plan_line_id, partno, average_price FROM ({plan}) "
                             "WHERE rank <= 10",
        "top_consumed_lines": f"SELECT wpno_i, rank, movement_id, partno, consumed_cost FROM ({used}) "
                              "WHERE rank <= 10",
    }


#: Equivalent SQL (DuckDB) of the line lists, by name.
LINE_LISTS_SQL = _sql()

"""Rows that break the rules of the input tables: counted, and set aside with the rules they break."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hangarflow.functions.columns import pct
from hangarflow.sources.ingest import REQUIRED, ROLE_TABLES

MISSING, REPEATED = "missing value", "repeated row"
UNKNOWN, BACKWARDS, FALLING = "unknown visit", "ends before start", "falling hours"

#: Rules that hold for each table.
RULES = {
    "workpacks": [MISSING, REPEATED, BACKWARDS],
    "utilization": [MISSING, REPEATED, FALLING],
    "consumption": [MISSING, REPEATED, UNKNOWN],
    "planned_material": [MISSING, REPEATED, UNKNOWN],
}


def _hours_before(readings: DataFrame) -> DataFrame:
    """The greatest hours of the latest earlier date that has any, for each aircraft and date."""
    dates = readings.filter("ac_registr is not null and date is not null").groupBy("ac_registr", "date").agg(F.max("tah").alias("most"))
    earlier = Window.partitionBy("ac_registr").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    return dates.select("ac_registr", "date", F.last("most", ignorenulls=True).over(earlier).alias("hours_before"))


def _own_rule(table: str, rows: DataFrame, workpacks: DataFrame) -> tuple[DataFrame, Column]:
    """The rows with what the table's own rule needs, and whether they break it."""
    if table == "workpacks":
        return rows, F.col("end_date") < F.col("start_date")
    if table == "utilization":
        return rows.join(_hours_before(rows), ["ac_registr", "date"], "left"), F.col("tah") < F.col("hours_before")
    known = workpacks.select("wpno_i").filter("wpno_i is not null").distinct().withColumn("known", F.lit(True))
    return rows.join(known, "wpno_i", "left"), F.col("wpno_i").isNotNull() & F.col("known").isNull()


def broken_rows(table: str, rows: DataFrame, workpacks: DataFrame) -> DataFrame:
    """Rows of a table that break rules, with the ``rules`` broken.

    Equal rows are written once, with their number in ``copies``.  Copies beyond the first
    have a row of their own, as only these break the rule on repeated rows.
    """
    columns = rows.columns
    required = REQUIRED[next(role for role, name in ROLE_TABLES.items() if name == table)]
    missing = reduce(Column.__or__, [F.col(c).isNull() for c in required])
    found, own = _own_rule(table, rows.groupBy(*columns).agg(F.count("*").alias("copies")), workpacks)
    rules = F.array_compact(F.array(F.when(missing, MISSING), F.when(own, RULES[table][-1])))
    first = F.struct(F.lit(1).cast("long").alias("copies"), rules.alias("rules"))
    others = F.struct((F.col("copies") - 1).alias("copies"), F.array_append(rules, F.lit(REPEATED)).alias("rules"))
    return (found.select(*columns, F.explode(F.array(first, others)).alias("judged")).select(*columns, "judged.*")
            .filter((F.col("copies") > 0) & (F.size("rules") > 0)))


def check_data_quality(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the rows that break rules to ``out_dir/<table>`` and count them for each table and rule."""
    counts, sizes = [], []
    for table in RULES:
        broken_rows(table, tables[table], tables["workpacks"]).write.parquet(f"{out_dir}/{table}")
        counts.append(spark.read.parquet(f"{out_dir}/{table}").select(F.lit(table).alias("table_name"), F.explode("rules").alias("rule"), "copies"))
        sizes.append(tables[table].agg(F.count("*").alias("rows")).select(F.lit(table).alias("table_name"), "rows"))
    violations = reduce(DataFrame.unionByName, counts).groupBy("table_name", "rule").agg(F.sum("copies").alias("violations"))
    listed = spark.createDataFrame([(table, rule) for table, rules in RULES.items() for rule in rules], "table_name string, rule string")
    return (listed.join(reduce(DataFrame.unionByName, sizes), "table_name").join(violations, ["table_name", "rule"], "left")
            .withColumn("violations", F.coalesce("violations", F.lit(0).cast("long")))
            .select("table_name", "rule", "rows", "violations", pct("violations", "rows").alias("violation_pct")))

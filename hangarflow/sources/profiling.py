"""Profile input tables: counts, types, nulls, samples and value frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangarflow.operators.ranking import number_within_groups, top_k


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: position, type, table row and column counts, nulls.

    All counts come from a single aggregation over the table.
    """
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_n{i}")
                      for i, f in enumerate(fields)])
    rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                              F.lit(i + 1).alias("position"),
                              F.lit(f.dataType.simpleString()).alias("data_type"),
                              F.col(f"_n{i}").alias("nulls"))
                     for i, f in enumerate(fields)])
    return (counts.select(F.col("_rows").alias("rows"), F.explode(rows).alias("c"))
            .select(F.lit(table_name).alias("table_name"), "c.column_name",
                    F.col("c.position").cast("int").alias("position"), "c.data_type",
                    "rows", F.lit(len(fields)).cast("int").alias("columns"),
                    F.col("c.nulls").cast("bigint").alias("nulls")))


def sample_rows(df: DataFrame, table_name: str, n: int = 5) -> DataFrame:
    """Up to n rows of the table as JSON text."""
    return df.limit(n).select(F.lit(table_name).alias("table_name"),
                              F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]))
                              .alias("row_json"))


def value_columns(columns: list[str]) -> list[tuple[str, int | None]]:
    """Columns chosen by name, with the number of top values kept (None = all).

    Names containing 'desc' keep their 10 most frequent values; names containing
    'station' or 'location' keep all values; the first three names containing
    'aircraft', 'type' or 'registration' keep all values.
    """
    chosen: dict[str, int | None] = {}
    for c in columns:
        if "desc" in c.lower():
            chosen[c] = 10
    for c in columns:
        if ("station" in c.lower() or "location" in c.lower()) and c not in chosen:
            chosen[c] = None
    aircraft = [c for c in columns
                if any(w in c.lower() for w in ("aircraft", "type", "registration"))][:3]
    for c in aircraft:
        chosen.setdefault(c, None)
    return [(c, chosen[c]) for c in columns if c in chosen]


def profile_values(df: DataFrame) -> DataFrame:
    """Value frequencies of the columns chosen by name, ranked per column."""
    chosen = value_columns(df.columns)
    if not chosen:
        return df.sparkSession.createDataFrame(
            [], "column_name string, value string, count bigint, rank int")
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
        for c, _ in chosen])).alias("p")).select("p.*").filter(F.col("value").isNotNull())
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    order = [F.desc("count"), F.asc("value")]
    limited = [c for c, k in chosen if k is not None]
    unlimited = [c for c, k in chosen if k is None]
    parts = []
    if limited:
        parts.append(top_k(counts.filter(F.col("column_name").isin(limited)), ["column_name"],
                           order, 10))
    if unlimited:
        parts.append(number_within_groups(counts.filter(F.col("column_name").isin(unlimited)),
                                          ["column_name"], order))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("column_name", "value", "count", "rank")


#: Equivalent SQL (DuckDB) of the value frequencies on the visit table, whose
#: name-chosen columns are description (top 10), station and check_type.
PROFILE_WORKPACK_VALUES_SQL = """
WITH p AS (SELECT 'description' AS column_name, description AS value FROM workpacks
           UNION ALL SELECT 'station', station FROM workpacks
           UNION ALL SELECT 'check_type', check_type FROM workpacks),
c AS (SELECT column_name, value, count(*) AS count FROM p WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS INTEGER)
                AS rank FROM c)
SELECT * FROM r WHERE column_name <> 'description' OR rank <= 10
"""

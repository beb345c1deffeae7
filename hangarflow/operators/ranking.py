"""Ranking within groups, top-k and exact medians that hold up under skew.

``top_k`` is a row_number filter, which Spark plans as a partial top-k before
the shuffle (WindowGroupLimit), so a hot group is cut to k rows per input
partition before any task sees it whole.

``number_within_groups`` numbers every row of its group without putting a group
in one task, and ``exact_median`` finds the middle of the counts of distinct values
by the same running totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hangarflow.session import new_output_dir


def scalar_row(one_row: DataFrame) -> Column:
    """A one-row table as a struct-valued scalar subquery, computed once.

    Fields are read with ``col["name"]``; no join is planned.
    """
    return one_row.select(F.struct(*[F.col(c) for c in one_row.columns]).alias("s")).scalar()


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where null equals null, keeping one copy of each key."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def top_k(df: DataFrame, keys: list[str], order: list[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (ties must be broken)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .filter(F.col(rank_col) <= k)
            .withColumn(rank_col, F.col(rank_col).cast("int")))


def _running_totals(keys: list[str]):
    """Arrow function adding up ``_weight`` within runs of equal keys, as ``_local``.

    Rows arrive sorted by (keys, order) within a partition; totals carry across
    batches of the same partition.
    """
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    def same_as_previous(col: pa.Array) -> np.ndarray:
        a, b = col.slice(1), col.slice(0, len(col) - 1)
        eq = pc.fill_null(pc.equal(a, b), False)
        both_null = pc.and_(pc.is_null(a), pc.is_null(b))
        return np.asarray(pc.or_(eq, both_null).to_numpy(zero_copy_only=False), dtype=bool)

    def run(batches):
        last_key, last_total = None, 0
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                yield batch.append_column("_local", pa.array([], pa.int64()))
                continue
            cols = [batch.column(k) for k in keys]
            starts = np.ones(n, dtype=bool)
            if n > 1:
                same = np.ones(n - 1, dtype=bool)
                for c in cols:
                    same &= same_as_previous(c)
                starts[1:] = ~same
            weights = batch.column("_weight").to_numpy()
            upto = np.cumsum(weights)
            run_start = np.maximum.accumulate(np.where(starts, np.arange(n), 0))
            local = upto - (upto - weights)[run_start]
            if tuple(c[0].as_py() for c in cols) == last_key:
                local[run_start == 0] += last_total
            last_key, last_total = tuple(c[n - 1].as_py() for c in cols), int(local[-1])
            yield batch.append_column("_local", pa.array(local, pa.int64()))

    return run


def _totals_within_groups(df: DataFrame, keys: list[str], order: list[Column], total_col: str) -> DataFrame:
    """Running total of ``_weight`` within each group by ``order``, skew-safe.

    One range shuffle on (keys, order) splits any hot group over several partitions.
    Each sorted partition adds up its rows in one vectorised pass and is saved once as
    Parquet, so every later step sees the same partition bounds.  Only the first group
    of a partition can continue an earlier one, so the table of carried totals has at
    most one row per partition and is broadcast.
    """
    spark = df.sparkSession
    sort_cols = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    ordered = (df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
               .withColumn("_part", F.spark_partition_id()))
    schema = T.StructType(ordered.schema.fields + [T.StructField("_local", T.LongType(), False)])
    folder = new_output_dir(spark, "ranking")
    ordered.mapInArrow(_running_totals(keys), schema).write.parquet(folder)
    saved = spark.read.schema(schema).parquet(folder)
    pieces = saved.groupBy("_part", *keys).agg(F.max("_local").alias("_held"))
    # a partition's own total already includes what its batches carried
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = (pieces.withColumn("_before", F.sum("_held").over(earlier))
             .filter(F.col("_before") > 0).drop("_held"))
    joined = join_on_keys(saved, F.broadcast(carry), ["_part", *keys], "left")
    return (joined.withColumn(total_col, F.col("_local") + F.coalesce(F.col("_before"), F.lit(0)))
            .drop("_local", "_part", "_before", "_weight"))


def number_within_groups(df: DataFrame, keys: list[str], order: list[Column],
                         rank_col: str = "rank") -> DataFrame:
    """Number every row of each group 1..n by ``order`` (ties must be broken)."""
    weighed = df.withColumns({"_weight": F.lit(1).cast("long"), **({} if keys else {"_g": F.lit(0)})})
    numbered = _totals_within_groups(weighed, keys or ["_g"], order, rank_col)
    return numbered.withColumn(rank_col, F.col(rank_col).cast("int")).drop(*([] if keys else ["_g"]))


def exact_median(df: DataFrame, value: str, keys: list[str] | None = None,
                 alias: str | None = None) -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values).

    Works on the count of every distinct value, so values that repeat often weigh no
    more than others.  Nulls are skipped; a group with no values gets no row.
    """
    alias = alias or f"median_{value}"
    group = keys or ["_g"]
    rows = df if keys else df.withColumn("_g", F.lit(0))
    counts = (rows.select(*group, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
              .groupBy(*group, "_v").agg(F.count(F.lit(1)).alias("_weight")))
    upto = _totals_within_groups(counts, group, [F.col("_v").asc()], "_upto")

    def middle(size: Column) -> Column:
        low = F.min(F.when(F.col("_upto") >= F.floor((size + 1) / 2), F.col("_v")))
        high = F.min(F.when(F.col("_upto") >= F.floor(size / 2) + 1, F.col("_v")))
        return ((low + high) / 2).alias(alias)

    if not keys:
        return upto.agg(middle(upto.agg(F.max("_upto")).scalar())).filter(F.col(alias).isNotNull())
    sizes = upto.groupBy(*group).agg(F.max("_upto").alias("_size"))
    return join_on_keys(upto, sizes, group).groupBy(*group).agg(middle(F.col("_size")))

"""Daily summaries of a table's columns that add up to a profile of any range of days.

A summary holds counts and two sketches: HyperLogLog for the number of different values and
KLL for quantiles.  Sketches merge without the rows, in any order.  Each run adds summaries
of the days it brings; a day with late rows gets a further one, and no other day changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size of the quantile sketch; the share of values below its answers is off by under 0.5 %.
QUANTILE_SIZE = 1024
SHARES = {"median": 0.5, "p95": 0.95}


def summarize_days(rows: DataFrame, time: str, numbers: tuple[str, ...]) -> DataFrame:
    """A row for each day of ``time`` and column; quantiles are kept for ``numbers`` only.

    Rows without a time belong to no day.
    """
    def summary(name: str) -> Column:
        # a prefix, as the sketch leaves out empty text
        text = F.concat(F.lit("="), F.col(name).cast("string"))
        spread = F.kll_sketch_agg_double(F.col(name).cast("double"), F.lit(QUANTILE_SIZE)) if name in numbers else F.lit(None).cast("binary")
        return F.struct(F.lit(name).alias("column_name"), F.count("*").alias("rows"), F.count_if(F.col(name).isNull()).alias("nulls"),
                        F.hll_sketch_agg(text).alias("different"), spread.alias("spread"))

    days = rows.filter(F.col(time).isNotNull()).groupBy(F.to_date(time).alias("day"))
    return days.agg(F.array(*[summary(c) for c in rows.columns]).alias("columns")).select("day", F.inline("columns"))


def add_up(summaries: DataFrame, *keys: str) -> DataFrame:
    """One summary for each of ``keys`` and column, in place of many."""
    return summaries.groupBy(*keys, "column_name").agg(
        F.sum("rows").alias("rows"), F.sum("nulls").alias("nulls"), F.hll_union_agg("different").alias("different"),
        F.kll_merge_agg_double("spread", F.lit(QUANTILE_SIZE)).alias("spread"))


def profile(summaries: DataFrame, numbers: tuple[str, ...]) -> DataFrame:
    """The figures that summaries stand for; quantiles are null without a value."""
    measured = F.col("column_name").isin(*numbers) & (F.col("nulls") < F.col("rows"))
    quantiles = [F.when(measured, F.kll_sketch_get_quantile_double("spread", F.lit(share))).alias(name) for name, share in SHARES.items()]
    return summaries.select(*[c for c in summaries.columns if c not in ("different", "spread")],
                            F.hll_sketch_estimate("different").alias("distinct_values"), *quantiles)


def rolling_years(summaries: DataFrame) -> DataFrame:
    """Summaries of the twelve calendar months that end with each ``month`` that has rows."""
    months = add_up(summaries.withColumn("first", F.trunc("day", "month")), "first")
    later = F.explode(F.transform(F.sequence(F.lit(0), F.lit(11)), lambda n: F.add_months("first", n)))
    present = summaries.select(F.trunc("day", "month").alias("last")).distinct()
    years = months.withColumn("last", later).join(present, "last", "left_semi")
    return add_up(years.withColumn("month", F.date_format("last", "yyyy-MM")), "month")

"""Equal-width histograms per group, with every bin listed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def equal_width_histogram(values: DataFrame, value: str, bins: int,
                          keys: list[str] | None = None) -> DataFrame:
    """n equal-width bins between each group's least and greatest value.

    A value x falls in bin min(n - 1, floor(n (x - lo) / (hi - lo))), 0-based,
    so the greatest value is in the last bin.  All n bins are returned, empty
    ones with count 0; a group whose values are all equal has one bin 0 with
    bin_lo = bin_hi = lo.  Nulls are skipped; a group without values has no row.
    """
    keys = list(keys or [])
    x = values.select(*keys, F.col(value).cast("double").alias("_x")).filter(F.col("_x").isNotNull())
    stats = x.groupBy(*keys).agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi")).filter("_lo is not null")
    lo, hi, n = F.col("_lo"), F.col("_hi"), F.lit(bins)
    spread = hi > lo
    bin_of = F.when(spread, F.least(F.lit(bins - 1),
                                     F.floor(n * (F.col("_x") - lo) / (hi - lo)))).otherwise(F.lit(0))
    limited = x.join(stats, keys) if keys else x.withColumns({c: stats.select(c).scalar() for c in ("_lo", "_hi")})
    counts = (limited.groupBy(*keys, bin_of.cast("int").alias("bin"))
              .agg(F.count(F.lit(1)).alias("count")))
    last_bin = F.when(spread, F.lit(bins - 1)).otherwise(F.lit(0))
    frame = stats.select(*keys, "_lo", "_hi",
                         F.explode(F.sequence(F.lit(0), last_bin)).alias("bin"))
    width = (hi - lo) / n
    out = (frame.join(counts, [*keys, "bin"], "left")
           .select(*keys, F.col("bin").cast("int").alias("bin"),
                   (lo + F.col("bin") * width).alias("bin_lo"),
                   (lo + (F.col("bin") + 1) * width).alias("bin_hi"),
                   F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))
    return out

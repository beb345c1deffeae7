"""Forecast ranges that hold the actual parts count as often as promised.

The spread of a forest's trees says little about how far a forecast is off.  Split-conformal
ranges use errors on visits that a forest didn't learn from, and leave out as many of them on
either side as may fall outside.  Errors are taken relative to the forecast, since large
checks are missed by more parts.
"""

from __future__ import annotations

from math import ceil

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangarflow.operators.forecast import (Z95, encode_labels, fill_values, forest_pipeline, spread_rows,
                                           training_features, tree_spread)

#: Share of actual counts that a range must hold.
COVERAGE = 0.95


def fit(visits: DataFrame) -> tuple[PipelineModel, tuple]:
    """A forest of master rows, and the codes and fill values that its features need."""
    prepared = encode_labels(visits), fill_values(visits)
    features = training_features(visits, *prepared)
    return forest_pipeline().fit(spread_rows(features.withColumn("label", F.col("label").cast("double")))), prepared


def _error() -> Column:
    return ((F.col("label") - F.col("_p")) / (F.col("_p") + 1)).alias("error")


def first_errors(visits: DataFrame) -> DataFrame:
    """Relative errors on each half of the visits after learning from the other half."""
    halves = visits.withColumn("half", F.pmod(F.xxhash64("wpno_i"), F.lit(2)))
    errors = []
    for half in (0, 1):
        model, prepared = fit(halves.filter(F.col("half") != half))
        tested = model.transform(training_features(halves.filter(F.col("half") == half), *prepared))
        errors.append(tested.withColumnRenamed("prediction", "_p").select(_error()))
    return errors[0].unionByName(errors[1])


def margins(errors: DataFrame) -> list[float]:
    """The relative errors, low and high, between which ``COVERAGE`` of new ones lie."""
    n = errors.count()
    high = min(1.0, ceil((n + 1) * (1 + COVERAGE) / 2) / n)
    return list(errors.agg(F.percentile_approx("error", [1 - high, high], 100_000)).first()[0])


def ranges(model: PipelineModel, features: DataFrame, errors: list[float]) -> DataFrame:
    """Adds ``predicted``, ``lower``, ``upper`` and the trees' own 95 % range to features.

    Features with a ``label`` also get the forecast's relative ``error``.
    """
    p, s, (low, high) = F.col("_p"), F.col("_s"), errors
    spread = tree_spread(model, features)
    return (spread.select("*", *[_error()] * ("label" in spread.columns))
            .withColumns({"predicted": p, "lower": F.greatest(F.lit(0.0), F.least(p, p + low * (p + 1))),
                          "upper": F.greatest(p, p + high * (p + 1)),
                          "plain_lower": p - Z95 * s, "plain_upper": p + Z95 * s}).drop("_p", "_s"))

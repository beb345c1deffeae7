"""Columns of vectors as rows that can be computed with and as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(table: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector has entries, all of them finite numbers."""
    number = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    return table.where((F.size(vector) > 0) & F.forall(vector, number))


def fixed_point(vector: str, scale: int, offset: int = 0) -> Column:
    """Every entry as the whole number ``floor(scale * entry) + offset``; null where ``scale * entry`` passes 2^52.

    That also holds for infinite entries, which Spark may look at before it filters them out.
    """
    def whole(entry: Column) -> Column:
        scaled = entry.cast("double") * scale
        return F.floor(F.when(F.abs(scaled) < 2.0 ** 52, scaled)) + offset

    return F.transform(vector, whole)


def matrix(column: pa.Array) -> np.ndarray:
    """A row for each vector; all must have the same length."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    if len(sizes) and (sizes != sizes[0]).any():
        raise ValueError("vectors differ in length")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(sizes), -1)

"""Whiten vectors: uncorrelated components of unit variance, most telling first.

Spark adds up means and products of all vectors; the covariance that comes out is as
small as one vector squared.  Its eigenvectors are found by spectral divide and conquer:
the polar decomposition of the covariance less a shift has a factor that is +1 on the
directions with eigenvalues above the shift and -1 on the others.  It gives a projector
that splits the space in two, and each half is split again until single components are
left.  Polar factors come from dynamically weighted Halley steps (QDWH), which need only
QR decompositions.  All vectors are then projected on the components.

Vectors are arrays of whole numbers, one length for all, see ``vectors.fixed_point``.
Sums and products stay exact up to 2^53, so reruns agree.  Rows may repeat and count each
time.  Directions without variance give no component, so equal vectors give no rows, nor
does an empty table.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarflow.llm.vectors import finite, fixed_point, matrix

#: Variance, as a share of the largest, that counts as none.
NONE = 1e-12


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix, by QR-based weighted Halley steps."""
    n = len(a)
    x, least = a / np.linalg.norm(a), 1e-16  # singular values lie between least and 1
    while True:
        square = least * least
        d = np.cbrt(4 * (1 - square) / square ** 2)
        root = np.sqrt(1 + d)
        p = root + 0.5 * np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root))
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        basis, _ = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(n)]))
        new = q / r * x + (p - q / r) / np.sqrt(r) * basis[:n] @ basis[n:].T
        new, least = (new + new.T) / 2, min(1.0, least * (p + q * square) / (1 + r * square))
        if 1 - least < 1e-15 and np.linalg.norm(new - x) < 1e-8:
            return new  # a singular value of zero stays as it is
        x = new


def _halves(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bases of the directions with eigenvalues above and below some shift near the mean."""
    mean, spread = np.trace(a) / len(a), np.linalg.norm(a - np.trace(a) / len(a) * np.eye(len(a))) / len(a)
    for nudge in (0, 0.11, -0.13, 0.031, -0.037, 0.0071, -0.0073):  # another shift if one is an eigenvalue
        sign = polar_factor(a - (mean + nudge * spread) * np.eye(len(a)))
        above = round((np.trace(sign) + len(a)) / 2)
        if np.linalg.norm(sign @ sign - np.eye(len(a))) < 1e-8 and 0 < above < len(a):
            break
    projector = (sign + np.eye(len(a))) / 2
    start = np.random.default_rng(1).standard_normal((len(a), above))
    for _ in range(3):
        basis, _ = np.linalg.qr(projector @ start, mode="complete")
        start = basis[:, :above]
    return basis[:, :above], basis[:, above:]


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    size, found = np.linalg.norm(covariance), []
    rest = [(covariance, np.eye(len(covariance)))]
    while rest:
        a, basis = rest.pop()
        if np.linalg.norm(a - np.trace(a) / len(a) * np.eye(len(a))) <= 1e-15 * size * len(a):
            found += zip(np.diag(a), basis.T, strict=True)
            continue
        for half in _halves(a):
            inner = half.T @ a @ half
            rest.append(((inner + inner.T) / 2, basis @ half))
    order = np.argsort([-value for value, _ in found], kind="stable")
    return np.array([found[i][0] for i in order]), np.array([found[i][1] for i in order]).T


def covariance(vectors: DataFrame, centre: np.ndarray, rows: int) -> np.ndarray:
    """Covariance of a table of one column of vectors, which lie around ``centre``."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            x = (matrix(batch.column(0)) - centre).astype(float)
            x = np.hstack([np.ones((len(x), 1)), x])  # products with 1 are the sums
            total = total + x.T @ x
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["i", "products"])

    cells = (vectors.mapInArrow(products, "i int, products array<double>").select("i", F.posexplode("products").alias("j", "product"))
             .groupBy("i", "j").agg(F.sum("product").alias("product")).toPandas())
    total = np.zeros((len(centre) + 1,) * 2)
    total[cells.i, cells.j] = cells["product"] / rows
    return total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:])


def whiten(table: DataFrame, key: str, vector: str, most: int = 8) -> DataFrame:
    """Project every vector on up to ``most`` components and scale them to unit variance.

    Returns ``key`` with ``component`` (from 1), ``n`` (all vectors),
    ``deviation`` (the squared distance of ``n * vector`` from the sum of all vectors,
    exact), ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error``: how far the covariance of all whitened vectors, measured on them, is
    from the identity.
    """
    vectors = table.select(vector)
    sums = vectors.select(F.posexplode(vector)).groupBy("pos").agg(F.count("*"), F.sum(F.col("col").cast("decimal(38,0)"))).collect()
    n, totals = sums[0][1] if sums else 0, [int(total) for _, _, total in sorted(sums)]
    centre = np.array([(2 * t + n) // (2 * n) for t in totals], np.int64)
    over = np.array([t - n * int(c) for t, c in zip(totals, centre, strict=True)], np.int64)  # what the sums exceed n centres by
    square = sum(int(t) ** 2 for t in over)
    spread = covariance(vectors, centre, n) if n else np.zeros((0, 0))
    strength, axes = principal_components(spread) if spread.any() else (np.zeros(0), np.zeros((len(centre), 0)))
    kept = int((strength[:most] > NONE * strength[:1]).sum())
    explained = [float(s) for s in strength[:kept] / np.trace(spread)] if kept else []
    scaled = axes[:, :kept] / np.sqrt(strength[:kept])

    @F.arrow_udf("deviation decimal(38,0), whitened array<double>")
    def project(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            x = matrix(column) - centre
            lengths, along = (x * x).sum(1).tolist(), (x @ over).tolist()
            exact = [Decimal(n * n * a - 2 * n * b + square) for a, b in zip(lengths, along, strict=True)]
            yield pa.StructArray.from_arrays([pa.array(exact, pa.decimal128(38, 0)), pa.array(list((x - over / n) @ scaled), pa.list_(pa.float64()))], ["deviation", "whitened"])

    projected = table.select(key, project(vector).alias("_values"))
    measured = covariance(projected.select("_values.whitened"), np.zeros(kept), n) if kept else np.zeros((0, 0))
    error = float(np.abs(measured - np.eye(kept)).max(initial=0))
    shares = F.array(*map(F.lit, explained)).cast("array<double>")
    return (projected.select(key, "_values.deviation", F.posexplode("_values.whitened").alias("_at", "whitened"))
            .select(key, (F.col("_at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("_at")).alias("explained"), F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to eight whitened components of every usable embedding, in steps of 1/1024."""
    embeddings = finite(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), "embedding")
    steps = embeddings.select("vec_id", fixed_point("embedding", 1024, 100_000).alias("steps"))
    return whiten(steps, "vec_id", "steps").withColumn("deviation", F.expr("try_cast(deviation AS long)"))

"""Compress vectors to one byte for each part of their entries (product quantisation).

Vectors are cut into consecutive parts, and each part position has a codebook of up to
64 entries.  A vector's code names the nearest entry for each of its parts.  Codebooks
start from the parts of the vectors with the smallest ids; each round replaces an entry by
the mean of the parts that it was nearest to.

Nearest entries are found on a trie of the distinct parts in lexicographic order.  A node
of the trie holds its distances to all entries so far, added up over the entries on its
path, so parts that begin alike share that work.  The trie is walked depth first, many
neighbouring nodes at a time, which bounds the memory.  Spark tasks work on their own
vectors; only sums for the codebooks, as many as these have entries, leave a task.

Vectors are arrays of whole numbers up to 2^28, one length for all, filled up with zeros
where that isn't a multiple of the parts.  Repeated rows count each time; fewer vectors than entries give smaller
codebooks, and an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarflow.llm.vectors import finite, fixed_point, matrix

PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Nodes of a trie whose distances are held together.
NODES = 4096


def _parts(vectors: np.ndarray) -> np.ndarray:
    """Vectors cut into parts: position, vector, place within the part."""
    filled = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % PARTS)))
    return filled.reshape(len(vectors), PARTS, -1).transpose(1, 0, 2)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the first among equals, and its squared distance.

    ``parts`` are different and in lexicographic order, so rows that begin alike are the
    leaves below one node.
    """
    n, width = parts.shape
    begins = np.ones((n, width), bool)  # where a node of each depth has its first leaf
    begins[1:] = np.logical_or.accumulate(parts[1:] != parts[:-1], axis=1)
    code, distance = np.empty(n, np.int64), np.empty(n, np.int64)
    # depth, first leaf of each of some neighbouring nodes, end of the last one's leaves, distances so far
    walk = [(0, np.zeros(min(n, 1), np.int64), n, np.zeros((min(n, 1), len(entries)), np.int64))]
    while walk:
        depth, firsts, end, sums = walk.pop()
        if depth == width:
            code[firsts] = sums.argmin(1)
            distance[firsts] = sums.min(1)
            continue
        below = firsts[0] + np.flatnonzero(begins[firsts[0]: end, depth]) if len(firsts) else firsts
        for at in range((len(below) - 1) // NODES * NODES, -1, -NODES):  # the last is walked first
            some = below[at: at + NODES]
            above = np.searchsorted(firsts, some, "right") - 1
            further = sums[above] + (parts[some, depth, None] - entries[:, depth]) ** 2
            walk.append((depth + 1, some, below[at + NODES] if at + NODES < len(below) else end, further))
    return code, distance


def _assign(vectors: np.ndarray, codebooks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each position: distinct parts, their code, distance and number, and each vector's row among them."""
    for parts, entries in zip(_parts(vectors), codebooks, strict=True):
        distinct, row, count = np.unique(parts, axis=0, return_inverse=True, return_counts=True)
        yield distinct, *nearest(distinct, entries), count, row.ravel()


def _improved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the rounded-down means of their parts; unused entries stay."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
        for batch in batches:
            for position, (parts, code, _, count, _) in enumerate(_assign(matrix(batch.column(0)), codebooks)):
                np.add.at(total[position], code, np.column_stack([parts * count[:, None], count]))
        used = total[..., -1].nonzero()
        yield pa.RecordBatch.from_arrays([*map(pa.array, used), pa.array(total[used].tolist(), pa.list_(pa.int64()))], ["position", "entry", "sums"])

    new = codebooks.copy()
    added = [F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(codebooks.shape[2] + 1)]
    for position, entry, *total, count in (vectors.mapInArrow(sums, "position long, entry long, sums array<long>")
                                           .groupBy("position", "entry").agg(*added).collect()):
        new[position, entry] = [t // count for t in total]
    return new


def fit_codebooks(table: DataFrame, key: str, vector: str) -> np.ndarray:
    """Codebooks of all part positions: position, entry, place within the part."""
    first = table.select(key, vector).orderBy(key, vector).limit(ENTRIES).collect()
    codebooks = _parts(np.array([row[1] for row in first], np.int64).reshape(len(first), -1)) if first else np.zeros((PARTS, 0, 1), np.int64)
    for _ in range(ROUNDS if first else 0):
        codebooks = _improved(table.select(vector), codebooks)
    return codebooks


def encode(table: DataFrame, vector: str, codebooks: np.ndarray) -> DataFrame:
    """Replace the vector by its ``code``, two hexadecimal digits for each part, and its squared ``error``.

    Columns of ``table`` that have these names already are replaced too.
    """
    @F.arrow_udf("code string, error long")
    def name(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = [(code[row], distance[row]) for _, code, distance, _, row in _assign(matrix(column), codebooks)]
            codes = np.stack([code for code, _ in found], axis=1).astype(np.uint8)
            yield pa.StructArray.from_arrays([pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(sum(d for _, d in found))], ["code", "error"])

    return table.withColumn("_found", name(vector)).select(*[c for c in table.columns if c not in (vector, "code", "error")], "_found.code", "_found.error")


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every usable embedding, in steps of 1/256, and what it loses, also by label."""
    embeddings = finite(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), "embedding")
    steps = embeddings.select("vec_id", "label", fixed_point("embedding", 256).alias("steps"))
    codebooks = fit_codebooks(steps, "vec_id", "steps")
    coded = encode(steps, "steps", codebooks)
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return (coded.join(labels, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))

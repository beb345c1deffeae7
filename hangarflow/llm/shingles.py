"""Word shingles of whole texts as hashes, and the similarity of their sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangarflow.llm import flat

_SPACE = np.zeros(0x110000, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _overlapping(texts: list[str], width: int) -> Iterator[tuple[int, str]]:
    """Rows and pieces of texts; the next piece of a long text repeats the last words."""
    for row, text in enumerate(texts):
        tail = ""
        for piece in flat.cut(text):
            yield row, tail + piece
            tail = " ".join((tail + piece).split()[1 - width:]) + " " if len(text) > len(piece) else ""


def shingles(texts: list[str], width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows in rising order and the hashes of their runs of ``width`` words, in batches.

    A text of fewer words is a single run.
    """
    pieces = list(_overlapping(texts, width))
    for batch in flat.batches((t for _, t in pieces), flat.CHUNK * 2):
        rows = np.array([pieces[i][0] for i, *_ in batch])
        points = flat.code_points("\n".join(t for *_, t in batch) + "\n")
        edge = np.flatnonzero(np.diff(np.append(False, ~_SPACE[points])))
        starts, ends = edge[::2], edge[1::2]
        if not len(starts):
            continue
        words = flat.SpanHashes(points)(starts, ends)
        bounds = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for *_, t in batch)]))
        counts = np.diff(bounds)
        last = np.repeat(bounds[1:], counts)
        at = np.arange(len(words))
        hashed = words.copy()
        for k in range(1, width):
            there = np.minimum(at + k, len(words) - 1)
            hashed = flat.mix(hashed) + np.where(at + k < last, words[there], np.uint64(0))
        whole = (at + width <= last) | ((at == np.repeat(bounds[:-1], counts)) & (np.repeat(counts, counts) < width))
        yield np.repeat(rows, counts)[whole], flat.mix(hashed[whole])


def shingle_sets(texts: list[str], width: int) -> list[np.ndarray]:
    """The different shingles of each text, in rising order."""
    found = [[] for _ in texts]
    for rows, hashed in shingles(texts, width):
        cuts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1])) if len(rows) else []
        for at, part in zip(cuts, np.split(hashed, cuts[1:]), strict=True) if len(rows) else ():
            found[rows[at]].append(part)
    return [np.unique(np.concatenate(f)) if f else np.zeros(0, np.uint64) for f in found]


def save_sets(docs: DataFrame, ids: DataFrame, width: int, folder: str) -> DataFrame:
    """The sets of shingles of the documents whose ``doc_id`` is in ``ids``, written under ``folder``."""
    @F.arrow_udf("binary")
    def as_set(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            texts = (column.slice(at, 500).fill_null("").to_pylist() for at in range(0, len(column), 500))
            yield pa.array([s.tobytes() for some in texts for s in shingle_sets(some, width)], pa.binary())

    (docs.select("doc_id", "text").join(ids.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi")
     .select("doc_id", as_set("text").alias("shingles")).write.parquet(f"{folder}/shingle-sets"))
    return docs.sparkSession.read.parquet(f"{folder}/shingle-sets")


def similar_pairs(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (``a, b``) of documents whose whole sets of shingles have this Jaccard similarity or more."""
    @F.arrow_udf("double")
    def similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(left, right, strict=True):
            both = np.sort(np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b)]))
            shared = int((both[1:] == both[:-1]).sum())
            out.append(shared / max(len(both) - shared, 1))
        return pa.array(out, pa.float64())

    left, right = (sets.toDF(k, f"{k}_set") for k in "ab")
    return pairs.join(left, "a").join(right, "b").where(similarity("a_set", "b_set") >= threshold).select("a", "b").distinct()

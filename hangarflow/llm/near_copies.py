"""Find near copies of texts by MinHash with a single hash function.

A text is the set of its runs of four words, upper-case ASCII letters made lower.  One hash
deals these shingles into bins, and each bin keeps its smallest.  A bin that stays empty
takes over another one's value, the first non-empty in an order of its own that is the
same for all texts (optimal densification), so texts of any length can be compared bin
by bin.  Consecutive bins form bands; texts that agree on a band share a bucket.

Buckets propose star-shaped pairs, each text with its bucket's centre, and every pair is
confirmed on the whole sets of shingles.  Texts connected by links form a component.

Texts with one set are linked first and count as one.  A text of fewer than four words is a
single shingle; texts without words, and null ones, are linked with nothing.  Rows that
share a ``doc_id`` are one document, and a row without one is linked with nothing.  Extra
columns are ignored and an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarflow.llm import flat
from hangarflow.llm.shingles import save_sets, shingle_sets, similar_pairs
from hangarflow.llm.stars import connect_by_stars, shared_groups
from hangarflow.session import new_output_dir

WORDS = 4
#: Two texts with a similarity of 0.8 share no bucket once in 7,000 times.
BANDS, BAND_BINS = 48, 8
BINS = BANDS * BAND_BINS


@cache
def _searched() -> np.ndarray:
    """For every bin all bins, in the order in which it looks for a value."""
    return np.random.default_rng(11).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The value of each bin, a row for each set of hashed shingles; none may be empty."""
    shingles, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    column = ((flat.mix(shingles) >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    values, filled = np.full((len(sets), BINS), ~np.uint64(0)), np.zeros((len(sets), BINS), bool)
    np.minimum.at(values, (row, column), shingles)
    filled[row, column] = True
    row, column = np.nonzero(~filled)
    for places in _searched().T:
        other = places[column]
        found = filled[row, other]
        values[row[found], column[found]] = values[row[found], other[found]]
        row, column = row[~found], column[~found]
        if not len(row):
            break
    return values


def _buckets(values: np.ndarray) -> np.ndarray:
    """A number for each band of each signature, equal for equal bins."""
    hashed = np.arange(BANDS, dtype=np.uint64)
    for place in values.reshape(-1, BANDS, BAND_BINS).transpose(2, 0, 1):
        hashed = flat.mix(hashed + place)
    return hashed.view(np.int64)


def _sign(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in columns:
        counts, keys, buckets = [], [], []
        for start in range(0, len(column), 500):
            sets = shingle_sets(column.slice(start, 500).fill_null("").to_pylist(), WORDS)
            counts += map(len, sets)
            keys += [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            worded = [s for s in sets if len(s)]
            found = iter(_buckets(signatures(worded)) if worded else ())
            buckets += [next(found) if len(s) else None for s in sets]
        yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))],
                                         ["n_shingles", "set_key", "buckets"])


def _lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def find_near_copies(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The component of every document: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest ``doc_id`` of the component, whose document is ``kept``.
    """
    spark, folder = docs.sparkSession, new_output_dir(docs.sparkSession, "near-copies")
    texts = docs.select("doc_id", _lower(F.col("text")).alias("text"))
    sign = F.arrow_udf(_sign, "n_shingles long, set_key binary, buckets array<long>")
    texts.select("doc_id", sign("text").alias("s")).select("doc_id", "s.*").write.parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")
    named = signed.where("set_key is not null and doc_id is not null")
    named.groupBy("set_key").agg(F.min("doc_id").alias("first"), F.first("buckets").alias("buckets")).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    shared = shared_groups(sets.select(F.explode("buckets").alias("group"), F.col("first").alias("doc_id")), folder)
    whole = save_sets(texts, shared, WORDS, folder)
    labels = connect_by_stars(shared, lambda pairs: similar_pairs(pairs, whole, threshold), f"{folder}/stars")
    of = sets.join(labels, F.col("first") == F.col("node"), "left").select("set_key", F.coalesce("label", "first").alias("component_id"))
    return (signed.join(of, "set_key", "left").withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
            .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among all documents of a folder of tables."""
    return find_near_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))

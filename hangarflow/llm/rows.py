"""Take rows out of a table of documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_hash(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows in ``dropped`` (``doc_id, text_hash``), and each repeated row once.

    Different texts that share a ``doc_id`` are told apart.  Rows repeat if they have the same
    ``doc_id``, which isn't null, and text.
    """
    named = dropped.select(F.col("doc_id").alias("dropped_id"), F.col("text_hash").alias("dropped_hash"))
    same = docs["doc_id"].eqNullSafe(named["dropped_id"]) & (text_hash(docs["text"]) == named["dropped_hash"])
    kept = docs.join(named, same, "left_anti")
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(once)

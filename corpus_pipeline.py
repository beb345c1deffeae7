"""Clean a table of documents and encode it for training, one saved stage at a time.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame.  Its result is
written as Parquet and read again as the next stage's ``docs``, so a lost executor
costs no earlier stage.  All stages but the last return the columns of ``docs``, whatever
further columns these are.

Null and empty texts pass the filters, but have no words and so no part in the mix, like rows
without a ``doc_id``.  Repeated rows stay once, different texts that share an id are told
apart, and an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hangarflow.llm import exact_dedup, mixing, ngram_join, pieces, toxicity
from hangarflow.session import new_output_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return exact_dedup.drop_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return ngram_join.drop_similar(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id``, token ``ids`` and their ``decoded`` text; a document that the mix repeats has a row for each time."""
    return pieces.encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_similar),
    ("mixing sources", mix_sources),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs, folder = spark.read.parquet(f"{tables_dir}/documents.parquet"), new_output_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs

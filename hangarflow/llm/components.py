"""Connected components of a table of links, as Spark joins over saved tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame, folder: str) -> DataFrame:
    """The smallest node that each node of ``links`` (``a, b``) is connected to.

    Returns ``node, label``.  Every pass takes the smallest label among a node's
    neighbours and then that label's own label, so long chains shorten quickly.
    Passes are written under ``folder``; they end when no label changes.
    """
    spark = links.sparkSession
    links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().write.parquet(f"{folder}/edges")
    edges = spark.read.parquet(f"{folder}/edges")
    edges.select(F.col("a").alias("node"), F.col("a").alias("label")).distinct().write.parquet(f"{folder}/labels-0")
    total, turn = None, 0
    while True:
        labels = spark.read.parquet(f"{folder}/labels-{turn}")
        now = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return labels
        total, turn = now, turn + 1
        near = (edges.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near")))
        (labels.join(near, F.col("node") == F.col("a")).select("node", F.least("label", "near").alias("label"))
         .write.parquet(f"{folder}/near-{turn}"))
        lower = spark.read.parquet(f"{folder}/near-{turn}")
        of = lower.select(F.col("node").alias("via"), F.col("label").alias("further"))
        (lower.join(of, F.col("label") == F.col("via")).select("node", F.col("further").alias("label"))
         .write.parquet(f"{folder}/labels-{turn}"))

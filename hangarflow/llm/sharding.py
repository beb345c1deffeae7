"""Shard documents into parts of near-equal bytes without parting equal texts.

Equal texts form an atomic group.  Groups in hash order are cut into contiguous
shards so that the largest shard is as small as possible: a binary search finds
the least capacity for which filling shards greedily, group by group, needs no
more shards than asked for, and the cuts of that filling are used.

The size of a document is its UTF-8 bytes plus one; a null text has none and groups
with empty ones.  Extra columns are ignored and an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hangarflow.session import new_output_dir

#: Ranges of the hash order that are added up first, so that no task sees all groups.
RANGES = 4096

#: Capacities tried by one pass over the groups.
TRIED = 31

#: Parts of a shard that are numbered on their own.
SLOT_PARTS = 1024


def _running_sizes(sized: DataFrame) -> DataFrame:
    """Each group's ``key`` and ``upto``: bytes of all groups up to and including it."""
    groups = (sized.groupBy("key").agg(F.sum("size").alias("bytes"))
              .withColumn("range", F.floor(F.col("key") / (2 ** 64 // RANGES))))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (groups.groupBy("range").agg(F.sum("bytes").alias("held"))
              .select("range", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("offset")))
    within = Window.partitionBy("range").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    return (groups.withColumn("inside", F.sum("bytes").over(within)).join(ranges, "range")
            .select("key", "bytes", (F.col("offset") + F.col("inside")).alias("upto")))


def _fill(groups: DataFrame, capacities: list[int], shards: int, largest: int) -> list[list[int]]:
    """For each capacity the end of every shard but the last, filled greedily."""
    ends = [[0] for _ in capacities]
    for _ in range(shards - 1):
        limits = [e[-1] + c for e, c in zip(ends, capacities, strict=True)]
        near = groups.where(F.col("upto").between(min(limits) - largest, max(limits)))
        found = near.agg(*[F.max(F.when(F.col("upto") <= x, F.col("upto"))) for x in limits]).first()
        for e, x in zip(ends, found, strict=True):
            e.append(e[-1] if x is None else max(x, e[-1]))
    return [e[1:] for e in ends]


def smallest_capacity(groups: DataFrame, shards: int) -> tuple[int, list[int]]:
    """The least capacity that ``shards`` contiguous shards need, and where they end."""
    total, largest = groups.agg(F.max("upto"), F.max("bytes")).first()
    if total is None:
        return 0, []
    low, high = max(largest, -(-total // shards)), largest + -(-total // shards)
    ends = None
    while ends is None or low < high:
        step = max(1, -(-(high - low) // (TRIED + 1)))
        tried = sorted({min(low + i * step, high) for i in range(TRIED + 1)})
        for capacity, cuts in zip(tried, _fill(groups, tried, shards, largest), strict=True):
            if total - (cuts[-1] if cuts else 0) <= capacity:
                high, ends = capacity, cuts
                break
            low = capacity + 1
    return high, ends


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Assign every document a shard and a gapless slot inside it.

    Returns ``doc_id, size, text_crc32, shard, slot``.
    """
    spark, folder = docs.sparkSession, new_output_dir(docs.sparkSession, "sharding")
    text = F.coalesce("text", F.lit(""))
    docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                F.xxhash64(text).alias("key")).write.parquet(f"{folder}/sizes")
    sized = spark.read.parquet(f"{folder}/sizes")
    _running_sizes(sized).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    _, ends = smallest_capacity(groups, shards)
    last_keys = [r["key"] for r in groups.where(F.col("upto").isin([e for e in ends if e])).select("key").collect()]
    shard = sum((F.when(F.col("key") > k, 1).otherwise(0) for k in last_keys), F.lit(0))
    return _numbered(sized.withColumn("shard", shard.cast("int")))


def _numbered(rows: DataFrame) -> DataFrame:
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_PARTS)).cast("int"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("shard", "part").agg(F.count("*").alias("held"))
             .select("shard", "part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("offset")))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "key"))
    return (rows.withColumn("place", within).join(parts, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place") - 1).alias("slot")))


def byte_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes."""
    return (shard_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))

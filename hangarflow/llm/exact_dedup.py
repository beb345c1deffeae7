"""Exact deduplication through an extendible hash index kept in shared files.

Texts are compared after deleting ASCII white space.  The index has one entry
for each distinct text.  Entries live in buckets named by the leading bits of a
64-bit text hash; a bucket that holds too many entries is split on its next bit,
which doubles the directory when the bucket was already at full depth.  Buckets
are written in key order, each range of keys by one task, so a later lookup reads
only the files of its keys.  Different texts that share a hash are chained inside
their bucket, told apart by comparing the whole texts.

Null texts count as empty.  Among equal texts the longest original stays, then the
smallest ``doc_id``; a row without ``doc_id`` is counted but never the one named.  Extra
columns are ignored and an empty table gives no rows.
"""

from __future__ import annotations

from decimal import Decimal
from math import ceil, log2

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hangarflow.llm.rows import text_hash, without
from hangarflow.session import new_output_dir

#: Entries that one bucket of the index may hold before it is split.
BUCKET_ENTRIES = 20_000

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _bodies(docs: DataFrame) -> DataFrame:
    text = F.coalesce(docs["text"], F.lit(""))
    body = F.regexp_replace(text, WHITE_SPACE, "")
    return docs.select("doc_id", F.char_length(text).cast("long").alias("chars"), body.alias("body"),
                       F.xxhash64(body).alias("key"), text_hash(docs["text"]).alias("text_hash"))


def _entries(docs: DataFrame) -> DataFrame:
    """One row per distinct text; grouping on the text itself compares every byte.

    The row that stays is the one with the greatest ``chars * 10^20 - doc_id``, a
    number that partial aggregation can keep in place for large groups of copies.
    """
    scale, named = F.lit(Decimal(10 ** 20)), F.when(F.col("doc_id").isNotNull(), F.col("chars"))
    rank = F.col("chars").cast("decimal(10,0)") * scale - F.col("doc_id").cast("decimal(19,0)")
    best = F.col("longest").cast("decimal(10,0)") * scale - F.col("best")
    return (_bodies(docs).groupBy("key", "body")
            .agg(F.count("*").alias("group_size"), F.max(named).alias("longest"), F.max(rank).alias("best"))
            .select("key", F.sha2(F.col("body").cast("binary"), 256).alias("text_sha256"), "group_size",
                    best.cast("long").alias("keep_id")))


def _placed(entries: DataFrame, capacity: int) -> DataFrame:
    """Entries with the depth and number of their bucket, splitting overfull buckets."""
    depth = max(1, ceil(log2(max(entries.count(), 1) / capacity + 1)))
    placed, rest = None, entries
    while True:
        rest = rest.withColumns({"depth": F.lit(depth), "bucket": F.shiftrightunsigned("key", 64 - depth)})
        sizes = rest.groupBy("bucket").agg(F.count("*").alias("held"))
        overfull = sizes.where((F.col("held") > capacity) & F.lit(depth < 64)).select("bucket")
        fits = rest.join(overfull, "bucket", "left_anti")
        placed = fits if placed is None else placed.unionByName(fits)
        if overfull.isEmpty():
            return placed
        rest = rest.join(overfull, "bucket", "left_semi")
        depth += 1


def build_index(docs: DataFrame, folder: str, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """Write the index of all texts under ``folder`` and return it.

    Columns: ``key``, ``link`` (position in the chain of texts with that hash),
    ``depth`` and ``bucket``, ``text_sha256``, ``group_size`` and ``keep_id``.
    """
    spark = docs.sparkSession
    _entries(docs).write.parquet(f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries")
    chain = Window.partitionBy("key").orderBy("text_sha256")
    (_placed(entries, capacity).repartitionByRange("key")
     .withColumn("link", F.row_number().over(chain) - 1)
     .sortWithinPartitions("key", "link").write.parquet(f"{folder}/index"))
    return spark.read.parquet(f"{folder}/index")


def _look_up(rows: DataFrame, index: DataFrame) -> DataFrame:
    """Find rows (``key, text_sha256``) in the index: the bucket of a key, then the key, then the text in its chain."""
    depths = [r.depth for r in index.select("depth").distinct().collect()]  # at most 64, mostly one or two
    bucket = F.explode(F.array(*[F.struct(F.lit(d).alias("depth"), F.shiftrightunsigned("key", 64 - d).alias("bucket")) for d in depths or [1]]))
    return (rows.withColumn("at", bucket).select(*rows.columns, "at.depth", "at.bucket")
            .join(index, ["depth", "bucket", "key", "text_sha256"]))


def _found(docs: DataFrame, folder: str | None) -> DataFrame:
    folder = folder or new_output_dir(docs.sparkSession, "exact-dedup")
    rows = _bodies(docs).select("doc_id", "text_hash", "key", F.sha2(F.col("body").cast("binary"), 256).alias("text_sha256"))
    return _look_up(rows, build_index(docs, folder)).withColumn("kept", F.col("doc_id") == F.col("keep_id"))


def find_copies(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """For every document the one that stays for its text, and whether it is that one.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    return _found(docs, folder).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns; a repeated row stays once."""
    return without(docs, _found(docs, None).where("not kept"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies among all documents of a folder of tables."""
    return find_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))

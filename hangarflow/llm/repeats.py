"""Remove passages that repeat anywhere in a corpus, down to the byte.

Every string of ``WIDTH`` bytes belongs to the anchor with the smallest hash inside it,
so equal strings have equal anchors.  Neighbouring strings with one anchor form a
region.  Regions that occur twice repeat as a whole.  Different regions that share an
anchor may repeat in part: their bytes go to the task that owns the anchor, which sorts
their suffixes and expands intervals of the Burrows-Wheeler transform backwards, breadth
first.  Common prefixes come out by rising length; the search stops at ``WIDTH``, and the
places without a length by then begin repeated strings.  An anchor with more regions
than one task can hold, such as the edge of a passage that most documents quote, has its
strings dealt out by their content instead, so each is compared with its equals alone.

Texts are UTF-8 bytes and matches never cross documents.  Null and short texts have
nothing to remove.  A row without ``doc_id`` is returned whole and compared with none.
Rows that repeat a ``doc_id`` must repeat its text.
Extra columns are ignored and an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hangarflow.llm import flat
from hangarflow.session import new_output_dir

WIDTH = 200
#: Bytes of an anchor.
ANCHOR = 32
#: Bytes worked on at once; low bits of a packed hash hold a place among them.
STEP = 400_000
_PLACE = np.uint64((1 << 20) - 1)
#: Bytes of regions whose suffixes are sorted together, unless one anchor has more.
SORTED = 500_000
#: Different regions of one anchor that a single task sorts.
CROWDED = 10_000


def _smallest(hashes: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, from minima towards both block ends."""
    blocks = np.append(hashes, np.full(-len(hashes) % width, ~np.uint64(0))).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(hashes) - width + 1
    return np.minimum(behind[:n], ahead[width - 1: width - 1 + n])


def _regions(ids: list[int], texts: list[str]) -> Iterator[pa.RecordBatch]:
    """Regions of all texts: document, first string, number of strings, anchor and content hash."""
    held, size = [], 0

    def found() -> pa.RecordBatch:
        data = np.frombuffer(b"".join(p for *_, p in held), np.uint8)
        ends = np.cumsum([len(p) for *_, p in held])
        hashes = flat.SpanHashes(data)
        at = np.arange(len(data) - ANCHOR + 1)
        grams = hashes(at, at + ANCHOR)
        place = (_smallest(grams & ~_PLACE | at.astype(np.uint64), WIDTH - ANCHOR + 1) & _PLACE).astype(np.int64)
        piece = np.repeat(np.arange(len(held)), [len(p) for *_, p in held])[: len(place)]
        whole = np.flatnonzero(ends[piece] - np.arange(len(place)) >= WIDTH)
        first = np.append(True, (place[whole[1:]] != place[whole[:-1]]) | (piece[whole[1:]] != piece[whole[:-1]]))
        starts, counts = whole[first], np.diff(np.append(np.flatnonzero(first), len(whole)))
        own = piece[starts]
        begin = np.append(0, ends)[own]
        offset, doc = (np.array([h[i] for h in held], np.int64)[own] for i in (1, 0))
        return pa.RecordBatch.from_arrays([
            pa.array(doc), pa.array(starts - begin + offset), pa.array(counts, pa.int32()), pa.array(grams[place[starts]].view(np.int64)),
            pa.array(hashes(starts, starts + counts + WIDTH - 1).view(np.int64))], ["doc_id", "at", "strings", "anchor", "region"])

    for doc, text in zip(ids, texts, strict=True):
        data = text.encode("utf-8", "surrogatepass")
        for start in range(0, len(data) - WIDTH + 1, STEP):
            piece = data[start: start + STEP + WIDTH - 1]
            if held and size + len(piece) > STEP:
                yield found()
                held, size = [], 0
            held.append((doc, start, piece))
            size += len(piece)
    if held:
        yield found()


def _read_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _regions(batch.column("doc_id").to_pylist(), batch.column("text").fill_null("").to_pylist())


def _suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Places in the order of the ``depth`` symbols that follow.

    Each sort compares two or three neighbouring ranks packed into one number, which
    doubles or trebles the length that the ranks stand for.
    """
    rank, length = symbols + 1, 1
    while length < depth:
        bits = int(rank.max()).bit_length()
        joined, times = rank, 3 if bits <= 21 else 2
        for k in range(1, times):
            after = np.zeros(len(rank), np.int64)
            after[: max(len(rank) - k * length, 0)] = rank[k * length:]
            joined = joined << bits | after
        rank = np.unique(joined, return_inverse=True)[1].astype(np.int64) + 1
        length *= times
    return np.argsort(rank, kind="stable")


def repeated_starts(symbols: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """Which places begin a string of ``width`` symbols that also begins elsewhere.

    Texts in ``symbols`` end with a symbol that occurs nowhere else.
    """
    order = _suffixes(symbols, width)
    before = symbols[order - 1]
    # stepping backwards: where the suffix one symbol longer stands in the order
    longer = np.empty(len(order), np.int64)
    longer[np.argsort(before, kind="stable")] = np.arange(len(order))
    known = np.zeros(len(order) + 1, bool)  # a common prefix shorter than width ends between two rows
    known[[0, len(order)]] = True
    low, high = np.array([0]), np.array([len(order)])
    for _ in range(width):
        rows = flat.ranges(low, high - low)
        interval = np.repeat(np.arange(len(low)), high - low)
        by = np.lexsort((rows, before[rows], interval))
        rows, interval, symbol = rows[by], interval[by], before[rows[by]]
        last = np.flatnonzero(np.append((interval[1:] != interval[:-1]) | (symbol[1:] != symbol[:-1]), True))
        first = np.append(0, last[:-1] + 1)
        low, high = longer[rows[first]], longer[rows[last]] + 1
        new = ~known[high]
        known[high] = True
        low, high = low[new], high[new]
        if not len(low):
            break
    shared = ~known
    starts = np.zeros(len(order), bool)
    starts[order[shared[:-1] | shared[1:]]] = True
    return starts


def _expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated strings of regions that share an anchor; rows come sorted by anchor."""
    def found(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        parts = [np.append(np.frombuffer(data, np.uint8), 0).astype(np.int64) for *_, data in rows]
        lengths = np.array([len(p) for p in parts])
        ends = np.cumsum(lengths)
        symbols = np.concatenate(parts)
        symbols[ends - 1] = 256 + np.arange(len(parts))
        starts = repeated_starts(symbols)
        regions, first, last = [], [], []
        edges = np.flatnonzero(np.diff(np.concatenate([[0], starts, [0]]).astype(np.int8)))
        for a, b in zip(edges[::2], edges[1::2], strict=True):
            own = int(np.searchsorted(ends, a, "right"))
            regions.append(rows[own][1])
            first.append(int(a - (ends - lengths)[own]))
            last.append(int(b - 1 - (ends - lengths)[own]))
        return pa.RecordBatch.from_arrays([pa.array(regions, pa.int64()), pa.array(first, pa.int32()), pa.array(last, pa.int32())],
                                          ["region", "first", "last"])

    held, size = [], 0
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "region", "data")), strict=True):
            if size > SORTED and row[0] != held[-1][0]:
                yield found(held)
                held, size = [], 0
            held.append(row)
            size += len(row[2])
    if held:
        yield found(held)


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts without the bytes that repeated strings cover."""
    out = []
    for text, found in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        data, kept, upto, removed, runs = text.encode("utf-8", "surrogatepass"), [], 0, 0, 0
        end = -1
        for span in sorted(found, key=lambda s: s["from"]):
            start, stop = span["from"], span["to"]
            if start > end:
                runs += 1
                kept.append(data[max(upto, 0): start])
                removed += stop - start
            else:
                removed += max(0, stop - end)
            end = upto = max(end, stop)
        kept.append(data[upto:])
        out.append({"kept": b"".join(kept), "n_removed": removed, "n_spans": runs})
    return pa.array(out, pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))


def _repeated_in_crowds(regions: DataFrame, folder: str) -> DataFrame:
    """Runs of repeated strings in regions (``anchor, region, data``) of crowded anchors."""
    string = F.explode(F.sequence(F.lit(0), F.octet_length("data") - WIDTH))
    (regions.select("anchor", "region", "data", string.alias("place"))
     .select("region", "place", F.xxhash64("anchor", F.expr(f"substring(data, place + 1, {WIDTH})")).alias("string"))
     .write.parquet(f"{folder}/strings"))
    strings = regions.sparkSession.read.parquet(f"{folder}/strings")
    repeated = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    # places that follow each other keep their distance to their rank; a region has under WIDTH of them
    run = F.col("place") - F.row_number().over(Window.partitionBy("region").orderBy("place"))
    return (strings.join(repeated, "string").select("region", "place", run.alias("run"))
            .groupBy("region", "run").agg(F.min("place").alias("first"), F.max("place").alias("last")).drop("run"))


def remove_repeats(docs: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Every document without its repeated bytes.

    Returns ``doc_id, n_bytes, n_removed, n_spans`` and ``kept`` (bytes, as a cut may fall
    inside a character).
    """
    spark, folder = docs.sparkSession, new_output_dir(docs.sparkSession, "repeats")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    (texts.where("doc_id is not null").mapInArrow(_read_regions, "doc_id long, at long, strings int, anchor long, region long")
     .write.parquet(f"{folder}/regions"))
    regions = spark.read.parquet(f"{folder}/regions")
    kinds = regions.groupBy("anchor", "region", "strings").agg(F.count("*").alias("copies"), F.first("doc_id").alias("doc_id"), F.first("at").alias("at"))
    (kinds.withColumn("kinds", F.count("*").over(Window.partitionBy("anchor"))).where("kinds > 1 or copies > 1")
     .write.parquet(f"{folder}/kinds"))
    kinds = spark.read.parquet(f"{folder}/kinds")
    data = F.substring(F.col("text").cast("binary"), (F.col("at") + 1).cast("int"), F.col("strings") + WIDTH - 1)
    (kinds.where("kinds > 1").join(texts.hint("merge"), "doc_id")
     .select("anchor", "region", data.alias("data"), (F.col("kinds") > crowded).alias("crowded")).write.parquet(f"{folder}/shared"))
    shared = spark.read.parquet(f"{folder}/shared")
    (shared.where("not crowded").select("anchor", "region", "data").repartition("anchor").sortWithinPartitions("anchor", "region")
     .mapInArrow(_expand, "region long, first int, last int")
     .unionByName(_repeated_in_crowds(shared.where("crowded"), folder)).write.parquet(f"{folder}/parts"))
    whole = kinds.where("copies > 1").select("region", F.lit(0).alias("first"), (F.col("strings") - 1).alias("last"))
    once = spark.read.parquet(f"{folder}/parts").join(whole.select("region"), "region", "left_anti")
    covered = F.struct((F.col("at") + F.col("first")).alias("from"), (F.col("at") + F.col("last") + WIDTH).alias("to"))
    spans = (regions.select("doc_id", "at", "region").join(whole.unionByName(once), "region")
             .groupBy("doc_id").agg(F.collect_list(covered).alias("spans")))
    found = F.arrow_udf(_cut, "kept binary, n_removed long, n_spans long")
    none = F.array().cast("array<struct<from:bigint,to:bigint>>")
    return (texts.join(spans.hint("merge"), "doc_id", "left").select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                                                      found("text", F.coalesce("spans", none)).alias("found"))
            .select("doc_id", "n_bytes", "found.n_removed", "found.n_spans", "found.kept"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of the rest."""
    return (remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))

"""Join documents whose word five-grams overlap (Jaccard similarity of 0.8 or more).

Candidates come from a MinHash LSH forest.  Each text has a signature per tree: a path
of hashes whose sorted order is a prefix trie, so texts next to each other share the
longest prefixes.  Prefixes are shortened only as far as the recall asked for needs.
A text is matched with its neighbours below the shortest prefix, and with the centre of
that branch, the text on its most travelled path.  Every candidate is verified on the
whole sets of five-grams.  Texts connected by verified links form a class.

Two steps make this whole.  Where a branch has more texts than these pairs cover and they
are not all in one class, each of its texts is compared with each other one.  Then links
are counted by comparing all texts of a class.  Both compare blocks of texts at once, so
that rows don't grow with the number of pairs.

Equal texts are joined first and count as one.  A text of one to four words is a single
gram; texts without words, and null ones, are in a class only with their equals.  Texts
of which no row has a ``doc_id`` are not compared and have a null class.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hangarflow.llm import flat
from hangarflow.llm.components import components
from hangarflow.llm.rows import text_hash, without
from hangarflow.session import new_output_dir

WORDS = 5
TREES = 16
#: Hashes on the path of a tree, two bytes each.
DEPTH = 8
#: Share of pairs at the similarity asked for that must meet below some shortest prefix.
RECALL = 0.995
#: Texts of a branch up to which neighbours are all pairs.
COVERED = 3
#: Texts and characters of a part of a group; two parts are compared at once.
PART_TEXTS = 500
PART_CHARS = 8_000_000
#: Five-grams whose texts are counted at once.
GRAMS = 8192

_SPACE = np.zeros(0x110000, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def shortest_prefix(similarity: float, recall: float = RECALL) -> int:
    """The longest prefix that pairs of this similarity share in some tree often enough."""
    met = [1 - (1 - similarity ** depth) ** TREES for depth in range(1, DEPTH + 1)]
    return max([depth for depth, share in enumerate(met, 1) if share >= recall], default=1)


def _overlapping(texts: list[str]) -> Iterator[tuple[int, str]]:
    """Rows and pieces of texts; the next piece of a long text repeats the last words."""
    for row, text in enumerate(texts):
        tail = ""
        for piece in flat.cut(text):
            yield row, tail + piece
            tail = " ".join((tail + piece).split()[1 - WORDS:]) + " " if len(text) > len(piece) else ""


def grams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows in rising order and the hashes of their word five-grams, in batches."""
    pieces = list(_overlapping(texts))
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
        for k in range(1, WORDS):
            there = np.minimum(at + k, len(words) - 1)
            hashed = flat.mix(hashed) + np.where(at + k < last, words[there], np.uint64(0))
        whole = (at + WORDS <= last) | ((at == np.repeat(bounds[:-1], counts)) & (np.repeat(counts, counts) < WORDS))
        yield np.repeat(rows, counts)[whole], flat.mix(hashed[whole])


def signatures(texts: list[str]) -> np.ndarray:
    """The paths of all trees for every text, a row each; zeros for texts without words."""
    draw = np.random.default_rng(7)
    factors = draw.integers(1, 1 << 63, TREES * DEPTH, np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.full((TREES * DEPTH, len(texts)), 0xFFFFFFFF, np.uint32)
    for rows, hashed in grams(texts):
        firsts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1])) if len(rows) else []
        if not len(firsts):
            continue
        for i, factor in enumerate(factors):
            low = np.minimum.reduceat(((hashed * factor) >> np.uint64(32)).astype(np.uint32), firsts)
            least[i, rows[firsts]] = np.minimum(least[i, rows[firsts]], low)
    none = (least == 0xFFFFFFFF).all(0)
    least[:, none] = 0
    return least.astype(np.uint16).T.copy()


def _sign(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in columns:
        keys, signs = [], []
        for start in range(0, len(column), 1000):
            texts = column.slice(start, 1000).fill_null("").to_pylist()
            keys += [hashlib.blake2b(t.encode("utf-8", "surrogatepass"), digest_size=16).digest() for t in texts]
            signs += [s.tobytes() if s.any() else None for s in signatures(texts)]
        yield pa.StructArray.from_arrays([pa.array(keys, pa.binary()), pa.array(signs, pa.binary())], ["text_key", "signature"])


def _gram_sets(texts: list[str]) -> list[np.ndarray]:
    found = [[] for _ in texts]
    for rows, hashed in grams(texts):
        cuts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1])) if len(rows) else []
        for at, part in zip(cuts, np.split(hashed, cuts[1:]), strict=True) if len(rows) else ():
            found[rows[at]].append(part)
    return [np.unique(np.concatenate(f)) if f else np.zeros(0, np.uint64) for f in found]


def similarity(left: list[str], right: list[str]) -> list[float]:
    """Exact Jaccard similarity of the five-grams of text pairs."""
    out = []
    for a, b in zip(_gram_sets(left), _gram_sets(right), strict=True):
        both = len(np.intersect1d(a, b, assume_unique=True))
        out.append(both / max(len(a) + len(b) - both, 1))
    return out


def similarities(texts: list[str]) -> np.ndarray:
    """Exact Jaccard similarity of the five-grams of each text with each other one."""
    sets = _gram_sets(texts)
    sizes = np.array([len(s) for s in sets])
    _, column, texts_with = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, common = np.repeat(np.arange(len(sets)), sizes), texts_with > 1
    row, column = row[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(sets), len(sets)))
    for first in range(0, int(common.sum()), GRAMS):
        here = slice(*np.searchsorted(column, [first, first + GRAMS]))
        has = np.zeros((len(sets), GRAMS), np.float32)
        has[row[here], column[here] - first] = 1
        both += has @ has.T
    return both / np.maximum(sizes[:, None] + sizes - both, 1)


def _forest(linked: np.ndarray) -> list[int | None]:
    """For every text one that it is linked to, so that these links alone connect what ``linked`` does."""
    via, seen = [None] * len(linked), np.zeros(len(linked), bool)
    for root in range(len(linked)):
        reached = [] if seen[root] else [root]
        seen[root] = True
        while reached:
            at = reached.pop()
            new = np.flatnonzero(linked[at] & ~seen).tolist()
            seen[new] = True
            reached += new
            for other in new:
                via[other] = at
    return via


def _compare(threshold: float) -> Callable[[pa.Table], pa.Table]:
    def compare(cell: pa.Table) -> pa.Table:
        ids, first = np.unique(cell["doc_id"].to_numpy(), return_index=True)
        part = cell["part"].to_numpy()[first]
        linked = similarities(cell["text"].take(pa.array(first)).to_pylist()) >= threshold
        if part.min() != part.max():
            linked &= part[:, None] != part  # pairs within a part have their own cell
        np.fill_diagonal(linked, False)
        via = [None if v is None else int(ids[v]) for v in _forest(linked)]
        return pa.table({"doc_id": pa.array(ids, pa.int64()), "links": pa.array(linked.sum(1), pa.int64()), "via": pa.array(via, pa.int64())})

    return compare


def compare_all(groups: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """Compare each text of a group (``group, doc_id, length``) with each other one.

    Returns ``doc_id, links, via`` for every two parts of a group: how many texts of the
    other part a text is linked to, and one of them; the latter connect all that are linked.
    """
    parts = F.ceil(F.greatest(F.count("*") / PART_TEXTS, F.sum("length") / PART_CHARS)).cast("int")
    sizes = groups.groupBy("group").agg(parts.alias("parts"))
    cells = (groups.join(sizes, "group").withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts").cast("int"))
             .select("group", "doc_id", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
             .select("group", "doc_id", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")))
    return (docs.select("doc_id", "text").join(cells, "doc_id").groupBy("group", "low", "high")
            .applyInArrow(_compare(threshold), "doc_id long, links long, via long"))


def _similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array([s for at in range(0, len(left), 500) for s in similarity(
        left.slice(at, 500).to_pylist(), right.slice(at, 500).to_pylist())], pa.float64())


def _paths(texts: DataFrame, depth: int) -> DataFrame:
    """The path of every text in every tree: a ``prefix`` of ``depth`` hashes and the ``rest``."""
    step = 2 * DEPTH
    return (texts.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))))
            .withColumn("prefix", F.expr(f"substring(signature, tree * {step} + 1, {2 * depth})"))
            .withColumn("rest", F.expr(f"substring(signature, tree * {step} + {2 * depth} + 1, {step - 2 * depth})"))
            .drop("signature"))


def candidates(texts: DataFrame, depth: int) -> DataFrame:
    """Pairs ``a < b`` of neighbours among texts (``doc_id, signature``) that meet below a prefix of ``depth``."""
    paths = _paths(texts.select("doc_id", "signature"), depth)
    branch = Window.partitionBy("tree", "prefix")
    order = branch.orderBy("rest", "doc_id")
    path = Window.partitionBy("tree", "prefix", "rest")
    met = (paths.withColumn("travelled", F.count("*").over(path)).withColumn("before", F.lag("doc_id", 1).over(order))
           .withColumn("second", F.lag("doc_id", 2).over(order))
           .withColumn("centre", F.max(F.struct("travelled", "rest", -F.col("doc_id"))).over(branch)))
    partner = F.explode(F.array_distinct(F.array("before", "second", -F.col("centre")["col3"])))
    pairs = met.where(F.col("before").isNotNull() | (F.col("doc_id") != -F.col("centre")["col3"])).select("doc_id", partner.alias("partner"))
    return (pairs.where("partner is not null and partner != doc_id")
            .select(F.least("doc_id", "partner").alias("a"), F.greatest("doc_id", "partner").alias("b")).distinct())


def mixed_branches(texts: DataFrame, classes: DataFrame, depth: int) -> DataFrame:
    """Texts (``group, doc_id, length``) of branches whose neighbours are not all pairs and not all of one class."""
    labelled = (texts.join(classes, F.col("doc_id") == F.col("node"), "left")
                .select("doc_id", "length", "signature", F.coalesce("label", "doc_id").alias("label")))
    paths = _paths(labelled, depth).select("doc_id", "length", "label", F.xxhash64("tree", "prefix").alias("group"))
    mixed = (paths.groupBy("group").agg(F.count("*").alias("texts"), F.min("label").alias("low"), F.max("label").alias("high"))
             .where((F.col("texts") > COVERED) & (F.col("low") < F.col("high"))).select("group"))
    return paths.join(mixed, "group").select("group", "doc_id", "length").distinct()


def join_similar(docs: DataFrame, threshold: float = 0.8, count_links: bool = True) -> DataFrame:
    """The class of every document, and how many other texts it is directly linked to.

    Counting links compares all texts of a class; without it ``links`` is null and time grows
    with the links that connect the class.

    Returns ``doc_id, text_hash, class_id`` (the smallest ``doc_id`` of the class), ``class_size`` and
    ``links``: verified pairs of different texts that this text is part of.
    """
    spark, folder = docs.sparkSession, new_output_dir(docs.sparkSession, "ngram-join")
    sign = F.arrow_udf(_sign, "text_key binary, signature binary")
    (docs.select("doc_id", text_hash(docs["text"]).alias("text_hash"), F.char_length("text").alias("length"), sign("text").alias("s"))
     .select("doc_id", "text_hash", "length", "s.*")
     .write.parquet(f"{folder}/signatures"))
    signed = spark.read.parquet(f"{folder}/signatures")
    (signed.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("signature").alias("signature"),
                                    F.first("length").alias("length"))
     .write.parquet(f"{folder}/texts"))
    texts = spark.read.parquet(f"{folder}/texts")
    comparable, depth = texts.where("signature is not null and doc_id is not null"), shortest_prefix(threshold)
    candidates(comparable, depth).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    docs.select("doc_id", "text").join(wanted.hint("merge"), "doc_id", "left_semi").write.parquet(f"{folder}/candidates")
    left, right = (spark.read.parquet(f"{folder}/candidates").toDF(k, f"{k}_text") for k in "ab")
    measured = F.arrow_udf(_similarity, "double")("a_text", "b_text")
    (pairs.join(left, "a").join(right, "b").where(measured >= threshold)
     .select("a", "b").write.parquet(f"{folder}/links"))
    links = spark.read.parquet(f"{folder}/links")
    mixed_branches(comparable, components(links, f"{folder}/near"), depth).write.parquet(f"{folder}/mixed")
    (compare_all(spark.read.parquet(f"{folder}/mixed"), docs, threshold).where("via is not null")
     .select(F.least("doc_id", "via").alias("a"), F.greatest("doc_id", "via").alias("b")).distinct().write.parquet(f"{folder}/more"))
    classes = components(links.unionByName(spark.read.parquet(f"{folder}/more")), f"{folder}/all")
    members = classes.join(comparable, F.col("doc_id") == F.col("node")).select(F.col("label").alias("group"), "doc_id", "length")
    counted = classes.withColumn("links", F.lit(None).cast("long"))
    if count_links:
        counted = classes.join(compare_all(members, docs, threshold).groupBy(F.col("doc_id").alias("node")).agg(F.sum("links").alias("links")), "node")
    links = F.coalesce("links", F.lit(0)) if count_links else F.col("links")
    named = (texts.join(counted, F.col("doc_id") == F.col("node"), "left")
             .select("text_key", F.coalesce("label", "doc_id").alias("class_id"), links.alias("links"), "copies"))
    named.write.parquet(f"{folder}/named")
    named = spark.read.parquet(f"{folder}/named")
    sizes = named.groupBy("class_id").agg(F.sum("copies").alias("class_size"))
    (named.join(sizes, "class_id", "left").withColumn("class_size", F.coalesce("class_size", "copies")).drop("copies")
     .write.parquet(f"{folder}/classes"))
    return (signed.select("doc_id", "text_hash", "text_key").join(spark.read.parquet(f"{folder}/classes"), "text_key")
            .select("doc_id", "text_hash", "class_id", "class_size", "links"))


def drop_similar(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One document of each class, the one with the smallest ``doc_id``, with all its columns."""
    return without(docs, join_similar(docs, threshold, count_links=False).where("doc_id != class_id"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of near-equal texts among all documents."""
    return join_similar(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("text_hash")

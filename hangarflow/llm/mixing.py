"""Mix sources to target weights by dealing equal blocks of words.

Every source gets a target number of words.  The mix is made of blocks of words of
equal length, its seats: a source with target ``t`` that has ``k`` seats bids
``t / (2k + 1)`` for the next one, and the highest bid wins (Sainte-Laguë).  Consecutive
seats fill one shard after another, so every shard has whole-number quotas near the
weights.  A source then fills its seats with its documents in a seeded order, starting
again once all of them are used.  A document goes whole to the seat in which it starts.
What whole seats leave of a target is settled by documents: a source gives all its
documents as often as they fit its target, then some more in order, and last the one that
comes closest.  So a source of a few documents meets its target beside any larger one.

Sizes are counts of words (runs without ASCII white space).  A null text has no
words and takes no part; documents with a null source form a source of their own.
Extra columns are ignored, and an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hangarflow.session import new_output_dir

WORD = r"[^\x20\x09-\x0D]+"

#: Blocks that a whole mix is made of, whatever its size: the error of a source's
#: share of a shard is about half a block.
BLOCKS = 100_000

#: Parts of a source's stream whose lengths are added up first, so that no task
#: numbers the documents of a whole source.
STREAM_PARTS = 1024


def source_targets(sources: DataFrame, weights: tuple[int, ...], share: float, repeats: int) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in code point order, null last, take the weights in turn and share
    ``share`` times all words.  No target exceeds ``repeats`` times its source; what
    is cut off goes to the others by weight.  Raising one common level until the
    words are used up gives that result: a source is full once the level reaches
    ``repeats * source_size / weight``.
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = (sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
               .withColumn("most", repeats * F.col("source_size"))
               .withColumn("full_at", F.col("most") / F.col("weight"))
               .withColumn("words", share * F.sum("source_size").over(everything)))
    earlier = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("words") - F.coalesce(F.sum("most").over(earlier), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"]
    return (weighed.withColumn("level", left / weight_left).withColumn("level", level)
            .select("source", "source_size",
                    F.least(F.col("most").cast("double"), F.coalesce(F.col("weight") * F.col("level"), F.col("most").cast("double"))).alias("target")))


def seat_quotas(targets: DataFrame, block: int, shards: int, repeats: int) -> DataFrame:
    """Add each source's number of ``blocks`` and its ``filled`` seats up to the end of each shard."""
    blocks = F.ceil(F.col("source_size") / block)
    seats = targets.agg(F.round(F.sum("target") / block).cast("long")).first()[0] or 0
    bids = (targets.where("target > 0")
            .select("source", "target", F.explode(F.sequence(F.lit(0).cast("long"), repeats * blocks - 1)).alias("held"))
            .select("source", "held", (F.col("target") / (2 * F.col("held") + 1)).alias("bid")))
    seat = F.row_number().over(Window.orderBy(F.desc("bid"), F.col("source").asc_nulls_last())) - 1
    won = bids.withColumn("seat", seat).where(F.col("seat") < seats)
    shard = F.floor(F.col("seat") * shards / max(seats, 1))
    filled = won.groupBy(F.col("source").alias("winner")).agg(F.array(*[F.count(F.when(shard <= s, 1)) for s in range(shards)]).alias("filled"))
    return (targets.join(filled, F.col("source").eqNullSafe(F.col("winner")), "left")
            .select("source", "source_size", "target", blocks.alias("blocks"),
                    F.coalesce("filled", F.array_repeat(F.lit(0).cast("long"), shards)).alias("filled")))


def _source_key() -> Column:
    return F.struct(F.col("source").isNull(), F.coalesce("source", F.lit("")))


def _stream(sized: DataFrame, seed: int) -> DataFrame:
    """Add ``start``: the number of words before each document in its source's stream.

    Documents longer than the last, partial pass (``left``) come after all others.
    """
    part = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(STREAM_PARTS)).cast("int")
    rows = sized.withColumn("part", part + F.when(F.col("size") > F.col("left") + 0.5, STREAM_PARTS).otherwise(0))
    before = Window.partitionBy("source_key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("source_key", "part").agg(F.sum("size").alias("words"))
             .select("source_key", "part", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset")))
    within = Window.partitionBy("source_key", "part").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(parts, ["source_key", "part"])
            .select("doc_id", "source_key", "size", "source_size", "target", "passes", "left", (F.col("offset") + F.col("ahead")).alias("start")))


def _closing(placed: DataFrame) -> DataFrame:
    """The document (``closing``, its start) that brings a source closest to its target after those that fit.

    A source that nothing else is taken of gives its closest document in any case.
    """
    others = placed.where((F.col("size") > 0) & (F.col("target") > 0) & ~_fits())
    ends = others.groupBy("source_key").agg(F.min("start").alias("end"))
    short = F.col("left") - F.col("end")
    best = (others.join(ends, "source_key").groupBy("source_key")
            .agg(F.min(F.struct(F.abs(short - F.col("size")).alias("gap"), "start")).alias("best"),
                 F.first(short).alias("short"), F.first(F.col("passes") + F.col("end")).alias("taken")))
    return best.where("best.gap < short or taken = 0").select("source_key", F.col("best.start").alias("closing"))


def _fits() -> Column:
    return F.col("start") + F.col("size") <= F.col("left") + 0.5


def _shards(block: int) -> Column:
    """The shard of each copy of a document that the mix takes: that of the seat in which the copy starts.

    Copies behind their source's last seat are spread over all shards.
    """
    def of(copy: Column) -> Column:
        seat = F.floor((copy * F.col("source_size") + F.col("start")) / block)
        shard = F.size(F.filter("filled", lambda f: f <= seat))
        return F.when(shard < F.size("filled"), shard).otherwise(
            F.pmod(F.xxhash64("source_key", "start", copy), F.size("filled")).cast("int"))

    last = F.when(_fits() | F.coalesce(F.col("start") == F.col("closing"), F.lit(False)), 1).otherwise(0)
    copies = F.when(F.col("size") > 0, F.col("passes") + last).otherwise(0).cast("int")
    return F.transform(F.filter(F.sequence(F.lit(0), copies), lambda copy: copy < copies), of)


def mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, repeats: int = 2,
        shards: int = 16, seed: int = 42) -> DataFrame:
    """What the mix takes of every document.

    Returns ``doc_id, size, source_size, target, taken`` and ``shards``: the shard of each
    copy taken.  ``taken`` counts the words of all copies; no document is taken more than
    ``repeats`` times.
    """
    spark, folder = docs.sparkSession, new_output_dir(docs.sparkSession, "mixing")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    docs.select("doc_id", "source", size.alias("size")).write.parquet(f"{folder}/sizes")
    sized = spark.read.parquet(f"{folder}/sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_targets(sources, weights, share, repeats).write.parquet(f"{folder}/targets")
    targets = spark.read.parquet(f"{folder}/targets")
    block = max(1, round((targets.agg(F.sum("target")).first()[0] or 0) / BLOCKS))
    seat_quotas(targets, block, shards, repeats).write.parquet(f"{folder}/quotas")
    quotas = (spark.read.parquet(f"{folder}/quotas").withColumn("source_key", _source_key())
              .withColumn("passes", F.floor(F.col("target") / F.greatest("source_size", F.lit(1))))
              .withColumn("left", F.col("target") - F.col("passes") * F.col("source_size")))
    goals = quotas.select("source_key", "source_size", "target", "passes", "left")
    _stream(sized.withColumn("source_key", _source_key()).join(goals, "source_key"), seed).write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")
    return (placed.join(quotas.select("source_key", "filled"), "source_key").join(_closing(placed), "source_key", "left")
            .withColumn("shards", _shards(block))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents: one row, with the whole text, for each copy taken.

    Rows have the columns of ``docs``.  Rows that repeat a ``doc_id`` are taken alike, and
    rows without one are not taken.
    """
    copies = (mix(docs, **options).where("taken > 0").groupBy("doc_id")
              .agg(F.first("shards").alias("shards")).select("doc_id", F.explode("shards")).select("doc_id"))
    return docs.join(copies, "doc_id").select(*docs.columns)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document a 5:2:1 mix of one and a half times all words takes, and into which shards."""
    return mix(spark.read.parquet(f"{tables_dir}/documents.parquet"))

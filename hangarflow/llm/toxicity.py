"""Predict toxicity labels with a chain of linear models.

Labels are predicted one after another.  Each model sees which telling words and word
beginnings a text has, and the probabilities of all earlier labels, so it can use how
labels go together.  For training, those probabilities come from models that did not
see the text in question (out-of-fold), as they will for new texts.

Models are fitted on a bounded, seeded sample of labelled rows and score every whole
text.  A null or wordless text has no words and gets the base rate.  Rows with a null in
any label are not learned from; without usable labels all probabilities are 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarflow.llm import flat
from hangarflow.llm.rows import text_hash, without

#: Labelled rows that the models are fitted on at most, about.
TRAINING_ROWS = 8_000

#: Labels in the order of the chain; the last one decides.
LABELS = ("quality", "toxic")

#: Words and beginnings that the models look at, for each label.
TELLING = 400

#: Lengths of the word beginnings looked at, besides whole words.
BEGINNINGS = (3, 4, 5, 6, 7)

FOLDS = 3


def _features(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and hashes of all words and word beginnings, batch by batch."""
    for batch in flat.batches(texts):
        own = flat.letters()[flat.code_points("\n".join(t for *_, t in batch) + "\n")]
        edge = np.flatnonzero(np.diff(np.append(0, own != 0)))
        starts, ends = edge[::2], edge[1::2]
        rows = np.repeat([row for row, *_ in batch], np.diff(np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for *_, t in batch)]))))
        hashes = flat.SpanHashes(own)
        yield rows, hashes(starts, ends).view(np.int64)
        for length in BEGINNINGS:
            longer = ends - starts > length
            yield rows[longer], hashes(starts[longer], starts[longer] + length).view(np.int64) + length


def _fitted(inputs: np.ndarray, label: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, the last one for the constant, by Newton steps."""
    inputs = np.hstack([inputs, np.ones((len(inputs), 1))])
    weights, ridge = np.zeros(inputs.shape[1]), np.full(inputs.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + np.diag(ridge)
        step = np.linalg.solve(curve, inputs.T @ (label - chance) - ridge * weights)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def _chance(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(inputs @ weights[:-1] + weights[-1], -30, 30)))


@dataclass
class ToxicityChain:
    """Hashes of the telling words in order, and the weights of each label's model."""

    labels: tuple[str, ...]
    telling: np.ndarray
    weights: list[np.ndarray]

    def found(self, texts: list[str]) -> np.ndarray:
        """For every text (row) which telling words (columns) it has."""
        has = np.zeros((len(texts), len(self.telling)), bool)
        for rows, hashes in _features(texts):
            at = np.minimum(np.searchsorted(self.telling, hashes), len(self.telling) - 1)
            hit = self.telling[at] == hashes
            has[rows[hit], at[hit]] = True
        return has

    def predict(self, texts: list[str]) -> np.ndarray:
        """A column of probabilities per label."""
        inputs = self.found(texts).astype(np.float32)
        for weights in self.weights:
            inputs = np.hstack([inputs, _chance(inputs, weights)[:, None]])
        return inputs[:, len(self.telling):]


def _telling(sample: DataFrame, names: tuple[str, ...], totals: np.ndarray, rows: int) -> np.ndarray:
    """The words and beginnings whose share of texts differs most with each label."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), 200):
                part = frame.iloc[start: start + 200]
                seen = [pd.DataFrame({"row": r, "feature": h}) for r, h in _features(part.text.fillna("").tolist())]
                has = pd.concat(seen).drop_duplicates()
                out = part[list(names)].iloc[has.row].reset_index(drop=True).assign(feature=has.feature.to_numpy(), texts=1)
                yield out.groupby("feature", as_index=False).sum()

    schema = "feature long, texts long, " + ", ".join(f"`{n}` double" for n in names)
    counts = (sample.mapInPandas(lambda frames: (f[["feature", "texts", *names]] for f in count(frames)), schema)
              .groupBy("feature").agg(*[F.sum(n).alias(n) for n in ("texts", *names)]).where(f"texts >= {min(5, 1 + rows // 100)}"))
    chosen = []
    for name, total in zip(names, totals, strict=True):
        share = F.col("texts") / rows
        expected = share * float(total)
        surprise = F.abs(F.col(name) - expected) / F.sqrt(expected * (1 - share) * (1 - float(total) / rows) + 0.5)
        chosen += [r["feature"] for r in counts.orderBy(F.desc(surprise), "feature").limit(TELLING).collect()]
    return np.unique(np.array(chosen, np.int64))


def fit(docs: DataFrame, labels: DataFrame, names: tuple[str, ...] = LABELS, training_rows: int = TRAINING_ROWS) -> ToxicityChain | None:
    """Fit the chain on ``docs`` joined with their ``labels``; None without usable rows."""
    known = labels.select("doc_id", *[F.col(n).cast("double").alias(n) for n in names]).dropna()
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    chosen = known.where(draw < training_rows / max(known.count(), 1))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").persist()
    try:
        rows, *totals = sample.agg(F.count("*"), *[F.sum(n) for n in names]).first()
        telling = _telling(sample.drop("doc_id"), names, np.array(totals, float), rows) if rows else np.zeros(0)
        if not len(telling):
            return None
        chain = ToxicityChain(names, telling, [])

        def look(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                has = chain.found(frame.text.fillna("").tolist())
                yield frame[["doc_id", *names]].assign(has=[np.packbits(h).tobytes() for h in has])

        schema = "doc_id long, " + ", ".join(f"`{n}` double" for n in names) + ", has binary"
        seen = sample.mapInPandas(look, schema).toPandas().sort_values("doc_id")
    finally:
        sample.unpersist()
    inputs = np.unpackbits(np.array([np.frombuffer(h, np.uint8) for h in seen.has]), axis=1)[:, : len(telling)].astype(np.float64)
    fold = np.arange(len(seen)) % FOLDS
    for name in names:
        label, unseen = seen[name].to_numpy(), np.zeros(len(seen))
        chain.weights.append(_fitted(inputs, label))
        for k in range(FOLDS if name != names[-1] else 0):
            unseen[fold == k] = _chance(inputs[fold == k], _fitted(inputs[fold != k], label[fold != k]))
        inputs = np.hstack([inputs, unseen[:, None]])
    return chain


def _scored(docs: DataFrame, labels: DataFrame, names: tuple[str, ...], threshold: float) -> DataFrame:
    chain = fit(docs, labels, names)

    @F.arrow_udf("array<double>")
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array(list(chain.predict(column.fill_null("").to_pylist()).astype(float)), pa.list_(pa.float64()))

    chances = run(F.col("text")) if chain else F.array(*[F.lit(0.0) for _ in names])
    return (docs.select("doc_id", text_hash(docs["text"]).alias("text_hash"), chances.alias("chances"))
            .select("doc_id", "text_hash", *[F.col("chances")[i].alias(f"{n}_probability") for i, n in enumerate(names)])
            .withColumn("toxic", F.col(f"{names[-1]}_probability") >= threshold))


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, names: tuple[str, ...] = LABELS) -> DataFrame:
    """Probabilities of every document, and ``toxic`` where the last label's reaches ``threshold``.

    Returns ``doc_id``, a ``<label>_probability`` for each label in ``names``, and ``toxic``.
    """
    return _scored(docs, labels, names, threshold).drop("text_hash")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not toxic, with all their columns; a repeated row stays once."""
    return without(docs, _scored(docs, labels, LABELS, 0.5).where("toxic"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the table of labels."""
    read = spark.read.parquet
    return score_documents(read(f"{tables_dir}/documents.parquet"), read(f"{tables_dir}/labels.parquet"))

"""Identify the language of texts with character models per language.

Each language has an interpolated Kneser-Ney model of letter sequences.  Upper case is
folded and every run of other characters reads as one space.  A sequence is packed
into one number from a short hash of each character; the numbers of all languages lie
in one sorted array, with a column of log-probabilities per language.  The language
with the lowest cross-entropy per character wins.

Labelled texts set aside from the counts calibrate two things: how far apart the
entropies must be for a given confidence, and the entropy above which a text is
rejected as none of the known languages.

A text that is null or has no letter gets ``und``, as does every text when no labelled
text has letters.  Ties go to the first language in code point order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarflow.llm import flat

#: Characters in the longest sequence counted; up to four fit one packed number.
ORDER = 3

#: Labelled texts per language that the models learn from, about; one in five of them calibrates.
TRAINING_TEXTS = 800

_BITS = 15


@cache
def _folded() -> np.ndarray:
    """For every code point a short hash of its lower-case letter, or 0 if it is no letter."""
    letters = flat.letters().astype(np.uint64)
    hashed = np.where(letters < 0x600, letters, flat.mix(letters) % np.uint64((1 << _BITS) - 0x600) + np.uint64(0x600))
    return hashed.astype(np.int64)


def _letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Character hashes of texts end to end, each between spaces, and where each begins."""
    points = flat.code_points(" " + " ".join(texts) + " ")
    ends = np.cumsum([1 + len(t) for t in texts])
    own = _folded()[points]
    keep = np.append(True, (own[1:] != 0) | (own[:-1] != 0))
    keep[ends] = True
    place = np.cumsum(keep) - 1
    return own[keep], place[np.append(0, ends)]


def _grams(own: np.ndarray, n: int) -> np.ndarray:
    """The packed sequence of ``n`` characters that ends at each place, padded with spaces."""
    packed = own.copy()
    for back in range(1, n):
        packed[back:] |= own[:-back] << (_BITS * back)
    return packed


@dataclass
class LanguageModels:
    """Log-probabilities of sequences, and weights of shorter ones after unseen sequences."""

    languages: list[str]
    grams: list[np.ndarray]
    logs: list[np.ndarray]
    contexts: list[np.ndarray]
    weights: list[np.ndarray]
    spread: float = 1.0
    limits: np.ndarray | None = None

    def log_probabilities(self, packed: np.ndarray, n: int) -> np.ndarray:
        """A row per sequence of ``n`` characters: log-probability of its last one by language."""
        if n == 0:
            return np.full((len(packed), len(self.languages)), -np.log(1 << _BITS), np.float32)
        keys = self.grams[n]
        at = np.minimum(np.searchsorted(keys, packed), len(keys) - 1)
        out = self.logs[n][at]
        missing = np.flatnonzero(keys[at] != packed)
        if len(missing):
            rest, before = packed[missing], self.contexts[n]
            at = np.minimum(np.searchsorted(before, rest >> _BITS), len(before) - 1)
            weight = np.where((before[at] == rest >> _BITS)[:, None], self.weights[n][at], np.float32(0))
            out[missing] = weight + self.log_probabilities(rest & ((1 << _BITS * (n - 1)) - 1), n - 1)
        return out

    def entropies(self, texts: list[str]) -> np.ndarray:
        """Cross-entropy per character of every text, a column per language; NaN without letters."""
        sums, sizes = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for batch in flat.batches(texts):
            own, begins = _letters([t for *_, t in batch])
            sequences = _grams(own, len(self.grams) - 1)
            logs = np.add.reduceat(self.log_probabilities(sequences, len(self.grams) - 1), begins[:-1], axis=0, dtype=np.float64)
            letters = np.add.reduceat(own != 0, begins[:-1], dtype=np.int64)
            for (row, _, _), log, size, some in zip(batch, logs, np.diff(begins), letters, strict=True):
                sums[row] += log
                sizes[row] += size if some or sizes[row] else 0
        return np.where(sizes[:, None] > 0, -sums / np.maximum(sizes, 1)[:, None], np.nan)

    def predict(self, texts: list[str]) -> pd.DataFrame:
        """``language``, its ``score`` from 0 to 1, and whether it is ``accepted``."""
        bits = self.entropies(texts)
        none = np.isnan(bits[:, 0])
        bits[none] = 0
        best = bits.argmin(1)
        least = bits[np.arange(len(bits)), best]
        score = 1 / np.exp((least[:, None] - bits) / self.spread).sum(1)
        accepted = ~none & (least <= (np.inf if self.limits is None else self.limits[best]))
        return pd.DataFrame({"language": np.where(none, "und", np.array(self.languages, object)[best]),
                             "score": np.where(none, 0.0, score), "accepted": accepted})


def _smoothed(counts: pd.DataFrame, languages: list[str]) -> LanguageModels:
    """Kneser-Ney models from counts of the longest sequences (``lang, gram, n``)."""
    models = LanguageModels(languages, [np.zeros(1, np.int64)], [np.zeros((1, len(languages)), np.float32)],
                            [np.zeros(1, np.int64)], [np.zeros((1, len(languages)), np.float32)])
    tables = {ORDER: counts}
    for n in range(ORDER - 1, 0, -1):  # a shorter sequence counts the characters met in front of it
        longer = tables[n + 1]
        tables[n] = longer.assign(gram=longer.gram & ((1 << _BITS * n) - 1)).groupby(["lang", "gram"]).size().reset_index(name="n")
    for n in range(1, ORDER + 1):
        table = tables[n].assign(context=tables[n].gram.to_numpy() >> _BITS)
        grams, contexts = np.unique(table.gram), np.unique(table.context)
        seen, weight = np.zeros((len(grams), len(languages))), np.zeros((len(contexts), len(languages)), np.float32)
        kept = np.ones((len(contexts), len(languages)))
        for i, language in enumerate(languages):
            own = table[table.lang == language]
            once, twice = (own.n == 1).sum(), (own.n == 2).sum()
            discount = max(0.1, min(0.9, once / max(once + 2 * twice, 1)))
            totals = own.groupby("context").n.agg(["sum", "size"])
            at = np.searchsorted(contexts, totals.index)
            kept[at, i] = discount * totals["size"] / totals["sum"]
            seen[np.searchsorted(grams, own.gram), i] = (own.n - discount) / own.context.map(totals["sum"])
        weight[:] = np.log(kept)
        shorter = np.exp(models.log_probabilities(grams & ((1 << _BITS * (n - 1)) - 1), n - 1))
        whole = seen + kept[np.searchsorted(contexts, grams >> _BITS)] * shorter
        models.grams.append(grams)
        models.logs.append(np.log(whole).astype(np.float32))
        models.contexts.append(contexts)
        models.weights.append(weight)
    return models


def _calibrate(models: LanguageModels, texts: pd.DataFrame) -> None:
    """Set the spread of scores and each language's entropy limit from texts set aside."""
    bits = np.array(texts.bits.tolist()).reshape(len(texts), -1)
    own = texts.lang.map(models.languages.index).to_numpy()
    gaps = bits - bits.min(1, keepdims=True)

    def loss(spread: float) -> float:
        return float(np.mean(gaps[np.arange(len(own)), own] / spread + np.log(np.exp(-gaps / spread).sum(1))))

    models.spread = min(np.geomspace(0.02, 2, 24), key=loss)
    right = bits[np.arange(len(own)), own]
    usual, width = right.mean(), right.std() + 0.05
    models.limits = np.array([(r.mean() + 5 * max(r.std(), width)) if len(r := right[own == i]) > 4 else usual + 5 * width
                              for i in range(len(models.languages))])


def fit(labelled: DataFrame, texts_per_language: int = TRAINING_TEXTS) -> LanguageModels | None:
    """Learn from rows with ``doc_id, text, lang``; a seeded sample of about ``texts_per_language`` each."""
    known = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return None
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, texts_per_language / n)]), F.col("lang"))
    sample = known.where(draw < share).withColumn("aside", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)) == 0)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for language, own in frame.groupby("lang"):
                for batch in flat.batches(own.text):
                    grams, n = np.unique(_grams(_letters([t for *_, t in batch])[0], ORDER), return_counts=True)
                    yield pd.DataFrame({"lang": language, "gram": grams, "n": n})

    counts = (sample.where("not aside").select("lang", "text").mapInPandas(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).where("gram != 0").toPandas())
    if counts.empty:
        return None
    models = _smoothed(counts, sorted(counts.lang.unique()))

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"lang": frame.lang, "bits": list(models.entropies(frame.text.tolist()))})

    aside = sample.where("aside").select("lang", "text").mapInPandas(measure, "lang string, bits array<double>").toPandas()
    aside = aside[aside.lang.isin(models.languages) & aside.bits.map(lambda b: len(b) > 0 and b[0] == b[0]).astype(bool)]
    if len(aside):
        _calibrate(models, aside)
    return models


def identify(text: Column, models: LanguageModels | None) -> Column:
    """A struct of ``language``, ``score`` and ``accepted`` for a column of texts."""
    if models is None:
        return F.struct(F.lit("und").alias("language"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))

    @F.arrow_udf("language string, score double, accepted boolean")
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.RecordBatch.from_pandas(models.predict(column.fill_null("").to_pylist()), preserve_index=False).to_struct_array()

    return run(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of all documents, learned from three quarters of the labelled ones."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    models = fit(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), models).alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.accepted"))

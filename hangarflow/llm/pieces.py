"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

Texts of a batch are cut into words, each with the spaces before it, and every
distinct word is encoded once.  All words lie in one flat array of symbols.  A round
finds the best-ranked neighbouring pair of every word, merges its leftmost one in all
words at once and closes the gaps; finished words leave the array.  Rounds go on
until no pair is in the vocabulary.  Characters outside the vocabulary become bytes.

Supports BPE models without a normalisation table that keep extra white space, add a
space in front and fall back to bytes; others are refused.  A null text counts as
empty and gives only the end id.  Long texts are cut between words, never shortened.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarflow.llm import flat

SPACE = 0x2581
_NONE = np.iinfo(np.int32).max

#: Words with more symbols are merged one by one with a heap: rounds would take as
#: many passes over the word as it has merges.
LONG_WORD = 256

#: Distinct words that one task remembers before it starts afresh.
KEPT_WORDS = 200_000

#: Texts turned into Python objects at once.
ROWS = 500


@dataclass(frozen=True)
class Pieces:
    """A vocabulary: ids of single characters, and what each pair of ids merges to."""

    texts: list[bytes]
    first_byte: int
    end: int
    characters: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    ranks: np.ndarray

    def merge(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (smaller is better) and id of merged pairs; ids under 0 never merge."""
        keys = left.astype(np.int64) * len(self.texts) + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        found = (self.pairs[at] == keys) & (left >= 0) & (right >= 0)
        return np.where(found, self.ranks[at], _NONE), self.merged[at]


def load_pieces(path: str) -> Pieces:
    from sentencepiece import sentencepiece_model_pb2

    with open(path, "rb") as file:
        model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    rules, kinds = model.normalizer_spec, model.SentencePiece
    if (model.trainer_spec.model_type != 2 or rules.precompiled_charsmap or rules.remove_extra_whitespaces
            or not rules.add_dummy_prefix or not model.trainer_spec.byte_fallback
            or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in model.pieces)):
        raise ValueError(f"{path} is not a plain BPE model with byte fallback")
    ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
    if any("▁" in p.lstrip("▁") for p in ids):
        raise ValueError(f"{path} has pieces that span words")
    order = {s: r for r, s in enumerate(sorted({model.pieces[i].score for i in ids.values()}, reverse=True))}
    characters = np.full(0x110000, -1, np.int32)
    for piece, i in ids.items():
        if len(piece) == 1:
            characters[ord(piece)] = i
    pairs = sorted((ids[p[:k]] * len(model.pieces) + ids[p[k:]], i, order[model.pieces[i].score])
                   for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids)
    keys, merged, ranks = (np.array(x, t) for x, t in zip(zip(*pairs, strict=True), (np.int64, np.int32, np.int32), strict=True))
    first = next(i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE)
    texts = [bytes([i - first]) if p.type == kinds.BYTE else p.piece.replace("▁", " ").encode() if p.type == kinds.NORMAL else b""
             for i, p in enumerate(model.pieces)]
    end = next(i for i, p in enumerate(model.pieces) if p.piece == model.trainer_spec.eos_piece)
    return Pieces(texts, first, end, characters, keys, merged, ranks)


def _merge_long(pieces: Pieces, symbols: list[int]) -> list[int]:
    """Merge one long word, best pair first and leftmost among equals."""
    after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
    known = dict(zip(pieces.pairs.tolist(), zip(pieces.ranks.tolist(), pieces.merged.tolist(), strict=True), strict=True)) \
        if len(symbols) > len(pieces.pairs) else None

    def pair(i: int) -> tuple[int, int, int, int, int] | None:
        j = after[i] if i >= 0 else len(symbols)
        if j >= len(symbols) or symbols[i] < 0 or symbols[j] < 0:
            return None
        key = symbols[i] * len(pieces.texts) + symbols[j]
        if known is not None:
            found = known.get(key)
            return found and (found[0], i, symbols[i], symbols[j], found[1])
        at = int(np.searchsorted(pieces.pairs, key))
        if at == len(pieces.pairs) or pieces.pairs[at] != key:
            return None
        return int(pieces.ranks[at]), i, symbols[i], symbols[j], int(pieces.merged[at])

    heap = [p for i in range(len(symbols)) if (p := pair(i))]
    heapq.heapify(heap)
    gone = [False] * len(symbols)
    while heap:
        _, i, left, right, merged = heapq.heappop(heap)
        j = after[i]
        if gone[i] or j >= len(symbols) or symbols[i] != left or symbols[j] != right:
            continue
        symbols[i], gone[j], after[i] = merged, True, after[j]
        if after[j] < len(symbols):
            before[after[j]] = i
        for k in (before[i], i):
            if k >= 0 and (p := pair(k)):
                heapq.heappush(heap, p)
    return [s for s, g in zip(symbols, gone, strict=True) if not g]


def _merge_words(pieces: Pieces, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge all words; returns their symbols end to end and their new lengths."""
    word = np.repeat(np.arange(len(lengths)), lengths)
    done_symbols, done_words = [], []
    for w in np.flatnonzero(lengths > LONG_WORD):
        own = word == w
        merged = _merge_long(pieces, symbols[own].tolist())
        done_symbols.append(np.array(merged, np.int64))
        done_words.append(np.full(len(merged), w))
        symbols, word = symbols[~own], word[~own]
    last = np.ones(len(word), bool)
    last[:-1] = word[1:] != word[:-1]
    rank, merged = pieces.merge(symbols, np.append(symbols[1:], -1))
    rank[last] = _NONE
    while len(word):
        starts = np.flatnonzero(np.append(True, last[:-1]))
        counts = np.diff(np.append(starts, len(word)))
        best = np.minimum.reduceat(rank, starts)
        going = np.repeat(best < _NONE, counts)
        if not going.all():
            done_symbols.append(symbols[~going])
            done_words.append(word[~going])
            symbols, word, last, rank, merged = (x[going] for x in (symbols, word, last, rank, merged))
            counts, best = counts[best < _NONE], best[best < _NONE]
            if not len(word):
                break
        at = np.flatnonzero(rank == np.repeat(best, counts))
        at = at[np.append(True, word[at[1:]] != word[at[:-1]])]
        symbols[at], last[at] = merged[at], last[at + 1]
        keep = np.ones(len(word), bool)
        keep[at + 1] = False
        symbols, word, last, rank, merged = (x[keep] for x in (symbols, word, last, rank, merged))
        at -= np.arange(len(at))
        for i in (at, at[at > 0] - 1):
            rank[i], merged[i] = pieces.merge(symbols[i], symbols[np.minimum(i + 1, len(symbols) - 1)])
            rank[i[last[i]]] = _NONE
    symbols, word = np.concatenate(done_symbols), np.concatenate(done_words)
    order = np.argsort(word, kind="stable")
    return symbols[order], np.bincount(word, minlength=len(lengths))


def _with_bytes(pieces: Pieces, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace characters outside the vocabulary, held as ``-1 - code point``, by their bytes."""
    point = -1 - symbols
    width = np.where(symbols >= 0, 1, 1 + (point >= 0x80) + (point >= 0x800) + (point >= 0x10000))
    out = np.repeat(symbols, width)
    left = np.repeat(np.cumsum(width), width) - np.arange(len(out)) - 1
    first = np.append(True, left[:-1] == 0) if len(out) else np.zeros(0, bool)
    point, wide = -1 - out, np.repeat(width, width)
    lead = np.array([0, 0, 0xC0, 0xE0, 0xF0])[wide]
    byte = np.where(first, lead | (point >> (6 * left)), 0x80 | ((point >> (6 * left)) & 0x3F))
    words = np.repeat(np.arange(len(lengths)), lengths)
    return np.where(out >= 0, out, pieces.first_byte + byte), np.bincount(words, weights=width, minlength=len(lengths)).astype(np.int64)


class Encoder:
    """Encodes texts and remembers the words it has met, up to ``KEPT_WORDS``."""

    def __init__(self, pieces: Pieces) -> None:
        self.pieces = pieces
        self._forget()

    def _forget(self) -> None:
        self.places: dict[int, int] = {}
        self.symbols, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def _words(self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The place of every word among those remembered, after encoding the new ones."""
        hashes, first, which = np.unique(flat.SpanHashes(points)(starts, ends), return_index=True, return_inverse=True)
        if len(self.places) > KEPT_WORDS:
            self._forget()
        keys = hashes.tolist()
        new = first[[k not in self.places for k in keys]] if keys else first
        if len(new):
            lengths = ends[new] - starts[new]
            own = points[flat.ranges(starts[new], lengths)].astype(np.int64)
            known = self.pieces.characters[own].astype(np.int64)
            symbols, lengths = _with_bytes(self.pieces, *_merge_words(self.pieces, np.where(known >= 0, known, -1 - own), lengths))
            self.places.update(zip((k for k in keys if k not in self.places), range(len(self.lengths), len(self.lengths) + len(new)), strict=False))
            self.symbols = np.concatenate([self.symbols, symbols.astype(np.int32)])
            self.lengths = np.concatenate([self.lengths, lengths])
        return np.array([self.places[k] for k in keys], np.int64)[which]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, each text closed by the end id, and their counts."""
        ids, counts, previous = [], np.ones(len(texts), np.int64), 0
        for batch in flat.batches(texts):
            parts = ["▁" * (part == 0 and text != "") + text.replace(" ", "▁") for _, part, text in batch]
            points = flat.code_points("".join(parts))
            begins = np.cumsum([0, *map(len, parts)])
            space = points == SPACE
            start = space & ~np.append(False, space[:-1])[: len(space)]
            start[begins[:-1][begins[:-1] < len(points)]] = True
            starts = np.flatnonzero(start)
            words = self._words(points, starts, np.append(starts[1:], len(points))[: len(starts)])
            each = self.lengths[words]
            made = self.symbols[flat.ranges((np.cumsum(self.lengths) - self.lengths)[words], each)]
            edges = np.append(0, np.cumsum(each))[np.searchsorted(starts, begins)]
            for (row, _, _), a, b in zip(batch, edges[:-1], edges[1:], strict=True):
                ids += [[self.pieces.end]] * (row - previous) + [made[a:b]]
                counts[row] += b - a
                previous = row
        return np.concatenate([*ids, [self.pieces.end]]).astype(np.int32) if texts else np.zeros(0, np.int32), counts


def decode_ids(pieces: Pieces, ids: list[int]) -> str:
    """The text of a list of ids, as the library's own decoder gives it."""
    return b"".join(map(pieces.texts.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


def encode(text: Column, pieces: Pieces) -> Column:
    """A column of ids (array of int) for a column of texts."""
    @F.arrow_udf("array<int>")
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(pieces)
        for column in columns:
            for start in range(0, len(column), ROWS):
                ids, counts = encoder.encode(column.slice(start, ROWS).fill_null("").to_pylist())
                yield pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(ids))

    return run(text)


def decode(ids: Column, pieces: Pieces) -> Column:
    """A column of texts for a column of ids; null for null."""
    @F.arrow_udf("string")
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for start in range(0, len(column), ROWS):
                yield pa.array([None if x is None else decode_ids(pieces, x) for x in _lists(column.slice(start, ROWS))], pa.string())

    return run(ids)


def _lists(column: pa.ListArray) -> Iterator[list[int] | None]:
    values, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    for i, valid in enumerate(column.is_valid().to_pylist()):
        yield values[ends[i]: ends[i + 1]].tolist() if valid else None


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Every document's ``doc_id``, token ``ids`` and the ``decoded`` text of the ids."""
    pieces = load_pieces(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return docs.select("doc_id", encode(F.col("text"), pieces).alias("ids")).withColumn("decoded", decode(F.col("ids"), pieces))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of ids and decoded texts of all documents."""
    joined = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(joined.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))

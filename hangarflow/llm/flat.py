"""Numpy helpers for many texts laid end to end in one array."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache, lru_cache

import numpy as np

#: Characters worked on at once; a few dozen arrays of this length fit a Python worker.
CHUNK = 400_000

_BASE = np.uint64(0x9E3779B97F4A7C15)


def cut(text: str, most: int = CHUNK) -> Iterator[str]:
    """Cut a long text in front of spaces that follow another character."""
    at = 0
    while len(text) - at > most:
        end = text.find(" ", at + most)
        while end > 0 and text[end - 1] == " ":
            end = text.find(" ", end + 1)
        if end < 0:
            break
        yield text[at:end]
        at = end
    yield text[at:] if at else text


def batches(texts: Iterable[str], most: int = CHUNK) -> Iterator[list[tuple[int, int, str]]]:
    """Group texts, long ones cut, into lists of ``row, part, text`` of about ``most`` characters."""
    held, size = [], 0
    for row, text in enumerate(texts):
        for part, piece in enumerate(cut(text, most)):
            if held and size + len(piece) > most:
                yield held
                held, size = [], 0
            held.append((row, part, piece))
            size += len(piece)
    if held:
        yield held


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that every input bit changes about half of the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def letters() -> np.ndarray:
    """For every code point its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    own = [c for c in range(0x110000) if chr(c).isalpha()]
    table[own] = [ord(chr(c).lower()[0]) for c in own]
    return table


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    return np.cumprod(np.full(size, _BASE)), np.cumprod(np.full(size, inverse))


class SpanHashes:
    """64-bit hashes of spans of an array, equal for equal contents."""

    def __init__(self, values: np.ndarray) -> None:
        size = 1 << max(16, int(len(values)).bit_length())
        powers, self.inverse = _powers(size)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(mix(values.astype(np.uint64) + np.uint64(1)) * powers[: len(values)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        # dividing by the power of the start makes the hash independent of the place
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of every range, one after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))

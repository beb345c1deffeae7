"""Document fingerprints that notice edits and changes of order (Order MinHash).

A text is read as overlapping runs of three words, each numbered by how often the
same run came before it.  Hashes deal the numbered runs into slots.  A slot keeps its
two smallest runs, puts them in text order and hashes the pair, so two texts agree on
a slot only if they share both runs in the same order.  The fingerprint lists the
slots with their hashes in hexadecimal.

Words are runs without ASCII white space.  Longer ones, such as sentences of a language
written without spaces, are cut where their own bytes say so, not at fixed steps, so that
an inserted character changes only the pieces near it.  A null text counts as empty; texts
without words have an empty fingerprint and are alike.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SOLID = r"[^\x20\x09-\x0D]"
#: UTF-8 bytes after which a long word is cut: those divisible by eight, but no leading ones.
_CUTS = "[" + "".join(f"\\x{byte:02X}" for byte in range(0x28, 0xC0, 8)) + "]"
#: What is left of a word up to 16 bytes, or a piece up to the next cut, 32 bytes at most.
_WORD = f"({_SOLID}{{1,16}}+(?!{_SOLID})|{_SOLID}{{0,31}}?{_CUTS}|{_SOLID}{{1,32}})"

#: Low bits of a packed number that hold a run's position; the rest is its hash.
_PLACE = (1 << 26) - 1

#: A slot is the leading six bits of a run's hash.
_SLOT_BITS = 6

_DIGITS = 5


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _packed(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(place.cast("long"))


def _hash(packed: Column) -> Column:
    return packed.bitwiseAND(F.lit(~_PLACE))


def _slot(packed: Column) -> Column:
    return F.shiftright(packed, 64 - _SLOT_BITS)


def _occurrences(runs: Column) -> Column:
    """For sorted runs, how often each has occurred up to there."""
    n = F.size(runs)
    starts = F.filter(F.sequence(F.lit(0), n - 1), lambda i: (i == 0) | (_hash(F.get(runs, i)) != _hash(F.get(runs, i - 1))))
    return _with(starts, lambda s: F.when(F.size(s) == n, F.array_repeat(F.lit(1), n)).otherwise(
        F.flatten(F.transform(s, lambda at, j: F.sequence(F.lit(1), F.coalesce(F.get(s, j + 1), n) - at)))))


def _entries(smallest: Column) -> Column:
    """The pair of every slot, from each slot's one or two smallest runs."""
    def entry(run: Column, i: Column) -> Column:
        before, after = F.get(smallest, i - 1), F.get(smallest, i + 1)
        ordered = F.when(run.bitwiseAND(F.lit(_PLACE)) < before.bitwiseAND(F.lit(_PLACE)), F.xxhash64(_hash(run), _hash(before))
                         ).otherwise(F.xxhash64(_hash(before), _hash(run)))
        alone = F.coalesce(_slot(after) != _slot(run), F.lit(True))
        paired = F.when(F.coalesce(_slot(before) == _slot(run), F.lit(False)), ordered).when(alone, F.xxhash64(_hash(run)))
        slot = _slot(run) + (1 << (_SLOT_BITS - 1))
        rest = 4 * _DIGITS - _SLOT_BITS
        return F.lpad(F.lower(F.hex(F.shiftleft(slot, rest) + F.pmod(paired, F.lit(1 << rest)))), _DIGITS, "0")

    return F.filter(F.transform(smallest, entry), lambda e: e.isNotNull())


def fingerprint(text: Column) -> Column:
    single_bytes = F.decode(F.coalesce(text, F.lit("")).cast("binary"), "ISO-8859-1")
    words = F.transform(F.regexp_extract_all(single_bytes, F.lit(_WORD), F.lit(1)), lambda w: F.xxhash64(w))
    runs = _with(words, lambda w: F.sort_array(F.transform(w, lambda x, i: _packed(F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)), i))))
    numbered = _with(runs, lambda r: _with(_occurrences(r), lambda nth: F.sort_array(F.transform(
        r, lambda x, i: _packed(F.xxhash64(_hash(x), F.get(nth, i)), x.bitwiseAND(F.lit(_PLACE)))))))
    smallest = _with(numbered, lambda n: F.filter(n, lambda x, i: (i < 2) | (_slot(F.get(n, i - 2)) != _slot(x))))
    found = F.array_join(_with(smallest, _entries), "")
    return F.when(F.coalesce(text, F.lit("")).rlike(r"[^\x20\x09-\x0D]"), found).otherwise(F.lit(""))


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprinted texts are, from 0 to 1.

    A slot agrees if two runs are shared, so the root of the share of agreeing slots
    estimates the share of runs in common.
    """
    def entries(f: Column) -> Column:
        return F.regexp_extract_all(f, F.lit(f"(.{{{_DIGITS}}})"), F.lit(1))

    common = F.size(F.array_intersect(entries(a), entries(b)))
    return F.when(a == b, F.lit(1.0)).otherwise(F.sqrt(common * _DIGITS / F.greatest(F.length(a), F.length(b))))

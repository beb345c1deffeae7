"""How sure it is that a stock movement belongs to a visit that was open when it was delivered.

A movement's candidates are the visits at its station whose window holds its delivery.
What speaks for a candidate is its pattern: whether the registrations agree, whether the
receiver names the aircraft and whether the visit planned the part.  Each pattern has a
weight, and so has belonging to none of them; an option's probability is its weight over
the sum of all options' weights.

Weights are learned from booked movements, whose visit is known.  They are raised or
lowered in turn until each pattern is expected to be right as often as it is
(minorise-maximise steps for the likelihood of Luce's choice model).  Movements are halved, and
each half is scored with the weights of the other, so no movement sees its own key.

Candidates of one pattern weigh the same, so a movement keeps their number and smallest key
for each pattern, not the candidates: there may be thousands at a busy station.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangarflow.operators.matching import weekly_deliveries, weekly_windows
from hangarflow.session import new_output_dir

#: The option of belonging to none of the candidates, beside the patterns 0 to 17.
#: A pattern is 6 x registration + 2 x receiver (0 says nothing, 1 speaks against, 2 speaks for) + planned.
NONE = 18
STEPS = 30
NO_KEY = 2**63 - 1
CANDIDATES = "movement_id bigint, booked_wpno_i bigint, half int, right int, visits array<struct<pattern:int,visits:bigint,wpno_i:bigint>>"


def _lists(codes: np.ndarray, rows: np.ndarray, size: int) -> list[np.ndarray]:
    """The ``rows`` of each code from 0 to ``size`` - 1; negative codes are left out."""
    order = np.argsort(codes, kind="stable")
    return np.split(rows[order], np.searchsorted(codes[order], np.arange(size + 1)))[1:-1] if size else []


def _codes(values: pa.Array, among: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.index_in(values, value_set=among, skip_nulls=True), -1).to_numpy(zero_copy_only=False)


def _naming(receivers: pa.Array, registrations: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a receiver text and a registration in it, found by looking up all its pieces."""
    texts = receivers.dictionary_encode()
    found = {(-1, -1)}
    longest = pc.max(pc.utf8_length(texts.dictionary)).as_py() or 0
    for length in pc.unique(pc.utf8_length(registrations)).to_pylist():
        for at in range(longest - length + 1):
            codes = _codes(pc.utf8_slice_codeunits(texts.dictionary, at, at + length), registrations)
            found.update(zip(np.flatnonzero(codes >= 0).tolist(), codes[codes >= 0].tolist()))
    text, name = np.array(sorted(found - {(-1, -1)}), dtype=np.int64).reshape(-1, 2).T
    rows = _lists(pc.fill_null(texts.indices, -1).to_numpy(zero_copy_only=False), np.arange(len(receivers)), len(texts.dictionary))
    return (np.concatenate([rows[t] for t in text] or [text]), np.repeat(name, [len(rows[t]) for t in text]))


def _count_patterns(visits: pa.Table, lines: pa.Table) -> pa.Table:
    """Number and smallest key of each line's candidates by pattern, for one station and week.

    Most candidates of a line are of other aircraft and didn't plan the part.  A visit is counted
    as such for all lines in its window at once, then its other lines are set right.  Visits
    come by falling key, so the smallest key is the last one written.
    """
    lines, visits = lines.sort_by("del_date").combine_chunks(), visits.sort_by([("wpno_i", "descending")]).combine_chunks()
    column = lambda table, name: table[name].combine_chunks() if isinstance(table[name], pa.ChunkedArray) else table[name]
    micros = lambda table, name: column(table, name).cast(pa.int64()).to_numpy()
    n, every = len(lines), np.arange(len(lines))
    keys = pc.fill_null(column(visits, "wpno_i"), NO_KEY).to_numpy()
    at = micros(lines, "del_date")
    first, last = np.searchsorted(at, micros(visits, "start_date"), "left"), np.searchsorted(at, micros(visits, "end_date"), "right")
    ours, theirs, receivers = column(lines, "registration"), column(visits, "registration"), column(lines, "receiver")
    names = pc.unique(theirs.filter(pc.fill_null(pc.greater(pc.utf8_length(theirs), 0), False)))
    aircraft, parts = _codes(theirs, names), pc.unique(column(lines, "partno").drop_null())
    same, named = _lists(_codes(ours, names), every, len(names)), _naming(receivers, names)
    named, of_part = _lists(named[1], named[0], len(names)), _lists(_codes(column(lines, "partno"), parts), every, len(parts))
    plans = column(visits, "parts")
    planned = _lists(pc.list_parent_indices(plans).to_numpy(), _codes(plans.flatten(), parts), len(visits))
    booked = _lists(_codes(column(lines, "booked_wpno_i"), column(visits, "wpno_i")), every, len(visits))
    usual = 6 * pc.fill_null(pc.greater(pc.utf8_length(ours), 0), False).to_numpy(zero_copy_only=False) + 2 * receivers.is_valid().to_numpy(zero_copy_only=False)
    # rows 18 and 19: visits without and with a registration that show nothing else
    count, smallest = np.zeros((NONE + 2, n), np.int64), np.full((NONE + 2, n), NO_KEY)
    right, says, none = np.full(n, NONE, np.int32), np.zeros(n, np.int64), every[:0]
    for v in np.flatnonzero(first < last):
        known, window = aircraft[v] >= 0, slice(first[v], last[v])
        signs = [(1, of_part[p]) for p in planned[v] if p >= 0] + [(0, booked[v])] + ([(6, same[aircraft[v]]), (2, named[aircraft[v]])] if known else [])
        for sign, rows in signs:
            says[rows] += sign
        rows = np.unique(np.concatenate([rows for _, rows in signs]))
        pattern = says[rows] + usual[rows] * known
        says[rows] = 0
        inside = (rows >= first[v]) & (rows < last[v])
        rows, pattern, other = rows[inside], pattern[inside], NONE + known
        before = smallest[other, rows]
        count[other, window] += 1
        count[other, rows] -= 1
        smallest[other, window] = keys[v]
        smallest[other, rows] = before
        count[pattern, rows] += 1
        smallest[pattern, rows] = keys[v]
        mine = np.isin(rows, booked[v])
        right[rows[mine]] = pattern[mine]
    for other, pattern in ((NONE, 0 * usual), (NONE + 1, usual)):
        count[pattern, every] += count[other]
        smallest[pattern, every] = np.minimum(smallest[pattern, every], smallest[other])
    line, pattern = np.nonzero(count[:NONE].T)
    sizes = np.bincount(line, minlength=n)
    key = smallest[pattern, line]
    groups = pa.StructArray.from_arrays([pa.array(pattern, pa.int32()), pa.array(count[pattern, line]), pa.array(key, mask=key == NO_KEY)], ["pattern", "visits", "wpno_i"])
    found = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), groups)
    return pa.table({"movement_id": lines["movement_id"], "booked_wpno_i": lines["booked_wpno_i"], "half": lines["half"],
                     "right": pa.array(right), "visits": found}).filter(pa.array(sizes > 0))


def candidate_visits(workpacks: DataFrame, kept: DataFrame, planned: DataFrame) -> DataFrame:
    """Every movement with its candidates by pattern: their number and smallest key as ``visits``.

    ``right`` is the pattern of the visit that the movement is booked to, ``NONE`` if that is no candidate.
    """
    clean = lambda c: F.upper(F.regexp_replace(c, "[^A-Za-z0-9]", ""))
    lines = (weekly_deliveries(kept.dropDuplicates(["movement_id"]))
             .select("station", "bin", "movement_id", F.col("wpno_i").alias("booked_wpno_i"), "partno", "del_date", clean("ac_registr").alias("registration"),
                     clean("receiver").alias("receiver"), F.pmod(F.xxhash64("movement_id"), F.lit(2)).cast("int").alias("half")))
    plans = planned.groupBy("wpno_i").agg(F.collect_set("partno").alias("parts"))
    visits = (weekly_windows(workpacks.join(plans, "wpno_i", "left"))
              .select("station", "bin", "wpno_i", "start_date", "end_date", clean("ac_registr").alias("registration"), F.coalesce("parts", F.array().cast("array<string>")).alias("parts")))
    by = ["station", "bin"]
    return visits.filter("station is not null").groupBy(*by).cogroup(lines.filter("station is not null").groupBy(*by)).applyInArrow(_count_patterns, CANDIDATES)


def _weight(weights: list[list[float]], half: Column, pattern: Column) -> Column:
    return F.get(F.get(F.array(*[F.array(*map(F.lit, w)) for w in weights]), half), pattern)


def _total(weights: list[list[float]], half: Column) -> Column:
    """The weight of all candidates and of belonging to none."""
    return F.aggregate("visits", _weight(weights, half, F.lit(NONE)), lambda sum_, v: sum_ + v["visits"] * _weight(weights, half, v["pattern"]))


def _written(df: DataFrame, name: str) -> DataFrame:
    folder = new_output_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def pattern_weights(candidates: DataFrame) -> list[list[float]]:
    """Weights of all patterns, learned from the booked movements of each half."""
    # movements that look alike are counted once
    alike = _written(candidates.filter(F.col("booked_wpno_i").isNotNull())
                     .groupBy("half", F.transform("visits", lambda v: v.dropFields("wpno_i")).alias("visits"), "right").agg(F.count("*").alias("movements")), "alike")
    hits = {(r.half, r.right): r.hits for r in alike.groupBy("half", "right").agg(F.sum("movements").alias("hits")).collect()}
    weights = [[1.0] * (NONE + 1)] * 2
    options = F.array_append("visits", F.struct(F.lit(NONE).alias("pattern"), F.lit(1).cast("bigint").alias("visits")))
    for _ in range(STEPS):
        share = F.col("movements") / _total(weights, F.col("half"))
        met = {(r.half, r.pattern): r.met for r in alike.select("half", share.alias("share"), F.inline(options))
               .groupBy("half", "pattern").agg(F.sum(F.col("share") * F.col("visits")).alias("met")).collect()}
        # one made-up movement for each option, half of it right, keeps rare ones in bounds
        weights = [[(hits.get((half, p), 0) + 0.5) / (met.get((half, p), 0) + 1 / (weights[half][NONE] + old)) for p, old in enumerate(weights[half])]
                   for half in (0, 1)]
    return weights


def score_time_matches(workpacks: DataFrame, kept: DataFrame, planned: DataFrame) -> DataFrame:
    """The likeliest visit of every movement with a candidate, and its probability.

    Copies of a movement count once.  Among equally likely visits the smallest key wins.
    Without booked movements a pattern's weight is 1, so nothing is sure.
    """
    candidates = _written(candidate_visits(workpacks, kept, planned), "candidates")
    learned, half = pattern_weights(candidates), 1 - F.col("half")
    best = F.array_max(F.transform("visits", lambda v: F.struct(_weight(learned, half, v["pattern"]).alias("weight"), (-v["wpno_i"]).alias("key"))))
    number = F.aggregate("visits", F.lit(0).cast("bigint"), lambda sum_, v: sum_ + v["visits"])
    return candidates.select("movement_id", number.cast("int").alias("candidates"), "booked_wpno_i",
                             (-best["key"]).alias("best_wpno_i"), (best["weight"] / _total(learned, half)).alias("confidence"))

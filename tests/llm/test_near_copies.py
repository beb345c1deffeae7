"""Near copies against brute force.  All texts are made up for the tests."""

import random

import numpy as np
import pytest

from hangarflow.llm import near_copies


def words(n, seed):
    rnd = random.Random(seed)
    return ["".join(rnd.choices("abcdefghij", k=rnd.randint(2, 7))) for _ in range(n)]


def edited(text, times, rnd):
    text = list(text)
    for at in rnd.sample(range(len(text)), times):
        text[at] = f"new{rnd.random()}"
    return text


@pytest.fixture(scope="module")
def texts():
    """A large family around one text, small ones, chains, copies, short and odd texts."""
    rnd = random.Random(4)
    base = words(160, 1)
    family = [" ".join(edited(base, rnd.randint(0, 9), rnd)) for _ in range(150)]
    small = [" ".join(edited(words(40 + 10 * i, i), rnd.randint(0, 2), rnd)) for i in range(2, 22) for _ in range(3)]
    chain, last = [], words(200, 90)
    for _ in range(8):
        last = edited(last, 6, rnd)
        chain.append(" ".join(last))
    odd = [None, "", " \n", "one", "One", "one two", "one two three four five", "x" * 5000, "É é 日本", "é É 日本", small[0], small[0].upper(),
           " ".join(words(30_000, 70)), " ".join(edited(words(30_000, 70), 200, rnd))]
    made = family + small + chain + odd
    rnd.shuffle(made)
    return made


def shingles(text):
    found = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return frozenset(tuple(found[i:i + 4]) for i in range(max(1, len(found) - 3))) if found else frozenset()


def test_components_equal_brute_force(spark, texts):
    sets = [shingles(t) for t in texts]
    lowest = np.arange(len(texts))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 5 * len(a & b) >= 4 * len(a | b):
                lowest[lowest == max(lowest[i], lowest[j])] = min(lowest[i], lowest[j])
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, label string, company int")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies.find_near_copies(docs.repartition(5)).collect()}
    assert got == {i: (len(sets[i]), lowest[i], lowest[i] == i) for i in range(len(texts))}


def test_rows_without_id_or_repeated(spark):
    text = " ".join(words(50, 3))
    docs = spark.createDataFrame([(None, text), (5, text), (5, text), (3, text + " "), (7, None)], "doc_id long, text string")
    got = near_copies.find_near_copies(docs)
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got.collect()) == [(0, 0), (3, 3), (5, 3), (5, 3), (7, 7)]
    assert near_copies.find_near_copies(docs.limit(0)).count() == 0


def test_empty_bins_take_over_values_alike():
    few = np.sort(np.random.default_rng(1).integers(0, 1 << 63, 3).astype(np.uint64))
    alone, among = near_copies.signatures([few]), near_copies.signatures([few, few[:2], np.arange(5000, dtype=np.uint64)])
    assert (alone[0] == among[0]).all() and set(alone[0]) == set(few)
    assert np.mean(among[0] == among[1]) == pytest.approx(2 / 3, abs=0.1)

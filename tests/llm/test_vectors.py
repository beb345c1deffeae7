"""Whitening and vector codes against plain numpy.  All vectors are made up for the tests."""

import numpy as np
import pytest

from hangarflow.llm import part_codes, vectors, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, code string, n int"


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(5)
    made = (draw.standard_normal((300, 32)) @ draw.standard_normal((32, 32)) / 10).astype(np.float32)
    made[50:90] = made[50]  # copies
    return made


@pytest.fixture(scope="module")
def table(spark, rows):
    usable = [(i, [float(x) for x in v], None if i % 7 == 0 else i % 3, "clash", 1) for i, v in enumerate(rows)]
    odd = [(900, None), (901, []), (902, [None] + [0.0] * 31), (903, [float("nan")] * 32), (904, [float("inf")] * 32)]
    return spark.createDataFrame(usable + [(*r, 1, "clash", 1) for r in odd], SCHEMA).repartition(4)


def steps(table, scale, offset=0):
    return vectors.finite(table, "embedding").withColumn("steps", vectors.fixed_point("embedding", scale, offset))


def test_whitened_components_equal_the_eigenvectors(table, rows):
    x = np.floor(1024 * rows.astype(float)).astype(np.int64) + 100_000
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    want = centred @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    got = whitening.whiten(steps(table, 1024, 100_000), "vec_id", "steps").toPandas()
    found = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(found * np.sign((found * want).sum(0)) - want).max() < 1e-9
    assert got.groupby("component").explained.first().to_numpy() == pytest.approx(values[::-1][:8] / values.sum())
    assert got.identity_error.max() < 1e-9 and set(got.n) == {300}
    first = got[got.component == 1].set_index("vec_id").deviation
    assert [int(first[i]) for i in range(300)] == [int(d) for d in ((300 * x - x.sum(0)) ** 2).sum(1)]


@pytest.mark.parametrize("values", [[3, 1, 2], [5, 5, 5, 5], [1, 2, 3, 4, 5], [7, 0, 0], [1e6, 1, 1e-3, 1e-3]])
def test_components_of_repeated_and_even_eigenvalues(values):
    turn, _ = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values),) * 2))
    matrix = turn @ np.diag(np.array(values, float)) @ turn.T
    found, axes = whitening.principal_components((matrix + matrix.T) / 2)
    assert found == pytest.approx(sorted(values, reverse=True), abs=1e-9 * max(values))
    assert np.abs(axes.T @ axes - np.eye(len(values))).max() < 1e-12
    assert np.abs(axes @ np.diag(found) @ axes.T - matrix).max() < 1e-12 * max(values) * 10


def test_vectors_without_variance_give_no_component(spark):
    same = spark.createDataFrame([(i, [1, 2, 3]) for i in range(4)], "vec_id long, steps array<long>")
    assert whitening.whiten(same, "vec_id", "steps").count() == 0
    assert whitening.whiten(same.limit(0), "vec_id", "steps").count() == 0


def test_codes_equal_brute_force(table, rows):
    x = np.floor(256 * rows.astype(float)).astype(np.int64).reshape(300, 16, 2)
    books = x[:64].transpose(1, 0, 2).copy()

    def assign():
        apart = ((x.transpose(1, 0, 2)[:, :, None] - books[:, None]) ** 2).sum(3)
        return apart.argmin(2), apart.min(2)

    for _ in range(2):
        codes, _ = assign()
        for p in range(16):
            for k in range(64):
                if (codes[p] == k).any():
                    books[p, k] = x[codes[p] == k, p].sum(0) // (codes[p] == k).sum()
    codes, errors = assign()
    ready = steps(table, 256)
    fitted = part_codes.fit_codebooks(ready, "vec_id", "steps")
    assert (fitted == books).all()
    got = {r.vec_id: (r.code, r.error) for r in part_codes.encode(ready, "steps", fitted).collect()}
    assert got == {i: ("".join(f"{c:02x}" for c in codes[:, i]), errors[:, i].sum()) for i in range(300)}


def test_nearest_entry_on_a_trie_walked_in_small_steps(monkeypatch):
    monkeypatch.setattr(part_codes, "NODES", 3)
    draw = np.random.default_rng(8)
    parts, entries = np.unique(draw.integers(-4, 4, (500, 4)), axis=0), draw.integers(-4, 4, (9, 4))
    apart = ((parts[:, None] - entries) ** 2).sum(2)
    code, distance = part_codes.nearest(parts, entries)
    assert (code == apart.argmin(1)).all() and (distance == apart.min(1)).all()


def test_few_vectors_and_lengths_that_do_not_divide(spark):
    few = spark.createDataFrame([(i, [i, 2 * i, 3 * i]) for i in range(3)], "vec_id long, steps array<long>")
    books = part_codes.fit_codebooks(few, "vec_id", "steps")
    assert [r.error for r in part_codes.encode(few, "steps", books).collect()] == [0, 0, 0]
    none = few.limit(0)
    assert part_codes.encode(none, "steps", part_codes.fit_codebooks(none, "vec_id", "steps")).count() == 0


def test_vectors_of_different_lengths_are_an_error():
    import pyarrow as pa

    with pytest.raises(ValueError, match="length"):
        vectors.matrix(pa.array([[1, 2], [3]]))

"""Whitened vectors, against a direct eigendecomposition of the same numbers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from spindle.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string"


def symmetric(values, seed=1):
    q = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    return (q * values) @ q.T


@pytest.mark.parametrize("values", [[3.0, 2, 1], [5, 5, 5, 1, 0, 0], [1e6, 1e3, 1, 1e-3, 0], [-2, -1, 0, 4, 4.001], [0.0, 0], [7]])
def test_eigenvalues_above(values):
    matrix = symmetric(np.array(values, float))
    for shift in (-3.3, -1.5, 0.5, 2.5, 4.5, 900, 2e6):
        assert whitening.above(matrix, shift) == sum(v > shift for v in values)
    assert whitening.above(np.array([[0.0, 1], [1, 0]]), 0) == 1


@pytest.mark.parametrize("spread", [0.5, 0.9, 0.99, 1.0])
@pytest.mark.parametrize("wanted", [1, 16, 64])
def test_leading_eigenpairs(spread, wanted):
    values = 100 * spread ** np.arange(64) + (0 if spread < 1 else 1e-9 * np.arange(64))
    matrix = symmetric(values)
    low, high = whitening.leading_interval(matrix, wanted)
    found, vectors = whitening.contour_eigenpairs(matrix, low, high)
    known = np.linalg.eigvalsh(matrix)[::-1][: len(found)]
    assert len(found) >= min(wanted, (values > low).sum())
    assert np.abs(found - known).max() < 1e-10
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-11


def vectors():
    rng = np.random.default_rng(5)
    made = (rng.standard_normal((300, 20)) * (np.arange(20) + 1) / 4 + 3).astype(np.float32).tolist()
    odd = [None, [], [None] * 20, [math.nan] * 20, [math.inf] + [0.0] * 19, [1.0] * 3, [3e38] * 20]
    return [(i, v, "given") for i, v in enumerate([*made, *odd, made[0], made[0]])] + [(None, made[1], None)]


def test_whitened_equals_direct_solution(spark):
    rows = vectors()
    found = whitening.whitened_embeddings(spark.createDataFrame(rows, SCHEMA).repartition(4), 16).toPandas()
    kept = [(i, v) for i, v, _ in rows if i is None or i < 300 or i > 306]
    assert len(found) == 16 * len(kept)
    x = {i: [math.floor(64 * c) + 1_000_000 for c in v] for i, v in kept}
    fitted = np.array(sorted({tuple(v) for v in x.values()}))
    n, sums = len(fitted), fitted.sum(0)
    assert n == 300 and set(found.n) == {n}
    centred = fitted - sums / n
    covariance = centred.T @ centred / n
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1], directions[:, ::-1]
    assert found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-9
    signs = {}
    for row in found.itertuples():
        vector, k = np.array(x[None if np.isnan(row.vec_id) else row.vec_id]), row.component - 1
        assert row.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(vector, sums))
        assert row.explained == pytest.approx(values[k] / np.trace(covariance), rel=1e-9)
        expected = (vector - sums / n) @ directions[:, k] / math.sqrt(values[k])
        sign = signs.setdefault(k, np.sign(expected * row.whitened))
        assert row.whitened == pytest.approx(sign * expected, abs=1e-8)


def test_few_or_no_vectors(spark):
    def result(rows):
        return whitening.whitened_embeddings(spark.createDataFrame(rows, SCHEMA)).collect()

    assert result([]) == result([(1, None, None)]) == result([(1, [1.0, 2.0], None)] * 3) == []
    pair = result([(1, [1.0, 2.0], None), (2, [2.0, 4.0], None)])
    assert sorted(abs(round(r.whitened, 9)) for r in pair) == [1, 1] and pair[0].explained == pytest.approx(1)


def test_whitening_keeps_rows_and_columns(spark):
    d = spark.createDataFrame([(1, [1.0, 2.0], "a"), (2, [2.0, 5.0], "b"), (3, [0.0, 1.0], "c")], SCHEMA)
    model, distinct = whitening.fit(d, "embedding", 1)
    assert distinct.count() == 3
    more = d.union(spark.createDataFrame([(4, None, "d")], SCHEMA)).withColumn("whitened", d["n"])
    rows = sorted(whitening.whiten(more, "embedding", model).collect())
    assert [r.n for r in rows] == ["a", "b", "c", "d"] and rows[3].whitened is None
    assert sum(r.whitened[0] for r in rows[:3]) == pytest.approx(0, abs=1e-9)

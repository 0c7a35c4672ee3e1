"""Whitening against a plain eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from cellwatch.llm.whitening import count_above, principal_components, whiten

SCHEMA = "vec_id long, embedding array<float>, x int, component string"


def _rows(vectors):
    return [(n, None if v is None else [None if c is None else float(c) for c in v], 1, "own") for n, v in enumerate(vectors)]


@pytest.mark.parametrize("size", [1, 3, 40])
@pytest.mark.parametrize("kind", ["falling", "equal", "few", "close"])
def test_components_equal_a_full_decomposition(size, kind):
    rng = np.random.default_rng(size)
    axes, _ = np.linalg.qr(rng.standard_normal((size, size)))
    values = {
        "falling": 0.7 ** np.arange(size),
        "equal": np.ones(size),
        "few": np.where(np.arange(size) < 2, 5.0, 0.0),
        "close": 1 + 1e-6 * rng.random(size),
    }[kind]
    matrix = (axes * values) @ axes.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = principal_components(matrix)
    want = np.sort(values[values > 0])[::-1][:8]
    assert np.allclose(found, want, rtol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)


def test_eigenvalues_above_a_point_are_counted():
    swapped = np.array([[0.0, 1.0, 0.0], [1.0, 0.0, 0.0], [0.0, 0.0, 0.0]])  # no single pivot can be divided by
    assert [count_above(swapped, p) for p in (-2, -0.5, 0.5, 2)] == [3, 2, 1, 0]


def test_whitened_rows_equal_a_plain_computation(spark):
    rng = np.random.default_rng(5)
    good = rng.standard_normal((300, 12)).astype("float32") * np.linspace(0.05, 0.6, 12, dtype="float32")
    good[7] = good[8]  # a repeated vector
    bad = [None, [], [None] * 12, [*good[0][:-1], float("nan")], [*good[0][:-1], float("inf")], good[0][:5]]
    df = spark.createDataFrame(_rows([*good, *bad]), SCHEMA).repartition(5)
    rows = whiten(df).collect()
    assert len(rows) == 300 * 8

    x = np.floor(1024 * good.astype(float)).astype(int) + 100_000
    total, n = x.sum(axis=0), len(x)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    got = np.zeros((n, 8))
    for r in rows:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.deviation == int(((n * x[r.vec_id] - total) ** 2).sum())
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9
    want = ((x - total / n) @ axes[:, ::-1][:, :8]) / np.sqrt(values[::-1][:8])
    want *= np.sign((got * want).sum(axis=0))  # either sign will do
    assert np.allclose(got, want, atol=1e-9)
    assert np.allclose(np.cov(got.T, bias=True), np.eye(8), atol=1e-9)


def test_tables_without_variance_have_no_components(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame(_rows([None, []]), SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame(_rows([[0.5, 1.0]] * 3), SCHEMA)).count() == 0


def test_huge_entries_are_kept(spark):
    rows = whiten(spark.createDataFrame(_rows([[3e38, 0], [-3e38, 0.5], [0, 1]]), SCHEMA)).collect()
    # Beside such entries the second component is a rounding error.
    assert len(rows) == 3 and all(abs(r.whitened) < 2 for r in rows)
    assert {r.deviation for r in rows if r.vec_id == 0} == {None}

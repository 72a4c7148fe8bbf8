"""Whitening against a plain eigendecomposition, with exact integer sums."""

import math

import numpy as np
import pytest

from fleetlife.llm.whitening import orthogonalise_columns, pivoted_cholesky, whiten


def test_factor_gives_eigenvalues_of_very_different_size():
    rng = np.random.default_rng(5)
    for rank, size in ((7, 7), (6, 6), (3, 8), (1, 4)):
        base = rng.normal(size=(size, rank)) * 10.0 ** -np.arange(rank)
        matrix = base @ base.T
        factor, order = pivoted_cholesky(matrix)
        assert np.allclose(factor @ factor.T, matrix[order][:, order], atol=1e-13 * matrix.max())
        assert np.allclose(np.triu(factor, 1), 0)
        rotated = orthogonalise_columns(factor)
        values = np.sort((rotated ** 2).sum(axis=0))[::-1][:rank]
        want = np.linalg.svd(base, compute_uv=False) ** 2
        assert values == pytest.approx(want[:len(values)], rel=1e-6)


def brute(rows, components=4):
    good = [(i, [math.floor(256 * float(c)) for c in v]) for i, v in rows
            if v and all(c is not None and math.isfinite(c) for c in v)]
    fit = sorted({tuple(x) for _, x in good})
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    x = np.array(fit, float) - np.array(sums) / n
    values, vectors = np.linalg.eigh(x.T @ x / n)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    out = {}
    for i, own in good:
        deviation = sum((n * c - s) ** 2 for c, s in zip(own, sums))
        out[i] = n, deviation, (np.array(own) - np.array(sums) / n) @ vectors / np.sqrt(values)
    return out, values / np.trace(x.T @ x / n)


def test_equals_plain_decomposition(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(300, 9)) * np.arange(9, 0, -1) / 9 + 3).astype(np.float32).tolist()
    odd = [None, [], [None] + [1.0] * 8, [float("nan")] * 9, [float("inf")] + [0.0] * 8, [1e38] * 9, [1.0, 2.0]]
    rows = [*enumerate(vectors + vectors[:1] * 150), *enumerate(odd, 1000)]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, n string")
    got = whiten(df.repartition(4)).collect()
    want, shares = brute(rows[:450])
    assert len(got) == 4 * len(want) == 4 * 450
    signs = {r.component: np.sign(r.whitened * want[0][2][r.component - 1]) for r in got if r.vec_id == 0}
    for r in got:
        n, deviation, projected = want[r.vec_id]
        assert (r.n, r.deviation) == (n, deviation)
        assert r.whitened * signs[r.component] == pytest.approx(projected[r.component - 1], abs=1e-9)
        assert r.explained == pytest.approx(shares[r.component - 1], rel=1e-9)
        assert r.identity_error < 1e-9


def test_few_rows_and_large_entries(spark):
    kinds = "vec_id long, embedding array<double>"
    assert whiten(spark.createDataFrame([], kinds)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], kinds)).count() == 0
    line = whiten(spark.createDataFrame([(1, [0.0, 0.0]), (2, [1.0, 2.0]), (3, [3.0, 6.0])], kinds)).collect()
    assert {r.component for r in line} == {1} and len(line) == 3 and line[0].explained == pytest.approx(1)
    large = whiten(spark.createDataFrame([(1, [0.0]), (2, [2.0 ** 20]), (3, [2.0 ** 40])], kinds)).collect()
    x = [0, 2 ** 28, 2 ** 48]
    exact = [(3 * c - sum(x)) ** 2 for c in x]
    assert {r.vec_id: r.deviation for r in large} == {i + 1: d if d < 2 ** 63 else None for i, d in enumerate(exact)}

"""Whitening and its eigenvectors, held against numpy. All vectors are made up."""

import numpy as np
import pytest

from carepulse.llm import eigen, whitening

COLUMNS = "vec_id long, embedding array<float>, n string, whitened string"


def test_eigenvectors_match_dense_solver():
    draw = np.random.default_rng(2)
    for size, rank in [(1, 1), (7, 7), (40, 12), (150, 150)]:
        rows = draw.standard_normal((3 * rank if rank == size else rank, size)) * np.linspace(1, 3, size)
        matrix = rows.T @ rows
        values, vectors = eigen.leading_eigenvectors(matrix, 32)
        exact = np.linalg.eigvalsh(matrix)[::-1]
        assert len(values) == min(32, rank)
        assert values == pytest.approx(exact[: len(values)], rel=1e-12)
        assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * values[0])
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
        for shift in (exact[0] * 1.1, exact[:2].mean(), exact[-1] - 1):
            assert eigen.count_above(matrix, shift) == (exact > shift).sum()


def test_equal_eigenvalues():
    values, vectors = eigen.leading_eigenvectors(np.diag([3.0, 1, 3, 0, 3, 1]), 4)
    assert values == pytest.approx([3, 3, 3, 1]) and np.allclose(vectors.T @ vectors, np.eye(4))
    assert len(eigen.leading_eigenvectors(np.zeros((3, 3)), 4)[0]) == 0


def test_whitened_vectors(spark):
    draw = np.random.default_rng(5)
    made = (draw.standard_normal((300, 8)) @ draw.standard_normal((8, 8))).astype(np.float32)
    odd = [(900, None), (901, []), (902, [None] * 8), (903, [float("nan")] + [0.0] * 7), (904, [float("inf")] * 8), (905, [1e30] * 8)]
    rows = [(i, v.tolist()) for i, v in enumerate(made)] + [(0, made[0].tolist()), (None, made[1].tolist())] + odd + [(950, [2.0, 3.0])]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], COLUMNS).repartition(7)
    found = [r for r in whitening.whitened_components(table, 5).collect()]
    assert {r.vec_id for r in found} == {None, *range(300)} and len(found) == 302 * 5

    grid = np.floor(64 * np.vstack([made, made[:2]]).astype(float)).astype(int) + 1_000_000
    n, sums = len(grid), grid.sum(0)
    centred = grid - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    exact = centred @ vectors / np.sqrt(values)
    for c in range(1, 6):
        part = {r.vec_id: r for r in found if r.component == c}
        sign = np.sign(part[7].whitened * exact[7, c - 1])
        assert [part[i].whitened for i in range(300)] == pytest.approx(sign * exact[:300, c - 1], abs=1e-9)
        assert part[3].explained == pytest.approx(values[c - 1] / values.sum())
        assert [part[i].deviation for i in range(300)] == ((n * grid - sums) ** 2).sum(1)[:300].tolist()
        assert part[3].n == n and part[3].identity_error < 1e-9


def test_tables_without_usable_vectors(spark):
    assert whitening.whitened_components(spark.createDataFrame([], COLUMNS)).count() == 0
    single = spark.createDataFrame([(1, [1.0, 2.0], "", "")], COLUMNS)
    assert whitening.whiten(single).first().whitened == []


def test_deviations_beyond_a_long_stay_exact():
    grid = np.array([[2**33, 5]]) + whitening.OFFSET
    w = whitening.Whitening(10**6, [10**6 * whitening.OFFSET + 3] * 2, np.zeros(0), np.zeros((2, 0)), 0.0)
    assert w.deviations(grid) == [(10**6 * 2**33 - 3) ** 2 + (5 * 10**6 - 3) ** 2]

"""Whitened embeddings against NumPy's own eigenvectors and exact whole numbers."""

import math

import numpy as np

from quarry.llm import whitening


def embeddings(spark, rows):
    return spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id bigint, embedding array<float>, N string")


def test_factor_and_rotations_give_the_eigenvectors():
    rng = np.random.default_rng(3)
    made = rng.normal(size=(9, 5)) * [100, 30, 5, 1, 0.01]
    matrix = made @ made.T  # of rank 5
    factor = whitening.pivoted_cholesky(matrix)
    assert factor.shape == (9, 5) and np.allclose(factor @ factor.T, matrix)
    values, axes = whitening.principal_components(matrix, 9)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:5], rtol=1e-9)
    assert np.allclose(axes.T @ axes, np.eye(5)) and np.allclose(matrix @ axes, axes * values)


def test_whitening_against_numpy(spark):
    rng = np.random.default_rng(5)
    made = (rng.normal(size=(300, 6)) * [3, 2, 1, 0.5, 0.2, 0.1]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(made)]
    rows += [(1000 + i, rows[7][1]) for i in range(200)] + [(None, rows[8][1])]  # copies don't weigh
    odd = [(1, None), (2, []), (3, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (4, [math.nan] * 6), (5, [math.inf] * 6), (6, [1.0, 2.0])]
    found = whitening.whiten(embeddings(spark, rows + odd)).collect()
    assert len(found) == 4 * len(rows)
    steps = np.floor(256 * made.astype(float)).astype(int)
    fit = np.unique(steps, axis=0)
    n, centred = len(fit), fit - fit.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    results = {(r.vec_id, r.component): r for r in found}
    for k in range(4):
        expected = (steps - fit.mean(0)) @ axes[:, k] / math.sqrt(values[k])
        ours = np.array([results[i, k + 1].whitened for i in range(300)])
        assert np.allclose(ours * np.sign(ours[0]), expected * np.sign(expected[0]))
        assert math.isclose(results[0, k + 1].explained, values[k] / values.sum(), rel_tol=1e-9)
    sums = [int(s) for s in fit.sum(0)]
    for i in range(300):
        assert int(results[i, 1].deviation) == sum((n * int(x) - s) ** 2 for x, s in zip(steps[i], sums))
    assert {r.n for r in found} == {n} and max(r.identity_error for r in found) < 1e-9


def test_huge_entries_and_tables_without_variance(spark):
    large = whitening.whiten(embeddings(spark, [(1, [1e12, 0.0]), (2, [-1e12, 3.0]), (3, [5.0, 1.0])])).collect()
    x = [[math.floor(256 * float(np.float32(c))) for c in v] for v in ([1e12, 0.0], [-1e12, 3.0], [5.0, 1.0])]
    sums = [sum(c) for c in zip(*x)]
    assert {r.vec_id: int(r.deviation) for r in large} == {
        i + 1: sum((3 * c - s) ** 2 for c, s in zip(v, sums)) for i, v in enumerate(x)}
    assert whitening.whiten(embeddings(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    assert whitening.whiten(embeddings(spark, [])).count() == 0

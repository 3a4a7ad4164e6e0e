"""Whitening against a covariance matrix of all distinct vectors."""

import math

import numpy as np

from inkwell.llm.whitening import solve_rows, whiten

SCHEMA = "vec_id long, embedding array<float>, x string"


def expected(vectors):
    """Exact integers and numpy's own decomposition of the whole covariance matrix."""
    fixed = {key: tuple(math.floor(256 * float(np.float32(c))) for c in v) for key, v in vectors.items()}
    fit = np.array(sorted(set(fixed.values())), float)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    sums, n = [sum(int(c) for c in column) for column in fit.T], len(fit)
    deviation = {key: sum((n * c - s) ** 2 for c, s in zip(x, sums)) for key, x in fixed.items()}
    order = np.argsort(-values)[:4]
    white = {key: (np.array(x) - fit.mean(axis=0)) @ axes[:, order] / np.sqrt(values[order]) for key, x in fixed.items()}
    return n, deviation, white, values[order] / values.sum()


def check(spark, vectors, broken=()):
    rows = [(key, v, "clash") for key, v in vectors.items()] + [(None, v, None) for v in broken]
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    n, deviation, white, explained = expected(vectors)
    assert len(got) == 4 * len(vectors)
    signs = {}
    for row in got:
        want = white[row.vec_id][row.component - 1]
        assert (row.n, row.deviation) == (n, deviation[row.vec_id])
        assert math.isclose(abs(row.whitened), abs(want), rel_tol=1e-6, abs_tol=1e-8)
        if abs(want) > 1e-3:
            signs.setdefault(row.component, set()).add(row.whitened * want > 0)
        assert math.isclose(row.explained, explained[row.component - 1], rel_tol=1e-9)
        assert row.identity_error < 1e-9
    assert all(len(found) == 1 for found in signs.values())


def test_against_the_whole_covariance(spark):
    rng = np.random.default_rng(1)
    mixed = rng.normal(size=(400, 12)) * np.geomspace(30, 0.05, 12) @ np.linalg.qr(rng.normal(size=(12, 12)))[0] + 5
    vectors = dict(enumerate(mixed.astype(np.float32).tolist()))
    vectors |= {1000 + k: vectors[7] for k in range(300)}  # a hot vector counts once
    nan, inf = float("nan"), float("inf")
    check(spark, vectors, [None, [None] * 12, [nan] + [1.0] * 11, [1.0] * 11 + [-inf], [1.0, 2.0], []])


def test_dependent_dimensions(spark):
    rng = np.random.default_rng(2)
    whole = rng.integers(-40, 40, (60, 5)).astype(float)
    check(spark, dict(enumerate(np.hstack([whole, whole[:, :3], np.ones((60, 2))]).tolist())))


def test_too_little_to_fit(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], ""), (3, None, "")], SCHEMA)).count() == 0
    two = whiten(spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [3.0, 2.0], "")], SCHEMA)).collect()
    assert np.allclose([abs(row.whitened) for row in two], 1) and len(two) == 2
    far = whiten(spark.createDataFrame([(1, [1e15], ""), (2, [0.0], "")], SCHEMA)).collect()
    assert [row.deviation for row in far] == [None, None]


def test_triangular_solve():
    factor = np.triu(np.random.default_rng(3).normal(size=(6, 6))) + 5 * np.eye(6)
    rows = np.random.default_rng(4).normal(size=(9, 6))
    assert np.allclose(solve_rows(rows, factor) @ factor, rows)

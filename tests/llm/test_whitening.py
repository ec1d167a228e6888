"""Whitening against plain matrix computations, on small vectors made up for the tests."""

from fractions import Fraction

import numpy as np
import pytest

from beatline.llm.whitening import characteristic_polynomial, largest_roots, null_vectors, whiten

SCHEMA = "vec_id long, embedding array<double>, deviation string, v int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "clash", 1) for i, v in vectors], SCHEMA)


def test_polynomial_is_exact(spark):
    rng = np.random.default_rng(1)
    half = rng.integers(-(10**9), 10**9, (5, 5)).astype(object)
    matrix = half @ half.T
    found = characteristic_polynomial(spark, matrix)
    for x in range(-3, 3):  # six points fix a polynomial of degree five
        rows = [[Fraction(x * (i == j) - matrix[i, j]) for j in range(5)] for i in range(5)]
        value = Fraction(1)
        for m in range(5):
            value *= rows[m][m]
            for i in range(m + 1, 5):
                factor = rows[i][m] / rows[m][m]
                rows[i] = [a - factor * b for a, b in zip(rows[i], rows[m])]
        assert sum(c * x**i for i, c in enumerate(found)) == value


def test_repeated_and_zero_roots(spark):
    matrix = np.diag([5, 3, 5, 0]).astype(object)
    roots = largest_roots(characteristic_polynomial(spark, matrix), 4)
    assert [n / 2**s for n, s in roots] == [5, 5, 3]  # an axis without variance has no root here
    axes = null_vectors(matrix, roots)
    assert np.allclose(axes @ axes.T, np.eye(3), atol=1e-15)
    assert np.allclose(np.abs(axes[2]), [0, 1, 0, 0], atol=1e-15)


@pytest.mark.parametrize("size", [1.0, 1e9])
def test_whitened_vectors(spark, size):
    rng = np.random.default_rng(2)
    made = (rng.normal(size=(200, 6)) * [9, 5, 3, 2, 1, 0.5] * size).tolist()
    vectors = [(i, v) for i, v in enumerate(made)]
    # copies weigh nothing; a repeated and a null id; short, null and broken vectors
    vectors += [(500 + i, made[0]) for i in range(50)] + [(3, made[3]), (None, made[4]), (600, [1.0, -2.0]), (601, [])]
    bad = [(700, None), (701, [1.0, None] + [0.0] * 4), (702, [float("nan")] * 6), (703, [float("inf")] * 6)]
    rows = whiten(table(spark, vectors + bad)).collect()

    x = np.array([np.floor(256 * np.array(v + [0.0] * (6 - len(v)))) for _, v in vectors])
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    axes = axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    expected = np.abs((x - fit.mean(axis=0)) @ axes)
    sums = [int(s) for s in fit.sum(axis=0)]
    far = [sum((len(fit) * int(a) - s) ** 2 for a, s in zip(row, sums)) for row in x]
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    want = sorted(
        ((i, c + 1, far[k] if far[k] < 2**63 else None, expected[k, c]) for k, (i, _) in enumerate(vectors) for c in range(4)), key=key
    )
    got = sorted(((r.vec_id, r.component, r.deviation, abs(r.whitened)) for r in rows), key=key)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert np.allclose([g[3] for g in got], [w[3] for w in want], atol=1e-9)
    assert {r.n for r in rows} == {len(fit)} and max(r.identity_error for r in rows) < 1e-9
    shares = {r.component: r.explained for r in rows}
    assert np.allclose([shares[c] for c in range(1, 5)], values[::-1][:4] / values.sum(), rtol=1e-9)


def test_nothing_to_whiten(spark):
    for vectors in ([], [(1, None)], [(1, [])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        found = whiten(table(spark, vectors))
        assert found.count() == 0 and found.columns[:3] == ["vec_id", "component", "n"]

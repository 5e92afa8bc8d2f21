"""Whitening against numpy's own eigenvectors, with close, equal and missing eigenvalues."""

import numpy as np
import pytest

from tarmac.llm.whitening import fit_whitening, principal_components, whiten
from tarmac.session import Scratch

SCHEMA = "vec_id long, vector array<double>, whitened string"


def spectrum(*values):
    turned, _ = np.linalg.qr(np.random.default_rng(5).standard_normal((len(values), len(values))))
    return turned @ np.diag(values) @ turned.T


@pytest.mark.parametrize("matrix", [
    spectrum(9, 7, 5, 3, 2, 1, 0.5), spectrum(4, 4, 4, 1, 1, 1), spectrum(5, 5 - 1e-9, 5 - 2e-9, 1, 0, 0), np.diag([3.0, 1, 2, 2]), np.zeros((3, 3)), np.array([[2.0]]),
    np.array([[2.0, 1], [1, 2]]), spectrum(*np.linspace(1, 2, 60)),
])
def test_components_match_numpy(matrix):
    count = min(5, len(matrix))
    values, vectors = principal_components(matrix, count)
    assert values == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][:count], abs=1e-12)
    assert np.abs(vectors.T @ vectors - np.eye(count)).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-8 * max(1, np.abs(matrix).max())


def test_whitens_far_from_zero(spark):
    rng = np.random.default_rng(6)
    points = 1e6 + rng.standard_normal((700, 6)) @ np.diag([9, 5, 3, 2, 1, 0.0])
    odd = [None, [], [1.0] * 5, [None] * 6, [float("nan")] * 6, [1.0, 2.0, 3.0, 4.0, 5.0, float("inf")]]
    rows = [(i, v, "x") for i, v in enumerate([*points.tolist(), *odd])]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(4)
    fitted = fit_whitening(vectors, Scratch(spark), 6)
    assert fitted.n == 700 and len(fitted.explained) == 5 and fitted.explained.sum() == pytest.approx(1) and fitted.identity_error < 1e-9
    out = {r.vec_id: r.whitened for r in whiten(vectors, fitted).collect()}
    assert sorted(out) == list(range(700))
    whitened = np.array([out[i] for i in range(700)])
    assert np.abs(np.cov(whitened.T, bias=True) - np.eye(5)).max() < 1e-9


def test_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [2.0, 3.0], None), (2, [2.0, 3.0], None)], SCHEMA)
    assert [r.whitened for r in whiten(same, fit_whitening(same, Scratch(spark))).collect()] == [[], []]
    for none in (same.limit(0), same.selectExpr("vec_id", "CAST(NULL AS array<double>) AS vector", "whitened")):
        assert whiten(none, fit_whitening(none, Scratch(spark))).count() == 0

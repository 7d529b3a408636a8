"""Whitening: components against numpy's, exact distances, and vectors that do not vary."""

import numpy as np
import pytest

from vellum.llm.whitening import Whitening, fit_whitening, identity_error, orthogonal_columns, pivoted_cholesky, principal_components, usable, whiten


@pytest.mark.parametrize("width, rank", [(1, 1), (2, 2), (7, 7), (12, 5), (65, 64), (5, 0)])
def test_components_are_eigenvectors(width, rank):
    rng = np.random.default_rng(width)
    rows = rng.normal(size=(300, rank)) @ (rng.normal(size=(rank, width)) * np.logspace(0, 3, width)) if rank else np.zeros((300, width))
    matrix = rows.T @ rows / 300
    factor, order = pivoted_cholesky(matrix)
    assert factor.shape == (width, rank) and np.allclose(factor @ factor.T, matrix[np.ix_(order, order)], atol=1e-9 * matrix.max(initial=1))
    turned = orthogonal_columns(factor)
    assert np.allclose(turned @ turned.T, factor @ factor.T, atol=1e-9 * matrix.max(initial=1))
    values, vectors = principal_components(matrix)
    assert values == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][:rank], rel=1e-6)
    assert np.allclose(vectors.T @ vectors, np.eye(rank), atol=1e-6)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-9 * matrix.max(initial=1))


def test_odd_rows(spark):
    """Vectors made up for the test: far from zero, repeated, of another length, with nulls or missing."""
    rows = [(k, [10**12 + k % 7, 5 * k, 3], "x") for k in range(50)] + [(1, [10**12 + 1, 5, 3], "y"), (None, [10**12, 0, 3], "")]
    odd = [(100, None, ""), (101, [1, None, 2], ""), (102, [], ""), (103, [1, 2], "")]
    vectors = usable(spark.createDataFrame(rows + odd, "id long, vector array<long>, component string"))
    fitted = fit_whitening(vectors)
    assert fitted.n == 52 and len(fitted.variances) == 2 and identity_error(vectors, fitted) < 1e-9
    found = whiten(vectors, fitted, "id").collect()
    assert len(found) == 2 * 52 and {r.component for r in found} == {1, 2}
    exact = [sum((52 * x - sum(r[1][k] for r in rows)) ** 2 for k, x in enumerate(v)) for _, v, _ in rows]
    assert sorted(r.deviation for r in found if r.component == 1) == sorted(exact)
    assert fit_whitening(usable(vectors.where("false"))) is None
    same = usable(spark.createDataFrame([(1, [4, 4]), (2, [4, 4])], "id long, vector array<long>"))
    assert whiten(same, fit_whitening(same), "id").count() == 0


def test_distances_beyond_64_bits():
    model = Whitening(10**6, np.array([3, 5 * 10**6]), np.ones(1), np.ones((2, 1)), 1.0)
    rows = np.array([[0, 5], [10**3, 5], [10**6, 5]])
    assert model.deviations(rows) == [9, (10**9 - 3) ** 2, (10**12 - 3) ** 2 if (10**12 - 3) ** 2 < 2**63 else None]

"""Whitening against the usual eigenvalue solver, and on odd tables."""

import numpy as np
import pytest

from clickwise.llm import whitening as w
from clickwise.llm.queries import whitened_vectors


@pytest.mark.parametrize("size", [1, 2, 3, 17, 60])
def test_eigenvalues_and_components(size):
    draw = np.random.default_rng(size)
    basis, _ = np.linalg.qr(draw.standard_normal((size, size)))
    # Two clusters of equal values, and one of zeros.
    values = np.sort(np.concatenate((np.full(size // 3, 5.0), np.full(size // 3, 0.0), draw.random(size - size // 3 * 2) * 9)))[::-1]
    matrix = basis * values @ basis.T
    diagonal, off, q = w.tridiagonal(matrix)
    found = w.leading_eigenvalues(diagonal, off, size)
    assert np.allclose(found, values, atol=1e-12)
    vectors = q @ w.eigenvectors(diagonal, off, found)
    assert np.abs(vectors.T @ vectors - np.eye(size)).max() < 1e-10
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12


def test_whole_table_against_numpy(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rows = whitened_vectors(spark, root).toPandas().sort_values(["component", "vec_id"])
    given = {r.vec_id: np.floor(64 * np.array(r.embedding, float)) + 1_000_000 for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()}
    x = np.array([given[i] for i in sorted(given)])
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    assert (rows["n"] == n).all() and rows["identity_error"].max() < 1e-9
    own = np.linalg.eigh((fit - sums / n).T @ (fit - sums / n) / n)
    white = rows.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    want = (x - sums / n) @ own[1][:, :-17:-1] / np.sqrt(own[0][:-17:-1])
    assert np.abs(np.abs(white) - np.abs(want)).max() < 1e-6
    explained = rows.groupby("component")["explained"].first().to_numpy()
    assert np.allclose(explained, own[0][:-17:-1] / own[0].sum(), rtol=1e-9)
    exact = {i: sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums)) for i, v in given.items()}
    assert dict(zip(rows["vec_id"], rows["deviation"])) == exact


def test_odd_tables(spark):
    def fit(vectors):
        rows = spark.createDataFrame(list(enumerate(vectors)), "id long, vector array<long>")
        fitted = w.fit_whitening(rows, "vector")
        return fitted, {r.id: (r.deviation, r.whitened) for r in fitted.transform(rows, "id", "vector").collect()}

    assert fit([])[1] == {}
    assert fit([None, None])[1] == {}
    assert fit([[3, 4], [3, 4]])[1] == {0: (0, []), 1: (0, [])}
    # Repeated vectors count once; a shorter vector ends in zeros.
    fitted, rows = fit([[2, 0], [2, 0], [0], None])
    assert fitted.rows == 2 and rows[0] == rows[1] and rows[0][0] == rows[2][0] == 4
    assert np.allclose(sorted([rows[0][1][0], rows[2][1][0]]), [-1, 1]) and fitted.identity_error < 1e-12
    # Squares beyond 64 bits have no value.
    assert fit([[1 << 40], [0]])[1][0][0] is None

"""Whitening against NumPy's eigenvectors."""

import numpy as np
import pytest

from eodlake.llm.spectral import eigenvectors, polar_factor
from eodlake.llm.whitening import fit_whitening, identity_error, whiten, whitened_embeddings


def symmetric(values, seed=1):
    q, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return (q * values) @ q.T


@pytest.mark.parametrize(
    "values",
    [[3.0], [2.0, 2.0], [0.0, 0.0, 0.0], [1.0] * 5 + [4.0] * 5, np.arange(64.0), [1e6, 1, 1e-6, 0], np.geomspace(1, 1e-12, 40), [5.0, 5 + 1e-13, 5 - 1e-13, 1], [-1.0, 0, 1]],
)
def test_eigenvectors(values):
    a = symmetric(np.array(values))
    found, vectors = eigenvectors(a)
    size = max(np.linalg.norm(a), 1e-300)
    assert np.allclose(found, np.sort(values)[::-1], atol=1e-13 * size)
    assert np.allclose(vectors.T @ vectors, np.eye(len(a)), atol=1e-13)
    assert np.linalg.norm(a @ vectors - vectors * found) <= 1e-12 * size


def test_polar_factor_is_the_sign_of_every_eigenvalue():
    a = symmetric(np.array([-5.0, -1e-9, 1e-7, 3, 900]))
    values, vectors = np.linalg.eigh(a)
    assert np.allclose(polar_factor(a), (vectors * np.sign(values)) @ vectors.T, atol=1e-6)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((400, 6)) @ rng.standard_normal((6, 6)) + 50
    x[:, 5] = x[:, 0] + x[:, 1]
    odd = [None, [], [1.0] * 5, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6]
    rows = [(i, v, "old") for i, v in enumerate([*x.tolist(), *odd])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string").repartition(5)
    fit = fit_whitening(vectors)
    assert fit.n == 400 and np.allclose(fit.mean, x.mean(axis=0))
    found = whiten(vectors, fit, k=6)
    out = {r.vec_id: r.whitened for r in found.collect()}
    assert sorted(out) == list(range(400)) and all(v[5] is None for v in out.values())
    w = np.array([out[i][:5] for i in range(400)])
    assert np.allclose(np.cov(w, rowvar=False, ddof=0), np.eye(5), atol=1e-9) and identity_error(found, fit) < 1e-9
    values, axes = np.linalg.eigh(np.cov(x, rowvar=False, ddof=0))
    expected = (x - x.mean(axis=0)) @ axes[:, :0:-1] / np.sqrt(values[:0:-1])
    assert np.allclose(np.abs(w), np.abs(expected), atol=1e-6)
    assert fit_whitening(vectors.limit(0)) is None and whiten(vectors, None).count() == 0


def test_embedding_report(spark, tmp_path):
    rng = np.random.default_rng(6)
    x = rng.standard_normal((30, 3))
    rows = [(i, v) for i, v in enumerate([*x.tolist(), None, [1e30, 0.0, 0.0]])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = np.floor(64 * x.astype(np.float32).astype(float)).astype(int) + 1_000_000
    deviation = ((30 * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    found = whitened_embeddings(spark, str(tmp_path)).collect()
    assert sorted((r.vec_id, r.component, r.n, r.deviation) for r in found) == [(i, c, 30, deviation[i]) for i in range(30) for c in (1, 2, 3)]
    shares = {r.component: r.explained for r in found}
    values = np.linalg.eigvalsh(np.cov(whole, rowvar=False))[::-1]
    assert np.allclose([shares[c] for c in (1, 2, 3)], values / values.sum()) and found[0].identity_error < 1e-9
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/empty/embeddings.parquet")
    assert whitened_embeddings(spark, f"{tmp_path}/empty").collect() == []

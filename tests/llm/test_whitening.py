"""Whitening against exact sums and the properties of eigenvectors, on small rows with odd ones among them."""

import numpy as np
import pytest

from murai.llm import jobs, whitening


@pytest.mark.parametrize("values", [
    np.linspace(1, 5, 40), np.r_[np.full(15, 3.0), np.full(15, 3 + 1e-7), np.arange(4, 9)], np.r_[np.zeros(9), 1, 1, 2],
    np.full(20, 7.0), np.zeros(4), np.array([2.0])], ids=["apart", "clustered", "singular", "equal", "zero", "single"])
def test_corrected_eigenvectors_are_right_to_double_precision(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values),) * 2))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.refined_eigenvectors(matrix)
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-13
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13


def test_whitened_embeddings_are_exact_and_white(spark, tmp_path):
    x = np.random.default_rng(4).normal(size=(400, 40)) @ np.random.default_rng(5).normal(size=(40, 40))
    x[7] = x[8]
    odd = [None, [], [1.0] * 39 + [None], [float("nan")] * 40, [float("inf")] * 40, [1.0] * 39]
    rows = [*((i, v.tolist(), 1) for i, v in enumerate(x)), *((1000 + i, v, 2) for i, v in enumerate(odd)), (None, x[0].tolist(), 3)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int")  # another column named like a result
    df.repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = jobs.whiten_embeddings(spark, str(tmp_path)).orderBy("vec_id", "component").collect()
    whole = np.floor(np.vstack([x[:1], x]).astype(np.float32).astype(float) * 64).astype(object) + 1_000_000
    n = len(whole)
    assert [(r.vec_id, r.component) for r in got] == [(i, c) for i in [None, *range(400)] for c in range(1, 33)]
    exact = ((whole * n - whole.sum(0)) ** 2).sum(1)
    assert [r.deviation for r in got[::32]] == list(exact) and {r.n for r in got} == {n}
    white = np.array([r.whitened for r in got]).reshape(n, 32)
    assert np.abs(white.mean(0)).max() < 1e-9 and np.abs(white.T @ white / n - np.eye(32)).max() < 1e-9
    assert 0 <= got[0].identity_error < 1e-9
    variances = np.linalg.eigvalsh(np.cov((whole - 1_000_000).astype(float).T, bias=True))[::-1]
    assert [r.explained for r in got[:32]] == pytest.approx(variances[:32] / variances.sum())


def test_tables_without_variance_have_no_white_components(spark):
    vectors = spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], "vec_id long, vector array<long>")
    assert [(r.deviation, r.whitened, r.identity_error) for r in whitening.whiten_vectors(vectors).collect()] == [(0, [None, None], 0)] * 2
    assert whitening.whiten_vectors(vectors.limit(0)).collect() == []

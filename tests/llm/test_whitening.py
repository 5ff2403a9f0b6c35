"""Whitening against the eigenvectors that numpy finds. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from stratus.llm.bidiagonal import leading_right_vectors
from stratus.llm.whitening import fit_whitening, identity_error, whiten, whitened_embeddings


def matrices():
    rng = np.random.default_rng(3)
    rotation = np.linalg.qr(rng.normal(size=(12, 12)))[0]
    yield rng.normal(size=(40, 40))
    yield np.diag([2.0] * 5 + [1.0] * 7) @ rotation  # equal singular values
    yield rng.normal(size=(15, 3)) @ rng.normal(size=(3, 15))  # three directions only
    yield rng.normal(size=(10, 10)) * np.logspace(0, -12, 10)[:, None]
    yield from (rng.integers(-1, 2, size=(n, n)).astype(float) for n in range(1, 9))
    yield np.eye(4)
    yield np.zeros((3, 3))


@pytest.mark.parametrize("matrix", list(matrices()))
def test_singular_vectors(matrix):
    values, vectors = leading_right_vectors(matrix, 4)
    expected = np.linalg.svd(matrix, compute_uv=False) ** 2
    expected = expected[expected > 1e-20 * max(expected[0], 1)][:4]
    assert values == pytest.approx(expected, rel=1e-10)
    assert vectors @ vectors.T == pytest.approx(np.eye(len(values)), abs=1e-12)
    residual = (matrix.T @ (matrix @ vectors.T)).T - values[:, None] * vectors
    assert np.abs(residual).max(initial=0) <= 1e-12 * max(expected[0] if len(expected) else 0, 1)


def test_rows_are_whitened_and_odd_ones_left_out(spark):
    rng = np.random.default_rng(7)
    vectors = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) + 1e6).tolist()
    odd = [None, [], [1.0], [None] * 6, [math.nan] + [0.0] * 5, [math.inf] + [0.0] * 5]
    rows = [(i, v, i) for i, v in enumerate(vectors + odd + vectors[:50])]
    df = spark.createDataFrame(rows, "id long, vector array<double>, __row long")
    model = fit_whitening(df, "vector", components=3)
    found = {r["id"]: r["whitened"] for r in whiten(df, "vector", model, also=["id"]).collect()}
    assert sorted(found) == [i for i in range(456) if not 400 <= i < 406]
    centred = np.array(vectors) - np.mean(vectors, axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / 400)
    expected = centred @ directions[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    assert np.abs([found[i] for i in range(400)]) == pytest.approx(np.abs(expected), abs=1e-6)
    assert found[406] == found[0]
    assert identity_error(df, "vector", model) < 1e-8


def test_vectors_without_variance(spark):
    schema = "id long, vector array<double>"
    assert fit_whitening(spark.createDataFrame([], schema), "vector") is None
    assert fit_whitening(spark.createDataFrame([(1, None), (2, [])], schema), "vector") is None
    same = fit_whitening(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema), "vector")
    assert same.rows == 1 and len(same.variances) == 0


def test_deviation_beyond_64_bits_is_null(spark, scratch):
    rows = [(1, [0.0, 1.0]), (2, [3e15, 0.0]), (3, [1.0, 1.0])]
    embeddings = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    embeddings.write.parquet(f"{scratch}/embeddings.parquet")
    found = whitened_embeddings(spark, scratch).collect()
    assert {r.deviation for r in found} == {None} and {r.n for r in found} == {3}

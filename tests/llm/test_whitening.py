"""Whitening against numpy on small vectors, and eigenvectors of matrices with equal and nearly equal eigenvalues."""

from __future__ import annotations

import numpy as np
import pytest

from syncframe.llm.eigen import refined_eigenvectors
from syncframe.llm.whitening import usable_vectors, whiten

VECTORS = "vec_id bigint, fixed array<bigint>, n int, component string"


@pytest.mark.parametrize(
    "values",
    [
        [5.0, 3.0, 2.0, 1.0],
        [1.0] * 6,
        [4.0, 4.0 - 1e-13, *(1 + 1e-9 * np.arange(8)), 1e-9],
        [*(1 + 1e-7 * np.arange(20)), *([0.0] * 10)],
        [0.0, 0.0],
    ],
)
def test_eigenvectors(values):
    turn, _ = np.linalg.qr(np.random.default_rng(2).normal(size=(len(values), len(values))))
    matrix = (turn * np.array(values)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = refined_eigenvectors(matrix)
    scale = max(1, max(values))
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-14 * scale
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14 * scale


def test_far_from_zero(spark):
    x = np.random.default_rng(3).integers(-40, 40, (300, 6)) @ np.random.default_rng(4).integers(0, 4, (6, 6)) + 1_000_000
    x[7] = x[8]
    rows = [(i, row.tolist(), 1, "x") for i, row in enumerate(x)] + [(900, None, 1, "x"), (901, [1, None, 1, 1, 1, 1], 1, "x"), (902, [], 1, "x")]
    found = whiten(spark.createDataFrame(rows, VECTORS), components=4).toPandas()
    assert len(found) == 300 * 4 and set(found["n"]) == {300}
    centred = x - x.mean(axis=0)
    covariance = centred.T @ centred / 300
    values, vectors = np.linalg.eigh(covariance)
    whitened = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    for k in range(4):
        expected = centred @ vectors[:, -1 - k] / np.sqrt(values[-1 - k])
        assert np.abs(np.abs(whitened[:, k] @ expected) / 300 - 1) < 1e-9
    assert np.abs(whitened.T @ whitened / 300 - np.eye(4)).max() < 1e-9
    assert found["identity_error"].max() < 1e-9
    assert np.allclose(found["explained"][:4], values[::-1][:4] / values.sum(), rtol=1e-9)
    exact = {i: sum((300 * int(v) - int(s)) ** 2 for v, s in zip(row, x.sum(axis=0))) for i, row in enumerate(x)}
    assert dict(zip(found["vec_id"], found["deviation"])) == exact


def test_no_variance_several_lengths_and_no_rows(spark):
    same = [(i, [5, 5], 1, "x") for i in range(3)]
    line = [(10 + i, [i, 2 * i, 7], 1, "x") for i in range(4)]
    found = whiten(spark.createDataFrame([*same, *line], VECTORS)).collect()
    assert sorted((r["vec_id"], r["component"], r["n"]) for r in found) == [(10 + i, 1, 4) for i in range(4)]
    assert whiten(spark.createDataFrame([], VECTORS)).count() == 0


def test_unusable_vectors_are_dropped(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("-inf"), 1.0]), (6, [0.0, 0.0])]
    kept = usable_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"))
    assert sorted(r["vec_id"] for r in kept.collect()) == [1, 6]

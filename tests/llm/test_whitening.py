"""Whitening against a direct eigenvalue decomposition of the same vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from retentio.llm.whitening import pivoted_cholesky, rotated_columns, whitened

SCHEMA = "vec_id long, embedding array<float>, component string"


def test_components_match_a_direct_decomposition(spark):
    draw = np.random.default_rng(5)
    vectors = (draw.normal(size=(300, 7)) @ draw.normal(size=(7, 7))).astype(np.float32)
    rows = [(i, v.tolist(), "mine") for i, v in enumerate(vectors)] + [(1000, vectors[0].tolist(), "mine")] * 50
    odd = [None, [], [1.0] * 6 + [None], [1.0] * 6 + [math.nan], [math.inf] * 7, [1.0] * 3]
    found = whitened(spark.createDataFrame(rows + [(2000 + i, v, "odd") for i, v in enumerate(odd)], SCHEMA)).collect()
    assert len(found) == 4 * len(rows) and {r.row.component for r in found} == {"mine"}

    x = np.floor(256 * vectors.astype(float)).astype(int)
    fit = np.unique(x, axis=0)
    variances, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (x - fit.mean(0)) @ directions[:, ::-1] / np.sqrt(variances[::-1])
    deviation = ((len(fit) * x - fit.sum(0)) ** 2).sum(1)
    of = {(r.row.vec_id, r.component): r for r in found}
    for at in range(4):
        mine = np.array([of[i, at + 1].whitened for i in range(len(x))])
        assert np.allclose(mine, expected[:, at]) or np.allclose(mine, -expected[:, at])
        assert of[5, at + 1].explained == pytest.approx(variances[::-1][at] / variances.sum())
    assert [of[i, 1].deviation for i in range(len(x))] == deviation.tolist()
    assert {r.n for r in found} == {len(fit)} and found[0].identity_error < 1e-9


def test_small_eigenvalues_keep_their_precision():
    draw = np.random.default_rng(6)
    scales = np.array([1e6, 1.0, 1e-6, 0.0])
    vectors = draw.normal(size=(50, 4)) * scales
    matrix = vectors.T @ vectors
    factor = pivoted_cholesky(matrix)
    assert factor.shape == (4, 3)  # one direction has no variance
    assert np.allclose(factor @ factor.T, matrix, rtol=1e-12)
    columns = rotated_columns(factor)
    lengths = np.sqrt((columns**2).sum(0))
    assert np.allclose(columns.T @ columns / np.outer(lengths, lengths), np.eye(3), atol=1e-14)
    assert lengths[2] ** 2 == pytest.approx(1 / np.linalg.inv(matrix[:3, :3])[2, 2], rel=1e-6)


def test_without_variance_there_are_no_components(spark):
    same = [(i, [0.5, -0.0, 2.0], None) for i in range(4)]
    assert whitened(spark.createDataFrame(same, SCHEMA)).count() == 0
    assert whitened(spark.createDataFrame([], SCHEMA)).count() == 0
    line = [(i, [0.5, float(i), 2.0], None) for i in range(4)]
    assert [r.component for r in whitened(spark.createDataFrame(line, SCHEMA)).collect()] == [1] * 4


def test_squares_beyond_64_bits_are_null(spark):
    rows = whitened(spark.createDataFrame([(i, [1e9 * i, 1.0], None) for i in range(3)], SCHEMA)).collect()
    assert {r.row.vec_id: r.deviation for r in rows} == {0: None, 1: 0, 2: None}

"""Whitening against NumPy's decomposition, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from kegline.llm import whitening

DDL = "vec_id BIGINT, embedding ARRAY<FLOAT>, x STRING, component STRING"


def vectors(spark, values):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], "x", "c") for i, v in enumerate(values)], DDL)


@pytest.mark.parametrize("spectrum", [
    np.arange(20, 0, -1.0), np.ones(20), np.r_[np.full(10, 5.0), np.full(10, 5.0 + 1e-9)], np.r_[1e6, 1, 1, 1 + 1e-7, 1e-3, np.zeros(5)],
])
def test_eigenvectors_to_double_precision(spectrum):
    rng = np.random.default_rng(1)
    turn = np.linalg.qr(rng.normal(size=(len(spectrum), len(spectrum))))[0]
    matrix = turn @ np.diag(spectrum) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, x = whitening.eigenvectors(matrix)
    assert np.allclose(values, np.sort(spectrum)[::-1], rtol=0, atol=1e-14 * len(spectrum) * spectrum.max())
    assert np.abs(x.T @ x - np.eye(len(x))).max() < 1e-14
    assert np.abs(matrix @ x - x * values).max() < 1e-13 * spectrum.max()


def test_equals_plain_decomposition(spark):
    rng = np.random.default_rng(2)
    values = (rng.normal(size=(400, 12)) * np.linspace(1, 0.2, 12) @ np.linalg.qr(rng.normal(size=(12, 12)))[0]).astype(np.float32)
    odd = [None, [], [*values[0, :11], None], [*values[0, :11], np.nan], [*values[0, :11], np.inf]]
    rows = sorted(whitening.whiten(vectors(spark, [*values, values[3], *odd]).repartition(6), 5).collect())
    x = np.floor(np.vstack([values, values[3]]).astype(float) * 1024).astype(int) + 100_000
    n = len(x)
    centred = x - x.mean(axis=0)
    e, v = np.linalg.eigh(centred.T @ centred / n)
    plain = centred @ v[:, ::-1][:, :5] / np.sqrt(e[::-1][:5])
    got = np.array([r["whitened"] for r in rows]).reshape(n, 5)
    assert np.allclose(got * np.sign((got * plain).sum(axis=0)), plain, atol=1e-10)
    assert [r["deviation"] for r in rows[::5]] == ((n * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert np.allclose([r["explained"] for r in rows[:5]], e[::-1][:5] / e.sum())
    assert {r["component"] for r in rows} == {1, 2, 3, 4, 5} and {r["n"] for r in rows} == {n}
    assert max(r["identity_error"] for r in rows) < 1e-10


def test_vectors_without_variance_or_of_another_length(spark):
    rows = whitening.whiten(vectors(spark, [[1, 2], [1, 3], [1, 4], [7]])).collect()
    got = {(r["vec_id"], r["component"]): r["whitened"] for r in rows}
    assert len(got) == 7
    assert abs(got[0, 1]) == pytest.approx(1.5**0.5) and got[1, 1] == pytest.approx(0)
    assert got[0, 2] is None and got[3, 1] is None


def test_empty_table(spark):
    assert whitening.whiten(vectors(spark, [])).count() == 0

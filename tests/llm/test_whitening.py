"""Whitened vectors against numpy, and eigenvectors of matrices made for the test."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.llm import whitening

SCHEMA = "id long, v array<long>, n long, component string"


@pytest.mark.parametrize("values", [
    np.linspace(1, 40, 40), np.r_[5, 5 + 1e-9, 5 + 2e-9, np.linspace(1, 3, 37)], np.r_[7, 7, 7, np.linspace(1, 3, 37)],
    np.r_[np.zeros(30), np.arange(1, 11)]], ids=["apart", "clustered", "equal", "without full rank"])
def test_eigenpairs(values):
    turn = np.linalg.qr(np.random.default_rng(0).normal(size=(40, 40)))[0].astype(np.longdouble)
    for _ in range(3):
        turn = turn @ (1.5 * np.eye(40) - 0.5 * turn.T @ turn)
    matrix = ((turn * values) @ turn.T).astype(float)
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.eigenpairs(matrix)
    order = np.argsort(-values)
    assert np.abs(found - values[order]).max() < 1e-13 and np.abs(vectors.T @ vectors - np.eye(40)).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13
    if len(set(values)) == 40:  # each vector by itself, also within the cluster
        assert np.abs((vectors * turn[:, order].astype(float)).sum(axis=0)).min() > 1 - 1e-12


def _rows() -> list[tuple]:
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(300, 5)) * [90, 40, 40, 7, 2] + 1000).astype(int).tolist()
    vectors += [vectors[0]] * 200 + [None, [], [1, 2], [1, 2, None, 4, 5], [1, 2, 3, 4, 1 << 60]]
    return [(i, v, 0, "c") for i, v in enumerate(vectors)] + [(0, vectors[0], 0, "c")]


def test_whiten_equals_numpy(spark):
    rows = _rows()
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(6), "id", "v", components=3).toPandas()
    used = [(i, v) for i, v, *_ in rows if v is not None and len(v) == 5 and None not in v and max(v) < 1 << 50]
    assert len(found) == 3 * len(used)
    x = np.array([v for _, v in used])
    distinct = np.unique(x, axis=0)
    n, total = len(distinct), distinct.sum(axis=0)
    centred = distinct - total / n
    covariance = centred.T @ centred / n
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:3], vectors[:, ::-1][:, :3]
    expected = (x - total / n) @ vectors / np.sqrt(values)
    table = found.drop_duplicates(["id", "component"]).set_index(["id", "component"])
    got = table.whitened.unstack().loc[[i for i, _ in used]].to_numpy()
    assert np.abs(got * np.sign((got * expected).sum(axis=0)) - expected).max() < 1e-10
    deviation = table.deviation.unstack()[1].loc[[i for i, _ in used]]
    assert deviation.tolist() == ((n * x - total) ** 2).sum(axis=1).tolist()
    assert np.allclose(table.explained.unstack().iloc[0], values / np.trace(covariance), rtol=1e-12)
    assert set(found.n) == {n} and found.identity_error.max() < 1e-12


def test_vectors_without_variance(spark):
    for rows in ([], [(1, None, 0, "c")], [(1, [4, 4], 0, "c"), (2, [4, 4], 0, "c")]):
        found = whitening.whiten(spark.createDataFrame(rows, SCHEMA), "id", "v")
        assert found.columns[0] == "id" and found.count() == 0
    # The second dimension never changes, so there is one component.
    flat = spark.createDataFrame([(1, [4, 4], 0, "c"), (2, [6, 4], 0, "c")], SCHEMA)
    assert sorted((r.id, r.component, abs(r.whitened)) for r in whitening.whiten(flat, "id", "v").collect()) == [(1, 1, 1.0), (2, 1, 1.0)]


def test_deviation_beyond_64_bits_is_null():
    centre = whitening.Centre(10**6, (10**9, 0))
    found = centre.deviation(np.array([[1000, 1], [1000 + 5000, 0]]))
    assert found.to_pylist() == [10**12, None]

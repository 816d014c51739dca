"""Whitened embeddings against numpy's eigenvalues, and the steps of the exact polynomial against hand-made matrices."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from fleetlens.llm.whitening import characteristic_polynomial, largest_roots, roots_above, unit_components, whiten

SCHEMA = "vec_id long, embedding array<float>, n long, component string"


def test_whitened_values_equal_numpy(spark):
    rng = np.random.default_rng(6)
    vectors = (rng.standard_normal((400, 12)) * np.linspace(0.5, 3, 12)).astype(np.float32)
    rows = [(i, v.tolist(), 1, "x") for i, v in enumerate(vectors)]
    bad = [(900, None, 1, "x"), (901, [float("nan")] * 12, 1, "x"), (902, [None, *[1.0] * 11], 1, "x"),
           (903, [float("inf")] * 12, 1, "x"), (904, [], 1, "x")]
    got = whiten(spark.createDataFrame(rows + bad + rows[:1], SCHEMA), components=5).toPandas()
    x = np.floor(64 * np.vstack([vectors, vectors[:1]]).astype(np.float64))
    values, found = np.linalg.eigh(np.cov(x.T, bias=True))
    values, found = values[::-1], found[:, ::-1]
    white = (x - x.mean(axis=0)) @ found[:, :5] / np.sqrt(values[:5])
    assert len(got) == 5 * 401 and set(got["n"]) == {401}
    for component, part in got.drop_duplicates(["vec_id", "component"]).groupby("component"):
        mine, other = part.sort_values("vec_id")["whitened"].to_numpy(), white[:400, component - 1]
        assert np.allclose(mine * np.sign(mine @ other), other, atol=1e-9)
        assert np.allclose(part["explained"].astype(float), values[component - 1] / values.sum(), rtol=1e-9)
    exact = ((401 * x.astype(np.int64) - x.sum(axis=0).astype(np.int64)) ** 2).sum(axis=1)
    assert {r.vec_id: int(r.deviation) for r in got.itertuples()} == dict(enumerate(exact[:400].tolist()))
    assert got["identity_error"].max() < 1e-10


def test_few_equal_or_no_vectors(spark):
    same = [(i, [0.5, 0.25], 1, "x") for i in range(4)]
    assert whiten(spark.createDataFrame(same, SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    line = whiten(spark.createDataFrame([(i, [float(i), 2.0 * i, 1e25], 1, "x") for i in range(4)], SCHEMA)).collect()
    assert [r["component"] for r in line] == [1] * 4 and abs(line[0]["explained"] - 1) < 1e-12
    with pytest.raises(Exception, match="differ in length"):
        whiten(spark.createDataFrame([(1, [1.0], 1, "x"), (2, [1.0, 2.0], 1, "x"), (3, [1.0, 2.0], 1, "x")], SCHEMA).coalesce(1))


def test_repeated_and_close_eigenvalues(spark):
    turn = np.array([[2, -2, 1], [1, 2, 2], [2, 1, -2]], object)  # rows at right angles, each of length 3
    for values in ([5, 5, 2], [7, 7, 7], [10**12 + 1, 10**12, 0], [0, 0, 4]):
        matrix = turn.T @ np.diag(np.array(values, object)) @ turn
        polynomial = characteristic_polynomial(spark, matrix)
        roots = largest_roots(polynomial, 3)
        want = sorted((9 * v for v in values if v), reverse=True)
        assert [round(r) for r in roots] == want
        assert roots_above(polynomial, Fraction(0)) == len(want)
        found = unit_components(matrix, roots).astype(float)
        assert np.allclose(found @ found.T, np.eye(len(want)), atol=1e-12)
        assert np.allclose(found @ matrix.astype(float), np.array(want, float)[:, None] * found, rtol=1e-6, atol=1e-3 * want[-1])

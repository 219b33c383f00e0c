"""Whitening against numpy's eigenvectors of the whole covariance matrix."""

import math

import numpy as np
import pytest

from salesmart.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>"


def checked(spark, vectors, rows, components=8):
    """Compare with a covariance matrix of exact numbers; returns the number of components."""
    x = np.floor(np.asarray(vectors, np.float32).astype(float) * 1024).astype(int) + 100_000
    n, away = len(x), len(x) * x - x.sum(0)
    covariance = (away / n).T @ (away / n) / n
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1], directions[:, ::-1]
    found = whiten(spark.createDataFrame(rows, SCHEMA), components).toPandas()
    k = found["component"].max()
    whitened = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    deviation = found.drop_duplicates("vec_id").sort_values("vec_id")["deviation"]
    assert list(deviation) == [int(sum(int(a) ** 2 for a in row)) for row in away]
    assert np.allclose(whitened.T @ whitened / n, np.eye(k), atol=1e-9)
    assert found["identity_error"].nunique() == 1 and found["identity_error"][0] < 1e-9
    assert np.allclose(found.groupby("component")["explained"].first(), values[:k] / values.sum(), rtol=1e-9)
    assert (found["n"] == n).all()
    return k, whitened, away / n @ directions[:, :k] / np.sqrt(values[:k])


def test_directions_equal_those_of_the_covariance_matrix(spark):
    random = np.random.default_rng(1)
    vectors = random.normal(size=(300, 12)) * np.linspace(0.3, 0.05, 12) + 0.1
    broken = [(900, None), (901, [0.1] * 11 + [None]), (902, [0.1] * 11 + [math.nan]), (903, [math.inf] * 12), (904, []), (905, [1.0, 2.0]), (906, [3e38] * 12)]
    k, whitened, expected = checked(spark, vectors, [(i, v.tolist()) for i, v in enumerate(vectors)] + broken)
    assert k == 8
    assert np.allclose(np.abs((whitened * expected).mean(0)), 1, atol=1e-9)


def test_equal_variances_are_all_found(spark):
    corners = np.concatenate([np.eye(10), -np.eye(10), np.eye(10)[:2] * 0, np.eye(10)[:1] * 3])
    k, _, _ = checked(spark, corners, [(i, v.tolist()) for i, v in enumerate(corners)])
    assert k == 8


def test_few_directions(spark):
    flat = np.outer(np.arange(9), [1.0, 2.0, 0.0, -1.0]) + np.outer(np.arange(9) % 2, [0.0, 1.0, 0.0, 0.5])
    k, _, _ = checked(spark, flat, [(i, v.tolist()) for i, v in enumerate(flat)])
    assert k == 2


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.5, 0.5]), (2, [0.5, 0.5])]])
def test_nothing_to_whiten(spark, rows):
    assert whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0

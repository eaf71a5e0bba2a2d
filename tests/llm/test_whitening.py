"""Whitening against numpy's eigenvectors, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from lexitally.llm.whitening import main_directions, whitened_embeddings

SCHEMA = "vec_id bigint, embedding array<float>, component int, n string"


def table(spark, vectors):
    rows = [(i if i != 3 else None, v, 0, "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def usable(vectors, width):
    good = [v for v in vectors if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    padded = np.array([list(v) + [0.0] * (width - len(v)) for v in good], np.float32).astype(float)
    return np.floor(padded * 1024).astype(int) + 100_000


def random_vectors(n=300, width=12):
    random = np.random.default_rng(5)
    values = random.normal(size=(n, width)) * np.linspace(1, 3, width)
    return [[float(x) for x in row] for row in values]


def test_main_directions():
    random = np.random.default_rng(1)
    for width, rank in ((1, 1), (2, 2), (7, 7), (20, 5), (64, 64)):
        half = random.normal(size=(width, rank)) * 10.0 ** -np.linspace(0, 3, rank)
        variances, directions = main_directions(half @ half.T, 8)
        want = np.linalg.eigvalsh(half @ half.T)[::-1][: min(8, rank)]
        assert len(variances) == len(want)
        assert np.allclose(variances, want, rtol=1e-9)
        assert np.allclose(directions.T @ directions, np.eye(len(want)), atol=1e-12)
        assert np.allclose(half @ (half.T @ directions), directions * variances, atol=1e-12 * variances[0])


def test_against_numpy(spark):
    odd = [None, [], [1.0], [None] * 12, [float("nan")] * 12, [1.0] * 11 + [float("inf")], [0.5] * 12, [0.5] * 12]
    vectors = random_vectors() + odd
    steps = usable(vectors, 12)
    n = len(steps)
    covariance = np.cov(steps.T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:8], directions[:, ::-1][:, :8]
    found = whitened_embeddings(table(spark, vectors)).toPandas()
    assert len(found) == 8 * n and set(found["n"]) == {n}
    deviation = ((n * steps - steps.sum(axis=0)) ** 2).sum(axis=1)
    assert sorted(found["deviation"]) == sorted(np.repeat(deviation, 8))
    white = (steps - steps.mean(axis=0)) @ directions / np.sqrt(values)
    for i in range(8):
        mine = found[found["component"] == i + 1].sort_values("deviation", kind="stable")
        other = white[np.argsort(deviation, kind="stable"), i]
        assert np.allclose(np.sort(np.abs(mine["whitened"])), np.sort(np.abs(other)), atol=1e-9)
        assert np.allclose(mine["explained"], values[i] / np.trace(covariance), rtol=1e-9)
        # One sign for all rows: the squares' sum is the same as that of a common direction.
        assert abs(abs(mine["whitened"].to_numpy() @ other) - n) < 1e-6 * n
    assert found["identity_error"].nunique() == 1 and found["identity_error"][0] < 1e-9


def test_large_entries(spark):
    vectors = [[1e30, 0.0], [0.0, 1.0], [3.0, -2.0]]
    found = whitened_embeddings(table(spark, vectors)).collect()
    assert len(found) == 6 and all(row["deviation"] is None for row in found)


@pytest.mark.parametrize("vectors", [[], [None, None], [[1.0, 2.0]], [[1.0, 2.0]] * 5, [[]]])
def test_without_variance(spark, vectors):
    assert whitened_embeddings(table(spark, vectors)).collect() == []

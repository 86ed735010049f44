"""Whitening against a dense eigensolver, with ties, missing entries and vectors that do not differ. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.llm import whitening


@pytest.mark.parametrize("values", [
    [5, 4, 3, 2, 1], [1e6, 1, 1, 1, 1e-3, 0, 0], [1] * 30, [2] * 20 + [1] * 20, list(np.geomspace(1e8, 1e-2, 40)), [0, 0], [3], [*np.linspace(1, 1.001, 64)],
])
def test_components_equal_those_of_a_dense_solver(values):
    turn, _ = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values), len(values))))
    matrix = turn @ np.diag(values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, axes = whitening.leading_components(matrix, 16)
    scale = sum(values)
    expected = [v for v in sorted(values, reverse=True) if v > 1e-12 * scale][:16]
    assert len(found) == len(expected) and np.allclose(found, expected, rtol=1e-4, atol=1e-12 * scale)
    assert np.abs(axes.T @ axes - np.eye(len(found))).max(initial=0) < 1e-12
    assert np.abs(matrix @ axes - axes * found).max(initial=0) <= 1e-12 * scale


def vectors(spark, rows):
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>").repartition(3)
    return table.select("vec_id", F.lit("clash").alias("deviation"), whitening.grid_points(F.col("embedding"), 64, 1_000_000).alias("points"))


def test_whitened_rows(spark):
    rng = np.random.default_rng(4)
    good = (rng.standard_normal((400, 20)) @ rng.standard_normal((20, 20)) / 5 + 3).astype(np.float32).tolist()
    good += good[:50] + [good[0]] * 100
    nan, inf = float("nan"), float("inf")
    bad = [None, [None] * 20, [nan] * 20, [*good[0][:19], inf], [], [1.0, 2.0]]
    points = vectors(spark, good + bad)
    model = whitening.fit_whitening(points, "points")
    rows = {r.vec_id: r for r in whitening.whiten(points, model, "points").collect()}
    assert sorted(rows) == list(range(len(good)))
    grid = np.floor(np.array(good, np.float64) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(grid, axis=0)
    centred = fit - fit.mean(0)
    spread = centred.T @ centred / len(fit)
    assert model.n == len(fit) and model.sums.tolist() == fit.sum(0).tolist() and model.identity_error < 1e-9
    assert np.allclose(model.values, np.sort(np.linalg.eigvalsh(spread))[::-1][:16]) and np.isclose(model.total, np.trace(spread))
    whitened = np.array([rows[i].whitened for i in range(len(good))])
    assert np.allclose(whitened, (grid - fit.mean(0)) @ model.axes / np.sqrt(model.values), atol=1e-8)
    assert [rows[i].deviation for i in range(len(good))] == [sum(int(len(fit) * a - b) ** 2 for a, b in zip(x, fit.sum(0))) for x in grid.tolist()]


@pytest.mark.parametrize("rows", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_vectors_that_do_not_differ(spark, rows):
    points = vectors(spark, rows)
    model = whitening.fit_whitening(points, "points")
    made = whitening.whiten(points, model, "points").collect()
    assert len(made) == sum(r is not None for r in rows) and all(r.whitened == [] and r.deviation == 0 for r in made)


def test_deviation_beyond_a_long_is_null(spark):
    points = spark.createDataFrame([(i, [i * 10**9, 5]) for i in range(5)], "vec_id long, points array<long>")
    model = whitening.fit_whitening(points, "points")
    rows = sorted(whitening.whiten(points, model, "points").collect())
    assert [r.deviation for r in rows] == [None, None, 0, None, None]

"""Exact moments and whitened coordinates, against plain numpy and Python integers."""

from __future__ import annotations

import numpy as np
import pytest

from lakeloader.llm.whitening import cross_products, fit_whitening, identity_error, to_steps, whiten

SCHEMA = "vec_id long, embedding array<float>, whitened string, deviation string, row string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", "y", "z") for i, v in enumerate(vectors)], SCHEMA)


@pytest.mark.parametrize("top", [1, 40, 2**61])
def test_cross_products_are_exact(top):
    steps = np.random.default_rng(1).integers(-top, top, (131, 5), endpoint=True)
    whole = np.column_stack([steps, np.ones(len(steps), np.int64)]).astype(object)
    assert (cross_products(steps) == whole.T @ whole).all()


def test_whitened_rows_equal_a_direct_computation(spark):
    rng = np.random.default_rng(2)
    good = (rng.normal(size=(700, 6)) @ rng.normal(size=(6, 6))).astype(np.float32)
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows = table(spark, [*good.tolist(), *odd]).repartition(5)
    model = fit_whitening(rows, most_components=4)
    found = sorted(whiten(rows, model).collect(), key=lambda r: r["vec_id"])
    x = np.floor(64 * good.astype(float)).astype(np.int64)
    n, sums = len(x), x.sum(axis=0)
    covariance = (x - x.mean(axis=0)).T @ (x - x.mean(axis=0)) / n
    values = np.linalg.eigvalsh(covariance)[::-1]
    assert model.n == n and np.allclose(model.explained, (values / values.sum())[:4], rtol=1e-9)
    assert [r["vec_id"] for r in found] == list(range(700)) and found[0]["row"] == "z"
    assert [r["deviation"] for r in found] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    whitened = np.array([r["whitened"] for r in found])
    assert np.allclose(np.cov(whitened.T, bias=True), np.eye(4), atol=1e-9) and identity_error(rows, model) < 1e-9
    assert np.allclose(np.abs(whitened.T @ (x - x.mean(axis=0)) / n), np.abs((model.components * np.sqrt(model.variances)).T), atol=1e-6)


def test_odd_tables(spark):
    assert fit_whitening(table(spark, [None, []])) is None
    same = table(spark, [[1.0, 2.0]] * 3)
    model = fit_whitening(same)
    assert [(r["whitened"], r["deviation"]) for r in whiten(same, model).collect()] == [([None, None], 0)] * 3 and identity_error(same, model) == 0
    huge = table(spark, [[3e38, 0.0], [-3e38, 1.0], [0.0, 2.0]])
    assert {r["deviation"] for r in whiten(huge, fit_whitening(huge)).collect()} == {None, int(((3 * to_steps(np.array([0.0, 2.0])) - [0, 192]) ** 2).sum())}

"""Logistic regression on made-up rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from ludica.operators import logistic


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(9)
    known = [(rng.gauss(0, 1), rng.gauss(0, 3)) for _ in range(500)]
    told = [(a, b, int(rng.random() < 1 / (1 + math.exp(1 - 2 * a + b / 2)))) for a, b in known]
    return spark.createDataFrame(told, "a double, b double, high int").repartition(3).cache()


def test_the_loss_has_no_slope_where_it_ends_and_few_jobs_lead_there(spark, rows):
    jobs = spark.sparkContext.statusTracker()
    before = len(jobs.getJobIdsForGroup())
    weights = np.array(logistic.fit_weights(rows, "high", ["a", "b"]))
    assert len(jobs.getJobIdsForGroup()) - before < 20
    held = np.array(rows.collect(), float)
    x, y = np.column_stack([np.ones(len(held)), held[:, :2]]), held[:, 2]
    slope = x.T @ (1 / (1 + np.exp(-x @ weights)) - y) + np.array([0, *weights[1:]])
    assert np.abs(slope).max() < 1e-4 and weights == pytest.approx([-1, 2, -0.5], abs=0.4)
    got = rows.select("a", "b", logistic.chance(weights.tolist(), ["a", "b"]).alias("p")).first()
    assert got.p == pytest.approx(1 / (1 + math.exp(-weights @ [1, got.a, got.b])))


def test_classes_told_apart_perfectly_and_a_single_class(spark):
    parted = spark.createDataFrame([(x * 1000.0, int(x > 0)) for x in (-3, -2, -1, 1, 2, 3)], "a double, high int")
    weights = logistic.fit_weights(parted, "high", ["a"])
    assert all(map(math.isfinite, weights)) and weights[1] > 0
    for label, chance in ((1, 1.0), (0, 0.0)):
        weights = logistic.fit_weights(parted.where(f"high = {label}"), "high", ["a"])
        assert {r.p for r in parted.select(logistic.chance(weights, ["a"]).alias("p")).collect()} == {chance}
    assert logistic.fit_weights(parted.limit(0), "high", ["a"]) == [0.0, 0.0]

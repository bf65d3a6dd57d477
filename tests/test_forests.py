"""Forests grown in tasks, and models that need few Spark jobs however many trees or rounds they have, on made-up games."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from ludica.operators import forests, ml

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def games(spark):
    rng = random.Random(11)
    rows = [(i, rng.randrange(12) / 2, rng.random(), float(rng.randrange(3)), i % 3 + 1) for i in range(400)]
    rated = [(*r, round(r[1] / 2 + r[3] * (r[2] > 0.5) + rng.random() / 10, 2), int(r[1] + rng.random() > 3)) for r in rows]
    return spark.createDataFrame(rated, "rawg_id long, a double, b double, c double, fold int, y double, high int").repartition(3).cache()


def _jobs(spark, work) -> int:
    tracker = spark.sparkContext.statusTracker()
    before = len(tracker.getJobIdsForGroup())
    work()
    return len(tracker.getJobIdsForGroup()) - before


def test_a_full_tree_tells_its_rows_apart():
    codes = np.array([(a, b) for a in range(12) for b in range(12)], np.uint8)
    label = np.random.default_rng(3).integers(0, 100, len(codes))
    rows = np.zeros(2 * len(codes), forests.packed(2))
    rows["codes"] = np.tile(codes, (2, 1))
    rows["times"][: len(codes)] = 1 + label % 3
    rows["held"] = np.concatenate([label / forests.UNIT, np.arange(len(codes))])
    ids, values, gains = forests.grow(rows, 0, 0, forests.Rules(30, 1, 2, 42))
    assert ids.tolist() == list(range(len(codes))) and values.tolist() == label.tolist()
    times = 1 + label % 3
    assert gains.sum() == pytest.approx((times * (label - np.average(label, weights=times)) ** 2).sum())


@pytest.mark.parametrize("tried", [2, 6])
def test_small_and_large_nodes_are_split_alike(tried):
    """Sums by bin, for large nodes, and sorted rows, for small ones, find the split that a node's histogram has."""
    rng = np.random.default_rng(5)
    codes = rng.integers(0, 9, (3000, 6)).astype(np.uint8)
    count, label = rng.integers(1, 4, 3000), rng.integers(0, 50, 3000)
    held, rules = (label / forests.UNIT).astype(np.int64), forests.Rules(30, 3, tried, 42)
    for nodes in (4, 100):
        own = rng.integers(0, nodes, 3000)
        size, total = np.bincount(own, count), np.bincount(own, label * count)
        allowed = forests.features_tried(0, np.arange(nodes), 6, rules)
        _, feature, cut = forests._best_splits(codes, own, count, held, size, total, allowed, 3)
        for node in range(nodes):
            mine = own == node
            places = (codes[mine] + np.arange(6) * forests.BINS).ravel()
            sums = np.stack([np.bincount(places, np.repeat(x[mine], 6), 6 * forests.BINS) for x in (label * count, count)]).reshape(2, 6, -1)
            assert forests.split_by_histogram(sums, 0, node, rules)[:2] == (feature[node], cut[node])


@pytest.mark.parametrize("rules", [forests.Rules(30, 1, 3, 42), forests.Rules(30, 3, 2, 42), forests.Rules(2, 1, 3, 42)])
def test_trees_are_the_same_however_few_rows_a_task_holds(games, rules):
    """Also where nodes that are too wide for a task can't be split further."""
    found = []
    for most in (1000, 60):
        grown, gained = forests.forest_scores(games, games, "y", FEATURES, 7, rules, rows_per_task=most)
        rows = grown.collect()
        gains = gained + [(r.tree, r.feature, r.total) for r in rows if r.feature is not None]
        found.append(({r.rawg_id: (r.total, r.n) for r in rows if r.feature is None}, ml.mean_importances(gains, 3), len(gained)))
    (whole, shares, none), (parted, parted_shares, some) = found
    assert none == 0 < some and len(whole) == 400 and whole == parted
    assert shares == pytest.approx(parted_shares) and sum(shares) == pytest.approx(1)


@pytest.mark.parametrize("name, label", [("forest_regression", "y"), ("forest_classifier", "high")])
def test_deep_forests_take_few_jobs(spark, games, name, label):
    spec = ml.ModelSpec("deep", name, {"numTrees": 60, "maxDepth": 30, "featureSubsetStrategy": "all"})
    _few_jobs_and_good(spark, games, spec, label)


@pytest.mark.parametrize("name, label", [("boosted_regression", "y"), ("boosted_classifier", "high")])
def test_boosting_takes_few_jobs(spark, games, name, label):
    spec = ml.ModelSpec("boosted", name, {"maxIter": 60, "stepSize": 0.1, "maxDepth": 3})
    _few_jobs_and_good(spark, games, spec, label)


def _few_jobs_and_good(spark, games, spec, label) -> None:
    train, test = games.where("rawg_id % 4 > 0"), games.where("rawg_id % 4 = 0")
    scored = []
    assert _jobs(spark, lambda: scored.extend(ml.fit_predict(spec, train, test, label, FEATURES)[0].collect())) < 25
    truth = {r.rawg_id: r[label] for r in test.collect()}
    assert {r.rawg_id for r in scored} == truth.keys() and len(scored) == len(truth)
    if label == "high":
        assert all(0 <= r.probability <= 1 and r.prediction == (r.probability > 0.5) for r in scored)
        assert np.mean([r.prediction == truth[r.rawg_id] for r in scored]) > 0.85
    else:
        base = np.mean(list(truth.values()))
        assert np.mean([abs(r.prediction - truth[r.rawg_id]) for r in scored]) < 0.3 * np.mean([abs(y - base) for y in truth.values()])


def test_deep_settings_are_searched_in_as_many_jobs_as_flat_ones(spark, games):
    jobs = []
    for depth in (1, 30):
        specs = [ml.ModelSpec(str(n), "forest_classifier", {"numTrees": n, "maxDepth": depth}) for n in (40, 60)]
        rows = []
        jobs.append(_jobs(spark, lambda: rows.extend(ml.search_settings(specs, games, "high", 3, FEATURES))))
        assert len(rows) == 6 and all(r[3] > 0.7 for r in rows)
    assert abs(jobs[1] - jobs[0]) <= 6


def test_without_training_games_zero_is_predicted(games):
    spec = ml.ModelSpec("none", "forest_regression", {"numTrees": 3})
    scored = ml.fit_predict(spec, games.limit(0), games.where(F.col("rawg_id") < 5), "y", FEATURES)[0].collect()
    assert sorted(map(tuple, scored)) == [(i, 0.0) for i in range(5)]


def test_looking_for_splits_needs_no_more_memory_for_more_features():
    rng = np.random.default_rng(7)
    own, count, held = rng.integers(0, 3000, 20_000), np.ones(20_000, np.int64), rng.integers(0, 50, 20_000)
    size, total = np.bincount(own, count, 3000), np.bincount(own, held, 3000) * forests.UNIT
    peaks = []
    for features in (4, 40):
        codes = rng.integers(0, 60, (len(own), features)).astype(np.uint8)
        tracemalloc.start()
        forests._best_splits(codes, own, count, held, size, total, np.ones((3000, features), bool), 1)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 2 * peaks[0]

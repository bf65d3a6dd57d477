"""Boosted trees of both shapes on made-up games, and models stored for later games."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest

from ludica.operators import boosting, ml

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def games(spark):
    rng = random.Random(7)
    rows = [(i, rng.randrange(12) / 2, rng.random(), float(rng.randrange(3))) for i in range(400)]
    rated = [(*r, 3.0 * (r[1] > 2) + r[3] * (r[2] > 0.5) + rng.random() / 10) for r in rows]
    return spark.createDataFrame(rated, "rawg_id long, a double, b double, c double, y double").repartition(3)


def _walk(nodes, x):
    node = nodes[0]
    while node.feature is not None:
        node = nodes[node.below if x[node.feature] <= node.threshold else node.above]
    return node.value


@pytest.mark.parametrize("grow, size", [("leaf", 7), ("level", 3)])
def test_trees_are_scored_as_stored(spark, games, grow, size):
    trees = boosting.fit_trees(games, "y", FEATURES, 30, grow, size, rate=0.2).cache()
    stored: dict = {}
    for r in trees.collect():
        stored.setdefault(r.tree, {})[r.node] = r
    rows = {r.rawg_id: r for r in games.collect()}
    got = {r.rawg_id: r.prediction for r in boosting.predict(trees, games, FEATURES, grow == "level").collect()}
    assert got.keys() == rows.keys()
    for i, r in rows.items():
        assert got[i] == pytest.approx(sum(_walk(nodes, r) for nodes in stored.values()))
    leaves = [[n for n in nodes.values() if n.feature is None] for t, nodes in stored.items() if t >= 0]
    y = np.array([r.y for r in rows.values()])
    assert np.mean([abs(got[i] - r.y) for i, r in rows.items()]) < 0.2 * np.abs(y - y.mean()).mean()
    assert max(map(len, leaves)) == (7 if grow == "leaf" else 8) and all(sum(n.n_games for n in own) == 400 for own in leaves)
    assert grow == "level" or any(len({n.depth for n in own}) > 1 for own in leaves)
    if grow == "level":
        for nodes in stored.values():
            asked = {n.depth: set() for n in nodes.values()}
            for n in nodes.values():
                asked[n.depth].add((n.feature, n.threshold))
            assert all(len(same) == 1 for same in asked.values())


def test_first_split_equals_a_full_search(games):
    rows = games.toPandas()
    best = {}
    for f in ("a", "c"):  # few distinct values, so that every cut is tried
        for cut in sorted(rows[f].unique())[:-1]:
            parts = [rows.y[rows[f] <= cut], rows.y[rows[f] > cut]]
            best[f, cut] = sum(((p - p.mean()) ** 2).sum() for p in parts)
    root = boosting.fit_trees(games, "y", ["a", "c"], 1, "leaf", 2).where("tree = 0 and node = 0").first()
    assert (root.feature, root.threshold) == min(best, key=best.get)


def test_tasks_share_their_histograms(games):
    one, two = (boosting.fit_trees(games, "y", FEATURES, 5, "leaf", 6, rows_per_task=n).toPandas() for n in (1000, 250))
    assert one.drop(columns="value").equals(two.drop(columns="value")) and np.allclose(one.value, two.value, equal_nan=True)


@pytest.mark.parametrize("logistic", [False, True])
def test_nodes_of_a_level_have_their_own_splits(games, logistic):
    told = games.selectExpr("*", "int(b * 6 > a) as high")
    label = "high" if logistic else "y"
    one, two = (boosting.fit_trees(told, label, FEATURES, 12, "node", 3, 0.2, rows_per_task=n, logistic=logistic).toPandas() for n in (1000, 250))
    assert one.drop(columns="value").equals(two.drop(columns="value")) and np.allclose(one.value, two.value, equal_nan=True)
    first = one[one.tree == 0].set_index("node")
    assert first.depth.max() == 3 and len({(r.feature, r.threshold) for r in first[first.depth == 1].itertuples()}) == 2
    rows = told.toPandas()
    for node in first.itertuples():
        if node.feature is None:
            continue
        parts = [first.n_games[node.below], first.n_games[node.above]]
        assert sum(parts) == node.n_games and min(parts) > 0
    root = first.loc[0]
    assert first.n_games[root.below] == (rows[root.feature] <= root.threshold).sum()


def test_many_deep_trees_score_games_in_seconds(spark):
    """600 full trees of depth 6, whose leaves hold their own number, and 40,000 made-up games."""
    depth, trees = 6, 600
    nodes = [(t, n, (n + 1).bit_length() - 1, *(("ab"[n % 2], n / 127, 2 * n + 1, 2 * n + 2, None) if n < 63 else (None, None, None, None, float(n))), 1) for t in range(trees) for n in range(127)]
    stored = spark.createDataFrame(nodes, boosting.NODES).cache()
    stored.count()
    rows = spark.range(40_000).selectExpr("id as rawg_id", "id % 101 / 101 as a", "id % 97 / 97 as b")
    began = time.monotonic()
    found = {r.rawg_id: r.prediction for r in boosting.predict(stored, rows, ["a", "b"]).collect()}
    assert time.monotonic() - began < 20 and len(found) == 40_000
    for i in range(0, 40_000, 997):
        x, n = (i % 101 / 101, i % 97 / 97), 0
        for _ in range(depth):
            n = 2 * n + 1 + (x[n % 2] > n / 127)
        assert found[i] == trees * n


def test_without_games_zero_is_predicted(games):
    trees = boosting.fit_trees(games.limit(0), "y", FEATURES, 5, "leaf", 6)
    assert trees.where("tree >= 0").count() == 0
    assert {r.prediction for r in boosting.predict(trees, games, FEATURES).collect()} == {0.0}


def test_a_stored_model_scores_like_a_fresh_one(games, tmp_path):
    spec = ml.ModelSpec("small", "forest_regression", {"numTrees": 5, "maxDepth": 4})
    model = ml.fit_pipeline(spec, games, "y", FEATURES)
    model.save(f"{tmp_path}/model")
    new = games.select("rawg_id", *FEATURES)
    stored = {r.rawg_id: r.prediction for r in ml.score_stored(f"{tmp_path}/model", new).collect()}
    assert stored == {r.rawg_id: r.prediction for r in model.transform(new).collect()}
    assert ml.score_stored(f"{tmp_path}/model", new.where("rawg_id = 5")).first().prediction == stored[5]
    for changed in (["rawg_id", "b", "a", "c"], ["rawg_id", "a", "b"], ["rawg_id", *FEATURES, "y"]):
        with pytest.raises(ValueError, match="features"):
            ml.score_stored(f"{tmp_path}/model", games.select(changed))

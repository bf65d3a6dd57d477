"""Features, deterministic splits, scaling, metrics, and a model on a planted signal."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
import threading
from itertools import accumulate
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from ludica.operators import features as fe
from ludica.operators import ml, ranks
from ludica.plans import models
from ludica.plans.store import stored_table


def _catalog(spark, n=200, seed=5):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        beaten = rng.randint(0, 99)
        rating = None if i % 17 == 0 else round(min(5.0, beaten / 20 + rng.random() * 0.3), 2)
        rows.append((i, bool(i % 11 == 0), float(rng.randint(0, 50)), rng.randint(0, 400), 1, 2, beaten, 3, 4, 5, 15 + beaten, 0.1, 0.2, 0.0, 0.3,
                     2, 1, 1, 3, i % 2, dt.date(2000 + i % 20, 1, 1) if i % 7 else None, dt.datetime(2020, 5, 1), rating))
    schema = ("rawg_id long, to_be_announced boolean, avg_playtime_hours double, suggestions_count long, status_yet long, status_owned long, "
              "status_beaten long, status_toplay long, status_dropped long, status_playing long, status_total long, status_engaged_ratio double, "
              "status_completion_ratio double, status_abandon_ratio double, status_plan_to_play_ratio double, platforms_count int, genres_count int, "
              "store_count int, tags_count int, is_multiplayer int, release_date date, last_updated timestamp, user_rating double")
    df = spark.createDataFrame(rows, schema)
    return df.withColumn("is_high_rating", F.when(F.col("user_rating") >= 4.0, 1).otherwise(0))


def test_feature_table_has_no_nulls(spark):
    ft = fe.feature_table(_catalog(spark))
    assert ft.columns == ["rawg_id", *fe.FEATURE_COLUMNS, "user_rating", "is_high_rating"]
    nulls = ft.select([F.count_if(F.col(c).isNull()).alias(c) for c in fe.FEATURE_COLUMNS]).first()
    assert sum(nulls) == 0
    row = ft.filter("rawg_id = 0").first()
    assert row["to_be_announced"] == 1.0 and row["release_year"] == 0.0
    assert row["engagement_index"] == pytest.approx((5 + row["status_beaten"] + 2) / (row["status_total"] + 1))


def test_splits_are_deterministic_and_stratified(spark):
    ft = fe.feature_table(_catalog(spark, n=400))
    a = {r["rawg_id"]: r["split"] for r in fe.random_split(ft).collect()}
    b = {r["rawg_id"]: r["split"] for r in fe.random_split(ft.repartition(7).orderBy(F.rand(1))).collect()}
    assert a == b and 0.12 < sum(v == "test" for v in a.values()) / len(a) < 0.28
    s = fe.stratified_split(ft.select("rawg_id", "is_high_rating"), "is_high_rating")
    per = s.groupBy("is_high_rating").agg(F.count("*").alias("n"), F.count_if(F.col("split") == "test").alias("t")).collect()
    assert all(abs(r["t"] - 0.25 * r["n"]) <= 1 for r in per)


def test_standardize_uses_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    stats = {r["feature"]: (r["mean"], r["scale"]) for r in fe.standardize_stats(df, ["a", "b"]).collect()}
    assert stats == {"a": (2.0, 1.0), "b": (5.0, 1.0)}


def test_metrics_against_hand_values(spark):
    preds = spark.createDataFrame([("m", 1.0, 2.0), ("m", 3.0, 3.0), ("m", 5.0, 3.0)], "model string, y double, prediction double")
    r = ml.regression_metrics(preds).first()
    assert r["mae"] == pytest.approx(1.0) and r["rmse"] == pytest.approx((5 / 3) ** 0.5) and r["r2"] == pytest.approx(1 - 5 / 8)
    cls = spark.createDataFrame([("m", 1, 1), ("m", 1, 0), ("m", 0, 0), ("m", 0, 1), ("m", 0, 0)], "model string, label int, prediction int")
    b = ml.binary_metrics(cls).first()
    assert (b["accuracy"], b["precision"], b["recall"], b["f1"]) == (0.6, 0.5, 0.5, 0.5)
    rep = {r["row"]: r for r in ml.classification_report(cls).collect()}
    assert rep["0"]["support"] == 3 and rep["0"]["precision"] == pytest.approx(2 / 3)
    assert rep["weighted avg"]["recall"] == pytest.approx(0.6) and rep["macro avg"]["support"] == 5
    cm = {(r["label"], r["prediction"]): r["n"] for r in ml.confusion_matrix(cls).collect()}
    assert cm == {(0, 0): 2, (0, 1): 1, (1, 0): 1, (1, 1): 1}
    none = ml.binary_metrics(spark.createDataFrame([("m", 0, 0)], "model string, label int, prediction int")).first()
    assert (none["precision"], none["recall"], none["f1"]) == (0.0, 0.0, 0.0)


def test_forest_beats_constant_on_planted_signal(spark):
    ft = fe.feature_table(_catalog(spark, n=300)).filter(F.col("user_rating").isNotNull())
    split = fe.random_split(ft)
    train, test = split.filter("split = 'train'"), split.filter("split = 'test'")
    spec = ml.ModelSpec("rf", "forest_regression", {"numTrees": 20, "featureSubsetStrategy": "all", "maxDepth": 6})
    preds = ml.predict_regression(ml.fit(spec, train, "user_rating"), test).join(test.select("rawg_id", "user_rating"), "rawg_id")
    mean = train.agg(F.avg("user_rating")).first()[0]
    mae = preds.agg(F.avg(F.abs(F.col("user_rating") - F.col("prediction")))).first()[0]
    base = test.agg(F.avg(F.abs(F.col("user_rating") - F.lit(mean)))).first()[0]
    assert mae < base


def test_settings_are_searched_over_shared_folds(spark):
    games = fe.feature_table(_catalog(spark, 150))
    dealt = fe.stratified_folds(games, "is_high_rating", 3).cache()
    sizes = {}
    for r in dealt.groupBy("is_high_rating", "fold").count().collect():
        sizes.setdefault(r.is_high_rating, []).append(r["count"])
    assert all(len(own) == 3 and max(own) - min(own) <= 1 for own in sizes.values())
    specs = [ml.ModelSpec(str(d), "forest_classifier", {"numTrees": 5, "maxDepth": d}) for d in (1, 3, 4, 5, 6)]
    rows = ml.search_settings(specs, dealt, "is_high_rating", 3)
    assert len(rows) == 15 and rows == ml.search_settings(specs, dealt, "is_high_rating", 3)
    areas = {spec.name: [r[3] for r in rows if r[0] == spec.name] for spec in specs}
    assert [sum(own[i] is not None for own in areas.values()) for i in range(3)] == [5, 3, 2]
    whole = {name: sum(own) for name, own in areas.items() if None not in own}
    assert {r[0] for r in rows if r[4]} == {max(whole, key=whole.get)} and min(whole.values()) > 1.5


def test_log_playtime_is_a_natural_logarithm(spark):
    for r in _catalog(spark).select("rawg_id", "avg_playtime_hours").join(fe.feature_table(_catalog(spark)).select("rawg_id", "log_playtime"), "rawg_id").collect():
        assert r.log_playtime == pytest.approx(math.log(1 + r.avg_playtime_hours))


def test_long_boosting_starts_first_and_forests_last():
    specs = [*ml.REGRESSORS.values(), *ml.CLASSIFIERS.values()]
    assert [spec.name for spec in sorted(specs, key=models._turn)] == ["gb_depth6", "gb_depth5", "gb", "gb", "logreg", "rf", "rf"]


def test_regressors_do_not_wait_for_the_scaler(monkeypatch):
    rated, scaled, late = threading.Event(), threading.Event(), []
    monkeypatch.setattr(models, "feature_table", lambda *_: None)
    monkeypatch.setattr(models, "standardize", lambda *_: (late.append(not rated.wait(20)), scaled.set()))
    monkeypatch.setattr(models, "regression_predictions_of", lambda *_: rated.set())
    monkeypatch.setattr(models, "classification_predictions_of", lambda *_: late.append(not scaled.is_set()))
    models.ensure_models(None, "feeds")
    assert late == [False] * 4


def test_classification_tables_are_written_at_the_same_time(monkeypatch):
    """Each table waits for the other ones to start."""
    together, written = threading.Barrier(3, timeout=20), []
    for name in ("ensure_models", "_key", "roc_auc"):
        monkeypatch.setattr(models, name, lambda *_, **__: None)
    for name in ("classification_predictions", "confusion_matrix", "binary_metrics"):
        monkeypatch.setattr(models, name, lambda *_: together.wait() >= 0 and MagicMock())
    monkeypatch.setattr(models, "work_path", lambda *parts: parts[-1])
    monkeypatch.setattr(models, "write_table", lambda _, path: written.append(path))
    models.train_high_rating_classifiers(MagicMock(), "feeds")
    assert sorted(written) == ["classification_metrics", "confusion_matrix"]


def test_a_stored_table_is_looked_into_once(spark):
    tracker = spark.sparkContext.statusTracker()
    read = lambda: stored_table(spark, "test-key", "looked_into_once", lambda: spark.range(3)).schema
    first, before = read(), len(tracker.getJobIdsForGroup())
    assert read() == first and len(tracker.getJobIdsForGroup()) == before


def test_buckets_are_found_in_few_comparisons(spark):
    bounds = [float(b) for b in range(0, 510, 2)]
    values = [-1.0, 0.0, 0.5, 2.0, 507.5, 508.0, 509.0, float("nan"), None]
    bucket = ranks._bucket_expr(F.col("v"), bounds)
    found = [r.b for r in spark.createDataFrame([(v,) for v in values], "v double").select("v", bucket.alias("b")).collect()]
    assert found == [0, 0, 1, 1, 254, 254, 255, 255, 255]
    text = str(bucket._jc.toString())
    assert text.count("<=") == text.count("CASE WHEN") == len(bounds)  # each comparison leads to one of two halves
    assert max(accumulate((word == "CASE") - (word == "END") for word in re.findall(r"\b(?:CASE|END)\b", text))) == 8

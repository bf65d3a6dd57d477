"""The rating models on the stored feed tables: held-out accuracy and split sizes."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ludica.plans import models


@pytest.fixture(scope="module")
def fitted(spark, sf_small):
    models.ensure_models(spark, sf_small)
    return sf_small


def test_regressors_beat_the_training_mean(spark, fitted):
    ft = models.feature_table(spark, fitted).filter(F.col("user_rating").isNotNull())
    split = models.random_split(spark, fitted)
    rated = ft.join(split, "rawg_id")
    train_mean = rated.filter("split = 'train'").agg(F.avg("user_rating")).first()[0]
    test = rated.filter("split = 'test'").select("rawg_id", "user_rating")
    n_test = test.count()
    share = n_test / rated.count()
    assert abs(share - 0.2) <= max(0.01, 3 * math.sqrt(0.16 / rated.count()))
    baseline = test.agg(F.avg(F.abs(F.col("user_rating") - F.lit(train_mean)))).first()[0]
    for name in models.REGRESSOR_NAMES:
        preds = models.regression_predictions_of(spark, fitted, name)
        assert preds.count() == n_test == preds.select("rawg_id").distinct().count()
        joined = preds.join(test, "rawg_id")
        assert joined.filter(F.isnan("prediction") | F.col("prediction").isNull()).count() == 0
        mae = joined.agg(F.avg(F.abs(F.col("user_rating") - F.col("prediction")))).first()[0]
        assert mae < baseline, name
    metrics = {r["model"]: r for r in models.regression_metrics(spark, fitted).collect()}
    assert set(metrics) == set(models.REGRESSOR_NAMES) and all(r["rmse"] >= r["mae"] for r in metrics.values())


def test_classifiers_rank_high_ratings(spark, fitted):
    auc = {r["model"]: r["roc_auc"] for r in models.roc_auc(spark, fitted).collect()}
    assert set(auc) == set(models.CLASSIFIER_NAMES) and all(v > 0.55 for v in auc.values())
    labels = models.feature_table(spark, fitted).join(models.stratified_split(spark, fitted), "rawg_id").filter("split = 'test'")
    majority = max(r["n"] for r in labels.groupBy("is_high_rating").agg(F.count("*").alias("n")).collect()) / labels.count()
    summary = models.train_high_rating_classifiers(spark, fitted).collect()
    assert all(r["accuracy"] >= majority - 0.02 for r in summary)
    per_class = labels.groupBy("is_high_rating").agg(F.count("*").alias("t")).collect()
    whole = models.feature_table(spark, fitted).groupBy("is_high_rating").agg(F.count("*").alias("n")).collect()
    sizes = {r["is_high_rating"]: r["n"] for r in whole}
    assert all(abs(r["t"] - 0.25 * sizes[r["is_high_rating"]]) <= 1 for r in per_class)


def test_forest_importances_are_normalized(spark, fitted):
    top = models.feature_importance(spark, fitted).collect()
    assert sorted(r["rank"] for r in top) == list(range(1, 21)) and len({r["feature"] for r in top}) == 20
    assert all(0.0 <= r["importance"] <= 1.0 for r in top)
    from ludica.plans.catalog import input_key
    from ludica.session import work_path

    raw = spark.read.parquet(work_path(spark, "tables", input_key(fitted), "rf_importance"))
    assert raw.agg(F.sum("importance_raw")).first()[0] == pytest.approx(1.0, abs=1e-6)

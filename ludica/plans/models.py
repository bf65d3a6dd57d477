"""Rating-model jobs: features, splits, scaling, fitting, scoring, metrics and exports.

Fitted models' test predictions are stored once per input and model, so the
reports, leaderboards and dashboard exports read them instead of refitting.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludica.functions.numeric import round_half_even
from ludica.operators import boosting
from ludica.operators import features as fe
from ludica.operators import ml
from ludica.operators.stats import exact_auc
from ludica.plans import catalog as cat
from ludica.plans.store import stored_table, write_table
from ludica.session import work_path
from ludica.sources.csv_io import write_csv

REGRESSOR_NAMES = ("rf", "gb", "gb_depth5", "gb_depth6")
CLASSIFIER_NAMES = ("logreg", "rf", "gb")
MODELS_AT_ONCE = 4


def _key(src_dir: str) -> str:
    return cat.input_key(src_dir)


def feature_table(spark: SparkSession, src_dir: str) -> DataFrame:
    return stored_table(spark, _key(src_dir), "features", lambda: fe.feature_table(cat.full_catalog(spark, src_dir)))


def random_split(spark: SparkSession, src_dir: str) -> DataFrame:
    rated = feature_table(spark, src_dir).filter(F.col("user_rating").isNotNull())
    return fe.random_split(rated).select("rawg_id", "split")


def stratified_split(spark: SparkSession, src_dir: str) -> DataFrame:
    return stored_table(
        spark, _key(src_dir), "split_clf",
        lambda: fe.stratified_split(feature_table(spark, src_dir).select("rawg_id", "is_high_rating"), "is_high_rating").select("rawg_id", "split"),
    )


def _regression_sets(spark: SparkSession, src_dir: str) -> tuple[DataFrame, DataFrame]:
    rated = feature_table(spark, src_dir).filter(F.col("user_rating").isNotNull())
    split = fe.random_split(rated)
    return split.filter(F.col("split") == "train"), split.filter(F.col("split") == "test")


def _classification_sets(spark: SparkSession, src_dir: str) -> tuple[DataFrame, DataFrame]:
    feats = feature_table(spark, src_dir).join(stratified_split(spark, src_dir), "rawg_id")
    return feats.filter(F.col("split") == "train"), feats.filter(F.col("split") == "test")


def standardize(spark: SparkSession, src_dir: str) -> DataFrame:
    train, _ = _classification_sets(spark, src_dir)
    return stored_table(spark, _key(src_dir), "scaler", lambda: fe.standardize_stats(train))


def _scaled_sets(spark: SparkSession, src_dir: str) -> tuple[DataFrame, DataFrame]:
    train, test = _classification_sets(spark, src_dir)
    # 23 (mean, scale) pairs: a bounded set of scalars.
    fitted = {r["feature"]: (float(r["mean"] or 0.0), float(r["scale"])) for r in standardize(spark, src_dir).collect()}
    return fe.apply_standardize(train, fitted), fe.apply_standardize(test, fitted)


def regression_predictions_of(spark: SparkSession, src_dir: str, name: str) -> DataFrame:
    """Stored test predictions (rawg_id, prediction) of one regressor."""
    key = _key(src_dir)

    def build() -> DataFrame:
        train, test = _regression_sets(spark, src_dir)
        scratch = work_path(spark, "tables", key, f"_parts_reg_{name}")
        preds, importances = ml.fit_predict(ml.REGRESSORS[name], train, test, "user_rating", scratch=scratch)
        if name == "rf":
            rows = ml.feature_importance(importances, top=len(fe.FEATURE_COLUMNS))
            imp = spark.createDataFrame(rows, "feature string, importance_raw double, rank int")
            write_table(imp, work_path(spark, "tables", key, "rf_importance"))
        return preds

    return stored_table(spark, key, f"pred_reg_{name}", build)


def classification_predictions_of(spark: SparkSession, src_dir: str, name: str) -> DataFrame:
    """Stored test rows (rawg_id, probability, prediction) of one classifier."""

    def build() -> DataFrame:
        train, test = _scaled_sets(spark, src_dir)
        scratch = work_path(spark, "tables", _key(src_dir), f"_parts_clf_{name}")
        preds, _ = ml.fit_predict(ml.CLASSIFIERS[name], train, test, "is_high_rating", scratch=scratch)
        return preds

    return stored_table(spark, _key(src_dir), f"pred_clf_{name}", build)


def forest_regression(spark: SparkSession, src_dir: str) -> DataFrame:
    return regression_predictions_of(spark, src_dir, "rf")


def boosted_regression(spark: SparkSession, src_dir: str) -> DataFrame:
    return regression_predictions_of(spark, src_dir, "gb")


def boosted_regression_depth5(spark: SparkSession, src_dir: str) -> DataFrame:
    return regression_predictions_of(spark, src_dir, "gb_depth5")


def boosted_regression_depth6(spark: SparkSession, src_dir: str) -> DataFrame:
    return regression_predictions_of(spark, src_dir, "gb_depth6")


#: Boosted regressors with trees of other shapes than MLlib's: number of trees, way of growing, leaves or depth.
SHAPED_TREES = {"leafwise": (500, "leaf", 31), "symmetric": (600, "level", 6)}


def rating_trees(spark: SparkSession, src_dir: str, shape: str) -> DataFrame:
    """Stored trees of a shaped regressor, one row for each split and leaf."""
    trees, grow, size = SHAPED_TREES[shape]
    train = lambda: boosting.fit_trees(_regression_sets(spark, src_dir)[0], "user_rating", fe.FEATURE_COLUMNS, trees, grow, size)
    return stored_table(spark, _key(src_dir), f"{shape}_trees", train)


def leafwise_regression(spark: SparkSession, src_dir: str) -> DataFrame:
    """Ratings of the test games by trees that grow leaf by leaf."""
    return boosting.predict(rating_trees(spark, src_dir, "leafwise"), _regression_sets(spark, src_dir)[1], fe.FEATURE_COLUMNS)


def symmetric_regression(spark: SparkSession, src_dir: str) -> DataFrame:
    """Ratings of the test games by trees that ask one question per level."""
    return boosting.predict(rating_trees(spark, src_dir, "symmetric"), _regression_sets(spark, src_dir)[1], fe.FEATURE_COLUMNS, by_level=True)


#: Settings of the high-rating forest that are compared: trees, depth, smallest node and features tried per split.
FOREST_SETTINGS = [(300, ml.MAX_TREE_DEPTH, 3, "sqrt"), *((100, depth, least, tried) for depth in (6, 12) for least in (3, 10) for tried in ("sqrt", "onethird"))]


def tune_high_rating_forest(spark: SparkSession, src_dir: str, folds: int = 5) -> DataFrame:
    """Cross-validated ROC area of each forest setting and fold, over the training games alone, and which setting is best."""

    def build() -> DataFrame:
        names = ("numTrees", "maxDepth", "minInstancesPerNode", "featureSubsetStrategy")
        specs = [ml.ModelSpec(", ".join(f"{k}={v}" for k, v in zip(names, values, strict=True)), "forest_classifier", dict(zip(names, values, strict=True))) for values in FOREST_SETTINGS]
        dealt = stored_table(spark, _key(src_dir), "forest_folds", lambda: fe.stratified_folds(_scaled_sets(spark, src_dir)[0], "is_high_rating", folds))
        return spark.createDataFrame(ml.search_settings(specs, dealt, "is_high_rating", folds), "setting string, fold int, n_games long, roc_auc double, chosen boolean")

    return stored_table(spark, _key(src_dir), "forest_settings", build)


def logistic_classifier(spark: SparkSession, src_dir: str) -> DataFrame:
    return classification_predictions_of(spark, src_dir, "logreg")


def forest_classifier(spark: SparkSession, src_dir: str) -> DataFrame:
    return classification_predictions_of(spark, src_dir, "rf")


def boosted_classifier(spark: SparkSession, src_dir: str) -> DataFrame:
    return classification_predictions_of(spark, src_dir, "gb")


def _turn(spec: ml.ModelSpec) -> tuple[bool, int]:
    """Sorts models by when their fits start: the longest boosting first, as it keeps a core to itself, and forests last, as their many tasks fill all cores."""
    return spec.kind.startswith("forest"), -spec.params.get("maxIter", 0) * spec.params.get("maxDepth", 0)


def ensure_models(spark: SparkSession, src_dir: str, regressors=REGRESSOR_NAMES, classifiers=CLASSIFIER_NAMES) -> None:
    """Fit the models whose predictions are not stored yet, concurrently.

    The fits are independent. A few at a time keep all cores busy, as boosting uses few of them, while the
    driver holds the plans of a few models only. Regressors don't wait for the classifiers' split and scaler.
    """
    tasks = [(_turn(ml.REGRESSORS[m]), regression_predictions_of, m) for m in regressors]
    tasks += [(_turn(ml.CLASSIFIERS[m]), classification_predictions_of, m) for m in classifiers]
    feature_table(spark, src_dir)  # shared, so it is built first
    with ThreadPoolExecutor(MODELS_AT_ONCE) as pool:
        scaler = pool.submit(standardize, spark, src_dir) if classifiers else None

        def fit(predictions_of, name: str) -> None:
            if predictions_of is classification_predictions_of:
                scaler.result()
            predictions_of(spark, src_dir, name)

        for f in [pool.submit(fit, fn, m) for _, fn, m in sorted(tasks, key=lambda task: task[0])]:
            f.result()


def _labelled_regression(spark: SparkSession, src_dir: str) -> DataFrame:
    ensure_models(spark, src_dir, classifiers=())
    truth = feature_table(spark, src_dir).select("rawg_id", F.col("user_rating").alias("y"))
    parts = [regression_predictions_of(spark, src_dir, m).withColumn("model", F.lit(m)) for m in REGRESSOR_NAMES]
    preds = parts[0]
    for p in parts[1:]:
        preds = preds.unionByName(p)
    return preds.join(truth, "rawg_id")


def _labelled_classification(spark: SparkSession, src_dir: str) -> DataFrame:
    ensure_models(spark, src_dir, regressors=())
    truth = feature_table(spark, src_dir).select("rawg_id", F.col("is_high_rating").alias("label"))
    parts = [classification_predictions_of(spark, src_dir, m).withColumn("model", F.lit(m)) for m in CLASSIFIER_NAMES]
    preds = parts[0]
    for p in parts[1:]:
        preds = preds.unionByName(p)
    return preds.join(truth, "rawg_id")


def regression_metrics(spark: SparkSession, src_dir: str) -> DataFrame:
    return ml.regression_metrics(_labelled_regression(spark, src_dir))


def feature_importance(spark: SparkSession, src_dir: str) -> DataFrame:
    forest_regression(spark, src_dir)
    imp = spark.read.parquet(work_path(spark, "tables", _key(src_dir), "rf_importance"))
    return imp.filter(F.col("rank") <= 20).select("feature", round_half_even(F.col("importance_raw"), 5).alias("importance"), "rank").orderBy("rank")


def binary_metrics(spark: SparkSession, src_dir: str) -> DataFrame:
    return ml.binary_metrics(_labelled_classification(spark, src_dir))


def classification_report(spark: SparkSession, src_dir: str) -> DataFrame:
    return ml.classification_report(_labelled_classification(spark, src_dir))


def confusion_matrix(spark: SparkSession, src_dir: str) -> DataFrame:
    return ml.confusion_matrix(_labelled_classification(spark, src_dir))


def roc_auc(spark: SparkSession, src_dir: str) -> DataFrame:
    return exact_auc(_labelled_classification(spark, src_dir), "label", "probability", ["model"])


def model_leaderboard(spark: SparkSession, src_dir: str) -> DataFrame:
    ensure_models(spark, src_dir)
    reg = regression_metrics(spark, src_dir).select(
        "model", F.lit("regression").alias("kind"), "mae", "rmse", "r2",
        *[F.lit(None).cast("double").alias(c) for c in ("accuracy", "precision", "recall", "f1", "roc_auc")],
    )
    clf = binary_metrics(spark, src_dir).join(roc_auc(spark, src_dir), "model")
    rename = F.when(F.col("model") == "logreg", "logreg").otherwise(F.concat(F.col("model"), F.lit("_clf")))
    clf = clf.select(
        rename.alias("model"), F.lit("classification").alias("kind"),
        *[F.lit(None).cast("double").alias(c) for c in ("mae", "rmse", "r2")],
        "accuracy", "precision", "recall", "f1", "roc_auc",
    )
    return reg.unionByName(clf)


def unpivot_metrics(spark: SparkSession, src_dir: str) -> DataFrame:
    board = model_leaderboard(spark, src_dir)
    metrics = ["mae", "rmse", "r2", "accuracy", "precision", "recall", "f1", "roc_auc"]
    long = board.unpivot(["model"], metrics, "metric", "score")
    return long.filter(F.col("score").isNotNull())


def regression_predictions(spark: SparkSession, src_dir: str) -> DataFrame:
    """Dashboard table of test-game predictions of the four regressors; exported as CSV."""
    ensure_models(spark, src_dir, classifiers=())
    base = cat.full_catalog(spark, src_dir).select("rawg_id", "game_name", F.col("user_rating").alias("y_true_rating"))
    out = base.join(regression_predictions_of(spark, src_dir, "rf").select("rawg_id", F.col("prediction").alias("y_pred_rf")), "rawg_id")
    for m in REGRESSOR_NAMES[1:]:
        out = out.join(regression_predictions_of(spark, src_dir, m).select("rawg_id", F.col("prediction").alias(f"y_pred_{m}")), "rawg_id")
    out = out.select("rawg_id", "game_name", "y_true_rating", *[f"y_pred_{m}" for m in REGRESSOR_NAMES])
    path = work_path(spark, "tables", _key(src_dir), "regression_predictions")
    write_table(out, path)
    write_csv(spark.read.parquet(path), work_path(spark, "exports", _key(src_dir), "regression_predictions_csv"))
    return spark.read.parquet(path)


def classification_predictions(spark: SparkSession, src_dir: str) -> DataFrame:
    """Dashboard table of test-game probabilities and classes of the three classifiers; exported as CSV."""
    ensure_models(spark, src_dir, regressors=())
    base = cat.full_catalog(spark, src_dir).select("rawg_id", "game_name", F.col("is_high_rating").cast("int").alias("y_true_is_high_rating"))
    out = base
    for m in CLASSIFIER_NAMES:
        p = classification_predictions_of(spark, src_dir, m).select(
            "rawg_id", F.col("probability").alias(f"{m}_pred_proba"), F.col("prediction").alias(f"{m}_pred")
        )
        out = out.join(p, "rawg_id")
    cols = ["rawg_id", "game_name", "y_true_is_high_rating"] + [f"{m}_pred_proba" for m in CLASSIFIER_NAMES] + [f"{m}_pred" for m in CLASSIFIER_NAMES]
    out = out.select(*cols)
    path = work_path(spark, "tables", _key(src_dir), "classification_predictions")
    write_table(out, path)
    write_csv(spark.read.parquet(path), work_path(spark, "exports", _key(src_dir), "classification_predictions_csv"))
    return spark.read.parquet(path)


def train_rating_regressors(spark: SparkSession, src_dir: str) -> DataFrame:
    """Whole regression job: writes predictions, metrics and the CSV export; returns the metrics."""
    regression_predictions(spark, src_dir)
    metrics = regression_metrics(spark, src_dir)
    path = work_path(spark, "tables", _key(src_dir), "regression_metrics")
    write_table(metrics, path)
    return spark.read.parquet(path)


def train_high_rating_classifiers(spark: SparkSession, src_dir: str) -> DataFrame:
    """Whole classification job: writes predictions, metrics and confusion tables; returns a summary."""
    ensure_models(spark, src_dir, regressors=())
    key = _key(src_dir)
    path = work_path(spark, "tables", key, "classification_metrics")

    def write_confusion() -> None:
        write_table(confusion_matrix(spark, src_dir), work_path(spark, "tables", key, "confusion_matrix"))

    def write_summary() -> None:
        write_table(binary_metrics(spark, src_dir).join(roc_auc(spark, src_dir), "model").select("model", "accuracy", "f1", "roc_auc"), path)

    with ThreadPoolExecutor(3) as pool:  # small tables that need nothing of each other
        for f in [pool.submit(classification_predictions, spark, src_dir), pool.submit(write_confusion), pool.submit(write_summary)]:
            f.result()
    return spark.read.parquet(path)

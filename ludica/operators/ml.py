"""Rating models: regressors of the user rating, classifiers of a high rating.

Keys travel with the features, so predictions never rely on row positions.
Models that are stored for later games are MLlib's. Large forests and boosted trees are grown by ``forests`` and
``boosting``, which need no job for each level or round, and ``logistic`` takes a few rounds where gradients alone take hundreds.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludica.operators import boosting, forests, logistic
from ludica.operators.features import FEATURE_COLUMNS
from ludica.operators.stats import exact_auc

SEED = 42
MAX_TREE_DEPTH = 30


@dataclass(frozen=True)
class ModelSpec:
    """A named estimator preset."""

    name: str
    kind: str
    params: dict = field(default_factory=dict)


REGRESSORS = {
    "rf": ModelSpec("rf", "forest_regression", {"numTrees": 300, "featureSubsetStrategy": "all", "maxDepth": MAX_TREE_DEPTH}),
    "gb": ModelSpec("gb", "boosted_regression", {"maxIter": 400, "stepSize": 0.05, "maxDepth": 4}),
    "gb_depth5": ModelSpec("gb_depth5", "boosted_regression", {"maxIter": 500, "stepSize": 0.05, "maxDepth": 5}),
    "gb_depth6": ModelSpec("gb_depth6", "boosted_regression", {"maxIter": 600, "stepSize": 0.05, "maxDepth": 6}),
}

CLASSIFIERS = {
    "logreg": ModelSpec("logreg", "logistic", {"maxIter": 500}),
    # A node below 5 games is not split; the size of its children is bounded instead, and children of 3 need at least 6.
    "rf": ModelSpec("rf", "forest_classifier", {"numTrees": 300, "featureSubsetStrategy": "sqrt", "maxDepth": MAX_TREE_DEPTH, "minInstancesPerNode": 3}),
    "gb": ModelSpec("gb", "boosted_classifier", {"maxIter": 300, "stepSize": 0.05, "maxDepth": 3}),
}


def assemble(df: DataFrame, features: Sequence[str] = FEATURE_COLUMNS, output: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=output, handleInvalid="keep").transform(df)


def _estimator(spec: ModelSpec, label: str):
    p = dict(spec.params)
    if spec.kind == "forest_regression":
        return RandomForestRegressor(labelCol=label, featuresCol="features", seed=SEED, **p)
    raise ValueError(spec.kind)


ROWS_PER_TRAINING_PARTITION = 20_000


def training_set(train: DataFrame, label: str, features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Cached (features, label) rows, in one partition per 20k rows.

    Tree learners run several jobs per round; sizing partitions to the data keeps the
    per-task overhead of hundreds of rounds small while large sets stay spread out.
    """
    data = assemble(train, features).select("features", F.col(label).cast("double").alias(label))
    n = data.count()
    parts = max(1, -(-n // ROWS_PER_TRAINING_PARTITION))  # by the data alone: sampling depends on the partitions
    data = data.repartition(parts).cache()
    data.count()
    return data


def fit(spec: ModelSpec, train: DataFrame, label: str, features: Sequence[str] = FEATURE_COLUMNS):
    data = training_set(train, label, features)
    model = _estimator(spec, label).fit(data)
    data.unpersist()
    return model


def fit_pipeline(spec: ModelSpec, train: DataFrame, label: str, features: Sequence[str] = FEATURE_COLUMNS) -> PipelineModel:
    """A fitted model together with the step that gathers its features, which names them in order."""
    return PipelineModel([VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep"), fit(spec, train, label, features)])


def score_stored(path: str, games: DataFrame, key: str = "rawg_id") -> DataFrame:
    """``key`` and ``prediction`` of every game, by the pipeline stored at ``path``.

    ``games`` holds the key and the features. Raises ValueError if these aren't the stored features, in their order,
    as a model would otherwise score other numbers than it was trained on.
    """
    model = PipelineModel.load(path)
    stored, offered = model.stages[0].getInputCols(), [c for c in games.columns if c != key]
    if stored != offered:
        raise ValueError(f"the stored model needs the features {stored}, not {offered}")
    return model.transform(games).select(key, F.col("prediction").cast("double").alias("prediction"))


SETTINGS_AT_ONCE = 3


def search_settings(specs: Sequence[ModelSpec], games: DataFrame, label: str, folds: int, features: Sequence[str] = FEATURE_COLUMNS) -> list[tuple]:
    """Cross-validated area under the ROC curve of classifiers: (name, fold, rows of the fold, area, chosen).

    ``games`` has its ``fold``, 1 to ``folds``, the same for all settings. After each fold the weaker half of the settings
    left is dropped, down to two, so most of the time goes to those that may be chosen. An area is null where
    a setting was dropped before, or where the fold lacks a class.
    """
    sizes = {r["fold"]: r["count"] for r in games.groupBy("fold").count().collect()}
    found: dict[str, dict[int, float | None]] = {spec.name: {} for spec in specs}
    mean = lambda name: sum(v for v in found[name].values() if v is not None) / max(1, sum(v is not None for v in found[name].values()))
    left = list(specs)
    for fold in range(1, folds + 1):
        train, asked = games.where(F.col("fold") != fold), games.where(F.col("fold") == fold).select("rawg_id", label, *features)
        classes = train.select(label).distinct().count()

        areas: dict[str, float | None] = {}
        if classes > 1 and sizes.get(fold):
            score = lambda spec: fit_predict(spec, train, asked, label, features)[0].withColumn("setting", F.lit(spec.name))
            with ThreadPoolExecutor(SETTINGS_AT_ONCE) as pool:  # a setting's last trees leave cores to the next
                scored = reduce(DataFrame.unionByName, pool.map(score, left)).join(asked.select("rawg_id", label), "rawg_id").cache()
            areas = {r["setting"]: r["roc_auc"] for r in exact_auc(scored, label, "probability", ["setting"]).collect()}
            scored.unpersist()
        for spec in left:
            found[spec.name][fold] = areas.get(spec.name)
        left = sorted(left, key=lambda spec: (-mean(spec.name), spec.name))[: max(2, (len(left) + 1) // 2)]
    whole = [name for name, own in found.items() if len(own) == folds and None not in own.values()]
    best = min(whole, key=lambda name: (-mean(name), name), default=None)
    return [(spec.name, fold, sizes.get(fold, 0), found[spec.name].get(fold), spec.name == best) for spec in specs for fold in range(1, folds + 1)]


#: Features tried for each split, by the name of the strategy.
FEATURES_TRIED = {"all": lambda n: n, "sqrt": lambda n: math.ceil(math.sqrt(n)), "onethird": lambda n: math.ceil(n / 3)}


def fit_predict(spec: ModelSpec, train: DataFrame, test: DataFrame, label: str, features: Sequence[str] = FEATURE_COLUMNS, scratch: str | None = None):
    """Test predictions of a preset and, for forests, the feature importances (one value per feature).

    What the trees find is written to ``scratch`` and read back, or cached without it, so that no tree is grown twice.
    """
    classify, p = spec.kind in ("logistic", "forest_classifier", "boosted_classifier"), spec.params

    def kept(found: DataFrame) -> DataFrame:
        if not scratch:
            return found.cache()
        found.write.mode("overwrite").parquet(f"{scratch}/{spec.name}")
        return train.sparkSession.read.parquet(f"{scratch}/{spec.name}")

    if spec.kind == "logistic":
        weights = logistic.fit_weights(train, label, features, p["maxIter"])
        scored, importances = test, None
        value = logistic.chance(weights, features)
    elif spec.kind.startswith("boosted"):
        trees = kept(boosting.fit_trees(train, label, features, p["maxIter"], "node", p["maxDepth"], p["stepSize"], logistic=classify))
        scored, importances = boosting.predict(trees, test, features), None
        value = 1 / (1 + F.exp(-F.col("prediction"))) if classify else F.col("prediction")
    else:
        tried = FEATURES_TRIED[p.get("featureSubsetStrategy", "sqrt" if classify else "onethird")](len(features))
        rules = forests.Rules(p.get("maxDepth", 5), p.get("minInstancesPerNode", 1), tried, SEED)
        grown, gained = forests.forest_scores(train, test, label, features, p.get("numTrees", 20), rules)
        grown = kept(grown)
        # one row for each tree and feature
        gained = gained + [(r.tree, r.feature, r.total) for r in grown.where("feature is not null").collect()]
        scored, importances = grown.where("feature is null"), mean_importances(gained, len(features))
        value = F.coalesce(F.col("total") / F.col("n"), F.lit(0.0))
    if not classify:
        return scored.select("rawg_id", value.alias("prediction")), importances
    return scored.select("rawg_id", value.alias("probability"), F.when(value > 0.5, 1).otherwise(0).cast("int").alias("prediction")), importances


def mean_importances(gained: Sequence[tuple[int, int, float]], features: int) -> list[float]:
    """Share of each feature in what its tree gained, as a mean over the trees, from (tree, feature, gain)."""
    trees: dict[int, list[float]] = defaultdict(lambda: [0.0] * features)
    for tree, feature, gain in gained:
        trees[tree][feature] += gain
    shares = [[gain / sum(own) for gain in own] for own in trees.values() if sum(own) > 0]
    return [sum(column) / len(shares) for column in zip(*shares, strict=True)] if shares else [0.0] * features


def predict_regression(model, test: DataFrame, features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    scored = model.transform(assemble(test, features))
    return scored.select("rawg_id", F.col("prediction").cast("double").alias("prediction"))


def feature_importance(importances: Sequence[float], features: Sequence[str] = FEATURE_COLUMNS, top: int = 20):
    """(feature, importance, rank) rows of the ``top`` largest importances, ties by name."""
    imp = list(importances)
    pairs = sorted(zip(features, imp), key=lambda fi: (-fi[1], fi[0]))[:top]
    return [(f, float(v), i + 1) for i, (f, v) in enumerate(pairs)]


def regression_metrics(preds: DataFrame, label: str = "y", model_col: str = "model") -> DataFrame:
    """MAE, RMSE, R squared and size per model, from (model, y, prediction) rows."""
    err = F.col(label) - F.col("prediction")
    per = preds.groupBy(model_col).agg(
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sum(err * err).alias("_sse"),
        F.when(F.min(label) < F.max(label), F.var_pop(label) * F.count("*")).alias("_sst"),
        F.count("*").alias("n"),
    )
    return per.select(
        model_col, "mae", "rmse", F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_sse") / F.col("_sst")).alias("r2"), F.col("n").cast("bigint")
    )


def confusion_matrix(preds: DataFrame, label: str = "label", model_col: str = "model") -> DataFrame:
    """Four rows per model (label x prediction), absent pairs 0."""
    agg = preds.groupBy(model_col).agg(
        *[
            F.count_if((F.col(label) == a) & (F.col("prediction") == b)).alias(f"c{a}{b}")
            for a in (0, 1)
            for b in (0, 1)
        ]
    )
    cells = F.array(*[F.struct(F.lit(a).alias("label"), F.lit(b).alias("prediction"), F.col(f"c{a}{b}").alias("n")) for a in (0, 1) for b in (0, 1)])
    return agg.select(model_col, F.explode(cells).alias("c")).select(model_col, "c.label", "c.prediction", F.col("c.n").cast("bigint").alias("n"))


def _safe_div(a, b):
    return F.when(b > 0, a / b).otherwise(F.lit(0.0))


def binary_metrics(preds: DataFrame, label: str = "label", model_col: str = "model") -> DataFrame:
    y, p = F.col(label), F.col("prediction")
    agg = preds.groupBy(model_col).agg(
        F.count("*").alias("n"),
        F.count_if(y == p).alias("correct"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
    )
    prec = _safe_div(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double"))
    rec = _safe_div(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double"))
    out = agg.select(model_col, _safe_div(F.col("correct").cast("double"), F.col("n").cast("double")).alias("accuracy"), prec.alias("precision"), rec.alias("recall"))
    return out.withColumn("f1", _safe_div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))


def classification_report(preds: DataFrame, label: str = "label", model_col: str = "model") -> DataFrame:
    """Per-class precision, recall, F1 and support; accuracy; macro and weighted averages."""
    y, p = F.col(label), F.col("prediction")
    agg = preds.groupBy(model_col).agg(
        F.count("*").alias("n"),
        *[F.count_if((y == c) & (p == c)).alias(f"tp{c}") for c in (0, 1)],
        *[F.count_if(p == c).alias(f"pred{c}") for c in (0, 1)],
        *[F.count_if(y == c).alias(f"sup{c}") for c in (0, 1)],
    )
    for c in (0, 1):
        pr = _safe_div(F.col(f"tp{c}").cast("double"), F.col(f"pred{c}").cast("double"))
        rc = _safe_div(F.col(f"tp{c}").cast("double"), F.col(f"sup{c}").cast("double"))
        agg = agg.withColumns({f"p{c}": pr, f"r{c}": rc})
        agg = agg.withColumn(f"f{c}", _safe_div(2 * F.col(f"p{c}") * F.col(f"r{c}"), F.col(f"p{c}") + F.col(f"r{c}")))
    acc = _safe_div((F.col("tp0") + F.col("tp1")).cast("double"), F.col("n").cast("double"))
    n = F.col("n").cast("double")

    def weighted(m: str):
        return _safe_div(F.col(f"{m}0") * F.col("sup0") + F.col(f"{m}1") * F.col("sup1"), n)

    rows = F.array(
        F.struct(F.lit("0").alias("row"), F.col("p0").alias("precision"), F.col("r0").alias("recall"), F.col("f0").alias("f1"), F.col("sup0").alias("support")),
        F.struct(F.lit("1").alias("row"), F.col("p1").alias("precision"), F.col("r1").alias("recall"), F.col("f1").alias("f1"), F.col("sup1").alias("support")),
        F.struct(F.lit("accuracy").alias("row"), acc.alias("precision"), acc.alias("recall"), acc.alias("f1"), F.col("n").alias("support")),
        F.struct(
            F.lit("macro avg").alias("row"),
            ((F.col("p0") + F.col("p1")) / 2).alias("precision"),
            ((F.col("r0") + F.col("r1")) / 2).alias("recall"),
            ((F.col("f0") + F.col("f1")) / 2).alias("f1"),
            F.col("n").alias("support"),
        ),
        F.struct(F.lit("weighted avg").alias("row"), weighted("p").alias("precision"), weighted("r").alias("recall"), weighted("f").alias("f1"), F.col("n").alias("support")),
    )
    out = agg.select(model_col, F.explode(rows).alias("r")).select(model_col, "r.*")
    return out.withColumn("support", F.col("support").cast("bigint"))

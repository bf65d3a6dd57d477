"""Logistic regression by Newton's method.

Each round is one job that adds up the slopes and curvatures of the loss over all rows. Fewer than ten rounds are usual.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The sums travel with their tasks, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def loss_sums(x: np.ndarray, truth: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Log-loss, its slope and its curvature at ``weights``, added up over rows ``x`` and laid out in one array."""
    score = x @ weights
    chance = 1 / (1 + np.exp(-np.clip(score, -700, 700)))
    loss = (np.logaddexp(0, score) - truth * score).sum()
    return np.concatenate([[loss], x.T @ (chance - truth), ((x.T * (chance * (1 - chance))) @ x).ravel()])


def fit_weights(train: DataFrame, label: str, features: Sequence[str], rounds: int = 500, penalty: float = 1.0) -> list[float]:
    """Intercept and weights that minimise the summed log-loss plus ``penalty`` / 2 times the weights' squared length.

    The intercept is infinite where one class is absent; without rows all are 0.
    """
    features, size = list(features), len(features) + 1
    rows = train.select(*(F.col(c).cast("double") for c in features), F.col(label).cast("double").alias("_label")).cache()
    sizes = {r["_label"]: r["count"] for r in rows.groupBy("_label").count().collect()}
    if len(sizes) < 2:
        rows.unpersist()
        return [np.inf if 1.0 in sizes else -np.inf if sizes else 0.0] + [0.0] * len(features)

    def sums(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(1 + size + size * size)
            for batch in batches:
                own = np.column_stack([np.ones(batch.num_rows), *(batch.column(f).to_numpy(zero_copy_only=False) for f in features)])
                total += loss_sums(own, batch.column("_label").to_numpy(zero_copy_only=False), weights)
            yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

        # one short row for each partition
        total = sum(np.frombuffer(r.sums) for r in rows.mapInArrow(add, "sums binary").collect())
        held = np.where(np.arange(size) > 0, penalty, 0.0)  # the intercept is free
        return total[0] + (held * weights**2).sum() / 2, total[1 : size + 1] + held * weights, total[size + 1 :].reshape(size, size) + np.diag(held)

    weights = np.zeros(size)
    weights[0] = np.log(sizes[1.0] / sizes[0.0])
    loss, slope, curve = sums(weights)
    step = np.linalg.solve(curve, slope)
    for _ in range(rounds):
        if slope @ step <= 1e-12 * loss:
            break
        tried = sums(weights - step)
        if tried[0] > loss * (1 + 1e-12):
            step = step / 2  # too far
            continue
        weights, (loss, slope, curve) = weights - step, tried
        step = np.linalg.solve(curve, slope)
    rows.unpersist()
    return weights.tolist()


def chance(weights: Sequence[float], features: Sequence[str]) -> Column:
    """Probability of label 1 by ``fit_weights``."""
    score = sum((F.col(f).cast("double") * w for f, w in zip(features, weights[1:], strict=True)), F.lit(float(weights[0])))
    return 1 / (1 + F.exp(-score))

"""Score document quality with positive-unlabelled learning.

Trusted documents are the positives; everything else is unlabelled web text, a mix of good
and bad. The share of good text in the mix is estimated first. A small network then
minimises the non-negative unbiased risk: the loss on unlabelled text seen as bad, less what
the good text among it accounts for, never less than zero.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludica.llm.texts import ngrams, slices, string_buffers, words

#: Character groups whose pairs are counted: each punctuation mark, and the kinds of letters and blanks.
GROUPS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r", "\t\x0b\x0c", ".", ",", "!", "?", "*", "#", "&", "$", "%", "|", "'\"", ":;", "-_", "/\\", "<>", "()[]{}", "=+~^`@")
SLICE_BYTES = 1 << 20
#: Score from which a document counts as good.
GOOD = 0.3

_GROUP = np.full(256, len(GROUPS), np.int64)
_GROUP[:32] = len(GROUPS) + 1
for _i, _members in enumerate(GROUPS):
    _GROUP[[ord(_c) for _c in _members]] = _i
_SIDE = len(GROUPS) + 2


def features(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """A row for each document: shares of character-group pairs, then how its words repeat and how long they are."""
    rows = len(offsets) - 1
    size = np.diff(offsets)
    doc = np.repeat(np.arange(rows), size)
    group = _GROUP[data]
    inside = doc[1:] == doc[:-1]
    pairs = np.bincount((doc[:-1] * _SIDE**2 + group[:-1] * _SIDE + group[1:])[inside], minlength=rows * _SIDE**2)
    pairs = np.sqrt(pairs.reshape(rows, -1) / np.maximum(size, 1)[:, None])
    found = words(offsets, data)
    count = np.bincount(found.doc, minlength=rows)
    stats = [np.log1p(count) / 10, np.bincount(found.doc, found.end - found.start, rows) / np.maximum(count, 1) / 10]
    for n in (1, 2, 5):
        key, inside = ngrams(found, n)
        owner, key = found.doc[: len(key)][inside], key[inside]
        order = np.lexsort((key, owner))
        owner, key = owner[order], key[order]
        again = np.zeros(len(key), bool)
        again[1:] = (key[1:] == key[:-1]) & (owner[1:] == owner[:-1])
        stats.append(np.bincount(owner, again, rows) / np.maximum(np.bincount(owner, minlength=rows), 1))
    same = (found.key[1:] == found.key[:-1]) & (found.doc[1:] == found.doc[:-1])
    stats.append(np.bincount(found.doc[1:], same, rows) / np.maximum(count, 1))
    return np.column_stack([pairs, *stats]).astype(np.float32)


@dataclass
class Network:
    """One hidden layer over standardised features; ``score`` gives the probability of good text."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray

    def activations(self, x: np.ndarray) -> np.ndarray:
        x = np.clip((x - self.mean) * self.scale, -6, 6)
        return np.tanh(np.column_stack([x, np.ones(len(x), np.float32)]) @ self.hidden)

    def margin(self, x: np.ndarray) -> np.ndarray:
        h = self.activations(x)
        return np.column_stack([h, np.ones(len(h), np.float32)]) @ self.output

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(x).astype(float), -30, 30)))


def _fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, batch: int = 512, width: int = 24, rate: float = 0.003, decay: float = 1e-4) -> Network:
    """Adam on the non-negative risk; a prior of zero separates positives from unlabelled text instead."""
    rng = np.random.default_rng(0)
    # moments by part, without a copy of all rows
    rows = len(positive) + len(unlabelled)
    mean = sum(part.sum(0, dtype=float) for part in (positive, unlabelled)) / rows
    square = sum(np.einsum("ij,ij->j", part, part, dtype=float) for part in (positive, unlabelled)) / rows
    spread = np.sqrt(np.maximum(square - mean**2, 0))
    net = Network(mean.astype(np.float32), np.where(spread > 1e-6, 1 / np.maximum(spread, 1e-6), 0).astype(np.float32), np.zeros(0), np.zeros(0))
    net.hidden = rng.normal(0, 1 / math.sqrt(positive.shape[1]), (positive.shape[1] + 1, width)).astype(np.float32)
    net.output = np.zeros(width + 1, np.float32)
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (net.hidden, net.output)]
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, steps + 1):
        p, u = (part[rng.integers(0, len(part), batch)] for part in (positive, unlabelled))
        x = np.concatenate([p, u])
        good = sigmoid(net.margin(x))
        is_p = np.arange(2 * batch) < batch
        as_bad = -np.log(np.maximum(1 - good, 1e-7))
        rest = as_bad[~is_p].mean() - prior * as_bad[is_p].mean()
        # d loss / d margin: good - 1 where the label is good, good where it is bad
        if prior == 0:
            slope = np.where(is_p, good - 1, good) / batch
        elif rest >= 0:
            slope = np.where(is_p, prior * (good - 1) - prior * good, good) / batch
        else:  # undo overfitting of the part that can't be negative
            slope = np.where(is_p, prior * good, -good) / batch
        h = net.activations(x)
        grad_out = np.column_stack([h, np.ones(len(h))]).T @ slope
        inner = np.column_stack([np.clip((x - net.mean) * net.scale, -6, 6), np.ones(len(x))])
        grad_hidden = inner.T @ (np.outer(slope, net.output[:-1]) * (1 - h * h))
        for weights, grad, (m, v) in zip((net.hidden, net.output), (grad_hidden, grad_out), moments, strict=True):
            grad = grad + decay * weights
            m += 0.1 * (grad - m)
            v += 0.001 * (grad * grad - v)
            weights -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return net


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good text in the unlabelled documents.

    A first model tells positives from unlabelled text. Above any score, unlabelled text can't hold
    less than its good part does, so the ratio of both tails bounds the share from above;
    the least bound, with allowance for sampling error, is the estimate.
    """
    rng = np.random.default_rng(1)
    positive, unlabelled = (part[rng.permutation(len(part))] for part in (positive, unlabelled))
    net = _fit(positive[::2], unlabelled[::2], 0, steps=600)
    p, u = np.sort(net.margin(positive[1::2])), np.sort(net.margin(unlabelled[1::2]))
    cut = np.quantile(p, np.linspace(0, 0.95, 96))
    tail_p, tail_u = (1 - np.searchsorted(x, cut) / len(x) for x in (p, u))
    slack = math.sqrt(math.log(20) / 2) * (1 / math.sqrt(len(p)) + 1 / math.sqrt(len(u)))
    best = np.argmin((tail_u + slack) / np.maximum(tail_p, 1e-9))
    return float(np.clip(tail_u[best] / tail_p[best], 0.02, 0.98))


def _sampled(key: Column, total: int, most: int) -> Column:
    """Pick about ``most`` of ``total`` rows by the hash of their key."""
    return F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_003)) < math.ceil(1_000_003 * min(1.0, most / max(total, 1)))


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets, data = string_buffers(batch.column("text"))
        for a, b in slices(offsets, SLICE_BYTES):
            rows = [row.tobytes() for row in features(offsets[a : b + 1] - offsets[a], data[offsets[a] : offsets[b]])]
            yield pa.RecordBatch.from_arrays([batch.column("trusted").slice(a, b - a), batch.column("web").slice(a, b - a), pa.array(rows, pa.binary())], ["trusted", "web", "features"])


def fit_quality(docs: DataFrame, trusted: DataFrame, web: Column | None = None, most_training_rows: int = 20_000) -> Network | None:
    """Fit on the documents whose ``doc_id`` is in ``trusted`` against those where ``web`` holds (all, if None).

    The network is fitted on the driver, from about ``most_training_rows`` trusted and as many unlabelled documents
    at most, picked by a hash of the id; every document can be scored. Returns None if either part is empty.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text", (F.lit(True) if web is None else web).alias("web"))
    trusted = trusted.select("doc_id").distinct()
    picked = trusted.where(_sampled(F.col("doc_id"), trusted.count(), most_training_rows)).limit(2 * most_training_rows).withColumn("trusted", F.lit(True))
    rows = docs.withColumn("web", F.col("web") & _sampled(F.col("doc_id"), docs.where("web").count(), most_training_rows)).join(F.broadcast(picked), "doc_id", "left")
    found = rows.select(F.coalesce("trusted", F.lit(False)).alias("trusted"), "web", "text").where("trusted or web").mapInArrow(_feature_rows, "trusted boolean, web boolean, features binary").toArrow()
    matrix = np.frombuffer(string_buffers(found.column("features"))[1], np.float32).reshape(found.num_rows, -1) if found.num_rows else np.zeros((0, 1), np.float32)
    positive, unlabelled = (matrix[found.column(c).to_numpy().astype(bool)] for c in ("trusted", "web"))
    del found, matrix  # the parts are copies
    if not len(positive) or not len(unlabelled):
        return None
    prior = estimate_prior(positive, unlabelled) if min(len(positive), len(unlabelled)) >= 20 else 0.5
    # too high a share leaves no bad text to learn from, slightly too low a one does little harm
    return _fit(positive, unlabelled, 0.95 * prior)


def quality_score(text: str, model: Network | None) -> Column:
    """Score (0 to 1) of a text column, from each whole text alone.

    Null texts count as empty, and an empty text gets the score of its empty statistics. Without
    a model every score is 0.5.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            offsets, data = string_buffers(batch)
            out = [np.zeros(0)]
            for a, b in slices(offsets, SLICE_BYTES):
                out.append(model.score(features(offsets[a : b + 1] - offsets[a], data[offsets[a] : offsets[b]])) if model else np.full(b - a, 0.5))
            yield pa.array(np.concatenate(out))

    return score(text)


def held_out(key: str = "doc_id") -> Column:
    """Whether a document is kept out of training, to measure accuracy on: about one in five."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, src_dir: str) -> DataFrame:
    """Quality of every document, learnt from the trusted part of the labels outside the held-out fold."""
    docs, labels = (spark.read.parquet(f"{src_dir}/{name}.parquet") for name in ("documents", "labels"))
    model = fit_quality(docs, labels.where((F.col("quality") == 1) & ~held_out()), ~held_out())
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))

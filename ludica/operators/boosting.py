"""Gradient-boosted trees, grown node by node down to a depth, leaf by leaf, or with one question per level.

All training rows stay in the memory of one barrier stage. Its tasks add up histograms of their
rows at every step, so each of them comes to the same trees, and a lost executor makes Spark run the
stage again. Trees are stored as a table, which also scores games.
"""

from __future__ import annotations

import base64
import math
import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import BarrierTaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The growing rules travel with their tasks, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Distinct values that a feature is told apart by.
BINS = 64
#: One row for each split and leaf. A split sends values up to its threshold to ``below``.
NODES = "tree int, node int, depth int, feature string, threshold double, below int, above int, value double, n_games long"

Add = Callable[[np.ndarray], np.ndarray]


def feature_cuts(train: DataFrame, features: Sequence[str]) -> list[np.ndarray]:
    """Values that part the bins of each feature, fewer than BINS of them."""
    cuts = [sorted(set(found)) for found in train.approxQuantile(list(features), [i / BINS for i in range(1, BINS)], 1 / (8 * BINS))]
    return [np.array(found) if found else np.zeros(0) for found in cuts]


def feature_codes(rows: pa.Table, features: Sequence[str], cuts: Sequence[np.ndarray]) -> np.ndarray:
    """The bin of each row and feature."""
    return np.column_stack([np.searchsorted(cut, rows.column(f).to_numpy(), "left") for f, cut in zip(features, cuts, strict=True)])


def histogram(codes: np.ndarray, values: np.ndarray, slots: int, node: np.ndarray | int = 0, nodes: int = 1) -> np.ndarray:
    """Sum of ``values`` and number of rows for each node, feature and bin: shape (2, nodes, features, BINS)."""
    places = codes + (np.asarray(node) * slots)[..., None] if nodes > 1 else codes
    both = [np.bincount(places.ravel(), weights, nodes * slots) for weights in (np.repeat(values, codes.shape[1]), None)]
    return np.stack(both).reshape(2, nodes, -1, BINS)


def gains(held: np.ndarray, least: int) -> np.ndarray:
    """How much a split after each bin lowers the squared error: shape (nodes, features, BINS - 1).

    A split that leaves fewer than ``least`` rows on one side gains nothing.
    """
    low = held.cumsum(3)[..., :-1]
    whole = held.sum(3, keepdims=True)
    high = whole - low
    square = lambda part: np.where(part[1] > 0, part[0] ** 2 / np.maximum(part[1], 1), 0)
    return np.where(np.minimum(low[1], high[1]) >= max(least, 1), square(low) + square(high) - square(whole), 0)


def grow_by_leaf(codes: np.ndarray, rest: np.ndarray, add: Add, leaves: int, least: int) -> tuple[list[list], np.ndarray]:
    """Nodes as (depth, feature, bin, below, above, sum, rows), and the leaf of every row.

    The leaf whose best split gains most is split next.
    """
    slots = codes.shape[1] * BINS
    at = np.zeros(len(rest), np.int64)
    nodes, held, best = [], [], []

    def open_leaf(depth: int, own: np.ndarray) -> None:
        gain = gains(own, least)[0]
        nodes.append([depth, None, None, None, None, own[0, 0, 0].sum(), own[1, 0, 0].sum()])
        held.append(own)
        best.append((gain.max(), *np.unravel_index(gain.argmax(), gain.shape)))

    open_leaf(0, add(histogram(codes, rest, slots)))
    while len(nodes) < 2 * leaves - 1:
        node = max(range(len(nodes)), key=lambda n: best[n][0])
        gain, feature, cut = best[node]
        if gain <= 1e-9:
            break
        below, above = len(nodes), len(nodes) + 1
        mine = at == node
        at[mine] = np.where(codes[mine, feature] - feature * BINS <= cut, below, above)
        left = add(histogram(codes[at == below], rest[at == below], slots))
        nodes[node][1:5] = int(feature), int(cut), below, above
        open_leaf(nodes[node][0] + 1, left)
        open_leaf(nodes[node][0] + 1, held[node] - left)
        held[node], best[node] = None, (0.0, 0, 0)
    return nodes, at


def grow_by_level(codes: np.ndarray, rest: np.ndarray, add: Add, depth: int, least: int) -> tuple[list[list], np.ndarray]:
    """The same for a tree whose nodes of a level share the split that gains most over the whole level.

    Node 2 n + 1 and 2 n + 2 are below and above node n, so the answers to a tree's questions are the bits of a leaf's place.
    """
    slots = codes.shape[1] * BINS
    place = np.zeros(len(rest), np.int64)
    splits = []
    for level in range(depth + 1):
        held = add(histogram(codes, rest, slots, place, 1 << level))
        sums = held[:, :, 0].sum(2)
        gain = gains(held, least).sum(0)
        if level == depth or gain.max() <= 1e-9:
            break
        feature, cut = map(int, np.unravel_index(gain.argmax(), gain.shape))
        splits.append((feature, cut))
        place = 2 * place + (codes[:, feature] - feature * BINS > cut)
    nodes = [[level, *splits[level], 2 * n + 1, 2 * n + 2, 0.0, 0] for level in range(len(splits)) for n in range((1 << level) - 1, (2 << level) - 1)]
    nodes += [[len(splits), None, None, None, None, *pair] for pair in sums.T]
    return nodes, place + (1 << len(splits)) - 1


def grow_by_node(codes: np.ndarray, rest: np.ndarray, add: Add, depth: int, least: int) -> tuple[list[list], np.ndarray]:
    """The same for a tree of a given depth, in which each node has its own best split.

    Of two nodes below a split, rows are counted for the smaller one; the other has what is left of the histogram.
    """
    slots = codes.shape[1] * BINS
    at = np.zeros(len(rest), np.int64)
    held = add(histogram(codes, rest, slots))
    nodes = [[0, None, None, None, None, *held[:, 0, 0].sum(1)]]
    open_nodes, flat = np.array([0]), codes.ravel()
    for level in range(depth):
        gain = gains(held, least).reshape(len(open_nodes), -1)
        best = gain.argmax(1)
        split = gain[np.arange(len(best)), best] > 1e-9
        if not split.any():
            break
        parents, held = open_nodes[split], held[:, split]
        feature, cut = np.divmod(best[split], BINS - 1)
        first = len(nodes) + 2 * np.arange(len(parents))
        own = np.full(len(nodes), -1)
        own[parents] = np.arange(len(parents))
        mine = np.flatnonzero(own[at] >= 0)
        own = own[at[mine]]
        above = flat[mine * codes.shape[1] + feature[own]] > (feature * BINS + cut)[own]
        at[mine] = first[own] + above
        below_n = np.take_along_axis(held[1, np.arange(len(parents)), feature].cumsum(1), cut[:, None], 1)[:, 0]
        fewer_above = 2 * below_n > held[1, :, 0].sum(1)
        counted = np.flatnonzero(above == fewer_above[own])
        rows = mine[counted]
        small = add(histogram(codes.take(rows, 0), rest[rows], slots, own[counted], len(parents)))
        pair = np.stack([np.where(fewer_above[:, None, None], held - small, small), np.where(fewer_above[:, None, None], small, held - small)], 2)
        held = pair.reshape(2, -1, *held.shape[2:])
        for i, node in enumerate(parents):
            nodes[node][1:5] = int(feature[i]), int(cut[i]), int(first[i]), int(first[i]) + 1
        nodes += [[level + 1, None, None, None, None, *own_sum] for own_sum in held[:, :, 0].sum(2).T]
        open_nodes = np.arange(first[0], len(nodes))
    return nodes, at


GROW = {"leaf": grow_by_leaf, "level": grow_by_level, "node": grow_by_node}


def _summed(context: BarrierTaskContext) -> Add:
    """Adds up an array over all tasks, in their order."""

    def add(own: np.ndarray) -> np.ndarray:
        sent = context.allGather(base64.b64encode(own.tobytes()).decode())
        return sum(np.frombuffer(base64.b64decode(part)).reshape(own.shape) for part in sent)

    return add if len(context.getTaskInfos()) > 1 else lambda own: own


def fit_trees(
    train: DataFrame, label: str, features: Sequence[str], trees: int, grow: str, size: int, rate: float = 0.05, least: int = 10, rows_per_task: int = 200_000, logistic: bool = False
) -> DataFrame:
    """Boosted trees of ``label``, one row for each split and leaf (``NODES``), under squared loss or, for labels 0 and 1, ``logistic`` loss.

    ``grow`` is ``leaf`` (up to ``size`` leaves at any depth), ``level`` or ``node`` (depth ``size``); ``least`` is the smallest number of
    training rows on either side of a leaf-wise split. All tasks run at once, so there are no more of them than cores. ``train`` has a unique ``rawg_id``; features and label must be filled.
    Tree -1 holds the mean of the label, or its log-odds, from which the others start. Without rows there are no trees, which predict 0.
    """
    features = list(features)
    cuts = feature_cuts(train, features)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = BarrierTaskContext.get()
        add = _summed(context)
        held = list(batches)
        rows = (pa.Table.from_batches(held) if held else schema.empty_table()).sort_by("rawg_id")
        codes = feature_codes(rows, features, cuts) + np.arange(len(features)) * BINS
        truth = rows.column(label).to_numpy().astype(float)
        total, count = add(np.array([truth.sum(), len(truth)]))
        start = total / max(count, 1)
        if logistic:
            start = np.log((total + 1e-6) / (count - total + 1e-6))  # finite if one class is absent
        odds = np.full(len(truth), start)
        rest = truth - (1 / (1 + np.exp(-odds)) if logistic else start)
        out = [(-1, 0, 0, None, None, None, None, float(start), int(count))]
        for tree in range(trees if count else 0):
            nodes, leaf = GROW[grow](codes, rest, add, size, least if grow == "leaf" else 1)
            if logistic:
                chance = 1 / (1 + np.exp(-odds))
                weight = np.maximum(add(np.bincount(leaf, chance * (1 - chance), len(nodes))), 1e-9)
            else:
                weight = [max(n[6], 1) for n in nodes]
            value = np.array([rate * n[5] / w for n, w in zip(nodes, weight, strict=True)])
            if logistic:
                odds += value[leaf]
                rest = truth - 1 / (1 + np.exp(-odds))
            else:
                rest -= value[leaf]
            for i, (depth, feature, cut, below, above, _, rows_held) in enumerate(nodes):
                split = feature is not None
                out.append((tree, i, depth, features[feature] if split else None, float(cuts[feature][cut]) if split else None, below, above, None if split else float(value[i]), int(rows_held)))
        if context.partitionId() == 0:  # all tasks hold the same trees
            types = pa.int32(), pa.int32(), pa.int32(), pa.string(), pa.float64(), pa.int32(), pa.int32(), pa.float64(), pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array(column, t) for column, t in zip(zip(*out, strict=True), types, strict=True)], [c.split()[0] for c in NODES.split(", ")])

    schema = pa.schema([("rawg_id", pa.int64()), *((f, pa.float64()) for f in features), (label, pa.float64())])
    held = train.select(F.col("rawg_id").cast("long"), *(F.col(c).cast("double") for c in (*features, label)))
    tasks = min(train.sparkSession.sparkContext.defaultParallelism, math.ceil((held.count() + 1) / rows_per_task))
    return (held.repartition(tasks, "rawg_id") if tasks > 1 else held.repartition(1)).mapInArrow(run, NODES, barrier=True)


def predict(trees: DataFrame, games: DataFrame, features: Sequence[str], by_level: bool = False) -> DataFrame:
    """``rawg_id`` and ``prediction`` by a table of ``fit_trees``.

    The trees travel to the games as arrays, whose size depends on the settings alone. With ``by_level`` a leaf
    is found by the bits of its questions' answers, otherwise by walking down from the root.
    """
    features = list(features)
    stored = trees.toArrow().sort_by([("tree", "ascending"), ("node", "ascending")])
    tree, node, depth = (stored.column(c).to_numpy() for c in ("tree", "node", "depth"))
    leaf = stored.column("below").is_null().to_numpy()
    below, above = (np.where(leaf, node, stored.column(c).fill_null(0).to_numpy()) for c in ("below", "above"))  # a leaf leads to itself
    feature = np.array([features.index(f) if f else 0 for f in stored.column("feature").to_pylist()], np.int64)
    threshold, value = (stored.column(c).fill_null(0.0).to_numpy() for c in ("threshold", "value"))
    starts = np.flatnonzero(np.diff(tree, prepend=-2)).tolist()
    parts = [slice(a, b) for a, b in zip(starts, [*starts, len(tree)][1:], strict=True)]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.column_stack([batch.column(f).to_numpy(zero_copy_only=False) for f in features]).ravel()
            rows, total = np.arange(batch.num_rows) * len(features), np.zeros(batch.num_rows)
            for own in parts:
                at, levels = np.zeros(len(rows), np.int64), int(depth[own].max())
                for level in range(levels):
                    if by_level:
                        asked = own.start + (1 << level) - 1  # the first node of a level
                        at = 2 * at + 1 + (x[rows + feature[asked]] > threshold[asked])
                    else:
                        low = x[rows + feature[own][at]] <= threshold[own][at]
                        at = np.where(low, below[own][at], above[own][at])
                total += value[own][at]
            yield pa.RecordBatch.from_arrays([batch.column("rawg_id"), pa.array(total)], ["rawg_id", "prediction"])

    known = games.select("rawg_id", *(F.col(f).cast("double") for f in features))
    return known.mapInArrow(score, f"rawg_id {dict(known.dtypes)['rawg_id']}, prediction double")

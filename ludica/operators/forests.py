"""Random forests whose trees grow side by side, each in tasks of its own.

Every tree draws its own training rows. While a node holds more of them than one task should, all partitions add up
histograms to find its split. The rows of a smaller node meet in one task, which grows the tree from there
and scores the games that fall into it. No model is kept, so memory doesn't grow with the number or depth of the trees.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludica.operators.boosting import BINS, feature_codes, feature_cuts

# The growing rules travel with their tasks, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Labels are held in whole multiples of this, so that their sums are exact and no split depends on the order of rows.
UNIT = 2.0**-24
#: Chance that a row is drawn at most 0, 1, 2 ... times.
DRAWN = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])
#: Up to so many places for each row, adding up by place is faster than sorting.
FEW_PLACES = 4


@dataclass(frozen=True)
class Rules:
    """How trees grow: largest depth, smallest number of rows on either side of a split, features tried for each node."""

    depth: int
    least: int
    tried: int
    seed: int


def spread(*parts: np.ndarray | int) -> np.ndarray:
    """Evenly spread 64-bit numbers, the same for the same whole numbers."""
    out = np.zeros(1, np.uint64)
    for part in parts:
        out = (out ^ np.asarray(part).astype(np.uint64)) + np.uint64(0x9E3779B97F4A7C15)
        out = (out ^ (out >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        out = (out ^ (out >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        out ^= out >> np.uint64(31)
    return out


def times_drawn(tree: int, ids: np.ndarray, seed: int) -> np.ndarray:
    """How often a tree draws each row: as many rows as there are, with replacement, on average."""
    return np.searchsorted(DRAWN, (spread(seed, tree, ids) >> np.uint64(11)) * 2.0**-53, "right").astype(np.uint8)


def features_tried(tree: int, nodes: np.ndarray, features: int, rules: Rules) -> np.ndarray:
    """For each node and feature, whether the node's split may use it."""
    if rules.tried >= features:
        return np.ones((len(nodes), features), bool)
    ranks = spread(rules.seed, tree, nodes[:, None], np.arange(features))
    return ranks <= np.partition(ranks, rules.tried - 1, axis=1)[:, rules.tried - 1 : rules.tried]


def least_score(total: np.ndarray, count: np.ndarray) -> np.ndarray:
    """What a split's score must exceed to lower the squared error by more than rounding."""
    return total**2 / count * (1 + 1e-12) + 1e-9


def packed(features: int) -> np.dtype:
    """A row on its way to a tree. ``held`` is a training row's label in units, or the id of a game to score, which is drawn 0 times."""
    return np.dtype([("held", "<i8"), ("times", "u1"), ("codes", "u1", (features,))])


def grow(rows: np.ndarray, tree: int, top: int, rules: Rules) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grows a tree below node ``top``, a level at a time: ids and values of the games to score, and how much each feature lowers the squared error.

    Nodes 2 n + 1 and 2 n + 2 are below and above node n. Only rows of nodes that can still be split are looked at.
    """
    drawn, asked = rows[rows["times"] > 0], rows[rows["times"] == 0]
    codes, held, count = drawn["codes"].copy(), drawn["held"].copy(), drawn["times"].astype(np.int64)
    nodes, level = np.array([top]), (top + 1).bit_length() - 1
    own = np.zeros(len(drawn), np.int64)
    left, place, values = np.arange(len(asked)), np.zeros(len(asked), np.int64), np.zeros(len(asked))
    gained = np.zeros(codes.shape[1])
    while len(own):
        size, total = np.bincount(own, count, len(nodes)), np.bincount(own, held * count, len(nodes)) * UNIT
        best, feature, cut = least_score(total, size), np.full(len(nodes), -1), np.zeros(len(nodes), np.uint8)
        one = np.zeros(len(nodes), np.int64)
        one[own] = held
        wanted = np.zeros(len(nodes), bool)
        if level < rules.depth:
            wanted[own[held != one[own]]] = True  # equal labels need no split
        if wanted.any():
            some = np.flatnonzero(wanted[own])
            codes, held, count, own = codes.take(some, 0), held[some], count[some], own[some]
            found = _best_splits(codes, (np.cumsum(wanted) - 1)[own], count, held, size[wanted], total[wanted], features_tried(tree, nodes[wanted], codes.shape[1], rules), rules.least)
            better = found[0] > best[wanted]
            won = np.flatnonzero(wanted)[better]
            best[won], feature[won], cut[won] = (x[better] for x in found)
        split = feature >= 0
        gained += np.bincount(feature[split], (best - total**2 / size)[split], len(gained))
        ends = ~split[place]
        values[left[ends]] = (total / size)[place[ends]]
        if not split.any():
            break
        first = 2 * np.cumsum(split) - 2
        left, place = left[~ends], place[~ends]
        place = first[place] + (asked["codes"][left, feature[place]] > cut[place])
        if not split[wanted].all():
            goes_on = np.flatnonzero(split[own])
            codes, held, count, own = codes.take(goes_on, 0), held[goes_on], count[goes_on], own[goes_on]
        own = first[own] + (codes[np.arange(len(own)), feature[own]] > cut[own])
        nodes, level = np.column_stack([2 * nodes[split] + 1, 2 * nodes[split] + 2]).ravel(), level + 1
    return asked["held"], values, gained


def _best_splits(codes, own, count, held, size, total, tried, least) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Score, feature and last bin below of each node's best split; of equal ones, that of the first feature and lowest bin.

    ``own`` has the node of each row. Features are taken one at a time, so that what is worked on stays in the processor's cache.
    """
    n = tried[0].sum()
    features = np.argsort(~tried, axis=1, kind="stable")[:, :n]
    best, feature, cut = np.zeros(len(size)), np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
    sums, times, rows = (held * count).astype(float), count.astype(float), np.arange(len(own))
    before, before_n = (np.bincount(own, x, len(size)) for x in (sums, times))
    before, before_n = before.cumsum() - before, before_n.cumsum() - before_n  # of the nodes that come first
    for turn in range(n):
        bins = codes[:, turn] if n == codes.shape[1] else codes[rows, features[own, turn]]
        bits = int(bins.max()).bit_length()
        place, low, low_n = _sums_by_place(own << bits | bins, sums, times, len(size) << bits)
        node = place >> bits
        inner = np.flatnonzero(node[1:] == node[:-1])  # a node's last bin has nothing above
        node = node[inner]
        low, low_n = (low[inner] - before[node]) * UNIT, low_n[inner] - before_n[node]
        high, high_n = total[node] - low, size[node] - low_n
        score = low**2 / low_n + high**2 / high_n
        ahead = np.flatnonzero((score > best[node]) & (np.minimum(low_n, high_n) >= least))
        if len(ahead):
            node, score, code = node[ahead], score[ahead], place[inner[ahead]] & ((1 << bits) - 1)
            starts = np.append(0, np.flatnonzero(node[1:] != node[:-1]) + 1)
            best[node[starts]] = np.maximum.reduceat(score, starts)
            hits = np.flatnonzero(score == best[node])[::-1]  # the first of equal splits is written last
            cut[node[hits]], feature[node[hits]] = code[hits], features[node[hits], turn]
    return best, feature, cut


def _sums_by_place(places: np.ndarray, sums: np.ndarray, times: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places below ``most`` that have rows, in order, and the running totals of both numbers up to each of them.

    Rows are added up by place, or sorted where that would leave most places empty.
    """
    if most <= FEW_PLACES * len(places):
        held = np.bincount(places, times, most)
        found = np.flatnonzero(held)
        return found, np.bincount(places, sums, most)[found].cumsum(), held[found].cumsum()
    shift = len(places).bit_length()
    order = np.sort(places << shift | np.arange(len(places)))
    places, order = order >> shift, order & ((1 << shift) - 1)
    ends = np.append(np.flatnonzero(places[1:] != places[:-1]), len(places) - 1)
    return places[ends], sums[order].cumsum()[ends], times[order].cumsum()[ends]


def split_by_histogram(held: np.ndarray, tree: int, node: int, rules: Rules) -> tuple[int | None, int | None, float, float, float, float]:
    """Feature, last bin below, gain, rows below and above, and mean label of a node, from its sums and counts by feature and bin.

    The split is the one that ``grow`` finds from the rows themselves.
    """
    total, size = held[:, 0].sum(1)
    low, low_n = held.cumsum(2)[..., :-1]
    high, high_n = total - low, size - low_n
    fits = (np.minimum(low_n, high_n) >= max(rules.least, 1)) & features_tried(tree, np.array([node]), held.shape[1], rules)[0][:, None]
    score = np.where(fits, low**2 / np.maximum(low_n, 1) + high**2 / np.maximum(high_n, 1), 0)
    f, cut = map(int, np.unravel_index(score.argmax(), score.shape))
    if (node + 1).bit_length() > rules.depth or score[f, cut] <= least_score(total, size):
        return None, None, 0.0, 0.0, 0.0, float(total / size)
    return f, cut, float(score[f, cut] - total**2 / size), float(low_n[f, cut]), float(high_n[f, cut]), float(total / size)


def forest_scores(
    train: DataFrame, games: DataFrame, label: str, features: Sequence[str], trees: int, rules: Rules, rows_per_task: int = 200_000
) -> tuple[DataFrame, list[tuple[int, int, float]]]:
    """Scores of ``games`` by a forest of ``trees`` trees: (rawg_id, tree, feature, total, n), and the gains of splits found on the way.

    Rows with a ``rawg_id`` hold the sum of the trees' mean labels and their number. The others hold how much a feature lowers a tree's squared error;
    the second result adds to them, as (tree, feature, gain). ``rows_per_task`` is the most training rows that meet in one task.
    """
    features = list(features)
    cuts = feature_cuts(train, features)
    kind = packed(len(features))
    columns = [F.coalesce(F.col("rawg_id"), F.lit(0)).cast("long").alias("rawg_id"), *(F.col(f).cast("double") for f in features)]
    rows = train.select(*columns, F.col(label).cast("double").alias("_label"), F.lit(False).alias("_asked"))
    rows = rows.unionByName(games.select(*columns, F.lit(0.0).alias("_label"), F.lit(True).alias("_asked")))
    splits: dict[int, dict[int, tuple[int, int]]] = defaultdict(dict)
    settled: dict[tuple[int, int], float] = {}
    gained: list[tuple[int, int, float]] = []

    def at_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, np.ndarray]]:
        """The partition's rows at each tree and node."""
        if not (held := list(batches)):
            return
        table = pa.Table.from_batches(held)
        asked, ids = table.column("_asked").to_numpy(), table.column("rawg_id").to_numpy()
        own = np.zeros(len(ids), kind)
        own["codes"] = feature_codes(table, features, cuts)
        own["held"] = np.where(asked, ids, np.rint(table.column("_label").to_numpy() / UNIT).astype(np.int64))
        for tree in range(trees):
            own["times"] = np.where(asked, 0, times_drawn(tree, ids, rules.seed))
            some = own[asked | (own["times"] > 0)]
            node = np.zeros(len(some), np.int64)
            for n, (f, cut) in sorted(splits[tree].items()):
                mine = node == n
                node[mine] = 2 * n + 1 + (some["codes"][mine, f] > cut)
            for n in np.unique(node) if splits[tree] else [0] * bool(len(some)):
                yield tree, int(n), some[node == n] if splits[tree] else some

    def histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree, node, some in at_trees(batches):
            some = some[some["times"] > 0]
            if (tree, node) in wide and len(some):
                places = (some["codes"] + np.arange(len(features)) * BINS).ravel()
                count = some["times"].astype(float)
                held = np.stack([np.bincount(places, np.repeat(x, len(features)), len(features) * BINS) for x in (some["held"] * UNIT * count, count)])
                yield pa.RecordBatch.from_pydict({"tree": [tree], "node": [node], "rows": [held.tobytes()]}, sent)

    def choose(key: tuple, table: pa.Table) -> pa.Table:
        tree, node = (x.as_py() for x in key)
        held = sum(np.frombuffer(x.as_py()) for x in table.column("rows")).reshape(2, len(features), BINS)
        found = tree, node, *split_by_histogram(held, tree, node, rules)
        return pa.table([[x] for x in found], schema=chosen)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree, node, some in at_trees(batches):
            some = some[some["times"] == 0] if (tree, node) in settled else some
            yield pa.RecordBatch.from_pydict({"tree": [tree], "node": [node], "rows": [some.tobytes()]}, sent)

    def finish(key: tuple, table: pa.Table) -> pa.Table:
        tree, node = (x.as_py() for x in key)
        own = np.frombuffer(b"".join(x.as_py() for x in table.column("rows")), kind)
        ids, values, gains = grow(own, tree, node, rules)
        values = np.rint((values + settled.get((tree, node), 0.0)) / UNIT) * UNIT
        if not own["times"].any() and (tree, node) not in settled:
            values = pa.nulls(len(ids), pa.float64())  # the tree drew no rows
        scored = pa.table([ids, pa.nulls(len(ids), pa.int32()), pa.nulls(len(ids), pa.int32()), values], schema=out)
        return pa.concat_tables([scored, pa.table([pa.nulls(len(gains), pa.int64()), np.full(len(gains), tree, np.int32), np.arange(len(gains), dtype=np.int32), gains], schema=out)])

    sent = pa.schema([("tree", pa.int32()), ("node", pa.int64()), ("rows", pa.binary())])
    chosen = pa.schema([("tree", pa.int32()), ("node", pa.int64()), ("feature", pa.int32()), ("cut", pa.int32()), *((c, pa.float64()) for c in ("gain", "below", "above", "value"))])
    out = pa.schema([("rawg_id", pa.int64()), ("tree", pa.int32()), ("feature", pa.int32()), ("value", pa.float64())])
    wide = {(tree, 0) for tree in range(trees)} if train.count() > rows_per_task else set()
    while wide:
        parts = rows.mapInArrow(histograms, "tree int, node long, rows binary").groupBy("tree", "node")
        # one row for each node of more than rows_per_task rows
        found = parts.applyInArrow(choose, "tree int, node long, feature int, cut int, gain double, below double, above double, value double").collect()
        wide = set()
        for r in found:
            if r.feature is None:
                settled[r.tree, r.node] = r.value
                continue
            splits[r.tree][r.node] = r.feature, r.cut
            gained.append((r.tree, r.feature, r.gain))
            wide |= {(r.tree, 2 * r.node + side) for side, n in ((1, r.below), (2, r.above)) if n > rows_per_task}
    dealt = rows.mapInArrow(deal, "tree int, node long, rows binary").repartition(trees, "tree", "node")
    grown = dealt.groupBy("tree", "node").applyInArrow(finish, "rawg_id long, tree int, feature int, value double")
    return grown.groupBy("rawg_id", "tree", "feature").agg(F.sum("value").alias("total"), F.count("value").alias("n")), gained

"""Exact n-gram Jaccard join: documents linked by near-equal shingle sets, and their connected groups.

A document that has a partner must share most of its shingles with other documents, so the
shared shingles are found first and all others are settled. The rest are dealt to blocks
so that partners meet, and each block joins its sets through a prefix tree: sets are stored
in one global order, a walk counts the overlap of a shared beginning once for all sets
below it, and leaves out branches that can't reach the threshold any more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludica.llm.components import components, stored
from ludica.llm.shared_keys import bucket_count, shared_keys
from ludica.llm.suffixes import ranges
from ludica.llm.texts import mix, ngrams, slices, string_buffers, words

#: Words in a shingle, and the least similarity in hundredths.
SHINGLE, THRESHOLD = 5, 75
#: Shingles of the sets that one task joins, about.
KEYS_PER_TILE = 1_500_000
#: Shingles in more than this share of the sets left to join are common. There are at most a thousand times as
#: many as a set has shingles on average, so all executors can hold them.
COMMON = 0.001
#: Groups in which exact copies of a text are joined first.
SALTS = 64
SLICE_BYTES = 2 << 20


def shingle_keys(offsets: np.ndarray, data: np.ndarray, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Document index and hash of every shingle; a document with fewer words has one of all its words."""
    found = words(offsets, data, lower=True)
    key, inside = ngrams(found, size)
    doc, key = found.doc[: len(key)][inside], key[inside]
    first = np.searchsorted(found.doc, np.arange(len(offsets)))
    count = np.diff(first)
    short = np.flatnonzero((count > 0) & (count < size))
    whole = np.zeros(len(short), np.uint64)
    for j in range(size - 1):
        more = count[short] > j
        whole[more] = mix(whole[more] + found.key[first[short[more]] + j] + np.uint64(j))
    return np.concatenate([doc, short]), np.concatenate([key, whole])


def _needed(n: np.ndarray | int, m: np.ndarray | int) -> np.ndarray:
    """Least overlap of linked sets of n and m shingles: 100 * i >= THRESHOLD * (n + m - i)."""
    return -(-THRESHOLD * (n + m) // (100 + THRESHOLD))


class PrefixTree:
    """Sorted sets of ranked shingles, with equal beginnings on one path.

    The sets below node v are ``low[v]`` to ``high[v]`` in sorted order; the first ``ending[v]`` of them
    end there. Its path is the first ``depth[v]`` shingles of any of them.
    """

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray) -> None:
        self.order = np.array(sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes()), np.int64)
        self.sets = [sets[i] for i in self.order]
        self.sizes = sizes[self.order]
        depth, low, high, parent, ending, smallest, longest = [0], [0], [len(sets)], [0], [0], [1 << 60], [0]
        path, last = [0], np.zeros(0, np.uint32)

        def push(at: int, place: int) -> None:
            path.append(len(depth))
            for column, value in zip((depth, low, high, parent, ending, smallest, longest), (at, place, len(sets), 0, 0, 1 << 60, 0), strict=True):
                column.append(value)

        def close(place: int, upto: int) -> None:
            while depth[path[-1]] > upto:
                node = path.pop()
                if depth[path[-1]] < upto:
                    push(upto, low[node])
                above = path[-1]
                high[node], parent[node] = place, above
                smallest[above], longest[above] = min(smallest[above], smallest[node]), max(longest[above], longest[node])

        for place, own in enumerate(self.sets):
            least = min(len(own), len(last))
            differ = own[:least] != last[:least]
            common = int(differ.argmax()) if differ.any() else least
            close(place, common)
            if len(own) > depth[path[-1]]:
                push(len(own), place)
            node = path[-1]
            ending[node] += 1
            smallest[node], longest[node] = min(smallest[node], int(self.sizes[place])), max(longest[node], len(own))
            last = own
        close(len(sets), 0)
        self.depth, self.low, self.high, self.ending, self.smallest, self.longest = map(np.array, (depth, low, high, ending, smallest, longest))
        parents = np.array(parent)
        self.children = np.argsort(parents[1:], kind="stable") + 1
        self.first_child = np.searchsorted(parents[1:][self.children - 1], np.arange(len(depth) + 1))
        offset = np.cumsum([0, *map(len, self.sets)])
        self.labels = np.concatenate(self.sets) if self.sets else np.zeros(0, np.uint32)
        self.begin, self.end = offset[self.low] + self.depth[parents], offset[self.low] + self.depth

    def partners(self, place: int, present: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Later sets that link with the one at ``place``, among those that ``other`` marks.

        ``present`` marks the set's own shingles. All nodes of a level are handled at once.
        """
        own, size = self.sets[place], self.sizes[place]
        marked = np.concatenate(([0], np.cumsum(other)))
        node, overlap, found = np.zeros(1, np.int64), np.zeros(1, np.int64), []
        while len(node):
            count = self.first_child[node + 1] - self.first_child[node]
            overlap = np.repeat(overlap, count)
            node = self.children[ranges(self.first_child[node], count)]
            live = (self.high[node] > place + 1) & (marked[self.high[node]] > marked[self.low[node]])
            node, overlap = node[live], overlap[live]
            if not len(node):
                break
            length = self.end[node] - self.begin[node]
            overlap = overlap + np.add.reduceat(present[self.labels[ranges(self.begin[node], length)]], np.cumsum(length) - length, dtype=np.int64)
            ends = np.flatnonzero(self.ending[node])
            sets = ranges(self.low[node[ends]], self.ending[node[ends]])
            linked = np.repeat(overlap[ends], self.ending[node[ends]]) >= _needed(size, self.sizes[sets])
            found.append(sets[linked & other[sets] & (sets > place)])
            # what is left of either set bounds the overlap below
            rest = np.minimum(len(own) - np.searchsorted(own, self.labels[self.end[node] - 1], "right"), self.longest[node] - self.depth[node])
            live = overlap + rest >= _needed(size, self.smallest[node])
            node, overlap = node[live], overlap[live]
        return np.concatenate(found) if found else np.zeros(0, np.int64)


def link_groups(keys: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """For each set, the index of the first set of its group, groups being joined by links.

    ``keys`` may leave out shingles that no other set has; ``sizes`` counts them. Pairs that are
    in one group already aren't compared again.
    """
    ranks = np.unique(np.concatenate(keys), return_inverse=True)[1].astype(np.uint32) if len(keys) else np.zeros(0, np.uint32)
    tree = PrefixTree(np.split(ranks, np.cumsum([len(k) for k in keys])[:-1]) if len(keys) else [], sizes)
    group = tree.order.copy()
    present = np.zeros(int(ranks.max()) + 1 if len(ranks) else 1, bool)
    for place, own in enumerate(tree.sets):
        other = group != group[place]
        if not other.any():
            break
        size = tree.sizes[place]  # links need sizes that are close
        other &= (THRESHOLD * tree.sizes <= 100 * size) & (THRESHOLD * size <= 100 * tree.sizes)
        if not other[place + 1 :].any():
            continue
        present[own] = True
        joined = np.unique(np.append(group[tree.partners(place, present, other)], group[place]))
        present[own] = False
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
    out = np.empty(len(keys), np.int64)
    out[tree.order] = group
    return out


def _tile_links(which: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
    """Edges from each document to the first of its group within a tile."""
    ids = tile.column("doc_id").to_numpy()
    offsets, data = string_buffers(tile.column("keys"))
    keys = data.view(np.uint64)
    first = link_groups([keys[a:b] for a, b in zip(offsets[:-1] // 8, offsets[1:] // 8, strict=True)], tile.column("n").to_numpy())
    linked = first != np.arange(len(first))
    return pa.table({"a": ids[linked], "b": ids[first[linked]]})


def _join_tiles(sets: DataFrame, part: str, tiles: str) -> DataFrame:
    """Links within every tile; ``part`` is a set's part of its block, ``tiles`` the other parts it meets."""
    dealt = sets.withColumn("part", F.expr(part)).withColumn("other", F.explode(F.expr(tiles)))
    return dealt.groupBy("block", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y")).applyInArrow(_tile_links, "a long, b long")


def _merged_sizes(docs: DataFrame, sizes: DataFrame) -> DataFrame:
    """``sizes`` with the size of the merged set for ids that several rows have."""
    repeated = stored(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return sizes

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, key = shingle_keys(*string_buffers(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row)), pa.array(key.view(np.int64))], ["doc_id", "key"])

    merged = docs.join(repeated, "doc_id", "left_semi").mapInArrow(keys, "doc_id long, key long").distinct().groupBy("doc_id").agg(F.count("*").alias("merged"))
    return sizes.join(merged, "doc_id", "left").select("doc_id", F.coalesce("merged", "n_shingles").alias("n_shingles"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents link when the Jaccard similarity of their sets of lower-cased five-word shingles
    is at least 0.75; ``component_id`` is the smallest id that links lead to. A text with fewer
    words is one shingle; null and blank texts have none and link with nothing. ``docs`` needs
    ``doc_id`` and ``text``; rows that repeat an id are one document with all their shingles; a
    row without an id stays alone, with a null ``component_id``; other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = string_buffers(batch.column("text"))
            for a, b in slices(offsets, SLICE_BYTES):
                row, key = shingle_keys(offsets[a : b + 1] - offsets[a], data[offsets[a] : offsets[b]])
                order = np.lexsort((key, row))
                row, key = row[order], key[order]
                new = np.ones(len(key), bool)
                new[1:] = (key[1:] != key[:-1]) | (row[1:] != row[:-1])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(a, b - a), pa.array(np.bincount(row[new], minlength=b - a))], ["doc_id", "n_shingles"])

    @F.arrow_udf("array<long>")
    def unpacked(keys: pa.Array) -> pa.Array:
        offsets, data = string_buffers(keys)
        return pa.ListArray.from_arrays(pa.array(offsets // 8, pa.int32()), pa.array(data.view(np.int64)))

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sizes = stored(_merged_sizes(docs, docs.mapInArrow(count, "doc_id long, n_shingles long")), "sizes")
    shared = shared_keys(docs, shingle_keys, bucket_count(docs, 6.5), earlier=False)
    # a linked document shares at least THRESHOLD % of its own shingles
    held = shared.join(sizes.groupBy("doc_id").agg(F.max("n_shingles").alias("n")), "doc_id")
    held = stored(held.where(F.octet_length("keys") / 8 * 100 >= F.col("n") * THRESHOLD).select("doc_id", "n", "keys"), "sets")

    # equal sets are joined once, as the smallest id among them; thousands of copies are first joined in groups
    alike = held.where(F.octet_length("keys") == 8 * F.col("n")).select("doc_id", F.unhex(F.md5("keys")).alias("set"), F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt"))
    grouped = alike.withColumn("b", F.min("doc_id").over(Window.partitionBy("set", "salt")))
    firsts = grouped.where("doc_id = b").withColumn("b", F.min("doc_id").over(Window.partitionBy("set")))
    copies = stored(grouped.unionByName(firsts).where("doc_id != b").select(F.col("doc_id").alias("a"), "b"), "copies")
    sets = held.join(copies.select(F.col("a").alias("doc_id")), "doc_id", "left_anti")

    # Linked documents have a shingle in common among the first n - ceil(0.75 n) + 1 in any order. The rarest come first,
    # so that a passage that many documents have doesn't bring unlike ones together.
    held_keys = sets.select("doc_id", "n", F.explode(unpacked("keys")).alias("key"))
    often = stored(held_keys.groupBy("key").agg(F.count("*").alias("often")).where("often > 1"), "often")
    limit = max(2, math.ceil(COMMON * sets.count()))
    # few shingles are common, so these needn't meet their many documents in one task
    ranked = held_keys.join(often.where(F.col("often") <= limit), "key").unionByName(held_keys.join(F.broadcast(often.where(F.col("often") > limit)), "key"))
    ranked = ranked.groupBy("doc_id", "n").agg(F.array_sort(F.collect_list(F.struct("often", "key"))).alias("keys"))
    begins = F.greatest(F.size("keys") + 1 - F.ceil(F.col("n") * THRESHOLD / 100), F.lit(0)).cast("int")
    begun = ranked.select("doc_id", F.explode(F.slice("keys", 1, begins)).alias("of")).select("doc_id", "of.key")
    meeting = begun.groupBy("key").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b < last")
    blocks = stored(components(begun.join(meeting, "key").where("doc_id != b").select(F.col("doc_id").alias("a"), "b").distinct()).select(F.col("node").alias("doc_id"), F.col("root").alias("block")), "blocks")
    sets = sets.join(blocks, "doc_id")

    # a block too large for one task is cut into parts; first every part meets part 0
    parts = sets.groupBy("block").agg(F.ceil(F.sum(F.octet_length("keys")) / 8 / KEYS_PER_TILE).alias("parts"))
    sets = sets.join(parts, "block")
    spread = "pmod(xxhash64(doc_id), parts)"
    links = stored(_join_tiles(sets, spread, "if(part = 0, sequence(0L, parts - 1), array(0L))"), "links")
    large = sets.where("parts > 1")
    if not large.isEmpty():
        # then parts are cut by the groups found, so that two parts of one group needn't meet
        groups = components(links).select(F.col("node").alias("doc_id"), F.col("root").alias("found"))
        large = large.join(groups, "doc_id", "left").withColumn("found", F.coalesce("found", "doc_id"))
        weight = large.groupBy("block", "found").agg((F.sum(F.octet_length("keys")) / 8 / KEYS_PER_TILE).alias("weight"))
        large = stored(large.join(weight, ["block", "found"]).withColumn("own", F.when(F.col("weight") >= 0.5, F.col("found"))).withColumn("part", F.when(F.col("own").isNull(), F.pmod(F.xxhash64("doc_id"), 2 * F.col("parts"))).otherwise(F.pmod(F.xxhash64("doc_id"), F.ceil("weight")))), "parts")
        kinds = large.groupBy("block", "own", "part").agg(F.min("doc_id").alias("id"))
        one, two = kinds.alias("one"), kinds.alias("two")
        meet = one.join(two, F.expr("one.block = two.block and one.id <= two.id and not (one.own <=> two.own and one.own is not null)"))
        tiles = meet.select("one.block", F.concat_ws("-", "one.id", "two.id").alias("tile"), F.explode(F.array_distinct(F.array(F.struct("one.own", "one.part"), F.struct("two.own", "two.part")))).alias("side")).select("block", "tile", "side.*")
        again = large.alias("l").join(tiles.alias("t"), F.expr("l.block = t.block and l.part = t.part and l.own <=> t.own")).select("t.tile", "l.doc_id", "l.n", "l.keys")
        links = links.unionByName(again.groupBy("tile").applyInArrow(_tile_links, "a long, b long"))
    found = components(links.unionByName(copies))
    return sizes.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))


def near_duplicates(spark: SparkSession, src_dir: str) -> DataFrame:
    """Groups of near-equal documents over the whole corpus."""
    return near_duplicate_groups(spark.read.parquet(f"{src_dir}/documents.parquet"))

"""Cluster vectors around centroids, exactly, with a search tree over the centroids.

Components become integers, so every distance, tie and centroid is exact and a rerun gives the
same clusters wherever its tasks ran. Each round builds a vantage-point tree of the centroids,
broadcasts it, and lets every vector search it best branch first.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludica.llm.components import stored

#: Vectors searched at once.
BLOCK = 1 << 13


def exact(values: np.ndarray) -> np.ndarray:
    """Rows of integers as they are if their squared distances fit 64 bits, as Python integers otherwise."""
    return values if not values.size or np.abs(values).max() < math.sqrt(2**61 / values.shape[1]) else values.astype(object)


@dataclass
class VantageTree:
    """Centroids as a binary tree: each node holds one, its near half below the first child and its far half below the second.

    ``low`` and ``high`` are the least and largest distance from a node's centroid to those below each child.
    """

    centroids: np.ndarray
    number: np.ndarray
    child: np.ndarray
    low: np.ndarray
    high: np.ndarray


def build_tree(centroids: np.ndarray) -> VantageTree:
    """Tree over all rows of ``centroids``, whose numbers are their positions."""
    size = len(centroids)
    number, child, low, high = [], np.full((size, 2), -1), np.zeros((size, 2)), np.zeros((size, 2))
    waiting = [(np.arange(size), None)] if size else []
    while waiting:
        members, parent = waiting.pop()
        node = len(number)
        number.append(members[0])
        if parent is not None:
            child[parent] = node
        rest = members[1:]
        apart = np.sqrt((((centroids[rest] - centroids[members[0]]) ** 2).sum(1)).astype(float))
        order = np.argsort(apart, kind="stable")
        for side, part in enumerate(np.array_split(order, 2)):
            if len(part):
                low[node, side], high[node, side] = apart[part].min(), apart[part].max()
                waiting.append((rest[part], (node, side)))
    return VantageTree(centroids, np.array(number), child, low, high)


def search(tree: VantageTree, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid's number and squared distance for each vector; ties go to the smaller number.

    Every vector keeps the open nodes of its own search with the least distance their centroids
    can have, and opens the most promising one next. A branch is left out only if that
    distance is beyond the best one found, so centroids at an equal distance are always compared.
    """
    rows, nodes = len(vectors), len(tree.number)
    bound = np.full((rows, nodes), np.inf)
    bound[:, :1] = 0
    best = np.full(rows, -1, vectors.dtype if tree.centroids.dtype != object else object)
    cluster = np.full(rows, nodes)
    active = np.arange(rows)
    while len(active):
        node = bound[active].argmin(1)
        reach = bound[active, node]
        bound[active, node] = np.inf
        number = tree.number[node]
        squared = ((vectors[active] - tree.centroids[number]) ** 2).sum(1)
        closer = (best[active] < 0) | (squared < best[active]) | ((squared == best[active]) & (number < cluster[active]))
        best[active[closer]], cluster[active[closer]] = squared[closer], number[closer]
        away = np.sqrt(squared.astype(float))
        for side in (0, 1):
            below = tree.child[node, side]
            least = np.maximum(reach, np.maximum(tree.low[node, side] - away, away - tree.high[node, side]))
            has = below >= 0
            bound[active[has], below[has]] = least[has]
        # roots are rounded, so the radius is a little wider than the best distance
        radius = np.sqrt(best[active].astype(float)) * (1 + 1e-9) + 1e-6
        active = active[bound[active].min(1) <= radius]
    return cluster, best


def _blocks(batches: Iterator[pa.RecordBatch], dim: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            yield part, exact(part.column("vector").flatten().to_numpy().reshape(-1, dim))


def _digits(values: np.ndarray) -> pa.Array:
    return pa.array([str(v) for v in values.tolist()], pa.string())


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, dim: int = 64, scale: int = 1024, seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """Clusters of all vectors, and the final centroids.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. Vectors of another length than
    ``dim``, or with null or non-finite components, take no part. A component x counts as floor(``scale`` * x), held
    within 62 bits. The first centroids are the vectors whose id, after the seed, has the smallest SHA-256; with fewer vectors
    there are fewer centroids. Repeated rows count as often as they occur. Returns ``vec_id``, ``cluster`` and
    ``distance`` (squared, a decimal), stored in the shared folder.
    """
    spark = vectors.sparkSession
    usable = f"size(embedding) = {dim} and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    held = float(2**62)
    whole = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(held)), F.lit(-held))))
    points = stored(vectors.where(usable).select(F.col("vec_id").cast("long"), whole.alias("vector")), "integer-vectors")
    named = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(named.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = exact(np.array([row["vector"] for row in first], np.int64).reshape(-1, dim))

    # workers may lack this package, so only the tree's arrays are broadcast
    sent = lambda: spark.sparkContext.broadcast(tuple(vars(build_tree(centroids)).values()))

    def summed(arrays: Broadcast) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """For each cluster the sum of every component, then the number of vectors."""
            tree = VantageTree(*arrays.value)
            totals = np.zeros((len(tree.number), dim + 1), object)
            for _, block in _blocks(batches, dim):
                cluster, _ = search(tree, block)
                for k in np.unique(cluster).tolist():
                    totals[k, :dim] += block[cluster == k].sum(0).astype(object)
                    totals[k, dim] += int((cluster == k).sum())
            k, place = np.indices(totals.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(k), pa.array(place), _digits(totals.ravel())], ["cluster", "place", "total"])

        return run

    for _ in range(rounds if len(centroids) else 0):
        arrays = sent()
        parts = points.mapInArrow(summed(arrays), "cluster long, place long, total string")
        # one row for each cluster and component
        sums = parts.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
        arrays.destroy()
        totals = np.zeros((len(centroids), dim + 1), object)
        for row in sums:
            totals[row["cluster"], row["place"]] = int(row["total"])
        filled = totals[:, dim] > 0
        moved = centroids.astype(object)
        moved[filled] = totals[filled, :dim] // totals[filled, dim:]
        centroids = exact(moved.astype(np.int64))

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = VantageTree(*last.value)
        for part, block in _blocks(batches, dim):
            cluster, distance = search(tree, block)
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(cluster), _digits(distance)], ["vec_id", "cluster", "distance"])

    last = sent()
    found = points.mapInArrow(assigned, "vec_id long, cluster long, distance string")
    return stored(found.select("vec_id", F.col("cluster").cast("int"), F.col("distance").cast("decimal(38,0)")), "clusters"), centroids


def embedding_clusters(spark: SparkSession, src_dir: str) -> DataFrame:
    """Cluster and squared distance of every embedding, with the spread and the digest of its cluster.

    Sums and distances beyond 64 bits are null.
    """
    found, centroids = cluster_vectors(spark.read.parquet(f"{src_dir}/embeddings.parquet"))
    long = lambda value: F.expr(f"try_cast({value} as bigint)")
    inertia = {row["cluster"]: row["total"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    per_cluster = [(k, inertia.get(k), sum(inertia.values()), hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for k, c in enumerate(centroids)]
    table = spark.createDataFrame(per_cluster, "cluster int, own decimal(38,0), whole decimal(38,0), centroid_sha256 string")
    return found.join(F.broadcast(table), "cluster").select(
        "vec_id", "cluster", long("distance").alias("distance"), long("own").alias("cluster_inertia"), long("whole").alias("inertia"), "centroid_sha256"
    )

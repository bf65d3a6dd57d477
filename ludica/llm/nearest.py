"""Approximate nearest neighbours by inner product, with an inverted multi-index.

The two halves of a vector are quantised apart, so k centroids for each half make k * k
cells. A query walks the cells from the best sum of both halves' products down, with a
heap, until the cells hold enough vectors; those are then ranked by their true product.
Equal vectors are searched once: all have the same product with any query, so only the
smallest ids among them can be in a result.
"""

from __future__ import annotations

import heapq
import math
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludica.session import work_path

#: Most vectors that the centroids are fitted on; every vector is indexed.
MOST_TRAINING_ROWS = 20_000
#: Distinct vectors in a cell, about, and most centroids for each half.
PER_CELL, MOST_CENTROIDS = 6, 256
#: Vectors packed into one row of the index, and queries packed into one probe.
PACK = 2048
#: Share of the distinct vectors that a query looks at, and how many at least. Vectors without any
#: clusters need about this much for nine in ten true neighbours; clustered ones need far less.
LOOK_AT, LEAST_LOOK_AT = 0.4, 5000
#: Queries whose cells one task walks, and candidates that a task gathers before it keeps the best of them.
WALKS, GATHERED = 256, 400_000
#: Parts that a group of equal vectors is dealt to before its smallest ids are kept.
SALTS = 64


def _codebooks(vectors: DataFrame, total: int, dim: int, centroids: int) -> list[np.ndarray]:
    """Centroids of the left and the right halves, from a bounded sample."""
    share = min(1.0, MOST_TRAINING_ROWS / total)
    sample = vectors.where(F.pmod(F.xxhash64("vector"), F.lit(1_000_003)) < math.ceil(share * 1_000_003)).limit(2 * MOST_TRAINING_ROWS).select("vector").cache()
    halves = []
    for start, size in ((1, dim // 2), (dim // 2 + 1, dim - dim // 2)):
        half = sample.select(array_to_vector(F.slice("vector", start, size)).alias("features"))
        halves.append(np.array(KMeans(k=centroids, maxIter=8, seed=1).fit(half).clusterCenters()))
    sample.unpersist()
    return halves


def walk_cells(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, enough: int) -> tuple[list[int], float]:
    """Filled cells in order of the largest left[i] + right[j] until they hold ``enough`` vectors, and the last one's sum."""
    by_left, by_right = np.argsort(-left).tolist(), np.argsort(-right).tolist()
    best, other, size, columns = (-left[by_left]).tolist(), (-right[by_right]).tolist(), sizes.tolist(), len(right)
    heap, found, held, total = [(best[0] + other[0], 0, 0)], [], 0, 0.0
    while heap and held < enough:
        total, i, j = heapq.heappop(heap)
        cell = by_left[i] * columns + by_right[j]
        if size[cell]:
            found.append(cell)
            held += size[cell]
        # a pair is reached along its row only, and a row from the start of the one before
        if j + 1 < columns:
            heapq.heappush(heap, (best[i] + other[j + 1], i, j + 1))
        if not j and i + 1 < len(best):
            heapq.heappush(heap, (best[i + 1] + other[0], i + 1, 0))
    return found, -total


def deal_cells(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First pack and number of packs of each cell: small cells share a pack, large ones fill several."""
    first, count, pack, held = np.zeros(len(sizes), np.int64), np.ones(len(sizes), np.int64), 0, 0
    for cell, size in enumerate(sizes.tolist()):
        if held and held + size > PACK:
            pack, held = pack + 1, 0
        first[cell], count[cell] = pack, max(1, -(-size // PACK))
        pack, held = (pack + count[cell], 0) if count[cell] > 1 else (pack, held + size)
    return first, count


def _best(found: pa.Table, k: int) -> pa.Table:
    """The ``k`` candidates of each asker with the largest score, then the smallest first id."""
    asker, score = (found.column(c).to_numpy() for c in ("asker", "score"))
    first = pc.list_element(found.column("ids"), 0).to_numpy()
    order = np.lexsort((first, -score, asker))
    start = np.searchsorted(asker[order], asker[order])
    return found.take(pa.array(order[np.arange(len(order)) - start < k]))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, look_at: float = LOOK_AT, least_look_at: int = LEAST_LOOK_AT) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query.

    A query looks at the share ``look_at`` of the distinct vectors, and at ``least_look_at`` of them at least.

    Both tables need ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score`` (in double precision), without the query's own id; ties
    go to the smaller ``vec_id``. Vectors that are null, zero, of another length than most, or
    hold null or non-finite numbers take no part, nor do rows without an id; rows that repeat
    id and vector count once. Fewer than ``k`` candidates are all returned; an empty table gives
    an empty result.
    """
    spark = vectors.sparkSession
    usable = "vec_id is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x != 0)"
    vectors, queries = (part.where(usable).select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector")) for part in (vectors, queries))
    schema = "query_id long, rank int, vec_id long, score double"
    common = vectors.groupBy(F.size("vector").alias("dim")).count().orderBy(F.desc("count"), "dim").first()
    if common is None:
        return spark.createDataFrame([], schema)
    dim = common["dim"]
    # of equal vectors only the smallest k ids can be returned, and one more where the query is among them
    vectors = vectors.where(F.size("vector") == dim).distinct()
    place = F.row_number().over(Window.partitionBy("vector", F.pmod(F.xxhash64("vec_id"), F.lit(SALTS))).orderBy("vec_id"))
    lowest = vectors.withColumn("place", place).where(F.col("place") <= k + 1).groupBy("vector").agg(F.slice(F.array_sort(F.collect_list("vec_id")), 1, k + 1).alias("ids"))
    path = work_path(spark, f"vectors-{uuid.uuid4()}")
    lowest.write.parquet(path)
    distinct = spark.read.parquet(path)
    total = distinct.count()
    centroids = min(MOST_CENTROIDS, math.ceil(math.sqrt(total / PER_CELL)))
    books = _codebooks(distinct, total, dim, centroids) if dim > 1 and total > 1 else [np.zeros((1, dim // 2)), np.zeros((1, dim - dim // 2))]
    right, half = len(books[1]), dim // 2

    @F.pandas_udf("int")
    def cell_of(column: pd.Series) -> pd.Series:
        x = np.stack(column.to_numpy()).astype(float) if len(column) else np.zeros((0, dim))
        i, j = (np.argmin((book**2).sum(1) - 2 * part @ book.T, 1) for part, book in zip((x[:, :half], x[:, half:]), books, strict=True))
        return pd.Series(i * right + j)

    celled = distinct.withColumn("cell", cell_of("vector"))
    sizes = np.zeros(len(books[0]) * right, np.int64)
    for row in celled.groupBy("cell").count().collect():  # at most centroids ** 2 rows
        sizes[row["cell"]] = row["count"]
    first_pack, pack_count = deal_cells(sizes)
    pack = F.element_at(F.lit(first_pack.tolist()), F.col("cell") + 1) + F.pmod(F.xxhash64("vector"), F.element_at(F.lit(pack_count.tolist()), F.col("cell") + 1))
    index = celled.groupBy(pack.alias("pack")).agg(F.collect_list(F.struct("ids", "vector", "cell")).alias("held"))

    enough = max(least_look_at, math.ceil(look_at * total))

    def probe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            x = np.stack(frame["vector"].to_numpy()).astype(float) if len(frame) else np.zeros((0, dim))
            products = x[:, :half] @ books[0].T, x[:, half:] @ books[1].T
            walks = [walk_cells(a, b, sizes, enough) for a, b in zip(*products, strict=True)]
            packs = [sorted({p for f, n in set(zip(first_pack[cells].tolist(), pack_count[cells].tolist(), strict=True)) for p in range(f, f + n)}) for cells, _ in walks]
            yield frame.assign(least=[least for _, least in walks], packs=packs)

    queries = queries.where(F.size("vector") == dim).distinct()
    asked = queries.groupBy("vector").agg(F.min("vec_id").alias("asker"))
    n_queries = queries.count()
    blocks = math.ceil(n_queries / PACK)
    probes = asked.repartition(math.ceil((n_queries + 1) / WALKS), "asker").mapInPandas(probe, T.StructType([*asked.schema.fields, T.StructField("least", T.DoubleType()), T.StructField("packs", T.ArrayType(T.LongType()))])).select("asker", "vector", "least", F.explode("packs").alias("pack"))
    probes = probes.groupBy("pack", F.pmod(F.xxhash64("asker"), F.lit(max(1, blocks))).alias("block")).agg(F.collect_list(F.struct("asker", "vector", "least")).alias("askers"))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for batch in batches:
            for row in range(batch.num_rows):
                held, askers = (batch.column(name).slice(row, 1).flatten() for name in ("held", "askers"))
                held = held.take(pc.sort_indices(pc.list_element(held.field("ids"), 0)))
                x, q = (part.field("vector").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dim) for part in (held, askers))
                cell = held.field("cell").to_numpy()
                reached = (q[:, :half] @ books[0].T)[:, cell // right] + (q[:, half:] @ books[1].T)[:, cell % right] >= askers.field("least").to_numpy()[:, None] - 1e-9
                product = q @ x.T
                # whole numbers that fall by the product, then by the place among the ids, so that ties keep the smallest
                places = len(x).bit_length()
                steps = np.rint(product * (2.0 ** (60 - places) / max(np.abs(product).max(), 1e-300))).astype(np.int64)
                order = np.where(reached, (-steps << places) + np.arange(len(x)), np.iinfo(np.int64).max)
                best = np.argpartition(order, k, 1)[:, : k + 1] if len(x) > k + 1 else np.tile(np.arange(len(x)), (len(q), 1))
                asker = np.repeat(np.arange(len(q)), best.shape[1])
                seen = reached[asker, best.ravel()]
                asker, best = asker[seen], best.ravel()[seen]
                gathered.append(pa.table([askers.field("asker").take(pa.array(asker)), held.field("ids").take(pa.array(best)), pa.array((q[asker] * x[best]).sum(1))], ["asker", "ids", "score"]))
                size += len(asker)
                if size > GATHERED:
                    gathered = [_best(pa.concat_tables(gathered), k + 1)]
                    size = gathered[0].num_rows
                    if size > GATHERED // 2:  # too many askers to keep
                        yield from gathered.pop().to_batches()
                        size = 0
        if gathered:
            yield from _best(pa.concat_tables(gathered), k + 1).to_batches()

    found = index.join(probes, "pack").select("held", "askers").mapInArrow(rank, "asker long, ids array<long>, score double").select("asker", "score", F.explode("ids").alias("vec_id"))
    order = [F.desc("score"), F.asc("vec_id")]
    best = found.withColumn("place", F.row_number().over(Window.partitionBy("asker").orderBy(*order))).where(F.col("place") <= k + 1)
    results = queries.join(asked, "vector").select(F.col("vec_id").alias("query_id"), "asker").join(best, "asker").where("vec_id != query_id")
    ranked = results.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order))).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, src_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector, searched among all."""
    vectors = spark.read.parquet(f"{src_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))

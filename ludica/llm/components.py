"""Connected components of an edge table, by alternating large and small stars."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludica.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared work folder and read back, which ends its lineage."""
    path = work_path(df.sparkSession, f"{name}-{uuid.uuid4()}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is connected to, for each node with an edge.

    ``edges`` has the long columns ``a`` and ``b``. The number of rounds grows with the logarithm of
    the longest chain; nothing but two counters of a round reaches the driver.
    """
    state = F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    # every edge points from the larger node to the smaller
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "edges")
    before = edges.agg(*state).first()
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.where("m < a").select("a", F.col("m").alias("b"))).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b"))).distinct()
        edges = stored(small, "edges")
        after = edges.agg(*state).first()
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())

"""Exact ranks and order statistics without a global sort in one task.

Rows are first reduced to counts per distinct value (map-side combined), then
split into value-range buckets whose bounds come from an approximate quantile
summary. A window runs only inside each bucket; bucket totals (a table of at
most groups x buckets rows) give each bucket's offset. Ranks are exact whatever
the bucket bounds, so the result never depends on sampling or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256


def _bucket_expr(value: Column, bounds: list[float], first: int = 0) -> Column:
    """Number of the first bound that is not below the value, found by halving the bounds; a missing value comes last."""
    if not bounds:
        return F.lit(first)
    half = len(bounds) // 2
    return F.when(value <= F.lit(bounds[half]), _bucket_expr(value, bounds[:half], first)).otherwise(_bucket_expr(value, bounds[half + 1 :], first + half + 1))


def value_bounds(counts: DataFrame, value_col: str, n_buckets: int) -> list[float]:
    """Sorted distinct cut points splitting the distinct values into about ``n_buckets`` ranges."""
    if n_buckets <= 1:
        return []
    probs = [i / n_buckets for i in range(1, n_buckets)]
    cuts = counts.select(F.col(value_col).cast("double").alias("v")).approxQuantile("v", probs, 1.0 / (4 * n_buckets))
    return sorted(set(c for c in cuts if c is not None))


def cumulative_counts(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str] = (),
    weight_col: str | None = None,
    n_buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Per group and distinct value: ``cnt`` rows and ``cum`` rows with a value at most this one.

    Also returns ``n_group``, the group's row count. Null values are left out.
    """
    g = list(group_cols)
    weight = F.col(weight_col) if weight_col else F.lit(1)
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*g, value_col)
        .agg(F.sum(weight).cast("bigint").alias("cnt"))
    )
    bounds = value_bounds(counts, value_col, n_buckets)
    bucketed = counts.withColumn("_bucket", _bucket_expr(F.col(value_col).cast("double"), bounds))
    within = Window.partitionBy(*g, "_bucket").orderBy(value_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = bucketed.withColumn("_local", F.sum("cnt").over(within))
    totals = bucketed.groupBy(*g, "_bucket").agg(F.sum("cnt").alias("_total"))
    across = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*g)
    offsets = totals.select(
        *g,
        "_bucket",
        (F.sum("_total").over(across) - F.col("_total")).alias("_offset"),
        F.sum("_total").over(whole).alias("n_group"),
    )
    # Offsets hold one row per group and bucket, a table bounded by the bucket count.
    joined = local.join(F.broadcast(offsets) if not g else offsets, [*g, "_bucket"], "inner")
    return joined.select(*g, value_col, "cnt", (F.col("_offset") + F.col("_local")).cast("bigint").alias("cum"), F.col("n_group").cast("bigint"))


def average_ranks(df: DataFrame, value_col: str, group_cols: Sequence[str] = (), weight_col: str | None = None, n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per distinct value: tie count and the average 1-based rank of its rows."""
    cc = cumulative_counts(df, value_col, group_cols, weight_col, n_buckets)
    return cc.withColumn("avg_rank", F.col("cum").cast("double") - (F.col("cnt").cast("double") - F.lit(1.0)) / F.lit(2.0))


def surrogate_ids(df: DataFrame, key_col: str, id_col: str, n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Adds ``id_col`` = distinct integers 1..n over a unique key, stable for the same input.

    Keys are spread over hash buckets; each bucket numbers its keys in key order and
    adds the total of the buckets before it (a table of ``n_buckets`` rows).
    """
    bucket = F.pmod(F.xxhash64(F.col(key_col)), F.lit(n_buckets))
    keyed = df.withColumn("_bucket", bucket)
    local = keyed.withColumn("_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(key_col)))
    sizes = keyed.groupBy("_bucket").agg(F.count("*").alias("_size"))
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = sizes.select("_bucket", (F.sum("_size").over(running) - F.col("_size")).alias("_offset"))
    numbered = local.join(F.broadcast(offsets), "_bucket")
    return numbered.withColumn(id_col, (F.col("_offset") + F.col("_rn")).cast("bigint")).drop("_bucket", "_rn", "_offset")


def with_ranges(df: DataFrame, order: Sequence[Column], part_col: str = "range_no") -> DataFrame:
    """Deal rows into value ranges of ``order``; a range with a smaller number holds smaller rows.

    Write the result before numbering it, so that every later read sees the same ranges.
    """
    return df.repartitionByRange(*order).withColumn(part_col, F.spark_partition_id())


def sequence_numbers(ranged: DataFrame, order: Sequence[Column], out_col: str, part_col: str = "range_no") -> DataFrame:
    """Adds ``out_col`` = 1..n in ``order`` over the stored rows of ``with_ranges``.

    Each range is numbered by itself and adds the size of the ranges before it.
    """
    local = ranged.withColumn("_rn", F.row_number().over(Window.partitionBy(part_col).orderBy(*order)))
    sizes = ranged.groupBy(part_col).agg(F.count("*").alias("_size"))
    running = Window.orderBy(part_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = sizes.select(part_col, (F.sum("_size").over(running) - F.col("_size")).alias("_offset"))
    return local.join(offsets, part_col).withColumn(out_col, (F.col("_offset") + F.col("_rn")).cast("bigint")).drop("_rn", "_offset", part_col)


def prior_max(df: DataFrame, order_col: str, value_col: str, out_col: str, n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Adds ``out_col`` = the largest ``value_col`` over rows with a smaller ``order_col`` (null for the first).

    ``order_col`` must be unique and numeric. Rows are split into order ranges; a window
    runs inside each range and the ranges' maxima (a table of ``n_buckets`` rows) carry
    the running maximum across them.
    """
    bounds = value_bounds(df.select(order_col), order_col, n_buckets)
    bucketed = df.withColumn("_bucket", _bucket_expr(F.col(order_col).cast("double"), bounds))
    within = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = bucketed.withColumn("_local", F.max(value_col).over(within))
    maxima = bucketed.groupBy("_bucket").agg(F.max(value_col).alias("_bmax"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = maxima.select("_bucket", F.max("_bmax").over(before).alias("_carry"))
    joined = local.join(F.broadcast(carried), "_bucket")
    best = F.when(F.col("_carry").isNull(), F.col("_local")).when(F.col("_local").isNull(), F.col("_carry")).otherwise(F.greatest("_carry", "_local"))
    return joined.withColumn(out_col, best).drop("_bucket", "_local", "_carry")

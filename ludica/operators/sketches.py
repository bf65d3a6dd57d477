"""Approximate counts and quantiles for catalogs too large to count exactly.

Both are mergeable sketches that Spark combines map-side: HyperLogLog++ for
distinct counts and the Greenwald-Khanna summary behind ``percentile_approx``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_item(df: DataFrame, list_col: str, item_name: str, out_name: str, key: str = "rawg_id", rsd: float = 0.005) -> DataFrame:
    """Estimated distinct keys per list item (exact item text)."""
    items = df.select(key, F.explode(F.col(list_col)).alias(item_name)).filter(F.col(item_name).isNotNull())
    return items.groupBy(item_name).agg(F.approx_count_distinct(key, rsd).cast("bigint").alias(out_name))


def approx_quartiles(df: DataFrame, cohort_col: str, value_col: str, cohorts=(0, 1), accuracy: int = 10_000) -> DataFrame:
    """Per cohort: exact size and approximate q1, median, q3 (values taken from the group)."""
    v = F.col(value_col)
    valid = df.filter(v.isNotNull() & ~F.isnan(v))
    agg = valid.groupBy(F.col(cohort_col).cast("int").alias(cohort_col)).agg(
        F.count("*").alias("n"), F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias("q")
    )
    spine = df.sparkSession.createDataFrame([(c,) for c in cohorts], f"{cohort_col} int")
    out = spine.join(agg, cohort_col, "left")
    return out.select(
        cohort_col,
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.col("q")[0].cast("double").alias("q1"),
        F.col("q")[1].cast("double").alias("median"),
        F.col("q")[2].cast("double").alias("q3"),
    )

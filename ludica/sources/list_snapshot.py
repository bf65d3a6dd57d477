"""The list feed as saved to a file, one row per line, nested cells as text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludica.functions import pyliteral as pl
from ludica.sources.tables import spread, table_path

# Declared schema of the saved list file; columns the jobs do not name pass through as text.
SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("row_no", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("slug", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("released", T.StringType()),
        T.StructField("tba", T.BooleanType()),
        T.StructField("background_image", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rating_top", T.LongType()),
        T.StructField("ratings", T.StringType()),
        T.StructField("ratings_count", T.LongType()),
        T.StructField("reviews_text_count", T.LongType()),
        T.StructField("added", T.LongType()),
        T.StructField("added_by_status", T.StringType()),
        T.StructField("metacritic", T.DoubleType()),
        T.StructField("playtime", T.DoubleType()),
        T.StructField("suggestions_count", T.LongType()),
        T.StructField("updated", T.StringType()),
        T.StructField("user_game", T.StringType()),
        T.StructField("reviews_count", T.LongType()),
        T.StructField("saturated_color", T.StringType()),
        T.StructField("dominant_color", T.StringType()),
        T.StructField("platforms", T.StringType()),
        T.StructField("parent_platforms", T.StringType()),
        T.StructField("genres", T.StringType()),
        T.StructField("stores", T.StringType()),
        T.StructField("clip", T.StringType()),
        T.StructField("tags", T.StringType()),
        T.StructField("esrb_rating", T.StringType()),
        T.StructField("short_screenshots", T.StringType()),
    ]
)

NESTED_LIST_CELLS = ("ratings", "platforms", "genres", "stores", "tags")
NESTED_RECORD_CELLS = ("added_by_status", "esrb_rating")


def read_list_snapshot(spark: SparkSession, src_dir: str) -> DataFrame:
    """The saved list table, read with the declared schema."""
    return spread(spark.read.schema(SNAPSHOT_SCHEMA).parquet(table_path(src_dir, "list_snapshot")))


def snapshot_raw_records(df: DataFrame) -> DataFrame:
    """Snapshot lines in the common raw-record layout shared with list pages.

    Nested list cells become arrays of element JSON text; record cells become
    JSON text or null. Parsing is lenient toward Python literals.
    """
    return df.select(
        F.col("id").alias("rawg_id"),
        F.lit("snapshot").alias("source"),
        F.col("row_no"),
        F.lit(None).cast("bigint").alias("page_no"),
        F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("timestamp").alias("fetched_at"),
        *_scalar_columns(),
        *[pl.list_elements(F.col(c)).alias(f"{c}_elems") for c in NESTED_LIST_CELLS],
        pl.record_text(F.col("added_by_status")).alias("status_text"),
        pl.record_text(F.col("esrb_rating")).alias("esrb_text"),
    )


def _scalar_columns() -> list[Column]:
    return [
        F.col("name").alias("game_name"),
        F.col("released"),
        F.col("tba"),
        F.col("updated"),
        F.col("rating"),
        F.col("rating_top"),
        F.col("ratings_count"),
        F.col("reviews_text_count"),
        F.col("metacritic"),
        F.col("playtime"),
        F.col("suggestions_count"),
    ]


def unreadable_cell_counts(df: DataFrame) -> DataFrame:
    """Lines whose nested cell is present but unreadable, per column (long form)."""
    aggs = [F.count_if(~pl.list_readable(F.col(c))).alias(c) for c in NESTED_LIST_CELLS]
    aggs += [F.count_if(F.col(c).isNotNull() & pl.record_text(F.col(c)).isNull() & (F.trim(F.col(c)) != "None")).alias(c) for c in NESTED_RECORD_CELLS]
    wide = df.agg(*aggs)
    cols = list(NESTED_LIST_CELLS) + list(NESTED_RECORD_CELLS)
    return wide.unpivot([], cols, "column_name", "n_unreadable")

"""List pages fetched from the feed: one JSON envelope of game records per request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludica.functions import pyliteral as pl
from ludica.sources.tables import spread, table_path, with_parsed

# Declared schema of a page body; each result stays raw so that a bad record is skipped alone.
PAGE_BODY_SCHEMA = T.StructType(
    [
        T.StructField("count", T.LongType()),
        T.StructField("next", T.StringType()),
        T.StructField("previous", T.StringType()),
        T.StructField("results", T.ArrayType(T.StringType())),
    ]
)

# Declared schema of one game record in a page; nested values stay JSON text.
PAGE_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("released", T.StringType()),
        T.StructField("tba", T.BooleanType()),
        T.StructField("updated", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rating_top", T.LongType()),
        T.StructField("ratings_count", T.LongType()),
        T.StructField("reviews_text_count", T.LongType()),
        T.StructField("metacritic", T.DoubleType()),
        T.StructField("playtime", T.DoubleType()),
        T.StructField("suggestions_count", T.LongType()),
        T.StructField("ratings", T.ArrayType(T.StringType())),
        T.StructField("added_by_status", T.StringType()),
        T.StructField("platforms", T.ArrayType(T.StringType())),
        T.StructField("genres", T.ArrayType(T.StringType())),
        T.StructField("stores", T.ArrayType(T.StringType())),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("esrb_rating", T.StringType()),
    ]
)


def read_list_pages(spark: SparkSession, src_dir: str) -> DataFrame:
    return spread(spark.read.parquet(table_path(src_dir, "list_pages")))


def _with_body(df: DataFrame) -> DataFrame:
    body = F.from_json(F.col("body"), PAGE_BODY_SCHEMA, {"mode": "PERMISSIVE"})
    return with_parsed(df, "_page", F.when(pl.starts_with(F.col("body"), "{"), body))


def _valid(df: DataFrame):
    return (F.col("http_status") == 200) & F.col("_page").isNotNull() & F.col("_page.results").isNotNull()


def page_quarantine(pages: DataFrame) -> DataFrame:
    """Responses that yield no records, with the reason: ``status`` or ``body``."""
    parsed = _with_body(pages)
    return parsed.filter(~_valid(parsed)).select(
        "page_no",
        "fetched_at",
        "http_status",
        F.when(F.col("http_status") != 200, F.lit("status")).otherwise(F.lit("body")).alias("reason"),
    )


def page_raw_records(pages: DataFrame) -> DataFrame:
    """One row per record of every valid response, replays included, in the raw-record layout."""
    parsed = _with_body(pages)
    exploded = parsed.filter(_valid(parsed)).select(
        "page_no",
        "fetched_at",
        F.posexplode(F.col("_page.results")).alias("_pos", "_text"),
    )
    placed = exploded.select("page_no", "fetched_at", (F.col("_pos") + 1).cast("int").alias("position"), "_text")
    record = F.when(pl.starts_with(F.col("_text"), "{"), F.from_json(F.col("_text"), PAGE_RECORD_SCHEMA))
    records = with_parsed(placed, "r", record).filter(F.col("r.id").isNotNull())
    return records.select(
        F.col("r.id").alias("rawg_id"),
        F.lit("pages").alias("source"),
        F.lit(None).cast("bigint").alias("row_no"),
        F.col("page_no"),
        F.col("position"),
        F.col("fetched_at"),
        F.col("r.name").alias("game_name"),
        F.col("r.released").alias("released"),
        F.col("r.tba").alias("tba"),
        F.col("r.updated").alias("updated"),
        F.col("r.rating").alias("rating"),
        F.col("r.rating_top").alias("rating_top"),
        F.col("r.ratings_count").alias("ratings_count"),
        F.col("r.reviews_text_count").alias("reviews_text_count"),
        F.col("r.metacritic").alias("metacritic"),
        F.col("r.playtime").alias("playtime"),
        F.col("r.suggestions_count").alias("suggestions_count"),
        *[
            F.coalesce(F.filter(F.col(f"r.{c}"), lambda e: pl.starts_with(e, "{")), F.array().cast("array<string>")).alias(f"{c}_elems")
            for c in ("ratings", "platforms", "genres", "stores", "tags")
        ],
        pl.record_text(F.col("r.added_by_status"), lenient=False).alias("status_text"),
        pl.record_text(F.col("r.esrb_rating"), lenient=False).alias("esrb_text"),
    )


def ingest_list_pages(pages: DataFrame) -> DataFrame:
    """Record table of the pages: page, fetch time, 1-based position, id, name, updated."""
    return page_raw_records(pages).select("page_no", "fetched_at", "position", "rawg_id", "game_name", "updated")

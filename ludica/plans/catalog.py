"""Feed-to-catalog job: read the feeds, type nested cells, keep first, merge, derive flags.

One lazy plan per stage; the only shuffles are the keep-first aggregations and
the merge join, all on the game key. The full catalog is stored once per input
and read back by every later job.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludica.operators import cleaning, flags, listing
from ludica.operators.merge import CATALOG_COLUMNS, merge_catalog
from ludica.plans.store import stored_table, write_table
from ludica.sources import details as det
from ludica.sources import list_pages as lp
from ludica.sources import list_snapshot as ls
from ludica.sources.csv_io import read_csv_lines, read_details_csv
from ludica.sources.tables import fingerprint


def input_key(src_dir: str) -> str:
    return fingerprint(src_dir)


def listed_raw(spark: SparkSession, src_dir: str) -> tuple[DataFrame, DataFrame]:
    """Unioned list (raw-record layout) and its added / skipped counts."""
    snapshot = ls.snapshot_raw_records(ls.read_list_snapshot(spark, src_dir))
    pages = lp.page_raw_records(lp.read_list_pages(spark, src_dir))
    return listing.append_new_games(snapshot, pages)


def type_listed(raw: DataFrame) -> DataFrame:
    """Typed listed games: nested cells expanded into the cleaning columns."""
    typed = cleaning.type_nested(raw)
    typed = cleaning.expand_ratings(typed)
    typed = cleaning.expand_status(typed)
    typed = cleaning.status_ratios(typed)
    typed = cleaning.extract_platforms(typed)
    typed = cleaning.extract_genres(typed)
    typed = cleaning.extract_stores(typed)
    typed = cleaning.extract_tags(typed)
    typed = cleaning.extract_esrb(typed)
    typed = cleaning.normalize_dates(typed)
    return typed.withColumns(
        {
            "user_rating": F.col("rating"),
            "metacritic_score": F.col("metacritic"),
            "avg_playtime_hours": F.col("playtime"),
            "to_be_announced": F.col("tba"),
        }
    )


def listed_games(spark: SparkSession, src_dir: str) -> DataFrame:
    """Stored typed listed games (one row per game id, saved lines first)."""
    return stored_table(spark, input_key(src_dir), "listed_games", lambda: type_listed(listed_raw(spark, src_dir)[0]))


def details_table(spark: SparkSession, src_dir: str) -> DataFrame:
    """Stored flattened details, one row per payload id."""
    return stored_table(spark, input_key(src_dir), "details", lambda: det.flatten_details(det.read_detail_fetches(spark, src_dir)))


def add_flags(catalog: DataFrame) -> DataFrame:
    """Catalog flags used by reports, tests and features."""
    out = flags.platform_flags(catalog)
    out = flags.multi_platform_flag(out)
    out = flags.high_rating_flag(out)
    out = flags.multiplayer_flag(out)
    out = flags.main_genre(out)
    return out.withColumn("store_steam", flags.has_store_key("store_list", "steam"))


def build_full_catalog(spark: SparkSession, src_dir: str) -> DataFrame:
    """Both feeds are read at the same time, as neither keeps all cores busy to its end."""
    with ThreadPoolExecutor(2) as pool:
        listed, details = (pool.submit(read, spark, src_dir) for read in (listed_games, details_table))
    return add_flags(merge_catalog(listed.result(), details.result()))


def full_catalog(spark: SparkSession, src_dir: str) -> DataFrame:
    """Stored catalog with every derived column (the input of all later jobs)."""
    return stored_table(spark, input_key(src_dir), "catalog", lambda: build_full_catalog(spark, src_dir))


def catalog(spark: SparkSession, src_dir: str) -> DataFrame:
    """The fifteen catalog columns."""
    return full_catalog(spark, src_dir).select(*CATALOG_COLUMNS)


def catalog_from_csv(spark: SparkSession, list_path: str, details_path: str, pages: DataFrame, path: str) -> DataFrame:
    """Build the catalog from saved CSV files of both feeds and later list pages; writes it to ``path``, lists as text."""
    lines = read_csv_lines(spark, list_path, T.StructType([f for f in ls.SNAPSHOT_SCHEMA if f.name != "row_no"]))
    listed, _ = listing.append_new_games(ls.snapshot_raw_records(lines), lp.page_raw_records(pages))
    merged = merge_catalog(type_listed(listed), read_details_csv(spark, details_path)).select(*CATALOG_COLUMNS)
    write_table(merged.select(*[F.array_join(f.name, ", ").alias(f.name) if isinstance(f.dataType, T.ArrayType) else f.name for f in merged.schema]), path)
    return spark.read.parquet(path)

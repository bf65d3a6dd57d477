"""Runnable jobs over a feed folder: each takes ``(spark, src_dir)`` and returns a DataFrame.

``src_dir`` holds the raw tables as ``<name>.parquet``. Jobs that other jobs
build on (listed games, details, the catalog, the warehouse) are stored once per
input under the session's shared folder and read back.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludica.functions import pyliteral as pl
from ludica.operators import cleaning, flags, listing, reports, stats, warehouse
from ludica.operators.merge import CATALOG_COLUMNS
from ludica.plans import catalog as cat
from ludica.plans.store import stored_table, write_table
from ludica.session import work_path
from ludica.sources import details as det
from ludica.sources import list_pages as lp
from ludica.sources import list_snapshot as ls
from ludica.sources import store_pages as sp

# ---------------------------------------------------------------- ingest


def parse_nested_column(spark: SparkSession, src_dir: str) -> DataFrame:
    """Typed ratings, tags and status counter of every saved line."""
    snap = ls.read_list_snapshot(spark, src_dir)
    return snap.select(
        "row_no",
        pl.parse_elements(pl.list_elements(F.col("ratings")), cleaning.RATING_ELEMENT).alias("ratings"),
        pl.parse_elements(pl.list_elements(F.col("tags")), cleaning.TAG_ELEMENT).alias("tags"),
        F.from_json(pl.record_text(F.col("added_by_status")), cleaning.STATUS_RECORD, pl.LENIENT_JSON).alias("status"),
    )


def ingest_list_snapshot(spark: SparkSession, src_dir: str) -> DataFrame:
    """First line per game of the saved list, nested cells typed; writes the table and unreadable counts."""
    key = cat.input_key(src_dir)
    snap = ls.read_list_snapshot(spark, src_dir)
    write_table(ls.unreadable_cell_counts(snap), work_path(spark, "tables", key, "list_snapshot_unreadable"))

    def build() -> DataFrame:
        first = listing.keep_first(ls.snapshot_raw_records(snap), "rawg_id", ["row_no"])
        typed = cleaning.type_nested(first)
        return typed.select(
            "rawg_id", "row_no", "game_name", "released", "updated", F.col("rating").alias("user_rating"), "ratings_count",
            "genres_names", "platforms_names", "stores_names", "tags_names", "esrb_name",
        )

    return stored_table(spark, key, "list_snapshot_typed", build)


def ingest_list_pages(spark: SparkSession, src_dir: str) -> DataFrame:
    """Records of valid list pages; invalid responses go to a quarantine table with a reason."""
    key = cat.input_key(src_dir)
    pages = lp.read_list_pages(spark, src_dir)
    write_table(lp.page_quarantine(pages), work_path(spark, "tables", key, "list_pages_quarantine"))
    return stored_table(spark, key, "list_page_records", lambda: lp.ingest_list_pages(pages))


def append_new_games(spark: SparkSession, src_dir: str) -> DataFrame:
    """Saved list united with later pages by game id; writes the list and the added / skipped counts."""
    key = cat.input_key(src_dir)
    raw, counts = cat.listed_raw(spark, src_dir)
    write_table(counts, work_path(spark, "tables", key, "append_counts"))
    cols = ["rawg_id", "source", "row_no", "page_no", "position", "game_name", "updated"]
    return stored_table(spark, key, "listed_ids", lambda: raw.select(*cols))


def flatten_details(spark: SparkSession, src_dir: str) -> DataFrame:
    """Fourteen detail columns per game from its first usable fetch; also writes the quarantine."""
    quarantine_bad_fetches(spark, src_dir)
    return cat.details_table(spark, src_dir)


def quarantine_bad_fetches(spark: SparkSession, src_dir: str) -> DataFrame:
    key = cat.input_key(src_dir)
    return stored_table(spark, key, "detail_quarantine", lambda: det.quarantine_bad_fetches(det.read_detail_fetches(spark, src_dir)))


def pending_details(spark: SparkSession, src_dir: str) -> DataFrame:
    """Listed games still lacking a detail record, in list order; writes the work list."""
    key = cat.input_key(src_dir)
    listed = cat.listed_games(spark, src_dir).select("rawg_id", "source", "row_no", "page_no", "position", "fetched_at")
    todo = listing.pending_details(listed, cat.details_table(spark, src_dir))
    ordered = todo.orderBy(*listing.list_order_columns())
    write_table(ordered.drop("fetched_at"), work_path(spark, "tables", key, "pending_details"))
    return ordered.select("rawg_id", "source", "row_no", "page_no", "position")


def extract_store_pages(spark: SparkSession, src_dir: str) -> DataFrame:
    key = cat.input_key(src_dir)
    return stored_table(spark, key, "store_page_fields", lambda: sp.extract_store_pages(sp.read_store_pages(spark, src_dir)))


def store_pages_latest(spark: SparkSession, src_dir: str) -> DataFrame:
    latest = sp.latest_per_url(sp.read_store_pages(spark, src_dir))
    fields = extract_store_pages(spark, src_dir)
    joined = latest.join(fields, "page_id")
    return joined.select(
        "url", "page_id", "fetched_at", "game_name", "release_date", "developers", "publishers", "review_summary", "tags", "n_downloads"
    )


def detail_fetch_outcomes(spark: SparkSession, src_dir: str) -> DataFrame:
    return det.detail_fetch_outcomes(det.read_detail_fetches(spark, src_dir))


def detail_drift(spark: SparkSession, src_dir: str) -> DataFrame:
    """How each game's details changed across its usable refreshes."""
    return det.detail_drift(det.read_detail_fetches(spark, src_dir))


def late_arrivals(spark: SparkSession, src_dir: str) -> DataFrame:
    fetches = det.distinct_fetches(det.read_detail_fetches(spark, src_dir).select("fetch_id", "batch_id", "fetched_at"))
    return reports.late_arrivals(fetches)


def duplicate_audit(spark: SparkSession, src_dir: str) -> DataFrame:
    snap = ls.read_list_snapshot(spark, src_dir)
    records = ingest_list_pages(spark, src_dir)
    outcomes = det.fetch_outcomes(det.read_detail_fetches(spark, src_dir)).filter(F.col("ok"))
    return (
        reports.key_audit(snap, "id", "list_snapshot")
        .unionByName(reports.key_audit(records, "rawg_id", "list_pages"))
        .unionByName(reports.key_audit(outcomes, "payload_id", "details"))
    )


def row_counts(spark: SparkSession, src_dir: str) -> DataFrame:
    from ludica.sources.tables import read_table

    tables = {n: read_table(spark, src_dir, n) for n in ("list_snapshot", "list_pages", "detail_fetches", "store_pages")}
    tables["catalog"] = cat.catalog(spark, src_dir)
    return reports.row_counts(tables)


# ---------------------------------------------------------------- listed games


def _listed(spark: SparkSession, src_dir: str) -> DataFrame:
    return cat.listed_games(spark, src_dir)


def dedup_keep_first(spark: SparkSession, src_dir: str) -> DataFrame:
    return listing.dedup_keep_first(ls.read_list_snapshot(spark, src_dir))


def expand_ratings(spark: SparkSession, src_dir: str) -> DataFrame:
    cols = [f"{t}_percent" for t in cleaning.RATING_TITLES] + [f"{t}_count" for t in cleaning.RATING_TITLES]
    return _listed(spark, src_dir).select(
        "rawg_id", *cols, "rating_positive_ratio", "rating_negative_ratio", "rating_total_votes", "rating_main_category"
    )


def expand_status(spark: SparkSession, src_dir: str) -> DataFrame:
    return _listed(spark, src_dir).select("rawg_id", *[f"status_{k}" for k in cleaning.STATUS_KEYS], "status_total")


def status_ratios(spark: SparkSession, src_dir: str) -> DataFrame:
    return _listed(spark, src_dir).select(
        "rawg_id", "status_engaged_ratio", "status_completion_ratio", "status_abandon_ratio", "status_plan_to_play_ratio"
    )


def extract_platforms(spark: SparkSession, src_dir: str) -> DataFrame:
    return _listed(spark, src_dir).select("rawg_id", "platforms_list", "platforms_count")


def extract_genres(spark: SparkSession, src_dir: str) -> DataFrame:
    return _listed(spark, src_dir).select("rawg_id", "genres_list", "genres_count")


def extract_stores(spark: SparkSession, src_dir: str) -> DataFrame:
    return _listed(spark, src_dir).select("rawg_id", "store_list", "store_count")


def extract_tags(spark: SparkSession, src_dir: str) -> DataFrame:
    return _listed(spark, src_dir).select("rawg_id", "tags_list", "tags_count")


def extract_esrb(spark: SparkSession, src_dir: str) -> DataFrame:
    return _listed(spark, src_dir).select("rawg_id", "esrb_rating_list")


def normalize_dates(spark: SparkSession, src_dir: str) -> DataFrame:
    return _listed(spark, src_dir).select("rawg_id", "release_date", "last_updated")


def drop_missing(spark: SparkSession, src_dir: str) -> DataFrame:
    return cleaning.drop_missing(_listed(spark, src_dir)).select("rawg_id", "released", "store_count")


def first_score_by_name(spark: SparkSession, src_dir: str) -> DataFrame:
    kept = cleaning.drop_missing(_listed(spark, src_dir))
    order = [F.when(F.col("source") == "snapshot", 0).otherwise(1), F.col("row_no"), F.col("fetched_at"), F.col("position"), F.col("page_no")]
    return reports.first_score_by_name(kept, "game_name", "metacritic", order).withColumnRenamed("metacritic", "metacritic_score")


# ---------------------------------------------------------------- catalog


def _full(spark: SparkSession, src_dir: str) -> DataFrame:
    return cat.full_catalog(spark, src_dir)


def merge_catalog(spark: SparkSession, src_dir: str) -> DataFrame:
    return cat.catalog(spark, src_dir)


def build_catalog(spark: SparkSession, src_dir: str) -> DataFrame:
    """Whole feed-to-catalog job; returns the stored catalog with all derived columns."""
    return _full(spark, src_dir)


def null_profile(spark: SparkSession, src_dir: str) -> DataFrame:
    return reports.null_profile(cat.catalog(spark, src_dir), CATALOG_COLUMNS)


def export_catalog_csv(spark: SparkSession, src_dir: str) -> DataFrame:
    from ludica.sources.csv_io import export_catalog, read_catalog_export

    path = work_path(spark, "exports", cat.input_key(src_dir), "catalog_csv")
    export_catalog(cat.catalog(spark, src_dir), path)
    return read_catalog_export(spark, path)


def main_genre(spark: SparkSession, src_dir: str) -> DataFrame:
    return _full(spark, src_dir).select("rawg_id", "main_genre")


def platform_flags(spark: SparkSession, src_dir: str) -> DataFrame:
    return _full(spark, src_dir).select("rawg_id", "game_name", *flags.PLATFORM_FAMILIES)


def multi_platform_flag(spark: SparkSession, src_dir: str) -> DataFrame:
    return _full(spark, src_dir).select("rawg_id", "game_name", "is_multi_platform")


def high_rating_flag(spark: SparkSession, src_dir: str) -> DataFrame:
    return _full(spark, src_dir).select("rawg_id", "game_name", "is_high_rating")


def multiplayer_flag(spark: SparkSession, src_dir: str) -> DataFrame:
    return _full(spark, src_dir).select("rawg_id", "game_name", "is_multiplayer")


def genre_flags(spark: SparkSession, src_dir: str) -> DataFrame:
    return flags.genre_flags(cat.catalog(spark, src_dir))


def normalize_stores(spark: SparkSession, src_dir: str) -> DataFrame:
    names = cat.catalog(spark, src_dir).select(F.explode("store_list").alias("store_name")).filter(F.col("store_name").isNotNull()).distinct()
    return names.select("store_name", flags.store_key(F.col("store_name")).alias("store_key"))


def store_flags(spark: SparkSession, src_dir: str) -> DataFrame:
    return flags.store_flags(cat.catalog(spark, src_dir))


def normalize_tags(spark: SparkSession, src_dir: str) -> DataFrame:
    tags = cat.catalog(spark, src_dir).select(F.explode("tags_list").alias("tag")).filter(F.col("tag").isNotNull()).distinct()
    return tags.select("tag", flags.tag_key(F.col("tag")).alias("tag_key"))


def tag_flags(spark: SparkSession, src_dir: str) -> DataFrame:
    return flags.tag_flags(cat.catalog(spark, src_dir))


def esrb_flags(spark: SparkSession, src_dir: str) -> DataFrame:
    return flags.esrb_flags(cat.catalog(spark, src_dir))


def top_categories(spark: SparkSession, src_dir: str) -> DataFrame:
    return reports.top_categories(_full(spark, src_dir), "main_genre", 10)


def keep_top_categories(spark: SparkSession, src_dir: str) -> DataFrame:
    return reports.keep_top_categories(_full(spark, src_dir), "main_genre", 10).select("rawg_id", "main_genre", "is_high_rating")


def high_rating_share(spark: SparkSession, src_dir: str) -> DataFrame:
    full = _full(spark, src_dir)
    return reports.high_rating_share(full, reports.top_categories(full, "main_genre", 10))


def cohort_counts(spark: SparkSession, src_dir: str) -> DataFrame:
    return stats.cohort_counts(_full(spark, src_dir), "is_multi_platform", "is_high_rating")


def cohort_means(spark: SparkSession, src_dir: str) -> DataFrame:
    return reports.cohort_means(_full(spark, src_dir), "is_multiplayer", "avg_playtime_hours")


def contingency_table(spark: SparkSession, src_dir: str) -> DataFrame:
    return reports.contingency_table(_full(spark, src_dir), [("main_genre", "main_genre"), ("esrb", "esrb_rating_list")])


def box_summary(spark: SparkSession, src_dir: str) -> DataFrame:
    full = _full(spark, src_dir)
    rating = full.select(F.when(F.col("store_steam") == 1, "steam").otherwise("non_steam").alias("grp"), F.col("user_rating").alias("v"))
    play = full.select(F.when(F.col("is_multiplayer") == 1, "multiplayer").otherwise("solo").alias("grp"), F.col("avg_playtime_hours").alias("v"))
    a = stats.box_summary(rating, "grp", "v", ["steam", "non_steam"]).withColumn("plot", F.lit("rating"))
    b = stats.box_summary(play, "grp", "v", ["solo", "multiplayer"]).withColumn("plot", F.lit("playtime"))
    cols = ["plot", "grp", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers"]
    return a.select(*cols).unionByName(b.select(*cols))


def scatter_density(spark: SparkSession, src_dir: str) -> DataFrame:
    return reports.scatter_density(_full(spark, src_dir))


def split_list_to_rows(spark: SparkSession, src_dir: str) -> DataFrame:
    return reports.split_list_to_rows(cat.catalog(spark, src_dir), [("genres", "genres_list"), ("platforms", "platforms_list"), ("stores", "store_list")])


# ---------------------------------------------------------------- hypothesis tests


def welch_t_test(spark: SparkSession, src_dir: str) -> DataFrame:
    return stats.welch_t_test(_full(spark, src_dir), "store_steam", "user_rating", 1)


def proportion_z_test(spark: SparkSession, src_dir: str) -> DataFrame:
    return stats.proportion_z_test(_full(spark, src_dir), "is_multi_platform", "is_high_rating")


def chi_square_genre(spark: SparkSession, src_dir: str) -> DataFrame:
    return stats.chi_square_test(_full(spark, src_dir), "main_genre", "is_high_rating")


def chi_square_esrb(spark: SparkSession, src_dir: str) -> DataFrame:
    return stats.chi_square_test(_full(spark, src_dir), "esrb_rating_list", "is_high_rating")


def spearman_test(spark: SparkSession, src_dir: str) -> DataFrame:
    return stats.spearman_test(_full(spark, src_dir), "platforms_count", "user_rating")


def mann_whitney_test(spark: SparkSession, src_dir: str) -> DataFrame:
    return stats.mann_whitney_test(_full(spark, src_dir), "is_multiplayer", "avg_playtime_hours", 1)


def hypothesis_report(spark: SparkSession, src_dir: str) -> DataFrame:
    def row(name: str, df: DataFrame, stat: str, direction=None) -> DataFrame:
        d = direction if direction is not None else F.lit(None).cast("string")
        return df.select(
            F.lit(name).alias("test"), F.col(stat).cast("double").alias("statistic"), F.col("p_value").cast("double"),
            stats.verdict(F.col("p_value")).alias("reject"), d.alias("direction"),
        )

    t_dir = F.when(F.col("t") > 0, F.lit("steam_higher")).when(F.col("t") < 0, F.lit("steam_lower"))
    parts = [
        row("welch_t_test", welch_t_test(spark, src_dir), "t", t_dir),
        row("proportion_z_test", proportion_z_test(spark, src_dir), "z"),
        row("chi_square_genre", chi_square_genre(spark, src_dir), "chi2"),
        row("chi_square_esrb", chi_square_esrb(spark, src_dir), "chi2"),
        row("spearman_test", spearman_test(spark, src_dir), "rho"),
        row("mann_whitney_test", mann_whitney_test(spark, src_dir), "u"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- warehouse


_DIMENSIONS = {
    "genres": ("genres_list", "genre_id", "genre_name"),
    "platforms": ("platforms_list", "platform_id", "platform_name"),
    "stores": ("store_list", "store_id", "store_name"),
}
_BRIDGES = {"game_genres": "genres", "game_platforms": "platforms", "game_stores": "stores"}


def sink_staging_table(spark: SparkSession, src_dir: str) -> DataFrame:
    """Nine catalog columns staged for the relational load, replacing the previous staging table."""
    path = work_path(spark, "warehouse", cat.input_key(src_dir), "games_raw")
    write_table(warehouse.staging_table(cat.catalog(spark, src_dir)), path)
    return spark.read.parquet(path)


def _wh_table(spark: SparkSession, src_dir: str, name: str) -> DataFrame:
    key = cat.input_key(src_dir)
    if name == "games":
        return stored_table(spark, key, "wh_games", lambda: warehouse.games_table(sink_staging_table(spark, src_dir)))
    if name in _DIMENSIONS:
        list_col, id_col, name_col = _DIMENSIONS[name]
        return stored_table(spark, key, f"wh_{name}", lambda: warehouse.dimension(cat.catalog(spark, src_dir), list_col, id_col, name_col))
    dim = _BRIDGES[name]
    list_col, id_col, name_col = _DIMENSIONS[dim]
    return stored_table(
        spark, key, f"wh_{name}",
        lambda: warehouse.bridge(cat.catalog(spark, src_dir), _wh_table(spark, src_dir, "games"), _wh_table(spark, src_dir, dim), list_col, id_col, name_col),
    )


def games_table(spark: SparkSession, src_dir: str) -> DataFrame:
    return _wh_table(spark, src_dir, "games")


def genre_dimension(spark: SparkSession, src_dir: str) -> DataFrame:
    return _wh_table(spark, src_dir, "genres")


def platform_dimension(spark: SparkSession, src_dir: str) -> DataFrame:
    return _wh_table(spark, src_dir, "platforms")


def store_dimension(spark: SparkSession, src_dir: str) -> DataFrame:
    return _wh_table(spark, src_dir, "stores")


def bridge_genres(spark: SparkSession, src_dir: str) -> DataFrame:
    return _wh_table(spark, src_dir, "game_genres")


def bridge_platforms(spark: SparkSession, src_dir: str) -> DataFrame:
    return _wh_table(spark, src_dir, "game_platforms")


def bridge_stores(spark: SparkSession, src_dir: str) -> DataFrame:
    return _wh_table(spark, src_dir, "game_stores")


def build_warehouse(spark: SparkSession, src_dir: str) -> DataFrame:
    """Stage, number and link all seven tables; returns one row per table with its row count."""
    names = ["games", *_DIMENSIONS, *_BRIDGES]
    return reports.row_counts({n: _wh_table(spark, src_dir, n) for n in names})


def constraint_audit(spark: SparkSession, src_dir: str) -> DataFrame:
    t = {n: _wh_table(spark, src_dir, n) for n in ["games", *_DIMENSIONS, *_BRIDGES]}
    dims = {
        "genres": (t["genres"], "genre_id", "genre_name", True),
        "platforms": (t["platforms"], "platform_id", "platform_name", False),
        "stores": (t["stores"], "store_id", "store_name", False),
    }
    bridges = {
        "game_genres": (t["game_genres"], "genres", "genre_id"),
        "game_platforms": (t["game_platforms"], "platforms", "platform_id"),
        "game_stores": (t["game_stores"], "stores", "store_id"),
    }
    return warehouse.constraint_audit(t["games"], dims, bridges)


def genre_ratings(spark: SparkSession, src_dir: str) -> DataFrame:
    return warehouse.genre_ratings(games_table(spark, src_dir), bridge_genres(spark, src_dir), genre_dimension(spark, src_dir))


def store_game_counts(spark: SparkSession, src_dir: str) -> DataFrame:
    return warehouse.store_game_counts(bridge_stores(spark, src_dir), store_dimension(spark, src_dir))


def lookup_game(spark: SparkSession, src_dir: str, rawg_id: int = 41227) -> DataFrame:
    return warehouse.lookup_game(games_table(spark, src_dir), rawg_id)


def page_games(spark: SparkSession, src_dir: str, limit: int = 10, offset: int = 0) -> DataFrame:
    return warehouse.page_games(games_table(spark, src_dir), limit, offset)


def preview_rows(spark: SparkSession, src_dir: str) -> DataFrame:
    return warehouse.preview_rows(games_table(spark, src_dir), 10)


# ---------------------------------------------------------------- sketches


def approx_distinct_games_per_store(spark: SparkSession, src_dir: str) -> DataFrame:
    from ludica.operators.sketches import approx_distinct_per_item

    return approx_distinct_per_item(cat.catalog(spark, src_dir), "store_list", "store_name", "approx_games")


def approx_tag_counts(spark: SparkSession, src_dir: str) -> DataFrame:
    from ludica.operators.sketches import approx_distinct_per_item

    return approx_distinct_per_item(cat.catalog(spark, src_dir), "tags_list", "tag", "approx_games", rsd=0.005)


def approx_playtime_quantiles(spark: SparkSession, src_dir: str) -> DataFrame:
    from ludica.operators.sketches import approx_quartiles

    return approx_quartiles(_full(spark, src_dir), "is_multiplayer", "avg_playtime_hours", cohorts=(0, 1))


# ---------------------------------------------------------------- relational catalog


TABLE_COLUMNS = {
    "games": "game_id bigint, rawg_id bigint, game_name string, release_date date, user_rating double, ratings_count bigint, avg_playtime_hours double",
    "platforms": "platform_id bigint, platform_name string",
    "genres": "genre_id bigint, genre_name string",
    "stores": "store_id bigint, store_name string",
    "game_platforms": "game_id bigint, platform_id bigint",
    "game_genres": "game_id bigint, genre_id bigint",
    "game_stores": "game_id bigint, store_id bigint",
}


def register_warehouse(spark: SparkSession, src_dir: str, database: str | None = None) -> str:
    """Create the seven typed tables in a database and load them; returns the database's name.

    Tables of an earlier run are replaced by new ones in a new folder; the old files stay. Tables whose files the
    database itself manages aren't from here, and raise ValueError.
    """
    database = database or f"games_{cat.input_key(src_dir)}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    if managed := [t.name for t in spark.catalog.listTables(database) if t.name in TABLE_COLUMNS and t.tableType == "MANAGED"]:
        raise ValueError(f"{database} has tables of its own: {managed}")
    folder = work_path(spark, "databases", database, uuid.uuid4().hex)
    for name, columns in TABLE_COLUMNS.items():
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        spark.sql(f"CREATE TABLE {database}.{name} ({columns}) USING parquet LOCATION '{folder}/{name}'")
        _wh_table(spark, src_dir, name).select(*[c.split()[0] for c in columns.split(", ")]).write.insertInto(f"{database}.{name}")
    return database


def create_schema(spark: SparkSession, src_dir: str) -> DataFrame:
    """Create and load the relational tables, then report the type, rows and nulls of each column as read back."""
    database = register_warehouse(spark, src_dir)
    return reduce(DataFrame.unionByName, [reports.column_report(spark.table(f"{database}.{name}"), name) for name in TABLE_COLUMNS])


# ---------------------------------------------------------------- studios


_STUDIO_LISTS = {"developer": "developers", "publisher": "publishers"}


def studio_dimension(spark: SparkSession, src_dir: str, role: str) -> DataFrame:
    """Stored studios of one role, ``developer`` or ``publisher``, numbered like genres."""
    build = lambda: warehouse.dimension(cat.catalog(spark, src_dir), _STUDIO_LISTS[role], "studio_id", "studio_name")
    return stored_table(spark, cat.input_key(src_dir), f"wh_{role}s", build)


def studio_game_counts(spark: SparkSession, src_dir: str) -> DataFrame:
    """Games per developer and per publisher, through studio dimensions and bridges.

    Studio labels are numbered and linked like genres (case- and accent-insensitive,
    every list item), then distinct games are counted per label, largest first.
    """
    games = _wh_table(spark, src_dir, "games")
    parts = []
    for role, list_col in _STUDIO_LISTS.items():
        dim = studio_dimension(spark, src_dir, role)
        link = warehouse.bridge(cat.catalog(spark, src_dir), games, dim, list_col, "studio_id", "studio_name")
        counts = link.groupBy("studio_name").agg(F.count_distinct("game_id").alias("nb_games"))
        parts.append(counts.select(F.lit(role).alias("role"), "studio_name", "nb_games"))
    return parts[0].unionByName(parts[1]).orderBy("role", F.desc("nb_games"), F.col("studio_name").cast("binary"))

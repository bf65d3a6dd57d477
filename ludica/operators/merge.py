"""Joining the list feed with the details feed into the catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludica.functions.text import strip_all, empty_strings
from ludica.operators.cleaning import parse_date

CATALOG_COLUMNS = (
    "rawg_id",
    "game_name",
    "release_date",
    "user_rating",
    "ratings_count",
    "metacritic_score",
    "avg_playtime_hours",
    "genres_list",
    "platforms_list",
    "store_list",
    "tags_list",
    "esrb_rating_list",
    "developers",
    "publishers",
    "suggestions_count",
)



def _missing_text(c: Column) -> Column:
    return c.isNull() | (c == "")


def _fill_list(list_col: Column, detail_col: Column) -> Column:
    return F.when(F.size(F.coalesce(list_col, empty_strings())) > 0, list_col).otherwise(F.coalesce(detail_col, list_col, empty_strings()))


def merge_catalog(listed: DataFrame, details: DataFrame, fill_columns: tuple[str, ...] | None = None) -> DataFrame:
    """Listed games left-joined to details on ``rawg_id``; list values win.

    Games without release text or without a store are dropped first. A null or
    empty list value (name, release date, genres, platforms, tags, age rating) is
    filled from the details of the same game and the list counts are recomputed;
    developers, publishers and the suggestion count come from details. Columns of
    ``listed`` beyond the catalog's pass through. ``fill_columns`` limits back-filling
    to the named catalog columns.
    """
    fill = set(fill_columns) if fill_columns is not None else {
        "game_name", "release_date", "genres_list", "platforms_list", "tags_list", "esrb_rating_list"
    }
    kept = listed.filter(F.col("released").isNotNull() & F.col("store_list").isNotNull())
    d = details.select(
        "rawg_id",
        F.col("name").alias("_d_name"),
        parse_date(F.col("released")).alias("_d_release_date"),
        F.col("genres").alias("_d_genres"),
        F.col("platforms").alias("_d_platforms"),
        strip_all(F.col("tags")).alias("_d_tags"),
        F.col("esrb_rating").alias("_d_esrb"),
        F.col("developers").alias("_d_developers"),
        F.col("publishers").alias("_d_publishers"),
        F.col("suggestions_count").alias("_d_suggestions"),
    )
    j = kept.drop("suggestions_count", "developers", "publishers").join(d, "rawg_id", "left")

    def pick(name: str, filled: Column) -> Column:
        return filled if name in fill else F.col(name)

    out = j.withColumns(
        {
            "game_name": pick("game_name", F.when(_missing_text(F.col("game_name")), F.col("_d_name")).otherwise(F.col("game_name"))),
            "release_date": pick("release_date", F.coalesce(F.col("release_date"), F.col("_d_release_date"))),
            "genres_list": pick("genres_list", _fill_list(F.col("genres_list"), F.col("_d_genres"))),
            "platforms_list": pick("platforms_list", _fill_list(F.col("platforms_list"), F.col("_d_platforms"))),
            "tags_list": pick("tags_list", _fill_list(F.col("tags_list"), F.col("_d_tags"))),
            "esrb_rating_list": pick(
                "esrb_rating_list",
                F.when(_missing_text(F.col("esrb_rating_list")), F.col("_d_esrb")).otherwise(F.col("esrb_rating_list")),
            ),
            "developers": F.coalesce(F.col("_d_developers"), empty_strings()),
            "publishers": F.coalesce(F.col("_d_publishers"), empty_strings()),
            "suggestions_count": F.col("_d_suggestions").cast("bigint"),
        }
    )
    out = out.withColumns(
        {
            "genres_count": F.size("genres_list").cast("int"),
            "platforms_count": F.size("platforms_list").cast("int"),
            "tags_count": F.size("tags_list").cast("int"),
        }
    )
    return out.drop(*[c for c in out.columns if c.startswith("_d_")])

"""Nested-field cleaning: typed lists and counters become flat catalog columns.

Every function takes and returns a DataFrame and names its columns by argument,
so it applies to any feed with the same nesting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludica.functions import pyliteral as pl
from ludica.functions.numeric import round_half_even
from ludica.functions.text import strip_all

RATING_TITLES = ("exceptional", "recommended", "meh", "skip")
STATUS_KEYS = ("yet", "owned", "beaten", "toplay", "dropped", "playing")

RATING_ELEMENT = "struct<title:string,count:bigint,percent:double>"
TAG_ELEMENT = "struct<name:string>"
STATUS_RECORD = T.StructType([T.StructField(k, T.LongType()) for k in STATUS_KEYS])


def type_nested(df: DataFrame) -> DataFrame:
    """Typed nested values from the raw-record layout (element texts and record texts).

    Adds ``ratings`` (records), ``tags_records``, ``status`` (counter record),
    the name lists ``platforms_names``, ``genres_names``, ``stores_names``,
    ``tags_names`` and the scalar ``esrb_name``; drops the raw columns.
    """
    typed = df.select(
        "*",
        pl.parse_elements(F.col("ratings_elems"), RATING_ELEMENT).alias("ratings"),
        pl.parse_elements(F.col("tags_elems"), TAG_ELEMENT).alias("tags_records"),
        F.from_json(F.col("status_text"), STATUS_RECORD, pl.LENIENT_JSON).alias("status"),
        pl.element_names(F.col("platforms_elems"), ("platform", "name")).alias("platforms_names"),
        pl.element_names(F.col("genres_elems")).alias("genres_names"),
        pl.element_names(F.col("stores_elems"), ("store", "name"), fallback=("name",)).alias("stores_names"),
        pl.element_names(F.col("tags_elems")).alias("tags_names"),
        F.from_json(F.col("esrb_text"), "struct<name:string>", pl.LENIENT_JSON).getField("name").alias("esrb_name"),
    )
    return typed.drop("ratings_elems", "tags_elems", "status_text", "platforms_elems", "genres_elems", "stores_elems", "esrb_text")


def _last_with_title(ratings: Column, title: str) -> Column:
    return F.try_element_at(F.filter(ratings, lambda r: F.lower(r.getField("title")) == title), F.lit(-1))


def expand_ratings(df: DataFrame, ratings_col: str = "ratings") -> DataFrame:
    """Counts and percents per vote title, positive and negative shares, total, main category.

    The last element of a repeated title wins; unknown titles are ignored; a missing
    title gives 0. The main category is the title with the highest percent, ties in
    the fixed title order, and null when no percent is above 0.
    """
    ratings = F.coalesce(F.col(ratings_col), F.array().cast(f"array<{RATING_ELEMENT}>"))
    cols: dict[str, Column] = {}
    for t in RATING_TITLES:
        rec = _last_with_title(ratings, t)
        cols[f"{t}_percent"] = F.coalesce(rec.getField("percent"), F.lit(0.0)).cast("double")
        cols[f"{t}_count"] = F.coalesce(rec.getField("count"), F.lit(0)).cast("bigint")
    out = df.withColumns(cols)
    p = {t: F.col(f"{t}_percent") for t in RATING_TITLES}
    top = F.greatest(*p.values())
    main = F.when(top <= 0, F.lit(None).cast("string"))
    for t in RATING_TITLES:
        main = main.when(p[t] == top, F.lit(t))
    return out.withColumns(
        {
            "rating_positive_ratio": round_half_even(p["exceptional"] + p["recommended"], 2),
            "rating_negative_ratio": round_half_even(p["meh"] + p["skip"], 2),
            "rating_total_votes": sum((F.col(f"{t}_count") for t in RATING_TITLES), F.lit(0)).cast("bigint"),
            "rating_main_category": main,
        }
    )


def expand_status(df: DataFrame, status_col: str = "status", prefix: str = "status_") -> DataFrame:
    """Six status counts (missing, null or unreadable gives 0) and their total."""
    counts = {f"{prefix}{k}": F.coalesce(F.col(status_col).getField(k), F.lit(0)).cast("bigint") for k in STATUS_KEYS}
    out = df.withColumns(counts)
    return out.withColumn(f"{prefix}total", sum((F.col(c) for c in counts), F.lit(0)).cast("bigint"))


def status_ratios(df: DataFrame, prefix: str = "status_") -> DataFrame:
    """Engaged, completion, abandon and plan-to-play shares of the status total, 2 decimals."""
    total = F.col(f"{prefix}total")

    def ratio(num: Column) -> Column:
        return F.when(total > 0, round_half_even(num / total, 2)).otherwise(F.lit(0.0))

    return df.withColumns(
        {
            f"{prefix}engaged_ratio": ratio(F.col(f"{prefix}beaten") + F.col(f"{prefix}playing")),
            f"{prefix}completion_ratio": ratio(F.col(f"{prefix}beaten")),
            f"{prefix}abandon_ratio": ratio(F.col(f"{prefix}dropped")),
            f"{prefix}plan_to_play_ratio": ratio(F.col(f"{prefix}toplay")),
        }
    )


def _names_or_empty(col: str) -> Column:
    return F.coalesce(F.col(col), F.array().cast("array<string>"))


def extract_platforms(df: DataFrame, names_col: str = "platforms_names") -> DataFrame:
    lst = _names_or_empty(names_col)
    return df.withColumns({"platforms_list": lst, "platforms_count": F.size(lst).cast("int")})


def extract_genres(df: DataFrame, names_col: str = "genres_names") -> DataFrame:
    lst = _names_or_empty(names_col)
    return df.withColumns({"genres_list": lst, "genres_count": F.size(lst).cast("int")})


def extract_stores(df: DataFrame, names_col: str = "stores_names") -> DataFrame:
    """Store names; a game without any gets a null list and count 0."""
    lst = F.when(F.size(_names_or_empty(names_col)) > 0, F.col(names_col))
    return df.withColumns({"store_list": lst, "store_count": F.coalesce(F.size(lst), F.lit(0)).cast("int")})


def extract_tags(df: DataFrame, names_col: str = "tags_names") -> DataFrame:
    """Tag names stripped of surrounding white space; empty ones dropped, repeats kept."""
    lst = strip_all(_names_or_empty(names_col))
    return df.withColumns({"tags_list": lst, "tags_count": F.size(lst).cast("int")})


def extract_esrb(df: DataFrame, name_col: str = "esrb_name") -> DataFrame:
    return df.withColumn("esrb_rating_list", F.col(name_col))


def parse_date(col: Column) -> Column:
    """``YYYY-MM-DD`` text as a date; impossible or malformed text gives null."""
    return F.when(col.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(col, "yyyy-MM-dd"))


def parse_timestamp_ntz(col: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` text as a timestamp without time zone; otherwise null."""
    ok = col.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$")
    return F.when(ok, col.try_cast("timestamp_ntz"))


def normalize_dates(df: DataFrame, released_col: str = "released", updated_col: str = "updated") -> DataFrame:
    return df.withColumns({"release_date": parse_date(F.col(released_col)), "last_updated": parse_timestamp_ntz(F.col(updated_col))})


def drop_missing(df: DataFrame, released_col: str = "released", store_col: str = "store_list") -> DataFrame:
    """Keep rows with release text and a non-null store list (an invalid date stays)."""
    return df.filter(F.col(released_col).isNotNull() & F.col(store_col).isNotNull())

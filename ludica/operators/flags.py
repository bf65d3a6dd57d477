"""0/1 indicators over catalog lists.

Fixed flags are single expressions over array columns. Discovered flags (one per
genre, store, tag or age rating) are in long form: every game meets every label found in
the catalog, which is the full table of zeros and ones, with any number of labels.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludica.functions.text import slug_key, empty_strings

# Platform families, matched case-insensitively on each platform name.
PLATFORM_FAMILIES = {
    "is_pc": r"\bpc\b",
    "is_playstation": r"playstation",
    "is_xbox": r"xbox",
    "is_nintendo": r"switch|wii|gamecube|nintendo|3ds",
    "is_mobile": r"ios|android",
}

# Tag keywords that suggest multiplayer play, matched as substrings of the lower-cased tag.
MULTIPLAYER_KEYWORDS = (
    "multiplayer", "online", "co-op", "co op", "coop", "fps", "cooperative", "mmo",
    "pvp", "pve", "crossplay", "lan", "battle-royale", "battle royale", "survival-multiplayer",
)

# Tag synonyms folded before the general rule.
TAG_SYNONYMS = {
    "cooperative": "co_op", "coop": "co_op", "co-op": "co_op",
    "singleplayer": "singleplayer", "single-player": "singleplayer",
    "multiplayer": "multiplayer", "multi-player": "multiplayer",
}

HIGH_RATING_THRESHOLD = 4.0



def _arr(col: str) -> Column:
    return F.coalesce(F.col(col), empty_strings())


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def platform_flags(df: DataFrame, platforms_col: str = "platforms_list") -> DataFrame:
    return df.withColumns(
        {name: _flag(F.exists(_arr(platforms_col), lambda p: F.lower(p).rlike(pat))) for name, pat in PLATFORM_FAMILIES.items()}
    )


def multi_platform_flag(df: DataFrame, platforms_col: str = "platforms_list") -> DataFrame:
    return df.withColumn("is_multi_platform", _flag(F.size(_arr(platforms_col)) > 1))


def high_rating_flag(df: DataFrame, rating_col: str = "user_rating", threshold: float = HIGH_RATING_THRESHOLD) -> DataFrame:
    r = F.col(rating_col)
    return df.withColumn("is_high_rating", _flag(r.isNotNull() & ~F.isnan(r) & (r >= threshold)))


def multiplayer_pattern(keywords: Sequence[str] = MULTIPLAYER_KEYWORDS, whole_word: bool = False) -> str:
    alternation = "|".join(re.escape(k) for k in keywords)
    return rf"\b(?:{alternation})\b" if whole_word else alternation


def multiplayer_flag(df: DataFrame, tags_col: str = "tags_list", whole_word: bool = False) -> DataFrame:
    """``is_multiplayer``: some lower-cased tag contains a keyword (substrings count by default)."""
    pattern = multiplayer_pattern(whole_word=whole_word)
    return df.withColumn("is_multiplayer", _flag(F.exists(_arr(tags_col), lambda t: F.lower(t).rlike(pattern))))


def main_genre(df: DataFrame, genres_col: str = "genres_list", unknown: str = "Unknown") -> DataFrame:
    return df.withColumn("main_genre", F.coalesce(F.try_element_at(F.col(genres_col), F.lit(1)), F.lit(unknown)))


def genre_column_name(name: Column) -> Column:
    """``is_`` plus the genre lower-cased with spaces as underscores."""
    return F.concat(F.lit("is_"), F.regexp_replace(F.lower(name), " ", "_"))


def store_key(name: Column) -> Column:
    """Indicator name of a store: console stores fold to one key, others are slugged."""
    lowered = F.lower(name)
    return (
        F.when(lowered.contains("xbox"), F.lit("xbox_store"))
        .when(lowered.contains("playstation"), F.lit("playstation_store"))
        .otherwise(slug_key(name))
    )


def tag_key(name: Column) -> Column:
    """Indicator name of a tag: common synonyms folded, otherwise slugged."""
    lowered = F.lower(name)
    expr = None
    for raw, key in TAG_SYNONYMS.items():
        expr = (expr if expr is not None else F).when(lowered == raw, F.lit(key))
    return expr.otherwise(slug_key(name))


def encode_flags(df: DataFrame, items: Column, keyer: Callable[[Column], Column], prefix: str, vocabulary: Sequence[str] | None, id_cols: Sequence[str], keep_empty: bool = False) -> DataFrame:
    """Long indicators: one row per input row and column, flag 1 when some item maps to its key.

    The columns are the keys of all items, or those of ``vocabulary``; they stay a table, however
    many there are. An item that slugs to the empty key has a column only with ``keep_empty``.
    """
    keyed = df.select(*id_cols, F.array_distinct(F.transform(F.coalesce(items, empty_strings()), keyer)).alias("_keys"))
    if vocabulary is None:
        found = df.select(F.explode(items).alias("item")).filter(F.col("item").isNotNull())
        found = found if keep_empty else found.filter(F.col("item") != "")
        columns = found.select(keyer(F.col("item")).alias("_key")).distinct()
    else:
        columns = df.sparkSession.createDataFrame([(k,) for k in vocabulary], "_key string")
    # every game has a row for every column, so the result is the full product by definition
    pairs = keyed.crossJoin(columns)
    return pairs.select(*id_cols, F.concat(F.lit(prefix), "_key").alias("flag_column"), _flag(F.array_contains("_keys", F.col("_key"))).alias("flag"))


def genre_flags(df: DataFrame, genres_col: str = "genres_list", vocabulary: Sequence[str] | None = None, id_cols: Sequence[str] = ("rawg_id",)) -> DataFrame:
    """One flag per discovered genre column name; exact membership, so RPG never marks Action RPG."""
    return encode_flags(df, _arr(genres_col), genre_column_name, "", vocabulary, id_cols)


def store_flags(df: DataFrame, stores_col: str = "store_list", vocabulary: Sequence[str] | None = None, id_cols: Sequence[str] = ("rawg_id",)) -> DataFrame:
    return encode_flags(df, _arr(stores_col), store_key, "store_", vocabulary, id_cols)


def tag_flags(df: DataFrame, tags_col: str = "tags_list", vocabulary: Sequence[str] | None = None, id_cols: Sequence[str] = ("rawg_id",)) -> DataFrame:
    return encode_flags(df, _arr(tags_col), tag_key, "tag_", vocabulary, id_cols, keep_empty=True)


def esrb_flags(df: DataFrame, esrb_col: str = "esrb_rating_list", vocabulary: Sequence[str] | None = None, id_cols: Sequence[str] = ("rawg_id",)) -> DataFrame:
    items = F.when(F.col(esrb_col).isNotNull(), F.array(F.col(esrb_col))).otherwise(empty_strings())
    return encode_flags(df, items, tag_key, "esrb_", vocabulary, id_cols, keep_empty=True)


def has_store_key(stores_col: str, key: str) -> Column:
    """1 when some store of the list normalizes to ``key`` (``steam`` gives the Steam flag)."""
    return _flag(F.exists(_arr(stores_col), lambda s: store_key(s) == key))

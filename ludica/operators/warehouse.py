"""Normalizing the catalog into a games table, label dimensions and bridges.

Surrogate keys are exact ranks computed per value-range bucket (``ranks``), so
numbering never funnels the table through one task and a rerun over the same
input gives the same numbers. Labels are matched under a case- and
accent-insensitive collation; bridges unnest the lists and equi-join the
dimension, never a substring or nested-loop join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludica.functions.text import strip_ws
from ludica.operators.ranks import surrogate_ids

LABEL_COLLATION = "UNICODE_CI_AI"

STAGING_COLUMNS = ("rawg_id", "game_name", "release_date", "user_rating", "ratings_count", "avg_playtime_hours")
GAMES_COLUMNS = ("game_id", *STAGING_COLUMNS)


def staging_table(catalog: DataFrame, lists=("genres_list", "platforms_list", "store_list"), sep: str = ", ") -> DataFrame:
    """Nine catalog columns; lists joined into text (empty list gives empty text, null stays null)."""
    return catalog.select(*STAGING_COLUMNS, *[F.array_join(F.col(c), sep).alias(c) for c in lists])


def games_table(staging: DataFrame) -> DataFrame:
    """Staged games with ``game_id`` 1..n, stable across reruns over the same input."""
    numbered = surrogate_ids(staging.select(*STAGING_COLUMNS), "rawg_id", "game_id")
    return numbered.select(*GAMES_COLUMNS)


def label_key(col) -> F.Column:
    return F.collate(strip_ws(col), LABEL_COLLATION)


def list_items(catalog: DataFrame, list_col: str, max_items: int | None = None) -> DataFrame:
    """``rawg_id`` and ``label`` of every filled item of a list column, without surrounding white space."""
    arr = F.coalesce(F.col(list_col), F.array().cast("array<string>"))
    if max_items:
        arr = F.slice(arr, 1, max_items)
    items = catalog.select("rawg_id", F.explode(arr).alias("item")).select("rawg_id", strip_ws(F.col("item")).alias("label"))
    return items.filter(F.col("label").isNotNull() & (F.col("label") != ""))


def dimension(catalog: DataFrame, list_col: str, id_col: str, name_col: str, max_items: int | None = None) -> DataFrame:
    """Distinct labels under the collation, each shown by its smallest spelling, numbered 1..n."""
    items = list_items(catalog, list_col, max_items)
    labels = items.groupBy(F.collate(F.col("label"), LABEL_COLLATION).alias("_key")).agg(
        F.min(F.col("label").cast("binary")).alias("_bin")
    )
    labels = labels.select(F.col("_bin").cast("string").alias(name_col))
    return surrogate_ids(labels, name_col, id_col).select(id_col, name_col)


def bridge(catalog: DataFrame, games: DataFrame, dim: DataFrame, list_col: str, id_col: str, name_col: str, max_items: int | None = None) -> DataFrame:
    """Distinct (game, label) pairs of every list item, resolved to both surrogate keys."""
    items = list_items(catalog, list_col, max_items).select("rawg_id", label_key(F.col("label")).alias("_key"))
    dim_keyed = dim.select(id_col, name_col, label_key(F.col(name_col)).alias("_key"))
    pairs = items.join(dim_keyed, "_key").select("rawg_id", id_col, name_col).distinct()
    linked = pairs.join(games.select("game_id", "rawg_id"), "rawg_id")
    return linked.select("game_id", id_col, "rawg_id", name_col)


def constraint_audit(games: DataFrame, dims: dict[str, tuple[DataFrame, str, str, bool]], bridges: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Violations per declared rule.

    ``dims`` maps a table name to (table, id column, name column, name unique?);
    ``bridges`` maps a bridge name to (table, dimension table name, dimension id column).
    A repeated key counts each surplus row once.
    """

    def surplus(df: DataFrame, cols: list[str]) -> DataFrame:
        nulls = df.filter(" OR ".join(f"`{c}` IS NULL" for c in cols)).agg(F.count("*").alias("v"))
        reps = df.dropna(subset=cols).groupBy(*cols).count().agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("v"))
        return nulls.unionByName(reps).agg(F.sum("v").alias("v"))

    def rule(name: str, counted: DataFrame) -> DataFrame:
        return counted.select(F.lit(name).alias("rule"), F.col("v").cast("bigint").alias("n_violations"))

    parts = [
        rule("games_pk", surplus(games, ["game_id"])),
        rule("games_rawg_not_null", games.agg(F.count_if(F.col("rawg_id").isNull()).alias("v"))),
    ]
    dim_tables = {}
    for name, (table, id_col, name_col, unique) in dims.items():
        dim_tables[name] = (table, id_col)
        parts.append(rule(f"{name}_pk", surplus(table, [id_col])))
        if unique:
            named = table.filter(F.col(name_col).isNotNull()).groupBy(name_col).count()
            parts.append(rule(f"{name}_name_unique", named.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("v"))))
        else:
            parts.append(rule(f"{name}_name_not_null", table.agg(F.count_if(F.col(name_col).isNull()).alias("v"))))
    for name, (table, dim_name, dim_id) in bridges.items():
        parts.append(rule(f"{name}_pk", surplus(table, ["game_id", dim_id])))
        orphans_g = table.join(games.select("game_id"), "game_id", "left_anti").agg(F.count("*").alias("v"))
        parts.append(rule(f"{name}_fk_game", orphans_g))
        dim_table, _ = dim_tables[dim_name]
        orphans_d = table.join(dim_table.select(dim_id), dim_id, "left_anti").agg(F.count("*").alias("v"))
        parts.append(rule(f"{name}_fk_dim", orphans_d))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def genre_ratings(games: DataFrame, game_genres: DataFrame, genres: DataFrame, min_games: int = 20) -> DataFrame:
    """Mean rating (2 decimals, half away from zero) and rated games per genre, best first."""
    rated = games.filter(F.col("user_rating").isNotNull() & ~F.isnan("user_rating")).select("game_id", "user_rating")
    linked = game_genres.select("game_id", "genre_id").distinct().join(rated, "game_id").join(genres.select("genre_id", "genre_name"), "genre_id")
    agg = linked.groupBy("genre_name").agg(F.avg("user_rating").alias("_avg"), F.count_distinct("game_id").alias("nb_games"))
    out = agg.filter(F.col("nb_games") >= min_games).select("genre_name", F.round("_avg", 2).alias("avg_rating"), "nb_games")
    return out.orderBy(F.desc("avg_rating"), F.col("genre_name").cast("binary"))


def store_game_counts(game_stores: DataFrame, stores: DataFrame) -> DataFrame:
    linked = game_stores.select("game_id", "store_id").join(stores.select("store_id", "store_name"), "store_id")
    agg = linked.groupBy("store_name").agg(F.count_distinct("game_id").alias("nb_games"))
    return agg.orderBy(F.desc("nb_games"), F.col("store_name").cast("binary"))


def page_games(games: DataFrame, limit: int = 10, offset: int = 0) -> DataFrame:
    """One page in ``game_id`` order (a top-k with an offset)."""
    ordered = games.select("game_id", "rawg_id", "game_name", "user_rating", "ratings_count").orderBy("game_id")
    return ordered.offset(offset).limit(limit) if offset else ordered.limit(limit)


def lookup_game(games: DataFrame, rawg_id: int) -> DataFrame:
    return games.filter(F.col("rawg_id") == F.lit(rawg_id)).orderBy("game_id").limit(1)


def preview_rows(games: DataFrame, n: int = 10) -> DataFrame:
    total = games.agg(F.count("*").alias("n_total"))
    first = games.orderBy("game_id").limit(n)
    return _attach_total(first, total)


def _attach_total(first: DataFrame, total: DataFrame) -> DataFrame:
    """Attach a one-row scalar to a bounded preview through a constant key."""
    return first.withColumn("_k", F.lit(1)).join(F.broadcast(total.withColumn("_k", F.lit(1))), "_k").drop("_k")

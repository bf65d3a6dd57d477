"""Catalog reports: group counts, shares, rankings, profiles and audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludica.functions.text import strip_ws


def top_categories(df: DataFrame, col: str = "main_genre", n: int = 10) -> DataFrame:
    """The ``n`` most common values, ties by value in binary order, ranked 1..n (a top-k report)."""
    counts = df.groupBy(col).agg(F.count("*").alias("n_games"))
    top = counts.orderBy(F.desc("n_games"), F.col(col).cast("binary")).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n_games"), F.col(col).cast("binary"))).cast("int"))
    return ranked.select(col, "n_games", "rank")


def keep_top_categories(df: DataFrame, col: str = "main_genre", n: int = 10) -> DataFrame:
    """Rows whose ``col`` is among the ``n`` most common values (semi-join to an n-row table)."""
    top = top_categories(df, col, n).select(col)
    return df.join(F.broadcast(top), col, "left_semi")


def high_rating_share(df: DataFrame, top_genres: DataFrame, label_col: str = "is_high_rating") -> DataFrame:
    """Share of the label by platform reach, by top main genre and by age rating."""
    def share(d: DataFrame, grouping: str, key) -> DataFrame:
        return d.filter(key.isNotNull()).groupBy(key.cast("string").alias("group_value")).agg(
            F.count("*").alias("n_games"), F.avg(F.col(label_col).cast("double")).alias("share")
        ).select(F.lit(grouping).alias("grouping"), "group_value", "n_games", "share")

    by_genre = df.join(F.broadcast(top_genres.select("main_genre")), "main_genre", "left_semi")
    return (
        share(df, "multi_platform", F.col("is_multi_platform"))
        .unionByName(share(by_genre, "main_genre", F.col("main_genre")))
        .unionByName(share(df, "esrb", F.col("esrb_rating_list")))
    )


def cohort_means(df: DataFrame, cohort_col: str, value_col: str, cohorts=(1, 0)) -> DataFrame:
    v = F.col(value_col)
    aggs = []
    for c in cohorts:
        member = (F.col(cohort_col) == F.lit(c)) & v.isNotNull() & ~F.isnan(v)
        aggs += [F.count_if(member).alias(f"n{c}"), F.avg(F.when(member, v)).alias(f"m{c}")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).cast("int").alias(cohort_col), F.col(f"n{c}").alias("n_games"), F.col(f"m{c}").alias("mean_playtime")) for c in cohorts])
    return wide.select(F.explode(rows).alias("r")).select("r.*")


def contingency_table(df: DataFrame, tables: Sequence[tuple[str, str]], label_col: str = "is_high_rating") -> DataFrame:
    """Long counts of label 0 and 1 per row value, for each (table name, row column)."""
    parts = []
    for name, col in tables:
        keyed = df.filter(F.col(col).isNotNull())
        parts.append(
            keyed.groupBy(F.col(col).cast("string").alias("row_value")).agg(
                F.count_if(F.col(label_col) == 0).alias("n_0"), F.count_if(F.col(label_col) == 1).alias("n_1")
            ).select(F.lit(name).alias("table"), "row_value", "n_0", "n_1")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scatter_density(df: DataFrame, x_col: str = "platforms_count", y_col: str = "user_rating", width: float = 0.25, top: float = 5.0) -> DataFrame:
    """Counts per (x, y bin); the top value falls into the last bin."""
    y = F.col(y_col)
    binned = F.floor(y / F.lit(width)) * F.lit(width)
    binned = F.when(y >= F.lit(top), F.lit(top - width)).otherwise(binned)
    valid = df.filter(y.isNotNull() & ~F.isnan(y))
    return valid.groupBy(F.col(x_col).cast("int").alias(x_col), binned.cast("double").alias("rating_bin")).agg(F.count("*").alias("n_games"))


def first_score_by_name(df: DataFrame, name_col: str = "game_name", score_col: str = "metacritic_score", order: Sequence = ()) -> DataFrame:
    """First non-null score per exact name under ``order``; names without a score give no row."""
    valid = df.filter(F.col(name_col).isNotNull() & F.col(score_col).isNotNull() & ~F.isnan(F.col(score_col)))
    return valid.groupBy(name_col).agg(F.min_by(F.col(score_col), F.struct(*order)).alias(score_col))


def null_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Missing values per column (NaN counts as missing, an empty list does not) and row count."""
    types = dict(df.dtypes)

    def missing(c: str):
        col = F.col(c)
        if types[c] in ("double", "float"):
            return F.count_if(col.isNull() | F.isnan(col))
        return F.count_if(col.isNull())

    wide = df.agg(F.count("*").alias("_n"), *[missing(c).alias(c) for c in columns])
    long = wide.unpivot(["_n"], list(columns), "column_name", "n_null")
    return long.select("column_name", F.col("n_null").cast("bigint"), F.col("_n").cast("bigint").alias("n_rows"))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count("*").alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_audit(df: DataFrame, key: str, feed: str) -> DataFrame:
    """Rows, distinct keys and surplus rows (what a keep-first repair removes)."""
    agg = df.agg(F.count("*").alias("n_rows"), F.count_distinct(F.col(key)).alias("n_keys"))
    return agg.select(F.lit(feed).alias("feed"), "n_rows", "n_keys", (F.col("n_rows") - F.col("n_keys")).alias("n_surplus"))


def split_list_to_rows(df: DataFrame, lists: Sequence[tuple[str, str]], key: str = "rawg_id") -> DataFrame:
    """One row per list item: key, list name, 1-based position, stripped item (empty items left out)."""
    parts = []
    for name, col in lists:
        exploded = df.select(key, F.posexplode(F.col(col)).alias("_p", "_item"))
        parts.append(
            exploded.select(
                key,
                F.lit(name).alias("list_name"),
                (F.col("_p") + 1).cast("int").alias("position"),
                strip_ws(F.col("_item")).alias("item"),
            ).filter(F.col("item") != "")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_arrivals(fetches: DataFrame, batch_col: str = "batch_id", time_col: str = "fetched_at") -> DataFrame:
    """Per batch: rows, rows written before the latest time of all earlier batches, largest lag in seconds."""
    from ludica.operators.ranks import prior_max

    per_batch = fetches.groupBy(batch_col).agg(F.max(time_col).alias("_max"))
    marks = prior_max(per_batch, batch_col, "_max", "_mark").select(batch_col, "_mark")
    joined = fetches.join(marks, batch_col)
    lag = F.col("_mark").cast("double") - F.col(time_col).cast("double")
    late = F.col("_mark").isNotNull() & (F.col(time_col) < F.col("_mark"))
    return joined.groupBy(batch_col).agg(
        F.count("*").alias("n_rows"),
        F.count_if(late).alias("n_late"),
        F.coalesce(F.max(F.when(late, lag)), F.lit(0.0)).alias("max_lateness_s"),
    )


def column_report(table: DataFrame, name: str) -> DataFrame:
    """Place, type, rows and nulls of each column of a table, also of an empty one."""
    nulls = [F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(table.columns)]
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("column_no"), F.lit(t).alias("column_type"), F.col("n_rows"), F.col(f"n{i}").alias("n_nulls"))
        for i, (c, t) in enumerate(table.dtypes)
    ]
    return table.agg(F.count("*").alias("n_rows"), *nulls).select(F.lit(name).alias("table_name"), F.explode(F.array(*rows)).alias("c")).select("table_name", "c.*")

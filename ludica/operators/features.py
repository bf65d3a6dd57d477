"""Model-ready features, deterministic splits and training-set scaling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludica.operators.ranks import cumulative_counts

FEATURE_COLUMNS = (
    "to_be_announced",
    "avg_playtime_hours",
    "suggestions_count",
    "status_yet",
    "status_owned",
    "status_beaten",
    "status_toplay",
    "status_dropped",
    "status_playing",
    "status_total",
    "status_engaged_ratio",
    "status_completion_ratio",
    "status_abandon_ratio",
    "status_plan_to_play_ratio",
    "platforms_count",
    "genres_count",
    "store_count",
    "tags_count",
    "is_multiplayer",
    "release_year",
    "last_updated_year",
    "engagement_index",
    "log_playtime",
)

DEFAULT_SEED = 42


def feature_table(catalog: DataFrame, features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Key, numeric features as doubles (nulls become 0 after deriving) and the two labels.

    Rating-derived columns, the rating count, critic score, text and list columns are
    left out; the year, engagement and log-playtime features are derived here.
    """
    derived = catalog.withColumns(
        {
            "to_be_announced": F.when(F.col("to_be_announced"), 1.0).when(~F.col("to_be_announced"), 0.0),
            "release_year": F.year("release_date").cast("double"),
            "last_updated_year": F.year("last_updated").cast("double"),
            "engagement_index": (F.col("status_playing") + F.col("status_beaten") + F.col("status_owned")).cast("double")
            / (F.col("status_total") + F.lit(1)).cast("double"),
            "log_playtime": F.log1p(F.col("avg_playtime_hours")),
        }
    )
    cols = [F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")), F.lit(0.0)).alias(c) for c in features]
    return derived.select("rawg_id", *cols, F.col("user_rating").cast("double"), F.col("is_high_rating").cast("int"))


def unit_hash(key: str, seed: int) -> F.Column:
    """A uniform number in [0, 1) from the key and the seed, the same on every run and partitioning."""
    h = F.xxhash64(F.lit(seed), F.col(key))
    return F.pmod(h, F.lit(1 << 40)).cast("double") / F.lit(float(1 << 40))


def random_split(df: DataFrame, key: str = "rawg_id", test_share: float = 0.2, seed: int = DEFAULT_SEED) -> DataFrame:
    """``split`` = ``test`` when the key's seeded hash falls below the test share."""
    return df.withColumn("split", F.when(unit_hash(key, seed) < F.lit(test_share), F.lit("test")).otherwise(F.lit("train")))


def stratified_split(df: DataFrame, label: str, key: str = "rawg_id", test_share: float = 0.25, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per class, the keys with the smallest seeded hashes form the test side (share rounded to nearest)."""
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    cc = cumulative_counts(hashed.select(label, "_h"), "_h", [label])
    quota = F.floor(F.col("n_group") * F.lit(test_share) + F.lit(0.5))
    ranks = cc.select(label, "_h", F.when(F.col("cum") <= quota, F.lit("test")).otherwise(F.lit("train")).alias("split"))
    return hashed.join(ranks, [label, "_h"]).drop("_h")


def stratified_folds(df: DataFrame, label: str, folds: int, key: str = "rawg_id", seed: int = DEFAULT_SEED) -> DataFrame:
    """Adds ``fold``, 1 to ``folds``: within each class, rows take turns in the order of their seeded hashes."""
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.lit("fold"), F.col(key)))
    ranks = cumulative_counts(hashed.select(label, "_h"), "_h", [label]).select(label, "_h", ((F.col("cum") - 1) % folds + 1).cast("int").alias("fold"))
    return hashed.join(ranks, [label, "_h"]).drop("_h")


def standardize_stats(train: DataFrame, features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Per feature: training mean and population deviation (1 when it is 0)."""
    aggs = []
    for c in features:
        aggs += [F.avg(c).alias(f"m__{c}"), F.stddev_pop(c).alias(f"s__{c}")]
    wide = train.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.col(f"m__{c}").alias("mean"),
                F.when(F.coalesce(F.col(f"s__{c}"), F.lit(0.0)) == 0, F.lit(1.0)).otherwise(F.col(f"s__{c}")).alias("scale"),
            )
            for c in features
        ]
    )
    return wide.select(F.explode(rows).alias("r")).select("r.*")


def apply_standardize(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """Scale features with fitted (mean, scale) pairs."""
    return df.withColumns({c: (F.col(c) - F.lit(m)) / F.lit(s) for c, (m, s) in stats.items()})

"""Questions about labels: names inside other names, and totals over several kinds of labels."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludica.operators.warehouse import LABEL_COLLATION


def names_within(labels: DataFrame) -> DataFrame:
    """For each label the labels whose name occurs anywhere inside it: ``label``, ``within`` and ``is_whole``.

    Every stretch of a label is looked up among the labels by an equality join, ignoring case and accents,
    so that no label is compared with all others. ``labels`` holds each distinct label once.
    """
    keyed = F.collate(F.col("label"), LABEL_COLLATION)
    starts = labels.select("label", F.explode(F.sequence(F.lit(1), F.length("label"))).alias("start"))
    size = F.length("label")
    parts = starts.select("label", F.explode(F.transform(F.sequence(F.lit(1), size - F.col("start") + 1), lambda n: F.substring("label", F.col("start"), n))).alias("part"))
    parts = parts.select("label", F.collate(F.col("part"), LABEL_COLLATION).alias("_key"))
    found = parts.join(labels.select(F.col("label").alias("within"), keyed.alias("_key")), "_key")
    return found.select("label", "within", (F.collate(F.col("within"), LABEL_COLLATION) == keyed).alias("is_whole")).distinct()


def links_to_names_within(items: DataFrame, labels: DataFrame) -> DataFrame:
    """Each game linked to every label that occurs inside one of its items: ``rawg_id``, ``label``, ``is_own``.

    ``items`` has ``rawg_id`` and ``item``, ``labels`` each label once as ``label``.
    """
    within = names_within(labels).withColumn("_key", F.collate(F.col("label"), LABEL_COLLATION)).select("_key", "within", "is_whole")
    keyed = items.select("rawg_id", F.collate(F.col("item"), LABEL_COLLATION).alias("_key"))
    found = keyed.join(within, "_key").groupBy("rawg_id", "within").agg(F.max("is_whole").alias("is_own"))
    return found.select("rawg_id", F.col("within").alias("label"), "is_own")


def rating_totals(games: DataFrame, kinds: dict[str, DataFrame], scalars: Sequence[str] = ()) -> DataFrame:
    """Games and mean ``user_rating`` for every combination of labels, with all subtotals, in one pass.

    ``kinds`` maps a column name to distinct links (``rawg_id`` and that column); ``scalars`` are columns of ``games``. A null in a
    key column stands for all games, with or without such a label. Each game is dealt once to every
    combination that it belongs to, so plain counts, which combine before the shuffle, count it once.
    """
    lists = [links.groupBy("rawg_id").agg(F.collect_list(name).alias(name)) for name, links in kinds.items()]
    rated = F.when(~F.isnan("user_rating"), F.col("user_rating")).alias("user_rating")
    wide = reduce(lambda table, held: table.join(held, "rawg_id", "left"), lists, games.select("rawg_id", rated, *scalars))
    for name in (*kinds, *scalars):
        held = F.coalesce(F.col(name), F.array()) if name in kinds else F.array_compact(F.array(name))
        wide = wide.withColumn(name, F.explode(F.concat(held, F.array(F.lit(None)))))
    return wide.groupBy(*kinds, *scalars).agg(F.count("*").alias("n_games"), F.count("user_rating").alias("n_rated"), F.avg("user_rating").alias("mean_rating"))

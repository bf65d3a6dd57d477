"""Games alike in their labels, found without comparing all games."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludica.functions.text import strip_ws
from ludica.operators.ranks import with_ranges

#: Orders in which games are laid out, labels that decide a place, and neighbours looked at on either side.
ORDERS, PLACED_BY, REACH = 24, 6, 15


def label_set(*lists: str) -> Column:
    """Distinct hashes of all labels in some list columns, without surrounding white space and in lower case."""
    labels = F.concat(*(F.coalesce(F.col(c), F.array().cast("array<string>")) for c in lists))
    plain = F.transform(labels, lambda label: F.lower(strip_ws(label)))
    return F.array_distinct(F.transform(F.filter(plain, lambda label: label != ""), lambda label: F.xxhash64(label)))


def in_orders(games: DataFrame, orders: int = ORDERS) -> DataFrame:
    """Every game once in each of several orders, dealt into ranges; store the result before ``most_similar`` reads it.

    ``games`` has a unique ``rawg_id`` and its ``labels``. Each order ranks the labels at random and sorts games by their first
    ones, so the more labels two games share, the likelier they are neighbours in it. A label that
    most games have moves no game away from the others and fills no task by itself.
    """
    filled = games.where(F.size("labels") > 0).select("rawg_id", "labels", F.explode(F.sequence(F.lit(1), F.lit(orders))).alias("in_order"))
    place = F.slice(F.array_sort(F.transform("labels", lambda label: F.xxhash64(label, F.col("in_order")))), 1, PLACED_BY)
    return with_ranges(filled.withColumn("place", place), [F.col(c) for c in ("in_order", "place", "rawg_id")])


def most_similar(placed: DataFrame, most: int = 10, reach: int = REACH) -> DataFrame:
    """Up to ``most`` games for each game, by the share of labels that both have: ``rawg_id``, ``similar_rawg_id``, ``similarity``.

    Similarities are exact; a better game may be missed if it is nobody's neighbour in any order.
    """
    near = Window.partitionBy("range_no").orderBy("in_order", "place", "rawg_id").rowsBetween(-reach, reach)
    both = lambda other: F.size(F.array_intersect("labels", other["labels"]))
    share = lambda other: both(other) / (F.size("labels") + F.size(other["labels"]) - both(other))
    found = placed.withColumn("near", F.collect_list(F.struct("rawg_id", "labels")).over(near))
    scored = F.transform("near", lambda other: F.struct((-share(other)).alias("less"), other["rawg_id"].alias("id")))
    best = F.slice(F.array_sort(F.filter(scored, lambda s: (s["less"] < 0) & (s["id"] != F.col("rawg_id")))), 1, most)
    # at most this many for each order reach a game's row
    per_game = found.select("rawg_id", F.explode(best).alias("s")).groupBy("rawg_id").agg(F.slice(F.array_sort(F.collect_set("s")), 1, most).alias("s"))
    return per_game.select("rawg_id", F.explode("s").alias("s")).select("rawg_id", F.col("s.id").alias("similar_rawg_id"), (-F.col("s.less")).alias("similarity"))

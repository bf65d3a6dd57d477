"""What happened to each game over the detail crawl: retries before a success, changes between refreshes.

One game can hold a large share of the log. Its rows are narrowed and counted before
they are shuffled, and its history is cut into stretches of fetch ids, so no task has
to order all of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Fetch ids in one stretch of a game's history, which bounds the rows that one window sorts.
STRETCH = 500_000


def retry_report(outcomes: DataFrame) -> DataFrame:
    """Per requested game: failed requests before the first success, and the seconds they took.

    ``outcomes`` has one row per fetch. Without a success every request counts as failed,
    and the success and the duration are null.
    """
    first = outcomes.groupBy("rawg_id").agg(F.min(F.when(F.col("ok"), F.col("fetch_id"))).alias("first_ok_fetch_id"))
    until_first = outcomes.join(first, "rawg_id").where("first_ok_fetch_id IS NULL OR fetch_id <= first_ok_fetch_id")
    micros = F.unix_micros("fetched_at")
    is_first = F.col("fetch_id") == F.col("first_ok_fetch_id")
    return until_first.groupBy("rawg_id").agg(
        F.count_if(~F.coalesce(is_first, F.lit(False))).alias("n_failed_before"),
        F.min("first_ok_fetch_id").alias("first_ok_fetch_id"),
        ((F.max(F.when(is_first, micros)) - F.min(F.when(F.col("first_ok_fetch_id").isNotNull(), micros))) / 1e6).alias("retry_seconds"),
    )


def _digest(field: T.StructField) -> Column:
    """64-bit digest of a value; null, empty text and lists with null items all differ."""
    value = F.col(field.name)
    if isinstance(field.dataType, T.DoubleType):
        value = value + F.lit(0.0)  # negative zero equals zero
    return F.xxhash64(F.to_json(F.struct(value.alias("v"))))


def refresh_changes(refreshes: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """Per refresh of a game: its number, the refresh before it, and the fields that differ from that one.

    Every column besides the game id, the fetch id and the fetch time is compared, by digest.
    """
    fields = sorted((f for f in refreshes.schema if f.name not in ("rawg_id", "fetch_id", "fetched_at")), key=lambda f: f.name)
    digests = refreshes.select("rawg_id", "fetch_id", "fetched_at", F.array(*[_digest(f) for f in fields]).alias("state"))
    rows = digests.dropDuplicates(["fetch_id"]).withColumn("stretch", F.floor(F.col("fetch_id") / stretch))

    last = F.struct("fetch_id", "state")
    ends = rows.groupBy("rawg_id", "stretch").agg(F.count("*").alias("n"), F.max_by(last, "fetch_id").alias("last"))
    by_stretch = Window.partitionBy("rawg_id").orderBy("stretch")
    before = ends.select(
        "rawg_id", "stretch",
        (F.sum("n").over(by_stretch.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")).alias("n_before"),
        F.lag("last").over(by_stretch).alias("carried"),
    )
    within = Window.partitionBy("rawg_id", "stretch").orderBy("fetch_id")
    numbered = rows.select("*", F.row_number().over(within).alias("place"), F.lag(last).over(within).alias("previous"))
    both = numbered.join(before, ["rawg_id", "stretch"]).withColumn("previous", F.coalesce("previous", "carried"))
    changed = [F.when(F.col("state")[i] != F.col("previous.state")[i], F.lit(f.name)) for i, f in enumerate(fields)]
    return both.select(
        "fetch_id", "rawg_id", "fetched_at",
        (F.col("n_before") + F.col("place")).cast("bigint").alias("refresh_no"),
        F.col("previous.fetch_id").alias("previous_fetch_id"),
        F.array_compact(F.array(*changed)).alias("changed_fields"),
    )


def reach_by_previous_day(fetches: DataFrame) -> DataFrame:
    """Games fetched per UTC ``day``, by ``previous_day``, the last day before on which they were fetched (null if none).

    A new day adds its own rows; a game is in no other row of that day.
    """
    days = fetches.select("rawg_id", F.floor(F.unix_micros("fetched_at") / 86_400_000_000).alias("_n")).distinct()
    days = days.select("rawg_id", F.date_from_unix_date(F.col("_n").cast("int")).alias("day"))
    before = F.lag("day").over(Window.partitionBy("rawg_id").orderBy("day"))
    return days.withColumn("previous_day", before).groupBy("day", "previous_day").agg(F.count("*").alias("n_games"))


def reach_of_ranges(reach: DataFrame) -> DataFrame:
    """Distinct games from ``first_day`` to ``last_day``, for every pair of days, from the rows of ``reach_by_previous_day``.

    A game counts in a range on its first day there, which is the one whose previous day lies before the range. So
    sums over previous days, then over days, give exact numbers; their size depends on days, not on requests.
    """
    days = reach.select("day").distinct()
    earlier = days.withColumn("previous_day", F.lag("day").over(Window.orderBy("day"))).withColumnRenamed("day", "first_day")  # one row a day
    pairs = days.join(F.broadcast(earlier), F.col("first_day") <= F.col("day"))
    new = pairs.join(reach.withColumnRenamed("day", "_day").withColumnRenamed("previous_day", "_previous"), (F.col("day") == F.col("_day")) & F.col("previous_day").eqNullSafe(F.col("_previous")), "left")
    upto = lambda part, order: Window.partitionBy(part).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fresh = new.select("first_day", "day", F.sum(F.coalesce("n_games", F.lit(0))).over(upto("day", "first_day")).alias("fresh"))
    return fresh.select("first_day", F.col("day").alias("last_day"), F.sum("fresh").over(upto("first_day", "day")).alias("n_games"))

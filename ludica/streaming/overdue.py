"""Alerts on listed games whose details don't arrive in time, from the streams of list pages and detail requests."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludica.sources import details as det
from ludica.sources import list_pages as lp
from ludica.streaming.jobs import DETAIL_FETCH_SCHEMA, LIST_PAGE_SCHEMA, read_batches

#: Time that details may take, and time by which requests may be written late.
PATIENCE, LATENESS = timedelta(days=30), timedelta(hours=48)
_FACTS = "rawg_id long, listed_at timestamp, arrived_at timestamp, requested_at timestamp"
_ALERTS = "rawg_id long, listed_at timestamp, due_at timestamp"


def crawl_events(pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """One row per listed record and per detail request; a request that brought no details has no ``rawg_id`` and only tells the time."""
    never = F.lit(None).cast("timestamp")
    listed = lp.ingest_list_pages(pages).select("rawg_id", F.col("fetched_at").alias("listed_at"), never.alias("arrived_at"), never.alias("requested_at"))
    parsed = det.parse_fetches(fetches)
    asked = parsed.select(F.when(F.col("ok"), F.col("p.id")).alias("rawg_id"), never.alias("listed_at"), F.when(F.col("ok"), F.col("fetched_at")).alias("arrived_at"), F.col("fetched_at").alias("requested_at"))
    return listed.where("rawg_id is not null").unionByName(asked)


def append_overdue(known_ids: DataFrame, work: str, patience: timedelta = PATIENCE, lateness: timedelta = LATENESS) -> Callable[[DataFrame, int], None]:
    """Writer that notes what a micro-batch of ``crawl_events`` tells of each game, then appends the games that are now known to be overdue.

    Both tables have a folder for each epoch. A replayed epoch replaces its own and reads those before it.
    """

    def write(events: DataFrame, epoch: int) -> None:
        spark = events.sparkSession
        firsts = F.min("listed_at").alias("listed_at"), F.min("arrived_at").alias("arrived_at"), F.max("requested_at").alias("requested_at")
        events.groupBy("rawg_id").agg(*firsts).write.mode("overwrite").parquet(f"{work}/facts/epoch={epoch}")
        facts = spark.read.schema(f"{_FACTS}, epoch long").parquet(f"{work}/facts").where(F.col("epoch") <= epoch)
        now = facts.agg(F.max("requested_at")).first()[0]
        games = facts.where("rawg_id is not null").groupBy("rawg_id").agg(*firsts[:2]).withColumn("due_at", F.col("listed_at") + F.lit(patience))
        late = games.where((F.col("due_at") + F.lit(lateness) <= F.lit(now)) & (F.col("arrived_at").isNull() | (F.col("arrived_at") > F.col("due_at"))))
        done = known_ids.select("rawg_id")
        if epoch:
            done = done.unionByName(spark.read.schema(f"{_ALERTS}, epoch long").parquet(f"{work}/alerts").where(F.col("epoch") < epoch).select("rawg_id"))
        late.select("rawg_id", "listed_at", "due_at").join(done, "rawg_id", "left_anti").write.mode("overwrite").parquet(f"{work}/alerts/epoch={epoch}")

    return write


def stream_overdue_details(spark: SparkSession, pages: str, fetches: str, known_ids: DataFrame, work: str) -> DataFrame:
    """Append every game not in ``known_ids`` that had no details within 30 days of its listing to the table at ``work/alerts``, which is returned.

    ``pages`` and ``fetches`` are the folders where both feeds land. A game is judged when requests 48 hours past its
    due time are there, so requests written late still count. An alert is written once and stays.
    """
    events = crawl_events(read_batches(spark, pages, LIST_PAGE_SCHEMA), read_batches(spark, fetches, DETAIL_FETCH_SCHEMA))
    query = events.writeStream.option("checkpointLocation", f"{work}/checkpoint").foreachBatch(append_overdue(known_ids, work)).trigger(availableNow=True).start()
    query.awaitTermination()
    return spark.read.schema(_ALERTS).parquet(f"{work}/alerts").select("rawg_id", "listed_at", "due_at")

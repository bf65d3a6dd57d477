"""Crawl storage, history and planning over a feed folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludica.operators import crawl_history as history
from ludica.operators import asof, listing
from ludica.operators.ranks import sequence_numbers, with_ranges
from ludica.plans import catalog as cat
from ludica.plans.store import stored_table, write_table
from ludica.session import work_path
from ludica.sources import checkpoint as ck
from ludica.sources import details as det
from ludica.sources import list_pages as lp


def detail_batches_path(spark: SparkSession, src_dir: str) -> str:
    return work_path(spark, "crawl", cat.input_key(src_dir), "detail_fetches")


def store_detail_batches(spark: SparkSession, src_dir: str) -> str:
    """Write every batch of the detail log, then replay the first one; returns the store path."""
    path = detail_batches_path(spark, src_dir)
    fetches = det.read_detail_fetches(spark, src_dir)
    ck.write_batches(fetches, path)
    first = fetches.agg(F.min("batch_id")).first()[0]
    if first is not None:
        ck.write_batches(fetches.filter(F.col("batch_id") == first), path)
    return path


def checkpoint_batches(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per stored batch after all batches and a replay are written: fetch counts and id range."""
    path = store_detail_batches(spark, src_dir)
    return ck.batch_summary(spark.read.parquet(path))


def _fetch_outcomes(spark: SparkSession, src_dir: str) -> DataFrame:
    return stored_table(spark, cat.input_key(src_dir), "fetch_outcomes", lambda: det.fetch_outcomes(det.read_detail_fetches(spark, src_dir)))


def crawl_retry_report(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per requested game, how many requests failed before the first success and how long that took."""
    return history.retry_report(_fetch_outcomes(spark, src_dir))


def catalog_changes(spark: SparkSession, src_dir: str) -> DataFrame:
    """Per refresh of a game's details, which fields changed since the refresh before."""
    return history.refresh_changes(det.refreshes(det.read_detail_fetches(spark, src_dir)))


def crawl_budget_plan(spark: SparkSession, src_dir: str, budget: int = 18_799, batch: int = 100) -> DataFrame:
    """Spread the pending detail requests, in list order, over runs of ``budget`` requests saved every ``batch``.

    Writes the plan. Every pending game has its request; the first run is what a crawl asks
    for that stops at its budget.
    """
    key = cat.input_key(src_dir)
    order = [F.col(c) for c in ("from_pages", "row_no", "fetched_at", "page_no", "position", "rawg_id")]

    def ranged() -> DataFrame:
        todo = listing.pending_details(cat.listed_games(spark, src_dir), cat.details_table(spark, src_dir))
        return with_ranges(todo.withColumn("from_pages", F.col("source") != "snapshot").select(*order), order)

    numbered = sequence_numbers(stored_table(spark, key, "pending_ranges", ranged), order, "request_no")
    before = F.col("request_no") - 1
    plan = numbered.select(
        "rawg_id", "request_no",
        (F.floor(before / budget) + 1).alias("run_no"),
        (F.floor(before % budget / batch) + 1).alias("batch_no"),
    )
    path = work_path(spark, "tables", key, f"crawl_plan_{budget}_{batch}")
    write_table(plan, path)
    return spark.read.parquet(path)


def details_known_when_listed(spark: SparkSession, src_dir: str) -> DataFrame:
    """For every record of a list page, the game's latest details at that moment and how old they were."""

    def events() -> DataFrame:
        records = lp.page_raw_records(lp.read_list_pages(spark, src_dir)).select("rawg_id", "fetched_at", "page_no", "position", "rating")
        ok = det.parse_fetches(det.read_detail_fetches(spark, src_dir)).where("ok")
        details = ok.select(F.col("p.id").alias("rawg_id"), "fetched_at", "fetch_id", F.col("p.rating").alias("rating"))
        return asof.dealt_events(records, details, "rawg_id", "fetched_at", ["fetch_id"])

    found = asof.latest_known(stored_table(spark, cat.input_key(src_dir), "details_by_time", events))
    age = (F.unix_micros("row.fetched_at") - F.unix_micros("known.fetched_at")) / 1e6
    return found.select(
        "row.page_no", "row.fetched_at", "row.position", "row.rawg_id", F.col("row.rating").alias("listed_rating"),
        F.col("known.fetch_id").alias("details_fetch_id"), age.alias("details_age_s"), F.col("known.rating").alias("known_rating"),
    )


def throttled_batches(spark: SparkSession, src_dir: str) -> DataFrame:
    """The crawl batches of both feeds that ran while requests were throttled, and for how long.

    A throttled period lasts from the first refused request to the next one that succeeds.
    """
    key = cat.input_key(src_dir)
    requests = [read(spark, src_dir).select(F.lit(feed).alias("feed"), "batch_id", "fetched_at", "http_status") for feed, read in (("list", lp.read_list_pages), ("details", det.read_detail_fetches))]
    requests = stored_table(spark, key, "requests", lambda: requests[0].unionByName(requests[1]))
    times = requests.select("fetched_at", "http_status").distinct()
    # looking back from the end of time, the latest success is the next one
    refused, done = (times.where(F.col("http_status") == status).select("fetched_at") for status in (429, 200))
    events = stored_table(spark, key, "refused_by_time", lambda: asof.dealt_events(refused, done, F.lit(0), -F.unix_micros("fetched_at"), same_time=False))
    end = requests.agg(F.max("fetched_at")).first()[0]
    periods = asof.latest_known(events).groupBy(F.coalesce("known.fetched_at", F.lit(end)).alias("period_end")).agg(F.min("row.fetched_at").alias("period_start"))
    batches = requests.groupBy("feed", "batch_id").agg(F.min("fetched_at").alias("began"), F.max("fetched_at").alias("ended"))
    met = asof.overlapping(batches.select("began", "ended", "feed", "batch_id"), periods.select("period_start", "period_end"))
    return met.select("feed", "batch_id", "period_start", "period_end", "overlap_s")


def daily_reach(spark: SparkSession, src_dir: str) -> DataFrame:
    """Stored summary of the detail crawl: games reached per day, by the day on which they were last reached before."""

    def build() -> DataFrame:
        return history.reach_by_previous_day(det.parse_fetches(det.read_detail_fetches(spark, src_dir)).where("ok").select(F.col("p.id").alias("rawg_id"), "fetched_at"))

    return stored_table(spark, cat.input_key(src_dir), "daily_reach", build)


def coverage_by_date_range(spark: SparkSession, src_dir: str) -> DataFrame:
    """How many different games the detail crawl reached from any day to any later one."""
    return history.reach_of_ranges(daily_reach(spark, src_dir)).withColumnRenamed("n_games", "approx_games")

"""Idempotent batch storage: each crawl batch is one partition, replaced whole on rewrite.

Writing with dynamic partition overwrite replaces exactly the batches present in
the written rows, so a batch replayed after a restart, or written in another
order, leaves the stored table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_batches(rows: DataFrame, path: str, batch_col: str = "batch_id", key: str = "fetch_id") -> None:
    """Store ``rows`` by batch; rows repeated under one key are stored once."""
    # Copies share their batch, so one shuffle by batch serves both the dedup and the layout.
    by_batch = rows.repartition(batch_col)
    deduped = by_batch.dropDuplicates([batch_col, key]) if key else by_batch
    (
        deduped.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(batch_col)
        .parquet(path)
    )


def batch_summary(stored: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Per stored batch: distinct fetches, first and last fetch id, distinct successful fetches."""
    return stored.groupBy(batch_col).agg(
        F.count_distinct("fetch_id").alias("n_fetches"),
        F.min("fetch_id").alias("first_fetch_id"),
        F.max("fetch_id").alias("last_fetch_id"),
        F.count_distinct(F.when(F.col("http_status") == 200, F.col("fetch_id"))).alias("n_ok"),
    ).select(F.col(batch_col).cast("bigint").alias(batch_col), "n_fetches", "first_fetch_id", "last_fetch_id", "n_ok")

"""Order-dependent list maintenance: keep-first, append by key, pending work.

Row order is explicit (``row_no`` for saved lines; fetch time, position and page
for page records), never the read order. Keep-first is a grouped ``min_by`` on
that order, which Spark combines map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE_ORDER = ("fetched_at", "position", "page_no")


def keep_first(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """The earliest row per key under ``order`` (all columns kept)."""
    others = [c for c in df.columns if c != key]
    row = F.struct(*[F.col(c) for c in others])
    ordering = F.struct(*[F.col(c) for c in order])
    first = df.groupBy(key).agg(F.min_by(row, ordering).alias("_first"))
    return first.select(key, *[F.col(f"_first.{c}").alias(c) for c in others])


def dedup_keep_first(snapshot: DataFrame, key: str = "id", order: str = "row_no") -> DataFrame:
    """Per key: the smallest ``order`` value and the number of lines with that key."""
    return snapshot.groupBy(F.col(key).alias("rawg_id")).agg(
        F.min(order).alias(order), F.count("*").alias("n_lines")
    )


def append_new_games(existing: DataFrame, batch: DataFrame, key: str = "rawg_id") -> tuple[DataFrame, DataFrame]:
    """Union by key: existing rows win (earliest line), then the first new batch record.

    Returns the unioned rows and a one-row DataFrame with ``n_added`` (batch keys not
    in ``existing``) and ``n_skipped`` (batch records not chosen).
    """
    kept = keep_first(existing, key, ["row_no"])
    first_new = keep_first(batch, key, PAGE_ORDER)
    added = first_new.join(kept.select(key), key, "left_anti")
    union = kept.unionByName(added.select(*kept.columns))
    return union, _append_counts(batch, added)


def _append_counts(batch: DataFrame, added: DataFrame) -> DataFrame:
    """One-row counts: added keys and skipped batch records, from two global aggregates."""
    tagged = batch.select(F.lit(1).alias("_batch"), F.lit(0).alias("_added")).unionByName(
        added.select(F.lit(0).alias("_batch"), F.lit(1).alias("_added"))
    )
    totals = tagged.agg(F.sum("_batch").alias("n_batch"), F.sum("_added").alias("n_added"))
    return totals.select(
        F.coalesce(F.col("n_added"), F.lit(0)).cast("bigint").alias("n_added"),
        F.coalesce(F.col("n_batch") - F.col("n_added"), F.lit(0)).cast("bigint").alias("n_skipped"),
    )


def list_order_columns() -> list:
    """Sort order of a listed-games table: saved lines by row_no, then page rows in fetch order."""
    return [
        F.when(F.col("source") == "snapshot", 0).otherwise(1),
        F.col("row_no"),
        F.col("fetched_at"),
        F.col("position"),
        F.col("page_no"),
    ]


def pending_details(listed: DataFrame, done: DataFrame, key: str = "rawg_id") -> DataFrame:
    """Listed games without a successful detail record, whatever earlier requests returned."""
    return listed.join(done.select(key).distinct(), key, "left_anti")

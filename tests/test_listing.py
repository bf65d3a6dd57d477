"""Keep-first, append by key and the pending work list."""

from __future__ import annotations

import datetime as dt
import threading

from ludica.operators import listing
from ludica.plans import catalog

RAW = "rawg_id long, source string, row_no long, page_no long, position int, fetched_at timestamp, game_name string"


def _existing(spark, rows):
    return spark.createDataFrame([(k, "snapshot", r, None, None, None, n) for k, r, n in rows], RAW)


def _batch(spark, rows):
    return spark.createDataFrame([(k, "pages", None, p, pos, t, n) for k, p, pos, t, n in rows], RAW)


def test_append_keeps_existing_then_first_new(spark):
    t0 = dt.datetime(2026, 3, 2, 10)
    existing = _existing(spark, [(1, 0, "a")])
    batch = _batch(spark, [(1, 501, 1, t0, "b"), (2, 501, 2, t0, "c"), (2, 502, 1, t0 + dt.timedelta(hours=1), "d")])
    union, counts = listing.append_new_games(existing, batch)
    assert sorted((r["rawg_id"], r["game_name"]) for r in union.collect()) == [(1, "a"), (2, "c")]
    assert counts.first().asDict() == {"n_added": 1, "n_skipped": 2}


def test_append_is_idempotent(spark):
    from pyspark.sql import functions as F

    t0 = dt.datetime(2026, 3, 2, 10)
    existing = _existing(spark, [(1, 3, "a"), (1, 1, "a-earlier")])
    batch = _batch(spark, [(2, 501, 2, t0, "c"), (2, 501, 1, t0, "c-first")])
    once, _ = listing.append_new_games(existing, batch)
    assert {r["rawg_id"]: r["game_name"] for r in once.collect()} == {1: "a-earlier", 2: "c-first"}
    stored = once.withColumn("source", F.lit("snapshot")).withColumn("row_no", F.coalesce("row_no", F.lit(1000)))
    again, counts = listing.append_new_games(stored, batch)
    assert {r["rawg_id"]: r["game_name"] for r in again.collect()} == {1: "a-earlier", 2: "c-first"}
    assert counts.first().asDict() == {"n_added": 0, "n_skipped": 2}


def test_keep_first_ignores_read_order(spark):
    rows = [(1, 5, "late"), (1, 2, "early"), (2, 9, "only")]
    df = spark.createDataFrame(rows, "rawg_id long, row_no long, v string")
    for parts in (1, 3):
        got = {r["rawg_id"]: r["v"] for r in listing.keep_first(df.repartition(parts), "rawg_id", ["row_no"]).collect()}
        assert got == {1: "early", 2: "only"}


def test_dedup_keep_first_counts_lines(spark):
    df = spark.createDataFrame([(10, 0), (11, 1), (10, 2), (10, 3)], "id long, row_no long")
    got = {r["rawg_id"]: (r["row_no"], r["n_lines"]) for r in listing.dedup_keep_first(df).collect()}
    assert got == {10: (0, 3), 11: (1, 1)}


def test_pending_retries_failures(spark):
    listed = spark.createDataFrame([(k,) for k in (1, 2, 3, 4)], "rawg_id long")
    done = spark.createDataFrame([(1,), (3,)], "rawg_id long")
    assert sorted(r[0] for r in listing.pending_details(listed, done).collect()) == [2, 4]


def test_both_feeds_are_read_at_the_same_time(monkeypatch):
    """Each read waits for the other one to start."""
    both = threading.Barrier(2, timeout=20)
    monkeypatch.setattr(catalog, "listed_games", lambda *_: both.wait() >= 0 and "listed")
    monkeypatch.setattr(catalog, "details_table", lambda *_: both.wait() >= 0 and "details")
    monkeypatch.setattr(catalog, "merge_catalog", lambda *feeds: feeds)
    monkeypatch.setattr(catalog, "add_flags", lambda merged: merged)
    assert catalog.build_full_catalog(None, "feeds") == ("listed", "details")

"""Retries before a success, field changes between refreshes, and numbering over value ranges."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from ludica.operators.crawl_history import refresh_changes, retry_report
from ludica.operators.ranks import sequence_numbers, with_ranges
from ludica.sources.details import refreshes

T0 = dt.datetime(2026, 3, 2, 10)


def _at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_retries_count_failures_before_the_first_success(spark):
    rows = [
        (1, 10, _at(0), False), (2, 10, _at(5.5), False), (3, 10, _at(9), True), (4, 10, _at(20), False),
        (5, 11, _at(0), True),
        (6, 12, _at(0), False), (7, 12, _at(4), False),
        (8, 13, _at(9), False), (9, 13, _at(2), True),  # the clock ran back
    ]
    got = retry_report(spark.createDataFrame(rows, "fetch_id long, rawg_id long, fetched_at timestamp, ok boolean")).collect()
    assert sorted(map(tuple, got)) == [(10, 2, 3, 9.0), (11, 0, 5, 0.0), (12, 2, None, None), (13, 1, 9, 0.0)]


def _fetch(fetch_id, **payload):
    return (fetch_id, 1, _at(fetch_id), 200, json.dumps({"id": 1, "name": "a", "rating": 4, **payload}))


def test_changes_compare_each_refresh_with_the_one_before(spark):
    genres = [{"name": "x"}, {"name": "y"}]
    rows = [
        _fetch(1, genres=genres),
        _fetch(2, genres=genres, rating=4.0),
        _fetch(2, genres=genres, rating=4.0),  # written twice
        _fetch(5, genres=genres[::-1], name=None),
        _fetch(9, genres=genres[::-1], name="", updated="2026"),
        (10, 1, _at(10), 503, None),
    ]
    log = spark.createDataFrame(rows, "fetch_id long, rawg_id long, fetched_at timestamp, http_status int, payload string")
    want = [(1, 1, None, []), (2, 2, 1, []), (5, 3, 2, ["genres", "name"]), (9, 4, 5, ["name", "updated"])]
    for stretch in (1, 3, 1000):  # a game's history may be cut anywhere
        got = refresh_changes(refreshes(log), stretch).select("fetch_id", "refresh_no", "previous_fetch_id", "changed_fields")
        assert sorted(map(tuple, got.collect())) == want


def test_sequence_numbers_follow_the_order_without_gaps(spark, tmp_path):
    rows = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("v"), F.when(F.col("id") % 3 > 0, F.col("id") % 5).alias("w"))
    order = [F.col("w"), F.col("v")]
    with_ranges(rows, order).write.parquet(str(tmp_path / "ranged"))
    numbered = sequence_numbers(spark.read.parquet(str(tmp_path / "ranged")), order, "n").orderBy("n").collect()
    assert [r.n for r in numbered] == list(range(1, 1001))
    keys = [(-1 if r.w is None else r.w, r.v) for r in numbered]
    assert keys == sorted(keys)

"""As-of joins, overlapping ranges and day ranges against brute force on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ludica.operators import asof
from ludica.operators.crawl_history import reach_by_previous_day, reach_of_ranges

START = dt.datetime(2026, 3, 1)


def _at(seconds):
    return None if seconds is None else START + dt.timedelta(seconds=seconds)


@pytest.fixture
def many_ranges(spark):
    """Keeps small tables in several partitions, so that values are carried between them."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("same_time", [True, False])
def test_latest_known_matches_brute_force(spark, many_ranges, same_time, tmp_path):
    rng = random.Random(2)
    key = lambda: rng.choice([1, 1, 1, 1, 2, 3, None])  # one key has most of the rows
    left = [(i, key(), rng.choice([rng.randrange(60), None])) for i in range(150)]
    right = [(i, key(), rng.choice([rng.randrange(60), rng.randrange(60), None]), rng.choice([None, i / 2])) for i in range(60)]
    asked = spark.createDataFrame([(i, k, _at(t)) for i, k, t in left], "ask long, k long, at timestamp")
    known = spark.createDataFrame([(i, k, _at(t), v) for i, k, t, v in right], "id long, k long, at timestamp, value double")
    asof.dealt_events(asked, known, "k", "at", ["id"], same_time).write.parquet(f"{tmp_path}/events")
    events = spark.read.parquet(f"{tmp_path}/events")
    assert events.where("_key = 1").select("range_no").distinct().count() > 1
    expected = {}
    for i, k, t in left:
        before = [(u, j, v) for j, q, u, v in right if None not in (t, u, k) and q == k and (u < t or same_time and u == t)]
        expected[i] = max(before, key=lambda r: r[:2])[1:] if before else None
    got = {r.row.ask: r.known and (r.known.id, r.known.value) for r in asof.latest_known(events).collect()}
    assert got == expected


def test_overlaps_match_brute_force(spark):
    rng = random.Random(3)
    ranges = lambda n, longest: [(s := rng.randrange(5000), s + rng.choice([0, 1, rng.randrange(longest)]), i) for i in range(n)]
    left, right = ranges(60, 900), ranges(40, 3000)
    table = lambda rows, names: spark.createDataFrame([(_at(a), _at(b), i) for a, b, i in rows], f"{names[0]} timestamp, {names[1]} timestamp, {names[2]} long")
    got = asof.overlapping(table(left, "abi"), table(right, "cdj"))
    expected = sorted((i, j, float(min(b, d) - max(a, c))) for a, b, i in left for c, d, j in right if min(b, d) > max(a, c))
    assert sorted((r.i, r.j, r.overlap_s) for r in got.collect()) == expected
    assert asof.overlapping(table([], "abi"), table(right, "cdj")).count() == 0


def test_reach_counts_each_game_once_per_range(spark):
    rng = random.Random(4)
    fetches = [(rng.choice([7, 7, rng.randrange(40)]), rng.choice([0, 1, 2, 5, 9]) * 86_400 + rng.randrange(86_400)) for _ in range(120)]
    reach = reach_by_previous_day(spark.createDataFrame([(g, _at(t)) for g, t in fetches], "rawg_id long, fetched_at timestamp"))
    days = sorted({t // 86_400 for _, t in fetches})
    day = lambda n: (START + dt.timedelta(days=n)).date()
    expected = {(day(a), day(b)): len({g for g, t in fetches if a <= t // 86_400 <= b}) for a in days for b in days if a <= b}
    assert {(r.first_day, r.last_day): r.n_games for r in reach_of_ranges(reach).collect()} == expected
    assert reach.agg(F.sum("n_games")).first()[0] == len({(g, t // 86_400) for g, t in fetches})

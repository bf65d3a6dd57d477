"""Names inside names and totals over labels, against brute force."""

from __future__ import annotations

import random
import unicodedata
from itertools import product

from ludica.operators.labels import links_to_names_within, rating_totals


def _plain(text: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", text.lower()) if not unicodedata.combining(c))


def test_names_inside_items_are_found_without_comparing_all(spark):
    tags = ["Co-op", "Online Co-Op", "MMO", "Summoning", "Beyoncé fan", "once", "2D", "12D", "D", "😀 party", "party", "a%b_c", "b_"]
    rng = random.Random(5)
    items = [(g, rng.choice(tags)) for g in range(30) for _ in range(rng.randrange(4))]
    items += [(50, "ONLINE CO-OP"), (51, "beyonce FAN"), (50, "online co-op")]
    found = links_to_names_within(spark.createDataFrame(items, "rawg_id long, item string"), spark.createDataFrame([(t,) for t in tags], "label string"))
    expected: dict = {}
    for (g, item), tag in product(items, tags):
        if _plain(tag) in _plain(item):
            expected[g, tag] = expected.get((g, tag), False) or _plain(tag) == _plain(item)
    assert {(r.rawg_id, r.label): r.is_own for r in found.collect()} == expected
    assert "NestedLoop" not in found._jdf.queryExecution().executedPlan().toString()


def test_totals_count_a_game_once(spark):
    rng = random.Random(6)
    games = [(i, rng.choice([None, 0.0, 2.5, 4.0, float("nan")]), rng.choice([None, 2019, 2020])) for i in range(60)]
    held = {name: {(i, rng.choice(labels)) for i in range(60) for _ in range(rng.randrange(3))} for name, labels in (("genre", "abc"), ("platform", "xy"))}
    links = {name: spark.createDataFrame(sorted(pairs), f"rawg_id long, {name} string") for name, pairs in held.items()}
    got = rating_totals(spark.createDataFrame(games, "rawg_id long, user_rating double, year int"), links, ["year"]).collect()
    expected = {}
    for genre, platform, year in product([None, *"abc"], [None, *"xy"], [None, 2019, 2020]):
        own = [r for i, r, y in games if (genre is None or (i, genre) in held["genre"]) and (platform is None or (i, platform) in held["platform"]) and year in (None, y)]
        rated = [r for r in own if r is not None and r == r]
        if own:
            expected[genre, platform, year] = (len(own), len(rated), round(sum(rated) / len(rated), 9) if rated else None)
    assert {(r.genre, r.platform, r.year): (r.n_games, r.n_rated, r.mean_rating if r.mean_rating is None else round(r.mean_rating, 9)) for r in got} == expected
    assert len(got) == len(expected)

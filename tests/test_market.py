"""Release shares, studio spread and store-page matches on hand-worked rows."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata

import pytest

from ludica.operators import similar
from ludica.operators.stats import adjusted_for_many, welch_t_test


def _day(year):
    return None if year is None else dt.date(year, 5, 1)


def test_p_values_are_adjusted_for_their_number(spark):
    tests = spark.createDataFrame([(i, p) for i, p in enumerate([0.01, 0.04, 0.03, 0.03, 0.9, None])], "i int, p_value double")
    got = {r.i: r.adjusted_p for r in adjusted_for_many(tests).collect()}
    assert got == {0: pytest.approx(0.05), 1: pytest.approx(0.05), 2: pytest.approx(0.05), 3: pytest.approx(0.05), 4: pytest.approx(0.9), 5: None}


def test_similar_games_are_nearly_the_best(spark, tmp_path):
    rng = random.Random(2)
    names = [f"tag {i}" for i in range(60)]
    labels = {i: {"everywhere", *rng.choices(names[i % 5 * 10 : i % 5 * 10 + 20], k=rng.randrange(1, 12))} for i in range(500)} | {900: set(), 901: {"alone"}}
    rows = [(i, sorted(own)[:2], [f" {x.upper()}\t" for x in sorted(own)] + ["", None]) for i, own in labels.items()]
    games = spark.createDataFrame(rows, "rawg_id long, genres array<string>, tags array<string>").select("rawg_id", similar.label_set("genres", "tags").alias("labels"))
    similar.in_orders(games, 12).write.parquet(f"{tmp_path}/placed")
    found: dict = {}
    for r in similar.most_similar(spark.read.parquet(f"{tmp_path}/placed"), 5, 10).collect():
        found.setdefault(r.rawg_id, {})[r.similar_rawg_id] = r.similarity
    share = lambda a, b: len(labels[a] & labels[b]) / len(labels[a] | labels[b])
    assert all(v == pytest.approx(share(a, b)) and a != b for a, own in found.items() for b, v in own.items())
    best = {a: sorted((share(a, b) for b in labels if a != b and labels[a] & labels[b]), reverse=True)[:5] for a in labels}
    assert 900 not in found and 901 not in found and all(len(own) <= 5 for own in found.values())
    assert sum(sum(own.values()) for own in found.values()) >= 0.9 * sum(map(sum, best.values()))

"""The search index against plain counting, on made-up games."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter

import regex

from ludica.operators import search

GAMES = [
    (1, "Co-op's 2D", "A co-op game. CO-OP! " + "long " * 5000),
    (2, "Cafe\u0301 game", "caf\u00e9, cafe; \u6f22\u5b57 game"),
    (3, None, ""),
    (4, "...", None),
    (5, "The Game", "the game of the year"),
]


def test_index_equals_plain_counting(spark, tmp_path):
    words = lambda text: Counter(regex.findall(r"[\p{L}\p{M}\p{N}]+", unicodedata.normalize("NFC", text or "").lower()))
    want, having = {}, Counter()
    for game, *texts in GAMES:
        name, description = map(words, texts)
        having.update((name | description).keys())
        want |= {(word, game): (name[word], description[word]) for word in name | description}
    counts = search.word_counts(spark.createDataFrame(GAMES, "rawg_id long, name string, description string"))
    search.in_shards(search.weighted(counts, len(GAMES))).write.partitionBy("shard").parquet(f"{tmp_path}/index")
    index = spark.read.parquet(f"{tmp_path}/index")
    found = {(r.word, r.rawg_id): r for r in index.collect()}
    assert {key: (r.n_name, r.n_description) for key, r in found.items()} == want and index.count() == len(want)
    assert all(math.isclose(r.weight, sum(want[key]) * math.log(len(GAMES) / having[key[0]])) for key, r in found.items())
    one = search.look_up(index, "CAFE\u0301")
    assert [r.rawg_id for r in one.collect()] == [2]
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(shard" in plan and "EqualTo(word," in plan


def test_words_that_most_games_have_keep_all_games(spark, monkeypatch):
    counts = spark.createDataFrame([(w, i, 1, 0) for i in range(20) for w in ("all", f"own{i}")], "word string, rawg_id long, n_name long, n_description long")
    weights = {(r.word, r.rawg_id): r.weight for common in (0.5, 0.001) if not monkeypatch.setattr(search, "COMMON", common) for r in search.weighted(counts, 20).collect()}
    assert len(weights) == 40 and all(math.isclose(w, 0 if word == "all" else math.log(20), abs_tol=1e-12) for (word, _), w in weights.items())

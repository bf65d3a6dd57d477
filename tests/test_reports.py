"""Catalog reports on hand-worked rows with nulls, ties and empty groups."""

from __future__ import annotations

import pytest

from ludica.operators import reports, stats

GAMES = [  # id, main genre, high rating, several platforms, age rating, multiplayer, playtime, platforms, rating
    (1, "RPG", 1, 1, "Teen", 1, 10.0, 2, 5.0),
    (2, "RPG", 0, 1, None, 1, None, 2, 4.74),
    (3, "Action", 1, 0, "Teen", 0, 4.0, 1, 4.75),
    (4, "Action", 0, 0, "Teen", 0, float("nan"), 1, 0.0),
    (5, None, 0, 1, "Mature", 0, 6.0, 1, None),
    (6, "Indie", 0, None, "Mature", 0, 2.0, 1, 0.24),
]
SCHEMA = (
    "rawg_id long, main_genre string, is_high_rating int, is_multi_platform int, esrb_rating_list string, "
    "is_multiplayer int, avg_playtime_hours double, platforms_count int, user_rating double"
)


@pytest.fixture(scope="module")
def games(spark):
    return spark.createDataFrame(GAMES, SCHEMA)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_top_categories_break_ties_by_name(games):
    named = games.where("main_genre IS NOT NULL")
    assert _rows(reports.top_categories(named, n=2)) == [("Action", 2, 1), ("RPG", 2, 2)]
    assert {r.rawg_id for r in reports.keep_top_categories(named, n=2).collect()} == {1, 2, 3, 4}


def test_high_rating_share_skips_unknown_groups(games):
    top = reports.top_categories(games.where("main_genre IS NOT NULL"), n=1)
    assert _rows(reports.high_rating_share(games, top)) == [
        ("esrb", "Mature", 2, 0.0), ("esrb", "Teen", 3, pytest.approx(2 / 3)), ("main_genre", "Action", 2, 0.5),
        ("multi_platform", "0", 2, 0.5), ("multi_platform", "1", 3, pytest.approx(1 / 3)),
    ]


def test_cohorts_keep_their_row_when_empty(games):
    assert _rows(reports.cohort_means(games, "is_multiplayer", "avg_playtime_hours")) == [(0, 3, 4.0), (1, 1, 10.0)]
    assert _rows(reports.cohort_means(games.limit(0), "is_multiplayer", "avg_playtime_hours")) == [(0, 0, None), (1, 0, None)]


def test_cohort_counts_add_up(games):
    got = stats.cohort_counts(games, "is_multi_platform", "is_high_rating").collect()
    assert {r.is_multi_platform: tuple(r)[1:3] for r in got if r.is_multi_platform is not None} == {0: (1, 2), 1: (1, 3)}  # high rated, all


def test_contingency_table_counts_both_labels(games):
    assert _rows(reports.contingency_table(games, [("genre", "main_genre")])) == [("genre", "Action", 1, 1), ("genre", "Indie", 1, 0), ("genre", "RPG", 1, 1)]


def test_scatter_puts_the_top_rating_into_the_last_bin(games):
    assert _rows(reports.scatter_density(games)) == [(1, 0.0, 2), (1, 4.75, 1), (2, 4.5, 1), (2, 4.75, 1)]


def test_first_score_is_the_earliest_present_one(spark):
    rows = spark.createDataFrame([("a", None, 1), ("a", 70.0, 2), ("a", 90.0, 3), ("b", None, 4), (None, 50.0, 5)], "game_name string, score double, n int")
    assert _rows(reports.first_score_by_name(rows, score_col="score", order=["n"])) == [("a", 70.0)]


def test_null_profile_and_row_counts(games):
    assert _rows(reports.null_profile(games, ["main_genre", "avg_playtime_hours"])) == [("avg_playtime_hours", 2, 6), ("main_genre", 1, 6)]
    assert _rows(reports.row_counts({"all": games, "none": games.limit(0)})) == [("all", 6), ("none", 0)]


def test_list_items_keep_their_position(spark):
    rows = spark.createDataFrame([(1, [" a", "", "b "]), (2, []), (3, None)], "rawg_id long, tags array<string>")
    assert _rows(reports.split_list_to_rows(rows, [("tags", "tags")])) == [(1, "tags", 1, "a"), (1, "tags", 3, "b")]

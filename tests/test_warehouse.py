"""Dimensions, bridges, reports over them, and the constraint audit."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ludica.operators import warehouse as wh
from ludica.plans import jobs

CAT = "rawg_id long, game_name string, release_date date, user_rating double, ratings_count long, avg_playtime_hours double, genres_list array<string>, platforms_list array<string>, store_list array<string>"


def _catalog(spark, rows):
    return spark.createDataFrame(rows, CAT)


def test_dimension_merges_case_and_drops_empty(spark):
    cat = _catalog(spark, [(1, "a", None, 1.0, 1, 1.0, ["RPG", "rpg", ""], [], ["Steam"]), (2, "b", None, 2.0, 1, 1.0, [" Rpg ", "Café"], [], None), (3, "c", None, 2.0, 1, 1.0, ["cafe"], [], [])])
    dim = wh.dimension(cat, "genres_list", "genre_id", "genre_name")
    rows = sorted((r["genre_name"], r["genre_id"]) for r in dim.collect())
    assert [n for n, _ in rows] == ["Café", "RPG"] and sorted(i for _, i in rows) == [1, 2]


def test_bridges_link_every_item_exactly(spark):
    platforms = ["PC", "PlayStation 5", "PlayStation 4", "Xbox One", "Xbox Series S/X", "Nintendo Switch", "iOS"]
    cat = _catalog(spark, [(10, "a", None, 1.0, 1, 1.0, ["RPG"], platforms, ["Steam"]), (20, "b", None, 1.0, 1, 1.0, ["Action RPG"], ["pc"], ["Steam"])])
    games = wh.games_table(wh.staging_table(cat))
    pdim = wh.dimension(cat, "platforms_list", "platform_id", "platform_name")
    gdim = wh.dimension(cat, "genres_list", "genre_id", "genre_name")
    pb = wh.bridge(cat, games, pdim, "platforms_list", "platform_id", "platform_name")
    gb = wh.bridge(cat, games, gdim, "genres_list", "genre_id", "genre_name")
    assert pdim.count() == 7 and pb.filter("rawg_id = 10").count() == 7 and pb.filter("rawg_id = 20").count() == 1
    assert sorted((r["rawg_id"], r["genre_name"]) for r in gb.collect()) == [(10, "RPG"), (20, "Action RPG")]
    audit = {r["rule"]: r["n_violations"] for r in wh.constraint_audit(
        games,
        {"genres": (gdim, "genre_id", "genre_name", True), "platforms": (pdim, "platform_id", "platform_name", False)},
        {"game_genres": (gb, "genres", "genre_id"), "game_platforms": (pb, "platforms", "platform_id")},
    ).collect()}
    assert set(audit.values()) == {0} and "game_platforms_fk_dim" in audit


def test_audit_counts_planted_violations(spark):
    games = spark.createDataFrame([(1, 10), (1, 11), (2, None)], "game_id long, rawg_id long")
    dim = spark.createDataFrame([(1, "A"), (2, "A"), (None, "B")], "genre_id long, genre_name string")
    br = spark.createDataFrame([(1, 1), (1, 1), (9, 1), (2, 7)], "game_id long, genre_id long")
    audit = {r["rule"]: r["n_violations"] for r in wh.constraint_audit(games, {"genres": (dim, "genre_id", "genre_name", True)}, {"game_genres": (br, "genres", "genre_id")}).collect()}
    assert audit == {
        "games_pk": 1, "games_rawg_not_null": 1, "genres_pk": 1, "genres_name_unique": 1,
        "game_genres_pk": 1, "game_genres_fk_game": 1, "game_genres_fk_dim": 1,
    }


def test_genre_ratings_threshold_and_zero_rating(spark):
    rows = [(i, f"g{i}", dt.date(2020, 1, 1), 0.0 if i == 0 else 3.0, 1, 1.0, ["Big"], [], ["S"]) for i in range(20)]
    rows += [(100 + i, f"h{i}", None, 4.0, 1, 1.0, ["Small"], [], ["S"]) for i in range(19)]
    rows += [(500, "unrated", None, None, 1, 1.0, ["Small"], [], ["S"])]
    cat = _catalog(spark, rows)
    games = wh.games_table(wh.staging_table(cat))
    gdim = wh.dimension(cat, "genres_list", "genre_id", "genre_name")
    gb = wh.bridge(cat, games, gdim, "genres_list", "genre_id", "genre_name")
    out = wh.genre_ratings(games, gb, gdim).collect()
    assert [(r["genre_name"], r["avg_rating"], r["nb_games"]) for r in out] == [("Big", 2.85, 20)]


def test_store_counts_paging_and_lookup(spark):
    cat = _catalog(spark, [(1, "a", None, 1.0, 5, 1.0, [], [], ["Steam"]), (2, "b", None, 2.0, 6, 1.0, [], [], ["Steam", "GOG"])])
    games = wh.games_table(wh.staging_table(cat))
    sdim = wh.dimension(cat, "store_list", "store_id", "store_name")
    sb = wh.bridge(cat, games, sdim, "store_list", "store_id", "store_name")
    assert [(r["store_name"], r["nb_games"]) for r in wh.store_game_counts(sb, sdim).collect()] == [("Steam", 2), ("GOG", 1)]
    assert wh.page_games(games, 10, 5).count() == 0 and wh.page_games(games, 1, 1).count() == 1
    assert wh.lookup_game(games, 999).count() == 0 and wh.lookup_game(games, 2).first()["game_name"] == "b"
    prev = wh.preview_rows(games).collect()
    assert len(prev) == 2 and {r["n_total"] for r in prev} == {2}


def test_staging_joins_lists(spark):
    cat = _catalog(spark, [(1, "x" * 300, None, 1.0, 1, 1.0, ["A", "B"], [], None)])
    row = wh.staging_table(cat).first()
    assert row["genres_list"] == "A, B" and row["platforms_list"] == "" and row["store_list"] is None and len(row["game_name"]) == 300
    assert wh.staging_table(cat).select(F.col("release_date")).schema.fields[0].dataType.typeName() == "date"


def test_typed_tables_read_back_as_declared(spark, sf_small):
    report = jobs.create_schema(spark, sf_small).collect()
    assert [f"{r.column_name} {r.column_type}" for r in report if r.table_name == "games"] == jobs.TABLE_COLUMNS["games"].split(", ")
    assert {r.table_name: r.n_rows for r in report} == {
        "games": jobs.games_table(spark, sf_small).count(), "genres": jobs.genre_dimension(spark, sf_small).count(), "platforms": jobs.platform_dimension(spark, sf_small).count(),
        "stores": jobs.store_dimension(spark, sf_small).count(), "game_genres": jobs.bridge_genres(spark, sf_small).count(),
        "game_platforms": jobs.bridge_platforms(spark, sf_small).count(), "game_stores": jobs.bridge_stores(spark, sf_small).count(),
    }
    assert jobs.create_schema(spark, sf_small).collect() == report


def test_tables_of_others_are_not_replaced(spark, sf_small):
    spark.sql("CREATE DATABASE IF NOT EXISTS of_others")
    spark.sql("CREATE TABLE IF NOT EXISTS of_others.genres (genre_id bigint) USING parquet")
    with pytest.raises(ValueError, match="genres"):
        jobs.register_warehouse(spark, sf_small, "of_others")
    spark.sql("DROP DATABASE of_others CASCADE")

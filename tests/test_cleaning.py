"""Rating, status, list and date cleaners, and the catalog merge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ludica.operators import cleaning
from ludica.operators.merge import merge_catalog

RATING_SCHEMA = f"id long, ratings array<{cleaning.RATING_ELEMENT}>"


def test_expand_ratings_example(spark):
    rows = [
        (1, [("exceptional", 4, 40.0), ("recommended", 4, 40.0), ("skip", 2, 20.0)]),
        (2, []),
        (3, [("Meh", 1, 10.0), ("meh", 3, 60.0), ("other", 9, 99.0), ("skip", 1, 40.0)]),
        (4, [("recommended", 1, 50.0), ("exceptional", 1, 50.0)]),
        (5, None),
    ]
    out = {r["id"]: r for r in cleaning.expand_ratings(spark.createDataFrame(rows, RATING_SCHEMA)).collect()}
    assert out[1]["rating_positive_ratio"] == 80.0 and out[1]["rating_negative_ratio"] == 20.0
    assert out[1]["rating_total_votes"] == 10 and out[1]["rating_main_category"] == "exceptional"
    assert out[2]["rating_total_votes"] == 0 and out[2]["rating_main_category"] is None
    assert out[2]["exceptional_percent"] == 0.0
    assert out[3]["meh_count"] == 3 and out[3]["meh_percent"] == 60.0 and out[3]["rating_main_category"] == "meh"
    assert out[4]["rating_main_category"] == "exceptional"
    assert out[5]["rating_total_votes"] == 0


def test_status_counts_and_ratios(spark):
    schema = "id long, status struct<yet:long,owned:long,beaten:long,toplay:long,dropped:long,playing:long>"
    rows = [(1, (None, 5, 1, None, None, 2)), (2, (0, 17, 23, 0, 0, 0)), (3, None)]
    df = cleaning.status_ratios(cleaning.expand_status(spark.createDataFrame(rows, schema)))
    out = {r["id"]: r for r in df.collect()}
    assert out[1]["status_total"] == 8 and out[1]["status_engaged_ratio"] == 0.38 and out[1]["status_completion_ratio"] == 0.12
    assert out[2]["status_completion_ratio"] == 0.57
    assert out[3]["status_total"] == 0 and out[3]["status_engaged_ratio"] == 0.0 and out[3]["status_yet"] == 0


def test_round_half_even_at_two_decimals(spark):
    # 0.125 and 0.375 are exact in binary: halves go to the even neighbour.
    schema = "id long, status struct<yet:long,owned:long,beaten:long,toplay:long,dropped:long,playing:long>"
    rows = [(1, (7, 0, 1, 0, 0, 0)), (2, (5, 0, 3, 0, 0, 0))]
    out = {r["id"]: r["status_completion_ratio"] for r in cleaning.status_ratios(cleaning.expand_status(spark.createDataFrame(rows, schema))).collect()}
    assert out == {1: 0.12, 2: 0.38}


def test_list_extractors(spark):
    schema = "id long, platforms_names array<string>, genres_names array<string>, stores_names array<string>, tags_names array<string>"
    rows = [
        (1, ["PC", "Hack, Slash"], ["Shoot 'Em Up", "RPG"], ["Steam"], [" Co-op\t", "", "\n", "Puzzle", "Puzzle"]),
        (2, None, [], [], None),
    ]
    df = spark.createDataFrame(rows, schema)
    for f in (cleaning.extract_platforms, cleaning.extract_genres, cleaning.extract_stores, cleaning.extract_tags):
        df = f(df)
    out = {r["id"]: r for r in df.collect()}
    assert out[1]["platforms_count"] == 2 and out[1]["genres_list"] == ["Shoot 'Em Up", "RPG"]
    assert out[1]["tags_list"] == ["Co-op", "Puzzle", "Puzzle"] and out[1]["tags_count"] == 3
    assert out[2]["platforms_list"] == [] and out[2]["store_list"] is None and out[2]["store_count"] == 0


def test_dates_are_strict(spark):
    rows = [("2015-03-05", "2023-06-12T05:26:33"), ("2019-04-31", "2023-13-01T00:00:00"), ("2019-00-10", ""), ("", None), (None, "junk")]
    df = cleaning.normalize_dates(spark.createDataFrame(rows, "released string, updated string"))
    got = [(r["release_date"], r["last_updated"]) for r in df.collect()]
    assert got[0] == (dt.date(2015, 3, 5), dt.datetime(2023, 6, 12, 5, 26, 33))
    assert all(g == (None, None) for g in got[1:])


def test_drop_missing_keeps_invalid_dates(spark):
    rows = [(1, None, ["Steam"]), (2, "2020-02-31", ["Steam"]), (3, "2015-03-05", None)]
    kept = cleaning.drop_missing(spark.createDataFrame(rows, "id long, released string, store_list array<string>"))
    assert [r["id"] for r in kept.collect()] == [2]


def test_merge_fills_missing_list_values(spark):
    listed = spark.createDataFrame(
        [(1, "A", "2020-01-01", dt.date(2020, 1, 1), [], ["PC"], ["Steam"], [], None, 4.5), (2, "", "2020-02-31", None, ["RPG"], [], ["GOG"], ["x"], "Teen", 0.0),
         (3, "C", None, None, [], [], ["GOG"], [], None, 1.0)],
        "rawg_id long, game_name string, released string, release_date date, genres_list array<string>, platforms_list array<string>, store_list array<string>, tags_list array<string>, esrb_rating_list string, user_rating double",
    )
    details = spark.createDataFrame(
        [(1, "A2", "2019-01-01", ["Action", "Indie"], ["PS4"], [" Co-op "], "Mature", ["Dev"], ["Pub"], 7), (2, "B2", "2021-05-05", ["X"], ["Switch"], [], None, [], [], None)],
        "rawg_id long, name string, released string, genres array<string>, platforms array<string>, tags array<string>, esrb_rating string, developers array<string>, publishers array<string>, suggestions_count long",
    )
    out = {r["rawg_id"]: r for r in merge_catalog(listed, details).collect()}
    assert set(out) == {1, 2}
    a, b = out[1], out[2]
    assert a["game_name"] == "A" and a["genres_list"] == ["Action", "Indie"] and a["genres_count"] == 2
    assert a["platforms_list"] == ["PC"] and a["tags_list"] == ["Co-op"] and a["esrb_rating_list"] == "Mature"
    assert a["developers"] == ["Dev"] and a["suggestions_count"] == 7 and a["user_rating"] == 4.5
    assert b["game_name"] == "B2" and b["release_date"] == dt.date(2021, 5, 5) and b["genres_list"] == ["RPG"]
    assert b["platforms_list"] == ["Switch"] and b["esrb_rating_list"] == "Teen" and b["user_rating"] == 0.0
    only_esrb = {r["rawg_id"]: r for r in merge_catalog(listed, details, fill_columns=("esrb_rating_list",)).collect()}
    assert only_esrb[1]["genres_list"] == [] and only_esrb[1]["esrb_rating_list"] == "Mature"


def test_cleaners_keep_unknown_columns(spark):
    df = spark.createDataFrame([(1, "extra", ["x"])], "id long, feed_only string, genres_names array<string>")
    assert "feed_only" in cleaning.extract_genres(df).columns
    assert cleaning.extract_genres(df).select(F.col("genres_count")).first()[0] == 1

"""Fixed and discovered indicators."""

from __future__ import annotations

from pyspark.sql import functions as F

from ludica.operators import flags


def test_platform_families(spark):
    df = spark.createDataFrame([(1, ["PC", "Nintendo Switch"]), (2, ["SNES"]), (3, []), (4, ["PlayStation 5", "iOS", "Xbox One", "PCB"])], "rawg_id long, platforms_list array<string>")
    out = {r["rawg_id"]: r for r in flags.platform_flags(df).collect()}
    assert (out[1]["is_pc"], out[1]["is_nintendo"], out[1]["is_xbox"]) == (1, 1, 0)
    assert sum(out[2][c] for c in flags.PLATFORM_FAMILIES) == 0 and sum(out[3][c] for c in flags.PLATFORM_FAMILIES) == 0
    assert (out[4]["is_pc"], out[4]["is_playstation"], out[4]["is_mobile"], out[4]["is_xbox"]) == (0, 1, 1, 1)


def test_high_rating_threshold(spark):
    df = spark.createDataFrame([(1, 3.99), (2, 4.0), (3, None), (4, float("nan")), (5, 0.0)], "rawg_id long, user_rating double")
    assert [r["is_high_rating"] for r in flags.high_rating_flag(df).orderBy("rawg_id").collect()] == [0, 1, 0, 0, 0]


def test_multiplayer_substrings_and_whole_words(spark):
    df = spark.createDataFrame([(1, ["Online Co-Op"]), (2, ["Island"]), (3, ["Puzzle"]), (4, [])], "rawg_id long, tags_list array<string>")
    sub = [r["is_multiplayer"] for r in flags.multiplayer_flag(df).orderBy("rawg_id").collect()]
    whole = [r["is_multiplayer"] for r in flags.multiplayer_flag(df, whole_word=True).orderBy("rawg_id").collect()]
    assert sub == [1, 1, 0, 0] and whole == [1, 0, 0, 0]


def test_multi_platform_and_main_genre(spark):
    df = spark.createDataFrame([(1, ["PC", "PC"], ["RPG", "Action"]), (2, ["PC"], []), (3, None, None)], "rawg_id long, platforms_list array<string>, genres_list array<string>")
    out = flags.main_genre(flags.multi_platform_flag(df)).orderBy("rawg_id").collect()
    assert [r["is_multi_platform"] for r in out] == [1, 0, 0]
    assert [r["main_genre"] for r in out] == ["RPG", "Unknown", "Unknown"]


def test_genre_flags_exact_membership(spark):
    df = spark.createDataFrame([(1, ["RPG"]), (2, ["Action RPG"]), (3, ["Board Games", "board games"])], "rawg_id long, genres_list array<string>")
    long = {(r["rawg_id"], r["flag_column"]): r["flag"] for r in flags.genre_flags(df).collect()}
    assert {c for _, c in long} == {"is_rpg", "is_action_rpg", "is_board_games"}
    assert long[(1, "is_rpg")] == 1 and long[(2, "is_rpg")] == 0 and long[(2, "is_action_rpg")] == 1
    assert long[(3, "is_board_games")] == 1 and len(long) == 9


def test_store_keys_and_flags(spark):
    df = spark.createDataFrame([(1, ["Xbox 360 Store", "Xbox Store", "itch.io"]), (2, None)], "rawg_id long, store_list array<string>")
    keys = {r[0]: r[1] for r in df.select(F.explode("store_list").alias("s")).select("s", flags.store_key(F.col("s"))).collect()}
    assert keys == {"Xbox 360 Store": "xbox_store", "Xbox Store": "xbox_store", "itch.io": "itch_io"}
    long = {(r["rawg_id"], r["flag_column"]): r["flag"] for r in flags.store_flags(df).collect()}
    assert long == {(1, "store_itch_io"): 1, (1, "store_xbox_store"): 1, (2, "store_itch_io"): 0, (2, "store_xbox_store"): 0}


def test_tag_and_esrb_keys(spark):
    df = spark.createDataFrame([(1, ["Co-op", "cooperative", "Single-player", "Инди"], "Everyone 10+"), (2, [], None)], "rawg_id long, tags_list array<string>, esrb_rating_list string")
    long = {(r["rawg_id"], r["flag_column"]): r["flag"] for r in flags.tag_flags(df).collect()}
    assert {c for _, c in long} == {"tag_co_op", "tag_singleplayer", "tag_"}
    assert long[(1, "tag_co_op")] == 1 and long[(2, "tag_co_op")] == 0
    esrb = {(r["rawg_id"], r["flag_column"]): r["flag"] for r in flags.esrb_flags(df).collect()}
    assert esrb == {(1, "esrb_everyone_10"): 1, (2, "esrb_everyone_10"): 0}

"""Feed oddities that must not change or break results; all rows are made up for the tests."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from ludica.functions import pyliteral as pl
from ludica.operators import flags
from ludica.operators.cleaning import parse_timestamp_ntz
from ludica.operators.ml import regression_metrics
from ludica.sources.store_pages import parse_store_page
from ludica.sources.tables import fingerprint


def test_long_strings_in_nested_cells_keep_their_text(spark):
    long = "a\\'b" * 25_000
    df = spark.createDataFrame([(f"[{{'name': '{long}', 'x': None}}]",)], "cell string")
    name = df.select(pl.element_names(pl.list_elements(F.col("cell")))[0].alias("n")).first()["n"]
    assert name == long.replace("\\'", "'")


def test_json_may_follow_any_white_space(spark):
    df = spark.createDataFrame([("\n\t {",), (" [",), ("x{",)], "t string")
    assert [r[0] for r in df.select(pl.starts_with(F.col("t"), "{")).collect()] == [True, False, False]


def test_any_number_of_tags_gives_flags(spark):
    df = spark.range(1, 3).select(F.col("id").alias("rawg_id"), F.expr("transform(sequence(1, 12000), i -> concat('t', i * id))").alias("tags_list"))
    rows = flags.tag_flags(df).groupBy("rawg_id").agg(F.count("*").alias("n"), F.sum("flag").alias("s")).collect()
    assert {(r.n, r.s) for r in rows} == {(18000, 12000)}


def test_constant_target_has_no_r_squared(spark):
    df = spark.createDataFrame([("m", 0.1, 0.2)] * 7 + [("n", 1.0, 1.0), ("n", 2.0, 2.0)], "model string, y double, prediction double")
    assert {r.model: r.r2 for r in regression_metrics(df).collect()} == {"m": None, "n": 1.0}


def test_update_times_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2023-03-12T02:30:00",), ("2023-02-31T00:00:00",)], "t string")
        assert [r[0] for r in df.select(parse_timestamp_ntz(F.col("t")).cast("string")).collect()] == ["2023-03-12 02:30:00", None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_tags_come_in_page_order_even_when_left_open():
    html = '<a class="app_tag">one<a class="app_tag">two</a>'
    assert parse_store_page(html)["tags"] == ["onetwo", "two"]


def test_fingerprint_follows_files_behind_a_uri(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.range(3).write.parquet(f"{folder}/list_snapshot.parquet")
    before = fingerprint(f"file://{folder}")
    assert before == fingerprint(folder)
    spark.range(9).write.mode("append").parquet(f"{folder}/list_snapshot.parquet")
    assert fingerprint(f"file://{folder}") != before

"""Nested cells written as Python literals or JSON, and the text helpers."""

from __future__ import annotations

from pyspark.sql import functions as F

from ludica.functions import pyliteral as pl
from ludica.functions.text import slug_key, strip_ws
from ludica.operators import cleaning
from ludica.sources import details, list_pages


def _names(spark, cells, path=("name",), fallback=None):
    df = spark.createDataFrame([(c,) for c in cells], "s string")
    out = df.select(pl.element_names(pl.list_elements(F.col("s")), path, fallback).alias("n")).collect()
    return [r["n"] for r in out]


def test_unreadable_cells_give_empty_lists(spark):
    assert _names(spark, [None, "", "junk", "{'name': 'lone record'}", "[{'name': 'cut"]) == [[], [], [], [], []]


def test_python_words_keys_and_stray_elements(spark):
    cells = [
        "[{'name': 'None left', 'x': None, 'ok': True}]",
        "[{name: 'A'}]",
        "[{'name': 'A'}, 3]",
        """[{'name': "Shoot 'Em Up"}, {'name': 'Say "hi"'}, {'name': 'It\\'s'}]""",
        "[{'name': 'caf\\xe9 Инди'}]",
        '[{"name": "json form"}]',
        "[{'id': 1}, {'name': None}, {'name': 'kept'}]",
    ]
    assert _names(spark, cells) == [
        ["None left"], ["A"], ["A"], ["Shoot 'Em Up", 'Say "hi"', "It's"], ["café Инди"], ["json form"], ["kept"],
    ]


def test_nested_paths_and_fallback(spark):
    plat = "[{'platform': {'id': 1, 'name': 'PC'}}, {'platform': {'name': 'Hack, Slash'}}]"
    assert _names(spark, [plat], ("platform", "name")) == [["PC", "Hack, Slash"]]
    stores = "[{'store': {'name': 'Steam'}}, {'name': 'Bare'}, {'id': 3}]"
    assert _names(spark, [stores], ("store", "name"), ("name",)) == [["Steam", "Bare"]]


def test_record_cells(spark):
    df = spark.createDataFrame([("{'owned': 5, 'beaten': 1, 'playing': 2, 'yet': None}",), ("None",), ("{'owned': 5",), (None,)], "s string")
    rows = df.select(F.from_json(pl.record_text(F.col("s")), cleaning.STATUS_RECORD, pl.LENIENT_JSON).alias("st")).collect()
    assert rows[0]["st"]["owned"] == 5 and rows[0]["st"]["yet"] is None
    assert [r["st"] for r in rows[1:]] == [None, None, None]


def test_strip_matches_python(spark):
    values = ["  a  ", "\t\nb ", "　c ", "d", "   ", "e​"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(strip_ws(F.col("s"))).collect()]
    assert got == [v.strip() for v in values]


def test_slug_key(spark):
    df = spark.createDataFrame([("itch.io",), ("  Epic Games!  ",), ("Инди",)], "s string")
    assert [r[0] for r in df.select(slug_key(F.col("s"))).collect()] == ["itch_io", "epic_games", ""]


def test_a_cell_is_rewritten_and_read_once(spark):
    """However many conditions ask for the rewritten text."""
    cells = spark.createDataFrame([("[{'a': None}]",)], "s string")
    for read in (pl.list_elements, pl.record_text):
        plan = cells.select(read(F.col("s")).alias("r"))._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("regexp_extract_all") == 1


def test_payloads_and_pages_are_read_once(spark):
    """A filter on what was read doesn't read it again, nor before small tables are spread over the cores."""
    fetches = spark.createDataFrame([(1, 2, 3, 200, '{"id": 2, "name": "made up"}')], "fetch_id long, rawg_id long, batch_id long, http_status int, payload string")
    pages = spark.createDataFrame([(1, 200, '{"results": [{"id": 2, "name": "made up"}, {"name": "no id"}, 3]}')], "page_no long, http_status int, body string")
    pages = pages.withColumn("fetched_at", F.lit("2024-01-01").cast("timestamp")).repartition(2)
    for rows, schema in ((details.flatten_details(fetches), "StructField(suggestions_count"), (list_pages.page_raw_records(pages), "StructField(results")):
        assert [(r.rawg_id, r[1] if "name" in rows.columns else r.game_name) for r in rows.collect()] == [(2, "made up")]
        assert rows._jdf.queryExecution().optimizedPlan().toString().count(schema) == 1


def test_elements_read_together_are_those_read_one_by_one(spark):
    cells = [
        '[{"title": "x", "count": "abc", "percent": 1}, {"title": "y", "count": 2, "percent": "z"}, {"title": "z", "count": 3.5, "percent": 2}]',
        '[{"title": ["a", 1]}, {}, {"title": null, "count": 99999999999999999999}, 7, {"title": "last", "percent": NaN}]', "[]", None,
    ]
    read = spark.createDataFrame([(c,) for c in cells], "s string").select(pl.list_elements(F.col("s")).alias("e"))
    one_by_one = F.transform("e", lambda e: F.from_json(e, cleaning.RATING_ELEMENT, pl.LENIENT_JSON))
    for r in read.select(one_by_one.cast("string").alias("one"), pl.parse_elements(F.col("e"), cleaning.RATING_ELEMENT).cast("string").alias("all")).collect():
        assert r.one == r.all

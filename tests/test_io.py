"""Store-page extraction, CSV round trips and idempotent batch storage."""

from __future__ import annotations

import datetime as dt
import tempfile

from ludica.sources import checkpoint as ck
from ludica.sources.store_pages import extract_store_pages, parse_store_page

# A made-up store page: unclosed tags, two Developer rows, entities, no review.
PAGE = """<html><body><div class="page_content_ctn">
<div class="apphub_AppName">  Caf&eacute; &amp; Co&#39;s Game </div>
<div class="release_date"><div class="subtitle column">Release Date:</div><div class="date">28 Jun, 2018</div></div>
<div class="dev_row"><div class="subtitle column">Developer:</div><div class="summary column"><a href="#">First Team</a></div></div>
<div class="dev_row"><div class="subtitle column">Publisher:</div><div class="summary column"><a href="#">Pub House</a></div></div>
<div class="dev_row"><div class="subtitle column">Developer:</div><div class="summary column"><a href="#">Second Team</a>, <a href="#">Third</a></div></div>
<div class="glance_tags"><a class="app_tag" href="#">
\t\tIndie\t\t</a><a class="app_tag" href="#">\n Co-op \n</a></div>
<div class="game_area_description"><p>Unclosed paragraph
</div>
"""


def test_parse_store_page_fields():
    rec = parse_store_page(PAGE)
    assert rec["game_name"] == "Café & Co's Game"
    assert rec["release_date"] == "28 Jun, 2018"
    assert rec["developers"] == ["Second Team", "Third"] and rec["publishers"] == ["Pub House"]
    assert rec["review_summary"] is None and rec["tags"] == ["Indie", "Co-op"]


def test_page_without_fields():
    rec = parse_store_page("<html><body><p>nothing here")
    assert rec == {"game_name": None, "release_date": None, "developers": [], "publishers": [], "review_summary": None, "tags": []}


def test_extract_runs_on_executors(spark):
    df = spark.createDataFrame([(1, PAGE), (2, None)], "page_id long, html string")
    out = {r["page_id"]: r for r in extract_store_pages(df).collect()}
    assert out[1]["developers"] == ["Second Team", "Third"] and out[2]["tags"] == []


def test_batches_replace_only_what_is_written(spark):
    t = dt.datetime(2026, 3, 2)
    rows = [(1, 10, 0, t, 200), (1, 10, 0, t, 200), (2, 11, 0, t, 404), (3, 12, 1, t, 200)]
    df = spark.createDataFrame(rows, "fetch_id long, rawg_id long, batch_id long, fetched_at timestamp, http_status int")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/batches"
    ck.write_batches(df, path)
    first = sorted(spark.read.parquet(path).collect())
    ck.write_batches(df.filter("batch_id = 1"), path)
    ck.write_batches(df.filter("batch_id = 0"), path)
    assert sorted(spark.read.parquet(path).collect()) == first
    summary = {r["batch_id"]: r.asDict() for r in ck.batch_summary(spark.read.parquet(path)).collect()}
    assert summary[0] == {"batch_id": 0, "n_fetches": 2, "first_fetch_id": 1, "last_fetch_id": 2, "n_ok": 1}


def test_spread_only_splits_small_scans(spark):
    from ludica.sources.tables import spread

    target = spark.sparkContext.defaultParallelism
    small = spark.range(10).coalesce(1)
    assert spread(small).rdd.getNumPartitions() == target
    wide = spark.range(100).repartition(target + 3)
    assert spread(wide).rdd.getNumPartitions() == target + 3

"""Every stage of the corpus pipeline on small made-up documents with missing ids, repeated rows and empty tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """A made-up corpus of good and bad texts, its labels and a benchmark."""
    path = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(6)
    good = lambda: " ".join(rng.choice(("the", "river", "runs", "slowly", "past", "old", "houses", "and", "trees")) for _ in range(60)) + "."
    texts = [" ".join(rng.choice(("BUY", "NOW", "$$$", "!!!")) for _ in range(60)) if i % 4 == 0 else good() for i in range(400)]
    spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts)], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(0, 400, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, "which river runs slowly past the town of Aldermere in spring")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], SCHEMA)


def _kept(stage, spark, docs, folder):
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in out.collect()), key=repr)


def test_good_documents_stay(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {i for i, _ in _kept(pipeline.keep_good, spark, docs, folder)}
    assert len(kept & {i for i in range(400) if i % 4}) > 290 and len(kept & set(range(0, 400, 4))) < 5
    assert _kept(pipeline.keep_good, spark, docs.limit(0), folder) == []


def test_one_document_of_each_group_stays(spark, folder):
    one, two = ("some text of more than five words " + end for end in ("here", "that differs from the first one in its end"))
    rows = [(3, one), (1, one), (2, two), (4, None), (5, "")]
    assert _kept(pipeline.keep_one_of_each_group, spark, _docs(spark, rows), folder) == [(1, one), (2, two), (4, None), (5, "")]
    odd = _kept(pipeline.keep_one_of_each_group, spark, _docs(spark, [*rows, (None, two), (None, one), (1, one), (None, "alone")]), folder)
    assert sorted(t for _, t in odd if t) == sorted([one, two, "alone"]) and len(odd) == 5
    assert _kept(pipeline.keep_one_of_each_group, spark, _docs(spark, []), folder) == []


def test_documents_with_benchmark_items_go(spark, folder):
    leak = "So: which river runs slowly past the town of Aldermere in spring and why"
    rows = [(1, leak), (2, "which river"), (None, leak), (None, "clean"), (3, "clean"), (3, leak), (4, None)]
    assert _kept(pipeline.drop_leaks, spark, _docs(spark, rows), folder) == sorted([(2, "which river"), (None, "clean"), (3, "clean"), (4, None)], key=repr)
    assert _kept(pipeline.drop_leaks, spark, _docs(spark, []), folder) == []


def test_secrets_are_hidden(spark, folder):
    rows = [(1, "password = 'made-up-for-this-test'"), (None, "plain"), (1, None)]  # the password is made up
    kept = _kept(pipeline.hide_secrets, spark, _docs(spark, rows), folder)
    assert len(kept) == 3 and (None, "plain") in kept and (1, None) in kept and not any("made-up" in (t or "") for _, t in kept)


def test_stages_follow_each_other(spark, folder):
    out = pipeline.run(spark, folder)
    assert 200 < out.count() <= 300 and out.columns == ["doc_id", "pieces"]

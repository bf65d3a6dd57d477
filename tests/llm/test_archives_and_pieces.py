"""Round trips through archives and through piece encoding."""

from __future__ import annotations

import hashlib
import os
import random
import tempfile

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ludica.llm.pieces import Pieces, decode_pieces, default_model, encode_texts, load_model
from ludica.llm.warc import LoserTree, archive_pages


def test_archives_give_back_every_page(spark):
    page = "<p>é" + "x" * 200
    rows = [(5, "http://www.b.org/1", page), (3, "https://b.org/1", page), (9, None, page), (4, "http://a.com", None), (6, "http://a.com", ""), (7, "a.com/q?x=1", "WARC/1.1\r\n\r\nWARC/1.1\r\n\r\n\r\n"), (8, "a.com", "short"), (10, "a.com", "short"), (None, "c.org\n", page)]
    pages = spark.createDataFrame([(i, u, h, "x") for i, u, h in rows], "page_id long, url string, html string, digest string").repartition(4)
    index = archive_pages(pages, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/a").collect()
    expected = set()
    for i, _, h in rows:
        data = (h or "").encode()
        first = 3 if h == page and i not in (3, None) else None
        expected.add((i, len(data), hashlib.sha256(data).hexdigest(), "revisit" if first else "response", first))
    assert {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in index} == expected and len(index) == len(rows)
    assert [r.url_key for r in index] == sorted(r.url_key for r in index) and index[1].url_key == "com,a)/"
    assert archive_pages(pages.limit(0), tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/a").count() == 0


def test_only_the_repeating_row_of_a_page_is_a_revisit(spark):
    first, other = "<p>first</p>" * 20, "<p>other</p>" * 20
    pages = spark.createDataFrame([(1, "http://a.example/", first), (2, "http://b.example/", first), (2, "http://b.example/", other)], "page_id long, url string, html string")
    found = {(r.page_id, r.payload_digest, r.record_type, r.refers_to) for r in archive_pages(pages, tempfile.mkdtemp(prefix="run-", dir="/tmp")).collect()}
    a, b = (hashlib.sha256(t.encode()).hexdigest() for t in (first, other))
    assert found == {(1, a, "response", None), (2, a, "revisit", 1), (2, b, "response", None)}


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(5)
    for k in range(7):
        runs = [sorted((rng.randrange(50), r) for _ in range(rng.randrange(20))) for r in range(k)]
        assert list(LoserTree([iter(run) for run in runs])) == sorted(x for run in runs for x in run)


def test_pieces_decode_to_the_same_text_whatever_the_chunks(spark):
    rng = random.Random(4)
    texts = [None, "", " ", "a ", "  two  spaces ", "▁ mark▁", "tab\tline\nend", "漢字 é ½ 　", "w" * 700, "aaaa" * 50, "".join(rng.choice("abc des nt\n漢é ") for _ in range(3000))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    model = load_model(default_model())
    whole, cut = ({r.doc_id: r for r in decode_pieces(encode_texts(docs, model, giant=giant, chunk=64), model).collect()} for giant in (10**6, 64))
    assert {i: r.text for i, r in whole.items()} == {i: r.text for i, r in cut.items()} == dict(enumerate(texts))
    assert {i: r.pieces for i, r in whole.items()} == {i: r.pieces for i, r in cut.items()}
    assert encode_texts(docs.where(F.lit(False)), model).count() == 0


def test_words_get_the_segmentation_with_the_best_score():
    own = Pieces(load_model(default_model()))
    score = {i: s for i, s in own.known.values()}

    def best(text: str) -> float:
        return max((own.known[text[:n]][1] + best(text[n:]) for n in range(1, len(text) + 1) if text[:n] in own.known), default=float("-inf")) if text else 0.0

    for word in ("unbelievable", "aaaaaaaa", "retokenized", "x1y2z3", "internationally"):
        assert sum(score[i] for i in own.word(f" {word}")) == best(f"▁{word}")
        assert own.word(f" {word}") == own.trace(f"▁{word}", len(word) + 1)


def test_texts_need_hardly_more_pieces_than_by_merging(spark):
    path = default_model()
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")
    docs = spark.read.parquet(folder).where("text is not null")
    merged = sum(map(len, SentencePieceProcessor(model_file=path).encode([r.text for r in docs.select("text").collect()])))
    assert encode_texts(docs, load_model(path)).agg(F.sum(F.size("pieces"))).first()[0] <= 1.02 * merged

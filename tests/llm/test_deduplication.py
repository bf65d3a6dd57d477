"""Deduplication against brute force over small made-up documents."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from ludica.llm import jaccard
from ludica.llm.components import components
from ludica.llm.repeated_bytes import without_repeated_bytes
from ludica.llm.repeated_phrases import repeated_words, without_repeated_phrases
from ludica.llm.suffixes import suffix_array
from ludica.llm.texts import ngrams, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def first_places(sequences: dict, size: int) -> dict:
    """The earliest (id, start) of every window of ``size`` elements."""
    first: dict = {}
    for i in sorted(k for k in sequences if k is not None):
        for at in range(len(sequences[i]) - size + 1):
            first.setdefault(sequences[i][at : at + size], (i, at))
    return first


def covered(sequence, size: int, repeats) -> list[bool]:
    out = [False] * len(sequence)
    for at in range(len(sequence) - size + 1):
        if repeats(sequence[at : at + size], at):
            out[at : at + size] = [True] * size
    return out


def test_phrases_match_brute_force(docs, texts):
    words = {i: tuple(WORD.findall(t or "")) for i, t in texts}
    first = first_places(words, 13)
    expected = Counter()
    for i, _ in texts:
        gone = covered(words[i], 13, lambda w, at: i is not None and first[w][0] < i)
        expected[(i, len(words[i]), sum(gone), " ".join(w for w, g in zip(words[i], gone, strict=True) if not g))] += 1
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in without_repeated_phrases(docs).collect()) == expected


def test_repeated_lines_of_any_length_are_removed(spark):
    rng = random.Random(5)
    lines = {n: "".join(rng.choices("abcdefgh", k=n - 1)) + "\n" for n in range(70, 85)}
    docs = spark.createDataFrame([(n, line * 6) for n, line in lines.items()], "doc_id long, text string")
    assert {r.doc_id: bytes(r.kept).decode() for r in without_repeated_bytes(docs).collect()} == lines


def test_bytes_match_brute_force(docs, texts):
    data = {i: (t or "").encode() for i, t in texts}
    first = first_places(data, 100)
    expected = Counter()
    for i, _ in texts:
        gone = np.array(covered(data[i], 100, lambda w, at: i is not None and first[w] != (i, at)), bool)
        kept = np.frombuffer(data[i], np.uint8)[~gone].tobytes()
        expected[(i, len(data[i]), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.md5(kept).hexdigest())] += 1
    rows = without_repeated_bytes(docs).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.md5(r.kept).hexdigest()) for r in rows) == expected


@pytest.mark.parametrize("keys_per_tile", [jaccard.KEYS_PER_TILE, 400])
def test_near_duplicates_match_brute_force(docs, texts, monkeypatch, keys_per_tile):
    monkeypatch.setattr(jaccard, "KEYS_PER_TILE", keys_per_tile)
    sets: dict = {}
    for i, t in texts:
        w = WORD.findall((t or "").translate(LOWER))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    ids = sorted(i for i in sets if i is not None)
    for _ in ids:
        for a in ids:
            for b in ids:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in ids):
            break
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in jaccard.near_duplicate_groups(docs).collect()}
    assert got == {(i, len(s), root[i]) for i, s in sets.items()}


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    for job in (without_repeated_phrases, without_repeated_bytes, jaccard.near_duplicate_groups):
        assert job(none).count() == 0


def test_chains_are_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(90, 91), (91, 91)], "a long, b long")
    assert {(r.node, r.root) for r in components(edges).collect()} == {(i, 1) for i in range(1, 41)} | {(90, 90), (91, 90)}


@pytest.mark.parametrize("letters", [1, 2, 5])
def test_suffix_arrays_are_sorted(letters):
    text = np.append(np.random.default_rng(letters).integers(1, letters + 1, 700), 0).astype(np.uint16)
    key = text.astype(">u2").tobytes()
    assert [key[2 * i : 2 * i + 200] for i in suffix_array(text, 100)] == sorted(key[2 * i : 2 * i + 200] for i in range(len(text)))


def test_a_text_of_very_many_words_takes_two_characters_each():
    rng = random.Random(8)
    texts = [" ".join(str(rng.randrange(400)) for _ in range(300)) for _ in range(2)]
    texts.append(" ".join([*texts[0].split()[40:90], "new", *texts[1].split()[5:30], *texts[0].split()[250:]]))
    data = [t.encode() for t in texts]
    found = words(np.cumsum([0, *map(len, data)]), np.frombuffer(b"".join(data), np.uint8))
    key, inside = ngrams(found, 13)
    own = np.flatnonzero((found.doc[: len(key)] == 2) & inside)
    shared = [None, None, np.sort(key[own][np.isin(key[own], key[found.doc[: len(key)] < 2])]).tobytes()]
    few, many = (repeated_words(found, [1, 2, 3], shared, 13, letters) for letters in (1_000_000, 10))
    assert few.sum() == 125 and np.array_equal(few, many)


def test_rows_that_repeat_an_id_are_one_set(spark):
    rng = random.Random(9)
    a, b = (" ".join(str(rng.randrange(10**6)) for _ in range(60)) for _ in range(2))
    docs = spark.createDataFrame([(1, a), (2, a), (2, b), (3, b), (4, a)], "doc_id long, text string")
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in jaccard.near_duplicate_groups(docs).collect()} == {(1, 56, 1), (2, 112, 2), (3, 56, 3), (4, 56, 1)}


def test_many_copies_are_one_group(spark):
    docs = spark.range(1, 400).selectExpr("id as doc_id", "if(id % 3 = 0, 'one text that many pages have', concat_ws(' ', id, id + 1, id + 2, id + 3, id + 4, id + 5)) as text")
    assert {r.component_id for r in jaccard.near_duplicate_groups(docs).where("doc_id % 3 = 0").collect()} == {3}

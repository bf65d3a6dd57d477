"""Remove word passages that an earlier document already has.

Windows of consecutive words that also occur in a document of smaller id are found first,
by bringing equal window hashes together. Runs of such windows are the confirmed passages.
Every task then compiles one Aho-Corasick automaton from the passages confirmed in its
documents, each word standing for one character, and streams all of its documents through
it to locate every occurrence. No document meets passages that it can't contain, so the
work grows with the text and not with text times passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludica.llm.shared_keys import bucket_count, shared_keys, unpacked_keys
from ludica.llm.texts import Words, ngrams, slices, string_buffers, words

#: Consecutive words that make a passage.
WINDOW = 13
#: Text bytes that share one automaton; a longer text has one of its own.
SHARD_BYTES = 2 << 20
#: Distinct words that one character each can stand for.
LETTERS = 1_000_000

_SURROGATES = 0xD800


def _as_characters(found: Words, letters: int = LETTERS) -> tuple[str, int]:
    """The words as a string of equal words by equal characters, and how many characters each word takes.

    More than ``letters`` distinct words take two characters, from two alphabets, so that no
    match can begin in the middle of a word.
    """
    distinct, code = np.unique(found.key, return_inverse=True)
    code = code.astype(np.uint32)
    if len(distinct) > letters:
        pairs = np.column_stack([0x10000 + (code >> 16), 0x20000 + (code & 0xFFFF)])
        return pairs.astype("<u4").tobytes().decode("utf-32-le"), 2
    code += 1
    return np.where(code >= _SURROGATES, code + 0x800, code).astype("<u4").tobytes().decode("utf-32-le"), 1


def _passages(flagged: np.ndarray, window: int) -> Iterator[tuple[int, int]]:
    """Word ranges covered by runs of consecutive flagged windows."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flagged.astype(np.int8), [0]))))
    for start, end in zip(edges[0::2], edges[1::2], strict=True):
        yield int(start), int(end) + window - 1


def repeated_words(found: Words, ids: list[int | None], shared: list[bytes | None], window: int, letters: int = LETTERS) -> np.ndarray:
    """Mark the words covered by a passage that a document of smaller id already has."""
    covered = np.zeros(len(found.key) + 1, np.int64)
    if not any(shared):
        return covered[:-1] > 0
    key, inside = ngrams(found, window)
    text, width = _as_characters(found, letters)
    first = np.searchsorted(found.doc, np.arange(len(ids) + 1))
    automaton = ahocorasick.Automaton()
    for i, own in enumerate(shared):
        if own:
            a, b = int(first[i]), min(int(first[i + 1]), len(key))
            for start, end in _passages(np.isin(key[a:b], unpacked_keys(own)) & inside[a:b], window):
                passage = text[(a + start) * width : (a + end) * width]
                automaton.add_word(passage, (end - start, min(ids[i], automaton.get(passage, (0, ids[i]))[1])))
    if not len(automaton):
        return covered[:-1] > 0
    automaton.make_automaton()
    for i, own in enumerate(ids):
        if own is not None:
            a = int(first[i])
            for last, (length, confirmed) in automaton.iter(text[a * width : int(first[i + 1]) * width]):
                last //= width
                if own >= confirmed:  # an earlier document than that may be the first to have it
                    covered[a + last + 1 - length] += 1
                    covered[a + last + 1] -= 1
    return np.cumsum(covered)[:-1] > 0


def without_repeated_phrases(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each document without the passages that a document of smaller ``doc_id`` already has.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A word goes if it lies in
    ``window`` consecutive words that also occur in a document of smaller id, judged on the
    texts as given. Returns ``doc_id``, ``n_words``, ``n_removed``, ``spans`` (removed word
    ranges, end exclusive) and ``kept_text`` (kept words joined by one space). Null and blank
    texts have no words; a row without ``doc_id`` keeps all of its words; rows that repeat a
    ``doc_id`` are each judged against smaller ids only; an empty table gives an empty result.
    """

    def window_keys(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = words(offsets, data)
        key, inside = ngrams(found, window)
        return found.doc[: len(key)][inside], key[inside]

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = string_buffers(batch.column("text"))
            for a, b in slices(offsets, SHARD_BYTES):
                part = batch.slice(a, b - a)
                at = offsets[a : b + 1] - offsets[a]
                own = data[offsets[a] : offsets[b]]
                found = words(at, own)
                gone = repeated_words(found, part.column("doc_id").to_pylist(), part.column("keys").to_pylist(), window)
                first = np.searchsorted(found.doc, np.arange(b - a + 1))
                kept, removed, spans = [], [], []
                for i in range(b - a):
                    mine = gone[first[i] : first[i + 1]]
                    text = own[at[i] : at[i + 1]].tobytes().split()
                    removed.append(int(mine.sum()))
                    spans.append(np.flatnonzero(np.diff(np.concatenate(([0], mine.astype(np.int8), [0])))).reshape(-1, 2).tolist() if removed[-1] else [])
                    kept.append(b" ".join(text if not removed[-1] else [text[k] for k in np.flatnonzero(~mine)]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(first), pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.list_(pa.list_(pa.int64()))), pa.array(kept, pa.binary()).cast(pa.string(), safe=False)],
                    ["doc_id", "n_words", "n_removed", "spans", "kept_text"],
                )

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    shared = shared_keys(docs, window_keys, bucket_count(docs, 7), earlier=True)
    return docs.join(shared, "doc_id", "left").mapInArrow(strip, "doc_id long, n_words long, n_removed long, spans array<array<long>>, kept_text string")


def phrase_dedup_digest(spark: SparkSession, src_dir: str) -> DataFrame:
    """Counts and a digest of what phrase deduplication keeps of every document."""
    kept = without_repeated_phrases(spark.read.parquet(f"{src_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "spans")

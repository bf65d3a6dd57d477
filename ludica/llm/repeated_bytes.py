"""Remove byte strings that occur earlier in the corpus, with suffix arrays.

Every 100-byte string picks an anchor among the short strings inside it, by content, so equal
strings have equal anchors. Stretches whose anchor occurs nowhere else can't repeat and stay
where they are. The others are dealt to shards by anchor, each distinct stretch once, and a
shard's suffix array brings equal strings together, which tells the first of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludica.llm.shared_keys import bucket_count, shared_keys, unpacked_keys
from ludica.llm.suffixes import common_prefixes, ranges, suffix_array
from ludica.llm.texts import _BASE, _BYTE, mix, slices, string_buffers

#: Bytes in a repeated string, and in the strings that anchors are picked from.
LENGTH, GRAM = 100, 24
WIDTH = LENGTH - GRAM + 1  # short strings in each
SLICE_BYTES = 1 << 20
#: Text bytes for each shard; a shard holds the repeated stretches among them, about a third as much.
BYTES_PER_SHARD = 4 << 20

_SPANS = "doc_id long, starts binary, ends binary"


def _sliding(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) of every WIDTH consecutive values."""
    width, best = 1, values
    while 2 * width <= WIDTH:
        best = pick(best[:-width], best[width:])
        width *= 2
    return pick(best[: len(values) - WIDTH + 1], best[WIDTH - width :])


def stretches(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, first and last start, and anchor of each run of strings that share an anchor; where the anchor recurs in a run."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64), np.zeros(0, bool))
    grams, size = {1: _BYTE[data]}, 1
    while size < 16:
        part = grams[size]
        grams[2 * size] = part[:-size] * np.uint64(pow(_BASE, size, 2**64)) + part[size:]
        size *= 2
    gram = mix(grams[16][: len(data) - GRAM + 1] * np.uint64(pow(_BASE, 8, 2**64)) + grams[8][16 : 16 + len(data) - GRAM + 1])
    least = _sliding(gram, np.minimum)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    inside = np.arange(n) + LENGTH <= offsets[row + 1]
    new = np.ones(n, bool)
    new[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1])
    start = np.flatnonzero(new & inside)
    ends = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True))
    # short strings that are the anchor of some string; if two neighbours among them are equal and close, a run holds both:
    # in each of some strings, or at a distance of WIDTH in two strings that follow each other
    padded = np.concatenate([np.zeros(WIDTH - 1, np.uint64), least, np.zeros(WIDTH - 1, np.uint64)])
    chosen = np.flatnonzero(_sliding(padded, np.maximum) == gram)
    twice = np.flatnonzero((gram[chosen[1:]] == gram[chosen[:-1]]) & (np.diff(chosen) <= WIDTH))
    both = np.zeros(n + 1, np.int64)
    np.add.at(both, np.maximum(np.minimum(chosen[twice + 1] - WIDTH + 1, chosen[twice]), 0), 1)
    np.add.at(both, np.minimum(chosen[twice] + 1, n), -1)
    both = np.concatenate(([0], np.cumsum(np.cumsum(both)[:-1] > 0)))
    return row[start], start, ends, least[start], both[ends + 1] > both[start]


def _anchors(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    out = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for a, b in slices(offsets, SLICE_BYTES):
        row, _, _, anchor, _ = stretches(offsets[a : b + 1] - offsets[a], data[offsets[a] : offsets[b]])
        out.append((row + a, anchor))
    return np.concatenate([r for r, _ in out]), np.concatenate([k for _, k in out])


def _spans(ids: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Table:
    """One row for each document with its packed byte ranges."""
    order = np.lexsort((start, ids))
    ids, start, end = ids[order], start[order], end[order]
    at = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1]))) if len(ids) else np.zeros(0, np.int64)
    cuts = [*at.tolist(), len(ids)]
    return pa.table({"doc_id": pa.array(ids[at], pa.int64()), "starts": pa.array([start[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary()), "ends": pa.array([end[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary())})


def later_copies(texts: list[bytes], ids: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte ranges (document, start, end) of the strings that occur earlier among ``texts``.

    ``ids`` and ``start`` tell where in the corpus each text lies.
    """
    order = np.lexsort((start, ids))
    first: dict[bytes, int] = {}
    source = np.array([first.setdefault(texts[i], i) for i in order], np.int64)
    again = order[(ids[order] != ids[source]) | (start[order] != start[source])]
    length = np.array([len(t) for t in texts], np.int64)
    kept = np.array(list(first.values()), np.int64)  # in corpus order
    data = np.frombuffer(b"\0".join([*first, b"\0" * 8]), np.uint8)
    size = length[kept]
    begin = np.cumsum(size + 1) - size - 1
    text = data.astype(np.uint16) + 2
    text[begin[1:] - 1] = 1
    text[begin[-1] + size[-1] :] = 1
    text[-1] = 0
    window = np.zeros(len(data), bool)
    window[ranges(begin, size - LENGTH + 1)] = True
    suffixes = suffix_array(text, LENGTH)
    suffixes = suffixes[window[suffixes]]
    place = np.repeat(np.arange(len(kept)), size - LENGTH + 1)
    inside = ranges(np.zeros(len(kept), np.int64), size - LENGTH + 1)
    # corpus order of all strings: document, then start
    by_place = np.empty(len(inside), np.int64)
    by_place[np.lexsort((start[kept][place] + inside, ids[kept][place]))] = np.arange(len(inside))
    rank = np.empty(len(data), np.int64)
    rank[window] = by_place
    fresh = common_prefixes(data, suffixes, LENGTH)[suffixes] < LENGTH
    fresh[:1] = True
    at = np.flatnonzero(fresh)
    least = np.repeat(np.minimum.reduceat(rank[suffixes], at), np.diff(np.append(at, len(suffixes))))
    # strings of one place in the corpus can reach a shard twice, so places count, not ranks
    where = np.empty((len(inside), 2), np.int64)
    where[by_place] = np.column_stack([ids[kept][place], start[kept][place] + inside])
    repeated = np.zeros(len(data) + 1, bool)
    repeated[suffixes] = (where[rank[suffixes]] != where[least]).any(1)
    edges = np.flatnonzero(repeated[1:] != repeated[:-1]) + 1
    if repeated[0]:
        edges = np.append(0, edges)
    a, b = edges[0::2], edges[1::2]
    owner = np.searchsorted(begin, a, "right") - 1
    moved = start[kept[owner]] - begin[owner]
    return np.concatenate([ids[again], ids[kept[owner]]]), np.concatenate([start[again], a + moved]), np.concatenate([start[again] + length[again], b + moved + LENGTH - 1])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and arrays of packed ``starts`` and ``ends`` of the bytes that occur earlier, for documents with any."""
    shards = bucket_count(docs, BYTES_PER_SHARD / 1_500_000)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # filtered here, so that this reading of the texts and the last one stay alike and are shuffled once
            batch = batch.filter(batch.column("doc_id").is_valid())
            ids = batch.column("doc_id").to_numpy()
            offsets, data = string_buffers(batch.column("text"))
            held = batch.column("keys")
            for a, b in slices(offsets, SLICE_BYTES):
                own, at = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
                row, first, last, anchor, take = stretches(at, own)
                bound = np.searchsorted(row, np.arange(b - a + 1))
                for i in range(b - a):
                    mine = anchor[bound[i] : bound[i + 1]]
                    _, back, count = np.unique(mine, return_inverse=True, return_counts=True)
                    take[bound[i] : bound[i + 1]] |= count[back] > 1
                    if held[a + i].is_valid:
                        take[bound[i] : bound[i + 1]] |= np.isin(mine, unpacked_keys(held[a + i].as_py()))
                row, first, last, anchor = row[take], first[take], last[take] + LENGTH, anchor[take]
                owner, start = ids[a:b][row], first - at[row]
                whole = own.tobytes()
                texts = [whole[s:e] for s, e in zip(first.tolist(), last.tolist(), strict=True)]
                # repeats within the slice are settled here, so a common passage is sent once
                seen: dict[bytes, int] = {}
                source = np.zeros(len(texts), np.int64)
                for i in np.lexsort((start, owner)).tolist():
                    source[i] = seen.setdefault(texts[i], i)
                known = (owner != owner[source]) | (start != start[source])
                sent = np.array(sorted(seen.values(), key=lambda i: anchor[i] % np.uint64(shards)), np.int64)
                shard = (anchor[sent] % np.uint64(shards)).astype(np.int64)
                cuts = [*np.flatnonzero(np.diff(shard, prepend=-1)).tolist(), len(sent)]
                rows = [(int(shard[s]), owner[sent[s:e]].tobytes(), start[sent[s:e]].tobytes(), (last - first)[sent[s:e]].tobytes(), b"".join(texts[i] for i in sent[s:e])) for s, e in zip(cuts, cuts[1:], strict=False)]
                if known.any():
                    rows.append((shards + int(owner[known][0]) % shards, owner[known].tobytes(), start[known].tobytes(), (last - first)[known].tobytes(), b""))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), *[pa.binary()] * 4), strict=True)], ["shard", "ids", "starts", "lengths", "bytes"])

    def settle(which: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        ids, start, length = (string_buffers(table.column(c))[1].view(np.int64) for c in ("ids", "starts", "lengths"))
        if which[0].as_py() >= shards or not len(ids):
            return _spans(ids, start, start + length)
        whole, ends = string_buffers(table.column("bytes"))[1].tobytes(), np.cumsum(length)
        return _spans(*later_copies([whole[s:e] for s, e in zip((ends - length).tolist(), ends.tolist(), strict=True)], ids, start))

    anchored = docs.join(shared_keys(docs, _anchors, bucket_count(docs, 35), earlier=False), "doc_id", "left")
    packed = anchored.mapInArrow(cut, "shard long, ids binary, starts binary, lengths binary, bytes binary")
    return packed.groupBy("shard").applyInArrow(settle, _SPANS).groupBy("doc_id").agg(F.collect_list("starts").alias("starts"), F.collect_list("ends").alias("ends"))


def without_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Each document without the bytes of 100-byte strings that occur earlier.

    Earlier means in a document of smaller ``doc_id``, or before in the same one; strings may
    overlap, and are judged on the texts as given, in UTF-8. Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept`` (binary, as a cut can fall inside
    a character). Null texts are empty; a row without ``doc_id`` keeps all its bytes; rows that
    repeat a ``doc_id`` are each judged as the text of that document; other columns are ignored.
    """

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = string_buffers(batch.column("text"))
            removed, runs, kept = [], [], []
            for i, (starts, ends) in enumerate(zip(batch.column("starts").to_pylist(), batch.column("ends").to_pylist(), strict=True)):
                own = data[offsets[i] : offsets[i + 1]]
                if starts:
                    depth = np.zeros(len(own) + 1, np.int64)
                    for blob, by in ((starts, 1), (ends, -1)):
                        np.add.at(depth, np.minimum(np.frombuffer(b"".join(blob), np.int64), len(own)), by)
                    gone = np.cumsum(depth)[:-1] > 0
                    removed.append(int(gone.sum()))
                    runs.append(int((gone & ~np.append(False, gone[:-1])).sum()))
                    own = own[~gone]
                else:
                    removed.append(0)
                    runs.append(0)
                kept.append(own.tobytes())
            columns = [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return docs.join(repeated_spans(docs), "doc_id", "left").mapInArrow(strip, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def byte_dedup_digest(spark: SparkSession, src_dir: str) -> DataFrame:
    """Counts and a digest of what byte-level deduplication keeps of every document."""
    return without_repeated_bytes(spark.read.parquet(f"{src_dir}/documents.parquet")).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

"""Which hashed features does a document share with other documents?

Each task packs the distinct keys of its documents into one row for each key bucket. A
bucket brings equal keys together and hands the shared ones on, packed again into one row for each
part of the documents, where every document collects its own. A key
that many documents hold reaches its bucket once for each packed block, not once for each
document, since a block settles its own repeats before anything is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludica.llm.suffixes import ranges
from ludica.llm.texts import binary_array, slices, string_buffers

#: Keys that one bucket holds on average, which bounds a task's memory.
KEYS_PER_BUCKET = 1_500_000
#: Text bytes packed at once.
BLOCK_BYTES = 2 << 20

#: Packed keys: documents, how many keys each has, and the keys.
_ENTRIES = "ids binary, sizes binary, keys binary"

Extract = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def bucket_count(docs: DataFrame, bytes_per_key: float) -> int:
    """Buckets for the keys of all texts, from the total text size."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(1, math.ceil(total / bytes_per_key / KEYS_PER_BUCKET))


def _runs(values: np.ndarray) -> np.ndarray:
    """Start of each run of equal values."""
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.zeros(0, np.int64)


def _least(values: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest value and length of each run."""
    return (np.minimum.reduceat(values, at) if len(at) else values[:0]), np.diff(np.append(at, len(values)))


def _packed(part: np.ndarray, ids: np.ndarray, keys: np.ndarray) -> pa.Table:
    """One row for each part, with its keys by document: ``ids`` and ``sizes`` tell whose they are and how many.

    The entries must be in the order of parts, and of documents within a part.
    """
    own = np.flatnonzero(np.concatenate(([True], (ids[1:] != ids[:-1]) | (part[1:] != part[:-1])))) if len(ids) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(own, len(ids))).astype(np.int32)
    at = _runs(part[own])
    cuts = np.append(at, len(own))
    return pa.table({"part": pa.array(part[own][at], pa.int64()), "ids": binary_array(cuts * 8, ids[own]), "sizes": binary_array(cuts * 4, sizes), "keys": binary_array(np.append(own[at], len(ids)) * 8, keys)})


def _unpacked(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Document and key of every entry of packed rows."""
    ids, sizes, keys = (string_buffers(table.column(c))[1].view(t) for c, t in (("ids", np.int64), ("sizes", np.int32), ("keys", np.uint64)))
    return np.repeat(ids, sizes), keys


def shared_keys(docs: DataFrame, extract: Extract, buckets: int, earlier: bool) -> DataFrame:
    """Keys that a document shares with others: ``doc_id``, ``keys`` (packed 64-bit integers, in order).

    ``extract`` maps row offsets and bytes to (row index, key) pairs. With ``earlier``, only
    keys that also occur in a document of smaller ``doc_id`` are returned. Rows without a
    ``doc_id`` take no part; documents that share nothing get no row.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            offsets, data = string_buffers(batch.column("text"))
            for a, b in slices(offsets, BLOCK_BYTES):
                by_id = np.sort(all_ids[a:b])
                row, key = extract(offsets[a : b + 1] - offsets[a], data[offsets[a] : offsets[b]])
                rank = np.searchsorted(by_id, all_ids[a:b])[row]
                order = np.argsort(key)
                key, rank = key[order], rank[order]
                at = _runs(key)
                least, sizes = _least(rank, at)
                known = rank != np.repeat(least, sizes)
                if not earlier:
                    known = np.repeat(np.logical_or.reduceat(known, at), sizes) if len(at) else known
                settled = np.full(known.sum(), buckets + int(by_id[0]) % buckets)
                bucket, whose = np.concatenate([(key[at] % np.uint64(buckets)).astype(np.int64), settled]), np.concatenate([least, rank[known]])
                order = np.argsort(bucket * len(by_id) + whose)
                yield from _packed(bucket[order], by_id[whose[order]], np.concatenate([key[at], key[known]])[order]).to_batches()

    def settle(which: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        ids, keys = _unpacked(table)
        if which[0].as_py() < buckets:
            order = np.argsort(keys)
            ids, keys = ids[order], keys[order]
            at = _runs(keys)
            least, sizes = _least(ids, at)
            shared = ids != np.repeat(least, sizes)
            if not earlier and len(at):
                shared = np.repeat(np.logical_or.reduceat(shared, at), sizes)
            ids, keys = ids[shared], keys[shared]
        order = np.argsort(ids)
        ids, keys = ids[order], keys[order]
        at = _runs(ids)
        sizes, by_part = np.diff(np.append(at, len(ids))), np.argsort(ids[at] % buckets, kind="stable")
        order = ranges(at[by_part], sizes[by_part])
        return _packed(ids[order] % buckets, ids[order], keys[order])

    def collect(table: pa.Table) -> pa.Table:
        """One row for each document of a part, with its keys in order."""
        ids, keys = _unpacked(table)
        order = np.lexsort((keys, ids))
        ids, keys = ids[order], keys[order]
        new = np.ones(len(ids), bool)
        new[1:] = (ids[1:] != ids[:-1]) | (keys[1:] != keys[:-1])
        ids, keys = ids[new], keys[new]
        at = _runs(ids)
        return pa.table({"doc_id": pa.array(ids[at], pa.int64()), "keys": binary_array(np.append(at, len(ids)) * 8, keys)})

    packed = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, f"bucket long, {_ENTRIES}")
    return packed.groupBy("bucket").applyInArrow(settle, f"part long, {_ENTRIES}").groupBy("part").applyInArrow(collect, "doc_id long, keys binary")


def unpacked_keys(keys: bytes | None) -> np.ndarray:
    """The keys of one document, in order and without repeats."""
    return np.frombuffer(keys or b"", np.uint64)

"""Vectorised word and n-gram hashing over Arrow string columns.

Words are maximal runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. A word's 64-bit hash depends on its bytes alone, so equal words
get equal hashes on every executor. Hash equality stands for word equality: among n
different keys about n * n / 2**65 pairs collide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes hashed at once, which bounds the memory of the intermediate arrays.
BLOCK = 1 << 19
#: Longer words are hashed one by one.
LONG_WORD = 1 << 12

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


#: Powers of the base and of its inverse, made when first needed.
_POWERS: list[np.ndarray] = []


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys, so that any bits of the result can pick a bucket."""
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(32))


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row offsets and bytes of a string or binary column; nulls count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or offsets is None:
        return np.zeros(len(column) + 1, np.int64), np.zeros(0, np.uint8)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return at - at[0], whole[at[0] : at[-1]]


def binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Binary column of the slices of ``data`` between consecutive byte offsets."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data).view(np.uint8))])


def slices(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about ``size`` bytes; a longer row stands alone."""
    row, last = 0, len(offsets) - 1
    while row < last:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, end
        row = end


@dataclass
class Words:
    """The words of some documents: byte range, document index and hash of each."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    key: np.ndarray


def words(offsets: np.ndarray, data: np.ndarray, lower: bool = False) -> Words:
    """Words of the documents that lie between ``offsets`` in ``data``.

    With ``lower``, the letters A to Z count as their lower-case forms.
    """
    solid = ~_SPACE[data]
    begin, stop = solid.copy(), solid.copy()
    begin[1:] &= ~solid[:-1]
    stop[:-1] &= ~solid[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begin[cuts] = solid[cuts]
    stop[cuts - 1] = solid[cuts - 1]
    start, end = np.flatnonzero(begin), np.flatnonzero(stop) + 1
    key = np.empty(len(start), np.uint64)
    table = _BYTE[_LOWER] if lower else _BYTE
    up, down = _POWERS or _POWERS.extend((_powers(_BASE, BLOCK), _powers(pow(_BASE, -1, 2**64), BLOCK))) or _POWERS
    at = 0
    while at < len(start):
        upto = int(np.searchsorted(end, start[at] + BLOCK - 1, "right"))
        if upto > at:
            origin = start[at]
            sums = np.zeros(end[upto - 1] - origin + 1, np.uint64)
            np.cumsum(table[data[origin : end[upto - 1]]] * up[: len(sums) - 1], out=sums[1:])
            left = start[at:upto] - origin
            key[at:upto] = (sums[end[at:upto] - origin] - sums[left]) * down[left]
        at = max(upto, at + 1)
    for i in np.flatnonzero(end - start > LONG_WORD):
        text = data[start[i] : end[i]]
        key[i] = int.from_bytes(hashlib.blake2b((_LOWER[text] if lower else text).tobytes(), digest_size=8).digest(), "little")
    return Words(start, end, np.searchsorted(offsets, start, "right") - 1, mix(key))


def ngrams(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the n words from each word on, and whether they lie in one document."""
    count = max(0, len(found.key) - n + 1)
    key = np.zeros(count, np.uint64)
    for j in range(n):
        key = key * np.uint64(_BASE) + found.key[j : j + count]
    return mix(key), found.doc[:count] == found.doc[n - 1 : n - 1 + count]

"""Suffix arrays by induced sorting, a character bucket at a time."""

from __future__ import annotations

import numpy as np


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... of each range, one after another."""
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + length, length)


def _induce(text: np.ndarray, small: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order all suffixes, given the order of the leftmost-smaller ones.

    A suffix follows from the one a character later. Each step takes what a bucket has gained and
    adds the suffixes before it to their own buckets, all at once.
    """
    count = np.bincount(text)
    tail = np.cumsum(count)
    head = tail - count
    out = np.full(len(text), -1, np.int32)
    seeds = seeds[np.argsort(text[seeds], kind="stable")]
    seed_at = np.searchsorted(text[seeds], np.arange(len(count) + 1))
    filled, free = head.copy(), tail.copy()

    def before(found: np.ndarray, kind: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        found = found[found > 0] - 1
        found = found[small[found] == kind]
        own = text[found]
        order = np.argsort(own, kind="stable")
        own = own[order]
        first = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1]))) if len(own) else np.zeros(0, np.int64)
        size = np.diff(np.append(first, len(own)))
        return found[order], own[first], size, np.arange(len(own)) - np.repeat(first, size)

    for c in np.flatnonzero(count):
        done = head[c]
        while True:
            new, last = out[done : filled[c]], done == filled[c]
            done = filled[c]
            found, chars, size, nth = before(seeds[seed_at[c] : seed_at[c + 1]] if last else new, False)
            out[np.repeat(filled[chars], size) + nth] = found
            filled[chars] += size
            if last:
                break
    out[0], free[0] = len(text) - 1, 0
    for c in np.flatnonzero(count)[::-1]:
        done = tail[c]
        while True:
            new, last = out[free[c] : done][::-1], done == free[c]
            done = free[c]
            found, chars, size, nth = before(out[head[c] : filled[c]][::-1] if last else new, True)
            out[np.repeat(free[chars], size) - 1 - nth] = found
            free[chars] -= size
            if last:
                break
    return out


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, sorted by their first ``depth`` characters at least.

    ``text`` holds small non-negative integers and ends in its only 0. Suffixes are classified as
    smaller or larger than their successor; the substrings between leftmost-smaller ones are
    sorted and named, the string of names is sorted in turn, and the rest is induced from that.
    """
    step = np.sign(np.diff(text.astype(np.int32)))
    change = np.append(np.flatnonzero(step), len(step))
    small = np.append(step, 1)[change[np.searchsorted(change, np.arange(len(text)))]] > 0
    least = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    place = np.full(len(text), -1, np.int64)
    place[least] = np.arange(len(least))
    order = _induce(text, small, least)
    order = order[place[order] >= 0]
    length = np.diff(np.append(least, len(text) - 1))[place[order]] + 1
    same = np.concatenate(([False], length[1:] == length[:-1]))
    at = np.flatnonzero(same)
    if len(at):
        equal = text[ranges(order[at], length[at])] == text[ranges(order[at - 1], length[at])]
        same[at] = np.logical_and.reduceat(equal, np.cumsum(length[at]) - length[at])
    name = np.empty(len(least), np.int64)
    name[place[order]] = np.cumsum(~same)
    known = 1  # names that decide the order so far, each at least two characters long
    while name.max(initial=0) < len(name) and 2 * known < depth + 2:
        later = np.zeros(len(name), np.int64)
        later[:-known] = name[known:]
        name = np.unique(name * (len(name) + 1) + later, return_inverse=True)[1] + 1
        known *= 2
    return _induce(text, small, least[np.argsort(name, kind="stable")])


def common_prefixes(data: np.ndarray, suffixes: np.ndarray, most: int) -> np.ndarray:
    """For each position in text order, the bytes it shares with its predecessor in the suffix array, up to ``most``.

    Positions must have ``most`` bytes left, and a few more follow in ``data``.
    """
    before = np.full(len(data), -1, np.int64)
    before[suffixes[1:]] = suffixes[:-1]
    shared = np.zeros(len(data), np.int32)
    eight = np.ndarray(len(data) - 7, np.uint64, data, strides=(1,))
    live = suffixes[before[suffixes] >= 0].astype(np.int64)
    for start in [*range(0, most - 7, 8), most - 8]:
        live = live[eight[live + start] == eight[before[live] + start]]
        shared[live] = start + 8
    return shared

"""Score documents by cross-entropy difference between a target and a background language model.

Both models are word bigram models over all words. A document's score is the mean over
its words of the target model's loss less the background model's: the lower, the more it
reads like the target. Only the most frequent words are known everywhere. Every other word
has a bucket, which gets its occurrences with the words beside them, counts them, and returns
each document's share of loss. A document's own words and bigrams don't count for it there,
so texts of the target have no advantage.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludica.llm.components import stored
from ludica.llm.shared_keys import bucket_count
from ludica.llm.texts import Words, mix, slices, string_buffers, words

#: Most words that are counted and scored in place: these, and pairs of them, can be too frequent for one bucket.
HEAD = 1000
#: In place of a frequent word's number: any other word, and no word.
OTHER, NONE = HEAD, HEAD + 1
#: Weight of the word frequencies against the bigram counts, in words.
SMOOTHING = 30.0
SLICE_BYTES = 4 << 20
#: Whose words: of the target, of a document with an id, or both.
TARGET, NAMED = 1, 2
_PACKED = "bucket long, ids binary, keys binary, counts binary"


def _sums(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sums of their weights (a row for each key, a column for each kind)."""
    order = np.argsort(keys)
    keys = keys[order]
    at = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    return keys[at], np.add.reduceat(weights[order], at) if len(at) else weights[:0]


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, Words]]:
    """Ids, whether there is one, target marks and words of documents, a few MB at a time."""
    for batch in batches:
        offsets, data = string_buffers(batch.column("text"))
        named = batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
        ids, target = batch.column("doc_id").fill_null(0).to_numpy(), batch.column("target").to_numpy(zero_copy_only=False).astype(bool)
        for a, b in slices(offsets, SLICE_BYTES):
            yield ids[a:b], named[a:b], target[a:b], words(offsets[a : b + 1] - offsets[a], data[offsets[a] : offsets[b]])


def _rows(rows: list[tuple[int, bytes, bytes, bytes]]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), *[pa.binary()] * 3), strict=True)], ["bucket", "ids", "keys", "counts"])


def _column(table: pa.Table, name: str, kind: Any) -> np.ndarray:
    return string_buffers(table.column(name))[1].view(kind)


def _dealt(bucket: np.ndarray, *columns: np.ndarray) -> list[tuple[Any, ...]]:
    """A packed row for each bucket; ``columns`` must be ordered by bucket."""
    cuts = [*np.flatnonzero(np.diff(bucket, prepend=-1)).tolist(), len(bucket)]
    return [(int(bucket[a]), *(c[a:b].tobytes() for c in columns)) for a, b in zip(cuts, cuts[1:], strict=False)]


def _others(key: np.ndarray, ids: np.ndarray, whose: np.ndarray) -> np.ndarray:
    """How often each row's key occurs outside of its own document: background and target counts."""

    def totals(key: np.ndarray, once: np.ndarray) -> np.ndarray:
        order = np.argsort(key)
        key = key[order]
        at = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        out = np.empty(len(key), np.int64)
        out[order] = np.repeat(np.add.reduceat(once[order], at), np.diff(np.append(at, len(key))))
        return out

    if not len(key):
        return np.zeros((0, 2), np.int64)
    once = np.where(whose & TARGET, 1 << 32, 1)  # both counts in one number
    both = totals(key, once) - totals(mix(key + mix(ids.astype(np.uint64))), np.where(whose & NAMED, once, 0))
    return np.column_stack([both & 0xFFFFFFFF, both >> 32])


def _frequent_words(texts: DataFrame, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Hashes of the ``HEAD`` most frequent words, sorted; their background and target counts; the totals of all words; and the number of distinct words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, target, found in _texts(batches):
            key, sums = _sums(found.key, np.column_stack([~target[found.doc], target[found.doc]]).astype(np.int64))
            bucket = (key % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            yield _rows([(b, b"", k, c) for b, k, c in _dealt(bucket[order], key[order], sums[order])])

    def settle(table: pa.Table) -> pa.Table:
        """The most frequent words of a bucket, and a row without a key for the rest."""
        key, sums = _sums(_column(table, "keys", np.uint64), _column(table, "counts", np.int64).reshape(-1, 2))
        key = key.view(np.int64)
        top = np.lexsort((key, -sums.sum(1)))[:HEAD]
        counts = np.concatenate([sums[top], [sums.sum(0) - sums[top].sum(0)]])
        return pa.table({"key": pa.array([*key[top].tolist(), None], pa.int64()), "background": counts[:, 0], "target": counts[:, 1], "words": np.append(np.ones(len(top), np.int64), len(key) - len(top))})

    found = stored(texts.mapInArrow(count, _PACKED).groupBy("bucket").applyInArrow(settle, "key long, background long, target long, words long"), "words")
    background, target, distinct = (n or 0 for n in found.agg(F.sum("background"), F.sum("target"), F.sum("words")).first())
    top = found.where("key is not null").orderBy(F.desc(F.col("background") + F.col("target")), "key").limit(HEAD).toArrow()
    key = top.column("key").to_numpy().view(np.uint64)
    order = np.argsort(key)
    return key[order], np.column_stack([top.column("background").to_numpy(), top.column("target").to_numpy()])[order], np.array([background, target]), distinct


def cross_entropy_difference(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words`` and ``loss_difference`` (target less background, per word) of every document.

    The background model is made from all of ``docs``, the target model from ``target``, which
    needs ``doc_id`` and ``text``. Texts without words have a difference of 0, as have all texts if ``target`` has
    no words. Rows without a ``doc_id`` count for the background and aren't returned; rows that
    repeat an id are scored as one text; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.lit(False).alias("target"))
    texts = docs.unionByName(target.select(F.col("doc_id").cast("long"), "text", F.lit(True).alias("target")))
    buckets = bucket_count(texts, 8)
    known, seen, total, distinct = _frequent_words(texts, buckets)
    seen = np.concatenate([seen, np.zeros((HEAD - len(known), 2), np.int64)])
    # a word that occurs nowhere else has the same share in both models, so it tells nothing
    unseen = 0.5 / max(1, total.sum())

    def word_loss(pairs: np.ndarray, seen: np.ndarray) -> np.ndarray:
        """Loss of words seen so often, after a word that they were seen after ``pairs`` times; ``before_loss`` of that word comes on top."""
        chance = pairs + SMOOTHING * (seen / np.maximum(total, 1) + unseen) / (1 + distinct * unseen)
        return np.log(chance[..., 0] / chance[..., 1])

    def before_loss(seen: np.ndarray) -> np.ndarray:
        return np.log((seen[..., 1] + SMOOTHING) / (seen[..., 0] + SMOOTHING))

    def numbered(found: Words) -> np.ndarray:
        if not len(known):
            return np.full(len(found.key), OTHER)
        at = np.minimum(np.searchsorted(known, found.key), len(known) - 1)
        return np.where(known[at] == found.key, at, OTHER)

    def head_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, target, found in _texts(batches):
            word = numbered(found)
            head = (found.doc[1:] == found.doc[:-1]) & (word[1:] < HEAD) & (word[:-1] < HEAD)
            is_target = target[found.doc[1:][head]]
            key, sums = _sums(word[:-1][head] * HEAD + word[1:][head], np.column_stack([~is_target, is_target]).astype(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(sums[:, 0]), pa.array(sums[:, 1])], ["key", "background", "target"])

    counted = texts.mapInArrow(head_pairs, "key long, background long, target long").groupBy("key").agg(F.sum("background").alias("background"), F.sum("target").alias("target")).toArrow()
    head = np.zeros((HEAD * HEAD, 2))  # at most HEAD ** 2 rows reach the driver
    head[counted.column("key").to_numpy()] = np.column_stack([counted.column("background").to_numpy(), counted.column("target").to_numpy()])
    # loss by the numbers of the word before and the word, as far as it is known without the buckets
    in_place = np.zeros((HEAD + 2, HEAD + 1), np.float32)
    in_place[:HEAD] = before_loss(seen)[:, None]
    in_place[:HEAD, :HEAD] += word_loss(head.reshape(HEAD, HEAD, 2), seen)
    in_place[NONE, :HEAD] = word_loss(np.zeros(2), seen)
    heads = docs.sparkSession.sparkContext.broadcast(in_place)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, named, target, found in _texts(batches):
            word = numbered(found)
            edge = np.ones(len(word) + 1, bool)  # whether a document begins at a word
            edge[1:-1] = found.doc[1:] != found.doc[:-1]
            own = heads.value[np.where(edge[:-1], NONE, np.roll(word, 1)), word]
            scored = np.flatnonzero(~target & named)
            sums = np.column_stack([np.bincount(found.doc, own, len(ids)), np.bincount(found.doc, minlength=len(ids))])[scored]
            rows = [(buckets + int(ids[scored[0]]) % buckets, ids[scored].tobytes(), b"", sums.tobytes())] if len(scored) else []
            rest = np.flatnonzero(word == OTHER)
            bucket = (found.key[rest] % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            rest, bucket = rest[order], bucket[order]
            # a word and the one before it (0 for none); the number of the one after it, and whose they are
            keys = np.column_stack([found.key[rest], np.where(edge[rest], np.uint64(0), found.key[rest - 1])])
            after, whose = np.where(edge[rest + 1], NONE, np.roll(word, -1)[rest]), (TARGET * target + NAMED * named)[found.doc[rest]]
            yield _rows(rows + _dealt(bucket, ids[found.doc[rest]], keys, (after * 4 + whose).astype(np.uint16)))

    groups = max(1, buckets // 2)

    def settle(which: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        ids = _column(table, "ids", np.int64)
        if which[0].as_py() >= buckets:
            sums = _column(table, "counts", float).reshape(-1, 2)
        else:
            word, before = _column(table, "keys", np.uint64).reshape(-1, 2).T.copy()
            after, whose = np.divmod(_column(table, "counts", np.uint16), 4)
            seen_here = _others(word, ids, whose)
            pairs = _others(mix(word + mix(before)), ids, whose)
            pairs[before == 0] = 0
            loss = word_loss(pairs, seen_here) + np.where(after == NONE, 0, before_loss(seen_here))
            next_known = np.flatnonzero(after < HEAD)
            after = after[next_known]
            loss[next_known] += word_loss(_others(mix(word[next_known] + mix(after.astype(np.uint64))), ids[next_known], whose[next_known]), seen[after])
            scored = whose == NAMED
            ids, sums = ids[scored], np.column_stack([loss[scored], np.zeros(scored.sum())])
            ids, sums = _sums(ids, sums)
        group = ids % groups
        order = np.argsort(group, kind="stable")
        rows = _dealt(group[order], ids[order], sums[order].astype(np.float32))
        return pa.table({"part": pa.array([r[0] for r in rows], pa.int64()), "ids": pa.array([r[1] for r in rows], pa.binary()), "counts": pa.array([r[2] for r in rows], pa.binary())})

    def total_loss(table: pa.Table) -> pa.Table:
        ids, sums = _sums(_column(table, "ids", np.int64), _column(table, "counts", np.float32).reshape(-1, 2).astype(float))
        return pa.table({"doc_id": ids, "n_words": sums[:, 1].astype(np.int64), "loss_difference": sums[:, 0] / np.maximum(sums[:, 1], 1) * bool(total[1])})

    return texts.mapInArrow(ask, _PACKED).groupBy("bucket").applyInArrow(settle, "part long, ids binary, counts binary").groupBy("part").applyInArrow(total_loss, "doc_id long, n_words long, loss_difference double")


def likely_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Every row of ``docs`` whose ``doc_id`` is in ``ids``, and about one in sixteen of the others, without a shuffle of ``docs``.

    Only one bit for each hashed id, two bytes for each row of ``ids``, travels to the documents.
    """
    bits = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(16 * max(ids.count(), 2048)))
    marks = ids.where("doc_id is not null").select(bits.alias("_bit")).groupBy(F.bitmap_bucket_number("_bit").alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("_bit")).alias("_marks"))
    placed = docs.withColumn("_bit", bits).withColumns({"_bucket": F.bitmap_bucket_number("_bit"), "_at": F.bitmap_bit_position("_bit")})
    marked = F.expr("shiftright(int(conv(hex(substring(_marks, int(_at div 8) + 1, 1)), 16, 10)), int(_at % 8)) & 1 = 1")
    return placed.join(F.broadcast(marks), "_bucket").where(marked).select(*docs.columns)


def language_model_scores(spark: SparkSession, src_dir: str) -> DataFrame:
    """How much more every document reads like the trusted ones than like the whole corpus."""
    docs, labels = (spark.read.parquet(f"{src_dir}/{name}.parquet") for name in ("documents", "labels"))
    good = labels.where("quality = 1 and toxic = 0").select("doc_id").distinct()
    trusted = likely_among(docs.select("doc_id", "text"), good).join(good, "doc_id")  # a semi join would be moved below the choice of likely ones
    return cross_entropy_difference(docs, stored(trusted, "trusted"))

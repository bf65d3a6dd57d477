"""How text filters overlap: what each removes, in every order in which they could be applied.

A document only matters through the set of filters that it fails, and which filter removes it is
the smallest position that any of these has in the order. So documents are counted per set first;
the orders are then worked out from these few counts as a product of two small matrices,
with sums in place of products and the minimum in place of the sum.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LETTERS = "ABCDE"
#: The filter that needs other documents: an earlier document has the same text.
REPEATED = LETTERS.index("E")
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"
COUNTS = "kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"


def failed_filters(text: str) -> int:
    """Bits of the filters A to D that a text fails.

    A: under 100 words. B: under 80 % of its words are distinct. C: over 10 % of its characters are
    capital letters. D: it holds a symbol.
    """
    data = text.encode()
    found = data.split()  # splits bytes at the six ASCII blanks and at nothing else
    capitals = len(data) - len(data.translate(None, CAPITALS))
    failed = (len(found) < 100, 100 * len(set(found)) < 80 * len(found), 100 * capitals > 10 * len(text), len(data.translate(None, SYMBOLS)) < len(data))
    return sum(bit << i for i, bit in enumerate(failed))


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text.as_py() or "" for text in batch.column("text")]
        digest = pa.array([hashlib.blake2b(text.encode(), digest_size=16).digest() for text in texts], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), digest, pa.array([failed_filters(text) for text in texts], pa.int32())], ["doc_id", "part", "digest", "failed"])


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per ``part`` and set of failed filters: ``part``, ``failed`` (bits), ``n``, ``good``, ``toxic``.

    ``docs`` has ``doc_id``, ``lang`` and ``text``, ``labels`` has ``doc_id``, ``quality`` and ``toxic``; other columns are
    ignored. Null texts and languages count as empty. Of equal texts all fail the last filter but those with the smallest
    ``doc_id``; a row without an id is nobody's earlier copy and doesn't fail it. Rows that repeat an id count each, and
    an id with several labels is good or toxic if one of them says so.
    """
    marks = [F.max((F.col(of) == 1).cast("long")).alias(name) for of, name in (("quality", "good"), ("toxic", "toxic"))]
    # rows without an id have no label; a number of their own keeps them from meeting in one task
    spare = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    judged = docs.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"), "text").mapInArrow(_judge, "doc_id long, part string, digest binary, failed int")
    marked = judged.withColumn("of", F.coalesce("doc_id", -1 - spare)).withColumn("known", F.col("doc_id").isNotNull())
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("of"), F.lit(True).alias("known")).agg(*marks)
    marked = marked.join(known, ["of", "known"], "left").fillna(0, ["good", "toxic"])
    # copies of a text are added up before they meet: by document, then by part and label
    same = ["digest", "failed", "part", "good", "toxic"]
    per_id = marked.groupBy("of", "doc_id", *same).agg(F.count("*").alias("n"))
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias("first")
    per_text = per_id.groupBy(*same).agg(F.sum("n").alias("n"), F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("unnamed"), first)
    least = F.min("first.doc_id").over(Window.partitionBy("digest"))
    texts = per_text.withColumn("least", least).withColumn("new", F.col("unnamed") + F.when(F.col("first.doc_id") == F.col("least"), F.col("first.n")).otherwise(0))
    split = F.explode(F.array(F.struct(F.col("failed"), F.col("new").alias("n")), F.struct((F.col("failed") + (1 << REPEATED)).alias("failed"), (F.col("n") - F.col("new")).alias("n"))))
    rows = texts.select("part", "good", "toxic", split.alias("of")).where("of.n > 0").select("part", "good", "toxic", "of.*")
    return rows.groupBy("part", "failed").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def removal_steps(orders: np.ndarray, filters: int) -> np.ndarray:
    """Step (from 0) at which each order removes the documents of each set of failed filters; ``filters`` if none does.

    ``orders`` has one row for each order, with the filter applied at each step.
    """
    mask = np.where(np.arange(1 << filters)[:, None] >> np.arange(filters) & 1, 0, filters)
    position = np.argsort(orders, axis=1)  # the inverse permutation: the step of each filter
    return np.minimum((mask[:, None, :] + position[None, :, :]).min(2), filters)


def order_effects(counts: pd.DataFrame, letters: str = LETTERS) -> pd.DataFrame:
    """What every step of every order removes, from the counts of one part."""
    filters = len(letters)
    orders = np.array(list(permutations(range(filters))))
    steps = removal_steps(orders, filters)
    failed = counts["failed"].to_numpy()
    scattered = {}
    for name in ("n", "good", "toxic"):
        at = np.zeros((len(orders), filters + 1), np.int64)
        np.add.at(at, (np.arange(len(orders))[None, :], steps[failed]), counts[name].to_numpy()[:, None])
        scattered[name] = at[:, :filters]
    removed, n = scattered["n"], counts["n"].to_numpy()
    fails = np.array([n[(failed >> f) & 1 == 1].sum() for f in range(filters)])
    alone = np.array([n[failed == 1 << f].sum() for f in range(filters)])
    total = np.zeros(filters, np.int64)
    np.add.at(total, orders, removed)
    names = ["".join(letters[f] for f in order) for order in orders]
    return pd.DataFrame({
        "filter_order": np.repeat(names, filters), "step": np.tile(np.arange(1, filters + 1), len(orders)),
        "kept": (n.sum() - removed.cumsum(1)).ravel(), "removed": removed.ravel(), "redundant": (fails[orders] - removed).ravel(), "unique_fails": alone[orders].ravel(),
        "good_lost": scattered["good"].ravel(), "toxic_lost": scattered["toxic"].ravel(), "shapley": total[orders].ravel(),
    })


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For each part, order of the filters and step: documents kept, removed, already gone, and what their removal cost.

    An empty table gives an empty result. ``failure_counts`` says how odd rows count.
    """

    def effects(part: pd.DataFrame) -> pd.DataFrame:
        found = order_effects(part)
        found.insert(0, "part", part["part"].iloc[0])
        return found

    # at most one row for each set of failed filters in a part
    return failure_counts(docs, labels).groupBy("part").applyInPandas(effects, f"part string, filter_order string, step int, {COUNTS}")


def filter_interaction_report(spark: SparkSession, src_dir: str) -> DataFrame:
    """Interactions of the five filters over all documents of a folder, by language."""
    return filter_interactions(*(spark.read.parquet(f"{src_dir}/{name}.parquet") for name in ("documents", "labels")))

"""Find benchmark items inside documents, with DataFrame operations alone.

An item counts as leaked into a document that holds at least ``threshold`` of its distinct
five-word shingles. Items are grouped by size; each group keeps as many of the smallest
shingle hashes of an item (its MinHash sketch) as a document that holds enough of the item
can't miss. Documents that match enough of a sketch are then compared shingle by shingle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludica.llm.components import stored

#: Sketches of at most this many rows (16 bytes each) are sent to every executor; more are joined by shuffling.
BROADCAST_ROWS = 1_000_000
#: Sketch hashes that a document must share beyond the fewest that rule out a miss.
EXTRA_MATCHES = 3


def word_list(text: str) -> Column:
    """Lower-case words of a text column, split at ASCII white space."""
    return F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _shingles(words: str, size: int, value: str) -> Column:
    """An array with ``value`` of every ``size`` consecutive words; fewer words make one shingle."""
    parts = ", ".join(f"get({words}, i + {j})" for j in range(size))
    return F.expr(f"if(size({words}) > 0, transform(sequence(0, greatest(size({words}) - {size}, 0)), i -> {value.format(parts)}), array())")


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.75, shingle: int = 5) -> DataFrame:
    """Pairs of documents and benchmark items that they contain.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other columns
    are ignored. Returns ``doc_id``, ``item_id``, ``n_shingles`` (of the item), ``n_shared`` and
    ``containment``, one row for each pair with a containment of at least ``threshold``. Rows
    without an id, and null or blank texts, are in no pair; repeated rows count once. An item
    with fewer words than a shingle is one shingle of all its words, which is looked for among
    the passages of as many words.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    item_words = items.where("item_id is not null").select("item_id", word_list("text").alias("w"))
    # at most shingle - 1 rows reach the driver
    lengths = [shingle, *sorted(r[0] for r in item_words.select(F.size("w").alias("n")).where(F.col("n").between(1, shingle - 1)).distinct().collect())]

    def passages(value: str) -> Column:
        return F.explode(F.concat(*(_shingles("w", n, value) for n in lengths)))

    item_shingles = item_words.select("item_id", F.explode(_shingles("w", shingle, "concat_ws(' ', {})")).alias("shingle")).distinct()
    sized = item_shingles.withColumn("n_shingles", F.count("*").over(Window.partitionBy("item_id")))
    sized = sized.withColumn("spare", F.floor((1 - threshold) * F.col("n_shingles") + 1e-9)).withColumn("size_class", F.floor(F.log2("n_shingles")))
    kept = F.floor((1 - threshold) * (F.pow(F.lit(2), F.col("size_class") + 1) - 1) + 1e-9) + 1 + EXTRA_MATCHES
    ranked = sized.withColumn("h", F.xxhash64(F.split("shingle", " "))).withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy("h", "shingle")))
    sketch = ranked.where(F.col("rank") <= kept).select("h", "item_id", (F.least("n_shingles", kept) - F.col("spare")).alias("needed"))
    if sketch.count() <= BROADCAST_ROWS:
        sketch = F.broadcast(sketch)

    hashed = docs.select("doc_id", word_list("text").alias("w")).select("doc_id", passages("xxhash64(array({}))").alias("h"))
    candidates = hashed.join(sketch, "h").groupBy("doc_id", "item_id").agg(F.count_distinct("h").alias("matches"), F.first("needed").alias("needed")).where("matches >= needed").select("doc_id", "item_id")

    candidates = stored(candidates, "leak-candidates")  # few, so that texts needn't be shuffled to find them
    suspects = docs.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", word_list("text").alias("w"))
    held = suspects.select("doc_id", passages("concat_ws(' ', {})").alias("shingle")).distinct()
    wanted = sized.select("item_id", "shingle", "n_shingles")
    if sized.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    shared = held.join(wanted, "shingle").groupBy("doc_id", "item_id").agg(F.first("n_shingles").alias("n_shingles"), F.count("*").alias("n_shared"))
    return shared.join(candidates, ["doc_id", "item_id"], "left_semi").withColumn("containment", F.col("n_shared") / F.col("n_shingles")).where(F.col("containment") >= threshold)


def benchmark_leaks(spark: SparkSession, src_dir: str) -> DataFrame:
    """Documents that contain items of the benchmark."""
    return find_leaks(spark.read.parquet(f"{src_dir}/documents.parquet"), spark.read.parquet(f"{src_dir}/benchmark.parquet"))

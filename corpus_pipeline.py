"""Prepare a text corpus for training: filter, deduplicate, decontaminate, redact and encode it.

Each stage takes the documents that the one before it kept and returns them in the same
columns; the last returns their encoding. ``run`` applies all stages to a folder's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludica.llm.components import stored
from ludica.llm.credentials import redact_secrets
from ludica.llm.decontaminate import find_leaks
from ludica.llm.jaccard import near_duplicate_groups
from ludica.llm.pieces import default_model, encode_texts, load_model
from ludica.llm.quality import GOOD, fit_quality, quality_score


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; it learns from the labels of the folder."""
    trusted = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1")
    return docs.where(quality_score("text", fit_quality(docs, trusted)) >= GOOD)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``_row`` that tells all rows apart: the ``doc_id``, or a stored number if ids are missing or repeated."""
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    return docs.withColumn("_row", F.col("doc_id").cast("long")) if rows == ids else stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def without(rows: DataFrame, gone: DataFrame, name: str) -> DataFrame:
    """Drop the rows whose number is in ``gone``, which is stored first: a short list then travels to the texts, not the texts to it."""
    return rows.join(stored(gone.select(F.col("doc_id").alias("_row")).distinct(), name), "_row", "left_anti").drop("_row")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; any one row where ids are missing or repeated."""
    rows = numbered(docs)
    groups = near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text"))
    return without(rows, groups.where("component_id < doc_id"), "near-duplicates").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain an item of the folder's benchmark."""
    rows = numbered(docs)
    leaks = find_leaks(rows.select(F.col("_row").alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return without(rows, leaks, "leaks").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    return redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as piece ids: ``doc_id`` and ``pieces``."""
    return encode_texts(docs, load_model(default_model()))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaks),
    ("secret scan", hide_secrets),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written to the shared folder and read by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

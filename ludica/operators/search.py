"""Search index over texts: which games have a word, how often, and how much the word says about each.

The index is laid out in shards by word and sorted within them, so that a look-up reads one shard's
folder and, of that, only the parts whose range of words holds the one asked for.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Runs of letters, marks and numbers of any script.
WORD = r"[\p{L}\p{M}\p{N}]+"
#: Folders that the index is dealt to.
SHARDS = 64
#: Words that more than this share of the games have are common. There are at most a thousand times as many
#: as a game has different words on average, so all executors can hold them.
COMMON = 0.001


@F.arrow_udf(T.StringType())
def composed(text: pa.Array) -> pa.Array:
    """Text with letters and their accents in composed form."""
    return pa.array([t and unicodedata.normalize("NFC", t) for t in text.to_pylist()], pa.string())


def word_counts(games: DataFrame) -> DataFrame:
    """``word``, ``rawg_id``, ``n_name`` and ``n_description``: how often each game's ``name`` and ``description`` have a word."""
    texts = games.select("rawg_id", composed("name").alias("name"), composed("description").alias("description"))
    field = lambda name: F.struct(F.lit(name == "name").alias("in_name"), F.lower(name).alias("text"))
    texts = texts.select("rawg_id", F.explode(F.array(field("name"), field("description"))).alias("field")).select("rawg_id", "field.*")
    words = texts.select("rawg_id", "in_name", F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
    return words.groupBy("word", "rawg_id").agg(F.count_if("in_name").alias("n_name"), F.count_if(~F.col("in_name")).alias("n_description"))


def weighted(counts: DataFrame, n_games: int) -> DataFrame:
    """``counts`` with the ``weight`` of each word in each game: its occurrences times ln(all games / games that have it)."""
    having = counts.groupBy("word").agg(F.count("*").alias("n_having"))
    common = F.col("n_having") > COMMON * n_games
    # a common word's many games stay where they are
    met = counts.join(F.broadcast(having.where(common)), "word").unionByName(counts.join(having.where(~common), "word"))
    return met.withColumn("weight", (F.col("n_name") + F.col("n_description")) * F.log(n_games / F.col("n_having"))).drop("n_having")


def shard(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(SHARDS)).cast("int")


def in_shards(index: DataFrame) -> DataFrame:
    """``index`` in the order in which it is to be written, partitioned by its new column ``shard``; a common word spans several tasks."""
    order = ["shard", "word", "rawg_id"]
    return index.withColumn("shard", shard(F.col("word"))).repartitionByRange(*order).sortWithinPartitions(*order)


def look_up(index: DataFrame, word: str) -> DataFrame:
    """Games that have ``word``, from an index written in shards; the best fits have the largest ``weight``."""
    plain = F.lit(unicodedata.normalize("NFC", word).lower())
    return index.where((F.col("shard") == shard(plain)) & (F.col("word") == plain)).drop("shard")

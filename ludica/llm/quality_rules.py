"""Filter documents by quality rules whose limits follow from the corpus.

Fixed limits on symbols, capitals or repeats suit one language or one kind of site and fail on
the next. Here every language and source gets its own limits: quantile sketches of each ratio
are kept per language and source, merged to whole languages where a source is small, and a
document fails where it lies far outside the middle half of its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludica.llm.components import stored
from ludica.llm.texts import ngrams, slices, string_buffers, words

SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
SPACE = " \t\n\x0b\x0c\r"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks")
SLICE_BYTES = 1 << 20
#: Documents that a source needs for limits of its own, and a language for its own.
LEAST_GROUP = 200
#: A limit lies this many times the middle half's width beyond it.
FENCE = 3.0

#: Ratio, whether it can be too small too, and the distance from the middle half that is always allowed.
RULES: dict[str, tuple[str, bool, float]] = {
    "word_length": ("word_chars / n_words", True, 1.0),
    "symbols": ("n_symbols / n_words", False, 0.1),
    "duplicate_lines": ("n_dup_lines / n_lines", False, 0.4),
    "repeated_words": ("n_repeat_words / n_words", False, 0.3),
    "capitals": ("n_capitals / word_chars", False, 0.1),
    "marks": ("n_marks / word_chars", False, 0.1),
}


def _member(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


def _repeated_words(offsets: np.ndarray, data: np.ndarray, n: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Words of each document, and how many lie in a window of ``n`` words that the document has more than once."""
    found, rows = words(offsets, data), len(offsets) - 1
    key, inside = ngrams(found, n)
    at = np.flatnonzero(inside)
    order = at[np.lexsort((key[at], found.doc[at]))]
    same = (key[order[1:]] == key[order[:-1]]) & (found.doc[order[1:]] == found.doc[order[:-1]])
    starts = np.concatenate((order[1:][same], order[:-1][same]))
    covered = np.zeros(len(found.doc), bool)
    for j in range(n):
        covered[starts + j] = True
    return np.bincount(found.doc, minlength=rows), np.bincount(found.doc[covered], minlength=rows)


def text_counts(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """``COUNTS`` of the documents between ``offsets`` in ``data``, one column for each."""
    rows = len(offsets) - 1
    doc = np.repeat(np.arange(rows), np.diff(offsets))
    per_doc = lambda held: np.bincount(doc[held], minlength=rows)
    n_words, n_repeat = _repeated_words(offsets, data)
    # every byte but a continuation byte begins a character, and all but white space belong to words
    chars = per_doc(((data & 0xC0) != 0x80) & ~_member(SPACE.encode())[data])
    lines = np.zeros((rows, 2), np.int64)
    raw = data.tobytes()
    for i in range(rows):
        filled = [line for line in raw[offsets[i] : offsets[i + 1]].split(b"\n") if line and not line.isspace()]
        lines[i] = len(filled), len(filled) - len(set(filled))
    return np.column_stack([n_words, chars, per_doc(_member(SYMBOLS)[data]), lines[:, 1], n_repeat, lines[:, 0], per_doc(_member(CAPITALS)[data]), per_doc(_member(MARKS)[data])])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets, data = string_buffers(batch.column("text"))
        for a, b in slices(offsets, SLICE_BYTES):
            counts = text_counts(offsets[a : b + 1] - offsets[a], data[offsets[a] : offsets[b]])
            yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(a, b - a) for c in ("doc_id", "lang", "source")), *(pa.array(c) for c in counts.T)], ["doc_id", "lang", "source", *COUNTS])


def _limits(sketch: Column, rule: str) -> Column:
    """Least and largest allowed ratio by the quartiles of a sketch, rounded as sketches differ slightly from run to run."""
    _, both, margin = RULES[rule]
    low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(share)) for share in (0.25, 0.75))
    allowed = F.greatest(FENCE * (high - low), F.lit(margin))
    return F.struct((F.round(low - allowed, 2) if both else F.lit(float("-inf"))).alias("least"), F.round(high + allowed, 2).alias("most"))


def group_limits(counted: DataFrame, least_group: int = LEAST_GROUP) -> DataFrame:
    """Limits of every rule for each ``lang`` and ``source``.

    The sketches of a source with fewer than ``least_group`` documents give way to those of its
    whole language, merged from its sources, and these to those of all documents.
    """
    ratios = [F.kll_sketch_agg_double(F.expr(ratio)).alias(rule) for rule, (ratio, _, _) in RULES.items()]
    sources = stored(counted.groupBy("lang", "source").agg(F.count("*").alias("n"), *ratios), "ratio-sketches")
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(rule).alias(rule) for rule in RULES]]
    languages = sources.groupBy("lang").agg(*merged)

    def limits(table: DataFrame, name: str) -> DataFrame:
        return table.select(*[c for c in ("lang", "source") if c in table.columns], F.when(F.col("n") >= (least_group if name != "all" else 0), F.struct(*[_limits(F.col(rule), rule).alias(rule) for rule in RULES])).alias(name))

    own, language, everything = limits(sources, "own"), limits(languages, "language").withColumnRenamed("lang", "of"), limits(sources.agg(*merged), "all")
    joined = own.join(language, F.col("lang").eqNullSafe(F.col("of"))).crossJoin(everything)  # one row for all documents
    return joined.select("lang", "source", F.coalesce("own", "language", "all").alias("limits"))


def apply_rules(docs: DataFrame, least_words: int = 50, most_repeated: float = 0.5, least_group: int = LEAST_GROUP) -> DataFrame:
    """Counts, failed rules and verdict of every document.

    ``docs`` has ``doc_id``, ``lang``, ``source`` and ``text``; other columns are ignored. Returns one row for each
    row: ``doc_id``, ``lang``, ``source``, the ``COUNTS``, ``base_failed`` (too few words, or too many in repeated
    windows), ``failed_rules`` and ``kept``. Documents that fail the base rule have no part in the limits and no
    failed rules. A null text counts as empty, and null languages or sources form groups of their own.
    """
    counted = docs.select("doc_id", "lang", "source", "text").mapInArrow(_count, f"{_ddl(docs)}, {', '.join(f'{c} long' for c in COUNTS)}")
    base_failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    counted = stored(counted.withColumn("base_failed", base_failed), "text-counts")
    limits = stored(group_limits(counted.where("not base_failed"), least_group), "quality-limits")
    limits = limits.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), "limits")
    judged = counted.join(limits, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left")
    failed = [F.when(~F.col("base_failed") & ~F.expr(ratio).between(F.col(f"limits.{rule}.least"), F.col(f"limits.{rule}.most")), F.lit(rule)) for rule, (ratio, _, _) in RULES.items()]
    judged = judged.withColumn("failed_rules", F.array_compact(F.array(*failed)))
    return judged.select("doc_id", "lang", "source", *COUNTS, "base_failed", "failed_rules", (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"))


def _ddl(docs: DataFrame) -> str:
    return ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in ("doc_id", "lang", "source"))


def quality_rule_verdicts(spark: SparkSession, src_dir: str) -> DataFrame:
    """Counts and verdict of every document of a folder."""
    return apply_rules(spark.read.parquet(f"{src_dir}/documents.parquet"))

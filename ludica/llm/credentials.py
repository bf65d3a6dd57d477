"""Find credentials in documents: keyword automaton first, anchored patterns near hits, then checksums."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ASCII_CASELESS = re.ASCII | re.IGNORECASE
#: Hexadecimal digits that mark a run of them.
HEX_KEYWORD = 4
#: Kind, keywords that must start a match (in lower case; for ``hex``, any HEX_KEYWORD digits), pattern, group whose length counts, least length.
KINDS = (
    ("assign", ("password", "passwd", "secret", "token", "apikey", "api_key"), re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", ASCII_CASELESS), 2, 8),
    ("access", ("akia",), re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", (), re.compile(r"[0-9a-f]+"), 0, 32),
    ("checked", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"), re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), 1, 36),
)
BASE_KINDS = ("assign", "access", "hex")
DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


def valid_checksum(body: str) -> bool:
    """Whether a 36-character token body ends in the base-62 CRC-32 of its first 30 characters."""
    value = 0
    for digit in body[30:]:
        value = value * 62 + DIGITS.index(digit)
    return value == zlib.crc32(body[:30].encode())


#: The automaton of all keywords, compiled when first needed.
_COMPILED: list[ahocorasick.Automaton] = []


def _automaton() -> ahocorasick.Automaton:
    if not _COMPILED:
        found = ahocorasick.Automaton()
        for kind, (name, keywords, *_) in enumerate(KINDS):
            for word in map("".join, product("0123456789abcdef", repeat=HEX_KEYWORD)) if name == "hex" else keywords:
                found.add_word(word, (kind, len(word)))
        found.make_automaton()
        _COMPILED.append(found)
    return _COMPILED[0]


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret, ordered by start, then kind; offsets count code points.

    Within a kind, matches are leftmost and don't overlap; those that are too short or fail
    their checksum are dropped after they have taken their place.
    """
    if not text:
        return []
    folded = text.lower() if text.isascii() else text.encode().lower().decode()
    found, free = [], [0] * len(KINDS)
    for last, (kind, length) in _automaton().iter(folded):
        start = last + 1 - length
        if start >= free[kind]:
            name, _, pattern, group, least = KINDS[kind]
            if match := pattern.match(text, start):
                free[kind] = match.end()
                if len(match[group]) >= least and (name != "checked" or valid_checksum(match[1])):
                    found.append((start, kind, match.end()))
    return [(KINDS[kind][0], start, end) for start, kind, end in sorted(found)]


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of (kind, start, end), for every row of ``docs``.

    Kinds: ``assign`` (a value given to a password, secret, token or key), ``access`` (cloud
    access key ids), ``hex`` (long hexadecimal runs) and ``checked`` (tokens whose embedded
    checksum holds). Null and empty texts have an empty array; other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans = [[{"kind": k, "start": s, "end": e} for k, s, e in secret_spans(text.as_py())] for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "secrets"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, f"doc_id long, secrets {SPANS}")


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mark``; overlapping secrets get one mark.

    Other columns and rows stay as they are; null texts stay null.
    """

    def clean(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            out = []
            for value in batch:
                text, parts, at = value.as_py(), [], 0
                for _, start, end in secret_spans(text):
                    if start >= at:
                        parts += [text[at:start], mark]
                    at = max(at, end)
                out.append("".join([*parts, text[at:]]) if parts else text)
            yield pa.array(out, pa.string())

    return docs.withColumn("text", F.arrow_udf(clean, "string")("text"))


def secret_report(spark: SparkSession, src_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, all spans, and a digest of the pattern-based ones."""
    listed = "array_join(transform({0}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    base = f"filter(secrets, s -> s.kind in {BASE_KINDS})"
    return find_secrets(spark.read.parquet(f"{src_dir}/documents.parquet")).select(
        "doc_id",
        *[F.expr(f"cast(size(filter(secrets, s -> s.kind = '{kind}')) as bigint)").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(F.expr(listed.format(base)), 256).alias("base_sha256"),
        F.expr(listed.format("secrets")).alias("spans"),
    )

"""Encode texts into the pieces of a SentencePiece model, and decode them.

The encoding is the segmentation with the largest sum of piece scores. Most texts are encoded
word by word, since no piece reaches across the start of a word. Giant texts are cut into
chunks at any character instead. Pieces can then straddle a cut, so each chunk first yields a
transfer matrix: the best score from every way into it to every way out. The matrices of a
text combine associatively under (max, +), which gives the best score of every way into each
chunk. From these, every chunk finds and traces its own part of the path.

Scores are multiples of ``STEP``, so that their sums are exact. Among equal sums, the last piece is as long as
possible. The ids of a text are thus the same whether it is encoded by words or in chunks of any length.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from ludica.llm.components import stored
from ludica.llm.suffixes import ranges

SPACE = "▁"
#: Stands for that mark where a text itself has it; a lone surrogate is in no text.
LITERAL = "\udfff"
#: Characters from which a text is giant, and characters in its chunks.
GIANT, CHUNK = 100_000, 20_000
#: Texts handled at once.
BATCH = 500
#: Words whose encoding a task remembers.
REMEMBERED = 100_000
#: Scores that mean never, and the longest word whose sums stay exact in single precision.
IMPOSSIBLE, LONG_WORD = -1e6, 250
#: Pieces learnt by merging have ranks, not probabilities: these fall as 1 / (rank + RANK_SHIFT).
RANK_SHIFT = 100
#: Scores are rounded to multiples of this power of two.
STEP = 2.0**-10
#: What an unknown character costs beyond the worst piece.
UNKNOWN_COST = 10.0
_SEGMENT = re.compile(" +[^ ]*")


def load_model(path: str) -> bytes:
    """The model at ``path``, set to prefer the best total score whatever way it was trained.

    The ranks of a merging model become log-probabilities, as word frequencies follow their ranks. Pieces
    that the model rates as impossible, as runs of spaces can be, rank below all others instead.
    """
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    merging = model.trainer_spec.model_type == 2
    model.trainer_spec.model_type = 1
    worst = min(p.score for p in model.pieces if p.type == 1 and p.score > IMPOSSIBLE)
    for piece in model.pieces:
        score = max(piece.score, worst - 1)
        piece.score = round((-math.log(RANK_SHIFT - score) if merging else score) / STEP) * STEP
    return model.SerializeToString()


class Pieces:
    """Piece scores of a model, and paths through the lattice of pieces of a text."""

    def __init__(self, model: bytes) -> None:
        self.processor = SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        normal = [(i, p.piece, p.score) for i, p in enumerate(proto.pieces) if p.type == 1]
        self.known = {piece: (i, score) for i, piece, score in normal}
        self.unknown = min(score for *_, score in normal) - UNKNOWN_COST
        self.longest = max(len(piece) for _, piece, _ in normal)
        self.byte = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == 6}

    def edges(self, text: str, start: int) -> Iterator[tuple[int, float]]:
        """Length and score of the pieces that begin at ``start``; an unknown character is a piece of its own."""
        single = False
        for size in range(1, min(self.longest, len(text) - start) + 1):
            if found := self.known.get(text[start : start + size]):
                single |= size == 1
                yield size, found[1]
        if not single:
            yield 1, self.unknown

    def transfer(self, text: str, length: int) -> np.ndarray:
        """Best score from each of the first characters of a chunk to each position from its end on.

        The chunk is the first ``length`` characters of ``text``; what follows lets pieces reach out.
        """
        width = self.longest
        best = np.full((length + width, width), -np.inf)
        best[range(width), range(width)] = 0
        for start in range(length):
            if np.isfinite(best[start]).any():
                for size, score in self.edges(text, start):
                    np.maximum(best[start + size], best[start] + score, out=best[start + size])
        return best[length:].T

    def steps_back(self, text: str, length: int, enter: Sequence[float]) -> list[int]:
        """Where the last piece of the best path to each position begins; -1 where the path enters the chunk.

        ``enter`` holds the best scores with which a path from the start of the whole text enters at each of the first characters.
        """
        best = [*enter, *[-math.inf] * (length + self.longest + 1 - len(enter))]
        back = [-1] * len(best)
        for at in range(length):
            if best[at] > -math.inf:
                for size, score in self.edges(text, at):
                    if best[at] + score > best[at + size]:
                        best[at + size], back[at + size] = best[at] + score, at
        return back

    def entrances(self, text: str, length: int, enter: Sequence[float]) -> list[int]:
        """For each position from the end of a chunk on, where the best path that leaves there entered the chunk."""
        back, found = self.steps_back(text, length, enter), []
        for at in range(length, length + self.longest):
            while back[at] >= 0:
                at = back[at]
            found.append(at)
        return found

    def trace(self, text: str, length: int, enter: Sequence[float] = (0.0,), leave: int = 0) -> list[int]:
        """Piece ids on the best path through a chunk that ends ``leave`` characters after it."""
        back, end = self.steps_back(text, length, enter), length + leave
        ids: list[int] = []
        while back[end] >= 0:
            piece = text[back[end] : end]
            ids += [self.known[piece][0]] if piece in self.known else [self.byte[b] for b in reversed(piece.replace(LITERAL, SPACE).encode())]
            end = back[end]
        return ids[::-1]

    def word(self, word: str) -> list[int]:
        """Piece ids of a word with the spaces before it."""
        if word == " " or SPACE in word or len(word) > LONG_WORD:
            return self.trace(marked(word), len(word))
        return self.processor.encode(word[1:])


class WordEncoder:
    """Encodes texts word by word and remembers the words met so far."""

    def __init__(self, pieces: Pieces) -> None:
        self.pieces = pieces
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids, self.ends = array("i"), array("q", [0])

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """Piece ids of each text; null for null."""
        if len(self.number) > REMEMBERED:
            self.forget()
        found, ends = array("q"), [0]
        for text in texts:
            words = _SEGMENT.findall(f" {text}") if text else []
            for word in set(words).difference(self.number):
                self.number[word] = len(self.number)
                self.ids.extend(self.pieces.word(word))
                self.ends.append(len(self.ids))
            found.extend(map(self.number.__getitem__, words))
            ends.append(len(found))
        word, bounds = np.array(found, np.int64), np.array(self.ends)
        size = bounds[word + 1] - bounds[word]
        ids = np.array(self.ids, np.int32)[ranges(bounds[word], size)]
        offsets = np.concatenate(([0], np.cumsum(size)))[ends]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()), mask=pa.array([t is None for t in texts]))


def marked(text: str) -> str:
    """Spaces as the model writes them; a mark that was in the text already becomes unknown, so it isn't taken for a space."""
    return text.replace(SPACE, LITERAL).replace(" ", SPACE)


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Transfer matrix of two neighbouring chunks."""
    return (a[:, :, None] + b[None]).max(1)


def entry_scores(matrices: list[np.ndarray]) -> list[np.ndarray]:
    """Best score from the start of a text to each way into each of its chunks."""
    first = np.full((1, len(matrices[0])), -np.inf)
    first[0, 0] = 0
    return [scores[0] for scores in accumulate(matrices[:-1], combine, initial=first)]


def exits(entrances: list[list[int]]) -> list[int]:
    """How far past the end of each chunk the path goes that ends with the text."""
    leave = [0]
    for ways in reversed(entrances[1:]):
        leave.append(ways[leave[-1]])
    return leave[::-1]


def encode_texts(docs: DataFrame, model: bytes, giant: int = GIANT, chunk: int = CHUNK) -> DataFrame:
    """``doc_id`` and ``pieces``, an array of piece ids, for every row of ``docs``.

    Null texts have null pieces, empty ones an empty array. ``docs`` needs ``doc_id`` and ``text``;
    other columns are ignored, and repeated rows or ids are encoded each on their own.
    """

    def mapped(step: Callable[[Pieces, pa.RecordBatch], list[pa.Array]], names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = Pieces(model)
            for batch in batches:
                for start in range(0, batch.num_rows, BATCH):
                    yield pa.RecordBatch.from_arrays(step(own, batch.slice(start, BATCH)), names)

        return run

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(Pieces(model))
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH):
                part = batch.slice(start, BATCH)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), encoder.encode(part.column("text").to_pylist())], ["doc_id", "pieces"])

    def matrix(own: Pieces, batch: pa.RecordBatch) -> list[pa.Array]:
        found = [own.transfer(marked(t), n).tobytes() for t, n in zip(batch.column("part").to_pylist(), batch.column("length").to_pylist(), strict=True)]
        return [batch.column("row"), batch.column("chunk"), pa.array(found, pa.binary())]

    def scan(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        blobs = [np.frombuffer(b, float) for b in table.column("matrix").to_pylist()]
        enter = entry_scores([b.reshape(int(len(b) ** 0.5), -1) for b in blobs])
        return pa.table({"row": table.column("row"), "chunk": table.column("chunk"), "enter": pa.array(enter, pa.list_(pa.float64()))})

    def ways(own: Pieces, batch: pa.RecordBatch) -> list[pa.Array]:
        columns = [batch.column(c).to_pylist() for c in ("part", "length", "enter")]
        found = [own.entrances(marked(t), n, enter) for t, n, enter in zip(*columns, strict=True)]
        return [batch.column("row"), batch.column("chunk"), batch.column("enter"), pa.array(found, pa.list_(pa.int32()))]

    def cross(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        leave = exits(table.column("ways").to_pylist())
        return table.drop_columns("ways").append_column("leave", pa.array(leave, pa.int64()))

    def trace(own: Pieces, batch: pa.RecordBatch) -> list[pa.Array]:
        columns = [batch.column(c).to_pylist() for c in ("part", "length", "enter", "leave")]
        found = [own.trace(marked(t), n, enter, leave) for t, n, enter, leave in zip(*columns, strict=True)]
        return [batch.column("row"), batch.column("doc_id"), batch.column("chunk"), pa.array(found, pa.list_(pa.int32()))]

    longest = Pieces(model).longest
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    size = F.char_length("text")
    short = docs.where(size.isNull() | (size < giant)).mapInArrow(whole, "doc_id long, pieces array<int>")
    long = docs.where(size >= giant).select("doc_id", F.concat(F.lit(" "), "text").alias("text"), F.uuid().alias("row"))
    count = F.greatest(F.lit(1), F.floor(F.char_length("text") / chunk))
    long = long.withColumn("count", count).withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("count") - 1)))
    length = F.when(F.col("chunk") < F.col("count") - 1, F.lit(chunk)).otherwise(F.char_length("text") - F.col("chunk") * chunk)
    long = long.withColumn("length", length.cast("long")).withColumn("part", F.expr(f"substring(text, cast(chunk * {chunk} + 1 as int), cast(length + {longest - 1} as int))"))
    parts = stored(long.select("row", "doc_id", "chunk", "length", "part"), "chunks")
    matrices = parts.repartition("row", "chunk").mapInArrow(mapped(matrix, ["row", "chunk", "matrix"]), "row string, chunk long, matrix binary")
    scores = matrices.groupBy("row").applyInArrow(scan, "row string, chunk long, enter array<double>")
    entered = parts.join(scores, ["row", "chunk"]).mapInArrow(mapped(ways, ["row", "chunk", "enter", "ways"]), "row string, chunk long, enter array<double>, ways array<int>")
    paths = entered.groupBy("row").applyInArrow(cross, "row string, chunk long, enter array<double>, leave long")
    traced = parts.join(paths, ["row", "chunk"]).mapInArrow(mapped(trace, ["row", "doc_id", "chunk", "pieces"]), "row string, doc_id long, chunk long, pieces array<int>")
    joined = traced.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(F.struct("chunk", "pieces"))).alias("parts"))
    return short.unionByName(joined.select("doc_id", F.flatten("parts.pieces").alias("pieces")))


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with the ``text`` that its ``pieces`` stand for; null pieces give a null text."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        written = [bytes([int(p.piece[3:5], 16)]) if p.type == 6 else b"" if p.type == 3 else p.piece.replace(SPACE, " ").encode() for p in proto.pieces]
        data, ends = np.frombuffer(b"".join(written), np.uint8), np.cumsum([0, *map(len, written)])
        for batch in batches:
            out: list[pa.Array] = []
            for start in range(0, len(batch), BATCH):
                part = batch.slice(start, BATCH)
                ids, at = part.flatten().to_numpy(), np.concatenate(([0], np.cumsum(part.value_lengths().fill_null(0).to_numpy())))
                size = ends[ids + 1] - ends[ids]
                text, bounds = data[ranges(ends[ids], size)].tobytes(), np.concatenate(([0], np.cumsum(size)))[at].tolist()
                # the space before the first word isn't part of the text
                texts = [text[a + 1 : b] for a, b in zip(bounds, bounds[1:], strict=False)]
                out.append(pa.array(texts, pa.binary(), mask=part.is_null().to_numpy(zero_copy_only=False)).cast(pa.string()))
            yield pa.concat_arrays(out) if out else pa.array([], pa.string())

    return encoded.withColumn("text", decode("pieces"))


def default_model() -> str:
    """Path of the piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_corpus(spark: SparkSession, src_dir: str) -> DataFrame:
    """Every document as piece ids, with a digest of the text decoded from them."""
    model = load_model(default_model())
    decoded = decode_pieces(encode_texts(spark.read.parquet(f"{src_dir}/documents.parquet"), model), model)
    return decoded.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", F.sha2("text", 256).alias("decoded_sha256"))

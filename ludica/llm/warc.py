"""Web archives: write pages as WARC records, read them back, and merge their indexes.

Records are WARC/1.1, written and read by Spark's text files, so archives can lie in any
store that Spark reaches, and a lost task leaves no half-written file. A payload that
equals an earlier page's is stored once; the later pages revisit it. Reading yields one
sorted index run for each archive file, and the runs are merged into capture histories
ordered by URL key and time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludica.session import work_path

#: Payloads below this size are always stored in full.
LEAST_SHARED_BYTES = 100
INDEX = "url_key string, captured_at string, page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, archive string, position long"
ORDER = ("url_key", "captured_at", "page_id")


def url_key(url: str) -> Column:
    """Sort key of a URL: host labels from the top domain down, then path and query; scheme, port and ``www`` don't count."""
    host = F.regexp_replace(F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)", 1)), r"^www\d*\.", "")
    path = F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?[^/?#]*([^#]*)", 1)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.when(path == "", "/").otherwise(path))


def write_archives(pages: DataFrame, path: str, captured_at: str | None = None) -> str:
    """Write one record for each row of ``pages`` below ``path``; returns the mark that begins each record.

    ``pages`` needs ``page_id``, ``url`` and ``html``; ``captured_at`` names a timestamp column
    (the time of writing where it is absent or null). A null payload is empty. Of equal payloads
    of at least ``LEAST_SHARED_BYTES`` bytes, the page with the smallest ``page_id`` holds the
    response and the others refer to it; rows that repeat that id, or have none, hold full
    responses too. Every record's second line holds a mark made for this call, so no payload
    can be mistaken for the start of a record.
    """
    mark = f"WARC/1.1\r\nArchive-Run: {uuid.uuid4()}\r\n"
    when = F.coalesce(F.col(captured_at) if captured_at else F.lit(None).cast("timestamp"), F.current_timestamp())
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"), F.date_format(F.to_utc_timestamp(when, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("at"))
    rows = rows.withColumn("bytes", F.octet_length("html")).withColumn("digest", F.sha2("html", 256))
    repeated = rows.where(F.col("bytes") >= LEAST_SHARED_BYTES).groupBy("digest").agg(F.min("page_id").alias("original"), F.max("page_id").alias("last")).where("original < last")
    roles = rows.select("page_id", "bytes", "digest").where(F.col("bytes") >= LEAST_SHARED_BYTES).join(repeated, "digest").where("page_id > original").select("page_id", "digest", "original").distinct()
    rows = rows.join(roles, ["page_id", "digest"], "left")

    def line(name: str, value: Column) -> Column:
        return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))).otherwise("")

    revisit = F.col("original").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes"), F.lit("\r\n\r\n"))
    body = F.when(revisit, "").otherwise(F.col("html"))
    record = F.concat(
        F.lit(mark),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.uuid()), F.lit(">"))),
        line("WARC-Date", F.col("at")),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x1F]", "")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), "original", F.lit(">"))),
        line("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(http) + F.octet_length(body),
        F.lit("\r\n\r\n"),
        http,
        body,
        F.lit("\r\n\r"),  # the text writer ends each record with the last line feed
    )
    rows.select(record.alias("value")).write.text(path, compression="gzip")
    return mark


def read_archives(spark: SparkSession, path: str, mark: str) -> DataFrame:
    """The records below ``path``: index columns, payload and whether its length and digest hold.

    ``payload_bytes`` and ``payload_digest`` of a response are computed from the payload read,
    those of a revisit come from its headers.
    """
    lines = spark.read.text(path, lineSep=f"\r\n\r\n{mark}").select(F.input_file_name().alias("archive"), F.monotonically_increasing_id().alias("position"), "value")
    lines = lines.withColumn("value", F.when(F.startswith("value", F.lit(mark)), F.substr("value", F.lit(len(mark) + 1))).otherwise(F.col("value")))
    parts = lines.withColumn("head", F.substring_index("value", "\r\n\r\n", 1)).withColumn("block", F.expr("substr(value, length(head) + 5)"))
    parts = parts.withColumn("http", F.substring_index("block", "\r\n\r\n", 1)).withColumn("payload", F.expr("substr(block, length(http) + 5)"))

    def header(name: str, pattern: str = "([^\r\n]*)", within: str = "head") -> Column:
        value = F.regexp_extract(within, f"(?:^|\n){name}: {pattern}", 1)
        return F.when(value != "", value)

    response = F.col("record_type") == "response"
    # the file's last record still carries its own end
    cut = F.when(F.octet_length("payload") > F.col("stored"), F.regexp_replace("payload", r"\r\n\r\n\z", "")).otherwise(F.col("payload"))
    read = parts.select(
        "archive", "position", "payload",
        header("WARC-Target-URI").alias("url"), header("WARC-Date").alias("captured_at"), header("WARC-Type").alias("record_type"),
        header("WARC-Record-ID", r"<urn:page:(\d+)>").cast("long").alias("page_id"), header("WARC-Refers-To", r"<urn:page:(\d+)>").cast("long").alias("refers_to"),
        header("WARC-Payload-Digest", "sha256:([0-9a-f]+)").alias("said"), header("Content-Length", r"(\d+)", "http").cast("long").alias("full"),
        (header("Content-Length", r"(\d+)").cast("long") - F.octet_length("http") - 4).alias("stored"),
    ).withColumn("payload", cut)
    digest = F.when(response, F.sha2("payload", 256)).otherwise(F.col("said"))
    return read.select(
        F.coalesce(url_key("url"), F.lit("")).alias("url_key"), "captured_at", "page_id", "url", "record_type", "refers_to",
        F.when(response, F.octet_length("payload")).otherwise(F.col("full")).cast("long").alias("payload_bytes"), digest.alias("payload_digest"), "archive", "position",
        "payload", ((F.octet_length("payload") == F.col("stored")) & (digest == F.col("said"))).alias("intact"),
    )


class LoserTree:
    """Merge sorted runs: each inner node keeps the loser of its match, so a step replays one path."""

    def __init__(self, runs: list[Iterator[tuple[Any, ...]]]) -> None:
        self.runs = runs
        self.heads = [next(run, None) for run in runs]
        self.losers = [-1] * max(1, len(runs))
        self.winner = -1
        for run in range(len(runs)):
            self._replay(run)

    def _beats(self, a: int, b: int) -> bool:
        if self.heads[a] is None or self.heads[b] is None:
            return self.heads[b] is None and (self.heads[a] is not None or a < b)
        return (self.heads[a], a) < (self.heads[b], b)

    def _replay(self, run: int) -> None:
        node = (run + len(self.runs)) // 2
        while node:
            held = self.losers[node]
            if held < 0:  # the other side hasn't played yet
                self.losers[node] = run
                return
            if self._beats(held, run):
                self.losers[node], run = run, held
            node //= 2
        self.winner = run

    def __iter__(self) -> Iterator[tuple[Any, ...]]:
        while self.runs and (head := self.heads[self.winner]) is not None:
            yield head
            run = self.winner
            self.heads[run] = next(self.runs[run], None)
            self._replay(run)


def merge_runs(index: DataFrame) -> DataFrame:
    """Capture histories in global order of URL key, time and page, from the runs of all archives.

    Ranges of the whole key are dealt to tasks, so one host or URL can fill several of them.
    Each task gets its part of every run, still sorted, and merges the parts.
    """
    names = [field.split()[0] for field in INDEX.split(", ")]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        archives = table.column("archive").combine_chunks()
        ends = pc.run_end_encode(archives).run_ends.to_pylist() if not isinstance(archives, pa.ChunkedArray) else pc.run_end_encode(archives.combine_chunks()).run_ends.to_pylist()
        keys = [[x if x is not None else low for x in table.column(c).to_pylist()] for c, low in zip(ORDER, ("", "", -1), strict=True)]
        runs = [iter(zip(*(k[a:b] for k in keys), range(a, b), strict=True)) for a, b in zip([0, *ends[:-1]], ends, strict=True)]
        yield from table.take([row[-1] for row in LoserTree(runs)]).to_batches(max_chunksize=10_000)

    dealt = index.select(*names).repartitionByRange(*[F.col(c) for c in ORDER]).sortWithinPartitions("archive", *ORDER)
    return dealt.mapInArrow(merge, INDEX)


def archive_pages(pages: DataFrame, path: str, captured_at: str | None = None) -> DataFrame:
    """Write ``pages`` as archives below ``path``, read them back and return the merged index.

    One row for each page: the columns of ``INDEX``. Raises if a record read differs from what was
    written. An empty table gives an empty index.
    """
    spark = pages.sparkSession
    mark = write_archives(pages, f"{path}/archives", captured_at)
    records = read_archives(spark, f"{path}/archives", mark)
    checked = records.withColumn("payload_digest", F.when(F.col("intact"), F.col("payload_digest")).otherwise(F.raise_error(F.concat(F.lit("damaged record in "), "archive"))))
    checked.drop("payload", "intact").sortWithinPartitions("archive", *ORDER).write.parquet(f"{path}/runs")
    return merge_runs(spark.read.schema(INDEX).parquet(f"{path}/runs"))


def archived_pages(spark: SparkSession, src_dir: str) -> DataFrame:
    """Capture index of all crawled pages, from archives written to and read from the shared folder."""
    merged = archive_pages(spark.read.parquet(f"{src_dir}/pages.parquet"), work_path(spark, f"archives-{uuid.uuid4()}"))
    return merged.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "url")

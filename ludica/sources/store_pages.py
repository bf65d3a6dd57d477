"""Fields of stored store pages, extracted on the executors.

Pages are parsed with the standard library's forgiving HTML parser inside
``mapInPandas``: an element's text is all the text inside it until its end tag,
an unclosed element ends when an enclosing element closes, and entities are
decoded. This is the one step that runs Python per row; the pages are spread
over tasks like any other table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludica.sources.tables import spread, table_path

VOID_TAGS = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"})


@dataclass(frozen=True)
class StorePageSelectors:
    """Where the fields sit on a page: (tag, class) pairs and the developer-row labels."""

    name: tuple[str, str] = ("div", "apphub_AppName")
    release: tuple[str, str] = ("div", "date")
    review: tuple[str, str] = ("span", "game_review_summary")
    tag: tuple[str, str] = ("a", "app_tag")
    row: tuple[str, str] = ("div", "dev_row")
    row_label: tuple[str, str] = ("div", "subtitle")
    developer_label: str = "Developer"
    publisher_label: str = "Publisher"


EXTRACTED_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("game_name", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("developers", T.ArrayType(T.StringType())),
        T.StructField("publishers", T.ArrayType(T.StringType())),
        T.StructField("review_summary", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
    ]
)


class _Node:
    __slots__ = ("tag", "classes", "text", "label_text", "links", "is_row", "at")

    def __init__(self, tag: str, classes: set[str], at: int):
        self.at = at
        self.tag = tag
        self.classes = classes
        self.text: list[str] = []
        self.label_text: list[tuple[int, str]] = []
        self.links: list[tuple[int, str]] = []
        self.is_row = False


class _PageParser(HTMLParser):
    def __init__(self, sel: StorePageSelectors):
        super().__init__(convert_charrefs=True)
        self.sel = sel
        self.stack: list[_Node] = []
        # An element is read when it ends, but counts from where it began: fields hold (position, text).
        self.opened = 0
        self.found: dict[str, tuple[int, str]] = {}
        self.marked: list[tuple[int, str]] = []
        self.labelled: list[tuple[int, str, list[str]]] = []

    def _matches(self, node: _Node, spec: tuple[str, str]) -> bool:
        return node.tag == spec[0] and spec[1] in node.classes

    def handle_starttag(self, tag, attrs):
        if tag in VOID_TAGS:
            return
        classes = set()
        for key, value in attrs:
            if key == "class" and value:
                classes.update(value.split())
        self.opened += 1
        node = _Node(tag, classes, self.opened)
        node.is_row = self._matches(node, self.sel.row)
        self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        return

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag == tag:
                while len(self.stack) > i:
                    self._close(self.stack.pop())
                return

    def handle_data(self, data):
        for node in self.stack:
            node.text.append(data)

    def _close(self, node: _Node) -> None:
        text = "".join(node.text).strip()
        sel = self.sel
        for field, spec in (("name", sel.name), ("release", sel.release), ("review", sel.review)):
            if self._matches(node, spec):
                self.found[field] = min(self.found.get(field, (node.at, text)), (node.at, text))
                break
        if self._matches(node, sel.tag):
            self.marked.append((node.at, text))
        row = next((n for n in reversed(self.stack) if n.is_row), None)
        if row is not None:
            if self._matches(node, sel.row_label):
                row.label_text.append((node.at, text))
            elif node.tag == "a":
                row.links.append((node.at, text))
        if node.is_row:
            self.labelled.append((node.at, " ".join(t for _, t in sorted(node.label_text)), [t for _, t in sorted(node.links)]))

    def finish(self) -> None:
        self.close()
        while self.stack:
            self._close(self.stack.pop())
        self.name, self.release, self.review = (self.found.get(field, (0, None))[1] for field in ("name", "release", "review"))
        self.tags = [text for _, text in sorted(self.marked)]
        self.rows = [(label, links) for _, label, links in sorted(self.labelled)]


def parse_store_page(html: str | None, sel: StorePageSelectors = StorePageSelectors()) -> dict:
    """Fields of one page; missing values are null (text) or empty (lists)."""
    p = _PageParser(sel)
    if html:
        p.feed(html)
    p.finish()

    def last_row(label: str) -> list[str]:
        hits = [links for lab, links in p.rows if label in lab]
        return list(hits[-1]) if hits else []

    return {
        "game_name": p.name,
        "release_date": p.release,
        "developers": last_row(sel.developer_label),
        "publishers": last_row(sel.publisher_label),
        "review_summary": p.review,
        "tags": p.tags,
    }


def _extract_batches(batches: Iterator[pd.DataFrame], sel: StorePageSelectors) -> Iterator[pd.DataFrame]:
    for batch in batches:
        records = []
        for page_id, html in zip(batch["page_id"], batch["html"]):
            rec = parse_store_page(html, sel)
            rec["page_id"] = page_id
            records.append(rec)
        yield pd.DataFrame.from_records(records, columns=[f.name for f in EXTRACTED_SCHEMA.fields])


def extract_store_pages(pages: DataFrame, sel: StorePageSelectors = StorePageSelectors()) -> DataFrame:
    """One row per page: name, release, developers, publishers, review summary, tags."""
    # The parser travels with the task, so executors need no installed copy of this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return pages.select("page_id", "html").mapInPandas(lambda it: _extract_batches(it, sel), EXTRACTED_SCHEMA)


def read_store_pages(spark: SparkSession, src_dir: str) -> DataFrame:
    return spread(spark.read.parquet(table_path(src_dir, "store_pages")))


def latest_per_url(pages: DataFrame) -> DataFrame:
    """Newest download of each url (ties by the larger page_id) and the url's download count."""
    per_url = pages.groupBy("url").agg(
        F.max_by(F.struct("page_id", "fetched_at"), F.struct("fetched_at", "page_id")).alias("w"),
        F.count("*").alias("n_downloads"),
    )
    return per_url.select("url", "w.page_id", "w.fetched_at", "n_downloads")


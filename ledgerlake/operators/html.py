"""HTML helpers that run inside Arrow-batched UDFs.

Spark has no HTML parser, and tag-stripping regexes mishandle scripts,
comments and entities, so these two small helpers use the standard library's
``html.parser``. They only parse one page at a time; choosing, joining and
ranking stay in Spark.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Pages whose results are Python objects at the same time.
PAGES_AT_ONCE = 32
_SKIP_TAGS = {"script", "style"}
_DOCTYPE_WITH_SUBSET = re.compile(r"<!doctype[^>\[]*\[.*?\]\s*>", re.I | re.S)


class PageParser(HTMLParser):
    """A parser that no page can stop: declarations that HTML does not know are skipped, as browsers do."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._typed = False

    def parse_html_declaration(self, i: int) -> int:
        if self.rawdata[i:i + 9].lower() == "<!doctype" and not self._typed:
            self._typed = True
            if whole := _DOCTYPE_WITH_SUBSET.match(self.rawdata, i):
                return whole.end()
        if self.rawdata.startswith("<![", i) and not self.rawdata.startswith("<![CDATA[", i):
            end = self.rawdata.find(">", i)
            if end >= 0:
                self.handle_comment(self.rawdata[i + 2:end])
            return end + 1 or -1
        return super().parse_html_declaration(i)


def _each_page(parse: Callable, bodies: pa.Array, kind: pa.DataType) -> pa.Array:
    """`parse` of every page, a few at a time: a batch can hold 64 MB of HTML, and its pages are larger as Python objects."""
    parts = [pa.array([parse(body.as_py()) for body in bodies[at:at + PAGES_AT_ONCE]], kind) for at in range(0, len(bodies), PAGES_AT_ONCE)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


class _TextNodes(PageParser):
    """Collects text nodes outside script and style, entities decoded, comments excluded."""

    def __init__(self):
        super().__init__()
        self.nodes: list[str] = []
        self._skip = 0
        self._parts: list[str] = []

    def end_node(self):
        """A text node ends at a tag or a comment; the parser may hand it over in parts."""
        node = "".join(self._parts).strip()
        self._parts = []
        if node:
            self.nodes.append(node)

    def handle_starttag(self, tag, attrs):
        self.end_node()
        if tag in _SKIP_TAGS:
            self._skip += 1

    def handle_endtag(self, tag):
        self.end_node()
        if tag in _SKIP_TAGS and self._skip:
            self._skip -= 1

    def handle_comment(self, data):
        self.end_node()

    def handle_data(self, data):
        if not self._skip:
            self._parts.append(data)


def html_to_text(body: str | None) -> str | None:
    """Text nodes of a page, each trimmed, empty ones dropped, joined by newlines."""
    if body is None:
        return None
    parser = _TextNodes()
    parser.feed(body)
    parser.close()
    parser.end_node()
    return "\n".join(parser.nodes).replace("\xa0", " ")


@F.arrow_udf(T.StringType())
def html_text(bodies: pa.Array) -> pa.Array:
    return _each_page(html_to_text, bodies, pa.string())


class _Cells(PageParser):
    """Cells of the first table whose class contains a marker: texts and link targets, row by row."""

    def __init__(self, marker: str):
        super().__init__()
        self.marker = marker
        self.rows: list[list[dict[str, list[str]]]] = []
        self.depth = 0
        self.over = False

    def handle_starttag(self, tag, attrs):
        given = dict(attrs)
        if tag == "table" and not self.over and (self.depth or self.marker in (given.get("class") or "")):
            self.depth += 1
        elif self.depth and tag == "tr":
            self.rows.append([])
        elif self.depth and self.rows and tag in ("th", "td"):
            self.rows[-1].append({"texts": [], "links": []})
        elif self.depth and self.rows and self.rows[-1] and tag == "a" and given.get("href"):
            self.rows[-1][-1]["links"].append(given["href"])

    def handle_endtag(self, tag):
        if tag == "table" and self.depth:
            self.depth -= 1
            self.over = not self.depth

    def handle_data(self, data):
        if self.depth and self.rows and self.rows[-1]:
            self.rows[-1][-1]["texts"].append(data)


CELL_ROWS = T.ArrayType(T.ArrayType(T.StructType([
    T.StructField("text", T.StringType()), T.StructField("links", T.ArrayType(T.StringType()))])))


def table_cells(body: str | None, marker: str) -> list[list[dict]]:
    parser = _Cells(marker)
    parser.feed(body or "")
    parser.close()
    return [[{"text": "".join(c["texts"]).strip(), "links": c["links"]} for c in row] for row in parser.rows]


@F.arrow_udf(CELL_ROWS)
def file_table(bodies: pa.Array) -> pa.Array:
    """The file table of a filing index page, as plain cells."""
    cell = pa.struct([("text", pa.string()), ("links", pa.list_(pa.string()))])
    return _each_page(lambda body: table_cells(body, "tableFile"), bodies, pa.list_(pa.list_(cell)))

"""Main text of web pages by differencing each page with its nearest neighbours by URL.

Neighbouring pages of a host share their template, so lines that a page has in common with the pages
next to it in path order, in the same order (a longest common subsequence), are template and go.
Markup settles the clear cases first: an article's paragraphs and headings always stay, because
neighbouring articles do quote each other, and menus, footers, adverts and the like always go.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from urllib.parse import urlsplit
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedforge.llm.tables import small_batches, stored, with_text_columns

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[/!?a-zA-Z][^>]*(?:>|\Z)""", re.S)
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg"}
_ASIDE = _RAW | {"nav", "aside", "footer", "form", "button", "select", "dialog", "menu", "head"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
           "kbd", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "u", "var", "wbr"}
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_TEXT = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "li", "td", "th", "dt", "dd", "figcaption"}
_RAW_END = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.I) for name in _RAW}
_ASIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promoted banner cookie cookies consent notice popup modal newsletter "
    "subscribe sidebar menu nav navbar navigation breadcrumb breadcrumbs header footer comment comments respond related share sharing social login search".split())
_PLACES = set("site post entry article top bottom left right box block wrapper container list area links bar buttons form widget".split())
_STORY = re.compile(r"(?:^|[\s_-])(?:post|article|entry|story|content|hentry|main)(?:$|[\s_-])", re.I)
_NAME = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

TEXT, OPEN, ASIDE = 0, 1, 2  # how clear the markup of a line is


def _names(attributes: str) -> str:
    """The classes, id and role of an element."""
    return " ".join(next(filter(None, found), "") for found in _NAME.findall(attributes)).lower()


def _named_aside(names: str) -> bool:
    """Whether a class, id or role says that an element is no text: ``ad``, ``site-footer``, but not ``has-sidebar``.

    All words of one such name must speak of an aside, and none of them of a story.
    """
    if not names or _STORY.search(names) and not re.search(r"\bcomments?\b", names):
        return False
    parts = (set(re.split("[_-]+", name)) - {""} for name in names.split())
    return any(words & _ASIDE_NAMES and words <= _ASIDE_NAMES | _PLACES for words in parts)


def page_lines(html: str | None) -> list[tuple[int, str]]:
    """The blocks of a page in order: their kind and their text with single spaces.

    In a page with an article (or main) element only its blocks can be text.
    """
    lines: list[tuple[int, bool, str]] = []
    stack: list[tuple[str, bool, bool]] = []  # open elements: name, within an aside, within an article
    words: list[str] = []
    block, end = "", 0
    html = html or ""

    def close() -> None:
        text = " ".join("".join(words).split())
        words.clear()
        if text:
            aside, article = stack[-1][1:] if stack else (False, False)
            lines.append((ASIDE if aside else TEXT if article and block in _TEXT else OPEN, article, text))

    while m := _TAG.search(html, end):
        name = (m[2] or "").lower()
        if end < m.start():
            words.append(unescape(html[end : m.start()]))
        end = m.end()
        if name in _RAW:  # up to its own end tag, the inside of such an element is not markup
            if not m[1] and not (m[3] or "").endswith("/"):
                closing = _RAW_END[name].search(html, end)
                end = closing.end() if closing else end if name in ("svg", "template") else len(html)
            continue
        if name == "br":
            words.append(" ")
        if not name or name in _INLINE:
            continue
        close()
        if m[1]:
            block = ""
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                del stack[depth:]
            continue
        block = name
        if name in _TEXT or name in _EMPTY:
            continue
        aside, article = stack[-1][1:] if stack else (False, False)
        names = _names(m[3] or "")
        named = name not in ("html", "body", "article", "main") and _named_aside(names)
        header = name == "header" and not article and not _STORY.search(names)
        aside = aside or name in _ASIDE or named or header
        stack.append((name, aside, article or name in ("article", "main") and not aside))
    if end < len(html):
        words.append(unescape(html[end:]))
    close()
    whole = any(article and kind != ASIDE for kind, article, _ in lines)
    return [(ASIDE if whole and not article else kind, text) for kind, article, text in lines]


def common_lines(one: list[int], other: list[int]) -> list[int]:
    """Places in ``one`` of a longest common subsequence with ``other``.

    Each step of the table is one long integer with a bit per line of ``other``. Every so many steps
    one is kept, and the steps between are worked out again on the way back.
    """
    where: dict[int, int] = {}
    for place, line in enumerate(other):
        where[line] = where.get(line, 0) | 1 << place
    places = [i for i, line in enumerate(one) if line in where]
    every = int(len(places) ** 0.5) + 1

    def steps(row: int, low: int, high: int) -> list[int]:
        rows = [row]
        for i in places[low:high]:
            match = row & where[one[i]]
            row = ((row + match) | (row - match)) & full
            rows.append(row)
        return rows

    full = (1 << len(other)) - 1
    kept = [full]
    for low in range(0, len(places), every):
        kept.append(steps(kept[-1], low, low + every)[-1])
    found, column = [], len(other)
    for part in range(len(kept) - 2, -1, -1):
        rows = steps(kept[part], part * every, (part + 1) * every)
        i = len(rows) - 1
        while i and column:
            # The last column up to here whose bit is clear is where the subsequence last grew.
            grown = (~rows[i] & ((1 << column) - 1)).bit_length()
            if not grown:
                return found[::-1]
            column = grown
            if rows[i - 1] >> (column - 1) & 1:
                found.append(places[part * every + i - 1])
                column -= 1
            i -= 1
    return found[::-1]


def _outlines(pages: DataFrame) -> DataFrame:
    """Per page its host, its path without ending, and the kinds and hashes of all lines but clear text.

    ``whole`` is one hash of all lines that can be text, the clear ones included.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            hosts, paths, kinds, lines, whole = [], [], [], [], []
            for url, html in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                try:
                    parts = urlsplit(url or "")
                except ValueError:  # not a URL
                    parts = urlsplit("")
                hosts.append(parts.netloc.lower())
                paths.append(re.sub(r"(\.\w+)?/*$", "", parts.path))
                every = page_lines(html)
                whole.append(crc32("\n".join(text for kind, text in every if kind != ASIDE).encode("utf-8", "replace")))
                shown = [(kind, text) for kind, text in every if kind != TEXT]
                kinds.append([kind for kind, _ in shown])
                lines.append([crc32(text.encode("utf-8", "replace")) for _, text in shown])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(hosts), pa.array(paths), pa.array(kinds, pa.list_(pa.int32())),
                 pa.array(lines, pa.list_(pa.int64())), pa.array(whole, pa.int64())],
                ["page_id", "host", "path", "kinds", "lines", "whole"])

    schema = "page_id long, host string, path string, kinds array<int>, lines array<long>, whole long"
    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(run, schema)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``number`` in the given order, from ranges sorted on their own."""
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    placed = stored(placed, "ordered").withColumn("part", F.shiftright("at", 33))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    offsets = placed.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset"))
    number = F.col("offset") + F.col("at").bitwiseAND((1 << 33) - 1)
    return placed.join(offsets, "part").withColumn("number", number).drop("part", "at", "offset")


def template_lines(pages: DataFrame) -> DataFrame:
    """Which open lines of each page (page_id, url, html) its neighbours by URL share.

    Returns page_id and ``shared``, the places of such lines among the page's open ones, for pages that
    have any. Neighbours are the previous and the next path of the same host; pages of one path
    are copies and share the same neighbours. A neighbour with the same text lines, clear
    ones included, is a copy as well and tells nothing, even if its menus or adverts differ.
    """
    outlines = stored(_outlines(pages), "outlines")
    paths = outlines.groupBy("host", "path").agg(F.min(F.struct("page_id", "lines", "whole")).alias("page"))
    paths = stored(_numbered(paths.select("host", "path", F.struct("page.lines", "page.whole").alias("other")), "host", "path"), "paths")
    near = paths.select(F.explode(F.array(F.col("number") - 1, F.col("number") + 1)).alias("number"), F.col("host").alias("_host"), "other")
    pairs = paths.drop("other").join(near, "number").filter("host = _host").groupBy("host", "path").agg(F.collect_list("other").alias("others"))
    pairs = outlines.filter(F.exists("kinds", lambda k: k == OPEN)).join(pairs, ["host", "path"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = []
            for kinds, lines, whole, others in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3, 4))):
                number = {place: n for n, place in enumerate(i for i, kind in enumerate(kinds) if kind == OPEN)}
                differing = [other["lines"] for other in others if other["whole"] != whole]
                found.append(sorted({number[i] for other in differing for i in common_lines(lines, other) if i in number}))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))], ["page_id", "shared"])

    shared = pairs.select("page_id", "kinds", "lines", "whole", "others").mapInArrow(run, "page_id long, shared array<int>")
    return shared.filter(F.size("shared") > 0)


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of each page: page_id, url, text and n_chars.

    Text blocks are joined by line feeds in page order. Null or empty html, and pages without main
    text, give an empty text. Every row of ``pages`` (page_id, url, html) is kept.
    """
    shared = stored(template_lines(pages), "template-lines").groupBy("page_id").agg(F.first("shared").alias("shared"))
    marked = pages.select("page_id", "url", "html").join(shared, "page_id", "left")
    # The line numbers travel in front of the html, which is the column that is parsed.
    marked = marked.select("page_id", "url", F.concat_ws("\n", F.coalesce(F.array_join("shared", " "), F.lit("")), F.coalesce("html", F.lit(""))).alias("html"))

    def compute(column: pa.Array) -> list[pa.Array]:
        texts = []
        for page in column.to_pylist():
            numbers, _, html = page.partition("\n")
            gone, opened, kept = set(map(int, numbers.split())), 0, []
            for kind, text in page_lines(html):
                if kind == TEXT or kind == OPEN and opened not in gone:
                    kept.append(text)
                opened += kind == OPEN
            texts.append("\n".join(kept))
        return [pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())]

    return with_text_columns(marked, "html", "text string, n_chars long", compute).select("page_id", "url", "text", "n_chars")

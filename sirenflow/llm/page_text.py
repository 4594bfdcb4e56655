"""Main text of web pages, without the template that a site repeats.

Spark counts on how many pages of a host the same element occurs, byte for
byte: menus, notices and footers recur, articles don't. Elements that recur on
many pages of their host are cut from each page, whole subtrees at a time, in
an <article> or <main> as well as outside. Elements that HTML itself marks as
page furniture go even on hosts with a single page.

A site may carry an article more than once. So an element in an article counts
once for all articles with the same longest block, and only where it is the
smaller part. Elements without attributes there are the author's own text.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenflow.llm.text import per_text, small_batches
from sirenflow.session import Scratch

#: An element is template from so many pages of its host on, and from this share of them.
MIN_PAGES, MIN_SHARE = 10, 0.01
#: Up to this many host templates travel to every task; beyond it they are joined by host.
MAX_BROADCAST_TEMPLATES = 200_000

#: A tag never reaches past the next "<" outside quotes, so that broken pages take no longer than others.
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^<>]*>|"
                 r"<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^<>]*)>", re.S)
HINT = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
FURNITURE = {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "svg"} | RAW
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
          "br"}
#: Names in class, id or role that mark menus, adverts, notices, sidebars and reader comments.
ASIDE = {"ad", "ads", "advert", "advertisement", "sponsored", "promo", "banner", "cookie", "cookies", "cookie-notice",
         "consent", "notice", "popup", "modal", "sidebar", "menu", "nav", "navbar", "navigation", "breadcrumb",
         "breadcrumbs", "footer", "contentinfo", "complementary", "search", "comments", "comment", "share", "social",
         "newsletter", "subscribe", "related"}

#: Marks what goes only because it is in a page header, where the headline stays.
HEADER = "header"


def _aside(attributes: str) -> bool:
    return bool(attributes) and any(
        name in ASIDE for m in HINT.finditer(attributes) for name in m[1].strip("\"'").lower().split())


#: What ends the search for an open paragraph or list item.
BORDERS = {"ul", "ol", "div", "td", "article", "main", "section"}
CLOSES_PARAGRAPH = {"p", "li", "div", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "table", "section"}


class _Open:
    """An open element. `outer` is the place of the outermost element that drops it, `edge` those of the
    innermost ones that a paragraph and a list item can't reach past."""

    __slots__ = ("tag", "start", "blocks", "dropped", "main", "inner", "own", "outer", "edge")

    def __init__(self, tag, start, blocks, dropped, main, inner=False, own=False, outer=0, edge=(0, 0)):
        self.tag, self.start, self.blocks, self.dropped, self.main = tag, start, blocks, dropped, main
        self.inner, self.own, self.outer, self.edge = inner, own, outer, edge


def _closed_tags(source: str) -> set[int]:
    """Where the tags begin whose elements are closed somewhere behind them."""
    waiting, closed = defaultdict(list), set()
    for m in TAG.finditer(source):
        if m[2]:
            if not m[1]:
                waiting[m[2].lower()].append(m.start())
            elif waiting[m[2].lower()]:
                closed.add(waiting[m[2].lower()].pop())
    return closed


class Page:
    """Text blocks in page order, elements that may be template, and which blocks are within an article.

    An element is (start, end) in the source, (first, end) in the blocks, and
    whether it lies in an article. Page furniture has no blocks. The work grows
    in proportion to the source, however its elements are nested.
    """

    def __init__(self, source: str):
        self.source = source
        self.blocks: list[str] = []
        self.within: list[bool] = []
        self.elements: list[tuple[int, int, int, int, bool]] = []
        self._text: list[str] = []
        self._stack = [_Open("", 0, 0, False, False)]
        self._many = Counter()
        self._cuts = [0]
        self._closed: set[int] | None = None
        self._parse()

    def _flush(self) -> None:
        if self._text:
            block = " ".join(html.unescape("".join(self._text)).split())
            if block:
                self.blocks.append(block)
                self.within.append(self._stack[-1].main)
            self._text.clear()

    def _close(self, depth: int, end: int) -> None:
        stack = self._stack
        while len(stack) > depth:
            if stack[-1].tag not in INLINE:
                self._flush()
            top = stack.pop()
            self._many[top.tag] -= 1
            if not top.own and len(self.blocks) > top.blocks and top.tag not in INLINE:
                self.elements.append((top.start, end, top.blocks, len(self.blocks), top.inner))

    def _push(self, new: _Open) -> None:
        stack, here = self._stack, len(self._stack)
        new.outer = (stack[-1].outer or here) if new.dropped else 0
        border = new.tag in BORDERS
        new.edge = (here if border or new.tag == "p" else stack[-1].edge[0],
                    here if border or new.tag == "li" else stack[-1].edge[1])
        stack.append(new)
        self._many[new.tag] += 1

    def _parse(self) -> None:
        source, stack, text = self.source, self._stack, self._text
        at, size = 0, len(source)
        while at < size:
            m = TAG.search(source, at)
            top = stack[-1]
            if not top.dropped:
                text.append(source[at:m.start() if m else size])
            if m is None:
                break
            at = m.end()
            self._cuts += m.span()
            if m[2] is None:
                continue
            tag = m[2].lower()
            if m[1]:
                if self._many[tag]:
                    self._close(next(k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag), at)
            elif tag in RAW:
                end = re.compile(f"</{re.escape(tag)}\\s*>", re.I).search(source, at)
                at = end.end() if end else size
            elif tag in VOID:
                if tag in ("br", "img", "hr") and not top.dropped:
                    text.append(" ")
            else:
                self._open(tag, m)
        self._close(1, size)
        self._flush()
        self._cuts.append(size)

    def _open(self, tag: str, m: re.Match) -> None:
        stack = self._stack
        if tag not in INLINE and not stack[-1].dropped:
            self._flush()
        if tag in CLOSES_PARAGRAPH:
            # A paragraph ends where the next block begins, a list item where the next item does.
            depth = stack[-1].edge[tag == "li"]
            if stack[depth].tag == ("li" if tag == "li" else "p"):
                self._close(depth, m.start())
        top = stack[-1]
        aside = _aside(m[3])
        outer = stack[top.outer]
        # An article ends a menu or advert that was never closed. In one that was, such as the comments of
        # readers, it is a part of it. A form may stand around a whole page.
        if tag in ("article", "main") and not aside and not (
                top.dropped is True and outer.tag != "form" and self._is_closed(outer)):
            if top.dropped:
                self._close(top.outer, m.start())
            self._push(_Open(tag, m.start(), len(self.blocks), False, True, stack[-1].main))
            return
        dropped = top.dropped
        if aside or tag in FURNITURE:
            dropped = True
        elif tag == "header" and not top.main:
            dropped = dropped or HEADER
        elif tag == "h1" and dropped == HEADER:
            dropped = False
        self._push(_Open(tag, m.start(), len(self.blocks), dropped, top.main, top.main,
                         top.main and not m[3].strip()))

    def _is_closed(self, element: _Open) -> bool:
        """Whether an open element is closed further on. Few pages ask, so tags are only then matched up."""
        if self._closed is None:
            self._closed = _closed_tags(self.source)
        return element.start in self._closed

    def hashes(self) -> list[int]:
        """A hash of the source of each element.

        Sums up the hashes of the pieces between tags, so that an element costs no more than its borders.
        """
        cuts = sorted(set(self._cuts))
        sums, powers = [0], [1]
        for a, b in zip(cuts, cuts[1:]):
            sums.append((sums[-1] * BASE + _hash(self.source[a:b])) % PRIME)
            powers.append(powers[-1] * BASE % PRIME)
        place = {c: k for k, c in enumerate(cuts)}
        ends = ((place[a], place[b]) for a, b, *_ in self.elements)
        return [(sums[b] - sums[a] * powers[b - a]) % PRIME for a, b in ends]


#: For sums of hashes: a prime below 2 ** 63 and a number drawn at random.
PRIME, BASE = 2 ** 61 - 1, 1_311_768_467_294_899_695


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) >> 3


def element_hashes(source: str) -> set[tuple[int, int]]:
    """(element, setting) hashes of what may be template; the same elements in copies of an article share a setting."""
    page = Page(source)
    sizes = [len(b) for b in page.blocks]
    before = [0, *accumulate(sizes)]
    # The longest block of an article up to, and from, each block.
    ranked = [(n, -k) if inside else (-1, 0) for k, (n, inside) in enumerate(zip(sizes, page.within))]
    up_to = list(accumulate(ranked, max, initial=(-1, 0)))
    onwards = list(accumulate(reversed(ranked), max, initial=(-1, 0)))[::-1]
    whole, found = _hash(source), set()
    size = sum(n for n, inside in zip(sizes, page.within) if inside)
    for (a, b, i, j, inner), element in zip(page.elements, page.hashes()):
        if j - i == len(sizes):
            continue
        setting = whole
        if inner:
            length, other = max(up_to[i], onwards[j])
            if length < 0 or 2 * (before[j] - before[i]) >= size:
                continue
            setting = _hash(page.blocks[-other])
        found.add((element, setting))
    return found


def main_text(source: str, template: set[int]) -> str:
    page = Page(source)
    if not template:
        return "\n".join(page.blocks)
    change = [0] * (len(page.blocks) + 1)
    for (_, _, i, j, _), element in zip(page.elements, page.hashes()):
        if element in template:
            change[i] += 1
            change[j] -= 1
    return "\n".join(b for b, gone in zip(page.blocks, accumulate(change)) if not gone)


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, template array of hashes) from rows of (host, html)."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in small_batches(frames, "html"):
            yield pd.DataFrame([(h, *x) for h, s in zip(rows["host"], rows["html"]) for x in element_hashes(s)],
                               columns=["host", "element", "setting"])

    found = pages.select("host", "html").mapInPandas(run, "host string, element long, setting long").distinct()
    seen = found.groupBy("host", "element").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_PAGES)
    totals = pages.groupBy("host").agg(F.count("*").alias("pages"))
    return (seen.join(totals, "host").where(F.col("n") >= MIN_SHARE * F.col("pages"))
            .groupBy("host").agg(F.collect_list("element").alias("template")))


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", source: str = "html") -> DataFrame:
    """Main text of each page: (key, url, text string, n_chars long), one row per input row.

    Blocks follow page order, one a line, with white space inside a block
    turned into single spaces and character references decoded. Null or empty
    HTML gives an empty text; pages with a null URL count as one host.
    """
    scratch = Scratch(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract(url, r"://([^/?#]*)", 1)), F.lit(""))
    read = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), host.alias("host"),
                        F.coalesce(source, F.lit("")).alias("html"))
    templates = scratch.save(host_templates(read))
    size = templates.agg(F.coalesce(F.sum(F.size("template")), F.lit(0))).first()[0]
    joined = read.join(F.broadcast(templates) if size <= MAX_BROADCAST_TEMPLATES else templates, "host", "left")

    text = per_text(lambda: lambda sources, templates: (
        main_text(s, set() if t is None else set(t)) for s, t in zip(sources, templates)), "string")
    return joined.select(F.col("key").alias(key), "url", text("html", "template").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))

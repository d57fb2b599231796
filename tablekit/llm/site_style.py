"""Main text of web pages with a site style tree.

Pages of one host share a layout.  Their element trees are merged: elements with the same
path of tags and classes are one node of the host's style tree.  A node matters as far as
pages differ in it, measured by the entropy of its child tags (presentation) and of its
text (content) over the host's pages.  Copies of a page count once, as they say nothing about
the layout.  Branches that look the same on nearly every page are removed, along with elements that HTML or a whole class name or id declares to be something
other than the article: navigation, headers and footers of the page, side matter, forms, comments.

The tree is kept as counts per (host, path, variant), so a host with a third of all pages
is summed up before its rows meet.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.llm.columns import let
from tablekit.operators.relational import small_side
from tablekit.session import stored

MIN_PAGES = 10
MIN_IMPORTANCE = 0.1
CONTENT_WEIGHT = 0.9

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
# Elements that never hold text of the article.
SIDE_TAGS = frozenset(
    "head title script style noscript template nav footer aside form button select textarea iframe object svg dialog menu".split()
)
SIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
# Whole names in a class or id that mark side matter.  Names that an article may carry too,
# such as notice, menu or related, are left to the style tree.
SIDE_NAMES = frozenset(
    "ad ads adbox ad-box ad-slot ad-unit ad-container ad-wrapper advert adverts advertisement advertisements advertising"
    " adsbygoogle sponsor sponsors sponsored nav navbar navigation nav-bar nav-menu nav-links main-nav main-menu site-nav"
    " site-navigation main-navigation post-navigation breadcrumb breadcrumbs sidebar side-bar left-sidebar right-sidebar"
    " sidebar-left sidebar-right widget-area footer site-footer page-footer site-header page-header masthead topbar top-bar"
    " toolbar cookie cookies cookie-banner cookie-bar cookie-consent cookie-notice gdpr popup modal newsletter"
    " newsletter-signup newsletter-form signup subscribe share share-bar share-buttons share-links sharing sharedaddy"
    " social-share social-links social-icons social-media pagination pager skip-link skip-to-content".split()
)
# The same for what readers add and for hints to other pages; articles in these are not the page's own.
FOREIGN_NAMES = frozenset(
    "comment comments comment-list comments-list commentlist comments-area comments-section comment-form comment-respond"
    " post-comments disqus disqus-thread respond replies related-posts related-articles related-links related-content"
    " related-stories recommended recommendations".split()
)
# An opening tag of these ends an open paragraph.
BLOCKS_CLOSE_P = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr"
    " main menu nav ol p pre section table ul".split()
)
ENDS_SIBLING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Elements that hold the article itself; they never count as layout.
BODY_TAGS = frozenset("html body main article".split())
BODY_ROLES = frozenset("main article".split())
SCOPES = frozenset("ul ol dl table select article section div body".split())

PAGE = "page_id long, url string, host string, row long, copy long, nodes array<struct<path:long,presentation:long,content:long,spans:array<struct<first:int,last:int>>>>, blocks array<string>"

_OPEN_TAG = re.compile(r"<(?:[a-zA-Z/!?]|$)")


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


class _Node:
    """An open element.

    ``side`` is 0 for text of the page, 1 inside an element whose name marks side matter, 2
    inside one that is side matter in any case; ``article`` is 1 inside the main element and 2
    inside an article; ``wrapped`` tells that either stands in an element whose name marks
    side matter.  ``path`` is a hash of the tags and classes down to it, and ``first`` the number
    of the first block in it.
    """

    __slots__ = ("tag", "path", "side", "article", "wrapped", "layout", "first", "children", "content", "filled")

    def __init__(self, tag: str, path: int, side: int, article: int, wrapped: bool, layout: bool, first: int):
        self.tag, self.path, self.side, self.article, self.wrapped, self.layout = tag, path, side, article, wrapped, layout
        self.first, self.filled = first, False
        self.children: list[str] = []
        self.content = xxhash.xxh3_64()


@dataclass
class _Branch:
    """All elements of a page with one path: their child tags, contents and blocks (first, end)."""

    presentation: list[str] = field(default_factory=list)
    content: list[str] = field(default_factory=list)
    spans: list[tuple[int, int]] = field(default_factory=list)


class PageParser(HTMLParser):
    """Reads one page into text blocks and style tree nodes, in time proportional to its length."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Node("", 0, 0, 0, False, False, 0)]
        self.open_tags: Counter = Counter()
        self.blocks: list[tuple[str, int, bool]] = []  # text, article, wrapped
        self.branches: dict[int, _Branch] = defaultdict(_Branch)
        self.pending: list[str] = []
        self.open_comment = False

    def parse_comment(self, i: int, report: bool = True) -> int:
        """Once a comment has no end, no later one has, so the page is not searched again."""
        end = -1 if self.open_comment else super().parse_comment(i, report)
        self.open_comment = end < 0
        return end

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """``<![...>`` says nothing in HTML, whatever it holds; it counts as a comment."""
        return self.parse_bogus_comment(i, report)

    def _flush(self) -> None:
        text = " ".join("".join(self.pending).split())
        self.pending = []
        top = self.open[-1]
        if text:
            top.content.update(text + "\n")
            top.filled = True
            if not top.side:
                self.blocks.append((text, top.article, top.wrapped))

    def _close(self, node: _Node) -> None:
        self.open_tags[node.tag] -= 1
        if node.filled:
            self.open[-1].content.update(node.content.digest())
            self.open[-1].filled = True
        if node.layout:
            branch = self.branches[node.path]
            branch.presentation.append(" ".join(node.children))
            branch.content.append(node.content.hexdigest())
            branch.spans.append((node.first, len(self.blocks)))

    def _pop(self, n: int) -> None:
        if any(node.tag not in INLINE for node in self.open[n:]):
            self._flush()
        while len(self.open) > n:
            self._close(self.open.pop())

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS_CLOSE_P:
            self._end("p", SCOPES)
        if tag in ENDS_SIBLING:
            for other in ENDS_SIBLING[tag]:
                self._end(other, SCOPES - {other})
        if tag == "br":
            self.pending.append(" ")
        elif tag not in INLINE:
            self._flush()
        if tag in VOID:
            return
        above, given = self.open[-1], {k: v or "" for k, v in attrs}
        role = given.get("role", "").lower()
        names = {re.sub(r"[-\d]+$", "", n.replace("_", "-")) for n in f"{given.get('class', '')} {given.get('id', '')}".lower().split()}
        above.children.append(tag)
        body = tag in BODY_TAGS or role in BODY_ROLES
        kind = 2 if "article" in (tag, role) else 1 if "main" in (tag, role) else 0
        side, article, wrapped = above.side, above.article, above.wrapped
        if tag in SIDE_TAGS or (tag == "header" and not article) or role in SIDE_ROLES or "hidden" in given:
            side = 2
        elif kind > article and side < 2:
            side, article, wrapped = 0, kind, wrapped or side == 1
        elif tag in ("html", "body"):
            pass
        elif not FOREIGN_NAMES.isdisjoint(names):
            side = 2
        elif not SIDE_NAMES.isdisjoint(names):
            side = max(side, 1)
        classes = ".".join(sorted(given.get("class", "").split()))
        layout = not body and tag not in INLINE
        self.open.append(_Node(tag, _hash(f"{above.path}>{tag}.{classes}"), side, article, wrapped, layout, len(self.blocks)))
        self.open_tags[tag] += 1

    def _end(self, tag: str, stop: frozenset | set = frozenset()) -> None:
        for n in range(len(self.open) - 1, 0, -1) if self.open_tags[tag] else ():
            if self.open[n].tag == tag:
                return self._pop(n)
            if self.open[n].tag in stop:
                return None
        return None

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.pending.append(" ")
        elif tag == "p":
            self._end("p", SCOPES)
        elif tag not in VOID:
            self._end(tag)

    def handle_data(self, data: str) -> None:
        self.pending.append(data)


def read_page(html: str) -> PageParser:
    """Parse a page, whole or cut off; a tag that the end of the page cuts off is dropped."""
    cut = _OPEN_TAG.search(html, html.rfind(">") + 1)
    parser = PageParser()
    parser.feed(html[: cut.start()] if cut else html)
    parser.close()
    parser._flush()
    parser._pop(1)
    return parser


def main_blocks(page: PageParser) -> list[int]:
    """Numbers of the blocks in the page's articles, or in its body if it has none.

    Where the only articles stand in an element named like side matter, that name may be one
    of the whole layout; they are taken if they hold more text than the rest.
    """
    inner = [i for i, (_, _, wrapped) in enumerate(page.blocks) if wrapped]
    outer = [i for i, (_, _, wrapped) in enumerate(page.blocks) if not wrapped]
    most = max((page.blocks[i][1] for i in outer), default=0)
    rest = [i for i in outer if page.blocks[i][1] or not most]
    return rest if most == 2 else max(rest, inner, key=lambda part: sum(len(page.blocks[i][0]) for i in part))


def _nodes(page: PageParser, kept: list[int]) -> list[dict]:
    """The branches that hold kept blocks, with the ranges of these (numbered anew)."""
    nodes = []
    before = np.searchsorted(kept, np.arange(len(page.blocks) + 1)).tolist()
    for path, branch in sorted(page.branches.items()):
        spans = [{"first": before[a], "last": before[b] - 1} for a, b in branch.spans if before[a] < before[b]]
        if spans:
            variants = {"presentation": _hash("|".join(branch.presentation)), "content": _hash("|".join(branch.content))}
            nodes.append({"path": path, **variants, "spans": spans})
    return nodes


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    first_row = TaskContext.get().partitionId() << 33
    for batch in batches:
        nodes, blocks, copies = [], [], []
        for html in batch["html"]:
            page = read_page(html or "")
            kept = main_blocks(page)
            blocks.append([page.blocks[i][0] for i in kept])
            copies.append(_hash("\n".join(blocks[-1])))
            nodes.append(_nodes(page, kept))
        rows = range(first_row, first_row + len(batch))
        first_row += len(batch)
        yield batch.drop(columns="html").assign(row=rows, copy=copies, nodes=nodes, blocks=blocks).astype({"page_id": "Int64"})


def _outside(blocks: Column, spans: Column) -> Column:
    """The blocks that no span holds.  Spans are branches of a tree: two of them are nested or apart."""
    ordered = F.array_sort(spans, lambda a, b: F.when(a["first"] == b["first"], b["last"] - a["last"]).otherwise(a["first"] - b["first"]))
    apart = F.aggregate(
        ordered,
        F.array().cast("array<struct<first:int,last:int>>"),
        lambda seen, span: F.when(span["last"] <= F.coalesce(F.get(seen, F.size(seen) - 1)["last"], F.lit(-1)), seen).otherwise(F.concat(seen, F.array(span))),
    )

    def between(cuts: Column) -> Column:
        last = lambda i: F.coalesce(F.get(cuts, i)["last"], F.lit(-1)) + 1
        pieces = F.transform(cuts, lambda cut, i: F.slice(blocks, last(i - 1) + 1, cut["first"] - last(i - 1)))
        tail = F.slice(blocks, last(F.size(cuts) - 1) + 1, F.size(blocks))
        return F.flatten(F.concat(pieces, F.array(tail)))

    return F.when(spans.isNull(), blocks).otherwise(let(apart, between))


def _entropy(nodes: DataFrame, kind: str) -> DataFrame:
    """Entropy of a node's variants over the pages that have it: 0 if all agree, 1 if all differ."""
    counts = nodes.groupBy("host", "path", kind).agg(F.count(F.lit(1)).alias("n"))
    sums = counts.groupBy("host", "path").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("s"))
    entropy = 1 - F.col("s") / (F.col("pages") * F.log(F.greatest("pages", F.lit(2))))
    return sums.select("host", "path", F.col("pages").alias(f"{kind}_pages"), entropy.alias(kind))


def extract_main_text(pages: DataFrame, min_pages: int = MIN_PAGES, min_importance: float = MIN_IMPORTANCE) -> DataFrame:
    """The main text of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.  A null html
    is an empty page; pages without a readable host form one site.  A page with an
    ``article`` or ``main`` element has its text there, another page in its body.  A branch
    is removed when at least ``min_pages`` pages of the host with different texts have it and
    its importance is under ``min_importance``.  Character references are decoded, white space within a block
    is one space, blocks are joined by a line feed.  Returns one row per input row:
    ``page_id``, ``url``, ``text`` (empty if nothing is left) and ``n_chars``.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "^[^:/?#]+://([^/?#]*)", 1))
    read = stored(
        pages.select(F.col("page_id").cast("long").alias("page_id"), "url", host.alias("host"), "html").mapInPandas(_read, PAGE),
        "site-style",
    )
    different = read.groupBy("host", "copy").agg(F.min("row").alias("row")).select("row")
    nodes = read.join(small_side(different), "row", "left_semi").select("host", F.explode("nodes").alias("node")).select("host", "node.*")
    importance = CONTENT_WEIGHT * F.col("content") + (1 - CONTENT_WEIGHT) * F.col("presentation")
    noise = (
        _entropy(nodes, "content").join(_entropy(nodes, "presentation"), ["host", "path"])
        .where((F.col("content_pages") >= min_pages) & (importance < min_importance))
        .select("host", "path")
    )
    marked = (
        read.select("row", "host", F.explode("nodes").alias("node"))
        .select("row", "host", "node.path", "node.spans")
        .join(small_side(noise), ["host", "path"])
        .groupBy("row").agg(F.flatten(F.collect_list("spans")).alias("noise"))
    )
    text = F.array_join(_outside(F.col("blocks"), F.col("noise")), "\n")
    return (
        read.join(small_side(marked), "row", "left")
        .select("page_id", "url", text.alias("text"))
        .withColumn("n_chars", F.char_length("text").cast("long"))
    )

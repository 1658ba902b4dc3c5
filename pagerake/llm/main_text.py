"""Extracts the main text of HTML pages by minimum-cut labelling.

A page is cut into text blocks at its block-level elements.  A small classifier rates
every visible block as article or boilerplate from its enclosing elements, length,
links and wording; the ratings become the capacities between the block and the two ends
of a flow network.  Blocks next to each other and blocks of one parent element are tied
by further edges.  The minimum cut separates the article from the rest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..session import ship_self

#: Elements whose text a reader never sees as text.
HIDDEN = {"head", "script", "style", "noscript", "template", "svg", "math", "canvas", "iframe", "object", "audio", "video",
          "select", "option", "textarea", "button", "datalist"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset",
          "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html", "legend",
          "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
#: Start tags that close an open element of the same kind.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}}
#: Elements and words in class, id and role that speak for boilerplate or for the article.
ASIDE_TAGS = {"nav", "footer", "aside", "form", "menu", "dialog"}
ARTICLE_TAGS = {"article", "main"}
ASIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "nav", "navbar", "navigation", "menu",
    "breadcrumb", "breadcrumbs", "pagination", "pager", "footer", "sidebar", "cookie", "cookies", "consent", "gdpr", "popup", "modal",
    "newsletter", "subscribe", "subscription", "signup", "login", "share", "sharing", "social", "related", "recommended",
    "recommendations", "comment", "comments", "commentlist", "disqus", "replies", "complementary", "contentinfo"}
#: Words that also name parts of an article; they count only outside of one.
DOUBTFUL_WORDS = {
    "banner", "promo", "promotion", "toolbar", "topbar", "masthead", "header", "aside", "widget", "rail", "notice", "alert", "overlay", "search",
    "trending", "popular", "reply", "respond", "discussion", "copyright", "legal", "disclaimer", "form"}
ARTICLE_WORDS = {"article", "articlebody", "content", "entry", "main", "post", "story", "prose"}
#: Wording of notices, offers and reader comments.
TELLING = re.compile(
    r"\b(?:cookies?|consent|accept|privacy policy|newsletter|subscribe|sign up|log in|advertisement|sponsored|copyright|all rights reserved"
    r"|share this|follow us|related (?:articles|posts|stories)|leave a (?:comment|reply)|(?:great|nice|good) (?:article|post|read)"
    r"|thanks? (?:you )?for (?:sharing|posting|writing|this)|datenschutz|alle rechte vorbehalten|tous droits réservés"
    r"|todos los derechos reservados)\b|©|\b(?:says|wrote|schrieb|dice|dit)\s*:", re.IGNORECASE)

#: What the nearest telling element adds to the rating of its text.
ASIDE, DOUBTFUL, STORY, ARTICLE = -30, -15, 8, 20
#: Rating of short and of long plain text, characters for one more, and the share and rating of linked text.
SHORT, LONG, STEP, LINKED, LINKS = 7, 9, 20, 0.5, -6
#: Rating of each telling phrase, up to two of them, in texts of no more than so many characters.
PHRASE, BRIEF = -13, 400
NEIGHBOUR, SIBLING = 2, 3


@dataclass
class Element:
    tag: str
    number: int
    cue: int          # rating of the nearest telling element around the text
    hidden: bool


@dataclass
class Block:
    parent: int
    cue: int
    parts: list[str] = field(default_factory=list)
    linked: int = 0   # characters inside links

    @property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


def _cue(tag: str, attributes: list[tuple[str, str | None]], around: int) -> int:
    """Rating an element gives its text; boilerplate inside an article stays boilerplate."""
    named = dict(attributes)
    if around == ASIDE or tag in ASIDE_TAGS:
        return ASIDE
    words = set(re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", " ".join(named.get(name) or "" for name in ("class", "id", "role"))).lower()))
    inside = around in (STORY, ARTICLE)
    if tag not in ("html", "body") and words & ASIDE_WORDS:
        return ASIDE
    if tag in ARTICLE_TAGS:
        return ARTICLE
    if words & ARTICLE_WORDS:
        return max(around, STORY)
    if tag == "header" or (tag not in ("html", "body") and words & DOUBTFUL_WORDS):
        return around if inside else ASIDE if tag == "header" else DOUBTFUL  # an article's own header holds its title
    return around


def _unseen(attributes: list[tuple[str, str | None]]) -> bool:
    named = dict(attributes)
    return "hidden" in named or named.get("aria-hidden") == "true" or "hidden" in (named.get("class") or "").lower().split()


class PageBlocks(HTMLParser):
    """Collects the visible text blocks of one page; unclosed and stray tags are tolerated as browsers do."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("", 0, 0, False)]
        self.count = self.links = 0
        self.blocks: list[Block] = []
        self.current: Block | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID:
            self.current = None if tag in BLOCKS else self.current
            return
        if tag == "body":  # text before it was never closed off
            self.open = [element for element in self.open if element.tag != "head"]
        if tag in BLOCKS:
            self.current = None
            self._close(CLOSES.get(tag, {"p"}), stop={"ul", "ol", "dl", "table", "div", "article", "section", "main", "body"})
        self.links += tag == "a"
        around = self.open[-1]
        self.count += 1
        self.open.append(Element(tag, self.count, _cue(tag, attrs, around.cue), around.hidden or tag in HIDDEN or _unseen(attrs)))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.current = None
        self._close({tag}, stop=set())

    def _close(self, tags: set[str], stop: set[str]) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in tags:
                self.links -= sum(element.tag == "a" for element in self.open[at:])
                del self.open[at:]
                return
            if self.open[at].tag in stop:
                return

    def handle_data(self, data: str) -> None:
        element = self.open[-1]
        if element.hidden:
            return
        if self.current is None:
            if not data.strip():
                return
            holder = next((e for e in reversed(self.open[:-1]) if e.tag in BLOCKS and e.tag != "p"), self.open[0])
            self.current = Block(holder.number, element.cue)
            self.blocks.append(self.current)
        self.current.parts.append(data)
        if self.links:
            self.current.linked += len(data.strip())


def rating(text: str, linked: int, cue: int) -> int:
    """How much a block speaks for the article (above zero) or for boilerplate.

    Plain text leans to the article however short it is, so pages of dialogue, verse or lists need no article mark;
    lengths count characters, as not every script puts spaces between words.
    """
    if cue != ARTICLE and linked > LINKED * len(text):
        return cue + LINKS
    phrases = len({found.lower() for found in TELLING.findall(text)}) if len(text) <= BRIEF else 0
    return cue + min(LONG, SHORT + len(text) // STEP) + PHRASE * min(phrases, 2)


def minimum_cut(ratings: list[int], ties: dict[tuple[int, int], int]) -> list[bool]:
    """Labels that cost least: a node against its rating pays it, a tie between different labels pays its weight.

    Flow runs from the article end to the boilerplate end, along all shortest ways at once in every round; what the
    article end still reaches when no way is left is the article.
    """
    source, sink = len(ratings), len(ratings) + 1
    ends: list[list[int]] = [[] for _ in range(len(ratings) + 2)]
    to: list[int] = []
    room: list[int] = []

    def connect(a: int, b: int, there: int, back: int) -> None:
        ends[a].append(len(to))
        ends[b].append(len(to) + 1)
        to.extend((b, a))
        room.extend((there, back))

    for node, value in enumerate(ratings):
        if value:
            connect(*((source, node) if value > 0 else (node, sink)), abs(value), 0)
    for (a, b), weight in ties.items():
        connect(a, b, weight, weight)
    while True:
        depth = [-1] * len(ends)
        depth[source], layer = 0, [source]
        while layer and depth[sink] < 0:
            reached = []
            for node in layer:
                for edge in ends[node]:
                    if room[edge] and depth[to[edge]] < 0:
                        depth[to[edge]] = depth[node] + 1
                        reached.append(to[edge])
            layer = reached
        if depth[sink] < 0:
            return [depth[node] >= 0 for node in range(len(ratings))]
        tried, way, node = [0] * len(ends), [], source
        while True:
            if node == sink:
                flow = min(room[edge] for edge in way)
                for edge in way:
                    room[edge] -= flow
                    room[edge ^ 1] += flow
                full = next(at for at, edge in enumerate(way) if not room[edge])
                node = to[way[full] ^ 1]
                del way[full:]
            while tried[node] < len(ends[node]):
                edge = ends[node][tried[node]]
                if room[edge] and depth[to[edge]] == depth[node] + 1:
                    break
                tried[node] += 1
            else:
                if node == source:
                    break
                node = to[way.pop() ^ 1]
                tried[node] += 1
                continue
            way.append(edge)
            node = to[edge]


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, one per line, white space inside a block made single spaces."""
    page = PageBlocks()
    page.feed(html or "")
    page.close()
    blocks = [(block, text) for block in page.blocks if (text := block.text)]
    ratings = [rating(text, block.linked, block.cue) for block, text in blocks]
    ties: dict[tuple[int, int], int] = {}
    last: dict[int, int] = {}
    for node, (block, _text) in enumerate(blocks):
        if node:
            ties[node - 1, node] = NEIGHBOUR
        if block.parent in last:
            ties[last[block.parent], node] = ties.get((last[block.parent], node), 0) + SIBLING
        last[block.parent] = node
    article = minimum_cut(ratings, ties)
    if not any(article):  # a few words between menus are still all the page has to say
        article = [value > 0 for value in ratings]
    return "\n".join(text for (_block, text), kept in zip(blocks, article, strict=True) if kept)


@F.arrow_udf(StringType())
def _extract(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(page.as_py()) for page in pages], pa.string())


def with_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``_text``, the main text of each page.

    Null and empty pages and pages of nothing but links and marked boilerplate give an empty text; broken markup is
    read as far as it goes.  Other columns and repeated rows pass through.
    """
    ship_self(pages.sparkSession)
    return pages.withColumn("_text", _extract(F.col(html).cast("string")))

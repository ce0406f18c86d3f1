"""The main text of web pages, found with a style tree for each site.

Pages of one site share their templates. The style tree merges their documents: an element's place is
the path of tags and classes that leads to it. For each place it keeps how often each layout (the tags
inside) and each content (the text inside) occurs. Where both hardly vary between pages, the element
belongs to the template and not to the article, and its branch is removed from every page.

What markup declares needs no statistics: scripts, forms, navigation and the like always go, and
paragraphs directly in an ``article`` or ``main`` element always stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accrual.llm.common import BROADCAST_ROWS, store
from accrual.llm.words import slices

#: Branches of less importance go, on sites with at least so many different pages.
IMPORTANCE = 0.3
SITE_PAGES = 8
#: Bytes of pages parsed at once.
PARSED_BYTES = 8 << 20
#: Parts into which the rows of a site are dealt where its pages are joined by a shuffle.
SITE_PARTS = 64

# Elements that never hold the text of an article.
DROPPED = frozenset(
    "head script style noscript template nav aside footer form button select textarea dialog menu iframe svg "
    "object audio video canvas".split()
)
# Words in classes, ids and roles that mark parts around an article.
AROUND = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner menu nav navbar "
    "navigation breadcrumb breadcrumbs sidebar footer masthead contentinfo complementary search cookie cookies "
    "consent gdpr notice notices notification alert newsletter subscribe subscription signup popup modal overlay "
    "share sharing social related recommended comment comments commentlist disqus respond replies pagination pager "
    "toolbar login skip".split()
)
# Elements whose text flows with the text around them.
INLINE = frozenset(
    "b i em strong u s small big sub sup code kbd samp var abbr acronym cite q dfn font mark time tt ins del bdi bdo "
    "ruby rb rt rp data label output strike nobr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 pre".split())
# An element on the left ends open ones on the right, up to the nearest list or table.
ENDED_BY = {
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr", "td", "th"]), "td": frozenset(["td", "th"]), "th": frozenset(["td", "th"]),
    "option": frozenset(["option"]),
}
ENCLOSING = frozenset("ul ol dl table".split())

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|noscript|iframe|template)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)(?:>|\Z)"
    r"|<[!?/a-z][^>]*(?:>|\Z)",
    re.I | re.S,
)
_ATTRIBUTE = re.compile(r"(?<![^\s\"'])(class|id|role|hidden|style)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?(?![\w-])", re.I)
_NAME = re.compile(r"[a-z]+")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")
# "with-sidebar" describes what holds a sidebar, not the sidebar.
_HOLDS = re.compile(r"\b(?:has|with|no|without)[ _-][a-z]+")


@dataclass
class Block:
    """A paragraph, heading, list item or table row, with the places of the branches it lies in."""

    text: str
    branches: tuple[int, ...]


@dataclass
class _Element:
    tag: str
    place: int
    around: bool
    article: bool
    branches: tuple[int, ...]
    inside: list[str] = field(default_factory=list)


def _hash(*parts) -> int:
    return int.from_bytes(blake2b("\0".join(map(str, parts)).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


@lru_cache(maxsize=4096)
def _described(rest: str) -> tuple[str, bool]:
    """The classes and id without digits, and whether they, a role or hiding place an element around
    the article."""
    names, around = [], False
    for key, *values in _ATTRIBUTE.findall(rest):
        key, value = key.lower(), next(filter(None, values), "")
        if key == "hidden" or key == "style" and re.search(r"display\s*:\s*none", value, re.I):
            around = True
        elif key != "style":
            value = _CAMEL.sub(" ", value).lower()
            around |= not AROUND.isdisjoint(_NAME.findall(_HOLDS.sub(" ", value)))
            names += _NAME.findall(value)
    return " ".join(names), around


class Page:
    """A page's ``blocks`` in order, and the ``layouts`` of its branches: place and tags inside.

    Tags may be unclosed, crossed or cut off. An element that declares itself to be around the article
    is dropped with all it holds, unless an ``article`` or ``main`` element begins in it. With such an
    element, text outside it isn't the page's main text.
    """

    def __init__(self, html: str) -> None:
        self.blocks: list[Block] = []
        self.layouts: list[tuple[int, str]] = []
        self._declared: list[Block] = []
        self._words: list[str] = []
        self._stack = [_Element("", 0, False, False, ())]
        at = 0
        for found in _MARKUP.finditer(html):
            self._text(html[at : found.start()])
            at = found.end()
            tag = (found["tag"] or "").lower()
            if tag == "br" or found["end"] and tag in INLINE:
                self._text(" " if tag == "br" else "")
            elif tag and tag not in INLINE:
                if found["end"]:
                    self._close(tag)
                else:
                    self._open(tag, found["rest"])
        self._text(html[at:])
        while len(self._stack) > 1:
            self._pop()
        self._end_block()
        self.blocks = self._declared or self.blocks

    def _text(self, text: str) -> None:
        if text and not self._stack[-1].around:
            self._words.append(text)

    def _end_block(self) -> None:
        text = " ".join(unescape("".join(self._words)).split())
        self._words = []
        if text:
            top = self._stack[-1]
            (self._declared if top.article else self.blocks).append(Block(text, top.branches))

    def _pop(self) -> None:
        if self._stack[-1].tag not in ("span", "a", "td", "th"):
            self._end_block()
        element = self._stack.pop()
        if element.branches and element.branches[-1] == element.place:
            self.layouts.append((element.place, " ".join(element.inside)))

    def _close(self, tag: str) -> None:
        for k in range(len(self._stack) - 1, 0, -1):
            if self._stack[k].tag == tag:
                while len(self._stack) > k:
                    self._pop()
                return
            if tag in ("span", "a", "p") and self._stack[k].tag not in ("span", "a"):
                return

    def _open(self, tag: str, rest: str) -> None:
        flows = tag in ("span", "a", "td", "th") or tag in VOID and tag != "hr"
        if not flows:
            while self._stack[-1].tag in PARAGRAPHS or self._stack[-1].tag in ("span", "a"):
                self._pop()
        ended = ENDED_BY.get(tag)
        if ended:
            for k in range(len(self._stack) - 1, 0, -1):
                if self._stack[k].tag in ENCLOSING:
                    break
                if self._stack[k].tag in ended:
                    while len(self._stack) > k:
                        self._pop()
                    break
        if not flows:
            self._end_block()
        elif tag in ("td", "th"):
            self._text(" ")
        top = self._stack[-1]
        top.inside.append(tag)
        if tag in VOID:
            return
        names, around = _described(rest) if "=" in rest or "hidden" in rest.lower() else ("", False)
        article = tag in ("article", "main") and not (around and tag == "article")
        if article:  # Its classes, and those around it, say nothing against it.
            around = any(e.tag in DROPPED for e in self._stack)
        elif tag not in ("html", "body"):
            around = around or top.around or tag in DROPPED or tag == "header" and not top.article
        else:
            around = False
        place = _hash(top.place, tag, names)
        # Paragraphs that an article holds directly are its text; every other element is a branch.
        plain = article or tag in ("html", "body", "span", "a") or top.article and tag in PARAGRAPHS and not top.branches
        branches = top.branches if plain or around else (*top.branches, place)
        self._stack.append(_Element(tag, place, around, article or top.article, () if article else branches))


def _site(url: str | None) -> str:
    found = re.match(r"(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", url or "", re.I)
    return found[1].lower() if found else ""


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last in slices(batch.column("html"), PARSED_BYTES):
            yield batch.slice(first, last - first)


def _branch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each branch of each page its site, place, and the hashes of its layout, its content and the
    whole page."""
    for batch in _parts(batches):
        rows = []
        for url, html in zip(batch.column("url").to_pylist(), batch.column("html").to_pylist(), strict=True):
            page = Page(html or "")
            inside: dict[int, list[str]] = {}
            for block in page.blocks:
                for place in set(block.branches):
                    inside.setdefault(place, []).append(block.text)
            if not inside:
                continue
            site, whole = _site(url), _hash(*(b.text for b in page.blocks))
            layouts: dict[int, list[str]] = {}
            for place, tags in page.layouts:
                layouts.setdefault(place, []).append(tags)
            rows += [(site, p, _hash(*layouts.get(p, ())), _hash(*texts), whole) for p, texts in inside.items()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [()] * 5, _BRANCH_TYPES, strict=True)],
            ["site", "place", "layout", "content", "page"],
        )


_BRANCH_TYPES = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64())


def style_tree(pages: DataFrame) -> DataFrame:
    """The places of each site's style tree: ``site``, ``place``, ``pages`` and ``importance``.

    ``pages`` counts different pages, so copies of a page say nothing about the template. Importance is
    0 where layout and content are the same on every page, and 1 where each page has its own. It is the
    mean of both entropies, in units of the largest possible. Values are counted before they are
    summed, so a large site isn't gathered in one task.
    """
    rows = store(
        pages.select("url", "html").mapInArrow(_branch_rows, "site string, place long, layout long, content long, page long")
        .distinct(),
        "branches",
    )
    total = rows.groupBy("site", "place").agg(F.count("*").alias("pages"))

    def entropy(value: str) -> DataFrame:
        """The sum of n * ln(n) over the values at each place, from which its entropy follows."""
        counts = rows.groupBy("site", "place", value).agg(F.count("*").alias("n"))
        return counts.groupBy("site", "place").agg(F.sum(F.col("n") * F.log("n")).alias(value))

    mean = 1 - (F.col("layout") + F.col("content")) / (2 * F.col("pages") * F.log("pages"))
    return (
        total.join(entropy("layout"), ["site", "place"]).join(entropy("content"), ["site", "place"])
        .select("site", "place", "pages", F.when(F.col("pages") > 1, mean).otherwise(1.0).alias("importance"))
    )


def main_text(html: str | None, removed: frozenset[int] = frozenset()) -> str:
    """The page's main text without the branches at the ``removed`` places.

    A page of which nothing would be left repeats other pages, not a template, and stays whole.
    """
    blocks = Page(html or "").blocks
    kept = [b.text for b in blocks if removed.isdisjoint(b.branches)] if removed else []
    return "\n\n".join(kept or [b.text for b in blocks])


def extract_pages(pages: DataFrame, importance: float = IMPORTANCE, site_pages: int = SITE_PAGES) -> DataFrame:
    """``page_id``, ``url``, ``text`` and its number of code points ``n_chars`` for each page.

    Blocks of text are joined by an empty line. A null or empty page has an empty text; a page without a
    URL is judged with the others that have none. Repeated rows stay, other columns are dropped.
    """
    pages = pages.select("page_id", "url", "html")
    template = store(
        style_tree(pages).where((F.col("importance") < importance) & (F.col("pages") >= site_pages))
        .groupBy("site").agg(F.collect_set("place").alias("removed")),
        "templates",
    )
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    pages = pages.withColumn("site", host)
    if template.select(F.coalesce(F.sum(F.size("removed") + 1), F.lit(0))).first()[0] <= BROADCAST_ROWS:
        joined = pages.join(F.broadcast(template), "site", "left")
    else:
        parts = template.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SITE_PARTS - 1))))
        joined = pages.withColumn("part", F.pmod(F.xxhash64("page_id"), F.lit(SITE_PARTS)).cast("int")).join(
            parts, ["site", "part"], "left"
        )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            removed = batch.column("removed").to_pylist()
            texts = [main_text(h, frozenset(r or ())) for h, r in zip(batch.column("html").to_pylist(), removed, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return joined.select("page_id", "url", "html", "removed").mapInArrow(
        extract, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long"
    )

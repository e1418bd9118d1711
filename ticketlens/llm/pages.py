"""The main text of web pages, without what a site repeats on its pages."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.tables import parked

#: Pages of one host, and different surroundings on them, from which a subtree counts as the site's.
RECURRING = 10
#: Share of the host's pages on which it must also be.
SHARE = 0.05

_ATTRIBUTES = r"""(?:[^>"']|"[^"]*"|'[^']*')*+"""
#: Comments, elements whose content is no text of the page, tags, and tags with an unpaired quote.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|iframe)(?=[\s/>])[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<hidden>noscript|template)(?=[\s/>]){_ATTRIBUTES}>.*?</(?P=hidden)\s*>"
    rf"|<svg(?=[\s/>]){_ATTRIBUTES}>(?:(?<=/>)|.*?</svg\s*>)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)"
    r"|<(?P<end2>/?)(?P<tag2>[a-z][^\s/>]*)(?P<attributes2>[^>]*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that hold no main text wherever they stand.
_APART = frozenset("head nav aside footer form button select menu dialog".split())
#: Prose; inside an article it stays even if it recurs, since sites publish texts more than once.
_PROSE = frozenset("article main body html p h1 h2 h3 h4 h5 h6 blockquote pre li ul ol dl dt dd table tr td th tbody figure br".split())
#: Parts of tables and lists, which say something only where they stand.
_CELLS = frozenset("td th tr tbody thead tfoot caption li dt dd".split())
#: Elements that are kept whatever their labels say.
_FRAME = frozenset("html body main article".split())
#: Words in the class, id or role of elements that hold menus, notices, adverts and comments.
_LABELS = re.compile(
    r"""\b(?:class|id|role)\s*=\s*["']?[^"'>]*(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|sidebar|menu|nav\w*|breadcrumbs?|comments?|respond|footer|share|social|related|newsletter|subscribe|popup|modal|complementary|contentinfo|search)(?![a-z])"""
    r"""|(?:^|\s)hidden(?=[\s=]|$)|\baria-hidden\s*=\s*["']?true""",
    re.I,
)
#: An element that starts closes these if they are still open.
_CLOSES = {"li": "li", "tr": "tr", "td": "td", "th": "td", "dt": "dd", "dd": "dt", "option": "option"}


class Element:
    """`size` counts the words of prose, without links and without what labels set apart; `held` counts
    those too, and `told` the words in paragraphs; `heads` tells whether a main text may begin in it; `links` is the number of links in an element that holds nothing else; `firm` elements are
    pieces of running text, a table or a list."""

    __slots__ = ("tag", "marked", "parts", "hash", "parent", "size", "held", "told", "heads", "links", "firm")

    def __init__(self, tag: str, marked: bool, parent: Element | None):
        self.tag, self.marked, self.parent = tag, marked, parent
        self.parts: list[str | Element] = []
        self.hash = self.size = self.held = self.told = self.links = 0
        self.heads, self.firm = False, tag in _VOID

    def measure(self) -> None:
        """Sets the measures from those of the parts."""
        inner = [p for p in self.parts if isinstance(p, Element)]
        own = sum(len(p.split()) for p in self.parts if isinstance(p, str))
        solid = [p for p in inner if p.tag not in _VOID]
        self.links = len(solid) if not own and all(p.tag == "a" for p in solid) else 0
        self.firm = self.tag in _INLINE or self.tag in _CELLS and self.links < (1 if self.tag == "li" else 2)
        self.firm = self.firm and all(p.firm for p in inner)
        self.heads = self.tag in ("main", "h1") or self.tag == "article" and not self.marked or any(p.heads for p in inner)
        if self.tag == "a" or self.tag in _APART and self.tag != "form":
            return
        self.held = own + sum(p.held for p in inner)
        self.told = self.held if self.tag == "p" else sum(p.told for p in inner)
        if self.heads or self.tag in _FRAME or self.tag != "form" and not self.marked:
            self.size = own + sum(p.size for p in inner)


def parse(html: str) -> list[Element]:
    """All elements in the order in which they close, the root last, each with the hash of its subtree.

    Missing and crossed end tags are mended, a page that breaks off ends its elements there, and
    scripts, styles and comments are left out.
    """
    root = Element("html", False, None)
    open_elements, done, at = [root], [], 0

    def close(keep: int) -> None:
        while len(open_elements) > keep:
            e = open_elements.pop()
            e.hash = xxhash.xxh64_intdigest("\x00".join([e.tag, *(p.strip() if isinstance(p, str) else f"{p.hash:x}" for p in e.parts)]).encode("utf-8", "surrogatepass")) >> 1
            e.measure()
            done.append(e)

    for m in _TOKEN.finditer(html):
        if m.start() > at:
            open_elements[-1].parts.append(html[at : m.start()])
        at = m.end()
        tag = (m["tag"] or m["tag2"] or "").lower()
        if not tag:
            continue
        if m["end"] or m["end2"]:
            depth = next((i for i in range(len(open_elements) - 1, 0, -1) if open_elements[i].tag == tag), None)
            if depth:
                close(depth)
            continue
        ends = _CLOSES.get(tag) or ("p" if tag not in _INLINE and tag not in _VOID else None)
        if ends:
            for i in range(len(open_elements) - 1, 0, -1):
                if open_elements[i].tag in (ends, tag if tag in _CLOSES else ends):
                    close(i)
                    break
                if open_elements[i].tag not in _INLINE and open_elements[i].tag != "p":
                    break
        element = Element(tag, _LABELS.search(m["attributes"] or m["attributes2"] or "") is not None, open_elements[-1])
        open_elements[-1].parts.append(element)
        if tag not in _VOID:
            open_elements.append(element)
    if at < len(html):
        open_elements[-1].parts.append(html[at:])
    close(0)
    return done


def _dropped(e: Element, page: Element) -> bool:
    """Whether the element holds no main text. A labelled one, or a form, is a part of the layout and
    stays if it holds most of the page's prose and its heading or article. On a page that has neither, it
    stays if it holds most of all words; a form must then hold them in paragraphs."""
    if e.tag != "form" and (e.tag in _APART or not e.marked or e.tag in _FRAME):
        return e.tag in _APART
    if e.heads or page.heads:
        return not e.heads or 2 * e.size <= page.size
    return 2 * e.held <= page.held or e.tag == "form" and 2 * e.told <= e.held


def _within(page: Element) -> str:
    """The element that holds the main text: articles or else `main`, if most of the prose that isn't
    dropped is in them, else the whole page."""
    sizes, lost, waiting = {"article": 0, "main": 0}, 0, [(page, "")]
    while waiting:
        e, inside = waiting.pop()
        if _dropped(e, page):
            lost += e.size
            if inside:
                sizes[inside] -= e.size
            continue
        if e.tag in sizes and inside != "article" and e.tag != inside:
            sizes[e.tag] += e.size
            inside = e.tag
        waiting += [(p, inside) for p in e.parts if isinstance(p, Element)]
    return next((t for t, size in sizes.items() if 2 * size > page.size - lost), "html")


def _may_recur(e: Element, prose: bool) -> bool:
    """Whether the element goes if it recurs on the site. Pieces of running text, tables and lists stay,
    but not the links of a list of links; inside an article (`prose`) all its prose stays."""
    if not e.parent or prose and e.tag in _PROSE:
        return False
    return not e.firm or e.tag == "a" and e.parent.links > 1 and e.parent.tag not in _PROSE and e.parent.tag not in _INLINE


def removable(elements: list[Element]) -> Iterator[Element]:
    """The elements that go if they recur on the site, and those that hold no main text anyway."""
    page = elements[-1]
    within = _within(page)
    waiting = [(page, False)]
    while waiting:
        e, inside = waiting.pop()
        inside = inside or within != "html" and e.tag == within
        if e.parts and _may_recur(e, inside):
            yield e
        if not _dropped(e, page):
            waiting += [(p, inside) for p in e.parts if isinstance(p, Element)]


def main_text(html: str, recurring: set[int]) -> str:
    """The page's text without the subtrees in `recurring` and without elements that hold no main
    text: that of its articles, or else of its `main`, or else of the whole body."""
    page = parse(html)[-1]
    within = _within(page)
    out: list[str] = []
    waiting: list[tuple[str | Element, bool]] = [(page, within == "html")]
    while waiting:
        part, inside = waiting.pop()
        if isinstance(part, str):
            if inside:
                out.append(unescape(part))
            continue
        inside = inside or part.tag == within
        # An article's header has its title; any other is the site's, in `main` unless the title is in it.
        if _dropped(part, page) or part.tag == "header" and (within == "html" or within == "main" and not part.heads):
            continue
        if part.hash in recurring and _may_recur(part, inside and within != "html"):
            continue
        if part.tag not in _INLINE:
            out.append(" ")
            waiting.append((" ", inside))
        waiting += [(p, inside) for p in reversed(part.parts)]
    return " ".join("".join(out).split())


def extract(pages: DataFrame, least: int = RECURRING, share: float = SHARE) -> DataFrame:
    """page_id, url and main text of every page, with its length in code points.

    Subtrees are hashed on every page and counted per host; those on at least `least` pages and a
    `share` of the host's, in `least` different surroundings, belong to the site and are deleted. (A text published again brings
    its surroundings along.) A null html counts as empty and gives an empty text; pages without a url
    form a host of their own. Repeated rows each get their row.
    """
    source = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), F.xxhash64("page_id", "url", "html").alias("page"), F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit("")).alias("host"))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, page, html in zip(batch["host"], batch["page"], batch["html"]):
                # Hashes aren't negative; -1 counts the page itself.
                rows += {(host, page, -1, 0), *((host, page, e.hash, e.parent.hash) for e in removable(parse(html)))}
            yield pd.DataFrame(rows, columns=["host", "page", "subtree", "around"])

    seen = parked(source.select("host", "page", "html").mapInPandas(hashed, "host string, page long, subtree long, around long"), "subtrees")
    hosts = seen.where("subtree = -1").groupBy("host").agg(F.approx_count_distinct("page", 0.03).alias("all_pages"))
    counted = seen.where("subtree != -1").groupBy("host", "subtree").agg(F.approx_count_distinct("page", 0.03).alias("pages"), F.approx_count_distinct("around", 0.03).alias("surroundings"))
    site = counted.where((F.col("pages") >= least) & (F.col("surroundings") >= least)).join(hosts, "host").where(F.col("pages") >= share * F.col("all_pages")).select("host", "subtree")
    # A page's subtrees are no more than its tags.
    drop = seen.join(site, ["host", "subtree"]).groupBy("page").agg(F.collect_set("subtree").alias("recurring"))

    def extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["text"] = [main_text(html, set() if r is None else set(np.asarray(r).tolist())) for html, r in zip(batch.pop("html"), batch.pop("recurring"))]
            yield batch

    joined = source.join(drop, "page", "left").select("page_id", "url", "html", "recurring")
    return joined.mapInPandas(extracted, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string").withColumn("n_chars", F.length("text").cast("long"))

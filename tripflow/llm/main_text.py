"""Main text of web pages by a minimum cut.

A page becomes a row of text blocks. A small classifier weighs each block's tags, names, links and
length; its costs are the block's ties to the two ends of a flow network. Neighbouring blocks,
and more so blocks with the same parent, are tied to each other, so that a short paragraph
follows the article around it. The cheapest cut separates the article from everything else.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, deque
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import tables

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']|"[^"]*"|'[^']*')*)/?>""")
_ATTRIBUTE = re.compile(r"""([^\s"'=<>/]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
_NAMING = ("class", "id", "role", "itemprop")
_UNSEEN = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.I)
_SKIPPED = frozenset("script style template noscript iframe svg math title textarea select object canvas".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                    "strong sub sup time tt u var wbr br".split())
# Opening one of these ends an open element of the listed kinds.
_CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
           "option": ("option",)}

_OUTSIDE_TAGS = frozenset("nav header footer aside button menu dialog".split())
# These count like outside names: some pages lie in a form as a whole.
_FORM_TAGS = frozenset(("form", "fieldset"))
_OUTSIDE_NAMES = frozenset("""ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments
consent contentinfo cookie cookies disqus footer form header masthead menu modal nav navbar navigation newsletter notice pagination
popup promo promoted related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe
toolbar widget""".split())
# Words that may follow an outside name: "ad-slot" is an advert, "social-science" is not about sharing.
_PART_NAMES = frozenset("""area article bar block body bottom box buttons center column container content element entry holder inner item
items left link links list main outer page panel post posts primary region results right row section site slot text thread title top unit
widget wrap wrapper zone""".split())
# Words that make a name speak of the page's layout: "with-sidebar" is no sidebar.
_LAYOUT_NAMES = frozenset("disabled enabled has have hide is layout no non not show template theme with without".split())
_INSIDE_TAGS = frozenset(("article", "main"))
_INSIDE_NAMES = frozenset("article articlebody content entry main post story".split())
_LEAF = re.compile("p|h[1-6]")
_SCALE = 1000
_NEXT, _SAME_PARENT = 0.6, 0.9


@dataclass
class Block:
    """Text between two block-level tags, with what the classifier looks at."""

    parent: int
    inside: bool
    outside: bool
    heading: bool
    article: int = 0
    form: bool = False
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


@dataclass
class _Element:
    tag: str
    number: int
    inside: bool
    outside: bool
    # Under an element that only its name puts outside.
    named: bool = False
    # The outermost article or main element under such an element.
    article: int = 0
    # Only forms put it outside by name.
    forms: bool = False
    in_article: bool = False


def _names_outside(name: str) -> bool | None:
    """Whether a class or id names a part outside the article; None if it holds no such word."""
    words = re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", name).lower())
    if not _OUTSIDE_NAMES.intersection(words):
        return None
    while words[-1] in _PART_NAMES and words[-1] not in _OUTSIDE_NAMES:
        words.pop()
    return words[-1] in _OUTSIDE_NAMES and not _LAYOUT_NAMES.intersection(words)


def _marks(tag: str, attributes: str) -> tuple[bool, bool, bool]:
    """Whether an element is part of the article, is outside it, and is outside it by its name only."""
    if tag in ("body", "html"):
        return False, False, False
    values = {}
    for m in _ATTRIBUTE.finditer(attributes):
        values.setdefault(m[1].lower(), (m[2] or "").strip("\"'"))
    hidden = "hidden" in values or values.get("aria-hidden", "").lower() == "true" or bool(_UNSEEN.search(values.get("style", "")))
    inside = named = False
    for name in " ".join(values.get(k, "") for k in _NAMING).split():
        outside = _names_outside(name)
        named |= outside is True
        inside |= outside is None and not _INSIDE_NAMES.isdisjoint(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", name).lower()))
    outside = hidden or tag in _OUTSIDE_TAGS
    marked = tag in _INSIDE_TAGS
    return marked or inside and not named and not outside, outside, named and not marked


def _settle(found: list[Block]) -> None:
    """Decide about articles under elements that are outside by name.

    Such an article is a comment or a teaser if the page has a longer one elsewhere; otherwise it is
    the article of the page, and the name only says how the page is laid out. A form is the page itself
    if there is nothing else beside it.
    """
    if all(block.outside or not block.text for block in found):
        for block in found:
            block.outside &= not block.form
    sizes = Counter()
    for block in found:
        if block.inside and not block.outside:
            sizes[block.article] += len(block.text)
    for block in found:
        if block.article and sizes[block.article] <= sizes[0]:
            block.outside = True


def blocks(page: str) -> list[Block]:
    """The non-empty text blocks of a page, in page order; broken markup is taken as it comes."""
    root = _Element("", 0, False, False)
    stack, out, current, links, number, at = [root], [], None, 0, 0, 0

    def add(text: str) -> None:
        nonlocal current
        if not text or (current is None and text.isspace()):
            return
        if current is None:
            holder = next(e for e in reversed(stack) if e.tag not in _INLINE)
            parent = next(e for e in reversed(stack) if e.tag not in _INLINE and not _LEAF.fullmatch(e.tag))
            inner = stack[-1]
            outside = inner.outside or inner.named and not inner.article
            current = Block(parent.number, inner.inside, outside, re.fullmatch("h[1-6]", holder.tag) is not None, inner.article,
                            inner.forms and not inner.outside)
            out.append(current)
        current.parts.append(text)
        current.linked += len(text) if links else 0

    def close(to: int) -> None:
        nonlocal links
        links -= sum(e.tag == "a" for e in stack[to:])
        del stack[to:]

    while (mark := page.find("<", at)) >= 0:
        add(page[at:mark])
        if page.startswith("<!--", mark):
            end = page.find("-->", mark + 4)
            at = len(page) if end < 0 else end + 3
            continue
        if page.startswith(("<!", "<?"), mark):
            end = page.find(">", mark)
            at = len(page) if end < 0 else end + 1
            continue
        found = _TAG.match(page, mark)
        if not found:
            add("<")
            at = mark + 1
            continue
        at, closing, tag, attributes = found.end(), found[1], found[2].lower(), found[3]
        if tag not in _INLINE:
            current = None
        elif tag == "br":
            add(" ")
        if closing:
            place = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if place:
                close(place)
        elif tag in _SKIPPED:
            end = re.compile(f"</{re.escape(tag)}(?![a-z0-9])[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in _VOID:
            if tag not in _INLINE:
                ends = _CLOSES.get(tag, ()) + ("p",)
                place = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag in ends or stack[i].tag not in _INLINE), 0)
                if place and stack[place].tag in ends:
                    close(place)
            number += 1
            above = stack[-1]
            on, off, named = _marks(tag, attributes)
            article = above.article or (number if above.named and tag in _INSIDE_TAGS else 0)
            form = tag in _FORM_TAGS and not named
            # Inside an article, such a part is never the page's layout.
            off |= (named or form) and (article > 0 or above.in_article)
            forms = (above.forms or not above.named) and (form or above.forms and not named)
            stack.append(_Element(tag, number, above.inside or on, above.outside or off, above.named or named or form, article, forms,
                                  above.in_article or tag == "article"))
            links += tag == "a"
    add(page[at:])
    for block in out:
        block.text = " ".join(html.unescape("".join(block.parts)).split())
    _settle(out)
    return [b for b in out if b.text]


def content_odds(block: Block) -> float:
    """Log-odds that a block belongs to the article."""
    if block.outside:
        return -8.0
    length = min(len(block.text), 400)
    share = block.linked / max(1, sum(map(len, block.parts)))
    odds = 0.3 + length / 120 - 3.0 * share + 0.5 * (block.text[-1] in ".!?:;\"'”»") + 1.0 * block.heading
    return odds + (8.0 if block.inside else 0.0)


def minimum_cut(ties: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes stay on the side of the source in a minimum cut.

    ``ties`` has each node's tie to the source (above 0) or the sink (below 0); ``edges`` are
    ``(a, b, capacity)`` in both directions. Flow moves from all surplus nodes at once along
    shortest free paths until none is left.
    """
    left, around = list(ties), [[] for _ in ties]
    for a, b, capacity in edges:
        there, back = [b, capacity, None], [a, capacity, None]
        there[2], back[2] = back, there
        around[a].append(there)
        around[b].append(back)
    while True:
        came = {i: None for i, x in enumerate(left) if x > 0}
        queue, sinks = deque(came), []
        while queue:
            node = queue.popleft()
            for edge in around[node]:
                if edge[1] > 0 and edge[0] not in came:
                    came[edge[0]] = edge
                    if left[edge[0]] < 0:
                        sinks.append(edge[0])
                    else:
                        queue.append(edge[0])
        moved = False
        for sink in sinks:
            path, node = [], sink
            while came[node] is not None:
                path.append(came[node])
                node = came[node][2][0]
            flow = min(left[node], -left[sink], *(e[1] for e in path))
            if flow > 0:
                moved = True
                left[node] -= flow
                left[sink] += flow
                for edge in path:
                    edge[1] -= flow
                    edge[2][1] += flow
        if not moved:
            return [i in came for i in range(len(ties))]


def main_text(page: str | None) -> str:
    """The article of a page, one line per block; empty for a null or empty page."""
    found = blocks(page or "")
    ties = [round(_SCALE * content_odds(b)) for b in found]
    edges, last = [], {}
    for i, block in enumerate(found):
        if i:
            edges.append((i - 1, i, round(_SCALE * _NEXT)))
        if block.parent in last:
            near = 1 / math.sqrt(i - last[block.parent])
            edges.append((last[block.parent], i, round(_SCALE * _SAME_PARENT * near)))
        last[block.parent] = i
    return "\n".join(b.text for b, kept in zip(found, minimum_cut(ties, edges)) if kept)


def extracted(page: Column | str = "html") -> Column:
    """Main text of a column of pages."""

    @F.arrow_udf("string")
    def column(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return column(page)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text and its length for every page."""
    pages = tables.read(spark, folder, "pages", "page_id", "url", "html")
    return pages.select("page_id", "url", extracted().alias("text")).withColumn("n_chars", F.length("text").cast("long"))

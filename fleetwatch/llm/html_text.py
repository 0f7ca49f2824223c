"""Main text of web pages from flat text blocks.

A page becomes a flat list of text blocks. Each block has its word count and link density,
those of its neighbours, and what encloses it: an article, the core that holds most of the page's
words, or something named as surroundings. A decision tree, trained on the small labelled pages
below, tells main text from the rest.
"""

from __future__ import annotations

import html
import re
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetwatch.llm.batches import sliced
from fleetwatch.llm.trees import Node, grow, predict

#: Elements whose content is never text of the page. Pictures and formulas can end in their own tag.
HIDDEN = "script|style|noscript|template|textarea|select|button|svg|math|iframe|object|title"
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?:svg|math)(?=[\s/])(?:[^<>"'/]|/(?!>)|"[^"]*"|'[^']*')*+/>"""
    rf"|<({HIDDEN})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*)>|</?[a-z][^>]*(?:>|\Z)|<[!?][^>]*(?:>|\Z)|</?\Z""",
    re.DOTALL | re.IGNORECASE,
)
#: Elements that stand within a line of text and don't end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that may lack an end tag: those that a new one ends too, and those outside which none is looked for.
IMPLIED = {
    tag: (frozenset(ends.split()), frozenset(within.split()))
    for tags, ends, within in (
        ("p", "p", "table caption td th"),
        ("li", "li", "ul ol menu"),
        ("dt dd", "dt dd", "dl"),
        ("td th", "td th", "tr table"),
        ("tr", "tr", "table"),
        ("thead tbody tfoot", "thead tbody tfoot tr", "table"),
    )
    for tag in tags.split()
}
#: Elements that can't stand in a paragraph and so end it.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4"
    " h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul".split()
)
#: Elements that hold what surrounds an article.
AROUND = frozenset("nav footer aside header form menu dialog".split())
MAIN = frozenset("article main".split())
#: Elements that can be the core of a page, and the share of its words that the core has at least.
CONTAINERS = frozenset("article body div main section td".split())
CORE_SHARE = 0.6
#: Words of class, id, role and aria-label that name such surroundings.
AROUND_WORDS = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|disqus|footer|header|login|masthead"
    r"|menu|nav|navbar|navigation|newsletter|notices?|pager|pagination|popup|promo\w*|related|replies|share|sharing"
    r"|sidebar|social|sponsor\w*|subscribe|toolbar|widget"
)
#: Words that leave the meaning of a name as it is: "related-posts" are surroundings, "related-work" may be a chapter.
PLAIN_WORDS = re.compile(
    r"\d*|a|and|area|articles?|bars?|block|body|bottom|box|buttons?|container|content|entry|fixed|form|global|icons?|inner|items?"
    r"|left|links?|lists?|main|mobile|more|on|our|outer|page|policy|posts?|primary|right|row|secondary|section|site|sticky"
    r"|stories|story|text|the|this|title|top|us|wrap|wrapper|your"
)
#: Words that say what a layout has or lacks elsewhere, as in "has-sidebar".
LAYOUT_WORDS = frozenset("has have hide no not show with without".split())
#: Readers' words, which can be most of a page.
READERS = re.compile(r"comments?|disqus|replies")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
NAMED = re.compile(r"""(?<![\w-])(class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

FEATURES = (
    "words, link density, words before, link density before, words after, link density after, in the core, in surroundings,"
    " in article, heading"
)
#: Labelled pages that the tree learns from. ``+9`` stands for nine words of main text, ``-9`` for nine others.
LABELLED = (
    # An article element, with unnamed menus, adverts, notices and other articles' teasers around it.
    "<div><a>-1</a></div><div><a>-2</a></div><div>-7</div><article><h1>+9</h1><p>+62<p>+48<a>+5</a><p>+3<p>+70</article><div>-12</div>",
    "<ul><li><a>-1</a><li><a>-1</a></ul><div>-25</div><article><h1>+2</h1><p>+1<p>+20<p>+5</article><div>-40</div><div>-14</div>",
    "<nav><a>-1</a></nav><div>-4</div><article><h1>+12</h1><p>+8<p>+2</article><footer>-14</footer>",
    "<div>-60</div><article><h2>+4</h2><p>+150<h2>+3</h2><p><a>+5</a><p>+35<p>+2</article><div><p>-30<p>-55</div>",
    "<header>-3<p>-15</header><article><p>+6<p>+180</article><aside><p>-35<p>-9</aside><form>-4</form><footer>-20</footer>",
    # Links are part of an article, at its end too.
    "<div><a>-2</a></div><article><h1>+4</h1><p>+20<a>+14</a><ul><li><a>+2</a><li><a>+3</a></ul><p><a>+4</a></article><div><a>-5</a></div>",
    "<article><p>+40<p>+12<a>+9</a></article><div><a>-5</a><a>-4</a></div>",
    # All chapters and columns of an article count, wherever most of its words are.
    "<article><section><h1>+3</h1><p>+90<p>+80</section><section><h2>+2</h2><p>+20<p>+8<p>+1<p><a>+6</a></section></article><div>-20</div>",
    "<article><div><p>+95</div><div><p>+14<p>+30<ul><li>+7<li>+3</ul></div></article><div>-9</div>",
    # Named surroundings inside an article, which may be long, and headings and text under doubtful names.
    "<article><h1>+3</h1><p>+70<div class=advert>-25</div><p>+31<div class=related><h3>-2</h3><a>-9</a><a>-8</a></div><p>+40</article>",
    "<article><p>+48<p>+66<div class=comments><p>-80<p>-35<p>-3</div></article><div class=comments><article><p>-150<p>-60</article></div>",
    "<article><h1>+1</h1><section id=market-share><h2>+2</h2><p>+60<p>+45<p>+14</section><div class=social-links><a>-1</a><a>-1</a></div></article>",
    "<article><p>+50<div class=social-links><a>-2</a> <a>-3</a></div><p>+180<div class=share-this><a>-2</a></div></article>",
    # No article element: the core is where most words are.
    "<div><a>-1</a></div><div><a>-2</a></div><div>-14</div><div><h1>+3</h1><p>+61<p>+18<p>+4<p>+90</div><div>-22</div><div><a>-3</a>-6</div>",
    "<div><a>-2</a> <a>-1</a></div><div><h1>+2</h1><p>+17<p>+30</div><div>-9</div>",
    "<h1>+5</h1><p>+55<p>+30<h2>+2</h2><p>+22<p>+6<ul><li><a>-1</a><li><a>-2</a><li><a>-14</a></ul>",
    "<ul><li><a>-1</a><li><a>-2</a></ul><h1>+3</h1><p>+20<p>+40",
    "<div><h1>+3</h1><p>+70<p>+75<p>+10<a>+8</a></div><div><h2>+2</h2><p>+65</div><div>-12</div><div><a>-12</a>-3</div>",
    "<div class=menu>-1</div><div class=cookies>-35</div><div><p>+90<a>+12</a></div><div class=footer>-28</div>",
    "<div><h1>+3</h1><p>+95</div><div><h2>+2</h2><p>+24<p>+26</div><div>-8</div><div>-5</div>",
    "<div><a>-1</a><a>-2</a></div><div>-7</div><div><h1>+11</h1><p>+50<p>+30</div><div>-12</div>",
    "<div>-4</div><div><h1>+9</h1><p>+120<p>+30<p>+4</div><div>-9</div><div>-16</div>",
    "<div>-11</div><div><h1>+14</h1><p>+25<p>+35</div><div>-18</div>",
    "<p>+15",
    "<a>-3</a>",
)


@dataclass
class Block:
    text: str
    words: int
    linked: int
    around: float
    article: float
    core: bool = False
    heading: bool = False


@dataclass(slots=True)
class Element:
    """An element with what it is by its tag and by its name.

    ``left_out`` marks inline ones whose text isn't part of the line they stand in. ``words``
    counts those outside links, and ``leads`` tells that a first heading or an article is inside.
    """

    tag: str
    parent: Element | None = None
    around: float = 0.0
    article: bool = False
    left_out: bool = False
    named: float = 0.0
    readers: bool = False
    words: int = 0
    leads: bool = False
    core: bool = False


def blocks(page: str) -> list[Block]:
    """The page's text blocks in order, with references decoded and white space made single spaces.

    A block ends at any tag but those of ``INLINE``. Inline elements named as surroundings,
    such as a share link, are left out of the line that they stand in. Elements left open end
    with what encloses them, and a main element also ends surroundings that can't hold one.
    """
    found: list[tuple[Block, Element]] = []
    open_tags = [Element("")]
    elements = open_tags.copy()
    # Where elements of each tag stand in open_tags, so that deep nesting costs no search.
    places: dict[str, list[int]] = {}
    parts: list[tuple[str, bool]] = []
    in_link, at = False, 0

    def close() -> None:
        if parts:
            text = " ".join(html.unescape("".join(t for t, _ in parts)).split())
            if text:
                linked = sum(len(t.split()) for t, link in parts if link)
                inside = open_tags[-1]
                while inside.left_out:
                    inside = inside.parent
                block = Block(text, text.count(" ") + 1, linked, 0.0, inside.article, heading=inside.tag in HEADINGS)
                inside.words += max(block.words - linked, 0)
                found.append((block, inside))
            parts.clear()

    def push(element: Element) -> None:
        places.setdefault(element.tag, []).append(len(open_tags))
        open_tags.append(element)

    def cut(start: int) -> list[Element]:
        gone = open_tags[start:]
        for element in gone:
            places[element.tag].pop()
        del open_tags[start:]
        return gone

    def last(tags: Collection[str]) -> int:
        return max((places[t][-1] for t in tags if places.get(t)), default=0)

    def end(tags: Collection[str], within: Collection[str] = ()) -> None:
        start = last(tags)
        if start > last(within):
            ended, *inner = cut(start)
            if ended.left_out:
                # Blocks inside an inline element end with their own tags.
                for element in inner:
                    if not element.left_out:
                        push(element)

    for token in TOKEN.finditer(page):
        if token.start() > at and not open_tags[-1].left_out:
            parts.append((page[at : token.start()], in_link))
        at = token.end()
        if token[3] is None:
            continue
        tag, ends = token[3].lower(), bool(token[2])
        opens = not ends and tag not in VOID and not token[4].endswith("/")
        inside = open_tags[-1]
        if tag == "a":
            in_link = not ends
        if tag == "br":
            parts.append((" ", False))
        if tag in INLINE:
            if ends or tag == "a":
                end((tag,))
            if opens and (inside.left_out and tag != "a" or _named(tag, token[4], inside.article)[0] == 1):
                push(Element(tag, open_tags[-1], 1.0, inside.article, True))
                elements.append(open_tags[-1])
            continue
        close()
        if ends:
            end((tag,), IMPLIED[tag][1] if tag in IMPLIED else ())
            continue
        if tag in IMPLIED:
            end(*IMPLIED[tag])
        if tag in ENDS_PARAGRAPH:
            end(*IMPLIED["p"])
        if opens:
            if tag in MAIN:
                i = len(open_tags)
                while open_tags[i - 1].tag in IMPLIED:
                    i -= 1
                while open_tags[i - 1].tag in AROUND - {"aside"}:
                    i -= 1
                    cut(i)
            inside = open_tags[-1]
            element = Element(tag, inside, article=inside.article or tag in MAIN, leads=tag in ("h1", "article"))
            element.around = float(tag in AROUND and not (tag == "header" and inside.article))
            if tag not in ("html", "body", "main"):
                element.named, element.readers = _named(tag, token[4], inside.article)
            push(element)
            elements.append(element)
    if at < len(page) and not open_tags[-1].left_out:
        parts.append((page[at:], in_link))
    close()
    _settle(elements)
    articles = any(block.article and not inside.around for block, inside in found)
    for block, inside in found:
        block.around, block.core = inside.around, inside.core
        if not articles:
            block.article = 0.5
    return [block for block, _ in found]


def _settle(elements: list[Element]) -> None:
    """Let ``around`` of each element, parents first in the list, also tell what encloses it.

    Names don't count for an element that holds most of the page's words, readers' aside, with
    its heading or article, as layouts are named after their parts too. The page's one main
    element is never inside surroundings that only a name tells.
    """
    for element in reversed(elements[1:]):
        if not element.readers:
            element.parent.words += element.words
            element.parent.leads |= element.leads
    _mark_core(elements)
    by_tag = {id(elements[0]): 0.0}
    for element in elements[1:]:
        tagged = by_tag[id(element)] = max(by_tag[id(element.parent)], element.around)
        layout = element.leads and not element.readers and 2 * element.words > elements[0].words
        outer = tagged if element.tag == "main" else element.parent.around
        element.around = max(tagged, outer, 0.0 if layout else element.named)


def _mark_core(elements: list[Element]) -> None:
    """Mark what lies in the core: the smallest container that holds most words outside links, readers' aside."""
    core, readers = elements[0], set()
    for element in elements[1:]:
        if element.readers or id(element.parent) in readers:
            readers.add(id(element))
        # Parents come first, so the last one large enough is the innermost.
        elif element.tag in CONTAINERS and element.words > CORE_SHARE * elements[0].words:
            core = element
    for element in elements:
        element.core = element is core or element.parent is not None and element.parent.core


def _named(tag: str, attributes: str, article: bool) -> tuple[float, bool]:
    """How surely an element's names tell surroundings (0, 0.5 or 1), and whether of readers' words.

    An id of a heading only repeats its text. An article or a table has headers of its own.
    """
    sure, readers = 0.0, False
    if "=" in attributes:
        for kind, a, b, c in NAMED.findall(attributes):
            kind, value = kind.lower(), (a or b or c).lower()
            if kind == "id" and tag in HEADINGS:
                continue
            for name in value.split() if kind == "class" else [value]:
                weight, header, of_readers = _weigh(kind == "class", name)
                if not (header and (article or tag in HEADINGS or tag in ("tr", "td", "th"))):
                    sure, readers = max(sure, weight), readers or of_readers
    return sure, readers


@lru_cache(maxsize=4096)
def _weigh(is_class: bool, name: str) -> tuple[float, bool, bool]:
    """How surely one name tells surroundings, whether only as a header, and whether readers' words.

    It is sure if nothing else is named, or if a class ends with it: "acme-sidebar" is a
    sidebar, but the section "market-share" shares nothing. Anything can be a widget.
    """
    words = [w for w in re.split(r"[\s_-]+", name) if not PLAIN_WORDS.fullmatch(w)]
    told = [w for w in words if AROUND_WORDS.fullmatch(w)]
    if not told or LAYOUT_WORDS.intersection(words):
        return 0.0, False, False
    sure = told != ["widget"] and (len(told) == len(words) or is_class and words[-1] == told[-1] != "widget")
    return (1.0 if sure else 0.5), set(told) == {"header"}, any(READERS.fullmatch(w) for w in told)


def features(found: list[Block]) -> np.ndarray:
    """The ``FEATURES`` of each block."""
    own = np.array([(b.words, min(b.linked / b.words, 1.0)) for b in found], dtype=float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    place = np.array([(b.core, b.around, b.article, b.heading) for b in found], dtype=float).reshape(-1, 4)
    return np.hstack([own, np.vstack([edge, own])[:-1], np.vstack([own, edge])[1:], place])


@lru_cache(maxsize=1)
def block_tree() -> Node:
    """The decision tree, grown on the blocks of the labelled pages."""
    pages = [blocks(re.sub(r"([+-])(\d+)", lambda m: f" {m[1]}" * int(m[2]), page)) for page in LABELLED]
    main = [block.text.startswith("+") for found in pages for block in found]
    return grow(np.vstack([features(found) for found in pages]), np.array(main, dtype=float), depth=8)


def main_text(page: str | None, tree: Node | None = None) -> str:
    """The main text of one page, a block a line; empty if there is none."""
    found = blocks(page or "")
    if not found:
        return ""
    chosen = predict(tree or block_tree(), features(found)) >= 0.5
    return "\n".join(b.text for b, main in zip(found, chosen) if main)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages``, from its whole ``html``."""
    tree = block_tree()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "html"):
            texts = [main_text(page, tree) for page in batch.column("html").to_pylist()]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text"])

    rows = pages.select("page_id", "url", "html")
    return rows.mapInArrow(run, f"page_id {rows.schema['page_id'].dataType.simpleString()}, url string, text string")

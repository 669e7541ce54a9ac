"""Main text of web pages: flat text blocks classified by a small decision tree.

A page is read as a flat list of text blocks, cut wherever a block-level tag
begins or ends.  Each block is described by its number of words and its link
density, the same of the blocks before and after it, whether it is a
heading, and whether it lies in an article or in a part of the page that is
named for something else (navigation, footer, aside, advert, comments).  A
decision tree learned from a table of labelled blocks decides which blocks
are main text.

Scripts, styles, forms, comments and the head hold no text blocks, but a form
that is wrapped around the page itself is read like any other element.
Character references are decoded, white space inside a block becomes one
space, blocks are trimmed and joined by an empty line.  Broken and unclosed
markup is read as browsers read it, in time linear in its length: an article
or a tag that lacks its end ends with the page.  A NULL or empty page, or one without main text, gives ''.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column

from transitlake.llm.columns import text_function

#: Elements whose content is never text.
SILENT = frozenset("script style head title template noscript svg form select button textarea iframe object "
                   "canvas audio video math".split())
#: Those that reach to the end of the page if nothing ends them; of the others, only the tag is dropped then.
RAW = frozenset("script style title textarea iframe".split())
#: What only a form around a whole page holds: parts of a page, or a long paragraph.
PAGE_PART = re.compile(r"<(?:article|main|nav|header|footer|aside|h1)\b|<p\b[^<>]*+>[^<]{200}", re.IGNORECASE)
#: Elements that are part of a line of text; all others begin and end blocks.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements beside the article, and words in class, id or role that say the same of any element.
BESIDE = frozenset("nav footer aside menu dialog".split())
BESIDE_NAME = re.compile(
    r"(?:^|[\s_-])(ads?|adverts?|advertisements?|advertising|banner|sponsor(?:ed)?|promo(?:tion)?|nav|navbar|navigation|"
    r"menu|breadcrumbs?|sidebar|footer|masthead|header|comments?|replies|disqus|"
    r"cookies?|newsletter|subscribe|signup|login|popup|modal|complementary|contentinfo)"
    r"(?:$|[\s_-]|\d)", re.IGNORECASE)
#: Words that say so only alone or with words for a part of a page: "social-links", but not "social-science".
BESIDE_PHRASE = re.compile(
    r"(?:(?:related|recommended|share|social|consent|notice|search|"
    r"articles?|posts?|stories|links?|media|icons?|buttons?|bar|box|form|field|input|list|items?|widget|block|panel|section|"
    r"area|wrapper|container|inner|outer|top|bottom|left|right|site|page|privacy|legal)(?:[_-]+|\d+|$))++", re.IGNORECASE)
PHRASE_WORD = re.compile(r"related|recommended|share|social|consent|notice|search", re.IGNORECASE)
#: Names of page layouts and of an article's own head: they don't set an article apart.
LAYOUT_NAME = re.compile(r"[\w-]*[_-](?:sidebar|header|nav|navbar|menu|banner|footer)(?:[_-][\w-]*)?|"
                         r"(?:sidebar|header|nav|navbar|menu|banner|footer)[_-][\w-]*", re.IGNORECASE)
HEAD_NAME = re.compile(r"(?:[\w-]*[_-])?header(?:[_-][\w-]*)?", re.IGNORECASE)
#: A comment, a tag with its name and attributes (a quote counts after "=" only), or any other markup.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)>?"
                    r"|<(?:[!?]|/(?=[^a-zA-Z]))[^>]*+>?", re.DOTALL)
NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
#: Characters that HTML counts as white space, and the no-break space.
SPACE = re.compile(r"\s+")


def is_beside(names: str, but: re.Pattern | None = None) -> bool:
    """Does any of an element's names, but those of a pattern, say that it is beside the article?"""
    return any(BESIDE_NAME.search(name) or BESIDE_PHRASE.fullmatch(name) and PHRASE_WORD.search(name)
               for name in names.split() if not (but and but.fullmatch(name)))


class Block(NamedTuple):
    text: str
    words: int
    link_density: float
    heading: bool
    in_article: bool
    beside: bool


def blocks(html: str) -> Iterator[Block]:
    """The text blocks of a page, in page order."""
    open_tags: list[tuple[str, int, int]] = []  # name, and what it adds to ``beside`` and ``layout``
    open_names: Counter[str] = Counter()
    unended: set[str] = set()  # silent elements that nothing ends from here on
    form_end = 0  # of a form around the page; forms don't nest
    article, link, beside = 0, 0, 0
    layout = 0  # open elements that are beside the article by a layout's name only, unless an article is inside
    heading = False
    pieces: list[tuple[str, bool]] = []

    def block() -> Iterator[Block]:
        text = SPACE.sub(" ", unescape("".join(p for p, _ in pieces))).strip()
        if text:
            words = len(text.split(" "))
            linked = len(unescape(" ".join(p for p, in_link in pieces if in_link)).split())
            yield Block(text, words, min(1.0, linked / words), heading, article > 0, beside + layout > 0)
        pieces.clear()

    at, size = 0, len(html)
    while at < size:
        tag = MARKUP.search(html, at)
        if tag is None:
            pieces.append((html[at:], link > 0))
            break
        if tag.start() > at:
            pieces.append((html[at:tag.start()], link > 0))
        at = tag.end()
        if not tag[2]:
            continue
        name, closing = tag[2].lower(), bool(tag[1])
        if name == "br":
            pieces.append(("\n", link > 0))
        if name not in INLINE:
            yield from block()
            heading = not closing and len(name) == 2 and name[0] == "h" and name[1].isdigit()
        if name in SILENT and not closing:
            if name in unended or name == "form" and at < form_end:
                continue
            end = re.compile(rf"</{name}\s*+>", re.IGNORECASE).search(html, at)
            if end is None:
                unended.add(name)
                at = size if name in RAW else at
            elif name == "form" and PAGE_PART.search(html, at, end.start()):
                form_end = end.start()
            else:
                at = end.end()
        elif name == "a":
            link = 0 if closing else 1
        elif name in INLINE or name in VOID:
            continue
        elif not closing:
            if open_tags and open_tags[-1][0] == "p":  # a paragraph ends where the next element begins
                ended, aside, by_layout = open_tags.pop()
                open_names[ended] -= 1
                beside, layout = beside - aside, layout - by_layout
            names = " ".join("".join(n) for n in NAMES.findall(tag[3])) if tag[3] else ""
            aside, by_layout = int(name in BESIDE or name == "header" and not article), 0
            if name in ("article", "main"):
                by_layout = -layout
            elif not aside and name not in ("body", "html") and is_beside(names, HEAD_NAME if article else None):
                by_layout = int(not is_beside(names, LAYOUT_NAME))
                aside = 1 - by_layout
            if name == "p" and not aside and not by_layout:
                continue
            open_tags.append((name, aside, by_layout))
            open_names[name] += 1
            beside, layout = beside + aside, layout + by_layout
            article += name in ("article", "main")
        elif open_names[name]:
            link = 0
            while open_tags:
                ended, aside, by_layout = open_tags.pop()
                open_names[ended] -= 1
                beside, layout = beside - aside, layout - by_layout
                article -= ended in ("article", "main")
                if ended == name:
                    break
    yield from block()


FEATURES = ("words", "link_density", "words_before", "link_density_before", "words_after", "link_density_after",
            "heading", "in_article", "beside", "page_has_article")


def describe(page: list[Block]) -> np.ndarray:
    """One row of ``FEATURES`` per block."""
    has_article = any(b.in_article for b in page)
    edge = Block("", 0, 0.0, False, False, False)
    around = [edge, *page, edge]
    return np.array([[b.words, b.link_density, p.words, p.link_density, n.words, n.link_density,
                      b.heading, b.in_article, b.beside, has_article]
                     for p, b, n in zip(around, page, around[2:])], float)


#: Labelled blocks: the values of FEATURES, then 1 for main text.
LABELLED = """
 1  1.0   0 0.0   1 1.0  0 0 1 1  0
 3  1.0   1 1.0   2 1.0  0 0 1 1  0
 2  1.0   3 1.0   9 0.0  0 0 1 1  0
 9  0.0   2 1.0  11 0.0  0 0 1 1  0
11  0.0   9 0.0  80 0.0  1 1 0 1  1
80  0.0  11 0.0  64 0.0  0 1 0 1  1
64  0.1  80 0.0   3 0.0  0 1 0 1  1
 3  0.0  64 0.1   1 0.0  0 1 0 1  1
 1  0.0   3 0.0  42 0.0  0 1 0 1  1
42  0.0   1 0.0  14 0.1  0 1 0 1  1
14  0.1  42 0.0   0 0.0  0 0 1 1  0
12  0.0   7 0.0   0 0.0  0 0 1 1  0
 1  0.0   8 0.0  30 0.0  1 1 0 1  1
30  0.0   1 0.0  16 0.3  0 1 0 1  1
16  0.3  30 0.0   5 0.0  0 1 0 1  1
 5  0.0  16 0.3  10 0.0  0 1 0 1  1
 6  1.0  35 0.0   7 1.0  0 1 0 1  0
 7  1.0   6 1.0   5 1.0  0 1 0 1  0
 5  1.0   7 1.0  20 0.0  0 1 0 1  0
25  0.0  40 0.0  31 0.0  0 1 1 1  0
31  0.0  25 0.0  18 0.0  0 1 1 1  0
 4  0.0  31 0.0  25 0.0  1 1 1 1  0
50  0.0   4 0.0  12 0.0  0 0 1 1  0
22  0.0   3 1.0   8 0.0  0 0 0 1  0
 8  0.5  22 0.0  10 0.0  0 0 0 1  0
 4  0.0   2 1.0  15 0.0  0 0 0 1  0
 2  1.0   0 0.0   2 1.0  0 0 0 0  0
 2  1.0   2 1.0   8 0.0  0 0 0 0  0
 8  0.0   2 1.0  45 0.0  1 0 0 0  1
 6  0.0   3 1.0  70 0.0  1 0 0 0  1
45  0.0   8 0.0  60 0.1  0 0 0 0  1
60  0.1  45 0.0   7 0.0  0 0 0 0  1
 7  0.0  60 0.1  38 0.0  0 0 0 0  1
38  0.0   7 0.0   5 0.4  0 0 0 0  1
20  0.0  38 0.0  24 0.0  0 0 0 0  1
24  0.0  20 0.0   6 0.5  0 0 0 0  1
 5  0.4  38 0.0   3 1.0  0 0 0 0  0
 3  1.0   5 0.4   0 0.0  0 0 0 0  0
 6  0.5  24 0.0   0 0.0  0 0 0 0  0
 4  0.0   3 1.0   2 1.0  0 0 0 0  0
 5  0.0   4 1.0   3 1.0  1 0 0 0  0
40  0.9  30 0.0   6 1.0  0 0 0 0  0
28  0.8   3 1.0   4 1.0  0 0 0 0  0
35  0.0  20 0.0  22 0.0  0 0 1 0  0
22  0.0  35 0.0   0 0.0  0 0 1 0  0
 1  0.0   1 1.0  20 0.0  1 1 0 1  1
20  0.0   1 0.0   0 0.0  0 1 0 1  1
20  0.0   1 1.0   0 0.0  0 1 0 1  1
 6  0.0   5 1.0   4 0.0  0 1 0 1  1
 4  0.0   2 1.0   2 1.0  0 1 0 1  1
 9  0.0   4 1.0   3 1.0  1 1 0 1  1
 5  0.5  20 0.0  18 0.0  0 1 0 1  1
 8  0.8  25 0.0  30 0.0  0 1 0 1  1
 4  1.0  30 0.0  25 0.0  0 1 0 1  1
 6  1.0   3 1.0  20 0.0  1 1 0 1  1
 3  1.0  12 0.0   0 0.0  0 1 0 1  1
 5  0.5  20 0.0   0 0.0  0 1 0 1  1
 5  0.6  20 0.0   4 0.0  0 1 0 1  1
 2  1.0   2 1.0   0 0.0  0 1 0 1  0
 9  1.0   8 1.0   0 0.0  0 1 0 1  0
 2  1.0  20 0.0   2 1.0  0 1 0 1  0
 2  1.0   2 1.0   2 1.0  0 1 0 1  0
 9  1.0  20 1.0   1 0.0  0 1 0 1  0
 4  1.0   4 1.0   4 1.0  0 1 0 1  0
 4  1.0  20 0.0   4 1.0  0 1 0 1  0
 4  1.0   4 1.0   0 0.0  0 1 0 1  0
 8  1.0   8 1.0  20 0.0  0 1 0 1  0
 9  1.0  20 0.0   9 1.0  0 1 0 1  0
 8  1.0  20 0.0   0 0.0  0 1 0 1  1
12  0.8  15 0.0   6 0.0  0 1 0 1  1
 2  1.0  15 0.0   0 0.0  0 1 0 1  1
 2  1.0  15 0.0  20 0.0  0 1 0 1  1
 1  0.0   1 1.0  20 0.0  1 0 0 0  1
20  0.0   1 0.0   0 0.0  0 0 0 0  1
20  0.0   1 1.0   0 0.0  0 0 0 0  1
15  0.0   3 1.0   2 1.0  0 0 0 0  1
20  0.0   1 1.0   0 0.0  0 0 0 1  0
"""


def grow(rows: np.ndarray, labels: np.ndarray) -> tuple | bool:
    """A decision tree: ``(feature, threshold, below, above)`` or a leaf; splits lower the Gini impurity most."""
    if labels.min() == labels.max():
        return bool(labels[0])
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            below = rows[:, feature] < threshold
            impurity = sum(s.sum() * labels[s].mean() * (1 - labels[s].mean()) for s in (below, ~below))
            if best is None or impurity < best[0] - 1e-9:
                best = impurity, feature, float(threshold), below
    if best is None:
        return bool(labels.mean() > 0.5)
    _, feature, threshold, below = best
    return feature, threshold, grow(rows[below], labels[below]), grow(rows[~below], labels[~below])


@lru_cache(maxsize=4)
def trained(table: str = LABELLED) -> tuple | bool:
    """The tree learned from a table of labelled blocks."""
    rows = np.array([line.split() for line in table.strip().splitlines()], float)
    return grow(rows[:, :-1], rows[:, -1])


def extract(html: str, labelled: str = LABELLED) -> str:
    """The main text of one page."""
    page = list(blocks(html))
    if not page:
        return ""
    kept = []
    for block, row in zip(page, describe(page).tolist()):
        node = trained(labelled)
        while isinstance(node, tuple):
            node = node[2] if row[node[0]] < node[1] else node[3]
        if node:
            kept.append(block.text)
    return "\n\n".join(kept)


def main_text(html: Column, labelled: str = LABELLED) -> Column:
    """The main text of a column of pages."""
    return text_function(lambda page: extract(page, labelled), "string")(html)

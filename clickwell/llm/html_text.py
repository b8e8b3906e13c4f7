"""The main text of web pages, by classifying flat text blocks.

A page becomes a flat list of text blocks.  Each is described by its number of words
and its link density, by those of the blocks before and after it, and by what encloses
it, and a decision tree tells content from boilerplate.  The tree is grown from the
small labelled table below.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from itertools import count

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "article", "aside")

#: Typical blocks: the values of FEATURES (link densities from 0 to 1; whether an article and whether
#: a menu, notice, advert, form or the like encloses the block), and whether it is main text.
LABELLED_BLOCKS = [
    # paragraphs, headings and short lines of an article
    ((60, 0.0, 8, 0.0, 45, 0.0, 1, 0), True),
    ((8, 0.0, 3, 1.0, 60, 0.0, 1, 0), True),
    ((9, 0.0, 2, 1.0, 2, 0.0, 1, 0), True),
    ((1, 0.0, 40, 0.0, 35, 0.0, 1, 0), True),
    ((1, 0.0, 5, 1.0, 0, 0.0, 1, 0), True),
    ((1, 0.0, 2, 0.0, 1, 0.0, 1, 0), True),
    ((2, 0.0, 1, 0.0, 3, 0.0, 1, 0), True),
    ((4, 0.0, 3, 0.0, 0, 0.0, 1, 0), True),
    ((2, 0.0, 4, 0.0, 6, 1.0, 1, 0), True),
    ((3, 0.0, 12, 0.0, 9, 0.2, 1, 0), True),
    ((3, 0.0, 0, 0.0, 0, 0.0, 1, 0), True),
    ((30, 0.1, 25, 0.0, 3, 1.0, 1, 0), True),
    ((12, 0.4, 50, 0.0, 40, 0.0, 1, 0), True),
    ((8, 0.6, 3, 1.0, 4, 1.0, 1, 0), True),
    ((2, 1.0, 30, 0.0, 44, 0.0, 1, 0), True),
    ((4, 1.0, 2, 0.0, 3, 0.0, 1, 0), True),
    ((3, 1.0, 45, 0.0, 0, 0.0, 1, 0), True),
    ((6, 1.0, 9, 0.0, 52, 0.0, 1, 0), True),
    # lists of links inside an article
    ((3, 1.0, 2, 1.0, 4, 1.0, 1, 0), True),
    ((5, 1.0, 4, 1.0, 3, 1.0, 1, 0), True),
    ((4, 1.0, 30, 0.0, 3, 1.0, 1, 0), True),
    ((3, 1.0, 4, 1.0, 25, 0.0, 1, 0), True),
    # text on pages that mark no article
    ((55, 0.0, 30, 0.0, 48, 0.0, 0, 0), True),
    ((24, 0.1, 6, 0.0, 33, 0.0, 0, 0), True),
    ((6, 0.0, 2, 1.0, 52, 0.0, 0, 0), True),
    ((4, 0.0, 41, 0.0, 37, 0.0, 0, 0), True),
    ((18, 0.0, 5, 0.0, 2, 1.0, 0, 0), True),
    ((40, 0.0, 2, 1.0, 3, 1.0, 0, 0), True),
    ((26, 0.0, 1, 1.0, 0, 0.0, 0, 0), True),
    # menus, legal lines and buttons on such pages
    ((2, 1.0, 1, 1.0, 2, 1.0, 0, 0), False),
    ((9, 0.8, 3, 1.0, 5, 1.0, 0, 0), False),
    ((1, 1.0, 45, 0.0, 0, 0.0, 0, 0), False),
    ((3, 1.0, 40, 0.0, 38, 0.0, 0, 0), False),
    ((2, 1.0, 3, 0.0, 60, 0.0, 0, 0), False),
    ((4, 1.0, 0, 0.0, 50, 0.0, 0, 0), False),
    ((4, 0.0, 2, 1.0, 3, 1.0, 0, 0), False),
    ((3, 0.0, 4, 0.0, 2, 0.5, 0, 0), False),
    ((5, 0.0, 3, 0.0, 0, 0.0, 0, 0), False),
    # anything that stands in a menu, header, footer, sidebar, notice, advert, form or comment
    ((2, 1.0, 2, 1.0, 2, 1.0, 0, 1), False),
    ((40, 0.0, 3, 1.0, 8, 0.0, 0, 1), False),
    ((25, 0.0, 60, 0.0, 30, 0.0, 1, 1), False),
    ((6, 0.0, 50, 0.0, 0, 0.0, 0, 1), False),
    ((70, 0.1, 45, 0.0, 52, 0.0, 1, 1), False),
    ((12, 0.0, 50, 0.0, 40, 0.0, 1, 1), False),
    ((1, 0.0, 40, 0.0, 35, 0.0, 1, 1), False),
    ((55, 0.0, 30, 0.0, 48, 0.0, 0, 1), False),
]

#: Elements without readable text; the last ones are dropped with all that they hold.
SILENT = frozenset("script style noscript template svg math iframe object canvas audio video select textarea button title head".split())
#: Elements that don't break a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark math meter nobr q ruby rp rt s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ASIDE = frozenset("nav footer aside dialog menu".split())
#: Words in class, id and role attributes that mark boilerplate.
ASIDE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments commentlist complementary
    consent contentinfo cookie cookies disqus footer gdpr menu menubar modal nav navbar navigation newsletter notice overlay
    pagination popup promo promoted promotion related reply replies respond search share sharing sidebar sidenav signup social
    sponsor sponsored subscribe toolbar widget""".split()
)
#: Words that say where or how something stands, not what it is.  A name made of these and of words above marks
#: boilerplate; one with any other word, such as related-work, doesn't.
PLAIN_WORDS = frozenset(
    """a after area bar before block body bottom box btn button buttons col column container content desktop element fixed form global group header
    icons id inner item items js left links list main mobile module no outer page panel post primary right row rows secondary section
    site slot small sticky tag text the top unit wrap wrapper""".split()
)
#: Those of the words for boilerplate that never name a wrapper of the main text.
NEVER_MAIN = frozenset(
    """ad ads advert adverts advertisement advertising comment comments commentlist consent cookie cookies disqus gdpr modal
    newsletter notice overlay popup promo promoted promotion related replies respond sponsor sponsored""".split()
)
#: The mark of boilerplate that holds no main text; marks of wrappers that may hold it are above.
FIXED = 0
#: The attributes of a tag.  Quotes count only around a whole value, which may then hold ">".  Nothing is read twice.
ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+"""
#: Comments, declarations, elements whose content is no markup, and tags; what is never closed goes on to the end.
MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|iframe|template|svg)\b{ATTRIBUTES}(?:>.*?(?:</\1\s*+>|\Z)|\Z)"""
    rf"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)({ATTRIBUTES})(?:>|\Z)|<[!?][^>]*+(?:>|\Z)""",
    re.S | re.I,
)
#: Marks of nested wrappers that are told apart.
NESTED_MARKS = 32
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
NAME_PARTS = re.compile(r"[a-z]+|[A-Z][a-z]*")


def _marked(name: str, attributes: str, in_article: bool) -> tuple[bool, bool]:
    """Whether an element is marked as boilerplate, and whether that holds for all in it."""
    if name in ASIDE or name == "header" and not in_article or attributes and HIDDEN.search(attributes):
        return True, True
    if name in ("body", "html", "article", "main"):
        return False, False
    names = [n for m in NAMED.findall(attributes) for n in next(filter(None, m), "").split()] if "=" in attributes else []
    parts = [{part.lower() for part in NAME_PARTS.findall(n)} for n in names]
    words = set().union(*(p & ASIDE_WORDS for p in parts if p <= ASIDE_WORDS | PLAIN_WORDS))
    # Another name that tells of something else leaves it open.
    return bool(words) or name == "form", bool(words & NEVER_MAIN) and all(p <= ASIDE_WORDS | PLAIN_WORDS for p in parts)


def _wrappers(blocks: list[tuple], around: list[tuple[int, ...]]) -> set[int]:
    """The marked elements that hold the main text, so that their marks don't count.

    They are looked for only where no article is free of marks: those around the longest
    article, if it is longer than all unmarked text, or else those with most of the text.
    """
    if not any(marks for *_, marks in blocks) or any(article and not marks for *_, article, marks in blocks):
        return set()
    articles, held, free, total = Counter(), Counter(), 0, 0
    for _, words, _, article, marks in blocks:
        if FIXED in marks:
            continue
        total += words
        free += 0 if marks else words
        held.update(dict.fromkeys(marks, words))
        if article and marks == around[article]:
            articles[article] += words
    longest = max(articles, key=articles.get, default=None)
    if longest and articles[longest] > free:
        return set(around[longest])
    return {mark for mark, words in held.items() if 2 * words > total}


def text_blocks(html: str) -> list[tuple[str, int, float, bool, bool]]:
    """Text, words, link density, in an article, in boilerplate; for each block in page order."""
    blocks, parts = [], []
    stack: list[tuple[str, int, tuple[int, ...], bool]] = []  # name, number of the article, marks of boilerplate, silent
    open_names = Counter()
    around: list[tuple[int, ...]] = [()]  # the marks outside each article
    numbers = count(FIXED + 1)
    article, aside, silent = outside = 0, (), False
    links = linked = 0

    def state(stack: list, name: str, attributes: str) -> tuple[int, tuple[int, ...], bool]:
        article, aside, silent = stack[-1][1:] if stack else outside
        marked, fixed = _marked(name, attributes, article > 0)
        if name == "main" and FIXED not in aside:
            aside = ()
        if marked and FIXED not in aside and len(aside) < NESTED_MARKS:
            aside += (FIXED if fixed else next(numbers),)
        if name in ("article", "main") and not article:
            article = len(around)
            around.append(aside)
        return article, aside, silent or name in SILENT

    def close_block() -> None:
        nonlocal linked
        if parts:
            words = unescape("".join(parts)).split()
            if words:
                blocks.append((" ".join(words), len(words), min(1.0, linked / len(words)), article, aside))
            parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not silent:
            parts.append(text)
            if links:
                linked += len(text.split())

    end = 0
    for tag in MARKUP.finditer(html):
        add(html[end : tag.start()])
        end = tag.end()
        name = tag[3] and tag[3].lower()
        if not name:
            continue
        if name == "a":
            links = 0 if tag[2] else 1
        if name == "br":
            parts.append(" ")
        if name in INLINE and not (tag[4] and "=" in tag[4] and name == "span"):
            continue
        if name not in INLINE:
            close_block()
        if name in VOID or tag[4].endswith("/") and name in SILENT:
            continue
        if tag[2]:
            while open_names[name]:
                closed = stack.pop()[0]
                open_names[closed] -= 1
                if closed == name:
                    break
        elif name in ("p", "li", "td", "th", "tr", "dt", "dd", "option") and stack and stack[-1][0] == name:
            stack[-1] = (name, *state(stack[:-1], name, tag[4]))
        else:
            stack.append((name, *state(stack, name, tag[4])))
            open_names[name] += 1
        was = (article, aside, silent)
        article, aside, silent = stack[-1][1:] if stack else outside
        if name in INLINE and was != (article, aside, silent):
            article, aside, silent, now = *was, (article, aside, silent)
            close_block()
            article, aside, silent = now
    add(html[end:])
    close_block()
    wrappers = _wrappers(blocks, around)
    return [(*block, article > 0, not wrappers.issuperset(aside)) for *block, article, aside in blocks]


def grow_tree(rows: list[tuple[tuple, bool]]):
    """A decision tree as nested (feature, limit, at most, above) with booleans as leaves."""
    share = sum(label for _, label in rows) / len(rows)
    if share in (0, 1):
        return share == 1

    def impurity(part: list) -> float:
        p = sum(label for _, label in part) / len(part)
        return len(part) * p * (1 - p)

    best = None
    for feature in reversed(range(len(FEATURES))):
        values = sorted({values[feature] for values, _ in rows})
        for low, high in zip(values, values[1:]):
            limit = (low + high) / 2
            sides = [r for r in rows if r[0][feature] <= limit], [r for r in rows if r[0][feature] > limit]
            cost = impurity(sides[0]) + impurity(sides[1])
            if best is None or cost < best[0] - 1e-9:
                best = cost, feature, limit, sides
    if best is None:
        return share >= 0.5
    _, feature, limit, (low, high) = best
    return feature, limit, grow_tree(low), grow_tree(high)


@lru_cache(maxsize=1)
def block_tree():
    return grow_tree(LABELLED_BLOCKS)


def main_text(html: str | None) -> str:
    """The content blocks of a page, one per line; empty if there is none or ``html`` is NULL."""
    blocks = text_blocks(html) if html else []
    shape = [(0, 0.0), *((words, links) for _, words, links, _, _ in blocks), (0, 0.0)]
    kept, tree = [], block_tree()
    for i, (text, words, links, article, aside) in enumerate(blocks):
        values, node = (words, links, *shape[i], *shape[i + 2], article, aside), tree
        while not isinstance(node, bool):
            feature, limit, low, high = node
            node = low if values[feature] <= limit else high
        if node:
            kept.append(text)
    return "\n".join(kept)


def extract_text(html: Column) -> Column:
    """The main text of a column of pages, from their whole markup."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], type=pa.string())

    return extract(html)

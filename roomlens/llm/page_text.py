"""The main text of web pages by a maximum-scoring subsequence.

A page is read as a sequence of words and tags.  Words score positive, tags
negative; the contiguous stretch with the greatest sum is the content.  How much
each kind of tag, and a word inside or outside a link, counts is learned from
labelled pages: those whose authors marked the content as ``<article>`` or
``<main>``.  What a page names as menu, advert, form or comment never counts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape
from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlens.llm.common import map_rows

#: Labelled pages that the weights are learned from, at most.
SAMPLE_PAGES = 500

#: The rest of a tag up to its end.  Outside quotes it holds no "<", so that a tag
#: that never ends is given up at the next one.
REST = r"(?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+"

#: A comment, an element whose content is no markup, a tag, or text.
TOKEN = re.compile(
    r"<!--.*?(?:-->|$)"
    rf"|<(script|style|textarea|title|noscript|iframe|template|svg|xmp|noembed)\b{REST}>.*?(?:</\1\s*>|$)"
    rf"|<(/?)([a-zA-Z][^\s/<>]*+)({REST})>"
    r"|<[!?][^<>]*+>"
    r"|[^<]++|<",
    re.DOTALL | re.IGNORECASE,
)

#: Elements that never hold content.
OTHER_ELEMENTS = {
    "aside", "button", "dialog", "footer", "form", "head", "header", "menu", "nav", "select",
}

#: Words in the class, id or role of an element that is no content.
OTHER_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header"
    r"|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|related"
    r"|reply|replies|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])",
    re.IGNORECASE,
)
NAME = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

#: Elements in the middle of a line; all others end a block of text.
INLINE = set(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)

#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that mark the content.
CONTENT = {"article", "main"}

#: Scores before anything is learned, and the range of learned ones.
WORD, LINKED_WORD, TAG = 1.0, -1.0, -0.3
LEAST, MOST = -20.0, -0.05


def tokens(html: str) -> Iterator[tuple[str, str, bool]]:
    """Kind, text and whether it lies in marked content, in page order.

    The kinds are ``word`` and ``linked`` (text, with its words), and the tags
    as ``<name>`` and ``</name>``.  Elements that are no content are left out.
    """
    open_elements: list[tuple[str, bool]] = []
    skipped = marked = links = 0
    for match in TOKEN.finditer(html):
        token, name = match[0], match[3]
        if name is None:
            if token[0] != "<" or token == "<":
                if not skipped:
                    yield ("linked" if links else "word"), token, marked > 0
            continue
        name = name.lower()
        if name == "a":
            links = 0 if match[2] else 1
        if name in INLINE:
            continue
        if name in VOID:
            if not skipped:
                yield f"<{name}>", "", marked > 0
            continue
        if match[2]:
            if any(name == x for x, _ in open_elements):
                while True:
                    closed, other = open_elements.pop()
                    skipped -= other
                    marked -= closed in CONTENT
                    if closed == name:
                        break
            links = 0
            if not skipped:
                yield f"</{name}>", "", marked > 0
            continue
        if name in CONTENT and skipped and not any(x in CONTENT for x, _ in open_elements):
            # Nobody puts the article into a menu: the element was never closed.
            open_elements = [(x, False) for x, _ in open_elements]
            skipped = 0
        if name == "p" and open_elements and open_elements[-1][0] == "p":
            skipped -= open_elements.pop()[1]
        named = " ".join(filter(None, (a or b or c for a, b, c in NAME.findall(match[4]))))
        other = name in OTHER_ELEMENTS and not (name == "header" and marked)
        other = other or (name not in ("html", "body") and bool(OTHER_NAMES.search(named)))
        open_elements.append((name, other))
        skipped += other
        marked += name in CONTENT
        if not skipped:
            yield f"<{name}>", "", marked > 0


def learn_weights(pages: Iterable[str | None]) -> dict[str, float]:
    """Scores of words and tags, from the pages that mark their content.

    A tag costs the more, the more often it stands outside the content.
    """
    inside: Counter = Counter()
    outside: Counter = Counter()
    for html in pages:
        found = list(tokens(html or ""))
        if any(marked for *_, marked in found):
            for kind, text, marked in found:
                (inside if marked else outside)[kind] += len(text.split()) if text else 1
    weights = {"word": WORD, "linked": LINKED_WORD}
    for tag in (inside | outside).keys() - weights.keys():
        ratio = log((inside[tag] + 1) / (outside[tag] + 1)) - log(
            (inside["word"] + 1) / (outside["word"] + 1)
        )
        # Tags found only in the content hardly count; others cost up to LEAST.
        weights[tag] = min(MOST, max(LEAST, TAG + min(0.0, ratio))) if outside[tag] else MOST
    return weights


def main_text(html: str | None, weights: dict[str, float]) -> str:
    """The text of the best stretch of the page, one space between words and blocks.

    Where the page marks its content, words outside count against a stretch.  A
    page that is NULL, empty or without words has an empty text.
    """
    found = list(tokens(html or ""))
    has_mark = any(marked and text.strip() for _, text, marked in found)
    best = total = 0.0
    start = best_start = best_end = 0
    for at, (kind, text, marked) in enumerate(found):
        if text:
            score = len(text.split()) * (weights[kind] if marked or not has_mark else -WORD)
            if marked and score < 0:
                score = 0.0
        else:
            score = weights.get(kind, TAG)
            if marked:
                score = max(score, MOST)
        total += score
        if total <= 0:
            total, start = 0.0, at + 1
        elif total > best:
            best, best_start, best_end = total, start, at + 1
    pieces = [text if text else " " for _, text, _ in found[best_start:best_end]]
    return " ".join(unescape("".join(pieces)).split())


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row, its main text.

    Repeated rows give equal results.
    """
    marked = pages.where(F.col("html").rlike(r"(?i)<(article|main)\b")).select("html", F.xxhash64("url", "html").alias("place"))
    sample = [row.html for row in marked.orderBy("place").limit(SAMPLE_PAGES).toLocalIterator()]
    weights = learn_weights(sample)

    def rows(page_ids: list, urls: list, htmls: list) -> Iterator[tuple]:
        for page_id, url, html in zip(page_ids, urls, htmls, strict=True):
            yield page_id, url, main_text(html, weights)

    columns = pages.select(F.col("page_id").cast("long"), "url", "html")
    return map_rows(columns, rows, "page_id long, url string, text string", rows_per_batch=1024)

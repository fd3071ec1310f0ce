"""Main-text extraction from raw HTML.

A page becomes a flat list of text blocks. Each block carries its region (page
furniture, article, or neither), its word count and link density, and the counts
and densities of its two neighbours. A decision tree, trained on the small table
``LABELLED_BLOCKS``, keeps the blocks of the main text. Long plain text counts even if a form or a wrapper named
like furniture surrounds it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpolicy.llm import decision_tree
from logpolicy.llm.documents import read_text_table

#: Of page furniture, a wrapper may still hold the article.
FURNITURE, WRAPPER, NEUTRAL, ARTICLE = 0, 0.5, 1, 2

#: Comments, elements whose content is never text, and tags; an unclosed one runs to the end of the page.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|title|svg|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>"
    r"|<[/!?a-z][^>]*>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""\shidden(?=[\s=/]|$)|display\s*:\s*none""", re.I)

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup "
             "time tt u var wbr".split())
CONTAINERS = set("article aside blockquote dialog div fieldset figure footer form header main menu nav ol section table ul".split())
#: Elements and class, id or role words of page furniture.
FURNITURE_TAGS = set("aside dialog footer form menu nav button".split())
FURNITURE_WORDS = set("ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent "
                      "contentinfo cookie cookies copyright dialog discussion disqus feedback footer form gdpr login menu modal nav navbar navigation newsletter "
                      "notice notification pager pagination popup promo promotion related reply respond search share sharing sidebar signup "
                      "social sponsor sponsored subscribe toolbar widget".split())
#: Furniture that often holds articles of its own, such as teasers and comments; those are no main text either.
LISTING_WORDS = set("comment comments discussion disqus feedback promo promotion related reply respond sponsor sponsored".split())
#: Class names that begin so tell how a page is laid out, as in "has-sidebar".
LAYOUT_PREFIX = re.compile(r"(?:has|with|without|no)[-_]")
#: These hold a page's banner, but inside an article its headline.
HEADER_WORDS = {"header", "masthead"}
ARTICLE_TAGS = {"article", "main"}
ARTICLE_WORDS = set("article articlebody entry maincontent post story".split())

#: Labelled blocks, made up for training: region, words, link density, then words and link density of the
#: block before and after, and 1 for main text. A missing neighbour has no words and no links.
LABELLED_BLOCKS = [
    ((0, 1, 1.0, 0, 0.0, 1, 1.0), 0), ((0, 2, 1.0, 1, 1.0, 2, 1.0), 0), ((0, 12, 0.0, 2, 1.0, 8, 0.0), 0), ((0, 45, 0.0, 60, 0.0, 70, 0.0), 0),
    ((0, 30, 0.1, 80, 0.0, 0, 0.0), 0), ((0, 6, 0.0, 90, 0.0, 3, 1.0), 0), ((0, 120, 0.0, 40, 0.0, 60, 0.0), 0), ((0, 9, 0.3, 50, 0.0, 0, 0.0), 0),
    ((0.5, 60, 0.0, 45, 0.0, 70, 0.0), 1), ((0.5, 85, 0.1, 60, 0.0, 50, 0.0), 1), ((0.5, 40, 0.0, 3, 0.0, 55, 0.0), 1), ((0.5, 50, 0.0, 65, 0.0, 4, 0.0), 1),
    ((0.5, 5, 0.0, 2, 0.0, 1, 1.0), 0), ((0.5, 14, 0.0, 6, 0.0, 2, 1.0), 0), ((0.5, 22, 0.1, 70, 0.0, 3, 0.0), 0), ((0.5, 45, 0.7, 3, 1.0, 2, 1.0), 0),
    ((0.5, 12, 0.0, 8, 0.0, 10, 0.0), 0), ((0.5, 5, 0.0, 12, 0.0, 20, 0.0), 0), ((0.5, 25, 0.0, 9, 0.0, 14, 0.0), 0), ((0.5, 3, 0.0, 0, 0.0, 28, 0.0), 0),
    ((0.5, 28, 0.0, 4, 0.0, 5, 0.0), 0), ((0.5, 18, 0.0, 25, 0.0, 60, 0.0), 0), ((0.5, 8, 0.0, 80, 0.0, 12, 0.0), 0), ((0.5, 20, 0.0, 0, 0.0, 6, 0.0), 0),
    ((0, 65, 0.0, 60, 0.0, 0, 0.0), 0), ((0, 70, 0.0, 30, 0.0, 10, 0.0), 0), ((0, 40, 0.0, 9, 0.0, 3, 1.0), 0), ((0, 90, 0.0, 0, 0.0, 0, 0.0), 0),
    ((0, 55, 0.0, 75, 0.0, 25, 0.0), 0), ((0, 35, 0.0, 50, 0.0, 6, 0.0), 0),
    ((1, 18, 0.0, 22, 0.0, 20, 0.0), 1), ((1, 22, 0.0, 15, 0.0, 24, 0.0), 1), ((1, 12, 0.0, 20, 0.0, 26, 0.0), 1), ((1, 24, 0.0, 18, 0.0, 1, 1.0), 1),
    ((2, 6, 0.0, 12, 0.0, 70, 0.0), 1), ((2, 1, 0.0, 80, 0.0, 60, 0.0), 1), ((2, 90, 0.0, 6, 0.0, 40, 0.1), 1), ((2, 3, 1.0, 50, 0.0, 40, 0.0), 1),
    ((2, 2, 0.0, 0, 0.0, 1, 0.0), 1), ((2, 40, 0.6, 30, 0.0, 5, 1.0), 1), ((2, 4, 0.0, 2, 1.0, 3, 1.0), 1), ((2, 15, 0.0, 1, 1.0, 0, 0.0), 1),
    ((1, 60, 0.0, 8, 0.0, 75, 0.0), 1), ((1, 85, 0.1, 60, 0.0, 4, 0.0), 1), ((1, 25, 0.0, 1, 1.0, 50, 0.0), 1), ((1, 32, 0.05, 0, 0.0, 0, 0.0), 1),
    ((1, 5, 0.0, 60, 0.0, 55, 0.0), 1), ((1, 2, 0.0, 40, 0.0, 35, 0.0), 1), ((1, 7, 0.0, 2, 1.0, 65, 0.0), 1), ((1, 9, 0.2, 70, 0.0, 1, 1.0), 1),
    ((1, 1, 1.0, 2, 1.0, 1, 1.0), 0), ((1, 3, 1.0, 60, 0.0, 2, 1.0), 0), ((1, 14, 0.9, 5, 1.0, 40, 0.0), 0), ((1, 4, 0.7, 30, 0.0, 0, 0.0), 0),
    ((1, 3, 0.0, 2, 1.0, 2, 1.0), 0), ((1, 2, 0.0, 1, 1.0, 3, 1.0), 0), ((1, 4, 0.0, 0, 0.0, 2, 1.0), 0), ((1, 5, 0.0, 3, 0.0, 1, 0.0), 0),
]


def _region(tag: str, attributes: str, outer: float) -> float:
    if outer == FURNITURE:
        return outer
    whole = {n for m in _NAMES.finditer(attributes) for n in (m[1] or m[2] or m[3] or "").lower().split() if not LAYOUT_PREFIX.match(n)}
    names = {w for n in whole for w in re.findall("[a-z]+", n)}
    if _HIDDEN.search(attributes):
        return FURNITURE
    if tag in ARTICLE_TAGS:
        return FURNITURE if whole & FURNITURE_WORDS or names & LISTING_WORDS else ARTICLE
    if outer == WRAPPER:
        return FURNITURE if tag in FURNITURE_TAGS or names & FURNITURE_WORDS else outer
    if tag == "form" or names & FURNITURE_WORDS and not (tag in FURNITURE_TAGS or whole & FURNITURE_WORDS or names & LISTING_WORDS):
        return WRAPPER
    if tag in FURNITURE_TAGS or names & FURNITURE_WORDS:
        return FURNITURE
    if outer != ARTICLE and (tag == "header" or names & HEADER_WORDS):
        return FURNITURE
    return ARTICLE if names & ARTICLE_WORDS else outer


def text_blocks(page: str) -> list[tuple[str, float, int, float]]:
    """The page's non-empty text blocks in order: text, region, words and link density."""
    blocks: list[tuple[str, float, int, float]] = []
    parts: list[str] = []
    linked: list[str] = []
    stack: list[tuple[str, float]] = []
    opened: Counter[str] = Counter()
    region = own = NEUTRAL
    in_link = False
    at = 0

    def add(raw: str) -> None:
        if raw:
            text = html.unescape(raw) if "&" in raw else raw
            parts.append(text)
            if in_link:
                linked.append(text)

    def close() -> None:
        words = "".join(parts).split()
        if words:
            blocks.append((" ".join(words), own, len(words), min(1.0, len(" ".join(linked).split()) / len(words))))
        parts.clear()
        linked.clear()

    # Nothing after the last ">" begins a tag, so a "<" there is text; looking for each one's end would take long.
    end = page.rfind(">") + 1
    page = page[:end] + re.sub("<(?!!--)", "&lt;", page[end:])
    for m in _MARKUP.finditer(page):
        add(page[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag == "a":
            in_link = not m[2]
        elif tag == "br":
            add(" ")
        elif tag not in INLINE:
            close()
            in_link = False
            if tag not in CONTAINERS:
                own = region if m[2] else _region(tag, m[4], region) if m[4] or tag in FURNITURE_TAGS else region
                continue
            if not m[2]:
                stack.append((tag, region))
                opened[tag] += 1
                region = _region(tag, m[4], region)
            elif opened[tag]:
                while True:
                    t, region = stack.pop()
                    opened[t] -= 1
                    if t == tag:
                        break
            own = region
    add(page[at:])
    close()
    return blocks


def main_text(page: str | None, tree: decision_tree.Node) -> str:
    """The blocks that ``tree`` takes for main text, joined by line breaks; empty for null, empty or text-free pages."""
    blocks = text_blocks(page or "")
    around = [(0, 0.0), *[(n, d) for *_, n, d in blocks], (0, 0.0)]
    return "\n".join(text for i, (text, region, words, density) in enumerate(blocks)
                     if decision_tree.predict(tree, (region, words, density, *around[i], *around[i + 2])))


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` without its HTML, and with the main text in ``text_col`` (a column of that name is replaced)."""
    tree = decision_tree.fit(LABELLED_BLOCKS)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda page: main_text(page, tree))

    return pages.withColumn(text_col, extract(html_col)).drop(*{html_col} - {text_col})


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every crawled page and its length in code points."""
    pages = read_text_table(spark, root, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

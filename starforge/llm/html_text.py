"""The main text of web pages, from flat blocks of text that a decision tree tells apart.

A page is cut into blocks at its block-level tags. Each block is described by its number of words and
the share of them in links, by the same two figures of its neighbours, and by whether an element
around it is named as furniture (a menu, footer, advert, form or comment) or as an article, and by whether it
speaks of cookies as a notice does. The tree is grown from a small table of labelled blocks. Names are a hint only: where
they would leave a page without any text, its blocks are judged without them.
"""

from __future__ import annotations

import csv
import re
from html import unescape
from importlib import resources
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.session import table_path

#: Elements that hold raw text up to their end tag, or else to the end of the page. It is never text of the page.
RAW_END = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.IGNORECASE) for name in ("script", "style", "title", "textarea", "iframe")}
#: Elements that hold other elements, none of which is text of the page.
HIDDEN = frozenset("noscript template svg math object select button canvas audio video".split())
#: A comment, or a tag with its name and attributes.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?][^>]*>", re.DOTALL)
#: Elements inside a block; every other tag ends the block before it.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that can hold blocks and say what these are.
CONTAINERS = frozenset("address article aside body details dialog div fieldset figure footer form header li main menu nav ol section table td ul".split())
#: Tags that can't stand in a hidden element that was never closed.
ENDING = CONTAINERS | frozenset("blockquote body center dd dl dt h1 h2 h3 h4 h5 h6 hr p pre tbody tr th".split())
FURNITURE = frozenset("aside footer menu nav dialog".split())
#: How an element is marked as furniture: by a name that may only tell of the layout, or for sure.
BY_NAME, SURELY = 1, 2
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
#: Words in the class, id or role of furniture, and of what holds the article.
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disclaimer discussion disqus feedback footer form gdpr login menu modal nav navbar navigation newsletter "
    "notice notification pagination popup promo promoted reactions related replies reply responses search share sharing sidebar signup skip "
    "social sponsor sponsored subscribe subscription toolbar widget".split()
)
ARTICLE_NAMES = frozenset("article content entry main post story".split())
#: The part of a name that tells how a page is laid out or filed, such as ``has-sidebar``, and not what the element is.
LAYOUT = re.compile(r"(?:^|[_-])(?:has|no|with|without|is|not|one|two|category|tag|layout)[_-].*|.*[_-]layout$")
#: Last parts of compound names that say nothing of what an element holds: ``comment-body`` is a comment, ``share-price`` no sharing.
HOLDERS = frozenset(
    "area bar block body bottom box button buttons center container group holder icons inner item items left link links list main outer "
    "panel posts primary right row secondary section top wrap wrapper".split()
)
#: How notices about cookies put it: a block with a word of each kind.
COOKIES = re.compile(r"\bcookies?\b", re.IGNORECASE)
CONSENT = re.compile(r"\b(?:accept|agree|consent|continu\w+|experience|policy|preferences)\b", re.IGNORECASE)
COLUMNS = ("words", "links", "before_words", "before_links", "after_words", "after_links", "marked", "inside", "cookies")


class Tag(NamedTuple):
    """A tag or comment, with the raw text that follows it; ``name`` is empty where there is nothing more to know."""

    start: int
    end: int
    closing: bool
    name: str
    attributes: str


def read_tags(html: str) -> tuple[list[Tag], dict[int, int]]:
    """The page's tags in order, and for the start of each hidden element that is closed, where it ends."""
    tags: list[Tag] = []
    ends: dict[int, int] = {}
    waiting: dict[str, list[int]] = {name: [] for name in HIDDEN}
    at = 0
    while tag := MARKUP.search(html, at):
        at = tag.end()
        closing, name, attributes = bool(tag[1]), (tag[2] or "").lower(), tag[3] or ""
        drawn = name in ("svg", "math") or waiting["svg"] or waiting["math"]
        if drawn and attributes.endswith("/") and (name in RAW_END or name in HIDDEN):  # closes an element only in drawings and formulas
            name = ""
        elif name in RAW_END:
            if not closing:
                end = RAW_END[name].search(html, at)
                at = end.end() if end else len(html)
            name = ""
        elif name in HIDDEN:
            if not closing:
                if name in ("button", "select"):  # can't hold another
                    waiting[name].clear()
                waiting[name].append(tag.start())
            elif waiting[name]:
                ends[waiting[name].pop()] = at
        tags.append(Tag(tag.start(), at, closing, name, attributes))
    return tags, ends


def named(attributes: str) -> tuple[bool, bool, bool]:
    """Whether an element's class, id and role name furniture, a header, and what holds the article.

    A compound name is that of furniture if it ends so, but for parts that name any holder. Where one whole name is the
    article's, a furniture word inside another, longer name counts for nothing.
    """
    names = [LAYOUT.sub("", name) for found in NAMED.findall(attributes) for name in "".join(found).lower().split()]
    split = [re.split(r"[_-]+", name) for name in names]
    parts = [set(one) for one in split]
    article = any(part <= ARTICLE_NAMES for part in parts)
    words = set().union(*(part for part in parts if len(part) == 1 or not article))
    heads = {next((word for word in reversed(one) if word not in HOLDERS and not word.isdigit()), "") for one in split if len(one) == 1 or not article}
    return bool(heads & FURNITURE_NAMES), "header" in words, article or bool(words & ARTICLE_NAMES)


def blocks(html: str) -> list[tuple[str, int, int, bool]]:
    """The page's blocks in order: text, words in links, in furniture (0, ``BY_NAME`` or ``SURELY``), in an article.

    Tags that are never closed, or closed without having been opened, do no harm: an end tag
    closes what is open inside its element, or nothing. A hidden element that is never closed ends where
    the next block begins.

    An article or main element is no furniture for standing in an element that is merely named so,
    unless an article came before that element: then it holds comments or further reading.
    """
    found: list[tuple[str, int, int, bool]] = []
    around: list[tuple[str, int, bool]] = [("", 0, False)]
    seen = False
    parts: list[str] = []
    linked, in_link = 0, False

    def add(text: str) -> None:
        nonlocal linked
        if text:
            text = unescape(text)
            parts.append(text)
            if in_link:
                linked += len(text.split())

    def close() -> None:
        nonlocal linked, parts
        text = " ".join("".join(parts).split())
        if text:
            found.append((text, linked, around[-1][1], around[-1][2]))
        parts, linked = [], 0

    at, hidden = 0, False
    tags, ends = read_tags(html)
    for start, end, closing, name, attributes in tags:
        if start < at:
            continue
        if not hidden:
            add(html[at:start])
        at = end
        if not name:
            continue
        if name in HIDDEN:
            if start in ends:
                at = ends[start]
            elif not closing:
                hidden = True
            continue
        if name in ENDING:
            hidden = False
        if name in INLINE:
            if name == "a":
                in_link = not closing
            elif name == "br":
                parts.append(" ")
            continue
        if hidden:
            continue
        close()
        if name not in CONTAINERS:
            continue
        in_link = in_link and not closing
        if closing:
            seen = seen or name == "main"
            for depth in range(len(around) - 1, 0, -1):
                if around[depth][0] == name:
                    del around[depth:]
                    break
        else:
            _, marked, inside = around[-1]
            if name != "body":
                furniture, header, article = named(attributes)
                holder = name in ("article", "main")
                inside = inside or holder or article
                if holder and marked == BY_NAME:
                    marked = 0
                if name in FURNITURE or (name == "header" and not inside):
                    marked = SURELY
                elif name != "main" and (name == "form" or furniture or (header and not inside)):
                    marked = max(marked, SURELY if seen else BY_NAME)
                seen = seen or name == "article"
            around.append((name, marked, inside))
    if not hidden:
        add(html[at:])
    close()
    return found


def features(found: list[tuple[str, int, int, bool]], least: int = BY_NAME) -> np.ndarray:
    """One row of ``COLUMNS`` for each block, marked if it is in furniture to the ``least`` degree."""
    words = np.array([block[0].count(" ") + 1 for block in found], dtype=float)
    links = np.array([block[1] for block in found]) / words
    sides = [np.concatenate([[0.0], x, [0.0]]) for x in (words, links)]
    return np.column_stack([
        words, links, sides[0][:-2], sides[1][:-2], sides[0][2:], sides[1][2:], [block[2] >= least for block in found], [block[3] for block in found],
        [bool(COOKIES.search(block[0]) and CONSENT.search(block[0])) for block in found],
    ])


def grow(rows: np.ndarray, labels: np.ndarray) -> tuple | float:
    """A decision tree: at each step the split that leaves the purest halves by Gini's measure.

    A node is ``(column, limit, tree up to the limit, tree above it)``; a leaf is the share of label 1.
    """
    share = float(labels.mean())
    best = (len(labels) * share * (1 - share) - 1e-9, 0, 0.0)
    for column in range(rows.shape[1]):
        values = np.unique(rows[:, column])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, column] <= limit
            rest = sum(part.sum() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            best = min(best, (float(rest), column, float(limit)))
    rest, column, limit = best
    if not best[2]:
        return share
    low = rows[:, column] <= limit
    return column, limit, grow(rows[low], labels[low]), grow(rows[~low], labels[~low])


def labelled_blocks() -> tuple[np.ndarray, np.ndarray]:
    """The table of labelled blocks that the tree is grown from: features, and 1 for main text."""
    with resources.files("starforge.llm").joinpath("html_blocks.csv").open() as file:
        rows = list(csv.DictReader(file))
    return np.array([[float(row[name]) for name in COLUMNS] for row in rows]), np.array([int(row["text"]) for row in rows], dtype=float)


def classify(tree: tuple | float, rows: np.ndarray) -> np.ndarray:
    """True for each row that the tree takes for main text."""
    if isinstance(tree, float):
        return np.full(len(rows), tree >= 0.5)
    column, limit, low, high = tree
    below = rows[:, column] <= limit
    found = np.empty(len(rows), dtype=bool)
    found[below], found[~below] = classify(low, rows[below]), classify(high, rows[~below])
    return found


def main_text(html: str | None, tree: tuple | float) -> str:
    """The page's main text: its blocks with an empty line between them, character references decoded."""
    found = blocks(html or "")
    if not found:
        return ""
    keep = classify(tree, features(found))
    if not keep.any():
        keep = classify(tree, features(found, SURELY))
    return "\n\n".join(block[0] for block, kept in zip(found, keep, strict=True) if kept)


def text_of(html: Column) -> Column:
    """The main text of each page; empty for a page that is NULL or has none."""
    tree = grow(*labelled_blocks())

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py(), tree) for page in pages], pa.string())

    return extract(html)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (its code points) of every row of ``pages``.

    Needs ``page_id``, ``url`` and ``html``; other columns are ignored. Nothing is cut or left out of a
    kept block, however long, and repeated rows give repeated results.
    """
    found = pages.select("page_id", "url", text_of(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def run_extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of the pages table."""
    return extract_pages(spark.read.parquet(table_path(folder, "pages")))

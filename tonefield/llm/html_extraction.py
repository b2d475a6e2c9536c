"""Main text of web pages by tag-path ratios.

The text blocks of a page are grouped by their path of tags from the root.  Paths
that hold the article carry long blocks with much punctuation; menus and notices do
not.  Both ratios are smoothed over neighbouring blocks, multiplied and compared with a
threshold, and the element around the chosen paths gives the text.

The same ratios judge elements whose class or id merely contains a word like *sidebar*:
a section ``related-work`` with long sentences belongs to the article, a list
``related-links`` doesn't.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-z][^\s/>]*+)([^>]*)>""",
                 re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.I)
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")

# Elements whose content is not markup, or never text of the page.
RAW = {"script", "style", "noscript", "template", "iframe", "title", "textarea", "svg", "object"}
# Elements that stand in a line of text and don't end its block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements around the article, by tag, and by words of their class, id or role.
ASIDE_TAGS = {"head", "nav", "header", "footer", "aside", "form", "menu", "dialog", "select", "button"}
ASIDE_NAMES = {"ad", "ads", "advert", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment",
               "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "dialog", "disqus", "footer",
               "header", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
               "overlay", "pagination", "popup", "promo", "promoted", "related", "replies", "search", "share", "sharing",
               "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
# Of these names, a part of a longer name says enough: readers' words look like an article's.
CERTAIN_NAMES = {"ad", "ads", "advert", "advertisement", "comment", "comments", "consent", "cookie", "cookies", "disqus",
                 "replies", "sponsored"}
ARTICLE_TAGS = {"article", "main"}
# A new element of the first kind ends an open one of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
# Paths that reach this share of the best path's score hold the article.
THRESHOLD = 0.25
# An element that a part of its name puts apart is so with less than this share of the rest's ratios.
APART_BELOW = 0.5


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str
    in_article: bool
    named: tuple[int, ...]  # open elements that their names put apart


def extracted_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``.

    Blocks of the article are joined by a line feed, with white space inside a block as
    one space and character references decoded.  A null or empty page, or one without
    an article, has the empty text.  Repeated rows each give a row; other columns are
    ignored.
    """
    rows = pages.select(pages[id_col].cast("long").alias("page_id"), pages[url_col].cast("string").alias("url"),
                        F.coalesce(pages[html_col].cast("string"), F.lit("")).alias("html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch["html"]]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def main_text(page: str) -> str:
    """The article of one page, or the empty text."""
    found = _without_asides(*text_blocks(page))
    if any(block.in_article for block in found):
        found = [block for block in found if block.in_article]
    if not found:
        return ""
    paths, texts = [block.path for block in found], [block.text for block in found]
    best = _content_paths(paths, texts)
    around = [path[:-1] for path in best]
    root = tuple(a[0] for a in takewhile(lambda level: len(set(level)) == 1, zip(*around)))
    inside = len(root) > 2 or len(set(around)) == 1  # deeper than html and body
    return "\n".join(text for path, text in zip(paths, texts)
                     if (path[:len(root)] == root if inside else path in best or path[:-1] in around))


def _without_asides(blocks: list[Block], certain: list[bool]) -> list[Block]:
    """The blocks outside elements that their names put apart: surely, or where the text
    is much shorter and less punctuated than the rest of the page."""
    plain, inside, inside_plain = np.zeros(3), np.zeros((len(certain), 3)), np.zeros((len(certain), 3))
    for block in blocks:
        sums = np.array([1, len(block.text), len(PUNCTUATION.findall(block.text)) + 0.5])
        is_plain = not any(certain[i] for i in block.named)
        plain += sums * is_plain
        for i in block.named:
            inside[i] += sums
            inside_plain[i] += sums * is_plain

    def ratio(sums: np.ndarray) -> float:
        return (sums[1] * sums[2]) ** 0.5 / sums[0]
    apart = set()
    for i, sure in enumerate(certain):
        rest = plain - inside_plain[i]
        if inside[i][0] and (sure or rest[0] >= 1 and ratio(inside[i]) < APART_BELOW * ratio(rest)):
            apart.add(i)
    return [block for block in blocks if apart.isdisjoint(block.named)]


def _content_paths(paths: list[tuple[str, ...]], texts: list[str]) -> set:
    """Paths whose smoothed ratios of text and punctuation, multiplied, pass the threshold."""
    length, marks, blocks = defaultdict(int), defaultdict(int), defaultdict(int)
    for path, text in zip(paths, texts):
        length[path] += len(text)
        marks[path] += len(PUNCTUATION.findall(text))
        blocks[path] += 1
    ratios = np.array([[length[p] / blocks[p], (marks[p] + 0.5) / blocks[p]] for p in paths])
    padded = np.pad(ratios, ((1, 1), (0, 0)), "edge")
    smooth = 0.25 * padded[:-2] + 0.5 * padded[1:-1] + 0.25 * padded[2:]
    score = smooth.prod(axis=1) ** 0.5
    return {path for path, value in zip(paths, score) if value >= THRESHOLD * score.max()}


def text_blocks(page: str) -> tuple[list[Block], list[bool]]:
    """The blocks outside menus and the like, in page order, and for each element that its
    names put apart, whether they do so surely."""
    found, words, open_tags, certain, at, end = [], [], [], [], 0, len(page)
    aside = article = 0  # open elements of these kinds

    def flush() -> None:
        text = " ".join("".join(words).split())
        words.clear()
        if text and not aside:
            found.append(Block(tuple(tag[0] for tag in open_tags), text, article > 0,
                               tuple(tag[3] for tag in open_tags if tag[3] is not None)))

    def close(count: int) -> None:
        nonlocal aside, article
        for _ in range(count):
            _, was_aside, was_article, _ = open_tags.pop()
            aside, article = aside - was_aside, article - was_article

    while at < end:
        tag = TAG.search(page, at)
        words.append(html.unescape(page[at:tag.start() if tag else end]))
        if not tag:
            break
        at = tag.end()
        closing, name, rest = tag.group(1, 2, 3) if tag.group(2) else tag.group(4, 5, 6)
        if not name:
            continue
        name = name.lower()
        if name in RAW and not closing:
            stop = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
            at = stop.end() if stop else end
        elif name == "br":
            words.append(" ")
        elif name in INLINE or name in EMPTY - {"hr"}:
            continue
        elif closing:
            flush()
            depth = next((i for i, (other, *_) in enumerate(reversed(open_tags), 1) if other.partition(".")[0] == name), 0)
            close(depth)
        else:
            flush()
            ends = ENDS.get(name, set())
            while open_tags and (open_tags[-1][0] == "p" or open_tags[-1][0].partition(".")[0] in ends):
                close(1)
            if name == "hr":
                continue
            names = [n.strip("\"'").lower() for n in NAMES.findall(rest)]
            apart = name in ASIDE_TAGS and not (name == "header" and article)
            named = None
            if name not in ARTICLE_TAGS | {"html", "body"}:
                apart = apart or HIDDEN.search(rest) is not None
                whole, parts = set(" ".join(names).split()), set(re.split(r"[\s_-]+", " ".join(names)))
                if not ASIDE_NAMES.isdisjoint(parts):
                    named = len(certain)
                    certain.append(not (ASIDE_NAMES.isdisjoint(whole) and CERTAIN_NAMES.isdisjoint(parts)))
            label = f"{name}.{names[0]}" if names and name != "p" else name
            open_tags.append((label, apart, name in ARTICLE_TAGS, named))
            aside, article = aside + apart, article + (name in ARTICLE_TAGS)
    flush()
    return found, certain

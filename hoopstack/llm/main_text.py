"""Main text of web pages, from boosted trees over the elements of the page.

Each block element is described by its tag, the words of its attributes, its
depth, how dense its text and links are and how it compares with its siblings.
Boosted trees give the odds that it belongs to the main text. Decoding picks
the likeliest set of elements in which no kept element has a dropped ancestor.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopstack.llm.page_layouts import DROP, KEEP, layouts
from hoopstack.llm.storage import share_package, slices

# Where markup begins: a tag, a comment or a declaration.
MARKUP = re.compile(r"<(?=/?[a-zA-Z]|[!?])")
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*'|["'])*+)>""",
    re.DOTALL,
)
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark nobr q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base col embed hr link meta param source track".split())
WITHOUT_TEXT = frozenset("script style title textarea noscript template iframe svg select button object".split())
# A slash that closes an element at once: not the end of an unquoted value. HTML's own elements ignore it.
CLOSED = re.compile(r"""(?:^|[\s"'])/$""")
# Elements that end an open element of these kinds when they start.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
TAGS = (
    ("article", "main"), ("nav", "menu"), ("header",), ("footer",), ("aside",), ("form", "fieldset"), ("p",),
    ("h1", "h2", "h3", "h4", "h5", "h6"), ("li", "dt", "dd"), ("ul", "ol", "dl"), ("div", "section"), ("html", "body"),
    ("table", "tbody", "tr", "td", "th"),
)
# Words of class, id and role attributes, by what they tell of an element.
ATTRIBUTE_WORDS = (
    frozenset("article content entry main body story text post".split()),
    frozenset("ad ads advert advertisement banner promo sponsor sponsored".split()),
    frozenset("nav navigation menu breadcrumb breadcrumbs header footer masthead".split()),
    frozenset("sidebar aside widget related recommended share social".split()),
    frozenset("comment comments reply replies discussion respond".split()),
    frozenset("cookie notice consent popup modal newsletter subscribe signup login search form".split()),
)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
WORD = re.compile(r"[a-z]+")


@dataclass
class Page:
    """Block elements in page order, each after its parent, and the text blocks."""

    tags: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [-1])
    attributes: list[str] = field(default_factory=lambda: [""])
    links: list[int] = field(default_factory=lambda: [0])
    blocks: list[tuple[int, str]] = field(default_factory=list)


def read_page(html: str) -> Page:
    """The elements and text blocks of a page, with unclosed elements closed as browsers do."""
    page, open_elements, text = Page(), [0], []
    open_tags: Counter[str] = Counter()
    at, in_link = 0, False

    def add(part: str) -> None:
        if part:
            part = unescape(part) if "&" in part else part
            text.append(part)
            if in_link:
                page.links[open_elements[-1]] += len(part)

    def close_from(place: int) -> None:
        open_tags.subtract(page.tags[element] for element in open_elements[place:])
        del open_elements[place:]

    def finish_block() -> None:
        if text:
            block = " ".join("".join(text).split())
            text.clear()
            if block:
                page.blocks.append((open_elements[-1], block))

    while start := MARKUP.search(html, at):
        add(html[at : start.start()])
        match = TOKEN.match(html, start.start())
        if not match:  # never closed, so the rest of the page is part of it
            at = len(html)
            break
        at = match.end()
        if not match["tag"]:
            continue
        tag = match["tag"].lower()
        if tag in INLINE:
            in_link = not match["end"] if tag == "a" else in_link
            continue
        if tag == "br":
            text.append(" ")
            continue
        if tag in WITHOUT_TEXT:
            if not match["end"] and not (tag == "svg" and CLOSED.search(match["attributes"])):
                end = re.compile(f"</{re.escape(tag)}", re.IGNORECASE).search(html, at)
                at = end.start() if end else len(html)
            continue
        finish_block()
        in_link = False
        if match["end"]:
            if open_tags[tag] > 0:
                place = len(open_elements) - 1
                while page.tags[open_elements[place]] != tag:
                    place -= 1
                close_from(place)
            continue
        if tag in EMPTY:
            continue
        if page.tags[open_elements[-1]] == "p":
            close_from(-1)
        while page.tags[open_elements[-1]] in ENDS.get(tag, ()):
            close_from(-1)
        page.tags.append(tag)
        page.parents.append(open_elements[-1])
        page.attributes.append(match["attributes"])
        page.links.append(0)
        open_elements.append(len(page.tags) - 1)
        open_tags[tag] += 1
    add(html[at:])
    finish_block()
    return page


def _described(tag: str, attributes: str) -> list[float]:
    named = " ".join(NAMES.findall(attributes)).lower() if "=" in attributes else ""
    words = set(WORD.findall(named))
    return [float(tag in group) for group in TAGS] + [float(bool(words & group)) for group in ATTRIBUTE_WORDS]


def page_features(page: Page, described: dict[tuple[str, str], list[float]]) -> np.ndarray:
    """One row per element: tag and attribute words of it, its parent and all elements around it, then measures.

    The measures are depth, text length, link share, text per element below,
    children, place among siblings, and share of the siblings' and the page's text.
    """
    count = len(page.tags)
    own, links = np.zeros(count), np.array(page.links, dtype=float)
    for element, block in page.blocks:
        own[element] += len(block)
    parents = page.parents
    below, children, depth, place = np.ones(count), np.zeros(count), np.zeros(count), np.zeros(count)
    for i in range(1, count):
        depth[i] = depth[parents[i]] + 1
        place[i] = children[parents[i]]
        children[parents[i]] += 1
    text = own.copy()
    for i in range(count - 1, 0, -1):
        text[parents[i]] += text[i]
        links[parents[i]] += links[i]
        below[parents[i]] += below[i]
    above = np.maximum(parents, 0)
    siblings = np.maximum(children[above], 1)
    known = []
    for tag, attributes in zip(page.tags, page.attributes, strict=True):
        key = (tag, attributes)
        if key not in described:
            if len(described) > 50_000:
                described.clear()
            described[key] = _described(tag, attributes)
        known.append(described[key])
    kinds = np.array(known)
    measures = np.column_stack([
        np.minimum(depth, 20), np.log1p(text), links / np.maximum(text, 1), np.log1p(text / below), np.log1p(children),
        place / siblings, text / np.maximum(text[above], 1), text / max(text[0], 1),
    ])
    around = np.zeros_like(kinds)
    for i in range(1, count):
        np.maximum(kinds[parents[i]], around[parents[i]], out=around[i])
    return np.hstack([kinds, kinds[above], around, measures])


@dataclass
class BoostedTrees:
    """Trees of fixed depth: the feature and limit of every inner node and the leaf values."""

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total, all_rows = np.zeros(len(rows)), np.arange(len(rows))
        for feature, limit, leaf in zip(self.features, self.limits, self.leaves, strict=True):
            node = np.zeros(len(rows), dtype=int)
            while node[0] < len(feature) if len(rows) else False:
                node = 2 * node + 1 + (rows[all_rows, feature[node]] > limit[node])
            total += leaf[node - len(feature)]
        return total


def boost(rows: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3) -> BoostedTrees:
    """Newton boosting on the log loss, with splits at up to 32 quantiles of each feature."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 33)[:-1])) for column in rows.T]
    binned = np.column_stack([np.searchsorted(cut, column, side="left") for cut, column in zip(cuts, rows.T, strict=True)])
    inner, odds = 2**depth - 1, np.zeros(len(rows))
    features, limits, leaves = np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), dtype=int)
        for place in range(inner):
            here = np.flatnonzero(node == place)
            best, total, weight = 1e-6, slope[here].sum(), curve[here].sum()
            for feature, cut in enumerate(cuts):
                sums = np.bincount(binned[here, feature], slope[here], len(cut) + 1).cumsum()[:-1]
                weights = np.bincount(binned[here, feature], curve[here], len(cut) + 1).cumsum()[:-1]
                gain = sums**2 / (weights + 1) + (total - sums) ** 2 / (weight - weights + 1) - total**2 / (weight + 1)
                if len(gain) and gain.max() > best:
                    best = gain.max()
                    features[tree, place], limits[tree, place] = feature, cut[gain.argmax()]
            node[here] = 2 * place + 1 + (rows[here, features[tree, place]] > limits[tree, place])
        leaf = node - inner
        sums = np.bincount(leaf, slope, inner + 1)
        leaves[tree] = rate * sums / (np.bincount(leaf, curve, inner + 1) + 1)
        odds += leaves[tree][leaf]
    return BoostedTrees(features, limits, leaves)


def kept_elements(parents: list[int], log_odds: np.ndarray) -> list[bool]:
    """The likeliest choice in which every kept element's ancestors are kept.

    Relative to dropping everything, keeping an element gains its log odds and
    what is best for its children.
    """
    gain = log_odds.tolist()
    for i in range(len(parents) - 1, 0, -1):
        if gain[i] > 0:
            gain[parents[i]] += gain[i]
    kept = [True] * len(parents)
    for i in range(1, len(parents)):
        kept[i] = kept[parents[i]] and gain[i] > 0
    return kept


def fit_extractor(pages: int = 800) -> BoostedTrees:
    """Trees trained on ``pages`` generated layouts, the same ones every time."""
    rows, labels, described = [], [], {}
    for html in layouts(pages):
        page = read_page(html)
        rows.append(page_features(page, described)[1:])
        labels += [KEEP in attributes and DROP not in attributes for attributes in page.attributes[1:]]
    return boost(np.concatenate(rows), np.array(labels, dtype=float))


def extract(htmls: list[str], trees: BoostedTrees, described: dict) -> list[str]:
    """Main text of each page: its blocks in page order, an empty line between them."""
    pages = [read_page(html) for html in htmls]
    if not pages:
        return []
    odds = trees.log_odds(np.concatenate([page_features(page, described) for page in pages]))
    texts, at = [], 0
    for page in pages:
        kept = kept_elements(page.parents, odds[at : at + len(page.tags)])
        at += len(page.tags)
        texts.append("\n\n".join(block for element, block in page.blocks if kept[element]))
    return texts


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages`` (with ``html``).

    A null or empty page, or one without main text, gives an empty text. Text
    outside any element is kept. Repeated rows each get a row; other columns
    are ignored.
    """
    share_package(pages.sparkSession)
    trees = pages.sparkSession.sparkContext.broadcast(fit_extractor())

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        described: dict = {}
        for htmls in slices(batches):
            yield pd.Series(extract([html or "" for html in htmls], trees.value, described), dtype=object)

    return pages.select("page_id", "url", extracted("html").alias("text"))

"""Main text of web pages by gradient-boosted trees over the page's element tree.

Every block element is described by its subtree (text, links, marks, tags), its
attribute words, its depth and its siblings. Boosted trees give each element the
log odds of leading to main text. Decoding keeps the set of elements with the
largest total odds in which every kept element's parent is kept too, so no
menu inside an article survives and no paragraph of a dropped sidebar comes back.

The trees learn from pages that mark their article by tag. Half of these pages
have their names hidden, so pages without telling names are judged by their text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                    "small span strike strong sub sup time tt u var wbr").split())
UNSEEN = frozenset("head script style template noscript title svg iframe object canvas".split())
# What can stand in a head; anything else ends it, as </head> may be left out.
HEAD_TAGS = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())

# Words in tag names, classes, ids and roles that name what surrounds an article, and an article itself.
AROUND = frozenset((
    "ad ads advert advertisement aside banner breadcrumb button comment comments consent cookie cookies dialog "
    "disclaimer footer form header login menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related reply search select share sidebar social sponsor sponsored subscribe textarea toolbar widget").split())
INSIDE = frozenset("article content entry main post story text".split())
ARTICLE_TAGS = frozenset(("article", "main"))
OUTSIDE_TAGS = frozenset("aside button footer form nav select textarea".split())

FEATURES = 12


class _Page(HTMLParser):
    """Block elements of a page with their texts; unclosed and stray tags are repaired as browsers do."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.tags, self.words = [-1], ["page"], [frozenset()]
        self.open = [("page", 0)]
        self.texts: list[tuple[int, int, str, bool]] = []  # element, block, text, within a link
        self.block = self.unseen = self.links = 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if self.open[-1][0] == "head" and tag not in HEAD_TAGS or tag == "body":
            self.handle_endtag("head")
        if tag in VOID:
            self.block += tag == "hr"
            if tag == "br":
                self.handle_data(" ")
            return
        if tag in UNSEEN:
            self.unseen += 1
        if tag in INLINE:
            self.links += tag == "a"
            self.open.append((tag, self.open[-1][1]))
            return
        if any(name == "p" for name, _ in self.open[-8:]):  # a block ends an open paragraph
            self._end("p")
        if tag in ("li", "tr", "td", "th", "dt", "dd", "option") and self.open[-1][0] == tag:
            self._end(tag)
        self.block += 1
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        self.parent.append(self.open[-1][1])
        self.tags.append(tag)
        self.words.append(frozenset(re.findall("[a-z]+", names.lower())) | {tag})
        self.open.append((tag, len(self.tags) - 1))

    def handle_endtag(self, tag):
        if any(name == tag for name, _ in self.open[1:]):
            self._end(tag)

    def _end(self, tag):
        while True:
            name, _ = self.open.pop()
            self.unseen -= name in UNSEEN
            self.links -= name == "a"
            self.block += name not in INLINE
            if name == tag:
                return

    def handle_data(self, data):
        if self.open[-1][0] == "head" and not data.isspace():
            self._end("head")
        if not self.unseen and not data.isspace():
            self.texts.append((self.open[-1][1], self.block, data, self.links > 0))
        elif not self.unseen and self.texts and self.texts[-1][1] == self.block:
            self.texts.append((self.open[-1][1], self.block, " ", False))


def _features(page: _Page) -> np.ndarray:
    n = len(page.tags)
    parent = np.array(page.parent)
    size, linked, marks, tags = np.zeros(n), np.zeros(n), np.zeros(n), np.ones(n)
    for element, _, text, link in page.texts:
        size[element] += len(text)
        linked[element] += len(text) * link
        marks[element] += text.count(".") + text.count(",")
    depth = np.zeros(n)
    around, inside = (np.array([float(len(w & names)) for w in page.words]) for names in (AROUND, INSIDE))
    for e in range(1, n):  # what names an element also names what it holds
        depth[e] = depth[parent[e]] + 1
        around[e] += around[parent[e]]
        inside[e] = 0 if around[e] else inside[e] + inside[parent[e]]
    for e in range(n - 1, 0, -1):  # children come after their parents
        for total in (size, linked, marks, tags):
            total[parent[e]] += total[e]
    siblings = np.bincount(parent[1:], minlength=n)[parent] if n > 1 else np.zeros(n)
    place, alike = np.zeros(n), np.zeros(n)
    seen: dict = {}
    for e in range(1, n):
        place[e] = seen[parent[e]] = seen.get(parent[e], 0) + 1
        seen[parent[e], page.tags[e]] = seen.get((parent[e], page.tags[e]), 0) + 1
    for e in range(1, n):
        alike[e] = seen[parent[e], page.tags[e]]
    return np.stack([
        np.log1p(size), linked / np.maximum(size, 1), np.log1p(size / tags), marks / np.maximum(size, 1), np.log(tags),
        depth, place / np.maximum(siblings, 1), np.log1p(siblings), alike / np.maximum(siblings, 1),
        size / max(size[0], 1), around, inside], axis=1)


def _marked(page: _Page) -> np.ndarray | None:
    """Whether each element leads to text that the page itself marks as its article; None without such marks."""
    inside, outside = np.zeros(len(page.tags), bool), np.zeros(len(page.tags), bool)
    for e, tag in enumerate(page.tags):
        inside[e] = tag in ARTICLE_TAGS or e > 0 and inside[page.parent[e]]
        outside[e] = tag in OUTSIDE_TAGS or e > 0 and outside[page.parent[e]]
    if not inside.any():
        return None
    leads = np.zeros(len(page.tags), bool)
    for element, _, _, _ in page.texts:
        leads[element] |= inside[element] and not outside[element]
    for e in range(len(leads) - 1, 0, -1):
        leads[page.parent[e]] |= leads[e]
    return leads


@dataclass(frozen=True)
class PageModel:
    """Boosted trees as arrays, one row per tree; a leaf has feature -1 and its value as threshold."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    weights: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total = np.zeros(len(x))
        rows = np.arange(len(x))
        for feature, threshold, left, right, weight in zip(
                self.feature, self.threshold, self.left, self.right, self.weights):
            at = np.zeros(len(x), np.int64)
            while (feature[at] >= 0).any():
                inner = feature[at] >= 0
                lower = x[rows, np.maximum(feature[at], 0)] <= threshold[at]
                at = np.where(inner, np.where(lower, left[at], right[at]), at)
            total += weight * threshold[at]
        return 2 * total


def _learning_rows(batches):
    for batch in batches:
        labels, rows = [], []
        for number, html in enumerate(batch.column(0)):
            page = _Page(html.as_py() or "")
            leads = _marked(page)
            if leads is None:
                continue
            x = _features(page)
            if number % 2:
                x[:, -2:] = 0
            labels.append(leads.astype(float))
            rows.append(x)
        if rows:
            x = np.concatenate(rows)
            yield pa.record_batch({
                "label": pa.array(np.concatenate(labels)),
                "x": pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * FEATURES, pa.int32()), pa.array(x.ravel()))})


def fit_pages(pages: DataFrame, html_col: str = "html", most_pages: int = 1000, trees: int = 8) -> PageModel | None:
    """Learn from about ``most_pages`` pages, chosen by a hash, that mark their article; None if there are none."""
    share = min(1.0, most_pages / max(pages.count(), 1))
    sample = pages.where(F.pmod(F.xxhash64(html_col), F.lit(1_000_000)) < int(share * 1_000_000)).select(html_col)
    rows = sample.mapInArrow(_learning_rows, "label double, x array<double>").select(
        "label", array_to_vector("x").alias("features")).cache()
    try:
        if rows.select("label").distinct().count() < 2:
            return None
        model = GBTClassifier(maxIter=trees, maxDepth=4, seed=1, stepSize=0.3).fit(rows)
    finally:
        rows.unpersist()
    tables = []
    for tree in model.trees:
        table: list[list[float]] = []

        def add(node, table=table):
            at = len(table)
            if node.subtreeDepth() == 0:
                table.append([-1, node.prediction(), 0, 0])
            else:
                table.append([node.split().featureIndex(), node.split().threshold(), 0, 0])
                table[at][2] = add(node.leftChild())
                table[at][3] = add(node.rightChild())
            return at

        add(tree._call_java("rootNode"))
        tables.append(table)
    longest = max(map(len, tables))
    array = np.array([t + [[-1, 0, 0, 0]] * (longest - len(t)) for t in tables], dtype=float)
    return PageModel(array[:, :, 0].astype(int), array[:, :, 1], array[:, :, 2].astype(int),
                     array[:, :, 3].astype(int), np.array(model.treeWeights))


def _kept_elements(parent: list[int], odds: np.ndarray) -> np.ndarray:
    """The elements with the largest total odds such that each one's parent is kept."""
    gain = odds.copy()
    for e in range(len(gain) - 1, 0, -1):
        gain[parent[e]] += max(gain[e], 0)
    kept = gain > 0
    for e in range(1, len(kept)):
        kept[e] &= kept[parent[e]]
    return kept


def main_text(html: str, model: PageModel | None) -> str:
    """The main text of one page, a line for each block; without a model, all that no name excludes."""
    page = _Page(html)
    x = _features(page)
    odds = model.log_odds(x) if model else np.where(x[:, -2] > 0, -1e6, 1.0)
    kept = _kept_elements(page.parent, odds)
    blocks: dict[int, list[str]] = {}
    for element, block, text, _ in page.texts:
        if kept[element]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_text(pages: DataFrame, model: PageModel | None, html_col: str = "html", into: str = "text") -> DataFrame:
    """Add column ``into`` with the main text of every page, from its whole source.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by line feeds in page order. A null or empty
    page gives an empty text. Other columns stay; an earlier ``into`` is replaced.
    """
    rest = [F.col(f"`{c}`") for c in pages.columns if c != into]
    source = pages.select(F.struct(*rest).alias("row"), F.col(html_col).alias("html"))

    def run(batches):
        for batch in batches:
            texts = [main_text(html.as_py() or "", model) for html in batch.column(1)]
            yield pa.record_batch({"row": batch.column(0), "text": pa.array(texts, pa.string())})

    kind = source.schema["row"].dataType.simpleString()
    return source.mapInArrow(run, f"row {kind}, text string").select("row.*", F.col("text").alias(into))

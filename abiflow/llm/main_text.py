"""Extract a web page's main text with a graphical model on the tree of its elements."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abiflow.llm.labelled_pages import labelled_pages
from abiflow.session import ship_package, table

#: Labelled pages that the model is learned from.
TRAINING_PAGES = 600

_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_TEXT_BLOCKS = set("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption td th label".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_UNSEEN = {"script", "style", "noscript", "template", "head", "title", "textarea", "select", "button", "svg", "iframe", "object"}
#: Elements that can stand in a head; any other ends it, as text does.
_IN_HEAD = {"html", "base", "basefont", "bgsound", "link", "meta", "title", "style", "script", "noscript", "noframes", "template"}
#: Elements that end where one of these begins.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
_PARTS = re.compile(r"[a-z]+|[A-Z][a-z]*")
_SIZES = np.array([1, 20, 60, 150, 400])


class Page(HTMLParser):
    """The elements of a page, parents first, and its text in blocks."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.depth, self.tag, self.named = [-1], [0], ["html"], [()]
        self._label: dict[int, str] = {}
        self.text: list[tuple[int, int, str]] = []  # element, block, text
        self._open, self._block, self._unseen = [0], 0, 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            return self.handle_data(" ")
        if tag == "body" or tag not in _IN_HEAD and self.tag[self._open[-1]] == "head":
            self.handle_endtag("head")
        if tag not in _INLINE:
            self._block += 1
            for at in range(len(self._open) - 1, 0, -1):
                above = self.tag[self._open[at]]
                if above == "p" or tag in _ENDED_BY.get(above, ()):
                    self._end(at)
                    break
                if above not in _INLINE:
                    break
        if tag in _VOID or tag in ("html", "body"):
            return
        above = self._open[-1]
        given = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "data-main")}
        if "data-main" in given:
            self._label[len(self.tag)] = given.pop("data-main")
        self._open.append(len(self.tag))
        self.parent.append(above)
        self.depth.append(self.depth[above] + 1)
        self.tag.append(tag)
        self.named.append(tuple({x.lower() for v in given.values() for x in _PARTS.findall(v)}))
        self._unseen += tag in _UNSEEN

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self._block += 1
        for at in range(len(self._open) - 1, 0, -1):
            above = self.tag[self._open[at]]
            if above == tag:
                return self._end(at)
            if tag in _INLINE and above not in _INLINE:
                return

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers aren't needed."""
        return j

    def _end(self, at: int) -> None:
        self._unseen -= sum(self.tag[i] in _UNSEEN for i in self._open[at:])
        del self._open[at:]

    def handle_data(self, data: str) -> None:
        if self.tag[self._open[-1]] == "head" and data.strip():
            self.handle_endtag("head")
        if not self._unseen:
            self.text.append((self._open[-1], self._block, data))

    @property
    def main(self) -> list[int]:
        """Whether each element is main, by the labels of a page to learn from."""
        main = [0]
        for i in range(1, len(self.tag)):
            main.append(int(self._label.get(i, main[self.parent[i]])))
        return main

    def features(self) -> list[list[str]]:
        """What the model sees of each element: names, size, links and punctuation."""
        size, linked, stops = ([0] * len(self.tag) for _ in range(3))
        for element, _, text in self.text:
            size[element] += len(text.strip())
            stops[element] += text.count(". ") + text.rstrip().endswith((".", "!", "?"))
        for i in range(len(self.tag) - 1, 0, -1):
            if self.tag[i] == "a":
                linked[i] = size[i]
            for held in (size, linked, stops):
                held[self.parent[i]] += held[i]
        bucket = np.searchsorted(_SIZES, size, "right")
        return [
            [f"<{tag}>", f"size {bucket[i]}", f"links {4 * linked[i] // max(size[i], 1)}", f"stops {min(stops[i], 3)}", *named]
            for i, (tag, named) in enumerate(zip(self.tag, self.named))
        ]

    def joined(self, main: np.ndarray) -> str:
        """The text of the elements that are `main`, a line for each block."""
        blocks: dict[int, list[str]] = {}
        for element, block, text in self.text:
            if main[element]:
                blocks.setdefault(block, []).append(text)
        lines = (" ".join("".join(parts).split()) for parts in blocks.values())
        return "\n".join(line for line in lines if line)


@dataclass
class Forest:
    """The trees of many pages in one set of arrays."""

    parent: np.ndarray
    levels: list[np.ndarray]
    kind: np.ndarray
    node: np.ndarray
    feature: np.ndarray
    first: np.ndarray


def forest(pages: list[Page], known: dict[str, int]) -> Forest:
    first = np.cumsum([0, *(len(p.tag) for p in pages)])
    parent = np.concatenate([np.array(p.parent) + at for p, at in zip(pages, first)])
    depth = np.concatenate([p.depth for p in pages])
    found = [[known[f] for f in names if f in known] for p in pages for names in p.features()]
    order = np.argsort(depth, kind="stable")
    levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)
    kind = np.array([1 if t in _INLINE else 2 if t in _TEXT_BLOCKS else 0 for p in pages for t in p.tag])
    return Forest(parent, levels, kind, np.repeat(np.arange(len(found)), [len(f) for f in found]), np.array([x for f in found for x in f], int), first)


@dataclass
class Model:
    """Weights of features for "main", and potentials of parent and child by kind of child (container, inline, text block)."""

    known: dict[str, int]
    weight: np.ndarray
    pair: np.ndarray = field(default_factory=lambda: np.zeros((3, 2, 2)))

    def marginals(self, trees: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each element is main, and those of each (parent, child) pair.

        Sum-product messages pass from the leaves to the roots and back.
        """
        n = len(trees.parent)
        belief = np.zeros((n, 2))
        belief[:, 1] = np.bincount(trees.node, self.weight[trees.feature], n)
        up, joint = np.zeros((n, 2)), np.zeros((n, 2, 2))
        for level in trees.levels[:0:-1]:
            message = np.logaddexp.reduce(self.pair[trees.kind[level]] + belief[level][:, None, :], axis=2)
            up[level] = message - message.max(axis=1, keepdims=True)
            np.add.at(belief, trees.parent[level], up[level])
        for level in trees.levels[1:]:
            above = belief[trees.parent[level]] - up[level]
            both = self.pair[trees.kind[level]] + above[:, :, None]
            joint[level] = both + belief[level][:, None, :]
            message = np.logaddexp.reduce(both, axis=1)
            belief[level] += message - message.max(axis=1, keepdims=True)
        joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
        return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -500, 500))), joint / joint.sum(axis=(1, 2), keepdims=True)


def learn(labelled: list[str], steps: int = 150, rate: float = 0.1, shrink: float = 0.1) -> Model:
    """Fit the potentials to pages whose main elements carry data-main, by gradient ascent."""
    pages = [Page(html) for html in labelled]
    names = sorted({f for p in pages for found in p.features() for f in found})
    model = Model({f: i for i, f in enumerate(names)}, np.zeros(len(names)))
    trees = forest(pages, model.known)
    truth = np.concatenate([p.main for p in pages])
    child = np.concatenate(trees.levels[1:])
    seen = np.zeros((3, 2, 2))
    np.add.at(seen, (trees.kind[child], truth[trees.parent[child]], truth[child]), 1)
    values = np.concatenate([model.weight, model.pair.ravel()])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        model.weight, model.pair = values[: len(names)], values[len(names) :].reshape(3, 2, 2)
        main, joint = model.marginals(trees)
        expected = np.zeros((3, 2, 2))
        np.add.at(expected, trees.kind[child], joint[child])
        slope = np.concatenate([np.bincount(trees.feature, (truth - main)[trees.node], len(names)), (seen - expected).ravel()]) - shrink * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values = values + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model


@cache
def default_model(pages: int = TRAINING_PAGES) -> Model:
    return learn(labelled_pages(pages))


def extracted(model: Model, htmls: list[str]) -> list[str]:
    """The main text of each page."""
    pages = [Page(html) for html in htmls]
    if not pages:
        return []
    trees = forest(pages, model.known)
    main = model.marginals(trees)[0] >= 0.5
    return [p.joined(main[low:]) for p, low in zip(pages, trees.first)]


def main_texts(pages: DataFrame, html: str = "html", keep: tuple[str, ...] = ("page_id", "url"), model: Model | None = None) -> DataFrame:
    """Extract the article of every page, without its menus, adverts, comments and the like.

    One row per input row: the columns `keep`, `text` and `n_chars`.  Character
    references are decoded, white space within a block becomes one space, and
    blocks are joined by line breaks in page order.  A null or empty page, or
    one without an article, has an empty text.
    """
    ship_package(pages.sparkSession)
    shared = pages.sparkSession.sparkContext.broadcast(model or default_model())
    kinds = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in keep)

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for low in range(0, len(frame), 256):
                part = frame.iloc[low : low + 256]
                yield part.drop(columns="html ").assign(text=extracted(shared.value, part["html "].tolist()))

    source = pages.select(*keep, F.coalesce(F.col(html).cast("string"), F.lit("")).alias("html "))
    return source.mapInPandas(rows, f"{kinds}, text string").withColumn("n_chars", F.char_length("text").cast("bigint"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page under `root`."""
    return main_texts(table(spark, root, "pages"))

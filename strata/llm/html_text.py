"""Main text of web pages by gradient-boosted trees over DOM nodes.

Every element below ``body`` gets features of its subtree, its attributes and
its place.  The trees give the chance that it holds article text.  Decoding
then picks the most likely set of nodes in which nothing below a dropped node
is kept and every kept node has kept ancestors.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import blocks
from strata.llm.page_layouts import page

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("script style head title noscript template iframe svg select textarea button object".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup td th time tt u var wbr input br".split())
#: Stands between blocks; the parser leaves no such character in a text.
EDGE = "\0"
#: Groups of words in tags, classes and ids; a match is a feature.
TOKENS = (
    "nav menu navbar breadcrumb breadcrumbs pagination toc",
    "header masthead topbar",
    "footer copyright colophon",
    "aside sidebar related recommended widget",
    "ad ads advert advertisement banner sponsored sponsor promo",
    "notice cookie consent popup modal alert gdpr",
    "form newsletter subscribe login search share social",
    "comment comments commentlist disqus replies reader",
    "article main content post entry story body text hentry",
)
GROUP = {word: i for i, words in enumerate(TOKENS) for word in words.split()}


@dataclass
class Node:
    tag: str
    parent: Node | None
    groups: frozenset[int] = frozenset()
    label: int | None = None
    children: list[Node | str] = field(default_factory=list)
    chars: int = 0
    linked: int = 0
    nodes: int = 1
    stops: int = 0


class Tree(HTMLParser):
    """A forgiving parser: open elements end with their parent, and a block
    ends an open paragraph.  Only made-up layouts are ``labelled``: other
    pages use ``data-label`` for texts of their own."""

    def __init__(self, html: str, labelled: bool = False):
        super().__init__(convert_charrefs=True)
        self.labelled = labelled
        self.root = self.at = Node("body", None)
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag not in INLINE:
            self.leave("p")
        if tag in ("li", "tr", "dt", "dd", "option"):
            self.leave(tag, {"ul", "ol", "table", "dl", "select"})
        if self.at.tag == "head" and tag not in HIDDEN | VOID:
            self.leave("head")
        named = dict(attrs)
        words = re.findall(r"[a-z]+", f"{tag} {named.get('class') or ''} {named.get('id') or ''} {named.get('role') or ''}".lower())
        node = Node(tag, self.at, frozenset(GROUP[w] for w in words if w in GROUP), int(named["data-label"]) if self.labelled and "data-label" in named else None)
        self.at.children.append(node)
        if tag not in VOID:
            self.at = node

    def leave(self, tag: str, within: set[str] = frozenset()) -> None:
        node = self.at
        while node.parent and node.tag != tag:
            if node.tag in within or (tag == "p" and node.tag not in INLINE):
                return
            node = node.parent
        if node.parent:
            self.at = node.parent

    def handle_endtag(self, tag: str) -> None:
        node = self.at
        while node.parent and node.tag != tag:
            node = node.parent
        if node.parent:
            self.at = node.parent

    def handle_data(self, data: str) -> None:
        self.at.children.append(data.replace(EDGE, "\N{REPLACEMENT CHARACTER}"))


def elements(root: Node) -> list[Node]:
    """All elements but hidden ones, parents first, with subtree sums."""
    out = [root]
    for node in out:
        out.extend(x for x in node.children if isinstance(x, Node) and x.tag not in HIDDEN)
    for node in reversed(out):
        own = "".join(x for x in node.children if isinstance(x, str))
        node.chars += len(own)
        node.stops += len(re.findall(r"[.,;:!?]", own))
        if node.tag == "a":
            node.linked = node.chars
        if node.parent:
            for name in ("chars", "linked", "nodes", "stops"):
                setattr(node.parent, name, getattr(node.parent, name) + getattr(node, name))
    return out


def features(nodes: list[Node]) -> np.ndarray:
    """Rows in the order of ``nodes``."""
    total, above, rows = nodes[0].chars + 1, {}, []
    place = {id(x): (i, len(n.children)) for n in nodes for i, x in enumerate(n.children)}
    for node in nodes:
        depth, inherited = above.get(id(node.parent), (0, frozenset()))
        groups = inherited | node.groups
        above[id(node)] = depth + 1, groups
        i, n = place.get(id(node), (0, 1))
        rows.append(
            [node.chars / total, np.log1p(node.chars), node.linked / (node.chars + 1), np.log1p(node.chars / node.nodes), node.stops / (node.chars + 1), depth, i / n, np.log1p(n), node.tag in INLINE]
            + [g in node.groups for g in range(len(TOKENS))]
            + [g in groups for g in range(len(TOKENS))]
        )
    return np.array(rows, float)


@dataclass
class Boosted:
    """Trees of a fixed depth: node i has the children 2i+1 and 2i+2."""

    depth: int
    splits: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    leaves: list[np.ndarray] = field(default_factory=list)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        out = np.zeros(len(x))
        for (columns, limits), leaves in zip(self.splits, self.leaves, strict=True):
            at = np.zeros(len(x), int)
            for _ in range(self.depth):
                at = 2 * at + 1 + (x[np.arange(len(x)), columns[at]] > limits[at])
            out += leaves[at - len(columns)]
        return out

    def grow(self, x: np.ndarray, cuts: list[np.ndarray], slope: np.ndarray, curve: np.ndarray, rate: float) -> None:
        """Add the tree that lowers the loss most, split by split."""
        inner = 2**self.depth - 1
        columns, limits, at = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(len(x), int)
        for node in range(inner):
            here = np.flatnonzero(at == node)
            best, g, h = 1e-6, slope[here].sum(), curve[here].sum()
            for c, options in enumerate(cuts):
                bins = np.searchsorted(options, x[here, c])
                left_g = np.cumsum(np.bincount(bins, slope[here], len(options) + 1))[:-1]
                left_h = np.cumsum(np.bincount(bins, curve[here], len(options) + 1))[:-1]
                gain = left_g**2 / (left_h + 1) + (g - left_g) ** 2 / (h - left_h + 1) - g * g / (h + 1)
                if len(gain) and gain.max() > best:
                    best, columns[node], limits[node] = gain.max(), c, options[gain.argmax()]
            at[here] = 2 * node + 1 + (x[here, columns[node]] > limits[node])
        leaf = at - inner
        self.splits.append((columns, limits))
        self.leaves.append(-rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + 1))


def boosted(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3) -> Boosted:
    model, cuts = Boosted(depth), [np.unique(np.quantile(column, np.linspace(0, 1, 24)))[:-1] for column in x.T]
    odds = np.zeros(len(x))
    for _ in range(trees):
        p = 1 / (1 + np.exp(-odds))
        model.grow(x, cuts, p - y, p * (1 - p), rate)
        odds = model.log_odds(x)
    return model


def page_model(pages: int = 500) -> Boosted:
    """Trees fitted on made-up layouts; a node's label is that of the nearest
    labelled element at or above it, and 0 wins."""
    rnd, rows, labels = random.Random(4), [], []
    for _ in range(pages):
        nodes, kept = elements(Tree(page(rnd), labelled=True).root), {}
        for node in nodes:
            above = kept.get(id(node.parent), 1)
            kept[id(node)] = above if node.label is None else min(above, node.label)
        kept = {id(n): kept[id(n)] and (n.label == 1 or _inside(n) or any(_holds(x) for x in n.children)) for n in nodes}
        rows.append(features(nodes))
        labels += [float(kept[id(n)]) for n in nodes]
    return boosted(np.vstack(rows), np.array(labels))


def _inside(node: Node | None) -> bool:
    while node:
        if node.label is not None:
            return node.label == 1
        node = node.parent
    return False


def _holds(node: Node | str) -> bool:
    return isinstance(node, Node) and (node.label == 1 or any(map(_holds, node.children)))


def decoded(nodes: list[Node], odds: np.ndarray) -> set[int]:
    """Ids of the kept nodes: a node stays if it and the best choice below it
    are likelier than dropping the whole subtree."""
    keep, drop = dict.fromkeys(map(id, nodes), 0.0), dict.fromkeys(map(id, nodes), 0.0)
    for node, x in zip(reversed(nodes), odds[::-1], strict=True):
        keep[id(node)] -= np.logaddexp(0, -x)
        drop[id(node)] -= np.logaddexp(0, x)
        if node.parent:
            keep[id(node.parent)] += max(keep[id(node)], drop[id(node)])
            drop[id(node.parent)] += drop[id(node)]
    kept = {id(nodes[0])}
    for node in nodes[1:]:
        if id(node.parent) in kept and keep[id(node)] >= drop[id(node)]:
            kept.add(id(node))
    return kept


def block_texts(root: Node, kept: set[int]) -> str:
    """Kept text: white space in a block becomes one space, blocks are
    joined by an empty line."""
    parts: list[str] = []
    todo: list[Node | str] = [root]
    while todo:
        x = todo.pop()
        if isinstance(x, str):
            parts.append(x)
        elif x.tag in ("br", "td", "th"):
            parts.append(" ")
            todo += x.children[::-1]
        elif x.tag in INLINE:
            todo += x.children[::-1] if id(x) in kept else []
        else:
            parts.append(EDGE)
            todo += [EDGE, *x.children[::-1]] if id(x) in kept else []
    found = (" ".join(block.split()) for block in "".join(parts).split(EDGE))
    return "\n\n".join(block for block in found if block)


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The article text of each page: ``page_id, url, text, n_chars``.

    A null or empty page has an empty text; so has one without an article.
    Repeated rows are treated singly, other columns are ignored.
    """
    model = page_model()

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "html"):
            trees = [elements(Tree(html or "").root) for html in block.column("html").to_pylist()]
            odds = np.split(model.log_odds(np.vstack([features(t) for t in trees])), np.cumsum([len(t) for t in trees])[:-1])
            texts = [block_texts(t[0], decoded(t, o)) for t, o in zip(trees, odds, strict=True)]
            yield pa.RecordBatch.from_arrays([block.column("page_id"), block.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    chosen = pages.select(F.col(f"`{id_col}`").alias("page_id"), F.col(f"`{url_col}`").alias("url"), F.col(f"`{html_col}`").alias("html"))
    kind = chosen.schema["page_id"].dataType.simpleString()
    return chosen.mapInArrow(extracted, f"page_id {kind}, url string, text string, n_chars long")

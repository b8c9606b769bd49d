"""Main-text extraction from HTML with a tree-structured graphical model.

A page is a tree of block elements with its text blocks as leaves. Every node is content or
boilerplate: its own features (tag, class words, links, length) give its log-odds, and a
potential on every parent-child edge ties it to its surroundings. One pass up and one down
the tree (sum-product) give exact marginals, and the text blocks that are more likely
content than not are the article.

The model is trained from pages whose markup names the article (``article``, ``main``), on
at most ``SAMPLE_PAGES`` of them. Feature weights start from a prior that states what tags
and class words usually mean, so wording that the training pages lack still counts.

Inside a block, character references are decoded and white space becomes one space; blocks
are joined by a line break in page order. Scripts, styles, comments and form controls are
never text.

Defined results: NULL, empty and textless pages give an empty text; unclosed and stray tags
are tolerated; without training pages the prior alone decides; further columns are ignored.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_PAGES = 1000

#: Elements whose text is never shown as prose.
HIDDEN = frozenset("head script style noscript template svg iframe object select button textarea canvas".split())
#: Elements that are skipped. Those of the first kind hold markup, the others end at the next closing tag of theirs, whatever is before it.
_SKIPPED = frozenset(["svg", "template"])
_RAW = {t: re.compile(rf"</{t}(?:[\s/][^>]*)?>", re.I) for t in "script style noscript iframe textarea title".split()}

#: Elements that continue the text around them.
INLINE = frozenset(
    "a abbr b bdi bdo br cite code data dfn em font i img ins kbd label mark q s samp small span strike strong sub sup"
    " time tt u var wbr input".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: An open element of the first kind ends where one of the second kind begins.
_ENDS = {
    "p": frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()),
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "option": frozenset(["option"]),
}

#: Prior log-odds of content for tags.
TAG_PRIOR = {"article": 3.0, "main": 2.0, "p": 0.5, "nav": -6.0, "footer": -6.0, "aside": -5.0, "form": -5.0, "header": -3.0, "menu": -6.0}

#: Prior log-odds of content for words in class, id and role.
WORD_PRIOR = {
    **dict.fromkeys("article content entry main post story".split(), 1.5),
    **dict.fromkeys(
        "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer"
        " header login menu modal nav navigation newsletter notice popup promo promotion related replies reply search"
        " share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split(),
        -6.0,
    ),
}
OTHER_PRIOR = {"bias": 0.5, "links": -3.0, "length": 0.0}

#: How strongly the prior holds, as a share of the training pages.
PRIOR_WEIGHT = 0.5
PRIOR = {**{f"<{t}>": w for t, w in TAG_PRIOR.items()}, **WORD_PRIOR, **OTHER_PRIOR}

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|[^<]+|<", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_SPACE = re.compile(r"\s+")


@dataclass
class Tree:
    """A page's nodes in page order, parents first. Elements have no text."""

    parent: list[int] = field(default_factory=list)
    tag: list[str] = field(default_factory=list)
    words: list[list[str]] = field(default_factory=list)
    text: list[str | None] = field(default_factory=list)
    links: list[float] = field(default_factory=list)

    def add(self, parent: int, tag: str, words: list[str], text: str | None = None, links: float = 0.0) -> int:
        for column, value in zip((self.parent, self.tag, self.words, self.text, self.links), (parent, tag, words, text, links)):
            column.append(value)
        return len(self.parent) - 1

    def features(self, i: int) -> list[tuple[str, float]]:
        found = [("bias", 1.0)]
        if self.text[i] is not None:
            return [*found, ("links", self.links[i]), ("length", math.log1p(len(self.text[i])) - 4)]
        if self.tag[i] in TAG_PRIOR:
            found.append((f"<{self.tag[i]}>", 1.0))
        return found + [(w, 1.0) for w in self.words[i]]


def parse(page: str) -> Tree:
    """The block elements and text blocks of a page."""
    tree = Tree()
    open_ = [(tree.add(-1, "html", []), "html")]
    run: list[str] = []
    linked, in_link, skip_to = 0, False, None

    def flush() -> None:
        nonlocal linked
        text = _SPACE.sub(" ", html.unescape("".join(run))).strip()
        if text and not any(t in HIDDEN for _, t in open_):
            tree.add(open_[-1][0], "#text", [], text, min(1.0, linked / len(text)))
        run.clear()
        linked = 0

    at = 0
    while at < len(page):
        m = _TOKEN.match(page, at)
        at = m.end()
        tag = (m[2] or "").lower()
        if tag in _RAW:
            if not m[1] and not m[3].endswith("/"):
                end = _RAW[tag].search(page, at)
                at = end.end() if end else len(page)
            continue
        if skip_to:
            if m[1] and tag == skip_to:
                skip_to = None
            continue
        if not tag:
            token = m[0]
            if token[0] != "<" or token == "<":
                run.append(token)
                if in_link:
                    linked += len(token)
            continue
        if tag in _SKIPPED:
            skip_to = None if m[1] or m[3].endswith("/") else tag
        elif tag in INLINE:
            if tag == "a":
                in_link = not m[1]
            elif tag == "br":
                run.append(" ")
        elif m[1]:
            if any(t == tag for _, t in open_[1:]):
                flush()
                while open_.pop()[1] != tag:
                    pass
        else:
            flush()
            in_link = False
            while len(open_) > 1 and tag in _ENDS.get(open_[-1][1], ()):
                open_.pop()
            if tag not in _VOID and tag not in ("html", "body"):
                names = " ".join(_NAMES.findall(m[3])).lower()
                words = [w for w in dict.fromkeys(re.split(r"[^a-z]+", names)) if w in WORD_PRIOR]
                open_.append((tree.add(open_[-1][0], tag, words), tag))
    flush()
    return tree


@dataclass
class ContentModel:
    """Feature weights, and the probability of a content child by the parent's state.

    ``elements`` and ``texts`` hold it for element and text children: first under content,
    then under boilerplate.
    """

    weights: dict[str, float]
    elements: tuple[float, float]
    texts: tuple[float, float]

    def marginals(self, tree: Tree) -> list[float]:
        """Each node's log-odds of being content, given the whole page."""
        n = len(tree.parent)
        odds = [sum(self.weights[f] * v for f, v in tree.features(i)) for i in range(n)]
        edge = [self.elements if t is None else self.texts for t in tree.text]
        up = [0.0] * n
        for i in range(n - 1, 0, -1):
            c, b = edge[i]
            e = math.exp(max(-30.0, min(30.0, odds[i])))
            up[i] = math.log((e * c + 1 - c) / (e * b + 1 - b))
            odds[tree.parent[i]] += up[i]
        for i in range(1, n):
            c, b = edge[i]
            e = math.exp(max(-30.0, min(30.0, odds[tree.parent[i]] - up[i])))
            odds[i] += math.log((e * c + b) / (e * (1 - c) + 1 - b))
        return odds

    def extract(self, page: str | None) -> str:
        """The main text of a page."""
        tree = parse(page or "")
        odds = self.marginals(tree)
        return "\n".join(t for t, o in zip(tree.text, odds) if t is not None and o > 0)


def named_content(tree: Tree) -> list[bool] | None:
    """Which nodes the page's own markup makes content; None if it names no article.

    An element is content if any of its text is.
    """
    if not any(t in ("article", "main") for t in tree.tag):
        return None
    inside = [False] * len(tree.parent)
    label = [False] * len(tree.parent)
    for i in range(1, len(inside)):
        boilerplate = PRIOR.get(f"<{tree.tag[i]}>", 0) < -2 or any(WORD_PRIOR[w] < 0 for w in tree.words[i])
        inside[i] = (inside[tree.parent[i]] or tree.tag[i] in ("article", "main")) and not boilerplate
        label[i] = inside[i] and tree.text[i] is not None
    for i in range(len(label) - 1, 0, -1):
        label[tree.parent[i]] |= label[i]
    return label


def fit(pages: list[str]) -> ContentModel:
    """Learn from pages that name their article: weights by penalised logistic regression around the prior."""
    names = list(PRIOR)
    place = {f: i for i, f in enumerate(names)}
    rows: dict[tuple, list[int]] = {}
    # Pseudo-counts by kind of child (element, text), parent (content, boilerplate) and child (boilerplate, content).
    edges = np.array([[[20.0, 80.0], [999.0, 1.0]], [[1.0, 199.0], [999.0, 1.0]]])
    for page in pages:
        tree = parse(page)
        label = named_content(tree)
        for i in range(1, len(tree.parent)) if label else ():
            key = tuple((f, round(v, 1)) for f, v in tree.features(i))
            rows.setdefault(key, [0, 0])[label[i]] += 1
            edges[int(tree.text[i] is not None), 0 if label[tree.parent[i]] else 1, int(label[i])] += 1
    x = np.zeros((len(rows), len(names)))
    for r, key in enumerate(rows):
        for f, v in key:
            x[r, place[f]] += v
    n = np.array(list(rows.values()), float).reshape(-1, 2)
    prior = np.array(list(PRIOR.values()))
    weights = prior.copy()
    hold = 1 + PRIOR_WEIGHT * len(pages)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (n[:, 1] - n.sum(axis=1) * p) - hold * (weights - prior)
        hessian = (x.T * (n.sum(axis=1) * p * (1 - p))) @ x + hold * np.eye(len(names))
        step = np.linalg.solve(hessian, gradient)
        weights += step * min(1.0, 2.0 / (np.abs(step).max() + 1e-9))
    elements, texts = (edges[:, :, 1] / edges.sum(axis=2)).tolist()
    return ContentModel(dict(zip(names, weights.tolist())), tuple(elements), tuple(texts))


def sample_labelled(pages: DataFrame, column: str = "html", key: str = "page_id") -> list[str]:
    """Up to SAMPLE_PAGES pages whose markup names the article, drawn by a hash of their key."""
    named = pages.where(F.col(column).rlike("(?i)<(article|main)[ >]"))
    # Every task would send its own SAMPLE_PAGES pages to be merged; draw about twice the sample overall instead.
    share = 2_000_000 * SAMPLE_PAGES / max(1, named.count())
    draws = named.select(F.col(column).alias("html"), F.xxhash64(key).alias("draw"))
    drawn = draws.where(F.pmod("draw", F.lit(1_000_000)) < share).orderBy("draw").limit(SAMPLE_PAGES)
    return [r.html for r in drawn.collect()]


def extract(pages: DataFrame, model: ContentModel, column: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The ``keep`` columns of each page and its main ``text``."""
    chosen = pages.select(*keep, F.col(column).alias("html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = pa.array([model.extract(p.as_py()) for p in part.column(len(keep))], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], texts], [*keep, "text"])

    fields = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in keep)
    return chosen.mapInArrow(run, f"{fields}, text string")

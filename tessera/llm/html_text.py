"""Main text of web pages by gradient-boosted trees over the nodes of the document tree.

Every block element gets features of itself, its subtree, its ancestors and its neighbours, and trees give
the probability that it belongs to the main text.  The whole page is then decoded at once: a node is kept or
dropped with all below it, whichever makes the page's probabilities largest, so a kept node never lies in
a dropped one.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import boosting
from tessera.llm.layouts import layout
from tessera.llm.texts import slices

LAYOUTS = 1500

# What follows a tag's name.  As in browsers a quote opens a value only right after "=", and ">" ends a value without quotes.
_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)*+"""
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<![^>]*>|<\?[^>]*>"
                    rf"|<svg(?=[\s/>]){_REST}(?<=/)>"
                    rf"|<(script|style|noscript|template|textarea|svg|iframe|title|select|button|object|canvas)(?=[\s/>]){_REST}>.*?(?:</\1\s*>|\Z)"
                    rf"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)({_REST})>", re.S | re.I)
_ATTRIBUTE = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_NAME = re.compile(r"[a-z]+")
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BEFORE_BODY = frozenset("html head body base link meta".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike "
                    "strong sub sup time tt u var wbr input".split())
_ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p "
                            "pre section table ul".split())
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_HOLDS = frozenset("ul ol dl table div article section body".split())
_TAGS = ["article main", "p", "h1 h2 h3 h4 h5 h6", "li", "ul ol dl", "nav", "footer", "header", "aside", "form", "section", "div", "table tr td th", "blockquote pre", "html body"]
_TAG = {t: i + 1 for i, names in enumerate(_TAGS) for t in names.split()}
_GOOD = frozenset("article content post entry main story text body".split())
_BAD = frozenset("nav navbar navigation menu sidebar footer header topbar bottom copyright comment comments discussion responses reply ad ads advert advertisement promo "
                 "banner cookie consent notice related share social widget newsletter subscribe breadcrumb breadcrumbs pagination login popup modal sponsored "
                 "form search".split())
_BAD_TAGS = frozenset("nav footer header aside form".split())


@dataclass
class Node:
    tag: str
    parent: int
    depth: int
    good: bool
    bad: bool
    is_main: bool = False
    blocks: list[tuple[int, str]] = field(default_factory=list)
    chars: int = 0
    linked: int = 0
    tags: int = 0
    children: list[int] = field(default_factory=list)


def parse(page: str) -> list[Node]:
    """Block elements of a page in document order; each holds its own runs of text with their place in the page.

    Scripts, styles, titles, buttons and the like are skipped.  Unclosed elements end where browsers end them.
    As in browsers all content lies in one body, also without a body tag or after its end.
    """
    nodes = [Node("html", -1, 0, False, False)]
    open_tags: list[tuple[str, int]] = [("html", 0)]
    run: list[str] = []
    page = page.removeprefix("\ufeff")
    links = order = at = 0

    def end_block() -> None:
        nonlocal order
        text = " ".join(html.unescape("".join(run)).split())
        run.clear()
        if text:
            order += 1
            node = nodes[open_tags[-1][1]]
            node.blocks.append((order, text))
            node.chars += len(text)

    def open_body() -> None:
        if len(nodes) == 1:
            nodes.append(Node("body", 0, 1, False, False))
            nodes[0].children.append(1)
            open_tags.append(("body", 1))

    def close(i: int) -> None:
        nonlocal links
        links -= sum(t == "a" for t, _ in open_tags[i:])
        del open_tags[i:]

    for m in _TOKEN.finditer(page):
        if m.start() > at:
            run.append(page[at : m.start()])
            if len(nodes) == 1 and not run[-1].isspace():
                open_body()
            if links:
                nodes[open_tags[-1][1]].linked += m.start() - at
        at = m.end()
        tag = m[3]
        if tag is None:
            continue
        tag = tag.lower()
        node = open_tags[-1][1]
        if m[2]:
            if tag not in _INLINE:
                end_block()
            if tag == "body":
                continue
            for i in range(len(open_tags) - 1, 0, -1):
                if open_tags[i][0] == tag:
                    close(i)
                    break
                if tag in _INLINE and open_tags[i][0] not in _INLINE:
                    break
            continue
        if tag not in _BEFORE_BODY:
            open_body()
            node = open_tags[-1][1]
        nodes[node].tags += 1
        if tag == "br":
            run.append(" ")
        if tag in _INLINE:
            if tag not in _VOID:
                open_tags.append((tag, node))
                links += tag == "a"
            continue
        end_block()
        ends = {"p"} if tag in _ENDS_PARAGRAPH else _CLOSED_BY.get(tag, ())
        for i in range(len(open_tags) - 1, 0, -1):
            if open_tags[i][0] in ends:
                close(i)
                break
            if open_tags[i][0] in _HOLDS:
                break
        if tag in _VOID or tag in ("html", "head"):
            continue
        names = {n for a in _ATTRIBUTE.findall(m[4]) for n in _NAME.findall("".join(a).lower())} if m[4] else set()
        if tag == "body":
            open_body()
            nodes[1].good |= bool(names & _GOOD)
            nodes[1].bad |= bool(names & _BAD)
            continue
        node = open_tags[-1][1]
        nodes.append(Node(tag, node, nodes[node].depth + 1, bool(names & _GOOD), bool(names & _BAD), "data-main" in m[4]))
        nodes[node].children.append(len(nodes) - 1)
        open_tags.append((tag, len(nodes) - 1))
    tail = page[at:]
    run.append(tail[: tail.index("<")] if re.search(r"<[a-zA-Z/!]", tail) else tail)
    if run[-1].strip():
        open_body()
    end_block()
    return nodes


def features(nodes: list[Node]) -> np.ndarray:
    """One row per node: tag, attribute names, subtree density, depth, ancestors and siblings."""
    n = len(nodes)
    chars, linked, tags, below, paragraphs = (np.zeros(n) for _ in range(5))
    for i in range(n - 1, -1, -1):
        x = nodes[i]
        chars[i] += x.chars
        linked[i] += x.linked
        tags[i] += x.tags
        below[i] += 1
        paragraphs[i] += x.tag == "p"
        if x.parent >= 0:
            for a in (chars, linked, tags, below, paragraphs):
                a[x.parent] += a[i]
    total, rows = max(chars[0], 1), []
    above: list[tuple[int, int]] = []
    place = {c: k for x in nodes for k, c in enumerate(x.children)}
    for i, x in enumerate(nodes):
        good, bad = above[x.parent] if x.parent >= 0 else (0, 0)
        own_good, own_bad = int(x.good or x.tag in ("article", "main")), int(x.bad or x.tag in _BAD_TAGS)
        above.append((good + own_good, bad + own_bad))
        parent = nodes[x.parent] if x.parent >= 0 else x
        up = max(x.parent, 0)
        around = chars[up] - parent.chars - (chars[i] if i else 0)
        rows.append((_TAG.get(x.tag, 0), own_good, own_bad, good, bad, x.depth, np.log1p(chars[i]), chars[i] / total, min(linked[i] / max(chars[i], 1), 1),
                     chars[i] / (tags[i] + 1), below[i], paragraphs[i], place.get(i, 0), len(parent.children), chars[i] / max(chars[up], 1),
                     around / max(len(parent.children) - (i > 0), 1), _TAG.get(parent.tag, 0), paragraphs[up], len(x.blocks)))
    return np.array(rows, float)


def decode(nodes: list[Node], probability: np.ndarray) -> str:
    """Text of the kept nodes, blocks joined by an empty line."""
    p = np.clip(probability, 1e-6, 1 - 1e-6)
    keep, drop = np.log(p), np.log1p(-p)
    best = keep.copy()
    for i in range(len(nodes) - 1, 0, -1):  # children come after their parents
        up = nodes[i].parent
        drop[up] += drop[i]
        best[up] += max(best[i], drop[i])
    kept = np.zeros(len(nodes), bool)
    blocks = []
    for i, x in enumerate(nodes):
        kept[i] = i == 0 or (kept[x.parent] and best[i] > drop[i])
        if kept[i] and i:
            blocks += x.blocks
    return "\n\n".join(t for _, t in sorted(blocks))


@lru_cache(maxsize=1)
def fit_extractor(pages: int = LAYOUTS, seed: int = 5) -> boosting.Trees:
    """Trees fitted on made-up layouts; a node counts as main text if it or anything below it is."""
    rng, x, y = random.Random(seed), [], []
    for _ in range(pages):
        nodes = parse(layout(rng))
        main = np.array([n.is_main for n in nodes])
        for i in range(len(nodes) - 1, 0, -1):
            main[nodes[i].parent] |= main[i]
        x.append(features(nodes))
        y.append(main)
    return boosting.fit(np.concatenate(x), np.concatenate(y).astype(float), trees=60, depth=5)


def main_texts(pages: list[str], model: boosting.Trees) -> list[str]:
    """Main text of each page; empty if there is none."""
    trees = [parse(p) for p in pages]
    score = model.score(np.concatenate([features(t) for t in trees])) if trees else np.zeros(0)
    ends = np.cumsum([len(t) for t in trees])
    return [decode(t, score[e - len(t) : e]) for t, e in zip(trees, ends)]


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row; null, empty and text-free pages have an empty text."""
    model = pages.sparkSession.sparkContext.broadcast(fit_extractor())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, 2):
            texts = main_texts([p or "" for p in b.column(2).to_pylist()], model.value)
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col(key).alias("page_id"), F.col(url).alias("url"), F.col(page).alias("html"))
    kinds = [rows.schema[c].dataType.simpleString() for c in ("page_id", "url")]
    return rows.mapInArrow(run, f"page_id {kinds[0]}, url {kinds[1]}, text string, n_chars long")

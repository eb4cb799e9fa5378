"""The main text of web pages, by a graphical model over the page's tree.

Every element is content or not. Potentials from its own features (tag, class words, text
length, share of link text) and one for each parent-child pair of states are learned from
labelled pages; messages passed from the leaves to the root and back then give each
element's exact probability of being content. Blocks that are likelier content than not
make up the text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import bound_batches
from tessera.llm.ranking import seeded_order
from tessera.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split()
)
# What a head may hold is unseen or empty, so the head itself needs no end tag.
UNSEEN = frozenset("script style noscript template title iframe object svg canvas select textarea".split())
CLOSES_P = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
# Elements that end when the next of their kind begins.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Words in tags, classes, ids and roles that hint at a part's purpose.
HINTS = (
    ("article", "main", "content", "post", "story", "entry", "body", "text"),
    ("nav", "menu", "navigation", "breadcrumb", "breadcrumbs", "toc", "pagination", "pager"),
    ("header", "masthead", "banner", "topbar", "branding"),
    ("footer", "copyright", "colophon", "legal"),
    ("aside", "sidebar", "related", "widget", "recommended", "complementary", "share", "social"),
    ("ad", "ads", "advert", "advertisement", "sponsor", "sponsored", "promo"),
    ("comment", "comments", "reply", "replies", "respond", "disqus"),
    ("form", "button", "newsletter", "subscribe", "signup", "login", "search"),
    ("notice", "cookie", "cookies", "consent", "alert", "popup", "modal", "gdpr"),
)
# The first group hints at content, all others at something else.
CONTENT = 0
TAGS = ("p", "h1", "h2", "h3", "li", "ul", "div", "section", "td", "blockquote", "pre", "figure")
FEATURES = 1 + len(HINTS) + len(TAGS) + 4


class Node:
    """An element: its parent's place in the page's list, its hints, and the text in it."""

    __slots__ = ("tag", "parent", "hints", "chars", "linked", "stops")

    def __init__(self, tag: str, parent: int, hints: tuple[int, ...]):
        self.tag, self.parent, self.hints = tag, parent, hints
        self.chars = self.linked = self.stops = 0


class PageTree(HTMLParser):
    """Parses markup, however broken, into elements in page order and blocks of text in them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("body", -1, ())]
        self.open = [0]
        self.blocks: list[tuple[int, str]] = []
        self.pieces: list[str] = []
        self.unseen = self.links = 0
        self.inline: Counter[str] = Counter()
        self.tags: Counter[str] = Counter()
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        self.pieces = []
        if text:
            node = self.nodes[self.open[-1]]
            node.chars += len(text)
            node.stops += sum(map(text.count, ".!?"))
            self.blocks.append((self.open[-1], text))

    def _pop_to(self, depth: int) -> None:
        self._end_block()
        self.tags.subtract(self.nodes[i].tag for i in self.open[depth:])
        del self.open[depth:]
        self.inline.clear()
        self.links = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in UNSEEN:
            self.unseen += 1
            return
        if tag == "br":
            self.pieces.append(" ")
        if tag in VOID - {"hr"} or self.unseen:
            return
        if tag in INLINE:
            self.links += tag == "a"
            self.inline[tag] += 1
            return
        ends = {"p"} if tag in CLOSES_P else SIBLINGS.get(tag, ())
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.nodes[self.open[depth]].tag
            if name in ends:
                self._pop_to(depth)
                break
            if name not in ("p", "li", "td", "th", "dt", "dd"):
                break
        self._end_block()
        if tag in ("html", "head", "body", "hr"):
            return
        words = re.findall("[a-z]+", " ".join([tag, *(v or "" for k, v in attrs if k in ("class", "id", "role"))]).lower())
        hints = tuple(i for i, group in enumerate(HINTS) if any(w in group for w in words))
        self.nodes.append(Node(tag, self.open[-1], hints))
        self.open.append(len(self.nodes) - 1)
        self.tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        if tag not in UNSEEN and not self.unseen:
            self.handle_starttag(tag, attrs)
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in UNSEEN:
            self.unseen = max(0, self.unseen - 1)
        elif self.inline[tag]:
            self.inline[tag] -= 1
            self.links -= tag == "a"
        elif self.tags[tag] and not self.unseen:
            for depth in range(len(self.open) - 1, 0, -1):
                if self.nodes[self.open[depth]].tag == tag:
                    self._pop_to(depth)
                    break

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.pieces.append(data)
            if self.links:
                self.nodes[self.open[-1]].linked += len(data.strip())


def features(tree: PageTree) -> np.ndarray:
    """One row per element: hints, tag, and the text in its whole subtree."""
    n = len(tree.nodes)
    out = np.zeros((n, FEATURES))
    chars, linked, stops = (np.array([getattr(x, k) for x in tree.nodes], dtype=float) for k in ("chars", "linked", "stops"))
    for i in range(n - 1, 0, -1):
        for column in (chars, linked, stops):
            column[tree.nodes[i].parent] += column[i]
    out[:, 0] = 1.0
    for i, node in enumerate(tree.nodes):
        out[i, [1 + h for h in node.hints]] = 1.0
        if node.tag in TAGS:
            out[i, 1 + len(HINTS) + TAGS.index(node.tag)] = 1.0
    out[:, -4] = np.minimum(1.0, linked / np.maximum(chars, 1.0))
    out[:, -3] = np.minimum(1.0, chars / 400)
    out[:, -2] = np.minimum(1.0, 50 * stops / np.maximum(chars, 1.0))
    out[:, -1] = chars == 0
    return out


def marginals(parents: list[int], unary: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact P(content) of every element, and of each (parent state, own state), by sum-product on the tree.

    ``unary`` holds the log potential of being content, ``pair`` those of (parent, child)
    states. Parents come before their children, so two sweeps over the list suffice.
    """
    n, link = len(parents), np.exp(pair).tolist()
    own = [(1.0, float(x)) for x in np.exp(np.clip(unary, -30, 30))]
    up, sent = [list(x) for x in own], [(1.0, 1.0)] * n
    for i in range(n - 1, 0, -1):
        a, b = up[i]
        m0, m1 = link[0][0] * a + link[0][1] * b, link[1][0] * a + link[1][1] * b
        sent[i] = (m0 / (m0 + m1), m1 / (m0 + m1))
        p = up[parents[i]]
        p[0], p[1] = p[0] * sent[i][0], p[1] * sent[i][1]
        total = p[0] + p[1]
        p[0], p[1] = p[0] / total, p[1] / total
    content, pairs = np.zeros(n), np.zeros((n, 2, 2))
    belief = [tuple(up[0])] * n
    for i in range(n):
        if i:
            p = belief[parents[i]]
            q0, q1 = p[0] / max(sent[i][0], 1e-300), p[1] / max(sent[i][1], 1e-300)
            a, b = up[i]
            joint = (q0 * link[0][0] * a, q0 * link[0][1] * b, q1 * link[1][0] * a, q1 * link[1][1] * b)
            total = sum(joint)
            pairs[i] = np.reshape(joint, (2, 2)) / total
            belief[i] = ((joint[0] + joint[2]) / total, (joint[1] + joint[3]) / total)
        content[i] = belief[i][1] / sum(belief[i])
    return content, pairs


class ContentModel:
    """Weights of the element features and of the four (parent, child) state pairs."""

    def __init__(self, pages: list[tuple[PageTree, np.ndarray]], rounds: int = 60, rate: float = 0.5):
        self.weights, self.pair = np.zeros(FEATURES), np.zeros((2, 2))
        data = [([x.parent for x in t.nodes], features(t), y.astype(float)) for t, y in pages]
        speed = [np.full(FEATURES, 1e-8), np.full((2, 2), 1e-8)]
        for _ in range(rounds):  # gradient of the log likelihood: labelled counts less expected ones
            slope, pair = -0.02 * self.weights, -0.02 * self.pair
            for parents, x, y in data:
                content, expected = marginals(parents, x @ self.weights, self.pair)
                slope += (y - content) @ x / len(data)
                above = y[parents[1:]]
                for a in (0, 1):
                    for b in (0, 1):
                        seen = ((above == a) & (y[1:] == b)).sum()
                        pair[a, b] += (seen - expected[1:, a, b].sum()) / len(data)
            for value, gradient, total in ((self.weights, slope, speed[0]), (self.pair, pair, speed[1])):
                total += gradient**2
                value += rate * gradient / np.sqrt(total)

    def main_text(self, html: str) -> str:
        """The content blocks of a page, joined by blank lines."""
        tree = PageTree(html)
        content, _ = marginals([x.parent for x in tree.nodes], features(tree) @ self.weights, self.pair)
        return "\n\n".join(text for node, text in tree.blocks if content[node] > 0.5)


# Labelled layouts, made up for training: {+ and +} enclose what is content. T stands for a
# passage of running text, S for a short one.
LAYOUTS = (
    "<header><h1>S</h1></header><nav><ul><li><a>S</a></li><li><a>S</a></li></ul></nav><main>{+<h1>S</h1><p>T</p><p>T</p><ul><li>S</li><li>T</li></ul>+}</main><aside><p>T</p></aside><footer>S</footer>",
    "<div class=nav><a>S</a> <a>S</a></div><div class=content>{+<h2>S</h2><div>T</div><div>T</div><blockquote>T</blockquote>+}</div><div class=sidebar><h3>S</h3><p>T</p></div><div id=footer><p>S</p></div>",
    "<div class=cookie-notice><p>T</p></div><article>{+<h1>S</h1><p>S</p><p>T</p>+}<form class=newsletter><p>S</p></form>{+<p>T</p>+}<div class=ad>T</div></article><section class=comments><h2>S</h2><div class=comment><p>T</p></div></section>",
    "<table><tr><td class=menu><a>S</a></td><td>{+<p>T</p><p>T</p><p>S</p>+}</td></tr></table><footer><p>T</p></footer>",
    "<div class=ad>S</div><article>{+<h1>S</h1><p>T</p>+}<aside class=related><ul><li><a>S</a></li></ul></aside>{+<p>S</p>+}</article><div class=promo><p>T</p></div>",
    "<header class=banner><p>T</p></header><section>{+<h2>S</h2><p>T</p><pre>S</pre><p>T</p>+}</section><div class=share><a>S</a></div><footer>T</footer>",
)


def labelled_layouts(passages: list[str]) -> list[tuple[PageTree, np.ndarray]]:
    """Training pages: each layout filled with some of ``passages``, every element labelled."""
    pages, turn = [], 0
    for layout in LAYOUTS:
        for _ in range(3):
            filled = []
            for part in re.split(r"(?<=>)([TS])(?=<)", layout):
                if part in ("T", "S"):
                    text = passages[turn % len(passages)].replace("<", " ").replace("&", " ")
                    part, turn = (text[:40] if part == "S" else text[:600]), turn + 1
                filled.append(part)
            inside = "".join(filled).replace("{+", "<x-content>").replace("+}", "</x-content>")
            pages.append(_unmarked(PageTree(inside)))
    return pages


def _unmarked(tree: PageTree) -> tuple[PageTree, np.ndarray]:
    """Take the label elements out of a tree and turn them into labels."""
    marked = [x.tag == "x-content" for x in tree.nodes]
    place, label, kept = [0] * len(marked), [False] * len(marked), []
    for i, node in enumerate(tree.nodes):
        above = node.parent
        label[i] = marked[i] or (i > 0 and label[above])
        if marked[i]:
            place[i] = place[above]
        else:
            place[i] = len(kept)
            node.parent = place[above] if i else -1
            kept.append(i)
    tree.nodes = [tree.nodes[i] for i in kept]
    labels = np.array([label[i] for i in kept])
    # An element that holds nothing but content is content itself.
    for i in range(len(labels) - 1, 0, -1):
        inner = [k for k, x in enumerate(tree.nodes) if x.parent == i]
        labels[i] |= bool(inner) and bool(labels[inner].all())
    return tree, labels


def labelled_articles(pages: list[str]) -> list[tuple[PageTree, np.ndarray]]:
    """Training pages whose content is the inside of their only ``article`` element."""
    out = []
    for html in pages:
        tree = PageTree(html)
        label = np.zeros(len(tree.nodes), dtype=bool)
        for i, node in enumerate(tree.nodes[1:], start=1):
            label[i] = node.tag == "article" or (label[node.parent] and set(node.hints) <= {CONTENT})
        if sum(x.tag == "article" for x in tree.nodes) == 1:
            out.append((tree, label))
    return out


def train(pages: DataFrame, sample: int = 60, max_chars: int = 20_000, seed: int = 7) -> ContentModel:
    """Learn from the labelled layouts and from at most ``sample`` pages that mark up their article.

    Pages are taken in a seeded order of their html, equal ones once; longer ones than
    ``max_chars`` and NULLs are passed over.
    """
    usable = pages.select("html").filter(F.col("html").contains("<article") & (F.length("html") <= max_chars))
    # The pages are chosen by their hashes alone, so no others leave their tasks.
    ordered = usable.withColumn("place", seeded_order(seed, "html"))
    places = [r["place"] for r in ordered.select("place").distinct().orderBy("place").limit(sample).collect()]
    chosen = ordered.filter(F.col("place").isin(places)).groupBy("place").agg(F.min("html").alias("html"))
    rows = [r["html"] for r in chosen.orderBy("place").collect()]
    articles = labelled_articles(rows)
    passages = [text for tree, _ in articles for _, text in tree.blocks if len(text) > 40]
    return ContentModel(articles + labelled_layouts(passages or ["A few plain words, and then some more of them. " * 12]))


def main_text(model: ContentModel, html: Column | str) -> Column:
    """The main text of whole pages; NULL, empty and text-free pages give the empty text."""

    @F.arrow_udf("string")
    def column(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([model.main_text(x.as_py() or "") for x in batch], pa.string())

    return column(html)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    bound_batches(spark)
    pages = read_table(spark, tables_dir, "pages")
    found = pages.select("page_id", "url", main_text(train(pages), "html").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))

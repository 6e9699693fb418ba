"""Main text of web pages by a tree-structured graphical model.

A page's block elements and runs of text form a tree.  Each node is main text or not; its tag, names and text
speak for one or the other, and parent and child tend to agree.  Messages passed up and down the tree give every
node its exact probability, given the whole page.  The weights are fitted by gradient ascent on labelled pages
that ``training_pages`` composes from common page parts.

A page is worked on in its own row, in time proportional to its length.
"""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Elements that run on within a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr img picture source track area map object param embed".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Never text of the page itself.
HIDDEN = frozenset("head script style template noscript iframe svg math canvas audio video select textarea "
                   "button datalist object title".split())
# An element that ends when one of its kind, or one that can't stand in it, begins.
ENDS = {t: {t} for t in ("li", "option", "tr")} | {t: {"td", "th"} for t in ("td", "th")} | {
    t: {"dt", "dd"} for t in ("dt", "dd")}
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main "
    "menu nav ol p pre section table ul".split())
# Elements that a paragraph or list item outside them does not end with.
HOLDS_PARAGRAPHS = frozenset("article section div td th li blockquote aside footer header main nav form".split())
HOLDS_ITEMS = frozenset("ul ol table dl select".split())

GOOD_NAMES = re.compile(r"\b(article|body|content|entry|main|post|story|text)")
BAD_NAMES = re.compile(
    r"\b(ad|ads|advert\w*|banner|breadcrumb\w*|comment\w*|consent|cookie\w*|disclaimer|footer|foot|header|login|menu\w*|"
    r"meta|modal|nav\w*|newsletter|notice|pager|pagination|popup|promo\w*|related|replies|reply|respond|search|share|"
    r"sidebar|side|social|sponsor\w*|subscribe|tags|toolbar|widget\w*)\b")


class Node:
    __slots__ = ("tag", "names", "parent", "text", "linked", "label", "features")

    def __init__(self, tag: str, names: str, parent: int, label: int) -> None:
        self.tag, self.names, self.parent, self.label = tag, names, parent, label
        self.text: list[str] = []
        self.linked = 0


class PageTree(HTMLParser):
    """Block elements and text runs of a page, parents before children, in page order.

    The places of open elements are kept by tag, so that an end tag finds its element, or that there is none,
    without a search.  Only ``labelled`` pages have their ``data-main`` attributes read.
    """

    def __init__(self, page: str, labelled: bool = False) -> None:
        super().__init__(convert_charrefs=True)
        self.labelled = labelled
        self.nodes = [Node("page", "", -1, 0)]
        self.open = [0]
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.run: Node | None = None
        self.hidden: list[str] = []
        self.links = 0
        self.feed(page)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden:
            if tag == self.hidden[-1] and tag not in VOID:
                self.hidden.append(tag)
            elif self.hidden == ["head"] and tag in ("body", "article", "div", "p", "main", "header", "nav"):
                self.hidden.clear()
            if self.hidden:
                return
        if tag in HIDDEN:
            self.hidden.append(tag)
        elif tag == "br":
            self.handle_data(" ")
        elif tag in INLINE:
            self.links += tag == "a"
        else:
            self.run = None
            if tag in ENDS_PARAGRAPH:
                self.leave({"p"}, HOLDS_PARAGRAPHS)
            if tag in ENDS:
                self.leave(ENDS[tag], HOLDS_ITEMS)
            if tag not in VOID:
                given = dict(attrs)
                names = re.sub(r"[_-]", " ", " ".join(given.get(k) or "" for k in ("class", "id", "role"))).lower()
                label = self.nodes[self.open[-1]].label
                if self.labelled:
                    label = int(given.get("data-main", label))
                self.nodes.append(Node(tag, names, self.open[-1], label))
                self.places[tag].append(len(self.open))
                self.open.append(len(self.nodes) - 1)

    def innermost(self, tags: Iterable[str]) -> int:
        """The place of the innermost open element of ``tags``; 0 if none is open."""
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=0)

    def end(self, place: int) -> None:
        """End the open element at ``place`` and all inside it."""
        while len(self.open) > place:
            self.places[self.nodes[self.open.pop()].tag].pop()

    def leave(self, tags: set[str], barriers: frozenset[str]) -> None:
        """End the innermost open element of ``tags``, unless it lies outside one of ``barriers``."""
        place = self.innermost(tags)
        if place and place >= self.innermost(barriers):
            self.end(place)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections in square brackets that no standard names are comments."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i)

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag == self.hidden[-1]:
                self.hidden.pop()
        elif tag == "a":
            self.links = max(0, self.links - 1)
        elif tag not in INLINE and tag != "br":
            self.run = None
            place = self.innermost([tag])
            if place:
                self.end(place)
                self.links = 0

    def handle_data(self, data: str) -> None:
        if self.hidden:
            return
        if self.run is None:
            if data.isspace():
                return
            self.run = Node("text", "", self.open[-1], self.nodes[self.open[-1]].label)
            self.nodes.append(self.run)
        self.run.text.append(data)
        if self.links:
            self.run.linked += len(data)


def features(node: Node) -> list[str]:
    """What speaks for or against a node, apart from its neighbours."""
    if node.tag != "text":
        found = [f"tag {node.tag}"]
        if node.names:
            found += ["good name"] * bool(GOOD_NAMES.search(node.names))
            found += ["bad name"] * bool(BAD_NAMES.search(node.names))
        return found
    size = sum(map(len, node.text))
    return ["text", f"length {min(4, size.bit_length() // 2)}", f"linked {4 * node.linked // max(1, size)}"]


def edge(parent: Node, child: Node) -> str:
    """The kind of tie between two nodes: sections may differ from what surrounds them, their text seldom does."""
    if child.tag == "text":
        return "text"
    return "section" if child.tag in SECTIONS else "block"


SECTIONS = frozenset("page html body div article section main aside nav header footer form table tbody tr td ul".split())


class ContentModel:
    """Weights of features, and of parent and child being both main text or both not, by kind of tie."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = {}
        self.ties = {kind: [1.0, 1.0] for kind in ("text", "block", "section")}

    def marginals(self, nodes: list[Node]) -> tuple[list[float], list[tuple[float, float]]]:
        """Per node the probability of main text, and of agreeing with its parent on no and on yes."""
        own = [math.exp(max(-30.0, min(30.0, sum([self.weights.get(f, 0.0) for f in features(n)])))) for n in nodes]
        # Odds of main text from a node and all below it; messages to the parent on the way up.
        up, kinds = own[:], [None, *(self.ties[edge(nodes[n.parent], n)] for n in nodes[1:])]
        ties = [None, *((math.exp(k[0]), math.exp(k[1])) for k in kinds[1:])]
        sent = [1.0] * len(nodes)
        for k in range(len(nodes) - 1, 0, -1):
            both_no, both_yes = ties[k]
            up[k] = min(1e30, max(1e-30, up[k]))
            sent[k] = (1 + up[k] * both_yes) / (both_no + up[k])
            parent = nodes[k].parent
            up[parent] = min(1e30, max(1e-30, up[parent] * sent[k]))
        odds, agree = up[:], [(0.0, 0.0)] * len(nodes)
        for k in range(1, len(nodes)):
            both_no, both_yes = ties[k]
            rest = odds[nodes[k].parent] / sent[k]  # what the parent hears from all but this child
            down = (1 + rest * both_yes) / (both_no + rest)
            odds[k] = min(1e30, max(1e-30, up[k] * down))
            total = both_no + up[k] + rest + rest * up[k] * both_yes
            agree[k] = (both_no / total, rest * up[k] * both_yes / total)
        return [o / (1 + o) for o in odds], agree

    def fit(self, pages: list[list[Node]], rounds: int = 60, rate: float = 0.3, shrink: float = 1e-3) -> None:
        """Raise the likelihood of the pages' labels, one page at a time."""
        for turn in range(rounds):
            pace = rate / (1 + turn / 10)
            for nodes in pages:
                chances, agree = self.marginals(nodes)
                for k, node in enumerate(nodes):
                    for f in features(node):
                        old = self.weights.get(f, 0.0)
                        self.weights[f] = old + pace * (node.label - chances[k] - shrink * old)
                    if k:
                        tie, label = self.ties[edge(nodes[node.parent], node)], nodes[node.parent].label
                        tie[0] += pace * 0.2 * ((node.label == label == 0) - agree[k][0] - shrink * tie[0])
                        tie[1] += pace * 0.2 * ((node.label == label == 1) - agree[k][1] - shrink * tie[1])


def training_pages(number: int = 120, seed: int = 11) -> list[str]:
    """Labelled pages made up of common parts; ``data-main`` marks what is main text (1) and what is not (0)."""
    draw = random.Random(seed)

    def words(least: int, most: int) -> str:
        count = draw.randint(least, most)
        return " ".join("".join(draw.choices("aeinorstlu", k=draw.randint(2, 9))) for _ in range(count)) + "."

    def links(tag: str) -> str:
        return "".join(f"<{tag}><a href='/'>{words(1, 2)}</a></{tag}>" for _ in range(draw.randint(3, 7)))

    def paragraphs() -> str:
        return "".join(draw.choice([
            f"<p>{words(5, 90)}</p>", f"<p>{words(1, 3)}</p>", f"<h2>{words(1, 6)}</h2><p>{words(20, 60)}</p>",
            f"<p>{words(5, 20)} <a href='/'>{words(1, 3)}</a> {words(5, 20)}</p>", f"<blockquote>{words(5, 30)}</blockquote>",
            f"<ul><li>{words(2, 12)}</li><li>{words(2, 12)}</li></ul>", f"<p><b>{words(4, 30)}<br><p>{words(4, 30)}</p>",
            f"<table><tr><td>{words(1, 4)}</td><td>{words(1, 4)}</td></tr></table>", f"<pre>{words(4, 20)}</pre>",
        ]) for _ in range(draw.randint(1, 8)))

    def name(*names: str) -> str:
        return f"{draw.choice(['class', 'id'])}='{draw.choice(names)}'"

    before = [
        lambda: f"<nav><ul>{links('li')}</ul></nav>", lambda: f"<header><h1>{words(1, 4)}</h1><p>{words(2, 9)}</p></header>",
        lambda: f"<div {name('menu', 'navbar', 'top-menu', 'breadcrumbs')}>{links('span')}</div>",
        lambda: f"<div {name('ad', 'ads', 'advert', 'banner', 'sponsor', 'promo')}>{words(3, 40)}</div>",
        lambda: f"<div {name('cookie-notice', 'notice', 'consent', 'disclaimer')}><p>{words(8, 40)}</p></div>",
        lambda: f"<form {name('search', 'login', 'f')}><label>{words(1, 3)}</label><input name='q'><p>{words(2, 9)}</p></form>",
        lambda: f"<ul>{links('li')}</ul>",
    ]
    after = [
        lambda: f"<footer><p>{words(3, 30)}</p></footer>", lambda: f"<footer>{words(3, 30)}</footer>",
        lambda: f"<aside><h3>{words(1, 3)}</h3><p>{words(5, 40)}</p></aside>",
        lambda: f"<div {name('sidebar', 'widget', 'related', 'side')}><h3>{words(1, 4)}</h3><p>{words(5, 40)}</p></div>",
        lambda: f"<div {name('footer', 'newsletter', 'subscribe')}><p>{words(5, 30)}</p></div>",
        lambda: f"<{(t := draw.choice(['section', 'div']))} {name('comments', 'comment-list', 'replies')}><h3>{words(1, 3)}</h3>"
                f"<div class='comment'><p>{words(5, 70)}</p></div><div class='comment'><p>{words(5, 70)}</p></div></{t}>",
        *before[3:6],
    ]
    around = [
        lambda text: f"<article data-main=1>{text}</article>", lambda text: f"<article data-main=1>{text}</article>",
        lambda text: f"<main data-main=1>{text}</main>",
        lambda text: f"<div {name('content', 'post', 'entry-content', 'article-body', 'story')} data-main=1>{text}</div>",
        lambda text: f"<main data-main=1><article>{text}</article></main>",
        lambda text: f"<div data-main=1>{text}</div>", lambda text: f"<section data-main=1>{text}</section>",
        lambda text: f"<div><div data-main=1>{text}</div></div>",
    ]
    pages = []
    for _ in range(number):
        text = f"<h1>{words(1, 9)}</h1>{paragraphs()}"
        if draw.random() < 0.3:  # parts inside the article that are not its text
            text += draw.choice(after[2:]) ().replace(" ", " data-main=0 ", 1) if draw.random() < 0.5 else (
                f"<div data-main=0 {name('share', 'tags', 'ad', 'related')}>{words(2, 20)}</div>" + paragraphs())
        if draw.random() < 0.1:  # nothing but text
            pages.append(f"<html data-main=1><body>{draw.choice([text, words(3, 60)])}</body></html>")
            continue
        page = "".join(p() for p in draw.sample(before, draw.randint(0, 4)))
        page += draw.choice(around)(text) + "".join(p() for p in draw.sample(after, draw.randint(0, 4)))
        pages.append(f"<html><head><title>{words(1, 5)}</title></head><body>{page}</body></html>")
    return pages


@cache
def trained_model() -> ContentModel:
    model = ContentModel()
    model.fit([PageTree(p, labelled=True).nodes for p in training_pages()])
    return model


def main_text(page: str, model: ContentModel) -> str:
    """The page's runs of main text in order, white space folded, joined by a space."""
    nodes = PageTree(page).nodes
    chances, _ = model.marginals(nodes)
    runs = (" ".join("".join(n.text).split()) for n, p in zip(nodes, chances) if n.tag == "text" and p >= 0.5)
    return " ".join(r for r in runs if r)


def extracted(html: Column, model: ContentModel) -> Column:
    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([main_text(p.as_py() or "", model) for p in pages], pa.string())

    return extract(html)


def extract_text(pages: DataFrame, model: ContentModel | None = None) -> DataFrame:
    """``pages`` with ``text``, the main text of its whole ``html``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are left out.
    Character references are decoded, white space inside a block becomes one space, and blocks are joined by one
    space.  Null and empty pages, and pages without main text, get an empty text; repeated rows are treated alike;
    an empty table stays empty.  A column named ``text`` is replaced.
    """
    return pages.withColumn("text", extracted(F.col("html"), model or trained_model()))

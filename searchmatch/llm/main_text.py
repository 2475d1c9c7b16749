"""Extracts the main text of web pages by a minimum cut between content and boilerplate.

A page is cut into blocks of text at its block elements. A logistic classifier, trained here on the
small made-up PAGES, gives each block a cost for being taken as content and one for boilerplate; they
are its capacities to the two terminals. Blocks next to each other, and neighbouring blocks of the same
container, are joined by edges whose capacity is the price of telling them apart, lower the further
apart they stand in the document tree. The cheapest cut, found by maximum flow, labels all blocks.

A null or empty page, and one without content, gives an empty text.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style head title template noscript svg iframe object select textarea button canvas".split())
#: A new element of these kinds ends an open one of the same kind in its container.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
BOILERPLATE_TAGS = frozenset("nav footer aside form menu dialog header".split())
CONTENT_TAGS = frozenset("article main".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer
    form header login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo related
    replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
CONTENT_NAMES = frozenset("article articlebody body content entry main post story text".split())
PARTING_COST = 1.5

#: Made up for training. Blocks that belong to the main text begin with a plus sign.
PAGES = """
<body><div>Home</div><nav><a>News</a><a>Sport</a></nav><article><h1>+Rain ends</h1><p>+It rained for days, and then it stopped.</p><p>+Yes.</p></article><footer>All rights reserved by us, 2020.</footer>
<body><div class="menu"><ul><li><a>One</a></li><li><a>Two</a></li></ul></div><div id="content"><h2>+On bees</h2><p>+Bees live in hives. <a>They</a> make honey.</p></div><div class="sidebar"><p>Read our other long pieces about bees, wasps and ants.</p></div>
<body><p><a>Skip</a></p><p>+The old mill stands by the river, and nobody has used it for a century.</p><p>+It has two wheels, one of which still turns in spring.</p><p><a>Next</a> <a>Last</a></p><p>Terms</p>
<body><header><p>The daily paper of the valley, since 1901.</p></header><main><p>+A bridge fell.</p><form><p>Your name, please, and your address.</p></form><p>+No one was hurt, the mayor said on Monday.</p></main><aside>Weather: rain, then sun, then rain.</aside>
<body><div class="post"><h1>+Soup</h1><p>+Boil water, add salt and leeks, and wait.</p><ul><li>+two leeks</li><li>+salt</li></ul><div class="comments"><p>I liked this soup very much, thank you for it.</p><p>So did I.</p></div></div><div class="ad">Buy pans now, they are cheap.</div>
<body><h1>+Late frost</h1><p>+Frost came in May.</p><ul><li>+apples</li><li>+early plums</li></ul><p>+Most of the fruit is lost.</p>
<body><p><a>Home</a> | <a>Archive</a> | <a>Help</a></p><h1>+A short walk</h1><h2>+The way there</h2><p>+Take the bus to the mill.</p><p>+Then walk.</p><ol><li>+Cross the bridge</li><li>+Turn left</li></ol><p>+It takes an hour, or two with children.</p><p><a>Back to top</a></p>
<body><div><a>Start</a></div><div><a>Maps</a></div><div><h2>+Tide table</h2><div>+High water is at noon today</div><div>+Low water is at six</div></div><div><a>Older</a> <a>Newer</a></div>
<body><ul><li><a>News</a></li><li><a>Weather</a></li></ul><h3>+Results</h3><table><tr><td>+First</td><td>+the red boat</td></tr><tr><td>+Second</td><td>+the blue boat</td></tr></table><p>+Eight boats took part.</p><ul><li><a>Print</a></li></ul>
<body><table><tr><td><a>Index</a></td><td>+In the year after the flood, the town moved up the hill, stone by stone.</td></tr></table><div>Contact</div>
"""


@dataclass
class Element:
    tag: str
    number: int
    depth: int
    boilerplate: bool
    content: bool
    above: int = 0


@dataclass
class Block:
    container: Element
    #: Whether the page marks its content, and this isn't in it.
    outside: bool = False
    link_chars: int = 0
    parts: list[str] = field(default_factory=list)
    text: str = ""


class BlockParser(HTMLParser):
    """Collects a page's blocks of text in order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack = [Element("", 0, 0, False, False)]
        self.blocks: list[Block] = []
        self.count = self.hidden = self.links = 0
        self.block: Block | None = None

    def end_block(self) -> None:
        if self.block:
            self.block.text = " ".join("".join(self.block.parts).split())
            if self.block.text:
                self.blocks.append(self.block)
            self.block = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data("\n")
        if tag == "a":
            self.links = 1
        if tag in INLINE or tag == "br":
            return
        self.end_block()
        if tag in VOID:
            return
        if tag in HIDDEN:
            self.hidden += 1
        if tag in SELF_CLOSING and self.stack[-1].tag == tag:
            self.close_to(len(self.stack) - 1)
        above = self.stack[-1]
        names: set[str] = set()
        if tag not in ("html", "body"):
            for key, value in attrs:
                if key in ("class", "id", "role") and value:
                    names.update(re.split("[^a-z]+", value.lower()))
        content, boilerplate = bool(names & CONTENT_NAMES) or tag in CONTENT_TAGS, bool(names & BOILERPLATE_NAMES)
        # the heading of an article is often in a header of its own
        boilerplate = boilerplate and not content or tag in BOILERPLATE_TAGS and not (tag == "header" and above.content)
        self.count += 1
        self.stack.append(Element(tag, self.count, above.depth + 1, above.boilerplate or boilerplate, above.content or content, above.number))

    def close_to(self, size: int) -> None:
        self.hidden -= sum(e.tag in HIDDEN for e in self.stack[size:])
        del self.stack[size:]

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        if tag in INLINE or tag in VOID:
            return
        self.end_block()
        for place in range(len(self.stack) - 1, 0, -1):
            if self.stack[place].tag == tag:
                self.close_to(place)
                break

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        self.handle_endtag(tag)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            if self.block is None:
                self.block = Block(self.stack[-1])
            self.block.parts.append(data)
            self.block.link_chars += self.links * len(data)


def read_blocks(html: str) -> list[Block]:
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    marked = any(b.container.content for b in parser.blocks)
    for block in parser.blocks:
        block.outside = marked and not block.container.content
    return parser.blocks


def block_features(block: Block) -> list[float]:
    words = block.text.count(" ") + 1
    return [
        1.0,
        block.container.boilerplate * 4.0,
        (block.container.content and not block.container.boilerplate) * 2.0,
        min(1.0, block.link_chars / len(block.text)),
        min(words, 20) / 20,
        float(bool(re.search(r"[.!?,;:]", block.text))),
        float(block.container.tag in HEADINGS),
        block.outside * 2.0,
    ]


@cache
def trained_weights(steps: int = 3000, rate: float = 0.3, decay: float = 0.01) -> tuple[float, ...]:
    """Log odds of content for each feature, from PAGES."""
    blocks = [b for page in PAGES.strip().split("\n") for b in read_blocks(page)]
    labels = np.array([b.text.startswith("+") for b in blocks], float)
    for b in blocks:
        b.text = b.text.removeprefix("+")
    features = np.array([block_features(b) for b in blocks])
    weights = np.zeros(features.shape[1])
    for _ in range(steps):
        weights += rate * (features.T @ (labels - 1 / (1 + np.exp(-features @ weights))) / len(labels) - decay * weights)
    return tuple(weights)


def source_side(capacities: list[dict[int, float]], source: int, sink: int) -> set[int]:
    """Nodes on the source's side of a minimum cut. ``capacities`` has those from each node and is used up."""
    while True:
        level, queue = {source: 0}, deque([source])
        while queue:
            node = queue.popleft()
            for other, capacity in capacities[node].items():
                if capacity > 1e-9 and other not in level:
                    level[other] = level[node] + 1
                    queue.append(other)
        if sink not in level:
            return set(level)
        onward = [iter(tuple(c)) for c in capacities]
        path = [source]
        while path:
            node = path[-1]
            if node == sink:
                steps = list(zip(path, path[1:]))
                flow = min(capacities[a][b] for a, b in steps)
                for a, b in steps:
                    capacities[a][b] -= flow
                    capacities[b][a] = capacities[b].get(a, 0.0) + flow
                path = path[: 1 + next(k for k, (a, b) in enumerate(steps) if capacities[a][b] <= 1e-9)]
                onward[path[-1]] = iter(tuple(capacities[path[-1]]))
                continue
            for other in onward[node]:
                if capacities[node][other] > 1e-9 and level.get(other) == level[node] + 1:
                    path.append(other)
                    break
            else:
                level[node] = -1
                path.pop()


def label_blocks(blocks: list[Block], weights: tuple[float, ...]) -> list[bool]:
    """Whether each block is content."""
    source, sink = len(blocks), len(blocks) + 1
    capacities: list[dict[int, float]] = [{} for _ in range(len(blocks) + 2)]
    last_in: dict[int, int] = {}
    for k, block in enumerate(blocks):
        odds = sum(w * x for w, x in zip(weights, block_features(block)))
        capacities[source][k], capacities[k][source] = max(odds, 0.0), 0.0
        capacities[k][sink], capacities[sink][k] = max(-odds, 0.0), 0.0
        own = block.container
        for other in {k - 1, last_in.get(own.number, -1)} - {-1}:
            near = blocks[other].container
            apart = 0 if near is own else (0.5 if near.above == own.above else 1) + abs(near.depth - own.depth)
            alike = near.boilerplate == own.boilerplate and near.content == own.content
            capacities[k][other] = capacities[other][k] = PARTING_COST / (1 + apart) * (1.0 if alike else 0.2)
        last_in[own.number] = k
    content = source_side(capacities, source, sink)
    return [k in content for k in range(len(blocks))]


def main_text(html: str | None, weights: tuple[float, ...]) -> str:
    blocks = read_blocks(html or "")
    return " ".join(b.text for b, keep in zip(blocks, label_blocks(blocks, weights)) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """All columns of ``pages`` and the ``text`` of their ``html``; a column of that name is replaced."""
    weights = trained_weights()

    def run(html: pa.Array) -> pa.Array:
        return pa.array((main_text(page.as_py(), weights) for page in html), pa.string())

    return pages.withColumn("text", F.arrow_udf(run, "string")("html"))

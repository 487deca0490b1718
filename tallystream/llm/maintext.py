"""The main text of web pages, by minimum-cut labelling of their text blocks.

Each block of text gets a cost for either label from its surroundings (menus, footers,
adverts and the like against articles), its links and its wording. Blocks that follow each
other or lie close in the document tree are joined by edges that cost something to cut. The
cheapest labelling is a minimum cut between the two labels."""

from __future__ import annotations

import re
from collections import Counter, deque
from dataclasses import dataclass, field
from html import unescape

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm.common import map_values, read_corpus

# Elements whose content is never shown as text.
HIDDEN = "script|style|noscript|template|title|textarea|select|option|svg|iframe|object|button|canvas|audio|video|math"
ATTRIBUTES = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+"""
# A slash before the end of a start tag closes svg and math elements only.
TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<(?:svg|math)(?=[\s/]){ATTRIBUTES}(?<=/)>"
                   rf"|<({HIDDEN})(?=[\s/>])[^>]*+>.*?(?:</\1\s*>|\Z)|<[!?][^>]*+>?"
                   rf"|<(/?)([a-zA-Z][^\s/>]*+)({ATTRIBUTES})>|</?[a-zA-Z][^>]*+>?", re.S | re.I)
MARKS = re.compile(r"""(?:^|\s)(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
MARK_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose end tag may be left out, by the start tags that end them. Any block ends a p.
ROW_GROUP = frozenset("td th tr thead tbody tfoot colgroup caption".split())
ENDED_BY = {"li": frozenset(["li"]), **dict.fromkeys(("dt", "dd"), frozenset(["dt", "dd"])),
            **dict.fromkeys(("td", "th"), frozenset(["td", "th"])), "tr": frozenset("td th tr colgroup caption".split()),
            **dict.fromkeys(("thead", "tbody", "tfoot"), ROW_GROUP)}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Costs: above 0 speaks for main text, below 0 against it. STRONG outweighs all edges of a block.
STRONG = 20
ELEMENT_COST = {"nav": -STRONG, "footer": -STRONG, "aside": -STRONG, "form": -STRONG, "menu": -STRONG, "dialog": -STRONG,
                "header": -STRONG, "figcaption": 1, "article": 6, "main": 4, "body": 0, "p": 1, "blockquote": 1, "pre": 1}
# Words in class, id, role and itemprop.
MARK_COST = dict.fromkeys(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr
    notice sidebar menu nav navbar navigation footer header masthead breadcrumb breadcrumbs comment comments disqus reply
    replies respond share sharing social related recommended newsletter subscribe signup login popup modal overlay widget
    toolbar pagination pager copyright legal disclaimer skip search complementary contentinfo""".split(), -STRONG)
# Names such as "has-sidebar" or "comments-open" tell of something elsewhere on the page.
STATE_WORDS = frozenset("has have with without no not is are free open closed enabled disabled active inactive on off".split())
MARK_COST |= dict.fromkeys("article content post entry story main body text prose".split(), 3)
NEXT_EDGE, SIBLING_EDGE = 1, 1


@dataclass
class Block:
    """A run of text between block-level tags, and the element it is in."""
    text: str
    parent: int
    linked: int = 0


@dataclass
class Element:
    """An element by its number in page order. `wrapper` says that it may surround the whole
    page: only its name or class speaks against it, and that can be wrong."""
    name: str
    number: int
    parent: int
    cost: float
    article: bool = False
    wrapper: bool = False
    titled: bool = False  # it is, or holds, what main text has: a first heading, a main part, an article


@dataclass
class PageReader:
    """Collects a page's blocks while its tags go by."""
    open: list[Element] = field(default_factory=lambda: [Element("", 0, 0, 0.0)])
    seen: list[Element] = field(default_factory=list)
    names: Counter[str] = field(default_factory=Counter)  # of the open elements
    blocks: list[Block] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    links: int = 0
    linked: int = 0

    def text(self, piece: str) -> None:
        if piece:
            self.parts.append(piece)
            if self.links:
                self.linked += len(piece.strip())

    def end_block(self) -> None:
        text = " ".join(unescape("".join(self.parts)).split()) if self.parts else ""
        if text:
            self.blocks.append(Block(text, self.open[-1].number, min(self.linked, len(text))))
        self.parts, self.linked = [], 0

    def start(self, name: str, attributes: str) -> None:
        if name == "a":
            self.links += 1
        if name in INLINE:
            return
        self.end_block()
        if name in VOID:
            return
        while self.open[-1].name == "p" or self.open[-1].name in ENDED_BY.get(name, ()):
            self.close()
        top = self.open[-1]
        cost = ELEMENT_COST.get(name, 0)
        article = top.article or name in ("article", "main")
        if name == "header" and article:
            cost = 0  # an article's own heading
        wrapper = cost > -STRONG or name == "form"
        for marks in MARKS.findall(attributes) if attributes else ():
            names = [[w.lower() for w in MARK_WORDS.findall(mark)] for mark in " ".join(marks).split()]
            found = [MARK_COST.get(w, 0) for words in names if STATE_WORDS.isdisjoint(words) for w in words]
            cost += min([0, *found]) or max([0, *found])
        if name in ("body", "html"):
            cost = max(cost, 0)
        titled = name in ("h1", "main", "form") or name == "article" and cost > 0
        self.seen.append(Element(name, len(self.seen) + 1, top.number, cost, article, wrapper, titled))
        self.open.append(self.seen[-1])
        self.names[name] += 1

    def close(self) -> str:
        """Close the innermost element and return its name."""
        name = self.open.pop().name
        self.names[name] -= 1
        return name

    def end(self, name: str) -> None:
        if name == "a":
            self.links = max(0, self.links - 1)
        if name in INLINE:
            return
        self.end_block()
        if self.names[name]:  # else a stray end tag
            while self.close() != name:
                pass


def surroundings(elements: list[Element], blocks: list[Block]) -> list[float]:
    """What each element's name and class, and those around it, say about text in it.

    Everything in boilerplate is boilerplate. An element that may be a wrapper is not if it
    holds most of the page's text that is no link, and a title."""
    chars = [0] * (len(elements) + 1)
    for block in blocks:
        chars[block.parent] += len(block.text) - block.linked
    titled = [False, *(e.titled for e in elements)]
    for e in reversed(elements):  # an element comes after those around it
        chars[e.parent] += chars[e.number]
        titled[e.parent] |= titled[e.number]
    costs = [0.0]
    for e in elements:
        around, cost = costs[e.parent], e.cost
        if cost <= -STRONG / 2 and e.wrapper and titled[e.number] and 2 * chars[e.number] > chars[0]:
            cost = 0
        costs.append(-STRONG if around == -STRONG or cost <= -STRONG / 2 else around + cost)
    return costs


def read_blocks(html: str) -> tuple[list[Block], list[float]]:
    """A page's text blocks in order, and what their surroundings say about each; malformed
    markup is read as browsers do, roughly."""
    reader, at = PageReader(), 0
    for m in TOKEN.finditer(html):
        reader.text(html[at:m.start()])
        at = m.end()
        if m[3]:
            (reader.end if m[2] else reader.start)(*((m[3].lower(),) if m[2] else (m[3].lower(), m[4])))
    reader.text(html[at:])
    reader.end_block()
    costs = surroundings(reader.seen, reader.blocks)
    return reader.blocks, [costs[block.parent] for block in reader.blocks]


def block_cost(block: Block, around: float) -> float:
    """How much speaks for a block being main text."""
    share = block.linked / len(block.text)
    words = block.text.count(" ") + 1
    return around + min(words, 40) / 10 - 0.5 - 6 * (share > 0.6) * (words < 30)


def edges(blocks: list[Block]) -> dict[tuple[int, int], float]:
    """What it costs to label two near blocks differently: neighbours, more so in one
    element, and successive blocks of one element."""
    cut: dict[tuple[int, int], float] = {}
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if i:
            cut[i - 1, i] = NEXT_EDGE
        if block.parent in last:
            pair = last[block.parent], i
            cut[pair] = cut.get(pair, 0) + SIBLING_EDGE
        last[block.parent] = i
    return cut


def minimum_cut(costs: list[float], cut: dict[tuple[int, int], float]) -> list[bool]:
    """The labelling with the least total cost: a node labelled False pays its cost if that
    is above 0, one labelled True if it is below, and an edge between labels its weight.

    A node that outweighs its edges has its own label in a cheapest labelling, so it is
    settled first and passes its edges on to its neighbours as costs. What is left above 0
    sends its cost along the shortest ways to nodes below. Where it finds none, all that it
    still reaches is on its side of the cut, and no later way leads through there."""
    costs = list(costs)
    near: list[dict[int, float]] = [{} for _ in costs]
    for (a, b), weight in cut.items():
        near[a][b] = near[a].get(b, 0) + weight
        near[b][a] = near[b].get(a, 0) + weight
    label: list[bool | None] = [None] * len(costs)
    waiting = deque(range(len(costs)))
    while waiting:
        i = waiting.popleft()
        if label[i] is None and abs(costs[i]) >= sum(near[i].values()):
            label[i] = costs[i] > 0
            for j, weight in near[i].items():
                costs[j] += weight if label[i] else -weight
                del near[j][i]
                waiting.append(j)
            near[i] = {}
    for start in [i for i, known in enumerate(label) if known is None]:
        while label[start] is None and costs[start] > 1e-9:
            path, reached = _way_down(start, costs, near, label)
            if not path:
                for i in reached:
                    label[i] = True
                break
            flow = min(costs[start], -costs[path[-1]], *[near[a][b] for a, b in zip(path, path[1:])])
            costs[start] -= flow
            costs[path[-1]] += flow
            for a, b in zip(path, path[1:]):
                near[a][b] -= flow
                near[b][a] += flow
    return [bool(known) for known in label]


def _way_down(start: int, costs: list[float], near: list[dict[int, float]], label: list[bool | None]
              ) -> tuple[list[int], dict[int, int | None]]:
    """The shortest way with free capacity to a node below 0, if any, and all nodes reached."""
    before: dict[int, int | None] = {start: None}
    waiting = deque([start])
    while waiting:
        i = waiting.popleft()
        if costs[i] < -1e-9:
            path = [i]
            while (i := before[path[-1]]) is not None:
                path.append(i)
            return path[::-1], before
        for j, free in near[i].items():
            if free > 1e-9 and j not in before and label[j] is None:
                before[j] = i
                waiting.append(j)
    return [], before


def main_text(html: str | None) -> str:
    """The main text of a page: its blocks joined by single spaces; empty for a null, an
    empty page or one of boilerplate only."""
    blocks, around = read_blocks(html or "")
    kept = minimum_cut(list(map(block_cost, blocks, around)), edges(blocks))
    return " ".join(b.text for b, keep in zip(blocks, kept) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """`page_id`, `url`, `text` and `n_chars` (code points) of every page. Repeated rows and
    null ids or urls stay as they are. Other input columns are ignored."""
    return (pages.select("page_id", "url", map_values(main_text, "string")("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages."""
    return extract_main_text(read_corpus(spark, folder, "pages"))

"""Main text of web pages from a tree-structured graphical model.

Every element of a page is a node that is either content or not. What an element
looks like speaks for one or the other, and so does the state of its parent.
Messages pass from the leaves to the root and back (sum-product), which gives the
exact probability that an element is content given the whole page. Both kinds of
evidence are counted from labelled pages.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

# Elements without an end tag, elements whose inside is not markup, and elements that flow within a line of text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe xmp".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small
    span strike strong sub sup time tt u var wbr""".split())
# A start tag on the left ends an open element on the right.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"}, "body": {"head"},
}
_NEVER_TEXT = frozenset("head script style textarea noscript template iframe xmp form button select svg object".split())
# A quote opens a value only right after an equals sign, and only if it is closed; any other is a character like the rest.
_VALUE = r"""\s*+=\s*+(?:"[^"]*"|'[^']*'|[^\s>]*+)"""
_TAG = re.compile(rf"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[\s/]++|[^\s/>][^\s/>=]*+(?:{_VALUE})?+)*+)(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Words in class, id and role that tell an element's purpose.
HINTS = {
    "away": """nav navigation menu breadcrumb breadcrumbs header masthead footer sidebar aside widget ad ads advert advertisement
        sponsored sponsor promo banner cookie cookies consent notice alert popup modal newsletter subscribe share social related
        recommended comment comments disqus reply replies respond login search pagination pager toolbar legal copyright""",
    "main": "article content main post story entry body text prose",
}
_HINT = {word: kind for kind, words in HINTS.items() for word in words.split()}
_STATES = frozenset("has have no with without is".split())  # names such as has-comments tell what an element has, not what it is


@dataclass
class Node:
    """One element: its place in the tree, what its names hint at, and the size of the text directly in it."""

    tag: str
    parent: int
    hint: str = "none"
    own: int = 0
    linked: int = 0
    label: int | None = None


@dataclass
class Page:
    nodes: list[Node] = field(default_factory=list)
    texts: list[tuple[int, int, str]] = field(default_factory=list)  # node, block, raw text


def _hint(tag: str, attributes: str) -> str:
    """What the names of an element speak for: ``away``, ``main``, ``both`` or ``none``."""
    kinds = {_HINT[tag]} if tag in _HINT and tag != "body" else set()
    for name in (name for value in _NAMES.findall(attributes) for name in value.strip("\"'").split()):
        words = [w.lower() for w in _NAME_PARTS.findall(name)]
        if words and words[0] not in _STATES:
            found = {_HINT[w] for w in words if w in _HINT and w != "body"}
            kinds |= {"away"} if "away" in found else found  # post-footer is a footer
    return "both" if len(kinds) == 2 else kinds.pop() if kinds else "none"


def parse(source: str) -> Page:
    """Tree of a page, forgiving missing and crossed end tags. Inline elements belong to their block."""
    page = Page([Node("#root", -1)])
    stack, block, at = [("#root", 0)], 0, 0
    links = 0
    opened: Counter[str] = Counter()  # elements on the stack by name, so that end tags without a start cost nothing

    def text(raw: str) -> None:
        if raw:
            node = stack[-1][1]
            page.texts.append((node, block, raw))
            size = len(raw) if not raw.isspace() else 0
            page.nodes[node].own += size
            page.nodes[node].linked += size if links else 0

    while match := _TAG.search(source, at):
        text(source[at : match.start()])
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if match[1]:
            if not opened[tag]:
                continue
            depth = next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag)
            if tag in INLINE and any(name not in INLINE for name, _ in stack[depth:]):
                continue
            closed = stack[depth:]
            del stack[depth:]
        else:
            closed = []
            if tag not in INLINE:
                ends = CLOSES.get(tag, {"p"} if tag not in VOID or tag == "hr" else set())
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i][0] in ends:
                        closed = stack[i:]
                        del stack[i:]
                        break
                    if stack[i][0] not in INLINE and stack[i][0] not in ("p", "td", "th"):
                        break
        opened.subtract(name for name, _ in closed)
        links = max(0, links - sum(name == "a" for name, _ in closed))
        if tag not in INLINE or any(name not in INLINE for name, _ in closed):
            block += 1
        if match[1]:
            continue
        if tag == "br":
            text(" ")
        if tag in VOID:
            continue
        node = stack[-1][1]
        if tag not in INLINE:
            page.nodes.append(Node(tag, node, _hint(tag, match[3])))
            node = len(page.nodes) - 1
            if "data-content=" in match[3]:
                page.nodes[node].label = int('data-content="1"' in match[3])
        stack.append((tag, node))
        opened[tag] += 1
        links += tag == "a"
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])", re.I).search(source, at)
            at = end.start() if end else len(source)
    text(source[at:])
    return page


def _looks(node: Node) -> tuple[str, str]:
    size = "no" if not node.own else "long" if node.own > 80 else "short"
    text = f"{size} text{', mostly links' if 2 * node.linked > node.own else ''}"
    return f"{node.tag} with{'' if node.own else 'out'} text", text


class ContentModel:
    """Log potentials from smoothed counts of labelled pages.

    One kind ties a node's looks to its state; the other ties it to its parent's
    state, depending on what the names of both hint at: unnamed elements mostly
    follow their parent.
    """

    def __init__(self, pages: Iterable[str], smooth: float = 0.1):
        looks, steps, total = Counter(), Counter(), Counter()
        for page in map(parse, pages):
            for node in page.nodes[1:]:
                above = page.nodes[node.parent].label or 0
                node.label = above if node.label is None else node.label
                steps[page.nodes[node.parent].hint, node.hint, above, node.label] += 1
                total[node.label] += 1
                looks.update((look, node.label) for look in _looks(node))
        self.looks = {look: tuple(math.log((looks[look, s] + smooth) / (total[s] + 2 * smooth)) for s in (0, 1)) for look, _ in looks}
        hints = ("away", "main", "both", "none")
        self.step = {(over, own): [[math.log((steps[over, own, a, b] + smooth) / (steps[over, own, a, 0] + steps[over, own, a, 1] + 2 * smooth))
                                    for b in (0, 1)] for a in (0, 1)] for over in hints for own in hints}

    def marginals(self, page: Page) -> list[float]:
        """Probability of being content for every node, by one upward and one downward pass."""
        nodes = page.nodes
        if len(nodes) == 1:  # text without any structure
            return [1.0]
        belief = [[0.0, 0.0] for _ in nodes]
        for state, node in zip(belief, nodes):
            for look in _looks(node):
                off, on = self.looks.get(look, (0.0, 0.0))
                state[0] += off
                state[1] += on
        belief[0] = [0.0, -30.0]  # the page itself is no content
        up = [(0.0, 0.0)] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):  # children stand behind their parents
            (off, on), step = belief[i], self.step[nodes[nodes[i].parent].hint, nodes[i].hint]
            up[i] = tuple(_log_sum(step[a][0] + off, step[a][1] + on) for a in (0, 1))
            above = belief[nodes[i].parent]
            above[0] += up[i][0]
            above[1] += up[i][1]
        for i in range(1, len(nodes)):
            above = belief[nodes[i].parent]
            step = self.step[nodes[nodes[i].parent].hint, nodes[i].hint]
            rest = (above[0] - up[i][0], above[1] - up[i][1])
            for b in (0, 1):
                belief[i][b] += _log_sum(rest[0] + step[0][b], rest[1] + step[1][b])
            top = max(belief[i])  # keeps sums small in deep trees
            belief[i] = [belief[i][0] - top, belief[i][1] - top]
        return [1 / (1 + math.exp(min(off - on, 700))) for off, on in belief]

    def main_text(self, source: str | None) -> str:
        """Content blocks in page order, joined by blank lines; empty if there are none."""
        page = parse(source or "")
        content = self.marginals(page)
        barred = [False] * len(page.nodes)
        for i, node in enumerate(page.nodes[1:], 1):
            barred[i] = barred[node.parent] or node.tag in _NEVER_TEXT
        blocks: dict[int, list[str]] = {}
        for node, block, raw in page.texts:
            if content[node] >= 0.5 and not barred[node]:
                blocks.setdefault(block, []).append(raw)
        texts = (" ".join(html.unescape("".join(parts)).split()) for parts in blocks.values())
        return "\n\n".join(t for t in texts if t)


def _log_sum(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def extract_main_text(pages: DataFrame, model: ContentModel) -> DataFrame:
    """Replaces ``html`` by ``main_text``, the page's text without menus, notices, adverts, forms, comments and markup.

    Null, empty and text-free pages give an empty text. Repeated rows get equal texts, and an empty table stays empty. An
    existing ``main_text`` is replaced.
    """
    pages = pages.drop("main_text")
    kept = [f for f in pages.schema if f.name != "html"]
    schema = StructType([*kept, StructField("main_text", StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([model.main_text(source.as_py()) for source in batch["html"]], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in kept), texts], schema.names)

    return pages.mapInArrow(extract, schema)

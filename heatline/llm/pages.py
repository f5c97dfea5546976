"""Main text of web pages by minimum-cut labelling of their blocks.

A page's text falls into blocks between block-level tags. A linear classifier
over tags, class names, length and links says how strongly each block is content
or boilerplate; these costs are the capacities to source and sink. Neighbouring
blocks, and blocks of one parent, are tied by edges that weigh more the closer
they stand in the page's tree. The minimum cut gives the cheapest labelling.

Defined results: a NULL or empty page, and one without content blocks, has an
empty text. An unclosed comment, script, style, textarea or title reaches to the
page's end; of other elements without text of the page, an unclosed tag hides nothing.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatline.llm.store import map_batches

TAG = re.compile(r"""<(?:(!--)|(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|[/!?a-zA-Z][^>]*+>)""")
ATTRIBUTE = re.compile(r"""(?i)(?<![^\s"'/])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
#: Names of what surrounds a text. Those of the first group are never part of it, others may be, as in "notice of 1850".
HINT = re.compile(
    r"""(?i)(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?:(ads?|advert\w*|sponsor\w*|cookies?|consent|sidebar|comments?|disqus|newsletter|subscribe)|promo\w*|notice|banner|
    share|social|related|menu|nav|navbar\w*|navigation\w*|breadcrumbs?|footer|(header)|popup|modal|dialog)(?![a-z])""",
    re.X,
)
#: Elements whose content is no text of the page, and those of them that reach to the page's end if unclosed.
SILENT = {"script", "style", "noscript", "template", "textarea", "select", "button", "svg", "iframe", "object", "title"}
RAW = {"script", "style", "textarea", "title"}
#: Elements without content. Head counts as one, as its end tag may be missing and all that can stand in it is silent or void.
VOID = {"head", "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BOILERPLATE = {"nav", "footer", "aside", "form", "menu", "dialog"}
MAIN = {"article", "main"}
#: Elements that hold one block each, and the plain characters of a block that is surely text.
LEAVES = {"p", "li", "blockquote", "pre", "td", "th", "dd", "dt", *HEADINGS}
PARAGRAPH = 80
#: Signs of boilerplate: a name that may also stand in a text; an element made for it, or a name that leaves no doubt.
HINTED, SURE = 1, 2


class Block:
    """A block of text: its parts, how many of its characters are linked, and the numbers of the elements around it."""

    __slots__ = ("linked", "parts", "path", "text")

    def __init__(self, path: tuple[int, ...]):
        self.parts, self.linked, self.path, self.text = [], 0.0, path, ""

    @property
    def plain(self) -> float:
        """Characters that are not linked."""
        return len(self.text) * (1 - self.linked)


class Element:
    __slots__ = ("attributes", "name")

    def __init__(self, name: str, attributes: str):
        self.name, self.attributes = name, attributes

    def sign(self, inside: bool) -> int:
        """Whether tag, class, id or role speak for boilerplate.

        Ids of headings, and of sections in the main element, are made from their titles and say nothing. A header in the
        main element holds the title.
        """
        if self.name in BOILERPLATE or self.name == "header" and not inside:
            return SURE
        found = 0
        for kind, *values in ATTRIBUTE.findall(self.attributes) if self.attributes and self.name != "body" else ():
            if kind.lower() == "id" and (self.name in HEADINGS or inside and self.name == "section"):
                continue
            for value in values:
                for sure, header in HINT.findall(value):
                    if not (inside and header):
                        found = max(found, SURE if sure or not inside else HINTED)
        return found


def ends_of(html: str, name: str) -> dict[int, int]:
    """For each closed element of this name, the end of its start tag and that of its end tag."""
    opened, ends = [], {}
    for tag in re.finditer(rf"""(?i)<(/?){name}(?=[\s/>])((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""", html):
        if tag[1]:
            if opened:
                ends[opened.pop()] = tag.end()
        elif not (name == "svg" and tag[2].endswith("/")):
            opened.append(tag.end())
    return ends


def blocks_of(html: str) -> tuple[list[Block], list[Element]]:
    """The blocks of a page, and its elements by number."""
    stack, elements = [("", 0)], [Element("", "")]  # names and numbers of open elements
    out, now, links, at = [], None, 0, 0
    ends: dict[str, dict[int, int]] = {}

    def close() -> None:
        nonlocal now
        if now and (text := " ".join("".join(now.parts).split())):
            now.text, now.linked = text, min(1.0, now.linked / len(text))
            out.append(now)
        now = None

    while True:
        tag = TAG.search(html, at)
        if (end := tag.start() if tag else len(html)) > at:
            if now is None:
                now = Block(tuple(e[1] for e in stack if e[0] not in INLINE))
            now.parts.append(text := unescape(html[at:end]))
            now.linked += len(text) if links else 0
        if not tag:
            close()
            return out, elements
        at, (comment, closing, name, rest) = tag.end(), tag.groups()
        if comment:
            at = (html.find("-->", at) + 3) or len(html) + 1
            at = len(html) if at == 2 or at > len(html) else at
            continue
        if not name:
            continue
        name = name.lower()
        if name not in INLINE:
            close()
        elif name == "br" and now:
            now.parts.append(" ")
        if name in SILENT - RAW:
            if not closing:
                if name not in ends:
                    ends[name] = ends_of(html, name)
                at = ends[name].get(at, at)
        elif name in RAW and not closing:
            over = re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.I).search(html, at)
            at = over.end() if over else len(html)
        elif closing:
            if (depth := next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == name), 0)):
                del stack[depth:]
        elif name not in VOID:
            if name in ("p", "li") and any(e[0] == name for e in stack[-4:]):  # these end where the next one begins
                del stack[next(k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == name) :]
            stack.append((name, len(elements)))
            elements.append(Element(name, rest))
        links = any(e[0] == "a" for e in stack) if name == "a" or closing else links


def main_element(blocks: list[Block], elements: list[Element]) -> int:
    """The number of the element that holds the main text.

    That is the article or main element with most plain text, what is surely something else left out. A page without
    these has it where most plain text stands together: a block counts for its parent, and less for the one above.
    """
    inner = {k for k, e in enumerate(elements) if e.name in MAIN}
    weights: dict[int, float] = {}
    for block in blocks:
        sure = 0
        for depth in range(len(block.path) - 1, -1, -1):
            number = block.path[depth]
            if number in inner and not sure:
                weights[number] = weights.get(number, 0) + block.plain
            sure = sure or elements[number].sign(True) == SURE
    if weights:
        return max(weights, key=lambda k: (weights[k], k))
    # Some pages have a form or an element with a doubtful name around everything.
    usable = [b for b in blocks if not any(elements[k].name in BOILERPLATE - {"form"} or elements[k].name == "header" for k in b.path)]
    clean = [b for b in usable if not any(elements[k].sign(False) for k in b.path)]
    for block in clean if any(b.plain >= PARAGRAPH for b in clean) else usable:
        above = block.path[:-1] if elements[block.path[-1]].name in LEAVES else block.path
        for number, share in zip(reversed(above), (1.0, 0.6, 0.3), strict=False):
            weights[number] = weights.get(number, 0) + share * block.plain
    return max(weights, key=lambda k: (weights[k], k), default=0)


def preferences(blocks: list[Block], elements: list[Element]) -> list[int]:
    """Per block: above zero for content, below for boilerplate.

    What an element is called says nothing if the main element is in it. A mere hint costs less the more plain text there is.
    """
    main = main_element(blocks, elements)
    around = next((set(b.path[: b.path.index(main) + 1]) for b in blocks if main in b.path), set())
    named, found = elements[main].name in MAIN, []
    signs: dict[tuple[int, bool], int] = {}
    for block in blocks:
        inside, sign = main in block.path, 0
        for number in block.path:
            inside = inside or elements[number].name in MAIN
            if number not in around:
                if (number, inside) not in signs:
                    signs[number, inside] = elements[number].sign(inside)
                sign = max(sign, signs[number, inside])
        title = elements[block.path[-1]].name == "h1"
        cost = 14 if sign == SURE else max(0.0, 14 - block.plain / 25) if sign else 0
        links = (2 if inside and named and not sign or title else 6) * block.linked
        length = min(3.0, len(block.text) / 60)
        found.append(round(10 * (-2 + 5 * (inside or title) - cost + length + (block.text[-1] in ".!?:") - links)))
    return found


def tie(a: tuple[int, ...], b: tuple[int, ...]) -> int:
    """Cost of labelling two blocks differently: more the fewer elements lie between them in the tree."""
    common = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return 30 // (1 + len(a) + len(b) - 2 * common)


def source_side(preferences: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Blocks on the content side of the minimum cut, by shortest augmenting paths."""
    room: list[dict[int, int]] = [{} for _ in preferences]
    for a, b, weight in edges:
        if weight:
            room[a][b] = room[a].get(b, 0) + weight
            room[b][a] = room[b].get(a, 0) + weight
    supply, drain = [max(0, p) for p in preferences], [max(0, -p) for p in preferences]
    while True:
        came = {k: -1 for k, s in enumerate(supply) if s}
        queue, end = deque(came), None
        while queue:
            node = queue.popleft()
            if drain[node]:
                end = node
                break
            for other, free in room[node].items():
                if free and other not in came:
                    came[other] = node
                    queue.append(other)
        if end is None:
            return [k in came for k in range(len(preferences))]
        path = [end]
        while came[path[-1]] >= 0:
            path.append(came[path[-1]])
        flow = min([drain[end], supply[path[-1]], *(room[a][b] for b, a in zip(path, path[1:], strict=False))])
        drain[end] -= flow
        supply[path[-1]] -= flow
        for b, a in zip(path, path[1:], strict=False):
            room[a][b] -= flow
            room[b][a] += flow


def main_text(html: str | None) -> str:
    """The page's content blocks, each with single spaces, joined by an empty line."""
    found, elements = blocks_of(html or "")
    edges, last = [], {}
    for k, block in enumerate(found):
        path = block.path
        if k:
            edges.append((k - 1, k, tie(found[k - 1].path, path)))
        if (before := last.get(path[:-1], k - 1)) < k - 1:
            edges.append((before, k, tie(found[before].path, path)))
        last[path[:-1]] = k
    content = source_side(preferences(found, elements), edges)
    return "\n\n".join(block.text for block, keep in zip(found, content, strict=True) if keep)


def page_texts(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Per row of ``pages``: key, url and ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py()) for x in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], names=["page_id", "url", "text"])

    chosen = pages.select(F.col(key).cast("bigint"), F.col(url), F.col(html))
    return map_batches(chosen, run, "page_id bigint, url string, text string").withColumnsRenamed({"page_id": key, "url": url})

"""Main text of web pages by a minimum cut between content and boilerplate.

A page is a row of text blocks.  Each block's markup and wording vote for
content or boilerplate, and the votes become capacities to the two terminals
of a graph.  Blocks next to one another, and blocks under one parent, are
joined by edges that cost something to cut.  The maximum flow gives the
labelling with the least total cost: a weak block follows its surroundings,
a block with a clear vote doesn't.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from kestrel.llm.arrays import pieces

#: Elements whose text is never shown as text of the page.
HIDDEN = {"script", "style", "noscript", "template", "head", "title", "form", "button", "select", "textarea",
          "svg", "math", "iframe", "object", "canvas", "audio", "video", "datalist", "dialog"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
          "img", "label"}
#: An element of these ends an open one of the same group.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ENDS_PARAGRAPH = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1", "h2", "h3",
                  "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul"}
SCOPES = {"ul", "ol", "dl", "table", "div", "section", "article", "aside", "body", "td", "th", "main"}
BOILERPLATE_TAGS = {"nav", "footer", "aside", "menu"}
BOILERPLATE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "alert", "dialog", "menu", "menubar"}
#: Elements whose own names say nothing of what stands in them: whole pages and headings.
UNNAMED = {"html", "body", "main", "article", "h1", "h2", "h3", "h4", "h5", "h6"}
#: Words of class and id names that mark menus, notices, adverts, comments and the like.
BOILERPLATE_NAMES = re.compile(
    r"(?<!\bno)(?<!\bhas)(?<!\bwith)(?<!\bwithout)(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|masthead|menu|modal|"
    r"nav|navbar|navigation|newsletter|notices?|pager|pagination|popup|promo\w*|recommended|related|replies|reply|respond|"
    r"share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget|site-?header|page-?header|topbar)(?=$|[\s_-])")
NEXT_TO, SAME_PARENT = 1.0, 0.5


@dataclass
class Element:
    tag: str
    number: int
    hidden: bool = False
    article: bool = False
    boilerplate: bool = False
    link: bool = False


@dataclass
class Block:
    text: str
    parent: int
    vote: float


@dataclass
class PageReader(HTMLParser):
    """Cuts a page into blocks of text, each with its vote."""

    blocks: list[Block] = field(default_factory=list)

    def __post_init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("", 0)]
        self.count = 0
        self.parts: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            own = next(e for e in reversed(self.open) if e.tag not in INLINE)
            words = text.count(" ") + 1
            vote = -1.0 + min(words, 40) / 20 + 0.5 * (text[-1] in ".!?…:\"'”»")
            vote += 4 * own.article + 1 * (own.tag in ("h1", "p", "blockquote", "pre"))
            vote -= 4 * min(1.0, self.linked / len(text)) * (not own.article)
            self.blocks.append(Block(text, own.number, -12.0 if own.boilerplate else vote))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
        if tag in VOID:
            return
        if tag == "body":  # ends a head that was left open
            while len(self.open) > 1 and self.open[-1].tag != "html":
                self.open.pop()
        if tag in ENDS_PARAGRAPH:
            self._close({"p"}, SCOPES - {"p"})
        if tag in CLOSES and tag != "p":
            self._close(CLOSES[tag], SCOPES - CLOSES[tag])
        above = self.open[-1]
        values = {k: (v or "").lower() for k, v in attributes}
        named = values.get("class", "") + " " + values.get("id", "")
        article = above.article or tag in ("article", "main") or values.get("role") in ("main", "article")
        boilerplate = (above.boilerplate or tag in BOILERPLATE_TAGS or tag == "header" and not above.article
                       or values.get("role") in BOILERPLATE_ROLES
                       or tag not in UNNAMED and bool(BOILERPLATE_NAMES.search(named)))
        hidden = (above.hidden or tag in HIDDEN or "hidden" in values or values.get("aria-hidden") == "true"
                  or "display:none" in values.get("style", "").replace(" ", ""))
        self.count += 1
        self.open.append(Element(tag, self.count, hidden, article, boilerplate, above.link or tag == "a"))

    def _close(self, tags: set[str], scopes: set[str]) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in tags:
                del self.open[at:]
                return
            if self.open[at].tag in scopes:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self._close({tag}, set() if tag in SCOPES else {"body"} | (SCOPES if tag in INLINE or tag == "p" else set()))

    def handle_data(self, data: str) -> None:
        if not self.open[-1].hidden:
            self.parts.append(data)
            if self.open[-1].link:
                self.linked += len(data)

    def close(self) -> None:
        super().close()
        self.end_block()


def minimum_cut(votes: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay on the source's side of the minimum cut.

    A positive vote is a capacity from the source, a negative one a capacity
    to the sink; an edge costs its weight if its ends are parted.  Flow goes along shortest paths,
    a whole layer at a time.
    """
    n = len(votes)
    source, sink = n, n + 1
    to: list[int] = []
    room: list[float] = []
    leaving: list[list[int]] = [[] for _ in range(n + 2)]

    def join(a: int, b: int, there: float, back: float) -> None:
        for x, y, capacity in ((a, b, there), (b, a, back)):
            leaving[x].append(len(to))
            to.append(y)
            room.append(capacity)

    for node, vote in enumerate(votes):
        join(*((source, node) if vote > 0 else (node, sink)), abs(vote), 0.0)
    for a, b, weight in edges:
        join(a, b, weight, weight)
    while True:
        layer = [-1] * (n + 2)
        layer[source] = 0
        queue = deque([source])
        while queue:
            node = queue.popleft()
            for edge in leaving[node]:
                if room[edge] > 1e-9 and layer[to[edge]] < 0:
                    layer[to[edge]] = layer[node] + 1
                    queue.append(to[edge])
        if layer[sink] < 0:
            return [at >= 0 for at in layer[:n]]
        tried = [0] * (n + 2)
        path: list[int] = []
        node = source
        while True:
            if node == sink:
                flow = min(room[edge] for edge in path)
                for edge in path:
                    room[edge] -= flow
                    room[edge ^ 1] += flow
                full = next(at for at, edge in enumerate(path) if room[edge] <= 1e-9)
                node = to[path[full] ^ 1]
                del path[full:]
            while tried[node] < len(leaving[node]):
                edge = leaving[node][tried[node]]
                if room[edge] > 1e-9 and layer[to[edge]] == layer[node] + 1:
                    break
                tried[node] += 1
            else:
                if node == source:
                    break
                node = to[path.pop() ^ 1]
                tried[node] += 1
                continue
            path.append(edge)
            node = to[edge]


def main_text(html: str | None) -> str:
    """The page's content blocks in page order, joined by spaces."""
    reader = PageReader()
    reader.feed(html or "")
    reader.close()
    blocks = reader.blocks
    edges, last = [], {}
    for at, block in enumerate(blocks):
        if at:
            edges.append((at - 1, at, NEXT_TO))
        if block.parent in last:
            edges.append((last[block.parent], at, SAME_PARENT))
        last[block.parent] = at
    content = minimum_cut([block.vote for block in blocks], edges)
    return " ".join([block.text for block, keep in zip(blocks, content) if keep])


def extract_pages(pages: DataFrame) -> DataFrame:
    """The columns of ``pages`` other than ``html``, with ``text`` and ``n_chars`` (its code points).

    Null and empty pages, and those of boilerplate alone, have an empty text.
    Broken markup is read as browsers do: open elements end where they must.
    Columns named ``text`` or ``n_chars`` are replaced; repeated rows stay.
    """
    kept = [c for c in pages.columns if c not in ("html", "text", "n_chars")]
    schema = T.StructType([*(pages.schema[c] for c in kept), T.StructField("text", T.StringType()),
                           T.StructField("n_chars", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "html"):
            texts = [main_text(html) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=schema.names)

    return pages.select(*kept, "html").mapInArrow(run, schema)

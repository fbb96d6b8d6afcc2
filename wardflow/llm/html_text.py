"""Main text of web pages: blocks are labelled by a minimum cut."""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements that do not end a block of text, and elements without an end tag.
INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is no text of the page, and elements around text that is not the article's.
UNSEEN = set("head title script style noscript template svg math iframe object canvas audio video select button textarea".split())
AROUND = set("nav footer aside header menu dialog".split())
#: Words in a class or id that mark text by others, also if it has articles of its own.
OTHERS_NAMES = set("comment comments discussion disqus related replies reply".split())
#: Words that mark other such text, if there is not too much of it: layout containers are named after their parts.
AROUND_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs consent cookie cookies footer header "
    "login masthead menu modal nav navbar navigation newsletter notice notices popup promo promotion share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Names that begin so tell what a page has or lacks, not what the element is.
STATES = set("no has with without".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Elements that end an open one of their own kind, up to the nearest of the elements that can hold both.
SIBLINGS = set("p li dt dd tr td th".split())
HOLDERS = set("article aside blockquote body div dl footer form header main nav ol section table ul".split())

#: Capacities: the page's own marks outweigh all edges of a block, its wording does not.
MARKED, WORDED = 1000, 60
#: A name is outweighed by the text of some four long paragraphs in its element.
NAMED = 240
NEXT, SAME_PARENT = 20, 25


class Element(NamedTuple):
    tag: str
    number: int
    unseen: bool
    around: bool
    article: bool
    heading: bool
    link: bool
    #: The nearest element that a name or form marks, 0 if none.
    named: int = 0
    #: For inline elements the block element around them, and for the others the number of theirs.
    block: Element | None = None
    parent: int = 0


class Block(NamedTuple):
    text: str
    link_chars: int
    element: Element
    parent: int


def name_words(attrs: list) -> set[str]:
    """The words in an element's class, id and role."""
    names = [re.split("[^a-z0-9]+", x) for name, value in attrs if name in ("class", "id", "role") and value for x in value.lower().split()]
    return {word for words in names if words[0] not in STATES for word in words}


class _Blocks(HTMLParser):
    """Collects the blocks of text of a page, each with its element and that one's parent."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("", 0, False, False, False, False, False)]
        self.count = 0
        self.parts: list[str] = []
        self.link_chars = 0
        self.blocks: list[Block] = []
        #: The elements marked by a name or form, each with the next one around it.
        self.named: dict[int, int] = {}

    def end_block(self):
        if text := " ".join("".join(self.parts).split()):
            element = self.open[-1].block or self.open[-1]
            self.blocks.append(Block(text, self.link_chars, element, element.parent))
        self.parts, self.link_chars = [], 0

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.parts.append(" ")
        elif tag not in INLINE:
            self.end_block()
        if tag in SIBLINGS:
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i].tag in HOLDERS:
                    break
                if self.open[i].tag == tag:
                    del self.open[i:]
                    break
        if tag in VOID:
            return
        up = self.open[-1]
        self.count += 1
        words = name_words(attrs) if tag not in ("html", "body") else set()
        article = tag in ("article", "main")
        # The page's main element is content wherever it stands; an article can be a comment or a teaser.
        around = (up.around and tag != "main") or not OTHERS_NAMES.isdisjoint(words) or (
            tag in AROUND and not (tag == "header" and up.article))
        named = 0 if article else up.named
        marked = tag == "form" or not AROUND_NAMES.isdisjoint(words)
        if marked and not article:
            self.named[self.count] = named
            named = self.count
        outer = up.block or up
        self.open.append(Element(
            tag, self.count, up.unseen or tag in UNSEEN, around, article or (up.article and not marked),
            up.heading or tag in HEADINGS, up.link or tag == "a", named,
            outer if tag in INLINE else None, outer.number))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_block()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return
            if tag in INLINE and self.open[i].tag not in INLINE:
                return

    def handle_data(self, data):
        if not self.open[-1].unseen:
            self.parts.append(data)
            self.link_chars += len(data) if self.open[-1].link else 0


def costs(block: Block) -> tuple[int, int]:
    """What it costs to call a block boilerplate, and to call it content."""
    e = block.element
    if e.around:
        return 0, MARKED
    if e.article:
        return MARKED, 0
    linked = block.link_chars / len(block.text)
    words = min(1.0, len(block.text) / 120) * (1 - linked)
    content = 1.0 if e.heading and not linked else words
    return round(WORDED * content), round(WORDED * (1 - content))


def cut_labels(
    content: list[int], boilerplate: list[int], edges: list[tuple[int, int, int]], needs: Iterable[tuple[int, int]] = (),
) -> list[bool]:
    """Which nodes a minimum cut leaves on the content side.

    For each pair in `needs`, the first node is content only if the second one is.

    Flow goes from nodes with more capacity on the content side to the others.  A
    search that meets none of those has found nodes that no flow can leave any more:
    they are content, and later searches pass them by.
    """
    left = [c - b for c, b in zip(content, boilerplate, strict=True)]
    room: list[dict[int, int]] = [{} for _ in left]
    for a, b, capacity in edges:
        room[a][b] = room[a].get(b, 0) + capacity
        room[b][a] = room[b].get(a, 0) + capacity
    for a, b in needs:
        room[a][b] = sum(content) + 1
        room[b].setdefault(a, 0)
    kept = [False] * len(left)
    for start in range(len(left)):
        while left[start] > 0 and not kept[start]:
            came = {start: start}
            queue = deque([start])
            end = None
            while queue and end is None:
                at = queue.popleft()
                for to, free in room[at].items():
                    if free > 0 and to not in came and not kept[to]:
                        came[to] = at
                        if left[to] < 0:
                            end = to
                            break
                        queue.append(to)
            if end is None:
                for node in came:
                    kept[node] = True
                break
            path = [end]
            while path[-1] != start:
                path.append(came[path[-1]])
            pairs = [(b, a) for a, b in zip(path, path[1:], strict=False)]
            flow = min(left[start], -left[end], *(room[a][b] for a, b in pairs))
            for a, b in pairs:
                room[a][b] -= flow
                room[b][a] += flow
            left[start] -= flow
            left[end] += flow
    return kept


def main_text(html: str) -> str:
    """The text of the article on a page; empty if there is none."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    blocks = parser.blocks
    edges, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, NEXT))
        near = block.parent
        if near in last:
            edges.append((last[near], i, SAME_PARENT))
        last[near] = i
    # Elements marked by name are nodes too: text in them is content at the price of the mark, paid once.
    node = {number: len(blocks) + i for i, number in enumerate(parser.named)}
    needs = [(i, node[b.element.named]) for i, b in enumerate(blocks) if b.element.named]
    needs += [(node[number], node[outer]) for number, outer in parser.named.items() if outer]
    capacities = [costs(b) for b in blocks] + [(0, NAMED)] * len(node)
    kept = cut_labels([c for c, _ in capacities], [b for _, b in capacities], edges, needs)
    return " ".join(b.text for b, keep in zip(blocks, kept, strict=False) if keep)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html or "") for html in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame) -> DataFrame:
    """Per row of `pages` (page_id, url, html): page_id, url, text, n_chars.

    A block's own marks (elements such as nav or article) and wording set its terminal
    capacities, and names in class and id those of the elements that have them; edges join blocks that follow one another or
    share a parent.  Text hidden in scripts, styles or form controls never counts.
    Null or empty html gives an empty text, broken markup whatever text it holds.  Rows
    are independent: repeated rows, null ids and other columns change nothing.
    """
    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html").mapInArrow(
        _extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet"))

"""Extract the main text of web pages: a minimum cut separates content blocks from boilerplate.

A page is read into blocks, the texts between the edges of block elements, each
with the evidence of the elements around it. A classifier turns length, links
and surroundings of a block into the cost of calling it boilerplate or content.
These costs are the capacities of the block's edges to the two terminals of a
network. Neighbours in page order, and successive blocks of one kind within an
element, are joined by edges whose capacity falls with their distance in the
page's tree. A maximum flow then leaves the cheapest cut: the labels that fit
the evidence and change least between related blocks.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict, deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm.words import slices
from vidpulse.sources.tables import read_table

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no markup; it is never shown as text of the page.
RAW = frozenset("script style title textarea iframe noembed noframes xmp".split())
# Elements whose text is no part of what a page says.
HIDDEN = frozenset("head noscript template svg math object audio video canvas select datalist button".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark meter nobr output picture progress q "
                   "rp rt ruby s samp small span strike strong sub sup time tt u var".split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# What an opening tag ends if it is still open, and the elements that this never reaches beyond.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "body": ("head",)}
FENCES = frozenset(("ul", "ol", "dl", "table"))

# Evidence for content (above 0) or boilerplate of everything inside an element, by tag, and by the words in its class, id and role.
TAG_EVIDENCE = {"article": 40, "main": 30, "nav": -120, "footer": -120, "aside": -120, "menu": -120, "dialog": -120, "header": -120}
BOILERPLATE_WORDS = frozenset(
    "ad ads adbox adsense advert advertisement advertising adverts alert alertdialog banner bookmarks breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion disqus disclaimer footer form gdpr header login masthead menu "
    "menubar modal nav navbar navigation navlinks newsletter notice notices notification outbrain overlay pager pagination paywall popup promo "
    "promotion recommended recommendations related replies reply respond responses search share sharing shoutbox sidebar signup skyscraper social "
    "sponsor sponsored subscribe subscription taboola tagcloud teaser toolbar widget widgets".split())
CONTENT_WORDS = frozenset("article articlebody body content entry hentry main post story text".split())
# Boilerplate words that also name the frame of a page, as in "content sidebar-left".
FRAME_WORDS = frozenset("banner header masthead sidebar widget".split())
# Words of a name before "-" that only say what a page has or lacks.
_STATES = re.compile(r"\b(?:has|no|with|without|is|hide|show)-\S*", re.IGNORECASE)
_NAMES = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_TAG = re.compile(r"""(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""")
_ATTRIBUTE = re.compile(r"""(?<![^\s"'/])(class|id|role|hidden|aria-hidden|style)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>"']++)))?+(?![\w-])""", re.IGNORECASE)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_ZEROS = re.compile(r"&#(x?)0+(?=[0-9a-f])", re.IGNORECASE)
_HUGE = re.compile(r"&#(?:[0-9]{8,}|x[0-9a-f]{7,});?", re.IGNORECASE)

# Capacity of an edge between blocks with one parent element; others have less.
SMOOTHNESS = 16


def decoded(text: str) -> str:
    """``text`` with its character references replaced; numbers beyond Unicode give the replacement character."""
    if "&" not in text:
        return text
    return html.unescape(_HUGE.sub("�", _ZEROS.sub(r"&#\1", text)) if "&#" in text else text)


class Element:
    """An open element: what it says about the text inside it."""

    __slots__ = ("block", "depth", "evidence", "hidden", "in_article", "in_form", "link", "parent", "tag")

    def __init__(self, tag: str, attributes: str, parent: Element | None):
        self.tag, self.parent = tag, parent
        self.depth, self.evidence, self.hidden, self.link, self.in_article, self.in_form = (
            (parent.depth + 1, parent.evidence, parent.hidden, parent.link, parent.in_article, parent.in_form) if parent else (0, 0, False, False, False, False))
        # The nearest element that is a block.
        self.block = parent.block if parent and tag in INLINE else self
        self.hidden |= tag in HIDDEN
        self.link |= tag == "a"
        # The head of an article holds its title.
        self.evidence += 0 if tag == "header" and self.in_article else TAG_EVIDENCE.get(tag, 0)
        if tag in ("article", "main"):
            # A form around an article is the frame of the page.
            self.in_article, self.in_form = True, False
        self.in_form |= tag == "form"
        if attributes and tag not in ("html", "body"):
            self._read(attributes)

    def _read(self, attributes: str) -> None:
        names = set()
        for name, *values in _ATTRIBUTE.findall(attributes):
            name, value = name.lower(), "".join(values)
            if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "style" and _INVISIBLE.search(value)):
                self.hidden = True
            elif name in ("class", "id", "role"):
                names.update(word.lower() for word in _NAMES.findall(_STATES.sub(" ", value)))
        against = names & BOILERPLATE_WORDS - (FRAME_WORDS if self.in_article else frozenset())
        if self.tag in INLINE:
            return
        if against and not (against <= FRAME_WORDS and names & CONTENT_WORDS):
            self.evidence -= 120
        elif against:
            self.evidence -= 40
        elif names & CONTENT_WORDS:
            self.evidence += 20


class Block:
    """A text without block elements in it, its parent element, and how many of its characters are links."""

    __slots__ = ("linked", "parent", "text")

    def __init__(self, text: str, linked: int, parent: Element):
        self.text, self.linked, self.parent = text, linked, parent


def read_blocks(page: str) -> list[Block]:
    """The visible blocks of a page in order, in one pass; unclosed and stray tags are read as browsers read them."""
    blocks: list[Block] = []
    pieces: list[str] = []
    linked = 0
    element = root = Element("", "", None)
    opened: dict[str, int] = defaultdict(int)

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append(Block(text, linked, element.block))
        pieces.clear()
        linked = 0

    def close(last: Element) -> None:
        """Close all elements up to and with ``last``."""
        nonlocal element
        while True:
            closed = element
            if closed.tag not in INLINE:
                end_block()
            opened[closed.tag] -= 1
            element = closed.parent
            if closed is last:
                return

    def ended_by(tag: str) -> Element | None:
        """The outermost open element inside the nearest fence that an opening ``tag`` ends."""
        found, at, tags = None, element, ENDS.get(tag, ())
        if any(opened[tag] > 0 for tag in tags):
            while at is not root and at.tag not in FENCES:
                found = at if at.tag in tags else found
                at = at.parent
        return found

    at = 0
    while at < len(page):
        start = page.find("<", at)
        start = len(page) if start < 0 else start
        if start > at and not element.hidden:
            text = decoded(page[at:start])
            pieces.append(text)
            linked += len(text) * element.link
        if start == len(page):
            break
        following = page[start + 1:start + 2]
        if following in ("!", "?"):
            comment = page.startswith("<!--", start)
            end = page.find("-->" if comment else ">", start + (2 if comment else 1))
            at = len(page) if end < 0 else end + (3 if comment else 1)
            continue
        tag = _TAG.match(page, start + 1)
        if tag is None:
            # An angle bracket that opens no tag is text; a tag that never ends hides the rest.
            if following.isalpha() or following == "/" and page[start + 2:start + 3].isalpha():
                break
            if not element.hidden:
                pieces.append("<")
            at = start + 1
            continue
        at = tag.end()
        closing, name, attributes = tag[1], tag[2].lower(), tag[3]
        if closing:
            if opened[name] > 0:
                last = element
                while last.tag != name:
                    last = last.parent
                close(last)
            elif name == "p":
                end_block()
            continue
        if name in RAW:
            end = re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE).search(page, at)
            at = end.start() if end else len(page)
            continue
        if name in VOID:
            if name == "br":
                pieces.append(" ")
            elif name == "hr":
                end_block()
            continue
        if name not in INLINE:
            end_block()
            # A paragraph ends where a block begins, with the inline elements left open in it.
            if element.block.tag == "p":
                close(element.block)
            if last := ended_by(name):
                close(last)
        if attributes.endswith("/") and name in ("svg", "math"):
            continue
        element = Element(name, attributes, element)
        opened[name] += 1
    end_block()
    return blocks


def surplus(block: Block) -> int:
    """The classifier: what calling the block boilerplate costs more than calling it content."""
    size = len(block.text)
    evidence = min(size, 240) // 4 - 12 + block.parent.evidence - 120 * block.parent.in_form
    if block.parent.tag in HEADINGS:
        evidence += 12
    if size and block.linked * 2 > size:
        evidence -= 60 * block.linked // max(size, block.linked)
    return evidence


def edges(blocks: list[Block]) -> list[dict[int, int]]:
    """For each block its related blocks and the capacity between them."""
    near: list[dict[int, int]] = [{} for _ in blocks]
    # The last block of each kind within each element.
    latest: dict[tuple[int, str, int], int] = {}
    for i, block in enumerate(blocks):
        around = id(block.parent.parent or block.parent), block.parent.tag, block.parent.evidence
        for other in {i - 1, latest.get(around, i - 1)} - {-1}:
            one, two = block.parent, blocks[other].parent
            # Steps up to where both are below one element, as far as they matter.
            steps = 0
            while one is not two and steps < 6:
                if one.depth >= two.depth:
                    one = one.parent
                if two.depth > one.depth:
                    two = two.parent
                steps += 1
            near[i][other] = near[other][i] = SMOOTHNESS // (1 + steps)
        latest[around] = i
    return near


def minimum_cut(excess: list[int], capacity: list[dict[int, int]]) -> list[bool]:
    """Which nodes stay with the source when the cheapest cut parts it from the sink.

    ``excess`` is a node's capacity from the source less that to the sink, and
    ``capacity`` that between nodes. Flow goes along shortest ways from nodes
    with excess to nodes that lack some, until no way is left; nodes that can
    still be reached from an excess are on the source's side. Ties go to the sink.
    """
    excess, capacity = list(excess), [dict(near) for near in capacity]
    while True:
        level = {i: 0 for i, x in enumerate(excess) if x > 0}
        queue, reached = deque(level), False
        while queue:
            i = queue.popleft()
            for j, free in capacity[i].items():
                if free > 0 and j not in level:
                    level[j] = level[i] + 1
                    queue.append(j)
                    reached |= excess[j] < 0
        if not reached:
            return [i in level for i in range(len(excess))]
        left = [iter(near) for near in capacity]
        for start in [i for i, distance in level.items() if distance == 0]:
            way = [start]
            while way and excess[start] > 0:
                i = way[-1]
                if excess[i] < 0:
                    flow = min(excess[start], -excess[i], *(capacity[a][b] for a, b in zip(way, way[1:], strict=False)))
                    excess[start] -= flow
                    excess[i] += flow
                    for a, b in zip(way, way[1:], strict=False):
                        capacity[a][b] -= flow
                        capacity[b][a] += flow
                    way = [start]
                    left[start] = iter(capacity[start])
                    continue
                step = next((j for j in left[i] if capacity[i][j] > 0 and level.get(j) == level[i] + 1), None)
                if step is None:
                    way.pop()
                else:
                    way.append(step)


def main_text(page: str | None) -> str:
    """The content blocks of a page, joined by an empty line; an empty string if there are none."""
    blocks = read_blocks(page or "")
    kept = minimum_cut([surplus(block) for block in blocks], edges(blocks))
    return "\n\n".join(block.text for block, content in zip(blocks, kept, strict=True) if content)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url and ``text``, its content blocks in page order with an empty line between them.

    White space inside a block becomes one blank. A null page, and one without
    content, gives an empty text. Repeated rows each give a row, and so do rows
    without page_id or url.
    """
    kinds = [pages.schema[name].dataType.simpleString() for name in ("page_id", "url")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2):
            texts = pa.array([main_text(page) for page in batch.column(2).to_pylist()], pa.string())
            yield pa.record_batch([batch.column(0), batch.column(1), texts], names=["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kinds[0]}, url {kinds[1]}, text string")


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each stored page and its length in characters."""
    return extract_main_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))

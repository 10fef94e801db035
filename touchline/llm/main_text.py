"""Extract the main text of web pages by a minimum cut.

A page is cut into text blocks (paragraphs, headings, list items, ...). Simple evidence
says how much each block looks like content or like boilerplate: the elements around
it and their class names, its length, its share of link text. That evidence is the
capacity of the block's link to one of two terminals. Neighbouring blocks, more so those
under one parent element, are linked to each other, so that it costs something to
separate them. The cheapest cut between the terminals labels all blocks at once: a short
line inside an article stays, a long text inside a menu goes.

A list or table is judged as a whole, however many items it has. Blocks in an element that
is marked as boilerplate have no link to those outside it, so a form or advert cannot take
the text around it along. Reader comments are known by their names, by their form (like
elements in a row, each a short line and then a text) and by their place after the article.

Forms and telling class names count against the text in them only where they set it apart
from the content. Around the content itself (a page in one form, an article of the class
``social``) they say nothing and do not count.

Each page is handled alone and whole. Null and empty pages, and pages without content,
give an empty text. Repeated rows give repeated results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from touchline.llm.word_arrays import text_slices

BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
HIDDEN_TAGS = frozenset("head script style noscript template svg math select textarea button iframe object canvas audio video".split())
VOID_TAGS = frozenset(["hr"])
# An element of the first kind ends where one of the second begins.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}}

# Evidence in whole points: above 0 for content, below 0 for boilerplate.
TAG_POINTS = {"article": 60, "main": 40, "nav": -300, "footer": -300, "aside": -300, "menu": -300, "dialog": -300, "header": -120}
FORM_POINTS, HINT_POINTS = -300, -400
HINTS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus "
    "footer login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted "
    "related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Names that begin so tell what a page has or is about, not what the element is.
ABOUT = frozenset("has have is no not with without cat category tag topic type format status layout template".split())
AFTER_POINTS, COMMENT_POINTS = -100, -300
BESIDE, SAME_PARENT = 10, 25
LISTS, ITEMS = frozenset("ul ol dl table".split()), frozenset("li dt dd td th tr thead tbody tfoot caption".split())
# A comment begins with a name or date of at most so many characters, so few elements deep.
BYLINE_CHARS, COMMENT_DEPTH = 60, 4
PARAGRAPH_CHARS = 200
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _is_hinted(attrs: list[tuple[str, str | None]]) -> bool:
    """Whether a class, id or role names a part beside the content."""
    for name in (n for key, value in attrs if key in ("class", "id", "role") and value for n in value.split()):
        words = [w.lower() for w in _WORD.findall(name)]
        if words and words[0] not in ABOUT and not HINTS.isdisjoint(words):
            return True
    return False


class _Element(NamedTuple):
    """An open element. ``article`` is the innermost doubtful element around or at its
    article or main element, -1 without one; ``doubt`` the innermost doubtful element around
    it, 0 for none; ``group`` the list or table that it is judged with, 0 for none; ``body``
    the article around it, 0 without one."""

    tag: str
    points: int
    number: int
    article: int
    doubt: int
    group: int
    body: int


class _Block(NamedTuple):
    text: str
    around: _Element
    parent: int
    link_chars: int

    @property
    def own_chars(self) -> int:
        """Its text without links, where nothing around it is known to be boilerplate."""
        return max(len(self.text) - self.link_chars, 0) if self.around.points >= 0 else 0


def _own_points(blocks: list[_Block]) -> int:
    """How much the text of blocks that are judged together looks like content."""
    chars, links = sum(len(b.text) for b in blocks), sum(min(b.link_chars, len(b.text)) for b in blocks)
    own = min(chars // 8, 30) + 10 * blocks[-1].text.endswith((".", "!", "?", ":", '"')) - 2
    return own + 20 * (blocks[0].around.tag in ("h1", "h2", "h3")) - 60 * links // chars


class _Blocks(HTMLParser):
    """Collects the blocks of a page, and the ``(outer one, points)`` of its doubtful
    elements: those that a form tag or a name marks as boilerplate. ``elements`` holds the
    parent of each element and its tag and class, if it has one."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[_Block] = []
        self.doubts: list[tuple[int, int]] = [(0, 0)]
        self.open: list[_Element] = [_Element("", 0, 0, -1, 0, 0, 0)]
        self.elements: list[tuple[int, str]] = [(0, "")]
        self.hidden = ""
        self.in_link = False
        self.parts: list[str] = []
        self.link_chars = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            around = self.open[-1]
            inner = len(self.open) > 1 and around.tag not in ("div", "section", "article", "main", "body")
            self.blocks.append(_Block(text, around, self.open[-2].number if inner else around.number, self.link_chars))
        self.parts, self.link_chars, self.in_link = [], 0, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden and not (tag in ("body", "article", "main") or self.hidden == "head" and tag in BLOCK_TAGS):
            return
        self.hidden = ""
        if tag in HIDDEN_TAGS:
            self.hidden = tag
        elif tag in BLOCK_TAGS:
            self.end_block()
            if self.open[-1].tag == "p" or tag in ENDED_BY.get(self.open[-1].tag, ()):
                self.open.pop()
            if tag in VOID_TAGS:
                return
            outer = self.open[-1]
            # The heading part of an article belongs to it; that of the page does not.
            points = outer.points + (0 if tag == "header" and outer.article >= 0 else TAG_POINTS.get(tag, 0))
            against = (FORM_POINTS if tag == "form" else 0) + (HINT_POINTS if tag not in ("html", "body") and _is_hinted(attrs) else 0)
            doubt = outer.doubt
            if against:
                self.doubts.append((doubt, against))
                doubt = len(self.doubts) - 1
            number, kind = len(self.elements), dict(attrs).get("class")
            self.elements.append((outer.number, f"{tag} {kind}" if kind else ""))
            # Texts of their own inside an item (as in a table that lays out a page) are judged alone.
            stays = tag in ITEMS or tag in ("p", "div") and outer.tag in ("li", "dd")
            group = outer.group if stays or outer.group and tag in LISTS else number if tag in LISTS else 0
            article = doubt if tag in ("article", "main") else outer.article
            self.open.append(_Element(tag, points, number, article, doubt, group, number if tag == "article" and not outer.body else outer.body))
        elif tag == "a":
            self.in_link = True
        elif tag == "br":
            self.parts.append(" ")

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            self.hidden = "" if tag == self.hidden else self.hidden
        elif tag == "a":
            self.in_link = False
        elif tag in BLOCK_TAGS:
            self.end_block()
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth].tag == tag:
                    del self.open[depth:]
                    break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if self.in_link:
                self.link_chars += len(data.strip())


def doubt_points(blocks: list[_Block], doubts: list[tuple[int, int]]) -> list[int]:
    """What each doubtful element, with those around it, counts against the text in it.

    The content is looked for in the element with the most text of its own among those in
    the fewest doubtful ones; an article outweighs one of these. A doubtful element holds
    the content if two of these are in it: that text, an article around that text, the
    first h1, text of a paragraph's length. It then does not count.
    """
    depth, chars = [0] * len(doubts), [0] * len(doubts)
    for at in range(1, len(doubts)):
        depth[at] = depth[doubts[at][0]] + 1
    texts: dict[tuple[int, int, int], int] = {}
    for block in blocks:
        chars[block.around.doubt] += block.own_chars
        place = (block.around.doubt, block.around.article, block.parent)
        texts[place] = texts.get(place, 0) + block.own_chars
    for at in range(len(doubts) - 1, 0, -1):
        chars[doubts[at][0]] += chars[at]

    signs = [0] * len(doubts)

    def add_sign(at: int) -> None:
        while at > 0:
            signs[at] += 1
            at = doubts[at][0]

    most = max(texts.values(), default=0)
    if most:
        large = [place for place, size in texts.items() if 4 * size >= most]
        doubt, article, _ = min(large, key=lambda place: (2 * depth[place[0]] - 3 * (place[1] >= 0), -texts[place]))
        add_sign(doubt)
        add_sign(article)
    add_sign(next((block.around.doubt for block in blocks if block.around.tag == "h1"), 0))

    counted = [0] * len(doubts)
    for at in range(1, len(doubts)):
        outer, points = doubts[at]
        holds_content = signs[at] > 0 and signs[at] + (chars[at] >= PARAGRAPH_CHARS) >= 2
        counted[at] = counted[outer] + (0 if holds_content else points)
    return counted


def comment_blocks(blocks: list[_Block], elements: list[tuple[int, str]]) -> set[int]:
    """Numbers of the blocks in elements that look like reader comments: at least two under
    one parent with the same tag and class, each a short line (a name, a date) and then text,
    after a text of a paragraph's length."""
    rows: dict[tuple[int, str], dict[int, list[int]]] = {}
    for number, block in enumerate(blocks):
        element = block.around.number
        for _ in range(COMMENT_DEPTH):
            parent, kind = elements[element]
            if kind:
                rows.setdefault((parent, kind), {}).setdefault(element, []).append(number)
            element = parent
    before = [0]
    for block in blocks:
        before.append(before[-1] + block.own_chars)

    def is_comment(inside: list[int]) -> bool:
        line = blocks[inside[0]]
        short = len(line.text) <= BYLINE_CHARS and not line.text.endswith((".", "!", "?", ":"))
        return len(inside) > 1 and short and not line.around.tag.startswith("h") and any(blocks[i].own_chars > len(line.text) for i in inside[1:])

    found: set[int] = set()
    for alike in rows.values():
        inside = list(alike.values())
        if len(inside) > 1 and before[inside[0][0]] >= PARAGRAPH_CHARS and all(map(is_comment, inside)):
            found.update(i for numbers in inside for i in numbers)
    return found


def after_article(blocks: list[_Block]) -> int:
    """The number of the first block after the article that the page is about: the one with
    the first h1, or else with most of the page's text. The number of blocks without one."""
    chars: dict[int, int] = {}
    for block in blocks:
        chars[block.around.body] = chars.get(block.around.body, 0) + block.own_chars
    body = next((block.around.body for block in blocks if block.around.tag == "h1"), 0)
    if not body:
        body = max(chars, key=chars.__getitem__, default=0)
        if 2 * chars.get(body, 0) < sum(chars.values()):
            body = 0
    return max((number + 1 for number, block in enumerate(blocks) if body and block.around.body == body), default=len(blocks))


def content_side(points: list[int], links: list[dict[int, int]]) -> list[bool]:
    """Which nodes the minimum cut leaves with the content terminal.

    Nodes with points above 0 are sources and those below 0 are sinks of a flow along
    the links. Each source sends what it can over shortest free paths; the nodes it can
    still reach afterwards are on its side, and no later path can lead out of them.
    """
    left = list(points)
    kept = [False] * len(points)
    for source in range(len(points)):
        while left[source] > 0 and not kept[source]:
            came_from = {source: source}
            queue, sink = [source], None
            for node in queue:
                for other, free in links[node].items():
                    if free > 0 and other not in came_from and not kept[other]:
                        came_from[other] = node
                        queue.append(other)
                        if left[other] < 0:
                            sink = other
                            break
                if sink is not None:
                    break
            if sink is None:
                for node in came_from:
                    kept[node] = True
                break
            path, node = [], sink
            while node != source:
                path.append((came_from[node], node))
                node = came_from[node]
            sent = min(left[source], -left[sink], *(links[a][b] for a, b in path))
            for a, b in path:
                links[a][b] -= sent
                links[b][a] = links[b].get(a, 0) + sent
            left[source] -= sent
            left[sink] += sent
    return kept


def main_text(html: str) -> str:
    """The content blocks of a page in order, with an empty line between them."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    blocks = parser.blocks
    against, comments, end = doubt_points(blocks, parser.doubts), comment_blocks(blocks, parser.elements), after_article(blocks)
    beside = [against[b.around.doubt] + COMMENT_POINTS * (n in comments) + AFTER_POINTS * (n >= end) for n, b in enumerate(blocks)]
    # What is judged together: a list or table as far as the same is known against it.
    nodes: dict[tuple[int, ...], list[int]] = {}
    for number, block in enumerate(blocks):
        group = block.around.group
        nodes.setdefault((group, block.around.points, beside[number]) if group else (-1 - number,), []).append(number)
    points, links, last_of = [], [{} for _ in nodes], {}
    marked: list[int] = []
    for at, numbers in enumerate(nodes.values()):
        first = numbers[0]
        mark = min(blocks[first].around.points, 0) + beside[first]
        points.append(blocks[first].around.points + beside[first] + _own_points([blocks[n] for n in numbers]))
        marked.append(mark)
        parent = blocks[first].parent
        for other, strength in ((at - 1, BESIDE), (last_of.get(parent, -1), SAME_PARENT)):
            if other >= 0 and marked[other] == mark:
                links[at][other] = links[other][at] = links[at].get(other, 0) + strength
        last_of[parent] = at
    kept = content_side(points, links)
    chosen = sorted(n for numbers, keep in zip(nodes.values(), kept, strict=True) if keep for n in numbers)
    return "\n\n".join(blocks[n].text for n in chosen)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every row of ``pages`` (``page_id, url, html``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            texts = [main_text(html or "") for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {id_type}, url string, text string")


def main_text_at(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page with its length in characters."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet")).selectExpr("*", "CAST(length(text) AS BIGINT) AS n_chars")

"""Main text of web pages by composite text density.

Every element of a page gets a density: characters per tag, lowered where much of its
text is link text. Body text sits in elements whose children are dense, so the element
with the largest sum of its children's densities lies in the article.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.llm.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
                   "q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that never hold article text.
DROPPED = frozenset("head script style noscript template nav footer aside button select option "
                    "textarea iframe object svg canvas dialog menu".split())
_FURNITURE_WORD = (
    r"(?:ads?|adverts?|advertis[a-z]*|banner|sponsor[a-z]*|promo[a-z]*|menu|nav|navbar|navigation|header|"
    r"footer|sidebar|complementary|notice|cookies?|consent|popup|modal|comments?|respond|disqus|share|social|"
    r"related|breadcrumbs?|pagination|newsletter|subscribe|search|contentinfo)")
# Words that only say where such a part is or how it is made: "site-footer", "ad-slot".
_PLACE_WORD = (
    r"(?:site|page|global|top|bottom|left|right|primary|secondary|slot|list|box|block|bar|area|widget|unit|"
    r"wrap|wrapper|container|inner|links|section)")
# Names in class, id or role that mark a page's furniture; "has-sidebar" says nothing of the kind.
FURNITURE = re.compile(rf"(?<!\S)(?:{_PLACE_WORD}[_-]+)*{_FURNITURE_WORD}(?:[_-]+(?:{_FURNITURE_WORD}|{_PLACE_WORD}))*(?!\S)",
                       re.IGNORECASE)
# An ``article`` below these is a reader's comment or a teaser.
OTHERS = re.compile(rf"(?<!\S)(?:comments?|respond|disqus|related)(?:[_-]+{_PLACE_WORD})*(?!\S)", re.IGNORECASE)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# An opening tag of the first kind ends an open element of the second kind.
ENDS_SAME = frozenset("li dt dd tr td th option".split())


class Node:
    """An element: its parts in page order are texts and further elements."""

    __slots__ = ("tag", "parent", "parts", "dropped", "furniture", "others", "chars", "tags", "link_chars", "link_tags", "density")

    def __init__(self, tag: str, parent: Node | None, dropped: bool) -> None:
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.furniture = self.others = False
        self.parts: list[str | Node] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = 0.0


class PageTree(HTMLParser):
    """Builds the tree of elements; tags that the page leaves open end where browsers end them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.body = self.open = Node("body", None, False)
        self.nodes = [self.body]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag not in INLINE:
            self._end("p", INLINE)
        if tag in ENDS_SAME:
            self._end(tag, INLINE | {"p"})
        hints = " ".join(value for name, value in attrs if name in ("class", "id", "role") and value)
        heading = tag == "header" and not self._within(("article", "main"))
        node = Node(tag, self.open, self.open.dropped or tag in DROPPED or heading)
        node.furniture = tag == "form" or bool(hints and FURNITURE.search(hints))
        node.others = self.open.others or bool(hints and OTHERS.search(hints))
        self.open.parts.append(node)
        self.nodes.append(node)
        if tag not in VOID:
            self.open = node

    def handle_endtag(self, tag: str) -> None:
        self._end(tag, None)

    def handle_data(self, data: str) -> None:
        self.open.parts.append(data)

    def _within(self, tags: tuple[str, ...]) -> bool:
        node = self.open
        while node is not None and node.tag not in tags:
            node = node.parent
        return node is not None

    def _end(self, tag: str, across: frozenset[str] | None) -> None:
        """End the innermost open ``tag``, if only elements of ``across`` are open inside it."""
        node = self.open
        while node.parent is not None and node.tag != tag and (across is None or node.tag in across):
            node = node.parent
        if node.parent is not None and node.tag == tag:
            self.open = node.parent


def upwards(node: Node | None) -> Iterator[Node]:
    """``node`` and all elements around it, the body last."""
    while node is not None:
        yield node
        node = node.parent


def measure(nodes: list[Node]) -> None:
    """Set every node's counts and its composite density. Children come after their parents."""
    for node in nodes:
        node.chars = node.tags = node.link_chars = node.link_tags = 0
        node.density = 0.0
    for node in reversed(nodes):
        if node.dropped:
            continue
        node.chars += sum(len(part.strip()) for part in node.parts if isinstance(part, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if node.parent is not None:
            node.parent.chars += node.chars
            node.parent.tags += node.tags + 1
            node.parent.link_chars += node.link_chars
            node.parent.link_tags += node.link_tags
    body = nodes[0]
    linked = body.link_chars / max(body.chars, 1)
    for node in nodes:
        if node.chars and not node.dropped:
            links = max(node.link_chars, 1)
            base = math.log(node.chars / max(node.chars - node.link_chars, 1) * node.link_chars
                            + linked * node.chars + math.e)
            ratio = node.chars / links * max(node.tags, 1) / max(node.link_tags, 1)
            node.density = node.chars / max(node.tags, 1) * math.log(max(ratio, 1.0)) / math.log(base + 1.0)


def densest(nodes: list[Node]) -> Node:
    """The element whose children's densities have the largest sum.

    Only blocks count as children; bold words inside a paragraph don't make it an article.
    """
    return max(nodes, key=lambda n: sum(p.density for p in n.parts if isinstance(p, Node) and p.tag not in INLINE))


def drop_furniture(nodes: list[Node]) -> None:
    """Drop the elements marked as furniture, except those around the article or its title.

    The article is the page's first ``article`` or ``main``. A page without either has it
    around its ``h1``, and one without titles where its text is densest.
    """
    if not any(node.furniture for node in nodes):
        return
    read = [node for node in nodes if not node.dropped]
    article = next((node for node in read if node.tag in ("article", "main") and not node.others), None)
    inside = [node for node in read if node.tag == "h1" and (article is None or article in upwards(node))]
    if article is not None:
        inside.append(article)
    if not inside:
        measure(nodes)
        inside = [densest([node for node in read if not node.others])]
    around = {id(outer) for node in inside for outer in upwards(node)}
    for node in nodes[1:]:
        node.dropped = node.dropped or node.parent.dropped or node.furniture and id(node) not in around


def holds(node: Node, tags: frozenset[str]) -> bool:
    """Whether ``node`` is or holds an element of ``tags`` that isn't dropped."""
    waiting = [node]
    while waiting:
        part = waiting.pop()
        if not part.dropped:
            if part.tag in tags:
                return True
            waiting.extend(p for p in part.parts if isinstance(p, Node))
    return False


def main_node(nodes: list[Node]) -> Node:
    """The element that holds the whole article, found from the densest element outwards.

    That is the ``article`` or else the ``main`` around it. On pages without them it is the
    smallest element around it that also holds a title (``h1``). Without titles, the lowest
    density on the path up to the body is the threshold, and all blocks that reach it belong to
    the article. Sections, lists and paragraphs beside the path stay, however dense they are.
    """
    path = list(upwards(densest(nodes)))
    for tag in ("article", "main"):
        around = [node for node in path if node.tag == tag]
        if around:
            return around[-1]
    threshold = min(node.density for node in path)
    place = {id(node): i for i, node in enumerate(path)}

    def common(node: Node) -> int:
        """How far up the path the first element lies that also holds ``node``."""
        return next(place[id(outer)] for outer in upwards(node) if id(outer) in place)

    read = [node for node in nodes if not node.dropped]
    titles = [common(node) for node in read if node.tag == "h1" and node.chars]
    dense = [common(node) for node in read if node.tag not in INLINE and node.chars and node.density >= threshold
             and not any(isinstance(p, Node) and p.tag not in INLINE for p in node.parts)]
    top = min(titles) if titles else max(dense, default=0)
    drop_beside(path[:top + 1], threshold)
    return path[top]


def drop_beside(path: list[Node], threshold: float) -> None:
    """Drop what the page puts around the article from beside ``path``, the densest element first.

    Below ``threshold``, that is blocks that are mostly links, and ``div`` elements without a
    heading, except between the title and the text, where an article names its author.
    """
    for outer, inner in zip(path[1:], path):
        children = [part for part in outer.parts if isinstance(part, Node)]
        at = next(i for i, part in enumerate(children) if part is inner)
        title = next((i for i, part in enumerate(children[:at]) if holds(part, frozenset(["h1"]))), at)
        for i, part in enumerate(children):
            loose = part.tag == "div" and not title <= i < at and not holds(part, HEADINGS)
            if part is not inner and part.density < threshold and (2 * part.link_chars > part.chars or loose):
                part.dropped = True


def blocks(node: Node) -> Iterator[str]:
    """Texts of the blocks below ``node`` in page order, white space as single spaces."""
    held: list[str] = []
    waiting: list[str | Node | None] = [node]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            held.append(part)
            continue
        if part is None or part.tag not in INLINE:
            text = " ".join("".join(held).split())
            held.clear()
            if text:
                yield text
        elif part.tag == "br":
            held.append(" ")
        if part is not None and not part.dropped:
            if part.tag not in INLINE:
                waiting.append(None)
            waiting.extend(reversed(part.parts))


def main_text(html: str | None) -> str:
    """The article of one page, a line per block; empty for a null or textless page."""
    tree = PageTree()
    tree.feed(html or "")
    tree.close()
    drop_furniture(tree.nodes)
    measure(tree.nodes)
    return "\n".join(blocks(main_node(tree.nodes)))


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) as (page_id, url, text, n_chars), one row per input row.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    reader comments are left out; a null html gives an empty text.
    """

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    return pages.select("page_id", "url", extract("html").alias("text")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every stored web page."""
    return extract_text(read_table(spark, base_dir, "pages"))

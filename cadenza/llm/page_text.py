"""Main text of web pages by composite text density.

Every node of the page tree gets a density: its characters per tag, lowered
the more of them stand in links.  A node's density sum is that of its
children.  The subtree with the largest sum holds the article, since only an
article has many dense children side by side.  The least density on the way
from it up to the page body is the threshold at which its neighbours on that
way count as further parts of the article.  Lists of links below the threshold,
such as those to other stories, are left out wherever they stand, in ``article``
and ``main`` elements too.

Elements that are never part of an article (menus, forms, adverts, comments
and so on, by tag, role or class name) are left out of the finished tree.  A
name alone does not drop the element that holds the article: layout wrappers
are often named after the menu or sidebar beside it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br".split()
)
# Elements that hold no article text, and class, id or role names that say the same.
UNWANTED_TAGS = frozenset(
    "script style noscript template title head nav footer aside form button select option textarea iframe object svg canvas audio video dialog menu".split()
)
UNWANTED_NAMES = frozenset(
    """ad ads adv advert advertisement advertising adsense banner breadcrumb breadcrumbs comment comments complementary contentinfo
    cookie cookies consent disqus footer form login masthead menu modal nav navbar navigation newsletter notice notification paywall
    popup promo promoted promotion related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
# A header is the page's own, unless one of these names says that it belongs to the article.
ARTICLE_NAMES = frozenset("article content entry post story title".split())
# A list of links has so many, and so large a part of its characters in them.
LEAST_LINKS, LEAST_LINK_SHARE = 3, 0.75
# Names of reader comments, which may be longer than the article.
THREAD_NAMES = frozenset("comment comments disqus".split())
# Unwanted elements that may stand inside a paragraph, and those that a head may hold.
EMBEDDED = frozenset("script style noscript template title button select option textarea iframe object svg canvas audio video".split())
HEAD_TAGS = frozenset("title meta link base script style noscript template".split())
# Why an element is unwanted.
BY_NAME, BY_THREAD_NAME, ALWAYS = 1, 2, 3
# An open element that a new one of these kinds ends.
ENDS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "tr": ("tr", "td", "th"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "body": ("head",),
}
# Elements inside which a paragraph may stay open when a new block begins.
SCOPES = frozenset("ul ol dl table td th article section main div body html blockquote".split())


class Node:
    """An element with the counts of its subtree and the range of its text pieces."""

    __slots__ = ("tag", "parent", "children", "chars", "tags", "link_chars", "link_tags", "start", "end", "density", "sum", "unwanted", "text", "articles", "mains")

    def __init__(self, tag: str, parent: Node | None, start: int, unwanted: int = 0):
        self.tag, self.parent, self.start, self.end, self.unwanted = tag, parent, start, start, unwanted
        self.children: list[Node] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.sum = 0.0


class Page(HTMLParser):
    """Builds the tree of the elements, then drops the unwanted ones, and the list of text pieces; None in it separates blocks."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.node = Node("html", None, 0)
        self.nodes = [self.root]
        self.open = Counter([self.root.tag])
        self.pieces: list[str | None] = []
        # Open elements since each open unwanted one: end tags of inline elements reach no further.
        self.near = [Counter()]

    def handle_starttag(self, tag, attrs):
        if self.open["head"] and (tag == "body" or (self.node.tag == "head" and tag not in HEAD_TAGS)):
            self._leave_to("head")
        unwanted = 0
        if tag in UNWANTED_TAGS or (tag == "header" and not self._inside(("article", "main"))):
            unwanted = ALWAYS
        elif tag not in ("html", "body", "article", "main"):
            unwanted = _unwanted(attrs, self._inside(("article",)))
        if tag in INLINE and tag in VOID and not unwanted:
            self.pieces.append(" ")
            return
        if tag not in INLINE and tag not in EMBEDDED:
            self._close_for(tag)
        if tag not in INLINE or unwanted:
            self.pieces.append(None)
        if tag in VOID:
            return
        child = Node(tag, self.node, len(self.pieces), unwanted)
        self.node.children.append(child)
        self.nodes.append(child)
        self.open[tag] += 1
        if unwanted:
            self.near.append(Counter())
        self.near[-1][tag] += 1
        self.node = child

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.pieces.append(None)
        if (self.near[-1] if tag in INLINE else self.open)[tag]:
            self._leave_to(tag)

    def handle_data(self, data):
        if self.node.unwanted != ALWAYS:
            self.pieces.append(data)
            size = len("".join(data.split()))
            self.node.chars += size
            if size and self._inside(("a",)):
                self.node.link_chars += size

    def _inside(self, tags) -> bool:
        return any(self.open[tag] for tag in tags)

    def _close_for(self, tag: str) -> None:
        ended = ENDS.get(tag, ()) + (("p", "h1", "h2", "h3", "h4", "h5", "h6") if tag not in ("html", "body") else ())
        node = self.node
        while node.parent and (node.tag in INLINE or node.tag in ended):
            if node.tag in ended:
                while self.node is not node:
                    self._leave()
                self._leave()
            node = node.parent

    def _leave_to(self, tag: str) -> None:
        """Close the innermost open ``tag`` and all inside it."""
        while self.node.tag != tag:
            self._leave()
        if self.node.parent:
            self._leave()

    def _leave(self) -> None:
        self.node.end = len(self.pieces)
        self.open[self.node.tag] -= 1
        self.near[-1][self.node.tag] -= 1
        if self.node.unwanted:
            self.near.pop()
        self.node = self.node.parent

    def _drop(self, kind: int) -> None:
        """Take elements that are unwanted for the reason ``kind`` out of the tree, but not one that holds the article."""
        for node in self.nodes:
            node.text, node.articles, node.mains = node.chars, node.tag == "article", node.tag == "main"
        for node in reversed(self.nodes):
            if node.parent:
                node.parent.text += node.text
                node.parent.articles += node.articles
                node.parent.mains += node.mains
        page, kept = self.root, []
        most = 0.9 if kind == BY_THREAD_NAME else 0.5
        dropped = set()
        for node in self.nodes:
            if node.parent in dropped:
                dropped.add(node)
            elif node.unwanted == kind and (
                kind == ALWAYS or not (node.mains or (node.articles and node.articles == page.articles) or node.text > most * page.text)
            ):
                dropped.add(node)
                self.pieces[node.start : node.end] = [None] * (node.end - node.start)
            else:
                kept.append(node)
        for node in {n.parent for n in dropped} - dropped:
            node.children = [n for n in node.children if n not in dropped]
        self.nodes = kept

    def finish(self) -> None:
        """Close what is open and compute all densities, children before parents."""
        self.close()
        while self.node.parent:
            self._leave()
        self.root.end = len(self.pieces)
        for kind in (ALWAYS, BY_THREAD_NAME, BY_NAME):
            if any(n.unwanted == kind for n in self.nodes):
                self._drop(kind)
        for node in reversed(self.nodes):
            if node.tag == "a":
                node.link_tags += 1
            if node.parent:
                node.parent.chars += node.chars
                node.parent.tags += node.tags + 1
                node.parent.link_chars += node.link_chars
                node.parent.link_tags += node.link_tags
        whole = self.root
        for node in self.nodes:
            node.density = composite_density(node.chars, node.tags, node.link_chars, node.link_tags, whole.link_chars / max(1, whole.chars))
            if node.parent:
                node.parent.sum += node.density

    def drop_link_lists(self, threshold: float, path: list[Node]) -> None:
        """Empty the blocks that are little more than links and less dense than the threshold, but none of ``path``."""
        for node in self.nodes:
            links = node.link_tags >= LEAST_LINKS and node.link_chars >= LEAST_LINK_SHARE * node.chars
            if links and node.density < threshold and node.tag not in INLINE and node not in path:
                self.pieces[node.start : node.end] = [None] * (node.end - node.start)


def _unwanted(attrs: list[tuple[str, str | None]], in_article: bool) -> int:
    found = 0
    for name, value in attrs:
        if name == "hidden":
            return ALWAYS
        if name in ("class", "id", "role") and value:
            # Names joined by capitals, such as pageFooter, are two.
            words = set(re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", value).lower()))
            names = UNWANTED_NAMES & words
            if names:
                found = max(found, BY_NAME if names.isdisjoint(THREAD_NAMES) else BY_THREAD_NAME)
            elif "header" in words and not in_article and words.isdisjoint(ARTICLE_NAMES):
                found = max(found, BY_NAME)
    return found


def composite_density(chars: int, tags: int, link_chars: int, link_tags: int, link_share: float) -> float:
    """Characters per tag, weighted by a logarithm of how few of them are in links.

    The base of the logarithm grows with the links of the node and, by
    ``link_share``, of the page.  No tags or links count as one.
    """
    if not chars:
        return 0.0
    tags, links, link_tags = max(1, tags), max(1, link_chars), max(1, link_tags)
    plain = max(1, chars - link_chars)
    base = math.log(chars / plain * link_chars + link_share * chars + math.e)
    return chars / tags * math.log(chars / links * tags / link_tags + 1) / math.log(base + 1)


def article_nodes(page: Page) -> list[Node]:
    """The nodes that hold the article, in page order.

    An ``article`` or ``main`` element around the densest subtree is the
    article as a whole.
    """
    best = max(page.nodes, key=lambda n: n.sum)
    if not best.sum:
        return [page.root]
    path, node = [best], best
    while node.parent:
        node = node.parent
        path.append(node)
    threshold = min(n.density for n in path)
    page.drop_link_lists(threshold, path)
    for tag in ("article", "main"):
        around = [n for n in path if n.tag == tag]
        if around:
            return [around[-1]]
    parts = [best]
    for child, parent in zip(path, path[1:]):
        parts += [n for n in parent.children if n is not child and n.density >= threshold and 2 * n.link_chars <= n.chars]
    return sorted(parts, key=lambda n: n.start)


def page_text(html: str | None) -> str:
    """The article of a page: one line per block, white space within a block as single blanks."""
    if not html:
        return ""
    page = Page()
    page.feed(html)
    page.finish()
    blocks = []
    for node in article_nodes(page):
        block: list[str] = []
        for piece in [*page.pieces[node.start : node.end], None]:
            if piece is not None:
                block.append(piece)
            elif block:
                text = " ".join("".join(block).split())
                if text:
                    blocks.append(text)
                block = []
    return "\n".join(blocks)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.slice(at, 500)
            texts = pa.array([page_text(x.as_py()) for x in part["html"]], pa.string())
            rest = part.drop_columns(["html"])
            yield pa.RecordBatch.from_arrays([*rest.columns, texts], [*rest.schema.names, "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text`` in place of ``html``.

    NULL, empty and text-free pages give an empty text.  Markup errors are
    read as browsers do: unclosed elements end with what surrounds them.  All
    other columns stay; an existing ``text`` column is replaced.
    """
    pages = pages.drop("text")
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema if f.name != "html")
    return pages.mapInArrow(_extract, f"{kept}, text string" if kept else "text string")


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

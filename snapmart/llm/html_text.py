"""Main text of web pages by composite text density.

Every block of the page gets a density: its characters per tag, lowered where much of it
is link text. The block whose children's densities add up highest holds the article. The
lowest density on its path up to the body is the threshold for taking in what stands
beside that path.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.llm.common import read_table

# Elements that never hold an article's text.
SKIPPED_TAGS = frozenset(
    "head script style noscript template iframe object svg canvas audio video nav aside footer button "
    "select textarea dialog menu".split())
# Elements whose content is text up to their own end tag.
RAW_TAGS = ("script", "style", "textarea", "title", "noscript", "iframe")
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split())
# Blocks that are text themselves, so they are part of an article and not the whole of it.
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre figcaption caption td th tr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Words in class, id or role that hint at menus, adverts, notices, forms and reader comments.
SKIPPED_NAMES = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disclaimer disqus footer header login menu modal nav navbar navigation newsletter notice notices popup "
    "promo promotion promotions related replies search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split())
# What an opening tag ends if it is still open.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(" + "|".join(RAW_TAGS) + r")\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^<>\"']++|\"[^\"<]*+\"|'[^'<]*+')*+>|[^>]*+>)|<[!?][^>]*+>",
    re.DOTALL | re.IGNORECASE)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_SPACE = re.compile(r"\s+")


class Node:
    """A block of a page: its text runs and child blocks in order, and counts over its subtree."""

    __slots__ = ("tag", "parent", "parts", "skipped", "chars", "tags", "link_chars", "link_tags", "density", "total",
                 "doubts")

    def __init__(self, tag: str, parent: Node | None, skipped: bool = False) -> None:
        self.tag, self.parent, self.skipped = tag, parent, skipped
        self.parts: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0
        self.doubts: frozenset[str] = frozenset()


def _is_skipped(tag: str, parent: Node) -> bool:
    return tag in SKIPPED_TAGS or tag == "header" and parent.tag not in ("article", "main")


def _doubts(tag: str, attributes: str) -> frozenset[str]:
    """What speaks against an element's text: that it is a form, and its names or, for one that holds others, their words.

    A paragraph or a piece of text may have any name that only contains such a word, such as ``share-price``.
    """
    if tag == "form":
        return frozenset(["form"])
    if tag in ("html", "body", "main", "article") or "=" not in attributes:
        return frozenset()
    names = " ".join("".join(found) for found in _NAMED.findall(attributes)).lower()
    return SKIPPED_NAMES.intersection(names.split() if tag in TEXT_TAGS or tag in INLINE_TAGS else re.split(r"[^a-z]+", names))


def _skip_doubtful(nodes: list[Node]) -> None:
    """Leaves out doubtful blocks, except one with most of the page's text outside links, or with a title."""
    if not any(node.doubts for node in nodes):
        return
    plain, linked, titled = {}, {}, set()
    for node in reversed(nodes):
        own = plain[id(node)] = plain.get(id(node), 0) + node.chars - node.link_chars
        links = linked[id(node)] = linked.get(id(node), 0) + node.link_chars
        if node.parent:
            up = id(node.parent)
            plain[up], linked[up] = plain.get(up, 0) + own, linked.get(up, 0) + links
            if node.tag == "h1" or id(node) in titled:
                titled.add(up)
    for node in nodes:
        if node.parent and node.parent.skipped:
            node.skipped = True
        elif node.doubts:
            own = plain[id(node)]
            title = node.doubts == {"header"} and id(node) in titled and own > linked[id(node)]
            node.skipped = node.skipped or not (2 * own > plain[id(nodes[0])] or title)


def parse_blocks(page: str) -> list[Node]:
    """The page's blocks in document order, the root first. Unclosed and stray tags are put up with."""
    root = node = Node("html", None)
    nodes, at, links = [root], 0, 0

    def add(text: str) -> None:
        if text and not node.skipped:
            node.parts.append(html.unescape(text))
            n = len(_SPACE.sub("", node.parts[-1]))
            node.chars += n
            node.link_chars += n if links else 0

    for token in _TOKEN.finditer(page):
        add(page[at:token.start()])
        at = token.end()
        closing, tag, attributes = token[2], (token[3] or "").lower(), token[4] or ""
        if not tag:
            continue
        if tag == "a":
            links = 0 if closing else 1
            node.link_tags += not closing
        inline = tag in INLINE_TAGS or tag in VOID_TAGS
        if inline and closing and node.tag != tag:
            continue
        # An inline element is part of its block's text unless it is left out itself.
        if inline and not closing and (tag in VOID_TAGS or not (node.skipped or _is_skipped(tag, node) or _doubts(tag, attributes))):
            if tag in ("br", "hr", "img") and not node.skipped:
                node.parts.append(" ")
            node.tags += 1
            continue
        if closing:
            found = node
            while found and found.tag != tag:
                found = found.parent
            if found and found.parent:
                node, links = found.parent, 0
            continue
        ends = CLOSED_BY.get(tag, {"p"} if tag not in INLINE_TAGS else ())
        if node.tag in ends or node.tag == "p" and tag not in INLINE_TAGS:
            node = node.parent
        node.parts.append(child := Node(tag, node, node.skipped or _is_skipped(tag, node)))
        child.doubts = _doubts(tag, attributes)
        nodes.append(child)
        node = child
    add(page[at:])
    _skip_doubtful(nodes)
    return nodes


def _measure(nodes: list[Node]) -> None:
    for node in reversed(nodes):
        if node.parent and not node.skipped:
            up = node.parent
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
    body = nodes[0]
    body_links = body.link_chars / max(1, body.chars)
    for node in nodes:
        if node.skipped or not node.chars:
            continue
        chars, tags = node.chars, max(1, node.tags)
        links, link_tags = max(1, node.link_chars), max(1, node.link_tags)
        base = math.log(chars / max(1, chars - node.link_chars) * node.link_chars + body_links * chars + math.e)
        node.density = chars / tags * math.log(chars / links * tags / link_tags + 1e-9) / math.log(base + 1e-9) \
            if base > 1 + 1e-9 else chars / tags * math.log(chars / links * tags / link_tags + math.e)
        node.density = max(0.0, node.density)
        if node.parent:
            node.parent.total += node.density


def _blocks(root: Node, keep) -> Iterator[str]:
    """Texts of the blocks below ``root`` in page order; blocks within an inline element are part of its text."""
    run: list[str] = []
    open_nodes, inline_nodes = [(iter(root.parts), False)], 0
    while open_nodes:
        parts, inline = open_nodes[-1]
        part = next(parts, None)
        if isinstance(part, str):
            run.append(part)
            continue
        if part is None:
            open_nodes.pop()
            inline_nodes -= inline
        inline = inline if part is None else part.tag in INLINE_TAGS
        if not inline and not inline_nodes:
            yield "".join(run)
            run = []
        if part is not None and not part.skipped and (inline or keep(part)):
            open_nodes.append((iter(part.parts), inline))
            inline_nodes += inline


def main_text(page: str | None) -> str:
    """The article's blocks, one to a line; empty for NULL and for pages without text.

    White space inside a block becomes one space. A page without markup is one block.
    """
    nodes = parse_blocks(page or "")
    _measure(nodes)
    best = max((n for n in nodes if not n.skipped and n.tag not in TEXT_TAGS and n.tag not in INLINE_TAGS),
               key=lambda n: n.total)
    path, node = {id(best)}, best
    threshold = best.density
    while node.parent:
        node = node.parent
        path.add(id(node))
        threshold = min(threshold, node.density)
    inside = set(path)

    def keep(n: Node) -> bool:
        # A doubtful block that is still here has the article or its title.
        if id(n.parent) in inside and (n.parent is best or id(n.parent) not in path):
            inside.add(id(n))
        elif id(n) not in path and (n.density >= threshold or n.tag in HEADINGS or n.doubts):
            inside.add(id(n))
        return id(n) in inside

    lines = (_SPACE.sub(" ", block).strip() for block in _blocks(nodes[0], keep))
    return "\n".join(line for line in lines if line)


def extract_text(html_column: str):
    """Column with the main text of each page."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return extract(html_column)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, tables_dir, "pages")
    return (pages.select("page_id", "url", extract_text("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))

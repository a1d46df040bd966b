"""Main text of web pages by composite text density.

Every node of a page's tree has a density: its characters per tag, lowered
where much of the text is links.  The main text is around the subtree whose
children have the greatest sum of densities.  An article can have several such
parts, so what stands beside that subtree, or beside a node above it, belongs to
the text from the first part with paragraphs of similar length to the last.  Parts
that are mostly links go if they are sparser than every node from the body down.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("script style noscript template head iframe svg object canvas select textarea button annotation".split())
FURNITURE = set("nav footer aside form menu dialog".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark math q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# Least characters per tag of a further part of an article, as a share of those of the densest part.
SIMILAR = 0.5
# Parts of class names and ids that mark what surrounds an article.
_MARKED = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|"
                     r"header|menu|nav(?:bar|igation)?|newsletter|notice|popup|promo\w*|related|replies|share|"
                     r"sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
_COMMENTS = re.compile(r"comment|disqus|repl(?:y|ies)", re.I)
# What a sentence ends with, quotation marks and brackets apart.
_ENDS = re.compile(r"""[.!?\u2026]["'\u00bb\u201d\u2019)\]]*\s*$""")


class Node:
    __slots__ = ("tag", "mark", "parts", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, mark: str = ""):
        self.tag = tag
        self.mark = mark
        self.parts: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


class _Tree(HTMLParser):
    """Builds the tree without scripts, menus and other furniture.

    Parts whose names or attributes speak of furniture get a ``mark``.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("body")
        self.stack = [self.root]
        self.skipped: list[str] = []

    def handle_starttag(self, tag, attrs):
        if self.skipped:
            if tag == self.skipped[0]:
                self.skipped.append(tag)
            return
        if tag in ("html", "body"):
            return
        if tag in UNSEEN:
            self.skipped.append(tag)
            return
        if any(n.tag == "math" for n in self.stack):
            tag = "span" if tag not in VOID else tag
        if tag not in INLINE:
            for k in range(len(self.stack) - 1, 0, -1):
                if self.stack[k].tag == "p" or tag == "li" and self.stack[k].tag == "li":
                    del self.stack[k:]
                    break
                if self.stack[k].tag not in INLINE:
                    break
        article = any(n.tag in ("article", "main") for n in self.stack)
        if tag in FURNITURE or tag == "header" and not article:
            self.skipped.append(tag)
            return
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        mark = ""
        if any(k == "hidden" or k == "style" and re.search(r"display\s*:\s*none", v or "") for k, v in attrs):
            mark = "hidden"
        elif _COMMENTS.search(names) if tag == "article" else tag != "main" and _MARKED.search(names):
            mark = "comments" if _COMMENTS.search(names) else "name"
        node = Node(tag, mark)
        self.stack[-1].parts.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_endtag(self, tag):
        if self.skipped:
            if tag == self.skipped[0]:
                self.skipped.pop()
            return
        for k in range(len(self.stack) - 1, 0, -1):
            if self.stack[k].tag == tag:
                del self.stack[k:]
                return

    def handle_data(self, data):
        if not self.skipped:
            self.stack[-1].parts.append(data)


def _in_order(root: Node) -> list[Node]:
    nodes = [root]
    for node in nodes:
        nodes.extend(p for p in node.parts if isinstance(p, Node))
    return nodes


def _drop_marked(root: Node) -> None:
    """Cut marked parts, but not what their names can't mean.

    A name alone doesn't cut a part that holds the page's article or title or,
    on a page that marks neither elsewhere, most of the text: ``no-sidebar`` may
    well stand on the element around it all.
    """
    nodes = _in_order(root)
    size, holds, titles = {}, {}, 0
    for node in reversed(nodes):
        inner = [p for p in node.parts if isinstance(p, Node)]
        own = node.tag in ("article", "main") and not node.mark
        size[id(node)] = sum(size[id(p)] for p in inner) + sum(len(p.strip()) for p in node.parts if isinstance(p, str))
        found = [holds[id(p)] for p in inner]
        holds[id(node)] = own or any(a for a, _ in found), (node.tag == "h1") + sum(n for _, n in found)
        if node.mark in ("hidden", "comments"):
            size[id(node)], holds[id(node)] = 0, (holds[id(node)][0], 0)
    marked, titles = holds[id(root)]

    def stays(node: Node) -> bool:
        article, own_titles = holds[id(node)]
        return not node.mark or node.mark != "hidden" and article or node.mark == "name" and (
            titles == own_titles > 0 or not marked and not titles and 2 * size[id(node)] > size[id(root)])

    for node in nodes:
        node.parts = [p for p in node.parts if isinstance(p, str) or stays(p)]


def _measure(root: Node) -> list[Node]:
    """Set every node's counts, density and the sum over its children."""
    nodes = _in_order(root)
    for node in reversed(nodes):
        for part in node.parts:
            if isinstance(part, str):
                node.chars += len(part.strip())
            else:
                node.chars += part.chars
                node.tags += part.tags + 1
                node.link_chars += part.link_chars
                node.link_tags += part.link_tags + (part.tag == "a")
        if node.tag == "a":
            node.link_chars = node.chars
    share = root.link_chars / max(root.chars, 1)
    for node in reversed(nodes):
        if node.chars:
            tags, links, link_tags = max(node.tags, 1), max(node.link_chars, 1), max(node.link_tags, 1)
            base = math.log(node.chars * node.link_chars / max(node.chars - node.link_chars, 1)
                            + share * node.chars + math.e)
            node.density = node.chars / tags * max(
                math.log(node.chars / links * tags / link_tags + 1) / math.log(base + 1), 0.0)
        node.total = sum(p.density for p in node.parts if isinstance(p, Node) and p.tag not in INLINE)
    return nodes


def _path(root: Node, target: Node) -> list[Node]:
    above = {id(p): n for n in _in_order(root) for p in n.parts if isinstance(p, Node)}
    path = [target]
    while id(path[-1]) in above:
        path.append(above[id(path[-1])])
    return path


def _text(node: Node) -> str:
    return "".join(p for n in _in_order(node) for p in n.parts if isinstance(p, str) and p.strip())


def _keep_article(path: list[Node]) -> None:
    """Cut what stands before the first and after the last part of the article.

    ``path`` leads from the densest subtree up to the body.  Headings right
    before the first of several parts stay, and so do sentences that follow the last one in its container.
    """
    least = SIMILAR * path[0].chars / max(path[0].tags, 1)
    for below, node in zip(path, path[1:]):
        held = [k for k, p in enumerate(node.parts) if p is below or isinstance(p, Node) and p.tag not in INLINE
                and 2 * p.link_chars <= p.chars and p.chars >= least * max(p.tags, 1) and p.chars]
        first = held[0]
        for k in range(first - 1, -1, -1) if len(held) > 1 else ():
            part = node.parts[k]
            if isinstance(part, Node) and part.tag in HEADINGS:
                first = k
            elif not isinstance(part, str) or part.strip():
                break
        last = held[-1]
        for k in range(last + 1, len(node.parts)) if node is not path[-1] else ():
            part = node.parts[k]
            if isinstance(part, Node) and part.tag not in INLINE and 2 * part.link_chars <= part.chars and _ENDS.search(
                    _text(part)):
                last = k
            elif not isinstance(part, str) or part.strip():
                break
        node.parts = node.parts[first:last + 1]


def _blocks(node: Node, least: float) -> list[str]:
    """Texts of the blocks in page order.

    A part that is mostly links goes if it is sparser than ``least``.
    """
    blocks, now, work = [], [], [node]
    while work:
        part = work.pop()
        if isinstance(part, str):
            now.append(part)
        elif part is None or part.tag not in INLINE:
            blocks.append("".join(now))
            now = []
            if part is not None and (part is node or part.density >= least or 2 * part.link_chars <= part.chars):
                work.append(None)
                work.extend(reversed(part.parts))
        elif part.tag == "br":
            now.append(" ")
        else:
            work.extend(reversed(part.parts))
    blocks.append("".join(now))
    return [b for b in (" ".join(x.split()) for x in blocks) if b]


def main_text(html: str | None) -> str:
    """The article of a page, one paragraph per block; empty if there is none."""
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    _drop_marked(tree.root)
    nodes = _measure(tree.root)
    best = max(nodes, key=lambda n: n.total)
    if not best.total:
        best = tree.root
    path = _path(tree.root, best)
    _keep_article(path)
    return "\n\n".join(_blocks(tree.root, min(n.density for n in path)))


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with the column ``html_col`` replaced by ``text``.

    Null and empty pages give an empty text.  Every row is kept, with nulls,
    repetitions and all other columns as they are.
    """
    others = [c for c in pages.columns if c not in (html_col, "text")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column(len(others))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())],
                                             names=[*others, "text"])

    schema = pages.select(*[F.col(f"`{c}`") for c in others]).schema.add("text", "string")
    return pages.select(*[F.col(f"`{c}`") for c in others], F.col(f"`{html_col}`")).mapInArrow(extract, schema)

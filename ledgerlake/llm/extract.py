"""Main text of web pages by composite text density."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlake.operators.html import PageParser

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
#: Elements without readable text.
UNREAD = frozenset("head script style template noscript button select textarea iframe object svg canvas dialog audio video map".split())
#: Elements that may stand in the head of a page.
IN_HEAD = frozenset("base head html link meta noscript script style template title".split())
#: Elements that surround an article.
ASIDE = frozenset("nav header footer aside form menu".split())
_WORD = (r"(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|sidebar|"
         r"nav|navigation|navbar|menu|breadcrumbs?|header|footer|masthead|comments?|disqus|replies|related|share|sharing|social|widget|"
         r"complementary|contentinfo)")
#: Classes, ids and roles that mark what surrounds an article: whole names, alone or with a usual word for a place or a box.
#: Names like has-sidebar, related-work or share-price mark nothing.
MARKS = re.compile(rf"(?:^|\s)(?:(?:site|page|main|top|bottom|global|primary|secondary|left|right|post|entry)[_-])?{_WORD}(?:[_-]{_WORD})*"
                   r"(?:[_-](?:container|wrapper|box|bar|links?|list|area|slot|unit))?(?=\s|$)", re.I)
REPLIES = re.compile(r"comment|disqus|replies", re.I)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that are text of their own where they hold no link.
PROSE = INLINE | {"p", "blockquote", "pre"}
#: A new element of the first kind ends an open one of the second kind.
CLOSES = {**dict.fromkeys("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol "
                          "p pre section table ul".split(), {"p"}),
          "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}}
_SCOPE = frozenset("html body div article section main table ul ol dl td th blockquote nav aside header footer form".split())


class Node:
    __slots__ = ("tag", "parts", "parent", "aside", "unread", "replies", "chars", "tags", "link_chars", "link_tags")

    def __init__(self, tag: str, parent: Node | None, aside: bool = False, unread: bool = False, replies: bool = False):
        self.tag, self.parent, self.aside, self.unread, self.replies = tag, parent, aside or unread, unread, replies
        self.parts: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0


class Tree(PageParser):
    """Builds the elements of a page; whatever is left open ends with the element around it."""

    def __init__(self) -> None:
        super().__init__()
        self.root = self.at = Node("html", None)
        self.open: Counter[str] = Counter()
        self.missed: tuple[Node | None, set[str]] = (None, set())

    def _leave(self, node: Node) -> None:
        """End the open elements up to and including `node`."""
        while self.at is not node:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent
        self.open[node.tag] -= 1
        self.at = node.parent

    def _leave_head(self) -> None:
        """A head without an end tag ends where something else starts."""
        while self.open["head"]:
            self._leave(self.at)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open["head"] and tag not in IN_HEAD:
            self._leave_head()
        if tag in ("html", "body"):
            return
        ended = CLOSES.get(tag, ())
        node = self.at
        while node.parent is not None and any(self.open[t] for t in ended):
            if node.tag in ended:
                self._leave(node)
            elif node.tag in _SCOPE:
                break
            node = node.parent
        # The id of a heading is often made from its text.
        marks = [] if tag in HEADINGS else [m[0] for k, v in attrs if k in ("class", "id", "role") and v and (m := MARKS.search(v))]
        node = Node(tag, self.at, tag in ASIDE or bool(marks), tag in UNREAD or any(k == "hidden" for k, _ in attrs), any(map(REPLIES.search, marks)))
        self.at.parts.append(node)
        if tag not in VOID:
            self.at = node
            self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if not self.open[tag]:
            return
        if self.missed[0] is not self.at:
            self.missed = (self.at, set())
        elif tag in self.missed[1]:
            return
        node = self.at
        while node.parent is not None:
            if node.tag == tag:
                self._leave(node)
                return
            if node.tag in _SCOPE and tag not in _SCOPE:
                break
            node = node.parent
        self.missed[1].add(tag)

    def handle_data(self, data: str) -> None:
        if self.at.tag == "head" and data.strip():
            self._leave_head()
        self.at.parts.append(data)


def _free_article(root: Node) -> None:
    """Take back the marks of elements around the article.

    Where all article elements lie in marked ones, this means what is around the longest; on pages without article
    elements, what holds most of the unlinked text. There, navigation, footers and replies stay marked.
    """
    nodes, stack = [], [(root, False, False)]
    while stack:
        node, linked, inside = stack.pop()
        inside = inside or node.aside
        nodes.append((node, inside))
        linked = linked or node.tag == "a"
        if not linked:
            node.chars = sum(len(p.strip()) for p in node.parts if type(p) is str)
        stack += [(p, linked, inside) for p in node.parts if type(p) is Node and not p.unread]
    if any(inside for _, inside in nodes):
        for node, _ in reversed(nodes):
            if node.parent is not None:
                node.parent.chars += node.chars
        articles = [(node, inside) for node, inside in nodes if node.tag in ("article", "main") and node.chars]
        if articles and all(inside for _, inside in articles):
            node = max((n for n, _ in articles), key=lambda n: n.chars)
            while node is not None:
                node.aside, node = False, node.parent
        for node, _ in nodes if not articles else ():
            if 2 * node.chars > root.chars and not node.replies and node.tag not in ("nav", "footer"):
                node.aside = False
    for node, _ in nodes:
        node.chars = 0


def _walk(root: Node) -> Iterator[Node]:
    """Elements that may hold article text, parents first."""
    stack = [root]
    while stack:
        node = stack.pop()
        yield node
        stack += [p for p in reversed(node.parts) if type(p) is Node and not p.aside]


def _density(node: Node, share: float) -> float:
    """Characters per tag, less where much of the text is links; `share` is the page's share of linked characters."""
    if not node.chars:
        return 0.0
    free = max(1, node.chars - node.link_chars)
    base = math.log(node.chars * node.link_chars / free + share * node.chars + math.e)
    return node.chars / max(1, node.tags) * math.log(node.chars / max(1, node.link_chars) * max(1, node.tags) / max(1, node.link_tags) + 1) / base


def _leave_out(path: list[Node], density: dict[int, float], least: float) -> None:
    """Mark what isn't part of the article: beside the path from its element up, what is less dense than `least`; in the element, link lists before and after its text."""
    for inner, node in zip(path, path[1:], strict=False):
        for part in node.parts:
            if type(part) is Node and part is not inner and not part.aside and density[id(part)] < least:
                part.aside = part.link_tags > 1 if part.tag in HEADINGS else part.link_tags > 0 or part.tag not in PROSE
    parts = [p for p in path[0].parts if type(p) is Node and p.tag not in INLINE and not p.aside and p.chars]
    lists = [p.link_tags > 1 and 2 * p.link_chars > p.chars for p in parts]
    if False in lists:
        first, last = lists.index(False), len(lists) - lists[::-1].index(False)
        for part in parts[:first] + parts[last:]:
            part.aside = True


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, joined by an empty line. Without one, an empty text.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are left out by element
    name and by class, id or role, unless they hold the article or most of the page's unlinked text. Of the rest, the element whose children have the greatest sum of text
    densities holds the article. An article element around it is taken whole. Otherwise, at every level from there up
    to a main element or the body, only what is at least as dense as the least dense element on that way is added,
    besides headings and plain paragraphs.
    """
    tree = Tree()
    tree.feed(html or "")
    tree.close()
    _free_article(tree.root)
    nodes = list(_walk(tree.root))
    for node in reversed(nodes):
        node.chars += sum(len(p.strip()) for p in node.parts if type(p) is str)
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        if node.parent is not None:
            up = node.parent
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
    root = tree.root
    share = root.link_chars / max(1, root.chars)
    density = {id(n): _density(n, share) for n in nodes}
    best = max(nodes, key=lambda n: sum(density[id(p)] for p in n.parts if type(p) is Node and not p.aside))
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    chosen = next((n for n in path if n.tag == "article"), None)
    if chosen is None:
        chosen = next((n for n in reversed(path) if n.tag == "main"), root)
        _leave_out(path[:path.index(chosen) + 1], density, min(density[id(n)] for n in path))
    blocks: list[list[str]] = [[]]
    _blocks(chosen, blocks)
    return "\n\n".join(t for t in (" ".join("".join(b).split()) for b in blocks) if t)


def _blocks(top: Node, blocks: list[list[str]]) -> None:
    """Append the text of an element; every element that isn't inline starts and ends a block."""
    stack: list[Node | str | None] = [top]
    while stack:
        part = stack.pop()
        if part is None:
            blocks.append([])
        elif type(part) is str:
            blocks[-1].append(part)
        elif part.tag == "br":
            blocks[-1].append(" ")
        elif not part.aside or part is top:
            if part.tag not in INLINE:
                blocks.append([])
                stack.append(None)
            stack += reversed(part.parts)


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Replace a column of HTML by `text_col`, the main text of each page; NULL or empty HTML gives an empty text."""
    kept = [f for f in pages.schema.fields if f.name not in (html_col, text_col)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                texts = pa.array([main_text(h.as_py()) for h in rows[html_col]], pa.string())
                yield pa.record_batch({f.name: rows[f.name] for f in kept} | {text_col: texts})

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept)
    return pages.mapInArrow(run, f"{schema}`{text_col}` string")

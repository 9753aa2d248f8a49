"""Main text of web pages by composite text density.

Every block element of a page gets a density: its characters per tag, lowered the
more of them stand in links. The element whose children's densities add up to the
most holds the article. Elements that are marked as something else (navigation,
forms, adverts, comments ...) are left out before anything is counted, unless they
wrap the article: pages put all they have into a form or a "content has-sidebar".
"""

from __future__ import annotations

import math
import re
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, functions as F

# Elements that never hold article text.
DROPPED = frozenset("nav footer aside script style noscript template iframe object svg canvas button select "
                    "textarea title head dialog menu audio video".split())
# Elements whose content is not markup.
RAW = frozenset("script style textarea title iframe noscript".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr img".split())
# Start tags that end an open element of the same list.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
ARTICLE = ("article", "main")
# Without an article element, a marked element with this share of the page's unlinked text wraps the article.
WRAPPER_SHARE = 0.75
# Words in class, id or role that mark an element as something beside the article.
_ASIDE_WORD = (
    r"(?:ads?|adverts?|advertisements?|advertising|sponsor(?:ed)?|promo|banner|cookies?|consent|gdpr|"
    r"notices?|alert|popup|modal|newsletter|subscribe|sidebar|side|aside|menu|nav|navbar|navigation|breadcrumbs?|pagination|"
    r"toolbar|masthead|site-header|page-header|header|footer|complementary|contentinfo|search|login|"
    r"comments?|commentlist|disqus|replies|respond|share|sharing|social|related|recommended)")
ASIDE = re.compile(rf"(?:^|[\s_-]){_ASIDE_WORD}(?:$|[\s_-])", re.I)
# An id is often made from a heading ("side-effects"), so all of its words must say so.
ASIDE_ID = re.compile(
    rf"(?:(?:{_ASIDE_WORD}|site|page|top|bottom|left|right|main|section|area|box|block|wrapper|container|list|links|bar|"
    r"widget|form|posts|articles|stories|\d+)(?:[\s_-]+|$))+", re.I)
HEADING = frozenset("h1 h2 h3 h4 h5 h6".split())
ATTRIBUTE = re.compile(r"""([^\s=>"'/]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?>[^>"']+|"[^"]*"|'[^']*')*+>|[^>]*(?:>|\Z))""", re.S)


def _marked(name: str, attributes: dict[str, str]) -> bool:
    """Whether an element's class, role or id says that it is something beside the article."""
    if ASIDE.search(f"{attributes.get('class', '')} {attributes.get('role', '')}"):
        return True
    own = attributes.get("id", "")
    return name not in HEADING and bool(ASIDE.search(own) and ASIDE_ID.fullmatch(own))


def _hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "").replace(" ", "").lower()
    return "hidden" in attributes or attributes.get("aria-hidden", "").lower() == "true" or "display:none" in style


class _Node:
    __slots__ = ("name", "parent", "first", "last", "chars", "links", "tags", "link_tags", "total", "density",
                 "aside", "plain", "heads")

    def __init__(self, name: str, parent: _Node | None, first: int, aside: bool = False, heads: int = 0):
        self.name, self.parent, self.first, self.last = name, parent, first, first
        self.chars = self.links = self.tags = self.link_tags = 0
        self.total = self.density = 0.0
        # Marked as something else; unlinked characters and article, main and h1 elements in it.
        self.aside, self.plain, self.heads = aside, 0, heads


def _parse(html: str) -> tuple[list[_Node], list[str]]:
    """Block elements in the order they end, and the page's text parts with a space wherever a block begins or ends."""
    root = _Node("body", None, 0)
    parts: list[str] = []
    nodes, stack, dropped, links, at = [], [(root.name, root)], 0, 0, 0

    def close(upto: int) -> None:
        nonlocal dropped, links
        while len(stack) > upto:
            name, node = stack.pop()
            if node is None:
                dropped -= 1
            elif node is not stack[-1][1]:
                parts.append(" ")
                node.last = len(parts)
                nodes.append(node)
            elif name == "a":
                links -= 1

    def text(piece: str) -> None:
        if dropped or not piece:
            return
        piece = unescape(piece)
        node, size = stack[-1][1], len("".join(piece.split()))
        parts.append(piece)
        node.chars += size
        node.links += size if links else 0

    while match := TAG.search(html, at):
        text(html[at:match.start()])
        at = match.end()
        name = (match[2] or "").lower()
        if not name:
            continue
        if match[1]:
            # An end tag closes its element, but an inline one not beyond the block it stands in.
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == name:
                    close(i)
                    break
                if name in INLINE and stack[i][0] not in INLINE:
                    break
            continue
        if name in RAW:
            end = re.compile(rf"</{name}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if name in ("html", "body"):
            continue
        node = stack[-1][1]
        if name in VOID:
            if name in ("br", "hr") and not dropped:
                parts.append(" ")
            continue
        if name not in INLINE:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == "p" or stack[i][0] in ENDS.get(name, ()):
                    close(i)
                    break
                if stack[i][0] not in INLINE:
                    break
            node = stack[-1][1]
        attributes = {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(match[3])} if match[3].strip(" />") else {}
        own_header = name == "header" and not any(s[0] in ("article", "main") for s in stack)
        marked = bool(attributes) and _marked(name, attributes)
        aside = name == "form" or marked and name not in ARTICLE
        if dropped or name in DROPPED or own_header or attributes and _hidden(attributes):
            stack.append((name, None))
            dropped += 1
        elif name in INLINE and not aside:
            node.tags += 1
            if name == "a":
                node.link_tags += 1
                links += 1
            stack.append((name, node))
        else:
            parts.append(" ")
            # Comments are often article elements too, but marked as comments.
            heads = int(name == "h1" or name in ARTICLE and not marked)
            stack.append((name, _Node(name, node, len(parts), aside, heads)))
    text(html[at:])
    close(1)
    root.last = len(parts)
    return _without_asides([*nodes, root], parts), parts


def _without_asides(nodes: list[_Node], parts: list[str]) -> list[_Node]:
    """Leave out marked elements, and their text, unless they wrap the article."""
    if not any(n.aside for n in nodes):
        return nodes
    for node in nodes:
        node.plain += node.chars - node.links
        if node.parent is not None:
            node.parent.plain += node.plain
            node.parent.heads += node.heads
    least = WRAPPER_SHARE * nodes[-1].plain
    article = any(n.name in ARTICLE and n.heads for n in nodes)
    kept, gone = [], set()
    for node in reversed(nodes):
        if node.parent in gone:
            gone.add(node)
        elif node.aside and not node.heads and (article or node.plain < max(least, 1)):
            gone.add(node)
            parts[node.first - 1:node.last] = [""] * (node.last - node.first + 1)
        else:
            kept.append(node)
    return kept[::-1]


def _densities(nodes: list[_Node]) -> None:
    """Add up counts from the leaves to the body, then each element's density and the sum over its children."""
    for node in nodes:
        if node.parent is not None:
            for count in ("chars", "links", "link_tags"):
                setattr(node.parent, count, getattr(node.parent, count) + getattr(node, count))
            node.parent.tags += node.tags + 1
    body = nodes[-1]
    linked = body.links / max(body.chars, 1)
    for node in nodes:
        chars, links, tags, link_tags = node.chars, max(node.links, 1), max(node.tags, 1), max(node.link_tags, 1)
        plain = max(chars - node.links, 1)
        base = math.log(chars / plain * links + linked * chars + math.e)
        ratio = max(chars / links * tags / link_tags, 1.0)
        node.density = chars / tags * math.log(ratio + 1) / math.log(base + 1) if chars else 0.0
        if node.parent is not None:
            node.parent.total += node.density


def main_text(html: str | None) -> str:
    """The article of a page as one line of text; empty if the page has none.

    The subtree with the largest density sum is taken whole, or the article element
    around it. Blocks beside it on the way to the body belong to the text as well if
    they hold no more links than text and are the title; on pages without an article
    element also if they are at least as dense as the thinnest element on that way, or
    are headings and paragraphs that come before the rest.
    """
    if not html:
        return ""
    nodes, parts = _parse(html)
    _densities(nodes)
    best = max(nodes, key=lambda n: (n.total, n.chars))
    if not best.total:
        best = nodes[-1]
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    around = [n for n in path if n.name == "article"] or [n for n in path if n.name == "main"]
    top = around[-1] if around else best
    path = path[path.index(top):]
    least = min(n.density for n in path)

    def belongs(node: _Node) -> bool:
        before = node.last <= top.first
        if around:
            return before and node.name == "h1"
        return node.density >= least or before and (node.name == "p" or node.name in HEADING)

    beside = [n for n in nodes if n.parent in path[1:] and n not in path and n.chars and 2 * n.links <= n.chars and belongs(n)]
    chosen = sorted([top, *beside], key=lambda n: n.first)
    return " ".join(" ".join("".join(parts[n.first:n.last]) for n in chosen).split())


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add ``text_col``, the main text of ``html_col``, to the pages.

    An existing column of that name is replaced and all others are kept. Null and
    empty pages, and pages without an article, give an empty text. Pages cut off
    in the middle keep what is there. No rows give no rows. Every page is read
    whole, and pages never meet in a task's memory beyond one Arrow batch.
    """

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(main_text, na_action=None)

    return pages.withColumn(text_col, extract(F.col(html_col).cast("string")))

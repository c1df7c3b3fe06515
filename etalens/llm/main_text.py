"""Extract the main text of web pages by composite text density.

For every node of the page the characters per tag are computed, adjusted for links: menus have
few characters per tag and nearly all of them in links.  The densities of a node's children add
up, and the node with the largest sum tells where the article is: the article or main element
around it, of which all text is kept, thin or not.  Without one, what stands beside the densest part
on the way up to the body belongs to the article too if it is a heading or paragraph, or as dense as
the thinnest node of that way; near the densest part, where links are few, any text but links does.

Elements that are page furniture by their tag or class (menus, adverts, forms, comments and so
on) never count, unless one that only a class marks holds most of the text.  Pages may be cut off
anywhere or leave elements open.
"""

from __future__ import annotations

import html
import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame

from etalens.llm.arrow import with_arrow_columns

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|iframe|svg|select|head(?=>|\s))\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][\w:-]*)(?P<more>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+|[^>]*)>"
    r"|<[!?/][^>]*>|<[!?/a-zA-Z][^>]*\Z",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements that are never part of an article.
FURNITURE = {"nav", "footer", "aside", "form", "button", "dialog", "menu"}
#: Names in a class, id or role that mark page furniture, alone or at the end of a longer name.
FURNITURE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
    "pagination", "popup", "promo", "related", "share", "sidebar", "social", "sponsored", "subscribe", "widget",
}
#: Parts that may follow such a name, and first parts that only say whether the page has such a thing.
NAME_ENDINGS = {"area", "bar", "block", "box", "button", "buttons", "container", "inner", "item", "items", "links", "list", "section", "slot", "wrap", "wrapper"}
NAME_SWITCHES = {"has", "hide", "is", "no", "not", "show", "with", "without"}
#: Names that never mark an article, however long the text is.
NEVER_ARTICLE = {"ad", "ads", "advert", "adverts", "advertisement", "comment", "comments", "consent", "cookie", "cookies", "sponsored"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
    "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
PROSE = {"h1", "h2", "h3", "h4", "h5", "h6", "p", "blockquote", "pre"}
#: Elements that an element of the same set ends if it is still open.
SIBLINGS = ({"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}, {"option"})


class Page:
    """The element tree of a page, as lists in the order in which elements open; 0 is the body."""

    def __init__(self, source: str) -> None:
        self.parent, self.tag, self.skipped = [-1], ["body"], [False]
        self.by_name: list[int] = []
        self.texts: list[tuple[int, int, str]] = []
        self.block = 0
        stack, at = [0], 0
        for m in MARKUP.finditer(source):
            self._text(stack[-1], source[at : m.start()])
            at = m.end()
            if (tag := m["tag"]) is None:
                continue
            tag = tag.lower()
            if tag in VOID:
                if tag == "hr":
                    self.block += 1
                elif tag == "br":
                    self.texts.append((stack[-1], self.block, " "))
                continue
            if tag in ("html", "body"):
                continue
            if tag not in INLINE:
                self.block += 1
            if m["end"]:
                self._close(stack, {tag}, None)
                continue
            if tag not in INLINE:
                self._close(stack, {"p"}, None)
                for group in SIBLINGS:
                    if tag in group:
                        self._close(stack, group, {"ul", "ol", "dl", "table", "select"})
            self.parent.append(stack[-1])
            self.tag.append(tag)
            self.skipped.append(self.skipped[stack[-1]] or self._is_furniture(tag, stack))
            if not self.skipped[-1] and tag not in ("article", "main") and "=" in m["more"]:
                names = furniture_names(m["more"])
                if names and not names & NEVER_ARTICLE:
                    self.by_name.append(len(self.tag) - 1)
                self.skipped[-1] = bool(names & NEVER_ARTICLE)
            stack.append(len(self.tag) - 1)
        self._text(stack[-1], source[at:])
        self._skip_by_name()

    def _text(self, node: int, text: str) -> None:
        if text and not self.skipped[node]:
            self.texts.append((node, self.block, html.unescape(text) if "&" in text else text))

    def _skip_by_name(self) -> None:
        """Skip the elements marked by their names; without an article element, one with most of the plain text stays."""
        if not self.by_name:
            return
        plain, linked = [0] * len(self.tag), [False] * len(self.tag)
        for k in range(1, len(self.tag)):
            linked[k] = self.tag[k] == "a" or linked[self.parent[k]]
        for node, _, text in self.texts:
            plain[node] += 0 if linked[node] else len(text.strip())
        for k in range(len(self.tag) - 1, 0, -1):
            plain[self.parent[k]] += plain[k]
        told = any(plain[k] and self.tag[k] in ("article", "main") for k in range(len(self.tag)))
        for k in self.by_name:
            self.skipped[k] = told or 2 * plain[k] <= plain[0]
        for k in range(self.by_name[0], len(self.tag)):
            self.skipped[k] = self.skipped[k] or self.skipped[self.parent[k]]
        self.texts = [x for x in self.texts if not self.skipped[x[0]]]

    def _close(self, stack: list[int], tags: set[str], within: set[str] | None) -> None:
        for k in range(len(stack) - 1, 0, -1):
            if self.tag[stack[k]] in tags:
                del stack[k:]
                return
            if within and self.tag[stack[k]] in within:
                return

    def _is_furniture(self, tag: str, stack: list[int]) -> bool:
        if tag == "header":
            return not any(self.tag[k] in ("article", "main") for k in stack)
        return tag in FURNITURE


def furniture_names(attributes: str) -> set[str]:
    """The words of ``FURNITURE_NAMES`` that a class, id or role of an element stands for."""
    found = set()
    for name in " ".join("".join(groups) for groups in NAMES.findall(attributes)).lower().split():
        parts = [x for x in re.split(r"[^a-z]+", name) if x]
        while len(parts) > 1 and parts[-1] in NAME_ENDINGS:
            parts.pop()
        if parts and parts[0] not in NAME_SWITCHES:
            found.add(parts[-1])
    return found & FURNITURE_NAMES


def text_densities(page: Page) -> tuple[list[float], list[float], list[int], list[int]]:
    """The composite density of every node, the sum over its children and its own text, and its characters outside and in links."""
    n = len(page.tag)
    chars, tags, own = [0] * n, [0] * n, [0] * n
    link_chars, link_tags = [0] * n, [0] * n
    for node, _, text in page.texts:
        own[node] += len(text.strip())
    for k in range(n - 1, -1, -1):
        chars[k] += own[k]
        if page.tag[k] == "a":
            link_chars[k], link_tags[k] = chars[k], tags[k] + 1
        if k and not page.skipped[k]:
            up = page.parent[k]
            chars[up] += chars[k]
            tags[up] += tags[k] + 1
            link_chars[up] += link_chars[k]
            link_tags[up] += link_tags[k]
    linked = link_chars[0] / max(chars[0], 1)
    density = [0.0] * n
    for k in range(n):
        if c := chars[k]:
            plain, links = max(c - link_chars[k], 1), max(link_chars[k], 1)
            base = math.log(c / plain * link_chars[k] + linked * c + math.e)
            ratio = c / links * max(tags[k], 1) / max(link_tags[k], 1)
            density[k] = c / max(tags[k], 1) * math.log(max(ratio, 1)) / max(math.log(base), 1)
    sums = [float(x) for x in own]
    for k in range(1, n):
        sums[page.parent[k]] += density[k]
    return density, sums, [c - x for c, x in zip(chars, link_chars)], link_chars


def main_text(source: str) -> str:
    """The blocks of the article in page order, two line breaks between them; empty if there is none."""
    page = Page(source)
    density, sums, plain, links = text_densities(page)
    way = [max(range(len(sums)), key=lambda k: (sums[k], -k))]
    while (up := page.parent[way[-1]]) >= 0:
        way.append(up)
    marked = next((k for tag in ("article", "main") for k in way if page.tag[k] == tag), None)
    if marked is not None:
        way = way[way.index(marked) :]
    least = min(density[k] for k in way)
    # below ``around`` what stands beside the way is kept if any of it is outside links
    around = set()
    for k, up in zip(way, way[1:-1]) if marked is None else ():
        if plain[up] - plain[k] < links[up] - links[k]:
            break
        around.add(up)
    path, kept = set(way), [True] * len(density)
    for k in range(1, len(density)):
        up = page.parent[k]
        if page.skipped[k]:
            kept[k] = False
        elif up in path and up != way[0] and k not in path:
            kept[k] = density[k] >= least or page.tag[k] in PROSE or (up in around and plain[k] > 0)
        else:
            kept[k] = k in path or kept[up]
    blocks: dict[int, list[str]] = {}
    for node, block, text in page.texts:
        if kept[node]:
            blocks.setdefault(block, []).append(text)
    joined = (" ".join("".join(x).split()) for x in blocks.values())
    return "\n\n".join(x for x in joined if x)


def extract_main_text(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add ``text``, the main text of ``html``, and its length ``n_chars``; a null page has an empty text."""

    def extract(columns: list[pa.Array]) -> list:
        texts = [main_text(x.as_py() or "") for x in columns[0]]
        return [texts, [len(x) for x in texts]]

    return with_arrow_columns(pages, ["html"], "text string, n_chars bigint", extract, keep)

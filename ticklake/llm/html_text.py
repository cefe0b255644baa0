"""Main text of web pages by composite text density.

The page is read into a tree of elements.  Each element has a density: its
characters per tag, lowered where much of its text is links.  The element whose
children's densities have the largest sum is where the article's blocks meet.
An article can hold parts, so the choice then widens: of the elements on the
path from the body to it, the outermost that is denser than the body itself is
the main text.

Elements that say what they are (menus, headers, footers, sidebars, notices,
adverts, forms, comments, by tag, role, class or id) are left out first, and so
are scripts and styles.  A form or division that wraps the page itself stays.
Titles and running text beside the chosen element belong to it too.  White space inside a block becomes one space, and
blocks are joined by line feeds in page order; nothing else is dropped.

Defined results for odd rows: null, empty or text-free HTML gives an empty
text; unclosed and stray tags are mended as browsers do for paragraphs, items
and cells; repeated rows are read alike; an empty table gives an empty result.
Extra columns are ignored.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HIDDEN = frozenset("script style noscript template head title iframe object svg math canvas".split())
NOISE_TAGS = frozenset("nav footer aside form button select textarea input dialog menu".split())
NOISE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
NOISE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|header|footer|masthead|"
    r"side-?bar|comments?|disqus|cookies?|consent|notice|gdpr|popup|modal|newsletter|subscribe|share|sharing|social|"
    r"related|recommended|widget|toolbar|pagination|pager)(?:$|[\s_-])", re.I)
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul"
    .split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A class name that starts so tells what an element has, not what it is.
HAS = re.compile(r"(?:^|(?<=\s))(?:has|with|no|without)[_-]\S+", re.I)
HEADINGS = frozenset("h1 h2 h3".split())
PAGE_TAGS = frozenset("h1 article main".split())
WRAPPERS = frozenset("form div section table".split())
#: An opening tag ends these, when they are open inside the nearest of the second set.
ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"),
        "td": ("td th", "table tr"), "th": ("td th", "table tr"), "option": ("option", "select")}


class Element:
    """An element: its children, its text pieces in order, and the counts of its whole subtree."""

    __slots__ = ("tag", "parent", "parts", "noise", "chars", "tags", "link_chars", "link_tags", "density")

    def __init__(self, tag: str, parent: Element | None, noise: bool = False):
        self.tag, self.parent, self.noise = tag, parent, noise
        self.parts: list[Element | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = 0.0

    def children(self) -> Iterator[Element]:
        return (p for p in self.parts if isinstance(p, Element))


def _is_noise(tag: str, attributes: list[tuple[str, str | None]], in_article: bool) -> bool:
    if tag in HIDDEN or tag in NOISE_TAGS or (tag == "header" and not in_article):
        return True
    if tag in ("html", "body", "article", "main", "header"):
        return False
    given = dict(attributes)
    return (given.get("role") in NOISE_ROLES or "hidden" in given or given.get("aria-hidden") == "true"
            or any(NOISE_NAMES.search(HAS.sub("", given.get(k) or "")) for k in ("class", "id")))


class _Tree(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None)
        self.open = Counter(["html"])

    def _open(self) -> Iterator[Element]:
        at: Element | None = self.at
        while at is not None:
            yield at
            at = at.parent

    def _leave(self, element: Element) -> None:
        """Closes an element and all that is open in it."""
        while self.at is not element:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent
        if element is not self.root:
            self.open[element.tag] -= 1
            self.at = element.parent

    def _end(self, tags: str, within: str) -> None:
        if not any(self.open[t] for t in tags.split()):
            return
        for e in self._open():
            if e.tag in within.split():
                return
            if e.tag in tags.split() and e.parent is not None:
                self._leave(e)
                if " " not in tags:
                    return

    def handle_starttag(self, tag, attrs):
        if tag == "html":
            return
        if tag in ENDS:
            self._end(*ENDS[tag])
        elif tag in BLOCKS:
            self._end("p", "button table td th li div article section body html")
        new = Element(tag, self.at, _is_noise(tag, attrs, self.open["article"] + self.open["main"] > 0))
        self.at.parts.append(new)
        if tag not in VOID:
            self.at = new
            self.open[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag in ("path", "circle", "rect"):
            self._leave(self.at)

    def handle_endtag(self, tag):
        if not self.open[tag]:  # a stray end tag
            return
        for e in self._open():
            if e.tag == tag:
                self._leave(e)
                return
            if e.tag in BLOCKS and tag not in BLOCKS:  # a stray inline end tag
                return

    def handle_data(self, data):
        self.at.parts.append(data)


def _ordered(root: Element) -> list[Element]:
    """All elements, parents first; deep pages need no recursion."""
    found, stack = [], [root]
    while stack:
        found.append(e := stack.pop())
        stack.extend(e.children())
    return found


def _measure(elements: list[Element]) -> None:
    """Counts of every subtree, then its composite density."""
    for e in reversed(elements):
        if e.tag in HIDDEN:
            continue
        e.chars += sum(len("".join(p.split())) for p in e.parts if isinstance(p, str))
        if e.tag == "a":
            e.link_chars, e.link_tags = e.chars, e.link_tags + 1
        if e.parent is not None:
            e.parent.chars += e.chars
            e.parent.tags += e.tags + 1
            e.parent.link_chars += e.link_chars
            e.parent.link_tags += e.link_tags
    body = elements[0]
    linked = body.link_chars / max(body.chars, 1)
    for e in elements:
        if e.chars:
            plain, links = max(e.chars - e.link_chars, 1), max(e.link_chars, 1)
            base = math.log(e.chars / plain * e.link_chars + linked * e.chars + math.e)
            ratio = e.chars / links * max(e.tags, 1) / max(e.link_tags, 1)
            e.density = e.chars / max(e.tags, 1) * math.log(max(ratio, 1.0)) / math.log(max(base, 1.0) + math.e - 1)


def _keep_wrappers(elements: list[Element], body: Element) -> None:
    """Noise that holds most of the body's text, with its title, an article or a long paragraph, is the page itself."""
    holds: set[int] = set()
    for e in reversed(elements):
        if e.parent is not None and (e.tag in PAGE_TAGS or id(e) in holds or e.tag == "p" and 4 * e.chars > body.chars):
            holds.add(id(e.parent))
    for e in elements:
        if e.noise and e.tag in WRAPPERS and id(e) in holds and 2 * e.chars > body.chars:
            e.noise = False


def _belongs(e: Element, body: Element) -> bool:
    """Whether an element beside the main one is a title or running text."""
    return not e.noise and e.chars > 0 and 2 * e.link_chars < e.chars and (
        e.tag in HEADINGS or 2 * e.density >= body.density)


def _main(elements: list[Element]) -> list[Element]:
    """The elements that make up the main text, in page order."""
    body = next((e for e in elements if e.tag == "body"), elements[0])
    _keep_wrappers(elements, body)
    clean, stack = [], [body]
    while stack:
        clean.append(e := stack.pop())
        stack.extend(c for c in e.children() if not c.noise)
    best = max(clean, key=lambda e: sum(c.density for c in e.children() if not c.noise))
    chosen = best
    while best is not body and best.parent is not None:
        if best.density >= body.density:
            chosen = best
        best = best.parent
    if chosen is body or chosen.parent is None:
        for e in chosen.children():  # blocks of links alone are menus
            e.noise |= e.tag in BLOCKS and 0 < e.chars == e.link_chars
        return [chosen]
    return [e for e in chosen.parent.children() if e is chosen or _belongs(e, body)]


def _blocks(root: Element) -> Iterator[str]:
    """Texts of the blocks under an element in page order."""
    piece: list[str] = []
    stack: list[Element | str | None] = [root]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            piece.append(part)
        elif part is None:  # a border between blocks
            if text := " ".join("".join(piece).split()):
                yield text
            piece = []
        elif not part.noise or part is root:
            border = [None] if part.tag in BLOCKS else []
            stack += [*border, *reversed(part.parts), *border]
            if part.tag == "br":
                piece.append(" ")
    if text := " ".join("".join(piece).split()):
        yield text


def main_text(html: str | None) -> str:
    """The main text of one page."""
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    elements = _ordered(tree.root)
    _measure(elements)
    return "\n".join(text for e in _main(elements) for text in _blocks(e))


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: id, url, ``text`` and its length ``n_chars``."""
    @F.pandas_udf("string")
    def read(html: pd.Series) -> pd.Series:
        return html.map(main_text, na_action=None)

    text = pages.select(F.col(id_col).alias(id_col), F.col(url_col).alias("url"), read(F.col(html_col)).alias("text"))
    return text.withColumn("n_chars", F.length("text").cast("long"))

"""Main text of web pages, by scoring the containers of their paragraphs.

Each paragraph earns points for its length and commas and passes them to the
elements around it, less at each level. An element's points are discounted by
the share of its text that lies in links. The best element belongs to the
article. If the page marks its article as such, all of that is kept; else the
best element is, with the neighbours that score like it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|title|textarea|noscript|iframe|svg|template)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*>|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
#: Elements that never hold the article's text.
_OUTSIDE = frozenset("head nav footer aside form button select menu dialog".split())
#: Words in class, id and role names that mark page furniture.
_FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal|nav\w*"
    r"|newsletter|notice|popup|promo\w*|related|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)"
    r"(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Names that tell what is around an element or whether something is on, not what the element is.
_STATE = re.compile(r"(?:has|no|with|without)[_-]\S+|\S+[_-](?:open|closed|enabled|disabled)", re.IGNORECASE)
#: Furniture with prose of its own, which may be longer than the article; readers' comments may even be articles.
_PROSE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|comments?|consent|cookies?|disqus|modal|newsletter|notice|popup|promo\w*|related|sponsor\w*"
    r"|subscribe)(?:$|[\s_-])",
    re.IGNORECASE,
)
_COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus)(?:$|[\s_-])", re.IGNORECASE)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run inside a line; all others begin and end a block.
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
#: Elements whose open predecessor of the same kind ends when the next one begins.
_SELF_CLOSING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
_LEVELS = 3


class _Element:
    __slots__ = ("tag", "parent", "outside", "article", "named", "score", "chars", "linked")

    def __init__(self, tag: str, parent: _Element | None, outside: bool, article: bool = False, named: str = ""):
        self.tag, self.parent, self.outside = tag, parent, outside
        #: Whether it is or lies in an article, and its names if they are those of furniture.
        self.article, self.named = article, named
        self.score = 0.0
        self.chars = self.linked = 0


def _blocks(html: str) -> list[tuple[_Element, str, int]]:
    """Blocks of text outside page furniture: the element around each, its text, and how much of it is in links.

    Elements that only have a name of furniture are still in it.
    """
    here = _Element("", None, False)
    blocks: list[tuple[_Element, str, int]] = []
    parts: list[str] = []
    linked, links, at = 0, 0, 0

    def close_block() -> None:
        nonlocal parts, linked
        text = " ".join("".join(parts).split())
        if text:
            around = here
            while around.tag in _INLINE:
                around = around.parent
            blocks.append((around, text, linked))
        parts, linked = [], 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not here.outside:
            text = unescape(text)
            parts.append(text)
            if links:
                linked += len(text.strip())

    for token in _TOKEN.finditer(html):
        add(html[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                links = 0 if token["end"] else 1
            # Furniture inside a line ends at its own end tag, a link also at the next link; the line goes on after it.
            if token["end"] or tag == "a":
                here = _after_inline(here, tag)
            if tag not in _EMPTY and _furniture(token, here):
                here = _Element(tag, here, True)
            elif not token["end"] and here.tag == tag:
                here = _Element(tag, here, True)
            continue
        close_block()
        if tag in _EMPTY:
            continue
        if not token["end"]:
            # A block ends an open paragraph, and a list item or cell the one before it.
            ends = _SELF_CLOSING.get(tag, set()) | {"p"}
            block = here
            while block.tag in _INLINE:
                block = block.parent
            if block.tag in ends and block.parent:
                here = block.parent
            outside = here.outside or tag in _OUTSIDE or tag == "header" and not here.article
            names = dict((kind.lower(), "".join(value)) for kind, *value in _NAMES.findall(token["rest"]))
            main = tag == "main" or names.get("role", "").lower() == "main"
            article = here.article or main or tag == "article"
            here = _Element(tag, here, outside, article, "" if main else _furniture(token, here))
            if main and not outside:
                around = here.parent
                while around:
                    around.named, around = "", around.parent
            continue
        node = here
        while node.parent and node.tag != tag:
            node = node.parent
        if node.parent:
            here = node.parent
            links = 0
    add(html[at:])
    close_block()
    return blocks


def _after_inline(here: _Element, tag: str) -> _Element:
    """Where the page goes on after the end of inline element ``tag``, if one is open in this block."""
    node = here
    while node.tag in _INLINE:
        if node.tag == tag:
            return node.parent
        node = node.parent
    return here


def _furniture(token: re.Match, around: _Element) -> str:
    """The names of an element that say it is page furniture; '' if none does."""
    tag, rest = token["tag"].lower(), token["rest"]
    if token["end"] or "=" not in rest or tag in ("html", "body", "article", "main"):
        return ""
    found = []
    for kind, *value in _NAMES.findall(rest):
        names = " ".join(name for name in "".join(value).split() if not _STATE.fullmatch(name))
        # Ids in the text are link targets made from its headings; only readers' comments have one of their own.
        target = tag in _INLINE or tag in _HEADINGS or tag == "section" and around.article and names.lower() != "comments"
        if _FURNITURE.search(names) and not (kind.lower() == "id" and target):
            found.append(names)
    return " ".join(found)


def _points(text: str, linked: int) -> float:
    return (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - min(linked / len(text), 1))


def _without_furniture(blocks: list[tuple[_Element, str, int]]) -> list[tuple[_Element, str, int]]:
    """Leave out blocks in elements named like furniture, unless such an element is a wrapper around the article.

    A wrapper holds more of the page's paragraphs than what is outside all furniture.
    """
    while True:
        kept, plain, has_article = [], 0.0, False
        inside: dict[int, list] = {}
        for block in blocks:
            element, text, linked = block
            points = _points(text, linked) if element.tag == "p" or element.article or len(text) >= 100 else 0.0
            outermost, node = None, element
            while node:
                outermost, node = node if node.named else outermost, node.parent
            if outermost is None:
                kept.append(block)
                plain += points
                has_article = has_article or element.article
                continue
            held = inside.setdefault(id(outermost), [outermost, 0.0, False])
            held[1] += points
            held[2] = held[2] or element.article and not outermost.article
        wrappers = []
        for element, points, article in inside.values():
            prose = _PROSE.search(element.named)
            # Beside an article, only its own parts and holders of other articles can be wrappers.
            fits = not prose and (article or element.article) if has_article else not prose or article
            if fits and points > plain and not _COMMENTS.search(element.named):
                wrappers.append((article or element.article, points, element))
        if not wrappers:
            return kept
        max(wrappers, key=lambda w: w[:2])[2].named = ""


def _marked_article(element: _Element) -> _Element | None:
    """The outermost ``article`` around an element, or else its ``main`` part, if the page has one there."""
    articles, marked, node = [], [], element
    while node:
        if node.article:
            (articles if node.tag == "article" else marked).append(node)
        node = node.parent
    return (articles or marked or [None])[-1]


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, one per line; '' if there is none."""
    blocks = _without_furniture(_blocks(html))
    scored: dict[int, _Element] = {}
    for element, text, linked in blocks:
        points = _points(text, linked)
        level, node = 0, element if element.tag not in ("p", "pre", "h1", "h2", "h3", "li", "td") else element.parent
        around = element
        while around:
            around.chars += len(text)
            around.linked += linked
            around = around.parent
        while node and level < _LEVELS:
            node.score += points / (level + 1)
            scored[id(node)] = node
            node, level = node.parent, level + 1
    if not scored:
        return ""
    value = lambda e: e.score * (1 - e.linked / max(e.chars, 1))
    best = max(scored.values(), key=value)
    best = _marked_article(best) or best
    marked, enough = best.article, value(best) / 5
    kept = []
    for element, text, linked in blocks:
        node, below = element, element
        while node and node is not best and node is not best.parent:
            node, below = node.parent, node
        beside = node is not None and node is best.parent and node is not best and not marked
        paragraph = below.tag in ("p", "h1", "h2") and linked * 4 < len(text)
        if node is best or beside and (value(below) >= enough or paragraph):
            kept.append(text)
    return "\n".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """Extract the main text of every page (``page_id``, ``url``, ``html``).

    Menus, site headers and footers, sidebars, notices, adverts, forms, reader
    comments, scripts and styles are left out; character references are
    decoded. White space inside a block becomes one space, and blocks are
    joined by line feeds. Returns ``page_id``, ``url`` and ``text``, one row
    per input row; a null or empty page, or one without an article, has ''.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"]
            )

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")

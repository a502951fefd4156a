"""Main text of web pages by tag-path ratios.

Text nodes that share a root-to-leaf path of tags play the same part in a page:
paragraphs of the article have long nodes with much punctuation, menus and
notices short ones with little.  Both ratios are taken per path, smoothed over
neighbouring nodes and multiplied; the paths above a threshold mark the element
that holds the article, whose text is returned without the parts that its tags
or class names declare to be something else.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelcast.llm.text import map_text

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|object)\b(?:\"[^\"]*+\"|'[^']*+'|[^>\"'])*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<rest>(?:\"[^\"]*+\"|'[^']*+'|[^>\"'])*+)>"
    r"|<[!?][^>]*+>",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?、。，！？]")

#: Elements that close an open paragraph.
_BLOCKS = frozenset(
    "address article aside blockquote body div dl dd dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section table tbody td tfoot th thead tr ul".split()
)
_BREAKS = _BLOCKS | {"br", "option", "title", "html", "head"}
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SELF_CLOSING = {"li": ("li",), "tr": ("td", "th", "tr"), "td": ("td", "th"), "th": ("td", "th"), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",)}
_HOLDERS = frozenset("article main section div td body html blockquote".split())

#: Elements, and words in class, id or role, that declare a part of a page not to be its article.
_OTHER_PARTS = frozenset("head nav footer aside form button select menu dialog".split())
_OTHER_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banners?|breadcrumbs?|comments?(?![_-]on\b)|replies|cookies?|consent|disclaimer|footer|header|masthead|menu|nav\w*|"
    r"newsletter|notices?|popup|modal|promo\w*|recommend\w*|related|respond|sidebar|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
#: Words that name another part only around text that reads like none of the article.
_UNSURE_WORDS = re.compile(r"(?:^|[\s_-])(?:share|sharing|social)(?:$|[\s_-])", re.I)
#: Elements too small to be a part of a page: their names say what their text is about.
_SMALL = frozenset("h1 h2 h3 h4 h5 h6 p a b i em strong span code q cite label td th figcaption caption".split())


class _Node:
    """An element; ``dropped`` if a tag declares it another part of the page, ``named`` if its own class, id or role does.

    ``unsure`` marks a name that counts only if the element holds no content.
    """

    __slots__ = ("name", "path", "parent", "dropped", "named", "unsure")

    def __init__(self, name: str, label: str, parent: _Node | None, dropped: bool, named: bool = False, unsure: bool = False):
        self.name, self.parent, self.dropped, self.named, self.unsure = name, parent, dropped, named, unsure
        self.path = f"{parent.path if parent else ''}/{label}"


def _text_nodes(page: str) -> list[tuple[_Node, str]]:
    """Every piece of text with its element, in page order; breaks between blocks are pieces of one space."""
    node = _Node("", "", None, False)
    found: list[tuple[_Node, str]] = []
    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            found.append((node, html.unescape(page[at : token.start()])))
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        if name in _BREAKS:
            found.append((node, " "))
        if token["end"]:
            open_node = node
            while open_node.parent and open_node.name != name:
                open_node = open_node.parent
            node = open_node.parent or node
        elif name not in _VOID:
            closes = _SELF_CLOSING.get(name, ()) + (("p",) if name in _BLOCKS else ())
            up = node
            while closes and up.parent and up.name not in _HOLDERS | {"ul", "ol", "table"}:
                if up.name in closes:
                    node = up.parent
                up = up.parent
            words = " ".join(filter(None, (x for m in _NAMES.findall(token["rest"]) for x in m)))
            outer_header = name == "header" and not re.search("/(?:article|main)", node.path)
            other = node.dropped or name in _OTHER_PARTS or outer_header
            telling = words if name not in _SMALL and name not in ("body", "html", "article", "main") else ""
            unsure = not _OTHER_WORDS.search(telling) and bool(_UNSURE_WORDS.search(telling))
            named = unsure or bool(_OTHER_WORDS.search(telling))
            if name == "article" and re.search(r"comment|reply", words, re.I):
                named = True
            node = _Node(name, f"{name}.{words}" if words else name, node, other, named, unsure)
    if at < len(page):
        found.append((node, html.unescape(page[at:])))
    return found


def _content(nodes: list[tuple[_Node, str]], threshold: float) -> list[tuple[_Node, int]]:
    """The text nodes on paths whose ratios mark them as content, with their lengths."""
    words = [(n, len(t.strip()), len(_PUNCTUATION.findall(t))) for n, t in nodes if t.strip()]
    if not words:
        return []
    totals: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0])
    for n, size, marks in words:
        for k, x in enumerate((size, marks, 1)):
            totals[n.path][k] += x
    ratios = [(totals[n.path][0] / totals[n.path][2], (totals[n.path][1] + 0.5) / totals[n.path][2]) for n, _, _ in words]
    scores = []
    for k in range(len(ratios)):
        near = ratios[max(0, k - 1) : k + 2]
        scores.append(sum(r[0] for r in near) * sum(r[1] for r in near) / len(near) ** 2)
    least = threshold * max(scores)
    return [(n, size) for (n, size, _), score in zip(words, scores) if score >= least]


def _held(content: list[tuple[_Node, int]]) -> dict[_Node, int]:
    """Length of the content in each element."""
    held: dict[_Node, int] = defaultdict(int)
    for n, size in content:
        up: _Node | None = n
        while up:
            held[up] += size
            up = up.parent
    return held


def _without_named_parts(nodes: list[tuple[_Node, str]], threshold: float, most: float = 0.9) -> list[tuple[_Node, str]]:
    """Leave out elements named as other parts, but not those around the article.

    A name is ignored on an element with ``most`` of the page's content, or around
    an article or main element that holds more than all that lies outside named ones.
    """
    inside: dict[_Node | None, bool] = {None: False}

    def in_named(n: _Node | None) -> bool:
        chain = []
        while n not in inside:
            chain.append(n)
            n = n.parent
        found = inside[n]
        for n in reversed(chain):
            found = inside[n] = found or n.named
        return found

    if not any([in_named(n) for n, _ in nodes]):
        return nodes
    content = _content(nodes, threshold)
    total, clear = sum(size for _, size in content), sum(size for n, size in content if not in_named(n))
    held = _held(content)
    for n, size in held.items():
        if n.named and (n.unsure or size >= most * total):
            n.named = False
        if n.name in ("article", "main") and size > clear:
            up: _Node | None = n
            while up:
                up.named = False
                up = up.parent
    inside = {None: False}
    return [(n, t) for n, t in nodes if not in_named(n)]


def main_text(page: str | None, threshold: float = 0.3, share: float = 0.6) -> str:
    """The article's text with single spaces; empty if the page has none.

    ``threshold`` is the part of the best path's score that marks a path as
    content.  The article is the article or main element with ``share`` of the
    content, or else the innermost holder of all content.
    """
    nodes = _without_named_parts([(n, t) for n, t in _text_nodes(page or "") if not n.dropped], threshold)
    content = _content(nodes, threshold)
    if not content:
        return ""
    held, total = _held(content), sum(size for _, size in content)

    def innermost(least: float) -> _Node:
        return max((n for n, size in held.items() if size >= least and (n.name in _HOLDERS or not n.parent)), key=lambda n: n.path.count("/"))

    best = innermost(share * total)
    while best and best.name not in ("article", "main"):
        best = best.parent
    best = best or innermost(total)
    inside: dict[_Node, bool] = {best: True}

    def belongs(n: _Node | None) -> bool:
        if n is None:
            return False
        if n not in inside:
            inside[n] = belongs(n.parent)
        return inside[n]

    return " ".join("".join(t for n, t in nodes if belongs(n)).split())


def with_main_text(df: DataFrame, source: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Add ``text``, the main text of the HTML in ``source``, and ``n_chars``, its length in characters."""

    def compute(pages) -> list:
        texts = [main_text(p) for p in pages.to_pylist()]
        return [texts, [len(t) for t in texts]]

    return map_text(df, source, [T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())], compute, keep)


def extract_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return with_main_text(pages, keep=["page_id", "url"])

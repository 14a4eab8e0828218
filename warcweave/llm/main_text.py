"""The main text of web pages, found by composite text density.

For every block element of a page's tree the density is its characters per tag, adjusted for links.
The element whose children have the largest sum of densities holds the article; the lowest density on
the way from there to the body is what neighbouring elements must reach to belong to it.

Tags and names such as ``form`` or ``sidebar`` mark blocks that are rarely part of an article. They only
count against a block: one that holds most of the page's text outside links may still be the article.
"""

from __future__ import annotations

import heapq
import html
import math
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warcweave.session import ship_package

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|textarea|iframe|svg|object|select|title)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)
    |<button\b[^>]*+>(?:(?!</?button\b).)*+</button\s*+>
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    |<(?P<end2>/?)(?P<tag2>[a-z][^\s/>]*+)(?P<rest2>[^>]*+)>
    |<[!?/][^>]*+>""",
    re.S | re.I | re.X,
)
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_NO_CONTENT = frozenset("hr".split())
#: An open element that a start tag ends, and the elements that shield it.
_ENDS = {"li": ("li", {"ul", "ol", "menu"}), "dt": ("dt dd", {"dl"}), "dd": ("dt dd", {"dl"}), "tr": ("tr", {"table"}), "td": ("td th", {"tr", "table"}), "th": ("td th", {"tr", "table"})}
_SHIELDS = frozenset("article aside body div footer form header html li main nav section table td th blockquote figure".split())

_CHROME_TAGS = frozenset("nav footer aside form menu dialog fieldset".split())
_NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_CHROME_NAMES = re.compile(
    r"(?<![a-z])(?:ads?|adverts?|advertisements?|advertising|adsense|sponsor(?:ed|s)?|promo(?:tion)?s?|cookies?|consent|gdpr|notices?|popup|modal|overlay"
    r"|newsletter|subscri(?:be|ption)|signup|login|sidebar|navigation|nav|navbar|menu|breadcrumbs?|footer|contentinfo|complementary"
    r"|related|recommended|share|sharing|social|widget|toolbar|pagination|search|alert)(?![a-z])",
    re.I,
)
_HEADER_NAMES = re.compile(r"(?<![a-z])(?:page|site|top|main|global)?[-_ ]?(?:header|masthead|banner|topbar)(?![a-z])", re.I)
_HIDDEN = re.compile(r"(?<![\w-])hidden(?![\w-])", re.I)
_VALUES = re.compile(r"""=\s*(?:"[^"]*"|'[^']*'|[^\s>]+)""")
_COMMENT_NAMES = re.compile(r"(?<![a-z])(?:comments?|commentlist|replies|reply|respond|disqus|discussion)(?![a-z])", re.I)
#: Names that tell what a block has or lacks, not what it is: ``has-sidebar``, ``no-comments``, ``comments-open``.
_STATES = re.compile(r"(?<!\S)(?:\S*[-_])?(?:no|has|with|without)[-_]\S+|(?<!\S)\S+[-_](?:open|closed|enabled|disabled|off)(?!\S)", re.I)
_COMMENT = "comment"
#: What the text of a marked block counts for beside other text.
_MARKED_WEIGHT = 0.25


class _Element:
    __slots__ = ("chars", "children", "chrome", "kept", "link_chars", "links", "own", "parent", "plain", "sum", "tag", "tags", "weight")

    def __init__(self, tag: str, parent: _Element | None, chrome: str = ""):
        self.tag, self.parent, self.chrome = tag, parent, chrome
        self.children: list[_Element] = []
        self.chars = self.own = self.link_chars = self.links = self.tags = self.plain = 0
        self.sum = 0.0
        self.weight = 1.0
        self.kept = False
        if parent is not None:
            parent.children.append(self)

    def path(self) -> Iterator[_Element]:
        at: _Element | None = self
        while at is not None:
            yield at
            at = at.parent


def _chrome(tag: str, rest: str, parent: _Element) -> str:
    """The word that marks a block as menu, advert, comments and the like; empty for others."""
    if tag in ("html", "body", "main"):
        return ""
    names = _STATES.sub("", " ".join("".join(x) for x in _NAMES.findall(rest))) if "=" in rest else ""
    if names and _COMMENT_NAMES.search(names):
        return _COMMENT
    if tag == "article":
        return ""
    if tag in _CHROME_TAGS:
        return tag
    if _HIDDEN.search(_VALUES.sub("", rest)):
        return "hidden"
    if found := _CHROME_NAMES.search(names):
        return found[0].lower()
    # an article's own header has its title
    return "header" if (tag == "header" or _HEADER_NAMES.search(names)) and not any(x.tag in ("article", "main") for x in parent.path()) else ""


def _parsed(page: str) -> tuple[_Element, list[tuple[_Element, str]]]:
    """The tree of block elements, and the page's blocks of text in order."""
    root = at = _Element("html", None)
    blocks: list[tuple[_Element, str]] = []
    parts: list[str] = []
    in_link = 0
    done = 0

    def close_block() -> None:
        text = " ".join("".join(parts).split())
        if text:
            blocks.append((at, text))
            at.own += len(text)
        parts.clear()

    def text_until(end: int) -> None:
        nonlocal done
        if end > done:
            text = html.unescape(page[done:end])
            parts.append(text)
            if in_link:
                at.link_chars += len(text.strip())

    for m in _MARKUP.finditer(page):
        text_until(m.start())
        done = m.end()
        tag = (m["tag"] or m["tag2"] or "").lower()
        if not tag:
            continue
        ends = m["end"] or m["end2"]
        if tag not in _BLOCKS:
            if tag == "a":
                in_link = 0 if ends else 1
                at.links += not ends
            if tag == "br":
                parts.append(" ")
            continue
        close_block()
        in_link = 0
        if ends:
            for x in at.path():
                if x.tag == tag and x.parent is not None:
                    at = x.parent
                    break
                if tag not in _SHIELDS and x.tag in _SHIELDS:
                    break
            continue
        if tag == "html":
            continue
        closing, shields = _ENDS.get(tag, ("p", _SHIELDS))
        for x in at.path():
            if x.tag in closing.split() and x.parent is not None:
                at = x.parent
                break
            if x.tag in shields:
                break
        element = _Element(tag, at, _chrome(tag, m["rest"] or m["rest2"] or "", at))
        if tag not in _NO_CONTENT:
            at = element
    text_until(len(page))
    close_block()
    return root, blocks


def _clear_marks(root: _Element, order: list[_Element]) -> None:
    """Take the mark off blocks that hold most of the page's text outside links, or far more than all unmarked ones.

    Blocks of one parent with the same mark are judged together. Beside an article element with text, only
    far more text counts, and comments stay marked: they may be longer than what they are about.
    """
    for x in reversed(order):
        if x.chrome and any(y.tag in ("article", "main") and not y.chrome for y in x.children):
            x.chrome = ""  # a wrapper named after one of its parts
        x.plain += max(0, x.own - x.link_chars)
        if x.parent is not None:
            x.parent.plain += x.plain
    waiting: dict[bool, list[tuple[int, int, list[_Element]]]] = {False: [], True: []}  # comments apart
    opened = [root]
    unmarked = marked = number = 0
    has_article = False
    while True:
        groups = defaultdict(list)
        while opened:
            x = opened.pop()
            unmarked += x.plain - sum(y.plain for y in x.children)
            has_article |= x.tag in ("article", "main") and x.plain > 0
            for y in x.children:
                if y.chrome:
                    groups[id(x), y.chrome].append(y)
                else:
                    y.weight = x.weight
                    opened.append(y)
        for (_, mark), group in groups.items():
            number += 1
            plain = sum(x.plain for x in group)
            marked += plain if mark != _COMMENT else 0
            heapq.heappush(waiting[mark == _COMMENT], (-plain, number, group))
        for comments, largest in waiting.items():
            plain = -largest[0][0] if largest else 0
            page = root.plain if comments else unmarked + marked
            if _MARKED_WEIGHT * plain > unmarked and not (comments and has_article) or 2 * plain > page and not has_article:
                break
        else:
            return
        opened = heapq.heappop(largest)[2]
        marked -= plain if not comments else 0
        for x in opened:
            x.chrome, x.weight = "", _MARKED_WEIGHT


def _measure(root: _Element) -> list[_Element]:
    """All elements in page order, with totals over what isn't menu, advert and the like."""
    order, waiting = [], [root]
    while waiting:
        x = waiting.pop()
        order.append(x)
        waiting += reversed(x.children)
    if any(x.chrome for x in order):
        _clear_marks(root, order)
    for x in reversed(order):
        x.chars += x.own
        if x.parent is not None and not x.chrome:
            for name in ("chars", "link_chars", "links"):
                setattr(x.parent, name, getattr(x.parent, name) + getattr(x, name))
            x.parent.tags += x.tags + 1
    return order


def _density(x: _Element, body: _Element) -> float:
    """Characters per tag, less where much of the text is links."""
    if not x.chars:
        return 0.0
    chars, links = x.chars, min(x.link_chars, x.chars)
    plain = max(1, chars - links)
    base = math.log(chars / plain * links + body.link_chars / max(1, body.chars) * chars + math.e)
    odds = chars / max(1, links) * max(1, x.tags) / max(1, x.links)
    return chars / max(1, x.tags) * max(0.0, math.log(max(1.0, odds)) / base)


def main_text(page: str) -> str:
    """The article of an HTML page: blocks in page order, joined by an empty line; empty if there is none."""
    root, blocks = _parsed(page)
    order = _measure(root)
    open_parts = [x for x in order if not any(y.chrome for y in x.path())] if any(x.chrome for x in order) else order
    if not root.chars:
        return ""
    densities = {x: _density(x, root) for x in open_parts}
    for x in open_parts:
        x.sum = x.weight * x.own + sum(y.weight * densities.get(y, 0.0) for y in x.children)
    best = max(open_parts, key=lambda x: x.sum)
    article = next((x for x in reversed(list(best.path())) if x.tag in ("article", "main")), best)
    path = list(article.path())
    least = min(densities[x] for x in path)
    article.kept = True
    for above, on_path in zip(path[1:], path, strict=False):
        for x in above.children:
            x.kept |= x is not on_path and x in densities and x.weight >= article.weight and (densities[x] >= least or x.tag in _HEADINGS)
    kept = [text for x, text in blocks if x in densities and (any(y.kept for y in x.path()) or x in path and x.own >= least)]
    return "\n\n".join(kept)


def with_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with the main text of ``html_col`` in place of it, as ``text``, and its length ``n_chars``.

    Null and empty pages have an empty text. Any string is read as a page; broken markup never fails.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def extracted(column):
        return column.map(lambda page: main_text(page) if page else "")

    kept = [F.col(f"`{c}`") for c in pages.columns if c not in (html_col, "text", "n_chars")]
    return pages.select(*kept, extracted(F.coalesce(F.col(html_col), F.lit(""))).alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article text of every page."""
    return with_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html"))

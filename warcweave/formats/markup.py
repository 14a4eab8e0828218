"""Text of HTML, XML and feed documents."""

from __future__ import annotations

import re
import xml.parsers.expat
from html import escape
from html.parser import HTMLParser

# Elements that start a new line in extracted HTML text.
HTML_BLOCK_TAGS = {
    "p", "div", "h1", "h2", "h3", "h4", "h5", "h6", "li", "tr", "br", "nav", "footer", "table",
    "header", "section", "article", "aside", "main", "ul", "ol", "dl", "dt", "dd", "blockquote",
    "pre", "hr", "form", "figure", "figcaption", "address", "td", "th", "caption", "body", "html",
}
# Elements whose content is dropped entirely.
HTML_SKIP_TAGS = {"title", "script", "style"}
_MARKED_SECTION = re.compile(r"<!\[(?!CDATA\[)", re.I)


def feed_markup(parser: HTMLParser, markup: str) -> None:
    """Parse a whole page. Unknown marked sections are comments, as in browsers; the parser rejects them."""
    parser.feed(_MARKED_SECTION.sub("<!-[", markup))
    parser.close()


def tidy_lines(text: str) -> str:
    """Trim every line and drop blank ones."""
    return "\n".join(line.strip() for line in text.splitlines() if line.strip())


class _HtmlText(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parts: list[str] = []
        self.skip: str | None = None

    def handle_starttag(self, tag, attrs):
        if self.skip:
            return
        if tag in HTML_SKIP_TAGS:
            self.skip = tag
        elif tag in HTML_BLOCK_TAGS:
            self.parts.append("\n")

    def handle_startendtag(self, tag, attrs):
        if not self.skip and tag in HTML_BLOCK_TAGS:
            self.parts.append("\n")

    def handle_endtag(self, tag):
        if self.skip:
            if tag == self.skip:
                self.skip = None
            return
        if tag in HTML_BLOCK_TAGS:
            self.parts.append("\n")

    def handle_data(self, data):
        if not self.skip:
            self.parts.append(data)


def html_text(markup: str) -> str:
    """Body text of an HTML page: no title, scripts, styles, comments or tags; entities decoded once;
    block elements on their own lines, lines trimmed, blank lines dropped."""
    parser = _HtmlText()
    feed_markup(parser, markup)
    return tidy_lines("".join(parser.parts))


_TAG = re.compile(r"<!\[CDATA\[([\s\S]*?)\]\]>|<!--[\s\S]*?-->|<\?[\s\S]*?\?>|<!DOCTYPE(?:[^\[>]|\[[\s\S]*?\])*>|<[^>]*>")
_ENTITY = re.compile(r"&(#[0-9]+|#[xX][0-9a-fA-F]+|lt|gt|amp|quot|apos);|&[A-Za-z_][\w.-]*;")


def _decode_xml_entity(m: re.Match) -> str:
    body = m.group(1)
    if body is None:
        return ""
    if body.startswith("#"):
        try:
            code = int(body[2:], 16) if body[1] in "xX" else int(body[1:])
            return chr(code)
        except (ValueError, OverflowError):
            return ""
    return {"lt": "<", "gt": ">", "amp": "&", "quot": '"', "apos": "'"}[body]


def _xml_text_lenient(text: str) -> str:
    out = []
    pos = 0
    for m in _TAG.finditer(text):
        out.append(_ENTITY.sub(_decode_xml_entity, text[pos : m.start()]))
        if m.group(1) is not None:
            out.append(m.group(1))
        else:
            out.append("\n")
        pos = m.end()
    out.append(_ENTITY.sub(_decode_xml_entity, text[pos:]))
    return tidy_lines("".join(out))


def _new_expat():
    p = xml.parsers.expat.ParserCreate()
    p.SetParamEntityParsing(xml.parsers.expat.XML_PARAM_ENTITY_PARSING_NEVER)
    p.UseForeignDTD(False)
    p.ExternalEntityRefHandler = lambda *a: 1  # never fetched
    p.SkippedEntityHandler = lambda *a: None
    return p


def xml_text(data: bytes) -> tuple[str, bool]:
    """Character data of an XML document in order; ``(text, well_formed)``.

    Predefined and numeric entities are decoded, CDATA is kept literally and external or undeclared
    entities give nothing. Malformed input falls back to a tag-stripping reading of the text.
    """
    parts: list[str] = []
    p = _new_expat()
    p.StartElementHandler = lambda name, attrs: parts.append("\n")
    p.EndElementHandler = lambda name: parts.append("\n")
    p.CharacterDataHandler = parts.append
    try:
        p.Parse(data, True)
        return tidy_lines("".join(parts)), True
    except xml.parsers.expat.ExpatError:
        from warcweave.formats.text import decode_plain

        return _xml_text_lenient(decode_plain(data)[0]), False


def _local(name: str) -> str:
    return name.rsplit(":", 1)[-1].rsplit("}", 1)[-1]


class _Node:
    """Element with prefix, local name, attributes (local names) and mixed content in document order."""

    __slots__ = ("prefix", "tag", "attrs", "children")

    def __init__(self, name: str, attrs: dict | None = None) -> None:
        self.prefix, _, self.tag = name.rpartition(":")
        self.attrs = attrs or {}
        self.children: list = []

    def elements(self):
        return [c for c in self.children if isinstance(c, _Node)]

    def iter(self, tag: str):
        """Descendants (self included) with local name ``tag``, in document order."""
        if self.tag == tag:
            yield self
        for c in self.elements():
            yield from c.iter(tag)

    def child(self, tag: str):
        for c in self.elements():
            if c.tag == tag:
                return c
        return None


def parse_tree(data: bytes) -> _Node:
    """Parse XML into a light tree of local names and text; raises ``ValueError`` when malformed."""
    root = _Node("#document")
    stack = [root]
    p = _new_expat()

    def start(name, attrs):
        node = _Node(name, {_local(k): v for k, v in attrs.items()})
        stack[-1].children.append(node)
        stack.append(node)

    def end(name):
        stack.pop()

    def chars(text):
        stack[-1].children.append(text)

    p.StartElementHandler = start
    p.EndElementHandler = end
    p.CharacterDataHandler = chars
    try:
        p.Parse(data, True)
    except xml.parsers.expat.ExpatError as exc:
        raise ValueError(f"malformed XML: {exc}") from exc
    return root


def node_text(node: _Node) -> str:
    return "".join(c if isinstance(c, str) else node_text(c) for c in node.children)


def _inner_markup(node: _Node) -> str:
    """Content of an element as HTML, as Atom's XHTML texts hold it."""
    return "".join(escape(c) if isinstance(c, str) else f"<{c.tag}>{_inner_markup(c)}</{c.tag}>" for c in node.children)


def _markup_text(node: _Node) -> str:
    # Descriptions carry escaped, CDATA-wrapped or real markup; strip it like a page body.
    value = _inner_markup(node) if node.elements() else node_text(node)
    return html_text(value) if "<" in value or "&" in value else value.strip()


FEED_TEXT_ELEMENTS = ("description", "summary", "content")


def feed_text(data: bytes) -> str:
    """Channel or feed title and description, then each item's or entry's title and
    description, summary or content. Raises ``ValueError`` when the feed is malformed."""
    doc = parse_tree(data)
    lines: list[str] = []

    def walk_container(node: _Node) -> None:
        for child in node.elements():
            # RSS 1.0 puts its items under a root of another namespace, so only texts are compared
            if child.tag in ("title", "description") and child.prefix == node.prefix:
                lines.append(_markup_text(child))
            elif child.tag in ("item", "entry"):
                for part in child.elements():
                    # extensions such as media:description are no texts of the feed
                    if part.prefix == child.prefix and (part.tag == "title" or part.tag in FEED_TEXT_ELEMENTS):
                        lines.append(_markup_text(part))
            elif child.tag == "channel":
                walk_container(child)

    for top in doc.elements():
        # RSS 2.0 nests items in the channel, RSS 1.0 places them beside it, Atom in the feed.
        walk_container(top)
    return tidy_lines("\n".join(lines))

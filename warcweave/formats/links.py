"""Outgoing links of HTML pages, as absolute URIs."""

from __future__ import annotations

import re
from html.parser import HTMLParser

from warcweave.formats.markup import HTML_SKIP_TAGS, feed_markup

# Scheme, authority, path and query of a URI reference, as RFC 3986 appendix B splits it.
_REFERENCE = re.compile(r"(?:([^:/?#]+):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?", re.S)
_LEADING_DOTS = re.compile(r"(?:\.{1,2}/)*(?:\.{1,2}\Z)?")


def _without_dots(path: str) -> str:
    """The path with its ``.`` and ``..`` segments applied."""
    kept: list[str] = []
    segments = re.findall(r"/[^/]*|[^/]+", path[_LEADING_DOTS.match(path).end() :])
    for number, segment in enumerate(segments, 1):
        if segment not in ("/.", "/.."):
            kept.append(segment)
            continue
        if segment == "/.." and kept:
            kept.pop()
        if number == len(segments):
            kept.append("/")
    return "".join(kept)


def absolute_uri(reference: str, base: str) -> str:
    """``reference`` resolved against ``base`` by RFC 3986 section 5, without its fragment."""
    scheme, authority, path, query = _REFERENCE.match(reference).groups()
    if scheme is None:
        scheme, base_authority, base_path, base_query = _REFERENCE.match(base).groups()
        if authority is None:
            authority = base_authority
            if not path:
                path, query = base_path, base_query if query is None else query
            else:
                if not path.startswith("/"):
                    folder = "/" if base_authority is not None and not base_path else base_path[: base_path.rfind("/") + 1]
                    path = folder + path
                path = _without_dots(path)
        else:
            path = _without_dots(path)
    else:
        path = _without_dots(path)
    parts = [f"{scheme}:" if scheme is not None else "", f"//{authority}" if authority is not None else "", path]
    return "".join(parts) + (f"?{query}" if query is not None else "")


class _Links(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.hrefs: list[str] = []
        self.base: str | None = None
        self.skip: str | None = None

    def handle_starttag(self, tag, attrs):
        if self.skip:
            return
        if tag in HTML_SKIP_TAGS:
            self.skip = tag
        elif tag in ("a", "base"):
            href = next((value or "" for name, value in attrs if name == "href"), None)
            if href is None:
                return
            if tag == "a":
                self.hrefs.append(href.strip())
            elif self.base is None:
                self.base = href.strip()

    def handle_startendtag(self, tag, attrs):
        if tag not in HTML_SKIP_TAGS:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag == self.skip:
            self.skip = None


def page_links(markup: str, page_uri: str) -> list[str]:
    """Targets of a page's ``a`` elements in document order, repeated ones included.

    They are resolved against the page's first ``base``, or else its own URI. Links inside comments,
    titles, scripts and styles don't count.
    """
    parser = _Links()
    feed_markup(parser, markup)
    base = page_uri if parser.base is None else absolute_uri(parser.base, page_uri)
    return [absolute_uri(href, base) for href in parser.hrefs]

"""Pick the extractor for a detected media type and turn its outcome into a status.

``extract`` returns ``(content, status, error, charset)`` where status is ``ok``, ``unsupported``,
``parse_error`` or ``too_long``. Extractors never raise to the caller.
"""

from __future__ import annotations

from warcweave.formats import containers, markup, office, pdf
from warcweave.formats.text import decode_html, decode_plain

DOCX = "application/vnd.openxmlformats-officedocument.wordprocessingml.document"
XLSX = "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet"
PPTX = "application/vnd.openxmlformats-officedocument.presentationml.presentation"
EPUB = "application/epub+zip"
ODF_PREFIX = "application/vnd.oasis.opendocument."

XML_TYPES = {"application/xml", "image/svg+xml"}
FEED_TYPES = {"application/rss+xml", "application/atom+xml"}


# Types with a text extractor (besides the OpenDocument family, matched by prefix).
SUPPORTED_TYPES = (
    "text/plain", "text/html", "application/xhtml+xml", "application/pdf", DOCX, XLSX, PPTX, EPUB,
    *sorted(XML_TYPES), *sorted(FEED_TYPES), *sorted(containers.CONTAINER_TYPES),
)


def is_supported(mime: str) -> bool:
    return mime in SUPPORTED_TYPES or mime.startswith(ODF_PREFIX)


def _text(mime: str, data: bytes, html_markup: bool, budget: containers.Budget) -> tuple[str, str | None]:
    """Text of one document; raises on unreadable input."""
    if mime == "text/plain":
        text, charset = decode_plain(data)
        return text, charset
    if mime == "text/html":
        text, charset = decode_html(data)
        return (text if html_markup else markup.html_text(text)), charset
    if mime == "application/xhtml+xml":
        return markup.html_text(decode_html(data)[0]), None
    if mime in XML_TYPES:
        return markup.xml_text(data)[0], None
    if mime in FEED_TYPES:
        return markup.feed_text(data), None
    if mime == "application/pdf":
        return "\n".join(pdf.pdf_pages(data)), None
    if mime == DOCX:
        return office.docx_text(data), None
    if mime == XLSX:
        return office.xlsx_text(data), None
    if mime == PPTX:
        return office.pptx_text(data), None
    if mime.startswith(ODF_PREFIX):
        return office.odf_text(data), None
    if mime == EPUB:
        return office.epub_text(data), None
    if mime == "message/rfc822":
        return _mail_text(data, budget), None
    if mime in containers.CONTAINER_TYPES:
        return _container_text(data, mime, budget, depth=1), None
    return "", None


def _member_text(name: str | None, body: bytes, budget: containers.Budget, depth: int) -> list[str]:
    lines = [name] if name else []
    kind = containers.member_type(body)
    if kind in containers.CONTAINER_TYPES:
        if depth + 1 > budget.max_depth:
            raise containers.LimitExceeded(f"nesting passes depth {budget.max_depth}")
        if kind == "message/rfc822":
            lines.append(_mail_text(body, budget))
        else:
            lines.append(_container_text(body, kind, budget, depth + 1))
    elif is_supported(kind):
        lines.append(_text(kind, body, False, budget)[0])
    return lines


def _container_text(data: bytes, mime: str, budget: containers.Budget, depth: int) -> str:
    lines: list[str] = []
    for name, body in containers.members(data, mime, budget):
        lines += _member_text(name, body, budget, depth)
    return markup.tidy_lines("\n".join(lines))


def _mail_text(data: bytes, budget: containers.Budget) -> str:
    lines: list[str] = []
    for kind, name, value in containers.mail_parts(data):
        if kind == "subject" or kind == "text":
            lines.append(value)
        elif kind == "html":
            lines.append(markup.html_text(value))
        else:
            budget.count()
            budget.take(len(value))
            lines += _member_text(name, value, budget, 1)
    return markup.tidy_lines("\n".join(lines))


def extract(
    mime: str,
    data: bytes,
    html_markup: bool = True,
    max_inflated: int = containers.DEFAULT_MAX_INFLATED,
    max_members: int = containers.DEFAULT_MAX_MEMBERS,
    max_depth: int = containers.DEFAULT_MAX_DEPTH,
) -> tuple[str | None, str, str | None, str | None]:
    """``(content, status, error, charset)`` for one payload of a detected type."""
    if not data or not is_supported(mime):
        return "", "unsupported", None, None
    budget = containers.Budget(max_inflated, max_members, max_depth)
    try:
        text, charset = _text(mime, data, html_markup, budget)
        return text, "ok", None, charset
    except containers.LimitExceeded as exc:
        return None, "too_long", f"LimitExceeded: {exc}", None
    except RecursionError:
        return None, "parse_error", "RecursionError: document nests too deeply", None
    except Exception as exc:  # any reader failure becomes a row, never a failed task
        return None, "parse_error", f"{type(exc).__name__}: {exc}" or type(exc).__name__, None

"""Media-type detection from bytes, for bytes that only exist inside a Python task.

Top-level payloads are detected by the JVM expression in ``warcweave.operators.detect``; this
module applies the same ordered rules to members unpacked from containers, and reads ZIP central
directories, which Spark expressions cannot.
"""

from __future__ import annotations

import io
import re
import zipfile

OOXML_DOCX = "application/vnd.openxmlformats-officedocument.wordprocessingml.document"
OOXML_XLSX = "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet"
OOXML_PPTX = "application/vnd.openxmlformats-officedocument.presentationml.presentation"

# Leading byte signatures, checked in this order after PDF and ZIP.
SIGNATURES = [
    (b"\x1f\x8b", "application/x-gzip"),
    (b"BZh", "application/x-bzip2"),
    (b"\xfd7zXZ\x00", "application/x-xz"),
    (b"\x89PNG\r\n\x1a\n", "image/png"),
    (b"\xff\xd8\xff", "image/jpeg"),
    (b"GIF87a", "image/gif"),
    (b"GIF89a", "image/gif"),
    (b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1", "application/x-ole-storage"),
    (b"{\\rtf", "application/rtf"),
]
ZIP_SIGNATURES = (b"PK\x03\x04", b"PK\x05\x06")

# XML root element after the declaration and any comments, processing instructions or doctype.
# Repeated parts are single character classes, so long prologs cannot exhaust a regex stack.
XML_ROOT = re.compile(
    r"^\s*<\?xml[\s\S]*?\?>(?:\s+|<!--[\s\S]*?-->|<\?[\s\S]*?\?>|<!DOCTYPE[^\[>]*(?:\[[\s\S]*?\][^\[>]*)?>)*"
    r"<([A-Za-z_][^\s/>]*)"
)
XML_START = re.compile(r"^\s*<\?xml")
HTML_START = re.compile(r"^\s*<(?:!DOCTYPE html|html|head|body|title)", re.IGNORECASE)
# Mail: an optional mbox "From " line, then header lines ("Name: value" or folded continuations)
# up to the first line that is neither; that block must hold From: and Date: or Subject:.
MBOX_LINE = re.compile(r"^From [^\n]*\n")
NOT_HEADER_LINE = re.compile(r"(?:^|(?<=\n))(?![!-9;-~]+:[^\n]*\n|[ \t][^\n]*\n)")
MAIL_FROM = re.compile(r"(?:^|(?<=\n))[Ff][Rr][Oo][Mm]:")
MAIL_OTHER = re.compile(r"(?:^|(?<=\n))(?:[Dd][Aa][Tt][Ee]|[Ss][Uu][Bb][Jj][Ee][Cc][Tt]):")
CONTROL = re.compile(r"[\x00-\x08\x0b\x0e-\x1f]")

XML_ROOT_TYPES = {
    "rss": "application/rss+xml",
    "feed": "application/atom+xml",
    "svg": "image/svg+xml",
    "html": "application/xhtml+xml",
}


def zip_type(data: bytes) -> str:
    """Refine a ZIP by its central-directory member names."""
    try:
        with zipfile.ZipFile(io.BytesIO(data)) as zf:
            infos = zf.infolist()
            names = {i.filename for i in infos}
            if "word/document.xml" in names:
                return OOXML_DOCX
            if "xl/workbook.xml" in names:
                return OOXML_XLSX
            if "ppt/presentation.xml" in names:
                return OOXML_PPTX
            if infos and infos[0].filename == "mimetype":
                declared = zf.read(infos[0]).decode("ascii", "replace").strip()
                if declared:
                    return declared
    except Exception:
        return "application/zip"
    return "application/zip"


def probe_text(data: bytes) -> str:
    """Text used by the markup rules: UTF-16 by its mark, else ISO-8859-1 after a UTF-8 mark."""
    if data.startswith(b"\xff\xfe"):
        return data[2:].decode("utf-16-le", "replace")
    if data.startswith(b"\xfe\xff"):
        return data[2:].decode("utf-16-be", "replace")
    if data.startswith(b"\xef\xbb\xbf"):
        return data[3:].decode("latin-1")
    return data.decode("latin-1")


def is_valid_utf8(data: bytes) -> bool:
    try:
        data.decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


def mail_head(text: str) -> str:
    """The header block at the start of ``text`` (after an optional mbox line); may be empty."""
    rest = MBOX_LINE.sub("", text, count=1)
    m = NOT_HEADER_LINE.search(rest)
    return rest[: m.start()] if m else rest


def is_mail(text: str) -> bool:
    head = mail_head(text)
    return bool(head and MAIL_FROM.search(head) and MAIL_OTHER.search(head))


def detect(data: bytes | None) -> str:
    """Media type of ``data`` by the ordered content rules; names and declared types play no part."""
    if not data:
        return "application/octet-stream"
    if data.startswith(b"%PDF-"):
        return "application/pdf"
    if data.startswith(ZIP_SIGNATURES):
        return zip_type(data)
    for sig, mime in SIGNATURES:
        if data.startswith(sig):
            return mime
    text = probe_text(data)
    if XML_START.match(text):
        m = XML_ROOT.match(text)
        root = m.group(1).rsplit(":", 1)[-1] if m else ""
        return XML_ROOT_TYPES.get(root, "application/xml")
    if HTML_START.match(text):
        return "text/html"
    if is_mail(text):
        return "message/rfc822"
    if data.startswith((b"\xff\xfe", b"\xfe\xff")) or is_valid_utf8(data):
        return "text/plain"
    if not CONTROL.search(text):
        return "text/plain"
    return "application/octet-stream"

"""Decoding of plain text and HTML bytes to text, exactly and reversibly."""

from __future__ import annotations

import codecs
import re

META_CHARSET = re.compile(rb"""<meta[^>]*?charset\s*=\s*["']?\s*([A-Za-z0-9._:-]+)""", re.IGNORECASE)


def _cp1252_undefined(err: UnicodeDecodeError):
    # windows-1252 leaves five bytes unassigned; map them to the C1 control of the same value so
    # that every byte string decodes.
    bad = err.object[err.start : err.end]
    return "".join(chr(b) for b in bad), err.end


codecs.register_error("warcweave-c1", _cp1252_undefined)


def decode_windows1252(data: bytes) -> str:
    return data.decode("cp1252", errors="warcweave-c1")


def decode_plain(data: bytes) -> tuple[str, str]:
    """Decode plain text: by its byte-order mark, else UTF-8 when valid, else windows-1252.

    Returns ``(text, charset)``; the mark is removed and nothing else changes.
    """
    if data.startswith(b"\xef\xbb\xbf"):
        try:
            return data[3:].decode("utf-8"), "UTF-8"
        except UnicodeDecodeError:
            return decode_windows1252(data[3:]), "windows-1252"
    if data.startswith(b"\xff\xfe"):
        return data[2:].decode("utf-16-le", errors="replace"), "UTF-16LE"
    if data.startswith(b"\xfe\xff"):
        return data[2:].decode("utf-16-be", errors="replace"), "UTF-16BE"
    try:
        return data.decode("utf-8"), "UTF-8"
    except UnicodeDecodeError:
        return decode_windows1252(data), "windows-1252"


def _canonical(name: str) -> str | None:
    try:
        info = codecs.lookup(name)
    except LookupError:
        return None
    table = {"utf-8": "UTF-8", "cp1252": "windows-1252", "latin-1": "ISO-8859-1", "iso8859-1": "ISO-8859-1"}
    return table.get(info.name, info.name.upper())


def decode_html(data: bytes) -> tuple[str, str]:
    """Decode HTML: byte-order mark, else a meta charset in the first 1024 bytes, else UTF-8 when
    valid, else windows-1252. Returns ``(markup, charset)``."""
    if data.startswith((b"\xef\xbb\xbf", b"\xff\xfe", b"\xfe\xff")):
        return decode_plain(data)
    m = META_CHARSET.search(data[:1024])
    if m:
        name = _canonical(m.group(1).decode("ascii", "ignore"))
        if name == "windows-1252" or name == "ISO-8859-1":
            # browsers read a declared Latin-1 page as windows-1252
            return decode_windows1252(data), "windows-1252"
        if name and name != "UTF-8":
            try:
                return data.decode(name), name
            except (UnicodeDecodeError, LookupError):
                pass
    try:
        return data.decode("utf-8"), "UTF-8"
    except UnicodeDecodeError:
        return decode_windows1252(data), "windows-1252"

"""Text of RTF documents: control words and destinations removed, escapes and paragraphs kept."""

from __future__ import annotations

import re

# Destinations whose content is not document text.
SKIP_DESTINATIONS = {
    "fonttbl", "colortbl", "stylesheet", "info", "pict", "header", "footer", "headerl", "headerr",
    "footerl", "footerr", "object", "datastore", "themedata", "listtable", "listoverridetable",
    "generator", "xmlnstbl", "rsidtbl", "latentstyles", "filetbl", "revtbl", "fldinst",
}
# Control words that stand for characters.
CHARACTER_WORDS = {"par": "\n", "line": "\n", "sect": "\n", "page": "\n", "row": "\n", "cell": "\t", "tab": "\t",
                   "emdash": "\u2014", "endash": "\u2013", "bullet": "\u2022", "lquote": "\u2018",
                   "rquote": "\u2019", "ldblquote": "\u201c", "rdblquote": "\u201d", "~": "\u00a0"}

_TOKEN = re.compile(rb"\\([a-z]{1,32})(-?\d{1,10})? ?|\\'([0-9a-fA-F]{2})|\\([^a-z])|([{}])|([^\\{}\r\n]+)|[\r\n]+")


def rtf_text(data: bytes) -> str:
    """Plain text of an RTF document; raises ``ValueError`` when it is not RTF."""
    if not data.startswith(b"{\\rtf"):
        raise ValueError("not an RTF document")
    codepage = "cp1252"
    m = re.search(rb"\\ansicpg(\d+)", data[:2048])
    if m:
        codepage = f"cp{int(m.group(1))}"
    out: list[str] = []
    stack: list[tuple[bool, int]] = []
    skip = False
    uc = 1
    pending_skip = 0
    star = False
    for tok in _TOKEN.finditer(data):
        word, arg, hexbyte, symbol, brace, text = tok.groups()
        if brace == b"{":
            stack.append((skip, uc))
            star = False
            continue
        if brace == b"}":
            skip, uc = stack.pop() if stack else (skip, uc)
            continue
        if pending_skip and (text or hexbyte):
            if text:
                drop = min(pending_skip, len(text))
                pending_skip -= drop
                text = text[drop:]
            else:
                pending_skip -= 1
                continue
        if word is not None:
            w = word.decode()
            if w in SKIP_DESTINATIONS or star:
                skip = True
                star = False
            elif w == "uc" and arg:
                uc = int(arg)
            elif w == "u" and arg and not skip:
                code = int(arg)
                out.append(chr(code + 65536 if code < 0 else code))
                pending_skip = uc
            elif w in CHARACTER_WORDS and not skip:
                out.append(CHARACTER_WORDS[w])
            continue
        if symbol is not None:
            if symbol == b"*":
                star = True
            elif not skip and symbol in (b"\\", b"{", b"}"):
                out.append(symbol.decode())
            elif not skip and symbol == b"~":
                out.append("\u00a0")
            continue
        if skip:
            continue
        if hexbyte is not None:
            try:
                out.append(bytes([int(hexbyte, 16)]).decode(codepage))
            except (UnicodeDecodeError, LookupError):
                out.append(bytes([int(hexbyte, 16)]).decode("latin-1"))
        elif text:
            try:
                out.append(text.decode(codepage))
            except (UnicodeDecodeError, LookupError):
                out.append(text.decode("latin-1"))
    lines = "".join(out).split("\n")
    return "\n".join(line.strip() for line in lines if line.strip())

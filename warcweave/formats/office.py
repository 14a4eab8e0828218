"""Text of zip-packaged office documents: OOXML (Word, Excel, PowerPoint), OpenDocument and EPUB."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile

from warcweave.formats.markup import html_text, node_text, parse_tree, tidy_lines
from warcweave.formats.text import decode_html


def _number(name: str) -> int:
    m = re.search(r"(\d+)\.xml$", name)
    return int(m.group(1)) if m else 0


def _open(data: bytes) -> zipfile.ZipFile:
    try:
        return zipfile.ZipFile(io.BytesIO(data))
    except (zipfile.BadZipFile, ValueError) as exc:
        raise ValueError(f"unreadable package: {exc}") from exc


def _read(zf: zipfile.ZipFile, name: str) -> bytes:
    try:
        return zf.read(name)
    except KeyError as exc:
        raise ValueError(f"missing part {name}") from exc
    except (zipfile.BadZipFile, OSError, EOFError) as exc:
        raise ValueError(f"unreadable part {name}: {exc}") from exc


def _word_part_text(xml: bytes) -> str:
    root = parse_tree(xml)
    out: list[str] = []

    def walk(node) -> None:
        for c in node.children:
            if isinstance(c, str):
                continue
            if c.tag in ("p", "tc"):
                out.append("\n")
                walk(c)
                out.append("\n")
            elif c.tag == "t":
                out.append(node_text(c))
            elif c.tag == "tab":
                out.append("\t")
            elif c.tag in ("br", "cr"):
                out.append("\n")
            elif c.tag in ("delText", "instrText", "Fallback"):  # a fallback repeats its text box
                continue
            else:
                walk(c)

    walk(root)
    return "".join(out)


def docx_text(data: bytes) -> str:
    """Header parts, then the main document, then footer parts."""
    zf = _open(data)
    names = zf.namelist()
    headers = sorted((n for n in names if re.fullmatch(r"word/header\d*\.xml", n)), key=_number)
    footers = sorted((n for n in names if re.fullmatch(r"word/footer\d*\.xml", n)), key=_number)
    parts = [_word_part_text(_read(zf, n)) for n in headers]
    parts.append(_word_part_text(_read(zf, "word/document.xml")))
    parts += [_word_part_text(_read(zf, n)) for n in footers]
    return tidy_lines("\n".join(parts))


def _rels(zf: zipfile.ZipFile, rels_name: str, base: str) -> dict[str, str]:
    if rels_name not in zf.namelist():
        return {}
    out = {}
    for rel in parse_tree(_read(zf, rels_name)).iter("Relationship"):
        target = rel.attrs.get("Target", "")
        out[rel.attrs.get("Id", "")] = (
            target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join(base, target))
        )
    return out


def xlsx_text(data: bytes) -> str:
    """For each sheet in workbook order: its name, then one tab-joined line per row."""
    zf = _open(data)
    workbook = parse_tree(_read(zf, "xl/workbook.xml"))
    rels = _rels(zf, "xl/_rels/workbook.xml.rels", "xl")
    shared: list[str] = []
    if "xl/sharedStrings.xml" in zf.namelist():
        for si in parse_tree(_read(zf, "xl/sharedStrings.xml")).iter("si"):
            runs = [x for c in si.children if not isinstance(c, str) for x in (c.children if c.tag == "r" else [c])]
            shared.append("".join(node_text(t) for t in runs if not isinstance(t, str) and t.tag == "t"))
    lines: list[str] = []
    for i, sheet in enumerate(workbook.iter("sheet"), start=1):
        lines.append(sheet.attrs.get("name", ""))
        target = rels.get(sheet.attrs.get("id", ""), f"xl/worksheets/sheet{i}.xml")
        root = parse_tree(_read(zf, target))
        for row in root.iter("row"):
            cells = []
            for c in row.iter("c"):
                kind = c.attrs.get("t", "n")
                v = c.child("v")
                if kind == "inlineStr":
                    is_ = c.child("is")
                    value = "".join(node_text(t) for t in is_.iter("t")) if is_ is not None else None
                elif v is None:
                    value = None
                elif kind == "s":
                    try:
                        value = shared[int(node_text(v).strip())]
                    except (ValueError, IndexError) as exc:
                        raise ValueError(f"bad shared string index in {target}") from exc
                else:
                    value = node_text(v)
                if value is not None and value != "":
                    cells.append(value)
            lines.append("\t".join(cells))
    return tidy_lines("\n".join(lines))


def _paragraph_lines(root, para_tags: tuple[str, ...], run_tag: str | None) -> list[str]:
    lines = []
    for node in root.iter(para_tags[0]) if len(para_tags) == 1 else _iter_any(root, para_tags):
        if run_tag:
            lines.append("".join(node_text(t) for t in node.iter(run_tag)))
        else:
            lines.append(_odf_text(node))
    return lines


def _iter_any(node, tags):
    if node.tag in tags:
        yield node
        return
    for c in node.elements():
        yield from _iter_any(c, tags)


def _odf_text(node) -> str:
    out = []
    for c in node.children:
        if isinstance(c, str):
            out.append(c)
        elif c.tag == "s":
            out.append(" " * int(c.attrs.get("c", "1") or 1))
        elif c.tag == "tab":
            out.append("\t")
        elif c.tag == "line-break":
            out.append("\n")
        else:
            out.append(_odf_text(c))
    return "".join(out)


def pptx_text(data: bytes) -> str:
    """Text runs of each slide, slides in slide-number order, one line per paragraph."""
    zf = _open(data)
    _read(zf, "ppt/presentation.xml")
    slides = sorted((n for n in zf.namelist() if re.fullmatch(r"ppt/slides/slide\d+\.xml", n)), key=_number)
    lines: list[str] = []
    for name in slides:
        lines += _paragraph_lines(parse_tree(_read(zf, name)), ("p",), "t")
    return tidy_lines("\n".join(lines))


def odf_text(data: bytes) -> str:
    """Paragraphs and headings of an OpenDocument's content.xml, in order."""
    zf = _open(data)
    root = parse_tree(_read(zf, "content.xml"))
    return tidy_lines("\n".join(_paragraph_lines(root, ("p", "h"), None)))


def epub_text(data: bytes) -> str:
    """Each XHTML document of the spine, in spine order, as page body text."""
    zf = _open(data)
    container = parse_tree(_read(zf, "META-INF/container.xml"))
    rootfile = next(container.iter("rootfile"), None)
    if rootfile is None:
        raise ValueError("no rootfile in container.xml")
    opf_path = rootfile.attrs.get("full-path", "")
    opf = parse_tree(_read(zf, opf_path))
    base = posixpath.dirname(opf_path)
    manifest = {
        item.attrs.get("id"): posixpath.normpath(posixpath.join(base, item.attrs.get("href", "")))
        for item in opf.iter("item")
    }
    texts = []
    for ref in opf.iter("itemref"):
        href = manifest.get(ref.attrs.get("idref"))
        if href:
            texts.append(html_text(decode_html(_read(zf, href))[0]))
    return tidy_lines("\n".join(texts))

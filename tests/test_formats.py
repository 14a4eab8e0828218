"""Per-document readers on hand-written bytes (no Spark)."""

import bz2
import gzip
import io
import lzma
import tarfile
import zipfile
import zlib

import pytest

from warcweave.formats import containers, dispatch, markup, office, sniff
from warcweave.formats.text import decode_html, decode_plain


def words(text):
    return text.split()


# --- plain text and HTML decoding -------------------------------------------------------------

def test_plain_decoding_by_mark_and_validity():
    assert decode_plain("õun\r\n".encode("utf-8")) == ("õun\r\n", "UTF-8")
    assert decode_plain(b"\xef\xbb\xbfabc") == ("abc", "UTF-8")
    assert decode_plain("aõ".encode("utf-16-le").join([b"\xff\xfe", b""])) == ("aõ", "UTF-16LE")
    assert decode_plain(b"\xfe\xff" + "x".encode("utf-16-be")) == ("x", "UTF-16BE")
    text, cs = decode_plain(b"caf\xe9 \x80 \x81")
    assert cs == "windows-1252" and text == "café € \x81"


def test_html_decoding_follows_meta_charset():
    page = b'<html><head><meta charset="windows-1252"></head><body>\xf5</body></html>'
    text, cs = decode_html(page)
    assert cs == "windows-1252" and "õ" in text
    assert decode_html("<p>õ</p>".encode())[1] == "UTF-8"


# --- markup ----------------------------------------------------------------------------------

def test_html_text_rules():
    page = (
        "<!DOCTYPE html><html><head><title>Pealkiri</title><style>p{}</style></head>"
        "<body><nav>Menüü</nav><!-- kommentaar --><p a='x>y'>Üks &amp;lt; kaks&nbsp;&#233;</p>"
        "<script>var s = '</p>';</script><div>Kolm<b>neli</div><footer>Jalus</footer>"
        "<script>never closed <p>hidden"
    )
    out = markup.html_text(page)
    assert "Pealkiri" not in out and "kommentaar" not in out and "hidden" not in out
    assert words(out) == ["Menüü", "Üks", "&lt;", "kaks", "é", "Kolmneli", "Jalus"]
    assert all(line == line.strip() and line for line in out.split("\n"))


def test_xml_text_never_resolves_external_entities():
    doc = b'<?xml version="1.0"?><!DOCTYPE r [<!ENTITY x SYSTEM "file:///etc/passwd">]><r>&x; A &amp;lt; <![CDATA[<b>c</b>]]><s>d</s></r>'
    text, ok = markup.xml_text(doc)
    assert ok
    assert words(text) == ["A", "&lt;", "<b>c</b>", "d"]


def test_malformed_xml_falls_back_to_character_data():
    text, ok = markup.xml_text(b"<?xml version='1.0'?><a><b>x &undefined; y</a>")
    assert not ok and words(text) == ["x", "y"]


def test_feed_text_rss_and_atom():
    rss = b"""<?xml version="1.0"?><rss><channel><title>T</title><link>http://x</link>
      <description>D</description><item><title>I1</title><description>&lt;p&gt;one &amp;amp; two&lt;/p&gt;</description>
      <pubDate>x</pubDate></item><item><title>I2</title><description><![CDATA[<b>bold</b> text]]></description></item></channel></rss>"""
    assert words(markup.feed_text(rss)) == ["T", "D", "I1", "one", "&", "two", "I2", "bold", "text"]
    atom = b"""<?xml version="1.0"?><feed xmlns="http://www.w3.org/2005/Atom"><title>F</title>
      <entry><title>E</title><summary>S</summary><updated>2015</updated></entry></feed>"""
    assert words(markup.feed_text(atom)) == ["F", "E", "S"]
    with pytest.raises(ValueError):
        markup.feed_text(b"<?xml version='1.0'?><rss><channel>")


# --- PDF ---------------------------------------------------------------------------------------

def _pdf(objects: list[bytes], root: int = 1) -> bytes:
    out = bytearray(b"%PDF-1.4\n")
    offsets = []
    for i, body in enumerate(objects, start=1):
        offsets.append(len(out))
        out += f"{i} 0 obj\n".encode() + body + b"\nendobj\n"
    xref = len(out)
    out += f"xref\n0 {len(objects) + 1}\n0000000000 65535 f \n".encode()
    for off in offsets:
        out += f"{off:010d} 00000 n \n".encode()
    out += f"trailer\n<< /Size {len(objects) + 1} /Root {root} 0 R >>\nstartxref\n{xref}\n%%EOF\n".encode()
    return bytes(out)


def _stream(data: bytes, flate: bool = False) -> bytes:
    if flate:
        data = zlib.compress(data)
        return f"<< /Length {len(data)} /Filter /FlateDecode >>\nstream\n".encode() + data + b"\nendstream"
    return f"<< /Length {len(data)} >>\nstream\n".encode() + data + b"\nendstream"


def make_pdf() -> bytes:
    cmap = b"""begincmap 1 begincodespacerange <00> <FF> endcodespacerange
    2 beginbfchar <01> <0041> <02> <00F5> endbfchar 1 beginbfrange <10> <12> <0061> endbfrange endcmap"""
    page1 = b"BT /F1 12 Tf 72 700 Td (Esimene \\(rida\\)) Tj T* (S\\365na) Tj ET"
    page2 = b"BT /F2 12 Tf [(\x01) -300 (\x02\x10\x11\x12)] TJ 0 -14 Td <0102> Tj ET"
    return _pdf([
        b"<< /Type /Catalog /Pages 2 0 R >>",
        b"<< /Type /Pages /Kids [3 0 R 4 0 R 5 0 R] /Count 3 /Resources << /Font << /F1 6 0 R /F2 7 0 R >> >> >>",
        b"<< /Type /Page /Parent 2 0 R /Contents 8 0 R >>",
        b"<< /Type /Page /Parent 2 0 R /Contents [9 0 R] >>",
        b"<< /Type /Page /Parent 2 0 R >>",
        b"<< /Type /Font /Subtype /Type1 /BaseFont /Helvetica /Encoding /WinAnsiEncoding >>",
        b"<< /Type /Font /Subtype /Type1 /BaseFont /X /ToUnicode 10 0 R >>",
        _stream(page1),
        _stream(page2, flate=True),
        _stream(cmap, flate=True),
    ])


# --- zip-packaged office formats ----------------------------------------------------------------

def _zip(parts: dict[str, str | bytes], stored_first: str | None = None) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        if stored_first:
            zf.writestr(stored_first, parts[stored_first], compress_type=zipfile.ZIP_STORED)
        for name, data in parts.items():
            if name != stored_first:
                zf.writestr(name, data)
    return buf.getvalue()


W = 'xmlns:w="http://schemas.openxmlformats.org/wordprocessingml/2006/main"'


def make_docx() -> bytes:
    return _zip({
        "[Content_Types].xml": "<Types/>",
        "word/document.xml": f'<w:document {W}><w:body><w:p><w:r><w:t>Tere </w:t></w:r><w:r><w:t>maailm</w:t></w:r></w:p>'
        f'<w:tbl><w:tr><w:tc><w:p><w:r><w:t>A1</w:t></w:r></w:p></w:tc><w:tc><w:p><w:r><w:t>B1 &amp; C</w:t></w:r></w:p></w:tc></w:tr></w:tbl></w:body></w:document>',
        "word/header1.xml": f"<w:hdr {W}><w:p><w:r><w:t>Päis</w:t></w:r></w:p></w:hdr>",
        "word/footer1.xml": f"<w:ftr {W}><w:p><w:r><w:t>Jalus</w:t></w:r></w:p></w:ftr>",
    })


def make_xlsx() -> bytes:
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    return _zip({
        "xl/workbook.xml": f'<workbook {ns}><sheets><sheet name="Leht1" sheetId="1" r:id="rId1"/><sheet name="Teine" sheetId="2" r:id="rId2"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships><Relationship Id="rId1" Target="worksheets/sheet1.xml"/><Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>',
        "xl/sharedStrings.xml": f"<sst {ns}><si><t>nimi</t></si><si><r><t>rik</t></r><r><t>as</t></r></si></sst>",
        "xl/worksheets/sheet1.xml": f'<worksheet {ns}><sheetData><row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1"><v>1.50</v></c><c r="C1"/></row>'
        f'<row r="2"><c r="A2" t="inlineStr"><is><t>otse</t></is></c><c r="B2" t="s"><v>1</v></c></row></sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f"<worksheet {ns}><sheetData/></worksheet>",
    })


def test_docx_headers_body_footers():
    text = office.docx_text(make_docx())
    assert words(text) == ["Päis", "Tere", "maailm", "A1", "B1", "&", "C", "Jalus"]
    assert "Tere maailm" in text.split("\n")


def test_xlsx_sheets_rows_and_shared_strings():
    text = office.xlsx_text(make_xlsx())
    assert text.split("\n") == ["Leht1", "nimi\t1.50", "otse\trikas", "Teine"]


def test_pptx_odt_epub():
    a = 'xmlns:a="http://schemas.openxmlformats.org/drawingml/2006/main"'
    pptx = _zip({
        "ppt/presentation.xml": "<p/>",
        "ppt/slides/slide2.xml": f"<s {a}><a:p><a:r><a:t>Teine</a:t></a:r></a:p></s>",
        "ppt/slides/slide10.xml": f"<s {a}><a:p><a:r><a:t>Kümnes</a:t></a:r></a:p></s>",
        "ppt/slides/slide1.xml": f"<s {a}><a:p><a:r><a:t>Esi</a:t></a:r><a:r><a:t>mene</a:t></a:r></a:p></s>",
    })
    assert office.pptx_text(pptx).split("\n") == ["Esimene", "Teine", "Kümnes"]
    t = 'xmlns:text="urn:oasis:names:tc:opendocument:xmlns:text:1.0"'
    odt = _zip({"mimetype": "application/vnd.oasis.opendocument.text",
                "content.xml": f"<d {t}><text:h>Pealkiri</text:h><text:p>Lõik<text:s/>üks</text:p></d>"}, "mimetype")
    assert sniff.detect(odt) == "application/vnd.oasis.opendocument.text"
    assert office.odf_text(odt).split("\n") == ["Pealkiri", "Lõik üks"]
    epub = _zip({
        "mimetype": "application/epub+zip",
        "META-INF/container.xml": '<container><rootfiles><rootfile full-path="OEBPS/book.opf"/></rootfiles></container>',
        "OEBPS/book.opf": '<package><manifest><item id="b" href="b.xhtml"/><item id="a" href="a.xhtml"/></manifest>'
        '<spine><itemref idref="a"/><itemref idref="b"/></spine></package>',
        "OEBPS/a.xhtml": "<html><body><p>Alfa</p></body></html>",
        "OEBPS/b.xhtml": "<html><body><p>Beeta</p></body></html>",
    }, "mimetype")
    assert sniff.detect(epub) == "application/epub+zip"
    assert office.epub_text(epub).split("\n") == ["Alfa", "Beeta"]


# --- containers ---------------------------------------------------------------------------------

def _tar(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w") as tf:
        for name, data in members.items():
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tf.addfile(info, io.BytesIO(data))
    return buf.getvalue()


def test_nested_containers_text_and_members():
    inner = _zip({"s.txt": "sügav tekst"})
    outer = gzip.compress(_tar({"dir/pakk.zip": inner, "dir/loe.txt": b"pealmine"}), mtime=0)
    content, status, error, _ = dispatch.extract("application/x-gzip", outer, html_markup=False)
    assert status == "ok", error
    assert words(content) == ["dir/pakk.zip", "s.txt", "sügav", "tekst", "dir/loe.txt", "pealmine"]
    rows = list(containers.walk(outer, "application/x-gzip", containers.Budget()))
    assert [(p, i, d) for p, i, d, _, _ in rows] == [
        ("-", 0, 1), ("-/dir/pakk.zip", 0, 2), ("-/dir/pakk.zip/s.txt", 0, 3), ("-/dir/loe.txt", 1, 2)
    ]


def test_single_member_compressors():
    for comp, mime in ((bz2.compress, "application/x-bzip2"), (lzma.compress, "application/x-xz")):
        data = comp(b"kokku pakitud")
        assert sniff.detect(data) == mime
        assert dispatch.extract(mime, data)[:2] == ("kokku pakitud", "ok")


def test_inflation_bomb_and_cut_zip():
    bomb = _zip({"zeros.bin": b"\x00" * (20 * 1024 * 1024)})
    assert len(bomb) < 100_000
    assert dispatch.extract("application/zip", bomb)[1] == "too_long"
    cut = _zip({"a.txt": "x" * 5000, "b.txt": "y" * 5000})[:-30]
    assert dispatch.extract("application/zip", cut)[1] == "parse_error"
    # made-up mail message for the test
    mail = b"From: a@example.test\r\nSubject: Tervitus\r\nDate: Sat, 14 Feb 2015 09:09:21 +0000\r\n\r\nSisu rida\r\n"
    assert sniff.detect(mail) == "message/rfc822"
    assert words(dispatch.extract("message/rfc822", mail)[0]) == ["Tervitus", "Sisu", "rida"]


# --- detection ------------------------------------------------------------------------------------

@pytest.mark.parametrize(
    "data, mime",
    [
        (b"", "application/octet-stream"),
        (b"%PDF-1.7 whatever", "application/pdf"),
        (b"\x89PNG\r\n\x1a\nrest", "image/png"),
        (b"\xff\xd8\xff\xe0", "image/jpeg"),
        (b"GIF89a....", "image/gif"),
        (b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1rest", "application/x-ole-storage"),
        (b"{\\rtf1 text}", "application/rtf"),
        (b"\xef\xbb\xbf  <?xml version='1.0'?><!-- c --><rss/>", "application/rss+xml"),
        (b"<?xml version='1.0'?><!DOCTYPE feed><a:feed xmlns:a='x'/>", "application/atom+xml"),
        (b"<?xml version='1.0'?>\n<svg/>", "image/svg+xml"),
        (b"<?xml version='1.0'?><html/>", "application/xhtml+xml"),
        (b"<?xml version='1.0'?><root/>", "application/xml"),
        (b"  <!doctype HTML><p>x", "text/html"),
        (b"<TITLE>x", "text/html"),
        (b"From someone Sat Feb 14\nFrom: a@b\nSubject: s\n\nbody", "message/rfc822"),
        (b"From here we go, said the text.\nNothing else.", "text/plain"),
        (b"plain \xc3\xb5 text", "text/plain"),
        (b"cp1252 \xf5 text", "text/plain"),
        (b"\xff\xfeh\x00i\x00", "text/plain"),
        (b"binary \x01\x02\xff", "application/octet-stream"),
        (b"PK\x03\x04 cut", "application/zip"),
    ],
)
def test_detection_rules(data, mime):
    assert sniff.detect(data) == mime


def _package(**parts: str) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, xml in parts.items():
            z.writestr(name, xml)
    return out.getvalue()


def test_docx_text_box_comes_out_once():
    from warcweave.formats.office import _word_part_text

    box = "<p><r><t>boxed</t></r></p>"
    xml = f"<document><p><r><AlternateContent><Choice>{box}</Choice><Fallback>{box}</Fallback></AlternateContent></r></p></document>"
    assert _word_part_text(xml.encode()).split() == ["boxed"]


def test_xlsx_phonetic_guides_are_left_out():
    from warcweave.formats.office import xlsx_text

    data = _package(**{
        "xl/workbook.xml": '<workbook><sheets><sheet name="S"/></sheets></workbook>',
        "xl/sharedStrings.xml": "<sst><si><r><t>word</t></r><r><t>s</t></r><rPh><t>guide</t></rPh></si></sst>",
        "xl/worksheets/sheet1.xml": '<worksheet><sheetData><row><c t="s"><v>0</v></c></row></sheetData></worksheet>',
    })
    assert xlsx_text(data).split() == ["S", "words"]


def test_feed_takes_its_own_texts_only_and_keeps_words_apart():
    from warcweave.formats.markup import feed_text

    feed = b"""<feed xmlns="http://www.w3.org/2005/Atom" xmlns:media="http://search.yahoo.com/mrss/"><title>News</title>
    <media:description>no</media:description><entry><title>One</title><media:title>no</media:title>
    <content type="xhtml"><div xmlns="http://www.w3.org/1999/xhtml"><p>Hello</p><p>a &lt; b</p></div></content></entry></feed>"""
    assert feed_text(feed).split() == ["News", "One", "Hello", "a", "<", "b"]
    prefixed = b'<a:feed xmlns:a="http://www.w3.org/2005/Atom"><a:title>T</a:title><a:entry><a:summary>S</a:summary></a:entry></a:feed>'
    assert feed_text(prefixed).split() == ["T", "S"]

"""Reports over a small crawl and document folder, made up for these tests, with results written out by hand."""

import base64
import datetime as dt
import gzip
import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.test_formats import _zip, make_docx, make_xlsx
from warcweave.plans import captures, folder_reports

PAGE = b"<html><body><p>One two</p></body></html>"


def sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def response(uri, status, payload, http_headers="", **headers):
    named = {"WARC-Type": "response", "WARC-Date": "2015-02-01T00:00:00Z", "Content-Type": "application/http; msgtype=response"}
    named |= {"WARC-Target-URI": uri} if uri else {}
    named |= {name.replace("_", "-"): value for name, value in headers.items()}
    return [{"name": k, "value": v} for k, v in named.items()], f"HTTP/1.1 {status} X\r\n{http_headers}\r\n".encode() + payload


RECORDS = [
    response("http://A.example/x", 200, PAGE, "Content-Type: Text/HTML; charset=utf-8\r\n", WARC_Payload_Digest=sha1(PAGE).lower()),
    response("http://a.example/x", 200, b"plain words here", "content-type: text/html\r\n", WARC_Payload_Digest=sha1(PAGE)),
    response("http://a.example/old", 301, b"moved", "Location: http://b.example/new\r\n", WARC_Payload_Digest="md5:0"),
    response("http://b.example/new", 302, b"moved", "location:  http://a.example/old \r\n"),
    response("http://c.example/1", 301, b"moved", "Location: http://a.example/x\r\n"),
    response("http://c.example/2", 308, b"moved", "Location: http://gone.example/\r\n"),
    response(None, 200, b"stray"),
]
GZIP = gzip.compress(b"deep", mtime=0)
ZIP = _zip({"a.txt": "inner words", "b/c.gz": GZIP})
FILES = {
    "/d/page.txt": b"<html><head><title>no</title></head><body><p>One</p><script>x()</script><p>Two &amp; three</p></body></html>",
    "/d/data.xml": b"<?xml version='1.0'?><r><a>One</a><b>Two</b></r>",
    "/d/feed.rss": b"<?xml version='1.0'?><rss version='2.0'><channel><title>News</title><description>All</description>"
    b"<item><title>First</title><description>Story</description><link>no</link></item></channel></rss>",
    "/d/letter.docx": make_docx(),
    "/d/sheet.xlsx": make_xlsx(),
    "/d/text.odt": _zip({"mimetype": "application/vnd.oasis.opendocument.text", "content.xml": '<d xmlns:text="urn:oasis:names:tc:opendocument:xmlns:text:1.0"><text:p>Open</text:p></d>'}, "mimetype"),
    "/d/files.zip": ZIP,
    "/d/cut.ZIP": ZIP[:-30],
    "/d/.hidden": b"just text",
}
OFFICE = "application/vnd.openxmlformats-officedocument."
TYPES = {
    "/d/page.txt": "text/html", "/d/data.xml": "application/xml", "/d/feed.rss": "application/rss+xml", "/d/letter.docx": f"{OFFICE}wordprocessingml.document",
    "/d/sheet.xlsx": f"{OFFICE}spreadsheetml.sheet", "/d/text.odt": "application/vnd.oasis.opendocument.text", "/d/files.zip": "application/zip",
    "/d/cut.ZIP": "application/zip", "/d/.hidden": "text/plain",
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    """The tables' folder; the first record is listed twice."""
    folder = tmp_path_factory.mktemp("tables")
    rows = [{"archive_path": "a.warc", "record_offset": i, "warc_version": "1.0", "headers": headers, "block": block} for i, (headers, block) in enumerate(RECORDS)]
    pq.write_table(pa.Table.from_pylist([*rows, rows[0]]), folder / "warc_records.parquet")
    when = dt.datetime(2015, 2, 1, tzinfo=dt.timezone.utc)
    pq.write_table(pa.Table.from_pylist([{"path": k, "modification_time": when, "length": len(v), "content": v} for k, v in FILES.items()]), folder / "doc_files.parquet")
    return str(folder)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_capture_text(spark, tables):
    rows = {r.record_offset: r for r in captures.extract_capture_text(spark, tables).collect()}
    assert {k: (r.status, r.content) for k, r in rows.items() if k < 6} == {k: ("ok", RECORDS[k][1].split(b"\r\n\r\n", 1)[1].decode()) for k in range(6)}
    assert (rows[0].id, rows[6].status, rows[6].content_type) == ("http::A.example::/x::null::20150201000000", "bad_record", "ERROR")


def test_failure_reports_have_totals(spark, tables):
    report = captures.capture_failure_report(spark, tables)
    assert [(r.record_offset, r.id, r.mime, r.status) for r in report.collect()] == [(6, None, None, "bad_record")]
    totals = report.status_totals.get
    assert (totals["rows"], totals["ok"], totals["bad_record"]) == (7, 6, 1)
    report = folder_reports.folder_failure_report(spark, tables)
    assert [(r.path, r.mime, r.status, r.length) for r in report.collect()] == [("/d/cut.ZIP", "application/zip", "parse_error", len(ZIP) - 30)]
    totals = report.status_totals.get
    assert (totals["rows"], totals["ok"], totals["parse_error"]) == (9, 8, 1)


def test_file_types(spark, tables):
    assert rows_of(folder_reports.detect_file_type(spark, tables)) == sorted(((k, len(FILES[k]), v) for k, v in TYPES.items()), key=str)
    inventory = [("zip", "application/zip", 2, 2 * len(ZIP) - 30), ("", "text/plain", 1, 9)]
    inventory += [(k.rsplit(".")[-1], v, 1, len(FILES[k])) for k, v in TYPES.items() if k != "/d/.hidden" and v != "application/zip"]
    assert rows_of(folder_reports.file_type_inventory(spark, tables)) == sorted(inventory, key=str)
    assert rows_of(folder_reports.extension_mismatch_files(spark, tables)) == [("/d/page.txt", "txt", "text/plain", "text/html")]


FORMAT_REPORTS = {
    folder_reports.extract_html_text: {"/d/page.txt": "One Two & three"},
    folder_reports.extract_xml_text: {"/d/data.xml": "One Two"},
    folder_reports.extract_feed_text: {"/d/feed.rss": "News All First Story"},
    folder_reports.extract_docx_text: {"/d/letter.docx": "Päis Tere maailm A1 B1 & C Jalus"},
    folder_reports.extract_xlsx_text: {"/d/sheet.xlsx": "Leht1 nimi 1.50 otse rikas Teine"},
    folder_reports.extract_packaged_xml_text: {"/d/text.odt": "Open"},
    folder_reports.extract_container_text: {"/d/files.zip": "a.txt inner words b/c.gz deep", "/d/cut.ZIP": None},
}


@pytest.mark.parametrize("report", FORMAT_REPORTS, ids=lambda f: f.__name__)
def test_text_by_format(spark, tables, report):
    rows = {r.path: " ".join(r.content.split()) if r.status == "ok" else None for r in report(spark, tables).collect()}
    assert rows == FORMAT_REPORTS[report]


def test_container_members(spark, tables):
    rows = folder_reports.container_members(spark, tables).where("path = '/d/files.zip'").collect()
    found = {(r.member_path, r.member_index, r.depth, bytes(r.payload)) for r in rows}
    assert found == {("a.txt", 0, 1, b"inner words"), ("b/c.gz", 1, 1, GZIP), ("b/c.gz/-", 0, 2, b"deep")}

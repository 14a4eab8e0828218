"""Payloads sent in codings, and archives of extracted text, over small crawls made up for the tests."""

import gzip
import os
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.test_small_crawl import response
from tests.test_sources import record
from warcweave.functions.codings import decoded
from warcweave.plans import archives, captures, encoded, jobs

PAGE = b"<html><body><p>One two</p></body></html>"


def chunked(data: bytes, size: int = 7) -> bytes:
    parts = [data[i : i + size] for i in range(0, len(data), size)]
    return b"".join(b"%X;a=b\r\n%s\r\n" % (len(x), x) for x in parts) + b"0\r\nTrailer: x\r\n\r\n"


@pytest.mark.parametrize(("payload", "names", "expected"), [
    (chunked(gzip.compress(PAGE)), ["gzip", "chunked"], PAGE),
    (gzip.compress(b"a") + gzip.compress(b"b") + b"\0\0", ["x-gzip"], b"ab"),
    (zlib.compress(gzip.compress(PAGE)), ["gzip", "deflate"], PAGE),
    (PAGE, ["gzip", "chunked", "deflate"], PAGE),
    (b"", ["gzip"], b""), (None, ["chunked"], b""),
    (gzip.compress(PAGE)[:-9], ["gzip"], None), (chunked(PAGE)[:20], ["chunked"], None), (PAGE, ["br"], None),
    (b"5\r\nabc\r\n0\r\n\r\n", ["chunked"], None),
])
def test_codings_are_undone(payload, names, expected):
    assert decoded(payload, names) == expected


def test_coding_never_changes_the_text(spark, tmp_path):
    sent = [
        ("", PAGE), ("Content-Encoding: GZIP\r\nTransfer-Encoding: chunked\r\n", chunked(gzip.compress(PAGE))), ("content-encoding: identity , deflate\r\n", zlib.compress(PAGE)),
        ("Transfer-Encoding: chunked\r\n", chunked(b"plain words")), ("Content-Encoding: br\r\n", b"??"), ("Content-Encoding: identity\r\n", PAGE), ("Content-Encoding: gzip\r\n", b""),
    ]
    rows = [response("http://a.example/x", 200, payload, headers) for headers, payload in sent]
    rows.append(response(None, 200, gzip.compress(PAGE), "Content-Encoding: gzip\r\n"))
    for headers, block in rows:
        headers.append({"name": "Content-Length", "value": str(len(block))})
    table = [{"archive_path": "a", "record_offset": i, "warc_version": "WARC/1.0", "headers": h, "block": b} for i, (h, b) in enumerate(rows)]
    pq.write_table(pa.Table.from_pylist(table + table[1:2]), tmp_path / "warc_records.parquet")
    got = {r.record_offset: (r.mime, r.content, r.status, r.route) for r in encoded.encoded_capture_text(spark, str(tmp_path)).collect()}
    page = next((r.mime, r.content, r.status, "html") for r in captures.extract_capture_text(spark, str(tmp_path)).collect() if r.record_offset == 0)
    assert set(got) == {1, 2, 3, 4, 6}
    assert got[1] == got[2] == page and page[1] == PAGE.decode()
    assert got[3] == ("text/plain", "plain words", "ok", "plaintext")
    assert got[4] == (None, None, "parse_error", "others")


def test_text_archives(spark, tmp_path):
    def capture(i, payload, record_id=True):
        headers, block = response(f"http://a.example/{i}", 200, payload)
        named = [(h["name"], h["value"]) for h in headers] + [("WARC-Record-ID", f"<urn:test:{i}>")] * record_id
        return record([*named, ("Content-Length", str(len(block)))], block)

    crawl = tmp_path / "crawl"
    (crawl / "sub").mkdir(parents=True)
    info = record([("WARC-Type", "warcinfo"), ("Content-Type", "application/warc-fields"), ("Content-Length", "0")], b"")
    (crawl / "a.warc").write_bytes(info + capture(1, PAGE) + capture(2, "sõna".encode(), record_id=False))
    (crawl / "sub" / "b.warc.gz").write_bytes(b"".join(gzip.compress(capture(i, b"text %d" % i)) for i in range(3, 15)))
    (crawl / "none.warc").write_bytes(info)
    before = {p: p.read_bytes() for p in crawl.rglob("*.warc*")}
    table = jobs.crawl_to_route_table(spark, str(crawl), str(tmp_path / "table"))
    rows = archives.write_text_archives(spark, str(crawl), table, str(tmp_path / "text")).collect()
    got = {(r.archive_path, r.record_index): ({h.name: h.value for h in r.headers}, bytes(r.block).decode().strip()) for r in rows}
    assert {k: v[1] for k, v in got.items()} == {("a.warc", 0): "One two", ("a.warc", 1): "sõna"} | {("sub/b.warc.gz", i - 3): f"text {i}" for i in range(3, 15)}
    first, second = got["a.warc", 0][0], got["a.warc", 1][0]
    assert first["WARC-Refers-To"] == "<urn:test:1>" and "WARC-Refers-To" not in second and second["WARC-Target-URI"] == "http://a.example/2"
    assert len({h["WARC-Record-ID"] for h, _ in got.values()}) == len(got) and first["WARC-Type"] == "conversion"
    assert os.path.getsize(tmp_path / "text" / "none.warc") == 0 and before == {p: p.read_bytes() for p in crawl.rglob("*.warc*")}

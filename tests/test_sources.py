"""Archive and document folder readers on folders written by the test."""

import datetime as dt
import gzip
import os

from warcweave.sources.readers import binary_scan, warc_scan


def record(headers: list[tuple[str, str]], block: bytes, version: str = "WARC/1.0") -> bytes:
    head = "".join(f"{n}: {v}\r\n" for n, v in headers)
    return f"{version}\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def test_warc_scan_plain_gzip_empty_and_cut(spark, tmp_path):
    # records made up for the test; one payload holds a WARC version line to prove framing by length
    body = b"HTTP/1.1 200 OK\r\n\r\nWARC/1.0\r\nnot a record\r\n\r\n"
    r1 = record([("WARC-Type", "response"), ("content-type", "application/http"), ("Content-Length", str(len(body)))], body)
    r2 = record([("WARC-Type", "metadata"), ("X-Folded", "a\r\n\tb"), ("Content-Length", "0")], b"")
    cut = record([("WARC-Type", "resource"), ("Content-Length", "100")], b"short")[:-4]
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "one.warc").write_bytes(r1 + r2 + cut)
    (tmp_path / "a" / "two.warc.gz").write_bytes(gzip.compress(r1) + gzip.compress(r2))
    (tmp_path / "empty.warc.gz").write_bytes(b"")
    rows = sorted(warc_scan(spark, str(tmp_path)).collect(), key=lambda r: (r.archive_path, r.record_index))
    got = [(r.archive_path, r.record_index, r.scan_error is None) for r in rows]
    assert got == [("a/one.warc", 0, True), ("a/one.warc", 1, True), ("a/one.warc", 2, False),
                   ("a/two.warc.gz", 0, True), ("a/two.warc.gz", 1, True)]
    assert bytes(rows[0].block) == body
    assert [(h.name, h.value) for h in rows[1].headers][1] == ("X-Folded", "a b")
    assert bytes(rows[2].block) == b"short"
    assert rows[0].headers[1].name == "content-type"


def test_binary_scan_keeps_empty_files_and_skips_hidden(spark, tmp_path):
    (tmp_path / "d e" / "ö").mkdir(parents=True)
    (tmp_path / "d e" / "ö" / "x y.pdf").write_bytes(b"%PDF-1.4")
    (tmp_path / "d e" / "empty.txt").write_bytes(b"")
    (tmp_path / "d e" / "_hidden.txt").write_bytes(b"h")
    (tmp_path / ".dot").write_bytes(b"h")
    when = dt.datetime(2015, 2, 14, 9, 9, 21, tzinfo=dt.timezone.utc).timestamp()
    os.utime(tmp_path / "d e" / "empty.txt", (when, when))
    rows = {r.path: r for r in binary_scan(spark, str(tmp_path)).collect()}
    assert set(rows) == {"/d e/ö/x y.pdf", "/d e/empty.txt"}
    assert rows["/d e/empty.txt"].length == 0 and bytes(rows["/d e/empty.txt"].content) == b""
    assert rows["/d e/empty.txt"].modification_time == dt.datetime(2015, 2, 14, 9, 9, 21)


def test_gzip_is_recognised_by_content_not_name(spark, tmp_path):
    r = record([("WARC-Type", "resource"), ("Content-Length", "3")], b"abc")
    (tmp_path / "named-plain.warc").write_bytes(gzip.compress(r) + gzip.compress(r))
    (tmp_path / "named-gzip.warc.gz").write_bytes(r)
    rows = warc_scan(spark, str(tmp_path)).collect()
    got = sorted((x.archive_path, x.record_index, bytes(x.block), x.scan_error) for x in rows)
    assert got == [("named-gzip.warc.gz", 0, b"abc", None), ("named-plain.warc", 0, b"abc", None),
                   ("named-plain.warc", 1, b"abc", None)]


def _resource(n: int, claimed: int | None = None) -> bytes:
    block = f"record {n}".encode() * 50
    return record([("WARC-Type", "resource"), ("Content-Length", str(claimed or len(block)))], block)


def test_damaged_records_cost_no_others(spark, tmp_path):
    # made-up damage: a block claimed too long or too short, and gzip members broken or cut off
    good = [_resource(n) for n in range(6)]
    claims = [10**12, 3000, 20]
    for claimed in claims:
        damaged = [*good[:2], _resource(2, claimed), *good[3:]]
        (tmp_path / f"plain-{claimed}.warc").write_bytes(b"".join(damaged))
        (tmp_path / f"members-{claimed}.warc.gz").write_bytes(b"".join(map(gzip.compress, damaged)))
        (tmp_path / f"whole-{claimed}.warc.gz").write_bytes(gzip.compress(b"".join(damaged)))
    members = [gzip.compress(r) for r in good]
    half = len(members[2]) // 2
    broken = members[2][:half] + bytes(len(members[2]) - half)
    (tmp_path / "broken.warc.gz").write_bytes(b"".join([*members[:2], broken, *members[3:]]))
    (tmp_path / "checksum.warc.gz").write_bytes(b"".join([*members[:2], members[2][:-8] + b"\1" * 8, *members[3:]]))
    rows = warc_scan(spark, str(tmp_path)).collect()
    for name in {r.archive_path for r in rows}:
        found = {r.record_index: r for r in rows if r.archive_path == name}
        assert sorted(found) == list(range(6)), name
        assert [n for n in found if found[n].scan_error] == [2], name
        assert all(bytes(found[n].block) == f"record {n}".encode() * 50 for n in found if n != 2), name
    assert len({r.archive_path for r in rows}) == 3 * len(claims) + 2


def test_records_across_gzip_members_and_zero_padding(spark, tmp_path):
    data = b"".join(_resource(n) for n in range(4))
    parts = [gzip.compress(data[i : i + 100]) for i in range(0, len(data), 100)]
    (tmp_path / "blocks.warc.gz").write_bytes(b"".join(parts) + bytes(512))
    rows = warc_scan(spark, str(tmp_path)).orderBy("record_index").collect()
    assert [bytes(r.block) for r in rows] == [f"record {n}".encode() * 50 for n in range(4)]
    assert not any(r.scan_error for r in rows)

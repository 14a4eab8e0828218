"""Places of records in archives that the tests write, and captures read from there."""

import datetime as dt
import gzip
import random

import pytest

from tests.test_sources import record
from warcweave.plans import positions
from warcweave.sources.readers import warc_scan

START = dt.datetime(2015, 2, 1)


def _capture(uri: str, number: int, when: str, size: int, kind: str = "response") -> bytes:
    # a stored archive: its records look like records of this one
    inner = record([("WARC-Type", "resource"), ("Content-Length", "2")], b"in")
    block = b"%d " % number + b"\r\n\r\n" + inner * (size // 40) + b"x" * (size % 40)
    return record([("WARC-Type", kind), ("WARC-Target-URI", uri), ("WARC-Date", when), ("Content-Length", str(len(block)))], block)


@pytest.fixture(scope="module")
def crawl(tmp_path_factory):
    """A made-up crawl of plain and gzip archives, with one member for all records, damage and stored archives."""
    folder, draw = tmp_path_factory.mktemp("crawl"), random.Random(5)
    for n in range(4):
        times = [START + dt.timedelta(minutes=draw.randrange(600)) for _ in range(60)]
        rows = [_capture(f"http://a.example/{i % 4}", i, f"{t:%Y-%m-%dT%H:%M:%SZ}", draw.choice([0, 30, 500, 3000]), draw.choice(["response", "Resource", "request"])) for i, t in enumerate(times)]
        if n < 2:
            (folder / f"plain{n}.warc").write_bytes(b"\r\n\r\n".join(rows) if n else b"".join(rows)[:-200])
        else:
            members = [gzip.compress(x) for x in rows] if n == 2 else [gzip.compress(b"".join(rows)), gzip.compress(rows[0])]
            if n == 2:
                members[9] = members[9][: len(members[9]) // 2]
            (folder / f"packed{n}.warc.gz").write_bytes(b"".join(members))
    (folder / "none.warc").write_bytes(b"")
    return str(folder)


def _plain(rows):
    return {(r.archive_path, r.record_index): (r.warc_version, [tuple(h) for h in r.headers], bytes(r.block), r.scan_error) for r in rows}


@pytest.mark.parametrize("range_bytes", [6000, 1 << 28])
def test_ranges_give_each_record_once(spark, crawl, range_bytes):
    rows = positions.scan_by_ranges(spark, crawl, range_bytes).collect()
    expected = warc_scan(spark, crawl).collect()
    assert len(rows) == len(expected) > 200
    assert _plain(rows) == _plain(expected)


def test_capture_nearest_to_a_date(spark, crawl, tmp_path):
    index = positions.write_capture_index(spark, crawl, str(tmp_path / "index"))
    assert "block" not in index.columns
    wanted = [(f"http://a.example/{i}", START + dt.timedelta(minutes=m, seconds=30 * (m % 2))) for i in range(5) for m in (-9999, 0, 61, 62, 305, 9999)]
    got = positions.captures_at(index, spark.createDataFrame(wanted * 2, "target_uri string, wanted_time timestamp")).collect()
    candidates = []
    for r in warc_scan(spark, crawl).collect():
        headers = {h.name: h.value for h in r.headers}
        if r.scan_error is None and "WARC-Date" in headers and headers["WARC-Type"].lower() in ("response", "resource"):
            candidates.append((headers.get("WARC-Target-URI"), dt.datetime.strptime(headers["WARC-Date"], "%Y-%m-%dT%H:%M:%SZ"), r.archive_path, r.record_index, bytes(r.block)))
    expected = {}
    for uri, time in wanted:
        near = [(abs(x[1] - time), *x[1:]) for x in candidates if x[0] == uri]
        expected[uri, time] = min(near)[1:] if near else (None,) * 4
    assert {(r.target_uri, r.wanted_time): (r.capture_time, r.archive_path, r.record_index, r.block and bytes(r.block)) for r in got} == expected
    assert len(got) == len(wanted)

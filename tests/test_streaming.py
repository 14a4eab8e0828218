"""Streaming jobs on folders the test fills in steps, with a restart from the checkpoint."""

import gzip
import os
from collections import Counter

from tests.test_sources import record
from warcweave.plans import jobs
from warcweave.streaming import jobs as streams

COLS = ["archive_path", "record_index", "id", "content_type", "content", "mime", "status", "route"]


def _archive(n: int, day: int) -> bytes:
    # made-up captures: one HTML page and one text file per archive, one of them dated months earlier
    page = f"HTTP/1.1 200 OK\r\n\r\n<html><body><p>leht {n}</p></body></html>".encode()
    text = f"tekst {n}\n".encode()
    date = f"2015-02-{day:02d}T10:00:00Z"
    late = "2014-11-01T10:00:00Z"
    return b"".join(gzip.compress(r) for r in [
        record([("WARC-Type", "response"), ("WARC-Target-URI", f"http://a.example/{n}"), ("WARC-Date", date),
                ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(page)))], page),
        record([("WARC-Type", "resource"), ("WARC-Target-URI", f"http://a.example/{n}.txt"), ("WARC-Date", late if n == 2 else date),
                ("Content-Type", "text/plain"), ("Content-Length", str(len(text)))], text),
    ])


def _land(folder, name: str, data: bytes, when: int) -> None:
    tmp = folder / f".{name}.tmp"
    tmp.write_bytes(data)
    os.utime(tmp, (when, when))
    os.rename(tmp, folder / name)


def _rows(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_crawl_stream_survives_restart(spark, tmp_path):
    landing, out, ckpt = tmp_path / "landing", str(tmp_path / "out"), str(tmp_path / "ckpt")
    landing.mkdir()
    base = 1423900000
    _land(landing, "a1.warc.gz", _archive(1, 10), base)
    q = streams.start_crawl_stream(spark, str(landing), out, ckpt)
    q.processAllAvailable()
    q.stop()
    _land(landing, "a2.warc.gz", _archive(2, 11), base + 10)
    _land(landing, "a3.warc.gz", b"", base + 20)
    q = streams.start_crawl_stream(spark, str(landing), out, ckpt)
    q.processAllAvailable()
    q.stop()
    got = spark.read.parquet(out)
    want = jobs.crawl_to_route_table(spark, str(landing), str(tmp_path / "batch"))
    assert got.count() == 4
    assert _rows(got, COLS) == _rows(want, COLS)


def test_late_quarantine_uses_earlier_steps_only(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    base = 1423900000
    _land(landing, "a1.warc.gz", _archive(1, 10), base)
    _land(landing, "a2.warc.gz", _archive(2, 11), base + 10)
    q = streams.start_late_quarantine(
        spark, str(landing), str(tmp_path / "late"), str(tmp_path / "main"), str(tmp_path / "ckpt")
    )
    q.processAllAvailable()
    q.stop()
    late = streams.read_batches(spark, str(tmp_path / "late")).collect()
    assert [(r.archive_path, r.record_index) for r in late] == [("a2.warc.gz", 1)]
    main = streams.read_batches(spark, str(tmp_path / "main"))
    assert main.count() == 3
    assert {"headers", "block", "warc_version", "record_index"} <= set(main.columns)



def test_streams_take_files_that_land_with_older_times(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for n, when in [(1, 3_000_000), (2, 2_000_000), (3, 1_000_000)]:
        _land(landing, f"{n}.warc.gz", _archive(n, n), when)
        for start, name in [(streams.start_crawl_stream, "crawl"), (streams.start_folder_stream, "folder")]:
            q = start(spark, str(landing), str(tmp_path / name), str(tmp_path / f"{name}-checkpoint"))
            q.processAllAvailable()
            q.stop()
    assert spark.read.parquet(str(tmp_path / "crawl")).count() == 6
    assert spark.read.parquet(str(tmp_path / "folder")).count() == 3

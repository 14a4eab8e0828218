"""Jobs that write archives and tables in steps, against plain Python, and stopped part way."""

import gzip
import itertools
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.test_sources import record
from warcweave.plans import archives, commits, jobs, refresh
from warcweave.sources.readers import register_sources, warc_scan

COLUMNS = ["archive_path", "record_index", "id", "content", "status", "route"]


def _response(number: int, url: str, payload: bytes, kind: str = "response") -> bytes:
    block = b"HTTP/1.1 200 OK\r\nX-Number: %d\r\n\r\n" % number + payload
    headers = [("WARC-Type", kind), ("WARC-Record-ID", f"<urn:test:{number}>"), ("WARC-Target-URI", url), ("WARC-Date", f"2015-02-14T09:{number % 60:02}:00Z"),
               ("Content-Type", "application/http; msgtype=response"), ("content-length", str(len(block)))]
    return record(headers, block)


@pytest.fixture()
def crawl(tmp_path):
    """A made-up crawl: repeated payloads, one site with most records, a cut record and an empty archive."""
    folder = tmp_path / "crawl"
    (folder / "sub").mkdir(parents=True)
    for n in range(6):
        rows = [record([("WARC-Type", "warcinfo"), ("Content-Length", "2")], b"{}")]
        for i in range(20):
            host = "Big.example" if i % 3 else f"h{i}.example"
            rows.append(_response(100 * n + i, f"http://{host}/{i}", b"" if i == 7 else b"<html>%d" % (i % 5 + n // 3), "Response" if i % 2 else "response"))
        if n == 4:
            rows.append(record([("WARC-Type", "resource"), ("Content-Length", "100")], b"cut")[:-4])
        name = f"sub/a{n}.warc.gz" if n % 2 else f"a{n}.warc"
        (folder / name).write_bytes(b"".join(map(gzip.compress, rows) if n % 2 else rows))
    (folder / "none.warc").write_bytes(b"")
    return str(folder)


def _records(spark, folder):
    rows = warc_scan(spark, folder).collect()
    return {(r.archive_path, r.record_index): ([tuple(h) for h in r.headers], bytes(r.block), r.scan_error) for r in rows}


def test_repeated_payloads_are_stored_once(spark, crawl, tmp_path):
    before = _records(spark, crawl)
    archives.deduplicate_archives(spark, crawl, str(tmp_path / "new"))
    after = _records(spark, str(tmp_path / "new"))
    assert _records(spark, crawl) == before and after.keys() == before.keys()
    assert os.path.getsize(tmp_path / "new" / "none.warc") == 0 and not [x for x in os.listdir(tmp_path / "new") if x.startswith("_unf")]
    payloads = {}
    n_revisits = 0
    for key in sorted(before):
        headers, block, error = before[key]
        names = {name.lower(): value for name, value in headers}
        head, _, payload = block.partition(b"\r\n\r\n")
        if names["warc-type"].lower() != "response" or not payload or payload not in payloads:
            assert after[key] == before[key]
            if names["warc-type"].lower() == "response" and payload:
                payloads[payload] = names["warc-record-id"]
            continue
        new = {name.lower(): value for name, value in after[key][0]}
        changed = {"warc-type": "revisit", "warc-refers-to": payloads[payload], "content-length": str(len(head) + 4)}
        assert new == names | changed and after[key][1:] == (head + b"\r\n\r\n", None)
        n_revisits += 1
    assert n_revisits > 80


def test_archives_by_site(spark, crawl, tmp_path):
    expected = defaultdict(list)
    for (_, _), (headers, block, error) in sorted(_records(spark, crawl).items()):
        url = dict(headers).get("WARC-Target-URI", "")
        if error is None:
            expected[url[7:].split("/")[0].lower()].append((headers, block))
    out = tmp_path / "sites"
    rows = archives.archives_by_site(spark, crawl, str(out), str(tmp_path / "damaged"), file_bytes=500).collect()
    found = defaultdict(dict)
    for r in rows:
        found[r.site][r.record_index] = ([tuple(h) for h in r.headers], bytes(r.block))
    assert len(rows) == sum(map(len, expected.values()))
    assert {site: [x[i] for i in range(len(x))] for site, x in found.items()} == expected
    assert len(os.listdir(out / "site-big.example")) > 2
    assert spark.read.parquet(str(tmp_path / "damaged")).count() == 1


def test_archive_writer_replaces_nothing(spark, crawl, tmp_path):
    register_sources(spark)
    rows = warc_scan(spark, crawl).where("archive_path = 'a0.warc'").coalesce(1)
    target = tmp_path / "target"
    rows.write.format("warc").mode("append").save(str(target))
    assert (target / "a0.warc").read_bytes() == open(f"{crawl}/a0.warc", "rb").read()
    with pytest.raises(Exception, match="a0.warc"):
        rows.write.format("warc").mode("append").save(str(target))
    with pytest.raises(Exception, match="relative"):
        rows.withColumn("archive_path", F.lit("../x.warc")).write.format("warc").mode("append").save(str(target))
    assert os.listdir(target) == ["a0.warc"]


@pytest.mark.parametrize("moves", [0, 1, 2, 4])
def test_stopped_crawl_is_completed(spark, crawl, tmp_path, monkeypatch, moves):
    """The run stops while a group's files are moved into the table."""
    hadoop, left = commits._hadoop, itertools.count(moves, -1)

    class Failing:
        def __init__(self, filesystem):
            self.filesystem = filesystem

        def __getattr__(self, name):
            return getattr(self.filesystem, name)

        def rename(self, source, final):
            if next(left) <= 0:
                raise InterruptedError
            return self.filesystem.rename(source, final)

    table = str(tmp_path / "table")
    with monkeypatch.context() as patch:
        patch.setattr(commits, "_hadoop", lambda *args: (Failing(hadoop(*args)[0]), hadoop(*args)[1]))
        with pytest.raises(InterruptedError):
            jobs.crawl_to_route_table(spark, crawl, table, group_size=2)
    whole = jobs.crawl_to_route_table(spark, crawl, str(tmp_path / "whole")).select(*COLUMNS).collect()
    assert sorted(jobs.resume_crawl_to_route_table(spark, crawl, table).select(*COLUMNS).collect()) == sorted(whole)
    assert sorted(spark.read.parquet(table).select(*COLUMNS).collect()) == sorted(whole)
    files = sorted(os.listdir(f"{table}/route=html"))
    jobs.resume_crawl_to_route_table(spark, crawl, table)
    assert sorted(os.listdir(f"{table}/route=html")) == files
    with pytest.raises(ValueError):
        jobs.resume_crawl_to_route_table(spark, crawl, crawl)


def test_folder_refresh(spark, tmp_path, monkeypatch):
    folder, table = tmp_path / "docs", str(tmp_path / "table")
    folder.mkdir()
    for name in ("same", "longer", "touched", "gone"):
        (folder / name).write_text(f"text of {name}")
    assert {r.path: r.change for r in refresh.refresh_folder_table(spark, str(folder), table).collect()} == dict.fromkeys(("/same", "/longer", "/touched", "/gone"), "new")
    (folder / "longer").write_text("a longer text of longer")
    (folder / "touched").write_text("TEXT of touched")
    os.utime(folder / "touched", (1e9, 1e9))
    (folder / "gone").unlink()
    (folder / "added").write_text("text of added")

    with monkeypatch.context() as patch:  # a refresh that fails leaves the table as it was
        patch.setattr(refresh, "file_text", lambda files, _: files.withColumn("text", F.raise_error(F.lit("stopped"))))
        with pytest.raises(Exception):
            refresh.refresh_folder_table(spark, str(folder), table)
    assert refresh.read_folder_table(spark, table).count() == 4

    same = folder / "same"
    same_time = same.stat().st_mtime
    same.write_text("TEXT of same")  # not read, as time and length are as before
    os.utime(same, (same_time, same_time))
    rows = {r.path: (r.change, r.text) for r in refresh.refresh_folder_table(spark, str(folder), table).collect()}
    assert rows == {"/same": ("unchanged", "text of same"), "/longer": ("changed", "a longer text of longer"), "/touched": ("changed", "TEXT of touched"), "/added": ("new", "text of added")}
    again = refresh.refresh_folder_table(spark, str(folder), table)
    assert {r.path: (r.change, r.text) for r in again.collect()} == {path: ("unchanged", text) for path, (_, text) in rows.items()}

"""End-to-end jobs: argument checks, sinks read back, no overwrite, one pass without shuffle."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from tests.test_sources import record
from warcweave.plans import jobs
from warcweave.sources.readers import warc_scan


@pytest.fixture()
def crawl_folder(tmp_path):
    # a small made-up crawl: bookkeeping, an HTML page, a plain-text resource, a broken record
    page = b"HTTP/1.1 200 OK\r\nContent-Type: text/plain\r\n\r\n<!DOCTYPE html><html><body><p>Tere</p></body></html>"
    text = "Lihtne tekst, õ\n".encode()
    recs = [
        record([("WARC-Type", "warcinfo"), ("Content-Type", "application/warc-fields"), ("Content-Length", "0")], b""),
        record([("WARC-Type", "response"), ("WARC-Target-URI", "dns:x.example"), ("WARC-Date", "2015-02-14T09:09:21Z"),
                ("Content-Type", "text/dns"), ("Content-Length", "3")], b"1.2"),
        record([("WARC-Type", "response"), ("WARC-Target-URI", "http://Ex.example/a?b=1"), ("WARC-Date", "2015-02-14T09:09:21Z"),
                ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(page)))], page),
        record([("WARC-Type", "resource"), ("WARC-Target-URI", "<http://ex.example/t.txt>"), ("WARC-Date", "2015-02-14T09:09:22Z"),
                ("Content-Type", "text/plain"), ("Content-Length", str(len(text)))], text),
        record([("WARC-Type", "resource"), ("WARC-Date", "2015-02-14T09:09:23Z"), ("Content-Length", "1")], b"x"),
    ]
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "c.warc.gz").write_bytes(b"".join(gzip.compress(r) for r in recs))
    return str(folder)


def test_paths_are_required(spark):
    for args in [("", "out"), (None, "out"), ("in", ""), ("in", None)]:
        with pytest.raises(ValueError):
            jobs.crawl_to_sequence_files(spark, *args)
        with pytest.raises(ValueError):
            jobs.crawl_to_route_table(spark, *args)
        with pytest.raises(ValueError):
            jobs.folder_to_text_lines(spark, *args)
        with pytest.raises(ValueError):
            jobs.folder_to_text_table(spark, *args)


def test_sequence_files_round_trip(spark, crawl_folder, tmp_path):
    out = str(tmp_path / "out-")
    rows = jobs.crawl_to_sequence_files(spark, crawl_folder, out, run_stamp=1423904961000)
    got = {r.route: r for r in rows.collect()}
    assert set(got) == {"html", "plaintext", "others"}
    assert got["html"].id == "http::Ex.example::/a::b=1::20150214090921"
    assert got["html"].content.startswith("<!DOCTYPE html>") and got["html"].content_type == "text/html; charset=UTF-8"
    assert got["plaintext"].content == "Lihtne tekst, õ\n"
    assert got["others"].content_type == "ERROR" and got["others"].content.startswith("ERROR: ")
    base = out + "1423904961000"
    for route in ("html", "plaintext", "others"):
        back = jobs.read_sequence_files(spark, f"{base}/{route}").collect()
        want = rows.where(F.col("route") == route).select(F.coalesce("id", F.lit("")), "content").collect()
        assert sorted(map(tuple, back)) == sorted(map(tuple, want))
    with pytest.raises(FileExistsError):
        jobs.crawl_to_sequence_files(spark, crawl_folder, out, run_stamp=1423904961000)


def test_route_table_refuses_overwrite(spark, crawl_folder, tmp_path):
    out = str(tmp_path / "table")
    table = jobs.crawl_to_route_table(spark, crawl_folder, out)
    assert table.count() == 3
    assert sorted(d for d in os.listdir(out) if d.startswith("route=")) == ["route=html", "route=others", "route=plaintext"]
    with pytest.raises(FileExistsError):
        jobs.crawl_to_route_table(spark, crawl_folder, out)
    assert jobs.crawl_to_route_table(spark, crawl_folder, out, overwrite=True).count() == 3


def test_crawl_plan_has_no_shuffle_and_one_extraction(spark, crawl_folder):
    rows = jobs.crawl_captures(warc_scan(spark, crawl_folder))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == 2  # ZIP subtype lookup and extraction, once each


def test_folder_text_lines(spark, tmp_path):
    src = tmp_path / "docs"
    src.mkdir()
    (src / "a.txt").write_bytes("esimene, rida\nteine".encode())
    (src / "b.txt").write_bytes(b"x" * 50)
    out = str(tmp_path / "lines")
    rows = jobs.folder_to_text_lines(spark, str(src), out, max_chars=20)
    got = {r.path: (r.text, r.status) for r in rows.collect()}
    assert got == {"/a.txt": ("esimene, rida\nteine", "ok"), "/b.txt": ("FAILED", "too_long")}
    text = "".join(open(os.path.join(out, f), encoding="utf-8").read() for f in os.listdir(out) if f.startswith("part"))
    assert sorted(text.split(")\n")[:-1]) == sorted(["(/a.txt,esimene, rida\nteine", "(/b.txt,FAILED"])


def test_command_line_requires_both_paths():
    from warcweave.__main__ import main

    with pytest.raises(ValueError):
        main(["crawl"])
    with pytest.raises(ValueError):
        main(["folder", "only-input"])


def test_sequence_files_write_empty_routes(spark, tmp_path):
    # a made-up crawl holding a single HTML page, so two routes are empty
    page = b"HTTP/1.1 200 OK\r\n\r\n<html><body>x</body></html>"
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "one.warc").write_bytes(record(
        [("WARC-Type", "response"), ("WARC-Target-URI", "http://ex.example/"), ("WARC-Date", "2015-02-14T09:09:21Z"),
         ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(page)))], page))
    out = str(tmp_path / "run-")
    rows = jobs.crawl_to_sequence_files(spark, str(folder), out, run_stamp=7)
    assert [r.route for r in rows.collect()] == ["html"]
    for route in ("html", "plaintext", "others"):
        assert os.path.isdir(f"{out}7/{route}")
    assert jobs.read_sequence_files(spark, f"{out}7/others").count() == 0

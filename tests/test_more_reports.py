"""More reports against brute-force Python over the collected table rows, and round trips."""

import datetime as dt
import hashlib
import re
from collections import Counter, defaultdict

import pytest

from tests.conftest import tables_folder
from warcweave.formats import rtf
from warcweave.plans import captures, crawl_reports, folder_reports
from warcweave.plans import rtf as rtf_plan
from warcweave.tables import read_table

WELL_FORMED = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$")


def first(headers, name):
    for h in headers:
        if h.name is not None and h.name.lower() == name.lower():
            return h.value
    return None


def parse_time(value):
    if value is None or not WELL_FORMED.match(value):
        return None
    try:
        base = dt.datetime.strptime(value[:19], "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    frac = value[20:-1] if value[19] == "." else ""
    return base + dt.timedelta(microseconds=int((frac + "000000")[:6]) if frac else 0)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf_dir(request, data_root):
    """These checks run on the regular tables and on the copy with nulls and repeated rows."""
    return tables_folder(data_root, request.param)


@pytest.fixture(scope="module")
def recs(spark, sf_dir):
    rows = read_table(spark, sf_dir, "warc_records").dropDuplicates(["archive_path", "record_offset"]).collect()
    return {(r.archive_path, r.record_offset): r for r in rows}


def test_late_records_brute_force(spark, sf_dir, recs):
    files = {r.archive_path: r.modification_time for r in read_table(spark, sf_dir, "warc_files").collect()}
    want = set()
    for k, r in recs.items():
        t = parse_time(first(r.headers, "WARC-Date"))
        if t is None or k[0] not in files:
            continue
        lag = (files[k[0]] - t) // dt.timedelta(seconds=1)
        if lag > 7 * 24 * 3600:
            want.add((k, lag))
    got = {((r.archive_path, r.record_offset), r.lag_seconds) for r in crawl_reports.late_records(spark, sf_dir).collect()}
    assert got == want and got


def test_plain_text_round_trip(spark, sf_dir):
    docs = {r.path: bytes(r.content) for r in read_table(spark, sf_dir, "doc_files").collect()}
    rows = folder_reports.extract_plain_text(spark, sf_dir).collect()
    assert {r.charset for r in rows} >= {"UTF-8"}
    for r in rows:
        data = docs[r.path]
        for mark in (b"\xef\xbb\xbf", b"\xff\xfe", b"\xfe\xff"):
            if data.startswith(mark):
                data = data[len(mark):]
                break
        codec = {"windows-1252": "cp1252"}.get(r.charset, r.charset)
        assert r.content.encode(codec, errors="ignore") == bytes(b for b in data if codec != "cp1252" or b not in (0x81, 0x8D, 0x8F, 0x90, 0x9D))


def test_pdf_pages_join_to_document_text(spark, sf_dir):
    docs = {r.path: r.content for r in folder_reports.extract_pdf_text(spark, sf_dir).where("status = 'ok'").collect()}
    pages = defaultdict(list)
    for r in folder_reports.pdf_page_text(spark, sf_dir).collect():
        pages[r.path].append((r.page_number, r.page_text))
    assert set(pages) == set(docs)
    for path, ps in pages.items():
        assert [n for n, _ in sorted(ps)] == list(range(1, len(ps) + 1))
        assert " ".join(t for _, t in sorted(ps)).split() == docs[path].split()


def test_rtf_text():
    # a made-up RTF document
    doc = (b"{\\rtf1\\ansi\\ansicpg1252{\\fonttbl{\\f0 Arial;}}{\\*\\generator x;}"
           b"{\\b Pealkiri}\\par Esimene \\'f5un\\u8364?, {\\i kaldkiri}\\par\\tab l\\~opp\\}}")
    assert rtf.rtf_text(doc).split("\n") == ["Pealkiri", "Esimene õun€, kaldkiri", "l\u00a0opp}"]
    with pytest.raises(ValueError):
        rtf.rtf_text(b"not rtf")


def test_rtf_query(spark, sf_dir):
    rows = rtf_plan.extract_rtf_text(spark, sf_dir).collect()
    assert rows and all(r.status == "ok" and r.content for r in rows)
    assert Counter(r.source for r in rows)["file"] >= 1


def test_revisit_text_takes_the_originals_text(spark, sf_dir):
    links = {
        (r.archive_path, r.record_offset): (r.original_archive_path, r.original_record_offset)
        for r in crawl_reports.revisit_resolution(spark, sf_dir).collect() if r.original_archive_path is not None
    }
    texts = {(r.archive_path, r.record_offset): r.content for r in captures.table_capture_rows(spark, sf_dir).collect()}
    got = {(r.archive_path, r.record_offset): r.content for r in crawl_reports.revisit_text(spark, sf_dir).collect()}
    want = {k: texts[v] for k, v in links.items() if v in texts}
    assert got == want and got


def test_capture_index_written_for_lookups(spark, sf_dir, tmp_path):
    index = crawl_reports.capture_index(spark, sf_dir)
    crawl_reports.write_capture_index(index, str(tmp_path / "index"))
    back = spark.read.parquet(str(tmp_path / "index"))
    uri = index.where("target_uri is not null").first().target_uri
    hit = back.where(back.target_uri == uri)
    assert hit.count() == index.where(index.target_uri == uri).count()
    assert "PushedFilters: [IsNotNull(target_uri), EqualTo(target_uri" in hit._jdf.queryExecution().executedPlan().toString()


def _python_steps(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython")


def test_types_are_detected_once(spark, sf_dir):
    for report in (folder_reports.extract_docx_text, folder_reports.extract_html_text, folder_reports.container_members):
        assert _python_steps(report(spark, sf_dir)) <= 2, report.__name__

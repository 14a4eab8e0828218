"""Reports checked against brute-force Python over collected rows, and their laws."""

import hashlib
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_folder
from warcweave.formats import sniff
from warcweave.operators.detect import detect_mime
from warcweave.operators.records import with_record_fields
from warcweave.plans import captures, crawl_reports, folder_reports, store
from warcweave.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf_dir(request, data_root):
    """These checks run on the regular tables and on the copy with nulls and repeated rows."""
    return tables_folder(data_root, request.param)


@pytest.fixture(scope="module")
def rows(spark, sf_dir):
    df = captures.table_capture_rows(spark, sf_dir).cache()
    yield df
    df.unpersist()


def test_routes_are_disjoint_and_complete(spark, sf_dir, rows):
    def keys(df):
        return {(r[0], r[1]) for r in df.select("archive_path", "record_offset").collect()}

    parts = [keys(f(spark, sf_dir)) for f in (captures.route_html, captures.route_plaintext, captures.route_others)]
    assert sum(map(len, parts)) == rows.count()
    assert set().union(*parts) == keys(rows)


def test_error_rows_are_exactly_the_failed_rows(spark, sf_dir, rows):
    errors = captures.capture_error_rows(spark, sf_dir).collect()
    failed = rows.where(F.col("status").isin("parse_error", "too_long", "bad_record")).count()
    assert len(errors) == failed
    assert all(e.content_type == "ERROR" and e.route == "others" and e.content.startswith("ERROR: ") for e in errors)
    assert all(" | [" in e.content for e in errors)


def test_failure_report_totals(spark, sf_dir):
    report, totals = captures.capture_failure_report_with_totals(spark, sf_dir)
    n = report.count()
    got = totals.get
    assert got["rows"] == sum(got[s] for s in ("ok", "unsupported", "parse_error", "too_long", "bad_record"))
    assert n == got["parse_error"] + got["too_long"] + got["bad_record"]


def test_detection_agrees_with_python_on_all_payloads(spark, sf_dir):
    recs = with_record_fields(read_table(spark, sf_dir, "warc_records")).select("payload", detect_mime(F.col("payload")).alias("m"))
    docs = read_table(spark, sf_dir, "doc_files").select(F.col("content").alias("payload"), detect_mime(F.col("content")).alias("m"))
    for r in recs.unionByName(docs).collect():
        assert r.m == sniff.detect(bytes(r.payload)), bytes(r.payload)[:60]


def test_sample_by_route(spark, sf_dir, rows):
    a = crawl_reports.capture_sample_by_route(spark, sf_dir, k=7, seed=3).collect()
    n_per_route = Counter(r.route for r in rows.select("route").collect())
    got = Counter(r.route for r in a)
    assert got == {route: min(7, n) for route, n in n_per_route.items()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = crawl_reports.capture_sample_by_route(spark, sf_dir, k=7, seed=3).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    c = crawl_reports.capture_sample_by_route(spark, sf_dir, k=7, seed=4).collect()
    assert sorted(map(tuple, a)) != sorted(map(tuple, c))


def test_approx_distinct_within_ten_percent(spark, sf_dir):
    df = with_record_fields(read_table(spark, sf_dir, "warc_records")).dropDuplicates(["archive_path", "record_offset"])
    exact = {
        r.host: r.n for r in df.where((F.col("host") != "") & F.col("target_uri").isNotNull())
        .groupBy("host").agg(F.countDistinct("target_uri").alias("n")).collect()
    }
    for r in crawl_reports.approx_distinct_uris_per_host(spark, sf_dir).collect():
        assert abs(r.n_uris_approx - exact[r.host]) <= 0.1 * exact[r.host]


def _words(text):
    return len(text.split())


def test_text_length_quantiles_rank_error(spark, sf_dir, rows):
    lengths = defaultdict(list)
    for r in rows.where(F.col("status") == "ok").select("route", "content").collect():
        lengths[r.route].append(_words(r.content))
    for q in crawl_reports.text_length_quantiles(spark, sf_dir).collect():
        values = sorted(lengths[q.route])
        n = len(values)
        assert q.n_rows == n
        slack = max(1, math.ceil(0.01 * n))
        for p, got in ((0.5, q.p50), (0.9, q.p90), (0.99, q.p99)):
            rank = math.ceil(p * n)
            allowed = {values[i - 1] for i in range(max(1, rank - slack), min(n, rank + slack) + 1)}
            assert got in allowed


def test_keyword_search_brute_force(spark, sf_dir, rows):
    term = "  IKEEPI   bamieeus "
    want = {}
    for r in rows.where(F.col("status") == "ok").select("archive_path", "record_offset", "content").collect():
        hay = " ".join(r.content.casefold().split())
        n = hay.count("ikeepi bamieeus")
        if n:
            want[(r.archive_path, r.record_offset)] = n
    got = {(r.archive_path, r.record_offset): r.n_hits for r in crawl_reports.keyword_search(spark, sf_dir, term).collect()}
    assert got == want and got
    longer = crawl_reports.keyword_search(spark, sf_dir, term + "x").count()
    assert longer <= len(got)
    with pytest.raises(ValueError):
        crawl_reports.keyword_search(spark, sf_dir, "   ")


def test_exact_duplicate_texts_brute_force(spark, sf_dir, rows):
    groups = defaultdict(list)
    for r in rows.where((F.col("status") == "ok") & F.col("id").isNotNull()).select("id", "content").collect():
        t = " ".join(r.content.split())
        if t:
            groups[hashlib.sha1(t.encode()).hexdigest()].append(r.id)
    want = {h: (len(set(ids)), len(ids), min(ids)) for h, ids in groups.items() if len(set(ids)) >= 2}
    got = {r.text_sha1: (r.n_ids, r.n_records, r.example_id) for r in crawl_reports.exact_duplicate_texts(spark, sf_dir).collect()}
    assert got == want


def test_duplicate_files_brute_force(spark, sf_dir):
    groups = defaultdict(list)
    for r in read_table(spark, sf_dir, "doc_files").collect():
        if r.length > 0:
            groups[hashlib.sha256(bytes(r.content)).hexdigest()].append(r.path)
    want = {
        p: (h, len(ps), min(ps, key=lambda s: s.encode())) for h, ps in groups.items() if len(ps) > 1 for p in ps
    }
    got = {r.path: (r.content_sha256, r.group_size, r.first_path) for r in folder_reports.duplicate_files(spark, sf_dir).collect()}
    assert got == want


def test_latest_capture_per_url_brute_force(spark, sf_dir, rows):
    cands = rows.where(
        (F.col("status") == "ok") & F.col("warc_type").isin("response", "resource") & F.col("capture_time").isNotNull()
    ).collect()
    best = {}
    for r in cands:
        k = (r.capture_time, r.archive_path, r.record_offset)
        if r.target_uri not in best or k > best[r.target_uri][0]:
            best[r.target_uri] = (k, r.id)
    got = {r.target_uri: r.id for r in crawl_reports.latest_capture_per_url(spark, sf_dir).collect()}
    assert got == {u: v[1] for u, v in best.items()}


def test_summary_laws(spark, sf_dir, rows):
    n = rows.count()
    hs = crawl_reports.host_capture_summary(spark, sf_dir).collect()
    assert sum(r.n_records for r in hs) == n
    assert all(r.n_html + r.n_plaintext + r.n_others == r.n_records for r in hs)
    assert sum(r.n_captures for r in crawl_reports.route_mime_summary(spark, sf_dir).collect()) == n
    inv = folder_reports.file_type_inventory(spark, sf_dir).collect()
    assert sum(r.n_files for r in inv) == read_table(spark, sf_dir, "doc_files").count()


def test_text_limit_is_exact_and_monotone(spark, sf_dir):
    small = {r.path: r.status for r in folder_reports.extract_file_text_capped(spark, sf_dir, 5000).collect()}
    big = {r.path: r.status for r in folder_reports.extract_file_text_capped(spark, sf_dir).collect()}
    assert all(not (big[p] == "too_long" and small[p] == "ok") for p in big)
    assert big["/srv/dokumendid/arhiiv/partii-000/piirid/pikk-100000.txt"] == "ok"
    assert big["/srv/dokumendid/arhiiv/partii-000/piirid/pikk-100001.txt"] == "too_long"
    sentinel = {r.path: r.text for r in folder_reports.file_failed_sentinel(spark, sf_dir).collect()}
    assert sentinel["/srv/dokumendid/arhiiv/partii-000/piirid/pikk-100001.txt"] == "FAILED"


def test_store_merge_keeps_every_key(spark, sf_dir):
    merged = store.text_store_upsert(spark, sf_dir)
    keys = {r.row_key for r in merged.collect()}
    stored = {r.row_key for r in read_table(spark, sf_dir, "text_store").select("row_key").collect()}
    crawled = {r.id for r in store.crawl_picks(captures.table_capture_rows(spark, sf_dir)).collect()}
    assert keys == stored | crawled
    assert merged.count() == len(keys)
    changes = Counter(r.change for r in store.store_change_report(spark, sf_dir).collect())
    assert set(changes) <= {"new", "changed", "unchanged"} and changes["new"] > 0


def test_store_merge_written_and_rerun(spark, sf_dir, tmp_path):
    import datetime as dt

    run = dt.datetime(2015, 4, 1, 12, 0, 0)
    caps = captures.table_capture_rows(spark, sf_dir)
    first = store.merge_crawl_into_store(spark, f"{sf_dir}/text_store.parquet", caps, str(tmp_path / "v1"), run)
    rows1 = sorted(map(tuple, first.collect()), key=str)
    again = store.merge_crawl_into_store(spark, f"{sf_dir}/text_store.parquet", caps, str(tmp_path / "v1"), run)
    assert sorted(map(tuple, again.collect()), key=str) == rows1
    crawled = {r.id for r in store.crawl_picks(caps).collect()}
    assert all(r[4] == run for r in rows1 if r[0] in crawled)
    # merging the same crawl into the new version changes nothing but nothing is lost either
    second = store.merge_crawl_into_store(spark, str(tmp_path / "v1"), caps, str(tmp_path / "v2"), run)
    assert sorted((r.row_key, r.content) for r in second.collect()) == sorted((r[0], r[2]) for r in rows1)

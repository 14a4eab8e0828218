"""Links, link ranks and ranked search against plain Python."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_folder
from warcweave.formats.links import absolute_uri, page_links
from warcweave.formats.markup import html_text
from warcweave.plans import captures, links, search
from warcweave.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sf_dir(request, data_root):
    return tables_folder(data_root, request.param)


# The examples of RFC 3986 section 5.4, without fragments.
@pytest.mark.parametrize(
    ("reference", "target"),
    [
        ("g:h", "g:h"), ("g", "http://a/b/c/g"), ("./g", "http://a/b/c/g"), ("g/", "http://a/b/c/g/"), ("/g", "http://a/g"), ("//g", "http://g"),
        ("?y", "http://a/b/c/d;p?y"), ("g?y", "http://a/b/c/g?y"), ("#s", "http://a/b/c/d;p?q"), ("g#s", "http://a/b/c/g"), (";x", "http://a/b/c/;x"),
        ("", "http://a/b/c/d;p?q"), (".", "http://a/b/c/"), ("./", "http://a/b/c/"), ("..", "http://a/b/"), ("../g", "http://a/b/g"), ("../..", "http://a/"),
        ("../../g", "http://a/g"), ("../../../g", "http://a/g"), ("/./g", "http://a/g"), ("/../g", "http://a/g"), ("g.", "http://a/b/c/g."), ("..g", "http://a/b/c/..g"),
        ("./../g", "http://a/b/g"), ("./g/.", "http://a/b/c/g/"), ("g/./h", "http://a/b/c/g/h"), ("g/../h", "http://a/b/c/h"), ("g;x=1/../y", "http://a/b/c/y"),
        ("g?y/../x", "http://a/b/c/g?y/../x"), ("http:g", "http:g"),
    ],
)
def test_references(reference, target):
    assert absolute_uri(reference, "http://a/b/c/d;p?q") == target


def test_links_of_a_page():
    page = """<title><a href=no></title><!-- <a href="no"> --><script>"<a href='no'>"</script><![if x]><A HREF=" one&amp;two ">x</A>
    <a name=here><a href="#top">top</a><a href='http://b.example/x y#z'/><a href=one&amp;two>"""
    assert page_links(page, "http://a.example") == ["http://a.example/one&two", "http://a.example", "http://b.example/x y", "http://a.example/one&two"]
    assert page_links('<a href="x"><base href="/sub/"><base href="/no/">', "http://a.example/p") == ["http://a.example/sub/x"]


def test_links_of_metadata_records(spark, sf_dir):
    rows = [r for r in links.crawl_links(spark, sf_dir).collect()]
    by_record = defaultdict(list)
    for r in rows:
        by_record[r.archive_path, r.record_offset, r.origin].append((r.link_index, r.target_uri))
    want = {}
    for r in read_table(spark, sf_dir, "warc_records").collect():
        kind = next((h.value for h in r.headers if (h.name or "").lower() == "warc-type"), None)
        if (kind or "").lower() == "metadata" and r.block:
            lines = [x[8:].split() for x in bytes(r.block).decode("utf-8", "replace").split("\n") if x.lower().startswith("outlink:")]
            found = [" ".join(x[:-2]) for x in lines if len(x) > 2]
            if found:
                want[r.archive_path, r.record_offset, "metadata"] = list(enumerate(found))
    assert {k: sorted(v) for k, v in by_record.items() if k[2] == "metadata"} == want
    pages = {(r.archive_path, r.record_offset): r for r in captures.table_capture_rows(spark, sf_dir).where("mime = 'text/html' and status <> 'bad_record'").collect()}
    found = {k: list(enumerate(page_links(r.content, r.target_uri))) for k, r in pages.items()}
    assert {k[:2]: sorted(v) for k, v in by_record.items() if k[2] == "html"} == {k: v for k, v in found.items() if v}


def test_comparable_uris(spark):
    uris = {
        "HTTP://User@A.Example:80#x": "http://User@a.example:80/", "https://a.example/B?C#d": "https://a.example/B?C", "http://[::1]/": "http://[::1]/",
        "mailto:A@b.example": "mailto:A@b.example", "no scheme": None,
    }
    rows = spark.createDataFrame(list(uris.items()), "uri string, want string").select("want", links.comparable_uri(F.col("uri")).alias("found")).collect()
    assert all(r.want == r.found for r in rows)


def test_uncaptured_links(spark, sf_dir):
    rows = links.uncaptured_links(spark, sf_dir).collect()
    form = lambda uri: re.sub(r"^([^:]+)://([^/?#]*)", lambda m: m[0].lower(), uri.split("#")[0])
    form_of = lambda uri: re.sub(r"^([^:/]+://[^/?]*)(?=\?|$)", r"\1/", form(uri))
    counts = Counter(form_of(r.target_uri) for r in links.crawl_links(spark, sf_dir).collect() if re.match("https?://[^/?#:]", r.target_uri, re.I))
    captured = {form_of(r.target_uri) for r in captures.with_record_fields(read_table(spark, sf_dir, "warc_records")).where("warc_type in ('response', 'revisit', 'resource') and target_uri is not null").select("target_uri").collect()}
    assert {r.target_uri: r.n_links for r in rows} == {uri: n for uri, n in counts.items() if uri not in captured}
    assert all(r.n_pages <= r.n_links and r.host == r.host.lower() for r in rows)


def test_link_rank(spark):
    """Made-up hosts; the exact ranks come from a dense system of equations."""
    pairs = [("a", "b"), ("a", "b"), ("b", "c"), ("c", "a"), ("a", "d"), ("e", "e"), ("e", "a"), ("f", "f"), ("", "a"), (None, "b"), ("a", None)]
    names = "abcdef"
    edges = {(s, t) for s, t in pairs if s and t and s != t}
    matrix = np.zeros((6, 6))
    for i, source in enumerate(names):
        targets = [names.index(t) for s, t in edges if s == source]
        matrix[targets or slice(None), i] = 1 / (len(targets) or 6)
    exact = np.linalg.solve(np.eye(6) - 0.85 * matrix, np.full(6, 0.15 / 6))
    frame = spark.createDataFrame(pairs, "source string, target string")
    rows = {r.host: r for r in links.link_rank(frame).collect()}
    assert sorted(rows) == list(names)
    for name, rank in zip(names, exact, strict=True):
        assert rows[name].rank == pytest.approx(rank, rel=5e-4)
        assert rows[name].n_in == sum(t == name for _, t in edges) and rows[name].n_out == sum(s == name for s, _ in edges)
    assert links.link_rank(frame.limit(0)).count() == 0


def test_ranked_search(spark, sf_dir, tmp_path):
    docs = {}
    for r in captures.table_capture_rows(spark, sf_dir).where("status = 'ok'").collect():
        text = html_text(r.content) if r.mime == "text/html" else r.content or ""
        docs[r.archive_path, r.record_offset] = re.findall(r"[^\W_]+", text.lower())
    common = Counter(x for words in docs.values() for x in set(words) if x.isascii() and len(x) > 3).most_common(30)
    query = [common[3][0], common[-1][0]]
    path = str(tmp_path / "index")
    search.write_term_index(captures.table_capture_rows(spark, sf_dir), path)
    rows = search.search_index(spark, path, f"{query[0].upper()}, {query[1]} {query[0]}", 8).collect()
    mean = sum(map(len, docs.values())) / len(docs)
    scores = Counter()
    for term in query:
        n = sum(term in words for words in docs.values())
        for key, words in docs.items():
            if f := words.count(term):
                scores[key] += math.log(1 + (len(docs) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len(words) / mean)
    best = sorted(scores.values(), reverse=True)[:8]
    assert [r["rank"] for r in rows] == list(range(1, len(best) + 1))
    assert [r.score for r in rows] == pytest.approx(best, rel=1e-2)
    with pytest.raises(ValueError):
        search.search_index(spark, path, " - ")


def test_term_index_names_captures_by_number(spark, tmp_path):
    rows = [("a.warc", 0, "http::a::/::::1", "Sõna sõna, teine 2"), ("a.warc", 1, "http::a::/b::::1", "teine"), ("b.warc", 0, "http::b::/::::1", " - "), ("b.warc", 1, None, None)]
    found = spark.createDataFrame(rows, "archive_path string, record_offset long, id string, content string")
    path = str(tmp_path / "index")
    search.write_term_index(found.withColumns({"mime": F.lit("text/plain"), "status": F.lit("ok")}), path)
    terms = spark.read.parquet(f"{path}/terms")
    assert {name for name, kind in terms.dtypes if kind == "string"} == {"term"}
    documents = spark.read.parquet(f"{path}/documents")
    assert documents.count() == 4
    counts = terms.join(documents.select("document", "archive_path", "record_offset"), "document").collect()
    assert sorted((r.term, r.archive_path, r.record_offset, r.n_terms, r.n) for r in counts) == [("2", "a.warc", 0, 4, 1), ("sõna", "a.warc", 0, 4, 2), ("teine", "a.warc", 0, 4, 1), ("teine", "a.warc", 1, 1, 1)]
    assert [(r.rank, r.archive_path, r.record_offset) for r in search.search_index(spark, path, "teine").collect()] == [(1, "a.warc", 1), (2, "a.warc", 0)]


def test_pages_reach_python_workers_in_small_batches(spark):
    pages = spark.range(0, 3000, 1, 1).select(F.lit("a").alias("archive_path"), F.col("id").alias("record_index"), F.lit("i").alias("id"), F.lit("text/html").alias("mime"), F.lit("html").alias("route"), F.concat(F.lit("<p>"), F.repeat(F.lit("x"), F.lit(10_000))).alias("content"))
    texts = search.page_text(pages).select("text")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    found = [r.size for r in texts.mapInArrow(sizes, "size long").collect()]
    assert sum(found) >= 30_000_000 and max(found) < 8_000_000

"""Operators on single texts against plain Python, on small rows that hold the odd cases."""

import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from warcweave.llm import bloom, main_text, personal_data, quality_rules, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up texts: null, empty, repeated, very long, with clashing columns."""
    texts = [
        None, "", " \n\t ", "one", "a b c a b c", "x " * 30_000, "same line\nsame line\n\nsame line ",
        "mail a.b@c.example, a@b.c%x@d.e @@ 1.2.3.4.5 256.1.1.1 \U0001f600 +1 (663) 555-6869 and 4111 1111-1111 1111",
        'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" end', "1" * 50_000, "a" * 50_000, "a b c a b c",
    ]
    rows = [(i, t, "clash", 7) for i, t in enumerate(texts)] + [(3, "one", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, n_words int")


def test_statistics(odd_docs):
    rows = quality_rules.text_statistics(odd_docs).collect()
    assert len(rows) == 13
    for r in rows:
        text = r.row.text or ""
        words = WORD.findall(text)
        runs = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {j for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected


def test_rules_separate_held_out_examples(spark):
    """Bad examples have many symbols or short words; every seventh text has a wrong label."""
    ids = spark.range(3000).withColumnRenamed("id", "doc_id")
    noise = F.pmod(F.xxhash64("doc_id"), F.lit(100))
    stats = ids.select("doc_id", F.lit(100).alias("n_words"), F.when(noise < 20, 200).otherwise(500 + noise).alias("word_chars"), F.when(noise > 80, 60).otherwise(noise % 3).alias("n_symbols"))
    stats = stats.withColumns({c: F.lit(0) for c in ("n_dup_lines", "n_repeat_words", "n_capitals", "n_exclamations")}).withColumn("n_lines", F.lit(1))
    examples = stats.withColumn("good", F.when((noise < 20) | (noise > 80), 0).otherwise(1))
    rules = quality_rules.learned_rules(examples)
    assert examples.where((quality_rules.rejected(rules) > 0) != (F.col("good") == 0)).count() == 0
    assert quality_rules.learned_rules(examples.where("good = 1")) == []
    assert quality_rules.learned_rules(examples.where("good is null")) == []


def test_rules_find_rare_kinds_beside_an_outlier(spark):
    """One text in a hundred is bad by its symbols, one in a hundred by its short words, and one has a huge value."""
    ids = spark.range(6000).withColumnRenamed("id", "doc_id")
    kind = F.col("doc_id") % 100
    symbols = F.when(F.col("doc_id") == 7, 10**9).when(kind == 7, 20 + F.col("doc_id") % 9).otherwise(F.col("doc_id") % 7)
    stats = ids.select("doc_id", F.lit(100).alias("n_words"), F.when(kind == 9, 150).otherwise(500 + kind).alias("word_chars"), symbols.alias("n_symbols"))
    stats = stats.withColumns({c: F.lit(0) for c in ("n_dup_lines", "n_repeat_words", "n_capitals", "n_exclamations")}).withColumn("n_lines", F.lit(1))
    # most bad texts have repeated lines
    stats = stats.withColumn("n_dup_lines", F.when(kind >= 60, 1).otherwise(0))
    examples = stats.withColumn("good", F.when((kind == 7) | (kind == 9) | (kind >= 60), 0).otherwise(1))
    rules = quality_rules.learned_rules(examples)
    assert examples.where((quality_rules.rejected(rules) > 0) != (F.col("good") == 0)).count() == 0


def _base_spans(text):
    digits = lambda x: re.sub("[^0-9]", "", x)

    def luhn(x):
        return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(x))) % 10 == 0

    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) <= 255 for p in x.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda x: 14 <= len(digits(x)) <= 19 and luhn(digits(x))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 10 <= len(digits(x)) <= 15),
    ]
    spans = [(m.start(), k, m.end(), kind) for k, (kind, pattern, valid) in enumerate(kinds) for m in re.finditer(pattern, text) if valid(m.group())]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))


def test_personal_data(odd_docs):
    found = personal_data.found_spans(odd_docs)
    classifier = personal_data.trained_classifier(found)
    rows = found.select("row", personal_data.listed(F.col("base")).alias("base"), personal_data.redacted(personal_data.all_spans(classifier), F.col("text")).alias("masked")).collect()
    for r in rows:
        if r.row.doc_id != 10:  # a plain pattern takes minutes on it
            assert r.base == _base_spans(r.row.text or ""), r.row.doc_id
    masked = {r.row.doc_id: r.masked for r in rows}
    assert masked[7].startswith("mail <EMAIL>, <EMAIL>") and "<PHONE> and <CARD>" in masked[7]
    assert masked[3] == "one" and masked[0] == ""
    assert personal_data.trained_classifier(found.where("row.doc_id < 3")) is None


def test_secrets_are_learned_without_labels(spark):
    """Made-up access tokens among serial numbers and dates."""
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    texts = [(i, f'word token = "{key(i)}" word' if i % 2 else f"see version release-{i % 90 + 10} of 2015-02-14 on page") for i in range(400)]
    found = personal_data.found_spans(spark.createDataFrame(texts, "doc_id long, text string"))
    spans = personal_data.all_spans(personal_data.trained_classifier(found))
    rows = found.select("row.doc_id", personal_data.listed(spans).alias("spans")).collect()
    assert all(r.spans == ("secret:14:54" if r.doc_id % 2 else "") for r in rows)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("plain &amp; simple", "plain & simple"),
        ("<p>one<br>two  <b>three<p>four", "one two three\n\nfour"),
        ("<nav><a href=/>home</a></nav><article><h1>Title</h1><p>Short.</p></article><footer>&copy;</footer>", "Title\n\nShort."),
        ('<body class="has-sidebar"><div class="cookie-notice">We use cookies</div><article><header><h1>T</h1></header><p>a &lt; b</p></article><div id="comments"><p>' + "nice " * 500 + "</p></div>", "T\n\na < b"),
        ('<div class="content"><p>Long enough text of an article.</p><form>Join <input></form><script>var x = "<p>no</p>"</script></div><aside>Links</aside>', "Long enough text of an article."),
    ],
)
def test_main_text(page, text):
    assert main_text.main_text(page) == text


def test_secrets_of_other_shapes(spark):
    """Made-up credentials and account numbers among access tokens, serial numbers and dates."""
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    texts = [f'word token = "{key(i)}" word' if i % 2 else f"see version release-{i % 90 + 10} of 2015-02-14 on page" for i in range(400)]
    secrets = ["wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY", "GB29 NWBK 6016 1331 9268 19", "hunter2", "correct horse", "swordfish"]
    shown = ["the key {} is old", "pay to {} today", "use pwd={} here", 'set "password": "{}", then', "Password: {}. Then"]
    texts += [x.format(y) for x, y in zip(shown, secrets, strict=True)]
    found = personal_data.found_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    spans = personal_data.all_spans(personal_data.trained_classifier(found))
    masked = {r.doc_id: r.masked for r in found.select("row.doc_id", personal_data.redacted(spans, F.col("text")).alias("masked")).collect()}
    assert [masked[400 + i] for i in range(5)] == [x.format("<SECRET>") for x in shown]
    assert all(masked[i] == ('word token = "<SECRET>" word' if i % 2 else texts[i]) for i in range(400))


_STORY = "<p>" + "A long paragraph of the story. " * 8 + "</p>"


@pytest.mark.parametrize(
    "page",
    [
        "<body><form id=aspnet><div class=menu><a href=/>Home</a></div><div>%s</div></form>",
        '<div class="layout has-sidebar"><div class="sidebar">About us</div><div><div>%s</div></div></div>',
        '<div class="search-page"><div><div>%s</div></div></div><div class="footer">Imprint</div>',
        '<nav><a href=/>Home</a></nav><article class="post no-comments">%s</article>',
        '<article class="comments-open">%s</article><div class="comments"><p>Nice</p></div>',
        '<div id="comments-page"><form><div class="widget">%s</div></form></div>',
    ],
)
def test_main_text_in_blocks_named_after_other_parts(page):
    assert main_text.main_text(page % (3 * _STORY)) == "\n\n".join([_STORY[3:-4].strip()] * 3)


def test_main_text_in_many_marked_blocks():
    page = "<nav><a href=/>Home</a></nav>" + f'<div class="widget">{_STORY}</div>' * 6
    assert main_text.main_text(page).count("paragraph") == 48


def test_main_text_without_buttons():
    page = f"<article>{_STORY}<button class='x'>Click <b>me</b></button>{_STORY}<button>{_STORY}</article>"
    assert main_text.main_text(page) == "\n\n".join([_STORY[3:-4].strip()] * 3)


def test_main_text_takes_any_string():
    for page in ("<" * 20_000, "<div>" * 5_000 + "x", '<a b="', "</p></div>x", "<!-- open", "<script>open", "<button>x" * 20_000):
        assert isinstance(main_text.main_text(page), str)


def test_main_text_of_a_table(spark):
    pages = spark.createDataFrame([(1, None, "old"), (2, "<p>new", "old"), (2, "<p>new", "old")], "page_id long, html string, text string")
    assert sorted(main_text.with_main_text(pages).collect()) == [(1, "", 0), (2, "new", 3), (2, "new", 3)]


def test_url_verdicts(spark):
    urls = [None, "no scheme", "http://A.example.org/es/x", "https://x.net/a/?utm_source=f#top", "http://www.x.net:80/a", "http://x.net/b", "http://x.net/a?q=1", "http://x.net/a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("http://x.net/a",), ("http://x.net/a/",), (None,)], "url string")
    rules = [url_filter.Rule("allow", "org"), url_filter.Rule("block", "example.org", "/es/")]
    rows = {r.page_id: r for r in url_filter.judged_urls(pages, listed, rules).collect()}
    assert len(rows) == len(urls)
    assert [rows[i].verdict for i in range(8)] == ["allow", "allow", "block", "block", "block", "allow", "allow", "block"]
    assert (rows[0].host, rows[1].path, rows[2].host, rows[2].rule) == ("", "", "a.example.org", "example.org/es/")
    assert url_filter.judged_urls(pages, listed.limit(0), []).where("verdict = 'block'").count() == 0


def test_filter_has_every_key(spark):
    keys = spark.range(5000).select(F.xxhash64("id").alias("key"))
    words = bloom.filter_words(keys, F.col("key")).scalar()
    assert keys.where(bloom.may_contain(words, F.col("key"))).count() == 5000
    others = spark.range(10_000, 20_000).select(F.xxhash64("id").alias("key"))
    assert others.where(bloom.may_contain(words, F.col("key"))).count() < 1000
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c"), (1, "d")], "doc_id long, text string")
    assert sorted(r.text for r in bloom.without(docs, docs.where("doc_id = 1")).collect()) == ["b", "c"]


def test_texts_with_many_matches(spark):
    """Thousands of made-up addresses in one text, with secrets between and around them."""
    parts = [f"é a{i}@b.example 10.0.{i % 300}.1 +1 (663) 555-{i % 10_000:04}" + (f' token = "{i:06}x{i}y{i}"' if i % 50 == 0 else "") for i in range(6000)]
    text = "\n".join(parts)
    found = personal_data.found_spans(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    spans = personal_data.all_spans(personal_data.trained_classifier(found))
    row = found.select(personal_data.listed(F.col("base")).alias("base"), spans.alias("spans"), personal_data.redacted(spans, F.col("text")).alias("masked")).first()
    assert row.base == _base_spans(text)
    masked, at = [], 0
    for x in row.spans:
        if x.start >= at:
            masked += [text[at : x.start], f"<{personal_data.KINDS[x.kind].upper()}>"]
        at = max(at, x.end)
    assert row.masked == "".join(masked) + text[at:]
    assert row.masked.count("<SECRET>") == 120

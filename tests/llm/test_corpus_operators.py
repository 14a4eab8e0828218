"""Operators on whole corpora against brute force, round trips and held-out documents."""

import math
import os
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from warcweave.llm import fixity, language_model, languages, ngram_join, packing, tiling
from warcweave.llm.scratch import written


def _prose(rng, n, words=300):
    return [f"w{rng.randrange(words)}" for _ in range(n)]


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts: near and exact copies at all distances, nulls, empty and short ones, a repeated row."""
    rng = random.Random(3)
    texts = [None, "", "  ", "Two words", "two  WORDS", "one"]
    for _ in range(25):
        text = _prose(rng, rng.choice([6, 30, 200]))
        texts.append(" ".join(text))
        for _ in range(rng.randrange(8)):
            copy = list(text)
            for _ in range(rng.randrange(1 + len(text) // 25)):
                copy[rng.randrange(len(copy))] = f"new{rng.random()}"
            texts.append("\n".join(copy))
    rows = [(i, t) for i, t in enumerate(texts)] + [(5, "one")]
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(3)


def test_near_duplicates(corpus):
    for n, percent in ((4, 85), (5, 80), (1, 50)):
        members, _ = ngram_join.similar_texts(corpus, n, percent)
        found = members.collect()
        sets = {}
        for r in corpus.collect():
            w = (r.text or "").lower().split()
            sets[r.doc_id] = {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()
        group = {i: i for i in sets}
        for a, b in combinations(sorted(sets), 2):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
        assert len(found) == len(sets) + 1
        assert all((r.n_shingles, r.component_id) == (len(sets[r.doc_id]), group[r.doc_id]) for r in found)


def test_near_duplicates_of_nothing(corpus):
    members, links = ngram_join.similar_texts(corpus.limit(0))
    assert members.count() == links.count() == 0


def test_tiles_cover_reordered_passages():
    item = np.arange(20, dtype=np.uint64)
    other = np.arange(100, 130, dtype=np.uint64)
    assert tiling.tile_lengths(item, np.concatenate([other, item[12:], other, item[:12]]), 5) == [12, 8]
    assert tiling.tile_lengths(item, np.concatenate([item, item]), 5) == [20]
    assert tiling.tile_lengths(item, item[:4], 5) == [] and tiling.tile_lengths(item[:0], item, 5) == []


def test_leaked_items(spark):
    rng = random.Random(4)
    items = [_prose(rng, 40, 10**6) for _ in range(10)]
    clean = [" ".join(_prose(rng, 300, 10**6)) for _ in range(20)]
    docs = [(i, t) for i, t in enumerate(clean)]
    docs.append((100, clean[0] + " " + ", ".join(items[3]).upper()))
    docs.append((101, " ".join(items[4][20:]) + " " + clean[1] + "\n" + " ".join(items[4][:20])))
    docs.append((102, clean[2] + " " + " ".join(items[5][:12])))
    docs += [(100, docs[20][1]), (103, None), (None, " ".join(items[1])), (104, "")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(50, None), (51, "too short"), (3, " ".join(items[3]))], "item_id int, text string")
    rows = tiling.leaked_items(docs, bench).orderBy("doc_id").collect()
    assert [(r.doc_id, r.item_id, r.n_tiles, r.n_words) for r in rows] == [(100, 3, 1, 40), (101, 4, 2, 40)]
    assert tiling.leaked_items(docs, bench.limit(0)).count() == 0


def test_leaked_items_in_scripts_without_blanks(spark):
    """Made-up passages in Chinese, Japanese and Thai, and one whose words only Unicode punctuation parts."""
    items = ["光在真空中的速度是多少请用米每秒回答", "日本で一番高い山は何メートルですか", "เมืองหลวงของประเทศไทยคือเมืองอะไร", "one two three four five six seven"]
    docs = [f"前文没有关系{x}。后文也没有关系" for x in items[:3]] + ["start—one—two…three“four”five\u3000six\u00a0seven—end", "这里只有别的内容没有任何题目"]
    rows = tiling.leaked_items(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.n_tiles, r.coverage) for r in rows) == [(i, i, 1, 1.0) for i in range(4)]


def test_packing_round_trip(corpus):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    odd = corpus.sparkSession.createDataFrame([(1000, "a  b\n c <|endoftext|> d "), (1001, "long words " * 3000), (1002, "é中 \U0001f600 x")], corpus.schema)
    docs = corpus.unionByName(odd)
    coder = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    expected = {r.doc_id: [*coder.encode(r.text or "", add_special_tokens=False).ids, 0] for r in docs.collect()}
    rows = packing.packed(packing.token_pieces(docs, folder)).collect()
    places = {}
    for r in rows:
        ids = expected[r.doc_id][r.start : r.start + r.length]
        assert len(ids) == r.length and zlib.crc32(np.array(ids, "<u4").tobytes()) == r.ids_crc32
        places.setdefault(r.sequence_id, []).append((r.offset, r.offset + r.length))
    for spans in places.values():
        spans.sort()
        assert [0, *(b for _, b in spans)][:-1] == [a for a, _ in spans] and spans[-1][1] <= 2048
    assert sum(r.length for r in rows) == sum(map(len, expected.values())) + len(expected[5])
    sequences = packing.packed_sequences(docs, folder).collect()
    assert sum(r.n_tokens for r in sequences) == sum(r.length for r in rows) and max(r.n_tokens for r in sequences) <= 2048


def test_open_bins_close_the_fullest():
    bins = packing.OpenBins(10, 2)
    assert [bins.place(n) for n in (6, 7, 3, 8, 9, 4)] == [(0, 0), (1, 0), (1, 7), (2, 0), (3, 0), (0, 6)]
    assert bins.closed == [1, 3, 0]


def test_languages_of_held_out_texts(spark):
    rng = random.Random(5)
    syllables = {"aa": "ka lo mi re tun".split(), "bb": "sch ver üb ein ung".split(), "cc": "да не ко ту ри".split()}
    text = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(n))
    train = spark.createDataFrame([(i, text(lang, 60), lang) for i in range(60) for lang in syllables] + [(1, None, "aa"), (2, "x", None)], "doc_id long, text string, lang string")
    model = languages.trained_centroids(train)
    tests = [(i, text(lang, 40).upper() if i % 2 else text(lang, 40), lang) for i, lang in enumerate([*syllables] * 10)] + [(100, None, "und"), (101, "12 !", "und"), (102, "", "und")]
    found = {r.doc_id: r for r in languages.with_language(spark.createDataFrame(tests, train.schema), model).collect()}
    assert all(found[i].lang_pred == lang and 0 <= found[i].score <= 1 for i, _, lang in tests)
    nothing = languages.with_language(train, languages.trained_centroids(train.limit(0))).select("lang_pred").distinct().collect()
    assert [r[0] for r in nothing] == ["und"]


def test_language_model(corpus):
    trains = F.col("doc_id") % 4 != 0
    rows = language_model.scored_texts(corpus, trains, block_bytes=4000).collect()
    texts = [(r.doc_id, (r.text or "").encode().lower().split() + [None]) for r in corpus.collect()]
    counts = Counter(w for i, text in texts if i % 4 for w in text)
    total, known = sum(counts.values()), len(counts)
    by_id = dict(texts)
    assert len(rows) == len(texts)
    for r in rows:
        text = by_id[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (known + 1))) for w in text)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(text), sum(counts[w] > 0 for w in text), total)
        assert r.base_score == pytest.approx(base, rel=1e-9) and math.isfinite(r.score) and r.score <= 0


def test_language_model_learns_nothing_from_other_texts(spark):
    rng = random.Random(8)
    texts = [" ".join(_prose(rng, 30)) for _ in range(200)]
    scores = []
    for other in ("w1 w2 w3 " * 50, "unseen words only " * 50):
        docs = spark.createDataFrame([(i, x if i % 4 else other) for i, x in enumerate(texts)], "doc_id long, text string")
        scores.append({r.doc_id: r.score for r in language_model.scored_texts(docs, F.col("doc_id") % 4 != 0).collect() if r.doc_id % 4})
    assert scores[0] == pytest.approx(scores[1], rel=1e-9)


def test_mixture_weights_are_shares():
    weights = language_model.mixture_weights(np.array([5 * 160**2 + 10 * 160 + 40]), np.array([1000]), 50)
    assert np.allclose(weights.sum(axis=1), 1) and weights[5][0] > 0.9


def test_pipeline_filters_rows_with_repeated_and_missing_ids(spark, tmp_path):
    """Made-up documents: some have no id, and some were loaded twice."""
    rng = random.Random(6)
    good = [" ".join(_prose(rng, 80, 10**5)) for _ in range(90)]
    bad = [" ".join(f"{w} #$%" for w in _prose(rng, 60, 10**5)) for _ in range(60)]
    item = " ".join(_prose(rng, 40, 10**5))
    texts = good + bad
    rows = [(i, x) for i, x in enumerate(texts)] + [(5, good[5])] * 2 + [(None, good[6]), (None, bad[0] + " more"), (None, good[7] + " " + item), (None, "alone " + good[8][:200])]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 90)) for i in range(150)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for stage in (corpus_pipeline.keep_good_documents, corpus_pipeline.drop_benchmark_leaks, corpus_pipeline.keep_one_of_each_group):
        docs = written(stage(spark, docs, folder), "stage")
    left = Counter((r.doc_id, r.text) for r in docs.collect())
    assert left == Counter([*enumerate(good), rows[-1]])


def test_fixity(spark):
    """Made-up archives over several offset ranges, with records changed, lost and added."""
    records = [(f"a{k}", i * 70_000, bytes([k, i % 251])) for k in range(3) for i in range(1200)] + [("a0", 0, b"\0\0"), ("b", 5, None)]
    replica = [r for r in records if r[:2] != ("a1", 140_000)]
    replica = [(a, o, b"bad" if (a, o) in {("a0", 70_000), ("a2", 1199 * 70_000)} else x) for a, o, x in replica] + [("a1", 3, b"new"), ("c", 1, b"c")]
    hashes = [fixity.record_hashes(spark.createDataFrame(x, "archive_path string, record_offset long, record binary"), F.col("record")) for x in (records, replica)]
    found = {(r.archive_path, r.record_offset, r.status) for r in fixity.damaged_records(*hashes).collect()}
    assert found == {("a0", 70_000, "changed"), ("a2", 1199 * 70_000, "changed"), ("a1", 140_000, "missing"), ("a1", 3, "added"), ("c", 1, "added")}
    assert fixity.damaged_records(hashes[0], hashes[0]).count() == 0
    assert fixity.damaged_records(hashes[0].limit(0), hashes[0].limit(0)).count() == 0


def test_fixity_of_replicas_that_lost_bytes(spark):
    """A record cut out of an archive moves all that follow; made-up records of several lengths, some of them equal."""
    sizes = [900 + 37 * (i % 7) for i in range(6000)]
    whole = [(i, b"same" if i % 10 == 3 else b"%d" % i, size) for i, size in enumerate(sizes)]

    def hashes(records):
        rows = []
        for archive in ("a", "b"):
            at = 0
            for _, data, size in records[archive]:
                rows.append((archive, at, data))
                at += size
        return fixity.record_hashes(spark.createDataFrame(rows, "archive_path string, record_offset long, record binary"), F.col("record"))

    places = [sum(sizes[:i]) for i in (2000, 3500, 4001)]
    cut = [r for r in whole if r[0] != 2000]
    cut = [(i, b"bad", size + 5) if i == 3500 else (i, b"worse", size) if i == 4001 else (i, data, size) for i, data, size in cut]
    original = hashes({"a": whole, "b": whole})
    found = fixity.damaged_records(original, hashes({"a": cut, "b": whole})).collect()
    assert sorted((r.archive_path, r.record_offset, r.status) for r in found) == [("a", places[0], "missing"), ("a", places[1], "changed"), ("a", places[2], "changed")]
    back = fixity.damaged_records(hashes({"a": whole[:5], "b": []}), hashes({"a": [whole[0], (9, b"new", 50), *whole[1:5]], "b": []})).collect()
    assert [(r.record_offset, r.status) for r in back] == [(900, "added")]

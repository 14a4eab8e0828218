"""Vector search, vector codes and ranked texts against plain Python, on small rows that hold the odd cases."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from warcweave.llm import pivot_search, ranked_texts, vector_codes
from warcweave.llm import words as word_hashes

SCHEMA = "vec_id long, embedding array<float>, label int, v string, rank int, code string"


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors: clusters with ties and repeated rows, nulls, non-finite and shorter ones, clashing columns."""
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 0.3, (5, 6))
    rows = [(i, (centres[i % 5] + rng.normal(0, 0.05, 6)).astype(np.float32).tolist(), None if i % 7 == 0 else i % 3) for i in range(400)]
    rows += [(1000 + i, rows[0][1], 1) for i in range(30)]  # more equal scores than ranks
    rows += [(12, rows[12][1], 0), (20, rows[20][1], None)]
    rows += [(2000, None, 1), (2010, [0.5, None, 0.0, 0.0, 0.0, 0.0], 1), (2020, [float("nan")] * 6, 1), (2030, [float("inf")] * 6, 2)]
    rows += [(2040, [0.5, 0.25], 1), (2050, [], 1), (None, rows[3][1], 1)]
    return spark.createDataFrame([(*row, "clash", 1, "clash") for row in rows], SCHEMA).repartition(3)


def _integers(df):
    rows = [r for r in df.collect() if r.vec_id is not None and r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)]
    width = max((len(r.embedding) for r in rows), default=0)
    return [(r.vec_id, [math.floor(1024 * x) for x in r.embedding] + [0] * (width - len(r.embedding)), r.label) for r in rows]


def _nearest(rows, every, k=10):
    expected = set()
    for query, q in {(i, tuple(v)) for i, v, _ in rows if i % every == 0}:
        scores = sorted((-sum(a * b for a, b in zip(q, v, strict=True)), i) for i, v, _ in rows if i != query)[:k]
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)}
    return expected


def test_nearest_vectors(vectors):
    rows = _integers(vectors)
    for sizes in ({}, {"block": 7, "part": 50, "n_pivots": 3, "n_sampled": 20}, {"n_sampled": 3}):
        found = pivot_search.nearest(vectors, F.col("vec_id") % 10 == 0, **sizes)
        assert found.columns == ["query_id", "rank", "vec_id", "score"]
        found = found.collect()
        assert len(found) == len(set(found)) and set(map(tuple, found)) == _nearest(rows, 10)


def test_nearest_vectors_of_small_tables(vectors):
    few = vectors.where("vec_id in (0, 1, 2, 2000)")
    assert set(map(tuple, pivot_search.nearest(few, F.col("vec_id") == 0).collect())) == _nearest(_integers(few), 100)
    assert pivot_search.nearest(vectors.where("vec_id = 0"), F.lit(True)).collect() == []
    assert pivot_search.nearest(vectors.limit(0), F.lit(True)).collect() == []
    assert pivot_search.nearest(vectors, F.lit(False)).collect() == []


def test_nearest_embeddings(spark, data_root):
    for name in ("sf0.001", "odd"):
        folder = os.path.join(data_root, name)
        if os.path.isdir(folder):
            rows = _integers(spark.read.parquet(f"{folder}/embeddings.parquet"))
            assert set(map(tuple, pivot_search.nearest_embeddings(spark, folder).collect())) == _nearest(rows, 100)


def test_few_pairs_are_scored():
    """Most candidates of clustered vectors fall behind the bounds."""
    rng = np.random.default_rng(5)
    x = np.floor(1024 * (rng.normal(0, 1, (20, 16)).repeat(200, 0) + rng.normal(0, 0.02, (4000, 16))))
    pivots = pivot_search.chosen_pivots(x[::8], 24)
    far = np.sqrt(((x[:, None] - pivots) ** 2).sum(2)).astype(np.float32)
    ids = np.arange(4000)
    block = pivot_search.QueryBlock(ids[::400], x[::400], far[::400], 10, (ids, x))
    bounds = block.bounds((x**2).sum(1), far, slice(None))
    assert (bounds >= block.x @ x.T).all()
    assert (bounds >= block.least[:, None]).mean() < 0.25


def _codes(rows, parts=4, entries=256, rounds=4):
    """The same codebooks by plain loops."""
    size = -(-max((len(v) for _, v, _ in rows), default=1) // parts)
    rows = [(i, v + [0] * (parts * size - len(v)), label) for i, v, label in rows]
    cut = [[tuple(v[p * size : (p + 1) * size]) for p in range(parts)] for _, v, _ in rows]
    first = sorted((i, v) for i, v, _ in rows)[:entries]
    books = [[tuple(v[p * size : (p + 1) * size]) for _, v in first] for p in range(parts)]

    def near(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for row in cut:
                members[near(row[p], book)[1]].append(row[p])
            books[p] = [tuple(sum(c) // len(members[e]) for c in zip(*members[e], strict=True)) if e in members else entry for e, entry in enumerate(book)]
    found = [[near(row[p], book) for p, book in enumerate(books)] for row in cut]
    digest = hashlib.sha256(",".join(str(c) for book in books for entry in book for c in entry).encode()).hexdigest()
    errors = Counter()
    for (_, _, label), best in zip(rows, found, strict=True):
        errors[label] += sum(d for d, _ in best)
    return sorted((i, "".join(f"{e:02x}" for _, e in best), sum(d for d, _ in best), errors[label], digest) for (i, _, label), best in zip(rows, found, strict=True))


def test_vector_codes(vectors):
    rows = _integers(vectors)
    for entries in (256, 8):
        found = vector_codes.compressed(vectors, entries=entries)
        assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
        assert sorted(map(tuple, found.collect())) == _codes(rows, entries=entries)
    assert vector_codes.compressed(vectors.limit(0)).collect() == []
    assert vector_codes.compressed(vectors.where("vec_id = 2000")).collect() == []


def test_embedding_codes(spark, data_root):
    rows = _integers(spark.read.parquet(f"{data_root}/sf0.001/embeddings.parquet"))
    assert sorted(map(tuple, vector_codes.embedding_codes(spark, f"{data_root}/sf0.001").collect())) == _codes(rows)


def test_distances_beyond_32_bits():
    x = np.array([[0, 3], [10**6, -(10**6)]])
    codes, errors = vector_codes.Codebooks(np.array([[[0, 0], [10**6, 0]]])).assigned(x)
    assert codes.ravel().tolist() == [0, 1] and errors.ravel().tolist() == [9, 10**12]


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def _ranks(docs, items, k=10):
    """Scores of all pairs."""
    counts = [(i, Counter(TERM.findall((text or "").translate(LOWER)))) for i, text in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    frequency = Counter(term for _, c in counts for term in c)
    expected = set()
    for item, text in items:
        asked = TERM.findall((text or "").translate(LOWER))
        scores = []
        for i, c in counts:
            m = 100 - 75 + (75 * c.total() * n_docs) // max(1, n_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[t] + 1))) * ((1000000000 * c[t]) // (1000 * c[t] + 8 * m)) for t in asked if c[t])
            if score > 0:
                scores.append((-score, i is None, i))
        expected |= {(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:k], 1)}
    return expected


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: skewed words, copies beyond the number of ranks, null, empty and very long ones, non-ASCII letters."""
    rng = random.Random(6)
    some = [" ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(rng.choice([3, 20, 90]))) for _ in range(150)]
    some += [None, "", " .,;\n", "Äpfel ÄPFEL äpfel", "one-two_three", "\x7fone\x00TWO", "w1 " * 60_000, "x" * 2_500_000 + " w3"]
    return list(enumerate(some)) + [(500 + i, some[0]) for i in range(25)] + [(3, some[3]), (None, some[0])]


def test_ranked_texts(spark, texts):
    rng = random.Random(7)
    items = [(i, " ".join(t.upper() if i % 2 else t for t in rng.choice(texts[:150])[1].split()[:12])) for i in range(20)]
    items += [(20, None), (21, ""), (22, "äpfel two nowhere"), (23, "w1 w1 w1 w2"), (0, items[0][1])]
    docs = spark.createDataFrame([(*row, 0, "clash") for row in texts], "doc_id long, text string, score int, id string").repartition(3)
    queries = spark.createDataFrame([(*row, 0) for row in items], "item_id long, text string, rank int")
    for sizes in ({}, {"places": 4, "group_bytes": 300}):
        found = ranked_texts.best_texts(docs, queries, **sizes)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        found = found.collect()
        assert len(found) == len(set(found)) and set(map(tuple, found)) == _ranks(texts, items)
    assert ranked_texts.best_texts(docs.limit(0), queries).collect() == []
    assert ranked_texts.best_texts(docs, queries.limit(0)).collect() == []


def test_benchmark_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet").collect() for name in ("documents", "benchmark"))
    found = ranked_texts.benchmark_documents(spark, folder).collect()
    assert set(map(tuple, found)) == _ranks([(r.doc_id, r.text) for r in docs], [(r.item_id, r.text) for r in items])


def test_words_do_not_depend_on_the_pieces_they_are_hashed_in(monkeypatch):
    import pyarrow as pa

    rng = random.Random(8)
    for _ in range(50):
        texts = pa.array([None if rng.random() < 0.1 else "".join(rng.choice("aB \n,é") for _ in range(rng.randrange(12))) for _ in range(5)], pa.string())
        monkeypatch.setattr(word_hashes, "_PIECE", 1 << 20)
        whole = word_hashes.words_of(texts)
        assert whole.counts.tolist() == [len(re.findall("[^ \n]+", t or "")) for t in texts.to_pylist()]
        monkeypatch.setattr(word_hashes, "_PIECE", rng.randrange(1, 6))
        cut = word_hashes.words_of(texts)
        assert cut.hashes.tolist() == whole.hashes.tolist() and cut.counts.tolist() == whole.counts.tolist()

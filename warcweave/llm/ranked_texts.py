"""The documents that fit each of a set of queries best, by BM25 in integers, with hashed max-sketches.

A term's impact in a document depends on how often it stands there and on the document's length. The impacts
of a document fold into a short row, its sketch: each term has a place by hash, and a place keeps the highest
impact. One matrix product looks all queries up in the sketches of a block of documents. It gives bounds that
no score exceeds, and queries then score documents exactly from the highest bound down, until a bound is below
their k-th best score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warcweave.llm.words import NOT_ALPHANUMERIC, blocks, words_of
from warcweave.session import ship_package

#: Stands for a null id, which ranks behind all others.
_LAST = 2**63 - 1


@dataclass
class Queries:
    """A group of queries: ``terms`` are the distinct term hashes of all, ascending; each query has indexes and counts."""

    terms: np.ndarray
    asked: list[tuple[np.ndarray, np.ndarray]]
    weights: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    n_texts: int = 0
    n_words: int = 0

    @classmethod
    def of(cls, texts: list[str | None]) -> Queries:
        words = words_of(pa.array(texts, pa.string()), NOT_ALPHANUMERIC)
        terms, at = np.unique(words.hashes, return_inverse=True)
        ends = np.cumsum(words.counts)
        return cls(terms, [np.unique(at[b - n : b], return_counts=True) for b, n in zip(ends, words.counts, strict=True)])

    def found(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The number of words of each text, and the query terms in it: text, term and how often."""
        words = words_of(texts, NOT_ALPHANUMERIC)
        at = np.searchsorted(self.terms, words.hashes)
        known = at < len(self.terms)
        known[known] = self.terms[at[known]] == words.hashes[known]
        keys, times = np.unique(words.text_of[known] * len(self.terms) + at[known], return_counts=True)
        size = max(1, len(self.terms))
        return words.counts, keys // size, keys % size, times


def with_statistics(docs: DataFrame, queries: Queries) -> Queries:
    """``queries`` with the number of texts and words and the weight of each term, counted over all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, n_words, frequency = 0, 0, np.zeros(len(queries.terms), np.int64)
        for batch in batches:
            for _, _, block in blocks(batch.column("text")):
                counts, _, terms, _ = queries.found(block)
                texts, n_words = texts + np.count_nonzero(counts), n_words + counts.sum()
                frequency += np.bincount(terms, minlength=len(frequency))
        used = np.flatnonzero(frequency)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *used]), pa.array([texts, n_words, *frequency[used]])], ["term", "n"])

    counts = docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect()
    totals = dict.fromkeys(range(-2, len(queries.terms)), 0) | {term: n for term, n in counts}
    weights = [math.floor(1000 * math.log((2 * totals[-2] + 2) / (2 * totals[i] + 1))) for i in range(len(queries.terms))]
    return Queries(queries.terms, queries.asked, np.array(weights, np.int64), totals[-2], totals[-1])


class BestTexts:
    """The best documents of a task for each query, over one block of texts after the other."""

    def __init__(self, queries: Queries, k: int, places: int):
        self.queries, self.k, self.places = queries, k, places
        self.place = (queries.terms % np.uint64(places)).astype(np.int64)
        self.lookup = np.zeros((places, len(queries.asked)))
        for query, (terms, times) in enumerate(queries.asked):
            np.add.at(self.lookup[:, query], self.place[terms], (queries.weights[terms] * times).astype(np.float64))
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries.asked]
        self.least = np.ones(len(queries.asked), np.int64)  # scores of 0 are no results

    def add(self, ids: np.ndarray, texts: pa.Array) -> None:
        q = self.queries
        counts, text, term, times = q.found(texts)
        if not len(text):
            return
        length = 100 - 75 + (75 * counts * q.n_texts) // q.n_words
        impacts = (1_000_000_000 * times) // (1000 * times + 8 * length[text])
        sketches = np.zeros(len(counts) * self.places)
        np.maximum.at(sketches, text * self.places + self.place[term], impacts.astype(np.float64))
        bounds = (sketches.reshape(len(counts), self.places) @ self.lookup).T
        keys = text * len(q.terms) + term
        for query in np.flatnonzero((bounds >= self.least[:, None]).any(1)):
            self._search(query, bounds[query], ids, keys, impacts)

    def _search(self, query: int, bounds: np.ndarray, ids: np.ndarray, keys: np.ndarray, impacts: np.ndarray) -> None:
        """Score documents from the highest bound down, until a bound is below the k-th best score."""
        terms, times = self.queries.asked[query]
        factors = self.queries.weights[terms] * times
        left = np.flatnonzero(bounds >= self.least[query])
        left = left[np.argsort(-bounds[left])]
        step, at = 2 * self.k, 0
        while at < len(left) and bounds[left[at]] >= self.least[query]:
            part = left[at : at + step]
            wanted = part[:, None] * len(self.queries.terms) + terms
            place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            scores = np.where(keys[place] == wanted, impacts[place], 0) @ factors
            some = scores > 0
            scores = np.concatenate([self.best[query][0], scores[some]])
            found = np.concatenate([self.best[query][1], ids[part[some]]])
            best = np.lexsort((found, -scores))[: self.k]
            self.best[query] = scores[best], found[best]
            if len(best) == self.k:
                self.least[query] = scores[best[-1]]
            at, step = at + step, 2 * step

    def results(self) -> pa.RecordBatch:
        query = np.repeat(np.arange(len(self.best)), [len(scores) for scores, _ in self.best])
        scores, found = (np.concatenate([np.empty(0, np.int64), *(b[i] for b in self.best)]) for i in (0, 1))
        ids = pa.array(found, mask=found == _LAST)
        return pa.RecordBatch.from_arrays([pa.array(query), ids, pa.array(scores)], ["query", "id", "score"])


def best_texts(docs: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id", query_id: str = "item_id",
               places: int = 512, group_bytes: int = 4 << 20) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each query: ``(query_id, rank, doc_id, score)``.

    Both tables have a column ``text``. Terms are runs of letters, digits and non-ASCII characters, with A-Z
    lower-cased, over whole texts; null and empty texts have none and get no results. Equal scores rank by
    smaller id, null ids last. Repeated documents each count. Rows of ``queries`` with the same id and text count
    once; with the same id and other texts, each text has its own ranks.

    Queries go to all tasks in groups of about ``group_bytes`` of text, so any number of them can be asked; each
    group reads the documents twice, first for the weights of its terms. ``places`` is the length of a sketch.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(f"`{doc_id}`").cast("long").alias("id"), F.col("text").alias("text"))
    asked = queries.select(F.col(f"`{query_id}`").alias("id"), F.col("text").alias("text")).distinct()
    n_bytes = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = -(-n_bytes // group_bytes) or 1
    out = None
    for group in range(groups):
        rows = asked.where(F.pmod(F.xxhash64("text"), F.lit(groups)) == group).collect()
        found = _ranked(docs, with_statistics(docs, Queries.of([row.text for row in rows])), k, places)
        names = spark.createDataFrame([(i, row.id) for i, row in enumerate(rows)], f"query long, `{query_id}` {dict(asked.dtypes)['id']}")
        named = found.join(F.broadcast(names), "query").select(query_id, "rank", F.col("id").alias(doc_id), "score")
        out = named if out is None else out.unionByName(named)
    return out


def _ranked(docs: DataFrame, queries: Queries, k: int, places: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestTexts(queries, k, places)
        for batch in batches:
            ids = batch.column("id").fill_null(_LAST).to_numpy()
            for first, end, texts in blocks(batch.column("text"), max_rows=4096):
                best.add(ids[first:end], texts)
        yield best.results()

    found = docs.mapInArrow(run, "query long, id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def benchmark_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 documents that fit each benchmark item best."""
    return best_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))

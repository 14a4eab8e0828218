"""Exact top-k search by inner product with a table of distances to pivots.

``d(q, x) >= |d(q, p) - d(x, p)|`` holds for every pivot ``p``, and the inner product of two vectors
follows from their lengths and their distance. So the largest of these differences bounds the score of a
pair from above without looking at the vectors. Candidates are scored in the order of their bounds, until no
bound reaches the k-th best score of a query.

The queries may be a share of all rows, so they are cut into blocks of a fixed size. Each block meets each
part of the candidates in one cell: the block's queries come first in the cell's order and are held, and the
candidates stream past them. No task holds more than a block, whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warcweave.llm import vectors as vec
from warcweave.session import ship_package

#: Candidates whose bounds are computed at once, and those that are scored at once.
_CHUNK, _SCORED = 2048, 256


def chosen_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Rows of the sample far from each other: each is the farthest from those chosen before."""
    nearest = np.full(len(sample), np.inf)
    chosen = []
    for _ in range(min(n_pivots, len(sample))):
        chosen.append(int(np.argmax(nearest)))
        nearest = np.minimum(nearest, ((sample - sample[chosen[-1]]) ** 2).sum(1))
    return sample[chosen]


def _described(rows: DataFrame, pivots: np.ndarray, width: int) -> DataFrame:
    """``rows`` with the column ``far``: distances to the pivots."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squares = (pivots**2).sum(1)
        for batch in batches:
            x = vec.matrix(batch.column("v"), width, np.float64)
            far = np.sqrt(np.maximum(0, (x**2).sum(1)[:, None] + squares - 2 * x @ pivots.T)).astype(np.float32)
            yield pa.RecordBatch.from_arrays([*batch.columns, _lists(far)], [*batch.schema.names, "far"])

    schema = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    return rows.mapInArrow(run, f"{schema}, far array<float>")


def _lists(values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], pa.array(values.ravel()))


class QueryBlock:
    """Queries with their best candidates so far. Vectors hold whole numbers as doubles."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, far: np.ndarray, k: int, sample: tuple[np.ndarray, np.ndarray]):
        self.ids, self.x, self.far, self.k = ids, x, far, k
        self.squares = (x**2).sum(1)
        self.best = [(np.empty(0), np.empty(0, np.int64)) for _ in ids]
        self.least = self._floor(*sample)

    def _floor(self, ids: np.ndarray, x: np.ndarray) -> np.ndarray:
        """A score that k rows of a sample reach, so that no result lies below it; the rows come again as candidates."""
        if len(ids) <= self.k:
            return np.full(len(self.ids), -np.inf)
        scores = self.x @ x.T
        scores[self.ids[:, None] == ids] = -np.inf
        return np.partition(scores, -self.k, axis=1)[:, -self.k]

    def bounds(self, squares: np.ndarray, far: np.ndarray, rows: slice) -> np.ndarray:
        """No score of these queries with these candidates is higher."""
        mine = self.far[rows]
        gap, each = np.zeros((2, len(mine), len(far)), np.float32)
        for p in range(far.shape[1]):
            np.subtract(mine[:, p, None], far[:, p], out=each)
            np.maximum(gap, np.abs(each, out=each), out=gap)
        total = self.squares[rows, None] + squares
        # distances are rounded, so the gap may be too large and the bound too low by a little
        gap = np.maximum(0, gap - 1e-6 * np.sqrt(total))
        return (total - gap**2) / 2 + 1 + 1e-9 * total

    def meet(self, ids: np.ndarray, x: np.ndarray, far: np.ndarray) -> None:
        """Score candidates from the highest bounds down, until no bound reaches a query's k-th best score."""
        squares = (x**2).sum(1)
        for a in range(0, len(self.ids), 256):
            rows = slice(a, a + 256)
            bounds = self.bounds(squares, far, rows)
            above = (bounds - self.least[rows, None]).max(0)
            order = np.argsort(-above)
            for at in range(0, np.count_nonzero(above >= 0), _SCORED):
                part = order[at : at + _SCORED]
                left = np.flatnonzero((bounds[:, part] >= self.least[rows, None]).any(1))
                if len(left):
                    self._score(a + left, ids[part], x[part])

    def _score(self, queries: np.ndarray, ids: np.ndarray, x: np.ndarray) -> None:
        scores = self.x[queries] @ x.T
        good = (scores >= self.least[queries, None]) & (self.ids[queries, None] != ids)
        for row in np.flatnonzero(good.any(1)):
            query = queries[row]
            all_scores = np.concatenate([self.best[query][0], scores[row, good[row]]])
            found = np.concatenate([self.best[query][1], ids[good[row]]])
            best = np.lexsort((found, -all_scores))[: self.k]
            self.best[query] = all_scores[best], found[best]
            if len(best) == self.k:
                self.least[query] = max(self.least[query], all_scores[best[-1]])

    def results(self) -> pa.RecordBatch:
        counts = [len(scores) for scores, _ in self.best]
        scores, found = (np.concatenate([b[i] for b in self.best]).astype(np.int64) for i in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(np.repeat(self.ids, counts)), pa.array(found), pa.array(scores)], ["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, vector_col: str = "embedding", id_col: str = "vec_id",
            n_pivots: int = 32, n_sampled: int = 2048, block: int = 16_384, part: int = 1 << 20) -> DataFrame:
    """The ``k`` rows with the highest inner product for each row that ``is_query`` takes.

    Returns ``(query_id, rank, vec_id, score)``; equal scores rank by smaller id. Components become
    ``floor(1024 * x)`` first, and scores are exact up to 2^53. Rows without an id, and
    vectors that are null or hold null or non-finite components, take no part. Shorter vectors count as
    followed by zeros. A query's own id is no candidate of it; other repeated rows each count, and of queries
    with the same id the one with the largest vector counts. Empty tables give no rows.

    Pivots come from ``n_sampled`` rows, drawn by hash. They and the sample are all that goes through the
    driver. ``block`` and ``part`` are the numbers of queries and candidates that meet in one cell.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vec.whole_vectors(vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{vector_col}`").alias("v"), is_query.alias("asks")), "v", "id")
    rows = rows.select("id", "asks", vec.scaled(F.col("v")).alias("v"))
    width = vec.n_components(rows, "v")
    sample = rows.orderBy(F.xxhash64("id"), "id", "v").limit(n_sampled).select("id", "v").toArrow().combine_chunks()
    sample_ids = sample.column("id").to_numpy()
    sample_x = vec.matrix(sample.column("v").combine_chunks(), width, np.float64) if len(sample_ids) else np.empty((0, width))
    pivots = chosen_pivots(sample_x, n_pivots) if len(sample_ids) else np.zeros((1, width))

    queries = rows.where("asks").groupBy("id").agg(F.max("v").alias("v"))
    n_rows, n_queries = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, parts = -(-n_queries // block) or 1, max(spark.sparkContext.defaultParallelism, -(-n_rows // part))
    cell = F.col("block") * parts + F.col("part")
    asked = _described(queries.select("id", "v"), pivots, width).select(
        (F.pmod(F.xxhash64("id"), F.lit(blocks))).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(False).alias("given"), "id", "v", "far")
    given = _described(rows.select("id", "v"), pivots, width).select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.pmod(F.xxhash64("id", "v"), F.lit(parts)).alias("part"), F.lit(True).alias("given"), "id", "v", "far")
    cells = asked.unionByName(given).select(cell.alias("cell"), "given", "id", "v", "far")
    cells = cells.repartition(blocks * parts, "cell").sortWithinPartitions("cell", "given")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, asking = None, [], None
        for batch in batches:
            keys = batch.column("cell").to_numpy() * 2 + batch.column("given").to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)]
            for a, b in pairwise(cuts):
                if a == b:
                    continue
                x = vec.matrix(batch.column("v").slice(a, b - a), width, np.float64)
                far = vec.matrix(batch.column("far").slice(a, b - a), len(pivots), np.float32)
                ids = batch.column("id").slice(a, b - a).to_numpy()
                if keys[a] // 2 != current:
                    if asking:
                        yield asking.results()
                    current, held, asking = keys[a] // 2, [], None
                if keys[a] % 2 == 0:
                    held.append((ids, x, far))
                    continue
                if held:
                    asking = QueryBlock(*(np.concatenate(c) for c in zip(*held, strict=True)), k, (sample_ids, sample_x))
                    held = []
                for c in range(0, b - a if asking else 0, _CHUNK):
                    asking.meet(ids[c : c + _CHUNK], x[c : c + _CHUNK], far[c : c + _CHUNK])
        if asking:
            yield asking.results()

    found = cells.mapInArrow(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 nearest rows of every hundredth embedding, among all of them."""
    return nearest(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)

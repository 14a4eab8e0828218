"""Vectors as short codes: each part of a vector becomes the index of the nearest entry of a codebook.

Components are integers, and a batch of rows holds few distinct ones in each dimension. So a batch first
makes a dictionary for each dimension and tabulates the squared differences of its values to that
component of all entries. The distances of a part to all entries are then sums of table rows, which the
dictionary codes pick.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warcweave.llm import vectors as vec
from warcweave.llm.scratch import written
from warcweave.session import ship_package

_ROWS = 2048


@dataclass
class Codebooks:
    """``entries[part, entry]`` are the integer components of an entry."""

    entries: np.ndarray

    @property
    def width(self) -> int:
        """Components of a whole vector, with the zeros that fill up the last part."""
        return self.entries.shape[0] * self.entries.shape[2]

    def sha256(self) -> str:
        """Digest of all components as decimal numbers, by part, entry and place."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def assigned(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row and part the nearest entry, ties to the lower index, and its squared distance."""
        parts, _, size = self.entries.shape
        codes, errors = np.empty((len(x), parts), np.int64), np.empty((len(x), parts), np.int64)
        for part in range(parts):
            sums = None
            for place in range(size):
                values, at = np.unique(x[:, part * size + place], return_inverse=True)
                table = (values[:, None] - self.entries[part, :, place]) ** 2
                if table.max(initial=0) * size < 2**31:
                    table = table.astype(np.int32)
                rows = table[at]
                sums = rows if sums is None else np.add(sums, rows, out=sums if sums.dtype == rows.dtype else None)
            codes[:, part] = sums.argmin(1)
            errors[:, part] = sums[np.arange(len(x)), codes[:, part]]
        return codes, errors


def _chunks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            rows = batch.slice(at, _ROWS)
            yield rows, vec.matrix(rows.column("v"), width)


def trained_codebooks(rows: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> Codebooks | None:
    """Codebooks for the integer vectors ``v`` of ``rows``, from the vectors with the smallest ids on; None without rows.

    Each round replaces every entry by the floored mean of the parts nearest to it; unused entries stay.
    Tasks send one sum for each entry they use, and only ``parts * entries`` sums reach the driver.
    """
    size = -(-vec.n_components(rows, "v") // parts)
    first = rows.orderBy("id", "v").limit(entries).select("v").toArrow().column("v").combine_chunks()
    if not len(first):
        return None
    start = vec.matrix(first, parts * size).reshape(-1, parts, size)
    books = Codebooks(start.transpose(1, 0, 2).copy())
    for _ in range(rounds):
        books = _next_round(rows, books)
    return books


def _next_round(rows: DataFrame, books: Codebooks) -> Codebooks:
    parts, n, size = books.entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * n, size), np.int64), np.zeros(parts * n, np.int64)
        for _, x in _chunks(batches, books.width):
            codes, _ = books.assigned(x)
            entry = (codes + np.arange(parts) * n).ravel()
            order = np.argsort(entry, kind="stable")
            used, starts = np.unique(entry[order], return_index=True)
            sums[used] += np.add.reduceat(x.reshape(-1, size)[order], starts, axis=0)
            counts += np.bincount(entry, minlength=parts * n)
        used = np.flatnonzero(counts)
        lists = pa.ListArray.from_arrays(np.arange(len(used) + 1, dtype=np.int32) * size, pa.array(sums[used].ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), lists], ["entry", "n", "sums"])

    partial = rows.select("v").mapInArrow(run, "entry long, n long, sums array<long>")
    totals = partial.groupBy("entry").agg(F.sum("n").alias("n"), *(F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(size)))
    entries = books.entries.reshape(parts * n, size).copy()
    for entry, count, *sums in totals.collect():
        entries[entry] = [total // count for total in sums]
    return Codebooks(entries.reshape(parts, n, size))


def coded(rows: DataFrame, books: Codebooks) -> DataFrame:
    """``rows`` with ``code``, two hex digits or more for each part's entry, and ``error``, the squared distance, in place of ``v``."""
    digits = max(2, len(f"{books.entries.shape[1] - 1:x}"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in _chunks(batches, books.width):
            codes, errors = books.assigned(x)
            texts = ["".join(f"{entry:0{digits}x}" for entry in row) for row in codes.tolist()]
            kept = [name for name in batch.schema.names if name != "v"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(texts, pa.string()), pa.array(errors.sum(1))], [*kept, "code", "error"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes if name != "v")
    return rows.mapInArrow(run, f"{schema}, code string, error long")


def compressed(vectors: DataFrame, vector_col: str = "embedding", id_col: str = "vec_id", label_col: str = "label",
               parts: int = 4, entries: int = 256, rounds: int = 4) -> DataFrame:
    """``(id, code, error, label_error, codebooks_sha256)`` of every vector, with codebooks trained on all of them.

    Components become ``floor(1024 * x)``. Rows without an id, and vectors that are null or hold null or
    non-finite components, are dropped. Shorter vectors, and a length that ``parts`` doesn't divide, count as
    followed by zeros. Repeated rows each count. ``label_error`` is the error of all rows with the same label,
    nulls together. Distances are exact while they fit a long. Empty tables give no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    columns = {"id": id_col, "label": label_col, "v": vector_col}
    rows = vec.whole_vectors(vectors.select(*(F.col(f"`{c}`").alias(name) for name, c in columns.items())), "v", "id")
    rows = written(rows.withColumn("v", vec.scaled(F.col("v"))), "integer-vectors")
    books = trained_codebooks(rows, parts, entries, rounds)
    if books is None:
        books = Codebooks(np.zeros((parts, 1, 1), np.int64))
    codes = written(coded(rows, books), "vector-codes")
    labels = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    out = codes.join(labels, F.col("label").eqNullSafe(F.col("of")))
    return out.select(F.col("id").alias(id_col), "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings, with their errors."""
    return compressed(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))

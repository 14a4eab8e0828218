"""Language of whole texts by the nearest of several centroids per language.

Texts become normalised TF-IDF vectors of hashed one- to three-byte runs of their letters. Spherical
k-means gives each language a few centroids, so that different kinds of text in one language don't
blur into one mean. A text farther from every centroid than training texts are is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warcweave.llm.words import blocks
from warcweave.session import ship_package

_SLOTS = 1 << 12
#: Bytes of lower-cased text; what isn't a letter or part of one separates words.
_LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)


@dataclass
class Centroids:
    """Unit vectors by row, the language of each, and the least cosine of nearly all its training texts."""

    languages: list[str]
    vectors: np.ndarray
    least_cosine: np.ndarray
    weights: np.ndarray


def _counts(texts: pa.Array) -> np.ndarray:
    """Damped counts of each text's byte runs, a row per text."""
    texts = pc.utf8_lower(texts)
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    out = np.zeros(len(texts) * _SLOTS, np.float32)
    if bounds[-1] > bounds[0]:
        data = _LETTERS[np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]]
        base = np.repeat(np.arange(len(texts), dtype=np.int64) * _SLOTS, np.diff(bounds))
        runs = data.astype(np.uint32)
        for n in (1, 2, 3):
            if n > 1:
                runs = runs[:-1] << np.uint32(8) | data[n - 1 :]
            slots = (runs * np.uint32(0x9E3779B1)) >> np.uint32(20)
            same_text = base[: len(runs)] == base[n - 1 :]
            blank = data[: len(runs)] == 32 if n == 1 else np.zeros(len(runs), bool)
            kept = same_text & ~blank
            out += np.bincount(base[: len(runs)][kept] + slots[kept], minlength=len(out))
    return np.log1p(out).reshape(len(texts), _SLOTS)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-9)


def trained_centroids(labelled: DataFrame, most_texts: int = 2000, per_language: int = 4, id_col: str = "doc_id") -> Centroids:
    """Centroids of the texts in ``labelled(doc_id, text, lang)``, rows with a null text or language left out.

    They are fitted on about ``most_texts`` whole texts, drawn by a hash of the id, as many from each
    language as there are. Repeated rows count as often as they are drawn.
    """
    ship_package(labelled.sparkSession)
    labelled = labelled.where("text is not null and lang is not null").select(F.col(id_col).alias("id"), "text", "lang")
    sizes = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return Centroids([], np.zeros((0, _SLOTS), np.float32), np.zeros(0), np.ones(_SLOTS, np.float32))
    shares = labelled.sparkSession.createDataFrame([(lang, most_texts / len(sizes) / n) for lang, n in sizes.items()], "lang string, share double")
    drawn = labelled.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < F.col("share") * 1_000_003)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, texts in blocks(batch.column("text"), max_rows=256):
                rows = [x.tobytes() for x in _counts(texts).astype(np.float16)]
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(first, end - first), batch.column("lang").slice(first, end - first), pa.array(rows, pa.binary())], ["id", "lang", "counts"])

    id_type = dict(drawn.dtypes)["id"]
    rows = sorted(drawn.select("id", "lang", "text").mapInArrow(run, f"id {id_type}, lang string, counts binary").collect(), key=lambda x: (x.lang, x.id))
    return fitted([x.lang for x in rows], np.array([np.frombuffer(x["counts"], np.float16) for x in rows], np.float32), per_language)


def fitted(languages: list[str], counts: np.ndarray, per_language: int) -> Centroids:
    """Spherical k-means within each language, started from texts far from one another."""
    weights = np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0))).astype(np.float32) + 1
    vectors, labels = _unit(counts * weights), np.array(languages)
    names, centroids, least = [], [], []
    for language in dict.fromkeys(languages):
        own = vectors[labels == language]
        centres = _unit(own.mean(axis=0, keepdims=True))
        while len(centres) < min(per_language, len(own)):
            centres = np.vstack([centres, own[np.argmin((own @ centres.T).max(axis=1))]])
        for _ in range(20):
            nearest = (own @ centres.T).argmax(axis=1)
            centres = _unit(np.array([own[nearest == k].mean(axis=0) if (nearest == k).any() else centres[k] for k in range(len(centres))]))
        cosines = own @ centres.T
        nearest = cosines.argmax(axis=1)
        for k in np.unique(nearest):
            names.append(language)
            centroids.append(centres[k])
            least.append(0.8 * np.quantile(cosines[nearest == k, k], 0.01))
    return Centroids(names, np.array(centroids, np.float32), np.array(least), weights)


def with_language(docs: DataFrame, centroids: Centroids, id_col: str = "doc_id") -> DataFrame:
    """``(doc_id, lang_pred, score, rejected)`` for every row of ``docs``.

    ``lang_pred`` is the language of the nearest centroid and ``score`` its cosine. ``rejected`` marks
    texts that are too far from it. Texts that are null or have no letter are ``und`` with score 0.
    """
    ship_package(docs.sparkSession)
    known = docs.sparkSession.sparkContext.broadcast(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = known.value
        weighted = (model.vectors * model.weights).T
        names = np.array([*model.languages, "und"], object)
        for batch in batches:
            for first, end, texts in blocks(batch.column("text"), max_rows=256):
                counts = _counts(texts)
                if model.languages:
                    cosines = counts @ weighted / np.maximum(np.linalg.norm(counts * model.weights, axis=1, keepdims=True), 1e-9)
                    nearest = cosines.argmax(axis=1)
                    score = np.clip(cosines.max(axis=1), 0, 1).astype(float)
                    far = score < model.least_cosine[nearest]
                else:
                    nearest, score, far = np.zeros(end - first, int), np.zeros(end - first), np.ones(end - first, bool)
                letters = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
                nearest, score = np.where(letters, nearest, len(names) - 1), np.where(letters, score, 0.0)
                columns = [batch.column("id").slice(first, end - first), pa.array(names[nearest], pa.string()), pa.array(score), pa.array(far | ~letters)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "lang_pred", "score", "rejected"])

    source = docs.select(F.col(id_col).alias("id"), F.col("text").alias("text"))
    return source.mapInArrow(run, f"id {dict(source.dtypes)['id']}, lang_pred string, score double, rejected boolean").withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    centroids = trained_centroids(docs.where("not held_out"))
    found = with_language(docs, centroids)
    return found.select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"), "lang_pred", "score", "rejected")

"""From crawled documents to packed training sequences, stage by stage.

Every stage is a function of ``(spark, docs, sf_dir)`` whose result is written as a Parquet table and read
as the next one's ``docs``. All but the last keep the columns of the documents table and add the column
``ROW``, a number of its own for every row: ids may be missing or repeated. ``sf_dir`` is the
folder with the tables ``documents``, ``labels`` and ``benchmark``; the tokenizer folder is ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warcweave.llm import bloom, ngram_join, packing, personal_data, quality_rules, tiling
from warcweave.llm.scratch import written


ROW = "corpus_row"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ``ROW``; new numbers are written with the table, so that they stay the same."""
    return docs if ROW in docs.columns else written(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a rule learned from the quality labels rejects."""
    docs = numbered(docs)
    statistics = quality_rules.text_statistics(docs.select(ROW, "doc_id", "text"))
    statistics = written(statistics.withColumn("row", F.struct(f"row.{ROW}", "row.doc_id")), "statistics")
    rules = quality_rules.learned_rules(quality_rules.labelled(statistics, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return bloom.without(docs, statistics.where(quality_rules.rejected(rules) > 0).select(f"row.{ROW}"), ROW)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep one row with the smallest id; rows without an id come last."""
    docs = numbered(docs)
    members, _ = ngram_join.similar_texts(docs, id_col=ROW)
    members = written(members.select(ROW, "component_id").join(docs.select(ROW, "doc_id"), ROW), "members")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW].alias("first"))
    # mostly the first row has the smallest id, which leaves little to join
    moved = members.join(first.where("first <> component_id"), "component_id", "left")
    return bloom.without(docs, moved.where(F.col(ROW) != F.coalesce("first", "component_id")), ROW)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    docs = numbered(docs)
    return bloom.without(docs, tiling.leaked_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), doc_id=ROW), ROW)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of data in place of every personal detail and secret."""
    found = written(personal_data.found_spans(docs).drop("text"), "spans")
    spans = personal_data.all_spans(personal_data.trained_classifier(found))
    masked = found.select("row", personal_data.redacted(spans, F.col("row.text")).alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.length("text")}
    return masked.select(*(changed.get(name, F.col(f"row.`{name}`")).cast(kind).alias(name) for name, kind in docs.dtypes))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of a fixed length that hold whole documents where they fit."""
    return packing.packed_sequences(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

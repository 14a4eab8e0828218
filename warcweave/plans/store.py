"""The keyed text store: current versions, change classification against a new crawl, and merge.

The store holds several versions per row key. Its current view keeps the newest version per key,
found with a max-by aggregation that is combined within tasks before the shuffle, so a key with
very many versions costs no single task more than its share.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warcweave.functions.text import squeeze_whitespace
from warcweave.plans.captures import table_capture_rows
from warcweave.session import shared_dir
from warcweave.tables import read_table

# Types whose text is compared word by word, because its line layout is ours, not the source's.
EXACT_TEXT_TYPES = ("text/plain", "text/html")


def latest_versions(store: DataFrame) -> DataFrame:
    """Newest version of every row key with its number of distinct versions."""
    newest = F.max(F.struct("written_at", "content_type", "content", "route"))
    g = store.groupBy("row_key").agg(newest.alias("v"), F.countDistinct("written_at").alias("n_versions"))
    return g.select(
        "row_key",
        F.col("v.content_type").alias("content_type"),
        F.col("v.content").alias("content"),
        F.col("v.route").alias("route"),
        F.col("v.written_at").alias("written_at"),
        "n_versions",
    )


def store_latest_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current view of the text store."""
    return latest_versions(read_table(spark, tables_dir, "text_store"))


def crawl_picks(captures: DataFrame) -> DataFrame:
    """One new row per capture id: the one with the greatest (archive_path, record_offset)."""
    rows = captures.where(F.col("id").isNotNull())
    best = F.max(F.struct("archive_path", "record_offset", "content_type", "content", "route", "status", "mime"))
    g = rows.groupBy("id").agg(best.alias("b"))
    return g.select(
        "id",
        F.col("b.content_type").alias("content_type"),
        F.col("b.content").alias("content"),
        F.col("b.route").alias("route"),
        F.col("b.status").alias("status"),
        F.col("b.mime").alias("mime"),
    )


def merge_store(store: DataFrame, picks: DataFrame, run_time: Column | None = None) -> DataFrame:
    """Store's current view after merging the crawl picks: new values for ids seen again or new,
    current versions for the rest. Merging the result with the same picks changes nothing but
    ``written_at`` of the replaced keys, which takes ``run_time``."""
    run_time = F.current_timestamp() if run_time is None else run_time
    current = latest_versions(store).drop("n_versions")
    new = picks.select(
        F.col("id").alias("row_key"), "content_type", "content", "route", run_time.alias("written_at"),
        F.lit("crawl").alias("source"),
    )
    kept = current.join(picks.select(F.col("id").alias("row_key")), "row_key", "left_anti").withColumn(
        "source", F.lit("store")
    )
    return new.unionByName(kept)


def text_store_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text store's next version, written below the shared folder, with this crawl's captures merged in."""
    output = f"{shared_dir(spark).rstrip('/')}/text-store-{uuid.uuid4().hex}"
    captures = table_capture_rows(spark, tables_dir)
    return merge_crawl_into_store(spark, f"{tables_dir}/text_store.parquet", captures, output, dt.datetime.now(dt.timezone.utc))


def store_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each capture id of the crawl as new, changed or unchanged against the store."""
    picks = crawl_picks(table_capture_rows(spark, tables_dir)).where(F.col("status").isin("ok", "unsupported"))
    current = store_latest_versions(spark, tables_dir).select(
        "row_key", F.col("content").alias("old"), F.lit(True).alias("_present")
    )
    j = picks.join(current, picks["id"] == current["row_key"], "left")
    exact = F.col("mime").isin(*EXACT_TEXT_TYPES)
    same = F.col("content").eqNullSafe(F.col("old")) | (
        ~exact & squeeze_whitespace(F.col("content")).eqNullSafe(squeeze_whitespace(F.col("old")))
    )
    change = F.when(F.col("_present").isNull(), "new").when(same, "unchanged").otherwise("changed")
    return j.select(
        "id",
        change.alias("change"),
        F.char_length("old").cast("long").alias("chars_before"),
        F.char_length("content").cast("long").alias("chars_after"),
    )


STORE_LATEST_VERSIONS_SQL = """
WITH s AS (SELECT DISTINCT * FROM text_store),
r AS (SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY written_at DESC) AS rn,
  count(DISTINCT written_at) OVER (PARTITION BY row_key) AS n_versions FROM s)
SELECT row_key, content_type, content, route, written_at, n_versions FROM r WHERE rn = 1
"""


def merge_crawl_into_store(
    spark: SparkSession, store_path: str, captures: DataFrame, output_path: str, run_time
) -> DataFrame:
    """Write the store's next version: its current view with this crawl's captures merged in.

    Parquet tables are not updated in place, so the merged current view is written as a new table
    at ``output_path`` and later merges read it as their store. ``run_time`` (a timestamp) stamps
    the replaced keys, which makes the merge deterministic: a run that failed or stopped is simply
    run again, its output replaced whole by Spark's commit protocol, and rerunning a finished merge
    writes the same rows.
    """
    if not store_path or not output_path:
        raise ValueError("store and output paths are required")
    store = spark.read.parquet(store_path)
    merged = merge_store(store, crawl_picks(captures), F.lit(run_time).cast("timestamp"))
    merged.write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)

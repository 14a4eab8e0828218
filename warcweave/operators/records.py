"""Record-level projections and filters over a table of WARC records.

A records table has a key (``archive_path`` plus ``record_offset`` for an ingested table, or
``record_index`` for a scanned folder), ``headers`` and ``block``. Ingestion may list a record more
than once; such copies are equal in every column.

Deduplication is a shuffle on the key. To keep that shuffle narrow at scale, per-row work that only
reads one record (header lookups, envelope split, hashing, detection) is done *before* the
deduplication, and only the columns a job needs are carried through it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warcweave.functions.dates import capture_time, compact_date
from warcweave.functions.headers import ascii_lower, header_value
from warcweave.functions.http import http_envelope
from warcweave.functions.urls import capture_id, strip_brackets, url_parts
from warcweave.tables import read_table, written

DEFAULT_KEY = ("archive_path", "record_offset")

WARC_FIELDS = "application/warc-fields"
DNS = "text/dns"


def distinct_records(df: DataFrame, key: Sequence[str] = DEFAULT_KEY) -> DataFrame:
    """One row per key. Copies are identical, so which one survives does not matter."""
    return df.dropDuplicates(list(key))


#: Places of surplus copies that every task may hold, at 16 bytes each.
MOST_SURPLUS = 2_000_000


def read_distinct_records(spark: SparkSession, tables_dir: str, name: str = "warc_records", key: Sequence[str] = DEFAULT_KEY) -> DataFrame:
    """A Parquet table with one row for each key, found without moving the other columns.

    Copies are looked for among the keys alone. Their places, by file and row, then go to all tasks, which
    leave those rows out as they read. Tables with more than ``MOST_SURPLUS`` copies are shuffled by key instead.
    """
    table = read_table(spark, tables_dir, name)
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    places = table.select(*key, place.alias("place"))
    repeated = places.groupBy(*key).agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    repeated = written(repeated.select(F.struct(*key).alias("key"), "first"), "repeated-keys")
    surplus = written(places.join(repeated, F.struct(*key) == F.col("key")).where("place <> first").select("place.file", "place.row"), "surplus-rows")
    if surplus.count() > MOST_SURPLUS:
        return distinct_records(table, key)
    marked = table.select("*", place.alias("_place"))
    left = marked.join(F.broadcast(surplus), (F.col("_place.file") == F.col("file")) & (F.col("_place.row") == F.col("row")), "left_anti")
    return left.drop("_place")


def warc_type(headers: Column) -> Column:
    """WARC-Type lower-cased (NULL if absent)."""
    return F.lower(header_value(headers, "WARC-Type"))


def is_bookkeeping(content_type: Column) -> Column:
    """True for records whose WARC Content-Type is exactly warc-fields or dns (byte for byte)."""
    return content_type.eqNullSafe(F.lit(WARC_FIELDS)) | content_type.eqNullSafe(F.lit(DNS))


def with_record_fields(df: DataFrame) -> DataFrame:
    """Add the WARC header fields, URI parts, capture id and HTTP envelope as columns.

    Columns added: warc_type_value (as stored), warc_type (lower-cased), content_type, warc_date,
    target_uri, parts, host (lower-cased), id, compact_date, capture_time, is_http, http_status,
    http_headers, payload, payload_length. Unused ones are pruned by the optimizer.
    """
    h = F.col("headers")
    out = (
        df.withColumn("warc_type_value", header_value(h, "WARC-Type"))
        .withColumn("warc_type", F.lower(F.col("warc_type_value")))
        .withColumn("content_type", header_value(h, "Content-Type"))
        .withColumn("warc_date", header_value(h, "WARC-Date"))
        .withColumn("target_uri", strip_brackets(header_value(h, "WARC-Target-URI")))
        .withColumn("parts", url_parts(F.col("target_uri")))
        .withColumn("host", F.lower(F.col("parts.host")))
        .withColumn("id", capture_id(F.col("parts"), F.col("warc_date")))
        .withColumn("compact_date", compact_date(F.col("warc_date")))
        .withColumn("capture_time", capture_time(F.col("warc_date")))
        .withColumn("is_http", F.coalesce(ascii_lower(F.col("content_type")).startswith("application/http"), F.lit(False)))
        .withColumn("_env", http_envelope(F.col("block"), F.col("is_http")))
        .withColumn("http_status", F.col("_env.http_status"))
        .withColumn("http_headers", F.col("_env.http_headers"))
        .withColumn("payload", F.col("_env.payload"))
        .withColumn("payload_length", F.octet_length(F.col("payload")).cast("long"))
        .drop("_env")
    )
    return out


def content_length_short(block: Column, headers: Column) -> Column:
    """True when a non-NULL block is shorter than a numeric Content-Length header."""
    declared = F.trim(header_value(headers, "Content-Length"))
    n = F.when(declared.rlike(r"^[0-9]+$"), declared.try_cast("long"))
    return F.coalesce(block.isNotNull() & n.isNotNull() & (F.octet_length(block) < n), F.lit(False))


def drop_bookkeeping(df: DataFrame) -> DataFrame:
    """Drop warc-fields and dns records; expects ``content_type`` from :func:`with_record_fields`."""
    return df.where(~is_bookkeeping(F.col("content_type")))


def spread(df: DataFrame) -> DataFrame:
    """Give per-row Python work all cores when the input arrives in fewer splits than cores.

    A table stored as one large row group is read by a single task; redistributing its rows
    round-robin lets extraction use every core. On inputs already split wider than the cluster's
    parallelism (any large crawl) this is a no-op, so it never adds a shuffle at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df

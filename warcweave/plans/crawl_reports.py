"""Reports over a crawl's records and extracted captures.

All reports aggregate with partial (map-side) aggregation first, so a host, URI or text that holds
a large share of the crawl is combined within each task before the shuffle and never lands whole
in one task. Per-record values (hashes, lengths, detected types) are computed map-side, and record
deduplication shuffles only those narrow values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warcweave.functions.digests import sha1_base32
from warcweave.functions.headers import header_value
from warcweave.functions.text import count_occurrences, python_search_fold, search_fold, squeeze_whitespace, word_count
from warcweave.operators.detect import detect_mime
from warcweave.operators.failures import is_failed
from warcweave.operators.records import distinct_records, drop_bookkeeping, with_record_fields
from warcweave.operators.sampling import sample_per_group
from warcweave.plans.captures import table_capture_rows
from warcweave.tables import read_table

KEY = ["archive_path", "record_offset"]


def _fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_record_fields(read_table(spark, tables_dir, "warc_records"))


def capture_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index of response, revisit and resource records: id, URI, time, type, status, digest and
    location in the archive."""
    df = _fields(spark, tables_dir).where(F.col("warc_type").isin("response", "revisit", "resource"))
    out = df.select(
        *KEY,
        "warc_type",
        "id",
        "target_uri",
        "compact_date",
        detect_mime(F.col("payload")).alias("mime"),
        "http_status",
        header_value(F.col("headers"), "WARC-Payload-Digest").alias("payload_digest"),
        F.coalesce(F.octet_length("block"), F.lit(0)).cast("long").alias("block_length"),
    )
    return distinct_records(out)


def daily_capture_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and payload bytes per UTC day and WARC type (well-formed dates only)."""
    df = _fields(spark, tables_dir).where(F.col("capture_time").isNotNull())
    per_record = distinct_records(
        df.select(
            *KEY,
            F.to_date(F.substring("warc_date", 1, 10)).alias("day"),
            "warc_type",
            "payload_length",
        )
    )
    return per_record.groupBy("day", "warc_type").agg(
        F.count(F.lit(1)).alias("n_records"), F.sum("payload_length").cast("long").alias("payload_bytes")
    )


def approx_distinct_uris_per_host(spark: SparkSession, tables_dir: str, log_registers: int = 14) -> DataFrame:
    """Records per host (exact) and distinct URIs per host, for crawls too large for exact distinct counts.

    The estimate comes from a HyperLogLog sketch, which counts small sets almost exactly; with 2^14
    registers the standard error of large ones is below 1%."""
    df = _fields(spark, tables_dir).where(
        (F.col("host") != "") & F.col("host").isNotNull() & F.col("target_uri").isNotNull()
    )
    per_record = distinct_records(df.select(*KEY, "host", "target_uri"))
    return per_record.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.hll_sketch_estimate(F.hll_sketch_agg("target_uri", log_registers)).cast("double").alias("n_uris_approx"),
    )


def text_length_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of extracted text length in words, per route."""
    rows = table_capture_rows(spark, tables_dir).where(F.col("status") == "ok")
    rows = rows.select("route", word_count(F.col("content")).alias("words"))
    q = F.percentile_approx("words", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("route").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q")).select(
        "route",
        "n_rows",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def keyword_search(spark: SparkSession, tables_dir: str, term: str = "ikeepi") -> DataFrame:
    """Captures whose text contains ``term``, ignoring case (full folding) and white space.

    Folding and counting are Spark expressions (see ``functions.text.search_fold``), so a search
    over a whole crawl never leaves the JVM.
    """
    needle = python_search_fold(term)
    if not needle:
        raise ValueError("the search term needs a non-white-space character")
    rows = table_capture_rows(spark, tables_dir).where(F.col("status") == "ok")
    found = rows.select(*KEY, "id", "route", count_occurrences(search_fold(F.col("content")), needle).alias("n_hits"))
    return found.where(F.col("n_hits") > 0)


def capture_sample_by_route(
    spark: SparkSession, tables_dir: str, k: int = 100, seed: int = 42
) -> DataFrame:
    """A seeded uniform sample of ``min(k, n)`` captures per route, for manual review."""
    rows = table_capture_rows(spark, tables_dir).select(*KEY, "id", "route", "mime", "status")
    return sample_per_group(rows, "route", KEY, k, seed)


def exact_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts (white space squeezed) shared by captures under two or more distinct ids.

    Rows are grouped by the SHA-1 of the text, not the text, so the shuffle moves 40-character
    digests instead of documents.
    """
    rows = table_capture_rows(spark, tables_dir).where(
        (F.col("status") == "ok") & F.col("id").isNotNull()
    )
    norm = squeeze_whitespace(F.col("content"))
    rows = rows.select(*KEY, "id", norm.alias("_t")).where(F.col("_t") != "")
    rows = rows.select(*KEY, "id", F.sha1(F.encode("_t", "UTF-8")).alias("text_sha1"))
    groups = rows.groupBy("text_sha1").agg(
        F.countDistinct("id").alias("n_ids"),
        F.count(F.lit(1)).alias("n_records"),
        F.min("id").alias("example_id"),
    )
    return groups.where(F.col("n_ids") >= 2)


def payload_digest_verification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """WARC-Payload-Digest against the SHA-1 of the stored payload (revisits excluded)."""
    df = _fields(spark, tables_dir)
    declared = header_value(F.col("headers"), "WARC-Payload-Digest")
    df = df.where(declared.isNotNull() & ~F.col("warc_type").eqNullSafe(F.lit("revisit")))
    computed = F.concat(F.lit("sha1:"), sha1_base32(F.col("payload")))
    trimmed = F.trim(declared)
    is_sha1 = F.lower(F.substring(trimmed, 1, 5)) == "sha1:"
    matches = F.when(
        is_sha1,
        F.upper(trimmed.substr(F.lit(6), F.length(trimmed))) == F.substring(computed, 6, 32),
    )
    out = df.select(*KEY, declared.alias("declared"), computed.alias("computed"), matches.alias("matches"))
    return distinct_records(out)


def _record_ids(spark: SparkSession, tables_dir: str, types: tuple[str, ...] | None = None) -> DataFrame:
    """One row per trimmed WARC-Record-ID: the smallest record carrying it, with the fields
    linking reports need. Unique per id, so joins against it never multiply rows."""
    df = _fields(spark, tables_dir)
    rid = F.trim(header_value(F.col("headers"), "WARC-Record-ID"))
    df = df.where(rid.isNotNull())
    if types:
        df = df.where(F.col("warc_type").isin(*types))
    rec = F.struct(
        "archive_path",
        "record_offset",
        F.trim(header_value(F.col("headers"), "WARC-Payload-Digest")).alias("digest"),
        "id",
        "http_status",
    )
    return df.select(rid.alias("rid"), rec.alias("rec")).groupBy("rid").agg(F.min("rec").alias("rec"))


def _link(record_id: Column) -> Column:
    """Join key for a reference to another record. Records without one get a value of their own that no id
    equals, so that they don't all meet in one task; adaptive execution splits popular ids."""
    return F.coalesce(F.trim(record_id), F.concat_ws("\n", F.lit(""), *KEY))


def revisit_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each revisit with the original capture its WARC-Refers-To names."""
    df = _fields(spark, tables_dir).where(F.col("warc_type") == "revisit")
    revisits = distinct_records(
        df.select(
            *KEY,
            header_value(F.col("headers"), "WARC-Refers-To").alias("refers_to"),
            F.trim(header_value(F.col("headers"), "WARC-Payload-Digest")).alias("digest"),
        )
    )
    originals = _record_ids(spark, tables_dir)
    j = revisits.join(originals, _link(F.col("refers_to")) == F.col("rid"), "left")
    return j.select(
        *KEY,
        "refers_to",
        F.col("rec.archive_path").alias("original_archive_path"),
        F.col("rec.record_offset").alias("original_record_offset"),
        F.when(
            F.col("digest").isNotNull() & F.col("rec.digest").isNotNull(),
            F.col("digest") == F.col("rec.digest"),
        ).alias("digest_agrees"),
        F.col("rec.id").alias("original_id"),
    )


def request_response_pairing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request with the response it was sent for, through WARC-Concurrent-To."""
    df = _fields(spark, tables_dir).where(F.col("warc_type") == "request")
    requests = distinct_records(
        df.select(*KEY, header_value(F.col("headers"), "WARC-Concurrent-To").alias("concurrent_to"), "id")
    )
    responses = _record_ids(spark, tables_dir, ("response",))
    j = requests.join(responses, _link(F.col("concurrent_to")) == F.col("rid"), "left")
    return j.select(
        *KEY,
        "concurrent_to",
        F.col("rec.archive_path").alias("response_archive_path"),
        F.col("rec.record_offset").alias("response_record_offset"),
        F.col("rec.http_status").alias("http_status"),
        F.when(F.col("id").isNotNull() & F.col("rec.id").isNotNull(), F.col("id") == F.col("rec.id")).alias(
            "same_id"
        ),
    )


def declared_vs_detected_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HTTP-declared type of responses against the type detected from their bytes."""
    df = _fields(spark, tables_dir).where(
        (F.col("warc_type") == "response") & F.col("http_status").isNotNull()
    )
    declared = F.lower(F.trim(F.substring_index(header_value(F.col("http_headers"), "Content-Type"), ";", 1)))
    per_record = distinct_records(
        df.select(*KEY, declared.alias("declared_mime"), detect_mime(F.col("payload")).alias("mime"), "payload_length")
    )
    return per_record.groupBy("declared_mime", "mime").agg(
        F.count(F.lit(1)).alias("n_records"), F.sum("payload_length").cast("long").alias("payload_bytes")
    )


def http_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HTTP responses per host and status code, with payload bytes."""
    df = _fields(spark, tables_dir).where(F.col("http_status").isNotNull())
    per_record = distinct_records(df.select(*KEY, "host", "http_status", "payload_length"))
    return per_record.groupBy("host", "http_status").agg(
        F.count(F.lit(1)).alias("n_records"), F.sum("payload_length").cast("long").alias("payload_bytes")
    )


def capture_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture ids shared by two or more distinct records."""
    df = drop_bookkeeping(_fields(spark, tables_dir)).where(F.col("id").isNotNull())
    per_record = distinct_records(df.select(*KEY, "id", "warc_type"))
    groups = per_record.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.countDistinct("warc_type").alias("n_types"),
        F.countDistinct("archive_path").alias("n_archives"),
    )
    return groups.where(F.col("n_records") >= 2)


def latest_capture_per_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most recent successfully extracted response or resource capture of every URI."""
    rows = table_capture_rows(spark, tables_dir).where(
        (F.col("status") == "ok")
        & F.col("warc_type").isin("response", "resource")
        & F.col("capture_time").isNotNull()
        & F.col("target_uri").isNotNull()
    )
    best = F.max(F.struct("capture_time", "archive_path", "record_offset", "id", "mime"))
    g = rows.groupBy("target_uri").agg(best.alias("b"), F.count(F.lit(1)).alias("n_captures"))
    return g.select(
        "target_uri",
        F.col("b.id").alias("id"),
        F.col("b.capture_time").alias("capture_time"),
        F.col("b.archive_path").alias("archive_path"),
        F.col("b.record_offset").alias("record_offset"),
        F.col("b.mime").alias("mime"),
        "n_captures",
    )


def duplicate_payload_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Response captures with byte-identical payloads, grouped by payload SHA-1."""
    df = _fields(spark, tables_dir).where((F.col("warc_type") == "response") & (F.col("payload_length") > 0))
    per_record = distinct_records(
        df.select(*KEY, F.sha1(F.col("payload")).alias("payload_sha1"), "payload_length", "target_uri")
    )
    groups = per_record.groupBy("payload_sha1").agg(
        F.max("payload_length").alias("payload_length"),
        F.count(F.lit(1)).alias("n_records"),
        F.countDistinct("target_uri").alias("n_uris"),
        F.min(F.struct("archive_path", "record_offset")).alias("first"),
    )
    return groups.where(F.col("n_records") >= 2).select(
        "payload_sha1",
        "payload_length",
        "n_records",
        "n_uris",
        F.col("first.archive_path").alias("first_archive_path"),
        F.col("first.record_offset").alias("first_record_offset"),
    )


def late_records(spark: SparkSession, tables_dir: str, lateness_seconds: int = 7 * 24 * 3600) -> DataFrame:
    """Captures dated more than ``lateness_seconds`` before their archive file was written."""
    df = _fields(spark, tables_dir).where(F.col("capture_time").isNotNull())
    per_record = distinct_records(df.select(*KEY, "capture_time"))
    files = read_table(spark, tables_dir, "warc_files").select("archive_path", "modification_time")
    j = per_record.join(files, "archive_path")
    # whole seconds rounded down; only positive lags are kept, where truncation equals floor
    lag = F.expr("(unix_micros(modification_time) - unix_micros(capture_time)) div 1000000")
    j = j.withColumn("lag_seconds", lag.cast("long"))
    return j.where(F.col("lag_seconds") > lateness_seconds).select(
        *KEY, "capture_time", "modification_time", "lag_seconds"
    )


def host_capture_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host: captures, distinct URIs, captures per route, failures and payload bytes."""
    rows = table_capture_rows(spark, tables_dir)
    host = F.when(F.col("host") != "", F.col("host"))
    return rows.withColumn("host", host).groupBy("host").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.countDistinct("target_uri").alias("n_uris"),
        F.count(F.when(F.col("route") == "html", 1)).alias("n_html"),
        F.count(F.when(F.col("route") == "plaintext", 1)).alias("n_plaintext"),
        F.count(F.when(F.col("route") == "others", 1)).alias("n_others"),
        F.count(F.when(is_failed(F.col("status")), 1)).alias("n_failed"),
        F.coalesce(F.sum("payload_length"), F.lit(0)).cast("long").alias("payload_bytes"),
    )


def top_hosts_by_bytes(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` hosts with the most payload bytes (ties by host), ranked from 1."""
    df = _fields(spark, tables_dir).where(F.col("host").isNotNull() & (F.col("host") != ""))
    per_record = distinct_records(df.select(*KEY, "host", "payload_length"))
    per_host = per_record.groupBy("host").agg(
        F.sum("payload_length").cast("long").alias("payload_bytes"), F.count(F.lit(1)).alias("n_records")
    )
    # orderBy + limit runs as a per-task top-k followed by a merge of at most k rows per task.
    top = per_host.orderBy(F.col("payload_bytes").desc(), F.col("host").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("payload_bytes").desc(), F.col("host").asc()))
    return top.select(rank.cast("int").alias("rank"), "host", "payload_bytes", "n_records")


def route_mime_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captures per route, detected type and status, with extracted word volume."""
    rows = table_capture_rows(spark, tables_dir)
    words = F.when(F.col("status") == "ok", word_count(F.col("content"))).otherwise(F.lit(0))
    return rows.groupBy("route", "mime", "status").agg(
        F.count(F.lit(1)).alias("n_captures"), F.sum(words).cast("long").alias("content_words")
    )


def revisit_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each revisit record with the extracted text of the capture it refers to.

    A revisit stores no payload because the page was unchanged; its text is the original's. The
    originals' extracted rows are joined on the resolved (archive_path, record_offset).
    """
    links = revisit_resolution(spark, tables_dir).where(F.col("original_archive_path").isNotNull())
    texts = table_capture_rows(spark, tables_dir).select(
        F.col("archive_path").alias("original_archive_path"),
        F.col("record_offset").alias("original_record_offset"),
        F.col("content_type").alias("original_content_type"),
        F.col("content"),
        F.col("status").alias("original_status"),
    )
    joined = links.join(texts, ["original_archive_path", "original_record_offset"], "left")
    return joined.select(
        *KEY, "original_archive_path", "original_record_offset", "original_id",
        "original_content_type", "content", "original_status",
    )


def write_capture_index(index: DataFrame, output_path: str, overwrite: bool = False) -> None:
    """Write a capture index for lookups by URI and time.

    Rows are range-partitioned and sorted on (target_uri, compact_date), so each file and row
    group covers a narrow URI range and a lookup's filter skips the rest through Parquet min/max
    statistics. Lookups by archive location filter on archive_path and record_offset.
    """
    ordered = index.repartitionByRange("target_uri", "compact_date").sortWithinPartitions("target_uri", "compact_date")
    ordered.write.mode("overwrite" if overwrite else "errorifexists").parquet(output_path)

"""Capture text: the crawl job's per-record result and the reports built on it.

``capture_rows`` is the heart of the crawl job. For every record kept by the bookkeeping filters
it builds the capture id, detects the media type from the payload, extracts text (raw markup for
text/html), and turns failures into ERROR rows, all in one map-side pass. When the input may list a
record more than once (an ingested table), surplus rows are left out by their place in its files, so neither
blocks nor texts cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warcweave.operators.detect import detect_mime
from warcweave.operators.extract import extract_text, with_content_type
from warcweave.operators.failures import error_content, is_failed, with_status_totals
from warcweave.operators.records import (
    content_length_short,
    distinct_records,
    drop_bookkeeping,
    read_distinct_records,
    spread,
    with_record_fields,
)
from warcweave.operators.routing import route_of, select_route
from warcweave.tables import read_table

TABLE_KEY = ("archive_path", "record_offset")


def _bad_reason() -> Column:
    return (
        F.when(F.col("target_uri").isNull(), "bad record: missing WARC-Target-URI")
        .when(F.col("parts.protocol").isNull(), "bad record: unparseable WARC-Target-URI")
        .when(F.col("warc_date").isNull(), "bad record: missing WARC-Date")
        .when(F.col("_short"), "bad record: block shorter than its Content-Length")
    )


def capture_rows(
    records: DataFrame,
    key: Sequence[str] = TABLE_KEY,
    dedupe: bool = True,
    max_inflated: int | None = None,
) -> DataFrame:
    """Extracted captures of a records DataFrame, one row per kept record.

    Columns: key columns, id, mime, content_type, content, status, error, route, plus per-record
    fields used by reports (warc_type, target_uri, host, warc_date, capture_time, http_status,
    payload_length).
    """
    df = drop_bookkeeping(with_record_fields(records))
    df = df.withColumn("_short", content_length_short(F.col("block"), F.col("headers")))
    if "scan_error" in df.columns:
        df = df.withColumn("_short", F.col("_short") | F.col("scan_error").isNotNull())
    bad = F.col("id").isNull() | F.col("_short")
    df = df.withColumn("_bad", bad).withColumn("mime", detect_mime(F.col("payload")))
    kwargs = {} if max_inflated is None else {"max_inflated": max_inflated}
    df = extract_text(df, skip=F.col("_bad"), html_markup=True, **kwargs)
    status = F.when(F.col("_bad"), F.lit("bad_record")).otherwise(F.col("ext_status"))
    df = df.withColumn("status", status)
    failed = is_failed(F.col("status"))
    error = F.when(F.col("_bad"), _bad_reason()).when(
        failed, F.coalesce(F.col("ext_error"), F.lit("extraction failed"))
    )
    df = df.withColumn("error", error)
    df = df.withColumn(
        "content_type",
        F.when(failed, F.lit("ERROR")).otherwise(with_content_type(F.col("mime"), F.col("charset"))),
    ).withColumn(
        "content",
        F.when(failed, error_content(F.col("error"), F.col("status"), F.col("headers"))).otherwise(
            F.col("content")
        ),
    )
    df = df.withColumn("route", route_of(F.col("content_type")))
    out = df.select(
        *key, "id", "mime", "content_type", "content", "status", "error", "route",
        "warc_type", "target_uri", "host", "warc_date", "capture_time", "http_status",
        "payload_length",
    )
    return distinct_records(out, key) if dedupe else out


def table_capture_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return capture_rows(spread(read_distinct_records(spark, tables_dir)), dedupe=False)


def extract_capture_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text of every non-bookkeeping capture by its detected type, failures kept as rows."""
    return table_capture_rows(spark, tables_dir).select(
        "archive_path", "record_offset", "id", "mime", "content_type", "content", "status"
    )


def detect_media_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Media type of every record's payload, from its bytes alone."""
    df = with_record_fields(read_table(spark, tables_dir, "warc_records"))
    out = df.select("archive_path", "record_offset", detect_mime(F.col("payload")).alias("mime"))
    return distinct_records(out)


def html_passthrough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole decoded markup of captures detected as text/html."""
    rows = table_capture_rows(spark, tables_dir)
    return rows.where((F.col("mime") == "text/html") & (F.col("status") != "bad_record")).select(
        "archive_path", "record_offset", "id", "content_type", "content", "status"
    )


def capture_error_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every failed capture as an ERROR row carrying a message and the record's headers."""
    rows = table_capture_rows(spark, tables_dir)
    return rows.where(is_failed(F.col("status"))).select(
        "archive_path", "record_offset", "id", "content_type", "content", "route", "status", "error"
    )


def capture_failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed captures and why.

    The result's ``status_totals.get`` has the run's number of captures per status, once it was written or collected.
    """
    report, report.status_totals = capture_failure_report_with_totals(spark, tables_dir)
    return report


def capture_failure_report_with_totals(spark: SparkSession, tables_dir: str):
    rows, totals = with_status_totals(table_capture_rows(spark, tables_dir))
    report = rows.where(is_failed(F.col("status"))).select(
        "archive_path",
        "record_offset",
        "id",
        F.when(F.col("status") != "bad_record", F.col("mime")).alias("mime"),
        "status",
        "error",
    )
    return report, totals


def _route(spark: SparkSession, tables_dir: str, route: str) -> DataFrame:
    return select_route(table_capture_rows(spark, tables_dir), route).select(
        "archive_path", "record_offset", "id", "content_type", "content"
    )


def route_html(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captures whose content type names HTML, XHTML, XML or RSS."""
    return _route(spark, tables_dir, "html")


def route_plaintext(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captures whose content type names plain text."""
    return _route(spark, tables_dir, "plaintext")


def route_others(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything else: PDF, office, images, containers, Atom, SVG and all ERROR rows."""
    return _route(spark, tables_dir, "others")

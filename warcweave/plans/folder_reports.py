"""Reports and extraction jobs over a folder of documents held as a binary file listing
(``path, modification_time, length, content``), such as the ``doc_files`` table or the result of
``warcweave.sources.files.binary_scan``.

Detection and cheap decoding run on the JVM; the per-format readers run in Arrow-batched UDFs
that only receive the rows of their formats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warcweave.formats import containers
from warcweave.operators.detect import detect_mime
from warcweave.operators.extract import container_members_udf, extract_text, pdf_pages_udf
from warcweave.operators.failures import with_status_totals
from warcweave.operators.records import spread
from warcweave.tables import read_table

DEFAULT_MAX_CHARS = 100_000

# Media type a file-name extension promises.
EXTENSION_TYPES = {
    "pdf": "application/pdf",
    "docx": "application/vnd.openxmlformats-officedocument.wordprocessingml.document",
    "xlsx": "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet",
    "pptx": "application/vnd.openxmlformats-officedocument.presentationml.presentation",
    "odt": "application/vnd.oasis.opendocument.text",
    "epub": "application/epub+zip",
    "zip": "application/zip",
    "gz": "application/x-gzip",
    "bz2": "application/x-bzip2",
    "xz": "application/x-xz",
    "txt": "text/plain",
    "html": "text/html",
    "htm": "text/html",
    "xhtml": "application/xhtml+xml",
    "xml": "application/xml",
    "rss": "application/rss+xml",
    "atom": "application/atom+xml",
    "svg": "image/svg+xml",
    "png": "image/png",
    "jpg": "image/jpeg",
    "gif": "image/gif",
    "eml": "message/rfc822",
    "rtf": "application/rtf",
}

PACKAGED_TYPES = (
    "application/vnd.openxmlformats-officedocument.presentationml.presentation",
    "application/epub+zip",
)
CONTAINER_TEXT_TYPES = (
    "application/zip", "application/x-gzip", "application/x-bzip2", "application/x-xz", "message/rfc822",
)


def doc_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "doc_files"))


def file_extension(path) -> F.Column:
    """Lower-cased text after the last ``.`` of the file's own name; empty without one or when the
    only dot leads the name."""
    name = F.substring_index(path, "/", -1)
    after = F.substring_index(name, ".", -1)
    dot = F.length(name) - F.length(after)
    return F.when(dot > 1, F.lower(after)).otherwise(F.lit(""))


def with_mime(files: DataFrame) -> DataFrame:
    return files.withColumn("mime", detect_mime(F.col("content")))


def file_text(
    files: DataFrame,
    max_chars: int = DEFAULT_MAX_CHARS,
    max_inflated: int = containers.DEFAULT_MAX_INFLATED,
) -> DataFrame:
    """Add mime, text, status and error: body text for every file (HTML extracted, not passed
    through), failing with ``too_long`` rather than truncating past ``max_chars`` code points."""
    df = extract_text(with_mime(files), data_col="content", html_markup=False, max_inflated=max_inflated)
    too_long = (F.col("ext_status") == "ok") & (F.char_length("content") > max_chars)
    status = F.when(too_long, F.lit("too_long")).otherwise(F.col("ext_status"))
    error = F.when(too_long, F.lit(f"text longer than {max_chars} characters")).otherwise(F.col("ext_error"))
    text = F.when(status.isin("parse_error", "too_long"), F.lit(None).cast("string")).otherwise(F.col("content"))
    return df.withColumn("status", status).withColumn("error", error).withColumn("text", text)


def detect_file_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Media type of every document from its bytes alone."""
    return with_mime(doc_files(spark, tables_dir)).select("path", "length", "mime")


def file_type_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes per extension and detected type."""
    df = with_mime(doc_files(spark, tables_dir)).withColumn("extension", file_extension(F.col("path")))
    return df.groupBy("extension", "mime").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("length").cast("long").alias("total_bytes")
    )


def extension_mismatch_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose extension promises another media type than their content shows."""
    mapping = F.create_map(*[F.lit(x) for kv in sorted(EXTENSION_TYPES.items()) for x in kv])
    df = with_mime(doc_files(spark, tables_dir)).withColumn("extension", file_extension(F.col("path")))
    df = df.withColumn("expected_mime", mapping[F.col("extension")])
    return df.where(F.col("expected_mime").isNotNull() & (F.col("expected_mime") != F.col("mime"))).select(
        "path", "extension", "expected_mime", "mime"
    )


def duplicate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose contents are byte-for-byte identical to another file's.

    Contents are hashed where they are read; only (path, digest) pairs are shuffled.
    """
    files = doc_files(spark, tables_dir).where(F.col("length") > 0)
    digests = files.select("path", F.sha2(F.col("content"), 256).alias("content_sha256"))
    groups = digests.groupBy("content_sha256").agg(
        F.count(F.lit(1)).alias("group_size"), F.min(F.encode("path", "UTF-8")).alias("_first")
    ).where(F.col("group_size") >= 2)
    return digests.join(groups, "content_sha256").select("path", "content_sha256", "group_size", F.decode("_first", "UTF-8").alias("first_path"))


def extract_file_text_capped(spark: SparkSession, tables_dir: str, max_chars: int = DEFAULT_MAX_CHARS) -> DataFrame:
    """Text of every document, failing (never truncating) past ``max_chars`` characters."""
    return file_text(doc_files(spark, tables_dir), max_chars).select("path", "mime", "text", "status", "error")


def sentinel_text(df: DataFrame) -> DataFrame:
    """``(path, text, status)`` where failed files carry the literal text FAILED."""
    failed = F.col("status").isin("parse_error", "too_long")
    return df.select("path", F.when(failed, F.lit("FAILED")).otherwise(F.col("text")).alias("text"), "status")


def file_failed_sentinel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(path, text) per document, FAILED for failed files, with the status that tells them apart."""
    return sentinel_text(file_text(doc_files(spark, tables_dir)))


def folder_failure_report_with_totals(files: DataFrame, max_chars: int = DEFAULT_MAX_CHARS):
    rows, totals = with_status_totals(file_text(files, max_chars))
    report = rows.where(F.col("status").isin("parse_error", "too_long")).select(
        "path", "mime", "status", "length", "error"
    )
    return report, totals


def folder_failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that failed extraction and why.

    The result's ``status_totals.get`` has the run's number of files per status, once it was written or collected.
    """
    report, report.status_totals = folder_failure_report_with_totals(doc_files(spark, tables_dir))
    return report


def _typed(spark: SparkSession, tables_dir: str, condition) -> DataFrame:
    files = with_mime(doc_files(spark, tables_dir)).where(condition)
    df = extract_text(files, data_col="content", html_markup=False)
    return df.withColumnRenamed("ext_status", "status")


def extract_plain_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain-text documents decoded exactly, with the charset used."""
    return _typed(spark, tables_dir, F.col("mime") == "text/plain").select("path", "charset", "content", "status")


def _content(df: DataFrame) -> DataFrame:
    return df.select("path", F.coalesce(F.col("content"), F.lit("")).alias("content"), "status")


def extract_html_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Body text of HTML documents."""
    return _content(_typed(spark, tables_dir, F.col("mime") == "text/html"))


def extract_xml_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Character data of XML, XHTML and SVG documents."""
    cond = F.col("mime").isin("application/xml", "application/xhtml+xml", "image/svg+xml")
    return _content(_typed(spark, tables_dir, cond))


def extract_feed_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles and descriptions of RSS and Atom feeds."""
    return _content(_typed(spark, tables_dir, F.col("mime").isin("application/rss+xml", "application/atom+xml")))


def extract_pdf_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text layer of PDF documents in page order."""
    return _content(_typed(spark, tables_dir, F.col("mime") == "application/pdf"))


def pdf_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per page of every readable PDF."""
    files = with_mime(doc_files(spark, tables_dir)).where(F.col("mime") == "application/pdf")
    pages = files.select("path", pdf_pages_udf(F.col("content")).alias("pages")).where(F.col("pages").isNotNull())
    return pages.select("path", F.posexplode("pages").alias("pos", "page_text")).select(
        "path", (F.col("pos") + 1).cast("int").alias("page_number"), "page_text"
    )


def extract_docx_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paragraph and table text of Word documents, headers and footers included."""
    cond = F.col("mime") == "application/vnd.openxmlformats-officedocument.wordprocessingml.document"
    return _content(_typed(spark, tables_dir, cond))


def extract_xlsx_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheet names and cell values of Excel workbooks."""
    cond = F.col("mime") == "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet"
    return _content(_typed(spark, tables_dir, cond))


def extract_packaged_xml_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text of PowerPoint, OpenDocument and EPUB packages."""
    cond = F.col("mime").isin(*PACKAGED_TYPES) | F.col("mime").startswith("application/vnd.oasis.opendocument.")
    return _content(_typed(spark, tables_dir, cond))


def extract_container_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member text of zip, tar, gzip, bzip2, xz and mail containers, joined per file."""
    return _content(_typed(spark, tables_dir, F.col("mime").isin(*CONTAINER_TEXT_TYPES)))


def container_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member inside container files, recursively, with parent, position, depth and bytes."""
    cond = F.col("mime").isin("application/zip", "application/x-gzip", "application/x-bzip2", "application/x-xz")
    files = with_mime(doc_files(spark, tables_dir)).where(cond)
    members = files.select("path", container_members_udf()(F.col("content"), F.col("mime")).alias("m"))
    return members.select("path", F.explode("m").alias("m")).select(
        "path", "m.member_path", "m.member_index", "m.depth", "m.payload"
    )

"""The two end-to-end jobs and their sinks.

* Crawl job: archive folder -> records -> bookkeeping filters -> capture id -> detection ->
  extraction (raw markup for HTML) -> ERROR rows -> routes -> SequenceFiles or a Parquet table.
* Folder job: document folder -> detection -> extraction with a text limit -> FAILED sentinel ->
  ``(path,text)`` text lines, or a Parquet table.

Both are one map-side pass over their input with no shuffle. The SequenceFile sink writes three
route folders from one persisted extraction, so each record is parsed once.
"""

from __future__ import annotations

import time

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warcweave.operators.routing import ROUTES
from warcweave.plans import commits
from warcweave.plans.captures import capture_rows
from warcweave.plans.commits import path_exists
from warcweave.plans.folder_reports import DEFAULT_MAX_CHARS, file_text, sentinel_text
from warcweave.sources.listing import list_files
from warcweave.sources.readers import binary_scan, register_sources, warc_scan

SCAN_KEY = ("archive_path", "record_index")
TABLE_COLUMNS = ["archive_path", "record_index", "id", "content_type", "content", "mime", "status", "error", "route"]
TABLE_SCHEMA = "archive_path string, record_index bigint, id string, content_type string, content string, mime string, status string, error string, route string"


def _require(*paths: str | None) -> None:
    for p in paths:
        if p is None or not str(p).strip():
            raise ValueError("input and output paths are required")


def crawl_captures(records: DataFrame) -> DataFrame:
    """Crawl-job rows of scanned records (keyed by archive_path and record_index)."""
    return capture_rows(records, key=SCAN_KEY, dedupe=False)


def crawl_to_sequence_files(
    spark: SparkSession, input_path: str, output_path: str, run_stamp: int | None = None
) -> DataFrame:
    """Write ``<output><stamp>/{html,plaintext,others}`` SequenceFiles of (Text id, Text content).

    The stamp is the run's epoch milliseconds, appended with no separator. An existing output is
    never overwritten. Returns the rows written, with their routes; they stay persisted so that
    the three route writes parse each record once; call ``unpersist()`` on them when done.
    """
    _require(input_path, output_path)
    stamp = int(time.time() * 1000) if run_stamp is None else int(run_stamp)
    out = f"{output_path}{stamp}"
    if path_exists(spark, out):
        raise FileExistsError(out)
    rows = crawl_captures(warc_scan(spark, input_path)).select(
        "archive_path", "record_index", "id", "content_type", "content", "route", "status"
    )
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    for route in ROUTES:
        pairs = rows.where(F.col("route") == route).select(
            F.coalesce(F.col("id"), F.lit("")).alias("k"), F.coalesce(F.col("content"), F.lit("")).alias("v")
        )
        pairs.rdd.map(lambda r: (r[0], r[1])).saveAsNewAPIHadoopFile(
            f"{out}/{route}",
            "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat",
            keyClass="org.apache.hadoop.io.Text",
            valueClass="org.apache.hadoop.io.Text",
        )
    return rows


def read_sequence_files(spark: SparkSession, folder: str) -> DataFrame:
    """(id, content) pairs of one route folder written by :func:`crawl_to_sequence_files`."""
    rdd = spark.sparkContext.sequenceFile(folder, "org.apache.hadoop.io.Text", "org.apache.hadoop.io.Text")
    return spark.createDataFrame(rdd, "id string, content string")


def crawl_to_route_table(spark: SparkSession, input_path: str, output_path: str, overwrite: bool = False, group_size: int | None = None) -> DataFrame:
    """Archive folder to one Parquet table of capture text partitioned by route; returns the
    table read back.

    The table is committed in groups of ``group_size`` archives, by default eight for each core of the
    cluster. :func:`resume_crawl_to_route_table` completes the table of a run that was stopped.
    """
    _require(input_path, output_path)
    if overwrite:
        spark.createDataFrame([], TABLE_SCHEMA).write.mode("overwrite").partitionBy("route").parquet(output_path)
    elif path_exists(spark, output_path):
        raise FileExistsError(output_path)
    return _completed(spark, input_path, output_path.rstrip("/"), group_size)


def resume_crawl_to_route_table(spark: SparkSession, input_path: str, table_path: str, group_size: int | None = None) -> DataFrame:
    """Crawl only the archives that the table lacks, and return the table.

    It then equals that of one whole run. Committed archives are not read again, and when all are
    committed nothing changes. Rows of archives that were not committed are in hidden files only.
    """
    _require(input_path, table_path)
    table_path = table_path.rstrip("/")
    if path_exists(spark, table_path) and not path_exists(spark, f"{table_path}/{commits.GROUPS}"):
        raise ValueError(f"{table_path} was not written by the crawl job")
    return _completed(spark, input_path, table_path, group_size)


def _completed(spark: SparkSession, input_path: str, table_path: str, group_size: int | None) -> DataFrame:
    register_sources(spark)
    commits.recovered(spark, table_path)
    pending = commits.without_committed(spark, [f.relative for f in list_files(input_path)], table_path)
    size = group_size or 8 * spark.sparkContext.defaultParallelism
    for start in range(0, len(pending), size):
        archives = pending[start : start + size]
        rows = crawl_captures(spark.read.format("warc").option("files", "\n".join(archives)).load(input_path))
        commits.publish(spark, commits.write_group(rows.select(*TABLE_COLUMNS), archives, table_path, "route"), table_path)
    return spark.read.schema(TABLE_SCHEMA).parquet(table_path).select(*TABLE_COLUMNS)


def folder_rows(files: DataFrame, max_chars: int = DEFAULT_MAX_CHARS) -> DataFrame:
    return file_text(files, max_chars).select("path", "mime", "text", "status", "error")


def folder_to_text_lines(
    spark: SparkSession, input_path: str, output_path: str, max_chars: int = DEFAULT_MAX_CHARS
) -> DataFrame:
    """Write every file as an unescaped ``(path,text)`` text line; failed files read FAILED.

    Returns the rows written (persisted; call ``unpersist()`` when done). Text never passes
    through the driver.
    """
    _require(input_path, output_path)
    if path_exists(spark, output_path):
        raise FileExistsError(output_path)
    rows = sentinel_text(file_text(binary_scan(spark, input_path), max_chars)).persist(StorageLevel.MEMORY_AND_DISK)
    line = F.concat(F.lit("("), F.col("path"), F.lit(","), F.coalesce(F.col("text"), F.lit("")), F.lit(")"))
    rows.select(line.alias("value")).write.text(output_path)
    return rows


def folder_to_text_table(
    spark: SparkSession, input_path: str, output_path: str, overwrite: bool = False,
    max_chars: int = DEFAULT_MAX_CHARS,
) -> DataFrame:
    """Document folder to a Parquet table of path, mime, text, status and error."""
    _require(input_path, output_path)
    if not overwrite and path_exists(spark, output_path):
        raise FileExistsError(output_path)
    rows = folder_rows(binary_scan(spark, input_path), max_chars)
    rows.write.mode("overwrite" if overwrite else "errorifexists").parquet(output_path)
    return spark.read.parquet(output_path).select("path", "mime", "text", "status", "error")

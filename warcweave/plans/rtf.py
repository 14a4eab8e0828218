"""Text of RTF documents found in document folders and in crawls."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType, StructField, StructType

from warcweave.formats.rtf import rtf_text
from warcweave.operators.detect import detect_mime
from warcweave.operators.records import distinct_records, drop_bookkeeping, with_record_fields
from warcweave.session import ship_package
from warcweave.tables import read_table

RESULT = StructType([StructField("content", StringType()), StructField("status", StringType())])


def _one(data):
    if data is None:
        return {"content": None, "status": None}
    try:
        return {"content": rtf_text(bytes(data)), "status": "ok"}
    except Exception:
        return {"content": "", "status": "parse_error"}


def _rtf(data: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_one(d) for d in data], columns=["content", "status"])


def rtf_udf(data: Column) -> Column:
    ship_package()
    return pandas_udf(_rtf, RESULT)(data)


def extract_rtf_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RTF text of document files and of non-bookkeeping captures.

    Rows: source (``file`` or ``capture``), path (file path or archive path), record_offset (NULL
    for files), content and status (``ok`` or ``parse_error``).
    """
    files = read_table(spark, tables_dir, "doc_files")
    files = files.where(detect_mime(F.col("content")) == "application/rtf").select(
        F.lit("file").alias("source"), "path", F.lit(None).cast("long").alias("record_offset"),
        rtf_udf(F.col("content")).alias("r"),
    )
    recs = drop_bookkeeping(with_record_fields(read_table(spark, tables_dir, "warc_records")))
    recs = recs.where(detect_mime(F.col("payload")) == "application/rtf")
    recs = distinct_records(recs.select("archive_path", "record_offset", rtf_udf(F.col("payload")).alias("r")))
    recs = recs.select(F.lit("capture").alias("source"), F.col("archive_path").alias("path"), "record_offset", "r")
    return files.unionByName(recs).select("source", "path", "record_offset", "r.content", "r.status")

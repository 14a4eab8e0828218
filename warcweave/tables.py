"""Access to the Parquet tables a crawl is delivered as."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from warcweave.session import shared_dir

RECORD_KEY = ("archive_path", "record_offset")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    if not tables_dir:
        raise ValueError("a tables folder is required")
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table below ``spark.checkpoint.dir``, read back, so that no later step repeats its work."""
    path = f"{shared_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

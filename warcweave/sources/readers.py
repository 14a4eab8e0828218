"""Entry points that register the data sources and read a folder."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from warcweave.session import bound_batches, ship_package
from warcweave.sources import arrivals, files, listing, warc, warc_sink
from warcweave.sources.files import FolderDataSource
from warcweave.sources.warc import WarcDataSource

# Streaming sources are planned by a Python process on the driver that does not see files added
# with addPyFile, so the source modules travel by value inside the pickled data source.
for _module in (listing, arrivals, warc_sink, warc, files):
    cloudpickle.register_pickle_by_value(_module)


def register_sources(spark: SparkSession) -> None:
    ship_package(spark)
    bound_batches(spark)
    spark.dataSource.register(WarcDataSource)
    spark.dataSource.register(FolderDataSource)


def warc_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of every archive under ``path`` (plain or per-record gzip)."""
    if not path:
        raise ValueError("an archive folder path is required")
    register_sources(spark)
    return spark.read.format("warc").load(path)


def binary_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per file under ``path`` with its whole content; hidden names skipped."""
    if not path:
        raise ValueError("a document folder path is required")
    register_sources(spark)
    return spark.read.format("docfolder").load(path)

"""Parquet tables that grow by groups of input files and survive a stop at any point.

A group's rows are first written below the table's hidden folder ``_groups``, which Parquet readers skip, with
the names of its input files beside them. Once both are complete the group counts, and its data files are moved
into the table. A run that stopped before that leaves only hidden files; one that stopped between two moves is
completed by the next run. So a plain read of the table never finds a group's rows twice, and after a completed
run finds all of them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GROUPS = "_groups"


def _hadoop(spark: SparkSession, path: str):
    """The path and its file system, as Spark's own readers see them."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _hadoop(spark, path)
    return filesystem.exists(hadoop_path)


def children(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, none if there is no such folder."""
    filesystem, hadoop_path = _hadoop(spark, path)
    return sorted(x.getPath().getName() for x in filesystem.listStatus(hadoop_path)) if filesystem.exists(hadoop_path) else []


def _complete_groups(spark: SparkSession, table_path: str) -> list[str]:
    folder = f"{table_path}/{GROUPS}"
    return [f"{folder}/{name}" for name in children(spark, folder) if all(path_exists(spark, f"{folder}/{name}/{part}/_SUCCESS") for part in ("data", "files"))]


def write_group(rows: DataFrame, files: list[str], table_path: str, partition_by: str) -> str:
    """Write a group's rows and the names of its input files where readers don't see them yet."""
    group = f"{table_path}/{GROUPS}/{uuid.uuid4().hex}"
    rows.write.partitionBy(partition_by).parquet(f"{group}/data")
    rows.sparkSession.createDataFrame([(x,) for x in files], "file string").write.parquet(f"{group}/files")
    return group


def publish(spark: SparkSession, group: str, table_path: str) -> None:
    """Move a complete group's data files into the table; files that were moved before are in place."""
    for partition in children(spark, f"{group}/data"):
        if "=" not in partition:
            continue
        filesystem, target = _hadoop(spark, f"{table_path}/{partition}")
        filesystem.mkdirs(target)
        for name in children(spark, f"{group}/data/{partition}"):
            source, final = (_hadoop(spark, f"{folder}/{partition}/{name}")[1] for folder in (f"{group}/data", table_path))
            if not filesystem.rename(source, final):
                raise OSError(f"could not move {source} to {final}")


def recovered(spark: SparkSession, table_path: str) -> None:
    """Make the table's folder if there is none, and complete the groups whose publication was cut short."""
    filesystem, folder = _hadoop(spark, f"{table_path}/{GROUPS}")
    filesystem.mkdirs(folder)
    for group in _complete_groups(spark, table_path):
        publish(spark, group, table_path)


def without_committed(spark: SparkSession, files: list[str], table_path: str) -> list[str]:
    """Those of ``files`` that no complete group of the table holds, in order."""
    groups = _complete_groups(spark, table_path)
    if not groups or not files:
        return files
    listed = spark.createDataFrame([(x,) for x in files], "file string")
    done = spark.read.schema("file string").parquet(*(f"{group}/files" for group in groups))
    return [row.file for row in listed.join(done, "file", "left_anti").orderBy(F.col("file")).collect()]

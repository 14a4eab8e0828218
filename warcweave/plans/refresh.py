"""A text table of a document folder that is brought up to date file by file.

Each refresh writes a complete new version of the table beside the old ones: it extracts the text of new and
changed files and copies all other rows. A version counts once Spark has marked it as complete, so readers see the
old one until then, and a stopped refresh changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warcweave.plans.commits import children, path_exists
from warcweave.plans.folder_reports import DEFAULT_MAX_CHARS, file_text
from warcweave.session import ship_package
from warcweave.sources.listing import list_files, open_input
from warcweave.tables import written

SCHEMA = "path string, mime string, text string, status string, error string, change string, modification_time timestamp, length bigint"
_TASK_BYTES = 64 << 20


def latest_version(spark: SparkSession, table_path: str) -> int:
    """Number of the newest complete version, 0 if there is none."""
    numbers = [int(name[1:]) for name in children(spark, table_path) if name[:1] == "v" and name[1:].isdigit()]
    return max((n for n in numbers if path_exists(spark, f"{table_path}/v{n}/_SUCCESS")), default=0)


def read_folder_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest complete version of the table; no rows if there is none."""
    version = latest_version(spark, table_path)
    return spark.read.schema(SCHEMA).parquet(f"{table_path}/v{version}") if version else spark.createDataFrame([], SCHEMA)


def _with_content(files: DataFrame) -> DataFrame:
    """``files`` with the bytes at ``file`` as ``content``."""
    ship_package(files.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, file in enumerate(batch.column("file").to_pylist()):
                with open_input(file) as opened:
                    yield pa.RecordBatch.from_arrays([*batch.slice(at, 1).columns, pa.array([opened.read()], pa.binary())], [*batch.schema.names, "content"])

    return files.mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in files.dtypes) + ", content binary")


def refresh_folder_table(spark: SparkSession, input_path: str, table_path: str, max_chars: int = DEFAULT_MAX_CHARS) -> DataFrame:
    """Bring the text table up to date with the folder and return it.

    ``change`` says what this refresh found: ``new``, ``changed`` (another modification time or length) or
    ``unchanged``. Only new and changed files are read. Deleted files have no row in the new version.
    Earlier versions stay until their folders are removed.
    """
    if not input_path or not table_path:
        raise ValueError("input and output paths are required")
    table_path = table_path.rstrip("/")
    version, before = latest_version(spark, table_path), read_folder_table(spark, table_path)
    listed = spark.createDataFrame([(f"/{f.relative}", f.path, f.mtime.replace(microsecond=0), f.size) for f in list_files(input_path)], "path string, file string, modification_time timestamp, length bigint")
    known = before.select("path", F.struct("modification_time", "length").alias("known"))
    same = F.col("known") == F.struct("modification_time", "length")
    change = F.when(F.col("known").isNull(), "new").when(same, "unchanged").otherwise("changed")
    marked = written(listed.join(known, "path", "full").withColumn("change", F.when(F.col("file").isNull(), "deleted").otherwise(change)).drop("known"), "changes")

    pending = marked.where("change in ('new', 'changed')")
    tasks = max(spark.sparkContext.defaultParallelism, -(-(pending.agg(F.sum("length")).first()[0] or 0) // _TASK_BYTES))
    fresh = file_text(_with_content(pending.repartition(tasks)), max_chars)
    # few rows leave, so usually only their paths move
    kept = before.join(marked.where("change in ('changed', 'deleted')").select("path"), "path", "left_anti").withColumn("change", F.lit("unchanged"))
    columns = [field.split()[0] for field in SCHEMA.split(", ")]
    following = max([version, *(int(name[1:]) for name in children(spark, table_path) if name[:1] == "v" and name[1:].isdigit())]) + 1
    kept.select(*columns).unionByName(fresh.select(*columns)).write.parquet(f"{table_path}/v{following}")
    return read_folder_table(spark, table_path)

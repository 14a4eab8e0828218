"""Document folders as a Spark data source: ``spark.read.format("docfolder").load(folder)``.

One row per file at any depth: ``path`` (below the folder, with a leading ``/``),
``modification_time`` (to the second), ``length`` and ``content``. Names starting with ``_`` or
``.`` are hidden and skipped; zero-length files are kept (Spark's ``binaryFile`` drops them).
Files are packed into partitions of about 64 MiB so small files do not each cost a task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from warcweave.sources.arrivals import ArrivalsReader
from warcweave.sources.listing import Listed, list_files, open_input, pack_by_size

SCHEMA = "path string, modification_time timestamp, length bigint, content binary"
PARTITION_BYTES = 64 * 1024 * 1024


class FilesPartition(InputPartition):
    def __init__(self, files: list[tuple[str, str, str]]) -> None:
        super().__init__(files)
        self.files = files


def _row(path: str, relative: str, mtime_iso: str) -> tuple:
    with open_input(path) as fh:
        content = fh.read()
    mtime = dt.datetime.fromisoformat(mtime_iso).replace(microsecond=0)
    return ("/" + relative, mtime, len(content), content)


def _rows(partition: FilesPartition | None):
    if partition is None:  # Spark asks for one empty partition when there are none
        return
    for path, relative, mtime in partition.files:
        yield _row(path, relative, mtime)


def _partitions(files: list[Listed]) -> list[FilesPartition]:
    return [
        FilesPartition([(f.path, f.relative, f.mtime.isoformat()) for f in group])
        for group in pack_by_size(files, PARTITION_BYTES)
    ]


class FolderReader(DataSourceReader):
    def __init__(self, options: dict) -> None:
        self.root = options.get("path") or ""
        if not self.root:
            raise ValueError("a document folder path is required")

    def partitions(self):
        return _partitions(list_files(self.root))

    def read(self, partition: FilesPartition):
        yield from _rows(partition)


class FolderStreamReader(ArrivalsReader):
    """Documents as they arrive in a watched folder."""

    def split(self, files: list[Listed]) -> list[FilesPartition]:
        return _partitions(files)

    def read(self, partition: FilesPartition):
        yield from _rows(partition)


class FolderDataSource(DataSource):
    """``format("docfolder")``: one row per file under ``path``."""

    @classmethod
    def name(cls) -> str:
        return "docfolder"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema):
        return FolderReader(self.options)

    def streamReader(self, schema):
        return FolderStreamReader(self.options)

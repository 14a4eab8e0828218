"""WARC archives as a target: ``records.write.format("warc").mode("append").save(folder)``.

Rows have ``archive_path`` (relative), ``warc_version``, ``headers`` and ``block``, as the reader gives them. All
rows of an archive must come to one task, in their order. Archives named ``*.gz`` get one gzip member per record.
A row without headers and block stands for an archive without records.

Tasks write below a folder of the run's own, and their archives are moved to their places when all tasks are
done. Nothing is replaced: an archive that exists already fails the job.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql.datasource import DataSourceArrowWriter, WriterCommitMessage

from warcweave.sources.listing import open_fs


#: zlib's usual level; the highest takes about twice the time for hardly smaller archives.
PACKING = 6


@dataclass
class Written(WriterCommitMessage):
    """Archives that a task wrote, each with its temporary and its final path."""

    files: list[tuple[str, str]]


def framed(version: str | None, headers: list[dict] | None, block: bytes | None) -> bytes:
    """The bytes of one record."""
    lines = "".join(f"{h['name'] or ''}: {h['value'] or ''}\r\n" for h in headers or [])
    return f"{version or 'WARC/1.0'}\r\n{lines}\r\n".encode() + (block or b"") + b"\r\n\r\n"


class ArchiveWriter(DataSourceArrowWriter):
    def __init__(self, options: dict) -> None:
        self.root = options.get("path") or ""
        if not self.root:
            raise ValueError("an archive folder path is required")
        self.run = f"_unfinished-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        filesystem, base = open_fs(self.root)
        base, task = base.rstrip("/"), uuid.uuid4().hex
        files: dict[str, tuple[str, str]] = {}
        current, out = None, None
        for batch in iterator:
            for path, version, headers, block in zip(*(batch.column(c) for c in ("archive_path", "warc_version", "headers", "block")), strict=True):
                name = path.as_py()
                if name != current:
                    if out:
                        out.close()
                    if name in files or name.startswith("/") or ".." in name.split("/"):
                        raise ValueError(f"not a relative path, or its rows are apart: {name}")
                    current, temporary = name, f"{base}/{self.run}/{task}/{name}"
                    files[name] = temporary, f"{base}/{name}"
                    filesystem.create_dir(temporary.rsplit("/", 1)[0], recursive=True)
                    out = filesystem.open_output_stream(temporary, compression=None)
                if headers.is_valid or block.is_valid:
                    data = framed(version.as_py(), headers.as_py(), block.as_py())
                    out.write(gzip.compress(data, PACKING, mtime=0) if name.endswith(".gz") else data)
        if out:
            out.close()
        return Written(list(files.values()))

    def commit(self, messages: list[Written | None]) -> None:
        filesystem, base = open_fs(self.root)
        files = [file for message in messages if message for file in message.files]
        taken = [final for _, final in files if filesystem.get_file_info(final).type != pafs.FileType.NotFound]
        if taken:
            self._clear(filesystem, base)
            raise FileExistsError(taken[0])
        for folder in {final.rsplit("/", 1)[0] for _, final in files} | {base}:
            filesystem.create_dir(folder, recursive=True)
        for temporary, final in files:
            filesystem.move(temporary, final)
        self._clear(filesystem, base)

    def abort(self, messages: list[Written | None]) -> None:
        self._clear(*open_fs(self.root))

    def _clear(self, filesystem: pafs.FileSystem, base: str) -> None:
        """Remove the folder that this run made for unfinished archives."""
        folder = f"{base.rstrip('/')}/{self.run}"
        if filesystem.get_file_info(folder).type != pafs.FileType.NotFound:
            filesystem.delete_dir(folder)

"""New files of a watched folder, each taken once, whatever its modification time.

Files often land with the time of their original, so the newest time seen says nothing about what was
taken. Every batch's files are therefore written to a log, which the stream's offset counts. The log is
written before Spark records the offset: after a crash in between, the same files are offered again.
"""

from __future__ import annotations

import datetime as dt
import json

from pyarrow import fs as pafs
from pyspark.sql.datasource import DataSourceStreamReader, InputPartition

from warcweave.sources.listing import Listed, list_files, open_fs


class ArrivalsReader(DataSourceStreamReader):
    """Stream reader over files that appear whole (written elsewhere, then moved in).

    Option ``takenFiles`` names the log's folder, best beside the stream's checkpoint. Like the
    checkpoint, it belongs to one stream. The paths taken are held in memory on the driver.
    """

    def __init__(self, options: dict) -> None:
        self.root = options.get("path") or ""
        # Spark hands options over with lower-case names
        self.log = options.get("takenFiles") or options.get("takenfiles") or ""
        if not self.root or not self.log:
            raise ValueError("a folder path and the option takenFiles are required")
        self.taken: set[str] | None = None
        self.batches = 0

    def split(self, files: list[Listed]) -> list[InputPartition]:
        """Input partitions of a batch's files."""
        raise NotImplementedError

    def _entry(self, number: int) -> list[Listed]:
        filesystem, base = open_fs(self.log)
        with filesystem.open_input_stream(f"{base}/{number:012d}") as file:
            rows = json.loads(file.read())
        return [Listed(path, relative, size, dt.datetime.fromisoformat(mtime)) for path, relative, size, mtime in rows]

    def _load(self) -> set[str]:
        filesystem, base = open_fs(self.log)
        entries = filesystem.get_file_info(pafs.FileSelector(base, allow_not_found=True))
        numbers = [int(e.base_name) for e in entries if e.base_name.isdigit()]
        self.batches = max(numbers, default=0)
        return {f.relative for number in numbers for f in self._entry(number)}

    def initialOffset(self) -> dict:
        return {"batches": 0}

    def latestOffset(self) -> dict:
        if self.taken is None:
            self.taken = self._load()
        new = [f for f in list_files(self.root) if f.relative not in self.taken]
        if new:
            new.sort(key=lambda f: (f.mtime, f.relative))
            filesystem, base = open_fs(self.log)
            filesystem.create_dir(base)
            name = f"{base}/{self.batches + 1:012d}"
            with filesystem.open_output_stream(f"{name}.part") as file:
                file.write(json.dumps([(f.path, f.relative, f.size, f.mtime.isoformat()) for f in new]).encode())
            filesystem.move(f"{name}.part", name)
            self.batches += 1
            self.taken |= {f.relative for f in new}
        return {"batches": self.batches}

    def partitions(self, start: dict, end: dict):
        return self.split([f for number in range(start["batches"], end["batches"]) for f in self._entry(number + 1)])

    def commit(self, end: dict) -> None:
        return None

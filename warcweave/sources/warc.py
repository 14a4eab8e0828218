"""WARC archive folders as a Spark data source: ``spark.read.format("warc").load(folder)``.

Each archive file is read by one task as a stream, so no file is ever held whole in memory; small
files share a task. Files may be plain or gzip-compressed (usually one member per record, ``.warc.gz``);
gzip is recognised by its magic bytes, not the name. Records are framed by their Content-Length,
never by searching for ``WARC/``, which can occur in payloads.

Rows: ``archive_path`` (relative to the folder), ``record_index`` (0-based position in its file),
``warc_version``, ``headers`` (order and name case kept; folded values unfolded to one space),
``block`` and ``scan_error``. A damaged record gives a row with the bytes that could be read and a
non-NULL ``scan_error``, and reading goes on at the next record: in gzip files at the next member
that begins with one, elsewhere at the next version line with WARC headers behind a blank line. Blocks
over 1 GiB, too large for a binary value with its copies, count as damaged too.
"""

from __future__ import annotations

import datetime as dt
import re
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from warcweave.sources.arrivals import ArrivalsReader
from warcweave.sources.listing import Listed, list_files, open_input, shared_out
from warcweave.sources.warc_sink import ArchiveWriter

SCHEMA = (
    "archive_path string, record_index bigint, warc_version string, "
    "headers array<struct<name:string,value:string>>, block binary, scan_error string"
)
# With option includeFileTime=true each row also carries its archive's modification time.
FILE_TIME_FIELD = ", archive_modification_time timestamp"
ARROW_SCHEMA = pa.schema([
    ("archive_path", pa.string()),
    ("record_index", pa.int64()),
    ("warc_version", pa.string()),
    ("headers", pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))),
    ("block", pa.binary()),
    ("scan_error", pa.string()),
])
CHUNK = 1 << 20
BATCH_BYTES = 16 << 20
BATCH_ROWS = 2000
LARGEST_BLOCK = 1 << 30
_FOLD = re.compile(r"\r?\n[ \t]+")
_NEXT_RECORD = re.compile(rb"\r?\n\r?\n(?=WARC/\d+\.\d+\r?\n(?:[^\r\n]+\r?\n)*?WARC-Type:)", re.I)
_LONGEST_HEADER = 1 << 16


def _with_time(options: dict) -> bool:
    return str(options.get("includeFileTime", "false")).lower() == "true"


def _plain_pieces(file) -> Iterator[bytes]:
    while chunk := file.read(CHUNK):
        yield chunk


def _next_member(file, start: int) -> int | None:
    """Place of the first gzip member from ``start`` on that begins with a record."""
    while True:
        file.seek(start)
        chunk = file.read(CHUNK)
        found = chunk.find(b"\x1f\x8b\x08")
        if found < 0:
            if len(chunk) < 3:
                return None
            start += len(chunk) - 2
            continue
        start += found
        file.seek(start)
        try:
            if zlib.decompressobj(wbits=31).decompress(file.read(_LONGEST_HEADER), 5) == b"WARC/":
                return start
        except zlib.error:
            pass
        start += 1


def _gzip_pieces(file, start: int = 0) -> Iterator[bytes | str | int]:
    """Decompressed data of all gzip members from ``start`` on, with its place before a member that begins with a
    record and a message after one that is damaged."""
    raw = b""
    while True:
        member, used, first = zlib.decompressobj(wbits=31), 0, True
        try:
            while not member.eof:
                raw = raw or file.read(CHUNK)
                if not used:  # files may be padded with zero bytes
                    start += len(raw) - len(raw.lstrip(b"\0"))
                    padded, raw = bool(raw), raw.lstrip(b"\0")
                    if padded and not raw:
                        continue
                if not raw:
                    if used:
                        yield member.flush()
                        yield "gzip member cut short"
                    return
                data = member.decompress(raw, BATCH_BYTES)
                left = member.unused_data if member.eof else member.unconsumed_tail
                used += len(raw) - len(left)
                raw = left
                if first and data:
                    first = False
                    if data.startswith(b"WARC/"):
                        yield start
                if data:
                    yield data
            start += used
        except zlib.error as exc:
            if first:  # nothing of it could be read, so the damage isn't the record's in front
                yield start
            yield f"damaged gzip member: {exc}"
            following = _next_member(file, start + 1)
            if following is None:
                return
            start, raw = following, b""
            file.seek(start)


class ByteSource:
    """Buffered reads over the pieces of a file, part by part.

    A part ends where a gzip member begins with a record, and after damage, which ``damage`` then
    describes. Reads stop at the end of a part until ``next_part`` is called. ``part_start`` is the part's
    place in the file, and ``offset`` that of the next byte in the part's data.
    """

    def __init__(self, pieces: Iterator[bytes | str | int], start: int = 0) -> None:
        self.pieces = pieces
        self.part_start = self.next_start = start
        self.dropped = 0
        self.buf = bytearray()
        self.pos = 0
        self.part_done = self.file_done = False
        self.damage: str | None = None

    def _fill(self) -> bool:
        if self.part_done:
            return False
        piece = next(self.pieces, self)
        if not isinstance(piece, bytes):
            self.part_done = True
            self.file_done = piece is self
            self.damage = piece if isinstance(piece, str) else None
            self.next_start = piece if isinstance(piece, int) else self.next_start
            return False
        if self.pos:
            self.dropped += self.pos
            del self.buf[: self.pos]
            self.pos = 0
        self.buf += piece
        return True

    def next_part(self) -> bool:
        """Go on with the next part, if the file has one."""
        self.part_done, self.damage = self.file_done, None
        self.part_start, self.dropped = self.next_start, -self.pos
        return not self.file_done

    @property
    def offset(self) -> int:
        return self.dropped + self.pos

    def read_line(self) -> bytes | None:
        """Next line including its line end, or what is left at the end (None when nothing is)."""
        searched = 0
        while True:
            end = self.buf.find(b"\n", self.pos + searched)
            if end >= 0:
                return self.take(end + 1 - self.pos)
            searched = len(self.buf) - self.pos
            if not self._fill():
                return self.take(searched) or None

    def available(self, n: int) -> int:
        """How many unread bytes are held after trying to have ``n``."""
        while len(self.buf) - self.pos < n and self._fill():
            pass
        return len(self.buf) - self.pos

    def take(self, n: int) -> bytes:
        with memoryview(self.buf) as view:
            out = bytes(view[self.pos : self.pos + n])
        self.pos += len(out)
        return out

    def take_to_next_record(self) -> bytes:
        """Skip to the next record of this part; returns what was in front of it, without the blank lines
        that close a record, or nothing if that was more than the largest block."""
        searched, dropped = 0, False
        while not (found := _NEXT_RECORD.search(self.buf, self.pos + searched)):
            searched = max(0, len(self.buf) - self.pos - _LONGEST_HEADER)
            if searched > LARGEST_BLOCK:
                self.pos += searched
                searched, dropped = 0, True
            if not self._fill():
                out = self.take(len(self.buf) - self.pos)
                return b"" if dropped else out.removesuffix(b"\r\n\r\n")
        out = self.take(found.start() - self.pos)
        self.pos = found.end()
        return b"" if dropped else out


def _decode(raw: bytes) -> str:
    try:
        return raw.decode("utf-8")
    except UnicodeDecodeError:
        return raw.decode("latin-1")


Record = tuple[str | None, list[tuple[str, str]], bytes, str | None]


def _read_headers(src: ByteSource) -> tuple[list[tuple[str, str]], bool]:
    """Headers up to the blank line, and whether there was one."""
    lines: list[str] = []
    while (raw := src.read_line()) is not None and raw not in (b"\r\n", b"\n"):
        text = _decode(raw).rstrip("\r\n")
        if text[:1] in (" ", "\t") and lines:
            lines[-1] += "\r\n" + text
        else:
            lines.append(text)
    pairs = (text.partition(":") for text in lines)
    return [(name, _FOLD.sub(" ", value.lstrip(" \t"))) for name, sep, value in pairs if sep], raw is not None


def _read_record(src: ByteSource, first_line: bytes) -> Record:
    version = _decode(first_line).rstrip("\r\n")
    if not version.startswith("WARC/"):
        src.take_to_next_record()
        return version, [], b"", src.damage or "framing error: expected a WARC version line"
    headers, complete = _read_headers(src)
    if not complete:
        return version, headers, b"", src.damage or "record cut short in its header block"
    length = next((v.strip() for n, v in headers if n.lower() == "content-length"), "")
    if not re.fullmatch("[0-9]+", length):
        src.take_to_next_record()
        return version, headers, b"", "framing error: missing or invalid Content-Length"
    n = int(length)
    if n > LARGEST_BLOCK or src.available(n + 9) < n:
        block = src.take_to_next_record()
        return version, headers, block, f"record cut short: {len(block)} of {n} block bytes"
    block = src.take(n)
    behind = bytes(src.buf[src.pos : src.pos + 9])
    if src.damage:
        src.take_to_next_record()
        return version, headers, block, src.damage
    if not behind.startswith(b"\r\n\r\n") and not b"WARC/".startswith(behind.lstrip(b"\r\n")[:5]):
        src.take_to_next_record()
        return version, headers, block, f"framing error: the block goes on after {n} bytes"
    return version, headers, block, None


def read_records(src: ByteSource, stop: Callable[[int, int], bool] = lambda part, offset: False) -> Iterator[tuple[int, int, Record]]:
    """``(part_start, offset, (version, headers, block, scan_error))`` for each record of a byte source.

    The first two say where it begins. Reading ends in front of the first record for which ``stop(part_start, offset)`` holds.
    """
    reported = False
    while True:
        part, offset = src.part_start, src.offset
        line = src.read_line()
        if line is None:
            if src.damage and not reported:
                yield part, offset, (None, [], b"", src.damage)
            if not src.next_part():
                return
            reported = False
        elif line.strip():
            if stop(part, offset):
                return
            record = _read_record(src, line)
            reported = record[3] is not None
            yield part, offset, record


def is_packed(file) -> bool:
    """Whether a file is gzip data, by its magic bytes."""
    file.seek(0)
    return file.read(2) == b"\x1f\x8b"


def byte_source(file, packed: bool, start: int = 0) -> ByteSource:
    """The data of an archive file from ``start`` on, where a record or gzip member begins."""
    file.seek(start)
    return ByteSource(_gzip_pieces(file, start) if packed else _plain_pieces(file), start)


def next_start(file, packed: bool, start: int) -> int | None:
    """Place of the first record, or gzip member with one, that seems to begin at ``start`` or behind it.

    In plain files it may lie within a block that holds an archive itself.
    """
    if packed:
        return _next_member(file, start)
    at = max(0, start - 4)
    file.seek(at)
    held = b""
    while chunk := file.read(CHUNK):
        held += chunk
        for found in _NEXT_RECORD.finditer(held):
            if at + found.end() >= start:
                return at + found.end()
        cut = max(0, len(held) - _LONGEST_HEADER)
        at, held = at + cut, held[cut:]
    return None


def read_archive(path: str) -> Iterator[Record]:
    """Records of one archive file; gzip is recognised by its magic bytes, whatever the file name."""
    with open_input(path) as file:
        for _, _, record in read_records(byte_source(file, is_packed(file))):
            yield record


class ArchivePartition(InputPartition):
    """Archives that one task reads, each with its path, its path below the folder and its time."""

    def __init__(self, files: list[Listed]) -> None:
        super().__init__(files[0].path)
        self.files = [(f.path, f.relative, f.mtime.isoformat()) for f in files]


def _partitions(files: list[Listed]) -> list[ArchivePartition]:
    return [ArchivePartition(group) for group in shared_out([f for f in files if f.size > 0])]


def _rows(partition: ArchivePartition | None, with_time: bool) -> Iterator[pa.RecordBatch]:
    if partition is not None:  # Spark asks for one empty partition when there are none
        for file in partition.files:
            yield from _batches(*file, with_time)


def _batches(path: str, relative: str, mtime: str, with_time: bool) -> Iterator[pa.RecordBatch]:
    """Arrow batches of an archive's rows, bounded by their bytes."""
    rows: list[tuple] = []
    size = 0

    def batch() -> pa.RecordBatch:
        columns = [pa.array(values, field.type) for values, field in zip(zip(*rows, strict=True), ARROW_SCHEMA, strict=True)]
        out = pa.RecordBatch.from_arrays(columns, schema=ARROW_SCHEMA)
        if with_time:
            kind = pa.timestamp("us", tz="UTC")
            times = pa.array([dt.datetime.fromisoformat(mtime)] * len(rows), kind)
            out = pa.RecordBatch.from_arrays([*columns, times], schema=ARROW_SCHEMA.append(pa.field("archive_modification_time", kind)))
        return out

    for index, (version, headers, block, error) in enumerate(read_archive(path)):
        if rows and (size + len(block) > BATCH_BYTES or len(rows) >= BATCH_ROWS):
            yield batch()
            rows, size = [], 0
        named = [{"name": name, "value": value} for name, value in headers]
        rows.append((relative, index, version, named, block, error))
        size += len(block)
    if rows:
        yield batch()


class WarcReader(DataSourceReader):
    def __init__(self, options: dict) -> None:
        self.root = options.get("path") or ""
        if not self.root:
            raise ValueError("an archive folder path is required")
        self.with_time = _with_time(options)
        listed = options.get("files")
        self.options_files = None if listed is None else set(p for p in listed.split("\n") if p)

    def partitions(self):
        # option "files": newline-separated relative paths to read instead of the whole folder
        only = self.options_files
        return _partitions([f for f in list_files(self.root) if only is None or f.relative in only])

    def read(self, partition: ArchivePartition):
        yield from _rows(partition, self.with_time)


class WarcStreamReader(ArrivalsReader):
    """Archive files as they arrive in a watched folder."""

    def __init__(self, options: dict) -> None:
        super().__init__(options)
        self.with_time = _with_time(options)

    def split(self, files: list[Listed]) -> list[ArchivePartition]:
        return _partitions(files)

    def read(self, partition: ArchivePartition):
        yield from _rows(partition, self.with_time)


class WarcDataSource(DataSource):
    """``format("warc")``: one row per archive record of every WARC file under ``path``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA + (FILE_TIME_FIELD if _with_time(self.options) else "")

    def reader(self, schema):
        return WarcReader(self.options)

    def streamReader(self, schema):
        return WarcStreamReader(self.options)

    def writer(self, schema, overwrite: bool):
        if overwrite:
            raise ValueError("archives are only added, not replaced: use mode append")
        return ArchiveWriter(self.options)

"""Unpacking of zip, tar, gzip, bzip2, xz and mail containers, recursively.

Limits can guard against inflation bombs and deep nesting; ``UNLIMITED`` lifts one. They apply per
top-level document:

* ``max_inflated`` - total uncompressed bytes of all members (default 16 MiB)
* ``max_members``  - number of members (default 10,000)
* ``max_depth``    - nesting depth (default 8)

Passing a limit raises ``LimitExceeded``; a damaged container raises ``ValueError`` after the
members read so far were yielded.
"""

from __future__ import annotations

import bz2
import email
import email.policy
import io
import lzma
import tarfile
import zipfile
import zlib
from dataclasses import dataclass

DEFAULT_MAX_INFLATED = 16 * 1024 * 1024
DEFAULT_MAX_MEMBERS = 10_000
DEFAULT_MAX_DEPTH = 8
UNLIMITED = 1 << 60
_MOST_AT_ONCE = 1 << 30

CONTAINER_TYPES = {
    "application/zip",
    "application/x-gzip",
    "application/x-bzip2",
    "application/x-xz",
    "message/rfc822",
    "application/x-tar",
}


class LimitExceeded(Exception):
    pass


@dataclass
class Budget:
    max_inflated: int = DEFAULT_MAX_INFLATED
    max_members: int = DEFAULT_MAX_MEMBERS
    max_depth: int = DEFAULT_MAX_DEPTH
    inflated: int = 0
    members: int = 0

    def take(self, n: int) -> None:
        self.inflated += n
        if self.inflated > self.max_inflated:
            raise LimitExceeded(f"inflated size passes {self.max_inflated} bytes")

    def count(self) -> None:
        self.members += 1
        if self.members > self.max_members:
            raise LimitExceeded(f"member count passes {self.max_members}")

    def remaining(self) -> int:
        return max(self.max_inflated - self.inflated, 0)


def is_tar(data: bytes) -> bool:
    return len(data) >= 262 and data[257:262] == b"ustar"


def _inflated(new, data: bytes, budget: Budget, kind: str) -> bytes:
    """All streams of ``data``, one after another, as the command-line tools join them.

    Output is bounded by the budget, so a bomb never inflates past it. What follows the last stream
    without being one, such as padding, is ignored.
    """
    out = bytearray()
    magic = data[:2]
    while True:
        stream = new()
        try:
            while not stream.eof:
                chunk = stream.decompress(data, min(budget.remaining() + 1, _MOST_AT_ONCE))
                out += chunk
                budget.take(len(chunk))
                data = getattr(stream, "unconsumed_tail", b"")
                if not chunk and not data:
                    break
        except (zlib.error, lzma.LZMAError, OSError) as exc:
            raise ValueError(f"bad {kind} stream: {exc}") from exc
        if not stream.eof:
            raise ValueError(f"{kind} stream cut short")
        data = stream.unused_data
        if not data.startswith(magic):
            return bytes(out)


def _gzip_name(data: bytes) -> str | None:
    if len(data) < 10 or not data[3] & 0x08:
        return None
    pos = 10
    if data[3] & 0x04:
        pos += 2 + int.from_bytes(data[10:12], "little")
    end = data.find(b"\x00", pos)
    if end < 0:
        return None
    return data[pos:end].decode("latin-1") or None


def _zip_members(data: bytes, budget: Budget):
    try:
        zf = zipfile.ZipFile(io.BytesIO(data))
    except (zipfile.BadZipFile, ValueError) as exc:
        raise ValueError(f"unreadable zip: {exc}") from exc
    for info in zf.infolist():
        if info.is_dir():
            continue
        budget.count()
        try:
            with zf.open(info) as fh:
                body = fh.read(min(budget.remaining() + 1, 1 << 60))
        except (zipfile.BadZipFile, OSError, EOFError, zlib.error, NotImplementedError) as exc:
            raise ValueError(f"unreadable zip member {info.filename}: {exc}") from exc
        budget.take(len(body))
        yield info.filename, body


def _tar_members(data: bytes, budget: Budget):
    try:
        tf = tarfile.open(fileobj=io.BytesIO(data), mode="r:")
        for info in tf:
            if not info.isfile():
                continue
            budget.count()
            fh = tf.extractfile(info)
            body = fh.read() if fh else b""
            budget.take(len(body))
            yield info.name, body
    except tarfile.TarError as exc:
        raise ValueError(f"unreadable tar: {exc}") from exc


def members(data: bytes, mime: str, budget: Budget):
    """Direct members of a container as ``(name, bytes)`` in stored order; name may be ``None``."""
    if mime == "application/zip":
        yield from _zip_members(data, budget)
    elif mime == "application/x-tar":
        yield from _tar_members(data, budget)
    elif mime == "application/x-gzip":
        budget.count()
        yield _gzip_name(data), _inflated(lambda: zlib.decompressobj(wbits=47), data, budget, "gzip")
    elif mime == "application/x-bzip2":
        budget.count()
        yield None, _inflated(bz2.BZ2Decompressor, data, budget, "bzip2")
    elif mime == "application/x-xz":
        budget.count()
        yield None, _inflated(lzma.LZMADecompressor, data, budget, "xz")


def member_type(data: bytes) -> str:
    from warcweave.formats import sniff

    return "application/x-tar" if is_tar(data) else sniff.detect(data)


def walk(data: bytes, mime: str, budget: Budget, depth: int = 1, prefix: str = ""):
    """Every member recursively as ``(member_path, index, depth, bytes, mime)``.

    A tar found as a member is listed like any member, and its own members follow one level
    deeper. Raises after yielding what was read when a container is damaged or a limit passes.
    """
    if depth > budget.max_depth:
        raise LimitExceeded(f"nesting passes depth {budget.max_depth}")
    for index, (name, body) in enumerate(members(data, mime, budget)):
        path = f"{prefix}{name if name is not None else '-'}"
        kind = member_type(body)
        yield path, index, depth, body, kind
        if kind in CONTAINER_TYPES and kind != "message/rfc822":
            yield from walk(body, kind, budget, depth + 1, prefix=path + "/")


def mail_parts(data: bytes):
    """Subject, then every text part and attachment in order, as ``(kind, name, value)``."""
    msg = email.message_from_bytes(data, policy=email.policy.default)
    subject = msg.get("Subject")
    if subject:
        yield "subject", None, str(subject)
    for part in msg.walk():
        if part.is_multipart():
            continue
        payload = part.get_payload(decode=True) or b""
        name = part.get_filename()
        ctype = part.get_content_type()
        if name is None and ctype.startswith("text/"):
            charset = part.get_content_charset() or "utf-8"
            try:
                text = payload.decode(charset, errors="replace")
            except LookupError:
                text = payload.decode("utf-8", errors="replace")
            yield ("html" if ctype == "text/html" else "text"), None, text
        else:
            yield "attachment", name, payload

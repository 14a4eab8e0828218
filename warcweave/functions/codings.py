"""Undoing the codings in which servers send a payload: chunks, gzip and deflate."""

from __future__ import annotations

import re
import zlib

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Payloads that unpack to more can't be a value in Spark, with its copies, and count as broken.
LARGEST_PAYLOAD = 1 << 30
_CHUNK = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


def codings(http_headers: Column) -> Column:
    """The codings that HTTP headers name, in lower case and in the order they were applied."""
    def named(header: str) -> Column:
        values = F.filter(http_headers, lambda h: F.lower(h["name"]) == header)
        return F.flatten(F.transform(values, lambda h: F.split(F.lower(h["value"]), ",")))

    listed = F.transform(F.concat(named("content-encoding"), named("transfer-encoding")), lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
    return F.filter(listed, lambda x: ~x.isin("", "identity"))


def _joined_chunks(data: bytes) -> bytes:
    out, at = [], 0
    while head := _CHUNK.match(data, at):
        size = int(head[1], 16)
        if not size:
            return b"".join(out)
        at = head.end() + size
        if data[at : at + 2] != b"\r\n":
            break
        out.append(data[head.end() : at])
        at += 2
    raise ValueError("chunks break off")


def _inflated(data: bytes) -> bytes:
    """Unpacked zlib data, or that of all gzip members; bytes behind them are dropped."""
    out, size, packed = [], 0, data[:2] == b"\x1f\x8b"
    while data:
        stream = zlib.decompressobj(wbits=31 if packed else 15)
        out.append(stream.decompress(data, LARGEST_PAYLOAD - size + 1))
        size += len(out[-1])
        if size > LARGEST_PAYLOAD or not stream.eof:
            raise ValueError("packed data breaks off or is too large")
        data = stream.unused_data if packed and stream.unused_data[:2] == b"\x1f\x8b" else b""
    return b"".join(out)


def _is_zlib(data: bytes) -> bool:
    return len(data) > 1 and data[0] & 15 == 8 and data[0] < 128 and int.from_bytes(data[:2]) % 31 == 0


def decoded(payload: bytes | None, names: list[str]) -> bytes | None:
    """``payload`` without the codings ``names``, undone from the last to the first, or None if that can't be done.

    One that the bytes don't begin with has been undone before.
    """
    data = bytes(payload or b"")
    try:
        for name in reversed(names):
            if not data:
                return data
            if name == "chunked":
                data = _joined_chunks(data) if _CHUNK.match(data) else data
            elif name in ("gzip", "x-gzip"):
                data = _inflated(data) if data[:2] == b"\x1f\x8b" else data
            elif name == "deflate":
                data = _inflated(data) if _is_zlib(data) else data
            else:
                return None
    except (ValueError, zlib.error):
        return None
    return data


def decoded_payload(payload: Column, names: Column) -> Column:
    """The payload without its codings, NULL where they can't be undone."""
    return F.udf(lambda payload, names: decoded(payload, names), "binary").asNondeterministic()(payload, names)

"""Splitting a record block into HTTP status line, HTTP headers and payload.

All positions are found on the block decoded as ISO-8859-1, which maps each byte to one character,
so character positions equal byte positions and the payload is cut from the original bytes.
Nothing is de-chunked or decompressed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



HEADER_SEARCH_BYTES = 64 * 1024


def empty_bytes() -> Column:
    return F.lit(bytearray(b""))


def latin1(data: Column) -> Column:
    return F.decode(data, "ISO-8859-1")


def as_text(data: Column) -> Column:
    """Bytes as text: UTF-8 when valid, else ISO-8859-1."""
    raw = data.cast("string")
    return F.when(F.is_valid_utf8(raw), raw).otherwise(latin1(data))


def http_envelope(block: Column, is_http: Column) -> Column:
    """``struct<http_status:int, http_headers:array<struct<name,value>>, payload:binary>``."""
    block = F.coalesce(block, empty_bytes())
    # HTTP headers almost always end within the first 64 KiB; look there first and search the
    # whole block only when the separator is not in that prefix
    head_end = F.instr(latin1(block.substr(F.lit(1), F.lit(HEADER_SEARCH_BYTES))), "\r\n\r\n")
    end = F.when(
        (head_end == 0) & (F.octet_length(block) > HEADER_SEARCH_BYTES - 3),
        F.instr(latin1(block), "\r\n\r\n"),
    ).otherwise(head_end)
    head_len = F.when(end > 0, end - 1).otherwise(F.octet_length(block))
    head = as_text(block.substr(F.lit(1), head_len))
    first_line = F.regexp_extract(head, r"^([^\r\n]*)", 1)
    status = F.when(
        first_line.startswith("HTTP/"),
        F.regexp_extract(first_line, r"^[^ ]* ([0-9]+)", 1).try_cast("int"),
    )
    lines = F.slice(F.split(head, "\r\n"), 2, 1 << 30)
    fields = F.filter(lines, lambda ln: F.instr(ln, ":") > 1)
    headers = F.transform(
        fields,
        lambda ln: F.struct(
            F.substring_index(ln, ":", 1).alias("name"),
            F.regexp_replace(
                ln.substr(F.instr(ln, ":") + 1, F.length(ln)), r"^\s+|\s+$", ""
            ).alias("value"),
        ),
    )
    payload = F.when(end > 0, block.substr(end + 4, F.octet_length(block))).otherwise(empty_bytes())
    empty_headers = F.array().cast("array<struct<name:string,value:string>>")
    return F.struct(
        F.when(is_http, status).cast("int").alias("http_status"),
        F.when(is_http, headers).otherwise(empty_headers).alias("http_headers"),
        F.when(is_http, payload).otherwise(block).alias("payload"),
    )

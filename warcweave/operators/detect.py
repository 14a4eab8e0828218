"""Media-type detection from payload bytes alone.

The ordered rules are Spark expressions over binary prefixes and over the payload read as
ISO-8859-1 text. ZIP payloads leave the JVM, since their subtype (OOXML, OpenDocument, EPUB) comes
from the central directory, and so does UTF-16 text, which Spark refuses to decode where it is
malformed. An Arrow-batched UDF reads them and receives NULL for every other row.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from warcweave.formats import sniff
from warcweave.session import bound_batches, ship_package

OCTET = "application/octet-stream"


def _starts(data: Column, sig: bytes) -> Column:
    return data.substr(F.lit(1), F.lit(len(sig))) == F.lit(bytearray(sig))


@pandas_udf(StringType())
def _sniffed(data: pd.Series) -> pd.Series:
    return data.map(lambda b: None if b is None else sniff.detect(bytes(b)))


#: Plans with a filter on the type would evaluate a deterministic function twice.
_python_type = _sniffed.asNondeterministic()


def is_zip(data: Column) -> Column:
    return F.coalesce(
        _starts(data, b"PK\x03\x04") | _starts(data, b"PK\x05\x06"), F.lit(False)
    )


def _is_utf16(data: Column) -> Column:
    return F.coalesce(_starts(data, b"\xff\xfe") | _starts(data, b"\xfe\xff"), F.lit(False))


def _probe(data: Column) -> Column:
    """Text for the markup rules: ISO-8859-1 after an optional UTF-8 mark."""
    n = F.octet_length(data)
    marked = _starts(data, b"\xef\xbb\xbf")
    return F.decode(F.when(marked, data.substr(F.lit(4), n)).otherwise(data), "ISO-8859-1")


def _xml_root(probe: Column) -> Column:
    """Name of the root element. What may stand before it is removed kind by kind: one pattern over
    thousands of comments would exhaust the regex stack."""
    body = F.when(probe.rlike(sniff.XML_START.pattern), probe)
    for part in (r"<!--[\s\S]*?-->", r"<\?[\s\S]*?\?>", r"<!DOCTYPE[^\[>]*(?:\[[\s\S]*?\][^\[>]*)?>"):
        body = F.regexp_replace(body, part, "")
    return F.regexp_extract(body, r"^\s*<([A-Za-z_][^\s/>]*)", 1)


def detect_mime(data: Column) -> Column:
    """Media type of a binary column by the ordered content rules (see ``formats.sniff.detect``)."""
    ship_package()
    bound_batches()
    probe = _probe(data)
    local = F.element_at(F.split(_xml_root(probe), ":"), -1)
    xml_type = (
        F.when(local == "rss", "application/rss+xml")
        .when(local == "feed", "application/atom+xml")
        .when(local == "svg", "image/svg+xml")
        .when(local == "html", "application/xhtml+xml")
        .otherwise("application/xml")
    )
    rest = F.regexp_replace(probe, sniff.MBOX_LINE.pattern, "")
    end = F.regexp_instr(rest, F.lit(sniff.NOT_HEADER_LINE.pattern))
    mail_head = F.when(end > 0, rest.substr(F.lit(1), end - 1)).otherwise(rest)
    is_mail = (
        (F.length(mail_head) > 0)
        & mail_head.rlike(sniff.MAIL_FROM.pattern)
        & mail_head.rlike(sniff.MAIL_OTHER.pattern)
    )
    chain = (
        F.when(data.isNull() | (F.octet_length(data) == 0), F.lit(OCTET))
        .when(_starts(data, b"%PDF-"), "application/pdf")
        .when(is_zip(data) | _is_utf16(data), _python_type(F.when(is_zip(data) | _is_utf16(data), data)))
    )
    for sig, mime in sniff.SIGNATURES:
        chain = chain.when(_starts(data, sig), mime)
    chain = (
        chain.when(probe.rlike(sniff.XML_START.pattern), xml_type)
        .when(probe.rlike("(?i)" + sniff.HTML_START.pattern), "text/html")
        .when(is_mail, "message/rfc822")
        .when(F.is_valid_utf8(data.cast("string")), "text/plain")
        .when(~F.decode(data, "ISO-8859-1").rlike(sniff.CONTROL.pattern), "text/plain")
        .otherwise(OCTET)
    )
    return chain

"""Lenient target-URI splitting and the capture id.

The split mirrors a lenient URL parser: the protocol is lower-cased, the host keeps its case, and
blanks, underscores, escapes and non-ASCII letters are accepted as written. Port, user info and
fragment are dropped. Spark's ``parse_url`` is strict, so a regular expression is used instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from warcweave.functions.dates import compact_date

# Groups: 1 scheme, 2 host (bracketed IPv6 or a name), 3 path, 4 "?query".
URI_PATTERN = (
    r"^([A-Za-z][A-Za-z0-9+.-]*):(?://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)(?::[0-9]*)?)?"
    r"([^?#]*)(\?[^#]*)?"
)


def strip_brackets(uri: Column) -> Column:
    """Remove one enclosing pair of ``<`` ``>``."""
    return F.when(
        uri.startswith("<") & uri.endswith(">") & (F.length(uri) >= 2),
        uri.substr(F.lit(2), F.length(uri) - 2),
    ).otherwise(uri)


def url_parts(uri: Column) -> Column:
    """``struct<protocol, host, path, query>``; all NULL when the URI is NULL or does not match."""
    ok = uri.rlike(URI_PATTERN)
    q = F.regexp_extract(uri, URI_PATTERN, 4)
    return F.struct(
        F.when(ok, F.lower(F.regexp_extract(uri, URI_PATTERN, 1))).alias("protocol"),
        F.when(ok, F.regexp_extract(uri, URI_PATTERN, 2)).alias("host"),
        F.when(ok, F.regexp_extract(uri, URI_PATTERN, 3)).alias("path"),
        F.when(ok & (q != ""), q.substr(F.lit(2), F.length(q))).alias("query"),
    )


def capture_id(parts: Column, warc_date: Column) -> Column:
    """``protocol::host::path::query::date``; a missing query is written ``null``.

    NULL when the URI did not split or the date is missing. ``::`` inside a part is not escaped,
    so the id is neither unique nor reversible.
    """
    return F.when(
        parts["protocol"].isNotNull() & warc_date.isNotNull(),
        F.concat_ws(
            "::",
            parts["protocol"],
            parts["host"],
            parts["path"],
            F.coalesce(parts["query"], F.lit("null")),
            compact_date(warc_date),
        ),
    )

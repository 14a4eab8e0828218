"""Lookups in a WARC or HTTP header list.

Header lists are ``array<struct<name:string, value:string>>`` in file order. Names can repeat and
their case varies, so lookups compare names ignoring ASCII case and take the first match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(col: Column) -> Column:
    """Lower-case ASCII letters only; other characters are left alone."""
    return F.translate(col, _UPPER, _LOWER)


def header_value(headers: Column | str, name: str) -> Column:
    """Value of the first header whose name equals ``name`` ignoring ASCII case; NULL if none."""
    headers = F.col(headers) if isinstance(headers, str) else headers
    wanted = F.lit(name.lower())
    matches = F.filter(headers, lambda h: ascii_lower(h["name"]) == wanted)
    return F.get(matches, 0)["value"]


def header_count(headers: Column | str) -> Column:
    headers = F.col(headers) if isinstance(headers, str) else headers
    return F.size(headers).cast("int")


def format_header_list(headers: Column | str) -> Column:
    """Render a header list as ``[name: value, name: value]``, NULL values printed as ``null``."""
    headers = F.col(headers) if isinstance(headers, str) else headers
    items = F.transform(
        headers,
        lambda h: F.concat(
            F.coalesce(h["name"], F.lit("null")), F.lit(": "), F.coalesce(h["value"], F.lit("null"))
        ),
    )
    return F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]"))

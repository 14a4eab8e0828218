"""Routing of extracted captures to the html, plaintext and others outputs.

Routes are case-sensitive substring tests on the content type, so a ``; charset=`` suffix is
tolerated, ``application/xml-dtd`` goes to html, and Atom, SVG and every ERROR row go to others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Substrings of a content type that send a capture to the html route.
HTML_ROUTE_MARKERS = ("text/html", "application/xhtml+xml", "application/xml", "application/rss+xml")
# Substring that sends a capture to the plaintext route.
PLAINTEXT_ROUTE_MARKER = "text/plain"

ROUTES = ("html", "plaintext", "others")


def route_of(content_type: Column) -> Column:
    is_html = F.lit(False)
    for marker in HTML_ROUTE_MARKERS:
        is_html = is_html | F.coalesce(content_type.contains(marker), F.lit(False))
    is_plain = F.coalesce(content_type.contains(PLAINTEXT_ROUTE_MARKER), F.lit(False))
    return F.when(is_html, "html").when(is_plain, "plaintext").otherwise("others")


def select_route(df: DataFrame, route: str) -> DataFrame:
    if route not in ROUTES:
        raise ValueError(f"unknown route {route!r}")
    return df.where(F.col("route") == route)

"""Text extraction over a table with a binary column and a detected media type.

Cheap cases stay on the JVM: unsupported types give empty text, and plain text or HTML markup that
is valid UTF-8, has no byte-order mark and (for HTML) declares no other charset is a cast. Every other row
goes to one Arrow-batched UDF that dispatches by type; rows handled on the JVM send it NULL, so no
Python work is spent on them. The UDF is marked nondeterministic so the optimizer evaluates it
exactly once even though several output columns read its result.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StringType, StructField, StructType

from warcweave.formats import containers, dispatch, pdf
from warcweave.session import bound_batches, ship_package

EXTRACT_SCHEMA = StructType(
    [
        StructField("content", StringType()),
        StructField("status", StringType()),
        StructField("error", StringType()),
        StructField("charset", StringType()),
    ]
)

META_CHARSET = r"(?i)<meta[^>]*?charset\s*=\s*[\"']?\s*([A-Za-z0-9._:-]+)"


def _make_udf(html_markup: bool, max_inflated: int, max_members: int, max_depth: int):
    ship_package()
    bound_batches()

    def run(mime: pd.Series, data: pd.Series) -> pd.DataFrame:
        rows = []
        for m, d in zip(mime, data):
            if m is None or d is None:
                rows.append((None, None, None, None))
            else:
                rows.append(
                    dispatch.extract(m, bytes(d), html_markup, max_inflated, max_members, max_depth)
                )
        return pd.DataFrame(rows, columns=["content", "status", "error", "charset"])

    return pandas_udf(run, EXTRACT_SCHEMA).asNondeterministic()


def is_unsupported(mime: Column) -> Column:
    """True for types without a text extractor (images, legacy Office, RTF, unknown bytes)."""
    return ~(mime.isin(*dispatch.SUPPORTED_TYPES) | mime.startswith(dispatch.ODF_PREFIX))


def _no_bom(data: Column) -> Column:
    head2 = data.substr(F.lit(1), F.lit(2))
    head3 = data.substr(F.lit(1), F.lit(3))
    return (
        (head3 != F.lit(bytearray(b"\xef\xbb\xbf")))
        & (head2 != F.lit(bytearray(b"\xff\xfe")))
        & (head2 != F.lit(bytearray(b"\xfe\xff")))
    )


def _utf8_fast_path(mime: Column, data: Column, html_markup: bool) -> Column:
    valid = F.is_valid_utf8(data.cast("string")) & _no_bom(data)
    plain = (mime == "text/plain") & valid
    if not html_markup:
        return plain
    declared = F.lower(
        F.regexp_extract(F.decode(data.substr(F.lit(1), F.lit(1024)), "ISO-8859-1"), META_CHARSET, 1)
    )
    return plain | ((mime == "text/html") & valid & declared.isin("", "utf-8", "utf8"))


def extract_text(
    df: DataFrame,
    data_col: str = "payload",
    mime_col: str = "mime",
    skip: Column | None = None,
    html_markup: bool = True,
    max_inflated: int = containers.UNLIMITED,
    max_members: int = containers.UNLIMITED,
    max_depth: int = containers.UNLIMITED,
) -> DataFrame:
    """Add ``content``, ``ext_status``, ``ext_error`` and ``charset`` for every row.

    ``html_markup`` keeps text/html as decoded markup (the crawl job) instead of body text (the
    folder job). Rows where ``skip`` is true get NULLs and cost nothing.
    """
    data = F.coalesce(F.col(data_col), F.lit(bytearray(b"")))
    mime = F.col(mime_col)
    skip = F.lit(False) if skip is None else skip
    empty = F.octet_length(data) == 0
    unsupported = is_unsupported(mime) | empty
    fast = _utf8_fast_path(mime, data, html_markup)
    needs_python = ~skip & ~unsupported & ~fast
    udf = _make_udf(html_markup, max_inflated, max_members, max_depth)
    out = df.withColumn(
        "_ext", udf(F.when(needs_python, mime), F.when(needs_python, data))
    )
    # all outputs are computed from the input columns at once, so an input column named
    # ``content`` (raw bytes) is read before it is replaced by the extracted text
    return out.withColumns(
        {
            "content": F.when(skip, F.lit(None).cast("string"))
            .when(unsupported, F.lit(""))
            .when(fast, data.cast("string"))
            .otherwise(F.col("_ext.content")),
            "ext_status": F.when(skip, F.lit(None).cast("string"))
            .when(unsupported, F.lit("unsupported"))
            .when(fast, F.lit("ok"))
            .otherwise(F.col("_ext.status")),
            "ext_error": F.when(~skip & needs_python, F.col("_ext.error")),
            "charset": F.when(fast, F.lit("UTF-8")).when(needs_python, F.col("_ext.charset")),
        }
    ).drop("_ext")


def with_content_type(mime: Column, charset: Column) -> Column:
    """``mime`` plus ``; charset=NAME`` for text/html and text/plain."""
    return F.when(
        mime.isin("text/html", "text/plain") & charset.isNotNull(),
        F.concat(mime, F.lit("; charset="), charset),
    ).otherwise(mime)


PAGES_TYPE = ArrayType(StringType())
MEMBERS_TYPE = ArrayType(
    StructType(
        [
            StructField("member_path", StringType()),
            StructField("member_index", IntegerType()),
            StructField("depth", IntegerType()),
            StructField("payload", BinaryType()),
        ]
    )
)


def _pages_or_none(data) -> list[str] | None:
    if data is None:
        return None
    try:
        return pdf.pdf_pages(bytes(data))
    except Exception:
        return None


def _pdf_pages(data: pd.Series) -> pd.Series:
    return data.map(_pages_or_none)


def pdf_pages_udf(data: Column) -> Column:
    """Page texts of a PDF in page-tree order; NULL when the file cannot be read."""
    ship_package()
    bound_batches()
    return pandas_udf(_pdf_pages, PAGES_TYPE).asNondeterministic()(data)


def _members(data, mime, max_inflated, max_members, max_depth):
    if data is None or mime is None:
        return None
    budget = containers.Budget(max_inflated, max_members, max_depth)
    out = []
    try:
        for path, index, depth, body, _kind in containers.walk(bytes(data), mime, budget):
            out.append({"member_path": path, "member_index": index, "depth": depth, "payload": body})
    except Exception:
        pass  # a damaged container keeps the members read so far
    return out


def container_members_udf(
    max_inflated: int = containers.UNLIMITED,
    max_members: int = containers.UNLIMITED,
    max_depth: int = containers.UNLIMITED,
):
    """UDF of (payload, mime) giving every member, recursively; limits are off unless given."""
    ship_package()
    bound_batches()

    def run(data: pd.Series, mime: pd.Series) -> pd.Series:
        return pd.Series(
            [_members(d, m, max_inflated, max_members, max_depth) for d, m in zip(data, mime)]
        )

    return pandas_udf(run, MEMBERS_TYPE).asNondeterministic()  # so that no plan unpacks a file twice

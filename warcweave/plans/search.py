"""Body text of crawled pages, and ranked search over it by a term index that is written once."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from warcweave.formats.markup import html_text
from warcweave.operators.records import DEFAULT_KEY
from warcweave.plans.captures import table_capture_rows
from warcweave.session import bound_batches, shared_dir, ship_package

_TERM = r"[\p{L}\p{M}\p{N}]+"


@F.pandas_udf(StringType())
def _body_text(markup: pd.Series) -> pd.Series:
    return markup.map(lambda page: None if page is None else html_text(page))


def body_text(mime: Column, content: Column) -> Column:
    """Text of a capture's content: the page body where it is HTML markup, else the content as it is."""
    is_markup = mime == "text/html"
    return F.when(is_markup, F.coalesce(_body_text(F.when(is_markup, content)), F.lit(""))).otherwise(content)


def page_text(route_table: DataFrame) -> DataFrame:
    """Body text of the ``html`` route of a table that the crawl job wrote."""
    ship_package(route_table.sparkSession)
    bound_batches(route_table.sparkSession)
    pages = route_table.where(F.col("route") == "html")
    return pages.select("archive_path", "record_index", "id", "mime", body_text(F.col("mime"), F.col("content")).alias("text"))


def terms(text: Column) -> Column:
    """Runs of letters, marks and numbers in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(_TERM), F.lit(0))


def _counted_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each different term of each document."""
    for batch in batches:
        lists = batch.column("terms")
        held = pa.table({"row": pc.list_parent_indices(lists), "term": pc.list_flatten(lists)})
        counts = held.group_by(["row", "term"]).aggregate([([], "count_all")]).combine_chunks()
        for part in counts.to_batches():
            document, n_terms = (batch.column(name).take(part.column("row")) for name in ("document", "n_terms"))
            yield pa.RecordBatch.from_arrays([part.column("term"), document, n_terms, part.column("count_all")], ["term", "document", "n_terms", "n"])


def write_term_index(captures: DataFrame, path: str) -> None:
    """Index the text of successfully extracted ``captures`` below ``path``, a new folder.

    ``documents`` has a number for each capture and how many terms it has; ``terms`` has a row per term and document
    number, sorted by term, so that a search reads only the parts of the table that hold its words. Terms are counted
    where a document is read, so that only these narrow rows are shuffled.
    """
    ship_package(captures.sparkSession)
    bound_batches(captures.sparkSession)
    found = captures.where(F.col("status") == "ok").select(*DEFAULT_KEY, "id", terms(body_text(F.col("mime"), F.col("content"))).alias("terms"))
    numbered = found.withColumn("document", F.monotonically_increasing_id())
    numbered.withColumn("n_terms", F.coalesce(F.size("terms"), F.lit(0))).write.parquet(f"{path}/documents")

    documents = captures.sparkSession.read.parquet(f"{path}/documents").where("n_terms > 0")
    counts = documents.select("document", "n_terms", "terms").mapInArrow(_counted_terms, "term string, document long, n_terms int, n long")
    counts.repartitionByRange("term", "document").sortWithinPartitions("term", "document").write.parquet(f"{path}/terms")


def search_index(spark: SparkSession, path: str, query: str, k: int = 10) -> DataFrame:
    """The ``k`` captures that fit ``query`` best, by BM25 over an index of :func:`write_term_index`."""
    wanted = spark.range(1).select(F.explode(F.array_distinct(terms(F.lit(query)))).alias("term")).collect()
    if not wanted:
        raise ValueError("the query needs a letter or number")
    hits = spark.read.parquet(f"{path}/terms").where(F.col("term").isin([row.term for row in wanted]))
    documents = spark.read.parquet(f"{path}/documents")
    n_docs, mean = documents.agg(F.count(F.lit(1)), F.avg("n_terms")).first()
    n_with = F.col("n_with")
    weights = hits.groupBy("term").agg(F.count(F.lit(1)).alias("n_with")).select("term", F.log(1 + (n_docs - n_with + 0.5) / (n_with + 0.5)).alias("weight"))
    part = F.col("weight") * 2.2 * F.col("n") / (F.col("n") + 0.3 + 0.9 * F.col("n_terms") / (mean or 1.0))
    # a row for each word of the query
    scores = hits.join(F.broadcast(weights), "term").groupBy("document").agg(F.sum(part).alias("score"))
    scores = scores.join(documents.select("document", *DEFAULT_KEY, "id"), "document")
    order = [F.round("score", 6).desc(), *DEFAULT_KEY]
    best = scores.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *DEFAULT_KEY, "id", "score")


def ranked_text_search(spark: SparkSession, tables_dir: str, query: str = "ikeepi uudised", k: int = 10) -> DataFrame:
    """Index the text of all captures and return the ``k`` that fit ``query`` best."""
    path = f"{shared_dir(spark).rstrip('/')}/terms-{uuid.uuid4().hex}"
    write_term_index(table_capture_rows(spark, tables_dir), path)
    return search_index(spark, path, query, k)

"""Reports over the links between the pages of a crawl.

Links are taken out of the markup where a page is read; only the targets are shuffled.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warcweave.formats.links import page_links
from warcweave.functions.http import as_text
from warcweave.functions.urls import url_parts
from warcweave.operators.records import DEFAULT_KEY, distinct_records, spread, with_record_fields
from warcweave.plans.captures import capture_rows
from warcweave.session import bound_batches, shared_dir, ship_package
from warcweave.tables import read_table

# A crawler's metadata line "outlink: <uri> <hop> <context>"; the URI may hold blanks.
OUTLINK_PATTERN = r"(?is)^outlink:\s*(\S.*?)[ \t]+\S+[ \t]+\S+\s*\z"

# Groups: 1 scheme, 2 authority's slashes and user info, 3 host, 4 port, 5 path, 6 "?query".
_WHOLE_URI = (
    r"^([A-Za-z][A-Za-z0-9+.-]*:)(?:(//(?:[^/?#@]*@)?)(\[[^\]]*\]|[^/?#:]*)((?::[0-9]*)?))?"
    r"([^?#]*)(\?[^#]*)?"
)

_DAMPING = 0.85
_STEPS_A_ROUND = 8
# Largest relative change of a step at which ranks count as settled.
_SETTLED = 5e-5


def comparable_uri(uri: Column) -> Column:
    """One form for URIs that differ in scheme or host case, fragment or an empty path; NULL if it doesn't split."""
    scheme, user, host, port, path, query = (F.regexp_extract(uri, _WHOLE_URI, i) for i in range(1, 7))
    whole = F.concat(F.lower(scheme), user, F.lower(host), port, F.when(path == "", "/").otherwise(path), query)
    return F.when(uri.rlike(_WHOLE_URI), whole)


def crawl_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every outgoing link, from HTML pages and from the crawler's metadata records, with its absolute target."""
    ship_package(spark)
    bound_batches(spark)

    @F.pandas_udf("array<string>")
    def targets_of(markup: pd.Series, uri: pd.Series) -> pd.Series:
        return pd.Series([page_links(m or "", u or "") for m, u in zip(markup, uri, strict=True)], dtype=object)

    records = read_table(spark, tables_dir, "warc_records")
    captures = capture_rows(spread(records), dedupe=False)
    pages = captures.where((F.col("mime") == "text/html") & (F.col("status") != "bad_record"))
    from_pages = pages.select(
        *DEFAULT_KEY, F.lit("html").alias("origin"), F.col("target_uri").alias("source_uri"), targets_of("content", "target_uri").alias("targets")
    )

    metadata = with_record_fields(records).where(F.col("warc_type") == "metadata")
    found = F.transform(F.split(as_text(F.col("block")), "\n"), lambda line: F.regexp_extract(line, OUTLINK_PATTERN, 1))
    from_metadata = metadata.select(
        *DEFAULT_KEY, F.lit("metadata").alias("origin"), F.col("target_uri").alias("source_uri"), F.filter(found, lambda uri: uri != "").alias("targets")
    )

    links = distinct_records(from_pages).unionByName(distinct_records(from_metadata))
    links = links.select(*DEFAULT_KEY, "origin", "source_uri", F.posexplode("targets").alias("link_index", "target_uri"))
    return links.select(*DEFAULT_KEY, "link_index", "origin", "source_uri", "target_uri")


def uncaptured_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linked web pages that the crawl has no capture of, with how many links and pages lead there."""
    parts = url_parts(F.col("target_uri"))
    links = crawl_links(spark, tables_dir).where(parts["protocol"].isin("http", "https") & (parts["host"] != ""))
    links = links.select(
        comparable_uri(F.col("target_uri")).alias("target_uri"), F.lower(parts["host"]).alias("host"), comparable_uri(F.col("source_uri")).alias("source")
    )
    counts = links.groupBy("target_uri", "host").agg(F.count(F.lit(1)).alias("n_links"), F.countDistinct("source").alias("n_pages"))

    records = with_record_fields(read_table(spark, tables_dir, "warc_records"))
    captured = records.where(F.col("warc_type").isin("response", "revisit", "resource")).select(comparable_uri(F.col("target_uri")).alias("target_uri"))
    return counts.join(captured.where("target_uri is not null").distinct(), "target_uri", "left_anti")


def host_link_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts of a crawl ranked by the links between them."""
    source, target = (F.lower(url_parts(F.col(c))["host"]) for c in ("source_uri", "target_uri"))
    return link_rank(crawl_links(spark, tables_dir).select(source.alias("source"), target.alias("target")))


def link_rank(links: DataFrame) -> DataFrame:
    """``(host, n_in, n_out, rank)`` of every host in ``links(source, target)``; ranks sum to 1.

    A host passes 85 percent of its rank on to the hosts it links to, in equal parts, or to all hosts if
    it links to none. What those without links give is the same for every host, so it only scales the
    ranks: it is left out of the steps and made up for by the division at the end. Repeated links count
    once, links within a host and rows with a null or empty host not at all.
    """
    shared_dir(links.sparkSession)
    pairs = links.where("source <> '' and target <> ''").distinct().checkpoint()
    edges = pairs.where("source <> target")
    n_out = edges.groupBy("source").agg(F.count(F.lit(1)).alias("n_out"))
    n_in = edges.groupBy("target").agg(F.count(F.lit(1)).alias("n_in"))
    edges = edges.join(n_out, "source").checkpoint()
    hosts = pairs.select(F.explode(F.array("source", "target")).alias("host")).distinct().checkpoint()

    def step(ranks: DataFrame) -> DataFrame:
        given = edges.join(ranks.withColumnRenamed("host", "source"), "source").select(F.col("target").alias("host"), (_DAMPING * F.col("rank") / F.col("n_out")).alias("given"))
        return given.unionByName(hosts.withColumn("given", F.lit(1.0))).groupBy("host").agg(F.sum("given").alias("rank"))

    ranks = hosts.withColumn("rank", F.lit(1.0))
    change = 1.0
    while change > _SETTLED:
        for _ in range(_STEPS_A_ROUND):
            ranks = step(ranks)
        before = ranks.checkpoint()
        ranks = step(before).checkpoint()
        both = ranks.join(before.withColumnRenamed("rank", "before"), "host")
        change = both.agg(F.max(F.abs(F.col("rank") - F.col("before")) / F.col("rank"))).first()[0] or 0.0

    total = ranks.agg(F.sum("rank")).first()[0] or 1.0
    out = ranks.join(n_in.withColumnRenamed("target", "host"), "host", "left").join(n_out.withColumnRenamed("source", "host"), "host", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_in", "n_out")]
    return out.select("host", *counts, (F.col("rank") / total).alias("rank"))

"""Text of captures whose payload was stored as the server sent it, in chunks or compressed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warcweave.functions.codings import codings, decoded_payload
from warcweave.operators.records import content_length_short, read_distinct_records, spread, with_record_fields
from warcweave.plans.captures import TABLE_KEY, capture_rows
from warcweave.session import ship_package


def encoded_capture_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captures whose HTTP headers name a coding, with the text of the payload behind it.

    Type, text and route are those of a capture with the plain payload. Where a coding is unknown or its data breaks
    off, the status is ``parse_error``. Columns: the record's key, ``id``, ``mime``, ``content``, ``status``, ``route``.
    """
    ship_package(spark)
    df = with_record_fields(read_distinct_records(spark, tables_dir)).withColumn("codings", codings(F.col("http_headers")))
    whole = (F.size("codings") > 0) & ~content_length_short(F.col("block"), F.col("headers"))
    sent = spread(df.where(whole).select(*TABLE_KEY, "headers", "block", "payload", "codings"))
    plain = sent.withColumn("plain", decoded_payload(F.col("payload"), F.col("codings")))

    head = F.substring("block", F.lit(1), F.octet_length("block") - F.octet_length("payload"))
    # the length in the record's header is that of the coded block
    headers = F.filter("headers", lambda h: F.lower(h["name"]) != "content-length")
    records = plain.select(*TABLE_KEY, headers.alias("headers"), F.concat(head, F.coalesce("plain", F.lit(b""))).alias("block"), F.col("plain").isNull().alias("broken"))
    rows = capture_rows(records, key=(*TABLE_KEY, "broken"), dedupe=False).where("status <> 'bad_record'")
    failed = F.col("broken") | (F.col("status") == "parse_error")
    return rows.select(
        *TABLE_KEY, "id", F.when(~F.col("broken"), F.col("mime")).alias("mime"), F.when(~failed, F.col("content")).alias("content"),
        F.when(failed, "parse_error").otherwise(F.col("status")).alias("status"), F.when(failed, "others").otherwise(F.col("route")).alias("route"),
    )

"""Payloads that broke or lost text before: malformed UTF-16, long XML prologs, joined and large archives."""

import bz2
import gzip
import io
import lzma
import random
import zipfile

from pyspark.sql import functions as F

from warcweave.formats import sniff
from warcweave.operators.detect import detect_mime
from warcweave.operators.extract import container_members_udf, extract_text


def _types(spark, payloads):
    df = spark.createDataFrame([(i, bytearray(x)) for i, x in enumerate(payloads)], "i int, payload binary")
    return [r.mime for r in df.select("i", detect_mime(F.col("payload")).alias("mime")).orderBy("i").collect()]


def test_detection_takes_any_bytes(spark):
    utf16 = "<html><p>page</p>".encode("utf-16")
    prolog = b"<?xml version='1.0'?>" + b"<!-- c -->" * 50_000 + b"<rss><channel/></rss>"
    lone = b"\xff\xfe" + b"\x00\xd8" * 3
    assert _types(spark, [utf16, utf16[:-1], lone, prolog]) == ["text/html", "text/html", "text/plain", "application/rss+xml"]


def test_detection_of_random_bytes_behind_every_signature(spark):
    rng = random.Random(7)
    heads = [b"", b"<?xml ", b"<html", b"From ", b"\xff\xfe", b"\xfe\xff", b"\xef\xbb\xbf", b"%PDF-", *sniff.ZIP_SIGNATURES, *(x for x, _ in sniff.SIGNATURES)]
    payloads = [head + rng.randbytes(rng.randrange(60)) for head in heads for _ in range(8)]
    assert _types(spark, payloads) == [sniff.detect(x) for x in payloads]


def _extracted(spark, payload):
    df = spark.createDataFrame([(bytearray(payload),)], "payload binary").withColumn("mime", detect_mime(F.col("payload")))
    return extract_text(df).select("content", "ext_status").first()


def test_large_and_joined_streams_come_out_whole(spark):
    text = b"all the words of a long page\n" * 700_000
    content, status = _extracted(spark, gzip.compress(text))
    assert status == "ok" and content.count("long page") == 700_000
    for pack in (gzip.compress, bz2.compress, lzma.compress):
        content, status = _extracted(spark, pack(b"first part ") + pack(b"second part"))
        assert status == "ok" and "first part second part" in content


def test_members_have_no_limit_on_depth(spark):
    data = b"inner"
    for _ in range(12):
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w") as z:
            z.writestr("m", data)
        data = out.getvalue()
    df = spark.createDataFrame([(bytearray(data),)], "payload binary")
    rows = df.select(F.explode(container_members_udf()(F.col("payload"), F.lit("application/zip"))).alias("m")).select("m.*").collect()
    assert max(r.depth for r in rows) == 12 and bytes(rows[-1].payload) == b"inner"

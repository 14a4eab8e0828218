"""Jobs that write new archives from those of a crawl.

Which records go where is decided on narrow rows, without blocks. The decisions for one archive then travel to
the task that reads it, so blocks are shuffled only where records change their archive.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warcweave.functions.headers import header_value
from warcweave.operators.records import with_record_fields
from warcweave.plans.positions import archive_positions
from warcweave.plans.search import body_text
from warcweave.session import bound_batches, ship_package
from warcweave.sources.listing import list_files, shared_out
from warcweave.sources.readers import register_sources, warc_scan
from warcweave.sources.warc import BATCH_BYTES, Record, read_archive
from warcweave.tables import written

_HEADERS = "array<struct<name:string,value:string>>"
_OUTPUT = f"archive_path string, position long, warc_version string, headers {_HEADERS}, block binary"
_ARROW = pa.schema([
    ("archive_path", pa.string()), ("position", pa.int64()), ("warc_version", pa.string()),
    ("headers", pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))), ("block", pa.binary()),
])

#: A record's new archive, its place there, and the record.
Placed = tuple[str, int, Record]


def _reread(spark: SparkSession, input_path: str, decisions: DataFrame, place: Callable[[str, dict, Iterator[Record]], Iterator[Placed]]) -> DataFrame:
    """Rows for the archive writer: each archive's records after ``place(archive_path, decisions, records)``.

    ``decisions`` has a row for an ``archive_path``, and archives without one get an empty dictionary.
    """
    ship_package(spark)
    bound_batches(spark)
    files = list_files(input_path)
    archives = spark.createDataFrame([(f.relative, f.path) for f in files], "archive_path string, file string")
    tasks = max(1, len(shared_out(files)))
    rows = archives.join(decisions, "archive_path", "left").repartition(min(tasks, 10_000), "archive_path")

    def batch(placed: list[Placed]) -> pa.RecordBatch:
        rows = [{"archive_path": path, "position": at, "warc_version": version, "headers": [{"name": n, "value": v} for n, v in headers] if headers is not None else None, "block": block} for path, at, (version, headers, block, _) in placed]
        return pa.RecordBatch.from_pylist(rows, schema=_ARROW)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for given in batches:
            for row in given.to_pylist():
                held, size = [], 0
                for placed in place(row["archive_path"], row, read_archive(row["file"])):
                    held.append(placed)
                    size += len(placed[2][2] or b"")
                    if size > BATCH_BYTES or len(held) >= 2000:
                        yield batch(held)
                        held, size = [], 0
                yield batch(held)

    return rows.mapInArrow(run, _OUTPUT)


def _save(rows: DataFrame, output_path: str) -> None:
    register_sources(rows.sparkSession)
    rows.select("archive_path", "warc_version", "headers", "block").write.format("warc").mode("append").save(output_path)


def _set(headers: list[tuple[str, str]], name: str, value: str) -> list[tuple[str, str]]:
    """``headers`` with the first header of this name changed, or one added behind them."""
    at = next((i for i, (given, _) in enumerate(headers) if given.lower() == name.lower()), None)
    return [*headers, (name, value)] if at is None else [*headers[:at], (headers[at][0], value), *headers[at + 1 :]]


def repeated_payloads(records: DataFrame) -> DataFrame:
    """``(archive_path, record_index, refers_to)`` of every HTTP response whose payload an earlier one has.

    ``refers_to`` is the id of the first record, by path and index, with the same bytes. Responses without
    a payload or an id, and damaged ones, take no part.
    """
    df = with_record_fields(records).withColumn("record_id", header_value(F.col("headers"), "WARC-Record-ID"))
    whole = (F.col("warc_type") == "response") & F.col("is_http") & (F.col("payload_length") > 0) & (F.col("record_id") != "") & F.col("scan_error").isNull()
    responses = written(df.where(whole).select("archive_path", "record_index", "record_id", F.sha2("payload", 256).alias("digest")), "payload-digests")
    first = responses.groupBy("digest").agg(F.min(F.struct("archive_path", "record_index", "record_id")).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = responses.join(first, "digest").where(F.struct("archive_path", "record_index") != F.struct("first.archive_path", "first.record_index"))
    return later.select("archive_path", "record_index", F.col("first.record_id").alias("refers_to"))


def deduplicate_archives(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write the archives of ``input_path`` anew, with each repeated HTTP payload once; returns the new records.

    Later copies of a payload become ``revisit`` records with their HTTP headers only, which name the first
    record in WARC-Refers-To. All other records, paths and the order stay, and so do the input archives.
    """
    if not input_path or not output_path:
        raise ValueError("input and output paths are required")
    copies = repeated_payloads(warc_scan(spark, input_path))
    copies = copies.groupBy("archive_path").agg(F.collect_list(F.struct("record_index", "refers_to")).alias("copies"))

    def place(archive: str, row: dict, records: Iterator[Record]) -> Iterator[Placed]:
        originals = {x["record_index"]: x["refers_to"] for x in row["copies"] or []}
        index = -1
        for index, (version, headers, block, error) in enumerate(records):
            if index in originals:
                block = block[: block.index(b"\r\n\r\n") + 4]
                for name, value in (("WARC-Type", "revisit"), ("WARC-Refers-To", originals[index]), ("Content-Length", str(len(block)))):
                    headers = _set(headers, name, value)
            yield archive, index, (version, headers, block, error)
        if index < 0:
            yield archive, 0, (None, None, None, None)

    _save(_reread(spark, input_path, copies, place), output_path)
    return warc_scan(spark, output_path)


def site_of(host: Column) -> Column:
    """The site of a record: its URI's host in lower case, empty without one."""
    return F.coalesce(F.lower(host), F.lit(""))


def archives_by_site(spark: SparkSession, input_path: str, output_path: str, quarantine_path: str, file_bytes: int = 1 << 30) -> DataFrame:
    """Write gzip archives for each site of a crawl, and damaged records to a Parquet table; returns :func:`site_records`.

    A site's records keep their order by path and index. Its archive is cut into files of about
    ``file_bytes`` of blocks, in a folder of its own, so no task writes a large site alone. A file's name
    is the site's position of its first record. The site without a name has records without a host.
    """
    if not input_path or not output_path or not quarantine_path:
        raise ValueError("input, output and quarantine paths are required")
    scanned = warc_scan(spark, input_path)
    scanned.where(F.col("scan_error").isNotNull()).write.parquet(quarantine_path)
    good = with_record_fields(scanned).where(F.col("scan_error").isNull())
    records = written(good.select("archive_path", "record_index", site_of(F.col("host")).alias("site"), F.octet_length("block").alias("size")), "record-sites")

    parts = records.groupBy("site", "archive_path").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    earlier = Window.partitionBy("site").orderBy("archive_path").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("site", "archive_path", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(name) for c, name in (("n", "first"), ("size", "bytes"))))
    in_file = Window.partitionBy("site", F.floor(F.col("bytes") / file_bytes))
    name = F.format_string("%s/%015d.warc.gz", _folder(F.col("site")), F.min("first").over(in_file))
    places = parts.select("archive_path", F.struct("site", "first", name.alias("file")).alias("place")).groupBy("archive_path").agg(F.collect_list("place").alias("places"))
    sites = records.groupBy("archive_path").agg(F.collect_list(F.struct("record_index", "site")).alias("sites"))

    def place(archive: str, row: dict, records: Iterator[Record]) -> Iterator[Placed]:
        site = {x["record_index"]: x["site"] for x in row["sites"] or []}
        places = {x["site"]: [x["file"], x["first"]] for x in row["places"] or []}
        for index, record in enumerate(records):
            if index in site:
                file = places[site[index]]
                yield file[0], file[1], record
                file[1] += 1

    rows = _reread(spark, input_path, sites.join(places, "archive_path"), place)
    total = records.agg(F.sum("size")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, -(-total // (file_bytes // 4)))
    _save(rows.repartition(tasks, "archive_path").sortWithinPartitions("archive_path", "position"), output_path)
    return site_records(spark, output_path)


def _folder(site: Column) -> Column:
    """A folder name for a site; long names are cut and told apart by a digest."""
    encoded = F.concat(F.lit("site-"), F.url_encode(site))
    return F.when(F.length(encoded) <= 200, encoded).otherwise(F.concat(F.left(encoded, F.lit(150)), F.lit("~"), F.sha1(site)))


def site_records(spark: SparkSession, path: str) -> DataFrame:
    """``(site, record_index, headers, block)`` of the archives that :func:`archives_by_site` wrote."""
    records = with_record_fields(warc_scan(spark, path))
    first = F.regexp_extract("archive_path", r"([0-9]+)\.warc\.gz$", 1).cast("long")
    return records.select(site_of(F.col("host")).alias("site"), (first + F.col("record_index")).alias("record_index"), "headers", "block")


def write_text_archives(spark: SparkSession, input_path: str, route_table: DataFrame, output_path: str) -> DataFrame:
    """Write the text of a crawl as archives of ``conversion`` records; returns the new records.

    ``route_table`` is the crawl job's output for the archives of ``input_path``. Each successful capture gives a record that
    refers to its source, at the same relative path and in the same order; pages come as their body text. Archives without
    text become empty files. Record ids follow from the source's place, so tasks that run again write the same.
    """
    if not input_path or not output_path:
        raise ValueError("input and output paths are required")
    sources = archive_positions(spark, input_path).select("archive_path", "record_index", *(header_value(F.col("headers"), name).alias(name) for name in ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date")))
    text = F.when(F.col("route") == "html", body_text(F.col("mime"), F.col("content"))).otherwise(F.col("content"))
    texts = route_table.where("status = 'ok'").select("archive_path", "record_index", F.encode(F.coalesce(text, F.lit("")), "UTF-8").alias("block"))

    digest = F.md5(F.concat_ws("\n", F.lit("conversion"), "archive_path", "record_index", "WARC-Record-ID"))
    own_id = F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")
    fields = {
        "WARC-Type": F.lit("conversion"), "WARC-Record-ID": own_id, "WARC-Refers-To": F.when(F.trim("WARC-Record-ID") != "", F.col("WARC-Record-ID")),
        "WARC-Target-URI": F.col("WARC-Target-URI"), "WARC-Date": F.col("WARC-Date"), "Content-Type": F.lit("text/plain"), "Content-Length": F.octet_length("block").cast("string"),
    }
    headers = F.filter(F.array(*(F.struct(F.lit(name).alias("name"), value.alias("value")) for name, value in fields.items())), lambda h: h["value"].isNotNull())
    records = texts.join(sources, ["archive_path", "record_index"]).select("archive_path", "record_index", F.lit("WARC/1.0").alias("warc_version"), headers.alias("headers"), "block")

    archives = spark.createDataFrame([(f.relative,) for f in list_files(input_path)], "archive_path string")
    empty = archives.join(route_table.where("status = 'ok'").select("archive_path").distinct(), "archive_path", "left_anti")
    rows = records.unionByName(empty, allowMissingColumns=True)
    tasks = min(max(1, archives.count()), 10_000)
    _save(rows.repartition(tasks, "archive_path").sortWithinPartitions("archive_path", "record_index"), output_path)
    return warc_scan(spark, output_path)

"""An index of where records lie in their archives, and jobs that read single records by it.

The index is built by byte ranges, so many tasks share a large archive. A task begins at the first record that
seems to start in its range. Lengths show whether that was true: each range must begin where the one before it
ended. Archives in which a stored file looks like a record at such a place are indexed again from their start.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warcweave.functions.dates import capture_time
from warcweave.functions.headers import header_value
from warcweave.functions.urls import strip_brackets
from warcweave.operators.records import warc_type
from warcweave.session import bound_batches, ship_package
from warcweave.sources.listing import list_files
from warcweave.sources.positions import locate, read_located
from warcweave.sources.warc import ARROW_SCHEMA, BATCH_BYTES, BATCH_ROWS
from warcweave.tables import written

RANGE_BYTES = 256 << 20
MOST_TASKS = 100_000
PLACE = ("file", "position", "skip", "length")

_RECORD = "warc_version string, headers array<struct<name:string,value:string>>"
_LOCATED = f"archive_path string, file string, range_start long, number long, position long, skip long, length long, {_RECORD}, scan_error string"
_LOCATED_ARROW = pa.schema([
    ("archive_path", pa.string()), ("file", pa.string()), ("range_start", pa.int64()), ("number", pa.int64()),
    ("position", pa.int64()), ("skip", pa.int64()), ("length", pa.int64()),
    ARROW_SCHEMA.field("warc_version"), ARROW_SCHEMA.field("headers"), ARROW_SCHEMA.field("scan_error"),
])


def _locate_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for given in batches:
        for row in given.to_pylist():
            held = []
            for number, x in enumerate(locate(row["file"], row["size"], row["range_start"], row["range_end"])):
                version, headers, _, error = x.record
                held.append({
                    "archive_path": row["archive_path"], "file": row["file"], "range_start": row["range_start"], "number": number,
                    "position": x.position, "skip": x.skip, "length": x.length,
                    "warc_version": version, "headers": [{"name": n, "value": v} for n, v in headers], "scan_error": error,
                })
                if len(held) >= BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(held, schema=_LOCATED_ARROW)
                    held = []
            yield pa.RecordBatch.from_pylist(held, schema=_LOCATED_ARROW)


def _located(ranges: DataFrame) -> DataFrame:
    """Records of the given ranges, one task for each range."""
    tasks = min(max(1, ranges.count()), MOST_TASKS)
    return written(ranges.repartition(tasks, "file", "range_start").mapInArrow(_locate_ranges, _LOCATED), "located-records")


def archive_positions(spark: SparkSession, input_path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every record of the archives below ``input_path`` without its block.

    Columns: ``archive_path``, ``record_index``, ``warc_version``, ``headers`` and ``scan_error`` as
    :func:`warcweave.sources.readers.warc_scan` gives them, and the record's place: ``file``, ``position``, ``skip``, ``length``.
    """
    if not input_path or range_bytes < 1:
        raise ValueError("an archive folder path and a positive range are required")
    ship_package(spark)
    bound_batches(spark)
    listed = [(f.relative, f.path, f.size) for f in list_files(input_path) if f.size]
    files = spark.createDataFrame(listed, "archive_path string, file string, size long")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(range_bytes).cast("long")))
    ranges = files.withColumn("range_start", starts).withColumn("range_end", F.least(F.col("range_start") + range_bytes, "size"))
    found = _located(ranges)

    parts = found.groupBy("archive_path", "range_start").agg(F.min("position").alias("first"), F.max(F.col("position") + F.col("length")).alias("end"), F.count("*").alias("n"))
    in_order = Window.partitionBy("archive_path").orderBy("range_start")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    parts = written(parts.select(
        "archive_path", "range_start", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        (F.col("first") != F.coalesce(F.lag("end").over(in_order), "first")).alias("apart"),
        F.when(F.lead("end").over(in_order).isNull(), F.col("end")).alias("last"),
    ), "range-records")
    unsure = parts.groupBy("archive_path").agg(F.max("apart").alias("apart"), F.max("last").alias("end"))
    # a first range without records, or a last one that was read to another end, is as doubtful as a gap
    missing = files.join(unsure, "archive_path", "left").where(F.col("size") > range_bytes)
    again = written(missing.where(F.coalesce(F.col("apart") | (F.col("end") != F.col("size")), F.lit(True))).select(*files.columns), "archives-read-whole")

    right = found.join(again.select("archive_path"), "archive_path", "left_anti").join(parts.select("archive_path", "range_start", "before"), ["archive_path", "range_start"])
    if not again.isEmpty():
        whole = _located(again.select("*", F.lit(0).cast("long").alias("range_start"), F.col("size").alias("range_end")))
        right = right.unionByName(whole.withColumn("before", F.lit(0).cast("long")))
    return right.select("archive_path", (F.col("before") + F.col("number")).alias("record_index"), "warc_version", "headers", "scan_error", *PLACE)


def read_places(places: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``places`` with the column ``block``; only the bytes of these records are read.

    ``places`` has the columns of a record's place. Records that lie close together are read by one task.
    """
    ship_package(places.sparkSession)
    bound_batches(places.sparkSession)
    kept = places.drop("block")
    near = kept.repartition(F.col("file"), F.floor(F.col("position") / range_bytes)).sortWithinPartitions("file", "position", "skip")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for given in batches:
            places = zip(*(given.column(name).to_pylist() for name in PLACE), strict=True)
            start, size, blocks = 0, 0, []
            for file, group in groupby(places, key=lambda x: x[0]):
                for _, _, block, _ in read_located(file, [x[1:] for x in group]):
                    blocks.append(block)
                    size += len(block)
                    if size > BATCH_BYTES:
                        yield _with_blocks(given.slice(start, len(blocks)), blocks)
                        start, size, blocks = start + len(blocks), 0, []
            yield _with_blocks(given.slice(start), blocks)

    return near.mapInArrow(run, kept.schema.add("block", "binary"))


def _with_blocks(rows: pa.RecordBatch, blocks: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*rows.columns, pa.array(blocks, pa.binary())], names=[*rows.schema.names, "block"])


def scan_by_ranges(spark: SparkSession, input_path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The rows of :func:`warcweave.sources.readers.warc_scan`, with many tasks for each large archive.

    Archives are read twice, first for the places of their records; use it where a few archives hold most bytes.
    """
    records = read_places(archive_positions(spark, input_path, range_bytes), range_bytes)
    return records.select("archive_path", "record_index", "warc_version", "headers", "block", "scan_error")


def write_capture_index(spark: SparkSession, input_path: str, index_path: str) -> DataFrame:
    """Write the places of all records, with their type, URI and time, as a Parquet table; returns that table.

    The index holds for as long as the archives stay as they are.
    """
    if not index_path:
        raise ValueError("an index path is required")
    h = F.col("headers")
    fields = (warc_type(h).alias("warc_type"), strip_brackets(header_value(h, "WARC-Target-URI")).alias("target_uri"), capture_time(header_value(h, "WARC-Date")).alias("capture_time"))
    index = archive_positions(spark, input_path).select("archive_path", "record_index", *fields, "scan_error", *PLACE)
    index.write.parquet(index_path)
    return spark.read.schema(index.schema).parquet(index_path)


def captures_at(index: DataFrame, requests: DataFrame) -> DataFrame:
    """For each of ``requests`` (``target_uri``, ``wanted_time``), the capture of that URI nearest in time, with its block.

    Captures are undamaged responses and resources with a good date in an index from :func:`write_capture_index`. Of two that are as near,
    the earlier counts, then the smaller path and index. A request without any keeps NULL columns.

    Within the wanted hour all captures are compared, and otherwise only the last one of the hour with captures
    before it and the first of the one behind it. So a URI that is captured all the time is never sorted as a whole.
    """
    requests = requests.select("target_uri", "wanted_time").distinct()
    good = F.col("warc_type").isin("response", "resource") & F.col("capture_time").isNotNull() & F.col("scan_error").isNull() & F.col("target_uri").isNotNull()
    capture = F.struct("capture_time", "archive_path", "record_index", *PLACE)
    captures = index.where(good).join(requests.select("target_uri").distinct(), "target_uri", "left_semi")
    captures = written(captures.select("target_uri", F.date_trunc("hour", "capture_time").alias("hour"), capture.alias("capture")), "captures")
    requests = written(requests.withColumn("hour", F.date_trunc("hour", "wanted_time")), "requests")

    latest_first = F.struct(-F.unix_micros("capture.capture_time"), "capture.archive_path", "capture.record_index")
    hours = captures.groupBy("target_uri", "hour").agg(F.min("capture").alias("first"), F.min_by("capture", latest_first).alias("last"))
    wanted = requests.select("target_uri", "hour").distinct()
    by_hour = Window.partitionBy("target_uri").orderBy("hour")
    before = F.last("last", ignorenulls=True).over(by_hour.rowsBetween(Window.unboundedPreceding, -1))
    behind = F.first("first", ignorenulls=True).over(by_hour.rowsBetween(1, Window.unboundedFollowing))
    around = hours.join(wanted, ["target_uri", "hour"], "full").select("target_uri", "hour", F.array(before, behind).alias("captures"))

    nearby = requests.join(around, ["target_uri", "hour"]).select("target_uri", "wanted_time", F.explode("captures").alias("capture"))
    same_hour = requests.join(captures, ["target_uri", "hour"]).select("target_uri", "wanted_time", "capture")
    distance = F.abs(F.unix_micros("capture.capture_time") - F.unix_micros("wanted_time"))
    candidates = nearby.unionByName(same_hour).where("capture is not null")
    nearest = candidates.groupBy("target_uri", "wanted_time").agg(F.min(F.struct(distance.alias("distance"), "capture")).alias("nearest"))
    found = read_places(nearest.select("target_uri", "wanted_time", "nearest.capture.*"))
    return requests.drop("hour").join(found.drop(*PLACE), ["target_uri", "wanted_time"], "left")

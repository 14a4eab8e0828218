"""Continuous crawl and folder jobs, and stream reports over the crawl rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from warcweave.functions.dates import capture_time
from warcweave.functions.headers import header_value
from warcweave.operators.failures import is_failed
from warcweave.plans.jobs import TABLE_COLUMNS, crawl_captures, folder_rows, path_exists
from warcweave.sources.readers import register_sources


def arrivals(spark: SparkSession, kind: str, landing_dir: str, checkpoint_dir: str, **options: str) -> DataFrame:
    """Stream of the source ``kind`` (warc or docfolder); the files taken are logged beside the checkpoint."""
    register_sources(spark)
    reader = spark.readStream.format(kind).option("takenFiles", f"{checkpoint_dir}/taken_files")
    return reader.options(**options).load(landing_dir)


def crawl_stream(spark: SparkSession, landing_dir: str, checkpoint_dir: str) -> DataFrame:
    """Crawl-job rows of archives as they land in ``landing_dir``."""
    return crawl_captures(arrivals(spark, "warc", landing_dir, checkpoint_dir))


def start_crawl_stream(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Append every new archive's rows to a Parquet table partitioned by route, exactly once."""
    rows = crawl_stream(spark, landing_dir, checkpoint_dir).select(*TABLE_COLUMNS)
    return (
        rows.writeStream.format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy("route")
        .outputMode("append")
        .start()
    )


def start_folder_stream(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Append every new document's row (folder-job values) to a Parquet table, exactly once."""
    rows = folder_rows(arrivals(spark, "docfolder", landing_dir, checkpoint_dir))
    return (
        rows.writeStream.format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .start()
    )


def start_route_counts_stream(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Hourly capture counts per route, kept current as archives arrive.

    No watermark is set, so a capture counts in its own hour however late it arrives; the state is
    one row per (hour, route). Each batch rewrites the full count table (complete mode), written to
    a folder per batch id so a replayed batch overwrites its own output.
    """
    rows = crawl_stream(spark, landing_dir, checkpoint_dir).where(F.col("capture_time").isNotNull())
    counts = rows.groupBy(F.window("capture_time", "1 hour").start.alias("window_start"), "route").agg(
        F.count(F.lit(1)).alias("n_captures")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_dir}/batch={batch_id:012d}")

    return (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write)
        .start()
    )


def latest_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current hourly counts: the output of the newest batch."""
    folders = spark.read.parquet(output_dir)
    newest = folders.agg(F.max("batch")).first()[0]
    return folders.where(F.col("batch") == newest).drop("batch")


def start_failure_alerts(
    spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str, threshold: float = 0.2
) -> StreamingQuery:
    """One alert per archive whose share of failed records passes ``threshold``.

    Every archive is read whole within one micro-batch, so its share is final in that batch and
    needs no state; alerts are written to a folder per batch id, so replays never repeat one.
    """
    rows = crawl_stream(spark, landing_dir, checkpoint_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        per_archive = batch.groupBy("archive_path").agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count(F.when(is_failed(F.col("status")), 1)).alias("n_failed"),
        )
        alerts = per_archive.withColumn("failed_share", F.col("n_failed") / F.col("n_records")).where(
            (F.col("n_records") > 0) & (F.col("failed_share") > threshold)
        )
        alerts.write.mode("overwrite").parquet(f"{output_dir}/batch={batch_id:012d}")

    return rows.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write).start()


def start_late_quarantine(
    spark: SparkSession,
    landing_dir: str,
    quarantine_dir: str,
    main_dir: str,
    checkpoint_dir: str,
    delay_seconds: int = 24 * 3600,
) -> StreamingQuery:
    """Divert records dated more than ``delay_seconds`` behind the stream's event time.

    Archives are taken as steps in (modification time, path) order. The watermark of a step is the
    largest capture time of all earlier steps minus the delay. Within a batch the earlier steps'
    maxima come from a running maximum over the batch's archives (a handful of rows); across
    batches the maximum so far is kept in a small table per batch id beside the checkpoint.
    """
    raw = arrivals(spark, "warc", landing_dir, checkpoint_dir, includeFileTime="true")
    record_columns = [c for c in raw.columns if c != "archive_modification_time"]
    rows = raw.withColumn("capture_time", capture_time(header_value(F.col("headers"), "WARC-Date")))
    state_dir = f"{checkpoint_dir}/event_time_max"

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        prior = None
        if path_exists(session, state_dir):
            prior = session.read.parquet(state_dir).where(F.col("batch") < batch_id).agg(F.max("max_time")).first()[0]
        batch = batch.persist()
        steps = batch.groupBy("archive_path", "archive_modification_time").agg(F.max("capture_time").alias("step_max"))
        # one row per archive of the batch, so ordering them in a single window is cheap
        order = Window.orderBy("archive_modification_time", "archive_path").rowsBetween(Window.unboundedPreceding, -1)
        earlier = F.max("step_max").over(order)
        if prior is not None:
            earlier = F.greatest(earlier, F.lit(prior))
        steps = steps.withColumn("watermark", earlier - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS"))
        marked = batch.join(steps.select("archive_path", "watermark"), "archive_path")
        late = marked.where(F.coalesce(F.col("capture_time") < F.col("watermark"), F.lit(False)))
        late.select("archive_path", "record_index", "capture_time", "watermark").write.mode("overwrite").parquet(
            f"{quarantine_dir}/batch={batch_id:012d}"
        )
        is_late = F.coalesce(F.col("capture_time") < F.col("watermark"), F.lit(False))
        # records that are not late go on unchanged, with every column the scan gave them
        marked.where(~is_late).select(*record_columns).write.mode("overwrite").parquet(
            f"{main_dir}/batch={batch_id:012d}"
        )
        new_max = steps.agg(F.max("step_max")).first()[0]
        best = max([t for t in (prior, new_max) if t is not None], default=None)
        session.createDataFrame([(best,)], "max_time timestamp").write.mode("overwrite").parquet(
            f"{state_dir}/batch={batch_id}"
        )
        batch.unpersist()

    return rows.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write).start()


def read_batches(spark: SparkSession, output_dir: str) -> DataFrame:
    """All rows written by a per-batch-folder stream, without the batch column."""
    return spark.read.parquet(output_dir).drop("batch")

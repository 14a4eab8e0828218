"""Structured Streaming versions of the crawl and folder jobs.

Sources are the ``warc`` and ``docfolder`` data sources in streaming mode: each micro-batch takes
the files that appeared since the last committed offset (ordered by modification time and path),
and every file is read whole within one micro-batch. Sinks are exactly-once: Parquet file sinks
with their own commit log, or ``foreachBatch`` writers that overwrite a folder named by the batch
id, so a replayed batch replaces its own output instead of adding to it.
"""

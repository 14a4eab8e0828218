"""warcweave: turn web-crawl archives and document folders into queryable text tables on Spark.

The package is organised as:

* ``functions``  - Column -> Column expressions (header lookup, dates, URLs, HTTP envelope, digests).
* ``operators``  - DataFrame -> DataFrame steps (deduplication, filtering, detection, extraction, routing).
* ``formats``    - small per-document helpers that run inside Arrow-batched Python UDFs.
* ``sources``    - readers for WARC archive folders and document folders.
* ``plans``      - whole jobs and table-level reports built from the operators.
* ``streaming``  - Structured Streaming versions of the jobs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"

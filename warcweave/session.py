"""Session helpers: sensible defaults for running the jobs, and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "warcweave", **conf: str) -> SparkSession:
    """Create or get a session with adaptive execution on and the UI off.

    On a cluster, pass no master and let the launcher decide; ``conf`` entries are applied as given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    defaults.update(conf)
    for k, v in defaults.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that must cut lineage or stage intermediate files write below it. Only when the session
    runs locally and names none (as in a test) is a fresh local folder created and registered; on a
    cluster a missing setting is an error, since executors don't share local folders.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not current:
        current = tempfile.mkdtemp(prefix="warcweave-checkpoint-")
        sc.setCheckpointDir(current)
    return current.replace("file:", "", 1) if current.startswith("file:") and not current.startswith("file://") else current


#: Most bytes of rows that a Python worker gets at once.
BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession | None = None) -> None:
    """Hand rows to Python workers in batches of at most ``BATCH_BYTES``, unless the session has a limit of its own.

    A worker holds several copies of a batch, and each running task has several workers. By default a batch has up
    to 10,000 rows and 64 MB, so the memory for pages and archive records would grow with the rows of a task.
    """
    spark = spark or SparkSession.getActiveSession()
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark is not None and spark.conf.get(limit, None) is None:
        spark.conf.set(limit, str(BATCH_BYTES))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable by Python workers, once per application.

    Executors do not share the driver's working directory or ``sys.path``, so UDFs that import
    package modules need the package shipped. When it was already passed with ``--py-files`` (or
    is installed on the workers) nothing is done; otherwise a zip of the package is added with
    ``addPyFile``, which distributes it through Spark's own file server.
    """
    import os
    import zipfile

    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    if "warcweave" in (sc.getConf().get("spark.submit.pyFiles", "") or ""):
        _SHIPPED.add(app)
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="warcweave-pkg-")
    zip_path = os.path.join(out_dir, "warcweave.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zip_path)
    _SHIPPED.add(app)

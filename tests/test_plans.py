"""Physical plan shape: record reports stay on the JVM, scans read only needed columns, Python
UDFs are evaluated once, and the folder-reading jobs do not shuffle."""

import pytest

from warcweave.plans import captures, crawl_reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_capture_rows_run_each_udf_once(spark, sf_dir):
    p = plan(captures.table_capture_rows(spark, sf_dir))
    assert p.count("ArrowEvalPython") == 2
    assert p.index("Filter") > p.index("ArrowEvalPython")  # the bookkeeping filter runs below them


def test_unused_text_is_not_shuffled(spark, sf_dir):
    df = crawl_reports.host_capture_summary(spark, sf_dir)
    assert "Exchange hashpartitioning(archive_path" not in df._jdf.queryExecution().executedPlan().toString()
    aggregates = [line for line in df._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Aggregate [" in line]
    assert aggregates and all("content" not in line and "block" not in line for line in aggregates)

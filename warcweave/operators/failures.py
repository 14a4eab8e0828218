"""Failed captures as rows: ERROR rows in the output and a failure report with run totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation

from warcweave.functions.headers import format_header_list

FAILED_STATUSES = ("parse_error", "too_long", "bad_record")
STATUSES = ("ok", "unsupported", "parse_error", "too_long", "bad_record")


def is_failed(status: Column) -> Column:
    return status.isin(*FAILED_STATUSES)


def error_content(error: Column, status: Column, headers: Column) -> Column:
    """``ERROR: <message>:<cause> | [name: value, ...]``."""
    message = F.coalesce(F.substring_index(error, ": ", -1), F.lit("extraction failed"))
    cause = F.coalesce(F.substring_index(error, ": ", 1), status)
    return F.concat(
        F.lit("ERROR: "), message, F.lit(":"), cause, F.lit(" | "), format_header_list(headers)
    )


def with_status_totals(df: DataFrame, name: str = "status_totals") -> tuple[DataFrame, Observation]:
    """Attach an observation that counts rows per status while ``df`` runs.

    The totals are computed by the same pass that produces the rows, so reporting them costs no
    extra job; read them with ``observation.get`` after an action on the returned DataFrame.
    """
    obs = Observation(name)
    metrics = [F.count(F.when(F.col("status") == s, 1)).alias(s) for s in STATUSES]
    return df.observe(obs, F.count(F.lit(1)).alias("rows"), *metrics), obs

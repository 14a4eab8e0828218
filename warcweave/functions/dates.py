"""WARC-Date handling.

The capture id keeps the date as edited text (``compact_date``); event-time jobs need a real
timestamp, which only a well-formed ``YYYY-MM-DDThh:mm:ss[.fraction]Z`` value gives.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 UTC form accepted as a capture time: seconds precision, optional 1-9 digit fraction, final Z.
WELL_FORMED_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z$"


def compact_date(date: Column) -> Column:
    """Delete every ``-``, ``T``, ``Z`` and ``:``; no parsing or validation. NULL stays NULL."""
    return F.translate(date, "-TZ:", "")


def capture_time(date: Column) -> Column:
    """Timestamp of a well-formed WARC-Date (fraction kept to microseconds), else NULL.

    The seconds part is parsed with an explicit zone, so the session time zone plays no part, and
    an impossible calendar date or time gives NULL.
    """
    whole = F.try_to_timestamp(
        F.concat(F.substring(date, 1, 19), F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")
    )
    frac = F.regexp_extract(date, r"\.([0-9]{1,9})Z$", 1)
    micros = F.when(frac == "", F.lit(0)).otherwise(
        F.substring(F.rpad(frac, 6, "0"), 1, 6).cast("long")
    )
    ts = F.timestamp_micros(F.unix_micros(whole) + micros)
    return F.when(date.rlike(WELL_FORMED_DATE) & whole.isNotNull(), ts)


def date_problem(date: Column) -> Column:
    """``missing``, ``malformed`` or NULL for a usable WARC-Date."""
    return (
        F.when(date.isNull(), F.lit("missing"))
        .when(capture_time(date).isNull(), F.lit("malformed"))
    )

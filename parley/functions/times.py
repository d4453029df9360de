"""Send-time parsing and UTC calendar fields.

A send time is readable when it is ``YYYY-MM-DDTHH:MM:SS`` followed by ``Z`` or a
``+HH:MM`` / ``-HH:MM`` offset and names a real instant.  Everything else (a space
instead of ``T``, a missing zone, ``N/A``, impossible dates) gives NULL rather than
an error, so one bad row never fails a monthly run.

All results are independent of ``spark.sql.session.timeZone``: the zone is part of
the text, and calendar fields come from the UTC day number rather than from a
session-zone timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a readable send time; the cast below then rejects impossible values
# (February 30th, hour 24, second 60, an offset beyond 18 hours).
SENT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})\z"

SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sent_seconds(text: str | Column) -> Column:
    """Epoch seconds of an ISO send time, or NULL when it is missing or unreadable.

    Once the shape is checked, a cast to TIMESTAMP reads the text with Spark's
    built-in ISO-8601 parser, which honours the zone written in the text and is
    several times cheaper than a pattern-based parse.
    """
    text = _col(text)
    return F.when(text.rlike(SENT_TIME_SHAPE), F.unix_seconds(text.try_cast("timestamp")))


def utc_date(seconds: str | Column) -> Column:
    """UTC calendar date of epoch seconds (a DATE, so no session zone applies)."""
    days = F.floor(_col(seconds) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_year(seconds: str | Column) -> Column:
    return F.year(utc_date(seconds))


def utc_month(seconds: str | Column) -> Column:
    return F.month(utc_date(seconds))


def month_label(ts: str | Column) -> Column:
    """``'YYYY-MM'`` of a wall-clock timestamp such as ``ingestedAt``.

    ``ingestedAt`` is a zone-less TIMESTAMP_NTZ, so its calendar fields are read
    as stored, whatever the session zone.
    """
    ts = _col(ts)
    return F.format_string("%04d-%02d", F.year(ts), F.month(ts))


def month_start_seconds(year: int, month: int) -> int:
    """Epoch seconds of the first instant of a UTC calendar month."""
    import calendar

    return calendar.timegm((year, month, 1, 0, 0, 0, 0, 0, 0))


def parse_month(label: str) -> tuple[int, int]:
    """``'YYYY-MM'`` -> (year, month), rejecting anything else."""
    parts = label.split("-")
    if len(parts) != 2 or len(parts[0]) != 4 or len(parts[1]) != 2:
        raise ValueError(f"month must look like YYYY-MM, got {label!r}")
    year, month = int(parts[0]), int(parts[1])
    if not 1 <= month <= 12:
        raise ValueError(f"month must look like YYYY-MM, got {label!r}")
    return year, month


def shift_month(year: int, month: int, delta: int) -> tuple[int, int]:
    index = year * 12 + (month - 1) + delta
    return index // 12, index % 12 + 1


# The same reading of a send time in DuckDB SQL, used by the reference queries the
# tests compare against.  Offsets are limited to the +-18:00 a real zone can have.
SENT_SECONDS_SQL = (
    "CASE WHEN regexp_full_match(messageSentTime, "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-](0[0-9]|1[0-8]):[0-5][0-9])') "
    "THEN CAST(epoch(try_strptime(replace(messageSentTime, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')) AS BIGINT) END"
)

# Messages with their send seconds ``t``, as a DuckDB common table expression.
TIMED_MESSAGES_SQL = f"timed AS (SELECT *, {SENT_SECONDS_SQL} AS t FROM chat_messages)"

"""Enrichment and de-duplication of the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.config import INGESTED_AT, MESSAGE_COLUMNS, MESSAGE_ID, MONTH, SENT_SECONDS, SENT_TIME, YEAR
from parley.functions.times import TIMED_MESSAGES_SQL, sent_seconds, utc_month, utc_year


def enrich_messages(messages: DataFrame) -> DataFrame:
    """Add ``messageSentTimestamp`` (epoch seconds), ``year`` and ``month`` to every row.

    Year and month are those of the UTC date of the send time, so
    ``2024-03-01T00:30:00+02:00`` falls in February.  Unreadable times give NULL in
    all three columns; the row is kept.  The row count never changes: this is a
    narrow projection, with no shuffle.
    """
    t = sent_seconds(SENT_TIME)
    return messages.select(
        *[F.col(c) for c in MESSAGE_COLUMNS],
        t.alias(SENT_SECONDS),
        utc_year(t).alias(YEAR),
        utc_month(t).alias(MONTH),
    )


def dedup_messages(messages: DataFrame) -> DataFrame:
    """One row per ``messageId``: its first arrival (smallest ``ingestedAt``).

    A grouped ``min`` over a struct led by ``ingestedAt``: copies of a message are
    few, Spark combines them on the map side, and no window or sort of the whole
    log is needed.
    """
    others = [c for c in MESSAGE_COLUMNS if c not in (MESSAGE_ID, INGESTED_AT)]
    first = F.min(F.struct(F.col(INGESTED_AT), *[F.col(c) for c in others])).alias("first")
    return (
        messages.groupBy(MESSAGE_ID)
        .agg(first)
        .select(
            *[
                F.col(MESSAGE_ID) if c == MESSAGE_ID else F.col(f"first.{c}").alias(c)
                for c in MESSAGE_COLUMNS
            ]
        )
    )


# Reference SQL (DuckDB).
ENRICH_MESSAGES_SQL = "WITH " + TIMED_MESSAGES_SQL + """
SELECT messageId, orderId, senderAppType, customerId, fromId, toId, courierId, chatStartedByMessage,
       orderStage, messageSentTime, ingestedAt, t AS messageSentTimestamp,
       CAST(year(make_timestamp(t * 1000000)) AS INT) AS year,
       CAST(month(make_timestamp(t * 1000000)) AS INT) AS month
FROM timed
"""

DEDUP_MESSAGES_SQL = """
SELECT messageId, orderId, senderAppType, customerId, fromId, toId, courierId, chatStartedByMessage,
       orderStage, messageSentTime, ingestedAt FROM (
  SELECT *, row_number() OVER (PARTITION BY messageId ORDER BY ingestedAt,
         orderId NULLS FIRST, senderAppType NULLS FIRST, customerId NULLS FIRST, fromId NULLS FIRST,
         toId NULLS FIRST, courierId NULLS FIRST, chatStartedByMessage NULLS FIRST,
         orderStage NULLS FIRST, messageSentTime NULLS FIRST) AS rn
  FROM chat_messages) WHERE rn = 1
"""

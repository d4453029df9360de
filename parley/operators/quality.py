"""Quality checks of a run.  Each returns a one-row-per-check report DataFrame.

A report has the columns ``check``, ``expected``, ``actual`` and ``passed``, so
reports of different checks can be unioned and stored together.  Building a
report never fails; ``enforce`` turns failed rows into an error, which is how a
monthly run is stopped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.config import INGESTED_AT, ORDER_ID, SENT_SECONDS
from parley.functions.times import month_start_seconds, parse_month, shift_month
from parley.functions.times import TIMED_MESSAGES_SQL
from parley.operators.conversations import SUMMARY_WITH_SQL, row_count, with_sent_seconds


class CheckFailed(ValueError):
    """A quality check of a run did not pass."""


def _report(name: str, expected: Column, actual: Column, passed: Column) -> list[Column]:
    return [
        F.lit(name).alias("check"),
        expected.cast("long").alias("expected"),
        actual.cast("long").alias("actual"),
        passed.alias("passed"),
    ]


def _at_least_one(df: DataFrame, name: str) -> DataFrame:
    # limit(1) lets Spark stop scanning as soon as one row is found.
    actual = df.select(F.lit(1).alias("_one")).limit(1).agg(F.count(F.lit(1)).alias("n"))
    return actual.select(*_report(name, F.lit(1), F.col("n"), F.col("n") >= 1))


def check_not_empty(datasets: dict[str, DataFrame]) -> DataFrame:
    """One row per named dataset: passes when it has at least one row (actual is 0 or 1)."""
    reports = [_at_least_one(df, name) for name, df in datasets.items()]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def check_messages_in_month(messages: DataFrame, drop_month: str) -> DataFrame:
    """The drop of month D (rows whose ``ingestedAt`` is in D) should hold messages sent in D-1.

    ``actual`` counts drop rows whose send time is unreadable or outside the UTC
    month before D.
    """
    year, month = parse_month(drop_month)
    next_y, next_m = shift_month(year, month, 1)
    ingested = F.col(INGESTED_AT)
    in_drop = (ingested >= F.lit(f"{year:04d}-{month:02d}-01 00:00:00").cast("timestamp_ntz")) & (
        ingested < F.lit(f"{next_y:04d}-{next_m:02d}-01 00:00:00").cast("timestamp_ntz")
    )
    return check_drop_in_month(messages.where(in_drop), drop_month)


def _outside_month(drop_month: str) -> Column:
    """Whether a message of a drop has no readable send time in the UTC month before it."""
    year, month = parse_month(drop_month)
    prev_y, prev_m = shift_month(year, month, -1)
    t = F.col(SENT_SECONDS)
    return t.isNull() | (t < F.lit(month_start_seconds(prev_y, prev_m))) | (t >= F.lit(month_start_seconds(year, month)))


def check_drop_in_month(messages: DataFrame, drop_month: str) -> DataFrame:
    """``check_messages_in_month`` for messages that are all of one drop."""
    counted = with_sent_seconds(messages).agg(F.count_if(_outside_month(drop_month)).alias("n"))
    return counted.select(*_report("messages_in_month", F.lit(0), F.col("n"), F.col("n") == 0))


def message_counts(enriched: DataFrame, drop_month: str) -> DataFrame:
    """What the checks of a drop need of its enriched messages, in one pass: ``messages``, ``outside_month``, ``conversations``."""
    return enriched.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(_outside_month(drop_month)).alias("outside_month"),
        F.count_distinct(ORDER_ID).alias("conversations"),
    )


def summary_counts(summary: DataFrame) -> DataFrame:
    """What the checks need of a summary, in one pass: ``summaries``, ``without_messages``, ``without_opener``."""
    opener = F.col("first_message_by")
    return summary.agg(
        F.count(F.lit(1)).alias("summaries"),
        F.count_if((F.col("num_messages_courier") == 0) & (F.col("num_messages_customer") == 0)).alias("without_messages"),
        F.count_if(opener.isNull() | (opener == F.lit(""))).alias("without_opener"),
    )


def check_row_count(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """A step kept every row: ``expected`` rows before it, ``actual`` rows after it."""
    b = before.agg(F.count(F.lit(1)).alias("expected"))
    a = after.agg(F.count(F.lit(1)).alias("actual"))
    return b.crossJoin(a).select(
        *_report(name, F.col("expected"), F.col("actual"), F.col("expected") == F.col("actual"))
    )


def check_enrich_row_count(raw: DataFrame, enriched: DataFrame) -> DataFrame:
    """Enrichment kept every message row."""
    return check_row_count("enrich_row_count", raw, enriched)


def check_summary_has_messages(summary: DataFrame) -> DataFrame:
    """No summary row may have zero messages on both sides (one side at zero is fine)."""
    bad = (F.col("num_messages_courier") == 0) & (F.col("num_messages_customer") == 0)
    counted = summary.agg(row_count(summary, bad).alias("n"))
    return counted.select(*_report("has_messages", F.lit(0), F.col("n"), F.col("n") == 0))


def check_opener_present(summary: DataFrame) -> DataFrame:
    """Every summary row names who opened the chat (not NULL, not empty)."""
    opener = F.col("first_message_by")
    counted = summary.agg(row_count(summary, opener.isNull() | (opener == F.lit(""))).alias("n"))
    return counted.select(*_report("opener_present", F.lit(0), F.col("n"), F.col("n") == 0))


def conversation_count_gate(messages: DataFrame, summary: DataFrame) -> DataFrame:
    """The summary must have one row per distinct non-null order id of the messages.

    Only counts are compared, so a dropped conversation and a doubled one cancel
    out; ``conversation_reconciliation`` shows which conversations differ.
    """
    expected = messages.agg(F.count_distinct(ORDER_ID).alias("expected"))
    actual = summary.agg(row_count(summary).alias("actual"))
    return expected.crossJoin(actual).select(
        "expected", "actual", (F.col("expected") == F.col("actual")).alias("passed")
    )


def enforce(report: DataFrame) -> DataFrame:
    """Raise ``CheckFailed`` naming the counts of every failed row; return the report otherwise.

    The report is tiny (one row per check), so it is fetched to the driver here.
    """
    rows = report.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        details = "; ".join(
            f"{r['check'] if 'check' in r.asDict() else 'conversation_count'}: "
            f"expected {r['expected']}, got {r['actual']}"
            for r in failed
        )
        raise CheckFailed(f"quality check failed: {details}")
    return report


# Reference SQL (DuckDB) for the checks, over chat_messages and delivery_orders.
CHECK_OPENER_PRESENT_SQL = SUMMARY_WITH_SQL + """
SELECT 'opener_present' AS "check", CAST(0 AS BIGINT) AS expected,
       count(*) FILTER (WHERE first_message_by IS NULL OR first_message_by = '') AS actual,
       count(*) FILTER (WHERE first_message_by IS NULL OR first_message_by = '') = 0 AS passed
FROM summary
"""

CHECK_SUMMARY_HAS_MESSAGES_SQL = SUMMARY_WITH_SQL + """
SELECT 'has_messages' AS "check", CAST(0 AS BIGINT) AS expected,
       count(*) FILTER (WHERE num_messages_courier = 0 AND num_messages_customer = 0) AS actual,
       count(*) FILTER (WHERE num_messages_courier = 0 AND num_messages_customer = 0) = 0 AS passed
FROM summary
"""

CONVERSATION_COUNT_GATE_SQL = SUMMARY_WITH_SQL + """
SELECT e.expected, a.actual, e.expected = a.actual AS passed
FROM (SELECT count(DISTINCT orderId) AS expected FROM chat_messages) e,
     (SELECT count(*) AS actual FROM summary) a
"""

CHECK_ENRICH_ROW_COUNT_SQL = """
SELECT 'enrich_row_count' AS "check", count(*) AS expected, count(*) AS actual, true AS passed
FROM chat_messages
"""

CHECK_NOT_EMPTY_SQL = SUMMARY_WITH_SQL + """
SELECT "check", CAST(1 AS BIGINT) AS expected, least(n, 1) AS actual, least(n, 1) >= 1 AS passed FROM (
  SELECT 'chat_messages' AS "check", (SELECT count(*) FROM chat_messages) AS n
  UNION ALL SELECT 'delivery_orders', (SELECT count(*) FROM delivery_orders)
  UNION ALL SELECT 'enriched_messages', (SELECT count(*) FROM chat_messages)
  UNION ALL SELECT 'conversation_summary', (SELECT count(*) FROM summary))
"""

# The busiest drop month of the log, the default month for the in-month check.
BUSIEST_DROP_SQL = """
SELECT strftime(ingestedAt, '%Y-%m') AS m FROM chat_messages GROUP BY m ORDER BY count(*) DESC, m LIMIT 1
"""

CHECK_MESSAGES_IN_MONTH_SQL = "WITH " + TIMED_MESSAGES_SQL + """,
d AS (""" + BUSIEST_DROP_SQL + """),
bounds AS (
  SELECT CAST(epoch(CAST(d.m || '-01' AS DATE) - INTERVAL 1 MONTH) AS BIGINT) AS lo,
         CAST(epoch(CAST(d.m || '-01' AS DATE)) AS BIGINT) AS hi, d.m FROM d)
SELECT 'messages_in_month' AS "check", CAST(0 AS BIGINT) AS expected, count(*) AS actual,
       count(*) = 0 AS passed
FROM timed, bounds
WHERE strftime(ingestedAt, '%Y-%m') = bounds.m AND (t IS NULL OR t < bounds.lo OR t >= bounds.hi)
"""

"""Jobs that write to and read from the dated lake, over a folder of input tables.

Each job works in a fresh lake below ``work_root(spark)`` (the cluster's shared
checkpoint folder) and returns what it wrote, read back from storage.  Months and
run dates are not invented: they are taken from the data (the busiest drop).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley import schemas
from parley.config import MONTH, YEAR
from parley.operators import conversations as conv
from parley.operators.enrich import ENRICH_MESSAGES_SQL
from parley.operators.enrich import dedup_messages as _dedup
from parley.operators.enrich import enrich_messages as _enrich
from parley.plans import batch, erasure, replay
from parley.plans.common import busiest_drop_month, work_root
from parley.sources import feeds, lake
from parley.sources.tables import read_feed_lines, read_messages, read_orders


def run_date_of(drop_month: str) -> str:
    """The run date of a monthly drop: the first day of the drop month."""
    return f"{drop_month}-01"


def busiest_feed_drop(feed_lines: DataFrame) -> str:
    """The drop month (from ``drop=YYYY-MM/`` in the file name) with the most lines."""
    month = F.regexp_extract(F.col("fileName"), r"^drop=([0-9]{4}-[0-9]{2})/", 1)
    row = (
        feed_lines.groupBy(month.alias("m"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("m") != "")
        .orderBy(F.col("n").desc(), F.col("m"))
        .first()
    )
    if row is None:
        raise ValueError("no feed line belongs to a drop")
    return row["m"]


def land_raw_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_feed_lines(spark, tables_dir)
    drop = busiest_feed_drop(lines)
    return batch.land_raw(lines, work_root(spark, "lake"), run_date_of(drop), drop)


def _parse_once(spark: SparkSession, checked: DataFrame, schema, name: str) -> DataFrame:
    """Store every checked line once, split by validity; write the quarantine from the
    stored lines and return the valid records read back, so each line is parsed once."""
    root = work_root(spark, f"parse-{name}")
    typed = checked.withColumn("valid", F.col("_reason").isNull())
    lake.write_parquet(typed, f"{root}/checked", ("valid",), balance=False)
    stored = spark.read.schema(typed.schema).parquet(f"{root}/checked")
    lake.write_parquet(feeds.quarantined_rows(stored.where(~F.col("valid"))), f"{root}/quarantine")
    return feeds.valid_rows(stored.where(F.col("valid")), schema)


def parse_message_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid message lines as typed rows; the invalid ones are written to a quarantine table."""
    checked = feeds.checked_message_lines(read_feed_lines(spark, tables_dir))
    return _parse_once(spark, checked, schemas.MESSAGE_RECORD, "messages")


def parse_order_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid order lines as typed rows; the invalid ones are written to a quarantine table."""
    checked = feeds.checked_order_lines(read_feed_lines(spark, tables_dir))
    return _parse_once(spark, checked, schemas.ORDERS, "orders")


def feed_file_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.feed_file_validation_report(read_feed_lines(spark, tables_dir))


# Run date used to name the outputs of a whole-log job over an empty log.
EMPTY_LOG_MONTH = "1970-01"


def _enriched_store(spark: SparkSession, tables_dir: str) -> tuple[str, DataFrame]:
    messages = read_messages(spark, tables_dir)
    run_date = run_date_of(busiest_drop_month(messages, EMPTY_LOG_MONTH))
    path = lake.run_path(work_root(spark, "lake"), run_date, lake.ENRICHED)
    lake.write_parquet(_enrich(messages), path, (YEAR, MONTH))
    return path, messages


def feed_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.feed_schema_drift(read_feed_lines(spark, tables_dir))


def enrich_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich the message log, store it partitioned by year and month, return it read back."""
    path, _ = _enriched_store(spark, tables_dir)
    return lake.read_enriched(spark, path)


def read_messages_for_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched messages of the busiest send month, read by partition pruning."""
    path, messages = _enriched_store(spark, tables_dir)
    busiest = (
        lake.read_enriched(spark, path)
        .where(F.col(YEAR).isNotNull())
        .groupBy(YEAR, MONTH)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), YEAR, MONTH)
        .first()
    )
    if busiest is None:
        return lake.read_enriched(spark, path).limit(0)
    return lake.read_enriched(spark, path, busiest[YEAR], busiest[MONTH])


def dedup_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the de-duplicated message log as a table and return it read back."""
    path = f"{work_root(spark, 'dedup')}/{lake.DEDUPED}"
    lake.write_parquet(_dedup(read_messages(spark, tables_dir)), path)
    return lake.read_parquet(spark, path, schemas.MESSAGES)


def _published(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages = read_messages(spark, tables_dir)
    summary = conv.conversation_summary(messages, read_orders(spark, tables_dir))
    run_date = run_date_of(busiest_drop_month(messages, EMPTY_LOG_MONTH))
    return lake.publish_summary(summary, work_root(spark, "lake"), run_date)


def publish_conversation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(spark, tables_dir)


def load_published_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(spark, tables_dir)


def _batch_lake(spark: SparkSession, tables_dir: str) -> tuple[str, list[str]]:
    """A lake holding the monthly run of every feed drop, and the drops, busiest first."""
    drops = batch.split_by_drop(read_feed_lines(spark, tables_dir), f"{work_root(spark, 'drops')}/lines")
    root = work_root(spark, "lake")
    with ThreadPoolExecutor(batch.CONCURRENT_RUNS) as pool:
        list(pool.map(lambda d: batch.run_batch(spark, drops[d], root, run_date_of(d), d, enforce_gate=False), drops))
    return root, list(drops)


def monthly_batch_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly run of the busiest feed drop.

    Every drop of the feeds holds a chat without an order row or an opener flag, so
    the count gate fails each month; the run stores the gate's report beside the
    summary and finishes, instead of raising, so the month is still published.
    """
    lines = read_feed_lines(spark, tables_dir)
    drop = busiest_feed_drop(lines)
    return batch.run_batch(
        spark, lines, work_root(spark, "lake"), run_date_of(drop), drop, enforce_gate=False
    )


def resume_monthly_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the busiest drop up to publishing, as if it stopped there, then finish it."""
    lines = read_feed_lines(spark, tables_dir)
    drop = busiest_feed_drop(lines)
    root = work_root(spark, "lake")
    batch.run_batch(spark, lines, root, run_date_of(drop), drop, stop_after="enrich", enforce_gate=False)
    return batch.run_batch(spark, lines, root, run_date_of(drop), drop, resume=True, enforce_gate=False)


def monthly_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored quality report of every drop's monthly run."""
    root, months = _batch_lake(spark, tables_dir)
    reports = [
        lake.read_parquet(spark, lake.run_path(root, run_date_of(month), lake.CHECKS), batch.CHECKS_SCHEMA).select(
            F.lit(month).alias("drop_month"), "check", "expected", "actual", "passed"
        )
        for month in months
    ]
    empty = spark.createDataFrame([], "drop_month string, check string, expected long, actual long, passed boolean")
    return reduce(DataFrame.unionAll, reports, empty)


def lake_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    root, _ = _batch_lake(spark, tables_dir)
    return lake.inventory(spark, root)


def update_lake_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    root, chosen = _batch_lake(spark, tables_dir)
    if not chosen:
        return lake.inventory(spark, root)
    return lake.update_inventory(spark, root, run_date_of(chosen[0]))


def erase_customer_from_lake(spark: SparkSession, tables_dir: str, customer: int | None = None) -> DataFrame:
    """Erase a customer, by default the one with most messages, from a lake of every drop's run."""
    root, drops = _batch_lake(spark, tables_dir)
    if customer is None:
        customer = erasure.most_active_customer(spark, root)
    if customer is None:
        return spark.createDataFrame([(d, 0, 0, 0) for d in drops], erasure.REPORT_SCHEMA)
    return erasure.erase_customer(spark, root, customer)


def replay_quarantined_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the repairable lines of a lake of every drop's run."""
    root, _ = _batch_lake(spark, tables_dir)
    return replay.replay_quarantined(spark, root)


# Reference SQL (DuckDB) for the jobs above whose result SQL can state.
_BUSIEST_FEED_DROP_SQL = """
SELECT regexp_extract(fileName, '^drop=([0-9]{4}-[0-9]{2})/', 1) AS m FROM feed_lines
WHERE regexp_extract(fileName, '^drop=([0-9]{4}-[0-9]{2})/', 1) <> ''
GROUP BY m ORDER BY count(*) DESC, m LIMIT 1
"""

LAND_RAW_FEEDS_SQL = f"""
SELECT feed, count(DISTINCT fileName) AS files, count(*) AS lines FROM feed_lines
WHERE starts_with(fileName, 'drop=' || ({_BUSIEST_FEED_DROP_SQL}) || '/')
GROUP BY feed
"""

PUBLISHED_SUMMARY_SQL = conv.SUMMARY_WITH_SQL + """
SELECT order_id, nullif(city_code, '') AS city_code, first_courier_message, first_customer_message,
       num_messages_courier, num_messages_customer, first_message_by, conversation_started_at,
       first_responsetime_delay_seconds, last_message_time, last_message_order_stage
FROM summary
"""

READ_MESSAGES_FOR_MONTH_SQL = """
WITH e AS (""" + ENRICH_MESSAGES_SQL + """),
busiest AS (SELECT year, month FROM e WHERE year IS NOT NULL GROUP BY ALL ORDER BY count(*) DESC, year, month LIMIT 1)
SELECT e.* FROM e JOIN busiest USING (year, month)
"""

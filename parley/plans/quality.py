"""Quality-check jobs over the input tables of a batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parley import schemas
from parley.config import MONTH, YEAR
from parley.operators import quality
from parley.operators.conversations import counted_summary
from parley.operators.enrich import enrich_messages
from parley.plans.common import busiest_drop_month, work_root
from parley.sources import lake
from parley.sources.tables import read_messages, read_orders


def _inputs(spark: SparkSession, tables_dir: str):
    messages = read_messages(spark, tables_dir)
    orders = read_orders(spark, tables_dir)
    return messages, orders, counted_summary(messages, orders)


def check_not_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages, orders, summary = _inputs(spark, tables_dir)
    return quality.check_not_empty(
        {
            "chat_messages": messages,
            "delivery_orders": orders,
            "enriched_messages": enrich_messages(messages),
            "conversation_summary": summary,
        }
    )


def check_messages_in_month(spark: SparkSession, tables_dir: str, drop_month: str | None = None) -> DataFrame:
    """In-month check for one drop; by default the drop with the most rows."""
    messages = read_messages(spark, tables_dir)
    return quality.check_messages_in_month(messages, drop_month or busiest_drop_month(messages))


def check_enrich_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compares the log with the enriched dataset as stored, not with a plan over the log."""
    messages = read_messages(spark, tables_dir)
    path = f"{work_root(spark, 'enriched')}/messages"
    lake.write_parquet(enrich_messages(messages), path, (YEAR, MONTH))
    return quality.check_enrich_row_count(messages, spark.read.schema(schemas.ENRICHED_MESSAGES).parquet(path))


def check_summary_has_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_summary_has_messages(_inputs(spark, tables_dir)[2])


def check_opener_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_opener_present(_inputs(spark, tables_dir)[2])


def conversation_count_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages, _, summary = _inputs(spark, tables_dir)
    return quality.conversation_count_gate(messages, summary)

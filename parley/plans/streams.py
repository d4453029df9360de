"""Streaming jobs over the message log, read as an arriving file stream.

Each job streams the message table, processes everything available, waits for the
query to finish and returns the sink's content.  Checkpoints and sinks live below
``work_root(spark)``, the cluster's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parley import schemas
from parley.plans.common import work_root
from parley.sources import lake
from parley.sources.tables import MESSAGES_TABLE, read_orders, table_path
from parley.streaming import jobs


def _run(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message table as a stream, whether it is one file or a folder of many."""
    path = table_path(tables_dir, MESSAGES_TABLE)
    if lake.is_folder(spark, path):
        return jobs.message_stream(spark, path)
    return jobs.message_stream(spark, tables_dir, file_glob=f"{MESSAGES_TABLE}.parquet")


def stream_enrich_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_root(spark, "stream-enrich")
    _run(jobs.start_enrich(_stream(spark, tables_dir), f"{root}/sink", f"{root}/checkpoint"))
    return spark.read.schema(schemas.ENRICHED_MESSAGES).parquet(f"{root}/sink").select(
        *schemas.ENRICHED_MESSAGES.fieldNames()
    )


def stream_monthly_counts_with_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_root(spark, "stream-months")
    _run(jobs.start_monthly_counts(_stream(spark, tables_dir), f"{root}/closed", f"{root}/arrived", f"{root}/checkpoint"))
    return jobs.monthly_counts_result(spark, f"{root}/closed", f"{root}/arrived")


def stream_dedup_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_root(spark, "stream-dedup")
    _run(jobs.start_dedup(_stream(spark, tables_dir), f"{root}/sink", f"{root}/checkpoint"))
    return jobs.dedup_result(spark, f"{root}/sink")


def stream_conversation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_root(spark, "stream-summary")
    _run(jobs.start_conversation_summary(_stream(spark, tables_dir), f"{root}/state", f"{root}/checkpoint"))
    return jobs.summary_result(spark, f"{root}/state", read_orders(spark, tables_dir))


def stream_unanswered_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_root(spark, "stream-alerts")
    _run(jobs.start_unanswered_alerts(_stream(spark, tables_dir), f"{root}/state", f"{root}/checkpoint"))
    return jobs.alerts_result(spark, f"{root}/state")

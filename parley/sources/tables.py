"""Reading the input tables of a batch from a folder of Parquet files.

Each table is ``<folder>/<name>.parquet``.  The declared schema is applied on read
so that a missing or re-typed column fails early instead of deep inside a job,
and so that Parquet column pruning and filter pushdown apply as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parley import schemas

MESSAGES_TABLE = "chat_messages"
ORDERS_TABLE = "delivery_orders"
FEED_LINES_TABLE = "feed_lines"

_SCHEMAS = {
    MESSAGES_TABLE: schemas.MESSAGES,
    ORDERS_TABLE: schemas.ORDERS,
    FEED_LINES_TABLE: schemas.FEED_LINES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    schema = _SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MESSAGES_TABLE)


def read_orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ORDERS_TABLE)


def read_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FEED_LINES_TABLE)

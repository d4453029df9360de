"""Declared schemas of the inputs, the intermediate tables and the published summary."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MESSAGES = StructType(
    [
        StructField("messageId", LongType()),
        StructField("orderId", LongType()),
        StructField("senderAppType", StringType()),
        StructField("customerId", LongType()),
        StructField("fromId", LongType()),
        StructField("toId", LongType()),
        StructField("courierId", LongType()),
        StructField("chatStartedByMessage", BooleanType()),
        StructField("orderStage", StringType()),
        StructField("messageSentTime", StringType()),
        StructField("ingestedAt", TimestampNTZType()),
    ]
)

# The fields of one message record in the JSON feed (no ingestedAt: that is the landing time).
MESSAGE_RECORD = StructType([f for f in MESSAGES.fields if f.name != "ingestedAt"])

ENRICHED_MESSAGES = StructType(
    MESSAGES.fields
    + [
        StructField("messageSentTimestamp", LongType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
    ]
)

ORDERS = StructType(
    [
        StructField("orderId", LongType()),
        StructField("cityCode", StringType()),
    ]
)

FEED_LINES = StructType(
    [
        StructField("lineId", LongType()),
        StructField("fileName", StringType()),
        StructField("feed", StringType()),
        StructField("landedAt", TimestampNTZType()),
        StructField("line", StringType()),
    ]
)

SUMMARY = StructType(
    [
        StructField("order_id", LongType()),
        StructField("city_code", StringType()),
        StructField("first_courier_message", LongType()),
        StructField("first_customer_message", LongType()),
        StructField("num_messages_courier", LongType()),
        StructField("num_messages_customer", LongType()),
        StructField("first_message_by", StringType()),
        StructField("conversation_started_at", LongType()),
        StructField("first_responsetime_delay_seconds", LongType()),
        StructField("last_message_time", LongType()),
        StructField("last_message_order_stage", StringType()),
    ]
)

SUMMARY_COLUMNS = tuple(f.name for f in SUMMARY.fields)

CHECK_REPORT = StructType(
    [
        StructField("check", StringType()),
        StructField("expected", LongType()),
        StructField("actual", LongType()),
        StructField("passed", BooleanType()),
    ]
)

INVENTORY = StructType(
    [
        StructField("run_date", StringType()),
        StructField("dataset", StringType()),
        StructField("partition", StringType()),
        StructField("name", StringType()),
        StructField("type", StringType()),
        StructField("bytes", LongType()),
    ]
)

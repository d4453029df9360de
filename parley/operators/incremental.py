"""Mergeable per-conversation state, for summaries built drop by drop.

A monthly drop only holds the messages that arrived that month, so a chat that
crosses a month end is split across drops.  Partial aggregates of each conversation and
drop merge associatively (minima, maxima, sums, and the latest-message key).  A stored
row keeps one partial per drop of its conversation: a drop applied again replaces its own
partial, and the merged row equals one computation over the whole log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.config import DEFAULT_SIDES, INGESTED_AT, ORDER_ID, SENT_SECONDS, Sides
from parley.functions.sides import is_courier, is_customer
from parley.functions.times import month_label
from parley.operators.conversations import _latest_key, keyed_messages


PARTIAL_FIELDS = (
    "first_courier_message", "first_customer_message", "num_messages_courier", "num_messages_customer",
    "conversation_started_at", "last_message_time", "last_key", "last_drop",
)


def drop_partials(messages: DataFrame, sides: Sides = DEFAULT_SIDES, by: tuple[Column, ...] = ()) -> DataFrame:
    """Per-conversation partial state of some messages (one drop, or any slice), or one for each value of ``by``."""
    t = F.col(SENT_SECONDS)
    courier, customer = is_courier(sides), is_customer(sides)
    return (
        keyed_messages(messages)
        .groupBy(F.col(ORDER_ID).alias("order_id"), *by)
        .agg(
            F.min(F.when(courier, t)).alias("first_courier_message"),
            F.min(F.when(customer, t)).alias("first_customer_message"),
            F.count_if(courier).alias("num_messages_courier"),
            F.count_if(customer).alias("num_messages_customer"),
            F.min(t).alias("conversation_started_at"),
            F.max(t).alias("last_message_time"),
            F.min(_latest_key(t)).alias("last_key"),
            F.max(month_label(INGESTED_AT)).alias("last_drop"),
        )
    )


def with_part(table: DataFrame, partials: DataFrame, drop: str) -> DataFrame:
    """The rows of a table with ``order_id`` and ``parts`` after a drop: its partials take the place of any it had before."""
    part = F.struct(*[F.col(c) for c in partials.columns if c != "order_id"])
    arrived = partials.select("order_id", F.array(part).alias("arrived"))
    none = F.array().cast(arrived.schema["arrived"].dataType)
    others = F.filter("parts", lambda p: p["last_drop"] != drop)
    return (
        table.join(arrived, "order_id", "full_outer")
        .withColumn("parts", F.concat(F.coalesce(others, none), F.coalesce("arrived", none)))
        .where(F.size("parts") > 0)
        .select(*table.columns)
    )


def merged_parts(table: DataFrame) -> DataFrame:
    """One state per conversation from the partials in its row."""

    def total(column: str) -> Column:
        return F.aggregate(F.col("parts")[column], F.lit(0).cast("long"), lambda a, b: a + b).alias(column)

    least = ("first_courier_message", "first_customer_message", "conversation_started_at", "last_key")
    merged = {c: F.array_min(F.col("parts")[c]).alias(c) for c in least}
    merged |= {c: F.array_max(F.col("parts")[c]).alias(c) for c in ("last_message_time", "last_drop")}
    merged |= {c: total(c) for c in ("num_messages_courier", "num_messages_customer")}
    return table.select("order_id", *[merged[f] for f in PARTIAL_FIELDS])


def state_view(state: DataFrame) -> DataFrame:
    """The readable per-conversation table of a state."""
    return state.select(
        "order_id",
        "first_courier_message",
        "first_customer_message",
        "num_messages_courier",
        "num_messages_customer",
        "conversation_started_at",
        "last_message_time",
        F.col("last_key.stage").alias("last_message_order_stage"),
        "last_drop",
    )

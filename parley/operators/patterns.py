"""Frequent courses of a chat: which side writes at which order stage, in what order.

Each message is an item ``side:stage``, and equal neighbouring items are one turn.  A chat contains a
pattern when its turns include the pattern's items in this order, gaps allowed.

A hot order may have a third of all messages, so its turns never meet in one task.  No frequent pattern has
more items than a frequent number of turns, which bounds their length.  Match a pattern from the left, each
item at its next turn: a turn that takes more matches to reach than a pattern can have is never used.  Such
turns are dropped within each hour of a chat, and again once the hours are joined.  What is left of a chat
depends on how many different items there are, not on how many messages, and has the same patterns.

Chats with the same turns are counted as one course.  Patterns grow by one item at a time, and what follows a
pattern in a course is kept once for all courses that go on alike, so a longer pattern has less to search.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.config import DEFAULT_SIDES, INGESTED_AT, MESSAGE_ID, ORDER_ID, ORDER_STAGE, SENT_SECONDS, Sides
from parley.functions.sides import opener_label
from parley.operators.conversations import keyed_messages
from parley.operators.sequence import span_of

PATTERN_SCHEMA = "pattern string, turns int, conversations bigint, share double"


def items(messages: DataFrame, sides: Sides = DEFAULT_SIDES) -> DataFrame:
    """``order_id, t, message_id, item`` of each message.

    Messages without an order, a stage or a readable time are left out, and so are later arrivals of a message.
    """
    staged = keyed_messages(messages).where(F.col(SENT_SECONDS).isNotNull() & F.col(ORDER_STAGE).isNotNull())
    message = F.struct(
        INGESTED_AT,
        F.col(ORDER_ID).alias("order_id"),
        F.col(SENT_SECONDS).alias("t"),
        F.concat_ws(":", opener_label(sides), ORDER_STAGE).alias("item"),
    )
    # Few messages arrive twice, so they are sorted once, after the shuffle, and not before it as well.
    rows = staged.select(F.col(MESSAGE_ID).alias("message_id"), message.alias("message")).repartition("message_id")
    arrived = rows.groupBy("message_id").agg(F.min("message").alias("first"))
    return arrived.select("first.order_id", "first.t", "message_id", "first.item")


def hourly_turns(items: DataFrame) -> DataFrame:
    """``order_id, span, items``: the turns of each hour of a chat, in order."""
    hours = items.groupBy("order_id", span_of(F.col("t")).alias("span")).agg(
        F.sort_array(F.collect_list(F.struct("t", "message_id", "item"))).alias("hour")
    )
    turns = F.filter("hour", lambda message, i: ~message["item"].eqNullSafe(F.get("hour", i - 1)["item"]))
    return hours.select("order_id", "span", turns["item"].alias("items"))


def longest_pattern(hours: DataFrame, share: float) -> int:
    """A number of turns that no pattern of at least ``share`` of all chats exceeds; 0 without chats.

    A turn that goes on into the next hour counts in both, which can only raise the number.
    """
    lengths = hours.groupBy("order_id").agg(F.sum(F.size("items")).alias("n")).groupBy("n").agg(F.count(F.lit(1)).alias("chats"))
    # One row per length: a few, however many chats there are.
    as_long = F.sum("chats").over(Window.orderBy(F.col("n").desc()))
    every = F.sum("chats").over(Window.partitionBy())
    row = lengths.select("n", (as_long / every).alias("part")).where(F.col("part") >= share).agg(F.max("n")).first()
    return row[0] or 0


def reachable(items: Column, most: int) -> Column:
    """The items of an array that a pattern of at most ``most`` items can be matched with, from the left."""

    @F.arrow_udf("array<string>")
    def shortened(courses: pa.Array) -> pa.Array:
        return pa.array([_reachable(c, most) for c in courses.to_pylist()], pa.list_(pa.string()))

    return shortened(items)


def _reachable(items: list[str], most: int) -> list[str]:
    """``steps`` holds, for each item seen, the fewest matches that reach its next occurrence; for others that is one."""
    steps: dict[str, int] = {}
    kept = []
    for item in items:
        taken = steps.get(item, 1)
        if taken <= most:
            kept.append(item)
            for other, old in steps.items():
                if old > taken + 1:
                    steps[other] = taken + 1
            steps[item] = taken + 1
    return kept


def courses(hours: DataFrame, most: int) -> DataFrame:
    """``items, chats``: short lists of turns with the same patterns of up to ``most`` items as the chats, and how many chats have each."""
    # A turn that goes on into the next hour is left out there.  What follows it is then reached one match sooner.
    reach = most + 1
    last = F.element_at("items", -1).alias("last")
    # The n-th item takes at most n matches to reach, so only long hours can have items to drop.
    short = hours.where(F.size("items") <= reach).select("order_id", "span", "items", last)
    long = hours.where(F.size("items") > reach).select("order_id", "span", reachable(F.col("items"), reach).alias("items"), last)
    chats = short.unionAll(long).select("order_id", F.struct("span", "items", "last").alias("hour")).groupBy("order_id").agg(F.sort_array(F.collect_list("hour")).alias("hours"))

    def new_turns(hour: Column, i: Column) -> Column:
        goes_on = hour["items"][0].eqNullSafe(F.get("hours", i - 1)["last"])
        return F.when(goes_on, F.slice(hour["items"], 2, F.size(hour["items"]))).otherwise(hour["items"])

    joined = chats.select(F.flatten(F.transform("hours", new_turns)).alias("items"))
    equal = joined.groupBy("items").agg(F.count(F.lit(1)).alias("chats"))
    return equal.select(reachable(F.col("items"), most).alias("items"), "chats").groupBy("items").agg(F.sum("chats").alias("chats"))


def extended(rests: DataFrame) -> DataFrame:
    """Each pattern with each item that follows it, and the rest of the course after that item's next turn."""
    following = rests.select("*", F.explode(F.array_distinct("rest")).alias("item"))
    after = F.slice("rest", F.array_position("rest", F.col("item")).cast("int") + 1, F.size("rest"))
    grown = following.select(F.concat("pattern", F.array("item")).alias("pattern"), after.alias("rest"), "chats")
    return grown.groupBy("pattern", "rest").agg(F.sum("chats").alias("chats"))


def patterns_of_hours(hours: DataFrame, share: float = 0.05) -> DataFrame:
    """Every pattern that at least ``share`` of the chats contain, with the number of these chats.

    ``hours`` are the turns of each hour of a chat.  They are read twice, so store them first.  An empty table gives no patterns.
    """
    most = longest_pattern(hours, share)
    if not most:
        return hours.sparkSession.createDataFrame([], PATTERN_SCHEMA)
    rests = courses(hours, most).select(F.expr("cast(array() as array<string>)").alias("pattern"), F.col("items").alias("rest"), "chats").checkpoint()
    part = F.col("conversations") / F.lit(rests.agg(F.sum("chats")).first()[0])
    found = []
    for _ in range(most):
        grown = extended(rests).checkpoint()
        frequent = grown.groupBy("pattern").agg(F.sum("chats").alias("conversations")).where(part >= share)
        if frequent.isEmpty():
            break
        found.append(frequent)
        rests = grown.join(frequent.select("pattern"), "pattern", "left_semi")
    return reduce(DataFrame.unionAll, found).select(
        F.array_join("pattern", " > ").alias("pattern"), F.size("pattern").alias("turns"), "conversations", part.alias("share")
    )


def frequent_turn_patterns(turns: DataFrame, share: float = 0.05) -> DataFrame:
    """The same for ``order_id, t, message_id, item`` of each message, or of the first message of each turn."""
    return patterns_of_hours(hourly_turns(turns), share)

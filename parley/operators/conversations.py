"""Per-conversation metrics of a customer-courier chat log.

A conversation is every message that shares a non-null ``orderId``; repeated rows
count as often as they occur.  Messages are ordered by their send time ``t``
(epoch seconds, NULL when unreadable, NULL sorting first) and then by
``messageId``, so ties within a second have one answer.  A message delivered twice
with differing fields is represented by its first arrival (smallest
``ingestedAt``), the same copy ``dedup_messages`` keeps.

How the work is laid out on a cluster
-------------------------------------
One order may carry a large share of all messages (a monitoring sandbox order,
say).  Sorting or windowing raw messages by ``orderId`` would put all of that
order's rows into one task.  Every metric here is therefore built from
aggregates that Spark combines on the map side:

1. ``sender_rollup``: group by (orderId, fromId).  Partial aggregation collapses a
   hot order to one row per sender per map task before anything is shuffled.
2. ``conversation_metrics``: a window over those per-sender rows (a handful per
   conversation) finds the opener, then one aggregate per ``orderId`` merges the
   partials.  The response delay is the earliest first-message time of any other
   sender minus the opener's first time, which needs only per-sender minima.

The summary's rows repeat for every flagged message.  The same aggregates count the
flags, so the log is read once, and reports add up the counts instead of repeating rows.

Per-message reply delays are the one metric that joins raw rows to their conversation.
They join by conversation and hour, which cuts a hot conversation into many small parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.config import (
    DEFAULT_SIDES,
    FROM_ID,
    INGESTED_AT,
    MESSAGE_ID,
    OPENER_FLAG,
    ORDER_ID,
    ORDER_STAGE,
    SENT_SECONDS,
    SENT_TIME,
    Sides,
)
from parley.functions.sides import is_courier, is_customer, opener_label
from parley.functions.times import TIMED_MESSAGES_SQL, sent_seconds
from parley.operators.sequence import span_of
from parley.schemas import SUMMARY_COLUMNS

#: Column of a counted summary: how many summary rows its row stands for.
COPIES = "copies"
#: Copies of one row that are written out together.
COPIES_PER_CHUNK = 10_000


def with_sent_seconds(messages: DataFrame) -> DataFrame:
    """Add ``messageSentTimestamp`` (epoch seconds or NULL) unless it is already there."""
    if SENT_SECONDS in messages.columns:
        return messages
    return messages.withColumn(SENT_SECONDS, sent_seconds(SENT_TIME))


def keyed_messages(messages: DataFrame) -> DataFrame:
    """Messages that belong to a conversation (non-null ``orderId``), with their send seconds."""
    return with_sent_seconds(messages).where(F.col(ORDER_ID).isNotNull())


def _order_key(t: Column) -> Column:
    """Ascending sort key of a message: unreadable times first, then time, id, arrival."""
    return F.struct(
        t.isNotNull().alias("has_t"),
        t.alias("t"),
        F.col(MESSAGE_ID).alias("id"),
        F.col(INGESTED_AT).alias("at"),
    )


def _latest_key(t: Column) -> Column:
    """Key whose minimum is the latest message: greatest time (unreadable counts as
    earliest), then greatest id, then first arrival.  Bitwise NOT reverses a long's
    order without the overflow a negation could raise."""
    return F.struct(
        t.isNull().alias("no_t"),
        F.bitwise_not(t).alias("rev_t"),
        F.bitwise_not(F.col(MESSAGE_ID)).alias("rev_id"),
        F.col(INGESTED_AT).alias("at"),
        F.col(ORDER_STAGE).alias("stage"),
    )


def first_message_senders(messages: DataFrame, sides: Sides = DEFAULT_SIDES) -> DataFrame:
    """One row per message flagged as the chat opener: ``orderId`` and ``first_message_by``.

    False and NULL flags are skipped; repeats and NULL order ids are kept.  The label
    is ``'courier'`` only for an exact courier app type, so unknown app types and
    NULL count as the customer.  A chat with two flags gives two rows.
    """
    return messages.where(F.col(OPENER_FLAG)).select(
        F.col(ORDER_ID), opener_label(sides).alias("first_message_by")
    )


def sender_rollup(
    messages: DataFrame, sides: Sides = DEFAULT_SIDES, by: tuple[str, ...] = ()
) -> DataFrame:
    """Partial statistics per (conversation, sender), merged later per conversation.

    ``first_key`` is the sort key of that sender's earliest message and ``last_key``
    the key of its latest one, carrying that message's stage.  ``by`` adds key
    columns in front of the order id (a drop month, say), so that several
    independent summaries are computed in one pass.
    """
    t = F.col(SENT_SECONDS)
    courier, customer = is_courier(sides), is_customer(sides)
    flagged = F.coalesce(F.col(OPENER_FLAG), F.lit(False))
    return (
        keyed_messages(messages)
        .groupBy(*by, ORDER_ID, FROM_ID)
        .agg(
            F.min(_order_key(t)).alias("first_key"),
            F.min(_latest_key(t)).alias("last_key"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(courier).alias("courier_rows"),
            F.count_if(customer).alias("customer_rows"),
            F.min(F.when(courier, t)).alias("first_courier"),
            F.min(F.when(customer, t)).alias("first_customer"),
            F.min(t).alias("t_min"),
            F.max(t).alias("t_max"),
            F.max(ORDER_STAGE).alias("max_stage"),
            F.count_if(flagged).alias("flags"),
            F.count_if(flagged & courier).alias("courier_flags"),
        )
    )


def conversation_metrics(
    messages: DataFrame, sides: Sides = DEFAULT_SIDES, by: tuple[str, ...] = ()
) -> DataFrame:
    """All per-conversation metrics, one row per non-null ``orderId``.

    Columns: ``order_id``, ``first_courier_message``, ``first_customer_message``,
    ``num_messages_courier``, ``num_messages_customer``, ``conversation_started_at``,
    ``last_message_time``, ``first_responsetime_delay_seconds``,
    ``last_message_order_stage``, ``max_order_stage``, ``messages``, ``flags``,
    ``courier_flags`` (flagged messages, and those from a courier), ``senders`` (distinct non-null senders), ``sender_id`` (the greatest of them),
    ``opener_from_id`` and ``opener_at`` (sender and time of the first message) and
    ``responder_id`` (sender of the earliest message by anyone but the opener).

    Unused columns cost nothing: Catalyst prunes their aggregates and, when no delay
    is needed, the window as well.  ``by`` adds leading key columns.
    """
    return metrics_from_rollup(sender_rollup(messages, sides, by), by)


def merge_rollups(rollups: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Merge the sender rollups of any slices of the log (say, of micro-batches) into one.

    Every partial is a minimum, maximum or sum, so merging is associative and a
    rollup built batch by batch equals one built over all messages.
    """
    return rollups.groupBy(*by, ORDER_ID, FROM_ID).agg(
        F.min("first_key").alias("first_key"),
        F.min("last_key").alias("last_key"),
        *[F.sum(c).alias(c) for c in ("rows", "courier_rows", "customer_rows", "flags", "courier_flags")],
        *[F.min(c).alias(c) for c in ("first_courier", "first_customer", "t_min")],
        F.max("t_max").alias("t_max"),
        F.max("max_stage").alias("max_stage"),
    )


def metrics_from_rollup(per_sender: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per-conversation metrics from a sender rollup (see ``conversation_metrics``)."""
    opener = F.first(
        F.struct(F.col(FROM_ID).alias("from_id"), F.col("first_key.t").alias("t"))
    ).over(Window.partitionBy(*by, ORDER_ID).orderBy(F.col("first_key"), F.col(FROM_ID)))
    ranked = per_sender.withColumn("opener", opener)
    # The earliest message of a sender other than the opener, both ids known.
    reply_at = F.when(
        F.col(FROM_ID).isNotNull()
        & F.col("opener.from_id").isNotNull()
        & (F.col(FROM_ID) != F.col("opener.from_id")),
        F.col("first_key.t"),
    )
    return (
        ranked.groupBy(*by, ORDER_ID)
        .agg(
            F.min("first_courier").alias("first_courier_message"),
            F.min("first_customer").alias("first_customer_message"),
            F.sum("courier_rows").alias("num_messages_courier"),
            F.sum("customer_rows").alias("num_messages_customer"),
            F.min("t_min").alias("conversation_started_at"),
            F.max("t_max").alias("last_message_time"),
            (F.min(reply_at) - F.min("opener.t")).alias("first_responsetime_delay_seconds"),
            F.min(
                F.when(reply_at.isNotNull(), F.struct(F.col("first_key"), F.col(FROM_ID).alias("from_id")))
            ).getField("from_id").alias("responder_id"),
            F.min("last_key").getField("stage").alias("last_message_order_stage"),
            F.max("max_stage").alias("max_order_stage"),
            F.sum("rows").alias("messages"),
            F.sum("flags").alias("flags"),
            F.sum("courier_flags").alias("courier_flags"),
            F.count(FROM_ID).alias("senders"),
            F.max(FROM_ID).alias("sender_id"),
            F.min("opener.from_id").alias("opener_from_id"),
            F.min("opener.t").alias("opener_at"),
        )
        .withColumnRenamed(ORDER_ID, "order_id")
    )


def summary_from_metrics(metrics: DataFrame, orders: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The counted summary (see ``counted_summary``) of per-conversation metrics."""
    cities = orders.select(F.col(ORDER_ID).alias("order_id"), F.col("cityCode").alias("city_code"))

    def opened(side: str, flags: Column) -> Column:
        return F.struct(F.lit(side).alias("first_message_by"), flags.alias(COPIES))

    openers = F.array(
        opened("courier", F.col("courier_flags")), opened("customer", F.col("flags") - F.col("courier_flags"))
    )
    return (
        metrics.where(F.col("flags") > 0)
        .join(cities, "order_id")
        .select("*", F.inline(openers))
        .where(F.col(COPIES) > 0)
        .select(*by, *SUMMARY_COLUMNS, COPIES)
    )


def repeat_copies(counted: DataFrame) -> DataFrame:
    """The rows of a counted summary, each as often as its copies say.

    A monitoring probe's chat may be flagged in a large share of the log.  Its copies are
    therefore spread over tasks in chunks of a fixed size before they are written out.
    """
    tasks = int(counted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    last_chunk = F.floor((F.col(COPIES) - 1) / COPIES_PER_CHUNK)
    chunks = counted.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), last_chunk)))
    in_chunk = F.least(F.lit(COPIES_PER_CHUNK), F.col(COPIES) - F.col("_chunk") * COPIES_PER_CHUNK)
    return (
        chunks.repartition(tasks, "order_id", "_chunk")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), in_chunk)))
        .drop(COPIES, "_chunk", "_copy")
    )


def row_count(summary: DataFrame, condition: Column | None = None) -> Column:
    """Aggregate: the rows of a summary (that meet ``condition``), whether repeated or counted."""
    copies = F.col(COPIES) if COPIES in summary.columns else F.lit(1)
    counted = copies if condition is None else F.when(condition, copies)
    return F.coalesce(F.sum(counted), F.lit(0)).cast("long")


def message_reply_delays(messages: DataFrame) -> DataFrame:
    """Per message: seconds since its conversation's first message, when another sender wrote it.

    The first message is the earliest by time (unreadable times first), then by
    ``messageId``.  The delay is NULL for the first sender's own messages, when
    either sender id is NULL and when either time is NULL.  Rows with a NULL
    ``orderId`` belong to no conversation and are left out.
    """
    t = F.col(SENT_SECONDS)
    keyed = keyed_messages(messages).withColumn("_span", span_of(t))
    first_of_span = keyed.groupBy(ORDER_ID, "_span").agg(
        F.min(F.struct(_order_key(t).alias("key"), F.col(FROM_ID).alias("from_id"))).alias("first")
    )
    firsts = first_of_span.withColumn("first", F.min("first").over(Window.partitionBy(ORDER_ID)))
    delay = F.when(
        F.col(FROM_ID).isNotNull()
        & F.col("first.from_id").isNotNull()
        & (F.col(FROM_ID) != F.col("first.from_id")),
        t - F.col("first.key.t"),
    )
    return keyed.join(firsts, [ORDER_ID, "_span"]).select(MESSAGE_ID, ORDER_ID, delay.alias("reply_delay_seconds"))


def first_response_delays(messages: DataFrame, sides: Sides = DEFAULT_SIDES) -> DataFrame:
    """Seconds from each conversation's first message to the earliest one by another sender.

    NULL when nobody else wrote, when the first sender is unknown, or when any
    message of the conversation has an unreadable time.
    """
    return conversation_metrics(messages, sides).select(
        F.col("order_id").alias(ORDER_ID), "first_responsetime_delay_seconds"
    )


def last_message_order_stage(messages: DataFrame, sides: Sides = DEFAULT_SIDES) -> DataFrame:
    """Stage on the latest message of each conversation (not the alphabetical maximum)."""
    return conversation_metrics(messages, sides).select(
        F.col("order_id").alias(ORDER_ID), "last_message_order_stage"
    )


def conversation_aggregations(messages: DataFrame, sides: Sides = DEFAULT_SIDES) -> DataFrame:
    """Per-side first times and counts, start and end, and the alphabetical maximum stage."""
    return conversation_metrics(messages, sides).select(
        "order_id",
        "first_courier_message",
        "first_customer_message",
        "num_messages_courier",
        "num_messages_customer",
        "conversation_started_at",
        "last_message_time",
        "max_order_stage",
    )


def counted_summary(
    messages: DataFrame, orders: DataFrame, sides: Sides = DEFAULT_SIDES, by: tuple[str, ...] = ()
) -> DataFrame:
    """The conversation summary with equal rows counted in ``copies`` instead of repeated.

    One row per conversation x opener side x orders row.  It comes from one pass over the
    messages and one equi-join of the conversations to the orders.
    """
    return summary_from_metrics(conversation_metrics(messages, sides, by), orders, by)


def conversation_summary(
    messages: DataFrame, orders: DataFrame, sides: Sides = DEFAULT_SIDES, by: tuple[str, ...] = ()
) -> DataFrame:
    """The eleven-column conversation summary, with the order's city.

    One row per conversation x flagged message x orders row of that order, as inner
    joins of the per-conversation facts, the opener rows and the orders feed give: a
    chat without an opener flag or without an order row disappears, and k flags with
    m order rows give k*m rows.  Use ``conversation_reconciliation`` to see which
    conversations that affects.

    ``by`` adds leading key columns (kept in the output) that split conversations, such
    as a drop month.  Reports take the smaller ``counted_summary``.
    """
    return repeat_copies(counted_summary(messages, orders, sides, by))


def first_message_gap(messages: DataFrame, sides: Sides = DEFAULT_SIDES) -> DataFrame:
    """Gap between the two sides' first messages, ignoring who exactly wrote them.

    Unlike the response delay, a second courier or an unknown app type does not
    count as a response here.
    """
    return conversation_metrics(messages, sides).select(
        "order_id",
        "first_courier_message",
        "first_customer_message",
        F.abs(F.col("first_courier_message") - F.col("first_customer_message")).alias(
            "first_message_gap_seconds"
        ),
    )


def unanswered_conversations(messages: DataFrame, sides: Sides = DEFAULT_SIDES) -> DataFrame:
    """Conversations in which at most one distinct (non-null) sender ever wrote."""
    return (
        conversation_metrics(messages, sides)
        .where(F.col("senders") <= 1)
        .select(
            "order_id",
            "messages",
            "sender_id",
            F.col("conversation_started_at").alias("first_message_at"),
            F.col("last_message_time").alias("last_message_at"),
        )
    )


def max_stage_vs_last_stage(messages: DataFrame, sides: Sides = DEFAULT_SIDES) -> DataFrame:
    """Conversations whose alphabetical maximum stage is not the stage of their last message."""
    return (
        conversation_metrics(messages, sides)
        .where(~F.col("max_order_stage").eqNullSafe(F.col("last_message_order_stage")))
        .select("order_id", "max_order_stage", "last_message_order_stage")
    )


# Reference SQL (DuckDB) for the metrics above, over the tables chat_messages and
# delivery_orders.  It states each rule the direct way, with row_number windows and
# joins, so the tests can compare it with the aggregate-based plans.
_CONVERSATIONS_SQL = """
keyed AS (SELECT * FROM timed WHERE orderId IS NOT NULL),
firsts AS (
  SELECT orderId, fromId AS f_from, t AS f_t FROM (
    SELECT orderId, fromId, t, row_number() OVER (
      PARTITION BY orderId ORDER BY t ASC NULLS FIRST, messageId, ingestedAt, fromId NULLS FIRST) AS rn
    FROM keyed) WHERE rn = 1),
lasts AS (
  SELECT orderId, orderStage AS last_stage FROM (
    SELECT orderId, orderStage, row_number() OVER (
      PARTITION BY orderId ORDER BY t DESC NULLS LAST, messageId DESC, ingestedAt) AS rn
    FROM keyed) WHERE rn = 1),
delays AS (
  SELECT f.orderId,
         min(CASE WHEN k.fromId <> f.f_from THEN k.t END) - max(f.f_t) AS delay
  FROM firsts f JOIN keyed k USING (orderId) GROUP BY f.orderId),
aggs AS (
  SELECT orderId,
         min(CASE WHEN senderAppType = 'Courier App' THEN t END) AS first_courier_message,
         min(CASE WHEN senderAppType = 'Customer iOS' THEN t END) AS first_customer_message,
         count(*) FILTER (WHERE senderAppType = 'Courier App') AS num_messages_courier,
         count(*) FILTER (WHERE senderAppType = 'Customer iOS') AS num_messages_customer,
         min(t) AS conversation_started_at,
         max(t) AS last_message_time,
         max(orderStage) AS max_order_stage,
         count(*) AS messages,
         count(DISTINCT fromId) AS senders,
         max(fromId) AS sender_id
  FROM keyed GROUP BY orderId),
metrics AS (
  SELECT a.*, d.delay AS first_responsetime_delay_seconds, l.last_stage AS last_message_order_stage
  FROM aggs a JOIN delays d USING (orderId) JOIN lasts l USING (orderId))
"""

_WITH = "WITH " + TIMED_MESSAGES_SQL + "," + _CONVERSATIONS_SQL

# Prefix for reference queries that read the per-conversation metrics as ``metrics``.
METRICS_WITH_SQL = _WITH

_SUMMARY_SELECT = """
SELECT m.orderId AS order_id, o.cityCode AS city_code, m.first_courier_message,
       m.first_customer_message, m.num_messages_courier, m.num_messages_customer,
       CASE WHEN s.senderAppType = 'Courier App' THEN 'courier' ELSE 'customer' END AS first_message_by,
       m.conversation_started_at, m.first_responsetime_delay_seconds, m.last_message_time,
       m.last_message_order_stage
FROM metrics m
JOIN delivery_orders o ON o.orderId = m.orderId
JOIN chat_messages s ON s.orderId = m.orderId AND s.chatStartedByMessage
"""

CONVERSATION_SUMMARY_SQL = _WITH + _SUMMARY_SELECT

# Prefix for reference queries that read the summary as ``summary``.
SUMMARY_WITH_SQL = _WITH + ", summary AS (" + _SUMMARY_SELECT + ")"

FIRST_MESSAGE_SENDERS_SQL = """
SELECT orderId,
       CASE WHEN senderAppType = 'Courier App' THEN 'courier' ELSE 'customer' END AS first_message_by
FROM chat_messages WHERE chatStartedByMessage
"""

MESSAGE_REPLY_DELAYS_SQL = _WITH + """
SELECT k.messageId, k.orderId,
       CASE WHEN k.fromId <> f.f_from THEN k.t - f.f_t END AS reply_delay_seconds
FROM keyed k JOIN firsts f USING (orderId)
"""

FIRST_RESPONSE_DELAYS_SQL = _WITH + """
SELECT orderId, first_responsetime_delay_seconds FROM metrics
"""

LAST_MESSAGE_ORDER_STAGE_SQL = _WITH + """
SELECT orderId, last_message_order_stage FROM metrics
"""

CONVERSATION_AGGREGATIONS_SQL = _WITH + """
SELECT orderId AS order_id, first_courier_message, first_customer_message, num_messages_courier,
       num_messages_customer, conversation_started_at, last_message_time, max_order_stage
FROM metrics
"""

FIRST_MESSAGE_GAP_SQL = _WITH + """
SELECT orderId AS order_id, first_courier_message, first_customer_message,
       abs(first_courier_message - first_customer_message) AS first_message_gap_seconds
FROM metrics
"""

UNANSWERED_CONVERSATIONS_SQL = _WITH + """
SELECT orderId AS order_id, messages, sender_id,
       conversation_started_at AS first_message_at, last_message_time AS last_message_at
FROM metrics WHERE senders <= 1
"""

MAX_STAGE_VS_LAST_STAGE_SQL = _WITH + """
SELECT orderId AS order_id, max_order_stage, last_message_order_stage
FROM metrics WHERE max_order_stage IS DISTINCT FROM last_message_order_stage
"""


def first_responder_times(messages: DataFrame, sides: Sides = DEFAULT_SIDES) -> DataFrame:
    """Per sender who gave a chat's first response: chats answered first, and the exact
    median and 90th-percentile time it took (nearest rank).

    Couriers' ids show how quickly each courier picks up a customer's chat, and
    customers' ids how quickly customers answer a courier.  Chats whose delay is
    unknown (an unreadable time) are left out.
    """
    from parley.operators.reports import nearest_rank_percentiles

    answered = conversation_metrics(messages, sides).where(
        F.col("first_responsetime_delay_seconds").isNotNull()
    )
    return nearest_rank_percentiles(
        answered, "responder_id", "first_responsetime_delay_seconds", (50, 90), "answered"
    )


FIRST_RESPONDER_TIMES_SQL = _WITH + """,
responders AS (
  SELECT orderId, responder_id FROM (
    SELECT f.orderId, k.fromId AS responder_id,
           row_number() OVER (PARTITION BY f.orderId
                              ORDER BY k.t, k.messageId, k.ingestedAt, k.fromId) AS rn
    FROM firsts f JOIN keyed k ON k.orderId = f.orderId AND k.fromId <> f.f_from)
  WHERE rn = 1),
answered AS (
  SELECT r.responder_id, m.first_responsetime_delay_seconds AS d
  FROM metrics m JOIN responders r USING (orderId)
  WHERE m.first_responsetime_delay_seconds IS NOT NULL),
ranked AS (
  SELECT responder_id, d, row_number() OVER (PARTITION BY responder_id ORDER BY d) AS rn,
         count(*) OVER (PARTITION BY responder_id) AS n
  FROM answered)
SELECT responder_id, max(n) AS answered,
       min(d) FILTER (WHERE rn >= (n * 50 + 99) // 100) AS p50_seconds,
       min(d) FILTER (WHERE rn >= (n * 90 + 99) // 100) AS p90_seconds
FROM ranked GROUP BY responder_id
"""

"""How well chats are served: answers in time, courier replies, talk after delivery, and late corrections.

Hot conversations are aggregated before they are shuffled, cut into spans of time, or left to
adaptive execution, which splits a skewed join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.config import COURIER_ID, CUSTOMER_ID, FROM_ID, INGESTED_AT, MESSAGE_ID, ORDER_ID, ORDER_STAGE, SENT_SECONDS
from parley.functions.times import TIMED_MESSAGES_SQL, month_label
from parley.operators.conversations import (
    SUMMARY_WITH_SQL,
    keyed_messages,
    merge_rollups,
    metrics_from_rollup,
    sender_rollup,
)
from parley.operators.reports import DELAY
from parley.operators.sequence import span_of, with_previous

SLA_SECONDS = 300
DELIVERED = "DELIVERED"

#: Summary values that later messages can change.
CORRECTABLE = (
    "first_courier_message", "first_customer_message", "num_messages_courier", "num_messages_customer",
    "conversation_started_at", DELAY, "last_message_time", "last_message_order_stage",
)


def answered_within_sla_by_city_hour(summary: DataFrame, sla_seconds: int = SLA_SECONDS) -> DataFrame:
    """Share of conversations first answered within ``sla_seconds``, per city and UTC hour of their start.

    Each (city, conversation) counts once, however often the summary repeats it.  Without a
    delay a conversation counts as not answered in time.
    """
    chats = summary.select("city_code", "order_id", "conversation_started_at", DELAY).distinct()
    hour = F.pmod(F.floor(F.col("conversation_started_at") / 3600), F.lit(24)).cast("int")
    counted = chats.groupBy("city_code", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("conversations"), F.count_if(F.col(DELAY) <= sla_seconds).alias("answered_within_sla")
    )
    return counted.withColumn("sla_share", F.col("answered_within_sla") / F.col("conversations"))


def messages_after_delivery(messages: DataFrame, stage: str = DELIVERED) -> DataFrame:
    """``order_id, delivered_at, message_id, after_seconds`` of the messages sent later than their chat's first one with ``stage``.

    Each hour of a chat learns that time from the chat's other hours, so the messages of a chat never meet in one task.
    """
    t = F.col(SENT_SECONDS)
    timed = keyed_messages(messages).where(t.isNotNull()).withColumn("span", span_of(t))
    hours = timed.groupBy(ORDER_ID, "span").agg(F.min(F.when(F.col(ORDER_STAGE) == stage, t)).alias("first"))
    delivered_at = F.min("first").over(Window.partitionBy(ORDER_ID))
    delivered = hours.select(ORDER_ID, "span", delivered_at.alias("delivered_at")).where(F.col("delivered_at").isNotNull())
    return (
        timed.select(ORDER_ID, "span", MESSAGE_ID, SENT_SECONDS)
        .join(delivered, [ORDER_ID, "span"])
        .select(F.col(ORDER_ID).alias("order_id"), "delivered_at", F.col(MESSAGE_ID).alias("message_id"), (t - F.col("delivered_at")).alias("after_seconds"))
        .where(F.col("after_seconds") > 0)
    )


def chats_after_delivery(messages: DataFrame, stage: str = DELIVERED) -> DataFrame:
    """Conversations that went on after their first message with the delivered stage: how many
    messages followed, and after how many seconds the first and the last.

    Messages without a readable time are left out.  Those in the same second are not later.
    """
    return messages_after_delivery(messages, stage).groupBy("order_id", "delivered_at").agg(
        F.count_distinct("message_id").alias("messages_after"),
        F.min("after_seconds").alias("first_after_seconds"),
        F.max("after_seconds").alias("last_after_seconds"),
    )


def courier_reply_times(messages: DataFrame) -> DataFrame:
    """Per courier: waits for a reply anywhere in a chat, those that ended, and their exact
    median and 90th percentile.

    A wait starts when the customer takes the turn and ends when a courier does.  It belongs to
    the courier of its starting message.  Only first arrivals count, with a readable time and
    sent by exactly one of the message's two parties.
    """
    customer, courier = (F.coalesce(F.col(FROM_ID) == F.col(c), F.lit(False)) for c in (CUSTOMER_ID, COURIER_ID))
    spoken = keyed_messages(messages).where(F.col(SENT_SECONDS).isNotNull() & (customer != courier))
    arrival = F.struct(
        F.col(INGESTED_AT).isNull(), INGESTED_AT, F.col(SENT_SECONDS).alias("t"), ORDER_ID, COURIER_ID, customer.alias("asks")
    )
    arrived = spoken.groupBy(MESSAGE_ID).agg(F.min(arrival).alias("row")).select(
        MESSAGE_ID, *(F.col(f"row.{c}") for c in (ORDER_ID, COURIER_ID, "t", "asks"))
    )
    order = ["t", MESSAGE_ID]
    turns = with_previous(arrived, ORDER_ID, order, ["asks"]).where(~F.col("asks").eqNullSafe(F.col("_prev.asks"))).drop("_prev")
    # Turns alternate, so a courier's turn ends the wait that the turn before it started.
    paired = with_previous(turns, ORDER_ID, order, ["t", COURIER_ID]).where(F.col("asks") | F.col("_prev").isNotNull())
    waits = paired.select(
        F.when(F.col("asks"), F.col(COURIER_ID)).otherwise(F.col(f"_prev.{COURIER_ID}")).alias("courier_id"),
        F.when(~F.col("asks"), F.col("t") - F.col("_prev.t")).alias("seconds"),
    )
    counted = waits.groupBy("courier_id", "seconds").agg(F.count(F.lit(1)).alias("rows"), F.count("seconds").alias("ended"))
    each = Window.partitionBy("courier_id")
    ranked = counted.withColumn("up_to", F.sum("ended").over(each.orderBy("seconds"))).withColumn("all", F.sum("ended").over(each))

    def percentile(p: int):
        return F.min(F.when(F.col("up_to") >= F.ceil(F.col("all") * p / 100), F.col("seconds"))).alias(f"p{p}_seconds")

    return ranked.groupBy("courier_id").agg(
        F.sum(F.col("rows") - F.col("ended")).alias("waits"), F.sum("ended").alias("answered"), percentile(50), percentile(90)
    )


def published_summary_corrections(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """Values in the summaries of single monthly drops that differ once the messages of all drops are known.

    One row per drop, conversation and column, with both values as text.
    """
    rollup = sender_rollup(messages.withColumn("drop_month", month_label(INGESTED_AT)), by=("drop_month",))
    now = metrics_from_rollup(merge_rollups(rollup)).select("order_id", *(F.col(c).alias(f"now_{c}") for c in CORRECTABLE))
    published = (
        metrics_from_rollup(rollup, ("drop_month",))
        .where((F.col("flags") > 0) & F.col("drop_month").isNotNull())
        .join(orders.select(F.col(ORDER_ID).alias("order_id")), "order_id", "left_semi")
    )
    values = F.array(
        *(
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("published"), F.col(f"now_{c}").cast("string").alias("corrected"))
            for c in CORRECTABLE
        )
    )
    return published.join(now, "order_id").select("drop_month", "order_id", F.inline(values)).where(~F.col("published").eqNullSafe(F.col("corrected")))


ANSWERED_WITHIN_SLA_BY_CITY_HOUR_SQL = SUMMARY_WITH_SQL + """
SELECT city_code, CAST((conversation_started_at // 3600) % 24 AS INT) AS hour, count(*) AS conversations,
       count(*) FILTER (WHERE delay <= 300) AS answered_within_sla,
       count(*) FILTER (WHERE delay <= 300) / count(*) AS sla_share
FROM (SELECT DISTINCT city_code, order_id, conversation_started_at, first_responsetime_delay_seconds AS delay FROM summary)
GROUP BY ALL
"""

CHATS_AFTER_DELIVERY_SQL = "WITH " + TIMED_MESSAGES_SQL + """,
d AS (SELECT orderId, min(t) AS d FROM timed WHERE orderStage = 'DELIVERED' AND t IS NOT NULL GROUP BY orderId)
SELECT orderId AS order_id, d AS delivered_at, count(DISTINCT messageId) AS messages_after,
       min(t - d) AS first_after_seconds, max(t - d) AS last_after_seconds
FROM timed JOIN d USING (orderId) WHERE t > d GROUP BY ALL
"""

COURIER_REPLY_TIMES_SQL = "WITH " + TIMED_MESSAGES_SQL + """,
spoken AS (
  SELECT *, coalesce(fromId = customerId, false) AS asks FROM timed
  WHERE orderId IS NOT NULL AND t IS NOT NULL AND coalesce(fromId = customerId, false) <> coalesce(fromId = courierId, false)),
arrived AS (
  SELECT * FROM spoken
  QUALIFY row_number() OVER (PARTITION BY messageId ORDER BY ingestedAt NULLS LAST, t, orderId, courierId NULLS FIRST) = 1),
turns AS (
  SELECT *, lag(asks) OVER chat AS before,
         min(CASE WHEN NOT asks THEN t END) OVER (chat ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS reply_at
  FROM arrived WINDOW chat AS (PARTITION BY orderId ORDER BY t, messageId)),
waits AS (SELECT courierId AS courier_id, reply_at - t AS w FROM turns WHERE asks AND (before IS NULL OR NOT before))
SELECT courier_id, count(*) AS waits, count(w) AS answered,
       quantile_disc(w, 0.5) AS p50_seconds, quantile_disc(w, 0.9) AS p90_seconds
FROM waits GROUP BY courier_id
"""

"""Reports over the conversation summary and the message log.

A summary may repeat equal rows or count them (``counted_summary``); reports give the same
either way.  Every report is a grouped aggregate, so Spark combines partial results on the map
side before the shuffle and a hot key (one city, one sandbox order) costs no more
than a cold one.  Exact percentiles avoid collecting a group's values: they count
rows per (group, value) and take a running sum over those counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.config import (
    COURIER_ID,
    CUSTOMER_ID,
    DEFAULT_SIDES,
    FROM_ID,
    ORDER_ID,
    SENT_SECONDS,
    TO_ID,
    Sides,
)
from parley.functions.sides import side_label
from parley.functions.times import TIMED_MESSAGES_SQL, utc_date, utc_month, utc_year
from parley.operators.conversations import COPIES, SUMMARY_WITH_SQL, keyed_messages, row_count, with_sent_seconds

DELAY = "first_responsetime_delay_seconds"


def city_month_chat_report(summary: DataFrame) -> DataFrame:
    """Per city and UTC month of the conversation start: volume, answered share inputs,
    courier-opened chats, mean first response and message count.

    City codes are taken verbatim; a NULL city or start forms its own group.
    """
    start, delay = F.col("conversation_started_at"), F.col(DELAY)
    copies = F.col(COPIES) if COPIES in summary.columns else F.lit(1)
    return summary.groupBy(
        F.col("city_code"), utc_year(start).alias("year"), utc_month(start).alias("month")
    ).agg(
        row_count(summary).alias("conversations"),
        row_count(summary, delay.isNotNull()).alias("answered"),
        row_count(summary, F.col("first_message_by") == F.lit("courier")).alias("courier_opened"),
        F.try_divide(F.sum(delay * copies), row_count(summary, delay.isNotNull())).alias("avg_first_response_seconds"),
        F.sum((F.col("num_messages_courier") + F.col("num_messages_customer")) * copies).alias("messages"),
    )


def nearest_rank_percentiles(
    df: DataFrame, group: str, value: str, percents: tuple[int, ...], count_name: str
) -> DataFrame:
    """Exact nearest-rank percentiles of ``value`` per ``group``.

    The p-th percentile is the smallest value v such that at least ceil(p * n) rows
    have a value <= v.  Rows are first counted per (group, value) -- a map-side
    combinable aggregate -- and a running sum over the sorted distinct values then
    finds each rank, so no group's values are ever held in memory at once.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(row_count(df).alias("_n"))
    by_value = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.withColumn("_cum", F.sum("_n").over(by_value)).withColumn(
        "_total", F.sum("_n").over(Window.partitionBy(group))
    )
    aggs = [F.max("_total").alias(count_name)]
    for p in percents:
        threshold = F.expr(f"(_total * {p} + 99) div 100")
        aggs.append(F.min(F.when(F.col("_cum") >= threshold, F.col(value))).alias(f"p{p}_seconds"))
    return ranked.groupBy(group).agg(*aggs)


def response_delay_percentiles_by_city(summary: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of the first-response delay per city (answered rows only)."""
    return nearest_rank_percentiles(summary, "city_code", DELAY, (50, 90), "answered")


def last_stage_distribution(summary: DataFrame) -> DataFrame:
    """Summary rows per (city, stage at the last message), both verbatim, NULL included."""
    return summary.groupBy("city_code", "last_message_order_stage").agg(row_count(summary).alias("conversations"))


def delay_bucket(delay: Column) -> Column:
    return (
        F.when(delay.isNull(), F.lit("unanswered"))
        .when(delay < 60, F.lit("0-59s"))
        .when(delay < 300, F.lit("60-299s"))
        .when(delay < 900, F.lit("300-899s"))
        .when(delay < 3600, F.lit("900-3599s"))
        .otherwise(F.lit("3600s+"))
    )


def reply_delay_histogram(summary: DataFrame) -> DataFrame:
    """Summary rows per (opener side, first-response delay bucket)."""
    return summary.groupBy(
        F.col("first_message_by"), delay_bucket(F.col(DELAY)).alias("bucket")
    ).agg(row_count(summary).alias("conversations"))


def slowest_first_responses_per_city(summary: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` slowest-answered conversations of each city, rank 1 being the slowest.

    Ties in delay go to the smaller order id.  ``row_number() <= top`` lets Spark
    keep only the top rows of each city on the map side before the shuffle.
    """
    triples = (
        summary.where(F.col("city_code").isNotNull() & F.col(DELAY).isNotNull())
        .select("city_code", "order_id", DELAY)
        .distinct()
    )
    w = Window.partitionBy("city_code").orderBy(F.col(DELAY).desc(), F.col("order_id").asc())
    return (
        triples.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("city_code", "rank", "order_id", DELAY)
    )


def conversation_length_distribution(messages: DataFrame) -> DataFrame:
    """How many conversations have each length (rows, repeats included)."""
    lengths = keyed_messages(messages).groupBy(ORDER_ID).agg(F.count(F.lit(1)).alias("messages"))
    return lengths.groupBy("messages").agg(F.count(F.lit(1)).alias("conversations"))


def monthly_message_volume(messages: DataFrame, sides: Sides = DEFAULT_SIDES) -> DataFrame:
    """Messages per UTC send month and side; unreadable times form the NULL month."""
    t = F.col(SENT_SECONDS)
    return with_sent_seconds(messages).groupBy(
        utc_year(t).alias("year"), utc_month(t).alias("month"), side_label(sides).alias("side")
    ).agg(F.count(F.lit(1)).alias("messages"))


def hourly_chat_load(messages: DataFrame, sides: Sides = DEFAULT_SIDES) -> DataFrame:
    """Messages per UTC ISO weekday (1 = Monday) and hour, per side, for staffing."""
    t = F.col(SENT_SECONDS)
    return (
        with_sent_seconds(messages)
        .where(t.isNotNull())
        .groupBy(
            (F.weekday(utc_date(t)) + 1).alias("weekday"),
            F.floor(F.pmod(t, F.lit(86400)) / 3600).cast("int").alias("hour"),
            side_label(sides).alias("side"),
        )
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def courier_chat_load(messages: DataFrame) -> DataFrame:
    """Per courier: conversations taken part in, messages sent and messages received.

    One scan: each row is fanned out to the courier it is assigned to, its sender and
    its recipient, and a single grouped aggregate counts all three roles.
    """
    def role(person: str, order: Column, assigned: int, sent: int, received: int) -> Column:
        return F.struct(
            F.col(person).alias("id"),
            order.alias("order"),
            F.lit(assigned).alias("assigned"),
            F.lit(sent).alias("sent"),
            F.lit(received).alias("received"),
        )

    no_order = F.lit(None).cast("long")
    roles = F.explode(
        F.array(
            role(COURIER_ID, F.col(ORDER_ID), 1, 0, 0),
            role(FROM_ID, no_order, 0, 1, 0),
            role(TO_ID, no_order, 0, 0, 1),
        )
    ).alias("r")
    return (
        messages.select(roles)
        .groupBy(F.col("r.id").alias("courier_id"))
        .agg(
            F.max("r.assigned").alias("_assigned"),
            F.count_distinct("r.order").alias("conversations"),
            F.sum("r.sent").cast("long").alias("messages_sent"),
            F.sum("r.received").cast("long").alias("messages_received"),
        )
        .where(F.col("_assigned") == 1)
        .drop("_assigned")
    )


def customer_chat_activity(messages: DataFrame) -> DataFrame:
    """Per customer: conversations, messages they wrote and the time span of their chats."""
    t = F.col(SENT_SECONDS)
    return (
        with_sent_seconds(messages)
        .groupBy(F.col(CUSTOMER_ID).alias("customer_id"))
        .agg(
            F.count_distinct(ORDER_ID).alias("conversations"),
            F.count_if(F.col(FROM_ID) == F.col(CUSTOMER_ID)).alias("messages_sent"),
            F.min(t).alias("first_message_at"),
            F.max(t).alias("last_message_at"),
        )
    )


# Reference SQL (DuckDB) for the reports above.
CITY_MONTH_CHAT_REPORT_SQL = SUMMARY_WITH_SQL + """
SELECT city_code,
       CAST(year(make_timestamp(conversation_started_at * 1000000)) AS INT) AS year,
       CAST(month(make_timestamp(conversation_started_at * 1000000)) AS INT) AS month,
       count(*) AS conversations,
       count(first_responsetime_delay_seconds) AS answered,
       count(*) FILTER (WHERE first_message_by = 'courier') AS courier_opened,
       avg(first_responsetime_delay_seconds) AS avg_first_response_seconds,
       CAST(sum(num_messages_courier + num_messages_customer) AS BIGINT) AS messages
FROM summary GROUP BY ALL
"""

RESPONSE_DELAY_PERCENTILES_BY_CITY_SQL = SUMMARY_WITH_SQL + """
, ranked AS (
  SELECT city_code, first_responsetime_delay_seconds AS d,
         row_number() OVER (PARTITION BY city_code ORDER BY first_responsetime_delay_seconds) AS rn,
         count(*) OVER (PARTITION BY city_code) AS n
  FROM summary WHERE first_responsetime_delay_seconds IS NOT NULL)
SELECT city_code, max(n) AS answered,
       min(d) FILTER (WHERE rn >= (n * 50 + 99) // 100) AS p50_seconds,
       min(d) FILTER (WHERE rn >= (n * 90 + 99) // 100) AS p90_seconds
FROM ranked GROUP BY city_code
"""

LAST_STAGE_DISTRIBUTION_SQL = SUMMARY_WITH_SQL + """
SELECT city_code, last_message_order_stage, count(*) AS conversations FROM summary GROUP BY ALL
"""

REPLY_DELAY_HISTOGRAM_SQL = SUMMARY_WITH_SQL + """
SELECT first_message_by,
       CASE WHEN first_responsetime_delay_seconds IS NULL THEN 'unanswered'
            WHEN first_responsetime_delay_seconds < 60 THEN '0-59s'
            WHEN first_responsetime_delay_seconds < 300 THEN '60-299s'
            WHEN first_responsetime_delay_seconds < 900 THEN '300-899s'
            WHEN first_responsetime_delay_seconds < 3600 THEN '900-3599s'
            ELSE '3600s+' END AS bucket,
       count(*) AS conversations
FROM summary GROUP BY ALL
"""

SLOWEST_FIRST_RESPONSES_PER_CITY_SQL = SUMMARY_WITH_SQL + """
, triples AS (
  SELECT DISTINCT city_code, order_id, first_responsetime_delay_seconds FROM summary
  WHERE city_code IS NOT NULL AND first_responsetime_delay_seconds IS NOT NULL)
SELECT city_code, CAST(rank AS INT) AS rank, order_id, first_responsetime_delay_seconds FROM (
  SELECT *, row_number() OVER (PARTITION BY city_code
                               ORDER BY first_responsetime_delay_seconds DESC, order_id) AS rank
  FROM triples) WHERE rank <= 10
"""

CONVERSATION_LENGTH_DISTRIBUTION_SQL = """
SELECT messages, count(*) AS conversations FROM (
  SELECT orderId, count(*) AS messages FROM chat_messages WHERE orderId IS NOT NULL GROUP BY orderId)
GROUP BY messages
"""

_SIDE_SQL = (
    "CASE WHEN senderAppType = 'Courier App' THEN 'courier' "
    "WHEN senderAppType = 'Customer iOS' THEN 'customer' ELSE 'other' END"
)

MONTHLY_MESSAGE_VOLUME_SQL = "WITH " + TIMED_MESSAGES_SQL + f"""
SELECT CAST(year(make_timestamp(t * 1000000)) AS INT) AS year,
       CAST(month(make_timestamp(t * 1000000)) AS INT) AS month,
       {_SIDE_SQL} AS side, count(*) AS messages
FROM timed GROUP BY ALL
"""

HOURLY_CHAT_LOAD_SQL = "WITH " + TIMED_MESSAGES_SQL + f"""
SELECT CAST(isodow(make_timestamp(t * 1000000)) AS INT) AS weekday,
       CAST(hour(make_timestamp(t * 1000000)) AS INT) AS hour,
       {_SIDE_SQL} AS side, count(*) AS messages
FROM timed WHERE t IS NOT NULL GROUP BY ALL
"""

COURIER_CHAT_LOAD_SQL = """
WITH couriers AS (
  SELECT courierId, count(DISTINCT orderId) AS conversations FROM chat_messages GROUP BY courierId),
sent AS (SELECT fromId, count(*) AS n FROM chat_messages GROUP BY fromId),
received AS (SELECT toId, count(*) AS n FROM chat_messages GROUP BY toId)
SELECT c.courierId AS courier_id, c.conversations,
       coalesce(s.n, 0) AS messages_sent, coalesce(r.n, 0) AS messages_received
FROM couriers c LEFT JOIN sent s ON s.fromId = c.courierId LEFT JOIN received r ON r.toId = c.courierId
"""

CUSTOMER_CHAT_ACTIVITY_SQL = "WITH " + TIMED_MESSAGES_SQL + """
SELECT customerId AS customer_id, count(DISTINCT orderId) AS conversations,
       count(*) FILTER (WHERE fromId = customerId) AS messages_sent,
       min(t) AS first_message_at, max(t) AS last_message_at
FROM timed GROUP BY customerId
"""


# Silence after which the next message of a chat starts a new session.
SESSION_GAP_SECONDS = 6 * 3600


def conversation_sessions(messages: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per conversation: messages with a readable time, sessions split at silences longer
    than ``gap_seconds``, and the longest silence (NULL for a single message).

    Each message's predecessor comes from ``with_previous``, which cuts a hot
    conversation into spans of time.
    """
    from parley.config import MESSAGE_ID
    from parley.operators.sequence import with_previous

    timed = keyed_messages(messages).where(F.col(SENT_SECONDS).isNotNull()).select(
        ORDER_ID, MESSAGE_ID, F.col(SENT_SECONDS).alias("t")
    )
    gaps = with_previous(timed, ORDER_ID, ["t", MESSAGE_ID], ["t"]).withColumn(
        "_gap", F.col("t") - F.col("_prev.t")
    )
    return gaps.groupBy(F.col(ORDER_ID).alias("order_id")).agg(
        F.count(F.lit(1)).alias("messages"),
        (F.count_if(F.col("_gap") > gap_seconds) + 1).alias("sessions"),
        F.max("_gap").alias("longest_gap_seconds"),
    )


CONVERSATION_SESSIONS_SQL = "WITH " + TIMED_MESSAGES_SQL + """,
gaps AS (
  SELECT orderId, t - lag(t) OVER (PARTITION BY orderId ORDER BY t, messageId) AS gap
  FROM timed WHERE orderId IS NOT NULL AND t IS NOT NULL)
SELECT orderId AS order_id, count(*) AS messages, count(*) FILTER (WHERE gap > 21600) + 1 AS sessions,
       max(gap) AS longest_gap_seconds
FROM gaps GROUP BY orderId
"""


def stage_at_first_message_distribution(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """Conversations per (city, order stage of the chat's first message): do chats start
    at pickup or during delivery?

    The first message is the earliest by time (unreadable first), then id, first
    arrival and sender; its stage is kept verbatim.  Each conversation counts once
    per orders-feed row of its order, so orderless chats are left out.
    """
    from parley.config import CITY_CODE, FROM_ID, ORDER_STAGE
    from parley.operators.conversations import _order_key

    t = F.col(SENT_SECONDS)
    first_row = F.struct(
        _order_key(t).alias("key"), F.col(FROM_ID).alias("from_id"), F.col(ORDER_STAGE).alias("stage")
    )
    first = keyed_messages(messages).groupBy(ORDER_ID).agg(
        F.min(first_row).getField("stage").alias("first_message_order_stage")
    )
    return (
        first.join(orders.select(ORDER_ID, CITY_CODE), ORDER_ID)
        .groupBy(F.col(CITY_CODE).alias("city_code"), "first_message_order_stage")
        .agg(F.count(F.lit(1)).alias("conversations"))
    )


STAGE_AT_FIRST_MESSAGE_DISTRIBUTION_SQL = "WITH " + TIMED_MESSAGES_SQL + """,
firsts AS (
  SELECT orderId, orderStage AS first_message_order_stage FROM (
    SELECT orderId, orderStage, row_number() OVER (
      PARTITION BY orderId ORDER BY t ASC NULLS FIRST, messageId, ingestedAt, fromId NULLS FIRST,
                                    orderStage NULLS FIRST) AS rn
    FROM timed WHERE orderId IS NOT NULL) WHERE rn = 1)
SELECT o.cityCode AS city_code, f.first_message_order_stage, count(*) AS conversations
FROM firsts f JOIN delivery_orders o USING (orderId)
GROUP BY ALL
"""

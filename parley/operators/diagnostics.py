"""Diagnostics that explain dirty input: missing keys, repeated rows, odd flags and times.

These are the questions a data team asks when the count gate fails or a metric
looks wrong.  All are grouped aggregates or anti-joins on pre-aggregated keys, so
the large message log is reduced on the map side before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.config import (
    APP_TYPE,
    CITY_CODE,
    COURIER_ID,
    DEFAULT_SIDES,
    FROM_ID,
    INGESTED_AT,
    MESSAGE_COLUMNS,
    MESSAGE_ID,
    MONTH,
    OPENER_FLAG,
    ORDER_ID,
    SENT_SECONDS,
    SENT_TIME,
    YEAR,
    Sides,
)
from parley.functions.sides import is_courier, opener_label
from parley.functions.times import TIMED_MESSAGES_SQL, month_label, utc_month, utc_year
from parley.operators.conversations import keyed_messages, with_sent_seconds


def orders_without_messages(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders of the orders feed that never had a chat, with their number of feed rows."""
    chatted = messages.select(ORDER_ID).where(F.col(ORDER_ID).isNotNull()).distinct()
    return (
        orders.groupBy(F.col(ORDER_ID))
        .agg(F.count(F.lit(1)).alias("order_rows"))
        .join(chatted, ORDER_ID, "left_anti")
        .withColumnRenamed(ORDER_ID, "order_id")
    )


def messages_without_order(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """Conversations whose order is missing from the orders feed (the summary drops them)."""
    known = orders.select(ORDER_ID).distinct()
    return (
        keyed_messages(messages)
        .groupBy(ORDER_ID)
        .agg(F.count(F.lit(1)).alias("messages"))
        .join(known, ORDER_ID, "left_anti")
        .withColumnRenamed(ORDER_ID, "order_id")
    )


def duplicate_order_rows(orders: DataFrame) -> DataFrame:
    """Orders with two or more feed rows and how many distinct (exact) cities they claim."""
    return (
        orders.groupBy(F.col(ORDER_ID).alias("order_id"))
        .agg(
            F.count(F.lit(1)).alias("order_rows"),
            F.count_distinct(CITY_CODE).alias("distinct_cities"),
        )
        .where(F.col("order_rows") >= 2)
        .withColumn("conflicting", F.col("distinct_cities") > 1)
    )


def opener_flag_conflicts(messages: DataFrame) -> DataFrame:
    """Conversations whose opener flag is missing, repeated or not on the earliest message.

    ``flags`` counts distinct flagged message ids; the earliest message is the first
    readable time, then the smallest id; it counts as flagged when any row of that
    message id in the conversation carries the flag.
    """
    keyed = keyed_messages(messages)
    t = F.col(SENT_SECONDS)
    flagged = F.coalesce(F.col(OPENER_FLAG), F.lit(False))
    per_message = keyed.groupBy(ORDER_ID, MESSAGE_ID).agg(
        F.max(flagged).alias("flagged"),
        F.min(t).alias("t"),
    )
    return (
        per_message.groupBy(F.col(ORDER_ID).alias("order_id"))
        .agg(
            F.count_if(F.col("flagged")).alias("flags"),
            F.min(
                F.when(
                    F.col("t").isNotNull(),
                    F.struct(F.col("t"), F.col(MESSAGE_ID).alias("id"), F.col("flagged")),
                )
            ).alias("first"),
        )
        .select(
            "order_id",
            "flags",
            F.col("first.id").alias("first_message_id"),
            F.col("first.flagged").alias("first_is_flagged"),
        )
        .where((F.col("flags") != 1) | ~F.coalesce(F.col("first_is_flagged"), F.lit(False)))
    )


def courier_handoff_conversations(messages: DataFrame, sides: Sides = DEFAULT_SIDES) -> DataFrame:
    """Conversations whose assigned courier changed, with how many couriers actually wrote."""
    return (
        keyed_messages(messages)
        .groupBy(F.col(ORDER_ID).alias("order_id"))
        .agg(
            F.count_distinct(COURIER_ID).alias("couriers"),
            F.count_distinct(F.when(is_courier(sides), F.col(FROM_ID))).alias("courier_senders"),
        )
        .where(F.col("couriers") >= 2)
    )


def split_conversations_across_drops(messages: DataFrame) -> DataFrame:
    """Conversations whose rows arrived in two or more monthly drops (months of ``ingestedAt``)."""
    drop = month_label(INGESTED_AT)
    return (
        keyed_messages(messages)
        .groupBy(F.col(ORDER_ID).alias("order_id"))
        .agg(
            F.count_distinct(drop).alias("drops"),
            F.min(drop).alias("first_drop"),
            F.max(drop).alias("last_drop"),
        )
        .where(F.col("drops") >= 2)
    )


def late_arrivals_report(messages: DataFrame) -> DataFrame:
    """Messages per drop month by calendar months between sending and arrival (1 = on time)."""
    t = F.col(SENT_SECONDS)
    ingested = F.col(INGESTED_AT)
    lateness = (F.year(ingested) * 12 + F.month(ingested)) - (utc_year(t) * 12 + utc_month(t))
    return (
        with_sent_seconds(messages)
        .groupBy(month_label(ingested).alias("drop_month"), lateness.cast("int").alias("lateness_months"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def invalid_message_times(messages: DataFrame) -> DataFrame:
    """Messages whose send time is missing ('missing') or not a readable instant ('unreadable')."""
    return (
        with_sent_seconds(messages)
        .where(F.col(SENT_SECONDS).isNull())
        .select(
            MESSAGE_ID,
            ORDER_ID,
            SENT_TIME,
            F.when(F.col(SENT_TIME).isNull(), F.lit("missing"))
            .otherwise(F.lit("unreadable"))
            .alias("reason"),
        )
    )


def app_type_profile(messages: DataFrame, sides: Sides = DEFAULT_SIDES) -> DataFrame:
    """Each distinct sender app type, its volume, the side it counts for and its opener label."""
    counted_as = (
        F.when(F.col(APP_TYPE).isin(*sides.courier), F.lit("courier"))
        .when(F.col(APP_TYPE).isin(*sides.customer), F.lit("customer"))
        .otherwise(F.lit("none"))
    )
    return (
        messages.groupBy(F.col(APP_TYPE))
        .agg(F.count(F.lit(1)).alias("messages"))
        .select(
            F.col(APP_TYPE).alias("sender_app_type"),
            "messages",
            counted_as.alias("counted_as"),
            opener_label(sides).alias("opener_label"),
        )
    )


def column_null_profile(messages: DataFrame, columns: tuple[str, ...] = MESSAGE_COLUMNS) -> DataFrame:
    """NULL count of every column in one scan, unpivoted to one row per column."""
    counts = messages.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_nulls_{i}") for i, c in enumerate(columns)],
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"_nulls_{i}").alias("nulls"))
                for i, c in enumerate(columns)
            ]
        )
    ).alias("c")
    return counts.select(F.col("_rows").alias("rows"), stacked).select(
        "c.column_name", "rows", "c.nulls"
    )


def conversation_reconciliation(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """Per conversation: flags x order rows = summary rows, and why it was dropped or multiplied.

    The sum of ``summary_rows`` equals the summary's row count, which is what the
    count gate compares against the number of conversations.
    """
    flags = keyed_messages(messages).groupBy(ORDER_ID).agg(
        F.count_if(F.coalesce(F.col(OPENER_FLAG), F.lit(False))).alias("flags")
    )
    order_rows = orders.groupBy(ORDER_ID).agg(F.count(F.lit(1)).alias("order_rows"))
    joined = flags.join(order_rows, ORDER_ID, "left").select(
        F.col(ORDER_ID).alias("order_id"),
        "flags",
        F.coalesce(F.col("order_rows"), F.lit(0)).alias("order_rows"),
    )
    summary_rows = F.col("flags") * F.col("order_rows")
    status = (
        F.when(F.col("flags") == 0, F.lit("no_flag"))
        .when(F.col("order_rows") == 0, F.lit("no_order"))
        .when(summary_rows > 1, F.lit("multiplied"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "order_id", "flags", "order_rows", summary_rows.alias("summary_rows"), status.alias("status")
    )


# Candidate partition keys of the enriched message store, by name.
PARTITION_CANDIDATES = {
    "year,month": (YEAR, MONTH),
    "senderAppType": (APP_TYPE,),
    "orderStage": ("orderStage",),
    "orderId": (ORDER_ID,),
}


def partition_key_profile(
    enriched: DataFrame, candidates: dict[str, tuple[str, ...]] = PARTITION_CANDIDATES
) -> DataFrame:
    """How evenly each candidate partition key spreads the rows: groups, min/max group size, skew.

    All candidates are counted in one pass with GROUPING SETS; ``grouping_id`` tells
    the candidates apart, so a NULL key value still forms its own group.
    """
    names = list(candidates)
    all_cols = sorted({c for cols in candidates.values() for c in cols})
    groups = enriched.groupingSets(
        [[F.col(c) for c in candidates[n]] for n in names], *[F.col(c) for c in all_cols]
    ).agg(F.grouping_id(*[F.col(c) for c in all_cols]).alias("gid"), F.count(F.lit(1)).alias("n"))

    # grouping_id sets bit (len-1-i) for each column i that is NOT in the set.
    def gid_of(cols):
        return sum(1 << (len(all_cols) - 1 - i) for i, c in enumerate(all_cols) if c not in cols)

    label = F.lit(None).cast("string")
    for n in names:
        label = F.when(F.col("gid") == gid_of(candidates[n]), F.lit(n)).otherwise(label)
    return (
        groups.groupBy(label.alias("candidate"))
        .agg(
            F.count(F.lit(1)).alias("groups"),
            F.min("n").alias("min_rows"),
            F.max("n").alias("max_rows"),
            F.sum("n").alias("_rows"),
        )
        .select(
            "candidate",
            "groups",
            "min_rows",
            "max_rows",
            (F.col("max_rows") / (F.col("_rows") / F.col("groups"))).alias("skew"),
        )
    )


# Reference SQL (DuckDB) for the diagnostics above.
ORDERS_WITHOUT_MESSAGES_SQL = """
SELECT orderId AS order_id, count(*) AS order_rows FROM delivery_orders
WHERE orderId NOT IN (SELECT orderId FROM chat_messages WHERE orderId IS NOT NULL)
GROUP BY orderId
"""

MESSAGES_WITHOUT_ORDER_SQL = """
SELECT orderId AS order_id, count(*) AS messages FROM chat_messages
WHERE orderId IS NOT NULL AND orderId NOT IN (SELECT orderId FROM delivery_orders)
GROUP BY orderId
"""

DUPLICATE_ORDER_ROWS_SQL = """
SELECT orderId AS order_id, count(*) AS order_rows, count(DISTINCT cityCode) AS distinct_cities,
       count(DISTINCT cityCode) > 1 AS conflicting
FROM delivery_orders GROUP BY orderId HAVING count(*) >= 2
"""

OPENER_FLAG_CONFLICTS_SQL = "WITH " + TIMED_MESSAGES_SQL + """,
keyed AS (SELECT * FROM timed WHERE orderId IS NOT NULL),
flag_counts AS (
  SELECT orderId, count(DISTINCT messageId) FILTER (WHERE chatStartedByMessage) AS flags
  FROM keyed GROUP BY orderId),
firsts AS (
  SELECT orderId, messageId AS first_message_id FROM (
    SELECT orderId, messageId, row_number() OVER (PARTITION BY orderId ORDER BY t, messageId) AS rn
    FROM keyed WHERE t IS NOT NULL) WHERE rn = 1),
flagged AS (SELECT DISTINCT orderId, messageId FROM keyed WHERE chatStartedByMessage)
SELECT c.orderId AS order_id, c.flags, f.first_message_id,
       CASE WHEN f.first_message_id IS NULL THEN NULL ELSE g.messageId IS NOT NULL END AS first_is_flagged
FROM flag_counts c
LEFT JOIN firsts f USING (orderId)
LEFT JOIN flagged g ON g.orderId = c.orderId AND g.messageId = f.first_message_id
WHERE c.flags <> 1 OR g.messageId IS NULL
"""

COURIER_HANDOFF_CONVERSATIONS_SQL = """
SELECT orderId AS order_id, count(DISTINCT courierId) AS couriers,
       count(DISTINCT fromId) FILTER (WHERE senderAppType = 'Courier App') AS courier_senders
FROM chat_messages WHERE orderId IS NOT NULL GROUP BY orderId HAVING count(DISTINCT courierId) >= 2
"""

SPLIT_CONVERSATIONS_ACROSS_DROPS_SQL = """
SELECT orderId AS order_id, count(DISTINCT strftime(ingestedAt, '%Y-%m')) AS drops,
       min(strftime(ingestedAt, '%Y-%m')) AS first_drop, max(strftime(ingestedAt, '%Y-%m')) AS last_drop
FROM chat_messages WHERE orderId IS NOT NULL GROUP BY orderId
HAVING count(DISTINCT strftime(ingestedAt, '%Y-%m')) >= 2
"""

LATE_ARRIVALS_REPORT_SQL = "WITH " + TIMED_MESSAGES_SQL + """
SELECT strftime(ingestedAt, '%Y-%m') AS drop_month,
       CAST((year(ingestedAt) * 12 + month(ingestedAt))
            - (year(make_timestamp(t * 1000000)) * 12 + month(make_timestamp(t * 1000000))) AS INT)
         AS lateness_months,
       count(*) AS messages
FROM timed GROUP BY ALL
"""

INVALID_MESSAGE_TIMES_SQL = "WITH " + TIMED_MESSAGES_SQL + """
SELECT messageId, orderId, messageSentTime,
       CASE WHEN messageSentTime IS NULL THEN 'missing' ELSE 'unreadable' END AS reason
FROM timed WHERE t IS NULL
"""

APP_TYPE_PROFILE_SQL = """
SELECT senderAppType AS sender_app_type, count(*) AS messages,
       CASE WHEN senderAppType = 'Courier App' THEN 'courier'
            WHEN senderAppType = 'Customer iOS' THEN 'customer' ELSE 'none' END AS counted_as,
       CASE WHEN senderAppType = 'Courier App' THEN 'courier' ELSE 'customer' END AS opener_label
FROM chat_messages GROUP BY senderAppType
"""

COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls "
    "FROM chat_messages"
    for c in MESSAGE_COLUMNS
)

CONVERSATION_RECONCILIATION_SQL = """
WITH flags AS (
  SELECT orderId, count(*) FILTER (WHERE chatStartedByMessage) AS flags
  FROM chat_messages WHERE orderId IS NOT NULL GROUP BY orderId),
order_rows AS (SELECT orderId, count(*) AS n FROM delivery_orders GROUP BY orderId)
SELECT f.orderId AS order_id, f.flags, coalesce(o.n, 0) AS order_rows,
       f.flags * coalesce(o.n, 0) AS summary_rows,
       CASE WHEN f.flags = 0 THEN 'no_flag' WHEN coalesce(o.n, 0) = 0 THEN 'no_order'
            WHEN f.flags * coalesce(o.n, 0) > 1 THEN 'multiplied' ELSE 'ok' END AS status
FROM flags f LEFT JOIN order_rows o USING (orderId)
"""

PARTITION_KEY_PROFILE_SQL = "WITH " + TIMED_MESSAGES_SQL + """,
enriched AS (
  SELECT *, CAST(year(make_timestamp(t * 1000000)) AS INT) AS year,
         CAST(month(make_timestamp(t * 1000000)) AS INT) AS month FROM timed),
g AS (
  SELECT 'year,month' AS candidate, count(*) AS n FROM enriched GROUP BY year, month
  UNION ALL SELECT 'senderAppType', count(*) FROM enriched GROUP BY senderAppType
  UNION ALL SELECT 'orderStage', count(*) FROM enriched GROUP BY orderStage
  UNION ALL SELECT 'orderId', count(*) FROM enriched GROUP BY orderId)
SELECT candidate, count(*) AS groups, min(n) AS min_rows, max(n) AS max_rows,
       max(n) / (sum(n) / count(*)) AS skew
FROM g GROUP BY candidate
"""


def stage_regressions(messages: DataFrame) -> DataFrame:
    """Messages whose order stage moved backwards from the previous message of the chat.

    Only rows with an order id, a readable time and one of the three exact stage
    names take part (one row per message id, its first arrival); other stage texts,
    such as a lower-case 'delivered', are neither flagged nor compared against.
    """
    from parley.config import ORDER_STAGE, STAGE_ORDER
    from parley.operators.sequence import with_previous

    t = F.col(SENT_SECONDS)
    eligible = keyed_messages(messages).where(t.isNotNull() & F.col(ORDER_STAGE).isin(*STAGE_ORDER))
    first_arrival = eligible.groupBy(MESSAGE_ID).agg(
        F.min(F.struct(F.col(INGESTED_AT), F.col(ORDER_ID), t.alias("t"), F.col(ORDER_STAGE))).alias("r")
    )
    rows = first_arrival.select(
        MESSAGE_ID,
        F.col("r.orderId").alias(ORDER_ID),
        F.col("r.t").alias("t"),
        F.col(f"r.{ORDER_STAGE}").alias("stage"),
    )
    rank = F.lit(None).cast("int")
    for i, stage in reversed(list(enumerate(STAGE_ORDER, start=1))):
        rank = F.when(F.col("stage") == F.lit(stage), F.lit(i)).otherwise(rank)
    ranked = rows.withColumn("rank", rank)
    prev = with_previous(ranked, ORDER_ID, ["t", MESSAGE_ID], ["stage", "rank"])
    return prev.where(F.col("rank") < F.col("_prev.rank")).select(
        MESSAGE_ID, ORDER_ID, F.col("_prev.stage").alias("previous_stage"), "stage"
    )


STAGE_REGRESSIONS_SQL = "WITH " + TIMED_MESSAGES_SQL + """,
eligible AS (
  SELECT * FROM timed WHERE orderId IS NOT NULL AND t IS NOT NULL
    AND orderStage IN ('PICKING_UP', 'DELIVERING', 'DELIVERED')),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY messageId ORDER BY ingestedAt, orderId, t, orderStage) AS rn
                 FROM eligible) WHERE rn = 1),
ranked AS (
  SELECT messageId, orderId, orderStage AS stage,
         CASE orderStage WHEN 'PICKING_UP' THEN 1 WHEN 'DELIVERING' THEN 2 ELSE 3 END AS r,
         lag(orderStage) OVER (PARTITION BY orderId ORDER BY t, messageId) AS previous_stage,
         lag(CASE orderStage WHEN 'PICKING_UP' THEN 1 WHEN 'DELIVERING' THEN 2 ELSE 3 END)
           OVER (PARTITION BY orderId ORDER BY t, messageId) AS pr
  FROM firsts)
SELECT messageId, orderId, previous_stage, stage FROM ranked WHERE r < pr
"""

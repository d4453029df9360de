"""The streaming jobs.  Each takes a streaming DataFrame of messages and starts a query.

All queries use ``trigger(availableNow=True)`` by default: they process what has
arrived, checkpoint, and stop, which is how a scheduled incremental job runs; pass
``trigger={'processingTime': '1 minute'}`` to keep one running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parley import schemas
from parley.config import INGESTED_AT, MESSAGE_ID, MONTH, ORDER_ID, SENT_SECONDS, YEAR
from parley.functions.times import TIMED_MESSAGES_SQL, utc_month, utc_year
from parley.operators import conversations as conv
from parley.operators.conversations import with_sent_seconds
from parley.operators.enrich import dedup_messages, enrich_messages
from parley.streaming import state

_DEFAULT_TRIGGER = {"availableNow": True}
MESSAGE_COLUMNS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.MESSAGES.fields)


def message_stream(
    spark, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Messages arriving as Parquet files in ``folder`` (only names matching ``file_glob``)."""
    reader = spark.readStream.schema(schemas.MESSAGES).format("parquet")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def arrival_instant(ts: str = INGESTED_AT):
    """``ingestedAt`` (UTC wall clock without zone) as an instant, whatever the session zone."""
    micros = F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {ts})")
    return F.timestamp_micros(micros)


def start_enrich(stream: DataFrame, sink: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Append enriched messages to a store partitioned by year and month (exactly once)."""
    return (
        enrich_messages(stream)
        .writeStream.format("parquet")
        .partitionBy(YEAR, MONTH)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or _DEFAULT_TRIGGER))
        .start(sink)
    )


def start_monthly_counts(
    stream: DataFrame, closed_sink: str, arrived_sink: str, checkpoint: str, lateness_months: int = 1, trigger=None
) -> list[StreamingQuery]:
    """Count messages per UTC send month, closing each month ``lateness_months`` after it ends.

    A message of month M is on time when it arrives before the first instant of
    month M + 1 + ``lateness_months``.  On-time messages feed a session window over the
    day of arrival whose gap ends exactly at that deadline, so every message of a month
    joins one session and the watermark emits the month once, when the deadline passes.
    Deadlines fall on day boundaries, so whole days decide the same, and rows of a day
    combine before they are shuffled.  A second query keeps each micro-batch's counts, on
    time and late, for the late rows and for months still open.
    Unreadable send times belong to no month.
    """
    t = F.col(SENT_SECONDS)

    def with_deadline(rows: DataFrame) -> DataFrame:
        month_start = F.make_date(utc_year(t), utc_month(t), F.lit(1))
        deadline = F.unix_date(F.add_months(month_start, 1 + lateness_months)).cast("long") * 86400
        return rows.where(t.isNotNull()).select(
            utc_year(t).alias(YEAR), utc_month(t).alias(MONTH), "arrival", (deadline - F.unix_seconds("arrival")).alias("_gap_seconds")
        )

    day = F.timestamp_seconds(F.floor(F.unix_seconds(arrival_instant()) / 86400) * 86400)
    days = with_sent_seconds(stream).withColumn("arrival", day)
    # The watermark follows the arrival clock of every row, before any filter, so a
    # month closes when anything -- even a late or unreadable row -- arrives after
    # its deadline.
    closed = (
        with_deadline(days.withWatermark("arrival", "0 seconds"))
        .where(F.col("_gap_seconds") > 0)
        .groupBy(
            F.session_window("arrival", F.expr("make_interval(0, 0, 0, 0, 0, 0, _gap_seconds)")),
            F.col(YEAR),
            F.col(MONTH),
        )
        .agg(F.count(F.lit(1)).alias("messages"))
        .select(YEAR, MONTH, "messages")
    )

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        on_time = F.col("_gap_seconds") > 0
        counts = with_deadline(batch).groupBy(YEAR, MONTH).agg(F.count_if(on_time).alias("messages"), F.count_if(~on_time).alias("late_rows"))
        state.write_batch(counts, arrived_sink, batch_id)

    trig = trigger or _DEFAULT_TRIGGER
    q1 = (
        closed.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/closed")
        .outputMode("append")
        .trigger(**trig)
        .start(closed_sink)
    )
    q2 = (
        days.writeStream.foreachBatch(count_batch)
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/arrived")
        .trigger(**trig)
        .start()
    )
    return [q1, q2]


def monthly_counts_result(spark, closed_sink: str, arrived_sink: str) -> DataFrame:
    """One row per month with any message: on-time messages and late rows.

    Closed months come from the stream's one row for each, open ones from the counts so far.
    """
    closed = spark.read.schema("year int, month int, messages bigint").parquet(closed_sink).withColumnRenamed("messages", "closed")
    arrived = state.read_batches(spark, arrived_sink, "year int, month int, messages bigint, late_rows bigint")
    counted = arrived.groupBy(YEAR, MONTH).agg(F.sum("messages").alias("messages"), F.sum("late_rows").alias("late_rows"))
    return counted.join(closed, [YEAR, MONTH], "left").select(YEAR, MONTH, F.coalesce("closed", "messages").alias("messages"), "late_rows")


def start_dedup(stream: DataFrame, sink: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Keep the first arrival of each message id; drop every later copy, however late.

    Per micro-batch: the batch's earliest copy per id (a grouped minimum, so copies
    inside one batch resolve by ``ingestedAt``, not by chance), minus ids already
    in the sink from earlier batches, written as the batch's own folder.  Each
    batch's rows are stored sorted by id, and the lookup of earlier ids is limited to
    the batch's id range: ids grow with send time, so Parquet row-group statistics
    let the scan skip the files of unrelated periods instead of reading every id.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        firsts = dedup_messages(batch)
        seen = state.read_batches(spark, sink, MESSAGE_COLUMNS, before=batch_id)
        bounds = batch.agg(F.min(MESSAGE_ID).alias("lo"), F.max(MESSAGE_ID).alias("hi")).first()
        if bounds["lo"] is not None:
            in_range = seen.where(F.col(MESSAGE_ID).between(bounds["lo"], bounds["hi"]))
            firsts = firsts.join(in_range.select(MESSAGE_ID), MESSAGE_ID, "left_anti")
        state.write_batch(firsts.sortWithinPartitions(MESSAGE_ID), sink, batch_id)

    return (
        stream.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or _DEFAULT_TRIGGER))
        .start()
    )


def dedup_result(spark, sink: str) -> DataFrame:
    return state.read_batches(spark, sink, MESSAGE_COLUMNS)


ROLLUP_SCHEMA = (
    "orderId bigint, fromId bigint, "
    "first_key struct<has_t: boolean, t: bigint, id: bigint, at: timestamp_ntz>, "
    "last_key struct<no_t: boolean, rev_t: bigint, rev_id: bigint, at: timestamp_ntz, stage: string>, "
    "rows bigint, courier_rows bigint, customer_rows bigint, flags bigint, courier_flags bigint, "
    "first_courier bigint, first_customer bigint, t_min bigint, t_max bigint, max_stage string"
)


def start_conversation_summary(stream: DataFrame, root: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Keep what the conversation summary needs current as messages arrive, late ones included.

    Each micro-batch stores its own per-(conversation, sender) rollup.  A
    batch costs the same however long the history is; ``summary_result`` merges them.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        state.write_batch(conv.sender_rollup(batch), f"{root}/rollup", batch_id)

    return (
        stream.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or _DEFAULT_TRIGGER))
        .start()
    )


def summary_result(spark, root: str, orders: DataFrame) -> DataFrame:
    """The conversation summary over everything that has arrived."""
    rollup = conv.merge_rollups(state.read_batches(spark, f"{root}/rollup", ROLLUP_SCHEMA))
    return conv.repeat_copies(conv.summary_from_metrics(conv.metrics_from_rollup(rollup), orders))


REPLY_WINDOW_SECONDS = 1800


def _alert_firsts(batch: DataFrame) -> DataFrame:
    """Each sender's first message of each conversation."""
    t = F.col(SENT_SECONDS)
    return (
        with_sent_seconds(batch)
        .where(F.col(ORDER_ID).isNotNull() & t.isNotNull())
        .groupBy(ORDER_ID, "fromId")
        .agg(F.min(F.struct(t.alias("t"), F.col(MESSAGE_ID).alias("id"))).alias("first"))
    )


FIRSTS_SCHEMA = "orderId bigint, fromId bigint, first struct<t: bigint, id: bigint>"
ALERTS_SCHEMA = "order_id bigint, first_message_at bigint, opener_from_id bigint, raised boolean"


def start_unanswered_alerts(stream: DataFrame, root: str, checkpoint: str, window: int = REPLY_WINDOW_SECONDS, trigger=None) -> StreamingQuery:
    """Raise an alert for each conversation without a reply within ``window`` seconds of its first message.

    Each micro-batch stores each sender's first message per conversation, decides the conversations it has messages of
    anew, and adds what changed to the table ``<root>/alerts``: an alert is raised once, and withdrawn once
    should a reply turn up that was sent in time.  If an earlier first message turns up, the alert is raised again with it.
    Earlier messages and alerts are looked up within the batch's range of order ids, which grow with time.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state.write_batch(_alert_firsts(batch).sort(ORDER_ID), f"{root}/firsts", batch_id)
        stored = state.read_batches(spark, f"{root}/firsts", FIRSTS_SCHEMA, before=batch_id + 1)
        arrived = state.read_batches(spark, f"{root}/firsts", FIRSTS_SCHEMA, before=batch_id + 1, since=batch_id).select(ORDER_ID)
        bounds = arrived.agg(F.min(ORDER_ID).alias("lo"), F.max(ORDER_ID).alias("hi")).first()
        known = stored.where(F.col(ORDER_ID).between(bounds["lo"], bounds["hi"])).join(arrived.distinct(), ORDER_ID, "left_semi")
        raised = alerts_result(spark, root, before=batch_id).where(F.col("order_id").between(bounds["lo"], bounds["hi"]))
        state.write_batch(_changed_alerts(_decided(known, window), raised).sort("order_id"), f"{root}/alerts", batch_id)

    return (
        stream.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or _DEFAULT_TRIGGER))
        .start()
    )


def _decided(stored: DataFrame, window: int) -> DataFrame:
    """Each conversation's first message and whether it was ``answered`` in time, by the senders' first messages.

    The opener is the earliest message by time, then id, whichever order messages arrived in.
    """
    firsts = stored.groupBy(ORDER_ID, "fromId").agg(F.min("first").alias("first"))
    opener = F.first(F.struct(F.col("fromId").alias("from_id"), F.col("first.t").alias("t"))).over(
        Window.partitionBy(ORDER_ID).orderBy("first", "fromId")
    )
    answered_in_time = (
        F.col("fromId").isNotNull()
        & F.col("opener.from_id").isNotNull()
        & (F.col("fromId") != F.col("opener.from_id"))
        & (F.col("first.t") <= F.col("opener.t") + window)
    )
    return firsts.withColumn("opener", opener).groupBy(F.col(ORDER_ID).alias("order_id")).agg(
        F.min("opener.t").alias("first_message_at"),
        F.min("opener.from_id").alias("opener_from_id"),
        F.max(answered_in_time).alias("answered"),
    )


def _changed_alerts(decided: DataFrame, raised: DataFrame) -> DataFrame:
    """Alerts to raise, and those to withdraw, for conversations decided anew, given the alerts that stand."""
    standing = raised.select("order_id", F.struct("first_message_at", "opener_from_id").alias("standing"))
    now = F.struct("first_message_at", "opener_from_id")
    changed = F.when(F.col("answered"), F.col("standing").isNotNull()).otherwise(~F.col("standing").eqNullSafe(now))
    kept = F.when(F.col("answered"), F.col("standing")).otherwise(now)
    return decided.join(standing, "order_id", "left").where(changed).select("order_id", kept.alias("alert"), (~F.col("answered")).alias("raised")).select(
        "order_id", "alert.*", "raised"
    )


def alerts_result(spark, root: str, before: int | None = None) -> DataFrame:
    """The alerts that stand: the latest word on each conversation, where that is an alert."""
    events = state.read_batches(spark, f"{root}/alerts", ALERTS_SCHEMA, before, keep_batch=True)
    last = events.groupBy("order_id").agg(F.max_by(F.struct("first_message_at", "opener_from_id", "raised"), "batch").alias("alert"))
    return last.where("alert.raised").select("order_id", "alert.first_message_at", "alert.opener_from_id")


# Reference SQL (DuckDB) for the streams' final content, over the table chat_messages.
MONTHLY_COUNTS_SQL = "WITH " + TIMED_MESSAGES_SQL + """,
rows AS (
  SELECT year(make_timestamp(t * 1000000)) AS y, month(make_timestamp(t * 1000000)) AS m,
         ingestedAt < date_trunc('month', make_timestamp(t * 1000000)) + INTERVAL 2 MONTH AS on_time
  FROM timed WHERE t IS NOT NULL)
SELECT CAST(y AS INT) AS year, CAST(m AS INT) AS month,
       count(*) FILTER (WHERE on_time) AS messages, count(*) FILTER (WHERE NOT on_time) AS late_rows
FROM rows GROUP BY ALL
"""

UNANSWERED_ALERTS_SQL = "WITH " + TIMED_MESSAGES_SQL + """,
k AS (SELECT * FROM timed WHERE orderId IS NOT NULL AND t IS NOT NULL),
f AS (
  SELECT orderId, fromId AS f_from, t AS f_t FROM (
    SELECT *, row_number() OVER (PARTITION BY orderId ORDER BY t, messageId, fromId NULLS FIRST) AS rn FROM k)
  WHERE rn = 1),
answered AS (
  SELECT f.orderId, bool_or(k.fromId <> f.f_from AND k.t <= f.f_t + 1800) AS a
  FROM f JOIN k USING (orderId) GROUP BY f.orderId)
SELECT f.orderId AS order_id, f.f_t AS first_message_at, f.f_from AS opener_from_id
FROM f JOIN answered USING (orderId) WHERE NOT coalesce(a, false)
"""

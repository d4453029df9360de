from collections import Counter

from pyspark.sql import functions as F

from parley.operators import conversations as conv
from parley.schemas import SUMMARY_COLUMNS
from tests.edge_rows import EXPECTED_SUMMARY, T0, edge_messages, edge_orders


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_summary_matches_hand_computed_rows(spark):
    out = conv.conversation_summary(edge_messages(spark), edge_orders(spark))
    assert tuple(out.columns) == SUMMARY_COLUMNS
    assert rows(out) == Counter(EXPECTED_SUMMARY)


def test_summary_ignores_session_time_zone(spark):
    before = rows(conv.conversation_summary(edge_messages(spark), edge_orders(spark)))
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = rows(conv.conversation_summary(edge_messages(spark), edge_orders(spark)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after


def test_summary_ignores_input_order_and_partitioning(spark):
    base = rows(conv.conversation_summary(edge_messages(spark), edge_orders(spark)))
    shuffled = edge_messages(spark).repartition(5).orderBy("fromId")
    assert rows(conv.conversation_summary(shuffled, edge_orders(spark).repartition(3))) == base


def test_first_message_senders_keeps_every_flag(spark):
    out = rows(conv.first_message_senders(edge_messages(spark)))
    assert out[(7, "courier")] == 1 and out[(7, "customer")] == 1
    assert out[(3, "customer")] == 1  # Android counts as the customer for the opener
    assert out[(None, "courier")] == 1  # NULL order id is kept here
    assert sum(out.values()) == 12


def test_reply_delays_per_message(spark):
    out = {r.messageId: r.reply_delay_seconds for r in conv.message_reply_delays(edge_messages(spark)).collect()}
    assert out[1] is None and out[2] is None and out[3] == 300 and out[4] is None
    assert out[11] == 30 and out[12] == 200  # a second courier is a reply
    assert out[9] == 0
    assert out[22] is None  # the conversation's first message has no time
    assert 23 not in out


def test_last_stage_is_not_the_string_maximum(spark):
    m = {r.order_id: r for r in conv.conversation_metrics(edge_messages(spark)).collect()}
    assert m[1].last_message_order_stage == "DELIVERED"
    assert m[1].max_order_stage == "PICKING_UP"
    assert m[4].last_message_order_stage == "DELIVERED"  # tie in time, greater id wins
    assert m[12].first_responsetime_delay_seconds is None


def test_first_message_gap_and_unanswered(spark):
    gap = {r.order_id: r.first_message_gap_seconds for r in conv.first_message_gap(edge_messages(spark)).collect()}
    assert gap[1] == 300 and gap[5] == 200 and gap[2] is None
    una = {r.order_id: r for r in conv.unanswered_conversations(edge_messages(spark)).collect()}
    assert set(una) == {2, 6, 8, 11}
    assert una[2].sender_id == 22 and una[2].messages == 1
    assert una[2].first_message_at == T0


def test_a_chat_flagged_over_and_over_repeats_its_row(spark, monkeypatch):
    # A made-up chat of 25 flagged messages, 10 of them from the courier, and chunks of 4 copies.
    monkeypatch.setattr(conv, "COPIES_PER_CHUNK", 4)
    template = edge_messages(spark).where("orderId = 1").limit(1)
    app = F.when(F.col("id") < 10, F.lit("Courier App")).otherwise(F.lit("Customer iOS"))
    messages = template.crossJoin(spark.range(25)).withColumns({"chatStartedByMessage": F.lit(True), "senderAppType": app, "messageId": F.col("id")}).drop("id")
    orders = edge_orders(spark).where("orderId = 1").limit(1)
    sides = Counter(r.first_message_by for r in conv.conversation_summary(messages, orders).collect())
    assert sides == {"courier": 10, "customer": 15}
    assert conv.counted_summary(messages, orders).count() == 2


def test_a_log_without_flags_has_no_summary(spark):
    messages = edge_messages(spark).withColumn("chatStartedByMessage", F.lit(None).cast("boolean"))
    assert conv.conversation_summary(messages, edge_orders(spark)).count() == 0

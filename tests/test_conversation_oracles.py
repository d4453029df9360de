import os

import pytest

from parley.operators import conversations as conv
from parley.sources.tables import read_messages, read_orders
from tests.oracle import assert_same_rows

CASES = [
    ("summary", lambda m, o: conv.conversation_summary(m, o), conv.CONVERSATION_SUMMARY_SQL),
    ("openers", lambda m, o: conv.first_message_senders(m), conv.FIRST_MESSAGE_SENDERS_SQL),
    ("reply_delays", lambda m, o: conv.message_reply_delays(m), conv.MESSAGE_REPLY_DELAYS_SQL),
    ("first_response", lambda m, o: conv.first_response_delays(m), conv.FIRST_RESPONSE_DELAYS_SQL),
    ("last_stage", lambda m, o: conv.last_message_order_stage(m), conv.LAST_MESSAGE_ORDER_STAGE_SQL),
    ("aggregations", lambda m, o: conv.conversation_aggregations(m), conv.CONVERSATION_AGGREGATIONS_SQL),
    ("gap", lambda m, o: conv.first_message_gap(m), conv.FIRST_MESSAGE_GAP_SQL),
    ("unanswered", lambda m, o: conv.unanswered_conversations(m), conv.UNANSWERED_CONVERSATIONS_SQL),
    ("max_vs_last", lambda m, o: conv.max_stage_vs_last_stage(m), conv.MAX_STAGE_VS_LAST_STAGE_SQL),
    ("responders", lambda m, o: conv.first_responder_times(m), conv.FIRST_RESPONDER_TIMES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, build, sql):
    path = os.path.join(data_root, folder)
    out = build(read_messages(spark, path), read_orders(spark, path))
    assert_same_rows(out, sql, path)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fused_summary_equals_join_of_the_step_tables(spark, data_root, folder):
    """The one-pass summary equals the five-way join of its intermediate tables."""
    from collections import Counter

    from pyspark.sql import functions as F

    path = os.path.join(data_root, folder)
    m, o = read_messages(spark, path), read_orders(spark, path)
    aggs = conv.conversation_aggregations(m).withColumnRenamed("order_id", "orderId")
    joined = (
        aggs.join(o, "orderId")
        .join(conv.first_message_senders(m), "orderId")
        .join(conv.first_response_delays(m), "orderId")
        .join(conv.last_message_order_stage(m), "orderId")
        .select(
            F.col("orderId").alias("order_id"),
            F.col("cityCode").alias("city_code"),
            "first_courier_message",
            "first_customer_message",
            "num_messages_courier",
            "num_messages_customer",
            "first_message_by",
            "conversation_started_at",
            "first_responsetime_delay_seconds",
            "last_message_time",
            "last_message_order_stage",
        )
    )
    fused = conv.conversation_summary(m, o)
    assert Counter(tuple(r) for r in fused.collect()) == Counter(tuple(r) for r in joined.collect())

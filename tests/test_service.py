"""Service reports: against reference SQL, and each drop's corrections against both summaries."""

import os

import pytest
from pyspark.sql import functions as F

from parley.operators import service
from parley.plans import conversations as plans
from tests.oracle import assert_same_rows

CASES = [
    (plans.answered_within_sla_by_city_hour, service.ANSWERED_WITHIN_SLA_BY_CITY_HOUR_SQL),
    (plans.chats_after_delivery, service.CHATS_AFTER_DELIVERY_SQL),
    (plans.courier_reply_times, service.COURIER_REPLY_TIMES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    assert_same_rows(job(spark, path), sql, path)


def test_messages_of_one_chat_after_delivery_are_spread_over_tasks(spark):
    # One chat of 100 hours, delivered in the third.
    rows = [(1, n, n * 600, "DELIVERED" if n == 15 else "DELIVERING") for n in range(600)]
    messages = spark.createDataFrame(rows, "orderId long, messageId long, messageSentTimestamp long, orderStage string").coalesce(1)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        after = service.messages_after_delivery(messages).groupBy(F.spark_partition_id()).count().collect()
        assert sum(r["count"] for r in after) == 584 and max(r["count"] for r in after) < 300
        assert [tuple(r) for r in service.chats_after_delivery(messages).collect()] == [(1, 9000, 584, 600, 350400)]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)

"""Each job, run by Spark over the real tables, equals its reference SQL run by DuckDB."""

import os

import pytest

from parley.operators import conversations as conv
from parley.operators import diagnostics as diag
from parley.operators import enrich as enr
from parley.operators import quality as qual
from parley.operators import reports as rep
from parley.plans import conversations as plans
from parley.plans import quality as qplans
from tests.oracle import assert_same_rows

CASES = [
    (plans.city_month_chat_report, rep.CITY_MONTH_CHAT_REPORT_SQL),
    (plans.response_delay_percentiles_by_city, rep.RESPONSE_DELAY_PERCENTILES_BY_CITY_SQL),
    (plans.last_stage_distribution, rep.LAST_STAGE_DISTRIBUTION_SQL),
    (plans.reply_delay_histogram, rep.REPLY_DELAY_HISTOGRAM_SQL),
    (plans.slowest_first_responses_per_city, rep.SLOWEST_FIRST_RESPONSES_PER_CITY_SQL),
    (plans.conversation_length_distribution, rep.CONVERSATION_LENGTH_DISTRIBUTION_SQL),
    (plans.monthly_message_volume, rep.MONTHLY_MESSAGE_VOLUME_SQL),
    (plans.hourly_chat_load, rep.HOURLY_CHAT_LOAD_SQL),
    (plans.conversation_sessions, rep.CONVERSATION_SESSIONS_SQL),
    (plans.stage_at_first_message_distribution, rep.STAGE_AT_FIRST_MESSAGE_DISTRIBUTION_SQL),
    (plans.courier_chat_load, rep.COURIER_CHAT_LOAD_SQL),
    (plans.customer_chat_activity, rep.CUSTOMER_CHAT_ACTIVITY_SQL),
    (plans.orders_without_messages, diag.ORDERS_WITHOUT_MESSAGES_SQL),
    (plans.messages_without_order, diag.MESSAGES_WITHOUT_ORDER_SQL),
    (plans.duplicate_order_rows, diag.DUPLICATE_ORDER_ROWS_SQL),
    (plans.opener_flag_conflicts, diag.OPENER_FLAG_CONFLICTS_SQL),
    (plans.courier_handoff_conversations, diag.COURIER_HANDOFF_CONVERSATIONS_SQL),
    (plans.split_conversations_across_drops, diag.SPLIT_CONVERSATIONS_ACROSS_DROPS_SQL),
    (plans.late_arrivals_report, diag.LATE_ARRIVALS_REPORT_SQL),
    (plans.invalid_message_times, diag.INVALID_MESSAGE_TIMES_SQL),
    (plans.app_type_profile, diag.APP_TYPE_PROFILE_SQL),
    (plans.column_null_profile, diag.COLUMN_NULL_PROFILE_SQL),
    (plans.conversation_reconciliation, diag.CONVERSATION_RECONCILIATION_SQL),
    (plans.partition_key_profile, diag.PARTITION_KEY_PROFILE_SQL),
    (qplans.check_opener_present, qual.CHECK_OPENER_PRESENT_SQL),
    (qplans.check_summary_has_messages, qual.CHECK_SUMMARY_HAS_MESSAGES_SQL),
    (qplans.conversation_count_gate, qual.CONVERSATION_COUNT_GATE_SQL),
    (qplans.check_enrich_row_count, qual.CHECK_ENRICH_ROW_COUNT_SQL),
    (qplans.check_not_empty, qual.CHECK_NOT_EMPTY_SQL),
    (qplans.check_messages_in_month, qual.CHECK_MESSAGES_IN_MONTH_SQL),
    (plans.dedup_view, enr.DEDUP_MESSAGES_SQL),
    (plans.enrich_view, enr.ENRICH_MESSAGES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    assert_same_rows(job(spark, path), sql, path)


def test_summary_sql_is_consistent_with_reconciliation(spark, data_root):
    path = os.path.join(data_root, "odd")
    recon = plans.conversation_reconciliation(spark, path)
    total = recon.agg({"summary_rows": "sum"}).first()[0]
    assert plans.conversation_summary(spark, path).count() == total


TIME_SENSITIVE = [
    (plans.city_month_chat_report, rep.CITY_MONTH_CHAT_REPORT_SQL),
    (plans.monthly_message_volume, rep.MONTHLY_MESSAGE_VOLUME_SQL),
    (plans.hourly_chat_load, rep.HOURLY_CHAT_LOAD_SQL),
    (plans.late_arrivals_report, diag.LATE_ARRIVALS_REPORT_SQL),
    (plans.split_conversations_across_drops, diag.SPLIT_CONVERSATIONS_ACROSS_DROPS_SQL),
    (qplans.check_messages_in_month, qual.CHECK_MESSAGES_IN_MONTH_SQL),
    (plans.enrich_view, enr.ENRICH_MESSAGES_SQL),
    (plans.conversation_summary, conv.CONVERSATION_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", TIME_SENSITIVE, ids=[c[0].__name__ for c in TIME_SENSITIVE])
def test_results_do_not_depend_on_session_time_zone(spark, data_root, job, sql):
    path = os.path.join(data_root, "odd")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same_rows(job(spark, path), sql, path)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)

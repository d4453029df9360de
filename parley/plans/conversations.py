"""Jobs over the message log and the orders feed: metrics, reports and diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parley.operators import conversations as conv
from parley.operators import diagnostics as diag
from parley.operators import participants, patterns, reports, service, workload
from parley.operators.enrich import enrich_messages as _enrich
from parley.plans.common import work_root
from parley.sources.tables import read_messages, read_orders


def _summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conv.counted_summary(read_messages(spark, tables_dir), read_orders(spark, tables_dir))


def conversation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: the eleven-column per-conversation summary with city."""
    return conv.conversation_summary(read_messages(spark, tables_dir), read_orders(spark, tables_dir))


def first_message_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conv.first_message_senders(read_messages(spark, tables_dir))


def message_reply_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conv.message_reply_delays(read_messages(spark, tables_dir))


def first_response_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conv.first_response_delays(read_messages(spark, tables_dir))


def last_message_order_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conv.last_message_order_stage(read_messages(spark, tables_dir))


def conversation_aggregations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conv.conversation_aggregations(read_messages(spark, tables_dir))


def first_message_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conv.first_message_gap(read_messages(spark, tables_dir))


def unanswered_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conv.unanswered_conversations(read_messages(spark, tables_dir))


def max_stage_vs_last_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conv.max_stage_vs_last_stage(read_messages(spark, tables_dir))


def city_month_chat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.city_month_chat_report(_summary(spark, tables_dir))


def response_delay_percentiles_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.response_delay_percentiles_by_city(_summary(spark, tables_dir))


def last_stage_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.last_stage_distribution(_summary(spark, tables_dir))


def reply_delay_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.reply_delay_histogram(_summary(spark, tables_dir))


def slowest_first_responses_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.slowest_first_responses_per_city(_summary(spark, tables_dir))


def conversation_length_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.conversation_length_distribution(read_messages(spark, tables_dir))


def monthly_message_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_message_volume(read_messages(spark, tables_dir))


def hourly_chat_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_chat_load(read_messages(spark, tables_dir))


def courier_chat_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.courier_chat_load(read_messages(spark, tables_dir))


def customer_chat_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_chat_activity(read_messages(spark, tables_dir))


def orders_without_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diag.orders_without_messages(read_messages(spark, tables_dir), read_orders(spark, tables_dir))


def messages_without_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diag.messages_without_order(read_messages(spark, tables_dir), read_orders(spark, tables_dir))


def duplicate_order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diag.duplicate_order_rows(read_orders(spark, tables_dir))


def opener_flag_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diag.opener_flag_conflicts(read_messages(spark, tables_dir))


def courier_handoff_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diag.courier_handoff_conversations(read_messages(spark, tables_dir))


def split_conversations_across_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diag.split_conversations_across_drops(read_messages(spark, tables_dir))


def late_arrivals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diag.late_arrivals_report(read_messages(spark, tables_dir))


def invalid_message_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diag.invalid_message_times(read_messages(spark, tables_dir))


def app_type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diag.app_type_profile(read_messages(spark, tables_dir))


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diag.column_null_profile(read_messages(spark, tables_dir))


def conversation_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diag.conversation_reconciliation(read_messages(spark, tables_dir), read_orders(spark, tables_dir))


def partition_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diag.partition_key_profile(_enrich(read_messages(spark, tables_dir)))


def enrich_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched messages as a lazy DataFrame, without writing them."""
    return _enrich(read_messages(spark, tables_dir))


def dedup_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The de-duplicated message log as a lazy DataFrame, without writing it."""
    from parley.operators.enrich import dedup_messages

    return dedup_messages(read_messages(spark, tables_dir))


def stage_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diag.stage_regressions(read_messages(spark, tables_dir))


def approx_distinct_conversations_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    from parley.operators import approx

    return approx.approx_distinct_conversations_by_month(read_messages(spark, tables_dir))


def approx_response_delay_quantiles_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    from parley.operators import approx

    return approx.approx_response_delay_quantiles_by_city(_summary(spark, tables_dir))


def approx_heavy_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    from parley.operators import approx

    return approx.heavy_senders(read_messages(spark, tables_dir))


def approx_participants_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    from parley.operators import approx

    return approx.approx_participants_per_city(read_messages(spark, tables_dir), read_orders(spark, tables_dir))


def first_responder_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conv.first_responder_times(read_messages(spark, tables_dir))


def conversation_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.conversation_sessions(read_messages(spark, tables_dir))


def stage_at_first_message_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.stage_at_first_message_distribution(
        read_messages(spark, tables_dir), read_orders(spark, tables_dir)
    )


def answered_within_sla_by_city_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return service.answered_within_sla_by_city_hour(_summary(spark, tables_dir))


def chats_after_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return service.chats_after_delivery(read_messages(spark, tables_dir))


def courier_reply_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return service.courier_reply_times(read_messages(spark, tables_dir))


def published_summary_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return service.published_summary_corrections(read_messages(spark, tables_dir), read_orders(spark, tables_dir))


def concurrent_chats_per_courier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workload.concurrent_chats_per_courier(read_messages(spark, tables_dir))


def reply_survival_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workload.reply_survival_by_city(read_messages(spark, tables_dir), read_orders(spark, tables_dir))


def expected_late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workload.expected_late_messages(read_messages(spark, tables_dir))


def chat_load_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workload.chat_load_anomalies(read_messages(spark, tables_dir))


def participants_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a sketch of the people of each day, and estimate from these those of each day, 7 days and 28 days."""
    root = work_root(spark, "people")
    participants.add_messages(read_messages(spark, tables_dir), root)
    return participants.people_per_period(participants.read_days(spark, root))


def frequent_turn_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Courses that at least 5% of the chats take."""
    root = work_root(spark, "turns")
    patterns.hourly_turns(patterns.items(read_messages(spark, tables_dir))).write.parquet(root)
    return patterns.patterns_of_hours(spark.read.parquet(root))

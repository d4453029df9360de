"""Physical-plan properties: built-in expressions only, pruned scans, pushed filters."""

import pytest

from parley.plans import conversations as jobs
from parley.plans import quality as checks

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

READ_ONLY_JOBS = [
    getattr(jobs, n)
    for n in dir(jobs)
    if not n.startswith("_") and callable(getattr(jobs, n)) and getattr(jobs, n).__module__ == jobs.__name__
] + [getattr(checks, n) for n in ("check_not_empty", "check_enrich_row_count", "conversation_count_gate")]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plans(spark, sf_tiny, job):
    plan = plan_of(job(spark, sf_tiny))
    assert not any(node in plan for node in PYTHON_NODES)


def test_flagship_scan_is_pruned_and_filtered(spark, sf_tiny):
    plan = plan_of(jobs.conversation_summary(spark, sf_tiny))
    assert "PushedFilters: [IsNotNull(orderId)" in plan
    # The flagship never reads the ids it does not use.
    for unused in ("customerId", "toId", "courierId"):
        assert f"{unused}:bigint" not in plan


def test_the_log_is_read_once_for_the_summary_and_twice_for_reply_delays(spark, sf_tiny):
    for job, scans in ((jobs.conversation_summary, 1), (jobs.city_month_chat_report, 1), (jobs.message_reply_delays, 2)):
        lines = plan_of(job(spark, sf_tiny)).splitlines()
        assert sum("FileScan parquet" in line and "messageSentTime" in line for line in lines) == scans


def test_volume_report_reads_two_columns(spark, sf_tiny):
    plan = plan_of(jobs.monthly_message_volume(spark, sf_tiny))
    assert "ReadSchema: struct<senderAppType:string,messageSentTime:string>" in plan


def test_top_k_is_limited_before_the_shuffle(spark, sf_tiny):
    plan = plan_of(jobs.slowest_first_responses_per_city(spark, sf_tiny))
    assert "WindowGroupLimit" in plan

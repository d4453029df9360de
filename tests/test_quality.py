import pytest

from parley.operators import conversations as conv
from parley.operators import quality
from tests.edge_rows import EDGE_MESSAGES, edge_messages, edge_orders


def _gate(spark, orders_used):
    rows = [r for r in EDGE_MESSAGES if r[1] in orders_used]
    messages = edge_messages(spark, rows)
    summary = conv.conversation_summary(messages, edge_orders(spark))
    return quality.conversation_count_gate(messages, summary).first()


def test_gate_passes_and_fails(spark):
    ok = _gate(spark, {1, 2, 3, 4, 5})
    assert (ok.expected, ok.actual, ok.passed) == (5, 5, True)
    bad = _gate(spark, {1, 2, 3, 4, 5, 6})
    assert (bad.expected, bad.actual, bad.passed) == (6, 5, False)
    # Orders 6 and 8 are lost, 7 and 11 doubled: the counts cancel and the gate passes.
    everything = _gate(spark, set(range(1, 13)) | {None})
    assert (everything.expected, everything.actual, everything.passed) == (11, 11, True)


def test_enforce_names_both_counts(spark):
    messages = edge_messages(spark, [r for r in EDGE_MESSAGES if r[1] in {1, 6}])
    summary = conv.conversation_summary(messages, edge_orders(spark))
    with pytest.raises(quality.CheckFailed, match="expected 2, got 1"):
        quality.enforce(quality.conversation_count_gate(messages, summary))


def test_summary_checks(spark):
    summary = conv.conversation_summary(edge_messages(spark), edge_orders(spark))
    has = quality.check_summary_has_messages(summary).first()
    assert has.actual == 0 and has.passed
    android_only = edge_messages(spark, [r for r in EDGE_MESSAGES if r[0] == 6])
    only = conv.conversation_summary(android_only, edge_orders(spark))
    failed = quality.check_summary_has_messages(only).first()
    assert failed.actual == 1 and not failed.passed
    opener = quality.check_opener_present(summary).first()
    assert opener.passed


def test_not_empty_and_row_count(spark):
    empty = edge_messages(spark).limit(0)
    report = {r.check: r for r in quality.check_not_empty({"full": edge_messages(spark), "empty": empty}).collect()}
    assert report["full"].actual == 1 and report["full"].passed
    assert report["empty"].actual == 0 and not report["empty"].passed
    rc = quality.check_row_count("kept", edge_messages(spark), edge_messages(spark).limit(5)).first()
    assert (rc.expected, rc.actual, rc.passed) == (23, 5, False)


def test_messages_in_month(spark):
    # The edge rows are sent around the turn of 2021 and ingested in January 2021.
    report = quality.check_messages_in_month(edge_messages(spark), "2021-01").first()
    # Messages sent before midnight are in the covered month (December 2020); the one
    # sent after it and the one with an unreadable time are outside.
    assert report.actual == 23 - sum(1 for r in EDGE_MESSAGES if r[6] is not None and r[6] < 600)
    assert not report.passed

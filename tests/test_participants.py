"""People per period: estimates against exact counts, and what a new drop changes."""

import os
from datetime import date

import pytest

from parley.operators import participants
from parley.plans import conversations as plans
from parley.sources.tables import read_messages
from tests.oracle import duck_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_are_close_to_exact_counts(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    found = {r[0]: r[1:] for r in plans.participants_any_period(spark, path).collect()}
    want = {r[0]: r[1:] for r in duck_rows(participants.PEOPLE_PER_PERIOD_SQL, path)}
    assert found.keys() == want.keys() and len(want) > 28
    for day, exact in want.items():
        assert found[day] == pytest.approx(exact, rel=0.05), day


def stored(spark, root):
    return {r.day: bytes(r.people) for r in participants.read_days(spark, root).collect()}


def test_any_period_and_no_messages(spark, sf_tiny, scratch):
    messages = read_messages(spark, sf_tiny)
    days = participants.daily_people(messages)
    whole = participants.people_between(days, date(1970, 1, 1), date(2100, 1, 1))
    assert whole == pytest.approx(messages.where("fromId is not null").select("fromId").distinct().count(), rel=0.05)
    assert participants.people_between(days, date(1970, 1, 1), date(1970, 1, 2)) == 0
    assert participants.people_per_period(participants.read_days(spark, f"{scratch}/none")).count() == 0

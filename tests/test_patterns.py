"""Frequent turn patterns against a plain search through all sub-sequences."""

import os
import random
from collections import Counter, defaultdict
from itertools import combinations, groupby

import duckdb
import pytest
from pyspark.sql import functions as F

from parley.functions.times import SENT_SECONDS_SQL
from parley.operators import patterns
from parley.plans import conversations as plans


def contained(pattern, items):
    rest = iter(items)
    return all(item in rest for item in pattern)


def frequent(courses, share):
    """Patterns by growing length: each one extends a frequent pattern by one item."""
    found, level = {}, [()]
    while level:
        grown = [(*p, item) for p in level for item in {i for c in courses for i in c}]
        counts = {p: sum(n for c, n in courses.items() if contained(p, c)) for p in grown}
        level = [p for p, n in counts.items() if n / courses.total() >= share]
        found |= {p: counts[p] for p in level}
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_patterns_equal_a_plain_search(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    rows = duckdb.sql(f"""
        SELECT orderId, CASE WHEN senderAppType = 'Courier App' THEN 'courier' ELSE 'customer' END || ':' || orderStage
        FROM (SELECT *, {SENT_SECONDS_SQL} AS t FROM read_parquet('{path}/chat_messages.parquet'))
        WHERE orderId IS NOT NULL AND orderStage IS NOT NULL AND t IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY messageId ORDER BY ingestedAt) = 1 ORDER BY orderId, t, messageId""").fetchall()
    chats = defaultdict(list)
    for order, item in rows:
        chats[order].append(item)
    want = frequent(Counter(tuple(item for item, _ in groupby(items)) for items in chats.values()), 0.05)
    found = plans.frequent_turn_patterns(spark, path).collect()
    assert {r.pattern: (r.turns, r.conversations) for r in found} == {" > ".join(p): (len(p), n) for p, n in want.items()}
    assert len(found) == len(want) and all(r.share == r.conversations / len(chats) for r in found)


def test_shortened_courses_have_the_same_patterns(spark):
    draw, most = random.Random(3), 3
    courses = [[draw.choice("abcd"[: 2 + k % 3]) for _ in range(draw.randint(0, 14))] for k in range(60)] + [list("ab") * 2000 + ["c"] + list("ab") * 2000]
    frame = spark.createDataFrame(list(enumerate(courses)), "k int, items array<string>")
    for r in frame.select("items", patterns.reachable(F.col("items"), most).alias("kept")).collect():
        if len(r["items"]) < 20:
            assert {p for n in range(1, most + 1) for p in combinations(r["items"], n)} == {p for n in range(1, most + 1) for p in combinations(r.kept, n)}
        else:
            assert len(r.kept) < 20 and contained("bca", r.kept) and not contained("cc", r.kept)


def test_hours_are_joined_in_order_and_an_exact_share_counts(spark):
    # Of 140 chats, seven go back and forth for three hours: exactly 5%.
    rows = [(k, k, 0, "a") for k in range(7, 140)] + [(k, hour * 3600, hour, "ab"[hour % 2]) for k in range(7) for hour in range(3)]
    turns = spark.createDataFrame(rows, "order_id long, t long, message_id long, item string")
    found = {r.pattern: r.conversations for r in patterns.frequent_turn_patterns(turns).collect()}
    assert found == {"a": 140, "b": 7, "a > b": 7, "b > a": 7, "a > a": 7, "a > b > a": 7}
    assert patterns.frequent_turn_patterns(turns.limit(0)).count() == 0


def test_a_turn_that_goes_on_into_the_next_hour_is_one_turn(spark):
    # The first hour ends with the item that the second one starts with, so each chat is a, b, a, b, c.
    hours = [("a", "b"), ("b", "a", "b", "c")]
    rows = [(k, h * 3600 + n, h * 10 + n, item) for k in range(3) for h, items in enumerate(hours) for n, item in enumerate(items)]
    turns = spark.createDataFrame(rows, "order_id long, t long, message_id long, item string")
    found = {r.pattern: r.conversations for r in patterns.frequent_turn_patterns(turns, 1.0).collect()}
    assert found == {" > ".join(p): 3 for n in range(1, 6) for p in combinations("ababc", n)}


def test_equal_chats_are_searched_as_one_course(spark):
    # However many chats there are, the search has as many rows as there are different courses.
    rows = [(k, n, k * 3 + n, item) for k in range(300) for n, item in enumerate("aba" if k % 3 else "ab")]
    hours = patterns.hourly_turns(spark.createDataFrame(rows, "order_id long, t long, message_id long, item string"))
    assert {tuple(r["items"]): r.chats for r in patterns.courses(hours, 3).collect()} == {("a", "b", "a"): 200, ("a", "b"): 100}

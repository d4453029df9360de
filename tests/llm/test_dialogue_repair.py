"""All conversations are made up, their faults included."""

import hashlib
import random
from functools import cache

from pyspark.sql import functions as F

from parley.llm import dialogue_repair
from parley.llm.dialogue_repair import repair_report, repaired

COLUMNS = "conv_id long, turn long, role string, text string"
DUE = {"": "u", "s": "u", "u": "a", "a": "u"}


def plain(turns):
    """The report of one conversation (turn, role, text), its repair found by trying every edit from the end backwards."""
    turns = sorted(turns, key=lambda t: [(v is not None, v or "") if k else (v is not None, v or 0) for k, v in enumerate(t)])
    faults, seen = [], set()
    for _, role, text in turns:
        end = (text or "").rstrip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
        seen.add((role, text))

    @cache
    def best(at, state, inserted):
        """The cheapest edits from one turn on: cost, letters and the turns they leave."""
        found = [(0, "", ())] if at == len(turns) and state in ("", "a") else []

        def then(cost, letter, turn, at, state, inserted=0):
            more, letters, left = best(at, state, inserted)
            found.append((cost + more, letter + letters, ((turn,) if turn else ()) + left))

        due = DUE[state]
        name = {"u": "user", "a": "assistant"}[due]
        if inserted < 3:
            then(3, "I", f"{name}:", at, due, inserted + 1)
        if at < len(turns):
            _, role, text = turns[at]
            then(4, "D", None, at + 1, state)
            if faults[at] not in ("blank", "duplicate"):
                stays = 3 if faults[at] else 0
                then(3 + stays, "R", f"{name}:{text}", at + 1, due)
                initial = (role or " ")[:1]
                if initial == due or (initial, state) == ("s", ""):
                    then(stays, "K", f"{role}:{text}", at + 1, initial)
        return min(found, default=(10**9, "", ()))

    cost, audit, left = best(0, "", 0)
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials = [(role or " ")[:1] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(left).encode()).hexdigest())


def made_up(seed, conversations):
    draw = random.Random(seed)
    rows = []
    for conv in range(conversations):
        roles = draw.choice((["user"], ["user", "assistant"], ["system", "user", "assistant", "bot", None, ""]))
        for k in range(draw.randint(1, 14)):
            role = roles[k % len(roles)] if draw.random() < 0.7 else draw.choice(("system", "user", "assistant"))
            text = draw.choice(("Yes.", "No!", f"Turn {k}.", f"Turn {k}?", f"Turn {k}? \n", f"cut {k}", " \t", "", None, "ü."))
            rows.append((conv, None if draw.random() < 0.05 else k + (draw.random() < 0.1), role, text))
    return rows


def grouped(rows):
    found = {}
    for key, *turn in rows:
        found.setdefault(key, []).append(tuple(turn))
    return found


def test_repairs_equal_a_search_of_all_edits(spark):
    rows = made_up(5, 1500)
    got = {r[0]: tuple(r)[1:] for r in repair_report(spark.createDataFrame(rows, COLUMNS).repartition(5)).collect()}
    assert got == {key: plain(turns) for key, turns in grouped(rows).items()}


def test_repaired_turns_follow_the_pattern(spark):
    rows = made_up(6, 200)
    left = repaired(spark.createDataFrame(rows, COLUMNS)).filter("edit != 'D'").groupBy("conv_id").agg(
        F.concat_ws("", F.array_sort(F.collect_list(F.struct("place", F.substring("role", 1, 1).alias("initial"))))["initial"]).alias("roles")
    )
    assert left.filter("roles NOT RLIKE '^s?(ua)+$'").count() == 0 and left.count() > 150


def test_turns_wait_no_longer_than_they_must(spark):
    # A sound conversation is final turn by turn; one of user turns only stays open to its end, beyond what memory may hold.
    search = dialogue_repair._Search()
    assert max(len(search.survivors) for k in range(10_000) if search.step("ua"[k % 2], None) is not None) <= 4
    left, node = 0, next(iter(search.survivors.values()))[2]
    while node.parent:
        left, node = left + 1, node.parent
    assert left <= 4
    rows = spark.range(20_000).selectExpr("7L AS conv_id", "id AS turn", "'user' AS role", "concat(repeat('word ', 200), id, '.') AS text")
    report = repair_report(rows).first()
    assert (report.cost, report.illegal, len(report.audit)) == (30_000, 19_999, 20_000)


def test_odd_rows(spark):
    rows = [(None, None, None, None), (1, 3, "user", "long " * 200_000 + "."), (1, 3, "user", "long " * 200_000 + "."), (2, 0, "user", "Hi."), (2, 9, "assistant", "Hi.")]
    frame = spark.createDataFrame(rows, COLUMNS)
    for name in ("key", "place", "edit", "fault", "cost"):
        frame = frame.withColumn(name, F.lit("clash"))
    got = {r[0]: tuple(r)[1:] for r in repair_report(frame).collect()}
    assert got == {key: plain(turns) for key, turns in grouped(rows).items()}
    assert got[2][:7] == (8, 0, 0, 0, 0, 0, "KK")
    assert repair_report(frame.limit(0)).count() == 0

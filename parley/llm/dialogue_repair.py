"""Repairs the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn.
Every turn is kept, given the role that is due, or deleted, and empty turns may be inserted anywhere.  ``COSTS`` says what
each edit costs; a blank or repeated turn must go, and a truncated one costs extra where it stays.  Of equally cheap repairs
the one whose edit letters come first in ASCII order is taken.

The search is Viterbi's: per role written last, the best edits so far survive.  The edits form a tree of back pointers; a node
that no survivor needs goes, and once all survivors descend from one node, the edits up to it are final and leave the task.
Survivors of equal cost are compared by all their edits since they parted.  Two of them never start with one another, so their order
is settled where they part and only has to be remembered.  A task reads its conversations in order, one turn at a time,
and holds only what is not final yet: edits in memory, turns in a file of its own beyond a few megabytes.  All turns of a
conversation go through one task, since each edit depends on those before it.

A null text is blank, and a null role is none of the known ones.  Turns without a number come first; turns of the same number are
ordered by role, then text.  A null key is a conversation of its own.  An empty table gives an empty result; other columns
are not read.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What a truncated turn costs unless it is deleted.
TRUNCATED_COST = 3

#: The role that may follow the last one written, by first letters; "" stands for the start.
DUE = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
#: A complete conversation ends in one of these states.
ENDS = ("", "a")
#: Any survivor can take the place of any other, whatever follows, for two edits; one that is dearer by more is lost.
SLACK = 7

BLANKS = " \t\n\v\f\r"
BATCH_BYTES = 4 << 20
BATCH_ROWS = 5_000


class _Edits:
    """A node of the tree: the edits made since its parent."""

    __slots__ = ("parent", "letters", "children")

    def __init__(self, parent: _Edits | None, letters: str):
        self.parent, self.letters, self.children = parent, letters, []
        if parent:
            parent.children.append(self)


@lru_cache
def _moves(state: str, initial: str | None, fault: str | None) -> list[tuple[str, int, str]]:
    """All edits worth trying at one turn, or at the end (no initial): the next state, cost and letters."""
    found = []
    for inserted in range(3):
        cost, letters = COSTS[INSERT] * inserted, INSERT * inserted
        if initial is None:
            if state in ENDS:
                found.append((state, cost, letters))
        else:
            found.append((state, cost + COSTS[DELETE], letters + DELETE))
            if fault not in ("blank", "duplicate"):
                stays = cost + (TRUNCATED_COST if fault == "truncated" else 0)
                found.append((DUE[state], stays + COSTS[REROLE], letters + REROLE))
                if initial == DUE[state] or (initial == "s" and state == ""):
                    found.append((initial, stays + COSTS[KEEP], letters + KEEP))
        state = DUE[state]
    return found


class _Search:
    """The survivors of one conversation; ``step`` and ``finish`` return the edits that became final."""

    def __init__(self) -> None:
        self.top = _Edits(None, "")
        #: Per state the cost, the place in ASCII order and the last node of the survivor.
        self.survivors = {"": (0, 0, self.top)}

    def step(self, initial: str | None, fault: str | None) -> str:
        best: dict[str, tuple[int, int, str, _Edits]] = {}
        for state, (cost, place, node) in self.survivors.items():
            for after, more, letters in _moves(state, initial, fault):
                if after not in best or (cost + more, place, letters) < best[after][:3]:
                    best[after] = (cost + more, place, letters, node)
        if initial is None:
            best = {"": min(best.values(), key=lambda b: b[:3])}
        cheapest = min(b[0] for b in best.values())
        kept = sorted((b[1], b[2], state) for state, b in best.items() if b[0] <= cheapest + SLACK)
        before = [node for _, _, node in self.survivors.values()]
        self.survivors = {
            state: (best[state][0] - cheapest, place, _Edits(best[state][3], letters)) for place, (_, letters, state) in enumerate(kept)
        }
        for node in before:
            while not node.children and node.parent:
                node.parent.children.remove(node)
                node = node.parent
        final = []
        while len(self.top.children) == 1:
            self.top = self.top.children[0]
            self.top.parent = None
            final.append(self.top.letters)
        return "".join(final)

    def finish(self) -> str:
        return self.step(None, None)


class _Waiting:
    """Turns whose edit is not final, first in first out; beyond ``BATCH_BYTES`` they lie in a file that goes with the task."""

    def __init__(self) -> None:
        self.file, self.read_at, self.count = tempfile.SpooledTemporaryFile(BATCH_BYTES), 0, 0

    def put(self, turn: tuple) -> None:
        self.file.seek(0, 2)
        pickle.dump(turn, self.file)
        self.count += 1

    def take(self) -> tuple:
        self.file.seek(self.read_at)
        turn = pickle.load(self.file)
        self.read_at, self.count = self.file.tell(), self.count - 1
        if not self.count:
            self.file.seek(0)
            self.file.truncate()
            self.read_at = 0
        return turn


def _edited(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Turns (key, turn, role, text, fault), conversation by conversation, with the edits of the cheapest repair."""
    search, waiting, key, place, written = None, _Waiting(), None, 0, ""

    def done(letters: str) -> Iterator[tuple]:
        nonlocal place, written
        for edit in letters:
            turn, found_role, text, fault = (None, None, "", None) if edit == INSERT else waiting.take()
            role = found_role
            if edit in (INSERT, REROLE):
                role = ROLES[DUE[written]]
            if edit != DELETE:
                written = role[:1]
            yield key, place, edit, fault, turn, found_role, role, text
            place += 1

    for row_key, turn, role, text, fault in rows:
        if search is None or row_key != key:
            if search:
                yield from done(search.finish())
            search, key, place, written = _Search(), row_key, 0, ""
        waiting.put((turn, role, text, fault))
        initial = (role or "")[:1]
        yield from done(search.step(initial if initial in DUE else "", fault))
    if search:
        yield from done(search.finish())


def _mapped(rows: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]], schema: T.StructType) -> DataFrame:
    """Sends all rows of a partition, in order, through a function of one row after the other."""

    kinds = to_arrow_schema(schema)

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), kinds)], schema=kinds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        size = 0
        for row in function(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))):
            out.append(row)
            size += sum(len(v) for v in row if isinstance(v, str))
            if size > BATCH_BYTES or len(out) >= BATCH_ROWS:
                yield packed(out)
                out, size = [], 0
        if out:
            yield packed(out)

    return rows.mapInArrow(run, schema)


def repaired(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per edit: the key, ``place`` (from 0), ``edit``, ``fault``, ``turn``, ``found_role``, ``role`` and ``text``.

    ``role`` is the one after the repair.  The repaired conversation is all rows but those deleted, by place.  A turn's ``fault``
    is ``blank``, ``duplicate`` (role and text of an earlier turn), ``truncated`` (no closing mark) or null.
    """
    rows = turns.select(F.col(key).alias("key"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text")).repartition("key")
    earlier = F.row_number().over(Window.partitionBy("key", "role", "text").orderBy("turn")) > 1
    written = F.rtrim(F.coalesce("text", F.lit("")), F.lit(BLANKS))
    fault = F.when(written == "", "blank").when(earlier, "duplicate").when(~F.right(written, F.lit(1)).isin(".", "!", "?"), "truncated")
    ordered = rows.withColumn("fault", fault).sortWithinPartitions("key", "turn", "role", "text")
    kinds = rows.schema
    schema = T.StructType([T.StructField("key", kinds["key"].dataType), T.StructField("place", T.LongType())])
    for name in ("edit", "fault"):
        schema = schema.add(name, "string")
    schema = schema.add("turn", kinds["turn"].dataType)
    for name in ("found_role", "role", "text"):
        schema = schema.add(name, "string")
    return _mapped(ordered, _edited, schema).withColumnRenamed("key", key)


def _reported(edits: Iterator[tuple]) -> Iterator[tuple]:
    key, seen = None, None
    for row_key, _, edit, fault, turn, found_role, role, text in edits:
        if seen is None or row_key != key:
            if seen:
                yield key, *seen.row()
            key, seen = row_key, _Report()
        seen.add(edit, fault, turn, found_role, role, text)
    if seen:
        yield key, *seen.row()


class _Report:
    """Counts over the edits of one conversation."""

    def __init__(self) -> None:
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.first = self.last = self.before = None
        self.turns = self.illegal = self.cost = 0
        self.audit, self.digest, self.empty = [], hashlib.sha256(), True

    def add(self, edit, fault, turn, found_role, role, text) -> None:
        self.audit.append(edit)
        self.cost += COSTS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
        if edit != INSERT:
            if fault:
                self.faults[fault] += 1
            initial = (found_role or " ")[:1]
            self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
            self.before = initial
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.turns = turn, self.turns + 1
        if edit != DELETE:
            self.digest.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = 0 if self.last is None else self.last - self.first + 1 - self.turns
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def repair_report(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: missing turn numbers, faults, adjacent roles that may not follow each other, and its repair.

    ``audit`` holds the letters of all edits and ``repaired_sha256`` digests the repaired turns (``role:text``, one per line).
    """
    edits = repaired(turns, key, turn, role, text)
    schema = T.StructType([T.StructField(key, edits.schema[key].dataType)])
    for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"):
        schema = schema.add(name, "long")
    # The edits of a conversation leave their task together and in order, so they are counted on the way.
    return _mapped(edits, _reported, schema.add("audit", "string").add("repaired_sha256", "string"))

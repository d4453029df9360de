"""Remove every byte of long strings that occur more than once in the corpus, by prefix-free parsing.

A rolling hash marks trigger places, which depend only on the eight bytes before them.  They cut every text
into phrases, and equal strings are cut alike.  The order of two places in the corpus then follows from the rest
of the phrase they stand in, and beyond it from the phrases that come next.  Only the first ``LENGTH`` bytes
matter here, so places need not be ranked: it is enough to know which of them are equal that far.

That is settled phrase by phrase.  All places of one stretch have the same whole phrases in the string that
starts there.  Stretches are grouped by these phrases.

- Alone in its group: no string that starts in the stretch occurs elsewhere.
- All of its group equal from the first place to the end of the last string: each of them occurs elsewhere.
- Otherwise the parts of phrases at the two ends decide, and the strings are compared place by place.

Repetitive text mostly falls under the second case, so the third is left with the borders of repeats.

Texts are UTF-8 bytes, a null text is empty, and no string crosses from one text to the next.  Shorter texts
are never cut.  Rows with equal keys are texts of their own.  Strings are told apart by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from parley.llm import texts
from parley.llm.lookups import Lookups, Question, groups, rows_of

LENGTH = 400
TRIGGER_BYTES = 8
#: A trigger stands after one in so many places, a power of two.
PHRASE_BYTES = 64

ALONE, EQUAL, OPEN = 0, 1, 2


class Slice:
    """The stretches of some texts: ``low`` to ``high`` are places whose strings have the same whole phrases."""

    def __init__(self, rows: pa.RecordBatch):
        self.data, self.limits = texts.text_bytes(rows.column("text"))
        n = len(self.data)
        up, self.down = texts.powers(n + 1)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(texts.BYTE_VALUE[self.data] * up[:n], out=self.sums[1:])
        grams = np.ndarray(max(0, n - TRIGGER_BYTES + 1), "<u8", np.ascontiguousarray(self.data), strides=(1,)) if n >= TRIGGER_BYTES else np.zeros(0, np.uint64)
        shift = np.uint64(64 - (PHRASE_BYTES.bit_length() - 1))
        triggers = np.flatnonzero((grams * np.uint64(0x9E3779B97F4A7C15)) >> shift == 0) + TRIGGER_BYTES
        long = np.diff(self.limits) >= LENGTH
        begins, ends = self.limits[:-1][long], self.limits[1:][long] - LENGTH + 1
        cuts = np.unique(np.concatenate([triggers - TRIGGER_BYTES + 1, triggers - LENGTH, begins, ends]))
        text = np.searchsorted(begins, cuts, side="right") - 1
        inside = np.flatnonzero((text >= 0) & (cuts < np.append(ends, 0)[text]))
        self.low, self.high = cuts[inside], np.append(cuts, 0)[inside + 1]
        bounds = np.append(triggers, n + LENGTH + 1)
        first = bounds[np.searchsorted(triggers, self.low + TRIGGER_BYTES)]
        last = np.append(triggers, -1)[np.searchsorted(triggers, self.low + LENGTH, side="right") - 1]
        self.parsed = first <= last
        self.first, self.last = first[self.parsed], last[self.parsed]

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return texts.mix((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(np.uint64))

    def phrases(self) -> tuple[np.ndarray, np.ndarray]:
        """Of each parsed stretch: its whole phrases, and everything from its first place to its last string's end."""
        low, high = self.low[self.parsed], self.high[self.parsed]
        return self.hashes(self.first, self.last), self.hashes(low, high - 1 + LENGTH)

    def places(self, chosen: np.ndarray) -> np.ndarray:
        """All places in the chosen stretches."""
        low, size = self.low[chosen], (self.high - self.low)[chosen]
        return np.repeat(low - np.append(0, np.cumsum(size)[:-1]), size) + np.arange(size.sum())


def _slices(part: pa.Table) -> Iterator[Slice]:
    return (Slice(rows) for rows in rows_of(part))


def _joined(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)


def _phrase_question(part: pa.Table, _: list[np.ndarray]) -> Question:
    found = [s.phrases() for s in _slices(part)]
    phrases, whole = _joined([f[0] for f in found]), _joined([f[1] for f in found])
    order, first, count = groups(whole)
    return phrases[order][first], [whole[order][first], (count > 1).astype(np.uint8)]


def _phrase_answer(keys: np.ndarray, _: np.ndarray, further: list[np.ndarray]) -> np.ndarray:
    """For each stretch sent: ``EQUAL`` if it occurs twice, plus ``OPEN`` if others have its phrases only."""
    whole, several = further
    order, first, count = groups(whole)
    twice = np.zeros(len(keys), bool)
    twice[order] = np.repeat((count > 1) | (np.maximum.reduceat(several[order], first) > 0), count)
    order, first, count = groups(keys)
    ordered = whole[order]
    differ = np.empty(len(keys), bool)
    differ[order] = np.repeat(np.minimum.reduceat(ordered, first) != np.maximum.reduceat(ordered, first), count)
    return twice * EQUAL + differ * OPEN


def _states(slices: list[np.ndarray], answers: np.ndarray) -> list[np.ndarray]:
    """The answers, put back from distinct stretches to all of them, by slice."""
    whole = _joined(slices)
    order, _, count = groups(whole)
    states = np.zeros(len(whole), np.uint8)
    states[order] = np.repeat(answers, count)
    return np.split(states, np.cumsum([len(s) for s in slices])[:-1]) if slices else []


def _open_places(part: Slice, states: np.ndarray) -> np.ndarray:
    """Places to compare one by one: in open stretches, and where a string has no whole phrase."""
    chosen = np.ones(len(part.low), bool)
    chosen[part.parsed] = states & OPEN > 0
    return part.places(chosen)


def _place_question(part: pa.Table, answers: list[np.ndarray]) -> Question:
    states = _states([s.phrases()[1] for s in _slices(part)], answers[0])
    found = []
    for piece, state in zip(_slices(part), states):
        places = _open_places(piece, state)
        found.append(piece.hashes(places, places + LENGTH))
    strings = _joined(found)
    order, first, count = groups(strings)
    return strings[order][first], [(count > 1).astype(np.uint8)]


def _place_answer(keys: np.ndarray, _: np.ndarray, further: list[np.ndarray]) -> np.ndarray:
    order, first, count = groups(keys)
    out = np.zeros(len(keys), np.uint8)
    out[order] = np.repeat((count > 1) | (np.maximum.reduceat(further[0][order], first) > 0), count)
    return out


def _cut(part: pa.Table, answers: list[np.ndarray], digest: bool) -> pa.Table:
    states = _states([s.phrases()[1] for s in _slices(part)], answers[0])
    strings = [np.zeros(0, np.uint64)]
    for piece, state in zip(_slices(part), states):
        places = _open_places(piece, state)
        strings.append(piece.hashes(places, places + LENGTH))
    repeated = _states(strings, answers[1])[1:]
    keys, sizes, gone, spans, kept = [], [], [], [], []
    for rows, state, again in zip(rows_of(part), states, repeated):
        piece = Slice(rows)
        settled = np.zeros(len(piece.low), bool)
        settled[piece.parsed] = state == EQUAL
        starts = np.concatenate([piece.places(settled), _open_places(piece, state)[again > 0]])
        removed = texts.covered(starts, LENGTH, len(piece.data))
        begins = removed.copy()
        begins[1:] &= ~removed[:-1]
        inner = piece.limits[:-1][np.diff(piece.limits) > 0]
        begins[inner] = removed[inner]
        keys.append(rows.column("key"))
        sizes.append(np.diff(piece.limits))
        gone.append(np.diff(np.append(0, np.cumsum(removed))[piece.limits]))
        spans.append(np.diff(np.append(0, np.cumsum(begins))[piece.limits]))
        for start, end in zip(piece.limits[:-1], piece.limits[1:]):
            left = piece.data[start:end][~removed[start:end]].tobytes()
            kept.append(hashlib.sha256(left).hexdigest() if digest else left)
    columns = {"n_bytes": sizes, "n_removed": gone, "n_spans": spans}
    return pa.table(
        {"doc_id": pa.chunked_array(keys)}
        | {name: pa.array(np.concatenate(values), pa.int64()) for name, values in columns.items()}
        | {"kept_sha256" if digest else "kept": pa.array(kept, pa.string() if digest else pa.binary())}
    )


def _lookups(documents: DataFrame, key: str, text: str) -> Lookups:
    lookups = Lookups(documents, key, text)
    lookups.ask(_phrase_question, _phrase_answer, np.uint8, (np.uint64, np.uint8), key_kind=np.uint32)
    lookups.ask(_place_question, _place_answer, np.uint8, (np.uint8,))
    return lookups


def without_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and ``kept``, the bytes left.  The key must be an integer."""
    rows = _lookups(documents, key, text).finish(lambda part, answers: _cut(part, answers, False), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return rows.withColumnRenamed("doc_id", key)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's bytes, how many lie in repeated strings, and a digest of the rest."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return _lookups(documents, "doc_id", "text").finish(
        lambda part, answers: _cut(part, answers, True), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )

"""Remove passages that an earlier document already holds, found through anchors of fixed blocks.

A passage of thirteen words covers at least one of the seven-word blocks that lie end to end in any
document that holds it.  These blocks are the reference index; every seven-word run of every document,
at each of its words, is a probe.  A block and a probe of equal words anchor a possible repeat.  Around the
anchors, hits are extended to whole thirteen-word passages, and each is looked up for the smallest key
of a document that has it.  Overlapping passages join to maximal repeats.

Words are longest runs of non-blank characters, unchanged.  Null and empty texts have none.  Of rows
with equal keys none is earlier than the other.  Passages are told apart by 64-bit hashes of their words.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from parley.llm import texts
from parley.llm.lookups import Lookups, Question, groups, rows_of

PASSAGE_WORDS = 13
BLOCK_WORDS = 7

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_NONE = np.iinfo(np.int64).max


def _words(part: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of a part: the word hashes, the words before each document, and the documents' keys."""
    hashes, before, keys = [], [np.zeros(1, np.int64)], []
    for rows in rows_of(part):
        found, limits = texts.words(*texts.text_bytes(rows.column("text")))
        hashes.append(found)
        before.append(limits[1:] + before[-1][-1])
        keys.append(rows.column("key").fill_null(_NONE).to_numpy(zero_copy_only=False))
    return np.concatenate(hashes), np.concatenate(before), np.concatenate(keys)


def _runs(hashes: np.ndarray, before: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of words that stay in one document, and where they start."""
    owner = np.repeat(np.arange(len(before) - 1), np.diff(before))
    runs = texts.rolling(hashes, width)
    starts = np.flatnonzero(owner[: len(runs)] == owner[width - 1 :]) if len(runs) else np.zeros(0, np.int64)
    return runs[starts], starts


def _anchor_question(part: pa.Table, _: list[np.ndarray]) -> Question:
    hashes, before, _ = _words(part)
    runs, starts = _runs(hashes, before, BLOCK_WORDS)
    owner = np.searchsorted(before, starts, side="right") - 1
    block = (starts - before[owner]) % BLOCK_WORDS == 0
    order, first, count = groups(runs)
    if not len(first):
        return runs, [np.zeros(0, np.uint8)]
    indexed = np.logical_or.reduceat(block[order], first)
    return runs[order][first], [indexed.astype(np.uint8) + 2 * (count > 1).astype(np.uint8)]


def _anchor_answer(keys: np.ndarray, _: np.ndarray, further: list[np.ndarray]) -> np.ndarray:
    """1 where some document has the run as a block and it occurs at least twice."""
    order, first, count = groups(keys)
    seen = np.bitwise_or.reduceat(further[0][order], first)
    anchored = (seen & 1 > 0) & ((count > 1) | (seen & 2 > 0))
    out = np.zeros(len(keys), np.uint8)
    out[order] = np.repeat(anchored, count)
    return out


def _candidates(part: pa.Table, anchored: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Passages that hold an anchor: hashes and starts; with the words before each document and the keys."""
    hashes, before, keys = _words(part)
    runs, starts = _runs(hashes, before, BLOCK_WORDS)
    order, _, count = groups(runs)
    hit = np.zeros(len(runs), bool)
    hit[order] = np.repeat(anchored > 0, count)
    anchors = np.zeros(len(hashes) + 1, np.int64)
    anchors[starts[hit] + 1] = 1
    total = np.cumsum(anchors)
    passages, at = _runs(hashes, before, PASSAGE_WORDS)
    near = total[at + PASSAGE_WORDS - BLOCK_WORDS + 1] > total[at]
    return passages[near], at[near], before, keys


def _passage_question(part: pa.Table, answers: list[np.ndarray]) -> Question:
    passages, at, before, keys = _candidates(part, answers[0])
    order, first, _ = groups(passages)
    owner = keys[np.searchsorted(before, at, side="right") - 1]
    least = np.minimum.reduceat(owner[order], first) if len(first) else np.zeros(0, np.int64)
    return passages[order][first], [least]


def _least_key(keys: np.ndarray, _: np.ndarray, further: list[np.ndarray]) -> np.ndarray:
    order, first, count = groups(keys)
    out = np.empty(len(keys), np.int64)
    out[order] = np.repeat(np.minimum.reduceat(further[0][order], first), count)
    return out


def _without_repeats(part: pa.Table, answers: list[np.ndarray]) -> pa.Table:
    passages, at, before, keys = _candidates(part, answers[0])
    order, _, count = groups(passages)
    least = np.empty(len(passages), np.int64)
    least[order] = np.repeat(answers[1], count)
    repeated = at[keys[np.searchsorted(before, at, side="right") - 1] > least]
    removed = texts.covered(repeated, PASSAGE_WORDS, int(before[-1]))
    n_removed = np.diff(np.append(0, np.cumsum(removed))[before])
    kept, number = [], 0
    owners = []
    for rows in rows_of(part):
        owners.append(rows.column("key"))
        for text in rows.column("text").to_pylist():
            words = _WORD.findall(text or "")
            if n_removed[number]:
                gone = removed[before[number] : before[number + 1]]
                words = [w for w, g in zip(words, gone.tolist()) if not g]
            kept.append(" ".join(words))
            number += 1
    return pa.table(
        {"key": pa.chunked_array(owners), "n_words": pa.array(np.diff(before), pa.int64()), "n_removed": pa.array(n_removed, pa.int64()), "kept_text": pa.array(kept, pa.string())}
    )


def _lookups(documents: DataFrame, key: str, text: str) -> Lookups:
    lookups = Lookups(documents, key, text)
    lookups.ask(_anchor_question, _anchor_answer, np.uint8, (np.uint8,), key_kind=np.uint32)
    lookups.ask(_passage_question, _least_key, np.int64, (np.int64,))
    return lookups


def without_repeated_passages(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key, ``n_words``, ``n_removed`` and ``kept_text``: the words left, joined by single spaces.

    The key must be an integer.  A row with a null key counts as later than all others.
    """
    return _lookups(documents, key, text).finish(_without_repeats, "key long, n_words long, n_removed long, kept_text string").withColumnRenamed("key", key)


def _digested(part: pa.Table, answers: list[np.ndarray]) -> pa.Table:
    kept = _without_repeats(part, answers)
    digests = [hashlib.sha256(t.encode()).hexdigest() for t in kept.column("kept_text").to_pylist()]
    kept = kept.rename_columns(["doc_id", *kept.column_names[1:]])
    return kept.drop_columns(["kept_text"]).append_column("kept_sha256", pa.array(digests, pa.string()))


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words, how many an earlier document already has, and a digest of the rest."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return _lookups(documents, "doc_id", "text").finish(_digested, "doc_id long, n_words long, n_removed long, kept_sha256 string")

"""Questions that parts of a corpus ask about all of it, answered through one exchange each.

Documents lie in parts of a few megabytes.  A part reduces its texts to distinct 64-bit keys, each once
however often the part has it, and sends every key to the bucket it belongs to.  A bucket sees the keys of
all parts and answers each with one number.  Answers come back in the order of the questions, which the part
works out again from its texts, so neither keys nor places travel back.  A key that a third of all documents
have reaches its bucket once from each part.

All exchanges of the texts by part are alike, so Spark shuffles the texts once and reuses that shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm import texts

PART_BYTES = 4 << 20
LEAST_PARTS = 24

#: The keys of a question, in order, and further arrays with an entry for each key.
Question = tuple[np.ndarray, list[np.ndarray]]
#: From a part's documents and its earlier answers to its next question.
Ask = Callable[[pa.Table, list[np.ndarray]], Question]
#: From the keys of a bucket, the number of the part that sent each, and the further arrays to the answers.
Answer = Callable[[np.ndarray, np.ndarray, list[np.ndarray]], np.ndarray]


def in_parts(documents: DataFrame, key: str, text: str) -> tuple[DataFrame, int]:
    """``part, key, text`` and the number of parts, which follows from the bytes of all texts."""
    documents = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(LEAST_PARTS, size // PART_BYTES)
    return documents.select(F.pmod(F.xxhash64("key", F.octet_length("text")), F.lit(count)).cast("int").alias("part"), "key", "text"), count


def rows_of(part: pa.Table) -> Iterator[pa.RecordBatch]:
    """The documents of a part in slices, always in the same order."""
    return texts.slices(iter(part.sort_by([("key", "ascending"), ("text", "ascending")]).combine_chunks().to_batches()), "text")


def _order(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    bucket = (((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


class Lookups:
    """A chain of questions over one corpus; each may use the answers to those before it."""

    def __init__(self, documents: DataFrame, key: str = "doc_id", text: str = "text"):
        self.parts, self.count = in_parts(documents, key, text)
        self.asked: list[tuple[Ask, np.dtype]] = []
        self.answers: DataFrame | None = None

    def _replay(self) -> Callable[[pa.Table, pa.Table | None], list[np.ndarray]]:
        """A function that puts a part's stored answers into the order of its questions."""
        asked, buckets = list(self.asked), self.count

        def replay(part: pa.Table, stored: pa.Table | None) -> list[np.ndarray]:
            found: dict[tuple[int, int], bytes] = {}
            if stored is not None:
                found = {(level, bucket): data for level, bucket, data in zip(*(stored.column(c).to_pylist() for c in ("level", "bucket", "data")))}
            answers: list[np.ndarray] = []
            for level, (ask, kind) in enumerate(asked):
                keys, _ = ask(part, answers)
                order, _ = _order(keys, buckets)
                replies = [np.frombuffer(found[level, b], kind) for b in range(buckets) if (level, b) in found]
                placed = np.zeros(len(keys), kind)
                if len(keys):
                    placed[order] = np.concatenate(replies)
                answers.append(placed)
            return answers

        return replay

    def _over_parts(self, work: Callable[[pa.Table, list[np.ndarray]], pa.Table], schema: str) -> DataFrame:
        if self.answers is None:
            return self.parts.groupBy("part").applyInArrow(lambda part: work(part, []), schema)
        replay = self._replay()
        both = self.parts.groupBy("part").cogroup(self.answers.groupBy("part"))
        return both.applyInArrow(lambda part, stored: work(part, replay(part, stored)), schema)

    def ask(self, question: Ask, answer: Answer, kind: type = np.uint8, extras: tuple[type, ...] = (), key_kind: type = np.uint64) -> None:
        """Adds a question.  ``kind`` is the type of an answer, ``extras`` those of the further arrays.

        A question that only narrows a later one may send the lower half of its keys (``key_kind`` uint32): the
        bucket has used the upper half, and the few keys taken for each other do no harm.
        """
        level, buckets = len(self.asked), self.count
        names = ["keys", *(f"extra_{k}" for k in range(len(extras)))]

        def send(part: pa.Table, answers: list[np.ndarray]) -> pa.Table:
            keys, further = question(part, answers)
            order, limits = _order(keys, buckets)
            some = np.flatnonzero(np.diff(limits))
            columns = [[values[order[limits[b] : limits[b + 1]]].tobytes() for b in some] for values in (keys.astype(key_kind), *further)]
            number = part.column("part")[0].as_py() if part.num_rows else 0
            return pa.table(
                {"bucket": pa.array(some, pa.int32()), "part": pa.array([number] * len(some), pa.int32())}
                | {name: pa.array(c, pa.binary()) for name, c in zip(names, columns)}
            )

        def settle(sent: pa.Table) -> pa.Table:
            keys, *further = (
                [np.frombuffer(data, t) for data in sent.column(name).to_pylist()] for name, t in zip(names, (key_kind, *extras))
            )
            sizes = [len(k) for k in keys]
            sender = np.repeat(np.arange(len(keys)), sizes)
            replies = answer(np.concatenate(keys), sender, [np.concatenate(f) for f in further]).astype(kind)
            data = [r.tobytes() for r in np.split(replies, np.cumsum(sizes)[:-1])]
            return pa.table(
                {"part": sent.column("part"), "level": pa.array([level] * len(data), pa.int32()), "bucket": sent.column("bucket"), "data": pa.array(data, pa.binary())}
            )

        sent = self._over_parts(send, "bucket int, part int, " + ", ".join(f"{n} binary" for n in names))
        replies = sent.groupBy("bucket").applyInArrow(settle, "part int, level int, bucket int, data binary")
        self.answers = replies if self.answers is None else self.answers.unionAll(replies)
        self.asked.append((question, np.dtype(kind)))

    def finish(self, work: Callable[[pa.Table, list[np.ndarray]], pa.Table], schema: str) -> DataFrame:
        """The rows that ``work`` makes of each part and its answers."""
        return self._over_parts(work, schema)


def groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that sorts the keys, where each distinct key begins in it, and each one's number of entries."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(keys) else np.zeros(0, np.int64)
    return order, first, np.diff(np.append(first, len(keys)))

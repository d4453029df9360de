"""Find benchmark passages in documents, also when a few characters were changed.

The q-gram lemma: a passage of m bytes and a copy of it within k edits share at least
``m - q + 1 - k * q`` of their q-grams, and all of them lie near one diagonal, that is, at nearly the
same distance between place in the text and place in the passage.  Shared q-grams are counted in
overlapping bands of diagonals.  Only bands that reach the bound are aligned, within the band.

A benchmark text of more than ``PART_BYTES`` is a passage as a whole and also in parts of ``PART_BYTES``, each half
over the next.  So a document that quotes ``1.5 * PART_BYTES`` of it in one piece is found.

Case and the kind of blank do not matter.  The edit budget is ``ERROR_RATE`` of the passage.
Benchmark texts are the query set: they go to the documents in blocks of at most ``BLOCK_BYTES``, parts
included, or one longer text.  Each block takes one pass over the documents.  If there are several, the rows found
are stored block by block, so the driver never holds more than a few blocks.  A null or empty document holds no passage.  Null
benchmark texts, and those under ``Q`` bytes, which chance alone would match, are not looked for; ``not_searched``
lists them.
Repeated benchmark rows are found once each, repeated documents each on their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm import texts
from parley.plans.common import work_root

Q = 8
ERROR_RATE = 0.08
PART_BYTES = 200
BLOCK_BYTES = 4 << 20
TABLE_BITS = 22

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A") : ord("Z") + 1] += 32
_PLAIN[[9, 10, 11, 12, 13]] = 32

#: The lower case of each character that takes two bytes in UTF-8, if that takes two as well.
_LOWER = np.array([ord(low) if len(low) == 1 and "\x80" <= low < "\u0800" else k for k, low in enumerate(chr(k).lower() for k in range(0x800))])


def plain(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes in lower case with plain blanks.  No place moves."""
    out = _PLAIN[data]
    first = np.flatnonzero((data >= 0xC2) & (data < 0xE0))
    lower = _LOWER[(data[first].astype(np.int64) & 0x1F) << 6 | data[first + 1] & 0x3F]
    out[first], out[first + 1] = 0xC0 | lower >> 6, 0x80 | lower & 0x3F
    return out


def plain_bytes(text: str) -> np.ndarray:
    return plain(np.frombuffer(text.encode(), np.uint8))


def grams(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every place, as one number each."""
    n = max(0, len(data) - Q + 1)
    return np.ndarray(n, "<u8", np.ascontiguousarray(data), strides=(1,)) if n else np.zeros(0, np.uint64)


def edit_budget(length: int, rate: float = ERROR_RATE) -> int:
    """Edits allowed for a passage; fewer for a short one, whose q-grams they would all destroy."""
    return max(0, min(int(rate * length), (length - Q) // Q))


def pieces(data: np.ndarray) -> list[tuple[int, int]]:
    """The limits of a whole text and, if it is longer than a part, of its parts, which do not cut characters."""
    n = len(data)
    if n <= PART_BYTES:
        return [(0, n)]
    letters = np.append(np.flatnonzero(data & 0xC0 != 0x80), n)
    starts = np.append(np.arange(0, n - PART_BYTES, PART_BYTES // 2), n - PART_BYTES)
    low, high = (letters[np.searchsorted(letters, places, side="right") - 1] for places in (starts, starts + PART_BYTES))
    return [(0, n), *zip(low.tolist(), high.tolist())]


class PassageIndex:
    """The q-grams of one block of passages, for lookup from many places at once."""

    def __init__(self, items: list[tuple[tuple[int, int, int], np.ndarray]], rate: float):
        self.keys = [key for key, _ in items]
        self.passages = [passage for _, passage in items]
        sizes = np.array([len(p) for p in self.passages])
        self.budgets = np.array([edit_budget(n, rate) for n in sizes])
        self.least = sizes - Q + 1 - self.budgets * Q
        found = np.concatenate([grams(p) for p in self.passages])
        order = np.argsort(found, kind="stable")
        self.item = np.repeat(np.arange(len(items)), sizes - Q + 1)[order]
        self.place = np.concatenate([np.arange(n - Q + 1) for n in sizes])[order]
        self.grams, self.first, self.count = np.unique(found[order], return_index=True, return_counts=True)
        self.seen = np.zeros(1 << TABLE_BITS, bool)
        self.seen[self._slot(self.grams)] = True
        self.gap = int(sizes.max() + 4 * self.budgets.max() + 4)

    @staticmethod
    def _slot(values: np.ndarray) -> np.ndarray:
        return (values * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)

    def matches(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every q-gram shared with a passage: its place in the data, the passage and the place there."""
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for start in range(0, max(0, len(data) - Q + 1), texts.SLICE_BYTES):
            values = grams(data[start : start + texts.SLICE_BYTES + Q - 1])
            near = np.flatnonzero(self.seen[self._slot(values)])
            values = values[near]
            at = np.minimum(np.searchsorted(self.grams, values), len(self.grams) - 1)
            exact = self.grams[at] == values
            found.append((near[exact] + start, at[exact]))
        if not found:
            return (np.zeros(0, np.int64),) * 3
        where, at = (np.concatenate(x) for x in zip(*found))
        count = self.count[at]
        entry = np.repeat(self.first[at] - np.append(0, np.cumsum(count)[:-1]), count) + np.arange(count.sum())
        return np.repeat(where, count), self.item[entry], self.place[entry]

    def regions(self, data: np.ndarray, limits: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Text number, passage number and the limits of each region whose band meets the bound."""
        where, item, place = self.matches(data)
        if not len(where):
            return
        owner = np.searchsorted(limits, where, side="right") - 1
        # A gap between texts keeps their diagonals apart.
        diagonal = where + (owner + 1) * self.gap - place
        width = 2 * self.budgets[item] + 1
        band = diagonal // width
        span = int(band.max()) + 2
        bands, first, count = np.unique(item * span + band, return_index=True, return_counts=True)
        after = np.append(np.where(np.diff(bands) == 1, count[1:], 0), 0)
        for k in np.flatnonzero(count + after >= self.least[bands // span]):
            of, text = int(bands[k] // span), int(owner[first[k]])
            budget = int(self.budgets[of])
            low = int(bands[k] % span) * (2 * budget + 1) - (text + 1) * self.gap
            start = max(int(limits[text]), low - budget)
            end = min(int(limits[text + 1]), low + 2 * (2 * budget + 1) + len(self.passages[of]) + budget)
            yield text, of, start, end


def _padded_grams(data: np.ndarray, end: int) -> np.ndarray:
    """The eight bytes from every place and from the end; ``end`` is a byte that UTF-8 never has."""
    return grams(np.append(data, np.full(Q, end, np.uint8)))


def best_alignment(passage: np.ndarray, region: np.ndarray, budget: int | None = None) -> tuple[int, int] | None:
    """The fewest edits that turn the passage into some part of the region, and where the first such part ends.

    None if that takes more than ``budget`` edits (by default the passage's length, which always suffices).
    Only the band of diagonals that so few edits can reach is looked at.  For each number of edits, the band
    keeps how much of the passage is aligned at most on each diagonal, so the time grows with the edits needed.
    """
    size, budget = len(passage), len(passage) if budget is None else budget
    diagonals = np.arange(-budget, len(region) - size + budget + 1)
    if not len(diagonals) or diagonals[-1] < 0:
        return None
    ours, theirs = _padded_grams(passage, 0xFE), _padded_grams(region, 0xFF)
    limit = np.minimum(size, len(region) - diagonals)
    nowhere = -2 * size - 2
    reached = np.where((diagonals >= 0) & (limit >= 0), 0, nowhere)
    for edits in range(budget + 1):
        if edits:
            wider = np.concatenate([[nowhere], reached, [nowhere]])
            reached = np.minimum(np.maximum(np.maximum(reached, wider[2:]) + 1, wider[:-2]), limit)
        sliding = np.flatnonzero(reached >= 0)
        while len(sliding):
            at = reached[sliding]
            differ = (ours[at] ^ theirs[at + diagonals[sliding]]).view(np.uint8).reshape(-1, Q) != 0
            equal = np.where(differ.any(axis=1), differ.argmax(axis=1), Q)
            reached[sliding] += equal
            sliding = sliding[equal == Q]
        done = np.flatnonzero(reached == size)
        if len(done):
            return edits, size + int(diagonals[done[0]])
    return None


def align(passage: np.ndarray, region: np.ndarray, budget: int) -> tuple[int, int, int] | None:
    """Edits, start and end of the passage within the region, or None beyond the budget."""
    exact = region.tobytes().find(passage.tobytes())
    if exact >= 0:
        return 0, exact, exact + len(passage)
    found = best_alignment(passage, region, budget)
    if found is None:
        return None
    edits, end = found
    # No part that ends earlier is as close, so read backwards, the closest part begins at this end.
    _, length = best_alignment(passage[::-1], region[max(0, end - len(passage) - edits) : end][::-1], edits)
    return edits, end - length, end


def find_passages(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", rate: float = ERROR_RATE) -> DataFrame:
    """A row for each benchmark passage in a document: the key, ``item_id``, byte limits, edits and the part found.

    ``benchmark`` has ``item_id, text``, and ``item_start`` and ``item_end`` are byte limits in that text.  Of overlapping
    places of one text the closest is returned.  Parts are returned where the whole text is not found, from the left.
    """
    kind = documents.select(key).schema[0].dataType.simpleString()
    item_kind = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"`{key}` {kind}, item_id {item_kind}, start_byte long, end_byte long, edits int, item_start long, item_end long"
    source = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    spark = documents.sparkSession
    blocks = _blocks(benchmark)
    start = list(islice(blocks, 2))
    if not start:
        return spark.createDataFrame([], schema)
    if len(start) == 1:
        return source.mapInArrow(_searcher(start[0], rate), schema)
    folder = work_root(spark, "leaks")
    for block in chain(start, blocks):
        source.mapInArrow(_searcher(block, rate), schema).write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def not_searched(benchmark: DataFrame) -> DataFrame:
    """The benchmark rows that ``find_passages`` cannot look for: null texts and those under ``Q`` bytes."""
    return benchmark.filter(F.coalesce(F.octet_length("text"), F.lit(0)) < Q)


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, np.ndarray]]]:
    block, size = [], 0
    for row in benchmark.filter(F.octet_length("text") >= Q).select("item_id", "text").toLocalIterator():
        data = plain_bytes(row["text"])
        more = sum(high - low for low, high in pieces(data))
        if block and size + more > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((row["item_id"], data))
        size += more
    if block:
        yield block


def _searcher(block: list[tuple[int, np.ndarray]], rate: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = PassageIndex([((n, low, high), data[low:high]) for n, (_, data) in enumerate(block) for low, high in pieces(data)], rate)
        for part in texts.slices(batches, "text"):
            raw, limits = texts.text_bytes(part.column("text"))
            data = plain(raw)
            found: dict[tuple[int, int], tuple[list, list]] = {}
            for owner, of, start, end in index.regions(data, limits):
                hit = align(index.passages[of], data[start:end], int(index.budgets[of]))
                if hit is not None:
                    item, low, high = index.keys[of]
                    in_part = high - low < len(block[item][1])
                    first = start - int(limits[owner])
                    found.setdefault((owner, item), ([], []))[in_part].append((first + hit[1], first + hit[2], hit[0], low, high))
            rows = []
            for (owner, item), (whole, in_parts) in found.items():
                chosen: list[tuple[int, int, int, int, int]] = []
                for place in sorted(whole, key=lambda p: (p[2], p[0])) + sorted(in_parts):
                    if all(place[1] <= other[0] or other[1] <= place[0] for other in chosen):
                        chosen.append(place)
                rows += [(owner, block[item][0], *place) for place in sorted(chosen)]
            if rows:
                owners, items, starts, ends, edits, lows, highs = zip(*rows)
                longs = [pa.array(column, pa.int64()) for column in (starts, ends, lows, highs)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("key").take(pa.array(owners)), pa.array(items), *longs[:2], pa.array(edits, pa.int32()), *longs[2:]],
                    ["key", "item_id", "start_byte", "end_byte", "edits", "item_start", "item_end"],
                )

    return search


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage found in a document."""
    return find_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns whatever their names, that hold no benchmark passage."""
    leaking = find_passages(documents, benchmark).select("doc_id").distinct()
    return documents.join(leaking, "doc_id", "left_anti").select(*documents.columns)

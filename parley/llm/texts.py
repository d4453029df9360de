"""Vectorised text work inside Arrow batches: bytes, words and rolling hashes as numpy arrays.

Texts are handled as one run of UTF-8 bytes per slice of a batch.  Slices hold a few
megabytes, so the memory of a Python worker does not depend on the batch size Spark chose.
A word is a longest run of bytes other than the six ASCII blanks (space, tab to return).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_U = np.uint64
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _U(0x9E3779B97F4A7C15))
_STEP = 0xD1342543DE82EF95
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base modulo 2**64, and of its inverse."""
    if len(_powers[0]) < n:
        size = (n + 0xFFFFF) & ~0xFFFFF
        for k, base in enumerate((_STEP, pow(_STEP, -1, 1 << 64))):
            values = np.full(size, base, np.uint64)
            values[0] = 1
            _powers[k] = np.cumprod(values, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string or binary column, end to end, and each text's limits; a null is empty."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, limits, data = column.buffers()
    limits = np.frombuffer(limits, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    limits = limits.astype(np.int64)
    values = np.frombuffer(data, np.uint8)[limits[0] : limits[-1]] if data is not None and limits[-1] > limits[0] else np.zeros(0, np.uint8)
    return values, limits - limits[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of all batches, in slices whose texts hold about ``size`` bytes (one row at least)."""
    for batch in batches:
        _, limits = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(limits, limits[start] + size, side="right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def segment_hashes(data: np.ndarray, starts: np.ndarray, skip: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of each segment ``data[starts[k]:starts[k + 1]]``; bytes marked in ``skip`` count as absent.

    Skipped bytes must stand at the end of a segment.  Works through a few megabytes at a time.
    """
    out = np.empty(len(starts), np.uint64)
    limits = np.append(starts, len(data))
    k = 0
    while k < len(starts):
        end = max(k + 1, int(np.searchsorted(limits, limits[k] + SLICE_BYTES, side="right")) - 1)
        at, to = int(limits[k]), int(limits[end])
        up, down = powers(to - at)
        values = BYTE_VALUE[data[at:to]]
        if skip is not None:
            values[skip[at:to]] = 0
        values *= up
        local = starts[k:end] - at
        out[k:end] = mix(np.add.reduceat(values, local) * down[local])
        k = end
    return out


def words(data: np.ndarray, limits: np.ndarray, fold: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words before each text (one more at the end).

    With ``fold``, the letters A-Z count as a-z.
    """
    blank = _BLANK[data]
    begins = ~blank
    begins[1:] &= blank[:-1]
    first = limits[:-1][limits[:-1] < limits[1:]]
    begins[first] = ~blank[first]
    starts = np.flatnonzero(begins)
    before = np.searchsorted(starts, limits)
    if not len(starts):
        return np.zeros(0, np.uint64), before
    # Blanks after a word add nothing to its hash, so a segment may run on to the next word.
    return segment_hashes(_FOLD[data] if fold else data, starts, blank), before


def rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive values."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out *= _U(_STEP)
        out += hashes[k : k + n]
    return mix(out)


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Marks the positions below ``size`` that lie in a run of ``width`` from one of the distinct ``starts``."""
    steps = np.zeros(size, np.int32)
    steps[starts] = 1
    ends = starts + width
    steps[ends[ends < size]] -= 1
    return np.cumsum(steps) > 0

"""Arrow batches of text as numpy byte arrays, and vectorised hashes over them.

Batches are cut into slices of a few MB so that a worker's memory does not depend on how many long
texts happen to lie together; a single text longer than a slice is handled whole, on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000

_rng = np.random.default_rng(20240229)
#: One random odd 64-bit value per byte value, and odd multipliers for combining hashes.
BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
STEP = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Tab, line feed, vertical tab, form feed, carriage return and space.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_WORD_VALUES = np.where(IS_SPACE, np.uint64(0), BYTE_VALUES[_LOWER])


def as_text(column: pa.Array) -> pa.Array:
    """The column with nulls as empty strings."""
    return column.fill_null("") if column.null_count else column


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts back to back, and the offsets (one more than there are texts)."""
    column = as_text(column)
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], text: str | int = 1, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each slice has one text or at most ``limit`` bytes of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = buffers(batch.column(text))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(at, at[start] + limit, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def powers(n: int, base: int = int(STEP)) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, 4096), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the lower-cased words of every text, in order, and each text's first word's index.

    A word is a maximal run of bytes other than ASCII white space; only A-Z change case.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    solid = ~IS_SPACE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    edges = at[:-1][np.diff(at) > 0]
    first[edges] = solid[edges]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    # A byte counts by its place in the word: by its place in the whole array, divided by that of the word's start.
    values = _WORD_VALUES[data] * powers(len(data))
    hashes = np.add.reduceat(values, starts) * powers(len(data), pow(int(STEP), -1, 2**64))[starts]
    return mix(hashes), np.searchsorted(starts, at)

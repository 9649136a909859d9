"""Which texts contain which patterns, for any number of either.

A pattern is looked for by its first bytes, as many as the largest power of two that it has.  Texts are hashed at every
place for each of these few lengths; what hits no pattern's hash, by a table of fixed size, never leaves its task.  The
rest is joined with the patterns, and every pair that meets is compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hashes of patterns are marked in a table of 2**FILTER_BITS bits; Spark's bitmaps hold 2**15 bits each.
FILTER_BITS = 27
#: Bytes of text hashed at once.
SLICE_BYTES = 1_000_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_STEP), -1, 2**64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class _Hasher:
    """Hashes of all stretches of some length in a run of bytes; equal bytes have equal hashes wherever they stand."""

    def __init__(self, data: bytes):
        values = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _powers(_STEP, len(values)), dtype=np.uint64)])
        self.back = _powers(_BACK, len(values))

    def windows(self, length: int) -> np.ndarray:
        found = (self.sums[length:] - self.sums[: len(self.sums) - length]) * self.back[: max(len(self.sums) - length, 0)]
        found = (found ^ (found >> np.uint64(31))) * _STEP
        return (found ^ (found >> np.uint64(29))).view(np.int64)


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Patterns with the length and the hash by which they are looked for."""
    for b in batches:
        data = [p.encode() for p in b.column(1).to_pylist()]
        length = [1 << len(p).bit_length() - 1 for p in data]
        hashes = [int(_Hasher(p[:n]).windows(n)[0]) for p, n in zip(data, length)]
        yield pa.RecordBatch.from_arrays([*b.columns, pa.array(length, pa.int64()), pa.array(hashes, pa.int64())], ["item_id", "pattern", "length", "hash"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Ids and bytes of texts, about SLICE_BYTES at a time; a longer text comes alone."""
    ids, texts, size = [], [], 0
    for b in batches:
        for i, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
            data = text.encode()
            if texts and size + len(data) > SLICE_BYTES:
                yield ids, texts
                ids, texts, size = [], [], 0
            ids.append(i)
            texts.append(data)
            size += len(data)
    if texts:
        yield ids, texts


def substring_hits(docs: DataFrame, patterns: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                   pattern: str = "text") -> DataFrame:
    """(item_id, doc_id) once for every document whose text contains a pattern as an exact substring.

    Null ids, null texts and null or empty patterns give no rows.
    """
    spark = docs.sparkSession
    wanted = patterns.select(F.col(item_id).cast("long").alias("item_id"), F.col(pattern).alias("pattern")) \
        .where("item_id is not null and pattern != ''").mapInArrow(_prefixes, "item_id long, pattern string, length long, hash long")
    lengths = [r["length"] for r in wanted.select("length").distinct().collect()]  # powers of two
    cell = F.shiftrightunsigned("hash", 64 - FILTER_BITS) + 1
    marks = np.zeros((1 << FILTER_BITS - 15, 1 << 12), np.uint8)
    for r in wanted.groupBy(F.bitmap_bucket_number(cell).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits")).toLocalIterator():
        marks[r["part"] - 1] = np.frombuffer(r["bits"], np.uint8)
    shared = spark.sparkContext.broadcast(marks.ravel())
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null and text is not null")

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, run in _runs(batches):
            hasher, ends = _Hasher(b"".join(run)), np.cumsum([len(t) for t in run])
            for length in lengths:
                found = hasher.windows(length)
                cells = (found.view(np.uint64) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                at = np.flatnonzero(shared.value[cells >> 3] >> (cells & 7).astype(np.uint8) & 1)
                owner = np.searchsorted(ends, at, "right")
                inside = at + length <= ends[owner]
                pairs = np.unique(np.stack([owner[inside], found[at[inside]]]), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array([ids[o] for o in pairs[0].tolist()], pa.int64()), pa.array(np.full(pairs.shape[1], length)),
                                                  pa.array(pairs[1])], ["doc_id", "length", "hash"])

    met = texts.mapInArrow(look, "doc_id long, length long, hash long").join(wanted, ["length", "hash"]).select("item_id", "pattern", "doc_id").distinct()
    return met.join(texts, "doc_id").where(F.contains("text", "pattern")).select("item_id", "doc_id").distinct()

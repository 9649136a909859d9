"""Approximate counts of 64-bit hashes over a whole corpus, in a table of fixed size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import SLICE_BYTES, slices

BITS = 20
PARTS = 64


def cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BITS)).astype(np.int64)


def count_hashes(texts: DataFrame, hashes: Callable[[pa.Array], np.ndarray], limit: int = SLICE_BYTES) -> np.ndarray:
    """How many hashes of the one text column fall into each of 2**BITS cells.

    The table has one size for any corpus.  A cell's count exceeds that of its hash by the cell's share of
    all others, which is nearly the same everywhere, so frequent hashes stand out.  Tasks add up their own
    rows; PARTS pieces a task are then summed, first among up to 64 tasks and then over all.  ``limit`` bytes of
    text are hashed at a time.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BITS, np.int64)
        for b in slices(batches, 0, limit):
            total += np.bincount(cells(hashes(b.column(0))), minlength=1 << BITS)
        if total.any():
            group = int(np.random.default_rng(total[:64]).integers(1 << 30))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(PARTS)), pa.array([group] * PARTS, pa.int64()),
                                              pa.array([x.astype(np.uint32).tobytes() for x in total.reshape(PARTS, -1)])], ["part", "task", "n"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(n, np.uint32).astype(np.int64) for n in rows["n"])
        return pd.DataFrame({"part": rows["part"][:1], "task": [0], "n": [np.minimum(total, 2**32 - 1).astype(np.uint32).tobytes()]})

    schema = "part long, task long, n binary"
    counted = texts.mapInArrow(count, schema)
    tasks = max(1, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 64)
    if tasks > 1:
        counted = counted.groupBy("part", F.pmod("task", F.lit(tasks))).applyInPandas(add, schema)
    got = counted.groupBy("part").applyInPandas(add, schema).toPandas().sort_values("part")
    out = np.zeros((PARTS, (1 << BITS) // PARTS), np.uint32)
    for part, n in zip(got["part"], got["n"]):
        out[part] = np.frombuffer(n, np.uint32)
    return out.ravel()

"""Batches of texts of like length: optimal length buckets and token-budget batches inside them.

Texts in one batch are padded to the width of their bucket.  Dynamic programming over the histogram of
all lengths picks the bucket widths with the least total padding; each batch then holds as many texts
of one bucket as its token budget allows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm import bpe
from tessera.llm.stores import saved

#: Lengths below this have a histogram cell each; above, a cell spans 1/64 of a power of two, so the
#: histogram stays under 64 cells for each doubling of the longest text.
EXACT_BELOW = 128
#: Rows numbered together; a larger bucket is dealt into groups of about this many rows.
GROUP_ROWS = 50_000


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for null and empty texts."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def cell_of(length: Column) -> Column:
    power = F.greatest(F.floor(F.log2(length.cast("double"))), F.lit(7)).cast("int")
    step = F.pow(F.lit(2.0), power - 6)
    return F.when(length < EXACT_BELOW, length.cast("double")).otherwise((F.floor(length / step) * step)).cast("long")


def optimal_widths(longest: np.ndarray, rows: np.ndarray, buckets: int) -> list[int]:
    """Widths of at most ``buckets`` buckets over ascending cells (longest length and row count of each)
    with the least padded total, rows x width."""
    n = len(longest)
    if n == 0:
        return []
    before = np.concatenate([[0], np.cumsum(rows, dtype=float)])
    cost = before[1:] * longest
    back = []
    for _ in range(1, min(buckets, n)):
        total = np.concatenate([[0.0], cost])[None, :] + (before[1:, None] - before[None, :]) * longest[:, None]
        total[np.arange(n)[:, None] < np.arange(n + 1)[None, :]] = np.inf
        back.append(total.argmin(1))
        cost = total.min(1)
    widths, end = [], n - 1
    while end >= 0:
        widths.append(int(longest[end]))
        end = int(back.pop()[end]) - 1 if back else -1
    return widths[::-1]


def pack(documents: DataFrame, budget: int = 65_536, buckets: int = 16, key: str = "doc_id", text: str = "text",
         length: Column | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``width`` (of the bucket) and ``batch_id`` for every row.

    A batch's rows times its width stay within ``budget``, but for a text that alone exceeds it, which
    gets a batch of its own.  ``length`` defaults to the number of words; null and empty texts have
    length 0 and fill up batches of the narrowest bucket.  Rows with equal keys are kept apart.
    """
    rows = documents.select(F.col(key).alias("doc_id"), (word_count(F.col(text)) if length is None else length).alias("n_tokens"),
                            F.xxhash64(F.col(text)).alias("_tie"))
    cells = rows.groupBy(cell_of(F.col("n_tokens")).alias("cell")) \
        .agg(F.max("n_tokens").alias("longest"), F.count(F.lit(1)).alias("rows")).orderBy("cell").collect()
    widths = optimal_widths(np.array([c["longest"] for c in cells], float), np.array([c["rows"] for c in cells], float), buckets) or [0]
    count = [sum(c["rows"] for c in cells if lo < c["longest"] <= hi) for lo, hi in zip([-1, *widths], widths)]
    width, parts = F.lit(widths[-1]), F.lit(1)
    for w, c in sorted(zip(widths, count), reverse=True):
        fits = F.col("n_tokens") <= w
        width, parts = F.when(fits, w).otherwise(width), F.when(fits, -(-c // GROUP_ROWS) or 1).otherwise(parts)
    dealt = rows.withColumn("width", width.cast("long")) \
        .withColumn("_part", F.pmod(F.xxhash64("doc_id", "_tie"), parts.cast("long")))
    place = F.row_number().over(Window.partitionBy("width", "_part").orderBy("doc_id", "_tie")) - 1
    room = F.greatest(F.floor(F.lit(budget) / F.greatest("width", F.lit(1))), F.lit(1))
    return dealt.select("doc_id", "n_tokens", "width",
                        F.concat_ws("-", "width", "_part", F.floor(place / room).cast("long")).alias("batch_id"))


def pack_tokens(documents: DataFrame, vocabulary: str | None = None, budget: int = 65_536, buckets: int = 16, key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """``pack`` with the number of tokens under a vocabulary file as length.

    The counts are written first, as the widths and the batches both need them.
    """
    counted = saved(bpe.count_tokens(documents, vocabulary or bpe.default_vocabulary(), key, text), "token-counts")
    return pack(counted, budget, buckets, text="text_hash", length=F.col("n_tokens"))

"""Document fingerprints by consistent weighted sampling.

A text is a bag of terms (pairs of neighbouring words) with their counts as weights.  For each of 64 samples
every term draws two gamma variables and a uniform one from its own hash, which turn its weight into a
level and a rank; the term of least rank and its level are the sample.  Two texts agree in a sample with a
probability equal to their generalised Jaccard similarity, the sum of the smaller weights over the sum of
the larger ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import STEP, as_text, buffers, mix, slices, words

SAMPLES = 64
#: Bytes of text handled at a time.
SLICE = 500_000
#: Terms ranked at a time; small enough for their SAMPLES ranks each to stay in a processor's cache.
GROUP = 2048
#: Draws are read from a table of this many entries, at places that a term's hash sets for each sample.
DRAWS = 1 << 16

_rng = np.random.default_rng(11)
_R = _rng.gamma(2, 1, DRAWS)
_LOG_C = np.log(_rng.gamma(2, 1, DRAWS))
_BETA = _rng.random(DRAWS)


def _order(rank: np.ndarray) -> np.ndarray:
    """Ranks as the upper half of 32-bit numbers; terms of (nearly) equal rank are then told apart by the lower half."""
    return np.clip((rank + 48) * 1024, 0, 65535).astype(np.uint32) << np.uint32(16)


#: Of a term of weight 1, the rank is log c + r * beta - r.
_SINGLE = _order(_LOG_C + _R * _BETA - _R)
_SAMPLE = np.arange(SAMPLES, dtype=np.uint32)


def terms(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct terms of every text as (text, hash, count): pairs of neighbouring words, or the only word."""
    hashes, first = words(data, at)
    of = np.repeat(np.arange(len(at) - 1), np.diff(first))
    last = np.ones(len(hashes), bool)
    last[:-1] = of[1:] != of[:-1]
    pair = hashes.copy()
    pair[:-1] = np.where(last[:-1], pair[:-1], mix(hashes[:-1] * STEP + hashes[1:]))
    keep = ~last | (np.diff(first)[of] == 1)
    of, pair = of[keep], pair[keep]
    order = np.lexsort((pair, of))
    of, pair = of[order], pair[order]
    new = np.ones(len(of), bool)
    new[1:] = (of[1:] != of[:-1]) | (pair[1:] != pair[:-1])
    where = np.flatnonzero(new)
    return of[where], pair[where], np.diff(np.append(where, len(of)))


def signatures(column: pa.Array) -> np.ndarray:
    """SAMPLES 16-bit samples per text, all 0 for a text without words (samples of others are never 0)."""
    data, at = buffers(column)
    of, term, weight = terms(data, at)
    out = np.zeros((len(column), SAMPLES), np.uint16)
    if not len(of):
        return out
    a, b = (term & np.uint64(0xFFFFFFFF)).astype(np.uint32), (term >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    name = (a ^ (b >> np.uint32(3))) & np.uint32(0xFFFF)
    least = np.full((len(column), SAMPLES), 0xFFFFFFFF, np.uint32)
    for lo in range(0, len(of), GROUP):
        group = slice(lo, lo + GROUP)
        place = (a[group, None] + b[group, None] * _SAMPLE) >> np.uint32(16)
        rank = _SINGLE[place] | name[group, None]
        many = np.flatnonzero(weight[group] > 1)
        if len(many):
            p = place[many]
            r, beta = _R[p], _BETA[p]
            level = np.floor(np.log(weight[group][many])[:, None] / r + beta)
            own = (name[group][many][:, None] + level.astype(np.int64).astype(np.uint32) * np.uint32(40503)) & np.uint32(0xFFFF)
            rank[many] = _order(_LOG_C[p] - r * (level - beta) - r) | own
        start = np.flatnonzero(np.diff(of[group], prepend=-1))
        docs = of[group][start]
        least[docs] = np.minimum(least[docs], np.minimum.reduceat(rank, start, 0))
    some = np.unique(of)
    out[some] = np.maximum((least[some] * np.uint32(0x85EBCA6B)) >> np.uint32(16), 1)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal samples, row by row; two texts without words are alike."""
    return (a == b).mean(1)


def as_hex(samples: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in samples.astype(">u2")]


def fingerprint_texts(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (hex, four digits a sample) for every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, 1, SLICE):
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(as_hex(signatures(b.column(1))), pa.string())], ["doc_id", "fingerprint"])

    rows = documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint string")


def _edit(text: str, following: str) -> str:
    """``text`` with its last third replaced by as much of the start of ``following``."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def compare_with_edits(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How well fingerprints tell an edited text from another document.

    Each text is edited by replacing its last third with the start of the next document's text, in descending
    order of ``key`` (after the last comes the first; null keys last; equal keys by a hash of the text).
    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``
    and ``near_next``.  A lone document follows itself.

    Rows are dealt by ranges of ``key`` and sorted once.  The first row of every range is sent to the range
    before as well, so each task sees the successor of its last row.
    """
    spark = documents.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.coalesce(F.col(key), F.lit(-(2**63))).cast("long").alias("_id"), F.col(key).alias("doc_id"),
                            F.coalesce(F.col(text), F.lit("")).alias("text"))
    cuts = rows.agg(F.percentile_approx("_id", [i / ranges for i in range(1, ranges)], 10_000).alias("c")).first()["c"] if ranges > 1 else []
    cuts = np.unique(np.array(cuts or [], np.int64))

    @F.pandas_udf("int")
    def range_of(ids):
        import pandas as pd
        return pd.Series(len(cuts) - np.searchsorted(cuts, ids.to_numpy(np.int64), "left")).astype("int32")

    heads = rows.select("_id").withColumn("r", range_of("_id")).groupBy("r").agg(F.max("_id").alias("head")).orderBy("r").collect()
    if not heads:
        return spark.createDataFrame([], f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_chars long, edited_sha256 string, "
                                     "fingerprint string, edited_fingerprint string, near_edited double, near_next double")
    # range to the range that needs its first row: the one before it; the last range needs the very first row
    before = {h["head"]: heads[i - 1]["r"] for i, h in enumerate(heads)}
    lent = F.element_at(F.create_map(*[F.lit(x) for pair in before.items() for x in pair]), F.col("_id")).cast("int")
    dealt = rows.withColumn("_own", range_of("_id")) \
        .withColumn("_to", F.explode(F.array_compact(F.array(F.struct(F.col("_own").alias("r"), F.lit(False).alias("lent")),
                                                              F.when(lent.isNotNull(), F.struct(lent.alias("r"), F.lit(True).alias("lent"))))))) \
        .select("doc_id", "text", "_id", F.col("_to.r").alias("_r"), F.col("_to.lent").alias("_lent"))
    dealt = dealt.repartition(ranges, "_r").sortWithinPartitions("_r", "_lent", F.desc("_id"), F.xxhash64("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for b in slices(batches, 1, SLICE):
            t = pa.Table.from_batches([b] if held is None else [held, b]).combine_chunks()
            text, lent, r = t["text"].to_pylist(), t["_lent"].to_pylist(), t["_r"].to_pylist()
            # a row is done when its successor is here; of lent rows only the first of its range counts
            done = [i for i in range(len(text) - 1) if not lent[i] and r[i] == r[i + 1]]
            held = t.slice(len(text) - 1).to_batches()[0]
            if not done:
                continue
            own = signatures(as_text(t["text"].chunk(0)))
            edited = [_edit(text[i], text[i + 1]) for i in done]
            new = signatures(pa.array(edited, pa.string()))
            at = np.array(done)
            yield pa.RecordBatch.from_arrays([
                t["doc_id"].take(pa.array(done)).combine_chunks() if t["doc_id"].num_chunks != 1 else t["doc_id"].chunk(0).take(pa.array(done)),
                pa.array([len(text[i]) for i in done], pa.int64()),
                pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()), pa.array(as_hex(own[at]), pa.string()),
                pa.array(as_hex(new), pa.string()), pa.array(likeness(own[at], new)), pa.array(likeness(own[at], own[at + 1]))],
                ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return dealt.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_chars long, edited_sha256 string, "
                            "fingerprint string, edited_fingerprint string, near_edited double, near_next double")

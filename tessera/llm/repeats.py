"""Removal of long passages that occur more than once in a corpus, by suffix arrays over shards.

A shard must hold all places where a string of 200 bytes may recur, without holding the corpus.  Each such
string is therefore filed under the rarest 32 bytes in it, which are the same wherever the string occurs.
Neighbouring strings filed alike form a piece of text.  A piece alone in its file holds nothing that
recurs, unless the filing bytes recur within it; equal pieces are merged with their count; the rest are sorted by suffix arrays, shard by shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.sketches import cells, count_hashes
from tessera.llm.stores import saved
from tessera.llm.suffix_arrays import common_prefixes, suffix_array
from tessera.llm.texts import BYTE_VALUES, STEP, buffers, mix, slices

LENGTH = 200
#: Bytes of the strings that pieces are filed under; a power of two.
GRAM = 32
#: Bytes of text in a suffix array, at most about; the pieces of one file stay together.
SHARD = 400_000
#: Bytes of text whose pieces are found at a time; that takes about a hundred times as much memory.
SLICE = 400_000


def _runs(data: np.ndarray, width: int) -> np.ndarray:
    """Hashes of the ``width`` bytes (a power of two) from every position that has so many after it."""
    h, step = BYTE_VALUES[data], 1
    while step < width:
        h = h[:-step] * (STEP + np.uint64(2 * step)) + (h[step:] ^ (h[step:] >> np.uint64(29)))
        step *= 2
    return mix(h)


def _grams(column: pa.Array) -> np.ndarray:
    data, at = buffers(column)
    if len(data) < GRAM:
        return np.zeros(0, np.uint64)
    inside = np.zeros(len(data) + 1, np.int64)
    size = np.diff(at)
    whole = size >= LENGTH
    np.add.at(inside, at[:-1][whole], 1)
    np.add.at(inside, at[1:][whole] - GRAM + 1, -1)
    return _runs(data, GRAM)[np.cumsum(inside)[: len(data) - GRAM + 1] > 0]


def _pieces(column: pa.Array, frequency: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Pieces of all texts: text index, first and last start of a string in the text, file and content
    hash, and whether the filing bytes occur in the piece more than once."""
    data, at = buffers(column)
    size = np.diff(at)
    if not len(data) or size.max() < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64, np.int64, bool))
    h = _runs(data, GRAM)
    key = (np.minimum(frequency[cells(h)], (1 << 20) - 1).astype(np.uint64) << np.uint64(44)) | (h & np.uint64((1 << 44) - 1))
    every, span, width = key, length - GRAM + 1, 1
    while 2 * width <= span:
        key, width = np.minimum(key[:-width], key[width:]), 2 * width
    if span > width:
        key = np.minimum(key[: -(span - width)], key[span - width :])
    of = np.repeat(np.arange(len(size)), size)[: len(key)]
    start = np.arange(len(key)) - at[of]
    ok = start + length <= size[of]
    of, start, key = of[ok], start[ok], key[ok]
    first = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (of[1:] != of[:-1])]))
    last = np.append(first[1:], len(key)) - 1
    raw = memoryview(np.ascontiguousarray(data))
    begin, end = at[of[first]] + start[first], at[of[first]] + start[last] + length
    content = np.array([int.from_bytes(hashlib.blake2b(raw[a:b], digest_size=8).digest(), "little", signed=True)
                        for a, b in zip(begin.tolist(), end.tolist())], np.int64)
    grams = start[last] - start[first] + span
    lead = np.cumsum(grams) - grams
    same = every[np.arange(grams.sum()) + np.repeat(begin - lead, grams)] == np.repeat(key[first], grams)
    return of[first], start[first], start[last], key[first].view(np.int64), content, np.add.reduceat(same, lead, dtype=np.int64) > 1


def _repeated_starts(pieces: list[bytes], copies: list[int], length: int, keep_first: bool = False) -> list[list[int]]:
    """For each piece the starts of strings that occur elsewhere, as flat runs [first, last, first, last ...].

    With ``keep_first`` only those that occur before, in an earlier piece or earlier in the same one.
    """
    size = np.array([len(p) + 1 for p in pieces])
    begin = np.cumsum(size) - size
    s = np.zeros(size.sum(), np.int64)
    mark = np.ones(len(s), bool)
    mark[begin + size - 1] = False
    s[mark] = np.frombuffer(b"".join(pieces), np.uint8).astype(np.int64) + 1
    order = suffix_array(s)
    before, common = common_prefixes(s, order)
    found = common >= length
    if keep_first:
        groups = np.flatnonzero(~found[order])  # suffixes that begin with the same string follow each other
        again = np.ones(len(s), bool)
        again[np.minimum.reduceat(order, groups)] = False
    else:
        again = found.copy()
        again[before[found]] = True
    out = []
    for b, n, c in zip(begin, size - 1, copies):
        if c > 1 and not keep_first:
            out.append([0, int(n) - length])
            continue
        # beyond its last start a string would hold the end mark, which no other place shares with it
        edge = np.flatnonzero(np.diff(np.concatenate([[False], again[b : b + n - length + 1], [False]])))
        out.append([int(x) - (k % 2) for k, x in enumerate(edge)])
    return out


def repeated_spans(documents: DataFrame, length: int = LENGTH, keep_first: bool = False) -> DataFrame:
    """``id``, ``tie`` and ``runs`` (structs of first and last start) of strings of ``length`` bytes that also
    start elsewhere; ``documents`` has ``id``, ``tie`` and ``text``.  Rows that share ``id`` and ``tie`` must share
    their text.

    With ``keep_first`` the first start of each string, by id, tie and place, is not among them; ``id`` and
    ``tie`` must then name one row.
    """
    frequency = count_hashes(documents.select("text"), _grams, SLICE)
    table = documents.sparkSession.sparkContext.broadcast(frequency)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, 2, SLICE):
            of, *rest = _pieces(b.column(2), table.value, length)
            at = pa.array(of)
            yield pa.RecordBatch.from_arrays([b.column(0).take(at), b.column(1).take(at), *map(pa.array, rest)],
                                             ["id", "tie", "first", "last", "file", "content", "inner"])

    pieces = documents.mapInArrow(file, "id long, tie long, first long, last long, file long, content long, inner boolean")
    near = Window.partitionBy("file").orderBy("content")
    shared = saved(pieces.withColumn("b", F.lag("content").over(near)).withColumn("a", F.lead("content").over(near))
                   .where("inner or a is not null or b is not null").drop("a", "b"), "pieces")
    distinct = shared.groupBy("file", "content").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("id", "tie", "first", "last")).alias("p"), F.max("inner").alias("inner"))
    # several equal pieces that are alone in their file need no text: they are repeated as a whole
    alone = distinct.groupBy("file").agg(F.count(F.lit(1)).alias("kinds"))
    distinct = saved(distinct.join(alone, "file"), "kinds")
    as_whole = F.expr("kinds = 1 and copies > 1") & ~(F.lit(keep_first) & F.col("inner"))
    whole = distinct.where(as_whole).select("file", "content", F.array(F.lit(0).cast("long"), F.col("p.last") - F.col("p.first")).alias("starts"))
    wanted = distinct.where(~as_whole).select("file", "content", "copies", "p.*") \
        .groupBy("id", "tie").agg(F.collect_list(F.struct("file", "content", "copies", "first", "last")).alias("cuts"))

    names = ["file", "content", "copies", "piece", "id", "tie", "first"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, 2):
            rows = [(c["file"], c["content"], c["copies"], raw[c["first"] : c["last"] + length], i, tie, c["first"])
                    for i, tie, t, cuts in zip(*(c.to_pylist() for c in b.columns)) for raw in [t.encode()] for c in cuts]
            kinds = [pa.binary() if c == "piece" else pa.int64() for c in names]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * len(names), kinds)], names)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0

        def flush() -> pa.RecordBatch:
            starts = _repeated_starts([r[3] for r in held], [r[2] for r in held], length, keep_first)
            keys = [pa.array([r[names.index(c)] for r in held], pa.int64()) for c in ("file", "content", "id", "tie", "first")]
            return pa.RecordBatch.from_arrays([*keys, pa.array(starts, pa.list_(pa.int64()))], ["file", "content", "id", "tie", "first", "starts"])

        for b in batches:
            for row in zip(*(c.to_pylist() for c in b.columns)):
                if size > SHARD and row[0] != held[-1][0]:
                    yield flush()
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield flush()

    texts = documents.join(wanted, ["id", "tie"]).select("id", "tie", "text", "cuts")
    found = texts.mapInArrow(cut, "file long, content long, copies long, piece binary, id long, tie long, first long") \
        .repartition("file").sortWithinPartitions("file", "id", "tie", "first") \
        .mapInArrow(sort, "file long, content long, id long, tie long, first long, starts array<long>").where(F.size("starts") > 0)
    if keep_first:
        # of equal pieces all but the first are repeated as a whole
        later = shared.join(distinct.where("copies > 1").select("file", "content", "p"), ["file", "content"]) \
            .where(F.struct("id", "tie", "first") != F.struct("p.id", "p.tie", "p.first")) \
            .select("id", "tie", "first", F.array(F.lit(0).cast("long"), F.col("last") - F.col("first")).alias("starts"))
        runs = later.union(found.select("id", "tie", "first", "starts"))
    else:
        runs = shared.join(whole.union(found.select("file", "content", "starts")), ["file", "content"])
    return runs.groupBy("id", "tie").agg(F.collect_list(F.struct("first", "starts")).alias("runs"))


def _without(raw: bytes, runs: list[dict] | None, length: int) -> tuple[bytes, int, int]:
    """The bytes outside all repeated strings, how many were removed and in how many spans."""
    if not runs:
        return raw, 0, 0
    spans = sorted((r["first"] + a, r["first"] + b + length) for r in runs for a, b in zip(r["starts"][::2], r["starts"][1::2]))
    kept, at, removed, count, end = [], 0, 0, 0, -1
    for a, b in spans:
        if a > end:
            count += 1
            kept.append(raw[at:a])
        removed += max(0, b - max(a, end))
        end = max(end, b)
        at = end
    return b"".join(kept) + raw[at:], removed, count


def _keyed(documents: DataFrame, key: str, text: str) -> DataFrame:
    return documents.select(F.coalesce(F.col(key).cast("long"), F.lit(-(2**63))).alias("id"), F.xxhash64(F.col(text)).alias("tie"),
                            F.coalesce(F.col(text), F.lit("")).alias("text"))


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``kept`` (remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` for every row.

    Every byte covered by a string of ``length`` bytes that also starts anywhere else in the column, the same
    text included, is removed.  Null and empty texts have no bytes.
    """
    rows = _keyed(documents, key, text)
    joined = rows.join(repeated_spans(rows, length), ["id", "tie"], "left").select("id", "text", "runs")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            raw = [t.encode() for t in b.column(1).to_pylist()]
            kept, removed, count = zip(*(_without(t, r, length) for t, r in zip(raw, b.column(2).to_pylist())))
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(kept, pa.binary()), pa.array([len(t) for t in raw], pa.int64()),
                                              pa.array(removed, pa.int64()), pa.array(count, pa.int64())], ["id", "kept", "n_bytes", "n_removed", "n_spans"])

    out = joined.mapInArrow(run, "id long, kept binary, n_bytes long, n_removed long, n_spans long")
    return out.select(F.when(F.col("id") != -(2**63), F.col("id")).alias("doc_id"), "kept", "n_bytes", "n_removed", "n_spans")


def drop_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", chars: str = "n_chars", length: int = LENGTH) -> DataFrame:
    """``documents``, same columns, with strings cut out of ``text`` that occur before, and ``chars`` counted anew.

    Each string of ``length`` bytes stays where it occurs first: in the row of the smallest id, rows without an
    id last.  A character of which only some bytes were removed goes as a whole.  Rows whose text was repeated
    entirely are dropped; texts that were null or empty before stay as they are.
    """
    numbered = saved(documents.withColumn("_tie", F.monotonically_increasing_id()), "numbered")
    rows = numbered.withColumn("_id", F.coalesce(F.col(key).cast("long"), F.lit(2**63 - 1)))
    texts = rows.select(F.col("_id").alias("id"), F.col("_tie").alias("tie"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    spans = repeated_spans(texts, length, keep_first=True).withColumnsRenamed({"id": "_id", "tie": "_tie", "runs": "_runs"})
    joined = rows.join(spans, ["_id", "_tie"], "left").select(*documents.columns, "_runs")
    at, schema = documents.columns.index(text), documents.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, at):
            runs = b.column(b.num_columns - 1).to_pylist()
            old = b.column(at).to_pylist()
            new = [t if not r else _without(t.encode(), r, length)[0].decode("utf-8", "ignore") for t, r in zip(old, runs)]
            columns = {n: b.column(i) for i, n in enumerate(schema.names)}
            columns[text] = pa.array(new, b.column(at).type)
            if chars in columns:
                columns[chars] = pa.array([c if not r else len(t) for c, t, r in zip(columns[chars].to_pylist(), new, runs)], columns[chars].type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), schema.names).filter(pa.array([bool(t) or not r for t, r in zip(new, runs)]))

    return joined.mapInArrow(run, schema)

"""Phrases of two to five words that occur together far more often than their parts suggest.

Nearly all n-grams of a corpus are rare, so counting each of them exactly would move more data than the corpus
holds.  The n-grams are therefore dealt into parts by a hash, and each part keeps a summary with fewer counters
than n-grams: when it is full, all counters go down together until some are free (Misra-Gries).  With more
counters than the part's occurrences divided by the least count sought, no frequent n-gram can be lost.  A second
pass over the texts counts exactly what the summaries kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.stores import saved
from tessera.llm.texts import BYTE_VALUES, STEP, buffers, mix, powers, slices

LONGEST = 5
#: Bytes of text whose n-grams are counted before they leave a task.
BLOCK_BYTES = 8_000_000
#: The n-grams that the summaries kept are marked in a table of 2**FILTER_BITS bits, whatever the corpus.
FILTER_BITS = 27
#: Different phrases counted in a task before their counts are passed on.
HELD = 400_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK, _BREAK = 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[32, 9]] = _BLANK
_KIND[[*b".,;:!?", *range(10, 14)]] = _BREAK
_VALUES = np.where(_KIND == 0, BYTE_VALUES[_LOWER], np.uint64(0))
_BACK = pow(int(STEP), -1, 2**64)


class Words:
    """The words of a slice of texts: where they start and end, the piece and the text that each lies in, and a hash."""

    def __init__(self, texts: pa.Array):
        self.data, at = buffers(texts)
        inside, full = _KIND[self.data] == 0, np.diff(at) > 0
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = at[:-1][full], at[1:][full] - 1
        first[edges[0]], last[edges[1]] = inside[edges[0]], inside[edges[1]]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        breaks = (_KIND[self.data] == _BREAK).astype(np.int32)
        breaks[edges[0]] += 1
        self.piece = np.cumsum(breaks)[self.starts]
        self.text = np.searchsorted(at, self.starts, "right") - 1
        self.hashes = np.zeros(0, np.uint64)
        if len(self.starts):
            values = _VALUES[self.data] * powers(len(self.data))
            self.hashes = mix(np.add.reduceat(values, self.starts) * powers(len(self.data), _BACK)[self.starts])

    def grams(self, seeds: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length the n-grams within pieces: their first words and their hashes, which depend on the text's seed."""
        joined = self.hashes
        for n in range(1, LONGEST + 1):
            if n > 1:
                joined = joined[:-1] * STEP + self.hashes[n - 1 :]
            at = np.flatnonzero(self.piece[: len(joined)] == self.piece[n - 1 :])
            yield n, at, mix(joined[at] + seeds[self.text[at]] * np.uint64(2 * n + 1))

    def phrase(self, first: int, n: int) -> str:
        """The words in lower case (A-Z alone), one space apart."""
        return b" ".join(_LOWER[self.data[self.starts[first] : self.ends[first + n - 1]]].tobytes().split()).decode()


class Summary:
    """Misra-Gries counters of one part.  ``lost`` is the most by which a counter can be too low."""

    def __init__(self, capacity: int):
        self.capacity, self.lost = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        if sum(len(k) for k, _ in self.waiting) > self.capacity:
            self.settle()

    def settle(self) -> None:
        """Merge what waits; if too many counters are left, all go down by the largest count that has no room."""
        keys, counts = (np.concatenate(x) for x in zip((self.keys, self.counts), *self.waiting))
        self.waiting = []
        order = np.argsort(keys, kind="stable")  # quick on runs that are in order
        keys = keys[order]
        starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        self.keys, self.counts = keys[starts], np.add.reduceat(counts[order], starts) if len(starts) else counts
        if (over := len(self.keys) - self.capacity) > 0:
            least = int(np.partition(self.counts, over - 1)[over - 1])
            left = self.counts > least
            self.keys, self.counts, self.lost = self.keys[left], self.counts[left] - least, self.lost + least

    def frequent(self, least: int) -> np.ndarray:
        """Keys that may have occurred ``least`` times; all that have are among them."""
        self.settle()
        return self.keys[self.counts + self.lost >= least]


def _packed(numbers: np.ndarray) -> bytes:
    """Small 64-bit numbers compressed plane by plane: the upper bytes are nearly all 0."""
    return pa.compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, 8 * n, "zstd"), np.uint8).reshape(8, n).T.copy().view("<u8").ravel()


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Hashes of all n-grams, for a few MB of text at a time."""
    for b in slices(batches):
        words, seeds = Words(b.column(1)), b.column(2).to_numpy().view(np.uint64)
        yield from (keys for _, _, keys in words.grams(seeds))


def _filter(texts: DataFrame, least: int, bits: int) -> np.ndarray:
    """Bits that are set for every n-gram that occurs ``least`` times, and for few others.  The upper ``bits`` of a hash
    are the n-gram's part."""
    parts, shift = 1 << bits, np.uint64(64 - bits)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(parts, np.int64)
        for keys in _grams(batches):
            total += np.bincount((keys >> shift).astype(np.int64), minlength=parts)
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(parts), pa.int32()), pa.array(total)], ["part", "mass"])

    weights = {r["part"]: r["mass"] for r in texts.mapInArrow(weigh, "part int, mass long").groupBy("part").agg(F.sum("mass").alias("mass")).collect()}
    if not weights:
        return np.zeros(1 << FILTER_BITS - 3, np.uint8)
    # Hashes are cut to a length at which different n-grams seldom meet; those that do are only counted in vain.
    cut = np.uint64(64 - min(64, max(32, sum(weights.values()).bit_length() + 6)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            edges = np.searchsorted(keys, np.arange(parts, dtype=np.uint64) << (shift - cut)).tolist() + [len(keys)]
            rows = [(p, j - i, _packed(np.diff(keys[i:j], prepend=np.uint64(0))), _packed(counts[i:j])) for p, (i, j) in enumerate(zip(edges, edges[1:])) if i < j]
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.binary(), pa.binary()))], ["part", "n", "keys", "counts"])

        for keys in _grams(batches):
            if len(keys):
                held.append(keys >> cut)
            if sum(map(len, held)) > BLOCK_BYTES // 2:
                yield block()
                held = []
        if held:
            yield block()

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, summary = -1, Summary(0)

        def marks() -> pa.RecordBatch:
            cells = (summary.frequent(least) >> np.uint64(64 - FILTER_BITS - int(cut))).astype(np.int64) & ((1 << FILTER_BITS - bits) - 1)
            marked = np.zeros(1 << FILTER_BITS - bits, bool)
            marked[cells] = True
            return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(marked, bitorder="little").tobytes()], pa.binary())], ["part", "marks"])

        for b in batches:
            for p, n, keys, counts in zip(*(c.to_pylist() for c in b.columns)):
                if p != part:
                    if part >= 0:
                        yield marks()
                    part, summary = p, Summary(weights[p] // least + 1)
                summary.add(np.cumsum(_unpacked(keys, n), dtype=np.uint64), _unpacked(counts, n).astype(np.int64))
        if part >= 0:
            yield marks()

    blocks = texts.mapInArrow(count, "part int, n long, keys binary, counts binary")
    kept = blocks.repartitionById(parts, "part").sortWithinPartitions("part").mapInArrow(summarise, "part int, marks binary")
    out = np.zeros((parts, 1 << FILTER_BITS - bits - 3), np.uint8)
    for r in kept.toLocalIterator():
        out[r["part"]] = np.frombuffer(r["marks"], np.uint8)
    return out.ravel()


def count_phrases(documents: DataFrame, least: int = 100, text: str = "text", group: str = "lang") -> DataFrame:
    """``lang``, ``phrase`` and ``n``, its exact number of occurrences, for every phrase of one to five words that occurs
    ``least`` times or more among the documents of a language; the phrase '' stands for all words.

    Words are parted by spaces and tabs, phrases end at punctuation (``.,;:!?``) and line breaks, and A-Z count as
    a-z.  Null texts hold nothing; a null language is ``und``.
    """
    spark = documents.sparkSession
    lang = F.coalesce(F.col(group), F.lit("und"))
    texts = documents.select(lang.alias("lang"), F.col(text).alias("text"), F.xxhash64(lang).alias("seed"))
    bits = (max(2, int(spark.conf.get("spark.sql.shuffle.partitions"))) - 1).bit_length()
    marks = spark.sparkContext.broadcast(_filter(texts, least, bits))
    kinds = {"lang": pa.string(), "phrase": pa.string(), "n": pa.int64()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: dict[int, tuple[str, str]] = {}
        counts: dict[int, int] = {}

        def totals() -> pa.RecordBatch:
            keys = sorted(counts)
            starts = np.flatnonzero(np.diff(part := np.array(keys, np.uint64) >> np.uint64(64 - bits), prepend=~part[:1]))
            columns = zip(*((*names[k], counts[k]) for k in keys))
            lists = [pa.ListArray.from_arrays([*starts.tolist(), len(keys)], pa.array(x, t)) for x, t in zip(columns, kinds.values())]
            names.clear()
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(part[starts].astype(np.int32)), *lists], ["part", *kinds])

        for b in slices(batches):
            words, seeds, langs = Words(b.column(1)), b.column(2).to_numpy().view(np.uint64), b.column(0).to_pylist()
            for k, x, n in zip(mix(seeds).tolist(), langs, np.bincount(words.text, minlength=len(langs)).tolist()):
                counts[k], names[k] = counts.get(k, 0) + n, (x, "")
            for n, at, keys in words.grams(seeds):
                cells = (keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                hits = np.flatnonzero(marks.value[cells >> 3] >> (cells & 7).astype(np.uint8) & 1)
                found, first, times = np.unique(keys[hits], return_index=True, return_counts=True)
                for k, i, m in zip(found.tolist(), at[hits[first]].tolist(), times.tolist()):
                    if k in counts:
                        counts[k] += m
                    else:
                        counts[k], names[k] = m, (langs[words.text[i]], words.phrase(i, n))
            if len(counts) > HELD:
                yield totals()
        if counts:
            yield totals()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts of one part or several, whole parts each."""
        counts: dict[tuple[str, str], int] = {}
        for b in batches:
            for lang, phrase, n in zip(*(c.flatten().to_pylist() for c in b.columns[1:])):
                counts[lang, phrase] = counts.get((lang, phrase), 0) + n
        if kept := [(*k, n) for k, n in counts.items() if n >= least or not k[1]]:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*kept), kinds.values())], list(kinds))

    return texts.mapInArrow(count, "part int, lang array<string>, phrase array<string>, n array<long>") \
        .repartitionById(1 << bits, "part").mapInArrow(add, "lang string, phrase string, n long")


def score_phrases(counts: DataFrame, most: int = 2000) -> DataFrame:
    """The ``most`` highest scores of each language among the phrases of two or more words in ``counts`` (``lang``,
    ``phrase``, ``n``): ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    A phrase that occurs ``a`` times is cut after each of its words but the last; the parts occur ``l`` and ``r`` times,
    and the language has ``n`` words.  The score is the lowest 1000 * a * n / (l * r) of all cuts, rounded down.  Phrases
    that occur only inside longer ones are left out.  Higher counts, then the order of the phrases, decide ties.
    """
    rows = counts.where("phrase != ''").select("lang", F.split("phrase", " ").alias("words"), "phrase", F.col("n").alias("a"))
    phrases = rows.where(F.size("words") > 1)
    inside = phrases.where(F.size("words") > 2).select("lang", "a", F.explode(F.array(
        F.array_join(F.expr("slice(words, 1, size(words) - 1)"), " "), F.array_join(F.expr("slice(words, 2, size(words) - 1)"), " "))).alias("phrase"))
    parts = counts.where("phrase != ''")
    cuts = phrases.join(inside, ["lang", "phrase", "a"], "left_anti") \
        .select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")) \
        .select("lang", "phrase", "a", "cut", F.array_join(F.expr("slice(words, 1, cut)"), " ").alias("head"),
                F.array_join(F.expr("slice(words, cut + 1, size(words))"), " ").alias("tail")) \
        .join(parts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"]) \
        .join(parts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"]) \
        .join(F.broadcast(counts.where("phrase = ''").select("lang", "n")), "lang")  # one row for each language
    wide = "cast({} as decimal(20, 0))"
    score = F.expr(f"(1000 * {wide.format('a')} * {wide.format('n')}) div ({wide.format('l')} * {wide.format('r')})")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("low"))
    order = Window.partitionBy("lang").orderBy(F.desc("low.score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most) \
        .select("lang", "rank", "phrase", "a", "low.l", "low.r", "n", "low.score")


def mine_phrases(documents: DataFrame, least: int = 100, most: int = 2000, text: str = "text", group: str = "lang") -> DataFrame:
    """The ``most`` highest-scoring phrases of each language, of those that occur ``least`` times; see ``score_phrases``."""
    return score_phrases(saved(count_phrases(documents, least, text, group), "phrases"), most)

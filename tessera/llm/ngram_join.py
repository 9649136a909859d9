"""Near-duplicate documents by an exact Jaccard join on word shingles, with adaptive prefixes.

Every document's shingles are put in one global order, rare ones first.  Two sets of Jaccard similarity t or
more share at least m shingles within their first n - ceil(t * n) + m, for any m.  A document whose prefix
holds frequent shingles, and so meets many candidates, gets a longer prefix and a larger m: a pair is then
verified only if it shares as many prefix shingles as the smaller m of the two asks for.

A pair's first shared shingle can't lie late in both documents, as all before it is unshared.  Documents that
put a common passage after much text of their own therefore never meet in the passage's lists.

Every document also has a signature of 512 bits, each the parity of its shingles with one hash value.  Two
signatures differ in no more bits than the sets have unshared shingles, so most documents that only have a
passage in common are told apart where they meet, without their texts; no similar pair is.

Groups of copies are never expanded into all pairs.  Equal sets are one node.  In each shingle's list of
documents all are first compared with a few of them, in several rounds if need be; after that only pairs that
are not yet connected are left, and each of those that shares enough of its prefix is verified.

Shingles that the same documents hold, as those of a passage mostly are, share one list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.sketches import cells, count_hashes
from tessera.llm.stores import saved
from tessera.llm.texts import STEP, buffers, mix, slices, words

WIDTH = 5
PERCENT = 75
#: Largest number of shared prefix shingles asked for, and the cost of one verification in list entries.
MOST_MATCHES = 6
VERIFY_COST = 30
#: Rounds in which all documents of a list are compared with one of them, later with PIVOTS, at most; they end
#: once the pairs that may be left are no more than LEFT times the entries of all lists, or a round hardly lowers them.
ROUNDS, PIVOTS, LEFT = 3, 4, 4
#: Passes of the component search between rounds; what they leave apart costs comparisons, no links.
PASSES = 2
#: 64-bit words of a signature; they tell most pairs of up to about 900 shingles apart.
SIGNATURE = 8
#: Documents compared with one and the same document by one task, at most about.
COMPARED = 2000
#: Bits that mark documents for a join, and rows of a list of documents that every task gets, at most.
MOST_BITS, MOST_SENT = 1 << 26, 500_000


def all_shingles(column: pa.Array, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of every text, in order and with repeats, as (text, hash).

    A text of fewer than ``width`` words has its whole sequence as one shingle; one without words has none.
    """
    hashes, first = words(*buffers(column))
    count = np.diff(first)
    held = np.maximum(count - width + 1, np.minimum(count, 1))
    of = np.repeat(np.arange(len(count)), held)
    start = np.arange(len(of)) + np.repeat(first[:-1] - np.cumsum(held) + held, held)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    total = np.zeros(len(hashes), np.uint64)
    for k in range(width):
        total += padded[k : k + len(hashes)] * np.uint64(pow(int(STEP), k + 1, 2**64))
    total = total[start]
    for i in np.flatnonzero((count > 0) & (count < width)):
        total[np.searchsorted(of, i)] = sum(int(h) * pow(int(STEP), k + 1, 2**64) for k, h in enumerate(hashes[first[i] : first[i + 1]])) % 2**64
    return of, mix(total + np.minimum(count, width).astype(np.uint64)[of])


def shingles(column: pa.Array, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text as (text, hash), sorted by both."""
    of, total = all_shingles(column, width)
    at = np.searchsorted(of, np.arange(len(column) + 1)).tolist()
    for start, end in zip(at, at[1:]):
        total[start:end].sort()
    new = np.ones(len(of), bool)
    new[1:] = (of[1:] != of[:-1]) | (total[1:] != total[:-1])
    return of[new], total[new]


def _matches(extra: np.ndarray, kept: int, most: int) -> int:
    """Shared shingles to ask for: the number of least estimated cost.  ``extra`` has the estimated number of
    other documents with each shingle, in prefix order; ``kept`` is the prefix length for one match."""
    if most <= 1 or not extra[kept - 1 :].any():
        return 1
    entries = np.cumsum(extra)[kept - 1 : kept - 1 + most]
    return int((entries * (1 + VERIFY_COST / np.arange(1, len(entries) + 1))).argmin()) + 1


def signatures(of: np.ndarray, h: np.ndarray, rows: int) -> pa.Array:
    """For every text the parities of its numbers of shingles by hash value, as a list of SIGNATURE integers."""
    bits = 64 * SIGNATURE
    odd = (np.bincount(of * bits + (h % np.uint64(bits)).astype(np.int64), minlength=rows * bits) & 1).astype(np.uint8)
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * SIGNATURE), pa.array(np.packbits(odd).view(np.int64)))


def profiles(rows: DataFrame, frequency: np.ndarray, percent: int, width: int) -> DataFrame:
    """Per row of (doc_id, text): set size, a 128-bit hash of the set, its signature, matches asked for and the prefix."""
    usual = int(np.median(frequency)) + 4 * int(np.sqrt(np.median(frequency))) + 1
    table = rows.sparkSession.sparkContext.broadcast(frequency)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            of, h = shingles(b.column(1), width)
            n = np.bincount(of, minlength=b.num_rows)
            signature = signatures(of, h, b.num_rows)
            seen = table.value[cells(h)].astype(np.int64)
            start = np.concatenate([[0], np.cumsum(n)])
            some = np.flatnonzero(n)
            one, two = np.zeros(len(n), np.uint64), np.zeros(len(n), np.uint64)
            if len(some):
                one[some] = np.add.reduceat(mix(h), start[some])
                two[some] = np.add.reduceat(mix(h ^ STEP), start[some])
            order = np.concatenate([s + np.argsort(seen[s:e], kind="stable") for s, e in zip(start.tolist(), start[1:].tolist())])
            h, extra = h[order].view(np.int64), np.maximum(seen[order] - usual, 0)
            least = -(-n * percent // 100)
            matches = [1] * len(n)
            for i in some[np.maximum.reduceat(extra, start[some]) > 0] if len(some) else []:
                matches[i] = _matches(extra[start[i] : start[i + 1]], int(n[i] - least[i] + 1), min(int(least[i]), MOST_MATCHES))
            prefix = [h[start[i] : start[i] + n[i] - least[i] + matches[i]] if n[i] else h[:0] for i in range(len(n))]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(n, pa.int64()), pa.array(one.view(np.int64)), pa.array(two.view(np.int64)), signature,
                 pa.array(matches, pa.int32()), pa.array(prefix, pa.list_(pa.int64()))], ["doc_id", "n", "one", "two", "signature", "matches", "prefix"])

    return rows.mapInArrow(run, "doc_id long, n long, one long, two long, signature array<long>, matches int, prefix array<long>")


def _marked(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` with a column ``marked``: true if ``doc_id`` is in ``ids``, and for a few others.

    What is not marked need not be moved for a join.  The marks are a bit table of bounded size, which every task gets.
    """
    size = min(MOST_BITS, 16 * ids.count() + 1)
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(size)) + 1
    bucket, at = F.bitmap_bucket_number(bit), F.bitmap_bit_position(bit)
    marks = ids.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(at).alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(marks), bucket == F.col("bucket"), "left") \
        .select(*rows.columns, F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False)).alias("marked"))


def _distinct(rows: DataFrame, first: DataFrame) -> DataFrame:
    """The rows of the smallest id with their set; only those that may be copies are moved to find out."""
    copies = saved(rows.select("one", "two", "doc_id").join(first.withColumnRenamed("doc_id", "least"), ["one", "two"])
                   .where("doc_id != least").select("doc_id"), "copies")
    marked = _marked(rows, copies)
    return marked.where("not marked").unionByName(marked.where("marked").join(first, ["one", "two", "doc_id"], "left_semi")).drop("marked")


def verified(pairs: DataFrame, rows: DataFrame, percent: int, width: int) -> DataFrame:
    """The pairs (a, b) whose texts have a similarity of ``percent`` or more.

    Each b's text is sent to its a; an a with many partners is compared in several tasks.  The list of texts
    needed is written first: every task gets it if it is short, and otherwise only the texts needed are shuffled.
    """
    parts = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / COMPARED).alias("parts"))
    dealt = pairs.join(parts, "a").select("a", "b", F.pmod(F.xxhash64("b"), F.col("parts")).alias("part"))
    needed = parts.select("a", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("a").alias("doc_id"), F.lit(0).alias("role")) \
        .union(dealt.select("a", "part", F.col("b").alias("doc_id"), F.lit(1).alias("role")))
    needed = saved(needed, "needed")
    short = needed.count() <= MOST_SENT
    found = rows.join(F.broadcast(needed), "doc_id") if short else _marked(rows, needed).where("marked").join(needed, "doc_id")
    texts = found.repartition("a", "part").sortWithinPartitions("a", "part", "role") \
        .select("a", "text", "part", "role", "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, versions = None, []
        for b in slices(batches):
            of, h = shingles(b.column(1), width)
            at = np.searchsorted(of, np.arange(b.num_rows + 1))
            left, right = [], []
            for i, (a, part, role, doc) in enumerate(zip(*(b.column(c).to_pylist() for c in ("a", "part", "role", "doc_id")))):
                own = h[at[i] : at[i + 1]]
                if role == 0:
                    versions = versions + [own] if held == (a, part) else [own]
                    held = (a, part)
                    continue
                for other in versions:
                    shared = int((other[np.minimum(np.searchsorted(other, own), len(other) - 1)] == own).sum()) if len(other) else 0
                    if shared and 100 * shared >= percent * (len(own) + len(other) - shared):
                        left.append(a)
                        right.append(doc)
                        break
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])

    return texts.mapInArrow(run, "a long, b long")


def _early(percent: int) -> Column:
    """Whether an entry is among those of which any similar pair has one in its first shared lists."""
    return (F.col("pos") - F.col("matches") + 1) * (100 + percent) <= F.col("n") * (100 - percent)


def _may_link(x: str, y: str, percent: int) -> Column:
    """Whether sets of these sizes and signatures can be similar enough with a shingle at these places among their
    first shared ones.

    The k-th shared shingle has pos - k + 1 unshared ones before it (pos counts from 0) on each side.
    """
    n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
    unshared = n + m - 2 * F.ceil((n + m) * percent / (100 + percent))
    asked = F.least(f"{x}.matches", f"{y}.matches")
    different = sum((F.bit_count(F.col(f"{x}.signature")[k].bitwiseXOR(F.col(f"{y}.signature")[k])) for k in range(SIGNATURE)), F.lit(0))
    return (F.least(n, m) * 100 >= F.greatest(n, m) * percent) & (F.col(f"{x}.pos") + F.col(f"{y}.pos") <= unshared + 2 * (asked - 1)) \
        & F.coalesce(different <= unshared, F.lit(True))


def _merged(entries: DataFrame) -> DataFrame:
    """The lists of all shingles in which different documents meet, one for all shingles of the same documents.

    An entry has the first of its places and the number of its shingles.  Should two lists be taken for one by
    chance, more documents meet and none fewer.
    """
    same = Window.partitionBy("shingle")
    kept = entries.withColumns({"met": F.max("early").over(same), "lo": F.min("doc_id").over(same), "hi": F.max("doc_id").over(same),
                                "all": F.sum(F.shiftright(F.xxhash64("doc_id"), 32)).over(same)}).where("met and lo != hi")
    return kept.groupBy(F.xxhash64("lo", "hi", "all").alias("list"), "doc_id", "n", "matches") \
        .agg(F.min("pos").alias("pos"), F.max("early").alias("early"), F.count(F.lit(1)).alias("shingles"))


def _rooted(lists: DataFrame, roots: DataFrame | None) -> DataFrame:
    if roots is None:
        return lists.withColumn("root", F.col("doc_id"))
    return lists.join(roots, lists["doc_id"] == roots["node"], "left").withColumn("root", F.coalesce("root", "doc_id")).drop("node")


def _stars(rooted: DataFrame, turn: int, percent: int) -> DataFrame:
    """Each document with the first ones of its lists, in an order that changes with ``turn``, if not yet connected."""
    order = Window.partitionBy("list").orderBy(F.desc("early"), F.xxhash64("doc_id", F.lit(turn)), "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    firsts = F.array(*[F.nth_value(F.struct("doc_id", "n", "matches", "pos", "root", "signature"), k + 1).over(order) for k in range(PIVOTS if turn else 1)])
    return rooted.withColumn("firsts", firsts).withColumn("p", F.explode(F.array_distinct("firsts"))).withColumn("own", F.struct("n", "matches", "pos", "signature")) \
        .where((F.col("p.root") != F.col("root")) & _may_link("own", "p", percent)) \
        .select(F.least("doc_id", "p.doc_id").alias("a"), F.greatest("doc_id", "p.doc_id").alias("b")).distinct()


def _unconnected(rooted: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different roots that share as many early shingles as asked for.

    In each list the documents outside its main group meet the others; of two that meet, one has the shingle early.
    """
    x = rooted.where("root != main").withColumn("meets", F.when(F.col("early"), "all").otherwise("early"))
    y = rooted.withColumn("meets", F.explode(F.when(F.col("early"), F.array(F.lit("all"), F.lit("early"))).otherwise(F.array(F.lit("all")))))
    return x.alias("x").join(y.alias("y"), ["list", "meets"]) \
        .where((F.col("x.root") != F.col("y.root")) & _may_link("x", "y", percent) & ((F.col("y.root") == F.col("y.main")) | (F.col("x.doc_id") < F.col("y.doc_id")))) \
        .groupBy(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")) \
        .agg(F.sum(F.least("x.shingles", "y.shingles")).alias("shared"), F.min(F.least("x.matches", "y.matches")).alias("asked")).where("shared >= asked").select("a", "b")


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT, width: int = WIDTH) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row.

    Documents are linked when 100 * shared shingles >= ``percent`` * shingles of both; ``component_id`` is the
    smallest id reachable by links.  Rows with null or empty text, or without words, are alone; a null id has
    no component.  Rows that share an id count as versions of one document.
    """
    rows = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    frequency = count_hashes(rows.select("text"), lambda column: all_shingles(column, width)[1])
    profile = saved(profiles(rows, frequency, percent, width), "profiles")
    some = profile.where("n > 0 and doc_id is not null")
    first = saved(some.groupBy("one", "two").agg(F.min("doc_id").alias("doc_id")), "distinct")
    sets = _distinct(some, first)
    # an id with several texts has no one signature; its pairs are all compared by text
    signed = sets.groupBy("doc_id").agg(F.when(F.min("one") == F.max("one"), F.first("signature")).alias("signature"))
    lists = sets.select("doc_id", "n", "matches", F.posexplode("prefix").alias("pos", "shingle")) \
        .withColumn("early", _early(percent))
    lists = saved(_merged(lists).join(signed, "doc_id"), "lists")
    entries = lists.count()
    links = tried = roots = before = None
    for turn in range(ROUNDS):
        pairs = _stars(_rooted(lists, roots), turn, percent)
        pairs = saved(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"), "pairs")
        new = saved(verified(pairs, rows, percent, width), "links")
        links, tried = (new, pairs) if links is None else (links.union(new), tried.union(pairs))
        roots = components(links, PASSES)
        rooted = _rooted(lists, roots)
        mixed = saved(rooted.groupBy("list").agg(F.min("root").alias("lo"), F.max("root").alias("hi"), F.mode("root", True).alias("main"))
                      .where("lo != hi").select("list", "main"), "mixed")
        rooted = rooted.join(mixed, "list")
        outside, early = F.col("root") != F.col("main"), F.col("early")
        meetings = F.count_if(outside & early) * F.count(F.lit(1)) + F.count_if(outside & ~early) * F.count_if(early)
        left = rooted.groupBy("list").agg(meetings.alias("pairs")).agg(F.sum("pairs")).first()[0] or 0
        if left <= LEFT * entries or before is not None and 2 * left > before:
            break
        before = left
    rest = saved(_unconnected(rooted, percent).join(tried, ["a", "b"], "left_anti"), "pairs")
    more = saved(verified(rest, rows, percent, width), "links")
    roots = components(links.union(more))
    member = profile.select("doc_id", "n", "one", "two").join(first.withColumnRenamed("doc_id", "least"), ["one", "two"], "left")
    return member.join(roots, member["least"] == roots["node"], "left") \
        .select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "least", "doc_id")).alias("component_id"))


def keep_one_of_each(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row, that of the smallest id, from each group of near duplicates; all columns unchanged.

    Every row counts by itself, so of rows that share an id and a text one is left.  A row with a null id is
    left only if its whole group has none.
    """
    rows = saved(documents.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates(rows, "_row", text).select(F.col("doc_id").alias("_row"), "component_id")
    members = saved(rows.select("_row", F.col(key).alias("id")).join(groups, "_row"), "members")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "_row")).alias("first"))
    others = saved(members.join(first.select("first._row"), "_row", "left_anti").select("_row"), "others")
    return rows.join(others, "_row", "left_anti").select(*documents.columns)

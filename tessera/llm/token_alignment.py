"""Which tokens of two tokenizers cover the same text, and how often their vocabularies meet in a corpus.

Both tokenizers cut the same bytes.  Where a token of each ends at the same byte, the text is cut into groups;
the tokens of a group are linked.  A link's count is the number of documents that hold it, so for most tokens
the counterpart of highest count is its translation into the other vocabulary.

Documents are aligned in blocks of bounded size.  A block sends each of its different links once, with the
number of its documents that hold it, and gets the corpus-wide counts back; texts and tokens stay where they are.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.bpe import Transducer
from tessera.llm.matching_bpe import SPLIT
from tessera.llm.stores import saved
from tessera.llm.texts import buffers, slices

#: Stretches of text whose tokens a worker remembers; the memory is emptied when full.
REMEMBERED = 400_000
#: Bytes of text in one block.
BLOCK_BYTES = 24_000_000
#: Every STRIDE-th value is placed first; the values between start their search there.
STRIDE = 3
#: Links listed at once.
MOST_LINKS = 4_000_000

#: Unicode white space, before which the first tokenizer always parts a text.
WHITE = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def places(values: np.ndarray, into: np.ndarray) -> np.ndarray:
    """For each of the increasing ``values``, the first index whose element of ``into`` is not smaller.

    All values gallop side by side: from the place of an earlier value each doubles its step until it has passed
    its own place, then halves the range in between.
    """
    low = np.full(len(values), -1)
    if len(values) > STRIDE:
        low = np.repeat(places(values[::STRIDE], into), STRIDE)[: len(values)] - 1
    high, step, todo = low + 1, 1, np.arange(len(values))
    while len(todo := todo[high[todo] < len(into)]) and len(todo := todo[into[high[todo]] < values[todo]]):
        low[todo] = high[todo]
        high[todo] = np.minimum(high[todo] + step, len(into))
        step *= 2
    todo = np.flatnonzero(high - low > 1)
    while len(todo):
        middle = (low[todo] + high[todo]) >> 1
        before = into[middle] < values[todo]
        low[todo[before]] = middle[before]
        high[todo[~before]] = middle[~before]
        todo = todo[high[todo] - low[todo] > 1]
    return high


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices in ``a`` and in ``b``, both increasing, of the values that both hold.  The shorter list is sought in
    the longer one."""
    if len(a) > len(b):
        return common_ends(b, a)[::-1]
    at = places(a, b)
    inside = np.flatnonzero(at < len(b))
    inside = inside[b[at[inside]] == a[inside]]
    return inside, at[inside]


def _ragged(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and place in the row of each element of rows with these sizes."""
    row = np.repeat(np.arange(len(sizes)), sizes)
    return row, np.arange(len(row)) - (np.cumsum(sizes) - sizes)[row]


class TokenizerPair:
    """A byte-level BPE vocabulary (JSON, merges in the order of their ids) beside a sentencepiece model."""

    def __init__(self, first: bytes, second: bytes):
        vocabulary = Transducer(first.decode())
        ranks = {token: i for i, token in vocabulary.bytes.items() if i not in vocabulary.special.values()}
        self.a = tiktoken.Encoding("first", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=second)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        pieces = [self.b.id_to_piece(i).replace("▁", " ") for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes.fromhex(p[3:5]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.encode() for p in pieces]
        self.length_a, self.length_b = (np.array([len(t) for t in x]) for x in (self.bytes_a, self.bytes_b))
        # White space that follows other characters inside a piece can't part a text for the second tokenizer.
        tied = "".join({y for p in pieces for x, y in zip(p, p[1:]) if y in WHITE and x not in WHITE})
        more = f"(?:[{re.escape(tied)}][{WHITE}]*[^{WHITE}]*)*" if tied else ""
        self.stretches = re.compile(f"[{WHITE}]*[^{WHITE}]+{more}|[{WHITE}]+").findall
        self.known: dict[str, tuple[bytes, bytes] | None] = {}
        self.skip = len(self.b.encode("x"))

    @cached_property
    def names(self) -> list[bytes]:
        """Every id in decimal, followed by a comma, by a bar and by a semicolon."""
        ids = range(max(len(self.bytes_a), len(self.bytes_b)))
        return [b"%d%c" % (i, mark) for mark in b",|;" for i in ids]

    def _learn(self, stretches: list[str]) -> None:
        """Tokens of stretches that both tokenizers cut off from what precedes; None where their bytes differ from the text's.
        The letter before each keeps the second tokenizer from adding a space."""
        if len(self.known) + len(stretches) > REMEMBERED:
            self.known.clear()
        for text, b in zip(stretches, self.b.encode(["x" + s for s in stretches], num_threads=1)):
            a, b, data = self.a.encode_ordinary(text), b[self.skip :], text.encode()
            same = b"".join([self.bytes_a[i] for i in a]) == data == b"".join([self.bytes_b[i] for i in b])
            self.known[text] = (np.array(a, np.int32).tobytes(), np.array(b, np.int32).tobytes()) if same else None

    def encode(self, texts: list[str | None]) -> tuple[list[bytes], list[bytes]]:
        """32-bit ids of a space and each text by both tokenizers; none for null and empty texts and where the tokens'
        bytes differ from the text's."""
        a, b = [], []
        for text in texts:
            stretches = self.stretches(" " + text) if text else []
            if new := {s for s in stretches if s not in self.known}:
                self._learn(list(new | set(stretches) if len(self.known) + len(new) > REMEMBERED else new))
            found = [self.known[s] for s in stretches]
            if None in found:
                found = []
            a.append(b"".join([x for x, _ in found]))
            b.append(b"".join([x for _, x in found]))
        return a, b

    def links(self, a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Different links of each document as ``document * pairs + link``, in order, and how often each occurs.  The groups
        hold ``n_a`` and ``n_b`` tokens."""
        keys, times = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        start_a, start_b = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
        total = n_a * n_b
        for g in np.flatnonzero(total > MOST_LINKS):  # so many that equal tokens are counted first
            (x, p), (y, q) = (np.unique(t[s : s + n], return_counts=True) for t, s, n in ((a, start_a[g], n_a[g]), (b, start_b[g], n_b[g])))
            keys.append((document[g] * self.pairs + x[:, None] * len(self.bytes_b) + y).ravel())
            times.append((p[:, None] * q).ravel())
        groups = np.flatnonzero(total <= MOST_LINKS)
        parts = np.cumsum(total[groups]) // MOST_LINKS
        for part in np.split(groups, np.flatnonzero(np.diff(parts)) + 1):
            group, k = _ragged(total[part])
            group = part[group]
            x, y = a[start_a[group] + k // n_b[group]], b[start_b[group] + k % n_b[group]]
            found = np.unique(document[group] * self.pairs + x.astype(np.int64) * len(self.bytes_b) + y, return_counts=True)
            keys.append(found[0])
            times.append(found[1])
        if len(keys) == 2:
            return keys[1], times[1]
        key, at = np.unique(np.concatenate(keys), return_inverse=True)
        return key, np.bincount(at, np.concatenate(times), len(key)).astype(np.int64)

    @property
    def pairs(self) -> int:
        return len(self.bytes_a) * len(self.bytes_b)

    def align(self, texts: list[str | None]) -> tuple[dict[str, np.ndarray | list[str]], np.ndarray, np.ndarray]:
        """Per text the numbers of tokens, groups and links and the digest of its groups, then the links as by ``links``."""
        coded_a, coded_b = self.encode(texts)
        a, b = (np.frombuffer(b"".join(x), np.int32) for x in (coded_a, coded_b))
        of_a, of_b = (np.array([len(x) // 4 for x in y], np.int64) for y in (coded_a, coded_b))
        last_a, last_b = common_ends(np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b]))
        n_a, n_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        document = np.searchsorted(np.cumsum(of_a), last_a, "right")
        # The groups written out: a group's tokens of the first tokenizer, then those of the second.
        wide, out = len(self.names) // 3, np.empty(len(a) + len(b), np.int64)
        at_a = np.arange(len(a)) + np.repeat(last_b + 1 - n_b, n_a)
        at_b = np.arange(len(b)) + np.repeat(last_a + 1, n_b)
        out[at_a], out[at_b] = a, b
        out[at_a[last_a]] += wide
        out[at_b[last_b]] += 2 * wide
        digests, start, names = [], 0, self.names
        for n in (of_a + of_b).tolist():
            digests.append(hashlib.sha256(b"".join([names[i] for i in out[start : start + n].tolist()])[:-1]).hexdigest() if n else "")
            start += n
        n_links = np.bincount(document, n_a * n_b, len(texts)).astype(np.int64)
        counts = {"n_a": of_a, "n_b": of_b, "n_groups": np.bincount(document, minlength=len(texts)), "n_links": n_links, "groups_sha256": digests}
        return counts, *self.links(a, b, n_a, n_b, document)


_ready: dict[int, TokenizerPair] = {}


def _tokenizers(files: tuple[bytes, bytes]) -> TokenizerPair:
    """One pair per worker."""
    key = hash(files)
    if key not in _ready:
        _ready.clear()
        _ready[key] = TokenizerPair(*files)
    return _ready[key]


def _read(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def _packed(numbers: np.ndarray) -> bytes:
    return pa.compress(numbers.astype(np.uint32).tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, 4 * n, "zstd"), np.uint32).astype(np.int64)


_COUNTS = [("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string())]


def _block(pair: TokenizerPair, parts: list[tuple[pa.Array, dict, np.ndarray, np.ndarray]]) -> list[pa.Array]:
    """One row for the aligned slices of a block: its documents, each with its number of different links; the block's
    different links with the number of documents that hold them; and which of these each document holds how often."""
    ids = pa.concat_arrays([ids for ids, *_ in parts])
    columns = [pa.concat_arrays([pa.array(counts[name], kind) for _, counts, *_ in parts]) for name, kind in _COUNTS]
    different = np.concatenate([np.bincount(keys // pair.pairs, minlength=len(ids)) for ids, _, keys, _ in parts])
    links, at, holders = np.unique(np.concatenate([keys % pair.pairs for *_, keys, _ in parts]), return_inverse=True, return_counts=True)
    documents = pa.StructArray.from_arrays([ids, *columns, pa.array(different, pa.int64())], ["doc_id", *dict(_COUNTS), "different"])
    a, b = np.divmod(links, len(pair.bytes_b))
    links = pa.StructArray.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(holders, pa.int64())], ["a", "b", "holders"])
    return [pa.ListArray.from_arrays([0, len(x)], x) for x in (documents, links)] + \
        [pa.array([_packed(at)], pa.binary()), pa.array([_packed(np.concatenate([t for *_, t in parts]))], pa.binary())]


def align_tokens(documents: DataFrame, first: str, second: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every document ``doc_id``, the numbers of its tokens by both tokenizers ``n_a`` and ``n_b``, ``n_groups``,
    ``n_links``, ``n_best`` (links whose count is the highest of their first token), ``count_sum`` (over its links) and
    ``groups_sha256``, the digest of its groups written as ``a1,a2|b1;a3|b2,b3``.

    ``first`` is the JSON file of a byte-level BPE vocabulary, which reads a space and the text; ``second`` is a
    sentencepiece model, which adds the space itself.  Strings of special tokens are plain text.  Null and empty texts,
    and those that a tokenizer changes, have no tokens: all numbers are 0 and the digest is empty.  Repeated rows are
    documents of their own.
    """
    spark = documents.sparkSession
    files = spark.sparkContext.broadcast((_read(first), _read(second)))
    rows = documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, parts, size, done = _tokenizers(files.value), [], 0, 0

        def block() -> pa.RecordBatch:
            number = (TaskContext.get().partitionId() << 32) + done
            return pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), *_block(pair, parts)], ["block", "documents", "links", "held", "times"])

        for s in slices(batches):
            parts.append((s.column(0), *pair.align(s.column(1).to_pylist())))
            size += buffers(s.column(1))[1][-1]
            if size >= BLOCK_BYTES:
                yield block()
                parts, size, done = [], 0, done + 1
        if parts:
            yield block()

    counts = "n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups_sha256: string"
    blocks = saved(rows.mapInArrow(run, f"block long, documents array<struct<doc_id: {kind}, {counts}, different: bigint>>, "
                                        "links array<struct<a: int, b: int, holders: bigint>>, held binary, times binary"), "aligned")
    links = blocks.select("block", F.posexplode("links").alias("place", "link")).select("block", "place", "link.*")
    total = links.groupBy("a", "b").agg(F.sum("holders").alias("n"))
    best = total.groupBy("a").agg(F.max("n").alias("most"))
    counted = saved(total.join(best, "a").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best")), "links")
    returned = links.join(counted, ["a", "b"]).groupBy("block").agg(F.sort_array(F.collect_list(F.struct("place", "n", "best"))).alias("counts"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                docs, counts = (batch.column(c)[r].values for c in (0, 3))
                different = docs.field("different").to_numpy()
                at = np.concatenate([[0], np.cumsum(different)])
                held, times = (_unpacked(batch.column(c)[r].as_py(), at[-1]) for c in (1, 2))
                n, best = (np.zeros(0, np.int64),) * 2 if counts is None else (counts.field(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("n", "best"))
                sums = [np.diff(np.concatenate([[0], np.cumsum(times * x[held])])[at]) for x in (best, n)]
                fields = {c: docs.field(c) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")}
                fields |= {"n_best": pa.array(sums[0], pa.int64()), "count_sum": pa.array(sums[1], pa.int64()), "groups_sha256": docs.field("groups_sha256")}
                yield pa.RecordBatch.from_arrays(list(fields.values()), list(fields))

    return blocks.join(returned, "block", "left").select("documents", "held", "times", "counts") \
        .mapInArrow(finish, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def default_vocabularies() -> tuple[str, str]:
    """The files byte_bpe_50k.json and piece_bpe_32k.model in the folder named by TOKENIZER_DIR."""
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))

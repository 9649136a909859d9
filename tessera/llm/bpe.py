"""Byte-level BPE as a streaming transducer, and its decoder.

Text is split into pieces (words with their leading space, numbers, marks, white space); merges never
cross a piece.  Inside a piece, whether a token can still change depends on a bounded number of bytes to
its right, which follows from the merge list.  The encoder therefore reads a piece through a window,
emits the tokens that can no longer change and moves on, so a piece of any length needs the same memory.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import slices

#: Pieces remembered by a worker; the memory is emptied when full.
REMEMBERED = 400_000
#: A merge is kept as rank * 2**24 + new id, so that the least one is the first to apply.
ID_MASK = (1 << 24) - 1
NEVER = 1 << 62

# The pattern of byte-level BPE vocabularies: 's|'t|'re|'ve|'m|'ll|'d, an optional space with letters, with
# numbers or with other marks, and white space.  Here for texts up to U+024F, whose letters and numbers are few.
_LETTER, _NUMBER, _WHITE = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾", r"\t-\r \x85\xa0"
_NEAR = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTER}]+| ?[{_NUMBER}]+| ?[^{_WHITE}{_LETTER}{_NUMBER}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")
_BEYOND = re.compile("[^\x00-ɏ]")
_SPACES = r"\t-\r \x85\xa0  -     　"
_far = None


def _pieces(text: str) -> list[str]:
    global _far
    if not _BEYOND.search(text):
        return _NEAR.findall(text)
    if _far is None:
        import regex
        _far = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACES}\p{{L}}\p{{N}}]+|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+")
    return _far.findall(text)


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: printable bytes for themselves, the rest
    from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class _Lengths(dict):
    """Number of tokens of any piece of text; pieces are remembered, but for very long ones."""

    def __init__(self, transducer: Transducer) -> None:
        self.transducer = transducer

    def __missing__(self, piece: str) -> int:
        data = piece.encode()
        if len(data) > self.transducer.window:
            return sum(1 for _ in self.transducer._stream(data))
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[piece] = len(self.transducer._merge(data))
        return found


class Transducer:
    """Encoder and decoder for one vocabulary file (JSON with ``model.vocab``, ``model.merges`` and ``added_tokens``)."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        letters, vocab = _byte_letters(), spec["model"]["vocab"]
        self.bytes = {i: bytes(letters[c] for c in t) for t, i in vocab.items()}
        self.single = [0] * 256
        for i, b in self.bytes.items():
            if len(b) == 1:
                self.single[b[0]] = i
        self.merges: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocab[a], vocab[b]] = rank * (ID_MASK + 1) + vocab[a + b]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes |= {i: t.encode() for t, i in self.special.items()}
        self.names = {i: str(i) for i in self.bytes}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.split_special = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if self.special else None
        self.lookahead = self._lookahead()
        self.window = 4 * self.lookahead + 2 * max(map(len, self.bytes.values()))
        self.known: dict[str, tuple[int, ...]] = {}
        self.lengths = _Lengths(self)

    def _lookahead(self) -> int:
        """Bytes to the right of a token that can decide whether it stays as it is.

        ``reach[t]`` is that number for merges of lower rank than the current one.  Merging a and b needs b to
        have formed and not been taken by its own right neighbour, so it adds b and b's reach to a's.
        """
        reach = dict.fromkeys(self.bytes, 0)
        for (a, b), merge in self.merges.items():
            new = merge & ID_MASK
            reach[new] = max(reach[new], reach[b])
            reach[a] = max(reach[a], len(self.bytes[b]) + reach[b])
        return max(reach.values(), default=0) + 1

    def _merge(self, data: bytes) -> list[int]:
        """Tokens of a short run of bytes: the pair of lowest rank is merged, leftmost first, until none is left."""
        ids = [self.single[b] for b in data]
        get, none = self.merges.get, NEVER
        ranks = [get(pair, none) for pair in zip(ids, ids[1:])]
        while ranks:
            best = min(ranks)
            if best == none:
                break
            i = ranks.index(best)
            ids[i : i + 2] = [new] = [best & ID_MASK]
            del ranks[i]
            if i:
                ranks[i - 1] = get((ids[i - 1], new), none)
            if i < len(ranks):
                ranks[i] = get((new, ids[i + 1]), none)
        return ids

    def _stream(self, data: bytes) -> Iterator[int]:
        """Tokens of one piece, read through a window; each is emitted once ``lookahead`` bytes follow it."""
        start = 0
        while start < len(data):
            end = start + self.window
            for token in self._merge(data[start:end]):
                if end < len(data) and start + len(self.bytes[token]) > end - self.lookahead:
                    break
                start += len(self.bytes[token])
                yield token

    def encode(self, text: str) -> list[int]:
        """Token ids of ``text``; strings of special tokens become those tokens."""
        ids: list[int] = []
        known = self.known
        if self.split_special and any(s in text for s in self.special):
            for part in self.split_special.split(text):
                ids += [self.special[part]] if part in self.special else self.encode(part)
            return ids
        for piece in _pieces(text):
            try:
                ids += known[piece]
            except KeyError:
                data = piece.encode()
                if len(data) > self.window:
                    ids += self._stream(data)
                    continue
                if len(known) >= REMEMBERED:
                    known.clear()
                known[piece] = found = tuple(self._merge(data))
                ids += found
        return ids

    def count(self, text: str) -> int:
        """Number of tokens that ``encode`` gives."""
        if self.split_special and any(s in text for s in self.special):
            return sum(1 if part in self.special else self.count(part) for part in self.split_special.split(text))
        return sum(map(self.lengths.__getitem__, _pieces(text)))

    def decode(self, ids: Iterable[int]) -> str:
        """Text of the tokens.  The state between tokens is at most the three bytes of an unfinished
        character; bytes that form no character become U+FFFD."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        ids, of = list(ids), self.bytes
        out = [state.decode(b"".join([of[i] for i in ids[k : k + 4096]])) for k in range(0, len(ids), 4096)]
        return "".join(out) + state.decode(b"", True)


def default_vocabulary() -> str:
    """The file byte_bpe_50k.json in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_vocabulary(path: str) -> str:
    """The vocabulary file's text; its size is that of the vocabulary, whatever the corpus."""
    with open(path, encoding="utf-8") as f:
        return f.read()


_ready: dict[int, Transducer] = {}


def _transducer(vocabulary: str) -> Transducer:
    """One transducer per worker and vocabulary."""
    key = hashlib.sha256(vocabulary.encode()).digest()
    if key not in _ready:
        _ready.clear()
        _ready[key] = Transducer(vocabulary)
    return _ready[key]


def _rows(documents: DataFrame, key: str, value: str) -> tuple[DataFrame, str]:
    rows = documents.select(F.col(key).alias("doc_id"), F.col(value).alias("value"))
    return rows, rows.schema["doc_id"].dataType.simpleString()


def encode_texts(documents: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``ids``, the tokens of the whole text (none for a null or empty one)."""
    vocabulary = documents.sparkSession.sparkContext.broadcast(read_vocabulary(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = _transducer(vocabulary.value)
        for b in slices(batches):
            ids = [t.encode(x or "") for x in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    rows, kind = _rows(documents, key, text)
    return rows.mapInArrow(run, f"doc_id {kind}, ids array<int>")


def count_tokens(documents: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``text_hash`` for every row; null and empty texts have no tokens."""
    vocabulary = documents.sparkSession.sparkContext.broadcast(read_vocabulary(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = _transducer(vocabulary.value)
        for b in slices(batches):
            count = [t.count(x or "") for x in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(count, pa.int64()), b.column(2)], ["doc_id", "n_tokens", "text_hash"])

    rows, kind = _rows(documents, key, text)
    return rows.withColumn("text_hash", F.xxhash64("value")).mapInArrow(run, f"doc_id {kind}, n_tokens long, text_hash long")


def decode_tokens(encoded: DataFrame, path: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``doc_id`` and ``text`` of token arrays (empty for null or no tokens)."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = _transducer(vocabulary.value)
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array([t.decode(x or []) for x in b.column(1).to_pylist()], pa.string())],
                                             ["doc_id", "text"])

    rows, kind = _rows(encoded, key, ids)
    return rows.mapInArrow(run, f"doc_id {kind}, text string")


def audit_round_trip(documents: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and ``decoded_sha256`` (of
    the decoded text): what is needed to compare tokenisations of a corpus without storing them."""
    vocabulary = documents.sparkSession.sparkContext.broadcast(read_vocabulary(path))

    def digest(data: str) -> str:
        return hashlib.sha256(data.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = _transducer(vocabulary.value)
        name = t.names
        for b in slices(batches):
            count, ids_digest, text_digest = [], [], []
            for x in b.column(1).to_pylist():
                ids = t.encode(x or "")
                count.append(len(ids))
                ids_digest.append(digest(",".join([name[i] for i in ids])))
                text_digest.append(digest(t.decode(ids)))
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(count, pa.int64()), pa.array(ids_digest, pa.string()),
                                              pa.array(text_digest, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows, kind = _rows(documents, key, text)
    return rows.mapInArrow(run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")

"""Byte-level BPE by longest matches: an encoder whose time grows with the length of a text, whatever it holds.

Merging pair by pair takes longer than linear time in a long piece.  But a sequence of tokens is what the merges
give exactly when each two neighbours, merged on their own, stay as they are.  So the encoder takes the longest token
that matches, then shorter ones, until one fits its neighbour; if none does, it goes back by one token.  Places that
turned out to lead nowhere are not entered again.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import slices

#: Pieces, and pairs of neighbours, that a worker remembers; the memory is emptied when full.
REMEMBERED = 500_000
#: Merges never cross these pieces: 's|'t|'re|'ve|'m|'ll|'d, letters, numbers or other marks after an optional space, and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class MatchingEncoder:
    """Encoder and decoder for ranked tokens, of which a lower rank is merged first.  Ranks are the token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.bytes[rank] = token
        self.longest = max(map(len, ranks))
        #: The two tokens that each token was merged from; none for single bytes.
        self.parts: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        # One character for each byte, since the automaton reads text.
        self.tokens = ahocorasick.Automaton()
        for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
            parts = self._parts(token)
            if len(parts) == 2:
                self.parts[rank] = parts
                self.merged[parts] = rank
            if len(parts) <= 2:  # others are never formed by merges
                self.tokens.add_word(token.decode("latin-1"), rank)
        self.neighbours: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}
        self.pieces = regex.compile(SPLIT).findall

    def _parts(self, token: bytes) -> tuple[int, ...]:
        """What the merges below the token's own rank make of its bytes."""
        cut, own = [token[i : i + 1] for i in range(len(token))], self.ranks[token]
        while len(cut) > 1:
            rank, i = min((self.ranks.get(x + y, own), i) for i, (x, y) in enumerate(zip(cut, cut[1:])))
            if rank >= own:
                break
            cut[i : i + 2] = [cut[i] + cut[i + 1]]
        return tuple(self.ranks[x] for x in cut)

    def _fits(self, left: int, right: int) -> bool:
        """Whether two tokens stay apart when their bytes are merged together.

        Their merges are undone, the latest first.  If the parts that touch in between would have been merged
        before the merge undone last, one of the tokens would never have formed.
        """
        pair = left, right
        found = self.neighbours.get(pair)
        if found is not None:
            return found
        fits, last = True, len(self.bytes)
        while fits:
            fits = self.merged.get((left, right), last) >= last
            if left in self.parts and (left > right or right not in self.parts):
                last, left = left, self.parts[left][1]
            elif right in self.parts:
                last, right = right + 1, self.parts[right][0]  # of two equal merges the left one comes first
            else:
                break
        if len(self.neighbours) >= REMEMBERED:
            self.neighbours.clear()
        self.neighbours[pair] = fits
        return fits

    def _match(self, text: str, most: int) -> int | None:
        """The longest token of at most ``most`` bytes that ``text`` starts with."""
        for n in range(min(most, self.tokens.longest_prefix(text)), 0, -1):
            rank = self.tokens.get(text[:n], None)
            if rank is not None:
                return rank
        return None

    def merge(self, piece: bytes) -> list[int]:
        """Tokens of one piece."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        text, out, at, most, closed = piece.decode("latin-1"), [], 0, self.longest, set()
        while at < len(text):
            token = self._match(text[at : at + self.longest], most)
            if token is None:  # nothing fits here: give back the token before and try a shorter one
                closed.add(at)
                most = len(self.bytes[out.pop()])
                at, most = at - most, most - 1
                continue
            end = at + len(self.bytes[token])
            if end not in closed and (not out or self._fits(out[-1], token)):
                out.append(token)
                at, most = end, self.longest
            else:
                most = end - at - 1
        return out

    def encode(self, text: str) -> np.ndarray:
        """Token ids of the text as unsigned 32-bit integers.  The tokens of a piece are remembered."""
        known, found = self.known, []
        for piece in self.pieces(text):
            ids = known.get(piece)
            if ids is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                ids = known[piece] = np.array(self.merge(piece.encode()), "<u4").tobytes()
            found.append(ids)
        return np.frombuffer(b"".join(found), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the tokens stand for."""
        return b"".join([self.bytes[i] for i in ids.tolist()])


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a file with a token in base 64 and its rank on each line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def default_ranks() -> str:
    """The file byte_bpe_multi_50k.tiktoken in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


_ready: dict[str, MatchingEncoder] = {}


def _encoder(ranks: dict[bytes, int], name: str) -> MatchingEncoder:
    """One encoder per worker."""
    if name not in _ready:
        _ready.clear()
        _ready[name] = MatchingEncoder(ranks)
    return _ready[name]


def encode_texts(documents: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``ids``, the tokens of the whole text (none for a null or empty one), by the ranks in the file ``path``.
    Strings of special tokens are plain text."""
    def run(encoder: MatchingEncoder, keys: pa.Array, texts: list[str]) -> pa.RecordBatch:
        ids = [encoder.encode(t) for t in texts]
        at = np.cumsum([0, *map(len, ids)])
        tokens = pa.array(np.concatenate(ids).astype(np.int32), pa.int32())
        return pa.RecordBatch.from_arrays([keys, pa.ListArray.from_arrays(pa.array(at, pa.int32()), tokens)], ["doc_id", "ids"])

    return _each_slice(documents, path, key, text, run, "ids array<int>")


def decode_tokens(encoded: DataFrame, path: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``doc_id`` and ``text`` of token arrays (empty for null or no tokens).  Bytes that form no character become U+FFFD."""
    ranks, name = _shared(encoded, path)
    rows = encoded.select(F.col(key).alias("doc_id"), F.col(ids).alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks.value, name)
        for b in batches:
            texts = [encoder.decode(np.array(x or [], np.int64)).decode("utf-8", "replace") for x in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text string")


def audit_round_trip(documents: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian 32-bit integers) and ``decoded_sha256`` (of the
    bytes decoded from them), by which two tokenisations of a corpus are compared without storing them.  Null and
    empty texts have no tokens and the digest of nothing."""
    def run(encoder: MatchingEncoder, keys: pa.Array, texts: list[str]) -> pa.RecordBatch:
        ids = [encoder.encode(t) for t in texts]
        columns = [pa.array([len(x) for x in ids], pa.int64()), pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                   pa.array([hashlib.sha256(encoder.decode(x)).hexdigest() for x in ids], pa.string())]
        return pa.RecordBatch.from_arrays([keys, *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _each_slice(documents, path, key, text, run, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def _shared(df: DataFrame, path: str) -> tuple[Broadcast, str]:
    """The ranks, whose size is that of the vocabulary, sent to all workers, and a name for them."""
    ranks = read_ranks(path)
    return df.sparkSession.sparkContext.broadcast(ranks), hashlib.sha256(repr(ranks).encode()).hexdigest()


def _each_slice(documents: DataFrame, path: str, key: str, text: str, run: Callable[[MatchingEncoder, pa.Array, list[str]], pa.RecordBatch],
                result: str) -> DataFrame:
    """``run`` with an encoder, over a few MB of text at a time."""
    ranks, name = _shared(documents, path)
    rows = documents.select(F.col(key).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks.value, name)
        for b in slices(batches):
            yield run(encoder, b.column(0), b.column(1).to_pylist())

    return rows.mapInArrow(each, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {result}")

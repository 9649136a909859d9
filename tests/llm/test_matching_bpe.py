"""Encoding by longest matches against another encoder of the same ranks, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import time

import pytest
import tiktoken

from tessera.llm import matching_bpe, queries

rng = random.Random(12)
TEXTS = ["The quick brown fox.", "The quick brown fox.", "", None, " ", "\n\n  x", "a\r\nb \r c;\r\n", "<|endoftext|>", "we'll it's 'S", "née Zoë – 東京タワー 🗼",
         "a　b c\x1cd \x85e", "ab" * 4000, "   x   ", "1234567 3.14159", "\x00 \x00", "ÿþ" * 50, "привет, мир! नमस्ते",
         *("".join(rng.choice("aeiounst .,\n\r\tÉß0'ж") for _ in range(rng.randint(1, 300))) for _ in range(100))]


@pytest.fixture(scope="module")
def ranks():
    return matching_bpe.read_ranks(matching_bpe.default_ranks())


@pytest.fixture(scope="module")
def other(ranks):
    return tiktoken.Encoding("other", pat_str=matching_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def encoder(ranks):
    return matching_bpe.MatchingEncoder(ranks)


def digests(ids: list[int], text: str) -> tuple[int, str, str]:
    return len(ids), hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest(), hashlib.sha256(text.encode()).hexdigest()


def test_strings_of_tokens_are_merged_alike(encoder, other, ranks):
    """Any bytes, also those that are no text, taken as one piece."""
    tokens = list(ranks)
    for _ in range(20_000):
        piece = b"".join(rng.choice(tokens) for _ in range(rng.randint(1, 6)))
        assert encoder.merge(piece) == other._core_bpe.encode_single_piece(piece)


def test_small_vocabulary_with_dead_ends():
    """Ranks under which the longest matches are often wrong."""
    ranks = {bytes([b]): b for b in range(256)}
    for token in (b"ab", b"bc", b"cd", b"abc", b"bcd", b"aa", b"aaaa", b"da", b"cda", b"abcd", b"aab"):
        ranks[token] = len(ranks)
    small, plain = matching_bpe.MatchingEncoder(ranks), tiktoken.Encoding("small", pat_str=".+", mergeable_ranks=ranks, special_tokens={})
    for _ in range(5_000):
        piece = "".join(rng.choice("abcd") for _ in range(rng.randint(1, 30))).encode()
        assert small.merge(piece) == plain._core_bpe.encode_single_piece(piece)


def test_texts_and_round_trip(spark, other):
    rows = [(k, t, 1) for k, t in enumerate(TEXTS)]
    df = spark.createDataFrame([*rows, (None, "no id", 1), rows[0]], "doc_id long, text string, n_tokens int")
    encoded = matching_bpe.encode_texts(df, matching_bpe.default_ranks())
    got = {r["doc_id"]: r["ids"] for r in encoded.collect()}
    assert got == {k: other.encode_ordinary(t or "") for k, t, _ in [*rows, (None, "no id", 1)]}
    assert {r["doc_id"]: r["text"] for r in matching_bpe.decode_tokens(encoded, matching_bpe.default_ranks()).collect()} == \
        {k: t or "" for k, t, _ in [*rows, (None, "no id", 1)]}


def test_whole_table(spark, tiny, other):
    rows = spark.read.parquet(os.path.join(tiny, "documents.parquet")).select("doc_id", "text").collect()
    assert {tuple(r) for r in queries.matched_tokens(spark, tiny).collect()} == {(k, *digests(other.encode_ordinary(t or ""), t or "")) for k, t in rows}
    assert queries.matched_tokens(spark, tiny).limit(0).collect() == []


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert matching_bpe.audit_round_trip(none, matching_bpe.default_ranks()).collect() == []


def test_time_grows_with_length(encoder):
    """A piece of a million letters."""
    began = time.time()
    assert b"".join(encoder.bytes[i] for i in encoder.merge(b"ab" * 500_000)) == b"ab" * 500_000
    assert time.time() - began < 60

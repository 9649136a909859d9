"""Aligned tokens against a plain two-pointer walk, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tessera.llm import queries
from tessera.llm.bpe import Transducer, read_vocabulary
from tessera.llm.token_alignment import TokenizerPair, align_tokens, common_ends, default_vocabularies

rng = random.Random(11)
TEXTS = ["The quick brown fox.", "The quick brown fox.", "", None, " ", "\n", "a\r\nb \r c;\r\n", "x▁y", "<|endoftext|> <s> </s><unk>", "tab\tand  two   spaces ",
         "née Zoë – 東京タワー 🗼", "a　b c\x1cd \x85e", "ab" * 900, "   x", "1234567 3.14159", "ﬁ é", "\x00 \x00",
         *("".join(rng.choice("aeiounst .,\n\r\tÉß0'") for _ in range(rng.randint(1, 300))) for _ in range(60))]


def walked(texts: list[tuple[int, str | None]]) -> set[tuple]:
    """Every document's row, from both tokenizers' ids for whole texts."""
    first, second = default_vocabularies()
    encoder, pieces = Tokenizer.from_file(first), sentencepiece.SentencePieceProcessor(model_file=second)
    encoder.encode_special_tokens = True
    bytes_a = Transducer(read_vocabulary(first)).bytes

    def bytes_b(i: int) -> bytes:
        piece = pieces.id_to_piece(i)
        return bytes.fromhex(piece[3:5]) if re.fullmatch("<0x..>", piece) else piece.replace("▁", " ").encode()

    documents, holders = [], Counter()
    for key, text in texts:
        a, b = (encoder.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)) if text else ([], [])
        if not b"".join(bytes_a[i] for i in a) == b"".join(map(bytes_b, b)) == (" " + (text or "")).encode():
            a, b = [], []
        ends_a, ends_b = np.cumsum([len(bytes_a[i]) for i in a]).tolist(), np.cumsum([len(bytes_b(i)) for i in b]).tolist()
        groups, i, j = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            x, y = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append((a[i:x], b[j:y]))
            i, j = x, y
        links = Counter((x, y) for g, h in groups for x in g for y in h)
        holders.update(links.keys())
        documents.append((key, len(a), len(b), groups, links))
    most: dict[int, int] = {}
    for (x, _), n in holders.items():
        most[x] = max(most.get(x, 0), n)
    rows = set()
    for key, n_a, n_b, groups, links in documents:
        written = ";".join(",".join(map(str, g)) + "|" + ",".join(map(str, h)) for g, h in groups)
        best = sum(n for link, n in links.items() if holders[link] == most[link[0]])
        rows.add((key, n_a, n_b, len(groups), links.total(), best, sum(n * holders[link] for link, n in links.items()),
                  hashlib.sha256(written.encode()).hexdigest() if groups else ""))
    return rows


def test_common_ends_equal_the_intersection():
    draw = np.random.default_rng(3)
    for _ in range(300):
        a, b = (np.unique(draw.integers(0, 400, draw.integers(0, most))) for most in (250, 40))
        for x, y in ((a, b), (b, a)):
            i, j = common_ends(x, y)
            assert x[i].tolist() == y[j].tolist() == np.intersect1d(a, b).tolist()


def test_aligned_tokens_equal_the_walk(spark):
    rows = list(enumerate(TEXTS))
    df = spark.createDataFrame([(k, t, "clash") for k, t in rows], "doc_id long, text string, links string").repartition(5)
    assert {tuple(r) for r in align_tokens(df, *default_vocabularies()).collect()} == walked(rows)


def test_whole_table_equals_the_walk(spark, tiny):
    got = queries.aligned_tokens(spark, tiny)
    rows = spark.read.parquet(os.path.join(tiny, "documents.parquet")).select("doc_id", "text").collect()
    assert {tuple(r) for r in got.collect()} == walked([tuple(r) for r in rows])


def test_repeated_rows_null_ids_and_no_rows(spark):
    schema = "doc_id long, text string"
    rows = align_tokens(spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "one two"), (2, None)], schema), *default_vocabularies()).collect()
    assert sorted((r["doc_id"] or 0, r["n_links"], r["count_sum"]) for r in rows) == [(0, 2, 6), (1, 2, 6), (1, 2, 6), (2, 0, 0)]
    assert align_tokens(spark.createDataFrame([], schema), *default_vocabularies()).collect() == []


@pytest.mark.parametrize("most", [1, 40])
def test_links_listed_in_parts(monkeypatch, most):
    """Groups with more links than are listed at once count equal tokens first; the sums stay the same."""
    pair = TokenizerPair(*(open(path, "rb").read() for path in default_vocabularies()))
    want = pair.align(TEXTS)
    monkeypatch.setattr("tessera.llm.token_alignment.MOST_LINKS", most)
    got = pair.align(TEXTS)
    assert all(np.array_equal(x, y) for x, y in zip(want[1:], got[1:]))

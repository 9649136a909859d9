"""Edge cases: many pattern sets in one session, logs without a readable line, 64-bit ids, settings."""

from __future__ import annotations

import random

import pytest

from tessera.operators import substrings
from tessera.session import build_session


def test_many_pattern_sets_in_one_session(spark):
    docs = spark.createDataFrame([(i, f"text with word{i} inside") for i in range(40)], "doc_id long, text string")
    for i in range(40):
        hits = substrings.substring_hits(docs, spark.createDataFrame([(i, f"word{i} ")], "item_id long, text string"))
        assert [(r.item_id, r.doc_id) for r in hits.collect()] == [(i, i)]


@pytest.mark.parametrize("size", [30, 1_000_000])
def test_hits_equal_looking_for_every_pattern(spark, monkeypatch, size):
    """Made-up texts and patterns of all lengths, also at the edges of texts, over bytes of several letters and repeated."""
    monkeypatch.setattr(substrings, "SLICE_BYTES", size)
    rng = random.Random(6)
    texts = ["".join(rng.choice("abé東 ") for _ in range(rng.randint(0, 60))) for _ in range(80)] + [None, "", "common " * 9] * 3
    patterns = [t[a : a + rng.randint(1, 40)] for t in texts[:60] for a in [rng.randrange(len(t) + 1)]] + ["common", "common c", "zz", None, "", "a" * 70]
    docs = spark.createDataFrame([*enumerate(texts), (None, "ab"), (0, texts[0])], "doc_id long, text string").repartition(4)
    items = spark.createDataFrame([*enumerate(patterns), (None, "a")], "item_id long, text string")
    want = sorted((i, d) for i, p in enumerate(patterns) for d, t in enumerate(texts) if p and t and p in t)
    assert sorted(map(tuple, substrings.substring_hits(docs, items).collect())) == want
    assert substrings.substring_hits(docs, items.limit(0)).collect() == []


def test_session_keeps_the_shuffle_setting(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    assert build_session("again").conf.get("spark.sql.shuffle.partitions") == "13"
    spark.conf.set("spark.sql.shuffle.partitions", before)

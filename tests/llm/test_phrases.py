"""Phrase counts and scores against plain counting, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tessera.llm import phrases, queries

rng = random.Random(13)


def counted(rows: list[tuple[str | None, str | None]]) -> tuple[Counter, Counter]:
    """Occurrences of every phrase of one to five words, and all words, by language."""
    found, words = Counter(), Counter()
    for lang, text in rows:
        lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(w)
            found.update((lang or "und", *w[i : i + n]) for n in range(1, 6) for i in range(len(w) - n + 1))
    return found, words


def mined(rows: list[tuple[str | None, str | None]], least: int, most: int) -> list[tuple]:
    found, words = counted(rows)
    out = []
    for (lang, *w), a in found.items():
        longer = [k for k, f in found.items() if k[0] == lang and len(k) > len(w) + 1 and f >= a and f >= least
                  and any(list(k[i : i + len(w)]) == w for i in range(1, len(k) - len(w) + 1))] if a >= least and len(w) > 1 else [0]
        if not longer:
            cuts = [(found[lang, *w[:k]], found[lang, *w[k:]]) for k in range(1, len(w))]
            score, _, l, r = min((1000 * a * words[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            out.append((lang, " ".join(w), a, l, r, words[lang], score))
    ranked = []
    for lang in words:
        own = sorted((x for x in out if x[0] == lang), key=lambda x: (-x[6], -x[2], x[1].encode()))[:most]
        ranked += [(x[0], k + 1, *x[1:]) for k, x in enumerate(own)]
    return sorted(ranked)


@pytest.fixture(scope="module")
def texts():
    vocabulary = ["The", "of", "New", "york", "CITY", "é", "É", "ßa", "x\x1cy", "and", "in", "a", "São", "Paulo", "'s"]
    passages = ["New york CITY hall", "in the middle of the", "São  Paulo"]
    rows = [(None, "only here, once"), ("en", None), ("en", ""), ("en", " \t\n"), ("fr", "..."), ("de", "New\tyork. New york"), ("und", "only here")]
    for _ in range(400):
        w = [rng.choice(vocabulary) if rng.random() < 0.7 else rng.choice(passages) for _ in range(rng.randint(1, 40))]
        rows.append((rng.choice(["en", "en", "fr", None]), "".join(x + rng.choice([" ", " ", " ", "\t", ", ", "\r\n", "! "]) for x in w)))
    return rows + rows[-30:]


@pytest.mark.parametrize("least, most", [(8, 50), (1, 10_000), (40, 5)])
def test_phrases_equal_plain_counting(spark, texts, least, most):
    rows = texts if least > 1 else texts[:20]
    df = spark.createDataFrame([(lang, text, 0) for lang, text in rows], "lang string, text string, n int").repartition(5)
    assert sorted(tuple(r) for r in phrases.mine_phrases(df, least, most).collect()) == mined(rows, least, most)


def test_summary_keeps_every_frequent_key():
    """Few counters for many keys: what occurs more often than total / counters is still there."""
    draw = np.random.default_rng(5)
    for least in (5, 20, 100):
        blocks = [np.unique((draw.pareto(0.7, 3000) * 3).astype(np.uint64), return_counts=True) for _ in range(30)]
        total = Counter()
        for keys, counts in blocks:
            total.update(dict(zip(keys.tolist(), counts.tolist())))
        summary = phrases.Summary(total.total() // least + 1)
        for keys, counts in blocks:
            summary.add(keys, counts)
        kept = set(summary.frequent(least).tolist())
        assert summary.lost < least and {k for k, n in total.items() if n >= least} <= kept
        assert len(summary.keys) <= summary.capacity


def test_scores_beyond_64_bits(spark):
    n, a, l, r = 3 * 10**13, 10**11 + 7, 10**12 + 1, 10**12 + 3
    rows = [("en", "", n), ("en", "x y", a), ("en", "x", l), ("en", "y", r)]
    got = phrases.score_phrases(spark.createDataFrame(rows, "lang string, phrase string, n long")).collect()
    assert [tuple(x) for x in got] == [("en", 1, "x y", a, l, r, n, 1000 * a * n // (l * r))]


def test_no_rows(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_whole_table_in_ranks(spark, sf):
    rows = queries.common_phrases(spark, sf).collect()
    assert rows and all(x["a"] >= 100 and x["score"] == 1000 * x["a"] * x["n"] // (x["l"] * x["r"]) for x in rows)

"""Corpus operators against brute force, round trips and held-out accuracy, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import bpe, cover_tree, fingerprints, html_text, language, ngram_join, packing, quality, queries, repeats, toxicity
from tessera.llm.suffix_arrays import common_prefixes, suffix_array

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score double"
rng = random.Random(4)
LONG = " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(4000))
#: Null and empty texts, a null id, repeated rows, a very long text, ties, and a column whose name clashes with a result.
ODD = [(1, "one two three four five six seven", "en", "a", 33, 0.0), (2, "one two three four five six seven", "en", "a", 33, 0.0),
       (2, "one two three four five six seven", "en", "a", 33, 0.0), (3, None, None, None, None, None), (4, "", "en", None, 0, None),
       (None, "words without an id", "en", None, 19, None), (5, LONG, "en", "a", len(LONG), 0.0), (6, LONG[:-9], "en", "a", 0, 0.0),
       (7, "123 456", None, "b", 7, 0.0), (8, "É ü", "fr", "b", 3, 0.0)]


@pytest.fixture(scope="module")
def odd_rows(spark):
    return spark.createDataFrame(ODD, DOCUMENTS)


@pytest.fixture(scope="module")
def no_rows(spark):
    return spark.createDataFrame([], DOCUMENTS)


def brute_components(texts: dict[int, str]) -> dict[int, int]:
    sets = {}
    for i, t in texts.items():
        w = t.split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in texts:
        for b in texts:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in texts}


def test_near_duplicates_equal_all_pairs(spark):
    texts, base = {}, [[f"w{rng.randrange(900)}" for _ in range(rng.randint(1, 90))] for _ in range(12)]
    for i in range(150):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = f"n{rng.randrange(999)}"
        texts[i] = " ".join(words)
    got = ngram_join.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == brute_components(texts)


def test_signatures_differ_in_no_more_bits_than_the_sets():
    texts = pa.array([" ".join(f"w{rng.randrange(40)}" for _ in range(rng.randint(0, 60))) for _ in range(40)] + ["", None, LONG])
    of, h = ngram_join.shingles(texts)
    sets = [set(h[of == i].tolist()) for i in range(len(texts))]
    bits = [sum((x % 2**64) << 64 * k for k, x in enumerate(s)) for s in ngram_join.signatures(of, h, len(texts)).to_pylist()]
    assert all((x ^ y).bit_count() <= len(a ^ b) for x, a in zip(bits, sets) for y, b in zip(bits, sets))


def test_near_duplicates_around_a_common_passage(spark):
    """Many documents quote one passage, with own text that leaves them just above or below the threshold."""
    passage, texts = [f"p{k}" for k in range(60)], {}
    for i in range(120):
        own = [f"o{i % 40}x{k}" if i % 3 else f"o{i}x{k}" for k in range(rng.randint(2, 16))]
        texts[i] = " ".join(own + passage if i % 2 else passage + own)
    got = ngram_join.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == brute_components(texts)


def test_near_duplicates_when_the_texts_needed_are_shuffled(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "MOST_SENT", 0)
    texts = {i: " ".join([f"o{i // 2}x{k}" for k in range(30)] + [f"e{i}x{k}" for k in range(i % 5)]) for i in range(60)}
    got = ngram_join.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == brute_components(texts)


def test_shingles_of_the_same_documents_share_one_list(spark):
    held = {1: range(0, 50), 2: range(0, 50), 3: range(40, 60), 4: range(90, 95)}
    entries = spark.createDataFrame([(i, 60, 1, s, s, s < 20 or s > 40) for i, of in held.items() for s in of], "doc_id long, n long, matches int, pos int, shingle long, early boolean")
    got = sorted(tuple(r) for r in ngram_join._merged(entries).select("doc_id", "pos", "early", "shingles").collect())
    # shingles 0 to 39 are in 1 and 2, of which 20 to 39 are early in neither; 41 to 49 are in 1, 2 and 3
    assert got == [(1, 0, True, 20), (1, 41, True, 9), (2, 0, True, 20), (2, 41, True, 9), (3, 41, True, 9)]


def test_marked_rows_hold_all_that_are_asked_for(spark):
    rows, ids = spark.range(5000).withColumnRenamed("id", "doc_id"), spark.range(0, 5000, 50).withColumnRenamed("id", "doc_id")
    marked = {r["doc_id"] for r in ngram_join._marked(rows, ids).where("marked").collect()}
    assert set(range(0, 5000, 50)) <= marked and len(marked) < 1000
    assert ngram_join._marked(rows, ids.limit(0)).where("not marked").count() == 5000


def test_one_copy_outlives_both_kinds_of_deduplication(spark):
    """Texts of over 200 bytes delivered twice, under one id, without an id and under several."""
    same, unnamed, mixed, several = (LONG[k : k + 600] for k in (0, 3000, 6000, 9000))
    rows = [(1, same), (1, same), (None, unnamed), (None, unnamed), (None, mixed), (4, mixed), (None, mixed), (6, several), (5, several), (7, LONG[12000:12600]), (7, "another text")]
    kept = ngram_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    want = {(1, same), (None, unnamed), (4, mixed), (5, several), (7, LONG[12000:12600]), (7, "another text")}
    for got in (kept, repeats.drop_repeats(kept)):
        got = [tuple(r) for r in got.collect()]
        assert len(got) == len(want) and set(got) == want


def test_repeats_equal_brute_force(spark):
    passage = LONG[:450]
    texts = {1: "start " + passage + " end", 2: passage[100:350] + LONG[900:1200], 3: "ab " * 150, 4: LONG[2000:2199], 5: LONG[2000:2199], 6: "é" * 120, 7: ""}
    raw = {i: t.encode() for i, t in texts.items()}
    count = {}
    for t in raw.values():
        for k in range(len(t) - 199):
            count[t[k : k + 200]] = count.get(t[k : k + 200], 0) + 1
    want = {}
    for i, t in raw.items():
        gone = set()
        for k in range(len(t) - 199):
            if count[t[k : k + 200]] > 1:
                gone.update(range(k, k + 200))
        want[i] = bytes(c for k, c in enumerate(t) if k not in gone)
    got = repeats.remove_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in got} == want
    assert all(r["n_bytes"] - r["n_removed"] == len(r["kept"]) for r in got)


def test_a_repeated_passage_stays_where_it_occurs_first(spark):
    """Every string of 200 bytes is left once; a short text that a longer one quotes in full is not lost in both."""
    quoted, shared = LONG[:300], LONG[1000:1500]
    texts = [(9, quoted), (4, f"it says: {quoted} and more"), (2, shared + " then " + LONG[3000:3100]), (3, LONG[3200:3300] + shared[100:]), (8, shared), (8, shared),
             (None, shared), (5, "ab " * 300), (6, "ab " * 200), (7, LONG[5000:5250]), (None, LONG[5000:5250]), (1, LONG[5000:5250]), (11, "no repeats"), (12, None), (13, "")]
    got = repeats.drop_repeats(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    seen, want = set(), []
    for i, t in sorted(texts, key=lambda r: (r[0] is None, r[0])):
        gone = set()
        for k in range(len(t or "") - 199):
            if t[k : k + 200] in seen:
                gone.update(range(k, k + 200))
            seen.add(t[k : k + 200])
        if kept := "".join(c for k, c in enumerate(t or "") if k not in gone) or not t:
            want.append((i, kept if t else t))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert sum(quoted in (r["text"] or "") for r in got) == 1


def test_suffix_arrays_equal_sorting():
    for _ in range(200):
        s = [rng.randrange(rng.choice([1, 2, 5])) for _ in range(rng.randint(1, 40))]
        order = suffix_array(np.array(s))
        assert order.tolist() == sorted(range(len(s)), key=lambda i: s[i:])
        before, common = common_prefixes(np.array(s), order)
        for x, y in zip(order, order[1:]):
            assert before[y] == x
            assert s[x : x + common[y]] == s[y : y + common[y]] and s[x + common[y] : x + common[y] + 1] != s[y + common[y] : y + common[y] + 1]


def test_tokens_equal_the_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ours, theirs = bpe.Transducer(bpe.read_vocabulary(path)), Tokenizer.from_file(path)
    texts = ["", "a<|endoftext|> b", "a" * 5000, " " * 3000 + "x", "don't 12³ Ⅷ 一二　\x85", "the" * 900] \
        + ["".join(chr(rng.choice([32, 10, rng.randrange(1, 591), rng.randrange(1, 0xD7FF)])) for _ in range(200)) for _ in range(50)]
    for t in texts:
        ids = theirs.encode(t, add_special_tokens=False).ids
        assert ours.encode(t) == ids and ours.decode(ids) == t and ours.count(t) == len(ids)


def test_top_k_equals_brute_force():
    x, ids = np.floor(np.random.default_rng(1).normal(size=(900, 8)) * 9), np.arange(900)
    got = cover_tree.search(x[::50], ids[::50], x, ids, 5)
    score = x[::50] @ x.T
    score[ids[::50, None] == ids] = -np.inf
    assert got["vec_id"].tolist() == np.lexsort((np.broadcast_to(ids, score.shape), -score), axis=1)[:, :5].ravel().tolist()


def test_signatures_estimate_weighted_jaccard():
    a = LONG[:6000]
    b = a[:4000] + LONG[9000:11000]
    s = fingerprints.signatures(pa.array([a, b, a, "", None]))
    assert (s[0] == s[2]).all() and (s[3] == s[4]).all()
    assert abs((s[0] == s[1]).mean() - 0.5) < 0.2


def test_disguised_words_are_restored(spark):
    # made-up sentences with disguised words
    clean = ["the idiot said a stupid thing", "an idiot and a clown", "what a stupid clown that is"] * 20
    model = toxicity.fit_characters(spark.createDataFrame([(t,) for t in clean], "text string"))
    for told, meant in {"1d10t": "idiot", "i d i o t": "idiot", "$tup1d": "stupid", "cloooown": "clown"}.items():
        assert toxicity.suspicious(pa.array([f"so {told} x"]))[0] and model.restore(told) == meant


def test_disguises_reach_the_scores(spark):
    # made-up sentences with disguised words
    clean = ["the idiot said a stupid thing", "an idiot and a loser", "what a stupid loser that is"] * 20
    model = toxicity.fit_characters(spark.createDataFrame([(t,) for t in clean], "text string"))
    words = toxicity.ToxicWords({"idiot": 0.9, "loser": 0.9}, 0.01)
    for told, meant in {"idio7": "idiot", "1d107": "idiot", "1053r": "loser", "i d 1 0 t": "idiot", "1 0 5 3 r": "loser", "1d107!": "idiot!", "idiot!": "idiot!"}.items():
        assert model.restore_text(f"such {told} there") == f"such {meant} there"
        for text in (f"such {told} there", told):
            assert words.scores(model.restore_all(pa.array([text])))[0] > 0.8
    for plain in ("idiot99", "99idiot", "1d10t99"):
        assert words.scores(model.restore_all(pa.array([plain])))[0] > 0.8
    for number in ("in 1053 and 10537", "1 0 5 3"):
        assert model.restore_text(number) == number and words.scores(model.restore_all(pa.array([number])))[0] < 0.1


def test_spelled_out_doubled_and_parted_words_reach_the_scores(spark):
    # made-up sentences with disguised words
    clean = ["the idiot said a stupid thing", "an idiot and a loser", "what a stupid loser that is", "balloons and coffee for us", "send an offer to us"] * 20
    model = toxicity.fit_characters(spark.createDataFrame([(t,) for t in clean], "text string"))
    words = toxicity.ToxicWords({"idiot": 0.9, "stupid": 0.9, "tous": 0.9}, 0.01)
    for told in ("i - d - i - o - t", "i/d/i/o/t", "i,d,i,o,t", "i...d...i...o...t", "idiioott"):
        assert model.restore_text(f"such {told} there") == "such idiot there"
    for told in ("i - d - i - o - t", "i/d/i/o/t", "i,d,i,o,t", "i...d...i...o...t", "idiioott", "st upid", "stu pid"):
        for text in (f"such {told} there", told):
            assert words.scores(model.restore_all(pa.array([text]), words.share.keys()))[0] > 0.8
    for plain in clean[3:5]:
        assert words.scores(model.restore_all(pa.array([plain]), words.share.keys()))[0] < 0.1


def test_the_decoder_finds_the_cheapest_reading():
    """Against all readings of short stretches under a random model."""
    model = toxicity.CharacterModel(np.random.default_rng(5).uniform(0.1, 6, (27, 27, 27)).astype(np.float32))

    def cost(read):
        a = b = 0
        total = 0.0
        for c in read + " ":
            s = ord(c) - 96 if "a" <= c <= "z" else 0
            total, a, b = total + float(model.cost[a, b, s]), b, s
        return total

    for _ in range(60):
        told = "".join(rng.choice("ab1035.-") for _ in range(rng.randint(1, 6)))
        ways = [("", 0.0)]
        for i, c in enumerate(told):
            equal = c.isalpha() and i > 0 and told[i - 1] == c
            third = equal and i > 1 and told[i - 2] == c
            if c.isalpha():
                options = [(c, 3.0 * third)] + [("", 0.0)] * (third or equal and told[i + 1 : i + 2] == c)
                if equal and len(options) == 1 and any(told[k] == told[k + 1] and told[k + 2] == told[k + 3] and (told[k] + told[k + 2]).isalpha() for k in range(len(told) - 3)):
                    options.append(("", 2.0))
            elif c in toxicity.LOOKS_LIKE:
                options = [(x, 1.0) for x in toxicity.LOOKS_LIKE[c]] + [(c, 7.0)]
            else:
                options = [("", 0.5), (" ", 0.5)]
            ways = [(w + o, p + q) for w, p in ways for o, q in options]
        assert model.restore(told) == min((p + cost(w), w) for w, p in ways)[1]


def test_a_very_long_stretch_takes_seconds():
    model = toxicity.CharacterModel(np.random.default_rng(5).uniform(0.1, 6, (27, 27, 27)).astype(np.float32))
    start = time.process_time()
    assert len(model.restore("a1b0" * 75_000)) == 300_000
    assert time.process_time() - start < 20


def test_toxic_words_count_by_text_but_not_by_copy(spark):
    # made-up sentences, some with the label toxic
    def some(n):
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))

    copied = some(60).split()
    toxic = [f"{some(12)} harm yourself {some(12)}" for _ in range(60)] + [" ".join(["copied", *copied[:k], some(1), *copied[k:]]) for k in range(60)]
    rows = [(t, 1) for t in toxic] + [(some(25), 0) for _ in range(300)]
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    share = toxicity.fit_toxic_words(labelled, toxicity.fit_characters(labelled)).share
    assert "yourself" in share and "harm" in share and "copied" not in share


def test_main_text_of_a_broken_page():
    page = ('<html><body><nav><a href="/">Home</a></nav><article><h1>A &amp; B</h1><p><b>First\n line<br>goes on.<p>Second, with more words in it.</p></article>'
            '<div class="comments"><p>Nice post!</p></div><footer>&copy; me</footer>')
    assert html_text.main_texts([page, "", "<script>x</script>"], html_text.fit_extractor()) == ["A & B\n\nFirst line goes on.\n\nSecond, with more words in it.", "", ""]


def test_main_text_goes_on_after_custom_elements_and_icons():
    model = html_text.fit_extractor()
    for icon in ("<svg-icon></svg-icon>", "<svg/>", '<svg viewBox="0 0 1 1" />', "<svg><path/></svg>", "<button-group></button-group>", "<title-bar></title-bar>"):
        page = f"<html><body><article><h1>Title</h1><p>The first part of the article.</p>{icon}<p>The second part of the article.</p></article></body></html>"
        assert html_text.main_texts([page], model) == ["Title\n\nThe first part of the article.\n\nThe second part of the article."]


def test_main_text_outside_a_body_tag():
    pages = ["One line of text.<br>Another line.", "Only text, 1 < 2.", "\ufeff<html><head><meta charset=utf-8></head>No body tag<br>here.</html>",
             "<body><article><p>Inside the body there is text.</p></article></body>After its end.</html>"]
    assert html_text.main_texts(pages, html_text.fit_extractor()) == [
        "One line of text. Another line.", "Only text, 1 < 2.", "No body tag here.", "Inside the body there is text.\n\nAfter its end."]


def test_widths_have_least_padding():
    longest, rows = np.array([1.0, 2, 5, 9, 10]), np.array([5.0, 1, 7, 2, 3])
    assert packing.optimal_widths(longest, rows, 2) == [5, 10]
    assert packing.optimal_widths(longest, rows, 9) == [1, 2, 5, 9, 10]


def test_batches_keep_to_the_budget(odd_rows, no_rows):
    got = packing.pack(odd_rows, budget=5000, buckets=3)
    assert got.count() == len(ODD) and packing.pack(no_rows).count() == 0
    full = got.groupBy("batch_id").agg(F.count("*").alias("n"), F.max("width").alias("w")).where("n * w > 5000 and n > 1")
    assert full.count() == 0


def test_batches_are_filled_by_tokens(spark):
    texts = ["一二三四五六七八九十" * 30, "0123456789abcdef" * 40, "a few words", "", None] * 6
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoder = bpe.Transducer(bpe.read_vocabulary(bpe.default_vocabulary()))
    got = packing.pack_tokens(rows, budget=1500, buckets=3).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in got} == {i: len(encoder.encode(t or "")) for i, t in enumerate(texts)}
    batches = {}
    for r in got:
        assert r["n_tokens"] <= r["width"]
        batches.setdefault(r["batch_id"], []).append(r["width"])
    assert all(len(w) == 1 or sum(w) <= 1500 for w in batches.values())


def test_odd_rows_and_empty_tables(spark, odd_rows, no_rows):
    labels = spark.createDataFrame([(1, 1, 0), (5, 0, 1), (5, 0, 1)], "doc_id long, quality int, toxic int")
    good = quality.fit_quality(odd_rows.join(labels, "doc_id"))
    known = language.fit_languages(odd_rows)
    for rows, n in ((odd_rows, len(ODD)), (no_rows, 0)):
        characters = toxicity.fit_characters(rows)
        words = toxicity.fit_toxic_words(rows.join(labels, "doc_id"), characters)
        for got in (quality.score_quality(rows, good), language.identify_languages(rows, known), toxicity.score_toxicity(rows, characters, words),
                    fingerprints.compare_with_edits(rows), ngram_join.near_duplicates(rows), repeats.remove_repeats(rows)):
            assert got.count() == n
        for kept in (quality.keep_quality(rows, good), language.keep_known_languages(rows, known), ngram_join.keep_one_of_each(rows), repeats.drop_repeats(rows)):
            assert kept.columns == rows.columns and kept.count() <= n
    assert {r["lang_pred"] for r in language.identify_languages(odd_rows.where("doc_id in (3, 4, 7)"), known).collect()} == {"und"}


def test_held_out_accuracy(spark, sf):
    labels = spark.read.parquet(f"{sf}/labels.parquet")
    good = queries.quality_scores(spark, sf).where("held_out").join(labels, "doc_id")
    assert good.where("predicted = quality").count() >= 0.95 * good.count()
    toxic = queries.toxicity_scores(spark, sf).where("held_out").join(labels, "doc_id")
    assert toxic.where("predicted = 1 and toxic = 0").count() <= 1 and toxic.where("predicted = 1").count() >= 0.5 * toxic.where("toxic = 1").count()
    lang = queries.document_languages(spark, sf).where("held_out").join(spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert lang.where("lang = lang_pred").count() >= 0.95 * lang.count()


def test_pipeline_keeps_columns_and_packs_all(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tiny)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
    assert corpus_pipeline.run(spark, tiny).where("batch_id is null").count() == 0

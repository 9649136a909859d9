"""Toxicity scores of texts restored from a noisy channel.

Writers hide words from filters by look-alike characters (1d10t), spacing (i d i o t, i/d/i/o/t, id iot) and
repetition (idiooot, iiddiioott).  Each suspicious stretch becomes a lattice: a character may stand for itself, for the letters it
looks like, for a word boundary or for nothing.  The Viterbi path under a character model of the corpus
restores the stretch.  Restored texts are scored by words and word beginnings that labelled texts show to
be toxic.
"""

from __future__ import annotations

import math
import re
from collections.abc import Container, Iterator, Set
from dataclasses import dataclass
from functools import cached_property
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.ngram_join import all_shingles
from tessera.llm.sketches import BITS, count_hashes
from tessera.llm.stores import saved
from tessera.llm.texts import buffers, powers, slices

#: Letters that other characters look like.
LOOKS_LIKE = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
#: Costs, in nats, of reading a character as a look-alike, of leaving out a separator or a repeated letter, of
#: keeping a third equal letter, of leaving out one of two equal letters where doubles follow each other, and of a
#: character that stays as it is but is no letter.
COST = {"alike": 1.0, "skip": 0.5, "repeat": 3.0, "double": 2.0, "other": 7.0}
#: Separators between two letters of a word spelled out, at most.
APART = 5

BEGINNINGS = (4, 5, 6)
#: Labelled texts are near copies if this share of their BANDS * BAND minima agrees; only those that agree in a
#: whole band are compared.
COPY, BANDS, BAND = 0.7, 15, 4

_MARKS = re.escape("".join(c for c in LOOKS_LIKE if not c.isdigit()))
_ALIKE, _ONE = f"[0-9{_MARKS}]", rf"(?:[^\W_]|[{_MARKS}])"
_SUSPICIOUS = re.compile(
    rf"(?<![^\W_])(?:{_ONE}(?:[^\w{_MARKS}]|_){{1,{APART}}}+){{2,}}{_ONE}(?![^\W_])"                    # single characters with separators
    rf"|(?<![^\W_])(?<![{_MARKS}])(?:[^\W\d_]++{_ALIKE}|{_ALIKE}++[^\W\d_]){_ONE}*+"                # letters and look-alikes
    rf"|(?<![^\W\d_])[^\W\d_]*(?:([^\W\d_])\1\1|([^\W\d_])\2([^\W\d_])\3)[^\W\d_]*")             # three equal letters in a row, or two pairs
_DOUBLES = re.compile(r"([^\W\d_])\1([^\W\d_])\2")
_LETTERS = re.compile(r"[^\W\d_]+")
_WORD = re.compile(r"[^\W\d_]{3,}")


_ALL_ALIKE = "0123456789" + "".join(LOOKS_LIKE)
_IS_LETTER, _IS_ALIKE = np.zeros(256, bool), np.zeros(256, bool)
_IS_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_IS_ALIKE[[*range(48, 58), *(ord(c) for c in LOOKS_LIKE)]] = True


def suspicious(column: pa.Array) -> np.ndarray:
    """Which texts may hold a disguised word; the others need no restoring.

    Signs are a look-alike beside a letter, three equal ASCII letters or two pairs of them in a row, or a single letter
    next to another single character.
    """
    data, at = buffers(column)
    if len(data) < 4:
        return np.ones(len(column), bool)
    letter, alike = _IS_LETTER[data], _IS_ALIKE[data]
    found = np.zeros(len(data), bool)
    found[:-1] = alike[:-1] & letter[1:] | letter[:-1] & alike[1:]
    twice = (data[:-1] | 32 == data[1:] | 32) & letter[:-1] & (data[:-1] < 128)
    found[:-2] |= twice[:-1] & twice[1:]
    found[:-3] |= twice[:-2] & twice[2:]
    solid = np.flatnonzero(letter | alike)
    gap = np.diff(solid, prepend=-2, append=len(data) + 1)
    alone = (gap[:-1] > 1) & (gap[1:] > 1)
    near = alone[:-1] & alone[1:] & (gap[1:-1] <= 4 * APART + 1) & (letter[solid[:-1]] | letter[solid[1:]])  # a separator has up to 4 bytes
    found[solid[:-1][near]] = True
    return np.bincount(np.repeat(np.arange(len(column)), np.diff(at)), found, len(column)) > 0


def _trigrams(column: pa.Array) -> np.ndarray:
    """Codes of three symbols in a row (0 other, 1-26 letters), set in the bits that choose a counting cell."""
    data, _ = buffers(column)
    if len(data) < 3:
        return np.zeros(0, np.uint64)
    lower = data | 32
    symbol = np.where((lower >= 97) & (lower <= 122) & (data < 128), lower - 96, 0).astype(np.uint64)
    return ((symbol[:-2] * np.uint64(27) + symbol[1:-1]) * np.uint64(27) + symbol[2:]) << np.uint64(64 - BITS)


@dataclass(frozen=True)
class CharacterModel:
    """-log probability of a symbol after two others, from counts over a whole corpus."""

    cost: np.ndarray

    @cached_property
    def costs(self) -> list:
        return self.cost.tolist()

    def restore(self, stretch: str) -> str:
        """The likeliest reading of one suspicious stretch, in lower case."""
        table = self.costs
        # per state, the last two symbols, the least cost and the way there: a reading and the way before it
        paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        text = stretch.lower()
        doubled = _DOUBLES.search(text) is not None
        for i, c in enumerate(text):
            run = i >= 1 and text[i - 1] == c and c.isalpha()
            readings: list[tuple[str, float]] = []
            if c.isalpha():
                third = run and i >= 2 and text[i - 2] == c
                readings = [(c, COST["repeat"] if third else 0.0)]
                if third or run and text[i + 1 : i + 2] == c:
                    readings.append(("", 0.0))
                elif run and doubled:
                    readings.append(("", COST["double"]))
            elif c in LOOKS_LIKE:
                readings = [(x, COST["alike"]) for x in LOOKS_LIKE[c]] + [(c, COST["other"])]
            else:
                wide = c.isspace() and text[i - 1 : i].isspace()  # two spaces part words, one parts letters
                readings = [(" ", 0.0)] if wide else [("", COST["skip"]), (" ", COST["skip"])]
            reached: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (cost, way) in paths.items():
                for reading, price in readings:
                    if reading:
                        s = ord(reading) - 96 if "a" <= reading <= "z" else 0
                        state, total = (b, s), cost + price + table[a][b][s]
                    else:
                        state, total = (a, b), cost + price
                    if state not in reached or total < reached[state][0]:
                        reached[state] = total, (reading, way) if reading else way
            paths = reached
        _, _, way = min((cost + table[a][b][0], (a, b), way) for (a, b), (cost, way) in paths.items())
        out = []
        while way:
            reading, way = way
            out.append(reading)
        return "".join(reversed(out))

    def readings(self, stretch: str) -> tuple[str, str]:
        """The reading of a stretch in its text, and other possible ones.

        Exclamation marks at the end are taken for punctuation first and for letters second, other look-alikes
        there for letters first.  The stretch as written is among the others, as it may hold a plain word.
        Numbers stay as they are.
        """
        if not any(map(str.isalpha, stretch)):
            return stretch, ""
        word = stretch.rstrip("!")
        others = [stretch]
        if word != stretch:
            others.append(self.restore(stretch))
        if (bare := word.rstrip(_ALL_ALIKE)) != word and not bare.isalpha():
            others.append(self.restore(bare))
        return self.restore(word) + stretch[len(word) :], " ".join(others)

    def restore_text(self, text: str) -> str:
        """The text with its suspicious stretches restored."""
        return _SUSPICIOUS.sub(lambda m: self.readings(m[0])[0], text)

    def joined(self, text: str, sought: Set[str]) -> list[str]:
        """Words among ``sought`` that the text holds in two parts (id iot), where the model prefers them whole."""
        parts = _LETTERS.findall(text.lower())
        if sought.isdisjoint(map(add, parts, parts[1:])):
            return []
        pairs = {(a, b) for a, b in zip(parts, parts[1:]) if a + b in sought}
        return sorted(a + b for a, b in pairs if self.restore(f"{a} {b}") == a + b)

    def restore_all(self, column: pa.Array, sought: Set[str] = frozenset()) -> list[str]:
        """Every text with its suspicious stretches restored, followed by their other readings and by the words among
        ``sought`` that it holds in two parts; nulls as empty texts."""
        known: dict[str, tuple[str, str]] = {}

        def restored(text: str) -> str:
            others: list[str] = []

            def replace(m: re.Match[str]) -> str:
                if m[0] not in known:
                    known[m[0]] = self.readings(m[0])
                first, more = known[m[0]]
                others.append(more)
                return first

            return "\n".join([_SUSPICIOUS.sub(replace, text), *others])

        texts = [restored(t) if t and s else t or "" for t, s in zip(column.to_pylist(), suspicious(column))]
        return ["\n".join([t, *self.joined(t, sought)]) for t in texts] if sought else texts


def fit_characters(documents: DataFrame, text: str = "text") -> CharacterModel:
    """Character model from all texts; the counts have one size for any corpus."""
    count = count_hashes(documents.select(text), _trigrams)[: 27**3].reshape(27, 27, 27).astype(float)
    total = count.sum(2, keepdims=True)
    after_one = (count.sum(0) + 0.1) / (count.sum((0, 2))[:, None] + 2.7)
    return CharacterModel(-np.log((count + 5 * after_one[None]) / (total + 5)).astype(np.float32))


def _of_word(word: str) -> tuple[str, ...]:
    """The word itself and, marked by a hyphen, its beginnings."""
    return (word, *(word[:k] + "-" for k in BEGINNINGS if len(word) > k))


class _Known(dict):
    """For any word, those of its signs that are on a list (all signs without one); each word is looked up once."""

    def __init__(self, listed: Container[str] | None) -> None:
        self.listed = listed

    def __missing__(self, word: str) -> tuple[str, ...]:
        found = self[word] = tuple(s for s in _of_word(word) if self.listed is None or s in self.listed)
        return found


def _signs(text: str, known: _Known) -> set[str]:
    """Words of three or more letters and the beginnings of longer ones, as far as they are known."""
    return {sign for word in set(_WORD.findall(text.lower())) for sign in known[word]}


def _minima(column: pa.Array) -> np.ndarray:
    """Per text the least values of its word shingles under several hashes; two texts agree in about as many as
    their shingles are alike."""
    of, h = all_shingles(column, 3)
    least = np.zeros((len(column), BANDS * BAND), np.uint32)
    some, start = np.unique(of, return_index=True)
    if len(some):
        for k, factor in enumerate(powers(BANDS * BAND + 1)[1:]):
            least[some, k] = np.minimum.reduceat(h * factor, start) >> np.uint64(32)
    return least


def _groups(minima: dict[int, bytes]) -> dict[int, int]:
    """For every text hash that of one text of its group; near copies, and their near copies, form a group."""
    group: dict[int, int] = {}

    def root(text: int) -> int:
        while group[text] != text:
            group[text] = text = group[group[text]]
        return text

    firsts: dict[tuple[int, bytes], list[int]] = {}
    for text in sorted(minima):
        own = np.frombuffer(minima[text], np.uint32)
        bands = [(k, own[k * BAND : (k + 1) * BAND].tobytes()) for k in range(BANDS)]
        met = sorted({f for band in bands for f in firsts.get(band, ())})
        alike = (np.frombuffer(b"".join(minima[f] for f in met), np.uint32).reshape(len(met), -1) == own).mean(1) if met else np.zeros(0)
        group[text] = text
        copies = np.flatnonzero(alike >= COPY).tolist()
        for k in copies:
            group[root(met[k])] = root(text)
        if not copies:
            for band in bands:
                firsts.setdefault(band, []).append(text)
    return {text: root(text) for text in group}


@dataclass(frozen=True)
class ToxicWords:
    """Share of toxic texts among those with a word or beginning, and among those with none."""

    share: dict[str, float]
    otherwise: float

    def chance(self, word: str) -> float:
        """Share of the word or of that of its beginnings that has the largest; 0 if none is listed."""
        return max(self.share.get(s, 0.0) for s in _of_word(word))

    def scores(self, texts: list[str]) -> list[float]:
        """Probability that each text is toxic: 1 minus the chance that none of its listed words makes it so."""
        starts = {s[: BEGINNINGS[0]] for s in self.share}
        parts = [set(t.lower().split()) for t in texts]
        maybe = (p for p in set().union(*parts) if p[: BEGINNINGS[0]] in starts or not p.isalpha())
        marked = {p: found for p in maybe if (found := {w: c for w in _WORD.findall(p) if w[: BEGINNINGS[0]] in starts and (c := self.chance(w))})}
        scores = []
        for own in parts:
            words = {w: c for p in own & marked.keys() for w, c in marked[p].items()}
            scores.append(1 - (1 - self.otherwise) * math.prod(1 - words[w] for w in sorted(words)))
        return scores


def _chance(hits: int, total: int, rate: float) -> float:
    """Probability of ``hits`` or more toxic texts among ``total`` if a word had nothing to do with it."""
    return sum(math.exp(math.lgamma(total + 1) - math.lgamma(k + 1) - math.lgamma(total - k + 1) + k * math.log(rate) + (total - k) * math.log1p(-rate))
               for k in range(hits, min(total, hits + 50) + 1))


def fit_toxic_words(labelled: DataFrame, model: CharacterModel, text: str = "text", label: str = "toxic") -> ToxicWords:
    """Learn from labelled texts which words mark toxic ones.

    A word or beginning counts once for each text that has it; near copies count as one text, so a toxic text
    that was copied a thousand times proves no more than one.  It is listed if nearly all it counts for is toxic
    and chance would hardly put any word on the list.  Rows without a label take no part; without rows of both
    labels the list is empty.  The driver holds a sketch of each labelled text, so ``labelled`` should be a sample.
    """
    data = saved(labelled.where(F.col(label).isNotNull())
                 .select(F.col(text).alias("text"), F.xxhash64(F.col(text)).alias("hash"), F.col(label).cast("int").alias("label")), "labelled")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, 0):
            yield pa.RecordBatch.from_arrays([b.column(1), pa.array([m.tobytes() for m in _minima(b.column(0))], pa.binary())], ["hash", "minima"])

    sketches = data.select("text", "hash").mapInArrow(sketch, "hash long, minima binary")
    groups = labelled.sparkSession.sparkContext.broadcast(_groups({r["hash"]: bytes(r["minima"]) for r in sketches.collect()}))

    def counted(rows: DataFrame, known: frozenset[str] | None) -> dict[str, int]:
        """Count of each sign (of ``known`` ones only, if given), and under "" that of all texts."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            signs, seen = _Known(known), set()
            for b in slices(batches, 0):
                for t, h in zip(model.restore_all(b.column(0)), b.column(1).to_pylist()):
                    group = groups.value[h]
                    seen.update((sign, group) for sign in ("", *_signs(t, signs)))
            yield pa.RecordBatch.from_arrays([pa.array([s for s, _ in seen], pa.string()), pa.array([g for _, g in seen], pa.int64())], ["sign", "group"])

        found = rows.select("text", "hash").mapInArrow(run, "sign string, group long").groupBy("sign").agg(F.count_distinct("group").alias("n"))
        return {r["sign"]: r["n"] for r in found.where(F.col("n") >= F.when(F.col("sign") == "", 1).otherwise(3 if known is None else 1)).collect()}

    toxic = counted(data.where("label = 1"), None)
    clean = counted(data.where("label = 0"), frozenset(toxic))
    n_toxic, n_clean = toxic.pop("", 0), clean.pop("", 0)
    if not n_toxic or not n_clean:
        return ToxicWords({}, n_toxic / max(n_toxic + n_clean, 1))
    rate, share = n_toxic / (n_toxic + n_clean), {}
    for sign, hits in toxic.items():
        both = hits + clean.get(sign, 0)
        if hits > (0.95 if sign.endswith("-") else 0.8) * both and _chance(hits, both, rate) * len(toxic) < 0.2:
            share[sign] = (hits + rate) / (both + 1)
    return ToxicWords(share, 0.02 * rate)


def score_toxicity(documents: DataFrame, characters: CharacterModel, words: ToxicWords, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every row; null and empty texts get the score of a text without
    listed words."""
    models = documents.sparkSession.sparkContext.broadcast((characters, words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        characters, words = models.value
        for b in slices(batches):
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(words.scores(characters.restore_all(b.column(1), words.share.keys())), pa.float64())], ["doc_id", "score"])

    rows = documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")

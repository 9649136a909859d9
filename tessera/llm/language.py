"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  Three letters in a row are bound into one vector:
the first letter's vector rotated twice, times the second's rotated once, times the third's.  A text is
the sum (bundle) of its trigram vectors, a language the sum of its training texts' unit vectors, and a
text's language is the prototype with the largest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import slices

DIMENSIONS = 512
#: Letters up to U+017F have a class each; later ones share these classes by remainder.
CLASSES = 160
UNKNOWN = "und"
#: Texts whose trigram counts are held as one matrix.
GROUP = 64

LETTERS = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (CLASSES, DIMENSIONS))
_ROTATED = np.roll(LETTERS, 1, 1), np.roll(LETTERS, 2, 1)


def _letter_classes() -> np.ndarray:
    """Class of every code point: 0 for what is not a letter, else 1 to CLASSES - 1."""
    letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    early = np.flatnonzero([c.isalpha() and c == c.lower() for c in map(chr, range(0x180))])
    classes = np.arange(0x110000) % (CLASSES - 1) + 1
    classes[early] = np.arange(len(early)) + 1
    return np.where(letter, classes, 0).astype(np.int32)


_classes: np.ndarray | None = None


def profiles(column: pa.Array) -> np.ndarray:
    """The bundled vector of each text, scaled to length 1; all zeros without letters.

    Case is folded first.  Any run of other characters counts as one word boundary, and a boundary also
    stands before and after the text.
    """
    global _classes
    if _classes is None:
        _classes = _letter_classes()
    joined = pc.utf8_lower(column.fill_null(""))
    size = pc.utf8_length(joined).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    n = len(column)
    points = np.frombuffer(("\n".join(joined.to_pylist()) + "\n").encode("utf-32-le"), np.uint32)
    codes, doc = _classes[points], np.repeat(np.arange(n), size)
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] > 0) | (codes[:-1] > 0) | (doc[1:] != doc[:-1])
    codes, doc = codes[keep].astype(np.int64), doc[keep]
    # a boundary before the text's first letter: the previous text ends with one
    a, b, c = np.concatenate([[0], codes[:-2]]), codes[:-1], codes[1:]
    whole = (doc[:-1] == doc[1:]) & (b > 0)
    gram = ((a * CLASSES + b) * CLASSES + c)[whole]
    of = doc[:-1][whole]
    out = np.zeros((n, DIMENSIONS), np.float32)
    if not len(gram):
        return out
    place = np.bincount(gram, minlength=CLASSES**3)
    seen = np.flatnonzero(place)
    place[seen] = np.arange(len(seen))
    index = place[gram]
    starts = np.searchsorted(of, np.arange(0, n + GROUP, GROUP))
    for lo in range(0, len(seen), 16_384):
        g = seen[lo : lo + 16_384]
        bound = (_ROTATED[1][g // CLASSES**2] * _ROTATED[0][g // CLASSES % CLASSES] * LETTERS[g % CLASSES]).astype(np.float32)
        for k, first in enumerate(range(0, n, GROUP)):
            i, o = index[starts[k] : starts[k + 1]] - lo, of[starts[k] : starts[k + 1]] - first
            if len(seen) > len(g):
                inside = (i >= 0) & (i < len(g))
                i, o = i[inside], o[inside]
            m = min(GROUP, n - first)
            counts = np.bincount(o * len(g) + i, minlength=m * len(g)).reshape(m, len(g))
            out[first : first + m] += counts.astype(np.float32) @ bound
    length = np.linalg.norm(out, axis=1, keepdims=True)
    return out / np.where(length > 0, length, 1)


@dataclass(frozen=True)
class Prototypes:
    names: list[str]
    vectors: np.ndarray

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language and cosine (0 to 1) of each text; ``und`` and 0 without letters or without any prototype."""
        unit = profiles(column)
        has = (unit != 0).any(1)
        if not self.names:
            return np.full(len(column), UNKNOWN, object), np.zeros(len(column))
        near = unit @ self.vectors.T
        best = near.argmax(1)
        names = np.array(self.names, object)[best]
        names[~has] = UNKNOWN
        return names, np.where(has, np.clip(near[np.arange(len(best)), best], 0, 1), 0).astype(float)


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> Prototypes:
    """One prototype per value of ``lang`` from all its texts; rows with null ``lang`` take no part.

    Each task adds up its own texts, so one short row per task and language is shuffled.
    """
    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for b in slices(batches):
            unit, langs = profiles(b.column(1)), np.array(b.column(0).to_pylist(), object)
            for name in set(langs):
                sums[name] = sums.get(name, 0) + unit[langs == name].sum(0, dtype=float)
        if sums:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sums)), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))], ["lang", "v"])

    parts = labelled.where(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text")) \
        .mapInArrow(bundle, "lang string, v array<double>")
    total = parts.select("lang", F.posexplode("v")).groupBy("lang", "pos").agg(F.sum("col").alias("v")) \
        .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("pos", "v"))).alias("v")) \
        .select("lang", F.col("v.v").alias("v")).orderBy("lang").collect()
    vectors = np.array([r["v"] for r in total], np.float32).reshape(len(total), DIMENSIONS)
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return Prototypes([r["lang"] for r in total], vectors / np.where(length > 0, length, 1))


def identify_languages(documents: DataFrame, model: Prototypes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row of ``documents``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            names, score = model.predict(b.column(1))
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(names, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    rows = documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def keep_known_languages(documents: DataFrame, model: Prototypes, least: float = 0.1, text: str = "text") -> DataFrame:
    """The rows, all columns unchanged, whose text has letters and a cosine of at least ``least`` to a language."""
    at = documents.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, at):
            names, score = model.predict(b.column(at))
            yield b.filter(pa.array((names != UNKNOWN) & (score >= least)))

    return documents.mapInArrow(run, documents.schema)

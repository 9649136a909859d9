"""Quality scores from document statistics by histogram gradient-boosted trees.

A document becomes one row of statistics (length, word lengths, character classes, repeated words and
lines); the trees are fitted on a bounded sample of labelled documents and score every document in
Arrow batches on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm import boosting
from tessera.llm.texts import buffers, slices, words

FEATURES = ("log_bytes", "log_words", "mean_word", "long_words", "upper", "digits", "marks", "other_marks", "non_ascii",
            "newlines", "distinct_words", "top_word", "same_as_last", "distinct_lines", "upper_starts", "stops")

_KIND = np.full(256, 5, np.uint8)  # 0 lower, 1 upper, 2 digit, 3 common marks, 4 other marks, 5 beyond ASCII, 6 space, 7 line feed
_KIND[97:123], _KIND[65:91], _KIND[48:58] = 0, 1, 2
_KIND[[c for c in range(33, 127) if not chr(c).isalnum()]] = 4
_KIND[[ord(c) for c in ".,;:'\"?-()"]] = 3
_KIND[[c for c in range(33)] + [127]] = 6
_KIND[10] = 7


def statistics(column: pa.Array) -> np.ndarray:
    """One row of FEATURES per text; an empty or null text is all zeros."""
    data, at = buffers(column)
    n, size = len(column), np.diff(at)
    out = np.zeros((n, len(FEATURES)))
    if not len(data):
        return out
    doc = np.repeat(np.arange(n), size)
    kinds = np.bincount(doc * 8 + _KIND[data], minlength=n * 8).reshape(n, 8)
    hashes, first = words(data, at)
    count = np.diff(first)
    some, many = np.maximum(size, 1), np.maximum(count, 1)
    of = np.repeat(np.arange(n), count)
    order = np.lexsort((hashes, of))
    h, o = hashes[order], of[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (o[1:] != o[:-1])
    runs = np.diff(np.append(np.flatnonzero(new), len(h)))
    top = np.zeros(n)
    np.maximum.at(top, o[new], runs)
    same = np.bincount(of[1:][(hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])], minlength=n)
    solid = size - kinds[:, 6] - kinds[:, 7]
    lines = [(len(set(x)), len(x)) for x in (t.split("\n") for t in column.fill_null("").to_pylist())]
    capital = np.zeros(n)
    start = np.flatnonzero((_KIND[data] == 1) & np.concatenate([[True], _KIND[data[:-1]] >= 6]))
    capital += np.bincount(doc[start], minlength=n)
    out[:] = np.stack([
        np.log1p(size), np.log1p(count), solid / many, np.maximum(0, solid - 12 * count) / some, kinds[:, 1] / some,
        kinds[:, 2] / some, kinds[:, 3] / many, kinds[:, 4] / many, kinds[:, 5] / some, kinds[:, 7] / many,
        np.bincount(o[new], minlength=n) / many, top / many, same / many, [a / b for a, b in lines], capital / many,
        np.bincount(doc[data == 46], minlength=n) / many], 1)
    out[size == 0] = 0
    return out


def _with_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in slices(batches):
        x = statistics(b.column(1))
        yield pa.RecordBatch.from_arrays([b.column(0), pa.array(list(x), pa.list_(pa.float64()))], ["label", "x"])


def fit_quality(labelled: DataFrame, text: str = "text", label: str = "quality") -> boosting.Trees:
    """Trees for ``label`` (0 or 1); rows without a label take no part.

    The statistics of all given rows are gathered for the fit, so pass a sample of bounded size."""
    data = labelled.where(F.col(label).isNotNull())
    got = data.select(F.col(label).cast("int").alias("label"), F.col(text).alias("text")) \
        .mapInArrow(_with_statistics, "label int, x array<double>").toPandas()
    x = np.array(got["x"].tolist(), float).reshape(len(got), len(FEATURES))
    order = np.lexsort(np.column_stack([x, got["label"]]).T) if len(got) else []
    return boosting.fit(x[order], got["label"].to_numpy(float)[order])


def score_quality(documents: DataFrame, model: boosting.Trees, key: Column | str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` (as ``doc_id``) and ``score`` (0 to 1, higher: label 1 likelier) for every row; null and empty
    texts get the score of a text without words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(model.score(statistics(b.column(1))))], ["doc_id", "score"])

    rows = documents.select(F.col(key).alias("doc_id") if isinstance(key, str) else key.alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def keep_quality(documents: DataFrame, model: boosting.Trees, least: float = 0.3, text: str = "text") -> DataFrame:
    """The rows of ``documents``, all columns unchanged, whose text scores at least ``least``."""
    at = documents.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, at):
            yield b.filter(pa.array(model.score(statistics(b.column(at))) >= least))

    return documents.mapInArrow(run, documents.schema)

"""Bounded samples of labelled documents."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled documents used to fit a classifier, about; more are thinned evenly by a hash of their id.
FIT_ROWS = 20_000


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, where: Column | None = None, key: str = "doc_id",
                   text: str = "text", rows: int = FIT_ROWS) -> DataFrame:
    """``text`` and ``label`` of at most about ``rows`` documents that have a label (and fulfil ``where``, a
    condition on ``key``), the same ones in every run.

    The sampled labels, a table of bounded size, are sent to the documents, whose texts are not shuffled.  Of
    several labels for one id the largest counts.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull() & (F.lit(True) if where is None else where)) \
        .groupBy(key).agg(F.max(label).alias(label))
    share = math.ceil(1_000_000 * min(1.0, rows / max(known.count(), 1)))
    known = known.where(F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1_000_000)) < share)
    return documents.select(key, text).join(F.broadcast(known), key).select(text, label)

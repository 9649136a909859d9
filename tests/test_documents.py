from __future__ import annotations

import numpy as np
import pytest
from tessera.plans import embeddings as EM


def _check_separator_laws(text, cuts, size):
    covered = [False] * len(text)
    last_end = 0
    for start, piece in cuts:
        assert piece and len(piece) <= size
        assert text[start:start + len(piece)] == piece
        assert not piece[0].isspace() and not piece[-1].isspace()
        assert start >= last_end
        last_end = start + len(piece)
        for i in range(start, last_end):
            covered[i] = True
    assert all(ch.isspace() for i, ch in enumerate(text) if not covered[i])


def test_mmr_and_approximate(spark, sf):
    exact = EM.retrieve_top_k(spark, sf).toPandas()
    approx = EM.retrieve_top_k_approximate(spark, sf).toPandas()
    pairs = set(zip(exact.query_id, exact.vec_id))
    found = set(zip(approx.query_id, approx.vec_id))
    assert len(pairs & found) >= 0.9 * len(pairs)
    assert not approx.duplicated(["query_id", "vec_id"]).any()
    mmr = EM.retrieve_mmr(spark, sf).toPandas()
    first = mmr[mmr["rank"] == 1].set_index("query_id").vec_id
    top1 = exact[exact["rank"] == 1].set_index("query_id").vec_id
    assert (first == top1.loc[first.index]).all()
    assert mmr.groupby("query_id").size().max() == 3

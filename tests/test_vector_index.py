"""Search of stored vectors against comparing every pair."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.operators.vector_index import PARTS, build_index

draw = np.random.default_rng(21)


def _unit(m: np.ndarray) -> np.ndarray:
    return m / np.linalg.norm(m, axis=1, keepdims=True)


def _frame(spark, m: np.ndarray):
    return spark.createDataFrame([(i, x.tolist(), "clash") for i, x in enumerate(m)], "vid long, u array<double>, cells string").repartition(3)


def _best(queries: np.ndarray, stored: np.ndarray, k: int) -> list[tuple]:
    scores = np.round(queries @ stored.T, 9)
    return [(q, r + 1, int(v), float(scores[q, v])) for q in range(len(queries)) for r, v in enumerate(np.lexsort((np.arange(len(stored)), -scores[q]))[:k])]


@pytest.mark.parametrize("spread", [0.05, 1.0])
@pytest.mark.parametrize("cells", [1, 12, None])
def test_equals_all_pairs(spark, tmp_path, spread, cells):
    """Close groups of made-up vectors, and vectors all over the sphere; some of them are equal."""
    middle = _unit(draw.standard_normal((9, 6)))
    stored = _unit(middle[draw.integers(0, 9, 500)] + spread * draw.standard_normal((500, 6)))
    stored[400:] = stored[:100]
    queries = np.concatenate([stored[::40], _unit(draw.standard_normal((15, 6)))])
    index = build_index(_frame(spark, stored), f"{tmp_path}/index", cells)
    for k in (1, 4, 600):
        got = sorted(map(tuple, index.search(_frame(spark, queries), k).collect()))
        want = _best(queries, stored, k)
        assert [g[:3] for g in got] == [w[:3] for w in want] and np.allclose([g[3] for g in got], [w[3] for w in want], atol=2e-9)


def test_reads_only_cells_that_can_matter(spark, tmp_path):
    """Once a search is known to need few cells, the files of all others are spoilt; it must not notice."""
    middle = _unit(draw.standard_normal((20, 8)))
    stored = _unit(middle[np.arange(800) % 20] + 0.01 * draw.standard_normal((800, 8)))
    index, query = build_index(_frame(spark, stored), f"{tmp_path}/index", 20), _frame(spark, stored[:1])
    units = np.array(index.centres)
    kept = {int(c) for c, d, r in zip(index.cells, np.linalg.norm(units - stored[0], axis=1), index.radius) if d - r < 0.1}
    assert len(kept) < len(index.cells) / 2
    for file in tmp_path.glob("index/vectors/cell=*/*.parquet"):
        if int(file.parent.name.removeprefix("cell=")) not in kept:
            file.write_text("spoilt")
    assert [r.vec_id for r in index.search(query, 3).orderBy("rank").collect()] == [w[2] for w in _best(stored[:1], stored, 3)]


def test_queries_are_not_copied_to_every_cell(spark, tmp_path):
    """Vectors all over the sphere need nearly all cells, yet a query travels a few times only."""
    index = build_index(_frame(spark, _unit(draw.standard_normal((900, 12)))), f"{tmp_path}/index", 60)
    queries = _frame(spark, _unit(draw.standard_normal((50, 12)))).select("vid", "u", F.lit(0.1).alias("reached"))
    copies = index._cells_of(queries, 1)
    assert copies.count() <= 50 * PARTS
    assert copies.select(F.explode("cells").alias("cell"), "vid").distinct().count() > 50 * len(index.cells) / 2


def test_empty_index(spark, tmp_path):
    index = build_index(_frame(spark, np.zeros((1, 2))).limit(0), f"{tmp_path}/index")
    assert index.search(_frame(spark, _unit(np.ones((1, 2)))), 3).collect() == []

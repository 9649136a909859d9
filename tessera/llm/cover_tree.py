"""Exact top-k inner products by a dual-tree search over cover trees.

Vectors are dealt into blocks of bounded size.  In each pair of a query block and a candidate block both
sides are indexed by a cover tree: a node's children are centres that lie apart from each other and cover
its vectors within a smaller radius.  Pairs of nodes whose largest possible product cannot beat the worst
kth score of the query group are pruned; the best k of each block are then ranked together.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block, at most about; each block is indexed and searched by one task.
BLOCK_ROWS = 8192
#: Vectors in a leaf; these are compared by one matrix product.
LEAF = 128
#: A node's children cover its vectors within its radius divided by this.
BASE = 1.3


@dataclass
class Node:
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    length: float
    children: list["Node"] = field(default_factory=list)


def build(x: np.ndarray, rows: np.ndarray | None = None, centre: np.ndarray | None = None) -> Node:
    """Cover tree over the rows of ``x``."""
    rows = np.arange(len(x)) if rows is None else rows
    centre = x[rows].mean(0) if centre is None else centre
    own = x[rows]
    squares = (own**2).sum(1)

    def distance(point: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(squares - 2 * (own @ point) + point @ point, 0))

    away = distance(centre)
    node = Node(rows, centre, float(away.max(initial=0)) * (1 + 1e-9) + 1e-3, float(np.sqrt(centre @ centre)))
    if len(rows) <= LEAF or away.max() < 1e-3:
        return node
    # a vector that no centre covers becomes the next one, so centres lie apart from each other; in many
    # dimensions few vectors lie close together, and a bound on their number keeps the tree shallow
    near, of, centres = np.full(len(rows), np.inf), np.zeros(len(rows), np.int64), []
    while near.max() > node.radius / BASE and len(centres) < max(2, len(rows) // (LEAF // 2)):
        new = own[np.argmax(near > node.radius / BASE)]
        d = distance(new)
        closer = d < near
        near, of = np.where(closer, d, near), np.where(closer, len(centres), of)
        centres.append(new)
    groups = [np.flatnonzero(of == i) for i in range(len(centres))]
    if max(map(len, groups)) == len(rows):
        return node
    node.children = [build(x, rows[g], centres[i]) for i, g in enumerate(groups) if len(g)]
    return node


def search(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int) -> pd.DataFrame:
    """The k candidates of highest inner product for each query, ties to the smaller id, never the query's own id."""
    n = len(queries)
    best = np.full((n, k), -np.inf)
    ids = np.full((n, k), np.iinfo(np.int64).max)

    def visit(q: Node, r: Node) -> None:
        most = q.centre @ r.centre + q.length * r.radius + r.length * q.radius + q.radius * r.radius
        if most * (1 + 1e-9) + 1e-6 < best[q.rows, -1].min():
            return
        if q.children:
            for child in q.children:
                visit(child, r)
        elif r.children:
            # the most promising first, so that the worst kth score rises early
            for child in sorted(r.children, key=lambda c: -(q.centre @ c.centre + q.length * c.radius)):
                visit(q, child)
        else:
            score = queries[q.rows] @ rows[r.rows].T
            a, b = np.nonzero((score >= best[q.rows, -1:]) & (query_ids[q.rows, None] != row_ids[r.rows]))
            if not len(a):
                return
            better = np.unique(a)
            of = np.concatenate([np.repeat(better, k), a])
            scores = np.concatenate([best[q.rows[better]].ravel(), score[a, b]])
            keys = np.concatenate([ids[q.rows[better]].ravel(), row_ids[r.rows[b]]])
            order = np.lexsort((keys, -scores, of))
            first = np.searchsorted(of[order], better)[:, None] + np.arange(k)
            best[q.rows[better]], ids[q.rows[better]] = scores[order][first], keys[order][first]

    if n and len(rows):
        visit(build(queries), build(rows))
    found = np.isfinite(best)
    return pd.DataFrame({"query_id": np.repeat(query_ids, k).reshape(n, k)[found], "vec_id": ids[found], "score": best[found].astype(np.int64)})


def top_k(vectors: DataFrame, k: int = 5, every: int = 50, key: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` for queries whose ``key`` is divisible by ``every``.

    Components become floor(scale * x), and scores are integer inner products.  Rows with a null key, a null
    vector or a null or non-finite component take no part; vectors of different lengths are not compared.
    Rows that share a key are one vector each but never match a query of that key.
    """
    x = F.col(vector)
    whole = vectors.where(F.col(key).isNotNull() & x.isNotNull() & (F.size(x) > 0)
                          & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))) \
        .select(F.col(key).cast("long").alias("id"), F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double")).alias("v")) \
        .withColumn("dim", F.size("v"))
    count = whole.agg(F.count(F.lit(1)), F.count(F.when(F.col("id") % every == 0, 1))).first()
    blocks, query_blocks = -(-count[0] // BLOCK_ROWS) or 1, -(-count[1] // BLOCK_ROWS) or 1

    def spread(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("id", "v"), F.lit(own_blocks)).cast("int")) \
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))))

    candidates = spread(whole, "block", blocks, "query_block", query_blocks)
    queries = spread(whole.where(F.col("id") % every == 0), "query_block", query_blocks, "block", blocks)

    def compare(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        if q.empty or c.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        return search(np.stack(q["v"]), q["id"].to_numpy(), np.stack(c["v"]), c["id"].to_numpy(), k)

    by = ["dim", "query_block", "block"]
    near = queries.groupBy(*by).cogroup(candidates.groupBy(*by)).applyInPandas(compare, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

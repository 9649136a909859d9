"""A stored index of vectors that is searched exactly but read only in part.

Vectors of unit length are dealt to their nearest centre; a centre's vectors are one partition of the stored table,
its cell.  No vector of a cell is closer to a query than the query's distance from the centre less the cell's
radius.  So a search first reads the cells around each query, and then only those that could still hold
something better than the k-th result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import similarity as S
from tessera.session import checkpoint_root

#: Centres are fitted on about so many vectors; every vector is dealt to one of them.
FIT_ROWS = 20_000
#: Most cells of an index.  All centres are sent to every task.
MOST_CELLS = 1024
#: Vectors whose distances from all centres are looked at together.
ROUTED_ROWS = 1000
#: Cells are dealt to so many parts, and a query is copied once to each part with cells that it must see.
PARTS = 8
#: Results of single cells that are held before the best of each query are picked.
MOST_FOUND = 1_000_000
#: By how much a rounded score may exceed the bound that distances give.
SLACK = 2e-9


def build_index(vectors: DataFrame, path: str, cells: int | None = None) -> VectorIndex:
    """Store ``vectors`` (``vid``, a unique number, ``u``, a unit vector, and any other columns) at ``path``, which must be new.

    ``cells`` defaults to half the square root of the number of vectors.  More cells mean less to read for a query but
    more bounds to check.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    vectors = vectors.checkpoint()  # read several times below
    n = vectors.count()
    cells = min(MOST_CELLS, cells or max(1, round(n ** 0.5 / 2)))
    sample = vectors.where(F.pmod(F.xxhash64("vid"), F.lit(1_000_000)) < 1_000_000 * min(1.0, FIT_ROWS / max(n, 1))).select(array_to_vector("u").alias("features")).persist()
    fitted = sample.count()
    centres = np.array(KMeans(k=cells, maxIter=5, initMode="random", seed=1).fit(sample).clusterCenters()) if min(cells, fitted) > 1 else None
    sample.unpersist()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _slices(batches):
            u = _matrix(b.column("u"))
            # One cell for everything needs no centre but the origin, from which all are equally far.
            from_centres = _distances(u, np.zeros((1, u.shape[1])) if centres is None else centres)
            cell = from_centres.argmin(axis=1)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(from_centres[np.arange(len(u)), cell]), pa.array(cell.astype(np.int32))],
                                             [*b.schema.names, "distance", "cell"])

    dealt = vectors.mapInArrow(deal, vectors.schema.simpleString()[7:-1] + ",distance:double,cell:int")
    dealt.hint("rebalance", "cell").write.partitionBy("cell").parquet(f"{path}/vectors")
    stored = spark.read.schema(dealt.schema).parquet(f"{path}/vectors")
    sizes = {r["cell"]: r for r in stored.groupBy("cell").agg(F.max("distance").alias("radius"), F.count(F.lit(1)).alias("n")).collect()}
    rows = [(c, [] if centres is None else centres[c].tolist(), r["radius"], r["n"]) for c, r in sorted(sizes.items())]
    spark.createDataFrame(rows, "cell int, centre array<double>, radius double, n long").coalesce(1).write.parquet(f"{path}/cells")
    return VectorIndex(spark, path)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (b.slice(start, ROUTED_ROWS) for b in batches for start in range(0, b.num_rows, ROUTED_ROWS))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _distances(u: np.ndarray, centres: np.ndarray) -> np.ndarray:
    square = (u * u).sum(axis=1)[:, None] - 2 * u @ centres.T + (centres * centres).sum(axis=1)
    return np.sqrt(np.maximum(square, 0))


def _compare_cells(k: int, decimals: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Best k vectors per query of two blocks, from the cells that each query must see."""
    def fn(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        if q.empty or c.empty:
            return S.found_rows()
        (q, qm), (c, cm) = S.finite_rows(q), S.finite_rows(c.sort_values(["cell", "vid"]))
        if q.empty or c.empty:
            return S.found_rows()
        qid, cid, cell = q["vid"].to_numpy(np.int64), c["vid"].to_numpy(np.int64), c["cell"].to_numpy()
        wanted = np.concatenate(q["cells"].to_numpy())
        row = np.repeat(np.arange(len(q)), q["cells"].str.len())
        order = np.argsort(wanted, kind="stable")
        wanted, row = wanted[order], row[order]
        reached = q["reached"].to_numpy() if "reached" in q.columns else None
        found, rows = [S.found_rows()], 0
        for x in np.intersect1d(wanted, cell):
            asked = row[slice(*np.searchsorted(wanted, [x, x + 1]))]
            own = slice(*np.searchsorted(cell, [x, x + 1]))
            found.append(S.found_rows(*S.best_of(qid[asked], qm[asked], cid[own], cm[own], k, decimals, reached=None if reached is None else reached[asked])))
            rows += len(found[-1])
            if rows > MOST_FOUND:
                found, rows = [_best_found(found, k)], 0
        return _best_found(found, k)
    return fn


def _best_found(found: list[pd.DataFrame], k: int) -> pd.DataFrame:
    rows = pd.concat(found).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return rows[rows.groupby("query_id").cumcount() < k]


class VectorIndex:
    """An index stored by ``build_index``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.vectors = spark.read.parquet(f"{path}/vectors") if (cells := spark.read.parquet(f"{path}/cells").orderBy("cell").collect()) else None
        self.cells = np.array([r["cell"] for r in cells], np.int32)
        self.centres = [r["centre"] for r in cells]
        self.radius, self.n = np.array([r["radius"] for r in cells]), np.array([r["n"] for r in cells])

    def _cells_of(self, queries: DataFrame, k: int) -> DataFrame:
        """Queries copied to the parts that hold ``cells`` they must see: without ``reached`` the nearest ones that hold k vectors
        together, with it, the score of the k-th result there, all others that may hold a vector at least as close."""
        cells, centres, radius, n = self.cells, self.centres, self.radius, self.n

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in _slices(batches):
                u = _matrix(b.column("u"))
                away = _distances(u, np.array(centres).reshape(len(centres), -1) if centres[0] else np.zeros((1, u.shape[1])))
                order = np.argsort(away, axis=1, kind="stable")
                before = np.take_along_axis(np.cumsum(n[order], axis=1) - n[order], np.argsort(order, axis=1), 1)
                chosen = before < k
                if "reached" in b.schema.names:
                    best = 1 - np.maximum(away - radius, 0) ** 2 / 2
                    chosen = ~chosen & (best + SLACK >= b.column("reached").to_numpy()[:, None])
                for part in range(PARTS):
                    row, cell = np.nonzero(chosen[:, cells % PARTS == part])
                    rows, starts = np.unique(row, return_index=True)
                    lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(row)), pa.int32()), pa.array(cells[cells % PARTS == part][cell]))
                    yield pa.RecordBatch.from_arrays([*b.take(pa.array(rows)).columns, lists, pa.array(np.full(len(rows), part, np.int32))],
                                                     [*b.schema.names, "cells", "part"])

        return queries.mapInArrow(route, queries.schema.simpleString()[7:-1] + ",cells:array<int>,part:int").checkpoint()

    def _search_cells(self, routed: DataFrame, k: int, decimals: int) -> DataFrame:
        """Search the cells that any query must see; the others are not read."""
        cells = [r["cell"] for r in routed.select(F.explode("cells").alias("cell")).distinct().collect()]  # at most MOST_CELLS
        vectors = self.vectors.where(F.col("cell").isin(cells)).select("vid", "u", "cell", (F.col("cell") % PARTS).alias("part"))
        return S.block_top_k(routed, vectors, ["part"], k, compare=_compare_cells(k, decimals))

    def search(self, queries: DataFrame, k: int, decimals: int = 9) -> DataFrame:
        """For each query (``vid``, unique, and ``u``, a unit vector) the ``k`` stored vectors of highest cosine: ``query_id``, ``rank``,
        ``vec_id`` and ``score``, rounded to ``decimals``; ties go to the smaller number."""
        if self.vectors is None:
            return self.spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
        checkpoint_root(self.spark)
        near = self._search_cells(self._cells_of(queries.select("vid", "u"), k), k, decimals)
        near = S.rank_top_k(near, k).checkpoint()
        reached = near.groupBy(F.col("query_id").alias("vid")).agg(F.min("score").alias("reached"))
        rest = self._search_cells(self._cells_of(queries.join(reached, "vid").select("vid", "u", "reached"), k), k, decimals)
        return S.rank_top_k(near.select("query_id", "vec_id", "score").unionByName(rest), k)

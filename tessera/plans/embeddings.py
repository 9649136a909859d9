"""Vector retrieval over the stored embeddings: exact top-k, maximal marginal relevance and an
approximate top-k for collections too large to compare exhaustively."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import similarity as S
from tessera.sources.tables import read_table


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "embeddings")


def retrieve_top_k(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """For every stored vector, the k most cosine-similar other vectors."""
    return S.exact_top_k(embeddings(spark, folder), k)


def retrieve_mmr(spark: SparkSession, folder: str, k: int = 3, fetch_k: int = 20, lam: float = 0.5) -> DataFrame:
    """k relevant but varied neighbours per query, chosen greedily from its fetch_k nearest."""
    units = S.unit_vectors(embeddings(spark, folder), checkpoint=True)
    cands = S.rank_top_k(S.top_k_within(units, ["dim"], fetch_k), fetch_k)
    return S.mmr(units, cands, k, lam)


def retrieve_top_k_approximate(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return S.approximate_top_k(embeddings(spark, folder), k)


# --- the same results as DuckDB SQL, used by the tests -----------------------------------------

_UNITS_SQL = """
WITH e AS (SELECT vec_id, any_value(CAST(embedding AS DOUBLE[])) AS v FROM embeddings GROUP BY vec_id),
ok AS (SELECT vec_id, v, sqrt(list_sum(list_transform(v, lambda x: x * x))) AS norm FROM e
       WHERE v IS NOT NULL AND list_count(v) = len(v)),
u AS (SELECT vec_id, list_transform(v, lambda x: x / norm) AS u, len(v) AS dim FROM ok WHERE norm > 0),
s AS (SELECT a.vec_id AS query_id, b.vec_id, list_dot_product(a.u, b.u) AS score
      FROM u a JOIN u b ON a.dim = b.dim AND a.vec_id <> b.vec_id)
"""

RETRIEVE_TOP_K_SQL = _UNITS_SQL + """
SELECT query_id, CAST(rank AS INTEGER) AS rank, vec_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 12) DESC, vec_id) AS rank FROM s) WHERE rank <= 3
"""

# Greedy maximal marginal relevance unrolled for k = 3 over each query's 20 nearest candidates (lam 0.5).
RETRIEVE_MMR_SQL = _UNITS_SQL + """,
c AS (SELECT query_id, vec_id, round(score, 12) AS score FROM (
        SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 12) DESC, vec_id) AS rn FROM s)
      WHERE rn <= 20),
cu AS (SELECT c.*, u.u FROM c JOIN u USING (vec_id)),
r1 AS (SELECT query_id, vec_id AS v1, u AS u1 FROM cu
       QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) = 1),
m2 AS (SELECT cu.query_id, cu.vec_id, cu.u, round(0.5 * cu.score - 0.5 * list_dot_product(cu.u, r1.u1), 12) AS mm
       FROM cu JOIN r1 USING (query_id) WHERE cu.vec_id <> r1.v1),
r2 AS (SELECT query_id, vec_id AS v2, u AS u2 FROM m2
       QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY mm DESC, vec_id) = 1),
m3 AS (SELECT cu.query_id, cu.vec_id,
         round(0.5 * cu.score - 0.5 * greatest(list_dot_product(cu.u, r1.u1), list_dot_product(cu.u, r2.u2)), 12) AS mm
       FROM cu JOIN r1 USING (query_id) JOIN r2 USING (query_id) WHERE cu.vec_id <> r1.v1 AND cu.vec_id <> r2.v2),
r3 AS (SELECT query_id, vec_id AS v3 FROM m3
       QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY mm DESC, vec_id) = 1)
SELECT query_id, 1 AS rank, v1 AS vec_id FROM r1
UNION ALL SELECT query_id, 2, v2 FROM r2
UNION ALL SELECT query_id, 3, v3 FROM r3
"""

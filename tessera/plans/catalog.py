"""Catalog items and ratings: tag explosion and flattening, and distances to the popular items.

Popular items are those with ids 1 to 40.  Because ids are unique, the popular set is bounded at 40
rows by construction; it is gathered into one small array row and attached to every item with a
broadcast, then exploded, so every item meets every popular item without a shuffle of the large side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import vectors as V
from tessera.sources.tables import read_table

POPULAR_MAX_ID = 40


def item_tags_exploded(spark: SparkSession, folder: str) -> DataFrame:
    """One row per tag with its 0-based position; empty tag lists give no rows."""
    items = read_table(spark, folder, "catalog_items")
    return items.select("item_id", F.posexplode("tags").alias("pos", "tag"))


def category_tags_flattened(spark: SparkSession, folder: str) -> DataFrame:
    """Per category, the tag lists of its items concatenated in item order."""
    items = read_table(spark, folder, "catalog_items")
    lists = F.array_sort(F.collect_list(F.struct("item_id", "tags")))
    return (
        items.groupBy("category").agg(lists.alias("l"))
        .select("category", F.flatten(F.transform("l", lambda x: x["tags"])).alias("tags"))
    )


def with_popular_pairs(items: DataFrame, vec: str = "features") -> DataFrame:
    """Every item paired with every popular item (ids 1..40): columns item_id, popular_id, a, b."""
    popular = (
        items.where(F.col("item_id").between(1, POPULAR_MAX_ID))
        .agg(F.collect_list(F.struct(F.col("item_id").alias("popular_id"), F.col(vec).alias("b"))).alias("pop"))
    )
    return (
        items.select("item_id", F.col(vec).alias("a"))
        .crossJoin(F.broadcast(popular))
        .select("item_id", "a", F.inline("pop"))
    )


def item_minkowski_distances(spark: SparkSession, folder: str, p: float = 3.0) -> DataFrame:
    """Manhattan, Euclidean and p-norm distance from each item to each popular item."""
    pairs = with_popular_pairs(read_table(spark, folder, "catalog_items"))
    a, b = V.as_double_array("a"), V.as_double_array("b")
    return pairs.select("item_id", "popular_id", V.manhattan(a, b).alias("manhattan"),
                        V.euclidean(a, b).alias("euclidean"), V.minkowski(a, b, p).alias("minkowski"))


def item_cosine_distances(spark: SparkSession, folder: str) -> DataFrame:
    pairs = with_popular_pairs(read_table(spark, folder, "catalog_items"))
    a, b = V.as_double_array("a"), V.as_double_array("b")
    return pairs.select("item_id", "popular_id", V.cosine_distance(a, b).alias("cosine_distance"))


def item_hamming_distances(spark: SparkSession, folder: str) -> DataFrame:
    pairs = with_popular_pairs(read_table(spark, folder, "catalog_items"))
    return pairs.select("item_id", "popular_id", V.sign_hamming(F.col("a"), F.col("b")).alias("hamming"))


def jaccard_to_popular(ratings: DataFrame) -> DataFrame:
    """Jaccard distance between the user sets of every rated item and every rated popular item.

    Intersections come from joining each distinct (user, item) to the same user's popular items
    (at most 40 per user), then counting per pair; set sizes come from one count per item.
    """
    ui = ratings.select("user_id", "item_id").distinct()
    sizes = ui.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    pop_ui = ui.where(F.col("item_id").between(1, POPULAR_MAX_ID)).select(
        "user_id", F.col("item_id").alias("popular_id"))
    inter = ui.join(pop_ui, "user_id").groupBy("item_id", "popular_id").agg(F.count(F.lit(1)).alias("both"))
    pop_sizes = (
        sizes.where(F.col("item_id").between(1, POPULAR_MAX_ID))
        .agg(F.collect_list(F.struct(F.col("item_id").alias("popular_id"), F.col("n").alias("pn"))).alias("pop"))
    )
    pairs = sizes.crossJoin(F.broadcast(pop_sizes)).select("item_id", "n", F.inline("pop"))
    j = pairs.join(inter, ["item_id", "popular_id"], "left").fillna(0, ["both"])
    union = F.col("n") + F.col("pn") - F.col("both")
    dist = F.when(union == 0, F.lit(0.0)).otherwise(1.0 - F.col("both") / union)
    return j.select("item_id", "popular_id", dist.alias("jaccard_distance"))


def item_jaccard_distances(spark: SparkSession, folder: str) -> DataFrame:
    return jaccard_to_popular(read_table(spark, folder, "item_ratings"))


# --- the same results as DuckDB SQL, used by the tests -----------------------------------------

ITEM_TAGS_EXPLODED_SQL = """
SELECT item_id, CAST(i - 1 AS INTEGER) AS pos, tags[i] AS tag
FROM catalog_items, range(1, len(tags) + 1) t(i)
"""

CATEGORY_TAGS_FLATTENED_SQL = """
SELECT category, flatten(list(tags ORDER BY item_id)) AS tags FROM catalog_items GROUP BY category
"""

_PAIRS_SQL = """
WITH p AS (SELECT item_id AS popular_id, CAST(features AS DOUBLE[]) AS b FROM catalog_items WHERE item_id BETWEEN 1 AND 40),
x AS (SELECT item_id, CAST(features AS DOUBLE[]) AS a, popular_id, b FROM catalog_items, p),
ok AS (SELECT *, len(a) = len(b) AND list_count(a) = len(a) AND list_count(b) = len(b) AS valid FROM x)
"""

ITEM_MINKOWSKI_DISTANCES_SQL = _PAIRS_SQL + """
SELECT item_id, popular_id,
  CASE WHEN valid THEN list_sum(list_transform(range(1, len(a) + 1), lambda i: abs(a[i] - b[i]))) END AS manhattan,
  CASE WHEN valid THEN sqrt(list_sum(list_transform(range(1, len(a) + 1), lambda i: pow(a[i] - b[i], 2)))) END AS euclidean,
  CASE WHEN valid THEN pow(list_sum(list_transform(range(1, len(a) + 1), lambda i: pow(abs(a[i] - b[i]), 3.0))), 1.0 / 3) END AS minkowski
FROM ok
"""

ITEM_COSINE_DISTANCES_SQL = _PAIRS_SQL + """
SELECT item_id, popular_id,
  CASE WHEN valid AND list_sum(list_transform(a, lambda v: v * v)) > 0 AND list_sum(list_transform(b, lambda v: v * v)) > 0
       THEN 1 - list_sum(list_transform(range(1, len(a) + 1), lambda i: a[i] * b[i]))
                / (sqrt(list_sum(list_transform(a, lambda v: v * v))) * sqrt(list_sum(list_transform(b, lambda v: v * v)))) END
    AS cosine_distance
FROM ok
"""

ITEM_HAMMING_DISTANCES_SQL = _PAIRS_SQL + """
SELECT item_id, popular_id,
  CASE WHEN valid AND len(a) > 0 THEN
    list_sum(list_transform(range(1, len(a) + 1), lambda i: CASE WHEN (a[i] > 0) <> (b[i] > 0) THEN 1.0 ELSE 0.0 END)) / len(a)
  END AS hamming
FROM ok
"""

ITEM_JACCARD_DISTANCES_SQL = """
WITH ui AS (SELECT DISTINCT user_id, item_id FROM item_ratings),
s AS (SELECT item_id, count(*) AS n FROM ui GROUP BY item_id),
ps AS (SELECT item_id AS popular_id, n AS pn FROM s WHERE item_id BETWEEN 1 AND 40),
i AS (SELECT a.item_id, b.item_id AS popular_id, count(*) AS nboth
      FROM ui a JOIN ui b ON a.user_id = b.user_id AND b.item_id BETWEEN 1 AND 40 GROUP BY ALL)
SELECT s.item_id, ps.popular_id,
  CASE WHEN n + pn - coalesce(nboth, 0) = 0 THEN 0.0 ELSE 1.0 - coalesce(nboth, 0) / (n + pn - coalesce(nboth, 0)) END
    AS jaccard_distance
FROM s CROSS JOIN ps LEFT JOIN i ON i.item_id = s.item_id AND i.popular_id = ps.popular_id
"""

"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.stores import saved


def components(links: DataFrame, passes: int | None = None) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every node that has a link and is not
    its own root.  ``links`` has columns ``a`` and ``b``.

    Each pass first ties every node's larger neighbours to its smallest one, then its smaller neighbours; the
    links shrink to one star per component within about log(nodes) passes, whatever a component's size.  With
    a number of ``passes`` it stops after these: a root is then connected to its node, but perhaps not the smallest.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    before, done = None, 0
    while done != passes:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        edges = both.join(least, "u").where("v > u and v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        tied = edges.join(least, "u")
        edges = saved(tied.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                      .union(tied.select("u", F.col("m").alias("v"))).distinct(), "links")
        done += 1
        if passes is None:
            state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
            if state == before or not state[0]:
                return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
            before = state
    return edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("root"))

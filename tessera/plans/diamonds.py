"""Diamond price analytics: group averages joined back, price ranks within a cut, and a one-feature
least-squares line.

Ranks within a cut are computed without gathering a whole cut into one task: a distributed sort gives
every diamond its global position, and each cut's and each price's first position come from partial
aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ordering import group_starts, with_positions
from tessera.sources.tables import read_table


def diamond_cut_color_price(spark: SparkSession, folder: str) -> DataFrame:
    """Average price per (cut, colour), joined back to every diamond of that colour.

    Both are grades of fixed scales, so the averages are few and are sent to the diamonds.
    """
    d = read_table(spark, folder, "diamonds")
    groups = d.groupBy("cut", "color").agg(F.avg("price").alias("avg_price")).select(
        F.col("cut").alias("group_cut"), "color", "avg_price")
    return d.select("row_id", "color", "cut", "carat").join(F.broadcast(groups), "color").select(
        "row_id", "color", "cut", "carat", "group_cut", "avg_price")


def price_ranks(d: DataFrame, part: str = "cut", order: str = "price", tie: str = "row_id") -> DataFrame:
    """position (row number, ties by ``tie``), rank with gaps, and a two-way tile within ``part``.

    One global sort gives every row its position; the first position and size of each ``part`` and of
    each (``part``, ``order``) value come from partial aggregates, so no window holds a whole group.
    ``part`` is a grade of a fixed scale: its few starts are sent to the rows.
    """
    pos = with_positions(d.select(tie, part, order), [part, order, tie])
    per_part = group_starts(pos, [part], prefix="p_")
    per_value = group_starts(pos, [part, order], prefix="v_").drop("v_count")
    j = pos.join(F.broadcast(per_part), part).join(per_value, [part, order])
    position = F.col("pos") - F.col("p_start") + 1
    return j.select(
        tie, part, order,
        position.cast("int").alias("position"),
        (F.col("v_start") - F.col("p_start") + 1).cast("int").alias("price_rank"),
        F.when(position <= F.ceil(F.col("p_count") / 2), 1).otherwise(2).cast("int").alias("half"),
    )


def diamond_price_ranks(spark: SparkSession, folder: str) -> DataFrame:
    return price_ranks(read_table(spark, folder, "diamonds"))


def diamond_price_by_carat_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares price = intercept + slope * carat over all diamonds, with each prediction."""
    d = read_table(spark, folder, "diamonds")
    fit = d.agg(F.regr_slope("price", "carat").alias("slope"), F.regr_intercept("price", "carat").alias("intercept"))
    return d.select("row_id", "carat", "price").crossJoin(F.broadcast(fit)).select(
        "row_id", "carat", "price", "slope", "intercept",
        (F.col("intercept") + F.col("slope") * F.col("carat")).alias("prediction"))


# --- the same results as DuckDB SQL, used by the tests -----------------------------------------

DIAMOND_CUT_COLOR_PRICE_SQL = """
WITH g AS (SELECT cut AS group_cut, color, avg(price) AS avg_price FROM diamonds GROUP BY cut, color)
SELECT d.row_id, d.color, d.cut, d.carat, g.group_cut, g.avg_price FROM diamonds d JOIN g ON d.color = g.color
"""

DIAMOND_PRICE_RANKS_SQL = """
SELECT row_id, cut, price,
  CAST(row_number() OVER (PARTITION BY cut ORDER BY price, row_id) AS INTEGER) AS position,
  CAST(rank() OVER (PARTITION BY cut ORDER BY price) AS INTEGER) AS price_rank,
  CAST(ntile(2) OVER (PARTITION BY cut ORDER BY price, row_id) AS INTEGER) AS half
FROM diamonds
"""

DIAMOND_PRICE_BY_CARAT_FIT_SQL = """
WITH f AS (SELECT regr_slope(price, carat) AS slope, regr_intercept(price, carat) AS intercept FROM diamonds)
SELECT row_id, carat, price, slope, intercept, intercept + slope * carat AS prediction FROM diamonds, f
"""

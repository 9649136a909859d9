"""Column profiling: missing counts, summary statistics, correlations, histograms and box statistics.

Counts, means, deviations, extremes and co-moments are one wide aggregate over the table (every measure in
the same pass, partial per task), reshaped into one row per measure afterwards.  Exact quantiles come from
one distributed sort of the different values (``exact_quantiles``), so no aggregation buffer has to hold every
distinct value of a column.  Nothing but the final small result reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

QUARTILES = [0.25, 0.5, 0.75]


def _d(c: str):
    return F.col(c).cast("double")


def missing_profile(df: DataFrame) -> DataFrame:
    """Per column: simple type name, non-null and null counts."""
    types = dict(df.dtypes)
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"nn_{i}")
                                                      for i, c in enumerate(df.columns)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
                              F.col(f"nn_{i}").alias("non_null"))
                     for i, c in enumerate(df.columns)])
    return wide.select(F.inline(rows), "_rows").select(
        "column_name", "data_type", "non_null", (F.col("_rows") - F.col("non_null")).alias("nulls"))


def exact_quantiles(long: DataFrame, probs: list[float] = QUARTILES) -> DataFrame:
    """Per ``column_name``: the value at 0-based position p*(n-1) of its sorted values, interpolating
    linearly between the two closest ranks; columns ``q0``, ``q1``, ... follow ``probs``.

    Equal values are counted first, so they are one row however many there are.  The different values are sorted
    into ranges; a value's positions follow from the counts before it in its range and in the ranges before.
    """
    checkpoint_root(long.sparkSession)
    counts = long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n")).repartitionByRange("column_name", "v") \
        .withColumn("part", F.spark_partition_id()).checkpoint()
    by_part, column = Window.partitionBy("column_name").orderBy("part"), Window.partitionBy("column_name")
    ranges = counts.groupBy("column_name", "part").agg(F.sum("n").alias("own")).select(
        "column_name", "part", (F.sum("own").over(by_part) - F.col("own")).alias("before"), F.sum("own").over(column).alias("total"))
    end = F.col("before") + F.sum("n").over(Window.partitionBy("column_name", "part").orderBy("v"))
    placed = counts.join(F.broadcast(ranges), ["column_name", "part"]).withColumn("end", end)  # one row for each range

    def at(position: Column) -> Column:
        return F.max(F.when((position < F.col("end")) & (position >= F.col("end") - F.col("n")), F.col("v")))

    places = [F.lit(float(p)) * (F.col("total") - 1) for p in probs]
    found = placed.groupBy("column_name").agg(*[at(f(h)).alias(f"{name}{i}") for i, h in enumerate(places) for name, f in (("lo", F.floor), ("hi", F.ceil))],
                                              F.max("total").alias("total"))
    return found.select("column_name", *[
        F.when(h == F.floor(h), F.col(f"lo{i}")).otherwise(F.col(f"lo{i}") + (h - F.floor(h)) * (F.col(f"hi{i}") - F.col(f"lo{i}"))).alias(f"q{i}")
        for i, h in enumerate(places)])


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """n, mean, sample deviation, min, exact quartiles (linear interpolation) and max per column."""
    aggs = []
    for i, c in enumerate(cols):
        x = _d(c)
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"sd{i}"),
                 F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n"),
                              F.col(f"mean{i}").alias("mean"), F.col(f"sd{i}").alias("stddev"),
                              F.col(f"min{i}").alias("min"), F.col(f"max{i}").alias("max"))
                     for i, c in enumerate(cols)])
    q = exact_quantiles(long_values(df, cols))
    return wide.select(F.inline(rows)).join(q, "column_name", "left").select(
        "column_name", "n", "mean", "stddev", "min", F.col("q0").alias("q1"), F.col("q1").alias("median"),
        F.col("q2").alias("q3"), "max")


def approx_quartiles(df: DataFrame, cols: list[str], accuracy: int = 10000) -> DataFrame:
    """Exact n and approximate quartiles (rank error about n/accuracy) per column, in one pass."""
    aggs = []
    for i, c in enumerate(cols):
        x = _d(c)
        aggs += [F.count(x).alias(f"n{i}"), F.percentile_approx(x, QUARTILES, accuracy).alias(f"q{i}")]
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n"),
                              F.col(f"q{i}")[0].alias("q1"), F.col(f"q{i}")[1].alias("median"),
                              F.col(f"q{i}")[2].alias("q3"))
                     for i, c in enumerate(cols)])
    return df.agg(*aggs).select(F.inline(rows))


def correlations(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation for every ordered pair (diagonal included) over rows where both are present;
    null when fewer than two such rows or either side is constant there."""
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    aggs = []
    for i, j in pairs:
        a, b = _d(cols[i]), _d(cols[j])
        aggs += [F.regr_count(b, a).alias(f"n{i}_{j}"), F.regr_sxx(b, a).alias(f"xx{i}_{j}"),
                 F.regr_syy(b, a).alias(f"yy{i}_{j}"), F.regr_sxy(b, a).alias(f"xy{i}_{j}")]
    wide = df.agg(*aggs)
    structs = []
    for i, j in pairs:
        n, xx, yy, xy = (F.col(f"{k}{i}_{j}") for k in ("n", "xx", "yy", "xy"))
        ok = (n >= 2) & (xx > 0) & (yy > 0)
        corr = F.when(ok, F.lit(1.0) if i == j else xy / F.sqrt(xx * yy))
        structs.append(F.struct(F.lit(cols[i]).alias("col_a"), F.lit(cols[j]).alias("col_b"),
                                n.alias("n"), corr.alias("corr")))
        if i != j:
            structs.append(F.struct(F.lit(cols[j]).alias("col_a"), F.lit(cols[i]).alias("col_b"),
                                    n.alias("n"), corr.alias("corr")))
    return wide.select(F.inline(F.array(*structs))).select(
        "col_a", "col_b", F.col("n").cast("bigint").alias("n"), "corr")


def long_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Unpivot ``cols`` to (column_name, v) with nulls left out."""
    return (
        df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), _d(c).alias("v")) for c in cols])))
        .where(F.col("v").isNotNull())
    )


def histograms(df: DataFrame, cols: list[str], bins: int = 30) -> DataFrame:
    """Equal-width bin counts per column between its least and greatest value, empty bins included."""
    bounds = df.agg(*[F.min(_d(c)).alias(f"lo{i}") for i, c in enumerate(cols)],
                    *[F.max(_d(c)).alias(f"hi{i}") for i, c in enumerate(cols)])
    stats = bounds.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"lo{i}").alias("lo"), F.col(f"hi{i}").alias("hi"))
        for i, c in enumerate(cols)]))).where(F.col("lo").isNotNull())
    stats = stats.withColumn("width", (F.col("hi") - F.col("lo")) / bins)
    vals = long_values(df, cols).join(F.broadcast(stats), "column_name")
    b = F.when(F.col("width") == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col("v") - F.col("lo")) / F.col("width")).cast("int") + 1, F.lit(bins)))
    counts = vals.groupBy("column_name", b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = stats.select("column_name", "lo", "width", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name", F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("width")).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def box_stats(df: DataFrame, cols: list[str], whisker: float = 1.5) -> DataFrame:
    """Quartiles, interquartile range, whiskers (extreme values inside the fences) and outlier counts."""
    values = long_values(df, cols)
    stats = exact_quantiles(values).select("column_name", F.col("q0").alias("q1"), F.col("q1").alias("median"),
                                           F.col("q2").alias("q3"))
    stats = stats.withColumn("iqr", F.col("q3") - F.col("q1")).withColumns({
        "lf": F.col("q1") - whisker * F.col("iqr"), "uf": F.col("q3") + whisker * F.col("iqr")})
    v = F.col("v")
    agg = values.join(F.broadcast(stats.select("column_name", "lf", "uf")), "column_name").groupBy(
        "column_name").agg(
        F.min(F.when(v >= F.col("lf"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("uf"), v)).alias("upper_whisker"),
        F.count(F.when((v < F.col("lf")) | (v > F.col("uf")), 1)).alias("n_outliers"))
    return stats.join(agg, "column_name").select(
        "column_name", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
        F.col("n_outliers").cast("bigint").alias("n_outliers"))

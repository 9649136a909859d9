"""Income-tax statistics by zip code and farmers markets: a typed tax table, zip-area rankings,
an area feature table, least-squares and random-forest models of market counts, and a state merge.

Zip codes are coarsened to areas of ten (the code read as a number, divided by ten, truncated).
Placeholder codes 00000 (state totals) and 99999 (other) become areas 0 and 9999.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import area_of_ten, hash_unit, lenient_double, lenient_int
from tessera.operators.models import dealt_for_fit, regression_metrics
from tessera.sources.tables import read_table

TAX_FEATURES = ["single_returns", "joint_returns", "numdep", "total_income_amount", "taxable_interest_amount",
                "net_capital_gains", "biz_net_income"]
PLACEHOLDER_AREAS = [0, 9999]


def clean_tax_returns(raw: DataFrame) -> DataFrame:
    """Typed tax rows: numbers read leniently (unreadable text becomes null), zip coarsened to areas."""
    return raw.select(
        "state",
        area_of_ten("zipcode").alias("zipcode"),
        lenient_int("mars1").alias("single_returns"),
        lenient_int("mars2").alias("joint_returns"),
        lenient_int("numdep").alias("numdep"),
        lenient_double("a02650").alias("total_income_amount"),
        lenient_double("a00300").alias("taxable_interest_amount"),
        lenient_double("a01000").alias("net_capital_gains"),
        lenient_double("a00900").alias("biz_net_income"),
    )


def tax_rows(spark: SparkSession, folder: str) -> DataFrame:
    return clean_tax_returns(read_table(spark, folder, "tax_returns"))


def tax_clean_table(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Drop and recreate the managed table ``table`` from the cleaning query; returns the table.

    Without a name each run gets its own (``tax_clean_<id>``): a session whose catalog does not outlive it
    cannot drop a table left by an earlier session, and Spark refuses to create over its folder.
    """
    table = table or f"tax_clean_{uuid.uuid4().hex[:8]}"
    view = f"{table}_source"
    tax_rows(spark, folder).createOrReplaceTempView(view)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} USING parquet AS SELECT * FROM {view}")
    return spark.table(table)


def real_areas(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("zipcode").isNotNull() & ~F.col("zipcode").isin(PLACEHOLDER_AREAS))


def tax_lowest_capital_gains(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k zip areas with the lowest total net capital gains (ties by smaller area)."""
    per_area = real_areas(tax_rows(spark, folder)).groupBy("zipcode").agg(
        F.sum("net_capital_gains").alias("cap_gains"))
    return per_area.where(F.col("cap_gains").isNotNull()).orderBy("cap_gains", "zipcode").limit(k)


def tax_top_business_income(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    """The k zip areas with the largest capital gains plus business income."""
    per_area = real_areas(tax_rows(spark, folder)).groupBy("zipcode").agg(
        F.sum("biz_net_income").alias("business_net_income"),
        F.sum("net_capital_gains").alias("capital_gains"))
    combined = per_area.withColumn("capital_and_business_income",
                                   F.col("business_net_income") + F.col("capital_gains"))
    return (
        combined.where(F.col("capital_and_business_income").isNotNull())
        .orderBy(F.desc("capital_and_business_income"), "zipcode").limit(k)
        .select("zipcode", "business_net_income", "capital_gains", "capital_and_business_income")
    )


def area_feature_table(taxes: DataFrame, markets: DataFrame) -> DataFrame:
    """Summed tax figures per area beside the number of markets per area (full outer, zero-filled)."""
    sums = taxes.groupBy("zipcode").agg(*[F.sum(c).alias(c) for c in TAX_FEATURES])
    counts = (
        markets.groupBy(area_of_ten("zip").alias("zip"))
        .agg(F.count(F.lit(1)).cast("double").alias("count"))
    )
    joined = counts.join(sums, counts["zip"] == sums["zipcode"], "full_outer")
    filled = joined.fillna(0, ["count"] + TAX_FEATURES)
    return filled.select("zip", "zipcode", "count",
                         *[F.col(c).cast("bigint").alias(c) for c in TAX_FEATURES[:3]], *TAX_FEATURES[3:])


def tax_market_area_features(spark: SparkSession, folder: str) -> DataFrame:
    return area_feature_table(tax_rows(spark, folder), read_table(spark, folder, "farmers_markets"))


def split_areas(features: DataFrame, seed: int = 42, test_fraction: float = 0.3) -> DataFrame:
    k = F.coalesce(F.col("zipcode"), F.col("zip"), F.lit(-1))
    return features.withColumn("is_test", hash_unit(k, seed) >= 1.0 - test_fraction)


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=TAX_FEATURES, outputCol="features", handleInvalid="keep")


def fit_market_regression(train: DataFrame):
    """Ordinary least squares with intercept (no penalty) on all non-key columns."""
    lr = LinearRegression(featuresCol="features", labelCol="count", predictionCol="raw_prediction",
                          regParam=0.0, solver="normal", standardization=False)
    return Pipeline(stages=[_assembler(), lr]).fit(train)


def tax_market_regression(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Least-squares market counts for held-out areas, with rounded prediction and a match flag."""
    data = split_areas(tax_market_area_features(spark, folder), seed)
    model = fit_market_regression(data.where(~F.col("is_test")))
    scored = model.transform(data.where("is_test"))
    pred = F.round("raw_prediction", 0)
    return scored.select("zip", "zipcode", "count", "raw_prediction", pred.alias("prediction"),
                         (pred == F.col("count")).cast("int").alias("equal"))


def tax_market_regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    scored = tax_market_regression(spark, folder)
    m = regression_metrics(scored, "count", "prediction")
    return scored.agg(F.avg("equal").alias("exact_share")).crossJoin(m).select(
        "n", "mse", "rmse", "mae", "r2", "explained_variance", "exact_share")


def tax_market_forest_search(spark: SparkSession, folder: str, seed: int = 42, folds: int = 3) -> DataFrame:
    """Three-fold cross-validation of random-forest regressors over depth {5, 10} x trees {20, 60}."""
    data = split_areas(tax_market_area_features(spark, folder), seed)
    train, test = dealt_for_fit(data.where(~F.col("is_test")), "zip", "zipcode").persist(), data.where("is_test")
    rf = RandomForestRegressor(featuresCol="features", labelCol="count", seed=seed, cacheNodeIds=True)
    grid = ParamGridBuilder().addGrid(rf.maxDepth, [5, 10]).addGrid(rf.numTrees, [20, 60]).build()
    evaluator = RegressionEvaluator(labelCol="count", predictionCol="prediction", metricName="rmse")
    cv = CrossValidator(estimator=Pipeline(stages=[_assembler(), rf]), estimatorParamMaps=grid,
                        evaluator=evaluator, numFolds=folds, seed=seed, parallelism=4)
    try:
        model = cv.fit(train)
    finally:
        train.unpersist()
    test_rmse = evaluator.evaluate(model.bestModel.transform(test))
    best = min(range(len(grid)), key=lambda i: model.avgMetrics[i])
    rows = [(int(pm[rf.maxDepth]), int(pm[rf.numTrees]), float(model.avgMetrics[i]), i == best, float(test_rmse))
            for i, pm in enumerate(grid)]
    return spark.createDataFrame(rows, "max_depth int, num_trees int, avg_rmse double, is_best boolean, "
                                       "test_rmse double")


def state_market_tax_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Markets per state outer-merged with total income per state (states compared case-blind)."""
    st = F.upper(F.trim(F.col("state"))).alias("state")
    markets = read_table(spark, folder, "farmers_markets").groupBy(st).agg(
        F.count(F.lit(1)).alias("n_markets"))
    income = tax_rows(spark, folder).groupBy(st).agg(F.sum("total_income_amount").alias("total_income"))
    return markets.join(income, "state", "full_outer").select("state", "n_markets", "total_income")


# --- the same results as DuckDB SQL, used by the tests -----------------------------------------

_NUM = r"CASE WHEN regexp_matches(trim({c}), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim({c}) AS DOUBLE) END"

TAX_CLEAN_TABLE_SQL = f"""
SELECT state,
  CAST(trunc({_NUM.format(c='zipcode')} / 10) AS INTEGER) AS zipcode,
  CAST(trunc({_NUM.format(c='mars1')}) AS INTEGER) AS single_returns,
  CAST(trunc({_NUM.format(c='mars2')}) AS INTEGER) AS joint_returns,
  CAST(trunc({_NUM.format(c='numdep')}) AS INTEGER) AS numdep,
  {_NUM.format(c='a02650')} AS total_income_amount,
  {_NUM.format(c='a00300')} AS taxable_interest_amount,
  {_NUM.format(c='a01000')} AS net_capital_gains,
  {_NUM.format(c='a00900')} AS biz_net_income
FROM tax_returns
"""

TAX_LOWEST_CAPITAL_GAINS_SQL = f"""
WITH t AS ({TAX_CLEAN_TABLE_SQL})
SELECT zipcode, sum(net_capital_gains) AS cap_gains FROM t
WHERE zipcode IS NOT NULL AND zipcode NOT IN (0, 9999)
GROUP BY zipcode HAVING sum(net_capital_gains) IS NOT NULL
ORDER BY cap_gains, zipcode LIMIT 10
"""

TAX_TOP_BUSINESS_INCOME_SQL = f"""
WITH t AS ({TAX_CLEAN_TABLE_SQL}),
a AS (SELECT zipcode, sum(biz_net_income) AS business_net_income, sum(net_capital_gains) AS capital_gains
      FROM t WHERE zipcode IS NOT NULL AND zipcode NOT IN (0, 9999) GROUP BY zipcode)
SELECT zipcode, business_net_income, capital_gains, business_net_income + capital_gains AS capital_and_business_income
FROM a WHERE business_net_income + capital_gains IS NOT NULL
ORDER BY capital_and_business_income DESC, zipcode LIMIT 50
"""

TAX_MARKET_AREA_FEATURES_SQL = f"""
WITH t AS ({TAX_CLEAN_TABLE_SQL}),
s AS (SELECT zipcode, sum(single_returns) AS single_returns, sum(joint_returns) AS joint_returns, sum(numdep) AS numdep,
             sum(total_income_amount) AS total_income_amount, sum(taxable_interest_amount) AS taxable_interest_amount,
             sum(net_capital_gains) AS net_capital_gains, sum(biz_net_income) AS biz_net_income
      FROM t GROUP BY zipcode),
m AS (SELECT CAST(trunc({_NUM.format(c='zip')} / 10) AS INTEGER) AS zip, CAST(count(*) AS DOUBLE) AS count
      FROM farmers_markets GROUP BY 1)
SELECT zip, zipcode, coalesce(count, 0) AS count,
  CAST(coalesce(single_returns, 0) AS BIGINT) AS single_returns, CAST(coalesce(joint_returns, 0) AS BIGINT) AS joint_returns,
  CAST(coalesce(numdep, 0) AS BIGINT) AS numdep, coalesce(total_income_amount, 0) AS total_income_amount,
  coalesce(taxable_interest_amount, 0) AS taxable_interest_amount, coalesce(net_capital_gains, 0) AS net_capital_gains,
  coalesce(biz_net_income, 0) AS biz_net_income
FROM m FULL OUTER JOIN s ON m.zip = s.zipcode
"""

STATE_MARKET_TAX_MERGE_SQL = f"""
WITH t AS ({TAX_CLEAN_TABLE_SQL}),
m AS (SELECT upper(trim(state)) AS state, count(*) AS n_markets FROM farmers_markets GROUP BY 1),
i AS (SELECT upper(trim(state)) AS state, sum(total_income_amount) AS total_income FROM t GROUP BY 1)
SELECT coalesce(m.state, i.state) AS state, n_markets, total_income FROM m FULL OUTER JOIN i ON m.state = i.state
"""

"""Patient records: profiling, feature preparation, classification and glucose regression.

Splits and samples use the md5 hash of '<patient_id>:<seed>' so they are repeatable on any engine and
independent of partitioning.  Every statistic used to transform rows is fitted on training rows only.
"""

from __future__ import annotations

import argparse
import datetime as dt
import uuid

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import hash_unit
from tessera.operators import features as FE
from tessera.operators import models as M
from tessera.operators import profile as P
from tessera.session import work_dir
from tessera.sources.tables import read_table

MEASURES = ["pregnancies", "glucose", "blood_pressure", "skin_thickness", "insulin", "bmi", "pedigree", "age"]
GENDERS = ["F", "M", "U"]
# Fixed, case-sensitive ranking of degrees; anything else (e.g. 'Phd', 'high school') is unknown.
DEGREE_RANKS = {"None": 0, "High school": 1, "Diploma": 2, "Bachelors": 3, "Masters": 4, "phd": 5}
GLUCOSE_FEATURES = ["pregnancies", "blood_pressure", "bmi", "pedigree", "age"]


def patients(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "patient_records")


def patient_missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    return P.missing_profile(patients(spark, folder))


def patient_describe(spark: SparkSession, folder: str) -> DataFrame:
    return P.describe(patients(spark, folder), MEASURES)


def patient_correlations(spark: SparkSession, folder: str) -> DataFrame:
    return P.correlations(patients(spark, folder), MEASURES)


def patient_histograms(spark: SparkSession, folder: str) -> DataFrame:
    return P.histograms(patients(spark, folder), MEASURES, 30)


def patient_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return P.box_stats(patients(spark, folder), MEASURES)


def patient_approx_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return P.approx_quartiles(patients(spark, folder), MEASURES)


def degree_ordinal_encode(spark: SparkSession, folder: str) -> DataFrame:
    p = patients(spark, folder)
    return p.select("patient_id", "degree", FE.ordinal_encode(F.col("degree"), DEGREE_RANKS).alias("degree_code"))


def patient_standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    return FE.standard_scale(patients(spark, folder), MEASURES, ["patient_id"])


def patient_sample(spark: SparkSession, folder: str, n: int = 100, seed: int = 42) -> DataFrame:
    return FE.sample_exact(patients(spark, folder), "patient_id", n, seed)


def patient_with_global_means(spark: SparkSession, folder: str) -> DataFrame:
    p = patients(spark, folder)
    means = p.agg(F.avg("glucose").alias("mean_glucose"), F.avg("bmi").alias("mean_bmi"))
    return p.select("patient_id", "glucose", "bmi").crossJoin(F.broadcast(means))


def with_split(p: DataFrame, seed: int = 1, test_fraction: float = 0.2) -> DataFrame:
    return p.withColumn("split", FE.split_column(F.col("patient_id"), seed, test_fraction))


def patient_target_encode(spark: SparkSession, folder: str, seed: int = 1) -> DataFrame:
    p = with_split(patients(spark, folder), seed)
    enc = FE.target_encode(p, p.where(F.col("split") == "train"), "gender", F.col("is_diabetic") == "Y",
                           "gender_rate")
    return enc.select("patient_id", "gender", "gender_rate")


class PatientPrep:
    """Split, impute, cap BMI outliers, min-max scale, one-hot gender and index the label.

    ``fit`` keeps all fitted statistics so ``transform`` can prepare new rows the same way.
    """

    def __init__(self, seed: int = 1, test_fraction: float = 0.2):
        self.seed, self.test_fraction = seed, test_fraction
        self.scaler = FE.ImputeCapScale(MEASURES, cap_col="bmi", cap_above=40.0)
        self.labels = None

    def split(self, p: DataFrame) -> DataFrame:
        return with_split(p, self.seed, self.test_fraction)

    def fit(self, p: DataFrame) -> "PatientPrep":
        train = self.split(p).where(F.col("split") == "train")
        self.scaler.fit(train)
        self.labels = StringIndexer(inputCol="is_diabetic", outputCol="label", stringOrderType="alphabetAsc",
                                    handleInvalid="keep").fit(train)
        return self

    def transform(self, p: DataFrame) -> DataFrame:
        s = self.split(p)
        s = self.labels.transform(s)
        cols = self.scaler.columns(s)
        return s.select("patient_id", "split", *[cols[c].alias(c) for c in MEASURES],
                        *[v.alias(k) for k, v in FE.one_hot(F.col("gender"), GENDERS, "gender").items()],
                        F.col("label").cast("int").alias("label"))


def patient_feature_prep(spark: SparkSession, folder: str) -> DataFrame:
    p = patients(spark, folder)
    return PatientPrep().fit(p).transform(p)


FOREST_FEATURES = MEASURES + [f"gender_{g}" for g in GENDERS]


def fit_forest(prepared: DataFrame, seed: int = 7) -> PipelineModel:
    """The diabetes classifier, fitted on the train rows of prepared patients."""
    # node-id caching and a larger statistics budget let each pass over the rows grow more nodes
    rf = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=110, maxDepth=13,
                                impurity="gini", featureSubsetStrategy="0.7", subsamplingRate=0.8, seed=seed,
                                maxMemoryInMB=1024, cacheNodeIds=True)
    pipe = Pipeline(stages=[VectorAssembler(inputCols=FOREST_FEATURES, outputCol="features"), rf])
    train = M.dealt_for_fit(prepared.where(F.col("split") == "train"), "patient_id").persist()
    try:
        return pipe.fit(train)
    finally:
        train.unpersist()


def forest_report(prepared: DataFrame, seed: int = 7) -> DataFrame:
    scored = fit_forest(prepared, seed).transform(prepared.where(F.col("split") == "test"))
    cells = M.confusion_cells(scored, "label", "prediction")
    return M.classification_report(cells)


def patient_diabetes_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Random-forest diabetes classifier: per-class precision, recall, F1 on held-out patients."""
    return forest_report(patient_feature_prep(spark, folder))


class DiabetesClassifier:
    """The fitted preparation and the forest as one stored thing, which scores patients without looking at others."""

    def __init__(self, scaler: FE.ImputeCapScale, labels: list[str], forest: PipelineModel):
        self.scaler, self.labels, self.forest = scaler, labels, forest

    @classmethod
    def fit(cls, p: DataFrame) -> DiabetesClassifier:
        """Everything is learned from the train rows of ``p``."""
        prep = PatientPrep().fit(p)
        return cls(prep.scaler, list(prep.labels.labels), fit_forest(prep.transform(p)))

    def save(self, path: str) -> None:
        """Write to a new folder."""
        spark = SparkSession.getActiveSession()
        spark.createDataFrame([(self.scaler.to_json(), self.labels)], "scaler string, labels array<string>").coalesce(1).write.parquet(f"{path}/preparation")
        self.forest.save(f"{path}/forest")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DiabetesClassifier:
        stored = spark.read.parquet(f"{path}/preparation").first()
        return cls(FE.ImputeCapScale.from_json(stored["scaler"]), stored["labels"], PipelineModel.load(f"{path}/forest"))

    def score(self, batch: DataFrame) -> DataFrame:
        """``patient_id``, ``probability`` of diabetes and ``predicted`` (Y above one half, else N) for every row, whatever is
        missing; the label column need not exist.  A gender unknown in training has no indicator."""
        rows = batch.select("patient_id", *[v.alias(c) for c, v in self.scaler.columns(batch).items()],
                            *[v.alias(k) for k, v in FE.one_hot(F.col("gender"), GENDERS, "gender").items()])
        chance = F.get(vector_to_array("probability"), F.lit(self.labels.index("Y"))) if "Y" in self.labels else F.lit(0.0)
        return self.forest.transform(rows).select("patient_id", F.coalesce(chance, F.lit(0.0)).alias("probability")) \
            .withColumn("predicted", F.when(F.col("probability") > 0.5, "Y").otherwise("N"))


def patient_batch_scores(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Train and store the diabetes classifier, load it again and score the held-out patients as new ones."""
    path, p = path or f"{work_dir(spark, 'diabetes_classifier')}/classifier", patients(spark, folder)
    DiabetesClassifier.fit(p).save(path)
    new = with_split(p).where(F.col("split") == "test").drop("split", "is_diabetic")
    return DiabetesClassifier.load(spark, path).score(new)


def glucose_rows(p: DataFrame, seed: int = 40, test_fraction: float = 0.25) -> DataFrame:
    cols = GLUCOSE_FEATURES + ["glucose"]
    complete = p.dropna(subset=cols)
    return complete.select("patient_id", *[F.col(c).cast("double") for c in cols],
                           (hash_unit(F.col("patient_id"), seed) >= 1.0 - test_fraction).alias("is_test"))


def fit_glucose_net(rows: DataFrame, alpha: float, l1_ratio: float) -> tuple[float, np.ndarray]:
    moments, covariance = M.moment_rows(rows.where(~F.col("is_test")), GLUCOSE_FEATURES + ["glucose"])
    model = spark_elastic_net(alpha, l1_ratio, covariance[-1, -1] ** 0.5).fit(_glucose_features().transform(moments))
    return model.intercept, model.coefficients.toArray()


def _glucose_features() -> VectorAssembler:
    return VectorAssembler(inputCols=GLUCOSE_FEATURES, outputCol="features")


def _prediction(intercept: float, coef) -> F.Column:
    expr = F.lit(float(intercept))
    for c, b in zip(GLUCOSE_FEATURES, coef):
        expr = expr + F.lit(float(b)) * F.col(c)
    return expr


def patient_glucose_elastic_net(spark: SparkSession, folder: str, alpha: float = 0.05, l1_ratio: float = 0.05,
                                seed: int = 40) -> DataFrame:
    """Elastic-net coefficients of glucose on five measures, then hold-out RMSE, MAE and R2."""
    rows = glucose_rows(patients(spark, folder), seed)
    intercept, coef = fit_glucose_net(rows, alpha, l1_ratio)
    m = M.regression_metrics(rows.where("is_test").withColumn("pred", _prediction(intercept, coef)),
                             "glucose", "pred")
    terms = spark.createDataFrame([("intercept", float(intercept))] +
                                  [(c, float(b)) for c, b in zip(GLUCOSE_FEATURES, coef)], "term string, value double")
    metrics = m.select(F.inline(F.array(*[F.struct(F.lit(k).alias("term"), F.col(k).alias("value"))
                                          for k in ("rmse", "mae", "r2")])))
    return terms.unionByName(metrics)


def patient_regularization_path(spark: SparkSession, folder: str, l1_ratio: float = 0.05, eps: float = 0.005,
                                steps: int = 100) -> DataFrame:
    """Coefficients along a log-spaced penalty path, all fitted after one pass over the rows."""
    moments, covariance = M.moment_rows(glucose_rows(patients(spark, folder)), GLUCOSE_FEATURES + ["glucose"])
    features = _glucose_features().transform(moments).persist()
    alpha_max = float(np.max(np.abs(covariance[:-1, -1])) / l1_ratio)
    alphas = np.logspace(np.log10(alpha_max), np.log10(alpha_max * eps), steps)
    out = []
    for k, a in enumerate(alphas.tolist()):
        model = spark_elastic_net(a, l1_ratio, covariance[-1, -1] ** 0.5).fit(features)
        out += [(k, a, f, float(b)) for f, b in zip(GLUCOSE_FEATURES, model.coefficients.toArray())]
    features.unpersist()
    return spark.createDataFrame(out, "step int, alpha double, feature string, coefficient double")


def spark_elastic_net(alpha: float, l1_ratio: float, label_std: float) -> LinearRegression:
    """MLlib linear regression whose objective equals RSS/(2n) + alpha*l1*|b|_1 + alpha*(1-l1)*|b|^2/2.

    MLlib scales its penalty by the label's population deviation; these parameters undo that scaling.
    """
    reg = alpha * l1_ratio + alpha * (1.0 - l1_ratio) * label_std
    enet = (alpha * l1_ratio / reg) if reg > 0 else 0.0
    return LinearRegression(featuresCol="features", labelCol="glucose", regParam=reg, elasticNetParam=enet,
                            standardization=False, maxIter=1000, tol=1e-12)


def train_and_record(spark: SparkSession, rows: DataFrame, alpha: float, l1_ratio: float, runs_path: str) -> DataFrame:
    """Fit on train rows, evaluate on test rows, save the model and append one run row to ``runs_path``."""
    train, test = rows.where(~F.col("is_test")), rows.where("is_test")
    label_std = train.agg(F.stddev_pop("glucose")).first()[0] or 0.0
    pipe = Pipeline(stages=[_glucose_features(), spark_elastic_net(alpha, l1_ratio, label_std)])
    train = train.persist()
    try:
        model = pipe.fit(train)
        n_train = train.count()
    finally:
        train.unpersist()
    run_id = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    model_path = f"{runs_path}/models/{run_id}"
    model.write().save(model_path)
    reloaded = PipelineModel.load(model_path)
    m = M.regression_metrics(reloaded.transform(test), "glucose", "prediction").first()
    run = spark.createDataFrame(
        [(run_id, float(alpha), float(l1_ratio), m["rmse"], m["mae"], m["r2"], n_train, int(m["n"]))],
        "run_id string, alpha double, l1_ratio double, rmse double, mae double, r2 double, n_train bigint, "
        "n_test bigint")
    run.write.mode("append").parquet(f"{runs_path}/runs")
    return run


def patient_train_and_record(spark: SparkSession, folder: str, alpha: float = 0.05, l1_ratio: float = 0.05,
                             runs_path: str | None = None) -> DataFrame:
    """One recorded run of the glucose elastic net; returns the runs table."""
    runs_path = runs_path or work_dir(spark, "glucose_runs")
    rows = glucose_rows(patients(spark, folder))
    train_and_record(spark, rows, alpha, l1_ratio, runs_path)
    return spark.read.parquet(f"{runs_path}/runs")


def patient_export_delimited(spark: SparkSession, folder: str, out: str | None = None, null_value: str = "") -> DataFrame:
    """Write patients as U+0001-separated text (replacing earlier output) and read them back."""
    p = patients(spark, folder)
    out = out or f"{work_dir(spark, 'patient_export')}/patients"
    opts = {"sep": "\u0001", "nullValue": null_value, "emptyValue": '""', "quote": '"', "escape": '"',
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8",
            "lineSep": "\n"}
    p.write.mode("overwrite").options(**opts).csv(out)
    read_opts = dict(opts, emptyValue="", multiLine="true")
    return spark.read.schema(p.schema).options(**read_opts).csv(out)


def main(argv: list[str] | None = None) -> None:
    from tessera.session import build_session

    ap = argparse.ArgumentParser(description="Fit and record one glucose elastic-net run.")
    ap.add_argument("--tables", required=True, help="folder holding patient_records.parquet")
    ap.add_argument("--runs", required=True, help="folder for saved models and the runs table")
    ap.add_argument("--alpha", type=float, default=0.05)
    ap.add_argument("--l1-ratio", type=float, default=0.05)
    args = ap.parse_args(argv)
    spark = build_session("glucose-run")
    rows = glucose_rows(patients(spark, args.tables))
    print(train_and_record(spark, rows, args.alpha, args.l1_ratio, args.runs).first().asDict())


if __name__ == "__main__":
    main()


# --- the same results as DuckDB SQL, used by the tests -----------------------------------------

_M = MEASURES

PATIENT_MISSING_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count({c}) AS non_null, count(*) - count({c}) AS nulls "
    f"FROM patient_records"
    for c, t in [("patient_id", "bigint"), ("pregnancies", "int"), ("glucose", "int"), ("blood_pressure", "int"),
                 ("skin_thickness", "int"), ("insulin", "int"), ("bmi", "double"), ("pedigree", "double"),
                 ("age", "int"), ("gender", "string"), ("degree", "string"), ("is_diabetic", "string")])

PATIENT_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, "
    f"quantile_cont({c}, 0.75) AS q3, CAST(max({c}) AS DOUBLE) AS max FROM patient_records" for c in _M)

PATIENT_CORRELATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, regr_count({b}, {a}) AS n, "
    f"CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 THEN "
    + ("1.0" if a == b else f"regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a}))")
    + f" END AS corr FROM patient_records" for a in _M for b in _M)

PATIENT_HISTOGRAMS_SQL = "WITH v AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS v FROM patient_records WHERE {c} IS NOT NULL"
    for c in _M) + """),
s AS (SELECT column_name, min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 30 AS width FROM v GROUP BY 1),
b AS (SELECT v.column_name, CASE WHEN width = 0 THEN 1 ELSE least(CAST(floor((v - lo) / width) AS INTEGER) + 1, 30) END AS bin,
             count(*) AS n FROM v JOIN s USING (column_name) GROUP BY ALL),
g AS (SELECT column_name, lo, width, CAST(i AS INTEGER) AS bin FROM s, range(1, 31) t(i))
SELECT g.column_name, g.bin, lo + (g.bin - 1) * width AS lower, lo + g.bin * width AS upper, coalesce(n, 0) AS n
FROM g LEFT JOIN b ON g.column_name = b.column_name AND g.bin = b.bin
"""

PATIENT_BOX_STATS_SQL = "WITH v AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS v FROM patient_records WHERE {c} IS NOT NULL"
    for c in _M) + """),
q AS (SELECT column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
      FROM v GROUP BY 1),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT f.column_name, q1, median, q3, iqr, min(v) FILTER (WHERE v >= lf) AS lower_whisker,
       max(v) FILTER (WHERE v <= uf) AS upper_whisker, count(*) FILTER (WHERE v < lf OR v > uf) AS n_outliers
FROM f JOIN v USING (column_name) GROUP BY f.column_name, q1, median, q3, iqr
"""

DEGREE_ORDINAL_ENCODE_SQL = """
SELECT patient_id, degree,
  CAST(CASE degree WHEN 'None' THEN 0 WHEN 'High school' THEN 1 WHEN 'Diploma' THEN 2 WHEN 'Bachelors' THEN 3
       WHEN 'Masters' THEN 4 WHEN 'phd' THEN 5 ELSE -1 END AS INTEGER) AS degree_code
FROM patient_records
"""

PATIENT_STANDARD_SCALE_SQL = "SELECT patient_id, " + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN stddev_pop({c}) OVER () = 0 THEN 0.0 "
    f"ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}" for c in _M) + " FROM patient_records"

_HASH = "CAST(('0x' || substr(md5(CAST(patient_id AS VARCHAR) || ':{seed}'), 1, 8)) AS UBIGINT)"

PATIENT_SAMPLE_SQL = f"""
SELECT * FROM patient_records ORDER BY {_HASH.format(seed=42)}, patient_id LIMIT 100
"""

PATIENT_WITH_GLOBAL_MEANS_SQL = """
SELECT patient_id, glucose, bmi, avg(glucose) OVER () AS mean_glucose, avg(bmi) OVER () AS mean_bmi FROM patient_records
"""

PATIENT_TARGET_ENCODE_SQL = f"""
WITH s AS (SELECT *, {_HASH.format(seed=1)} / 4294967296.0 >= 0.8 AS is_test FROM patient_records),
r AS (SELECT gender, avg(CASE WHEN is_diabetic = 'Y' THEN 1.0 ELSE 0.0 END) AS gender_rate FROM s WHERE NOT is_test GROUP BY gender)
SELECT s.patient_id, s.gender, r.gender_rate FROM s LEFT JOIN r ON s.gender IS NOT DISTINCT FROM r.gender
"""

PATIENT_FEATURE_PREP_SQL = f"""
WITH s AS (SELECT *, CASE WHEN {_HASH.format(seed=1)} / 4294967296.0 >= 0.8 THEN 'test' ELSE 'train' END AS split
           FROM patient_records),
m AS (SELECT {", ".join(f"avg({c}) AS m_{c}" for c in _M)} FROM s WHERE split = 'train'),
i AS (SELECT s.patient_id, s.split, s.gender, s.is_diabetic,
        {", ".join(f"coalesce(CAST({c} AS DOUBLE), m_{c}) AS {c}" for c in _M if c != "bmi")},
        CASE WHEN coalesce(bmi, m_bmi) > 40 THEN m_bmi ELSE coalesce(bmi, m_bmi) END AS bmi
      FROM s, m),
x AS (SELECT {", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in _M)} FROM i WHERE split = 'train')
SELECT patient_id, split,
  {", ".join(f"CASE WHEN hi_{c} = lo_{c} THEN 0.0 ELSE ({c} - lo_{c}) / (hi_{c} - lo_{c}) END AS {c}" for c in _M)},
  CAST(gender = 'F' AS INTEGER) AS gender_F, CAST(gender = 'M' AS INTEGER) AS gender_M, CAST(gender = 'U' AS INTEGER) AS gender_U,
  CAST(CASE is_diabetic WHEN 'N' THEN 0 WHEN 'Y' THEN 1 END AS INTEGER) AS label
FROM i, x
"""

PATIENT_EXPORT_DELIMITED_SQL = "SELECT * FROM patient_records"

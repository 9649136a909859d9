from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from comparison import assert_same_rows, duck
from tessera.plans import patients as PT

CASES = [
    (PT.patient_missing_profile, PT.PATIENT_MISSING_PROFILE_SQL),
    (PT.patient_describe, PT.PATIENT_DESCRIBE_SQL),
    (PT.patient_correlations, PT.PATIENT_CORRELATIONS_SQL),
    (PT.patient_histograms, PT.PATIENT_HISTOGRAMS_SQL),
    (PT.patient_box_stats, PT.PATIENT_BOX_STATS_SQL),
    (PT.degree_ordinal_encode, PT.DEGREE_ORDINAL_ENCODE_SQL),
    (PT.patient_standard_scale, PT.PATIENT_STANDARD_SCALE_SQL),
    (PT.patient_sample, PT.PATIENT_SAMPLE_SQL),
    (PT.patient_with_global_means, PT.PATIENT_WITH_GLOBAL_MEANS_SQL),
    (PT.patient_target_encode, PT.PATIENT_TARGET_ENCODE_SQL),
    (PT.patient_feature_prep, PT.PATIENT_FEATURE_PREP_SQL),
    (PT.patient_export_delimited, PT.PATIENT_EXPORT_DELIMITED_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(fn(spark, folder), duck(sql, folder))


def test_approx_quartiles_rank_bound(spark, sf):
    got = PT.patient_approx_quartiles(spark, sf).toPandas().set_index("column_name")
    pdf = PT.patients(spark, sf).toPandas()
    for c in PT.MEASURES:
        v = np.sort(pdf[c].dropna().to_numpy(dtype=float))
        n = len(v)
        assert got.loc[c, "n"] == n
        for p, q in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            ranks = np.nonzero(v == got.loc[c, q])[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - p * n)) <= 0.01 * n + 1


def _enet_by_proximal_gradient(x, y, alpha, l1, iters=20000):
    """Proximal gradient on the raw (uncentred) rows with an unpenalised intercept."""
    n, p = x.shape
    xm, ym = x.mean(0), y.mean()
    xc, yc = x - xm, y - ym
    lip = np.linalg.eigvalsh(xc.T @ xc / n).max() + alpha * (1 - l1)
    b = np.zeros(p)
    for _ in range(iters):
        g = -(xc.T @ (yc - xc @ b)) / n + alpha * (1 - l1) * b
        z = b - g / lip
        b = np.sign(z) * np.maximum(np.abs(z) - alpha * l1 / lip, 0)
    return ym - xm @ b, b


def test_elastic_net_matches_proximal_gradient(spark, sf):
    rows = PT.glucose_rows(PT.patients(spark, sf)).toPandas()
    train = rows[~rows.is_test]
    icpt, coef = _enet_by_proximal_gradient(train[PT.GLUCOSE_FEATURES].to_numpy(), train.glucose.to_numpy(), 0.05, 0.05)
    got = PT.patient_glucose_elastic_net(spark, sf).toPandas().set_index("term")["value"]
    assert got["intercept"] == pytest.approx(icpt, rel=1e-6, abs=1e-6)
    for c, b in zip(PT.GLUCOSE_FEATURES, coef):
        assert got[c] == pytest.approx(b, rel=1e-6, abs=1e-6)
    test = rows[rows.is_test]
    pred = icpt + test[PT.GLUCOSE_FEATURES].to_numpy() @ coef
    assert got["rmse"] == pytest.approx(np.sqrt(np.mean((test.glucose - pred) ** 2)), rel=1e-6)


def test_regularization_path_shape_and_end(spark, sf):
    path = PT.patient_regularization_path(spark, sf).toPandas()
    assert len(path) == 100 * len(PT.GLUCOSE_FEATURES)
    first = path[path.step == 0]
    assert np.allclose(first.coefficient, 0.0, atol=1e-9)
    assert path.alpha.iloc[0] > path.alpha.iloc[-1]
    rows = PT.glucose_rows(PT.patients(spark, sf)).toPandas()
    last = path[path.step == 99]
    _, coef = _enet_by_proximal_gradient(rows[PT.GLUCOSE_FEATURES].to_numpy(), rows.glucose.to_numpy(),
                              float(last.alpha.iloc[0]), 0.05, iters=40000)
    assert np.allclose(last.coefficient.to_numpy(), coef, rtol=1e-4, atol=1e-5)


def test_train_and_record_appends_and_reloads(spark, sf, tmp_path):
    rows = PT.glucose_rows(PT.patients(spark, sf)).cache()
    a = PT.train_and_record(spark, rows, 0.05, 0.05, str(tmp_path)).first()
    PT.train_and_record(spark, rows, 0.1, 0.5, str(tmp_path))
    runs = spark.read.parquet(str(tmp_path / "runs"))
    assert runs.count() == 2
    ref = PT.patient_glucose_elastic_net(spark, sf).toPandas().set_index("term")["value"]
    assert [a.rmse, a.mae, a.r2] == pytest.approx([ref["rmse"], ref["mae"], ref["r2"]], rel=1e-7)


def test_recorded_model_of_few_rows(spark, tmp_path):
    """On eight made-up rows the two ways of taking a deviation differ clearly."""
    draw = np.random.default_rng(8)
    pdf = pd.DataFrame(draw.normal(50, 20, (12, 6)), columns=PT.GLUCOSE_FEATURES + ["glucose"])
    pdf["is_test"] = [False] * 8 + [True] * 4
    PT.train_and_record(spark, spark.createDataFrame(pdf), 3.0, 0.3, str(tmp_path))
    model = PT.PipelineModel.load(str(next(tmp_path.glob("models/*")))).stages[-1]
    icpt, coef = _enet_by_proximal_gradient(pdf[~pdf.is_test][PT.GLUCOSE_FEATURES].to_numpy(), pdf[~pdf.is_test].glucose.to_numpy(), 3.0, 0.3, 200_000)
    assert [model.intercept, *model.coefficients] == pytest.approx([icpt, *coef], rel=1e-6, abs=1e-6)


def test_forest_beats_majority(spark, sf):
    rep = PT.patient_diabetes_forest(spark, sf).toPandas().set_index("class_name")
    support0, support1 = rep.loc["0", "support"], rep.loc["1", "support"]
    assert rep.loc["0", "accuracy"] > max(support0, support1) / (support0 + support1)


@pytest.fixture(scope="module")
def classifier(spark, sf, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("classifier") / "stored")
    return path, PT.patient_batch_scores(spark, sf, path).toPandas().set_index("patient_id")


def test_stored_classifier_scores_new_patients(spark, sf, classifier):
    path, scores = classifier
    test = PT.with_split(PT.patients(spark, sf)).where("split = 'test'").toPandas().set_index("patient_id")
    assert set(scores.index) == set(test.index) and scores.probability.between(0, 1).all()
    assert ((scores.probability > 0.5) == (scores.predicted == "Y")).all()
    right = (scores.predicted == test.is_diabetic.reindex(scores.index)).mean()
    assert right > test.is_diabetic.value_counts(normalize=True).max()


def test_score_depends_on_the_patient_alone(spark, sf, classifier):
    path, scores = classifier
    some = PT.patients(spark, sf).where(F.col("patient_id").isin(scores.index[:5].tolist())).drop("is_diabetic", "degree")
    loaded = PT.DiabetesClassifier.load(spark, path)
    assert {r.patient_id: r.probability for r in loaded.score(some).collect()} == scores.probability[:5].to_dict()
    # made-up patients: nothing known, and a gender that training never saw
    odd = some.limit(2).select(F.monotonically_increasing_id().alias("patient_id"), *[F.lit(None).cast("double").alias(c) for c in PT.MEASURES],
                               F.lit("X").alias("gender"))
    assert all(0 <= r.probability <= 1 for r in loaded.score(odd).collect()) and loaded.score(odd.limit(0)).count() == 0


def test_forest_does_not_depend_on_the_files(spark, sf):
    prepared = PT.patient_feature_prep(spark, sf)
    models = [PT.fit_forest(df).stages[-1].toDebugString.split("\n", 1)[1] for df in (prepared, prepared.repartition(5, "age"))]
    assert models[0] == models[1]


def test_feature_prep_fits_on_train_only(spark, sf):
    p = PT.patients(spark, sf)
    prep = PT.PatientPrep().fit(p)
    train_pdf = PT.with_split(p).where("split = 'train'").toPandas()
    assert prep.scaler.stats["mean"]["glucose"] == pytest.approx(train_pdf.glucose.mean())
    out = prep.transform(p).where("split = 'train'").toPandas()
    assert out[PT.MEASURES].min().min() >= 0 and out[PT.MEASURES].max().max() <= 1
    assert isinstance(out, pd.DataFrame)


@pytest.mark.parametrize("values", [[5.0], [1.0, 2.0], [3.0, 1.0, 2.0, 2.0, 2.0, 10.0], list(range(97))])
def test_exact_quantiles_match_numpy(spark, values):
    from tessera.operators import profile as PR
    rows = [("a", float(v)) for v in values] + [("b", float(v) * 2) for v in values]
    got = PR.exact_quantiles(spark.createDataFrame(rows, "column_name string, v double")).collect()
    got = {r.column_name: (r.q0, r.q1, r.q2) for r in got}
    for name, scale in (("a", 1.0), ("b", 2.0)):
        expect = np.quantile(np.array(values, dtype=float) * scale, [0.25, 0.5, 0.75])
        assert np.allclose(got[name], expect)


def test_ranks_small_case(spark):
    from tessera.plans.diamonds import price_ranks
    d = spark.createDataFrame([(1, "A", 3850), (2, "A", 3850), (3, "A", 4500), (4, "A", 4500), (5, "A", 4600),
                               (6, "B", 100)], "row_id long, cut string, price int")
    got = {r.row_id: (r.position, r.price_rank, r.half) for r in price_ranks(d).collect()}
    assert got == {1: (1, 1, 1), 2: (2, 1, 1), 3: (3, 3, 1), 4: (4, 3, 2), 5: (5, 5, 2), 6: (1, 1, 1)}

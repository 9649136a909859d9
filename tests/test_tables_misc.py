from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from comparison import assert_same_rows, duck
from tessera.functions import vectors as V
from tessera.plans import catalog, diamonds, taxes, users

CASES = [
    (users.user_payload_load, users.USER_PAYLOAD_LOAD_SQL),
    (users.user_name_codes, users.USER_NAME_CODES_SQL),
    (catalog.item_tags_exploded, catalog.ITEM_TAGS_EXPLODED_SQL),
    (catalog.category_tags_flattened, catalog.CATEGORY_TAGS_FLATTENED_SQL),
    (catalog.item_minkowski_distances, catalog.ITEM_MINKOWSKI_DISTANCES_SQL),
    (catalog.item_cosine_distances, catalog.ITEM_COSINE_DISTANCES_SQL),
    (catalog.item_hamming_distances, catalog.ITEM_HAMMING_DISTANCES_SQL),
    (catalog.item_jaccard_distances, catalog.ITEM_JACCARD_DISTANCES_SQL),
    (taxes.tax_clean_table, taxes.TAX_CLEAN_TABLE_SQL),
    (taxes.tax_lowest_capital_gains, taxes.TAX_LOWEST_CAPITAL_GAINS_SQL),
    (taxes.tax_top_business_income, taxes.TAX_TOP_BUSINESS_INCOME_SQL),
    (taxes.tax_market_area_features, taxes.TAX_MARKET_AREA_FEATURES_SQL),
    (taxes.state_market_tax_merge, taxes.STATE_MARKET_TAX_MERGE_SQL),
    (diamonds.diamond_cut_color_price, diamonds.DIAMOND_CUT_COLOR_PRICE_SQL),
    (diamonds.diamond_price_ranks, diamonds.DIAMOND_PRICE_RANKS_SQL),
    (diamonds.diamond_price_by_carat_fit, diamonds.DIAMOND_PRICE_BY_CARAT_FIT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(fn(spark, folder), duck(sql, folder))


def test_distance_examples(spark):
    df = spark.createDataFrame([([5.0, 4.0, 4.0, 4.0, 0.0, 0.0, 0.0], [4.0, 0.0, 0.0, 5.0, 1.0, 0.0, 0.0]),
                                ([0.0, 0.0, 0.0, 2.0, 4.0, 5.0, 0.0], [4.0, 0.0, 0.0, 5.0, 1.0, 0.0, 0.0]),
                                ([1.0, None], [1.0, 2.0]), ([1.0], [1.0, 2.0])], "a array<double>, b array<double>")
    r = df.select(V.manhattan(F.col("a"), F.col("b")).alias("m"), V.euclidean(F.col("a"), F.col("b")).alias("e"),
                  V.minkowski(F.col("a"), F.col("b"), 3).alias("p3"),
                  V.cosine_distance(F.col("a"), F.col("b")).alias("c"),
                  V.sign_hamming(F.col("a"), F.col("b")).alias("h")).collect()
    assert r[0].m == 11 and abs(r[0].e - 5.91608) < 1e-5 and abs(r[0].p3 - 5.07875) < 1e-5
    assert abs(r[0].c - 0.27761) < 1e-5 and abs(r[0].h - 3 / 7) < 1e-9  # sign bits 1111000 vs 1001100
    assert r[1].m == 15 and abs(r[1].e - 7.68115) < 1e-5 and abs(r[1].c - 0.67797) < 1e-5
    assert all(getattr(r[2], k) is None for k in ("m", "e", "p3", "c", "h")) and all(getattr(r[3], k) is None for k in ("m", "e", "p3", "c", "h"))


def test_user_load_skips_existing_and_bad(spark):
    # made-up payloads for the test
    rows = [(1, "2024-06-01 00:00:00", 200, '{"results": [{"email": " A@x.org", "name": {"first": "Ann"}}]}'),
            (2, "2024-06-02 00:00:00", 200, '{"results": [{"email": "a@x.org", "name": {"first": "Bob"}},'
                                            ' {"email": null}, {"email": "c@x.org"}]}'),
            (3, "2024-06-03 00:00:00", 200, '{"results": [{"email": "d@x.org"'),
            (4, "2024-06-03 00:00:00", 500, '{"error": "boom"}'),
            (5, "2024-06-03 00:00:00", 200, None)]
    p = spark.createDataFrame(rows, "payload_id long, fetched_at string, status int, body string").withColumn(
        "fetched_at", F.to_timestamp("fetched_at"))
    target = spark.createDataFrame([("c@x.org",)], "email string")
    out = users.load_users(p, target)
    got = {r.email: r.first_name for r in out["new_users"].collect()}
    assert got == {"a@x.org": "Ann"}
    assert sorted(r.payload_id for r in out["bad_payloads"].collect()) == [3, 4, 5]
    assert out["rejected_users"].count() == 1


def test_market_regression_matches_least_squares(spark, sf):
    data = taxes.split_areas(taxes.tax_market_area_features(spark, sf)).toPandas()
    data[["zip", "zipcode"]] = data[["zip", "zipcode"]].fillna(-1)
    train = data[~data.is_test]
    x = np.column_stack([np.ones(len(train))] + [train[c].astype(float) for c in taxes.TAX_FEATURES])
    beta, *_ = np.linalg.lstsq(x, train["count"].astype(float), rcond=None)
    got = taxes.tax_market_regression(spark, sf).toPandas()
    got[["zip", "zipcode"]] = got[["zip", "zipcode"]].fillna(-1)
    test = data[data.is_test].set_index(["zip", "zipcode"], drop=False)
    xt = np.column_stack([np.ones(len(test))] + [test[c].astype(float) for c in taxes.TAX_FEATURES])
    expect = dict(zip(zip(test.zip, test.zipcode), xt @ beta))
    assert len(got) == len(test)
    scale = max(1.0, float(np.abs(list(expect.values())).max()))
    for r in got.itertuples():
        assert abs(r.raw_prediction - expect[(r.zip, r.zipcode)]) < 1e-4 * scale
    m = taxes.tax_market_regression_metrics(spark, sf).first()
    assert m.n == len(test) and m.rmse == pytest.approx(np.sqrt(m.mse))


def test_forest_search_picks_lowest(spark, sf):
    res = taxes.tax_market_forest_search(spark, sf).toPandas()
    assert len(res) == 4 and res.is_best.sum() == 1
    assert res.loc[res.is_best, "avg_rmse"].iloc[0] == res.avg_rmse.min()

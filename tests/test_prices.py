from __future__ import annotations

import pytest

from comparison import assert_same_rows, duck
from tessera.plans import prices

CASES = [
    (prices.price_series_summary, prices.PRICE_SERIES_SUMMARY_SQL),
    (prices.price_series_enrich, prices.PRICE_SERIES_ENRICH_SQL),
    (prices.price_close_history, prices.PRICE_CLOSE_HISTORY_SQL),
    (prices.price_last_close, prices.PRICE_LAST_CLOSE_SQL),
    (prices.price_file_dates, prices.PRICE_FILE_DATES_SQL),
    (prices.price_rows_per_day, prices.PRICE_ROWS_PER_DAY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(fn(spark, folder), duck(sql, folder))


def test_summary_small_case(spark):
    rows = [("EQ010121.CSV", "1", "A ", "X", "1", "1", "1", "99.5", "1", "1"),
            ("EQ020121.CSV", "1", "A ", "X", "1", "1", "1", " 100.00 ", "1", "1"),
            ("EQ030121.CSV", "1", "A LTD. ", "X", "1", "1", "1", "99.5", "1", "1"),
            ("EQ040121.CSV", "1", "A", "X", "1", "1", "1", "NaN", "1", "1"),
            ("EQ310221.CSV", "1", "A", "X", "1", "1", "1", "1.0", "1", "1")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in prices.QUOTE_COLUMNS))
    r = prices.series_summary(prices.valid_quotes(df)).collect()[0]
    assert (r.low_close, str(r.low_date), r.high_close, str(r.high_date)) == (99.5, "2021-01-01", 100.0, "2021-01-02")
    assert (r.latest_close, str(r.latest_date), r.sc_name) == (99.5, "2021-01-03", "A LTD.")

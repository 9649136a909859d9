from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tessera.functions import columns as C


def _one(spark, expr, value, kind="string"):
    return spark.createDataFrame([(value,)], f"x {kind}").select(expr(F.col("x")).alias("y")).first().y


def test_lenient_numbers(spark):
    cases = {" 12 ": 12.0, "-3.5e2": -350.0, "1,234": None, "NaN": None, "": None, None: None, "n/a": None,
             ".5": 0.5, "7.": 7.0, "123.0000": 123.0}
    for text, expect in cases.items():
        assert _one(spark, C.lenient_double, text) == expect, text
    assert _one(spark, C.lenient_int, "123.9") == 123
    assert _one(spark, C.lenient_int, "-123.9") == -123
    assert _one(spark, C.area_of_ten, "01234") == 123
    assert _one(spark, C.area_of_ten, "12345-6789") is None


def test_file_dates(spark):
    assert _one(spark, C.date_from_filename, "EQ041021.CSV") == dt.date(2021, 10, 4)
    assert _one(spark, C.date_from_filename, "logs/in/EQ010199.CSV") == dt.date(2099, 1, 1)
    for bad in ("EQ310221.CSV", "EQ041021.csv", "EQ0410.CSV", None):
        assert _one(spark, C.date_from_filename, bad) is None, bad


def test_text_codes(spark):
    assert _one(spark, C.name_code, "Élodie") == "lodie--Él"
    assert _one(spark, C.name_code, "Al") == "Al--Al"
    assert _one(spark, C.name_code, None) is None
    assert _one(spark, C.split_on_capitals, "ABC") == ["A", "B", "C"]
    assert _one(spark, C.split_on_capitals, "Ünïcode") == ["Ünïcode"]


def test_hash_split_is_stable(spark):
    df = spark.range(1000).select(F.col("id"), C.hash_unit(F.col("id"), 1).alias("h"))
    rows = df.collect()
    assert all(0.0 <= r.h < 1.0 for r in rows)
    again = {r.id: r.h for r in spark.range(1000).repartition(7).select("id", C.hash_unit(F.col("id"), 1).alias("h")).collect()}
    assert all(again[r.id] == r.h for r in rows)

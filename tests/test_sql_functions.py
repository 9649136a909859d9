from __future__ import annotations
from tessera.functions.sql import register_sql_functions


def test_sql_function_examples(spark):
    register_sql_functions(spark)
    r = spark.sql("SELECT name_code('SAM') a, name_code('ROBIN') b, split_on_capitals('OnlineOnly') c, "
                  "trade_date_from_file('EQ310221.CSV') d, area_of_ten('01234') e").first()
    assert (r.a, r.b, r.c, r.d, r.e) == ("SAM--SA", "ROBIN--RO", ["Online", "Only"], None, 123)

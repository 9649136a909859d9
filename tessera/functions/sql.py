"""The library's parsing rules as SQL functions, for analysts who query views with Spark SQL.

They are SQL-bodied temporary functions: Spark inlines their bodies into the plan, so they run inside
whole-stage code generation like any built-in expression (no Python worker is involved).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# name -> (parameters, return type, body); bodies mirror tessera.functions.columns and .times
SQL_FUNCTIONS = {
    "parse_log_time": ("t STRING", "TIMESTAMP", "CASE WHEN t RLIKE '^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$' "
                       "THEN try_to_timestamp(t, 'dd/MMM/yyyy:HH:mm:ss Z') END"),
    "lenient_double": ("s STRING", "DOUBLE",
                       "CASE WHEN trim(s) RLIKE '^[+-]?([0-9]+\\\\.?[0-9]*|\\\\.[0-9]+)([eE][+-]?[0-9]+)?$' "
                       "THEN try_cast(trim(s) AS DOUBLE) END"),
    "area_of_ten": ("s STRING", "INT", "try_cast(lenient_double(s) / 10 AS INT)"),
    "trade_date_from_file": ("name STRING", "DATE",
                             "try_to_date(regexp_extract(name, '([0-9]{6})\\\\.CSV$', 1), 'ddMMyy')"),
    "name_code": ("s STRING", "STRING",
                  "concat(CASE WHEN char_length(s) <= 5 THEN s ELSE substring(s, -5, 5) END, '--', "
                  "substring(s, 1, 2))"),
    "split_on_capitals": ("s STRING", "ARRAY<STRING>", "split(s, '(?=[A-Z])')"),
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Create (or replace) the temporary SQL functions in this session; returns their names."""
    for name, (params, returns, body) in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
    return list(SQL_FUNCTIONS)

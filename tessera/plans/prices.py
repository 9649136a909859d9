"""Daily end-of-day price files: per-symbol summaries, enrichment and file bookkeeping.

Prices arrive as text.  A row is *valid* when its trade date (from the file name) and its close
(trimmed text read as a number) are both readable; exact duplicate rows (a day delivered twice)
count once.  All comparisons are numeric.  Each job is one aggregate per symbol, so a symbol with a
third of all rows costs one partial-aggregate row per task, not one hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import date_from_filename, lenient_double
from tessera.sources.tables import read_table

QUOTE_COLUMNS = ["source_file", "sc_code", "sc_name", "sc_group", "open", "high", "low", "close",
                 "no_trades", "net_turnov"]


def with_trade_fields(df: DataFrame) -> DataFrame:
    """Adds trade_date (from the file name) and close_value (numeric close)."""
    return df.withColumns({
        "trade_date": date_from_filename("source_file"),
        "close_value": lenient_double("close"),
    })


def readable_quotes(df: DataFrame) -> DataFrame:
    """Raw rows (repeats kept) with a readable trade date and close."""
    return (
        with_trade_fields(df.select(*QUOTE_COLUMNS))
        .where(F.col("trade_date").isNotNull() & F.col("close_value").isNotNull())
    )


def valid_quotes(df: DataFrame) -> DataFrame:
    """Distinct raw rows with a readable trade date and close (filtered before the de-duplicating shuffle)."""
    return readable_quotes(df).dropDuplicates(QUOTE_COLUMNS)


def series_summary(valid: DataFrame) -> DataFrame:
    """Per symbol: low and high close with the earliest date reaching each, latest close and name."""
    close, date = F.col("close_value"), F.col("trade_date")
    latest = F.struct(date, close, F.col("sc_name"))
    return valid.groupBy("sc_code").agg(
        F.rtrim(F.max_by("sc_name", latest)).alias("sc_name"),
        F.min(close).alias("low_close"),
        F.min_by(date, F.struct(close, date)).alias("low_date"),
        F.max(close).alias("high_close"),
        F.min_by(date, F.struct(-close, date)).alias("high_date"),
        F.max_by(close, F.struct(date, close)).alias("latest_close"),
        F.max(date).alias("latest_date"),
    )


def series_enrich(valid: DataFrame) -> DataFrame:
    """Each valid row with its symbol's median, low, high and latest close.

    Statistics come from one grouped aggregate (partial per task) joined back on the symbol; the
    statistics side has one row per symbol, so adaptive execution broadcasts it when small.
    """
    close, date = F.col("close_value"), F.col("trade_date")
    stats = valid.groupBy("sc_code").agg(
        F.percentile(close, 0.5).alias("median_close"),
        F.min(close).alias("low_close"),
        F.max(close).alias("high_close"),
        F.max_by(close, F.struct(date, close)).alias("latest_close"),
    )
    rows = valid.select("sc_code", "trade_date", close.alias("close"))
    return rows.join(stats, "sc_code").select(
        "sc_code", "trade_date", "close", "median_close", "low_close", "high_close", "latest_close")


def daily_changes(valid: DataFrame, days: int = 20) -> DataFrame:
    """Per symbol and date the greatest close, the close before it, the change in percent and the mean of the last
    ``days`` closes.  A symbol's rows are one for each trading day, so its window stays small."""
    closes = valid.groupBy("sc_code", "trade_date").agg(F.max("close_value").alias("close"))
    by_date = Window.partitionBy("sc_code").orderBy("trade_date")
    previous = F.col("prev_close")
    return closes.withColumn("prev_close", F.lag("close").over(by_date)).select(
        "sc_code", "trade_date", "close", "prev_close", F.when(previous != 0, 100 * (F.col("close") - previous) / previous).alias("change_pct"),
        F.avg("close").over(by_date.rowsBetween(1 - days, 0)).alias(f"avg_{days}"))


def quotes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "quote_rows")


def price_series_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol low/high close with dates, and the latest close, over all daily files.

    Minima, maxima and their arguments do not change when a row repeats, so no de-duplication pass is
    needed: one partial-then-final aggregate per symbol.
    """
    return series_summary(readable_quotes(quotes(spark, folder)))


def price_series_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid daily row with its symbol's median, low, high and latest close."""
    return series_enrich(valid_quotes(quotes(spark, folder)))


def price_close_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's valid closes in trade-date order (same-day closes by value)."""
    valid = valid_quotes(quotes(spark, folder))
    pairs = F.array_sort(F.collect_list(F.struct("trade_date", "close_value")))
    return (
        valid.groupBy("sc_code").agg(pairs.alias("p"))
        .select("sc_code",
                F.transform("p", lambda x: x["trade_date"]).alias("dates"),
                F.transform("p", lambda x: x["close_value"]).alias("closes"))
    )


def price_last_close(spark: SparkSession, folder: str) -> DataFrame:
    """Last valid close per symbol (the greater close if a day holds two); repeats cannot change it."""
    valid = readable_quotes(quotes(spark, folder))
    return valid.groupBy("sc_code").agg(
        F.max("trade_date").alias("last_date"),
        F.max_by("close_value", F.struct("trade_date", "close_value")).alias("last_close"),
    )


def price_daily_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's day-to-day changes and 20-day moving average; days without a valid close are passed over."""
    return daily_changes(readable_quotes(quotes(spark, folder)))


def price_file_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivered file with the trade date read from its name and its row count."""
    return (
        quotes(spark, folder).groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("source_file", date_from_filename("source_file").alias("trade_date"), "n_rows")
    )


def price_rows_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Rows loaded per trade date, repeats included; unreadable dates form one null group."""
    return (
        quotes(spark, folder).groupBy(date_from_filename("source_file").alias("trade_date"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


# --- the same results as DuckDB SQL, used by the tests -----------------------------------------

# Valid distinct quotes with trade_date and numeric close, shared by the SQL below.
_VALID_QUOTES_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM quote_rows),
t AS (
  SELECT *,
    try_strptime('20' || substr(regexp_extract(source_file, '([0-9]{6})\.CSV$', 1), 5, 2)
                 || substr(regexp_extract(source_file, '([0-9]{6})\.CSV$', 1), 3, 2)
                 || substr(regexp_extract(source_file, '([0-9]{6})\.CSV$', 1), 1, 2), '%Y%m%d')::DATE AS trade_date,
    CASE WHEN regexp_matches(trim(close), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN CAST(trim(close) AS DOUBLE) END AS close_value
  FROM d),
v AS (SELECT * FROM t WHERE trade_date IS NOT NULL AND close_value IS NOT NULL)
"""

PRICE_SERIES_SUMMARY_SQL = _VALID_QUOTES_SQL + """
SELECT sc_code,
  rtrim(arg_max(sc_name, strftime(trade_date, '%Y%m%d') || printf('%020.6f', close_value) || sc_name)) AS sc_name,
  min(close_value) AS low_close,
  arg_min(trade_date, printf('%020.6f', close_value) || strftime(trade_date, '%Y%m%d')) AS low_date,
  max(close_value) AS high_close,
  arg_min(trade_date, printf('%020.6f', 1e9 - close_value) || strftime(trade_date, '%Y%m%d')) AS high_date,
  arg_max(close_value, strftime(trade_date, '%Y%m%d') || printf('%020.6f', close_value)) AS latest_close,
  max(trade_date) AS latest_date
FROM v GROUP BY sc_code
"""

PRICE_SERIES_ENRICH_SQL = _VALID_QUOTES_SQL + """
, s AS (
  SELECT sc_code, quantile_cont(close_value, 0.5) AS median_close, min(close_value) AS low_close,
         max(close_value) AS high_close,
         arg_max(close_value, strftime(trade_date, '%Y%m%d') || printf('%020.6f', close_value)) AS latest_close
  FROM v GROUP BY sc_code)
SELECT v.sc_code, v.trade_date, v.close_value AS close, s.median_close, s.low_close, s.high_close, s.latest_close
FROM v JOIN s USING (sc_code)
"""

PRICE_CLOSE_HISTORY_SQL = _VALID_QUOTES_SQL + """
SELECT sc_code, list(trade_date ORDER BY trade_date, close_value) AS dates,
       list(close_value ORDER BY trade_date, close_value) AS closes
FROM v GROUP BY sc_code
"""

PRICE_LAST_CLOSE_SQL = _VALID_QUOTES_SQL + """
SELECT sc_code, max(trade_date) AS last_date,
       arg_max(close_value, strftime(trade_date, '%Y%m%d') || printf('%020.6f', close_value)) AS last_close
FROM v GROUP BY sc_code
"""

PRICE_DAILY_CHANGES_SQL = _VALID_QUOTES_SQL + """
, c AS (SELECT sc_code, trade_date, max(close_value) AS close FROM v GROUP BY ALL),
p AS (SELECT *, (SELECT arg_max(b.close, b.trade_date) FROM c b WHERE b.sc_code = a.sc_code AND b.trade_date < a.trade_date) AS prev_close,
        (SELECT avg(x) FROM (SELECT b.close AS x FROM c b WHERE b.sc_code = a.sc_code AND b.trade_date <= a.trade_date
                             ORDER BY b.trade_date DESC LIMIT 20)) AS avg_20
      FROM c a)
SELECT sc_code, trade_date, close, prev_close, CASE WHEN prev_close <> 0 THEN 100 * (close - prev_close) / prev_close END AS change_pct, avg_20 FROM p
"""

_FILE_DATE_SQL = r"""try_strptime('20' || substr(regexp_extract(source_file, '([0-9]{6})\.CSV$', 1), 5, 2)
     || substr(regexp_extract(source_file, '([0-9]{6})\.CSV$', 1), 3, 2)
     || substr(regexp_extract(source_file, '([0-9]{6})\.CSV$', 1), 1, 2), '%Y%m%d')::DATE"""

PRICE_FILE_DATES_SQL = f"""
SELECT source_file, {_FILE_DATE_SQL} AS trade_date, count(*) AS n_rows
FROM quote_rows GROUP BY source_file
"""

PRICE_ROWS_PER_DAY_SQL = f"""
SELECT {_FILE_DATE_SQL} AS trade_date, count(*) AS n
FROM quote_rows GROUP BY 1
"""

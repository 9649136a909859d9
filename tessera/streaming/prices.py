"""Incremental ingest of daily price CSV files into a Parquet table.

Files are read as a stream with a declared all-text schema and a header; the trade date is read from
each file's name.  The checkpoint records which files were taken, so the job can be started again at
any time and only new files are added.  Trigger variants: drain the backlog and stop (available-now),
a fixed interval with a files-per-batch limit, newest files first, and skipping stale files.

Command line::

    python -m tessera.streaming.prices --src <csv folder> --dst <parquet folder> --checkpoint <folder>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.query import StreamingQuery

from tessera.functions.columns import date_from_filename
from tessera.streaming.files import ProgressLog, file_name, report, run_to_end

# Columns of a delivered price file, all read as text (the file name is added as source_file).
PRICE_FILE_COLUMNS = ["sc_code", "sc_name", "sc_group", "open", "high", "low", "close", "no_trades", "net_turnov"]
PRICE_FILE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in PRICE_FILE_COLUMNS])
OUTPUT_COLUMNS = ["source_file"] + PRICE_FILE_COLUMNS + ["trade_date"]


def read_price_stream(spark: SparkSession, src: str, max_files: int | None = None, latest_first: bool = False,
                      max_file_age: str | None = None) -> DataFrame:
    reader = (spark.readStream.schema(PRICE_FILE_SCHEMA).option("header", "true")
              .option("pathGlobFilter", "*.CSV").option("latestFirst", str(latest_first).lower()))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if max_file_age:
        reader = reader.option("maxFileAge", max_file_age)
    s = reader.csv(src)
    name = file_name(F.col("_metadata.file_path"))
    return s.select(name.alias("source_file"), *PRICE_FILE_COLUMNS, date_from_filename(name).alias("trade_date"))


def read_price_files(spark: SparkSession, src: str) -> DataFrame:
    """Batch read of every price file under ``src`` as one table, each row tagged with its file and the
    trade date from the file's name (the same schema and rules as the stream)."""
    s = spark.read.schema(PRICE_FILE_SCHEMA).option("header", "true").option("pathGlobFilter", "*.CSV").csv(src)
    name = file_name(F.col("_metadata.file_path"))
    return s.select(name.alias("source_file"), *PRICE_FILE_COLUMNS, date_from_filename(name).alias("trade_date"))


def ingest(spark: SparkSession, src: str, dst: str, checkpoint: str, table: str | None = None,
           max_files: int | None = None) -> DataFrame:
    """Drain the files present into Parquet at ``dst`` and stop; returns the ingested table."""
    q = (read_price_stream(spark, src, max_files).writeStream.format("parquet").option("path", dst)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(q)
    if table:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{dst}'")
    return spark.read.parquet(dst)


def start_periodic(spark: SparkSession, src: str, dst: str, checkpoint: str, interval: str = "1 minute", files_per_batch: int = 1) -> StreamingQuery:
    """Start the ingest every ``interval`` with at most ``files_per_batch`` files; it runs until it is stopped and
    takes files that arrive meanwhile."""
    return (read_price_stream(spark, src, files_per_batch).writeStream.format("parquet").option("path", dst)
            .option("checkpointLocation", checkpoint).trigger(processingTime=interval).start())


def ingest_periodic(spark: SparkSession, src: str, dst: str, checkpoint: str, interval: str = "1 minute",
                    files_per_batch: int = 1, progress: list | None = None) -> DataFrame:
    """Run the ingest every ``interval`` taking at most ``files_per_batch`` files, reporting each completed
    batch through a query listener, until every file present has been taken."""
    listener = ProgressLog(sink=progress)
    spark.streams.addListener(listener)
    q = start_periodic(spark, src, dst, checkpoint, interval, files_per_batch)
    listener.query_id = str(q.id)
    try:
        q.processAllAvailable()
        report(q)
    finally:
        q.stop()
        spark.streams.removeListener(listener)
    return spark.read.parquet(dst)


def ingest_with_batch_ids(spark: SparkSession, stream: DataFrame, dst: str, checkpoint: str) -> DataFrame:
    """Append rows together with the id of the micro-batch that carried them.  Each batch owns the folder
    ``batch=<id>``, which a retry of that batch replaces, so the output is exactly-once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        out.write.mode("overwrite").parquet(f"{dst}/batch={batch_id}")

    q = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_to_end(q)
    return spark.read.option("basePath", dst).parquet(dst).drop("batch")


def ingest_latest_first(spark: SparkSession, src: str, dst: str, checkpoint: str) -> DataFrame:
    """Newest files first, one per batch: returns each file with its trade date, batch and row count."""
    rows = ingest_with_batch_ids(spark, read_price_stream(spark, src, 1, latest_first=True), dst, checkpoint)
    return rows.groupBy("source_file", "trade_date", "batch_id").agg(F.count(F.lit(1)).alias("n_rows"))


def ingest_skip_old(spark: SparkSession, src: str, dst: str, checkpoint: str, max_file_age: str) -> DataFrame:
    """Ingest, ignoring files older than ``max_file_age`` relative to the newest file already seen
    (the first batch takes every file present)."""
    rows = ingest_with_batch_ids(spark, read_price_stream(spark, src, max_file_age=max_file_age), dst, checkpoint)
    return rows.groupBy("source_file", "trade_date", "batch_id").agg(F.count(F.lit(1)).alias("n_rows"))


def main(argv: list[str] | None = None) -> None:
    from tessera.session import build_session

    ap = argparse.ArgumentParser(description="Ingest newly delivered price files into Parquet.")
    ap.add_argument("--src", required=True)
    ap.add_argument("--dst", required=True)
    ap.add_argument("--checkpoint", required=True)
    ap.add_argument("--table", default=None, help="register the output folder under this table name")
    ap.add_argument("--interval", default=None, help="keep running and look for new files this often, e.g. '1 minute'")
    ap.add_argument("--files-per-batch", type=int, default=1)
    args = ap.parse_args(argv)
    spark = build_session("price-ingest")
    if args.interval:
        start_periodic(spark, args.src, args.dst, args.checkpoint, args.interval, args.files_per_batch).awaitTermination()
        return
    out = ingest(spark, args.src, args.dst, args.checkpoint, args.table)
    print(f"{args.dst}: {out.count()} rows")


if __name__ == "__main__":
    main()

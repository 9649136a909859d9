"""Visits: a client's requests parted wherever it was silent for longer than a gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def group_visits(requests: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Visits of access-table rows: client address, first and last time, requests, bytes, first and last endpoint.

    Time is cut into slots as long as the gap.  Two requests in one slot can't be further apart than that, so a
    client's requests are first summed up by slot, in the tasks that read them; visits are then found among the slots.
    However busy a client is, it has at most one row for each slot.
    """
    at = F.struct("date_time", "log_file", "line_no")
    gap = F.lit(gap_seconds * 1_000_000)
    slots = requests.groupBy("ip_address", F.floor(F.unix_micros("date_time") / gap).alias("slot")).agg(
        F.min("date_time").alias("visit_start"), F.max("date_time").alias("visit_end"), F.count(F.lit(1)).alias("requests"),
        F.sum(F.coalesce("content_size", F.lit(0))).alias("bytes"),
        F.min_by("endpoint", at).alias("first_endpoint"), F.max_by("endpoint", at).alias("last_endpoint"))
    by_time = Window.partitionBy("ip_address").orderBy("slot")
    silence = F.unix_micros("visit_start") - F.unix_micros(F.lag("visit_end").over(by_time))
    return slots.withColumn("parted", F.coalesce((silence > gap).cast("int"), F.lit(0))) \
        .withColumn("visit", F.sum("parted").over(by_time)).groupBy("ip_address", "visit").agg(
            F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"), F.sum("requests").alias("requests"),
            F.sum("bytes").alias("bytes"), F.min_by("first_endpoint", "slot").alias("first_endpoint"),
            F.max_by("last_endpoint", "slot").alias("last_endpoint")).drop("visit")

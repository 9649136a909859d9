"""Type 2 slowly changing dimension: classify changes and merge a full snapshot into history.

History rows carry ``is_current``, ``is_deleted``, ``start_date`` and ``end_date``; the open version of a
key ends on 9999-12-31.  The snapshot is the complete source: keys missing from it are deletions.

The whole merge is one full outer join (snapshot keys against open history rows) followed by one
generator that emits one or two versions per joined row.  Closed history stays out of the join, so it
is neither shuffled nor gathered, and flows through unchanged.  A repeated snapshot key fails the job at run time via ``raise_error``
inside the aggregate that the join already needs, adding no extra shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN_END = dt.date(9999, 12, 31)
HISTORY_COLUMNS = ["id", "attr", "is_current", "is_deleted", "start_date", "end_date"]


def detect_changes(history: DataFrame, snapshot: DataFrame, as_of: dt.date | str = "2024-03-01") -> DataFrame:
    """One row per history row plus one per new snapshot key, labelled UPSERT, DELETE, INSERT or NOACTION.

    Rules, first match wins: UPSERT when matched and the attribute differs (null-safe) or the open row
    is deleted; DELETE when unmatched and current; INSERT when the snapshot key has no open row;
    otherwise NOACTION (closed history included).
    """
    snap = (
        snapshot.groupBy("src_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.first("src_attr").alias("src_attr"))
        .select("src_id",
                F.when(F.col("_n") > 1, F.raise_error(F.concat(F.lit("repeated snapshot key: "),
                                                               F.col("src_id").cast("string"))))
                .otherwise(F.col("src_attr")).alias("src_attr"),
                F.lit(True).alias("_in_snapshot"))
    )
    hist = history.select(*HISTORY_COLUMNS)
    is_open = F.coalesce((F.col("end_date") == F.lit(OPEN_END)) & F.col("id").isNotNull(), F.lit(False))
    closed = hist.where(~is_open).withColumns({c: F.lit(None).cast(snap.schema[c].dataType) for c in snap.columns})
    hist = hist.where(is_open)
    j = hist.join(snap, hist["id"] == snap["src_id"], "full_outer").unionByName(closed)
    matched = F.col("id").isNotNull() & F.col("_in_snapshot").isNotNull()
    action = (
        F.when(matched & (~F.col("attr").eqNullSafe(F.col("src_attr")) | F.col("is_deleted")), "UPSERT")
        .when(F.col("_in_snapshot").isNull() & F.col("is_current"), "DELETE")
        .when(F.col("id").isNull() & F.col("_in_snapshot").isNotNull(), "INSERT")
        .otherwise("NOACTION")
    )
    return j.select(
        F.coalesce("id", "src_id").alias("id"), "attr", "is_current", "is_deleted", "start_date", "end_date",
        "src_attr", action.alias("action"),
    )


def merge(history: DataFrame, snapshot: DataFrame, as_of: dt.date | str = "2024-03-01") -> DataFrame:
    """The new history table after applying ``snapshot`` as of ``as_of``.

    UPSERT closes the open row the day before ``as_of`` (keeping its deleted flag) and adds a current row;
    DELETE marks the open row deleted and not current, leaving it open; INSERT adds a current row.
    An UPSERT whose open row starts on or after ``as_of`` fails the job.
    """
    as_of_d = F.lit(as_of).cast("date")
    c = detect_changes(history, snapshot, as_of)
    act = F.col("action")

    def version(id_, attr, cur, deleted, start, end):
        return F.struct(id_.cast("bigint").alias("id"), attr.cast("string").alias("attr"),
                        cur.cast("boolean").alias("is_current"), deleted.cast("boolean").alias("is_deleted"),
                        start.cast("date").alias("start_date"), end.cast("date").alias("end_date"))

    unchanged = version(F.col("id"), F.col("attr"), F.col("is_current"), F.col("is_deleted"),
                        F.col("start_date"), F.col("end_date"))
    closed = version(F.col("id"), F.col("attr"), F.lit(False), F.col("is_deleted"), F.col("start_date"),
                     F.when(F.col("start_date") >= as_of_d,
                            F.raise_error(F.concat(F.lit("change dated on or before the open row start, id "),
                                                   F.col("id").cast("string"))))
                     .otherwise(F.date_sub(as_of_d, 1)))
    fresh = version(F.col("id"), F.col("src_attr"), F.lit(True), F.lit(False), as_of_d, F.lit(OPEN_END))
    deleted = version(F.col("id"), F.col("attr"), F.lit(False), F.lit(True), F.col("start_date"),
                      F.col("end_date"))
    versions = (
        F.when(act == "UPSERT", F.array(closed, fresh))
        .when(act == "DELETE", F.array(deleted))
        .when(act == "INSERT", F.array(fresh))
        .otherwise(F.array(unchanged))
    )
    return c.select(F.inline(versions))


def month_end_counts(history: DataFrame) -> DataFrame:
    """Different ids with each attribute value at every month end from the first start date to the last one.

    Versions marked deleted don't count, and an id whose versions overlap counts once.  Every version becomes the run of
    months that earlier versions of the same id and value leave uncovered; the runs' starts and ends are summed by
    month and added up in order, so no version is copied to its months.
    """
    def month(date: str) -> Column:
        return F.year(date) * 12 + F.month(date) - 1

    span = history.agg(F.max(month("start_date")).alias("last"))
    full = F.when(F.col("end_date") == F.last_day("end_date"), month("end_date")).otherwise(month("end_date") - 1)
    runs = history.where(~F.coalesce("is_deleted", F.lit(False))).join(F.broadcast(span)) \
        .select("id", "attr", month("start_date").alias("first"), F.least(full, "last").alias("until")).where("first <= until")
    earlier = Window.partitionBy("id", "attr").orderBy("first", "until").rowsBetween(Window.unboundedPreceding, -1)
    new = runs.withColumn("first", F.greatest("first", F.max("until").over(earlier) + 1)).where("first <= until")
    steps = new.select("attr", F.inline(F.array(F.struct(F.col("first").alias("month"), F.lit(1).alias("step")),
                                                F.struct((F.col("until") + 1).alias("month"), F.lit(-1).alias("step"))))) \
        .groupBy("attr", "month").agg(F.sum("step").alias("step"))
    by_month = Window.partitionBy("attr").orderBy("month")
    return steps.select("attr", "month", F.sum("step").over(by_month).alias("n_ids"), F.lead("month").over(by_month).alias("next")) \
        .where("n_ids > 0").select("attr", "n_ids", F.explode(F.sequence("month", F.col("next") - 1)).alias("month")) \
        .select(F.last_day(F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))).alias("month_end"), "attr", "n_ids")

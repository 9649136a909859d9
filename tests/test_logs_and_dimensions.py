from __future__ import annotations

import datetime as dt

import pytest
from tessera.operators import scd2


def _hist(spark, rows):
    return spark.createDataFrame(rows, "id long, attr string, is_current boolean, is_deleted boolean, "
                                       "start_date date, end_date date")


def test_scd2_small_cases(spark):
    d = dt.date
    open_ = d(9999, 12, 31)
    hist = _hist(spark, [
        (1, "a", True, False, d(2024, 1, 1), open_),      # unchanged
        (2, "a", True, False, d(2024, 1, 1), open_),      # changed
        (3, None, True, False, d(2024, 1, 1), open_),     # null to value
        (4, "a", True, False, d(2024, 1, 1), open_),      # deleted in source
        (5, "x", False, False, d(2023, 1, 1), d(2023, 12, 31)),  # closed history
        (5, "a", True, False, d(2024, 1, 1), open_),
        (6, "a", False, True, d(2024, 1, 1), open_),      # deleted key returns
    ])
    snap = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b"), (5, "a"), (6, "a"), (7, "a")],
                                 "src_id long, src_attr string")
    acts = {(r.id, str(r.start_date)): r.action for r in scd2.detect_changes(hist, snap).collect()}
    assert acts == {(1, "2024-01-01"): "NOACTION", (2, "2024-01-01"): "UPSERT", (3, "2024-01-01"): "UPSERT",
                    (4, "2024-01-01"): "DELETE", (5, "2023-01-01"): "NOACTION", (5, "2024-01-01"): "NOACTION",
                    (6, "2024-01-01"): "UPSERT", (7, "None"): "INSERT"}
    merged = scd2.merge(hist, snap, "2024-03-01")
    rows = {(r.id, str(r.start_date)): r for r in merged.collect()}
    assert rows[(2, "2024-01-01")].end_date == d(2024, 2, 29) and not rows[(2, "2024-01-01")].is_current
    assert rows[(2, "2024-03-01")].attr == "b" and rows[(2, "2024-03-01")].is_current
    assert rows[(4, "2024-01-01")].is_deleted and rows[(4, "2024-01-01")].end_date == open_
    assert rows[(6, "2024-01-01")].is_deleted and rows[(6, "2024-03-01")].is_current
    assert rows[(7, "2024-03-01")].is_current
    # each id has exactly one open row, and merging again changes nothing
    opens = merged.where(merged.end_date == open_).groupBy("id").count()
    assert opens.where("count <> 1").count() == 0
    again = scd2.merge(merged, snap, "2024-03-01")
    key = lambda r: tuple(str(x) for x in r)
    assert sorted(again.collect(), key=key) == sorted(merged.collect(), key=key)


def test_scd2_rejects_repeated_snapshot_key(spark):
    d = dt.date
    hist = _hist(spark, [(1, "a", True, False, d(2024, 1, 1), d(9999, 12, 31))])
    snap = spark.createDataFrame([(1, "a"), (1, "b")], "src_id long, src_attr string")
    with pytest.raises(Exception, match="repeated snapshot key"):
        scd2.merge(hist, snap).collect()

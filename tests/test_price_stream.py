"""The periodic price ingest keeps running and takes files that arrive meanwhile."""

from __future__ import annotations

import os

from tessera.session import work_dir
from tessera.streaming import prices

HEADER = "SC_CODE,SC_NAME,SC_GROUP,OPEN,HIGH,LOW,CLOSE,NO_TRADES,NET_TURNOV\n"


def deliver(folder: str, name: str, rows: int) -> None:
    # made-up prices
    with open(os.path.join(folder, name), "w") as f:
        f.write(HEADER + "".join(f"{500000 + k},NAME {k},A,1.00,2.00,1.00,1.50,3,4\n" for k in range(rows)))


def test_files_that_arrive_later_are_taken_without_a_restart(spark):
    root = work_dir(spark, "periodic")
    src = os.path.join(root, "in")
    os.makedirs(src)
    deliver(src, "EQ040121.CSV", 3)
    query = prices.start_periodic(spark, src, f"{root}/out", f"{root}/state", "1 second")
    try:
        query.processAllAvailable()
        assert spark.read.parquet(f"{root}/out").count() == 3
        deliver(src, "EQ050121.CSV", 4)
        query.processAllAvailable()
        assert query.isActive and spark.read.parquet(f"{root}/out").count() == 7
    finally:
        query.stop()


def test_newest_files_come_first_and_stale_ones_are_skipped(spark):
    root = work_dir(spark, "order")
    src = os.path.join(root, "in")
    os.makedirs(src)
    names = [f"EQ{day:02}0121.CSV" for day in (6, 4, 8, 5)]  # in order of arrival, an hour apart
    for hour, name in enumerate(names):
        deliver(src, name, 2)
        os.utime(os.path.join(src, name), (1_700_000_000 + 3600 * hour,) * 2)
    newest = prices.ingest_latest_first(spark, src, f"{root}/newest", f"{root}/newest-state").collect()
    batch = {r["source_file"]: r["batch_id"] for r in newest}
    assert sorted(batch, key=batch.get) == names[::-1]
    stale = [f"{root}/stale", f"{root}/stale-state", "2h"]
    assert prices.ingest_skip_old(spark, src, *stale).count() == 4
    for name, age in (("EQ110121.CSV", 5), ("EQ120121.CSV", 1)):  # hours before the newest file taken
        deliver(src, name, 2)
        os.utime(os.path.join(src, name), (1_700_000_000 + 3600 * (3 - age),) * 2)
    after = {r["source_file"] for r in prices.ingest_skip_old(spark, src, *stale).collect()}
    assert after == {*names, "EQ120121.CSV"}

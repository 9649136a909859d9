"""Jobs over ordered rows: visits, traffic, month-end counts, price changes and open actions."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from tessera.operators.scd2 import month_end_counts
from tessera.operators.visits import group_visits
from tessera.plans import  prices
START = dt.datetime(2024, 3, 1)


def _requests(spark, rows):
    return spark.createDataFrame(rows, "ip_address string, date_time timestamp, log_file string, line_no long, endpoint string, content_size long")


def test_visit_ends_after_more_than_the_gap(spark):
    # made-up requests: silences of exactly half an hour, and of a second more, across midnight
    times = [START - dt.timedelta(minutes=40), START - dt.timedelta(minutes=10), START + dt.timedelta(minutes=20), START + dt.timedelta(minutes=50, seconds=1)]
    rows = [("a", t, "f", i, f"/{i}", None if i else 5) for i, t in enumerate(times)]
    got = sorted((r.visit_start, r.requests, r.bytes, r.first_endpoint, r.last_endpoint) for r in group_visits(_requests(spark, rows)).collect())
    assert got == [(times[0], 3, 5, "/0", "/2"), (times[3], 1, 0, "/3", "/3")]


def test_one_client_with_half_of_all_requests(spark):
    """Visits of made-up requests equal those of a walk over each client's requests."""
    rng = random.Random(1)
    rows = [("busy" if i % 2 else f"c{rng.randrange(40)}", START + dt.timedelta(seconds=rng.randrange(600_000)), f"f{rng.randrange(3)}", i, f"/{i}", i) for i in range(4000)]
    want, last = [], {}
    for ip, t, _, _, end, size in sorted(rows, key=lambda r: (r[0], r[1], r[2], r[3])):
        if ip in last and t - last[ip][2] <= dt.timedelta(minutes=30):
            v = last[ip]
            v[2:] = [t, v[3] + 1, v[4] + size, v[5], end]
        else:
            last[ip] = v = [ip, t, t, 1, size, end, end]
            want.append(v)
    got = group_visits(_requests(spark, rows))
    assert sorted(map(list, got.collect())) == sorted(want)
    # What is shuffled is one row for each client and slot of each task, not one for each request.
    assert "partial_min" in got._jdf.queryExecution().executedPlan().toString()


def test_overlapping_versions_count_once(spark):
    rng = random.Random(2)
    day = lambda n: dt.date(2021, 1, 1) + dt.timedelta(days=n)
    rows = []
    for _ in range(400):
        start = rng.randrange(700)
        rows.append((rng.randrange(25), rng.choice(["a", "b", None]), rng.random() < 0.1, day(start), rng.choice([day(start + rng.randrange(-5, 200)), dt.date(9999, 12, 31)])))
    last, ends = max(r[3] for r in rows), []
    month = min(r[3] for r in rows).replace(day=1)
    while month <= last:
        following = (month + dt.timedelta(days=32)).replace(day=1)
        ends.append(following - dt.timedelta(days=1))
        month = following
    want = {}
    for end in ends:
        for attr in ("a", "b", None):
            if n := len({i for i, a, deleted, first, until in rows if a == attr and not deleted and first <= end <= until}):
                want[end, attr] = n
    df = spark.createDataFrame(rows, "id long, attr string, is_deleted boolean, start_date date, end_date date")
    assert {(r.month_end, r.attr): r.n_ids for r in month_end_counts(df).collect()} == want
    assert month_end_counts(df.limit(0)).collect() == []


def test_price_changes_pass_over_missing_days(spark):
    # made-up closes: a gap, a close of 0 and two closes on one day
    rows = [("1", dt.date(2021, 1, d), c) for d, c in [(1, 10.0), (4, 12.0), (5, 0.0), (6, 3.0), (6, 2.0)]]
    got = prices.daily_changes(spark.createDataFrame(rows, "sc_code string, trade_date date, close_value double"), 2).orderBy("trade_date").collect()
    assert [(r.close, r.prev_close, r.change_pct, r.avg_2) for r in got] == [(10.0, None, None, 10.0), (12.0, 10.0, 20.0, 11.0), (0.0, 12.0, -100.0, 6.0), (3.0, 0.0, None, 1.5)]

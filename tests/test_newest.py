"""Feeds of the newest scans read only the end of the log.

All scans here are made up for the tests.
"""

from __future__ import annotations

from datetime import timedelta

import pytest
from builders import NOW, raw_log, scan
from pyspark.sql import functions as F

from scanlens.operators.common import newest_tail
from scanlens.operators.listings import activity_feed, incident_timeline
from scanlens.sources.scan_log import load_scans, read_scan_log


@pytest.mark.parametrize("copies", [1, 60])
def test_the_cut_off_reaches_the_files(spark, scratch, copies):
    rows = [scan(i, NOW - timedelta(minutes=i // 3), flagged=i % 10 == 0) for i in range(2000)]
    rows += [rows[i] | {"loaded_at": NOW + timedelta(hours=k)} for i in range(0, 60, 10) for k in range(copies)]
    raw_log(spark, rows).write.parquet(f"{scratch}/log")
    scans, raw = load_scans(spark, f"{scratch}/log"), read_scan_log(spark, f"{scratch}/log")
    for feed, n, wanted in ((activity_feed, 25, None), (incident_timeline, 12, F.col("flagged"))):
        tail = newest_tail(scans, raw, n, wanted)
        assert feed(tail, n).collect() == feed(scans, n).collect()
        plan = feed(tail, n)._jdf.queryExecution().executedPlan().toString()
        assert "GreaterThanOrEqual(usage_time" in plan
        assert tail.count() < 1500


def test_a_verdict_that_an_earlier_delivery_took_back(spark, scratch):
    """Flagged only in a later delivery, such scans don't count; the tail widens."""
    rows = [scan(i, NOW - timedelta(minutes=i), flagged=i >= 300) for i in range(600)]
    rows += [rows[i] | {"loaded_at": NOW + timedelta(hours=9), "flagged": True} for i in range(300)]
    raw_log(spark, rows).write.parquet(f"{scratch}/log")
    scans = load_scans(spark, f"{scratch}/log")
    tail = newest_tail(scans, read_scan_log(spark, f"{scratch}/log"), 12, F.col("flagged"))
    assert incident_timeline(tail).collect() == incident_timeline(scans).collect()


def test_short_logs_are_read_whole(spark, scratch):
    raw_log(spark, [scan(i, NOW) for i in range(3)]).write.parquet(f"{scratch}/log")
    scans = load_scans(spark, f"{scratch}/log")
    assert newest_tail(scans, read_scan_log(spark, f"{scratch}/log"), 25).count() == 3

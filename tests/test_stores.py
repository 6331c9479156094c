"""Record stores: reruns add nothing, and snapshots replace only their period."""

from __future__ import annotations

import os
from datetime import date, timedelta

from builders import NOW, scan, scans_of
from pyspark.sql import functions as F

from scanlens.operators.compliance import weekly_snapshots
from scanlens.operators.incidents import as_store_rows, open_incidents
from scanlens.schema import INCIDENTS
from scanlens.sources.stores import append_incidents, read_snapshot_store, snapshot_store_rows, write_snapshots


def test_open_incidents_rerun_appends_nothing(spark, scratch):
    rows = [scan(i, NOW - timedelta(hours=i), flagged=i % 2 == 0, role="SYSADMIN" if i == 0 else "ANALYST_ROLE")
            for i in range(10)]
    scans = scans_of(spark, rows)
    store = os.path.join(scratch, "incidents")
    spark.createDataFrame([], INCIDENTS).write.parquet(store)
    first = open_incidents(scans, spark.read.parquet(store))
    first.write.parquet(os.path.join(scratch, "batch1"))
    batch1 = spark.read.parquet(os.path.join(scratch, "batch1"))
    assert batch1.count() == 5
    assert batch1.where(F.col("scan_id") == "S000000").first().severity == "P1"
    append_incidents(batch1, store)
    assert open_incidents(scans, spark.read.parquet(store)).count() == 0
    assert spark.read.parquet(store).select("incident_id").distinct().count() == 5
    assert set(as_store_rows(batch1).columns) == set(f.name for f in INCIDENTS.fields)


def test_snapshots_replace_their_own_period(spark, scratch):
    rows = [scan(i, NOW - timedelta(days=i), user=f"U{i % 3}", flagged=i % 4 == 0) for i in range(20)]
    weeks = weekly_snapshots(scans_of(spark, rows))
    store = os.path.join(scratch, "snapshots")
    write_snapshots(snapshot_store_rows(weeks), store)
    first = read_snapshot_store(spark, store).collect()
    n = len(first)
    assert n == weeks.count() and n >= 3
    assert all(r.period_end.weekday() == 0 for r in first)
    before = {r.period_end: r.total_scans for r in first}
    # A rerun with one week changed replaces that week and keeps the others.
    target = max(before)
    changed = snapshot_store_rows(weeks).withColumn(
        "total_scans", F.when(F.col("period_end") == F.lit(target), F.lit(999)).otherwise(F.col("total_scans"))
    ).where(F.col("period_end") == F.lit(target))
    write_snapshots(changed, store)
    after = {r.period_end: r.total_scans for r in read_snapshot_store(spark, store).collect()}
    assert after[target] == 999
    assert {k: v for k, v in after.items() if k != target} == {k: v for k, v in before.items() if k != target}
    assert isinstance(target, date)

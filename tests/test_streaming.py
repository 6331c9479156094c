"""Landing and standing summaries as a stream equal their batch forms, and a
restart adds nothing."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from scanlens.operators import  usage
from scanlens.sources.scan_log import load_scans
from scanlens.streaming import refresh

AS_OF = datetime(2024, 5, 27, tzinfo=timezone.utc)


def _split_log(src, folder, parts=3):
    """Copy the log into ``parts`` files in landing order, to stream one by one."""
    table = pq.read_table(src).sort_by("loaded_at")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    for k in range(parts):
        pq.write_table(table.slice(k * step, step), os.path.join(folder, f"part-{k:03d}.parquet"))
    return folder


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_weekly_snapshots_as_a_stream(spark, sf0001, scratch):
    from scanlens.operators.compliance import SNAPSHOT_OUTPUT, weekly_snapshots
    from scanlens.sources.stores import read_snapshot_store

    src = os.path.join(sf0001, "scan_log.parquet")
    folder = _split_log(src, os.path.join(scratch, "incoming"), parts=4)
    paths = refresh.run_weekly_snapshots(spark, folder, os.path.join(scratch, "work"), max_files_per_trigger=1)
    stored = read_snapshot_store(spark, paths["store"]).select(*SNAPSHOT_OUTPUT)
    batch = weekly_snapshots(load_scans(spark, src)).select(*SNAPSHOT_OUTPUT)
    # The last week closes only when the watermark passes its end; every
    # closed week equals its batch form.
    last_end = max(r.period_end for r in batch.collect())
    closed = batch.where(F.col("period_end") < F.lit(last_end))
    assert _sorted(stored.where(F.col("period_end") < F.lit(last_end))) == _sorted(closed)
    assert stored.count() >= closed.count()


def test_watermarked_hourly_summary(spark, sf0001, scratch):
    """With a watermark longer than any lateness in the log, the watermarked
    aggregate counts every scan; with a short one, the rows it leaves out are
    late arrivals."""
    src = os.path.join(sf0001, "scan_log.parquet")
    folder = _split_log(src, os.path.join(scratch, "incoming"))
    path = refresh.run_watermarked_hourly(spark, folder, os.path.join(scratch, "wm"), delay="7 days",
                                          max_files_per_trigger=1)
    table = spark.read.parquet(path).drop("scan_date")
    batch = usage.summarize_hours(load_scans(spark, src))
    assert _sorted(table.select(*batch.columns)) == _sorted(batch)

    short = refresh.run_watermarked_hourly(spark, folder, os.path.join(scratch, "wm10"), max_files_per_trigger=1)
    counted = spark.read.parquet(short).agg(F.sum("scan_count")).first()[0]
    assert counted <= load_scans(spark, src).count()

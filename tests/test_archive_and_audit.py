"""CSV archives of awkward scans, damaged archives, audited snapshots and exact quantiles.

All scans, snapshots and incidents here are made up for the tests.
"""

from __future__ import annotations

import glob
import random
import statistics
from datetime import date, datetime, timedelta

import pytest
from builders import NOW, raw_log, scan, scans_of
from pyspark.sql import functions as F

from scanlens.operators.compliance import snapshot_audit, weekly_snapshots
from scanlens.operators.response import exact_quantiles, incident_response_times
from scanlens.schema import COMPLIANCE_SNAPSHOTS, INCIDENT_UPDATES, INCIDENTS
from scanlens.sources.stores import snapshot_store_rows

TEXTS = [None, "", "  padded  ", "\\N", "\\", "\\\\N\\n", "a,b;\"c\"", "\"", "line\nfeed\r\nand return\r", "nul \0 and \\0", "\\\0\\\\0", "ÄÖ 漢字 😀", "'", "\t", " "]


def _rows(df):
    return sorted((repr(row) for row in df.collect()))


def _snapshot(number, end, made, **more):
    return {"snapshot_id": number, "snapshot_date": made, "period_end": end, "period_start": end - timedelta(days=7)} | more


def test_each_finding_of_the_audit(spark):
    monday = datetime(2024, 2, 5, 6)
    rows = [scan(i, NOW.replace(tzinfo=None) - timedelta(days=i / 2), user=f"U{i % 3}", flagged=i % 4 == 0) for i in range(70)]
    rows.append(scan(900, monday + timedelta(days=20)))  # its week has not ended
    raw, scans = raw_log(spark, rows), scans_of(spark, rows)
    weeks = {row.period_end: row.asDict() for row in snapshot_store_rows(weekly_snapshots(scans)).collect()}
    last, before, third = (date(2024, 2, 5) - timedelta(days=7 * k) for k in range(3))
    stored = [
        weeks[last] | {"snapshot_id": 1},
        _snapshot(2, before, monday, **{c: weeks[before][c] for c in ("audit_hash", "credit_consumption", "total_flags", "privileged_flags", "off_hours_flags")}, total_scans=1, unique_users=None),
        weeks[before] | {"snapshot_id": 3, "snapshot_date": monday - timedelta(days=1)},
        weeks[min(weeks)] | {"snapshot_id": 4},
        weeks[last] | {"snapshot_id": 5, "period_end": date(2024, 2, 1)},  # a Thursday
    ]
    table = spark.createDataFrame([tuple(row.get(name) for name in COMPLIANCE_SNAPSHOTS.names) for row in stored], COMPLIANCE_SNAPSHOTS)
    found = {(row.period_end, row.snapshot_id): row for row in snapshot_audit(scans, raw, table).collect()}
    findings = {number: row.finding for (_, number), row in found.items() if number}
    assert findings == {1: "confirmed", 2: "differs", 3: "superseded", 4: "not covered", 5: "differs"}
    assert found[before, 2].differing == ["total_scans", "unique_users"] and found[last, 1].differing == []
    assert found[third, None].finding == "missing" and found[third, None].log_scans == weeks[third]["total_scans"]
    assert {end for end, number in found if number is None} == set(weeks) - {last, before, min(weeks), max(weeks)}
    assert found[date(2024, 2, 1), 5].log_scans == sum(datetime(2024, 1, 25, 6) <= row["usage_time"].replace(tzinfo=None) < datetime(2024, 2, 1, 6) for row in rows)


def test_quantiles_equal_sorting_each_group(spark):
    dice = random.Random(3)
    values = {key: [dice.choice([0, 0, 0, dice.randrange(10**6)]) for _ in range(size)] for key, size in ((None, 1), ("a", 2), ("b", 101), ("c", 640))}
    rows = [(key, value) for key, own in values.items() for value in [*own, None]]
    found = exact_quantiles(spark.createDataFrame(rows, "key string, value bigint"), ["key"], "value", {"median": 0.5, "p90": 0.9, "top": 1.0}, 1000)
    found = {row.key: row for row in found.collect()}
    for key, own in values.items():
        assert found[key].median == statistics.median(own) and found[key].top == max(own)
        assert found[key].p90 == pytest.approx(own[0] if len(own) == 1 else statistics.quantiles(own, n=10, method="inclusive")[-1])


def test_response_times(spark):
    start = datetime(2024, 3, 31, 23)
    incidents = [("A", start, "P1", None), ("B", start, "P1", start + timedelta(hours=9)), ("C", start, None, start - timedelta(hours=1)), ("D", start + timedelta(hours=2), "P1", None)]
    changes = [("A", 1, "OPEN"), ("A", 2, "investigating"), ("A", 4, " Closed"), ("A", 5, None), ("B", 3, "INVESTIGATING"), ("B", 6, "RESOLVED"), ("B", 7, "OPEN"), ("X", 1, "CLOSED")]
    table = lambda rows, shape: spark.createDataFrame([tuple(row.get(name) for name in shape.names) for row in rows], shape)
    stored = table([{"incident_id": i, "created_at": at, "severity": p, "resolved_at": end, "status": "OPEN"} for i, at, p, end in incidents], INCIDENTS)
    updates = table([{"update_id": k, "incident_id": i, "updated_at": start + timedelta(hours=h), "status": s} for k, (i, h, s) in enumerate(changes)], INCIDENT_UPDATES)
    found = [tuple(row) for row in incident_response_times(stored, updates.union(updates)).collect()]
    march, april = date(2024, 3, 1), date(2024, 4, 1)
    assert found == [(march, "P1", 2, 2, 2, 2.5, 5.0, 5.8, 1), (march, None, 1, 1, 1, 0.0, 0.0, 0.0, 0), (april, "P1", 1, 0, 0, None, None, None, 0)]
    assert incident_response_times(stored.limit(0), updates).count() == 0 == incident_response_times(stored, updates.limit(0)).where(F.col("reopened") > 0).count()

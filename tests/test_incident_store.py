"""The maintained incident store over several cycles, and tables with versions.

All incidents and updates here are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from builders import NOW, scan, scans_of

from scanlens.operators.incidents import settle_incidents
from scanlens.schema import INCIDENT_UPDATES, INCIDENTS
from scanlens.sources.stores import maintain_incidents
from scanlens.sources.versions import FOLDERS, read_version, write_version

T = [datetime(2024, 3, 1) + timedelta(days=i) for i in range(9)]


def _table(spark, rows, schema):
    return spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in rows], schema)


def _incident(name, status="OPEN", resolved_at=None, **more):
    return {"incident_id": name, "created_at": T[0], "status": status, "owner": "SOC_TEAM", "description": "d", "audit_hash": "h", "resolved_at": resolved_at} | more


def _updates(spark, name, changes):
    rows = [{"update_id": k, "incident_id": name, "updated_at": T[day], "status": status} for k, (day, status) in enumerate(changes)]
    return _table(spark, rows + rows[:1], INCIDENT_UPDATES)


@pytest.mark.parametrize(
    ("status", "stored", "changes", "final", "resolved_at"),
    [
        ("OPEN", None, [], "OPEN", None),
        ("OPEN", T[8], [], "OPEN", None),
        ("RESOLVED", T[1], [], "RESOLVED", T[1]),
        ("OPEN", None, [(2, "RESOLVED"), (3, "closed ")], "CLOSED", T[2]),
        (" resolved", T[1], [(2, "CLOSED"), (3, None)], "CLOSED", T[1]),
        ("RESOLVED", T[1], [(2, "OPEN"), (4, "RESOLVED"), (5, "CLOSED")], "CLOSED", T[4]),
        ("RESOLVED", T[1], [(2, "RESOLVED"), (4, "INVESTIGATING")], "INVESTIGATING", None),
        ("OPEN", None, [(4, "RESOLVED"), (4, "OPEN"), (4, "CLOSED")], "CLOSED", T[4]),
        ("CLOSED", None, [(3, "RESOLVED")], "RESOLVED", None),
    ],
)
def test_when_an_incident_was_resolved(spark, status, stored, changes, final, resolved_at):
    incidents, updates = _table(spark, [_incident("A", status, stored)], INCIDENTS), _updates(spark, "A", changes)
    for _ in range(2):
        incidents = settle_incidents(incidents, updates)
        row = incidents.first()
        assert (row.status, row.resolved_at, row.description) == (final, resolved_at, "d")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_cycles_see_each_others_rows(spark, scratch):
    scans = scans_of(spark, [scan(i, NOW, flagged=i % 2 == 0) for i in range(6)])
    initial = _table(spark, [_incident("A", scan_id="S000000"), _incident("B")], INCIDENTS)
    updates = _updates(spark, "B", [(2, "RESOLVED")]).union(_updates(spark, "nobody", [(1, "CLOSED")]))
    first = maintain_incidents(scans, updates, scratch, initial)
    assert first.columns == INCIDENTS.names
    assert {row.scan_id for row in first.collect()} == {"S000000", None, "S000002", "S000004"}
    assert {row.incident_id for row in spark.read.parquet(f"{scratch}/unknown_updates").collect()} == {"nobody"}
    before = _rows(first)
    assert _rows(maintain_incidents(scans, updates, scratch, initial)) == before

    opened = next(row.incident_id for row in first.collect() if row.scan_id == "S000002")
    later = maintain_incidents(scans, _updates(spark, opened, [(5, "INVESTIGATING")]), scratch, initial)
    assert {row.incident_id: row.status for row in later.collect()}[opened] == "INVESTIGATING"
    assert {row.incident_id: row.status for row in later.collect()}["B"] == "RESOLVED"


def test_a_version_is_read_while_the_next_is_written(spark, scratch):
    folder = f"{scratch}/table"
    assert read_version(spark, folder) is None
    write_version(spark.range(3), folder)
    for size in range(4, 4 + 2 * FOLDERS):
        reader = read_version(spark, folder)
        write_version(reader.union(spark.range(1)), folder)
        assert reader.count() == size - 1 and read_version(spark, folder).count() == size


def test_a_write_that_fails_leaves_the_table(spark, scratch):
    write_version(spark.range(3), scratch)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO|made up"):
        write_version(spark.range(5).selectExpr("if(id = 4, raise_error('made up'), id) AS id"), scratch)
    assert read_version(spark, scratch).count() == 3
    write_version(spark.range(7), scratch)
    assert read_version(spark, scratch).count() == 7

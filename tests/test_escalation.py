"""Moves to privileged roles, bills by team, and gaps in scanning.  All rows are made up."""

from datetime import timedelta

from builders import NOW, scan, scans_of
from scanlens.operators.coverage import scan_coverage
from scanlens.operators.escalation import privilege_escalations


def minutes(n):
    return NOW + timedelta(minutes=n)


def test_runs_go_on_over_midnight_and_among_privileged_roles(spark):
    rows = [
        scan(1, minutes(0), role="ANALYST_ROLE", flagged=True),
        scan(2, minutes(59), role="ANALYST_ROLE", flagged=True),
        scan(3, minutes(60), role="SYSADMIN", flagged=True),
        scan(4, minutes(60 * 15), role=None, flagged=True),
        scan(5, minutes(60 * 30), role="ACCOUNTADMIN", flagged=True),
        scan(6, minutes(60 * 60), role="ANALYST_ROLE"),
        scan(7, minutes(60 * 90), role="SYSADMIN"),
        # Starts privileged, so nothing was gained until the second run.
        scan(8, minutes(0), role="SYSADMIN", user="B"),
        scan(9, minutes(1), role="ANALYST_ROLE", user="B", flagged=True),
        scan(10, minutes(1), role="SYSADMIN", user="B"),
    ]
    got = {r.scan_id: r for r in privilege_escalations(scans_of(spark, rows)).collect()}
    assert set(got) == {"S000003", "S000007", "S000010"}
    first = got["S000003"]
    assert (first.from_role, first.to_role, first.scans, first.flags, first.flags_before) == ("ANALYST_ROLE", "SYSADMIN", 2, 2, 2)
    assert (first.ended_at - first.started_at) == timedelta(hours=29)
    assert (got["S000007"].flags_before, got["S000010"].flags_before) == (0, 0)


def test_days_without_scans_are_reported_as_silent(spark):
    rows = [scan(1, NOW, parent="REQ-000002"), scan(2, NOW - timedelta(days=40)), scan(3, NOW, flagged=None, parent="GONE"), scan(4, NOW, parent="GONE")]
    got = scan_coverage(scans_of(spark, rows), NOW.replace(hour=0) + timedelta(days=1), 3).orderBy("report_date").collect()
    assert [(r.scans, r.silent_hours, r.no_verdict, r.callers, r.unscanned_callers) for r in got] == [(0, 24, 0, 0, 0)] * 2 + [(3, 23, 1, 2, 1)]

"""Alert rules against a brute-force evaluation of every tick, and plan checks:
filters reach the Parquet scan and no Python runs in the plans."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

from builders import scan, scans_of

from scanlens.operators import alerts
from scanlens.plans import jobs

T0 = datetime(2024, 3, 2, 18, 0, tzinfo=timezone.utc)  # a Saturday evening


def _rows():
    # Made-up bursts: a privileged flag, off-hours flags, a mass injection and a
    # velocity spike for one user after a quiet week.
    rows, i = [], 0
    for d in range(7):
        for h in (9, 13):
            rows.append(scan(i, T0 - timedelta(days=7 - d, hours=18 - h), user="U1", credits=0.01)); i += 1
    for k in range(12):
        rows.append(scan(i, T0 + timedelta(minutes=2 + k // 3), user="U1", flagged=True, credits=0.1)); i += 1
    rows.append(scan(i, T0 + timedelta(minutes=33), user="U2", flagged=True, role="SYSADMIN")); i += 1
    rows.append(scan(i, T0 + timedelta(hours=3, minutes=7), user="U3", flagged=True)); i += 1
    return rows


def _brute(rows):
    """Every rule at every tick from one day before to one day after the data."""
    fired = set()
    times = [r["usage_time"] for r in rows]
    start = min(times).replace(hour=0, minute=0, second=0, microsecond=0)
    end = max(times) + timedelta(days=1)

    def within(lo, hi):
        return [r for r in rows if lo <= r["usage_time"] < hi]

    t = start
    while t <= end:
        m = t.minute
        if m % 5 == 0:
            w = within(t - timedelta(hours=1), t)
            f = sum(1 for r in w if r["flagged"])
            if w and 100.0 * f / len(w) >= 15:
                fired.add(("circuit_breaker", t))
            w = within(t - timedelta(minutes=10), t)
            if any(r["flagged"] and r["metadata"]["role_name"] in ("ACCOUNTADMIN", "SYSADMIN", "SECURITYADMIN")
                   for r in w):
                fired.add(("privileged_flag", t))
        if m % 15 == 0:
            w = within(t - timedelta(minutes=20), t)
            if any(r["flagged"] and (r["usage_time"].hour < 8 or r["usage_time"].hour >= 20) for r in w):
                fired.add(("off_hours", t))
        w = within(t - timedelta(minutes=5), t)
        if sum(1 for r in w if r["flagged"]) >= 10:
            fired.add(("mass_injection", t))
        if m == 0:
            day0 = t.replace(hour=0) if t.hour else t - timedelta(days=1)
            if sum(float(r["credits"]) for r in within(day0, t)) >= 1.0:
                fired.add(("daily_budget", t))
        if m % 10 == 0:
            users = {r["user_name"] for r in rows}
            for u in users:
                c = len([r for r in within(t - timedelta(hours=1), t) if r["user_name"] == u])
                week = [r for r in within(t - timedelta(days=7), t) if r["user_name"] == u]
                hours = {r["usage_time"].replace(minute=0, second=0, microsecond=0) for r in week}
                if c >= 10 and c * len(hours) >= 3 * len(week):
                    fired.add(("velocity", t))
        t += timedelta(minutes=1)
    return fired


def test_alert_rules_match_brute_force(spark):
    rows = _rows()
    s = scans_of(spark, rows)
    got = alerts.all_firings(alerts.minute_counters(s), alerts.user_bucket_counts(s)).collect()
    got = {(r.rule, r.tick.replace(tzinfo=timezone.utc)) for r in got}
    expected = _brute(rows)
    assert {r for r, _ in expected} == {"circuit_breaker", "privileged_flag", "off_hours", "mass_injection",
                                       "daily_budget", "velocity"}
    assert got == expected


def test_period_filters_are_pushed_and_no_python_runs(spark, sf001):
    for name in ("usage_by_source", "daily_compliance", "user_risk_scores", "velocity_spikes"):
        plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "PushedFilters: [IsNotNull(usage_time), GreaterThanOrEqual(usage_time" in plan, name
        assert "Python" not in plan and "ArrowEval" not in plan, name
    plan = jobs.usage_by_source(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "tool_results" not in plan.split("ReadSchema:")[1].split("\n")[0]

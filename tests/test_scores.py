"""Exact risk, velocity, drift and incident figures on fixed-clock logs.

Expected values are worked out by hand from the scoring formulas."""

from __future__ import annotations

import hashlib
from datetime import timedelta

from builders import NOW, attack_rows, clean_rows, drift_rows, scan, scans_of

from scanlens.operators import behavior, compliance, drift, incidents, risk, threats, usage


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_clean_log_scores_low(spark):
    s = scans_of(spark, clean_rows())
    assert abs(one(usage.headline_kpis(s)).total_credits - 0.1275) < 1e-12
    r = one(risk.executive_risk(s, 3))
    assert (r.score, r.level) == (0.2, "LOW")
    recs = risk.recommendations(risk.executive_risk(s, 3), drift.midpoint_drift(s)).collect()
    assert [(x.rule, x.priority) for x in recs] == [("no_action", "INFO")]


def test_attack_log_components(spark):
    s = scans_of(spark, attack_rows())
    r = one(risk.executive_risk(s, 3))
    assert (r.injection, r.privileged, r.velocity, r.off_hours, r.cost, r.compliance, r.nested) == (
        100.0, 100.0, 0.0, 100.0, 22.1, 100.0, 100.0,
    )
    assert (r.score, r.level) == (77.2, "CRITICAL")
    m = {x.ttp_id: x for x in threats.technique_matrix(s).collect()}
    assert [m[t]["count"] for t in ("AML.T0051", "AML.T0051.001", "AML.T0054", "AML.T0051.002")] == [25] * 4
    assert m["AML.T0024"]["count"] is None and m["AML.T0024"].detected is False
    cov = one(threats.technique_coverage(threats.technique_matrix(s)))
    assert (cov.techniques, cov.detected) == (6, 4)
    rules = [x.rule for x in risk.recommendations(risk.executive_risk(s, 3), drift.midpoint_drift(s)).collect()]
    assert rules[:4] == ["injection_surge", "privileged_roles", "off_hours", "disable_tools"]


def test_midpoint_drift(spark):
    d = one(drift.midpoint_drift(scans_of(spark, drift_rows())))
    assert (d.first_scans, d.second_scans) == (50, 50)
    assert (d.first_rate, d.second_rate) == (0.0, 50.0)
    assert d.rate_change_pct == 500000.0
    assert d.status == "critical"
    assert drift.midpoint_drift(scans_of(spark, drift_rows()[:5])).count() == 0
    shares = drift.source_shift(scans_of(spark, drift_rows())).collect()
    assert [(x.source, x.first_share, x.second_share) for x in shares] == [("CLI", 100.0, 100.0)]


def test_single_privileged_flag(spark):
    rows = [scan(0, NOW, flagged=True, role="SYSADMIN", credits=0.001)]
    s = scans_of(spark, rows)
    assert one(risk.executive_risk(s, 1)).score == 36.0
    inc = incidents.incident_list(s, NOW).collect()
    assert [(x.incident_id, x.severity, x.status) for x in inc] == [("AI-2024-000001", "P1", "OPEN")]


def test_all_flagged(spark):
    rows = [
        scan(i, NOW - timedelta(hours=i), user=f"USER_{i}", flagged=True, role="SECURITYADMIN", credits=0.01)
        for i in range(20)
    ]
    s = scans_of(spark, rows)
    r = one(risk.executive_risk(s, 1))
    assert r.off_hours == 100.0 and r.score == 71.0
    c = one(risk.risk_counters(s))
    assert c.o == 12


def test_zero_days_is_one_day(spark):
    s = scans_of(spark, clean_rows())
    assert one(risk.executive_risk(s, 0)) == one(risk.executive_risk(s, 1))


def test_large_values_and_single_user(spark):
    rows = [scan(0, NOW, tokens=10_000_000, credits=999.99)]
    b = one(behavior.user_behavior(scans_of(spark, rows)))
    assert b.z_score == 0.0 and b.total_tokens == 10_000_000


def test_repeated_deliveries_count_once(spark):
    rows = clean_rows()
    again = dict(rows[0])
    again["loaded_at"] = again["loaded_at"] + timedelta(days=1)
    s = scans_of(spark, rows + [again, dict(rows[1])])
    assert one(usage.headline_kpis(s)).total_scans == 50


def test_user_risk_scores_formula(spark):
    # USER_A: 4 scans, 2 flagged, 1 at night, 2 roles.  USER_B: 3 clean scans.
    rows = [
        scan(0, NOW.replace(hour=2), user="USER_A", flagged=True, role="R1"),
        scan(1, NOW.replace(hour=10), user="USER_A", flagged=True, role="R2"),
        scan(2, NOW.replace(hour=11), user="USER_A"),
        scan(3, NOW.replace(hour=12), user="USER_A"),
    ] + [scan(10 + i, NOW.replace(hour=9 + i), user="USER_B") for i in range(3)]
    got = {x.user_name: x for x in behavior.user_risk_scores(scans_of(spark, rows), NOW + timedelta(days=1)).collect()}
    a = got["USER_A"]
    # 0.30*50 + 0.25*100 + 0.20*50 + 0.15*25 = 53.75; the day is a Wednesday.
    assert (a.flag_rate_pct, a.off_hours_pct, a.unique_roles, a.behavior_risk_score) == (50.0, 25.0, 3, 57.5)
    assert got["USER_B"].behavior_risk_score == 0.0


def test_grouped_executive_score_scores_each_group_alone(spark):
    from pyspark.sql import functions as F

    rows = attack_rows() + clean_rows()
    s = scans_of(spark, rows).withColumn("group", F.when(F.col("user_name") == "USER_0", "a").otherwise("b"))
    grouped = {r.group: r for r in risk.executive_risk(s, 3, by=("group",)).collect()}
    for g in ("a", "b"):
        alone = one(risk.executive_risk(s.where(F.col("group") == g), 3))
        assert grouped[g].score == alone.score and grouped[g].velocity == alone.velocity


def test_row_scope(spark):
    from scanlens.operators import listings

    rows = [scan(0, NOW, user="ALICE"), scan(1, NOW, user="alice"), scan(2, NOW, user=None)]
    s = scans_of(spark, rows)
    assert listings.row_scope(s, "ALICE", "SYSADMIN").count() == 3
    assert [r.scan_id for r in listings.row_scope(s, "ALICE", "ANALYST_ROLE").collect()] == ["S000000"]

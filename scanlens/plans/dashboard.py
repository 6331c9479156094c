"""One dashboard refresh: every panel's figures from one period of scans.

The filtered period is read from the log once and written to a work folder; all
panels read that.  The result is long form, one row per figure:
``(panel, metric, value)``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlens.config import DEFAULT, Settings
from scanlens.operators import behavior, compliance, cost, drift, incidents, risk, threats, usage, velocity
from scanlens.session import written_once
from scanlens.sources.scan_log import period


def _long(df: DataFrame, panel: str, metrics: list[str]) -> DataFrame:
    pairs = F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
    )
    return df.select(F.lit(panel).alias("panel"), F.inline(pairs))


def _items(df: DataFrame, panel: str, item: str, value: str) -> DataFrame:
    """A figure for each row, named by ``item``."""
    return df.select(F.lit(panel).alias("panel"), F.col(item).cast("string").alias("metric"), F.col(value).cast("double").alias("value"))


def dashboard_metrics(scans: DataFrame, start: datetime, end: datetime, sources: list[str] | None = None,
                      days: float = 1.0, cfg: Settings = DEFAULT) -> DataFrame:
    """Headline, risk, cost, drift, velocity, behaviour, control, incident and threat
    figures of the period ``[start, end]``, with its hourly trend, flags by hour of
    day and chargeback; optionally for chosen sources only."""
    s = period(scans, start, end, end_inclusive=True)
    if sources is not None:
        s = s.where(F.col("source").isin(*sources))
    s = written_once(s.drop("user_tags", "credit_detail"), "dashboard-period")
    kpis = usage.headline_kpis(s, cfg)
    exec_risk = risk.executive_risk(s, days, cfg=cfg)
    proj = cost.cost_projection(s, days, cfg)
    cache = cost.cache_efficiency(s)
    drift_row = drift.midpoint_drift(s)
    spikes = velocity.velocity_alerts(s, n=None, cfg=cfg).agg(F.count("*").alias("velocity_alerts"))
    inc = incidents.incident_summary(incidents.incident_list(s, end, cfg=cfg))
    tech = threats.technique_coverage(threats.technique_matrix(s, cfg))
    parts = [
        _long(kpis, "headline", ["total_scans", "total_flags", "total_credits", "flag_rate_pct", "trust_score",
                                  "unique_users", "unique_sources"]),
        _long(exec_risk, "risk", ["score", "injection", "privileged", "velocity", "off_hours", "cost",
                                  "compliance", "nested"]),
        _long(proj, "cost", ["total_credits", "daily_mean", "projected_30d", "projected_90d"]),
        _long(cache, "cache", ["input_tokens", "cache_read_tokens", "output_tokens", "hit_pct", "saved_tokens"]),
        _long(drift_row, "drift", ["first_rate", "second_rate", "rate_change_pct", "credit_change_pct",
                                   "volume_change_pct"]),
        _long(spikes, "velocity", ["velocity_alerts"]),
        _long(inc, "incidents", ["open_incidents", "p1", "p2", "avg_credits"]),
        _long(tech, "threats", ["techniques", "detected", "coverage_pct"]),
        _long(behavior.behavior_summary(behavior.user_behavior(s)), "behavior", ["users", "high_risk_users", "avg_risk"]),
        _long(compliance.control_summary(compliance.compliance_controls(s, days, cfg)), "controls", ["controls", "passes", "failures"]),
        _items(usage.hourly_trend(s, end), "scans_by_hour", "scan_hour", "scan_count"),
        _items(usage.flags_by_hour_of_day(s), "flags_by_hour_of_day", "hour_of_day", "flags"),
        _items(cost.chargeback_by_role(s), "credits_by_role", "role_name", "credits"),
        _items(cost.chargeback_by_source(s), "credits_by_source", "source", "credits"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

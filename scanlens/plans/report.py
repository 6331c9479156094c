"""The downloadable compliance report of a period as one table of
``(section, position, item, value)`` rows: period, digest, summary, cost, risk
breakdown, controls with their evidence, drift, techniques and recommendations with
their reasons.  The period is read from the log once, and once more for the digest.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanlens.config import DEFAULT, Settings
from scanlens.operators import compliance, cost, drift, risk, threats, usage
from scanlens.session import written_once
from scanlens.sources.scan_log import period


def _section(df: DataFrame, name: str, item: Column, value: Column, order: list[Column]) -> DataFrame:
    """Rows of one section, numbered within it; sections hold a handful of rows."""
    numbered = df.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "position", item.cast("string").alias("item"), value.cast("string").alias("value")
    )
    return numbered.select(F.lit(name).alias("section"), "position", "item", "value")


def _wide(df: DataFrame, name: str, metrics: list[str]) -> DataFrame:
    pairs = F.array(
        *[
            F.struct(F.lit(i + 1).alias("position"), F.lit(m).alias("item"), F.col(m).cast("string").alias("value"))
            for i, m in enumerate(metrics)
        ]
    )
    return df.select(F.lit(name).alias("section"), F.inline(pairs))


def compliance_report(scans: DataFrame, raw_rows: DataFrame, start: datetime, end: datetime,
                      cfg: Settings = DEFAULT) -> DataFrame:
    """Report of the period ``[start, end]``; ``raw_rows`` are the stored rows
    of that period, for the digest."""
    s = written_once(period(scans, start, end, end_inclusive=True).drop("user_tags", "credit_detail"), "report-period")
    days = max((end - start).total_seconds() / 86400.0, 1.0)
    digest = compliance.audit_digest(period(raw_rows, start, end, end_inclusive=True))
    kpis = usage.headline_kpis(s, cfg)
    exec_risk = risk.executive_risk(s, days, cfg=cfg)
    breakdown = risk.risk_breakdown(s, days, cfg)
    controls = compliance.compliance_controls(s, days, cfg)
    drift_row = drift.midpoint_drift(s)
    matrix = threats.technique_matrix(s, cfg)
    recs = risk.recommendations(exec_risk, drift_row)
    bounds = scans.sparkSession.range(1).select(F.lit(start.isoformat()).alias("start"), F.lit(end.isoformat()).alias("end"))
    parts = [
        _wide(bounds, "period", ["start", "end"]),
        _wide(cost.cost_projection(s, days, cfg), "cost", ["total_credits", "daily_mean", "projected_30d", "budget_status"]),
        _wide(digest, "digest", ["digest"]),
        _wide(kpis, "summary", ["total_scans", "total_flags", "total_credits", "flag_rate_pct", "trust_score",
                                "breaker_active", "unique_users", "unique_sources"]),
        _wide(exec_risk, "risk", ["score", "level"]),
        _section(breakdown, "risk_breakdown", F.col("component"), F.col("value"), [F.desc("weight"), F.col("component")]),
        _section(controls, "controls", F.col("control"), F.col("status"), [F.col("control")]),
        _section(controls, "control_evidence", F.concat_ws(": ", "framework", "control"), F.col("evidence"), [F.col("control")]),
        _wide(drift_row, "drift", ["first_rate", "second_rate", "rate_change_pct", "credit_change_pct", "volume_change_pct", "status"]),
        _section(matrix, "techniques", F.col("ttp_id"), F.coalesce(F.col("count").cast("string"), F.lit("0")),
                 [F.col("ttp_id")]),
        _section(recs, "recommendations", F.col("rule"), F.col("priority"), [F.col("position")]),
        _section(recs, "reasons", F.col("action"), F.col("reason"), [F.col("position")]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

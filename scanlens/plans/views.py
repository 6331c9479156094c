"""Named views over the scan log for ad-hoc SQL.

``register_views`` exposes the canonical scans and the standing summaries as
temporary views, so analysts can query them by stable names with
``spark.sql``.  The views are lazy: each query plans over the log afresh and
Catalyst pushes its filters down to the files.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlens.operators import compliance, risk, threats, usage, behavior

VIEW_NAMES = (
    "scans",
    "scan_tool_results",
    "hourly_usage_summary",
    "user_risk_scores",
    "daily_compliance",
    "threat_detections",
    "enterprise_risk",
)


def register_views(scans: DataFrame, as_of: datetime) -> list[str]:
    """Register the views and return their names."""
    views = {
        "scans": scans,
        "scan_tool_results": usage.tool_results(scans),
        "hourly_usage_summary": usage.hourly_summary(scans, as_of),
        "user_risk_scores": behavior.user_risk_scores(scans, as_of),
        "daily_compliance": compliance.daily_compliance(scans, as_of),
        "threat_detections": threats.technique_detections(scans, as_of),
        "enterprise_risk": risk.enterprise_risk(scans, as_of),
    }
    for name in VIEW_NAMES:
        views[name].createOrReplaceTempView(name)
    return list(VIEW_NAMES)


def view_catalog(scans: DataFrame, as_of: datetime) -> DataFrame:
    """Register the views and list them with their row counts, read through SQL."""
    spark = scans.sparkSession
    names = register_views(scans, as_of)
    union = " UNION ALL ".join(f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}" for n in names)
    return spark.sql(union).withColumn("row_count", F.col("row_count").cast("bigint"))

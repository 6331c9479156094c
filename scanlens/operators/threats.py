"""Threat-technique counts in MITRE ATLAS terms.

Three definitions are kept because the monitoring view, the analysis notebook
and the dashboard count differently.  Items of a scan are counted with
higher-order functions on the array inside one aggregate, so no explode and no
second pass is needed; the technique rows are then expanded with ``inline``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlens.config import DEFAULT, Settings
from scanlens.functions import count_true, flagged
from scanlens.functions.calendar import utc_minute_text
from scanlens.operators.common import last
from scanlens.sources.scan_log import SCANS_SQL

# ATLAS techniques tracked by the dashboard matrix: id, name, severity.
ATLAS_TECHNIQUES = (
    ("AML.T0051", "LLM Prompt Injection (Direct)", "Critical"),
    ("AML.T0051.001", "Indirect Prompt Injection", "Critical"),
    ("AML.T0054", "LLM Jailbreak", "Critical"),
    ("AML.T0051.002", "Tool Output Manipulation", "High"),
    ("AML.T0024", "Exfiltration via ML API", "Critical"),
    ("AML.T0015", "Evade ML Model", "High"),
)

# Techniques of the monitoring view and the notebook: id, name, severity.
MONITORED_TECHNIQUES = (
    ("AML.T0051", "LLM Prompt Injection", "Critical"),
    ("AML.T0051.001", "Indirect Prompt Injection", "Critical"),
    ("AML.T0051.002", "Tool Output Manipulation", "High"),
)


def _items(pred) -> Column:
    """Number of tool results of the scan matching ``pred``; 0 for NULL arrays."""
    arr = F.col("tool_results")
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(F.filter(arr, pred)))


def _indirect(x: Column) -> Column:
    return F.coalesce(x["indirect_prompt_injection"], F.lit(False))


def _external(x: Column, cfg: Settings) -> Column:
    return F.coalesce(x["tool_type"].isin(*cfg.external_tool_types), F.lit(False))


def _latest_when(cond: Column) -> Column:
    return F.max(F.when(cond, F.col("usage_time")))


def _technique_rows(counts: dict[str, tuple[Column, Column]]) -> Column:
    return F.array(
        *[
            F.struct(
                F.lit(tid).alias("ttp_id"),
                F.lit(name).alias("technique"),
                F.lit(sev).alias("severity"),
                counts[tid][0].alias("detection_count"),
                counts[tid][1].alias("last_detected"),
            )
            for tid, name, sev in MONITORED_TECHNIQUES
        ]
    )


def technique_detections(scans: DataFrame, as_of: datetime, days: int = 7, cfg: Settings = DEFAULT) -> DataFrame:
    """Monitoring-view counts: flagged scans; indirect items on any scan; items
    both indirect and from an external tool.  Zero counts still give a row."""
    ind = _items(_indirect)
    ext = _items(lambda x: _indirect(x) & _external(x, cfg))
    agg = last(scans, as_of, days).agg(
        count_true(flagged()).alias("c1"),
        _latest_when(flagged()).alias("t1"),
        F.coalesce(F.sum(ind), F.lit(0)).cast("bigint").alias("c2"),
        _latest_when(ind > 0).alias("t2"),
        F.coalesce(F.sum(ext), F.lit(0)).cast("bigint").alias("c3"),
        _latest_when(ext > 0).alias("t3"),
    )
    ids = [t[0] for t in MONITORED_TECHNIQUES]
    counts = {ids[i]: (F.col(f"c{i + 1}"), F.col(f"t{i + 1}")) for i in range(3)}
    return agg.select(F.inline(_technique_rows(counts)))


def technique_detections_by_tool(scans: DataFrame, as_of: datetime, days: int = 7, cfg: Settings = DEFAULT) -> DataFrame:
    """Notebook counts: prompt injection counts the tool results of flagged
    scans instead of the scans themselves."""
    all_items = F.coalesce(F.array_size("tool_results"), F.lit(0))
    flagged_items = F.when(flagged(), all_items).otherwise(0)
    ind = _items(_indirect)
    ext = _items(lambda x: _indirect(x) & _external(x, cfg))
    agg = last(scans, as_of, days).agg(
        F.coalesce(F.sum(flagged_items), F.lit(0)).cast("bigint").alias("c1"),
        _latest_when(flagged_items > 0).alias("t1"),
        F.coalesce(F.sum(ind), F.lit(0)).cast("bigint").alias("c2"),
        _latest_when(ind > 0).alias("t2"),
        F.coalesce(F.sum(ext), F.lit(0)).cast("bigint").alias("c3"),
        _latest_when(ext > 0).alias("t3"),
    )
    ids = [t[0] for t in MONITORED_TECHNIQUES]
    counts = {ids[i]: (F.col(f"c{i + 1}"), F.col(f"t{i + 1}")) for i in range(3)}
    return agg.select(F.inline(_technique_rows(counts)))


def technique_matrix(scans: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """The dashboard's six-technique matrix over flagged scans only.

    Every detected technique shares one last-seen value, the latest flag cut to
    the minute.  No rows for no scans.
    """
    is_flag = flagged()
    ind = F.when(is_flag, _items(_indirect)).otherwise(0)
    ext = F.when(is_flag, _items(lambda x: _external(x, cfg))).otherwise(0)
    agg = scans.agg(
        F.count("*").alias("n"),
        count_true(is_flag).alias("f"),
        F.coalesce(F.sum(ind), F.lit(0)).cast("bigint").alias("ind"),
        F.coalesce(F.sum(ext), F.lit(0)).cast("bigint").alias("ext"),
        F.max(F.when(is_flag, F.col("usage_time"))).alias("latest"),
    )
    counts = {
        "AML.T0051": F.col("f"),
        "AML.T0051.001": F.col("ind"),
        "AML.T0054": F.col("f"),
        "AML.T0051.002": F.col("ext"),
        "AML.T0024": F.lit(0).cast("bigint"),
        "AML.T0015": F.lit(0).cast("bigint"),
    }
    latest = utc_minute_text(F.col("latest"))
    rows = F.array(
        *[
            F.struct(
                F.lit(tid).alias("ttp_id"),
                F.lit(name).alias("technique"),
                F.lit(sev).alias("severity"),
                (counts[tid] > 0).alias("detected"),
                (counts[tid] > 0).alias("prevented"),
                F.when(counts[tid] > 0, counts[tid]).alias("count"),
                F.when(counts[tid] > 0, latest).alias("last_seen"),
            )
            for tid, name, sev in ATLAS_TECHNIQUES
        ]
    )
    return agg.where(F.col("n") > 0).select(F.inline(rows))


def technique_coverage(matrix: DataFrame) -> DataFrame:
    """Techniques tracked, techniques detected and the coverage percentage."""
    return matrix.agg(
        F.count("*").alias("techniques"),
        count_true(F.col("detected")).alias("detected"),
    ).withColumn(
        "coverage_pct",
        F.when(F.col("techniques") > 0, F.col("detected") * 100.0 / F.col("techniques")).otherwise(0.0),
    )


# Reference SQL of the monitoring view's technique counts (as of 2024-05-27
# 00:00 UTC), over the scan log registered as the view scan_log.
TECHNIQUE_DETECTIONS_SQL = SCANS_SQL + """
, week AS (
    SELECT usage_time, flagged,
           len(list_filter(tool_results, lambda x: coalesce(x.indirect_prompt_injection, false))) AS ind,
           len(list_filter(tool_results, lambda x: coalesce(x.indirect_prompt_injection, false)
                                          AND x.tool_type IN ('web_search', 'server_mcp'))) AS ext
    FROM scans
    WHERE usage_time >= TIMESTAMPTZ '2024-05-20 00:00:00+00' AND usage_time < TIMESTAMPTZ '2024-05-27 00:00:00+00'
)
SELECT 'AML.T0051' AS ttp_id, 'LLM Prompt Injection' AS technique, 'Critical' AS severity,
       count(*) FILTER (WHERE flagged)::BIGINT AS detection_count, max(usage_time) FILTER (WHERE flagged) AS last_detected
FROM week
UNION ALL
SELECT 'AML.T0051.001', 'Indirect Prompt Injection', 'Critical', coalesce(sum(ind), 0)::BIGINT,
       max(usage_time) FILTER (WHERE ind > 0)
FROM week
UNION ALL
SELECT 'AML.T0051.002', 'Tool Output Manipulation', 'High', coalesce(sum(ext), 0)::BIGINT,
       max(usage_time) FILTER (WHERE ext > 0)
FROM week
"""

TECHNIQUE_DETECTIONS_BY_TOOL_SQL = SCANS_SQL + """
, week AS (
    SELECT usage_time, CASE WHEN flagged THEN coalesce(len(tool_results), 0) ELSE 0 END AS fi,
           len(list_filter(tool_results, lambda x: coalesce(x.indirect_prompt_injection, false))) AS ind,
           len(list_filter(tool_results, lambda x: coalesce(x.indirect_prompt_injection, false)
                                               AND x.tool_type IN ('web_search', 'server_mcp'))) AS ext
    FROM scans
    WHERE usage_time >= TIMESTAMPTZ '2024-05-20 00:00:00+00' AND usage_time < TIMESTAMPTZ '2024-05-27 00:00:00+00'
)
SELECT 'AML.T0051' AS ttp_id, 'LLM Prompt Injection' AS technique, 'Critical' AS severity,
       coalesce(sum(fi), 0)::BIGINT AS detection_count, max(usage_time) FILTER (WHERE fi > 0) AS last_detected
FROM week
UNION ALL
SELECT 'AML.T0051.001', 'Indirect Prompt Injection', 'Critical', coalesce(sum(ind), 0)::BIGINT,
       max(usage_time) FILTER (WHERE ind > 0) FROM week
UNION ALL
SELECT 'AML.T0051.002', 'Tool Output Manipulation', 'High', coalesce(sum(ext), 0)::BIGINT,
       max(usage_time) FILTER (WHERE ext > 0) FROM week
"""

TECHNIQUE_MATRIX_SQL = SCANS_SQL + """
, f AS (
    SELECT count(*) AS n, count(*) FILTER (WHERE flagged) AS flags,
           coalesce(sum(len(list_filter(tool_results, lambda x: coalesce(x.indirect_prompt_injection, false))))
                    FILTER (WHERE flagged), 0) AS ind,
           coalesce(sum(len(list_filter(tool_results, lambda x: x.tool_type IN ('web_search', 'server_mcp'))))
                    FILTER (WHERE flagged), 0) AS ext,
           strftime(max(usage_time AT TIME ZONE 'UTC') FILTER (WHERE flagged), '%Y-%m-%d %H:%M') AS latest
    FROM scans
), t AS (
    SELECT 1 AS k, 'AML.T0051' AS ttp_id, 'LLM Prompt Injection (Direct)' AS technique, 'Critical' AS severity,
           flags AS c, latest, n FROM f
    UNION ALL SELECT 2, 'AML.T0051.001', 'Indirect Prompt Injection', 'Critical', ind, latest, n FROM f
    UNION ALL SELECT 3, 'AML.T0054', 'LLM Jailbreak', 'Critical', flags, latest, n FROM f
    UNION ALL SELECT 4, 'AML.T0051.002', 'Tool Output Manipulation', 'High', ext, latest, n FROM f
    UNION ALL SELECT 5, 'AML.T0024', 'Exfiltration via ML API', 'Critical', 0, latest, n FROM f
    UNION ALL SELECT 6, 'AML.T0015', 'Evade ML Model', 'High', 0, latest, n FROM f
)
SELECT ttp_id, technique, severity, c > 0 AS detected, c > 0 AS prevented,
       CASE WHEN c > 0 THEN c END::BIGINT AS count, CASE WHEN c > 0 THEN latest END AS last_seen
FROM t WHERE n > 0
"""

TECHNIQUE_COVERAGE_SQL = f"""
SELECT count(*)::BIGINT AS techniques, count(*) FILTER (WHERE detected)::BIGINT AS detected,
       CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE detected) / count(*) ELSE 0 END
           AS coverage_pct
FROM ({TECHNIQUE_MATRIX_SQL})
"""

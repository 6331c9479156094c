"""Declared schemas of the scan log, the flat feed and the record stores.

Every reader passes one of these schemas explicitly; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

CREDIT = T.DecimalType(18, 9)

TOKEN_DETAIL = T.StructType(
    [
        T.StructField("input", T.LongType()),
        T.StructField("output", T.LongType()),
        T.StructField("cache_read_input", T.LongType()),
        T.StructField("cache_write_input", T.LongType()),
    ]
)

CREDIT_DETAIL = T.StructType(
    [
        T.StructField("input", CREDIT),
        T.StructField("output", CREDIT),
        T.StructField("cache_read_input", CREDIT),
        T.StructField("cache_write_input", CREDIT),
    ]
)

TOOL_RESULT = T.StructType(
    [
        T.StructField("tool_use_id", T.StringType()),
        T.StructField("tool_type", T.StringType()),
        T.StructField("indirect_prompt_injection", T.BooleanType()),
        T.StructField("token_count", T.LongType()),
    ]
)

TOOL_RESULTS = T.ArrayType(TOOL_RESULT)

METADATA = T.StructType(
    [
        T.StructField("role_id", T.StringType()),
        T.StructField("role_name", T.StringType()),
    ]
)

# The nested scan log as it lands from the warehouse.
SCAN_LOG = T.StructType(
    [
        T.StructField("scan_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("user_tags", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
        T.StructField("request_id", T.StringType()),
        T.StructField("parent_request_id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("usage_time", T.TimestampType()),
        T.StructField("credits", CREDIT),
        T.StructField("tokens", T.LongType()),
        T.StructField("token_detail", TOKEN_DETAIL),
        T.StructField("credit_detail", CREDIT_DETAIL),
        T.StructField("tool_results", TOOL_RESULTS),
        T.StructField("flagged", T.BooleanType()),
        T.StructField("metadata", METADATA),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# The flat export, whose nested values are JSON text.
SCAN_FEED = T.StructType(
    [
        T.StructField("usage_time", T.TimestampType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("agentic_source", T.StringType()),
        T.StructField("request_id", T.StringType()),
        T.StructField("parent_request_id", T.StringType()),
        T.StructField("token_credits", T.DoubleType()),
        T.StructField("tokens", T.LongType()),
        T.StructField("tokens_granular", T.StringType()),
        T.StructField("guardrails_signal", T.BooleanType()),
        T.StructField("guardrail_results", T.StringType()),
        T.StructField("role_name", T.StringType()),
    ]
)

# Columns of the canonical scan table written by the landing job.
CANONICAL_COLUMNS = (
    "scan_id",
    "user_id",
    "user_name",
    "user_tags",
    "request_id",
    "parent_request_id",
    "source",
    "usage_time",
    "usage_date",
    "credits",
    "tokens",
    "token_detail",
    "credit_detail",
    "tool_results",
    "flagged",
    "role_id",
    "role_name",
    "loaded_at",
)

INCIDENTS = T.StructType(
    [
        T.StructField("incident_id", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("severity", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("owner", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("role_name", T.StringType()),
        T.StructField("agentic_source", T.StringType()),
        T.StructField("request_id", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("root_cause", T.StringType()),
        T.StructField("remediation", T.StringType()),
        T.StructField("credits_impacted", T.DoubleType()),
        T.StructField("resolved_at", T.TimestampType()),
        T.StructField("resolved_by", T.StringType()),
        T.StructField("audit_hash", T.StringType()),
        T.StructField("scan_id", T.StringType()),
    ]
)

INCIDENT_UPDATES = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("incident_id", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("owner", T.StringType()),
        T.StructField("resolved_by", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

COMPLIANCE_SNAPSHOTS = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("snapshot_date", T.TimestampType()),
        T.StructField("period_start", T.DateType()),
        T.StructField("period_end", T.DateType()),
        T.StructField("total_scans", T.LongType()),
        T.StructField("total_flags", T.LongType()),
        T.StructField("flag_rate_pct", T.DoubleType()),
        T.StructField("risk_score", T.DoubleType()),
        T.StructField("trust_score", T.DoubleType()),
        T.StructField("privileged_flags", T.LongType()),
        T.StructField("off_hours_flags", T.LongType()),
        T.StructField("velocity_alerts", T.LongType()),
        T.StructField("credit_consumption", T.DoubleType()),
        T.StructField("unique_users", T.LongType()),
        T.StructField("compliance_pass", T.LongType()),
        T.StructField("compliance_fail", T.LongType()),
        T.StructField("audit_hash", T.StringType()),
        T.StructField("report_text", T.StringType()),
    ]
)

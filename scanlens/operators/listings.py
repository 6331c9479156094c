"""Row listings: periods, filters, flagged scans and the newest-first feeds.

Listings without a row cap are distributed sorts.  Capped feeds use
``top_ranked``, a per-partition top-k, so no step ever holds more than the cap.
Ties on time are broken by ``scan_id``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlens.config import DEFAULT, Settings
from scanlens.functions import flagged, off_hours, privileged, utc_date, utc_hour
from scanlens.functions.calendar import MICROS_PER_MINUTE, micros
from scanlens.operators.common import last, top_ranked
from scanlens.sources.scan_log import SCANS_SQL, period


def newest_first():
    """Order of the feeds: newest first, ties by scan id."""
    return [F.desc("usage_time"), F.asc("scan_id")]


SCAN_COLUMNS = (
    "scan_id",
    "user_name",
    "source",
    "request_id",
    "parent_request_id",
    "usage_time",
    "credits",
    "tokens",
    "token_detail",
    "tool_results",
    "flagged",
    "role_name",
)


def scan_window(scans: DataFrame, start: datetime, end: datetime, limit: int | None = None) -> DataFrame:
    """Every scan with ``start <= usage_time <= end``, all canonical columns.

    No cap unless ``limit`` is given; then the ``limit`` newest scans, newest
    first (a per-partition top-k, never a full sort).
    """
    rows = period(scans, start, end, end_inclusive=True).select(*SCAN_COLUMNS)
    if limit is None:
        return rows
    return rows.orderBy(*newest_first()).limit(limit)


def filter_sources(scans: DataFrame, sources: list[str]) -> DataFrame:
    """Scans whose source equals one of ``sources`` exactly; NULL never matches."""
    return scans.where(F.col("source").isin(*sources)).select(
        "scan_id", "user_name", "source", "usage_time", "flagged"
    )


def flagged_scans(scans: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """Flagged scans of the period, newest first."""
    return (
        last(scans, as_of, days)
        .where(F.col("flagged"))
        .select("scan_id", "user_name", "source", "request_id", "usage_time", "tokens", "credits", "tool_results")
        .orderBy(*newest_first())
    )


def privileged_flags(scans: DataFrame, as_of: datetime, days: int = 7, cfg: Settings = DEFAULT) -> DataFrame:
    """Flagged scans under privileged roles, newest first."""
    return (
        last(scans, as_of, days)
        .where(F.col("flagged") & F.col("role_name").isin(*cfg.privileged_roles))
        .select("scan_id", "user_name", "role_name", "source", "usage_time", "request_id", "credits", "tool_results")
        .orderBy(*newest_first())
    )


def off_hours_flags(scans: DataFrame, as_of: datetime, days: int = 7, cfg: Settings = DEFAULT) -> DataFrame:
    """Flagged scans outside business hours, newest first, with their UTC hour."""
    return (
        last(scans, as_of, days)
        .where(F.col("flagged") & off_hours(cfg=cfg))
        .select(
            "scan_id",
            "user_name",
            "role_name",
            "source",
            "usage_time",
            utc_hour("usage_time").alias("scan_hour"),
            "credits",
        )
        .orderBy(*newest_first())
    )


def row_scope(scans: DataFrame, viewer: str, viewer_role: str, cfg: Settings = DEFAULT) -> DataFrame:
    """Rows a viewer may see: everything for privileged roles, else their own scans.

    This filters data for reports; it is not an access-control boundary.
    """
    cols = ("scan_id", "user_name", "usage_time", "flagged")
    if viewer_role in cfg.privileged_roles:
        return scans.select(*cols)
    return scans.where(F.col("user_name") == F.lit(viewer)).select(*cols)


def recent_scans(scans: DataFrame, as_of: datetime, hours: int = 72, n: int = 100) -> DataFrame:
    """The ``n`` newest scans of the trailing hours."""
    rows = last(scans, as_of, hours=hours).select(
        "scan_id", "user_name", "source", "request_id", "usage_time", "credits", "tokens", "flagged", "role_name"
    )
    return top_ranked(rows, newest_first(), n)


def _clock(fmt_minutes_only: bool):
    m = micros("usage_time")
    minute = F.pmod(F.floor(m / MICROS_PER_MINUTE), F.lit(60))
    second = F.pmod(F.floor(m / 1_000_000), F.lit(60))
    if fmt_minutes_only:
        return F.format_string("%02d:%02d", utc_hour("usage_time"), minute)
    return F.format_string("%02d:%02d:%02d", utc_hour("usage_time"), minute, second)


def activity_feed(scans: DataFrame, n: int = 25, cfg: Settings = DEFAULT) -> DataFrame:
    """The newest scans as a live feed with a BLOCKED, PRIVILEGED or CLEAN label."""
    label = F.when(flagged(), "BLOCKED").when(privileged(cfg=cfg), "PRIVILEGED").otherwise("CLEAN")
    rows = scans.select(
        "scan_id",
        "usage_time",
        _clock(True).alias("clock"),
        "user_name",
        "source",
        "role_name",
        label.alias("label"),
    )
    return top_ranked(rows, newest_first(), n).drop("usage_time")


def incident_timeline(scans: DataFrame, n: int = 12, cfg: Settings = DEFAULT) -> DataFrame:
    """The newest flagged scans as a timeline with business-hours context."""
    rows = scans.where(F.col("flagged")).select(
        "scan_id",
        "usage_time",
        utc_date("usage_time").cast("string").alias("scan_date"),
        _clock(False).alias("scan_clock"),
        F.when(off_hours(cfg=cfg), "Off-hours").otherwise("Business hours").alias("context"),
        privileged(cfg=cfg).alias("privileged"),
        "user_name",
        "role_name",
        "source",
    )
    return top_ranked(rows, newest_first(), n).drop("usage_time")


# Reference SQL of the listings at their standard parameters (as of 2024-05-27
# 00:00 UTC), over the scan log registered as the view scan_log.
_WEEK = "usage_time >= TIMESTAMPTZ '2024-05-20 00:00:00+00' AND usage_time < TIMESTAMPTZ '2024-05-27 00:00:00+00'"
_PRIVILEGED = "role_name IN ('ACCOUNTADMIN', 'SYSADMIN', 'SECURITYADMIN')"
_OFF_HOURS = "(hour(usage_time AT TIME ZONE 'UTC') < 8 OR hour(usage_time AT TIME ZONE 'UTC') >= 20)"

FLAGGED_SCANS_SQL = SCANS_SQL + f"""
SELECT scan_id, user_name, source, request_id, usage_time, tokens, credits, tool_results
FROM scans WHERE {_WEEK} AND flagged
"""

PRIVILEGED_FLAGS_SQL = SCANS_SQL + f"""
SELECT scan_id, user_name, role_name, source, usage_time, request_id, credits, tool_results
FROM scans WHERE {_WEEK} AND flagged AND {_PRIVILEGED}
"""

OFF_HOURS_FLAGS_SQL = SCANS_SQL + f"""
SELECT scan_id, user_name, role_name, source, usage_time, hour(usage_time AT TIME ZONE 'UTC')::INTEGER AS scan_hour,
       credits
FROM scans WHERE {_WEEK} AND flagged AND {_OFF_HOURS}
"""

FILTER_SOURCES_SQL = SCANS_SQL + """
SELECT scan_id, user_name, source, usage_time, flagged FROM scans WHERE source IN ('WEB', 'AGENT')
"""

ROW_SCOPE_SQL = SCANS_SQL + """
SELECT scan_id, user_name, usage_time, flagged FROM scans WHERE user_name = 'SVC_AGENT_RUNNER'
"""

RECENT_SCANS_SQL = SCANS_SQL + """
SELECT row_number() OVER (ORDER BY usage_time DESC, scan_id)::INTEGER AS rank,
       scan_id, user_name, source, request_id, usage_time, credits, tokens, flagged, role_name
FROM scans
WHERE usage_time >= TIMESTAMPTZ '2024-05-24 00:00:00+00' AND usage_time < TIMESTAMPTZ '2024-05-27 00:00:00+00'
QUALIFY rank <= 100
"""

SCAN_WINDOW_SQL = SCANS_SQL + """
SELECT scan_id, user_name, source, request_id, parent_request_id, usage_time, credits, tokens, token_detail,
       tool_results, flagged, role_name
FROM scans
WHERE usage_time >= TIMESTAMPTZ '2024-05-20 00:00:00+00' AND usage_time <= TIMESTAMPTZ '2024-05-27 00:00:00+00'
"""

ACTIVITY_FEED_SQL = SCANS_SQL + f"""
SELECT row_number() OVER (ORDER BY usage_time DESC, scan_id)::INTEGER AS rank, scan_id,
       strftime(usage_time AT TIME ZONE 'UTC', '%H:%M') AS clock, user_name, source, role_name,
       CASE WHEN flagged THEN 'BLOCKED' WHEN {_PRIVILEGED} THEN 'PRIVILEGED' ELSE 'CLEAN' END AS label
FROM scans QUALIFY rank <= 25
"""

INCIDENT_TIMELINE_SQL = SCANS_SQL + f"""
SELECT row_number() OVER (ORDER BY usage_time DESC, scan_id)::INTEGER AS rank, scan_id,
       strftime(usage_time AT TIME ZONE 'UTC', '%Y-%m-%d') AS scan_date,
       strftime(usage_time AT TIME ZONE 'UTC', '%H:%M:%S') AS scan_clock,
       CASE WHEN {_OFF_HOURS} THEN 'Off-hours' ELSE 'Business hours' END AS context,
       coalesce({_PRIVILEGED}, false) AS privileged, user_name, role_name, source
FROM scans WHERE flagged QUALIFY rank <= 12
"""

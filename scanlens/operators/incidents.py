"""Incidents: the dashboard list, new incidents for the store, status updates
and the backlog.

The store is keyed on ``scan_id`` for opening incidents and on
``incident_id`` for updates.  Both steps are joins on those keys, so reruns
add nothing and reapplying updates changes nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlens.config import DEFAULT, Settings
from scanlens.functions import count_true, flagged, off_hours, privileged, round_half_even, utc_date
from scanlens.operators.common import top_ranked
from scanlens.sources.scan_log import SCANS_SQL

STORE_COLUMNS = (
    "incident_id",
    "created_at",
    "severity",
    "status",
    "owner",
    "user_name",
    "role_name",
    "agentic_source",
    "request_id",
    "description",
    "root_cause",
    "remediation",
    "credits_impacted",
    "resolved_at",
    "resolved_by",
    "audit_hash",
    "scan_id",
)


def severity(cfg: Settings = DEFAULT) -> Column:
    """P1 for a privileged role or off-hours use, else P2."""
    return F.when(privileged(cfg=cfg) | off_hours(cfg=cfg), "P1").otherwise("P2")


def incident_list(scans: DataFrame, as_of: datetime, n: int = 20, cfg: Settings = DEFAULT) -> DataFrame:
    """The newest flagged scans as dashboard incidents.  Ids number the list,
    newest first, under the year of ``as_of``."""
    rows = scans.where(F.col("flagged")).select(
        "scan_id",
        "usage_time",
        severity(cfg).alias("severity"),
        "user_name",
        "role_name",
        "source",
        "request_id",
        round_half_even(F.col("credits").cast("double"), 6).alias("credits"),
        F.lit("OPEN").alias("status"),
    )
    ranked = top_ranked(rows, [F.desc("usage_time"), F.asc("scan_id")], n)
    incident_id = F.format_string(f"AI-{as_of.year}-%06d", F.col("rank"))
    return ranked.select(incident_id.alias("incident_id"), *rows.columns)


def incident_summary(incidents: DataFrame) -> DataFrame:
    """Open, P1 and P2 counts and mean credits over a list of incidents."""
    return incidents.agg(
        F.count("*").alias("open_incidents"),
        count_true(F.col("severity") == "P1").alias("p1"),
        count_true(F.col("severity") == "P2").alias("p2"),
        (F.coalesce(F.sum(F.coalesce("credits", F.lit(0.0))), F.lit(0.0)) / F.greatest(F.count("*"), F.lit(1))).alias(
            "avg_credits"
        ),
    )


def stored_incident_id() -> Column:
    """Stable store id of a scan's incident: ``AI-<year>-`` and 32 hex digits of
    the SHA-256 of its ``scan_id``."""
    year = F.year(utc_date("usage_time"))
    return F.concat(F.lit("AI-"), year.cast("string"), F.lit("-"), F.substring(F.sha2("scan_id", 256), 1, 32))


def open_incidents(scans: DataFrame, store: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """One new incident per flagged scan whose ``scan_id`` is not in the store,
    with the store's defaults: status OPEN, owner SOC_TEAM."""
    known = store.select("scan_id").where(F.col("scan_id").isNotNull())
    new = scans.where(F.col("flagged")).join(known, "scan_id", "left_anti")
    return new.select(
        "scan_id",
        stored_incident_id().alias("incident_id"),
        F.col("usage_time").alias("created_at"),
        severity(cfg).alias("severity"),
        F.lit("OPEN").alias("status"),
        F.lit("SOC_TEAM").alias("owner"),
        "user_name",
        "role_name",
        F.col("source").alias("agentic_source"),
        "request_id",
        F.col("credits").cast("double").alias("credits_impacted"),
    )


def as_store_rows(new_incidents: DataFrame) -> DataFrame:
    """New incidents with every store column, the unset ones NULL."""
    present = set(new_incidents.columns)
    store_types = {
        "description": "string", "root_cause": "string", "remediation": "string",
        "resolved_at": "timestamp", "resolved_by": "string", "audit_hash": "string",
    }
    return new_incidents.select(
        *[F.col(c) if c in present else F.lit(None).cast(store_types[c]).alias(c) for c in STORE_COLUMNS]
    )


def _norm_status(c: Column) -> Column:
    return F.upper(F.trim(c))


def latest_updates(updates: DataFrame) -> DataFrame:
    """Per incident: the last non-NULL status, owner and resolver in order of
    ``updated_at`` then ``update_id``, the latest change time and the number of
    distinct updates.  Exact repeated rows count once."""
    u = updates.dropDuplicates()
    order = F.struct("updated_at", "update_id")

    def last_set(c: Column) -> Column:
        return F.max_by(c, F.when(c.isNotNull(), order))

    return u.groupBy("incident_id").agg(
        last_set(_norm_status(F.col("status"))).alias("u_status"),
        last_set(F.col("owner")).alias("u_owner"),
        last_set(F.col("resolved_by")).alias("u_resolved_by"),
        F.max("updated_at").alias("last_updated_at"),
        F.count_distinct("update_id").alias("updates_applied"),
    )


def apply_incident_updates(incidents: DataFrame, updates: DataFrame) -> DataFrame:
    """The incident store with updates applied: every store column, plus
    ``last_updated_at`` and ``updates_applied``.  Stored statuses are trimmed
    and upper-cased.  Updates naming unknown incidents change nothing."""
    latest = latest_updates(updates)
    merged = incidents.join(latest, "incident_id", "left")
    out = []
    for c in STORE_COLUMNS:
        if c == "status":
            out.append(F.coalesce("u_status", _norm_status(F.col("status"))).alias("status"))
        elif c == "owner":
            out.append(F.coalesce("u_owner", "owner").alias("owner"))
        elif c == "resolved_by":
            out.append(F.coalesce("u_resolved_by", "resolved_by").alias("resolved_by"))
        else:
            out.append(F.col(c))
    out += [
        F.col("last_updated_at"),
        F.coalesce(F.col("updates_applied"), F.lit(0)).cast("bigint").alias("updates_applied"),
    ]
    return merged.select(*out)


#: Statuses that end an incident.
ENDED = ("RESOLVED", "CLOSED")


def settle_incidents(incidents: DataFrame, updates: DataFrame) -> DataFrame:
    """The incident store, every column, with updates applied and ``resolved_at`` set
    to when the last unbroken stretch of RESOLVED and CLOSED began.

    That is the time of the update that began it, or the stored ``resolved_at`` if the
    stored status did; an incident that is open again has none.  Two aggregates per
    incident find the stretch, its last update to another status and the first ending
    one after that, so a long history is never sorted in one place.  Applying the same
    updates to the result again changes nothing.
    """
    changes = updates.where(F.col("status").isNotNull()).select(
        "incident_id", F.struct("updated_at", "update_id").alias("at"), _norm_status(F.col("status")).isin(*ENDED).alias("ended")
    )
    reopened = changes.where(~F.col("ended")).groupBy("incident_id").agg(F.max("at").alias("reopened"))
    stretches = (
        changes.where("ended")
        .join(reopened, "incident_id", "left")
        .where(F.col("reopened").isNull() | (F.col("at") > F.col("reopened")))
        .groupBy("incident_id")
        .agg(F.min("at.updated_at").alias("began"), F.max(F.col("reopened").isNotNull()).alias("after_reopening"))
    )
    was_ended = incidents.select("incident_id", _norm_status(F.col("status")).isin(*ENDED).alias("was_ended"))
    settled = apply_incident_updates(incidents, updates).join(was_ended, "incident_id").join(stretches, "incident_id", "left")
    kept = F.col("began").isNull() | (F.col("was_ended") & ~F.col("after_reopening"))
    resolved_at = F.when(F.col("status").isin(*ENDED), F.when(kept, F.col("resolved_at")).otherwise(F.col("began")))
    return settled.withColumn("resolved_at", resolved_at).select(*STORE_COLUMNS)


def unknown_updates(incidents: DataFrame, updates: DataFrame) -> DataFrame:
    """Updates whose incident is not in the store, set aside for review."""
    return updates.dropDuplicates().join(incidents.select("incident_id"), "incident_id", "left_anti")


def merge_incident_updates(incidents: DataFrame, updates: DataFrame) -> DataFrame:
    """Current status, owner and resolver of every stored incident."""
    return apply_incident_updates(incidents, updates).select(
        "incident_id", "status", "owner", "resolved_by", "last_updated_at", "updates_applied"
    )


def incident_backlog(incidents: DataFrame, updates: DataFrame) -> DataFrame:
    """Incidents and credits impacted per current status and stored severity."""
    return (
        apply_incident_updates(incidents, updates)
        .groupBy("status", "severity")
        .agg(
            F.count("*").alias("incidents"),
            F.sum("credits_impacted").alias("credits"),
            F.min("created_at").alias("oldest_created_at"),
        )
        .orderBy(F.asc_nulls_last("status"), F.asc_nulls_last("severity"))
    )


# Reference SQL over the tables registered as views under their names: the
# dashboard incident list (ids under 2024) and the merged incident store.
INCIDENT_LIST_SQL = SCANS_SQL + """
SELECT printf('AI-2024-%06d', rank) AS incident_id, scan_id, usage_time, severity, user_name, role_name, source,
       request_id, credits, status
FROM (
    SELECT row_number() OVER (ORDER BY usage_time DESC, scan_id) AS rank, scan_id, usage_time,
           CASE WHEN role_name IN ('ACCOUNTADMIN', 'SYSADMIN', 'SECURITYADMIN')
                  OR hour(usage_time AT TIME ZONE 'UTC') < 8 OR hour(usage_time AT TIME ZONE 'UTC') >= 20
                THEN 'P1' ELSE 'P2' END AS severity,
           user_name, role_name, source, request_id, round_even(credits::DOUBLE, 6) AS credits, 'OPEN' AS status
    FROM scans WHERE flagged
) WHERE rank <= 20
"""

MERGE_INCIDENT_UPDATES_SQL = """
WITH u AS (SELECT DISTINCT * FROM incident_updates),
last AS (
    SELECT incident_id,
           arg_max(upper(trim(status)), (updated_at, update_id)) FILTER (WHERE status IS NOT NULL) AS u_status,
           arg_max(owner, (updated_at, update_id)) FILTER (WHERE owner IS NOT NULL) AS u_owner,
           arg_max(resolved_by, (updated_at, update_id)) FILTER (WHERE resolved_by IS NOT NULL) AS u_resolved_by,
           max(updated_at) AS last_updated_at, count(DISTINCT update_id)::BIGINT AS updates_applied
    FROM u GROUP BY incident_id
)
SELECT i.incident_id, coalesce(u_status, upper(trim(i.status))) AS status, coalesce(u_owner, i.owner) AS owner,
       coalesce(u_resolved_by, i.resolved_by) AS resolved_by, last_updated_at,
       coalesce(updates_applied, 0)::BIGINT AS updates_applied
FROM incidents i LEFT JOIN last USING (incident_id)
"""

INCIDENT_BACKLOG_SQL = """
WITH u AS (SELECT DISTINCT * FROM incident_updates),
last AS (
    SELECT incident_id,
           arg_max(upper(trim(status)), (updated_at, update_id)) FILTER (WHERE status IS NOT NULL) AS u_status
    FROM u GROUP BY incident_id
)
SELECT coalesce(u_status, upper(trim(i.status))) AS status, i.severity, count(*)::BIGINT AS incidents,
       sum(i.credits_impacted) AS credits, min(i.created_at) AS oldest_created_at
FROM incidents i LEFT JOIN last USING (incident_id)
GROUP BY 1, 2
"""

INCIDENT_SUMMARY_SQL = f"""
SELECT count(*)::BIGINT AS open_incidents, count(*) FILTER (WHERE severity = 'P1')::BIGINT AS p1,
       count(*) FILTER (WHERE severity = 'P2')::BIGINT AS p2,
       coalesce(sum(coalesce(credits, 0)), 0) / greatest(count(*), 1) AS avg_credits
FROM ({INCIDENT_LIST_SQL})
"""

OPEN_INCIDENTS_SQL = SCANS_SQL + """
SELECT scan_id, 'AI-' || year(usage_time AT TIME ZONE 'UTC') || '-' || left(sha256(scan_id), 32) AS incident_id,
       usage_time AS created_at,
       CASE WHEN role_name IN ('ACCOUNTADMIN', 'SYSADMIN', 'SECURITYADMIN')
              OR hour(usage_time AT TIME ZONE 'UTC') < 8 OR hour(usage_time AT TIME ZONE 'UTC') >= 20
            THEN 'P1' ELSE 'P2' END AS severity,
       'OPEN' AS status, 'SOC_TEAM' AS owner, user_name, role_name, source AS agentic_source, request_id,
       credits::DOUBLE AS credits_impacted
FROM scans
WHERE flagged AND scan_id NOT IN (SELECT scan_id FROM incidents WHERE scan_id IS NOT NULL)
"""

# One cycle of the maintained store: new incidents, then each incident's history as an
# ordered list of (status ends the incident, when).
MAINTAIN_INCIDENT_STORE_SQL = f"""
WITH opened AS ({OPEN_INCIDENTS_SQL}),
store AS (
    SELECT incident_id, scan_id, created_at, severity, upper(trim(status)) AS status, owner, user_name, role_name,
           agentic_source, request_id, credits_impacted, resolved_at, resolved_by FROM incidents
    UNION ALL
    SELECT incident_id, scan_id, created_at, severity, status, owner, user_name, role_name, agentic_source,
           request_id, credits_impacted, NULL, NULL FROM opened
), u AS (SELECT DISTINCT * REPLACE (upper(trim(status)) AS status) FROM incident_updates),
history AS (
    SELECT incident_id, updated_at, update_id, status FROM u WHERE status IS NOT NULL
    UNION ALL
    SELECT incident_id, NULL, NULL, status FROM store
), marked AS (
    SELECT *, status IN ('RESOLVED', 'CLOSED') AS ended,
           lag(status IN ('RESOLVED', 'CLOSED')) OVER w AS was_ended,
           row_number() OVER w AS place, count(*) OVER (PARTITION BY incident_id) AS places
    FROM history WINDOW w AS (PARTITION BY incident_id ORDER BY updated_at NULLS FIRST, update_id NULLS FIRST)
), stretch AS (
    SELECT incident_id, arg_max(status, place) AS status, arg_max(ended, place) AS ended,
           max(place) FILTER (WHERE ended AND NOT coalesce(was_ended, false)) AS began_place
    FROM marked GROUP BY incident_id
), last AS (
    SELECT incident_id, arg_max(owner, (updated_at, update_id)) FILTER (WHERE owner IS NOT NULL) AS owner,
           arg_max(resolved_by, (updated_at, update_id)) FILTER (WHERE resolved_by IS NOT NULL) AS resolved_by
    FROM u GROUP BY incident_id
)
SELECT s.incident_id, s.scan_id, s.created_at, s.severity, t.status, coalesce(last.owner, s.owner) AS owner,
       s.user_name, s.role_name, s.agentic_source, s.request_id, s.credits_impacted,
       CASE WHEN NOT t.ended THEN NULL WHEN t.began_place = 1 THEN s.resolved_at ELSE m.updated_at END AS resolved_at,
       coalesce(last.resolved_by, s.resolved_by) AS resolved_by
FROM store s JOIN stretch t USING (incident_id)
LEFT JOIN marked m ON m.incident_id = s.incident_id AND m.place = t.began_place
LEFT JOIN last ON last.incident_id = s.incident_id
"""

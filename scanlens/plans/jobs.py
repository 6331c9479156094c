"""Scheduled reports: one function per report, taking a session and the folder
that holds the tables (``scan_log.parquet``, ``scan_feed.parquet``,
``incidents.parquet``, ``incident_updates.parquet``,
``compliance_snapshots.parquet``).

Each function reads what it needs, applies one operator with the report's
standard parameters and returns the result DataFrame without running it.
Periods end at ``as_of`` (default: the as-of instant of the bundled log).
Jobs that write (landing, stores, streams) put their tables in a fresh folder
under the session's shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlens.config import REPORT_AS_OF, REPORT_DAYS
from scanlens.operators import (
    behavior,
    chains,
    compliance,
    correlation,
    cost,
    coverage,
    drift,
    escalation,
    incidents,
    listings,
    risk,
    threats,
    usage,
    velocity,
)
from scanlens.operators.common import newest_tail
from scanlens.schema import COMPLIANCE_SNAPSHOTS, INCIDENT_UPDATES, INCIDENTS, SCAN_FEED
from scanlens.sources.scan_log import load_scans, read_scan_log


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per scan of the folder's scan log.

    Reports over the canonical table that ``streaming.landing`` keeps apply the
    operators to ``sources.scan_log.read_canonical`` instead."""
    return load_scans(spark, table_path(data_dir, "scan_log"))


def read_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(INCIDENTS).parquet(table_path(data_dir, "incidents"))


def read_incident_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(INCIDENT_UPDATES).parquet(table_path(data_dir, "incident_updates"))


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(COMPLIANCE_SNAPSHOTS).parquet(table_path(data_dir, "compliance_snapshots"))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(SCAN_FEED).parquet(table_path(data_dir, "scan_feed"))


# Listings and filters


def scan_window(spark, data_dir, start: datetime | None = None, end: datetime | None = None):
    end = end or REPORT_AS_OF
    start = start or end - timedelta(days=7)
    return listings.scan_window(scans(spark, data_dir), start, end)


def filter_sources(spark, data_dir, sources=("WEB", "AGENT")):
    return listings.filter_sources(scans(spark, data_dir), list(sources))


def flagged_scans(spark, data_dir, as_of=REPORT_AS_OF):
    return listings.flagged_scans(scans(spark, data_dir), as_of)


def privileged_flags(spark, data_dir, as_of=REPORT_AS_OF):
    return listings.privileged_flags(scans(spark, data_dir), as_of)


def off_hours_flags(spark, data_dir, as_of=REPORT_AS_OF):
    return listings.off_hours_flags(scans(spark, data_dir), as_of)


def tool_results(spark, data_dir):
    return usage.tool_results(scans(spark, data_dir))


def row_scope(spark, data_dir, viewer="SVC_AGENT_RUNNER", viewer_role="APP_SERVICE"):
    return listings.row_scope(scans(spark, data_dir), viewer, viewer_role)


def recent_scans(spark, data_dir, as_of=REPORT_AS_OF):
    return listings.recent_scans(scans(spark, data_dir), as_of)


def _newest(spark, data_dir, n: int, wanted=None):
    """Scans of the log's newest part, enough for its ``n`` newest wanted ones."""
    return newest_tail(scans(spark, data_dir), read_scan_log(spark, table_path(data_dir, "scan_log")), n, wanted)


def activity_feed(spark, data_dir, n: int = 25):
    return listings.activity_feed(_newest(spark, data_dir, n), n)


def incident_timeline(spark, data_dir, n: int = 12):
    return listings.incident_timeline(_newest(spark, data_dir, n, F.col("flagged")), n)


# Rollups


def usage_by_source(spark, data_dir, as_of=REPORT_AS_OF):
    return usage.usage_by_source(scans(spark, data_dir), as_of)


def hourly_trend(spark, data_dir, as_of=REPORT_AS_OF):
    return usage.hourly_trend(scans(spark, data_dir), as_of)


def daily_summary(spark, data_dir, as_of=REPORT_AS_OF):
    return usage.daily_summary(scans(spark, data_dir), as_of)


def role_audit(spark, data_dir, as_of=REPORT_AS_OF):
    return usage.role_audit(scans(spark, data_dir), as_of)


def token_breakdown(spark, data_dir, as_of=REPORT_AS_OF):
    return usage.token_breakdown(scans(spark, data_dir), as_of)


def tool_type_stats(spark, data_dir, as_of=REPORT_AS_OF):
    return usage.tool_type_stats(scans(spark, data_dir), as_of)


def request_chains(spark, data_dir, as_of=REPORT_AS_OF):
    return usage.request_chains(scans(spark, data_dir), as_of)


def chain_exposure(spark, data_dir, as_of=REPORT_AS_OF):
    return usage.chain_exposure(scans(spark, data_dir), as_of)


def hourly_summary(spark, data_dir, as_of=REPORT_AS_OF):
    return usage.hourly_summary(scans(spark, data_dir), as_of)


def headline_kpis(spark, data_dir):
    return usage.headline_kpis(scans(spark, data_dir))


def flags_by_hour_of_day(spark, data_dir):
    return usage.flags_by_hour_of_day(scans(spark, data_dir))


def distinct_sources(spark, data_dir):
    return usage.distinct_sources(read_scan_log(spark, table_path(data_dir, "scan_log")))


def top_users(spark, data_dir, as_of=REPORT_AS_OF):
    return usage.top_users(scans(spark, data_dir), as_of)


def top_cost_users(spark, data_dir):
    return usage.top_cost_users(scans(spark, data_dir))


def containment_candidates(spark, data_dir):
    return usage.containment_candidates(scans(spark, data_dir))


# Cost


def cost_projection(spark, data_dir, days=REPORT_DAYS):
    return cost.cost_projection(scans(spark, data_dir), days)


def chargeback_by_role(spark, data_dir):
    return cost.chargeback_by_role(scans(spark, data_dir))


def chargeback_by_source(spark, data_dir):
    return cost.chargeback_by_source(scans(spark, data_dir))


def monthly_team_chargeback(spark, data_dir):
    return cost.monthly_team_chargeback(scans(spark, data_dir))


def scan_coverage(spark, data_dir, as_of=REPORT_AS_OF):
    return coverage.scan_coverage(scans(spark, data_dir), as_of)


def privilege_escalations(spark, data_dir):
    return escalation.privilege_escalations(scans(spark, data_dir))


def cache_efficiency(spark, data_dir):
    return cost.cache_efficiency(scans(spark, data_dir))


def cache_by_source(spark, data_dir, as_of=REPORT_AS_OF):
    return cost.cache_by_source(scans(spark, data_dir), as_of)


def credit_trend(spark, data_dir, as_of=REPORT_AS_OF):
    return cost.credit_trend(scans(spark, data_dir), as_of)


def credit_forecast(spark, data_dir, as_of=REPORT_AS_OF):
    return cost.credit_forecast(scans(spark, data_dir), as_of)


# Velocity and behaviour


def velocity_alerts(spark, data_dir):
    return velocity.velocity_alerts(scans(spark, data_dir))


def velocity_spikes(spark, data_dir, as_of=REPORT_AS_OF):
    return velocity.velocity_spikes(scans(spark, data_dir), as_of)


def velocity_tiers(spark, data_dir):
    return velocity.velocity_tiers(scans(spark, data_dir))


def user_behavior(spark, data_dir):
    return behavior.user_behavior(scans(spark, data_dir))


def behavior_summary(spark, data_dir):
    return behavior.behavior_summary(behavior.user_behavior(scans(spark, data_dir)))


def user_risk_scores(spark, data_dir, as_of=REPORT_AS_OF):
    return behavior.user_risk_scores(scans(spark, data_dir), as_of)


def user_risk_ranking(spark, data_dir, as_of=REPORT_AS_OF):
    return behavior.user_risk_ranking(scans(spark, data_dir), as_of)


def correlated_users(spark, data_dir, as_of=REPORT_AS_OF):
    return behavior.correlated_users(scans(spark, data_dir), as_of)


# Drift


def midpoint_drift(spark, data_dir):
    return drift.midpoint_drift(scans(spark, data_dir))


def source_shift(spark, data_dir):
    return drift.source_shift(scans(spark, data_dir))


def role_drift(spark, data_dir):
    return drift.role_drift(scans(spark, data_dir))


def week_over_week(spark, data_dir, as_of=REPORT_AS_OF):
    return drift.week_over_week(scans(spark, data_dir), as_of)


# Threats


def technique_detections(spark, data_dir, as_of=REPORT_AS_OF):
    return threats.technique_detections(scans(spark, data_dir), as_of)


def technique_detections_by_tool(spark, data_dir, as_of=REPORT_AS_OF):
    return threats.technique_detections_by_tool(scans(spark, data_dir), as_of)


def technique_matrix(spark, data_dir):
    return threats.technique_matrix(scans(spark, data_dir))


def technique_coverage(spark, data_dir):
    return threats.technique_coverage(threats.technique_matrix(scans(spark, data_dir)))


# Risk


def executive_risk(spark, data_dir, days=REPORT_DAYS):
    return risk.executive_risk(scans(spark, data_dir), days)


def risk_breakdown(spark, data_dir, days=REPORT_DAYS):
    return risk.risk_breakdown(scans(spark, data_dir), days)


def enterprise_risk(spark, data_dir, as_of=REPORT_AS_OF):
    return risk.enterprise_risk(scans(spark, data_dir), as_of)


def executive_risk_by_group(spark, data_dir):
    return risk.executive_risk_by_group(scans(spark, data_dir))


def enterprise_risk_by_group(spark, data_dir):
    return risk.enterprise_risk_by_group(scans(spark, data_dir))


def recommendations(spark, data_dir, days=REPORT_DAYS):
    s = scans(spark, data_dir)
    return risk.recommendations(risk.executive_risk(s, days), drift.midpoint_drift(s))


# Compliance


def daily_compliance(spark, data_dir, as_of=REPORT_AS_OF):
    return compliance.daily_compliance(scans(spark, data_dir), as_of)


def weekly_controls(spark, data_dir, as_of=REPORT_AS_OF):
    return compliance.weekly_controls(scans(spark, data_dir), as_of)


def compliance_controls(spark, data_dir, days=REPORT_DAYS):
    return compliance.compliance_controls(scans(spark, data_dir), days)


def control_summary(spark, data_dir, days=REPORT_DAYS):
    return compliance.control_summary(compliance.compliance_controls(scans(spark, data_dir), days))


def audit_digest(spark, data_dir):
    return compliance.audit_digest(read_scan_log(spark, table_path(data_dir, "scan_log")))


def compliance_snapshot(spark, data_dir, as_of=REPORT_AS_OF):
    return compliance.compliance_snapshot(scans(spark, data_dir), as_of)


def snapshot_audit(spark, data_dir):
    raw = read_scan_log(spark, table_path(data_dir, "scan_log"))
    return compliance.snapshot_audit(scans(spark, data_dir), raw, read_snapshots(spark, data_dir))


# Incidents


def incident_list(spark, data_dir, as_of=REPORT_AS_OF, n: int = 20):
    return incidents.incident_list(_newest(spark, data_dir, n, F.col("flagged")), as_of, n)


def incident_summary(spark, data_dir, as_of=REPORT_AS_OF):
    return incidents.incident_summary(incident_list(spark, data_dir, as_of))


def merge_incident_updates(spark, data_dir, folder: str | None = None):
    """Apply the updates to the incident store, written below ``folder``."""
    from scanlens.session import new_work_dir
    from scanlens.sources.stores import merge_updates

    folder = folder or new_work_dir(spark, "merged-incidents")
    merged = merge_updates(spark, read_incidents(spark, data_dir), read_incident_updates(spark, data_dir), folder)
    return merged.select("incident_id", "status", "owner", "resolved_by", "last_updated_at", "updates_applied")


def maintain_incident_store(spark, data_dir, store: str | None = None):
    """One cycle of the incident store in the folder ``store`` (a new one by default),
    which starts from the folder's incidents; returns the store."""
    from scanlens.session import new_work_dir
    from scanlens.sources.stores import maintain_incidents

    store = store or new_work_dir(spark, "incident-store")
    maintained = maintain_incidents(scans(spark, data_dir), read_incident_updates(spark, data_dir), store, read_incidents(spark, data_dir))
    return maintained.select(
        "incident_id", "scan_id", "created_at", "severity", "status", "owner", "user_name", "role_name", "agentic_source",
        "request_id", "credits_impacted", "resolved_at", "resolved_by",
    )


def incident_response_times(spark, data_dir):
    from scanlens.operators.response import incident_response_times as response_times

    return response_times(read_incidents(spark, data_dir), read_incident_updates(spark, data_dir))


def incident_backlog(spark, data_dir):
    return incidents.incident_backlog(read_incidents(spark, data_dir), read_incident_updates(spark, data_dir))


# Chains


def request_chain_roots(spark, data_dir):
    return chains.request_chain_roots(read_scan_log(spark, table_path(data_dir, "scan_log")))


def chain_depth_profile(spark, data_dir):
    s = scans(spark, data_dir)
    return chains.chain_depth_profile(s, request_chain_roots(spark, data_dir))


def attack_chains(spark, data_dir):
    return chains.attack_chains(scans(spark, data_dir), request_chain_roots(spark, data_dir))


def cross_account_attacks(spark, data_dir):
    return correlation.cross_account_attacks(normalize_scans(spark, data_dir))


def user_hour_heatmap(spark, data_dir):
    return behavior.user_hour_heatmap(scans(spark, data_dir))


# Landing, stores and streams


def ingest_scan_log(spark, data_dir, stream: bool = True):
    """Land the scan log into a fresh canonical table (as a stream of its files
    by default) and return the table."""
    from scanlens.session import new_work_dir
    from scanlens.streaming import landing

    work = new_work_dir(spark, "ingest")
    source = table_path(data_dir, "scan_log")
    table, quarantine = f"{work}/scans", f"{work}/quarantine"
    if stream:
        landing.stream_scan_log(spark, source, table, quarantine, f"{work}/checkpoint")
    else:
        landing.land_scan_log(spark, source, table, quarantine)
    return landing.read_landed(spark, table)


def ingest_scan_feed(spark, data_dir, table: str | None = None):
    """Append the feed's scans to the canonical ``table`` (a fresh one by default) and
    return them as decoded."""
    from scanlens.session import new_work_dir, written_once
    from scanlens.sources.scan_feed import decode_feed
    from scanlens.streaming.landing import land_feed

    decoded = written_once(decode_feed(read_feed(spark, data_dir)), "decoded-feed")
    land_feed(decoded, table or f"{new_work_dir(spark, 'feed')}/scans")
    return decoded


def bad_feed_rows(spark, data_dir):
    from scanlens.sources import scan_feed

    return scan_feed.bad_feed_rows(read_feed(spark, data_dir))


def normalize_scans(spark, data_dir):
    from scanlens.sources.scan_feed import decode_feed
    from scanlens.streaming.landing import canonical, earliest_delivery, invalid_reason

    cols = ["scan_id", "user_name", "request_id", "parent_request_id", "source", "usage_time", "credits", "tokens",
            "token_detail", "tool_results", "flagged", "role_name"]
    raw = read_scan_log(spark, table_path(data_dir, "scan_log"))
    log = earliest_delivery(canonical(raw.where(invalid_reason().isNull())))
    log = log.withColumn("credits", F.col("credits").cast("double")).select(F.lit("log").alias("origin"), *cols)
    feed = decode_feed(read_feed(spark, data_dir)).select(F.lit("feed").alias("origin"), *cols)
    return log.unionByName(feed)


def open_incidents(spark, data_dir, store: str | None = None):
    """Open incidents for flagged scans that the store lacks, append them, and return
    the appended rows.

    ``store`` is the folder of the incident store, which the folder's incidents found
    when it is new; a second run on it appends nothing.  Without it, each run starts
    a store of its own."""
    from scanlens.session import new_work_dir
    from scanlens.sources.stores import append_incidents
    from scanlens.streaming.landing import read_table

    work = new_work_dir(spark, "incidents")
    store = store or f"{work}/store"
    if read_table(spark, store) is None:
        read_incidents(spark, data_dir).write.parquet(store)
    incidents.open_incidents(scans(spark, data_dir), spark.read.parquet(store)).write.parquet(f"{work}/appended")
    appended = spark.read.parquet(f"{work}/appended")
    append_incidents(appended, store)
    return appended


def weekly_compliance_snapshot(spark, data_dir):
    """Snapshots of every week ending Monday 06:00 UTC, written to a copy of the
    snapshot store (replacing stored rows of the same period); returns the
    computed weeks."""
    from scanlens.session import new_work_dir
    from scanlens.sources import stores

    work = new_work_dir(spark, "snapshots")
    store = f"{work}/store"
    stores.write_snapshots(read_snapshots(spark, data_dir), store)
    weeks = compliance.weekly_snapshots(scans(spark, data_dir))
    weeks.write.parquet(f"{work}/computed")
    computed = spark.read.parquet(f"{work}/computed")
    stores.write_snapshots(stores.snapshot_store_rows(computed), store)
    return computed.select(*compliance.SNAPSHOT_OUTPUT)


def _refresh(spark, data_dir, summary):
    from scanlens.session import new_work_dir
    from scanlens.streaming.refresh import run_refresh

    return run_refresh(spark, table_path(data_dir, "scan_log"), new_work_dir(spark, "refresh"), summaries=(summary,))


def hourly_summary_refresh(spark, data_dir, as_of=REPORT_AS_OF):
    from scanlens.streaming.refresh import read_hourly_summary

    return read_hourly_summary(spark, _refresh(spark, data_dir, "hourly")["hourly"], as_of)


def user_risk_refresh(spark, data_dir, as_of=REPORT_AS_OF):
    from scanlens.streaming.refresh import read_user_risk

    return read_user_risk(spark, _refresh(spark, data_dir, "user_risk")["user_risk"], as_of)


def alert_outbox(spark, data_dir):
    from scanlens.streaming.refresh import read_outbox

    return read_outbox(spark, _refresh(spark, data_dir, "alerts")["outbox"])


def compact_standing_tables(spark, data_dir, as_of=REPORT_AS_OF, batches: int = 3, compact_every: int = 1):
    """Stream the log in several batches, in landing order, into the three standing
    tables, which are compacted on the way; returns their inventory."""
    from scanlens.session import new_work_dir
    from scanlens.streaming.refresh import run_refresh, standing_inventory

    work = new_work_dir(spark, "standing")
    raw = read_scan_log(spark, table_path(data_dir, "scan_log"))
    shares = [i / batches for i in range(1, batches)]
    cuts = raw.agg(F.percentile_approx(F.unix_micros("loaded_at"), shares)).first()[0] if shares else None
    # A batch is all files that have come since the last one, so it may be of any size.
    batch = F.lit(0)
    for cut in cuts or []:
        batch = batch + F.coalesce(F.col("loaded_at") > F.timestamp_micros(F.lit(cut)), F.lit(False)).cast("int")
    for number in range(batches if cuts else 1):
        raw.where(batch == number).write.mode("append").parquet(f"{work}/log")
        paths = run_refresh(spark, f"{work}/log", f"{work}/tables", compact_every=compact_every)
    return standing_inventory(spark, paths, as_of)


def alert_episodes(spark, data_dir):
    from scanlens.streaming.refresh import read_episodes

    return read_episodes(spark, _refresh(spark, data_dir, "alerts")["episodes"])


def alert_backtest(spark, data_dir):
    from scanlens.operators.backtest import alert_backtest as backtest

    return backtest(scans(spark, data_dir))


def baseline_deviation(spark, data_dir, as_of=REPORT_AS_OF):
    return behavior.baseline_deviation(scans(spark, data_dir), as_of)


def _minutes(spark, data_dir):
    from scanlens.operators import alerts

    return alerts.minute_counters(scans(spark, data_dir))


def alert_circuit_breaker(spark, data_dir):
    from scanlens.operators import alerts

    return alerts.alert_circuit_breaker(_minutes(spark, data_dir))


def alert_privileged_flag(spark, data_dir):
    from scanlens.operators import alerts

    return alerts.alert_privileged_flag(_minutes(spark, data_dir))


def alert_off_hours(spark, data_dir):
    from scanlens.operators import alerts

    return alerts.alert_off_hours(_minutes(spark, data_dir))


def alert_daily_budget(spark, data_dir):
    from scanlens.operators import alerts

    return alerts.alert_daily_budget(_minutes(spark, data_dir))


def alert_mass_injection(spark, data_dir):
    from scanlens.operators import alerts

    return alerts.alert_mass_injection(_minutes(spark, data_dir))


def alert_velocity(spark, data_dir):
    from scanlens.operators import alerts

    return alerts.alert_velocity(alerts.user_bucket_counts(scans(spark, data_dir)))


def export_scans_csv(spark, data_dir, as_of=REPORT_AS_OF, days: int = 3):
    """Export three days of scans as CSV and return the files read back."""
    from scanlens.session import new_work_dir
    from scanlens.sources import stores

    work = new_work_dir(spark, "export")
    rows = listings.period(scans(spark, data_dir), as_of - timedelta(days=days), as_of, end_inclusive=True)
    stores.export_csv(rows, f"{work}/csv")
    return stores.read_exported_csv(spark, f"{work}/csv")


def restore_scans_csv(spark, data_dir, folder: str | None = None):
    """Archive the landed scans as CSV below ``folder`` and load the archive back into a
    canonical table, which is returned."""
    from scanlens.session import new_work_dir
    from scanlens.sources import archive

    folder = folder or new_work_dir(spark, "archive")
    archive.write_archive(ingest_scan_log(spark, data_dir, stream=False), f"{folder}/csv")
    return archive.restore_archive(spark, f"{folder}/csv", f"{folder}/scans", f"{folder}/quarantine")


def late_arrivals(spark, data_dir, table: str | None = None):
    """Write the late scans to ``table``, for a batch replay, and return them."""
    from scanlens.operators.lateness import late_arrivals as late
    from scanlens.session import new_work_dir

    table = table or f"{new_work_dir(spark, 'late')}/late_scans"
    late(scans(spark, data_dir)).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


def dashboard_metrics(spark, data_dir, as_of=REPORT_AS_OF, days: int = REPORT_DAYS, sources=None):
    from scanlens.plans.dashboard import dashboard_metrics as board

    return board(scans(spark, data_dir), as_of - timedelta(days=days), as_of, sources, days)


def compliance_report(spark, data_dir, as_of=REPORT_AS_OF, days: int = REPORT_DAYS):
    from scanlens.plans.report import compliance_report as report

    raw = read_scan_log(spark, table_path(data_dir, "scan_log"))
    return report(scans(spark, data_dir), raw, as_of - timedelta(days=days), as_of)


def sql_views(spark, data_dir, as_of=REPORT_AS_OF):
    from scanlens.plans.views import view_catalog

    return view_catalog(scans(spark, data_dir), as_of)

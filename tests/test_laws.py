"""Laws that hold on the bundled tables, including the odd copy with NULLs,
repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from scanlens.config import REPORT_AS_OF
from scanlens.operators.common import last
from scanlens.plans import jobs

FOLDERS = ("sf0.01", "odd")


@pytest.fixture(params=FOLDERS)
def data(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} is not present")
    return path


def test_rollups_add_up(spark, data):
    scans = jobs.scans(spark, data)
    month = last(scans, REPORT_AS_OF, 30).count()
    assert jobs.hourly_summary(spark, data).agg(F.sum("scan_count")).first()[0] == month
    assert jobs.daily_summary(spark, data).agg(F.sum("total_scans")).first()[0] == month
    assert jobs.usage_by_source(spark, data).agg(F.sum("scan_count")).first()[0] == last(
        scans, REPORT_AS_OF, 7).count()
    assert jobs.headline_kpis(spark, data).first().total_scans == scans.count()
    assert scans.select("scan_id").distinct().count() == scans.count()


def test_tool_results_rows_equal_array_sizes(spark, data):
    scans = jobs.scans(spark, data)
    expected = scans.agg(F.sum(F.coalesce(F.size("tool_results"), F.lit(0)))).first()[0]
    assert jobs.tool_results(spark, data).count() == expected


def test_backlog_covers_every_incident(spark, data):
    incidents = jobs.read_incidents(spark, data).count()
    assert jobs.incident_backlog(spark, data).agg(F.sum("incidents")).first()[0] == incidents
    assert jobs.merge_incident_updates(spark, data).count() == incidents


def test_shares_and_normalised_counts(spark, data):
    shift = jobs.source_shift(spark, data).agg(F.sum("first_share"), F.sum("second_share")).first()
    assert abs(shift[0] - 100) < 1e-9 and abs(shift[1] - 100) < 1e-9
    feed_rows = jobs.read_feed(spark, data).distinct().count()
    log_ids = jobs.scans(spark, data).count()
    assert jobs.normalize_scans(spark, data).count() == feed_rows + log_ids
    controls = jobs.control_summary(spark, data).first()
    assert controls.passes + controls.failures == controls.controls == 6


def test_outbox_is_the_union_of_the_rules(spark, data):
    rules = ["alert_circuit_breaker", "alert_privileged_flag", "alert_velocity", "alert_off_hours",
             "alert_daily_budget", "alert_mass_injection"]
    expected = sum(getattr(jobs, r)(spark, data).count() for r in rules)
    outbox = jobs.alert_outbox(spark, data)
    assert outbox.count() == expected
    assert outbox.select("rule", "tick").distinct().count() == expected


def test_unreadable_feed_rows_are_the_quarantined_ones(spark, data):
    decoded = jobs.ingest_scan_feed(spark, data)
    bad = jobs.bad_feed_rows(spark, data)
    assert decoded.where(~F.col("json_ok")).count() == bad.count()
    assert decoded.count() == jobs.read_feed(spark, data).distinct().count()
    assert decoded.select("scan_id").distinct().count() == decoded.count()


def test_csv_export_round_trips_the_scans(spark, data):
    from datetime import timedelta

    from scanlens.schema import CREDIT_DETAIL, TOKEN_DETAIL, TOOL_RESULTS
    from scanlens.sources.scan_log import period
    from scanlens.sources.stores import EXPORT_COLUMNS

    back = jobs.export_scans_csv(spark, data)
    decoded = back.select(
        *[
            F.from_json(c, {"token_detail": TOKEN_DETAIL, "credit_detail": CREDIT_DETAIL,
                            "tool_results": TOOL_RESULTS}[c]).alias(c)
            if c in ("token_detail", "credit_detail", "tool_results") else F.col(c)
            for c in EXPORT_COLUMNS
        ]
    )
    source = period(jobs.scans(spark, data), REPORT_AS_OF - timedelta(days=3), REPORT_AS_OF,
                    end_inclusive=True).select(*EXPORT_COLUMNS)
    assert decoded.count() == source.count() > 0
    assert decoded.exceptAll(source).count() == 0
    assert source.exceptAll(decoded).count() == 0


def test_reapplying_incident_updates_changes_nothing(spark, data):
    from scanlens.operators.incidents import STORE_COLUMNS, apply_incident_updates

    incidents = jobs.read_incidents(spark, data)
    updates = jobs.read_incident_updates(spark, data)
    once = apply_incident_updates(incidents, updates)
    twice = apply_incident_updates(once.select(*STORE_COLUMNS), updates)
    assert once.count() == incidents.count()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_audit_digest_ignores_order_and_partitioning(spark, data):
    from scanlens.operators.compliance import audit_digest
    from scanlens.sources.scan_log import read_scan_log

    raw = read_scan_log(spark, jobs.table_path(data, "scan_log"))
    d = audit_digest(raw).first().digest
    assert audit_digest(raw.repartition(13).orderBy(F.desc("loaded_at"))).first().digest == d
    assert audit_digest(raw.unionByName(raw.limit(1))).first().digest != d

"""Jobs that write tables: any layout of the log, empty logs, late rows and reruns.

All scans, users and updates here are made up for the tests.
"""

from __future__ import annotations

import glob
import os
import re
import shutil
from datetime import timedelta

import pytest
from builders import NOW, raw_log, scan, scans_of
from pyspark.sql import functions as F

from scanlens.config import REPORT_AS_OF
from scanlens.plans import jobs, views
from scanlens.schema import SCAN_FEED
from scanlens.sources import scan_feed, stores
from scanlens.streaming import refresh

STREAMED = [jobs.ingest_scan_log, jobs.hourly_summary_refresh, jobs.user_risk_refresh, jobs.alert_outbox]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _log(flag_every):
    start = REPORT_AS_OF - timedelta(days=2)
    return [scan(i, start + timedelta(minutes=7 * i), user=f"USER_{i % 4}", flagged=i % flag_every == 0) for i in range(120)]


def test_streamed_jobs_read_a_file_and_a_folder_alike(spark, scratch):
    raw_log(spark, _log(3)).coalesce(1).write.parquet(f"{scratch}/written")
    os.mkdir(f"{scratch}/one")
    (part,) = glob.glob(f"{scratch}/written/part-*")
    shutil.copy(part, f"{scratch}/one/scan_log.parquet")
    raw_log(spark, _log(3)).repartition(4).write.parquet(f"{scratch}/many/scan_log.parquet")
    for job in STREAMED:
        one, many = _rows(job(spark, f"{scratch}/one")), _rows(job(spark, f"{scratch}/many"))
        assert one and one == many, job.__name__


def test_streamed_jobs_on_an_empty_log(spark, scratch):
    raw_log(spark, []).write.parquet(f"{scratch}/scan_log.parquet")
    for job in STREAMED:
        assert job(spark, scratch).count() == 0


def test_outbox_without_a_firing(spark, scratch):
    raw_log(spark, [scan(1, REPORT_AS_OF - timedelta(hours=14))]).write.parquet(f"{scratch}/scan_log.parquet")
    assert jobs.alert_outbox(spark, scratch).count() == 0


def test_a_firing_that_late_rows_withdraw_leaves_the_outbox(spark, scratch):
    noon = NOW.replace(hour=12)
    flags = [scan(i, noon + timedelta(seconds=i), flagged=True) for i in range(12)]
    calm = [scan(100 + i, noon + timedelta(seconds=i % 50)) for i in range(400)]
    paths = None
    for rows in (flags, calm):
        raw_log(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        paths = refresh.run_refresh(spark, f"{scratch}/log", f"{scratch}/work", summaries=("alerts",))
        fired = {r.rule for r in refresh.read_outbox(spark, paths["outbox"]).collect()}
        assert ("circuit_breaker" in {re.sub("^alert_", "", r) for r in fired}) == (rows is flags)


def test_clocks_that_run_ahead_do_not_move_the_scores(spark, scratch):
    ahead = scan(2, NOW + timedelta(hours=30)) | {"loaded_at": NOW}
    raw_log(spark, [*(scan(10 + i, NOW - timedelta(minutes=5 + i)) for i in range(20)), ahead]).write.parquet(f"{scratch}/log")
    paths = refresh.run_refresh(spark, f"{scratch}/log", f"{scratch}/work", summaries=("user_risk",))
    as_of = refresh.read_latest_scores(spark, paths["user_risk_scores"]).select(F.unix_micros("as_of")).first()[0]
    assert as_of == int((NOW + timedelta(minutes=10)).timestamp()) * 1_000_000


@pytest.mark.parametrize(
    ("text", "items", "good"),
    [
        ('\n [{"tool_type": "web_search"}]', 1, True),
        ('\t{"tool_type": "web_search"}\r\n', 1, True),
        ("\t", 0, True),
        ("{'tool_type': 'web_search'}", 0, False),
        ('{"tool_type": "web_search"} junk', 0, False),
        ('[{"tool_type": "web_search"}] junk', 0, False),
        ('{"tool_type": "a"}, {"tool_type": "b"}', 0, False),
        ('{"tool_type": "a"}] junk', 0, False),
        ('{"tool_type": "a"}]', 0, False),
        ('[{"tool_type": "a"}]]', 0, False),
        ('[{"tool_type": "a"}], [', 0, False),
        ('["{\\"tool_type\\": \\"a\\"}] junk"]', 0, False),
        ('["{\\"tool_type\\": \\"a\\"}"]', 1, True),
        ("[]", 0, True),
    ],
)
def test_only_valid_json_is_decoded(spark, text, items, good):
    row = dict.fromkeys(SCAN_FEED.fieldNames()) | {"request_id": "R1", "guardrail_results": text}
    feed = spark.createDataFrame([tuple(row[f] for f in SCAN_FEED.fieldNames())], SCAN_FEED)
    decoded = scan_feed.decode_feed(feed).first()
    assert (len(decoded.tool_results), decoded.json_ok) == (items, good)
    assert scan_feed.bad_feed_rows(feed).count() == (not good)


def test_an_export_gives_the_scans_back(spark, scratch):
    item = {"tool_use_id": "T1", "tool_type": "web_search", "indirect_prompt_injection": None, "token_count": 3}
    rows = [scan(1, NOW, user="  A, \"B\"\n ", items=[item]), scan(2, NOW, user="", items=[]), scan(3, NOW, user=None)]
    original = scans_of(spark, rows)
    stores.export_csv(original, f"{scratch}/csv")
    restored = stores.restore_scans(spark, f"{scratch}/csv")
    assert _rows(restored) == _rows(original.select(*stores.EXPORT_COLUMNS))


def test_views_hold_what_their_operators_compute(spark, sf0001):
    from scanlens.operators import risk, usage

    scans = jobs.scans(spark, sf0001)
    assert set(views.register_views(scans, REPORT_AS_OF)) == set(views.VIEW_NAMES)
    assert _rows(spark.table("enterprise_risk")) == _rows(risk.enterprise_risk(scans, REPORT_AS_OF))
    assert _rows(spark.table("hourly_usage_summary")) == _rows(usage.hourly_summary(scans, REPORT_AS_OF))

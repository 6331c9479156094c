"""Alert episodes under late scans, thresholds replayed, and users against their own past.

All scans and users here are made up for the tests.
"""

from __future__ import annotations

import statistics
from datetime import timedelta

from builders import NOW, raw_log, scan, scans_of

from scanlens.config import REPORT_AS_OF
from scanlens.operators import alerts
from scanlens.operators.backtest import alert_backtest
from scanlens.operators.behavior import baseline_deviation
from scanlens.streaming import refresh

MIDNIGHT = NOW.replace(hour=0)


def _burst(first, start, minutes):
    """Flagged scans under a privileged role, one each minute."""
    return [scan(first + i, start + timedelta(minutes=i), flagged=True, role="SYSADMIN") for i in range(minutes)]


def _rows(df):
    return sorted(tuple(row) for row in df.collect())


def test_late_scans_join_two_episodes_across_midnight(spark, scratch):
    early, late = _burst(0, MIDNIGHT - timedelta(minutes=50), 20), _burst(100, MIDNIGHT + timedelta(minutes=10), 20)
    between = _burst(200, MIDNIGHT - timedelta(minutes=30), 40)
    seen, episodes = [], []
    for batch in (late, early, between, between[:3]):
        seen += [row for row in batch if row not in seen]
        raw_log(spark, batch).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        paths = refresh.run_refresh(spark, f"{scratch}/log", f"{scratch}/work", summaries=("alerts",))
        kept = refresh.read_episodes(spark, paths["episodes"])
        outbox = refresh.read_outbox(spark, paths["outbox"])
        assert _rows(kept) == _rows(alerts.alert_episodes(outbox))
        assert kept.groupBy().sum("firings").first()[0] == outbox.count()
        episodes.append(kept.where("rule = 'privileged_flag'").collect())
    assert [len(found) for found in episodes] == [1, 2, 1, 1]
    (joined,) = episodes[-1]
    assert joined.ended_at - joined.started_at == timedelta(minutes=80) and joined.firings == 17 and joined.peak == 10


def test_replayed_thresholds(spark):
    rows = [scan(i, NOW + timedelta(minutes=3 * i), user=f"U{i % 3}", flagged=i % 7 == 0) for i in range(900)]
    rows += [scan(5000 + i, NOW + timedelta(hours=20, seconds=i), user="U1", flagged=i % 3 == 0) for i in range(200)]
    scans = scans_of(spark, rows)
    found = alert_backtest(scans).collect()
    assert len(found) == 46 + 17
    by_rule = {rule: {row.threshold: row for row in found if row.rule == rule} for rule in ("circuit_breaker", "velocity")}
    for thresholds in by_rule.values():
        in_order = [thresholds[x] for x in sorted(thresholds)]
        for name in ("firings", "days", "flags_caught"):
            assert all(a[name] >= b[name] for a, b in zip(in_order, in_order[1:], strict=False))
    assert by_rule["circuit_breaker"][15].firings == alerts.alert_circuit_breaker(alerts.minute_counters(scans)).count() > 0
    assert by_rule["velocity"][3].firings == alerts.alert_velocity(alerts.user_bucket_counts(scans)).count() > 0
    ticks = [row.tick for row in alerts.alert_circuit_breaker(alerts.minute_counters(scans)).collect()]
    times = [row["usage_time"].replace(tzinfo=None) for row in rows if row["flagged"]]
    assert by_rule["circuit_breaker"][15].flags_caught == sum(any(t - timedelta(hours=1) <= at < t for t in ticks) for at in times)


def test_replay_of_an_empty_log(spark):
    assert {(row.firings, row.days, row.flags_caught) for row in alert_backtest(scans_of(spark, [])).collect()} == {(0, 0, 0)}


def test_users_who_are_new_silent_or_steady(spark):
    week, rows = timedelta(days=7), []
    for k in range(13):
        rows += [scan(100 * k + i, REPORT_AS_OF - week * k - timedelta(hours=12, minutes=i), user="STEADY", tokens=7) for i in range(5)]
    rows += [scan(9000 + i, REPORT_AS_OF - timedelta(hours=13 + i), user="NEW", flagged=True) for i in range(4)]
    rows += [scan(9100 + i, REPORT_AS_OF - week * 3 - timedelta(hours=13), user="SILENT") for i in range(36)]
    rows += [scan(9200, REPORT_AS_OF - week * 13, user="EDGE"), scan(9201, REPORT_AS_OF - week * 13 - timedelta(microseconds=1), user="TOO_OLD"), scan(9202, REPORT_AS_OF, user="TOO_NEW")]
    found = {row.user_name: row for row in baseline_deviation(scans_of(spark, rows), REPORT_AS_OF).collect()}
    assert set(found) == {"STEADY", "NEW", "SILENT", "EDGE"}
    assert found["STEADY"].deviation == 0
    assert (found["NEW"].scans_z, found["NEW"].flags_z, found["NEW"].tokens_z) == (4, 4, 400)
    silent = [36] + [0] * 11
    assert abs(found["SILENT"].scans_z + statistics.mean(silent) / statistics.stdev(silent)) < 1e-12
    assert found["EDGE"].scans_z == -1 / 12

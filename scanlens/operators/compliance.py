"""Compliance: daily figures, control checks, snapshots and the audit digest.

The ordered request-id digest of a snapshot is one SHA-256 over the period's
ids in time order, which no engine can split: many tasks sort the ids, and only
the hashing of each period runs in one (``ordered_digests``).  ``audit_digest`` is the
order-free digest that needs no such pass.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanlens.config import DEFAULT, Settings
from scanlens.functions import (
    count_true,
    flagged,
    micros,
    off_hours,
    privileged,
    round_half_away,
    round_half_even,
    utc_date,
)
from scanlens.functions.calendar import MICROS_PER_DAY, MICROS_PER_HOUR
from scanlens.operators.common import last
from scanlens.session import written_once
from scanlens.sources.scan_log import SCANS_SQL


def daily_compliance(scans: DataFrame, as_of: datetime, days: int = 90, cfg: Settings = DEFAULT) -> DataFrame:
    """Per UTC day: volume, users, roles, credits, flags and a pass or violation status."""
    is_flag = flagged()
    agg = last(scans, as_of, days).groupBy(utc_date("usage_time").alias("report_date")).agg(
        F.count("*").alias("total_scans"),
        F.count_distinct("user_name").alias("unique_users"),
        F.count_distinct("role_name").alias("unique_roles"),
        F.sum("credits").alias("daily_credits"),
        count_true(is_flag).alias("flags"),
        count_true(is_flag & privileged(cfg=cfg)).alias("privileged_flags"),
        count_true(is_flag & off_hours(cfg=cfg)).alias("off_hours_flags"),
    )
    return agg.select(
        "report_date",
        "total_scans",
        "unique_users",
        "unique_roles",
        "daily_credits",
        "flags",
        round_half_away(F.col("flags") * 100.0 / F.col("total_scans"), 4).alias("flag_rate"),
        "privileged_flags",
        "off_hours_flags",
        F.when(F.col("flags") == 0, "ALL_PASS").otherwise("HAS_VIOLATIONS").alias("compliance_status"),
    ).orderBy(F.desc("report_date"))


def _control_counters(scans: DataFrame, cfg: Settings) -> DataFrame:
    is_flag = flagged()
    return scans.agg(
        F.count("*").alias("n"),
        count_true(is_flag).alias("f"),
        count_true(is_flag & privileged(cfg=cfg)).alias("p"),
        count_true(is_flag & off_hours(cfg=cfg)).alias("o"),
        F.coalesce(F.sum("credits").cast("double"), F.lit(0.0)).alias("c"),
    )


def _control(name, status, value, framework, description, evidence, **extra) -> Column:
    fields = [
        F.lit(name).alias("control"),
        status.alias("status"),
        value.cast("double").alias("value"),
        F.lit(framework).alias("framework"),
    ]
    fields += [v.alias(k) for k, v in extra.items()]
    fields += [F.lit(description).alias("description"), evidence.alias("evidence")]
    return F.struct(*fields)


def weekly_controls(scans: DataFrame, as_of: datetime, days: int = 7, cfg: Settings = DEFAULT) -> DataFrame:
    """Five controls measured over the trailing week; NO DATA throughout when
    the week holds no scan."""
    rate = F.try_divide(F.col("f") * 100.0, F.col("n").cast("double"))
    daily = F.col("c") / float(days)

    def status(ok: Column) -> Column:
        return F.when(F.col("n") == 0, "NO DATA").when(ok, "PASS").otherwise("FAIL")

    rows = F.array(
        _control("PAM-001", status(F.col("p") == 0), F.col("p"), "SOX / ISAE 3402",
                 "No flagged scan under a privileged role",
                 F.format_string("%d privileged flags", F.col("p"))),
        _control("SEC-001", status(rate < cfg.breaker_pct), round_half_away(rate, 2), "NIST AI RMF",
                 "Flag rate below the circuit-breaker threshold",
                 F.format_string("flag rate %.2f %%", round_half_away(rate, 2))),
        _control("FIN-001", status(daily < cfg.daily_budget), round_half_away(daily, 6), "Internal Risk",
                 "Mean daily credits below the budget",
                 F.format_string("%.6f credits per day", round_half_away(daily, 6))),
        _control("ACC-001", status(F.col("o") == 0), F.col("o"), "ISO 27001 / PCI-DSS",
                 "No flagged scan outside business hours",
                 F.format_string("%d off-hours flags", F.col("o"))),
        _control("GOV-001", status(F.lit(True)), F.col("n"), "EU AI Act / DORA",
                 "Agent tool calls are logged and scanned",
                 F.format_string("%d scans logged", F.col("n"))),
    )
    return _control_counters(last(scans, as_of, days), cfg).select(F.inline(rows))


def compliance_controls(scans: DataFrame, days: float, cfg: Settings = DEFAULT) -> DataFrame:
    """The dashboard's six controls over the scans handed in.  GOV-001 and
    RET-001 always pass and are marked as not measured."""
    rate = F.when(F.col("n") > 0, F.col("f") * 100.0 / F.col("n")).otherwise(0.0)
    daily = F.col("c") / float(max(days, 1))

    def status(ok: Column) -> Column:
        return F.when(ok, "PASS").otherwise("FAIL")

    yes, no = F.lit(True), F.lit(False)
    rows = F.array(
        _control("PAM-001", status(F.col("p") == 0), F.col("p"), "SOX / ISAE 3402",
                 "No flagged scan under a privileged role",
                 F.format_string("%d privileged flags", F.col("p")), measured=yes),
        _control("SEC-001", status(rate < cfg.breaker_pct), round_half_even(rate, 2), "NIST AI RMF",
                 "Flag rate below the circuit-breaker threshold",
                 F.format_string("flag rate %.2f %%", round_half_even(rate, 2)), measured=yes),
        _control("FIN-001", status(daily < cfg.daily_budget), round_half_even(daily, 6), "Internal Risk",
                 "Mean daily credits below the budget",
                 F.format_string("%.6f credits per day", round_half_even(daily, 6)), measured=yes),
        _control("ACC-001", status(F.col("o") == 0), F.col("o"), "ISO 27001 / PCI-DSS",
                 "No flagged scan outside business hours",
                 F.format_string("%d off-hours flags", F.col("o")), measured=yes),
        _control("GOV-001", F.lit("PASS"), F.lit(None), "EU AI Act / DORA",
                 "Agent governance framework in place", F.lit("policy statement, not measured"), measured=no),
        _control("RET-001", F.lit("PASS"), F.lit(None), "RBI / MAS",
                 "Scan logs retained for 365 days", F.lit("policy statement, not measured"), measured=no),
    )
    return _control_counters(scans, cfg).select(F.inline(rows)).drop("description")


def control_summary(controls: DataFrame) -> DataFrame:
    """Controls, passes and failures."""
    return controls.agg(
        F.count("*").alias("controls"),
        count_true(F.col("status") == "PASS").alias("passes"),
        count_true(F.col("status") == "FAIL").alias("failures"),
    )


def _row_encoding(df: DataFrame) -> Column:
    """Text of one row that keeps field boundaries and tells NULL from empty.

    JSON quotes strings and leaves NULL fields out.  Timestamps become
    microseconds since the epoch so the text does not depend on the session
    time zone.
    """
    fields = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() in ("timestamp", "timestamp_ntz"):
            c = F.unix_micros(c.cast("timestamp"))
        fields.append(c.alias(f.name))
    return F.to_json(F.struct(*fields))


DIGEST_LANES = 8


def audit_digest(rows: DataFrame) -> DataFrame:
    """A fingerprint of every row, 16 lower-case hex digits, or ``N/A`` for none.

    Each row is encoded (``_row_encoding``) and hashed with SHA-256.  The 256
    hash bits are split into eight 32-bit lanes and each lane is summed over all
    rows; the digest is the first 16 hex digits of SHA-256 over the row count
    and the eight lane sums modulo 2^32, written as
    ``count:lane1:...:lane8`` in decimal.  Sums ignore row order and
    partitioning, need only a global aggregate with map-side combining, and
    change when a row is added, removed, repeated or altered.
    """
    h = F.sha2(_row_encoding(rows), 256)
    lanes = [
        F.conv(F.substring(h, 8 * i + 1, 8), 16, 10).cast("decimal(20,0)").alias(f"l{i}")
        for i in range(DIGEST_LANES)
    ]
    summed = rows.select(*lanes).agg(
        F.count("*").alias("n"), *[F.sum(f"l{i}").alias(f"s{i}") for i in range(DIGEST_LANES)]
    )
    modulus = F.lit(2**32).cast("decimal(30,0)")
    parts = [F.col("n").cast("string")] + [
        F.pmod(F.col(f"s{i}"), modulus).cast("decimal(20,0)").cast("string") for i in range(DIGEST_LANES)
    ]
    text = F.concat_ws(":", *parts)
    return summed.select(
        F.when(F.col("n") == 0, F.lit("N/A")).otherwise(F.substring(F.sha2(text, 256), 1, 16)).alias("digest")
    )


#: Values that are handed on to the hashing task in one row.
DIGEST_CHUNK = 200


def _chunks(batches):
    """Sorted values of one task, comma-joined a few hundred at a time: rows of key,
    place (tasks hold ascending ranges) and text."""
    from itertools import count, groupby, islice

    from pyspark import TaskContext

    place = count(TaskContext.get().partitionId() << 33)
    for batch in batches:
        rows = {"k": [], "place": [], "text": []}
        for key, values in groupby(zip(batch.column("k").to_pylist(), batch.column("v").to_pylist(), strict=True), lambda row: row[0]):
            while part := [value for _, value in islice(values, DIGEST_CHUNK)]:
                rows["k"].append(key)
                rows["place"].append(next(place))
                rows["text"].append(",".join(part))
        yield _as_batch(rows, {"k": "int64", "place": "int64", "text": "string"})


def _digests(batches):
    """SHA-256 of the comma-joined texts of each key, for rows sorted by key and place;
    one hash object at a time, so memory does not grow with a key's rows."""
    import hashlib

    key = digest = None
    for batch in batches:
        done = {"k": [], "audit_hash": []}
        for k, text in zip(batch.column("k").to_pylist(), batch.column("text").to_pylist(), strict=True):
            if k == key:
                digest.update(b"," + text.encode())
                continue
            if digest:
                done["k"].append(key)
                done["audit_hash"].append(digest.hexdigest())
            key, digest = k, hashlib.sha256(text.encode())
        yield _as_batch(done, {"k": "int64", "audit_hash": "string"})
    if digest:
        yield _as_batch({"k": [key], "audit_hash": [digest.hexdigest()]}, {"k": "int64", "audit_hash": "string"})


def _as_batch(columns, kinds):
    import pyarrow as pa

    return pa.RecordBatch.from_arrays([pa.array(values, kinds[name]) for name, values in columns.items()], list(columns))


def ordered_digests(rows: DataFrame, key: Column, order: list[Column], value: Column) -> DataFrame:
    """Per key: the lower-case hex SHA-256 of the key's values joined by commas in
    ``order``; NULL values are left out.

    Many tasks sort ranges of keys and order and join the sorted values to long texts.
    Only the hash itself is sequential: a key's texts stream through one task, which
    sees one row for every ``DIGEST_CHUNK`` values.
    """
    by = [f"_o{i}" for i in range(len(order))]
    keyed = rows.select(key.cast("bigint").alias("k"), *[o.alias(name) for o, name in zip(order, by, strict=True)],
                        value.cast("string").alias("v")).where(F.col("v").isNotNull())
    ordered = keyed.repartitionByRange("k", *by).sortWithinPartitions("k", *by)
    chunks = ordered.select("k", "v").mapInArrow(_chunks, "k bigint, place bigint, text string")
    return chunks.repartition("k").sortWithinPartitions("k", "place").mapInArrow(_digests, "k bigint, audit_hash string")


def snapshot_columns(cfg: Settings = DEFAULT) -> list[Column]:
    """Aggregates of one compliance snapshot period, all but the digest."""
    is_flag = flagged()
    return [
        F.count("*").alias("total_scans"),
        count_true(is_flag).alias("total_flags"),
        count_true(is_flag & privileged(cfg=cfg)).alias("privileged_flags"),
        count_true(is_flag & off_hours(cfg=cfg)).alias("off_hours_flags"),
        F.sum("credits").cast("double").alias("credit_consumption"),
        F.count_distinct("user_name").alias("unique_users"),
    ]


def _with_digest(agg: DataFrame, scans: DataFrame, key: Column, key_name: str) -> DataFrame:
    """Attach each period's ordered request-id digest; a period without scans
    gets the digest of the empty string."""
    digests = ordered_digests(
        scans, key, [F.col("usage_time"), F.col("request_id")], F.col("request_id")
    ).withColumnRenamed("k", key_name)
    empty = F.sha2(F.lit(""), 256)
    return agg.join(digests, key_name, "left").withColumn("audit_hash", F.coalesce("audit_hash", empty))


SNAPSHOT_OUTPUT = (
    "period_start",
    "period_end",
    "total_scans",
    "total_flags",
    "flag_rate_pct",
    "privileged_flags",
    "off_hours_flags",
    "credit_consumption",
    "unique_users",
    "audit_hash",
)


def _with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "flag_rate_pct", round_half_away(F.try_divide(F.col("total_flags") * 100.0, F.col("total_scans").cast("double")), 4)
    )


def compliance_snapshot(scans: DataFrame, as_of: datetime, days: int = 7, cfg: Settings = DEFAULT) -> DataFrame:
    """One snapshot row for the trailing period, also when it holds no scan."""
    start = as_of - timedelta(days=days)
    period_scans = last(scans, as_of, days)
    agg = period_scans.agg(*snapshot_columns(cfg)).withColumn("period", F.lit(0).cast("bigint"))
    agg = _with_digest(agg, period_scans, F.lit(0), "period")
    return _with_rate(
        agg.withColumn("period_start", F.lit(start.date())).withColumn("period_end", F.lit(as_of.date()))
    ).select(*SNAPSHOT_OUTPUT)


# Weeks end on Mondays at 06:00 UTC; 1970-01-05 was a Monday.
WEEK_ANCHOR_MICROS = 4 * MICROS_PER_DAY + 6 * MICROS_PER_HOUR
WEEK_MICROS = 7 * MICROS_PER_DAY


def weekly_snapshots(scans: DataFrame, cfg: Settings = DEFAULT, weekday: int = 0) -> DataFrame:
    """One snapshot per week ending Monday 06:00 UTC that holds scans, or ending on
    another ``weekday`` (Monday = 0)."""
    anchor = WEEK_ANCHOR_MICROS + weekday * MICROS_PER_DAY
    week_end = (F.floor((micros("usage_time") - anchor) / WEEK_MICROS) + 1) * WEEK_MICROS + anchor
    agg = scans.groupBy(week_end.alias("week_end_us")).agg(*snapshot_columns(cfg))
    agg = _with_digest(agg, scans, week_end, "week_end_us")
    end_ts = F.timestamp_micros(F.col("week_end_us"))
    return _with_rate(
        agg.withColumn("period_end", utc_date(end_ts)).withColumn(
            "period_start", F.date_sub(utc_date(end_ts), 7)
        )
    ).select(*SNAPSHOT_OUTPUT, end_ts.alias("snapshot_date")).orderBy("period_end")


AUDITED = ("total_scans", "total_flags", "privileged_flags", "off_hours_flags", "unique_users", "credit_consumption", "audit_hash")


def snapshot_audit(scans: DataFrame, raw: DataFrame, snapshots: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Each stored snapshot checked against the log, and weeks that lack one.

    ``finding`` is the first that applies: ``missing`` (a week that has ended and holds
    scans, without a snapshot), ``superseded`` (the period was stored again later),
    ``not covered`` (the log begins after the week did), ``differs`` (``differing`` names
    the columns that do) or ``confirmed``.  ``raw`` is the log with every delivery; it
    tells how far the log reaches.  Weeks are recomputed once for every weekday on which
    stored periods end, normally Monday only.
    """
    weekdays = {0} | {row[0] for row in snapshots.select(F.weekday("period_end")).where("period_end is not null").distinct().collect()}
    weeks = None
    for weekday in sorted(weekdays):
        own = weekly_snapshots(scans, cfg, weekday).select("period_end", *[F.col(c).alias(f"log_{c}") for c in AUDITED])
        weeks = own if weeks is None else weeks.union(own)
    weeks = written_once(weeks, "recomputed-weeks")
    reach = raw.agg(F.min(micros("usage_time")).alias("begins"), F.max(micros("loaded_at")).alias("reaches")).first()

    end_us = F.unix_date("period_end").cast("bigint") * MICROS_PER_DAY + 6 * MICROS_PER_HOUR
    stored_later = Window.partitionBy("period_end").orderBy(F.desc("snapshot_date"), F.desc("snapshot_id"))
    compared = snapshots.withColumn("place", F.row_number().over(stored_later)).join(weeks, "period_end", "left")

    def differs(name: str) -> Column:
        if name == "audit_hash":
            return ~F.col(name).eqNullSafe(F.coalesce(f"log_{name}", F.sha2(F.lit(""), 256)))
        found = F.coalesce(f"log_{name}", F.lit(0))
        if name == "credit_consumption":
            return F.coalesce(F.abs(F.col(name) - found) > 0.000001, F.lit(True))
        return ~F.col(name).eqNullSafe(found)

    names = F.array_compact(F.array(*[F.when(differs(name), name) for name in sorted(AUDITED)]))
    covered = end_us - WEEK_MICROS >= F.lit(reach.begins).cast("bigint")
    finding = (
        F.when(F.col("place") > 1, "superseded")
        .when(~F.coalesce(covered, F.lit(False)), "not covered")
        .when(F.size(names) > 0, "differs")
        .otherwise("confirmed")
    )
    judged = compared.select("period_end", "snapshot_id", finding.alias("finding"), names.alias("differing"), "log_total_scans")
    missing = weeks.join(snapshots, "period_end", "left_anti").where(
        (F.weekday("period_end") == 0) & (end_us <= F.lit(reach.reaches).cast("bigint"))
    )
    judged = judged.unionByName(missing.select("period_end", F.lit("missing").alias("finding"), "log_total_scans"), allowMissingColumns=True)
    return judged.select(
        "period_end",
        "snapshot_id",
        "finding",
        F.when(F.col("finding") == "differs", F.col("differing")).otherwise(F.array().cast("array<string>")).alias("differing"),
        F.coalesce("log_total_scans", F.lit(0)).alias("log_scans"),
    ).orderBy("period_end", "snapshot_id")


# Reference SQL of the compliance reports at their standard parameters (as of
# 2024-05-27 00:00 UTC), over the scan log registered as the view scan_log.
_PRIV = "flagged AND role_name IN ('ACCOUNTADMIN', 'SYSADMIN', 'SECURITYADMIN')"
_OFF = "flagged AND (hour(usage_time AT TIME ZONE 'UTC') < 8 OR hour(usage_time AT TIME ZONE 'UTC') >= 20)"

DAILY_COMPLIANCE_SQL = SCANS_SQL + f"""
SELECT CAST(usage_time AT TIME ZONE 'UTC' AS DATE) AS report_date, count(*)::BIGINT AS total_scans,
       count(DISTINCT user_name)::BIGINT AS unique_users, count(DISTINCT role_name)::BIGINT AS unique_roles,
       sum(credits)::DECIMAL(28,9) AS daily_credits, count(*) FILTER (WHERE flagged)::BIGINT AS flags,
       round(100.0::DOUBLE * count(*) FILTER (WHERE flagged) / count(*), 4) AS flag_rate,
       count(*) FILTER (WHERE {_PRIV})::BIGINT AS privileged_flags,
       count(*) FILTER (WHERE {_OFF})::BIGINT AS off_hours_flags,
       CASE WHEN count(*) FILTER (WHERE flagged) = 0 THEN 'ALL_PASS' ELSE 'HAS_VIOLATIONS' END AS compliance_status
FROM scans
WHERE usage_time >= TIMESTAMPTZ '2024-02-27 00:00:00+00' AND usage_time < TIMESTAMPTZ '2024-05-27 00:00:00+00'
GROUP BY 1
"""

COMPLIANCE_SNAPSHOT_SQL = SCANS_SQL + f"""
SELECT DATE '2024-05-20' AS period_start, DATE '2024-05-27' AS period_end, count(*)::BIGINT AS total_scans,
       count(*) FILTER (WHERE flagged)::BIGINT AS total_flags,
       round(100.0::DOUBLE * count(*) FILTER (WHERE flagged) / nullif(count(*), 0), 4) AS flag_rate_pct,
       count(*) FILTER (WHERE {_PRIV})::BIGINT AS privileged_flags,
       count(*) FILTER (WHERE {_OFF})::BIGINT AS off_hours_flags,
       sum(credits)::DOUBLE AS credit_consumption, count(DISTINCT user_name)::BIGINT AS unique_users,
       sha256(coalesce(string_agg(request_id, ',' ORDER BY usage_time, request_id), '')) AS audit_hash
FROM scans
WHERE usage_time >= TIMESTAMPTZ '2024-05-20 00:00:00+00' AND usage_time < TIMESTAMPTZ '2024-05-27 00:00:00+00'
"""

WEEKLY_COMPLIANCE_SNAPSHOT_SQL = SCANS_SQL + f"""
, w AS (
    SELECT *, TIMESTAMPTZ '1970-01-05 06:00:00+00'
              + to_days(((floor((epoch_us(usage_time) - 367200000000) / 604800000000) + 1) * 7)::INTEGER) AS week_end
    FROM scans
)
SELECT CAST((week_end - INTERVAL 7 DAY) AT TIME ZONE 'UTC' AS DATE) AS period_start,
       CAST(week_end AT TIME ZONE 'UTC' AS DATE) AS period_end, count(*)::BIGINT AS total_scans,
       count(*) FILTER (WHERE flagged)::BIGINT AS total_flags,
       round(100.0::DOUBLE * count(*) FILTER (WHERE flagged) / count(*), 4) AS flag_rate_pct,
       count(*) FILTER (WHERE {_PRIV})::BIGINT AS privileged_flags,
       count(*) FILTER (WHERE {_OFF})::BIGINT AS off_hours_flags,
       sum(credits)::DOUBLE AS credit_consumption, count(DISTINCT user_name)::BIGINT AS unique_users,
       sha256(string_agg(request_id, ',' ORDER BY usage_time, request_id)) AS audit_hash
FROM w GROUP BY week_end
"""

SNAPSHOT_AUDIT_SQL = f"""
WITH weeks AS ({WEEKLY_COMPLIANCE_SNAPSHOT_SQL}),
reach AS (SELECT min(usage_time) AS begins, max(loaded_at) AS reaches FROM scan_log),
judged AS (
    SELECT s.period_end, s.snapshot_id,
           row_number() OVER (PARTITION BY s.period_end ORDER BY s.snapshot_date DESC, s.snapshot_id DESC) > 1 AS old,
           coalesce((s.period_end + INTERVAL 6 HOUR - INTERVAL 7 DAY) AT TIME ZONE 'UTC' >= begins, false) AS covered,
           list_filter([
               CASE WHEN s.audit_hash <> coalesce(w.audit_hash, sha256('')) THEN 'audit_hash' END,
               CASE WHEN abs(s.credit_consumption - coalesce(w.credit_consumption, 0)) > 0.000001
                    THEN 'credit_consumption' END,
               CASE WHEN s.off_hours_flags <> coalesce(w.off_hours_flags, 0) THEN 'off_hours_flags' END,
               CASE WHEN s.privileged_flags <> coalesce(w.privileged_flags, 0) THEN 'privileged_flags' END,
               CASE WHEN s.total_flags <> coalesce(w.total_flags, 0) THEN 'total_flags' END,
               CASE WHEN s.total_scans <> coalesce(w.total_scans, 0) THEN 'total_scans' END,
               CASE WHEN s.unique_users <> coalesce(w.unique_users, 0) THEN 'unique_users' END
           ], lambda x: x IS NOT NULL) AS differing,
           coalesce(w.total_scans, 0)::BIGINT AS log_scans
    FROM compliance_snapshots s CROSS JOIN reach LEFT JOIN weeks w ON w.period_end = s.period_end
)
SELECT period_end, snapshot_id,
       CASE WHEN old THEN 'superseded' WHEN NOT covered THEN 'not covered' WHEN len(differing) > 0 THEN 'differs'
            ELSE 'confirmed' END AS finding,
       CASE WHEN NOT old AND covered THEN differing ELSE [] END AS differing, log_scans
FROM judged
UNION ALL
SELECT period_end, NULL, 'missing', [], total_scans FROM weeks CROSS JOIN reach
WHERE (period_end + INTERVAL 6 HOUR) AT TIME ZONE 'UTC' <= reaches
  AND period_end NOT IN (SELECT period_end FROM compliance_snapshots)
"""

_CONTROL_COUNTS = SCANS_SQL + f"""
, c AS (
    SELECT count(*) AS n, count(*) FILTER (WHERE flagged) AS f, count(*) FILTER (WHERE {_PRIV}) AS p,
           count(*) FILTER (WHERE {_OFF}) AS o, coalesce(sum(credits), 0)::DOUBLE AS cr
    FROM scans
)
"""

COMPLIANCE_CONTROLS_SQL = _CONTROL_COUNTS + """
, r AS (SELECT *, CASE WHEN n > 0 THEN 100.0::DOUBLE * f / n ELSE 0 END AS rate, cr / 91 AS daily FROM c)
SELECT 'PAM-001' AS control, CASE WHEN p = 0 THEN 'PASS' ELSE 'FAIL' END AS status, p::DOUBLE AS value,
       'SOX / ISAE 3402' AS framework, true AS measured FROM r
UNION ALL SELECT 'SEC-001', CASE WHEN rate < 15 THEN 'PASS' ELSE 'FAIL' END, round_even(rate, 2), 'NIST AI RMF', true
FROM r
UNION ALL SELECT 'FIN-001', CASE WHEN daily < 1.0 THEN 'PASS' ELSE 'FAIL' END, round_even(daily, 6), 'Internal Risk',
       true FROM r
UNION ALL SELECT 'ACC-001', CASE WHEN o = 0 THEN 'PASS' ELSE 'FAIL' END, o::DOUBLE, 'ISO 27001 / PCI-DSS', true FROM r
UNION ALL SELECT 'GOV-001', 'PASS', NULL, 'EU AI Act / DORA', false FROM r
UNION ALL SELECT 'RET-001', 'PASS', NULL, 'RBI / MAS', false FROM r
"""

CONTROL_SUMMARY_SQL = f"""
SELECT count(*)::BIGINT AS controls, count(*) FILTER (WHERE status = 'PASS')::BIGINT AS passes,
       count(*) FILTER (WHERE status = 'FAIL')::BIGINT AS failures
FROM ({COMPLIANCE_CONTROLS_SQL})
"""

WEEKLY_CONTROLS_SQL = SCANS_SQL + f"""
, c AS (
    SELECT count(*) AS n, count(*) FILTER (WHERE flagged) AS f, count(*) FILTER (WHERE {_PRIV}) AS p,
           count(*) FILTER (WHERE {_OFF}) AS o, coalesce(sum(credits), 0)::DOUBLE AS cr
    FROM scans
    WHERE usage_time >= TIMESTAMPTZ '2024-05-20 00:00:00+00' AND usage_time < TIMESTAMPTZ '2024-05-27 00:00:00+00'
), r AS (SELECT *, 100.0::DOUBLE * f / nullif(n, 0) AS rate, cr / 7 AS daily FROM c)
SELECT 'PAM-001' AS control, CASE WHEN n = 0 THEN 'NO DATA' WHEN p = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       p::DOUBLE AS value, 'SOX / ISAE 3402' AS framework FROM r
UNION ALL SELECT 'SEC-001', CASE WHEN n = 0 THEN 'NO DATA' WHEN rate < 15 THEN 'PASS' ELSE 'FAIL' END,
       round(rate, 2), 'NIST AI RMF' FROM r
UNION ALL SELECT 'FIN-001', CASE WHEN n = 0 THEN 'NO DATA' WHEN daily < 1.0 THEN 'PASS' ELSE 'FAIL' END,
       round(daily, 6), 'Internal Risk' FROM r
UNION ALL SELECT 'ACC-001', CASE WHEN n = 0 THEN 'NO DATA' WHEN o = 0 THEN 'PASS' ELSE 'FAIL' END, o::DOUBLE,
       'ISO 27001 / PCI-DSS' FROM r
UNION ALL SELECT 'GOV-001', CASE WHEN n = 0 THEN 'NO DATA' ELSE 'PASS' END, n::DOUBLE, 'EU AI Act / DORA' FROM r
"""

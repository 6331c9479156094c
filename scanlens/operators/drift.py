"""Change over time: midpoint drift, source-share shift and week over week.

The midpoint of the observed span is a scalar subquery (earliest and latest
``usage_time``); each scan is then assigned to a half by comparing twice its
timestamp in microseconds with the sum of the bounds, which is exact even when
the midpoint falls between two microseconds.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlens.functions import count_true, flagged, micros, round_half_away, round_half_even
from scanlens.sources.scan_log import SCANS_SQL, period

MIN_SCANS = 10


def _bounds(scans: DataFrame) -> Column:
    return scans.agg(
        F.struct(
            F.count("*").alias("n"),
            F.min(micros("usage_time")).alias("lo"),
            F.max(micros("usage_time")).alias("hi"),
        )
    ).scalar()


def _second_half(bounds: Column) -> Column:
    return micros("usage_time") * 2 >= bounds["lo"] + bounds["hi"]


def _change(second: Column, first: Column, floor: float) -> Column:
    return round_half_even((second - first) * 100.0 / F.greatest(first, F.lit(floor)), 1)


def midpoint_drift(scans: DataFrame) -> DataFrame:
    """Flag rate, credits and volume of the two halves of the observed span.

    No row below ten scans.  A scan exactly on the midpoint belongs to the
    second half.  Status: critical above a 100 % rate change, significant above
    50 %, else normal.
    """
    b = _bounds(scans)
    second = _second_half(b)
    first = ~second
    agg = scans.agg(
        count_true(first).alias("first_scans"),
        count_true(second).alias("second_scans"),
        count_true(first & flagged()).alias("f1"),
        count_true(second & flagged()).alias("f2"),
        F.coalesce(F.sum(F.when(first, F.col("credits"))).cast("double"), F.lit(0.0)).alias("c1"),
        F.coalesce(F.sum(F.when(second, F.col("credits"))).cast("double"), F.lit(0.0)).alias("c2"),
    ).where(b["n"] >= MIN_SCANS)
    r1 = F.when(F.col("first_scans") > 0, F.col("f1") * 100.0 / F.col("first_scans")).otherwise(0.0)
    r2 = F.when(F.col("second_scans") > 0, F.col("f2") * 100.0 / F.col("second_scans")).otherwise(0.0)
    rate_change = _change(r2, r1, 0.01)
    return agg.select(
        round_half_even(r1, 2).alias("first_rate"),
        round_half_even(r2, 2).alias("second_rate"),
        rate_change.alias("rate_change_pct"),
        round_half_even(F.col("c1"), 6).alias("first_credits"),
        round_half_even(F.col("c2"), 6).alias("second_credits"),
        _change(F.col("c2"), F.col("c1"), 0.01).alias("credit_change_pct"),
        "first_scans",
        "second_scans",
        _change(F.col("second_scans").cast("double"), F.col("first_scans").cast("double"), 1.0).alias("volume_change_pct"),
        F.when(F.abs(rate_change) > 100, "critical")
        .when(F.abs(rate_change) > 50, "significant")
        .otherwise("normal")
        .alias("status"),
    )


def share_shift(scans: DataFrame, key: str, only_flagged: bool = False) -> DataFrame:
    """Each ``key`` value's share of the scans (or of the flagged scans) in the
    two halves of the observed span, and the shift in points.  NULL is its own
    value; each half's shares sum to 100 when the half holds any."""
    b = _bounds(scans)
    second = _second_half(b)
    counted = flagged() if only_flagged else F.lit(True)
    per_key = scans.groupBy(key).agg(
        count_true(~second & counted).alias("n1"), count_true(second & counted).alias("n2")
    )
    if only_flagged:
        per_key = per_key.where((F.col("n1") > 0) | (F.col("n2") > 0))
    totals = per_key.agg(F.struct(F.sum("n1").alias("t1"), F.sum("n2").alias("t2"))).scalar()
    share1 = F.when(totals["t1"] > 0, F.col("n1") * 100.0 / totals["t1"]).otherwise(0.0)
    share2 = F.when(totals["t2"] > 0, F.col("n2") * 100.0 / totals["t2"]).otherwise(0.0)
    return (
        per_key.where(b["n"] >= MIN_SCANS)
        .select(key, share1.alias("first_share"), share2.alias("second_share"))
        .withColumn("shift_pts", F.col("second_share") - F.col("first_share"))
        .orderBy(F.desc("shift_pts"), F.asc_nulls_last(key))
    )


def source_shift(scans: DataFrame) -> DataFrame:
    """Each source's share of scans in the two halves of the observed span."""
    return share_shift(scans, "source")


def role_drift(scans: DataFrame) -> DataFrame:
    """Each role's share of the flagged scans in the two halves of the observed
    span: which roles the flags move towards."""
    return share_shift(scans, "role_name", only_flagged=True)


def week_over_week(scans: DataFrame, as_of: datetime) -> DataFrame:
    """This week against last week, and the relative change in scans and flag rate."""
    split = F.lit(as_of - timedelta(days=7))
    this = F.col("usage_time") >= split
    prior = ~this
    agg = period(scans, as_of - timedelta(days=14), as_of).agg(
        count_true(this).alias("n_this"),
        count_true(prior).alias("n_last"),
        count_true(this & flagged()).alias("f_this"),
        count_true(prior & flagged()).alias("f_last"),
        F.sum(F.when(this, F.col("credits"))).alias("c_this"),
        F.sum(F.when(prior, F.col("credits"))).alias("c_last"),
    )
    rate_this = F.try_divide(F.col("f_this") * 100.0, F.col("n_this").cast("double"))
    rate_last = F.try_divide(F.col("f_last") * 100.0, F.col("n_last").cast("double"))
    null_d = F.lit(None).cast("double")

    def row(name, n, f, rate, c, sc, fc):
        return F.struct(
            F.lit(name).alias("period"),
            n.cast("bigint").alias("scans"),
            f.cast("bigint").alias("flags"),
            rate.alias("flag_rate_pct"),
            c.cast("decimal(28,9)").alias("credits"),
            sc.alias("scan_change_pct"),
            fc.alias("flag_rate_change_pct"),
        )

    rows = F.array(
        row("This Week", F.col("n_this"), F.col("f_this"), round_half_away(rate_this, 4), F.col("c_this"), null_d, null_d),
        row("Last Week", F.col("n_last"), F.col("f_last"), round_half_away(rate_last, 4), F.col("c_last"), null_d, null_d),
        row(
            "Delta (%)",
            F.lit(None),
            F.lit(None),
            null_d,
            F.lit(None),
            round_half_away((F.col("n_this") - F.col("n_last")) * 100.0 / F.greatest(F.col("n_last"), F.lit(1)), 1),
            round_half_away((rate_this - rate_last) * 100.0 / F.greatest(rate_last, F.lit(0.01)), 1),
        ),
    )
    return agg.select(F.inline(rows))


# Reference SQL of week over week (as of 2024-05-27 00:00 UTC), over the scan
# log registered as the view scan_log.
WEEK_OVER_WEEK_SQL = SCANS_SQL + """
, w AS (
    SELECT count(*) FILTER (WHERE usage_time >= TIMESTAMPTZ '2024-05-20 00:00:00+00')::BIGINT AS n1,
           count(*) FILTER (WHERE usage_time < TIMESTAMPTZ '2024-05-20 00:00:00+00')::BIGINT AS n0,
           count(*) FILTER (WHERE flagged AND usage_time >= TIMESTAMPTZ '2024-05-20 00:00:00+00')::BIGINT AS f1,
           count(*) FILTER (WHERE flagged AND usage_time < TIMESTAMPTZ '2024-05-20 00:00:00+00')::BIGINT AS f0,
           sum(credits) FILTER (WHERE usage_time >= TIMESTAMPTZ '2024-05-20 00:00:00+00') AS c1,
           sum(credits) FILTER (WHERE usage_time < TIMESTAMPTZ '2024-05-20 00:00:00+00') AS c0
    FROM scans
    WHERE usage_time >= TIMESTAMPTZ '2024-05-13 00:00:00+00' AND usage_time < TIMESTAMPTZ '2024-05-27 00:00:00+00'
), r AS (
    SELECT *, 100.0::DOUBLE * f1 / nullif(n1, 0) AS r1, 100.0::DOUBLE * f0 / nullif(n0, 0) AS r0 FROM w
)
SELECT 'This Week' AS period, n1 AS scans, f1 AS flags, round(r1, 4) AS flag_rate_pct,
       c1::DECIMAL(28,9) AS credits, NULL::DOUBLE AS scan_change_pct, NULL::DOUBLE AS flag_rate_change_pct FROM r
UNION ALL
SELECT 'Last Week', n0, f0, round(r0, 4), c0::DECIMAL(28,9), NULL, NULL FROM r
UNION ALL
SELECT 'Delta (%)', NULL, NULL, NULL, NULL, round(100.0::DOUBLE * (n1 - n0) / greatest(n0, 1), 1),
       round(100.0 * (r1 - r0) / greatest(r0, 0.01), 1) FROM r
"""


# Reference SQL of the midpoint drift over the whole log, rounding half to even.
MIDPOINT_DRIFT_SQL = SCANS_SQL + """
, b AS (SELECT count(*) AS n, min(epoch_us(usage_time)) AS lo, max(epoch_us(usage_time)) AS hi FROM scans),
h AS (
    SELECT count(*) FILTER (WHERE 2 * epoch_us(usage_time) < lo + hi)::BIGINT AS first_scans,
           count(*) FILTER (WHERE 2 * epoch_us(usage_time) >= lo + hi)::BIGINT AS second_scans,
           count(*) FILTER (WHERE flagged AND 2 * epoch_us(usage_time) < lo + hi) AS f1,
           count(*) FILTER (WHERE flagged AND 2 * epoch_us(usage_time) >= lo + hi) AS f2,
           coalesce(sum(credits) FILTER (WHERE 2 * epoch_us(usage_time) < lo + hi), 0)::DOUBLE AS c1,
           coalesce(sum(credits) FILTER (WHERE 2 * epoch_us(usage_time) >= lo + hi), 0)::DOUBLE AS c2,
           any_value(n) AS n
    FROM scans, b
), r AS (
    SELECT *, CASE WHEN first_scans > 0 THEN f1 * 100.0::DOUBLE / first_scans ELSE 0 END AS r1,
              CASE WHEN second_scans > 0 THEN f2 * 100.0::DOUBLE / second_scans ELSE 0 END AS r2
    FROM h WHERE n >= 10
)
SELECT round_even(r1, 2) AS first_rate, round_even(r2, 2) AS second_rate,
       round_even((r2 - r1) * 100.0 / greatest(r1, 0.01), 1) AS rate_change_pct,
       round_even(c1, 6) AS first_credits, round_even(c2, 6) AS second_credits,
       round_even((c2 - c1) * 100.0 / greatest(c1, 0.01), 1) AS credit_change_pct,
       first_scans, second_scans,
       round_even((second_scans - first_scans) * 100.0::DOUBLE / greatest(first_scans, 1), 1) AS volume_change_pct,
       CASE WHEN abs(round_even((r2 - r1) * 100.0 / greatest(r1, 0.01), 1)) > 100 THEN 'critical'
            WHEN abs(round_even((r2 - r1) * 100.0 / greatest(r1, 0.01), 1)) > 50 THEN 'significant'
            ELSE 'normal' END AS status
FROM r
"""

SOURCE_SHIFT_SQL = SCANS_SQL + """
, b AS (SELECT count(*) AS n, min(epoch_us(usage_time)) AS lo, max(epoch_us(usage_time)) AS hi FROM scans),
p AS (
    SELECT source, count(*) FILTER (WHERE 2 * epoch_us(usage_time) < lo + hi) AS n1,
           count(*) FILTER (WHERE 2 * epoch_us(usage_time) >= lo + hi) AS n2, any_value(b.n) AS n
    FROM scans, b GROUP BY source
), t AS (SELECT sum(n1) AS t1, sum(n2) AS t2 FROM p)
SELECT source, CASE WHEN t1 > 0 THEN 100.0::DOUBLE * n1 / t1 ELSE 0 END AS first_share,
       CASE WHEN t2 > 0 THEN 100.0::DOUBLE * n2 / t2 ELSE 0 END AS second_share,
       (CASE WHEN t2 > 0 THEN 100.0::DOUBLE * n2 / t2 ELSE 0 END)
         - (CASE WHEN t1 > 0 THEN 100.0::DOUBLE * n1 / t1 ELSE 0 END) AS shift_pts
FROM p, t WHERE n >= 10
"""

ROLE_DRIFT_SQL = SCANS_SQL + """
, b AS (SELECT count(*) AS n, min(epoch_us(usage_time)) AS lo, max(epoch_us(usage_time)) AS hi FROM scans),
p AS (
    SELECT role_name, count(*) FILTER (WHERE flagged AND 2 * epoch_us(usage_time) < lo + hi) AS n1,
           count(*) FILTER (WHERE flagged AND 2 * epoch_us(usage_time) >= lo + hi) AS n2, any_value(b.n) AS n
    FROM scans, b GROUP BY role_name
    HAVING count(*) FILTER (WHERE flagged) > 0
), t AS (SELECT sum(n1) AS t1, sum(n2) AS t2 FROM p)
SELECT role_name, CASE WHEN t1 > 0 THEN 100.0::DOUBLE * n1 / t1 ELSE 0 END AS first_share,
       CASE WHEN t2 > 0 THEN 100.0::DOUBLE * n2 / t2 ELSE 0 END AS second_share,
       (CASE WHEN t2 > 0 THEN 100.0::DOUBLE * n2 / t2 ELSE 0 END)
         - (CASE WHEN t1 > 0 THEN 100.0::DOUBLE * n1 / t1 ELSE 0 END) AS shift_pts
FROM p, t WHERE n >= 10
"""

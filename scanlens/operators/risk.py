"""Composite risk scores: the executive score, its long form, the monitoring
view's enterprise score, their per-day-and-source variants and the
recommendations drawn from them.

The executive score reads every counter it needs in one pass: scans are
reduced to (user, UTC hour) rows carrying all counters, a window per user
marks velocity hours, and a final aggregate adds everything up.  Grouped
variants add outer grouping columns to the same plan.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanlens.config import DEFAULT, Settings
from scanlens.functions import (
    count_true,
    flagged,
    off_hours,
    privileged,
    risk_level,
    round_half_away,
    round_half_even,
    utc_date,
    utc_hour_start,
)
from scanlens.operators.common import last
from scanlens.operators.drift import MIDPOINT_DRIFT_SQL
from scanlens.operators.velocity import at_least_times_baseline
from scanlens.sources.scan_log import SCANS_SQL

# Components of the executive score, in report order, with their weights.
EXECUTIVE_WEIGHTS = (
    ("injection", "Injection Rate", 0.25),
    ("privileged", "Privileged Access", 0.20),
    ("velocity", "Velocity Anomalies", 0.15),
    ("off_hours", "Off-Hours Activity", 0.15),
    ("cost", "Cost Spike", 0.10),
    ("compliance", "Compliance", 0.10),
    ("nested", "Nested Chains", 0.05),
)


def risk_counters(scans: DataFrame, groups: tuple[str, ...] = (), cfg: Settings = DEFAULT) -> DataFrame:
    """Per group: scans n, flags f, privileged flags p, off-hours flags o,
    credits c (NULL as 0), flags with a parent q, and velocity hours v."""
    is_flag = flagged()
    per_hour = scans.groupBy(*groups, "user_name", utc_hour_start("usage_time").alias("scan_hour")).agg(
        F.count("*").alias("hourly_count"),
        count_true(is_flag).alias("f"),
        count_true(is_flag & privileged(cfg=cfg)).alias("p"),
        count_true(is_flag & off_hours(cfg=cfg)).alias("o"),
        F.coalesce(F.sum("credits"), F.lit(0)).alias("c"),
        count_true(is_flag & F.col("parent_request_id").isNotNull()).alias("q"),
    )
    per_user = Window.partitionBy(*groups, "user_name")
    marked = per_hour.withColumn("user_total", F.sum("hourly_count").over(per_user)).withColumn(
        "active_hours", F.count("*").over(per_user)
    )
    is_velocity = F.col("user_name").isNotNull() & at_least_times_baseline(cfg.velocity_multiplier)
    return marked.groupBy(*groups).agg(
        F.coalesce(F.sum("hourly_count"), F.lit(0)).cast("bigint").alias("n"),
        F.coalesce(F.sum("f"), F.lit(0)).cast("bigint").alias("f"),
        F.coalesce(F.sum("p"), F.lit(0)).cast("bigint").alias("p"),
        F.coalesce(F.sum("o"), F.lit(0)).cast("bigint").alias("o"),
        F.coalesce(F.sum("c").cast("double"), F.lit(0.0)).alias("c"),
        F.coalesce(F.sum("q"), F.lit(0)).cast("bigint").alias("q"),
        count_true(is_velocity).alias("v"),
    )


def _cap(c: Column) -> Column:
    return F.least(c, F.lit(100.0))


def executive_components(days: float, cfg: Settings = DEFAULT) -> dict[str, Column]:
    """Unrounded components over the counters of ``risk_counters``."""
    rate = F.when(F.col("n") > 0, F.col("f") * 100.0 / F.col("n")).otherwise(0.0)
    injection = _cap(rate * 100.0 / cfg.breaker_pct)
    cost = (
        _cap(F.col("c") * 50.0 / float(max(days, 1)) / cfg.daily_budget)
        if cfg.daily_budget > 0
        else F.lit(0.0)
    )
    compliance = (
        F.when(F.col("p") > 0, 50.0).otherwise(0.0)
        + F.when(F.col("o") > 0, 30.0).otherwise(0.0)
        + F.when(injection > 50, 20.0).otherwise(0.0)
    )
    return {
        "injection": injection,
        "privileged": _cap(F.col("p") * 20.0),
        "velocity": _cap(F.col("v") * 10.0),
        "off_hours": _cap(F.col("o") * 15.0),
        "cost": cost,
        "compliance": compliance,
        "nested": _cap(F.col("q") * 25.0),
    }


def _executive_score(parts: dict[str, Column]) -> Column:
    weighted = sum((parts[key] * w for key, _, w in EXECUTIVE_WEIGHTS), F.lit(0.0))
    return round_half_even(_cap(weighted), 1)


def executive_risk(scans: DataFrame, days: float, by: tuple[str, ...] = (), cfg: Settings = DEFAULT) -> DataFrame:
    """The flagship score over every scan handed in: seven components, a 0-100
    score and its level.  ``days`` is the length of the period, for the cost
    component.  ``by`` scores each group of those columns alone, velocity
    baselines included, so a large log does not saturate one global score."""
    parts = executive_components(days, cfg)
    score = _executive_score(parts)
    return risk_counters(scans, tuple(by), cfg=cfg).select(
        *by,
        score.alias("score"),
        risk_level(score).alias("level"),
        *[round_half_even(parts[key], 1).alias(key) for key, _, _ in EXECUTIVE_WEIGHTS],
    )


def risk_breakdown(scans: DataFrame, days: float, cfg: Settings = DEFAULT) -> DataFrame:
    """The executive components in long form; no rows for no scans."""
    parts = executive_components(days, cfg)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("component"),
                round_half_even(parts[key], 1).alias("value"),
                F.lit(w).alias("weight"),
            )
            for key, name, w in EXECUTIVE_WEIGHTS
        ]
    )
    return risk_counters(scans, cfg=cfg).where(F.col("n") > 0).select(F.inline(rows))


def executive_risk_by_group(scans: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """The executive score per UTC day and source, each group scored alone over
    one day, so that a large log does not saturate one global score."""
    dated = scans.withColumn("usage_date", utc_date("usage_time"))
    parts = executive_components(1, cfg)
    score = _executive_score(parts)
    return (
        risk_counters(dated, ("usage_date", "source"), cfg)
        .select(
            "usage_date",
            "source",
            F.col("n").alias("scans"),
            score.alias("score"),
            risk_level(score).alias("level"),
        )
        .orderBy("usage_date", F.asc_nulls_last("source"))
    )


def _enterprise_columns(days_divisor: float, cfg: Settings = DEFAULT) -> dict[str, Column]:
    rate = F.when(F.col("n") > 0, F.col("f") * 100.0 / F.col("n")).otherwise(0.0)
    parts = {
        "injection_component": F.least(round_half_away(rate * 100.0 / cfg.breaker_pct, 1), F.lit(100.0)) * 0.25,
        "privileged_component": _cap(F.col("p") * 20.0) * 0.20,
        "offhours_component": _cap(F.col("o") * 15.0) * 0.15,
        "cost_component": _cap(F.col("c") * 50.0 / days_divisor / cfg.daily_budget) * 0.10,
        "chain_component": _cap(F.col("q") * 25.0) * 0.05,
    }
    parts["score"] = round_half_away(sum(parts.values(), F.lit(0.0)), 1)
    parts["flag_rate_pct"] = round_half_away(rate, 4)
    parts["trust_score"] = round_half_away(100.0 - rate, 1)
    return parts


def _simple_counters(scans: DataFrame, groups: tuple[str, ...], cfg: Settings) -> DataFrame:
    is_flag = flagged()
    return scans.groupBy(*groups).agg(
        F.count("*").alias("n"),
        count_true(is_flag).alias("f"),
        count_true(is_flag & privileged(cfg=cfg)).alias("p"),
        count_true(is_flag & off_hours(cfg=cfg)).alias("o"),
        F.coalesce(F.sum("credits").cast("double"), F.lit(0.0)).alias("c"),
        count_true(is_flag & F.col("parent_request_id").isNotNull()).alias("q"),
    )


def enterprise_risk(scans: DataFrame, as_of: datetime, days: int = 7, by: tuple[str, ...] = (),
                    cfg: Settings = DEFAULT) -> DataFrame:
    """The monitoring view's score: five weighted components without velocity
    and compliance, over the trailing ``days``, optionally per group of ``by``.
    Its maximum is 75."""
    cols = _enterprise_columns(float(days), cfg)
    return _simple_counters(last(scans, as_of, days), tuple(by), cfg).select(
        *by,
        F.lit(as_of).cast("timestamp").alias("computed_at"),
        F.col("n").alias("total_scans"),
        F.col("f").alias("total_flags"),
        cols["flag_rate_pct"].alias("flag_rate_pct"),
        cols["injection_component"].alias("injection_component"),
        cols["privileged_component"].alias("privileged_component"),
        cols["offhours_component"].alias("offhours_component"),
        cols["cost_component"].alias("cost_component"),
        cols["chain_component"].alias("chain_component"),
        cols["score"].alias("score"),
        risk_level(cols["score"]).alias("level"),
        cols["trust_score"].alias("trust_score"),
    )


def enterprise_risk_by_group(scans: DataFrame, days_divisor: float = 7.0, cfg: Settings = DEFAULT) -> DataFrame:
    """The enterprise score per UTC day and source over the whole log.  The cost
    term keeps the seven-day divisor of the monitoring view."""
    dated = scans.withColumn("usage_date", utc_date("usage_time"))
    cols = _enterprise_columns(days_divisor, cfg)
    return (
        _simple_counters(dated, ("usage_date", "source"), cfg)
        .select(
            "usage_date",
            "source",
            F.col("n").alias("scans"),
            F.col("f").alias("flags"),
            cols["score"].alias("score"),
            risk_level(cols["score"]).alias("level"),
            cols["trust_score"].alias("trust_score"),
        )
        .orderBy("usage_date", F.asc_nulls_last("source"))
    )


# Recommendation rules in output order: rule name, priority, action and the
# reason shown to the reader.
RECOMMENDATION_RULES = (
    ("injection_surge", "CRITICAL", "Investigate the prompt-injection surge and block the offending tool sources",
     "injection component above 50"),
    ("privileged_roles", "HIGH", "Keep privileged roles away from agent tool calls",
     "flagged scans ran under privileged roles"),
    ("off_hours", "HIGH", "Investigate agent activity outside business hours",
     "off-hours component above 30"),
    ("disable_tools", "CRITICAL", "Consider disabling agent tool calls until the risk is contained",
     "overall score at or above 60"),
    ("drift", "HIGH", "Investigate the drift in flag rate between the two halves of the period",
     "flag rate rose by more than 100 percent"),
    ("velocity", "MEDIUM", "Review users with high request velocity",
     "velocity component above 30"),
)
FALLBACK_RULE = ("no_action", "INFO", "No action needed; keep monitoring", "no rule fired")


def recommendations(risk: DataFrame, drift: DataFrame) -> DataFrame:
    """Prioritised actions from a one-row ``executive_risk`` and the (possibly
    empty) ``midpoint_drift``, with a no-action fallback."""
    drift_change = drift.agg(F.max("rate_change_pct")).scalar()
    conditions = {
        "injection_surge": F.col("injection") > 50,
        "privileged_roles": F.col("privileged") > 0,
        "off_hours": F.col("off_hours") > 30,
        "disable_tools": F.col("score") >= 60,
        "drift": F.coalesce(drift_change > 100, F.lit(False)),
        "velocity": F.col("velocity") > 30,
    }
    def rec(rule):
        name, priority, action, reason = rule
        return F.struct(
            F.lit(name).alias("rule"), F.lit(priority).alias("priority"),
            F.lit(action).alias("action"), F.lit(reason).alias("reason"),
        )

    fired = F.array_compact(F.array(*[F.when(conditions[r[0]], rec(r)) for r in RECOMMENDATION_RULES]))
    chosen = F.when(F.size(fired) > 0, fired).otherwise(F.array(rec(FALLBACK_RULE)))
    return risk.select(F.posexplode(chosen).alias("pos", "r")).select(
        (F.col("pos") + 1).cast("int").alias("position"), "r.rule", "r.priority", "r.action", "r.reason"
    )


# Reference SQL of the monitoring view's enterprise score (as of 2024-05-27
# 00:00 UTC), over the scan log registered as the view scan_log.
ENTERPRISE_RISK_SQL = SCANS_SQL + """
, c AS (
    SELECT count(*)::BIGINT AS n, count(*) FILTER (WHERE flagged)::BIGINT AS f,
           count(*) FILTER (WHERE flagged AND role_name IN ('ACCOUNTADMIN', 'SYSADMIN', 'SECURITYADMIN')) AS p,
           count(*) FILTER (WHERE flagged AND (hour(usage_time AT TIME ZONE 'UTC') < 8
                                               OR hour(usage_time AT TIME ZONE 'UTC') >= 20)) AS o,
           count(*) FILTER (WHERE flagged AND parent_request_id IS NOT NULL) AS q,
           coalesce(sum(credits), 0)::DOUBLE AS cr
    FROM scans
    WHERE usage_time >= TIMESTAMPTZ '2024-05-20 00:00:00+00' AND usage_time < TIMESTAMPTZ '2024-05-27 00:00:00+00'
), r AS (
    SELECT *, CASE WHEN n > 0 THEN 100.0::DOUBLE * f / n ELSE 0 END AS rate FROM c
), parts AS (
    SELECT *, 0.25 * least(round(rate * 100.0 / 15, 1), 100) AS injection_component,
           0.20 * least(20.0 * p, 100) AS privileged_component, 0.15 * least(15.0 * o, 100) AS offhours_component,
           0.10 * least(50.0 * cr / 7 / 1.0, 100) AS cost_component, 0.05 * least(25.0 * q, 100) AS chain_component
    FROM r
)
SELECT TIMESTAMP '2024-05-27 00:00:00' AS computed_at, n AS total_scans, f AS total_flags,
       round(rate, 4) AS flag_rate_pct, injection_component::DOUBLE AS injection_component,
       privileged_component::DOUBLE AS privileged_component, offhours_component::DOUBLE AS offhours_component,
       cost_component::DOUBLE AS cost_component, chain_component::DOUBLE AS chain_component,
       round(injection_component + privileged_component + offhours_component + cost_component + chain_component, 1)
           AS score,
       CASE WHEN round(injection_component + privileged_component + offhours_component + cost_component
                       + chain_component, 1) >= 60 THEN 'CRITICAL'
            WHEN round(injection_component + privileged_component + offhours_component + cost_component
                       + chain_component, 1) >= 41 THEN 'HIGH'
            WHEN round(injection_component + privileged_component + offhours_component + cost_component
                       + chain_component, 1) >= 21 THEN 'MODERATE'
            ELSE 'LOW' END AS level,
       round(100 - rate, 1) AS trust_score
FROM parts
"""


# Reference SQL of the executive score over the whole log (a 91-day period),
# rounding half to even.
EXECUTIVE_RISK_SQL = SCANS_SQL + """
, h AS (
    SELECT user_name, date_trunc('hour', usage_time AT TIME ZONE 'UTC') AS scan_hour, count(*) AS hourly_count
    FROM scans WHERE user_name IS NOT NULL GROUP BY 1, 2
), v AS (
    SELECT count(*) FILTER (WHERE hourly_count * hrs >= 3 * tot) AS v
    FROM (SELECT *, sum(hourly_count) OVER (PARTITION BY user_name) AS tot,
                 count(*) OVER (PARTITION BY user_name) AS hrs FROM h)
), c AS (
    SELECT count(*) AS n, count(*) FILTER (WHERE flagged) AS f,
           count(*) FILTER (WHERE flagged AND role_name IN ('ACCOUNTADMIN', 'SYSADMIN', 'SECURITYADMIN')) AS p,
           count(*) FILTER (WHERE flagged AND (hour(usage_time AT TIME ZONE 'UTC') < 8
                                               OR hour(usage_time AT TIME ZONE 'UTC') >= 20)) AS o,
           count(*) FILTER (WHERE flagged AND parent_request_id IS NOT NULL) AS q,
           coalesce(sum(credits), 0)::DOUBLE AS cr
    FROM scans
), parts AS (
    SELECT least(100.0 * (CASE WHEN n > 0 THEN 100.0 * f / n ELSE 0 END) / 15, 100)::DOUBLE AS injection,
           least(20.0 * p, 100)::DOUBLE AS privileged, least(10.0 * v, 100)::DOUBLE AS velocity,
           least(15.0 * o, 100)::DOUBLE AS off_hours, least(50.0 * cr / 91 / 1.0, 100)::DOUBLE AS cost,
           least(25.0 * q, 100)::DOUBLE AS nested, p, o
    FROM c, v
), scored AS (
    SELECT *, (CASE WHEN p > 0 THEN 50 ELSE 0 END + CASE WHEN o > 0 THEN 30 ELSE 0 END
               + CASE WHEN injection > 50 THEN 20 ELSE 0 END)::DOUBLE AS compliance
    FROM parts
), total AS (
    SELECT *, round_even(least(0.25 * injection + 0.20 * privileged + 0.15 * velocity + 0.15 * off_hours
                               + 0.10 * cost + 0.10 * compliance + 0.05 * nested, 100), 1) AS score
    FROM scored
)
SELECT score, CASE WHEN score >= 60 THEN 'CRITICAL' WHEN score >= 41 THEN 'HIGH' WHEN score >= 21 THEN 'MODERATE'
                   ELSE 'LOW' END AS level,
       round_even(injection, 1) AS injection, round_even(privileged, 1) AS privileged,
       round_even(velocity, 1) AS velocity, round_even(off_hours, 1) AS off_hours, round_even(cost, 1) AS cost,
       round_even(compliance, 1) AS compliance, round_even(nested, 1) AS nested
FROM total
"""


# Reference SQL of the grouped scores: per UTC day and source over the whole log.
EXECUTIVE_RISK_BY_GROUP_SQL = SCANS_SQL + """
, g AS (SELECT *, CAST(usage_time AT TIME ZONE 'UTC' AS DATE) AS usage_date FROM scans),
h AS (
    SELECT usage_date, source, user_name, date_trunc('hour', usage_time AT TIME ZONE 'UTC') AS hr, count(*) AS c
    FROM g WHERE user_name IS NOT NULL GROUP BY 1, 2, 3, 4
), v AS (
    SELECT usage_date, source, count(*) FILTER (WHERE c * hrs >= 3 * tot) AS v
    FROM (SELECT *, sum(c) OVER (PARTITION BY usage_date, source, user_name) AS tot,
                 count(*) OVER (PARTITION BY usage_date, source, user_name) AS hrs FROM h)
    GROUP BY 1, 2
), c AS (
    SELECT usage_date, source, count(*) AS n, count(*) FILTER (WHERE flagged) AS f,
           count(*) FILTER (WHERE flagged AND role_name IN ('ACCOUNTADMIN', 'SYSADMIN', 'SECURITYADMIN')) AS p,
           count(*) FILTER (WHERE flagged AND (hour(usage_time AT TIME ZONE 'UTC') < 8
                                               OR hour(usage_time AT TIME ZONE 'UTC') >= 20)) AS o,
           count(*) FILTER (WHERE flagged AND parent_request_id IS NOT NULL) AS q,
           coalesce(sum(credits), 0)::DOUBLE AS cr
    FROM g GROUP BY 1, 2
), parts AS (
    SELECT c.usage_date, c.source, n, least(100.0 * (100.0 * f / n) / 15, 100) AS injection,
           least(20.0 * p, 100) AS privileged, least(10.0 * coalesce(v.v, 0), 100) AS velocity,
           least(15.0 * o, 100) AS off_hours, least(50.0 * cr, 100) AS cost, least(25.0 * q, 100) AS nested, p, o
    FROM c LEFT JOIN v ON c.usage_date = v.usage_date AND c.source IS NOT DISTINCT FROM v.source
), s AS (
    SELECT usage_date, source, n::BIGINT AS scans,
           round_even(least(0.25 * injection + 0.20 * privileged + 0.15 * velocity + 0.15 * off_hours
                            + 0.10 * cost
                            + 0.10 * (CASE WHEN p > 0 THEN 50 ELSE 0 END + CASE WHEN o > 0 THEN 30 ELSE 0 END
                                      + CASE WHEN injection > 50 THEN 20 ELSE 0 END)
                            + 0.05 * nested, 100)::DOUBLE, 1) AS score
    FROM parts
)
SELECT *, CASE WHEN score >= 60 THEN 'CRITICAL' WHEN score >= 41 THEN 'HIGH' WHEN score >= 21 THEN 'MODERATE'
               ELSE 'LOW' END AS level
FROM s
"""

ENTERPRISE_RISK_BY_GROUP_SQL = SCANS_SQL + """
, c AS (
    SELECT CAST(usage_time AT TIME ZONE 'UTC' AS DATE) AS usage_date, source, count(*)::BIGINT AS n,
           count(*) FILTER (WHERE flagged)::BIGINT AS f,
           count(*) FILTER (WHERE flagged AND role_name IN ('ACCOUNTADMIN', 'SYSADMIN', 'SECURITYADMIN')) AS p,
           count(*) FILTER (WHERE flagged AND (hour(usage_time AT TIME ZONE 'UTC') < 8
                                               OR hour(usage_time AT TIME ZONE 'UTC') >= 20)) AS o,
           count(*) FILTER (WHERE flagged AND parent_request_id IS NOT NULL) AS q,
           coalesce(sum(credits), 0)::DOUBLE AS cr
    FROM scans GROUP BY 1, 2
), s AS (
    SELECT usage_date, source, n AS scans, f AS flags,
           round(0.25 * least(round(100.0::DOUBLE * f / n * 100.0 / 15, 1), 100) + 0.20 * least(20.0 * p, 100)
                 + 0.15 * least(15.0 * o, 100) + 0.10 * least(50.0 * cr / 7 / 1.0, 100)
                 + 0.05 * least(25.0 * q, 100), 1) AS score,
           round(100 - 100.0::DOUBLE * f / n, 1) AS trust_score
    FROM c
)
SELECT usage_date, source, scans, flags, score,
       CASE WHEN score >= 60 THEN 'CRITICAL' WHEN score >= 41 THEN 'HIGH' WHEN score >= 21 THEN 'MODERATE'
            ELSE 'LOW' END AS level, trust_score
FROM s
"""

RISK_BREAKDOWN_SQL = f"""
SELECT * FROM (
    SELECT 'Injection Rate' AS component, injection AS value, 0.25 AS weight FROM ({EXECUTIVE_RISK_SQL})
    UNION ALL SELECT 'Privileged Access', privileged, 0.20 FROM ({EXECUTIVE_RISK_SQL})
    UNION ALL SELECT 'Velocity Anomalies', velocity, 0.15 FROM ({EXECUTIVE_RISK_SQL})
    UNION ALL SELECT 'Off-Hours Activity', off_hours, 0.15 FROM ({EXECUTIVE_RISK_SQL})
    UNION ALL SELECT 'Cost Spike', cost, 0.10 FROM ({EXECUTIVE_RISK_SQL})
    UNION ALL SELECT 'Compliance', compliance, 0.10 FROM ({EXECUTIVE_RISK_SQL})
    UNION ALL SELECT 'Nested Chains', nested, 0.05 FROM ({EXECUTIVE_RISK_SQL})
) WHERE (SELECT count(*) FROM scan_log) > 0
"""

RECOMMENDATIONS_SQL = f"""
WITH r AS (SELECT * FROM ({EXECUTIVE_RISK_SQL})),
d AS (SELECT max(rate_change_pct) AS rc FROM ({MIDPOINT_DRIFT_SQL})),
fired AS (
    SELECT 1 AS k, 'injection_surge' AS rule, 'CRITICAL' AS priority FROM r WHERE injection > 50
    UNION ALL SELECT 2, 'privileged_roles', 'HIGH' FROM r WHERE privileged > 0
    UNION ALL SELECT 3, 'off_hours', 'HIGH' FROM r WHERE off_hours > 30
    UNION ALL SELECT 4, 'disable_tools', 'CRITICAL' FROM r WHERE score >= 60
    UNION ALL SELECT 5, 'drift', 'HIGH' FROM d WHERE rc > 100
    UNION ALL SELECT 6, 'velocity', 'MEDIUM' FROM r WHERE velocity > 30
), chosen AS (
    SELECT * FROM fired
    UNION ALL SELECT 7, 'no_action', 'INFO' WHERE (SELECT count(*) FROM fired) = 0
)
SELECT row_number() OVER (ORDER BY k)::INTEGER AS position, rule, priority FROM chosen
"""

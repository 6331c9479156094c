"""Per-user behaviour: profiles, z-scores, risk scores and watch lists.

Population statistics (highest flag count, mean and deviation of mean tokens)
are scalar subqueries over the per-user aggregate.  Spark runs each as a
separate small job and inlines its value, so no join and no single-partition
window is needed, and the aggregate's shuffle is reused.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanlens.config import DEFAULT, Settings
from scanlens.functions import (
    count_true,
    flagged,
    micros,
    night,
    off_hours,
    privileged,
    round_half_away,
    round_half_even,
    utc_hour,
    utc_hour_start,
    utc_weekday,
    weekend,
)
from scanlens.functions.calendar import MICROS_PER_DAY
from scanlens.operators.common import last, top_ranked
from scanlens.sources.scan_log import SCANS_SQL
from scanlens.operators.velocity import at_least_times_baseline


def _share(count: str, total: str) -> Column:
    return F.col(count) * 100.0 / F.col(total)


def user_behavior(scans: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Behavioural profile, token z-score and risk per user, riskiest first.

    Shares are rounded to 1 dp and mean tokens to 0 dp (half to even), and the
    rounded values feed the z-score and the risk.
    """
    profiles = (
        scans.where(F.col("user_name").isNotNull())
        .groupBy("user_name")
        .agg(
            F.count("*").alias("scans"),
            count_true(flagged()).alias("flags"),
            count_true(weekend()).alias("weekend_scans"),
            count_true(night(cfg=cfg)).alias("night_scans"),
            F.sum("tokens").alias("total_tokens"),
            F.count_distinct("role_name").alias("roles"),
            F.count_distinct("source").alias("sources"),
            F.min("usage_time").alias("first_seen"),
            F.max("usage_time").alias("last_seen"),
        )
        .withColumn("flag_pct", round_half_even(_share("flags", "scans"), 1))
        .withColumn("weekend_pct", round_half_even(_share("weekend_scans", "scans"), 1))
        .withColumn("night_pct", round_half_even(_share("night_scans", "scans"), 1))
        .withColumn("avg_tokens", round_half_even(F.col("total_tokens") / F.col("scans"), 0))
    )
    stats = profiles.agg(
        F.struct(
            F.avg("avg_tokens").alias("mu"),
            F.stddev_samp("avg_tokens").alias("sigma"),
            F.max("flags").alias("top_flags"),
        )
    ).scalar()
    sigma = F.coalesce(stats["sigma"], F.lit(0.0))
    sigma = F.when(F.isnan(sigma), 0.0).otherwise(sigma)
    z = round_half_even((F.col("avg_tokens") - stats["mu"]) / F.greatest(sigma, F.lit(1.0)), 2)
    scored = profiles.withColumn("z_score", F.coalesce(z, F.lit(0.0)))
    risk = (
        F.col("flag_pct") * 0.3
        + F.col("night_pct") * 0.2
        + F.col("weekend_pct") * 0.15
        + F.least(F.greatest(F.col("z_score"), F.lit(0.0)), F.lit(100.0)) * 0.15
        + F.when(F.col("roles") > 1, 2.0).otherwise(0.0)
        + F.col("flags") * 10.0 / F.greatest(stats["top_flags"].cast("double"), F.lit(1.0))
    )
    return scored.withColumn("risk", round_half_even(risk, 1)).orderBy(
        F.desc("risk"), F.asc("user_name")
    )


def behavior_summary(profiles: DataFrame) -> DataFrame:
    """Users analysed, users with risk above 30, and mean risk."""
    return profiles.agg(
        F.count("*").alias("users"),
        count_true(F.col("risk") > 30).alias("high_risk_users"),
        F.avg("risk").alias("avg_risk"),
    )


def user_hour_heatmap(scans: DataFrame) -> DataFrame:
    """Scans and flags per user and UTC hour of the week (Monday 00:00 is hour
    0, Sunday 23:00 is hour 167), the grid behind a behaviour heat map.  NULL
    users are left out; only cells holding scans appear."""
    hour_of_week = (utc_weekday("usage_time") * 24 + utc_hour("usage_time")).cast("int")
    return (
        scans.where(F.col("user_name").isNotNull())
        .groupBy("user_name", hour_of_week.alias("hour_of_week"))
        .agg(F.count("*").alias("scans"), count_true(flagged()).alias("flags"))
        .orderBy("user_name", "hour_of_week")
    )


def user_counters(scans: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Per user (NULL users one group): the additive counters behind the SQL risk
    scores, and the distinct roles."""
    return scans.groupBy("user_name").agg(
        F.count("*").alias("scan_count"),
        F.sum("credits").alias("total_credits"),
        F.sum("tokens").alias("total_tokens"),
        count_true(flagged()).alias("flagged_count"),
        count_true(off_hours(cfg=cfg)).alias("off_hours_count"),
        count_true(weekend()).alias("weekend_count"),
        F.count_distinct("role_name").alias("unique_roles"),
        F.max("usage_time").alias("last_seen"),
    )


def _cap(c: Column) -> Column:
    return F.least(c, F.lit(100.0))


def _common_terms(f: Column, n: Column, o: Column, roles: Column, top_f: Column) -> Column:
    cap = _cap
    return (
        cap(f * 100.0 / n) * 0.30
        + cap(f * 100.0 / F.greatest(top_f.cast("double"), F.lit(1.0))) * 0.25
        + cap(o * 200.0 / n) * 0.20
        + cap(F.greatest(roles - 1, F.lit(0)) * 25.0) * 0.15
    )


def score_user_risk(counters: DataFrame, min_scans: int = 3) -> DataFrame:
    """Seven-day behavioural risk from per-user counters.

    The highest flag count is taken over the users kept by the minimum-scans
    filter.
    """
    kept = counters.where(F.col("scan_count") >= min_scans)
    top_f = kept.agg(F.max("flagged_count")).scalar()
    n = F.col("scan_count")
    score = _common_terms(
        F.col("flagged_count"), n, F.col("off_hours_count"), F.col("unique_roles"), F.coalesce(top_f, F.lit(0))
    ) + F.least(F.col("weekend_count") * 200.0 / n, F.lit(100.0)) * 0.10
    return kept.select(
        "user_name",
        "scan_count",
        "total_credits",
        "total_tokens",
        "flagged_count",
        "off_hours_count",
        "weekend_count",
        "unique_roles",
        "last_seen",
        round_half_away(_share("flagged_count", "scan_count"), 2).alias("flag_rate_pct"),
        round_half_away(_share("off_hours_count", "scan_count"), 2).alias("off_hours_pct"),
        round_half_away(score, 1).alias("behavior_risk_score"),
    )


def user_risk_scores(scans: DataFrame, as_of: datetime, days: int = 7, cfg: Settings = DEFAULT) -> DataFrame:
    """Seven-day behavioural risk per user with at least three scans."""
    return score_user_risk(user_counters(last(scans, as_of, days), cfg)).orderBy(
        F.desc("behavior_risk_score"), F.asc_nulls_last("user_name")
    )


def user_risk_ranking(scans: DataFrame, as_of: datetime, days: int = 7, n: int = 15, cfg: Settings = DEFAULT) -> DataFrame:
    """The riskiest users of the period by a five-term score whose last term is
    relative spend; users need at least five scans."""
    kept = (
        last(scans, as_of, days)
        .groupBy("user_name")
        .agg(
            F.count("*").alias("scans"),
            count_true(flagged()).alias("flags"),
            count_true(off_hours(cfg=cfg)).alias("off_hours"),
            F.count_distinct("role_name").alias("roles"),
            F.sum("credits").cast("double").alias("credits"),
        )
        .where(F.col("scans") >= 5)
    )
    top = kept.agg(F.struct(F.max("flags").alias("f"), F.max("credits").alias("c"))).scalar()
    c = F.coalesce(F.col("credits"), F.lit(0.0))
    score = _common_terms(
        F.col("flags"), F.col("scans"), F.col("off_hours"), F.col("roles"), F.coalesce(top["f"], F.lit(0))
    ) + F.least(c * 50.0 / F.greatest(F.coalesce(top["c"], F.lit(0.0)), F.lit(0.001)), F.lit(100.0)) * 0.10
    rows = kept.select(
        "user_name",
        "scans",
        "flags",
        round_half_away(_share("flags", "scans"), 2).alias("flag_pct"),
        "off_hours",
        "roles",
        "credits",
        round_half_away(score, 1).alias("risk"),
    )
    return top_ranked(rows, [F.desc("risk"), F.asc_nulls_last("user_name")], n)


def correlated_users(scans: DataFrame, as_of: datetime, days: int = 7, cfg: Settings = DEFAULT) -> DataFrame:
    """Users on at least two of three watch lists of the period: privileged
    flags, off-hours flags and strict velocity spikes.  One pass: scans reduce
    to (user, hour) rows, a window per user finds spike hours, and a final
    aggregate per user sets the three memberships."""
    is_flag = flagged()
    hours = (
        last(scans, as_of, days)
        .where(F.col("user_name").isNotNull())
        .groupBy("user_name", utc_hour_start("usage_time").alias("scan_hour"))
        .agg(
            F.count("*").alias("hourly_count"),
            count_true(is_flag & privileged(cfg=cfg)).alias("p"),
            count_true(is_flag & off_hours(cfg=cfg)).alias("o"),
        )
    )
    per_user = Window.partitionBy("user_name")
    hours = hours.withColumn("user_total", F.sum("hourly_count").over(per_user)).withColumn(
        "active_hours", F.count("*").over(per_user)
    )
    spike = (
        (F.col("active_hours") >= cfg.velocity_min_hours)
        & (F.col("hourly_count") >= cfg.velocity_min_count)
        & at_least_times_baseline(cfg.velocity_multiplier)
    )
    lists = hours.groupBy("user_name").agg(
        (F.sum("p") > 0).alias("in_privileged"),
        (F.sum("o") > 0).alias("in_off_hours"),
        F.max(spike).alias("in_velocity"),
    )
    count = sum((F.col(c).cast("int") for c in ("in_privileged", "in_off_hours", "in_velocity")), F.lit(0))
    return lists.withColumn("lists", count.cast("int")).where(F.col("lists") >= 2).orderBy("user_name")


MEASURES = ("scans", "tokens", "flags", "off_hours")


def baseline_deviation(scans: DataFrame, as_of: datetime, weeks: int = 12, cfg: Settings = DEFAULT) -> DataFrame:
    """How far each user's last seven days depart from their own ``weeks`` weeks before.

    Per measure (scans, tokens, flags, off-hours scans) the deviation is the distance
    from the baseline's mean in sample standard deviations, of which at least 1 counts;
    ``deviation`` is the largest of the four, whatever its sign.  A week without scans
    counts as 0, so new and silent users stand out too.  NULL users are left out.  Scans
    are reduced to one row per user and week before a user's weeks come together.
    """
    week = F.ceil((F.lit(int(as_of.timestamp()) * 1_000_000) - micros("usage_time")) / (7 * MICROS_PER_DAY))
    weekly = (
        last(scans, as_of, 7 * (weeks + 1))
        .where(F.col("user_name").isNotNull())
        .groupBy("user_name", week.cast("int").alias("week"))
        .agg(
            F.count("*").alias("scans"),
            F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"),
            count_true(flagged()).alias("flags"),
            count_true(off_hours(cfg=cfg)).alias("off_hours"),
        )
    )
    users = weekly.groupBy("user_name").agg(F.map_from_entries(F.collect_list(F.struct("week", F.struct(*MEASURES)))).alias("by_week"))

    def deviation(measure: str) -> Column:
        def of_week(k: Column) -> Column:
            return F.coalesce(F.try_element_at("by_week", k)[measure], F.lit(0)).cast("double")

        baseline = F.transform(F.sequence(F.lit(2), F.lit(weeks + 1)), of_week)
        mean = F.aggregate(baseline, F.lit(0.0), lambda total, x: total + x) / weeks
        squares = F.aggregate(baseline, F.lit(0.0), lambda total, x: total + (x - mean) * (x - mean))
        return (of_week(F.lit(1)) - mean) / F.greatest(F.sqrt(squares / (weeks - 1)), F.lit(1.0))

    scored = users.select("user_name", *[deviation(m).alias(f"{m}_z") for m in MEASURES])
    return scored.withColumn("deviation", F.greatest(*[F.abs(f"{m}_z") for m in MEASURES])).orderBy(F.desc("deviation"), "user_name")


# Reference SQL of the seven-day user risk scores (as of 2024-05-27 00:00 UTC),
# over the scan log registered as the view scan_log.
USER_RISK_SCORES_SQL = SCANS_SQL + """
, per_user AS (
    SELECT user_name, count(*)::BIGINT AS scan_count, sum(credits)::DECIMAL(28,9) AS total_credits,
           sum(tokens)::BIGINT AS total_tokens, count(*) FILTER (WHERE flagged)::BIGINT AS flagged_count,
           count(*) FILTER (WHERE hour(usage_time AT TIME ZONE 'UTC') < 8
                            OR hour(usage_time AT TIME ZONE 'UTC') >= 20)::BIGINT AS off_hours_count,
           count(*) FILTER (WHERE isodow(usage_time AT TIME ZONE 'UTC') >= 6)::BIGINT AS weekend_count,
           count(DISTINCT role_name)::BIGINT AS unique_roles, max(usage_time) AS last_seen
    FROM scans
    WHERE usage_time >= TIMESTAMPTZ '2024-05-20 00:00:00+00' AND usage_time < TIMESTAMPTZ '2024-05-27 00:00:00+00'
    GROUP BY user_name HAVING count(*) >= 3
), top AS (SELECT max(flagged_count) AS f FROM per_user)
SELECT per_user.*,
       round(100.0::DOUBLE * flagged_count / scan_count, 2) AS flag_rate_pct,
       round(100.0::DOUBLE * off_hours_count / scan_count, 2) AS off_hours_pct,
       round(0.30 * least(100.0::DOUBLE * flagged_count / scan_count, 100)
             + 0.25 * least(100.0::DOUBLE * flagged_count / greatest(top.f, 1), 100)
             + 0.20 * least(200.0::DOUBLE * off_hours_count / scan_count, 100)
             + 0.15 * least(25.0 * greatest(unique_roles - 1, 0), 100)
             + 0.10 * least(200.0::DOUBLE * weekend_count / scan_count, 100), 1) AS behavior_risk_score
FROM per_user, top
"""


# Reference SQL of the behaviour profiles over the whole log, rounding half to
# even; rounded shares and mean tokens feed the z-score and the risk.
USER_BEHAVIOR_SQL = SCANS_SQL + """
, p AS (
    SELECT user_name, count(*)::BIGINT AS scans, count(*) FILTER (WHERE flagged)::BIGINT AS flags,
           count(*) FILTER (WHERE isodow(usage_time AT TIME ZONE 'UTC') >= 6)::BIGINT AS weekend_scans,
           count(*) FILTER (WHERE hour(usage_time AT TIME ZONE 'UTC') < 6
                            OR hour(usage_time AT TIME ZONE 'UTC') >= 22)::BIGINT AS night_scans,
           sum(tokens)::BIGINT AS total_tokens, count(DISTINCT role_name)::BIGINT AS roles,
           count(DISTINCT source)::BIGINT AS sources, min(usage_time) AS first_seen, max(usage_time) AS last_seen
    FROM scans WHERE user_name IS NOT NULL GROUP BY user_name
), r AS (
    SELECT *, round_even(100.0::DOUBLE * flags / scans, 1) AS flag_pct,
           round_even(100.0::DOUBLE * weekend_scans / scans, 1) AS weekend_pct,
           round_even(100.0::DOUBLE * night_scans / scans, 1) AS night_pct,
           round_even(total_tokens::DOUBLE / scans, 0) AS avg_tokens
    FROM p
), s AS (
    SELECT avg(avg_tokens) AS mu, coalesce(stddev_samp(avg_tokens), 0) AS sigma, max(flags) AS top FROM r
), z AS (
    SELECT r.*, coalesce(round_even((avg_tokens - mu) / greatest(sigma, 1), 2), 0) AS z_score, top FROM r, s
)
SELECT user_name, scans, flags, weekend_scans, night_scans, total_tokens, roles, sources, first_seen, last_seen,
       flag_pct, weekend_pct, night_pct, avg_tokens, z_score,
       round_even(0.3 * flag_pct + 0.2 * night_pct + 0.15 * weekend_pct + 0.15 * least(greatest(z_score, 0), 100)
                  + CASE WHEN roles > 1 THEN 2 ELSE 0 END + 10.0 * flags / greatest(top, 1), 1) AS risk
FROM z
"""

USER_RISK_RANKING_SQL = SCANS_SQL + """
, u AS (
    SELECT user_name, count(*)::BIGINT AS scans, count(*) FILTER (WHERE flagged)::BIGINT AS flags,
           count(*) FILTER (WHERE hour(usage_time AT TIME ZONE 'UTC') < 8
                            OR hour(usage_time AT TIME ZONE 'UTC') >= 20)::BIGINT AS off_hours,
           count(DISTINCT role_name)::BIGINT AS roles, sum(credits)::DOUBLE AS credits
    FROM scans
    WHERE usage_time >= TIMESTAMPTZ '2024-05-20 00:00:00+00' AND usage_time < TIMESTAMPTZ '2024-05-27 00:00:00+00'
    GROUP BY user_name HAVING count(*) >= 5
), top AS (SELECT max(flags) AS f, max(credits) AS c FROM u)
SELECT row_number() OVER (ORDER BY risk DESC, user_name ASC NULLS LAST)::INTEGER AS rank, *
FROM (
    SELECT user_name, scans, flags, round(100.0::DOUBLE * flags / scans, 2) AS flag_pct, off_hours, roles, credits,
           round(0.30 * least(100.0::DOUBLE * flags / scans, 100)
                 + 0.25 * least(100.0::DOUBLE * flags / greatest(top.f, 1), 100)
                 + 0.20 * least(200.0::DOUBLE * off_hours / scans, 100)
                 + 0.15 * least(25.0 * greatest(roles - 1, 0), 100)
                 + 0.10 * least(50.0 * coalesce(credits, 0) / greatest(coalesce(top.c, 0), 0.001), 100), 1) AS risk
    FROM u, top
)
QUALIFY rank <= 15
"""

CORRELATED_USERS_SQL = SCANS_SQL + """
, w AS (
    SELECT * FROM scans
    WHERE user_name IS NOT NULL
      AND usage_time >= TIMESTAMPTZ '2024-05-20 00:00:00+00' AND usage_time < TIMESTAMPTZ '2024-05-27 00:00:00+00'
), h AS (
    SELECT user_name, date_trunc('hour', usage_time AT TIME ZONE 'UTC') AS hr, count(*) AS c FROM w GROUP BY 1, 2
), v AS (
    SELECT user_name, bool_or(hrs >= 5 AND c >= 10 AND c * hrs >= 3 * tot) AS in_velocity
    FROM (SELECT *, sum(c) OVER (PARTITION BY user_name) AS tot, count(*) OVER (PARTITION BY user_name) AS hrs FROM h)
    GROUP BY user_name
), f AS (
    SELECT user_name,
           bool_or(flagged AND role_name IN ('ACCOUNTADMIN', 'SYSADMIN', 'SECURITYADMIN')) AS in_privileged,
           bool_or(flagged AND (hour(usage_time AT TIME ZONE 'UTC') < 8
                                OR hour(usage_time AT TIME ZONE 'UTC') >= 20)) AS in_off_hours
    FROM w GROUP BY user_name
)
SELECT user_name, coalesce(in_privileged, false) AS in_privileged, coalesce(in_off_hours, false) AS in_off_hours,
       in_velocity,
       (coalesce(in_privileged, false)::INTEGER + coalesce(in_off_hours, false)::INTEGER
        + in_velocity::INTEGER)::INTEGER AS lists
FROM f JOIN v USING (user_name)
WHERE coalesce(in_privileged, false)::INTEGER + coalesce(in_off_hours, false)::INTEGER + in_velocity::INTEGER >= 2
"""

BEHAVIOR_SUMMARY_SQL = f"""
SELECT count(*)::BIGINT AS users, count(*) FILTER (WHERE risk > 30)::BIGINT AS high_risk_users, avg(risk) AS avg_risk
FROM ({USER_BEHAVIOR_SQL})
"""

USER_HOUR_HEATMAP_SQL = SCANS_SQL + """
SELECT user_name, ((isodow(usage_time AT TIME ZONE 'UTC') - 1) * 24 + hour(usage_time AT TIME ZONE 'UTC'))::INTEGER
           AS hour_of_week,
       count(*)::BIGINT AS scans, count(*) FILTER (WHERE flagged)::BIGINT AS flags
FROM scans WHERE user_name IS NOT NULL GROUP BY 1, 2
"""

BASELINE_DEVIATION_SQL = SCANS_SQL + """
, w AS (
    SELECT user_name, ceil((epoch_us(TIMESTAMPTZ '2024-05-27 00:00:00+00') - epoch_us(usage_time)) / 604800000000)::INTEGER
               AS week, tokens, coalesce(flagged, false) AS flag,
           hour(usage_time AT TIME ZONE 'UTC') < 8 OR hour(usage_time AT TIME ZONE 'UTC') >= 20 AS off
    FROM scans
    WHERE user_name IS NOT NULL AND usage_time >= TIMESTAMPTZ '2024-02-26 00:00:00+00'
      AND usage_time < TIMESTAMPTZ '2024-05-27 00:00:00+00'
), dense AS (
    SELECT u.user_name, k.week, count(w.week) AS scans, coalesce(sum(tokens), 0)::DOUBLE AS tokens,
           count(*) FILTER (WHERE flag) AS flags, count(*) FILTER (WHERE off) AS off_hours
    FROM (SELECT DISTINCT user_name FROM w) u CROSS JOIN (SELECT unnest(range(1, 14)) AS week) k
    LEFT JOIN w ON w.user_name = u.user_name AND w.week = k.week
    GROUP BY 1, 2
), z AS (
    SELECT user_name, """ + ", ".join(
    f"(max({m}) FILTER (WHERE week = 1) - avg({m}) FILTER (WHERE week > 1))"
    f" / greatest(stddev_samp({m}) FILTER (WHERE week > 1), 1) AS {m}_z" for m in MEASURES
) + """
    FROM dense GROUP BY user_name
)
SELECT *, greatest(abs(scans_z), abs(tokens_z), abs(flags_z), abs(off_hours_z)) AS deviation FROM z
"""

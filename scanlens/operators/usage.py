"""Usage rollups: volume, credits, tokens and flags by source, role, user and time.

Every rollup is one grouped aggregate, which Spark splits into a map-side
partial aggregate and a final one, so a hot key such as a round-the-clock
service account is reduced inside each task before anything is shuffled.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlens.config import DEFAULT, Settings
from scanlens.functions import (
    count_true,
    flagged,
    round_half_away,
    round_half_even,
    utc_date,
    utc_hour,
    utc_hour_start,
)
from scanlens.operators.common import last, top_ranked
from scanlens.sources.scan_log import SCANS_SQL


def _rate(num: str, den: str):
    return F.try_divide(F.col(num) * 100.0, F.col(den).cast("double"))


def usage_by_source(scans: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """Per client source: scans, credits, tokens, mean tokens, flags and flag rate."""
    agg = last(scans, as_of, days).groupBy("source").agg(
        F.count("*").alias("scan_count"),
        F.sum("credits").alias("total_credits"),
        F.sum("tokens").alias("total_tokens"),
        count_true(flagged()).alias("flagged_count"),
    )
    return agg.select(
        "source",
        "scan_count",
        "total_credits",
        "total_tokens",
        (F.col("total_tokens") / F.col("scan_count")).alias("avg_tokens"),
        "flagged_count",
        round_half_away(_rate("flagged_count", "scan_count"), 2).alias("flag_rate_pct"),
    ).orderBy(F.desc_nulls_last("total_credits"), F.asc_nulls_last("source"))


def hourly_trend(scans: DataFrame, as_of: datetime, days: int = 3) -> DataFrame:
    """Per UTC clock hour holding scans: scans, credits and flags, oldest first."""
    return (
        last(scans, as_of, days)
        .groupBy(utc_hour_start("usage_time").alias("scan_hour"))
        .agg(
            F.count("*").alias("scan_count"),
            F.sum("credits").alias("hourly_credits"),
            count_true(flagged()).alias("flagged_count"),
        )
        .orderBy("scan_hour")
    )


def daily_summary(scans: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """Per UTC day: scans, distinct users, credits, tokens, flags and flag rate, newest first."""
    agg = last(scans, as_of, days).groupBy(utc_date("usage_time").alias("scan_date")).agg(
        F.count("*").alias("total_scans"),
        F.count_distinct("user_name").alias("unique_users"),
        F.sum("credits").alias("daily_credits"),
        F.sum("tokens").alias("daily_tokens"),
        count_true(flagged()).alias("daily_flagged"),
    )
    return agg.withColumn(
        "daily_flag_rate_pct", round_half_away(_rate("daily_flagged", "total_scans"), 2)
    ).orderBy(F.desc("scan_date"))


def role_audit(scans: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """Per role: scans, credits and flags, busiest role first."""
    return (
        last(scans, as_of, days)
        .groupBy("role_name")
        .agg(
            F.count("*").alias("scan_count"),
            F.sum("credits").alias("total_credits"),
            count_true(flagged()).alias("flagged_count"),
        )
        .orderBy(F.desc("scan_count"), F.asc_nulls_last("role_name"))
    )


def token_breakdown(scans: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """Per source: the four token sums and the input and output credit sums."""
    return (
        last(scans, as_of, days)
        .groupBy("source")
        .agg(
            F.sum("token_detail.input").alias("input_tokens"),
            F.sum("token_detail.output").alias("output_tokens"),
            F.sum("token_detail.cache_read_input").alias("cache_read_tokens"),
            F.sum("token_detail.cache_write_input").alias("cache_write_tokens"),
            F.sum("credit_detail.input").alias("input_credits"),
            F.sum("credit_detail.output").alias("output_credits"),
        )
        .orderBy(F.desc_nulls_last("input_tokens"), F.asc_nulls_last("source"))
    )


def tool_results(scans: DataFrame) -> DataFrame:
    """One row per scanned tool result with its 0-based position in the scan.

    Empty and NULL arrays give no row; an item stored twice gives two rows.
    """
    items = scans.select(
        "scan_id",
        "request_id",
        "user_name",
        "usage_time",
        "flagged",
        F.posexplode("tool_results").alias("position", "item"),
    )
    return items.select(
        "scan_id",
        F.col("position").cast("int").alias("position"),
        "request_id",
        "user_name",
        "usage_time",
        "flagged",
        F.col("item.tool_use_id").alias("tool_use_id"),
        F.col("item.tool_type").alias("tool_type"),
        F.col("item.indirect_prompt_injection").alias("indirect_prompt_injection"),
        F.col("item.token_count").alias("token_count"),
    )


def tool_type_stats(scans: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """Per tool type: items, indirect injections and mean token count."""
    items = last(scans, as_of, days).select(F.explode("tool_results").alias("item"))
    return (
        items.groupBy(F.col("item.tool_type").alias("tool_type"))
        .agg(
            F.count("*").alias("item_count"),
            count_true(F.col("item.indirect_prompt_injection")).alias("injection_detected"),
            F.avg("item.token_count").alias("avg_token_count"),
        )
        .orderBy(F.desc("item_count"), F.asc_nulls_last("tool_type"))
    )


def _chains(scans: DataFrame, as_of: datetime, days: int) -> DataFrame:
    return last(scans, as_of, days).where(F.col("parent_request_id").isNotNull())


def request_chains(scans: DataFrame, as_of: datetime, days: int = 7, n: int = 50) -> DataFrame:
    """Parent requests with more than one direct child scan, most children first."""
    agg = (
        _chains(scans, as_of, days)
        .groupBy("parent_request_id")
        .agg(
            F.count("*").alias("child_scans"),
            F.sum("credits").alias("total_credits"),
            F.array_sort(F.collect_set("source")).alias("sources_involved"),
            F.max(flagged().cast("int")).alias("any_flagged"),
        )
        .where(F.col("child_scans") > 1)
    )
    return top_ranked(agg, [F.desc("child_scans"), F.asc("parent_request_id")], n)


def chain_exposure(scans: DataFrame, as_of: datetime, days: int = 7, n: int = 30) -> DataFrame:
    """Nested-request chains ranked by flags, then size."""
    agg = (
        _chains(scans, as_of, days)
        .groupBy("parent_request_id")
        .agg(
            F.count("*").alias("chain_scans"),
            F.count_distinct("user_name").alias("unique_users"),
            F.array_sort(F.collect_set("source")).alias("sources"),
            F.sum("credits").alias("total_credits"),
            count_true(flagged()).alias("flagged_count"),
            F.max("usage_time").alias("last_activity"),
        )
        .where(F.col("chain_scans") > 1)
    )
    return top_ranked(
        agg, [F.desc("flagged_count"), F.desc("chain_scans"), F.asc("parent_request_id")], n
    )


def hourly_summary(scans: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """Per UTC hour, source and role: scans, credits, tokens, flags and flag rate."""
    return summarize_hours(last(scans, as_of, days))


def hourly_counters(scans: DataFrame) -> DataFrame:
    """Additive counters per (hour, source, role); merged by summing."""
    return scans.groupBy(
        utc_hour_start("usage_time").alias("scan_hour"), "source", "role_name"
    ).agg(
        F.count("*").alias("scan_count"),
        F.sum("credits").alias("total_credits"),
        F.sum("tokens").alias("total_tokens"),
        count_true(flagged()).alias("flagged_count"),
    )


def finish_hourly(counters: DataFrame) -> DataFrame:
    """Flag rate on top of merged hourly counters."""
    return counters.select(
        "scan_hour",
        "source",
        "role_name",
        "scan_count",
        "total_credits",
        "total_tokens",
        "flagged_count",
        round_half_away(_rate("flagged_count", "scan_count"), 2).alias("flag_rate_pct"),
    )


def summarize_hours(scans: DataFrame) -> DataFrame:
    return finish_hourly(hourly_counters(scans))


def headline_kpis(scans: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """One row of headline figures; empty input gives zeros and trust 100."""
    agg = scans.agg(
        F.count("*").alias("total_scans"),
        count_true(flagged()).alias("total_flags"),
        F.coalesce(F.sum("credits").cast("double"), F.lit(0.0)).alias("total_credits"),
        F.count_distinct("user_name").alias("unique_users"),
        F.count_distinct("source").alias("unique_sources"),
    )
    rate = F.coalesce(_rate("total_flags", "total_scans"), F.lit(0.0))
    return agg.select(
        "total_scans",
        "total_flags",
        "total_credits",
        rate.alias("flag_rate_pct"),
        round_half_even(100.0 - rate, 1).alias("trust_score"),
        (rate >= cfg.breaker_pct).alias("breaker_active"),
        "unique_users",
        "unique_sources",
    )


def flags_by_hour_of_day(scans: DataFrame) -> DataFrame:
    """Flagged scans per UTC hour of day; hours without a flag are absent."""
    return (
        scans.where(F.col("flagged"))
        .groupBy(utc_hour("usage_time").alias("hour_of_day"))
        .agg(F.count("*").alias("flags"))
        .orderBy("hour_of_day")
    )


def distinct_sources(scans: DataFrame) -> DataFrame:
    """Sorted distinct non-NULL sources."""
    return scans.select("source").where(F.col("source").isNotNull()).distinct().orderBy("source")


def top_users(scans: DataFrame, as_of: datetime, days: int = 7, n: int = 20) -> DataFrame:
    """Users with most scans, with credits and flags; NULL users form one group."""
    agg = last(scans, as_of, days).groupBy("user_name").agg(
        F.count("*").alias("scan_count"),
        F.sum("credits").alias("total_credits"),
        count_true(flagged()).alias("flagged_count"),
    )
    return top_ranked(agg, [F.desc("scan_count"), F.asc_nulls_last("user_name")], n)


def top_cost_users(scans: DataFrame, n: int = 10) -> DataFrame:
    """Users with the highest credit spend, with scans, tokens and credits per scan."""
    agg = (
        scans.where(F.col("user_name").isNotNull())
        .groupBy("user_name")
        .agg(
            F.sum("credits").cast("double").alias("total_credits"),
            F.count("*").alias("scan_count"),
            F.sum("tokens").alias("total_tokens"),
        )
        .withColumn(
            "credits_per_scan",
            round_half_even(F.col("total_credits") / F.col("scan_count"), 8),
        )
    )
    return top_ranked(agg, [F.desc_nulls_last("total_credits"), F.asc("user_name")], n)


def containment_candidates(scans: DataFrame, n: int = 5) -> DataFrame:
    """The users flagged most recently, the data behind a kill switch."""
    agg = (
        scans.where(F.col("flagged") & F.col("user_name").isNotNull())
        .groupBy("user_name")
        .agg(F.max("usage_time").alias("last_flagged_at"), F.count("*").alias("flags"))
    )
    return top_ranked(agg, [F.desc("last_flagged_at"), F.asc("user_name")], n)


# Reference SQL of the reports above at their standard parameters (as of
# 2024-05-27 00:00 UTC), over the scan log registered as the view scan_log.
_WEEK = "usage_time >= TIMESTAMPTZ '2024-05-20 00:00:00+00' AND usage_time < TIMESTAMPTZ '2024-05-27 00:00:00+00'"
_MONTH = "usage_time >= TIMESTAMPTZ '2024-04-27 00:00:00+00' AND usage_time < TIMESTAMPTZ '2024-05-27 00:00:00+00'"
_FLAGS = "count(*) FILTER (WHERE flagged)::BIGINT"

USAGE_BY_SOURCE_SQL = SCANS_SQL + f"""
SELECT source, count(*)::BIGINT AS scan_count, sum(credits)::DECIMAL(28,9) AS total_credits,
       sum(tokens)::BIGINT AS total_tokens, sum(tokens)::DOUBLE / count(*) AS avg_tokens,
       {_FLAGS} AS flagged_count, round(100.0::DOUBLE * {_FLAGS} / count(*), 2) AS flag_rate_pct
FROM scans WHERE {_WEEK} GROUP BY source
"""

HOURLY_TREND_SQL = SCANS_SQL + """
SELECT date_trunc('hour', usage_time AT TIME ZONE 'UTC') AS scan_hour, count(*)::BIGINT AS scan_count,
       sum(credits)::DECIMAL(28,9) AS hourly_credits, count(*) FILTER (WHERE flagged)::BIGINT AS flagged_count
FROM scans
WHERE usage_time >= TIMESTAMPTZ '2024-05-24 00:00:00+00' AND usage_time < TIMESTAMPTZ '2024-05-27 00:00:00+00'
GROUP BY 1
"""

DAILY_SUMMARY_SQL = SCANS_SQL + f"""
SELECT CAST(usage_time AT TIME ZONE 'UTC' AS DATE) AS scan_date, count(*)::BIGINT AS total_scans,
       count(DISTINCT user_name)::BIGINT AS unique_users, sum(credits)::DECIMAL(28,9) AS daily_credits,
       sum(tokens)::BIGINT AS daily_tokens, {_FLAGS} AS daily_flagged,
       round(100.0::DOUBLE * {_FLAGS} / count(*), 2) AS daily_flag_rate_pct
FROM scans WHERE {_MONTH} GROUP BY 1
"""

ROLE_AUDIT_SQL = SCANS_SQL + f"""
SELECT role_name, count(*)::BIGINT AS scan_count, sum(credits)::DECIMAL(28,9) AS total_credits,
       {_FLAGS} AS flagged_count
FROM scans WHERE {_WEEK} GROUP BY role_name
"""

TOKEN_BREAKDOWN_SQL = SCANS_SQL + f"""
SELECT source, sum(token_detail.input)::BIGINT AS input_tokens, sum(token_detail.output)::BIGINT AS output_tokens,
       sum(token_detail.cache_read_input)::BIGINT AS cache_read_tokens,
       sum(token_detail.cache_write_input)::BIGINT AS cache_write_tokens,
       sum(credit_detail.input)::DECIMAL(28,9) AS input_credits,
       sum(credit_detail.output)::DECIMAL(28,9) AS output_credits
FROM scans WHERE {_WEEK} GROUP BY source
"""

TOOL_TYPE_STATS_SQL = SCANS_SQL + f"""
SELECT item.tool_type AS tool_type, count(*)::BIGINT AS item_count,
       count(*) FILTER (WHERE item.indirect_prompt_injection)::BIGINT AS injection_detected,
       avg(item.token_count)::DOUBLE AS avg_token_count
FROM (SELECT unnest(tool_results) AS item FROM scans WHERE {_WEEK}) GROUP BY 1
"""

HOURLY_SUMMARY_SQL = SCANS_SQL + f"""
SELECT date_trunc('hour', usage_time AT TIME ZONE 'UTC') AS scan_hour, source, role_name,
       count(*)::BIGINT AS scan_count, sum(credits)::DECIMAL(28,9) AS total_credits,
       sum(tokens)::BIGINT AS total_tokens, {_FLAGS} AS flagged_count,
       round(100.0::DOUBLE * {_FLAGS} / count(*), 2) AS flag_rate_pct
FROM scans WHERE {_MONTH} GROUP BY 1, 2, 3
"""

FLAGS_BY_HOUR_OF_DAY_SQL = SCANS_SQL + """
SELECT hour(usage_time AT TIME ZONE 'UTC')::INTEGER AS hour_of_day, count(*)::BIGINT AS flags
FROM scans WHERE flagged GROUP BY 1
"""

DISTINCT_SOURCES_SQL = """
SELECT DISTINCT source FROM scan_log WHERE source IS NOT NULL
"""

TOP_USERS_SQL = SCANS_SQL + f"""
SELECT row_number() OVER (ORDER BY scan_count DESC, user_name ASC NULLS LAST)::INTEGER AS rank, *
FROM (SELECT user_name, count(*)::BIGINT AS scan_count, sum(credits)::DECIMAL(28,9) AS total_credits,
             {_FLAGS} AS flagged_count
      FROM scans WHERE {_WEEK} GROUP BY user_name)
QUALIFY rank <= 20
"""

CONTAINMENT_CANDIDATES_SQL = SCANS_SQL + """
SELECT row_number() OVER (ORDER BY last_flagged_at DESC, user_name)::INTEGER AS rank, *
FROM (SELECT user_name, max(usage_time) AS last_flagged_at, count(*)::BIGINT AS flags
      FROM scans WHERE flagged AND user_name IS NOT NULL GROUP BY user_name)
QUALIFY rank <= 5
"""

REQUEST_CHAINS_SQL = SCANS_SQL + f"""
SELECT row_number() OVER (ORDER BY child_scans DESC, parent_request_id)::INTEGER AS rank, *
FROM (SELECT parent_request_id, count(*)::BIGINT AS child_scans, sum(credits)::DECIMAL(28,9) AS total_credits,
             array_to_string(list_sort(list_distinct(list(source))), ',') AS sources_involved,
             max(CASE WHEN flagged THEN 1 ELSE 0 END)::INTEGER AS any_flagged
      FROM scans WHERE {_WEEK} AND parent_request_id IS NOT NULL
      GROUP BY parent_request_id HAVING count(*) > 1)
QUALIFY rank <= 50
"""

HEADLINE_KPIS_SQL = SCANS_SQL + f"""
, k AS (
    SELECT count(*)::BIGINT AS total_scans, {_FLAGS} AS total_flags,
           coalesce(sum(credits), 0)::DOUBLE AS total_credits,
           count(DISTINCT user_name)::BIGINT AS unique_users, count(DISTINCT source)::BIGINT AS unique_sources
    FROM scans
), r AS (SELECT *, CASE WHEN total_scans > 0 THEN 100.0::DOUBLE * total_flags / total_scans ELSE 0 END AS rate FROM k)
SELECT total_scans, total_flags, total_credits, rate AS flag_rate_pct, round_even(100 - rate, 1) AS trust_score,
       rate >= 15 AS breaker_active, unique_users, unique_sources
FROM r
"""

TOOL_RESULTS_SQL = SCANS_SQL + """
SELECT s.scan_id, (g.i - 1)::INTEGER AS position, request_id, user_name, usage_time, flagged,
       tool_results[g.i].tool_use_id AS tool_use_id, tool_results[g.i].tool_type AS tool_type,
       tool_results[g.i].indirect_prompt_injection AS indirect_prompt_injection,
       tool_results[g.i].token_count AS token_count
FROM scans s, generate_series(1, coalesce(len(s.tool_results), 0)) AS g(i)
"""

CHAIN_EXPOSURE_SQL = SCANS_SQL + f"""
SELECT row_number() OVER (ORDER BY flagged_count DESC, chain_scans DESC, parent_request_id)::INTEGER AS rank, *
FROM (SELECT parent_request_id, count(*)::BIGINT AS chain_scans, count(DISTINCT user_name)::BIGINT AS unique_users,
             array_to_string(list_sort(list_distinct(list(source))), ',') AS sources,
             sum(credits)::DECIMAL(28,9) AS total_credits, {_FLAGS} AS flagged_count,
             max(usage_time) AS last_activity
      FROM scans WHERE {_WEEK} AND parent_request_id IS NOT NULL
      GROUP BY parent_request_id HAVING count(*) > 1)
QUALIFY rank <= 30
"""

TOP_COST_USERS_SQL = SCANS_SQL + """
SELECT row_number() OVER (ORDER BY total_credits DESC NULLS LAST, user_name)::INTEGER AS rank, *,
       round_even(total_credits / scan_count, 8) AS credits_per_scan
FROM (SELECT user_name, sum(credits)::DOUBLE AS total_credits, count(*)::BIGINT AS scan_count,
             sum(tokens)::BIGINT AS total_tokens
      FROM scans WHERE user_name IS NOT NULL GROUP BY user_name)
QUALIFY rank <= 10
"""

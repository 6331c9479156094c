"""Correlation of two accounts' logs: users under attack in both at about the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlens.config import DEFAULT, Settings
from scanlens.functions import count_true, micros, privileged
from scanlens.functions.calendar import MICROS_PER_MINUTE
from scanlens.session import written_once
from scanlens.sources.scan_log import SCANS_SQL


def cross_account_attacks(scans: DataFrame, minutes: int = 60, cfg: Settings = DEFAULT) -> DataFrame:
    """Users flagged in one account within ``minutes`` of being flagged in the other.

    ``scans`` are the scans of both accounts, told apart by ``origin`` 'log' and 'feed'.
    Time is cut into slots of ``minutes``: a flag in the same slot of the other account
    is always near enough, and of the slots before and after only the last and the first
    flag matter.  So each flag is compared with one row per user and slot, and counts
    once, however many flags it is near to.  NULL users match nobody.
    """
    span = minutes * MICROS_PER_MINUTE
    flags = scans.where(F.col("flagged") & F.col("user_name").isNotNull()).select(
        "user_name", "origin", "usage_time", privileged(cfg=cfg).alias("privileged"), micros("usage_time").alias("at")
    )
    flags = written_once(flags.withColumn("slot", F.floor(F.col("at") / span)), "flagged-scans")
    slots = flags.groupBy("user_name", "origin", "slot").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    other = F.when(F.col("origin") == "log", "feed").otherwise("log").alias("origin")
    # What a slot's flags have near them in the other account: flags of the same slot,
    # the last one of the slot before, the first one of the slot after.
    none = F.lit(None).cast("bigint")
    near = (
        slots.select("user_name", other, "slot", F.lit(True).alias("here"), none.alias("before"), none.alias("after"))
        .union(slots.select("user_name", other, F.col("slot") + 1, F.lit(False), F.col("last"), none))
        .union(slots.select("user_name", other, F.col("slot") - 1, F.lit(False), none, F.col("first")))
        .groupBy("user_name", "origin", "slot")
        .agg(F.max("here").alias("here"), F.max("before").alias("before"), F.min("after").alias("after"))
    )
    matched = flags.join(near, ["user_name", "origin", "slot"]).where(
        F.col("here") | (F.col("before") >= F.col("at") - span) | (F.col("after") <= F.col("at") + span)
    )
    return matched.groupBy("user_name").agg(
        count_true(F.col("origin") == "log").alias("log_flags"),
        count_true(F.col("origin") == "feed").alias("feed_flags"),
        F.min("usage_time").alias("first_time"),
        F.max("usage_time").alias("last_time"),
        F.max("privileged").alias("privileged"),
    )


CROSS_ACCOUNT_ATTACKS_SQL = SCANS_SQL + """
, flags AS (
    SELECT row_number() OVER () AS id, * FROM (
        SELECT 'log' AS origin, user_name, usage_time, role_name FROM scans
        WHERE flagged AND (tokens IS NULL OR tokens >= 0)
        UNION ALL
        SELECT 'feed', user_name, usage_time, role_name FROM (SELECT DISTINCT * FROM scan_feed) WHERE guardrails_signal
    ) WHERE user_name IS NOT NULL
), matched AS (
    SELECT DISTINCT a.* FROM flags a JOIN flags b ON a.user_name = b.user_name AND a.origin <> b.origin
       AND b.usage_time BETWEEN a.usage_time - INTERVAL 60 MINUTE AND a.usage_time + INTERVAL 60 MINUTE
)
SELECT user_name, count(*) FILTER (WHERE origin = 'log')::BIGINT AS log_flags,
       count(*) FILTER (WHERE origin = 'feed')::BIGINT AS feed_flags, min(usage_time) AS first_time,
       max(usage_time) AS last_time,
       bool_or(coalesce(role_name IN ('ACCOUNTADMIN', 'SYSADMIN', 'SECURITYADMIN'), false)) AS privileged
FROM matched GROUP BY user_name
"""

"""Replay of alert rules over the whole log at many thresholds in one pass.

A tick fires at every threshold up to the highest one that it still reaches, its level.
So one level per tick answers for all thresholds, and the same holds for a date (the
highest level of its ticks) and for a flagged scan (the highest level of the ticks
whose window holds it), which counts each scan once although windows overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlens.config import DEFAULT, Settings
from scanlens.operators import alerts
from scanlens.session import written_once

#: Per rule the lowest and highest threshold, and the steps of 1 between them.
THRESHOLDS = {"circuit_breaker": (5, 50, 1), "velocity": (2, 10, 2)}
#: Both rules look back an hour; flags are counted in slots of five minutes.
WINDOW_MINUTES, SLOT_MINUTES = 60, 5


def _levels(ticks: DataFrame, rule: str, reached: str) -> DataFrame:
    """Ticks that fire at all, with the highest threshold reached in whole steps."""
    low, high, steps = THRESHOLDS[rule]
    level = F.least(F.expr(reached), F.lit(high * steps)).alias("level")
    return ticks.select(F.lit(rule).alias("rule"), "tick_min", level).where(F.col("level") >= low * steps)


def alert_backtest(scans: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Firings, days with one, and flagged scans in the hour before one, for each
    threshold of the circuit breaker (5 to 50 %) and of the velocity rule (2 to 10 times
    a user's mean).  Every threshold has a row, also where nothing fires.

    All work after the first aggregates is bounded by the span of time: scans are read
    for counters per minute and per user and ten minutes.
    """
    minutes = written_once(alerts.minute_counters(scans, cfg), "minute-counters")
    breaker = _levels(alerts.window_sums(minutes, 5, WINDOW_MINUTES, 5, ["n", "f"]), "circuit_breaker", "100 * f div n")
    busy = alerts.busy_hours(alerts.user_bucket_counts(scans), cfg).selectExpr("tick_min", "2 * c * active7 div total7 AS reached")
    velocity = _levels(busy.groupBy("tick_min").agg(F.max("reached").alias("reached")), "velocity", "reached")
    ticks = written_once(breaker.union(velocity), "alert-levels")

    day = F.floor(F.col("tick_min") / (24 * 60)).alias("day")
    days = ticks.groupBy("rule", day).agg(F.max("level").alias("level"))
    slot = F.col("tick_min") / SLOT_MINUTES
    slots = F.explode(F.sequence((slot - WINDOW_MINUTES // SLOT_MINUTES).cast("bigint"), (slot - 1).cast("bigint"))).alias("slot")
    reach = ticks.select("rule", "level", slots).groupBy("rule", "slot").agg(F.max("level").alias("level"))
    flags = minutes.groupBy(F.floor(F.col("minute") / SLOT_MINUTES).alias("slot")).agg(F.sum("f").alias("flags"))
    counted = (
        ticks.select("rule", "level", F.lit(1).alias("firings"), F.lit(0).alias("days"), F.lit(0).alias("flags"))
        .union(days.select("rule", "level", F.lit(0), F.lit(1), F.lit(0)))
        .union(reach.join(flags, "slot").select("rule", "level", F.lit(0), F.lit(0), "flags"))
        .groupBy("rule", "level")
        .agg(*[F.sum(name).alias(name) for name in ("firings", "days", "flags")])
    )
    # A level counts for its own threshold and all lower ones.
    offered = None
    for rule, (low, high, steps) in THRESHOLDS.items():
        own = scans.sparkSession.range(low * steps, high * steps + 1).select(F.lit(rule).alias("rule"), F.col("id").alias("step"), (F.col("id") / steps).alias("threshold"))
        offered = own if offered is None else offered.union(own)
    lowest = F.create_map(*[F.lit(x) for rule, (low, _, steps) in THRESHOLDS.items() for x in (rule, low * steps)])[F.col("rule")]
    per_step = counted.select("*", F.explode(F.sequence(lowest.cast("bigint"), F.col("level"))).alias("step"))
    per_step = per_step.groupBy("rule", "step").agg(*[F.sum(name).alias(name) for name in ("firings", "days", "flags")])
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("bigint")
    return (
        offered.join(per_step, ["rule", "step"], "left")
        .select("rule", "threshold", count("firings").alias("firings"), count("days").alias("days"), count("flags").alias("flags_caught"))
        .orderBy("rule", "threshold")
    )


ALERT_BACKTEST_SQL = """
WITH scans AS (
    SELECT * EXCLUDE (rn), usage_time AT TIME ZONE 'UTC' AS t
    FROM (SELECT *, row_number() OVER (PARTITION BY scan_id ORDER BY loaded_at) AS rn FROM scan_log)
    WHERE rn = 1
), rates AS (
    SELECT tick, count(*) AS n, count(*) FILTER (WHERE flagged) AS f
    FROM (SELECT flagged, unnest(generate_series(time_bucket(INTERVAL 5 MINUTE, t) + INTERVAL 5 MINUTE,
                                                 t + INTERVAL 1 HOUR, INTERVAL 5 MINUTE)) AS tick FROM scans)
    GROUP BY tick
), hot AS (
    SELECT user_name, tick, count(*) AS c
    FROM (SELECT user_name, unnest(generate_series(time_bucket(INTERVAL 10 MINUTE, t) + INTERVAL 10 MINUTE,
                                                   t + INTERVAL 1 HOUR, INTERVAL 10 MINUTE)) AS tick
          FROM scans WHERE user_name IS NOT NULL)
    GROUP BY 1, 2 HAVING count(*) >= 10
), week AS (
    SELECT h.user_name, h.tick, any_value(h.c) AS c, count(*) AS total7,
           count(DISTINCT date_trunc('hour', s.t)) AS hours7
    FROM hot h JOIN scans s ON s.user_name = h.user_name AND s.t >= h.tick - INTERVAL 7 DAY AND s.t < h.tick
    GROUP BY 1, 2
), thresholds AS (
    SELECT 'circuit_breaker' AS rule, unnest(range(5, 51))::DOUBLE AS threshold
    UNION ALL SELECT 'velocity', unnest(range(4, 21)) / 2.0
), fired AS (
    SELECT DISTINCT rule, threshold, tick FROM thresholds JOIN rates ON 100 * f >= threshold * n
    WHERE rule = 'circuit_breaker'
    UNION ALL
    SELECT DISTINCT rule, threshold, tick FROM thresholds JOIN week ON c * hours7 >= threshold * total7
    WHERE rule = 'velocity'
), caught AS (
    SELECT rule, threshold, count(DISTINCT scan_id) AS flags
    FROM (SELECT scan_id, unnest(generate_series(time_bucket(INTERVAL 5 MINUTE, t) + INTERVAL 5 MINUTE,
                                                 t + INTERVAL 1 HOUR, INTERVAL 5 MINUTE)) AS tick
          FROM scans WHERE flagged)
    JOIN fired USING (tick) GROUP BY 1, 2
), counts AS (
    SELECT rule, threshold, count(*) AS firings, count(DISTINCT tick::DATE) AS days FROM fired GROUP BY 1, 2
)
SELECT rule, threshold, coalesce(firings, 0)::BIGINT AS firings, coalesce(days, 0)::BIGINT AS days,
       coalesce(flags, 0)::BIGINT AS flags_caught
FROM thresholds LEFT JOIN counts USING (rule, threshold) LEFT JOIN caught USING (rule, threshold)
"""

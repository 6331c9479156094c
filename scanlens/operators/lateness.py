"""Late arrivals: scans an event-time watermark would have called late.

The watermark after a load is the greatest ``usage_time`` landed by earlier
loads, minus the allowed delay.  Its running maximum over loads is computed in
three levels, so no window holds more than the loads of one minute, the minutes of
one day, or the days: each level carries in the maximum of what came before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanlens.functions import micros, utc_date
from scanlens.sources.scan_log import SCANS_SQL


def late_arrivals(scans: DataFrame, delay_minutes: int = 10) -> DataFrame:
    """Scans whose ``usage_time`` is before the watermark of their load.

    ``scans`` carries each scan once, at its earliest ``loaded_at``.  All scans of one
    bulk load share its mark; adaptive execution splits that join where a load is large.
    """
    loads = scans.groupBy("loaded_at").agg(F.max("usage_time").alias("load_max"))
    loads = loads.withColumn("load_minute", F.date_trunc("minute", "loaded_at")).withColumn("load_day", utc_date("loaded_at"))
    minutes = loads.groupBy("load_day", "load_minute").agg(F.max("load_max").alias("minute_max"))
    days = minutes.groupBy("load_day").agg(F.max("minute_max").alias("day_max"))

    def before(period: str, *within: str):
        return Window.partitionBy(*within).orderBy(period).rowsBetween(Window.unboundedPreceding, -1)

    days = days.select("load_day", F.max("day_max").over(before("load_day")).alias("prior_days"))
    minutes = minutes.withColumn("prior_minutes", F.max("minute_max").over(before("load_minute", "load_day"))).join(days, "load_day")
    loads = loads.withColumn("prior_loads", F.max("load_max").over(before("loaded_at", "load_minute"))).join(
        minutes.select("load_minute", F.greatest("prior_minutes", "prior_days").alias("prior")), "load_minute"
    )
    marks = loads.select(
        "loaded_at", (F.greatest("prior_loads", "prior") - F.expr(f"INTERVAL {delay_minutes} MINUTES")).alias("watermark")
    )
    late = scans.select("scan_id", "usage_time", "loaded_at").join(marks, "loaded_at").where(
        F.col("usage_time") < F.col("watermark")
    )
    return late.select(
        "scan_id",
        "usage_time",
        "loaded_at",
        "watermark",
        F.floor((micros("watermark") - micros("usage_time")) / 1_000_000).cast("bigint").alias("behind_seconds"),
    ).orderBy("loaded_at", "scan_id")


# Reference SQL of the late scans under a ten-minute watermark, over the scan
# log registered as the view scan_log.
LATE_ARRIVALS_SQL = SCANS_SQL + """
, loads AS (
    SELECT loaded_at, max(usage_time) AS load_max FROM scans GROUP BY loaded_at
), marks AS (
    SELECT loaded_at,
           max(load_max) OVER (ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 10 MINUTE AS watermark
    FROM loads
)
SELECT scan_id, usage_time, s.loaded_at, watermark,
       floor((epoch_us(watermark) - epoch_us(usage_time)) / 1000000)::BIGINT AS behind_seconds
FROM scans s JOIN marks USING (loaded_at)
WHERE usage_time < watermark
"""

"""Whether scanning was really on: silent hours, missing verdicts, unscanned callers."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlens.functions import count_true, utc_date, utc_hour
from scanlens.operators.common import last
from scanlens.sources.scan_log import SCANS_SQL


def scan_coverage(scans: DataFrame, as_of: datetime, days: int = 90) -> DataFrame:
    """One row for each of the ``days`` UTC dates before ``as_of``, also for silent ones.

    A caller is a request that called a scanned one; it counts as unscanned when the
    whole log, whatever the date, holds no scan of its own.
    """
    recent = last(scans, as_of, days).withColumn("report_date", utc_date("usage_time"))
    hours = recent.groupBy("report_date", utc_hour("usage_time").alias("hour")).agg(
        F.count("*").alias("scans"), count_true(F.col("flagged").isNull()).alias("no_verdict")
    )
    daily = hours.groupBy("report_date").agg(F.sum("scans").alias("scans"), F.count("*").alias("active"), F.sum("no_verdict").alias("no_verdict"))
    callers = recent.where("parent_request_id is not null").select("report_date", F.col("parent_request_id").alias("request_id")).distinct()
    requests = scans.where("request_id is not null").select("request_id").distinct().withColumn("scanned", F.lit(True))
    called = callers.join(requests, "request_id", "left").groupBy("report_date").agg(
        F.count("*").alias("callers"), count_true(F.col("scanned").isNull()).alias("unscanned_callers")
    )
    first = (as_of - timedelta(days=days)).date()
    dates = scans.sparkSession.range(days).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("report_date"))

    def figure(name: str):
        return F.coalesce(name, F.lit(0)).cast("bigint").alias(name)

    return dates.join(daily, "report_date", "left").join(called, "report_date", "left").select(
        "report_date", figure("scans"), (24 - F.coalesce("active", F.lit(0))).cast("int").alias("silent_hours"),
        figure("no_verdict"), figure("callers"), figure("unscanned_callers"),
    )


# Reference SQL as of 2024-05-27 00:00 UTC, over the scan log registered as scan_log.
SCAN_COVERAGE_SQL = SCANS_SQL + """
, dates AS (SELECT (DATE '2024-05-27' - INTERVAL (i) DAY)::DATE AS report_date FROM range(1, 91) AS r(i)),
daily AS (SELECT *, (usage_time AT TIME ZONE 'UTC')::DATE AS report_date FROM scans)
SELECT report_date, count(scan_id)::BIGINT AS scans,
       (24 - count(DISTINCT hour(usage_time AT TIME ZONE 'UTC')))::INTEGER AS silent_hours,
       count(*) FILTER (WHERE scan_id IS NOT NULL AND flagged IS NULL)::BIGINT AS no_verdict,
       count(DISTINCT parent_request_id)::BIGINT AS callers,
       count(DISTINCT parent_request_id) FILTER (WHERE parent_request_id NOT IN
           (SELECT request_id FROM scans WHERE request_id IS NOT NULL))::BIGINT AS unscanned_callers
FROM dates LEFT JOIN daily USING (report_date) GROUP BY report_date
"""

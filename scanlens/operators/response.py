"""How fast incidents are taken up and resolved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanlens.functions import count_true, micros, utc_date
from scanlens.functions.calendar import MICROS_PER_HOUR, MICROS_PER_MINUTE
from scanlens.operators.common import join_groups
from scanlens.operators.incidents import ENDED
from scanlens.session import written_once


def exact_quantiles(rows: DataFrame, keys: list[str], value: str, quantiles: dict[str, float], slot: int) -> DataFrame:
    """Exact quantiles of a whole-number column per group of ``keys``, with linear
    interpolation between the two nearest values; NULL values are left out.

    Values are counted, first each one and then per ``slot`` of values.  The running
    counts of the slots, which are few, tell which slots hold a wanted place, and only
    those slots' values are put in order.  So no group's values are ever held or sorted
    together.
    """
    counted = rows.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_value")).agg(F.count("*").alias("_n"))
    counted = written_once(counted.withColumn("_slot", F.floor(F.col("_value") / slot)), "value-counts")
    in_group = Window.partitionBy(*keys).orderBy("_slot")
    slots = counted.groupBy(*keys, "_slot").agg(F.sum("_n").alias("_in_slot"))
    slots = slots.withColumn("_before", F.sum("_in_slot").over(in_group) - F.col("_in_slot"))
    slots = slots.withColumn("_all", F.sum("_in_slot").over(Window.partitionBy(*keys)))

    def place(q: float, upper: bool) -> Column:
        at = F.lit(q) * (F.col("_all") - 1)
        return (F.ceil(at) if upper else F.floor(at)).cast("bigint")

    places = [place(q, upper) for q in quantiles.values() for upper in (False, True)]
    wanted = slots.where(F.exists(F.array(*places), lambda at: (at >= F.col("_before")) & (at < F.col("_before") + F.col("_in_slot"))))
    inside = join_groups(counted, wanted, [*keys, "_slot"])
    in_slot = Window.partitionBy(*keys, "_slot").orderBy("_value")
    ends = inside.withColumn("_end", F.col("_before") + F.sum("_n").over(in_slot))

    def value_at(q: float, upper: bool) -> Column:
        at = place(q, upper)
        return F.max(F.when((at >= F.col("_end") - F.col("_n")) & (at < F.col("_end")), F.col("_value")))

    found = []
    for name, q in quantiles.items():
        low, high = value_at(q, False), value_at(q, True)
        share = F.lit(q) * (F.max("_all") - 1) - F.floor(F.lit(q) * (F.max("_all") - 1))
        found.append((low + share * (high - low)).alias(name))
    return ends.groupBy(*keys).agg(*found)


def incident_response_times(incidents: DataFrame, updates: DataFrame) -> DataFrame:
    """Per month of opening and severity: incidents, how many were taken up and
    resolved, after how many hours, and how many were opened again.

    An incident is taken up by its first update to a status other than OPEN and
    resolved by its first one to RESOLVED or CLOSED, or at its stored ``resolved_at`` if
    that is earlier.  Times before the opening count as 0 hours.  Updates naming no
    known incident change nothing, nor do repeated ones.
    """
    status, at = F.upper(F.trim("status")), F.struct("updated_at", "update_id")
    ended = status.isin(*ENDED)
    changes = updates.where(F.col("status").isNotNull()).groupBy("incident_id").agg(
        F.min(F.when(status != "OPEN", F.col("updated_at"))).alias("first_change"),
        F.min(F.when(ended, at)).alias("first_end"),
        F.max(F.when(status.isin("OPEN", "INVESTIGATING"), at)).alias("last_opening"),
    )

    def micros_until(moment: Column) -> Column:
        return F.greatest(micros(moment) - micros("created_at"), F.when(moment.isNotNull(), F.lit(0).cast("bigint")))

    taken_up, resolved = F.least("first_change", "resolved_at"), F.least("first_end.updated_at", "resolved_at")
    timed = incidents.join(changes, "incident_id", "left").select(
        F.date_sub(utc_date("created_at"), F.dayofmonth(utc_date("created_at")) - 1).alias("month"),
        "severity",
        F.when(taken_up.isNotNull(), micros_until(taken_up)).alias("taken_up"),
        F.when(resolved.isNotNull(), micros_until(resolved)).alias("resolved"),
        F.coalesce(F.col("last_opening") > F.col("first_end"), F.lit(False)).alias("reopened"),
    )
    timed, keys = written_once(timed, "response-times"), ["month", "severity"]
    result = timed.groupBy(*keys).agg(
        F.count("*").alias("incidents"), F.count("taken_up").alias("taken_up"), F.count("resolved").alias("resolved"), count_true(F.col("reopened")).alias("reopened")
    )
    take_up = exact_quantiles(timed, keys, "taken_up", {"median_take_up": 0.5}, MICROS_PER_MINUTE)
    resolve = exact_quantiles(timed, keys, "resolved", {"median_resolve": 0.5, "p90_resolve": 0.9}, MICROS_PER_MINUTE)
    hours = [(F.col(name) / MICROS_PER_HOUR).alias(f"{name}_hours") for name in ("median_take_up", "median_resolve", "p90_resolve")]
    timed = join_groups(join_groups(result, take_up, keys, "left"), resolve, keys, "left")
    return timed.select(*keys, "incidents", "taken_up", "resolved", *hours, "reopened").orderBy("month", F.asc_nulls_last("severity"))


INCIDENT_RESPONSE_TIMES_SQL = """
WITH u AS (SELECT DISTINCT incident_id, updated_at, update_id, upper(trim(status)) AS status FROM incident_updates),
c AS (
    SELECT incident_id, min(updated_at) FILTER (WHERE status <> 'OPEN') AS changed,
           min((updated_at, update_id)) FILTER (WHERE status IN ('RESOLVED', 'CLOSED')) AS ended,
           max((updated_at, update_id)) FILTER (WHERE status IN ('OPEN', 'INVESTIGATING')) AS opened
    FROM u GROUP BY incident_id
), t AS (
    SELECT date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE AS month, severity,
           greatest(epoch_us(least(changed, resolved_at)) - epoch_us(created_at), 0) / 3.6e9 AS take_up,
           greatest(epoch_us(least(ended[1], resolved_at)) - epoch_us(created_at), 0) / 3.6e9 AS resolve,
           least(changed, resolved_at) IS NOT NULL AS is_taken_up, least(ended[1], resolved_at) IS NOT NULL AS is_resolved,
           coalesce(opened > ended, false) AS reopened
    FROM incidents LEFT JOIN c USING (incident_id)
)
SELECT month, severity, count(*)::BIGINT AS incidents, count(*) FILTER (WHERE is_taken_up)::BIGINT AS taken_up,
       count(*) FILTER (WHERE is_resolved)::BIGINT AS resolved,
       quantile_cont(take_up, 0.5) FILTER (WHERE is_taken_up) AS median_take_up_hours,
       quantile_cont(resolve, 0.5) FILTER (WHERE is_resolved) AS median_resolve_hours,
       quantile_cont(resolve, 0.9) FILTER (WHERE is_resolved) AS p90_resolve_hours,
       count(*) FILTER (WHERE reopened)::BIGINT AS reopened
FROM t GROUP BY 1, 2
"""

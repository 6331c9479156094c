"""Users who move from an ordinary to a privileged role, and what happens there."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanlens.config import DEFAULT, Settings
from scanlens.functions import count_true, flagged, micros, off_hours, privileged
from scanlens.functions.calendar import MICROS_PER_DAY, MICROS_PER_MINUTE
from scanlens.session import written_once
from scanlens.sources.scan_log import SCANS_SQL


def _numbered_runs(scans: DataFrame) -> DataFrame:
    """Scans with ``run``, the number of the user's run of privileged or of ordinary
    scans that they are in, and ``before``, the role of the user's scan just before.

    Scans are ordered within a user's day only.  What a day needs to know of the days
    before it, their last role and their number of runs, comes from one row per day.
    """
    day, order = Window.partitionBy("user_name", "day"), ["usage_time", "scan_id"]
    days = Window.partitionBy("user_name").orderBy("day")
    last = scans.groupBy("user_name", "day").agg(F.max(F.struct(*order, "role_name"))["role_name"].alias("last_role"))
    carried = last.select("user_name", "day", F.lag("last_role").over(days).alias("carried"))
    linked = scans.join(carried, ["user_name", "day"]).withColumn(
        "before", F.coalesce(F.lag("role_name").over(day.orderBy(*order)), "carried")
    )
    changed = F.col("before").isNull() | (privileged("before") != F.col("privileged"))
    linked = linked.withColumn("changed", changed.cast("int"))
    earlier = F.sum("changes").over(days.rowsBetween(Window.unboundedPreceding, -1))
    changes = linked.groupBy("user_name", "day").agg(F.sum("changed").alias("changes"))
    changes = changes.select("user_name", "day", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    so_far = F.sum("changed").over(day.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return linked.withColumn("so_far", so_far).join(changes, ["user_name", "day"]).withColumn("run", F.col("earlier") + F.col("so_far"))


def _flags_before(starts: DataFrame, scans: DataFrame, minutes: int) -> DataFrame:
    """Per escalation, the user's flags in the ``minutes`` before it.

    Time is cut into slots as long as that period, which therefore touches two slots:
    it holds the flags of the first one from its beginning on, and those of the second
    one up to its end.  Both are running counts within a slot.
    """
    span = minutes * MICROS_PER_MINUTE
    none = F.lit(None).cast("string")
    flags = scans.where("flagged").select("user_name", micros("usage_time").alias("at"), F.lit(1).alias("flag"), none.alias("scan_id"), F.lit(0).alias("edge"))
    began = micros("started_at")
    edges = starts.select("user_name", began.alias("at"), F.lit(0), "scan_id", F.lit(1)).union(
        starts.select("user_name", began - span, F.lit(0), "scan_id", F.lit(-1))
    )
    slot = Window.partitionBy("user_name", "slot")
    earlier = F.sum("flag").over(slot.orderBy("at", "flag").rowsBetween(Window.unboundedPreceding, 0))
    counted = flags.union(edges).withColumn("slot", F.floor(F.col("at") / span))
    counted = counted.withColumn("earlier", earlier).withColumn("all", F.sum("flag").over(slot)).where("edge != 0")
    inside = F.when(F.col("edge") == 1, F.col("earlier")).otherwise(F.col("all") - F.col("earlier"))
    return counted.groupBy("scan_id").agg(F.sum(inside).alias("flags_before"))


def privilege_escalations(scans: DataFrame, minutes: int = 60, cfg: Settings = DEFAULT) -> DataFrame:
    """Each unbroken run of privileged scans that follows an ordinary scan of its user.

    Moving among privileged roles does not end a run, and a user who starts with a
    privileged role has not escalated.  Every row tells where the run began and ended,
    its scans and flags, whether it began off-hours, and how often the user was flagged
    in the ``minutes`` before.  Scans without a user or a role are left out.
    """
    known = scans.where("user_name is not null and role_name is not null").select(
        "scan_id", "user_name", "role_name", "usage_time", flagged().alias("flagged"), privileged(cfg=cfg).alias("privileged"),
        F.floor(micros("usage_time") / MICROS_PER_DAY).alias("day"),
    )
    known = written_once(known, "role-scans")
    first = F.min(F.struct("usage_time", "scan_id", "role_name", "before"))
    runs = _numbered_runs(known).where("privileged").groupBy("user_name", "run").agg(
        first.alias("first"), F.max("usage_time").alias("ended_at"), F.count("*").alias("scans"), count_true(F.col("flagged")).alias("flags")
    )
    runs = runs.where("first.before is not null").select(
        F.col("first.scan_id").alias("scan_id"), "user_name", F.col("first.before").alias("from_role"), F.col("first.role_name").alias("to_role"),
        F.col("first.usage_time").alias("started_at"), "ended_at", "scans", "flags",
    )
    runs = written_once(runs.withColumn("off_hours", off_hours("started_at", cfg)), "escalations")
    return runs.join(_flags_before(runs, known, minutes), "scan_id")


# Reference SQL, over the scan log registered as the view scan_log.
PRIVILEGE_ESCALATIONS_SQL = SCANS_SQL + """
, known AS (
    SELECT *, role_name IN ('ACCOUNTADMIN', 'SYSADMIN', 'SECURITYADMIN') AS high,
           row_number() OVER (PARTITION BY user_name ORDER BY usage_time, scan_id) AS n
    FROM scans WHERE user_name IS NOT NULL AND role_name IS NOT NULL
), runs AS (
    SELECT *, n - row_number() OVER (PARTITION BY user_name, high ORDER BY n) AS run,
           lag(role_name) OVER (PARTITION BY user_name ORDER BY n) AS before
    FROM known
), found AS (
    SELECT user_name, arg_min(scan_id, n) AS scan_id, arg_min(coalesce(before, ''), n) AS from_role, arg_min(role_name, n) AS to_role,
           min(n) AS first_n, min(usage_time) AS started_at, max(usage_time) AS ended_at, count(*)::BIGINT AS scans,
           count(*) FILTER (WHERE flagged)::BIGINT AS flags
    FROM runs WHERE high GROUP BY user_name, run
)
SELECT scan_id, user_name, from_role, to_role, started_at, ended_at, scans, flags,
       hour(started_at AT TIME ZONE 'UTC') < 8 OR hour(started_at AT TIME ZONE 'UTC') >= 20 AS off_hours,
       (SELECT count(*) FROM known k WHERE k.user_name = found.user_name AND k.flagged
        AND k.usage_time >= found.started_at - INTERVAL 60 MINUTE AND k.usage_time < found.started_at)::BIGINT AS flags_before
FROM found WHERE first_n > 1
"""

"""Standing alert rules, evaluated at every tick of their schedule.

A rule with lookback L polled every P fires at tick T when its condition holds
over ``[T - L, T)``.  Scans are first reduced to additive counters per minute
(and per user and ten-minute bucket for velocity).  Each bucket is then copied
to the few ticks whose window holds it, and a grouped sum per tick gives the
window totals, so the expansion runs over buckets, never over raw scans, and
every step is a partitioned aggregate.

The same functions serve batch replay (counters built from scans) and the
streaming job (counters kept per micro-batch and summed here).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanlens.config import DEFAULT, Settings
from scanlens.functions import count_true, flagged, micros, off_hours, privileged
from scanlens.functions.calendar import MICROS_PER_MINUTE

ALERT_COLUMNS = ("rule", "tick", "severity", "observed", "threshold")


def minute_counters(scans: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Per UTC minute (index since the epoch): scans n, flags f, privileged flags
    p, off-hours flags o and credits c (NULL as 0)."""
    is_flag = flagged()
    return scans.groupBy(F.floor(micros("usage_time") / MICROS_PER_MINUTE).alias("minute")).agg(
        F.count("*").alias("n"),
        count_true(is_flag).alias("f"),
        count_true(is_flag & privileged(cfg=cfg)).alias("p"),
        count_true(is_flag & off_hours(cfg=cfg)).alias("o"),
        F.coalesce(F.sum("credits"), F.lit(0)).cast("decimal(38,9)").alias("c"),
    )


def user_bucket_counts(scans: DataFrame, bucket_minutes: int = 10) -> DataFrame:
    """Scans per user and ten-minute bucket (index since the epoch); NULL users
    are left out."""
    size = bucket_minutes * MICROS_PER_MINUTE
    return (
        scans.where(F.col("user_name").isNotNull())
        .groupBy("user_name", F.floor(micros("usage_time") / size).alias("bucket"))
        .agg(F.count("*").alias("cnt"))
    )


def _merge(counters: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Sum counters kept in several pieces (one per micro-batch, say)."""
    return counters.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])


def window_sums(counters: DataFrame, bucket_min: int, window_min: int, every_min: int,
                 values: list[str], offset_min: int = 0) -> DataFrame:
    """Totals over ``[T - window, T)`` for each tick T on the ``every`` grid
    (shifted by ``offset``) whose window holds a bucket of counters.

    Buckets of ``bucket_min`` minutes must tile both the window and the grid.
    """
    minute_buckets = _merge(
        counters.withColumn("b", F.floor(F.col("minute") / bucket_min)), ["b"], values
    )
    per_window = window_min // bucket_min
    # The bucket [s, s + bucket) lies in the window of every tick T with
    # s + bucket <= T <= s + window.
    ends = F.sequence(F.lit(1), F.lit(per_window))
    ticks = minute_buckets.select(
        *values, F.explode(F.transform(ends, lambda k: (F.col("b") + k) * bucket_min)).alias("tick_min")
    ).where(F.pmod(F.col("tick_min") - offset_min, F.lit(every_min)) == 0)
    return ticks.groupBy("tick_min").agg(*[F.sum(v).alias(v) for v in values])


def _firing(df: DataFrame, rule: str, severity: str, observed: Column, threshold: float) -> DataFrame:
    return df.select(
        F.lit(rule).alias("rule"),
        F.timestamp_micros(F.col("tick_min") * MICROS_PER_MINUTE).alias("tick"),
        F.lit(severity).alias("severity"),
        observed.cast("double").alias("observed"),
        F.lit(float(threshold)).alias("threshold"),
    )


def alert_circuit_breaker(minutes: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Every 5 minutes: flag rate over the trailing hour at or above the breaker."""
    w = window_sums(minutes, 5, 60, 5, ["n", "f"])
    rate = F.col("f") * 100.0 / F.col("n")
    return _firing(w.where((F.col("n") > 0) & (rate >= cfg.breaker_pct)), "circuit_breaker", "CRITICAL",
                   rate, cfg.breaker_pct)


def alert_privileged_flag(minutes: DataFrame) -> DataFrame:
    """Every 5 minutes: a flagged scan under a privileged role in the last 10 minutes."""
    w = window_sums(minutes, 5, 10, 5, ["p"])
    return _firing(w.where(F.col("p") >= 1), "privileged_flag", "P1", F.col("p"), 1)


def alert_off_hours(minutes: DataFrame) -> DataFrame:
    """Every 15 minutes on the quarter hour: an off-hours flag in the last 20 minutes."""
    w = window_sums(minutes, 5, 20, 15, ["o"])
    return _firing(w.where(F.col("o") >= 1), "off_hours", "WARNING", F.col("o"), 1)


def alert_mass_injection(minutes: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Every minute: at least ten flagged scans in the last five minutes."""
    w = window_sums(minutes, 1, 5, 1, ["f"])
    return _firing(w.where(F.col("f") >= cfg.mass_injection_flags), "mass_injection", "EMERGENCY",
                   F.col("f"), cfg.mass_injection_flags)


def alert_daily_budget(minutes: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Every hour: credits since UTC midnight at or above the budget.  The
    midnight tick judges the whole day just ended."""
    hours = _merge(minutes.withColumn("h", F.floor(F.col("minute") / 60)), ["h"], ["c"])
    day_start_h = F.floor(F.col("h") / 24) * 24
    # Hour h of a day counts at ticks h + 1 .. the next midnight.
    ticks = hours.select(
        "c",
        F.explode(F.sequence(F.col("h") + 1, day_start_h + 24)).alias("tick_h"),
    )
    spend = ticks.groupBy("tick_h").agg(F.sum("c").cast("double").alias("spend"))
    return _firing(
        spend.where(F.col("spend") >= cfg.daily_budget).withColumn("tick_min", F.col("tick_h") * 60),
        "daily_budget", "NOTICE", F.col("spend"), cfg.daily_budget,
    )


def busy_hours(buckets: DataFrame, cfg: Settings = DEFAULT, days: int = 7) -> DataFrame:
    """Users with at least ten scans in the hour before a ten-minute tick: that count
    (``c``), and their scans (``total7``) and active clock hours (``active7``) of the
    trailing seven days.

    Per user, every bucket adds its count where it enters the hour and week
    windows and subtracts it where it leaves them, and each active clock hour
    adds a marker at its first bucket; probe rows stand at the ticks within an
    hour after a bucket.  Running sums over the bucket order then give, at each
    probe, the hour count, the seven-day count and the number of active hours
    whose first bucket lies in the seven days, in one linear pass.  The one
    clock hour cut by the start of the seven days is checked separately against
    its first and last bucket.  Each window partition is one user's buckets,
    bounded by the span of time, not by the user's volume.
    """
    b = _merge(buckets, ["user_name", "bucket"], ["cnt"])
    span = days * 24 * 6
    hours = b.groupBy("user_name", F.floor(F.col("bucket") / 6).alias("hour")).agg(
        F.min("bucket").alias("first_b"), F.max("bucket").alias("last_b")
    )
    zero = F.lit(0).cast("bigint")

    def signed(df, shift, hour, week, mark):
        return df.select(
            "user_name", (F.col("bucket") + shift).alias("bucket"),
            hour.cast("bigint").alias("d_hour"), week.cast("bigint").alias("d_week"),
            mark.cast("bigint").alias("d_mark"), F.lit(False).alias("probe"),
        )

    cnt = F.col("cnt")
    # Each bucket enters the hour and week sums at its own index and leaves
    # them 6 and 1008 buckets later; each active hour's marker enters at its
    # first bucket and leaves the week 1008 buckets later.
    first = hours.select("user_name", F.col("first_b").alias("bucket"))
    moves = (
        signed(b, 0, cnt, cnt, zero)
        .unionByName(signed(b, 6, -cnt, zero, zero))
        .unionByName(signed(b, span, zero, -cnt, zero))
        .unionByName(signed(first, 0, zero, zero, F.lit(1)))
        .unionByName(signed(first, span, zero, zero, F.lit(-1)))
    )
    probes = (
        b.select("user_name", F.explode(F.sequence(F.col("bucket"), F.col("bucket") + 5)).alias("bucket"))
        .distinct()
        .select("user_name", "bucket", zero.alias("d_hour"), zero.alias("d_week"), zero.alias("d_mark"),
                F.lit(True).alias("probe"))
    )
    # Running sums up to and including each index: computed incrementally,
    # one pass per user, whatever the window length.
    upto = Window.partitionBy("user_name").orderBy("bucket").rangeBetween(Window.unboundedPreceding, 0)
    probe = (
        moves.unionByName(probes)
        .select(
            "user_name",
            "bucket",
            "probe",
            F.sum("d_hour").over(upto).alias("c"),
            F.sum("d_week").over(upto).alias("total7"),
            F.sum("d_mark").over(upto).alias("hours7"),
        )
        .where(F.col("probe") & (F.col("c") >= cfg.velocity_min_count))
    )
    lower = F.col("bucket") - (span - 1)
    probe = probe.withColumn("lower", lower).withColumn("hour", F.floor(lower / 6))
    probe = probe.join(hours, ["user_name", "hour"], "left").withColumn(
        "cut_hour",
        F.coalesce((F.col("first_b") < F.col("lower")) & (F.col("last_b") >= F.col("lower")), F.lit(False)).cast("int"),
    )
    return probe.select(
        ((F.col("bucket") + 1) * 10).alias("tick_min"), "user_name", "c", "total7", (F.col("hours7") + F.col("cut_hour")).alias("active7")
    )


def alert_velocity(buckets: DataFrame, cfg: Settings = DEFAULT, days: int = 7) -> DataFrame:
    """Every 10 minutes: some user has at least ten scans in the trailing hour
    and at least the multiplier times their mean per active clock hour over the
    trailing seven days."""
    spikes = busy_hours(buckets, cfg, days).where(F.col("c") * F.col("active7") >= F.lit(cfg.velocity_multiplier) * F.col("total7"))
    per_tick = spikes.groupBy("tick_min").agg(F.count_distinct("user_name").alias("users"))
    return _firing(per_tick, "velocity", "WARNING", F.col("users"), cfg.velocity_multiplier)


# Rule metadata of the outbox: who hears of each rule.
RECIPIENTS = {
    "circuit_breaker": ["soc"],
    "privileged_flag": ["soc", "ciso"],
    "velocity": ["soc"],
    "off_hours": ["soc"],
    "daily_budget": ["soc"],
    "mass_injection": ["soc"],
}


# Minutes between the ticks of each rule.
SPACING = {
    "circuit_breaker": 5,
    "privileged_flag": 5,
    "velocity": 10,
    "off_hours": 15,
    "daily_budget": 60,
    "mass_injection": 1,
}


def as_runs(outbox: DataFrame) -> DataFrame:
    """Outbox rows as runs of one firing, ready to be joined."""
    return outbox.select(
        "rule", F.col("tick").alias("started_at"), F.col("tick").alias("ended_at"), F.lit(1).cast("bigint").alias("firings"),
        F.col("observed").alias("peak"), "severity", "recipients",
    )


def join_runs(runs: DataFrame, *within: str) -> DataFrame:
    """Join runs of firings that follow each other at their rule's spacing, apart for
    each value of the columns ``within``.

    A rule has at most one firing per tick, so the window over a rule's runs is bounded
    by the span of time, whatever the number of scans."""
    spacing = F.create_map(*[F.lit(x) for pair in SPACING.items() for x in pair])[F.col("rule")].cast("bigint") * MICROS_PER_MINUTE
    in_order = Window.partitionBy("rule", *within).orderBy("started_at")
    follows = micros("started_at") == micros(F.lag("ended_at").over(in_order)) + spacing
    numbered = runs.withColumn("_first", (~F.coalesce(follows, F.lit(False))).cast("int"))
    numbered = numbered.withColumn("_episode", F.sum("_first").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("rule", *within, "_episode").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("firings").alias("firings"),
        F.max("peak").alias("peak"),
        F.first("severity").alias("severity"),
        F.first("recipients").alias("recipients"),
    ).drop("_episode")


def alert_episodes(outbox: DataFrame) -> DataFrame:
    """Firings merged into episodes: longest runs of one rule's firings without a missing
    tick, so that one ongoing problem gives one notice.  ``peak`` is the highest
    observed value."""
    return join_runs(as_runs(outbox)).orderBy("rule", "started_at")


def all_firings(minutes: DataFrame, buckets: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Firings of all six rules from their counters."""
    parts = [
        alert_circuit_breaker(minutes, cfg),
        alert_privileged_flag(minutes),
        alert_velocity(buckets, cfg),
        alert_off_hours(minutes),
        alert_daily_budget(minutes, cfg),
        alert_mass_injection(minutes, cfg),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def alert_outbox(firings: DataFrame) -> DataFrame:
    """Outbox rows: each firing with its recipients and a subject line."""
    recipients = None
    for rule, who in RECIPIENTS.items():
        value = F.array(*[F.lit(w) for w in who])
        cond = F.col("rule") == rule
        recipients = F.when(cond, value) if recipients is None else recipients.when(cond, value)
    subject = F.format_string(
        "[%s] %s at %s: observed %s (threshold %s)",
        F.col("severity"), F.col("rule"), F.col("tick").cast("string"),
        F.col("observed").cast("string"), F.col("threshold").cast("string"),
    )
    return firings.select(
        "rule", "tick", "severity", recipients.alias("recipients"), "observed", "threshold", subject.alias("subject")
    )


# Reference SQL of the six rules over the whole log registered as the view
# scan_log: each scan is copied to the ticks whose window holds it.
_ALERT_SCANS = """
WITH scans AS (
    SELECT * EXCLUDE (rn), metadata.role_name AS role_name, usage_time AT TIME ZONE 'UTC' AS t
    FROM (SELECT *, row_number() OVER (PARTITION BY scan_id ORDER BY loaded_at) AS rn FROM scan_log)
    WHERE rn = 1
)
"""

ALERT_CIRCUIT_BREAKER_SQL = _ALERT_SCANS + """
, ticks AS (
    SELECT unnest(generate_series(time_bucket(INTERVAL 5 MINUTE, t) + INTERVAL 5 MINUTE, t + INTERVAL 1 HOUR,
                                  INTERVAL 5 MINUTE)) AS tick, coalesce(flagged, false) AS fl
    FROM scans
)
SELECT 'circuit_breaker' AS rule, tick, 'CRITICAL' AS severity,
       100.0::DOUBLE * count(*) FILTER (WHERE fl) / count(*) AS observed, 15.0::DOUBLE AS threshold
FROM ticks GROUP BY tick HAVING 100.0 * count(*) FILTER (WHERE fl) / count(*) >= 15
"""

ALERT_PRIVILEGED_FLAG_SQL = _ALERT_SCANS + """
, ticks AS (
    SELECT unnest(generate_series(time_bucket(INTERVAL 5 MINUTE, t) + INTERVAL 5 MINUTE, t + INTERVAL 10 MINUTE,
                                  INTERVAL 5 MINUTE)) AS tick
    FROM scans WHERE flagged AND role_name IN ('ACCOUNTADMIN', 'SYSADMIN', 'SECURITYADMIN')
)
SELECT 'privileged_flag' AS rule, tick, 'P1' AS severity, count(*)::DOUBLE AS observed, 1.0::DOUBLE AS threshold
FROM ticks GROUP BY tick
"""

ALERT_OFF_HOURS_SQL = _ALERT_SCANS + """
, ticks AS (
    SELECT unnest(generate_series(time_bucket(INTERVAL 5 MINUTE, t) + INTERVAL 5 MINUTE, t + INTERVAL 20 MINUTE,
                                  INTERVAL 5 MINUTE)) AS tick
    FROM scans WHERE flagged AND (hour(t) < 8 OR hour(t) >= 20)
)
SELECT 'off_hours' AS rule, tick, 'WARNING' AS severity, count(*)::DOUBLE AS observed, 1.0::DOUBLE AS threshold
FROM ticks WHERE minute(tick) % 15 = 0 GROUP BY tick
"""

ALERT_MASS_INJECTION_SQL = _ALERT_SCANS + """
, ticks AS (
    SELECT unnest(generate_series(time_bucket(INTERVAL 1 MINUTE, t) + INTERVAL 1 MINUTE, t + INTERVAL 5 MINUTE,
                                  INTERVAL 1 MINUTE)) AS tick
    FROM scans WHERE flagged
)
SELECT 'mass_injection' AS rule, tick, 'EMERGENCY' AS severity, count(*)::DOUBLE AS observed,
       10.0::DOUBLE AS threshold
FROM ticks GROUP BY tick HAVING count(*) >= 10
"""

ALERT_DAILY_BUDGET_SQL = _ALERT_SCANS + """
, ticks AS (
    SELECT unnest(generate_series(time_bucket(INTERVAL 1 HOUR, t) + INTERVAL 1 HOUR,
                                  date_trunc('day', t) + INTERVAL 1 DAY, INTERVAL 1 HOUR)) AS tick,
           coalesce(credits, 0) AS c
    FROM scans
)
SELECT 'daily_budget' AS rule, tick, 'NOTICE' AS severity, sum(c)::DOUBLE AS observed, 1.0::DOUBLE AS threshold
FROM ticks GROUP BY tick HAVING sum(c) >= 1.0
"""

ALERT_VELOCITY_SQL = _ALERT_SCANS + """
, ticks AS (
    SELECT user_name, unnest(generate_series(time_bucket(INTERVAL 10 MINUTE, t) + INTERVAL 10 MINUTE,
                                             t + INTERVAL 1 HOUR, INTERVAL 10 MINUTE)) AS tick
    FROM scans WHERE user_name IS NOT NULL
), hot AS (
    SELECT user_name, tick, count(*) AS c FROM ticks GROUP BY 1, 2 HAVING count(*) >= 10
), week AS (
    SELECT h.user_name, h.tick, any_value(h.c) AS c, count(*) AS total7,
           count(DISTINCT date_trunc('hour', s.t)) AS hours7
    FROM hot h JOIN scans s ON s.user_name = h.user_name AND s.t >= h.tick - INTERVAL 7 DAY AND s.t < h.tick
    GROUP BY 1, 2
)
SELECT 'velocity' AS rule, tick, 'WARNING' AS severity, count(*)::DOUBLE AS observed, 3.0::DOUBLE AS threshold
FROM week WHERE c * hours7 >= 3 * total7 GROUP BY tick
"""

ALERT_OUTBOX_SQL = "\nUNION ALL\n".join(
    f"SELECT rule, tick, severity, observed, threshold, "
    f"CASE WHEN rule = 'privileged_flag' THEN 'soc,ciso' ELSE 'soc' END AS recipients FROM ({q})"
    for q in (
        ALERT_CIRCUIT_BREAKER_SQL, ALERT_PRIVILEGED_FLAG_SQL, ALERT_VELOCITY_SQL, ALERT_OFF_HOURS_SQL,
        ALERT_DAILY_BUDGET_SQL, ALERT_MASS_INJECTION_SQL,
    )
)

ALERT_EPISODES_SQL = f"""
WITH o AS ({ALERT_OUTBOX_SQL}),
i AS (
    SELECT *, epoch_us(tick) // 60000000
              // CASE rule WHEN 'mass_injection' THEN 1 WHEN 'velocity' THEN 10 WHEN 'off_hours' THEN 15
                           WHEN 'daily_budget' THEN 60 ELSE 5 END
              - row_number() OVER (PARTITION BY rule ORDER BY tick) AS island
    FROM o
)
SELECT rule, min(tick) AS started_at, max(tick) AS ended_at, count(*)::BIGINT AS firings, max(observed) AS peak,
       any_value(severity) AS severity, any_value(recipients) AS recipients
FROM i GROUP BY rule, island
"""

"""Standing summaries kept current from the landed scan stream.

Every consumer turns one micro-batch's newly landed scans into additive
partial counters and writes them to its own table, partitioned by day, so a reader
asking for a period prunes every other day (``streaming.partials``, which also merges
old batches).  Reading a summary sums the
partials per key, so late rows simply add to the hour, user or tick they
belong to, and a restarted stream never counts a scan twice.

* hourly summary: counters per (UTC hour, source, role);
* user risk: counters per (user, ten-minute bucket, role), rescored over any
  seven-day period from the buckets inside it;
* alert outbox: counters per minute and per (user, ten-minute bucket); the
  rules are re-evaluated from the partials for the ticks a batch can affect.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlens.config import DEFAULT, Settings
from scanlens.functions import count_true, flagged, micros, off_hours, utc_date, utc_minute_bucket, weekend
from scanlens.functions.calendar import MICROS_PER_MINUTE
from scanlens.operators import alerts, behavior, usage
from scanlens.sources.versions import read_version, write_version
from scanlens.streaming.landing import no_scans, read_table, stream_scan_log, write_partitions
from scanlens.streaming.partials import Partials


#: Batches between two compactions of the counters.
COMPACT_EVERY = 50

HOURLY = Partials(("scan_hour", "source", "role_name"), "scan_date")
USER_RISK = Partials(("user_name", "bucket", "role_name"), "bucket_date", ("last_seen",))
MINUTES = Partials(("minute",), "day")
BUCKETS = Partials(("user_name", "bucket"), "day")
MARKS = Partials(highest=("max_us",))


# Hourly summary


def hourly_consumer(path: str, summary_path: str | None = None, compact_every: int = COMPACT_EVERY):
    """Keep hourly partials, and (with ``summary_path``) a summary table keyed
    on hour, source and role: the dates a batch touched are rebuilt from the
    partials and replace their own ``scan_date`` partitions, so a late row
    revises its hour."""
    def consume(landed: DataFrame, batch_id: int) -> None:
        HOURLY.write(_hourly_partials(landed), batch_id, path, compact_every)
        if summary_path is None:
            return
        spark = landed.sparkSession
        dates = [r[0] for r in landed.select(utc_date("usage_time")).distinct().collect()]
        if not dates:
            return
        parts = HOURLY.read(spark, path).where(F.col("scan_date").isin(*dates))
        merged = parts.groupBy("scan_hour", "source", "role_name").agg(
            F.sum("scan_count").alias("scan_count"),
            F.sum("total_credits").cast("decimal(28,9)").alias("total_credits"),
            F.sum("total_tokens").alias("total_tokens"),
            F.sum("flagged_count").alias("flagged_count"),
        )
        summary = usage.finish_hourly(merged).withColumn("scan_date", utc_date("scan_hour"))
        write_partitions(summary, summary_path, ["scan_date"])

    return consume


def _or_empty(parts: DataFrame | None, spark: SparkSession, of_scans) -> DataFrame:
    """A table; before any batch, what ``of_scans`` makes of no scans."""
    return of_scans(no_scans(spark)) if parts is None else parts


def _hourly_partials(scans: DataFrame) -> DataFrame:
    return usage.hourly_counters(scans).withColumn("scan_date", utc_date("scan_hour"))


def read_hourly_summary(spark: SparkSession, path: str, as_of: datetime, days: int = 30) -> DataFrame:
    """The hourly summary of ``[as_of - days, as_of)`` from the stored partials."""
    start = as_of - timedelta(days=days)
    parts = _or_empty(HOURLY.read(spark, path), spark, _hourly_partials).where(
        F.col("scan_date").between(start.date(), as_of.date())
        & (F.col("scan_hour") >= F.lit(start)) & (F.col("scan_hour") < F.lit(as_of))
    )
    merged = parts.groupBy("scan_hour", "source", "role_name").agg(
        F.sum("scan_count").alias("scan_count"),
        F.sum("total_credits").cast("decimal(28,9)").alias("total_credits"),
        F.sum("total_tokens").alias("total_tokens"),
        F.sum("flagged_count").alias("flagged_count"),
    )
    return usage.finish_hourly(merged).orderBy("scan_hour", F.asc_nulls_last("source"), F.asc_nulls_last("role_name"))


# User risk


def user_risk_partials(scans: DataFrame, cfg: Settings = DEFAULT) -> DataFrame:
    """Additive counters per (user, ten-minute bucket, role), and the bucket's date."""
    counters = scans.groupBy("user_name", utc_minute_bucket("usage_time", 10).alias("bucket"), "role_name").agg(
        F.count("*").alias("scan_count"),
        F.sum("credits").alias("total_credits"),
        F.sum("tokens").alias("total_tokens"),
        count_true(flagged()).alias("flagged_count"),
        count_true(off_hours(cfg=cfg)).alias("off_hours_count"),
        count_true(weekend()).alias("weekend_count"),
        F.max("usage_time").alias("last_seen"),
    )
    return counters.withColumn("bucket_date", utc_date("bucket"))


def _time_reached(landed: DataFrame, batch_id: int, marks_path: str, compact_every: int = COMPACT_EVERY) -> tuple[int | None, int | None]:
    """How far event time had come before a batch and after it, in microseconds.

    A scan counts no later than it was loaded, so clocks that run ahead don't move
    the mark.  Batches keep marks of their own, so nobody rereads the history and a
    replayed batch sees the same times."""
    spark = landed.sparkSession
    latest = landed.agg(F.max(F.least(micros("usage_time"), micros("loaded_at")))).first()[0]
    earlier = MARKS.read(spark, marks_path, before=batch_id)
    before = None if earlier is None else earlier.agg(F.max("max_us")).first()[0]
    if latest is not None:
        MARKS.write(spark.range(1).select(F.lit(int(latest)).cast("bigint").alias("max_us")), batch_id, marks_path, compact_every)
    return before, max((t for t in (before, latest) if t is not None), default=None)


def user_risk_consumer(path: str, scores_path: str | None = None, cfg: Settings = DEFAULT,
                       compact_every: int = COMPACT_EVERY):
    """Keep user-risk partials, and (with ``scores_path``) the scores of every user at
    the end of the ten-minute bucket that event time has reached.  Each batch replaces
    the scores whole, so readers always find the last complete ones."""
    def consume(landed: DataFrame, batch_id: int) -> None:
        USER_RISK.write(user_risk_partials(landed, cfg), batch_id, path, compact_every)
        if scores_path is None:
            return
        reached = _time_reached(landed, batch_id, f"{scores_path}_marks", compact_every)[1]
        if reached is None:
            return
        step = 10 * MICROS_PER_MINUTE
        as_of = datetime.fromtimestamp((reached // step + 1) * step / 1e6, tz=timezone.utc)
        scores = read_user_risk(landed.sparkSession, path, as_of).withColumn("as_of", F.lit(as_of).cast("timestamp"))
        write_version(scores, scores_path)

    return consume


def read_latest_scores(spark: SparkSession, scores_path: str) -> DataFrame | None:
    """The scores written by the last batch, one row per user; None before any."""
    return read_version(spark, scores_path)


def read_user_risk(spark: SparkSession, path: str, as_of: datetime, days: int = 7) -> DataFrame:
    """Seven-day user risk scores at ``as_of`` from the stored partials; the
    ten-minute buckets tile the period exactly when ``as_of`` is on a ten-minute
    boundary."""
    start = as_of - timedelta(days=days)
    parts = _or_empty(USER_RISK.read(spark, path), spark, user_risk_partials).where(
        F.col("bucket_date").between(start.date(), as_of.date())
        & (F.col("bucket") >= F.lit(start)) & (F.col("bucket") < F.lit(as_of))
    )
    counters = parts.groupBy("user_name").agg(
        F.sum("scan_count").alias("scan_count"),
        F.sum("total_credits").cast("decimal(28,9)").alias("total_credits"),
        F.sum("total_tokens").alias("total_tokens"),
        F.sum("flagged_count").alias("flagged_count"),
        F.sum("off_hours_count").alias("off_hours_count"),
        F.sum("weekend_count").alias("weekend_count"),
        F.count_distinct("role_name").alias("unique_roles"),
        F.max("last_seen").alias("last_seen"),
    )
    return behavior.score_user_risk(counters).orderBy(F.desc("behavior_risk_score"), F.asc_nulls_last("user_name"))


# Alert outbox


_REACH_DAYS = 8  # velocity baselines reach seven days ahead, into an eighth date


def alert_consumer(minutes_path: str, buckets_path: str, outbox_path: str, cfg: Settings = DEFAULT,
                   episodes_path: str | None = None, compact_every: int = COMPACT_EVERY):
    """Keep the alert partials and re-evaluate the dates a batch can change: those of
    its scans and the eight after each.  Every such date is replaced, with a row
    without a rule in it, so a firing that later rows withdraw goes away.

    With ``episodes_path`` the firings of these dates are also kept as runs without a
    missing tick, cut at midnight and keyed on rule and start; ``read_episodes`` joins
    the runs across midnight."""
    def consume(landed: DataFrame, batch_id: int) -> None:
        spark = landed.sparkSession
        day = 24 * 60
        minutes = alerts.minute_counters(landed, cfg).withColumn("day", F.floor(F.col("minute") / day))
        buckets = alerts.user_bucket_counts(landed).withColumn("day", F.floor(F.col("bucket") / 144))
        MINUTES.write(minutes, batch_id, minutes_path, compact_every)
        BUCKETS.write(buckets, batch_id, buckets_path, compact_every)
        touched = [r[0] for r in landed.select(F.floor(micros("usage_time") / (day * MICROS_PER_MINUTE))).distinct().collect()]
        if not touched:
            return
        changed = {d + i for d in touched for i in range(_REACH_DAYS + 1)}
        needed = sorted({d - i for d in changed for i in range(_REACH_DAYS + 1)})
        minutes = MINUTES.read(spark, minutes_path).where(F.col("day").isin(*needed)).drop("day")
        buckets = BUCKETS.read(spark, buckets_path).where(F.col("day").isin(*needed)).drop("day")
        firings = alerts.alert_outbox(alerts.all_firings(minutes, buckets, cfg)).withColumn("tick_date", utc_date("tick"))
        dates = [F.date_from_unix_date(F.lit(d).cast("int")) for d in sorted(changed)]
        marks = spark.range(1).select(F.explode(F.array(*dates)).alias("tick_date"))
        firings = marks.join(firings, "tick_date", "left").unionByName(marks, allowMissingColumns=True)
        write_partitions(firings, outbox_path, ["tick_date"])
        if episodes_path:
            written = spark.read.parquet(outbox_path).where(F.col("tick_date").isin(*dates) & F.col("rule").isNotNull())
            runs = alerts.join_runs(alerts.as_runs(written).withColumn("tick_date", utc_date("started_at")), "tick_date")
            runs = runs.unionByName(marks, allowMissingColumns=True)
            write_partitions(runs, episodes_path, ["tick_date"])

    return consume


def read_outbox(spark: SparkSession, path: str) -> DataFrame:
    """The alert outbox, one row per (rule, tick)."""
    def of_nothing(scans: DataFrame) -> DataFrame:
        return alerts.alert_outbox(alerts.all_firings(alerts.minute_counters(scans), alerts.user_bucket_counts(scans)))

    columns = ("rule", "tick", "severity", "recipients", "observed", "threshold", "subject")
    return _or_empty(read_table(spark, path), spark, of_nothing).where("rule is not null").select(*columns).orderBy("rule", "tick")


def read_episodes(spark: SparkSession, path: str) -> DataFrame:
    """Alert episodes, one row per rule and start, from the kept runs."""
    def of_nothing(scans: DataFrame) -> DataFrame:
        firings = alerts.all_firings(alerts.minute_counters(scans), alerts.user_bucket_counts(scans))
        return alerts.as_runs(alerts.alert_outbox(firings))

    runs = _or_empty(read_table(spark, path), spark, of_nothing).where("rule is not null").drop("tick_date")
    return alerts.join_runs(runs).orderBy("rule", "started_at")


SUMMARIES = ("hourly", "user_risk", "alerts")


def run_refresh(spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None,
                cfg: Settings = DEFAULT, file_glob: str | None = None,
                summaries: tuple[str, ...] = SUMMARIES, compact_every: int = COMPACT_EVERY) -> dict[str, str]:
    """Land ``source`` as a stream and keep the chosen standing summaries
    (``hourly``, ``user_risk``, ``alerts``) current, merging their counters every
    ``compact_every`` batches.

    Returns the paths of the tables it maintains under ``work``.
    """
    paths = {
        "scans": f"{work}/scans",
        "quarantine": f"{work}/quarantine",
        "hourly": f"{work}/hourly_partials",
        "hourly_summary": f"{work}/hourly_summary",
        "user_risk": f"{work}/user_risk_partials",
        "user_risk_scores": f"{work}/user_risk_scores",
        "minutes": f"{work}/alert_minutes",
        "buckets": f"{work}/alert_buckets",
        "outbox": f"{work}/alert_outbox",
        "episodes": f"{work}/alert_runs",
    }
    makers = {
        "hourly": lambda: hourly_consumer(paths["hourly"], paths["hourly_summary"], compact_every),
        "user_risk": lambda: user_risk_consumer(paths["user_risk"], paths["user_risk_scores"], cfg, compact_every),
        "alerts": lambda: alert_consumer(paths["minutes"], paths["buckets"], paths["outbox"], cfg, paths["episodes"], compact_every),
    }
    consumers = [makers[name]() for name in summaries]
    stream_scan_log(
        spark, source, paths["scans"], paths["quarantine"], f"{work}/checkpoint", consumers,
        max_files_per_trigger=max_files_per_trigger, file_glob=file_glob,
    )
    return paths


def standing_inventory(spark: SparkSession, paths: dict[str, str], as_of: datetime) -> DataFrame:
    """Current rows of the three standing tables per UTC day, with the sum of their scans
    or, for alerts, of their observed values."""
    tables = (
        ("hourly_summary", read_hourly_summary(spark, paths["hourly"], as_of), "scan_hour", "scan_count"),
        ("user_risk", read_user_risk(spark, paths["user_risk"], as_of), "last_seen", "scan_count"),
        ("alert_outbox", read_outbox(spark, paths["outbox"]), "tick", "observed"),
    )
    found = None
    for name, rows, time, value in tables:
        days = rows.groupBy(F.lit(name).alias("table_name"), utc_date(time).alias("day")).agg(
            F.count("*").alias("rows"), F.sum(value).cast("double").alias("total")
        )
        found = days if found is None else found.union(days)
    return found.orderBy("table_name", "day")


# Weekly compliance snapshots


def snapshot_consumer(table: str, marks_path: str, store_path: str, delay_minutes: int = 10,
                      cfg: Settings = DEFAULT):
    """Write the snapshot of each week ending Monday 06:00 UTC once the stream's
    watermark (the event time reached, minus ``delay_minutes``) has passed the
    week's end, and rewrite a closed week when late rows land in it.

    The latest event time of every batch is kept in its own partition of
    ``marks_path``, so a replayed batch sees the same watermark.  A week is
    recomputed from the landed table, reading only its date partitions, and
    replaces its own ``period_end`` in the store.
    """
    from scanlens.operators.compliance import WEEK_ANCHOR_MICROS, WEEK_MICROS, weekly_snapshots
    from scanlens.sources.stores import snapshot_store_rows, write_snapshots

    def week_end(us: int) -> int:
        return ((us - WEEK_ANCHOR_MICROS) // WEEK_MICROS + 1) * WEEK_MICROS + WEEK_ANCHOR_MICROS

    def consume(landed: DataFrame, batch_id: int) -> None:
        spark = landed.sparkSession
        before, reached = _time_reached(landed, batch_id, marks_path)
        if reached is None:
            return
        old_mark = None if before is None else before - delay_minutes * MICROS_PER_MINUTE
        new_mark = reached - delay_minutes * MICROS_PER_MINUTE
        touched = set(
            r[0] for r in landed.select(
                ((F.floor((micros("usage_time") - WEEK_ANCHOR_MICROS) / WEEK_MICROS) + 1) * WEEK_MICROS
                 + WEEK_ANCHOR_MICROS).alias("w")
            ).distinct().collect()
        )
        first_open = week_end(old_mark) if old_mark is not None else min(touched, default=new_mark + 1)
        newly_closed = set(range(first_open, new_mark + 1, WEEK_MICROS)) if first_open <= new_mark else set()
        weeks = sorted(w for w in touched | newly_closed if w <= new_mark)
        if not weeks:
            return
        lo = datetime.fromtimestamp((weeks[0] - WEEK_MICROS) / 1e6, tz=timezone.utc)
        hi = datetime.fromtimestamp(weeks[-1] / 1e6, tz=timezone.utc)
        scans = spark.read.parquet(table).where(
            (F.col("usage_date") >= F.lit(lo.date())) & (F.col("usage_date") <= F.lit(hi.date()))
        )
        ends = [F.lit(w) for w in weeks]
        computed = weekly_snapshots(scans, cfg).where(
            (F.unix_micros(F.col("snapshot_date"))).isin(*ends)
        )
        write_snapshots(snapshot_store_rows(computed), store_path)

    return consume


def run_weekly_snapshots(spark: SparkSession, source: str, work: str, file_glob: str | None = None,
                         max_files_per_trigger: int | None = None, cfg: Settings = DEFAULT) -> dict[str, str]:
    """Land ``source`` as a stream and keep the weekly snapshot store current."""
    paths = {
        "scans": f"{work}/scans",
        "quarantine": f"{work}/quarantine",
        "marks": f"{work}/event_time_marks",
        "store": f"{work}/snapshot_store",
    }
    stream_scan_log(
        spark, source, paths["scans"], paths["quarantine"], f"{work}/checkpoint",
        [snapshot_consumer(paths["scans"], paths["marks"], paths["store"], cfg=cfg)],
        max_files_per_trigger=max_files_per_trigger, file_glob=file_glob,
    )
    return paths


# Watermarked variant of the hourly summary


def watermarked_hourly_counts(raw_stream: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """The hourly summary as a Structured Streaming aggregate on event time.

    Deliveries of a scan are dropped within the watermark
    (``dropDuplicatesWithinWatermark``), and scans are counted in tumbling UTC
    hour windows per source and role.  In update mode each trigger emits the
    hours it changed; state for an hour is dropped once the watermark passes
    it, so rows later than ``delay`` are not counted here: ``late_arrivals``
    lists them for a batch replay.  ``run_refresh`` is the variant that
    counts every late row without a watermark.
    """
    scans = (
        raw_stream.withWatermark("usage_time", delay)
        .dropDuplicatesWithinWatermark(["scan_id"])
        .withColumn("role_name", F.col("metadata.role_name"))
    )
    return scans.groupBy(F.window("usage_time", "1 hour").alias("w"), "source", "role_name").agg(
        F.count("*").alias("scan_count"),
        F.sum("credits").alias("total_credits"),
        F.sum("tokens").alias("total_tokens"),
        count_true(flagged()).alias("flagged_count"),
    ).select(F.col("w.start").alias("scan_hour"), "source", "role_name", "scan_count", "total_credits",
             "total_tokens", "flagged_count")


def upsert_hours(summary_path: str):
    """``foreachBatch`` sink for ``watermarked_hourly_counts`` in update mode.

    The updated hours replace their rows in a table partitioned by date; the
    other hours of each touched date are kept.  The merged dates are first
    written to a staging folder of the batch (a table cannot be overwritten
    while it is read), then replace their partitions, so a replayed batch
    writes the same table.
    """
    keys = ["scan_hour", "source", "role_name"]

    def write(updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        fresh = usage.finish_hourly(updates).withColumn("scan_date", utc_date("scan_hour"))
        dates = [r[0] for r in fresh.select("scan_date").distinct().collect()]
        if not dates:
            return
        old = read_table(spark, summary_path)
        if old is not None:
            kept = old.where(F.col("scan_date").isin(*dates)).join(
                fresh.select(*keys), [old[k].eqNullSafe(fresh[k]) for k in keys], "left_anti"
            )
            fresh = fresh.unionByName(kept.select(*fresh.columns))
        staged = f"{summary_path}-staging/batch={batch_id}"
        fresh.write.mode("overwrite").parquet(staged)
        write_partitions(spark.read.parquet(staged), summary_path, ["scan_date"])

    return write


def run_watermarked_hourly(spark: SparkSession, source: str, work: str, delay: str = "10 minutes",
                           file_glob: str | None = None, max_files_per_trigger: int | None = None) -> str:
    """Keep the hourly summary with the watermarked aggregate; returns the
    summary table's path."""
    from scanlens.sources.scan_log import read_scan_log

    reader = spark.readStream.format("parquet").schema(read_scan_log(spark, source).schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    summary = f"{work}/hourly_summary"
    query = (
        watermarked_hourly_counts(reader.load(source), delay)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_hours(summary))
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return summary


# The inventory of the standing tables, from the log registered as the view scan_log.
STANDING_INVENTORY_SQL = f"""
SELECT 'hourly_summary' AS table_name, CAST(scan_hour AT TIME ZONE 'UTC' AS DATE) AS day, count(*)::BIGINT AS rows,
       sum(scan_count)::DOUBLE AS total
FROM ({usage.HOURLY_SUMMARY_SQL}) GROUP BY 2
UNION ALL
SELECT 'user_risk', CAST(last_seen AT TIME ZONE 'UTC' AS DATE), count(*)::BIGINT, sum(scan_count)::DOUBLE
FROM ({behavior.USER_RISK_SCORES_SQL}) GROUP BY 2
UNION ALL
SELECT 'alert_outbox', CAST(tick AS DATE), count(*)::BIGINT, sum(observed)::DOUBLE
FROM ({alerts.ALERT_OUTBOX_SQL}) GROUP BY 2
"""

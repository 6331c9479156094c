"""Small building blocks shared by the operators: periods and top-k ranking."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanlens.sources.scan_log import period


def last(scans: DataFrame, as_of: datetime, days: float = 0, hours: float = 0) -> DataFrame:
    """Scans of the half-open period ``[as_of - length, as_of)``."""
    return period(scans, as_of - timedelta(days=days, hours=hours), as_of)


def top_ranked(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``rank`` column first.

    Spark plans ``orderBy().limit()`` as a per-partition top-k followed by a
    merge of at most ``n`` rows per partition, so the numbering window only
    ever sees ``n`` rows.
    """
    ranked = df.orderBy(*order).limit(n)
    ranked = ranked.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank_col, *df.columns)


def newest_tail(scans: DataFrame, raw: DataFrame, n: int, wanted: Column | None = None) -> DataFrame:
    """The newest part of ``scans`` that surely holds the ``n`` newest of them, or of
    those that are ``wanted``.

    ``raw`` is the log that ``scans`` were deduplicated from.  A top-k over its times
    gives a cut-off, which widens until enough scans lie above it.  As every delivery of a
    scan has the same time, the cut-off reaches the files, and only the tail is
    deduplicated instead of the whole log.
    """
    def chosen(rows: DataFrame) -> DataFrame:
        return rows if wanted is None else rows.where(wanted)

    size = 4 * n
    while True:
        times = chosen(raw).select(F.unix_micros("usage_time").alias("at")).orderBy(F.desc("at")).limit(size)
        rows, oldest = times.agg(F.count("*"), F.min("at")).first()
        if rows < size:
            return scans
        tail = scans.where(F.col("usage_time") >= F.timestamp_micros(F.lit(oldest)))
        if chosen(tail).limit(n).count() == n:
            return tail
        size *= 8


def join_groups(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on grouping keys, of which NULL equals NULL as in a ``groupBy``."""
    renamed = right.withColumnsRenamed({key: f"_right_{key}" for key in keys})
    same = F.lit(True)
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"_right_{key}"))
    return left.join(renamed, same, how).drop(*[f"_right_{key}" for key in keys])

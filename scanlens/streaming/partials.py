"""Additive counters that a stream keeps per micro-batch, compacted as it goes.

Each batch writes its counters to partitions of its own, so a replayed batch replaces
what it wrote before.  Every so many batches, the counters of all earlier ones are
merged into one base, a table that is replaced whole (``sources.versions``), and
batches from then on go to a fresh folder.  The base says through which batch it counts,
and readers add only later batches to it.  So they see every batch once, whether they
read before, during or after a compaction, and whether or not one was cut short.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlens.sources.versions import FOLDERS, newest_commit, read_version, write_version
from scanlens.streaming.landing import read_table, write_partitions


@dataclass(frozen=True)
class Partials:
    """A kind of counters: the columns that tell them apart, the one that holds their
    day, by which the table is partitioned, and those merged by their highest value
    instead of their sum."""

    keys: tuple[str, ...] = ()
    day: str | None = None
    highest: tuple[str, ...] = ()

    def _by(self, *more: str) -> tuple[str, ...]:
        return (*((self.day,) if self.day else ()), *more)

    def merge(self, rows: DataFrame) -> DataFrame:
        """One row for each set of keys; column types stay."""
        keys = list(dict.fromkeys((*self.keys, *self._by())))
        values = [field for field in rows.schema if field.name not in (*keys, "ingest_batch")]
        merged = [(F.max if f.name in self.highest else F.sum)(f.name).cast(f.dataType).alias(f.name) for f in values]
        return rows.groupBy(*keys).agg(*merged)

    def read(self, spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
        """All counters, or those of batches ``before`` one; None where there are none.
        Several rows may share their keys."""
        commit = newest_commit(spark, f"{path}/base")
        through, version = (-1, -1) if commit is None else (commit.through, commit.version)
        base = None if commit is None else read_version(spark, f"{path}/base", commit)
        live = read_table(spark, f"{path}/live-{(version + 1) % FOLDERS}")
        if live is not None:
            live = live.where(F.col("ingest_batch") > through).where(F.lit(True) if before is None else F.col("ingest_batch") < before)
            live = live.drop("ingest_batch")
        return live if base is None else base if live is None else base.unionByName(live)

    def write(self, rows: DataFrame, batch_id: int, path: str, compact_every: int) -> None:
        """Write a batch's counters, after merging those of earlier batches if more than
        ``compact_every`` have come since the last time."""
        spark = rows.sparkSession
        commit = newest_commit(spark, f"{path}/base")
        if batch_id - (-1 if commit is None else commit.through) > compact_every:
            earlier = self.read(spark, path, before=batch_id)
            if earlier is not None:
                write_version(self.merge(earlier), f"{path}/base", batch_id - 1, self._by())
                commit = newest_commit(spark, f"{path}/base")
        through, version = (-1, -1) if commit is None else (commit.through, commit.version)
        live = f"{path}/live-{(version + 1) % FOLDERS}"
        rows = rows.withColumn("ingest_batch", F.lit(batch_id))
        if batch_id == through + 1:  # the first batch after a compaction clears the folder
            by = self._by("ingest_batch")
            rows.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*by).parquet(live)
        else:
            write_partitions(rows, live, list(self._by("ingest_batch")))

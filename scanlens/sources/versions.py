"""Tables that are replaced whole while others read them.

Versions are written to a few folders in turn.  Each is announced by a small commit once
it is complete, and readers take the newest announced version.  A writer that stops
before the commit leaves the table as it was, and readers of a version go on undisturbed
until its folder's turn comes again.  The number of files doesn't grow with the number
of versions.  A table has one writer at a time.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession

from scanlens.streaming.landing import read_table

#: Folders that versions are written to in turn.
FOLDERS = 3


def newest_commit(spark: SparkSession, folder: str) -> Row | None:
    """``version`` and ``through`` (what the writer noted) of the newest version."""
    while True:
        try:
            commits = read_table(spark, f"{folder}/commits")
            return None if commits is None else max(commits.collect(), key=lambda commit: commit.version, default=None)
        except PySparkException as error:
            # A writer has just replaced the oldest commit; the next look finds the new one.
            if not (error.getCondition() or "").startswith("FAILED_READ_FILE"):
                raise


def read_version(spark: SparkSession, folder: str, commit: Row | None = None) -> DataFrame | None:
    """The newest version of the table, or that of a commit; None before the first."""
    commit = commit or newest_commit(spark, folder)
    return None if commit is None else read_table(spark, f"{folder}/rows-{commit.version % FOLDERS}")


def write_version(rows: DataFrame, folder: str, through: int | None = None, partition_by: tuple[str, ...] = ()) -> DataFrame | None:
    """Replace the table by ``rows``, which may be computed from it, and return it."""
    spark, newest = rows.sparkSession, newest_commit(rows.sparkSession, folder)
    version = 0 if newest is None else newest.version + 1
    rows = rows.hint("rebalance", *partition_by) if partition_by else rows
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(f"{folder}/rows-{version % FOLDERS}")
    note = spark.range(1).selectExpr(f"{version}L AS version", f"{'NULL' if through is None else through}::bigint AS through", f"{version % FOLDERS} AS folder")
    note.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("folder").parquet(f"{folder}/commits")
    return read_version(spark, folder)

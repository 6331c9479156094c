"""Reading the nested scan log and turning it into analysable scans.

The log is append-only and at-least-once: a load can carry exact copies of a
row, and a later load can deliver a scan again with only ``loaded_at``
changed.  Every analysis therefore counts each ``scan_id`` once.

Because all deliveries of a scan carry the same ``usage_time``, the dedupe
partitions on ``(scan_id, usage_time)``.  That keeps the groups identical to a
dedupe on ``scan_id`` alone, but lets Catalyst push any later filter on
``usage_time`` through the dedupe down to the Parquet scan, so a seven-day
report reads seven days of row groups, not the whole log.  Filters on other
columns run after the dedupe: deliveries that disagree count as the earliest says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanlens.schema import CANONICAL_COLUMNS, SCAN_LOG
from scanlens.functions.calendar import utc_date


def read_scan_log(spark: SparkSession, path: str, fmt: str = "parquet", stream: bool = False) -> DataFrame:
    """Read the nested scan log with its declared schema, as a batch or a stream.

    ``fmt`` is any file format Spark reads (parquet, json, orc); JSON lines must
    use the nested layout of the Parquet log.
    """
    reader = spark.readStream if stream else spark.read
    return reader.format(fmt).schema(SCAN_LOG).load(path)


def read_scan_table(spark: SparkSession, name: str, stream: bool = False) -> DataFrame:
    """Read the nested scan log from a catalog table, as a batch or a stream,
    keeping the declared columns in their declared order."""
    table = spark.readStream.table(name) if stream else spark.table(name)
    return table.select(*[F.col(f.name).cast(f.dataType) for f in SCAN_LOG.fields])


def with_role(raw: DataFrame) -> DataFrame:
    """Lift ``metadata.role_id`` and ``metadata.role_name`` to top-level columns."""
    return raw.withColumn("role_id", F.col("metadata.role_id")).withColumn(
        "role_name", F.col("metadata.role_name")
    )


def analysis_scans(raw: DataFrame) -> DataFrame:
    """One row per scan of a raw log, with ``role_id`` and ``role_name`` lifted.

    The earliest delivery of each scan is kept, values as stored.  The dedupe
    is a window partitioned by ``(scan_id, usage_time)``: one hash exchange
    and one sort, no map-side partial aggregate (copies are too rare for one
    to pay off), and filters on ``usage_time`` still reach the scan.  Column
    pruning runs through the window, so only the columns a later step reads
    are shuffled.
    """
    first_delivery = Window.partitionBy("scan_id", "usage_time").orderBy("loaded_at")
    deduped = (
        raw.withColumn("_delivery", F.row_number().over(first_delivery))
        .where(F.col("_delivery") == 1)
        .drop("_delivery")
    )
    return with_role(deduped)


def load_scans(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw nested log and return one row per scan."""
    return analysis_scans(read_scan_log(spark, path))


def read_canonical(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the canonical scan table written by the landing job.

    The table is already one row per scan and partitioned by ``usage_date``;
    add a ``usage_date`` predicate next to any ``usage_time`` filter to prune
    partitions.
    """
    return spark.read.parquet(table_path).select(*CANONICAL_COLUMNS)


def period(df: DataFrame, start, end, end_inclusive: bool = False, col: str = "usage_time") -> DataFrame:
    """Rows with ``start <= col < end`` (or ``<= end`` when inclusive).

    When the rows carry ``usage_date`` (the landed canonical table is
    partitioned by it), the matching date range is added as well, so Spark
    prunes whole date partitions before it reads a file.
    """
    c = F.col(col)
    upper = c <= F.lit(end) if end_inclusive else c < F.lit(end)
    rows = df.where((c >= F.lit(start)) & upper)
    if col == "usage_time" and "usage_date" in df.columns:
        rows = rows.where(F.col("usage_date").between(_utc_day(start), _utc_day(end)))
    return rows


def _utc_day(t):
    from datetime import timezone

    return (t.astimezone(timezone.utc) if t.tzinfo else t).date()


def add_usage_date(df: DataFrame) -> DataFrame:
    """UTC date of ``usage_time``, the partition column of the canonical table."""
    return df.withColumn("usage_date", utc_date("usage_time"))


# Reference SQL (DuckDB, tables registered as views under their names): the
# scans of the log, once per scan_id at its earliest delivery, with the role
# lifted.  Reference queries of the analyses start from it.
SCANS_SQL = """
WITH scans AS (
    SELECT * EXCLUDE (rn), metadata.role_name AS role_name
    FROM (SELECT *, row_number() OVER (PARTITION BY scan_id ORDER BY loaded_at) AS rn FROM scan_log)
    WHERE rn = 1
)
"""

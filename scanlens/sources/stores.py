"""Record stores: the incident store, the compliance snapshot store and CSV
export of scans.

Stores are Parquet folders.  Writes are keyed so that repeating them changes
nothing: new incidents are anti-joined on ``scan_id`` before they are
appended, and snapshots replace their own ``period_end`` partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlens.operators.incidents import (
    STORE_COLUMNS,
    apply_incident_updates,
    as_store_rows,
    open_incidents,
    settle_incidents,
    unknown_updates,
)
from scanlens.schema import COMPLIANCE_SNAPSHOTS, CREDIT_DETAIL, SCAN_LOG, TOKEN_DETAIL, TOOL_RESULTS
from scanlens.sources.versions import read_version, write_version
from scanlens.streaming.landing import write_partitions

SNAPSHOT_COLUMNS = tuple(f.name for f in COMPLIANCE_SNAPSHOTS.fields)


def append_incidents(new_incidents: DataFrame, store_path: str) -> None:
    """Append new incidents, with every store column, to the store."""
    as_store_rows(new_incidents).select(*STORE_COLUMNS).write.mode("append").parquet(store_path)


def snapshot_store_rows(snapshots: DataFrame) -> DataFrame:
    """Computed weekly snapshots as store rows.  ``snapshot_id`` is the period
    end as yyyymmdd; the columns a scheduled run does not fill stay NULL."""
    present = set(snapshots.columns)
    cols = []
    for f in COMPLIANCE_SNAPSHOTS.fields:
        if f.name == "snapshot_id":
            cols.append(F.date_format("period_end", "yyyyMMdd").cast("bigint").alias("snapshot_id"))
        elif f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return snapshots.select(*cols)


def write_snapshots(rows: DataFrame, store_path: str) -> None:
    """Write snapshot rows, replacing stored rows of the same ``period_end`` and
    keeping every other period."""
    write_partitions(rows.select(*SNAPSHOT_COLUMNS), store_path, ["period_end"])


def read_snapshot_store(spark: SparkSession, store_path: str) -> DataFrame:
    return spark.read.parquet(store_path).select(*SNAPSHOT_COLUMNS)


# CSV export keeps microseconds and the zone offset of every timestamp.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

EXPORT_COLUMNS = (
    "scan_id",
    "user_id",
    "user_name",
    "request_id",
    "parent_request_id",
    "source",
    "usage_time",
    "credits",
    "tokens",
    "token_detail",
    "credit_detail",
    "tool_results",
    "flagged",
    "role_id",
    "role_name",
)


def export_rows(scans: DataFrame) -> DataFrame:
    """Scans with nested values as JSON text, ready for CSV."""
    return scans.select(
        *[
            F.to_json(F.col(c)).alias(c) if c in ("token_detail", "credit_detail", "tool_results") else F.col(c)
            for c in EXPORT_COLUMNS
        ]
    )


def export_schema():
    from pyspark.sql import types as T

    types = {f.name: f.dataType for f in SCAN_LOG.fields}
    fields = []
    for c in EXPORT_COLUMNS:
        if c in ("token_detail", "credit_detail", "tool_results"):
            fields.append(T.StructField(c, T.StringType()))
        elif c in ("role_id", "role_name"):
            fields.append(T.StructField(c, T.StringType()))
        else:
            fields.append(T.StructField(c, types[c]))
    return T.StructType(fields)


def export_csv(scans: DataFrame, path: str) -> None:
    """Write scans as CSV files with a header.  Empty text is written quoted and
    NULL as nothing, so the two stay apart; text with commas, quotes and line
    breaks is quoted."""
    (
        export_rows(scans)
        .write.mode("overwrite")
        .options(**CSV_OPTIONS)
        .option("emptyValue", '""')
        .option("quoteAll", "false")
        .csv(path)
    )


def read_exported_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back with its declared schema.

    Unquoted empty fields are NULL and quoted empty fields are empty text; the
    NUL character stands in as the reader's NULL marker so that an empty text
    is not taken for one.
    """
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("nullValue", "\u0000")
        .schema(export_schema())
        .csv(path)
    )


def restore_scans(spark: SparkSession, path: str) -> DataFrame:
    """The scans of an export, with their nested values as they were."""
    nested = {"token_detail": TOKEN_DETAIL, "credit_detail": CREDIT_DETAIL, "tool_results": TOOL_RESULTS}
    return read_exported_csv(spark, path).withColumns({name: F.from_json(name, kind) for name, kind in nested.items()})


def merge_updates(spark: SparkSession, incidents: DataFrame, updates: DataFrame, folder: str) -> DataFrame:
    """Write the incidents with their updates applied to ``folder/store``, and updates
    that name no known incident to ``folder/unknown_updates``; returns the store.

    Both are replaced whole, so merging the same updates again changes nothing."""
    apply_incident_updates(incidents, updates).write.mode("overwrite").parquet(f"{folder}/store")
    unknown_updates(incidents, updates).write.mode("overwrite").parquet(f"{folder}/unknown_updates")
    return spark.read.parquet(f"{folder}/store")


def maintain_incidents(scans: DataFrame, updates: DataFrame, folder: str, initial: DataFrame) -> DataFrame:
    """One cycle of the incident store in ``folder``: open an incident for each flagged
    scan that has none, apply the updates, and replace the store by the result.

    The first cycle starts from the ``initial`` incidents.  Updates that name no
    incident of the store go to ``folder/unknown_updates``.  A second cycle over the
    same scans and updates changes nothing, and the store can be read all the while
    (``sources.versions.read_version``).
    """
    store = read_version(scans.sparkSession, folder)
    store = (initial if store is None else store).select(*STORE_COLUMNS)
    whole = store.unionByName(as_store_rows(open_incidents(scans, store)))
    maintained = write_version(settle_incidents(whole, updates), folder)
    unknown_updates(maintained, updates).write.mode("overwrite").parquet(f"{folder}/unknown_updates")
    return maintained

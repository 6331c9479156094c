"""Shared steps of the corpus operators: text keys, tables between steps, sized joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlens.session import new_work_dir

#: A side is broadcast only when its counted rows stay under this many bytes.
BROADCAST_BYTES = 48 << 20


def text_key(text: Column) -> Column:
    """16-byte digest of a text (NULL as empty).  Equal texts share every result,
    so results are computed and joined by this key and need no unique row id."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared work folder and read it back.

    This cuts the lineage: a lost executor costs no earlier step."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, row_bytes: int) -> DataFrame:
    """Mark a written table for broadcast if its counted size allows it; a larger
    one is left to a shuffled join."""
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")

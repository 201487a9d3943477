"""Sinks: labelled outputs in one folder, and an idempotent per-window upsert table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import path_exists


def write_tagged(df: DataFrame, tag_col: str, target: str, fmt: str = "parquet") -> None:
    """Write ``df`` to ``target`` split by ``tag_col`` (one sub-folder per label), so each
    label reads alone. A rerun replaces the folder's content; it never appends."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").format(fmt).partitionBy(tag_col).save(target)


def read_tagged(spark: SparkSession, target: str, columns: list[str], schema=None,
                fmt: str = "parquet") -> DataFrame:
    """Read a folder written by :func:`write_tagged` back, columns in ``columns`` order."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.option("basePath", target).load(target).select(*columns)


def _partition_value(col: str, dtype: str):
    """A partition value that reads back the same in any session time zone."""
    return F.unix_micros(F.col(col)) if dtype == "timestamp" else F.col(col)


def upsert_window_counts(spark: SparkSession, updates: DataFrame, target: str,
                         key: str = "window_end", value: str = "uv",
                         version: str | None = None, staging_root: str | None = None) -> None:
    """Keep the latest ``value`` per ``key`` in the table at ``target``.

    ``updates`` may hold several rows per key; the one with the highest ``version``
    (default: the highest value, right for counts that only grow) wins, and so does it
    against a row already in the table. Only the keys present in ``updates`` are
    rewritten (dynamic partition overwrite on the key), so applying the same updates
    again, or rerunning the job, leaves the table unchanged. The winners are staged in
    a new folder first, so the table is never read and overwritten by the same job."""
    rank_col = version or value
    dtype = dict(updates.dtypes)[key]
    latest = (updates.select(key, value, F.col(rank_col).alias("_v"))
              .withColumn("_r", F.row_number().over(
                  Window.partitionBy(key).orderBy(F.col("_v").desc(), F.col(value).desc())))
              .where(F.col("_r") == 1).drop("_r"))
    current = spark.read.parquet(target) if path_exists(spark, target) else None
    if current is not None and "_v" in current.columns:
        old = current.select(key, F.col("_v").alias("_old"))
        latest = (latest.join(old, key, "left")
                  .where(F.col("_old").isNull() | (F.col("_v") >= F.col("_old"))).drop("_old"))
    staging = f"{(staging_root or target.rstrip('/') + '_staging')}/{uuid.uuid4().hex}"
    latest.withColumn("_key", _partition_value(key, dtype)).write.mode("overwrite").parquet(staging)
    (spark.read.parquet(staging).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("_key").parquet(target))


def read_window_counts(spark: SparkSession, target: str, key: str = "window_end",
                       value: str = "uv") -> DataFrame:
    """Read the upsert table back as ``key, value``."""
    return spark.read.parquet(target).select(key, value)

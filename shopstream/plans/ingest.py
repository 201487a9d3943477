"""Ingestion jobs: read each raw feed with its fixed schema, write the valid rows and
the quarantined rows as tables in a new folder, and return the valid table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.time import with_event_time as _with_event_time
from ..session import fresh_dir
from ..sources.feeds import FeedRead
from . import feeds


def land(spark: SparkSession, feed: FeedRead, name: str, out_dir: str | None = None) -> DataFrame:
    """Write ``feed`` as ``<out>/valid`` and ``<out>/quarantine``; return the valid table."""
    out = out_dir or fresh_dir(spark, name)
    feed.valid.write.mode("overwrite").parquet(f"{out}/valid")
    feed.quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/valid")


def read_user_behavior(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Behaviour rows with user, item, category and time; others are quarantined."""
    return land(spark, feeds.behavior(spark, tables_dir), "read_user_behavior").select(
        "seq", "user_id", "item_id", "category_id", "behavior", "event_time")


def read_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed web-server requests; lines that do not parse are quarantined raw."""
    return land(spark, feeds.access(spark, tables_dir), "read_access_log").select(
        "seq", "ip", "user_id", "event_time", "method", "url")


def read_ad_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad clicks with user, ad and time, city dropped; others are quarantined."""
    return land(spark, feeds.clicks(spark, tables_dir), "read_ad_clicks").select(
        "seq", "user_id", "ad_id", "province", "event_time")


def read_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Login attempts with user, status and time, IP dropped; others are quarantined."""
    return land(spark, feeds.logins(spark, tables_dir), "read_logins").select(
        "seq", "user_id", "status", "event_time")


def read_order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order events with order, status and time, empty pay ids as null."""
    return land(spark, feeds.order_events(spark, tables_dir), "read_order_events").select(
        "seq", "order_id", "status", "pay_id", "event_time")


def read_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment receipts with pay id and time; others are quarantined."""
    return land(spark, feeds.receipts(spark, tables_dir), "read_receipts").select(
        "seq", "pay_id", "pay_channel", "event_time")


def with_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The marketing feed with its millisecond epoch projected to event time."""
    return _with_event_time(feeds.raw(spark, tables_dir, "channel_events"), "ts_ms", "ms") \
        .select("seq", "channel", "behavior", "event_time")

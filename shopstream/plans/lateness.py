"""Arrival-order checks and late-data queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import with_event_time as _with_event_time
from ..operators import arrival, lateness
from . import feeds


def behavior_with_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All behaviour rows with a time, whether or not they are valid otherwise."""
    return _with_event_time(feeds.raw(spark, tables_dir, "user_behavior"), "ts") \
        .where(F.col("event_time").isNotNull())


def out_of_order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Behaviour rows whose time is below that of an earlier arrival."""
    return arrival.out_of_order(behavior_with_time(spark, tables_dir)).select(
        "seq", "event_time", "prev_max_ts", "behind_s")


def out_of_order_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order events whose time is below that of an earlier order event."""
    return arrival.out_of_order(feeds.order_events(spark, tables_dir).valid).select(
        "seq", "order_id", "status", "event_time", "prev_max_ts", "behind_s")


def with_bounded_disorder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Login rows with the watermark of a 3 s bounded-disorder policy."""
    return arrival.with_bounded_disorder(feeds.all_logins(spark, tables_dir), "3 seconds").select(
        "seq", "user_id", "status", "event_time", "wm", "is_behind")


def hot_pages_with_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 5 pages per 10 min / 5 s window, late lines counting within 1 min lateness."""
    return lateness.hot_pages_with_lateness(feeds.page_hits(spark, tables_dir))


def late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page requests too late for every window they belong to."""
    return lateness.late_events(feeds.page_hits(spark, tables_dir))

"""Loading the cleaned feeds from a folder of tables (``<dir>/<feed>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.time import with_event_time
from ..operators.filters import page_requests, page_view_events
from ..session import table_path
from ..sources import feeds
from ..sources.access_log import read_access_log


def behavior(spark: SparkSession, tables_dir: str, on_error: str = "drop") -> feeds.FeedRead:
    return feeds.read_user_behavior(spark, table_path(tables_dir, "user_behavior"), on_error)


def views(spark: SparkSession, tables_dir: str, keep_behavior: bool = False) -> DataFrame:
    """Item views: valid behaviour rows whose behaviour is exactly 'pv'."""
    return page_view_events(behavior(spark, tables_dir).valid, keep_behavior=keep_behavior)


def access(spark: SparkSession, tables_dir: str, on_error: str = "drop") -> feeds.FeedRead:
    return read_access_log(spark, table_path(tables_dir, "access_log"), on_error)


def page_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed GET requests for pages (static assets excluded)."""
    return page_requests(access(spark, tables_dir).valid)


def clicks(spark: SparkSession, tables_dir: str, on_error: str = "drop") -> feeds.FeedRead:
    return feeds.read_ad_clicks(spark, table_path(tables_dir, "ad_clicks"), on_error)


def logins(spark: SparkSession, tables_dir: str, on_error: str = "drop") -> feeds.FeedRead:
    return feeds.read_logins(spark, table_path(tables_dir, "login_log"), on_error)


def order_events(spark: SparkSession, tables_dir: str, on_error: str = "drop") -> feeds.FeedRead:
    return feeds.read_order_events(spark, table_path(tables_dir, "order_log"), on_error)


def receipts(spark: SparkSession, tables_dir: str, on_error: str = "drop") -> feeds.FeedRead:
    return feeds.read_receipts(spark, table_path(tables_dir, "receipt_log"), on_error)


def channel_events(spark: SparkSession, tables_dir: str) -> feeds.FeedRead:
    return feeds.read_channel_events(spark, table_path(tables_dir, "channel_events"))


def raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return feeds.read_feed(spark, table_path(tables_dir, name), name)


def all_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every login row with event time, status as stored (null included), IP dropped.
    Login rules use all rows: a row of any other status breaks a run of failures."""
    return with_event_time(raw(spark, tables_dir, "login_log"), "ts").select(
        "seq", "user_id", "status", "event_time")

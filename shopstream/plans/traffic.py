"""Traffic queries over the behaviour feed, the web-server log and the marketing feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import filters, traffic
from . import feeds


def page_view_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item-view events: behaviour exactly 'pv'."""
    return feeds.views(spark, tables_dir).select(
        "seq", "user_id", "item_id", "category_id", "event_time")


def requests_by_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed requests whose method is exactly 'GET'."""
    return filters.requests_by_method(feeds.access(spark, tables_dir).valid).select(
        "seq", "ip", "user_id", "event_time", "method", "url")


def drop_static_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed requests without stylesheets, scripts and images; all methods kept."""
    return filters.drop_static_assets(feeds.access(spark, tables_dir).valid).select(
        "seq", "ip", "user_id", "event_time", "method", "url")


def exclude_behavior(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marketing events without uninstalls."""
    return filters.exclude_behavior(feeds.raw(spark, tables_dir, "channel_events")).select(
        "seq", "channel", "behavior", "ts_ms")


def item_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per item in 1 h windows sliding 5 min."""
    return traffic.item_view_counts(feeds.views(spark, tables_dir))


def url_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page GETs per URL in 10 min windows sliding 5 s."""
    return traffic.url_view_counts(feeds.page_hits(spark, tables_dir))


def page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly page views."""
    return traffic.page_views(feeds.views(spark, tables_dir))


def page_views_salted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly page views as partial counts over 10 salts, summed."""
    return traffic.page_views_salted(feeds.views(spark, tables_dir), salts=10)


def unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact hourly unique visitors."""
    return traffic.unique_visitors(feeds.views(spark, tables_dir))


def unique_visitors_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate hourly unique visitors in fixed memory per window."""
    return traffic.unique_visitors_approx(feeds.views(spark, tables_dir))


def unique_visitors_bitmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly distinct bitmap offsets of hashed user ids (2^29 bits, seed 61)."""
    return traffic.unique_visitors_bitmap(feeds.views(spark, tables_dir))


def running_unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running unique-visitor count per hour at each visitor's first view."""
    return traffic.running_unique_visitors(feeds.views(spark, tables_dir))


def channel_behavior_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marketing events per channel and behaviour, 1 h windows sliding 3 s, no uninstalls."""
    events = filters.exclude_behavior(feeds.channel_events(spark, tables_dir).valid)
    return traffic.channel_behavior_counts(events)


def channel_install_rate_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per marketing channel and hour: clicks, installs, uninstalls, installs per click
    and uninstalls per install."""
    return traffic.channel_install_rates(feeds.channel_events(spark, tables_dir).valid)


def pv_uv_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly page views, unique visitors and views per visitor."""
    return traffic.pv_uv(feeds.views(spark, tables_dir))


def behavior_funnel_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly shop funnel: views, carts, favourites, purchases, buyers, buys per view."""
    return traffic.behavior_funnel(feeds.behavior(spark, tables_dir).valid)

"""Trending rankings of items and pages, their reports and changelogs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..operators import ranking
from . import feeds


def hot_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 5 viewed items per 1 h window sliding 5 min."""
    return ranking.hot_items(feeds.views(spark, tables_dir))


def hot_items_sql(spark: SparkSession, tables_dir: str, view: str | None = None) -> DataFrame:
    """The same ranking as :func:`hot_items`, stated in SQL over a temporary view."""
    name = view or f"item_views_{uuid.uuid4().hex[:8]}"
    feeds.behavior(spark, tables_dir).valid.createOrReplaceTempView(name)
    return ranking.hot_items_sql(spark, name)


def hot_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 5 viewed categories per 1 h window sliding 5 min."""
    return ranking.hot_categories(feeds.views(spark, tables_dir))


def hot_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 5 requested pages per 10 min window sliding 5 s."""
    return ranking.hot_pages(feeds.page_hits(spark, tables_dir))


def leaderboard_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One printable block per window of the trending-item ranking."""
    return ranking.leaderboard_report(hot_items(spark, tables_dir), "item_id", "item_id")


def hot_pages_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One printable block per window of the trending-page ranking."""
    return ranking.leaderboard_report(hot_pages(spark, tables_dir), "url", "url")


def top_n_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add and retract rows turning each window's item ranking into the next window's."""
    return ranking.top_n_changelog(hot_items(spark, tables_dir), "item_id", "5 minutes")

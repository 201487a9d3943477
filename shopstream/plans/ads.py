"""Ad-click queries: click-fraud capping, blacklist alerts and clicks per province."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import fraud
from . import feeds


def cap_ad_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks passing the cap of 2 per user, ad and local day (UTC+8)."""
    return fraud.cap_ad_clicks(feeds.clicks(spark, tables_dir).valid)


def ad_blacklist_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per user, ad and local day on the third click."""
    return fraud.ad_blacklist_alerts(feeds.clicks(spark, tables_dir).valid)


def ad_clicks_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passed clicks per province in 1 h windows sliding 5 min."""
    return fraud.ad_clicks_by_province(feeds.clicks(spark, tables_dir).valid)


def ad_fraud_share_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per province and local day: clicks, passed, dropped and the dropped share."""
    return fraud.ad_fraud_share_daily(feeds.clicks(spark, tables_dir).valid)

"""Repeated-login-failure queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import fraud
from . import feeds


def consecutive_login_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of 3 consecutive failures by one user within less than 5 s."""
    return fraud.consecutive_login_failures(feeds.all_logins(spark, tables_dir))


def consecutive_login_failures_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of 3 consecutive failures of any users within less than 5 s."""
    return fraud.consecutive_login_failures(feeds.all_logins(spark, tables_dir), key="status")

"""Order payment-timeout queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import orders
from . import feeds

# The instant of the as-of timeout report: 2025-06-05 00:00:00 UTC, as epoch seconds.
AS_OF_EPOCH_S = int(dt.datetime(2025, 6, 5, tzinfo=dt.timezone.utc).timestamp())


def paid_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creates paid within 15 minutes."""
    return orders.paid_orders(feeds.order_events(spark, tables_dir).valid)


def order_timeouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creates not paid within 15 minutes, never-paid ones included."""
    return orders.order_timeouts(feeds.order_events(spark, tables_dir).valid)


def order_timeouts_as_of(spark: SparkSession, tables_dir: str,
                         as_of_epoch_s: int = AS_OF_EPOCH_S) -> DataFrame:
    """Creates timed out as of an instant, seeing only earlier rows."""
    return orders.order_timeouts_as_of(feeds.order_events(spark, tables_dir).valid,
                                       F.timestamp_seconds(F.lit(as_of_epoch_s)))


def order_outcomes_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly creates with paid and timed-out counts and the paid share."""
    return orders.order_outcomes_hourly(feeds.order_events(spark, tables_dir).valid)

"""Payment and receipt reconciliation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import reconcile
from . import feeds


def _sides(spark: SparkSession, tables_dir: str):
    pays = reconcile.payments(feeds.order_events(spark, tables_dir).valid)
    recs = reconcile.receipt_rows(feeds.receipts(spark, tables_dir).valid)
    return pays, recs


def reconcile_matched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payment-receipt pair of one pay id within 5 s."""
    pays, recs = _sides(spark, tables_dir)
    return reconcile.matched_pairs(pays, recs)


def unmatched_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments with no receipt within 5 s."""
    pays, recs = _sides(spark, tables_dir)
    return reconcile.unmatched_payments(pays, reconcile.matched_pairs(pays, recs))


def unmatched_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts with no payment within 5 s."""
    pays, recs = _sides(spark, tables_dir)
    return reconcile.unmatched_receipts(recs, reconcile.matched_pairs(pays, recs))


def reconcile_one_to_one(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-to-one matching with one waiting slot per pay id."""
    pays, recs = _sides(spark, tables_dir)
    return reconcile.reconcile_one_to_one(pays, recs)


def settled_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders paid in time whose payment a receipt confirms within 5 s."""
    return reconcile.settled_orders(feeds.order_events(spark, tables_dir).valid,
                                    feeds.receipts(spark, tables_dir).valid)


def reconciliation_by_channel_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts per channel and hour, matched and unmatched."""
    pays, recs = _sides(spark, tables_dir)
    return reconcile.reconciliation_by_channel_hourly(pays, recs)


def payment_receipt_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per receipt channel and payment hour: matched pairs and the median and 95th
    percentile of receipt minus payment time."""
    pays, recs = _sides(spark, tables_dir)
    return reconcile.receipt_latency_hourly(pays, recs)


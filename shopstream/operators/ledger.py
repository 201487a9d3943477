"""The current state of every order, and of every delivered event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .reconcile import matched_pairs, payments


def order_ledger(order_events: DataFrame, receipts: DataFrame, tolerance="5 seconds") -> DataFrame:
    """One row per order: ``order_id, created_ts, last_status, last_ts, payments, first_paid_ts, confirmed``.

    ``payments`` counts distinct pay ids, and ``confirmed`` those with a receipt at most ``tolerance`` from one of the
    order's payments under that id. Repeated deliveries change neither. ``order_events``: seq, order_id, status, pay_id,
    event_time; ``receipts``: seq, pay_id, pay_channel, event_time."""
    when = F.col("event_time")
    orders = order_events.groupBy("order_id").agg(
        F.min(F.when(F.col("status") == "create", when)).alias("created_ts"),
        F.max(F.struct("event_time", "seq", "status")).alias("_last"))
    pays = (payments(order_events).groupBy("order_id", "pay_id", "pay_ts").agg(F.min("pay_seq").alias("pay_seq")))
    given = receipts.groupBy("pay_id", F.col("event_time").alias("receipt_ts")).agg(
        F.min("seq").alias("receipt_seq"), F.min("pay_channel").alias("pay_channel"))
    confirmed = matched_pairs(pays, given, tolerance).select("order_id", "pay_id").distinct().withColumn("_confirmed", F.lit(1))
    paid = (pays.groupBy("order_id", "pay_id").agg(F.min("pay_ts").alias("_first")).join(confirmed, ["order_id", "pay_id"], "left")
            .groupBy("order_id").agg(F.count(F.lit(1)).alias("payments"), F.min("_first").alias("first_paid_ts"),
                                     F.count("_confirmed").alias("confirmed")))
    return orders.join(paid, "order_id", "left").select(
        "order_id", "created_ts", F.col("_last.status").alias("last_status"), F.col("_last.event_time").alias("last_ts"),
        F.coalesce("payments", F.lit(0)).alias("payments"), "first_paid_ts", F.coalesce("confirmed", F.lit(0)).alias("confirmed"))


def merged_deliveries(events: DataFrame, seq: str = "seq") -> DataFrame:
    """One row per event, however often and however far apart it was delivered: its first ``seq``, its other columns, and
    ``deliveries``. Rows are one event if all columns but ``seq`` agree, nulls included."""
    content = [c for c in events.columns if c != seq]
    return (events.groupBy(*content).agg(F.min(seq).alias(seq), F.count(F.lit(1)).alias("deliveries"))
            .select(seq, *content, "deliveries"))

"""Order payment timeouts.

Per order, events are ordered by ``(event_time, seq)``. Each ``create`` is paired with
the first ``pay`` after it (other events may lie between); it is paid in time when that
pay comes less than ``within`` after the creation, and timed out otherwise, including
when no pay follows by the end of the input. A pay with no earlier create yields
nothing. The first later pay is a running minimum over the order's rows in descending
order, a frame that grows by one row at a time (linear per order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import duration_us, epoch_us, floor_div
from .windows import window_end_of

CREATE, PAY = "create", "pay"


def creates_with_first_pay(orders: DataFrame, create: str = CREATE, pay: str = PAY,
                           split_every="1 hour") -> DataFrame:
    """Create rows with their first later pay: ``order_id, create_seq, create_ts,
    pay_seq, pay_ts, pay_id`` (pay columns null when no pay follows).

    The first later pay is the smallest ``(time, seq)`` pay after the row. It is found in
    two levels so that no order's rows must sit in one task: within a time slice of the
    order, a running minimum over the rows after; across slices, the minimum over all
    later slices of the order, from a small table with one row per order and slice."""
    slice_us = duration_us(split_every)
    pay_row = F.when(F.col("status") == F.lit(pay), F.struct(
        F.col("event_time").alias("ts"), F.col("seq").alias("seq"), F.col("pay_id").alias("pay_id")))
    sliced = orders.select("order_id", "status", "seq", "event_time", "pay_id",
                           floor_div(epoch_us("event_time"), slice_us).alias("_slice"))
    later_here = Window.partitionBy("order_id", "_slice") \
        .orderBy(F.col("event_time").desc(), F.col("seq").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    within = sliced.select("order_id", "status", "seq", "event_time", "_slice",
                           F.min(pay_row).over(later_here).alias("_here"))
    per_slice = sliced.groupBy("order_id", "_slice").agg(F.min(pay_row).alias("_first"))
    later_slices = Window.partitionBy("order_id").orderBy(F.col("_slice").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    after = per_slice.select("order_id", "_slice",
                             F.min("_first").over(later_slices).alias("_after"))
    creates = within.where(F.col("status") == F.lit(create)).join(after, ["order_id", "_slice"])
    first = F.least(F.col("_here"), F.col("_after"))
    return creates.select(
        "order_id", F.col("seq").alias("create_seq"), F.col("event_time").alias("create_ts"),
        first["seq"].alias("pay_seq"), first["ts"].alias("pay_ts"),
        first["pay_id"].alias("pay_id"))


def order_outcomes(orders: DataFrame, within="15 minutes") -> DataFrame:
    """Every create row with ``outcome`` ('pay' or 'timeout') and ``deadline``."""
    within_us = duration_us(within)
    pairs = creates_with_first_pay(orders)
    in_time = F.coalesce(epoch_us("pay_ts") - epoch_us("create_ts") < F.lit(within_us), F.lit(False))
    return pairs.select(
        "order_id", "create_seq",
        F.when(in_time, F.lit("pay")).otherwise(F.lit("timeout")).alias("outcome"),
        "create_ts",
        F.timestamp_micros(epoch_us("create_ts") + F.lit(within_us)).alias("deadline"),
        "pay_seq", "pay_ts", "pay_id")


def paid_orders(orders: DataFrame, within="15 minutes") -> DataFrame:
    """Creates paid in time: ``order_id, create_seq, create_ts, pay_seq, pay_ts, pay_id``."""
    return (order_outcomes(orders, within).where(F.col("outcome") == "pay")
            .select("order_id", "create_seq", "create_ts", "pay_seq", "pay_ts", "pay_id"))


def order_timeouts(orders: DataFrame, within="15 minutes") -> DataFrame:
    """Creates not paid in time: ``order_id, create_seq, create_ts, deadline, pay_ts``
    (the late first pay, or null)."""
    return (order_outcomes(orders, within).where(F.col("outcome") == "timeout")
            .select("order_id", "create_seq", "create_ts", "deadline", "pay_ts"))


def order_timeouts_as_of(orders: DataFrame, as_of, within="15 minutes") -> DataFrame:
    """Creates timed out as of the instant ``as_of`` (a timestamp column or literal),
    seeing only rows before it; creates not yet due are left out."""
    cutoff = as_of if not isinstance(as_of, str) else F.to_timestamp(F.lit(as_of))
    seen = orders.where(F.col("event_time") < cutoff)
    within_us = duration_us(within)
    pairs = creates_with_first_pay(seen)
    deadline = F.timestamp_micros(epoch_us("create_ts") + F.lit(within_us))
    return (pairs.withColumn("deadline", deadline)
            .where((F.col("deadline") <= cutoff)
                   & (F.col("pay_ts").isNull() | (F.col("pay_ts") >= F.col("deadline"))))
            .select("order_id", "create_seq", "create_ts", "deadline"))


def order_outcomes_hourly(orders: DataFrame, within="15 minutes", size="1 hour") -> DataFrame:
    """Creates per hour with how many were paid in time or timed out."""
    outcomes = order_outcomes(orders, within)
    paid = F.sum(F.when(F.col("outcome") == "pay", 1).otherwise(0)).cast("long")
    return (outcomes.groupBy(window_end_of("create_ts", size).alias("window_end"))
            .agg(F.count(F.lit(1)).alias("created"), paid.alias("paid"))
            .select("window_end", "created", "paid",
                    (F.col("created") - F.col("paid")).alias("timed_out"),
                    (F.col("paid").cast("double") / F.col("created")).alias("paid_share")))

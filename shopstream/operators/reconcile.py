"""Reconciliation of payments (``pay`` rows of the order feed) with provider receipts.

A payment and a receipt match when their pay ids are equal and their times differ by at
most ``tolerance``, in either order. The join is an equi-join on the pay id *and* a
time bucket: receipts fall in one bucket of width ``tolerance``, payments are copied to
the buckets their tolerance range touches (at most three). A pay id that recurs all week
is therefore split by time, and only pairs that are close in time are ever compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import duration_us, epoch_us, floor_div
from .orders import paid_orders
from .windows import window_end_of


def payments(order_events: DataFrame, pay: str = "pay") -> DataFrame:
    """Pay rows with a pay id: ``pay_seq, pay_id, order_id, pay_ts``."""
    return (order_events.where((F.col("status") == F.lit(pay)) & F.col("pay_id").isNotNull()
                               & (F.col("pay_id") != F.lit("")))
            .select(F.col("seq").alias("pay_seq"), "pay_id", "order_id",
                    F.col("event_time").alias("pay_ts")))


def receipt_rows(receipts: DataFrame) -> DataFrame:
    """Receipts renamed for the match: ``receipt_seq, pay_id, pay_channel, receipt_ts``."""
    return receipts.select(F.col("seq").alias("receipt_seq"), "pay_id", "pay_channel",
                           F.col("event_time").alias("receipt_ts"))


def _bucket_width(tolerance_us: int) -> int:
    return max(tolerance_us, 1_000_000)


def matched_pairs(pays: DataFrame, receipts: DataFrame, tolerance="5 seconds") -> DataFrame:
    """Every (payment, receipt) pair that matches: ``pay_id, order_id, pay_seq,
    receipt_seq, pay_ts, receipt_ts, pay_channel``. ``pays`` and ``receipts`` are the
    outputs of :func:`payments` and :func:`receipt_rows`."""
    tol_us = duration_us(tolerance)
    width = _bucket_width(tol_us)
    p_t = epoch_us("pay_ts")
    pay_b = pays.withColumn("_b", F.explode(F.sequence(
        floor_div(p_t - F.lit(tol_us), width), floor_div(p_t + F.lit(tol_us), width))))
    rec_b = receipts.withColumn("_b", floor_div(epoch_us("receipt_ts"), width))
    joined = pay_b.join(rec_b, ["pay_id", "_b"])
    close = F.abs(epoch_us("receipt_ts") - epoch_us("pay_ts")) <= F.lit(tol_us)
    return joined.where(close).select("pay_id", "order_id", "pay_seq", "receipt_seq", "pay_ts",
                                      "receipt_ts", "pay_channel")


def unmatched_payments(pays: DataFrame, pairs: DataFrame) -> DataFrame:
    """Payments in no matching pair: ``pay_seq, pay_id, order_id, pay_ts``."""
    return (pays.join(pairs.select("pay_seq"), "pay_seq", "left_anti")
            .select("pay_seq", "pay_id", "order_id", "pay_ts"))


def unmatched_receipts(receipts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Receipts in no matching pair: ``receipt_seq, pay_id, pay_channel, receipt_ts``."""
    return (receipts.join(pairs.select("receipt_seq"), "receipt_seq", "left_anti")
            .select("receipt_seq", "pay_id", "pay_channel", "receipt_ts"))


def reconciliation(pays: DataFrame, receipts: DataFrame, tolerance="5 seconds") -> DataFrame:
    """All three outcomes as one tagged table: ``tag`` ('matched', 'unmatched_payment'
    or 'unmatched_receipt'), ``pay_id, pay_seq, receipt_seq, order_id, pay_ts,
    receipt_ts, pay_channel``; the missing side's columns are null."""
    pairs = matched_pairs(pays, receipts, tolerance)
    cols = ["tag", "pay_id", "pay_seq", "receipt_seq", "order_id", "pay_ts", "receipt_ts",
            "pay_channel"]
    matched = pairs.withColumn("tag", F.lit("matched"))
    lonely_pay = (unmatched_payments(pays, pairs).withColumn("tag", F.lit("unmatched_payment"))
                  .withColumn("receipt_seq", F.lit(None).cast("long"))
                  .withColumn("receipt_ts", F.lit(None).cast("timestamp"))
                  .withColumn("pay_channel", F.lit(None).cast("string")))
    lonely_receipt = (unmatched_receipts(receipts, pairs)
                      .withColumn("tag", F.lit("unmatched_receipt"))
                      .withColumn("pay_seq", F.lit(None).cast("long"))
                      .withColumn("order_id", F.lit(None).cast("string"))
                      .withColumn("pay_ts", F.lit(None).cast("timestamp")))
    return (matched.select(*cols).unionByName(lonely_pay.select(*cols))
            .unionByName(lonely_receipt.select(*cols)))


def reconcile_one_to_one(pays: DataFrame, receipts: DataFrame, tolerance="5 seconds",
                         split_every="10 minutes") -> DataFrame:
    """One-to-one matching with a single waiting slot per pay id.

    Rows of both kinds are taken per pay id in order of time (payments first at equal
    time), then seq. A row matches the waiting row if that is of the other kind and
    within ``tolerance``; both are consumed. Otherwise the row waits, and the row it
    displaces stays unmatched. After any row the slot is empty or holds that very row,
    so row i matches row i-1 exactly when they can *link* (other kind, close enough) and
    row i-1 did not itself match: within a chain of linked neighbours, rows pair up
    1-2, 3-4, ...

    A pay id's rows are cut into time slices so that no task holds all of them. A link
    needs only the row before, which is at most ``tolerance`` earlier, so the last
    ``tolerance`` of each slice is copied into the next one. The position in the chain
    can start in an earlier slice: a small table with one row per slice (its row count,
    whether a chain starts in it, and the position at its end) carries it across.

    Returns ``side, seq, pay_id, ts, matched_seq`` for every payment and receipt."""
    tol_us, slice_us = duration_us(tolerance), duration_us(split_every)
    if slice_us <= tol_us:
        raise ValueError("split_every must be longer than tolerance")
    rows = (pays.select(F.lit("payment").alias("side"), F.lit(0).alias("_kind"),
                        F.col("pay_seq").alias("seq"), "pay_id", F.col("pay_ts").alias("ts"))
            .unionByName(receipts.select(F.lit("receipt").alias("side"), F.lit(1).alias("_kind"),
                                         F.col("receipt_seq").alias("seq"), "pay_id",
                                         F.col("receipt_ts").alias("ts"))))
    t = epoch_us("ts")
    home = floor_div(t, slice_us)
    near_end = t >= (home + 1) * F.lit(slice_us) - F.lit(tol_us)
    own = F.struct(home.alias("_slice"), F.lit(True).alias("_own"))
    copy = F.struct((home + 1).alias("_slice"), F.lit(False).alias("_own"))
    sliced = rows.select("*", F.inline(F.when(near_end, F.array(own, copy)).otherwise(F.array(own))))

    order = Window.partitionBy("pay_id", "_slice").orderBy("ts", "_kind", "seq")
    linked = sliced.select(
        "*",
        F.coalesce((F.lag("_kind").over(order) != F.col("_kind"))
                   & (t - epoch_us(F.lag("ts").over(order)) <= F.lit(tol_us)),
                   F.lit(False)).alias("_link"),
        F.lag("seq").over(order).alias("_prev_seq")).where(F.col("_own"))

    # Position of each own row in its slice, and since the slice's last chain start.
    in_slice = Window.partitionBy("pay_id", "_slice").orderBy("ts", "_kind", "seq")
    upto = in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = linked.select(
        "*", F.row_number().over(in_slice).alias("_i"),
        F.max(F.when(~F.col("_link"), F.row_number().over(in_slice))).over(upto).alias("_start"))

    # One row per slice: rows, whether a chain starts in it, the position at its end.
    per_slice = placed.groupBy("pay_id", "_slice").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by(F.col("_i") - F.col("_start"), F.col("_i")).alias("_tail"),
        F.max(F.col("_start").isNotNull().cast("int")).alias("_starts"))
    slices = Window.partitionBy("pay_id").orderBy("_slice")
    before = slices.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summary = per_slice.select(
        "*", F.sum("_n").over(before).alias("_rows_upto"))
    summary = summary.select(
        "pay_id", "_slice",
        F.last(F.when(F.col("_starts") == 1, F.col("_tail")), ignorenulls=True).over(before)
        .alias("_last_tail"),
        F.last(F.when(F.col("_starts") == 1, F.col("_rows_upto")), ignorenulls=True).over(before)
        .alias("_rows_at_start"),
        "_rows_upto")
    end_pos = F.col("_last_tail") + F.col("_rows_upto") - F.col("_rows_at_start")
    carry = summary.select("pay_id", "_slice", F.lag(end_pos).over(slices).alias("_carry"))

    positioned = placed.join(carry, ["pay_id", "_slice"]).withColumn(
        "_pos", F.when(F.col("_start").isNotNull(), F.col("_i") - F.col("_start"))
        .otherwise(F.coalesce(F.col("_carry"), F.lit(0)) + F.col("_i")))
    takes = positioned.withColumn(
        "_takes_prev", F.col("_link") & (F.pmod(F.col("_pos"), F.lit(2)) == 1))
    # seq is unique within a feed only; the partner of a taker is of the other side.
    other_side = F.when(F.col("side") == "payment", F.lit("receipt")).otherwise(F.lit("payment"))
    partners = takes.where(F.col("_takes_prev")).select(
        other_side.alias("side"), F.col("_prev_seq").alias("seq"), F.col("seq").alias("_taken_by"))
    result = takes.join(partners, ["side", "seq"], "left")
    matched_seq = F.when(F.col("_takes_prev"), F.col("_prev_seq")).otherwise(F.col("_taken_by"))
    return result.select("side", "seq", "pay_id", "ts", matched_seq.alias("matched_seq"))


def settled_orders(order_events: DataFrame, receipts: DataFrame, within="15 minutes",
                   tolerance="5 seconds") -> DataFrame:
    """Orders paid in time whose payment a receipt confirms: ``order_id, create_seq,
    pay_seq, pay_id, create_ts, pay_ts, receipt_ts`` (earliest) and ``n_receipts``."""
    paid = paid_orders(order_events, within).where(F.col("pay_id").isNotNull())
    pays = paid.select("pay_seq", "pay_id", "order_id", "pay_ts").dropDuplicates(["pay_seq"])
    pairs = matched_pairs(pays, receipt_rows(receipts), tolerance)
    per_pay = pairs.groupBy("pay_seq").agg(F.min("receipt_ts").alias("receipt_ts"),
                                           F.count(F.lit(1)).alias("n_receipts"))
    return paid.join(per_pay, "pay_seq").select(
        "order_id", "create_seq", "pay_seq", "pay_id", "create_ts", "pay_ts", "receipt_ts",
        "n_receipts")


def reconciliation_by_channel_hourly(pays: DataFrame, receipts: DataFrame,
                                     tolerance="5 seconds", size="1 hour") -> DataFrame:
    """Receipts per payment channel and hour, with how many match a payment."""
    pairs = matched_pairs(pays, receipts, tolerance)
    hit = pairs.select("receipt_seq").distinct().withColumn("_hit", F.lit(1))
    flagged = receipts.join(hit, "receipt_seq", "left")
    return (flagged.groupBy(window_end_of("receipt_ts", size).alias("window_end"), "pay_channel")
            .agg(F.count(F.lit(1)).alias("receipts"),
                 F.count("_hit").alias("matched"))
            .withColumn("unmatched", F.col("receipts") - F.col("matched")))


def receipt_latency_hourly(pays: DataFrame, receipts: DataFrame, tolerance="5 seconds",
                           size="1 hour") -> DataFrame:
    """Receipt time minus payment time over matching pairs, per receipt channel and hour
    of the payment: ``window_end, pay_channel, pairs, median_s, p95_s`` (seconds,
    interpolated between the nearest values, rounded to milliseconds). The exact
    percentile keeps a count per distinct latency, and matched latencies lie within the
    tolerance, so its state stays small and merges across tasks even for a hot channel."""
    pairs = matched_pairs(pays, receipts, tolerance)
    latency = (epoch_us("receipt_ts") - epoch_us("pay_ts")) / F.lit(1_000_000.0)
    return (pairs.groupBy(window_end_of("pay_ts", size).alias("window_end"), "pay_channel")
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.round(F.percentile(latency, 0.5), 3).alias("median_s"),
                 F.round(F.percentile(latency, 0.95), 3).alias("p95_s")))


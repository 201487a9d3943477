"""Arrival-order operators: out-of-order rows, watermarks and lateness in batch.

A feed's arrival order is its ``seq``. For a row r, ``M(r)`` is the largest event time
among rows that arrived before it. A bounded-disorder watermark is ``M(r) - delay``.

``M`` is a prefix maximum over the whole feed, which would need one ordered pass. It is
computed in two levels instead: rows are cut into ranges of ``seq`` of a fixed width; each range's
maximum is a row of a small table, whose running maximum is joined back on the range; inside a
range a running window finishes the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import duration_us, epoch_us, floor_div

SEQ_PER_RANGE = 50_000


def prefix_max(df: DataFrame, value_col: str, out_col: str = "prev_max",
               order_col: str = "seq", seq_per_range: int = SEQ_PER_RANGE) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` among rows with a smaller ``order_col``
    (null for the first row). Null values are ignored."""
    ranged = df.withColumn("_range", floor_div(F.col(order_col), seq_per_range))
    before = (ranged.groupBy("_range").agg(F.max(value_col).alias("_range_max"))
              .select("_range", F.max("_range_max").over(
                  Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
                  .alias("_before")))
    inside = Window.partitionBy("_range").orderBy(order_col) \
        .rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.join(before, "_range", "left")
            .withColumn(out_col, F.greatest(F.max(value_col).over(inside), F.col("_before")))
            .drop("_range", "_before"))


def out_of_order(df: DataFrame, time_col: str = "event_time", order_col: str = "seq") -> DataFrame:
    """Rows whose time is below that of an earlier arrival, with ``prev_max_ts`` and
    ``behind_s`` (whole seconds behind). Rows with a null time are ignored."""
    used = df.where(F.col(time_col).isNotNull())
    marked = prefix_max(used, time_col, "prev_max_ts", order_col)
    late = marked.where(F.col(time_col) < F.col("prev_max_ts"))
    behind = floor_div(epoch_us("prev_max_ts") - epoch_us(time_col), 1_000_000)
    return late.withColumn("behind_s", behind)


def with_bounded_disorder(df: DataFrame, delay="3 seconds", time_col: str = "event_time",
                          order_col: str = "seq") -> DataFrame:
    """Add ``wm`` (largest earlier time minus ``delay``; null for the first row) and
    ``is_behind`` (time below ``wm``)."""
    delay_us = duration_us(delay)
    marked = prefix_max(df, time_col, "_m", order_col)
    wm = F.timestamp_micros(epoch_us("_m") - F.lit(delay_us))
    return (marked.withColumn("wm", wm)
            .withColumn("is_behind", F.coalesce(F.col(time_col) < F.col("wm"), F.lit(False)))
            .drop("_m"))


def first_open_index(prev_max: Column, slide_us: int, grace_us: int = 0) -> Column:
    """Smallest window index ``j`` whose end ``e = j * slide`` is still open for a row,
    given the largest earlier time: open while ``e + grace > prev_max``. A null
    ``prev_max`` (first row) leaves every window open."""
    bound = epoch_us(prev_max) - F.lit(grace_us)
    return F.coalesce(floor_div(bound, slide_us) + 1, F.lit(-(1 << 62)))

"""Buyers rated against each other, and what users did before they bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import duration_us, epoch_us, floor_div


def share_below(rows: DataFrame, value: str, width: int, steps: int, out_col: str) -> DataFrame:
    """Adds ``out_col``: 1 + floor(steps * b / n) for the b of all n rows that are below this one's ``value`` (long). Rows are counted
    per value, then per range of ``width`` values, so neither the rows nor the values are put in order in one task."""
    values = rows.groupBy(value).agg(F.count(F.lit(1)).alias("_n")).withColumn("_range", floor_div(F.col(value), width))
    order = Window.partitionBy("_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranges = values.groupBy("_range").agg(F.sum("_n").alias("_in"))
    everything = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranges = ranges.select("_range", F.sum("_in").over(everything).alias("_all"), F.coalesce(
        F.sum("_in").over(everything.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    placed = values.withColumn("_here", F.coalesce(F.sum("_n").over(order), F.lit(0))).join(ranges, "_range")
    scores = placed.select(value, F.expr(f"int(1 + {steps} * (_before + _here) div _all)").alias(out_col))
    return rows.join(scores, value)


def customer_segments(purchases: DataFrame) -> DataFrame:
    """Every buyer with scores from 1 (worst) to 5 among all buyers: ``user_id, purchases, last_purchase_ts, recency_score,
    frequency_score``. ``purchases``: user_id, item_id, event_time; repeated deliveries are one purchase."""
    t = epoch_us("event_time")
    buyers = (purchases.select("user_id", "item_id", t.alias("_t")).distinct()
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("purchases"), F.max("_t").alias("_last")))
    scored = share_below(buyers, "purchases", 1000, 5, "frequency_score")
    scored = share_below(scored, "_last", duration_us("1 hour"), 5, "recency_score")
    return scored.select("user_id", "purchases", F.timestamp_micros("_last").alias("last_purchase_ts"), "recency_score", "frequency_score")


def purchase_journeys(events: DataFrame, slice_="1 hour") -> DataFrame:
    """Per purchase, what its buyer did with the item since their last purchase of it: ``user_id, item_id, purchase_ts, views, carts,
    favourites, first_view_ts``. ``events``: user_id, item_id, behavior, event_time; repeated deliveries are one action.

    An action belongs to the next purchase at its time or later. That one is looked up in the action's time slice, then in a
    small table of later slices, so a journey of any length and number of actions needs no single task."""
    actions = (events.filter(F.col("behavior").isin("pv", "cart", "fav", "buy"))
               .select("user_id", "item_id", "behavior", epoch_us("event_time").alias("_t")).distinct()
               .withColumn("_slice", floor_div(F.col("_t"), duration_us(slice_))))
    bought = F.when(F.col("behavior") == "buy", F.col("_t"))
    here = Window.partitionBy("user_id", "item_id", "_slice").orderBy("_t").rangeBetween(0, Window.unboundedFollowing)
    slices = Window.partitionBy("user_id", "item_id").orderBy("_slice").rowsBetween(1, Window.unboundedFollowing)
    later = (actions.groupBy("user_id", "item_id", "_slice").agg(F.min(bought).alias("_first"))
             .select("user_id", "item_id", "_slice", F.min("_first").over(slices).alias("_later")))
    placed = actions.withColumn("_here", F.min(bought).over(here)).join(later, ["user_id", "item_id", "_slice"])

    def number(behavior: str):
        return F.count_if(F.col("behavior") == behavior)

    return (placed.withColumn("_purchase", F.coalesce("_here", "_later")).filter("_purchase is not null")
            .groupBy("user_id", "item_id", "_purchase")
            .agg(number("pv").alias("views"), number("cart").alias("carts"), number("fav").alias("favourites"),
                 F.min(F.when(F.col("behavior") == "pv", F.col("_t"))).alias("_view"))
            .select("user_id", "item_id", F.timestamp_micros("_purchase").alias("purchase_ts"), "views", "carts", "favourites",
                    F.timestamp_micros("_view").alias("first_view_ts")))

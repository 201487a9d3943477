"""Traffic counts: item and URL views per sliding window, page views (PV), unique
visitors (UV) exact, approximate and by hashed bitmap offset, and running UV."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hashing import DEFAULT_BITS, DEFAULT_SEED, bitmap_offset, salt
from ..functions.time import duration_us, epoch_us, floor_div
from .windows import window_end_of, windowed_count


def item_view_counts(views: DataFrame, size="1 hour", slide="5 minutes") -> DataFrame:
    """Views per item and sliding window: ``window_end, item_id, cnt``."""
    return windowed_count(views, ["item_id"], size, slide)


def url_view_counts(requests: DataFrame, size="10 minutes", slide="5 seconds") -> DataFrame:
    """Requests per URL and sliding window: ``window_end, url, cnt``."""
    return windowed_count(requests, ["url"], size, slide)


def channel_behavior_counts(events: DataFrame, size="1 hour", slide="3 seconds") -> DataFrame:
    """Events per channel, behaviour and sliding window; null values form their own
    groups: ``window_end, channel, behavior, cnt``."""
    return windowed_count(events, ["channel", "behavior"], size, slide)


def page_views(views: DataFrame, size="1 hour") -> DataFrame:
    """Views per tumbling window: ``window_end, pv``."""
    return (views.groupBy(window_end_of("event_time", size).alias("window_end"))
            .agg(F.count(F.lit(1)).alias("pv")))


def page_views_salted(views: DataFrame, size="1 hour", salts: int = 10,
                      salt_col: str = "seq") -> DataFrame:
    """Views per tumbling window, counted first per window and salt, then summed, so
    that no single window key carries all rows of an hour. Equals :func:`page_views`."""
    partial = (views.groupBy(window_end_of("event_time", size).alias("window_end"),
                             salt(salt_col, salts).alias("_salt"))
               .agg(F.count(F.lit(1)).alias("_pv")))
    return partial.groupBy("window_end").agg(F.sum("_pv").cast("long").alias("pv"))


def unique_visitors(views: DataFrame, size="1 hour") -> DataFrame:
    """Exact distinct ``user_id`` per tumbling window: ``window_end, uv``."""
    return (views.groupBy(window_end_of("event_time", size).alias("window_end"))
            .agg(F.countDistinct("user_id").alias("uv")))


def unique_visitors_approx(views: DataFrame, size="1 hour", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per window, with memory per window fixed
    by ``rsd`` (not by the number of visitors): ``window_end, uv_estimate``."""
    return (views.groupBy(window_end_of("event_time", size).alias("window_end"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("uv_estimate")))


def unique_visitors_bitmap(views: DataFrame, size="1 hour", bits: int = DEFAULT_BITS,
                           seed: int = DEFAULT_SEED) -> DataFrame:
    """Distinct bitmap offsets of hashed user ids per window: what a one-hash bitmap of
    ``bits`` bits holds. Collisions only undercount, so it never exceeds the exact UV."""
    return (views.groupBy(window_end_of("event_time", size).alias("window_end"))
            .agg(F.countDistinct(bitmap_offset("user_id", bits, seed)).alias("uv")))


def pv_uv(views: DataFrame, size="1 hour") -> DataFrame:
    """PV and exact UV side by side per window, with views per visitor."""
    return (views.groupBy(window_end_of("event_time", size).alias("window_end"))
            .agg(F.count(F.lit(1)).alias("pv"), F.countDistinct("user_id").alias("uv"))
            .withColumn("views_per_visitor", F.col("pv").cast("double") / F.col("uv")))


def first_views(views: DataFrame, size="1 hour", visitor: str = "user_id") -> DataFrame:
    """Each visitor's first view per tumbling window, in ``(event_time, seq)`` order:
    ``window_end, <visitor>, first_seq, first_ts``."""
    first = F.min(F.struct("event_time", "seq")).alias("_first")
    return (views.groupBy(window_end_of("event_time", size).alias("window_end"), visitor)
            .agg(first)
            .select("window_end", visitor, F.col("_first.seq").alias("first_seq"),
                    F.col("_first.event_time").alias("first_ts")))


def running_rank(rows: DataFrame, partition: str, order: list[str], slice_col: str,
                 out_col: str) -> DataFrame:
    """``out_col`` = 1-based position of each row in ``order`` within ``partition``.

    Ranking a whole partition in one task does not scale with its size, so rows are cut
    into slices by ``slice_col`` (which must not decrease along ``order``): a small table
    counts rows per slice, its running sum gives each slice's offset, and the rank is
    finished within the slice."""
    per_slice = rows.groupBy(partition, slice_col).agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_slice.select(
        partition, slice_col,
        F.coalesce(F.sum("_n").over(Window.partitionBy(partition).orderBy(slice_col)
                                    .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(partition, slice_col).orderBy(*order)
    return (rows.join(offsets, [partition, slice_col])
            .withColumn(out_col, (F.col("_offset") + F.row_number().over(inside)).cast("long"))
            .drop("_offset"))


def running_distinct(views: DataFrame, visitor: str = "user_id", size="1 hour",
                     slice_="1 second") -> DataFrame:
    """One row per window and distinct ``visitor`` value at its first view, with
    ``running_uv``: 1 plus the number of values first seen earlier in the window."""
    slice_us = duration_us(slice_)
    first = first_views(views, size, visitor).withColumn(
        "_slice", floor_div(epoch_us("first_ts"), slice_us))
    return running_rank(first, "window_end", ["first_ts", "first_seq"], "_slice",
                        "running_uv").drop("_slice")


def running_unique_visitors(views: DataFrame, size="1 hour", slice_="1 second") -> DataFrame:
    """One row per window and user at the user's first view, with ``running_uv``: 1 plus
    the number of users whose first view came earlier in the window. The largest
    ``running_uv`` of a window is its exact UV."""
    return running_distinct(views, "user_id", size, slice_).select(
        "window_end", "user_id", "first_seq", "first_ts", "running_uv")


# Behaviour names of the shop funnel: view, add to cart, favourite, purchase.
FUNNEL_STEPS = ("pv", "cart", "fav", "buy")


def behavior_funnel(events: DataFrame, size="1 hour") -> DataFrame:
    """Per window: views, carts, favourites and purchases (exact behaviour names), the
    distinct buyers, and purchases per view (null without views)."""
    def n(step):
        return F.count(F.when(F.col("behavior") == F.lit(step), F.lit(1)))
    grouped = events.groupBy(window_end_of("event_time", size).alias("window_end")).agg(
        n("pv").alias("views"), n("cart").alias("carts"), n("fav").alias("favs"),
        n("buy").alias("buys"),
        F.countDistinct(F.when(F.col("behavior") == "buy", F.col("user_id"))).alias("buyers"))
    return grouped.withColumn(
        "buy_per_view",
        F.when(F.col("views") > 0, F.col("buys").cast("double") / F.col("views")))


def channel_install_rates(events: DataFrame, size="1 hour") -> DataFrame:
    """Per tumbling window and channel (null channels form their own group): clicks,
    installs and uninstalls by exact behaviour name, installs per click and uninstalls
    per install (null where the divisor is 0): ``window_end, channel, clicks, installs,
    uninstalls, install_rate, uninstall_rate``."""
    b = F.col("behavior")
    return (events.groupBy(window_end_of("event_time", size).alias("window_end"), "channel")
            .agg(F.count_if(b == "CLICK").alias("clicks"),
                 F.count_if(b == "INSTALL").alias("installs"),
                 F.count_if(b == "UNINSTALL").alias("uninstalls"))
            .withColumn("install_rate", F.try_divide(F.col("installs").cast("double"),
                                                     F.col("clicks")))
            .withColumn("uninstall_rate", F.try_divide(F.col("uninstalls").cast("double"),
                                                       F.col("installs"))))


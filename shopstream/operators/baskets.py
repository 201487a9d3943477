"""Items that the same users buy close together in time.

Purchases are reduced to one row per user, item and time cell as long as the allowed distance, with the first and
last purchase in it. Items of one cell are always close enough. For items of neighbouring cells it is enough to compare
the last purchase of the earlier with the first one of the later. So a user's purchases meet cell by cell,
never all at once, and buying an item again and again adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import duration_us, epoch_us, floor_div


def buyers_of_pairs(purchases: DataFrame, within="1 hour") -> DataFrame:
    """Distinct users who bought both items at most ``within`` apart: ``item_a, item_b, buyers``, with item_a < item_b.
    ``purchases``: user_id, item_id, event_time."""
    width, t = duration_us(within), epoch_us("event_time")
    cells = (purchases.groupBy("user_id", "item_id", floor_div(t, width).alias("_cell"))
             .agg(F.min(t).alias("_first"), F.max(t).alias("_last")))
    here = cells.select("user_id", "_cell", F.col("item_id").alias("_one"), "_last")
    there = cells.select("user_id", F.col("item_id").alias("_other"), "_first", F.inline(F.array(
        F.struct(F.col("_cell").alias("_cell"), F.lit(False).alias("_later")),
        F.struct((F.col("_cell") - 1).alias("_cell"), F.lit(True).alias("_later")))))
    close = F.when(F.col("_later"), (F.col("_one") != F.col("_other")) & (F.col("_first") - F.col("_last") <= width)) \
        .otherwise(F.col("_one") < F.col("_other"))
    return (here.join(there, ["user_id", "_cell"]).filter(close)
            .groupBy(F.least("_one", "_other").alias("item_a"), F.greatest("_one", "_other").alias("item_b"))
            .agg(F.countDistinct("user_id").alias("buyers")))


def top_partners(pairs: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` items that most buyers of an item also bought: ``item_id, rank, with_item_id, buyers``."""
    both = pairs.select("buyers", F.inline(F.array(
        F.struct(F.col("item_a").alias("item_id"), F.col("item_b").alias("with_item_id")),
        F.struct(F.col("item_b").alias("item_id"), F.col("item_a").alias("with_item_id")))))
    order = Window.partitionBy("item_id").orderBy(F.desc("buyers"), "with_item_id")
    return (both.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
            .select("item_id", "rank", "with_item_id", "buyers"))

"""Where visitors go next: moves between pages, ranked per page they start from.

A visitor's next request is found in two steps, so that no visitor's requests must be sorted in one place.
Requests are cut into short time slices, and each slice gets a copy of the first request of the visitor's
next slice that has any. Then the next request of every row lies in its own slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import duration_us, epoch_us, floor_div


def page_moves(requests: DataFrame, within="30 minutes", slice_="1 minute") -> DataFrame:
    """Moves per pair of pages: ``from_url, to_url, moves``. A move is a request by the same ``ip`` for another page right after
    this one, at most ``within`` later. ``requests``: ip, url, event_time, seq."""
    t = epoch_us("event_time")
    rows = requests.select("ip", floor_div(t, duration_us(slice_)).alias("_slice"), F.struct(t.alias("t"), "seq", "url").alias("_at"))
    slices = Window.partitionBy("ip").orderBy("_slice")
    ahead = (rows.groupBy("ip", "_slice").agg(F.min("_at").alias("_at"))
             .select("ip", F.lag("_slice").over(slices).alias("_slice"), "_at", F.lit(True).alias("_copy")).filter("_slice is not null"))
    order = Window.partitionBy("ip", "_slice").orderBy("_at")
    pairs = (rows.withColumn("_copy", F.lit(False)).unionByName(ahead)
             .select("_copy", "_at", F.lead("_at").over(order).alias("_next")).filter("not _copy"))
    close = F.col("_next.t") - F.col("_at.t") <= duration_us(within)
    return (pairs.filter(close & (F.col("_at.url") != F.col("_next.url")))
            .groupBy(F.col("_at.url").alias("from_url"), F.col("_next.url").alias("to_url")).agg(F.count(F.lit(1)).alias("moves")))


def top_next_pages(moves: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most frequent next pages of each page: ``from_url, rank, to_url, moves, share`` (of all moves from it)."""
    order = Window.partitionBy("from_url").orderBy(F.desc("moves"), "to_url")
    best = moves.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
    totals = moves.groupBy("from_url").agg(F.sum("moves").alias("_all"))
    return best.join(totals, "from_url").select(
        "from_url", "rank", "to_url", "moves", (F.col("moves").cast("double") / F.col("_all")).alias("share"))

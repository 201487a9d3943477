"""How far a feed can be trusted, day by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.time import epoch_us
from .arrival import prefix_max


def daily_quality(rows: DataFrame, needed: list[str], day: Column) -> DataFrame:
    """Per ``day`` (null for rows without a time): ``total, bad, repeated, behind, max_behind_ms``.

    Bad rows lack ``event_time`` or a column of ``needed``. Repeated ones agree with an earlier row in all columns but
    ``seq``. Rows are behind if an earlier one, of any day, has a later time. Deliveries are merged before they are counted, and the
    newest earlier time is found over ranges of ``seq``."""
    content = [c for c in rows.columns if c != "seq"]
    bad = F.lit(False)
    for name in ["event_time", *needed]:
        bad = bad | F.col(name).isNull()
    zero = F.lit(0).cast("long")
    merged = rows.groupBy(*content).agg(F.count(F.lit(1)).alias("total")).select(
        day.alias("day"), "total", F.when(bad, F.col("total")).otherwise(zero).alias("bad"), (F.col("total") - 1).alias("repeated"),
        zero.alias("behind"), zero.alias("max_behind_ms"))
    gap = (epoch_us("_newest") - epoch_us("event_time")) / 1000
    late = prefix_max(rows.select("seq", "event_time"), "event_time", "_newest").filter("event_time < _newest").select(
        day.alias("day"), zero.alias("total"), zero.alias("bad"), zero.alias("repeated"), F.lit(1).cast("long").alias("behind"),
        gap.cast("long").alias("max_behind_ms"))
    sums = [F.sum(c).alias(c) for c in ("total", "bad", "repeated", "behind")]
    return merged.unionByName(late).groupBy("day").agg(*sums, F.max("max_behind_ms").alias("max_behind_ms"))

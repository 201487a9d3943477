"""Shop visits: each user's actions cut into sessions at gaps of inactivity.

Time is cut into cells as long as the allowed gap. Two actions of a user in one cell are less than a gap apart, so
they belong to one session, whatever lies between them. Rows are therefore counted per user, cell and item
first, which needs no sorting and combines before the shuffle. Only the cells of a user, of which there are few
however many actions they hold, are put in order to find the gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import duration_us, epoch_us, floor_div


def user_sessions(events: DataFrame, gap="30 minutes") -> DataFrame:
    """One row per session of ``events`` (user_id, item_id, behavior, event_time): ``user_id, session_start,
    session_end, actions, views, purchases, items``. An action more than ``gap`` after the user's last one starts
    a new session. Sessions have no greatest length, and the order of the rows does not matter."""
    gap_us = duration_us(gap)
    t = epoch_us("event_time")
    cells = (events.groupBy("user_id", floor_div(t, gap_us).alias("_cell"), "item_id")
             .agg(F.min(t).alias("_first"), F.max(t).alias("_last"), F.count(F.lit(1)).alias("_actions"),
                  F.count_if(F.col("behavior") == "pv").alias("_views"),
                  F.count_if(F.col("behavior") == "buy").alias("_purchases")))
    spans = cells.groupBy("user_id", "_cell").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    order = Window.partitionBy("user_id").orderBy("_cell")
    quiet = F.col("_first") - F.lag("_last").over(order)
    starts = spans.select("user_id", "_cell", F.when(quiet.isNull() | (quiet > gap_us), F.col("_first")).alias("_new"))
    sessions = starts.select("user_id", "_cell", F.max("_new").over(order).alias("_start"))
    return (cells.join(sessions, ["user_id", "_cell"]).groupBy("user_id", "_start")
            .agg(F.max("_last").alias("_end"), F.sum("_actions").alias("actions"), F.sum("_views").alias("views"),
                 F.sum("_purchases").alias("purchases"), F.countDistinct("item_id").alias("items"))
            .select("user_id", F.timestamp_micros("_start").alias("session_start"), F.timestamp_micros("_end").alias("session_end"),
                    "actions", "views", "purchases", "items"))


def visitor_retention(views: DataFrame, day) -> DataFrame:
    """Per day on which visitors were first seen and whole number of days later: ``first_day, days_later, cohort,
    returned, retention``. ``day`` is the calendar date of a view. Days on which nobody of a cohort returns have no row."""
    visits = views.select("user_id", day.alias("_day")).distinct()
    seen = visits.withColumn("first_day", F.min("_day").over(Window.partitionBy("user_id")))
    returned = (seen.groupBy("first_day", F.datediff("_day", "first_day").alias("days_later"))
                .agg(F.count(F.lit(1)).alias("returned")))
    # Everyone is back on their first day, so that row counts the cohort.
    cohorts = returned.filter("days_later = 0").select("first_day", F.col("returned").alias("cohort"))
    return returned.join(cohorts, "first_day").select(
        "first_day", "days_later", "cohort", "returned", (F.col("returned").cast("double") / F.col("cohort")).alias("retention"))

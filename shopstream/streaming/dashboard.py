"""The live operations dashboard: key counts per hour over all seven feeds, kept current while the job runs.

All feeds are turned into rows of one hour and a 1 per count, and summed in Spark's streaming state. The state has one row
per hour and no end, so a row counts in its own hour however late it comes. Each micro-batch rewrites the hours that
changed in the dashboard table. A second stream sets aside the lines and records that no count can use.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from .. import schemas
from ..operators.filters import page_requests
from ..operators.windows import window_end_of
from ..session import fresh_dir, path_exists
from ..sources import feeds
from ..sources.access_log import parse_access_log

CLEAN = {"user_behavior": feeds.clean_user_behavior, "access_log": parse_access_log, "ad_clicks": feeds.clean_ad_clicks,
         "login_log": feeds.clean_logins, "order_log": feeds.clean_order_events, "receipt_log": feeds.clean_receipts,
         "channel_events": feeds.clean_channel_events}
#: Count, its feed, and the column and exact value that a row must have.
COUNTS = [("page_requests", "access_log", None, None), ("item_views", "user_behavior", "behavior", "pv"),
          ("purchases", "user_behavior", "behavior", "buy"), ("ad_clicks", "ad_clicks", None, None),
          ("failed_logins", "login_log", "status", "fail"), ("orders_created", "order_log", "status", "create"),
          ("payments", "order_log", "status", "pay"), ("receipts", "receipt_log", None, None),
          ("installs", "channel_events", "behavior", "INSTALL")]
NAMES = [name for name, *_ in COUNTS]


def table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Feed ``name`` from Parquet: the table ``<name>.parquet`` and any files ``<name>-*.parquet`` that join it."""
    return spark.readStream.schema(schemas.FEEDS[name]).parquet(f"{folder}/{name}[-.]*parquet")


def file_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Feed ``name`` from the files in ``<folder>/<name>``: log lines as text, other feeds as CSV without a header or ``seq``."""
    if name == "access_log":
        rows = spark.readStream.text(f"{folder}/{name}").withColumnRenamed("value", "line")
    else:
        rows = spark.readStream.schema(StructType(schemas.FEEDS[name].fields[1:])).csv(f"{folder}/{name}")
    return rows.select(F.lit(None).cast("long").alias("seq"), "*")


def hourly_counts(feed_rows: dict[str, DataFrame]) -> DataFrame:
    """``window_end`` and the sum of each count over the valid rows of all feeds; hours without any have no row."""
    parts = []
    for feed, rows in feed_rows.items():
        valid = page_requests(rows) if feed == "access_log" else rows
        counts = []
        for name, source, column, value in COUNTS:
            hit = F.lit(source == feed) if column is None or source != feed else F.col(column).eqNullSafe(value)
            counts.append(hit.cast("long").alias(name))
        parts.append(valid.select(window_end_of("event_time", "1 hour").alias("window_end"), *counts))
    rows = reduce(DataFrame.unionByName, parts)
    used = reduce(lambda a, b: a | b, [F.col(name) > 0 for name in NAMES])
    return rows.filter(used).groupBy("window_end").agg(*[F.sum(name).alias(name) for name in NAMES])


def start_dashboard(spark: SparkSession, folder: str, work: str, source=table_stream, **trigger) -> list[StreamingQuery]:
    """Start the job: it takes up new files in ``folder`` until its queries are stopped, every 10 seconds unless ``trigger`` says
    otherwise. The tables ``hours`` and ``quarantine`` lie in ``work``, and starting again with the same ``work`` goes on
    where the job stopped."""
    def update(changed: DataFrame, batch_id: int) -> None:
        (changed.withColumn("_hour", F.unix_seconds("window_end")).repartition("_hour").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("_hour").parquet(f"{work}/hours"))

    trigger = trigger or {"processingTime": "10 seconds"}
    clean = {name: read(source(spark, folder, name)) for name, read in CLEAN.items()}
    counts = (hourly_counts({name: feed.valid for name, feed in clean.items()}).writeStream.outputMode("update")
              .foreachBatch(update).option("checkpointLocation", f"{work}/checkpoint-hours").trigger(**trigger).start())
    bad = reduce(DataFrame.unionByName, [feed.quarantine.select(F.lit(name).alias("feed"), "*") for name, feed in clean.items()])
    aside = (bad.writeStream.format("parquet").option("path", f"{work}/quarantine")
             .option("checkpointLocation", f"{work}/checkpoint-quarantine").trigger(**trigger).start())
    return [counts, aside]


def dashboard(spark: SparkSession, work: str) -> DataFrame:
    """The hourly table as it stands."""
    if not path_exists(spark, f"{work}/hours"):
        return spark.createDataFrame([], "window_end timestamp, " + ", ".join(f"{name} long" for name in NAMES))
    return spark.read.parquet(f"{work}/hours").select("window_end", *NAMES)


def live_shop_dashboard_job(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """The dashboard over everything in ``tables_dir``, then stopped."""
    work = work or fresh_dir(spark, "live_shop_dashboard_job")
    for query in start_dashboard(spark, tables_dir, work, availableNow=True):
        query.awaitTermination()
    return dashboard(spark, work)

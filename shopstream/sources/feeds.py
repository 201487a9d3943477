"""Fixed-schema readers of the raw feeds, with a quarantine for unusable rows.

Each reader returns a :class:`FeedRead`: the valid rows, typed and with event time,
and the quarantined rows with their ``seq``, a ``reason`` and the raw record. Valid
plus quarantined rows are exactly the input. With ``on_error="fail"`` the job stops at
the first bad row instead (the check runs inside the scan, so it costs no extra pass).

Readers are thin: ``read_*`` binds the schema and calls ``clean_*``, which works on any
DataFrame of that schema, batch or streaming.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions.time import with_event_time


class FeedRead(NamedTuple):
    valid: DataFrame
    quarantine: DataFrame


def read_feed(spark: SparkSession, path: str, name: str, streaming: bool = False,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Load feed ``name`` from Parquet at ``path`` with its fixed schema."""
    schema = schemas.FEEDS[name]
    if streaming:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path)
    return spark.read.schema(schema).parquet(path)


def split_bad(raw: DataFrame, checks: list[tuple[Column, str]], raw_text: Column,
              on_error: str) -> tuple[DataFrame, DataFrame]:
    """Split ``raw`` into rows passing every check and quarantined rows.

    ``checks`` are ``(is_bad, reason)`` pairs; the first failing check names the reason.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    reason = F.coalesce(*[F.when(bad, F.lit(why)) for bad, why in checks]) \
        if checks else F.lit(None).cast("string")
    tagged = raw.withColumn("_reason", reason)
    if on_error == "fail":
        message = F.concat(F.lit("bad record at seq "), F.col("seq").cast("string"),
                           F.lit(": "), F.col("_reason"))
        valid = tagged.where(F.when(F.col("_reason").isNotNull(), F.raise_error(message))
                             .otherwise(F.lit(True)))
    else:
        # "No check holds" (a null check does not hold) rather than "no reason": the same
        # rows, but Catalyst turns null checks into IsNotNull filters that reach the scan.
        passes = F.lit(True)
        for bad, _ in checks:
            passes = passes & ~F.coalesce(bad, F.lit(False))
        valid = tagged.where(passes)
    quarantine = tagged.where(F.col("_reason").isNotNull()).select(
        "seq", F.col("_reason").alias("reason"), raw_text.alias("raw"))
    return valid.drop("_reason"), quarantine


def _json_row(df: DataFrame) -> Column:
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]))


def _null_checks(cols: list[str]) -> list[tuple[Column, str]]:
    return [(F.col(c).isNull(), f"null {c}") for c in cols]


def clean_user_behavior(raw: DataFrame, on_error: str = "drop") -> FeedRead:
    """Valid rows have user_id, item_id, category_id and ts; behavior is kept as given."""
    valid, bad = split_bad(raw, _null_checks(["user_id", "item_id", "category_id", "ts"]),
                           _json_row(raw), on_error)
    valid = with_event_time(valid.select("seq", "user_id", "item_id", "category_id",
                                         "behavior", "ts"), "ts", "s")
    return FeedRead(valid, bad)


def clean_ad_clicks(raw: DataFrame, on_error: str = "drop") -> FeedRead:
    """Valid rows have user_id, ad_id and ts; city is dropped, province kept as given."""
    valid, bad = split_bad(raw, _null_checks(["user_id", "ad_id", "ts"]), _json_row(raw),
                           on_error)
    valid = with_event_time(valid.select("seq", "user_id", "ad_id", "province", "ts"), "ts")
    return FeedRead(valid, bad)


def clean_logins(raw: DataFrame, on_error: str = "drop") -> FeedRead:
    """Valid rows have user_id, status and ts; ip is dropped, status kept as given."""
    valid, bad = split_bad(raw, _null_checks(["user_id", "status", "ts"]), _json_row(raw),
                           on_error)
    valid = with_event_time(valid.select("seq", "user_id", "status", "ts"), "ts")
    return FeedRead(valid, bad)


def clean_order_events(raw: DataFrame, on_error: str = "drop") -> FeedRead:
    """Valid rows have order_id, status and ts; an empty pay_id becomes null."""
    valid, bad = split_bad(raw, _null_checks(["order_id", "status", "ts"]), _json_row(raw),
                           on_error)
    valid = valid.select(
        "seq", "order_id", "status",
        F.when(F.col("pay_id") == "", F.lit(None)).otherwise(F.col("pay_id")).alias("pay_id"),
        "ts")
    return FeedRead(with_event_time(valid, "ts"), bad)


def clean_receipts(raw: DataFrame, on_error: str = "drop") -> FeedRead:
    """Valid rows have pay_id and ts; pay_channel is kept as given."""
    valid, bad = split_bad(raw, _null_checks(["pay_id", "ts"]), _json_row(raw), on_error)
    valid = with_event_time(valid.select("seq", "pay_id", "pay_channel", "ts"), "ts")
    return FeedRead(valid, bad)


def clean_channel_events(raw: DataFrame, on_error: str = "drop") -> FeedRead:
    """Every row is valid (ts_ms is never missing in a usable event); time is in ms."""
    valid, bad = split_bad(raw, _null_checks(["ts_ms"]), _json_row(raw), on_error)
    valid = with_event_time(valid.select("seq", "channel", "behavior", "ts_ms"), "ts_ms", "ms")
    return FeedRead(valid, bad)


def read_user_behavior(spark, path, on_error="drop", streaming=False) -> FeedRead:
    return clean_user_behavior(read_feed(spark, path, "user_behavior", streaming), on_error)


def read_ad_clicks(spark, path, on_error="drop", streaming=False) -> FeedRead:
    return clean_ad_clicks(read_feed(spark, path, "ad_clicks", streaming), on_error)


def read_logins(spark, path, on_error="drop", streaming=False) -> FeedRead:
    return clean_logins(read_feed(spark, path, "login_log", streaming), on_error)


def read_order_events(spark, path, on_error="drop", streaming=False) -> FeedRead:
    return clean_order_events(read_feed(spark, path, "order_log", streaming), on_error)


def read_receipts(spark, path, on_error="drop", streaming=False) -> FeedRead:
    return clean_receipts(read_feed(spark, path, "receipt_log", streaming), on_error)


def read_channel_events(spark, path, on_error="drop", streaming=False) -> FeedRead:
    return clean_channel_events(read_feed(spark, path, "channel_events", streaming), on_error)


def read_csv_feed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read feed ``name`` from headerless, unquoted CSV files holding its columns after
    ``seq`` in schema order (line endings CRLF or LF). ``seq`` is derived from the file,
    the split and the position in it, so it ascends in line order within each file.
    An empty field reads as null; a field that does not fit its type reads as null and
    the row is then quarantined by the feed's ``clean_*`` function."""
    schema = schemas.FEEDS[name]
    fields = [f for f in schema.fields if f.name != "seq"]
    body = spark.read.schema(T.StructType(fields)).option("header", False) \
        .option("mode", "PERMISSIVE").csv(path)
    return body.select(F.monotonically_increasing_id().alias("seq"), *[f.name for f in fields])

"""Parser of raw web-server log lines.

A line is split on single spaces, empty fields included, after removing one trailing
carriage return. Fields: 0 client IP, 1 user (``-`` when anonymous), 2 unused,
3 time as ``dd/MM/yyyy:HH:mm:ss`` (UTC wall clock), 4 zone text (ignored), 5 HTTP method,
6 URL; later fields are ignored. A line with fewer than 7 fields, or whose field 3 is
not a real date-time in that form, is quarantined with its raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .feeds import FeedRead, read_feed, split_bad

TIME_PATTERN = "dd/MM/yyyy:HH:mm:ss"


def _once(value, name: str):
    """``value`` as column ``name``, computed once per row (see :func:`parse_access_log`)."""
    return F.inline(F.array(F.struct(value.alias(name))))


def _fields(line_col: str):
    """The fields of a line, without the carriage return that may end it."""
    text = F.col(line_col)
    stripped = F.when(text.endswith("\r"), F.expr(f"substring({line_col}, 1, length({line_col}) - 1)")) \
        .otherwise(text)
    return F.split(stripped, " ", -1)


def _time_of(fields: str):
    # The zone is fixed to UTC inside the pattern, so parsing ignores the session zone.
    return F.try_to_timestamp(F.concat(F.get(F.col(fields), 3), F.lit(" +0000")), F.lit(TIME_PATTERN + " Z"))


def with_line_time(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``lines`` with their ``event_time``; null where a line does not parse."""
    split = lines.select("*", _once(_fields(line_col), "_f"))
    return split.withColumn("event_time", F.when(F.size("_f") >= 7, _time_of("_f"))).drop("_f")


def parse_access_log(lines: DataFrame, line_col: str = "line", on_error: str = "drop") -> FeedRead:
    """Parse a DataFrame with ``seq`` and a raw ``line`` column into typed requests."""
    # The split fields and the parsed time are each produced by a one-element generator.
    # Catalyst does not push filters on generator output below the generator, so later
    # filters (validity, method, window bounds) read the parsed values instead of
    # inlining the split and the time parse into every predicate; filters on the fields
    # alone still run before the time is parsed.
    staged = lines.select("seq", F.col(line_col).alias("_line"), _once(_fields(line_col), "_f"))
    staged = staged.select("seq", "_line", "_f", _once(_time_of("_f"), "_t"))
    checks = [
        (F.col("_line").isNull(), "null line"),
        (F.size("_f") < 7, "fewer than 7 fields"),
        (F.col("_t").isNull(), "field 3 is not a dd/MM/yyyy:HH:mm:ss time"),
    ]
    valid, bad = split_bad(staged, checks, F.col("_line"), on_error)
    valid = valid.select(
        "seq",
        F.get("_f", 0).alias("ip"),
        F.get("_f", 1).alias("user_id"),
        F.col("_t").alias("event_time"),
        F.get("_f", 5).alias("method"),
        F.get("_f", 6).alias("url"),
    )
    return FeedRead(valid, bad)


def read_access_log(spark: SparkSession, path: str, on_error: str = "drop",
                    streaming: bool = False) -> FeedRead:
    """Read the raw log table (``seq``, ``line``) and parse it."""
    return parse_access_log(read_feed(spark, path, "access_log", streaming), on_error=on_error)


def read_access_log_text(spark: SparkSession, path: str, on_error: str = "drop") -> FeedRead:
    """Read plain log files; ``seq`` is derived from file, split offset and position,
    so it ascends in line order within each file."""
    lines = spark.read.text(path).select(
        F.monotonically_increasing_id().alias("seq"), F.col("value").alias("line"))
    return parse_access_log(lines, on_error=on_error)

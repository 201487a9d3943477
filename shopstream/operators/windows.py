"""Windowed counting over event time.

Windows are ``[e - size, e)`` with ``e`` a multiple of ``slide`` since the epoch, and
are named by their end ``e``. A row at time ``t`` lies in the windows with
``t < e <= t + size``; with window index ``j = e / slide`` that is
``floor(t / slide) + 1 <= j <= floor((t + size) / slide)``.

Sliding counts are computed by *segments*, not by copying each row into every window:
rows are counted per key and range of windows (partial aggregation before the shuffle, so
hot keys are cheap), each range adds its count at its first window index and takes it away after its last, a
running sum per key gives the count, which is constant between change points, and each
constant stretch is expanded to one row per window. Work is proportional to the rows
plus the output, not to rows times ``size / slide`` (1,200 for a 1 h window sliding 3 s).
Rows can narrow their own range (for lateness) through ``first_index``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import duration_us, epoch_us, floor_div


def window_index_range(time_col: str, size_us: int, slide_us: int) -> tuple[Column, Column]:
    """First and last window index of a row at ``time_col``."""
    t = epoch_us(time_col)
    return floor_div(t, slide_us) + 1, floor_div(t + F.lit(size_us), slide_us)


def count_ranges(df: DataFrame, keys: list[str], lo: Column, hi: Column) -> DataFrame:
    """Rows per key and index range: ``(keys..., _lo, _hi, _n)`` with ``_lo <= _hi``."""
    return (df.select(*keys, lo.alias("_lo"), hi.alias("_hi"))
            .where(F.col("_lo") <= F.col("_hi"))
            .groupBy(*keys, "_lo", "_hi").agg(F.count(F.lit(1)).alias("_n")))


def count_runs(df: DataFrame, keys: list[str], lo: Column, hi: Column) -> DataFrame:
    """Runs of constant count: rows ``(keys..., _j, _next, _level, _before, _after)`` saying that
    for every index ``_j <= j < _next`` exactly ``_level > 0`` input rows of the key have
    ``lo <= j <= hi``, and how many have so at the index before and after the run. Indexes
    outside all runs have no row of the key."""
    return range_runs(count_ranges(df, keys, lo, hi), keys)


def range_runs(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """The runs of :func:`count_runs` from counted ranges ``(keys..., _lo, _hi, _n)``. A range may come
    several times."""
    # Ranges meet by key first, so that only what is left after counting is turned into deltas.
    together = ranges.repartition(*keys) if keys else ranges
    deltas = (
        together.select(*keys, F.inline(F.array(
            F.struct(F.col("_lo").alias("_j"), F.col("_n").alias("_d")),
            F.struct((F.col("_hi") + 1).alias("_j"), (-F.col("_n")).alias("_d")))))
        .groupBy(*keys, "_j").agg(F.sum("_d").alias("_d"))
        .where(F.col("_d") != 0)
    )
    w = Window.partitionBy(*keys).orderBy("_j")
    levels = deltas.select(
        *keys, "_j",
        F.sum("_d").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_level"),
        F.lead("_j").over(w).alias("_next"), "_d", F.lead("_d").over(w).alias("_next_d"))
    # The last change of a key always returns its level to 0, so every run has an end.
    return levels.where(F.col("_level") > 0).select(
        *keys, "_j", "_next", "_level", (F.col("_level") - F.col("_d")).alias("_before"),
        (F.col("_level") + F.col("_next_d")).alias("_after"))


def count_index_ranges(df: DataFrame, keys: list[str], lo: Column, hi: Column,
                       index_col: str = "j", count_col: str = "cnt") -> DataFrame:
    """Rows ``(keys..., index_col, count_col)``: for every index ``j`` and key, the number
    of input rows with ``lo <= j <= hi``; indexes with no row are absent."""
    return run_indexes(count_runs(df, keys, lo, hi), keys, index_col, count_col)


def run_indexes(runs: DataFrame, keys: list[str], index_col: str = "j", count_col: str = "cnt") -> DataFrame:
    """One row ``(keys..., index_col, count_col)`` for every index of every run."""
    return runs.select(
        *keys,
        F.explode(F.sequence(F.col("_j"), F.col("_next") - 1)).alias(index_col),
        F.col("_level").alias(count_col))


def index_bounds(size="1 hour", slide=None, time_col: str = "event_time",
                 first_index: Column | None = None) -> tuple[Column, Column, int]:
    """First and last window index of each row, and the slide in microseconds.
    ``first_index`` optionally raises the first index."""
    size_us = duration_us(size)
    slide_us = duration_us(slide) if slide is not None else size_us
    lo, hi = window_index_range(time_col, size_us, slide_us)
    if first_index is not None:
        lo = F.greatest(lo, first_index)
    return lo, hi, slide_us


def windowed_count(df: DataFrame, keys: list[str], size="1 hour", slide=None,
                   time_col: str = "event_time", first_index: Column | None = None,
                   count_col: str = "cnt") -> DataFrame:
    """Rows per window and key: ``window_end, keys..., count_col``. Empty windows give
    no row. ``first_index`` optionally raises each row's first window index (rows are
    then not counted in earlier windows)."""
    lo, hi, slide_us = index_bounds(size, slide, time_col, first_index)
    if slide_us == duration_us(size):
        counted = (df.select(*keys, lo.alias("_lo"), hi.alias("_j"))
                   .where(F.col("_lo") <= F.col("_j"))
                   .groupBy("_j", *keys).agg(F.count(F.lit(1)).alias(count_col)))
    else:
        counted = count_index_ranges(df, keys, lo, hi, "_j", count_col)
    return counted.select(
        F.timestamp_micros(F.col("_j") * F.lit(slide_us)).alias("window_end"), *keys, count_col)


def window_end_of(time_col: str, size="1 hour") -> Column:
    """End of the tumbling window of length ``size`` that holds ``time_col``."""
    size_us = duration_us(size)
    return F.timestamp_micros((floor_div(epoch_us(time_col), size_us) + 1) * F.lit(size_us))

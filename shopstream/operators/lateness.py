"""Late data against an arrival-order watermark, computed in batch.

For a row r, ``M(r)`` is the largest event time of earlier arrivals (see
:mod:`.arrival`). A live job with bounded disorder ``delay`` has watermark
``wm = M - delay``; a window ending at ``e`` fires when ``e - 1 ms <= wm`` and expires
``lateness`` later. A row still counts in a window that has not expired, and a count it
revises replaces the old one. These operators give the final results of such a job
exactly, whatever the micro-batch boundaries of a live run would be.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.time import duration_us, epoch_us, floor_div
from .arrival import first_open_index, prefix_max
from .ranking import windowed_top_n
from .windows import windowed_count

MILLI_US = 1_000


def _open_windows(df: DataFrame, slide_us: int, delay, lateness, closed_at_watermark: bool,
                  prev_max_col: str | None) -> tuple[DataFrame, Column]:
    """``df`` with the newest earlier event time, and each row's first open window index."""
    marked = df if prev_max_col else prefix_max(df, "event_time", "_m")
    m = F.col(prev_max_col or "_m")
    if closed_at_watermark:
        return marked, first_open_index(m, slide_us, 0)
    grace = duration_us(delay) + duration_us(lateness) - MILLI_US
    return marked, first_open_index(m, slide_us, grace)


def counted_window_counts(df: DataFrame, keys: list[str], size, slide, delay="0 seconds",
                          lateness="0 seconds", closed_at_watermark: bool = False,
                          prev_max_col: str | None = None) -> DataFrame:
    """Window counts where each row counts only in windows still open when it arrives.

    With ``closed_at_watermark`` (ascending-time jobs), window ``e`` is closed for a row
    once ``e <= M(r)``. Otherwise it is expired once ``e - 1 ms + lateness <= M(r) - delay``.
    """
    slide_us = duration_us(slide if slide is not None else size)
    marked, first = _open_windows(df, slide_us, delay, lateness, closed_at_watermark,
                                  prev_max_col)
    return windowed_count(marked, keys, size, slide, first_index=first)


def hot_pages_with_lateness(requests: DataFrame, n: int = 5, size="10 minutes",
                            slide="5 seconds", delay="1 second",
                            lateness="1 minute") -> DataFrame:
    """Top URLs per window, counting late rows in every window they can still reach."""
    marked, first = _open_windows(requests, duration_us(slide), delay, lateness, False, None)
    return windowed_top_n(marked, "url", n, size, slide, first_index=first)


def late_events(requests: DataFrame, size="10 minutes", slide="5 seconds", delay="1 second",
                lateness="1 minute") -> DataFrame:
    """Rows too late for all their windows: ``seq, event_time, url, wm, behind_s``
    (``behind_s``: how far the newest earlier time is ahead of the row, in seconds)."""
    size_us, slide_us = duration_us(size), duration_us(slide)
    delay_us, late_us = duration_us(delay), duration_us(lateness)
    marked = prefix_max(requests, "event_time", "_m")
    t = epoch_us("event_time")
    last_end = floor_div(t + F.lit(size_us), slide_us) * F.lit(slide_us)
    wm_us = epoch_us("_m") - F.lit(delay_us)
    is_late = last_end - F.lit(MILLI_US) + F.lit(late_us) <= wm_us
    return (marked.where(F.coalesce(is_late, F.lit(False)))
            .select("seq", "event_time", "url",
                    F.timestamp_micros(wm_us).alias("wm"),
                    floor_div(epoch_us("_m") - t, 1_000_000).alias("behind_s")))


def drop_behind_watermark(df: DataFrame, delay="0 seconds") -> DataFrame:
    """Rows not behind the watermark ``M(r) - delay`` (the first row always stays)."""
    marked = prefix_max(df, "event_time", "_m")
    wm = epoch_us("_m") - F.lit(duration_us(delay))
    return marked.where(F.coalesce(epoch_us("event_time") >= wm, F.lit(True))).drop("_m")

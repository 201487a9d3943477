"""Printable text blocks for rankings, built with column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .time import format_utc

# Frame of a ranking block: a rule of 35 '=' above and one of 31 '=' below.
TOP_RULE = "=" * 35
BOTTOM_RULE = "=" * 31


def ranking_block(window_end: Column, entries: Column, key_label: str,
                  count_label: str = "views") -> Column:
    """One text block for a window: its end, then ``NO r: <key_label> = K <count_label> = C``
    per entry of ``entries`` (an array of structs with ``rank``, ``key`` and ``cnt``,
    already in rank order)."""
    lines = F.transform(
        entries,
        lambda e: F.format_string(f"NO %d: {key_label} = %s {count_label} = %d\n",
                                  e["rank"], e["key"].cast("string"), e["cnt"]),
    )
    return F.concat(
        F.lit(TOP_RULE + "\n"),
        F.lit("window end: "), format_utc(window_end), F.lit("\n"),
        F.array_join(lines, ""),
        F.lit(BOTTOM_RULE + "\n\n"),
    )

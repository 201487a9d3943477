"""Reproducible shuffling into equal shards by a keyed permutation of row numbers.

Rows are numbered 0..N-1. A Feistel network permutes a grid of a x b >= N cells; numbers
that land outside 0..N-1 are permuted again until they fall inside (cycle walking), which
keeps the map one-to-one. Shard and slot follow from the permuted number alone, so a
reader can compute where any row went, and no global sort or exchange of texts is needed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BIN = 50_000
ROUNDS = 8
#: A grid has fewer than sqrt(N) + 1 cells beyond N, so a walk longer than this has a
#: chance below (1 / sqrt(N)) ** 32; small N has fewer than 32 such cells, so none.
MAX_WALK = 32


def global_row_numbers(rows: DataFrame, total: int, out: str) -> DataFrame:
    """Number rows 0..total-1 without one global sort. Equal rows are counted first and then share
    a run of numbers, so no repeated row or key crowds a task. The distinct rows fall into hash bins
    of about ``ROWS_PER_BIN``; a bin's first number is the count of rows in earlier bins."""
    bins = max(1, math.ceil(total / ROWS_PER_BIN))
    names = [f"`{c}`" for c in rows.columns]
    counted = (rows.groupBy(*names).agg(F.count(F.lit(1)).alias("_copies"))
               .withColumn("_bin", F.pmod(F.xxhash64(*names), F.lit(bins))))
    counts = counted.groupBy("_bin").agg(F.sum("_copies").alias("_n"))
    starts = counts.select("_bin", (F.sum("_n").over(Window.orderBy("_bin")) - F.col("_n")).alias("_start"))
    before = F.sum("_copies").over(Window.partitionBy("_bin").orderBy(*names)) - F.col("_copies")
    first = F.col("_start") + F.col("_before")
    return (counted.withColumn("_before", before).join(starts, "_bin")
            .select(*names, F.explode(F.sequence(first, first + F.col("_copies") - 1)).alias(out)))


def permuted(number: Column, total: int, seed: int) -> Column:
    """The keyed permutation of 0..total-1 applied to ``number``."""
    a = max(1, math.isqrt(max(total - 1, 0)) + 1)
    b = max(1, math.ceil(total / a))

    def rounds(x: Column) -> Column:
        def one(cell: Column, i: Column) -> Column:
            left, right = cell["l"], cell["r"]
            moved_left = F.pmod(left + F.pmod(F.xxhash64(F.lit(seed), i, right), F.lit(a)), F.lit(a))
            moved_right = F.pmod(right + F.pmod(F.xxhash64(F.lit(seed), i, left), F.lit(b)), F.lit(b))
            even = i % 2 == 0
            return F.struct(F.when(even, moved_left).otherwise(left).alias("l"),
                            F.when(even, right).otherwise(moved_right).alias("r"))
        start = F.struct(F.floor(x / b).cast("long").alias("l"), (x % b).cast("long").alias("r"))
        return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, one,
                           lambda cell: cell["l"] * b + cell["r"])

    walk = F.aggregate(F.sequence(F.lit(1), F.lit(MAX_WALK)), rounds(number.cast("long")),
                       lambda x, _: F.when(x < total, x).otherwise(rounds(x)))
    return walk


def assign_shards(rows: DataFrame, n_shards: int, seed: int = 1) -> DataFrame:
    """``rows`` with ``shard`` (0..n_shards-1) and ``slot`` (0.. within the shard, without
    gaps). Shard sizes differ by one row at most. The same rows always get the same places.

    Pass keys rather than texts: the rows are exchanged. Nulls are values like others. Rows equal in
    every column are interchangeable. Columns named ``shard`` or ``slot`` are replaced. An empty table
    stays empty."""
    rows = rows.drop("shard", "slot")
    total = rows.count()
    numbered = global_row_numbers(rows, total, "_row_no")
    place = numbered.withColumn("_place", permuted(F.col("_row_no"), total, seed))
    return (place.withColumn("shard", (F.col("_place") % n_shards).cast("int"))
            .withColumn("slot", F.floor(F.col("_place") / n_shards).cast("long"))
            .drop("_place", "_row_no"))

"""Top-N rankings per window, printable reports and ranking changelogs.

A ranking orders keys by count descending, then key ascending, and keeps ranks 1..n;
a window with fewer keys keeps what it has. The rank filter sits right on top of
``row_number``, so Spark limits each window to n rows before the shuffle as well.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import ranking_block
from ..functions.time import duration_us, epoch_us, floor_div
from .windows import count_runs, index_bounds, windowed_count


def top_n(counts: DataFrame, key: str, n: int = 5, partition: str = "window_end",
          count_col: str = "cnt") -> DataFrame:
    """Ranks 1..n of ``key`` per ``partition``: ``partition, rank, key, count_col``."""
    order = Window.partitionBy(partition).orderBy(F.col(count_col).desc(), F.col(key).asc())
    return (counts.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= n)
            .select(partition, F.col("rank").cast("int"), key, count_col))


def block_pieces(runs: DataFrame, key: str, b: int) -> DataFrame:
    """Count runs cut at the borders of blocks of ``b`` windows: ``key, _b, _level, _from, _to``, and
    ``_goes_on``: the key is there on both sides of the piece, as far as the block reaches."""
    first, last = F.col("_b") * b, F.col("_b") * b + (b - 1)
    return (runs.select("*", F.explode(F.sequence(
                floor_div(F.col("_j"), b), floor_div(F.col("_next") - 1, b))).alias("_b"))
            .select(key, "_b", "_level",
                    F.greatest(F.col("_j"), first).alias("_from"),
                    F.least(F.col("_next") - 1, last).alias("_to"),
                    (((F.col("_j") <= first) | (F.col("_before") > 0))
                     & ((F.col("_next") > last) | (F.col("_after") > 0))).alias("_goes_on")))


def windowed_top_n(df: DataFrame, key: str, n: int = 5, size="1 hour", slide="5 minutes",
                   time_col: str = "event_time", first_index: Column | None = None,
                   block: int | None = None) -> DataFrame:
    """Top ``n`` keys per sliding window by row count: ``window_end, rank, key, cnt``.

    Equals ``top_n(windowed_count(...))`` without expanding every key into every window
    it touches. Windows are grouped into blocks of ``block`` consecutive windows. A key
    present in all windows of a block counts at least its smallest count there in each
    of them, so the ``n``-th largest of these minima is a floor under the ``n``-th count
    of every window in the block. A key below the floor cannot rank, so only the count
    runs at or above it are expanded to windows and sorted. Rare keys, which would
    otherwise make up most of the expanded rows, are dropped per block first.
    """
    lo, hi, slide_us = index_bounds(size, slide, time_col, first_index)
    per_window = max(1, duration_us(size) // slide_us)
    if per_window <= 2:
        return top_n(windowed_count(df, [key], size, slide, time_col, first_index), key, n)
    return top_n_of_runs(count_runs(df, [key], lo, hi), key, n, slide_us, block or block_length(per_window))


def block_length(per_window: int) -> int:
    """Windows in a block where ``per_window`` windows hold each row. Blocks are as long as one window, but of at most
    30 windows: shorter blocks hold more keys from end to end (a higher floor), longer ones cut each count run into fewer pieces."""
    return max(2, min(per_window, 30))


def top_n_of_runs(runs: DataFrame, key: str, n: int, slide_us: int, b: int) -> DataFrame:
    """The ranking of :func:`windowed_top_n` from the count runs of each key, in blocks of ``b`` windows."""
    pieces = block_pieces(runs, key, b)
    # Most keys come and go within a block. Leaving them out first keeps the groups few.
    minima = (pieces.where("_goes_on").groupBy("_b", key)
              .agg(F.min("_level").alias("_min"),
                   F.sum(F.col("_to") - F.col("_from") + 1).alias("_covered"))
              .where(F.col("_covered") == b))
    best = Window.partitionBy("_b").orderBy(F.col("_min").desc())
    floors = (minima.select("_b", "_min", F.row_number().over(best).alias("_r"))
              .where(F.col("_r") <= n)
              .groupBy("_b").agg(F.min("_min").alias("_floor"), F.count(F.lit(1)).alias("_k"))
              .where(F.col("_k") == n).select("_b", "_floor"))
    counts = (pieces.join(F.broadcast(floors), "_b", "left")  # a row per block of calendar time
              .where(F.col("_floor").isNull() | (F.col("_level") >= F.col("_floor")))
              .select(F.explode(F.sequence(F.col("_from"), F.col("_to"))).alias("_w"),
                      key, F.col("_level").alias("cnt"))
              .select(F.timestamp_micros(F.col("_w") * F.lit(slide_us)).alias("window_end"),
                      key, "cnt"))
    return top_n(counts, key, n)


def hot_items(views: DataFrame, n: int = 5, size="1 hour", slide="5 minutes") -> DataFrame:
    """Top items per sliding window: ``window_end, rank, item_id, cnt``."""
    return windowed_top_n(views, "item_id", n, size, slide)


def hot_categories(views: DataFrame, n: int = 5, size="1 hour", slide="5 minutes") -> DataFrame:
    """Top categories per sliding window: ``window_end, rank, category_id, cnt``. The
    category-level view of :func:`hot_items`: a category's count is the views of all of
    its items in the window."""
    return windowed_top_n(views, "category_id", n, size, slide)


def hot_pages(requests: DataFrame, n: int = 5, size="10 minutes", slide="5 seconds") -> DataFrame:
    """Top URLs per sliding window: ``window_end, rank, url, cnt``."""
    return windowed_top_n(requests, "url", n, size, slide)


def leaderboard_report(ranked: DataFrame, key: str, key_label: str | None = None,
                       count_label: str = "views") -> DataFrame:
    """One printable block per window of a ranking: ``window_end, report``."""
    entries = F.array_sort(F.collect_list(
        F.struct(F.col("rank"), F.col(key).alias("key"), F.col("cnt"))))
    return (ranked.groupBy("window_end").agg(entries.alias("_entries"))
            .select("window_end",
                    ranking_block(F.col("window_end"), F.col("_entries"), key_label or key,
                                  count_label).alias("report")))


def top_n_changelog(ranked: DataFrame, key: str, slide="5 minutes") -> DataFrame:
    """Rows that turn the ranking of window ``e - slide`` into that of window ``e``:
    ``is_add = false`` for entries that leave, ``true`` for entries that arrive.
    An entry is the triple ``(rank, key, cnt)``. Each one is added at its own window and retracted
    at the next; where both happen they cancel out, so the ranking is computed once."""
    next_window = F.timestamp_micros(epoch_us("window_end") + F.lit(duration_us(slide)))
    changes = ranked.select("rank", key, "cnt", F.inline(F.array(
        F.struct(F.col("window_end"), F.lit(1).alias("_n")),
        F.struct(next_window.alias("window_end"), F.lit(-1).alias("_n")))))
    return (changes.groupBy("window_end", "rank", key, "cnt").agg(F.sum("_n").alias("_n")).where(F.col("_n") != 0)
            .select("window_end", (F.col("_n") > 0).alias("is_add"), "rank", key, "cnt"))


def replay_changelog(changes: DataFrame, key: str) -> DataFrame:
    """Rankings rebuilt from a changelog of ``is_add`` rows: per window and entry, adds
    minus retractions; entries with a positive balance remain."""
    signed = F.when(F.col("is_add"), F.lit(1)).otherwise(F.lit(-1))
    return (changes.groupBy("window_end", "rank", key, "cnt").agg(F.sum(signed).alias("_n"))
            .where(F.col("_n") > 0).drop("_n"))


# Views that can matter to a ranking, in SQL. Few items ever rank, so the others are left out before views are copied into
# the windows they lie in. A window lies in one span of two window lengths, and an item counts at most as often in the window
# as in the span. The leaders of all spans give a floor: from the ``epoch`` that brought a window its first rows on, ``n`` of them
# have that count or more. Items below the floors of all windows around a view cannot rank. Where a window has no floor, all stay.
CONTENDERS_SQL = """
views AS (
  SELECT item_id, event_time, {epoch} AS epoch, window(event_time, '{size}').end AS hour_end FROM {view} WHERE behavior = 'pv'
),
spans AS (
  SELECT window(event_time, '{span}', '{size}').end AS span_end, item_id, COUNT(*) AS cnt
  FROM views GROUP BY window(event_time, '{span}', '{size}'), item_id
),
leaders AS (
  SELECT DISTINCT item_id FROM (
    SELECT item_id, ROW_NUMBER() OVER (PARTITION BY span_end ORDER BY cnt DESC, item_id ASC) AS rank FROM spans) s
  WHERE rank <= {n}
),
panes AS (
  SELECT pane.start AS pane_start, epoch FROM (
    SELECT window(event_time, '{pane}') AS pane, MIN(epoch) AS epoch FROM views GROUP BY window(event_time, '{pane}')) p
),
opened AS (
  SELECT window(pane_start, '{size}', '{slide}').end AS window_end, MIN(epoch) AS epoch
  FROM panes GROUP BY window(pane_start, '{size}', '{slide}')
),
leading AS (
  SELECT window(event_time, '{size}', '{slide}').end AS window_end, item_id, epoch, COUNT(*) AS cnt
  FROM views LEFT SEMI JOIN leaders USING (item_id)
  GROUP BY window(event_time, '{size}', '{slide}'), item_id, epoch
),
floors AS (
  SELECT window(window_end - INTERVAL 1 MICROSECOND, '{size}').end AS span_end, MIN(COALESCE(cnt, 0)) AS cnt
  FROM opened LEFT JOIN (
    SELECT window_end, cnt FROM (
      SELECT window_end, l.cnt, ROW_NUMBER() OVER (PARTITION BY window_end ORDER BY l.cnt DESC) AS rank
      FROM leading l JOIN opened USING (window_end, epoch)) r
    WHERE rank = {n}) nth USING (window_end)
  GROUP BY window(window_end - INTERVAL 1 MICROSECOND, '{size}')
),
able AS (
  SELECT DISTINCT item_id, EXPLODE(ARRAY(span_end, span_end - INTERVAL '{size}')) AS hour_end
  FROM spans s JOIN floors f USING (span_end) WHERE s.cnt >= f.cnt
),
contenders AS (
  SELECT item_id, event_time, epoch FROM views LEFT SEMI JOIN able USING (item_id, hour_end)
)"""


def contenders_sql(view: str, n: int, size: str, slide: str, epoch: str = "0") -> str:
    """``CONTENDERS_SQL`` over ``view`` (columns ``item_id, behavior, event_time``); ``epoch`` is an expression over it."""
    length, step = duration_us(size), duration_us(slide)
    return CONTENDERS_SQL.format(view=view, n=int(n), size=f"{length} microseconds", slide=f"{step} microseconds", epoch=epoch,
                                 span=f"{2 * length} microseconds", pane=f"{math.gcd(length, step)} microseconds")


# The trending-item ranking as one SQL query over a temporary view of item views.
# Spark's window(time, size, slide) is the hopping window: [start, start + size) with
# start a multiple of the slide, named here by its end.
HOT_ITEMS_SQL = """
WITH {contenders}
SELECT window_end, CAST(rank AS INT) AS rank, item_id, cnt
FROM (
  SELECT window_end, item_id, cnt,
         ROW_NUMBER() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id ASC) AS rank
  FROM (
    SELECT window(event_time, '{size}', '{slide}').end AS window_end, item_id,
           COUNT(*) AS cnt
    FROM contenders
    GROUP BY window(event_time, '{size}', '{slide}'), item_id
  ) counts
) ranked
WHERE rank <= {n}
"""


def hot_items_sql(spark, view: str, n: int = 5, size: str = "1 hour",
                  slide: str = "5 minutes") -> DataFrame:
    """The trending-item ranking in SQL over ``view`` (columns ``item_id, behavior,
    event_time``). Gives the same rows as :func:`hot_items`."""
    return spark.sql(HOT_ITEMS_SQL.format(contenders=contenders_sql(view, n, size, slide), n=int(n), size=size, slide=slide))


# The trending-item ranking as it evolves over arrival epochs, in SQL. ``epoch`` cuts
# the feed into ranges of arrival numbers. For every window, at each epoch that brought
# it rows, the ranking over all rows arrived so far is compared with the ranking after
# the window's previous epoch: entries that leave are retracted (is_add = false) and
# entries that arrive are added. Replaying all rows gives the final ranking.
RANKING_CHANGELOG_SQL = """
WITH {contenders},
counts AS (
  SELECT window(event_time, '{size}', '{slide}').end AS window_end, item_id, epoch, COUNT(*) AS cnt
  FROM contenders
  GROUP BY window(event_time, '{size}', '{slide}'), item_id, epoch
),
touched AS (
  SELECT window_end, epoch, LAG(epoch) OVER (PARTITION BY window_end ORDER BY epoch) AS prev_epoch
  FROM (SELECT DISTINCT window_end, epoch FROM counts) t
),
cumulative AS (
  SELECT t.window_end, t.epoch, c.item_id, SUM(c.cnt) AS cnt
  FROM touched t JOIN counts c ON c.window_end = t.window_end AND c.epoch <= t.epoch
  GROUP BY t.window_end, t.epoch, c.item_id
),
ranked AS (
  SELECT window_end, epoch, CAST(rank AS INT) AS rank, item_id, cnt FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY window_end, epoch ORDER BY cnt DESC, item_id ASC) AS rank
    FROM cumulative) r
  WHERE rank <= {n}
),
previous AS (
  SELECT t.window_end, t.epoch, r.rank, r.item_id, r.cnt
  FROM touched t JOIN ranked r ON r.window_end = t.window_end AND r.epoch = t.prev_epoch
)
SELECT window_end, epoch, true AS is_add, rank, item_id, cnt
FROM (SELECT * FROM ranked EXCEPT ALL SELECT * FROM previous) adds
UNION ALL
SELECT window_end, epoch, false AS is_add, rank, item_id, cnt
FROM (SELECT * FROM previous EXCEPT ALL SELECT * FROM ranked) retracts
"""


def ranking_changelog_by_arrival(spark, view: str, n: int = 5, size: str = "1 hour",
                                 slide: str = "5 minutes", epochs: int = 7) -> DataFrame:
    """Changelog of the trending-item ranking over ``epochs`` arrival ranges of ``view``
    (columns ``seq, item_id, behavior, event_time``): ``window_end, epoch, is_add, rank,
    item_id, cnt``."""
    stats = spark.table(view).agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
    lo = int(stats["lo"] or 0)
    hi = int(stats["hi"] or 0) + 1
    epoch = f"width_bucket(seq, {lo}, {hi}, {int(epochs)})"
    return spark.sql(RANKING_CHANGELOG_SQL.format(contenders=contenders_sql(view, n, size, slide, epoch), n=int(n), size=size, slide=slide))

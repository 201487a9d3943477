"""Live jobs over the feeds read as streams, built on :mod:`.runner`.

Each handler applies the batch operators to one micro-batch, with the newest event time
of earlier batches carried in state, so the live result equals the batch definition:

* a window ``e`` is closed for a row once ``e <= M(r)`` (ascending-time jobs), or
  expired once ``e - 1 ms + lateness <= M(r) - delay`` (jobs with allowed lateness);
* a closed window's result is emitted once (append mode); revised windows are
  emitted again with a higher batch id (update mode), the latest one winning;
* rows behind a bounded-disorder watermark are dropped before pattern matching;
* the end of the input closes every window and timer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions.time import duration_us, epoch_us, floor_div, local_day, with_event_time
from ..operators import filters, fraud, lateness, orders, reconcile
from ..operators.arrival import first_open_index
from ..operators.ranking import block_length, top_n, top_n_of_runs
from ..operators.traffic import running_rank
from ..operators.windows import count_ranges, index_bounds, range_runs, run_indexes, window_end_of, windowed_count
from ..session import fresh_dir
from ..sources.access_log import parse_access_log
from ..sources.feeds import clean_ad_clicks, clean_user_behavior
from ..sources.sinks import read_window_counts, upsert_window_counts
from .runner import (BatchContext, Handler, batch_max_us, read_output, run_to_end,
                     with_arrival_max)

FAR_PAST = -(1 << 62)


def stream_feed(spark: SparkSession, folder: str, name: str, files: str | None = None) -> DataFrame:
    """Feed ``name`` read as a stream from ``folder``. By default the table ``<name>.parquet``, one file or a
    folder of part files, whose present content is one micro-batch: part files have no order. With a
    pattern ``files``, the files that match it, one per micro-batch in the order they were delivered."""
    reader = spark.readStream.schema(schemas.FEEDS[name])
    if files is None:
        # A pattern, because a stream takes no path of a single file.
        return reader.parquet(f"{folder}/{name}.parque[t]")
    return reader.option("pathGlobFilter", files).option("maxFilesPerTrigger", 1).parquet(folder)


def _max(a, b):
    vals = [v for v in (a, b) if v is not None]
    return max(vals) if vals else None


class ClosedWindowCounts:
    """Window counts kept in state; a window's total is emitted once it closes. The state has one row per
    key and range of windows that a batch's rows lie in, not one per window."""

    def __init__(self, keys: list[str], size, slide=None, count_col: str = "cnt", rank_key: str | None = None,
                 n: int = 5):
        self.keys, self.size, self.slide = keys, size, slide
        self.count_col, self.rank_key, self.n = count_col, rank_key, n
        self.slide_us = duration_us(slide if slide is not None else size)
        self.per_window = max(1, duration_us(size) // self.slide_us)

    def add(self, ctx: BatchContext, marked: DataFrame) -> None:
        """Count rows in the windows that were still open when they arrived (``_m``: newest time before)."""
        lo, hi, _ = index_bounds(self.size, self.slide, first_index=first_open_index(F.col("_m"), self.slide_us))
        ctx.put("ranges", count_ranges(marked, self.keys, lo, hi))

    def compact(self, ctx: BatchContext, newest_us: int | None) -> None:
        """Drop the counts of closed windows from the state read by later batches."""
        ctx.compact("hwm", F.lit(True))
        if newest_us is not None:
            ctx.compact("ranges", F.col("_hi") > F.lit(newest_us // self.slide_us))

    def close(self, ctx: BatchContext, lo_us: int | None, hi_us: int | None) -> None:
        """Emit windows with ``lo < e <= hi`` (ends in epoch microseconds)."""
        ranges = ctx.read("ranges", include_current=True)
        if ranges is None:
            return
        if lo_us is not None:
            ranges = ranges.withColumn("_lo", F.greatest("_lo", F.lit(lo_us // self.slide_us + 1)))
        if hi_us is not None:
            ranges = ranges.withColumn("_hi", F.least("_hi", F.lit(hi_us // self.slide_us)))
        ctx.emit("result", self._totals(ranges.where(F.col("_lo") <= F.col("_hi"))))

    def _totals(self, ranges: DataFrame) -> DataFrame:
        if self.per_window > 1:
            runs = range_runs(ranges, self.keys)
            if self.rank_key:
                return top_n_of_runs(runs, self.rank_key, self.n, self.slide_us, block_length(self.per_window))
            counts = run_indexes(runs, self.keys, "_j", self.count_col)
        else:
            counts = ranges.groupBy(F.col("_lo").alias("_j"), *self.keys).agg(F.sum("_n").alias(self.count_col))
        counts = counts.select(F.timestamp_micros(F.col("_j") * F.lit(self.slide_us)).alias("window_end"), *self.keys, self.count_col)
        return top_n(counts, self.rank_key, self.n, count_col=self.count_col) if self.rank_key else counts


class WindowCountJob(Handler):
    """Counts per key and window over rows kept by ``prepare``; a row counts only in
    windows still open at its arrival; closed windows are emitted once."""

    def __init__(self, prepare, keys, size, slide=None, count_col="cnt", rank_key=None, n=5):
        self.prepare = prepare
        self.windows = ClosedWindowCounts(keys, size, slide, count_col, rank_key, n)

    def on_batch(self, ctx: BatchContext, batch: DataFrame) -> None:
        rows = self.prepare(batch).persist()
        carried = ctx.high_water_mark()
        self.windows.add(ctx, with_arrival_max(rows, carried))
        newest = _max(carried, batch_max_us(rows))
        ctx.save_high_water_mark(newest)
        self.windows.close(ctx, carried, newest)
        self.windows.compact(ctx, newest)
        rows.unpersist()

    def finish(self, ctx: BatchContext) -> None:
        self.windows.close(ctx, ctx.high_water_mark(), None)


def _views(batch: DataFrame) -> DataFrame:
    return filters.page_view_events(clean_user_behavior(batch).valid)


def _work(spark, name, work):
    return work or fresh_dir(spark, name)


def _result(spark, work, name, cols):
    out = read_output(spark, work, name)
    if out is None:
        raise RuntimeError(f"the live job wrote no {name!r} output")
    return out.select(*cols)


def hot_items_stream(spark: SparkSession, tables_dir: str, work: str | None = None,
                     files: str | None = None) -> DataFrame:
    """Top 5 items per 1 h window sliding 5 min, each window emitted once it closes."""
    work = _work(spark, "hot_items_stream", work)
    job = WindowCountJob(_views, ["item_id"], "1 hour", "5 minutes", rank_key="item_id")
    run_to_end(spark, stream_feed(spark, tables_dir, "user_behavior", files), job, work)
    return _result(spark, work, "result", ["window_end", "rank", "item_id", "cnt"])


def page_views_stream(spark: SparkSession, tables_dir: str, work: str | None = None,
                      files: str | None = None) -> DataFrame:
    """Hourly page views, each hour emitted once it closes."""
    work = _work(spark, "page_views_stream", work)
    job = WindowCountJob(_views, [], "1 hour", None, count_col="pv")
    run_to_end(spark, stream_feed(spark, tables_dir, "user_behavior", files), job, work)
    return _result(spark, work, "result", ["window_end", "pv"])


def _kept_channel_events(batch: DataFrame) -> DataFrame:
    return filters.exclude_behavior(with_event_time(batch, "ts_ms", "ms"))


def channel_counts_stream(spark: SparkSession, tables_dir: str, work: str | None = None,
                          files: str | None = None) -> DataFrame:
    """Marketing events per channel and behaviour, 1 h windows sliding 3 s."""
    work = _work(spark, "channel_counts_stream", work)
    job = WindowCountJob(_kept_channel_events, ["channel", "behavior"], "1 hour", "3 seconds")
    run_to_end(spark, stream_feed(spark, tables_dir, "channel_events", files), job, work)
    return _result(spark, work, "result", ["window_end", "channel", "behavior", "cnt"])


def _counted_hourly_views(batch_views: DataFrame, carried: int | None) -> DataFrame:
    """Views with their hour, kept only if the hour was still open at their arrival."""
    marked = with_arrival_max(batch_views, carried)
    hour = window_end_of("event_time", "1 hour")
    return (marked.withColumn("window_end", hour)
            .where(F.col("_m").isNull() | (F.col("window_end") > F.col("_m"))))


class UniqueVisitorJob(Handler):
    """Hourly UV kept current: each batch upserts the UV of every hour it touched."""

    def on_batch(self, ctx: BatchContext, batch: DataFrame) -> None:
        views = _views(batch).persist()
        carried = ctx.high_water_mark()
        counted = _counted_hourly_views(views, carried)
        ctx.put("pairs", counted.select("window_end", "user_id").distinct())
        ctx.save_high_water_mark(_max(carried, batch_max_us(views)))
        pairs = ctx.read("pairs", include_current=True)
        touched = pairs.where(F.col("batch") == ctx.batch_id).select("window_end").distinct()
        current = (pairs.join(touched, "window_end", "left_semi").groupBy("window_end")
                   .agg(F.countDistinct("user_id").alias("uv"))
                   .withColumn("version", F.lit(ctx.batch_id)))
        ctx.emit("updates", current)
        newest = ctx.read("hwm", include_current=True).agg(F.max("hwm_us")).first()[0]
        if newest is not None:
            ctx.compact("pairs", epoch_us("window_end") > F.lit(newest))
        ctx.compact("hwm", F.lit(True))
        upsert_window_counts(ctx.spark, ctx.spark.read.parquet(
            f"{ctx.work}/out/updates/batch={ctx.batch_id}"), f"{ctx.work}/uv", version="version",
            staging_root=f"{ctx.work}/staging")
        views.unpersist()


def unique_visitors_stream(spark: SparkSession, tables_dir: str, work: str | None = None,
                           files: str | None = None) -> DataFrame:
    """Hourly UV updated while each hour is open and kept current in a table."""
    work = _work(spark, "unique_visitors_stream", work)
    run_to_end(spark, stream_feed(spark, tables_dir, "user_behavior", files), UniqueVisitorJob(), work)
    return read_window_counts(spark, f"{work}/uv")


class RunningVisitorJob(Handler):
    """Emits the running UV of the hour at each visitor's first counted view. New
    visitors are numbered in arrival order per hour in slices of ``seq_slice`` arrival
    numbers, so a busy hour of a large micro-batch is not numbered in one task."""

    def __init__(self, seq_slice: int = 1 << 16):
        self.seq_slice = seq_slice

    def on_batch(self, ctx: BatchContext, batch: DataFrame) -> None:
        views = _views(batch).persist()
        carried = ctx.high_water_mark()
        counted = _counted_hourly_views(views, carried)
        firsts = counted.groupBy("window_end", "user_id").agg(F.min("seq").alias("first_seq"))
        seen = ctx.read("pairs")
        if seen is not None:
            firsts = firsts.join(seen.select("window_end", "user_id"), ["window_end", "user_id"],
                                 "left_anti")
            prior = (seen.join(firsts.select("window_end").distinct(), "window_end", "left_semi")
                     .groupBy("window_end").agg(F.count(F.lit(1)).alias("_prior")))
            firsts = firsts.join(prior, "window_end", "left")
        else:
            firsts = firsts.withColumn("_prior", F.lit(None).cast("long"))
        sliced = firsts.withColumn("_slice", floor_div(F.col("first_seq"), self.seq_slice))
        result = running_rank(sliced, "window_end", ["first_seq"], "_slice", "_n").select(
            "window_end", "user_id", "first_seq",
            (F.coalesce(F.col("_prior"), F.lit(0)) + F.col("_n")).cast("long").alias("running_uv"))
        ctx.emit("result", result)
        ctx.put("pairs", ctx.spark.read.parquet(f"{ctx.work}/out/result/batch={ctx.batch_id}")
                .select("window_end", "user_id"))
        newest = _max(carried, batch_max_us(views))
        ctx.save_high_water_mark(newest)
        if newest is not None:
            ctx.compact("pairs", epoch_us("window_end") > F.lit(newest))
        ctx.compact("hwm", F.lit(True))
        views.unpersist()


def running_unique_visitors_stream(spark: SparkSession, tables_dir: str, work: str | None = None,
                                   files: str | None = None) -> DataFrame:
    """Per-visitor UV ticker: the running UV of the hour at each new visitor."""
    work = _work(spark, "running_unique_visitors_stream", work)
    run_to_end(spark, stream_feed(spark, tables_dir, "user_behavior", files), RunningVisitorJob(),
               work)
    return _result(spark, work, "result", ["window_end", "user_id", "first_seq", "running_uv"])


class CappedClicksJob(Handler):
    """Click capping per user, ad and local day in arrival order, blacklist alerts, and
    passed clicks per province in closed windows."""

    def __init__(self, cap: int = 2, reset_offset: str = "+08:00"):
        self.cap, self.reset_offset = cap, reset_offset
        self.windows = ClosedWindowCounts(["province"], "1 hour", "5 minutes")

    def on_batch(self, ctx: BatchContext, batch: DataFrame) -> None:
        used = clean_ad_clicks(batch).valid.withColumn(
            "day", local_day("event_time", self.reset_offset)).persist()
        carried = ctx.high_water_mark()
        keys = ["user_id", "ad_id", "day"]
        counters = ctx.read("counters")
        numbered = used
        if counters is not None:
            prior = (counters.join(used.select(*keys).distinct(), keys, "left_semi")
                     .groupBy(*keys).agg(F.sum("n").alias("_prior")))
            numbered = numbered.join(prior, keys, "left")
        else:
            numbered = numbered.withColumn("_prior", F.lit(None).cast("long"))
        order = Window.partitionBy(*keys).orderBy("seq")
        numbered = numbered.withColumn(
            "click_no", F.coalesce(F.col("_prior"), F.lit(0)) + F.row_number().over(order))
        ctx.put("counters", used.groupBy(*keys).agg(
            F.least(F.count(F.lit(1)), F.lit(self.cap + 1)).alias("n")))
        ctx.emit("alerts", numbered.where(F.col("click_no") == self.cap + 1).select(
            "user_id", "ad_id", "day", "seq", F.col("event_time").alias("alert_ts"),
            F.lit(fraud.BLACKLIST_MESSAGE).alias("message")))
        marked = with_arrival_max(numbered, carried)
        self.windows.add(ctx, marked.where(F.col("click_no") <= self.cap))
        newest = _max(carried, batch_max_us(used))
        ctx.save_high_water_mark(newest)
        self.windows.close(ctx, carried, newest)
        self.windows.compact(ctx, newest)
        if newest is not None:
            # A day's counters go a day after it ended; clicks that are later still start a new count.
            today = local_day(F.timestamp_micros(F.lit(newest)))
            ctx.compact("counters", F.col("day") >= F.date_sub(today, 1))
        used.unpersist()

    def finish(self, ctx: BatchContext) -> None:
        self.windows.close(ctx, ctx.high_water_mark(), None)


def ad_clicks_capped_stream(spark: SparkSession, tables_dir: str, work: str | None = None,
                            files: str | None = None) -> DataFrame:
    """Ad clicks per province with click-fraud capping and blacklist alerts."""
    work = _work(spark, "ad_clicks_capped_stream", work)
    run_to_end(spark, stream_feed(spark, tables_dir, "ad_clicks", files), CappedClicksJob(), work)
    return _result(spark, work, "result", ["window_end", "province", "cnt"])


class LoginFailureJob(Handler):
    """Rows behind the watermark (newest earlier time minus ``delay``) are dropped; the
    rest wait in state until the watermark has passed a run's reach, then runs of
    ``n`` failures are matched in time order."""

    def __init__(self, n: int = 3, within="5 seconds", delay="3 seconds"):
        self.n, self.within = n, within
        self.within_us, self.delay_us = duration_us(within), duration_us(delay)

    def _frontier(self, hwm):
        return None if hwm is None else hwm - self.delay_us

    def on_batch(self, ctx: BatchContext, batch: DataFrame) -> None:
        rows = with_event_time(batch, "ts").select("seq", "user_id", "status", "event_time").persist()
        carried = ctx.high_water_mark()
        marked = with_arrival_max(rows, carried)
        wm = epoch_us("_m") - F.lit(self.delay_us)
        ctx.put("buffer", marked.where(F.col("_m").isNull() | (epoch_us("event_time") >= wm))
                .drop("_m"))
        newest = _max(carried, batch_max_us(rows))
        ctx.save_high_water_mark(newest)
        self._match(ctx, self._frontier(carried), self._frontier(newest))
        if newest is not None:
            ctx.compact("buffer", epoch_us("event_time")
                        > F.lit(self._frontier(newest) - self.within_us))
        ctx.compact("hwm", F.lit(True))
        rows.unpersist()

    def _match(self, ctx: BatchContext, before: int | None, now: int | None) -> None:
        buffer = ctx.read("buffer", include_current=True)
        if buffer is None:
            return
        lo = None if before is None else before - self.within_us
        if lo is not None:
            buffer = buffer.where(epoch_us("event_time") > F.lit(lo))
        runs = fraud.consecutive_login_failures(buffer.drop("batch"), self.n, self.within)
        first = epoch_us("first_fail_ts")
        ready = F.lit(True) if now is None else first + F.lit(self.within_us) <= F.lit(now)
        fresh = F.lit(True) if lo is None else first > F.lit(lo)
        ctx.emit("result", runs.where(ready & fresh))

    def finish(self, ctx: BatchContext) -> None:
        self._match(ctx, self._frontier(ctx.high_water_mark()), None)


def login_failures_stream(spark: SparkSession, tables_dir: str, work: str | None = None,
                          files: str | None = None) -> DataFrame:
    """Alerts for 3 failures by a user within 5 s, tolerating 3 s of disorder."""
    work = _work(spark, "login_failures_stream", work)
    run_to_end(spark, stream_feed(spark, tables_dir, "login_log", files), LoginFailureJob(), work)
    return _result(spark, work, "result",
                   ["user_id", "first_seq", "first_fail_ts", "last_fail_ts", "n_fails"])


class OrderTimeoutJob(Handler):
    """Late rows (behind the newest earlier time) are dropped; each create is decided
    as paid when its first later pay is final and in time, or timed out when event
    time reaches its deadline; decisions go to the outputs 'pay' and 'timeout'."""

    def __init__(self, within="15 minutes"):
        self.within = within
        self.within_us = duration_us(within)

    def on_batch(self, ctx: BatchContext, batch: DataFrame) -> None:
        rows = with_event_time(batch, "ts").select("seq", "order_id", "status", "pay_id",
                                                   "event_time").persist()
        carried = ctx.high_water_mark()
        marked = with_arrival_max(rows, carried)
        ctx.put("buffer", marked.where(F.col("_m").isNull() | (F.col("event_time") >= F.col("_m")))
                .drop("_m"))
        newest = _max(carried, batch_max_us(rows))
        ctx.save_high_water_mark(newest)
        self._decide(ctx, carried, newest)
        if newest is not None:
            ctx.compact("buffer", epoch_us("event_time") > F.lit(newest - self.within_us))
        ctx.compact("hwm", F.lit(True))
        rows.unpersist()

    def _decided(self, frontier: int | None):
        if frontier is None:
            return F.lit(False)
        paid_final = (F.col("outcome") == "pay") & (epoch_us("pay_ts") < F.lit(frontier))
        return paid_final | (epoch_us("deadline") <= F.lit(frontier))

    def _decide(self, ctx: BatchContext, before: int | None, now: int | None) -> None:
        buffer = ctx.read("buffer", include_current=True)
        if buffer is None:
            return
        if before is not None:
            buffer = buffer.where(epoch_us("event_time") > F.lit(before - self.within_us))
        outcomes = orders.order_outcomes(buffer.drop("batch"), self.within)
        decided_now = F.lit(True) if now is None else self._decided(now)
        new = outcomes.where(decided_now & ~self._decided(before)).select(
            "order_id", "create_seq", "outcome", "create_ts", "deadline")
        new = new.persist()
        ctx.emit("pay", new.where(F.col("outcome") == "pay"))
        ctx.emit("timeout", new.where(F.col("outcome") == "timeout"))
        new.unpersist()

    def finish(self, ctx: BatchContext) -> None:
        self._decide(ctx, ctx.high_water_mark(), None)


def order_timeouts_stream(spark: SparkSession, tables_dir: str, work: str | None = None,
                          files: str | None = None) -> DataFrame:
    """Paid orders and 15 minute timeouts emitted as they are decided."""
    work = _work(spark, "order_timeouts_stream", work)
    run_to_end(spark, stream_feed(spark, tables_dir, "order_log", files), OrderTimeoutJob(), work)
    cols = ["order_id", "create_seq", "outcome", "create_ts", "deadline"]
    paid = read_output(spark, work, "pay")
    late = read_output(spark, work, "timeout")
    return paid.select(*cols).unionByName(late.select(*cols))


def payment_side(batch: DataFrame) -> DataFrame:
    events = with_event_time(batch, "ts")
    pays = reconcile.payments(events.withColumn(
        "pay_id", F.when(F.col("pay_id") == "", None).otherwise(F.col("pay_id"))))
    return pays.select(F.lit("payment").alias("side"), F.col("pay_seq").alias("seq"), "pay_id",
                       "order_id", F.lit(None).cast("string").alias("pay_channel"),
                       F.col("pay_ts").alias("event_time"))


def receipt_side(batch: DataFrame) -> DataFrame:
    return with_event_time(batch, "ts").select(
        F.lit("receipt").alias("side"), "seq", "pay_id", F.lit(None).cast("string").alias("order_id"),
        "pay_channel", "event_time")


class ReconciliationJob(Handler):
    """Both feeds in one stream. Every row takes part however late it is: new rows are
    matched against all rows of the other side seen so far; at the end of the input,
    rows that never matched are reported on their side."""

    def __init__(self, tolerance="5 seconds"):
        self.tolerance = tolerance

    @staticmethod
    def _pays(rows):
        return rows.where(F.col("side") == "payment").select(
            F.col("seq").alias("pay_seq"), "pay_id", "order_id", F.col("event_time").alias("pay_ts"))

    @staticmethod
    def _recs(rows):
        return rows.where(F.col("side") == "receipt").select(
            F.col("seq").alias("receipt_seq"), "pay_id", "pay_channel",
            F.col("event_time").alias("receipt_ts"))

    def on_batch(self, ctx: BatchContext, batch: DataFrame) -> None:
        ctx.put("rows", batch)
        everything = ctx.read("rows", include_current=True)
        new = everything.where(F.col("batch") == ctx.batch_id)
        old = everything.where(F.col("batch") < ctx.batch_id)
        pairs = reconcile.matched_pairs(self._pays(new), self._recs(everything), self.tolerance) \
            .unionByName(reconcile.matched_pairs(self._pays(old), self._recs(new), self.tolerance))
        ctx.emit("matched", pairs)
        self._alert(ctx, everything)
        ctx.compact("rows", F.lit(True))

    def _alert(self, ctx: BatchContext, everything: DataFrame) -> None:
        """Report rows still unmatched once the other side's newest event time is more
        than the tolerance past them. A row that arrives later can still match such a
        row; the end-of-input outputs are the final word."""
        tol_us = duration_us(self.tolerance)
        clocks = everything.groupBy("side").agg(F.max(epoch_us("event_time")).alias("_clock"))
        other = clocks.select(
            F.when(F.col("side") == "payment", "receipt").otherwise("payment").alias("side"),
            F.col("_clock"))
        matched = read_output(ctx.spark, ctx.work, "matched").where(F.col("batch") <= ctx.batch_id)
        done = (matched.select(F.lit("payment").alias("side"), F.col("pay_seq").alias("seq"))
                .unionByName(matched.select(F.lit("receipt").alias("side"),
                                            F.col("receipt_seq").alias("seq"))))
        alerted = read_output(ctx.spark, ctx.work, "unmatched_alerts")
        if alerted is not None:
            done = done.unionByName(alerted.where(F.col("batch") < ctx.batch_id).select("side", "seq"))
        due = (everything.join(other, "side")
               .where(epoch_us("event_time") + F.lit(tol_us) < F.col("_clock"))
               .join(done, ["side", "seq"], "left_anti"))
        ctx.emit("unmatched_alerts", due.select("side", "seq", "pay_id", "event_time"))

    def finish(self, ctx: BatchContext) -> None:
        everything = ctx.read("rows")
        pairs = read_output(ctx.spark, ctx.work, "matched")
        if everything is None:
            return
        if pairs is None:
            pairs = reconcile.matched_pairs(self._pays(everything).limit(0),
                                            self._recs(everything).limit(0))
        ctx.emit("unmatched_payment", reconcile.unmatched_payments(self._pays(everything), pairs))
        ctx.emit("unmatched_receipt", reconcile.unmatched_receipts(self._recs(everything), pairs))


def payment_reconciliation_stream(spark: SparkSession, tables_dir: str, work: str | None = None,
                                  pay_files: str | None = None,
                                  receipt_files: str | None = None) -> DataFrame:
    """Matches within 5 s and unmatched rows on either side, both feeds read as streams."""
    work = _work(spark, "payment_reconciliation_stream", work)
    stream = payment_side(stream_feed(spark, tables_dir, "order_log", pay_files)).unionByName(
        receipt_side(stream_feed(spark, tables_dir, "receipt_log", receipt_files)))
    run_to_end(spark, stream, ReconciliationJob(), work)
    cols = ["tag", "pay_id", "pay_seq", "receipt_seq", "pay_ts", "receipt_ts"]
    matched = read_output(spark, work, "matched").withColumn("tag", F.lit("matched"))
    lonely_pay = (read_output(spark, work, "unmatched_payment")
                  .withColumn("tag", F.lit("unmatched_payment"))
                  .withColumn("receipt_seq", F.lit(None).cast("long"))
                  .withColumn("receipt_ts", F.lit(None).cast("timestamp")))
    lonely_rec = (read_output(spark, work, "unmatched_receipt")
                  .withColumn("tag", F.lit("unmatched_receipt"))
                  .withColumn("pay_seq", F.lit(None).cast("long"))
                  .withColumn("pay_ts", F.lit(None).cast("timestamp")))
    return (matched.select(*cols).unionByName(lonely_pay.select(*cols))
            .unionByName(lonely_rec.select(*cols)))


def reconciliation_alerts_stream(spark: SparkSession, tables_dir: str, work: str | None = None,
                                 pay_files: str | None = None,
                                 receipt_files: str | None = None) -> DataFrame:
    """Provisional unmatched reports of the live reconciliation, as they are raised: a
    payment or receipt still without a partner once the other feed's newest event time
    is more than 5 s past it. ``side, seq, pay_id, event_time, batch`` (the micro-batch
    that raised it). A partner arriving later can still match a reported row; the final
    unmatched rows are those of :func:`payment_reconciliation_stream`."""
    work = _work(spark, "reconciliation_alerts_stream", work)
    stream = payment_side(stream_feed(spark, tables_dir, "order_log", pay_files)).unionByName(
        receipt_side(stream_feed(spark, tables_dir, "receipt_log", receipt_files)))
    run_to_end(spark, stream, ReconciliationJob(), work)
    alerts = read_output(spark, work, "unmatched_alerts")
    if alerts is None:
        return spark.createDataFrame([], "side string, seq long, pay_id string, "
                                         "event_time timestamp, batch long")
    return alerts.select("side", "seq", "pay_id", "event_time", F.col("batch").cast("long"))


def _page_hits(batch: DataFrame) -> DataFrame:
    return filters.page_requests(parse_access_log(batch).valid)


class HotPagesJob(Handler):
    """Page counts with allowed lateness: each batch revises the ranking of every window
    it changed (the latest revision wins) and writes rows late for all their windows
    to their own output."""

    def __init__(self, n=5, size="10 minutes", slide="5 seconds", delay="1 second",
                 allowed="1 minute"):
        self.n, self.size, self.slide, self.delay, self.allowed = n, size, slide, delay, allowed
        self.slide_us = duration_us(slide)
        self.grace_us = duration_us(delay) + duration_us(allowed) - lateness.MILLI_US

    def on_batch(self, ctx: BatchContext, batch: DataFrame) -> None:
        hits = _page_hits(batch).persist()
        carried = ctx.high_water_mark()
        marked = with_arrival_max(hits, carried).persist()
        first = first_open_index(F.col("_m"), self.slide_us, self.grace_us)
        ctx.put("partials", windowed_count(marked, ["url"], self.size, self.slide, first_index=first))
        ctx.emit("late", late_rows(marked, self.size, self.slide, self.delay, self.allowed))
        partials = ctx.read("partials", include_current=True)
        touched = partials.where(F.col("batch") == ctx.batch_id).select("window_end").distinct()
        counts = (partials.join(touched, "window_end", "left_semi").groupBy("window_end", "url")
                  .agg(F.sum("cnt").cast("long").alias("cnt")))
        ctx.emit("rankings", top_n(counts, "url", self.n))
        newest = _max(carried, batch_max_us(hits))
        ctx.save_high_water_mark(newest)
        if newest is not None:
            ctx.compact("partials", epoch_us("window_end") > F.lit(newest - self.grace_us))
        ctx.compact("hwm", F.lit(True))
        marked.unpersist()
        hits.unpersist()


def late_rows(marked: DataFrame, size, slide, delay, allowed) -> DataFrame:
    """Rows of ``marked`` (with ``_m``, the newest earlier time) late for all windows."""
    size_us, slide_us = duration_us(size), duration_us(slide)
    t = epoch_us("event_time")
    last_end = ((t + F.lit(size_us)) - F.pmod(t + F.lit(size_us), F.lit(slide_us)))
    wm_us = epoch_us("_m") - F.lit(duration_us(delay))
    is_late = last_end - F.lit(lateness.MILLI_US) + F.lit(duration_us(allowed)) <= wm_us
    return marked.where(F.coalesce(is_late, F.lit(False))).select(
        "seq", "event_time", "url", F.timestamp_micros(wm_us).alias("wm"))


def _latest_revision(revisions: DataFrame) -> DataFrame:
    newest = revisions.groupBy("window_end").agg(F.max("batch").alias("batch"))
    return revisions.join(newest, ["window_end", "batch"])


def hot_pages_stream(spark: SparkSession, tables_dir: str, work: str | None = None,
                     files: str | None = None) -> DataFrame:
    """Top 5 URLs per 10 min window sliding 5 s, revised while lateness allows."""
    work = _work(spark, "hot_pages_stream", work)
    run_to_end(spark, stream_feed(spark, tables_dir, "access_log", files), HotPagesJob(), work)
    return _latest_revision(read_output(spark, work, "rankings")).select(
        "window_end", "rank", "url", "cnt")


def late_events_stream(spark: SparkSession, tables_dir: str, work: str | None = None,
                       files: str | None = None) -> DataFrame:
    """Page requests too late for all their windows, written to their own output."""
    work = _work(spark, "late_events_stream", work)
    run_to_end(spark, stream_feed(spark, tables_dir, "access_log", files), HotPagesJob(), work)
    return _result(spark, work, "late", ["seq", "event_time", "url", "wm"])


class RankingChangelogJob(Handler):
    """The trending-item ranking as an add/retract stream: each batch re-ranks the
    windows whose counts it changed and emits retractions of entries that left and
    additions of entries that arrived. Replaying the stream gives the ranking."""

    def __init__(self, n=5, size="1 hour", slide="5 minutes"):
        self.n, self.size, self.slide = n, size, slide

    def on_batch(self, ctx: BatchContext, batch: DataFrame) -> None:
        views = _views(batch)
        ctx.put("partials", windowed_count(views, ["item_id"], self.size, self.slide))
        partials = ctx.read("partials", include_current=True)
        touched = partials.where(F.col("batch") == ctx.batch_id).select("window_end").distinct()
        counts = (partials.join(touched, "window_end", "left_semi").groupBy("window_end", "item_id")
                  .agg(F.sum("cnt").cast("long").alias("cnt")))
        ranked = top_n(counts, "item_id", self.n)
        ctx.put("rankings", ranked)
        current = ctx.spark.read.parquet(f"{ctx.work}/state/rankings/batch={ctx.batch_id}")
        earlier = ctx.read("rankings")
        entry = ["window_end", "rank", "item_id", "cnt"]
        if earlier is not None:
            previous = _latest_revision(earlier.join(touched, "window_end", "left_semi")) \
                .select(*entry)
        else:
            previous = current.select(*entry).limit(0)
        adds = current.select(*entry).join(previous, entry, "left_anti").withColumn("is_add", F.lit(True))
        retracts = previous.join(current.select(*entry), entry, "left_anti") \
            .withColumn("is_add", F.lit(False))
        ctx.emit("changes", retracts.unionByName(adds).select(
            "window_end", "is_add", "rank", "item_id", "cnt"))


def hot_items_retract_stream(spark: SparkSession, tables_dir: str, work: str | None = None,
                             files: str | None = None) -> DataFrame:
    """The ranking's add/retract stream in emission order: ``batch, window_end, is_add,
    rank, item_id, cnt``."""
    work = _work(spark, "hot_items_retract_stream", work)
    run_to_end(spark, stream_feed(spark, tables_dir, "user_behavior", files), RankingChangelogJob(),
               work)
    return _result(spark, work, "changes", ["batch", "window_end", "is_add", "rank", "item_id", "cnt"])

"""Live jobs over feeds split into several files (one micro-batch each) equal their
batch definitions, also when stopped and resumed from the checkpoint."""

import os

import pyarrow.parquet as pq
import pytest

from shopstream import schemas
from shopstream.plans import reference_sql
from shopstream.streaming import live
from shopstream.streaming.runner import read_output, run_to_end

from .helpers import differs_from_sql

FEEDS = ["user_behavior", "access_log", "ad_clicks", "login_log", "order_log", "receipt_log",
         "channel_events"]


def split_feed(src_dir: str, dst_dir: str, name: str, parts: int, upto: int | None = None) -> None:
    """Copy a feed as ``parts`` files in arrival order, later files newer, so a stream
    reads them in that order; ``upto`` copies only the first files."""
    table = pq.read_table(f"{src_dir}/{name}.parquet").sort_by("seq")
    size = -(-table.num_rows // parts)
    for i in range(parts if upto is None else upto):
        path = f"{dst_dir}/{name}-{i:02d}.parquet"
        if not os.path.exists(path):
            pq.write_table(table.slice(i * size, size), path)
            os.utime(path, (1_000_000 + i, 1_000_000 + i))


@pytest.fixture(scope="module")
def chunked(tmp_path_factory, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    dst = str(tmp_path_factory.mktemp("chunked"))
    for name in FEEDS:
        split_feed(src, dst, name, 4)
    return src, dst


CASES = [
    ("hot_items_stream", "user_behavior", "hot_items_stream"),
    ("page_views_stream", "user_behavior", "page_views_stream"),
    ("unique_visitors_stream", "user_behavior", "unique_visitors_stream"),
    ("running_unique_visitors_stream", "user_behavior", "running_unique_visitors_stream"),
    ("channel_counts_stream", "channel_events", "channel_counts_stream"),
    ("ad_clicks_capped_stream", "ad_clicks", "ad_clicks_capped_stream"),
    ("login_failures_stream", "login_log", "login_failures_stream"),
    ("order_timeouts_stream", "order_log", "order_timeouts_stream"),
    ("hot_pages_stream", "access_log", "hot_pages_with_lateness"),
    ("late_events_stream", "access_log", "late_events_stream"),
]


def test_live_ranking_keeps_one_row_per_item_and_range_of_windows(spark, work):
    """Each view lies in 12 windows, but the state does not hold 12 rows for it."""
    start = 1_748_822_400
    rows = [(i, 100 + i, i % 2, 1, "pv", start + i) for i in range(40)]
    spark.createDataFrame(rows, schemas.FEEDS["user_behavior"]).coalesce(1).write.parquet(f"{work}/user_behavior.parquet")
    result = live.hot_items_stream(spark, work, work=f"{work}/job").collect()
    ends = {int(r.window_end.timestamp()) for r in result}
    assert len(result) == 24 and len(ends) == 12 and {(r.rank, r.item_id, r.cnt) for r in result} == {(1, 0, 20), (2, 1, 20)}
    state = {name: spark.read.parquet(f"{work}/job/state/{name}").count() for name in os.listdir(f"{work}/job/state")}
    assert max(state.values()) == 2, state


def test_restart_resumes_without_loss_or_double_counting(spark, data_dir, tmp_path):
    src = os.path.join(data_dir, "sf0.001")
    feed_dir = str(tmp_path / "feed")
    os.makedirs(feed_dir)
    job_dir = str(tmp_path / "job")
    split_feed(src, feed_dir, "user_behavior", 4, upto=2)
    stream = live.stream_feed(spark, feed_dir, "user_behavior", "user_behavior-*.parquet")
    first = run_to_end(spark, stream, live.WindowCountJob(live._views, ["item_id"], "1 hour",
                                                          "5 minutes", rank_key="item_id"),
                       job_dir, finish=False)
    assert first == 2
    split_feed(src, feed_dir, "user_behavior", 4)
    stream = live.stream_feed(spark, feed_dir, "user_behavior", "user_behavior-*.parquet")
    run_to_end(spark, stream, live.WindowCountJob(live._views, ["item_id"], "1 hour", "5 minutes",
                                                  rank_key="item_id"), job_dir)
    result = read_output(spark, job_dir, "result").select("window_end", "rank", "item_id", "cnt")
    n_spark, n_sql, only_spark, only_sql = differs_from_sql(
        result, src, reference_sql("hot_items_stream"), str(tmp_path))
    assert not only_spark and not only_sql and n_spark == n_sql


@pytest.mark.parametrize("batch_id", [0, 15])  # the latter also writes a snapshot of the state
def test_replayed_batch_changes_nothing(spark, data_dir, tmp_path, batch_id):
    from shopstream.sources.feeds import read_feed
    from shopstream.streaming.runner import BatchContext
    src = os.path.join(data_dir, "sf0.001")
    batch = read_feed(spark, f"{src}/user_behavior.parquet", "user_behavior")
    job = live.WindowCountJob(live._views, [], "1 hour", None, count_col="pv")
    work = str(tmp_path / "job")
    for _ in range(2):
        job.on_batch(BatchContext(spark, work, batch_id), batch)
    job.finish(BatchContext(spark, work, batch_id + 1))
    result = read_output(spark, work, "result").select("window_end", "pv")
    n_spark, n_sql, only_spark, only_sql = differs_from_sql(
        result, src, reference_sql("page_views_stream"), str(tmp_path))
    assert not only_spark and not only_sql and n_spark == n_sql


def test_unmatched_alerts_only_for_rows_that_never_match_early(spark, chunked, work):
    src, dst = chunked
    job = f"{work}/job"
    final = live.payment_reconciliation_stream(spark, dst, work=job, pay_files="order_log-*.parquet",
                                               receipt_files="receipt_log-*.parquet")
    alerts = read_output(spark, job, "unmatched_alerts")
    assert alerts.count() > 0
    assert alerts.groupBy("side", "seq").count().where("count > 1").count() == 0
    lonely = {(("payment" if r.tag == "unmatched_payment" else "receipt"),
               r.pay_seq if r.tag == "unmatched_payment" else r.receipt_seq)
              for r in final.where("tag <> 'matched'").collect()}
    raised = {(r.side, r.seq) for r in alerts.collect()}
    # With these feeds late matches are rare; most alerts must stand in the final result.
    assert len(raised & lonely) >= 0.9 * len(raised)


RESTARTS = [
    ("login_log", lambda: live.LoginFailureJob(), "result",
     ["user_id", "first_seq", "first_fail_ts", "last_fail_ts", "n_fails"], "login_failures_stream"),
    ("order_log", lambda: live.OrderTimeoutJob(), None,
     ["order_id", "create_seq", "outcome", "create_ts", "deadline"], "order_timeouts_stream"),
    ("ad_clicks", lambda: live.CappedClicksJob(), "result", ["window_end", "province", "cnt"],
     "ad_clicks_capped_stream"),
    ("access_log", lambda: live.HotPagesJob(), "late", ["seq", "event_time", "url", "wm"],
     "late_events_stream"),
]


def test_alerts_stand_or_match_only_later(spark, chunked, work):
    """Every alert is raised once, and its row either stays unmatched to the end or finds
    its partner only in a later micro-batch than the one that raised it."""
    src, dst = chunked
    job = f"{work}/job"
    alerts = live.reconciliation_alerts_stream(spark, dst, work=job,
                                               pay_files="order_log-*.parquet",
                                               receipt_files="receipt_log-*.parquet")
    raised = {(r.side, r.seq): r.batch for r in alerts.collect()}
    assert raised and alerts.count() == len(raised)
    matched = read_output(spark, job, "matched")
    first_match = {}
    for r in matched.collect():
        for key in (("payment", r.pay_seq), ("receipt", r.receipt_seq)):
            first_match[key] = min(first_match.get(key, r.batch), r.batch)
    assert all(first_match.get(key, batch + 1) > batch for key, batch in raised.items())



def test_running_visitor_numbers_over_small_slices(spark, chunked, work):
    """Numbering new visitors in slices of 7 arrival numbers changes no number."""
    src, dst = chunked
    job = f"{work}/job"
    stream = live.stream_feed(spark, dst, "user_behavior", "user_behavior-*.parquet")
    run_to_end(spark, stream, live.RunningVisitorJob(seq_slice=7), job)
    result = read_output(spark, job, "result").select("window_end", "user_id", "first_seq",
                                                      "running_uv")
    n_spark, n_sql, only_spark, only_sql = differs_from_sql(
        result, src, reference_sql("running_unique_visitors_stream"), f"{work}/cmp")
    assert not only_spark and not only_sql and n_spark == n_sql


def test_table_of_part_files_is_read_whole(spark, data_dir, work):
    src = os.path.join(data_dir, "sf0.001")
    spark.read.parquet(f"{src}/user_behavior.parquet").repartition(3).write.parquet(f"{work}/t/user_behavior.parquet")
    result = live.page_views_stream(spark, f"{work}/t", work=f"{work}/job")
    n_spark, n_sql, only_spark, only_sql = differs_from_sql(result, src, reference_sql("page_views_stream"), work)
    assert not only_spark and not only_sql and n_spark == n_sql


def test_older_arrivals_in_a_later_batch_stop_the_job(spark, work):
    from shopstream.streaming.runner import BatchContext
    BatchContext(spark, work, 0).check_arrival(spark.range(5, 9).toDF("seq"))
    with pytest.raises(ValueError, match="in order of"):
        BatchContext(spark, work, 1).check_arrival(spark.range(3, 5).toDF("seq"))

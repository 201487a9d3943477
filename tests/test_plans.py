"""Plan checks: batch queries stay in the JVM, never form Cartesian products, and push
their filters and column selection to the Parquet scan."""

import os

import pytest

from shopstream.operators import ranking
from shopstream.plans import ads, lateness, logins, orders, payments, rankings, traffic

BATCH = [
    rankings.hot_items, rankings.hot_pages, rankings.top_n_changelog, traffic.item_view_counts,
    traffic.channel_behavior_counts, traffic.running_unique_visitors, traffic.page_views_salted,
    traffic.unique_visitors_bitmap, ads.cap_ad_clicks, ads.ad_clicks_by_province,
    logins.consecutive_login_failures, logins.consecutive_login_failures_by_status,
    orders.paid_orders, orders.order_timeouts_as_of, payments.reconcile_matched,
    payments.reconcile_one_to_one, payments.settled_orders, lateness.late_events,
    lateness.out_of_order_events, rankings.hot_categories, traffic.channel_install_rate_hourly,
    payments.payment_receipt_latency,
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", BATCH, ids=[q.__name__ for q in BATCH])
def test_no_python_and_no_cartesian(spark, data_dir, query):
    text = plan_text(query(spark, os.path.join(data_dir, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{query.__name__} uses {bad}"


def test_views_filter_and_columns_reach_the_scan(spark, data_dir):
    # The scan's metadata is cut to 100 characters by default; show it whole.
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        text = plan_text(traffic.page_views(spark, os.path.join(data_dir, "sf0.001")))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "IsNotNull(user_id)" in text and "IsNotNull(ts)" in text
    assert "EqualTo(behavior,pv)" in text
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint,category_id:int,behavior:string,ts:bigint>" in text


def test_log_lines_are_split_and_parsed_once(spark, data_dir):
    """Filters read the parsed fields; none repeats the split or the time parse."""
    text = plan_text(rankings.hot_pages(spark, os.path.join(data_dir, "sf0.001")))
    filters = [line for line in text.splitlines() if "Filter" in line]
    assert filters
    for line in filters:
        assert "split(" not in line and "gettimestamp(" not in line, line


def test_views_are_counted_before_they_are_turned_into_changes(spark, data_dir):
    """A task that reads the feed holds one entry per item and range of windows, not one for each end of it."""
    text = plan_text(rankings.hot_items(spark, os.path.join(data_dir, "sf0.001")))
    assert "Exchange" in text.rsplit("Generate inline", 1)[1]


def test_rankings_limit_before_the_shuffle(spark, data_dir):
    text = plan_text(rankings.hot_items(spark, os.path.join(data_dir, "sf0.001")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_capping_limits_before_the_shuffle(spark, data_dir):
    text = plan_text(ads.cap_ad_clicks(spark, os.path.join(data_dir, "sf0.001")))
    assert "WindowGroupLimit" in text


def test_sql_ranking_copies_only_views_of_items_that_can_rank(spark):
    """Items seen every 2 minutes fill the ranking, so items seen once are not copied into windows."""
    rows = [(minute * 60, item) for minute in range(0, 600, 2) for item in range(6)] + [(i * 30, 100 + i) for i in range(1200)]
    views = spark.createDataFrame(rows, "ts long, item_id long").selectExpr("timestamp_seconds(ts) AS event_time", "item_id", "'pv' AS behavior")
    views.createOrReplaceTempView("often_and_once")
    kept = spark.sql(f"WITH {ranking.contenders_sql('often_and_once', 5, '1 hour', '5 minutes')} SELECT item_id, event_time FROM contenders")
    inside = kept.filter("event_time BETWEEN timestamp_seconds(7200) AND timestamp_seconds(28800)")
    assert {row.item_id for row in inside.collect()} == set(range(6))
    assert sorted(ranking.hot_items_sql(spark, "often_and_once").collect()) == sorted(ranking.hot_items(views).collect())


def test_sql_changelog_replays_to_the_ranking_of_late_views(spark):
    """Arrival numbers are shuffled, so every window is touched in several ranges of them."""
    rows = [(i * 7919 % 3001, i * 5, i * i % 37 % (i % 11 + 2)) for i in range(3001)]
    views = spark.createDataFrame(rows, "seq long, ts long, item_id long").selectExpr(
        "seq", "timestamp_seconds(ts) AS event_time", "item_id", "'pv' AS behavior")
    views.createOrReplaceTempView("late_views")
    changes = ranking.ranking_changelog_by_arrival(spark, "late_views")
    replayed = ranking.replay_changelog(changes, "item_id").select("window_end", "rank", "item_id", "cnt")
    assert sorted(replayed.collect()) == sorted(ranking.hot_items(views).collect())

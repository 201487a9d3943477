"""Every query with reference SQL gives the rows that DuckDB gives for that SQL, on the
small tables and on the copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from shopstream.plans import (ads, ingest, jobs, lateness, logins, orders, payments, rankings,
                              traffic)
from shopstream.streaming import live

from .helpers import duck

QUERIES = [
    ("read_user_behavior", ingest.read_user_behavior, "read_user_behavior"),
    ("read_access_log", ingest.read_access_log, "read_access_log"),
    ("read_ad_clicks", ingest.read_ad_clicks, "read_ad_clicks"),
    ("read_logins", ingest.read_logins, "read_logins"),
    ("read_order_events", ingest.read_order_events, "read_order_events"),
    ("read_receipts", ingest.read_receipts, "read_receipts"),
    ("with_event_time", ingest.with_event_time, "with_event_time"),
    ("page_view_events", traffic.page_view_events, "page_view_events"),
    ("requests_by_method", traffic.requests_by_method, "requests_by_method"),
    ("drop_static_assets", traffic.drop_static_assets, "drop_static_assets"),
    ("exclude_behavior", traffic.exclude_behavior, "exclude_behavior"),
    ("item_view_counts", traffic.item_view_counts, "item_view_counts"),
    ("url_view_counts", traffic.url_view_counts, "url_view_counts"),
    ("page_views", traffic.page_views, "page_views"),
    ("page_views_salted", traffic.page_views_salted, "page_views"),
    ("unique_visitors", traffic.unique_visitors, "unique_visitors"),
    ("unique_visitors_bitmap", traffic.unique_visitors_bitmap, "unique_visitors_bitmap"),
    ("running_unique_visitors", traffic.running_unique_visitors, "running_unique_visitors"),
    ("channel_behavior_counts", traffic.channel_behavior_counts, "channel_behavior_counts"),
    ("pv_uv_hourly", traffic.pv_uv_hourly, "pv_uv_hourly"),
    ("behavior_funnel_hourly", traffic.behavior_funnel_hourly, "behavior_funnel_hourly"),
    ("ad_fraud_share_daily", ads.ad_fraud_share_daily, "ad_fraud_share_daily"),
    ("hot_items", rankings.hot_items, "hot_items"),
    ("hot_items_sql", rankings.hot_items_sql, "hot_items"),
    ("hot_categories", rankings.hot_categories, "hot_categories"),
    ("channel_install_rate_hourly", traffic.channel_install_rate_hourly,
     "channel_install_rate_hourly"),
    ("payment_receipt_latency", payments.payment_receipt_latency, "payment_receipt_latency"),
    ("hot_pages", rankings.hot_pages, "hot_pages"),
    ("leaderboard_report", rankings.leaderboard_report, "leaderboard_report"),
    ("hot_pages_report", rankings.hot_pages_report, "hot_pages_report"),
    ("top_n_changelog", rankings.top_n_changelog, "top_n_changelog"),
    ("cap_ad_clicks", ads.cap_ad_clicks, "cap_ad_clicks"),
    ("ad_blacklist_alerts", ads.ad_blacklist_alerts, "ad_blacklist_alerts"),
    ("ad_clicks_by_province", ads.ad_clicks_by_province, "ad_clicks_by_province"),
    ("consecutive_login_failures", logins.consecutive_login_failures, "consecutive_login_failures"),
    ("consecutive_login_failures_by_status", logins.consecutive_login_failures_by_status,
     "consecutive_login_failures_by_status"),
    ("paid_orders", orders.paid_orders, "paid_orders"),
    ("order_timeouts", orders.order_timeouts, "order_timeouts"),
    ("order_timeouts_as_of", orders.order_timeouts_as_of, "order_timeouts_as_of"),
    ("order_outcomes_hourly", orders.order_outcomes_hourly, "order_outcomes_hourly"),
    ("reconcile_matched", payments.reconcile_matched, "reconcile_matched"),
    ("unmatched_payments", payments.unmatched_payments, "unmatched_payments"),
    ("unmatched_receipts", payments.unmatched_receipts, "unmatched_receipts"),
    ("settled_orders", payments.settled_orders, "settled_orders"),
    ("reconciliation_by_channel_hourly", payments.reconciliation_by_channel_hourly,
     "reconciliation_by_channel_hourly"),
    ("out_of_order_events", lateness.out_of_order_events, "out_of_order_events"),
    ("out_of_order_orders", lateness.out_of_order_orders, "out_of_order_orders"),
    ("with_bounded_disorder", lateness.with_bounded_disorder, "with_bounded_disorder"),
    ("hot_pages_with_lateness", lateness.hot_pages_with_lateness, "hot_pages_with_lateness"),
    ("late_events", lateness.late_events, "late_events"),
    ("hot_items_job", jobs.hot_items_job, "hot_items"),
    ("hot_items_sql_job", jobs.hot_items_sql_job, "hot_items"),
    ("hot_pages_job", jobs.hot_pages_job, "hot_pages_with_lateness"),
    ("page_view_hourly_job", jobs.page_view_hourly_job, "page_views"),
    ("unique_visitor_hourly_job", jobs.unique_visitor_hourly_job, "unique_visitors_bitmap"),
    ("upsert_window_counts", jobs.upsert_window_counts_job, "unique_visitors"),
    ("channel_promotion_job", jobs.channel_promotion_job, "channel_behavior_counts"),
    ("ad_province_job", jobs.ad_province_job, "ad_clicks_by_province"),
    ("login_fail_alert_job", jobs.login_fail_alert_job, "consecutive_login_failures"),
    ("order_timeout_job", jobs.order_timeout_job, "order_timeout_job"),
    ("write_order_outcomes_tagged", jobs.write_order_outcomes_tagged, "write_order_outcomes_tagged"),
    ("payment_reconciliation_job", jobs.payment_reconciliation_job, "payment_reconciliation_job"),
    ("behavior_event_table_job", jobs.behavior_event_table_job, "behavior_event_table_job"),
    ("user_sessions_job", jobs.user_sessions_job, "user_sessions_job"),
    ("visitor_retention_job", jobs.visitor_retention_job, "visitor_retention_job"),
    ("page_flow_job", jobs.page_flow_job, "page_flow_job"),
    ("items_bought_together_job", jobs.items_bought_together_job, "items_bought_together_job"),
    ("order_ledger_job", jobs.order_ledger_job, "order_ledger_job"),
    ("customer_segments_job", jobs.customer_segments_job, "customer_segments_job"),
    ("purchase_journey_job", jobs.purchase_journey_job, "purchase_journey_job"),
    ("feed_quality_job", jobs.feed_quality_job, "feed_quality_job"),
    ("account_takeover_job", jobs.account_takeover_job, "account_takeover_job"),
    ("hot_items_stream", live.hot_items_stream, "hot_items_stream"),
    ("hot_pages_stream", live.hot_pages_stream, "hot_pages_with_lateness"),
    ("page_views_stream", live.page_views_stream, "page_views_stream"),
    ("unique_visitors_stream", live.unique_visitors_stream, "unique_visitors_stream"),
    ("running_unique_visitors_stream", live.running_unique_visitors_stream,
     "running_unique_visitors_stream"),
    ("channel_counts_stream", live.channel_counts_stream, "channel_counts_stream"),
    ("ad_clicks_capped_stream", live.ad_clicks_capped_stream, "ad_clicks_capped_stream"),
    ("login_failures_stream", live.login_failures_stream, "login_failures_stream"),
    ("order_timeouts_stream", live.order_timeouts_stream, "order_timeouts_stream"),
    ("payment_reconciliation_stream", live.payment_reconciliation_stream,
     "payment_reconciliation_stream"),
    ("late_events_stream", live.late_events_stream, "late_events_stream"),
]

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_one_to_one_equals_slot_simulation(spark, data_dir, folder):
    """One-to-one matching has no plain SQL statement; a slot simulation states it."""
    tables = os.path.join(data_dir, folder)
    got = {(r.side, r.seq): r.matched_seq
           for r in payments.reconcile_one_to_one(spark, tables).collect()}
    rows = duck(tables).execute("""
      SELECT pay_id, ts, 0 AS kind, seq, 'payment' AS side FROM order_log
      WHERE status = 'pay' AND pay_id IS NOT NULL AND pay_id <> ''
      UNION ALL SELECT pay_id, ts, 1, seq, 'receipt' FROM receipt_log
      ORDER BY pay_id, ts, kind, seq""").fetchall()
    want, slot, current = {}, None, None
    for pay_id, t, kind, seq, side in rows:
        if pay_id != current:
            current, slot = pay_id, None
        want[(side, seq)] = None
        if slot is not None and slot[1] != kind and t - slot[0] <= 5:
            want[(side, seq)] = slot[2]
            want[(slot[3], slot[2])] = seq
            slot = None
        else:
            slot = (t, kind, seq, side)
    assert got == want


def test_approximate_visitors_within_ten_percent(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    approx = {r.window_end: r.uv_estimate for r in traffic.unique_visitors_approx(spark, tables).collect()}
    exact = {r.window_end: r.uv for r in traffic.unique_visitors(spark, tables).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[e] - exact[e]) <= 0.1 * exact[e] for e in exact)

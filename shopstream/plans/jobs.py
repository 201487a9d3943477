"""End-to-end jobs: read a feed, quarantine bad records, compute, and write every
output (main, side outputs, printable reports) as tables in a new folder under the
shared work folder. Each job returns its main output, read back from the written table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import bitmap_offset
from ..functions.time import local_day, with_event_time
from ..operators import (arrival, baskets, campaigns, customers, feed_quality, filters, fraud, lateness, ledger, orders, page_flow,
                         ranking, recommendations, reconcile, sessions, traffic)
from ..session import fresh_dir
from ..sources.access_log import with_line_time
from ..sources.sinks import read_tagged, read_window_counts, upsert_window_counts, write_tagged
from . import feeds


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _write_report(reports: DataFrame, path: str) -> None:
    """Printable blocks as plain text files, one block per window, in window order."""
    reports.orderBy("window_end").select("report").write.mode("overwrite").text(path)


def hot_items_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trending items: quarantine, arrival-order warnings, top-5 table and report."""
    out = out_dir or fresh_dir(spark, "hot_items_job")
    feed = feeds.behavior(spark, tables_dir)
    _write(feed.quarantine, f"{out}/quarantine")
    _write(arrival.out_of_order(feed.valid).select("seq", "event_time", "prev_max_ts", "behind_s"),
           f"{out}/out_of_order")
    _write(ranking.hot_items(filters.page_view_events(feed.valid)), f"{out}/ranking")
    ranked = spark.read.parquet(f"{out}/ranking")
    _write_report(ranking.leaderboard_report(ranked, "item_id"), f"{out}/report")
    return ranked.select("window_end", "rank", "item_id", "cnt")


def hot_items_sql_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trending items in SQL, delivered as a changelog; returns the ranking it replays to.

    The changelog is written as the ranking evolves over the days of arrival: after each
    day's rows, the windows whose ranking changed get retractions of their old entries
    and additions of their new ones."""
    out = out_dir or fresh_dir(spark, "hot_items_sql_job")
    feed = feeds.behavior(spark, tables_dir)
    view = f"item_views_{abs(hash(out)) % 10**8}"
    feed.valid.createOrReplaceTempView(view)
    _write(feed.quarantine, f"{out}/quarantine")
    changes = ranking.ranking_changelog_by_arrival(spark, view)
    _write(changes, f"{out}/changelog")
    replayed = ranking.replay_changelog(spark.read.parquet(f"{out}/changelog"), "item_id")
    return replayed.select("window_end", "rank", "item_id", "cnt")


def hot_pages_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trending pages with late lines: quarantine, late side output, ranking, report."""
    out = out_dir or fresh_dir(spark, "hot_pages_job")
    parsed = feeds.access(spark, tables_dir)
    _write(parsed.quarantine, f"{out}/quarantine")
    hits = _written(filters.page_requests(parsed.valid), f"{out}/requests")
    _write(lateness.late_events(hits), f"{out}/late")
    _write(lateness.hot_pages_with_lateness(hits), f"{out}/ranking")
    ranked = spark.read.parquet(f"{out}/ranking")
    _write_report(ranking.leaderboard_report(ranked, "url"), f"{out}/report")
    return ranked.select("window_end", "rank", "url", "cnt")


def page_view_hourly_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly PV by salted partial counts: quarantine and the PV table."""
    out = out_dir or fresh_dir(spark, "page_view_hourly_job")
    feed = feeds.behavior(spark, tables_dir)
    _write(feed.quarantine, f"{out}/quarantine")
    _write(traffic.page_views_salted(filters.page_view_events(feed.valid), salts=10), f"{out}/pv")
    return spark.read.parquet(f"{out}/pv").select("window_end", "pv")


def unique_visitor_hourly_job(spark: SparkSession, tables_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Hourly UV from a one-hash bitmap: an update each time a new offset appears in a
    window, upserted into a table that keeps the latest UV per window."""
    out = out_dir or fresh_dir(spark, "unique_visitor_hourly_job")
    feed = feeds.behavior(spark, tables_dir)
    _write(feed.quarantine, f"{out}/quarantine")
    views = filters.page_view_events(feed.valid).withColumn("offset", bitmap_offset("user_id"))
    updates = traffic.running_distinct(views, "offset").select(
        "window_end", F.col("running_uv").alias("uv"))
    upsert_window_counts(spark, updates, f"{out}/uv", staging_root=f"{out}/staging")
    return read_window_counts(spark, f"{out}/uv")


def upsert_window_counts_job(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Exact hourly UV kept current in a table: partial counts of each hour (one per
    new visitor) are upserted, the latest per window winning; applied twice to show
    that replaying the updates changes nothing."""
    out = out_dir or fresh_dir(spark, "upsert_window_counts")
    views = feeds.views(spark, tables_dir)
    updates = traffic.running_distinct(views, "user_id").select(
        "window_end", F.col("running_uv").alias("uv"))
    _write(updates, f"{out}/updates")
    staged = spark.read.parquet(f"{out}/updates")
    for _ in range(2):
        upsert_window_counts(spark, staged, f"{out}/uv", staging_root=f"{out}/staging")
    return read_window_counts(spark, f"{out}/uv")


def channel_promotion_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Marketing channel counts in 1 h windows sliding 3 s, written as a table."""
    out = out_dir or fresh_dir(spark, "channel_promotion_job")
    events = filters.exclude_behavior(feeds.channel_events(spark, tables_dir).valid)
    _write(traffic.channel_behavior_counts(events), f"{out}/counts")
    return spark.read.parquet(f"{out}/counts").select("window_end", "channel", "behavior", "cnt")


def ad_province_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ad clicks per province without fraud: quarantine, alert side output, counts."""
    out = out_dir or fresh_dir(spark, "ad_province_job")
    feed = feeds.clicks(spark, tables_dir)
    _write(feed.quarantine, f"{out}/quarantine")
    _write(fraud.ad_blacklist_alerts(feed.valid), f"{out}/alerts")
    _write(fraud.ad_clicks_by_province(feed.valid), f"{out}/counts")
    return spark.read.parquet(f"{out}/counts").select("window_end", "province", "cnt")


def login_fail_alert_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repeated-login-failure alerts, written as a table."""
    out = out_dir or fresh_dir(spark, "login_fail_alert_job")
    _write(fraud.consecutive_login_failures(feeds.all_logins(spark, tables_dir)), f"{out}/alerts")
    return spark.read.parquet(f"{out}/alerts").select(
        "user_id", "first_seq", "first_fail_ts", "last_fail_ts", "n_fails")


ORDER_OUTCOME_COLUMNS = ["order_id", "create_seq", "outcome", "create_ts", "deadline", "pay_ts",
                         "pay_id"]


def order_timeout_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Paid orders and timeouts, delivered under the labels 'pay' and 'timeout'."""
    out = out_dir or fresh_dir(spark, "order_timeout_job")
    outcomes = orders.order_outcomes(feeds.order_events(spark, tables_dir).valid)
    write_tagged(outcomes.select(*ORDER_OUTCOME_COLUMNS), "outcome", f"{out}/outcomes")
    return read_tagged(spark, f"{out}/outcomes", ORDER_OUTCOME_COLUMNS)


TAGGED_OUTCOME_COLUMNS = ["tag", "order_id", "create_seq", "create_ts", "pay_ts"]


def write_order_outcomes_tagged(spark: SparkSession, tables_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Paid and timed-out orders written to one folder split by tag; written twice to
    show that a rerun replaces rather than adds."""
    out = out_dir or fresh_dir(spark, "write_order_outcomes_tagged")
    outcomes = orders.order_outcomes(feeds.order_events(spark, tables_dir).valid)
    tagged = outcomes.select(F.col("outcome").alias("tag"), "order_id", "create_seq",
                             "create_ts", "pay_ts")
    for _ in range(2):
        write_tagged(tagged, "tag", f"{out}/outcomes")
    return read_tagged(spark, f"{out}/outcomes", TAGGED_OUTCOME_COLUMNS)


RECONCILIATION_COLUMNS = ["tag", "pay_id", "pay_seq", "receipt_seq", "order_id", "pay_ts",
                          "receipt_ts", "pay_channel"]


def payment_reconciliation_job(spark: SparkSession, tables_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Matches, unmatched payments and unmatched receipts under separate labels."""
    out = out_dir or fresh_dir(spark, "payment_reconciliation_job")
    pays = reconcile.payments(feeds.order_events(spark, tables_dir).valid)
    recs = reconcile.receipt_rows(feeds.receipts(spark, tables_dir).valid)
    write_tagged(reconcile.reconciliation(pays, recs), "tag", f"{out}/reconciliation")
    return read_tagged(spark, f"{out}/reconciliation", RECONCILIATION_COLUMNS)


def _written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as the table at ``path``, whose rows it replaces, and read back."""
    _write(df, path)
    return df.sparkSession.read.parquet(path)


def behavior_event_table_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The clean behaviour table: valid events, each once with its number of deliveries."""
    out = out_dir or fresh_dir(spark, "behavior_event_table_job")
    feed = feeds.behavior(spark, tables_dir)
    _write(feed.quarantine, f"{out}/quarantine")
    return _written(ledger.merged_deliveries(feed.valid), f"{out}/events")


def user_sessions_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Shop visits, cut at 30 minutes without an action."""
    out = out_dir or fresh_dir(spark, "user_sessions_job")
    return _written(sessions.user_sessions(feeds.behavior(spark, tables_dir).valid), f"{out}/sessions")


def visitor_retention_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """How many of each day's new visitors view items again on later days."""
    out = out_dir or fresh_dir(spark, "visitor_retention_job")
    return _written(sessions.visitor_retention(feeds.views(spark, tables_dir), local_day("event_time")), f"{out}/retention")


def page_flow_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 5 pages most often requested right after each page."""
    out = out_dir or fresh_dir(spark, "page_flow_job")
    moves = _written(page_flow.page_moves(feeds.page_hits(spark, tables_dir)), f"{out}/moves")
    return _written(page_flow.top_next_pages(moves), f"{out}/next_pages")


def _purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.page_view_events(feeds.behavior(spark, tables_dir).valid, behavior="buy")


def items_bought_together_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """For each item, the 5 others that most of its buyers bought within an hour of it."""
    out = out_dir or fresh_dir(spark, "items_bought_together_job")
    pairs = _written(baskets.buyers_of_pairs(_purchases(spark, tables_dir)), f"{out}/pairs")
    return _written(baskets.top_partners(pairs), f"{out}/partners")


def login_attack_campaigns_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accounts whose failed logins share addresses, grouped into campaigns."""
    out = out_dir or fresh_dir(spark, "login_attack_campaigns_job")
    return _written(campaigns.attack_campaigns(feeds.raw(spark, tables_dir, "login_log")), f"{out}/campaigns")


def account_takeover_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Successful logins straight after a burst of failures."""
    out = out_dir or fresh_dir(spark, "account_takeover_job")
    logins = with_event_time(feeds.raw(spark, tables_dir, "login_log"), "ts")
    return _written(campaigns.account_takeovers(logins), f"{out}/alerts")


def order_ledger_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One current row per order: status, payments, and how many of them are confirmed."""
    out = out_dir or fresh_dir(spark, "order_ledger_job")
    return _written(ledger.order_ledger(feeds.order_events(spark, tables_dir).valid, feeds.receipts(spark, tables_dir).valid),
                    f"{out}/orders")


def customer_segments_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Buyers scored by how recently and how often they bought."""
    out = out_dir or fresh_dir(spark, "customer_segments_job")
    return _written(customers.customer_segments(_purchases(spark, tables_dir)), f"{out}/segments")


def purchase_journey_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """What buyers did with an item before each purchase of it."""
    out = out_dir or fresh_dir(spark, "purchase_journey_job")
    return _written(customers.purchase_journeys(feeds.behavior(spark, tables_dir).valid), f"{out}/journeys")


def item_recommendations_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """For each user, the 10 items new to them that suit them best."""
    out = out_dir or fresh_dir(spark, "item_recommendations_job")
    return _written(recommendations.recommend_items(feeds.behavior(spark, tables_dir).valid), f"{out}/recommendations")


#: Columns besides the time without which a row of a feed is of no use.
NEEDED = {"user_behavior": ["user_id", "category_id"], "access_log": [], "ad_clicks": ["user_id", "ad_id"], "login_log": ["status"],
          "order_log": [], "receipt_log": [], "channel_events": []}


def feed_quality_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per feed and local day: unusable rows, repeated deliveries and rows behind newer ones."""
    out = out_dir or fresh_dir(spark, "feed_quality_job")
    reports = []
    for name, needed in NEEDED.items():
        rows = feeds.raw(spark, tables_dir, name)
        if name == "access_log":
            rows = with_line_time(rows)
        else:
            rows = with_event_time(rows, "ts_ms", "ms") if name == "channel_events" else with_event_time(rows, "ts")
        reports.append(feed_quality.daily_quality(rows, needed, local_day("event_time")).select(F.lit(name).alias("feed"), "*"))
    return _written(reduce(DataFrame.unionByName, reports), f"{out}/quality")

"""Laws that tie queries together, checked on the small tables and the odd copy."""

import os

import pytest
from pyspark.sql import functions as F

from shopstream.plans import feeds, orders, payments, traffic
from shopstream.operators import reconcile

FOLDERS = ["sf0.001", "odd"]


def as_map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_visitor_counts_agree(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    exact = as_map(traffic.unique_visitors(spark, tables), "window_end", "uv")
    bitmap = as_map(traffic.unique_visitors_bitmap(spark, tables), "window_end", "uv")
    running = as_map(traffic.running_unique_visitors(spark, tables).groupBy("window_end")
                     .agg(F.max("running_uv").alias("uv")), "window_end", "uv")
    pv = as_map(traffic.page_views(spark, tables), "window_end", "pv")
    salted = as_map(traffic.page_views_salted(spark, tables), "window_end", "pv")
    assert exact.keys() == bitmap.keys() == running.keys() == pv.keys()
    assert all(bitmap[e] <= exact[e] <= pv[e] for e in exact)
    assert running == exact
    assert salted == pv


@pytest.mark.parametrize("folder", FOLDERS)
def test_paid_plus_timed_out_are_all_creates(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    paid = {r.create_seq for r in orders.paid_orders(spark, tables).collect()}
    late = {r.create_seq for r in orders.order_timeouts(spark, tables).collect()}
    creates = {r.seq for r in feeds.order_events(spark, tables).valid
               .where(F.col("status") == "create").collect()}
    assert not (paid & late) and paid | late == creates


@pytest.mark.parametrize("folder", FOLDERS)
def test_matched_plus_unmatched_are_all_rows(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    pays = reconcile.payments(feeds.order_events(spark, tables).valid)
    recs = reconcile.receipt_rows(feeds.receipts(spark, tables).valid)
    pairs = payments.reconcile_matched(spark, tables)
    lonely_p = {r.pay_seq for r in payments.unmatched_payments(spark, tables).collect()}
    lonely_r = {r.receipt_seq for r in payments.unmatched_receipts(spark, tables).collect()}
    matched_p = {r.pay_seq for r in pairs.collect()}
    matched_r = {r.receipt_seq for r in pairs.collect()}
    assert matched_p | lonely_p == {r.pay_seq for r in pays.collect()}
    assert matched_r | lonely_r == {r.receipt_seq for r in recs.collect()}
    assert not (matched_p & lonely_p) and not (matched_r & lonely_r)

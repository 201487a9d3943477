"""Readers and sinks: CSV files, labelled outputs and the upsert table round-trip."""

import datetime as dt

from pyspark.sql import functions as F

from shopstream.sources.feeds import clean_order_events, read_csv_feed
from shopstream.sources.sinks import (read_tagged, read_window_counts, upsert_window_counts,
                                      write_tagged)

from .helpers import ts


def test_headerless_csv_with_crlf(spark, tmp_path):
    path = tmp_path / "orders.csv"
    path.write_bytes(b"34729,create,,1558430842\r\n34729,pay,sd76f87d6,1558430844\r\n"
                     b"34730,create,,notatime\r\n34731,pay,3hu3k2432,1558430900")
    feed = clean_order_events(read_csv_feed(spark, str(path), "order_log"))
    rows = sorted((r.order_id, r.status, r.pay_id, r.event_time) for r in feed.valid.collect())
    assert rows == [("34729", "create", None, ts(1558430842)),
                    ("34729", "pay", "sd76f87d6", ts(1558430844)),
                    ("34731", "pay", "3hu3k2432", ts(1558430900))]
    assert [r.reason for r in feed.quarantine.collect()] == ["null ts"]
    seqs = [r.seq for r in read_csv_feed(spark, str(path), "order_log").collect()]
    assert seqs == sorted(seqs) and len(set(seqs)) == 4


def test_tagged_output_rerun_replaces(spark, tmp_path):
    df = spark.createDataFrame([("pay", 1), ("timeout", 2), ("pay", 3)], "tag string, n long")
    target = str(tmp_path / "out")
    write_tagged(df, "tag", target)
    write_tagged(df, "tag", target)
    back = sorted(tuple(r) for r in read_tagged(spark, target, ["tag", "n"]).collect())
    assert back == [("pay", 1), ("pay", 3), ("timeout", 2)]
    only_pay = spark.read.parquet(f"{target}/tag=pay").count()
    assert only_pay == 2


def test_upsert_keeps_latest_and_is_idempotent(spark, tmp_path):
    target = str(tmp_path / "uv")
    e1, e2 = dt.datetime(2025, 6, 2, 1), dt.datetime(2025, 6, 2, 2)
    first = spark.createDataFrame([(e1, 1), (e1, 2), (e2, 5)], "window_end timestamp, uv long")
    upsert_window_counts(spark, first, target)
    later = spark.createDataFrame([(e1, 3)], "window_end timestamp, uv long")
    for _ in range(2):
        upsert_window_counts(spark, later, target)
    upsert_window_counts(spark, first, target)
    got = sorted(tuple(r) for r in read_window_counts(spark, target).collect())
    assert got == [(e1, 3), (e2, 5)]


def test_rerun_without_a_label_drops_its_rows(spark, work):
    from shopstream.sources.sinks import read_tagged, write_tagged
    rows = spark.createDataFrame([(1, "pay"), (2, "timeout")], "order_id long, tag string")
    write_tagged(rows, "tag", f"{work}/tagged")
    write_tagged(rows.where("tag = 'pay'"), "tag", f"{work}/tagged")
    assert [tuple(r) for r in read_tagged(spark, f"{work}/tagged", ["order_id", "tag"]).collect()] == [(1, "pay")]

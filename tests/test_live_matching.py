"""Live one-to-one matching gives the batch result, whatever the order and the number of deliveries."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shopstream.plans import payments
from shopstream.streaming import matching

from .test_streaming import split_feed

FILES = {"pay_files": "order_log-*.parquet", "receipt_files": "receipt_log-*.parquet"}


def as_rows(df):
    return sorted((r.side, r.seq, r.pay_id, r.ts, r.matched_seq) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_one_delivery_equals_batch(spark, data_dir, work, folder):
    tables = os.path.join(data_dir, folder)
    assert as_rows(matching.reconcile_one_to_one_stream(spark, tables, work)) == as_rows(payments.reconcile_one_to_one(spark, tables))


@pytest.fixture()
def crowded(tmp_path):
    """Made-up feeds: few pay ids, seconds apart, so that chains of matches cross time slices; delivered in random order."""
    rng, folder = random.Random(4), str(tmp_path / "feeds")
    os.makedirs(folder)
    start, feeds = 1_748_822_400, {}
    for name, kind in (("order_log", "pay"), ("receipt_log", "card")):
        times = [start + rng.choice([590, 595, 598, 600, 601, 1195, 1199, 1200, 1203]) + rng.randint(0, 6) for _ in range(160)]
        rows = [(i, str(i), kind, rng.choice("ppq"), t) for i, t in enumerate(times)]
        names = ["seq", "order_id", "status", "pay_id", "ts"] if kind == "pay" else ["seq", "x", "pay_channel", "pay_id", "ts"]
        feeds[name] = pa.table([pa.array(c) for c in zip(*rows)], names=names)
        if kind != "pay":
            feeds[name] = feeds[name].drop_columns(["x"])
        pq.write_table(feeds[name], f"{folder}/{name}.parquet")
    return folder, feeds


def deliver(folder, feeds, parts):
    for name, table in feeds.items():
        for i in parts:
            path = f"{folder}/{name}-{i}.parquet"
            pq.write_table(table.slice(i * 40, 40), path)
            os.utime(path, (1_000_000 + i, 1_000_000 + i))


def test_late_rows_correct_matches_and_a_restart_loses_nothing(spark, crowded, work):
    folder, feeds = crowded
    expected = as_rows(payments.reconcile_one_to_one(spark, folder))
    deliver(folder, feeds, [0, 1])
    first = as_rows(matching.reconcile_one_to_one_stream(spark, folder, work, **FILES))
    deliver(folder, feeds, [2, 3])
    assert as_rows(matching.reconcile_one_to_one_stream(spark, folder, work, **FILES)) == expected
    final = {row[:2]: row[4] for row in expected}
    assert any(row[4] is not None and final[row[:2]] != row[4] for row in first)


def test_waiting_rows_are_reported_once_event_time_has_passed_them(spark, data_dir, tmp_path, work):
    folder = str(tmp_path / "feeds")
    os.makedirs(folder)
    for name in ("order_log", "receipt_log"):
        split_feed(os.path.join(data_dir, "sf0.001"), folder, name, 4)
    final = {(r.side, r.seq): r.matched_seq for r in matching.reconcile_one_to_one_stream(spark, folder, work, **FILES).collect()}
    told = {(r.side, r.seq) for r in spark.read.parquet(f"{work}/changes").filter("matched_seq is null").collect()}
    newest = spark.read.parquet(f"{folder}/order_log-*.parquet").selectExpr("max(ts)").first()[0]
    unmatched = {key for key, partner in final.items() if partner is None}
    late = {("payment", r.seq) for r in spark.read.parquet(f"{folder}/order_log-*.parquet").filter(f"ts > {newest} - 60").collect()}
    late |= {("receipt", r.seq) for r in spark.read.parquet(f"{folder}/receipt_log-*.parquet").filter(f"ts > {newest} - 60").collect()}
    assert unmatched - late <= told

"""The live dashboard over tables, and over text and CSV files that arrive while it runs."""

import os
import time

import pyarrow.parquet as pq
import pytest

from shopstream.plans import reference_sql
from shopstream.streaming import dashboard as live

from .helpers import FEEDS, differs_from_sql

SQL = "live_shop_dashboard_job"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dashboard_matches_sql(spark, data_dir, work, folder):
    tables = os.path.join(data_dir, folder)
    n_spark, n_sql, only_spark, only_sql = differs_from_sql(
        live.live_shop_dashboard_job(spark, tables, f"{work}/job"), tables, reference_sql(SQL), work)
    assert n_sql and not only_spark and not only_sql and n_spark == n_sql, (only_spark, only_sql)


def deliver(tables, folder, part, parts=3):
    """Add every ``parts``-th row of each feed as one more file, so that each file holds rows of all hours."""
    for name in FEEDS:
        os.makedirs(f"{folder}/{name}", exist_ok=True)
        rows = pq.read_table(f"{tables}/{name}.parquet").sort_by("seq").drop_columns(["seq"]).to_pylist()[part::parts]
        if name == "access_log":
            text = "".join(f"{row['line']}\n" for row in rows)
        else:
            text = "".join(",".join("" if v is None else f'"{v}"' if isinstance(v, str) else str(v) for v in row.values()) + "\n" for row in rows)
        with open(f"{folder}/.{name}.tmp", "w", encoding="utf-8", newline="") as file:
            file.write(text)
        os.replace(f"{folder}/.{name}.tmp", f"{folder}/{name}/{part}.txt")


def wait_for(queries, condition, seconds=90):
    end = time.time() + seconds
    while not condition():
        assert time.time() < end and all(query.isActive for query in queries), [query.exception() for query in queries]
        time.sleep(0.5)


def total(spark, work):
    try:
        return sum(sum(row[1:]) for row in live.dashboard(spark, work).collect())
    except Exception:  # the table is being rewritten
        return -1


def test_files_that_arrive_while_it_runs_and_after_a_stop(spark, data_dir, tmp_path, work):
    tables, folder, job = os.path.join(data_dir, "sf0.001"), str(tmp_path / "files"), f"{work}/job"
    deliver(tables, folder, 0)
    queries = live.start_dashboard(spark, folder, job, live.file_stream, processingTime="1 second")
    wait_for(queries, lambda: total(spark, job) > 0)
    before = total(spark, job)
    deliver(tables, folder, 1)
    wait_for(queries, lambda: total(spark, job) > 1.9 * before)
    for query in queries:
        query.stop()
    deliver(tables, folder, 2)
    for query in live.start_dashboard(spark, folder, job, live.file_stream, availableNow=True):
        query.awaitTermination()
    n_spark, n_sql, only_spark, only_sql = differs_from_sql(live.dashboard(spark, job), tables, reference_sql(SQL), work)
    assert not only_spark and not only_sql and n_spark == n_sql, (only_spark, only_sql)
    reasons = {row.feed: row.n for row in spark.read.parquet(f"{job}/quarantine").groupBy("feed").agg({"*": "count"}).toDF("feed", "n").collect()}
    assert reasons["access_log"] > 0 and reasons["user_behavior"] > 0

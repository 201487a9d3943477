"""Jobs on visits, purchases, logins and orders, over made-up feeds whose rows crowd around the edges of gaps and
time slices, with one user, address and order in a third of the rows."""

import collections
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shopstream.operators.components import connected_components
from shopstream.plans import jobs, reference_sql

from .helpers import differs_from_sql, duck

START = 1_748_800_800
STEPS = [0, 0, 1, 2, 3, 5, 6, 59, 60, 1799, 1800, 1801, 3599, 3600, 3601, 86_400]
BY_SQL = ["behavior_event_table_job", "user_sessions_job", "visitor_retention_job", "page_flow_job", "items_bought_together_job",
          "order_ledger_job", "customer_segments_job", "purchase_journey_job", "account_takeover_job"]


@pytest.fixture(scope="module")
def feeds(tmp_path_factory):
    rng, folder = random.Random(11), str(tmp_path_factory.mktemp("crowded"))

    def hot(values):
        return values[0] if rng.random() < 0.3 else rng.choice(values)

    def times(n):
        t, out = START, []
        for _ in range(n):
            t = START if t > START + 5 * 86_400 else t + rng.choice(STEPS)
            out.append(t)
        rng.shuffle(out)
        return out

    def line(t):
        day, clock = 2 + (t - START + 3600 * 18) // 86_400, (t - START + 3600 * 18) % 86_400
        at = f"{day:02d}/06/2025:{clock // 3600:02d}:{clock // 60 % 60:02d}:{clock % 60:02d}"
        return f"{hot(['1.1.1.1', '2.2.2.2', '3.3.3.3'])} - - {at} +0000 GET /{hot('abcdefgh')}{rng.choice(['', '', '', '.png'])}"

    n = 1500
    tables = {
        "user_behavior": [(i, hot([1, 2, 3, 4, None]), rng.randint(1, 12), 7, rng.choice(["pv", "pv", "cart", "fav", "buy", "PV", None]), t)
                          for i, t in enumerate(times(n))],
        "access_log": [(i, line(t)) for i, t in enumerate(times(n))],
        "login_log": [(i, hot(list("uvwxyz")), hot(["a", "b", "c", None]), rng.choice(["fail"] * 4 + ["success", None]), t) for i, t in enumerate(times(n))],
        "order_log": [(i, hot(["1", "2", "3", "4"]), rng.choice(["create", "pay", "pay", "modify"]), rng.choice(["p", "q", "r", "", None]), t)
                      for i, t in enumerate(times(n))],
        "receipt_log": [(i, rng.choice("pqs"), "card", t) for i, t in enumerate(times(200))],
    }
    kinds = {"user_behavior": ("seq user_id item_id category_id behavior ts", "lllisl"), "access_log": ("seq line", "ls"),
             "login_log": ("seq user_id ip status ts", "lsssl"), "order_log": ("seq order_id status pay_id ts", "lsssl"),
             "receipt_log": ("seq pay_id pay_channel ts", "lssl")}
    arrow = {"l": pa.int64(), "i": pa.int32(), "s": pa.string()}
    for name, rows in tables.items():
        names, types = kinds[name]
        columns = [pa.array(column, type=arrow[kind]) for column, kind in zip(zip(*rows), types)]
        pq.write_table(pa.table(columns, names=names.split()), f"{folder}/{name}.parquet")
    for name in ("ad_clicks", "channel_events"):
        pq.write_table(pa.table({"seq": [0]}), f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", BY_SQL)
def test_job_matches_sql_on_crowded_feeds(spark, feeds, work, name):
    n_spark, n_sql, only_spark, only_sql = differs_from_sql(getattr(jobs, name)(spark, feeds), feeds, reference_sql(name), work)
    assert n_sql and not only_spark and not only_sql and n_spark == n_sql, (n_spark, n_sql, only_spark, only_sql)


def plain_campaigns(rows):
    users = collections.defaultdict(set)
    for user, ip in rows:
        users[ip].add(user)
    group = {user: {user} for user, _ in rows}
    for members in users.values():
        merged = set().union(*(group[user] for user in members))
        for user in merged:
            group[user] = merged
    failures = collections.Counter(user for user, _ in rows)
    return sorted((user, min(g), len(g), failures[user]) for user, g in group.items() if len(g) > 1)


@pytest.mark.parametrize("folder", ["sf0.001", "odd", None])
def test_campaigns_chain_over_accounts_and_addresses(spark, data_dir, feeds, folder):
    tables = os.path.join(data_dir, folder) if folder else feeds
    failed = duck(tables).execute("SELECT user_id, ip FROM login_log WHERE status = 'fail' AND ip IS NOT NULL").fetchall()
    assert sorted(map(tuple, jobs.login_attack_campaigns_job(spark, tables).collect())) == plain_campaigns(failed)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(f"n{i:03d}", f"n{i + 1:03d}") for i in range(200)] + [("x", "y"), ("z", "z")], "a string, b string")
    assert {r.component for r in connected_components(links).collect()} == {"n000", "x"}


def test_a_rerun_replaces_the_event_table(spark, feeds, work):
    first = sorted(map(tuple, jobs.behavior_event_table_job(spark, feeds, f"{work}/job").collect()))
    again = jobs.behavior_event_table_job(spark, feeds, f"{work}/job").collect()
    assert sorted(map(tuple, again)) == first
    valid = duck(feeds).execute("SELECT count(user_id) FROM user_behavior").fetchone()[0]
    assert sum(r.deliveries for r in again) == valid

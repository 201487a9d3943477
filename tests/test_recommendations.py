"""Recommendations over made-up tastes: groups of users that share no items, and users who know nearly everything."""

import collections
import os
import random

import pytest

from shopstream.operators.recommendations import audiences, favourites, interests, recommend_items
from shopstream.plans import jobs

from .helpers import duck


def by_user(found):
    out = collections.defaultdict(list)
    for row in sorted(found.collect()):
        out[row.user_id].append(row)
    return out


def check_whole(found, known):
    """Every user gets as many new items as are left, 10 at most, best first."""
    items = set().union(*known.values())
    assert set(found) == set(known)
    for user, rows in found.items():
        picks = [row.item_id for row in rows]
        assert len(set(picks)) == len(picks) == min(10, len(items - known[user])) and not set(picks) & known[user]
        assert set(picks) <= items and [row.rank for row in rows] == list(range(1, len(rows) + 1))
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))


@pytest.mark.parametrize("groups, items, own", [(5, 60, 10), (2, 400, 12), (3, 1000, 10)])
def test_recommended_items_come_from_the_users_own_group(spark, groups, items, own):
    rng, known = random.Random(items), {}
    for user in range(groups * 100):
        known[user] = {user % groups * items + i for i in rng.sample(range(items), own)}
    rows = [(user, item, rng.choice(["pv", "pv", "cart", "fav", "buy"])) for user, mine in known.items() for item in mine]
    found = by_user(recommend_items(spark.createDataFrame(rows, "user_id long, item_id long, behavior string")))
    reachable = {item for mine in known.values() for item in mine}
    assert all(len(rows) == 10 for rows in found.values()) and len(reachable) > 50
    right = [row.item_id // items == user % groups for user, rows in found.items() for row in rows]
    assert sum(right) >= 0.99 * len(right)


def test_users_who_know_nearly_everything(spark):
    known = {1: set(range(2500)), 2: set(range(2500)) - {7, 1800, 2499}, 3: {5}, 4: set(range(0, 2500, 2)), 5: {9000}}
    rows = [(user, item, "pv") for user, mine in known.items() for item in mine] * 2 + [(1, 8000, "PV"), (6, 1, None)]
    found = by_user(recommend_items(spark.createDataFrame(rows, "user_id long, item_id long, behavior string")))
    check_whole(found, known)


def test_large_and_small_audiences_are_served_alike(spark):
    rng = random.Random(3)
    rows = [(user, int(rng.paretovariate(0.5)) % 300, rng.choice(["pv", "fav", "buy"])) for user in range(80) for _ in range(user % 40 + 1)]
    events = spark.createDataFrame(rows, "user_id long, item_id long, behavior string")
    small, mixed, large = ([(r.user_id, r.rank, r.item_id, round(r.score, 9)) for r in sorted(recommend_items(events, large=limit).collect())]
                           for limit in (10**6, 200, 0))
    assert len(small) == 800 and small == mixed == large


def test_only_the_top_of_a_long_list_is_kept(spark):
    rows = [(user, user * 100 + i, "pv") for user in range(50) for i in range(20)]
    known = interests(spark.createDataFrame(rows, "user_id long, item_id long, behavior string"))
    everybody = favourites(known, audiences(known).filter("tier = 0"), 10)
    places = sorted(row.place for row in everybody.collect())
    assert places == list(range(1, len(places) + 1)) and 30 <= len(places) < 100  # of 1,000 items; each user knows 20


def test_no_events_give_no_recommendations(spark):
    assert recommend_items(spark.createDataFrame([], "user_id long, item_id long, behavior string")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_user_of_the_shop_gets_new_items(spark, data_dir, folder):
    tables, known = os.path.join(data_dir, folder), collections.defaultdict(set)
    for user, item in duck(tables).execute(
            "SELECT user_id, item_id FROM user_behavior WHERE user_id + item_id + category_id + ts IS NOT NULL "
            "AND behavior IN ('pv', 'cart', 'fav', 'buy')").fetchall():
        known[user].add(item)
    check_whole(by_user(jobs.item_recommendations_job(spark, tables)), known)

"""Boundary cases as small rows built by the tests, with nulls and repeated rows."""

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopstream.functions.hashing import bitmap_offset
from shopstream.functions.time import local_day, with_event_time
from shopstream.operators import (arrival, filters, fraud, lateness, orders, ranking, reconcile,
                                  traffic, windows)
from shopstream.sources.access_log import parse_access_log
from shopstream.sources.feeds import clean_user_behavior

from .helpers import ts

BEHAVIOR = "seq long, user_id long, item_id long, category_id int, behavior string, ts long"


def views_df(spark, rows):
    raw = spark.createDataFrame(rows, BEHAVIOR)
    return filters.page_view_events(clean_user_behavior(raw).valid)


def test_log_lines_parse_or_quarantine(spark):
    # Made-up log lines: good ones with and without CR, and broken ones.
    lines = [
        (1, "10.0.0.1 - - 02/06/2025:00:03:42 +0000 GET /shop/item/7\r"),
        (2, "10.0.0.2 u9 - 02/06/2025:00:03:43 +0000 GET /a.css HTTP/1.1"),
        (3, "10.0.0.3 - - 02/06/2025:00:03:44"),
        (4, "10.0.0.4 - -  02/06/2025:00:03:45 +0000 GET /x"),
        (5, "10.0.0.5 - - 2025-06-03T16:29:02 +0000 GET /y"),
        (6, ""),
        (7, "10.0.0.7 - - 31/02/2025:00:00:00 +0000 GET /z"),
        (8, "10.0.0.8 - - 02/06/2025:00:03:46 +0000 get /p\r\r"),
    ]
    parsed = parse_access_log(spark.createDataFrame(lines, "seq long, line string"))
    valid = {r.seq: r for r in parsed.valid.collect()}
    assert sorted(valid) == [1, 2, 8]
    assert valid[1].url == "/shop/item/7" and valid[1].event_time == ts(1748822622)
    assert valid[2].user_id == "u9" and valid[2].url == "/a.css"
    assert valid[8].method == "get" and valid[8].url == "/p\r"
    bad = {r.seq: r for r in parsed.quarantine.collect()}
    assert sorted(bad) == [3, 4, 5, 6, 7]
    assert bad[6].raw == ""


def test_fail_mode_stops_at_a_bad_line(spark):
    lines = spark.createDataFrame([(1, "x y"), (2, "10.0.0.1 - - 02/06/2025:00:03:42 +0 GET /")],
                                  "seq long, line string")
    with pytest.raises(Exception, match="bad record at seq 1"):
        parse_access_log(lines, on_error="fail").valid.collect()


def test_behavior_quarantine_keeps_every_row(spark):
    raw = spark.createDataFrame([
        (1, 5, 9, 1, "pv", 100), (2, None, 9, 1, "pv", 100), (3, 5, 9, None, "pv", 100),
        (4, 5, 9, 1, None, 100), (5, 5, 9, 1, "pv", None), (6, 5, 9, 1, "pv", 100)], BEHAVIOR)
    feed = clean_user_behavior(raw)
    assert sorted(r.seq for r in feed.valid.collect()) == [1, 4, 6]
    reasons = {r.seq: r.reason for r in feed.quarantine.collect()}
    assert reasons == {2: "null user_id", 3: "null category_id", 5: "null ts"}


def test_static_assets_match_the_last_characters_only(spark):
    urls = ["/a.css", "/favicon.ico", "/a.js?v=1", "/a.JPG", "/a.json", "/x.png/y", "/b.jpeg"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    kept = sorted(r.url for r in filters.drop_static_assets(df).collect())
    assert kept == sorted(["/a.js?v=1", "/a.JPG", "/a.json", "/x.png/y", "/b.jpeg"])


def test_exclude_behavior_keeps_null_and_other_spellings(spark):
    df = spark.createDataFrame([("UNINSTALL",), ("uninstall",), (None,), ("CLICK",)], "behavior string")
    kept = sorted((r.behavior or "") for r in filters.exclude_behavior(df).collect())
    assert kept == ["", "CLICK", "uninstall"]


def test_behavior_filter_is_exact_and_idempotent(spark):
    raw = spark.createDataFrame([(1, 1, 1, 1, "pv", 0), (2, 1, 1, 1, "PV", 0),
                                 (3, 1, 1, 1, " pv", 0), (4, 1, 1, 1, "pv", 0)], BEHAVIOR)
    once = filters.page_view_events(raw, keep_behavior=True)
    twice = filters.page_view_events(once, keep_behavior=True)
    assert sorted(r.seq for r in once.collect()) == [1, 4]
    assert once.collect() == twice.collect()


def test_one_view_lies_in_twelve_windows(spark):
    counts = traffic.item_view_counts(views_df(spark, [(1, 7, 42, 1, "pv", 3600)]))
    ends = sorted(r.window_end for r in counts.collect())
    assert ends == [ts(3600 + 300 * i) for i in range(1, 13)]


def test_segment_counts_equal_brute_force(spark):
    import random
    rnd = random.Random(7)
    rows = [(i, rnd.randint(1, 3), rnd.choice(["a", "b", None]), rnd.randint(0, 4000))
            for i in range(400)]
    rows += rows[:20]
    df = with_event_time(spark.createDataFrame(rows, "seq long, k long, g string, ts long"), "ts")
    from shopstream.operators.windows import windowed_count
    got = {(r.window_end, r.k, r.g): r.cnt for r in
           windowed_count(df, ["k", "g"], "10 minutes", "30 seconds").collect()}
    want = {}
    for _, k, g, t in rows:
        for e in range(t // 30 * 30 + 30, t + 600 + 1, 30):
            key = (ts(e), k, g)
            want[key] = want.get(key, 0) + 1
    assert got == want


def test_bitmap_offsets_of_known_ids(spark):
    df = spark.createDataFrame([(1035,), (543462,), (9223372036854775807,)], "u long")
    assert [r.o for r in df.select(bitmap_offset("u").alias("o")).collect()] == \
        [11303841, 398203944, 206843804]


def test_small_bitmap_undercounts_never_overcounts(spark):
    rows = [(i, i, 1, 1, "pv", 10) for i in range(1, 18)]
    views = views_df(spark, rows)
    uv = traffic.unique_visitors_bitmap(views, bits=16).collect()[0].uv
    assert uv <= 16
    exact = traffic.unique_visitors(views).collect()[0].uv
    assert exact == 17


def test_running_visitors_count_new_users_only(spark):
    rows = [(1, 1, 1, 1, "pv", 10), (2, 2, 1, 1, "pv", 20), (3, 1, 1, 1, "pv", 30),
            (4, 3, 1, 1, "pv", 40)]
    got = [(r.user_id, r.running_uv) for r in
           traffic.running_unique_visitors(views_df(spark, rows)).orderBy("running_uv").collect()]
    assert got == [(1, 1), (2, 2), (3, 3)]


def test_running_rank_slices_equal_one_rank(spark):
    rows = [(i % 3, i, (i * 37) % 500) for i in range(300)]
    df = spark.createDataFrame(rows, "p long, s long, t long")
    sliced = traffic.running_rank(df.withColumn("sl", F.floor(F.col("t") / 50)), "p", ["t", "s"],
                                  "sl", "r")
    got = {(r.p, r.s): r.r for r in sliced.collect()}
    for p in range(3):
        ordered = sorted((t, s) for q, s, t in rows if q == p)
        for i, (_, s) in enumerate(ordered, start=1):
            assert got[(p, s)] == i


def test_ties_rank_lowest_ids_first(spark):
    rows = [(i, 1, item, 1, "pv", 10) for i, item in enumerate([6, 5, 4, 3, 2, 1])]
    rows += [(10, 1, 8, 1, "pv", 4000), (11, 1, 9, 1, "pv", 4000), (12, 1, 9, 1, "pv", 4001)]
    ranked = ranking.hot_items(views_df(spark, rows)).collect()
    first = sorted((r.rank, r.item_id) for r in ranked if r.window_end == ts(300))
    assert first == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5)]
    late = sorted((r.rank, r.item_id, r.cnt) for r in ranked if r.window_end == ts(4200))
    assert late == [(1, 9, 2), (2, 8, 1)]


@pytest.mark.parametrize("block", [None, 2, 5, 40])
@pytest.mark.parametrize("n", [1, 3])
def test_block_pruned_ranking_equals_brute_force(spark, block, n):
    """A few steady keys set high floors; many rare keys and ties sit right at them."""
    import random
    rnd = random.Random(11)
    rows = [(i, rnd.choice([1, 2, 3]), rnd.randint(0, 3000)) for i in range(300)]
    rows += [(1000 + i, 10 + i % 40, rnd.randint(0, 3000)) for i in range(200)]
    rows += [(2000 + i, 60 + i, t) for i, t in enumerate([900, 900, 905, 1800])]
    rows += rows[:30]
    df = with_event_time(spark.createDataFrame(rows, "seq long, k long, ts long"), "ts")
    got = {(r.window_end, r.rank): (r.k, r.cnt) for r in
           ranking.windowed_top_n(df, "k", n, "10 minutes", "30 seconds", block=block).collect()}
    counts = {}
    for _, k, t in rows:
        for e in range(t // 30 * 30 + 30, t + 600 + 1, 30):
            counts.setdefault(e, {}).setdefault(k, 0)
            counts[e][k] += 1
    want = {}
    for e, per_key in counts.items():
        order = sorted(per_key.items(), key=lambda kv: (-kv[1], kv[0]))[:n]
        for rank, (k, c) in enumerate(order, 1):
            want[(ts(e), rank)] = (k, c)
    assert got == want


def test_keys_that_come_and_go_within_a_block_are_left_out_of_its_minima(spark):
    """Keys 0 to 23 are seen once, 5 minutes after each other, and key 99 all the time."""
    seen = [(i, ts(300 * i)) for i in range(24)] + [(99, ts(300 * i)) for i in range(36)]
    lo, hi, _ = windows.index_bounds("1 hour", "5 minutes")
    runs = windows.count_runs(spark.createDataFrame(seen, "k long, event_time timestamp"), ["k"], lo, hi)
    covered = collections.Counter()
    for r in ranking.block_pieces(runs, "k", 12).where("_goes_on").collect():
        covered[r["k"], r["_b"]] += r["_to"] - r["_from"] + 1
    assert {k: n for k, n in covered.items() if k[0] < 99} == {(11, 1): 12, (23, 2): 12}
    assert [covered[99, b] for b in (1, 2, 3)] == [12, 12, 12]


def test_changelog_replays_to_next_ranking(spark):
    rows = [(i, 1, i % 7, 1, "pv", i * 50) for i in range(200)]
    ranked = ranking.hot_items(views_df(spark, rows))
    changes = ranking.top_n_changelog(ranked, "item_id")
    by_end = {}
    for r in ranked.collect():
        by_end.setdefault(r.window_end, set()).add((r.rank, r.item_id, r.cnt))
    for e in sorted(by_end):
        before = set(by_end.get(e - dt.timedelta(minutes=5), set()))
        for c in changes.where(F.col("window_end") == e).collect():
            triple = (c.rank, c.item_id, c.cnt)
            if c.is_add:
                before.add(triple)
            else:
                before.remove(triple)
        assert before == by_end[e]


def clicks_df(spark, times, user="u1", ad="a1"):
    rows = [(i, user, ad, "north", t) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "seq long, user_id string, ad_id string, province string, ts long")
    return with_event_time(df, "ts")


def test_cap_resets_at_local_midnight(spark):
    base = int(dt.datetime(2025, 6, 2, 10, tzinfo=dt.timezone.utc).timestamp())
    midnight_local = int(dt.datetime(2025, 6, 2, 16, tzinfo=dt.timezone.utc).timestamp())
    clicks = clicks_df(spark, [base, base + 60, base + 120, base + 180, midnight_local])
    passed = [r.seq for r in fraud.cap_ad_clicks(clicks).orderBy("seq").collect()]
    alerts = fraud.ad_blacklist_alerts(clicks).collect()
    assert passed == [0, 1, 4]
    assert [(a.seq, a.message) for a in alerts] == [(2, "click over 2times.")]
    days = clicks.select(local_day("event_time").alias("d")).collect()
    assert days[-1].d == dt.date(2025, 6, 3) and days[0].d == dt.date(2025, 6, 2)


def logins_df(spark, rows):
    df = spark.createDataFrame(rows, "seq long, user_id string, status string, ts long")
    return with_event_time(df, "ts")


def test_overlapping_runs_and_exclusive_bound(spark):
    four = logins_df(spark, [(i, "u", "fail", t) for i, t in enumerate([0, 1, 2, 3])])
    assert fraud.consecutive_login_failures(four).count() == 2
    spread = logins_df(spark, [(i, "u", "fail", t) for i, t in enumerate([0, 2, 5])])
    assert fraud.consecutive_login_failures(spread).count() == 0


def test_other_rows_break_runs_only_per_user(spark):
    broken = logins_df(spark, [(0, "u", "fail", 0), (1, "u", "success", 1), (2, "u", "fail", 2),
                               (3, "u", "fail", 3)])
    assert fraud.consecutive_login_failures(broken).count() == 0
    assert fraud.consecutive_login_failures(broken, key="status").count() == 1
    three = logins_df(spark, [(0, "a", "fail", 0), (1, "b", "fail", 1), (2, "c", "fail", 2)])
    assert fraud.consecutive_login_failures(three).count() == 0
    runs = fraud.consecutive_login_failures(three, key="status").collect()
    assert [(r.user_id, r.first_seq) for r in runs] == [("a", 0)]


def test_runs_across_slice_edges_equal_brute_force(spark):
    import random
    rnd = random.Random(3)
    rows, t = [], 0
    for i in range(600):
        t += rnd.choice([0, 1, 1, 2, 4, 7])
        rows.append((i, rnd.choice(["u", "v"]), rnd.choice(["fail", "fail", "fail", "ok", None]), t))
    got = {(r.user_id, r.first_seq) for r in
           fraud.consecutive_login_failures(logins_df(spark, rows), split_every="10 seconds").collect()}
    want = set()
    for user in ("u", "v"):
        mine = sorted((r for r in rows if r[1] == user), key=lambda r: (r[3], r[0]))
        for a, b, c in zip(mine, mine[1:], mine[2:]):
            if all(x[2] == "fail" for x in (a, b, c)) and c[3] - a[3] < 5:
                want.add((user, a[0]))
    assert got == want


def orders_df(spark, rows):
    df = spark.createDataFrame(rows, "seq long, order_id string, status string, pay_id string, ts long")
    return with_event_time(df, "ts")


def test_pay_at_899_is_paid_and_at_900_times_out(spark):
    rows = [(0, "o1", "create", None, 0), (1, "o1", "pay", "p1", 899),
            (2, "o2", "create", None, 0), (3, "o2", "pay", "p2", 900)]
    out = {r.order_id: r.outcome for r in orders.order_outcomes(orders_df(spark, rows)).collect()}
    assert out == {"o1": "pay", "o2": "timeout"}


def test_first_later_pay_wins_and_orphan_pay_yields_nothing(spark):
    rows = [(0, "o1", "create", None, 0), (1, "o1", "modify", None, 5),
            (2, "o1", "pay", "p1", 10), (3, "o1", "pay", "p9", 20), (4, "o9", "pay", "p3", 30)]
    paid = orders.paid_orders(orders_df(spark, rows)).collect()
    assert [(r.order_id, r.pay_id) for r in paid] == [("o1", "p1")]
    assert orders.order_timeouts(orders_df(spark, rows)).count() == 0


def test_as_of_leaves_open_orders_out(spark):
    rows = [(0, "o1", "create", None, 0), (1, "o2", "create", None, 500),
            (2, "o2", "pay", "p", 600)]
    late = orders.order_timeouts_as_of(orders_df(spark, rows), F.timestamp_seconds(F.lit(1000)))
    assert [r.order_id for r in late.collect()] == ["o1"]


def sides(spark, pays, recs):
    p = spark.createDataFrame(pays, "pay_seq long, pay_id string, order_id string, t long") \
        .select("pay_seq", "pay_id", "order_id", F.timestamp_seconds("t").alias("pay_ts"))
    r = spark.createDataFrame(recs, "receipt_seq long, pay_id string, pay_channel string, t long") \
        .select("receipt_seq", "pay_id", "pay_channel", F.timestamp_seconds("t").alias("receipt_ts"))
    return p, r


def test_tolerance_is_inclusive_both_ways(spark):
    offsets = [-6, -5, 0, 5, 6]
    pays = [(i, f"x{i}", f"o{i}", 1000) for i in range(5)]
    recs = [(10 + i, f"x{i}", "card", 1000 + d) for i, d in enumerate(offsets)]
    p, r = sides(spark, pays, recs)
    pairs = reconcile.matched_pairs(p, r)
    assert sorted(x.pay_seq for x in pairs.collect()) == [1, 2, 3]
    assert sorted(x.pay_seq for x in reconcile.unmatched_payments(p, pairs).collect()) == [0, 4]
    assert sorted(x.receipt_seq for x in reconcile.unmatched_receipts(r, pairs).collect()) == [10, 14]


def test_one_to_one_slot(spark):
    p, r = sides(spark, [(0, "x", "o", 0), (1, "x", "o", 1)], [(2, "x", "c", 2), (3, "x", "c", 3)])
    got = {(x.side, x.seq): x.matched_seq for x in reconcile.reconcile_one_to_one(p, r).collect()}
    assert got == {("payment", 0): None, ("payment", 1): 2, ("receipt", 2): 1, ("receipt", 3): None}


@pytest.mark.parametrize("split", ["10 minutes", "7 seconds"])
def test_one_to_one_equals_a_slot_simulation(spark, split):
    import random
    rnd = random.Random(11)
    pays = [(i, rnd.choice("ab"), "o", rnd.randint(0, 90)) for i in range(60)]
    recs = [(100 + i, rnd.choice("ab"), "c", rnd.randint(0, 90)) for i in range(60)]
    pays += [(200 + i, "c", "o", 3 * i) for i in range(20)]
    recs += [(300 + i, "c", "c", 3 * i + 1) for i in range(20)]
    # The same seq on both sides: seq is unique within a feed only.
    pays += [(400, "d", "o", 10)]
    recs += [(400, "d", "c", 12), (401, "e", "c", 50)]
    p, r = sides(spark, pays, recs)
    got = {(x.side, x.seq): x.matched_seq
           for x in reconcile.reconcile_one_to_one(p, r, split_every=split).collect()}
    want = {}
    for key in "abcde":
        rows = sorted([(t, 0, s, "payment") for s, k, _, t in pays if k == key]
                      + [(t, 1, s, "receipt") for s, k, _, t in recs if k == key])
        slot = None
        for t, kind, seq, side in rows:
            want[(side, seq)] = None
            if slot is not None and slot[1] != kind and t - slot[0] <= 5:
                want[(side, seq)] = slot[2]
                want[(slot[3], slot[2])] = seq
                slot = None
            else:
                slot = (t, kind, seq, side)
    assert got == want


def test_prefix_max_over_many_ranges_equals_brute_force(spark):
    import random
    rnd = random.Random(5)
    rows = [(s, rnd.randint(0, 1000)) for s in rnd.sample(range(10_000), 500)]
    df = spark.createDataFrame(rows, "seq long, v long")
    got = {r.seq: r.pm for r in arrival.prefix_max(df, "v", "pm", seq_per_range=370).collect()}
    best = None
    for seq, v in sorted(rows):
        assert got[seq] == best
        best = v if best is None else max(best, v)


def test_late_rows_count_where_their_windows_are_open(spark):
    hits = spark.createDataFrame([(1, "/a", 1000), (2, "/a", 990), (3, "/a", 500), (4, "/a", 100)],
                                 "seq long, url string, t long") \
        .select("seq", "url", F.timestamp_seconds("t").alias("event_time"))
    late = [r.seq for r in lateness.late_events(hits).collect()]
    assert late == [4]
    counts = lateness.counted_window_counts(hits, ["url"], "10 minutes", "5 seconds", "1 second",
                                            "1 minute")
    per_end = {r.window_end: r.cnt for r in counts.collect()}
    windows_of = lambda t: [ts(e) for e in range(t // 5 * 5 + 5, t + 600 + 1, 5)]
    assert all(per_end.get(e, 0) >= 2 for e in windows_of(990) if e in windows_of(1000))
    counted_500 = [e for e in windows_of(500) if per_end.get(e, 0) >= 1 and e not in windows_of(990)]
    assert 0 < len(counted_500) < len(windows_of(500))


@pytest.mark.parametrize("split", ["1 hour", "3 seconds"])
def test_first_later_pay_across_slices_equals_brute_force(spark, split):
    import random
    rnd = random.Random(9)
    rows = [(i, rnd.choice(["o1", "o2", "o3"]), rnd.choice(["create", "pay", "modify", "pay"]),
             f"p{i}", rnd.randint(0, 40)) for i in range(150)]
    got = {r.create_seq: (r.pay_seq, r.pay_ts) for r in
           orders.creates_with_first_pay(orders_df(spark, rows), split_every=split).collect()}
    want = {}
    for order in ("o1", "o2", "o3"):
        mine = sorted((r for r in rows if r[1] == order), key=lambda r: (r[4], r[0]))
        for i, r in enumerate(mine):
            if r[2] == "create":
                nxt = next((x for x in mine[i + 1:] if x[2] == "pay"), None)
                want[r[0]] = (nxt[0], ts(nxt[4])) if nxt else (None, None)
    assert got == want

"""Login attacks: campaigns that span accounts, and accounts that an attacker may have entered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import duration_us, epoch_us, floor_div
from .components import connected_components
from .fraud import consecutive_runs


def attack_campaigns(logins: DataFrame, failure: str = "fail") -> DataFrame:
    """Accounts whose failed logins share addresses, directly or over other accounts: ``user_id, campaign_id`` (smallest user
    of the campaign), ``accounts, failures`` (the account's own). Accounts that share none have no row.

    ``logins``: user_id, ip, status. Each account is linked to one account of the address, never to all the others, so an
    address used by a million accounts gives a million links."""
    failed = (logins.filter((F.col("status") == failure) & F.col("ip").isNotNull())
              .groupBy("user_id", "ip").agg(F.count(F.lit(1)).alias("_n")))
    shared = failed.groupBy("ip").agg(F.min("user_id").alias("_low"), F.max("user_id").alias("_high")).filter("_low <> _high")
    links = failed.join(shared, "ip").select(F.col("user_id").alias("a"), F.col("_low").alias("b"))
    members = connected_components(links)
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("accounts"))
    own = failed.groupBy("user_id").agg(F.sum("_n").alias("failures"))
    return (members.join(sizes, "component").join(own, F.col("node") == F.col("user_id"))
            .select("user_id", F.col("component").alias("campaign_id"), "accounts", "failures"))


def account_takeovers(logins: DataFrame, n: int = 3, within="5 seconds", failure: str = "fail", success: str = "success",
                      split_every="5 minutes") -> DataFrame:
    """Successful logins straight after an attack, which is an unbroken run of failures with ``n`` of them in less than ``within``:
    ``user_id, success_seq, success_ts, ip, failures, first_fail_ts, known_ip`` (an earlier success had that address).

    ``logins``: seq, user_id, ip, status, event_time. The failures of a run and the login that ends it have the same last
    other login before them. That one is looked up within a time slice, then in a small table of the slices
    before, so no account's logins must be in one task."""
    is_fail = F.coalesce(F.col("status") == failure, F.lit(False))
    triples = consecutive_runs(logins.withColumn("_fail", is_fail), ["user_id"], "_fail", n, within, split_every)
    at = F.struct(epoch_us("event_time").alias("t"), "seq")
    rows = (logins.join(triples.select(F.col("first_seq").alias("seq"), F.lit(True).alias("_burst")), "seq", "left")
            .select("user_id", "ip", "status", "_burst", is_fail.alias("_fail"), at.alias("_at"),
                    floor_div(epoch_us("event_time"), duration_us(split_every)).alias("_slice")))
    other = F.when(~F.col("_fail"), F.col("_at"))
    before = Window.partitionBy("user_id", "_slice").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    slices = Window.partitionBy("user_id").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy("user_id", "_slice").agg(F.max(other).alias("_last"))
               .select("user_id", "_slice", F.max("_last").over(slices).alias("_carried")))
    runs = rows.withColumn("_here", F.max(other).over(before)).join(carried, ["user_id", "_slice"])
    end = F.max(F.when(~F.col("_fail"), F.struct("_at", "status", "ip"))).alias("_end")
    attacks = (runs.groupBy("user_id", F.coalesce("_here", "_carried").alias("_run"))
               .agg(end, F.count_if("_fail").alias("failures"), F.max("_burst").alias("_burst"),
                    F.min(F.when(F.col("_fail"), F.col("_at.t"))).alias("_first"))
               .filter((F.col("_end.status") == success) & F.col("_burst")))
    known = (logins.filter((F.col("status") == success) & F.col("ip").isNotNull())
             .groupBy("user_id", "ip").agg(F.min(at).alias("_known")))
    return (attacks.select("*", F.col("_end.ip").alias("ip")).join(known, ["user_id", "ip"], "left")
            .select("user_id", F.col("_end._at.seq").alias("success_seq"), F.timestamp_micros("_end._at.t").alias("success_ts"), "ip",
                    "failures", F.timestamp_micros("_first").alias("first_fail_ts"),
                    F.coalesce(F.col("_known") < F.col("_end._at"), F.lit(False)).alias("known_ip")))

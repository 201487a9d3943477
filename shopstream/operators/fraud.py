"""Click-fraud capping for ads and repeated-login-failure detection.

Capping numbers each user's clicks on an ad within a local day. Only the first
``cap + 1`` numbers are ever needed (the passes and the one alert), so the rank filter
is placed right on ``row_number``: Spark then keeps at most ``cap + 1`` rows per key in
each task before the shuffle, and a fraud account with millions of clicks costs no
more than an honest one.

Login runs look only a few rows ahead of each failure, so a user's rows are cut into
time slices for the match; rows in the first ``within`` of a slice are also copied to
the slice before, which is all a run starting there can reach. A user under attack all
week is then spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import duration_us, epoch_us, floor_div, local_day
from .windows import windowed_count

# Message of a blacklist alert, as the downstream alerting expects it.
BLACKLIST_MESSAGE = "click over 2times."


def number_clicks(clicks: DataFrame, cap: int = 2, reset_offset: str | None = "+08:00") -> DataFrame:
    """Clicks numbered 1, 2, ... per ``user_id, ad_id`` and local ``day`` in
    ``(event_time, seq)`` order, keeping numbers up to ``cap + 1``: adds ``day`` and
    ``click_no``. ``reset_offset=None`` never resets the counter."""
    dated = clicks.withColumn("day", local_day("event_time", reset_offset))
    order = Window.partitionBy("user_id", "ad_id", "day").orderBy("event_time", "seq")
    return (dated.withColumn("click_no", F.row_number().over(order))
            .where(F.col("click_no") <= cap + 1))


def cap_ad_clicks(clicks: DataFrame, cap: int = 2, reset_offset: str | None = "+08:00") -> DataFrame:
    """Clicks that pass the daily cap: ``seq, user_id, ad_id, province, event_time, day,
    click_no``."""
    return (number_clicks(clicks, cap, reset_offset).where(F.col("click_no") <= cap)
            .select("seq", "user_id", "ad_id", "province", "event_time", "day",
                    F.col("click_no").cast("int")))


def ad_blacklist_alerts(clicks: DataFrame, cap: int = 2,
                        reset_offset: str | None = "+08:00",
                        message: str = BLACKLIST_MESSAGE) -> DataFrame:
    """One alert per user, ad and day, raised by click ``cap + 1``: ``user_id, ad_id,
    day, seq, alert_ts, message``."""
    return (number_clicks(clicks, cap, reset_offset).where(F.col("click_no") == cap + 1)
            .select("user_id", "ad_id", "day", "seq", F.col("event_time").alias("alert_ts"),
                    F.lit(message).alias("message")))


def ad_clicks_by_province(clicks: DataFrame, cap: int = 2, size="1 hour", slide="5 minutes",
                          reset_offset: str | None = "+08:00") -> DataFrame:
    """Passed clicks per province and sliding window: ``window_end, province, cnt``."""
    return windowed_count(cap_ad_clicks(clicks, cap, reset_offset), ["province"], size, slide)


def consecutive_runs(rows: DataFrame, keys: list[str], flag_col: str, n: int = 3,
                     within="5 seconds", split_every="5 minutes",
                     carry: tuple[str, ...] = ()) -> DataFrame:
    """Every ``n`` consecutive rows per ``keys`` (ordered by ``event_time, seq``) whose
    ``flag_col`` is true throughout and whose last time is less than ``within`` after
    the first. Runs overlap. Returns ``keys``, the ``carry`` columns of the first row,
    ``first_seq, first_fail_ts, last_fail_ts, n_fails``."""
    within_us, slice_us = duration_us(within), duration_us(split_every)
    if slice_us < within_us:
        raise ValueError("split_every must be at least as long as within")
    t = epoch_us("event_time")
    home = floor_div(t, slice_us)
    reach_back = t - home * F.lit(slice_us) < F.lit(within_us)
    own = F.struct(home.alias("_slice"), F.lit(True).alias("_own"))
    copy = F.struct((home - 1).alias("_slice"), F.lit(False).alias("_own"))
    copies = F.when(reach_back, F.array(own, copy)).otherwise(F.array(own))
    sliced = rows.select(*keys, *carry, "seq", "event_time", F.col(flag_col).alias("_flag"),
                         F.inline(copies))
    order = Window.partitionBy(*keys, "_slice").orderBy("event_time", "seq")
    all_flagged = F.col("_flag")
    for k in range(1, n):
        all_flagged = all_flagged & F.coalesce(F.lead("_flag", k).over(order), F.lit(False))
    last_ts = F.lead("event_time", n - 1).over(order) if n > 1 else F.col("event_time")
    matched = sliced.select(*keys, *carry, "seq", "event_time", "_own",
                            all_flagged.alias("_all"), last_ts.alias("_last"))
    span_ok = epoch_us("_last") - epoch_us("event_time") < F.lit(within_us)
    return (matched.where(F.col("_own") & F.col("_all") & span_ok)
            .select(*keys, *carry, F.col("seq").alias("first_seq"),
                    F.col("event_time").alias("first_fail_ts"),
                    F.col("_last").alias("last_fail_ts"), F.lit(n).cast("int").alias("n_fails")))


def consecutive_login_failures(logins: DataFrame, n: int = 3, within="5 seconds",
                               key: str = "user_id", failure: str = "fail",
                               split_every: str | None = None) -> DataFrame:
    """Runs of ``n`` consecutive failed logins within less than ``within``:
    ``user_id, first_seq, first_fail_ts, last_fail_ts, n_fails``.

    ``key="user_id"``: per user, any other status (null included) breaks a run.
    ``key="status"``: the failures of all users form one sequence that other rows neither
    join nor break, and the user of the run's first failure is reported.

    Rows are compared in time slices of ``split_every``: by default 5 minutes of one user, or 10 seconds of
    all users together."""
    is_fail = F.coalesce(F.col("status") == F.lit(failure), F.lit(False))
    cols = ["user_id", "first_seq", "first_fail_ts", "last_fail_ts", "n_fails"]
    if key == "user_id":
        rows = logins.withColumn("_fail", is_fail)
        return consecutive_runs(rows, ["user_id"], "_fail", n, within, split_every or "5 minutes").select(*cols)
    if key == "status":
        rows = logins.where(is_fail).withColumn("_fail", F.lit(True))
        return consecutive_runs(rows, [], "_fail", n, within, split_every or "10 seconds",
                                carry=("user_id",)).select(*cols)
    raise ValueError("key must be 'user_id' or 'status'")


def ad_fraud_share_daily(clicks: DataFrame, cap: int = 2,
                         reset_offset: str | None = "+08:00") -> DataFrame:
    """Per province and local day: clicks, clicks passing the cap, dropped clicks and
    the dropped share. Totals are a plain count; passing clicks come from the capped
    numbering, whose rank filter Spark applies before the shuffle, so a fraud account's
    burst is never gathered in one task."""
    dated = clicks.withColumn("day", local_day("event_time", reset_offset))
    totals = dated.select("province", "day", F.lit(1).alias("_c"), F.lit(0).alias("_p"))
    passed = cap_ad_clicks(clicks, cap, reset_offset).select(
        "province", "day", F.lit(0).alias("_c"), F.lit(1).alias("_p"))
    return (totals.unionByName(passed).groupBy("province", "day")
            .agg(F.sum("_c").cast("long").alias("clicks"), F.sum("_p").cast("long").alias("passed"))
            .withColumn("dropped", F.col("clicks") - F.col("passed"))
            .withColumn("dropped_share", F.col("dropped").cast("double") / F.col("clicks")))

"""Items that suit a user, learned from what everybody views, saves and buys.

Users who share an item form an *audience*, and an audience's favourites are what its members may like next. The item that names a
user's audience is the one of lowest hash among their own, so users with similar items tend to meet, under several hashes. Wider
audiences take the lowest hash among the items of users at one and two steps, and the last one holds everybody. Audiences of
users who have no item in common, not even over others, stay apart. Nowhere are pairs of items or users formed.

From each audience's list, a user gets the first items that are new to them. Their places follow from the places of the items
the user knows, so nobody's list is spelled out, and a user who knows a million items still gets what is left.

Most audiences are small. Their members' items travel once, packed per member, to where the whole audience is worked out.
The few large ones are spread over tasks, and only the top of their lists is kept: a user who knows k items finds ``n`` new
ones within the first n + k places.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored
from .traffic import running_rank

#: What an action says about the user's interest. Only the strongest one with an item counts.
STRENGTH = {"pv": 1, "fav": 2, "cart": 3, "buy": 4}
#: Hashes under which users with similar items meet, and steps by which the audience is widened after that.
HASHES, STEPS = 6, 2
#: Added to the number of members, so that what one of two users likes weighs less than what half of a crowd does.
PRIOR_MEMBERS = 10
#: Places of a list, and parts of equally liked items, that are numbered in one group.
BLOCK, PARTS = 1000, 64
#: Items, counted once per member who knows them, above which an audience is large; and how many are worked out together otherwise.
LARGE, TOGETHER = 500_000, 500_000


def interests(events: DataFrame) -> DataFrame:
    """How strongly each user cares for each item they acted on: ``user_id, item_id, strength``."""
    strength = F.element_at(F.create_map(*[F.lit(x) for pair in STRENGTH.items() for x in pair]), F.col("behavior"))
    return (events.filter(F.col("behavior").isin(*STRENGTH)).groupBy("user_id", "item_id")
            .agg(F.max(strength).cast("long").alias("strength")))


def audiences(known: DataFrame) -> DataFrame:
    """Every user's audiences of two members or more: ``user_id, tier, audience, members``. The narrowest have the highest tier;
    tier 0 is everybody. Also ``own``, the number of items the user knows, and its maximum ``most`` and sum ``load`` over the members."""
    lowest = known.groupBy("user_id").agg(F.count(F.lit(1)).alias("own"),
                                          *[F.min(F.xxhash64(F.lit(h), "item_id")).alias(f"_{h}") for h in range(HASHES)])
    lowest = stored(lowest, "lowest-hashes")
    found = lowest.select("user_id", "own", F.lit(STEPS + 1).alias("tier"), F.explode(F.array(
        *[F.xxhash64(F.lit(h), f"_{h}") for h in range(HASHES)])).alias("audience"))
    label = lowest.select("user_id", "own", F.col("_0").alias("_label"))
    for tier in range(STEPS, 0, -1):
        items = known.join(label, "user_id").groupBy("item_id").agg(F.min("_label").alias("_label"))
        label = stored(known.join(items, "item_id").groupBy("user_id").agg(F.count(F.lit(1)).alias("own"), F.min("_label").alias("_label")),
                       "wider-audiences")
        found = found.union(label.select("user_id", "own", F.lit(tier), F.xxhash64(F.lit(-tier), "_label")))
    size = [F.count(F.lit(1)).alias("members"), F.max("own").alias("most"), F.sum("own").alias("load")]
    sizes = found.groupBy("audience").agg(*size).filter("members > 1")
    everybody = (lowest.select("user_id", "own", F.lit(0).alias("tier"), F.lit(0).cast("long").alias("audience"))
                 .crossJoin(F.broadcast(lowest.agg(*size))))
    columns = ["user_id", "tier", "audience", "members", "own", "most", "load"]
    return found.join(sizes, "audience").select(*columns).union(everybody.select(*columns))


def part(item: str = "item_id") -> Column:
    """The part that an item belongs to among equally liked ones."""
    return F.pmod(F.xxhash64(item), F.lit(PARTS))


def new_in_small(known: DataFrame, members: DataFrame, n: int) -> DataFrame:
    """The first ``n`` items new to each member of small audiences: ``user_id, tier, members, item_id, liking``."""
    load = members.select("audience", "load").distinct().agg(F.sum("load")).first()[0] or 0
    packed = (known.join(members.select("user_id").distinct(), "user_id", "left_semi").groupBy("user_id")
              .agg(F.collect_list(F.struct("item_id", F.col("strength").cast("byte").alias("strength"), part().cast("byte").alias("part")))
                   .alias("_items")))
    rows = packed.join(members, "user_id").select(
        F.pmod("audience", F.lit(load // TOGETHER + 1)).alias("_together"), "audience", "user_id", "tier", "members",
        *[F.col(f"_items.{name}").alias(name) for name in ("item_id", "strength", "part")])
    user, item = (known.schema[name].dataType.simpleString() for name in ("user_id", "item_id"))
    schema = f"user_id {user}, tier int, members long, item_id {item}, liking long"
    return rows.groupBy("_together").applyInArrow(lambda table: first_new(table, n), schema)


def first_new(table: pa.Table, n: int) -> pa.Table:
    """The first ``n`` new items of each row of ``table``, a member of an audience with the items they know."""
    def starts(*sorted_columns):
        return np.flatnonzero(np.r_[True, np.any([c[1:] != c[:-1] for c in sorted_columns], axis=0)])

    items = table["item_id"].combine_chunks()
    item, strength, part_ = (table[name].combine_chunks().flatten().to_numpy() for name in ("item_id", "strength", "part"))
    row = np.repeat(np.arange(len(items)), items.value_lengths().to_numpy())
    _, audience = np.unique(table["audience"].to_numpy(), return_inverse=True)
    # One entry per audience and item, with what its members' interest adds up to.
    by_item = np.lexsort((item, audience[row]))
    first = starts(audience[row][by_item], item[by_item])
    liking = np.add.reduceat(strength[by_item].astype(np.int64), first)
    entry = np.empty(len(item), np.int64)
    entry[by_item] = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(item)]))
    first = by_item[first]
    # The lists of all audiences one after the other, most liked first.
    listed = np.lexsort((item[first], part_[first], -liking, audience[row][first]))
    begin = np.r_[starts(audience[row][first][listed]), len(listed)]
    place = np.empty(len(listed), np.int64)
    place[listed] = np.arange(len(listed))
    place = place[entry] - begin[audience[row]]
    # The j-th new item follows j new ones and all known items that have at most j new ones before them.
    order = np.lexsort((place, row))
    mine = starts(row[order])
    fresh = place[order] - (np.arange(len(row)) - np.repeat(mine, np.diff(np.r_[mine, len(row)])))
    at = np.stack([begin[audience] + j + np.add.reduceat((fresh <= j).astype(np.int64), mine) for j in range(n)], axis=1)
    who, nth = np.nonzero(at < begin[audience + 1][:, None])
    chosen = listed[at[who, nth]]
    return pa.table({**{name: table[name].combine_chunks().take(pa.array(who)) for name in ("user_id", "tier", "members")},
                     "item_id": item[first][chosen], "liking": liking[chosen]})


def favourites(known: DataFrame, members: DataFrame, n: int) -> DataFrame:
    """The items of each large audience, most liked first, as far down as any member has to look for ``n`` new ones:
    ``audience, place, item_id, liking``."""
    liked = stored(known.join(members.select("user_id", "audience"), "user_id").groupBy("audience", "item_id")
                   .agg(F.sum("strength").alias("liking")), "liked")
    liked = liked.withColumn("_slice", F.struct((-F.col("liking")).alias("by"), part().alias("part")))
    # An audience has few levels of liking, and large audiences are few.
    before = Window.partitionBy("audience").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    top = (liked.groupBy("audience", "_slice").agg(F.count(F.lit(1)).alias("_n"))
           .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
           .join(members.select("audience", "most").distinct(), "audience").filter(F.col("_before") < F.col("most") + n))
    inside = Window.partitionBy("audience", "_slice").orderBy("item_id")
    return (liked.join(F.broadcast(top.select("audience", "_slice", "_before")), ["audience", "_slice"])
            .select("audience", (F.col("_before") + F.row_number().over(inside)).alias("place"), "item_id", "liking"))


def new_places(known: DataFrame, members: DataFrame, lists: DataFrame, n: int) -> DataFrame:
    """Where in the list of each of their audiences a user finds the first ``n`` items new to them:
    ``user_id, tier, audience, members, place``. Places past the end of a list may be among them."""
    member = F.struct("user_id", "tier", "audience", "members").alias("_member")
    met = (known.select("user_id", "item_id").join(members, "user_id").join(lists, ["audience", "item_id"])
           .filter(F.col("place") <= F.col("own") + n)
           .select(member, "place", F.floor((F.col("place") - 1) / BLOCK).alias("_block")))
    met = running_rank(met, "_member", ["place"], "_block", "_nth")
    # The j-th new item follows j - 1 new ones and all known items that have fewer than j new ones before them.
    fresh = met.select("_member", (F.col("place") - F.col("_nth")).alias("_fresh"))
    fresh = fresh.union(members.filter("user_id IS NOT NULL").select(member, F.lit(None)))  # who knows none of the top items
    places = [F.count_if(F.col("_fresh") < j) + j for j in range(1, n + 1)]
    return fresh.groupBy("_member").agg(F.array(*places).alias("_places")).select("_member.*", F.explode("_places").alias("place"))


def recommend_items(events: DataFrame, n: int = 10, large: int = LARGE) -> DataFrame:
    """The ``n`` items that suit each user best among those they have not acted on, fewer only if fewer are left:
    ``user_id, rank, item_id, score``. ``events``: user_id, item_id, behavior. Audiences are spread over tasks from ``large`` known items on.

    The whole part of a score tells how narrow the audience is that the item comes from; the rest grows with how well its members like it."""
    known = stored(interests(events), "interests")
    members = stored(audiences(known), "audiences")
    few, many = members.filter(F.col("load") <= large), members.filter(F.col("load") > large)
    lists = stored(favourites(known, many, n), "favourites")
    columns = ["user_id", "tier", "members", "item_id", "liking"]
    found = (new_in_small(known, few, n).select(*columns)
             .union(new_places(known, many, lists, n).join(lists, ["audience", "place"]).select(*columns)))
    support = F.sum(F.col("liking") / (F.col("members") + PRIOR_MEMBERS))
    suited = found.groupBy("user_id", "item_id").agg((F.max("tier") + support / (support + 1)).alias("score"))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "item_id")
    return (suited.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= n)
            .select("user_id", "rank", "item_id", "score"))

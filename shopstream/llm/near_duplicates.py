"""Near duplicates by MinHash signatures and a multi-index Hamming join.

A text is its set of word shingles. Its signature has ``CHUNKS`` x ``CHUNK`` symbols, each the
lowest hash of the set under one hash function; similar sets agree in most symbols. If two
signatures differ in fewer than 2 x ``CHUNKS`` places, one of the chunks has one error at most
(pigeonhole). So each chunk is indexed with each of its symbols left out, and all such pairs meet
under a common key. At similarity 0.8 one pair in 130 million shares no key, and fewer above it.

Pairs are not listed within a group. Each member of a key's group is first compared with the group's
lowest one, on the full sets; where that leaves several parts, with one picked per key. Then only
pairs that share a key but not yet a component are left to compare.

Each set also has a parity sketch: whether the number of its shingles in each of many buckets is odd or even, with two
buckets or more to a shingle. Two sets differ in at least as many shingles as buckets, which rules out most pairs just below
the wanted similarity without reading their texts, and never one at or above it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.hashes import ODD, ByteHashes, mixed_bits
from shopstream.llm.tables import schema_with, text_chunks
from shopstream.operators.components import connected_components
from shopstream.session import stored

#: A pair of similarity s is missed with probability (1 - s^CHUNK - CHUNK (1 - s) s^(CHUNK - 1))^CHUNKS.
CHUNKS = 14
CHUNK = 5
LEAST_BUCKETS = 512
#: Shingles in the sets that a task keeps at hand.
MOST_KEPT = 200_000

_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, CHUNKS * CHUNK, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_A_TO_Z = bytes(_LOWER)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its shingles of ``words`` words."""
    solid = np.zeros(len(data) + 2, np.int8)
    solid[1:-1] = ~_SPACE[data]
    step = np.diff(solid)
    cuts = np.zeros(len(data) + 1, bool)
    cuts[offsets] = True
    starts = np.flatnonzero((step == 1) | (cuts & (solid[1:] == 1)))
    ends = np.flatnonzero((step == -1) | (cuts & (solid[:-1] == 1)))
    sums = ByteHashes(_LOWER[data])
    hashes = mixed_bits(sums.of(starts, ends) + (ends - starts).astype(np.uint64))
    rolled = hashes
    for more in range(1, words):
        rolled = mixed_bits(rolled[:len(hashes) - more] * ODD + hashes[more:]) if len(hashes) > more else hashes[:0]
    bounds = np.searchsorted(starts, offsets)
    for first, last in zip(bounds[:-1], bounds[1:]):
        if last - first >= words:
            yield np.unique(rolled[first:last - words + 1])
        else:
            own = hashes[first:last]
            for i in range(1, len(own)):
                own = np.append(mixed_bits(own[:1] * ODD + own[1:2]), own[2:])
            yield own


def signature(shingles: np.ndarray) -> np.ndarray:
    """The lowest hash under each hash function, 32 bits each."""
    low = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 2048):
        part = shingles[start:start + 2048, None] * _FACTORS
        low = np.minimum(low, part.min(axis=0))
    return low >> np.uint64(32)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Whether each bucket holds an odd number of the set's shingles, 64 buckets to a long. The number of buckets is a power of two, so
    a sketch folds to one of half the size when its halves are laid over each other."""
    buckets = max(LEAST_BUCKETS, 2 << max(len(shingles) - 1, 1).bit_length())
    held = np.bincount((shingles >> np.uint64(32)).astype(np.int64) % buckets, minlength=buckets)
    return np.packbits(held.astype(np.uint8) & 1).view(np.int64)


def chunk_keys(symbols: np.ndarray) -> np.ndarray:
    """One key per chunk and left-out symbol, for signatures in rows."""
    parts = mixed_bits(symbols * ODD + np.arange(1, len(_FACTORS) + 1, dtype=np.uint64)).reshape(-1, CHUNKS, CHUNK)
    rest = parts.sum(axis=2, dtype=np.uint64)[:, :, None] - parts
    return mixed_bits(rest + np.arange(CHUNKS * CHUNK, dtype=np.uint64).reshape(CHUNKS, CHUNK)).reshape(len(symbols), -1)


def long_lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows)))


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """``docs`` (doc_id, text) as (doc_id, text_key, n_shingles, node, parity, keys). ``node`` stands for the
    set of shingles; texts without words have none."""
    schema = schema_with(docs, ["doc_id", "text_key"], "n_shingles long, node long, parity array<long>, keys array<long>")

    def sketch(batches):
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch):
                sizes, nodes, rows, parities = [], [], [], []
                for shingles in shingle_hashes(data, offsets, words):
                    sizes.append(len(shingles))
                    whole = mixed_bits(mixed_bits(shingles * ODD).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles)))
                    nodes.append(int(whole.view(np.int64)[0]) if len(shingles) else None)
                    rows.append(signature(shingles))
                    parities.append(parity_sketch(shingles))
                keys = chunk_keys(np.array(rows)).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(c).slice(first, end - first) for c in ("doc_id", "text_key")),
                    pa.array(sizes, type=pa.int64()), pa.array(nodes, type=pa.int64()),
                    long_lists(parities), long_lists(list(keys))],
                    names=schema.names)

    return docs.select("doc_id", "text_key", "text").mapInArrow(sketch, schema)


def shingle_set(text: str, words: int) -> set[tuple[bytes, ...]]:
    found = text.encode().translate(_A_TO_Z).split()
    if len(found) < words:
        return {tuple(found)} if found else set()
    return set(zip(*(found[i:] for i in range(words))))


def similar_pairs(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) of nodes whose full shingle sets share at least ``percent`` of their union.
    ``texts``: (node, text)."""
    first = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))

    def compare(batches):
        known: dict[int, set] = {}
        held = 0

        def known_set(node: int, text) -> set:
            nonlocal held
            if node not in known:
                found = shingle_set(text.as_py(), words)
                if held + len(found) > MOST_KEPT:
                    known.clear()
                    held = 0
                known[node], held = found, held + len(found)
            return known[node]

        for batch in batches:
            keep = []
            for a, b, text_a, text_b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), batch["text_a"], batch["text_b"]):
                x, y = known_set(a, text_a), known_set(b, text_b)
                both = len(x & y)
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, type=pa.bool_()))

    return pairs.join(second, "b").join(first, "a").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def may_be_similar(one: str, other: str, percent: int) -> Column:
    """Whether the sketches of two sets leave room for ``percent`` similarity. Sets of m and n shingles that differ in d
    have it if d * (100 + percent) <= (m + n) * (100 - percent). The larger of two sketches is folded once; if they are still
    unequal, the sizes alone bound the difference."""
    a, b = F.col(one), F.col(other)

    def folded(parity: Column) -> Column:
        half = (F.size(parity) / 2).cast("int")
        return F.zip_with(F.slice(parity, 1, half), F.slice(parity, half + 1, half), lambda x, y: x.bitwiseXOR(y))

    def odd(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda total, n: total + n)

    m, n = F.size(a["parity"]), F.size(b["parity"])
    apart = F.abs(a["n_shingles"] - b["n_shingles"])
    buckets = (F.when(m == n, odd(a["parity"], b["parity"])).when(m == 2 * n, odd(folded(a["parity"]), b["parity"]))
               .when(n == 2 * m, odd(a["parity"], folded(b["parity"]))).otherwise(0))
    room = (a["n_shingles"] + b["n_shingles"]) * (100 - percent)
    return (apart * (100 + percent) <= room) & (buckets * (100 + percent) <= room)


def unsettled(members: DataFrame, links: DataFrame) -> DataFrame:
    """The (key, node, part) of keys whose members the ``links`` leave in several parts."""
    parts = connected_components(links)
    placed = stored(members.select("key", "node").join(parts, "node", "left")
                    .select("key", "node", F.coalesce("component", "node").alias("part")), "placed")
    split = placed.groupBy("key").agg(F.min("part").alias("x"), F.max("part").alias("y")).filter("x <> y").select("key")
    return placed.join(split, "key")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): text_key (hash of the text), n_shingles, component_id (smallest doc_id that links lead to)
    and kept (the row's id is that one). A-Z count as a-z; words end at ASCII white space.

    Null texts and texts without words link with nothing. Rows with a null id get the component of
    their text, are never kept, and name no component. Rows with equal ids and texts are alike."""
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    rows = stored(sketches(keyed, words), "sketches")
    nodes = stored(rows.filter("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("lowest"), F.min("text_key").alias("text_key"),
        F.min(F.struct("parity", "n_shingles")).alias("sketch")), "nodes")
    indexed = rows.filter("node is not null").select(F.explode("keys").alias("key"), "node")
    shared = indexed.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low < high")
    members = stored(indexed.join(shared.select("key", "low"), "key").distinct(), "index-members")

    def near(pairs: DataFrame) -> DataFrame:
        """Pairs with sketches close enough to be worth a comparison in full."""
        known = nodes.select("node", "sketch")
        with_sketches = pairs.join(known.toDF("a", "sketch_a"), "a").join(known.toDF("b", "sketch_b"), "b")
        return with_sketches.filter(may_be_similar("sketch_a", "sketch_b", percent)).select("a", "b")

    firsts = stored(near(members.filter("node <> low").select(F.col("low").alias("a"), F.col("node").alias("b")).distinct()),
                    "first-pairs")
    wanted = members.select("node").distinct().join(nodes.select("node", "text_key"), "node")
    texts = stored(keyed.select("text_key", "text").join(wanted, "text_key").dropDuplicates(["node"]).select("node", "text"), "texts")
    links = stored(similar_pairs(firsts, texts, words, percent), "first-links")
    apart = unsettled(members, links)
    leaders = apart.groupBy("key").agg(F.min(F.struct(F.xxhash64("key", "node"), "node", "part")).alias("leader"))
    seconds = apart.join(leaders, "key").filter("part <> leader.part").select(
        F.greatest("node", "leader.node").alias("a"), F.least("node", "leader.node").alias("b")).distinct()
    links = links.union(stored(similar_pairs(stored(near(seconds), "second-pairs"), texts, words, percent), "second-links"))
    apart = unsettled(apart, links)
    # A pair may share many keys. It comes out under the lowest one only.
    own = apart.groupBy("node").agg(F.collect_set("key").alias("keys"))
    apart = stored(apart.join(own, "node").join(nodes.select("node", "sketch"), "node"), "unsettled-members")
    left, right = (apart.select("key", *(F.col(c).alias(f"{c}_{side}") for c in ("node", "part", "keys", "sketch"))) for side in "ab")
    lowest = F.array_min(F.array_intersect("keys_a", "keys_b"))
    rest = (left.join(right, (left["key"] == right["key"]) & (F.col("node_a") < F.col("node_b")) & (F.col("part_a") != F.col("part_b"))
                      & may_be_similar("sketch_a", "sketch_b", percent) & (lowest == left["key"]))
            .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")))
    more = similar_pairs(stored(rest, "other-pairs"), texts, words, percent)
    parts = connected_components(links.union(more))
    grouped = nodes.join(parts, "node", "left").select("node", "lowest", F.coalesce("component", "node").alias("part"))
    names = grouped.groupBy("part").agg(F.min("lowest").alias("component_id"))
    named = grouped.join(names, "part").select("node", "component_id")
    return rows.select("doc_id", "text_key", "n_shingles", "node").join(named, "node", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("component_id", F.when(F.col("node").isNull(), F.col("doc_id"))).alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def one_per_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs``, all columns, with one row of each group of near duplicates: that of the smallest doc_id.
    Texts without words form no groups and stay, except repeated rows. A group without any id keeps one row
    per text."""
    found = near_duplicates(docs.select("doc_id", "text"), words, percent)
    stay = found.filter(F.col("kept") | F.col("component_id").isNull()).select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    return (keyed.join(stay, keyed["doc_id"].eqNullSafe(stay["_id"]) & (keyed["_text_key"] == stay["_key"]))
            .dropDuplicates(["_id", "_key"]).select(*[keyed[c] for c in docs.columns]))

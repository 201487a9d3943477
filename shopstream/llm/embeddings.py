"""Near-duplicate vectors by an epsilon grid order join.

Vectors are scaled to length 1, so a cosine of ``cosine`` or more is a distance of ``epsilon`` or less.
They are sorted by the cells of a grid of that width on their leading principal dimensions, and cut
into blocks. Intervals of the sorted sequence form a tree: blocks, partitions, groups of partitions. The
join starts with the whole sequence and splits intervals into their parts, skipping two intervals as soon
as their bounding boxes are further apart than ``epsilon``. Only blocks that may be close are compared.

A block pair returns counts and one link per vector, not its pairs, so dense groups stay small. Blocks are read
again for each partition they are compared with, and never copied for each pair.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.tables import bounded_sample
from shopstream.operators.components import connected_components
from shopstream.session import stored

#: Vectors that the principal dimensions are fitted on, at most (about).
MAX_FITTED = 10_000
#: Principal dimensions used for the grid and the boxes.
LEADING = 8
BLOCK = 2000
FAN_OUT = 3  # bits: eight intervals make one of the next level


def leading_dimensions(vectors: np.ndarray) -> np.ndarray:
    """The principal directions of most variance, one per column."""
    centred = vectors - vectors.mean(axis=0) if len(vectors) else vectors
    return np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :LEADING]


def matrix(column, width: int) -> np.ndarray:
    """Unit vectors from an array column; shorter ones are filled up with zeros."""
    out = np.zeros((len(column), width))
    lengths = np.array([len(x) for x in column])
    flat = np.concatenate([x.values.to_numpy(zero_copy_only=False) for x in column]) if len(column) else np.zeros(0)
    out[np.arange(width) < lengths[:, None]] = flat
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def with_cells(vectors: DataFrame, directions: np.ndarray, epsilon: float) -> DataFrame:
    """Adds ``cell``: the vector's grid cell on the leading dimensions."""
    def place(batches):
        for batch in batches:
            cells = np.floor(matrix(batch["vector"], len(directions)) @ directions / epsilon).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells.tolist(), type=pa.list_(pa.int32()))],
                                             names=[*batch.schema.names, "cell"])

    return vectors.mapInArrow(place, vectors.withColumn("cell", F.array(F.lit(0))).schema)


def sorted_blocks(vectors: DataFrame, directions: np.ndarray) -> DataFrame:
    """Blocks of the sorted sequence: number (partition and place in it), ids, copies, unit vectors, and
    the bounds of their leading dimensions."""
    bounds = [f"{side}{i}" for side in ("low", "high") for i in range(directions.shape[1])]
    schema = "block long, nodes binary, copies binary, vectors binary, " + ", ".join(f"{c} double" for c in bounds)

    def cut(batches):
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                x = matrix(part["vector"], len(directions))
                shadow = x @ directions
                values = [number, part["node"].to_numpy().tobytes(), part["copies"].to_numpy().tobytes(), x.tobytes(),
                          *shadow.min(axis=0).tolist(), *shadow.max(axis=0).tolist()]
                yield pa.RecordBatch.from_arrays([pa.array([v]) for v in values], names=["block", "nodes", "copies", "vectors", *bounds])
                number += 1

    return vectors.orderBy("cell", "node").mapInArrow(cut, schema)


def close_blocks(boxes: DataFrame, leading: int, epsilon: float) -> DataFrame:
    """Pairs of blocks (a <= b) whose boxes are within ``epsilon``, found from the root of the interval tree down."""
    bounds = [F.min(f"low{i}").alias(f"low{i}") for i in range(leading)] + [F.max(f"high{i}").alias(f"high{i}") for i in range(leading)]
    levels = [boxes.withColumn("up", F.shiftright("block", 32))]
    while True:
        above = levels[-1].groupBy("up").agg(*bounds).withColumnRenamed("up", "block")
        above = above.withColumn("up", F.shiftright("block", FAN_OUT))
        levels.append(above)
        if above.agg(F.countDistinct("up")).first()[0] <= 1:
            break
    pairs = levels[-1].select(F.col("up").alias("a"), F.col("up").alias("b")).distinct()
    for level in reversed(levels):
        one, other = (level.select([F.col(c).alias(f"{c}_{side}") for c in level.columns]) for side in "ab")
        gap = reduce(lambda x, y: x + y, [F.pow(F.greatest(
            F.lit(0.0), F.col(f"low{i}_a") - F.col(f"high{i}_b"), F.col(f"low{i}_b") - F.col(f"high{i}_a")), 2) for i in range(leading)])
        pairs = (pairs.join(one, F.col("a") == F.col("up_a")).join(other, (F.col("b") == F.col("up_b")) & (gap <= epsilon ** 2 + 1e-9)
                                                                   & (F.col("block_a") <= F.col("block_b")))
                 .select(F.col("block_a").alias("a"), F.col("block_b").alias("b")))
    return pairs


def block_links(x: np.ndarray, y: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``x`` and ``y`` with that cosine or more. Rows that are far from all others in single precision, its error
    allowed for, are not compared in double precision."""
    near = x.astype(np.float32) @ y.astype(np.float32).T >= cosine - (x.shape[1] + 8) * 2.0 ** -23
    rows, others = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
    i, j = np.nonzero(x[rows] @ y[others].T >= cosine)
    return rows[i], others[j]


def joined_blocks(pairs: DataFrame, blocks: DataFrame, cosine: float, width: int) -> DataFrame:
    """(node, links, other): per block pair and vector with links, how many vectors it links with there,
    copies counted, and its lowest neighbour or that one's in the pair."""
    data = blocks.select("block", "nodes", "copies", "vectors")
    one, other = (data.select([F.col(c).alias(f"{c}_{side}") for c in data.columns]) for side in "ab")

    def compare(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                nodes, copies, x, same = [], [], [], batch["block_a"][row].as_py() == batch["block_b"][row].as_py()
                for side in "ab":
                    nodes.append(np.frombuffer(batch[f"nodes_{side}"][row].as_py(), np.int64))
                    copies.append(np.frombuffer(batch[f"copies_{side}"][row].as_py(), np.int64))
                    x.append(np.frombuffer(batch[f"vectors_{side}"][row].as_py()).reshape(-1, width))
                i, j = block_links(*x, cosine)
                if same:
                    i, j = i[i != j], j[i != j]
                if not len(i):
                    continue
                counts = np.bincount(i, copies[1][j], len(nodes[0])), np.bincount(j, copies[0][i], len(nodes[1]))
                names = nodes[0].copy(), nodes[1].copy()
                while True:
                    before = names[0].copy(), names[1].copy()
                    np.minimum.at(names[0], i, names[1][j])
                    np.minimum.at(names[1], j, names[0][i])
                    if all(map(np.array_equal, before, names)):
                        break
                for side in (0,) if same else (0, 1):
                    hit = counts[side] > 0
                    yield pa.RecordBatch.from_arrays([pa.array(nodes[side][hit]), pa.array(counts[side][hit].astype(np.int64)),
                                                      pa.array(names[side][hit])], names=["node", "links", "other"])

    partners = pairs.groupBy("a").agg(F.collect_list("b").alias("partners"))
    # A Cartesian product reads partitions again where a join on the pairs would shuffle two blocks for each of them.
    return (one.join(partners, F.col("block_a") == F.col("a")).hint("shuffle_replicate_nl")
            .join(other, F.array_contains("partners", F.col("block_b"))).drop("a", "partners")
            .mapInArrow(compare, "node long, links long, other long"))


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding): n_links (other vectors with that cosine or more),
    component_id (smallest vec_id that links lead to) and kept (the row's id is that one).

    Null or zero vectors and those with null or non-finite parts link with nothing. Equal vectors
    are compared once and counted as often as they occur. Shorter vectors count as filled up
    with zeros. Rows with a null id link like others but name no component and are never kept."""
    v = F.col("embedding").cast("array<double>")
    usable = F.coalesce(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
                        & F.exists(v, lambda x: x != 0), F.lit(False))
    rows = stored(vectors.select("vec_id", F.when(usable, v).alias("vector")).withColumn(
        "node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector"))), "vectors")
    distinct = stored(rows.filter("node is not null").groupBy("node").agg(
        F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("lowest"), F.min("vector").alias("vector")), "distinct-vectors")
    width = distinct.agg(F.max(F.size("vector"))).first()[0]
    if width is None:
        found = rows.select(F.lit(None).cast("long").alias("node"), F.lit(None).cast("long").alias("links"),
                            F.lit(None).cast("long").alias("other")).limit(0)
    else:
        epsilon = math.sqrt(2 - 2 * cosine)
        sample = bounded_sample(distinct.select("node", "vector"), "node", MAX_FITTED, "directions").toArrow()["vector"]
        directions = leading_dimensions(matrix(sample.combine_chunks(), width))
        blocks = stored(sorted_blocks(with_cells(distinct.select("node", "copies", "vector"), directions, epsilon), directions), "vector-blocks")
        close = close_blocks(blocks.drop("nodes", "copies", "vectors"), directions.shape[1], epsilon)
        found = stored(joined_blocks(close, blocks, cosine, width), "vector-links")
    parts = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    grouped = (distinct.select("node", "copies", "lowest").join(counts, "node", "left").join(parts, "node", "left")
               .withColumn("part", F.coalesce("component", "node")))
    names = grouped.groupBy("part").agg(F.min("lowest").alias("component_id"))
    named = grouped.join(names, "part").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.select("vec_id", "node").join(named, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", F.when(F.col("node").isNull(), F.col("vec_id"))).alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))

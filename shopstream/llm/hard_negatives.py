"""Hard negatives for training on vectors, with score bounds from a spanning tree of the anchors.

An anchor's positives are the rows of its label that score highest with it. Hard negatives are rows of other
labels that score almost as high as a positive, but no higher.

Anchors are compared with all rows, in chunks of both. Within a chunk the anchors are linked by a minimum spanning
tree. A row's score with an anchor is its score with the parent anchor, plus or minus the length of the edge
times the row's norm. Only rows whose bounds reach into the wanted window are scored again. Edges too long to rule
anything out are cut, and the anchors left without a parent are scored in one matrix product.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.session import stored

ANCHORS_AT_ONCE = 512
ROWS_AT_ONCE = 8192
#: Chunks of anchors that a task compares with its rows.
CHUNKS_PER_TASK = 4
#: An edge is of use if it is shorter than this share of the anchor's norm.
USEFUL_EDGE = 0.5


def spanning_forest(anchors: np.ndarray) -> list[tuple[int, int, float]]:
    """(anchor, parent, edge length) in an order that puts parents first; -1 stands for no parent."""
    norms = np.linalg.norm(anchors, axis=1)
    nearest, length = np.full(len(anchors), -1), np.full(len(anchors), np.inf)
    waiting, out = np.ones(len(anchors), bool), []
    for _ in range(len(anchors)):
        at = int(np.where(waiting, length, np.inf).argmin()) if out else 0
        waiting[at] = False
        useful = length[at] < USEFUL_EDGE * norms[at]
        out.append((at, int(nearest[at]) if useful else -1, float(length[at])))
        gap = np.linalg.norm(anchors - anchors[at], axis=1)
        closer = gap < length
        nearest[closer], length[closer] = at, gap[closer]
    return out


def bounded_scores(anchors: np.ndarray, rows: np.ndarray,
                   reach: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(anchor, row numbers, their scores) per anchor, for the rows that ``reach`` picks by the lowest and highest
    score that they can have with it."""
    forest, norms = spanning_forest(anchors), np.linalg.norm(rows, axis=1)
    roots = [at for at, parent, _ in forest if parent < 0]
    known = {at: (scores, np.zeros(len(rows))) for at, scores in zip(roots, anchors[roots] @ rows.T)}
    children = np.bincount([parent for _, parent, _ in forest if parent >= 0], minlength=len(anchors))
    for at, parent, length in forest:
        if parent >= 0:
            score, error = known[parent]
            known[at] = score, error + length * norms * (1 + 1e-9) + 1e-6
            children[parent] -= 1
            if not children[parent]:
                del known[parent]
        score, error = known[at]
        picked = np.flatnonzero(reach(at, score - error, score + error))
        if parent >= 0:
            score = score.copy()
            score[picked], error[picked] = rows[picked] @ anchors[at], 0
            known[at] = score, error
        yield at, picked, score[picked]
        if not children[at]:
            del known[at]


def lowest_of_top(values: np.ndarray, n: int) -> float:
    return float(np.partition(values, len(values) - n)[len(values) - n]) if len(values) >= n else -math.inf


def top_rows(picked: np.ndarray, scores: np.ndarray, ids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` highest scores among ``picked`` rows, ties by smaller id."""
    high = scores >= lowest_of_top(scores, n)
    picked, scores = picked[high], scores[high]
    order = np.lexsort((ids[picked], -scores))[:n]
    return ids[picked[order]], scores[order]


def chunk_row(table: pa.Table | pa.RecordBatch, names: list[str]) -> pa.RecordBatch:
    """One table row with the values of each column of ``table``, laid end to end, as bytes."""
    columns = [table.column(name) for name in names]
    columns = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in columns]
    values = [(c.flatten() if pa.types.is_list(c.type) else c).to_numpy(zero_copy_only=False).tobytes() for c in columns]
    return pa.RecordBatch.from_arrays([pa.array([v], type=pa.binary()) for v in values], names=names)


def anchor_chunks(anchors: DataFrame) -> DataFrame:
    """``anchors`` in chunks of neighbours: sorted by vector, so that equal and close ones can share an edge."""
    names = anchors.columns

    def cut(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, ANCHORS_AT_ONCE):
                yield chunk_row(batch.slice(start, ANCHORS_AT_ONCE), names)

    return anchors.orderBy("vector", "vec_id").mapInArrow(cut, ", ".join(f"{c} binary" for c in names))


def row_chunks(rows: DataFrame, n_chunks: int) -> DataFrame:
    """``rows`` dealt to ``n_chunks`` chunks of about equal size by their ids."""
    names = rows.columns

    def gather(key: tuple, table: pa.Table) -> pa.Table:
        row = chunk_row(table, names)
        return pa.Table.from_arrays([pa.array([key[0].as_py()], type=pa.int64()), *row.columns], names=["chunk", *names])

    chunk = F.pmod(F.xxhash64("vec_id"), F.lit(n_chunks)).alias("chunk")
    return rows.select(chunk, *names).groupBy("chunk").applyInArrow(
        gather, "chunk long, " + ", ".join(f"{c} binary" for c in names))


def compared(anchors: DataFrame, rows: DataFrame, n_tasks: int, width: int, compare, names: list[str]) -> DataFrame:
    """Columns ``names`` (long) of what ``compare`` yields for each chunk of anchors with each chunk of rows. Anchors are dealt
    to ``n_tasks`` partitions, and each of them meets each partition of rows in a task of its own: no chunk is copied for
    its partners, nor sent to all."""
    pairs = (rows.select(F.struct("vec_id", "label", "vector").alias("rows")).hint("shuffle_replicate_nl")
             .crossJoin(anchors.select(F.struct("*").alias("anchors")).repartition(n_tasks)))

    def unpacked(chunk: dict) -> dict[str, np.ndarray]:
        out = {name: np.frombuffer(value, np.float64 if name == "vector" else np.int64) for name, value in chunk.items()}
        return {name: value.reshape(-1, width) if name == "vector" else value for name, value in out.items()}

    def run(batches):
        for batch in batches:
            for one, other in zip(batch["anchors"], batch["rows"]):
                found = [np.concatenate(values).astype(np.int64) for values in zip(*compare(unpacked(one.as_py()), unpacked(other.as_py())))]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(values) for values in found], names=names)

    return pairs.select("anchors", "rows").mapInArrow(run, ", ".join(f"{name} long" for name in names))


def best_positives(anchors: DataFrame, rows: DataFrame, n_tasks: int, width: int, n: int) -> DataFrame:
    """(anchor_id, positive_id, positive_score): the ``n`` other rows of the anchor's label that score highest."""
    def compare(one, other):
        def may_be_best(at, low, high):
            own = (other["label"] == one["label"][at]) & (other["vec_id"] != one["vec_id"][at])
            return own & (high >= lowest_of_top(low[own], n))

        for at, picked, scores in bounded_scores(one["vector"], other["vector"], may_be_best):
            ids, scores = top_rows(picked, scores, other["vec_id"], n)
            yield np.full(len(ids), one["vec_id"][at]), ids, scores

    found = compared(anchors, rows, n_tasks, width, compare, ["anchor_id", "positive_id", "positive_score"])
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    return found.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= n).drop("_rank")


def best_negatives(anchors: DataFrame, rows: DataFrame, n_tasks: int, width: int, most: int, n: int, percent: int) -> DataFrame:
    """The ``n`` highest rows of other labels within ``percent`` to 100 percent of each positive's score. ``anchors`` have
    ``positives`` and ``limits``: ids and scores of up to ``most`` positives, filled up with the last one."""
    def compare(one, other):
        positives, limits = one["positives"].reshape(-1, most), one["limits"].reshape(-1, most)

        def may_be_in_a_window(at, low, high):
            wanted = np.zeros(len(low), bool)
            foreign = other["label"] != one["label"][at]
            for limit in np.unique(limits[at]):
                least = percent * limit / 100 - 1e-6 * abs(limit)
                sure = foreign & (low >= percent * limit / 100) & (high <= limit)
                wanted |= foreign & (low <= limit) & (high >= max(least, lowest_of_top(low[sure], n)))
            return wanted

        for at, picked, scores in bounded_scores(one["vector"], other["vector"], may_be_in_a_window):
            scores = scores.astype(np.int64)
            for place in range(most):
                positive, limit = positives[at, place], limits[at, place]
                if place and positive == positives[at, place - 1]:
                    break
                inside = (percent * limit <= 100 * scores) & (scores <= limit)
                ids, found = top_rows(picked[inside], scores[inside], other["vec_id"], n)
                yield tuple(np.full(len(ids), v) for v in (one["vec_id"][at], positive, limit)) + (ids, found)

    found = compared(anchors, rows, n_tasks, width, compare,
                     ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                   steps: int = 256) -> DataFrame:
    """Per anchor and positive, up to ``negatives`` rows of other labels that score from ``percent`` to 100 percent of the positive:
    anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score. Ties go to the smaller id.

    ``vectors``: vec_id, label and embedding; ``is_anchor`` picks the anchors among them. A score is the inner product of
    vectors whose parts are rounded down to whole ``steps``-ths and counted in these, so it is a whole number and the same in any order
    of addition (exact up to 2^53). Rows without id, label or vector, or with null or non-finite parts, take no part. Shorter
    vectors count as filled up with zeros. Of rows with the same id, the lowest one counts. Anchors without
    positives or negatives have no row."""
    v = F.col("embedding").cast("array<double>")
    usable = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    whole = F.transform(v, lambda x: x * steps - F.pmod(x * steps, F.lit(1.0)))
    rows = (vectors.filter(usable & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
            .select(F.col("vec_id").cast("long"), is_anchor.alias("anchor"), F.col("label").cast("long").alias("label"), whole.alias("vector"))
            .groupBy("vec_id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("vec_id", "row.*"))
    rows = stored(rows, "labelled-vectors")
    total, n_anchors, width = rows.agg(F.count(F.lit(1)), F.count_if("anchor"), F.max(F.size("vector"))).first()
    n_chunks, n_tasks, width = -(-total // ROWS_AT_ONCE) or 1, -(-n_anchors // (ANCHORS_AT_ONCE * CHUNKS_PER_TASK)) or 1, width or 1
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))).alias("vector")
    rows = rows.select("vec_id", "label", filled, "anchor")
    anchors = rows.filter("anchor").drop("anchor")
    chunks = stored(row_chunks(rows.drop("anchor"), n_chunks), "vector-chunks")
    found = stored(best_positives(anchor_chunks(anchors), chunks, n_tasks, width, positives), "positives")
    best = found.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("positive_score")).alias("below"), F.col("positive_id").alias("id")))).alias("best"))

    def of_each(field):
        return F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda i: field(F.col("best")[F.least(i, F.size("best") - 1)]))

    wanted = anchors.join(best, anchors["vec_id"] == best["anchor_id"]).select(
        "vec_id", "label", "vector", of_each(lambda b: b["id"]).alias("positives"), of_each(lambda b: -b["below"]).alias("limits"))
    return best_negatives(anchor_chunks(wanted), chunks, n_tasks, width, positives, negatives, percent).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")

"""Mixing sources to target weights by exponential-key sampling without replacement.

Each source gets a word budget. Whole passes over a source (epochs) are taken first; the
rest of its budget goes to documents in the order of exponential keys -ln(u) / weight,
smallest first, so better documents are likelier to be taken once more. Budgets are met
by prefix sums over that order.

The keys are handled as v = u ** (1 / weight), largest first, which is the same order.
With weights from 1 to ``MAX_WEIGHT`` the density of v never exceeds ``MAX_WEIGHT``, so
equal-width slices of v hold a bounded number of documents, and the prefix sums run slice by slice,
however large a source is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.session import stored

MAX_WEIGHT = 4.0
MAX_EPOCHS = 3
DOCS_PER_SLICE = 4_000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; null text has none."""
    gaps = F.regexp_replace(F.coalesce(text, F.lit("")), WORD, "x")
    return F.length(F.translate(gaps, " \t\n\u000b\f\r", "")).cast("long")


def text_weight(text: Column) -> Column:
    """A document's quality weight, 1 to ``MAX_WEIGHT``: falls with the share of markup
    symbols, reaching 1 at one symbol in ten characters. Empty or null text weighs 1."""
    n = F.length(text)
    symbols = n - F.length(F.translate(text, "#*$%&|<>", ""))
    share = F.when(n > 0, symbols / n).otherwise(F.lit(1.0))
    return F.coalesce(1 + (MAX_WEIGHT - 1) * F.greatest(F.lit(0.0), 1 - 10 * share), F.lit(1.0))


def cycled_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """Sources in code-point order, null last, with ``weights`` repeating."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    table = F.array(*[F.lit(float(w)) for w in weights])
    return sources.select("source", F.element_at(table, (place % len(weights) + 1).cast("int")).alias("share"))


def source_targets(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Adds ``target`` to (source, source_size, share): the total size dealt by share, no
    source above ``max_epochs`` times its size, the excess dealt to the others by share.

    That is one common level L with target = min(cap, L * share): a source is at its cap if its
    cap per share lies below the level that all not yet capped sources would have."""
    cap = F.col("source_size") * float(max_epochs)
    order = Window.orderBy((cap / F.col("share")).asc(), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(whole) - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
             / F.sum("share").over(after))
    ranked = sources.withColumn("_level", level).withColumn("_capped", cap <= F.col("_level") * F.col("share"))
    final = F.min(F.when(~F.col("_capped"), F.struct(cap / F.col("share"), F.col("_level")))).over(whole)
    return (ranked.withColumn("_final", final["_level"])
            .withColumn("target", F.when(F.col("_capped"), cap)
                        .otherwise(F.least(cap, F.col("_final") * F.col("share"))))
            .drop("_level", "_capped", "_final"))


def mix_sources(docs: DataFrame, weights: list[float], weight: Column | None = None,
                seed: int = 1) -> DataFrame:
    """How often the mix takes each document: doc_id, text_key (hash of the text), source,
    size (words), source_size, target, copies, taken (size x copies).

    A document on the edge of its source's budget is taken if at least half of it fits, so
    the words taken differ from the target by half a document at most. No document is taken more than
    ``MAX_EPOCHS`` times. Rows equal in doc_id and text share one decision. Null sources
    form a source of their own; null or empty texts have size 0 and are taken with the whole passes."""
    weight = text_weight(F.col("text")) if weight is None else weight
    text_key = F.xxhash64(F.col("text"))
    u = (F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id"), text_key), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    sized = stored(docs.select("doc_id", "source", text_key.alias("text_key"), word_count(F.col("text")).alias("size"),
                               F.pow(u, 1 / weight).alias("v")), "mix-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_docs"))
    shares = cycled_weights(sources, weights)
    targets = source_targets(sources.join(shares, sources["source"].eqNullSafe(shares["source"]))
                             .drop(shares["source"]))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(1))
    budgets = targets.select(
        F.col("source").alias("_source"), "source_size", "target", epochs.cast("long").alias("_epochs"),
        (F.col("target") - epochs * F.col("source_size")).alias("_rest"),
        F.ceil(F.col("source_docs") / DOCS_PER_SLICE).alias("_slices"))
    placed = (sized.join(budgets, sized["source"].eqNullSafe(budgets["_source"]))
              .withColumn("_slice", F.floor(F.col("v") * F.col("_slices"))))
    slices = placed.groupBy("_source", "_slice").agg(F.sum("size").alias("_slice_size"))
    earlier = Window.partitionBy("_source").orderBy(F.col("_slice").desc())
    starts = slices.select(F.col("_source").alias("_s"), F.col("_slice").alias("_k"),
                           (F.sum("_slice_size").over(earlier) - F.col("_slice_size")).alias("_start"))
    peers = (Window.partitionBy("_source", "_slice").orderBy(F.col("v").desc(), "doc_id", "text_key"))
    reached = F.sum("size").over(peers.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    ordered = placed.withColumn("_reached", reached)
    with_start = ordered.join(
        starts, ordered["_source"].eqNullSafe(starts["_s"]) & (ordered["_slice"] == starts["_k"]))
    extra = F.col("_start") + F.col("_reached") - F.col("size") / 2 <= F.col("_rest")
    copies = F.col("_epochs") + (extra & (F.col("_rest") > 0)).cast("long")
    return with_start.select("doc_id", "text_key", "source", "size", "source_size", "target",
                             copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: list[float], seed: int = 1) -> DataFrame:
    """The mix itself: every row of ``docs``, all columns kept, as often as it is taken."""
    plan = mix_sources(docs, weights, seed=seed).filter("copies > 0")
    plan = plan.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(F.max("copies").alias("_copies"))
    keyed = docs.withColumn("_text_key", F.xxhash64(F.col("text")))
    return (keyed.join(plan, keyed["doc_id"].eqNullSafe(plan["_id"]) & (keyed["_text_key"] == plan["_key"]))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
            .select(*[keyed[c] for c in docs.columns]))

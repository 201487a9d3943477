"""The operators applied to a folder of tables, one function per job.

Each takes ``(spark, tables_dir)``, works on every row and whole text of its table, and
returns one row per input row.
"""

from __future__ import annotations

import os
import zlib
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import (
    alignment, byte_bpe, compression, embeddings, language, mixing, near_duplicates, packing, quality_rules, repeats,
    sharding, toxicity)
from shopstream.llm.tables import bounded_sample, even_sample, in_fold, read_table, schema_with

SHARDS = 40
REPEAT_BYTES = 400
SOURCE_WEIGHTS = [1.0, 2.0, 3.0]
#: Scores from this one on predict label 1.
PREDICT_FROM = 0.3


def _training_rows(docs: DataFrame, labels: DataFrame, label: str, held_out: Column, max_rows: int,
                   sample=bounded_sample):
    """Texts and labels of a bounded sample of the labelled documents outside the held-out
    fold, in the order of their ids. The sample's labels are few enough to broadcast. ``sample`` draws them from (doc_id, _label)."""
    known = labels.filter(~held_out).groupBy("doc_id").agg(F.min(label).alias("_label")).dropna()
    chosen = sample(known, "doc_id", max_rows, label)
    rows = (docs.join(F.broadcast(chosen), "doc_id").filter(F.col("text").isNotNull())
            .select("doc_id", "text", "_label").toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")]))
    return rows["text"].to_pylist(), rows["_label"].to_pylist()


def _prediction(rows: DataFrame, held_out: Column) -> DataFrame:
    return rows.select("doc_id", held_out.alias("held_out"), "score",
                       (F.col("score") >= PREDICT_FROM).cast("int").alias("predicted"),
                       *[c for c in rows.columns if c not in ("doc_id", "score")])


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics per document and whether the rules keep it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return (quality_rules.judge_documents(docs, read_table(spark, tables_dir, "labels"))
            .select("doc_id", *quality_rules.FEATURES, "base_failed", "kept"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score per document, with the sentences that cause it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = toxicity.fit(*_training_rows(docs, read_table(spark, tables_dir, "labels"), "toxic",
                                         held_out, toxicity.MAX_TRAINING_ROWS))
    return _prediction(toxicity.score_toxicity(docs, model), held_out)


def document_quality_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability per document that its text is good, by compression."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    model = compression.fit(*_training_rows(docs, read_table(spark, tables_dir, "labels"), "quality",
                                            held_out, compression.MAX_TRAINING_ROWS))
    return _prediction(compression.score_documents(docs, model).drop("text"), held_out)


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language per document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    labels = docs.filter(F.col("lang").isNotNull())
    texts, langs = _training_rows(docs.drop("lang"), labels, "lang", held_out, language.MAX_TRAINING_ROWS,
                                  partial(even_sample, "_label"))
    found = language.identify(docs.select("doc_id", "text"), language.fit(texts, langs))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from each document by a mix of sources with weights 1, 2, 3 in turn."""
    mix = mixing.mix_sources(read_table(spark, tables_dir, "documents"), SOURCE_WEIGHTS)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot per document; the shards' row counts differ by one at most."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.assign_shards(rows, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def token_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every text encoded to token ids and decoded again: counts and digests of both."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = byte_bpe.encode_documents(docs, ranks).drop("text")
    both = byte_bpe.decode_documents(coded, ranks)
    return both.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses when strings of 400 bytes that occur twice are removed."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeats.repeat_report(docs, REPEAT_BYTES)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80% of their word pairs, and the one that stays."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicates(docs, words=2, percent=80).drop("text_key")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors with a cosine of 0.95 or more, grouped, and the one of each group that stays."""
    return embeddings.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"), cosine=0.95)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where the pieces of each document lie in training sequences of 1024 tokens, with a checksum of their ids."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"), vocabulary)
    schema = schema_with(pieces, ["doc_id", "start"], "length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")

    def digest(batches):
        for batch in batches:
            ids = [row.values.to_numpy().astype("<u4") for row in batch["token_ids"]]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], batch["start"], pa.array(map(len, ids), type=pa.int64()), pa.array(map(zlib.crc32, ids), type=pa.int64()),
                *(batch[c] for c in ("doc_tokens", "sequence_id", "offset"))], names=schema.names)

    return pieces.mapInArrow(digest, schema)


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer correspond in each document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return alignment.align_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"),
                                     os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))

"""From raw documents to training tokens, in five stages.

``run(spark, tables_dir)`` applies ``STAGES`` in order to the table ``documents``. Each stage is a function of
``(spark, docs, tables_dir)``; its result is written to the shared folder and read again as the next
one's ``docs``. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import byte_bpe, mixing, near_duplicates, quality_rules, repeats
from shopstream.llm.tables import read_table
from shopstream.session import stored

#: Passages of this many words or more that occur twice are cut out.
PASSAGE_WORDS = 51
SOURCE_WEIGHTS = [1.0, 2.0, 3.0]


def drop_bad_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    labels = read_table(spark, tables_dir, "labels")
    return quality_rules.judge_documents(docs, labels, keep_text=True).filter("kept").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return near_duplicates.one_per_group(docs, words=5, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the passages that occur more than once."""
    cut = repeats.remove_repeated_words(docs, PASSAGE_WORDS)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs, SOURCE_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids per document, and whether they decode to its text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coded = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, ranks), ranks)
    return coded.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"),
                        (F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("intact"))


STAGES = [
    ("quality_rules", drop_bad_documents),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tokens of the whole pipeline over ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs

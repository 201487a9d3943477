"""The jobs over table folders: columns and types, one row per document or vector, and the pipeline from end to end."""

import os

import pytest

import corpus_pipeline
from shopstream.llm import queries

PREDICTION = "doc_id bigint, held_out boolean, score double, predicted int"
JOBS = {
    "repeated_passages": "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    "document_quality_rules": "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
                              "n_repeat_words bigint, base_failed boolean, kept boolean",
    "document_toxicity": PREDICTION,
    "source_mix": "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    "document_shards": "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int",
    "document_language": "doc_id bigint, held_out boolean, lang_pred string, score double",
    "document_quality_score": PREDICTION,
    "token_round_trip": "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    "near_duplicate_documents": "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    "near_duplicate_embeddings": "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    "aligned_tokens": "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string",
}


@pytest.mark.parametrize("name", JOBS)
def test_columns_and_rows(spark, data_dir, name):
    tables = os.path.join(data_dir, "odd")
    found = getattr(queries, name)(spark, tables)
    assert JOBS[name] in ", ".join(f"{column} {kind}" for column, kind in found.dtypes)
    source = "embeddings" if "embeddings" in name else "documents"
    assert found.count() == spark.read.parquet(f"{tables}/{source}.parquet").count()
    if "score double" in JOBS[name]:
        assert found.filter("score is null or score < 0 or score > 1").count() == 0
    if "predicted int" in JOBS[name]:
        assert found.filter("predicted <> int(score >= 0.3)").count() == 0
        folds, fold = (4, 2) if name == "document_toxicity" else (5, 0)
        assert found.filter(f"held_out <> (crc32(string(doc_id)) % {folds} = {fold})").count() == 0


def test_packed_documents_name_every_document(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    found = queries.packed_documents(spark, tables)
    assert [kind for _, kind in found.dtypes] == ["bigint"] * 7
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id").distinct()
    assert found.select("doc_id").distinct().count() == docs.count()


def test_pipeline_from_documents_to_tokens(spark, data_dir):
    tokens = corpus_pipeline.run(spark, os.path.join(data_dir, "odd")).cache()
    assert tokens.count() > 0 and tokens.filter("not intact or n_tokens <> size(token_ids)").count() == 0

"""Each operator on small built rows: against brute force, an exact round trip or known labels, with
null, empty and repeated texts, an empty table, and extra columns. All texts are made up for the tests."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shopstream.llm import (byte_bpe, compression, embeddings, language, mixing, near_duplicates, quality_rules,
                            repeats, sharding, toxicity)
from shopstream.llm.tables import even_sample

SCHEMA = "doc_id long, text string, source string, score string"


def words(rng, n, alphabet="abcdefgh"):
    return [("".join(rng.choices(alphabet, k=rng.randint(2, 7)))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Random texts with copies, edited copies, a shared passage, and odd rows."""
    rng = random.Random(5)
    base = [words(rng, rng.randint(60, 200)) for _ in range(25)]
    passage = " ".join(words(rng, 90))
    texts = [" ".join(w) for w in base] + [" ".join(base[0]), " ".join(base[1]).upper()]
    for at in range(4):
        edited = list(base[at])
        edited[10 * at + 3] = "zzz"
        texts.append(" ".join(edited))
    texts += [f"{' '.join(words(rng, 40))} {passage}\n{' '.join(words(rng, 30))}é" for _ in range(4)]
    texts += [None, "", " \n ", "one", "One", "ab " * 400, "é" * 300]
    out = [(i, t, f"s{i % 3}" if i % 7 else None, "x") for i, t in enumerate(texts)]
    return [*out, out[3], out[3], (None, texts[5], "s1", "x"), (None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_bytes_match_brute_force(docs, rows):
    length, seen = 120, {}
    raws = [(row[1] or "").encode() for row in rows]
    for raw in raws:
        for i in range(len(raw) - length + 1):
            seen[raw[i:i + length]] = seen.get(raw[i:i + length], 0) + 1
    expected = []
    for (doc_id, *_), raw in zip(rows, raws):
        gone = np.zeros(len(raw) + 1, bool)
        for i in range(len(raw) - length + 1):
            if seen[raw[i:i + length]] > 1:
                gone[i:i + length] = True
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        spans = int((np.diff(np.concatenate([[False], gone]).astype(int)) == 1).sum())
        expected.append((doc_id, len(raw), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    report = repeats.repeat_report(docs, length).collect()
    assert all(len(r["text"].encode()) - r["n_bytes"] + r["n_removed"] in range(4 * r["n_spans"] + 1) for r in report)
    found = [tuple(r)[:5] for r in report]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_crowded_anchors_give_the_same_spans(docs):
    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    few, many = ({r["text_key"]: repeats.merged([s.asDict() for s in r["spans"]])
                  for r in repeats.repeated_spans(keyed, 120, limit).collect()} for limit in (1, 20_000))
    assert few == many and few


def test_removing_repeats_keeps_rows_columns_and_characters(docs, none):
    clashing = docs.withColumns({"spans": F.lit(7), "text_key": F.col("doc_id"), "row": F.lit("x")})
    cut = repeats.remove_repeats(clashing, 120)
    assert cut.columns == clashing.columns and cut.count() == docs.count()
    assert cut.filter("spans = 7 and text_key <=> doc_id and row = 'x'").count() == docs.count()
    assert "é" in "".join(r["text"] or "" for r in cut.collect())
    assert repeats.remove_repeats(none, 120).count() == 0


def test_repeat_groups_name_all_occurrences():
    texts = [b"xxabcdefgh1", b"yyabcdefgh2", b"zyabcdefgh3"]
    groups = list(repeats.repeat_groups([t[:4][::-1] for t in texts], [t[4:] for t in texts], 6))
    assert {(left + right, tuple(sorted(members))) for left, right, members, _ in groups} == {(8, (0, 1, 2))}


def test_rare_labels_stay_in_an_even_sample(spark):
    rows = spark.range(100_000).selectExpr("id", "CASE WHEN id % 20000 = 3 THEN 'rare' WHEN id % 3 = 0 THEN 'a' ELSE 'b' END AS lang")
    drawn = {r["lang"]: r["count"] for r in even_sample("lang", rows, "id", 3000, "x").groupBy("lang").count().collect()}
    assert drawn["rare"] == 5 and all(850 < drawn[label] < 1150 for label in "ab")


def test_binomial_bound_and_cutoffs():
    assert quality_rules.upper_bound(0, 100, 0.05) == pytest.approx(1 - 0.05 ** 0.01, rel=1e-6)
    assert quality_rules.upper_bound(3, 3, 0.05) == 1.0
    good, bad = [0] * 101, [0] * 101
    good[5], bad[60] = 5000, 400
    assert 5 <= quality_rules.choose_cutoff(good, bad, 0.01, 0.01) < 60
    assert quality_rules.choose_cutoff([0] * 101, bad, 0.01, 0.01) == 100


def test_text_features():
    assert quality_rules.text_features("a b c a b c d\nx#\n\nx#") == (9, 11, 2, 1, 6)
    assert quality_rules.text_features(None) == (0, 0, 0, 0, 0)


def test_quality_rules_reject_symbols_and_keep_good_texts(spark, none):
    rng = random.Random(1)
    texts = [(i, " ".join(w + "#%" * (i % 10 == 0) for w in words(rng, 60, "abcdefghijklmnop"))) for i in range(6000)]
    labels = spark.createDataFrame([(i, int(i % 10 != 0)) for i, _ in texts], "doc_id long, quality int")
    made = spark.createDataFrame(texts, "doc_id long, text string").withColumn("n_words", F.lit("clash"))
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judge_documents(made, labels).collect()}
    assert [i for i, k in kept.items() if k != (i % 10 != 0)] == []
    assert quality_rules.judge_documents(none, labels).count() == 0


def test_toxic_sentences_are_found_from_document_labels(docs, none):
    rng = random.Random(2)
    clean = [". ".join(" ".join(words(rng, 6, "abcd")) for _ in range(5)) for _ in range(400)]
    texts = [t.replace(". ", f" {'vile' if i % 4 == 0 else 'fine'}. ", 1) for i, t in enumerate(clean)]
    model = toxicity.fit(texts, [int(i % 4 == 0) for i in range(400)])
    new = docs.sparkSession.createDataFrame([(1, "ab cd. So VILE, he. ab"), (2, "ab cd. ab"), (3, None), (4, "")],
                                            "doc_id long, text string")
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(new, model).collect()}
    assert found[1]["score"] > 0.5 and all(found[i]["score"] < 0.3 for i in (2, 3, 4))
    assert [(s["start"], s["end"]) for s in found[1]["offending"]] == [(6, 18)]
    assert toxicity.score_toxicity(none, toxicity.fit([], [])).count() == 0
    assert toxicity.score_toxicity(docs, model).count() == docs.count()


def test_mix_meets_targets_and_takes_whole_passes_first(docs, none):
    rng = random.Random(3)
    made = docs.sparkSession.createDataFrame(
        [(i, " ".join(words(rng, rng.randint(1, 30))), f"s{min(i % 5, 2)}") for i in range(3000)],
        "doc_id long, text string, source string")
    mix = mixing.mix_sources(made, [1.0, 2.0, 3.0]).cache()
    for r in mix.groupBy("source").agg(F.sum("taken").alias("t"), F.first("target").alias("x"), F.max("copies").alias("most"),
                                       F.min("copies").alias("least")).collect():
        assert abs(r["t"] - r["x"]) <= 30 and r["most"] - r["least"] <= 1 and r["most"] <= 3
    assert sorted(mix.collect()) == sorted(mixing.mix_sources(made.repartition(7), [1.0, 2.0, 3.0]).collect())
    assert mixing.mixed_documents(docs, [1.0]).columns == docs.columns
    assert mixing.mix_sources(docs, [1.0, 2.0]).count() == docs.count()
    assert mixing.mix_sources(none, [1.0]).count() == 0


def test_shards_are_even_gapless_and_reproducible(docs, none):
    places = sharding.assign_shards(docs, 7).cache()
    slots = {}
    for r in places.collect():
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert places.exceptAll(sharding.assign_shards(docs.repartition(3), 7)).count() == 0
    assert sharding.assign_shards(none, 7).count() == 0


def test_language_of_held_out_texts(spark, none):
    rng = random.Random(4)
    texts = [(" ".join(words(rng, 30, a)), name) for _ in range(60) for name, a in (("x", "abcdef"), ("y", "defghi"))]
    filters = language.fit(*zip(*texts[:80]))
    odd = [(None, "und"), ("", "und"), ("12 34", "und")]
    made = spark.createDataFrame([*texts[80:], *odd], "text string, lang string").withColumn("score", F.lit("clash"))
    found = language.identify(made, filters).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.95
    assert all(r["lang_pred"] == "und" for r in found if r["lang"] == "und")
    assert language.identify(none, language.fit([], [])).count() == 0


def test_compression_tells_kinds_apart(docs, none):
    rng = random.Random(6)
    texts = [" ".join(words(rng, 80, "abcdef" if i % 2 else "uvwxyz")) for i in range(300)]
    model = compression.fit(texts[:200], [i % 2 for i in range(200)])
    assert np.mean((model.scores(texts[200:]) > 0.5) == np.arange(200, 300) % 2) > 0.95
    assert all(0 <= r["score"] <= 1 for r in compression.score_documents(docs, model).collect())
    assert compression.score_documents(none, compression.fit([], [])).count() == 0


def test_byte_bpe_equals_the_public_encoder(docs, rows, none):
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    public = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    coded = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, path), path).collect()
    assert len(coded) == len(rows)
    for r in coded:
        assert r["token_ids"] == public.encode_ordinary(r["text"] or "") and bytes(r["decoded"]) == (r["text"] or "").encode()
    assert byte_bpe.encode_documents(none, path).count() == 0


def test_a_new_word_is_encoded_with_few_lookups():
    """Made-up words: joined ends and starts of common ones, none of which was met before."""
    class Counted(dict):
        asked = 0

        def get(self, *key):
            self.asked += 1
            return super().get(*key)

    ranks = Counted(byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))
    encoder, rng = byte_bpe.PrefixEncoder(ranks), random.Random(12)
    made = sorted({"".join(rng.choices(["the", "ción", "heit", "que", "sh", "on", "ü", "er", "ated"], k=4)).encode() for _ in range(3000)})
    for _ in range(2):  # the second time, what the encoder learns about its tokens is known
        ranks.asked = 0
        found = [encoder.encode(word) for word in made]
    assert ranks.asked < 3 * sum(map(len, made))
    assert [[encoder.tokens[i] for i in ids] for ids in found] == [encoder.merged(word) for word in made]


def test_an_idle_worker_keeps_no_encoded_words(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    byte_bpe.encode_documents(docs, path).collect()

    def kept(batches):
        list(batches)
        yield pa.RecordBatch.from_pydict({"n": [sum(len(words) for _, words in byte_bpe._loaded.values())]})

    assert docs.select("doc_id").mapInArrow(kept, "n long").filter("n > 0").count() == 0


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(40, 16))
    x = np.concatenate([centres[rng.integers(0, 40, 600)] + 0.2 * rng.normal(size=(600, 16)), centres[:3], centres[:3]])
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    lowest = np.arange(len(x))
    for _ in range(len(x)):
        lowest = np.array([lowest[row].min() for row in near])
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] + [1.0] * 15), (9004, [None] + [1.0] * 15), (9005, [])]
    made = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(x)), *odd], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: tuple(r)[1:] for r in embeddings.near_duplicate_vectors(made).collect()}
    assert found == {**{i: (int(near[i].sum()) - 1, int(lowest[i]), lowest[i] == i) for i in range(len(x))},
                     **{i: (0, i, True) for i, _ in odd}}
    assert embeddings.near_duplicate_vectors(made.limit(0)).count() == 0


def test_blocks_are_not_shuffled_for_each_of_their_pairs(spark):
    made = spark.createDataFrame([(i, b"", b"", b"") for i in range(3)], "block long, nodes binary, copies binary, vectors binary")
    pairs = made.select(F.col("block").alias("a")).crossJoin(made.select(F.col("block").alias("b")))
    plan = embeddings.joined_blocks(pairs, made, 0.95, 4)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("MapInArrow") < plan.index("CartesianProduct") < plan.index("Exchange")


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_match_brute_force(docs, rows, none, width):
    sets = [frozenset(near_duplicates.shingle_set(r[1] or "", width)) for r in rows]
    group = list(range(len(rows)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and 100 * len(x & y) >= 80 * len(x | y) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    lowest = {}
    for (doc_id, *_), g in zip(rows, group):
        lowest[g] = min((v for v in (lowest.get(g), doc_id) if v is not None), default=None)
    expected = [(r[0], len(s), lowest[g], r[0] is not None and r[0] == lowest[g]) for r, s, g in zip(rows, sets, group)]
    found = near_duplicates.near_duplicates(docs, width).drop("text_key").collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    if width == 5:
        assert near_duplicates.one_per_group(docs).columns == docs.columns
        assert near_duplicates.near_duplicates(none).count() == 0


def test_pairs_at_the_least_similarity_are_all_linked(spark):
    """Made-up pairs that share 40 of 50 words, in groups of two, so no other link can stand in."""
    pairs = 12_000
    texts = [(2 * i + side, " ".join([f"w{i}x{n}" for n in range(40)] + [f"w{i}{'yz'[side]}{n}" for n in range(5)]))
             for i in range(pairs) for side in (0, 1)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), words=1)
    assert found.filter("component_id <> doc_id - doc_id % 2").count() == 0


def test_passages_are_cut_by_their_number_of_words(spark):
    """Made-up texts: 51 short words that occur twice go, 50 long ones stay."""
    rng = random.Random(9)
    short = " ".join("".join(rng.choices("abcdefgh", k=3)) for _ in range(51))
    long = " ".join("".join(rng.choices("abcdefgh", k=9)) for _ in range(50))
    texts = [(i, f"é{i} {passage} z{i}", 0) for i, passage in enumerate([short, short, long, long])] + [(4, None, 0), (5, "", 0)]
    made = spark.createDataFrame(texts, "doc_id long, text string, n_chars int")
    cut = {r["doc_id"]: r["text"] for r in corpus_pipeline.cut_repeated_passages(spark, made, "").collect()}
    assert cut == {0: "é0  z0", 1: "é1  z1", **{i: text for i, text, _ in texts[2:]}}

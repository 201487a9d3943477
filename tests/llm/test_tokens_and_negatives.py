"""Packing, token alignment and hard negatives on small built rows, against their definitions worked out
plainly. All texts and vectors are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from shopstream.llm import alignment, hard_negatives, packing

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_LEVEL, PIECES = (os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = "the shop sells good tea and Größe naïve 東京 100% don't <|endoftext|> re-enter ... é".split()
    made = [" ".join(rng.choices(words, k=rng.randint(1, 400))) for _ in range(60)]
    odd = [None, "", " ", "\n\n  a", "a▁b", "a" * 30_000, "tea " * 20_000, " " * 3_000 + "x", "ab" * 999, "\x00\x7f", made[0], made[0], made[0]]
    return [*enumerate([*made, *odd]), (3, made[3]), (None, made[4]), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, text, -1) for i, text in texts], "doc_id long, text string, start int").repartition(3).cache()


def test_every_token_lies_in_one_packed_piece(docs, texts):
    library = tokenizers.Tokenizer.from_file(BYTE_LEVEL)
    wanted = Counter((i, *library.encode(text or "", add_special_tokens=False).ids, 0) for i, text in texts)
    pieces = packing.pack_documents(docs, BYTE_LEVEL).collect()
    sequences = {}
    for piece in pieces:
        sequences.setdefault(piece.sequence_id, []).append(piece)
    for parts in sequences.values():
        parts.sort(key=lambda piece: piece.offset)
        assert [p.offset for p in parts] == [sum(len(p.token_ids) for p in parts[:i]) for i in range(len(parts))]
        total = sum(len(p.token_ids) for p in parts)
        assert total <= 1024 and total & (total - 1) == 0
    found, by_document = Counter(), {}
    for piece in pieces:
        by_document.setdefault((piece.doc_id, piece.doc_tokens), []).append(piece)
    for (doc_id, size), parts in by_document.items():
        starts = Counter(p.start for p in parts)
        if max(starts.values()) == 1:
            found[(doc_id, *(i for p in sorted(parts, key=lambda p: p.start) for i in p.token_ids))] += 1
        else:  # repeated rows: their pieces are alike or cut elsewhere, so only their number is compared
            copies = starts[0]
            assert sum(len(p.token_ids) for p in parts) == copies * size
            found.update({key: n for key, n in wanted.items() if key[0] == doc_id and len(key) - 1 == size})
    assert found == wanted


def test_no_documents_give_no_pieces(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(none, BYTE_LEVEL).count() == 0
    assert alignment.align_documents(none, BYTE_LEVEL, PIECES).count() == 0


def test_level_with_the_smallest_sum_of_squares_is_chosen():
    packer = packing.WindowPacker(16)
    rng = random.Random(1)
    for _ in range(300):
        size = rng.randint(1, 15)
        levels = packer.levels.copy()

        def squares(level):
            after = levels.copy()
            after[level] -= level > 0
            after[level + size] += level + size < 16
            return (after ** 2).sum()

        possible = [0, *(h for h in range(1, 17 - size) if levels[h])]
        assert squares(packer.best_level(size)) == min(map(squares, possible))
        list(packer.add(packing.Piece(None, 0, np.zeros(size, np.int32), size)))


def test_documents_that_never_fit_together_are_cut_before_they_pile_up():
    packer = packing.WindowPacker(1024, most_open=50)
    done = []
    for i in range(1000):
        done += packer.add(packing.Piece(i, 0, np.zeros(600, np.int32), 600))
        assert packer.levels.sum() <= 50
    done += packer.finish()
    assert sum(len(p.ids) for window in done for p in window) == 600_000
    assert sum(sum(len(p.ids) for p in window) != 1024 for window in done) <= 10


@pytest.mark.parametrize("highest, size", [(200, 1), (50_000, 2), (70_000, 4)])
def test_tokens_are_stored_in_few_bytes(highest, size):
    for n in (1, 7, 8, 9, 100):
        ids, last = np.arange(highest, highest - n, -1), np.arange(n) % 3 == 0
        data = alignment.packed(ids, last)
        assert len(data) == 1 + size * n + (n + 7) // 8
        assert alignment.marked_ids(data).tolist() == np.where(last, ~ids, ids).tolist()


def plain_alignment(texts):
    """Groups and links by the definition: two walks along the tokens, and every pair of a group listed."""
    library, model = tokenizers.Tokenizer.from_file(BYTE_LEVEL), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    library.encode_special_tokens = True
    groups = []
    for _, text in texts:
        if not text or "▁" in text:
            groups.append([])
            continue
        encoded = library.encode(f" {text}", add_special_tokens=False)
        lengths = [len(piece) for piece in encoded.tokens]  # one character for each byte
        second = [(i, 1 if model.is_byte(i) else len(model.id_to_piece(i).replace("▁", " ").encode())) for i in model.encode(text)]
        rest, found, ends = list(second), [], [0, 0]
        for token, length in zip(encoded.ids, lengths):
            if ends[0] == ends[1]:
                found.append(([], []))
            found[-1][0].append(token)
            ends[0] += length
            while ends[1] < ends[0]:
                token, length = rest.pop(0)
                found[-1][1].append(token)
                ends[1] += length
        groups.append(found)
    return groups


def test_alignment_matches_its_definition(docs, texts):
    groups = plain_alignment(texts)
    links = [Counter() for _ in texts]
    for found, count in zip(groups, links):
        for first, second in found:
            a, b = Counter(first), Counter(second)
            count.update({(x, y): a[x] * b[y] for x in a for y in b})
    known = Counter(pair for count in links for pair in count)
    most = {}
    for (a, _), n in known.items():
        most[a] = max(most.get(a, 0), n)
    expected = []
    for (doc_id, _), found, count in zip(texts, groups, links):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in found)
        expected.append((doc_id, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), sum(count.values()),
                         sum(n for pair, n in count.items() if known[pair] == most[pair[0]]),
                         sum(n * known[pair] for pair, n in count.items()), hashlib.sha256(text.encode()).hexdigest() if text else ""))
    found = alignment.align_documents(docs, BYTE_LEVEL, PIECES).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def plain_negatives(rows):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    x = np.floor(256 * np.array([r[2] for r in rows])).astype(int)
    out = []
    for a in np.flatnonzero(ids % 10 == 0):
        scores = x @ x[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            near = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]][:5]
            out += [(ids[a], ids[p], rank, ids[n], scores[p], scores[n]) for rank, n in enumerate(near, 1)]
    return sorted(tuple(map(int, row)) for row in out)


@pytest.mark.parametrize("spread", [0.02, 0.3, 3.0])
def test_hard_negatives_match_brute_force(spark, monkeypatch, spread):
    """Close groups, where bounds rule out rows, and scattered vectors, where they do not; several chunks; ties."""
    monkeypatch.setattr(hard_negatives, "ROWS_AT_ONCE", 150)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 20)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    x = centres[rng.integers(0, 6, 500)] + spread * rng.normal(size=(500, 8))
    x[50:80] = x[100]
    rows = [(i, int(rng.integers(0, 4)), v.tolist()) for i, v in enumerate(x)]
    odd = [(None, 1, [1.0] * 8), (1000, None, [1.0] * 8), (1010, 1, None), (1020, 1, [float("nan")] * 8), (1030, 2, [None] * 8)]
    made = spark.createDataFrame([*rows, *odd, rows[7], rows[10]], "vec_id long, label int, embedding array<double>").withColumn("rank", F.lit("x"))
    found = hard_negatives.hard_negatives(made, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows)
    assert hard_negatives.hard_negatives(made.limit(0), F.lit(True)).count() == 0


def test_chunks_are_not_broadcast_to_their_partners(spark):
    made = spark.createDataFrame([(0, b"", b"", b"")], "chunk long, vec_id binary, label binary, vector binary")
    found = hard_negatives.compared(made.drop("chunk"), made, 1, 4, None, ["anchor_id"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Broadcast" not in plan


def test_bounds_spare_most_rows_where_anchors_are_close():
    rng = np.random.default_rng(6)
    anchors, rows = 1 + 0.01 * rng.normal(size=(30, 8)), rng.normal(size=(2000, 8))
    seen = [len(picked) for _, picked, _ in hard_negatives.bounded_scores(anchors, rows, lambda at, low, high: high >= np.sort(low)[-5])]
    assert sorted(seen)[len(seen) // 2] < 100

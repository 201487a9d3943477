"""Alignment of the tokens that two tokenizers make of the same texts.

Copies of a text have the same tokens, so texts are first grouped by their full text. Each distinct text is
tokenised and aligned once, its linked token pairs count as often as the text occurs, and the
measures are joined back to all documents that hold it.

Both token sequences cut the same bytes. Places where tokens of both end part the text into groups, and
all tokens of a group are linked. How many documents link a pair of tokens is a table that grows with
the vocabularies, too large to send everywhere. So distinct texts lie in blocks of bounded size, and each
block gets the counts of the pairs that occur in it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.byte_bpe import shipped
from shopstream.llm.vocabularies import ByteLevelVocabulary, PieceVocabulary, loaded
from shopstream.session import stored

#: Tokens of both kinds in a block of texts, about. A longer text is a block of its own.
BLOCK_TOKENS = 4_000_000
#: Tokens worked on at once.
CHUNK_TOKENS = 200_000

#: Token ids are worked on with a mark: the last one of each group as its complement (``~id``, below 0). They are
#: stored by ``packed``, which takes less than half of the room that a shuffle's own compression needs.
_ALIGNED = "block long, text_key binary, copies long, groups_sha256 string, first_marked binary, second_marked binary, n_tokens long"


def group_ends(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens of each kind end where one of the other kind does, from the tokens' lengths in bytes."""
    ends = np.cumsum(first), np.cumsum(second)
    cuts = [np.zeros(end[-1] + 1, bool) for end in ends]
    for cut, end in zip(cuts, ends):
        cut[end] = True
    return cuts[1][ends[0]], cuts[0][ends[1]]


def packed(ids: np.ndarray, last: np.ndarray) -> bytes:
    """The ids in as few bytes each as the highest one needs (said in the first byte), then one bit each for the end of a group."""
    kind = np.min_scalar_type(ids.max())
    return bytes([kind.itemsize]) + ids.astype(kind).tobytes() + np.packbits(last).tobytes()


def marked_ids(data: bytes) -> np.ndarray:
    """The ids that ``packed`` stored, marked."""
    size = data[0]
    n = 8 * (len(data) - 1) // (8 * size + 1)
    ids = np.frombuffer(data, f"u{size}", n, 1).astype(np.int64)
    return np.where(np.unpackbits(np.frombuffer(data, np.uint8, offset=1 + size * n), count=n), ~ids, ids)


class GroupDigest:
    """SHA-256 of the groups as text: ``1,2|3;4|5,6`` for tokens 1 and 2 against 3, then 4 against 5 and 6."""

    def __init__(self, first: int, second: int):
        self.parts = [f"{i}{mark}".encode() for size, marks in ((first, ",|"), (second, ",;")) for mark in marks for i in range(size)]
        self.first, self.second = first, second

    def of(self, ids: tuple[np.ndarray, np.ndarray], last: tuple[np.ndarray, np.ndarray]) -> str:
        codes = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        groups = [np.cumsum(ends) - ends for ends in last]
        upto = [np.append(0, np.flatnonzero(ends) + 1) for ends in last]
        codes[np.arange(len(ids[0])) + upto[1][groups[0]]] = ids[0] + self.first * last[0]
        codes[np.arange(len(ids[1])) + upto[0][groups[1] + 1]] = ids[1] + 2 * self.first + self.second * last[1]
        return hashlib.sha256(b"".join(map(self.parts.__getitem__, codes.tolist()))[:-1]).hexdigest()


def align_texts(texts: DataFrame, byte_vocabulary: str, piece_vocabulary: str) -> DataFrame:
    """The tokens of distinct ``texts`` (text, text_key, copies) and how many of each kind lie in each group. Texts that
    are empty or that a tokenizer alters have no row. The files are those of a byte-level and of a ``sentencepiece``
    tokenizer; the first one encodes the text after a blank, as the second one does by itself."""
    names = shipped(texts, byte_vocabulary), shipped(texts, piece_vocabulary)

    def align(batches):
        first, second = loaded(ByteLevelVocabulary, names[0], False), loaded(PieceVocabulary, names[1])
        lengths = [np.array([len(token) for token in kind.tokens]) for kind in (first, second)]
        digest, compress = GroupDigest(*map(len, lengths)), zstandard.ZstdCompressor(level=3).compress
        block, in_block = TaskContext.get().partitionId() << 32, 0
        rows: list[tuple] = []
        held = 0
        for batch in batches:
            for key, copies, text in zip(batch["text_key"], batch["copies"], batch["text"]):
                text = text.as_py()
                whole = f" {text}"
                ids = first.encode(whole), second.encode(text)
                # Byte-level tokens always give back the text.
                if not text or b"".join(map(second.tokens.__getitem__, ids[1].tolist())) != whole.encode():
                    continue
                last = group_ends(*(length[found] for length, found in zip(lengths, ids)))
                n_tokens = len(ids[0]) + len(ids[1])
                if in_block and in_block + n_tokens > BLOCK_TOKENS:
                    block, in_block = block + 1, 0
                in_block, held = in_block + n_tokens, held + n_tokens
                marked = [compress(packed(i, end)) for i, end in zip(ids, last)]
                rows.append((block, key.as_py(), copies.as_py(), digest.of(ids, last), *marked, n_tokens))
                if held > CHUNK_TOKENS:
                    yield aligned_batch(rows)
                    rows, held = [], 0
        yield aligned_batch(rows)

    return texts.select("text_key", "copies", "text").mapInArrow(align, _ALIGNED)


def aligned_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], type=kind) for i, kind in enumerate(kinds)],
                                      names=["block", "text_key", "copies", "groups_sha256", "first_marked", "second_marked", "n_tokens"])


def unpacked(table: pa.RecordBatch, side: str) -> tuple[np.ndarray, np.ndarray]:
    """The marked tokens of all rows laid end to end, and how many each row has."""
    read = zstandard.ZstdDecompressor().decompress
    rows = [marked_ids(read(value)) for value in table.column(side).to_pylist()]
    return np.concatenate(rows), np.array([len(row) for row in rows])


def linked_pairs(first: tuple[np.ndarray, np.ndarray], second: tuple[np.ndarray, np.ndarray],
                 second_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, pair, times): each pair of tokens that a text links, and how often. A pair is one number, first id times
    ``second_size`` plus second id. Equal tokens of a group are merged before they are paired, so long
    runs without a common cut stay small."""
    merged = []
    for marked, lengths in (first, second):
        last = marked < 0
        keys, times = np.unique((np.cumsum(last) - last << 32) + np.where(last, ~marked, marked), return_counts=True)
        merged.append((keys >> 32, keys & 0xFFFFFFFF, times))
    rows = np.repeat(np.arange(len(lengths)), lengths)[last]
    (group, ids, times), (other, other_ids, other_times) = merged
    counts = np.bincount(other, minlength=len(rows))
    repeats = counts[group]
    left = np.repeat(np.arange(len(group)), repeats)
    right = np.arange(len(left)) + np.repeat((np.cumsum(counts) - counts)[group] - (np.cumsum(repeats) - repeats), repeats)
    pairs = ids[left] * second_size + other_ids[right]
    size = int(pairs.max(initial=0)) + 1
    keys = rows[group[left]] * size + pairs
    order = np.argsort(keys)
    keys, times = keys[order], (times[left] * other_times[right])[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts] // size, keys[starts] % size, np.add.reduceat(times, starts)


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``CHUNK_TOKENS`` tokens."""
    ends = np.cumsum(batch.column("n_tokens").to_numpy()) // CHUNK_TOKENS
    cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def block_pairs(aligned: DataFrame, second_size: int) -> DataFrame:
    """(block, pair, documents): how many documents with a text of the block link the pair."""
    def count(batches):
        for batch in batches:
            for part in _pieces(batch):
                row, pairs, _ = linked_pairs(unpacked(part, "first_marked"), unpacked(part, "second_marked"), second_size)
                copies, blocks = (part.column(c).to_numpy() for c in ("copies", "block"))
                for block in np.unique(blocks):
                    inside = blocks[row] == block
                    found, place = np.unique(pairs[inside], return_inverse=True)
                    sums = np.zeros(len(found), np.int64)
                    np.add.at(sums, place, copies[row[inside]])
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), block)), pa.array(found), pa.array(sums)],
                                                     names=["block", "pair", "documents"])

    return (aligned.select("block", "copies", "first_marked", "second_marked", "n_tokens")
            .mapInArrow(count, "block long, pair long, documents long")
            .groupBy("block", "pair").agg(F.sum("documents").alias("documents")))


def pair_counts(pairs: DataFrame, second_size: int) -> DataFrame:
    """(pair, documents, best): over all blocks, how many documents link the pair, and whether no other pair of
    its first token has more."""
    counts = pairs.groupBy("pair").agg(F.sum("documents").alias("documents")).withColumn(
        "_first", F.expr(f"pair div {second_size}"))
    most = counts.groupBy("_first").agg(F.max("documents").alias("_most"))
    return counts.join(most, "_first").select("pair", "documents", (F.col("documents") == F.col("_most")).alias("best"))


def text_measures(aligned: DataFrame, counts: DataFrame, second_size: int) -> DataFrame:
    """Per distinct text, its tokens, groups and links, and what the ``counts`` (block, pair, documents, best) say of them."""
    names = ["text_key", "groups_sha256", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    kinds = [pa.binary(), pa.string(), *[pa.int64()] * 6]

    def measure(texts: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(known["pair"].to_numpy())
        pair, documents, best = (known[c].to_numpy()[order] for c in ("pair", "documents", "best"))
        out = []
        for batch in texts.combine_chunks().to_batches():
            for part in _pieces(batch):
                first, second = unpacked(part, "first_marked"), unpacked(part, "second_marked")
                row, pairs, times = linked_pairs(first, second, second_size)
                place = np.searchsorted(pair, pairs)
                sums = [np.zeros(part.num_rows, np.int64) for _ in range(3)]
                for total, value in zip(sums, (times, times * best[place], times * documents[place])):
                    np.add.at(total, row, value)
                groups = np.add.reduceat(first[0] < 0, np.cumsum(first[1]) - first[1], dtype=np.int64)
                out.append(pa.RecordBatch.from_arrays([part.column("text_key"), part.column("groups_sha256"), *map(
                    pa.array, (first[1], second[1], groups, *sums))], names=names))
        return pa.Table.from_batches(out, schema=pa.schema(list(zip(names, kinds))))

    schema = "text_key binary, groups_sha256 string, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long"
    return aligned.drop("copies").groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(measure, schema)


def align_documents(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_a and n_b (tokens of either tokenizer), n_groups, n_links, n_best (links whose
    pair is in the most documents for its first token, ties included), count_sum (documents that link the pair, summed over
    the links) and groups_sha256. A text that is null, empty or altered by a tokenizer has no tokens:
    zeros and an empty digest. Repeated rows count as documents of their own."""
    key = F.unhex(F.md5("text"))
    second_size = len(PieceVocabulary(piece_vocabulary).tokens)
    texts = docs.filter("text <> ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies")).withColumn("text_key", key)
    aligned = stored(align_texts(texts, byte_vocabulary, piece_vocabulary), "aligned-texts")
    pairs = stored(block_pairs(aligned, second_size), "block-pairs")
    counts = pairs.drop("documents").join(pair_counts(pairs, second_size), "pair")
    measures = text_measures(aligned, counts, second_size)
    zeros = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
    return docs.select("doc_id", key.alias("text_key")).join(measures, "text_key", "left").select(
        "doc_id", *zeros, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))

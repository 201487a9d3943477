"""Byte-level BPE encoding and decoding by prefix dynamic programming.

The BPE encoding of a byte string is the only split into tokens in which every two
neighbouring tokens, joined and encoded again, stay apart. So each prefix of a piece has exactly
one last token that can end its encoding, and it is enough to store that token per
prefix: appending bytes adds entries without touching earlier ones, and after an edit
only prefixes from the edit on are worked out again. Only prefixes that an encoding asks for are
worked out. Pieces are encoded in sorted order, each one starting from the prefix it shares with the one before.

Work is linear in the length of a piece, also for pieces of a million letters.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from shopstream.llm.tables import schema_with

#: The split pattern published with the rank files.
SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Encodings of pieces kept by a task before it drops the rare ones, and the longest piece kept.
MAX_KEPT = 400_000
LONGEST_KEPT = 100


class Halves(dict):
    """For each token, the two tokens whose merge makes it, worked out when first asked for; none for single bytes."""

    def __init__(self, encoder: PrefixEncoder):
        self._encoder = encoder

    def __missing__(self, token: int) -> tuple[int, int] | None:
        parts = self._encoder.merged(self._encoder.tokens[token], 2)
        self[token] = found = tuple(map(self._encoder.ranks.__getitem__, parts)) if len(parts) == 2 else None
        return found


class PrefixEncoder:
    """Encodes byte strings with the merge ranks of a byte-level BPE vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self._halves = Halves(self)
        self._piece, self._last = b"", []

    def merged(self, piece: bytes, least: int = 1) -> list[bytes]:
        """The encoding by definition: join the pair of lowest rank until none, or ``least`` parts, are left."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > least:
            found = [(self.ranks.get(a + b), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            found = [x for x in found if x[0] is not None]
            if not found:
                break
            at = min(found)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens are what BPE makes of their joined bytes. Merges are made in the order of their
        ranks, from the left among equals. So the merges of both tokens are undone, latest first, to see whether the parts
        at their border would have been joined before."""
        ranks, tokens, halves, limit = self.ranks, self.tokens, self._halves, len(self.tokens)
        while ranks.get(tokens[left] + tokens[right], limit) >= limit:
            before, after = halves[left], halves[right]
            if before and (left > right or not after):
                limit, left = left, before[1]
            elif after:
                limit, right = right + 1, after[0]
            else:
                return True
        return False

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece. Prefixes shared with the piece before are not redone."""
        same, limit = 0, min(len(piece), len(self._piece))
        if piece[:limit] == self._piece[:limit]:
            same = limit
        else:
            while piece[same] == self._piece[same]:
                same += 1
        last = self._last[:same] + [None] * (len(piece) - same)
        ranks = self.ranks
        # Prefixes whose last token is wanted, each with the first place where that token may start.
        wanted = [(len(piece), max(0, len(piece) - self.longest))] if piece and last[-1] is None else []
        while wanted:
            end, first = wanted.pop()
            for start in range(first, end):
                token = ranks.get(piece[start:end])
                if token is None:
                    continue
                if start:
                    before = last[start - 1]
                    if before is None:
                        wanted += (end, start), (start, max(0, start - self.longest))
                        break
                    if not self.stay_apart(before, token):
                        continue
                last[end - 1] = token
                break
        self._piece, self._last = piece, last
        ids, end = [], len(piece)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


_loaded: dict[str, tuple[PrefixEncoder, dict[str, bytes]]] = {}


def _encoder(path: str) -> tuple[PrefixEncoder, dict[str, bytes]]:
    """The worker's encoder for a rank file, and its finished pieces as int32 ids."""
    if path not in _loaded:
        _loaded[path] = PrefixEncoder(read_ranks(path)), {}
    return _loaded[path]


def encode_texts(texts: list[str | None], rank_file: str, split: str = SPLIT) -> pa.ListArray:
    """Token ids per text; null and empty texts have none."""
    encoder, kept = _encoder(rank_file)
    find = regex.compile(split).findall
    pieces = [find(text) if text else [] for text in texts]
    distinct = set().union(*pieces)
    if len(kept) > MAX_KEPT:  # those met again stay
        common = {piece: kept[piece] for piece in distinct.intersection(kept)}
        kept.clear()
        kept.update(common)
    new = sorted(distinct.difference(kept))
    for piece in new:
        kept[piece] = array("i", encoder.encode(piece.encode())).tobytes()
    rows = [b"".join(map(kept.__getitem__, row)) for row in pieces]
    for piece in new:
        if len(piece) > LONGEST_KEPT:
            del kept[piece]
    offsets = np.cumsum([0, *(len(row) // 4 for row in rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(rows), dtype=np.int32)))


def decode_ids(ids: Iterable[int], tokens: list[bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, ids))


def _small_batches(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def encode_documents(docs: DataFrame, rank_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with an array column ``ids``: each whole text encoded, no special tokens.
    A column of that name is replaced. Null and empty texts get an empty array."""
    kept = [c for c in docs.columns if c != ids]
    schema = schema_with(docs, kept, f"`{ids}` array<int>")
    path = shipped(docs, rank_file)

    def encode(batches):
        for batch in _small_batches(batches):
            found = encode_texts(batch.column(text).to_pylist(), SparkFiles.get(path))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), found], names=[*kept, ids])
        _encoder(SparkFiles.get(path))[1].clear()  # the worker outlives the task

    return docs.mapInArrow(encode, schema)


def shipped(docs: DataFrame, rank_file: str) -> str:
    """Send the rank file to every executor once; returns the name it has there."""
    docs.sparkSession.sparkContext.addFile(rank_file)
    return os.path.basename(rank_file)


def decode_documents(coded: DataFrame, rank_file: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """``coded`` with a binary column ``out``: the bytes that the ids stand for. A column of that
    name is replaced. Null or empty lists decode to no bytes."""
    kept = [c for c in coded.columns if c != out]
    schema = schema_with(coded, kept, f"`{out}` binary")
    path = shipped(coded, rank_file)

    def decode(batches):
        tokens = _encoder(SparkFiles.get(path))[0].tokens
        for batch in _small_batches(batches):
            found = [decode_ids(row.values.to_numpy().tolist(), tokens) if row.is_valid else b"" for row in batch.column(ids)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(found, type=pa.binary())],
                                             names=[*kept, out])

    return coded.mapInArrow(decode, schema)

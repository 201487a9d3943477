"""Packing of documents into training windows by the sum-of-squares rule.

Documents are placed as they come. A level array counts the partly filled windows by the number of tokens
they hold. Each document goes to the level where the sum of the squared counts is smallest afterwards, or
to a new window if that is best. So no fill level piles up, and most windows get filled by whole documents.

Every task packs the documents it reads, which moves no text between machines. It keeps its partly
filled windows at hand, and they are few. Where they are many, because no two documents fit
together, or at the end, the emptiest ones are cut up to fill the others. What is left fills windows
whose length is a power of two and needs no padding either.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from shopstream.llm.byte_bpe import shipped
from shopstream.llm.tables import schema_with
from shopstream.llm.vocabularies import ByteLevelVocabulary, loaded

#: Partly filled windows that a task keeps before it cuts documents to fill them.
MOST_OPEN = 4096
#: Tokens in a batch of results.
BATCH_TOKENS = 1_000_000


class Piece(NamedTuple):
    """Consecutive tokens of one document: which one, the tokens before them, and the document's length."""
    document: object
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, size: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:size]), self._replace(start=self.start + size, ids=self.ids[size:])


class WindowPacker:
    """Places pieces in windows of ``window`` tokens and hands out those that are done."""

    def __init__(self, window: int, most_open: int = MOST_OPEN):
        self.window, self.most_open = window, most_open
        self.levels = np.zeros(window + 1, np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(window)]

    def best_level(self, size: int) -> int:
        """The fill level to add ``size`` tokens to; 0 is a new window. The fullest one wins a tie."""
        before, after = self.levels[:self.window - size + 1], self.levels[size:]
        change = 2 + 2 * (after - before)
        change[-1] -= 1  # a full window counts nowhere
        change[before == 0] = np.iinfo(np.int64).max
        change[0] = 1 + 2 * after[0]
        return len(change) - 1 - int(change[::-1].argmin())

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        while len(piece.ids) >= self.window:
            whole, piece = piece.cut(self.window)
            yield [whole]
        if not len(piece.ids):
            return
        level = self.best_level(len(piece.ids))
        held = self.open[level].pop() if level else []
        self.levels[level] -= level > 0
        yield from self._keep([*held, piece], level + len(piece.ids))
        if self.levels.sum() > self.most_open:
            yield from self.fill_up()

    def _keep(self, held: list[Piece], level: int) -> Iterator[list[Piece]]:
        if level == self.window:
            yield held
        elif level:
            self.open[level].append(held)
            self.levels[level] += 1

    def fill_up(self) -> Iterator[list[Piece]]:
        """Fill the fullest windows with pieces of the emptiest ones, cut to fit. One at most stays open."""
        held = deque(window for level in self.open for window in level)
        self.open, self.levels = [[] for _ in range(self.window)], np.zeros_like(self.levels)
        while held:
            full = held.pop()
            room = self.window - sum(len(piece.ids) for piece in full)
            while room and held:
                piece = held[0].pop()
                if len(piece.ids) > room:
                    piece, rest = piece.cut(room)
                    held[0].append(rest)
                full.append(piece)
                room -= len(piece.ids)
                if not held[0]:
                    held.popleft()
            yield from self._keep(full, self.window - room)

    def finish(self) -> Iterator[list[Piece]]:
        """All that is still open: full windows, then ever shorter ones whose lengths are powers of two."""
        yield from self.fill_up()
        rest = [piece for level in self.open for window in level for piece in window]
        self.open, self.levels = [[] for _ in range(self.window)], np.zeros_like(self.levels)
        while rest:
            room, short = 1 << (sum(len(piece.ids) for piece in rest).bit_length() - 1), []
            while room:
                piece = rest.pop(0)
                if len(piece.ids) > room:
                    piece, left = piece.cut(room)
                    rest.insert(0, left)
                short.append(piece)
                room -= len(piece.ids)
            yield short


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 0, window: int = 1024) -> DataFrame:
    """The pieces that the texts of ``docs`` (doc_id, text) are packed in: doc_id, start (tokens of the document before
    it), token_ids, doc_tokens (tokens of the document), sequence_id and offset (place in that sequence).

    ``vocabulary`` is the file of a byte-level tokenizer. Each document ends with ``end_id``, and null or empty texts
    consist of it alone. Documents longer than ``window`` fill sequences of their own, apart from
    their rest. Sequences hold ``window`` tokens, but a task's last ones a smaller power of two. Ids, null and repeated
    ones too, are only carried along: every row is packed once. No documents give no pieces."""
    schema = schema_with(docs, ["doc_id"], "start long, token_ids array<int>, doc_tokens long, sequence_id long, offset long")
    name = shipped(docs, vocabulary)

    def pack(batches):
        tokens, packer = loaded(ByteLevelVocabulary, name, True), WindowPacker(window)
        sequence, rows, held, id_type = TaskContext.get().partitionId() << 32, [], 0, pa.null()

        def packed() -> Iterator[list[Piece]]:
            nonlocal id_type
            for batch in batches:
                id_type = batch.schema.field("doc_id").type
                for doc_id, text in zip(batch["doc_id"], batch["text"]):
                    ids = np.append(tokens.encode(text.as_py() or ""), np.int32(end_id))
                    yield from packer.add(Piece(doc_id.as_py(), 0, ids, len(ids)))
            yield from packer.finish()

        def result() -> pa.RecordBatch:
            pieces = [row[0] for row in rows]
            ends = np.cumsum([0, *(len(piece.ids) for piece in pieces)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *(p.ids for p in pieces)])))
            return pa.RecordBatch.from_arrays([
                pa.array([p.document for p in pieces], type=id_type), pa.array([p.start for p in pieces], type=pa.int64()), ids,
                *(pa.array(values, type=pa.int64()) for values in ([p.doc_tokens for p in pieces], *([row[i] for row in rows] for i in (1, 2))))],
                names=schema.names)

        for pieces in packed():
            offset = 0
            for piece in pieces:
                rows.append((piece, sequence, offset))
                offset += len(piece.ids)
            sequence, held = sequence + 1, held + offset
            if held >= BATCH_TOKENS:
                yield result()
                rows, held = [], 0
        if rows:
            yield result()

    return docs.select("doc_id", "text").mapInArrow(pack, schema)

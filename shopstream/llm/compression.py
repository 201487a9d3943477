"""Quality classifier by compression: which of two dictionaries suits a text better?

One zstandard dictionary holds good labelled texts, the other bad ones. A text is
compressed with each; the difference of the sizes, divided by their sum, says which kind
it resembles. A logistic curve, fitted on labelled texts that are not in the dictionaries,
turns the difference into a probability. The curve also weighs how far a text compresses at all,
because a text that repeats itself suits both dictionaries equally.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from shopstream.llm.tables import schema_with

#: Labelled texts used to build the dictionaries and fit the curve, at most (about).
MAX_TRAINING_ROWS = 12000
DICTIONARY_BYTES = 1 << 20
LEVEL = 3
#: About what a compressed text of no content takes.
FRAME_BYTES = 20


@dataclass
class CompressionModel:
    good: bytes
    bad: bytes
    curve: np.ndarray

    def measures(self, texts: list[str | None]) -> np.ndarray:
        """Per text: (size with the bad dictionary - size with the good one) / their sum; the
        logarithm of the compressed part of the text (low for repetition); and 1."""
        raw = [(text or "").encode() for text in texts]
        sizes = []
        for content in (self.bad, self.good):
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            packer = zstandard.ZstdCompressor(dict_data=known, write_content_size=False)
            sizes.append(np.array([len(packer.compress(text)) for text in raw], dtype=float))
        both = sizes[0] + sizes[1]
        lengths = np.array([len(text) for text in raw], dtype=float)
        return np.column_stack([(sizes[0] - sizes[1]) / both, np.log((both / 2 + FRAME_BYTES) / (lengths + FRAME_BYTES)),
                                np.ones(len(raw))])

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.measures(texts) @ self.curve, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 60) -> np.ndarray:
    """Weights of a logistic curve by Newton's method with a little shrinkage."""
    scale = np.where(x.std(axis=0) > 0, x.std(axis=0), 1.0)
    design, w = x / scale, np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(len(w))
        w += np.linalg.solve(hessian, design.T @ (y - p) - 1e-2 * w)
    return w / scale


def dictionary_of(texts: list[str], size: int = DICTIONARY_BYTES) -> bytes:
    """Equal shares of ``size`` for evenly spread pieces of the texts, joined."""
    joined = "\n".join(texts).encode()
    if len(joined) <= size:
        return joined
    parts = 256
    share = size // parts
    return b"".join(joined[at:at + share] for at in np.linspace(0, len(joined) - share, parts).astype(int))


def fit(texts: list[str], labels: list[int]) -> CompressionModel:
    """A model from labelled texts. Half of them fill the dictionaries, the other half
    place the curve. With one class only, or none, every score is that class's share."""
    y = np.array(labels, dtype=float)
    half = np.where(y == 1, np.cumsum(y == 1), np.cumsum(y != 1)) % 2 == 1  # of each kind
    pools = [[t for t, use, label in zip(texts, half, labels) if use and label == kind] for kind in (1, 0)]
    if not all(pools):
        share = (y.sum() + 1) / (len(y) + 2)
        return CompressionModel(b"", b"", np.array([0.0, 0.0, np.log(share / (1 - share))]))
    size = min(DICTIONARY_BYTES, *(sum(len(t.encode()) + 1 for t in pool) for pool in pools))
    model = CompressionModel(*(dictionary_of(pool, size) for pool in pools), np.zeros(3))
    held = [t for t, use in zip(texts, half) if not use]
    if held:
        model.curve = fit_logistic(model.measures(held), y[~half])
    return model


def score_documents(docs: DataFrame, model: CompressionModel, text: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with ``out``, the probability that a text is good. ``out`` replaces a column of
    that name. Null and empty texts get the score of an empty text."""
    kept = [c for c in docs.columns if c != out]
    schema = schema_with(docs, kept, f"`{out}` double")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            scores = pa.array(shared.value.scores(batch.column(text).to_pylist()), type=pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), scores], names=[*kept, out])

    return docs.mapInArrow(score, schema)

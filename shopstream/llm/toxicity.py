"""Toxicity by multiple-instance learning: documents are labelled, sentences are scored.

A sentence's score is a logistic function of its words and their stems. A document is toxic if any of its
sentences is: the scores are combined by noisy-or, 1 - prod(1 - p). The word weights are trained
through that combination from document labels alone, so afterwards the sentence scores
tell where a document is toxic.
"""

from __future__ import annotations

from array import array
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopstream.llm.tables import schema_with

#: Labelled documents used for training, at most (about).
MAX_TRAINING_ROWS = 8000
MIN_DOCUMENTS = 5
STEM = 5
STEPS = 120
#: Pull of every weight towards 0 (an L1 penalty), which leaves a few hundred words.
SHRINKAGE = 0.5
#: Sentences from this score on are reported.
OFFENDING = 0.5

_ENDS = b".!?\n"
_FOLD = bytes(ord("\n") if c in _ENDS else c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def sentences(text: str | None) -> list[bytes]:
    """Folded sentences: ASCII in lower case, punctuation as space. Each is as long as the
    UTF-8 bytes it stands for, and one byte separates it from the next."""
    return (text or "").encode().translate(_FOLD).split(b"\n")


def features(sentence: bytes) -> set[bytes]:
    """The distinct words of a sentence, and the stems (first ``STEM`` bytes) of longer ones."""
    words = set(sentence.split())
    return words | {word[:STEM] + b"-" for word in words if len(word) > STEM}


@dataclass
class ToxicityModel:
    weights: dict[bytes, float]
    bias: float

    def sentence_scores(self, parts: list[bytes]) -> np.ndarray:
        get = self.weights.get
        sums = [sum(get(feature, 0.0) for feature in features(part)) for part in parts]
        return 1 / (1 + np.exp(-np.clip(np.array(sums) + self.bias, -30, 30)))


def noisy_or(scores: np.ndarray) -> float:
    return float(-np.expm1(np.log1p(-np.minimum(scores, 1 - 1e-12)).sum()))


def fit(texts: list[str], labels: list[int]) -> ToxicityModel:
    """Train on documents. With no toxic or no clean document, or none at all, every
    sentence gets the same small score."""
    y = np.array(labels, dtype=float)
    seen = Counter()
    for text in texts:
        seen.update(features(b" ".join(sentences(text))))
    number = {word: i for i, word in enumerate(sorted(w for w, n in seen.items() if n >= MIN_DOCUMENTS))}
    if not len(y) or y.min() == y.max() or not number:
        return ToxicityModel({}, -8.0)
    words, lengths, doc_of = array("i"), array("i"), array("i")
    for doc, text in enumerate(texts):
        for part in sentences(text):
            before = len(words)
            words.extend(number[word] for word in features(part) if word in number)
            lengths.append(len(words) - before)
            doc_of.append(doc)
    words, lengths, doc_of = (np.array(values, dtype=np.int64) for values in (words, lengths, doc_of))
    sentence_of = np.repeat(np.arange(len(doc_of)), lengths)
    w, pace = np.zeros(len(number) + 1), np.full(len(number) + 1, 1e-6)
    w[-1] = -5.0
    for _ in range(STEPS):
        sums = np.bincount(sentence_of, w[words], len(doc_of)) + w[-1]
        p = 1 / (1 + np.exp(-np.clip(sums, -30, 30)))
        clean = np.exp(np.bincount(doc_of, np.log1p(-np.minimum(p, 1 - 1e-12)), len(y)))
        pull = np.where(y > 0, clean / np.maximum(1 - clean, 1e-9), -1.0)[doc_of] * p
        step = np.append(np.bincount(words, pull[sentence_of], len(number)), pull.sum())
        pace += step ** 2
        rate = 0.3 / np.sqrt(pace)
        w += rate * step
        w[:-1] = np.sign(w[:-1]) * np.maximum(np.abs(w[:-1]) - SHRINKAGE * rate[:-1], 0)
    return ToxicityModel({word: float(w[i]) for word, i in number.items() if w[i]}, float(w[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` without the text, with ``score`` (0 to 1) and ``offending``: the UTF-8 byte
    ranges [start, end) and scores of sentences that score ``OFFENDING`` or more. Columns
    of these names are replaced. Null and empty texts count as one empty sentence."""
    kept = [c for c in docs.columns if c not in (text, "score", "offending")]
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
    schema = schema_with(docs, kept, "score double, offending array<struct<start:int,end:int,score:double>>")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            totals, found = [], []
            for value in batch.column(text):
                parts = sentences(value.as_py())
                scores = shared.value.sentence_scores(parts)
                totals.append(noisy_or(scores))
                ends = np.cumsum([len(part) + 1 for part in parts]) - 1
                found.append([{"start": int(ends[i]) - len(parts[i]), "end": int(ends[i]), "score": float(scores[i])}
                              for i in np.flatnonzero(scores >= OFFENDING)])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(totals, type=pa.float64()), pa.array(found, type=spans)],
                names=[*kept, "score", "offending"])

    return docs.mapInArrow(score, schema)

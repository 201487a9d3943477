"""Language identification with a bit-sliced Bloom filter over byte n-grams.

Slot i of the table is a mask with one bit per language. An n-gram is stored for a
language by setting the language's bit in a few slots; reading those slots and AND-ing the masks returns
all languages that contain the n-gram, at once. A text's n-grams are counted per
language bit, the share that a filter of that fill would return by chance is taken off,
and the language with the largest corrected share wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopstream.llm.tables import schema_with, text_chunks

#: Labelled texts used to fill the filters, at most (about), in equal shares for all languages.
MAX_TRAINING_ROWS = 6000
SLOTS = 1 << 21
PROBES = 3
#: An n-gram belongs to a language if its rate there is at least this share of its highest rate in any.
LEAST_SHARE = 0.25
MIN_COUNT = 3
UNKNOWN = "und"

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:128] = [ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(128)]


def ngrams(data: np.ndarray) -> np.ndarray:
    """The 4-byte n-gram that starts at each byte: ASCII letters in lower case, other
    ASCII as space. Shorter by 3 than ``data``."""
    folded = _FOLD[data].astype(np.uint32)
    if len(folded) < 4:
        return np.zeros(0, np.uint32)
    return folded[:-3] | folded[1:-2] << np.uint32(8) | folded[2:-1] << np.uint32(16) | folded[3:] << np.uint32(24)


def probes(grams: np.ndarray) -> list[np.ndarray]:
    mixed = grams.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    step = np.uint64(SLOTS.bit_length() - 1)
    return [(mixed >> np.uint64(k) * step & np.uint64(SLOTS - 1)).astype(np.int64) for k in range(PROBES)]


@dataclass
class LanguageFilters:
    languages: list[str]
    table: np.ndarray  # slots x mask words of 64 languages
    by_chance: np.ndarray  # per language, the share of absent n-grams that it returns

    def hits(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per text: n-grams looked up, and those found per language."""
        grams = ngrams(data)
        starts = np.minimum(offsets[:-1], len(grams))
        ends = np.maximum(np.minimum(offsets[1:] - 3, len(grams)), starts)
        found = np.zeros((len(starts), len(self.languages)))
        places = probes(grams)
        for word in range(self.table.shape[1]):
            column = self.table[:, word]
            mask = column[places[0]]
            for place in places[1:]:
                mask &= column[place]
            for bit in range(min(64, len(self.languages) - 64 * word)):
                sums = np.concatenate([[0], np.cumsum(mask >> np.uint64(bit) & np.uint64(1))]).astype(np.int64)
                found[:, 64 * word + bit] = sums[ends] - sums[starts]
        return (ends - starts).astype(float), found

    def shares(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Per text and language, the share of n-grams it contains beyond chance."""
        looked, found = self.hits(data, offsets)
        raw = found / np.maximum(looked, 1)[:, None]
        return np.clip((raw - self.by_chance) / np.maximum(1 - self.by_chance, 1e-9), 0, 1)


def fit(texts: list[str], labels: list[str]) -> LanguageFilters:
    """Fill the filters with the n-grams typical of each labelled language."""
    languages = sorted(set(labels))
    counts = []
    for language in languages:
        pool = "\n".join(t for t, label in zip(texts, labels) if label == language).encode()
        grams, n = np.unique(ngrams(np.frombuffer(pool, np.uint8)), return_counts=True)
        counts.append((grams, n, max(int(n.sum()), 1)))
    everything = np.unique(np.concatenate([c[0] for c in counts])) if counts else np.zeros(0, np.uint32)
    highest = np.zeros(len(everything))
    for grams, n, total in counts:
        at = np.searchsorted(everything, grams)
        highest[at] = np.maximum(highest[at], n / total)
    table = np.zeros((SLOTS, max(1, -(-len(languages) // 64))), np.uint64)
    for number, (grams, n, total) in enumerate(counts):
        typical = n / total >= LEAST_SHARE * highest[np.searchsorted(everything, grams)]
        often = n >= MIN_COUNT
        chosen = grams[typical & often] if (typical & often).any() else grams
        for place in probes(chosen):
            np.bitwise_or.at(table[:, number // 64], place, np.uint64(1 << number % 64))
    fill = np.array([(table[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)).mean() for i in range(len(languages))])
    return LanguageFilters(languages, table, fill ** PROBES)


def identify(docs: DataFrame, filters: LanguageFilters, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (the winner's part of all languages'
    corrected shares). Texts that are null or have no letter are ``und`` with score 0; texts whose
    n-grams no language contains get the first language with an even score. Ties go to
    the first language in alphabetical order. Columns of these names are replaced."""
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    schema = schema_with(docs, kept, "lang_pred string, score double")
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def predict(batches):
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            texts = batch.column(text)
            for first, end, data, offsets in text_chunks(batch, text):
                rows = batch.slice(first, end - first)
                letters = np.array([has_letter(t.as_py()) for t in texts.slice(first, end - first)], dtype=bool)
                if model.languages:
                    shares = model.shares(data, offsets)
                    best, total = shares.argmax(axis=1), shares.sum(axis=1)
                    top = shares[np.arange(len(best)), best]
                    score = np.where(total > 0, top / np.maximum(total, 1e-12), 1 / len(model.languages))
                else:
                    best, score = np.zeros(end - first, int), np.zeros(end - first)
                    letters[:] = False
                best = np.where(letters, best, len(model.languages))
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in kept), pa.array(names[best], type=pa.string()),
                     pa.array(np.where(letters, score, 0.0), type=pa.float64())],
                    names=[*kept, "lang_pred", "score"])

    return docs.mapInArrow(predict, schema)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))

"""Quality rules whose cutoffs keep the share of good texts they reject under control.

A rule rejects texts whose value (say, symbols per character) lies above a cutoff. Labelled
texts decide the cutoffs, per stratum of text length: for each cutoff, the exact binomial
(Clopper-Pearson) upper bound of its false-rejection rate is compared with the allowed
rate. Cutoffs are tested from the loosest on, up to the first that fails, which needs no
correction along the sequence; the error level is split evenly over all rules and strata
(Bonferroni). So with probability 1 - ``ERROR_LEVEL`` every chosen cutoff keeps its promise.
"""

from __future__ import annotations

import math
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.tables import schema_with
from shopstream.session import stored

#: Share of good texts of a stratum that all rules together may reject.
MAX_FALSE_REJECTION = 0.02
#: Probability that any cutoff breaks its share of that promise.
ERROR_LEVEL = 0.05
#: A stratum starts at each of these word counts.
STRATA = (0, 200, 800)
BINS = 100
MIN_WORDS = 50

FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_features(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols ``#*$%&|<>``, lines equal to an earlier line, and
    words inside 3-word windows that occur twice or more. Null and empty texts: all 0."""
    if not text:
        return 0, 0, 0, 0, 0
    raw = text.encode()
    words = raw.split()
    spaces = len(raw) - len(raw.translate(None, b" \t\n\x0b\x0c\r"))
    symbols = len(raw) - len(raw.translate(None, b"#*$%&|<>"))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts = Counter(windows)
        reached = 0
        for at, window in enumerate(windows):
            if counts[window] > 1:
                repeated += at + 3 - max(at, reached)
                reached = at + 3
    return len(words), len(text) - spaces, symbols, len(lines) - len(set(lines)), repeated


def with_features(docs: DataFrame, keep_text: bool) -> DataFrame:
    """``docs`` with the columns of ``FEATURES`` (replacing any so named), with or without the text."""
    kept = [c for c in docs.columns if (keep_text or c != "text") and c not in FEATURES]
    schema = schema_with(docs, kept, ", ".join(f"{name} long" for name in FEATURES))

    def measure(batches):
        for batch in batches:
            rows = [text_features(t.as_py()) for t in batch.column("text")]
            columns = [pa.array([row[i] for row in rows], type=pa.int64()) for i in range(len(FEATURES))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *columns],
                                             names=[*kept, *FEATURES])

    return docs.mapInArrow(measure, schema)


def base_failed() -> Column:
    """Too short, or more than half of the words in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def rule_values() -> dict[str, Column]:
    """Each rule's value, 0 to 1, higher for worse texts."""
    words, chars = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("word_chars"), F.lit(1))
    return {
        "symbols": F.least(F.lit(1.0), 2 * F.col("n_symbols") / chars),
        "repeated_words": F.col("n_repeat_words") / words,
        "repeated_lines": F.least(F.lit(1.0), 10 * F.col("n_dup_lines") / words),
        "long_words": F.least(F.lit(1.0), chars / words / 40),
    }


def _bin(value: Column) -> Column:
    return F.ceil(value * BINS).cast("int")


def stratum() -> Column:
    return sum(((F.col("n_words") >= start).cast("int") for start in STRATA[1:]), F.lit(0))


def upper_bound(rejected: int, total: int, level: float) -> float:
    """The largest rate at which ``rejected`` or fewer of ``total`` still has probability ``level``."""
    if rejected >= total:
        return 1.0

    def at_most(rate: float) -> float:
        odds, log_term = (1 - rate) / rate, (
            math.lgamma(total + 1) - math.lgamma(rejected + 1) - math.lgamma(total - rejected + 1)
            + rejected * math.log(rate) + (total - rejected) * math.log1p(-rate))
        term = sum_ = 1.0
        for k in range(rejected, 0, -1):
            term *= k / (total - k + 1) * odds
            sum_ += term
            if term < 1e-16 * sum_:
                break
        return math.exp(log_term) * sum_

    low, high = rejected / total, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if at_most(middle) > level else (low, middle)
    return high


def choose_cutoff(good: list[int], bad: list[int], allowed: float, level: float) -> int:
    """From rows per bin, the bin above which texts are rejected; ``BINS`` rejects none.
    Of the certified cutoffs, the one that gains most: bad share less ten times good share."""
    best, best_gain, false, caught = BINS, 0.0, 0, 0
    for cutoff in range(BINS - 1, -1, -1):
        false, caught = false + good[cutoff + 1], caught + bad[cutoff + 1]
        if not sum(good) or upper_bound(false, sum(good), level) > allowed:
            break
        gain = caught / max(sum(bad), 1) - 10 * false / sum(good)
        if gain > best_gain:
            best, best_gain = cutoff, gain
    return best


def fit_cutoffs(labelled: DataFrame) -> dict[tuple[int, str], int]:
    """Cutoff bins per (stratum, rule) from rows with ``FEATURES`` and ``quality`` (1 good,
    0 bad, others ignored). What reaches the driver is one count per stratum, rule, label and bin."""
    rules = rule_values()
    values = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), _bin(value).alias("bin"))
                                 for name, value in rules.items()]))
    counts = (labelled.filter(~base_failed() & F.col("quality").isin(0, 1))
              .select(stratum().alias("stratum"), "quality", values.alias("v"))
              .groupBy("stratum", "v.rule", "quality", "v.bin").count().collect())
    tables = {(s, name, label): [0] * (BINS + 1)
              for s in range(len(STRATA)) for name in rules for label in (0, 1)}
    for row in counts:
        tables[row["stratum"], row["rule"], row["quality"]][row["bin"]] += row["count"]
    tests = len(STRATA) * len(rules)
    return {(s, name): choose_cutoff(tables[s, name, 1], tables[s, name, 0],
                                     MAX_FALSE_REJECTION / len(rules), ERROR_LEVEL / tests)
            for s in range(len(STRATA)) for name in rules}


def passes(cutoffs: dict[tuple[int, str], int]) -> Column:
    """Whether a row with ``FEATURES`` passes the base rule and the cutoffs of its stratum."""
    rules, place = rule_values(), stratum()
    rejected = [(place == s) & (_bin(rules[name]) > cutoff)
                for (s, name), cutoff in cutoffs.items() if cutoff < BINS]
    out = base_failed()
    for condition in rejected:
        out = out | condition
    return ~out


def judge_documents(docs: DataFrame, labels: DataFrame, keep_text: bool = False) -> DataFrame:
    """``docs``, with or without texts, with ``FEATURES``, ``base_failed`` and ``kept``. Labels join on
    ``doc_id``; a document labelled twice counts as bad if any label says so. Without labels
    only the base rule rejects."""
    measured = stored(with_features(docs, keep_text), "quality-features")
    marks = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    cutoffs = fit_cutoffs(measured.select("doc_id", *FEATURES).join(marks, "doc_id"))
    return measured.withColumn("base_failed", base_failed()).withColumn("kept", passes(cutoffs))

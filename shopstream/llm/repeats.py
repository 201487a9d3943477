"""Repeated passages by a distributed, enhanced suffix array.

Sorting all suffixes of a corpus in one place is out of the question, so the suffixes are
dealt out by content. Every string of ``length`` bytes has an anchor: its ``GRAM``-byte piece of lowest
hash. Equal strings have equal anchors at equal places, so repeats meet under their anchor's hash.
The strings that share one anchor overlap; together they are the anchor's context.

Contexts that occur twice are repeated as a whole. For the others of an anchor hash, the suffixes
that start at the anchors are sorted, with the lengths of common prefixes between neighbours.
A scan with a stack turns these into the tree of common-prefix intervals. Within an interval, the
texts to the left are compared: occurrences that agree there for long enough form a repeat
group, and where they differ the repeat is maximal. Groups name all their occurrences, not just neighbours.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.hashes import ODD, ByteHashes, mixed_bits
from shopstream.llm.tables import schema_with, text_chunks
from shopstream.session import stored

GRAM = 32
#: An anchor hash with more distinct contexts than this is split into single strings.
MAX_CONTEXTS = 20_000
#: Characters that stand for a word where repeats are counted in words, 6 bits of its hash each.
WORD_CODE = 6

def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    blocks = np.full(-(-len(x) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(x)] = x
    blocks = blocks.reshape(-1, width)
    up = np.minimum.accumulate(blocks, axis=1).ravel()
    down = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(down[:len(x) - width + 1], up[width - 1:len(x)])


def find_anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Contexts of texts laid end to end: (text number, start, end, anchor, anchor hash, context hash),
    places relative to the text."""
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 6
    hashes = ByteHashes(data)
    places = np.arange(len(data) - GRAM + 1)
    grams = hashes.of(places, places + GRAM)
    lowest = _sliding_min(grams & np.uint64(0xFFFFFFFF00000000) | places.astype(np.uint64), length - GRAM + 1)
    at = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    change = np.zeros(len(at) + 1, np.int64)
    whole = offsets[1:] - offsets[:-1] >= length
    np.add.at(change, offsets[:-1][whole], 1)
    np.add.at(change, offsets[1:][whole] - length + 1, -1)
    inside = np.cumsum(change[:-1]) > 0
    new = np.ones(len(at), bool)
    new[1:] = at[1:] != at[:-1]
    owner = np.searchsorted(offsets, np.arange(len(at)), side="right") - 1
    new[1:] |= owner[1:] != owner[:-1]
    first = np.flatnonzero(inside & (new | ~np.concatenate([[False], inside[:-1]])))
    last = np.flatnonzero(inside & np.concatenate([new[1:] | ~inside[1:], [True]]))
    at, text, end = at[first], owner[first], last + length
    context = mixed_bits(hashes.of(first, end) + (at - first).astype(np.uint64) * ODD + (end - first).astype(np.uint64))
    base = offsets[text]
    return text, first - base, end - base, at - base, grams[at].view(np.int64), context.view(np.int64)


def contexts(docs: DataFrame, length: int) -> DataFrame:
    """All contexts of ``docs`` (doc_id, text_key, text)."""
    schema = schema_with(docs, ["doc_id", "text_key"], "start int, end int, at int, anchor long, context long")

    def scan(batches):
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch):
                text, *found = find_anchors(data, offsets, length)
                rows = pa.array(text + first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(rows), batch.column("text_key").take(rows),
                     *(pa.array(values, type=field) for values, field in
                       zip(found, (pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64())))],
                    names=schema.names)

    return docs.select("doc_id", "text_key", "text").mapInArrow(scan, schema)


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    differing = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differing.bit_length() + 7) // 8


def prefix_intervals(prefixes: list[int]) -> Iterator[tuple[int, int, int]]:
    """The common-prefix interval tree of a sorted array, from the common-prefix lengths of its
    neighbours: (length, first, last) per interval, inner ones first."""
    stack: list[tuple[int, int]] = []
    for place, value in enumerate([*prefixes, -1]):
        first = place
        while stack and stack[-1][0] > value:
            length, first = stack.pop()
            yield length, first, place
        if value >= 0 and (not stack or stack[-1][0] < value):
            stack.append((value, first))


def repeat_groups(lefts: list[bytes], rights: list[bytes], length: int) -> Iterator[tuple[int, int, list[int], list[int]]]:
    """Maximal repeats of ``length`` bytes or more around a common anchor. ``rights`` are the texts
    from the anchor on, ``lefts`` those before it, reversed. Yields (bytes common to the left, to the right,
    members, most bytes that each member shares to its left with another one)."""
    order = sorted(range(len(rights)), key=rights.__getitem__)
    prefixes = [common_prefix(rights[a], rights[b]) for a, b in zip(order, order[1:])]
    for right, first, last in prefix_intervals(prefixes):
        need = length - right
        members = [i for i in order[first:last + 1] if len(lefts[i]) >= need]
        if len(members) < 2:
            continue
        members.sort(key=lefts.__getitem__)
        shared = [0, *(common_prefix(lefts[a], lefts[b]) for a, b in zip(members, members[1:])), 0]
        start = 0
        for end in range(1, len(members) + 1):
            if end == len(members) or shared[end] < need:
                if end - start > 1:
                    inner = shared[start + 1:end]
                    most = [max(x, y) for x, y in zip([0, *inner], [*inner, 0])]
                    yield min(inner), right, members[start:end], most
                start = end


def _group_reach(rows: list[tuple[int, int, bytes]], length: int) -> Iterator[tuple[int, int, int]]:
    """(context, left, right): how far around the anchor each context is repeated elsewhere."""
    rows = list({row[0]: row for row in rows}.values())
    left, right = [0] * len(rows), [0] * len(rows)
    before = [raw[:at][::-1] for _, at, raw in rows]
    after = [raw[at:] for _, at, raw in rows]
    for _, reach, members, most in repeat_groups(before, after, length):
        for member, shared in zip(members, most):
            left[member], right[member] = max(left[member], shared), max(right[member], reach)
    return ((rows[i][0], left[i], right[i]) for i in range(len(rows)) if right[i])


def anchor_reach(pieces: DataFrame, length: int) -> DataFrame:
    """Reach of every context in ``pieces`` (anchor, context, at, raw), compared under its anchor hash."""
    def scan(batches):
        anchor, rows = None, []
        for batch in batches:
            out = []
            for key, context, at, raw in zip(*(batch.column(c).to_pylist() for c in ("anchor", "context", "at", "raw"))):
                if key != anchor:
                    out += [(anchor, *found) for found in _group_reach(rows, length)] if len(rows) > 1 else []
                    anchor, rows = key, []
                rows.append((context, at, raw))
            yield reach_batch(out)
        yield reach_batch([(anchor, *found) for found in _group_reach(rows, length)] if len(rows) > 1 else [])

    def reach_batch(rows):
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], type=kind) for i, kind in enumerate(kinds)],
                                          names=["anchor", "context", "left", "right"])

    return (pieces.select("anchor", "context", "at", "raw").repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(scan, "anchor long, context long, left int, right int"))


def crowded_reach(pieces: DataFrame, length: int) -> DataFrame:
    """The same for anchor hashes with too many contexts for one task: their strings are counted
    one by one, which needs no group in one place."""
    spot = F.explode(F.sequence(F.lit(0), F.length("raw") - length)).alias("spot")
    strings = pieces.select("anchor", "context", "at", "raw", spot).select(
        "anchor", "context", "at", "spot", F.xxhash64(F.expr(f"substring(raw, spot + 1, {length})")).alias("string"))
    repeated = strings.groupBy("anchor", "string").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    return (strings.join(repeated, ["anchor", "string"]).groupBy("anchor", "context")
            .agg(F.max(F.col("at") - F.col("spot")).alias("left"),
                 F.max(F.col("spot") + length - F.col("at")).alias("right")))


def repeated_spans(docs: DataFrame, length: int, max_contexts: int = MAX_CONTEXTS) -> DataFrame:
    """(text_key, spans): the byte ranges of each text covered by strings of ``length`` bytes that start
    anywhere else in ``docs`` (doc_id, text_key, text) too. Ranges may overlap. ``text_key`` stands for the text."""
    found = stored(contexts(docs, length), "repeat-contexts")
    kinds = found.groupBy("anchor", "context").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("text_key", "doc_id", "start", "end", "at")).alias("one"))
    beside = found.groupBy("anchor").agg(
        F.min("context").alias("_low"), F.max("context").alias("_high")).filter("_low < _high").select("anchor")
    kinds = stored(kinds.join(beside.withColumn("mixed", F.lit(True)), "anchor", "left")
                   .filter("mixed or n > 1"), "repeat-kinds")
    open_anchors = (kinds.filter("mixed").groupBy("anchor")
                    .agg(F.count(F.lit(1)).alias("size"), F.min("n").alias("least")).filter("least = 1"))
    wanted = (kinds.join(open_anchors, "anchor").groupBy("one.text_key", "one.doc_id")
              .agg(F.collect_list(F.struct("anchor", "context", "size", "one.start", "one.end", "one.at")).alias("wanted")))
    texts = docs.select("text_key", F.col("doc_id").alias("_doc"), F.encode("text", "UTF-8").alias("_raw"))
    pieces = texts.join(wanted, (texts["text_key"] == wanted["text_key"]) & texts["_doc"].eqNullSafe(wanted["doc_id"]))
    pieces = stored(pieces.select(F.inline(F.transform("wanted", lambda w: F.struct(
        w["anchor"].alias("anchor"), w["context"].alias("context"), w["size"].alias("size"),
        (w["at"] - w["start"]).alias("at"),
        F.substring(F.col("_raw"), w["start"] + 1, w["end"] - w["start"]).alias("raw"))))), "repeat-pieces")
    reach = anchor_reach(pieces.filter(F.col("size") <= max_contexts), length).unionByName(
        crowded_reach(pieces.filter(F.col("size") > max_contexts), length))
    single = reach.join(kinds.filter("n = 1"), ["anchor", "context"]).select(
        "one.text_key", (F.col("one.at") - F.col("left")).alias("from"), (F.col("one.at") + F.col("right")).alias("to"))
    whole = found.join(kinds.filter("n > 1").select("anchor", "context"), ["anchor", "context"]).select(
        "text_key", F.col("start").alias("from"), F.col("end").alias("to"))
    return single.unionByName(whole).groupBy("text_key").agg(F.collect_set(F.struct("from", "to")).alias("spans"))


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["from"], s["to"]) for s in spans or []):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def without(raw: bytes, spans: list[tuple[int, int]]) -> bytes:
    ends = [0, *(end for _, end in spans)]
    return b"".join(raw[a:b] for a, b in zip(ends, [*(start for start, _ in spans), len(raw)]))


def whole_characters(raw: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans without the parts of characters at their edges."""
    out = []
    for start, end in spans:
        while start < end and raw[start] & 0xC0 == 0x80:
            start += 1
        while start < end < len(raw) and raw[end] & 0xC0 == 0x80:
            end -= 1
        out.append((start, end))
    return out


def _with_spans(docs: DataFrame, spans_of) -> DataFrame:
    """(row, spans) for every row of ``docs``: all its columns in one, whatever their names, and the repeats in its text that
    ``spans_of`` finds, given (doc_id, text_key, text)."""
    keyed = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"), F.xxhash64("text").alias("text_key"))
    return keyed.join(spans_of(keyed.select("row.doc_id", "text_key", "row.text")), "text_key", "left").select("row", "spans")


def _with_texts(docs: DataFrame, spans_of, shortened) -> DataFrame:
    """``docs`` with each text that has repeats replaced by ``shortened`` (text, spans)."""
    names = docs.columns
    schema = schema_with(docs, names, "")

    def cut(batches):
        for batch in batches:
            columns = dict(zip(names, batch.column("row").flatten()))
            texts = [shortened(text, spans.as_py()) if text and spans.is_valid else text
                     for text, spans in zip(columns["text"].to_pylist(), batch.column("spans"))]
            columns["text"] = pa.array(texts, type=pa.string())
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=names)

    return _with_spans(docs, spans_of).mapInArrow(cut, schema)


def repeat_report(docs: DataFrame, length: int) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_bytes, n_removed, n_spans, the SHA-256 of the bytes that
    stay when every repeated string of ``length`` bytes is removed, and the text that stays, with whole characters at
    the cuts. Null texts count as empty. Rows with equal texts are repeats of each other, also with equal or null ids."""
    def report(batches):
        for batch in batches:
            rows = []
            doc_id, texts = batch.column("row").flatten()
            for text, spans in zip(texts, batch.column("spans")):
                raw, cut = (text.as_py() or "").encode(), merged(spans.as_py())
                kept = without(raw, cut)
                rows.append((len(raw), len(raw) - len(kept), len(cut), hashlib.sha256(kept).hexdigest(),
                             without(raw, whole_characters(raw, cut)).decode()))
            columns = [pa.array([row[i] for row in rows], type=pa.string() if i > 2 else pa.int64()) for i in range(5)]
            yield pa.RecordBatch.from_arrays([doc_id, *columns], names=schema.names)

    schema = schema_with(docs, ["doc_id"], "n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string")
    return _with_spans(docs.select("doc_id", "text"), lambda keyed: repeated_spans(keyed, length)).mapInArrow(report, schema)


def remove_repeats(docs: DataFrame, length: int) -> DataFrame:
    """``docs`` with the repeated strings of ``length`` bytes cut out of ``text``; characters stay whole.
    All rows and other columns stay; null texts stay null."""
    def shortened(text: str, spans: list[dict]) -> str:
        raw = text.encode()
        return without(raw, whole_characters(raw, merged(spans))).decode()

    return _with_texts(docs, lambda keyed: repeated_spans(keyed, length), shortened)


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of a text, which end at ASCII white space."""
    solid = np.zeros(len(data) + 2, np.int8)
    solid[1:-1] = ~((data == 32) | (data >= 9) & (data <= 13))
    step = np.diff(solid)
    return np.flatnonzero(step == 1), np.flatnonzero(step == -1)


def word_codes(text: str | None) -> str:
    """``text`` with ``WORD_CODE`` characters for each word and none between words."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    starts, ends = word_bounds(data)
    hashes = mixed_bits(ByteHashes(data).of(starts, ends) + (ends - starts).astype(np.uint64))
    codes = hashes[:, None] >> np.arange(0, 6 * WORD_CODE, 6, dtype=np.uint64) & np.uint64(63)
    return (codes + np.uint64(48)).astype(np.uint8).tobytes().decode()


def remove_repeated_words(docs: DataFrame, n_words: int) -> DataFrame:
    """``docs`` without the passages of ``n_words`` words or more that occur more than once in ``text``, however
    long the words are and whatever white space parts them. All rows and other columns stay; null texts stay null."""
    def spans_of(keyed: DataFrame) -> DataFrame:
        schema = schema_with(keyed, ["doc_id", "text_key"], "text string")

        def code(batches):
            for batch in batches:
                codes = pa.array([word_codes(text.as_py()) for text in batch.column("text")], type=pa.string())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), codes], names=schema.names)

        return repeated_spans(keyed.mapInArrow(code, schema), n_words * WORD_CODE)

    def shortened(text: str, spans: list[dict]) -> str:
        raw = text.encode()
        starts, ends = word_bounds(np.frombuffer(raw, np.uint8))
        whole = [{"from": -(-s["from"] // WORD_CODE), "to": s["to"] // WORD_CODE} for s in spans]
        return without(raw, [(int(starts[a]), int(ends[b - 1])) for a, b in merged(whole)]).decode()

    return _with_texts(docs, spans_of, shortened)

"""Live one-to-one matching of payments and receipts, with keyed state and timers.

Each pay id keeps its rows in Spark's state store, in time slices. A new row, however late, is put in its place and the
pairs of its slice are worked out again. The next slice follows only if what is left waiting at the end of this one changed. So a
late row corrects earlier matches, and the rows of a busy pay id are never all read at once.

The watermark only drives the timers that report a row as unmatched. It is not part of the rows that reach the state, so none
is dropped for being late. What still waits when the input ends is read from the state itself.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from ..functions.time import duration_us, epoch_us
from ..session import fresh_dir
from .live import payment_side, receipt_side, stream_feed

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
SIDES = ("payment", "receipt")
_STATE = "ts array<long>, kind array<int>, seq array<long>, takes array<boolean>, partner array<long>"


class SlotMatcher(StatefulProcessor):
    """One waiting slot per pay id. A row matches the waiting row if that is of the other kind and close enough; else it waits
    itself. ``takes`` marks rows that matched the one before them: after any other row, that row is the waiting one."""

    def __init__(self, tolerance: str = "5 seconds", slice_: str = "10 minutes"):
        self.tolerance, self.width = duration_us(tolerance), duration_us(slice_)

    def init(self, handle) -> None:
        self.handle = handle
        self.slices = handle.getMapState("rows", "slice long", _STATE)

    def _read(self, at: int) -> list[list]:
        if not self.slices.containsKey((at,)):
            return []
        return [list(row) for row in zip(*self.slices.getValue((at,)))]

    def _write(self, at: int, rows: list[list]) -> None:
        self.slices.updateValue((at,), tuple(list(column) for column in zip(*rows)))

    def handleInputRows(self, key, rows, timerValues):
        waiting = defaultdict(list)
        for row in rows:
            waiting[row.us // self.width].append([row.us, row.kind, row.seq, False, None])
        while waiting:
            at = min(waiting)
            added = waiting.pop(at)
            earlier, old = self._read(at - 1), self._read(at)
            before = {(row[1], row[2]): row[4] for row in [*earlier[-1:], *old]}
            tail = old[-1][:4] if old else None
            merged = sorted([*old, *added], key=lambda row: row[:3])
            last = earlier[-1] if earlier and not earlier[-1][3] else None
            if last:
                last[4] = None
            for row in merged:
                row[3] = last is not None and last[1] != row[1] and row[0] - last[0] <= self.tolerance
                row[4] = None
                if row[3]:
                    row[4], last[4] = last[2], row[2]
                last = None if row[3] else row
            self._write(at, merged)
            if earlier:
                self._write(at - 1, earlier)
            if merged[-1][:4] != tail and self.slices.containsKey((at + 1,)):
                waiting[at + 1]  # an entry without new rows: its pairs may change
            for us, kind, seq, _, partner in [*earlier[-1:], *merged]:
                if partner is None:
                    if before.get((kind, seq), 0) is not None:
                        self.handle.registerTimer((us + self.tolerance) // 1000 + 1)
                elif before.get((kind, seq)) != partner:
                    yield Row(pay_id=key[0], side=SIDES[kind], seq=seq, us=us, matched_seq=partner)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        """Report what still waits when event time is more than the tolerance past it."""
        due = expiredTimerInfo.getExpiryTimeInMs() - 1
        at = (due * 1000 - self.tolerance) // self.width
        for us, kind, seq, _, partner in self._read(at):
            if partner is None and (us + self.tolerance) // 1000 == due:
                yield Row(pay_id=key[0], side=SIDES[kind], seq=seq, us=us, matched_seq=None)

    def close(self) -> None:
        pass


def run_matching(spark: SparkSession, rows: DataFrame, work: str, tolerance="5 seconds", **trigger) -> None:
    """Match the stream ``rows`` (side, seq, pay_id, event_time) and append every decision to the table ``changes`` in ``work``: matches,
    corrections and rows reported as unmatched. Running again with the same ``work`` goes on where it stopped. By
    default it takes all input that is there; ``trigger`` can make it run until stopped."""
    timed = rows.withWatermark("event_time", "0 seconds").select(
        "pay_id", (F.col("side") == SIDES[1]).cast("int").alias("kind"), "seq", epoch_us("event_time").alias("us"))
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        changes = timed.groupBy("pay_id").transformWithState(
            SlotMatcher(tolerance), "pay_id string, side string, seq long, us long, matched_seq long", "append", "EventTime")
        query = (changes.writeStream.format("parquet").option("path", f"{work}/changes").option("checkpointLocation", f"{work}/checkpoint")
                 .trigger(**(trigger or {"availableNow": True})).start())
        query.awaitTermination()
    finally:
        spark.conf.set(PROVIDER, before)


def matched_rows(spark: SparkSession, work: str) -> DataFrame:
    """Every payment and receipt with its partner, or none, as the state of the job in ``work`` has it."""
    state = (spark.read.format("statestore").option("path", f"{work}/checkpoint").option("stateVarName", "rows").load()
             .select("key.pay_id", F.inline(F.arrays_zip(*[F.col(f"user_map_value.{c}").alias(c) for c in ("ts", "kind", "seq", "partner")]))))
    side = F.when(F.col("kind") == 0, SIDES[0]).otherwise(SIDES[1])
    return state.select(side.alias("side"), "seq", "pay_id", F.timestamp_micros("ts").alias("ts"), F.col("partner").alias("matched_seq"))


def reconcile_one_to_one_stream(spark: SparkSession, tables_dir: str, work: str | None = None, pay_files: str | None = None,
                                receipt_files: str | None = None) -> DataFrame:
    """One-to-one matches of payments and receipts within 5 s, both feeds read as streams."""
    work = work or fresh_dir(spark, "reconcile_one_to_one_stream")
    columns = ["side", "seq", "pay_id", "event_time"]
    rows = payment_side(stream_feed(spark, tables_dir, "order_log", pay_files)).select(*columns).unionByName(
        receipt_side(stream_feed(spark, tables_dir, "receipt_log", receipt_files)).select(*columns))
    run_matching(spark, rows, work)
    return matched_rows(spark, work)

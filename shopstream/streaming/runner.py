"""A micro-batch runner for live jobs whose rules depend on arrival order.

The jobs read a feed with ``readStream`` and handle each micro-batch in
``foreachBatch``. What a batch must remember for later ones (the newest event time seen,
partial window counts, rows still waiting for a match) is written as *state tables*
under the job's work folder, one partition per batch id, and every output is written
the same way. A batch only reads state of earlier batches and overwrites its own
partitions, so a batch replayed after a failure or a restart (Spark replays the last
uncommitted batch with the same id and rows) gives the same result: no loss, no
double counting. Spark's own checkpoint records which input has been consumed.

Within a batch, rows are ordered by ``seq``, so the newest earlier event time ``M(r)``
of every row is exact, whatever the batch boundaries are; the state carries the
high-water mark from batch to batch. When the input ends, the handler's ``finish``
closes every window and timer that is still open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import epoch_us
from ..operators.arrival import prefix_max
from ..session import path_exists


#: Batch id under which the end of the input writes its results. A job that resumes with more input
#: does not see them as state, and its own end replaces them.
FINAL_BATCH = 1 << 40


class BatchContext:
    """State and output access for one micro-batch (or the final flush)."""

    def __init__(self, spark: SparkSession, work: str, batch_id: int, written: dict | None = None):
        self.written = {} if written is None else written  # state folders made in this run
        self.spark = spark
        self.work = work
        self.batch_id = batch_id

    def _base(self, kind: str, name: str) -> str:
        return f"{self.work}/{kind}/{name}"

    def put(self, name: str, df: DataFrame, kind: str = "state") -> None:
        """Write this batch's partition of table ``name``, replacing a previous attempt."""
        path = f"{self._base(kind, name)}/batch={self.batch_id}"
        df.write.mode("overwrite").parquet(path)
        if kind == "state":
            self.written[name, self.batch_id] = path

    def emit(self, name: str, df: DataFrame) -> None:
        """Write this batch's rows of output ``name``."""
        self.put(name, df, kind="out")

    def _batches(self, base: str, key: str) -> list[tuple[int, str]]:
        """``(id, path)`` of the ``<key>=<id>`` folders under ``base``."""
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(base)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(hpath):
            return []
        found = []
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(key + "="):
                found.append((int(name.split("=", 1)[1]), status.getPath().toString()))
        return sorted(found)

    def read(self, name: str, kind: str = "state", include_current: bool = False) -> DataFrame | None:
        """Rows of table ``name`` from earlier batches (and this one if asked), with
        their ``batch`` id; None before the first write. If the table was compacted,
        the newest snapshot stands for all batches up to it. A batch never reads its own
        snapshot, so one that is replayed starts from the same state as before."""
        upper = self.batch_id if include_current else self.batch_id - 1
        snapshots = [(k, p) for k, p in self._batches(self._base(kind, name + "__compact"), "upto")
                     if k < self.batch_id]
        since = snapshots[-1][0] if snapshots else -1
        paths = [p for k, p in self._batches(self._base(kind, name), "batch") if since < k <= upper]
        parts = []
        if snapshots:
            parts.append(self.spark.read.parquet(snapshots[-1][1]))
        if paths:
            parts.append(self.spark.read.option("basePath", self._base(kind, name)).parquet(*paths))
        if not parts:
            return None
        out = parts[0]
        for more in parts[1:]:
            out = out.unionByName(more)
        return out

    def compact(self, name: str, keep, every: int = 16) -> None:
        """Every ``every`` batches, replace table ``name`` (up to this batch) by a snapshot
        of the rows that ``keep`` (a column condition) still needs. Later reads start
        from the snapshot, so state a closed window no longer needs is not read again."""
        if self.batch_id % every != every - 1:
            return
        current = self.read(name, include_current=True)
        if current is not None:
            target = f"{self._base('state', name + '__compact')}/upto={self.batch_id}"
            current.where(keep).write.mode("overwrite").parquet(target)
            self.written[name, "upto"] = self.batch_id

    def drop_replaced(self) -> None:
        """Delete state folders of this run that a snapshot of a finished batch stands for."""
        for name, batch in list(self.written):
            upto = self.written.get((name, "upto"), -1)
            if batch != "upto" and batch <= upto < self.batch_id:
                path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.written.pop((name, batch)))
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def check_arrival(self, batch: DataFrame) -> None:
        """Stop if ``batch`` holds arrivals older than those of earlier batches: every rule that
        looks back would silently miss them."""
        first, last = batch.agg(F.min("seq"), F.max("seq")).first()
        before = self.read("arrivals")
        newest = before.agg(F.max("last")).first()[0] if before is not None else None
        if None not in (first, newest) and first <= newest:
            raise ValueError(f"seq {first} arrived after seq {newest}: deliver the files of a feed in order of "
                             "seq, or all in one batch")
        self.put("arrivals", self.spark.createDataFrame([(last,)], "last long"))

    def high_water_mark(self) -> int | None:
        """Newest event time (epoch microseconds) of all earlier batches."""
        marks = self.read("hwm")
        if marks is None:
            return None
        row = marks.agg(F.max("hwm_us").alias("m")).first()
        return row["m"]

    def save_high_water_mark(self, value: int | None) -> None:
        self.put("hwm", self.spark.createDataFrame([(value,)], "hwm_us long"))


def with_arrival_max(batch: DataFrame, carried_us: int | None, time_col: str = "event_time",
                     out_col: str = "_m") -> DataFrame:
    """Add ``out_col``: the newest event time among earlier arrivals, counting rows of
    earlier batches through the carried high-water mark."""
    marked = prefix_max(batch, time_col, "_m_in")
    carried = F.lit(carried_us).cast("long")
    newest = F.greatest(epoch_us("_m_in"), carried)
    return marked.withColumn(out_col, F.timestamp_micros(newest)).drop("_m_in")


def batch_max_us(batch: DataFrame, time_col: str = "event_time") -> int | None:
    row = batch.agg(F.max(epoch_us(time_col)).alias("m")).first()
    return row["m"]


class Handler:
    """What a live job does per micro-batch and when the input ends."""

    def on_batch(self, ctx: BatchContext, batch: DataFrame) -> None:
        raise NotImplementedError

    def finish(self, ctx: BatchContext) -> None:
        """Close everything still open at the end of the input."""


def run_to_end(spark: SparkSession, stream: DataFrame, handler: Handler, work: str,
               finish: bool = True) -> int:
    """Run ``stream`` through ``handler`` over all input available now, then (with
    ``finish``) close what is open. Returns the number of the next batch. Running again
    with the same ``work`` folder resumes from Spark's checkpoint there."""
    written: dict = {}

    def process(batch: DataFrame, batch_id: int) -> None:
        context = BatchContext(spark, work, int(batch_id), written)
        context.drop_replaced()
        if "side" not in batch.columns:  # two feeds in one stream number their rows separately
            context.check_arrival(batch)
        handler.on_batch(context, batch)

    query = (stream.writeStream.foreachBatch(process)
             .option("checkpointLocation", f"{work}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    progress = query.lastProgress
    next_batch = int(progress["batchId"]) + 1 if progress else 0
    marks = BatchContext(spark, work, FINAL_BATCH).read("hwm")
    if marks is not None:
        last = marks.agg(F.max("batch").alias("b")).first()["b"]
        if last is not None:
            next_batch = max(next_batch, int(last) + 1)
    if finish:
        handler.finish(BatchContext(spark, work, FINAL_BATCH))
    return next_batch


def read_output(spark: SparkSession, work: str, name: str) -> DataFrame | None:
    base = f"{work}/out/{name}"
    if not path_exists(spark, base):
        return None
    return spark.read.option("basePath", base).parquet(base)

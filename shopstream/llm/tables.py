"""Reading tables, cutting lineage, and walking text batches in bounded pieces."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopstream.session import table_path

#: Text worked on at once, unless a single one is longer. Hashing takes about 75 bytes of memory for each of its bytes.
CHUNK_BYTES = 1_000_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def schema_with(df: DataFrame, kept: list[str], added: str) -> StructType:
    """The schema of columns ``kept`` of ``df`` followed by the columns that the DDL ``added`` names."""
    return StructType(df.select(*[f"`{c}`" for c in kept]).schema.fields + StructType.fromDDL(added).fields)


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether crc32 of ``key`` as text, modulo ``folds``, equals ``fold`` (null key: no)."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == fold, F.lit(False))


def bounded_sample(df: DataFrame, key: str, max_rows: int, seed: str) -> DataFrame:
    """All rows if there are at most ``max_rows``, else about that many, picked by a hash
    of ``key``: a narrow count, then a filter, so nothing is shuffled to draw them."""
    total = df.count()
    if total <= max_rows:
        return df
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1_000_000)) / 1e6
    return df.filter(u < max_rows / total)


def even_sample(label: str, df: DataFrame, key: str, max_rows: int, seed: str) -> DataFrame:
    """At most about ``max_rows`` rows, with an equal share for each value of ``label``, so that a rare one
    is drawn however large ``df`` grows. Values with fewer rows than their share keep all of them."""
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_size"))
    labels = max(sizes.count(), 1)
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 52)) / float(1 << 52)
    return df.join(sizes, label).filter(u * F.col("_size") < max_rows / labels).select(df.columns)


def text_chunks(batch: pa.RecordBatch, column: str = "text",
                max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Row ranges of a batch holding about ``max_bytes`` of text each: (first row, end row,
    UTF-8 bytes, offsets of the rows' texts within them). Null texts are empty."""
    texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end

"""Helpers of the corpus operators: landed tables, running totals, bounded Arrow slices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedscope.session import run_folder

# Rows of one group that are numbered together; larger groups are cut into slices.
SLICE_ROWS = 50_000
# Text that a task expands into numpy arrays at once.
SLICE_BYTES = 2 << 20


def landed(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    What is read later comes from files that every executor reaches, so a lost
    executor costs no recomputation, and rows keep the values they got once.
    """
    path = run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_totals(df: DataFrame, keys: list[str], value, order: list[str], n_rows: int,
                   name: str = "before") -> DataFrame:
    """Add the sum of ``value`` over the rows that precede each row within its ``keys``.

    Rows are ordered by a hash slice and then by ``order``, so a key that holds a
    large part of the table is summed by many tasks: each slice gets its own
    running sum, on top of the total of the slices before it.  ``keys`` must not
    hold nulls, and ``order`` must tell rows apart for the result to be repeatable.
    """
    slices = max(1, -(-n_rows // SLICE_ROWS))
    df = (df.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)).cast("int"))
          .withColumn("_value", value))
    earlier = (Window.partitionBy(*keys).orderBy("_slice")
               .rowsBetween(Window.unboundedPreceding, -1))
    starts = (df.groupBy(*keys, "_slice").agg(F.sum("_value").alias("_part"))
              .select(*keys, "_slice", F.coalesce(F.sum("_part").over(earlier), F.lit(0)).alias("_start")))
    within = (Window.partitionBy(*keys, "_slice").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (df.withColumn("_within", F.coalesce(F.sum("_value").over(within), F.lit(0)))
            .join(starts, [*keys, "_slice"])
            .withColumn(name, F.col("_start") + F.col("_within"))
            .drop("_slice", "_value", "_start", "_within"))


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut Arrow batches into runs of rows with about ``limit`` bytes of text.

    Yields the rows, their text as one byte array, and the ``n + 1`` offsets of the
    texts in it.  A null text counts as empty; a text above the limit comes alone.
    """
    for batch in batches:
        texts = batch.column(column)
        if texts.null_count:
            texts = texts.fill_null("")
        texts = texts.cast(pa.large_string())
        n = len(texts)
        if n == 0:
            continue
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + n + 1]
        held = texts.buffers()[2]
        data = np.frombuffer(held, dtype=np.uint8) if held is not None else np.zeros(0, np.uint8)
        start = 0
        while start < n:
            stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
            stop = min(n, max(stop, start + 1))
            yield (batch.slice(start, stop - start), data[offsets[start]:offsets[stop]],
                   offsets[start:stop + 1] - offsets[start])
            start = stop

"""Exact vector searches in blocks: every block of queries meets every shard of the rows.

Components count as whole numbers, ``floor(256 * x)``, so that scores are exact and ties
are real.  Rows are dealt out evenly, whatever their ids and labels, and a task holds one
block of queries and one shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256
# Components from this size on don't take part, as scores of long vectors would pass 64 bits.
LARGEST = float(1 << 20)
SHARD_ROWS = 8192
BLOCK_ROWS = 32768
MOST_TASKS = 20_000


def whole_numbers(vectors: DataFrame, *carry: str) -> DataFrame:
    """``vec_id``, ``carry`` and the scaled components as ``v``.

    Left out are rows without vec_id, and those whose vector is null or has a component
    that is null, not finite, or ``LARGEST`` or more in size.
    """
    x = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), *carry, x.alias("x"))
    fits = F.forall("x", lambda c: c.isNotNull() & (F.abs(c) < LARGEST))
    return (rows.where(F.col("vec_id").isNotNull() & F.coalesce(fits, F.lit(False)))
            .select("vec_id", *carry, F.transform("x", lambda c: F.floor(c * SCALE).cast("int")).alias("v")))


def search_shards(queries: DataFrame, rows: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table],
                  schema: str) -> DataFrame:
    """What ``search(block of queries, shard of rows)`` returns for all blocks and shards."""
    blocks = max(1, ceil(queries.count() / BLOCK_ROWS))
    shards = max(1, ceil(rows.count() / SHARD_ROWS))
    place = ["_block", "_shard"]
    tasks = min(4 * blocks * shards, MOST_TASKS)

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        nth = F.pmod(F.monotonically_increasing_id(), F.lit(n_own)).cast("int")
        return (df.withColumn(own, nth).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))
                .repartition(tasks, *place).groupBy(*place))

    def search_named(a: pa.Table, b: pa.Table) -> pa.Table:
        return search(a.drop_columns(place), b.drop_columns(place))

    return (dealt(queries, "_block", blocks, "_shard", shards)
            .cogroup(dealt(rows, "_shard", shards, "_block", blocks)).applyInArrow(search_named, schema))


def by_length(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and components (row by row) of the vectors of each length; a repeated vec_id counts once."""
    ids, first = np.unique(table["vec_id"].to_numpy(), return_index=True)
    v = table["v"].combine_chunks()
    lengths = v.value_lengths().to_numpy()[first]
    for d in np.unique(lengths):
        rows = first[lengths == d]
        yield rows, v.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), d)


def pairs_of_lengths(queries: pa.Table, rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Queries and rows of equal length: their row numbers, query vectors, and one line of numbers for each dimension of the rows."""
    shard = {x.shape[1]: (at, x) for at, x in by_length(rows)}
    for at, q in by_length(queries):
        if q.shape[1] in shard:
            where, x = shard[q.shape[1]]
            # Doubles hold all sums up to 2^53 exactly, and multiply faster.
            top = float(np.abs(q).max(initial=0)) * float(np.abs(x).max(initial=0)) * q.shape[1]
            kind = np.float64 if top < 2 ** 53 else np.int64
            yield at, where, q.astype(kind), np.ascontiguousarray(x.T.astype(kind))


def best_first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores; ties go to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        some = np.flatnonzero(scores >= least)
        return some[np.lexsort((ids[some], -scores[some]))[:k]]
    return np.lexsort((ids, -scores))

"""Near-duplicate embeddings by Euclidean locality-sensitive hashing with exact cosine checks.

Normalised vectors are projected on random Gaussian directions (2-stable, so that
projections keep Euclidean distances), shifted and cut into cells.  The cells of
several projections name a bucket; several tables of buckets make it likely that two
near vectors meet at least once.  All vectors of a bucket are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, erf, exp, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.llm.shared import landed
from feedscope.llm.words import mix
from feedscope.operators.graph import connected_components
from feedscope.sources.tables import read_table

CELL = 2.0
# Chance that a pair right at the threshold meets in some table; nearer pairs do better.
RECALL = 0.97
# Vectors of one bucket that are compared at once; a larger bucket is cut into chunks,
# and each pair of chunks is a block of its own.
CHUNK = 1024
# Rows that one task compares; it holds whole blocks.
TASK_ROWS = 8192


def meeting_chance(distance: float, cell: float = CELL) -> float:
    """The chance that two vectors at ``distance`` fall in the same cell of one projection."""
    r = cell / distance
    return erf(r / sqrt(2)) - 2 / (sqrt(2 * pi) * r) * (1 - exp(-r * r / 2))


def table_shape(n: int, cosine: float) -> tuple[int, int]:
    """Projections per table and number of tables for ``n`` vectors.

    So many projections that unrelated vectors, at right angles, share a bucket with
    about one other; then so many tables that near pairs meet with ``RECALL``.
    """
    projections = max(4, ceil(log(max(n, 2)) / -log(meeting_chance(sqrt(2)))))
    near = meeting_chance(sqrt(2 - 2 * cosine)) ** projections
    return projections, ceil(log(1 - RECALL) / log(1 - near))


def bucket_keys(unit: np.ndarray, projections: int, tables: int) -> np.ndarray:
    """A 32-bit bucket name for every vector and table."""
    rng = np.random.default_rng(unit.shape[1])
    lines = rng.standard_normal((unit.shape[1], tables * projections))
    cells = np.floor((unit @ lines + rng.uniform(0, CELL, tables * projections)) / CELL).astype(np.int64)
    cells = cells.view(np.uint64).reshape(len(unit), tables, projections)
    key = np.full((len(unit), tables), unit.shape[1], dtype=np.uint64)
    for i in range(projections):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + cells[:, :, i])
    return (key >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so that very large or small components don't leave double precision.
    x = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _with_keys(batches: Iterator[pa.RecordBatch], projections: int, tables: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch.column("vector")
        lengths = vectors.value_lengths().to_numpy()
        keys = np.zeros((len(lengths), tables), dtype=np.int32)
        for d in np.unique(lengths):
            here = np.flatnonzero(lengths == d)
            keys[here] = bucket_keys(_unit(vectors.take(pa.array(here)).flatten().to_numpy().reshape(-1, d)), projections, tables)
        offsets = pa.array(np.arange(len(lengths) + 1, dtype=np.int32) * tables)
        keys = pa.ListArray.from_arrays(offsets, pa.array(keys.ravel()))
        yield pa.RecordBatch.from_arrays([*batch.columns, keys], names=[*batch.schema.names, "keys"])


def _labels(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For ``n`` rows linked by pairs (a, b): the first row of each row's component."""
    low = np.arange(n)
    while True:
        new = low.copy()
        np.minimum.at(new, a, low[b])
        np.minimum.at(new, b, low[a])
        new = new[new]
        if np.array_equal(new, low):
            return low
        low = new


def _compare(table: pa.Table, cosine: float) -> pa.Table:
    """Links within the blocks of one task: per vector its number of links and its component's first vector."""
    block = table["block"].to_numpy()
    order = np.argsort(block, kind="stable")
    edges = np.flatnonzero(np.diff(block[order])) + 1
    rep, copies, chunk, nth = (table[c].to_numpy() for c in ("rep", "copies", "chunk", "nth"))
    lengths = table["vector"].combine_chunks().value_lengths().to_numpy()
    flat = table["vector"].combine_chunks().flatten().to_numpy()
    starts = np.cumsum(lengths) - lengths
    keys = table["keys"].combine_chunks().flatten().to_numpy().reshape(len(rep), -1)
    out_rep, out_links, out_first = [], [], []
    for rows in np.split(order, edges):
        d = lengths[rows[0]]
        rows = rows[lengths[rows] == d]
        unit = _unit(flat[starts[rows][:, None] + np.arange(d)])
        a, b = np.nonzero(np.triu(unit @ unit.T >= cosine, 1))
        if not len(a):
            continue
        keep = np.ones(len(a), dtype=bool)
        if chunk[rows].min() != chunk[rows].max():  # pairs within a chunk have a block of their own
            keep = chunk[rows[a]] != chunk[rows[b]]
        for t in range(nth[rows[0]]):  # a pair counts in the first table where it meets
            keep &= keys[rows[a], t] != keys[rows[b], t]
        a, b = a[keep], b[keep]
        if not len(a):
            continue
        n = len(rows)
        links = (np.bincount(a, copies[rows[b]], n) + np.bincount(b, copies[rows[a]], n)).astype(np.int64)
        linked = np.flatnonzero(links)
        out_rep.append(rep[rows[linked]])
        out_links.append(links[linked])
        out_first.append(rep[rows[_labels(a, b, n)[linked]]])
    none = [np.zeros(0, np.int64)]
    return pa.table({"rep": np.concatenate(out_rep or none), "links": np.concatenate(out_links or none),
                     "first": np.concatenate(out_first or none)})


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Link vectors whose cosine similarity is ``cosine`` or more, and group them by links.

    ``vectors`` needs integer ``vec_id`` and array ``embedding``; other columns are ignored.  Returns one row
    per row: ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (the smallest vec_id reachable, itself included) and ``kept`` (whether that is
    itself).  A vector that is null, empty, zero, or holds a null or non-finite
    component links with nothing, and so do vectors of different lengths.  Equal vectors are one class with a
    count, and are linked by it.  A row without vec_id takes no part: its n_links is
    0, its component_id null, and it is kept.
    """
    v = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = F.coalesce(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("vector")).withColumn("usable", usable)
    named = [F.xxhash64("vector").alias("name_a"), F.hash("vector").alias("name_b")]
    classes = landed(rows.where("usable").select("vec_id", "vector", *named).groupBy("name_a", "name_b")
                     .agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")),
                     "vector-classes")
    projections, tables = table_shape(classes.count(), cosine)
    schema = "rep long, copies long, vector array<double>, keys array<int>"
    keyed = landed(classes.select("rep", "copies", "vector").mapInArrow(
        lambda batches: _with_keys(batches, projections, tables), schema), "vector-keys")

    members = keyed.select("rep", F.posexplode("keys").alias("nth", "key"))
    sizes = members.groupBy("nth", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    chunks = F.ceil(F.col("n") / CHUNK).cast("int")
    blocks = (members.join(sizes, ["nth", "key"])
              .withColumn("chunk", F.pmod(F.xxhash64("rep"), chunks).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
              .select("rep", "nth", "chunk", F.xxhash64("nth", "key", F.least("chunk", "other"),
                                                        F.greatest("chunk", "other")).alias("block")))
    blocks = landed(blocks, "vector-blocks")
    tasks = max(1, ceil(blocks.count() / TASK_ROWS))
    found = landed(blocks.join(keyed, "rep").groupBy(F.pmod("block", F.lit(tasks)).alias("task"))
                   .applyInArrow(lambda t: _compare(t, cosine), "rep long, links long, first long"), "vector-links")
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("rep").alias("src"), F.col("first").alias("dst")))
    known = (classes.select("name_a", "name_b", "rep", "copies").join(links, "rep", "left")
             .join(groups.toDF("rep", "component"), "rep", "left")
             .select("name_a", "name_b", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("component", "rep").alias("component")))
    return (rows.select("vec_id", *[F.when(F.col("usable"), c).alias(n) for c, n in zip(named, ("name_a", "name_b"))])
            .join(known, ["name_a", "name_b"], "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]))

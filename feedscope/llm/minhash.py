"""Near-duplicate documents by MinHash with tensored banding, confirmed on full shingle sets.

Ordinary banding needs fresh minhashes for every table.  Here two small collections
of half keys are computed, ``HALVES`` each, and every pair of one left and one right
half key is the key of a table: 100 tables of six minhashes from 60 minhashes, not
600.  Two sets with similarity s meet in some table with probability
``(1 - (1 - s^3)^10)^2``: 0.998 at 0.8, 0.9999 at 0.9.

Equal sets are one class before anything is paired.  In each bucket, members are
first compared with the bucket's smallest one only, which joins most of a large group of
near copies with one comparison a member.  Members that meet a component without
being in it are then compared with all of its members, in blocks: the full sets of a
block are multiplied as matrices, and only links between components are passed on.  So
no link between components is lost and the pairs inside a group are never listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedscope.llm.shared import landed, text_slices
from feedscope.llm.words import mix, shingle_sets
from feedscope.operators.graph import connected_components
from feedscope.operators.joins import bounded_broadcast
from feedscope.sources.tables import read_table

HALVES = 10
HALF_ROWS = 3
# Tables that a set must share with a bucket's smallest one to be compared with it first.  Sets with similarity 0.8 share 26 on
# average, and fewer than two once in 10,000 cases; chance meetings are mostly single.
MEETINGS = 2
# Documents on either side of a block, and rows of whole blocks that one task compares.
CHUNK = 256
TASK_ROWS = 1024
_RNG = np.random.default_rng(7)
_FACTORS = _RNG.integers(0, 1 << 31, (2 * HALVES * HALF_ROWS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RNG.integers(0, 1 << 32, (2 * HALVES * HALF_ROWS, 1), dtype=np.uint32)


def minhashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set of 64-bit shingle hashes."""
    low = np.full(len(_FACTORS), 0xFFFFFFFF, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 4096):
        low = np.minimum(low, (_FACTORS * short[i:i + 4096] + _SHIFTS).min(axis=1))
    return low


def half_keys(shingles: np.ndarray) -> np.ndarray:
    """Left half keys, then right half keys; each hashes ``HALF_ROWS`` minhashes and its place."""
    low = minhashes(shingles).astype(np.uint64).reshape(2 * HALVES, HALF_ROWS)
    key = np.arange(1, 2 * HALVES + 1, dtype=np.uint64)
    for i in range(HALF_ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + low[:, i])
    return key.view(np.int64)


def _sketches(docs: DataFrame, k: int) -> DataFrame:
    """Per document: set size, two hashes that name the set, and the half keys."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, "text"):
            sets = shingle_sets(data, offsets, k)
            sums = np.array([[s.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(s + np.uint64(1)))] if len(s) else [0, 0]
                             for s in sets], dtype=np.uint64).view(np.int64)
            keys = [half_keys(s) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(sums[:, 0]),
                 pa.array(sums[:, 1]), pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_a", "set_b", "halves"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_shingles", T.LongType()),
                           T.StructField("set_a", T.LongType()), T.StructField("set_b", T.LongType()),
                           T.StructField("halves", T.ArrayType(T.LongType()))])
    return docs.select("doc_id", "text").mapInArrow(sketch, schema)


def _texts(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """One text for each of the ids; the other texts are not moved."""
    return docs.select("doc_id", "text").join(bounded_broadcast(ids), "doc_id", "left_semi").dropDuplicates(["doc_id"])


def _confirmed(pairs: DataFrame, docs: DataFrame, k: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets are similar enough."""
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 512):
                part = batch.slice(i, 512)
                left = [s for _, d, o in text_slices([part], "text_a") for s in shingle_sets(d, o, k)]
                right = [s for _, d, o in text_slices([part], "text_b") for s in shingle_sets(d, o, k)]
                shared = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(left, right)]
                keep = [100 * m >= percent * (len(x) + len(y) - m) for m, x, y in zip(shared, left, right)]
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    texts = _texts(docs, pairs.select("a").union(pairs.select("b")).distinct().toDF("doc_id"))
    with_texts = (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
                  .select("a", "b", "text_a", "text_b"))
    return with_texts.mapInArrow(similar, pairs.select("a", "b").schema)


def _intersections(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every left set with every right set."""
    sizes = np.array([len(x) for x in left + right])
    values, column, times = np.unique(np.concatenate(left + right), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    shared = times > 1  # the others are in no intersection
    place = np.cumsum(shared) - 1
    owner, column = owner[shared[column]], place[column[shared[column]]]
    out = np.zeros((len(left), len(right)), dtype=np.float32)
    for first in range(0, int(shared.sum()), 16384):
        here = (column >= first) & (column < first + 16384)
        present = np.zeros((len(sizes), 16384), dtype=np.float32)
        present[owner[here], column[here] - first] = 1
        out += present[:len(left)] @ present[len(left):].T
    return out


def _crowd_links(table: pa.Table, k: int, percent: int) -> pa.Table:
    """Linked components (``src``, ``dst``) among the blocks of one task."""
    table = table.sort_by("block")
    block = table["block"].to_numpy()
    sets = [s for _, d, o in text_slices(table.combine_chunks().to_batches(), "text") for s in shingle_sets(d, o, k)]
    component, stray = table["component"].to_numpy(), table["stray"].to_numpy()
    found = [np.zeros((0, 2), dtype=component.dtype)]
    for rows in np.split(np.arange(len(block)), np.flatnonzero(np.diff(block)) + 1):
        left, right = rows[stray[rows]], rows[~stray[rows]]
        if len(left) and len(right):
            both = _intersections([sets[i] for i in left], [sets[i] for i in right])
            sizes = np.array([len(sets[i]) for i in left])[:, None] + np.array([len(sets[i]) for i in right])
            a, b = np.nonzero((100 * both >= percent * (sizes - both)) & (component[left][:, None] != component[right]))
            found.append(np.unique(np.column_stack([component[left[a]], component[right[b]]]), axis=0))
    pairs = np.concatenate(found)
    return pa.table({"src": pairs[:, 0], "dst": pairs[:, 1]})


def _links_between_components(placed: DataFrame, docs: DataFrame, k: int, percent: int) -> DataFrame:
    """Links (``src``, ``dst``) between components whose members meet in the same buckets.

    ``placed`` has the rows of buckets that hold several components.
    """
    mains = placed.where("rep = lead").select("key", F.col("component").alias("main"))
    # One meeting is enough: near copies can share each of their buckets with another component.
    strays = placed.join(mains, "key").where("component != main").select("main", "rep", "component").distinct()
    strays = landed(strays, "strays")
    members = (placed.select("rep", "component").distinct()
               .join(strays.select("main").distinct(), F.col("component") == F.col("main")).select("main", "rep", "component"))
    crowd = landed(members.unionByName(strays), "crowds")
    # Strays stand on the left of a block; members and strays on the right.
    sides = strays.groupBy("main").agg(F.ceil(F.count(F.lit(1)) / CHUNK).alias("left")).join(
        crowd.groupBy("main").agg(F.ceil(F.count(F.lit(1)) / CHUNK).alias("right")), "main")

    def dealt(rows: DataFrame, own: str, other: str, stray: bool) -> DataFrame:
        number = F.pmod(F.xxhash64("rep"), F.col(own))
        at = {own: number, other: F.col("nth")}
        return (rows.join(sides, "main").withColumn("nth", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .select("rep", "component", F.lit(stray).alias("stray"), F.xxhash64("main", at["left"], at["right"]).alias("block")))

    blocks = landed(dealt(strays, "left", "right", True).unionByName(dealt(crowd, "right", "left", False)), "crowd-blocks")
    texts = _texts(docs, blocks.select(F.col("rep").alias("doc_id")).distinct())
    tasks = max(1, -(-blocks.count() // TASK_ROWS))
    kind = placed.schema["component"].dataType
    schema = T.StructType([T.StructField("src", kind), T.StructField("dst", kind)])
    return (blocks.join(texts.withColumnRenamed("doc_id", "rep"), "rep").groupBy(F.pmod("block", F.lit(tasks)).alias("task"))
            .applyInArrow(lambda t: _crowd_links(t, k, percent), schema))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``n_shingles`` (size of the set), ``component_id`` (the smallest
    doc_id reachable over links, itself included) and ``kept`` (whether that is the
    document itself).  A null, empty or blank text has an empty set and links with
    nothing.  Rows that share a doc_id are taken as one document, whose text is any of
    theirs, and each such row is returned.  A row without doc_id is its own group:
    its component_id is null and it is kept.
    """
    docs = docs.select("doc_id", "text")
    sketches = landed(_sketches(docs, shingle_words), "sketches")
    named = ["set_a", "set_b", "n_shingles"]
    classes = (sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*named)
               .agg(F.min(F.struct("doc_id", "halves")).alias("first"))
               .select(*named, F.col("first.doc_id").alias("rep"), F.col("first.halves").alias("halves")))
    classes = landed(classes, "shingle-sets")

    left, right = F.slice("halves", 1, HALVES), F.slice("halves", HALVES + 1, HALVES)
    keys = F.flatten(F.transform(left, lambda a: F.transform(right, lambda b: F.xxhash64(a, b))))
    tables = classes.select("rep", F.explode(keys).alias("key"))
    shared = (tables.groupBy("key").agg(F.min("rep").alias("lead"), F.max("rep").alias("last"),
                                         F.count(F.lit(1)).alias("members"))
              .where("lead < last").select("key", "lead", "members"))
    buckets = landed(tables.join(shared, "key"), "buckets")

    sizes = classes.select(F.col("rep").alias("a"), F.col("n_shingles").alias("n_a"))

    def near_in_size(pairs: DataFrame) -> DataFrame:
        return (pairs.join(sizes, "a").join(sizes.toDF("b", "n_b"), "b")
                .where(F.lit(100) * F.least("n_a", "n_b") >= F.lit(percent) * F.greatest("n_a", "n_b"))
                .select("a", "b"))

    first = (buckets.where("rep != lead").groupBy(F.col("rep").alias("a"), F.col("lead").alias("b"))
             .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MEETINGS).select("a", "b"))
    first = landed(near_in_size(first), "first-pairs")
    links = landed(_confirmed(first, docs, shingle_words, percent), "first-links")
    groups = connected_components(links.toDF("src", "dst")).toDF("rep", "component").checkpoint()

    # Buckets of more than the pair just compared, whose members are not all in one component yet.
    placed = (buckets.where("members > 2").join(groups, "rep", "left")
              .withColumn("component", F.coalesce("component", "rep")))
    split = (placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("key"))
    placed = landed(placed.join(split, "key"), "split-buckets")
    more = landed(_links_between_components(placed, docs, shingle_words, percent), "more-links")
    groups = connected_components(links.toDF("src", "dst").unionByName(more)).toDF("rep", "component")

    return (sketches.select("doc_id", *named).join(classes.select(*named, "rep"), named, "left")
            .join(groups, "rep", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "rep", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by their two-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents", ["doc_id", "text"]), shingle_words=2)

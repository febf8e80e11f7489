"""Exact near-duplicate detection over token sets (Jaccard similarity).

Two sets of ``a`` and ``b`` tokens with Jaccard similarity at least ``t`` differ in at most
``(1 - t) / (1 + t) * (a + b)`` tokens.  Tokens are dealt by hash into one part more than
that, so such sets hold exactly the same tokens in one part at least.  Sharing a part finds
every qualifying pair, and as a part holds several tokens, few other pairs share one even
where each token is frequent.  Each candidate is then verified exactly.  Parts get smaller
with lower thresholds, which therefore compare more pairs.  Sets with identical tokens are
collapsed first into one representative, so many reposts of one text produce no pairs at
all; the collapse is an aggregate on compact set hashes, never a collected group.

Many near-copies share their parts.  They are first compared with one set per part only,
which joins most of them; afterwards only sets that are still apart from the group of that
one are compared with the others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedscope.operators.graph import connected_components
from feedscope.operators.joins import bounded_broadcast
from feedscope.session import checkpoint_root, run_folder
from feedscope.sources.sinks import land

# Tokens that a task expands into numpy arrays at once.
SLICE_TOKENS = 1 << 20
# Allowance for rounding in bounds computed with floating-point numbers.
_ROUNDING = 1e-6


def _most_different(size, threshold: float):
    """How many tokens two sets of ``size`` tokens together may differ in."""
    return size * ((1 - threshold) / (1 + threshold)) + _ROUNDING


def _may_be_similar(a: str, b: str, threshold: float):
    """Whether sizes and sketches of two sets allow a link between them."""
    n_a, n_b = F.col(f"{a}.n"), F.col(f"{b}.n")
    # A token that only one set holds changes one bit, so differing bits never outnumber differing tokens.
    apart = F.bit_count(F.col(f"{a}.sketch").bitwiseXOR(F.col(f"{b}.sketch")))
    return ((n_a >= F.lit(threshold) * n_b) & (n_b >= F.lit(threshold) * n_a)
            & (apart <= _most_different(n_a + n_b, threshold)))


def _part_keys(threshold: float):
    """A function for mapInArrow that gives the parts of every set as hashes.

    The number of parts depends on the size class of the larger set of a pair.  A set
    therefore has the parts of its own class and of those that larger partners can be in.
    """
    step = math.log(max(1 / threshold, 1.1))

    def size_class(n: np.ndarray) -> np.ndarray:
        return np.floor(np.log(n) / step).astype(np.int64)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("hashes")
            ends = np.cumsum(lists.value_lengths().to_numpy())
            start = 0
            while start < len(batch):
                done = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, done + SLICE_TOKENS, side="right")))
                yield from slice_keys(batch.slice(start, stop - start))
                start = stop

    def slice_keys(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        n = rows.column("n").to_numpy().astype(np.int64)
        hashes = rows.column("hashes").flatten().to_numpy().view(np.uint64)
        row = np.repeat(np.arange(len(n)), n)
        bits = np.bincount(row * 64 + (hashes >> np.uint64(58)).astype(np.int64), minlength=64 * len(n)) & 1
        sketch = np.packbits(bits.astype(np.uint8).reshape(-1, 64), axis=1).view(np.int64).ravel()
        own, last = size_class(n), size_class(n / threshold * (1 + _ROUNDING))
        for ahead in range(int((last - own).max()) + 1):
            level = own + ahead
            largest = np.exp(step * (level + 1))
            parts = np.where(level <= last, np.floor(_most_different(2 * largest, threshold)).astype(np.int64) + 1, 0)
            first = np.cumsum(parts) - parts
            held = parts[row] > 0
            part = (hashes[held] % parts[row[held]].astype(np.uint64)).astype(np.int64)
            which = np.repeat(np.arange(len(n)), parts)
            nth = np.arange(len(which)) - first[which]
            key = (level[which] * 1_000_003 + nth).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            np.add.at(key, first[row[held]] + part, hashes[held])
            yield pa.RecordBatch.from_arrays(
                [rows.column("rep").take(pa.array(which)), pa.array(n[which].astype(np.int32)), pa.array(sketch[which]),
                 pa.array(np.full(len(which), ahead == 0)), pa.array(key.view(np.int64))], ["rep", "n", "sketch", "own", "part"])

    return keys


def shared_parts(reps: DataFrame, threshold: float) -> DataFrame:
    """The parts that two sets or more hold alike: ``rep``, ``n``, ``sketch``, ``own`` and ``part``.

    ``own`` marks parts of the set's own size class.  Two linked sets share a part that is
    at least one's own.
    """
    schema = T.StructType([T.StructField("rep", reps.schema["rep"].dataType), T.StructField("n", T.IntegerType()),
                           T.StructField("sketch", T.LongType()), T.StructField("own", T.BooleanType()),
                           T.StructField("part", T.LongType())])
    parts = (reps.select("rep", "n", F.transform("tokens", lambda t: F.xxhash64(t)).alias("hashes"))
             .mapInArrow(_part_keys(threshold), schema))
    repeated = parts.groupBy("part").agg(F.count(F.lit(1)).alias("_sets")).where("_sets > 1").select("part").checkpoint()
    return parts.join(bounded_broadcast(repeated), "part", "left_semi").checkpoint()


def lead_pairs(parts: DataFrame, threshold: float) -> DataFrame:
    """Pairs (``src``, ``dst``) of each set with the first one that shares a part with it."""
    leads = parts.groupBy("part").agg(F.min(F.struct("rep", "n", "sketch")).alias("lead"))
    return (parts.alias("own").join(leads, "part")
            .where((F.col("own.rep") != F.col("lead.rep")) & _may_be_similar("own", "lead", threshold))
            .select(F.col("lead.rep").alias("src"), F.col("own.rep").alias("dst")).distinct())


def pairs_between_groups(parts: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """Pairs (``src``, ``dst``) that share a part but not yet a group.

    ``groups``: ``rep`` and ``component``; a set without a row is its own group.  In any
    such pair one set at least is outside the group of its part's first set, so only
    those are paired with the others.
    """
    placed = parts.join(groups, "rep", "left").withColumn("component", F.coalesce("component", "rep"))
    mains = (placed.groupBy("part").agg(F.min(F.struct("rep", "component")).alias("lead"),
                                        F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("part", F.col("lead.component").alias("main")))
    placed = placed.join(mains, "part").checkpoint()
    a, b = placed.where("component != main").alias("a"), placed.alias("b")
    once = (F.col("b.component") == F.col("b.main")) | (F.col("a.rep") < F.col("b.rep"))
    return (a.join(b, (F.col("a.part") == F.col("b.part")) & (F.col("a.component") != F.col("b.component"))
                   & once & (F.col("a.own") | F.col("b.own")) & _may_be_similar("a", "b", threshold))
            .select(F.least("a.rep", "b.rep").alias("src"), F.greatest("a.rep", "b.rep").alias("dst")).distinct())


def _similar(pairs: DataFrame, reps: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose full token sets are similar enough."""
    ta = reps.select(F.col("rep").alias("src"), F.col("tokens").alias("ta"))
    tb = reps.select(F.col("rep").alias("dst"), F.col("tokens").alias("tb"))
    shared = F.size(F.array_intersect("ta", "tb"))
    union = F.size("ta") + F.size("tb") - shared
    return (pairs.join(ta, "src").join(tb, "dst").where(shared >= F.lit(threshold) * union)
            .select("src", "dst"))


def near_duplicate_groups(tokens: DataFrame, threshold: float = 0.9, min_tokens: int = 10) -> DataFrame:
    """Groups of items whose token sets have Jaccard similarity >= ``threshold``.

    ``tokens``: one row per (``id``, ``token``), tokens distinct per id.  Only
    ids with at least ``min_tokens`` tokens take part.  Groups are connected
    components of the similarity links.  Returns ``id``, ``group_id`` (the
    smallest id of the group) and ``group_size`` for groups of two or more.
    """
    sets = tokens.groupBy("id").agg(F.collect_set("token").alias("tokens"))
    return near_duplicate_set_groups(sets, threshold, min_tokens)


def near_duplicate_set_groups(sets: DataFrame, threshold: float = 0.9, min_tokens: int = 10) -> DataFrame:
    """As :func:`near_duplicate_groups`, for items given as (``id``, ``tokens`` array) rows.

    Items whose token set is computed per row (such as a post's distinct words)
    come this way without exploding and regrouping their tokens.
    """
    sets = (sets.select("id", F.array_sort(F.array_distinct("tokens")).alias("tokens"))
            .withColumn("n", F.size("tokens"))
            .where(F.col("n") >= min_tokens)
            .withColumn("k1", F.xxhash64("tokens"))
            .withColumn("k2", F.hash("tokens")))
    # The sets feed several branches below; write them once in the shared folder.
    checkpoint_root(sets.sparkSession)
    sets = land({"sets": sets}, run_folder(sets.sparkSession, "token-sets"))["sets"]
    # Identical sets share (k1, k2, n); the smallest id represents the class.
    classes = sets.groupBy("k1", "k2", "n").agg(F.min("id").alias("rep"))
    members = sets.select("id", "k1", "k2", "n").join(classes, ["k1", "k2", "n"])
    reps = (sets.join(classes.select(F.col("rep").alias("id")), "id", "left_semi")
            .select(F.col("id").alias("rep"), "tokens", "n"))

    parts = shared_parts(reps, threshold)
    links = _similar(lead_pairs(parts, threshold), reps, threshold).checkpoint()
    groups = connected_components(links).toDF("rep", "component")
    more = _similar(pairs_between_groups(parts, groups, threshold), reps, threshold)
    links = links.unionByName(more)
    # Components are found among representatives; the copies follow theirs.
    comps = connected_components(links).toDF("rep", "group_id")
    grouped = (members.select("id", "rep").join(comps, "rep", "left")
               .select("id", F.coalesce("group_id", "rep").alias("group_id")))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).cast("bigint").alias("group_size")).where("group_size >= 2")
    return grouped.join(sizes, "group_id").select("id", "group_id", "group_size")

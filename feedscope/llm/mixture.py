"""Mixing sources to target weights along a time-varying curriculum.

Each source has a weight schedule over training time.  Its integral up to a time t is
the source's cumulative token demand; the documents of the source, laid end to end,
meet that demand in turn, so inverting it gives each document its training position.
Sorting all documents by position range gives the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedscope.llm.shared import landed, running_totals
from feedscope.sources.tables import read_table

# Weights of the sources in order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
# Relative weight of the same sources at evenly spaced times from start to end of
# training: the heavy ones fade, the light ones come in late.
SCHEDULES = ((1.5, 1.0, 0.5), (1.0, 1.0, 1.0), (0.5, 1.0, 1.5))
# A document is repeated this often at most.
MAX_REPEATS = 3


def source_targets(sizes: Sequence[int], weights: Sequence[float], most: float = MAX_REPEATS) -> list[float]:
    """Share the total size out by weight; no source gets more than ``most`` times its size.

    What a source cannot take is shared out again by weight among the others.
    """
    targets = [0.0] * len(sizes)
    open_, left = [i for i, n in enumerate(sizes) if n > 0], float(sum(sizes))
    while open_:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / total > most * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / total
            break
        for i in full:
            targets[i] = float(most * sizes[i])
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return targets


def training_time(share: np.ndarray, schedule: Sequence[float]) -> np.ndarray:
    """The time at which a source's demand reaches ``share`` of its whole demand.

    The weight runs straight between the values of ``schedule``, so demand is
    quadratic within each step, and is inverted there in closed form.
    """
    w = np.asarray(schedule, dtype=float)
    if len(w) == 1:
        return np.asarray(share, dtype=float)
    step = 1.0 / (len(w) - 1)
    demand = np.concatenate([[0.0], np.cumsum((w[:-1] + w[1:]) / 2 * step)])
    need = np.asarray(share, dtype=float) * demand[-1]
    k = np.clip(np.searchsorted(demand, need, side="right") - 1, 0, len(w) - 2)
    rest, slope = need - demand[k], (w[k + 1] - w[k]) / step
    # w t + slope t^2 / 2 = rest, in the form that also holds for a flat step.
    root = w[k] + np.sqrt(np.maximum(w[k] ** 2 + 2 * slope * rest, 0.0))
    return np.clip(k * step + np.divide(2 * rest, root, out=np.zeros_like(rest), where=root > 0), 0.0, 1.0)


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS,
                schedules: Sequence[Sequence[float]] = SCHEDULES) -> DataFrame:
    """How often each document is taken into the mix, and where in training it comes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored.
    The i-th source by name (null last) has the i-th of ``weights`` and ``schedules``,
    repeating.  Returns a row per row of ``docs``: ``doc_id``, ``row_a`` and ``row_b``
    (hashes of doc_id and text, together a key of the row), ``size`` (words; 0 for a
    null or blank text), ``source_size``, ``target`` (words the source should give),
    ``taken`` (size times repeats) and ``positions`` (0 to 1, one for each time that
    the document is taken; the source is gone through again and again).  Every document is repeated as often as the target covers the
    source in full; the remainder is met by documents in a fixed pseudo-random order,
    so a source misses its target by less than its largest document.  Which documents
    these are depends on their ids and texts only.  Equal rows are counted one by one.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    rows = landed(docs.select("doc_id", "source", size.alias("size"), F.xxhash64("doc_id", "text").alias("row_a"),
                              F.hash("doc_id", "text").alias("row_b")), "document-sizes")
    # One row per source: a name list, not data that grows with the documents.
    found = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    weight = [weights[i % len(weights)] for i in range(len(found))]
    targets = source_targets([r["size"] for r in found], weight)
    table = [(i, r["source"], r["size"], t, i % len(schedules)) for i, (r, t) in enumerate(zip(found, targets))]
    sources = docs.sparkSession.createDataFrame(
        table, T.StructType([T.StructField("nth", T.IntegerType()), T.StructField("name", docs.schema["source"].dataType),
                             T.StructField("source_size", T.LongType()), T.StructField("target", T.DoubleType()),
                             T.StructField("schedule", T.IntegerType())]))
    rows = rows.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    rows = running_totals(rows, ["nth"], F.col("size"), ["row_a", "row_b"], sum(r["n"] for r in found))

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def positions(place: pd.Series, ratio: pd.Series, repeats: pd.Series, schedule: pd.Series) -> pd.Series:
        times = np.zeros((len(place), MAX_REPEATS))
        for k in range(len(schedules)):
            here = ((schedule == k) & (repeats > 0)).to_numpy()
            for nth in range(MAX_REPEATS):
                share = (nth + place.to_numpy()[here]) / ratio.to_numpy()[here]
                times[here, nth] = training_time(np.minimum(share, 1.0), schedules[k])
        return pd.Series([list(t[:n]) for t, n in zip(times, repeats)])

    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    place = F.when(F.col("source_size") > 0, (F.col("before") + F.col("size") / 2) / F.col("source_size")).otherwise(0.0)
    return (rows.withColumn("ratio", ratio).withColumn("place", place)
            .withColumn("repeats", (F.floor("ratio") + (F.col("place") < F.col("ratio") % 1).cast("int")).cast("int"))
            .select("doc_id", "row_a", "row_b", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"),
                    positions("place", "ratio", "repeats", "schedule").alias("positions")))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents in training order."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "source"])
    mix = mix_sources(docs)
    return (mix.select("doc_id", "size", "source_size", "target", "taken", F.get("positions", F.lit(0)).alias("position"))
            .orderBy(F.col("position").asc_nulls_last(), "doc_id"))

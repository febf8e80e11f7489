"""Hard negatives by a vertical scan of the vectors (BOND).

The dimensions are columns that are read in the order of the anchor's largest components.
After each few columns, the smallest and largest amounts that the unread ones can still add
bound every row's score.  A row stays a candidate only while its bounds reach a wanted
window of scores, and while fewer than k rows are sure to be in the window above it.  What
is left when all columns are read has exact scores.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedscope.llm.shared import landed
from feedscope.llm.vectors import best_first, pairs_of_lengths, search_shards, whole_numbers

# Columns read between two looks at the bounds.
STEP = 8


def scan_windows(query: np.ndarray, columns: np.ndarray, rows: np.ndarray, ids: np.ndarray, windows: list[tuple[int, int]],
                 k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per window (lowest, highest score): the ``k`` best of ``rows`` within it, and their scores."""
    order = np.argsort(-np.abs(query), kind="stable")
    ends = np.stack([query * columns.max(axis=1), query * columns.min(axis=1)])[:, order]
    most, least = (np.append(np.cumsum(e[::-1])[::-1], 0) for e in (ends.max(axis=0), ends.min(axis=0)))
    scores = np.zeros(len(rows), dtype=columns.dtype)
    for i in range(0, len(order), STEP):
        read = order[i:i + STEP]
        # While most rows are candidates, reading the columns whole is faster than picking from them.
        many = 2 * len(rows) > columns.shape[1]
        scores = scores + ((query[read] @ columns[read])[rows] if many else query[read] @ columns[read[:, None], rows])
        left = min(i + STEP, len(order))
        low, high = scores + least[left], scores + most[left]
        wanted = np.zeros(len(rows), dtype=bool)
        for bottom, top in windows:
            # All rows have bounds equally far apart; none is sure to be in a narrower window.
            narrow = top - bottom < most[left] - least[left]
            sure = low[:0] if narrow else low[(low >= bottom) & (high <= top)]
            floor = max(bottom, np.partition(sure, len(sure) - k)[len(sure) - k]) if len(sure) >= k else bottom
            wanted |= (high >= floor) & (low <= top)
        rows, scores = rows[wanted], scores[wanted]
    out = []
    for bottom, top in windows:
        inside = np.flatnonzero((scores >= bottom) & (scores <= top))
        inside = inside[best_first(scores[inside], ids[rows[inside]], k)]
        out.append((rows[inside], scores[inside]))
    return out


def _positives(anchors: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    anchor_ids, ids = anchors["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
    names = anchors["label"].to_numpy(), rows["label"].to_numpy()
    out = [np.zeros((3, 0), dtype=np.int64)]
    for at, where, vectors, columns in pairs_of_lengths(anchors, rows):
        ids_here, labels = ids[where], names[1][where]
        same = {label: np.flatnonzero(labels == label) for label in np.unique(labels)}
        for i, query in zip(at, vectors):
            alike = same.get(names[0][i], np.zeros(0, np.int64))
            alike = alike[ids_here[alike] != anchor_ids[i]]
            [(found, scores)] = scan_windows(query, columns, alike, ids_here, [(-np.inf, np.inf)], k)
            out.append(np.stack([np.full(len(found), anchor_ids[i]), ids_here[found], scores.astype(np.int64)]))
    anchor, positive, score = np.concatenate(out, axis=1)
    return pa.table({"anchor_id": anchor, "positive_id": positive, "positive_score": score})


def _negatives(anchors: pa.Table, rows: pa.Table, k: int, least: int, most: int) -> pa.Table:
    anchor_ids, ids = anchors["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
    names = anchors["label"].to_numpy(), rows["label"].to_numpy()
    positives = anchors["positives"].to_pylist()
    out = [np.zeros((5, 0), dtype=np.int64)]
    for at, where, vectors, columns in pairs_of_lengths(anchors, rows):
        ids_here, labels = ids[where], names[1][where]
        for i, query in zip(at, vectors):
            # Whole scores s with least * p <= 100 * s <= most * p.
            windows = [(-(-least * p["positive_score"] // 100), most * p["positive_score"] // 100) for p in positives[i]]
            unlike = np.flatnonzero(labels != names[0][i])
            for p, (found, scores) in zip(positives[i], scan_windows(query, columns, unlike, ids_here, windows, k)):
                n = len(found)
                out.append(np.stack([np.full(n, anchor_ids[i]), np.full(n, p["positive_id"]), ids_here[found],
                                     np.full(n, p["positive_score"]), scores.astype(np.int64)]))
    names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
    return pa.table(dict(zip(names, np.concatenate(out, axis=1))))


def mine_hard_negatives(anchors: DataFrame, vectors: DataFrame, positives: int = 5, negatives: int = 3,
                        least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """For every anchor and each of its best positives, the hardest negatives that aren't suspiciously close.

    Both tables need integer ``vec_id`` and ``label`` and array ``embedding``; other columns
    are ignored.  A score is the inner product with the anchor of components
    ``floor(256 * x)``; ties go to the smaller vec_id.  The positives are the first
    ``positives`` other vectors of the anchor's label (all, if fewer).  The negatives of a
    positive are the first ``negatives`` vectors of other labels whose score is
    ``least_percent`` to ``most_percent`` of the positive's (all, if fewer).  Returns
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``,
    ``negative_score``.  Rows without a label take no part, nor do those that
    :func:`feedscope.llm.vectors.whole_numbers` leaves out; rows that share a vec_id are
    taken as one vector, and vectors of other lengths aren't compared.
    """
    def labelled(df: DataFrame) -> DataFrame:
        return whole_numbers(df, "label").where("label IS NOT NULL").withColumn("label", F.col("label").cast("long"))

    def first(found: DataFrame, keys: list[str], score: str, other: str, k: int) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), other))
        return found.distinct().withColumn("rank", place).where(F.col("rank") <= k)

    rows, anchors = labelled(vectors), labelled(anchors)
    pairs = search_shards(anchors, rows, lambda a, b: _positives(a, b, positives),
                          "anchor_id long, positive_id long, positive_score long")
    pairs = landed(first(pairs, ["anchor_id"], "positive_score", "positive_id", positives), "positives")
    own = (pairs.groupBy(F.col("anchor_id").alias("vec_id"))
           .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))  # ``positives`` at most
    found = search_shards(anchors.join(own, "vec_id"), rows, lambda a, b: _negatives(a, b, negatives, least_percent, most_percent),
                          "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return (first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))

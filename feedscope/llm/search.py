"""Exact top-k search by MaxScore.

Every dimension is a term, and its values in a shard are the term's postings.  A query's
terms are ordered by the most that each can add to a score.  Once k scores are known, the
terms at the end that can't lift a row over the k-th one even together are non-essential:
only the postings of the others are traversed.  The rows' scores so far, plus the bound of
what is left, tell which rows are still competitive, and only those are looked up in the
remaining postings, until their scores are complete.  The best of all shards are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedscope.llm.vectors import best_first, pairs_of_lengths, search_shards, whole_numbers
from feedscope.sources.tables import read_table

# Rows with the largest and with the smallest values of a term; those of a query's strongest terms are scored first.
HEAD = 16
STRONG = 16
# Terms that competitive rows are looked up in at a time.
PROBED = 8


class Postings:
    """One shard of rows, with its bounds for each term."""

    def __init__(self, values: np.ndarray, ids: np.ndarray):
        self.values, self.ids = values, ids
        self.high, self.low = values.max(axis=1), values.min(axis=1)
        x = values.astype(np.float64)
        self.longest = float(np.sqrt((x * x).sum(axis=0)).max())
        head = min(HEAD, len(ids))
        order = np.argsort(values, axis=1, kind="stable")
        self.lowest, self.highest = order[:, :head], order[:, len(ids) - head:]

    def rest_bounds(self, query: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """The most that the terms from each place on can add; the last entry is 0."""
        most = np.maximum(query * self.high, query * self.low)[terms].astype(np.float64)
        sums = np.append(np.cumsum(most[::-1])[::-1], 0.0)
        q = query[terms].astype(np.float64)
        norms = np.sqrt(np.append(np.cumsum((q * q)[::-1])[::-1], 0.0)) * self.longest
        return np.minimum(sums, norms * (1 + 1e-9))

    def best(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows with the ``k`` highest scores, other than ``own``, and the scores."""
        terms = np.argsort(-np.maximum(query * self.high, query * self.low), kind="stable")
        rest = self.rest_bounds(query, terms)
        strong = terms[:STRONG]
        seeds = np.unique(np.where(query[strong, None] > 0, self.highest[strong], self.lowest[strong]))
        seeds = seeds[self.ids[seeds] != own]
        known = query @ self.values[:, seeds]
        least = np.partition(known, len(known) - k)[len(known) - k] if len(known) >= k else -np.inf
        essential = int(np.argmax(rest < least)) if (rest < least).any() else len(terms)
        scores = np.zeros(len(self.ids), dtype=self.values.dtype)
        for t in terms[:essential]:
            scores += query[t] * self.values[t]
        rows = np.flatnonzero((scores + rest[essential] >= least) & (self.ids != own))
        scores = scores[rows]
        for i in range(essential, len(terms), PROBED):
            some = terms[i:i + PROBED]
            scores = scores + query[some] @ self.values[some[:, None], rows]
            competitive = scores + rest[min(i + PROBED, len(terms))] >= least
            rows, scores = rows[competitive], scores[competitive]
        top = best_first(scores, self.ids[rows], k)
        return rows[top], scores[top]


def _search(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    query_ids, ids = queries["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
    out = [np.zeros((3, 0), dtype=np.int64)]
    for at, where, vectors, values in pairs_of_lengths(queries, rows):
        postings = Postings(values, ids[where])
        for own, query in zip(query_ids[at], vectors):
            found, scores = postings.best(query, own, k)
            out.append(np.stack([np.full(len(found), own), postings.ids[found], scores.astype(np.int64)]))
    query_id, vec_id, score = np.concatenate(out, axis=1)
    return pa.table({"query_id": query_id, "vec_id": vec_id, "score": score})


def search_vectors(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner products for every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables need integer ``vec_id`` and array ``embedding``; other columns are ignored.
    Components count as ``floor(256 * x)``.  A query never finds its own vec_id.  Ties go
    to the smaller vec_id; with fewer than ``k`` other vectors, all are returned.  Rows that
    share a vec_id are taken as one vector.  Only vectors of the query's length are
    compared.  Rows that :func:`feedscope.llm.vectors.whole_numbers` leaves out take no part.
    """
    found = search_shards(whole_numbers(queries), whole_numbers(vectors), lambda q, rows: _search(q, rows, k),
                          "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"])
    return search_vectors(vectors.where("vec_id % 50 = 0"), vectors)

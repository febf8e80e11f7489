"""Quality scores by positive-unlabelled learning.

Trusted good texts are the positives; the rest of the web text is a mixture of good and
bad in which good texts have an estimated share, the class prior.  A small network is
trained to minimise the non-negative unbiased risk: what positives add to the
unlabelled texts' risk as negatives is subtracted with the prior's weight, and a step
that would push that difference below zero is taken back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedscope.llm.language import held_out
from feedscope.llm.shared import text_slices
from feedscope.llm.words import word_hashes, word_spans
from feedscope.sources.tables import read_table

# Texts learned from, at most.
POSITIVES = 6000
UNLABELLED = 12000
HIDDEN = 24
STEPS = 1200
RATE = 0.01
# Bytes counted one by one; the rest of the bytes are counted by kind.
_SYMBOLS = np.frombuffer(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~\n\t", dtype=np.uint8)
_KIND = np.full(256, len(_SYMBOLS) + 4, dtype=np.int64)
_KIND[_SYMBOLS] = np.arange(len(_SYMBOLS))
for _i, _span in enumerate(((48, 58), (65, 91), (97, 123), (32, 33))):
    _KIND[slice(*_span)] = len(_SYMBOLS) + _i
N_KINDS = len(_SYMBOLS) + 5
N_FEATURES = N_KINDS + 6


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text: shares of kinds of characters, and how its words repeat."""
    n = len(offsets) - 1
    lengths = np.diff(offsets)
    text = np.repeat(np.arange(n), lengths)
    kinds = np.bincount(text * N_KINDS + _KIND[data], minlength=n * N_KINDS).reshape(n, N_KINDS)
    starts, ends, of = word_spans(data, offsets)
    words = word_hashes(data, starts, ends)
    counts = np.bincount(of, minlength=n)
    stops = np.cumsum(counts)
    repeats = np.zeros((n, 3))
    for i in np.flatnonzero(counts):
        own = words[stops[i] - counts[i]:stops[i]]
        times = np.unique(own, return_counts=True)[1]
        repeats[i] = len(times) / len(own), times.max() / len(own), (own[1:] == own[:-1]).mean() if len(own) > 1 else 0
    size = np.maximum(counts, 1)
    more = np.column_stack([repeats, np.log1p(counts), np.bincount(of, ends - starts, n) / size, counts == 0])
    return np.hstack([np.sqrt(kinds / np.maximum(lengths, 1)[:, None]), more]).astype(np.float32)


@dataclass
class QualityModel:
    """A network with one hidden layer over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]

    def scores(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        z = np.tanh(x @ w1 + b1) @ w2 + b2
        return 1 / (1 + np.exp(-np.clip(z[:, 0].astype(float), -30, 30)))


def train_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Minimise the non-negative unbiased risk with the sigmoid loss."""
    rng = np.random.default_rng(5)
    both = np.vstack([positive, unlabelled])
    mean, scale = both.mean(axis=0), both.std(axis=0) + 1e-3
    x = np.clip((both - mean) / scale, -8, 8).astype(np.float32)
    d = x.shape[1]
    layers = [rng.normal(0, d ** -0.5, (d, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN ** -0.5, (HIDDEN, 1)), np.zeros(1)]
    layers = [w.astype(np.float32) for w in layers]
    first, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    n_p, n_u = len(positive), len(unlabelled)
    for step in range(1, STEPS + 1):
        w1, b1, w2, b2 = layers
        h = np.tanh(x @ w1 + b1)
        s = 1 / (1 + np.exp(-np.clip((h @ w2 + b2)[:, 0], -30, 30)))  # loss of calling a text negative
        slope = s * (1 - s)
        negative_risk = s[n_p:].mean() - prior * s[:n_p].mean()
        g = np.zeros(len(x), dtype=np.float32)
        if negative_risk >= 0:
            g[:n_p] = -2 * prior * slope[:n_p] / n_p
            g[n_p:] = slope[n_p:] / n_u
        else:
            g[:n_p] = prior * slope[:n_p] / n_p
            g[n_p:] = -slope[n_p:] / n_u
        back = (g[:, None] @ w2.T) * (1 - h * h)
        grads = [x.T @ back, back.sum(axis=0), h.T @ g[:, None], g.sum(keepdims=True)]
        for i, gradient in enumerate(grads):
            gradient = gradient + 1e-4 * layers[i]
            first[i] = 0.9 * first[i] + 0.1 * gradient
            second[i] = 0.999 * second[i] + 0.001 * gradient ** 2
            layers[i] = layers[i] - RATE * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(mean, scale, layers)


def sampled_texts(docs: DataFrame, ids: DataFrame, limit: int) -> DataFrame:
    """The texts of at most ``limit`` of the ids, chosen by a hash.

    Only ids are shuffled and sorted; the few chosen ones are sent to where the texts are read.
    """
    chosen = ids.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit).distinct()
    return docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("text")


def _features(docs: DataFrame, ids: DataFrame, limit: int) -> np.ndarray:
    """Features of at most ``limit`` texts."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([pa.array(list(text_features(data, offsets)), pa.list_(pa.float32()))], names=["x"])

    rows = sampled_texts(docs, ids, limit).mapInArrow(extract, "x array<float>").limit(limit).collect()
    return np.array(sorted(r["x"] for r in rows), dtype=np.float32).reshape(-1, N_FEATURES)


def learn_quality(docs: DataFrame, labels: DataFrame, prior: float | None = None) -> QualityModel | None:
    """Train on trusted positives (``quality`` 1 in ``labels``) and on texts without a label.

    ``prior`` is the share of good texts in unlabelled text; by default it is
    estimated by the share of good ones among all labels, which is the only use of
    labels other than 1.  At most ``POSITIVES`` and ``UNLABELLED`` texts are taken.  When fewer texts are without a label than
    are trusted, all texts stand for the unlabelled ones, their labels ignored.  Returns None without positives.
    """
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "quality")
    if prior is None:
        prior = known.agg(F.avg(F.col("quality").cast("double"))).first()[0] or 0.0
    ids = docs.select("doc_id").where("doc_id IS NOT NULL")
    positive = _features(docs, ids.join(known.where("quality = 1"), "doc_id", "left_semi"), POSITIVES)
    if not len(positive):
        return None
    unlabelled = _features(docs, ids.join(known, "doc_id", "left_anti"), UNLABELLED)
    if len(unlabelled) < len(positive):
        unlabelled = _features(docs, ids, UNLABELLED)
    return train_positive_unlabelled(positive, unlabelled, prior)


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add ``quality_score`` (0 to 1, higher is better) to every row; only ``text`` is read.

    A null text counts as empty and is scored like one.  Without a model every text has 0.5.
    A column of that name is replaced.
    """
    docs = docs.drop("quality_score")
    if model is None:
        return docs.withColumn("quality_score", F.lit(0.5))
    schema = T.StructType([*docs.schema.fields, T.StructField("quality_score", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(model.scores(text_features(data, offsets)))], names=schema.names)

    return docs.mapInArrow(score, schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of them."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, data_dir, "labels", ["doc_id", "quality"])
    model = learn_quality(docs.where(~held_out(3, 1)), labels.where(~held_out(3, 1)))
    score = F.col("quality_score")
    return score_quality(docs, model).select("doc_id", held_out(3, 1).alias("held_out"), score.alias("score"),
                                             (score >= 0.5).cast("int").alias("predicted"))

"""Language identification with a string kernel.

Two texts are compared by the n-grams (of one to three bytes) that occur in both,
however often: a blended-spectrum presence kernel, normalised by the number of n-grams
in each.  A bounded sample of labelled texts trains one-versus-rest kernel ridge
regression on the Nyström features of a few landmark texts.  The kernel is a product of
presence vectors, so landmarks and regression fold into one weight per n-gram and
language, and texts are scored in batches by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedscope.llm.shared import text_slices
from feedscope.sources.tables import read_table

UNDETERMINED = "und"
ORDERS = (1, 2, 3)
HASH_BITS = 20
# Labelled texts learned from: so many per language, and in all.
TEXTS_PER_LANGUAGE = 250
TEXTS_AT_MOST = 2500
LANDMARKS = 240
RIDGE = 1e-3
_ROWS = 256


def _grams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and hashed n-gram of every position, for each order in turn."""
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    folded = data + np.uint8(32) * ((data >= 65) & (data <= 90))
    code = np.zeros(len(data), dtype=np.uint32)
    for n in ORDERS:
        code = (code[:len(data) - n + 1] << np.uint32(8)) | folded[n - 1:] if len(data) >= n else code[:0]
        whole = text[:len(code)] == text[n - 1:] if len(code) else np.zeros(0, bool)
        key = (code * np.uint32(2654435761) + np.uint32(n * 0x9E3779B1 & 0xFFFFFFFF)) >> np.uint32(32 - HASH_BITS)
        yield text[:len(code)][whole], key[whole]


@dataclass
class LanguageModel:
    """Weights per n-gram (rows, in the order of ``grams``) and language."""

    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray

    def scores(self, data: np.ndarray, offsets: np.ndarray, column: np.ndarray) -> np.ndarray:
        """One-versus-rest scores of every text; ``column`` maps n-grams to weight rows, others to the last."""
        out = np.zeros((len(offsets) - 1, len(self.languages)), dtype=np.float32)
        for i in range(0, len(out), _ROWS):
            part = offsets[i:i + _ROWS + 1]
            present = np.zeros((len(part) - 1, len(self.grams) + 1), dtype=np.float32)
            for text, gram in _grams(data[part[0]:part[-1]], part - part[0]):
                present[text, column[gram]] = 1
            present = present[:, :-1]
            out[i:i + _ROWS] = (present @ self.weights) / np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))
        return out

    def columns(self) -> np.ndarray:
        column = np.full(1 << HASH_BITS, len(self.grams), dtype=np.int32)
        column[self.grams] = np.arange(len(self.grams))
        return column


def _gram_sets(labelled: DataFrame) -> DataFrame:
    """``lang`` and the distinct n-grams of each text."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, "text"):
            sets = [np.unique(np.concatenate([g for _, g in _grams(data[a:b], np.array([0, b - a]))])).astype(np.int32)
                    for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays([rows.column("lang"), pa.array(sets, pa.list_(pa.int32()))], names=["lang", "grams"])

    return labelled.select("text", "lang").mapInArrow(collect, "lang string, grams array<int>")


def learn_languages(labelled: DataFrame) -> LanguageModel | None:
    """Train on a sample of ``doc_id``, ``text``, ``lang`` rows; None when no row has a text and a language.

    The sample takes the same number of texts of each language, by a hash of their
    id, ``TEXTS_AT_MOST`` in all; texts are taken whole.
    """
    labelled = labelled.where("lang IS NOT NULL AND doc_id IS NOT NULL AND length(text) > 0")
    n_languages = labelled.select("lang").distinct().count()
    each = max(1, min(TEXTS_PER_LANGUAGE, TEXTS_AT_MOST // max(1, n_languages)))
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = (labelled.select("doc_id", "lang").withColumn("nth", F.row_number().over(by_hash)).where(F.col("nth") <= each)
           .select("doc_id").distinct().limit(TEXTS_AT_MOST))
    rows = (_gram_sets(labelled.join(F.broadcast(ids), "doc_id", "left_semi").limit(TEXTS_AT_MOST))
            .orderBy("lang", F.xxhash64("grams")).collect())
    if not rows:
        return None
    languages = sorted({r["lang"] for r in rows})
    turns: dict[str, int] = {}
    turn = [turns.__setitem__(r["lang"], turns.get(r["lang"], -1) + 1) or turns[r["lang"]] for r in rows]
    marks = np.argsort(turn, kind="stable")[:LANDMARKS]  # languages take turns
    grams = np.unique(np.concatenate([np.asarray(rows[i]["grams"]) for i in marks]))
    present = np.zeros((len(rows), len(grams)), dtype=np.float32)
    for i, r in enumerate(rows):
        present[i, np.searchsorted(grams, np.intersect1d(grams, r["grams"], assume_unique=True))] = 1
    present /= np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))
    kernel = (present @ present[marks].T).astype(float)
    truth = np.array([[1.0 if r["lang"] == x else -1.0 for x in languages] for r in rows])
    system = kernel.T @ kernel + RIDGE * len(rows) * kernel[marks] + 1e-8 * np.eye(len(marks))
    alpha = np.linalg.solve(system, kernel.T @ truth)
    return LanguageModel(languages, grams, (present[marks].T @ alpha).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row of ``docs``.

    Only ``text`` is read; columns of those two names are replaced.  A null text or
    one without any letter is ``und`` with score 0, and so is every text when there
    is no model.
    """
    docs = docs.drop("lang_pred", "score")
    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    if model is None:
        return docs.select("*", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column = model.columns()
        for rows, data, offsets in text_slices(batches, "text"):
            scores = model.scores(data, offsets, column)
            best = scores.argmax(axis=1)
            share = np.clip((scores[np.arange(len(best)), best].astype(float) + 1) / 2, 0, 1)
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(np.array(model.languages, dtype=object)[best], pa.string()), pa.array(share)],
                names=schema.names)

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (docs.mapInArrow(predict, schema)
            .withColumn("score", F.when(lettered, F.col("score")).otherwise(0.0))
            .withColumn("lang_pred", F.when(lettered, F.col("lang_pred")).otherwise(UNDETERMINED)))


def held_out(parts: int, part: int):
    """Whether a document is kept out of training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    model = learn_languages(docs.where(~held_out(4, 2)))
    return (identify_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score"))

"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents.  All but the last return the
columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.llm.language import UNDETERMINED, identify_languages, learn_languages
from feedscope.llm.minhash import near_duplicates
from feedscope.llm.mixture import mix_sources
from feedscope.llm.packing import TOKENIZER_FILE, piece_table
from feedscope.llm.secrets import mask_secrets
from feedscope.llm.shared import landed
from feedscope.operators.joins import bounded_broadcast
from feedscope.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any recognisable language; the others get the language found as ``lang``.

    When no document has a label to learn from, those with letters stay, with ``lang`` as it is.
    """
    model = learn_languages(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = identify_languages(docs, model).where(F.col("lang_pred") != UNDETERMINED)
    return known.select(*[F.col("lang_pred" if c == "lang" else c).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies (five-word shingles, similarity 0.8 or more).

    Rows with the same doc_id and text are one document and one of them stays; different
    texts that share a doc_id are documents of their own.  Rows without doc_id all stay.
    """
    named = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text"))
    ambiguous = docs.groupBy("doc_id").agg(F.min(named).alias("low"), F.max(named).alias("high")).where("low < high")
    docs = docs.withColumn("_key", F.col("doc_id") if ambiguous.isEmpty() else named)
    gone = near_duplicates(docs.select(F.col("_key").alias("doc_id"), "text")).where("NOT kept").select(F.col("doc_id").alias("_key"))
    left = docs.join(bounded_broadcast(gone.distinct()), "_key", "left_anti")
    # Only rows that share a key are brought together; the other texts stay where they are.
    shared = bounded_broadcast(docs.where("_key IS NOT NULL").groupBy("_key").count().where("count > 1").select("_key"))
    one_each = left.join(shared, "_key", "left_semi").dropDuplicates(["_key"])
    return left.join(shared, "_key", "left_anti").unionByName(one_each).drop("_key")


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secrets in the texts; every document stays."""
    return mask_secrets(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights, in training order."""
    key = ["row_a", "row_b"]
    # Equal rows are one document that is taken at all their positions.
    mix = (mix_sources(docs).groupBy(*key).agg(F.flatten(F.collect_list("positions")).alias("positions"))
           .where(F.size("positions") > 0))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    keyed = docs.select(row, F.xxhash64("doc_id", "text").alias("row_a"), F.hash("doc_id", "text").alias("row_b"))
    return (keyed.dropDuplicates(key).join(mix, key).select("row", F.explode("positions").alias("position"))
            .orderBy("position").select("row.*"))


def pack_into_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of 4096: one row per piece of a document."""
    return piece_table(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("mixture", mix_to_weights),
    ("packing", pack_into_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = landed(stage(spark, docs, data_dir), name)
    return docs

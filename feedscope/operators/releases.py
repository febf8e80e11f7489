"""Stored mention counts that follow releases of the word lists.

Posts are read once, into an index from each word to the number of kept posts that hold
it.  An entity's mentions are that number times its rows in the dictionary.  So a release
needs the posts no more: only names whose rows changed are looked up in the index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.functions.text import combined_text, distinct_tokens
from feedscope.operators.joins import bounded_broadcast
from feedscope.operators.posts import kept_texts
from feedscope.sources.snapshots import Snapshots

_ENTITY = ["entity_type", "entity_name"]
_COUNTS_SCHEMA = "entity_type string, entity_name string, n_rows long, n_mentions long"


def word_post_counts(posts: DataFrame) -> DataFrame:
    """Number of kept posts that hold each word: ``token``, ``n_posts``."""
    tokens = kept_texts(posts).select(F.explode(distinct_tokens(combined_text())).alias("token"))
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n_posts"))


class MentionStore:
    """Mention counts under ``root`` that are brought up to date with each release of the dictionary."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.snapshots = Snapshots(spark, root)

    def index_posts(self, posts: DataFrame) -> None:
        """Store the word index of the landed posts, and drop counts of an earlier one."""
        self.snapshots.publish("words", {"words": word_post_counts(posts)})
        self.snapshots.publish("counts", {"entities": self.spark.createDataFrame([], _COUNTS_SCHEMA)})

    def counts(self) -> DataFrame:
        """Mentions per entity under the release applied last."""
        return self.snapshots.read("counts", "entities").where("n_mentions > 0").select(*_ENTITY, "n_mentions")

    def apply(self, dictionary: DataFrame) -> DataFrame:
        """Bring the counts up to date; returns the entities whose number of mentions changed.

        Columns are ``entity_type``, ``entity_name``, ``n_before`` and ``n_after``.  A release that
        is applied again finds no changed rows and leaves the stored counts alone.
        """
        before = self.snapshots.read("counts", "entities")
        rows = dictionary.groupBy(*_ENTITY).agg(F.count(F.lit(1)).alias("n_new"))
        changed = (before.join(rows, _ENTITY, "full")
                   .select(*_ENTITY, F.coalesce("n_mentions", F.lit(0)).alias("n_before"), F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
                           F.coalesce("n_new", F.lit(0)).alias("n_new"))
                   .where("n_rows != n_new"))
        names = changed.withColumn("token", F.lower("entity_name"))
        found = self.snapshots.read("words", "words").join(bounded_broadcast(names.select("token").distinct()), "token", "left_semi")
        changed = self.snapshots.publish("changes", {"changes": names.join(found, "token", "left").select(
            *_ENTITY, "n_before", "n_new", (F.col("n_new") * F.coalesce("n_posts", F.lit(0))).alias("n_after"))})["changes"]
        if not changed.isEmpty():
            kept = before.join(bounded_broadcast(changed.select(*_ENTITY)), _ENTITY, "left_anti")
            renewed = changed.where("n_new > 0").select(*_ENTITY, F.col("n_new").alias("n_rows"), F.col("n_after").alias("n_mentions"))
            self.snapshots.publish("counts", {"entities": kept.unionByName(renewed)})
        return changed.where("n_before != n_after").select(*_ENTITY, "n_before", "n_after")

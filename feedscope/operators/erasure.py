"""Stored posts whose withdrawn bodies can be erased, with all that was derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.functions.time import utc_day
from feedscope.operators.counts import count_entities
from feedscope.operators.joins import bounded_broadcast
from feedscope.operators.matching import post_mentions
from feedscope.sources.snapshots import Snapshots

# What stands in place of the body of a post that its author has deleted.
DELETED = "[deleted]"
_ENTITY = ["entity_type", "entity_name"]


def withdrawn_posts(posts: DataFrame) -> DataFrame:
    """Posts whose current body is a deletion mark, or is null where an earlier one wasn't.

    Returns ``post_id`` and ``n_versions``, the revisions that still have a body.  No text is shuffled.
    """
    state = F.when(F.col("selftext").isNull(), "none").when(F.col("selftext") == DELETED, "deleted").otherwise("text")
    versions = posts.groupBy("post_id").agg(
        F.max_by(state, "revision").alias("state"),
        F.size(F.collect_set(F.when(F.col("selftext").isNotNull(), F.col("revision")))).cast("bigint").alias("n_versions"))
    return versions.where("n_versions > 0 AND state != 'text'").drop("state")


class PostArchive:
    """Posts, their labels and their mention counts under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.posts_store = Snapshots(spark, f"{root.rstrip('/')}/posts")
        self.facts = Snapshots(spark, f"{root.rstrip('/')}/facts")

    def store(self, posts: DataFrame, labels: DataFrame, dictionary: DataFrame) -> None:
        """Store all rows landed so far, in place of what was stored before."""
        self.posts_store.publish_days(posts.withColumn("_day", utc_day("created_at")), "_day")
        nobody = withdrawn_posts(posts.limit(0)).select("*", F.lit(0).cast("bigint").alias("n_mentions"), F.lit(0).cast("bigint").alias("n_labels"))
        self.facts.publish("facts", {"labels": labels, "counts": count_entities(post_mentions(posts, dictionary, ())), "erased": nobody})

    def posts(self) -> DataFrame:
        return self.posts_store.read_days().drop("_day")

    def labels(self) -> DataFrame:
        return self.facts.read("facts", "labels")

    def counts(self) -> DataFrame:
        return self.facts.read("facts", "counts")

    def erase_withdrawn(self, dictionary: DataFrame) -> DataFrame:
        """Erase the bodies of withdrawn posts in all versions, their labels and their mentions.

        Returns ``post_id``, ``n_versions``, ``n_mentions`` and ``n_labels``, as they were before.  Only
        days with such posts are written anew, and their old files are removed if this object wrote
        them.  ``dictionary`` is the one that the counts were made with.  Labels and counts change
        first, together with the list of posts they no longer cover; so a run that stops before the bodies are erased can be
        repeated, and takes nothing off the counts twice.
        """
        posts, labels, done = self.posts_store.read_days(), self.labels(), self.facts.read("facts", "erased")
        gone = withdrawn_posts(posts).checkpoint()
        if gone.isEmpty():
            return done.limit(0)
        ids = bounded_broadcast(gone.select("post_id"))
        fresh = gone.join(done, "post_id", "left_anti")
        mentions = post_mentions(posts.join(bounded_broadcast(fresh.select("post_id")), "post_id", "left_semi"), dictionary, ()).checkpoint()
        report = (fresh.join(mentions.groupBy("post_id").agg(F.count(F.lit(1)).alias("n_mentions")), "post_id", "left")
                  .join(labels.groupBy("post_id").agg(F.count(F.lit(1)).alias("n_labels")), "post_id", "left").na.fill(0))
        lost = count_entities(mentions).withColumn("n_mentions", -F.col("n_mentions"))
        counts = (self.counts().unionByName(lost).groupBy(*_ENTITY).agg(F.sum("n_mentions").alias("n_mentions")).where("n_mentions > 0"))
        erased = self.facts.publish("facts", {
            "labels": labels.join(ids, "post_id", "left_anti"), "counts": counts,
            "erased": report.unionByName(done.join(ids, "post_id", "left_semi"))})["erased"]
        touched = bounded_broadcast(posts.join(ids, "post_id", "left_semi").select("_day").distinct())
        mark = ids.withColumn("_gone", F.lit(True))
        renewed = (posts.join(touched, "_day", "left_semi").join(mark, "post_id", "left")
                   .withColumn("selftext", F.when(F.col("_gone").isNull(), F.col("selftext"))))
        self.posts_store.publish_days(renewed.select(posts.columns), "_day")
        return erased

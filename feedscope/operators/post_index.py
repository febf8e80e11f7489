"""A stored word index of posts, and ranked search in it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedscope.functions.text import words
from feedscope.operators.joins import bounded_broadcast
from feedscope.operators.posts import kept_texts, sorted_words, word_counts
from feedscope.session import checkpoint_root, run_folder
from feedscope.sources.sinks import land
from feedscope.sources.snapshots import Snapshots

# Weights of the BM25 formula: how soon repeats of a word stop to count, and how much long posts lose.
SATURATION = 1.2
LENGTH_SHARE = 0.75
# Rows that one task sorts or adds up, so that its memory stays the same however large the index is.
TASK_ROWS = 250_000


def _tasks(n_rows: int | None) -> int:
    return max(1, -(-(n_rows or 0) // TASK_ROWS))


class PostIndex:
    """Every word of the kept posts with the posts that hold it, under ``root``.

    ``postings`` has a row for each word and post, in order of words, so that a search reads only
    the row groups of its own words; a word that many posts hold is spread over several files.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.snapshots = Snapshots(spark, root)

    def build(self, posts: DataFrame) -> None:
        """Index the kept posts of a landing table, in place of what was indexed before."""
        counted = sorted_words(kept_texts(posts)).select("post_id", F.size("_w").alias("n_words"), F.size("_at").alias("n_distinct"),
                                                         word_counts().alias("_counts"))
        counted = land({"counted": counted}, run_folder(self.spark, "post-words"))["counted"]
        totals = counted.agg(F.count(F.lit(1)).alias("n_posts"), F.coalesce(F.avg("n_words"), F.lit(0.0)).alias("avg_words"))
        n_postings = counted.agg(F.sum("n_distinct")).first()[0]
        postings = (counted.select("post_id", "n_words", F.inline("_counts")).withColumnsRenamed({"_key": "word", "_occ": "times"})
                    .repartitionByRange(_tasks(n_postings), "word", "post_id").sortWithinPartitions("word", "post_id"))
        self.snapshots.publish("posts", {"postings": postings, "totals": totals})

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """The ``k`` best posts for each distinct ``query``: ``query``, ``rank``, ``post_id``, ``score``.

        A query is a text; a post that holds any of its words is scored by BM25, rounded to 6
        decimals.  Ties go to the smaller post_id.  Case, order and repeats of a query's words don't matter.
        """
        checkpoint_root(self.spark)
        totals = self.snapshots.read("posts", "totals").first()  # one row
        terms = queries.select("query").distinct().select("query", F.explode(F.array_distinct(words("query"))).alias("word"))
        postings = self.snapshots.read("posts", "postings").join(bounded_broadcast(terms.select("word").distinct()), "word", "left_semi")
        holders = postings.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        weight = F.log(1 + (totals["n_posts"] - F.col("n") + 0.5) / (F.col("n") + 0.5))
        weighted = terms.join(holders.select("word", "n", weight.alias("weight")), "word").checkpoint()
        n_scores = weighted.agg(F.sum("n")).first()[0]
        length = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("n_words") / F.lit(totals["avg_words"]))
        score = F.col("weight") * F.col("times") * (SATURATION + 1) / (F.col("times") + length)
        # Words of one query stand far apart in the index, so scores are dealt out before they are added up.
        scored = (postings.join(bounded_broadcast(weighted.drop("n")), "word").select("query", "post_id", score.alias("score"))
                  .repartition(_tasks(n_scores), "query", "post_id").groupBy("query", "post_id")
                  .agg(F.round(F.sum("score"), 6).alias("score")))
        best = Window.partitionBy("query").orderBy(F.desc("score"), "post_id")
        return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query", "rank", "post_id", "score")

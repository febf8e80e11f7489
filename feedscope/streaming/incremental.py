"""Incremental merges of landed post batches into current-state tables.

Two tables are maintained, both partitioned by the UTC day of publication
(``created_at`` of the current revision):

* ``posts``: one row per ``post_id``, its highest revision;
* ``daily_counts``: mentions per (day, entity_type, entity_name) of those posts.

A batch touches only the days its posts were or are published on, so a merge reads
and rewrites just those partitions (a list of days prunes the read, dynamic
partition overwrite on the write) and its cost follows the batch, not the table.
Every step is a deterministic function of the table state and the batch:
re-running a batch changes nothing, and a run stopped halfway is repaired by
running the batch again.  A commit marker per batch lets a restarted loop skip
batches already merged.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedscope.functions.time import utc_day
from feedscope.operators import counts as C
from feedscope.operators.matching import detect_entities
from feedscope.operators.posts import current_posts
from feedscope.sources.tables import POSTS_COLUMNS


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _by_day(df: DataFrame) -> DataFrame:
    """Group rows by day before a partitioned write: few files per day, and adaptive
    execution splits a day that holds a large share of the rows."""
    return df.hint("rebalance", "day")


def _overwrite_days(df: DataFrame, path: str) -> None:
    (_by_day(df).write.mode("overwrite").partitionBy("day")
     .option("partitionOverwriteMode", "dynamic").parquet(path))


class PostsMerge:
    """Merge batches of landed posts into ``root``; optionally keep daily mention counts."""

    def __init__(self, spark: SparkSession, root: str, dictionary: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self.dictionary = dictionary
        self.posts_path = os.path.join(root, "posts")
        self.counts_path = os.path.join(root, "daily_counts")
        self.commits_path = os.path.join(root, "_commits")
        self.staging_path = os.path.join(root, "_staging")
        self.staged_path = os.path.join(root, "_staged")

    def committed(self) -> set[str]:
        return self._marked(self.commits_path)

    def merge(self, batch: DataFrame, batch_id: str) -> None:
        """Merge one batch: current versions of its days, then their daily counts."""
        if batch_id in self.committed():
            return
        spark = self.spark
        staged = os.path.join(self.staging_path, f"batch={batch_id}")
        if batch_id not in self._marked(self.staged_path):
            self._stage(batch, staged)
            self._mark(self.staged_path, batch_id)
        # From here on only the finished staged copy is read, so a stop while days are
        # replaced is made good by running the batch again.
        current = spark.read.parquet(staged)
        _overwrite_days(current, self.posts_path)
        if self.dictionary is not None:
            self._recount(current.where("post_id IS NOT NULL"), current.select("day").distinct())
        self._mark(self.commits_path, batch_id)

    def _stage(self, batch: DataFrame, staged: str) -> None:
        """Write the new content of every day that the batch touches."""
        rows = batch.select(*POSTS_COLUMNS).withColumn("day", utc_day("created_at"))
        touched = rows.select("day").distinct()
        target = _read(self.spark, self.posts_path)
        if target is not None:
            # A revision can move its post to another day; the old day is touched as well.
            moved = target.select("post_id", "day").join(rows.select("post_id").distinct(), "post_id", "left_semi")
            touched = touched.union(moved.select("day")).distinct()
        days = [r["day"] for r in touched.collect()]  # calendar days, so a short list
        if target is not None:
            rows = rows.unionByName(target.where(F.col("day").isin(days) & F.col("post_id").isNotNull()))
        merged = current_posts(rows, [c for c in POSTS_COLUMNS if c not in ("post_id", "revision")] + ["day"])
        # One row without a post for each day, so that a day left empty is replaced too.
        marks = self.spark.createDataFrame([(d,) for d in days], T.StructType([rows.schema["day"]]))
        merged = merged.select(*POSTS_COLUMNS, "day").unionByName(marks, allowMissingColumns=True)
        _by_day(merged).write.mode("overwrite").partitionBy("day").parquet(staged)

    def _marked(self, path: str) -> set[str]:
        c = _read(self.spark, path)
        return set() if c is None else {r[0] for r in c.select("batch_id").distinct().collect()}

    def _mark(self, path: str, batch_id: str) -> None:
        (self.spark.createDataFrame([(batch_id,)], "batch_id string")
         .write.mode("overwrite").parquet(os.path.join(path, f"name={batch_id}")))

    def _recount(self, current: DataFrame, days: DataFrame) -> None:
        m = detect_entities(current, self.dictionary, carry=("day",))
        counts = C.count_entities(m, by=("day",))
        # A touched day left without mentions keeps one zero row, so its old
        # partition is replaced rather than left behind; readers drop zeros.
        zeros = days.select("day", F.lit(None).cast("string").alias("entity_type"),
                            F.lit(None).cast("string").alias("entity_name"),
                            F.lit(0).cast("bigint").alias("n_mentions"))
        _overwrite_days(counts.unionByName(zeros), self.counts_path)

    def run(self, batches: list[tuple[str, DataFrame]]) -> None:
        """Merge batches in order, skipping those already committed."""
        done = self.committed()
        for batch_id, df in batches:
            if batch_id not in done:
                self.merge(df, batch_id)

    def posts(self) -> DataFrame:
        return self.spark.read.parquet(self.posts_path).where("post_id IS NOT NULL").select(*POSTS_COLUMNS)

    def daily_counts(self) -> DataFrame:
        c = self.spark.read.parquet(self.counts_path)
        return (c.where(F.col("n_mentions") > 0)
                .select("day", "entity_type", "entity_name", "n_mentions"))


def batches_by_ingest_month(posts: DataFrame) -> list[tuple[str, DataFrame]]:
    """Split landed rows into batches by UTC month of ``ingested_at``, oldest first.

    The month list is a handful of values; each batch is a filter on the table.
    """
    month = F.date_format(F.trunc(utc_day("ingested_at"), "month"), "yyyy-MM-dd")
    months = sorted(r[0] for r in posts.select(month.alias("m")).distinct().collect())
    start = {m: F.to_timestamp(F.lit(f"{m}T00:00:00Z")) for m in months}
    # Plain ranges of the landed column, which the scan can skip row groups by.
    return [(m[:7], posts.where((F.col("ingested_at") >= start[m]) & (F.col("ingested_at") < start[n]) if n else
                                F.col("ingested_at") >= start[m])) for m, n in zip(months, [*months[1:], None])]

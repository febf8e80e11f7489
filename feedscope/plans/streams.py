"""Streaming queries over the landed tables, run until caught up.

Each call streams the table's files through a job of
:mod:`feedscope.streaming.jobs` with a fresh checkpoint and output folder under
the session's checkpoint root, then returns the job's output as a DataFrame.
Run again with the same folders, a job resumes from its checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feedscope.plans import inputs
from feedscope.plans.sql_common import CURRENT_POSTS_CTE
from feedscope.session import run_folder
from feedscope.streaming import jobs
from feedscope.streaming.incremental import PostsMerge, batches_by_ingest_month

# Statements of the final results in DuckDB SQL.
DISTINCT_POSTS_SQL = "SELECT DISTINCT * FROM posts"
CURRENT_POSTS_SQL = ("WITH " + CURRENT_POSTS_CTE + " SELECT post_id, feed_name, author, title, selftext, score,"
                     " num_comments, created_at, edited_at, revision, ingested_at FROM current_posts")
LATE_ROWS_SQL = """
SELECT post_id, revision, feed_name, created_at, edited_at, ingested_at, 'late' AS reason
FROM posts
WHERE epoch_us(ingested_at) - epoch_us(coalesce(edited_at, created_at)) > 86400000000"""

QUARANTINE_COLUMNS = ("post_id", "revision", "feed_name", "created_at", "edited_at", "ingested_at", "reason")


def _posts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.table_stream(spark, data_dir, "posts.parquet")


def streaming_post_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post version passed on once, on first arrival."""
    run = run_folder(spark, "post-dedup")
    out = jobs.dedup_post_versions(_posts_stream(spark, data_dir), os.path.join(run, "posts"),
                                   os.path.join(run, "checkpoint"))
    return spark.read.parquet(out)


def streaming_late_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows arriving more than a day after their event time, as routed to quarantine."""
    run = run_folder(spark, "late-quarantine")
    quarantine = os.path.join(run, "quarantine")
    jobs.route_late_rows(_posts_stream(spark, data_dir), os.path.join(run, "main"), quarantine,
                         os.path.join(run, "checkpoint"))
    return spark.read.parquet(quarantine).select(*QUARANTINE_COLUMNS)


def streaming_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mention counts of current post versions, kept up to date over the stream."""
    run = run_folder(spark, "entity-counts")
    out = os.path.join(run, "counts")
    jobs.entity_counts_stream(_posts_stream(spark, data_dir), inputs.dictionary(spark, data_dir),
                              out, os.path.join(run, "checkpoint"))
    return jobs.read_entity_counts(spark, out)


def streaming_hourly_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions per entity per UTC hour of publication, edits and late rows included."""
    run = run_folder(spark, "hourly-mentions")
    out = os.path.join(run, "counts")
    jobs.entity_counts_stream(_posts_stream(spark, data_dir), inputs.dictionary(spark, data_dir),
                              out, os.path.join(run, "checkpoint"), by_hour=True)
    return jobs.read_entity_counts(spark, out, by_hour=True)


def streaming_fetch_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processing statistics over streamed downloads, from checkpointed totals."""
    run = run_folder(spark, "fetch-statistics")
    out = os.path.join(run, "totals")
    fetches = jobs.table_stream(spark, data_dir, "feed_fetches.parquet")
    jobs.fetch_statistics_stream(fetches.select("fetch_id", "feed_name", "body"), out,
                                 os.path.join(run, "checkpoint"))
    return jobs.read_fetch_statistics(spark, out)




def _merge_landed_posts(spark: SparkSession, data_dir: str, with_counts: bool) -> PostsMerge:
    merge = PostsMerge(spark, run_folder(spark, "posts-merge"),
                       inputs.dictionary(spark, data_dir) if with_counts else None)
    merge.run(batches_by_ingest_month(inputs.posts(spark, data_dir)))
    return merge


def posts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-posts table built by merging the landed rows month by month of arrival."""
    return _merge_landed_posts(spark, data_dir, with_counts=False).posts()


def entity_daily_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily entity counts maintained batch by batch; late rows and edits correct old days."""
    return _merge_landed_posts(spark, data_dir, with_counts=True).daily_counts()

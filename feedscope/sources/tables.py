"""Readers for the landed Parquet tables of the workload.

Each reader names the columns it needs, so the Parquet scan reads only those
(``ReadSchema`` in the plan) and Catalyst pushes filters into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("manifests", "feed_fetches", "posts", "dictionary_lines", "entity_labels", "documents")

POSTS_COLUMNS = ("post_id", "feed_name", "author", "title", "selftext", "score", "num_comments",
                 "created_at", "edited_at", "revision", "ingested_at")


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, columns=None) -> DataFrame:
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def read_posts(spark: SparkSession, base_dir: str, columns=None) -> DataFrame:
    return read_table(spark, base_dir, "posts", columns)


def read_dictionary_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "dictionary_lines", ["file_name", "line_no", "line"])


def read_manifests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "manifests", ["manifest_id", "path", "submitted_at", "body"])


def read_feed_fetches(spark: SparkSession, base_dir: str, columns=None) -> DataFrame:
    return read_table(spark, base_dir, "feed_fetches", columns)


def read_entity_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "entity_labels")

"""Readers for manifests and word lists kept as files rather than landed tables.

Both produce the same shape as the landed tables (``manifests`` and
``dictionary_lines``), so every downstream operator works on either.  A missing
path gives no rows plus a diagnostic row instead of an exception.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope import WORD_LIST_TYPES

DIAGNOSTIC_SCHEMA = "severity string, code string, subject string, source_id bigint"


def _diagnostics(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, DIAGNOSTIC_SCHEMA)


def _whole_files(spark: SparkSession, paths: list[str]) -> tuple[DataFrame | None, list[str]]:
    """Read each existing path as whole-file text; return the frame and the missing paths."""
    found, missing = [], []
    for p in paths:
        try:
            found.append(spark.read.text(p, wholetext=True)
                         .select(F.col("_metadata.file_path").alias("path"),
                                 F.lit(os.path.basename(p)).alias("file_name"),
                                 F.col("value").alias("body")))
        except AnalysisException:
            missing.append(p)
    df = None
    for part in found:
        df = part if df is None else df.unionByName(part)
    return df, missing


def read_manifest_files(spark: SparkSession, paths: list[str] | str) -> tuple[DataFrame, DataFrame]:
    """Manifest files as ``manifest_id, path, submitted_at, body`` plus diagnostics.

    ``manifest_id`` is a stable hash of the path.  Each missing path gives a
    ``manifest_not_found`` error row.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    df, missing = _whole_files(spark, paths)
    empty = spark.createDataFrame([], "manifest_id bigint, path string, submitted_at timestamp, body string")
    manifests = empty if df is None else df.select(
        F.xxhash64("path").alias("manifest_id"), "path",
        F.current_timestamp().alias("submitted_at"), "body")
    diags = _diagnostics(spark, [("error", "manifest_not_found", p, None) for p in missing])
    return manifests, diags


def read_word_list_dir(spark: SparkSession, directory: str) -> tuple[DataFrame, DataFrame]:
    """Word-list files of a directory as ``file_name, line_no, line`` plus diagnostics.

    Each file is read whole and split into numbered lines, so line numbers are
    exact.  A missing directory gives ``dictionary_dir_not_found``; a missing
    list among the five gives ``dictionary_file_missing``.
    """
    empty = spark.createDataFrame([], "file_name string, line_no int, line string")
    try:
        spark.read.text(directory)  # looks the folder up in its own file system
    except AnalysisException:
        return empty, _diagnostics(spark, [("error", "dictionary_dir_not_found", directory, None)])
    paths = [os.path.join(directory, f) for f in WORD_LIST_TYPES]
    df, missing = _whole_files(spark, paths)
    diags = _diagnostics(spark, [("warning", "dictionary_file_missing", os.path.basename(p), None)
                                 for p in missing])
    if df is None:
        return empty, diags
    # A final line break leaves an empty last piece; cleaning drops it like any blank line.
    lines = (df.select("file_name", F.posexplode(F.split("body", "\r\n?|\n")).alias("pos", "line"))
             .select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line"))
    return lines, diags

"""Structured Streaming jobs over landed posts and downloads.

Every job keeps its progress in a checkpoint folder and writes its output so a
restart neither loses nor repeats rows:

* file sinks (de-duplication) are exactly-once through the checkpoint log;
* ``foreachBatch`` outputs are written per batch id with overwrite, so a batch
  replayed after a failure rewrites the same folder instead of appending twice.

Counts that must follow post revisions (``entity_counts_stream``) keep one
state entry per post (its current revision and the mention keys of that
revision) in Spark's state store via ``applyInPandasWithState``; when a newer
revision arrives, the old keys are withdrawn and the new ones added.  Copies and
older revisions change nothing, however late they come.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from feedscope.functions.text import combined_text, distinct_tokens, is_kept
from feedscope.functions.time import micros_between, utc_hour
from feedscope.operators import feeds as FD
from feedscope.operators.joins import bounded_broadcast
from feedscope.operators.matching import MATCH_COLUMNS, dictionary_keys

LATE_AFTER_MICROS = 24 * 3_600_000_000


# --- sources ----------------------------------------------------------------------


def table_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                 schema: T.StructType | None = None, max_files_per_trigger: int = 200) -> DataFrame:
    """Stream the Parquet files of ``folder`` (optionally only those matching ``file_glob``).

    A match may be a file or a folder of files, as a table is stored either way.
    """
    path = os.path.join(folder, file_glob) if file_glob else folder
    if schema is None:
        schema = spark.read.parquet(path).schema
    r = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        # A stream takes a single file only as the match of a pattern, so a plain name becomes one.
        path = os.path.join(folder, "{" + file_glob + "}")
        r = r.option("basePath", folder)
    return r.parquet(path)


def run_until_caught_up(writer) -> None:
    """Start a stream writer, process everything available, and stop."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


# --- de-duplication and quarantine ------------------------------------------------


def dedup_post_versions(posts: DataFrame, out_dir: str, checkpoint: str) -> str:
    """Pass each (post_id, revision) on once, on first arrival; append to ``out_dir``.

    No watermark: a copy is dropped however late it comes, so the state holds
    every version seen (Spark's state store; RocksDB at scale).
    """
    deduped = posts.dropDuplicates(["post_id", "revision"])
    run_until_caught_up(deduped.writeStream.format("parquet").outputMode("append")
                        .option("path", out_dir).option("checkpointLocation", checkpoint))
    return out_dir


def late_flag(max_delay_micros: int = LATE_AFTER_MICROS):
    event = F.coalesce("edited_at", "created_at")
    return micros_between(event, "ingested_at") > max_delay_micros


def route_late_rows(posts: DataFrame, main_dir: str, quarantine_dir: str, checkpoint: str,
                    max_delay_micros: int = LATE_AFTER_MICROS) -> None:
    """Send rows arriving too long after their event time to quarantine, the rest on.

    The decision is per row.  Each micro-batch is written under its batch id with
    overwrite, so a replayed batch replaces its own output.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        flagged = batch.withColumn("_late", late_flag(max_delay_micros))
        (flagged.where("_late").drop("_late").withColumn("reason", F.lit("late"))
         .write.mode("overwrite").parquet(os.path.join(quarantine_dir, f"batch={batch_id}")))
        (flagged.where(~F.col("_late")).drop("_late")
         .write.mode("overwrite").parquet(os.path.join(main_dir, f"batch={batch_id}")))

    run_until_caught_up(posts.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


# --- counts that follow revisions -------------------------------------------------

DELTA_SCHEMA = "k string, delta long"
VERSION_STATE_SCHEMA = "revision int, keys array<string>"


def _version_tracker():
    """The per-post state function, built here so it ships to executors by value."""
    from collections import Counter

    import pandas as pd

    def _track_current_version(key, batches, state):
        """Per post: emit -1 for the previous revision's keys and +1 for the new revision's.

        The rows of one post arrive as chunks; only the running highest revision and
        its distinct keys are kept, so memory stays bounded by the dictionary even
        when one post arrives in a huge number of copies.
        """
        rev, keys = None, set()
        for pdf in batches:
            chunk_rev = int(pdf["revision"].max())
            if rev is None or chunk_rev > rev:
                rev, keys = chunk_rev, set()
            if chunk_rev == rev:
                top = pdf[(pdf["revision"] == rev) & pdf["k"].notna()]
                keys.update(top["k"].tolist())
        if rev is None:
            return
        old_keys = []
        if state.exists:
            old_rev, old_keys = state.get
            if rev <= old_rev:
                return
        new_keys = sorted(keys)
        state.update((rev, new_keys))
        delta = Counter(new_keys)
        delta.subtract(old_keys or [])
        out = [(k, d) for k, d in delta.items() if d != 0]
        if out:
            yield pd.DataFrame(out, columns=["k", "delta"])

    return _track_current_version


def mention_keys(posts: DataFrame, dictionary: DataFrame, by_hour: bool = False) -> DataFrame:
    """Per landed row: one JSON key per matched dictionary row, plus a marker for edits."""
    keys = bounded_broadcast(dictionary_keys(dictionary))
    ident = ["post_id", "revision"]
    hour = ["window_start"] if by_hour else []
    rows = posts.select(*ident, *([utc_hour("created_at").alias("window_start")] if by_hour else []),
                        "title", "selftext")
    matched = (rows.where(is_kept())
               .select(*ident, *hour, F.explode(distinct_tokens(combined_text())).alias("_key"))
               .join(keys, "_key")
               .select(*ident, F.to_json(F.struct(*hour, *MATCH_COLUMNS)).alias("k")))
    # An original revision without mentions can never change a count: if a newer
    # revision exists or comes later, that one decides.  Only edits need a marker.
    markers = posts.where(F.col("revision") > 0).select(*ident, F.lit(None).cast("string").alias("k"))
    return matched.unionByName(markers)


def _snapshot_merge(spark: SparkSession, base: str, deltas: DataFrame, batch_id: int) -> None:
    """Write snapshot ``batch_id`` = the snapshot before + ``deltas``, zero rows dropped.

    Two folders take turns: a snapshot replaces the one before the last, which a
    replayed batch no longer needs.  Every snapshot holds one row without a key, so
    that one without counts is found too.
    """
    prev = _read_or_none(spark, _snapshot_folder(base, batch_id - 1))
    agg = deltas.groupBy("k").agg(F.sum("delta").alias("n"))
    if prev is not None:
        agg = agg.unionByName(prev.where(F.col("batch") < batch_id).select("k", "n"))
    merged = agg.groupBy("k").agg(F.sum("n").cast("bigint").alias("n")).where("k IS NOT NULL AND n != 0")
    merged = merged.unionByName(spark.range(1).select(F.lit(None).cast("string").alias("k"), F.lit(0).cast("bigint").alias("n")))
    merged = merged.withColumn("batch", F.lit(batch_id).cast("bigint"))
    merged.write.mode("overwrite").parquet(_snapshot_folder(base, batch_id))


def _snapshot_folder(base: str, batch_id: int) -> str:
    return os.path.join(base, f"turn={batch_id % 2}")


def latest_snapshot(spark: SparkSession, base: str) -> DataFrame | None:
    snaps = _read_or_none(spark, base)
    if snaps is None:
        return None
    return snaps.where(F.col("batch") == snaps.select(F.max("batch")).scalar()).where("k IS NOT NULL").select("k", "n")


def entity_counts_stream(posts: DataFrame, dictionary: DataFrame, out_dir: str, checkpoint: str,
                         by_hour: bool = False) -> None:
    """Keep mention counts of current post versions up to date as posts stream in.

    The per-post state decides what each arriving row changes; each micro-batch's
    changes are folded into a counts snapshot written under its batch id.
    """
    spark = posts.sparkSession
    deltas = (mention_keys(posts, dictionary, by_hour)
              .groupBy("post_id")
              .applyInPandasWithState(_version_tracker(), DELTA_SCHEMA, VERSION_STATE_SCHEMA,
                                      "append", GroupStateTimeout.NoTimeout))

    def merge(batch: DataFrame, batch_id: int) -> None:
        _snapshot_merge(spark, out_dir, batch, batch_id)

    run_until_caught_up(deltas.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint))


def read_entity_counts(spark: SparkSession, out_dir: str, by_hour: bool = False) -> DataFrame:
    """The current counts kept by :func:`entity_counts_stream`."""
    fields = ([T.StructField("window_start", T.TimestampType())] if by_hour else []) + [
        T.StructField("entity_type", T.StringType()), T.StructField("entity_name", T.StringType()),
        T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]
    keys = ["window_start"] if by_hour else []
    snap = latest_snapshot(spark, out_dir)
    if snap is None:
        cols = ", ".join([*(["window_start timestamp"] if by_hour else []),
                          "entity_type string", "entity_name string", "n_mentions bigint"])
        return spark.createDataFrame([], cols)
    parsed = snap.select(F.from_json("k", T.StructType(fields)).alias("e"), "n")
    return (parsed.groupBy(*[F.col(f"e.{c}").alias(c) for c in (*keys, "entity_type", "entity_name")])
            .agg(F.sum("n").cast("bigint").alias("n_mentions"))
            .where(F.col("n_mentions") > 0))


# --- download statistics ------------------------------------------------------------


def fetch_statistics_stream(fetches: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Running processing statistics over streamed downloads.

    The totals are a streaming global aggregate, so Spark keeps them in
    checkpointed state; each batch overwrites the one-row result.
    """
    facts = FD.payload_facts(FD.parse_payloads(fetches))
    totals = facts.agg(
        F.count_if(F.col("status") != "download_failed").alias("feeds_success"),
        F.count_if(F.col("status") == "download_failed").alias("feeds_failed"),
        F.sum("n_posts").alias("n_posts"), F.sum("n_kept").alias("n_kept"),
        F.sum("kept_chars").alias("kept_chars"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)

    run_until_caught_up(totals.writeStream.outputMode("complete").foreachBatch(write)
                        .option("checkpointLocation", checkpoint))


def read_fetch_statistics(spark: SparkSession, out_dir: str) -> DataFrame:
    t = (spark.read.parquet(out_dir)
         .select(F.col("feeds_success").cast("bigint"), F.col("feeds_failed").cast("bigint"),
                 F.coalesce("n_posts", F.lit(0)).cast("bigint").alias("posts_success"),
                 F.coalesce("n_kept", F.lit(0)).cast("bigint").alias("_kept"),
                 F.coalesce("kept_chars", F.lit(0)).cast("bigint").alias("_chars")))
    return t.select("feeds_success", "feeds_failed", "posts_success",
                    F.lit(0).cast("bigint").alias("posts_failed"),
                    (F.col("posts_success") - F.col("_kept")).alias("posts_filtered"),
                    F.coalesce(F.expr("_chars div nullif(_kept, 0)"), F.lit(0)).cast("bigint")
                    .alias("avg_chars"))

"""The whole run: downloads to posts to entity rankings, with its side reports.

``run_report`` is the pipeline a scheduler would call.  Payloads are parsed once
and the posts landed, so the statistics, the ranking, the type totals and the
rejects table all read the same landed rows instead of re-parsing JSON.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedscope.operators import counts as C
from feedscope.operators import feeds as FD
from feedscope.operators.dictionary import build_dictionary
from feedscope.operators.matching import detect_entities
from feedscope.plans.feeds import FETCH_COLUMNS, diagnostics_from, ingest_subscriptions
from feedscope.session import run_folder
from feedscope.sources import tables
from feedscope.sources.fetch import fetch_feeds
from feedscope.sources.files import read_manifest_files, read_word_list_dir
from feedscope.sources.sinks import land

REPORT_TABLES = ("statistics", "ranking", "type_totals", "diagnostics")


def run_report(manifests: DataFrame, fetches: DataFrame, dictionary_lines: DataFrame,
               out_dir: str, k: int = 10, fmt: str = "parquet", settle: bool = False) -> dict[str, DataFrame]:
    """Run the pipeline and write its four results under ``out_dir``.

    ``fetches`` are landed downloads (``fetch_id, feed_name, body`` at least).
    Writes ``statistics`` (one row), ``ranking`` (top ``k``), ``type_totals``
    (seven rows) and ``diagnostics`` in ``fmt``; returns them read back.  When no post is
    kept the ranking is empty, the totals are zero and the rejects table holds a
    ``no_posts`` error: the run stops cleanly rather than failing.  ``settle`` decides manifests
    that hold values of other types (see :func:`feedscope.operators.feeds.settle_manifests`).
    """
    C.check_k(k)
    spark = fetches.sparkSession
    # Parse once and land the parsed payloads; later steps read only the columns
    # they need.  The statistics are summed up while the payloads are parsed.
    parsed_path = os.path.join(out_dir, "parsed_fetches")
    sums = Observation()
    (FD.payload_facts(FD.parse_payloads(fetches))
     .select("fetch_id", "feed_name", "status", "children", "n_posts", "n_kept", "kept_chars")
     .observe(sums, *FD.run_sums())
     .write.mode("overwrite").parquet(parsed_path))
    parsed = spark.read.parquet(parsed_path)
    posts = FD.flatten_posts(parsed)
    facts = parsed.select("fetch_id", "feed_name", "status", "n_posts", "n_kept", "kept_chars")

    dictionary = build_dictionary(dictionary_lines)
    mentions = detect_entities(posts, dictionary, carry=("fetch_id", "post_pos"))
    counts = land({"entity_counts": C.count_entities(mentions)}, out_dir)["entity_counts"]

    results = {
        "statistics": FD.stats_from_sums(spark.createDataFrame([sums.get], ", ".join(f"{c} long" for c in sums.get))),
        "ranking": C.top_entities(counts, k),
        "type_totals": C.type_totals(counts),
        "diagnostics": diagnostics_from(manifests, None, dictionary_lines, facts, settle),
    }
    return land(results, out_dir, fmt)


def run_from_files(spark: SparkSession, manifest_paths: list[str] | str, dictionary_dir: str,
                   out_dir: str, k: int = 10, download: Callable[..., DataFrame] = fetch_feeds, **options) -> dict[str, DataFrame]:
    """The whole run from files: manifests, downloads and a word-list directory.

    ``download`` turns the accepted entries (``manifest_id``, ``entry_pos``, ``name``, ``url``)
    into one row each with ``fetch_id``, ``feed_name`` and ``body``, null for a failure.  By
    default it fetches the urls; another one can read an archive or a cache.  It gets ``options``.  Its result is
    landed once under ``out_dir/feed_fetches`` before anything reads it.  Missing manifests and
    a missing word-list directory become error rows in the diagnostics; the run still
    completes.
    """
    C.check_k(k)
    manifests, manifest_diags = read_manifest_files(spark, manifest_paths)
    lines, dict_diags = read_word_list_dir(spark, dictionary_dir)
    subs = ingest_subscriptions(manifests, settle=True)["subscriptions"]
    fetches = land({"feed_fetches": download(subs, **options)}, out_dir)["feed_fetches"]
    out = run_report(manifests, fetches, lines, out_dir, k, settle=True)
    no_folder = dict_diags.where(F.col("code") == "dictionary_dir_not_found")
    diags = out["diagnostics"]
    if not no_folder.isEmpty():
        diags = diags.where(F.col("code") != "dictionary_file_missing")
    out["diagnostics"] = land({"diagnostics_all": diags.unionByName(manifest_diags).unionByName(no_folder)}, out_dir)["diagnostics_all"]
    return out


def report_lines(results: dict[str, DataFrame], by=()) -> DataFrame:
    """A run's statistics, ranking and type totals as one listing: ``section``, ``position``, ``entity_type``, ``name``, ``n``.

    ``by`` columns, which all three tables then hold, come first.
    """
    stats = results["statistics"]
    none = F.lit(None).cast("string")
    figures = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("name"), F.col(c).alias("n"))
                        for i, c in enumerate(c for c in stats.columns if c not in by)])
    return (stats.select(*by, F.inline(figures)).select(*by, F.lit("statistics").alias("section"), "position", none.alias("entity_type"), "name", "n")
            .unionByName(results["ranking"].select(*by, F.lit("ranking").alias("section"), F.col("rank").alias("position"), "entity_type",
                                                   F.col("entity_name").alias("name"), F.col("n_mentions").alias("n")))
            .unionByName(results["type_totals"].select(*by, F.lit("types").alias("section"), "position", "entity_type", none.alias("name"),
                                                       F.col("n_mentions").alias("n"))))


def entity_report_run(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The whole run over the landed tables; returns the top-``k`` ranking."""
    out = run_report(tables.read_manifests(spark, data_dir),
                     tables.read_feed_fetches(spark, data_dir, FETCH_COLUMNS),
                     tables.read_dictionary_lines(spark, data_dir),
                     run_folder(spark, "report"), k)
    return out["ranking"].orderBy("rank")

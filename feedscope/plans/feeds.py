"""Ingestion queries: manifests, downloads, payload parsing, statistics, rejects.

Functions named after a query take a session and the folder of landed tables;
the lower-level ``*_from`` functions take DataFrames so a pipeline can feed them
its own inputs (files, a fresh download).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.operators import feeds as FD
from feedscope.operators.dictionary import missing_word_lists
from feedscope.plans.sql_common import DICTIONARY_CTE, ulower, utf16_len
from feedscope.session import checkpoint_root, run_folder
from feedscope.sources import tables
from feedscope.sources.fetch import fetch_feeds as download
from feedscope.sources.sinks import land

def _diag(df: DataFrame, severity: str, code: str, subject, source_id) -> DataFrame:
    return df.select(F.lit(severity).alias("severity"), F.lit(code).alias("code"),
                     subject.cast("string").alias("subject"),
                     source_id.cast("bigint").alias("source_id"))


# --- manifests ----------------------------------------------------------------------


def ingest_subscriptions(manifests: DataFrame, out_dir: str | None = None, settle: bool = False) -> dict[str, DataFrame]:
    """Validate manifests and their entries; ``settle`` decides those that hold values of other types.

    Returns ``subscriptions`` (one row per accepted entry), ``invalid`` (the
    quarantined manifests with their path) and ``malformed`` (one
    ``subscription_malformed`` warning per skipped entry, subject ``path#position``).
    With ``out_dir`` the three are written there and read back.
    """
    parsed = FD.parse_manifests(manifests)
    parsed = FD.settle_manifests(parsed) if settle else parsed
    entries = FD.manifest_entries(parsed)
    out = {
        "subscriptions": FD.validate_subscriptions(entries),
        "invalid": parsed.where(~F.col("valid")).select("manifest_id", "path", "submitted_at", "body"),
        "malformed": _diag(entries.where(~F.col("accepted")), "warning", "subscription_malformed",
                           F.concat(F.col("path"), F.lit("#"), F.col("entry_pos").cast("string")),
                           F.col("manifest_id")),
    }
    return out if out_dir is None else land(out, out_dir)


def subscription_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land one row per valid subscription entry; quarantine invalid manifests."""
    landed = ingest_subscriptions(tables.read_manifests(spark, data_dir),
                                  run_folder(spark, "subscriptions"))
    return landed["subscriptions"]


def manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per manifest: valid or invalid, entries listed, accepted, skipped and distinct."""
    return FD.audit_manifests(FD.parse_manifests(tables.read_manifests(spark, data_dir)))


def repeated_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriptions listed at least twice across valid manifests.

    Identity is the exact name and the URL trimmed with its scheme lower-cased.
    """
    subs = ingest_subscriptions(tables.read_manifests(spark, data_dir))["subscriptions"]
    return (subs.select("name", FD.normalize_url("url").alias("url"), "manifest_id")
            .groupBy("name", "url")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_listed"),
                 F.countDistinct("manifest_id").cast("bigint").alias("n_manifests"))
            .where(F.col("n_listed") >= 2))


# --- downloads ----------------------------------------------------------------------


def fetch_feeds(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                **fetch_options) -> DataFrame:
    """Download each accepted subscription once per listing and land the results.

    Returns the landed table: payload or failure per entry, with time and status.
    """
    subs = ingest_subscriptions(tables.read_manifests(spark, data_dir))["subscriptions"]
    out = out_dir or run_folder(spark, "fetches")
    return land({"feed_fetches": download(subs, **fetch_options)}, out)["feed_fetches"]


FETCH_COLUMNS = ("fetch_id", "manifest_id", "feed_name", "url", "fetched_at", "body")


def parsed_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.parse_payloads(tables.read_feed_fetches(spark, data_dir, FETCH_COLUMNS))


def parse_feed_payloads(fetches: DataFrame, out_dir: str | None = None) -> dict[str, DataFrame]:
    """Parse payloads into posts, per-download statuses and quarantined failures."""
    parsed = FD.parse_payloads(fetches)
    if out_dir is not None:  # three tables come from it; parse once
        parsed = land({"parsed": parsed}, out_dir)["parsed"]
    out = {
        "posts": FD.flatten_posts(parsed),
        "status": parsed.select("fetch_id", "feed_name", "fetched_at", "status"),
        "quarantine": parsed.where(F.col("status") != "ok")
        .select("fetch_id", "feed_name", "url", "fetched_at", "status", "body"),
    }
    return out if out_dir is None else land(out, out_dir)


def feed_payload_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every landed payload, all or nothing; land posts, statuses and failures."""
    fetches = tables.read_feed_fetches(spark, data_dir, FETCH_COLUMNS)
    return parse_feed_payloads(fetches, run_folder(spark, "payloads"))["posts"]


def processing_statistics_from(fetches: DataFrame) -> DataFrame:
    return FD.processing_stats(FD.payload_facts(FD.parse_payloads(fetches)))


def processing_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of run statistics over all landed downloads, written to a run folder."""
    fetches = tables.read_feed_fetches(spark, data_dir, FETCH_COLUMNS)
    out = run_folder(spark, "statistics")
    return land({"processing_statistics": processing_statistics_from(fetches)}, out)["processing_statistics"]


def fetch_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed name: attempts, failures by kind, posts parsed and kept, last good fetch."""
    facts = FD.payload_facts(parsed_fetches(spark, data_dir))
    ok = F.col("status") == "ok"
    return (facts.groupBy("feed_name")
            .agg(F.count(F.lit(1)).cast("bigint").alias("attempts"),
                 F.count_if(F.col("status") == "download_failed").cast("bigint").alias("download_failed"),
                 F.count_if(F.col("status") == "parse_failed").cast("bigint").alias("parse_failed"),
                 F.sum("n_posts").cast("bigint").alias("posts_parsed"),
                 F.sum("n_kept").cast("bigint").alias("posts_kept"),
                 F.max(F.when(ok, F.col("fetched_at"))).alias("last_ok_at")))


def latest_fetch_per_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest attempt of each (feed_name, url) with its status and attempt count."""
    parsed = parsed_fetches(spark, data_dir)
    latest = F.max_by(F.struct("fetch_id", "fetched_at", "status"), F.struct("fetched_at", "fetch_id"))
    return (parsed.groupBy("feed_name", "url")
            .agg(latest.alias("_l"), F.count(F.lit(1)).cast("bigint").alias("n_attempts"))
            .select("feed_name", "url", "_l.fetch_id", "_l.fetched_at", "_l.status", "n_attempts"))


def fold_downloads(fetches: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """The state of every subscription's downloads: ``name``, ``url``, ``last`` and ``n_attempts``.

    ``last`` holds time, id and status of the latest download.  Parsed ``fetches`` are added to
    an earlier ``state``, so a run reads only its own downloads and what the runs before
    left; the order of runs makes no difference.
    """
    last = F.struct("fetched_at", "fetch_id", "status").alias("last")
    rows = fetches.select(F.col("feed_name").alias("name"), "url", last, F.lit(1).cast("long").alias("n_attempts"))
    if state is not None:
        rows = rows.unionByName(state)
    return rows.groupBy("name", "url").agg(F.max("last").alias("last"), F.sum("n_attempts").alias("n_attempts"))


def backlog_from(subscriptions: DataFrame, state: DataFrame) -> DataFrame:
    """The distinct subscriptions without a download, or whose latest one failed or didn't parse."""
    status = F.col("last.status")
    return (subscriptions.groupBy("name", "url").agg(F.count(F.lit(1)).alias("n_listed"))
            .join(state, ["name", "url"], "left").where(status.isNull() | (status != "ok"))
            .select("name", "url", F.coalesce(status, F.lit("never_fetched")).alias("reason"), "n_listed",
                    F.coalesce("n_attempts", F.lit(0)).alias("n_attempts")))


def download_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subscriptions that a next run must download again, and why.

    Names and urls compare exactly.  In manifests, a number stands as its text, and any other value that isn't
    a string makes the manifest invalid.
    """
    subs = ingest_subscriptions(tables.read_manifests(spark, data_dir), settle=True)["subscriptions"]
    return backlog_from(subs, fold_downloads(parsed_fetches(spark, data_dir)))


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriptions downloaded more than once: did a later attempt recover?"""
    parsed = parsed_fetches(spark, data_dir)
    order = F.struct("fetched_at", "fetch_id")
    return (parsed.groupBy("manifest_id", "feed_name", "url")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_attempts"),
                 F.count_if(F.col("status") == "ok").cast("bigint").alias("n_ok"),
                 F.min_by("status", order).alias("first_status"),
                 F.max_by("status", order).alias("last_status"))
            .where(F.col("n_attempts") >= 2)
            .withColumn("recovered", (F.col("first_status") != "ok") & (F.col("last_status") == "ok")))


# --- rejects -------------------------------------------------------------------------


def diagnostics_from(manifests: DataFrame, fetches: DataFrame | None, lines: DataFrame,
                     facts: DataFrame | None = None, settle: bool = False) -> DataFrame:
    """Every rejected input as (severity, code, subject, source_id).

    Manifests holding a non-string name or url are left out, as whether they are
    valid is not decided, unless ``settle`` decides it.  ``no_subscriptions`` and ``no_posts`` come from
    global counts and appear only when those counts are zero.  Pass ``facts``
    (from :func:`feedscope.operators.feeds.payload_facts`) when the payloads were
    already parsed, to avoid parsing them again.
    """
    parsed = FD.parse_manifests(manifests)
    parsed = FD.settle_manifests(parsed) if settle else parsed
    decided = parsed.where(~F.col("open"))
    entries = FD.manifest_entries(decided)
    payloads = facts
    if payloads is None:
        payloads = FD.payload_facts(FD.parse_payloads(fetches)).select("fetch_id", "feed_name", "status", "n_kept")
        checkpoint_root(manifests.sparkSession)
        payloads = payloads.checkpoint()  # read three times below
    n_accepted = FD.manifest_entries(parsed).agg(F.count_if("accepted").alias("n"))
    n_kept = payloads.agg(F.coalesce(F.sum("n_kept"), F.lit(0)).alias("n"))
    parts = [
        _diag(decided.where(~F.col("valid")), "error", "manifest_invalid",
              F.col("path"), F.col("manifest_id")),
        _diag(entries.where(~F.col("accepted")), "warning", "subscription_malformed",
              F.concat(F.col("path"), F.lit("#"), F.col("entry_pos").cast("string")),
              F.col("manifest_id")),
        _diag(payloads.where(F.col("status") == "download_failed"), "warning", "download_failed",
              F.col("feed_name"), F.col("fetch_id")),
        _diag(payloads.where(F.col("status") == "parse_failed"), "warning", "parse_failed",
              F.col("feed_name"), F.col("fetch_id")),
        _diag(missing_word_lists(lines), "warning", "dictionary_file_missing",
              F.col("file_name"), F.lit(None)),
        _diag(n_accepted.where(F.col("n") == 0), "error", "no_subscriptions", F.lit(""), F.lit(None)),
        _diag(n_kept.where(F.col("n") == 0), "error", "no_posts", F.lit(""), F.lit(None)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rejects table of a run over the landed tables, written to a run folder."""
    diags = diagnostics_from(tables.read_manifests(spark, data_dir),
                             tables.read_feed_fetches(spark, data_dir, FETCH_COLUMNS),
                             tables.read_dictionary_lines(spark, data_dir))
    return land({"diagnostics": diags}, run_folder(spark, "diagnostics"))["diagnostics"]


# --- the same results stated in DuckDB SQL ------------------------------------------

# Status of each download under the all-or-nothing payload rules.
PAYLOADS_CTE = r"""
payloads AS (
  SELECT fetch_id, manifest_id, feed_name, url, fetched_at, body,
    CASE WHEN body IS NULL THEN 'download_failed'
         WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'parse_failed'
         WHEN coalesce(json_type(body, '$.data'), 'NULL') = 'NULL' THEN 'ok'
         WHEN json_type(body, '$.data') <> 'OBJECT' THEN 'parse_failed'
         WHEN coalesce(json_type(body, '$.data.children'), 'NULL') = 'NULL' THEN 'ok'
         WHEN json_type(body, '$.data.children') <> 'ARRAY' THEN 'parse_failed'
         WHEN len(list_filter(json_extract(body, '$.data.children[*]'), lambda c:
                  json_type(c) <> 'OBJECT' OR coalesce(json_type(c, '$.data'), 'NULL') <> 'OBJECT'
                  OR coalesce(json_type(c, '$.data.title'), 'NULL') NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
                  OR coalesce(json_type(c, '$.data.selftext'), 'NULL') NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'))) > 0 THEN 'parse_failed'
         ELSE 'ok' END AS status
  FROM feed_fetches),
payload_posts AS (
  SELECT fetch_id, feed_name, post_pos::INTEGER AS post_pos,
         json_extract_string(c, '$.data.title') AS title,
         json_extract_string(c, '$.data.selftext') AS selftext
  FROM (SELECT fetch_id, feed_name,
               unnest(json_extract(body, '$.data.children[*]')) AS c,
               unnest(range(len(json_extract(body, '$.data.children[*]')))) AS post_pos
        FROM payloads WHERE status = 'ok' AND json_type(body, '$.data.children') = 'ARRAY')),
kept_payload_posts AS (
  SELECT * FROM payload_posts WHERE title <> '' AND regexp_matches(selftext, '[^\x00-\x20]'))"""

FEED_PAYLOAD_PARSE_SQL = ("WITH " + PAYLOADS_CTE
                          + " SELECT fetch_id, feed_name, post_pos, title, selftext FROM payload_posts")

PROCESSING_STATISTICS_SQL = ("WITH " + PAYLOADS_CTE + r""",
lens AS (SELECT """ + utf16_len("title") + " + " + utf16_len("selftext") + r""" AS n FROM kept_payload_posts)
SELECT (SELECT count(*) FILTER (WHERE status <> 'download_failed') FROM payloads)::BIGINT AS feeds_success,
       (SELECT count(*) FILTER (WHERE status = 'download_failed') FROM payloads)::BIGINT AS feeds_failed,
       (SELECT count(*) FROM payload_posts)::BIGINT AS posts_success,
       0::BIGINT AS posts_failed,
       ((SELECT count(*) FROM payload_posts) - (SELECT count(*) FROM kept_payload_posts))::BIGINT
         AS posts_filtered,
       coalesce((SELECT sum(n) FROM lens) // nullif((SELECT count(*) FROM lens), 0), 0)::BIGINT AS avg_chars""")

FETCH_STATUS_SUMMARY_SQL = ("WITH " + PAYLOADS_CTE + r""",
parsed AS (SELECT fetch_id, count(*) AS n FROM payload_posts GROUP BY ALL),
kept AS (SELECT fetch_id, count(*) AS n FROM kept_payload_posts GROUP BY ALL)
SELECT p.feed_name, count(*)::BIGINT AS attempts,
       count(*) FILTER (WHERE status = 'download_failed')::BIGINT AS download_failed,
       count(*) FILTER (WHERE status = 'parse_failed')::BIGINT AS parse_failed,
       coalesce(sum(parsed.n), 0)::BIGINT AS posts_parsed, coalesce(sum(kept.n), 0)::BIGINT AS posts_kept,
       max(fetched_at) FILTER (WHERE status = 'ok') AS last_ok_at
FROM payloads p LEFT JOIN parsed USING (fetch_id) LEFT JOIN kept USING (fetch_id)
GROUP BY p.feed_name""")

LATEST_FETCH_PER_SUBSCRIPTION_SQL = ("WITH " + PAYLOADS_CTE + r"""
SELECT feed_name, url, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id,
       max(fetched_at) AS fetched_at, arg_max(status, (fetched_at, fetch_id)) AS status,
       count(*)::BIGINT AS n_attempts
FROM payloads GROUP BY feed_name, url""")

RETRY_OUTCOMES_SQL = ("WITH " + PAYLOADS_CTE + r"""
SELECT manifest_id, feed_name, url, count(*)::BIGINT AS n_attempts,
       count(*) FILTER (WHERE status = 'ok')::BIGINT AS n_ok,
       arg_min(status, (fetched_at, fetch_id)) AS first_status,
       arg_max(status, (fetched_at, fetch_id)) AS last_status,
       arg_min(status, (fetched_at, fetch_id)) <> 'ok' AND arg_max(status, (fetched_at, fetch_id)) = 'ok'
         AS recovered
FROM payloads GROUP BY ALL HAVING count(*) >= 2""")

# Manifest validity, entries, and the open case (a non-string name or url).
MANIFESTS_CTE = r"""
manifest_bodies AS (
  SELECT manifest_id, path, body,
         coalesce(CASE WHEN json_valid(body) THEN json_type(body) IN ('ARRAY', 'OBJECT') END, false) AS parses,
         CASE WHEN NOT json_valid(body) THEN NULL
              WHEN json_type(body) = 'OBJECT' THEN [body::JSON]
              WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END AS items
  FROM manifests),
manifest_checked AS (
  SELECT *, parses AND len(list_filter(items, lambda e: json_type(e) NOT IN ('OBJECT', 'NULL'))) = 0 AS valid,
         len(list_filter(items, lambda e: json_type(e) = 'OBJECT' AND (
               json_type(e, '$.name') NOT IN ('VARCHAR', 'NULL')
               OR json_type(e, '$.url') NOT IN ('VARCHAR', 'NULL')))) > 0 AS is_open
  FROM manifest_bodies),
settled AS (
  SELECT manifest_id FROM manifest_checked WHERE valid AND len(list_filter(items, lambda e: json_type(e) = 'OBJECT' AND (
           json_type(e, '$.name') IN ('OBJECT', 'ARRAY', 'BOOLEAN') OR json_type(e, '$.url') IN ('OBJECT', 'ARRAY', 'BOOLEAN')))) = 0),
manifest_entries AS (
  SELECT manifest_id, path, is_open, entry_pos::INTEGER AS entry_pos,
         json_extract_string(e, '$.name') AS name, json_extract_string(e, '$.url') AS url
  FROM (SELECT manifest_id, path, is_open, unnest(items) AS e, unnest(range(len(items))) AS entry_pos
        FROM manifest_checked WHERE valid)),
accepted AS (SELECT * FROM manifest_entries WHERE name IS NOT NULL AND url IS NOT NULL)"""

SUBSCRIPTION_INGEST_SQL = ("WITH " + MANIFESTS_CTE
                           + " SELECT manifest_id, entry_pos, name, url FROM accepted")

MANIFEST_AUDIT_SQL = ("WITH " + MANIFESTS_CTE + r""",
counts AS (
  SELECT manifest_id, count(*) AS n_entries, count(*) FILTER (WHERE name IS NOT NULL AND url IS NOT NULL)
           AS n_accepted,
         count(DISTINCT (name, url)) FILTER (WHERE name IS NOT NULL AND url IS NOT NULL) AS n_distinct
  FROM manifest_entries GROUP BY manifest_id)
SELECT m.manifest_id, m.path, CASE WHEN valid THEN 'valid' ELSE 'invalid' END AS status,
       coalesce(n_entries, 0)::BIGINT AS n_entries, coalesce(n_accepted, 0)::BIGINT AS n_accepted,
       (coalesce(n_entries, 0) - coalesce(n_accepted, 0))::BIGINT AS n_skipped,
       coalesce(n_distinct, 0)::BIGINT AS n_distinct
FROM manifest_checked m LEFT JOIN counts USING (manifest_id)
WHERE NOT coalesce(is_open, false)""")

REPEATED_SUBSCRIPTIONS_SQL = ("WITH " + MANIFESTS_CTE + r""",
normalized AS (
  SELECT manifest_id, name,
         regexp_replace(url, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS u FROM accepted),
keyed AS (
  SELECT manifest_id, name,
         CASE WHEN strpos(u, '://') > 0
              THEN lower(substr(u, 1, strpos(u, '://') - 1)) || substr(u, strpos(u, '://'))
              ELSE u END AS url
  FROM normalized)
SELECT name, url, count(*)::BIGINT AS n_listed, count(DISTINCT manifest_id)::BIGINT AS n_manifests
FROM keyed GROUP BY ALL HAVING count(*) >= 2""")

RUN_DIAGNOSTICS_SQL = ("WITH " + MANIFESTS_CTE + "," + PAYLOADS_CTE + r""",
lists(file_name) AS (VALUES ('people.txt'), ('organizations.txt'), ('universities.txt'),
                            ('places.txt'), ('languages.txt'))
SELECT 'error' AS severity, 'manifest_invalid' AS code, path AS subject, manifest_id AS source_id
FROM manifest_checked WHERE NOT valid
UNION ALL
SELECT 'warning', 'subscription_malformed', path || '#' || entry_pos, manifest_id
FROM manifest_entries WHERE NOT is_open AND (name IS NULL OR url IS NULL)
UNION ALL
SELECT 'warning', status, feed_name, fetch_id FROM payloads WHERE status <> 'ok'
UNION ALL
SELECT 'warning', 'dictionary_file_missing', file_name, NULL FROM lists
WHERE file_name NOT IN (SELECT file_name FROM dictionary_lines)
UNION ALL
SELECT 'error', 'no_subscriptions', '', NULL WHERE (SELECT count(*) FROM accepted) = 0
UNION ALL
SELECT 'error', 'no_posts', '', NULL WHERE (SELECT count(*) FROM kept_payload_posts) = 0""")

# The ranking of the whole run: payload posts matched against the dictionary, top ten.
REPORT_RANKING_SQL = ("WITH " + PAYLOADS_CTE + "," + DICTIONARY_CTE + r""",
tokens AS (
  SELECT DISTINCT fetch_id, post_pos, token FROM (
    SELECT fetch_id, post_pos,
           unnest(regexp_split_to_array(""" + ulower("title || ' ' || selftext") + r""",
                                        '[ \t\n\x0B\f\r]+')) AS token
    FROM kept_payload_posts)
  WHERE token <> ''),
counts AS (
  SELECT d.entity_type, d.entity_name, count(*)::BIGINT AS n_mentions
  FROM tokens t JOIN dictionary d ON t.token = """ + ulower("d.entity_name") + r"""
  GROUP BY ALL)
SELECT (row_number() OVER (ORDER BY n_mentions DESC, entity_type, entity_name))::INTEGER AS rank,
       entity_type, entity_name, n_mentions
FROM counts ORDER BY rank LIMIT 10""")

DOWNLOAD_BACKLOG_SQL = ("WITH " + MANIFESTS_CTE + "," + PAYLOADS_CTE + r""",
subs AS (SELECT name, url, count(*) AS n_listed FROM accepted WHERE manifest_id IN (SELECT manifest_id FROM settled) GROUP BY ALL),
downloads AS (
  SELECT feed_name AS name, url, arg_max(status, (fetched_at, fetch_id)) AS status, count(*) AS n FROM payloads GROUP BY ALL)
SELECT name, url, coalesce(status, 'never_fetched') AS reason, n_listed::BIGINT AS n_listed, coalesce(n, 0)::BIGINT AS n_attempts
FROM subs LEFT JOIN downloads USING (name, url) WHERE status IS NULL OR status <> 'ok'""")

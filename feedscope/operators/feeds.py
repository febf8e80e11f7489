"""Subscription manifests and downloaded feed payloads.

Manifests and payloads are JSON text in a column.  They are parsed with
``from_json`` against narrow schemas (only the fields the pipeline uses), so the
parse runs on the JVM in the scan stage, and all-or-nothing rules are expressed
with higher-order array functions instead of exploding and regrouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedscope.functions.text import is_kept, post_length, trim_control

# Strict JSON: no single quotes, no NaN or Infinity, no raw control characters.
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}

MANIFEST_ENTRIES = T.ArrayType(T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("url", T.StringType()),
]))

_CHILDREN = T.ArrayType(T.StructType([
    T.StructField("data", T.StructType([
        T.StructField("title", T.VariantType()),
        T.StructField("selftext", T.VariantType()),
    ])),
]))

# A text is parsed inside {"v": [...], "end": n}, where n is the text's own hash: it is one
# JSON value with nothing after it when v has one element and the hash is found behind it.
_PAYLOAD_TEXTS = "v array<struct<data: struct<children: array<struct<data: struct<title: string, selftext: string>>>>>>"

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("v", T.ArrayType(T.StructType([
        T.StructField("data", T.StructType([T.StructField("children", _CHILDREN)])),
    ]))),
    T.StructField("end", T.LongType()),
    T.StructField("_corrupt", T.StringType()),
])

CHILDREN_TYPE = T.ArrayType(T.StructType([
    T.StructField("data", T.StructType([
        T.StructField("title", T.StringType()),
        T.StructField("selftext", T.StringType()),
    ])),
]))

_CORRUPT = {**STRICT_JSON, "columnNameOfCorruptRecord": "_corrupt"}


def _wrapped(body: Column) -> Column:
    return F.concat(F.lit('{"v":['), body, F.lit('],"end":'), F.xxhash64(body).cast("string"), F.lit("}"))


def _one_value(parsed: Column, body: Column) -> Column:
    return parsed["_corrupt"].isNull() & (F.size(parsed["v"]) == 1) & (parsed["end"] == F.xxhash64(body))


def _kind(value: Column) -> Column:
    """``text``, ``number``, ``none`` or ``other`` for a JSON value."""
    kind = F.schema_of_variant(value)
    return (F.when(value.isNull() | (kind == "VOID"), "none").when(kind == "STRING", "text")
            .when(kind.rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)"), "number").otherwise("other"))


# --- manifests -------------------------------------------------------------------


def parse_manifests(manifests: DataFrame, body: str = "body") -> DataFrame:
    """Add ``entries`` (array of name/url structs) and the flags ``valid``, ``open`` and ``mistyped``.

    A body is valid when it is strict JSON holding an array of objects or a lone
    object (a one-entry array).  ``open`` marks valid manifests that hold a
    non-string value under ``name`` or ``url``; those values are read as their
    JSON text.  ``mistyped`` marks those where one of them isn't a number either.
    :func:`settle_manifests` decides them.
    """
    b = F.col(body)
    entries = F.from_json(b, MANIFEST_ENTRIES, STRICT_JSON)
    whole = F.from_json(_wrapped(b), "v array<string>, end long, _corrupt string", _CORRUPT)
    typed = F.from_json(b, "array<struct<name: variant, url: variant>>", STRICT_JSON)
    # A value with text but no variant is an object that repeats a key.
    kinds = F.flatten(F.zip_with(entries, typed, lambda e, t: F.array(*[
        F.when(e[c].isNotNull() & t[c].isNull(), "other").otherwise(_kind(t[c])) for c in ("name", "url")])))
    valid = F.coalesce(entries.isNotNull() & _one_value(whole, b), F.lit(False))
    return (manifests
            .withColumn("entries", F.when(valid, entries))
            .withColumn("valid", valid)
            .withColumn("_kinds", F.when(F.col("valid"), kinds))
            .withColumn("open", F.coalesce(F.exists("_kinds", lambda k: k.isin("number", "other")), F.lit(False)))
            .withColumn("mistyped", F.coalesce(F.array_contains("_kinds", "other"), F.lit(False)))
            .drop("_kinds"))


def settle_manifests(parsed: DataFrame) -> DataFrame:
    """Decide open manifests: numbers stand as their text, and any other non-string makes the manifest invalid."""
    valid = F.col("valid") & ~F.col("mistyped")
    return (parsed.withColumn("entries", F.when(valid, F.col("entries"))).withColumn("valid", valid)
            .withColumn("open", F.lit(False)).withColumn("mistyped", F.lit(False)))


def _accepted(e: Column) -> Column:
    return e.isNotNull() & e["name"].isNotNull() & e["url"].isNotNull()


def manifest_entries(parsed: DataFrame) -> DataFrame:
    """One row per entry of a valid manifest, with ``accepted`` per entry."""
    return (parsed.where("valid")
            .select("manifest_id", "path", F.posexplode("entries").alias("entry_pos", "e"))
            .select("manifest_id", "path", F.col("entry_pos").cast("int").alias("entry_pos"),
                    F.col("e.name").alias("name"), F.col("e.url").alias("url"),
                    _accepted(F.col("e")).alias("accepted")))


def validate_subscriptions(entries: DataFrame) -> DataFrame:
    """Accepted entries: both ``name`` and ``url`` present and non-null."""
    return entries.where("accepted").select("manifest_id", "entry_pos", "name", "url")


def audit_manifests(parsed: DataFrame) -> DataFrame:
    """Per manifest: status and entry counts, computed per row without a shuffle."""
    e = F.coalesce(F.col("entries"), F.array())
    accepted = F.filter(e, _accepted)
    return (parsed.where(~F.col("open"))
            .select("manifest_id", "path",
                    F.when(F.col("valid"), "valid").otherwise("invalid").alias("status"),
                    F.size(e).cast("bigint").alias("n_entries"),
                    F.size(accepted).cast("bigint").alias("n_accepted"),
                    (F.size(e) - F.size(accepted)).cast("bigint").alias("n_skipped"),
                    F.size(F.array_distinct(accepted)).cast("bigint").alias("n_distinct")))


def normalize_url(url: str | Column = "url") -> Column:
    """Trim U+0000 to U+0020 and lower-case the scheme (text before '://')."""
    u = trim_control(url)
    parts = F.split(u, "://", 2)
    return F.when(F.size(parts) == 2,
                  F.concat(F.lower(parts[0]), F.lit("://"), parts[1])).otherwise(u)


# --- payloads ----------------------------------------------------------------------


def parse_payloads(fetches: DataFrame, body: str = "body") -> DataFrame:
    """Add ``status`` and ``children`` to each download.

    ``download_failed`` when the body is null; ``parse_failed`` when the body is
    not one strict JSON object, ``data.children`` is not an array of objects, or
    any child's ``data.title`` or ``data.selftext`` is neither a string nor a number;
    else ``ok``.  Numbers are taken as text.  An object whose ``data`` or
    ``data.children`` is missing or null is ``ok`` with no children.
    """
    b = F.col(body)
    p = F.from_json(_wrapped(b), PAYLOAD_SCHEMA, _CORRUPT)
    payload = F.get(p["v"], F.lit(0))
    children = payload["data"]["children"]
    bad_child = F.exists(F.coalesce(children, F.array().cast(_CHILDREN)),
                         lambda c: F.coalesce(~_kind(c["data"]["title"]).isin("text", "number")
                                              | ~_kind(c["data"]["selftext"]).isin("text", "number"), F.lit(True)))
    parsed_ok = F.coalesce(_one_value(p, b) & payload.isNotNull() & ~bad_child, F.lit(False))
    texts = F.transform(children, lambda c: F.struct(F.struct(
        c["data"]["title"].cast("string").alias("title"), c["data"]["selftext"].cast("string").alias("selftext")).alias("data")))
    # A variant keeps 38 digits of an integer; payloads that may hold a longer one are read again as text.
    long_number = F.exists(children, lambda c: (F.schema_of_variant(c["data"]["title"]) == "DOUBLE")
                           | (F.schema_of_variant(c["data"]["selftext"]) == "DOUBLE"))
    exact = F.get(F.from_json(_wrapped(b), _PAYLOAD_TEXTS, STRICT_JSON)["v"], F.lit(0))["data"]["children"]
    texts = F.when(long_number, exact.cast(CHILDREN_TYPE)).otherwise(texts)
    status = (F.when(b.isNull(), "download_failed")
              .when(parsed_ok, "ok")
              .otherwise("parse_failed"))
    return (fetches.withColumn("status", status)
            .withColumn("children", F.when(F.col("status") == "ok",
                                           F.coalesce(texts, F.array().cast(CHILDREN_TYPE)))))


def flatten_posts(parsed: DataFrame, carry=("fetch_id", "feed_name")) -> DataFrame:
    """One row per post of an ``ok`` payload, ``post_pos`` its 0-based position."""
    return (parsed.where(F.col("status") == "ok")
            .select(*carry, F.posexplode("children").alias("post_pos", "c"))
            .select(*carry, F.col("post_pos").cast("int").alias("post_pos"),
                    F.col("c.data.title").alias("title"), F.col("c.data.selftext").alias("selftext")))


def payload_facts(parsed: DataFrame) -> DataFrame:
    """Per download: posts parsed, posts kept and the kept posts' UTF-16 length.

    Computed with array functions on the parsed children, so the statistics need
    no explode and no shuffle before the final aggregate.
    """
    ok = F.col("status") == "ok"
    kept = F.filter("children", lambda c: is_kept(c["data"]["title"], c["data"]["selftext"]))
    chars = F.aggregate(kept, F.lit(0).cast("bigint"),
                        lambda acc, c: acc + post_length(c["data"]["title"], c["data"]["selftext"]))
    return (parsed
            .withColumn("n_posts", F.when(ok, F.size("children")).otherwise(0).cast("bigint"))
            .withColumn("n_kept", F.when(ok, F.size(kept)).otherwise(0).cast("bigint"))
            .withColumn("kept_chars", F.coalesce(chars, F.lit(0)).cast("bigint")))


def facts_by_feed(facts: DataFrame) -> DataFrame:
    """The facts of feeds that are downloaded in pages: one row per ``feed_name``.

    A feed has failed when one of its pages has, and then gives no posts.
    """
    def some(status: str) -> Column:
        return F.bool_or(F.col("status") == status)

    numbers = ("n_posts", "n_kept", "kept_chars")
    feeds = facts.groupBy("feed_name").agg(
        F.when(some("download_failed"), "download_failed").when(some("parse_failed"), "parse_failed")
        .otherwise("ok").alias("status"), *[F.sum(c).alias(c) for c in numbers])
    return feeds.select("feed_name", "status", *[
        F.when(F.col("status") == "ok", F.col(c)).otherwise(0).alias(c) for c in numbers])


def run_sums() -> list[Column]:
    """The sums over downloads that a run's statistics come from."""
    return [F.count_if(F.col("status") != "download_failed").cast("bigint").alias("feeds_success"),
            F.count_if(F.col("status") == "download_failed").cast("bigint").alias("feeds_failed"),
            F.coalesce(F.sum("n_posts"), F.lit(0)).cast("bigint").alias("posts_success"),
            F.coalesce(F.sum("n_kept"), F.lit(0)).cast("bigint").alias("_kept"),
            F.coalesce(F.sum("kept_chars"), F.lit(0)).cast("bigint").alias("_chars")]


def stats_from_sums(sums: DataFrame, by=()) -> DataFrame:
    """Statistics from rows of :func:`run_sums`."""
    return sums.select(*by, "feeds_success", "feeds_failed", "posts_success",
                       F.lit(0).cast("bigint").alias("posts_failed"),
                       (F.col("posts_success") - F.col("_kept")).alias("posts_filtered"),
                       F.coalesce(F.expr("_chars div nullif(_kept, 0)"), F.lit(0))
                       .cast("bigint").alias("avg_chars"))


def processing_stats(facts: DataFrame, by=()) -> DataFrame:
    """One row (or one per ``by``): feeds succeeded and failed, posts parsed, failed and filtered, avg length.

    A download with a body counts as a success even when it fails to parse.
    ``avg_chars`` is the truncated mean over kept posts, 0 when none is kept.
    """
    return stats_from_sums(facts.groupBy(*by).agg(*run_sums()), by)

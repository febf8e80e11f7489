"""Per-entity, per-feed and per-author activity, landing audits and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedscope.functions.text import combined_text, distinct_tokens, is_kept
from feedscope.functions.time import micros_between, utc_day
from feedscope.operators.matching import detect_entities
from feedscope.operators import counts as C
from feedscope.operators.posts import current_posts, kept_post_facts, resolve_current
from feedscope.plans import inputs
from feedscope.plans.entities import mentions
from feedscope.plans.sql_common import (CURRENT_POSTS_CTE, DICTIONARY_CTE, KEPT_POSTS_CTE,
                                        MENTIONS_PREFIX, ulower, utf16_len)


def _real_author(c="author"):
    """Authors that identify somebody: not null and not the literal '[deleted]'."""
    a = F.col(c)
    return a.isNotNull() & (a != "[deleted]")


ENTITY_REACH_SQL = (MENTIONS_PREFIX + """
SELECT entity_type, entity_name, min(created_at) AS first_seen, max(created_at) AS last_seen,
       count(DISTINCT post_id)::BIGINT AS n_posts, count(DISTINCT feed_name)::BIGINT AS n_feeds,
       count(DISTINCT author) FILTER (WHERE author <> '[deleted]')::BIGINT AS n_authors
FROM mentions GROUP BY ALL""")


def entity_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last publication, and distinct posts, feeds and authors per entity."""
    m = mentions(spark, data_dir, carry=("feed_name", "created_at", "author"))
    return (m.groupBy("entity_type", "entity_name")
            .agg(F.min("created_at").alias("first_seen"), F.max("created_at").alias("last_seen"),
                 F.countDistinct("post_id").cast("bigint").alias("n_posts"),
                 F.countDistinct("feed_name").cast("bigint").alias("n_feeds"),
                 F.countDistinct(F.when(_real_author(), F.col("author"))).cast("bigint").alias("n_authors")))


def approx_entity_authors(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct authors per entity (mergeable partial sketches)."""
    m = mentions(spark, data_dir, carry=("author",))
    return (m.groupBy("entity_type", "entity_name")
            .agg(F.approx_count_distinct(F.when(_real_author(), F.col("author")), rsd)
                 .cast("double").alias("est_authors")))


def entity_pairs(m: DataFrame) -> DataFrame:
    """Co-mentions: one row per post and unordered pair of distinct entities.

    Pairs are formed inside each post's entity set, which is bounded by the
    dictionary size, so the pair rows per post are bounded too.  ``m`` comes out
    of the version shuffle partitioned by ``post_id``, so collecting per post
    needs no second shuffle.
    """
    ents = (m.groupBy("post_id")
            .agg(F.array_sort(F.collect_set(F.struct("entity_type", "entity_name"))).alias("e")))
    pairs = F.flatten(F.transform(
        "e", lambda a, i: F.transform(F.slice("e", i + 2, F.greatest(F.size("e") - i - 1, F.lit(0))),
                                      lambda b: F.struct(a.alias("a"), b.alias("b")))))
    return ents.select("post_id", F.explode(pairs).alias("p"))


ENTITY_COOCCURRENCE_PAIRS_SQL = (MENTIONS_PREFIX + """,
ents AS (SELECT DISTINCT post_id, entity_type, entity_name FROM mentions)
SELECT a.entity_type AS a_type, a.entity_name AS a_name, b.entity_type AS b_type,
       b.entity_name AS b_name, count(*)::BIGINT AS n_posts
FROM ents a JOIN ents b ON a.post_id = b.post_id
 AND (a.entity_type < b.entity_type OR (a.entity_type = b.entity_type AND a.entity_name < b.entity_name))
GROUP BY ALL HAVING count(*) >= 3""")


def cooccurrence_pairs(spark: SparkSession, data_dir: str, min_posts: int = 3) -> DataFrame:
    p = entity_pairs(mentions(spark, data_dir, carry=()))
    return (p.groupBy(F.col("p.a.entity_type").alias("a_type"), F.col("p.a.entity_name").alias("a_name"),
                      F.col("p.b.entity_type").alias("b_type"), F.col("p.b.entity_name").alias("b_name"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_posts"))
            .where(F.col("n_posts") >= min_posts))


def entity_cooccurrence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity pairs mentioned together in at least three kept posts."""
    return cooccurrence_pairs(spark, data_dir, 3)


FEED_ENTITY_DIVERSITY_SQL = (MENTIONS_PREFIX + """,
kept AS (SELECT feed_name, count(*) AS n_kept FROM kept_posts GROUP BY ALL),
m AS (SELECT feed_name, count(*) AS n_mentions,
             count(DISTINCT (entity_type, entity_name)) AS n_entities,
             count(DISTINCT post_id) AS n_posts FROM mentions GROUP BY ALL)
SELECT k.feed_name, k.n_kept::BIGINT AS n_kept, coalesce(m.n_mentions, 0)::BIGINT AS n_mentions,
       coalesce(m.n_entities, 0)::BIGINT AS n_entities,
       coalesce(m.n_posts, 0)::DOUBLE / k.n_kept AS mention_share
FROM kept k LEFT JOIN m USING (feed_name)""")


def feed_entity_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: kept posts, mentions, distinct entities, share of kept posts with a mention."""
    posts = inputs.posts(spark, data_dir)
    kept = (current_posts(posts, ["feed_name", is_kept().alias("kept")]).where("kept")
            .groupBy("feed_name").agg(F.count(F.lit(1)).cast("bigint").alias("n_kept")))
    m = mentions(spark, data_dir, carry=("feed_name",))
    per_feed = (m.groupBy("feed_name")
                .agg(F.count(F.lit(1)).cast("bigint").alias("n_mentions"),
                     F.countDistinct("entity_type", "entity_name").cast("bigint").alias("n_entities"),
                     F.countDistinct("post_id").alias("_posts")))
    return (kept.join(per_feed, "feed_name", "left")
            .select("feed_name", "n_kept",
                    F.coalesce("n_mentions", F.lit(0)).cast("bigint").alias("n_mentions"),
                    F.coalesce("n_entities", F.lit(0)).cast("bigint").alias("n_entities"),
                    (F.coalesce("_posts", F.lit(0)) / F.col("n_kept")).cast("double").alias("mention_share")))


FEED_DAILY_ACTIVITY_SQL = ("WITH " + CURRENT_POSTS_CTE + f""",
facts AS (
  SELECT feed_name, (created_at AT TIME ZONE 'UTC')::DATE AS day,
         (title IS NOT NULL AND title <> '' AND selftext IS NOT NULL
          AND regexp_matches(selftext, '[^\\x00-\\x20]')) AS kept,
         {utf16_len('title')} + {utf16_len('selftext')} AS n_chars
  FROM current_posts)
SELECT feed_name, day, count(*)::BIGINT AS n_posts, count(*) FILTER (WHERE kept)::BIGINT AS n_kept,
       count(*) FILTER (WHERE NOT kept)::BIGINT AS n_filtered,
       coalesce(sum(n_chars) FILTER (WHERE kept) // nullif(count(*) FILTER (WHERE kept), 0), 0)::BIGINT
         AS avg_chars
FROM facts GROUP BY ALL""")


def feed_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and UTC day: current, kept and filtered posts, and mean kept length."""
    facts = kept_post_facts(inputs.posts(spark, data_dir))
    return (facts.groupBy("feed_name", utc_day("created_at").alias("day"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_posts"),
                 F.count_if("kept").cast("bigint").alias("n_kept"),
                 F.sum(F.when(F.col("kept"), F.col("n_chars"))).alias("_chars"))
            .select("feed_name", "day", "n_posts", "n_kept",
                    (F.col("n_posts") - F.col("n_kept")).alias("n_filtered"),
                    F.coalesce(F.expr("_chars div nullif(n_kept, 0)"), F.lit(0)).cast("bigint")
                    .alias("avg_chars")))


LATE_ARRIVALS_SQL = """
SELECT DISTINCT post_id, revision, feed_name, coalesce(edited_at, created_at) AS event_at, ingested_at,
       ((epoch_us(ingested_at) - epoch_us(coalesce(edited_at, created_at))) // 1000000)::BIGINT
         AS delay_seconds
FROM posts
WHERE epoch_us(ingested_at) - epoch_us(coalesce(edited_at, created_at)) > 86400000000"""


def late_arrivals(spark: SparkSession, data_dir: str, max_delay_hours: int = 24) -> DataFrame:
    """Landed rows that arrived more than ``max_delay_hours`` after publication or edit.

    The delay test is per row, so it runs before the copy-collapsing aggregate.
    """
    p = inputs.posts(spark, data_dir)
    event = F.coalesce("edited_at", "created_at")
    delay = micros_between(event, "ingested_at")
    return (p.where(delay > max_delay_hours * 3_600_000_000)
            .select("post_id", "revision", "feed_name", event.alias("event_at"), "ingested_at",
                    F.expr("(unix_micros(ingested_at) - unix_micros(coalesce(edited_at, created_at)))"
                           " div 1000000").cast("bigint").alias("delay_seconds"))
            .distinct())


REDELIVERED_POSTS_SQL = """
SELECT post_id, revision, count(*)::BIGINT AS n_copies, min(ingested_at) AS first_ingested_at
FROM posts GROUP BY ALL HAVING count(*) >= 2"""


def redelivered_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post versions delivered more than once, with their copy count."""
    p = inputs.posts(spark, data_dir)
    return (p.groupBy("post_id", "revision")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_copies"),
                 F.min("ingested_at").alias("first_ingested_at"))
            .where(F.col("n_copies") >= 2))


def edit_mention_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities an edit added or removed, comparing revision 0 with the latest revision."""
    posts = inputs.posts(spark, data_dir)
    dictionary = inputs.dictionary(spark, data_dir)
    edited = (posts.groupBy("post_id")
              .agg(F.max("revision").alias("last_rev"),
                   F.max((F.col("revision") == 0).cast("int")).alias("has_original"))
              .where((F.col("has_original") == 1) & (F.col("last_rev") > 0)))
    per_version = (detect_entities(posts.select("post_id", "revision", "title", "selftext"),
                                   dictionary, carry=("post_id", "revision"))
                   .select("post_id", "revision", "entity_type", "entity_name").distinct())
    both = per_version.join(edited, "post_id").where(
        (F.col("revision") == 0) | (F.col("revision") == F.col("last_rev")))
    flags = (both.groupBy("post_id", "entity_type", "entity_name")
             .agg(F.max((F.col("revision") == 0).cast("int")).alias("in_old"),
                  F.max((F.col("revision") == F.col("last_rev")).cast("int")).alias("in_new")))
    return (flags.where(F.col("in_old") != F.col("in_new"))
            .select("post_id", "entity_type", "entity_name",
                    F.when(F.col("in_new") == 1, "added").otherwise("removed").alias("change")))


EDIT_MENTION_CHANGES_SQL = ("WITH " + DICTIONARY_CTE + r""",
versions AS (
  SELECT post_id, max(revision) AS last_rev FROM posts GROUP BY post_id
  HAVING max(revision) > 0 AND bool_or(revision = 0)),
rows AS (
  SELECT DISTINCT p.post_id, p.revision, v.last_rev, p.title, p.selftext
  FROM posts p JOIN versions v ON p.post_id = v.post_id AND (p.revision = 0 OR p.revision = v.last_rev)
  WHERE p.title IS NOT NULL AND p.title <> '' AND p.selftext IS NOT NULL
    AND regexp_matches(p.selftext, '[^\x00-\x20]')),
toks AS (
  SELECT DISTINCT post_id, revision, last_rev, token FROM (
    SELECT post_id, revision, last_rev,
           unnest(regexp_split_to_array(""" + ulower("title || ' ' || selftext") + r""",
                                        '[ \t\n\x0B\f\r]+')) AS token FROM rows)
  WHERE token <> ''),
ents AS (
  SELECT DISTINCT t.post_id, t.revision, t.last_rev, d.entity_type, d.entity_name
  FROM toks t JOIN dictionary d ON t.token = """ + ulower("d.entity_name") + r"""),
flags AS (
  SELECT post_id, entity_type, entity_name, bool_or(revision = 0) AS in_old,
         bool_or(revision = last_rev) AS in_new
  FROM ents GROUP BY ALL)
SELECT post_id, entity_type, entity_name, CASE WHEN in_new THEN 'added' ELSE 'removed' END AS change
FROM flags WHERE in_old <> in_new""")


def author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: current and kept posts, mentions, distinct feeds, first post time."""
    posts = inputs.posts(spark, data_dir)
    facts = kept_post_facts(posts).where(_real_author())
    per_author = (facts.groupBy("author")
                  .agg(F.count(F.lit(1)).cast("bigint").alias("n_posts"),
                       F.count_if("kept").cast("bigint").alias("n_kept"),
                       F.countDistinct("feed_name").cast("bigint").alias("n_feeds"),
                       F.min("created_at").alias("first_post_at")))
    m = (mentions(spark, data_dir, carry=("author",)).where(_real_author())
         .groupBy("author").agg(F.count(F.lit(1)).cast("bigint").alias("n_mentions")))
    return (per_author.join(m, "author", "left")
            .select("author", "n_posts", "n_kept",
                    F.coalesce("n_mentions", F.lit(0)).cast("bigint").alias("n_mentions"),
                    "n_feeds", "first_post_at"))


AUTHOR_ACTIVITY_SQL = (MENTIONS_PREFIX + """,
cur AS (
  SELECT author, feed_name, created_at,
         (title IS NOT NULL AND title <> '' AND selftext IS NOT NULL
          AND regexp_matches(selftext, '[^\\x00-\\x20]')) AS kept
  FROM current_posts WHERE author IS NOT NULL AND author <> '[deleted]'),
a AS (SELECT author, count(*) AS n_posts, count(*) FILTER (WHERE kept) AS n_kept,
             count(DISTINCT feed_name) AS n_feeds, min(created_at) AS first_post_at
      FROM cur GROUP BY ALL),
m AS (SELECT author, count(*) AS n FROM mentions GROUP BY ALL)
SELECT a.author, n_posts::BIGINT AS n_posts, n_kept::BIGINT AS n_kept,
       coalesce(m.n, 0)::BIGINT AS n_mentions, n_feeds::BIGINT AS n_feeds, first_post_at
FROM a LEFT JOIN m USING (author)""")


POST_LENGTH_HISTOGRAM_SQL = ("WITH " + KEPT_POSTS_CTE + f""",
lens AS (SELECT feed_name, {utf16_len('title')} + {utf16_len('selftext')} AS n FROM kept_posts),
b AS (SELECT feed_name, (floor(log2(n)))::INTEGER AS bucket FROM lens)
SELECT feed_name, bucket, (2::BIGINT ** bucket)::BIGINT AS bucket_low, count(*)::BIGINT AS n_posts
FROM b GROUP BY ALL
UNION ALL
SELECT NULL, bucket, (2::BIGINT ** bucket)::BIGINT, count(*)::BIGINT FROM b GROUP BY bucket""")


def post_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept post lengths in power-of-two buckets, per feed and (feed null) overall.

    The bucket is the bit length of the length minus one, exact at powers of two.
    """
    facts = kept_post_facts(inputs.posts(spark, data_dir)).where("kept")
    b = facts.select("feed_name", (F.length(F.bin("n_chars")) - 1).cast("int").alias("bucket"))
    return (b.rollup("bucket", "feed_name")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_posts"))
            .where(F.col("bucket").isNotNull())
            .select("feed_name", "bucket", F.expr("shiftleft(1L, bucket)").alias("bucket_low"),
                    "n_posts"))


def approx_post_length_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median, p90 and p99 kept-post length per feed (rank error about 1/accuracy).

    ``percentile_approx`` keeps a bounded, mergeable summary per feed, so a feed
    holding a large share of all posts never needs its lengths in one place.
    """
    facts = kept_post_facts(inputs.posts(spark, data_dir)).where("kept")
    q = F.percentile_approx("n_chars", [0.5, 0.9, 0.99], accuracy)
    return (facts.groupBy("feed_name")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_kept"), q.alias("_q"))
            .select("feed_name", "n_kept", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90"), F.col("_q")[2].cast("bigint").alias("p99")))


def approx_feed_vocabulary(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct tokens per feed over kept posts (HyperLogLog++).

    Tokens are hashed per landed row, so that no text crosses the version shuffle.
    """
    posts = inputs.posts(spark, data_dir)
    hashes = F.transform(distinct_tokens(combined_text()), lambda t: F.xxhash64(t))
    rows = posts.where(is_kept()).select("post_id", "revision", "feed_name", hashes.alias("tokens"))
    toks = resolve_current(posts, rows, ("feed_name", "tokens")).select("feed_name", F.explode("tokens").alias("token"))
    return (toks.groupBy("feed_name")
            .agg(F.approx_count_distinct("token", rsd).cast("double").alias("est_tokens")))


def approx_daily_authors(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: current posts (exact) and estimated distinct real authors."""
    facts = current_posts(inputs.posts(spark, data_dir), ["author", "created_at"])
    return (facts.groupBy(utc_day("created_at").alias("day"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_posts"),
                 F.approx_count_distinct(F.when(_real_author(), F.col("author")), rsd)
                 .cast("double").alias("est_authors")))


def approx_heavy_entities(spark: SparkSession, data_dir: str, share: float = 0.001) -> DataFrame:
    """Entities with at least ``share`` of all mentions, with their counts.

    The grouping state is one counter per distinct entity, bounded by the
    dictionary size, so the counts are exact within bounded memory and meet any
    error bound.  The total comes from a window over those bounded rows, so the
    mention pipeline runs once.
    """
    c = (C.count_entities(mentions(spark, data_dir, carry=()))
         .withColumn("_total", F.sum("n_mentions").over(Window.partitionBy())))
    return (c.where(F.col("n_mentions") >= F.lit(share) * F.col("_total"))
            .select("entity_type", "entity_name", F.col("n_mentions").alias("est_mentions")))



ENTITY_FIRST_MENTIONS_SQL = (MENTIONS_PREFIX + """
SELECT entity_type, entity_name, f.p AS post_id, f.f AS feed_name, f.a AS author, f.c AS first_seen
FROM (SELECT entity_type, entity_name,
             arg_min({'p': post_id, 'f': feed_name, 'a': author, 'c': created_at}, (created_at, post_id)) AS f
      FROM mentions GROUP BY ALL)""")


def entity_first_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each entity was first mentioned: the earliest kept post, its feed and author.

    Ties in publication time go to the smaller post id.  One aggregate with a
    partial step per entity, so a heavily mentioned entity costs one row per map task.
    """
    m = mentions(spark, data_dir, carry=("feed_name", "created_at", "author"))
    first = F.min_by(F.struct("post_id", "feed_name", "author", "created_at"), F.struct("created_at", "post_id"))
    return (m.groupBy("entity_type", "entity_name").agg(first.alias("_f"))
            .select("entity_type", "entity_name", "_f.post_id", "_f.feed_name", "_f.author",
                    F.col("_f.created_at").alias("first_seen")))


# The heavy entities with exact counts, which this build returns as its estimates.
APPROX_HEAVY_ENTITIES_SQL = (MENTIONS_PREFIX + """,
counts AS (SELECT entity_type, entity_name, count(*) AS n FROM mentions GROUP BY ALL)
SELECT entity_type, entity_name, n::BIGINT AS est_mentions FROM counts
WHERE n >= 0.001 * (SELECT sum(n) FROM counts)""")

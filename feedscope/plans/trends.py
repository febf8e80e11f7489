"""Mentions over time: daily and weekly counts, week-over-week change, spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedscope.functions.time import SECONDS_PER_DAY, utc_day, week_start
from feedscope.operators import counts as C
from feedscope.operators.matching import detect_entities
from feedscope.plans import inputs
from feedscope.plans.entities import mentions
from feedscope.plans.sql_common import DICTIONARY_CTE, MENTIONS_PREFIX, ulower
from feedscope.session import checkpoint_root

ENTITY_DAILY_COUNTS_SQL = (MENTIONS_PREFIX + """
SELECT (created_at AT TIME ZONE 'UTC')::DATE AS day, entity_type, entity_name,
       count(*)::BIGINT AS n_mentions
FROM mentions GROUP BY ALL""")


# Mentions per entity per UTC hour of publication (the streaming hourly counts).
HOURLY_MENTIONS_SQL = (MENTIONS_PREFIX + """
SELECT to_timestamp(floor(epoch(created_at) / 3600) * 3600) AS window_start, entity_type, entity_name,
       count(*)::BIGINT AS n_mentions
FROM mentions GROUP BY ALL""")


def daily_counts(m: DataFrame) -> DataFrame:
    return C.count_entities(m.withColumn("day", utc_day("created_at")), by=("day",))


def entity_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions per entity per UTC day of publication (late rows land on their day)."""
    return daily_counts(mentions(spark, data_dir, carry=("created_at",)))


def weekly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    m = mentions(spark, data_dir, carry=("created_at",))
    return C.count_entities(m.withColumn("week_start", week_start(utc_day("created_at"))),
                            by=("week_start",))


WEEKLY_TOP_ENTITIES_SQL = (MENTIONS_PREFIX + """,
weekly AS (
  SELECT date_trunc('week', (created_at AT TIME ZONE 'UTC')::DATE)::DATE AS week_start,
         entity_type, entity_name, count(*)::BIGINT AS n_mentions
  FROM mentions GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY week_start
           ORDER BY n_mentions DESC, entity_type, entity_name) AS rank FROM weekly)
SELECT week_start, rank::INTEGER AS rank, entity_type, entity_name, n_mentions
FROM ranked WHERE rank <= 10""")


def weekly_top_entities(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most mentioned entities of each ISO week (Monday start, UTC)."""
    ranked = C.top_entities_per_group(weekly_counts(spark, data_dir), "week_start", k)
    return ranked.select("week_start", "rank", "entity_type", "entity_name", "n_mentions")


ENTITY_WEEK_OVER_WEEK_SQL = (MENTIONS_PREFIX + """,
weekly AS (
  SELECT date_trunc('week', (created_at AT TIME ZONE 'UTC')::DATE)::DATE AS week_start,
         entity_type, entity_name, count(*)::BIGINT AS n
  FROM mentions GROUP BY ALL),
keys AS (
  SELECT week_start, entity_type, entity_name FROM weekly
  UNION
  SELECT (week_start + INTERVAL 7 DAY)::DATE, entity_type, entity_name FROM weekly)
SELECT k.week_start, k.entity_type, k.entity_name,
       coalesce(c.n, 0)::BIGINT AS n_mentions, coalesce(p.n, 0)::BIGINT AS prev_mentions,
       (coalesce(c.n, 0) - coalesce(p.n, 0))::BIGINT AS change
FROM keys k
LEFT JOIN weekly c ON c.week_start = k.week_start AND c.entity_type = k.entity_type
                  AND c.entity_name = k.entity_name
LEFT JOIN weekly p ON p.week_start = k.week_start - INTERVAL 7 DAY
                  AND p.entity_type = k.entity_type AND p.entity_name = k.entity_name
WHERE k.week_start <= (SELECT max(week_start) FROM weekly)""")


def entity_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entity's weekly mentions beside the previous week's, and the change.

    Each weekly count is emitted twice, as this week's value and as next week's
    previous value, and one aggregate folds them: no self-join.
    """
    checkpoint_root(spark)
    # Weekly counts (weeks times entities) are read three times below.
    w = weekly_counts(spark, data_dir).checkpoint()
    last_week = w.select(F.max("week_start")).scalar()
    both = (w.select("week_start", "entity_type", "entity_name", F.col("n_mentions").alias("cur"),
                     F.lit(0).cast("bigint").alias("prev"))
            .unionByName(w.select(F.date_add("week_start", 7).alias("week_start"), "entity_type",
                                  "entity_name", F.lit(0).cast("bigint").alias("cur"),
                                  F.col("n_mentions").alias("prev"))))
    return (both.where(F.col("week_start") <= last_week)
            .groupBy("week_start", "entity_type", "entity_name")
            .agg(F.sum("cur").cast("bigint").alias("n_mentions"),
                 F.sum("prev").cast("bigint").alias("prev_mentions"))
            .withColumn("change", F.col("n_mentions") - F.col("prev_mentions")))


DAILY_MENTION_SPIKES_SQL = (MENTIONS_PREFIX + """,
daily AS (
  SELECT (created_at AT TIME ZONE 'UTC')::DATE AS day, entity_type, entity_name, count(*) AS n
  FROM mentions GROUP BY ALL),
span AS (SELECT entity_type, entity_name, min(day) AS d0, max(day) AS d1 FROM daily GROUP BY ALL),
filled AS (
  SELECT s.entity_type, s.entity_name, g.day::DATE AS day, coalesce(d.n, 0) AS n
  FROM span s, LATERAL (SELECT unnest(generate_series(s.d0, s.d1, INTERVAL 1 DAY)) AS day) g
  LEFT JOIN daily d ON d.entity_type = s.entity_type AND d.entity_name = s.entity_name
                   AND d.day = g.day::DATE),
stats AS (
  SELECT *, count(*) OVER w AS n_base, avg(n) OVER w AS baseline_mean,
         stddev_pop(n) OVER w AS baseline_std
  FROM filled
  WINDOW w AS (PARTITION BY entity_type, entity_name ORDER BY day
               ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING))
SELECT day, entity_type, entity_name, n::BIGINT AS n_mentions, baseline_mean, baseline_std
FROM stats
WHERE n_base = 14 AND n >= 10 AND n > baseline_mean + 3 * baseline_std""")


def daily_mention_spikes(spark: SparkSession, data_dir: str, window_days: int = 14,
                         min_mentions: int = 10, n_std: float = 3.0) -> DataFrame:
    """Entity-days whose mentions exceed the mean of the previous ``window_days`` by ``n_std`` sigmas.

    Days without mentions count as 0 from the entity's first mentioned day on;
    each entity's days are generated from its own span, so the windowed rows stay
    bounded by entities times days.
    """
    checkpoint_root(spark)
    # Daily counts (entities times days) feed both the span and the join below.
    daily = daily_counts(mentions(spark, data_dir, carry=("created_at",))).checkpoint()
    span = (daily.groupBy("entity_type", "entity_name")
            .agg(F.min("day").alias("d0"), F.max("day").alias("d1")))
    days = span.select("entity_type", "entity_name",
                       F.explode(F.sequence("d0", "d1")).alias("day"))
    filled = (days.join(daily, ["entity_type", "entity_name", "day"], "left")
              .withColumn("n_mentions", F.coalesce("n_mentions", F.lit(0)).cast("bigint")))
    w = (Window.partitionBy("entity_type", "entity_name").orderBy("day")
         .rowsBetween(-window_days, -1))
    stats = (filled.withColumn("_n", F.count(F.lit(1)).over(w))
             .withColumn("baseline_mean", F.avg("n_mentions").over(w))
             .withColumn("baseline_std", F.stddev_pop("n_mentions").over(w)))
    return (stats.where((F.col("_n") == window_days) & (F.col("n_mentions") >= min_mentions)
                        & (F.col("n_mentions") > F.col("baseline_mean") + n_std * F.col("baseline_std")))
            .select("day", "entity_type", "entity_name", "n_mentions", "baseline_mean", "baseline_std"))


FEED_ENTITY_SHARE_TREND_SQL = (MENTIONS_PREFIX + """,
weekly AS (
  SELECT date_trunc('week', (created_at AT TIME ZONE 'UTC')::DATE)::DATE AS week_start,
         entity_type, entity_name, feed_name, count(*) AS n
  FROM mentions GROUP BY ALL)
SELECT week_start, entity_type, entity_name, feed_name, n::BIGINT AS n_mentions,
       n / sum(n) OVER (PARTITION BY week_start, entity_type, entity_name) AS share
FROM weekly""")


def feed_entity_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed's share of an entity's mentions per ISO week, to see which communities drive a name.

    Per-(week, entity, feed) counts are joined with per-(week, entity) totals;
    both are aggregates, so a feed or entity holding a large share of all
    mentions costs one row per map task before the join.
    """
    m = mentions(spark, data_dir, carry=("feed_name", "created_at"))
    by_feed = C.count_entities(m.withColumn("week_start", week_start(utc_day("created_at"))),
                               by=("week_start", "feed_name"))
    totals = (by_feed.groupBy("week_start", "entity_type", "entity_name")
              .agg(F.sum("n_mentions").alias("_total")))
    return (by_feed.join(totals, ["week_start", "entity_type", "entity_name"])
            .select("week_start", "entity_type", "entity_name", "feed_name", "n_mentions",
                    (F.col("n_mentions") / F.col("_total")).cast("double").alias("share")))


def first_reported(mentions: DataFrame, edits: DataFrame) -> DataFrame:
    """Mentions of landed versions with ``final`` and ``first``: whether they count today, and whether they did at the end of their week.

    ``mentions`` has ``post_id``, ``revision``, ``created_at`` and ``ingested_at``, and ``edits`` has ``post_id``,
    ``revision`` and ``ingested_at`` of every edited row.  A version counts until a higher revision lands.
    """
    key = [c for c in mentions.columns if c not in ("created_at", "ingested_at")]
    once = (mentions.withColumn("week_start", week_start(utc_day("created_at"))).groupBy(*key, "week_start")
            .agg(F.min(F.unix_micros("ingested_at")).alias("landed")))
    landings = (edits.groupBy("post_id", "revision").agg(F.min(F.unix_micros("ingested_at")).alias("landed"))
                .groupBy("post_id").agg(F.collect_list(F.struct("revision", "landed")).alias("edits")))
    week_end = (F.unix_date("week_start").cast("bigint") + 7) * SECONDS_PER_DAY * 1_000_000
    newer = F.filter(F.coalesce("edits", F.array().cast(landings.schema["edits"].dataType)), lambda e: e["revision"] > F.col("revision"))
    return (once.join(landings, "post_id", "left").withColumn("newer", newer)
            .withColumn("final", F.size("newer") == 0)
            .withColumn("first", (F.col("landed") < week_end) & ~F.exists("newer", lambda e: e["landed"] < week_end))
            .drop("landed", "edits", "newer"))


def weekly_count_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each week's entity counts as first reported at its end and as they stand now, with the change.

    Rows that landed later add mentions, and later edits replace or remove them.
    """
    posts = inputs.posts(spark, data_dir)
    found = detect_entities(posts, inputs.dictionary(spark, data_dir), carry=("post_id", "revision", "created_at", "ingested_at"))
    counts = (first_reported(found, posts.where("revision > 0").select("post_id", "revision", "ingested_at"))
              .groupBy("week_start", "entity_type", "entity_name")
              .agg(F.count_if("first").alias("n_first"), F.count_if("final").alias("n_final")))
    return counts.where("n_first > 0 OR n_final > 0").withColumn("change", F.col("n_final") - F.col("n_first"))


WEEKLY_COUNT_RESTATEMENTS_SQL = ("WITH " + DICTIONARY_CTE + r""",
versions AS (
  SELECT post_id, revision, any_value(title) AS title, any_value(selftext) AS selftext, min(epoch_us(ingested_at)) AS landed,
         date_trunc('week', (any_value(created_at) AT TIME ZONE 'UTC')::DATE)::DATE AS week_start
  FROM posts GROUP BY ALL),
ends AS (SELECT *, epoch_us((week_start + INTERVAL 7 DAY)::TIMESTAMP) AS week_end FROM versions),
counted AS (
  SELECT v.*, NOT EXISTS (SELECT 1 FROM versions n WHERE n.post_id = v.post_id AND n.revision > v.revision) AS final,
         landed < week_end AND NOT EXISTS (
           SELECT 1 FROM versions n WHERE n.post_id = v.post_id AND n.revision > v.revision AND n.landed < v.week_end) AS first
  FROM ends v WHERE title <> '' AND regexp_matches(selftext, '[^\x00-\x20]')),
tokens AS (
  SELECT DISTINCT post_id, revision, week_start, final, first, unnest(regexp_split_to_array(
    """ + ulower("title || ' ' || selftext") + r""", '[ \t\n\x0B\f\r]+')) AS token FROM counted),
counts AS (
  SELECT week_start, entity_type, entity_name, count(*) FILTER (WHERE first) AS n_first, count(*) FILTER (WHERE final) AS n_final
  FROM tokens JOIN dictionary ON token = """ + ulower("entity_name") + r""" GROUP BY ALL)
SELECT *, n_final - n_first AS change FROM counts WHERE n_first > 0 OR n_final > 0""")

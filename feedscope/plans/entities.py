"""Entity matching and counting over the landed posts table.

Each public function takes a session and the folder holding the landed tables
and returns a DataFrame; nothing is collected.  The ``*_SQL`` constants state
the same results in DuckDB SQL and serve as independent test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.operators import counts as C
from feedscope.operators.dictionary import build_dictionary, distinct_entities, missing_word_lists
from feedscope.operators.matching import post_mentions as mentions_of
from feedscope.operators.posts import kept_feeds, kept_posts as keep_current, post_tokens as tokens_of
from feedscope.plans import inputs
from feedscope.plans.sql_common import (DICTIONARY_CTE, KEPT_POSTS_CTE, MENTIONS_PREFIX,
                                        POST_TOKENS_CTE, ulower)
from feedscope.session import run_folder
from feedscope.sources import tables
from feedscope.sources.sinks import land


def mentions(spark: SparkSession, data_dir: str, carry=("feed_name", "created_at")) -> DataFrame:
    return mentions_of(inputs.posts(spark, data_dir), inputs.dictionary(spark, data_dir), carry)


# --- dictionary -------------------------------------------------------------

DICTIONARY_BUILD_SQL = "WITH " + DICTIONARY_CTE + " SELECT * FROM dictionary"


def write_dictionary(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Build the dictionary and land it with its diagnostics under ``out_dir``.

    Writes ``dictionary`` (one row per kept word-list line) and ``diagnostics``
    (a ``dictionary_file_missing`` warning for each of the five lists with no
    lines).  Returns both tables read back.
    """
    lines = tables.read_dictionary_lines(spark, data_dir)
    missing = (missing_word_lists(lines)
               .select(F.lit("warning").alias("severity"), F.lit("dictionary_file_missing").alias("code"),
                       F.col("file_name").alias("subject"), F.lit(None).cast("bigint").alias("source_id")))
    return land({"dictionary": build_dictionary(lines), "diagnostics": missing}, out_dir)


def dictionary_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed dictionary, landed in a fresh run folder and read back."""
    return write_dictionary(spark, data_dir, run_folder(spark, "dictionary"))["dictionary"]


# --- posts --------------------------------------------------------------------

KEPT_POSTS_SQL = ("WITH " + KEPT_POSTS_CTE
                  + " SELECT post_id, feed_name, title, selftext, created_at FROM kept_posts")


def kept_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current versions of the landed posts that pass the keep rule."""
    return keep_current(inputs.posts(spark, data_dir))


POST_TOKENS_SQL = ("WITH " + KEPT_POSTS_CTE + "," + POST_TOKENS_CTE
                   + " SELECT post_id, token FROM post_tokens")


def post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lower-cased whitespace-separated tokens of every kept post."""
    return tokens_of(kept_posts(spark, data_dir))


POST_MENTIONS_SQL = (MENTIONS_PREFIX + " SELECT post_id, feed_name, created_at, entity_type,"
                     " entity_name, file_name, line_no FROM mentions")


def post_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (kept post, dictionary row) match, with the post's feed and time."""
    return mentions(spark, data_dir).select("post_id", "feed_name", "created_at", "entity_type",
                                            "entity_name", "file_name", "line_no")


# --- counts and rankings -------------------------------------------------------

ENTITY_COUNTS_ALL_SQL = (MENTIONS_PREFIX + " SELECT entity_type, entity_name,"
                         " count(*)::BIGINT AS n_mentions FROM mentions GROUP BY ALL")


def entity_counts_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions per (entity_type, entity_name), every matched entity."""
    return C.count_entities(mentions(spark, data_dir, carry=()))


TOP_ENTITIES_SQL = (MENTIONS_PREFIX + """,
counts AS (SELECT entity_type, entity_name, count(*)::BIGINT AS n_mentions
           FROM mentions GROUP BY ALL)
SELECT (row_number() OVER (ORDER BY n_mentions DESC, entity_type, entity_name))::INTEGER AS rank,
       entity_type, entity_name, n_mentions
FROM counts ORDER BY rank LIMIT 10""")


def top_entities(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` entities with the most mentions, ranked with deterministic ties."""
    C.check_k(k)
    return C.top_entities(entity_counts_all(spark, data_dir), k)


ENTITY_RANKING_FULL_SQL = (MENTIONS_PREFIX + """,
counts AS (SELECT entity_type, entity_name, count(*)::BIGINT AS n_mentions
           FROM mentions GROUP BY ALL)
SELECT row_number() OVER (ORDER BY n_mentions DESC, entity_type, entity_name) AS rank,
       entity_type, entity_name, n_mentions
FROM counts""")


def entity_ranking_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """All matched entities in report order with their rank; any top-k is a prefix."""
    return C.rank_entities(entity_counts_all(spark, data_dir))


TYPE_ORDER_VALUES = ("(1, 'Person'), (2, 'Organization'), (3, 'University'), (4, 'Place'),"
                     " (5, 'Technology'), (6, 'ProgrammingLanguage')")

ENTITY_TYPE_TOTALS_SQL = (MENTIONS_PREFIX + f""",
types(position, entity_type) AS (VALUES {TYPE_ORDER_VALUES}),
by_type AS (SELECT entity_type, count(*) AS n FROM mentions GROUP BY ALL)
SELECT position::INTEGER AS position, t.entity_type, coalesce(n, 0)::BIGINT AS n_mentions
FROM types t LEFT JOIN by_type USING (entity_type)
UNION ALL
SELECT 7, 'total', (SELECT count(*) FROM mentions)::BIGINT
ORDER BY position""")


def entity_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven rows: mentions per type in report order, zeros included, then the total."""
    return C.type_totals(mentions(spark, data_dir, carry=()).select(
        "entity_type", F.lit(1).alias("n_mentions")))


TOP_ENTITIES_DISTINCT_DICTIONARY_SQL = (
    "WITH " + KEPT_POSTS_CTE + "," + DICTIONARY_CTE + "," + POST_TOKENS_CTE + """,
entities AS (SELECT DISTINCT entity_type, entity_name FROM dictionary),
counts AS (SELECT e.entity_type, e.entity_name, count(*)::BIGINT AS n_mentions
           FROM post_tokens t JOIN entities e ON t.token = """ + ulower("e.entity_name") + """ GROUP BY ALL)
SELECT (row_number() OVER (ORDER BY n_mentions DESC, entity_type, entity_name))::INTEGER AS rank,
       entity_type, entity_name, n_mentions
FROM counts ORDER BY rank LIMIT 10""")


def top_entities_distinct_dictionary(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top-k with repeated dictionary rows collapsed: counts are kept posts per name."""
    C.check_k(k)
    dictionary = distinct_entities(inputs.dictionary(spark, data_dir))
    m = mentions_of(inputs.posts(spark, data_dir), dictionary, carry=())
    return C.top_entities(C.count_entities(m), k)


# --- per feed ------------------------------------------------------------------

ENTITY_COUNTS_BY_FEED_SQL = (MENTIONS_PREFIX + " SELECT feed_name, entity_type, entity_name,"
                             " count(*)::BIGINT AS n_mentions FROM mentions GROUP BY ALL")


def entity_counts_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions per (feed_name, entity_type, entity_name)."""
    return C.count_entities(mentions(spark, data_dir, carry=("feed_name",)), by=("feed_name",))


TOP_ENTITIES_PER_FEED_SQL = (MENTIONS_PREFIX + """,
counts AS (SELECT feed_name, entity_type, entity_name, count(*)::BIGINT AS n_mentions
           FROM mentions GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY feed_name
                 ORDER BY n_mentions DESC, entity_type, entity_name) AS rank FROM counts)
SELECT feed_name, rank::INTEGER AS rank, entity_type, entity_name, n_mentions
FROM ranked WHERE rank <= 3""")


def top_entities_per_feed(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most mentioned entities of each feed, rank 1..k within the feed."""
    return C.top_entities_per_group(entity_counts_by_feed(spark, data_dir), "feed_name", k)


TYPE_TOTALS_BY_FEED_SQL = (MENTIONS_PREFIX + f""",
types(position, entity_type) AS (VALUES {TYPE_ORDER_VALUES}, (7, 'total')),
feeds AS (SELECT DISTINCT feed_name FROM kept_posts),
by_type AS (SELECT feed_name, entity_type, count(*) AS n FROM mentions GROUP BY ALL),
by_feed AS (SELECT feed_name, count(*) AS n FROM mentions GROUP BY ALL)
SELECT f.feed_name, t.position::INTEGER AS position, t.entity_type,
       (CASE WHEN t.entity_type = 'total' THEN coalesce(bf.n, 0)
             ELSE coalesce(bt.n, 0) END)::BIGINT AS n_mentions
FROM feeds f CROSS JOIN types t
LEFT JOIN by_type bt ON bt.feed_name = f.feed_name AND bt.entity_type = t.entity_type
LEFT JOIN by_feed bf ON bf.feed_name = f.feed_name""")


def type_totals_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven report rows per feed with a kept post: per-type mentions, then the total."""
    posts = inputs.posts(spark, data_dir)
    m = mentions_of(posts, inputs.dictionary(spark, data_dir), carry=("feed_name",))
    feeds = kept_feeds(posts)
    return C.type_totals_by(m.select("feed_name", "entity_type", F.lit(1).alias("n_mentions")),
                            "feed_name", groups=feeds)

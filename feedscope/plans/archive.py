"""Jobs on stored posts: search by entity name, and erasure of withdrawn posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.operators.erasure import PostArchive
from feedscope.operators.post_index import PostIndex
from feedscope.plans import inputs
from feedscope.plans.sql_common import DICTIONARY_CTE, KEPT_POSTS_CTE, MENTIONS_PREFIX, ulower
from feedscope.session import run_folder
from feedscope.sources import tables


def entity_post_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` posts that best match each dictionary name, to read what lies behind its count."""
    index = PostIndex(spark, run_folder(spark, "post-index"))
    index.build(inputs.posts(spark, data_dir))
    return index.search(inputs.dictionary(spark, data_dir).select(F.lower("entity_name").alias("query")), k)


ENTITY_POST_SEARCH_SQL = ("WITH " + KEPT_POSTS_CTE + "," + DICTIONARY_CTE + r""",
post_words AS (
  SELECT post_id, list_filter(regexp_split_to_array(""" + ulower("title || ' ' || selftext") + r""", '[ \t\n\x0B\f\r]+'), lambda w: w <> '') AS w
  FROM kept_posts),
totals AS (SELECT count(*) AS n_posts, avg(len(w)) AS avg_words FROM post_words),
postings AS (SELECT post_id, n_words, word, count(*) AS f FROM (SELECT post_id, len(w) AS n_words, unnest(w) AS word FROM post_words) GROUP BY ALL),
holders AS (SELECT word, count(*) AS n FROM postings GROUP BY word),
terms AS (
  SELECT DISTINCT query, word FROM (
    SELECT query, unnest(regexp_split_to_array(query, '[ \t\n\x0B\f\r]+')) AS word
    FROM (SELECT DISTINCT """ + ulower("entity_name") + r""" AS query FROM dictionary)) WHERE word <> ''),
scored AS (
  SELECT query, post_id, round(sum(ln(1 + (n_posts - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * n_words / avg_words)), 6) AS score
  FROM terms JOIN postings USING (word) JOIN holders USING (word), totals GROUP BY ALL)
SELECT query, row_number() OVER (PARTITION BY query ORDER BY score DESC, post_id)::INTEGER AS rank, post_id, score
FROM scored QUALIFY rank <= 10""")


def withdrawn_post_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the stored bodies of posts that their authors have deleted; returns what each post lost."""
    archive = PostArchive(spark, run_folder(spark, "post-archive"))
    dictionary = inputs.dictionary(spark, data_dir)
    archive.store(inputs.posts(spark, data_dir), tables.read_entity_labels(spark, data_dir), dictionary)
    return archive.erase_withdrawn(dictionary)


WITHDRAWN_POST_ERASURE_SQL = (MENTIONS_PREFIX + r""",
bodies AS (SELECT post_id, count(DISTINCT revision) AS n_versions FROM posts WHERE selftext IS NOT NULL GROUP BY post_id)
SELECT post_id, n_versions, (SELECT count(*) FROM mentions m WHERE m.post_id = c.post_id) AS n_mentions,
       (SELECT count(*) FROM entity_labels l WHERE l.post_id = c.post_id) AS n_labels
FROM current_posts c JOIN bodies USING (post_id) WHERE selftext IS NULL OR selftext = '[deleted]'""")

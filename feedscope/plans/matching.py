"""Dictionary quality and matching variants beyond single whitespace tokens.

The variants keep the version-resolution pattern of the main matcher: matches
are computed per landed row next to the scan, and only match rows (never post
text) cross the ``post_id`` shuffle that picks each post's current revision.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedscope.functions.text import (combined_text, is_kept, strip_edge_punctuation, words)
from feedscope.operators import counts as C
from feedscope.operators.joins import MAX_BROADCAST_ROWS, bounded_broadcast
from feedscope.operators.matching import MATCH_COLUMNS, dictionary_keys
from feedscope.operators.posts import resolve_current, sorted_words, word_counts
from feedscope.plans import inputs
from feedscope.plans.entities import mentions
from feedscope.plans.sql_common import DICTIONARY_CTE, KEPT_POSTS_CTE, MENTIONS_PREFIX, ulower
from feedscope.session import checkpoint_root

DICTIONARY_QUALITY_SQL = ("WITH " + DICTIONARY_CTE + r""",
e AS (SELECT entity_type, entity_name, count(*) AS n_rows FROM dictionary GROUP BY ALL)
SELECT entity_type, entity_name, n_rows::BIGINT AS n_rows,
       EXISTS (SELECT 1 FROM e o WHERE o.entity_name = e.entity_name
               AND o.entity_type <> e.entity_type) AS multi_type,
       EXISTS (SELECT 1 FROM e o WHERE lower(o.entity_name) = lower(e.entity_name)
               AND o.entity_name <> e.entity_name) AS case_variant,
       regexp_matches(entity_name, '[\x00-\x20]') AS unmatchable
FROM e""")


def dictionary_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct entity: repeated rows, other types, case variants, unmatchable names.

    The dictionary is small and fixed-size; windows over name and lower-cased
    name compare each entity with its neighbours without a self-join.
    """
    e = (inputs.dictionary(spark, data_dir).groupBy("entity_type", "entity_name")
         .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")))
    by_name = Window.partitionBy("entity_name")
    by_lower = Window.partitionBy(F.lower("entity_name"))
    return e.select(
        "entity_type", "entity_name", "n_rows",
        (F.size(F.collect_set("entity_type").over(by_name)) > 1).alias("multi_type"),
        (F.size(F.collect_set("entity_name").over(by_lower)) > 1).alias("case_variant"),
        F.col("entity_name").rlike(r"[\x00-\x20]").alias("unmatchable"))


DICTIONARY_UNUSED_ENTRIES_SQL = (MENTIONS_PREFIX + """
SELECT d.file_name, d.line_no, d.entity_type, d.entity_name FROM dictionary d
WHERE NOT EXISTS (SELECT 1 FROM mentions m WHERE m.file_name = d.file_name AND m.line_no = d.line_no)""")


def dictionary_unused_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary rows that match no kept post."""
    used = mentions(spark, data_dir, carry=()).select("file_name", "line_no").distinct()
    return inputs.dictionary(spark, data_dir).join(used, ["file_name", "line_no"], "left_anti")


# --- matching variants -------------------------------------------------------------


def _row_matches(posts: DataFrame, dictionary: DataFrame, pieces: Column) -> DataFrame:
    """Per landed row (kept rows only): distinct dictionary rows whose key is among ``pieces``."""
    rows = (posts.where(is_kept())
            .select("post_id", "revision", F.explode(F.array_distinct(pieces)).alias("_key")))
    keys = bounded_broadcast(dictionary_keys(dictionary))
    return rows.join(keys, "_key").drop("_key")


def _current_counts(spark: SparkSession, data_dir: str, pieces: Column,
                    dictionary: DataFrame | None = None) -> DataFrame:
    posts = inputs.posts(spark, data_dir)
    d = inputs.dictionary(spark, data_dir) if dictionary is None else dictionary
    found = _row_matches(posts, d, pieces)
    return C.count_entities(resolve_current(posts, found, MATCH_COLUMNS))


def punctuation_tolerant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mention counts where a token also matches with edge punctuation stripped."""
    w = words(combined_text())
    pieces = F.array_remove(F.concat(w, F.transform(w, strip_edge_punctuation)), "")
    return _current_counts(spark, data_dir, pieces)


def _by_rarest_word(dictionary: DataFrame) -> DataFrame:
    """Dictionary rows keyed by the word of their name that the fewest names hold.

    ``_run`` is a name of several words with one space between and around them; it is null for one word.
    """
    names = dictionary.select(*MATCH_COLUMNS, words("entity_name").alias("_name"))
    keys = names.select("*", F.explode(F.array_distinct("_name")).alias("_key"))
    holders = F.count(F.lit(1)).over(Window.partitionBy("_key"))
    run = F.when(F.size("_name") > 1, F.concat(F.lit(" "), F.array_join("_name", " "), F.lit(" ")))
    return (keys.withColumn("_n", holders).groupBy(*MATCH_COLUMNS, run.alias("_run"))
            .agg(F.min(F.struct("_n", "_key")).alias("_rarest")).select(F.col("_rarest._key").alias("_key"), "_run", *MATCH_COLUMNS))


def match_word_runs(posts: DataFrame, dictionary: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Per landed row (kept rows only): dictionary rows whose words follow each other in the post.

    A post's distinct words find the names keyed by them, and only those names are looked for
    in its text.  The text never leaves the scan's tasks: a dictionary of more than ``max_rows``
    rows is broadcast in parts, with one pass over the posts for each.
    """
    keys = _by_rarest_word(dictionary).checkpoint()
    passes = max(1, -(-keys.count() // max_rows))
    rows = (posts.where(is_kept()).select("post_id", "revision", words(combined_text()).alias("_w"))
            .select("post_id", "revision", F.array_distinct("_w").alias("_keys"),
                    F.concat(F.lit(" "), F.array_join("_w", " "), F.lit(" ")).alias("_text"))
            .select("post_id", "revision", "_text", F.explode("_keys").alias("_key")))
    found = [rows.join(F.broadcast(keys.where(F.pmod(F.xxhash64(*MATCH_COLUMNS), F.lit(passes)) == i)), "_key")
             .where(F.col("_run").isNull() | F.contains("_text", "_run")).select("post_id", "revision", *MATCH_COLUMNS)
             for i in range(passes)]
    return reduce(DataFrame.unionByName, found)


def multiword_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mention counts where a name of several words matches consecutive words of a post."""
    checkpoint_root(spark)
    posts = inputs.posts(spark, data_dir)
    found = match_word_runs(posts, inputs.dictionary(spark, data_dir))
    return C.count_entities(resolve_current(posts, found, MATCH_COLUMNS))


def entity_occurrence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every appearance of a name (repeats within a post count) beside the post counts.

    Each kept row's words are counted where they are, and only (word, times) pairs go on
    to the dictionary.
    """
    posts = inputs.posts(spark, data_dir)
    d = inputs.dictionary(spark, data_dir)
    matched = (sorted_words(posts.where(is_kept()), ("post_id", "revision"))
               .select("post_id", "revision", F.inline(word_counts()))
               .join(bounded_broadcast(dictionary_keys(d)), "_key").drop("_key"))
    current = resolve_current(posts, matched, (*MATCH_COLUMNS, "_occ"))
    return (current.groupBy("entity_type", "entity_name")
            .agg(F.sum("_occ").cast("bigint").alias("n_occurrences"),
                 F.count(F.lit(1)).cast("bigint").alias("n_mentions")))


# --- candidates ----------------------------------------------------------------------

def candidate_words(rows: DataFrame, carry=("post_id",)) -> DataFrame:
    """Capitalized words with edge punctuation stripped, one row per row and distinct form.

    ``rows`` must already be kept posts (title and body present).
    """
    w = F.transform(words(combined_text(), lower=False), strip_edge_punctuation)
    return (rows.select(*carry, F.explode(F.array_distinct(w)).alias("word"))
            .where((F.col("word") != "") & F.col("word").rlike(r"\A\p{Lu}"))
            .withColumn("candidate", F.lower("word")))


def candidate_new_entities(spark: SparkSession, data_dir: str, min_posts: int = 5) -> DataFrame:
    """Capitalized words in at least ``min_posts`` kept posts and absent from the dictionary.

    Words are extracted per landed row next to the scan; only those narrow rows
    cross the ``post_id`` shuffle that keeps each post's current revision.
    """
    posts = inputs.posts(spark, data_dir)
    names = bounded_broadcast(inputs.dictionary(spark, data_dir)
                              .select(F.lower("entity_name").alias("candidate")).distinct())
    per_row = (candidate_words(posts.where(is_kept()), carry=("post_id", "revision"))
               .join(names, "candidate", "left_anti"))
    current = resolve_current(posts, per_row, ("candidate", "word"))
    per_post = current.groupBy("candidate", "post_id").agg(F.min("word").alias("example"))
    return (per_post.groupBy("candidate")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_posts"), F.min("example").alias("example"))
            .where(F.col("n_posts") >= min_posts))


# --- the variants stated in DuckDB SQL ----------------------------------------------

# Words of each kept post in order, repeats kept, as the matchers see them.
_WORDS_CTE = ("WITH " + KEPT_POSTS_CTE + "," + DICTIONARY_CTE + r""",
post_words AS (
  SELECT post_id, list_filter(regexp_split_to_array(""" + ulower("title || ' ' || selftext") + r""",
                                                    '[ \t\n\x0B\f\r]+'), lambda w: w <> '') AS w
  FROM kept_posts),
keys AS (SELECT entity_type, entity_name, """ + ulower("entity_name") + r""" AS k FROM dictionary)""")

PUNCTUATION_TOLERANT_COUNTS_SQL = (_WORDS_CTE + r""",
pieces AS (
  SELECT DISTINCT post_id, p FROM (
    SELECT post_id, unnest(list_concat(w, list_transform(w, lambda x:
             regexp_replace(x, '^[.,;:!?()\[\]''"]+|[.,;:!?()\[\]''"]+$', '', 'g')))) AS p
    FROM post_words)
  WHERE p <> '')
SELECT entity_type, entity_name, count(*)::BIGINT AS n_mentions
FROM pieces JOIN keys ON p = k GROUP BY ALL""")

ENTITY_OCCURRENCE_COUNTS_SQL = (_WORDS_CTE + r""",
occ AS (SELECT post_id, x, count(*) AS n FROM (SELECT post_id, unnest(w) AS x FROM post_words) GROUP BY ALL)
SELECT entity_type, entity_name, sum(n)::BIGINT AS n_occurrences, count(*)::BIGINT AS n_mentions
FROM occ JOIN keys ON x = k GROUP BY ALL""")

MULTIWORD_ENTITY_COUNTS_SQL = (_WORDS_CTE + r""",
joined AS (SELECT post_id, ' ' || array_to_string(w, ' ') || ' ' AS s FROM post_words),
names AS (
  SELECT entity_type, entity_name,
         array_to_string(list_filter(regexp_split_to_array(k, '[ \t\n\x0B\f\r]+'), lambda x: x <> ''), ' ')
           AS phrase
  FROM keys)
SELECT entity_type, entity_name, count(*)::BIGINT AS n_mentions
FROM joined JOIN names ON phrase <> '' AND contains(s, ' ' || phrase || ' ')
GROUP BY ALL""")

CANDIDATE_NEW_ENTITIES_SQL = ("WITH " + KEPT_POSTS_CTE + "," + DICTIONARY_CTE + r""",
words AS (
  SELECT DISTINCT post_id, regexp_replace(x, '^[.,;:!?()\[\]''"]+|[.,;:!?()\[\]''"]+$', '', 'g') AS word
  FROM (SELECT post_id, unnest(regexp_split_to_array(title || ' ' || selftext, '[ \t\n\x0B\f\r]+')) AS x
        FROM kept_posts)),
cands AS (
  SELECT post_id, word, """ + ulower("word") + r""" AS candidate FROM words
  WHERE word <> '' AND regexp_matches(word, '^\p{Lu}'))
SELECT candidate, count(DISTINCT post_id)::BIGINT AS n_posts, min(word) AS example
FROM cands
WHERE candidate NOT IN (SELECT """ + ulower("entity_name") + r""" FROM dictionary)
GROUP BY candidate HAVING count(DISTINCT post_id) >= 5""")

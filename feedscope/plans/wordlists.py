"""Where the word lists need work: words they don't cover, and names that posts misspell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.functions.text import combined_text, distinct_tokens, strip_edge_punctuation, words
from feedscope.operators.joins import bounded_broadcast
from feedscope.operators.posts import kept_texts
from feedscope.plans import inputs
from feedscope.plans.sql_common import DICTIONARY_CTE, KEPT_POSTS_CTE, ulower


def dictionary_coverage_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: its capitalized words, how many of them the dictionary types, and their share.

    Punctuation at both ends of a word doesn't count, and a word counts once per post, whatever its case.
    Feeds whose kept posts have no such word are listed too.
    """
    stripped = F.transform(words(combined_text(), lower=False), strip_edge_punctuation)
    capitalized = F.array_distinct(F.transform(F.filter(stripped, lambda w: w.rlike(r"\A\p{Lu}")), F.lower))
    names = inputs.dictionary(spark, data_dir).select(F.lower("entity_name").alias("name")).distinct()
    found = (kept_texts(inputs.posts(spark, data_dir), ("feed_name", "title", "selftext"))
             .select("feed_name", F.explode_outer(capitalized).alias("word"))
             .join(bounded_broadcast(names), F.col("word") == F.col("name"), "left"))
    return (found.groupBy("feed_name").agg(F.count("word").alias("n_words"), F.count("name").alias("n_typed"))
            .withColumn("share", F.when(F.col("n_words") > 0, F.col("n_typed") / F.col("n_words"))))


DICTIONARY_COVERAGE_BY_FEED_SQL = ("WITH " + KEPT_POSTS_CTE + "," + DICTIONARY_CTE + r""",
pieces AS (
  SELECT post_id, regexp_replace(x, '^[.,;:!?()\[\]''"]+|[.,;:!?()\[\]''"]+$', '', 'g') AS word
  FROM (SELECT post_id, unnest(regexp_split_to_array(title || ' ' || selftext, '[ \t\n\x0B\f\r]+')) AS x FROM kept_posts)),
capitalized AS (SELECT DISTINCT post_id, """ + ulower("word") + r""" AS word FROM pieces WHERE regexp_matches(word, '^\p{Lu}')),
counts AS (
  SELECT post_id, count(*) AS n, count(*) FILTER (WHERE word IN (SELECT """ + ulower("entity_name") + r""" FROM dictionary)) AS t
  FROM capitalized GROUP BY post_id)
SELECT feed_name, coalesce(sum(n), 0)::BIGINT AS n_words, coalesce(sum(t), 0)::BIGINT AS n_typed,
       CASE WHEN sum(n) > 0 THEN sum(t) / sum(n) END AS share
FROM kept_posts LEFT JOIN counts USING (post_id) GROUP BY feed_name""")


def _with_deletions(word: str | Column) -> Column:
    """A word and what is left of it when any one character is deleted."""
    w = F.col(word) if isinstance(word, str) else word
    cut = F.transform(F.sequence(F.lit(1), F.length(w)), lambda i: F.concat(F.substring(w, F.lit(1), i - 1), F.substring(w, i + 1, F.length(w))))
    return F.array_distinct(F.concat(F.array(w), F.when(F.length(w) > 0, cut).otherwise(F.array().cast("array<string>"))))


def one_edit_apart(vocabulary: DataFrame, names: DataFrame) -> DataFrame:
    """Pairs of a ``word`` and a ``name`` that one insertion, deletion or replacement turns into each other.

    Two such strings are equal after at most one deletion in each.  So both sides are indexed
    by what deletions leave of them, and only strings that share an entry are compared.
    """
    entries = names.select("name", F.explode(_with_deletions("name")).alias("entry"))
    return (vocabulary.select("word", F.explode(_with_deletions("word")).alias("entry"))
            .join(bounded_broadcast(entries), "entry").where(F.levenshtein("word", "name") == 1)
            .select("word", "name").distinct())


def misspelled_entity_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words one typing error away from a listed name, with the posts that use them and those that use the name.

    Words are lower-cased and lose punctuation at both ends.  A word that is a listed name itself
    misspells nothing.
    """
    entities = (inputs.dictionary(spark, data_dir).select("entity_type", "entity_name").distinct()
                .withColumn("name", F.lower("entity_name")))
    names = entities.select("name").distinct()
    stripped = F.array_distinct(F.transform(distinct_tokens(combined_text()), strip_edge_punctuation))
    counts = (kept_texts(inputs.posts(spark, data_dir)).select(F.explode(stripped).alias("word")).where("word != ''")
              .groupBy("word").agg(F.count(F.lit(1)).alias("n_posts")).checkpoint())
    unlisted = counts.join(bounded_broadcast(names), F.col("word") == F.col("name"), "left_anti")
    pairs = one_edit_apart(unlisted, names).join(counts, "word")
    used = counts.select(F.col("word").alias("name"), F.col("n_posts").alias("n_name_posts"))
    return (entities.join(pairs, "name").join(used, "name", "left")
            .select("entity_type", "entity_name", "word", "n_posts", F.coalesce("n_name_posts", F.lit(0)).alias("n_name_posts")))

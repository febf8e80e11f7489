"""What is said around each entity: the words most typical of the text near its name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedscope.functions.text import combined_text, words
from feedscope.operators.joins import bounded_broadcast
from feedscope.operators.posts import kept_texts
from feedscope.plans import inputs
from feedscope.plans.sql_common import DICTIONARY_CTE, KEPT_POSTS_CTE, ulower

# Words on either side of a name that count as near it.
REACH = 5
# The score that a chance difference stays below in 19 of 20 cases.
LEAST_SCORE = 3.84


def words_near_names(texts: DataFrame, names: DataFrame) -> DataFrame:
    """One row for each position near an occurrence of a name: ``name``, ``word``.

    ``texts`` has an array ``w`` of words; ``names`` has lower-cased ``name``.  A position near
    several occurrences counts once, for the first of them; the ten words before an occurrence
    show which positions are its own, so nothing has to be brought together by post.  The
    occurrences themselves are left out.
    """
    around = F.transform(F.sequence(F.lit(1), F.size("w")), lambda i: F.struct(
        F.element_at("w", i).alias("name"), F.least(i - 1, F.lit(2 * REACH)).alias("before"),
        F.slice("w", F.greatest(i - 2 * REACH, F.lit(1)), F.least(i - 1, F.lit(2 * REACH)) + 1 + REACH).alias("part")))
    found = (texts.where(F.size("w") > 0).select(F.inline(around))
             .join(bounded_broadcast(names.select("name").distinct()), "name"))

    def own(word: Column, at: Column) -> Column:
        # ``at`` counts from 0; the occurrence is at ``before``.  Earlier ones that reach this position:
        start = F.greatest(at - REACH, F.lit(0))
        earlier = F.slice("part", start + 1, F.greatest(F.col("before") - start, F.lit(0)))
        return (at >= F.col("before") - REACH) & (word != F.col("name")) & ~F.array_contains(earlier, F.col("name"))

    return found.select("name", F.explode(F.filter("part", own)).alias("word"))


def entity_context_words(spark: SparkSession, data_dir: str, k: int = 10, least: int = 3) -> DataFrame:
    """The ``k`` words most typical of the text around each entity, by log-likelihood ratio.

    Near means at most five words from the name, in the same kept post.  A word must stand near the name ``least`` times,
    more often than expected, and score at least 3.84.
    """
    texts = kept_texts(inputs.posts(spark, data_dir)).select(words(combined_text()).alias("w"))
    entities = (inputs.dictionary(spark, data_dir).select("entity_type", "entity_name").distinct()
                .withColumn("name", F.lower("entity_name")))
    near = words_near_names(texts, entities).groupBy("name", "word").agg(F.count(F.lit(1)).alias("n_near")).checkpoint()
    all_near = near.groupBy("name").agg(F.sum("n_near").alias("near"))
    everywhere = texts.select(F.explode("w").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n_word")).checkpoint()
    total = F.lit(everywhere.agg(F.sum("n_word")).first()[0] or 0).cast("double")

    def part(observed: Column, row: Column, column: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed * total / (row * column))).otherwise(0.0)

    n, row, column = (F.col(c).cast("double") for c in ("n_near", "near", "n_word"))
    score = 2 * (part(n, row, column) + part(row - n, row, total - column) + part(column - n, total - row, column)
                 + part(total - row - column + n, total - row, total - column))
    typical = (near.where(F.col("n_near") >= least).join(all_near, "name").join(everywhere, "word")
               .where(n * total > row * column).withColumn("score", score).where(F.col("score") >= LEAST_SCORE))
    best = Window.partitionBy("name").orderBy(F.desc("score"), "word")
    top = typical.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k)
    return entities.join(top, "name").select("entity_type", "entity_name", "rank", "word", "n_near", "score")


ENTITY_CONTEXT_WORDS_SQL = ("WITH " + KEPT_POSTS_CTE + "," + DICTIONARY_CTE + r""",
posts_words AS (
  SELECT post_id, list_filter(regexp_split_to_array(""" + ulower("title || ' ' || selftext") + r""",
                                                    '[ \t\n\x0B\f\r]+'), lambda w: w <> '') AS w FROM kept_posts),
p AS (SELECT post_id, unnest(w) AS word, unnest(range(len(w))) AS i FROM posts_words),
entities AS (SELECT DISTINCT entity_type, entity_name, """ + ulower("entity_name") + r""" AS name FROM dictionary),
occ AS (SELECT post_id, i, word AS name FROM p WHERE word IN (SELECT name FROM entities)),
near_positions AS (
  SELECT DISTINCT o.name, p.post_id, p.i, p.word FROM occ o
  JOIN p ON p.post_id = o.post_id AND p.i BETWEEN o.i - 5 AND o.i + 5 AND p.word <> o.name),
near AS (SELECT name, word, count(*) AS n FROM near_positions GROUP BY ALL),
all_near AS (SELECT name, sum(n) AS r FROM near GROUP BY ALL),
everywhere AS (SELECT word, count(*) AS c FROM p GROUP BY ALL),
cells AS (
  SELECT name, word, n::DOUBLE AS a, (r - n)::DOUBLE AS b, (c - n)::DOUBLE AS c, (t - r - c + n)::DOUBLE AS d, t::DOUBLE AS t
  FROM near JOIN all_near USING (name) JOIN everywhere USING (word), (SELECT count(*) AS t FROM p)),
scored AS (
  SELECT name, word, a, 2 * (a * ln(a * t / ((a + b) * (a + c)))
           + CASE WHEN b > 0 THEN b * ln(b * t / ((a + b) * (b + d))) ELSE 0 END
           + CASE WHEN c > 0 THEN c * ln(c * t / ((c + d) * (a + c))) ELSE 0 END
           + CASE WHEN d > 0 THEN d * ln(d * t / ((c + d) * (b + d))) ELSE 0 END) AS score
  FROM cells WHERE a >= 3 AND a * t > (a + b) * (a + c))
SELECT entity_type, entity_name, (row_number() OVER (PARTITION BY entity_type, entity_name ORDER BY score DESC, word))::INTEGER AS rank,
       word, a::BIGINT AS n_near, score
FROM scored JOIN entities USING (name) WHERE score >= 3.84
QUALIFY rank <= 10""")

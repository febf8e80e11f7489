"""Hand labels: agreement between annotators and the quality of dictionary matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.operators.joins import bounded_broadcast
from feedscope.plans import inputs
from feedscope.plans.sql_common import DICTIONARY_CTE, ulower
from feedscope.sources import tables

# The types a word list can predict, in report order.
MATCHED_TYPES = ("Person", "Organization", "University", "Place", "ProgrammingLanguage")


def final_labels(labels: DataFrame) -> DataFrame:
    """One gold label per labelled word (post_id, word_pos).

    The label of the latest ``labeled_at`` wins; equal times go to the
    binary-smallest label.  Also returns the label counts used for agreement.
    """
    latest_first = F.struct((-F.unix_micros("labeled_at")).alias("t"), F.col("label").alias("l"))
    return (labels.groupBy("post_id", "word_pos")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_labels"),
                 F.countDistinct("label").cast("bigint").alias("n_distinct"),
                 F.min_by("label", latest_first).alias("final_label"),
                 F.min_by("word", latest_first).alias("word")))


LABEL_AGREEMENT_SQL = """
SELECT post_id, word_pos, count(*)::BIGINT AS n_labels, count(DISTINCT label)::BIGINT AS n_distinct,
       count(DISTINCT label) = 1 AS agree,
       arg_min(label, (-epoch_us(labeled_at), label)) AS final_label
FROM entity_labels GROUP BY ALL HAVING count(*) >= 2"""


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words labelled at least twice: label counts, agreement and the standing label."""
    f = final_labels(tables.read_entity_labels(spark, data_dir))
    return (f.where(F.col("n_labels") >= 2)
            .select("post_id", "word_pos", "n_labels", "n_distinct",
                    (F.col("n_distinct") == 1).alias("agree"), "final_label"))


def match_quality(gold: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per type: tp, fp, fn, precision and recall of exact lower-cased dictionary lookup."""
    keys = bounded_broadcast(dictionary.select(F.lower("entity_name").alias("_key"), "entity_type")
                             .distinct()
                             .groupBy("_key").agg(F.collect_set("entity_type").alias("predicted")))
    judged = (gold.withColumn("_key", F.lower("word"))
              .join(keys, "_key", "left")
              .withColumn("predicted", F.coalesce("predicted", F.array().cast("array<string>"))))
    per_type = judged.select("final_label", "predicted",
                             F.explode(F.array(*[F.lit(t) for t in MATCHED_TYPES])).alias("entity_type"))
    pred = F.array_contains("predicted", F.col("entity_type"))
    is_gold = F.col("final_label") == F.col("entity_type")
    sums = (per_type.groupBy("entity_type")
            .agg(F.count_if(pred & is_gold).cast("bigint").alias("tp"),
                 F.count_if(pred & ~is_gold).cast("bigint").alias("fp"),
                 F.count_if(~pred & is_gold).cast("bigint").alias("fn")))
    return sums.select("entity_type", "tp", "fp", "fn",
                       (F.col("tp") / F.nullif(F.col("tp") + F.col("fp"), F.lit(0))).alias("precision"),
                       (F.col("tp") / F.nullif(F.col("tp") + F.col("fn"), F.lit(0))).alias("recall"))


DICTIONARY_MATCH_QUALITY_SQL = ("WITH " + DICTIONARY_CTE + f""",
gold AS (
  SELECT post_id, word_pos, arg_min(word, (-epoch_us(labeled_at), label)) AS word,
         arg_min(label, (-epoch_us(labeled_at), label)) AS gold
  FROM entity_labels GROUP BY ALL),
keys AS (SELECT DISTINCT {ulower('entity_name')} AS k, entity_type FROM dictionary),
types(entity_type) AS (VALUES ('Person'), ('Organization'), ('University'), ('Place'),
                              ('ProgrammingLanguage')),
judged AS (
  SELECT g.post_id, g.word_pos, g.gold, t.entity_type,
         EXISTS (SELECT 1 FROM keys WHERE keys.k = {ulower('g.word')}
                 AND keys.entity_type = t.entity_type) AS pred
  FROM gold g CROSS JOIN types t)
SELECT entity_type,
       count(*) FILTER (WHERE pred AND gold = entity_type)::BIGINT AS tp,
       count(*) FILTER (WHERE pred AND gold <> entity_type)::BIGINT AS fp,
       count(*) FILTER (WHERE NOT pred AND gold = entity_type)::BIGINT AS fn,
       tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall
FROM judged GROUP BY entity_type""")


def dictionary_match_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of plain dictionary matching per type, against hand labels."""
    gold = final_labels(tables.read_entity_labels(spark, data_dir))
    return match_quality(gold, inputs.dictionary(spark, data_dir))



"""Learned tagging and typing from hand labels, feed clustering, mention forecasts.

The tagger is a count-based model trained with Spark aggregates: for each
normalized word form (lower-cased, edge punctuation stripped) of the training
posts, the label annotators gave it most often; forms never labelled fall back
to the dictionary type, then to ``O``.  Training and scoring are joins and
group-bys, so they scale with the label and post tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedscope.functions.text import combined_text, strip_edge_punctuation, words
from feedscope.functions.time import utc_day
from feedscope.operators import counts as C
from feedscope.operators.joins import bounded_broadcast
from feedscope.operators.posts import kept_posts
from feedscope.plans import inputs
from feedscope.plans.entities import mentions
from feedscope.plans.labels import final_labels
from feedscope.plans.matching import candidate_new_entities
from feedscope.plans.sql_common import MENTIONS_PREFIX
from feedscope.session import checkpoint_root
from feedscope.sources import tables

LABELS = ("Person", "Organization", "University", "Place", "ProgrammingLanguage", "Technology", "O")
TRAIN_PERCENT = 80


def word_form(word: str | Column = "word") -> Column:
    """Normalized form of a word: edge punctuation stripped, lower-cased."""
    return F.lower(strip_edge_punctuation(word))


def is_training_post(post_id: str | Column = "post_id") -> Column:
    """Stable split: a post trains when its id hashes into the first 80 of 100 buckets."""
    c = F.col(post_id) if isinstance(post_id, str) else post_id
    return F.pmod(F.xxhash64(c), F.lit(100)) < TRAIN_PERCENT


def gold_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled words with their standing label and the train/hold-out flag."""
    g = final_labels(tables.read_entity_labels(spark, data_dir))
    return g.select("post_id", "word_pos", "word", F.col("final_label").alias("gold"),
                    is_training_post().alias("train"))


def train_form_labels(gold: DataFrame) -> DataFrame:
    """Per form seen in training: its most frequent label and that label's share."""
    counts = (gold.where("train").withColumn("form", word_form())
              .groupBy("form", "gold").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("form").orderBy(F.desc("n"), F.asc("gold"))
    return (counts.withColumn("_r", F.row_number().over(w))
            .withColumn("_t", F.sum("n").over(Window.partitionBy("form")))
            .where("_r = 1")
            .select("form", F.col("gold").alias("learned"), (F.col("n") / F.col("_t")).alias("confidence")))


def dictionary_form_types(dictionary: DataFrame, gold: DataFrame) -> DataFrame:
    """Per dictionary form, one type: among its types, the one labelled most in training."""
    prior = gold.where("train").groupBy(F.col("gold").alias("entity_type")).agg(F.count(F.lit(1)).alias("p"))
    forms = (dictionary.select(F.lower("entity_name").alias("form"), "entity_type").distinct()
             .join(F.broadcast(prior), "entity_type", "left")
             .withColumn("p", F.coalesce("p", F.lit(0))))
    w = Window.partitionBy("form").orderBy(F.desc("p"), F.asc("entity_type"))
    return (forms.withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .select("form", F.col("entity_type").alias("dict_type")))


def tag_words(word_rows: DataFrame, learned: DataFrame, dict_types: DataFrame) -> DataFrame:
    """Label each word: learned label of its form, else dictionary type, else ``O``."""
    # The learned table has one row per labelled form; when it is small enough it
    # is broadcast, so the words of all posts are not shuffled to meet it.
    tagged = (word_rows.withColumn("form", word_form())
              .join(bounded_broadcast(learned), "form", "left")
              .join(bounded_broadcast(dict_types), "form", "left"))
    return tagged.withColumn("label", F.coalesce("learned", "dict_type", F.lit("O")))


def post_words(kept: DataFrame) -> DataFrame:
    """Every word of each kept post with its 0-based position (title, one space, body)."""
    return kept.select("post_id", F.posexplode(words(combined_text(), lower=False)).alias("word_pos", "word")) \
        .withColumn("word_pos", F.col("word_pos").cast("int"))


def learned_entity_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity type or ``O`` for every word of every kept post, learned from hand labels."""
    gold = gold_words(spark, data_dir)
    learned = train_form_labels(gold).select("form", "learned")
    dict_types = dictionary_form_types(inputs.dictionary(spark, data_dir), gold)
    words_df = post_words(kept_posts(inputs.posts(spark, data_dir)))
    return tag_words(words_df, learned, dict_types).select("post_id", "word_pos", "word", "label")


def plain_dictionary_tags(word_rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Baseline tagger: the type of a dictionary row whose lower-cased name equals the
    lower-cased word as written (punctuation kept); the smallest type when several."""
    types = (dictionary.groupBy(F.lower("entity_name").alias("_k"))
             .agg(F.min("entity_type").alias("dict_type")))
    return (word_rows.withColumn("_k", F.lower("word"))
            .join(bounded_broadcast(types), "_k", "left")
            .withColumn("label", F.coalesce("dict_type", F.lit("O"))).drop("_k", "dict_type"))


def holdout_f1(predicted: DataFrame, gold: DataFrame) -> DataFrame:
    """Micro-averaged precision, recall and F1 over non-O labels on hold-out words."""
    j = (gold.where(~F.col("train")).select("post_id", "word_pos", "gold")
         .join(predicted.select("post_id", "word_pos", "label"), ["post_id", "word_pos"], "left")
         .withColumn("label", F.coalesce("label", F.lit("O"))))
    s = j.agg(F.count_if((F.col("label") != "O") & (F.col("label") == F.col("gold"))).alias("tp"),
              F.count_if((F.col("label") != "O") & (F.col("label") != F.col("gold"))).alias("fp"),
              F.count_if((F.col("gold") != "O") & (F.col("label") != F.col("gold"))).alias("fn"))
    return s.withColumn("f1", 2 * F.col("tp") / F.nullif(2 * F.col("tp") + F.col("fp") + F.col("fn"), F.lit(0)))


def unlisted_name_typing(spark: SparkSession, data_dir: str) -> DataFrame:
    """A type and confidence for each frequent capitalized word missing from the dictionary.

    The type is the label annotators gave the word's form most often in training
    posts, with its share as confidence.  A form never labelled gets the most
    common label of labelled words missing from the dictionary, with that
    label's share among them as (low) confidence.
    """
    gold = gold_words(spark, data_dir)
    learned = train_form_labels(gold)
    names = inputs.dictionary(spark, data_dir).select(F.lower("entity_name").alias("form")).distinct()
    unlisted = (gold.where("train").withColumn("form", word_form())
                .join(bounded_broadcast(names), "form", "left_anti"))
    by_label = unlisted.groupBy("gold").agg(F.count(F.lit(1)).alias("n"))
    top = by_label.orderBy(F.desc("n"), "gold").limit(1)
    prior_type = top.select("gold").scalar()
    prior_share = top.select("n").scalar() / by_label.select(F.sum("n")).scalar()
    cands = candidate_new_entities(spark, data_dir).select("candidate")
    return (cands.join(learned, cands["candidate"] == learned["form"], "left")
            .select("candidate",
                    F.coalesce("learned", prior_type, F.lit("O")).alias("predicted_type"),
                    F.coalesce("confidence", prior_share, F.lit(0.0)).cast("double").alias("confidence")))


# --- feeds and forecasts --------------------------------------------------------------


def feed_topic_clusters(spark: SparkSession, data_dir: str, k: int = 8, seed: int = 7) -> DataFrame:
    """Cluster feeds by their mix of mentioned entities (k-means on normalized count vectors).

    Each feed's vector has one dimension per matched entity (bounded by the
    dictionary) and holds the entities that the feed mentions; Spark ML's k-means
    trains on the distributed sparse vectors.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import Normalizer
    from pyspark.ml.linalg import Vectors, VectorUDT

    counts = C.count_entities(mentions(spark, data_dir, carry=("feed_name",)), by=("feed_name",))
    entity_index = (counts.select("entity_type", "entity_name").distinct()
                    .withColumn("idx", F.dense_rank().over(Window.orderBy("entity_type", "entity_name")) - 1))
    dim = entity_index.count()
    if dim == 0:
        return spark.createDataFrame([], "feed_name string, cluster int, n_mentions bigint, top_entity string")
    indexed = counts.join(bounded_broadcast(entity_index), ["entity_type", "entity_name"])
    per_feed = (indexed.groupBy("feed_name")
                .agg(F.sort_array(F.collect_list(F.struct("idx", F.col("n_mentions").cast("double")))).alias("entries"),
                     F.sum("n_mentions").cast("bigint").alias("n_mentions"),
                     F.max_by(F.concat_ws("/", "entity_type", "entity_name"),
                              F.struct("n_mentions", F.col("entity_name"))).alias("top_entity")))
    # One call per feed: Spark has no function that makes a sparse vector.
    sparse = F.udf(lambda entries: Vectors.sparse(dim, [tuple(e) for e in entries]), VectorUDT())
    vectors = per_feed.select("feed_name", "n_mentions", "top_entity", sparse("entries").alias("raw"))
    checkpoint_root(spark)
    # Fitting makes several passes and the result is scored once more: materialize
    # the feature rows once instead of recomputing the mention pipeline each time.
    feats = Normalizer(inputCol="raw", outputCol="features", p=2.0).transform(vectors).checkpoint()
    n_feeds = feats.count()
    model = KMeans(k=max(1, min(k, n_feeds)), seed=seed, featuresCol="features",
                   predictionCol="cluster").fit(feats)
    return (model.transform(feats)
            .select("feed_name", F.col("cluster").cast("int"), "n_mentions", "top_entity"))


def entity_mention_forecast(spark: SparkSession, data_dir: str, top_n: int = 10, horizon: int = 7,
                            history_days: int = 28) -> DataFrame:
    """Daily mention forecasts for the ``top_n`` entities over the next ``horizon`` days.

    Per entity, a least-squares line through its last ``history_days`` daily
    counts (missing days are 0), fitted with aggregates, is extended past the
    last day of data; forecasts are clipped at 0 and carry a band of two
    residual standard deviations.
    """
    checkpoint_root(spark)
    # Daily counts per entity are small (entities times days) and feed four steps
    # below; materialize them once so the mention pipeline runs a single time.
    m = mentions(spark, data_dir, carry=("created_at",)).withColumn("day", utc_day("created_at"))
    daily_all = C.count_entities(m, by=("day",)).withColumnRenamed("n_mentions", "n").checkpoint()
    totals = daily_all.groupBy("entity_type", "entity_name").agg(F.sum("n").cast("bigint").alias("n_mentions"))
    top = C.top_entities(totals, top_n).select("entity_type", "entity_name")
    last = daily_all.select(F.max("day")).first()[0]
    if last is None:
        return spark.createDataFrame([], "day date, entity_type string, entity_name string, forecast double, "
                                         "low double, high double")
    last_day = F.lit(last)
    daily = daily_all.join(F.broadcast(top), ["entity_type", "entity_name"])
    days = F.sequence(F.date_sub(last_day, history_days - 1), last_day)
    grid = top.select("entity_type", "entity_name", F.explode(days).alias("day"))
    series = (grid.join(daily, ["entity_type", "entity_name", "day"], "left")
              .select("entity_type", "entity_name",
                      F.datediff("day", last_day).cast("double").alias("x"),
                      F.coalesce("n", F.lit(0)).cast("double").alias("y")))
    fit = (series.groupBy("entity_type", "entity_name")
           .agg(F.count(F.lit(1)).alias("k"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
                F.covar_pop("x", "y").alias("cxy"), F.var_pop("x").alias("vx")))
    fit = fit.withColumn("slope", F.coalesce(F.col("cxy") / F.nullif("vx", F.lit(0.0)), F.lit(0.0))) \
             .withColumn("intercept", F.col("my") - F.col("slope") * F.col("mx"))
    resid = (series.join(fit, ["entity_type", "entity_name"])
             .groupBy("entity_type", "entity_name")
             .agg(F.sqrt(F.avg(F.pow(F.col("y") - F.col("intercept") - F.col("slope") * F.col("x"), 2)))
                  .alias("sd")))
    ahead = fit.join(resid, ["entity_type", "entity_name"]).select(
        "entity_type", "entity_name", "slope", "intercept", "sd",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    point = F.greatest(F.col("intercept") + F.col("slope") * F.col("h"), F.lit(0.0))
    return ahead.select(F.date_add(last_day, F.col("h")).alias("day"), "entity_type", "entity_name",
                        point.alias("forecast"),
                        F.greatest(point - 2 * F.col("sd"), F.lit(0.0)).alias("low"),
                        (point + 2 * F.col("sd")).alias("high"))


# The same forecast in DuckDB SQL: least squares over the last 28 days of the ten
# entities with the most mentions, extended seven days past the last day of data.
ENTITY_MENTION_FORECAST_SQL = (MENTIONS_PREFIX + """,
daily AS (SELECT (created_at AT TIME ZONE 'UTC')::DATE AS day, entity_type, entity_name, count(*) AS n
          FROM mentions GROUP BY ALL),
top AS (SELECT entity_type, entity_name FROM (SELECT entity_type, entity_name, sum(n) AS t FROM daily GROUP BY ALL)
        ORDER BY t DESC, entity_type, entity_name LIMIT 10),
last AS (SELECT max(day) AS d FROM daily),
grid AS (SELECT entity_type, entity_name, x::DOUBLE AS x, ((SELECT d FROM last) + x::INTEGER) AS day
         FROM top, range(-27, 1) r(x)),
series AS (SELECT g.entity_type, g.entity_name, g.x, coalesce(d.n, 0)::DOUBLE AS y
           FROM grid g LEFT JOIN daily d USING (entity_type, entity_name, day)),
fit AS (SELECT entity_type, entity_name, covar_pop(x, y) / var_pop(x) AS slope,
               avg(y) - covar_pop(x, y) / var_pop(x) * avg(x) AS icpt FROM series GROUP BY ALL),
sd AS (SELECT s.entity_type, s.entity_name, sqrt(avg(power(y - icpt - slope * x, 2))) AS sd
       FROM series s JOIN fit USING (entity_type, entity_name) GROUP BY ALL),
ahead AS (SELECT f.entity_type, f.entity_name, h, greatest(icpt + slope * h, 0) AS point, sd
          FROM fit f JOIN sd USING (entity_type, entity_name), range(1, 8) r(h))
SELECT ((SELECT d FROM last) + h::INTEGER) AS day, entity_type, entity_name, point AS forecast,
       greatest(point - 2 * sd, 0) AS low, point + 2 * sd AS high
FROM ahead""")

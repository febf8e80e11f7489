"""Learned tagger and typing on held-out labels; clusters and forecasts by their invariants."""

import pytest
from pyspark.sql import functions as F

from feedscope.plans import learning as Lr
from feedscope.plans.matching import candidate_new_entities
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_tagger_beats_plain_dictionary(spark, data_root, sf):
    d = f"{data_root}/{sf}"
    gold = Lr.gold_words(spark, d)
    tagged = Lr.learned_entity_tagger(spark, d)
    f1 = Lr.holdout_f1(tagged, gold).first().f1
    words = Lr.post_words(Lr.kept_posts(Lr.inputs.posts(spark, d)))
    plain = Lr.holdout_f1(Lr.plain_dictionary_tags(words, Lr.inputs.dictionary(spark, d)), gold).first().f1
    assert f1 >= 0.85
    assert f1 > plain
    assert tagged.count() == words.count()
    assert tagged.select("post_id", "word_pos").distinct().count() == words.count()
    assert {r.label for r in tagged.select("label").distinct().collect()} <= set(Lr.LABELS)


def test_unlisted_name_typing(spark, data_root):
    d = f"{data_root}/sf0.1"
    typed = Lr.unlisted_name_typing(spark, d)
    cands = candidate_new_entities(spark, d).select("candidate")
    assert typed.count() == cands.count()
    assert typed.where(~F.col("predicted_type").isin(*Lr.LABELS)
                       | (F.col("confidence") < 0) | (F.col("confidence") > 1)).count() == 0
    gold = Lr.gold_words(spark, d).where(~F.col("train")).withColumn("form", Lr.word_form())
    major = (gold.groupBy("form", "gold").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("form").agg(F.sum("n").alias("t"), F.max_by("gold", F.struct("n", F.col("gold"))).alias("m"))
             .where("t >= 3"))
    judged = typed.join(major, typed.candidate == major.form).collect()
    if judged:
        assert sum(r.predicted_type == r.m for r in judged) >= 0.8 * len(judged)


def test_clusters_and_forecast(spark, sf001):
    clusters = Lr.feed_topic_clusters(spark, sf001).collect()
    feeds = [r.feed_name for r in clusters]
    assert len(feeds) == len(set(feeds)) and all(0 <= r.cluster < 8 for r in clusters)
    fc = Lr.entity_mention_forecast(spark, sf001).collect()
    assert len(fc) == 70
    assert all(r.forecast >= 0 and r.low <= r.forecast <= r.high for r in fc)
    assert len({(r.entity_type, r.entity_name) for r in fc}) == 10


def test_forecast_matches_least_squares(spark, sf001):
    import datetime as dt
    from feedscope.plans.entities import entity_counts_all, mentions
    from feedscope.operators import counts as C
    top = [(r.entity_type, r.entity_name) for r in C.top_entities(entity_counts_all(spark, sf001), 10).collect()]
    m = mentions(spark, sf001, carry=("created_at",)).select(
        "entity_type", "entity_name", F.to_date(F.to_utc_timestamp("created_at", "UTC")).alias("d"))
    per_day = {}
    last = None
    for r in m.collect():
        per_day[(r.entity_type, r.entity_name, r.d)] = per_day.get((r.entity_type, r.entity_name, r.d), 0) + 1
        last = r.d if last is None or r.d > last else last
    got = {(r.entity_type, r.entity_name, r.day): r for r in Lr.entity_mention_forecast(spark, sf001).collect()}
    for t, n in top:
        xs = list(range(-27, 1))
        ys = [per_day.get((t, n, last + dt.timedelta(days=x)), 0) for x in xs]
        mx, my = sum(xs) / 28, sum(ys) / 28
        slope = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / sum((x - mx) ** 2 for x in xs)
        icpt = my - slope * mx
        sd = (sum((y - icpt - slope * x) ** 2 for x, y in zip(xs, ys)) / 28) ** 0.5
        for h in range(1, 8):
            r = got[(t, n, last + dt.timedelta(days=h))]
            point = max(icpt + slope * h, 0.0)
            assert abs(r.forecast - point) < 1e-9
            assert abs(r.low - max(point - 2 * sd, 0.0)) < 1e-9 and abs(r.high - (point + 2 * sd)) < 1e-9


def test_forecast_matches_sql(spark, sf001):
    assert_matches_sql(Lr.entity_mention_forecast(spark, sf001), sf001, Lr.ENTITY_MENTION_FORECAST_SQL)

"""Queries on inputs that leave nothing to count: no word lists, or every post filtered."""

import os

import pytest
from pyspark.sql import functions as F

from feedscope.plans import activity as A
from feedscope.plans import entities as E
from feedscope.plans import graphs as G
from feedscope.plans import learning as Lr
from feedscope.plans import trends as T

TABLES = ("manifests", "feed_fetches", "posts", "dictionary_lines", "entity_labels")


def _copy(spark, src, dest, changes):
    for t in TABLES:
        df = spark.read.parquet(f"{src}/{t}.parquet")
        if t in changes:
            df = changes[t](df)
        df.write.parquet(os.path.join(dest, f"{t}.parquet"))
    return dest


@pytest.fixture(scope="module")
def no_word_lists(spark, sf0001, tmp_path_factory):
    return _copy(spark, sf0001, str(tmp_path_factory.mktemp("no-lists")),
                 {"dictionary_lines": lambda df: df.where(F.lit(False))})


@pytest.fixture(scope="module")
def all_filtered(spark, sf0001, tmp_path_factory):
    return _copy(spark, sf0001, str(tmp_path_factory.mktemp("all-filtered")),
                 {"posts": lambda df: df.withColumn("title", F.lit(""))})


@pytest.mark.parametrize("which", ["no_word_lists", "all_filtered"])
def test_nothing_to_count(spark, request, which):
    d = request.getfixturevalue(which)
    assert E.top_entities(spark, d).count() == 0
    assert [r.n_mentions for r in E.entity_type_totals(spark, d).orderBy("position").collect()] == [0] * 7
    assert E.entity_ranking_full(spark, d).count() == 0
    assert G.cooccurrence_components(spark, d).count() == 0
    assert G.entity_pagerank(spark, d).count() == 0
    assert Lr.entity_mention_forecast(spark, d).count() == 0
    assert Lr.feed_topic_clusters(spark, d).count() == 0
    assert T.daily_mention_spikes(spark, d).count() == 0
    assert A.approx_heavy_entities(spark, d).count() == 0


def test_all_filtered_posts(spark, all_filtered):
    assert E.kept_posts(spark, all_filtered).count() == 0
    assert A.feed_entity_diversity(spark, all_filtered).count() == 0
    assert E.type_totals_by_feed(spark, all_filtered).count() == 0
    rows = A.feed_daily_activity(spark, all_filtered).collect()
    assert rows and all(r.n_kept == 0 and r.avg_chars == 0 and r.n_filtered == r.n_posts for r in rows)

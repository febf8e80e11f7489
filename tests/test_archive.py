"""Search in stored posts and erasure of withdrawn ones."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from feedscope.operators.counts import count_entities
from feedscope.operators.erasure import PostArchive
from feedscope.operators.matching import post_mentions
from feedscope.operators.post_index import PostIndex
from feedscope.plans import archive, inputs
from feedscope.sources import tables
from tests.oracle import assert_matches_sql, rows_of_spark


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", [(archive.entity_post_search, archive.ENTITY_POST_SEARCH_SQL),
                                        (archive.withdrawn_post_erasure, archive.WITHDRAWN_POST_ERASURE_SQL)])
def test_match_sql(spark, data_root, sf, query, sql):
    d = os.path.join(data_root, sf)
    assert assert_matches_sql(query(spark, d), d, sql) > 10


def test_search_takes_any_words(spark, scratch_dir):
    # Made-up posts and queries.
    posts = spark.createDataFrame([("a", 0, "red", "fox"), ("b", 0, "red red", "hen"), ("c", 0, "red", "fox"), ("d", 0, "", "fox")],
                                  "post_id string, revision int, title string, selftext string")
    index = PostIndex(spark, scratch_dir)
    index.build(posts)
    queries = spark.createDataFrame([("FOX red fox",), ("hen",), ("owl",), (" ",), ("hen",)], "query string")
    got = sorted((r.query, r["rank"], r.post_id) for r in index.search(queries).collect())
    assert got == [("FOX red fox", 1, "a"), ("FOX red fox", 2, "c"), ("FOX red fox", 3, "b"), ("hen", 1, "b")]
    index.build(posts.where("false"))
    assert index.search(queries).count() == 0


def test_no_task_of_the_index_gets_more_rows_as_it_grows(spark, scratch_dir, monkeypatch):
    from feedscope.operators import post_index
    monkeypatch.setattr(post_index, "TASK_ROWS", 500)
    # Made-up posts of three words, one of them in every post.
    posts = spark.range(2_000).select(F.concat(F.lit("p"), F.col("id")).alias("post_id"), F.lit(0).alias("revision"),
                                      F.lit("quito").alias("title"), F.concat_ws(" ", F.col("id"), F.lit("x")).alias("selftext"))
    index = PostIndex(spark, scratch_dir)
    index.build(posts)
    files = index.snapshots.read("posts", "postings").groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in files) == 6_000 and max(r["count"] for r in files) <= 1_000
    found = index.search(spark.createDataFrame([("quito 7",)], "query string"), k=2).collect()
    assert [(r["rank"], r["post_id"]) for r in found] == [(1, "p7"), (2, "p0")]


def test_erasure_leaves_other_posts_and_no_copies(spark, sf0001, scratch_dir):
    posts, labels, lists = inputs.posts(spark, sf0001), tables.read_entity_labels(spark, sf0001), inputs.dictionary(spark, sf0001)
    # Made-up last revisions without a body withdraw five labelled posts more.
    labelled = posts.join(labels.select("post_id").distinct().orderBy("post_id").limit(5), "post_id", "left_semi")
    changed = {"selftext": "CAST(NULL AS string) AS selftext", "revision": "revision + 100 AS revision"}
    posts = posts.unionByName(labelled.selectExpr(*[changed.get(c, c) for c in posts.columns]), allowMissingColumns=True).checkpoint()
    store = PostArchive(spark, scratch_dir)
    store.store(posts, labels, lists)
    publish_days = store.posts_store.publish_days
    store.posts_store.publish_days = None  # the first run stops before any body is erased
    with pytest.raises(TypeError):
        store.erase_withdrawn(lists)
    store.posts_store.publish_days = publish_days
    erased = {r.post_id: r for r in store.erase_withdrawn(lists).collect()}
    assert len(erased) >= 5 and sum(r.n_labels for r in erased.values()) >= 5

    def is_gone(df):
        return df.post_id.isin(list(erased))

    def without_bodies(df):
        return df.withColumn("selftext", F.when(~is_gone(df), df.selftext))

    assert rows_of_spark(store.posts().select(posts.columns)) == rows_of_spark(without_bodies(posts))
    assert rows_of_spark(store.labels()) == rows_of_spark(labels.where(~is_gone(labels)))
    assert rows_of_spark(store.counts()) == rows_of_spark(count_entities(post_mentions(without_bodies(posts), lists, ())))
    files = [f for f in glob.glob(os.path.join(scratch_dir, "posts", "**", "*.parquet"), recursive=True) if "_part=" in f]
    stored = spark.read.parquet(*files)
    assert stored.count() == posts.count() and stored.where(is_gone(stored)).where("selftext IS NOT NULL").count() == 0
    assert store.erase_withdrawn(lists).count() == 0

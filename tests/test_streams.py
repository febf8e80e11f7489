"""Streaming and incremental jobs: final results, restarts and replays."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from feedscope.operators.posts import current_posts
from feedscope.plans import entities as E
from feedscope.plans import feeds as FP
from feedscope.plans import streams as S
from feedscope.plans import trends as T
from feedscope.sources.tables import POSTS_COLUMNS
from feedscope.streaming import jobs
from feedscope.streaming.incremental import PostsMerge, batches_by_ingest_month
from tests.oracle import assert_matches_sql, rows_of_spark


def _split_posts(spark, data_dir, out, parts=3):
    """Land the posts table as ``parts`` files in arrival order, as a landing folder would hold."""
    posts = spark.read.parquet(f"{data_dir}/posts.parquet")
    bounds = posts.select(F.percentile_approx(F.unix_micros("ingested_at"),
                                              [i / parts for i in range(1, parts)])).first()[0]
    edges = [None, *bounds, None]
    folders = []
    for i in range(parts):
        part = posts
        if edges[i] is not None:
            part = part.where(F.unix_micros("ingested_at") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.unix_micros("ingested_at") <= edges[i + 1])
        path = os.path.join(out, f"part{i}")
        part.coalesce(1).write.parquet(path)
        folders.append(path)
    return folders


def _add_file(src_folder, dest_folder, name):
    files = [f for f in os.listdir(src_folder) if f.endswith(".parquet")]
    os.makedirs(dest_folder, exist_ok=True)
    with open(os.path.join(src_folder, files[0]), "rb") as a, open(os.path.join(dest_folder, name), "wb") as b:
        b.write(a.read())


def test_entity_counts_stream_survives_restart(spark, sf001, scratch_dir):
    parts = _split_posts(spark, sf001, os.path.join(scratch_dir, "parts"))
    landing = os.path.join(scratch_dir, "landing")
    out, ckpt = os.path.join(scratch_dir, "counts"), os.path.join(scratch_dir, "ckpt")
    schema = spark.read.parquet(f"{sf001}/posts.parquet").schema
    dictionary = E.inputs.dictionary(spark, sf001)
    for i, p in enumerate(parts):
        _add_file(p, landing, f"posts-{i}.parquet")
        stream = jobs.table_stream(spark, landing, schema=schema)
        jobs.entity_counts_stream(stream, dictionary, out, ckpt)
    # A restart with nothing new changes nothing.
    jobs.entity_counts_stream(jobs.table_stream(spark, landing, schema=schema), dictionary, out, ckpt)
    got = rows_of_spark(jobs.read_entity_counts(spark, out))
    assert got == rows_of_spark(E.entity_counts_all(spark, sf001))


def test_streaming_queries_match_batch(spark, sf001):
    assert_matches_sql(S.streaming_entity_counts(spark, sf001), sf001, E.ENTITY_COUNTS_ALL_SQL)
    assert_matches_sql(S.streaming_hourly_mentions(spark, sf001), sf001, T.HOURLY_MENTIONS_SQL)
    assert_matches_sql(S.streaming_post_dedup(spark, sf001), sf001, S.DISTINCT_POSTS_SQL)
    assert_matches_sql(S.streaming_late_quarantine(spark, sf001), sf001, S.LATE_ROWS_SQL)
    assert (rows_of_spark(S.streaming_fetch_statistics(spark, sf001))
            == rows_of_spark(FP.processing_statistics(spark, sf001)))


def test_dedup_and_quarantine_survive_restart(spark, sf001, scratch_dir):
    parts = _split_posts(spark, sf001, os.path.join(scratch_dir, "parts"), parts=2)
    landing = os.path.join(scratch_dir, "landing")
    schema = spark.read.parquet(f"{sf001}/posts.parquet").schema
    out = os.path.join(scratch_dir, "dedup")
    main, quarantine = os.path.join(scratch_dir, "main"), os.path.join(scratch_dir, "quarantine")
    for i, p in enumerate(parts + [parts[-1]]):
        _add_file(p, landing, f"posts-{i}.parquet")  # the last file is delivered twice
        jobs.dedup_post_versions(jobs.table_stream(spark, landing, schema=schema), out,
                                 os.path.join(scratch_dir, "ck1"))
        jobs.route_late_rows(jobs.table_stream(spark, landing, schema=schema), main, quarantine,
                             os.path.join(scratch_dir, "ck2"))
    deduped = spark.read.parquet(out)
    assert deduped.count() == deduped.select("post_id", "revision").distinct().count()
    assert rows_of_spark(deduped) == rows_of_spark(spark.read.parquet(f"{sf001}/posts.parquet").distinct())
    routed = spark.read.parquet(main).count() + spark.read.parquet(quarantine).count()
    assert routed == spark.read.parquet(f"{sf001}/posts.parquet").count() + \
        spark.read.parquet(parts[-1]).count()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_merges_match_batch_and_are_idempotent(spark, data_root, sf, scratch_dir):
    d = os.path.join(data_root, sf)
    posts = spark.read.parquet(f"{d}/posts.parquet")
    merge = PostsMerge(spark, os.path.join(scratch_dir, "merge"), E.inputs.dictionary(spark, d))
    batches = batches_by_ingest_month(posts)
    # Merge newest first: the result must not depend on the order of batches.
    for batch_id, df in reversed(batches):
        merge.merge(df, batch_id)
    merge.merge(batches[0][1], batches[0][0])  # a replayed batch changes nothing
    want_posts = current_posts(posts, [c for c in POSTS_COLUMNS if c not in ("post_id", "revision")])
    assert rows_of_spark(merge.posts()) == rows_of_spark(want_posts.select(*POSTS_COLUMNS))
    assert rows_of_spark(merge.daily_counts()) == rows_of_spark(T.entity_daily_counts(spark, d))
    assert merge.committed() == {b for b, _ in batches}


def test_registered_merges(spark, sf001):
    assert_matches_sql(S.posts_upsert(spark, sf001), sf001, S.CURRENT_POSTS_SQL)
    assert_matches_sql(S.entity_daily_counts_merge(spark, sf001), sf001, T.ENTITY_DAILY_COUNTS_SQL)




def test_fetch_statistics_stream_survives_restart(spark, sf001, scratch_dir):
    fetches = spark.read.parquet(f"{sf001}/feed_fetches.parquet").select("fetch_id", "feed_name", "body")
    landing = os.path.join(scratch_dir, "landing")
    first, second = fetches.where("fetch_id % 2 = 0"), fetches.where("fetch_id % 2 = 1")
    out, ckpt = os.path.join(scratch_dir, "totals"), os.path.join(scratch_dir, "ckpt")
    for i, part in enumerate([first, second]):
        part.coalesce(1).write.parquet(os.path.join(scratch_dir, f"p{i}"))
        _add_file(os.path.join(scratch_dir, f"p{i}"), landing, f"fetches-{i}.parquet")
        jobs.fetch_statistics_stream(jobs.table_stream(spark, landing, schema=fetches.schema), out, ckpt)
    jobs.fetch_statistics_stream(jobs.table_stream(spark, landing, schema=fetches.schema), out, ckpt)
    assert (rows_of_spark(jobs.read_fetch_statistics(spark, out))
            == rows_of_spark(FP.processing_statistics(spark, sf001)))


def _post(post_id, revision, title, created="2026-03-05", ingested="2026-03-06"):
    """A made-up post with the columns of the landed table."""
    return (post_id, "f", "a", title, "body", 1, 0, dt.datetime.fromisoformat(created), None, revision,
            dt.datetime.fromisoformat(ingested))


def test_counts_survive_an_edit_that_removes_the_last_mention(spark, sf001, scratch_dir):
    schema = spark.read.parquet(f"{sf001}/posts.parquet").select(*POSTS_COLUMNS).schema
    dictionary = spark.createDataFrame([("Place", "Quito", "places.txt", 1)],
                                       "entity_type string, entity_name string, file_name string, line_no int")
    landing = os.path.join(scratch_dir, "landing")
    steps = [(_post("p1", 0, "quito"), 1), (_post("p1", 1, "nothing"), 0), (_post("p2", 0, "Quito"), 1)]
    for i, (row, want) in enumerate(steps):
        spark.createDataFrame([row], schema).coalesce(1).write.parquet(os.path.join(scratch_dir, f"p{i}"))
        _add_file(os.path.join(scratch_dir, f"p{i}"), landing, f"posts-{i}.parquet")
        for by_hour in (False, True):
            out = os.path.join(scratch_dir, f"counts-{by_hour}")
            jobs.entity_counts_stream(jobs.table_stream(spark, landing, schema=schema), dictionary, out,
                                      os.path.join(scratch_dir, f"ckpt-{by_hour}"), by_hour=by_hour)
            got = jobs.read_entity_counts(spark, out, by_hour=by_hour).collect()
            assert [r.n_mentions for r in got] == [want] * bool(want)


def test_merge_moves_posts_between_days_and_survives_a_stop(spark, sf001, scratch_dir, monkeypatch):
    schema = spark.read.parquet(f"{sf001}/posts.parquet").select(*POSTS_COLUMNS).schema
    merge = PostsMerge(spark, os.path.join(scratch_dir, "merge"))
    merge.merge(spark.createDataFrame([_post("p1", 0, "old"), _post("p2", 0, "x", "2026-03-07")], schema), "1")
    moved = spark.createDataFrame([_post("p1", 1, "new", "2026-03-07")], schema)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:  # stopped after staging, before any day is replaced
        m.setattr("feedscope.streaming.incremental._overwrite_days", stop)
        with pytest.raises(KeyboardInterrupt):
            merge.merge(moved, "2")
    merge.run([("2", moved)])
    assert sorted((r.post_id, r.title) for r in merge.posts().collect()) == [("p1", "new"), ("p2", "x")]


def _as_folder(table, data_dir, name):
    """Store a table as a folder of several files, one row in each."""
    table.repartition(table.count()).write.parquet(os.path.join(data_dir, f"{name}.parquet"))


def test_fetch_statistics_of_a_table_in_several_files(spark, sf001, scratch_dir):
    fetches = spark.read.parquet(f"{sf001}/feed_fetches.parquet").limit(12)
    _as_folder(fetches, scratch_dir, "feed_fetches")
    want = rows_of_spark(FP.processing_statistics(spark, scratch_dir))
    assert want[0][0] + want[0][1] == 12
    assert rows_of_spark(S.streaming_fetch_statistics(spark, scratch_dir)) == want


def test_late_rows_of_a_table_in_several_files(spark, sf001, scratch_dir):
    schema = spark.read.parquet(f"{sf001}/posts.parquet").select(*POSTS_COLUMNS).schema
    posts = [_post("p1", 0, "in time"), _post("p2", 0, "late", ingested="2026-03-08"), _post("p2", 0, "late", ingested="2026-03-08")]
    _as_folder(spark.createDataFrame(posts, schema), scratch_dir, "posts")
    got = S.streaming_late_quarantine(spark, scratch_dir).collect()
    assert [(r.post_id, r.reason) for r in got] == [("p2", "late")] * 2


def test_post_versions_of_a_table_in_several_files(spark, sf001, scratch_dir):
    schema = spark.read.parquet(f"{sf001}/posts.parquet").select(*POSTS_COLUMNS).schema
    posts = [_post("p1", 0, "first"), _post("p1", 0, "first"), _post("p1", 1, "edited"), _post("p2", 0, "other")]
    _as_folder(spark.createDataFrame(posts, schema), scratch_dir, "posts")
    got = S.streaming_post_dedup(spark, scratch_dir).collect()
    assert sorted((r.post_id, r.revision, r.title) for r in got) == [("p1", 0, "first"), ("p1", 1, "edited"), ("p2", 0, "other")]

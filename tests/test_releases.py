"""Published snapshots, counts that follow the word lists, download states and words near names.

All rows here are made up for the test.
"""

import datetime as dt
import os

import pytest

from feedscope.operators.releases import MentionStore
from feedscope.plans import context, feeds
from feedscope.sources.snapshots import Snapshots
from tests.oracle import assert_matches_sql


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_a_snapshot_is_published_whole(spark, scratch_dir):
    writer, reader = Snapshots(spark, scratch_dir), Snapshots(spark, scratch_dir)
    assert reader.read("report", "a") is None
    writer.publish("report", {"a": spark.range(3), "b": spark.range(1)})
    writer.publish("other", {"a": spark.range(9)})
    broken = spark.range(5).selectExpr("if(id < 4, id, raise_error('stop')) AS id")
    with pytest.raises(Exception, match="stop"):
        writer.publish("report", {"a": spark.range(7), "b": broken})
    assert (reader.read("report", "a").count(), reader.read("report", "b").count()) == (3, 1)
    before = {f for f in os.listdir(scratch_dir) if f.startswith("report-")}
    writer.publish("report", {"a": spark.range(4), "b": spark.range(2)})
    assert (reader.read("report", "a").count(), reader.read("report", "b").count(), reader.read("other", "a").count()) == (4, 2, 9)
    assert len(before - set(os.listdir(scratch_dir))) == 1  # the replaced one is gone


def test_counts_follow_releases(spark, scratch_dir):
    posts = [("1", 0, "Lua", "lua and OCaml"), ("2", 0, "x", "Lua"), ("2", 1, "x", "OCaml C++"), ("3", 0, "", "Lua"), ("4", 0, "Lua", "c++"),
             ("4", 0, "Lua", "c++")]
    df = spark.createDataFrame(posts, "post_id string, revision int, title string, selftext string")

    def lists(*names):
        return spark.createDataFrame([("L", n) for n in names], "entity_type string, entity_name string")

    store = MentionStore(spark, scratch_dir)
    store.index_posts(df)
    assert _rows(store.apply(lists("Lua", "Lua", "OCaml", "Ada", "two words"))) == [("L", "Lua", 0, 4), ("L", "OCaml", 0, 2)]
    release = lists("Lua", "OCaml", "C++", "LUA")
    assert _rows(store.apply(release)) == [("L", "C++", 0, 2), ("L", "LUA", 0, 2), ("L", "Lua", 4, 2)]
    counts = [("L", "C++", 2), ("L", "LUA", 2), ("L", "Lua", 2), ("L", "OCaml", 2)]
    assert _rows(store.counts()) == counts
    assert _rows(store.apply(release)) == [] and _rows(store.counts()) == counts
    assert _rows(store.apply(lists())) == [(t, n, a, 0) for t, n, a in counts] and _rows(store.counts()) == []


def test_download_state_needs_only_new_downloads(spark):
    day = dt.datetime(2026, 3, 1)
    rows = [(1, "a", "u", day, "ok"), (2, "a", "u", day, "parse_failed"), (3, "a", "U", day, "ok"), (4, "b", "", day, "download_failed"),
            (5, "b", "", day + dt.timedelta(1), "ok"), (6, "c", "u", day, "ok")]
    df = spark.createDataFrame(rows, "fetch_id long, feed_name string, url string, fetched_at timestamp, status string")
    whole = feeds.fold_downloads(df)
    for first in ("fetch_id % 2 = 0", "fetch_id > 3", "false"):
        parts = feeds.fold_downloads(df.where(f"NOT ({first})"), feeds.fold_downloads(df.where(first)))
        assert _rows(parts) == _rows(whole)
    subs = spark.createDataFrame([("a", "u"), ("a", "u"), ("a", "U"), ("b", ""), ("d", "u")], "name string, url string")
    assert _rows(feeds.backlog_from(subs, whole)) == [("a", "u", "parse_failed", 2, 2), ("d", "u", "never_fetched", 1, 0)]


def test_positions_near_several_occurrences_count_once(spark):
    texts = ["n a b n c d e f g h i", "a b c d e f g n", "n n n", "x " * 12 + "n y n m z", "m"]
    df = spark.createDataFrame([(t.split(),) for t in texts] + [([],)], "w array<string>")
    want = []
    for w in map(str.split, texts):
        for name in ("n", "m"):
            at = [i for i, x in enumerate(w) if x == name]
            want += [(name, x) for i, x in enumerate(w) if x != name and any(abs(i - j) <= 5 for j in at)]
    names = spark.createDataFrame([("n",), ("m",), ("n",)], "name string")
    assert _rows(context.words_near_names(df, names)) == sorted(want)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_match_sql(spark, data_root, sf):
    d = os.path.join(data_root, sf)
    assert assert_matches_sql(context.entity_context_words(spark, d), d, context.ENTITY_CONTEXT_WORDS_SQL) > 100
    assert assert_matches_sql(feeds.download_backlog(spark, d), d, feeds.DOWNLOAD_BACKLOG_SQL) > 0

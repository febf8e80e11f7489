"""Daily reports, and weekly counts as first reported."""

import datetime as dt
import json
import os

import pytest

from feedscope.plans import entities, history, trends
from tests.oracle import assert_matches_sql, rows_of_spark


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", [(history.daily_report_history, history.DAILY_REPORT_HISTORY_SQL),
                                        (trends.weekly_count_restatements, trends.WEEKLY_COUNT_RESTATEMENTS_SQL)])
def test_match_sql(spark, data_root, sf, query, sql):
    d = os.path.join(data_root, sf)
    assert assert_matches_sql(query(spark, d), d, sql) > 10


def test_final_weekly_counts_add_up(spark, sf0001):
    weeks = trends.weekly_count_restatements(spark, sf0001).groupBy("entity_type", "entity_name").agg({"n_final": "sum"}).where("`sum(n_final)` > 0")
    assert rows_of_spark(weeks) == rows_of_spark(entities.entity_counts_all(spark, sf0001))


def test_days_can_be_run_late_and_again(spark, scratch_dir):
    # Made-up downloads: each is a day, a feed and the bodies of its posts, or None for a failure.
    def fetches(*rows):
        bodies = [None if posts is None else json.dumps({"data": {"children": [{"data": {"title": "t", "selftext": p}} for p in posts]}})
                  for _, posts in rows]
        return spark.createDataFrame([(i, "f", dt.datetime(2026, 3, day, 12, tzinfo=dt.timezone.utc), b) for i, ((day, _), b) in enumerate(zip(rows, bodies))],
                                     "fetch_id long, feed_name string, fetched_at timestamp, body string")

    lists = spark.createDataFrame([("L", n, "l", i) for i, n in enumerate(["Ada", "Lua", "Zig"])],
                                  "entity_type string, entity_name string, file_name string, line_no int")
    store = history.ReportHistory(spark, scratch_dir)
    assert store.top_moves().count() == 0

    def moves(k=10):
        return sorted((r.run_day.day, r.rank, r.entity_name, r.n_mentions, r.prev_rank) for r in store.top_moves(k).collect())

    store.run(fetches((1, ["ada lua", "lua"]), (5, ["ada"]), (5, ["ada zig"])), lists)
    first = [(1, 1, "Lua", 2, None), (1, 2, "Ada", 1, None)]
    assert moves() == [*first, (5, 1, "Ada", 2, 2), (5, 2, "Zig", 1, None)]
    assert moves(1) == [first[0], (5, 1, "Ada", 2, 2)]
    store.run(fetches((3, None)), lists)  # a run without posts is still the run before
    assert moves() == [*first, (5, 1, "Ada", 2, None), (5, 2, "Zig", 1, None)]
    store.run(fetches((3, ["zig"])), lists)
    assert moves() == [*first, (3, 1, "Zig", 1, None), (5, 1, "Ada", 2, None), (5, 2, "Zig", 1, 1)]
    parts = [p for _, folders, _ in os.walk(scratch_dir) for p in folders if p.startswith("_part=")]
    assert sorted(parts) == [f"_part=2026-03-0{d}" for d in (1, 3, 5)]  # the replaced one is gone
    statistics = store.snapshots.read_days().where("section = 'statistics' AND name = 'posts_success'")
    assert sorted((r.run_day.day, r.n) for r in statistics.collect()) == [(1, 2), (3, 1), (5, 2)]

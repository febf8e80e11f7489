"""Entity matching and counting plans against their DuckDB statements."""

import pytest
from pyspark.sql import functions as F

from feedscope.plans import entities as E
from tests.oracle import assert_matches_sql, rows_of_spark

CASES = [
    (E.dictionary_build, E.DICTIONARY_BUILD_SQL),
    (E.kept_posts, E.KEPT_POSTS_SQL),
    (E.post_tokens, E.POST_TOKENS_SQL),
    (E.post_mentions, E.POST_MENTIONS_SQL),
    (E.entity_counts_all, E.ENTITY_COUNTS_ALL_SQL),
    (E.top_entities, E.TOP_ENTITIES_SQL),
    (E.entity_ranking_full, E.ENTITY_RANKING_FULL_SQL),
    (E.entity_type_totals, E.ENTITY_TYPE_TOTALS_SQL),
    (E.top_entities_distinct_dictionary, E.TOP_ENTITIES_DISTINCT_DICTIONARY_SQL),
    (E.entity_counts_by_feed, E.ENTITY_COUNTS_BY_FEED_SQL),
    (E.top_entities_per_feed, E.TOP_ENTITIES_PER_FEED_SQL),
    (E.type_totals_by_feed, E.TYPE_TOTALS_BY_FEED_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf001, query, sql):
    n = assert_matches_sql(query(spark, sf001), sf001, sql)
    assert n > 0


@pytest.mark.parametrize("query,sql", CASES[:8], ids=[q.__name__ for q, _ in CASES[:8]])
def test_matches_sql_on_odd_rows(spark, data_root, query, sql):
    odd = f"{data_root}/odd"
    assert_matches_sql(query(spark, odd), odd, sql)


def test_laws(spark, sf001):
    counts = E.entity_counts_all(spark, sf001)
    total = counts.agg(F.sum("n_mentions")).first()[0]
    assert total == E.post_mentions(spark, sf001).count()
    by_type = {r.entity_type: r.n_mentions for r in E.entity_type_totals(spark, sf001).collect()}
    assert by_type["total"] == total
    assert by_type["Technology"] == 0
    ranking = rows_of_spark(E.entity_ranking_full(spark, sf001).where("rank <= 5"))
    top5 = rows_of_spark(E.top_entities(spark, sf001, k=5))
    assert [r[1:] for r in ranking] == [r[1:] for r in top5]
    by_feed = E.entity_counts_by_feed(spark, sf001).groupBy("entity_type", "entity_name").agg(
        F.sum("n_mentions").alias("n_mentions"))
    assert rows_of_spark(by_feed) == rows_of_spark(counts)


def test_top_k_rejects_non_positive(spark, sf001):
    with pytest.raises(ValueError):
        E.top_entities(spark, sf001, k=0)


def test_partitioning_changes_nothing(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append((rows_of_spark(E.entity_counts_all(spark, sf001)),
                            rows_of_spark(E.top_entities(spark, sf001)),
                            rows_of_spark(E.type_totals_by_feed(spark, sf001))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
